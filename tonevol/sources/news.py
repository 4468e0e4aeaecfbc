"""News-API pages: one row per (article, requested ticker), with quarantines."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType, StructField, StructType

from tonevol.functions.dates import parse_instant, utc_day

_ARTICLE = StructType([
    StructField("id", StringType()),
    StructField("title", StringType()),
    StructField("author", StringType()),
    StructField("published_utc", StringType()),
    StructField("article_url", StringType()),
    StructField("tickers", ArrayType(StringType())),
    StructField("description", StringType()),
])
_PAGE = StructType([
    StructField("results", ArrayType(_ARTICLE)),
    StructField("status", StringType()),
    StructField("next_url", StringType()),
])

ARTICLE_COLUMNS = ["article_id", "ticker", "date", "published_at", "title", "description", "text"]


def _parsed_pages(news_responses: DataFrame) -> DataFrame:
    parsed = news_responses.select(
        "response_id", "request_ticker", "page_no", "fetched_at", "http_status",
        F.from_json("body", _PAGE).alias("j"))
    return parsed.withColumn("page_ok", (F.col("http_status") == 200) & F.col("j.results").isNotNull())


def news_items(news_responses: DataFrame) -> DataFrame:
    """Every item of every usable page, with its parsed instant (NULL if unparseable).

    The body is parsed once, inside the generator; failed responses yield no items.
    """
    ok = news_responses.where(F.col("http_status") == 200)
    items = ok.select("response_id", "request_ticker", "fetched_at",
                      F.posexplode(F.from_json("body", _PAGE)["results"]).alias("pos", "a"))
    published = parse_instant(F.col("a.published_utc"))
    return items.select(
        "response_id", "fetched_at", "pos",
        F.col("a.id").alias("article_id"), F.col("request_ticker").alias("ticker"),
        F.col("a.published_utc").alias("published_utc"), published.alias("published_at"),
        F.col("a.title").alias("title"), F.col("a.description").alias("description"))


def news_articles(news_responses: DataFrame) -> DataFrame:
    """One row per distinct (article_id, ticker) with a parseable publication instant.

    Retried pages and repeat listings under one ticker collapse to one row
    (the listing of the latest fetch); an article listed under several
    tickers keeps one row per ticker. text = title + ' ' + description with
    NULLs as empty. No date window and no page cap. All rows of an article share
    a partition, so grouping them by article moves no text again.
    """
    items = news_items(news_responses).where(
        F.col("published_at").isNotNull() & F.col("article_id").isNotNull()).repartition("article_id")
    pick = F.max_by(F.struct("published_at", "title", "description"),
                    F.struct("fetched_at", "response_id", (-F.col("pos")).alias("p")))
    one = items.groupBy("article_id", "ticker").agg(pick.alias("a"))
    return one.select(
        "article_id", "ticker", utc_day(F.col("a.published_at")).alias("date"),
        F.col("a.published_at").alias("published_at"), F.col("a.title").alias("title"),
        F.col("a.description").alias("description"),
        F.concat(F.coalesce(F.col("a.title"), F.lit("")), F.lit(" "),
                 F.coalesce(F.col("a.description"), F.lit(""))).alias("text"))


def article_days(news_responses: DataFrame) -> DataFrame:
    """``article_id, ticker, date`` of every row of ``news_articles``, without moving any text."""
    items = news_items(news_responses).where(
        F.col("published_at").isNotNull() & F.col("article_id").isNotNull())
    latest = F.max_by("published_at", F.struct("fetched_at", "response_id", (-F.col("pos")).alias("p")))
    return items.groupBy("article_id", "ticker").agg(utc_day(latest).alias("date"))


def feed_completeness(news_responses: DataFrame) -> DataFrame:
    """One row per requested ticker: whether all of its result pages were fetched.

    A page counts as fetched if any response for it is good: status 200 and a body with a
    list of results. ``missing_pages`` are the gaps up to ``last_page``, the last one fetched;
    the chain of pages has ended if that page names no next one (the latest good fetch
    decides). ``n_articles`` counts the different articles on all good pages.
    """
    body = F.try_parse_json("body")
    pages = news_responses.select("request_ticker", "page_no", "fetched_at", "response_id", "http_status", body.alias("j")).select(
        "request_ticker", "page_no", "fetched_at", "response_id",
        F.when(F.col("http_status") == 200, F.try_variant_get("j", "$.results", "array<variant>")).alias("results"),
        F.try_variant_get("j", "$.next_url", "string").isNull().alias("last"))
    good = F.col("results").isNotNull()
    page = F.when(good, F.col("page_no"))
    chains = pages.groupBy("request_ticker").agg(
        F.count("*").alias("n_responses"), F.count_if(~good).alias("n_failed"), F.max(page).cast("int").alias("last_page"),
        F.count_distinct(F.when(page >= 1, page)).alias("fetched"),
        F.max_by("last", F.when(page.isNotNull(), F.struct("page_no", "fetched_at", "response_id"))).alias("ended"))
    articles = pages.select("request_ticker", F.explode("results").alias("item")).select(
        "request_ticker", F.try_variant_get("item", "$.id", "string").alias("id")).where("id IS NOT NULL").distinct() \
        .groupBy("request_ticker").agg(F.count("*").alias("n"))
    missing = F.greatest(F.coalesce("last_page", F.lit(0)), F.lit(0)) - F.col("fetched")
    ended = F.coalesce("ended", F.lit(False))
    return chains.join(articles, "request_ticker", "left").select(
        "request_ticker", "n_responses", "n_failed", "last_page", missing.cast("long").alias("missing_pages"),
        ended.alias("chain_ended"), (ended & (missing == 0)).alias("complete"), F.coalesce("n", F.lit(0)).cast("long").alias("n_articles"))


def news_page_quarantine(news_responses: DataFrame) -> DataFrame:
    """Responses that are not 200 or whose body does not parse as a page."""
    pages = _parsed_pages(news_responses).where(~F.col("page_ok"))
    return pages.select("response_id", "request_ticker", "page_no", "fetched_at", "http_status",
                        F.when(F.col("http_status") != 200, "http_status")
                        .otherwise("unparseable_body").alias("reason"))


def news_item_quarantine(news_responses: DataFrame) -> DataFrame:
    """Items without an id or without a parseable published_utc."""
    items = news_items(news_responses)
    return items.where(F.col("published_at").isNull() | F.col("article_id").isNull()).select(
        "response_id", "fetched_at", "pos", "article_id", "ticker", "published_utc",
        F.when(F.col("article_id").isNull(), "missing_id").otherwise("unparseable_published_utc")
        .alias("reason"))
