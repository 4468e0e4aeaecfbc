"""Text scoring and daily news and social sentiment series."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tonevol import config
from tonevol.functions.dates import calendar, in_window
from tonevol.functions.full_sentiment import analyse_texts, analyser_of
from tonevol.functions.sentiment import Lexicon, score_texts
from tonevol.operators.fill import densify_daily
from tonevol.sources.news import feed_completeness, news_articles
from tonevol.sources.posts import MIN_POSTS, choose_source, post_scores, score_posts, source_report
from tonevol.session import memo, remember
from tonevol.sources.tables import Tables

T = config.POLARITY_THRESHOLD


def lexicon_of(tables: Tables) -> Lexicon:
    return Lexicon.from_table(tables.sentiment_lexicon)


def scored_articles(tables: Tables, lexicon: Lexicon | None = None) -> DataFrame:
    """Article rows (one per article and ticker) with the lexicon score of their text.

    Listings of an article that agree in all but the ticker are scored once.
    """
    articles = news_articles(tables.news_responses)
    shared = [c for c in articles.columns if c != "ticker"]
    once = articles.groupBy(*shared).agg(F.collect_list("ticker").alias("tickers"))
    scored = score_texts(once, "text", lexicon or lexicon_of(tables)).withColumn("ticker", F.explode("tickers"))
    return scored.select(*articles.columns, "score")


def scored_articles_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scored article rows of a data folder, built once per session."""
    return memo(spark, data_dir, "scored_articles", lambda: scored_articles(Tables(spark, data_dir)))


def chosen_scores_of(spark: SparkSession, data_dir: str) -> tuple[str | None, DataFrame | None]:
    """(source name, ``post_id, date, score``) of the first usable post source, built once per session.

    A source is usable if enough posts have a score, so none is read once more to count its posts.
    """
    tables = Tables(spark, data_dir)
    for name, posts in post_candidates(tables):
        scores = post_scores(name, posts, lexicon_of(tables))
        if scores is not None:
            kept = memo(spark, data_dir, f"post_scores_{name}", lambda: scores)
            if kept.count() >= MIN_POSTS:
                return name, kept
    return None, None


def chosen_posts_of(spark: SparkSession, data_dir: str) -> tuple[str | None, DataFrame | None]:
    """(source name, scored posts with their texts) of the first usable post source, built once per session."""
    def choose() -> str | None:
        chosen = choose_source(post_candidates(Tables(spark, data_dir)))
        return chosen[0] if chosen else None

    name = remember(spark, data_dir, "post_source", choose)
    if name is None:
        return None, None
    tables = Tables(spark, data_dir)

    def build() -> DataFrame:
        from tonevol.sources.posts import resolve_posts
        return score_posts(resolve_posts(name, tables.get(name)), lexicon_of(tables))
    return name, memo(spark, data_dir, "scored_posts", build)


def distinct_texts(tables: Tables) -> DataFrame:
    """(source, doc_id, text) of every distinct article and every distinct post of both post sources."""
    articles = news_articles(tables.news_responses).groupBy("article_id").agg(
        F.min_by("text", "ticker").alias("text"))
    return (articles.select(F.lit("news").alias("source"), F.col("article_id").alias("doc_id"), "text")
            .unionByName(tables.post_archive.dropDuplicates(["post_id"]).select(
                F.lit("post_archive").alias("source"), F.col("post_id").cast("string").alias("doc_id"),
                F.col("text").cast("string").alias("text")))
            .unionByName(tables.social_posts.dropDuplicates(["post_id"]).select(
                F.lit("social_posts").alias("source"), F.col("post_id").cast("string").alias("doc_id"),
                F.col("tweet").cast("string").alias("text"))))


def text_sentiment_scores(tables: Tables, lexicon: Lexicon | None = None) -> DataFrame:
    """(source, doc_id, score) for every distinct article and post, each scored once in one pass."""
    return score_texts(distinct_texts(tables), "text", lexicon or lexicon_of(tables)).select("source", "doc_id", "score")


def full_lexicon_sentiment(tables: Tables) -> DataFrame:
    """(source, doc_id, score, positive, neutral, negative) of every distinct article and post by the complete rules."""
    analyser = analyser_of(tables.sentiment_lexicon, tables.sentiment_phrases)
    return analyse_texts(distinct_texts(tables), "text", ["source", "doc_id"], analyser)


def _polarity_aggs(score: str = "score") -> list:
    return [F.avg(F.col(score)).alias("mean"),
            F.avg((F.col(score) > T).cast("int")).alias("pos"),
            F.avg((F.col(score) < -T).cast("int")).alias("neg"),
            F.count(F.col(score)).alias("n")]


def news_daily_unfilled(scored: DataFrame, start: _dt.date = config.STUDY_START,
                        end: _dt.date = config.STUDY_END) -> DataFrame:
    """Pooled daily measures on news days only (calendar days, both ends included)."""
    rows = scored.where(in_window(F.col("date"), start, end, end_inclusive=True))
    return rows.groupBy("date").agg(*_polarity_aggs()).select(
        "date", F.col("mean").alias("polygon_sentiment_mean"),
        F.col("pos").alias("polygon_positive_pct"), F.col("neg").alias("polygon_negative_pct"),
        F.col("n").alias("polygon_article_count"))


def news_sentiment_daily(spark: SparkSession, scored: DataFrame, start: _dt.date = config.STUDY_START,
                         end: _dt.date = config.STUDY_END) -> DataFrame:
    """Pooled daily news measures on the full calendar; measures carried, counts 0."""
    daily = news_daily_unfilled(scored, start, end)
    return densify_daily(calendar(spark, start, end), daily,
                         ["polygon_sentiment_mean", "polygon_positive_pct", "polygon_negative_pct"],
                         ["polygon_article_count"]).select(
        "date", "polygon_sentiment_mean", "polygon_positive_pct", "polygon_negative_pct",
        "polygon_article_count")


def ticker_news_sentiment_daily(scored: DataFrame, start: _dt.date = config.STUDY_START,
                                end: _dt.date = config.STUDY_END) -> DataFrame:
    """Per (ticker, date) news measures; no calendar fill."""
    rows = scored.where(in_window(F.col("date"), start, end, end_inclusive=True))
    return rows.groupBy("ticker", "date").agg(*_polarity_aggs()).select(
        "ticker", "date", F.col("mean").alias("mean_score"), F.col("pos").alias("positive_pct"),
        F.col("neg").alias("negative_pct"), F.col("n").alias("n_articles"))


def post_candidates(tables: Tables) -> list[tuple[str, DataFrame]]:
    """Candidate post sources, in order of preference."""
    return [("post_archive", tables.post_archive), ("social_posts", tables.social_posts)]


def resolved_posts(tables: Tables, lexicon: Lexicon | None = None) -> DataFrame | None:
    """Scored posts of the first usable source, or None if no source is usable."""
    chosen = choose_source(post_candidates(tables))
    if chosen is None:
        return None
    return score_posts(chosen[1], lexicon or lexicon_of(tables))


def social_daily_unfilled(posts: DataFrame) -> DataFrame:
    """Per day with posts: mean, sample deviation, both shares and count of scores."""
    return posts.groupBy("date").agg(
        F.avg("score").alias("mean_score"), F.stddev_samp("score").alias("std_score"),
        F.avg((F.col("score") > T).cast("int")).alias("positive_pct"),
        F.avg((F.col("score") < -T).cast("int")).alias("negative_pct"),
        F.count("score").alias("n_posts"))


SOCIAL_COLUMNS = ["date", "twitter_sentiment_mean", "twitter_sentiment_std", "twitter_positive_pct",
                  "twitter_negative_pct", "twitter_tweet_count", "twitter_source"]


def social_sentiment_daily(spark: SparkSession, posts: DataFrame | None, source: str | None,
                           start: _dt.date = config.STUDY_START,
                           end: _dt.date = config.STUDY_END) -> DataFrame:
    """Daily social measures on the full calendar; each measure carries its own last value."""
    cal = calendar(spark, start, end)
    if posts is None:
        nulls = {c: F.lit(None).cast("double") for c in SOCIAL_COLUMNS[1:5]}
        return cal.select("date", *[v.alias(k) for k, v in nulls.items()],
                          F.lit(None).cast("bigint").alias("twitter_tweet_count"),
                          F.lit("none").alias("twitter_source"))
    daily = social_daily_unfilled(posts).select(
        "date", F.col("mean_score").alias("twitter_sentiment_mean"),
        F.col("std_score").alias("twitter_sentiment_std"),
        F.col("positive_pct").alias("twitter_positive_pct"),
        F.col("negative_pct").alias("twitter_negative_pct"),
        F.col("n_posts").alias("twitter_tweet_count"))
    dense = densify_daily(cal, daily, SOCIAL_COLUMNS[1:5], ["twitter_tweet_count"])
    return dense.withColumn("twitter_source", F.lit(source)).select(*SOCIAL_COLUMNS)


# ---------------------------------------------------------------- jobs

def text_sentiment_score_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lexicon tone of every distinct article and post."""
    return text_sentiment_scores(Tables(spark, data_dir))


def full_lexicon_sentiment_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tone of every distinct article and post by the complete analyser, with shares of positive and negative words."""
    return full_lexicon_sentiment(Tables(spark, data_dir))


def news_articles_extract_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per (article, requested ticker) from the raw news pages."""
    return news_articles(Tables(spark, data_dir).news_responses)


def news_sentiment_daily_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pooled daily news sentiment on the study calendar."""
    return news_sentiment_daily(spark, scored_articles_of(spark, data_dir))


def ticker_news_sentiment_daily_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-ticker daily news sentiment."""
    return ticker_news_sentiment_daily(scored_articles_of(spark, data_dir))


def social_posts_resolve_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scored posts of the first usable candidate source."""
    _, posts = chosen_posts_of(spark, data_dir)
    if posts is None:
        schema = "source string, post_id bigint, date date, text string, label string, score double"
        return spark.createDataFrame([], schema)
    return posts.select("source", "post_id", "date", "text", "label", "score")


def social_sentiment_daily_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily social sentiment on the study calendar."""
    name, posts = chosen_scores_of(spark, data_dir)
    return social_sentiment_daily(spark, posts, name)


def news_quarantine_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantined news responses (non-200 or unparseable) and items (no id or no parseable time)."""
    from tonevol.sources.news import news_item_quarantine, news_page_quarantine
    responses = Tables(spark, data_dir).news_responses
    pages = news_page_quarantine(responses).select(
        F.lit("response").alias("level"), "response_id", "fetched_at", F.lit(None).cast("int").alias("pos"),
        F.lit(None).cast("string").alias("article_id"), F.col("request_ticker").alias("ticker"),
        F.lit(None).cast("string").alias("published_utc"), "reason")
    items = news_item_quarantine(responses).select(
        F.lit("item").alias("level"), "response_id", "fetched_at", "pos", "article_id", "ticker",
        "published_utc", "reason")
    return pages.unionByName(items)


def news_feed_completeness_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tickers whose news pages were or weren't all fetched, so that gaps can be fetched again."""
    return feed_completeness(Tables(spark, data_dir).news_responses)


def post_source_report_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Columns, post counts and usability of each candidate post source, and which one is taken."""
    return source_report(post_candidates(Tables(spark, data_dir)))


def ticker_mentions_daily(posts: DataFrame, bars: DataFrame) -> DataFrame:
    """Posts that name a stock by cashtag, and their tone, per ticker and day.

    A post counts once for each ticker it names. Tickers that no bar has are ignored.
    """
    tags = F.array_distinct(F.transform(
        F.regexp_extract_all("text", F.lit(r"\$([A-Za-z0-9]+)"), F.lit(1)), lambda t: F.upper(t)))
    named = posts.select("date", "score", F.explode(tags).alias("ticker")).join(
        bars.select("ticker").distinct(), "ticker", "left_semi")
    return named.groupBy("ticker", "date").agg(
        F.count("*").alias("n_posts"), F.avg("score").alias("mean_score"),
        F.avg((F.col("score") > 0.2).cast("double")).alias("positive_pct"),
        F.avg((F.col("score") < -0.2).cast("double")).alias("negative_pct"))


def ticker_mentions_daily_job(spark: SparkSession, data_dir: str) -> DataFrame:
    _, posts = chosen_posts_of(spark, data_dir)
    if posts is None:
        posts = spark.createDataFrame([], "date date, text string, score double")
    return ticker_mentions_daily(posts, Tables(spark, data_dir).price_bars)
