"""Audits of the text feeds: overlap, author concentration, staleness of carried series."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tonevol import config
from tonevol.functions.dates import in_window
from tonevol.plans.panel import CALENDAR_DAYS, daily_sides_of
from tonevol.sources.news import article_days
from tonevol.sources.tables import Tables


def article_ticker_overlap(articles: DataFrame, start: _dt.date = config.STUDY_START,
                           end: _dt.date = config.STUDY_END) -> DataFrame:
    """Per day: article rows, distinct articles, articles under 2+ tickers, and their ratio.

    Two aggregates: per (date, article) first, then per date, so a day with
    very many articles is combined map-side.
    """
    rows = articles.where(in_window(F.col("date"), start, end, end_inclusive=True))
    per_article = rows.groupBy("date", "article_id").agg(F.count("*").alias("n_tickers"))
    return per_article.groupBy("date").agg(
        F.sum("n_tickers").alias("article_rows"), F.count("*").alias("distinct_articles"),
        F.count_if(F.col("n_tickers") >= 2).alias("multi_ticker_articles")).select(
        "date", F.col("article_rows").cast("bigint"), "distinct_articles", "multi_ticker_articles",
        (F.col("article_rows") / F.col("distinct_articles")).alias("overlap_factor"))


def _distinct_posts(posts: DataFrame) -> DataFrame:
    # Rows sharing a post_id are copies from overlapping crawls: keep one.
    return posts.groupBy("post_id", "author").agg(F.min("collected_at").alias("collected_at"))


def author_concentration(posts: DataFrame, top: int = 20) -> DataFrame:
    """The ``top`` authors by distinct posts with their share of all distinct posts."""
    distinct = _distinct_posts(posts)
    per = distinct.groupBy("author").agg(
        F.count("*").alias("n_posts"), F.min("collected_at").alias("first_collected"),
        F.max("collected_at").alias("last_collected"))
    total = distinct.agg(F.count("*").alias("_total"))
    ranked = per.orderBy(F.desc("n_posts"), F.asc("author")).limit(top)
    ranked = ranked.withColumn("_one", F.lit(1)).join(F.broadcast(total.withColumn("_one", F.lit(1))), "_one")
    w = Window.orderBy(F.desc("n_posts"), F.asc("author"))
    return ranked.select(F.row_number().over(w).cast("int").alias("rank"), "author", "n_posts",
                         (F.col("n_posts") / F.col("_total")).alias("share"), "first_collected", "last_collected")


def author_heavy_hitters(posts: DataFrame, min_share: float = 0.01, cut_share: float = 0.0075) -> DataFrame:
    """Authors writing at least ``min_share`` of all distinct posts.

    Exact distinct-post counting needs one shuffle by post_id, and that same
    shuffle yields every author's count, so counts are exact: the second
    aggregate only moves one row per author and partition. Authors are kept
    at ``cut_share``, between the 0.5% floor and the 1% target.
    """
    distinct = _distinct_posts(posts)
    per = distinct.groupBy("author").agg(F.count("*").alias("n_posts_est"))
    total = distinct.agg(F.count("*").alias("n_total"))
    out = per.withColumn("_one", F.lit(1)).join(F.broadcast(total.withColumn("_one", F.lit(1))), "_one")
    out = out.withColumn("share_est", F.col("n_posts_est") / F.col("n_total"))
    return out.where(F.col("share_est") >= cut_share).select("author", "n_posts_est", "share_est", "n_total")


def articles_per_ticker_month(articles: DataFrame) -> DataFrame:
    """Distinct articles per (ticker, UTC month) over the full history.

    The article table already holds one row per (article, ticker), so the
    count of rows is the exact number of distinct articles.
    """
    return articles.groupBy("ticker", F.trunc("date", "month").alias("month")).agg(
        F.count("*").alias("distinct_articles"))


def stale_fill_audit(sides: DataFrame, calendar_days: int = CALENDAR_DAYS) -> DataFrame:
    """Observed, carried and NULL days of the two densified text series, and the longest carried run.

    The calendar is bounded by the study window, so its ordered pass is small.
    """
    out = None
    for series, measure, count in (("twitter", "twitter_sentiment_mean", "twitter_tweet_count"),
                                   ("polygon", "polygon_sentiment_mean", "polygon_article_count")):
        rows = sides.select("date", F.col(measure).alias("m"), F.col(count).alias("c")).withColumn(
            "carried", (F.coalesce(F.col("c"), F.lit(0)) == 0) & F.col("m").isNotNull())
        w = Window.orderBy("date")
        runs = rows.withColumn("_grp", F.sum((~F.col("carried")).cast("int")).over(
            w.rowsBetween(Window.unboundedPreceding, 0)))
        longest = runs.where("carried").groupBy("_grp").count().agg(F.max("count").alias("longest_carried_run"))
        agg = rows.agg(F.count_if(F.col("c") > 0).alias("observed_days"),
                       F.count_if("carried").alias("carried_days"),
                       F.count_if(F.col("m").isNull()).alias("null_days"))
        one = agg.withColumn("_one", F.lit(1)).join(longest.withColumn("_one", F.lit(1)), "_one").select(
            F.lit(series).alias("series"), "observed_days", "carried_days",
            (F.col("carried_days") / float(calendar_days)).alias("carried_share"),
            F.coalesce(F.col("longest_carried_run"), F.lit(0)).cast("bigint").alias("longest_carried_run"),
            "null_days")
        out = one if out is None else out.unionByName(one)
    return out


# ---------------------------------------------------------------- jobs

def article_ticker_overlap_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return article_ticker_overlap(article_days(Tables(spark, data_dir).news_responses))


def author_concentration_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return author_concentration(Tables(spark, data_dir).social_posts)


def approx_author_heavy_hitters_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return author_heavy_hitters(Tables(spark, data_dir).social_posts)


def approx_articles_per_ticker_month_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return articles_per_ticker_month(article_days(Tables(spark, data_dir).news_responses))


def stale_fill_audit_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return stale_fill_audit(daily_sides_of(spark, data_dir))
