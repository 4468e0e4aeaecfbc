"""Daily news and social sentiment kept current from streamed raw files.

Both streams deduplicate in Structured Streaming state (RocksDB when the
session chooses it), aggregate per day in update mode, and write each
micro-batch's changed days to a daily table keyed by date, so a replay after
a restart neither loses nor double counts rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tonevol import config
from tonevol.functions.dates import in_window, parse_instant, parse_post_time, utc_day
from tonevol.functions.sentiment import Lexicon, score_texts
from tonevol.sources.news import _PAGE
from tonevol.sources.posts import label_score
from tonevol.streaming.changes import ChangeLog

NEWS_SCHEMA = ("response_id bigint, request_ticker string, page_no int, fetched_at timestamp, "
               "http_status int, body string")
POSTS_SCHEMA = ("post_id bigint, created_at string, author string, tweet string, sentiment string, "
                "collected_at timestamp")
T = config.POLARITY_THRESHOLD


def news_article_stream(spark: SparkSession, landing: str, lexicon: Lexicon, files_per_batch: int = 1000) -> DataFrame:
    """Streamed article rows (one per article and ticker after the stateful dedupe), scored."""
    raw = spark.readStream.schema(NEWS_SCHEMA).option("maxFilesPerTrigger", files_per_batch).parquet(landing)
    items = raw.where(F.col("http_status") == 200).select(
        F.col("request_ticker").alias("ticker"),
        F.posexplode(F.from_json("body", _PAGE)["results"]).alias("pos", "a"))
    items = items.select("ticker", F.col("a.id").alias("article_id"),
                         parse_instant(F.col("a.published_utc")).alias("published_at"),
                         F.concat(F.coalesce(F.col("a.title"), F.lit("")), F.lit(" "),
                                  F.coalesce(F.col("a.description"), F.lit(""))).alias("text"))
    items = items.where(F.col("published_at").isNotNull() & F.col("article_id").isNotNull())
    unique = items.dropDuplicates(["article_id", "ticker"])
    return score_texts(unique.withColumn("date", utc_day(F.col("published_at"))), "text", lexicon)


def start_news_daily_stream(spark: SparkSession, landing: str, lexicon: Lexicon, state_root: str,
                            checkpoint: str):
    """Keep pooled daily news sentiment current as response files land."""
    scored = news_article_stream(spark, landing, lexicon).where(
        in_window(F.col("date"), config.STUDY_START, config.STUDY_END, end_inclusive=True))
    daily = scored.groupBy("date").agg(
        F.avg("score").alias("polygon_sentiment_mean"),
        F.avg((F.col("score") > T).cast("int")).alias("polygon_positive_pct"),
        F.avg((F.col("score") < -T).cast("int")).alias("polygon_negative_pct"),
        F.count("score").alias("polygon_article_count"))
    days = ChangeLog(spark, f"{state_root}/news_daily")

    def apply(batch: DataFrame, batch_id: int) -> None:
        rows = batch.select("date", "polygon_sentiment_mean", "polygon_positive_pct", "polygon_negative_pct",
                            "polygon_article_count")
        days.append(f"{batch_id:010d}", lambda: rows)

    return daily.writeStream.outputMode("update").foreachBatch(apply) \
        .option("checkpointLocation", checkpoint).start()


def start_news_quarantine_stream(spark: SparkSession, landing: str, out_dir: str, checkpoint: str, files_per_batch: int = 1000):
    """Append failed responses, bodies that don't parse and undated items to a quarantine folder (exactly once per file)."""
    raw = spark.readStream.schema(NEWS_SCHEMA).option("maxFilesPerTrigger", files_per_batch).parquet(landing)
    pages = raw.withColumn("items", F.when(F.col("http_status") == 200, F.from_json("body", _PAGE)["results"]))
    failed = F.when(F.col("items").isNull(), F.array(F.struct(F.lit(None).cast("string").alias("article_id"), F.when(
        F.col("http_status") != 200, "http_status").otherwise("unparseable_body").alias("reason"))))
    undated = F.filter(F.transform("items", lambda a: F.struct(a["id"].alias("article_id"), F.when(a["id"].isNull(), "missing_id").when(
        parse_instant(a["published_utc"]).isNull(), "unparseable_published_utc").alias("reason"))), lambda x: x["reason"].isNotNull())
    bad = pages.select("response_id", "request_ticker", "page_no", "fetched_at", "http_status", F.inline(F.coalesce(failed, undated)))
    return bad.writeStream.format("parquet").option("path", out_dir) \
        .option("checkpointLocation", checkpoint).start()


def post_score_stream(spark: SparkSession, landing: str, lexicon: Lexicon, files_per_batch: int = 1000) -> DataFrame:
    """Streamed posts with a parseable in-window creation day, one per post_id, scored."""
    raw = spark.readStream.schema(POSTS_SCHEMA).option("maxFilesPerTrigger", files_per_batch).parquet(landing)
    rows = raw.select("post_id", utc_day(parse_post_time(F.col("created_at"))).alias("date"),
                      F.col("tweet").alias("text"), F.col("sentiment").alias("label"))
    rows = rows.where(F.col("date").isNotNull() & in_window(F.col("date"), config.STUDY_START, config.STUDY_END))
    unique = rows.dropDuplicates(["post_id"])
    staged = unique.withColumn("_ls", label_score(F.col("label"))).withColumn(
        "_t", F.when(F.col("_ls").isNull(), F.col("text")))
    scored = score_texts(staged, "_t", lexicon, out_col="_ts")
    return scored.withColumn("score", F.coalesce("_ls", "_ts")).drop("_ls", "_t", "_ts")


def start_posts_daily_stream(spark: SparkSession, landing: str, lexicon: Lexicon, state_root: str,
                             checkpoint: str):
    """Keep daily social sentiment current as post files land; late posts count in their day."""
    daily = post_score_stream(spark, landing, lexicon).groupBy("date").agg(
        F.avg("score").alias("mean_score"), F.stddev_samp("score").alias("std_score"),
        F.avg((F.col("score") > T).cast("int")).alias("positive_pct"),
        F.avg((F.col("score") < -T).cast("int")).alias("negative_pct"), F.count("score").alias("n_posts"))
    days = ChangeLog(spark, f"{state_root}/posts_daily")

    def apply(batch: DataFrame, batch_id: int) -> None:
        rows = batch.select("date", "mean_score", "std_score", "positive_pct", "negative_pct", "n_posts")
        days.append(f"{batch_id:010d}", lambda: rows)

    return daily.writeStream.outputMode("update").foreachBatch(apply) \
        .option("checkpointLocation", checkpoint).start()


def stored_daily(spark: SparkSession, state_root: str, name: str) -> DataFrame | None:
    return ChangeLog(spark, f"{state_root}/{name}").read(["date"])
