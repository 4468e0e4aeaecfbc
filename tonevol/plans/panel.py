"""The ticker-day panel: assembly, quality report, cleaning and overviews."""

from __future__ import annotations

import datetime as _dt
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tonevol import config
from tonevol.functions.dates import calendar
from tonevol.operators.fill import drop_incomplete, forward_fill
from tonevol.plans.market import market_features
from tonevol.plans.sentiment import (lexicon_of, news_sentiment_daily, post_candidates,
                                     scored_articles, scored_articles_of, social_sentiment_daily,
                                     chosen_scores_of)
from tonevol.sources.index_feeds import covid_trend_daily, fear_greed_daily, macro_daily
from tonevol.sources.posts import choose_source, score_posts
from tonevol.session import built, memo
from tonevol.sources.tables import Tables

CALENDAR_DAYS = (config.STUDY_END - config.STUDY_START).days + 1  # Both ends included.


def daily_sides(spark: SparkSession, tables: Tables, start: _dt.date = config.STUDY_START,
                end: _dt.date = config.STUDY_END, scored_news: DataFrame | None = None,
                scored_posts: tuple[str | None, DataFrame | None] | None = None) -> DataFrame:
    """All date-keyed side series on one calendar row per day.

    Every side has at most one row per calendar day, so this table is bounded
    by the calendar length whatever the data volume, and is broadcast to the
    bars in one join instead of five.
    """
    lexicon = lexicon_of(tables)
    cal = calendar(spark, start, end)
    macro = macro_daily(tables.index_levels, start, end)
    covid = covid_trend_daily(spark, tables.search_interest, start, end)
    mood = fear_greed_daily(tables.fear_greed_feed, start, end)
    if scored_posts is None:
        chosen = choose_source(post_candidates(tables), start=start, end=end)
        scored_posts = (chosen[0], score_posts(chosen[1], lexicon)) if chosen else (None, None)
    social = social_sentiment_daily(spark, scored_posts[1], scored_posts[0], start, end)
    if scored_news is None:
        scored_news = scored_articles(tables, lexicon)
    news = news_sentiment_daily(spark, scored_news, start, end)
    sides = cal
    for side in (macro, covid, mood, social, news):
        sides = sides.join(F.broadcast(side), "date", "left")
    return sides


def join_one_row(left: DataFrame, right: DataFrame) -> DataFrame:
    """Side-by-side columns of two single-row aggregates (an equi-join on a constant key)."""
    return left.withColumn("_one", F.lit(1)).join(right.withColumn("_one", F.lit(1)), "_one").drop("_one")


def missing_flags(cols: list[str]) -> F.Column:
    """Names of the NULL columns among ``cols``, in order, comma-joined; 'none' if none."""
    joined = F.concat_ws(",", *[F.when(F.col(c).isNull(), F.lit(c)) for c in cols])
    return F.when(joined == "", "none").otherwise(joined)


def assemble_panel(features: DataFrame, sides: DataFrame) -> DataFrame:
    """Left-join the calendar-bounded side table to every feature row; add aliases and flags."""
    panel = features.join(F.broadcast(sides), "date", "left").withColumns({
        "news_sentiment_mean": F.col("polygon_sentiment_mean"),
        "news_positive_pct": F.col("polygon_positive_pct"),
        "news_negative_pct": F.col("polygon_negative_pct"),
        "news_count": F.col("polygon_article_count"),
    })
    return panel.withColumn("missing_flags", missing_flags(config.CORE_COLUMNS)) \
        .select(*config.PANEL_COLUMNS)


def build_panel(spark: SparkSession, tables: Tables) -> DataFrame:
    """The 33-column panel, one row per (ticker, date) of the market features."""
    return assemble_panel(market_features(tables.price_bars), daily_sides(spark, tables))


def clean_panel(panel: DataFrame) -> DataFrame:
    """Fill market and news gaps within each ticker, drop warm-up rows, dedupe ticker-days.

    Uses the ticker partitioning the feature windows already produced, so the
    fill and the dedupe add no shuffle.
    """
    filled = forward_fill(panel, config.CLEAN_FILL_COLUMNS, keys=["ticker"], order=["date"])
    return drop_incomplete(filled, ["volatility_21d", "parkinson_vol"]).dropDuplicates(["ticker", "date"]).select(*config.PANEL_COLUMNS)


def clean_report(panel: DataFrame) -> DataFrame:
    """Rows in, rows dropped as warm-up, rows dropped as duplicate ticker-days, rows out."""
    warm = F.col("volatility_21d").isNull() | F.col("parkinson_vol").isNull()
    counts = panel.agg(F.count("*").alias("rows_in"), F.count_if(warm).alias("warmup_dropped"))
    kept = panel.where(~warm)
    dups = kept.groupBy("ticker", "date").count().agg(
        F.coalesce(F.sum(F.col("count") - 1), F.lit(0)).alias("duplicates_dropped"))
    return join_one_row(counts, dups).withColumn(
        "rows_out", F.col("rows_in") - F.col("warmup_dropped") - F.col("duplicates_dropped"))


def daily_sides_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """The calendar table of side series of a data folder, built once per session."""
    return memo(spark, data_dir, "daily_sides", lambda: daily_sides(
        spark, Tables(spark, data_dir), scored_news=scored_articles_of(spark, data_dir),
        scored_posts=chosen_scores_of(spark, data_dir)))


def _assembled(spark: SparkSession, data_dir: str) -> DataFrame:
    return assemble_panel(market_features(Tables(spark, data_dir).price_bars), daily_sides_of(spark, data_dir))


def panel_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """The assembled panel of a data folder, built once per session."""
    return memo(spark, data_dir, "panel", lambda: _assembled(spark, data_dir))


def clean_panel_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """The clean panel of a data folder, built once per session.

    It follows from the bars in one go: reading the wide panel back would cost another shuffle of all its columns.
    """
    return memo(spark, data_dir, "clean_panel", lambda: clean_panel(_assembled(spark, data_dir)))


def clean_rows_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """The clean panel for a query of few columns: as built in this session, else not stored, so that Spark derives only those columns."""
    stored = built(spark, data_dir, "clean_panel")
    return clean_panel(build_panel(spark, Tables(spark, data_dir))) if stored is None else stored


# ----------------------------------------------------------- profiles

def null_counts(panel: DataFrame) -> DataFrame:
    """(column_position, column_name, null_count, n_rows) for every panel column, in one pass."""
    aggs = [F.count("*").alias("_n")] + [F.count_if(F.col(c).isNull()).alias(c) for c in panel.columns]
    wide = panel.agg(*aggs)
    stack = ", ".join(f"{i + 1}, '{c}', `{c}`" for i, c in enumerate(panel.columns))
    return wide.selectExpr(
        f"stack({len(panel.columns)}, {stack}) AS (column_position, column_name, null_count)",
        "_n AS n_rows")


def quality_report(panel: DataFrame) -> DataFrame:
    """Missing share of every column with a NULL, rounded to one decimal (half up)."""
    nc = null_counts(panel).where(F.col("null_count") > 0)
    return nc.select(F.col("column_position").cast("int"), "column_name",
                     F.round(F.col("null_count") * 100.0 / F.col("n_rows"), 1).alias("missing_pct"))


def quality_report_text(panel: DataFrame, start: _dt.date = config.STUDY_START,
                        end: _dt.date = config.STUDY_END) -> list[str]:
    """Lines of the saved text report: period, tickers, shape and the missing shares."""
    head = panel.agg(F.count("*").alias("n"),
                     F.array_join(F.array_sort(F.collect_set("ticker")), ", ").alias("t")).first()
    missing = quality_report(panel).orderBy("column_position").collect()
    return [f"ticker-days from {start} until {end}: {head['n']}", f"tickers: {head['t'] or 'none'}",
            f"columns: {len(panel.columns)}, of which {len(missing)} have missing values (percent of rows)",
            *(f"{r['missing_pct']:.1f}\t{r['column_name']}" for r in missing)]


def write_panel(panel: DataFrame, out_dir: str, fmt: str = "parquet") -> str:
    """Write the panel ordered by ticker and date as the newest run under ``out_dir``/panel."""
    from tonevol.outputs import write_run
    path = os.path.join(out_dir, "panel")
    writer = panel.orderBy("ticker", "date").write
    if fmt == "csv":
        return write_run(writer, path, "csv", header=True)
    return write_run(writer, path)


PANEL_SCHEMA = (
    "date DATE, ticker STRING, open DOUBLE, high DOUBLE, low DOUBLE, close DOUBLE, volume BIGINT, "
    "returns DOUBLE, volatility_21d DOUBLE, parkinson_vol DOUBLE, volume_change DOUBLE, "
    "intraday_range DOUBLE, vix DOUBLE, treasury_yield DOUBLE, covid_trend DOUBLE, "
    "fear_greed_value INT, fear_greed_label STRING, fear_greed_numeric DOUBLE, "
    "twitter_sentiment_mean DOUBLE, twitter_sentiment_std DOUBLE, twitter_positive_pct DOUBLE, "
    "twitter_negative_pct DOUBLE, twitter_tweet_count BIGINT, twitter_source STRING, "
    "polygon_sentiment_mean DOUBLE, polygon_positive_pct DOUBLE, polygon_negative_pct DOUBLE, "
    "polygon_article_count BIGINT, news_sentiment_mean DOUBLE, news_positive_pct DOUBLE, "
    "news_negative_pct DOUBLE, news_count BIGINT, missing_flags STRING")


def read_panel(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """Read a written panel back with its schema (dates parsed for CSV).

    ``path`` is a run folder, or the panel folder, whose newest committed run is read.
    """
    from tonevol.outputs import latest_run
    path = latest_run(spark, path) or path
    reader = spark.read.schema(PANEL_SCHEMA)
    return reader.option("header", True).csv(path) if fmt == "csv" else reader.parquet(path)


def write_quality_report(spark: SparkSession, panel: DataFrame, out_dir: str) -> str:
    """Save the quality report as one text file, the newest run under ``out_dir``/quality_report."""
    from tonevol.outputs import write_run
    path = os.path.join(out_dir, "quality_report")
    lines = quality_report_text(panel)
    return write_run(spark.createDataFrame([(x,) for x in lines], "value string").coalesce(1).write, path, "text")


def missing_profile(panel: DataFrame) -> DataFrame:
    """Null count and percent of columns with NULLs, banded at 5% and 50%."""
    nc = null_counts(panel).where(F.col("null_count") > 0)
    pct = F.round(F.col("null_count") * 100.0 / F.col("n_rows"), 2)
    return nc.select("column_name", "null_count", pct.alias("null_pct")).withColumn(
        "band", F.when(F.col("null_pct") > 50, "high").when(F.col("null_pct") > 5, "medium")
        .otherwise("low")).orderBy(F.desc("null_pct"), "column_name")


def preview_rows(panel: DataFrame, benchmark: str = config.BENCHMARK, n: int = 3) -> DataFrame:
    """The first ``n`` benchmark rows that have a realised volatility."""
    return (panel.where((F.col("ticker") == benchmark) & F.col("volatility_21d").isNotNull())
            .orderBy("date").limit(n)
            .select("date", "close", "volatility_21d", "vix", "fear_greed_value", "news_sentiment_mean",
                    "twitter_sentiment_mean", "polygon_sentiment_mean", "missing_flags"))


def source_coverage(panel: DataFrame, social: DataFrame, news: DataFrame,
                    calendar_days: int = CALENDAR_DAYS) -> DataFrame:
    """Non-null share per source column, plus record volume of the two text feeds."""
    cols = ["news_sentiment_mean", "twitter_sentiment_mean", "polygon_sentiment_mean",
            "fear_greed_value", "vix"]
    wide = panel.agg(F.count("*").alias("_n"), *[F.count(c).alias(c) for c in cols])
    stack = ", ".join(f"'{c}', `{c}`" for c in cols)
    cov = wide.selectExpr(f"stack({len(cols)}, {stack}) AS (column_name, nn)", "_n").select(
        "column_name", (F.col("nn") * 100.0 / F.col("_n")).alias("coverage_pct"))

    def volume(df: DataFrame, count_col: str, name: str) -> DataFrame:
        return df.agg(F.sum(count_col).cast("bigint").alias("total_records"),
                      F.count_if(F.col(count_col) > 0).alias("days_covered")).select(
            F.lit(name).alias("column_name"), "total_records", "days_covered",
            (F.col("total_records") / F.lit(float(calendar_days))).alias("records_per_day"))

    vols = volume(social, "twitter_tweet_count", "twitter_sentiment_mean").unionByName(
        volume(news, "polygon_article_count", "polygon_sentiment_mean"))
    return cov.join(F.broadcast(vols), "column_name", "left").select(
        "column_name", "coverage_pct", "total_records", "days_covered", "records_per_day")


def show_build(panel: DataFrame, sides: DataFrame) -> None:
    """Print the first benchmark rows with a volatility and each source's coverage, as a check by eye after a build."""
    preview_rows(panel).show(truncate=False)
    source_coverage(panel, sides, sides).show(truncate=False)


def panel_overview(panel: DataFrame, clean: DataFrame, benchmark: str = config.BENCHMARK) -> DataFrame:
    """Shape, period and tickers of the panel, and counts of the clean panel.

    Distinct sentiment values are counted after rounding to 12 decimals, so
    float noise in equal means does not add values.
    """
    raw = panel.agg(
        F.count("*").alias("n_rows"), F.lit(len(panel.columns)).cast("int").alias("n_columns"),
        F.min("date").alias("min_date"), F.max("date").alias("max_date"),
        F.count_distinct("ticker").alias("n_tickers"),
        F.array_join(F.array_sort(F.collect_set("ticker")), ", ").alias("tickers"))
    cl = clean.agg(
        F.count("*").alias("clean_rows"), F.count_if(F.col("ticker") == benchmark).alias("benchmark_rows"),
        F.count_distinct(F.round("polygon_sentiment_mean", 12)).alias("n_distinct_polygon"),
        F.count_distinct(F.round("twitter_sentiment_mean", 12)).alias("n_distinct_twitter"))
    return join_one_row(raw, cl)


# ---------------------------------------------------------------- jobs

def panel_build_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The assembled 33-column panel (the first-stage output)."""
    return panel_of(spark, data_dir)


def run_panel_build(spark: SparkSession, data_dir: str, out_dir: str, fmt: str = "parquet") -> DataFrame:
    """First stage end to end: write the panel and its quality report; return the written panel."""
    from tonevol.session import materialize
    tables = Tables(spark, data_dir)
    panel = materialize(build_panel(spark, tables))
    path = write_panel(panel, out_dir, fmt)
    write_quality_report(spark, panel, out_dir)
    show_build(panel, daily_sides(spark, tables))
    return read_panel(spark, path, fmt)


def panel_clean_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The clean analysis panel."""
    return clean_panel_of(spark, data_dir)


def panel_quality_report_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing share of each panel column that has NULLs."""
    return quality_report(panel_of(spark, data_dir))


def missing_profile_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ranked missing-value counts of the panel with bands."""
    return missing_profile(panel_of(spark, data_dir))


def preview_rows_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The build's sanity check: first benchmark rows with a volatility."""
    return preview_rows(panel_of(spark, data_dir))


def source_coverage_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Non-null share of each source over the panel and text-feed volumes."""
    sides = daily_sides_of(spark, data_dir)
    return source_coverage(panel_of(spark, data_dir), sides, sides)


def panel_overview_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shape, period, tickers and distinct sentiment values of the panel."""
    return panel_overview(panel_of(spark, data_dir), clean_panel_of(spark, data_dir))


def panel_clean_report_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows dropped from the panel as warm-up and as duplicate ticker-days."""
    return clean_report(panel_of(spark, data_dir))
