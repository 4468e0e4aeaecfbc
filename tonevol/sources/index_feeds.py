"""Index closes, weekly search interest and the market-mood feed as daily series."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType, StructField, StructType

from tonevol import config
from tonevol.functions.dates import calendar, in_window, utc_day
from tonevol.operators.fill import forward_fill


def macro_daily(index_levels: DataFrame, start: _dt.date = config.STUDY_START,
                end: _dt.date = config.STUDY_END, vix_series: str = config.VOLATILITY_INDEX,
                yield_series: str = config.TEN_YEAR_YIELD) -> DataFrame:
    """vix and treasury_yield by date: a full outer alignment of the two series.

    One row per in-window date on which either series has a row. Repeated
    rows count once; differing non-null closes resolve to the largest. No fill.
    Written as one aggregate over both series rather than a join of two.
    """
    rows = index_levels.where(F.col("series").isin(vix_series, yield_series)
                              & in_window(F.col("date"), start, end))
    return (rows.groupBy("date").agg(
        F.max(F.when(F.col("series") == vix_series, F.col("close"))).cast("double").alias("vix"),
        F.max(F.when(F.col("series") == yield_series, F.col("close"))).cast("double")
        .alias("treasury_yield"))
        .select("date", "vix", "treasury_yield"))


def covid_trend_daily(spark: SparkSession, search_interest: DataFrame,
                      start: _dt.date = config.STUDY_START, end: _dt.date = config.STUDY_END) -> DataFrame:
    """Weekly search interest carried forward onto the daily calendar (both ends included).

    Per week start the earliest chunk wins (chunks are not rescaled). Days
    before the first in-calendar week get 0. The calendar is bounded by the
    study window, so the single ordered pass over it is small by construction.
    """
    weekly = (search_interest.where(in_window(F.col("date"), start, end, end_inclusive=True))
              .groupBy("date").agg(F.min_by("interest", "chunk_year").cast("double").alias("interest")))
    daily = calendar(spark, start, end).join(F.broadcast(weekly), "date", "left")
    filled = forward_fill(daily, ["interest"], keys=[], order=["date"])
    return filled.select("date", F.coalesce(F.col("interest"), F.lit(0.0)).alias("covid_trend"))


_MOOD_ENTRY = StructType([
    StructField("value", StringType()),
    StructField("value_classification", StringType()),
    StructField("timestamp", StringType()),
])
_MOOD_BODY = StructType([StructField("data", ArrayType(_MOOD_ENTRY))])
_INTEGER = r"^[+-]?[0-9]+$"


def fear_greed_bucket(value: F.Column) -> F.Column:
    """Five-step mood bucket: <=25 -1, <=45 -0.5, <=55 0, <=75 0.5, else 1; NULL stays NULL."""
    return (F.when(value.isNull(), F.lit(None).cast("double"))
            .when(value <= 25, -1.0).when(value <= 45, -0.5).when(value <= 55, 0.0)
            .when(value <= 75, 0.5).otherwise(1.0))


#: The end of the year 9999; larger stamps are in another unit or malformed.
LAST_SECOND = 253_402_300_799


def fear_greed_entries(feed: DataFrame) -> DataFrame:
    """Every entry of every fetch, with validity flags and its payload position.

    Columns: fetched_at, http_status, pos, value, value_classification,
    timestamp, date, fetch_ok, entry_ok.
    """
    parsed = feed.select("fetched_at", "http_status",
                         F.from_json("body", _MOOD_BODY).alias("j"))
    fetch_ok = F.coalesce((F.col("http_status") == 200) & F.col("j.data").isNotNull(), F.lit(False))
    entries = parsed.select(
        "fetched_at", "http_status", fetch_ok.alias("fetch_ok"),
        F.posexplode_outer(F.when(fetch_ok, F.col("j.data"))).alias("pos", "e"))
    ts = F.col("e.timestamp")
    val = F.col("e.value")
    valid_value = F.trim(val).rlike(_INTEGER)
    seconds = F.trim(ts).try_cast("bigint")
    valid_ts = F.trim(ts).rlike(_INTEGER) & F.coalesce(seconds.between(0, LAST_SECOND), F.lit(False))
    return entries.select(
        "fetched_at", "http_status", "fetch_ok", "pos",
        val.alias("value"), F.col("e.value_classification").alias("value_classification"),
        ts.alias("timestamp"),
        F.when(valid_ts, utc_day(F.timestamp_seconds(seconds)))
        .alias("date"),
        F.coalesce(F.col("fetch_ok") & F.col("e").isNotNull() & valid_value & valid_ts
                   & F.col("e.value_classification").isNotNull(), F.lit(False)).alias("entry_ok"),
    )


def fear_greed_daily(feed: DataFrame, start: _dt.date = config.STUDY_START,
                     end: _dt.date = config.STUDY_END) -> DataFrame:
    """One validated mood value per day: latest fetch wins, then first in payload order.

    The choice is an aggregate (max_by on (fetched_at, -position)), so a day
    listed in thousands of overlapping fetches is combined map-side.
    """
    valid = fear_greed_entries(feed).where("entry_ok")
    pick = F.max_by(F.struct(F.col("value"), F.col("value_classification")),
                    F.struct(F.col("fetched_at"), (-F.col("pos")).alias("p")))
    daily = (valid.where(in_window(F.col("date"), start, end))
             .groupBy("date").agg(pick.alias("v")))
    value = F.trim(F.col("v.value")).try_cast("int")
    return daily.select(
        "date", value.alias("fear_greed_value"),
        F.lower(F.col("v.value_classification")).alias("fear_greed_label"),
        fear_greed_bucket(value).alias("fear_greed_numeric"))


def fear_greed_quarantine(feed: DataFrame) -> DataFrame:
    """Failed fetches and invalid entries, with their fetch time and the reason."""
    entries = fear_greed_entries(feed)
    return (entries.where(~F.col("entry_ok"))
            .select("fetched_at", "http_status", "pos", "value", "value_classification", "timestamp",
                    F.when(~F.col("fetch_ok"), "failed_fetch").otherwise("invalid_entry")
                    .alias("reason"))
            .dropDuplicates(["fetched_at", "reason", "pos"]))


def fear_greed_duplicates(feed: DataFrame, start: _dt.date = config.STUDY_START,
                          end: _dt.date = config.STUDY_END) -> DataFrame:
    """How many valid entries were dropped as repeats of an already-covered day."""
    valid = fear_greed_entries(feed).where("entry_ok").where(in_window(F.col("date"), start, end))
    return valid.agg(F.count("*").alias("valid_entries"),
                     F.count_distinct("date").alias("days")) \
        .withColumn("duplicates_dropped", F.col("valid_entries") - F.col("days"))
