"""Jobs over the index, search-interest and market-mood feeds."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tonevol.sources.index_feeds import (covid_trend_daily, fear_greed_daily, fear_greed_duplicates,
                                         fear_greed_quarantine, macro_daily)
from tonevol.sources.tables import Tables


def macro_daily_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """vix and treasury_yield per in-window date, aligned by a full outer merge."""
    return macro_daily(Tables(spark, data_dir).index_levels)


def covid_trend_daily_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weekly search interest carried onto the daily calendar."""
    return covid_trend_daily(spark, Tables(spark, data_dir).search_interest)


def fear_greed_daily_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """One validated market-mood value, label and bucket per day."""
    return fear_greed_daily(Tables(spark, data_dir).fear_greed_feed)


def fear_greed_quarantine_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Failed fetches and invalid mood entries with their fetch time."""
    return fear_greed_quarantine(Tables(spark, data_dir).fear_greed_feed)


def fear_greed_duplicates_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count of valid entries dropped because their day was already covered."""
    return fear_greed_duplicates(Tables(spark, data_dir).fear_greed_feed)
