"""Market features per ticker from raw bars."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tonevol import config
from tonevol.sources.bars import latest_bars
from tonevol.sources.tables import Tables

FEATURE_COLUMNS = ["date", "ticker", "open", "high", "low", "close", "volume", "returns",
                   "volatility_21d", "parkinson_vol", "volume_change", "intraday_range"]

_PARKINSON_SCALE = 1.0 / math.sqrt(4.0 * math.log(2.0))


def add_market_features(bars: DataFrame, window: int = config.VOL_WINDOW,
                        periods: int = config.PERIODS_PER_YEAR) -> DataFrame:
    """Log returns, rolling realised and Parkinson volatility, volume change, range.

    ``bars`` has one row per (ticker, date). Windows are partitioned by
    ticker: a ticker's history is bounded by the calendar, so one ticker per
    task is bounded too. A rolling value needs all ``window`` terms non-null;
    NULL, zero or missing operands give NULL, never an error or infinity.
    """
    w = Window.partitionBy("ticker").orderBy("date")
    frame = w.rowsBetween(-(window - 1), 0)
    annual = math.sqrt(periods)
    staged = bars.withColumns({
        "returns": F.log(F.try_divide(F.col("close"), F.lag("close").over(w))),
        "_pk": F.abs(F.log(F.try_divide(F.col("high"), F.col("low")))) * _PARKINSON_SCALE,
        "volume_change": F.log(F.try_divide(F.col("volume"), F.lag("volume").over(w))),
        "intraday_range": F.try_divide(F.col("high") - F.col("low"), F.col("close")),
    })
    out = staged.withColumns({
        "volatility_21d": F.when(F.count("returns").over(frame) == window,
                                 F.stddev_samp("returns").over(frame) * annual),
        "parkinson_vol": F.when(F.count("_pk").over(frame) == window,
                                F.avg("_pk").over(frame) * annual),
    })
    return out.select(*FEATURE_COLUMNS)


def market_features(price_bars: DataFrame) -> DataFrame:
    """Features over the latest fetch of each in-window (ticker, date)."""
    bars = latest_bars(price_bars).select(
        "date", "ticker", F.col("open").cast("double"), F.col("high").cast("double"),
        F.col("low").cast("double"), F.col("close").cast("double"), F.col("volume").cast("bigint"))
    return add_market_features(bars)


def write_features(features: DataFrame, path: str) -> str:
    """Store the feature table as a new committed run under ``path`` (the newest run is current)."""
    from tonevol.outputs import write_run
    return write_run(features.write, path)


def market_features_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Market features of every ticker-day in the study window."""
    return market_features(Tables(spark, data_dir).price_bars)
