"""Bars as they land: every key's latest fetch, and features that follow it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tonevol import config
from tonevol.functions.dates import in_window
from tonevol.plans.market import FEATURE_COLUMNS, add_market_features
from tonevol.streaming.changes import SEQUENCE, ChangeLog, changed_rows, newest_rows

BAR_SCHEMA = ("date date, ticker string, open double, high double, low double, close double, "
              "volume bigint, fetched_at timestamp")
BAR_COLUMNS = [c.split()[0] for c in BAR_SCHEMA.split(", ")]
BAR_KEYS = ["ticker", "date"]


def stored_bars(log: ChangeLog) -> DataFrame | None:
    """The latest fetch of every bar, whatever the order in which the fetches landed."""
    rows = log.changes()
    return None if rows is None else newest_rows(rows.drop(SEQUENCE), BAR_KEYS, ["fetched_at"])


def merge_bars(log: ChangeLog, fetches: DataFrame, batch: str) -> DataFrame:
    """Add a batch of bar fetches and return the bar table. All eight columns are kept unchanged, nulls included."""
    log.append(batch, lambda: newest_rows(fetches.select(*BAR_COLUMNS), BAR_KEYS, ["fetched_at"]))
    return stored_bars(log)


def refresh_features(features: ChangeLog, bars: DataFrame, tickers: DataFrame, batch: str) -> DataFrame:
    """Recompute the features of the given tickers and add the rows that changed; return those.

    A late or corrected bar changes its own row and the windows after it. A ticker's history
    is bounded by the calendar, so it is recomputed whole.
    """
    def changed() -> DataFrame:
        touched = tickers.select("ticker").distinct()
        own = bars.where(in_window(F.col("date"), config.STUDY_START, config.STUDY_END)).join(touched, "ticker", "left_semi")
        fresh = add_market_features(own.select("date", "ticker", "open", "high", "low", "close", "volume"))
        stored = features.read(BAR_KEYS)
        return changed_rows(fresh, None if stored is None else stored.join(touched, "ticker", "left_semi")).select(*FEATURE_COLUMNS)
    return features.append(batch, changed)


def start_bar_feature_stream(spark: SparkSession, landing: str, state_root: str, checkpoint: str, files_per_batch: int = 1000):
    """Stream bar files from ``landing``; each micro-batch merges bars and refreshes features.

    The stream's offsets live in ``checkpoint``, and both tables know their batches, so after a
    restart nothing is lost or applied twice.
    """
    bars, features = ChangeLog(spark, f"{state_root}/bars"), ChangeLog(spark, f"{state_root}/features")

    def apply(rows: DataFrame, number: int) -> None:
        batch = f"{number:010d}"
        refresh_features(features, merge_bars(bars, rows, batch), rows.select("ticker"), batch)

    stream = spark.readStream.schema(BAR_SCHEMA).option("maxFilesPerTrigger", files_per_batch).parquet(landing)
    return stream.writeStream.foreachBatch(apply).option("checkpointLocation", checkpoint).start()


def stored_features(spark: SparkSession, state_root: str) -> DataFrame | None:
    """The streamed features of every bar: its close, returns and volatilities."""
    stored = ChangeLog(spark, f"{state_root}/features").read(BAR_KEYS)
    return None if stored is None else stored.select(
        "date", "ticker", "close", "returns", "volatility_21d", "parkinson_vol", "volume_change", "intraday_range")
