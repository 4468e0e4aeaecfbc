"""Price bars: keep the latest vendor fetch of each (ticker, date)."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tonevol import config
from tonevol.functions.dates import in_window

BAR_FIELDS = ["open", "high", "low", "close", "volume"]


BAR_SCHEMA = ("date DATE, ticker STRING, open DOUBLE, high DOUBLE, low DOUBLE, close DOUBLE, "
              "volume BIGINT, fetched_at TIMESTAMP")


def read_bars(spark, path: str, fmt: str = "parquet", tickers: list[str] | None = None) -> DataFrame:
    """Read landed bars (Parquet, or CSV with a header) with an explicit schema; optionally some tickers."""
    reader = spark.read.schema(BAR_SCHEMA)
    bars = reader.option("header", True).csv(path) if fmt == "csv" else reader.parquet(path)
    return bars.where(F.col("ticker").isin(*tickers)) if tickers else bars


def latest_bars(price_bars: DataFrame, start: _dt.date | None = config.STUDY_START,
                end: _dt.date | None = config.STUDY_END, keep_fetched_at: bool = False) -> DataFrame:
    """One row per (ticker, date): the fields of the fetch with the greatest fetched_at.

    Rows alike in (ticker, date, fetched_at) are copies, so ties do not matter.
    This is an aggregate, not a window, so a key fetched very many times is
    combined map-side before the shuffle. Nulls of the latest fetch are kept.
    """
    bars = price_bars
    if start is not None and end is not None:
        bars = bars.where(in_window(F.col("date"), start, end))
    # One max_by per fixed-width field keeps the aggregate hash-based; rows
    # that tie on fetched_at are copies, so the fields come from one fetch.
    aggs = [F.max_by(F.col(c), F.col("fetched_at")).alias(c) for c in BAR_FIELDS]
    if keep_fetched_at:
        aggs.append(F.max("fetched_at").alias("fetched_at"))
    fields = BAR_FIELDS + (["fetched_at"] if keep_fetched_at else [])
    return bars.groupBy("ticker", "date").agg(*aggs).select("date", "ticker", *fields)
