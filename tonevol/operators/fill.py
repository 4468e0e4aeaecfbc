"""Carrying values forward and putting series on a calendar."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from tonevol.operators.ranking import in_ranges


def forward_fill(df: DataFrame, cols: Sequence[str], keys: Sequence[str],
                 order: Sequence[str]) -> DataFrame:
    """Replace each NULL of ``cols`` with the last earlier non-null value of its key.

    Values never cross keys and have no age limit; NULL stays before the first value. A series
    without a key is sorted into ranges, filled in each, and each range's first rows take the
    last value of the ranges before it. Its ``order`` must tell all rows apart.
    """
    if keys:
        return _filled(df, cols, Window.partitionBy(*keys).orderBy(*order))
    ranged = in_ranges(df, order)
    last = ranged.groupBy("_range").agg(*[F.max_by(c, F.when(F.col(c).isNotNull(), F.struct(*order))).alias(f"_last_{c}") for c in cols])
    before = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)  # One row for each range.
    carried = last.select("_range", *[F.last(f"_last_{c}", ignorenulls=True).over(before).alias(f"_last_{c}") for c in cols])
    inside = _filled(ranged, cols, Window.partitionBy("_range").orderBy(*order)).join(carried, "_range")
    return inside.withColumns({c: F.coalesce(c, f"_last_{c}") for c in cols}).select(*df.columns)


def _filled(df: DataFrame, cols: Sequence[str], ordered: WindowSpec) -> DataFrame:
    window = ordered.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return df.withColumns({c: F.last(F.col(c), ignorenulls=True).over(window) for c in cols})


def densify_daily(calendar: DataFrame, daily: DataFrame, fill_cols: Sequence[str],
                  zero_cols: Sequence[str]) -> DataFrame:
    """Put a date-keyed series on the calendar: measures carried forward, counts 0.

    ``daily`` has at most one row per calendar day, so both sides are bounded
    by the calendar, the side is broadcast and one task fills the series.
    """
    joined = calendar.join(F.broadcast(daily), "date", "left")
    filled = _filled(joined, fill_cols, Window.orderBy("date"))
    return filled.withColumns({c: F.coalesce(F.col(c), F.lit(0)).cast("bigint") for c in zero_cols})


def coerce_numeric(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Cast the listed columns that exist to DOUBLE; junk and NaN become NULL."""
    present = [c for c in cols if c in df.columns]
    return df.withColumns({c: F.nanvl(F.col(c).try_cast("double"), F.lit(None).cast("double"))
                           for c in present})


def drop_incomplete(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Drop rows with a NULL in any of ``cols``; NaN is a value here."""
    return df.where(" AND ".join(f"`{c}` IS NOT NULL" for c in cols))
