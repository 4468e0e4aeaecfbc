"""Date parsing and calendars.

All parsing happens in the JVM with built-in expressions. Results do not
depend on the session time zone: text without a zone is read as UTC by
giving it an explicit 'Z', and a day is taken from the instant's epoch
microseconds.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# A calendar day, YYYY-MM-DD.
_DAY = r"\d{4}-\d{2}-\d{2}"
# Clock time with optional fractional seconds.
_CLOCK = r"\d{2}:\d{2}(:\d{2}(\.\d{1,9})?)?"
# Zone designator: Z or a numeric offset.
_ZONE = r"(Z|[+-]\d{2}(:?\d{2})?)"

ISO_INSTANT = rf"^{_DAY}T{_CLOCK}{_ZONE}$"
ISO_LOCAL_OR_INSTANT = rf"^{_DAY}([T ]{_CLOCK}{_ZONE}?)?$"
# The classic social-feed format, e.g. 'Thu Mar 04 13:22:05 +0000 2021'.
FEED_STAMP = r"^[A-Z][a-z]{2} [A-Z][a-z]{2} \d{2} \d{2}:\d{2}:\d{2} [+-]\d{4} \d{4}$"


def parse_instant(col: Column | str) -> Column:
    """ISO-8601 instant with Z or a numeric offset (fractions allowed) -> TIMESTAMP.

    Anything else, including a local time without a zone, gives NULL.
    """
    c = F.trim(F.col(col) if isinstance(col, str) else col)
    return F.when(c.rlike(ISO_INSTANT), c.try_cast("timestamp"))


def parse_post_time(col: Column | str) -> Column:
    """A day, an ISO-8601 time (zone optional, none meaning UTC) or a feed stamp.

    Returns TIMESTAMP; unparseable text gives NULL.
    """
    c = F.trim(F.col(col) if isinstance(col, str) else col)
    zoned = c.rlike(rf"{_ZONE}$") & c.rlike(r"T|\s")
    as_utc = (F.when(c.rlike(rf"^{_DAY}$"), F.concat(c, F.lit("T00:00:00Z")))
              .when(zoned, c)
              .otherwise(F.concat(F.regexp_replace(c, " ", "T"), F.lit("Z"))))
    iso = F.when(c.rlike(ISO_LOCAL_OR_INSTANT), as_utc.try_cast("timestamp"))
    stamp = F.when(
        c.rlike(FEED_STAMP),
        F.try_to_timestamp(F.substring(c, 5, 64), F.lit("MMM dd HH:mm:ss Z yyyy")),
    )
    return F.coalesce(iso, stamp)


def utc_day(ts: Column) -> Column:
    """The UTC calendar day of an instant, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(86_400_000_000)).cast("int"))


def calendar(spark: SparkSession, start: _dt.date, end: _dt.date) -> DataFrame:
    """One row per calendar day from start to end, both included."""
    return spark.range(1).select(
        F.explode(F.sequence(F.lit(start), F.lit(end), F.expr("INTERVAL 1 DAY"))).alias("date")
    )


def in_window(date_col: Column, start: _dt.date, end: _dt.date, end_inclusive: bool = False) -> Column:
    """start <= date < end (or <= end when end_inclusive)."""
    upper = date_col <= F.lit(end) if end_inclusive else date_col < F.lit(end)
    return (date_col >= F.lit(start)) & upper
