"""Spans of regular expressions in text columns, with Spark's own functions only."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

#: Matches are placed in parts of this many, as each step copies the array that it adds to.
PART = 200
SPAN = "struct<start:int,end:int,value:string>"


def let(value: Column, use: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once for all its uses; an array function evaluates what it closes over for each element."""
    return F.transform(F.array(value), use)[0]


def matches(text: Column, pattern: str) -> Column:
    """All leftmost non-overlapping matches of a pattern that never matches nothing.

    An array of ``start, end, value``; positions count code points, the end is exclusive.
    They follow from the lengths of the matches and of what stands between them.
    """
    none = F.array().cast(f"array<{SPAN}>")

    def add(state: Column, item: Column) -> Column:
        start = state["at"] + F.char_length(item["gap"])
        found = F.struct(start.alias("start"), (start + F.char_length(item["value"])).alias("end"), item["value"].alias("value"))
        return F.struct(found["end"].alias("at"), F.concat(state["found"], F.array(found)).alias("found"))

    def add_all(state: Column, items: Column) -> Column:
        return let(F.aggregate(items, F.struct(state["at"].alias("at"), none.alias("found")), add), lambda done: F.struct(
            done["at"].alias("at"), F.concat(state["parts"], F.array(done["found"])).alias("parts")))

    def placed(values: Column) -> Column:
        gaps = F.slice(F.split(text, pattern, -1), F.lit(1), F.size(values))
        parts = let(F.arrays_zip(gaps.alias("gap"), values.alias("value")), lambda items: F.transform(
            F.sequence(F.lit(1), F.size(items), F.lit(PART)), lambda first: F.slice(items, first, F.lit(PART))))
        return F.aggregate(parts, F.struct(F.lit(0).alias("at"), F.array().cast(f"array<array<{SPAN}>>").alias("parts")),
                           add_all, lambda state: F.flatten(state["parts"]))

    return let(F.regexp_extract_all(text, F.lit(pattern), F.lit(0)),
               lambda values: F.when(F.size(values) > 0, placed(values)).otherwise(none))


def kept(spans: Column, kind: str, test: Callable[[Column], Column] | None = None,
         score: Callable[[Column], Column] | None = None) -> Column:
    """The spans whose value passes the test, as ``start, rank, end, kind, score``.

    ``kind`` is ``rank:name``; the rank orders kinds that start at the same place.
    """
    rank, name = kind.split(":")
    passed = F.filter(spans, lambda s: test(s["value"])) if test else spans
    return F.transform(passed, lambda s: F.struct(
        s["start"].alias("start"), F.lit(int(rank)).alias("rank"), s["end"].alias("end"), F.lit(name).alias("kind"),
        (score(s) if score else F.lit(1.0)).cast("double").alias("score")))


def apart_from(spans: Column, others: Column) -> Column:
    """The spans that overlap none of the others."""
    return F.filter(spans, lambda s: ~F.exists(others, lambda o: (o["start"] < s["end"]) & (s["start"] < o["end"])))


def listed(spans: Column) -> Column:
    """``kind:start:end`` of every span, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def count_of(spans: Column, kind: str) -> Column:
    """The number of spans of a kind."""
    return F.size(F.filter(spans, lambda s: s["kind"] == kind)).cast("long")


def digits(value: Column) -> Column:
    """A value's ASCII digits alone."""
    return F.regexp_replace(value, "[^0-9]", "")
