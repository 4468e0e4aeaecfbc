"""Connected components of a link table, by alternating star contractions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tonevol.session import materialize


def _state(links: DataFrame) -> tuple[int, int]:
    row = links.agg(F.count("*").alias("n"), F.sum(F.xxhash64("hi", "lo") % 1_000_003).alias("s")).first()
    return row["n"], row["s"] or 0


def connected_components(links: DataFrame, left: str, right: str) -> DataFrame:
    """Return ``node, component`` for every node in a link; component is the smallest node reachable.

    Each pass hangs every node's larger neighbours, then its smaller ones, on the
    smallest neighbour, until the links form stars. A pass aggregates minima before
    it joins them back, so a node with very many links is never gathered in one task,
    and writes its links to the shared checkpoint folder. Null ends and self-links
    are ignored; an empty table gives an empty result.
    """
    stars = materialize(
        links.select(F.greatest(left, right).alias("hi"), F.least(left, right).alias("lo"))
        .where(F.col(left).isNotNull() & F.col(right).isNotNull() & (F.col(left) != F.col(right))).distinct(), "links")
    before = _state(stars)
    while before[0]:
        both = stars.select(F.col("hi").alias("u"), F.col("lo").alias("v")).union(stars.select("lo", "hi"))
        least = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
        hung = both.where("v > u").join(least, "u").select(F.col("v").alias("hi"), F.col("m").alias("lo")).distinct()
        lowest = hung.groupBy("hi").agg(F.min("lo").alias("m"))
        moved = hung.join(lowest, "hi").where("lo != m").select(F.col("lo").alias("hi"), F.col("m").alias("lo"))
        stars = materialize(moved.union(lowest).distinct(), "links")
        after = _state(stars)
        if after == before:
            break
        before = after
    return (stars.select(F.col("hi").alias("node"), F.col("lo").alias("component"))
            .union(stars.select("lo", "lo").distinct()))
