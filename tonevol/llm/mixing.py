"""Mix sources to target weights by exact budgets on hash-random order.

Every document gets a hash-random key. Within its source, documents are sorted by key in
ranges, and running sums of their words place each one against the source's budget. A
source whose budget is over its size repeats in whole epochs before the last, cut one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tonevol.session import materialize

WORD = r"[^\x20\x09-\x0D]+"
WEIGHTS = (5, 2, 1)
RANGE_ROWS = 5000


def repeating_weights(sources: DataFrame, weights: tuple[float, ...] = WEIGHTS) -> DataFrame:
    """Weigh the sources of ``source, source_size`` by the given weights, in code-point order with null last."""
    position = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    return sources.withColumn("weight", F.element_at(
        F.array(*[F.lit(float(w)) for w in weights]), (position % len(weights) + 1).cast("int")))


def source_targets(sources: DataFrame, share: float = 1.5, epochs: float = 2.0) -> DataFrame:
    """Add ``target`` to ``source, source_size, weight``: its words in the mix.

    The targets share ``share`` times all words by weight. None is over ``epochs`` times
    its source's size; what is above goes to the others by weight. With sources in order of
    the level at which they fill up, that level is where the rest first suffices for none more.
    """
    by_level = Window.orderBy("full_at", F.col("source").asc_nulls_last())
    everything = Window.partitionBy()
    ranked = (sources.withColumn("most", epochs * F.col("source_size"))
              .withColumn("full_at", F.col("most") / F.col("weight"))
              .withColumn("filled", F.coalesce(F.sum("most").over(by_level.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0)))
              .withColumn("open_weight", F.sum("weight").over(by_level.rowsBetween(Window.currentRow, Window.unboundedFollowing)))
              .withColumn("level", (share * F.sum("source_size").over(everything) - F.col("filled")) / F.col("open_weight")))
    level = F.min_by(F.when(F.col("full_at") > F.col("level"), F.col("level")),
                     F.when(F.col("full_at") > F.col("level"), F.col("full_at"))).over(everything)
    return (ranked.withColumn("common_level", level)
            .select("source", "source_size", "weight",
                    F.least("most", F.coalesce(F.col("common_level") * F.col("weight"), "most")).alias("target")))


def mixed_sizes(docs: DataFrame, share: float = 1.5, epochs: float = 2.0, seed: int = 7,
                row_key: str | None = None) -> DataFrame:
    """Return ``doc_id, source, size, source_size, target, taken`` for every document.

    ``size`` is the number of words (runs of characters other than ASCII white space; a
    null text has none). ``taken`` is how many of them the mix takes, repeats counted: the
    sum over a source is its rounded target, so at most one document of it is taken in
    part. A null source is one source. An empty table gives an empty result, and so does
    a reordered table the same one; repeated rows count one by one. ``row_key`` names a column
    that tells rows with equal or no doc_id apart; the result has it, too.
    """
    keys = [row_key] if row_key else []
    drawn = F.when(F.col("doc_id").isNull(), F.xxhash64("text", F.lit(seed))).otherwise(F.xxhash64("doc_id", F.lit(seed)))
    sized = materialize(docs.select(
        *keys, "doc_id", "source", F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long").alias("size"),
        (drawn / F.lit(2.0 ** 64) + 0.5).alias("key")), "sizes")
    sources = sized.groupBy("source").agg(F.sum("size").alias("source_size"), F.count("*").alias("n"))
    targets = source_targets(repeating_weights(sources), share, epochs).join(
        sources.select(F.col("source").alias("of"), "n"), F.col("source").eqNullSafe(F.col("of"))).drop("of")
    targets = materialize(targets, "targets")
    placed = sized.join(targets.withColumnRenamed("source", "of"), F.col("source").eqNullSafe(F.col("of"))).drop("of")
    placed = placed.withColumn("range", F.floor(F.col("key") * F.ceil(F.col("n") / RANGE_ROWS)))
    earlier = Window.partitionBy("source").orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    ranges = (placed.groupBy("source", "range").agg(F.sum("size").alias("words"))
              .select(F.col("source").alias("of"), F.col("range").alias("in_range"),
                      F.coalesce(F.sum("words").over(earlier), F.lit(0)).alias("words_before")))
    inside = Window.partitionBy("source", "range").orderBy("key", "doc_id", "size", *keys).rowsBetween(Window.unboundedPreceding, -1)
    before = F.coalesce(F.sum("size").over(inside), F.lit(0)) + F.col("words_before")
    budget = F.round("target").cast("long")
    whole = F.when(F.col("source_size") > 0, F.floor(budget / F.col("source_size"))).otherwise(0).cast("long")
    left = budget - whole * F.col("source_size") - F.col("before")
    return (placed.join(ranges, F.col("source").eqNullSafe(F.col("of")) & (F.col("range") == F.col("in_range")))
            .withColumn("before", before)
            .select(*keys, "doc_id", "source", "size", "source_size", "target",
                    (whole * F.col("size") + F.greatest(F.lit(0), F.least("size", left))).cast("long").alias("taken")))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of each of the ``documents`` a mix by source weights takes."""
    return mixed_sizes(spark.read.parquet(f"{data_dir}/documents.parquet")).select(
        "doc_id", "size", "source_size", "target", "taken")
