"""Paired bootstrap of ranking quality: whole-size resamples of distributed rows.

Each replicate draws exactly as many rows as there are, with replacement. The draws are first
shared out among blocks of rows, by a multinomial draw that every task repeats from the same
seed, and then fall on the rows of a block. So no table of draws exists. A row carries its
number of draws for all replicates through one shuffle to its score's range, where running
weights give all replicates' areas under the curve at once.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BLOCK_ROWS = 20_000


def _draws(rows: pa.Table, sizes: np.ndarray, replicates: int, seed: int, models: int) -> pa.Table:
    """Every row of a block once per model, with its number of draws in each replicate."""
    rows = rows.sort_by([(name, "ascending") for name in ("order", "label", *(f"score{m}" for m in range(models)))])
    block = rows["block"][0].as_py()
    shared = np.random.default_rng(seed).multinomial(int(sizes.sum()), sizes / sizes.sum(), size=replicates)[:, block]
    draw = np.random.default_rng([seed, block])
    weights = np.empty((rows.num_rows, replicates), dtype=np.uint32)
    for k, count in enumerate(shared):
        weights[:, k] = np.bincount(draw.integers(rows.num_rows, size=count), minlength=rows.num_rows)
    packed = pa.array([w.tobytes() for w in weights], pa.binary())
    return pa.concat_tables([pa.table(
        [pa.array(np.full(rows.num_rows, m, dtype=np.int32)), rows[f"score{m}"], rows["label"], packed],
        ["model", "score", "label", "weights"]) for m in range(models)])


def _range_areas(batches: Iterator[pa.RecordBatch], replicates: int) -> Iterator[pa.RecordBatch]:
    """For each model in a sorted range: weights of positives and negatives, and of pairs ordered within the range.

    A score's rows may be spread over batches: they count as tied until another score comes.
    """
    sums: dict[int, np.ndarray] = {}
    bounds: dict[int, float] = {}
    last, tied = None, np.zeros((2, replicates))

    def close() -> None:
        if last is not None:
            own = sums[last[0]]
            own[2] += tied[1] * (own[0] + tied[0] / 2)
            own[:2] += tied

    for batch in batches:
        for start in range(0, batch.num_rows, 4096):
            part = batch.slice(start, 4096)
            models, scores, labels = (part[c].to_numpy(zero_copy_only=False) for c in ("model", "score", "label"))
            weights = np.frombuffer(b"".join(part["weights"].to_pylist()), dtype=np.uint32).reshape(-1, replicates)
            cuts = [0, *(np.flatnonzero((models[1:] != models[:-1]) | (scores[1:] != scores[:-1])) + 1).tolist()]
            split = [np.add.reduceat(np.where((labels == side)[:, None], weights, 0).astype(float), cuts) for side in (0, 1)]
            for k, cut in enumerate(cuts):
                group = (int(models[cut]), float(scores[cut]))
                if group != last:
                    close()
                    last, tied = group, np.zeros((2, replicates))
                    sums.setdefault(group[0], np.zeros((3, replicates)))
                    bounds.setdefault(*group)
                tied += (split[0][k], split[1][k])
    close()
    if sums:
        yield pa.record_batch([pa.array(list(sums), pa.int32()), pa.array([bounds[m] for m in sums]),
                               pa.array([s.ravel().tolist() for s in sums.values()], pa.list_(pa.float64()))], ["model", "first", "sums"])


def resampled_areas(scored: DataFrame, label: str, scores: Sequence[str], order: Sequence[str], replicates: int, seed: int) -> np.ndarray:
    """One row per replicate with the area under the curve of each score column; NaN where a class is missing.

    ``order`` names the columns that tell rows apart, so that reruns draw alike. Rows with a null
    label or score are left out. Only per-range sums reach the driver.
    """
    rows = scored.select(F.xxhash64(*order).alias("order"), F.col(label).cast("int").alias("label"),
                         *[F.col(s).cast("double").alias(f"score{m}") for m, s in enumerate(scores)]).dropna()
    blocks = max(1, -(-rows.count() // BLOCK_ROWS))
    rows = rows.withColumn("block", F.pmod("order", F.lit(blocks)).cast("int"))
    sizes = np.zeros(blocks)
    for block, n in rows.groupBy("block").count().collect():
        sizes[block] = n
    if not sizes.any():
        return np.full((replicates, len(scores)), np.nan)
    drawn = rows.groupBy("block").applyInArrow(
        lambda own: _draws(own, sizes, replicates, seed, len(scores)), "model int, score double, label int, weights binary")
    ranges = (drawn.repartitionByRange("model", "score").sortWithinPartitions("model", "score")
              .mapInArrow(lambda it: _range_areas(it, replicates), "model int, first double, sums array<double>").collect())
    areas = np.full((replicates, len(scores)), np.nan)
    for m in range(len(scores)):
        below, above, pairs = np.zeros((3, replicates))
        for _, own in sorted((r["first"], r["sums"]) for r in ranges if r["model"] == m):
            negative, positive, inside = np.array(own).reshape(3, replicates)
            pairs, below, above = pairs + inside + positive * below, below + negative, above + positive
        both = (below > 0) & (above > 0)
        areas[both, m] = pairs[both] / (below[both] * above[both])
    return areas
