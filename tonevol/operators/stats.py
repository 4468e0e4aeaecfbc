"""Descriptive statistics, correlation and two-sample tests as single aggregates."""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tonevol.functions.tails import pearson_t_p


def unpivot(df: DataFrame, cols: Sequence[str], name_col: str = "column_name",
            value_col: str = "value", keep: Sequence[str] = ()) -> DataFrame:
    """Long form (keep..., name, value DOUBLE) of ``cols``; one row per input row and column."""
    typed = df.select(*keep, *[F.col(c).cast("double").alias(c) for c in cols])
    return typed.unpivot(list(keep), list(cols), name_col, value_col)


def clamp_unit(c: Column) -> Column:
    """Clamp to [-1, 1], keeping NULL (Spark's least/greatest skip NULL)."""
    return F.when(c.isNotNull(), F.greatest(F.lit(-1.0), F.least(F.lit(1.0), c)))


class CoMoments:
    """Counts, means and co-moments of all pairs of columns, each over the rows where both are present.

    ``mean[i, j]`` and ``square[i, j]`` are those of column i beside column j. Two such summaries
    of different rows merge into that of both.
    """

    def __init__(self, n: np.ndarray, mean: np.ndarray, square: np.ndarray, cross: np.ndarray):
        self.n, self.mean, self.square, self.cross = n, mean, square, cross

    @classmethod
    def of(cls, values: np.ndarray) -> CoMoments:
        """The summary of a block of rows; a missing value is NaN. Values are taken from the first one of their column."""
        there = ~np.isnan(values)
        first = np.where(there.any(axis=0), values[there.argmax(axis=0), np.arange(values.shape[1])], 0.0)
        shifted, there = np.where(there, values - first, 0.0), there.astype(float)
        n, total = there.T @ there, shifted.T @ there
        mean = total / np.maximum(n, 1)
        return cls(n, first[:, None] + mean, np.maximum((shifted * shifted).T @ there - total * mean, 0.0), shifted.T @ shifted - total * mean.T)

    def merged(self, other: CoMoments) -> CoMoments:
        n = self.n + other.n
        share = other.n / np.maximum(n, 1)
        apart = np.where((self.n > 0) & (other.n > 0), other.mean - self.mean, 0.0)
        mean = np.where(self.n > 0, self.mean + apart * share, other.mean)
        return CoMoments(n, mean, self.square + other.square + apart * apart * self.n * share,
                         self.cross + other.cross + apart * apart.T * self.n * share)


def _summed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    found = None
    for batch in batches:
        if batch.num_rows:
            own = CoMoments.of(np.column_stack([c.to_numpy(zero_copy_only=False).astype(float) for c in batch.columns]))
            found = own if found is None else found.merged(own)
    if found is not None:
        flat = [x.ravel().tolist() for x in (found.n, found.mean, found.square, found.cross)]
        yield pa.record_batch([pa.array([x]) for x in flat], ["n", "mean", "square", "cross"])


def pair_correlations(df: DataFrame, pairs: Sequence[tuple[str, str]], min_n: int = 2) -> DataFrame:
    """One row per (x, y) pair: n and Pearson r over rows where both are non-null.

    Every task sums up its rows in one matrix for all pairs, and only those matrices reach the
    driver. r is NULL when n < ``min_n`` or either variance is 0, never an error.
    """
    cols = list(dict.fromkeys(c for pair in pairs for c in pair))
    sums = df.select(*[F.col(c).cast("double").alias(c) for c in cols]).mapInArrow(
        _summed, "n array<double>, mean array<double>, square array<double>, cross array<double>")
    total = CoMoments(*np.zeros((4, len(cols), len(cols))))
    for row in sums.toLocalIterator():
        total = total.merged(CoMoments(*(np.array(x).reshape(len(cols), -1) for x in row)))
    rows = []
    for x, y in pairs:
        i, j = cols.index(x), cols.index(y)
        spread = math.sqrt(total.square[i, j]) * math.sqrt(total.square[j, i])
        known = total.n[i, j] >= min_n and spread > 0
        rows.append((x, y, int(total.n[i, j]), max(-1.0, min(1.0, float(total.cross[i, j]) / spread)) if known else None))
    return df.sparkSession.createDataFrame(rows, "x string, y string, n bigint, r double")


def correlation_with_p(df: DataFrame, pairs: Sequence[tuple[str, str]]) -> DataFrame:
    """pair_correlations plus the two-sided Student-t p (NULL if n < 3 or r is NULL)."""
    long = pair_correlations(df, pairs, min_n=3)
    return long.withColumn("p", pearson_t_p(F.col("r"), F.col("n")))


def group_moments(df: DataFrame, value_col: str, group_col: str, groups: Sequence[str]) -> DataFrame:
    """One row with n, mean and sample variance of ``value_col`` for each listed group."""
    aggs = []
    for g in groups:
        v = F.when(F.col(group_col) == g, F.col(value_col))
        aggs += [F.count(v).alias(f"n_{g}"), F.avg(v).alias(f"mean_{g}"), F.var_samp(v).alias(f"var_{g}")]
    return df.agg(*aggs)
