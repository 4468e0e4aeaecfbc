"""Nested least-squares fits from one distributed QR factorisation.

Every task reduces its rows to a small triangular matrix, and stacking those gives the
factor of all rows. Unlike sums of squares and products, the factor keeps the accuracy of
the data, so that dependent columns can be told from nearly dependent ones.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

ROWS_AT_ONCE = 100_000


def _reduced(batches: Iterator[pa.RecordBatch], width: int) -> Iterator[pa.RecordBatch]:
    factor = np.zeros((0, width))
    for batch in batches:
        for start in range(0, batch.num_rows, ROWS_AT_ONCE):
            rows = np.column_stack([c.to_numpy(zero_copy_only=False) for c in batch.slice(start, ROWS_AT_ONCE).columns])
            factor = np.linalg.qr(np.vstack([factor, rows]), mode="r")
    yield pa.record_batch([pa.array([factor.ravel().tolist()], pa.list_(pa.float64()))], ["factor"])


def triangular_factor(df: DataFrame, cols: Sequence[str]) -> np.ndarray:
    """The triangular factor of the complete rows of ``cols``, which has at most as many rows as columns.

    Only the factors of the tasks reach the driver, ``len(cols)`` squared numbers each.
    """
    rows = df.select(*[df[c].cast("double").alias(c) for c in cols]).dropna()
    parts = [np.array(r["factor"]).reshape(-1, len(cols)) for r in
             rows.mapInArrow(lambda it: _reduced(it, len(cols)), "factor array<double>").collect()]
    stacked = np.vstack([np.zeros((0, len(cols))), *parts])
    return np.linalg.qr(stacked, mode="r") if len(stacked) else stacked


def residual_squares(factor: np.ndarray, xs: Sequence[int], y: int) -> float | None:
    """Sum of squared residuals of column ``y`` on columns ``xs``; None if those are linearly dependent."""
    scale = np.linalg.norm(factor, axis=0)
    if len(factor) < len(xs) or not scale[list(xs)].all():
        return None
    left = factor[:, list(xs)] / scale[list(xs)]
    size = np.linalg.svd(left, compute_uv=False)
    if size[-1] <= size[0] * 1e-12 * len(xs):
        return None
    basis = np.linalg.qr(left)[0]
    rest = factor[:, y] - basis @ (basis.T @ factor[:, y])
    squares = float(rest @ rest)
    return 0.0 if squares <= 1e-28 * len(factor) * scale[y] ** 2 else squares
