"""Arrow batches of a sorted partition, regrouped so that no key is cut in two."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa


def slices(batches: Iterator[pa.RecordBatch], rows: int = 1000) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of at most ``rows``, which keeps a task's working arrays small."""
    for batch in batches:
        for at in range(0, batch.num_rows, rows):
            yield batch.slice(at, rows)


def whole_keys(batches: Iterator[pa.RecordBatch], key: str) -> Iterator[pa.Table]:
    """Yield tables that each hold all rows of their keys; the input must be sorted by ``key``.

    The last key of a batch waits for the next one, so memory holds one batch and
    the rows of one key.
    """
    waiting: list[pa.RecordBatch] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        keys = batch[key]
        last = keys[-1].as_py()
        same = np.asarray(keys.to_numpy(zero_copy_only=False) == last)
        cut = int(len(same) - np.argmin(same[::-1])) if not same.all() else 0
        if cut:
            waiting.append(batch.slice(0, cut))
            yield pa.Table.from_batches(waiting)
            waiting = []
        elif waiting and waiting[-1][key][-1].as_py() != last:
            yield pa.Table.from_batches(waiting)
            waiting = []
        waiting.append(batch.slice(cut))
    if waiting:
        yield pa.Table.from_batches(waiting)


def key_bounds(keys: np.ndarray) -> np.ndarray:
    """Start of every run of equal keys, and the end of the last."""
    return np.concatenate([[0], np.flatnonzero(keys[1:] != keys[:-1]) + 1, [len(keys)]])
