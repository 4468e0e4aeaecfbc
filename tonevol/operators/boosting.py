"""Gradient-boosted trees of a two-class label, fitted on rows that are spread over tasks.

Tasks keep the training rows in blocks, each value as the number of its bin. For every level of a
tree they return the sums of each bin, from which the next splits are taken, so rows never move
again and what is returned doesn't grow with them. Rows that fit in one task are fitted there, in
one job. As in Spark ML, a tree is fitted to the gradient of the log loss and its leaves hold mean gradients.
"""

from __future__ import annotations

import json
import math
from collections.abc import Callable, Iterator, Sequence
from dataclasses import asdict, dataclass, field

import numpy as np
import pyarrow as pa
from pyspark import RDD, StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

#: Fewer rows than this are not worth another task.
TASK_ROWS = 100_000
#: Blocks are derived from those before them for so many trees, then from the first ones again, which keeps their lineage short.
CHAINED_TREES = 50
#: Rows are dealt to tasks in packs of this many.
PACK_ROWS = 1000
#: Rows whose sums are taken together: they fit in a processor's cache, and their weights' sums are exact.
BLOCK_ROWS = 1 << 16
ONE_ROW = float(1 << 20)


@dataclass
class BoostedTrees:
    """Full binary trees: node k has the children 2k+1 (value up to the threshold) and 2k+2.

    A node that isn't split sends all rows to the left, with an infinite threshold.
    """

    features: list[str]
    split_features: list[list[int]] = field(default_factory=list)
    thresholds: list[list[float]] = field(default_factory=list)
    leaves: list[list[float]] = field(default_factory=list)
    gains: list[list[float]] = field(default_factory=list)

    def probabilities(self, values: np.ndarray) -> np.ndarray:
        """Probability of the label 1 for each column of ``values``, which has one row per feature."""
        margin, rows = np.zeros(values.shape[1]), np.arange(values.shape[1])
        for used, thresholds, leaves in zip(self.split_features, self.thresholds, self.leaves):
            used, thresholds, node = np.array(used), np.array(thresholds), np.zeros(len(rows), dtype=np.int64)
            for _ in range(int(math.log2(len(leaves)))):
                node = 2 * node + 1 + _above(values[used[node], rows], thresholds[node])
            margin += np.array(leaves)[node - len(thresholds)]
        return 1 / (1 + np.exp(-2 * margin))

    def importances(self) -> np.ndarray:
        """Each feature's share of the splits' gains, every tree with the same weight."""
        total = np.zeros(len(self.features))
        for used, gains in zip(self.split_features, self.gains):
            own = np.bincount(used, gains, minlength=len(total))
            total += own / (own.sum() or 1.0)
        return total / (total.sum() or 1.0)

    def to_json(self) -> str:
        return json.dumps(asdict(self))

    @classmethod
    def from_json(cls, text: str) -> BoostedTrees:
        return cls(**json.loads(text))


def _above(values: np.ndarray, thresholds: np.ndarray) -> np.ndarray:
    """Whether a value goes to the right; NaN is above every number."""
    return (values > thresholds) | (np.isnan(values) & (thresholds < np.inf))


def _columns(batch: pa.RecordBatch, n: int) -> np.ndarray:
    return np.array([batch.column(k).to_numpy(zero_copy_only=False) for k in range(n)], dtype=float).reshape(n, batch.num_rows)


#: For each node of a level: the feature it is split by and the last bin that goes to the left.
Split = tuple[np.ndarray, np.ndarray]


@dataclass
class Block:
    """Up to ``BLOCK_ROWS`` training rows: bins by feature and row, labels as -1 and 1, and the sum of all trees so far."""

    number: tuple[int, int]
    bins: np.ndarray
    sign: np.ndarray
    margin: np.ndarray

    def places(self, splits: list[Split], rows: np.ndarray) -> np.ndarray:
        """The node below ``splits`` that each of ``rows`` falls into."""
        node, flat = np.zeros(len(rows), dtype=np.int64), self.bins.reshape(-1)
        for feature, last in splits:
            node = 2 * node + (flat[feature[node] * len(self.sign) + rows] > last[node])
        return node

    def after(self, trees: list[tuple[list[Split], np.ndarray]]) -> Block:
        rows = np.arange(len(self.sign))
        margin = self.margin + sum(leaves[self.places(splits, rows)] for splits, leaves in trees)
        return Block(self.number, self.bins, self.sign, margin.astype(np.float32))

    def sums(self, tree: int, used: np.ndarray, splits: list[Split], side: np.ndarray, share: float, seed: int, width: int) -> np.ndarray:
        """Number of rows and sum of gradients by node, feature and bin, over the child on ``side`` of each node last split."""
        draws = np.random.default_rng([seed, tree, *self.number]).random(len(self.sign), dtype=np.float32)
        rows = np.flatnonzero(draws < share)
        node = self.places(splits, rows)
        if splits:
            mine = np.flatnonzero((node & 1) == side[node >> 1])
            rows, node = rows[mine], node[mine] >> 1
        sign = self.sign[rows].astype(np.float32)
        # The first tree is fitted to the labels themselves.
        target = 4 * sign / (1 + np.exp(2 * sign * self.margin[rows])) if tree else sign
        # One sum gives both the number of rows and their gradients, and features are summed in pairs.
        weight, nodes, cells = ONE_ROW + np.rint(target * 65536.0) / 65536, len(side), width * width
        node *= cells
        out = np.zeros((nodes, len(used) + 1, width))
        for k in range(0, len(used), 2):
            pair = self.bins[used[k]][rows] * np.int64(width)
            if k + 1 < len(used):
                pair += self.bins[used[k + 1]][rows]
            pair += node
            both = np.bincount(pair, weight, nodes * cells).reshape(nodes, width, width)
            out[:, k], out[:, k + 1] = both.sum(axis=2), both.sum(axis=1)
        counts = np.rint(out[:, :len(used)] / ONE_ROW)
        return np.stack([counts, out[:, :len(used)] - counts * ONE_ROW])


def _best_splits(sums: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For each node the feature and last left bin with the largest drop in squared error, and that drop (0: no split)."""
    left = np.cumsum(sums, axis=3)[..., :-1]
    right = sums.sum(axis=3, keepdims=True) - left
    valid = (left[0] > 0) & (right[0] > 0)
    parts = [np.where(valid, side[1] ** 2 / np.maximum(side[0], 1), 0.0) for side in (left, right, left + right)]
    drop = np.where(valid, parts[0] + parts[1] - parts[2], 0.0).reshape(sums.shape[1], -1)
    best = drop.argmax(axis=1)
    gain = drop[np.arange(len(best)), best]
    return *np.divmod(best, left.shape[3]), np.where(gain > 1e-9, gain, 0.0)


def _packed(batches: Iterator[pa.RecordBatch], cuts: list[np.ndarray]) -> Iterator[pa.RecordBatch]:
    """Up to ``PACK_ROWS`` rows as one value: the bins of each feature, then the labels."""
    for batch in batches:
        values = _columns(batch, len(cuts) + 1)
        bins = np.array([*(np.searchsorted(c, v) for c, v in zip(cuts, values)), values[-1]], dtype=np.uint8)
        packs = [bins[:, at: at + PACK_ROWS].tobytes() for at in range(0, batch.num_rows, PACK_ROWS)]
        yield pa.record_batch([pa.array(packs, pa.binary())], ["rows"])


def _task_blocks(number: int, packs: Iterator[bytes], features: int) -> Iterator[Block]:
    """The blocks of one task. Packs are sorted, as they arrive in any order and rows are drawn by place."""
    found = [np.frombuffer(pack, dtype=np.uint8).reshape(features + 1, -1) for pack in sorted(packs) or [b""]]
    for at in range(0, len(found), BLOCK_ROWS // PACK_ROWS):
        values = np.concatenate(found[at: at + BLOCK_ROWS // PACK_ROWS], axis=1)
        yield Block((number, at), values[:-1].copy(), values[-1].astype(np.int8) * 2 - 1, np.zeros(values.shape[1], dtype=np.float32))


def _blocks(data: DataFrame, cuts: list[np.ndarray], tasks: int) -> RDD:
    packs = data.mapInArrow(lambda it: _packed(it, cuts), "rows binary").repartition(tasks)
    return packs.rdd.mapPartitionsWithIndex(lambda number, rows: _task_blocks(number, (bytes(r[0]) for r in rows), len(cuts)))


class TaskRows:
    """Blocks that all lie in the task at hand."""

    def __init__(self, blocks: list[Block]):
        self.blocks = blocks

    def sums(self, of_block: Callable[[Block], np.ndarray]) -> np.ndarray:
        return sum(of_block(block) for block in self.blocks)

    def add(self, tree: tuple[list[Split], np.ndarray]) -> None:
        self.blocks = [block.after([tree]) for block in self.blocks]


class SpreadRows:
    """Blocks that are spread over tasks; each pass over them is a job."""

    def __init__(self, blocks: RDD):
        self.first = self.before = self.blocks = blocks.persist(StorageLevel.MEMORY_AND_DISK)
        self.trees: list[tuple[list[Split], np.ndarray]] = []

    def sums(self, of_block: Callable[[Block], np.ndarray]) -> np.ndarray:
        def of_task(blocks: Iterator[Block]) -> Iterator[np.ndarray]:
            yield sum(of_block(block) for block in blocks).astype(np.float32)
        return np.sum(self.blocks.mapPartitions(of_task).collect(), axis=0, dtype=float)

    def add(self, tree: tuple[list[Split], np.ndarray]) -> None:
        self.trees.append(tree)
        if self.before is not self.first:
            self.before.unpersist()
        self.before, again = self.blocks, len(self.trees) % CHAINED_TREES == 0
        new = list(self.trees) if again else [tree]
        # Computed and kept by the next tree's first pass.
        self.blocks = (self.first if again else self.before).map(lambda b: b.after(new)).persist(StorageLevel.MEMORY_AND_DISK)

    def release(self) -> None:
        for kept in (self.before, self.blocks, self.first):
            kept.unpersist()


def _grown(data: TaskRows | SpreadRows, names: list[str], cuts: list[np.ndarray], rounds: int, depth: int, rate: float,
           row_share: float, feature_share: float, seed: int) -> BoostedTrees:
    model, width = BoostedTrees(names), max(len(c) for c in cuts) + 1
    for tree in range(rounds):
        used = np.sort(np.random.default_rng([seed, tree]).permutation(len(names))[:max(1, round(feature_share * len(names)))])
        splits, gains, thresholds = [], [], []
        sums, side = None, np.zeros(1, dtype=np.int64)
        for level in range(depth):
            part = data.sums(lambda b, s=list(splits), side=side: b.sums(tree, used, s, side, row_share, seed, width))
            if level:
                # Only the smaller child's rows were summed; its sibling has the rest.
                both = np.stack([part, sums - part], axis=2)
                both[:, side == 1] = both[:, side == 1][:, :, ::-1]
                part = both.reshape(2, -1, *part.shape[2:])
            sums = part
            feature, last, gain = _best_splits(sums)
            last = np.where(gain > 0, last, width)
            splits.append((used[feature], last))
            gains += gain.tolist()
            thresholds += [float(cuts[used[f]][b]) if g else math.inf for f, b, g in zip(feature, last, gain)]
            chosen, left = sums[:, np.arange(len(feature)), feature], np.arange(width) <= last[:, None]
            sides = np.stack([np.where(left, chosen, 0).sum(axis=2), np.where(left, 0, chosen).sum(axis=2)], axis=2)
            side = np.argmin(sides[0], axis=1)
        counts, totals = sides.reshape(2, -1)
        leaves = np.where(counts > 0.5, totals / np.maximum(counts, 1), 0.0) * (rate if tree else 1.0)
        data.add((splits, leaves))
        model.split_features.append(np.concatenate([f for f, _ in splits]).tolist())
        model.thresholds.append(thresholds)
        model.leaves.append(leaves.tolist())
        model.gains.append(gains)
    return model


def fit_boosted_trees(train: DataFrame, label: str, features: Sequence[str], rounds: int, depth: int, rate: float,
                      row_share: float = 1.0, feature_share: float = 1.0, seed: int = 42, bins: int = 32) -> BoostedTrees:
    """Fit ``rounds`` trees of the 0/1 column ``label``; each sees its own share of rows and features.

    Split points are about ``bins`` - 1 quantiles of each feature over all rows.
    """
    names = list(features)
    data = train.select(*[F.col(c).cast("double") for c in names], F.col(label).cast("double"))
    cuts = [np.unique(own or [0.0]) for own in data.approxQuantile(names, [k / bins for k in range(1, bins)], 0.002)]
    rows = data.count()
    tasks = max(1, min(math.ceil(rows / TASK_ROWS), data.sparkSession.sparkContext.defaultParallelism))
    blocks, how = _blocks(data, cuts, tasks), (names, cuts, rounds, depth, rate, row_share, feature_share, seed)
    if rows <= TASK_ROWS:
        return BoostedTrees.from_json(blocks.mapPartitions(lambda own: [_grown(TaskRows(list(own)), *how).to_json()]).collect()[0])
    spread = SpreadRows(blocks)
    model = _grown(spread, *how)
    spread.release()
    return model


def _scored(batches: Iterator[pa.RecordBatch], model: BoostedTrees, out_col: str) -> Iterator[pa.RecordBatch]:
    n = len(model.features)
    for batch in batches:
        yield pa.record_batch([*batch.columns[n:], pa.array(model.probabilities(_columns(batch, n)))], [*batch.schema.names[n:], out_col])


def with_probability(rows: DataFrame, model: BoostedTrees, out_col: str) -> DataFrame:
    """Add the model's probability of the label 1 to every row."""
    sent = rows.sparkSession.sparkContext.broadcast(model)
    inputs = [F.col(c).cast("double").alias(f"_in{k}") for k, c in enumerate(model.features)]
    return rows.select(*inputs, "*").mapInArrow(
        lambda it: _scored(it, sent.value, out_col), StructType([*rows.schema, StructField(out_col, DoubleType())]))
