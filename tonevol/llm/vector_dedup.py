"""Near-duplicate vectors by sorted projection passes.

Equal vectors are one. Each pass hashes a vector to the signs of random projections,
sorts all vectors by the joined bits and compares every vector with those up to
``WINDOW`` places before it. Verified pairs of all passes are united into groups.
Inside each group all pairs are then counted, in tiles, so the link counts don't
depend on the windows.

How often two vectors at the threshold meet in a window depends on how crowded their
surroundings are. So it is measured first: a bounded sample of ``PROBES`` vectors each gets a
made-up partner at the threshold, and all vectors that sort between the two are counted, in
``TRIALS`` passes. The number of passes then follows: a pair that is linked to nothing else is
missed with a probability of about ``MISSED``, in even and in crowded tables.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tonevol.llm.batches import key_bounds, whole_keys
from tonevol.llm.components import connected_components
from tonevol.session import materialize

WINDOW = 512
TILE = 1024
BITS = 32
MISSED = 1e-6
PROBES = 256
TRIALS = 64


def _matrix(column: pa.Array, kind: str) -> np.ndarray:
    """Unit rows in double precision from equally long binary vectors."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    rows = np.frombuffer(b"".join(column.to_pylist()), dtype=kind).reshape(len(column), -1).astype(np.float64)
    rows /= np.abs(rows).max(axis=1, keepdims=True)
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def _packed(batches: Iterator[pa.RecordBatch], kind: str) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        vectors = [np.asarray(v, dtype=kind).tobytes() for v in batch["vector"].to_pylist()]
        yield pa.record_batch([batch["vec_id"], pa.array([len(v) for v in vectors], pa.int32()),
                               pa.array(vectors, pa.binary())], ["vec_id", "width", "vector"])


def _sort_keys(rows: np.ndarray, number: int) -> np.ndarray:
    """The joined signs of a pass's random projections."""
    planes = np.random.default_rng([number, rows.shape[1]]).standard_normal((rows.shape[1], BITS))
    return (rows @ planes > 0) @ (np.int64(1) << np.arange(BITS)[::-1].astype(np.int64))


def _partners(rows: np.ndarray, cosine: float) -> np.ndarray:
    """A random unit vector at the given cosine for each unit row."""
    aside = np.random.default_rng(7).standard_normal(rows.shape)
    aside -= (aside * rows).sum(axis=1, keepdims=True) * rows
    aside /= np.maximum(np.linalg.norm(aside, axis=1, keepdims=True), 1e-300)
    return cosine * rows + np.sqrt(max(0.0, 1 - cosine ** 2)) * aside


def _between(batches: Iterator[pa.RecordBatch], kind: str, ranges: dict[int, np.ndarray]) -> Iterator[pa.RecordBatch]:
    """How many vectors sort from the lower to the higher of each probe and its partner, by width and trial."""
    counts = {width: np.zeros(r.shape[1:], dtype=np.int64) for width, r in ranges.items()}
    for batch in batches:
        widths = batch["width"].to_numpy()
        for width in set(widths.tolist()) & set(ranges):
            rows = _matrix(batch["vector"].filter(pa.array(widths == width)), kind)
            for trial, (low, high) in enumerate(ranges[width].transpose(1, 0, 2)):
                keys = np.sort(_sort_keys(rows, trial))
                counts[width][trial] += np.searchsorted(keys, high, "right") - np.searchsorted(keys, low)
    for width, found in counts.items():
        trial, probe = np.indices(found.shape).reshape(2, -1)
        yield pa.record_batch([pa.array(np.full(found.size, width)), pa.array(trial), pa.array(probe), pa.array(found.ravel())],
                              ["width", "trial", "probe", "n"])


def pass_count(vectors: DataFrame, kind: str, cosine: float) -> int:
    """Passes after which a pair at the threshold has met in a window, but for ``MISSED``, measured on ``vectors``."""
    probes = vectors.orderBy(F.xxhash64("vec_id"), "vec_id").limit(PROBES).select("width", "vector").toArrow()
    ranges = {}
    for width in set(probes["width"].to_pylist()):
        rows = _matrix(probes["vector"].filter(pa.array(probes["width"].to_numpy() == width)), kind)
        partners = _partners(rows, cosine)
        ends = np.array([[_sort_keys(rows, k), _sort_keys(partners, k)] for k in range(TRIALS)])
        ranges[width] = np.stack([ends.min(axis=1), ends.max(axis=1)])
    met = (vectors.mapInArrow(lambda it: _between(it, kind, ranges), "width long, trial long, probe long, n long")
           .groupBy("width", "trial", "probe").agg(F.sum("n").alias("n"))
           .groupBy("width", "probe").agg(F.count_if(F.col("n") < WINDOW).alias("met")).toArrow()["met"].to_numpy())
    missed = 1 - (met + 1) / (TRIALS + 2)
    passes = 4
    while len(missed) and (missed ** passes).mean() > MISSED:
        passes += 1
    return passes


def _projected(batches: Iterator[pa.RecordBatch], kind: str, passes: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        widths = batch["width"].to_numpy()
        for width in np.unique(widths):
            part = batch.filter(pa.array(widths == width))
            rows = _matrix(part["vector"], kind)
            for k in range(passes):
                keys = _sort_keys(rows, k)
                run = np.full(len(rows), int(width) * 10_000 + k, dtype=np.int64)
                yield pa.record_batch([pa.array(run), pa.array(keys), part["vec_id"], part["vector"]],
                                      ["run", "sort_key", "vec_id", "vector"])


def _window_links(ids: np.ndarray, rows: np.ndarray, start: int, cosine: float) -> list[tuple[int, int]]:
    """Links that join what is linked among rows from ``start`` on and the window before them."""
    links = []
    for at in range(start, len(ids), WINDOW):
        low, high = max(0, at - WINDOW), min(len(ids), at + WINDOW)
        near = rows[at:high] @ rows[low:high].T >= cosine
        near[np.arange(high - at), np.arange(at - low, high - low)] = False
        if not near.any():
            continue
        linked = np.zeros((high - low, high - low), dtype=bool)
        linked[at - low:] = near
        linked |= linked.T
        used = np.flatnonzero(linked.any(axis=1))
        linked = linked[np.ix_(used, used)] | np.eye(len(used), dtype=bool)
        label, before = np.arange(len(used)), None
        while before is None or (label != before).any():
            before = label
            label = np.where(linked, label, len(used)).min(axis=1)
        moved = np.flatnonzero(label != np.arange(len(used)))
        links += zip(ids[low + used[moved]].tolist(), ids[low + used[label[moved]]].tolist())
    return links


def _pass_links(batches: Iterator[pa.RecordBatch], kind: str, cosine: float) -> Iterator[pa.RecordBatch]:
    run, ids, rows = None, np.zeros(0, np.int64), np.zeros((0, 0))
    for batch in batches:
        runs = batch["run"].to_numpy()
        bounds = key_bounds(runs) if len(runs) else [0]
        links: set[tuple[int, int]] = set()
        for a, b in zip(bounds[:-1], bounds[1:]):
            new_ids, new_rows = batch["vec_id"].to_numpy()[a:b], _matrix(batch["vector"].slice(a, b - a), kind)
            start = len(ids) if runs[a] == run else 0
            if start:
                new_ids, new_rows = np.concatenate([ids, new_ids]), np.concatenate([rows, new_rows])
            links.update(_window_links(new_ids, new_rows, start, cosine))
            run, ids, rows = runs[a], new_ids[-WINDOW:], new_rows[-WINDOW:]
        flat = np.array(sorted(links), dtype=np.int64).reshape(-1, 2)
        yield pa.record_batch([pa.array(flat[:, 0].copy()), pa.array(flat[:, 1].copy())], ["a", "b"])


def _tile_counts(batches: Iterator[pa.RecordBatch], kind: str, cosine: float) -> Iterator[pa.RecordBatch]:
    for table in whole_keys(batches, "cell"):
        ids, copies, side = (table[c].to_numpy() for c in ("vec_id", "copies", "side"))
        counts = np.zeros(len(ids), dtype=np.int64)
        bounds = key_bounds(table["cell"].to_numpy())
        for a, b in zip(bounds[:-1], bounds[1:]):
            rows = _matrix(table["vector"].slice(a, b - a), kind)
            left, right = np.flatnonzero(side[a:b] != 1), np.flatnonzero(side[a:b] != 0)
            near = rows[left] @ rows[right].T >= cosine
            if side[a] == 2:
                np.fill_diagonal(near, False)
                counts[a:b] = near @ copies[a:b]
            else:
                counts[a + left] = near @ copies[a + right]
                counts[a + right] = copies[a + left] @ near
        yield pa.record_batch([pa.array(ids), pa.array(counts)], ["vec_id", "links"])


def near_duplicate_vectors(vectors: DataFrame, cosine: float = 0.95) -> DataFrame:
    """Link vectors at a cosine of ``cosine`` or more and return ``vec_id, n_links, component_id, kept``.

    Takes ``vec_id`` (unique) and ``embedding``. ``n_links`` counts the other vectors
    linked directly, copies included; ``component_id`` is the smallest vec_id reachable;
    ``kept`` marks it. A vector that is null, empty or zero, or holds a null or
    non-finite number, is linked with nothing, nor are vectors of different lengths.
    Other columns are ignored.
    """
    kind = "<f8" if "double" in dict(vectors.dtypes)["embedding"] else "<f4"
    every = vectors.select(F.col("vec_id").cast("long").alias("vec_id"), F.col("embedding").alias("vector"))
    finite = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))
    valid = every.where(F.col("vector").isNotNull() & F.forall("vector", finite) & F.exists("vector", lambda x: x != 0))
    packed = materialize(valid.mapInArrow(lambda it: _packed(it, kind), "vec_id long, width int, vector binary"), "vectors")
    firsts = packed.groupBy("vector").agg(F.min("vec_id").alias("first_id"), F.count("*").alias("copies"))
    firsts = materialize(firsts.select(F.col("first_id").alias("vec_id"), "copies", F.length("vector").alias("width"),
                                       "vector"), "vectors")
    passes = pass_count(firsts, kind, cosine)
    order = ["run", "sort_key", "vec_id"]
    links = (firsts.mapInArrow(lambda it: _projected(it, kind, passes), "run long, sort_key long, vec_id long, vector binary")
             .repartitionByRange(*order).sortWithinPartitions(*order)
             .mapInArrow(lambda it: _pass_links(it, kind, cosine), "a long, b long"))
    groups = connected_components(links, "a", "b").withColumnRenamed("node", "vec_id")

    grouped = materialize(firsts.join(groups, "vec_id"), "groups")
    tiles = grouped.groupBy("component").agg(F.ceil(F.count("*") / TILE).cast("int").alias("tiles"))
    own = grouped.join(tiles, "component").withColumn("tile", F.pmod(F.xxhash64("vec_id"), "tiles").cast("int"))
    met = own.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("tiles") - 1))).select(
        F.xxhash64("component", F.least("tile", "other"), F.greatest("tile", "other")).alias("cell"),
        F.when(F.col("tile") == F.col("other"), 2).when(F.col("tile") < F.col("other"), 0).otherwise(1).alias("side"),
        "vec_id", "copies", "vector")
    counts = (met.repartition("cell").sortWithinPartitions("cell", "side")
              .mapInArrow(lambda it: _tile_counts(it, kind, cosine), "vec_id long, links long")
              .groupBy("vec_id").agg(F.sum("links").alias("links")))
    found = firsts.join(groups, "vec_id", "left").join(counts, "vec_id", "left").select(
        "vector", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
        F.coalesce("component", "vec_id").alias("component_id"))
    linked = packed.join(found, "vector").select("vec_id", "n_links", "component_id")
    return every.select("vec_id").join(linked, "vec_id", "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
        F.coalesce("component_id", "vec_id").alias("component_id"),
        (F.coalesce("component_id", "vec_id") == F.col("vec_id")).alias("kept"))


def embedding_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate groups of all ``embeddings`` at a cosine of 0.95."""
    return near_duplicate_vectors(spark.read.parquet(f"{data_dir}/embeddings.parquet"))
