"""Jaccard join of documents on word shingles through an index of group counts.

1. Every document becomes its set of distinct five-word shingles. Equal sets are
   one text; their documents are linked without a comparison.
2. The shingles are hashed into ``GROUPS`` groups and counted: a text is a point.
   The summed coordinate minima of two points bound their sets' overlap from above.
3. Texts meet in blocks, one for each shingle of a sketch. Blocks that hold many
   texts are dealt out in cells of ``CELL`` points. Only texts that share a block
   with others get their points attached.
4. In a cell, the points are packed by size into leaves with coordinate maxima.
   Leaves, then points, whose bound is below the needed overlap are passed over.
   The pairs left are verified on the whole sets, made anew from the packed texts,
   which travel once for each pair.

A first pass takes the ``FIRST`` fullest blocks of each text and links each point to the
first one of its cell that it may match, so a group of n near copies costs about n
comparisons. A second pass takes all blocks and compares what is still in different
components. There, blocks are split by size too: linked sets lie in the same size class
or in neighbouring ones.

The sketch is a text's shingles with the lowest hashes: up to ``SKETCH`` of those
that are not common, and as many common ones where these are over a third of the set.
At most 0.375 of the union of the first part (0.2 of the second) isn't shared by two
linked texts, so a link between sets too large to be sketched whole is missed with a
probability below 0.375 ** 20, about 3e-9, and one between small sets never.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tonevol.llm.batches import key_bounds, slices, whole_keys
from tonevol.llm.components import connected_components
from tonevol.llm.words import mix, shingle_sets
from tonevol.session import materialize

GROUPS = 256
SKETCH = 20
CELL = 1000
LEAF = 16
COMMON = 1000
FIRST = 5
#: Texts that are compared with one head in one task.
MEMBERS = 100
#: Up to this many pairs to verify (about 100 MB) go to every task; for more, the texts are joined to them by a shuffle.
BROADCAST_PAIRS = 500_000


def _frequent(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sets = shingle_sets(batch["text"], size)
        if sets:
            values, counts = np.unique(np.concatenate(sets), return_counts=True)
            keep = counts > max(1, len(sets) // (4 * COMMON))
            yield pa.record_batch([pa.array(values[keep].view(np.int64)), pa.array(counts[keep])], ["shingle", "n"])


def common_shingles(docs: DataFrame, size: int = 5) -> np.ndarray:
    """Hashes of the shingles that over one text in ``COMMON`` holds, ascending.

    There are at most ``COMMON`` times the mean set size of them, whatever the number
    of texts. The list only orders the shingles of a sketch.
    """
    counted = docs.select("text").mapInArrow(lambda it: _frequent(it, size), "shingle long, n long")
    total = docs.count()
    rows = (counted.groupBy("shingle").agg(F.sum("n").alias("n"))
            .where(F.col("n") > max(20, total // COMMON)).select("shingle").toArrow())
    return np.sort(rows["shingle"].to_numpy().view(np.uint64))


def _sketch(values: np.ndarray, common: np.ndarray) -> np.ndarray:
    rare, often = values[~common], values[common]
    sketch = rare[: min(SKETCH, 2 * len(rare) // 5 + 1)]
    if 2 * len(often) > len(rare):
        sketch = np.concatenate([sketch, often[: min(SKETCH, len(often) // 5 + 1)]])
    return sketch


def _packed_counts(counts: np.ndarray) -> list[bytes]:
    """Each row in the narrowest of 1, 2 or 4 bytes a number."""
    tops = counts.max(axis=1, initial=0)
    return [row.astype(np.uint8 if top < 1 << 8 else np.uint16 if top < 1 << 16 else np.uint32).tobytes()
            for row, top in zip(counts, tops)]


def _unpacked_counts(rows: list[bytes]) -> np.ndarray:
    kinds = {GROUPS: np.uint8, 2 * GROUPS: np.uint16, 4 * GROUPS: np.uint32}
    if all(len(row) == GROUPS for row in rows):
        return np.frombuffer(b"".join(rows), np.uint8).reshape(-1, GROUPS)
    return np.stack([np.frombuffer(row, kinds[len(row)]).astype(np.uint32) for row in rows])


def _points(batches: Iterator[pa.RecordBatch], common: np.ndarray, size: int) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches):
        sets = shingle_sets(batch["text"], size)
        lengths = np.array([len(s) for s in sets], dtype=np.int64)
        values = np.concatenate(sets) if sets else np.zeros(0, np.uint64)
        known = np.zeros(len(values), dtype=bool)
        if len(common):
            known = common[np.minimum(np.searchsorted(common, values), len(common) - 1)] == values
        group = (mix(values) >> np.uint64(40)).astype(np.int64) % GROUPS
        owner = np.repeat(np.arange(len(sets)), lengths)
        counts = np.bincount(owner * GROUPS + group, minlength=len(sets) * GROUPS).reshape(-1, GROUPS)
        ends = np.cumsum(lengths)
        prints, sketches = [], []
        for seed in (0x5851F42D4C957F2D, 0x14057B7EF767814F):
            sums = np.concatenate([[0], np.cumsum(mix(values ^ np.uint64(seed)), dtype=np.uint64)]).astype(np.uint64)
            prints.append((sums[ends] - sums[ends - lengths]).view(np.int64))
        for part, end, n in zip(sets, ends, lengths):
            sketches.append(_sketch(part, known[end - n: end]).view(np.int64))
        offsets = np.concatenate([[0], np.cumsum([len(s) for s in sketches])]).astype(np.int32)
        flat = np.concatenate(sketches) if sketches else np.zeros(0, np.int64)
        yield pa.record_batch([
            batch["doc_id"], pa.array(lengths), pa.array(prints[0]), pa.array(prints[1]),
            pa.ListArray.from_arrays(pa.array(offsets), pa.array(flat)),
            pa.array(_packed_counts(counts), type=pa.binary()),
        ], ["doc_id", "n_shingles", "print_a", "print_b", "sketch", "counts"])


def _may_match(bound: np.ndarray, left: np.ndarray, right: np.ndarray, percent: int) -> np.ndarray:
    """Whether an overlap of ``bound`` would bring two sets' Jaccard similarity to the threshold."""
    return (100 + percent) * bound >= percent * (left + right)


def first_matches(ids: np.ndarray, sizes: np.ndarray, counts: np.ndarray, percent: int) -> list[tuple[int, int]]:
    """Pair each point with the first point before it that it may match and that matches none itself."""
    pairs, rest = [], np.arange(len(ids))
    while len(rest) > 1:
        head, others = rest[0], rest[1:]
        bound = np.minimum(counts[head], counts[others]).sum(axis=1)
        hit = _may_match(bound, sizes[head], sizes[others], percent)
        pairs += [(ids[head], ids[i]) for i in others[hit]]
        rest = others[~hit]
    return pairs


def open_matches(ids: np.ndarray, sizes: np.ndarray, counts: np.ndarray, groups: np.ndarray,
                 percent: int) -> list[tuple[int, int]]:
    """All pairs of points of different components that may match, found through packed leaves, by their row numbers."""
    rows = np.arange(len(ids))
    order = np.argsort(sizes, kind="stable")
    rows, sizes, counts, groups = rows[order], sizes[order], counts[order], groups[order]
    starts = np.arange(0, len(ids), LEAF)
    tops = np.maximum.reduceat(counts, starts, axis=0)
    least = sizes[starts]
    pairs = []
    for i in range(len(ids) - 1):
        leaves = np.arange(i // LEAF, len(starts))
        if len(leaves) > 1:
            bound = np.minimum(counts[i], tops[leaves]).sum(axis=1)
            leaves = leaves[_may_match(bound, sizes[i], np.maximum(least[leaves], sizes[i]), percent)]
        points = (leaves[:, None] * LEAF + np.arange(LEAF)).ravel()
        points = points[(points > i) & (points < len(ids))]
        points = points[groups[points] != groups[i]]
        if len(points):
            bound = np.minimum(counts[i], counts[points]).sum(axis=1)
            pairs += [(rows[i], rows[j]) for j in points[_may_match(bound, sizes[i], sizes[points], percent)]]
    return pairs


def _first_pairs(batches: Iterator[pa.RecordBatch], percent: int) -> Iterator[pa.RecordBatch]:
    for table in whole_keys(batches, "cell"):
        ids, sizes = table["doc_id"].to_numpy(), table["n_shingles"].to_numpy()
        counts = _unpacked_counts(table["counts"].to_pylist())
        bounds = key_bounds(table["cell"].to_numpy())
        pairs: set[tuple[int, int]] = set()
        for a, b in zip(bounds[:-1], bounds[1:]):
            pairs.update(first_matches(ids[a:b], sizes[a:b], counts[a:b], percent))
        yield _pair_batch(pairs)


def _open_pairs(batches: Iterator[pa.RecordBatch], percent: int) -> Iterator[pa.RecordBatch]:
    """A pair that meets in several blocks comes from the lowest of them alone, and there from its larger size class."""
    for table in whole_keys(batches, "cell"):
        ids, sizes, groups, blocks, classes, tops = (
            table[c].to_numpy() for c in ("doc_id", "n_shingles", "component", "block", "size_class", "top_class"))
        counts = _unpacked_counts(table["counts"].to_pylist())
        bounds = key_bounds(table["cell"].to_numpy())
        pairs: set[tuple[int, int]] = set()
        sketches: dict[int, frozenset[int]] = {}
        for a, b in zip(bounds[:-1], bounds[1:]):
            if (groups[a:b] == groups[a]).all():
                continue
            for i, j in open_matches(ids[a:b], sizes[a:b], counts[a:b], groups[a:b], percent):
                if max(classes[a + i], classes[a + j]) != tops[a]:
                    continue
                left, right = (sketches.setdefault(a + k, frozenset(table["sketch"][int(a + k)].as_py())) for k in (i, j))
                if min(left & right) == blocks[a]:
                    pairs.add((ids[a + i], ids[a + j]))
        yield _pair_batch(pairs)


def _pair_batch(pairs: set[tuple[int, int]]) -> pa.RecordBatch:
    flat = np.array(sorted(pairs), dtype=np.int64).reshape(-1, 2)
    return pa.record_batch([pa.array(flat.min(axis=1)), pa.array(flat.max(axis=1))], ["a", "b"])


def _size_class(percent: int) -> Column:
    """Sizes of linked sets differ by a factor of 100 / ``percent`` at most, so their classes by one."""
    return F.floor(F.log("n_shingles") / math.log(100 / min(percent, 99)) + 1e-9).cast("int")


def _parts(rows: str) -> F.Column:
    return F.ceil(F.col(rows) / CELL).cast("int")


def _set_rows(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches):
        sets = shingle_sets(batch["text"], size)
        offsets = np.concatenate([[0], np.cumsum([len(s) for s in sets])]).astype(np.int32)
        flat = np.concatenate(sets).view(np.int64) if sets else np.zeros(0, np.int64)
        yield pa.record_batch([batch["doc_id"], pa.ListArray.from_arrays(pa.array(offsets), pa.array(flat))],
                              ["doc_id", "shingles"])


def _packed_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches):
        texts = [text.encode() for text in batch["text"].to_pylist()]
        yield pa.record_batch([batch["doc_id"], batch["places"], pa.array([len(text) for text in texts], pa.int64()),
                               pa.array([pa.compress(text, "zstd", asbytes=True) for text in texts], pa.binary())],
                              ["doc_id", "places", "n_bytes", "packed"])


def _linked(batches: Iterator[pa.RecordBatch], percent: int, size: int) -> Iterator[pa.RecordBatch]:
    """Compare each text with the head before it; a head has the lowest id of its rows, so it comes first."""
    head = np.zeros(0, np.uint64)
    for batch in slices(batches, 200):
        texts = [pa.decompress(packed, n, "zstd", asbytes=True) if n else b""
                 for packed, n in zip(batch["packed"].to_pylist(), batch["n_bytes"].to_pylist())]
        sets = shingle_sets(pa.array(texts, pa.binary()).cast(pa.string()), size)
        links = set()
        for a, b, own in zip(batch["a"].to_pylist(), batch["doc_id"].to_pylist(), sets):
            if a == b:
                head = own
                continue
            shared = int((head[np.minimum(np.searchsorted(head, own), len(head) - 1)] == own).sum())
            if 100 * shared >= percent * (len(head) + len(own) - shared):
                links.add((a, b))
        yield _pair_batch(links)


def verified(docs: DataFrame, pairs: DataFrame, percent: int = 80, size: int = 5) -> DataFrame:
    """The pairs ``a, b`` (a below b, both with words) whose whole shingle sets reach the similarity."""
    pairs = materialize(pairs, "candidates")
    parts = pairs.groupBy("a").agg(F.ceil(F.count("*") / MEMBERS).alias("parts"))
    dealt = pairs.join(parts, "a").withColumn("part", F.pmod(F.xxhash64("b"), "parts"))
    places = (dealt.select(F.col("a").alias("doc_id"), "a", "part").distinct()
              .union(dealt.select(F.col("b").alias("doc_id"), "a", "part"))
              .groupBy("doc_id").agg(F.collect_list(F.struct("a", "part")).alias("places")))
    if pairs.count() <= BROADCAST_PAIRS:
        places = F.broadcast(places)
    packed = docs.join(places, "doc_id").select("doc_id", "places", "text").mapInArrow(
        _packed_texts, "doc_id long, places array<struct<a: long, part: long>>, n_bytes long, packed binary")
    return (packed.select("doc_id", "n_bytes", "packed", F.inline("places")).repartition("a", "part")
            .sortWithinPartitions("a", "part", "doc_id")
            .mapInArrow(lambda it: _linked(it, percent, size), "a long, b long"))


def jaccard_components(docs: DataFrame, percent: int = 80, size: int = 5) -> DataFrame:
    """Group documents whose shingle sets are linked at a Jaccard similarity of ``percent`` / 100 or more.

    Takes ``doc_id`` (unique) and ``text`` of a table and returns ``doc_id, n_shingles,
    component_id``: the number of distinct shingles, and the smallest doc_id reachable
    by links, itself included. A text of fewer words than ``size`` is one shingle. Null,
    empty and blank texts have none and are linked with nothing. Other columns are ignored.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    common = common_shingles(docs, size)
    points = materialize(docs.mapInArrow(
        lambda it: _points(it, common, size),
        "doc_id long, n_shingles long, print_a long, print_b long, sketch array<long>, counts binary"), "points")
    prints = ["n_shingles", "print_a", "print_b"]
    equal = points.where("n_shingles > 0").groupBy(*prints).agg(F.min("doc_id").alias("text_id"))
    texts = points.join(equal.select(F.col("text_id").alias("doc_id")), "doc_id", "left_semi")

    sketched = texts.select("doc_id", _size_class(percent).alias("size_class"), F.explode("sketch").alias("block"))
    filled = sketched.groupBy("block").agg(F.count("*").alias("n")).where("n > 1")
    members = materialize(sketched.join(filled, "block"), "blocks")

    fullest = Window.partitionBy("doc_id").orderBy(F.desc("n"), "block")
    first = members.withColumn("rank", F.row_number().over(fullest)).where(F.col("rank") <= FIRST).select("block", "doc_id")
    heads = first.groupBy("block").agg(F.count("*").alias("n"), F.min("doc_id").alias("head")).where("n > 1")
    own = F.pmod(F.xxhash64("doc_id"), _parts("n")).cast("int")
    parts = F.when(F.col("doc_id") == F.col("head"), F.sequence(F.lit(0), _parts("n") - 1)).otherwise(F.array(own))
    cells = (first.join(heads, "block").withColumn("part", F.explode(parts))
             .select("doc_id", F.xxhash64("block", "part").alias("cell")))
    near = (cells.join(points.select("doc_id", "n_shingles", "counts"), "doc_id")
            .repartition("cell").sortWithinPartitions("cell", "doc_id")
            .mapInArrow(lambda it: _first_pairs(it, percent), "a long, b long").distinct())
    links = materialize(verified(docs, near, percent, size), "links")

    found = connected_components(links, "a", "b")
    named = (members.join(found.withColumnRenamed("node", "doc_id"), "doc_id", "left")
             .select("block", "doc_id", "size_class", F.coalesce("component", "doc_id").alias("component"),
                     F.explode(F.array("size_class", F.col("size_class") + 1)).alias("top_class")))
    block = ["block", "top_class"]
    tops = (named.groupBy(*block).agg(F.min_by("component", "doc_id").alias("main"), F.max("size_class").alias("highest"),
                                      F.min("component").alias("low"), F.max("component").alias("high"))
            .where("low != high AND highest = top_class").select(*block, "main"))
    rest = materialize(named.join(tops, block).withColumn("is_main", F.col("component") == F.col("main")), "open")
    sides = rest.groupBy(*block).agg(F.count_if(F.col("is_main")).alias("mains"), F.count_if(~F.col("is_main")).alias("others"))
    split = rest.join(sides, block).withColumn(
        "part", F.pmod(F.xxhash64("doc_id"), F.when(F.col("is_main"), _parts("mains")).otherwise(_parts("others"))).cast("int"))
    with_others = F.transform(F.sequence(F.lit(0), _parts("others") - 1), lambda k: F.xxhash64(*block, F.lit(0), "part", k))
    with_mains = F.transform(F.sequence(F.lit(0), _parts("mains") - 1), lambda k: F.xxhash64(*block, F.lit(0), k, "part"))
    among = F.when(_parts("others") > 1, F.transform(
        F.sequence(F.lit(0), _parts("others") - 1),
        lambda k: F.xxhash64(*block, F.lit(1), F.least(k, "part"), F.greatest(k, "part")))).otherwise(F.array().cast("array<long>"))
    open_cells = split.select("doc_id", "component", "size_class", *block, F.explode(
        F.when(F.col("is_main"), with_others).otherwise(F.concat(with_mains, among))).alias("cell"))
    still_open = (open_cells.join(points.select("doc_id", "n_shingles", "counts", "sketch"), "doc_id")
                  .repartition("cell").sortWithinPartitions("cell", "component", "doc_id")
                  .mapInArrow(lambda it: _open_pairs(it, percent), "a long, b long").distinct())
    more = verified(docs, still_open, percent, size)

    groups = connected_components(links.union(more), "a", "b")
    named_texts = equal.join(groups.withColumnRenamed("node", "text_id"), "text_id", "left").select(
        *prints, F.coalesce("component", "text_id").alias("component_id"))
    return (points.select("doc_id", *prints).join(named_texts, prints, "left")
            .select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id")))


def ngram_jaccard_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-copy groups of all ``documents`` at a five-word Jaccard similarity of 0.8."""
    return jaccard_components(spark.read.parquet(f"{data_dir}/documents.parquet"))
