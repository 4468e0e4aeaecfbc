"""Find benchmark items inside documents by size-partitioned MinHash containment search.

The items are partitioned by the size of their shingle sets. The sketch of an item is its
set's smallest hashes, as many as its partition needs: with an item of at most n shingles,
``n - ceil(share * n) + 1`` of them can't all be missing from a document that contains the
share, however long it is. A document that holds a hash of a sketch is then compared with
the whole item.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tonevol.llm.batches import slices
from tonevol.llm.ngram_join import _set_rows
from tonevol.llm.words import shingle_hashes, word_hashes

BLOCK_SHINGLES = 1_000_000


class ItemSketches:
    """The sketches of a block of items, sorted by hash, and the items' whole sets."""

    def __init__(self, ids: list[int | None], sets: list[np.ndarray], percent: int):
        self.ids, self.sets, self.percent = ids, sets, percent
        hashes, owners = [], []
        for k, values in enumerate(sets):
            largest = (1 << len(values).bit_length()) - 1
            sketch = np.sort(values)[: largest - -(-percent * largest // 100) + 1]
            hashes.append(sketch)
            owners.append(np.full(len(sketch), k))
        flat = np.concatenate(hashes) if hashes else np.zeros(0, np.uint64)
        order = np.argsort(flat, kind="stable")
        self.hashes, self.owners = flat[order], np.concatenate([*owners, np.zeros(0, int)]).astype(int)[order]
        self.present = np.zeros(1 << 20, dtype=bool)
        self.present[(self.hashes & np.uint64(0xFFFFF)).astype(int)] = True

    def matches(self, texts: pa.Array, size: int) -> Iterator[tuple[int, int | None, int, int]]:
        """Text number, item id, shared shingles and item shingles of every contained item."""
        values, offsets = shingle_hashes(*word_hashes(texts), size)
        hits = np.flatnonzero(self.present[(values & np.uint64(0xFFFFF)).astype(int)])
        low, high = (np.searchsorted(self.hashes, values[hits], side) for side in ("left", "right"))
        found = high > low
        hits, low, high = hits[found], low[found], high[found]
        texts_hit = np.searchsorted(offsets, hits, "right") - 1
        pairs = {(int(t), int(o)) for t, a, b in zip(texts_hit, low, high) for o in self.owners[a:b]}
        last, own = -1, None
        for text, item in sorted(pairs):
            if text != last:
                last, own = text, np.unique(values[offsets[text]: offsets[text + 1]])
            shared = int(np.isin(self.sets[item], own, assume_unique=True).sum())
            if 100 * shared >= self.percent * len(self.sets[item]):
                yield text, self.ids[item], shared, len(self.sets[item])


def _search(batches: Iterator[pa.RecordBatch], items: ItemSketches, size: int) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches):
        rows = list(items.matches(batch["text"], size))
        ids = batch["doc_id"].take(pa.array([r[0] for r in rows], pa.int64()))
        yield pa.record_batch([ids, *(pa.array([r[k] for r in rows], pa.int64()) for k in (1, 2, 3))],
                              ["doc_id", "item_id", "shared", "item_shingles"])


def contained_items(docs: DataFrame, items: DataFrame, percent: int = 80, size: int = 5) -> DataFrame:
    """Return ``doc_id, item_id, shared, item_shingles`` for each item that a document contains.

    An item is contained when the document holds at least ``percent`` of its distinct word
    shingles. An item or document of fewer words than ``size`` is one shingle, so such an
    item matches a document of the same words only. Null, empty and blank texts contain
    nothing and are contained nowhere. Repeated rows of an item count once, items without an
    item_id are items of their own, and other columns are ignored. The items are searched in blocks of about ``BLOCK_SHINGLES`` shingles, each
    sent to all tasks, so a large benchmark takes more passes and no more memory.
    """
    spark = docs.sparkSession
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    sets = (items.select(F.col("item_id").cast("long").alias("doc_id"), "text").distinct()
            .mapInArrow(lambda it: _set_rows(it, size), "doc_id long, shingles array<long>").where("size(shingles) > 0"))
    total = sets.agg(F.sum(F.size("shingles"))).first()[0] or 0
    blocks = -(-total // BLOCK_SHINGLES)
    found = spark.createDataFrame([], "doc_id long, item_id long, shared long, item_shingles long")
    for block in range(blocks):
        rows = sets.where(F.pmod(F.xxhash64("doc_id"), F.lit(blocks)) == block).collect()
        sketches = spark.sparkContext.broadcast(
            ItemSketches([r[0] for r in rows], [np.array(r[1], dtype=np.int64).view(np.uint64) for r in rows], percent))
        hits = texts.mapInArrow(lambda it, own=sketches: _search(it, own.value, size), found.schema)
        found = hits if blocks == 1 else found.union(hits)
    return found


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """All pairs of a document and a ``benchmark`` item that it contains."""
    return contained_items(spark.read.parquet(f"{data_dir}/documents.parquet"), spark.read.parquet(f"{data_dir}/benchmark.parquet"))
