"""Rank all documents for many queries at once, sharing the work that queries have in common.

Queries repeat terms and whole sets of terms. The sets that several queries share are mined
first: the two parts that stand together in most queries become a part of their own, until no
two do so more than once. That gives a graph in which a part is the sum of two others and a
query the sum of few parts. For every document, each part's score is added up once and used by
all queries above it.

Scores are whole numbers, so the order of additions never changes a result. Tasks keep the
best documents of each query only; a last step ranks those.
"""

from __future__ import annotations

import heapq
import math
from collections import Counter, defaultdict
from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tonevol.llm.batches import slices
from tonevol.llm.words import run_hashes, text_bytes, word_bounds
from tonevol.session import materialize

BLOCK_TERMS = 50_000
CELLS = 1 << 21
NO_ID = np.iinfo(np.int64).max


def _only_terms() -> np.ndarray:
    """Byte values with all that ends a term (ASCII other than letters and digits) as a space."""
    table = np.arange(256, dtype=np.uint8)
    table[[b for b in range(128) if not chr(b).isalnum()]] = 32
    return table


_TERM_BYTES = _only_terms()


def term_hashes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """A 64-bit hash for every term of every text, in order, and the number of each text's first term.

    A term is a longest run of ASCII letters, digits and characters beyond ASCII; A-Z count as a-z.
    """
    raw, starts = text_bytes(texts)
    raw = _TERM_BYTES[raw]
    positions, firsts = word_bounds(raw, starts)
    return run_hashes(raw, positions), firsts


def _item_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches):
        hashes, firsts = term_hashes(batch["text"])
        yield pa.record_batch([batch["item_id"].take(pa.array(np.repeat(np.arange(len(firsts) - 1), np.diff(firsts)))),
                               pa.array(hashes.view(np.int64))], ["item_id", "term"])


def _postings(batches: Iterator[pa.RecordBatch], terms: np.ndarray) -> Iterator[pa.RecordBatch]:
    """Each document's number of terms, and the given (sorted) terms that it holds with their counts."""
    present = np.zeros(1 << 20, dtype=bool)
    present[(terms & np.uint64(0xFFFFF)).astype(int)] = True
    for batch in slices(batches):
        hashes, firsts = term_hashes(batch["text"])
        hits = np.flatnonzero(present[(hashes & np.uint64(0xFFFFF)).astype(np.int64)])
        at = np.searchsorted(terms, hashes[hits])
        at[at == len(terms)] = 0
        same = terms[at] == hashes[hits]
        owners = np.searchsorted(firsts, hits[same], "right") - 1
        cells, counts = np.unique(owners * len(terms) + at[same], return_counts=True)
        bounds = pa.array(np.searchsorted(cells, np.arange(len(firsts)) * len(terms)), pa.int32())
        yield pa.record_batch([
            batch["doc_id"], pa.array(np.diff(firsts)),
            pa.ListArray.from_arrays(bounds, pa.array(cells % len(terms), pa.int32())),
            pa.ListArray.from_arrays(bounds, pa.array(counts, pa.int64()))], ["doc_id", "n", "terms", "counts"])


def shared_parts(queries: list[set[int]], first_part: int) -> tuple[list[tuple[int, int]], list[list[int]]]:
    """Mine what queries share: the two members of each new part, and the parts that each query sums.

    Parts are numbered from ``first_part``; lower numbers are terms. The pair that stands in
    most queries is joined first, as long as it stands in two or more.
    """
    own = [set(q) for q in queries]
    places: dict[int, set[int]] = defaultdict(set)
    for k, members in enumerate(own):
        for x in members:
            places[x].add(k)
    together = Counter(pair for members in own for pair in combinations(sorted(x for x in members if len(places[x]) > 1), 2))
    waiting = [(-count, pair) for pair, count in together.items() if count > 1]
    heapq.heapify(waiting)
    parts: list[tuple[int, int]] = []
    while waiting:
        count, (a, b) = heapq.heappop(waiting)
        holders = places[a] & places[b]
        if len(holders) != -count:  # Counted before others were joined.
            if len(holders) > 1:
                heapq.heappush(waiting, (-len(holders), (a, b)))
            continue
        new = first_part + len(parts)
        parts.append((a, b))
        places[new] = set(holders)
        beside = Counter()
        for k in holders:
            own[k] -= {a, b}
            beside.update(x for x in own[k] if len(places[x]) > 1)
            own[k].add(new)
        places[a] -= holders
        places[b] -= holders
        for x, n in beside.items():
            if n > 1:
                heapq.heappush(waiting, (-n, (x, new)))
    return parts, [sorted(members) for members in own]


class QueryPlan:
    """The queries of a block: their shared parts, term weights and the corpus figures that scores need."""

    def __init__(self, items: list[int | None], queries: list[set[int]], weights: np.ndarray, texts: int, terms: int, top: int):
        self.items, self.weights, self.texts, self.terms, self.top = items, weights, texts, terms, top
        self.parts, self.sums = shared_parts(queries, len(weights))

    def scores(self, sizes: np.ndarray, bounds: np.ndarray, terms: np.ndarray, counts: np.ndarray) -> np.ndarray:
        """One row per query with its score for every document."""
        norm = 10 + 90 * sizes * self.texts // self.terms
        owners = np.repeat(np.arange(len(sizes)), np.diff(bounds))
        sums = np.zeros((len(self.weights) + len(self.parts), len(sizes)), dtype=np.int64)
        sums[terms, owners] = self.weights[terms] * (1_000_000_000 * counts // (1000 * counts + 8 * norm[owners]))
        for k, (a, b) in enumerate(self.parts, len(self.weights)):
            np.add(sums[a], sums[b], out=sums[k])
        return np.array([sums[parts].sum(axis=0) for parts in self.sums]).reshape(len(self.sums), len(sizes))

    def best(self, found: np.ndarray) -> np.ndarray:
        """The rows of (query, score, doc_id) that are among the best of their query."""
        found = found[np.lexsort((found[:, 2], -found[:, 1], found[:, 0]))]
        rank = np.arange(len(found)) - np.searchsorted(found[:, 0], found[:, 0])
        return found[rank < self.top]


def _ranked(batches: Iterator[pa.RecordBatch], plan: QueryPlan) -> Iterator[pa.RecordBatch]:
    best = np.zeros((0, 3), dtype=np.int64)
    least = np.ones(len(plan.items), dtype=np.int64)
    for batch in slices(batches, max(1, CELLS // (len(plan.weights) + len(plan.parts)))):
        ids = batch["doc_id"].fill_null(NO_ID).to_numpy()
        lists = batch["terms"]
        bounds = lists.offsets.to_numpy()
        scores = plan.scores(batch["n"].to_numpy(), bounds, lists.flatten().to_numpy(), batch["counts"].flatten().to_numpy())
        query, doc = np.nonzero(scores >= least[:, None])
        if len(query):
            best = plan.best(np.concatenate([best, np.column_stack([query, scores[query, doc], ids[doc]])]))
            last = np.flatnonzero(np.bincount(best[:, 0], minlength=len(least)) == plan.top)
            least[last] = best[np.searchsorted(best[:, 0], last, "right") - 1, 1]
    yield pa.record_batch([pa.array([plan.items[q] for q in best[:, 0]], pa.int64()),
                           pa.array(best[:, 2], mask=best[:, 2] == NO_ID), pa.array(best[:, 1])], ["item_id", "doc_id", "score"])


def ranked_documents(docs: DataFrame, items: DataFrame, top: int = 10) -> DataFrame:
    """Return ``item_id, rank, doc_id, score``: the ``top`` documents of every item by their common terms.

    A document's score sums, over the item's different terms, the term's weight (rare terms
    weigh more) times its count in the document, damped for frequent terms and long documents.
    Equal scores rank by doc_id, documents without one last; documents that share no term with
    an item are not listed. Null and empty texts have no terms. Rows of ``items`` with equal
    (or no) item_id are one item with all their terms; each row of ``docs`` is a document of its
    own. Empty tables give an empty result, and other columns are ignored.

    The items are taken in blocks of about ``BLOCK_TERMS`` terms, each sent to all tasks, so
    many items take more passes over the documents and no more memory.
    """
    spark = docs.sparkSession
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    wanted = materialize(items.select(F.col("item_id").cast("long").alias("item_id"), F.col("text").cast("string").alias("text"))
                         .mapInArrow(_item_terms, "item_id long, term long").distinct(), "item-terms")
    blocks = -(-wanted.count() // BLOCK_TERMS)
    found = spark.createDataFrame([], "item_id long, doc_id long, score long")
    for block in range(blocks):
        queries = defaultdict(set)
        for item, term in wanted.where(F.pmod(F.xxhash64("item_id"), F.lit(blocks)) == block).collect():
            queries[item].add(term)
        if queries:
            found = found.union(_block(texts, dict(queries), top))
    order = Window.partitionBy("item_id").orderBy(F.desc("score"), F.col("doc_id").asc_nulls_last())
    return (found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
            .select("item_id", "rank", "doc_id", "score"))


def _block(texts: DataFrame, queries: dict[int | None, set[int]], top: int) -> DataFrame:
    """The best documents that each task finds for the queries, given as sets of term hashes."""
    spark = texts.sparkSession
    terms = np.unique(np.array([t for q in queries.values() for t in q], dtype=np.int64).view(np.uint64))
    sent = spark.sparkContext.broadcast(terms)
    postings = materialize(texts.mapInArrow(
        lambda it: _postings(it, sent.value), "doc_id long, n long, terms array<int>, counts array<long>").where("n > 0"), "postings")
    size = postings.agg(F.count("*").alias("texts"), F.coalesce(F.sum("n"), F.lit(0)).alias("terms")).first()
    holders = np.zeros(len(terms), dtype=np.int64)
    for term, n in postings.select(F.explode("terms").alias("term")).groupBy("term").count().collect():
        holders[term] = n
    weights = np.array([math.floor(1000 * math.log((2 * size["texts"] + 2) / (2 * n + 1))) for n in holders.tolist()], dtype=np.int64)
    at = {int(t): k for k, t in enumerate(terms.view(np.int64))}
    plan = spark.sparkContext.broadcast(QueryPlan(
        list(queries), [{at[t] for t in q} for q in queries.values()], weights, size["texts"], max(1, size["terms"]), top))
    return postings.mapInArrow(lambda it: _ranked(it, plan.value), "item_id long, doc_id long, score long")


def benchmark_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 10 documents that rank highest for every ``benchmark`` item."""
    return ranked_documents(spark.read.parquet(f"{data_dir}/documents.parquet"), spark.read.parquet(f"{data_dir}/benchmark.parquet"))
