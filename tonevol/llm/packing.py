"""Pack token sequences of one length from whole documents, by a grouping genetic algorithm on islands.

Documents become pieces of at most ``capacity`` tokens. The pieces are dealt at random to
batches of bounded size, and several islands search for a good packing of each batch. An
island's packings are bred by groups: a child takes whole well-filled sequences of one
parent, keeps the other parent's sequences that share no piece with them, and the pieces
left over go where they fit best. Between the rounds each island's best packing moves on to
the next island. Only piece lengths travel; pieces of one length stand in for each other.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tonevol.llm.batches import slices
from tonevol.llm.token_records import ChunkEncoder
from tonevol.llm.words import EXACT_BYTES
from tonevol.session import materialize

CAPACITY = 2048
BATCH_PIECES = 8192
ISLANDS = 4
ROUNDS = 3
PACKINGS = 4
CHILDREN = 12

class ByteLevelEncoder(ChunkEncoder):
    """Encodes texts by chunks for tokenizers that keep white space and join one space with what follows it.

    A chunk begins at white space after something else, and between an ASCII letter and a
    digit or mark. White space beyond ASCII stays with its neighbours.
    """

    BYTES = EXACT_BYTES
    DROPPED = ""

    def _begins(self, raw: np.ndarray, firsts: np.ndarray) -> np.ndarray:
        kinds = self.CLASSES[raw]
        begins = np.zeros(len(raw), dtype=bool)
        begins[1:] = (kinds[1:] > 0) & (kinds[:-1] > 0) & (kinds[1:] + kinds[:-1] == 3)
        after_word = (kinds[1:] == 0) & (kinds[:-1] > 0) & (raw[:-1] < 128)
        after_word[1:] |= (kinds[2:] == 0) & (raw[1:-1] >= 128) & (raw[:-2] >= 0xC3) & (raw[:-2] <= 0xDF)  # A letter of two bytes.
        begins[1:] |= after_word
        begins[firsts] = True
        return begins


_ENCODERS: dict[int, ByteLevelEncoder] = {}


def _encoder(definition: str) -> ByteLevelEncoder:
    """One encoder for each worker process and tokenizer, so that what it knows serves all of its tasks."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    key = hash(definition)
    if key not in _ENCODERS:
        _ENCODERS[key] = ByteLevelEncoder(definition)
    return _ENCODERS[key]


def _cut(batches: Iterator[pa.RecordBatch], definition: str, end_id: int, capacity: int) -> Iterator[pa.RecordBatch]:
    encoder = _encoder(definition)
    end = np.array([end_id], dtype="<u4")
    for batch in slices(batches, 500):
        rows = []
        joined, bounds = encoder.encode(batch["text"])
        for k, doc_id in enumerate(batch["doc_id"].to_pylist()):
            ids = np.concatenate([joined[bounds[k]: bounds[k + 1]], end], dtype="<u4")
            total = len(ids)
            starts = [0, *range(total % capacity or capacity, total, capacity)]
            for piece, (start, stop) in enumerate(zip(starts, [*starts[1:], total])):
                rows.append((doc_id, piece, start, stop - start, zlib.crc32(ids[start: stop])))
        yield pa.record_batch([pa.array(c, t) for c, t in zip(zip(*rows), (pa.int64(), pa.int32(), *[pa.int64()] * 3))],
                              ["doc_id", "piece", "start", "length", "ids_crc32"])


def document_pieces(docs: DataFrame, tokenizer_file: str, end_id: int = 0, capacity: int = CAPACITY) -> DataFrame:
    """``doc_id, piece, start, length, ids_crc32`` of all documents: their token ids with ``end_id`` at the end.

    Only documents of more than ``capacity`` tokens are cut. All pieces but the first are full.
    """
    with open(tokenizer_file, encoding="utf-8") as file:
        definition = docs.sparkSession.sparkContext.broadcast(file.read())
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text")).mapInArrow(
        lambda it: _cut(it, definition.value, end_id, capacity), "doc_id long, piece int, start long, length long, ids_crc32 long")


def fewest_sequences(lengths: np.ndarray, capacity: int) -> int:
    """No packing has fewer sequences: all tokens need room, and no two pieces over half a sequence share one."""
    return max(-(-int(lengths.sum()) // capacity), int((2 * lengths > capacity).sum()))


def best_fit(lengths: np.ndarray, pieces: np.ndarray, owner: np.ndarray, capacity: int) -> np.ndarray:
    """Put ``pieces``, in order, where they leave the least room; ``owner`` has the sequence of every other piece.

    Sequences are looked up by their room: bit r of ``open_rooms`` is set while one has room r.
    """
    placed = owner >= 0
    used = np.bincount(owner[placed], lengths[placed]).astype(int)
    rooms: list[list[int]] = [[] for _ in range(capacity + 1)]
    open_rooms = 0
    for sequence, room in enumerate((capacity - used).tolist()):
        if 0 < room < capacity:
            rooms[room].append(sequence)
            open_rooms |= 1 << room
    fresh, found = len(used), []
    for length in lengths[pieces].tolist():
        fitting = open_rooms >> length
        if fitting:
            room = length + (fitting & -fitting).bit_length() - 1
            sequence = rooms[room].pop()
            if not rooms[room]:
                open_rooms ^= 1 << room
        else:
            room, sequence, fresh = capacity, fresh, fresh + 1
        if room > length:
            rooms[room - length].append(sequence)
            open_rooms |= 1 << (room - length)
        found.append(sequence)
    out = owner.copy()
    out[pieces] = found
    return np.unique(out, return_inverse=True)[1].astype(np.int32)


def badness(lengths: np.ndarray, owner: np.ndarray, capacity: int) -> tuple[int, float]:
    """Fewer sequences are better; among equals, those whose room is gathered in few sequences."""
    fill = np.bincount(owner, lengths) / capacity
    return len(fill), -float((fill * fill).sum())


def crossed(lengths: np.ndarray, giver: np.ndarray, taker: np.ndarray, capacity: int, draw: np.random.Generator) -> np.ndarray:
    """A child with some well-filled sequences of ``giver`` and what of ``taker`` has no piece of theirs."""
    fill = np.bincount(giver, lengths)
    well = np.flatnonzero(fill >= np.median(fill))
    injected = np.zeros(len(fill), dtype=bool)
    injected[draw.choice(well, max(1, len(well) // 20), replace=False)] = True
    given = injected[giver]
    broken = np.zeros(int(taker.max()) + 1, dtype=bool)
    broken[taker[given]] = True
    loose = np.bincount(taker, lengths)
    broken[loose < np.quantile(loose, 0.02)] = True  # The emptiest sequences are dissolved, too.
    owner = np.where(given, giver + len(broken), np.where(broken[taker], -1, taker))
    return best_fit(lengths, np.flatnonzero(owner < 0), owner, capacity)


def evolved(lengths: np.ndarray, packings: list[np.ndarray], capacity: int, seed: int) -> list[np.ndarray]:
    """One round on an island: breed the packings (made anew if there are none) and return the best ones, best first.

    ``lengths`` descend. The search ends where no packing can have fewer sequences.
    """
    draw = np.random.default_rng(seed)
    everything = np.full(len(lengths), -1, dtype=np.int32)
    least = fewest_sequences(lengths, capacity)
    while len(packings) < PACKINGS and all(p.max() + 1 > least for p in packings):
        spread = 0.02 * len(packings) + 0.02 * (seed % ISLANDS)
        order = np.argsort(-lengths * (1 + spread * draw.random(len(lengths))), kind="stable")
        packings = [*packings, best_fit(lengths, order, everything, capacity)]
    ranked = sorted(((badness(lengths, p, capacity), k, p) for k, p in enumerate(packings)), key=lambda x: x[:2])
    for k in range(CHILDREN):
        if ranked[0][0][0] == least:
            break
        a, b = draw.choice(len(ranked), 2, replace=False)
        child = crossed(lengths, ranked[a][2], ranked[b][2], capacity, draw)
        ranked = sorted([*ranked, (badness(lengths, child, capacity), len(packings) + k, child)], key=lambda x: x[:2])[:PACKINGS]
    return [p for _, _, p in ranked]


def _evolve(batches: Iterator[pa.RecordBatch], capacity: int, turn: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row in batch.to_pylist():
            lengths = np.array(row["lengths"], dtype=np.int64)
            seed = zlib.crc32(f"{row['batch']}:{turn}:{row['island']}".encode()) // ISLANDS * ISLANDS + row["island"]
            packings = evolved(lengths, [np.frombuffer(p, dtype=np.int32) for p in row["packings"]], capacity, seed)
            yield pa.record_batch([
                pa.array([row["batch"]], pa.int64()), pa.array([row["island"]], pa.int32()), pa.array([row["lengths"]], pa.list_(pa.int64())),
                pa.array([[p.tobytes() for p in packings]], pa.list_(pa.binary())), pa.array([int(packings[0].max()) + 1], pa.int32())],
                ["batch", "island", "lengths", "packings", "sequences"])


def _placed(pieces: pa.Table, packing: pa.Table, capacity: int) -> pa.Table:
    """The pieces of a batch with their sequence and their place in it."""
    pieces = pieces.sort_by([("length", "descending"), ("doc_id", "ascending"), ("piece", "ascending")])
    owner = np.frombuffer(packing["packing"][0].as_py(), dtype=np.int32).astype(np.int64)
    lengths = pieces["length"].to_numpy()
    order = np.argsort(owner, kind="stable")
    before = np.cumsum(lengths[order]) - lengths[order]
    first = np.searchsorted(owner[order], owner[order])
    offsets = np.empty(len(owner), dtype=np.int64)
    offsets[order] = before - before[first]
    numbers = owner + (pieces["batch"].to_numpy() << 32)
    return pa.table([*(pieces[c] for c in ("doc_id", "piece", "start", "length", "ids_crc32")), pa.array(numbers), pa.array(offsets)],
                    ["doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset"])


def packed_sequences(docs: DataFrame, tokenizer_file: str, end_id: int = 0, capacity: int = CAPACITY) -> DataFrame:
    """Return ``doc_id, piece, start, length, ids_crc32, sequence_id, offset`` for every piece of every document.

    No sequence has more than ``capacity`` tokens, and its pieces follow each other from offset
    0. A null or empty text is a piece of ``end_id`` alone; rows with equal or no doc_id are
    documents of their own. An empty table gives an empty result, and other columns are ignored.
    """
    dealt = materialize(document_pieces(docs, tokenizer_file, end_id, capacity).withColumn("dealt", F.rand(11)), "pieces")
    count = max(1, -(-dealt.count() // BATCH_PIECES))
    pieces = dealt.withColumn("batch", F.floor(F.col("dealt") * count)).drop("dealt")
    tasks = min(count * ISLANDS, 4096)
    packings = F.array().cast("array<binary>")
    islands = (pieces.groupBy("batch").agg(F.sort_array(F.collect_list("length"), asc=False).alias("lengths"))
               .select("batch", F.explode(F.sequence(F.lit(0), F.lit(ISLANDS - 1))).alias("island"), "lengths", packings.alias("packings")))
    for turn in range(ROUNDS):
        bred = materialize(islands.repartition(tasks, "batch", "island").mapInArrow(
            lambda it, turn=turn: _evolve(it, capacity, turn),
            "batch long, island int, lengths array<long>, packings array<binary>, sequences int"), "islands")
        guests = bred.select("batch", ((F.col("island") + 1) % ISLANDS).alias("island"), F.slice("packings", 1, 1).alias("guests"))
        islands = bred.join(guests, ["batch", "island"]).select(
            "batch", "island", "lengths", F.concat("guests", F.slice("packings", 1, PACKINGS - 1)).alias("packings"))
    best = bred.groupBy("batch").agg(F.min_by(F.col("packings")[0], F.struct("sequences", "island")).alias("packing"))
    return pieces.groupBy("batch").cogroup(best.groupBy("batch")).applyInArrow(
        lambda own, packing: _placed(own, packing, capacity),
        "doc_id long, piece int, start long, length long, ids_crc32 long, sequence_id long, offset long")


def packed_corpus(spark: SparkSession, data_dir: str) -> DataFrame:
    """All ``documents`` packed into sequences of 2048 tokens."""
    return packed_sequences(spark.read.parquet(f"{data_dir}/documents.parquet"), os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
