"""Token ids of a corpus as length-delimited binary records with an offset index.

Documents are range-partitioned by doc_id; every task writes one shard. A record is

    length of the payload    unsigned 64-bit
    checksum of the length   unsigned 32-bit, masked
    payload                  1 byte (1: the document has an id), doc_id (signed 64-bit), the token ids
    checksum of the payload  unsigned 32-bit, masked

all little-endian; token ids take 2 bytes where the vocabulary allows it, else 4. A
checksum is a CRC-32, rotated right by 15 bits plus a constant, so that a checksum of
data that holds checksums stays sound. The index beside a shard has for each record its
offset (unsigned 64-bit) and its number of tokens (unsigned 64-bit), for reads in any order.

Each attempt of a task writes files of its own. The manifest, a Parquet table that Spark
commits, names those that count, so a lost or repeated task leaves no wrong records.
"""

from __future__ import annotations

import os
import re
import struct
import uuid
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tonevol.llm.batches import slices
from tonevol.llm.words import IGNORING_CASE, run_hashes, text_bytes
from tonevol.session import scratch_path

LENGTH = struct.Struct("<QI")
OWNER = struct.Struct("<Bq")
CHECK = struct.Struct("<I")
ENTRY = struct.Struct("<QQ")


def masked(data: bytes) -> int:
    """The masked CRC-32 of some bytes."""
    crc = zlib.crc32(data)
    return ((crc >> 15 | crc << 17) + 0xA282EAD8) & 0xFFFFFFFF


def _classes() -> np.ndarray:
    """0: white space, 1: ASCII letters, 2: ASCII digits and marks, 3: what may belong to either side."""
    kinds = np.full(256, 3, dtype=np.uint8)
    kinds[33:128] = 2
    kinds[65:91] = kinds[97:123] = 1
    kinds[[9, 10, 11, 12, 13, 32]] = 0
    kinds[[ord("'"), ord("|")]] = 3
    return kinds


class ChunkEncoder:
    """Encodes texts by chunks, each different chunk of a worker's texts only once.

    A chunk ends at white space and between a letter and a digit or mark, where this
    kind of tokenizer never joins two pieces. Apostrophes, bars (of special tokens) and
    all that isn't ASCII stay with their neighbours.
    """

    SLOTS = 1 << 21
    KEPT_IDS = 1 << 22
    #: An encoding takes about a kilobyte until its ids are taken from it.
    LEARNED_AT_ONCE = 1000
    CLASSES = _classes()
    BYTES = IGNORING_CASE
    DROPPED = " \t\n\v\f\r"

    def __init__(self, definition: str):
        self.tokenizer = Tokenizer.from_str(definition)
        self.kind = "<u2" if self.tokenizer.get_vocab_size() <= 1 << 16 else "<u4"
        self._clear()

    def _begins(self, raw: np.ndarray, firsts: np.ndarray) -> np.ndarray:
        """Whether a chunk begins at each byte; ``firsts`` are the first bytes of texts."""
        kinds = self.CLASSES[raw]
        begins = kinds > 0
        begins[1:] &= (kinds[:-1] == 0) | (kinds[1:] + kinds[:-1] == 3)
        begins[firsts] = kinds[firsts] > 0
        return begins

    def _clear(self) -> None:
        self.slots = np.full(self.SLOTS, -1, dtype=np.int64)
        self.keys, self.places = np.zeros(0, np.uint64), np.zeros(0, np.int64)
        self.by_place, self.starts, self.sizes = (np.zeros(0, t) for t in (np.uint64, np.int64, np.int64))
        self.ids = np.zeros(0, self.kind)

    def _learn(self, hashes: np.ndarray, chunks: list[str]) -> np.ndarray:
        found = []
        for at in range(0, len(chunks), self.LEARNED_AT_ONCE):
            part = self.tokenizer.encode_batch_fast(chunks[at: at + self.LEARNED_AT_ONCE], add_special_tokens=False)
            found += [np.array(x.ids, dtype=self.kind) for x in part]
        sizes = np.array([len(x) for x in found], dtype=np.int64)
        places = len(self.by_place) + np.arange(len(found))
        self.starts = np.concatenate([self.starts, len(self.ids) + np.cumsum(sizes) - sizes])
        self.sizes = np.concatenate([self.sizes, sizes])
        self.by_place = np.concatenate([self.by_place, hashes])
        self.ids = np.concatenate([self.ids, *found])
        at = np.searchsorted(self.keys, hashes)
        self.keys, self.places = np.insert(self.keys, at, hashes), np.insert(self.places, at, places)
        return places

    def _places(self, hashes: np.ndarray, chunk_at) -> np.ndarray:
        slot = (hashes & np.uint64(self.SLOTS - 1)).astype(np.int64)
        places = self.slots[slot]
        known = places >= 0
        known[known] = self.by_place[places[known]] == hashes[known]
        rest = np.flatnonzero(~known)
        if len(rest):
            new, first, back = np.unique(hashes[rest], return_index=True, return_inverse=True)
            at = np.searchsorted(self.keys, new)
            old = np.zeros(len(new), dtype=bool)
            inside = at < len(self.keys)
            old[inside] = self.keys[at[inside]] == new[inside]
            own = np.empty(len(new), dtype=np.int64)
            own[old] = self.places[at[old]]
            if not old.all():
                own[~old] = self._learn(new[~old], [chunk_at(i) for i in rest[first[~old]]])
            places[rest] = own[back]
            self.slots[slot[rest]] = places[rest]
        return places

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The joined token ids of all texts and where each text's begin (one more at the end)."""
        if len(self.ids) > self.KEPT_IDS:
            self._clear()
        raw, starts = text_bytes(texts)
        positions = np.flatnonzero(self._begins(raw, starts[:-1][starts[:-1] < len(raw)]))
        ends = np.append(positions[1:], len(raw))
        places = self._places(run_hashes(raw, positions, self.BYTES),
                              lambda i: raw[positions[i]: ends[i]].tobytes().decode("utf-8", "replace").rstrip(self.DROPPED))
        sizes = self.sizes[places]
        after = np.concatenate([[0], np.cumsum(sizes)])
        ids = self.ids[np.repeat(self.starts[places] - after[:-1], sizes) + np.arange(after[-1])]
        return ids, after[np.searchsorted(positions, starts)]


_ENCODERS: dict[int, ChunkEncoder] = {}


def _encoder(definition: str) -> ChunkEncoder:
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    key = hash(definition)
    if key not in _ENCODERS:
        _ENCODERS[key] = ChunkEncoder(definition)
    return _ENCODERS[key]


def _store(folder: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(re.sub(r"^file:/+", "file:///", folder if ":" in folder else f"file://{os.path.abspath(folder)}"))


def _write_shard(batches: Iterator[pa.RecordBatch], definition: str, end_id: int, folder: str) -> Iterator[pa.RecordBatch]:
    encoder, (store, path) = _encoder(definition), _store(folder)
    name, records, tokens, offset, out, index = f"shard-{uuid.uuid4().hex}", 0, 0, 0, None, None
    first = None
    for batch in slices(batches, 500):
        if out is None:
            first = batch["doc_id"][0].as_py()
            out, index = (store.open_output_stream(f"{path}/{name}.{end}") for end in ("records", "index"))
        ids, bounds = encoder.encode(batch["text"])
        end = np.array([end_id], dtype=encoder.kind).tobytes()
        frames, entries = [], []
        for k, doc_id in enumerate(batch["doc_id"].to_pylist()):
            payload = OWNER.pack(doc_id is not None, doc_id or 0) + ids[bounds[k]: bounds[k + 1]].tobytes() + end
            length = struct.pack("<Q", len(payload))
            frames += [length, CHECK.pack(masked(length)), payload, CHECK.pack(masked(payload))]
            entries.append(ENTRY.pack(offset, int(bounds[k + 1] - bounds[k]) + 1))
            offset += LENGTH.size + len(payload) + CHECK.size
        out.write(b"".join(frames))
        index.write(b"".join(entries))
        records, tokens = records + len(entries), tokens + int(bounds[-1]) + len(entries)
    if out is not None:
        out.close()
        index.close()
        yield pa.record_batch([pa.array([name]), pa.array([first], pa.int64()), pa.array([records]), pa.array([tokens]),
                               pa.array([np.dtype(encoder.kind).itemsize])], ["shard", "first_id", "records", "tokens", "width"])


def write_records(docs: DataFrame, folder: str, tokenizer_file: str, end_id: int = 1) -> DataFrame:
    """Encode every whole text, append ``end_id`` and write the records of all documents by ascending doc_id.

    ``folder`` must be new and in a store that all executors reach. Returns the manifest:
    one row per shard with its name, first doc_id, number of records and of tokens. A null
    text counts as empty: its record has the end id alone. Documents without an id come
    first, and repeated ids stay together. An empty table gives an empty manifest.
    """
    with open(tokenizer_file, encoding="utf-8") as file:
        definition = docs.sparkSession.sparkContext.broadcast(file.read())
    store, path = _store(folder)
    store.create_dir(path, recursive=True)
    shards = (docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
              .repartitionByRange("doc_id").sortWithinPartitions("doc_id")
              .mapInArrow(lambda it: _write_shard(it, definition.value, end_id, folder),
                          "shard string, first_id long, records long, tokens long, width long"))
    shards.write.parquet(f"{folder}/manifest")
    return docs.sparkSession.read.parquet(f"{folder}/manifest")


def records_of(stream, width: int) -> Iterator[tuple[int | None, np.ndarray]]:
    """The records of an open shard: doc_id and token ids; a wrong checksum or a cut record is an error."""
    while head := stream.read(LENGTH.size):
        length, check = LENGTH.unpack(head)
        payload = stream.read(length) if masked(head[:8]) == check else b""
        if len(payload) != length or CHECK.unpack(stream.read(CHECK.size))[0] != masked(payload):
            raise ValueError("damaged record")
        has_id, doc_id = OWNER.unpack_from(payload)
        yield doc_id if has_id else None, np.frombuffer(payload, dtype=f"<u{width}", offset=OWNER.size).astype("<u4")


def _read_shards(batches: Iterator[pa.RecordBatch], folder: str) -> Iterator[pa.RecordBatch]:
    store, path = _store(folder)
    names = ["doc_id", "start", "n_tokens", "ids_crc32"]
    for batch in batches:
        for shard in batch.to_pylist():
            at, rows = shard["before"], []
            with store.open_input_stream(f"{path}/{shard['shard']}.records", buffer_size=1 << 20) as stream:
                for doc_id, ids in records_of(stream, shard["width"]):
                    rows.append((doc_id, at, len(ids), zlib.crc32(ids.tobytes())))
                    at += len(ids)
                    if len(rows) == 10_000:
                        yield pa.record_batch([pa.array(c, pa.int64()) for c in zip(*rows)], names)
                        rows = []
            if rows:
                yield pa.record_batch([pa.array(c, pa.int64()) for c in zip(*rows)], names)


def read_records(spark: SparkSession, folder: str) -> DataFrame:
    """Read written records back and return ``doc_id, start, n_tokens, ids_crc32`` for each.

    ``start`` counts the tokens of all records before it; the checksum is the CRC-32 of
    the ids as unsigned 32-bit little-endian numbers.
    """
    manifest = spark.read.parquet(f"{folder}/manifest")
    before = Window.orderBy(F.col("first_id").asc_nulls_first()).rowsBetween(Window.unboundedPreceding, -1)
    shards = manifest.withColumn("before", F.coalesce(F.sum("tokens").over(before), F.lit(0)))
    return (shards.repartition(max(1, manifest.count()))
            .mapInArrow(lambda it: _read_shards(it, folder), "doc_id long, start long, n_tokens long, ids_crc32 long"))


def corpus_token_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the token records of all ``documents`` to the shared checkpoint folder and read them back."""
    folder = f"{scratch_path(spark)}/token-records-{uuid.uuid4().hex}"
    tokenizer_file = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    write_records(spark.read.parquet(f"{data_dir}/documents.parquet"), folder, tokenizer_file)
    return read_records(spark, folder)
