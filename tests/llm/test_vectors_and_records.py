"""Vector groups against all pairs, and token records against the tokenizer."""

import os
import zlib

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from tonevol.llm import token_records, vector_dedup


def test_vector_groups_equal_all_pairs_compared(spark):
    rng = np.random.default_rng(1)
    centres = rng.normal(size=(20, 16))
    rows = [(i, (centres[i % 20] + rng.normal(size=16) * (i % 5) * 0.06).tolist()) for i in range(400)]
    rows += [(400, rows[0][1]), (401, None), (402, [0.0] * 16), (403, [float("nan")] * 16), (404, []), (405, [1.0, 2.0])]
    found = {r["vec_id"]: r for r in vector_dedup.near_duplicate_vectors(
        spark.createDataFrame(rows, "vec_id long, embedding array<double>")).collect()}
    unit = np.array([v for _, v in rows[:401]])
    unit /= np.linalg.norm(unit, axis=1, keepdims=True)
    near = unit @ unit.T >= 0.95
    group = np.arange(401)
    for _ in range(20):
        group = np.where(near, group, 1000).min(axis=1)
    for i in range(401):
        assert (found[i]["n_links"], found[i]["component_id"]) == (near[i].sum() - 1, group[i])
    assert all(found[i]["n_links"] == 0 and found[i]["kept"] for i in range(401, 406))


def test_chunks_are_learned_in_parts():
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    with open(path, encoding="utf-8") as file:
        encoder = token_records.ChunkEncoder(file.read())
    whole, sizes = encoder.tokenizer, []

    class Counting:
        def encode_batch_fast(self, chunks, **options):
            sizes.append(len(chunks))
            return whole.encode_batch_fast(chunks, **options)

    encoder.tokenizer = Counting()
    text = " ".join(f"word{chr(97 + i % 26)}{chr(97 + i // 26 % 26)}{chr(97 + i // 676)}" for i in range(5000))
    assert encoder.encode(pa.array([text]))[0].tolist() == whole.encode(text, add_special_tokens=False).ids
    assert sum(sizes) == 5000 and max(sizes) <= 1000


def test_records_round_trip(spark, tmp_path):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    texts = ["Plain text, isn't it?", None, "", "é“x”. 123abc <|endoftext|>!", "***'s 日本 語", "word " * 5000]
    docs = spark.createDataFrame([(10 - i, t) for i, t in enumerate(texts)], "doc_id long, text string")
    token_records.write_records(docs, f"{tmp_path}/records", path)
    found = sorted(map(tuple, token_records.read_records(spark, f"{tmp_path}/records").collect()))
    tokenizer, at, wanted = Tokenizer.from_file(path), 0, []
    for i, text in reversed(list(enumerate(texts))):
        ids = np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, 1], "<u4")
        wanted.append((10 - i, at, len(ids), zlib.crc32(ids.tobytes())))
        at += len(ids)
    assert found == wanted


def test_control_characters_and_rare_spaces_keep_their_tokens():
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    tokenizer = Tokenizer.from_file(path)
    with open(path, encoding="utf-8") as file:
        encoder = token_records.ChunkEncoder(file.read())
    odd = [*map(chr, range(33)), "\x7f", "\x85", "\xa0", "\u2003", "\u2028", "\u3000"]
    texts = [form.format(c) for c in odd for form in ("abc{}", "abc{} def", "{}abc", "abc {0} 12{0}", "a{}b")]
    ids, bounds = encoder.encode(pa.array(texts))
    for i, text in enumerate(texts):
        assert ids[bounds[i]: bounds[i + 1]].tolist() == tokenizer.encode(text, add_special_tokens=False).ids, repr(text)


def test_a_damaged_record_is_an_error(tmp_path):
    import io
    import struct
    length = struct.pack("<Q", 9)
    record = length + token_records.CHECK.pack(token_records.masked(length)) + b"\x01" * 9 + b"\0\0\0\0"
    with pytest.raises(ValueError):
        list(token_records.records_of(io.BytesIO(record), 2))


def test_pairs_in_a_crowded_third_are_linked(spark):
    rng = np.random.default_rng(3)
    unit = lambda v: v / np.linalg.norm(v, axis=-1, keepdims=True)
    centre = unit(rng.standard_normal(64))
    crowd = unit(0.86 ** 0.5 * centre + 0.14 ** 0.5 * unit(rng.standard_normal((12_000, 64))))
    aside = rng.standard_normal((400, 64))
    aside = unit(aside - (aside * crowd[:400]).sum(axis=1, keepdims=True) * crowd[:400])
    pairs = 0.952 * crowd[:400] + (1 - 0.952 ** 2) ** 0.5 * aside
    even = unit(rng.standard_normal((24_000, 64)))
    rows = np.concatenate([crowd, pairs, even])
    frame = lambda v: spark.createDataFrame(pa.table({"vec_id": np.arange(len(v)), "embedding": pa.array(list(v))}))
    found = vector_dedup.near_duplicate_vectors(frame(rows)).toArrow().sort_by("vec_id")
    component = found["component_id"].to_numpy()
    assert (component[:400] == component[12_000:12_400]).all()
    near = np.concatenate([(rows[at: at + 2000] @ rows.T >= 0.95).sum(axis=1) - 1 for at in range(0, len(rows), 2000)])
    assert (found["n_links"].to_numpy() == near).all()
    packed = lambda v: spark.createDataFrame(pa.table({
        "vec_id": np.arange(len(v)), "width": np.full(len(v), 512), "vector": pa.array([x.tobytes() for x in v], pa.binary())}))
    assert vector_dedup.pass_count(packed(crowd), "<f8", 0.95) > vector_dedup.pass_count(packed(even[:12_000]), "<f8", 0.95)
