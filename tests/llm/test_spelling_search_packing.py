"""Spelling variants, ranked search and packing against plain versions, on small made-up tables."""

import math
import os
import random
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from tonevol.llm import packing, search, spelling

ODD_TEXTS = [None, "", "  \t", "12 34", "x", "É" * 4, "word " * 3000, "a" * 20000]


def _near(a, b):
    """Whether one insertion, deletion or replacement turns a into b."""
    if abs(len(a) - len(b)) > 1 or a == b:
        return False
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    a, b = sorted((a, b), key=len)
    return any(b[:i] + b[i + 1:] == a for i in range(len(b)))


def test_spelling_variants_equal_all_pairs_compared(spark):
    draw = random.Random(4)
    words = {"".join(draw.choice("aábé") for _ in range(draw.randint(5, 8))) for _ in range(700)} | {"aaaaa", "aaaaaa", "aaaaaaa"}
    texts = [" ".join([w.upper().replace("Á", "á").replace("É", "é")] + [w] * draw.choice([1, 2, 4, 9, 30, 90])) for w in sorted(words)]
    rows = [(i, t, "x") for i, t in enumerate([*texts, *ODD_TEXTS])]
    counts = Counter(w.lower() if w.isascii() else w.translate({c: c + 32 for c in range(65, 91)})
                     for _, t, _ in rows for w in re.findall("[A-Za-zÀ-ÿ]+", t or ""))
    counts = {w: n for w, n in counts.items() if len(w) >= 5 and n >= 3}
    near = {w: [v for v in counts if _near(w, v)] for w in counts}
    form = {w: min(near[w], key=lambda v: (-counts[v], v), default=None) for w in counts}
    form = {w: f if f and counts[f] >= 2 * counts[w] else None for w, f in form.items()}

    def root(w):
        return root(form[w]) if form[w] else w

    docs = spark.createDataFrame(rows, "doc_id long, text string, word string")
    found = {r["word"]: tuple(r)[1:] for r in spelling.spelling_variants(docs).collect()}
    assert found == {w: (form[w], root(w), n, len(near[w]), counts.get(form[w])) for w, n in counts.items()}
    assert len({root(w) for w in counts}) < len(counts)
    assert spelling.spelling_variants(docs.limit(0)).count() == 0


def test_ranks_equal_scores_of_all_pairs(spark, monkeypatch):
    draw = random.Random(9)
    vocabulary = [f"t{i}" for i in range(60)] + ["é", "日本"]
    text = lambda n: draw.choice([" ", ", ", "-"]).join(draw.choice(vocabulary[: draw.choice([5, 62])]).title() for _ in range(n))
    docs = [(i, text(draw.randint(1, 60))) for i in range(300)]
    docs += [(400 + i, docs[5][1]) for i in range(30)] + [(None, docs[5][1])] + [(900 + i, t) for i, t in enumerate(ODD_TEXTS)]
    items = [(i, text(draw.randint(1, 30))) for i in range(25)] + [(3, "t1 t2"), (None, "t3 t9"), (70, None), (71, "unseen words")]
    terms = lambda t: re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", (t or "").translate({c: c + 32 for c in range(65, 91)}))
    held = [(i, Counter(terms(t))) for i, t in docs]
    sizes = [sum(c.values()) for _, c in held]
    n_docs, n_terms = sum(s > 0 for s in sizes), sum(sizes)
    df = Counter(t for _, c in held for t in c)
    queries = defaultdict(set)
    for i, t in items:
        queries[i] |= set(terms(t))
    wanted = {}
    for item, query in queries.items():
        scored = []
        for (doc, counts), size in zip(held, sizes):
            m = 10 + 90 * size * n_docs // n_terms
            score = sum(math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df[t] + 1))) * (10 ** 9 * counts[t] // (1000 * counts[t] + 8 * m))
                        for t in query if t in counts)
            if score > 0:
                scored.append((-score, doc is None, doc))
        for rank, (score, _, doc) in enumerate(sorted(scored)[:10], 1):
            wanted[item, rank] = (doc, -score)
    frames = (spark.createDataFrame(docs, "doc_id long, text string").selectExpr("*", "'x' AS item_id", "1 AS score").repartition(5),
              spark.createDataFrame(items, "item_id long, text string"))
    for block in (search.BLOCK_TERMS, 100):  # One block of queries, then several.
        monkeypatch.setattr(search, "BLOCK_TERMS", block)
        assert {(r[0], r[1]): (r[2], r[3]) for r in search.ranked_documents(*frames).collect()} == wanted
    assert search.ranked_documents(frames[0].limit(0), frames[1]).count() == 0
    assert search.ranked_documents(frames[0], frames[1].limit(0)).count() == 0


def test_shared_parts_add_up_to_each_query():
    queries = [{0, 1, 2, 3}, {0, 1, 2}, {1, 2, 5}, {4}, set(), {0, 1, 2, 3}]
    parts, sums = search.shared_parts(queries, 6)
    held = {k: Counter([k]) for k in range(6)}
    for k, (a, b) in enumerate(parts, 6):
        held[k] = held[a] + held[b]
    assert [sum((held[k] for k in own), Counter()) for own in sums] == [Counter(q) for q in queries]
    assert len(parts) + sum(len(s) - 1 for s in sums if s) < sum(len(q) - 1 for q in queries if q)


@pytest.fixture(scope="module")
def tokenizer_file():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def test_texts_encoded_in_chunks_equal_whole_texts(tokenizer_file):
    tokenizer = Tokenizer.from_file(tokenizer_file)
    with open(tokenizer_file, encoding="utf-8") as file:
        encoder = packing.ByteLevelEncoder(file.read())
    draw = random.Random(2)
    marks = ["a", "The", "'s", "'", "\u00e9", "\u65e5", "1", "23", "!", "...", " ", "  ", "\n", "\t", "\r", "\x1c", "\x85", "\xa0", "\u2003",
             "\u2028", "\u3000", "\x00", "<|endoftext|>", "\u200b", "\ufeff", "_", "\u180e", "\u1680"]
    texts = ["".join(draw.choice(marks) for _ in range(draw.randint(0, 40))) for _ in range(3000)]
    ids, bounds = encoder.encode(pa.array([*texts, None]))
    assert [ids[a:b].tolist() for a, b in zip(bounds, bounds[1:])] == [
        *(tokenizer.encode(t, add_special_tokens=False).ids for t in texts), []]


def test_packing_holds_every_token_once_in_few_sequences(spark, tokenizer_file):
    draw = random.Random(7)
    texts = ["lorem ipsum dolor " * draw.randint(1, 400) for _ in range(400)]
    rows = [(i, t, 0) for i, t in enumerate([*texts, *ODD_TEXTS])] + [(None, "no id", 0), (None, "no id", 0), (3, texts[3], 0)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, batch int")
    found = packing.packed_sequences(docs, tokenizer_file).collect()
    tokenizer = Tokenizer.from_file(tokenizer_file)
    wanted = Counter()
    for doc_id, text, _ in rows:
        ids = np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, 0], dtype="<u4")
        cuts = [0, *range(len(ids) % 2048 or 2048, len(ids), 2048), len(ids)]
        wanted.update((doc_id, k, a, b - a, zlib.crc32(ids[a:b].tobytes())) for k, (a, b) in enumerate(zip(cuts, cuts[1:])))
    assert Counter(tuple(r)[:5] for r in found) == wanted
    sequences = defaultdict(list)
    for r in found:
        sequences[r["sequence_id"]].append((r["offset"], r["length"]))
    for parts in sequences.values():
        ends = [a + n for a, n in sorted(parts)]
        assert [a for a, _ in sorted(parts)] == [0, *ends[:-1]] and ends[-1] <= 2048
    assert len(sequences) <= 1 + packing.fewest_sequences(np.array([r["length"] for r in found]), 2048)
    assert packing.packed_sequences(docs.limit(0), tokenizer_file).count() == 0


def test_breeding_saves_sequences_that_best_fit_needs():
    draw = np.random.default_rng(1)
    cuts = [np.diff([0, *np.sort(draw.choice(np.arange(1, 100), 2, replace=False)), 100]) for _ in range(150)]
    lengths = np.sort(np.concatenate(cuts))[::-1].astype(np.int64)  # Fills 150 sequences without any room.
    everything = np.full(len(lengths), -1, dtype=np.int32)
    plain = packing.best_fit(lengths, np.arange(len(lengths)), everything, 100).max() + 1
    packings: list = []
    for turn in range(12):
        packings = packing.evolved(lengths, packings, 100, 4 * turn)
        assert all((np.bincount(p, lengths) <= 100).all() for p in packings)
    assert 150 <= packings[0].max() + 1 <= plain
