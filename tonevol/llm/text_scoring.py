"""Language-model scores of texts by logistic context mixing.

A text is its words in small letters, each closed by a space, and then its end. The model
gives every token a probability in two steps:

* Its first two letters follow from the letters before them, over the end of the word
  before, so the order of the words counts.
* The rest follows from these two letters, in one of two ways: as a known word, by its share
  of the known words with this beginning, or letter by letter. How often letters are needed
  is learned for each beginning from its words that occur once.

Letters are predicted bit by bit. Counts in hashed contexts of different lengths vote; weights, gated
by the bit's place, add up the votes in the logistic domain, and a last table refines the result
where it was off. Counts, weights and the last table are all fitted to every learned word: tasks add
up what their letters say, and only these sums leave them. The tables of counts grow with the
square root of the vocabulary, so they grow with the corpus and still fit every task.

The rest of every distinct word is scored once, in a vocabulary table. Words over a ``FREQUENT``-th
of all tokens, at most that many, go to every task; the others are joined.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tonevol.llm.batches import slices
from tonevol.llm.language_id import is_held_out
from tonevol.llm.words import mix, run_hashes, text_bytes, word_bounds
from tonevol.session import materialize

FREQUENT = 1 << 21
STEPS = 33
#: Every order's weight before anything is learned, and how many bits' worth of evidence stands for it.
FIRST_WEIGHT, FIRST_TRUST = 0.35, 10.0
PASSES = 4
PIECE = 1 << 16
END = 10  # Stands for the end of a text, as no word holds a line feed.
SMALL = np.arange(256, dtype=np.uint8)
SMALL[65:91] += 32
SPACES = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])


class Letters(NamedTuple):
    """Letters to predict: their values, a hash per order of what stands before, their place and their owner's number."""

    values: np.ndarray
    contexts: list[np.ndarray]
    places: np.ndarray
    owners: np.ndarray

    def pieces(self) -> Iterator[Letters]:
        for at in range(0, len(self.values), PIECE):
            to = at + PIECE
            yield Letters(self.values[at:to], [c[at:to] for c in self.contexts], self.places[at:to], self.owners[at:to])

    def bits(self, size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """For each bit of each letter: its slot in a table of ``size`` per order, the bit and its gate."""
        shifts = np.arange(7, -1, -1, dtype=np.uint64)
        bits = (self.values[:, None] >> shifts & np.uint64(1)).astype(np.uint8)
        nodes = ((np.uint64(256) | self.values)[:, None] >> (shifts + np.uint64(1))) * np.uint64(0x9E3779B97F4A7C15)
        slots = np.stack([(mix(c[:, None] + nodes) & np.uint64(size - 1)).astype(np.int32).ravel() for c in self.contexts])
        return slots, bits.ravel(), (np.arange(8) + 8 * np.minimum(self.places, 3)[:, None]).ravel()


def _contexts(before: list[np.ndarray]) -> list[np.ndarray]:
    """A hash for the last 0, 1, 2, ... letters before each letter."""
    context, out = np.zeros_like(before[0]), []
    for order in range(len(before) + 1):
        if order:
            context = context * np.uint64(0x100000001B3) + before[order - 1] + np.uint64(order)
        out.append(mix(context + np.uint64(order << 56)))
    return out


def rest_letters(words: pa.Array) -> Letters:
    """The letters of each word from the third on, and its closing space."""
    letters, before = _rests(words)
    return letters._replace(contexts=_contexts(before))


def _rests(words: pa.Array) -> tuple[Letters, list[np.ndarray]]:
    """The letters of ``rest_letters`` without contexts, and the first to fourth letter before each (plus 1; 0 for none)."""
    raw = words.cast(pa.binary()).to_pylist()
    sizes = np.array([len(w) for w in raw], dtype=np.int64) + 1
    values = np.frombuffer(b" ".join([*raw, b""]), dtype=np.uint8).astype(np.uint64)
    places = np.arange(len(values)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    before = []
    for order in range(1, 5):
        letters = np.zeros_like(values)
        letters[order:] = values[:-order] + np.uint64(1)
        letters[places < order] = 0
        before.append(letters)
    rest = places >= 2
    return Letters(values[rest], [], places[rest], np.repeat(np.arange(len(raw)), sizes)[rest]), [b[rest] for b in before]


def _grams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The letters of the rests of words as numbers, each with the four letters before it, and how often they occur."""
    for batch in slices(batches, 10_000):
        letters, before = _rests(batch["word"])
        grams, n = np.unique(sum((b << np.uint64(9 * k) for k, b in enumerate(before)), letters.values << np.uint64(36)), return_counts=True)
        yield pa.record_batch([pa.array(grams.astype(np.int64)), pa.array(n)], ["token", "n"])


def gram_letters(grams: np.ndarray) -> Letters:
    """The letters that ``_grams`` made numbers of."""
    numbers = grams.astype(np.uint64)
    before = [numbers >> np.uint64(9 * k) & np.uint64(511) for k in range(4)]
    return Letters(numbers >> np.uint64(36), _contexts(before), np.sum([b > 0 for b in before], axis=0), np.arange(len(numbers)))


def opening_letters(openings: np.ndarray) -> Letters:
    """The first two letters of words, given as 32-bit numbers together with the two letters that end the word before."""
    letters = openings.astype(">u4").view(np.uint8).reshape(-1, 4).astype(np.uint64)
    padded = np.column_stack([np.zeros(len(letters), dtype=np.uint64), letters + np.uint64(1)])
    before = [padded[:, 3 - order: 5 - order].ravel() for order in (1, 2, 3)]
    return Letters(letters[:, 2:].ravel(), _contexts(before), np.tile([0, 1], len(letters)), np.repeat(np.arange(len(letters)), 2))


class TokenBatch:
    """The words of some texts: hashes, bounds, and the opening of every word and of every text's end."""

    def __init__(self, texts: pa.Array):
        self.raw, self.starts = text_bytes(texts)
        self.begins, self.firsts = word_bounds(self.raw, self.starts)
        self.hashes = run_hashes(self.raw, self.begins)
        letter = ~SPACES[self.raw]
        closes = letter.copy()
        closes[:-1] &= ~letter[1:]
        last = self.starts[1:][np.diff(self.starts) > 0] - 1
        closes[last] = letter[last]
        self.ends = np.flatnonzero(closes)

    def word(self, i: int) -> bytes:
        return self.raw[self.begins[i]: self.ends[i] + 1].tobytes().lower()

    def openings(self) -> tuple[np.ndarray, np.ndarray]:
        """Each word's first two letters behind the last two of the word before; and the same for each text's end."""
        long = self.ends > self.begins
        last, first = SMALL[self.raw[self.ends]].astype(np.uint32), SMALL[self.raw[self.begins]].astype(np.uint32)
        last += np.where(long, SMALL[self.raw[self.ends - long]], 32).astype(np.uint32) << np.uint32(8)
        first = (first << np.uint32(8)) + np.where(long, SMALL[self.raw[self.begins + long]], 32).astype(np.uint32)
        edge, filled = np.uint32(END * 257), np.diff(self.firsts) > 0
        before = np.concatenate([[edge], last[:-1]]).astype(np.uint32)[: len(last)]
        before[self.firsts[:-1][filled]] = edge
        closing = np.full(len(filled), edge, dtype=np.uint32)
        closing[filled] = last[self.firsts[1:][filled] - 1]
        return (before << np.uint32(16)) + first, (closing << np.uint32(16)) + edge


class LetterModel:
    """Counts of both bit values per order and slot, gated weights and a refining table."""

    def __init__(self, counts: np.ndarray):
        self.counts = counts
        self.weights = np.full((32, len(counts)), FIRST_WEIGHT, dtype=np.float32)
        self.refined = np.tile(np.linspace(-8, 8, STEPS, dtype=np.float32), (32, 1))

    def votes(self, slots: np.ndarray, own: np.ndarray | None = None) -> np.ndarray:
        """Each order's log odds of a set bit; ``own`` bits are left out of the counts they are in."""
        out = np.empty(slots.shape, dtype=np.float32)
        for order, slot in enumerate(slots):
            zeros, ones = self.counts[order, 0][slot], self.counts[order, 1][slot]
            if own is not None:
                zeros, ones = np.maximum(zeros - (1 - own), 0), np.maximum(ones - own, 0)
            out[order] = np.log((ones + np.float32(0.3)) / (zeros + np.float32(0.3)))
        return out

    def mixed(self, votes: np.ndarray, gates: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The weighted sum of the votes, and its cell in the refining table."""
        total = np.zeros(len(gates), dtype=np.float32)
        for order, vote in enumerate(votes):
            total += self.weights[:, order][gates] * vote
        total = np.clip(total, -8, 8)
        return total, gates * STEPS + np.rint((total + 8) * (STEPS - 1) / 16).astype(int)

    def slopes(self, slots: np.ndarray, bits: np.ndarray, gates: np.ndarray, times: np.ndarray) -> np.ndarray:
        """For each gate, how the log probability of bits that the counts include bends and (last column) rises with the weights."""
        votes = self.votes(slots, bits)
        total = self.mixed(votes, gates)[0].astype(float)
        chance = 1 / (1 + np.exp(-total))
        times = times * (np.abs(total) < 8)  # Beyond that, the sum no longer follows the weights.
        bend, rise = times * chance * (1 - chance), times * (bits - chance)
        out = np.empty((32, len(votes), len(votes) + 1))
        for a, vote in enumerate(votes):
            out[:, a, -1] = np.bincount(gates, rise * vote, 32)
            for b in range(a + 1):
                out[:, a, b] = out[:, b, a] = np.bincount(gates, bend * vote * votes[b], 32)
        return out

    def step(self, slopes: np.ndarray) -> None:
        """Move the weights to where the log probability is greatest by these slopes."""
        orders = self.weights.shape[1]
        bend = slopes[:, :, :-1] + FIRST_TRUST * np.eye(orders)
        rise = slopes[:, :, -1] - FIRST_TRUST * (self.weights - FIRST_WEIGHT)
        # Sums differ in their last digits by the order of the tasks.
        self.weights = np.round(self.weights + np.linalg.solve(bend, rise[:, :, None])[:, :, 0], 5).astype(np.float32)

    def cells(self, slots: np.ndarray, bits: np.ndarray, gates: np.ndarray, times: np.ndarray) -> np.ndarray:
        """How many bits, and how many set ones, fall into each cell of the refining table."""
        cell = self.mixed(self.votes(slots, bits), gates)[1]
        return np.stack([np.bincount(cell, weight, self.refined.size) for weight in (times, times * bits)])

    def refine(self, cells: np.ndarray) -> None:
        """Set each cell to the log odds of its bits; those with few bits stay near the middle of their range."""
        chance = 1 / (1 + np.exp(-self.refined.reshape(-1).astype(float)))
        ones, every = cells[1] + 20 * chance, cells[0] + 20
        self.refined = np.log(ones / (every - ones)).astype(np.float32).reshape(self.refined.shape)

    def log10_probability(self, letters: Letters, owners: int) -> np.ndarray:
        """The log10 probability of each owner's letters; 0 for an owner without any."""
        out = np.zeros(owners)
        for piece in letters.pieces():
            slots, bits, gates = piece.bits(self.counts.shape[2])
            mixed, cell = self.mixed(self.votes(slots), gates)
            odds = (mixed + self.refined.reshape(-1)[cell]) / 2
            cost = np.log1p(np.exp(np.where(bits == 1, -odds, odds))).reshape(-1, 8).sum(axis=1, dtype=np.float64)
            out -= np.bincount(piece.owners, cost, owners) / np.log(10)
        return out


def _counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The words of each slice of texts with their learned occurrences; and at last the learned openings, without a word."""
    seen, times = np.zeros(0, dtype=np.uint32), np.zeros(0)
    for batch in slices(batches, 4000):
        tokens = TokenBatch(batch["text"])
        learned = ~batch["held_out"].to_numpy(zero_copy_only=False).astype(bool)
        by_word = np.repeat(learned, np.diff(tokens.firsts))
        distinct, first, back = np.unique(tokens.hashes, return_index=True, return_inverse=True)
        yield pa.record_batch([pa.array(distinct.view(np.int64)), pa.array([tokens.word(i) for i in first], pa.binary()),
                               pa.array(np.bincount(back, by_word, len(distinct)).astype(np.int64))], ["token", "word", "n"])
        words, ends = tokens.openings()
        new = np.concatenate([seen, words[by_word], ends[learned]])
        weights = np.concatenate([times, np.ones(len(new) - len(seen))])
        seen, back = np.unique(new, return_inverse=True)
        times = np.bincount(back, weights, len(seen))
    yield pa.record_batch([pa.array(seen.astype(np.int64)), pa.nulls(len(seen), pa.binary()), pa.array(times.astype(np.int64))],
                          ["token", "word", "n"])


def _total(rows: DataFrame, letters_of: Callable[[np.ndarray], Letters], size: int, shape: tuple[int, ...],
           part: Callable[[np.ndarray, np.ndarray, np.ndarray, np.ndarray], np.ndarray]) -> np.ndarray:
    """The sum of ``part`` over the slots, bits, gates and occurrences of the letters of all rows."""
    def of_task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(math.prod(shape))
        for batch in batches:
            times = batch["n"].to_numpy()
            for piece in letters_of(batch["token"].to_numpy()).pieces():
                total += part(*piece.bits(size), np.repeat(times[piece.owners], 8)).ravel()
        used = np.flatnonzero(total)
        yield pa.record_batch([pa.array(used), pa.array(total[used])], ["place", "value"])

    found = rows.select("token", "n").mapInArrow(of_task, "place long, value double").groupBy("place").agg(F.sum("value").alias("value")).toArrow()
    out = np.zeros(math.prod(shape))
    out[found["place"].to_numpy()] = found["value"].to_numpy()
    return out.reshape(shape)


def fit_letters(rows: DataFrame, known: int, letters_of: Callable[[np.ndarray], Letters], orders: int) -> LetterModel:
    """A model of the letters that ``letters_of`` makes of each ``token``, which occurs ``n`` times; ``known`` is the size of the vocabulary.

    All rows are counted first. Then the weights take ``PASSES`` Newton steps, and the refining table is
    set; each is a pass over all rows, with a bit's own occurrence left out of the counts.
    """
    size = 1 << math.ceil(math.log2(128 * math.sqrt(known) + 4096))

    def counted(slots: np.ndarray, bits: np.ndarray, gates: np.ndarray, times: np.ndarray) -> np.ndarray:
        return np.stack([np.bincount(bits * np.int64(size) + slot, times, 2 * size) for slot in slots])

    model = LetterModel(_total(rows, letters_of, size, (orders, 2, size), counted).astype(np.float32))
    counts = rows.sparkSession.sparkContext.broadcast(model.counts)

    def over_all(name: str, shape: tuple[int, ...]) -> np.ndarray:
        weights = model.weights

        def part(*letters: np.ndarray) -> np.ndarray:
            own = LetterModel(counts.value)
            own.weights = weights
            return getattr(own, name)(*letters)
        return _total(rows, letters_of, size, shape, part)

    for _ in range(PASSES):
        model.step(over_all("slopes", (32, orders, orders + 1)))
    model.refine(over_all("cells", (2, 32 * STEPS)))
    return model


def _spelled(batches: Iterator[pa.RecordBatch], model: LetterModel) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches, 5000):
        yield pa.record_batch([batch["token"], batch["start"], batch["n"],
                               pa.array(model.log10_probability(rest_letters(batch["word"]), len(batch)))],
                              ["token", "start", "n", "spelled"])


def _summed(batches: Iterator[pa.RecordBatch], known: np.ndarray, values: np.ndarray, model: LetterModel) -> Iterator[pa.RecordBatch]:
    """Per text: its sums over frequent words, its openings' score and its other words. Rows are keyed by task and place."""
    row = TaskContext.get().partitionId() << 36
    for batch in slices(batches):
        tokens = TokenBatch(batch["text"])
        firsts, hashes = tokens.firsts, tokens.hashes
        at = np.minimum(np.searchsorted(known, hashes), max(len(known) - 1, 0))
        hit = known[at] == hashes if len(known) else np.zeros(len(hashes), bool)
        own = np.where(hit[:, None], values[at], 0.0) if len(known) else np.zeros((len(hashes), 3))
        words, ends = tokens.openings()
        distinct, back = np.unique(np.concatenate([words, ends]), return_inverse=True)
        opened = model.log10_probability(opening_letters(distinct), len(distinct))[back]
        own[:, 2] += opened[: len(words)]
        sums = np.vstack([np.zeros(3), np.cumsum(own, axis=0)])
        sums = sums[firsts[1:]] - sums[firsts[:-1]]
        rest = np.concatenate([[0], np.cumsum(~hit)])[firsts].astype(np.int32)
        yield pa.record_batch([
            pa.array(row + np.arange(len(batch))), batch["doc_id"], batch["held_out"], pa.array(np.diff(tokens.starts)),
            pa.array(np.diff(firsts)), pa.array(np.rint(sums[:, 0]).astype(np.int64)), pa.array(sums[:, 1]),
            pa.array(sums[:, 2] + opened[len(words):]), pa.ListArray.from_arrays(pa.array(rest), pa.array(hashes[~hit].view(np.int64)))],
            ["row", "doc_id", "held_out", "bytes", "n_words", "known_words", "base", "score", "rare"])
        row += len(batch)


def text_scores(docs: DataFrame) -> DataFrame:
    """Score all texts with a model learned from the rows whose ``held_out`` is false.

    Takes ``doc_id``, ``text`` and ``held_out`` and returns ``doc_id, held_out, n_tokens,
    n_known, train_tokens, base_score, score, bits_per_byte``: the number of tokens and of
    those known from learning; all learned tokens; the smoothed log10 probability of the text by
    word counts alone, where all unknown words are one; the model's log10 probability of the text, where
    unknown words cost their letters; and the same as bits for each byte of the text. A null or empty text is
    its end alone. Repeated rows and rows without an id are scored one by one. Without
    rows to learn from, no token is known. Other columns are ignored.
    """
    spark = docs.sparkSession
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text"),
                        F.coalesce("held_out", F.lit(False)).alias("held_out"))
    counted = materialize(texts.select("text", "held_out").mapInArrow(_counted, "token long, word binary, n long")
                          .groupBy("token", F.col("word").isNull().alias("opening"))
                          .agg(F.min("word").alias("word"), F.sum("n").alias("n")), "words")
    words = counted.where("NOT opening").select("token", "word", "n", F.substring("word", 1, 2).alias("start"))
    ends = texts.where("NOT held_out").count()
    found = words.agg(F.sum("n").alias("n"), F.count_if(F.col("n") > 0).alias("v")).first()
    total, distinct = (found["n"] or 0) + ends, found["v"] + (ends > 0)

    openings = spark.sparkContext.broadcast(fit_letters(materialize(counted.where("opening").select("token", "n"), "openings"),
                                                        found["v"], opening_letters, 4))
    grams = words.where("n > 0").select("word").mapInArrow(_grams, "token long, n long").groupBy("token").agg(F.sum("n").alias("n"))
    spelling = spark.sparkContext.broadcast(fit_letters(materialize(grams, "grams"), found["v"], gram_letters, 5))
    spelled = words.mapInArrow(lambda it: _spelled(it, spelling.value), "token long, start binary, n long, spelled double")
    # There are at most 65,792 beginnings of one or two bytes.
    starts = words.where("n > 0").groupBy("start").agg(F.sum("n").alias("started"), F.count_if(F.col("n") == 1).alias("once"))
    letters = F.coalesce((F.col("once") + 1) / (F.col("started") + 2), F.lit(1.0))
    shared = F.log10((1 - letters) * F.col("n") / F.col("started") + letters * F.pow(F.lit(10.0), "spelled"))
    scored = materialize(spelled.join(F.broadcast(starts), "start", "left").select(
        "token", "n", F.log10((F.col("n") + 0.1) / (total + 0.1 * (distinct + 1))).alias("base"),
        F.when(F.col("n") > 0, shared).otherwise(F.log10(letters) + F.col("spelled")).alias("score")), "scores")

    often = scored.where(F.col("n") * FREQUENT > total).toArrow()
    tokens = often["token"].to_numpy().view(np.uint64)
    order = np.argsort(tokens)
    known = spark.sparkContext.broadcast((tokens[order], np.column_stack(
        [np.ones(len(tokens)), often["base"].to_numpy(), often["score"].to_numpy()])[order]))
    sums = materialize(texts.mapInArrow(
        lambda it: _summed(it, *known.value, openings.value), "row long, doc_id long, held_out boolean, bytes long, n_words long, "
        "known_words long, base double, score double, rare array<long>"), "sums")
    rare = (sums.select("row", F.explode("rare").alias("token")).join(scored, "token").groupBy("row")
            .agg(F.count_if(F.col("n") > 0).alias("more_known_words"), F.sum("base").alias("more_base"), F.sum("score").alias("more_score")))
    end_base = float(np.log10((ends + 0.1) / (total + 0.1 * (distinct + 1))))

    def whole(column: str) -> Column:
        return F.col(column) + F.coalesce(f"more_{column}", F.lit(0))

    return sums.join(rare, "row", "left").select(
        "doc_id", "held_out", (F.col("n_words") + 1).alias("n_tokens"), (whole("known_words") + int(ends > 0)).alias("n_known"),
        F.lit(total).cast("long").alias("train_tokens"), (whole("base") + end_base).alias("base_score"), whole("score").alias("score"),
        (-whole("score") * float(np.log2(10)) / F.greatest("bytes", F.lit(1))).alias("bits_per_byte"))


def document_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language-model scores of all ``documents``, learned from nine tenths of them."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    return text_scores(docs.select("doc_id", "text", is_held_out(10).alias("held_out")))
