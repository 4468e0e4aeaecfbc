"""The complete rule-based tone analyser: words, modifiers, emoji, idioms and set phrases.

``functions/sentiment.py`` scores with a reduced set of rules. This
module adds the rules that look at several words at once (after Hutto and Gilbert, 2014):

* An emoji stands for its wording, whose words are read in its place.
* Phrases are found by longest match from left to right, in a trie of words. An ``idiom``
  counts once, with its own valence, whatever stands before it; a ``special`` phrase has no
  tone and modifies nothing; both take one place. "kind of" and "sort of" dampen like one word.
* For the places 1, 2 and 3 before a word with a tone, in that order: a booster or dampener
  there moves its valence by ``BOOST`` away from or towards 0, less the farther it is, and by
  ``CAPS_BOOST`` more away from 0 if it is in capitals; then a negator there turns it.
  "never so" and "never this" strengthen instead, "without doubt" does neither, and "least"
  right before a word turns it, except in "at least" and "very least".
* Any word with "n't" in it is a negator. Typographic apostrophes count as plain ones.
* Capitals count if some but not all words of the text are in capitals.
* "but", exclamation and question marks, and the final scale are those of the reduced rules.

Tasks work on the flat word arrays of a slice of texts, so a rule is a few array operations
for all texts at once.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tonevol.functions.sentiment import (AFTER_BUT, BEFORE_BUT, BOOST, CAPS_BOOST, DISTANCE_WEIGHTS, EXCLAMATION_MAX,
                                         EXCLAMATION_STEP, NEGATION, NORMALIZER, QUESTION_CAP, QUESTION_MAX_STEPS, QUESTION_STEP)

STRENGTHENED = 1.25
TEXTS_AT_ONCE = 2000
#: Marks that are stripped from the ends of a word.
OUTER_MARKS = "!\"#$%&'()*+,-./:;<=>?@[\\]^_`{|}~¡¿«»‘’‚“”„…–—•"
#: Kinds of words and phrases. PLAIN ones neither have a tone nor modify one.
PLAIN, WORD, BOOSTER, DAMPENER, NEGATOR, IDIOM = range(6)
KINDS = {"word": WORD, "booster": BOOSTER, "dampener": DAMPENER, "negator": NEGATOR, "idiom": IDIOM, "special": PLAIN}
#: Two-word dampeners of the public rules.
TWO_WORD_DAMPENERS = ("kind of", "sort of")
RULE_WORDS = ("but", "never", "so", "this", "without", "doubt", "least", "at", "very")
RESULT = "score double, positive double, neutral double, negative double"


class Analyser:
    """A lexicon and a phrase table, numbered for array lookups."""

    def __init__(self, lexicon: Sequence[tuple[str, str, float | None]], phrases: Sequence[tuple[str, str, float | None, str | None]]):
        words = {token: (KINDS[kind], valence or 0.0) for token, kind, valence in sorted(lexicon, key=lambda r: r[:2], reverse=True)}
        self.emoji = {phrase: (wording or "").lower().split() for phrase, kind, _, wording in phrases if kind == "emoji"}
        listed = [(phrase.split(), KINDS[kind], valence or 0.0) for phrase, kind, valence, _ in phrases if kind != "emoji"]
        listed += [(phrase.split(), DAMPENER, 0.0) for phrase in TWO_WORD_DAMPENERS]
        known = sorted({*words, *self.emoji, *RULE_WORDS, *(w for p, _, _ in listed for w in p), *(w for p in self.emoji.values() for w in p)})
        self.numbers = {word: k for k, word in enumerate(known)}
        self.words = pa.array(known, pa.large_string())
        self.kinds = np.array([words.get(w, (PLAIN, 0.0))[0] for w in known])
        self.valences = np.array([words.get(w, (PLAIN, 0.0))[1] for w in known])
        self._grow_trie(listed)

    def _grow_trie(self, phrases: list[tuple[list[str], int, float]]) -> None:
        """Number the nodes of the phrases' trie; ``steps`` are its sorted (node, word) pairs and ``nodes`` where they lead."""
        steps: dict[int, int] = {}
        ends: dict[int, tuple[int, float]] = {}
        for phrase, kind, valence in phrases:
            node = 0
            for word in phrase:
                node = steps.setdefault(node * len(self.words) + self.numbers[word], len(steps) + 1)
            ends.setdefault(node, (kind, valence))
        self.steps = np.array(sorted(steps), dtype=np.int64)
        self.nodes = np.array([steps[s] for s in self.steps.tolist()], dtype=np.int64)
        self.end_kinds = np.array([ends.get(n, (-1, 0.0))[0] for n in range(len(steps) + 1)])
        self.end_valences = np.array([ends.get(n, (-1, 0.0))[1] for n in range(len(steps) + 1)])

    def _split(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """For every word: its text, its number (-1: not known), whether it is in capitals and whether it has an "n't"."""
        texts = pc.replace_substring(texts, "’", "'")
        if self.emoji:
            either = "|".join(rf"\Q{mark}\E" for mark in sorted(self.emoji, key=len, reverse=True))
            texts = pc.replace_substring_regex(texts, f"({either})", r" \1 ")
        lists = pc.utf8_split_whitespace(texts)
        owners = np.repeat(np.arange(len(lists)), pc.list_value_length(lists).to_numpy(zero_copy_only=False))
        written = lists.flatten()
        bare = pc.utf8_trim(written, characters=OUTER_MARKS)
        whole = pc.index_in(pc.utf8_lower(written), self.words)
        numbers = pc.fill_null(pc.coalesce(whole, pc.index_in(pc.utf8_lower(bare), self.words)), -1).to_numpy(zero_copy_only=False)
        there = (pc.utf8_length(bare).to_numpy(zero_copy_only=False) > 0) | (numbers >= 0)
        capitals = pc.utf8_is_upper(bare).to_numpy(zero_copy_only=False)
        turned = pc.match_substring(pc.utf8_lower(bare), "n't").to_numpy(zero_copy_only=False)
        owners, numbers, capitals, turned = (x[there] for x in (owners, numbers, capitals, turned))
        if self.emoji:
            wordings = {self.numbers[e]: [self.numbers[w] for w in own] for e, own in self.emoji.items()}
            shown = np.flatnonzero(np.isin(numbers, list(wordings)))
            if len(shown):
                times = np.ones(len(numbers), dtype=int)
                times[shown] = [len(wordings[n]) for n in numbers[shown].tolist()]
                told = np.repeat(np.isin(np.arange(len(numbers)), shown), times)
                read = [w for n in numbers[shown].tolist() for w in wordings[n]]
                owners, numbers, capitals, turned = (np.repeat(x, times) for x in (owners, numbers, capitals, turned))
                numbers[told] = read
        return owners, numbers, capitals, turned

    def _phrases(self, owners: np.ndarray, numbers: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """First word, length and trie node of the phrases taken: the longest at each place, from left to right."""
        at = np.arange(len(numbers))
        starts, node = at, np.zeros(len(numbers), dtype=np.int64)
        longest, last = np.zeros(len(numbers), dtype=int), np.zeros(len(numbers), dtype=np.int64)
        length = 0
        while len(starts):
            here = starts + length
            inside = here < len(numbers)
            starts, node, here = starts[inside], node[inside], here[inside]
            step = node * len(self.words) + numbers[here]
            found = np.minimum(np.searchsorted(self.steps, step), len(self.steps) - 1)
            goes = (self.steps[found] == step) & (numbers[here] >= 0) & (owners[here] == owners[starts])
            starts, node, length = starts[goes], self.nodes[found[goes]], length + 1
            ends = self.end_kinds[node] >= 0
            longest[starts[ends]], last[starts[ends]] = length, node[ends]
        taken, free = [], 0
        for start in np.flatnonzero(longest).tolist():
            if start >= free:
                taken.append(start)
                free = start + int(longest[start])
        first = np.array(taken, dtype=int)
        return first, longest[first], last[first]

    def scores(self, texts: pa.Array) -> dict[str, np.ndarray]:
        """Tone in [-1, 1] of each text, and the shares of its positive, neutral and negative words. A null text is empty."""
        texts = pc.fill_null(texts, "").cast(pa.large_string())
        owners, numbers, capitals, turned = self._split(texts)
        n = len(texts)
        some = np.bincount(owners, capitals, minlength=n)
        loud = capitals & ((some > 0) & (some < np.bincount(owners, minlength=n)))[owners]
        kinds = np.where(numbers < 0, PLAIN, self.kinds[numbers])
        kinds[turned] = NEGATOR
        valences = np.where(kinds == WORD, self.valences[numbers], 0.0)
        first, lengths, nodes = self._phrases(owners, numbers)
        keep = np.ones(len(numbers), dtype=bool)
        for extra in range(1, int(lengths.max(initial=0))):
            keep[first[lengths > extra] + extra] = False
        kinds[first], valences[first], numbers = self.end_kinds[nodes], self.end_valences[nodes], numbers.copy()
        numbers[first] = -1
        owners, numbers, loud, kinds, valences = (x[keep] for x in (owners, numbers, loud, kinds, valences))

        def before(values: np.ndarray, distance: int, none: int) -> np.ndarray:
            """What stands ``distance`` places earlier in the same text."""
            out = np.full(len(values), none, dtype=values.dtype)
            same = owners[distance:] == owners[:-distance]
            out[distance:][same] = values[:-distance][same]
            return out

        word = self.numbers
        names = {d: before(numbers, d, -1) for d in (1, 2, 3)}
        v = np.where((kinds == WORD) & loud, valences + np.sign(valences) * CAPS_BOOST, valences)
        toned = kinds == WORD
        for distance, weight in zip((1, 2, 3), DISTANCE_WEIGHTS):
            kind = before(kinds, distance, PLAIN)
            push = BOOST * ((kind == BOOSTER).astype(float) - (kind == DAMPENER))
            push += CAPS_BOOST * (before(loud, distance, False) & np.isin(kind, (BOOSTER, DAMPENER)))
            v = np.where(toned, v + np.where(v < 0, -push, push) * weight, v)
            between = [names[d] for d in range(1, distance)]
            so = np.any([np.isin(x, (word["so"], word["this"])) for x in between], axis=0) if between else np.zeros(len(v), dtype=bool)
            doubt = np.any([x == word["doubt"] for x in between], axis=0) if between else np.zeros(len(v), dtype=bool)
            factor = np.where(kind == NEGATOR, NEGATION, 1.0)
            factor[(names[distance] == word["without"]) & doubt] = 1.0
            factor[(names[distance] == word["never"]) & so] = STRENGTHENED
            v = np.where(toned, v * factor, v)
        least = toned & (names[1] == word["least"]) & ~np.isin(names[2], (word["at"], word["very"]))
        v[least] *= NEGATION
        buts = np.flatnonzero(numbers == word["but"])
        place = np.full(n, -1)
        place[owners[buts][::-1]] = buts[::-1]
        turn = place[owners]
        v *= np.where(turn < 0, 1.0, np.where(np.arange(len(v)) < turn, BEFORE_BUT, np.where(np.arange(len(v)) > turn, AFTER_BUT, 1.0)))

        bangs, asks = (pc.count_substring(texts, mark).to_numpy(zero_copy_only=False) for mark in "!?")
        emphasis = np.minimum(bangs, EXCLAMATION_MAX) * EXCLAMATION_STEP + np.where(
            asks > QUESTION_MAX_STEPS, QUESTION_CAP, np.where(asks > 1, asks * QUESTION_STEP, 0.0))
        total = np.bincount(owners, v, minlength=n)
        total = total + np.sign(total) * emphasis
        up = np.bincount(owners, np.where(v > 0, v + 1, 0), minlength=n)
        down = np.bincount(owners, np.where(v < 0, 1 - v, 0), minlength=n)
        flat = np.bincount(owners, v == 0, minlength=n)
        up, down = up + emphasis * (up > down), down + emphasis * (down > up)
        everything = up + down + flat
        empty = np.bincount(owners, minlength=n) == 0
        shares = {k: np.where(empty, 0.0, np.round(x / np.where(empty, 1.0, everything), 3)) for k, x in
                  (("positive", up), ("neutral", flat), ("negative", down))}
        return {"score": np.round(total / np.sqrt(total * total + NORMALIZER), 4), **shares}


def analyser_of(lexicon: DataFrame, phrases: DataFrame) -> Analyser:
    """An analyser from a lexicon (token, valence, kind) and a phrase table (phrase, kind, valence, wording), both of fixed size."""
    return Analyser([tuple(r) for r in lexicon.select(F.lower("token"), "kind", F.col("valence").cast("double")).dropna(subset=["kind"]).collect()],
                    [tuple(r) for r in phrases.select(F.lower("phrase"), "kind", F.col("valence").cast("double"), "wording").collect()])


def _analysed(batches: Iterator[pa.RecordBatch], analyser: Analyser, keys: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start in range(0, batch.num_rows, TEXTS_AT_ONCE):
            part = batch.slice(start, TEXTS_AT_ONCE)
            found = analyser.scores(part.column(keys))
            yield pa.record_batch([*part.columns[:keys], *(pa.array(x) for x in found.values())], [*part.schema.names[:keys], *found])


def analyse_texts(docs: DataFrame, text_col: str, keys: Sequence[str], analyser: Analyser) -> DataFrame:
    """``keys`` of every row with its text's ``score, positive, neutral, negative``."""
    sent = docs.sparkSession.sparkContext.broadcast(analyser)
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in docs.select(*keys).schema)
    return docs.select(*keys, F.col(text_col).cast("string")).mapInArrow(
        lambda it: _analysed(it, sent.value, len(keys)), f"{schema}, {RESULT}")
