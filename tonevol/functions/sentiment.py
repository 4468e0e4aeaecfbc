"""Rule-based lexicon scoring of texts, as one projection.

Rules (a reduced form of the valence-aware scheme of Hutto and Gilbert, 2014):

* Split on Unicode white space, strip leading and trailing Unicode
  punctuation, drop empty tokens.
* A token whose lower case is a lexicon ``word`` has its valence v. If the
  token is ALL CAPS and the text also has words (tokens with a letter) that are not, v moves
  ``CAPS_BOOST`` away from 0.
* For the tokens 1, 2 and 3 places before it, in that order, with weights
  1, 0.95 and 0.9: a ``booster`` moves v ``BOOST`` x weight away from 0, a
  ``dampener`` the same toward 0. After them, each ``negator`` there
  multiplies v by ``NEGATION``.
* Valences before the first "but" weigh 0.5, those after it 1.5.
* A nonzero sum S moves away from 0 by 0.292 per "!" (at most 4), plus 0.18
  per "?" when there are 2 or 3, or 0.96 when there are more.
* score = S / sqrt(S^2 + 15), rounded to 4 places; no lexicon word gives 0.

The lexicon is a table (token, valence, kind). It is collected once and sent to the tasks, so
scoring needs no shuffle. Only texts go to Python, in Arrow batches, and only their sums S come
back. A task looks each different token up once, as most tokens of a text were seen before.
"""

from __future__ import annotations

import re
import unicodedata
from collections.abc import Callable, Iterator
from functools import lru_cache
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Rule constants of the scoring scheme.
CAPS_BOOST = 0.733
BOOST = 0.293
NEGATION = -0.74
BEFORE_BUT = 0.5
AFTER_BUT = 1.5
EXCLAMATION_STEP = 0.292
EXCLAMATION_MAX = 4
QUESTION_STEP = 0.18
QUESTION_MAX_STEPS = 3
QUESTION_CAP = 0.96
NORMALIZER = 15.0
DISTANCE_WEIGHTS = (1.0, 0.95, 0.9)

#: Different tokens that a task remembers.
KNOWN_TOKENS = 1 << 17


class Lexicon:
    """A token lexicon ready for scoring: token -> (kind, valence)."""

    def __init__(self, entries: dict[str, tuple[str, float | None]]):
        self.entries = entries

    @classmethod
    def from_table(cls, lexicon: DataFrame) -> "Lexicon":
        """Collect a (token, valence, kind) table of any size.

        Tokens are lower-cased; a later duplicate of a token is ignored.
        """
        rows = (lexicon.select(F.lower("token").alias("token"), "kind",
                               F.col("valence").cast("double").alias("valence"))
                .where(F.col("token").isNotNull() & F.col("kind").isNotNull())
                .orderBy("token", "kind").collect())
        entries: dict[str, tuple[str, float | None]] = {}
        for r in rows:
            entries.setdefault(r["token"], (r["kind"], r["valence"]))
        return cls(entries)


# A run of characters without Unicode white space.
_TOKEN = re.compile("[^\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]+")


class Token(NamedTuple):
    """What the rules ask about a token."""

    kind: str | None
    valence: float
    all_caps: bool
    other_case: bool
    is_but: bool


def _without_outer_punctuation(token: str) -> str:
    first, last = 0, len(token)
    while first < last and unicodedata.category(token[first])[0] == "P":
        first += 1
    while first < last and unicodedata.category(token[last - 1])[0] == "P":
        last -= 1
    return token[first:last]


def _token(text: str, entries: dict[str, tuple[str, float | None]]) -> Token | None:
    """The token that ``text`` is without its outer punctuation; None if nothing is left."""
    text = _without_outer_punctuation(text)
    if not text:
        return None
    low, up = text.lower(), text.upper()
    kind, valence = entries.get(low, (None, None))
    if kind == "word" and valence is None:
        kind = None
    all_caps = up == text and low != text
    return Token(kind, valence or 0.0, all_caps, up != low and not all_caps, low == "but")


def _valence(tokens: list[Token], i: int, caps_differ: bool) -> float:
    """The valence of word ``i`` after capitals and the three tokens before it."""
    v = tokens[i].valence
    if caps_differ and tokens[i].all_caps:
        v += CAPS_BOOST if v > 0 else -CAPS_BOOST
    before = [token.kind for token in tokens[max(0, i - 3): i][::-1]]
    for kind, weight in zip(before, DISTANCE_WEIGHTS):
        if kind == "booster":
            v += (-BOOST if v < 0 else BOOST) * weight
        elif kind == "dampener":
            v -= (-BOOST if v < 0 else BOOST) * weight
    for _ in range(before.count("negator")):
        v *= NEGATION
    return v


def _valence_sum(text: str, token_of: Callable[[str], Token | None]) -> float | None:
    """The sum S of a text's valences; None if it has no lexicon word."""
    tokens = [token for token in map(token_of, _TOKEN.findall(text)) if token]
    words = [i for i, token in enumerate(tokens) if token.kind == "word"]
    if not words:
        return None
    caps_differ = any(token.all_caps for token in tokens) and any(token.other_case for token in tokens)
    but = next((i for i, token in enumerate(tokens) if token.is_but), None)
    total = 0.0
    for i in words:
        weight = 1.0 if but is None or i == but else BEFORE_BUT if i < but else AFTER_BUT
        total += _valence(tokens, i, caps_differ) * weight
    return total


def _valence_sums(texts: Column, lexicon: Lexicon) -> Column:
    entries = lexicon.entries

    @F.arrow_udf("double")
    def sums(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        token_of = lru_cache(KNOWN_TOKENS)(lambda text: _token(text, entries))
        for batch in batches:
            yield pa.array([_valence_sum(text, token_of) if text else None for text in batch.to_pylist()], pa.float64())

    return sums(texts)


def _char_count(text: Column, ch: str) -> Column:
    t = F.coalesce(text, F.lit(""))
    return F.length(t) - F.length(F.replace(t, F.lit(ch), F.lit("")))


def score_texts(df: DataFrame, text_col: str, lexicon: Lexicon, out_col: str = "score") -> DataFrame:
    """Add ``out_col``, the compound tone in [-1, 1] of ``text_col``, to every row."""
    bangs = F.least(_char_count(F.col(text_col), "!"), F.lit(EXCLAMATION_MAX)) * EXCLAMATION_STEP
    qmarks = _char_count(F.col(text_col), "?")
    questions = (F.when(qmarks > QUESTION_MAX_STEPS, QUESTION_CAP)
                 .when(qmarks > 1, qmarks * QUESTION_STEP).otherwise(0.0))
    emphasis = bangs + questions
    s = (F.when(F.col("_sx_s") > 0, F.col("_sx_s") + emphasis)
         .when(F.col("_sx_s") < 0, F.col("_sx_s") - emphasis).otherwise(F.lit(0.0)))
    compound = F.round(s / F.sqrt(s * s + NORMALIZER), 4)
    return (df.withColumn("_sx_s", _valence_sums(F.col(text_col), lexicon))
            .withColumn(out_col, F.when(F.col("_sx_s").isNull(), F.lit(0.0)).otherwise(compound)).drop("_sx_s"))
