"""The complete tone analyser: hand-worked texts, and a plain version that reads one text at a time."""

import math
import random

import pyarrow as pa
import pytest

from tonevol.functions.full_sentiment import OUTER_MARKS, Analyser, analyse_texts

LEXICON = [("good", "word", 2.0), ("bad", "word", -2.5), ("risk", "word", -1.3), ("growth", "word", 1.4), ("strong", "word", 1.8),
           ("very", "booster", None), ("slightly", "dampener", None), ("not", "negator", None), ("never", "negator", None),
           ("without", "negator", None), (":)", "word", 1.9)]
PHRASES = [("\U0001f680", "emoji", None, "very strong momentum"), ("❌", "emoji", None, "not good"), ("\U0001f9f5", "emoji", None, "spool of thread"),
           ("not bad", "idiom", 1.5, None), ("price alert", "special", None, None), ("price alert up", "idiom", 0.4, None),
           ("very company", "special", None, None), ("growth stock", "special", None, None), ("alert up now", "idiom", 3.0, None),
           ("risk on", "idiom", 1.3, None)]


def scale(total):
    return round(total / math.sqrt(total * total + 15), 4)


def tone(*texts):
    return Analyser(LEXICON, PHRASES).scores(pa.array(texts, pa.string()))["score"].tolist()


@pytest.mark.parametrize("text, total", [
    ("a good day", 2.0), ("“Good”, they said", 2.0), ("a very good day", 2.293), ("a slightly bad day", -2.207), ("not a good day", 2.0 * -0.74),
    ("not very good", 2.293 * -0.74), ("very not good", 2.0 * -0.74 - 0.293 * 0.95), ("VERY good day", 2.0 + 0.293 + 0.733),
    ("GOOD day", 2.733), ("GOOD DAY", 2.0), ("wasn’t good", 2.0 * -0.74),
    ("rockets \U0001f680", 1.8 + 0.293), ("up\U0001f680\U0001f680", 2 * (1.8 + 0.293)), ("❌", -1.48), ("\U0001f9f5 good", 2.0),
    ("that is not bad", 1.5), ("very not bad", 1.5), ("not bad but bad", 0.75 - 2.5 * 1.5),  # An idiom keeps its own valence.
    ("price alert good", 2.0), ("price alert up good", 2.4), ("price alert up now", 0.4),  # The longest phrase from the left.
    ("very company good", 2.0), ("growth stock", 0.0), ("growth stocks", 1.4), ("risk on risk", 1.3 - 1.3),
    ("never so good", 2.0 * 1.25), ("never good", -1.48), ("without doubt good", 2.0), ("without a good", -1.48),
    ("least good", -1.48), ("at least good", 2.0), ("kind of good", 2.0 - 0.293), ("nice :) day", 1.9),
    ("good!!", 2.584), ("good!!!!!!", 2.0 + 4 * 0.292), ("good??", 2.36), ("good????", 2.96), ("!!!", 0.0)])
def test_hand_worked_texts(text, total):
    assert tone(text) == [scale(total)]


def plain(text):
    """The same rules, word by word."""
    marks = {p: w.split() for p, k, _, w in PHRASES if k == "emoji"}
    kinds = {t: (k, v or 0.0) for t, k, v in LEXICON}
    phrases = {tuple(p.split()): (k, v or 0.0) for p, k, v, _ in PHRASES if k != "emoji"} | {
        ("kind", "of"): ("dampener", 0.0), ("sort", "of"): ("dampener", 0.0)}
    spaced = (text or "").replace("’", "'")
    for mark in marks:
        spaced = spaced.replace(mark, f" {mark} ")
    words = []
    for written in spaced.split():
        bare = written if written.lower() in kinds or written in marks else written.strip(OUTER_MARKS)
        if written in marks:
            words += [(w, False) for w in marks[written]]
        elif bare:
            words.append((bare.lower(), written.strip(OUTER_MARKS).isupper()))
    loud = 0 < sum(c for _, c in words) < len(words)
    units, i = [], 0
    while i < len(words):
        for size in (3, 2):
            kind = phrases.get(tuple(w for w, _ in words[i:i + size]))
            if kind:
                units.append(("", words[i][1] and loud, *kind))
                i += size
                break
        else:
            word, capitals = words[i]
            kind = ("negator", 0.0) if "n't" in word else kinds.get(word, ("", 0.0))
            units.append((word, capitals and loud, *kind))
            i += 1
    values = []
    for i, (_, capitals, kind, v) in enumerate(units):
        if kind == "word":
            v += math.copysign(0.733, v) if capitals else 0
            for d, weight in ((1, 1.0), (2, 0.95), (3, 0.9)):
                if i < d:
                    break
                name, shouted, other, _ = units[i - d]
                between = [u[0] for u in units[i - d + 1: i]]
                push = {"booster": 0.293, "dampener": -0.293}.get(other, 0.0)
                push += 0.733 if push and shouted else 0
                v += (-push if v < 0 else push) * weight
                if name == "never" and {"so", "this"} & set(between):
                    v *= 1.25
                elif other == "negator" and not (name == "without" and "doubt" in between):
                    v *= -0.74
            if i and units[i - 1][0] == "least" and not (i > 1 and units[i - 2][0] in ("at", "very")):
                v *= -0.74
        values.append(v)
    names = [u[0] for u in units]
    if "but" in names:
        values = [v * (0.5 if i < names.index("but") else 1.5) for i, v in enumerate(values)]
    total = sum(values)
    asks = (text or "").count("?")
    emphasis = min((text or "").count("!"), 4) * 0.292 + (0.96 if asks > 3 else asks * 0.18 if asks > 1 else 0)
    up, down = sum(v + 1 for v in values if v > 0), sum(1 - v for v in values if v < 0)
    flat = values.count(0)
    up, down = up + emphasis * (up > down), down + emphasis * (down > up)
    shares = [x / (up + down + flat) for x in (up, flat, down)] if values else [0, 0, 0]
    return [scale(total + math.copysign(emphasis, total) * (total != 0)), *shares]


def test_texts_of_a_table_equal_the_plain_version(spark):
    draw = random.Random(3)
    marks = [w for w, _, _ in LEXICON] + [w for p, *_ in PHRASES for w in p.split()] + [
        "GOOD", "VERY", "NOT", "but", "so", "this", "doubt", "least", "at", "kind", "of", "don't", "day", "day", "X", "!", "??", "(good)", "Price", "—"]
    texts = [None, "", " ", "good " * 5000] + [" ".join(draw.choice(marks) for _ in range(draw.randint(0, 14))) for _ in range(3000)]
    docs = spark.createDataFrame([(i, t, 0.0) for i, t in enumerate(texts)], "id long, text string, score double")
    found = {r["id"]: tuple(r)[1:] for r in analyse_texts(docs, "text", ["id"], Analyser(LEXICON, PHRASES)).collect()}
    assert len(found) == len(texts)
    for i, text in enumerate(texts):
        assert found[i] == pytest.approx(plain(text), abs=6e-4), text
    assert analyse_texts(docs.limit(0), "text", ["id"], Analyser(LEXICON, PHRASES)).count() == 0
