import datetime as dt

import pytest
from pyspark.sql import functions as F

from tonevol.functions.dates import parse_instant, parse_post_time, utc_day
from tonevol.functions.sentiment import Lexicon, score_texts
from tonevol.functions.tails import normal_two_sided_p, t_two_sided_p, t_upper_p
from tonevol.sources.index_feeds import fear_greed_bucket
from tonevol.sources.posts import label_score


def test_post_times_parse_to_utc_days(spark):
    rows = [("2020-01-01T23:30:00-05:00",), ("Wed Apr 08 23:59:00 +0000 2020",), ("junk",),
            ("2021-03-04",), ("2021-03-04 13:22:05",), ("",), (None,), ("N/A",), ("2021",)]
    df = spark.createDataFrame(rows, "s string")
    got = [r[0] for r in df.select(utc_day(parse_post_time(F.col("s")))).collect()]
    assert got == [dt.date(2020, 1, 2), dt.date(2020, 4, 8), None, dt.date(2021, 3, 4),
                   dt.date(2021, 3, 4), None, None, None, None]


def test_news_instants_need_a_zone(spark):
    rows = [("2020-02-19T20:11:24Z",), ("2020-02-19T22:11:24.123-05:00",), ("2020-02-19 20:11:24",),
            ("",), ("soon",)]
    got = [r[0] for r in spark.createDataFrame(rows, "s string")
           .select(utc_day(parse_instant(F.col("s")))).collect()]
    assert got == [dt.date(2020, 2, 19), dt.date(2020, 2, 20), None, None, None]


def test_tails_at_known_critical_values(spark):
    row = spark.range(1).select(
        normal_two_sided_p(F.lit(1.959964)).alias("z"),
        t_two_sided_p(F.lit(2.228139), F.lit(10.0)).alias("t"),
        t_upper_p(F.lit(-2.228139), F.lit(10.0)).alias("lower"),
        normal_two_sided_p(F.lit(None).cast("double")).alias("null")).first()
    assert row["z"] == pytest.approx(0.05, abs=1e-6)
    assert row["t"] == pytest.approx(0.05, abs=1e-6)
    assert row["lower"] == pytest.approx(0.975, abs=1e-6)
    assert row["null"] is None


def test_fear_greed_buckets(spark):
    vals = [25, 26, 45, 46, 55, 56, 75, 76, None]
    df = spark.createDataFrame([(v,) for v in vals], "v int")
    got = [r[0] for r in df.select(fear_greed_bucket(F.col("v"))).collect()]
    assert got == [-1, -0.5, -0.5, 0, 0, 0.5, 0.5, 1, None]


def test_labels_map_to_scores(spark):
    df = spark.createDataFrame([("POSITIVE",), ("0",), ("1",), ("bullish",), ("",), (None,)], "l string")
    got = [r[0] for r in df.select(label_score(F.col("l"))).collect()]
    assert got == [1.0, -1.0, 0.0, None, None, None]


LEX = Lexicon({"good": ("word", 2.0), "bad": ("word", -2.5), "not": ("negator", None),
               "very": ("booster", None), "slightly": ("dampener", None), "🚀": ("word", 1.5)})


@pytest.mark.parametrize("text,expected", [
    ("good", 0.4588), ("not good", -0.3570), ("", 0.0), (None, 0.0), ("nothing here", 0.0),
    ("GOOD day", 0.5766), ("very not good", -0.3991), ("good but bad!!", -0.6524),
    ("“good”", 0.4588), ("slightly bad??", -0.5525), ("GOOD", 0.4588), ("🚀", 0.3612),
    ("good bad", -0.1280),
])
def test_lexicon_scores(spark, text, expected):
    df = spark.createDataFrame([(text,)], "t string")
    assert score_texts(df, "t", LEX).first()["score"] == pytest.approx(expected, abs=1e-4)


def test_scores_match_a_plain_python_scorer(spark):
    import math
    import random
    import string

    kinds = {"good": ("word", 2.0), "bad": ("word", -2.5), "not": ("negator", None),
             "very": ("booster", None), "slightly": ("dampener", None)}
    words = list(kinds) + ["BAD", "GOOD", "but", "x", "y!", "z?", "Very", "Not"]

    def strip(t):
        while t and t[0] in string.punctuation:
            t = t[1:]
        while t and t[-1] in string.punctuation:
            t = t[:-1]
        return t

    def brute(text):
        toks = [strip(t) for t in text.split()]
        toks = [t for t in toks if t]
        low = [t.lower() for t in toks]
        upper = [t.isupper() for t in toks]
        capdiff = any(upper) and any(not u and t.upper() != t.lower() for t, u in zip(toks, upper))
        bi = low.index("but") if "but" in low else -1
        vals = []
        for i, t in enumerate(low):
            k = kinds.get(t)
            if not k or k[0] != "word":
                continue
            v = k[1]
            if upper[i] and capdiff:
                v += 0.733 if v > 0 else -0.733
            for d, f in ((1, 1.0), (2, 0.95), (3, 0.9)):
                if i - d < 0:
                    continue
                kk = kinds.get(low[i - d], (None,))[0]
                if kk == "booster":
                    v += (-0.293 if v < 0 else 0.293) * f
                elif kk == "dampener":
                    v -= (-0.293 if v < 0 else 0.293) * f
            v *= (-0.74) ** sum(kinds.get(x, (None,))[0] == "negator" for x in low[max(0, i - 3): i])
            if bi >= 0:
                v *= 0.5 if i < bi else 1.5 if i > bi else 1.0
            vals.append(v)
        if not vals:
            return 0.0
        s = sum(vals)
        amp = min(text.count("!"), 4) * 0.292
        q = text.count("?")
        amp += 0.96 if q > 3 else q * 0.18 if q > 1 else 0.0
        s = s + amp if s > 0 else s - amp if s < 0 else 0.0
        return s / math.sqrt(s * s + 15)

    rnd = random.Random(7)
    texts = [" ".join(rnd.choice(words) for _ in range(rnd.randint(0, 12))) for _ in range(300)]
    lex = Lexicon(kinds)
    got = score_texts(spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, t string"),
                      "t", lex).orderBy("i").collect()
    for row, text in zip(got, texts):
        assert row["score"] == pytest.approx(brute(text), abs=6e-5), text


def test_a_large_lexicon_scores(spark):
    words = spark.range(25_000).selectExpr("concat('w', id) AS token", "2.0D AS valence", "'word' AS kind")
    texts = spark.createDataFrame([("w24999 it is",), ("w25000 it is",)], "t string")
    assert [r["score"] for r in score_texts(texts, "t", Lexicon.from_table(words)).collect()] == [0.4588, 0.0]


def test_a_text_goes_to_python_once_and_white_space_is_unicode(spark):
    # Made-up texts; a unit separator joins words, a no-break space and a next-line character part them.
    texts = spark.createDataFrame([("x\u00a0good",), ("x\u0085good",), ("x\x1fgood",), ("\u00abgood\u00bb",)], "t string")
    scored = score_texts(texts, "t", LEX)
    assert [r["score"] for r in scored.collect()] == [0.4588, 0.4588, 0.0, 0.4588]
    assert scored._jdf.queryExecution().sparkPlan().toString().count("ArrowEvalPython") == 1
