"""The study from a written panel, feed gaps, lag tests and resampling, against known answers and numpy."""

import datetime as dt
import json
import math

import numpy as np
import pyarrow as pa
import pytest

from tonevol import config
from tonevol.operators import bootstrap
from tonevol.plans import causality, direction, panel, saved_study, study
from tonevol.sources.news import feed_completeness


@pytest.fixture(scope="module")
def small_panel(spark, data_root):
    return panel.panel_of(spark, f"{data_root}/sf0.001")


@pytest.mark.parametrize("fmt", ["parquet", "csv"])
def test_written_panel_comes_back_whole(spark, small_panel, tmp_path, fmt):
    empty = spark.createDataFrame([(dt.date(2030, 1, 1), "ZZ, \"Z\"", *[None] * 30, "vix,treasury_yield")], panel.PANEL_SCHEMA)
    rows = small_panel.unionByName(empty)
    back = panel.read_panel(spark, panel.write_panel(rows, str(tmp_path), fmt), fmt)
    assert back.columns == config.PANEL_COLUMNS and back.dtypes == rows.dtypes
    assert back.exceptAll(rows).count() == rows.exceptAll(back).count() == 0


def test_study_of_a_written_panel_equals_the_named_queries(spark, small_panel, tmp_path, monkeypatch):
    monkeypatch.setitem(direction.GBT_PARAMS, "maxIter", 3)
    found = {(r["section"], r["metric"]): (r["value"], r["fitted_value"]) for r in
             saved_study.study_of_panel(spark, small_panel, str(tmp_path)).collect()}
    assert len(found) == 25
    clean = panel.clean_panel(small_panel)
    h1 = study.h1_sentiment_groups(clean)
    tests = study.h1_group_tests(h1).first()
    for name in ("n_neg", "n_pos", "mean_neg", "mean_pos", "welch_t", "welch_p", "mw_p", "cohens_d"):
        assert found["h1", name] == (pytest.approx(tests[name], rel=1e-9), None)
    regimes = {r["regime"]: r for r in study.regime_correlation(h1).collect()}
    assert found["h2", "r_stress"][0] == pytest.approx(regimes["stress"]["r"]) and found["h2", "amplification"][0] == pytest.approx(regimes["calm"]["amplification"])
    assert found["panel", "clean_rows"][0] == clean.count() and found["h2", "interaction_p"][0] is not None
    assert all(v is None and 0 <= f <= 1 for (s, m), (v, f) in found.items() if m in ("auc_a", "auc_b"))
    for name in ("clean_panel", "clean_report", "hypothesis_summary"):
        assert spark.read.parquet(f"{tmp_path}/{name}").count() > 0


def test_gaps_in_page_chains_are_found(spark):
    # Responses are made up for the test.
    page = lambda *ids, more=None: json.dumps({"results": [{"id": i, "tickers": ["A"]} for i in ids]} | ({"next_url": more} if more else {}))
    rows = [("whole", 1, 200, page("a", "b", more="u")), ("whole", 2, 429, "{}"), ("whole", 2, 200, page("b", "c")),
            ("gap", 1, 200, page("a", more="u")), ("gap", 2, 500, page("x")), ("gap", 4, 200, page(None)),
            ("open", 1, 200, page("a", more="u")), ("failed", 1, 429, "busy"), ("odd", 1, 200, '{"results": {"id": 1}}'), ("odd", 2, 200, "[1]"),
            ("refetched", 1, 200, page("a")), ("refetched", 1, 200, page("a", more="u")), ("blank", 1, 200, '{"results": [], "next_url": null}')]
    frame = spark.createDataFrame([(i, t, p, dt.datetime(2024, 1, 1) + dt.timedelta(hours=i), s, b) for i, (t, p, s, b) in enumerate(rows)],
                                  "response_id long, request_ticker string, page_no int, fetched_at timestamp, http_status int, body string")
    found = {r[0]: tuple(r)[1:] for r in feed_completeness(frame).collect()}
    assert found == {"whole": (3, 1, 2, 0, True, True, 3), "gap": (3, 1, 4, 2, True, False, 1), "open": (1, 0, 1, 0, False, False, 1),
                     "failed": (1, 1, None, 0, False, False, 0), "odd": (2, 2, None, 0, False, False, 0),
                     "refetched": (2, 0, 1, 0, False, False, 1), "blank": (1, 0, 1, 0, True, True, 0)}


def _days(spark, tone, volatility):
    rows = [("IDX", dt.date(2024, 1, 1) + dt.timedelta(days=i), s, v) for i, (s, v) in enumerate(zip(tone, volatility))]
    return spark.createDataFrame(rows, "ticker string, date date, polygon_sentiment_mean double, parkinson_vol double").repartition(4)


def test_lag_tests_match_numpy(spark):
    draw = np.random.default_rng(5)
    s = draw.normal(size=300)
    v = np.concatenate([[0.0], 0.5 * s[:-1]]) + draw.normal(size=300)
    found = {(r["direction"], r["lag"]): r for r in causality.granger_tests(_days(spark, s.tolist(), v.tolist())).collect()}
    assert len(found) == 10
    for name, target, cause in (("sentiment_to_volatility", v, s), ("volatility_to_sentiment", s, v)):
        for lag in range(1, 6):
            y = target[lag:]
            own = np.column_stack([np.ones(len(y)), *(target[lag - k:-k] for k in range(1, lag + 1))])
            full = np.column_stack([own, *(cause[lag - k:-k] for k in range(1, lag + 1))])
            least, most = (float(((y - x @ np.linalg.lstsq(x, y, rcond=None)[0]) ** 2).sum()) for x in (own, full))
            free = len(y) - 2 * lag - 1
            row = found[name, lag]
            assert row["n_obs"] == len(y) and row["f_stat"] == pytest.approx((least - most) / lag / (most / free), rel=1e-8)
    assert found["sentiment_to_volatility", 1]["predicts"] and found["sentiment_to_volatility", 1]["p"] < 1e-6


def test_lag_tests_of_dependent_or_short_series_are_null(spark):
    steady = causality.granger_tests(_days(spark, [0.5] * 40, [float(i % 7) for i in range(40)])).collect()
    assert len(steady) == 10 and all(r["f_stat"] is None and r["p"] is None and r["predicts"] is None for r in steady)
    short = causality.granger_tests(_days(spark, [0.1, 0.4, 0.2], [1.0, 3.0, 2.0])).collect()
    assert sorted((r["lag"], r["n_obs"]) for r in short)[::2] == [(1, 2), (2, 1), (3, 0), (4, 0), (5, 0)] and not any(r["f_stat"] for r in short)


def test_upper_tail_of_f(spark):
    from tonevol.functions.tails import f_upper_p
    from pyspark.sql import functions as F
    # Known 5 % points of the F distribution.
    rows = spark.createDataFrame([(4.964603, 1, 10), (3.325835, 5, 10), (0.0, 2, 3)], "f double, a int, b int")
    assert [r[0] for r in rows.select(f_upper_p(F.col("f"), F.col("a"), F.col("b"))).collect()] == pytest.approx([0.05, 0.05, 1.0], abs=1e-6)


def test_regime_sample_is_equally_large_and_repeatable(spark, small_panel):
    h1 = study.h1_sentiment_groups(panel.clean_panel(small_panel))
    sizes = {r["regime"]: r["count"] for r in study.with_regime(h1).groupBy("regime").count().collect()}
    draw = lambda frame, **more: {tuple(r) for r in study.regime_sample_rows(frame, **more).collect()}
    some = draw(h1, n=50)
    assert [sum(r[0] == regime for r in some) for regime in sizes] == [50, 50]
    assert some == draw(h1.repartition(5), n=50) != draw(h1, n=50, seed=43)
    assert len(draw(h1, n=10 ** 6)) == sum(sizes.values())


def test_resamples_have_the_same_size_and_their_areas_equal_all_pairs_compared(spark, monkeypatch):
    monkeypatch.setattr(bootstrap, "BLOCK_ROWS", 60)
    draw = np.random.default_rng(8)
    rows = [(i, int(draw.random() < 0.4), float(draw.integers(12)), float(draw.random())) for i in range(240)]
    frame = spark.createDataFrame([*rows, (900, None, 0.5, 0.5)], "k int, y int, a double, b double")
    drawn = []
    plain = bootstrap._draws
    keyed = {r["h"]: r["k"] for r in frame.selectExpr("xxhash64(k) AS h", "k").collect()}
    blocks = {}
    for h, k in keyed.items():
        if k != 900:
            blocks.setdefault(h % 4, []).append((h, *rows[k][1:]))
    sizes = np.array([len(blocks.get(b, [])) for b in range(4)], dtype=float)
    for b, own in blocks.items():
        table = pa.table([pa.array(c) for c in zip(*own)], ["order", "label", "score0", "score1"]).append_column("block", pa.array([b] * len(own), pa.int32()))
        drawn += plain(table, sizes, 15, 3, 2).to_pylist()
    found = bootstrap.resampled_areas(frame.repartition(3), "y", ["a", "b"], ["k"], 15, 3)
    for m in (0, 1):
        own = [(r["score"], r["label"], np.frombuffer(r["weights"], np.uint32).astype(float)) for r in drawn if r["model"] == m]
        assert (sum(w for _, _, w in own) == 240).all()
        up, down = [(s, w) for s, y, w in own if y], [(s, w) for s, y, w in own if not y]
        pairs = sum(w * v * ((s > t) + (s == t) / 2) for s, w in up for t, v in down)
        assert found[:, m] == pytest.approx(pairs / (sum(w for _, w in up) * sum(v for _, v in down)))


def test_equal_models_gain_nothing(spark):
    rows = spark.createDataFrame([("A", dt.date(2024, 1, 1) + dt.timedelta(days=i), i % 2, math.sin(i), math.sin(i)) for i in range(80)],
                                 "ticker string, date date, vol_up int, prob_a double, prob_b double")
    assert tuple(direction.bootstrap_auc_gain(rows, n_boot=20).first()) == (20, 0.0, 0.0, 0.0, 0.0, False)
