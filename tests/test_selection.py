"""Quantiles by selection, range sums, correlations and carried values against numpy."""

import numpy as np
import pytest

from tonevol.operators import ranking
from tonevol.operators.fill import forward_fill
from tonevol.operators.stats import CoMoments, pair_correlations

PROBS = [0.0, 0.1, 0.25, 0.5, 0.975, 1.0]


def _rows(spark, groups):
    rows = [(g, None if np.isnan(v) else float(v)) for g, values in groups.items() for v in values]
    return spark.createDataFrame(rows, "g string, v double").repartition(5)


@pytest.mark.parametrize("most", [ranking.SORTED_VALUES, 20])
def test_quantiles_equal_numpy_however_often_ranges_are_split(spark, monkeypatch, most):
    monkeypatch.setattr(ranking, "SORTED_VALUES", most)
    monkeypatch.setattr(ranking, "SPLITS", 16)
    draw = np.random.default_rng(3)
    groups = {"even": draw.random(900), "tied": draw.integers(0, 5, 700).astype(float), "one": np.array([7.5]), "same": np.full(50, -2.0),
              "outlier": np.append(draw.normal(size=400), [1e12, -1e9]), None: draw.exponential(size=300), "gaps": np.append(draw.random(99), np.nan)}
    found = {r["g"]: [r[f"q{i}"] for i in range(len(PROBS))] for r in
             ranking.exact_quantiles(_rows(spark, groups), ["g"], "v", PROBS).collect()}
    assert set(found) == set(groups)
    for g, values in groups.items():
        assert found[g] == pytest.approx(np.quantile(values[~np.isnan(values)], PROBS), rel=1e-12)
    whole = ranking.exact_quantiles(_rows(spark, {"a": groups["even"]}), [], "v", [0.5]).collect()
    assert [r[0] for r in whole] == pytest.approx([np.median(groups["even"])])
    assert ranking.exact_quantiles(_rows(spark, {"a": [np.nan]}), [], "v", [0.5]).count() == 0


def test_range_sums_equal_running_sums(spark):
    draw = np.random.default_rng(4)
    rows = [("ab"[i % 2], int(v), int(draw.integers(9))) for i, v in enumerate(draw.permutation(2000))]
    found = ranking.prefix_sums(spark.createDataFrame(rows, "g string, v int, w int").repartition(7), ["g"], "v", ["w"]).collect()
    assert len(found) == 2000
    for g in "ab":
        own = sorted((v, w) for h, v, w in rows if h == g)
        before = np.cumsum([0, *(w for _, w in own)])
        assert {r["v"]: r["w_before"] for r in found if r["g"] == g} == {v: before[k] for k, (v, _) in enumerate(own)}


def test_a_series_without_a_key_fills_across_ranges(spark):
    draw = np.random.default_rng(2)
    rows = [(int(i), *(float(i) if draw.random() < share else None for share in (0.3, 0.002, 0.0))) for i in draw.permutation(3000)]
    found = {r["t"]: tuple(r)[1:] for r in forward_fill(spark.createDataFrame(rows, "t int, a double, b double, c double").repartition(9),
                                                       ["a", "b", "c"], [], ["t"]).collect()}
    last = [None, None, None]
    for t, *values in sorted(rows):
        last = [old if new is None else new for old, new in zip(last, values)]
        assert found[t] == tuple(last)


def test_correlations_of_pairwise_complete_rows_equal_numpy(spark):
    draw = np.random.default_rng(6)
    x = draw.normal(size=(400, 4)) @ draw.normal(size=(4, 4)) + [0, 1e6, -5, 0]
    x[draw.random(x.shape) < 0.2] = np.nan
    x[:, 3] = 0.1  # A column without variance has no correlation.
    frame = spark.createDataFrame([[None if np.isnan(v) else float(v) for v in row] for row in x], "a double, b double, c double, d double").repartition(6)
    found = {(r["x"], r["y"]): (r["n"], r["r"]) for r in pair_correlations(frame, [("a", "b"), ("b", "a"), ("b", "c"), ("a", "a"), ("a", "d")]).collect()}
    for (p, q), (n, r) in found.items():
        both = x[:, ["abcd".index(p), "abcd".index(q)]]
        both = both[~np.isnan(both).any(axis=1)]
        assert n == len(both) and (r is None if q == "d" else r == pytest.approx(np.corrcoef(both.T)[0, 1], rel=1e-9))
    assert pair_correlations(frame.limit(0), [("a", "b")]).first()[2:] == (0, None)


def test_summaries_merge_in_any_order():
    x = np.random.default_rng(1).normal(size=(60, 3))
    parts = [CoMoments.of(x[a:b]) for a, b in ((0, 1), (1, 30), (30, 60))]
    for order in ((0, 1, 2), (2, 0, 1)):
        a, b, c = (parts[k] for k in order)
        assert np.allclose(a.merged(b.merged(c)).cross, np.cov(x.T) * 59)
