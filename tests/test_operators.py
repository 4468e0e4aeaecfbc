import math
import random

import numpy as np
import pytest

from tonevol.operators.fill import densify_daily, forward_fill
from tonevol.operators.ranking import exact_quantiles, prefix_sums, rank_sum_test, roc_auc, roc_points
from tonevol.operators.regression import ols_hc3, ols_hc3_fit
from tonevol.operators.stats import pair_correlations


def test_forward_fill_stays_within_key(spark):
    df = spark.createDataFrame([("A", 1, 1.0), ("A", 2, None), ("B", 1, None), ("B", 2, 2.0)],
                               "k string, t int, v double")
    got = {(r.k, r.t): r.v for r in forward_fill(df, ["v"], ["k"], ["t"]).collect()}
    assert got == {("A", 1): 1.0, ("A", 2): 1.0, ("B", 1): None, ("B", 2): 2.0}


def test_densify_carries_measures_and_zeroes_counts(spark):
    import datetime as dt
    from tonevol.functions.dates import calendar
    cal = calendar(spark, dt.date(2020, 1, 1), dt.date(2020, 1, 4))
    daily = spark.createDataFrame([(dt.date(2020, 1, 2), 0.5, 3)], "date date, m double, n bigint")
    got = densify_daily(cal, daily, ["m"], ["n"]).orderBy("date").collect()
    assert [r.m for r in got] == [None, 0.5, 0.5, 0.5]
    assert [r.n for r in got] == [0, 3, 0, 0]


@pytest.mark.parametrize("parts", [1, 3, 7])
def test_exact_quantiles_match_numpy(spark, parts):
    rnd = random.Random(parts)
    rows = [(g, float(rnd.choice([rnd.randint(0, 5), rnd.random() * 100])))
            for g in ("a", "b", "c") for _ in range(rnd.randint(1, 400))]
    rows.append(("a", None))
    df = spark.createDataFrame(rows, "g string, v double").repartition(parts)
    probs = [0.0, 0.1, 0.25, 0.5, 0.75, 0.8, 1.0]
    got = {r.g: [r[f"q{i}"] for i in range(len(probs))] for r in exact_quantiles(df, ["g"], "v", probs).collect()}
    for g in ("a", "b", "c"):
        vals = np.array([v for gg, v in rows if gg == g and v is not None])
        assert got[g] == pytest.approx(list(np.quantile(vals, probs)), rel=1e-12, abs=1e-12)


def test_prefix_sums_are_strictly_before(spark):
    rows = [(i % 2, float(i), 1) for i in range(500)]
    df = spark.createDataFrame(rows, "g int, v double, c int").repartition(5)
    got = prefix_sums(df, ["g"], "v", ["c"]).collect()
    for r in got:
        assert r.c_before == sum(1 for g, v, _ in rows if g == r.g and v < r.v)


def brute_auc(labels, scores):
    pos = [s for y, s in zip(labels, scores) if y == 1]
    neg = [s for y, s in zip(labels, scores) if y == 0]
    if not pos or not neg:
        return None
    total = sum((p > n) + 0.5 * (p == n) for p in pos for n in neg)
    return total / (len(pos) * len(neg))


def test_auc_known_case_and_brute_force(spark):
    df = spark.createDataFrame([(0, 0.1), (0, 0.4), (1, 0.4), (1, 0.8)], "y int, s double")
    assert roc_auc(df, "y", "s").first()["auc"] == pytest.approx(0.875)
    rnd = random.Random(3)
    rows = [(rnd.randint(0, 1), round(rnd.random(), 2), rnd.randint(0, 2)) for _ in range(600)]
    df = spark.createDataFrame(rows, "y int, s double, g int").repartition(4)
    got = {r.g: r.auc for r in roc_auc(df, "y", "s", ["g"]).collect()}
    for g in range(3):
        sub = [(y, s) for y, s, gg in rows if gg == g]
        assert got[g] == pytest.approx(brute_auc([y for y, _ in sub], [s for _, s in sub]))


def test_auc_one_class_is_null(spark):
    df = spark.createDataFrame([(1, 0.2), (1, 0.3)], "y int, s double")
    assert roc_auc(df, "y", "s").first()["auc"] is None


def test_roc_trapezoid_equals_auc(spark):
    rnd = random.Random(5)
    rows = [(rnd.randint(0, 1), round(rnd.random(), 1)) for _ in range(300)]
    df = spark.createDataFrame(rows, "y int, s double")
    pts = sorted(((r.fpr, r.tpr) for r in roc_points(df, "y", "s").collect()))
    assert pts[0] == (0.0, 0.0) and pts[-1] == (1.0, 1.0)
    area = sum((b[0] - a[0]) * (a[1] + b[1]) / 2 for a, b in zip(pts, pts[1:]))
    assert area == pytest.approx(brute_auc(*zip(*rows)))


def test_rank_sum_known_case(spark):
    rows = [("a", 3.0), ("a", 4.0), ("a", 4.0), ("a", 6.0), ("b", 1.0), ("b", 2.0), ("b", 4.0)]
    got = rank_sum_test(spark.createDataFrame(rows, "g string, v double"), "v", "g", "a", "b").first()
    assert got.mw_u == 10.0
    assert got.mw_z == pytest.approx(1.284149, abs=1e-6)


def test_hc3_known_case(spark):
    df = spark.createDataFrame([(float(x), float(y)) for x, y in zip([1, 2, 3, 4, 5], [2, 4, 5, 4, 5])],
                               "x double, y double")
    out = {r.term: r for r in ols_hc3(spark, df, "y", ["x"]).collect()}
    assert out["intercept"].coef == pytest.approx(2.2)
    assert out["x"].coef == pytest.approx(0.6)
    assert out["intercept"].std_err == pytest.approx(1.689237, abs=1e-6)
    assert out["x"].std_err == pytest.approx(0.429760, abs=1e-6)
    assert out["x"].r2 == pytest.approx(0.6)


def test_hc3_matches_numpy(spark):
    rnd = np.random.default_rng(11)
    n = 200
    X = rnd.normal(size=(n, 3))
    y = 1 + X @ np.array([0.5, -1.0, 2.0]) + rnd.normal(size=n) * (1 + np.abs(X[:, 0]))
    rows = [tuple(map(float, list(X[i]) + [y[i]])) for i in range(n)] + [(None, 1.0, 1.0, 1.0)]
    df = spark.createDataFrame(rows, "a double, b double, c double, y double").repartition(3)
    fit = ols_hc3_fit(df, "y", ["a", "b", "c"])
    D = np.column_stack([np.ones(n), X])
    B = np.linalg.inv(D.T @ D)
    beta = B @ D.T @ y
    e = y - D @ beta
    h = np.einsum("ij,jk,ik->i", D, B, D)
    cov = B @ (D.T * (e ** 2 / (1 - h) ** 2)) @ D @ B
    assert fit["n"] == n
    assert fit["coef"] == pytest.approx(list(beta), rel=1e-9)
    assert fit["se"] == pytest.approx(list(np.sqrt(np.diag(cov))), rel=1e-9)


def test_pearson_pairwise_complete_and_constant(spark):
    rows = [(1.0, 1.0, 5.0), (2.0, 3.0, 5.0), (3.0, 2.0, 5.0), (9.0, None, 5.0), (None, 7.0, 5.0)]
    df = spark.createDataFrame(rows, "x double, y double, c double")
    got = {(r.x, r.y): r for r in pair_correlations(df, [("x", "y"), ("x", "c")]).collect()}
    assert got[("x", "y")].r == pytest.approx(0.5)
    assert got[("x", "y")].n == 3
    assert got[("x", "c")].r is None
    assert not math.isnan(got[("x", "y")].r)
