"""Queries without reference SQL, checked against brute force or held-out accuracy."""

import datetime as dt
import math
import os
import random

import numpy as np
import pytest

from tonevol.plans import direction, panel, profiling, study


@pytest.fixture(scope="module")
def sf(data_root):
    return os.path.join(data_root, "sf0.001")


def t_two_sided(t, df, steps=200_000):
    """Two-sided Student-t tail by numerical integration of the density."""
    c = math.exp(math.lgamma((df + 1) / 2) - math.lgamma(df / 2)) / math.sqrt(df * math.pi)
    x = np.linspace(0, abs(t), steps)
    dens = c * (1 + x * x / df) ** (-(df + 1) / 2)
    inner = np.trapezoid(dens, x)
    return max(0.0, 1 - 2 * inner)


def test_sample_is_repeatable_whatever_the_partitioning(spark, sf):
    clean = panel.panel_clean_job(spark, sf)
    a = {(r.ticker, r.date) for r in profiling.sample_rows(clean, n=300).collect()}
    b = {(r.ticker, r.date) for r in profiling.sample_rows(clean.repartition(7), n=300).collect()}
    assert a == b and len(a) == 300
    eligible = clean.where("volatility_21d IS NOT NULL AND polygon_sentiment_mean IS NOT NULL").count()
    assert profiling.sample_rows(clean, n=10 ** 9).count() == eligible
    # Exactly the n rows with the smallest hash keys are taken.
    keys = clean.where("volatility_21d IS NOT NULL AND polygon_sentiment_mean IS NOT NULL").selectExpr(
        "xxhash64(42, ticker, date) AS k", "ticker", "date").collect()
    assert a == {(r.ticker, r.date) for r in sorted(keys)[:300]}


def test_linear_trend_matches_numpy(spark, sf):
    clean = panel.panel_clean_job(spark, sf).toPandas()
    got = profiling.linear_trend_job(spark, sf).toPandas()
    for x in profiling.TREND_XS:
        sub = clean[[x, "volatility_21d"]].dropna().astype(float)
        slope, intercept = np.polyfit(sub[x], sub["volatility_21d"], 1)
        rows = got[got.x_column == x].sort_values("point_index")
        assert len(rows) == 100
        assert rows.slope.iloc[0] == pytest.approx(slope, rel=1e-8)
        assert rows.intercept.iloc[0] == pytest.approx(intercept, rel=1e-8)
        assert rows.x.iloc[-1] == pytest.approx(sub[x].max())
        r = np.corrcoef(sub[x], sub["volatility_21d"])[0, 1]
        n = len(sub)
        assert rows.r.iloc[0] == pytest.approx(r, rel=1e-8)
        assert rows.p.iloc[0] == pytest.approx(t_two_sided(r * math.sqrt((n - 2) / (1 - r * r)), n - 2), abs=1e-6)


def test_correlation_tests_match_numpy(spark, sf):
    clean = panel.panel_clean_job(spark, sf).toPandas()
    for row in profiling.correlation_tests_job(spark, sf).collect():
        sub = clean[[row.x, row.y]].dropna().astype(float)
        assert row.n == len(sub)
        if row.r is None:
            continue
        r = np.corrcoef(sub[row.x], sub[row.y])[0, 1]
        assert row.r == pytest.approx(r, rel=1e-8, abs=1e-12)
        expect = t_two_sided(r * math.sqrt((row.n - 2) / (1 - r * r)), row.n - 2)
        assert row.p == pytest.approx(expect, abs=1e-6)


def test_interaction_regression_matches_numpy_hc3(spark, sf):
    h1 = study.h1_rows(spark, sf)
    got = {r.term: r for r in study.interaction_regression(spark, h1).collect()}
    d = h1.toPandas()
    d["regime_dummy"] = (d.vix > d.vix.median()).astype(float)
    d["sent_x_regime"] = d.polygon_sentiment_mean * d.regime_dummy
    cols = ["polygon_sentiment_mean", "regime_dummy", "sent_x_regime", "vix", "covid_trend"]
    d = d.dropna(subset=["vol_next"] + cols)
    X = np.column_stack([np.ones(len(d))] + [d[c].astype(float) for c in cols])
    y = d.vol_next.astype(float).values
    B = np.linalg.inv(X.T @ X)
    beta = B @ X.T @ y
    e = y - X @ beta
    h = np.einsum("ij,jk,ik->i", X, B, X)
    se = np.sqrt(np.diag(B @ (X.T * (e ** 2 / (1 - h) ** 2)) @ X @ B))
    for term, b, s in zip(["intercept"] + cols, beta, se):
        assert got[term].coef == pytest.approx(b, rel=1e-7, abs=1e-12)
        assert got[term].std_err == pytest.approx(s, rel=1e-7)
        assert got[term].p == pytest.approx(math.erfc(abs(b / s) / math.sqrt(2)), rel=1e-6, abs=1e-12)
    assert got["intercept"].n_obs == len(d)
    assert got["intercept"].h2_reject == (got["sent_x_regime"].p < 0.05)


def test_planted_sentiment_signal_is_found_on_held_out_rows(spark):
    rnd = random.Random(3)
    rows = []
    for i in range(900):
        feats = {c: rnd.gauss(0, 1) for c in direction.FEATURES_B}
        feats["fear_greed_value"] = rnd.randint(0, 100)
        # The label follows one sentiment feature; the market features are noise.
        vol_up = int(feats["polygon_sentiment_mean"] + rnd.gauss(0, 0.3) > 0)
        day = dt.date(2021, 1, 1) + dt.timedelta(days=i // 3)
        rows.append({"ticker": f"T{i % 3}", "date": day, "vol_up": vol_up,
                     "split": "train" if i < 720 else "test", **feats})
    cols = ["ticker", "date"] + direction.FEATURES_B + ["vol_up", "split"]
    schema = ", ".join([f"{c} {'int' if c in ('fear_greed_value', 'vol_up') else 'double'}" if c not in ("ticker", "date", "split")
                        else f"{c} {'date' if c == 'date' else 'string'}" for c in cols])
    df = spark.createDataFrame([tuple(r[c] for c in cols) for r in rows], schema)
    train = df.where("split = 'train'")
    models = (direction.fit_direction_model(train, direction.FEATURES_A),
              direction.fit_direction_model(train, direction.FEATURES_B))
    scores = direction.test_scores(df, models)
    cmp = {r.model: r for r in direction.model_comparison(df, scores).collect()}
    assert cmp["B"].auc > 0.85 and cmp["B"].auc > cmp["A"].auc + 0.2
    assert cmp["B"].accuracy > cmp["B"].baseline
