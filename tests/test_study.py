import datetime as dt
import random

import pytest

from tonevol.plans.capm import capm_by_ticker, excess_returns
from tonevol.plans.direction import bootstrap_auc_gain, feature_table
from tonevol.plans.study import asymmetry_regression, h1_group_tests, h1_sentiment_groups
from tonevol import config

D0 = dt.date(2020, 1, 1)


def panel_rows(spark, rows):
    """Clean-panel-shaped rows; unspecified columns are NULL."""
    schema = ", ".join(f"{c} {t}" for c, t in PANEL_TYPES.items())
    full = [tuple(r.get(c) for c in PANEL_TYPES) for r in rows]
    return spark.createDataFrame(full, schema)


PANEL_TYPES = {c: "double" for c in config.PANEL_COLUMNS}
PANEL_TYPES.update({"date": "date", "ticker": "string", "volume": "bigint", "fear_greed_value": "int",
                    "fear_greed_label": "string", "twitter_tweet_count": "bigint", "twitter_source": "string",
                    "polygon_article_count": "bigint", "news_count": "bigint", "missing_flags": "string"})


def test_quartile_groups(spark):
    rows = [dict(date=D0 + dt.timedelta(days=i), ticker="IDX", polygon_sentiment_mean=float(s), vix=20.0,
                 parkinson_vol=0.1 * (i + 1), volatility_21d=0.2) for i, s in enumerate([1, 2, 3, 4, 5, 6])]
    got = h1_sentiment_groups(panel_rows(spark, rows)).orderBy("date").collect()
    # The last day has no next day and is dropped after the quartiles are taken.
    assert [r.sent_group for r in got] == ["negative", "negative", "neutral", "neutral", "positive"]
    assert got[0].q25 == pytest.approx(2.25) and got[0].q75 == pytest.approx(4.75)


def test_welch_and_cohens_d(spark):
    a, b = [3, 4, 4, 6], [1, 2, 4]
    rows = [{"sent_group": "negative", "vol_next": float(v)} for v in a] + \
           [{"sent_group": "positive", "vol_next": float(v)} for v in b]
    df = spark.createDataFrame([(r["sent_group"], r["vol_next"]) for r in rows], "sent_group string, vol_next double")
    got = h1_group_tests(df).first()
    assert got.welch_t == pytest.approx(1.769231, abs=1e-6)
    assert got.welch_df == pytest.approx(3.883209, abs=1e-6)
    assert got.cohens_d == pytest.approx(1.369630, abs=1e-6)
    assert got.mw_u == 10 and got.mw_p == pytest.approx(0.099545, abs=1e-6)


def test_asymmetric_terms_are_clipped(spark):
    rnd = random.Random(2)
    rows = [(D0 + dt.timedelta(days=i), s, rnd.random(), rnd.random() * 30, rnd.random())
            for i, s in enumerate([-0.4, 0.1, 0.3] * 10)]
    df = spark.createDataFrame(rows, "date date, polygon_sentiment_mean double, vol_next double, vix double, "
                                     "covid_trend double")
    out = {r.term: r for r in asymmetry_regression(spark, df).collect()}
    assert set(out) == {"intercept", "sent_neg", "sent_pos", "vix", "covid_trend"}
    assert out["vix"].n_obs == 30


def test_capm_planted_beta_and_minimum_rows(spark):
    rnd = random.Random(1)
    rows = []
    for i in range(60):
        d = D0 + dt.timedelta(days=i)
        m = rnd.gauss(0, 0.01)
        rows.append(dict(date=d, ticker="IDX", returns=m + 0.0001, treasury_yield=2.52))
        if i < 50:
            rows.append(dict(date=d, ticker="AAAA", returns=0.0001 + 0.001 + 2 * m))
        if i < 49:
            rows.append(dict(date=d, ticker="BBBB", returns=m))
    out = {r.ticker: r for r in capm_by_ticker(excess_returns(panel_rows(spark, rows))).collect()}
    assert set(out) == {"AAAA"}
    assert out["AAAA"].beta == pytest.approx(2.0) and out["AAAA"].alpha == pytest.approx(0.001)
    assert out["AAAA"].r_squared == pytest.approx(1.0) and out["AAAA"].mean_ar == pytest.approx(0.001)


def test_time_split_at_date_quantile(spark):
    rows = []
    for i in range(11):
        r = {c: 1.0 for c in config.MARKET_FEATURES + config.SENTIMENT_FEATURES}
        r.update(date=D0 + dt.timedelta(days=i), ticker="T", parkinson_vol=float(i % 3), fear_greed_value=50)
        rows.append(r)
    ft = feature_table(panel_rows(spark, rows))
    counts = {r.split: r["count"] for r in ft.groupBy("split").count().collect()}
    assert counts == {"train": 8, "test": 2}


def test_bootstrap_identical_models_gain_nothing(spark):
    rnd = random.Random(4)
    rows = [(f"T{i % 3}", D0 + dt.timedelta(days=i), rnd.randint(0, 1), p, p)
            for i, p in enumerate(rnd.random() for _ in range(120))]
    df = spark.createDataFrame(rows, "ticker string, date date, vol_up int, prob_a double, prob_b double")
    got = bootstrap_auc_gain(df, n_boot=50).first()
    assert (got.gain_full, got.gain_mean, got.ci_low, got.ci_high, got.h3_reject) == (0.0, 0.0, 0.0, 0.0, False)
