import datetime as dt
import math

import pytest

from tonevol.plans import causality, panel
from tonevol.plans.capm import excess_returns
from tonevol.plans.market import add_market_features
from tonevol.sources.bars import latest_bars

D0 = dt.date(2020, 1, 1)


def bars(spark, rows):
    return spark.createDataFrame(rows, "date date, ticker string, open double, high double, low double, "
                                       "close double, volume bigint")


def test_returns_and_realised_volatility_warm_up(spark):
    closes = [100.0 * (1.01 ** i) * (1 + 0.01 * ((-1) ** i)) for i in range(22)]
    rows = [(D0 + dt.timedelta(days=i), "T", c, c, c, c, 10) for i, c in enumerate(closes)]
    out = add_market_features(bars(spark, rows)).orderBy("date").collect()
    assert out[0].returns is None
    assert out[1].returns == pytest.approx(math.log(closes[1] / closes[0]))
    assert all(r.volatility_21d is None for r in out[:21])
    rets = [math.log(closes[i] / closes[i - 1]) for i in range(1, 22)]
    mean = sum(rets) / 21
    sd = math.sqrt(sum((r - mean) ** 2 for r in rets) / 20)
    assert out[21].volatility_21d == pytest.approx(sd * math.sqrt(252))


def test_parkinson_starts_at_row_21(spark):
    rows = [(D0 + dt.timedelta(days=i), "T", 1.0, 2.0, 1.0, 1.5, 10) for i in range(21)]
    out = add_market_features(bars(spark, rows)).orderBy("date").collect()
    assert all(r.parkinson_vol is None for r in out[:20])
    assert out[20].parkinson_vol == pytest.approx(6.608197, abs=1e-6)


def test_zero_volume_and_first_rows_give_null(spark):
    rows = [(D0 + dt.timedelta(days=i), "T", 1.0, 1.0, 1.0, 1.0, v) for i, v in enumerate([10, 0, 10])]
    out = add_market_features(bars(spark, rows)).orderBy("date").collect()
    assert [r.volume_change for r in out] == [None, None, None]
    rows = [(D0, "T", 1.0, 2.0, 1.0, 0.0, 5)]
    assert add_market_features(bars(spark, rows)).first().intraday_range is None


def test_latest_fetch_wins_even_with_null_close(spark):
    rows = [(D0, "T", 1.0, 2.0, 1.0, 1.5, 10, dt.datetime(2020, 1, 2)),
            (D0, "T", 1.0, 2.0, 1.0, None, 11, dt.datetime(2020, 1, 5)),
            (D0, "T", 1.0, 2.0, 1.0, None, 11, dt.datetime(2020, 1, 5)),
            (D0 + dt.timedelta(days=1), "T", 1.0, 2.0, 1.0, 1.7, 12, dt.datetime(2020, 1, 3)),
            (dt.date(2019, 12, 31), "T", 1.0, 2.0, 1.0, 1.7, 12, dt.datetime(2020, 1, 3))]
    df = spark.createDataFrame(rows, "date date, ticker string, open double, high double, low double, "
                                     "close double, volume bigint, fetched_at timestamp")
    got = {r.date: r for r in latest_bars(df).collect()}
    assert set(got) == {D0, D0 + dt.timedelta(days=1)}
    assert got[D0].close is None and got[D0].volume == 11


def test_landed_bars_are_read_with_their_types(spark, tmp_path):
    from tonevol.sources.bars import read_bars
    with open(tmp_path / "bars.csv", "w") as f:
        f.write("date,ticker,open,high,low,close,volume,fetched_at\n2024-01-02,AAAA,1,2,0.5,,100,2024-01-03T01:02:03Z\n2024-01-02,BBBB,1,2,0.5,1.5,7,2024-01-03T01:02:03Z\n")
    rows = read_bars(spark, f"{tmp_path}/bars.csv", "csv", ["AAAA"])
    assert [tuple(r)[:7] for r in rows.collect()] == [(dt.date(2024, 1, 2), "AAAA", 1.0, 2.0, 0.5, None, 100)]
    rows.write.parquet(f"{tmp_path}/bars")
    assert read_bars(spark, f"{tmp_path}/bars").collect() == rows.collect()


def test_junk_in_number_columns_becomes_null(spark):
    from tonevol.operators.fill import coerce_numeric, drop_incomplete
    rows = coerce_numeric(spark.createDataFrame([(1, "2.5"), (2, "n/a"), (3, "NaN"), (4, None)], "k int, v string"), ["v", "absent"])
    assert [tuple(r) for r in rows.orderBy("k").collect()] == [(1, 2.5), (2, None), (3, None), (4, None)]
    assert [r["k"] for r in drop_incomplete(rows, ["k", "v"]).collect()] == [1]


def test_excess_returns_score_no_texts(spark, data_root, monkeypatch):
    folder = f"{data_root}/sf0.001"
    whole = excess_returns(panel.clean_panel_of(spark, folder))
    monkeypatch.setattr(panel, "built", lambda *_: None)
    found = excess_returns(panel.clean_rows_of(spark, folder))
    plan = found._jdf.queryExecution().optimizedPlan().toString()
    assert "EvalPython" not in plan and "tweet" not in plan
    assert sorted(found.collect()) == sorted(whole.collect()) and whole.count() > 0


def test_granger_tests_score_articles_only(spark, data_root, monkeypatch):
    monkeypatch.setattr(panel, "built", lambda *_: None)
    monkeypatch.setattr(causality, "granger_tests", lambda clean: clean)
    clean = causality.granger_tests_job(spark, f"{data_root}/sf0.001")
    plan = clean.select("ticker", "date", causality.TONE, causality.VOLATILITY)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("EvalPython") == 1 and "tweet" not in plan
