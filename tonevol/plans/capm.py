"""Market model per stock: excess and abnormal returns, betas, event study."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tonevol import config
from tonevol.plans.panel import clean_rows_of
from tonevol.plans.sentiment import scored_articles_of, ticker_news_sentiment_daily
from tonevol.session import memo


def excess_returns(clean: DataFrame, benchmark: str = config.BENCHMARK,
                   periods: int = config.PERIODS_PER_YEAR) -> DataFrame:
    """Each stock's return beside the benchmark's on the same date, both net of the daily risk-free rate.

    The benchmark side has one row per trading day, bounded by the calendar,
    and is broadcast.
    """
    mkt = clean.where(F.col("ticker") == benchmark).select(
        "date", F.col("returns").alias("market_return"),
        (F.col("treasury_yield") / 100.0 / periods).alias("rf_daily"))
    stocks = clean.where(F.col("ticker") != benchmark).select("ticker", "date", "returns")
    rows = stocks.join(F.broadcast(mkt), "date").where(
        F.col("returns").isNotNull() & F.col("market_return").isNotNull() & F.col("rf_daily").isNotNull())
    return rows.select("ticker", "date", "returns", "market_return", "rf_daily",
                       (F.col("market_return") - F.col("rf_daily")).alias("excess_mkt"),
                       (F.col("returns") - F.col("rf_daily")).alias("excess_stock"))


def market_model(excess: DataFrame, min_obs: int = 50) -> DataFrame:
    """Per ticker with at least ``min_obs`` rows and varying market excess: alpha, beta, R^2, n."""
    y, x = "excess_stock", "excess_mkt"
    per = excess.groupBy("ticker").agg(
        F.regr_slope(y, x).alias("beta"), F.regr_intercept(y, x).alias("alpha"),
        F.regr_r2(y, x).alias("r_squared"), F.count("*").alias("n_obs"), F.regr_sxx(y, x).alias("_sxx"))
    return per.where((F.col("n_obs") >= min_obs) & (F.col("_sxx") > 0)).drop("_sxx")


def abnormal_returns(excess: DataFrame, model: DataFrame) -> DataFrame:
    """expected = rf + beta x excess_mkt; abnormal = returns - expected (alpha left in)."""
    rows = excess.join(model.select("ticker", "beta"), "ticker")
    expected = F.col("rf_daily") + F.col("beta") * F.col("excess_mkt")
    return rows.select("ticker", "date", "returns", expected.alias("expected_return"),
                       (F.col("returns") - expected).alias("abnormal_return"))


def capm_by_ticker(excess: DataFrame, min_obs: int = 50) -> DataFrame:
    """Market model per stock with abnormal-return mean and deviation, ranked by beta with bands."""
    model = market_model(excess, min_obs)
    ar = abnormal_returns(excess, model).groupBy("ticker").agg(
        F.avg("abnormal_return").alias("mean_ar"), F.stddev_samp("abnormal_return").alias("std_ar"))
    band = (F.when(F.col("beta") > 1.5, "high").when(F.col("beta") > 1.0, "above_market")
            .otherwise("at_or_below_market"))
    return model.join(ar, "ticker").select(
        "ticker", "beta", "alpha", "r_squared", "mean_ar", "std_ar", "n_obs", band.alias("beta_band")) \
        .orderBy(F.desc("beta"), "ticker")


def cumulative_abnormal_returns(ar: DataFrame) -> DataFrame:
    """Running sum of abnormal returns per ticker in date order."""
    w = Window.partitionBy("ticker").orderBy("date").rowsBetween(Window.unboundedPreceding, 0)
    return ar.select("ticker", "date", "abnormal_return", F.sum("abnormal_return").over(w).alias("car"))


def rolling_beta(excess: DataFrame, n: int = 63) -> DataFrame:
    """Slope of excess_stock on excess_mkt over each ticker's trailing ``n`` rows."""
    w = Window.partitionBy("ticker").orderBy("date").rowsBetween(-(n - 1), 0)
    full = (F.count("*").over(w) == n) & (F.regr_sxx("excess_stock", "excess_mkt").over(w) > 0)
    return excess.select("ticker", "date",
                         F.when(full, F.regr_slope("excess_stock", "excess_mkt").over(w)).alias("beta_63"))


def news_shock_event_study(ar: DataFrame, ticker_news: DataFrame, threshold: float = -0.2,
                           window: int = 5) -> DataFrame:
    """Mean abnormal return k rows around strongly negative ticker-news days, k = -window..window."""
    w = Window.partitionBy("ticker").orderBy("date")
    offsets = list(range(-window, window + 1))
    shifted = ar.select("ticker", "date", *[
        (F.lead("abnormal_return", k) if k > 0 else F.lag("abnormal_return", -k)).over(w).alias(f"k{i}")
        if k != 0 else F.col("abnormal_return").alias(f"k{i}") for i, k in enumerate(offsets)])
    events = ticker_news.where(F.col("mean_score") < threshold).select("ticker", "date")
    hit = shifted.join(events, ["ticker", "date"])
    aggs = []
    for i in range(len(offsets)):
        aggs += [F.count(f"k{i}").alias(f"n{i}"), F.avg(f"k{i}").alias(f"m{i}")]
    wide = hit.agg(*aggs)
    stack = ", ".join(f"{k}, n{i}, m{i}" for i, k in enumerate(offsets))
    long = wide.selectExpr(f"stack({len(offsets)}, {stack}) AS (offset, n_events, mean_ar)")
    cw = Window.orderBy("offset").rowsBetween(Window.unboundedPreceding, 0)
    return long.select(F.col("offset").cast("int"), "n_events", "mean_ar",
                       F.sum("mean_ar").over(cw).alias("cum_mean_ar"))


# ---------------------------------------------------------------- jobs

def excess_of(spark: SparkSession, data_dir: str) -> DataFrame:
    return memo(spark, data_dir, "excess_returns", lambda: excess_returns(clean_rows_of(spark, data_dir)))


def excess_returns_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return excess_of(spark, data_dir)


def capm_by_ticker_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return capm_by_ticker(excess_of(spark, data_dir))


def abnormal_returns_job(spark: SparkSession, data_dir: str) -> DataFrame:
    excess = excess_of(spark, data_dir)
    return abnormal_returns(excess, market_model(excess))


def cumulative_abnormal_returns_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return cumulative_abnormal_returns(abnormal_returns_job(spark, data_dir))


def rolling_beta_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return rolling_beta(excess_of(spark, data_dir))


def news_shock_event_study_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return news_shock_event_study(abnormal_returns_job(spark, data_dir),
                                  ticker_news_sentiment_daily(scored_articles_of(spark, data_dir)))
