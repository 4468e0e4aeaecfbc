"""Whether past news tone helps to predict volatility beyond volatility's own past, and the reverse."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tonevol import config
from tonevol.functions.tails import f_upper_p
from tonevol.operators.least_squares import residual_squares, triangular_factor
from tonevol.plans.panel import clean_rows_of
from tonevol.session import materialize

TONE, VOLATILITY = "polygon_sentiment_mean", "parkinson_vol"


def granger_tests(clean: DataFrame, benchmark: str = config.BENCHMARK, max_lag: int = 5) -> DataFrame:
    """``direction, lag, n_obs, f_stat, p, predicts``: an F-test for each direction and 1 to ``max_lag`` lags.

    The benchmark's days with both values are taken as consecutive. A target is fitted on an
    intercept and its own past, then also on the other series' past, over the same days; both
    directions use one factorisation of the lagged days. The test is null if too few days
    remain, the larger fit leaves no residual, or its columns are linearly dependent.
    """
    spark = clean.sparkSession
    by_date = Window.partitionBy("ticker").orderBy("date")
    days = clean.where(F.col("ticker") == benchmark).select(
        "ticker", "date", F.col(TONE).alias("s"), F.col(VOLATILITY).alias("v")).where("s IS NOT NULL AND v IS NOT NULL")
    # At most one row for each day of the calendar, read once for the counts and once for each lag.
    lagged = materialize(days.select(F.lit(1.0).alias("one"), *[
        F.lag(series, k).over(by_date).alias(f"{series}{k}") for k in range(max_lag + 1) for series in "sv"]), "lagged-days")
    counted = lagged.agg(*[F.count(f"s{lag}").alias(str(lag)) for lag in range(1, max_lag + 1)]).first()
    rows = []
    for lag in range(1, max_lag + 1):
        names = ["one", *(f"{series}{k}" for k in range(lag + 1) for series in "sv")]
        factor = triangular_factor(lagged, names)
        place = {name: k for k, name in enumerate(names)}
        for direction, target, cause in (("sentiment_to_volatility", "v", "s"), ("volatility_to_sentiment", "s", "v")):
            own = [place["one"], *(place[f"{target}{k}"] for k in range(1, lag + 1))]
            full = residual_squares(factor, [*own, *(place[f"{cause}{k}"] for k in range(1, lag + 1))], place[f"{target}0"])
            least = residual_squares(factor, own, place[f"{target}0"])
            free = counted[str(lag)] - 2 * lag - 1
            tested = free >= 1 and bool(full) and least is not None
            rows.append((direction, lag, counted[str(lag)], (least - full) / lag / (full / free) if tested else None, max(free, 0)))
    found = spark.createDataFrame(rows, "direction string, lag int, n_obs bigint, f_stat double, free bigint")
    return found.withColumn("p", f_upper_p(F.col("f_stat"), F.col("lag"), F.col("free"))).select(
        "direction", "lag", "n_obs", "f_stat", "p", (F.col("p") < 0.05).alias("predicts"))


def granger_tests_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tests of news tone against benchmark volatility in both directions, at one to five lags."""
    return granger_tests(clean_rows_of(spark, data_dir))
