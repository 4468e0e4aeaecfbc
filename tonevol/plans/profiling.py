"""Profiles of the clean panel: distributions, outliers, staleness, ticker summaries."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tonevol import config
from tonevol.operators.ranking import exact_quantiles, prefix_sums, value_counts
from tonevol.operators.stats import clamp_unit, correlation_with_p, pair_correlations, unpivot
from tonevol.functions.tails import stars
from tonevol.plans.panel import clean_panel_of

DESCRIBE_COLUMNS = ["volatility_21d", "parkinson_vol", "returns", "vix", "fear_greed_value",
                    "polygon_sentiment_mean", "polygon_positive_pct", "polygon_negative_pct"]
CONSTANCY_COLUMNS = ["twitter_sentiment_mean", "polygon_sentiment_mean", "fear_greed_value",
                     "covid_trend", "vix", "treasury_yield"]
OUTLIER_COLUMNS = ["volatility_21d", "parkinson_vol", "returns", "vix", "polygon_sentiment_mean",
                   "fear_greed_value"]
HISTOGRAM_COLUMNS = ["volatility_21d", "parkinson_vol", "returns", "polygon_sentiment_mean",
                     "fear_greed_value", "vix"]
MATRIX_COLUMNS = ["volatility_21d", "parkinson_vol", "returns", "intraday_range", "vix",
                  "treasury_yield", "covid_trend", "fear_greed_value", "fear_greed_numeric",
                  "polygon_sentiment_mean", "polygon_positive_pct", "polygon_negative_pct"]
TEST_XS = ["polygon_sentiment_mean", "polygon_positive_pct", "polygon_negative_pct",
           "fear_greed_value", "fear_greed_numeric", "vix", "covid_trend"]
TEST_YS = ["volatility_21d", "parkinson_vol"]
TREND_XS = ["polygon_sentiment_mean", "fear_greed_numeric", "fear_greed_value"]


def _names(spark: SparkSession, cols: Sequence[str]) -> DataFrame:
    return spark.createDataFrame([(i, c) for i, c in enumerate(cols)], "_pos int, column_name string")


def describe_columns(clean: DataFrame, cols: Sequence[str] = DESCRIBE_COLUMNS,
                     approximate: bool = False, accuracy: int = 10000) -> DataFrame:
    """n, mean, sample std, min, quartiles, max per column over its non-null values.

    Exact quartiles use distributed rank selection; ``approximate`` uses
    ``percentile_approx`` instead (one pass, rank error about n / accuracy).
    """
    spark = clean.sparkSession
    long = unpivot(clean, cols)
    moments = long.groupBy("column_name").agg(
        F.count("value").alias("n"), F.avg("value").alias("mean"),
        F.stddev_samp("value").alias("std"), F.min("value").alias("min"), F.max("value").alias("max"))
    if approximate:
        q = long.groupBy("column_name").agg(
            F.percentile_approx("value", [0.25, 0.5, 0.75], accuracy).alias("_q")).select(
            "column_name", F.col("_q")[0].alias("q1"), F.col("_q")[1].alias("median"),
            F.col("_q")[2].alias("q3"))
    else:
        q = exact_quantiles(long, ["column_name"], "value", [0.25, 0.5, 0.75], ["q1", "median", "q3"])
    out = _names(spark, cols).join(moments, "column_name", "left").join(q, "column_name", "left")
    return out.orderBy("_pos").select(
        "column_name", F.coalesce(F.col("n"), F.lit(0)).cast("bigint").alias("n"), "mean", "std", "min",
        F.col("q1").cast("double"), F.col("median").cast("double"), F.col("q3").cast("double"), "max")


# Values are compared after rounding to this many decimals, so two means that are equal
# in exact arithmetic but differ in their last bit count as one value.
DISTINCT_DECIMALS = 12


def constancy_profile(clean: DataFrame, cols: Sequence[str] = CONSTANCY_COLUMNS) -> DataFrame:
    """Distinct values, the most common value (smallest on a tie) and its share of all rows."""
    spark = clean.sparkSession
    total = clean.agg(F.count("*").alias("_rows"))
    counts = unpivot(clean, cols).withColumn("value", F.round("value", DISTINCT_DECIMALS)) \
        .where(F.col("value").isNotNull()) \
        .groupBy("column_name", "value").agg(F.count("*").alias("cnt"))
    per = counts.groupBy("column_name").agg(
        F.count("*").alias("n_distinct"),
        F.max_by(F.struct("value", "cnt"), F.struct(F.col("cnt"), -F.col("value"))).alias("_m"))
    out = _names(spark, cols).join(per, "column_name", "left")
    out = out.withColumn("_one", F.lit(1)).join(F.broadcast(total.withColumn("_one", F.lit(1))), "_one")
    return out.orderBy("_pos").select(
        "column_name", F.coalesce(F.col("n_distinct"), F.lit(0)).cast("bigint").alias("n_distinct"),
        F.col("_m.value").alias("mode_value"),
        F.try_divide(F.col("_m.cnt"), F.col("_rows")).cast("double").alias("mode_share"))


def iqr_outliers(clean: DataFrame, cols: Sequence[str] = OUTLIER_COLUMNS, k: float = 3.0) -> DataFrame:
    """Fences k IQRs beyond the quartiles; strict outliers counted, percent of all clean rows."""
    long = unpivot(clean, cols)
    q = exact_quantiles(long, ["column_name"], "value", [0.25, 0.75], ["q1", "q3"])
    fences = q.select("column_name", (F.col("q1") - k * (F.col("q3") - F.col("q1"))).alias("lo"),
                      (F.col("q3") + k * (F.col("q3") - F.col("q1"))).alias("hi"))
    flagged = long.join(F.broadcast(fences), "column_name", "left").groupBy("column_name").agg(
        F.first("lo").alias("lo"), F.first("hi").alias("hi"), F.count("*").alias("rows"),
        F.count_if((F.col("value") < F.col("lo")) | (F.col("value") > F.col("hi"))).alias("n_outliers"))
    spark = clean.sparkSession
    return _names(spark, cols).join(flagged, "column_name", "left").orderBy("_pos").select(
        "column_name", F.round("lo", 4).alias("lower_fence"), F.round("hi", 4).alias("upper_fence"),
        F.coalesce(F.col("n_outliers"), F.lit(0)).cast("bigint").alias("n_outliers"),
        F.round(F.try_divide(F.col("n_outliers") * 100.0, F.col("rows")), 2).alias("outlier_pct"))


def histogram_bins(clean: DataFrame, cols: Sequence[str] = HISTOGRAM_COLUMNS, bins: int = 60) -> DataFrame:
    """Equal-width bin counts per column (empty bins included), with mean and median."""
    long = unpivot(clean, cols).where(F.col("value").isNotNull())
    stats = long.groupBy("column_name").agg(F.min("value").alias("mn"), F.max("value").alias("mx"),
                                            F.avg("value").alias("mean"))
    med = exact_quantiles(long, ["column_name"], "value", [0.5], ["median"])
    rng = stats.join(med, "column_name").select(
        "column_name", "mean", "median",
        F.when(F.col("mn") == F.col("mx"), F.col("mn") - 0.5).otherwise(F.col("mn")).alias("lo"),
        F.when(F.col("mn") == F.col("mx"), F.col("mx") + 0.5).otherwise(F.col("mx")).alias("hi"))
    rng = rng.withColumn("w", (F.col("hi") - F.col("lo")) / bins)

    def edge(k):
        return F.col("lo") + k * F.col("w")

    first = F.floor((F.col("value") - F.col("lo")) / F.col("w")).cast("int")
    binned = long.join(F.broadcast(rng.select("column_name", "lo", "w")), "column_name") \
        .withColumn("_b", F.least(F.greatest(first, F.lit(0)), F.lit(bins - 1)))
    binned = binned.withColumn("_b", F.when(F.col("value") < edge(F.col("_b")), F.col("_b") - 1)
                               .when((F.col("value") >= edge(F.col("_b") + 1)) & (F.col("_b") < bins - 1),
                                     F.col("_b") + 1).otherwise(F.col("_b")))
    counts = binned.groupBy("column_name", "_b").agg(F.count("*").alias("n"))
    grid = rng.select("column_name", "mean", "median", "lo", "w",
                      F.explode(F.sequence(F.lit(0), F.lit(bins - 1))).alias("_b"))
    return grid.join(counts, ["column_name", "_b"], "left").select(
        "column_name", (F.col("_b") + 1).cast("int").alias("bin"), edge(F.col("_b")).alias("bin_low"),
        edge(F.col("_b") + 1).alias("bin_high"), F.coalesce(F.col("n"), F.lit(0)).cast("bigint").alias("n"),
        "mean", F.col("median").cast("double"))


def box_stats(clean: DataFrame, col: str = "volatility_21d", by: str = "ticker") -> DataFrame:
    """Quartiles, 1.5 IQR whiskers and flier counts per group, ranked by median.

    Per-group quartiles are window aggregates over the ticker partitioning
    the panel already has; a ticker's history is bounded by the calendar.
    """
    rows = clean.where(F.col(col).isNotNull()).select(by, F.col(col).cast("double").alias("v"))
    w = Window.partitionBy(by)
    staged = rows.withColumns({"q1": F.percentile("v", 0.25).over(w), "median": F.percentile("v", 0.5).over(w),
                               "q3": F.percentile("v", 0.75).over(w)})
    iqr = F.col("q3") - F.col("q1")
    staged = staged.withColumns({"_lo": F.col("q1") - 1.5 * iqr, "_hi": F.col("q3") + 1.5 * iqr})
    per = staged.groupBy(by).agg(
        F.count("*").alias("n"), F.first("q1").alias("q1"), F.first("median").alias("median"),
        F.first("q3").alias("q3"),
        F.min(F.when(F.col("v") >= F.col("_lo"), F.col("v"))).alias("whisker_low"),
        F.max(F.when(F.col("v") <= F.col("_hi"), F.col("v"))).alias("whisker_high"),
        F.first("_lo").alias("_lo"), F.first("_hi").alias("_hi"))
    fl = staged.join(per.select(by, "whisker_low", "whisker_high"), by).groupBy(by).agg(
        F.count_if((F.col("v") < F.col("whisker_low")) | (F.col("v") > F.col("whisker_high"))).alias("n_fliers"))
    overall = exact_quantiles(rows, [], "v", [0.5], ["overall_median"])
    ranked = per.join(fl, by).withColumn(
        "median_rank", F.row_number().over(Window.orderBy(F.desc("median"), F.asc(by))).cast("int"))
    ranked = ranked.withColumn("_one", F.lit(1)).join(
        F.broadcast(overall.withColumn("_one", F.lit(1))), "_one", "left")
    return ranked.select(by, "n", "q1", "median", "q3", "whisker_low", "whisker_high",
                         F.col("n_fliers").cast("bigint"), "median_rank", "overall_median")


def peak_volatility_day(clean: DataFrame) -> DataFrame:
    """Each ticker's maximum realised volatility and its date, the earliest on a tie."""
    rows = clean.where(F.col("volatility_21d").isNotNull())
    return rows.groupBy("ticker").agg(
        F.max_by("date", F.struct(F.col("volatility_21d"), -F.unix_date("date"))).alias("peak_date"),
        F.max("volatility_21d").alias("peak_vol"))


def ticker_stats(clean: DataFrame, periods: int = config.PERIODS_PER_YEAR) -> DataFrame:
    """Volatility and return profile per ticker with an annualised Sharpe ratio (no risk-free rate)."""
    per = clean.groupBy("ticker").agg(
        F.count("volatility_21d").alias("n_obs"), F.avg("volatility_21d").alias("mean_vol"),
        F.percentile("volatility_21d", 0.5).alias("median_vol"), F.max("volatility_21d").alias("max_vol"),
        F.avg("returns").alias("mean_return"), F.stddev_samp("returns").alias("std_return"))
    sharpe = F.when(F.col("std_return") > 0,
                    F.col("mean_return") / F.col("std_return") * math.sqrt(periods))
    return per.withColumn("sharpe", sharpe).orderBy(F.desc("mean_vol"), "ticker")


def correlation_matrix(clean: DataFrame, cols: Sequence[str] = MATRIX_COLUMNS) -> DataFrame:
    """Lower triangle of pairwise Pearson r (col_b listed before col_a), one aggregate pass."""
    pairs = [(cols[i], cols[j]) for i in range(len(cols)) for j in range(i)]
    long = pair_correlations(clean, [(b, a) for a, b in pairs])
    return long.select(F.col("y").alias("col_a"), F.col("x").alias("col_b"),
                       F.col("n").alias("n_pairs"), "r")


def correlation_tests(clean: DataFrame, xs: Sequence[str] = TEST_XS, ys: Sequence[str] = TEST_YS) -> DataFrame:
    """r, two-sided t-test p, n and significance stars for each (x, y)."""
    long = correlation_with_p(clean, [(x, y) for x in xs for y in ys])
    return long.select("x", "y", "n", "r", "p", stars(F.col("p")).alias("stars"))


def linear_trend(clean: DataFrame, xs: Sequence[str] = TREND_XS, y: str = "volatility_21d",
                 points: int = 100) -> DataFrame:
    """Least-squares line of y on each x with r, p, n and a ``points``-point fitted line."""
    from tonevol.functions.tails import pearson_t_p
    aggs = []
    for i, x in enumerate(xs):
        sxx, syy, sxy = F.regr_sxx(y, x), F.regr_syy(y, x), F.regr_sxy(y, x)
        aggs += [F.regr_count(y, x).alias(f"n{i}"), F.regr_slope(y, x).alias(f"b{i}"),
                 F.regr_intercept(y, x).alias(f"a{i}"),
                 F.when((sxx > 0) & (syy > 0), sxy / F.sqrt(sxx * syy)).alias(f"r{i}"),
                 F.min(F.when(F.col(y).isNotNull(), F.col(x))).cast("double").alias(f"lo{i}"),
                 F.max(F.when(F.col(y).isNotNull(), F.col(x))).cast("double").alias(f"hi{i}")]
    wide = clean.agg(*aggs)
    stack = ", ".join(f"'{x}', n{i}, b{i}, a{i}, r{i}, lo{i}, hi{i}" for i, x in enumerate(xs))
    fits = wide.selectExpr(f"stack({len(xs)}, {stack}) AS (x_column, n, slope, intercept, r, lo, hi)")
    fits = fits.where(F.col("hi") > F.col("lo")).withColumn(
        "r", clamp_unit(F.col("r"))).withColumn(
        "p", pearson_t_p(F.col("r"), F.col("n")))
    grid = fits.withColumn("point_index", F.explode(F.sequence(F.lit(0), F.lit(points - 1))))
    x = F.col("lo") + F.col("point_index") * (F.col("hi") - F.col("lo")) / (points - 1)
    return grid.select("x_column", F.col("point_index").cast("int"), x.alias("x"),
                       (F.col("intercept") + F.col("slope") * x).alias("y_fit"),
                       "slope", "intercept", "r", "p", "n")


def sample_rows(clean: DataFrame, n: int = 5000, seed: int = 42) -> DataFrame:
    """A seeded, repeatable sample of ``n`` complete rows, independent of partitioning.

    Each row's rank is a hash of (seed, ticker, date); the ``n`` smallest win,
    so every row is equally likely and reruns pick the same rows. The n-th
    smallest hash is found by exact distributed rank selection and rows up to
    it are kept; when ``n`` covers every row all rows are returned.
    """
    rows = clean.where(F.col("volatility_21d").isNotNull() & F.col("polygon_sentiment_mean").isNotNull())
    cols = ["ticker", "date", "volatility_21d", "polygon_sentiment_mean", "fear_greed_value"]
    key = F.xxhash64(F.lit(seed), F.col("ticker"), F.col("date"))
    total = rows.count()
    if n >= total:
        return rows.select(*cols)
    keyed = rows.withColumn("_k", key)
    ranked = prefix_sums(value_counts(keyed, [], "_k"), [], "_k", ["cnt"])
    cut = ranked.where((F.col("cnt_before") < n) & (F.col("cnt_before") + F.col("cnt") >= n)).first()["_k"]
    below = keyed.where(F.col("_k") < F.lit(cut))
    ties = keyed.where(F.col("_k") == F.lit(cut)).orderBy("ticker", "date").limit(n - below.count())
    return below.unionByName(ties).select(*cols)


def sample_per_group(df: DataFrame, by: str, n: int, seed: int = 42, keys: Sequence[str] = ("ticker", "date")) -> DataFrame:
    """Up to ``n`` rows per ``by`` group, chosen by a seeded hash of the row key (repeatable)."""
    rank = F.xxhash64(F.lit(seed), *[F.col(k) for k in keys])
    w = Window.partitionBy(by).orderBy(rank, *keys)
    return df.withColumn("_r", F.row_number().over(w)).where(F.col("_r") <= n).drop("_r")


def rolling_sentiment_smooth(clean: DataFrame, benchmark: str = config.BENCHMARK, n: int = 7) -> DataFrame:
    """Trailing mean over the last ``n`` benchmark rows that have news sentiment."""
    rows = clean.where((F.col("ticker") == benchmark) & F.col("polygon_sentiment_mean").isNotNull())
    w = Window.partitionBy("ticker").orderBy("date").rowsBetween(-(n - 1), 0)
    return rows.select("date", "polygon_sentiment_mean",
                       F.avg("polygon_sentiment_mean").over(w).alias("sentiment_7"))


def crisis_period_tags(clean: DataFrame, periods: DataFrame) -> DataFrame:
    """Each clean row once per named period containing its date (both ends), else once with NULL.

    Periods are expanded to their days and equi-joined on date: a range join
    becomes a hash join, broadcast or shuffled as adaptive execution finds fit.
    """
    days = (periods.where(F.col("start_date") <= F.col("end_date"))
            .select("period_name", F.explode(F.sequence("start_date", "end_date")).alias("date")))
    return clean.select("ticker", "date", "parkinson_vol", "volatility_21d", "polygon_sentiment_mean") \
        .join(days, "date", "left").select(
        "ticker", "date", "period_name", "parkinson_vol", "volatility_21d", "polygon_sentiment_mean")


def crisis_period_summary(tags: DataFrame) -> DataFrame:
    """Per period (and 'none'): rows, tickers and mean volatility and sentiment."""
    return tags.groupBy(F.coalesce(F.col("period_name"), F.lit("none")).alias("period_name")).agg(
        F.count("*").alias("n_rows"), F.count_distinct("ticker").alias("n_tickers"),
        F.avg("parkinson_vol").alias("mean_parkinson_vol"), F.avg("volatility_21d").alias("mean_volatility_21d"),
        F.avg("polygon_sentiment_mean").alias("mean_sentiment"))


def with_next_vol(clean: DataFrame) -> DataFrame:
    """Add vol_next, the Parkinson volatility of the ticker's next clean row."""
    w = Window.partitionBy("ticker").orderBy("date")
    return clean.withColumn("vol_next", F.lead("parkinson_vol").over(w))


def fear_greed_label_volatility(clean: DataFrame) -> DataFrame:
    """Current and next-day Parkinson volatility and returns per mood label (NULL its own group)."""
    return with_next_vol(clean).groupBy("fear_greed_label").agg(
        F.count("*").alias("n_rows"), F.avg("parkinson_vol").alias("mean_parkinson_vol"),
        F.avg("vol_next").alias("mean_vol_next"), F.avg("returns").alias("mean_returns"))


# ---------------------------------------------------------------- jobs

def describe_columns_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return describe_columns(clean_panel_of(spark, data_dir))


def approx_describe_columns_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return describe_columns(clean_panel_of(spark, data_dir), approximate=True)


def constancy_profile_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return constancy_profile(clean_panel_of(spark, data_dir))


def iqr_outliers_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return iqr_outliers(clean_panel_of(spark, data_dir))


def histogram_bins_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return histogram_bins(clean_panel_of(spark, data_dir))


def box_stats_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return box_stats(clean_panel_of(spark, data_dir))


def peak_volatility_day_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return peak_volatility_day(clean_panel_of(spark, data_dir))


def ticker_stats_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return ticker_stats(clean_panel_of(spark, data_dir))


def correlation_matrix_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return correlation_matrix(clean_panel_of(spark, data_dir))


def correlation_tests_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return correlation_tests(clean_panel_of(spark, data_dir))


def linear_trend_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return linear_trend(clean_panel_of(spark, data_dir))


def sample_rows_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return sample_rows(clean_panel_of(spark, data_dir))


def rolling_sentiment_smooth_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return rolling_sentiment_smooth(clean_panel_of(spark, data_dir))


def crisis_period_tags_job(spark: SparkSession, data_dir: str) -> DataFrame:
    from tonevol.sources.tables import Tables
    return crisis_period_tags(clean_panel_of(spark, data_dir), Tables(spark, data_dir).crisis_periods)


def crisis_period_summary_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return crisis_period_summary(crisis_period_tags_job(spark, data_dir))


def fear_greed_label_volatility_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return fear_greed_label_volatility(clean_panel_of(spark, data_dir))
