"""The benchmark study: sentiment groups, regimes, group tests and robust regressions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tonevol import config
from tonevol.functions.tails import normal_upper_p, pearson_t_p, t_upper_p
from tonevol.operators.fill import forward_fill
from tonevol.operators.ranking import rank_sum_test
from tonevol.operators.regression import ols_hc3
from tonevol.operators.stats import clamp_unit, group_moments
from tonevol.plans.panel import clean_panel_of
from tonevol.plans.profiling import sample_per_group, with_next_vol

H1_COLUMNS = ["date", "polygon_sentiment_mean", "vix", "covid_trend", "parkinson_vol", "vol_next",
              "sent_group", "q25", "q75"]


def h1_sentiment_groups(clean: DataFrame, benchmark: str = config.BENCHMARK) -> DataFrame:
    """Benchmark days with next-day Parkinson volatility and a quartile news-sentiment group.

    The benchmark is one series bounded by the calendar, so its ordered
    windows and whole-series quartiles are small by construction.
    """
    rows = clean.where(F.col("ticker") == benchmark)
    rows = forward_fill(rows, ["polygon_sentiment_mean", "fear_greed_numeric"], ["ticker"], ["date"])
    w = Window.partitionBy("ticker").orderBy("date")
    everything = Window.partitionBy("ticker")
    rows = rows.withColumns({
        "vol_next": F.lead("parkinson_vol").over(w),
        "q25": F.percentile("polygon_sentiment_mean", 0.25).over(everything),
        "q75": F.percentile("polygon_sentiment_mean", 0.75).over(everything),
    })
    s = F.col("polygon_sentiment_mean")
    rows = rows.withColumn("sent_group", F.when(s.isNull(), F.lit(None))
                           .when(s <= F.col("q25"), "negative").when(s <= F.col("q75"), "neutral")
                           .otherwise("positive"))
    kept = rows.where(F.col("vol_next").isNotNull() & s.isNotNull() & F.col("vix").isNotNull())
    return kept.select(*[F.col(c).cast("double") if c in ("q25", "q75") else F.col(c) for c in H1_COLUMNS])


def with_regime(h1: DataFrame) -> DataFrame:
    """Add vix_median, regime ('stress' strictly above the median, else 'calm') and regime_dummy."""
    everything = Window.partitionBy()
    staged = h1.withColumn("vix_median", F.percentile("vix", 0.5).over(everything).cast("double"))
    stress = F.col("vix") > F.col("vix_median")
    return staged.withColumns({"regime": F.when(stress, "stress").otherwise("calm"),
                               "regime_dummy": stress.cast("int")})


def vix_regime_split(h1: DataFrame) -> DataFrame:
    """Size and mean next-day volatility of the calm and stress regimes."""
    return with_regime(h1).groupBy("regime", "regime_dummy").agg(
        F.count("*").alias("n_obs"), F.avg("vol_next").alias("mean_vol_next"),
        F.first("vix_median").alias("vix_median")).select(
        "regime", F.col("regime_dummy").cast("int"), "n_obs", "mean_vol_next", "vix_median")


def h1_group_tests(h1: DataFrame) -> DataFrame:
    """One-sided Welch and rank-sum tests of negative-day against positive-day next volatility."""
    m = group_moments(h1, "vol_next", "sent_group", ["negative", "positive"])
    mw = rank_sum_test(h1, "vol_next", "sent_group", "negative", "positive")
    both = m.withColumn("_one", F.lit(1)).join(mw.withColumn("_one", F.lit(1)), "_one")
    na, nb = F.col("n_negative"), F.col("n_positive")
    u = F.col("var_negative") / na
    v = F.col("var_positive") / nb
    ok = (na >= 2) & (nb >= 2)
    t = F.try_divide(F.col("mean_negative") - F.col("mean_positive"), F.sqrt(u + v))
    dof = F.try_divide((u + v) * (u + v), u * u / (na - 1) + v * v / (nb - 1))
    d = F.try_divide(F.col("mean_negative") - F.col("mean_positive"),
                     F.sqrt((F.col("var_negative") + F.col("var_positive")) / 2.0))
    out = both.select(
        na.alias("n_neg"), nb.alias("n_pos"), F.col("mean_negative").alias("mean_neg"),
        F.col("mean_positive").alias("mean_pos"), F.when(ok, t).alias("welch_t"),
        F.when(ok, dof).alias("welch_df"), F.when(ok, F.col("mw_u")).alias("mw_u"),
        F.when(ok, F.col("mw_z")).alias("_z"), F.when(ok, d).alias("cohens_d"))
    out = out.withColumn("welch_p", t_upper_p(F.col("welch_t"), F.col("welch_df"))) \
        .withColumn("mw_p", normal_upper_p(F.col("_z")))
    return out.select("n_neg", "n_pos", "mean_neg", "mean_pos", "welch_t", "welch_df", "welch_p",
                      "mw_u", "mw_p", "cohens_d", (F.col("welch_p") < 0.05).alias("h1_reject"))


def asymmetry_regression(spark: SparkSession, h1: DataFrame) -> DataFrame:
    """vol_next on clipped negative and positive sentiment terms plus macro controls, HC3 errors."""
    m = h1.agg(F.median("polygon_sentiment_mean").alias("m")).first()["m"]
    s = F.col("polygon_sentiment_mean")
    med = F.lit(m).cast("double")
    rows = h1.withColumns({"sent_neg": F.when(s.isNotNull(), F.abs(F.least(s, med))),
                           "sent_pos": F.when(s.isNotNull(), F.greatest(s, med))})
    return ols_hc3(spark, rows, "vol_next", ["sent_neg", "sent_pos", "vix", "covid_trend"])


def interaction_regression(spark: SparkSession, h1: DataFrame) -> DataFrame:
    """vol_next on sentiment, a high-VIX dummy and their product, with controls and HC3 errors."""
    rows = with_regime(h1).withColumn("sent_x_regime", F.col("polygon_sentiment_mean") * F.col("regime_dummy"))
    terms = ["polygon_sentiment_mean", "regime_dummy", "sent_x_regime", "vix", "covid_trend"]
    fit = ols_hc3(spark, rows, "vol_next", terms)
    inter = fit.where(F.col("term") == "sent_x_regime").select(
        (F.col("p") < 0.05).alias("h2_reject"), F.signum("coef").cast("int").alias("interaction_sign"))
    return fit.withColumn("_one", F.lit(1)).join(F.broadcast(inter.withColumn("_one", F.lit(1))), "_one",
                                                 "left").drop("_one")


def regime_correlation(h1: DataFrame) -> DataFrame:
    """Per regime: n, r, p and slope of vol_next on sentiment; stress-to-calm amplification."""
    rows = with_regime(h1)
    x, y = "polygon_sentiment_mean", "vol_next"
    sxx, syy, sxy = F.regr_sxx(y, x), F.regr_syy(y, x), F.regr_sxy(y, x)
    n = F.regr_count(y, x)
    per = rows.groupBy("regime").agg(
        n.alias("n_obs"),
        F.when((n >= 3) & (sxx > 0) & (syy > 0), sxy / F.sqrt(sxx * syy)).alias("r"),
        F.when(F.sqrt(F.try_divide(sxx, n - 1)) > 1e-8, F.regr_slope(y, x)).alias("slope"))
    per = per.withColumn("r", clamp_unit(F.col("r"))) \
        .withColumn("p", pearson_t_p(F.col("r"), F.col("n_obs")))
    amp = per.agg(
        F.max(F.when(F.col("regime") == "stress", F.col("r"))).alias("rs"),
        F.max(F.when(F.col("regime") == "calm", F.col("r"))).alias("rc")).select(
        F.when(F.col("rs").isNotNull() & F.col("rc").isNotNull(),
               F.abs("rs") / F.greatest(F.abs("rc"), F.lit(1e-8))).alias("amplification"))
    return per.withColumn("_one", F.lit(1)).join(F.broadcast(amp.withColumn("_one", F.lit(1))), "_one") \
        .select("regime", "n_obs", "r", "p", "slope", "amplification")


def group_mean_ci(h1: DataFrame) -> DataFrame:
    """Mean next-day volatility and a normal 95% half-width per sentiment group and per regime."""
    rows = with_regime(h1)

    def per(grouping: str, col: str) -> DataFrame:
        return rows.groupBy(F.col(col).alias("grp")).agg(
            F.count("vol_next").alias("n_obs"), F.avg("vol_next").alias("mean_vol_next"),
            F.stddev_samp("vol_next").alias("_sd")).select(
            F.lit(grouping).alias("grouping"), "grp", "n_obs", "mean_vol_next",
            F.when(F.col("n_obs") > 1, 1.96 * F.col("_sd") / F.sqrt("n_obs")).alias("ci_half"))

    return per("sent_group", "sent_group").unionByName(per("regime", "regime"))


def group_regime_pivot(h1: DataFrame) -> DataFrame:
    """Mean next-day volatility per sentiment group (rows) and regime (columns)."""
    rows = with_regime(h1)
    piv = rows.groupBy("sent_group").pivot("regime", ["calm", "stress"]).agg(
        F.avg("vol_next").alias("mean"), F.count("vol_next").alias("n"))
    return piv.select("sent_group", F.col("calm_mean").alias("calm_mean_vol_next"),
                      F.col("stress_mean").alias("stress_mean_vol_next"),
                      F.coalesce(F.col("calm_n"), F.lit(0)).cast("bigint").alias("calm_n"),
                      F.coalesce(F.col("stress_n"), F.lit(0)).cast("bigint").alias("stress_n"))


def kde_density(h1: DataFrame, points: int = 200, min_rows: int = 5) -> DataFrame:
    """Gaussian kernel density of vol_next per sentiment group on a ``points``-point grid.

    Each row contributes to every grid point of its group; the contributions
    are summed straight away (a fixed x points expansion combined map-side).
    """
    stats = h1.groupBy("sent_group").agg(
        F.count("vol_next").alias("n"), F.stddev_samp("vol_next").alias("sd"),
        F.min("vol_next").alias("mn"), F.max("vol_next").alias("mx"))
    stats = stats.where(F.col("n") > min_rows).withColumn("h", F.col("sd") * F.pow(F.col("n"), -0.2)) \
        .where(F.col("h") > 0)
    stats = stats.withColumns({"lo": F.col("mn") - 3 * F.col("h"), "hi": F.col("mx") + 3 * F.col("h")})
    step = (F.col("hi") - F.col("lo")) / (points - 1)
    rows = h1.where(F.col("vol_next").isNotNull()).select("sent_group", "vol_next") \
        .join(F.broadcast(stats.select("sent_group", "n", "h", "lo", "hi")), "sent_group")
    rows = rows.withColumn("point_index", F.explode(F.sequence(F.lit(0), F.lit(points - 1))))
    x = F.col("lo") + F.col("point_index") * step
    u = (x - F.col("vol_next")) / F.col("h")
    contrib = F.exp(-0.5 * u * u) / F.sqrt(F.lit(2 * 3.141592653589793))
    dens = rows.groupBy("sent_group", "point_index").agg(
        F.sum(contrib).alias("_s"), F.first("n").alias("n"), F.first("h").alias("h"),
        F.first("lo").alias("lo"), F.first("hi").alias("hi"))
    return dens.select("sent_group", F.col("point_index").cast("int"),
                       (F.col("lo") + F.col("point_index") * step).alias("x"),
                       (F.col("_s") / (F.col("n") * F.col("h"))).alias("density"))


def sentiment_lead_lag(clean: DataFrame, benchmark: str = config.BENCHMARK, max_lag: int = 5) -> DataFrame:
    """Pearson r of benchmark news sentiment at row i and Parkinson volatility at row i + k."""
    rows = clean.where(F.col("ticker") == benchmark)
    w = Window.partitionBy("ticker").orderBy("date")
    shifted = rows.select("polygon_sentiment_mean", *[
        (F.lead("parkinson_vol", k) if k > 0 else F.lag("parkinson_vol", -k) if k < 0 else F.col("parkinson_vol"))
        .over(w).alias(f"y{k + max_lag}") if k != 0 else F.col("parkinson_vol").alias(f"y{max_lag}")
        for k in range(-max_lag, max_lag + 1)])
    aggs = []
    for k in range(-max_lag, max_lag + 1):
        y, x = f"y{k + max_lag}", "polygon_sentiment_mean"
        sxx, syy, sxy = F.regr_sxx(y, x), F.regr_syy(y, x), F.regr_sxy(y, x)
        aggs += [F.regr_count(y, x).alias(f"n{k + max_lag}"),
                 F.when((sxx > 0) & (syy > 0), sxy / F.sqrt(sxx * syy)).alias(f"r{k + max_lag}")]
    wide = shifted.agg(*aggs)
    stack = ", ".join(f"{k}, n{k + max_lag}, r{k + max_lag}" for k in range(-max_lag, max_lag + 1))
    return wide.selectExpr(f"stack({2 * max_lag + 1}, {stack}) AS (lag, n_pairs, r)").select(
        F.col("lag").cast("int"), "n_pairs", clamp_unit(F.col("r")).alias("r"))


def ticker_sentiment_volatility_corr(clean: DataFrame, ticker_news: DataFrame, min_pairs: int = 30) -> DataFrame:
    """Per ticker: Pearson r of its own daily news score with its next-day Parkinson volatility."""
    pairs = with_next_vol(clean).select("ticker", "date", "vol_next") \
        .join(ticker_news.select("ticker", "date", "mean_score"), ["ticker", "date"]) \
        .where(F.col("vol_next").isNotNull())
    x, y = "mean_score", "vol_next"
    sxx, syy, sxy = F.regr_sxx(y, x), F.regr_syy(y, x), F.regr_sxy(y, x)
    per = pairs.groupBy("ticker").agg(
        F.count("*").alias("n_pairs"), F.when((sxx > 0) & (syy > 0), sxy / F.sqrt(sxx * syy)).alias("r"),
        F.avg(x).alias("mean_score"), F.avg(y).alias("mean_vol_next"))
    per = per.where(F.col("n_pairs") >= min_pairs).withColumn(
        "r", clamp_unit(F.col("r")))
    return per.withColumn("p", pearson_t_p(F.col("r"), F.col("n_pairs"))).select(
        "ticker", "n_pairs", "r", "p", "mean_score", "mean_vol_next")


# ---------------------------------------------------------------- jobs

def h1_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return h1_sentiment_groups(clean_panel_of(spark, data_dir))


def h1_sentiment_groups_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return h1_rows(spark, data_dir)


def h1_group_tests_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return h1_group_tests(h1_rows(spark, data_dir))


def asymmetry_regression_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return asymmetry_regression(spark, h1_rows(spark, data_dir))


def interaction_regression_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return interaction_regression(spark, h1_rows(spark, data_dir))


def regime_correlation_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return regime_correlation(h1_rows(spark, data_dir))


def regime_trend_lines(h1: DataFrame, points: int = 100) -> DataFrame:
    """A straight line of next-day volatility on sentiment per regime, at evenly spaced points.

    A regime with fewer than 2 rows, or without spread in sentiment, has no line.
    """
    x, y = "polygon_sentiment_mean", "vol_next"
    sxx, syy, sxy, n = F.regr_sxx(y, x), F.regr_syy(y, x), F.regr_sxy(y, x), F.regr_count(y, x)
    fits = with_regime(h1).groupBy("regime").agg(
        n.alias("n_obs"), F.sqrt(F.try_divide(sxx, n - 1)).alias("spread"), F.min(x).alias("low"), F.max(x).alias("high"),
        F.regr_slope(y, x).alias("slope"), F.regr_intercept(y, x).alias("intercept"),
        F.when((n >= 3) & (sxx > 0) & (syy > 0), sxy / F.sqrt(sxx * syy)).alias("r")).where("n_obs >= 2 AND spread > 1e-8")
    at = F.col("low") + F.col("point_index") * (F.col("high") - F.col("low")) / (points - 1)
    return (fits.withColumn("point_index", F.explode(F.sequence(F.lit(0), F.lit(points - 1)))).withColumn("x", at)
            .select("regime", "point_index", "x", (F.col("intercept") + F.col("slope") * F.col("x")).alias("y_fit"),
                    "slope", "intercept", clamp_unit(F.col("r")).alias("r"), "n_obs"))


def regime_trend_lines_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return regime_trend_lines(h1_rows(spark, data_dir))


def regime_sample_rows(h1: DataFrame, n: int = 400, seed: int = 42) -> DataFrame:
    """Up to ``n`` study days of each volatility regime: those with the smallest seeded hashes of their date."""
    return sample_per_group(with_regime(h1), "regime", n, seed, ["date"]).select("regime", "date", "polygon_sentiment_mean", "vol_next")


def regime_sample_rows_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """An equally large, repeatable sample of study days from the calm and the stress regime, for plotting."""
    return regime_sample_rows(h1_rows(spark, data_dir))


def vix_regime_split_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return vix_regime_split(h1_rows(spark, data_dir))


def group_mean_ci_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return group_mean_ci(h1_rows(spark, data_dir))


def group_regime_pivot_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return group_regime_pivot(h1_rows(spark, data_dir))


def kde_density_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return kde_density(h1_rows(spark, data_dir))


def sentiment_lead_lag_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return sentiment_lead_lag(clean_panel_of(spark, data_dir))


def ticker_sentiment_volatility_corr_job(spark: SparkSession, data_dir: str) -> DataFrame:
    from tonevol.plans.sentiment import scored_articles_of, ticker_news_sentiment_daily
    return ticker_sentiment_volatility_corr(
        clean_panel_of(spark, data_dir), ticker_news_sentiment_daily(scored_articles_of(spark, data_dir)))
