"""Next-day volatility direction: feature table, boosted-tree models and their evaluation."""

from __future__ import annotations

import hashlib
import os
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tonevol import config
from tonevol.operators.boosting import BoostedTrees, fit_boosted_trees, with_probability
from tonevol.operators.bootstrap import resampled_areas
from tonevol.operators.ranking import exact_quantiles, roc_auc, roc_points
from tonevol.plans.panel import clean_panel_of
from tonevol.session import checkpoint_dir, memo, remember

FEATURES_A = list(config.MARKET_FEATURES)
FEATURES_B = list(config.MARKET_FEATURES) + list(config.SENTIMENT_FEATURES)
GBT_PARAMS = dict(maxIter=300, maxDepth=4, stepSize=0.05, subsamplingRate=0.8, featureShare=0.8, seed=42)
SENTIMENT_MARKERS = ("sentiment", "fear", "poly", "neg", "pos")


def feature_table(clean: DataFrame, quantile: float = 0.8) -> DataFrame:
    """Labelled complete rows split in time at the ``quantile`` of their dates.

    vol_up = 1 if the ticker's next Parkinson volatility is higher, NULL on
    its last row. The cut-off is the exact quantile of day numbers, found
    from per-day counts (at most one row per calendar day).
    """
    w = Window.partitionBy("ticker").orderBy("date")
    nxt = F.lead("parkinson_vol").over(w)
    staged = clean.withColumn("_next", nxt).withColumn(
        "vol_up", F.when(F.col("_next").isNotNull(), (F.col("_next") - F.col("parkinson_vol") > 0).cast("int")))
    keep = F.col("vol_up").isNotNull()
    for c in FEATURES_B:
        keep = keep & F.col(c).isNotNull()
    rows = staged.where(keep).select("ticker", "date", *FEATURES_B, "vol_up")
    days = rows.select(F.unix_date("date").alias("day"))
    cut = exact_quantiles(days, [], "day", [quantile], ["cutoff"])
    rows = rows.withColumn("_one", F.lit(1)).join(F.broadcast(cut.withColumn("_one", F.lit(1))), "_one")
    return rows.select("ticker", "date", *[F.col(c).cast("double") if c != "fear_greed_value" else
                                           F.col(c).cast("int") for c in FEATURES_B], "vol_up",
                       F.when(F.unix_date("date") <= F.col("cutoff"), "train").otherwise("test").alias("split"))


def class_balance(features: DataFrame) -> DataFrame:
    """Rows and share of each vol_up class."""
    total = features.count()
    return features.groupBy("vol_up").agg(F.count("*").alias("n")).withColumn("share", F.col("n") / total)


def split_summary(features: DataFrame) -> DataFrame:
    """Size and date range of the train and test parts."""
    return features.groupBy("split").agg(F.count("*").alias("n"), F.min("date").alias("first_date"),
                                         F.max("date").alias("last_date"))


def fit_direction_model(train: DataFrame, features: list[str]) -> BoostedTrees:
    """Boosted trees of vol_up on ``features`` (300 rounds, depth 4, rate 0.05, 0.8 sampling, seed 42)."""
    p = GBT_PARAMS
    return fit_boosted_trees(train, "vol_up", features, p["maxIter"], p["maxDepth"], p["stepSize"],
                             p["subsamplingRate"], p["featureShare"], p["seed"])


def _fingerprint(train: DataFrame) -> str:
    row = train.agg(F.count("*").alias("n"),
                    F.sum(F.xxhash64("ticker", "date", "vol_up", *FEATURES_B) % 1000003).alias("h")).first()
    key = f"{row['n']}|{row['h']}|{sorted(GBT_PARAMS.items())}|{FEATURES_B}"
    return hashlib.sha1(key.encode()).hexdigest()[:16]


def direction_models(spark: SparkSession, data_dir: str) -> tuple[BoostedTrees, BoostedTrees]:
    """Models A (market) and B (market + sentiment) of a data folder, fitted once.

    Fitted models are kept for the session and, when a shared checkpoint folder
    exists, saved there under a fingerprint of the training rows so a later
    session with the same rows loads them instead of refitting.
    """
    return remember(spark, data_dir, "direction_models", lambda: fitted_models(features_of(spark, data_dir)))


def fitted_models(features: DataFrame) -> tuple[BoostedTrees, BoostedTrees]:
    """Models A and B of the training rows of a feature table, loaded if they were saved before."""
    spark = features.sparkSession
    train = features.where(F.col("split") == "train")
    store = checkpoint_dir(spark)
    base = f"{store.rstrip('/')}/tonevol-models/{_fingerprint(train)}" if store else None
    saved = load_models(spark, base) if base else None
    if saved is not None:
        return saved
    # Both at once, since each pass over the rows is a short job.
    with ThreadPoolExecutor(2) as pool:
        models = tuple(pool.map(lambda names: fit_direction_model(train, names), (FEATURES_A, FEATURES_B)))
    if base:
        save_models(models, base)
    return models


def save_models(models: tuple[BoostedTrees, BoostedTrees], out_dir: str) -> str:
    """Save both fitted models as JSON in a new run folder under ``out_dir`` (model_a, model_b, then a marker)."""
    from tonevol.outputs import new_run_path
    run = new_run_path(out_dir)
    spark = SparkSession.getActiveSession()
    for name, text in (("model_a", models[0].to_json()), ("model_b", models[1].to_json()), ("_MODELS", "a,b")):
        spark.createDataFrame([(text,)], "value string").coalesce(1).write.text(f"{run}/{name}")
    return run


def load_models(spark: SparkSession, out_dir: str) -> tuple[BoostedTrees, BoostedTrees] | None:
    """The newest complete pair of models saved by ``save_models`` under ``out_dir``."""
    from tonevol.outputs import committed_runs
    runs = committed_runs(spark, out_dir, marker="_MODELS/_SUCCESS")
    if not runs:
        return None
    a, b = (BoostedTrees.from_json(spark.read.text(f"{runs[-1]}/{name}").first()[0]) for name in ("model_a", "model_b"))
    return a, b


def test_scores(features: DataFrame, models: tuple[BoostedTrees, BoostedTrees]) -> DataFrame:
    """Every test row with both models' probabilities and 0.5-threshold predictions."""
    test = features.where(F.col("split") == "test")
    scored = with_probability(with_probability(test, models[0], "prob_a"), models[1], "prob_b")
    return scored.select("ticker", "date", "vol_up", "vix", "prob_a", "prob_b",
                         (F.col("prob_a") > 0.5).cast("int").alias("pred_a"),
                         (F.col("prob_b") > 0.5).cast("int").alias("pred_b"))


def model_comparison(features: DataFrame, scores: DataFrame) -> DataFrame:
    """Accuracy and exact AUC of both models on the test rows against the majority baseline."""
    sizes = features.agg(F.count_if(F.col("split") == "train").alias("n_train"),
                         F.count_if(F.col("split") == "test").alias("n_test"))
    long = scores.select("vol_up", F.explode(F.array(
        F.struct(F.lit("A").alias("model"), F.col("prob_a").alias("prob"), F.col("pred_a").alias("pred")),
        F.struct(F.lit("B").alias("model"), F.col("prob_b").alias("prob"), F.col("pred_b").alias("pred")))).alias("m"))
    long = long.select("vol_up", "m.model", "m.prob", "m.pred")
    acc = long.groupBy("model").agg(
        F.avg((F.col("pred") == F.col("vol_up")).cast("double")).alias("accuracy"),
        F.avg(F.col("vol_up").cast("double")).alias("_p"))
    auc = roc_auc(long, "vol_up", "prob", ["model"])
    out = acc.join(auc, "model").withColumn("_one", F.lit(1)).join(
        F.broadcast(sizes.withColumn("_one", F.lit(1))), "_one")
    return out.select("model", F.when(F.col("model") == "A", len(FEATURES_A)).otherwise(len(FEATURES_B))
                      .cast("int").alias("n_features"), "n_train", "n_test",
                      F.greatest(F.col("_p"), 1 - F.col("_p")).alias("baseline"), "accuracy", "auc") \
        .orderBy("model")


def bootstrap_auc_gain(scores: DataFrame, n_boot: int = 500, seed: int = 42) -> DataFrame:
    """Paired bootstrap of AUC(prob_b) - AUC(prob_a) over the test rows.

    Every replicate draws as many rows as there are, with replacement, the same for both models.
    """
    areas = resampled_areas(scores, "vol_up", ["prob_a", "prob_b"], ["ticker", "date"], n_boot, seed)
    gains = scores.sparkSession.createDataFrame([(float(g),) for g in (areas[:, 1] - areas[:, 0]) if g == g], "gain double")
    full = roc_auc(scores, "vol_up", "prob_a", [], out_col="a").withColumn("_one", F.lit(1)).join(
        roc_auc(scores, "vol_up", "prob_b", [], out_col="b").withColumn("_one", F.lit(1)), "_one")
    summary = gains.agg(F.avg("gain").alias("gain_mean"), F.percentile("gain", 0.025).alias("ci_low"),
                        F.percentile("gain", 0.975).alias("ci_high"))
    out = summary.withColumn("_one", F.lit(1)).join(F.broadcast(full), "_one")
    return out.select(F.lit(n_boot).cast("int").alias("n_boot"), (F.col("b") - F.col("a")).alias("gain_full"),
                      "gain_mean", "ci_low", "ci_high", (F.col("ci_low") > 0).alias("h3_reject"))


def auc_by_regime(scores: DataFrame, min_rows: int = 20) -> DataFrame:
    """Both AUCs per VIX regime split at the test rows' own median."""
    med = exact_quantiles(scores, [], "vix", [0.5], ["vix_median"])
    rows = scores.withColumn("_one", F.lit(1)).join(F.broadcast(med.withColumn("_one", F.lit(1))), "_one")
    rows = rows.withColumn("regime", F.when(F.col("vix") > F.col("vix_median"), "stress").otherwise("calm"))
    n = rows.groupBy("regime").agg(F.count("*").alias("n_obs"))
    a = roc_auc(rows, "vol_up", "prob_a", ["regime"], out_col="auc_a")
    b = roc_auc(rows, "vol_up", "prob_b", ["regime"], out_col="auc_b")
    return n.where(F.col("n_obs") >= min_rows).join(a, "regime", "left").join(b, "regime", "left") \
        .select("regime", "n_obs", "auc_a", "auc_b", (F.col("auc_b") - F.col("auc_a")).alias("auc_gap"))


def feature_importance(spark: SparkSession, model: BoostedTrees, features: list[str]) -> DataFrame:
    """The model's normalised split-gain importances, ranked, tagged sentiment or market."""
    rows = [(f, float(v)) for f, v in zip(features, model.importances())]
    df = spark.createDataFrame(rows, "feature string, importance double")
    tag = F.lit(False)
    for m in SENTIMENT_MARKERS:
        tag = tag | F.col("feature").contains(m)
    w = Window.orderBy(F.desc("importance"), F.asc("feature"))
    return df.select("feature", "importance", F.row_number().over(w).cast("int").alias("rank"),
                     F.when(tag, "sentiment").otherwise("market").alias("feature_type"))


def roc_curve(scores: DataFrame) -> DataFrame:
    """ROC points of both models at every distinct probability."""
    long = scores.select("vol_up", F.explode(F.array(
        F.struct(F.lit("A").alias("model"), F.col("prob_a").alias("prob")),
        F.struct(F.lit("B").alias("model"), F.col("prob_b").alias("prob")))).alias("m")) \
        .select("vol_up", "m.model", "m.prob")
    return roc_points(long, "vol_up", "prob", ["model"]).select("model", "threshold", "fpr", "tpr")


# ---------------------------------------------------------------- jobs

def features_of(spark: SparkSession, data_dir: str) -> DataFrame:
    return memo(spark, data_dir, "direction_features", lambda: feature_table(clean_panel_of(spark, data_dir)))


def scores_of(spark: SparkSession, data_dir: str) -> DataFrame:
    def build() -> DataFrame:
        return test_scores(features_of(spark, data_dir), direction_models(spark, data_dir))
    return memo(spark, data_dir, "direction_scores", build)


def direction_feature_table_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return features_of(spark, data_dir)


def direction_model_comparison_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return model_comparison(features_of(spark, data_dir), scores_of(spark, data_dir))


def direction_test_scores_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return scores_of(spark, data_dir)


def bootstrap_of(spark: SparkSession, data_dir: str) -> DataFrame:
    return memo(spark, data_dir, "bootstrap_auc_gain", lambda: bootstrap_auc_gain(scores_of(spark, data_dir)))


def bootstrap_auc_gain_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return bootstrap_of(spark, data_dir)


def auc_by_regime_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return auc_by_regime(scores_of(spark, data_dir))


def feature_importance_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return feature_importance(spark, direction_models(spark, data_dir)[1], FEATURES_B)


def roc_curve_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return roc_curve(scores_of(spark, data_dir))


def hypothesis_summary(h1_tests: DataFrame, interaction: DataFrame, boot: DataFrame) -> DataFrame:
    """Three verdict rows: negative-news asymmetry, regime amplification, predictive value."""
    h1 = h1_tests.select(F.lit("H1").alias("hypothesis"), F.lit("welch_t").alias("test"),
                         F.col("welch_t").alias("statistic"), F.col("welch_p").alias("p_value"),
                         F.lit(None).cast("double").alias("ci_low"), F.lit(None).cast("double").alias("ci_high"),
                         F.col("h1_reject").alias("supported"))
    h2 = interaction.where(F.col("term") == "sent_x_regime").select(
        F.lit("H2").alias("hypothesis"), F.lit("interaction").alias("test"), F.col("coef").alias("statistic"),
        F.col("p").alias("p_value"), F.lit(None).cast("double").alias("ci_low"),
        F.lit(None).cast("double").alias("ci_high"), F.col("h2_reject").alias("supported"))
    h3 = boot.select(F.lit("H3").alias("hypothesis"), F.lit("bootstrap_auc_gain").alias("test"),
                     F.col("gain_mean").alias("statistic"), F.lit(None).cast("double").alias("p_value"),
                     "ci_low", "ci_high", F.col("h3_reject").alias("supported"))
    return h1.unionByName(h2).unionByName(h3)


def hypothesis_summary_job(spark: SparkSession, data_dir: str) -> DataFrame:
    from tonevol.plans.study import h1_group_tests, h1_rows, interaction_regression
    h1 = h1_rows(spark, data_dir)
    return hypothesis_summary(h1_group_tests(h1), interaction_regression(spark, h1),
                              bootstrap_of(spark, data_dir))


def write_verdicts(verdicts: DataFrame, out_dir: str) -> str:
    """Write the verdict table as the newest run under ``out_dir``/hypothesis_summary."""
    from tonevol.outputs import write_run
    return write_run(verdicts.coalesce(1).write, os.path.join(out_dir, "hypothesis_summary"))


def direction_split_summary_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Size, class balance and date range of the train and test parts."""
    features = features_of(spark, data_dir)
    return features.groupBy("split").agg(
        F.count("*").alias("n"), F.avg(F.col("vol_up").cast("double")).alias("vol_up_share"),
        F.min("date").alias("first_date"), F.max("date").alias("last_date"))
