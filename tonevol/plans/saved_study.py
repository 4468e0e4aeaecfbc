"""The study's second stage, run from a written panel alone.

The panel is the only link between the two stages: whoever has it can repeat the study without
the raw feeds. The stage writes its clean panel, the report of dropped rows and the verdict
table, and returns every headline figure in one table.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tonevol import config
from tonevol.outputs import write_run
from tonevol.plans import capm, direction, study
from tonevol.plans.panel import clean_panel, clean_report, panel_of, panel_overview, read_panel, write_panel
from tonevol.session import materialize, scratch_path


def figures(section: str, frame: DataFrame, metrics: dict[str, Column], fitted: bool = False) -> DataFrame:
    """One row per metric, an aggregate over ``frame``; a figure that can't be given is null.

    ``fitted`` figures depend on how a model was fitted and stand in a column of their own.
    """
    wide = frame.agg(*[value.cast("double").alias(name) for name, value in metrics.items()])
    long = wide.unpivot([], list(metrics), "metric", "figure")
    none = F.lit(None).cast("double")
    return long.select(F.lit(section).alias("section"), "metric", (none if fitted else F.col("figure")).alias("value"),
                       (F.col("figure") if fitted else none).alias("fitted_value"))


def _of(name: str, key: str, value: str) -> Column:
    """The column ``value`` of the row whose ``key`` is ``name``."""
    return F.max(F.when(F.col(key) == name, F.col(value)))


def study_of_panel(spark: SparkSession, panel: DataFrame, out_dir: str, benchmark: str = config.BENCHMARK) -> DataFrame:
    """Clean ``panel``, test all three hypotheses and return ``section, metric, value, fitted_value``.

    Writes ``clean_panel``, ``clean_report`` and ``hypothesis_summary`` as new runs under ``out_dir``.
    """
    clean = spark.read.parquet(write_run(clean_panel(panel).write, os.path.join(out_dir, "clean_panel")))
    write_run(clean_report(panel).coalesce(1).write, os.path.join(out_dir, "clean_report"))
    h1 = materialize(study.h1_sentiment_groups(clean, benchmark), "study-days")
    tests, regimes = study.h1_group_tests(h1), study.regime_correlation(h1)
    asymmetry, interaction = study.asymmetry_regression(spark, h1), study.interaction_regression(spark, h1)
    features = materialize(direction.feature_table(clean), "study-features")
    scores = materialize(direction.test_scores(features, direction.fitted_models(features)), "study-scores")
    gain = materialize(direction.bootstrap_auc_gain(scores), "study-gain")
    direction.write_verdicts(direction.hypothesis_summary(tests, interaction, gain), out_dir)

    same = lambda *names: {name: F.max(name) for name in names}
    parts = [
        figures("panel", panel_overview(panel, clean, benchmark), same("n_rows", "clean_rows", "benchmark_rows")),
        figures("capm", capm.capm_by_ticker(capm.excess_returns(clean, benchmark)), {"n_tickers": F.count("*"), "mean_beta": F.avg("beta")}),
        figures("h1", tests, same("n_neg", "n_pos", "mean_neg", "mean_pos", "welch_t", "welch_p", "mw_p", "cohens_d")),
        figures("h1_model", asymmetry, {t: _of(t, "term", "coef") for t in ("sent_neg", "sent_pos")}),
        figures("h2", regimes, {"r_calm": _of("calm", "regime", "r"), "r_stress": _of("stress", "regime", "r"),
                                "amplification": F.max("amplification")}),
        figures("h2", interaction, {"interaction_coef": _of("sent_x_regime", "term", "coef"),
                                    "interaction_p": _of("sent_x_regime", "term", "p")}),
        figures("h3", direction.model_comparison(features, scores), {"auc_a": _of("A", "model", "auc"), "auc_b": _of("B", "model", "auc")}, True),
        figures("h3", gain, same("gain_mean", "ci_low", "ci_high"), True),
    ]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def saved_panel_study(spark: SparkSession, data_dir: str, out_dir: str, fmt: str = "parquet") -> DataFrame:
    """Write the panel of a data folder under ``out_dir``, read it back and run the study from what was read."""
    return study_of_panel(spark, read_panel(spark, write_panel(panel_of(spark, data_dir), out_dir, fmt), fmt), out_dir)


def saved_panel_study_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """All headline figures of the study, from a panel written to the shared checkpoint folder and read back."""
    return saved_panel_study(spark, data_dir, f"{scratch_path(spark)}/saved-study-{uuid.uuid4().hex}")
