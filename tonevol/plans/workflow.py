"""The study end to end: build stage and analysis stage, writing every output.

``run_build`` writes the panel (ordered by ticker and date), its quality
report, the feature and article tables, and the feed quarantines.
``run_analysis`` writes the clean panel and its report, the profiles, the
hypothesis tests, CAPM tables, both fitted direction models, the scored
test rows and the verdict table. Each output is a new committed run folder
under its name (see ``tonevol.outputs``); the newest run is the current one.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from tonevol.plans import audits, capm, direction, panel, profiling, sentiment, study
from tonevol.outputs import write_run
from tonevol.plans.feeds import fear_greed_quarantine_job


def _write(df: DataFrame, out_dir: str, name: str) -> str:
    return write_run(df.write, os.path.join(out_dir, name))


def run_build(spark: SparkSession, data_dir: str, out_dir: str) -> dict[str, str]:
    """First stage: panel, quality report, features, articles and quarantines."""
    from tonevol.plans.market import market_features_job
    built = panel.panel_of(spark, data_dir)
    out = {"panel": panel.write_panel(built, out_dir),
           "quality_report": panel.write_quality_report(spark, built, out_dir),
           "market_features": _write(market_features_job(spark, data_dir), out_dir, "market_features"),
           "articles": _write(sentiment.news_articles_extract_job(spark, data_dir), out_dir, "articles"),
           "news_quarantine": _write(sentiment.news_quarantine_job(spark, data_dir), out_dir, "news_quarantine"),
           "fear_greed_quarantine": _write(fear_greed_quarantine_job(spark, data_dir), out_dir,
                                           "fear_greed_quarantine")}
    panel.show_build(built, panel.daily_sides_of(spark, data_dir))
    return out


def run_analysis(spark: SparkSession, data_dir: str, out_dir: str) -> dict[str, str]:
    """Second stage: clean panel, profiles, tests, CAPM, models, scores and verdicts."""
    out = {"clean_panel": _write(panel.clean_panel_of(spark, data_dir), out_dir, "clean_panel"),
           "clean_report": _write(panel.panel_clean_report_job(spark, data_dir), out_dir, "clean_report")}
    jobs = {
        "missing_profile": panel.missing_profile_job, "describe_columns": profiling.describe_columns_job,
        "iqr_outliers": profiling.iqr_outliers_job, "correlation_tests": profiling.correlation_tests_job,
        "ticker_stats": profiling.ticker_stats_job, "h1_group_tests": study.h1_group_tests_job,
        "asymmetry_regression": study.asymmetry_regression_job,
        "interaction_regression": study.interaction_regression_job,
        "capm_by_ticker": capm.capm_by_ticker_job, "abnormal_returns": capm.abnormal_returns_job,
        "stale_fill_audit": audits.stale_fill_audit_job,
        "direction_split_summary": direction.direction_split_summary_job,
        "direction_model_comparison": direction.direction_model_comparison_job,
        "direction_test_scores": direction.direction_test_scores_job,
        "feature_importance": direction.feature_importance_job,
    }
    for name, job in jobs.items():
        out[name] = _write(job(spark, data_dir), out_dir, name)
    out["models"] = direction.save_models(direction.direction_models(spark, data_dir),
                                          os.path.join(out_dir, "models"))
    out["hypothesis_summary"] = direction.write_verdicts(direction.hypothesis_summary_job(spark, data_dir), out_dir)
    return out
