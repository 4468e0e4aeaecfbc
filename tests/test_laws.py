"""Properties every result must satisfy on the project's own tables."""

import os

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from tonevol import config
from tonevol.plans import audits, capm, panel, profiling, sentiment, study


@pytest.fixture(scope="module")
def sf(data_root):
    return os.path.join(data_root, "sf0.001")


def test_panel_shape_and_keys(spark, sf):
    p = panel.panel_build_job(spark, sf)
    assert p.columns == config.PANEL_COLUMNS
    assert p.groupBy("ticker", "date").count().where("count > 1").count() == 0
    clean = panel.panel_clean_job(spark, sf)
    assert clean.where(F.col("volatility_21d").isNull() | F.col("parkinson_vol").isNull()).count() == 0


def test_clean_fill_never_crosses_tickers(spark, sf):
    raw = panel.panel_build_job(spark, sf)
    clean = panel.panel_clean_job(spark, sf)
    w = Window.partitionBy("ticker").orderBy("date").rowsBetween(Window.unboundedPreceding, 0)
    seen = raw.withColumn("_any", F.count("vix").over(w)).select("ticker", "date", "_any")
    bad = clean.join(seen, ["ticker", "date"]).where(F.col("vix").isNotNull() & (F.col("_any") == 0))
    assert bad.count() == 0


def test_histogram_counts_sum_to_non_null(spark, sf):
    clean = panel.panel_clean_job(spark, sf)
    h = profiling.histogram_bins_job(spark, sf)
    sums = {r.column_name: r.n for r in h.groupBy("column_name").agg(F.sum("n").alias("n")).collect()}
    for c in profiling.HISTOGRAM_COLUMNS:
        assert sums[c] == clean.where(F.col(c).isNotNull()).count()
    assert h.groupBy("column_name").count().where("count <> 60").count() == 0


def test_density_integrates_to_about_one(spark, sf):
    k = study.kde_density_job(spark, sf)
    for g in [r.sent_group for r in k.select("sent_group").distinct().collect()]:
        rows = k.where(F.col("sent_group") == g).orderBy("point_index").collect()
        step = rows[1].x - rows[0].x
        assert sum(r.density for r in rows) * step == pytest.approx(1.0, abs=0.02)


def test_mean_abnormal_return_equals_alpha(spark, sf):
    for r in capm.capm_by_ticker_job(spark, sf).collect():
        assert r.mean_ar == pytest.approx(r.alpha, abs=1e-12)


def test_correlation_matrix_is_a_bounded_lower_triangle(spark, sf):
    m = profiling.correlation_matrix_job(spark, sf).collect()
    assert len(m) == 66
    assert all(r.r is None or -1.0 <= r.r <= 1.0 for r in m)
    order = profiling.MATRIX_COLUMNS
    assert all(order.index(r.col_b) < order.index(r.col_a) for r in m)


def test_article_counts_agree_across_views(spark, sf):
    daily = {r.date: r.polygon_article_count for r in sentiment.news_sentiment_daily_job(spark, sf)
             .where("polygon_article_count > 0").collect()}
    overlap = {r.date: r.article_rows for r in audits.article_ticker_overlap_job(spark, sf).collect()}
    per_ticker = {r.date: r.n for r in sentiment.ticker_news_sentiment_daily_job(spark, sf)
                  .groupBy("date").agg(F.sum("n_articles").alias("n")).collect()}
    assert daily == overlap == per_ticker


def test_overlapping_periods_tag_twice(spark, sf):
    tags = profiling.crisis_period_tags_job(spark, sf)
    clean = panel.panel_clean_job(spark, sf)
    per_row = tags.groupBy("ticker", "date").agg(F.count("*").alias("n"), F.count("period_name").alias("named"))
    assert per_row.count() == clean.count()
    assert per_row.where("n <> named AND named > 0").count() == 0
    assert per_row.where("named = 2").count() > 0


def test_approximate_quartiles_are_near_exact_ranks(spark, sf):
    exact = {r.column_name: r for r in profiling.describe_columns_job(spark, sf).collect()}
    approx = {r.column_name: r for r in profiling.approx_describe_columns_job(spark, sf).collect()}
    clean = panel.panel_clean_job(spark, sf)
    for c, e in exact.items():
        a = approx[c]
        assert (a.n, a.min, a.max) == (e.n, e.min, e.max)
        if e.n == 0:
            continue
        vals = sorted(r[0] for r in clean.where(F.col(c).isNotNull()).select(F.col(c).cast("double")).collect())
        for p, q in ((0.25, a.q1), (0.5, a.median), (0.75, a.q3)):
            target = p * (e.n - 1) + 1
            ranks = [i + 1 for i, v in enumerate(vals) if v == q]
            assert ranks and min(abs(r - target) for r in ranks) <= 0.01 * e.n + 1


def test_new_rows_in_a_folder_are_seen(spark, tmp_path):
    from tonevol.session import memo
    read = lambda: memo(spark, str(tmp_path), "rows", lambda: spark.read.parquet(f"{tmp_path}/t.parquet")).count()
    spark.range(3).write.parquet(f"{tmp_path}/t.parquet")
    assert read() == read() == 3
    spark.range(4).write.mode("append").parquet(f"{tmp_path}/t.parquet")
    assert read() == 7
