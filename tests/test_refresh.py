"""Tables that take batches, and the panel refreshed from them against a full build."""

import datetime as dt
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from tonevol.outputs import committed_runs, latest_run, new_run_path, write_run
from tonevol.plans.panel import build_panel
from tonevol.plans.sentiment import lexicon_of
from tonevol.sources.tables import Tables
from tonevol.streaming.bars import merge_bars
from tonevol.streaming.changes import ChangeLog
from tonevol.streaming.refresh import PanelRefresher, panel_summary
from tonevol.streaming.text import start_news_quarantine_stream

D0 = dt.date(2021, 1, 4)


def bar_rows(spark, rows):
    return spark.createDataFrame(rows, "date date, ticker string, open double, high double, low double, "
                                       "close double, volume bigint, fetched_at timestamp")


def fetch(day, close, hour, ticker="AAAA"):
    return (D0 + dt.timedelta(days=day), ticker, 1.0, 2.0, 0.5, close, 100, dt.datetime(2021, 1, 10, hour))


def test_a_batch_counts_once_and_only_when_committed(spark, tmp_path):
    log = ChangeLog(spark, str(tmp_path))
    rows = lambda *pairs: lambda: spark.createDataFrame(pairs, "k int, x int")
    assert log.read(["k"]) is None and log.batches() == []
    log.append("b", rows((1, 1), (2, 1)))
    os.makedirs(os.path.join(tmp_path, "batch=a", "run=20300101"))  # As left by a stop in the middle of a write.
    assert log.batches() == ["b"] and not log.applied("a")
    log.append("a", rows((2, 5)))
    log.append("b", rows((1, 9)))
    assert sorted(map(tuple, log.read(["k"]).collect())) == [(1, 1), (2, 5)]


def test_merge_is_idempotent_and_order_free(spark):
    batches = [[fetch(0, 10.0, 1), fetch(1, 11.0, 1)], [fetch(0, 12.0, 5), fetch(2, 13.0, 2)],
               [fetch(0, None, 9), fetch(1, 11.5, 3, "BBBB")]]
    results = []
    for order in ([0, 1, 2], [2, 0, 1]):
        log = ChangeLog(spark, tempfile.mkdtemp(prefix="run-", dir="/tmp"))
        for name, b in [*((f"b{b}", b) for b in order), (f"b{order[0]}", order[0]), ("again", order[1])]:
            table = merge_bars(log, bar_rows(spark, batches[b]), name)
        results.append(sorted((r.ticker, r.date, r.close) for r in table.collect()))
    assert results[0] == results[1]
    assert (("AAAA", D0, None) in results[0]) and len(results[0]) == 4


def _rounded(panel):
    return panel.select(*[F.round(c, 9).alias(c) if t == "double" else F.col(c) for c, t in sorted(panel.dtypes)])


def _same(a, b):
    a, b = _rounded(a), _rounded(b)
    return a.exceptAll(b).isEmpty() and b.exceptAll(a).isEmpty()


@pytest.fixture(scope="module")
def halves(spark, data_root, tmp_path_factory):
    """The feeds of a small folder, split by arrival, and a folder with the first half alone."""
    tables, folder = Tables(spark, f"{data_root}/sf0.001"), str(tmp_path_factory.mktemp("first"))
    arrival = {"price_bars": "fetched_at", "index_levels": "date", "search_interest": "date", "fear_greed_feed": "fetched_at",
               "news_responses": "fetched_at", "social_posts": "collected_at"}
    first, second = {}, {}
    for name, column in arrival.items():
        early = F.col(column) < F.lit(dt.date(2023, 1, 1))
        first[name], second[name] = tables.get(name).where(early), tables.get(name).where(~early)
    first["post_archive"] = tables.post_archive
    for name, rows in (first | {"sentiment_lexicon": tables.sentiment_lexicon}).items():
        rows.write.parquet(f"{folder}/{name}.parquet")
    return tables, folder, first, second


def test_refreshed_panel_equals_a_full_build_after_every_batch_and_a_stop(spark, halves, tmp_path, monkeypatch):
    tables, folder, first, second = halves
    lexicon = lexicon_of(tables)
    assert _same(PanelRefresher(spark, str(tmp_path), lexicon).apply("1", first), build_panel(spark, Tables(spark, folder)))
    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
        def stop(*_):
            raise KeyboardInterrupt
        patch.setattr(PanelRefresher, "_sides", stop)
        PanelRefresher(spark, str(tmp_path), lexicon).apply("2", second)
    whole = build_panel(spark, tables)
    assert _same(PanelRefresher(spark, str(tmp_path), lexicon).apply("2", second), whole)
    assert _same(PanelRefresher(spark, str(tmp_path), lexicon).apply("1", second), whole)
    # A corrected bar of one stock adds rows of that stock alone and touches no file.
    files = {os.path.join(at, f): os.stat(os.path.join(at, f)).st_mtime_ns for at, _, names in os.walk(tmp_path) for f in names}
    bar = tables.price_bars.where("ticker != 'IDX' AND close > 0").orderBy("date").limit(1).withColumns(
        {"close": F.col("close") * 1.5, "fetched_at": F.lit(dt.datetime(2030, 1, 1))})
    refresher = PanelRefresher(spark, str(tmp_path), lexicon)
    after = refresher.apply("3", {"price_bars": bar})
    added = refresher.log("panel").changes("3")
    assert [r[0] for r in added.select("ticker").distinct().collect()] == [bar.first()["ticker"]] and 0 < added.count() <= 23
    assert all(os.stat(f).st_mtime_ns == t for f, t in files.items())
    assert after.count() == whole.count()
    report = {r["ticker"]: r for r in panel_summary(after).collect()}
    assert sum(r["n_rows"] for r in report.values()) == whole.count() and report["IDX"]["mean_vix"] > 0


def test_failed_pages_and_undated_items_are_quarantined_from_the_stream(spark, tmp_path):
    # Responses are made up for the test.
    bodies = [(200, '{"results": [{"id": "a", "published_utc": "2024-01-02T00:00:00Z"}, {"id": "b", "published_utc": "soon"}, {"title": "x"}]}'),
              (429, "busy"), (200, "<html>"), (200, '{"results": []}')]
    rows = [(i, "AAAA", 1, dt.datetime(2024, 1, 1), s, b) for i, (s, b) in enumerate(bodies)]
    spark.createDataFrame(rows, "response_id bigint, request_ticker string, page_no int, fetched_at timestamp, http_status int, body string") \
        .write.parquet(f"{tmp_path}/feed")
    query = start_news_quarantine_stream(spark, f"{tmp_path}/feed", f"{tmp_path}/out", f"{tmp_path}/checkpoint")
    query.processAllAvailable()
    query.stop()
    found = {(r["response_id"], r["article_id"], r["reason"]) for r in spark.read.parquet(f"{tmp_path}/out").collect()}
    assert found == {(0, "b", "unparseable_published_utc"), (0, None, "missing_id"), (1, None, "http_status"), (2, None, "unparseable_body")}


def test_runs_replace_without_deleting(spark):
    out = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    first = write_run(spark.createDataFrame([(1,)], "x int").write, out)
    second = write_run(spark.createDataFrame([(2,)], "x int").write, out)
    os.makedirs(new_run_path(out).replace("file:", ""))
    assert committed_runs(spark, out) == [first if first.startswith("file:") else "file:" + first,
                                          second if second.startswith("file:") else "file:" + second]
    assert [r.x for r in spark.read.parquet(latest_run(spark, out)).collect()] == [2]
    assert all(os.path.exists(p.replace("file:", "")) for p in (first, second))
