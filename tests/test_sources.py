import datetime as dt
import json


from tonevol.functions.sentiment import Lexicon
from tonevol.sources.index_feeds import covid_trend_daily, fear_greed_daily, fear_greed_quarantine, macro_daily
from tonevol.sources.news import news_articles, news_item_quarantine, news_page_quarantine
from tonevol.sources.posts import choose_source, post_scores, resolve_posts, score_posts

T0 = dt.datetime(2024, 1, 5, 8, 0)

# The pages, posts and mood payloads below are made up for the tests.


def page(items):
    return json.dumps({"results": items, "status": "OK", "request_id": "x", "count": len(items)})


def item(i, published, title="Good news", description=None, tickers=("AAAA",)):
    out = {"id": i, "title": title, "published_utc": published, "tickers": list(tickers)}
    if description is not None:
        out["description"] = description
    return out


def responses(spark, rows):
    return spark.createDataFrame(rows, "response_id bigint, request_ticker string, page_no int, "
                                       "fetched_at timestamp, http_status int, body string")


def test_news_pages_flatten_dedupe_and_quarantine(spark):
    body = page([item("a1", "2020-02-19T23:30:00-05:00", description="beat"),
                 item("a2", "2020-02-19T10:00:00.123Z", title=None),
                 item("a3", ""), item("a4", "junk")])
    rows = [(1, "AAAA", 1, T0, 200, body), (2, "AAAA", 1, T0 + dt.timedelta(seconds=5), 200, body),
            (3, "BBBB", 1, T0, 200, page([item("a1", "2020-02-19T23:30:00-05:00", description="beat")])),
            (4, "AAAA", 2, T0, 429, '{"error": "rate limited"}'), (5, "AAAA", 3, T0, 200, "<html>oops")]
    df = responses(spark, rows)
    got = {(r.article_id, r.ticker): r for r in news_articles(df).collect()}
    assert set(got) == {("a1", "AAAA"), ("a2", "AAAA"), ("a1", "BBBB")}
    assert got[("a1", "AAAA")].date == dt.date(2020, 2, 20)
    assert got[("a1", "AAAA")].text == "Good news beat"
    assert got[("a2", "AAAA")].text == " " and got[("a2", "AAAA")].description is None
    assert {r.response_id for r in news_page_quarantine(df).collect()} == {4, 5}
    assert {r.article_id for r in news_item_quarantine(df).collect()} == {"a3", "a4"}


def mood(entries):
    return json.dumps({"name": "Mood", "data": entries, "metadata": {}})


def test_mood_feed_latest_fetch_then_payload_order(spark):
    def day(d):
        return str(int(dt.datetime(2024, 1, d, tzinfo=dt.timezone.utc).timestamp()))
    early = mood([{"value": "20", "value_classification": "Fear", "timestamp": day(2)},
                  {"value": "60", "value_classification": "Greed", "timestamp": day(1)}])
    late = mood([{"value": "80", "value_classification": "Extreme Greed", "timestamp": day(2)},
                 {"value": "81", "value_classification": "Extreme Greed", "timestamp": day(2)},
                 {"value": "", "value_classification": "Fear", "timestamp": day(3)},
                 {"value": "40", "value_classification": None, "timestamp": day(4)},
                 {"value": "45", "value_classification": "Fear"}])
    rows = [(T0, 200, early), (T0 + dt.timedelta(days=1), 200, late), (T0 + dt.timedelta(days=2), 503, "<html/>")]
    df = spark.createDataFrame(rows, "fetched_at timestamp, http_status int, body string")
    got = {r.date: r for r in fear_greed_daily(df).collect()}
    assert set(got) == {dt.date(2024, 1, 1), dt.date(2024, 1, 2)}
    assert (got[dt.date(2024, 1, 2)].fear_greed_value, got[dt.date(2024, 1, 2)].fear_greed_label) == (80, "extreme greed")
    assert got[dt.date(2024, 1, 2)].fear_greed_numeric == 1.0 and got[dt.date(2024, 1, 1)].fear_greed_numeric == 0.5
    reasons = sorted(r.reason for r in fear_greed_quarantine(df).collect())
    assert reasons == ["failed_fetch", "invalid_entry", "invalid_entry", "invalid_entry"]


def test_macro_takes_largest_repeat_and_keeps_gaps(spark):
    rows = [("^VOLA", dt.date(2020, 1, 2), 12.0), ("^VOLA", dt.date(2020, 1, 2), 13.0),
            ("^VOLA", dt.date(2020, 1, 3), None), ("^TENY", dt.date(2020, 1, 3), 1.8),
            ("^VOLA", dt.date(2019, 12, 31), 14.0)]
    got = {r.date: (r.vix, r.treasury_yield) for r in macro_daily(
        spark.createDataFrame(rows, "series string, date date, close double")).collect()}
    assert got == {dt.date(2020, 1, 2): (13.0, None), dt.date(2020, 1, 3): (None, 1.8)}


def test_search_interest_earliest_chunk_and_carry(spark):
    rows = [(2020, dt.date(2019, 12, 29), 50, False), (2020, dt.date(2020, 1, 5), 4, False),
            (2021, dt.date(2020, 1, 5), 99, False), (2020, dt.date(2020, 1, 12), 7, True)]
    df = spark.createDataFrame(rows, "chunk_year int, date date, interest int, is_partial boolean")
    got = covid_trend_daily(spark, df, dt.date(2020, 1, 1), dt.date(2020, 1, 13)).orderBy("date").collect()
    assert [r.covid_trend for r in got] == [0.0] * 4 + [4.0] * 7 + [7.0] * 2


def test_first_usable_post_source(spark):
    archive = spark.createDataFrame([(i, "2015-01-01", "old", 1) for i in range(50)],
                                    "post_id bigint, date string, text string, likes int")
    rows = [(i, "2021-03-04T09:22:05-04:00", "a", "good", None, T0) for i in range(120)]
    rows += [(1000, "yesterday", "a", "x", None, T0), (0, "2021-03-04T09:22:05-04:00", "a", "good", None, T0)]
    posts = spark.createDataFrame(rows, "post_id bigint, created_at string, author string, tweet string, "
                                        "sentiment string, collected_at timestamp")
    name, resolved = choose_source([("post_archive", archive), ("social_posts", posts)])
    assert name == "social_posts"
    assert resolved.count() == 120
    assert resolve_posts("archive", archive).count() == 0


def test_post_scores_equal_those_of_whole_posts_and_move_no_text(spark):
    # Made-up posts: labelled, unlabelled, repeated, outside the window and undated.
    rows = [(1, "2021-03-04", "good", "negative"), (2, "Thu Mar 04 13:22:05 +0000 2021", "GOOD day", None), (3, "2021-03-05", None, "?"),
            (2, "Thu Mar 04 13:22:05 +0000 2021", "GOOD day", None), (4, "2015-01-01", "good", None), (5, "soon", "good", None)]
    posts = spark.createDataFrame(rows, "post_id bigint, created_at string, tweet string, sentiment string")
    lexicon = Lexicon({"good": ("word", 2.0)})
    found = post_scores("posts", posts, lexicon)
    whole = score_posts(resolve_posts("posts", posts), lexicon).select("post_id", "date", "score")
    assert sorted(found.collect()) == sorted(whole.collect()) and found.count() == 3
    plan = found._jdf.queryExecution().sparkPlan().toString()
    assert "SortAggregate" not in plan and "first(text" not in plan


def test_mood_stamps_in_other_units_are_quarantined(spark):
    import json
    from tonevol.sources.index_feeds import fear_greed_entries

    # Made-up entries: seconds, milliseconds, microseconds and a stamp of 25 digits.
    stamps = ["1600000000", "1600000000000", "1600000000000000", "1" * 25]
    body = json.dumps({"name": "mood", "data": [
        {"value": "40", "value_classification": "Fear", "timestamp": t} for t in stamps]})
    feed = spark.createDataFrame([(200, body)], "http_status int, body string").selectExpr(
        "timestamp'2024-01-01' AS fetched_at", "*")
    rows = sorted(fear_greed_entries(feed).collect(), key=lambda r: len(r["timestamp"]))
    assert [r["entry_ok"] for r in rows] == [True, False, False, False]
