"""Refresh the stored panel as feed batches land, recomputing only what a batch touches.

Per batch the refresher

1. keeps the batch's rows of every feed;
2. recomputes the features of the tickers that have new bars;
3. scores only new or corrected articles and new posts, and aggregates only their days again;
4. rebuilds the calendar-sized table of side series and keeps the days that differ;
5. adds the panel rows whose features or day changed.

Every step adds to a ``ChangeLog`` under the batch's name. Applying a batch again changes
nothing, and after a stop the steps that were done are found and the others follow. The panel
log is written last, so its batches are the record of applied ones.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tonevol import config
from tonevol.functions.dates import calendar, in_window, utc_day
from tonevol.functions.sentiment import Lexicon, score_texts
from tonevol.operators.fill import densify_daily
from tonevol.plans.panel import assemble_panel
from tonevol.plans.sentiment import SOCIAL_COLUMNS, news_daily_unfilled, social_daily_unfilled
from tonevol.sources.index_feeds import covid_trend_daily, fear_greed_daily, macro_daily
from tonevol.sources.news import news_items
from tonevol.sources.posts import MIN_POSTS, resolve_posts, score_posts
from tonevol.streaming.bars import BAR_KEYS, merge_bars, refresh_features
from tonevol.streaming.changes import SEQUENCE, ChangeLog, changed_rows, newest_rows

POST_SOURCES = ["post_archive", "social_posts"]
NEWS_MEASURES = ["polygon_sentiment_mean", "polygon_positive_pct", "polygon_negative_pct"]
ARTICLE_KEYS = ["article_id", "ticker"]
#: Feeds of fixed size, kept as landed, and the columns that each gives to the panel.
SERIES = {"index_levels": "date date, vix double, treasury_yield double", "search_interest": "date date, covid_trend double",
          "fear_greed_feed": "date date, fear_greed_value int, fear_greed_label string, fear_greed_numeric double"}


class PanelRefresher:
    """The panel under ``root`` and all tables that it follows from."""

    def __init__(self, spark: SparkSession, root: str, lexicon: Lexicon, start=config.STUDY_START, end=config.STUDY_END):
        self.spark, self.root, self.lexicon = spark, root.rstrip("/"), lexicon
        self.start, self.end = start, end

    def log(self, name: str) -> ChangeLog:
        return ChangeLog(self.spark, f"{self.root}/{name}")

    def panel(self) -> DataFrame | None:
        """The stored panel, one row per ticker and date; None before the first batch with bars."""
        return self.log("panel").read(BAR_KEYS)

    def apply(self, batch: str, feeds: dict[str, DataFrame]) -> DataFrame | None:
        """Take a batch of newly landed rows by feed and return the panel after it."""
        if not self.log("panel").applied(batch):
            features = None
            if "price_bars" in feeds:
                bars = merge_bars(self.log("price_bars"), feeds["price_bars"], batch)
                features = refresh_features(self.log("features"), bars, feeds["price_bars"].select("ticker"), batch)
            for name in SERIES:
                if name in feeds:
                    self.log(name).append(batch, lambda rows=feeds[name]: rows)
            if "news_responses" in feeds:
                self._news(batch, feeds["news_responses"])
            for source in POST_SOURCES:
                if source in feeds:
                    self._posts(batch, source, feeds[source])
            sides = self.log("sides")
            days = sides.append(batch, lambda: changed_rows(self._sides(), sides.read(["date"])))
            self._rebuilt(batch, features, days)
        return self.panel()

    def _news(self, batch: str, responses: DataFrame) -> None:
        """Keep the score and day of each article whose latest fetch is in this batch, and aggregate the days concerned."""
        articles = self.log("articles")
        earlier = [name for name in articles.batches() if name != batch]
        before = articles.changes(*earlier) if earlier else None

        def newer() -> DataFrame:
            items = news_items(responses).where("published_at IS NOT NULL AND article_id IS NOT NULL")
            fresh = newest_rows(items.select(
                *ARTICLE_KEYS, "published_at", "title", "description", "fetched_at", "response_id", (-F.col("pos")).alias("order")),
                ARTICLE_KEYS, ["fetched_at", "response_id", "order"])
            if before is not None:
                latest = F.max(F.struct("fetched_at", "response_id", "order")).alias("held")
                fresh = fresh.join(before.groupBy(*ARTICLE_KEYS).agg(latest), ARTICLE_KEYS, "left").where(
                    F.col("held").isNull() | (F.struct("fetched_at", "response_id", "order") > F.col("held"))).drop("held")
            text = F.concat(F.coalesce("title", F.lit("")), F.lit(" "), F.coalesce("description", F.lit("")))
            return score_texts(fresh.withColumns({"text": text, "date": utc_day(F.col("published_at"))}), "text", self.lexicon).select(
                *ARTICLE_KEYS, "date", "score", "fetched_at", "response_id", "order")

        added = articles.append(batch, newer)
        days = added.select("date")
        if before is not None:  # A corrected article may have left its former day.
            days = days.union(before.join(added.select(*ARTICLE_KEYS), ARTICLE_KEYS, "left_semi").select("date"))
        self._aggregated("news_days", batch, days, lambda: articles.read(ARTICLE_KEYS), lambda rows: news_daily_unfilled(rows, self.start, self.end),
                         "polygon_article_count")

    def _posts(self, batch: str, source: str, rows: DataFrame) -> None:
        """Score the posts that are new to a source, and aggregate their days."""
        posts = self.log(f"posts/{source}")

        def unseen() -> DataFrame:
            found = resolve_posts(source, rows, self.start, self.end)
            seen = posts.changes()
            return score_posts(found if seen is None else found.join(seen.select("post_id"), "post_id", "left_anti"), self.lexicon).select(
                "post_id", "date", "score")
        added = posts.append(batch, unseen)
        self._aggregated(f"post_days/{source}", batch, added.select("date"), posts.changes, social_daily_unfilled, "n_posts")

    def _aggregated(self, name: str, batch: str, days: DataFrame, rows, aggregate, count: str) -> None:
        """Aggregate the given days (at most the calendar's) again; a day without rows is kept with a count of 0."""
        def again() -> DataFrame:
            touched = days.where(in_window(F.col("date"), self.start, self.end, end_inclusive=True)).distinct()
            found = aggregate(rows().join(F.broadcast(touched), "date", "left_semi"))
            return touched.join(found, "date", "left").withColumn(count, F.coalesce(count, F.lit(0)).cast("long"))
        self.log(name).append(batch, again)

    def _sides(self) -> DataFrame:
        """All date-keyed side series, one row per calendar day, from the feeds and daily aggregates kept so far."""
        spark, days = self.spark, calendar(self.spark, self.start, self.end)
        build = {"index_levels": lambda rows: macro_daily(rows, self.start, self.end),
                 "search_interest": lambda rows: covid_trend_daily(spark, rows, self.start, self.end),
                 "fear_greed_feed": lambda rows: fear_greed_daily(rows, self.start, self.end)}
        sides = days
        for name, schema in SERIES.items():
            rows = self.log(name).changes()
            sides = sides.join(F.broadcast(spark.createDataFrame([], schema) if rows is None else build[name](rows.drop(SEQUENCE))), "date", "left")
        return sides.join(F.broadcast(self._social(days)), "date", "left").join(F.broadcast(self._tone(days)), "date", "left")

    def _social(self, days: DataFrame) -> DataFrame:
        """Daily measures of the first source with enough posts."""
        for source in POST_SOURCES:
            daily = self.log(f"post_days/{source}").read(["date"])
            if daily is not None and (daily.agg(F.sum("n_posts")).first()[0] or 0) >= MIN_POSTS:
                named = daily.select("date", *[F.col(old).alias(new) for old, new in zip(
                    ("mean_score", "std_score", "positive_pct", "negative_pct", "n_posts"), SOCIAL_COLUMNS[1:6])])
                return densify_daily(days, named, SOCIAL_COLUMNS[1:5], SOCIAL_COLUMNS[5:6]).withColumn("twitter_source", F.lit(source))
        return days.select("date", *[F.lit(None).cast("double").alias(c) for c in SOCIAL_COLUMNS[1:5]],
                           F.lit(None).cast("bigint").alias("twitter_tweet_count"), F.lit("none").alias("twitter_source"))

    def _tone(self, days: DataFrame) -> DataFrame:
        daily = self.log("news_days").read(["date"])
        if daily is None:
            daily = self.spark.createDataFrame([], ", ".join(["date date", *(f"{c} double" for c in NEWS_MEASURES), "polygon_article_count bigint"]))
        return densify_daily(days, daily, NEWS_MEASURES, ["polygon_article_count"])

    def _rebuilt(self, batch: str, features: DataFrame | None, days: DataFrame) -> None:
        """Add the panel rows with changed features or on changed days."""
        stored = self.log("features").read(BAR_KEYS)
        if stored is None:
            return
        on_days = stored.join(F.broadcast(days.select("date")), "date", "left_semi")
        rows = on_days if features is None else on_days.unionByName(
            features.join(F.broadcast(days.select("date")), "date", "left_anti").select(*on_days.columns))
        self.log("panel").append(batch, lambda: assemble_panel(rows, self.log("sides").read(["date"])))


def panel_summary(panel: DataFrame) -> DataFrame:
    """One row per ticker: its panel rows, last day and the mean of each source's main measure."""
    measures = ["close", "volatility_21d", "parkinson_vol", "vix", "treasury_yield", "covid_trend", "fear_greed_value",
                "twitter_sentiment_mean", "polygon_sentiment_mean"]
    return panel.groupBy("ticker").agg(F.count("*").alias("n_rows"), F.max("date").alias("last_date"),
                                       *[F.avg(m).alias(f"mean_{m}") for m in measures])
