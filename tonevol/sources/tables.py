"""Access to the landed tables of one data folder."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

FEED_TABLES = (
    "price_bars", "index_levels", "search_interest", "fear_greed_feed",
    "news_responses", "post_archive", "social_posts", "crisis_periods",
    "sentiment_lexicon", "sentiment_phrases",
)


class Tables:
    """Lazily reads ``<data_dir>/<name>.parquet``; each table is read once per instance."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.data_dir = data_dir
        self._cache: dict[str, DataFrame] = {}

    def path(self, name: str) -> str:
        return os.path.join(self.data_dir, f"{name}.parquet")

    def get(self, name: str) -> DataFrame:
        if name not in self._cache:
            self._cache[name] = self.spark.read.parquet(self.path(name))
        return self._cache[name]

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        return self.get(name)
