"""Social posts: resolve columns across candidate sources and pick the first usable one."""

from __future__ import annotations

import datetime as _dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tonevol import config
from tonevol.functions.dates import in_window, parse_post_time, utc_day
from tonevol.functions.sentiment import Lexicon, score_texts

# Candidate column names, first present wins.
DATE_HINTS = ["date", "created_at", "timestamp", "Date", "created", "post_date"]
TEXT_HINTS = ["text", "tweet", "content", "body", "message"]
LABEL_HINTS = ["label", "sentiment", "Sentiment", "sentiment_label"]

# Stated labels and the score they stand for.
LABEL_SCORES = {
    "positive": 1.0, "Positive": 1.0, "POSITIVE": 1.0, "2": 1.0,
    "neutral": 0.0, "Neutral": 0.0, "NEUTRAL": 0.0, "1": 0.0,
    "negative": -1.0, "Negative": -1.0, "NEGATIVE": -1.0, "0": -1.0,
}

MIN_POSTS = 100


def _first_present(columns: Sequence[str], hints: Sequence[str]) -> str | None:
    return next((h for h in hints if h in columns), None)


def resolve_posts(name: str, posts: DataFrame, start: _dt.date = config.STUDY_START,
                  end: _dt.date = config.STUDY_END, id_col: str = "post_id") -> DataFrame | None:
    """(source, post_id, date, text, label) of one candidate, in window, one row per post_id.

    Returns None if the candidate lacks a date or text column. Rows with a
    NULL or unparseable date are dropped.
    """
    rows = _named_columns(name, posts, id_col)
    # Rows with one post_id are copies, so any of them stands for the post.
    return None if rows is None else rows.where(in_window(F.col("date"), start, end)).dropDuplicates(["post_id"])


def _named_columns(name: str, posts: DataFrame, id_col: str = "post_id") -> DataFrame | None:
    date_col = _first_present(posts.columns, DATE_HINTS)
    text_col = _first_present(posts.columns, TEXT_HINTS)
    if date_col is None or text_col is None or id_col not in posts.columns:
        return None
    label_col = _first_present(posts.columns, LABEL_HINTS)
    label = F.col(label_col).cast("string") if label_col else F.lit(None).cast("string")
    return posts.select(
        F.lit(name).alias("source"), F.col(id_col).cast("bigint").alias("post_id"),
        utc_day(parse_post_time(F.col(date_col).cast("string"))).alias("date"),
        F.col(text_col).cast("string").alias("text"), label.alias("label"))


def post_scores(name: str, posts: DataFrame, lexicon: Lexicon, start: _dt.date = config.STUDY_START,
                end: _dt.date = config.STUDY_END) -> DataFrame | None:
    """(post_id, date, score) of the posts of ``resolve_posts``, scored where they are read, so that no text is moved."""
    rows = _named_columns(name, posts)
    if rows is None:
        return None
    # The window comes after the copies are gone: a filter on the parsed day would parse it again for each comparison.
    once = score_posts(rows, lexicon).select("post_id", "date", "score").dropDuplicates(["post_id"])
    return once.where(in_window(F.col("date"), start, end))


def candidate_counts(candidates: Sequence[tuple[str, DataFrame]], start: _dt.date = config.STUDY_START,
                     end: _dt.date = config.STUDY_END) -> list[tuple[str, int | None]]:
    """In-window distinct post count of each candidate (None if its columns do not resolve)."""
    out = []
    for name, df in candidates:
        resolved = resolve_posts(name, df, start, end)
        out.append((name, None if resolved is None else resolved.count()))
    return out


def source_report(candidates: Sequence[tuple[str, DataFrame]], min_posts: int = MIN_POSTS,
                  start: _dt.date = config.STUDY_START, end: _dt.date = config.STUDY_END) -> DataFrame:
    """One row per candidate source: its columns, distinct posts, how many are dated in the window, and which is taken.

    Only ids and dates are read.
    """
    rows = None
    for position, (name, posts) in enumerate(candidates, 1):
        date, text, label = (_first_present(posts.columns, h) for h in (DATE_HINTS, TEXT_HINTS, LABEL_HINTS))
        day = utc_day(parse_post_time(F.col(date).cast("string"))) if date else F.lit(None).cast("date")
        days = posts.select("post_id", day.alias("day")).groupBy("post_id").agg(F.min("day").alias("day"))
        inside = F.count_if(F.coalesce(in_window(F.col("day"), start, end), F.lit(False)))
        one = days.agg(F.count("*").alias("n_posts"), F.count_if(F.col("day").isNull()).alias("undated_posts"),
                       inside.alias("in_window_posts")).select(
            F.lit(position).alias("position"), F.lit(name).alias("source"), F.lit(date).cast("string").alias("date_column"),
            F.lit(text).cast("string").alias("text_column"), F.lit(label).cast("string").alias("label_column"),
            "n_posts", "undated_posts", "in_window_posts",
            ((F.col("in_window_posts") >= min_posts) & F.lit(date is not None and text is not None)).alias("usable"))
        rows = one if rows is None else rows.union(one)
    first = F.min(F.when(F.col("usable"), F.col("position"))).over(Window.partitionBy())
    return rows.withColumn("chosen", F.coalesce(F.col("position") == first, F.lit(False)))


def choose_source(candidates: Sequence[tuple[str, DataFrame]], min_posts: int = MIN_POSTS,
                  start: _dt.date = config.STUDY_START,
                  end: _dt.date = config.STUDY_END) -> tuple[str, DataFrame] | None:
    """The first candidate with at least ``min_posts`` distinct in-window posts, which are counted without their texts."""
    known = {name: posts for name, posts in candidates if "post_id" in posts.columns}
    taken = source_report(list(known.items()), min_posts, start, end).where("chosen").first() if known else None
    return (taken["source"], resolve_posts(taken["source"], known[taken["source"]], start, end)) if taken else None


def label_score(label: F.Column) -> F.Column:
    """Score of a stated label, NULL for any other label."""
    mapping = F.create_map(*[x for k, v in LABEL_SCORES.items() for x in (F.lit(k), F.lit(v))])
    return F.try_element_at(mapping, label)


def score_posts(resolved: DataFrame, lexicon: Lexicon) -> DataFrame:
    """Add ``score``: the label's score, else the text's lexicon score.

    Only posts without a usable label are tokenised.
    """
    staged = resolved.withColumn("_label_score", label_score(F.col("label")))
    staged = staged.withColumn("_to_score", F.when(F.col("_label_score").isNull(), F.col("text")))
    scored = score_texts(staged, "_to_score", lexicon, out_col="_text_score")
    return (scored.withColumn("score", F.coalesce(F.col("_label_score"), F.col("_text_score")))
            .drop("_label_score", "_to_score", "_text_score"))
