"""Group spelling variants: words one letter apart, the rare one following the frequent one.

Two tries hold all words, one spelled forwards and one backwards. Leaving out a letter at
some place splits a word into a node of each: the path before the place and the path after
it. Words that replace a letter there share this pair of nodes, and so does the word that
has no letter there at all. So a dictionary of node pairs, joined across skipped and
inserted places, lists all neighbours without comparing words.

A node's number is a 64-bit hash of its path. Every task numbers a node alike, and no table
of nodes has to be built or sent around. Words that only share numbers are told apart by
their remaining letters.
"""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tonevol.session import materialize

RUN = r"[A-Za-zÀ-ÿ]+"


def small_letters(text: Column) -> Column:
    """The text with A-Z as a-z; other capitals stay."""
    return F.translate(text, ascii_uppercase, ascii_lowercase)


def word_counts(docs: DataFrame, shortest: int = 5, fewest: int = 3) -> DataFrame:
    """``word, n`` of all words of ``text`` with enough letters and occurrences; null texts have none.

    Runs are counted as written first, so letters are changed once for each different run.
    """
    runs = docs.select(F.explode(F.regexp_extract_all("text", F.lit(RUN), F.lit(0))).alias("run")).where(F.length("run") >= shortest)
    return (runs.groupBy("run").agg(F.count("*").alias("n"))
            .groupBy(small_letters(F.col("run")).alias("word")).agg(F.sum("n").alias("n")).where(F.col("n") >= fewest))


def node_pairs(words: DataFrame) -> DataFrame:
    """Every word once for each letter it can skip and once for each place where it can take a letter.

    ``before`` and ``after`` are the nodes around the place, ``rest`` is the word without the
    skipped letter. ``first`` marks the first letter of a run of equal ones: skipping any
    other of them gives the same rest.
    """
    steps = words.withColumn("step", F.explode(F.sequence(F.lit(0), 2 * F.length("word")))).select(
        "word", "n", F.floor(F.col("step") / 2).cast("int").alias("place"), (F.col("step") % 2 == 1).alias("skips"))
    letter, previous = (F.substr("word", F.col("place") + k, F.lit(1)) for k in (1, 0))
    parts = steps.withColumns({
        "head": F.substr("word", F.lit(1), F.col("place")),
        "tail": F.substr("word", F.col("place") + F.when(F.col("skips"), 2).otherwise(1)),
        "first": (F.col("place") == 0) | (previous != letter)})
    return parts.select(F.xxhash64("head").alias("before"), F.xxhash64(F.reverse("tail")).alias("after"),
                        F.concat("head", "tail").alias("rest"), "word", "n", "skips", "first")


def near_words(words: DataFrame) -> DataFrame:
    """``word, n_near, best``: how many words of ``word, n`` are one letter away, and the most frequent (ties: smallest).

    A node pair has at most one word for each letter of the alphabet and one without a
    letter there, so its words are compared in place, and only their counts leave it.
    """
    pairs = Window.partitionBy("before", "after")
    shared = node_pairs(words).withColumn("sharing", F.count("*").over(pairs)).where("sharing > 1")
    groups = shared.groupBy("before", "after", "rest").agg(
        F.collect_list(F.struct("word", "n", "skips", "first")).alias("members")).where(F.size("members") > 1)

    def linked(own: Column, other: Column) -> Column:
        one_skips = F.when(own["skips"], own["first"] & ~other["skips"]).otherwise(other["skips"] & other["first"])
        return (other["word"] != own["word"]) & ((own["skips"] & other["skips"]) | one_skips)

    def neighbours(own: Column) -> Column:
        found = F.filter("members", lambda other: linked(own, other))
        return F.struct(own["word"].alias("word"), F.size(found).alias("near"), F.array_min(
            F.transform(found, lambda x: F.struct((-x["n"]).alias("minus_n"), x["word"].alias("word")))).alias("best"))

    return (groups.select(F.inline(F.transform("members", neighbours))).where("near > 0")
            .groupBy("word").agg(F.sum("near").alias("n_near"), F.min("best").alias("best")))


def last_forms(forms: DataFrame) -> DataFrame:
    """Follow ``word, form`` to the last form of every word, as ``word, root``.

    Each pass doubles the number of steps that a row has taken, and is written to the shared
    checkpoint folder. A form is more frequent than its word, so chains end, and after few steps.
    """
    reached = materialize(forms.select("word", F.col("form").alias("root")), "forms")
    while True:
        further = reached.select(F.col("word").alias("root"), F.col("root").alias("next"))
        step = materialize(reached.join(further, "root", "left").select(
            "word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")), "forms")
        if step.where("moved").isEmpty():
            return reached
        reached = step.drop("moved")


def spelling_variants(docs: DataFrame, shortest: int = 5, fewest: int = 3, times: int = 2) -> DataFrame:
    """Return ``word, form, root, n, n_near, form_n`` for every word of the texts of ``docs``.

    Words are runs of Latin letters, A-Z as a-z, with at least ``shortest`` letters and
    ``fewest`` occurrences ``n``. ``n_near`` counts the words that differ by one inserted,
    deleted or replaced letter. The ``form`` of a word is the most frequent of them (ties: the
    smallest in code-point order) if it is at least ``times`` (2 or more) as frequent, else null;
    ``root`` is the last form in a row, or the word itself. Null and empty texts have no words,
    repeated rows count again, an empty table gives an empty result, and other columns are ignored.
    """
    words = materialize(word_counts(docs, shortest, fewest), "words")
    taken = -F.col("best")["minus_n"] >= times * F.col("n")
    formed = materialize(words.join(near_words(words), "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
        F.when(taken, F.col("best")["word"]).alias("form"), F.when(taken, -F.col("best")["minus_n"]).alias("form_n")), "near")
    return formed.join(last_forms(formed.where("form IS NOT NULL")), "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
