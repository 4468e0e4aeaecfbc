"""Prepares a document corpus for training: language, near copies, benchmark leaks, source mix, token records.

``run(spark, data_dir)`` applies the stages to ``documents``. Each stage's rows are written as
Parquet and read again as the next one's; all but the last return the columns of ``documents``.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tonevol.llm.decontamination import contained_items
from tonevol.llm.language_id import fit_languages, predict_languages
from tonevol.llm.mixing import mixed_sizes
from tonevol.llm.ngram_join import jaccard_components
from tonevol.llm.token_records import read_records, write_records
from tonevol.session import materialize, scratch_path


KEY = "_row_key"


def keyed(docs: DataFrame) -> DataFrame:
    """Rows read from files with a key each: the number of their file and their place in it.

    The key is the same whenever the files are read, so no copy of the rows has to be kept.
    The numbers of the files are sent to all tasks.
    """
    files = materialize(docs.select(F.col("_metadata.file_path").alias("_file")).distinct().select(
        "_file", (F.row_number().over(Window.orderBy("_file")) - 1).cast("long").alias("_number")), "files")
    placed = docs.select("*", F.col("_metadata.file_path").alias("_file"), F.col("_metadata.row_index").alias("_place"))
    return placed.join(F.broadcast(files), "_file").select(
        *docs.columns, (F.shiftleft("_number", 36) + F.col("_place")).alias(KEY))


def by_key(rows: DataFrame) -> DataFrame:
    """Keyed rows with the key in place of ``doc_id``, which may be null or repeated."""
    return rows.withColumn("doc_id", F.col(KEY))


def identified(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents whose language can be told; texts that are null or have no letter go."""
    rows = keyed(docs)
    model = fit_languages(by_key(rows))
    if model is None:  # Without labels to learn from, any text with a letter may be in a language.
        return rows.where(F.col("text").rlike(r"\p{L}")).select(docs.columns)
    found = predict_languages(by_key(rows), model).where("lang_pred != 'und'")
    return rows.join(found.select(F.col("doc_id").alias(KEY)), KEY, "left_semi").select(docs.columns)


def distinct_texts(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of near copies: the one with the smallest doc_id, or any without an id if none has one."""
    rows = keyed(docs)
    groups = jaccard_components(by_key(rows)).select(F.col("doc_id").alias(KEY), "component_id")
    first = F.min_by(KEY, F.struct(F.col("doc_id").isNull(), "doc_id", KEY))
    kept = rows.select(KEY, "doc_id").join(groups, KEY).groupBy("component_id").agg(first.alias(KEY))
    return rows.join(kept.select(KEY), KEY, "left_semi").select(docs.columns)


def decontaminated(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that contain no benchmark item. Null texts and items contain nothing; repeated rows are judged alike."""
    rows, items = keyed(docs), keyed(spark.read.parquet(f"{data_dir}/benchmark.parquet"))
    leaks = contained_items(by_key(rows), items.withColumn("item_id", F.col(KEY)))
    return rows.join(leaks.select(F.col("doc_id").alias(KEY)).distinct(), KEY, "left_anti").select(docs.columns)


def mixed(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The documents of the source mix, whole, and as often as the mix takes them.

    Repeated rows are mixed one by one; documents without words are not taken.
    """
    rows = keyed(docs)
    taken = mixed_sizes(rows, row_key=KEY).where("taken > 0").select(
        KEY, F.ceil(F.col("taken") / F.col("size")).cast("int").alias("_times"))
    return rows.join(taken, KEY).withColumn("_copy", F.explode(F.sequence(F.lit(1), "_times"))).select(docs.columns)


def token_records(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token records of all documents, written and read back. A null text has the end token alone."""
    folder = f"{scratch_path(spark)}/token-records-{uuid.uuid4().hex}"
    write_records(docs, folder, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    return read_records(spark, folder)


STAGES = [
    ("language", identified),
    ("near_copies", distinct_texts),
    ("benchmark_leaks", decontaminated),
    ("source_mix", mixed),
    ("token_records", token_records),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to ``documents`` and return the last one's result."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    folder = f"{scratch_path(spark)}/corpus-{uuid.uuid4().hex}"
    for name, stage in STAGES:
        stage(spark, docs, data_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
