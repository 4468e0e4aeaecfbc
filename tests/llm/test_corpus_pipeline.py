"""Stages of the corpus pipeline on small made-up tables."""

import os
import uuid

import corpus_pipeline

def stored(spark, tmp_path, rows, schema=None):
    """The rows as read from files, as every stage gets them."""
    path = f"{tmp_path}/{uuid.uuid4().hex}"
    spark.createDataFrame(rows, schema or SCHEMA).repartition(2).write.parquet(path)
    return spark.read.parquet(path)


SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def test_texts_stay_when_no_document_has_a_language_label(spark, tmp_path):
    texts = ["plain words", "слова", None, "", "12 !?"]
    docs = stored(spark, tmp_path, [(i, t, None, "a", 0) for i, t in enumerate(texts)])
    assert sorted(r["doc_id"] for r in corpus_pipeline.identified(spark, docs, "").collect()) == [0, 1]


def test_documents_without_an_id_or_with_repeated_ids_are_rows_of_their_own(spark, tmp_path):
    base = "one two three four five six seven eight nine ten"
    rows = [(None, base), (None, "another text that has nothing in common with it"), (3, base), (3, base), (3, "a third text of some other words")]
    docs = stored(spark, tmp_path, [(i, t, "en", "a", 0) for i, t in rows])
    assert corpus_pipeline.identified(spark, docs, "").count() == 5
    kept = corpus_pipeline.distinct_texts(spark, docs, "").collect()
    assert sorted((r["doc_id"] or 0, r["text"]) for r in kept) == sorted([(0, rows[1][1]), (3, base), (3, rows[4][1])])
    spark.createDataFrame([(None, base)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    clean = corpus_pipeline.decontaminated(spark, docs, str(tmp_path)).collect()
    assert sorted((r["doc_id"] or 0, r["text"]) for r in clean) == sorted([(0, rows[1][1]), (3, rows[4][1])])


def test_the_mix_meets_its_target_with_repeated_ids(spark, tmp_path):
    docs = stored(spark, tmp_path, [(i % 3 or None, "w " * 10, "en", "ab"[i % 2], 0) for i in range(60)])
    assert corpus_pipeline.mixed(spark, docs, "").count() == 90


def test_stages_take_empty_tables_and_clashing_columns(spark, tmp_path):
    extra = SCHEMA + ", item_id string, times int, copy int, row_key long, component_id string"
    spark.createDataFrame([(1, "an item of some words that no text has")], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    empty = stored(spark, tmp_path, [], extra)
    full = stored(spark, tmp_path, [(i, f"text number {i} with some words of its own", "en", "a", 1, "x", 2, 3, 4, "y") for i in range(9)], extra)
    for name, stage in corpus_pipeline.STAGES:
        assert stage(spark, empty, str(tmp_path)).count() == 0
        found = stage(spark, full, str(tmp_path))
        assert found.count() >= 9 and (name == "token_records" or found.columns == full.columns)


def test_whole_pipeline_drops_copies_and_leaks(spark, tmp_path):
    words = lambda i: " ".join(f"w{i}x{k}" for k in range(40))
    rows = [(i, words(i), "en", "ab"[i % 2], 0) for i in range(20)] + [(50, words(3), "en", "a", 0), (51, "12 34", "en", "a", 0)]
    spark.createDataFrame(rows, SCHEMA).write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(1, words(7))], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    found = {r["doc_id"] for r in corpus_pipeline.run(spark, str(tmp_path)).collect()}
    assert found == set(range(20)) - {7} and os.path.isdir(f"{tmp_path}/documents.parquet")
