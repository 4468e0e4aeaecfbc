"""Language identification in two steps: the family first, then the language within it.

Texts become hashed counts of byte trigrams. Linear support vector machines, one for each
pair of families and one for each pair of languages of a family, vote on every whole text.
They are fitted on a sample of ``SAMPLE`` labelled texts per language at most.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tonevol.llm.batches import slices
from tonevol.llm.words import text_bytes

SAMPLE = 400
FEATURES = 4096
#: Languages by family; a language that isn't named here is a family of its own.
FAMILIES = {
    "germanic": "en de nl sv da no nb nn is af", "romance": "fr es it pt ro ca gl oc",
    "slavic": "ru uk pl cs sk bg sr hr sl mk be", "baltic": "lt lv", "uralic": "fi et hu", "turkic": "tr az kk uz",
}


def family_of(language: str) -> str:
    """The family of a language code."""
    return next((name for name, members in FAMILIES.items() if language.lower() in members.split()), language)


def text_features(texts: pa.Array) -> np.ndarray:
    """One row of hashed trigram counts per text, damped and scaled to unit length; capitals count as small letters."""
    raw, starts = text_bytes(texts)
    low = raw.astype(np.uint32)
    low[(raw >= 65) & (raw <= 90)] += 32
    if len(raw) > 1:
        low[1:][(raw[:-1] == 0xC3) & (raw[1:] >= 0x80) & (raw[1:] <= 0x9E)] += 32
    rows = len(starts) - 1
    grams = low[:-2] * np.uint32(0x9E3779B1) + low[1:-1] * np.uint32(0x85EBCA77) + low[2:] * np.uint32(0xC2B2AE3D)
    grams = (grams ^ (grams >> np.uint32(15))) * np.uint32(0x2C1B3C6D)
    owners = np.repeat(np.arange(rows), np.diff(starts))
    whole = owners[:-2] == owners[2:]  # No trigram crosses the end of a text.
    cells = (grams >> np.uint32(20)).astype(np.int64)[whole] + owners[:-2][whole] * FEATURES
    counts = np.log1p(np.bincount(cells, minlength=rows * FEATURES)[: rows * FEATURES].reshape(rows, FEATURES))
    return (counts / np.maximum(np.linalg.norm(counts, axis=1, keepdims=True), 1e-9)).astype(np.float32)


def fit_svm(rows: np.ndarray, positive: np.ndarray, rounds: int = 100, loss_weight: float = 10.0) -> np.ndarray:
    """A linear classifier with squared hinge loss, by accelerated gradient steps; the last weight is the offset."""
    data = np.hstack([rows, np.ones((len(rows), 1), rows.dtype)])
    signs = np.where(positive, 1, -1).astype(data.dtype)
    share = (np.where(positive, 0.5 / max(positive.sum(), 1), 0.5 / max((~positive).sum(), 1)) * loss_weight).astype(data.dtype)
    weights = previous = np.zeros(data.shape[1], data.dtype)
    step = data.dtype.type(1 / (1 + 4 * loss_weight))
    for k in range(rounds):
        ahead = weights + data.dtype.type(k / (k + 3)) * (weights - previous)
        short = np.maximum(0, 1 - signs * (data @ ahead))
        previous, weights = weights, ahead - step * (ahead - 2 * ((share * short * signs) @ data))
    return weights


class LanguageModel:
    """Pairwise classifiers of families and, within each, of languages."""

    def __init__(self, rows: np.ndarray, languages: list[str]):
        labels = np.array(languages, dtype=object)
        families = np.array([family_of(x) for x in languages], dtype=object)
        self.top = self._pairs(rows, families)
        self.within = {f: self._pairs(rows[families == f], labels[families == f]) for f in sorted(set(families))}

    @staticmethod
    def _pairs(rows: np.ndarray, labels: np.ndarray) -> tuple[list[str], dict[tuple[int, int], np.ndarray]]:
        names = sorted(set(labels))
        pairs = {}
        for a, b in combinations(range(len(names)), 2):
            both = (labels == names[a]) | (labels == names[b])
            pairs[a, b] = fit_svm(rows[both], labels[both] == names[a])
        return names, pairs

    @staticmethod
    def _vote(rows: np.ndarray, model: tuple[list[str], dict]) -> tuple[np.ndarray, np.ndarray]:
        """The winner's number by sum of pairwise certainties, and its mean certainty."""
        names, pairs = model
        sums = np.zeros((len(rows), len(names)))
        for (a, b), weights in pairs.items():
            sure = 1 / (1 + np.exp(-3 * (rows @ weights[:-1] + weights[-1])))
            sums[:, a] += sure
            sums[:, b] += 1 - sure
        return sums.argmax(axis=1), sums.max(axis=1) / (len(names) - 1) if pairs else np.ones(len(rows))

    def predict(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The language of every text and a score from 0 to 1."""
        rows = text_features(texts)
        winners, score = self._vote(rows, self.top)
        found = np.empty(len(rows), dtype=object)
        for k in np.unique(winners):
            own = np.flatnonzero(winners == k)
            model = self.within[self.top[0][k]]
            languages, sure = self._vote(rows[own], model)
            found[own] = np.array(model[0], dtype=object)[languages]
            score[own] *= sure
        return found, np.clip(score, 0, 1)


def _feature_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches, 500):
        yield pa.record_batch([batch["lang"], pa.array([r.tobytes() for r in text_features(batch["text"])], pa.binary())],
                              ["lang", "features"])


def fit_languages(labelled: DataFrame, sample: int = SAMPLE) -> LanguageModel | None:
    """Fit on about ``sample`` texts per language, chosen by a hash of ``doc_id``; None without labelled texts."""
    usable = labelled.where(F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}")).select("doc_id", "lang", "text")
    counts = labelled.where("lang IS NOT NULL").groupBy("lang").count()
    chosen = usable.join(F.broadcast(counts), "lang").where(
        F.pmod(F.xxhash64("doc_id", F.lit(11)), F.lit(1_000_000)) * F.col("count") < F.lit(sample * 1_000_000))
    rows = chosen.select("lang", "text").mapInArrow(_feature_rows, "lang string, features binary").collect()
    if not rows:
        return None
    rows.sort(key=lambda r: (r["lang"], bytes(r["features"])))
    return LanguageModel(np.frombuffer(b"".join(r["features"] for r in rows), np.float32).reshape(len(rows), -1),
                         [r["lang"] for r in rows])


def _predicted(batches: Iterator[pa.RecordBatch], model: LanguageModel | None) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches, 500):
        known = batch["has_letter"].to_numpy(zero_copy_only=False).astype(bool)
        names, score = (np.full(len(known), "und", dtype=object), np.zeros(len(known)))
        if model and len(known):
            names, score = model.predict(batch["text"])
        yield pa.record_batch([*(batch[c] for c in batch.schema.names if c not in ("text", "has_letter")),
                               pa.array(np.where(known, names, "und"), pa.string()), pa.array(np.where(known, score, 0.0))],
                              [*(c for c in batch.schema.names if c not in ("text", "has_letter")), "lang_pred", "score"])


def predict_languages(docs: DataFrame, model: LanguageModel | None) -> DataFrame:
    """Return ``doc_id, lang_pred, score`` for every document from its whole text alone.

    A null text, or one without a letter, gets ``und`` and score 0, and so does every text
    where no model could be fitted. Other columns are ignored; repeated rows get equal results.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    rows = docs.select("doc_id", "text", F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False)).alias("has_letter"))
    kind = dict(docs.dtypes)["doc_id"]
    return rows.mapInArrow(lambda it: _predicted(it, shared.value), f"doc_id {kind}, lang_pred string, score double")


def is_held_out(folds: int) -> Column:
    """Whether a document belongs to the part that no model learns from."""
    return F.crc32(F.col("doc_id").cast("string")) % folds == 0


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The predicted language of each of the ``documents``, learned from four fifths of them."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    found = predict_languages(docs, fit_languages(docs.where(~is_held_out(5))))
    return found.select("doc_id", is_held_out(5).alias("held_out"), "lang_pred", "score")
