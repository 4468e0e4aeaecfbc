"""Secrets in texts: assigned passwords, access keys, hex keys, and strings of high entropy.

Candidates for the last kind are long runs of key characters. A window slides over each;
its Shannon entropy follows from character counts that are updated for the character that
enters and the one that leaves. A run counts when a window reaches the threshold of its
character class and the allow-list doesn't name it.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tonevol.llm.spans import apart_from, count_of, kept, let, listed, matches

ASSIGN = (r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*+[:=]\x20*+["']?([A-Za-z0-9+/_.=-]++)""")
ACCESS = r"AKIA[A-Z0-9]{16,}+"
HEX = r"[0-9a-f]{24,}+"
CANDIDATE = r"(?<![A-Za-z0-9+/_=-])[A-Za-z0-9+/_-]{20,}+={0,2}"

WINDOW = 20
#: Bits per character that a window must reach, by character class.
THRESHOLDS = {"[0-9a-fA-F]+": 3.2, "[0-9A-Za-z]+": 3.7, ".+": 3.9}
#: Harmless strings: without a digit or without a letter, placeholders, and identifiers in the 8-4-4-4-12 form.
ALLOWED = (r"(?i)^[^0-9]*$|^[^a-z]*$|example|placeholder|changeme|dummy|xxxx"
           r"|^[0-9a-f]{8}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{12}$")


def window_entropy(value: Column, window: int = WINDOW) -> Column:
    """The highest Shannon entropy, in bits per character, of any window of an ASCII string.

    With counts c in a window of w characters it is log2(w) - sum(c * log2(c)) / w; the sum
    changes by two terms when the window moves on.
    """
    weight = F.array(*[F.lit(c * math.log2(c) if c else 0.0) for c in range(window + 2)])
    codes = F.transform(F.filter(F.split(value, ""), lambda c: c != ""), lambda c: F.ascii(c))
    leaving = F.concat(F.array_repeat(F.lit(-1), window), codes)

    def slide(state: Column, step: Column) -> Column:
        enters, leaves = step["enters"], step["leaves"]
        more = F.get(state["counts"], enters)
        fewer = F.get(state["counts"], leaves) + (enters == leaves).cast("int")
        total = (state["total"] + F.get(weight, more + 1) - F.get(weight, more)
                 + F.when(leaves < 0, 0.0).otherwise(F.get(weight, fewer - 1) - F.get(weight, fewer)))
        counts = F.transform(state["counts"], lambda c, k: c + (k == enters).cast("int") - (k == leaves).cast("int"))
        return let(total, lambda now: F.struct(
            counts.alias("counts"), now.alias("total"), (state["seen"] + 1).alias("seen"),
            F.when(state["seen"] + 1 >= window, F.least(state["least"], now)).otherwise(state["least"]).alias("least")))

    start = F.struct(F.array_repeat(F.lit(0), 128).alias("counts"), F.lit(0.0).alias("total"), F.lit(0).alias("seen"),
                     F.lit(window * math.log2(window)).alias("least"))
    steps = F.filter(F.arrays_zip(codes.alias("enters"), leaving.alias("leaves")), lambda s: s["enters"].isNotNull())
    return F.aggregate(steps, start, slide, lambda state: math.log2(window) - state["least"] / window)


def looks_random(value: Column) -> Column:
    """Whether a string reaches the entropy of its character class and isn't on the allow-list."""
    needed = F.lit(None).cast("double")
    for pattern, bits in reversed(THRESHOLDS.items()):
        needed = F.when(value.rlike(f"^{pattern}$"), bits).otherwise(needed)
    return F.when(value.rlike(ALLOWED), False).otherwise(window_entropy(value) >= needed)


def secret_spans(docs: DataFrame) -> DataFrame:
    """Add ``base`` and ``found`` to documents: arrays of ``start, rank, end, kind, score`` by start.

    ``base`` holds assigned values of 6 characters or more, access keys and hex keys,
    ``found`` strings of high entropy as well. Positions count code points. A null or empty
    text has no spans. Columns of these names, or named ``spans``, are replaced;
    repeated rows are treated one by one.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    base = F.concat(
        kept(matches(text, ASSIGN), "0:assign", lambda v: F.char_length(F.regexp_extract(v, ASSIGN, 2)) >= 6),
        kept(matches(text, ACCESS), "1:access"), kept(matches(text, HEX), "2:hex"))
    random = lambda b: kept(apart_from(matches(text, CANDIDATE), b), "3:entropy", looks_random)
    both = let(base, lambda b: F.struct(b.alias("base"), F.concat(b, random(b)).alias("found")))
    return (docs.withColumn("spans", both).withColumn("base", F.array_sort("spans.base"))
            .withColumn("found", F.array_sort("spans.found")).drop("spans"))


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts, a digest and the list of secrets in each of the ``documents``."""
    spans = secret_spans(spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text"))
    return spans.select("doc_id", *[count_of(F.col("base"), k).alias(f"n_{k}") for k in ("assign", "access", "hex")],
                        F.sha2(listed(F.col("base")), 256).alias("base_sha256"), listed(F.col("found")).alias("spans"))
