"""Personal data in texts: patterns propose spans, checksums confirm them, context scores them.

E-mail and IP addresses, payment cards (Luhn) and international phone numbers are always
reported. Account numbers (IBAN, mod 97) and national phone numbers start at a lower score,
and words nearby, such as "account" or "call", raise it; they are reported from ``MIN_SCORE`` on.

The patterns hold no alternatives to retry inside a run of equal characters (possessive
quantifiers, and a start only where a run or the last match begins or ends), so the time
for a text grows with its length.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tonevol.llm.spans import apart_from, count_of, digits, kept, let, listed, matches

EMAIL = r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
IP = r"(?:(?<![0-9])|\G)[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++"
CARD = r"[0-9](?:[\x20-]?[0-9]){13,}+"
PHONE = r"\+[0-9][\x20().0-9-]+[0-9]"
IBAN = r"(?<![A-Za-z0-9])[A-Z]{2}[0-9]{2}(?:\x20?[A-Z0-9]{4}){2,7}+(?:\x20?[A-Z0-9]{1,3})?+(?![A-Za-z0-9])"
LOCAL_PHONE = r"(?<![0-9+(.-])(?:\([0-9]{3}\)\x20?|[0-9]{3}[.-])[0-9]{3}[.-][0-9]{4}(?![0-9-])"

CONTEXT = {
    "iban": "iban|account|bank|konto|compte|cuenta|transfer",
    "local_phone": "phone|tel|call|mobile|cell|fax|telefon|llama",
}
CONTEXT_CHARS = 40
MIN_SCORE = 0.6


def luhn(number: Column) -> Column:
    """Whether a string of digits passes the Luhn check."""
    def add(state: Column, digit: Column) -> Column:
        value = digit.cast("int") * F.when(state["twice"], 2).otherwise(1)
        return F.struct((state["total"] + F.when(value > 9, value - 9).otherwise(value)).alias("total"),
                        (~state["twice"]).alias("twice"))

    return F.aggregate(F.filter(F.split(F.reverse(number), ""), lambda c: c != ""),
                       F.struct(F.lit(0).alias("total"), F.lit(False).alias("twice")), add, lambda s: s["total"] % 10 == 0)


def mod_97(account: Column) -> Column:
    """Whether an account number passes the mod-97 check."""
    plain = F.replace(account, F.lit(" "), F.lit(""))
    moved = F.concat(F.substring(plain, F.lit(5), F.char_length(plain)), F.substring(plain, 1, 4))

    def add(rest: Column, char: Column) -> Column:
        code = F.ascii(char)
        return F.when(code < 58, rest * 10 + code - 48).otherwise(rest * 100 + code - 55) % 97

    return F.aggregate(F.split(moved, ""), F.lit(0), lambda r, c: F.when(c == "", r).otherwise(add(r, c))) == 1


def _scored(text: Column, kind: str, start_score: float):
    def score(span: Column) -> Column:
        from_ = F.greatest(span["start"] - CONTEXT_CHARS, F.lit(0))
        near = F.lower(F.substring(text, from_ + 1, span["end"] - from_ + CONTEXT_CHARS))
        return F.lit(start_score) + F.when(near.rlike(CONTEXT[kind]), 0.3).otherwise(0.0)
    return score


def personal_data_spans(docs: DataFrame) -> DataFrame:
    """Add ``base`` and ``found`` to documents: arrays of ``start, rank, end, kind, score`` by start.

    ``base`` holds the kinds that are always reported, ``found`` the others as well.
    Positions count code points. A null or empty text has no spans. Columns of these
    names, or named ``spans``, are replaced; repeated rows are treated one by one.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    octets = lambda v: F.forall(F.split(v, r"\."), lambda p: p.rlike(r"^0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])$"))
    base = F.concat(
        kept(matches(text, EMAIL), "0:email"),
        kept(matches(text, IP), "1:ip", octets),
        kept(matches(text, CARD), "2:card", lambda v: F.char_length(digits(v)).between(14, 19) & luhn(digits(v))),
        kept(matches(text, PHONE), "3:phone", lambda v: F.char_length(digits(v)).between(10, 15)))
    more = F.concat(
        kept(matches(text, IBAN), "4:iban", mod_97, _scored(text, "iban", 0.6)),
        kept(matches(text, LOCAL_PHONE), "5:local_phone", None, _scored(text, "local_phone", 0.4)))
    both = let(base, lambda b: F.struct(b.alias("base"), F.concat(b, F.filter(
        apart_from(more, b), lambda s: s["score"] >= MIN_SCORE)).alias("found")))
    return (docs.withColumn("spans", both).withColumn("base", F.array_sort("spans.base"))
            .withColumn("found", F.array_sort("spans.found")).drop("spans"))


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts, a digest and the list of personal data in each of the ``documents``."""
    spans = personal_data_spans(spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text"))
    return spans.select("doc_id", *[count_of(F.col("base"), k).alias(f"n_{k}") for k in ("email", "ip", "card", "phone")],
                        F.sha2(listed(F.col("base")), 256).alias("base_sha256"), listed(F.col("found")).alias("spans"))
