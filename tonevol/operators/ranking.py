"""Prefix sums, exact quantiles, ranks and ROC statistics without a single-task window.

An ordered running total over a data-sized frame would be one task in Spark. ``prefix_sums``
sorts the rows into value ranges instead, one for each task, and carries the ranges' totals
over. Quantiles need no sorting of all values: ``exact_quantiles`` counts the values of ever
narrower ranges, and sorts only what is left around the ranks it looks for.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tonevol.session import materialize

#: A range of values is split while it has more different values than this.
SORTED_VALUES = 200_000
SPLITS = 4096


def in_ranges(df: DataFrame, order: Sequence[str], name: str = "_range") -> DataFrame:
    """The same rows with the number of their range of ``order`` values: every range comes before the next.

    Rows of equal ``order`` share a range. The rows are written once, so that all later reads agree.
    """
    return materialize(df.repartitionByRange(*order).withColumn(name, F.spark_partition_id()), "ranges")


def prefix_sums(df: DataFrame, group_cols: Sequence[str], order_col: str, sum_cols: Sequence[str]) -> DataFrame:
    """Add ``<c>_before``: the sum of c over rows of the group with a smaller ``order_col``.

    ``df`` must hold one row per (group, order value).
    """
    groups = list(group_cols)
    ranged = in_ranges(df, [*groups, order_col])
    earlier = Window.partitionBy(*groups).orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    offsets = ranged.groupBy(*groups, "_range").agg(*[F.sum(c).alias(c) for c in sum_cols]).select(
        *groups, "_range", *[F.coalesce(F.sum(c).over(earlier), F.lit(0)).alias(f"_o_{c}") for c in sum_cols])
    inside = Window.partitionBy(*groups, "_range").orderBy(order_col).rowsBetween(Window.unboundedPreceding, -1)
    return ranged.join(offsets, [*groups, "_range"]).withColumns({
        f"{c}_before": F.col(f"_o_{c}") + F.coalesce(F.sum(c).over(inside), F.lit(0)) for c in sum_cols
    }).drop("_range", *[f"_o_{c}" for c in sum_cols])


def value_counts(long_df: DataFrame, group_cols: Sequence[str], value_col: str) -> DataFrame:
    """(group..., value, cnt) over non-null values; combined map-side, so hot values are cheap."""
    return (long_df.where(F.col(value_col).isNotNull())
            .groupBy(*group_cols, value_col).agg(F.count("*").alias("cnt")))


def _around_ranks(rows: DataFrame, groups: list[str], probs: Sequence[float]) -> DataFrame:
    """Value ranges ``_low`` to ``_high`` that hold the ranks of ``probs``, with the number of values ``_before`` each.

    Starts with one range per group. A pass cuts every range into ``SPLITS`` equal steps, counts
    their values and keeps the steps with a wanted rank, until none has too many values.
    """
    found = materialize(rows.groupBy(*groups).agg(
        F.count("*").alias("_n"), F.min("_v").alias("_low"), F.max("_v").alias("_high"), F.lit(0).cast("long").alias("_before"),
        F.approx_count_distinct("_v").alias("_values")), "quantile-ranges")
    ranks = F.array(*[r for p in probs for r in (F.floor(F.lit(float(p)) * (F.col("_n") - 1)), F.ceil(F.lit(float(p)) * (F.col("_n") - 1)))])
    while (found.where("_low < _high").agg(F.max("_values")).first()[0] or 0) > SORTED_VALUES:
        width = (F.col("_high") - F.col("_low")) / SPLITS
        step = F.least(F.floor(F.coalesce(F.try_divide(F.col("_v") - F.col("_low"), width), F.lit(0.0))), F.lit(SPLITS - 1))
        key = [*groups, "_n", "_before"]
        counts = _inside(rows, found, groups).groupBy(*key, step.alias("_step")).agg(
            F.count("*").alias("_c"), F.min("_v").alias("_low"), F.max("_v").alias("_high"), F.approx_count_distinct("_v").alias("_values"))
        upto = F.sum("_c").over(Window.partitionBy(*key).orderBy("_step").rowsBetween(Window.unboundedPreceding, 0)) + F.col("_before")
        found = materialize(counts.withColumn("_upto", upto).where(
            F.exists(ranks, lambda r: (r >= F.col("_upto") - F.col("_c")) & (r < F.col("_upto")))).select(
            *groups, "_n", "_low", "_high", (F.col("_upto") - F.col("_c")).alias("_before"), "_values"), "quantile-ranges")
    return found


def _inside(rows: DataFrame, ranges: DataFrame, groups: list[str]) -> DataFrame:
    """The rows that fall into their group's ranges, of which there are at most two for each wanted quantile."""
    own = ranges.select(*[F.col(g).alias(f"_of_{g}") for g in groups], "_n", "_low", "_high", "_before")
    matches = F.col("_v").between(F.col("_low"), F.col("_high"))
    for g in groups:
        matches = F.col(g).eqNullSafe(F.col(f"_of_{g}")) & matches
    return rows.join(own if groups else F.broadcast(own), matches).drop(*[f"_of_{g}" for g in groups])


def exact_quantiles(long_df: DataFrame, group_cols: Sequence[str], value_col: str,
                    probs: Sequence[float], names: Sequence[str] | None = None) -> DataFrame:
    """Linear-interpolation quantiles per group, exact, by distributed selection.

    Returns one row per group with a non-null value: group columns and one
    column per probability (named by ``names``, default q0, q1, ...).
    """
    groups = list(group_cols)
    names = list(names or [f"q{i}" for i in range(len(probs))])
    rows = long_df.select(*groups, F.col(value_col).cast("double").alias("_v")).where("_v IS NOT NULL")
    near = _inside(rows, _around_ranks(rows, groups, probs), groups).groupBy(*groups, "_n", "_before", "_v").agg(F.count("*").alias("_c"))
    upto = F.sum("_c").over(Window.partitionBy(*groups, "_before").orderBy("_v").rowsBetween(Window.unboundedPreceding, 0)) + F.col("_before")
    ranked = near.withColumn("_upto", upto)

    def at(rank):
        return F.max(F.when((rank >= F.col("_upto") - F.col("_c")) & (rank < F.col("_upto")), F.col("_v")))

    place = {name: F.lit(float(p)) * (F.col("_n") - 1) for p, name in zip(probs, names)}
    ends = ranked.groupBy(*groups, "_n").agg(*[
        at(cut(place[name])).alias(f"_{side}_{name}") for name in names for side, cut in (("low", F.floor), ("high", F.ceil))])
    return ends.select(*groups, *[
        (F.col(f"_low_{name}") + (place[name] - F.floor(place[name])) * (F.col(f"_high_{name}") - F.col(f"_low_{name}"))).alias(name)
        for name in names])


def _score_counts(scored: DataFrame, label_col: str, score_col: str, group_cols: Sequence[str],
                  weight_col: str | None) -> DataFrame:
    w = F.col(weight_col) if weight_col else F.lit(1)
    rows = scored.where(F.col(score_col).isNotNull() & F.col(label_col).isNotNull())
    return rows.groupBy(*group_cols, score_col).agg(
        F.sum(F.when(F.col(label_col) == 1, w).otherwise(0)).cast("double").alias("pos"),
        F.sum(F.when(F.col(label_col) == 0, w).otherwise(0)).cast("double").alias("neg"))


def roc_auc(scored: DataFrame, label_col: str, score_col: str, group_cols: Sequence[str] = (),
            weight_col: str | None = None, out_col: str = "auc") -> DataFrame:
    """Exact ROC AUC per group, ties counted half; NULL if a group has one class only.

    AUC = sum over distinct scores s of pos(s) (neg below s + neg(s) / 2),
    divided by total pos x total neg. With ``weight_col`` every row counts
    with its weight.
    """
    counts = _score_counts(scored, label_col, score_col, group_cols, weight_col)
    ranked = prefix_sums(counts, group_cols, score_col, ["neg"])
    agg = ranked.groupBy(*group_cols).agg(
        F.sum(F.col("pos") * (F.col("neg_before") + F.col("neg") / 2.0)).alias("_num"),
        F.sum("pos").alias("_p"), F.sum("neg").alias("_n"))
    return agg.select(*group_cols, F.when((F.col("_p") > 0) & (F.col("_n") > 0),
                                          F.col("_num") / (F.col("_p") * F.col("_n"))).alias(out_col))


def roc_points(scored: DataFrame, label_col: str, score_col: str,
               group_cols: Sequence[str] = ()) -> DataFrame:
    """FPR and TPR at every distinct score threshold, plus the (0, 0) point at +infinity."""
    counts = _score_counts(scored, label_col, score_col, group_cols, None)
    ranked = prefix_sums(counts, group_cols, score_col, ["pos", "neg"])
    totals = counts.groupBy(*group_cols).agg(F.sum("pos").alias("_P"), F.sum("neg").alias("_N"))
    ranked = ranked.join(totals, list(group_cols)) if group_cols else ranked.join(F.broadcast(totals))
    pts = ranked.select(
        *group_cols, F.col(score_col).cast("double").alias("threshold"),
        F.try_divide(F.col("_N") - F.col("neg_before"), F.col("_N")).alias("fpr"),
        F.try_divide(F.col("_P") - F.col("pos_before"), F.col("_P")).alias("tpr"))
    first = totals.select(*group_cols, F.lit(float("inf")).alias("threshold"),
                          F.lit(0.0).alias("fpr"), F.lit(0.0).alias("tpr"))
    return pts.unionByName(first)


def rank_sum_test(values: DataFrame, value_col: str, group_col: str, a: str, b: str) -> DataFrame:
    """Mann-Whitney U of group a against b, tie-corrected normal approximation, one-sided a > b.

    Returns one row: n_a, n_b, mw_u, mw_z, and the tie term sum(t^3 - t).
    Ranks come from counts per distinct value and exact prefix sums.
    """
    rows = values.where(F.col(group_col).isin(a, b) & F.col(value_col).isNotNull())
    counts = rows.groupBy(value_col).agg(
        F.count_if(F.col(group_col) == a).alias("na"), F.count_if(F.col(group_col) == b).alias("nb")) \
        .withColumn("t", F.col("na") + F.col("nb"))
    ranked = prefix_sums(counts, [], value_col, ["t"])
    midrank = F.col("t_before") + (F.col("t") + 1) / 2.0
    agg = ranked.agg(F.sum("na").alias("n_a"), F.sum("nb").alias("n_b"),
                     F.sum(F.col("na") * midrank).alias("r_a"),
                     F.sum(F.pow(F.col("t"), 3) - F.col("t")).alias("ties"))
    n = F.col("n_a") + F.col("n_b")
    u = F.col("r_a") - F.col("n_a") * (F.col("n_a") + 1) / 2.0
    var = F.col("n_a") * F.col("n_b") / 12.0 * ((n + 1) - F.try_divide(F.col("ties"), n * (n - 1)))
    z = F.try_divide(u - F.col("n_a") * F.col("n_b") / 2.0 - 0.5, F.sqrt(var))
    return agg.select("n_a", "n_b", u.alias("mw_u"), F.when(var > 0, z).alias("mw_z"), "ties")
