"""Exact cumulative distributions without a single-task window.

Ranking every value of a group in one window puts the whole group in one
task. Instead each value goes to an order-preserving bucket (a fine
logarithmic grid), bucket totals are prefixed per group (one row per occupied
bucket, so bounded by the grid, not by the data), and values are ranked
within their (group, bucket) only. The result is exact: the cumulative weight
of all values strictly below each distinct value.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Sub-buckets per octave of the logarithmic grid, and an offset that keeps
# every bucket of a nonzero value away from zero.
BUCKETS_PER_OCTAVE = 1 << 16
BUCKET_OFFSET = 1 << 27


def order_bucket(x: Column) -> Column:
    """A bigint that never decreases as ``x`` increases (doubles, NaN excluded)."""
    a = F.abs(x)
    mag = F.floor(F.log2(a) * F.lit(BUCKETS_PER_OCTAVE)) + F.lit(BUCKET_OFFSET)
    return F.when(x == 0, F.lit(0)).when(x > 0, mag).otherwise(-mag).cast("bigint")


def cumulative(df: DataFrame, group: list[str], value: str, weights: list[str]) -> DataFrame:
    """Per distinct (group, value): each weight summed at the value (``w``) and
    over all smaller values (``w_below``).

    ``df`` holds one row per observation with numeric weight columns; nulls
    in ``value`` are dropped.
    """
    at = df.where(F.col(value).isNotNull()).groupBy(*group, value).agg(*[F.sum(w).alias(w) for w in weights])
    at = at.withColumn("_bk", order_bucket(F.col(value)))
    totals = at.groupBy(*group, "_bk").agg(*[F.sum(w).alias(f"_t_{w}") for w in weights])
    before_bucket = Window.partitionBy(*group).orderBy("_bk").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(
        *group, "_bk", *[F.coalesce(F.sum(f"_t_{w}").over(before_bucket), F.lit(0)).alias(f"_o_{w}") for w in weights]
    )
    in_bucket = Window.partitionBy(*group, "_bk").orderBy(value).rowsBetween(Window.unboundedPreceding, -1)
    local = at.select(
        *group, "_bk", value, *weights,
        *[F.coalesce(F.sum(w).over(in_bucket), F.lit(0)).alias(f"_l_{w}") for w in weights],
    )
    joined = local.join(offsets, [*group, "_bk"])
    return joined.select(
        *group, value, *weights, *[(F.col(f"_o_{w}") + F.col(f"_l_{w}")).alias(f"{w}_below") for w in weights]
    )


def auc(df: DataFrame, group: list[str], score: str, label: str) -> DataFrame:
    """Per group: positives, negatives and AUC (ties count half; null without both classes).

    AUC is the share of (positive, negative) pairs where the positive scores
    higher, summed per distinct score from the negatives below it.
    """
    w = df.where(F.col(label).isNotNull() & F.col(score).isNotNull()).select(
        *group, score, F.col(label).cast("int").alias("_pos"), (1 - F.col(label).cast("int")).alias("_neg")
    )
    c = cumulative(w, group, score, ["_pos", "_neg"])
    return c.groupBy(*group).agg(
        F.sum("_pos").cast("bigint").alias("positives"),
        F.sum("_neg").cast("bigint").alias("negatives"),
        F.sum(F.col("_pos") * (F.col("_neg_below") + F.col("_neg") * F.lit(0.5))).alias("_wins"),
    ).select(
        *group,
        "positives",
        "negatives",
        F.when(
            (F.col("positives") > 0) & (F.col("negatives") > 0),
            F.col("_wins") / (F.col("positives").cast("double") * F.col("negatives").cast("double")),
        ).alias("auc"),
    )


def exact_quantiles(df: DataFrame, group: list[str], value: str, qs: list[float]) -> DataFrame:
    """Per group: array ``quantiles``, where q_k is the smallest value with at
    least a q_k share of the non-null values at or below it, and ``n``."""
    w = df.where(F.col(value).isNotNull()).select(*group, value, F.lit(1).alias("_n"))
    c = cumulative(w, group, value, ["_n"]).withColumn("_le", F.col("_n_below") + F.col("_n"))
    n = c.groupBy(*group).agg(F.sum("_n").alias("_total"))
    c = c.join(n, group) if group else c.crossJoin(n)
    # q * n <= le, compared in exact integers on a 1e6 grid of q.
    aggs = [
        F.min(F.when(F.col("_le") * F.lit(1_000_000) >= F.lit(int(round(q * 1_000_000))) * F.col("_total"), F.col(value))).alias(f"_q{i}")
        for i, q in enumerate(qs)
    ]
    out = c.groupBy(*group).agg(F.first("_total").alias("n"), *aggs)
    return out.select(*group, "n", F.array(*[F.col(f"_q{i}") for i in range(len(qs))]).alias("quantiles"))
