"""Activity jobs: rolling frames, hourly buckets, snapshots and replayed state."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from payguard.config import DAY_US, DEMOGRAPHIC_FIELDS, HOUR_US
from payguard.operators import activity as ops
from payguard.operators.enrichment import latest_demographics
from payguard.plans.common import table, transactions


def rolling_activity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """24-hour, 7-day and 30-day count, sum and average for every transaction."""
    return ops.rolling_activity(transactions(spark, tables_dir))


def activity_buckets(spark: SparkSession, tables_dir: str, as_of=None, bucket_us: int = HOUR_US) -> DataFrame:
    """Hourly count and sum buckets of each customer's trailing 30 days."""
    return ops.activity_buckets(transactions(spark, tables_dir), as_of=as_of, bucket_us=bucket_us)


def _latest_event_us(tx: DataFrame) -> DataFrame:
    return tx.agg(F.unix_micros(F.max("event_created_at_ts")).alias("_asof"))


def activity_snapshot(spark: SparkSession, tables_dir: str, as_of=None) -> DataFrame:
    """Nine activity values per customer at ``as_of`` (default: latest event), from hourly buckets."""
    tx = transactions(spark, tables_dir)
    buckets = ops.activity_buckets(tx, as_of=as_of)
    if as_of is None:
        return ops.activity_snapshot(buckets, _latest_event_us(tx))
    return ops.activity_snapshot(buckets, as_of)


def replay_state(tx: DataFrame, changes: DataFrame, cutover=None) -> DataFrame:
    """Per-customer activity and demographic state at a cutover instant.

    Rebuilt from retained history: exact activity of the trailing windows and
    the latest change at or before the cutover. Both parts are grouped
    aggregates joined on customer_id.
    """
    if cutover is None:
        bound = _latest_event_us(tx)
    else:
        bound = tx.sparkSession.range(1).select(F.unix_micros(F.lit(cutover).cast("timestamp")).alias("_asof"))
    t = F.unix_micros("event_created_at_ts")
    recent = (
        tx.where(F.col("customer_id").isNotNull() & F.col("event_created_at_ts").isNotNull())
        .crossJoin(F.broadcast(bound))
        .where((t > F.col("_asof") - F.lit(30 * DAY_US)) & (t <= F.col("_asof")))
    )
    activity = ops.activity_at(recent)
    ch = changes.crossJoin(F.broadcast(bound)).where(F.unix_micros("updated_at") <= F.col("_asof")).drop("_asof")
    demo = latest_demographics(ch).select(
        "customer_id", *DEMOGRAPHIC_FIELDS, F.col("seq").alias("demographics_seq")
    )
    joined = activity.join(demo, "customer_id", "full_outer")
    cols = []
    for c in ops.ACTIVITY_COLUMNS:
        if c.startswith("tx_count"):
            cols.append(F.coalesce(F.col(c), F.lit(0).cast("bigint")).alias(c))
        elif c.startswith("tx_sum"):
            cols.append(F.coalesce(F.col(c), F.lit(0.0)).alias(c))
        else:
            cols.append(F.col(c))
    return joined.select("customer_id", *cols, *DEMOGRAPHIC_FIELDS, "demographics_seq")


def replay_history(spark: SparkSession, tables_dir: str, cutover=None) -> DataFrame:
    """Initial stream state at the cutover (default: the latest event time)."""
    return replay_state(transactions(spark, tables_dir), table(spark, tables_dir, "profile_changes"), cutover)
