"""Ingest of the delivered transaction stream and of the demographic changelog.

The transaction stream delivers some records more than once: a re-read repeats
a whole row, and a producer retry repeats the payload with a later arrival.
Ingest keeps one row per ``transaction_id``, the first arrival, and leaves
every value as delivered; validation happens later.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from payguard.functions.text import GROUPED_INTEGER_PATTERN, ustrip

TRANSACTION_COLUMNS = [
    "transaction_id",
    "customer_id",
    "event_created_at_ts",
    "transaction_value",
    "channel_type",
    "ingested_at",
]


def ingest_transactions(events: DataFrame) -> DataFrame:
    """One row per transaction_id: the earliest-arriving copy, values unchanged.

    A grouped ``min`` over a struct led by the arrival key picks the first
    copy; it combines map-side, so the shuffle carries at most one row per
    transaction per task.
    """
    first = F.min(
        F.struct(
            F.col("ingested_at").alias("ingested_at"),
            F.length("sequence_number").alias("seq_len"),
            F.col("sequence_number").alias("sequence_number"),
            F.col("customer_id"),
            F.col("event_created_at_ts"),
            F.col("transaction_value"),
            F.col("channel_type"),
        )
    ).alias("k")
    return (
        events.groupBy("transaction_id")
        .agg(first)
        .select(
            "transaction_id",
            "k.customer_id",
            "k.event_created_at_ts",
            "k.transaction_value",
            "k.channel_type",
            "k.ingested_at",
        )
    )


def parse_int_field(c) -> tuple:
    """(value, failed) of an integer text field of the changelog.

    Null, empty or blank text is missing without error. An integer string,
    digit groups optionally joined by single underscores, gives its value;
    anything else, or a value beyond int range, is null and failed.
    """
    s = ustrip(c)
    blank = c.isNull() | (s == "")
    value = F.when(s.rlike(GROUPED_INTEGER_PATTERN), F.regexp_replace(s, "_", "").try_cast("int"))
    failed = ~blank & value.isNull()
    return F.when(~blank, value), failed


def ingest_profile_changes(changes: DataFrame) -> DataFrame:
    """One typed row per distinct seq, recording which integer fields failed to parse."""
    age, age_bad = parse_int_field(F.col("age"))
    tenure, tenure_bad = parse_int_field(F.col("tenure_months"))
    bad = F.filter(
        F.array(F.when(age_bad, F.lit("age")), F.when(tenure_bad, F.lit("tenure_months"))),
        lambda x: x.isNotNull(),
    )
    return changes.dropDuplicates(["seq"]).select(
        "customer_id",
        age.alias("age"),
        "gender",
        "location",
        "subscription_type",
        tenure.alias("tenure_months"),
        "income_bracket",
        "updated_at",
        "seq",
        bad.alias("bad_fields"),
    )


def write_table(df: DataFrame, path: str, partition_by: list[str] | None = None) -> None:
    """Overwrite a Parquet table, so that a rerun replaces rather than appends."""
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def run_ingest_transactions(spark: SparkSession, events: DataFrame, out_path: str) -> DataFrame:
    """Write the clean transactions table and return it as read back."""
    write_table(ingest_transactions(events), out_path)
    return spark.read.parquet(out_path)


def run_ingest_profile_changes(spark: SparkSession, changes: DataFrame, out_path: str) -> DataFrame:
    """Write the typed changelog table and return it as read back."""
    write_table(ingest_profile_changes(changes), out_path)
    return spark.read.parquet(out_path)
