"""Declared schemas of the raw tables and readers for them.

Every table is read with its schema declared, never inferred, so a batch read
and a stream read of the same folder give the same columns and types.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

PAYMENT_EVENTS = T.StructType(
    [
        T.StructField("transaction_id", T.LongType()),
        T.StructField("customer_id", T.StringType()),
        T.StructField("event_created_at_ts", T.TimestampType()),
        T.StructField("transaction_value", T.DoubleType()),
        T.StructField("channel_type", T.StringType()),
        T.StructField("shard_id", T.IntegerType()),
        T.StructField("sequence_number", T.StringType()),
        T.StructField("ingested_at", T.TimestampType()),
    ]
)

PROFILE_CHANGES = T.StructType(
    [
        T.StructField("customer_id", T.StringType()),
        T.StructField("age", T.StringType()),
        T.StructField("gender", T.StringType()),
        T.StructField("location", T.StringType()),
        T.StructField("subscription_type", T.StringType()),
        T.StructField("tenure_months", T.StringType()),
        T.StructField("income_bracket", T.StringType()),
        T.StructField("updated_at", T.TimestampType()),
        T.StructField("seq", T.LongType()),
    ]
)

SCORE_CAPTURES = T.StructType(
    [
        T.StructField("capture_id", T.StringType()),
        T.StructField("transaction_id", T.LongType()),
        T.StructField("captured_at", T.TimestampType()),
        T.StructField("customer_id", T.StringType()),
        T.StructField("age", T.IntegerType()),
        T.StructField("gender", T.StringType()),
        T.StructField("location", T.StringType()),
        T.StructField("subscription_type", T.StringType()),
        T.StructField("tenure_months", T.IntegerType()),
        T.StructField("income_bracket", T.StringType()),
        T.StructField("event_created_at_ts", T.DoubleType()),
        T.StructField("transaction_value", T.DoubleType()),
        T.StructField("channel_type", T.StringType()),
        T.StructField("fraud_flag", T.BooleanType()),
        T.StructField("fraud_probability", T.DoubleType()),
        T.StructField("model_version", T.StringType()),
    ]
)

FRAUD_CONFIRMATIONS = T.StructType(
    [
        T.StructField("label_id", T.LongType()),
        T.StructField("transaction_id", T.LongType()),
        T.StructField("is_fraud", T.BooleanType()),
        T.StructField("confirmed_at", T.TimestampType()),
        T.StructField("source", T.StringType()),
        T.StructField("reason_code", T.StringType()),
    ]
)

ALERT_QUEUE = T.StructType(
    [
        T.StructField("message_id", T.StringType()),
        T.StructField("body", T.StringType()),
        T.StructField("sent_at", T.TimestampType()),
        T.StructField("received_at", T.TimestampType()),
        T.StructField("receive_count", T.IntegerType()),
    ]
)

ALERT_DELIVERIES = T.StructType(
    [
        T.StructField("message_id", T.StringType()),
        T.StructField("attempt", T.IntegerType()),
        T.StructField("attempted_at", T.TimestampType()),
        T.StructField("http_status", T.IntegerType()),
        T.StructField("duration_ms", T.DoubleType()),
        T.StructField("error", T.StringType()),
    ]
)

ENDPOINT_REQUESTS = T.StructType(
    [
        T.StructField("request_id", T.LongType()),
        T.StructField("requested_at", T.TimestampType()),
        T.StructField("instance_id", T.StringType()),
        T.StructField("model_version", T.StringType()),
        T.StructField("status_code", T.IntegerType()),
        T.StructField("latency_ms", T.DoubleType()),
        T.StructField("payload_bytes", T.IntegerType()),
    ]
)

MODEL_VERSIONS = T.StructType(
    [
        T.StructField("model_version", T.StringType()),
        T.StructField("base_margin", T.DoubleType()),
        T.StructField("flag_threshold", T.DoubleType()),
        T.StructField("n_trees", T.IntegerType()),
        T.StructField("trained_at", T.TimestampType()),
        T.StructField("deployed_at", T.TimestampType()),
        T.StructField("status", T.StringType()),
    ]
)

MODEL_NODES = T.StructType(
    [
        T.StructField("model_version", T.StringType()),
        T.StructField("tree_id", T.IntegerType()),
        T.StructField("node_id", T.IntegerType()),
        T.StructField("feature", T.StringType()),
        T.StructField("threshold", T.FloatType()),
        T.StructField("categories", T.ArrayType(T.IntegerType())),
        T.StructField("yes_node", T.IntegerType()),
        T.StructField("no_node", T.IntegerType()),
        T.StructField("missing_node", T.IntegerType()),
        T.StructField("leaf_value", T.DoubleType()),
        T.StructField("cover", T.DoubleType()),
    ]
)

SCHEMAS = {
    "payment_events": PAYMENT_EVENTS,
    "profile_changes": PROFILE_CHANGES,
    "score_captures": SCORE_CAPTURES,
    "fraud_confirmations": FRAUD_CONFIRMATIONS,
    "alert_queue": ALERT_QUEUE,
    "alert_deliveries": ALERT_DELIVERIES,
    "endpoint_requests": ENDPOINT_REQUESTS,
    "model_versions": MODEL_VERSIONS,
    "model_nodes": MODEL_NODES,
}


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Batch read of one raw table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(tables_dir, name))


def stream_table(
    spark: SparkSession, tables_dir: str, name: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Streaming read of one raw table with its declared schema.

    A table stored as a single file is streamed from its folder with a file
    name filter, since the file source watches folders.
    """
    reader = spark.readStream.schema(SCHEMAS[name])
    if max_files_per_trigger is not None:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    path = table_path(tables_dir, name)
    if os.path.isfile(path):
        return reader.option("pathGlobFilter", f"{name}.parquet").parquet(tables_dir)
    return reader.parquet(path)
