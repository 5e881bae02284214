"""The scoring job as a Structured Streaming query.

Transactions and demographic changes are read as streams, tagged and keyed
by customer into one stateful operator (see ``state``); validation, encoding,
scoring and flagging are stateless columns on its output. Each micro-batch is
written by ``foreachBatch`` to folders named by batch id with overwrite, so a
batch replayed after a restart replaces its own earlier, possibly partial,
output: sinks are idempotent per batch and the combined output holds every
transaction once.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from payguard.config import DEMOGRAPHIC_FIELDS, FEATURES
from payguard.operators import alerts
from payguard.operators import requests as req
from payguard.operators import scoring as sc
from payguard.operators.activity import ACTIVITY_COLUMNS
from payguard.streaming.state import STORE, STORE_SETTING, keyed_activity_and_demographics

SCORED_COLUMNS = [
    "transaction_id", "customer_id", *DEMOGRAPHIC_FIELDS, "event_created_at_ts", "transaction_value", "channel_type",
    *ACTIVITY_COLUMNS, "fraud_probability", "fraud_flag", "model_version",
]
SCORED_ORDER = [
    "transaction_id", "customer_id", "age", "gender", "location", "subscription_type", "tenure_months",
    "income_bracket", "event_created_at_ts", "transaction_value", "channel_type", *ACTIVITY_COLUMNS,
    "fraud_probability", "fraud_flag", "model_version",
]
#: Setting that fixes the number of parts of a new query's state.
PARTITIONS_SETTING = "spark.sql.shuffle.partitions"


def start(rows: DataFrame, write, checkpoint: str, trigger: dict | None):
    """Start a query over keyed state that hands each micro-batch to `write`; every 60 seconds by default.

    Each part of the state takes a Python process and a store of its own in every micro-batch, however few rows
    there are. So there are no more parts than cores when the query first starts; its checkpoint keeps their number.
    """
    conf = rows.sparkSession.conf
    parts = min(int(conf.get(PARTITIONS_SETTING)), rows.sparkSession.sparkContext.defaultParallelism)
    settings = {STORE_SETTING: STORE, PARTITIONS_SETTING: str(parts)}
    before = {name: conf.get(name) for name in settings}
    for name, value in settings.items():
        conf.set(name, value)
    try:
        writer = rows.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint)
        return writer.trigger(**(trigger or {"processingTime": "60 seconds"})).start()
    finally:
        for name, value in before.items():
            conf.set(name, value)


def score_rows(keyed: DataFrame, model: sc.TreeModel) -> tuple[DataFrame, DataFrame]:
    """(scored, quarantine) of keyed rows; stateless, usable per micro-batch."""
    checked = req.with_validation(keyed)
    quarantine = checked.where(~F.col("valid")).select(*req.REQUEST_COLUMNS, "errors")
    valid = req.typed_request(checked.where(F.col("valid")))
    keep = [*req.REQUEST_COLUMNS, *ACTIVITY_COLUMNS, "ingested_at"]
    feats = valid.select(*keep, *[c.alias(f"f_{n}") for c, n in zip(req.feature_columns(valid), FEATURES)])
    scored = sc.flag(sc.score(feats, model, keep, prefix="f_"), model.flag_threshold)
    return scored.select(*SCORED_ORDER), quarantine


def batch_writer(model: sc.TreeModel, out_dir: str, after_batch: Callable[[], None] | None = None):
    """foreachBatch function writing scores, quarantine and alert queue per batch id, and then calling ``after_batch``."""

    def write(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        scored, quarantine = score_rows(batch, model)
        scored = scored.persist()
        part = f"batch={batch_id}"
        scored.write.mode("overwrite").parquet(f"{out_dir}/scored/{part}")
        quarantine.write.mode("overwrite").parquet(f"{out_dir}/quarantine/{part}")
        flagged = scored.where(F.col("fraud_flag")).withColumn(
            "event_created_at_ts", F.unix_micros("event_created_at_ts") / F.lit(1_000_000.0)
        ).withColumn("capture_id", F.col("transaction_id").cast("string"))
        alerts.write_alert_queue(flagged).withColumnRenamed("capture_id", "transaction_id").write.mode(
            "overwrite"
        ).parquet(f"{out_dir}/alert_queue/{part}")
        scored.unpersist()
        batch.unpersist()
        if after_batch:
            after_batch()

    return write


def start_scoring_stream(
    spark: SparkSession,
    transactions: DataFrame,
    changes: DataFrame,
    model: sc.TreeModel,
    out_dir: str,
    checkpoint: str,
    trigger: dict | None = None,
    history: tuple[DataFrame, DataFrame] | None = None,
    after_batch: Callable[[], None] | None = None,
):
    """Start the scoring stream; returns the StreamingQuery.

    With ``history`` it starts from replayed state instead of none. ``after_batch`` is called when a
    micro-batch is written, before the next one looks for input.

    ``trigger`` defaults to a 60-second processing-time trigger, the
    checkpoint interval; pass ``{"availableNow": True}`` to drain the input.
    """
    return start(keyed_activity_and_demographics(transactions, changes, history), batch_writer(model, out_dir, after_batch), checkpoint, trigger)


def read_scored(spark: SparkSession, out_dir: str) -> DataFrame:
    """The scored rows of every batch written so far."""
    return spark.read.parquet(f"{out_dir}/scored").select(*SCORED_ORDER)


def start_keyed_stream(
    spark: SparkSession, transactions: DataFrame, changes: DataFrame, out_dir: str, checkpoint: str,
    trigger: dict | None = None, history: tuple[DataFrame, DataFrame] | None = None,
):
    """Stream only the keyed state's output (activity and demographics) to Parquet."""
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{out_dir}/keyed/batch={batch_id}")

    return start(keyed_activity_and_demographics(transactions, changes, history), write, checkpoint, trigger)
