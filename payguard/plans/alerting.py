"""Alert jobs over the received queue and the delivery log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from payguard.config import DEFAULT_ALERT_THRESHOLD, work_dir
from payguard.operators import alerts as ops
from payguard.operators import alarms
from payguard.plans.common import table
from payguard.sources.tables import table_path


def triage_alert_messages(spark: SparkSession, tables_dir: str, threshold: float = DEFAULT_ALERT_THRESHOLD) -> DataFrame:
    """send, skip or fail for every received queue record."""
    return ops.triage_alert_messages(table(spark, tables_dir, "alert_queue"), threshold)


def format_alert_fields(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten titled alert fields of each sendable queue record."""
    return ops.format_alert_fields(table(spark, tables_dir, "alert_queue"))


def build_alert_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The chat message JSON of each sendable queue record."""
    return ops.build_alert_messages(table(spark, tables_dir, "alert_queue")).drop("transaction_id")


def accept_all(message: str, key: str | None) -> int:
    """A sender that accepts every message, for dry runs of delivery."""
    return 200


def deliver_alerts(spark: SparkSession, tables_dir: str, sender=accept_all, log: str | None = None) -> DataFrame:
    """Outcome of every queue record after sending the sendable ones that the delivery log doesn't have yet."""
    log = log or work_dir(spark, "alert_outcomes", table_path(tables_dir, "alert_queue"))
    return ops.deliver_alerts(table(spark, tables_dir, "alert_queue"), sender, log)


def alert_delivery_outcomes_by_attempt(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The retry history of every alert message."""
    return ops.delivery_history(table(spark, tables_dir, "alert_queue"), table(spark, tables_dir, "alert_deliveries"))


def route_dead_letters(spark: SparkSession, tables_dir: str, as_of=None) -> DataFrame:
    """delivered, retry or dead_letter for every message of the delivery log."""
    return ops.route_dead_letters(table(spark, tables_dir, "alert_deliveries"), as_of)


def dead_letter_alarm(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Runs of minutes in which the dead-letter queue held any message."""
    return alarms.dead_letter_alarm(ops.route_dead_letters(table(spark, tables_dir, "alert_deliveries")))
