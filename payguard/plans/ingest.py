"""Ingest jobs: the clean transactions table and the typed changelog table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from payguard.config import work_dir
from payguard.sources import ingest as ops
from payguard.sources.tables import read_table, table_path


def ingest_transactions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write one row per delivered transaction (first arrival) and return the table.

    The table lives under the job's work folder for this source and is
    overwritten on every run, so a rerun yields the same rows, none twice.
    """
    out = work_dir(spark, "transactions", table_path(tables_dir, "payment_events"))
    return ops.run_ingest_transactions(spark, read_table(spark, tables_dir, "payment_events"), out)


def ingest_profile_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write one typed row per distinct change, with its parse failures, and return it."""
    out = work_dir(spark, "profile_changes", table_path(tables_dir, "profile_changes"))
    return ops.run_ingest_profile_changes(spark, read_table(spark, tables_dir, "profile_changes"), out)
