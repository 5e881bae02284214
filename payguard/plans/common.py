"""Shared reads for the jobs over a folder of raw tables."""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from payguard.config import DEFAULT_BASELINE_DAYS, DAY_US, work_dir
from payguard.sources.ingest import ingest_transactions
from payguard.sources.tables import read_table, table_path


def table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return read_table(spark, tables_dir, name)


def is_written(spark: SparkSession, path: str) -> bool:
    """Whether the table at path was written to the end."""
    done = spark._jvm.org.apache.hadoop.fs.Path(f"{path}/_SUCCESS")
    return done.getFileSystem(spark._jsc.hadoopConfiguration()).exists(done)


def written_once(df: DataFrame, path: str) -> DataFrame:
    """df as a table at path, which is written unless an earlier run finished doing so."""
    spark = df.sparkSession
    if not is_written(spark, path):
        df.write.mode("overwrite").parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def transactions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Delivered transactions, one row per transaction_id (first arrival).

    The clean table is written once for each state of the raw one, named by its
    files and their times, and read by every job from then on.
    """
    source = table_path(tables_dir, "payment_events")
    hadoop = spark._jvm.org.apache.hadoop.fs
    path = hadoop.Path(source)
    files = path.getFileSystem(spark._jsc.hadoopConfiguration()).listStatus(path)
    state = sorted(f"{f.getPath()} {f.getLen()} {f.getModificationTime()}" for f in files)
    out = f"{work_dir(spark, 'clean_transactions', source)}/{hashlib.sha1(repr(state).encode()).hexdigest()[:12]}"
    return written_once(ingest_transactions(read_table(spark, tables_dir, "payment_events")), out)


def captures(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "score_captures")


def baseline_split(caps: DataFrame, days: int = DEFAULT_BASELINE_DAYS) -> tuple[DataFrame, DataFrame]:
    """(baseline, current): captures before the earliest captured_at plus ``days``, and the rest.

    The cut is a one-row aggregate joined back by broadcast, so it stays lazy.
    """
    cut = caps.agg((F.unix_micros(F.min("captured_at")) + F.lit(days * DAY_US)).alias("_cut"))
    tagged = caps.crossJoin(F.broadcast(cut))
    t = F.unix_micros("captured_at")
    base = tagged.where(t < F.col("_cut")).drop("_cut")
    cur = tagged.where(t >= F.col("_cut")).drop("_cut")
    return base, cur
