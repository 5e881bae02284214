"""What the corpus jobs share: reading columns safely, checkpoints, and joins with small tables."""

from __future__ import annotations

import tempfile
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: Characters that separate words where a job only counts or compares words: space, tab to carriage return.
BLANK = r"[\x20\x09-\x0D]+"
WORD = r"[^\x20\x09-\x0D]+"
#: Largest table, in rows, that a job broadcasts.
BROADCAST_ROWS = 1_000_000
#: Whether queries remove their shuffle files when they end.
SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
#: Most rows that Spark hands to Python at a time.
BATCH_ROWS = "spark.sql.execution.arrow.maxRecordsPerBatch"


def read(spark: SparkSession, tables: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables}/{name}.parquet")


def with_id(docs: DataFrame, *columns: str | Column) -> DataFrame:
    """The doc_id of every row that has one, with the given columns."""
    return docs.where(F.col("doc_id").isNotNull()).select(F.col("doc_id").cast("long").alias("doc_id"), *columns)


def checkpoint_folder(spark: SparkSession) -> str:
    """The folder of spark.checkpoint.dir, which all executors share; on a single machine a new one if that isn't set."""
    context = spark.sparkContext
    if context.getCheckpointDir() is None:
        if not context.master.startswith("local"):
            raise ValueError("Set spark.checkpoint.dir to a folder that all executors share.")
        context.setCheckpointDir(tempfile.mkdtemp(prefix="checkpoint-"))
    return context.getCheckpointDir()


def settled(df: DataFrame) -> DataFrame:
    """df computed once and kept in the checkpoint folder, so that no lost executor undoes it.

    The shuffle files it took go at once. Otherwise those of all steps of a job could lie on disk together.
    """
    spark = df.sparkSession
    checkpoint_folder(spark)
    before = spark.conf.get(SHUFFLE_CLEANUP)
    spark.conf.set(SHUFFLE_CLEANUP, "true")
    try:
        return df.select("*").checkpoint()
    finally:
        spark.conf.set(SHUFFLE_CLEANUP, before)


@contextmanager
def small_batches(spark: SparkSession, rows: int) -> Iterator[None]:
    """Steps settled meanwhile hand Python so many rows at a time. Where rows are long, that saves memory on both sides."""
    before = spark.conf.get(BATCH_ROWS)
    spark.conf.set(BATCH_ROWS, str(min(rows, int(before)) if int(before) > 0 else rows))
    try:
        yield
    finally:
        spark.conf.set(BATCH_ROWS, before)


def broadcast_if_small(df: DataFrame, rows: int = BROADCAST_ROWS) -> DataFrame:
    """df with a broadcast hint if it has at most so many rows; otherwise Spark shuffles it. Counts df."""
    return F.broadcast(df) if df.limit(rows + 1).count() <= rows else df


def let(value: Column, use: Callable[[Column], Column]) -> Column:
    """use(value) with value computed once, however often `use` refers to it."""
    return F.transform(F.array(value), use)[0]


def words(text: Column) -> Column:
    """The words of a text in lower case; none for null or blank texts."""
    trimmed = F.btrim(F.lower(F.coalesce(text, F.lit(""))), F.lit(" \t\n\v\f\r"))
    return F.filter(F.split(trimmed, BLANK), lambda word: word != "")


def shingles(text: Column, size: int = 5) -> Column:
    """Hashes of all runs of `size` words, in order. A shorter text is one run; without words there is none."""
    def runs(found: Column) -> Column:
        each = F.transform(F.sequence(F.lit(0), F.size(found) - size), lambda i: F.xxhash64(*(found[i + k] for k in range(size))))
        return F.when(F.size(found) >= size, each).when(F.size(found) > 0, F.array(F.xxhash64(found))).otherwise(F.array().cast("array<bigint>"))

    return let(words(text), runs)


def held_out(doc_id: Column) -> Column:
    """Whether a document is kept from training: a third of all, by the checksum of its id."""
    return F.crc32(doc_id.cast("string").cast("binary")) % 3 == 1
