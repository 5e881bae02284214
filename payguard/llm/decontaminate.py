"""Find benchmark items inside documents.

An item is short and a document may be long, so their likeness says nothing; what counts is the share of
the item's word runs that the document contains. Items are partitioned by size. Each size class has a
MinHash sketch length that leaves no contained item without a common hash: of n runs at most
(1 - containment) * n may be missing, so one more smallest hash than that must be in the document.
Documents that hold part of an item's sketch are candidates and are verified over all runs.
An item of fewer than five words is a single run, looked up among the documents' runs of the same length.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from payguard.llm.common import broadcast_if_small, read, settled, shingles, with_id, words

#: Words in a run, and the share of an item's runs that a document must contain.
RUN, CONTAINMENT = 5, 0.8


def sketches(items: DataFrame, containment: float = CONTAINMENT) -> DataFrame:
    """item_id, runs (distinct hashes) and sketch of every item that has words."""
    largest = F.pow(2, F.floor(F.log2(F.size("runs"))) + 1) - 1
    length = F.floor((1 - containment) * largest + 1e-9).cast("int") + 1
    return (
        items.select("item_id", F.array_sort(F.array_distinct(shingles(F.col("text")))).alias("runs"))
        .where(F.size("runs") > 0)
        .select("item_id", "runs", F.slice("runs", 1, length).alias("sketch"))
    )


def short_lengths(items: DataFrame) -> list[int]:
    """The numbers of words, below RUN, that items have."""
    return sorted(r.n for r in items.select(F.size(words(F.col("text"))).alias("n")).where(F.col("n").between(1, RUN - 1)).distinct().collect())


def contained_items(docs: DataFrame, items: DataFrame, containment: float = CONTAINMENT) -> DataFrame:
    """doc_id, item_id, n_runs (of the item), n_found and containment of every item that a document contains.

    items has item_id and text. Items or documents without words take no part. An item of fewer than
    five words is contained wherever its words follow each other, so one of a single common word is in many documents. Items with equal texts are all reported;
    repeated rows of a document are reported once.
    """
    known = settled(sketches(items, containment))
    short = short_lengths(items)

    def runs_in(text: Column) -> Column:
        return F.concat(shingles(text, RUN), *(shingles(text, n) for n in short)) if short else shingles(text, RUN)

    seeds = broadcast_if_small(known.select("item_id", F.explode("sketch").alias("run")).groupBy("run").agg(F.collect_set("item_id").alias("items")))
    texts = with_id(docs, F.xxhash64("text").alias("text_id"), "text")
    candidates = (
        texts.select("doc_id", "text_id", F.explode(runs_in(F.col("text"))).alias("run")).join(seeds, "run")
        .select("doc_id", "text_id", F.explode("items").alias("item_id")).distinct()
    )
    runs = broadcast_if_small(known.select("item_id", "runs"))
    by_document = settled(candidates.groupBy("doc_id", "text_id").agg(F.collect_set("item_id").alias("items")))
    held = texts.join(broadcast_if_small(by_document), ["doc_id", "text_id"]).select("doc_id", "items", F.array_distinct(runs_in(F.col("text"))).alias("held"))
    return (
        held.select("doc_id", "held", F.explode("items").alias("item_id")).join(runs, "item_id")
        .select("doc_id", "item_id", F.size("runs").alias("n_runs"), F.size(F.array_intersect("runs", "held")).alias("n_found"))
        .withColumn("containment", F.col("n_found") / F.col("n_runs"))
        .where(F.col("n_found") >= containment * F.col("n_runs") - 1e-9).distinct()
    )


def benchmark_leaks(spark: SparkSession, tables: str) -> DataFrame:
    """Every benchmark item that a document contains."""
    return contained_items(read(spark, tables, "documents"), read(spark, tables, "benchmark"))
