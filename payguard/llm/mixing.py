"""Mix sources to target weights by repeating documents.

Words are summed per source, each source gets a target, and target / words is the rate at which its
documents repeat: floor(rate) copies of each, and one more with the fraction as its probability, drawn
from a hash of doc_id, so that reruns agree.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from payguard.llm.common import WORD, broadcast_if_small, read, settled, with_id

#: Weights of the sources in the order of their names, repeated as often as needed.
WEIGHTS = (3.0, 1.0, 2.0)
#: Words that the mix takes, as a share of all words, and the most that it takes of one source.
TOTAL_SHARE, MOST = 1.5, 2.0


def source_targets(sizes: DataFrame, weights: tuple[float, ...] = WEIGHTS, share: float = TOTAL_SHARE, most: float = MOST) -> DataFrame:
    """source, source_size and target of each source of sizes (source, size).

    Sources share the total by weight. None gets more than `most` times its own words; what it can't
    take goes to the others by weight. So every target is min(most * words, level * weight) with one
    common level, found by going through the sources in the order in which they fill up. The windows
    see one row per source.
    """
    named = Window.orderBy(F.col("source").isNull(), "source")
    filling = Window.orderBy("fills_at", "rank")
    before, after = filling.rowsBetween(Window.unboundedPreceding, -1), filling.rowsBetween(0, Window.unboundedFollowing)
    whole = Window.orderBy(F.lit(0)).rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    weight = F.element_at(F.array(*map(F.lit, weights)), (F.col("rank") % len(weights) + 1).cast("int"))
    level = (share * F.sum("source_size").over(whole) - F.coalesce(F.sum("limit").over(before), F.lit(0.0))) / F.sum("weight").over(after)
    return (
        sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
        .withColumn("rank", F.row_number().over(named) - 1)
        .withColumn("weight", weight)
        .withColumn("limit", most * F.col("source_size"))
        .withColumn("fills_at", F.col("limit") / F.col("weight"))
        .withColumn("level", level)
        .withColumn("level", F.min_by("level", F.when(F.col("fills_at") >= F.col("level"), F.struct("fills_at", "rank"))).over(whole))
        .select("source", "source_size", F.least("limit", F.coalesce(F.col("level") * F.col("weight"), F.col("limit"))).alias("target"))
    )


def _copies() -> Column:
    """Copies of the document doc_id at the rate of its source."""
    rate = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    draw = F.pmod(F.xxhash64("doc_id", F.lit("mix")), F.lit(1 << 40)) / float(1 << 40)
    return F.floor(rate) + (draw < rate - F.floor(rate)).cast("long")


def repetitions(docs: DataFrame, weights: tuple[float, ...] = WEIGHTS, share: float = TOTAL_SHARE, most: float = MOST) -> DataFrame:
    """doc_id, size (words), source_size, target and copies of every document.

    A document without text or words has size 0. Documents without a source form a source of their
    own. In a source without words the target is 0 and nothing is copied. Repeated rows draw alike.
    """
    sizes = settled(with_id(docs, "source", F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long").alias("size")))
    targets = broadcast_if_small(source_targets(sizes, weights, share, most).withColumnRenamed("source", "of"))
    return sizes.join(targets, F.col("source").eqNullSafe(F.col("of"))).select("doc_id", "size", "source_size", "target", _copies().alias("copies"))


def mix(docs: DataFrame, weights: tuple[float, ...] = WEIGHTS, share: float = TOTAL_SHARE, most: float = MOST) -> DataFrame:
    """The mixed corpus: the rows of docs, each as often as repetitions() says."""
    sizes = with_id(docs, "source", F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long").alias("size"))
    targets = broadcast_if_small(settled(source_targets(sizes, weights, share, most)))
    rows = with_id(docs, F.struct("*").alias("row"))
    return (
        rows.join(targets, F.col("row.source").eqNullSafe(F.col("source")))
        .withColumn("copies", _copies()).where("copies > 0")
        .select("row", F.explode(F.sequence(F.lit(1).cast("long"), "copies"))).select("row.*")
    )


def source_mix(spark: SparkSession, tables: str) -> DataFrame:
    """Words that the production mix takes from every document."""
    return repetitions(read(spark, tables, "documents")).select(
        "doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"), "copies")
