"""Turns raw documents into a training mix, one stage after the other.

Each stage takes (spark, docs, tables) and returns documents with the same columns. Between stages the
documents are written as Parquet, so a stage that fails is repeated without those before it. Documents
without a doc_id can't be judged; they stay until the mix, which leaves them out.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from payguard.llm.common import broadcast_if_small, checkpoint_folder, read, settled, with_id, words
from payguard.llm.decontaminate import contained_items
from payguard.llm.language import UNKNOWN, identify, learn
from payguard.llm.mixing import mix
from payguard.llm.near_duplicates import near_duplicates
from payguard.llm.secrets import find_secrets

#: A document stays if one language has at least this share of it.
MAIN_LANGUAGE = 0.5
#: Benchmark items of fewer words than this remove no documents, since such words also follow each other by chance.
LEAST_WORDS = 5


def without(docs: DataFrame, rejected: DataFrame) -> DataFrame:
    """docs without those whose doc_id is in rejected."""
    ids = broadcast_if_small(settled(rejected.select("doc_id").distinct()))
    return docs.join(ids, "doc_id", "left_anti").select(docs.columns)


def keep_known_languages(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Drops documents without words of any language, and mixtures without a main one.

    Languages are learned from the documents that have a lang. If there are none, every document with letters stays.
    """
    langs, likelihoods = learn(docs)
    if not langs:
        return without(docs, docs.where(~F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False))))
    found = identify(with_id(docs, "text"), langs, likelihoods, "doc_id")
    return without(docs, found.where((F.col("lang_pred") == UNKNOWN) | (F.col("score") < MAIN_LANGUAGE)))


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Keeps the document with the smallest doc_id of each group of near copies."""
    return without(docs, near_duplicates(docs).where("component_id != doc_id"))


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Drops documents that contain an item of the benchmark with at least LEAST_WORDS words."""
    items = read(spark, tables, "benchmark").where(F.size(words(F.col("text"))) >= LEAST_WORDS)
    return without(docs, contained_items(docs, items))


def drop_live_secrets(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Drops documents with a secret that looks live; widely copied examples may stay."""
    return without(docs, find_secrets(docs).where("live > 0"))


def mix_sources(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Repeats documents so that the sources reach their target weights."""
    return mix(docs)


STAGES = [
    ("language", keep_known_languages),
    ("near_duplicates", keep_one_of_each_group),
    ("benchmark", drop_benchmark_leaks),
    ("secrets", drop_live_secrets),
    ("mix", mix_sources),
]


def run(spark: SparkSession, tables: str) -> DataFrame:
    """The mix of the table documents. Each stage's files go once the next stage is written."""
    folder = f"{checkpoint_folder(spark)}/stages-{uuid.uuid4().hex}"
    docs, before = read(spark, tables, "documents"), None
    for name, stage in STAGES:
        stage(spark, docs, tables).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
        if before:
            path = spark._jvm.org.apache.hadoop.fs.Path(before)
            path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(path, True)
        before = f"{folder}/{name}"
    return docs
