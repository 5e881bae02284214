"""Fingerprint documents by their telling terms (I-Match with randomised lexicons).

A lexicon holds the terms within a band of inverse document frequency: rarer ones are typing errors and
names, more frequent ones say nothing. A document's distinct terms in the lexicon are sorted and hashed,
once for each of several random subsets of the lexicon. Dense subsets differ after any edit, sparse ones
survive small edits, so the share of equal hashes grades how alike two documents are.
"""

from __future__ import annotations

import json
import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from payguard.llm.common import let, read, with_id

#: Band of ln(documents / documents with the term). A document has few terms that occur in a given share of
#: all, so the lexicon has at most exp(MOST) times the mean number of distinct terms, whatever the corpus.
LEAST_IDF, MOST_IDF = math.log(8), math.log(300)
#: Subsets of the lexicon: (first bit, bits, subsets). Of a term's hash, so many bits say to which of
#: 2 ** bits equal parts it belongs; the first so many parts count.
SUBSETS = ((0, 0, 1), (0, 3, 4), (8, 5, 9), (16, 7, 18))


def terms(text: Column) -> Column:
    """Hashes of the distinct words, in lower case, sorted. Letters beyond ASCII are parts of words."""
    found = F.filter(F.split(F.lower(text), r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"), lambda word: word != "")
    return F.array_sort(F.array_distinct(F.transform(found, lambda word: F.xxhash64(word))))


def lexicon(docs: DataFrame, least: float = LEAST_IDF, most: float = MOST_IDF) -> list[int]:
    """Terms within the band, as hashes."""
    n = docs.count()
    share = F.count("*") / float(max(n, 1))
    found = docs.select(F.explode(terms(F.coalesce("text", F.lit("")))).alias("term")).groupBy("term").agg(share.alias("share"))
    return sorted(row.term for row in found.where(F.col("share").between(math.exp(-most), math.exp(-least))).select("term").collect())


def signature(text: Column, known: list[int]) -> Column:
    """A hash for each random subset, 0 where the text has no term of it.

    A text without any term of the lexicon goes by all its terms, and one without terms by its characters.
    """
    size = len(known) or 1
    slots: list[list[int]] = [[] for _ in range(size)]
    for term in known:
        slots[term % size].append(term)
    table = F.from_json(F.lit(json.dumps(slots)), "array<array<bigint>>")

    def one(found: Column, first: int, bits: int, part: int) -> Column:
        mask = F.lit(((1 << bits) - 1) << first)
        chosen = F.filter(found, lambda term: term.bitwiseAND(mask) == part << first) if bits else found
        return let(chosen, lambda some: F.when(F.size(some) > 0, F.xxhash64(some)).otherwise(F.lit(0).cast("long")))

    def telling(found: Column) -> Column:
        chosen = F.filter(found, lambda term: F.array_contains(table[F.pmod(term, F.lit(size)).cast("int")], term))
        return let(chosen, lambda some: F.when(F.size(some) > 0, some).when(F.size(found) > 0, found).otherwise(F.array(F.xxhash64(text))))

    return let(let(terms(text), telling), lambda found: F.array(*(one(found, first, bits, part) for first, bits, parts in SUBSETS for part in range(parts))))


def likeness(one: Column, other: Column) -> Column:
    """Share of equal hashes among the subsets of which either text has a term."""
    pairs = F.filter(F.arrays_zip(one.alias("a"), other.alias("b")), lambda p: (p["a"] != 0) | (p["b"] != 0))
    return let(pairs, lambda some: F.size(F.filter(some, lambda p: p["a"] == p["b"])) / F.size(some))


def printed(hashes: Column) -> Column:
    """The hashes as hexadecimal digits, eight each."""
    return F.array_join(F.transform(hashes, lambda h: F.lpad(F.hex(h.bitwiseAND(F.lit(0xFFFFFFFF))), 8, "0")), "")


def with_next(rows: DataFrame, columns: list[str]) -> DataFrame:
    """rows with next_<column> of the row with the next larger doc_id; the last one's next is the first.

    doc_id is cut into ranges of about equally many rows. The first row of each range also goes to the
    range before it, so each range finds its neighbours by itself.
    """
    n = max(1, int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    at = rows.agg(F.min("doc_id").alias("first"), F.percentile_approx("doc_id", F.array(*(F.lit(i / n) for i in range(n))), 100 * n).alias("cuts")).first()
    cuts = sorted({at["first"], *at["cuts"]}) if at["cuts"] else [0]
    width = math.isqrt(len(cuts) - 1) + 1
    table = F.from_json(F.lit(json.dumps([cuts[i:i + width] for i in range(0, len(cuts), width)])), "array<array<bigint>>")
    coarse = F.greatest(F.size(F.filter(table, lambda part: part[0] <= F.col("doc_id"))) - 1, F.lit(0))
    rows = rows.withColumn("_coarse", coarse).withColumn("_range", F.col("_coarse") * width + F.size(F.filter(table[F.col("_coarse")], lambda cut: cut <= F.col("doc_id"))) - 1)
    own = F.struct(F.col("_range").alias("range"), F.lit(False).alias("guest"))
    guest = F.struct(F.pmod(F.col("_range") - 1, F.lit(len(cuts))).alias("range"), F.lit(True).alias("guest"))
    is_first = table[F.col("_coarse")][F.col("_range") - F.col("_coarse") * width] == F.col("doc_id")
    placed = rows.withColumn("_at", F.explode(F.when(is_first, F.array(own, guest)).otherwise(F.array(own))))
    order = Window.partitionBy("_at.range").orderBy("_at.guest", "doc_id", "text")
    return placed.select("*", *(F.lead(c).over(order).alias(f"next_{c}") for c in columns)).where(~F.col("_at.guest")).drop("_coarse", "_range", "_at")


def fingerprints(docs: DataFrame, known: list[int]) -> DataFrame:
    """doc_id, text and signature of every document. A null text counts as empty; equal texts have equal signatures."""
    return with_id(docs, F.coalesce("text", F.lit("")).alias("text")).withColumn("signature", signature(F.col("text"), known))


def edit_resistance(spark: SparkSession, tables: str) -> DataFrame:
    """How fingerprints take an edit: each text against itself with its latter half replaced by the start of the
    next document, and against the next document."""
    docs = read(spark, tables, "documents")
    known = lexicon(docs)
    size, half = F.length("text"), F.floor(F.length("text") / 2).cast("int")
    rows = with_next(fingerprints(docs, known), ["text", "signature"])
    edited = rows.withColumn("edited", F.concat(F.substr("text", F.lit(1), size - half), F.substr("next_text", F.lit(1), half)))
    signed = edited.select("doc_id", size.cast("long").alias("n_chars"), F.sha2("edited", 256).alias("edited_sha256"), "signature", "next_signature", signature(F.col("edited"), known).alias("edited_signature"))
    return signed.select(
        "doc_id", "n_chars", "edited_sha256", printed(F.col("signature")).alias("fingerprint"), printed(F.col("edited_signature")).alias("edited_fingerprint"),
        likeness(F.col("signature"), F.col("edited_signature")).alias("near_edited"), likeness(F.col("signature"), F.col("next_signature")).alias("near_next"))
