"""Group texts whose SimHash fingerprints differ in few bits, through an inverted index over byte positions.

Two fingerprints that differ in three bits or fewer have at least five of their eight bytes in common. The
index has a list for every position and byte. To count shared bytes pair by pair would cost the square of a
list's length, so lists are intersected five at a time: two fingerprints have reached the count exactly if
they meet in an intersection. There the other three bytes are verified bit by bit. They have 24 bits, so an
intersection has at most 2^24 fingerprints, whatever the number of documents; large ones are searched
outward from each member, small ones pair by pair.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from payguard.llm.common import read, settled, with_id
from payguard.llm.components import components

#: Words in a shingle, the seed of its hash, and the most bits in which linked fingerprints differ.
SHINGLE, SEED, BITS = 3, 42, 3
#: Bytes of a fingerprint, and how many of them linked ones share at least.
BYTES, SHARED = 8, 8 - BITS
#: An intersection with more members than this is searched outward from each of them.
PAIRWISE = 16
#: Shingles whose bits are counted at once.
BLOCK = 1 << 16
#: What two values of three bytes can differ in, if they differ in one to three bits.
STEPS = np.array([sum(1 << bit for bit in bits) for n in range(1, BITS + 1) for bits in combinations(range(8 * BITS), n)], np.int32)


def fingerprint(text: str | None) -> int:
    """The SimHash of a text's shingles, repeats included: a bit is set if it is in more than half of their hashes."""
    words = (text or "").encode("utf-8", "replace").lower().split()
    if not words:
        return 0
    joined, ends = b" ".join(words), np.cumsum([len(word) + 1 for word in words]).tolist()
    starts = [0, *ends[:-1]]
    last = ends[SHINGLE - 1:] or ends[-1:]
    counts = np.zeros(64, np.int64)
    for at in range(0, len(last), BLOCK):
        hashes = [xxhash.xxh64_intdigest(joined[a:b - 1], SEED) for a, b in zip(starts[at:at + BLOCK], last[at:at + BLOCK])]
        counts += np.unpackbits(np.array(hashes, "<u8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * counts > len(last), bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame) -> DataFrame:
    """doc_id and print (the fingerprint's bits as a signed number) of every document."""
    def each(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            prints = np.array([fingerprint(text) for text in batch["text"]], np.uint64).view(np.int64)
            yield pd.DataFrame({"doc_id": batch["doc_id"].array, "print": prints})

    return with_id(docs, "text").mapInPandas(each, "doc_id long, print long")


def intersections(prints: DataFrame) -> DataFrame:
    """list (five positions and their bytes) and rest (the other three bytes) for each print and choice of positions."""
    def packed(prints: np.ndarray, positions: list[int]) -> np.ndarray:
        return sum((prints >> 8 * at & 255) << 8 * to for to, at in enumerate(positions))

    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prints = batch.column("print").to_numpy()
            for number, chosen in enumerate(combinations(range(BYTES), SHARED)):
                rest = packed(prints, [at for at in range(BYTES) if at not in chosen])
                yield pa.RecordBatch.from_pydict({"list": packed(prints, chosen) + (number << 8 * SHARED), "rest": rest.astype(np.int32), "print": prints})

    return prints.select("print").mapInArrow(each, "list long, rest int, print long")


def linked_pairwise(lists: np.ndarray, rest: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places (i, j) of linked members, for members sorted by list."""
    found, at, apart = [], np.arange(len(lists)), 1
    while len(at := at[at < len(lists) - apart]) and len(at := at[lists[at] == lists[at + apart]]):
        near = np.bitwise_count(rest[at] ^ rest[at + apart]) <= BITS
        found.append((at[near], at[near] + apart))
        apart += 1
    return tuple(map(np.concatenate, zip(*found))) if found else (at[:0], at[:0])


def linked_outward(rest: np.ndarray, place: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Places (i, j) that connect all linked members of one list. `place` has -1 for each value of three bytes, before and after."""
    place[rest] = np.arange(len(rest))
    for first in range(len(rest)):
        if place[rest[first]] < 0:
            continue
        place[rest[first]] = -1
        front = np.array([first])
        while len(front):
            reached = []
            for part in np.array_split(front, -(-len(front) // 1024)):
                near = place[rest[part][:, None] ^ STEPS]
                row, column = np.nonzero(near >= 0)
                new, once = np.unique(near[row, column], return_index=True)
                place[rest[new]] = -1
                yield part[row[once]], new
                reached.append(new)
            front = np.concatenate(reached)


def links(prints: DataFrame) -> DataFrame:
    """Pairs (a, b) of distinct prints that connect every two within BITS bits of each other, directly or through others."""
    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        place = None

        def linked(lists: np.ndarray, rest: np.ndarray, prints: np.ndarray) -> Iterator[pa.RecordBatch]:
            nonlocal place
            starts = np.flatnonzero(np.append(True, lists[1:] != lists[:-1]))
            sizes = np.diff(np.append(starts, len(lists)))
            small = np.repeat(sizes <= PAIRWISE, sizes)
            a, b = linked_pairwise(lists[small], rest[small])
            yield pa.RecordBatch.from_pydict({"a": prints[small][a], "b": prints[small][b]})
            for start, size in zip(starts[sizes > PAIRWISE].tolist(), sizes[sizes > PAIRWISE].tolist()):
                place = np.full(1 << 8 * BITS, -1, np.int32) if place is None else place
                mine = prints[start:start + size]
                for a, b in linked_outward(rest[start:start + size], place):
                    yield pa.RecordBatch.from_pydict({"a": mine[a], "b": mine[b]})

        kept: list[list[np.ndarray]] = []
        for batch in batches:
            new = [column.to_numpy() for column in batch.columns]
            if not len(new[0]):
                continue
            if kept and kept[-1][0][-1] == new[0][-1]:
                kept.append(new)
                continue
            whole = [np.concatenate(parts) for parts in zip(*kept, new)]
            open_ = np.searchsorted(whole[0], whole[0][-1])
            if open_:
                yield from linked(*(column[:open_] for column in whole))
            kept = [[column[open_:] for column in whole]]
        if kept:
            yield from linked(*map(np.concatenate, zip(*kept)))

    return intersections(prints).repartition("list").sortWithinPartitions("list").mapInArrow(each, "a long, b long")


def simhash_groups(docs: DataFrame) -> DataFrame:
    """doc_id, fingerprint and component_id (the smallest doc_id that links lead to) of every document.

    Texts of fewer than three words have one shingle; those without words, null included, have the
    fingerprint zero and link like any other. Equal fingerprints are joined as one, so a group of copies
    costs as much as a single text. A row that repeats returns as often as it stands.
    """
    prints = settled(fingerprints(docs))
    classes = settled(prints.groupBy("print").agg(F.min("doc_id").alias("first")))
    groups = components(links(classes.select("print")))
    joined = classes.join(groups.withColumnRenamed("node", "print"), "print", "left").withColumn("component", F.coalesce("component", "print"))
    least = joined.groupBy("component").agg(F.min("first").alias("component_id"))
    of_print = joined.join(least, "component").select("print", "component_id")
    return prints.join(of_print, "print").select("doc_id", F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"), "component_id")


def simhash_duplicates(spark: SparkSession, tables: str) -> DataFrame:
    """The fingerprint of every document and its group of near copies."""
    return simhash_groups(read(spark, tables, "documents"))
