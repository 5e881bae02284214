"""Cluster vectors around centroids, and find each vector's nearest centroid without trying all of them.

Centroids are sorted by the sum of their components. A vector starts where its own sum would stand and
looks outward to both sides. For d components with sums S, T and spreads V, W (V = d * squares - S * S)
the squared distance is at least ((S - T)^2 + (sqrt(V) - sqrt(W))^2) / d. So the search ends where the
sums alone differ too much, and passes over a centroid whose spread differs too much. What is left is
compared exactly. All numbers are integers, so neither order nor number of tasks changes a result.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from decimal import Decimal
from math import isqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from payguard.llm.common import read

#: Components of a vector, the factor that makes them integers, centroids, and rounds of moving them.
SIZE, SCALE, CLUSTERS, ROUNDS = 64, 64, 16, 3
#: If no component times the vector's size exceeds this, all bounds fit 64 bits. Otherwise Python's integers are used.
LARGE = 1 << 30
#: Sums are added up in two parts, so that no vector is too large for Spark's decimals.
PART = 1 << 40
RESULT = "vec_id long, cluster int, distance long, cluster_inertia long, inertia long, centroid_sha256 string"


def whole(vectors: np.ndarray) -> np.ndarray:
    """floor(SCALE * x) of every component."""
    scaled = np.floor(SCALE * vectors.astype(np.float64))
    if np.abs(scaled).max(initial=0) * vectors.shape[-1] <= LARGE:
        return scaled.astype(np.int64)
    return np.array([[int(x) for x in row] for row in scaled], dtype=object).reshape(vectors.shape)


def sums_and_spreads(rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The sum of each row's components and the rounded root of its spread."""
    sums = rows.sum(axis=1)
    spread = rows.shape[1] * (rows * rows).sum(axis=1) - sums * sums
    return sums, np.array([isqrt(x) for x in spread], dtype=object) if rows.dtype == object else np.sqrt(spread).astype(np.int64)


def nearest(rows: np.ndarray, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The nearest centroid of each row (the first of equally near ones) and the squared distance."""
    if rows.dtype != centroids.dtype:
        rows, centroids = rows.astype(object), centroids.astype(object)
    d, k = rows.shape[1], len(centroids)
    sums, spreads = sums_and_spreads(rows)
    all_sums, all_spreads = sums_and_spreads(centroids)
    order = np.argsort(all_sums, kind="stable")
    right = np.searchsorted(all_sums[order], sums)
    left = right - 1
    number = np.full(len(rows), k)
    best = np.full(len(rows), 10**100 if rows.dtype == object else np.iinfo(np.int64).max // d, dtype=rows.dtype)
    open_ = np.arange(len(rows))
    while len(open_):
        at_left, at_right = left[open_], right[open_]
        below, above = sums[open_] - all_sums[order[at_left]], all_sums[order[at_right % k]] - sums[open_]
        down = (at_left >= 0) & ((at_right >= k) | (below <= above))
        left[open_[down]] -= 1
        right[open_[~down]] += 1
        gap = np.where(down, below, above)
        near = gap * gap <= d * best[open_]
        open_, tried, gap = open_[near], order[np.where(down, at_left, at_right)[near]], gap[near]
        apart = np.maximum(np.abs(spreads[open_] - all_spreads[tried]) - 2, 0)
        near = gap * gap + apart * apart <= d * best[open_]
        some, tried = open_[near], tried[near]
        away = rows[some] - centroids[tried]
        distance = (away * away).sum(axis=1)
        better = (distance < best[some]) | ((distance == best[some]) & (tried < number[some]))
        best[some[better]], number[some[better]] = distance[better], tried[better]
        open_ = open_[(left[open_] >= 0) | (right[open_] < k)]
    return number, best


def usable(vectors: DataFrame, size: int = SIZE) -> DataFrame:
    """vec_id and embedding of the rows that have an id and `size` finite components."""
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return vectors.where(F.col("vec_id").isNotNull() & (F.size("embedding") == size) & finite).select(F.col("vec_id").cast("long").alias("vec_id"), "embedding")


def rows_of(batch: pa.RecordBatch) -> np.ndarray:
    return whole(batch.column("embedding").flatten().to_numpy(zero_copy_only=False).reshape(batch.num_rows, -1))


def totals(vectors: DataFrame, centroids: np.ndarray) -> dict[int, list[int]]:
    """For each cluster that has vectors: the sums of their components and of their distances (each 2^63 at most), and their number."""
    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = {}
        for batch in batches:
            rows = rows_of(batch)
            number, distance = nearest(rows, centroids)
            for cluster in np.unique(number).tolist():
                mine = number == cluster
                new = [*rows[mine].sum(axis=0).tolist(), sum(min(x, 1 << 63) for x in distance[mine].tolist()), int(mine.sum())]
                found[cluster] = [a + b for a, b in zip(found.get(cluster, [0] * len(new)), new)]
        flat = [(cluster, at, *map(Decimal, divmod(x, PART))) for cluster, values in found.items() for at, x in enumerate(values)]
        types = [("cluster", pa.int32()), ("at", pa.int32()), ("high", pa.decimal128(38, 0)), ("low", pa.decimal128(38, 0))]
        yield pa.RecordBatch.from_arrays([pa.array([row[i] for row in flat], kind) for i, (_, kind) in enumerate(types)], schema=pa.schema(types))

    parts = vectors.mapInArrow(each, "cluster int, at int, high decimal(38,0), low decimal(38,0)")
    result: dict[int, list[int]] = {}
    for row in parts.groupBy("cluster", "at").agg(F.sum("high").alias("high"), F.sum("low").alias("low")).orderBy("cluster", "at").collect():
        result.setdefault(row.cluster, []).append(int(row.high) * PART + int(row.low))
    return result


def first_centroids(vectors: DataFrame, clusters: int, seed: int) -> np.ndarray:
    """The vectors whose ids have the smallest hashes, in the order of these."""
    drawn = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("vec_id").cast("string")).cast("binary"), 256)
    rows = vectors.select(drawn.alias("drawn"), "embedding").orderBy("drawn", "embedding").limit(clusters).collect()
    return whole(np.array([row.embedding for row in rows]))


def long_or_none(x: int) -> int | None:
    return x if x < 1 << 63 else None


def clusters(vectors: DataFrame, size: int = SIZE, count: int = CLUSTERS, rounds: int = ROUNDS, seed: int = 1) -> DataFrame:
    """The cluster of each vector of vectors (vec_id, embedding), its squared distance to the centroid, and the sums of these.

    Left out are vectors without an id, of another size, or with a component that is null or not finite.
    Repeated rows count and return as often as they stand. With fewer vectors than centroids, each is one;
    without any, the result is empty. A distance or sum beyond 64 bits is null. The table is read once a
    round, and each task returns one row of sums per cluster, so that a cluster may hold any share of it.
    """
    vectors = usable(vectors, size)
    centroids = first_centroids(vectors, count, seed)
    if not len(centroids):
        return vectors.sparkSession.createDataFrame([], RESULT)
    for _ in range(rounds):
        moved = [list(row) for row in centroids.tolist()]
        for cluster, values in totals(vectors, centroids).items():
            moved[cluster] = [x // values[-1] for x in values[:size]]
        centroids = np.array(moved, dtype=object)
        if np.abs(centroids).max() * size <= LARGE:
            centroids = centroids.astype(np.int64)
    inertia = {cluster: values[size] for cluster, values in totals(vectors, centroids).items()}
    total = long_or_none(sum(inertia.values()))
    hashes = [hashlib.sha256(",".join(map(str, row)).encode()).hexdigest() for row in centroids.tolist()]

    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            number, distance = nearest(rows_of(batch), centroids)
            number = number.tolist()
            columns = {
                "vec_id": batch.column("vec_id"), "cluster": pa.array(number, pa.int32()),
                "distance": pa.array([long_or_none(x) for x in distance.tolist()], pa.int64()),
                "cluster_inertia": pa.array([long_or_none(inertia[c]) for c in number], pa.int64()),
                "inertia": pa.array([total] * len(number), pa.int64()), "centroid_sha256": pa.array([hashes[c] for c in number], pa.string()),
            }
            yield pa.RecordBatch.from_pydict(columns)

    return vectors.mapInArrow(each, RESULT)


def vector_clusters(spark: SparkSession, tables: str) -> DataFrame:
    """The cluster of every vector of the table embeddings."""
    return clusters(read(spark, tables, "embeddings"))
