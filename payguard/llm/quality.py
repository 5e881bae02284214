"""Score document quality with a kernel classifier that is fitted in one pass.

Statistics of each text (lengths, shares of kinds of characters, repetition) go through random Fourier
features, whose inner products approximate a Gaussian kernel. Ridge regression on them needs only sums
over the rows, which every partition computes for itself. Isotonic regression turns its output into the
share of good documents at that output.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from payguard.llm.common import held_out, read, settled, with_id

#: At most so many labelled documents are fitted, those with the smallest hash of doc_id, in so many partitions.
FIT_ROWS, FIT_PARTITIONS = 100_000, 16
#: Random features, width of the kernel in standard deviations, ridge penalty for each row, and steps of calibration.
FEATURES, WIDTH, RIDGE, STEPS = 256, 4.0, 1e-3, 1000
LETTERS = bytes(range(65, 91)) + bytes(range(97, 123)) + bytes(range(128, 256))


def statistics(text: str | None) -> list[float]:
    """Statistics of one text. Those of a null, empty or blank text are those of no words."""
    text = text or ""
    raw, words = text.encode("utf-8", "replace"), text.split()
    size, n = len(raw) or 1, len(words) or 1
    kinds = Counter(words)
    lines = text.split("\n")
    letters, digits = size - len(raw.translate(None, LETTERS)), size - len(raw.translate(None, b"0123456789"))
    usual = size - len(raw.translate(None, b" .,;:!?'\"()-\n"))
    return [
        np.log1p(len(words)), np.log1p(len(lines)), letters / size, digits / size, usual / size, (size - letters - digits - usual) / size,
        (size - len(raw.translate(None, bytes(range(65, 91))))) / size, len(text) / n / 10, len(kinds) / n, np.log(n) * (1 - len(kinds) / n),
        max(kinds.values(), default=0) / n, sum(a == b for a, b in zip(words, words[1:])) / n, len(set(lines)) / len(lines),
        raw.count(b".") / n, raw.count(b",") / n, max(map(len, kinds), default=0) / 100,
    ]


def described(docs: DataFrame) -> DataFrame:
    """doc_id and stats of every document."""
    def each(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame({"doc_id": batch["doc_id"], "stats": [statistics(text) for text in batch["text"]]})

    return with_id(docs, "text").mapInPandas(each, "doc_id long, stats array<double>")


class Model:
    """Weights of the random features and the calibration curve; without labelled rows every score is 0.5."""

    def __init__(self, mean: np.ndarray, spread: np.ndarray, seed: int = 7) -> None:
        draw = np.random.default_rng(seed)
        self.mean, self.spread = mean, spread
        self.waves, self.shift = draw.normal(size=(len(mean), FEATURES)) / WIDTH, draw.uniform(0, 2 * np.pi, FEATURES)
        self.weights, self.curve = np.zeros(FEATURES + 1), (np.zeros(1), np.full(1, 0.5))

    def features(self, stats: pd.Series) -> np.ndarray:
        scaled = (np.stack(stats.to_numpy()) - self.mean) / self.spread
        return np.hstack([np.sqrt(2 / FEATURES) * np.cos(scaled.clip(-10, 10) @ self.waves + self.shift), np.ones((len(scaled), 1))])

    def score(self, stats: pd.Series) -> np.ndarray:
        return np.interp(self.features(stats) @ self.weights, *self.curve)


def isotonic(x: np.ndarray, mean: np.ndarray, weight: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The non-decreasing curve closest to the means, as points: neighbours that fall are pooled."""
    pools: list[list[float]] = []
    for point in zip(x, mean, weight):
        pools.append(list(point))
        while len(pools) > 1 and pools[-2][1] >= pools[-1][1]:
            (a, p, v), (b, q, w) = pools[-2:]
            pools[-2:] = [[(a * v + b * w) / (v + w), (p * v + q * w) / (v + w), v + w]]
    return np.array([p[0] for p in pools]), np.array([p[1] for p in pools]).clip(0, 1)


def fit(rows: DataFrame, fit_rows: int = FIT_ROWS) -> Model:
    """A model from rows (doc_id, stats, label) with labels 0 and 1."""
    sample = rows.where("label in (0, 1)").orderBy(F.xxhash64("doc_id"), "doc_id").limit(fit_rows)
    sample = settled(sample.repartition(FIT_PARTITIONS))
    size = len(statistics(""))
    scale = sample.agg(*(f(F.col("stats")[i]) for f in (F.avg, F.stddev_pop) for i in range(size))).first()
    if scale[0] is None:
        return Model(np.zeros(size), np.ones(size))
    model = Model(np.array(scale[:size]), np.array(scale[size:]) + 1e-6)

    def sums(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros((FEATURES + 1, FEATURES + 2))
        for batch in batches:
            if len(batch):
                z = model.features(batch["stats"])
                total += z.T @ np.column_stack([z, batch["label"]])
        yield pd.DataFrame({"sums": [total.tobytes()]})

    total = sum(np.frombuffer(row.sums).reshape(FEATURES + 1, -1) for row in sample.mapInPandas(sums, "sums binary").collect())
    gram, target = total[:, :-1], total[:, -1]
    model.weights = np.linalg.solve(gram + RIDGE * gram[-1, -1] / FEATURES * np.eye(len(gram)), target)

    def outputs(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if len(batch):
                yield pd.DataFrame({"step": np.round((model.features(batch["stats"]) @ model.weights).clip(-1, 2) * STEPS).astype(int), "label": batch["label"]})

    steps = sample.mapInPandas(outputs, "step long, label double").groupBy("step").agg(F.avg("label").alias("mean"), F.count("*").alias("n")).orderBy("step").toPandas()
    model.curve = isotonic(steps["step"].to_numpy() / STEPS, steps["mean"].to_numpy(), steps["n"].to_numpy(float))
    return model


def scored(rows: DataFrame, model: Model, *keep: str) -> DataFrame:
    """The columns `keep` and the score of each of rows (stats, ...)."""
    def each(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if len(batch):
                yield batch[list(keep)].assign(score=model.score(batch["stats"]))

    schema = ", ".join(f"`{c}` {rows.schema[c].dataType.simpleString()}" for c in keep)
    return rows.select(*keep, "stats").mapInPandas(each, f"{schema}, score double")


def quality_scores(spark: SparkSession, tables: str) -> DataFrame:
    """Quality of every document, learned from the labels of two thirds of them."""
    stats = settled(described(read(spark, tables, "documents"))).withColumn("held_out", held_out(F.col("doc_id")))
    labels = read(spark, tables, "labels").select("doc_id", F.col("quality").cast("double").alias("label"))
    model = fit(stats.where("not held_out").join(labels, "doc_id"))
    return scored(stats, model, "doc_id", "held_out").withColumn("predicted", (F.col("score") >= 0.5).cast("int"))
