"""Training a boosted-tree classifier on labelled captures with MLlib.

The fitted ``GBTClassificationModel`` is exported to the node-table format the
scorer reads, so a trained model is stored, versioned and served like any
other. MLlib cannot fit on missing values. A missing number is replaced by a
sentinel below every real value, and a missing category is one of its own; the
exported splits send missing values down the branch that these take, which
makes the stored model score exactly as the fitted one.
"""

from __future__ import annotations

import numpy as np
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from payguard.config import FEATURES
from payguard.operators.scoring import NODE_COLUMNS

MISSING_SENTINEL = -1.0e30
#: Features whose values are codes without an order.
CATEGORICAL = ("gender_code", "location", "subscription_type_code", "income_bracket_code", "channel_code")
#: Bins for numeric features; a categorical one needs as many as it has categories.
BINS = 256


def training_rows(labelled: DataFrame, captures: DataFrame) -> DataFrame:
    """One capture per labelled transaction: the earliest (captured_at, capture_id)."""
    lab = labelled.where(F.col("is_fraud").isNotNull() & F.col("transaction_id").isNotNull())
    first = lab.groupBy("transaction_id").agg(
        F.min(F.struct("captured_at", "capture_id")).alias("_c"), F.first("is_fraud").alias("is_fraud")
    ).select("transaction_id", F.col("_c.capture_id").alias("capture_id"), "is_fraud")
    return first.join(captures.drop("transaction_id"), "capture_id")


def categories(train: DataFrame) -> dict[str, list[float]]:
    """The codes of each categorical feature in the training rows, in order."""
    found = train.agg(*(F.array_sort(F.collect_set(feature)).alias(feature) for feature in CATEGORICAL)).first()
    return {feature: [float(code) for code in found[feature]] for feature in CATEGORICAL}


def vectors(rows: DataFrame, codes: dict[str, list[float]], *keep: str) -> DataFrame:
    """The columns ``keep`` and a feature vector that MLlib accepts; missing and unseen codes are one more category."""
    columns = []
    for feature in FEATURES:
        if feature in codes:
            known = codes[feature]
            place = F.array_position(F.lit(known).cast("array<double>"), F.col(feature).cast("double")) if known else F.lit(0)
            column = F.coalesce(F.nullif(place, F.lit(0)) - 1, F.lit(len(known))).cast("double")
            columns.append(column.alias(feature, metadata={"ml_attr": {"type": "nominal", "name": feature, "num_vals": max(len(known) + 1, 2)}}))
        else:
            columns.append(F.coalesce(F.col(feature).cast("double"), F.lit(MISSING_SENTINEL)).alias(feature))
    return VectorAssembler(inputCols=FEATURES, outputCol="features").transform(rows.select(*keep, *columns)).select(*keep, "features")


def fit_gbt(
    train: DataFrame,
    weight: DataFrame,
    codes: dict[str, list[float]],
    n_trees: int = 200,
    depth: int = 4,
    rate: float = 0.05,
    sample: float = 0.8,
    seed: int = 42,
):
    """Fit MLlib GBT on float features (``FEATURES`` columns, categories as in ``codes``) with positive-class weights."""
    data = vectors(train.withColumn("label", F.col("is_fraud").cast("double")), codes, "label").crossJoin(F.broadcast(weight.select(F.coalesce("scale_pos_weight", F.lit(1.0)).alias("_w")))).withColumn(
        "weight", F.when(F.col("label") == 1.0, F.col("_w")).otherwise(F.lit(1.0))
    )
    gbt = GBTClassifier(
        maxIter=n_trees,
        maxDepth=depth,
        stepSize=rate,
        subsamplingRate=sample,
        featureSubsetStrategy=str(sample),
        maxBins=max(BINS, *(len(known) + 1 for known in codes.values())),
        seed=seed,
        weightCol="weight",
    )
    return gbt.fit(data)


def export_nodes(spark: SparkSession, model, codes: dict[str, list[float]], model_version: str, path: str) -> DataFrame:
    """Node rows of a fitted GBT, in the stored-model format, with margins matching MLlib.

    MLlib's probability is sigmoid(2 * sum of weighted tree predictions), so
    each leaf is stored as 2 * tree weight * prediction and the base margin is
    0. MLlib sends ``x <= t`` left; as a float32 test that is ``x < t'`` with
    t' the next float32 above float32(t) rounded down. A categorical split lists
    the codes that go left.
    """
    model.write().overwrite().save(path)
    data = spark.read.parquet(f"{path}/data")
    weights = list(model.treeWeights)
    nodes = data.select("treeID", "nodeData.*").collect()
    rows = []
    for r in nodes:
        t = int(r["treeID"])
        w = float(weights[t])
        split = r["split"]
        leaf = r["leftChild"] < 0
        if leaf:
            rows.append((model_version, t, int(r["id"]), None, None, None, None, None, None,
                         2.0 * w * float(r["prediction"]), float(r["impurityStats"][0]) if r["impurityStats"] else 0.0))
            continue
        feature = FEATURES[int(split["featureIndex"])]
        left, right = int(r["leftChild"]), int(r["rightChild"])
        if feature in codes:
            known, chosen = codes[feature], [int(place) for place in split["leftCategoriesOrThreshold"]]
            rows.append((model_version, t, int(r["id"]), feature, None, sorted(int(known[place]) for place in chosen if place < len(known)),
                         left, right, left if len(known) in chosen else right, None, float(r["impurityStats"][0]) if r["impurityStats"] else 0.0))
            continue
        thr = float(split["leftCategoriesOrThreshold"][0])
        t32 = np.float32(thr)
        if float(t32) > thr:
            t32 = np.nextafter(t32, np.float32(-np.inf))
        t_yes = float(np.nextafter(t32, np.float32(np.inf)))
        # The sentinel is below every threshold, so missing values go left.
        rows.append((model_version, t, int(r["id"]), feature, t_yes, None, left, right, left, None,
                     float(r["impurityStats"][0]) if r["impurityStats"] else 0.0))
    schema = (
        "model_version string, tree_id int, node_id int, feature string, threshold float, categories array<int>, "
        "yes_node int, no_node int, missing_node int, leaf_value double, cover double"
    )
    out = spark.createDataFrame(rows, schema)
    # Renumber so that every tree's root is node 0, as the scorer expects.
    roots = out.groupBy("tree_id").agg(F.min("node_id").alias("_root"))
    shifted = out.join(F.broadcast(roots), "tree_id")
    fix = lambda c: (F.col(c) - F.col("_root")).cast("int")
    return shifted.select(
        "model_version", "tree_id", fix("node_id").alias("node_id"), "feature", "threshold", "categories",
        fix("yes_node").alias("yes_node"), fix("no_node").alias("no_node"), fix("missing_node").alias("missing_node"),
        "leaf_value", "cover",
    ).select(*NODE_COLUMNS)
