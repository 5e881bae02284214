"""The training job: fit on labelled captures, evaluate, store as a new version."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from payguard.config import work_dir
from payguard.operators import labels, training
from payguard.operators import requests as req
from payguard.operators import scoring as sc
from payguard.operators.distribution import auc
from payguard.operators.model_store import free_name, read_store, save_model, seed_store
from payguard.plans.common import captures, table
from payguard.plans.scoring import model_store
from payguard.sources.ingest import write_table
from payguard.sources.tables import table_path


def train_model(
    spark: SparkSession, tables_dir: str, model_version: str | None = None, n_trees: int = 200, seed: int = 42
) -> DataFrame:
    """Train, report held-out AUC and store the model as ``model_version``.

    A name that is taken is refused before anything is fitted. Without one, the model gets the first free
    name from gbt-trained on, so that each run adds a version.
    """
    store = model_store(spark, tables_dir)
    seed_store(spark, table(spark, tables_dir, "model_nodes"), table(spark, tables_dir, "model_versions"), store)
    free = free_name(spark, store, model_version or "gbt-trained")
    if model_version not in (None, free):
        raise sc.ModelError(f"model version {model_version!r} already exists")
    model_version = free
    caps = captures(spark, tables_dir)
    conf = table(spark, tables_dir, "fraud_confirmations")
    lab = labels.join_ground_truth(caps, conf)
    base = work_dir(spark, "training", table_path(tables_dir, "score_captures"))
    # The labelled rows are few. Written once, they spare each later step the joins over all captures.
    write_table(req.encode_features(training.training_rows(lab, caps), ["transaction_id", "is_fraud"]), f"{base}/labelled")
    rows = spark.read.parquet(f"{base}/labelled")
    split = labels.stratified_split(rows.select("transaction_id", "is_fraud"), seed)
    feats = rows.join(split.select("transaction_id", "split"), "transaction_id")
    feats.write.mode("overwrite").parquet(f"{base}/features")
    feats = spark.read.parquet(f"{base}/features")
    train = feats.where(F.col("split") == "train")
    test = feats.where(F.col("split") == "test")
    weight = labels.class_weights(split)
    codes = training.categories(train)
    fitted = training.fit_gbt(train, weight, codes, n_trees=n_trees, seed=seed)
    nodes = training.export_nodes(spark, fitted, codes, model_version, f"{base}/mllib")
    save_model(spark, nodes, model_version, 0.0, 0.5, store)
    stored_nodes, stored_versions = read_store(spark, store)
    model = sc.read_model(stored_nodes, stored_versions, model_version)
    scored = sc.score(test, model, ["transaction_id", "is_fraud"])
    a = auc(scored, [], "fraud_probability", "is_fraud").select("auc").first()["auc"]
    counts = split.groupBy().agg(
        F.count_if(F.col("split") == "train").alias("train_rows"), F.count_if(F.col("split") == "test").alias("test_rows")
    ).first()
    return spark.createDataFrame(
        [(model_version, int(n_trees), int(counts["train_rows"]), int(counts["test_rows"]), None if a is None else float(a))],
        "model_version string, n_trees int, train_rows bigint, test_rows bigint, test_auc double",
    )

