"""Laws: Shapley values add up to the margin; a table has zero drift against itself; exact ranks."""

import os

import pytest
from pyspark.sql import functions as F

from payguard.config import FEATURES
from payguard.operators import drift, explain, labels
from payguard.operators import scoring as sc
from payguard.operators.distribution import auc
from payguard.operators.requests import encode_features
from payguard.sources.tables import read_table


@pytest.fixture(scope="module")
def tables(data_dir):
    return os.path.join(data_dir, "sf0.001")


def test_shapley_values_sum_to_margin(spark, tables):
    nodes, versions = read_table(spark, tables, "model_nodes"), read_table(spark, tables, "model_versions")
    model = sc.read_model(nodes, versions)
    covers = explain.node_covers(nodes, model.version)
    _, expected = explain.leaf_paths(model, covers)
    feats = encode_features(read_table(spark, tables, "score_captures"), ["capture_id"]).limit(100)
    phis = explain.shapley_values(feats, model, covers, ["capture_id", *FEATURES])
    scored = sc.score(phis, model, ["capture_id", *[f"phi_{f}" for f in FEATURES]])
    for r in scored.collect():
        total = sum(r[f"phi_{f}"] for f in FEATURES)
        assert abs(total - (r["margin"] - model.base_margin - expected.sum())) < 1e-6


def test_shapley_values_are_computed_once_for_each_capture(spark, tables, monkeypatch):
    from payguard.plans.explain import retrain_signal

    explained, compiled = spark.sparkContext.accumulator(0), explain.shap_function

    def counting(*model):
        values = compiled(*model)
        return lambda x: (values(x), explained.add(len(x)))[0]

    monkeypatch.setattr(explain, "shap_function", counting)
    assert len(retrain_signal(spark, tables).collect()) > 0
    assert explained.value == read_table(spark, tables, "score_captures").count()


def test_drift_against_itself_is_zero(spark, tables):
    caps = read_table(spark, tables, "score_captures")
    assert all(abs(r["psi"]) < 1e-12 for r in drift.psi_drift(caps, caps).collect())
    assert all(r["ks"] == 0.0 for r in drift.ks_drift(caps, caps).collect())


def test_auc_matches_pair_count(spark):
    rows = [(0.1, False), (0.4, True), (0.4, False), (0.8, True), (0.35, False), (0.9, True), (0.9, False)]
    df = spark.createDataFrame(rows, "fraud_probability double, is_fraud boolean").withColumn("g", F.lit(1))
    pos = [p for p, y in rows if y]
    neg = [p for p, y in rows if not y]
    want = sum(1.0 if a > b else 0.5 if a == b else 0.0 for a in pos for b in neg) / (len(pos) * len(neg))
    assert abs(auc(df, ["g"], "fraud_probability", "is_fraud").first()["auc"] - want) < 1e-12


def test_stratified_split_counts(spark):
    df = spark.range(1, 1001).select(F.col("id").alias("transaction_id"), (F.col("id") % 7 == 0).alias("is_fraud"))
    split = labels.stratified_split(df, seed=42)
    counts = {(r["is_fraud"], r["split"]): r["count"] for r in split.groupBy("is_fraud", "split").count().collect()}
    assert counts[(True, "test")] == 29 and counts[(False, "test")] == 172
    other = labels.stratified_split(df, seed=7).where("split = 'test'").select("transaction_id")
    assert other.exceptAll(split.where("split = 'test'").select("transaction_id")).count() > 0


def test_codes_are_searched_once_for_each_value(monkeypatch):
    """Made-up tree with one split by codes: many rows with few codes take as few searches, and a missing code its own side."""
    import numpy as np

    from payguard.operators import explain

    sizes, isin = [], np.isin
    monkeypatch.setattr(explain.np, "isin", lambda values, codes: (sizes.append(len(values)), isin(values, codes))[1])
    split = lambda to_yes: [(0, None, (1, 2), to_yes, not to_yes, 0.5)]
    found = explain.shap_function([[(1.0, split(True)), (3.0, split(False))]], 1)(np.float32([[0], [1], [2], [np.nan]] * 500))
    assert found[:4, 0].tolist() == [1.0, -1.0, -1.0, 1.0] and (found.reshape(-1, 4) == found[:4, 0]).all()
    assert sizes == [4]
