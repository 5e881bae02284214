"""Tree scoring: both execution paths agree; missing values score; bad models are refused."""

import os
import tempfile

import numpy as np
import pytest
from pyspark.sql import functions as F

from payguard.config import FEATURES
from payguard.operators import scoring as sc
from payguard.operators.requests import encode_features
from payguard.sources.tables import read_table


@pytest.fixture(scope="module")
def tables(data_dir):
    return os.path.join(data_dir, "sf0.001")


def test_expression_and_batch_walk_agree(spark, tables):
    nodes, versions = read_table(spark, tables, "model_nodes"), read_table(spark, tables, "model_versions")
    feats = encode_features(read_table(spark, tables, "score_captures"), ["capture_id"]).limit(200)
    for version in ["rules-2025-11", "gbt-2026-02"]:
        model = sc.read_model(nodes, versions, version)
        walked = {r["capture_id"]: r["margin"] for r in sc.score(feats, model, ["capture_id"]).collect()}
        expr = sc.margin_expr(model)
        compiled = {r["capture_id"]: r["m"] for r in feats.select("capture_id", expr.alias("m")).collect()}
        assert walked.keys() == compiled.keys()
        assert all(abs(walked[k] - compiled[k]) < 1e-9 for k in walked)


def test_all_missing_scores_in_unit_interval(spark, tables):
    nodes, versions = read_table(spark, tables, "model_nodes"), read_table(spark, tables, "model_versions")
    model = sc.read_model(nodes, versions)
    from payguard.config import FEATURES
    empty = spark.createDataFrame([("x",)], "capture_id string").select("capture_id", *[F.lit(None).cast("float").alias(f) for f in FEATURES])
    p = sc.score(empty, model, ["capture_id"]).first()["fraud_probability"]
    assert 0.0 <= p <= 1.0


def test_malformed_model_is_refused(spark, tables):
    nodes, versions = read_table(spark, tables, "model_nodes"), read_table(spark, tables, "model_versions")
    broken = nodes.where(~((F.col("model_version") == "rules-2025-11") & (F.col("tree_id") == 0) & (F.col("node_id") == 0)))
    assert sc.load_model(broken, versions, "rules-2025-11").count() == 0
    with pytest.raises(sc.ModelError):
        sc.read_model(broken, versions, "rules-2025-11")
    assert sc.load_model(nodes, versions, "rules-2025-11").count() == 9


def test_flag_is_inclusive(spark):
    df = spark.createDataFrame([(0.5,), (0.4999999,), (float("nan"),)], "fraud_probability double")
    assert [r["fraud_flag"] for r in sc.flag(df, 0.5).collect()] == [True, False, False]


def test_rejected_requests_come_from_the_written_ones(spark, data_dir):
    """The as-of join runs once: neither the rejected nor the scored requests repeat it."""
    from payguard.plans import scoring
    from payguard.plans.common import table, transactions

    folder, out = f"{data_dir}/sf0.001", tempfile.mkdtemp(prefix="run-", dir="/tmp")
    tx = transactions(spark, folder)
    scoring.checked_requests(tx, table(spark, folder, "profile_changes")).write.parquet(f"{out}/requests")
    scored, quarantine = scoring.score_pipeline(tx, spark.read.parquet(f"{out}/requests"), scoring._model(spark, folder))
    assert "Exchange" not in quarantine._jdf.queryExecution().executedPlan().toString()
    assert scored.count() + quarantine.count() == tx.count()


def test_leaves_by_ranges_equal_a_walk_of_every_tree():
    """Made-up trees, with splits by threshold, by codes and by none, and values at, beside and far from each cut."""
    draw = np.random.default_rng(5)

    def tree(depth, nodes, at=0):
        if not depth or draw.random() < 0.1:
            nodes[at] = sc.Node(None, None, None, None, None, None, float(draw.normal()))
            return nodes
        codes = [(), (0,), (1, 3)][draw.integers(3)] if draw.random() < 0.4 else None
        threshold = None if codes is not None else float(draw.integers(-2, 5)) / 2
        nodes[at] = sc.Node(str(draw.choice(FEATURES)), threshold, codes, 2 * at + 1, 2 * at + 2, 2 * at + 1 + int(draw.integers(2)), None)
        tree(depth - 1, nodes, 2 * at + 1)
        return tree(depth - 1, nodes, 2 * at + 2)

    near = np.nextafter(np.float32([0, 1, 3]), np.float32(np.inf))
    x = draw.choice(np.float32([*np.arange(-3, 6) / 2, *near, -0.0, 1e9, np.inf, -np.inf, np.nan]), (3000, len(FEATURES)))
    for depth in (3, 6):
        model = sc.TreeModel("made-up", 0.25, 0.5, {t: tree(depth, {}) for t in range(60)})
        assert np.array_equal(sc.leaf_finder(model)(x), sc.margin_walker(sc.model_arrays(model))(x))
    assert sc.leaf_finder(sc.TreeModel("made-up", 0.25, 0.5, {t: tree(9, {}) for t in range(20)})) is None
