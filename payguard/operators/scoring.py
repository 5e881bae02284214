"""Tree-ensemble models: loading, checking, scoring and flagging.

A model is a table of node rows (``model_nodes``) plus one settings row per
version (``model_versions``). Scoring compiles the version's trees into one
Column expression: every split becomes a CASE branch, and the margin is the
base margin plus a balanced sum of the trees. The whole ensemble then runs in
generated JVM code inside the scan's stage, with no shuffle and no Python.

At a split on feature f: a null f goes to ``missing_node``; a numeric split
sends ``f < threshold`` (both 32-bit floats) to ``yes_node``; a categorical
split sends a listed code to ``yes_node``; everything else goes to ``no_node``.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from payguard.config import DEFAULT_FLAG_THRESHOLD, FEATURES

NODE_COLUMNS = [
    "model_version",
    "tree_id",
    "node_id",
    "feature",
    "threshold",
    "categories",
    "yes_node",
    "no_node",
    "missing_node",
    "leaf_value",
    "cover",
]


class ModelError(ValueError):
    """Raised when a model version is missing or malformed."""


def active_version(versions: DataFrame) -> DataFrame:
    """One-row DataFrame: the most recently deployed active version."""
    return (
        versions.where(F.col("status") == "active")
        .orderBy(F.col("deployed_at").desc(), F.col("model_version").desc())
        .limit(1)
        .select("model_version")
    )


def resolve_version(versions: DataFrame, model_version: str | None) -> str:
    """The given version, or the active one. Reads one row of the small registry."""
    if model_version is not None:
        return model_version
    row = active_version(versions).first()
    if row is None:
        raise ModelError("no active model version is registered")
    return row["model_version"]


def model_settings(versions: DataFrame, model_version: str) -> DataFrame:
    """One row: base_margin and flag_threshold; 0 and 0.5 when unregistered."""
    spark = versions.sparkSession
    wanted = spark.range(1).select(F.lit(model_version).alias("model_version"))
    reg = versions.where(F.col("model_version") == model_version).groupBy("model_version").agg(
        F.first("base_margin").alias("base_margin"), F.first("flag_threshold").alias("flag_threshold")
    )
    return wanted.join(reg, "model_version", "left").select(
        "model_version",
        F.coalesce("base_margin", F.lit(0.0)).alias("base_margin"),
        F.coalesce("flag_threshold", F.lit(DEFAULT_FLAG_THRESHOLD)).alias("flag_threshold"),
    )


def structure_problems(nodes: DataFrame) -> DataFrame:
    """Rows describing each structural defect of the given node rows."""
    ids = nodes.select("model_version", "tree_id", F.col("node_id").alias("child")).distinct()
    splits = nodes.where(F.col("feature").isNotNull())
    child_refs = splits.select(
        "model_version", "tree_id", "node_id", F.explode(F.array("yes_node", "no_node", "missing_node")).alias("child")
    )
    dangling = child_refs.join(ids, ["model_version", "tree_id", "child"], "left_anti").select(
        "tree_id", "node_id", F.lit("missing child").alias("problem")
    )
    bad_missing = splits.where(
        F.col("missing_node").isNull()
        | ((F.col("missing_node") != F.col("yes_node")) & (F.col("missing_node") != F.col("no_node")))
        | (F.col("threshold").isNull() & F.col("categories").isNull())
    ).select("tree_id", "node_id", F.lit("bad split").alias("problem"))
    bad_leaf = nodes.where(F.col("feature").isNull() & F.col("leaf_value").isNull()).select(
        "tree_id", "node_id", F.lit("leaf without value").alias("problem")
    )
    unknown = splits.where(~F.col("feature").isin(FEATURES)).select(
        "tree_id", "node_id", F.lit("unknown feature").alias("problem")
    )
    trees = nodes.groupBy("tree_id").agg(F.max(F.when(F.col("node_id") == 0, 1).otherwise(0)).alias("has_root"))
    no_root = trees.where(F.col("has_root") == 0).select(
        "tree_id", F.lit(None).cast("int").alias("node_id"), F.lit("tree without root").alias("problem")
    )
    return dangling.unionByName(bad_missing).unionByName(bad_leaf).unionByName(unknown).unionByName(no_root)


def load_model(nodes: DataFrame, versions: DataFrame, model_version: str | None = None) -> DataFrame:
    """Node rows of one version with its base_margin and flag_threshold.

    Copies of a node row count once. Returns no rows when the version has no
    nodes or any tree is malformed; see ``structure_problems``.
    """
    version = resolve_version(versions, model_version)
    own = nodes.where(F.col("model_version") == version).dropDuplicates(["model_version", "tree_id", "node_id"])
    problems = structure_problems(own).agg(F.count("*").alias("_problems"))
    settings = model_settings(versions, version)
    return (
        own.join(F.broadcast(settings), "model_version")
        .crossJoin(F.broadcast(problems))
        .where(F.col("_problems") == 0)
        .select(*NODE_COLUMNS, "base_margin", "flag_threshold")
    )


@dataclass(frozen=True)
class Node:
    feature: str | None
    threshold: float | None
    categories: tuple | None
    yes: int | None
    no: int | None
    missing: int | None
    leaf: float | None


@dataclass(frozen=True)
class TreeModel:
    """A loaded ensemble held on the driver. It does not grow with the scored data."""

    version: str
    base_margin: float
    flag_threshold: float
    trees: dict

    @property
    def n_nodes(self) -> int:
        return sum(len(t) for t in self.trees.values())


def _model_from_rows(rows, base_margin: float, flag_threshold: float) -> TreeModel:
    trees: dict[int, dict[int, Node]] = {}
    for r in rows:
        cats = tuple(r["categories"]) if r["categories"] is not None else None
        trees.setdefault(r["tree_id"], {})[r["node_id"]] = Node(
            r["feature"], r["threshold"], cats, r["yes_node"], r["no_node"], r["missing_node"], r["leaf_value"]
        )
    return TreeModel(rows[0]["model_version"], base_margin, flag_threshold, trees)


def check_trees(trees: dict) -> list[str]:
    """Structural defects of collected trees (the rules of ``structure_problems``)."""
    problems = []
    for t, nodes in trees.items():
        if 0 not in nodes:
            problems.append(f"tree {t}: no root")
        for nid, n in nodes.items():
            if n.feature is None:
                if n.leaf is None:
                    problems.append(f"tree {t} node {nid}: leaf without value")
                continue
            if n.feature not in FEATURES:
                problems.append(f"tree {t} node {nid}: unknown feature {n.feature}")
            if any(c is None or c not in nodes for c in (n.yes, n.no, n.missing)):
                problems.append(f"tree {t} node {nid}: missing child")
            elif n.missing not in (n.yes, n.no):
                problems.append(f"tree {t} node {nid}: missing branch is neither child")
            if n.threshold is None and n.categories is None:
                problems.append(f"tree {t} node {nid}: split without threshold or categories")
    return problems


def read_model(nodes: DataFrame, versions: DataFrame, model_version: str | None = None) -> TreeModel:
    """Load one version for scoring: one bounded read of its nodes and settings.

    The same structural rules as ``load_model`` are checked on the collected
    rows; a malformed or empty model raises ``ModelError``.
    """
    version = resolve_version(versions, model_version)
    rows = nodes.where(F.col("model_version") == version).collect()
    if not rows:
        raise ModelError(f"model version {version!r} has no nodes")
    s = model_settings(versions, version).first()
    model = _model_from_rows(rows, float(s["base_margin"]), float(s["flag_threshold"]))
    problems = check_trees(model.trees)
    if problems:
        raise ModelError(f"model version {version!r} is malformed: " + "; ".join(problems[:5]))
    return model


def _tree_expr(tree: dict, node_id: int, features: dict[str, Column], depth: int = 0) -> Column:
    node = tree[node_id]
    if node.feature is None:
        return F.lit(float(node.leaf))
    if depth > 64:
        raise ModelError("tree deeper than 64 levels or cyclic")
    f = features[node.feature]
    if node.threshold is not None:
        test = f < F.lit(float(node.threshold))
    else:
        # Null for a missing value, also where no code is listed.
        test = f.isin([float(c) for c in node.categories]) if node.categories else F.when(f.isNotNull(), F.lit(False))
    yes = _tree_expr(tree, node.yes, features, depth + 1)
    no = _tree_expr(tree, node.no, features, depth + 1)
    if node.missing == node.yes:
        return F.when(F.coalesce(test, F.lit(True)), yes).otherwise(no)
    return F.when(F.coalesce(test, F.lit(False)), yes).otherwise(no)


def _balanced_sum(terms: list[Column]) -> Column:
    while len(terms) > 1:
        terms = [terms[i] + terms[i + 1] if i + 1 < len(terms) else terms[i] for i in range(0, len(terms), 2)]
    return terms[0]


def margin_expr(model: TreeModel, features: dict[str, Column] | None = None) -> Column:
    """Margin of the ensemble over feature columns (default: columns named as the features)."""
    features = features or {f: F.col(f) for f in FEATURES}
    terms = [_tree_expr(tree, 0, features) for _, tree in sorted(model.trees.items())]
    return F.lit(model.base_margin) + _balanced_sum(terms)


def probability_expr(margin: Column) -> Column:
    return F.lit(1.0) / (F.lit(1.0) + F.exp(-margin))


# Models up to this many nodes compile into one Column expression; larger ones
# would exceed the JVM's 64 KB method limit and are scored in Arrow batches.
EXPRESSION_NODE_LIMIT = 512


def model_arrays(model: TreeModel) -> dict:
    """Flat numpy arrays of a model, one slot per node, for batch tree walks."""
    trees = sorted(model.trees)
    offsets, total = {}, 0
    for t in trees:
        offsets[t] = total
        total += max(model.trees[t]) + 1
    feat = np.full(total, -1, dtype=np.int64)
    thr = np.full(total, np.nan, dtype=np.float32)
    yes = np.zeros(total, dtype=np.int64)
    no = np.zeros(total, dtype=np.int64)
    miss = np.zeros(total, dtype=np.int64)
    leaf = np.zeros(total, dtype=np.float64)
    is_cat = np.zeros(total, dtype=bool)
    max_code = 0
    for t in trees:
        for nid, node in model.trees[t].items():
            if node.categories:
                max_code = max(max_code, max(node.categories))
    cats = np.zeros((total, max_code + 1), dtype=bool)
    depth = 0
    for t in trees:
        base = offsets[t]
        for nid, node in model.trees[t].items():
            g = base + nid
            if node.feature is None:
                leaf[g] = node.leaf
                yes[g] = no[g] = miss[g] = g
                continue
            feat[g] = FEATURES.index(node.feature)
            yes[g], no[g], miss[g] = base + node.yes, base + node.no, base + node.missing
            if node.threshold is not None:
                thr[g] = np.float32(node.threshold)
            else:
                is_cat[g] = True
                for c in node.categories or ():
                    if c >= 0:
                        cats[g, c] = True
        depth = max(depth, _depth(model.trees[t], 0, 0))
    roots = np.array([offsets[t] for t in trees], dtype=np.int64)
    return dict(feat=feat, thr=thr, yes=yes, no=no, miss=miss, leaf=leaf, is_cat=is_cat, cats=cats,
                roots=roots, depth=depth, base=model.base_margin)


def _depth(tree: dict, nid: int, d: int) -> int:
    node = tree[nid]
    if node.feature is None:
        return d
    if d > 64:
        raise ModelError("tree deeper than 64 levels or cyclic")
    return max(_depth(tree, node.yes, d + 1), _depth(tree, node.no, d + 1))


def margin_walker(arrays: dict):
    """A self-contained function mapping a float32 feature matrix (NaN for
    missing) to ensemble margins; it refers to nothing outside numpy, so it
    ships to executors by value.

    All trees advance together one level per step. Leaves point to
    themselves, so rows that reached a leaf simply stay there.
    """
    feat = np.where(arrays["feat"] >= 0, arrays["feat"], 0).astype(np.int32)
    thr = arrays["thr"]
    is_cat = arrays["is_cat"]
    any_cat = bool(is_cat.any())
    n_codes = arrays["cats"].shape[1]
    cats_flat = arrays["cats"].reshape(-1)
    yes, no, miss = (arrays[k].astype(np.int32) for k in ("yes", "no", "miss"))
    leaf = arrays["leaf"]
    roots = arrays["roots"].astype(np.int32)
    depth, base = arrays["depth"], arrays["base"]

    def walk(x):
        n = x.shape[0]
        idx = np.broadcast_to(roots, (n, roots.size)).copy()
        rows = np.arange(n, dtype=np.int32)[:, None]
        for _ in range(depth):
            v = x[rows, feat[idx]]
            with np.errstate(invalid="ignore"):
                go_yes = v < thr[idx]
                if any_cat:
                    c = is_cat[idx]
                    whole = c & (v >= 0) & (v < n_codes) & (v == np.floor(v))
                    code = np.where(whole, v, 0).astype(np.int64)
                    hit = cats_flat[idx.astype(np.int64) * n_codes + code] & whole
                    go_yes = np.where(c, hit, go_yes)
            nxt = np.where(go_yes, yes[idx], no[idx])
            idx = np.where(np.isnan(v), miss[idx], nxt)
        return base + leaf[idx].sum(axis=1)

    return walk


def leaf_finder(model: TreeModel):
    """A self-contained function mapping a float32 feature matrix (NaN for missing) to ensemble margins.

    All splits on a feature cut its values into ranges in which every split decides alike. For each range and
    tree a table has the leaves that these splits leave open, as bits. What is open by the tables of all
    features is the leaf that a row reaches. None if a tree has more leaves than a number has bits, or two
    ways to a node.
    """
    trees = [model.trees[t] for t in sorted(model.trees)]
    leaves = [[nid for nid, node in tree.items() if node.feature is None] for tree in trees]
    most = max(map(len, leaves))
    children = [[child for node in tree.values() if node.feature is not None for child in (node.yes, node.no)] for tree in trees]
    if most > 64 or any(len(set(own)) < len(own) for own in children):
        return None
    kind = np.uint16 if most <= 16 else np.uint64
    value = np.zeros((len(trees), most))
    splits: dict[int, list] = {}
    for t, tree in enumerate(trees):
        value[t, :len(leaves[t])] = [tree[nid].leaf for nid in leaves[t]]
        place = {nid: 1 << i for i, nid in enumerate(leaves[t])}
        _depth(tree, 0, 0)

        def below(nid: int) -> int:
            """The leaves under a node. Its splits are noted with the leaves that remain on either side."""
            node = tree[nid]
            if node.feature is None:
                return place[nid]
            yes, no = below(node.yes), below(node.no)
            splits.setdefault(FEATURES.index(node.feature), []).append((t, node, ~no, ~yes))
            return yes | no

        reached = below(0)
        splits.setdefault(0, []).append((t, None, reached, reached))
    tables = []
    for f, own in sorted(splits.items()):
        codes = np.array([c for _, node, _, _ in own if node and node.threshold is None for c in node.categories or ()], np.float32)
        thresholds = np.array([node.threshold for _, node, _, _ in own if node and node.threshold is not None], np.float32)
        cuts = np.unique(np.concatenate([thresholds[~np.isnan(thresholds)], codes, np.nextafter(codes, np.float32(np.inf))]))
        first = np.concatenate([np.float32([-np.inf]), cuts])
        table = np.full((len(first) + 1, len(trees)), np.iinfo(kind).max, kind)
        for t, node, if_yes, if_no in own:
            yes = np.ones(len(table), bool)
            if node:
                yes[:-1] = first < np.float32(node.threshold) if node.threshold is not None else np.isin(first, np.array([c for c in node.categories or () if c >= 0], np.float32))
                yes[-1] = node.missing == node.yes
            full = int(np.iinfo(kind).max)
            table[:, t] &= np.where(yes, kind(if_yes & full), kind(if_no & full))
        tables.append((f, cuts, table))
    value, start, base = value.reshape(-1), np.arange(len(trees)) * most, model.base_margin

    def margins(x, rows=1024):
        out = np.zeros(len(x))
        for at in range(0, len(x), rows):
            part = x[at:at + rows]
            open_ = None
            for f, cuts, table in tables:
                v = part[:, f]
                left = table[np.where(np.isnan(v), len(cuts) + 1, np.searchsorted(cuts, v, "right"))]
                open_ = left if open_ is None else np.bitwise_and(open_, left, out=open_)
            # The exponent of a power of two is the number of its bit.
            leaf = (open_.astype(np.float64).view(np.int64) >> 52) - 1023
            out[at:at + rows] = base + value[leaf + start].sum(axis=1)
        return out

    return margins


def score(features: DataFrame, model: TreeModel, keep: list[str], prefix: str = "") -> DataFrame:
    """``keep`` columns plus model_version, margin and fraud_probability.

    Small models run as one generated expression. Larger ones run in
    ``mapInArrow``: the model's tables travel with the task closure (their
    size does not grow with the data), and each Arrow batch is scored with
    vectorised numpy lookups. Feature columns are named
    ``prefix`` + feature name.
    """
    names = [prefix + f for f in FEATURES]
    if model.n_nodes <= EXPRESSION_NODE_LIMIT:
        m = margin_expr(model, {f: F.col(prefix + f) for f in FEATURES})
        out = features.select(*keep, F.lit(model.version).alias("model_version"), m.alias("margin"))
        return out.withColumn("fraud_probability", probability_expr(F.col("margin")))
    walk = leaf_finder(model) or margin_walker(model_arrays(model))
    version = model.version
    # A NaN of a kept column is returned as null.
    whole = [F.nullif(c, F.lit(float("nan"))).alias(c) if isinstance(features.schema[c].dataType, (T.DoubleType, T.FloatType)) else F.col(c) for c in keep]
    src = features.select(*whole, *[f for f in names if f not in keep])
    out_schema = T.StructType(
        [src.schema[c] for c in keep]
        + [T.StructField("model_version", T.StringType()), T.StructField("margin", T.DoubleType())]
    )

    def run(batches):
        for batch in batches:
            x = np.column_stack([batch.column(f).to_numpy(zero_copy_only=False).astype(np.float32) for f in names])
            columns = [batch.column(c) for c in keep] + [pa.array([version] * len(x), pa.string()), pa.array(walk(x), pa.float64())]
            yield pa.RecordBatch.from_arrays(columns, [*keep, "model_version", "margin"])

    # Tree walks are compute-bound: spread a small, few-partition input over
    # the cluster's cores; a large input already has enough partitions.
    cores = src.sparkSession.sparkContext.defaultParallelism
    if src.rdd.getNumPartitions() < cores:
        src = src.repartition(cores)
    scored = src.mapInArrow(run, out_schema)
    return scored.withColumn("fraud_probability", probability_expr(F.col("margin")))


def flag(scored: DataFrame, threshold: float) -> DataFrame:
    """fraud_flag: probability at least the threshold, as doubles, inclusive."""
    p = F.col("fraud_probability")
    return scored.withColumn("fraud_flag", F.coalesce((p >= F.lit(float(threshold))) & ~F.isnan(p), F.lit(False)))
