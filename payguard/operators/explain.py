"""Shapley attributions of tree ensembles (interventional on cover).

For one tree and feature set S, v(S) is the expected leaf value when features
in S take the row's values and splits on other features weight both children
by cover. Each leaf contributes leaf * prod over its path's distinct features
u of (o_u if u in S else z_u), where o_u is 1 when the row follows the path at
every split on u (a null follows the missing branch) and z_u is the product
of the path's cover fractions at those splits. The Shapley value of such a
product game has a closed form per feature, tabulated here for every leaf path
and every set of features that a row may follow it with. Rows that take the same
side at all splits of a tree have the same values in it, so each tree treats
every such kind of row in an Arrow batch once. Paths have at most ``depth``
distinct features, so the work per row is bounded by the model size.
"""

from __future__ import annotations

from math import factorial

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from payguard.config import FEATURES
from payguard.operators.scoring import TreeModel


def leaf_paths(model: TreeModel, covers: dict) -> tuple[list, np.ndarray]:
    """Per tree a list with, per leaf, (leaf value, [(feature index, threshold, categories, to_yes, missing_to_path, cover fraction)]),
    and the per-tree cover-weighted mean leaf values."""
    trees = []
    expected = []
    for t, nodes in sorted(model.trees.items()):
        cover = covers[t]
        mean, paths = 0.0, []

        def visit(nid, steps, frac):
            nonlocal mean
            node = nodes[nid]
            if node.feature is None:
                paths.append((float(node.leaf), list(steps)))
                mean += frac * float(node.leaf)
                return
            parent = cover.get(nid) or 0.0
            for child, to_yes in ((node.yes, True), (node.no, False)):
                share = (cover.get(child, 0.0) / parent) if parent > 0 else 0.5
                steps.append((FEATURES.index(node.feature), node.threshold, node.categories, to_yes,
                              node.missing == child, share))
                visit(child, steps, frac * share)
                steps.pop()

        visit(0, [], 1.0)
        expected.append(mean)
        trees.append(paths)
    return trees, np.array(expected)


def path_values(shares: list[float]) -> np.ndarray:
    """Shapley values of a path's features, given the cover fraction of each; row s is for rows that follow it at the features whose bits s has."""
    m = len(shares)
    ones = [(np.arange(1 << m) >> i & 1).astype(np.float64) for i in range(m)]
    weights = [factorial(k) * factorial(m - k - 1) / factorial(m) for k in range(m)]
    values = np.zeros((1 << m, m))
    for i in range(m):
        # Coefficients of prod over the other features of (z_u + o_u t).
        coef = [np.ones(1 << m)]
        for j in range(m):
            if j != i:
                coef = [a * shares[j] + b * ones[j] for a, b in zip([*coef, 0.0], [0.0, *coef])]
        values[:, i] = (ones[i] - shares[i]) * sum(c * w for c, w in zip(coef, weights))
    return values


def shap_function(trees: list, n_features: int):
    """Self-contained batch function: float32 feature matrix -> (n, n_features) Shapley values."""
    compiled = []
    for paths in trees:
        tests: dict = {}
        leaves = []
        for leaf, steps in paths:
            by_feature: dict[int, list] = {}
            for f, thr, cats, to_yes, miss_here, share in steps:
                test = tests.setdefault((f, thr, None if thr is not None else tuple(cats or ())), len(tests))
                by_feature.setdefault(f, []).append((test, to_yes, miss_here, share))
            if leaf != 0.0 and steps:
                values = leaf * path_values([float(np.prod([part[3] for part in parts])) for parts in by_feature.values()])
                leaves.append((list(by_feature), [[part[:3] for part in parts] for parts in by_feature.values()], values))
        compiled.append((list(tests), sorted({f for f, _, _ in tests}), leaves))

    def kinds(code, size):
        """A row of each kind, and the kind of every row, by codes below `size`."""
        if size > 1 << 17:
            _, first, kind = np.unique(code, return_index=True, return_inverse=True)
            return first, kind
        row = np.full(size, -1, np.int32)
        row[code] = np.arange(len(code), dtype=np.int32)
        found = np.flatnonzero(row >= 0)
        first = row[found]
        row[found] = np.arange(len(found), dtype=np.int32)
        return first, row[code]

    def run(x):
        phi = np.zeros((x.shape[0], n_features))
        missing = np.isnan(x)
        columns, gaps = np.ascontiguousarray(x.T), np.ascontiguousarray(missing.T)
        # Codes are few, so lists of codes are searched for distinct ones only.
        coded = {f: np.unique(columns[f], return_inverse=True) for f in {f for tests, _, _ in compiled for f, thr, _ in tests if thr is None}}

        def among(f, cats):
            distinct, at = coded[f]
            return np.isin(distinct, np.array(cats, np.float64))[at]

        for tests, used, leaves in compiled:
            with np.errstate(invalid="ignore"):
                yes = [columns[f] < np.float32(thr) if thr is not None else among(f, cats) for f, thr, cats in tests]
            code, size = np.zeros(x.shape[0], np.int64), 1
            for f in used:
                # How many thresholds lie above a value says on which side of each it is.
                above = [side for (g, thr, _), side in zip(tests, yes) if g == f and thr is not None]
                listed = [side for (g, thr, _), side in zip(tests, yes) if g == f and thr is None]
                for side, sides in ((sum(above, np.zeros(len(code), np.int32)), len(above) + 1), *((side, 2) for side in listed), (gaps[f], 2)):
                    if size * sides >= 1 << 62:
                        distinct, code = np.unique(code, return_inverse=True)
                        size = len(distinct)
                    code, size = code * sides + side, size * sides
            first, kind = kinds(code, size)
            yes, lacks = [side[first] for side in yes], missing[first]
            values = np.zeros((len(first), n_features))
            for features, parts, table in leaves:
                followed = np.zeros(len(first), np.int64)
                for i, f in enumerate(features):
                    follows = True
                    for test, to_yes, miss_here in parts[i]:
                        follows = follows & np.where(lacks[:, f], miss_here, yes[test] == to_yes)
                    followed += follows.astype(np.int64) << i
                values[:, features] += table[followed]
            phi += values[kind]
        return phi

    return run


def node_covers(nodes: DataFrame, model_version: str) -> dict:
    """tree_id -> {node_id: cover} of one version, read once."""
    rows = nodes.where(F.col("model_version") == model_version).select("tree_id", "node_id", "cover").collect()
    out: dict = {}
    for r in rows:
        out.setdefault(r["tree_id"], {})[r["node_id"]] = float(r["cover"])
    return out


def shapley_values(features: DataFrame, model: TreeModel, covers: dict, keep: list[str]) -> DataFrame:
    """``keep`` columns plus ``phi_<feature>`` for each model feature."""
    trees, _ = leaf_paths(model, covers)
    fn = shap_function(trees, len(FEATURES))
    names = list(FEATURES)
    src = features.select(*keep, *[f for f in names if f not in keep])
    cores = src.sparkSession.sparkContext.defaultParallelism
    if src.rdd.getNumPartitions() < cores:
        src = src.repartition(cores)
    schema = T.StructType([src.schema[c] for c in keep] + [T.StructField(f"phi_{f}", T.DoubleType()) for f in names])

    def run(batches):
        for pdf in batches:
            x = pdf[names].to_numpy(dtype=np.float32, na_value=np.nan)
            phi = fn(x) if len(pdf) else np.zeros((0, len(names)))
            out = pdf[keep].copy()
            for i, f in enumerate(names):
                out[f"phi_{f}"] = phi[:, i]
            yield out

    return src.mapInPandas(run, schema)


def mean_abs_shap(phis: DataFrame, group: list[str] | None = None) -> DataFrame:
    """Mean |phi| per feature (and group), from per-row Shapley values."""
    group = group or []
    per = phis.groupBy(*group).agg(*[F.avg(F.abs(F.col(f"phi_{f}"))).alias(f) for f in FEATURES])
    return per.select(
        *group,
        F.explode(F.array(*[F.struct(F.lit(f).alias("feature"), F.col(f).alias("mean_abs_shap")) for f in FEATURES])).alias("s"),
    ).select(*group, "s.feature", "s.mean_abs_shap")


def daily_totals(phis: DataFrame) -> DataFrame:
    """Rows and summed |phi| per feature, for each ``day`` of the baseline (``_base``) and after it."""
    return phis.groupBy("_base", "day").agg(F.count("*").alias("n"), *[F.sum(F.abs(F.col(f"phi_{f}"))).alias(f) for f in FEATURES])


def mean_abs_shap_by_period(totals: DataFrame, by_day: bool) -> tuple[DataFrame, DataFrame]:
    """mean_abs_shap of the baseline and of the time after it, this for each ``day`` on request, from daily totals."""
    def means(inside: F.Column, group: list[str]) -> DataFrame:
        part = lambda c: F.sum(F.when(inside, F.col(c)))
        per = totals.groupBy(*group).agg(part("n").alias("n"), *[(part(f) / part("n")).alias(f) for f in FEATURES])
        if group:
            per = per.where("n > 0")
        pairs = F.array(*[F.struct(F.lit(f).alias("feature"), F.col(f).alias("mean_abs_shap")) for f in FEATURES])
        return per.select(*group, F.explode(pairs).alias("s")).select(*group, "s.feature", "s.mean_abs_shap")

    return means(F.col("_base"), []), means(~F.col("_base"), ["day"] if by_day else [])


def attribution_drift(baseline: DataFrame, current: DataFrame, tolerance: float = 0.2, group: list[str] | None = None) -> DataFrame:
    """Per feature: baseline and current mean |phi|, outside the tolerance band, ranks and top-3 change.

    ``baseline`` has (feature, mean_abs_shap); ``current`` the same plus
    optional ``group`` columns, compared group by group.
    """
    from pyspark.sql import Window

    group = group or []
    b = baseline.select("feature", F.col("mean_abs_shap").alias("baseline_value"))
    c = current.select(*group, "feature", F.col("mean_abs_shap").alias("current_value"))
    j = c.join(F.broadcast(b), "feature")
    by_base = Window.partitionBy(*group).orderBy(F.desc("baseline_value"), "feature")
    by_cur = Window.partitionBy(*group).orderBy(F.desc("current_value"), "feature")
    ranked = j.withColumn("baseline_rank", F.row_number().over(by_base)).withColumn(
        "current_rank", F.row_number().over(by_cur)
    )
    lo = F.col("baseline_value") * F.lit(1 - tolerance)
    hi = F.col("baseline_value") * F.lit(1 + tolerance)
    top_b = F.sort_array(F.collect_list(F.when(F.col("baseline_rank") <= 3, F.struct("baseline_rank", "feature"))).over(Window.partitionBy(*group)))
    top_c = F.sort_array(F.collect_list(F.when(F.col("current_rank") <= 3, F.struct("current_rank", "feature"))).over(Window.partitionBy(*group)))
    return ranked.select(
        *group,
        "feature",
        "baseline_value",
        "current_value",
        ((F.col("current_value") < lo) | (F.col("current_value") > hi)).alias("outside"),
        F.col("baseline_rank").cast("int").alias("baseline_rank"),
        F.col("current_rank").cast("int").alias("current_rank"),
        (F.transform(top_b, lambda s: s["feature"]) != F.transform(top_c, lambda s: s["feature"])).alias("top3_changed"),
    )
