"""Ground truth: late labels on captured scores, and label-based model metrics."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from payguard.functions.text import utc_date
from payguard.operators.distribution import auc, cumulative

#: Alert thresholds that a sweep compares: 0.50, 0.55 and so on to 0.95.
SWEEP_THRESHOLDS = [k / 100 for k in range(50, 100, 5)]


def latest_labels(confirmations: DataFrame, as_of=None) -> DataFrame:
    """Per transaction: the confirmation greatest by (confirmed_at, label_id) by ``as_of``."""
    c = confirmations
    if as_of is not None:
        c = c.where(F.col("confirmed_at") <= F.lit(as_of).cast("timestamp"))
    return (
        c.groupBy("transaction_id")
        .agg(F.max(F.struct("confirmed_at", "label_id", "is_fraud")).alias("l"))
        .select("transaction_id", F.col("l.is_fraud").alias("is_fraud"), F.col("l.confirmed_at").alias("confirmed_at"))
    )


def join_ground_truth(captures: DataFrame, confirmations: DataFrame, as_of=None) -> DataFrame:
    """Every capture with its transaction's label as of ``as_of`` (null when none)."""
    labels = latest_labels(confirmations, as_of)
    return captures.select(
        "capture_id", "transaction_id", "captured_at", "fraud_probability", "fraud_flag", "model_version"
    ).join(labels, "transaction_id", "left").select(
        "capture_id", "transaction_id", "captured_at", "fraud_probability", "fraud_flag", "model_version",
        "is_fraud", "confirmed_at",
    )


def label_coverage(labelled: DataFrame) -> DataFrame:
    """Per capture date: captures, labelled, positives and coverage."""
    return labelled.groupBy(utc_date(F.col("captured_at")).alias("capture_date")).agg(
        F.count("*").alias("captures"),
        F.count("is_fraud").alias("labelled"),
        F.count_if(F.col("is_fraud")).alias("positives"),
    ).withColumn("coverage", F.col("labelled") / F.col("captures"))


def labelled_transactions(labelled: DataFrame) -> DataFrame:
    """One row per labelled transaction_id: (transaction_id, is_fraud)."""
    return labelled.where(F.col("is_fraud").isNotNull() & F.col("transaction_id").isNotNull()).groupBy(
        "transaction_id"
    ).agg(F.first("is_fraud").alias("is_fraud"))


def class_balance(transactions: DataFrame) -> DataFrame:
    """Share of each label among labelled transactions, to three places."""
    counts = transactions.groupBy("is_fraud").agg(F.count("*").alias("rows"))
    total = transactions.agg(F.count("*").alias("_total"))
    return counts.crossJoin(F.broadcast(total)).select(
        "is_fraud", "rows", F.round(F.col("rows") / F.col("_total"), 3).alias("share")
    )


def _split_key(seed: int) -> F.Column:
    """A unique, seeded order key per transaction: 62 hash bits, then the id."""
    h = F.pmod(F.xxhash64(F.lit(seed), F.col("transaction_id")), F.lit(1 << 62)).cast("decimal(38,0)")
    shift = F.lit(str(1 << 64)).cast("decimal(38,0)")
    offset = F.lit(str(1 << 63)).cast("decimal(38,0)")
    return h * shift + (F.col("transaction_id").cast("decimal(38,0)") + offset)


def stratified_split(transactions: DataFrame, seed: int = 42, test_share: float = 0.2) -> DataFrame:
    """'train' or 'test' per transaction; exactly ceil(share n) test rows per label.

    Rows are ordered within their label by a seeded hash of transaction_id and
    the first ceil(share n) are test. The rank comes from an exact bucketed
    cumulative count, so neither label is ranked in a single task.
    """
    keyed = transactions.select("transaction_id", "is_fraud", _split_key(seed).alias("_key"), F.lit(1).alias("_n"))
    ranks = cumulative(keyed.select("is_fraud", "_key", "_n"), ["is_fraud"], "_key", ["_n"])
    sizes = transactions.groupBy("is_fraud").agg(F.count("*").alias("_size"))
    cut = F.ceil(F.col("_size") * F.lit(test_share) - F.lit(1e-9))
    ranked = keyed.join(ranks.select("is_fraud", "_key", "_n_below"), ["is_fraud", "_key"]).join(
        F.broadcast(sizes), "is_fraud"
    )
    return ranked.select(
        "transaction_id", "is_fraud", F.when(F.col("_n_below") < cut, "test").otherwise("train").alias("split")
    )


def class_weights(split: DataFrame) -> DataFrame:
    """Training positives, negatives and their ratio (negatives over positives)."""
    train = split.where(F.col("split") == "train")
    return train.agg(
        F.count_if(F.col("is_fraud")).alias("train_positives"), F.count_if(~F.col("is_fraud")).alias("train_negatives")
    ).select(
        "train_positives",
        "train_negatives",
        F.when(F.col("train_positives") > 0, F.col("train_negatives") / F.col("train_positives")).alias("scale_pos_weight"),
    )


def roc_auc(labelled: DataFrame, group: list[str] | None = None) -> DataFrame:
    """Per group (default: model_version): positives, negatives and AUC."""
    group = ["model_version"] if group is None else group
    return auc(labelled, group, "fraud_probability", "is_fraud")


def canary_comparison(labelled: DataFrame) -> DataFrame:
    """Per model version, over days served by two or more versions: traffic, flag rate, score, AUC."""
    day = utc_date(F.col("captured_at"))
    d = labelled.withColumn("_day", day)
    overlap = d.groupBy("_day").agg(F.count_distinct("model_version").alias("_nv")).where(F.col("_nv") >= 2).select("_day")
    inside = d.join(overlap, "_day", "left_semi")
    stats = inside.groupBy("model_version").agg(
        F.count("*").alias("captures"),
        F.avg(F.col("fraud_flag").cast("double")).alias("flag_rate"),
        F.avg("fraud_probability").alias("mean_probability"),
        F.count("is_fraud").alias("labelled"),
    )
    aucs = auc(inside, ["model_version"], "fraud_probability", "is_fraud").select("model_version", "auc")
    return stats.join(aucs, "model_version", "left")


def quality_metrics(labelled: DataFrame, group: list[str], cut: float = 0.5) -> DataFrame:
    """Per group: labelled rows, AUC, precision and recall at ``cut``."""
    lab = labelled.where(F.col("is_fraud").isNotNull())
    pred = F.col("fraud_probability") >= F.lit(cut)
    counts = lab.groupBy(*group).agg(
        F.count("*").alias("labelled"),
        F.count_if(pred & F.col("is_fraud")).alias("_tp"),
        F.count_if(pred).alias("_pp"),
        F.count_if(F.col("is_fraud")).alias("_ap"),
    )
    a = auc(lab, group, "fraud_probability", "is_fraud").select(*group, "auc")
    joined = counts.join(a, group, "left") if group else counts.crossJoin(a)
    return joined.select(
        *group,
        "labelled",
        "auc",
        F.when(F.col("_pp") > 0, F.col("_tp") / F.col("_pp")).alias("precision"),
        F.when(F.col("_ap") > 0, F.col("_tp") / F.col("_ap")).alias("recall"),
    )


def daily_model_quality(labelled: DataFrame, baseline: DataFrame, cut: float = 0.5) -> DataFrame:
    """Per capture day: AUC, precision and recall, violated when any falls below the baseline's."""
    days = quality_metrics(labelled.withColumn("day", utc_date(F.col("captured_at"))), ["day"], cut)
    base = quality_metrics(baseline, [], cut).select(
        F.col("auc").alias("_bauc"), F.col("precision").alias("_bprec"), F.col("recall").alias("_brec")
    )
    below = lambda m, b: F.coalesce(F.col(m) < F.col(b), F.lit(False))
    return days.crossJoin(F.broadcast(base)).select(
        "day", "labelled", "auc", "precision", "recall",
        (below("auc", "_bauc") | below("precision", "_bprec") | below("recall", "_brec")).alias("violated"),
    )


def calibration(labelled: DataFrame, buckets: int = 10, tolerance: float = 0.1) -> DataFrame:
    """Per score bucket: labelled rows, mean score, fraud rate, gap and violation."""
    lab = labelled.where(F.col("is_fraud").isNotNull())
    b = F.least(F.floor(F.col("fraud_probability") * F.lit(buckets)), F.lit(buckets - 1)).cast("int")
    return lab.groupBy(b.alias("bucket")).agg(
        F.count("*").alias("labelled"),
        F.avg("fraud_probability").alias("mean_probability"),
        F.avg(F.col("is_fraud").cast("double")).alias("fraud_rate"),
    ).withColumn("gap", F.col("fraud_rate") - F.col("mean_probability")).withColumn(
        "violated", F.abs(F.col("gap")) > F.lit(tolerance)
    )


def alert_threshold_sweep(captures: DataFrame, confirmations: DataFrame, thresholds: list[float] | None = None) -> DataFrame:
    """Per alert threshold: alerts, labelled, frauds, precision, recall and the value of the frauds.

    A transaction counts once, by its earliest capture. Captures without a transaction_id each count,
    unlabelled. Rows are first summed by the set of thresholds they reach, so their number doesn't grow
    with the number of thresholds.
    """
    values = F.array(*map(F.lit, thresholds or SWEEP_THRESHOLDS))
    lone = F.when(F.col("transaction_id").isNull(), F.col("capture_id"))
    capture = F.struct("captured_at", "capture_id", "fraud_flag", "fraud_probability", "transaction_value")
    first = captures.groupBy("transaction_id", lone.alias("_lone")).agg(F.min(capture).alias("_c")).select("transaction_id", "_c.*")
    reached = F.filter(values, lambda t: F.col("fraud_flag") & (F.col("fraud_probability") >= t))
    value = F.when(F.col("is_fraud") & ~F.isnan("transaction_value"), F.col("transaction_value"))
    groups = first.join(latest_labels(confirmations), "transaction_id", "left").groupBy(reached.alias("reached")).agg(
        F.count("*").alias("n"), F.count("is_fraud").alias("labels"), F.count_if("is_fraud").alias("positives"), F.sum(value).alias("value")
    )
    levels = captures.sparkSession.range(1).select(F.explode(values).alias("threshold"))
    over = lambda column: F.coalesce(F.sum(F.when(F.array_contains("reached", F.col("threshold")), F.col(column))), F.lit(0))
    return levels.join(F.broadcast(groups), F.lit(True), "left").groupBy("threshold").agg(
        over("n").alias("alerts"), over("labels").alias("labelled"), over("positives").alias("frauds"),
        F.sum("positives").alias("_all"), over("value").cast("double").alias("fraud_value")
    ).select(
        "threshold", "alerts", "labelled", "frauds", F.try_divide("frauds", "labelled").alias("precision"),
        F.try_divide("frauds", "_all").alias("recall"), "fraud_value"
    )
