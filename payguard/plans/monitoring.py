"""Monitoring jobs over the capture archive, labels and service logs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from payguard.operators import alarms, drift, labels, monitors, quality
from payguard.plans.common import baseline_split, captures, table, transactions


def _labelled(spark: SparkSession, tables_dir: str, as_of=None) -> DataFrame:
    return labels.join_ground_truth(captures(spark, tables_dir), table(spark, tables_dir, "fraud_confirmations"), as_of)


def join_ground_truth(spark: SparkSession, tables_dir: str, as_of=None) -> DataFrame:
    """Every capture with the latest confirmed label of its transaction."""
    return _labelled(spark, tables_dir, as_of)


def label_coverage(spark: SparkSession, tables_dir: str, as_of=None) -> DataFrame:
    """Per capture date, how many captures have a confirmed label."""
    return labels.label_coverage(_labelled(spark, tables_dir, as_of))


def class_balance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of each label among labelled transactions."""
    return labels.class_balance(labels.labelled_transactions(_labelled(spark, tables_dir)))


def stratified_split(spark: SparkSession, tables_dir: str, seed: int = 42) -> DataFrame:
    """Seeded exact 80/20 split of labelled transactions, per label."""
    return labels.stratified_split(labels.labelled_transactions(_labelled(spark, tables_dir)), seed)


def class_weights(spark: SparkSession, tables_dir: str, seed: int = 42) -> DataFrame:
    """Positive-class weight from the training part of the split."""
    return labels.class_weights(stratified_split(spark, tables_dir, seed))


def roc_auc(spark: SparkSession, tables_dir: str) -> DataFrame:
    """AUC of captured probabilities against confirmed labels, per model version."""
    return labels.roc_auc(_labelled(spark, tables_dir))


def canary_comparison(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per model version, traffic, flag rate, mean score and AUC over shared days."""
    return labels.canary_comparison(_labelled(spark, tables_dir))


def daily_model_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily AUC, precision and recall against the baseline period's."""
    lab = _labelled(spark, tables_dir)
    base, _ = baseline_split(lab)
    return labels.daily_model_quality(lab, base)


def calibration(spark: SparkSession, tables_dir: str, buckets: int = 10, tolerance: float = 0.1) -> DataFrame:
    """Fraud rate per score bucket against the mean predicted probability."""
    return labels.calibration(_labelled(spark, tables_dir), buckets, tolerance)


def alert_threshold_sweep(spark: SparkSession, tables_dir: str, thresholds: list[float] | None = None) -> DataFrame:
    """What each alert threshold would send and catch, to choose one."""
    return labels.alert_threshold_sweep(captures(spark, tables_dir), table(spark, tables_dir, "fraud_confirmations"), thresholds)


def flag_rate_monitor(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily flag rate against the 0.5% to 5% band."""
    return monitors.flag_rate_monitor(captures(spark, tables_dir))


def rolling_score_mean(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trailing seven-day mean probability per date against the baseline mean."""
    caps = captures(spark, tables_dir)
    base, _ = baseline_split(caps)
    return monitors.rolling_score_mean(caps, base)


def group_imbalance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Representation of each gender group against everyone else."""
    return monitors.group_imbalance(captures(spark, tables_dir))


def prediction_bias(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Flag-rate difference, ratio and distance per gender group, with alarms."""
    return monitors.prediction_bias(captures(spark, tables_dir))


def bias_confidence_intervals(spark: SparkSession, tables_dir: str, replicates: int = 1000, seed: int = 42) -> DataFrame:
    """Bootstrap intervals of the bias measures per gender group."""
    return monitors.bias_confidence_intervals(captures(spark, tables_dir), replicates, seed)


def _split(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame]:
    return baseline_split(captures(spark, tables_dir))


def baseline_statistics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-feature statistics of the baseline captures."""
    base, _ = _split(spark, tables_dir)
    return quality.baseline_statistics(base)


def baseline_constraints(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-feature data-quality constraints derived from the baseline captures."""
    base, _ = _split(spark, tables_dir)
    return quality.baseline_constraints(base)


def _checked(spark: SparkSession, tables_dir: str, check) -> DataFrame:
    base, cur = _split(spark, tables_dir)
    return check(cur, quality.baseline_constraints(base))


def check_completeness(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Features whose current non-null share is below the baseline's."""
    return _checked(spark, tables_dir, quality.check_completeness)


def check_types(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current values that do not fit each feature's baseline type."""
    return _checked(spark, tables_dir, quality.check_types)


def check_ranges(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current values and ages outside the baseline range."""
    return _checked(spark, tables_dir, quality.check_ranges)


def check_categories(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current category values never seen in the baseline."""
    return _checked(spark, tables_dir, quality.check_categories)


def hourly_data_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every data-quality violation per hour of current captures."""
    return _checked(spark, tables_dir, quality.hourly_data_quality)


def psi_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Population stability index per feature, baseline against current."""
    base, cur = _split(spark, tables_dir)
    return drift.psi_drift(base, cur)


def ks_drift(spark: SparkSession, tables_dir: str, threshold: float = 0.1) -> DataFrame:
    """Kolmogorov-Smirnov distance per numeric feature, baseline against current."""
    base, cur = _split(spark, tables_dir)
    return drift.ks_drift(base, cur, threshold)


def approx_value_deciles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate daily deciles of transaction value over all transactions."""
    return drift.approx_value_deciles(transactions(spark, tables_dir))


def latency_alarm(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Minutes whose p99 latency breaches 500 ms, alarming on three in a row."""
    return alarms.latency_alarm(table(spark, tables_dir, "endpoint_requests"))


def error_alarm(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Minutes with server errors, alarming above five."""
    return alarms.error_alarm(table(spark, tables_dir, "endpoint_requests"))


def volume_drop_alarm(spark: SparkSession, tables_dir: str, floor: int = 1) -> DataFrame:
    """Five-minute windows below the volume floor, alarming on three in a row."""
    return alarms.volume_drop_alarm(table(spark, tables_dir, "endpoint_requests"), floor)


def approx_latency_percentiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate per-minute p50, p95 and p99 latency."""
    return alarms.approx_latency_percentiles(table(spark, tables_dir, "endpoint_requests"))


def index_locations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Alphabetical (code point) index of every distinct captured location.

    The distinct location vocabulary is small next to the captures, so it is
    ranked in one ordered window after the distinct has combined map-side.
    """
    locs = captures(spark, tables_dir).where(F.col("location").isNotNull()).select("location").distinct()
    return locs.select("location", (F.row_number().over(Window.orderBy("location")) - 1).cast("int").alias("location_index"))
