"""Attribution, retraining and alarm-routing jobs."""

from __future__ import annotations

from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from payguard.config import DAY_US, DEFAULT_BASELINE_DAYS, work_dir
from payguard.functions.text import utc_date
from payguard.operators import drift, explain, monitors
from payguard.operators import requests as req
from payguard.operators import scoring as sc
from payguard.plans import alerting, monitoring
from payguard.plans.common import baseline_split, captures, table
from payguard.sources.ingest import write_table
from payguard.sources.tables import table_path


def _explained(spark: SparkSession, tables_dir: str, caps: DataFrame, keep: list[str], model_version: str | None = None):
    nodes = table(spark, tables_dir, "model_nodes")
    versions = table(spark, tables_dir, "model_versions")
    model = sc.read_model(nodes, versions, model_version)
    covers = explain.node_covers(nodes, model.version)
    feats = req.encode_features(caps, keep)
    return explain.shapley_values(feats, model, covers, keep)


def mean_abs_shap(spark: SparkSession, tables_dir: str, model_version: str | None = None) -> DataFrame:
    """Mean absolute Shapley value of each feature over all captures, for one stored version."""
    phis = _explained(spark, tables_dir, captures(spark, tables_dir), ["capture_id"], model_version)
    return explain.mean_abs_shap(phis)


def _baseline_and_current_shap(spark: SparkSession, tables_dir: str, by_day: bool):
    caps = captures(spark, tables_dir)
    cut = caps.agg((F.unix_micros(F.min("captured_at")) + F.lit(DEFAULT_BASELINE_DAYS * DAY_US)).alias("_cut"))
    tagged = caps.where("capture_id is not null").crossJoin(F.broadcast(cut)).withColumns(
        {"day": utc_date(F.col("captured_at")), "_base": F.unix_micros("captured_at") < F.col("_cut")})
    # The totals have a row per day. Written, they spare the jobs that use them repeatedly the values of all captures.
    path = f"{work_dir(spark, 'attribution_totals', table_path(tables_dir, 'score_captures'))}/{uuid4().hex}"
    write_table(explain.daily_totals(_explained(spark, tables_dir, tagged, ["day", "_base"])), path)
    return explain.mean_abs_shap_by_period(spark.read.parquet(path), by_day)


def attribution_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current against baseline mean |Shapley| per feature: band violations and top-3 change."""
    b, c = _baseline_and_current_shap(spark, tables_dir, by_day=False)
    return explain.attribution_drift(b, c)


def _runs(fired: DataFrame, name: str) -> DataFrame:
    """Run length of consecutive fired calendar days ending at each day."""
    f = fired.where(F.col(name)).select("day", F.unix_date("day").alias("_dn"))
    island = F.col("_dn") - F.row_number().over(Window.orderBy("_dn"))
    w = Window.partitionBy("_island").orderBy("_dn")
    return f.withColumn("_island", island).select("day", F.row_number().over(w).cast("int").alias(f"{name}_run"))


def retrain_signal(spark: SparkSession, tables_dir: str, k: int = 14, calendar_days: int = 90) -> DataFrame:
    """Per current day: run lengths of the flag, attribution and PSI signals and the advice."""
    caps = captures(spark, tables_dir)
    base, cur = baseline_split(caps)
    cur = cur.withColumn("day", utc_date(F.col("captured_at")))
    days = cur.select("day").distinct()
    flag = monitors.flag_rate_monitor(cur).select(
        utc_date(F.col("period_start")).alias("day"), (F.col("status") != "ok").alias("flag")
    )
    b_shap, shap_days = _baseline_and_current_shap(spark, tables_dir, by_day=True)
    attr = explain.attribution_drift(b_shap, shap_days, group=["day"]).groupBy("day").agg(
        F.max(F.col("outside") | F.col("top3_changed")).alias("attribution")
    )
    psi = drift.psi_drift(base, cur, group=["day"]).groupBy("day").agg(
        F.max(F.col("status") == "alarm").alias("psi")
    )
    signals = days.join(flag, "day", "left").join(attr, "day", "left").join(psi, "day", "left").fillna(
        False, ["flag", "attribution", "psi"]
    )
    out = signals
    for s in ("flag", "attribution", "psi"):
        out = out.join(_runs(signals, s), "day", "left")
    versions = table(spark, tables_dir, "model_versions")
    deployed = sc.active_version(versions).join(versions, "model_version").select(
        F.unix_micros("deployed_at").alias("_dep")
    )
    runs = [F.coalesce(F.col(f"{s}_run"), F.lit(0)) for s in ("flag", "attribution", "psi")]
    long = sum((r > F.lit(k)).cast("int") for r in runs)
    calendar = F.unix_micros(F.col("day").cast("timestamp")) >= F.col("_dep") + F.lit(calendar_days * DAY_US)
    drift_flag = long >= 2
    return out.crossJoin(F.broadcast(deployed)).select(
        "day",
        runs[0].alias("flag_run"),
        runs[1].alias("attribution_run"),
        runs[2].alias("psi_run"),
        (drift_flag | F.coalesce(calendar, F.lit(False))).alias("retrain"),
        F.when(drift_flag, "drift").when(calendar, "calendar").alias("reason"),
    )


def _alarm(df: DataFrame, channel: str, kind: str, at: str | None, subject: str | None, detail) -> DataFrame:
    return df.select(
        F.lit(channel).alias("channel"),
        F.lit(kind).alias("kind"),
        (F.col(at).cast("timestamp") if at else F.lit(None).cast("timestamp")).alias("alarm_at"),
        (F.col(subject).cast("string") if subject else F.lit(None).cast("string")).alias("subject"),
        detail.alias("detail"),
    )


def route_alarms(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every monitor's alarms, each routed to the business, model or infrastructure channel."""
    m = monitoring
    parts = [
        _alarm(m.flag_rate_monitor(spark, tables_dir).where(F.col("status") != "ok"), "business", "flag_rate",
               "period_start", None, F.concat(F.lit("flag rate "), F.col("flag_rate").cast("string"), F.lit(" "), F.col("status"))),
        _alarm(m.prediction_bias(spark, tables_dir).where(F.col("alarm")), "business", "bias", None, "group",
               F.concat(F.lit("dppl "), F.col("dppl").cast("string"), F.lit(" di "), F.coalesce(F.col("di").cast("string"), F.lit("null")))),
        _alarm(m.psi_drift(spark, tables_dir).where(F.col("status") == "alarm"), "model", "psi", None, "feature",
               F.concat(F.lit("psi "), F.col("psi").cast("string"))),
        _alarm(attribution_drift(spark, tables_dir).where(F.col("outside")), "model", "attribution", None, "feature",
               F.concat(F.lit("mean |shap| "), F.col("current_value").cast("string"), F.lit(" vs "), F.col("baseline_value").cast("string"))),
        _alarm(m.hourly_data_quality(spark, tables_dir), "model", "data_quality", "hour_start", "feature",
               F.concat(F.col("check"), F.lit(" "), F.col("observed").cast("string"))),
        _alarm(m.daily_model_quality(spark, tables_dir).where(F.col("violated")), "model", "model_quality", "day", None,
               F.concat(F.lit("auc "), F.coalesce(F.col("auc").cast("string"), F.lit("null")))),
        _alarm(m.calibration(spark, tables_dir).where(F.col("violated")), "model", "calibration", None, "bucket",
               F.concat(F.lit("gap "), F.col("gap").cast("string"))),
        _alarm(m.latency_alarm(spark, tables_dir).where(F.col("alarm")), "infrastructure", "latency", "minute_start", None,
               F.concat(F.lit("p99 "), F.col("p99_ms").cast("string"), F.lit(" ms"))),
        _alarm(m.error_alarm(spark, tables_dir).where(F.col("alarm")), "infrastructure", "error", "minute_start", None,
               F.concat(F.col("errors").cast("string"), F.lit(" server errors"))),
        _alarm(m.volume_drop_alarm(spark, tables_dir).where(F.col("alarm")), "infrastructure", "volume", "window_start", None,
               F.concat(F.col("requests").cast("string"), F.lit(" requests"))),
        _alarm(alerting.dead_letter_alarm(spark, tables_dir), "infrastructure", "dead_letter", "alarm_start", None,
               F.concat(F.lit("max depth "), F.col("max_depth").cast("string"))),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def deliver_alarms(alarms: DataFrame, out_dir: str) -> None:
    """Write each channel's alarms to its own destination folder."""
    alarms.write.mode("overwrite").partitionBy("channel").parquet(out_dir)
