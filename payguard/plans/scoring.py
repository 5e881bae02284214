"""Scoring jobs: model loading, capture scoring, flags, the end-to-end batch job."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from payguard.config import DEFAULT_ALERT_THRESHOLD, FEATURES, work_dir
from payguard.operators import activity as act
from payguard.operators import alerts
from payguard.operators import enrichment as enr
from payguard.operators import requests as req
from payguard.operators import scoring as sc
from payguard.operators.model_store import save_model as store_model
from payguard.operators.model_store import activate, exists, free_name, read_store, seed_store
from payguard.plans.common import captures, table, transactions
from payguard.sources.captures import archive_captures
from payguard.sources.ingest import ingest_transactions, write_table
from payguard.sources.tables import table_path

#: Names the model store that all scoring jobs read.
STORE_SETTING = "spark.payguard.model.store"
SCORED_COLUMNS = [
    "transaction_id",
    "customer_id",
    "age",
    "gender",
    "location",
    "subscription_type",
    "tenure_months",
    "income_bracket",
    "event_created_at_ts",
    "transaction_value",
    "channel_type",
    *act.ACTIVITY_COLUMNS,
    "fraud_probability",
    "fraud_flag",
    "model_version",
]


def model_store(spark: SparkSession, tables_dir: str) -> str:
    """The folder where versions are stored: ``spark.payguard.model.store``, else one in the work folder."""
    return spark.conf.get(STORE_SETTING, None) or work_dir(spark, "model_store", table_path(tables_dir, "model_nodes"))


def served_models(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame]:
    """(nodes, versions) that scoring uses: those of the store that ``spark.payguard.model.store`` names, else the given tables."""
    store = spark.conf.get(STORE_SETTING, None)
    if store and exists(spark, store):
        return read_store(spark, store)
    return table(spark, tables_dir, "model_nodes"), table(spark, tables_dir, "model_versions")


def _model(spark: SparkSession, tables_dir: str, model_version: str | None = None) -> sc.TreeModel:
    return sc.read_model(*served_models(spark, tables_dir), model_version)


def load_model(spark: SparkSession, tables_dir: str, model_version: str | None = None) -> DataFrame:
    """Checked node rows of one version (default: the active one) with its settings."""
    return sc.load_model(*served_models(spark, tables_dir), model_version)


def score_transactions(spark: SparkSession, tables_dir: str, model_version: str | None = None) -> DataFrame:
    """Margin and fraud probability of every captured request under one stored model."""
    model = _model(spark, tables_dir, model_version)
    feats = req.encode_features(captures(spark, tables_dir), ["capture_id"])
    return sc.score(feats, model, ["capture_id"]).select("capture_id", "model_version", "margin", "fraud_probability")


def flag_scores(spark: SparkSession, tables_dir: str, model_version: str | None = None) -> DataFrame:
    """Scores with the version's inclusive flag threshold applied."""
    model = _model(spark, tables_dir, model_version)
    feats = req.encode_features(captures(spark, tables_dir), ["capture_id"])
    scored = sc.flag(sc.score(feats, model, ["capture_id"]), model.flag_threshold)
    return scored.select("capture_id", "fraud_probability", "fraud_flag", "model_version")


def filter_flagged(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Captures stored as flagged: the rows that go to the alert queue."""
    return captures(spark, tables_dir).where(F.col("fraud_flag")).select(
        "capture_id", "transaction_id", "customer_id", "fraud_probability", "model_version"
    )


def filter_alerts(spark: SparkSession, tables_dir: str, threshold: float = DEFAULT_ALERT_THRESHOLD) -> DataFrame:
    """Flagged captures whose probability reaches the alert threshold (inclusive)."""
    p = F.col("fraud_probability")
    return filter_flagged(spark, tables_dir).where(p.isNotNull() & ~F.isnan(p) & (p >= F.lit(float(threshold))))


def checked_requests(tx: DataFrame, changes: DataFrame) -> DataFrame:
    """Validated requests of clean transactions with their as-of demographics; ``ingested_at`` rides along for archiving."""
    enriched = enr.enrich_as_of(tx, changes, carry=["ingested_at"])
    return req.with_validation(enriched.select(*req.REQUEST_COLUMNS, "ingested_at"))


def score_pipeline(tx: DataFrame, checked: DataFrame, model: sc.TreeModel) -> tuple[DataFrame, DataFrame]:
    """(scored, quarantine) of clean transactions and their checked requests.

    Activity runs over every transaction, rejected ones included; valid
    requests are encoded, scored and flagged in one narrow stage.
    """
    activity = act.rolling_activity(tx).drop("customer_id")
    quarantine = checked.where(~F.col("valid")).select(*req.REQUEST_COLUMNS, "errors")
    valid = req.typed_request(checked.where(F.col("valid")).drop("valid", "errors"))
    keep = [*req.REQUEST_COLUMNS, "ingested_at"]
    feats = valid.select(*keep, *[c.alias(f"f_{n}") for c, n in zip(req.feature_columns(valid), FEATURES)])
    scored = sc.flag(sc.score(feats, model, keep, prefix="f_"), model.flag_threshold)
    out = scored.join(activity, "transaction_id", "left")
    return out.select(*SCORED_COLUMNS, "ingested_at"), quarantine


def run_batch_scoring(
    spark: SparkSession, events: DataFrame, changes: DataFrame, model: sc.TreeModel, out_dir: str,
    capture_percent: float = 100.0,
) -> dict[str, str]:
    """Score all delivered transactions and write the four sinks; returns their paths.

    The scored table is written first and the alert queue and captures are
    derived from it as read back, so the scoring plan runs once and later
    sinks survive the loss of executors that computed it. Every sink is
    overwritten, so a rerun replaces rather than appends.
    """
    names = ("transactions", "requests", "scored", "quarantine", "alert_queue", "captures")
    paths = {k: f"{out_dir}/{k}" for k in names}
    # The clean transactions table is written once; activity, enrichment and
    # scoring all read it instead of re-deduplicating the raw stream.
    write_table(ingest_transactions(events), paths["transactions"])
    tx = spark.read.parquet(paths["transactions"])
    # Both the scored and the rejected requests come from one as-of join.
    write_table(checked_requests(tx, changes), paths["requests"])
    scored, quarantine = score_pipeline(tx, spark.read.parquet(paths["requests"]), model)
    write_table(scored, paths["scored"])
    write_table(quarantine, paths["quarantine"])
    stored = spark.read.parquet(paths["scored"])
    flagged = stored.where(F.col("fraud_flag")).withColumn(
        "event_created_at_ts", F.unix_micros("event_created_at_ts") / F.lit(1_000_000.0)
    ).withColumn("capture_id", F.col("transaction_id").cast("string"))
    write_table(alerts.write_alert_queue(flagged).withColumnRenamed("capture_id", "transaction_id"), paths["alert_queue"])
    archive_captures(stored, paths["captures"], capture_percent)
    return paths


def batch_score_transactions(spark: SparkSession, tables_dir: str, model_version: str | None = None) -> DataFrame:
    """Score every delivered transaction end to end and return the scored table."""
    model = _model(spark, tables_dir, model_version)
    out = work_dir(spark, "batch_scoring", table_path(tables_dir, "payment_events"))
    paths = run_batch_scoring(
        spark, table(spark, tables_dir, "payment_events"), table(spark, tables_dir, "profile_changes"), model, out
    )
    return spark.read.parquet(paths["scored"]).select(*SCORED_COLUMNS)


def default_comparison(versions: DataFrame) -> tuple[str, str]:
    """(active version, most recently deployed retired version) from the registry."""
    a = sc.resolve_version(versions, None)
    row = (
        versions.where((F.col("status") == "retired") & (F.col("model_version") != a))
        .orderBy(F.col("deployed_at").desc(), F.col("model_version").desc())
        .select("model_version")
        .first()
    )
    if row is None:
        raise sc.ModelError("no retired version to compare with")
    return a, row["model_version"]


def compare_model_versions(
    spark: SparkSession, tables_dir: str, version_a: str | None = None, version_b: str | None = None
) -> DataFrame:
    """Score every capture under two versions in one pass and summarise the differences."""
    versions = table(spark, tables_dir, "model_versions")
    if version_a is None or version_b is None:
        da, db = default_comparison(versions)
        version_a, version_b = version_a or da, version_b or db
    ma = _model(spark, tables_dir, version_a)
    mb = _model(spark, tables_dir, version_b)
    feats = req.encode_features(captures(spark, tables_dir), ["capture_id"])
    first = sc.flag(sc.score(feats, ma, ["capture_id", *FEATURES]), ma.flag_threshold).select(
        "capture_id", *FEATURES, F.col("fraud_probability").alias("p_a"), F.col("fraud_flag").alias("f_a")
    )
    both = sc.flag(sc.score(first, mb, ["capture_id", "p_a", "f_a"]), mb.flag_threshold)
    diff = F.abs(F.col("p_a") - F.col("fraud_probability"))
    return both.agg(
        F.count("*").alias("rows"),
        F.avg(diff).alias("mean_abs_diff"),
        F.count_if(F.col("f_a")).alias("flagged_a"),
        F.count_if(F.col("fraud_flag")).alias("flagged_b"),
        F.count_if(F.col("f_a") != F.col("fraud_flag")).alias("flips"),
        F.max(diff).alias("max_abs_diff"),
    ).select(
        F.lit(version_a).alias("version_a"), F.lit(version_b).alias("version_b"),
        "rows", "mean_abs_diff", "flagged_a", "flagged_b", "flips", "max_abs_diff",
    )


def save_model(
    spark: SparkSession, tables_dir: str, source_version: str | None = None, new_version: str | None = None
) -> DataFrame:
    """Store a copy of a version (default: the active one) under a new name and return its rows.

    The store takes over the given tables when it is first used. From then on
    versions are only added; a name that is taken is refused.
    """
    nodes = table(spark, tables_dir, "model_nodes")
    versions = table(spark, tables_dir, "model_versions")
    source = sc.resolve_version(versions, source_version)
    store = model_store(spark, tables_dir)
    seed_store(spark, nodes, versions, store)
    new_version = new_version or free_name(spark, store, f"{source}-copy")
    settings = sc.model_settings(versions, source).first()
    rows = nodes.where(F.col("model_version") == source).dropDuplicates(["model_version", "tree_id", "node_id"])
    return store_model(spark, rows, new_version, settings["base_margin"], settings["flag_threshold"], store)


def rollback_model(spark: SparkSession, tables_dir: str, withdrawn: str | None = None, target: str | None = None) -> DataFrame:
    """Make an older version active again, and rescore every capture that the withdrawn version served.

    By default the given registry's active version is withdrawn for the retired one deployed last. The target is
    checked first; if it isn't stored or is malformed, the job fails and changes nothing. Stored versions are kept,
    so that rolling back again restores the former scores. ``change`` says whether the target raises or clears a flag.
    """
    versions = table(spark, tables_dir, "model_versions")
    if withdrawn is None or target is None:
        active, older = default_comparison(versions)
        withdrawn, target = withdrawn or active, target or older
    store = model_store(spark, tables_dir)
    seed_store(spark, table(spark, tables_dir, "model_nodes"), versions, store)
    activate(spark, store, target)
    model = sc.read_model(*read_store(spark, store), target)
    served = captures(spark, tables_dir).where(F.col("model_version") == withdrawn)
    old = served.select("*", F.col("fraud_probability").alias("old_probability"), F.col("fraud_flag").alias("old_flag"))
    keep = ["capture_id", "old_probability", "old_flag"]
    scored = sc.flag(sc.score(req.encode_features(old, keep), model, keep), model.flag_threshold)
    change = F.when(F.col("fraud_flag") & ~F.col("old_flag"), "raised").when(~F.col("fraud_flag") & F.col("old_flag"), "cleared").otherwise("none")
    return scored.select(*keep, F.col("fraud_probability").alias("new_probability"), F.col("fraud_flag").alias("new_flag"), change.alias("change"), "model_version")
