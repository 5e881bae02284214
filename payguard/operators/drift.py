"""Distribution drift between baseline and current captures: PSI, KS and deciles."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from payguard.functions.text import utc_date
from payguard.operators.distribution import cumulative, exact_quantiles
from payguard.operators.quality import DECILES, long_form

PSI_NUMERIC = ["age", "tenure_months", "transaction_value"]
PSI_CATEGORICAL = ["gender", "subscription_type", "income_bracket", "channel_type"]
KS_FEATURES = ["age", "tenure_months", "transaction_value", "fraud_probability"]
SHARE_FLOOR = 1e-6


def _bins(df: DataFrame, edges: DataFrame, group: list[str] | None = None) -> DataFrame:
    """(group..., feature, bin) per row and PSI feature; bin is a null-safe text key."""
    group = group or []
    items = [F.struct(F.lit(f).alias("feature"), F.col(f).cast("double").alias("num"), F.lit(None).cast("string").alias("txt")) for f in PSI_NUMERIC]
    items += [F.struct(F.lit(f).alias("feature"), F.lit(None).cast("double").alias("num"), F.col(f).alias("txt")) for f in PSI_CATEGORICAL]
    lf = df.select(*group, F.explode(F.array(*items)).alias("_f")).select(*group, "_f.*")
    lf = lf.join(F.broadcast(edges), "feature", "left")
    numeric_bin = F.concat(F.lit("#"), F.size(F.filter(F.col("edges"), lambda e: e < F.col("num"))).cast("string"))
    key = (
        F.when(F.col("feature").isin(PSI_NUMERIC), F.when(F.col("num").isNull(), F.lit(None)).otherwise(numeric_bin))
        .otherwise(F.concat(F.lit("="), F.col("txt")))
    )
    return lf.select(*group, "feature", F.coalesce(key, F.lit("null")).alias("bin"))


def psi_drift(baseline: DataFrame, current: DataFrame, group: list[str] | None = None) -> DataFrame:
    """Population stability index per feature (and current group), with ok, investigate or alarm.

    With ``group``, each group of current rows (a day, say) is compared with
    the whole baseline.
    """
    group = group or []
    numeric = long_form(baseline).where(F.col("feature").isin(PSI_NUMERIC))
    edges = exact_quantiles(numeric, ["feature"], "num", DECILES).select("feature", F.array_distinct("quantiles").alias("edges"))
    nb = baseline.agg(F.count("*").alias("_nb"))
    b = _bins(baseline, edges).groupBy("feature", "bin").agg(F.count("*").alias("_b"))
    c = _bins(current, edges, group).groupBy(*group, "feature", "bin").agg(F.count("*").alias("_c"))
    nc = current.groupBy(*group).agg(F.count("*").alias("_nc"))
    if group:
        b = b.crossJoin(F.broadcast(nc.select(*group)))
    j = b.join(c, [*group, "feature", "bin"], "full_outer").crossJoin(F.broadcast(nb))
    j = j.join(F.broadcast(nc), group) if group else j.crossJoin(F.broadcast(nc))
    bs = F.greatest(F.try_divide(F.coalesce(F.col("_b"), F.lit(0)), F.col("_nb")), F.lit(SHARE_FLOOR))
    cs = F.greatest(F.try_divide(F.coalesce(F.col("_c"), F.lit(0)), F.col("_nc")), F.lit(SHARE_FLOOR))
    psi = j.groupBy(*group, "feature").agg(F.sum((cs - bs) * F.log(cs / bs)).alias("psi"))
    status = F.when(F.col("psi") > 0.2, "alarm").when(F.col("psi") >= 0.1, "investigate").otherwise("ok")
    return psi.withColumn("status", status)


def ks_drift(baseline: DataFrame, current: DataFrame, threshold: float = 0.1) -> DataFrame:
    """Largest gap between the baseline and current empirical CDFs, per numeric feature."""
    def long(df: DataFrame, b: int) -> DataFrame:
        items = [F.struct(F.lit(f).alias("feature"), F.col(f).cast("double").alias("v")) for f in KS_FEATURES]
        return df.select(F.explode(F.array(*items)).alias("_f")).select(
            "_f.feature", "_f.v", F.lit(b).alias("_b"), F.lit(1 - b).alias("_c")
        )

    both = long(baseline, 1).unionByName(long(current, 0))
    cum = cumulative(both, ["feature"], "v", ["_b", "_c"])
    n = both.where(F.col("v").isNotNull()).groupBy("feature").agg(
        F.sum("_b").alias("n_baseline"), F.sum("_c").alias("n_current")
    )
    gaps = cum.join(F.broadcast(n), "feature").select(
        "feature",
        F.abs(F.try_divide(F.col("_b_below") + F.col("_b"), F.col("n_baseline")) - F.try_divide(F.col("_c_below") + F.col("_c"), F.col("n_current"))).alias("gap"),
        "n_baseline",
        "n_current",
    )
    ks = gaps.groupBy("feature").agg(F.max("gap").alias("ks"))
    names = baseline.sparkSession.createDataFrame([(f,) for f in KS_FEATURES], "feature string")
    out = names.join(n, "feature", "left").join(ks, "feature", "left").select(
        "feature",
        F.coalesce("n_baseline", F.lit(0)).cast("bigint").alias("n_baseline"),
        F.coalesce("n_current", F.lit(0)).cast("bigint").alias("n_current"),
        F.when((F.col("n_baseline") > 0) & (F.col("n_current") > 0), F.col("ks")).alias("ks"),
    )
    return out.withColumn("drifted", F.coalesce(F.col("ks") > F.lit(threshold), F.lit(False)))


def approx_value_deciles(transactions: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Per UTC event date: exact count and approximate deciles of transaction value.

    ``percentile_approx`` keeps a bounded sketch per group and merges sketches
    map-side, so no day's values are gathered in one place; its rank error is
    at most n / accuracy.
    """
    v = F.col("transaction_value")
    ok = transactions.where(F.col("event_created_at_ts").isNotNull() & v.isNotNull() & ~F.isnan(v))
    return ok.groupBy(utc_date(F.col("event_created_at_ts")).alias("day")).agg(
        F.count("*").alias("n"),
        F.percentile_approx(v, [k / 10 for k in range(1, 10)], accuracy).alias("deciles"),
    )
