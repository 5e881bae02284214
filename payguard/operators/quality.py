"""Data-quality baselines and checks over raw scoring requests.

Requests are unpivoted to (feature, value) rows once, so every statistic and
check is one grouped aggregate keyed by feature (and hour, for the hourly
monitor) rather than one job per feature.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from payguard.functions.text import DECIMAL_PATTERN, PLAIN_INTEGER_PATTERN
from payguard.operators.distribution import exact_quantiles

RAW_FEATURES = [
    "age",
    "gender",
    "location",
    "subscription_type",
    "tenure_months",
    "income_bracket",
    "event_created_at_ts",
    "transaction_value",
    "channel_type",
]
NUMERIC_FEATURES = ["age", "tenure_months", "event_created_at_ts", "transaction_value"]
INTEGRAL_FEATURES = ["age", "tenure_months"]
CATEGORY_FEATURES = ["channel_type", "gender", "income_bracket"]
RANGE_FEATURES = ["transaction_value", "age"]
DECILES = [k / 10 for k in range(1, 10)]


def long_form(captures: DataFrame, extra: list[str] | None = None) -> DataFrame:
    """One row per (capture, feature): numeric ``num`` or text ``txt`` value."""
    extra = extra or []
    items = []
    for f in RAW_FEATURES:
        if f in NUMERIC_FEATURES:
            items.append(F.struct(F.lit(f).alias("feature"), F.col(f).cast("double").alias("num"), F.lit(None).cast("string").alias("txt")))
        else:
            items.append(F.struct(F.lit(f).alias("feature"), F.lit(None).cast("double").alias("num"), F.col(f).alias("txt")))
    return captures.select(*extra, F.explode(F.array(*items)).alias("_f")).select(*extra, "_f.feature", "_f.num", "_f.txt")


def _present() -> F.Column:
    return F.col("num").isNotNull() | F.col("txt").isNotNull()


def baseline_statistics(baseline: DataFrame) -> DataFrame:
    """Per feature: count, missing, distinct, and for numeric features mean,
    sample stddev, min, max and exact deciles."""
    lf = long_form(baseline)
    stats = lf.groupBy("feature").agg(
        F.count_if(_present()).alias("count"),
        F.count_if(~_present()).alias("missing"),
        F.avg("num").alias("mean"),
        F.stddev_samp("num").alias("stddev"),
        F.min("num").alias("min"),
        F.max("num").alias("max"),
        F.count_distinct(F.coalesce(F.col("num").cast("string"), F.col("txt"))).alias("distinct"),
    )
    dec = exact_quantiles(lf.where(F.col("num").isNotNull()), ["feature"], "num", DECILES).select(
        "feature", F.col("quantiles").alias("deciles")
    )
    return stats.join(dec, "feature", "left").select(
        "feature", "count", "missing", "mean", "stddev", "min", "max", "deciles", "distinct"
    )


def baseline_constraints(baseline: DataFrame) -> DataFrame:
    """Per feature: completeness, inferred type, numeric range, allowed categories."""
    lf = long_form(baseline)
    f, txt = F.col("feature"), F.col("txt")
    agg = lf.groupBy("feature").agg(
        (F.count_if(_present()) / F.count("*")).alias("completeness"),
        F.count_if(txt.isNotNull() & ~txt.rlike(PLAIN_INTEGER_PATTERN)).alias("_not_int"),
        F.count_if(txt.isNotNull() & ~txt.rlike(DECIMAL_PATTERN)).alias("_not_dec"),
        F.min("num").alias("min"),
        F.max("num").alias("max"),
        F.array_sort(F.collect_set(F.when(f.isin(CATEGORY_FEATURES), txt))).alias("_cats"),
    )
    typ = (
        F.when(f.isin(INTEGRAL_FEATURES), "integral")
        .when(f.isin(NUMERIC_FEATURES), "fractional")
        .when(F.col("_not_int") == 0, "integral")
        .when(F.col("_not_dec") == 0, "fractional")
        .otherwise("string")
    )
    return agg.select(
        "feature",
        "completeness",
        typ.alias("type"),
        "min",
        "max",
        F.when(f.isin(CATEGORY_FEATURES), F.col("_cats")).alias("allowed"),
    )


def _mistyped(type_col: F.Column) -> F.Column:
    txt = F.col("txt")
    return (
        F.when(txt.isNull(), F.lit(False))
        .when(type_col == "integral", ~txt.rlike(PLAIN_INTEGER_PATTERN))
        .when(type_col == "fractional", ~txt.rlike(DECIMAL_PATTERN))
        .otherwise(F.lit(False))
    )


def _checked(current: DataFrame, constraints: DataFrame, group: list[str]) -> DataFrame:
    """Per group and feature: every check's measure, from one aggregate."""
    lf = long_form(current, group)
    allowed = constraints.select("feature", F.explode("allowed").alias("txt"), F.lit(True).alias("_seen"))
    c = constraints.select("feature", F.col("type").alias("_type"), F.col("min").alias("_min"), F.col("max").alias("_max"),
                           F.col("completeness").alias("_bcomp"), F.col("allowed").alias("_allowed"))
    rows = lf.join(F.broadcast(c), "feature").join(F.broadcast(allowed), ["feature", "txt"], "left")
    outside = F.col("num").isNotNull() & ((F.col("num") < F.col("_min")) | (F.col("num") > F.col("_max")))
    unseen = F.col("_allowed").isNotNull() & F.col("txt").isNotNull() & F.col("_seen").isNull()
    return rows.groupBy(*group, "feature").agg(
        F.first("_bcomp").alias("baseline_completeness"),
        F.first("_type").alias("baseline_type"),
        F.first("_min").alias("baseline_min"),
        F.first("_max").alias("baseline_max"),
        (F.count_if(_present()) / F.count("*")).alias("current_completeness"),
        F.count_if(_mistyped(F.col("_type"))).alias("mistyped"),
        F.count_if(outside).alias("outside"),
        F.count_if(unseen).alias("unseen"),
    )


def check_completeness(current: DataFrame, constraints: DataFrame) -> DataFrame:
    """Per feature: baseline and current non-null shares; violated when current is lower."""
    measured = _checked(current, constraints, [])
    base = constraints.select("feature", F.col("completeness").alias("baseline_completeness"))
    return base.join(measured.select("feature", "current_completeness"), "feature", "left").select(
        "feature", "baseline_completeness", "current_completeness",
        F.coalesce(F.col("current_completeness") < F.col("baseline_completeness"), F.lit(False)).alias("violated"),
    )


def check_types(current: DataFrame, constraints: DataFrame) -> DataFrame:
    """Per feature: current non-null values that do not fit the baseline type."""
    measured = _checked(current, constraints, []).select("feature", "mistyped")
    base = constraints.select("feature", F.col("type").alias("baseline_type"))
    return base.join(measured, "feature", "left").select(
        "feature", "baseline_type", F.coalesce("mistyped", F.lit(0)).cast("bigint").alias("mistyped")
    ).withColumn("violated", F.col("mistyped") > 0)


def check_ranges(current: DataFrame, constraints: DataFrame) -> DataFrame:
    """Current transaction values and ages outside the baseline range, bounds inside."""
    measured = _checked(current, constraints, []).select("feature", "outside")
    base = constraints.where(F.col("feature").isin(RANGE_FEATURES)).select(
        "feature", F.col("min").alias("baseline_min"), F.col("max").alias("baseline_max")
    )
    return base.join(measured, "feature", "left").select(
        "feature", "baseline_min", "baseline_max", F.coalesce("outside", F.lit(0)).cast("bigint").alias("outside")
    ).withColumn("violated", F.col("outside") > 0)


def check_categories(current: DataFrame, constraints: DataFrame) -> DataFrame:
    """Current channel, gender and income values never seen in the baseline, with row counts."""
    lf = long_form(current).where(F.col("feature").isin(CATEGORY_FEATURES) & F.col("txt").isNotNull())
    allowed = constraints.select("feature", F.explode("allowed").alias("txt"))
    return (
        lf.join(F.broadcast(allowed), ["feature", "txt"], "left_anti")
        .groupBy("feature", F.col("txt").alias("value"))
        .agg(F.count("*").alias("rows"))
    )


def hourly_data_quality(current: DataFrame, constraints: DataFrame) -> DataFrame:
    """One row per (hour, check, feature) violation, with the check's measure."""
    us = F.unix_micros("captured_at")
    hourly = current.withColumn("hour_start", F.timestamp_micros(us - F.pmod(us, F.lit(3_600_000_000))))
    m = _checked(hourly, constraints, ["hour_start"])
    checks = F.array(
        F.when(F.col("current_completeness") < F.col("baseline_completeness"),
               F.struct(F.lit("completeness").alias("check"), F.col("current_completeness").alias("observed"))),
        F.when(F.col("mistyped") > 0, F.struct(F.lit("type").alias("check"), F.col("mistyped").cast("double").alias("observed"))),
        F.when(F.col("feature").isin(RANGE_FEATURES) & (F.col("outside") > 0),
               F.struct(F.lit("range").alias("check"), F.col("outside").cast("double").alias("observed"))),
        F.when(F.col("unseen") > 0, F.struct(F.lit("category").alias("check"), F.col("unseen").cast("double").alias("observed"))),
    )
    return m.select("hour_start", "feature", F.explode(F.filter(checks, lambda x: x.isNotNull())).alias("v")).select(
        "hour_start", "v.check", "feature", "v.observed"
    )
