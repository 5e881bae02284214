"""Business and fairness monitors over the capture archive."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from payguard.config import DAY_US
from payguard.functions.encoders import encode_gender
from payguard.functions.text import utc_date


def band_status(rate: F.Column, low: float, high: float) -> F.Column:
    return F.when(rate < F.lit(low), "low").when(rate > F.lit(high), "high").otherwise("ok")


def flag_rate_monitor(
    captures: DataFrame, period_us: int = DAY_US, low: float = 0.005, high: float = 0.05
) -> DataFrame:
    """Flag rate per UTC-aligned period, labelled low, high or ok against the band."""
    us = F.unix_micros("captured_at")
    start = F.timestamp_micros(us - F.pmod(us, F.lit(period_us)))
    return (
        captures.groupBy(start.alias("period_start"))
        .agg(F.count("*").alias("captures"), F.count_if(F.col("fraud_flag")).alias("flagged"))
        .withColumn("flag_rate", F.col("flagged") / F.col("captures"))
        .withColumn("status", band_status(F.col("flag_rate"), low, high))
    )


def rolling_score_mean(captures: DataFrame, baseline: DataFrame, days: int = 7) -> DataFrame:
    """Mean probability over each trailing seven dates, against the baseline mean.

    Daily sums are tiny (one row per date), so the trailing frame runs over
    them rather than over captures.
    """
    daily = captures.groupBy(utc_date(F.col("captured_at")).alias("day")).agg(
        F.count("*").alias("_n"), F.sum(F.col("fraud_probability").cast("decimal(38,12)")).alias("_s")
    )
    dn = F.unix_date("day")
    w = Window.orderBy(dn).rangeBetween(-(days - 1), 0)
    base = baseline.agg(F.avg("fraud_probability").alias("baseline_mean"))
    return (
        daily.select("day", F.sum("_n").over(w).alias("captures_7d"), F.sum("_s").over(w).alias("_s7"))
        .crossJoin(F.broadcast(base))
        .select(
            "day",
            "captures_7d",
            (F.col("_s7").cast("double") / F.col("captures_7d")).alias("mean_7d"),
            "baseline_mean",
        )
        .withColumn("shift", F.col("mean_7d") - F.col("baseline_mean"))
    )


def gender_group() -> F.Column:
    code = encode_gender("gender")
    return (
        F.when(code.isNull(), "missing").when(code == 1, "male").when(code == 2, "female").otherwise("other")
    )


def group_counts(captures: DataFrame) -> DataFrame:
    """Per gender group: captures and flagged captures, with overall totals."""
    g = captures.groupBy(gender_group().alias("group")).agg(
        F.count("*").alias("n_d"), F.count_if(F.col("fraud_flag")).alias("f_d")
    )
    tot = g.agg(F.sum("n_d").alias("_n"), F.sum("f_d").alias("_f"))
    return g.crossJoin(F.broadcast(tot)).select(
        "group", "n_d", "f_d", (F.col("_n") - F.col("n_d")).alias("n_a"), (F.col("_f") - F.col("f_d")).alias("f_a")
    )


def imbalance(counts: DataFrame) -> DataFrame:
    return counts.select(
        "group", "n_d", "n_a", ((F.col("n_a") - F.col("n_d")) / (F.col("n_a") + F.col("n_d"))).alias("ci")
    )


def bias_metrics(counts: DataFrame) -> DataFrame:
    q_d = F.col("f_d") / F.col("n_d")
    q_a = F.when(F.col("n_a") > 0, F.col("f_a") / F.col("n_a"))
    out = counts.select("group", q_d.alias("q_d"), q_a.alias("q_a"))
    dppl = F.col("q_a") - F.col("q_d")
    di = F.when(F.col("q_a") != 0, F.col("q_d") / F.col("q_a"))
    out = out.select("group", "q_d", "q_a", dppl.alias("dppl"), di.alias("di"), F.abs(dppl).alias("tvd"))
    alarm = F.coalesce((F.col("dppl") <= -0.1) | (F.col("dppl") >= 0.1) | (F.col("di") < 0.8), F.lit(False))
    return out.withColumn(
        "alarm", F.when(F.col("q_a").isNull(), F.lit(False)).otherwise(alarm)
    )


def group_imbalance(captures: DataFrame) -> DataFrame:
    return imbalance(group_counts(captures))


def prediction_bias(captures: DataFrame) -> DataFrame:
    return bias_metrics(group_counts(captures))


def bias_confidence_intervals(
    captures: DataFrame, replicates: int = 1000, seed: int = 42, level: float = 0.95
) -> DataFrame:
    """Bootstrap intervals of ci, dppl and di per gender group.

    Each replicate reweights every capture by a Poisson(1) count drawn from a
    seeded hash of (seed, replicate, capture_id) - the standard Poisson
    bootstrap, which needs no global resampling. Captures are first reduced
    to per-(group, flag) counts, and since a sum of Poisson(1) draws over k
    rows is Poisson(k), each replicate draws one Poisson count per
    (group, flag) cell instead of one per capture. The work per replicate is
    then constant, whatever the data size, and the draws stay exact.
    """
    cells = captures.groupBy(gender_group().alias("group"), F.col("fraud_flag").cast("int").alias("flag")).agg(
        F.count("*").alias("k")
    )
    reps = captures.sparkSession.range(replicates).withColumnRenamed("id", "rep")
    drawn = cells.crossJoin(F.broadcast(reps)).withColumn(
        "w", _poisson(F.col("k"), F.lit(seed), F.col("rep"), F.col("group"), F.col("flag"))
    )
    per = drawn.groupBy("rep", "group").agg(
        F.sum("w").alias("n_d"), F.sum(F.when(F.col("flag") == 1, F.col("w")).otherwise(0)).alias("f_d")
    )
    tot = per.groupBy("rep").agg(F.sum("n_d").alias("_n"), F.sum("f_d").alias("_f"))
    rc = per.join(tot, "rep").select(
        "rep", "group", "n_d", "f_d", (F.col("_n") - F.col("n_d")).alias("n_a"), (F.col("_f") - F.col("f_d")).alias("f_a")
    ).where(F.col("n_d") > 0)
    q_d = F.col("f_d") / F.col("n_d")
    q_a = F.when(F.col("n_a") > 0, F.col("f_a") / F.col("n_a"))
    metrics = rc.select(
        "group",
        ((F.col("n_a") - F.col("n_d")) / (F.col("n_a") + F.col("n_d"))).alias("ci"),
        (q_a - q_d).alias("dppl"),
        F.when(q_a != 0, q_d / q_a).alias("di"),
    )
    lo, hi = (1 - level) / 2, 1 - (1 - level) / 2
    long = metrics.select("group", F.explode(F.array(
        *[F.struct(F.lit(m).alias("metric"), F.col(m).alias("v")) for m in ("ci", "dppl", "di")]
    )).alias("m")).select("group", "m.metric", "m.v")
    bounds = long.groupBy("group", "metric").agg(
        F.percentile(F.col("v"), F.lit(lo)).alias("lower"), F.percentile(F.col("v"), F.lit(hi)).alias("upper")
    )
    full = group_counts(captures)
    est = imbalance(full).select("group", "ci").join(bias_metrics(full).select("group", "dppl", "di"), "group")
    est_long = est.select("group", F.explode(F.array(
        *[F.struct(F.lit(m).alias("metric"), F.col(m).alias("estimate")) for m in ("ci", "dppl", "di")]
    )).alias("e")).select("group", "e.metric", "e.estimate")
    alarm = (
        F.when(F.col("metric") == "dppl", (F.col("upper") <= -0.1) | (F.col("lower") >= 0.1))
        .when(F.col("metric") == "di", F.col("upper") < 0.8)
        .otherwise(F.lit(False))
    )
    return est_long.join(bounds, ["group", "metric"], "left").select(
        "group", "metric", "estimate", "lower", "upper", F.coalesce(alarm, F.lit(False)).alias("alarm")
    )


def _uniform(*parts: F.Column) -> F.Column:
    """A uniform in (0, 1) from a hash of the parts."""
    h = F.pmod(F.xxhash64(*parts), F.lit(1 << 53)).cast("double")
    return (h + F.lit(0.5)) / F.lit(float(1 << 53))


def _poisson(k: F.Column, *parts: F.Column) -> F.Column:
    """A Poisson(k) draw from hashed uniforms: normal approximation with
    continuity correction above 50, inversion by a bounded series below."""
    u1 = _uniform(*parts, F.lit(1))
    u2 = _uniform(*parts, F.lit(2))
    z = F.sqrt(F.lit(-2.0) * F.log(u1)) * F.cos(F.lit(2 * 3.141592653589793) * u2)
    normal = F.greatest(F.lit(0.0), F.floor(k + F.sqrt(k.cast("double")) * z + F.lit(0.5)))
    # Inversion for small k: count terms of the cumulative Poisson below u1.
    small = F.aggregate(
        F.sequence(F.lit(0), F.lit(120)),
        F.struct(F.exp(-k.cast("double")).alias("p"), F.exp(-k.cast("double")).alias("c"), F.lit(0).alias("x")),
        lambda acc, i: F.when(
            acc["c"] < u1,
            F.struct(
                (acc["p"] * k / (i + 1)).alias("p"),
                (acc["c"] + acc["p"] * k / (i + 1)).alias("c"),
                (acc["x"] + 1).alias("x"),
            ),
        ).otherwise(acc),
        lambda acc: acc["x"].cast("double"),
    )
    return F.when(k > 50, normal).otherwise(small).cast("bigint")
