"""Infrastructure alarms over the request log and the dead-letter queue.

Runs of consecutive breaching minutes or windows are found with equi-joins
on shifted period keys, so no window spans the whole log in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from payguard.config import DAY_US

MINUTE_US = 60_000_000


def _period(col: str, width_us: int) -> F.Column:
    us = F.unix_micros(col)
    return F.timestamp_micros(us - F.pmod(us, F.lit(width_us)))


def _run_alarm(df: DataFrame, key: str, flag: str, width_us: int, length: int) -> F.Column:
    """Adds ``_run``: the period and the ``length - 1`` before it all exist with ``flag`` true."""
    out = df
    for i in range(1, length):
        prev = df.select(
            F.timestamp_micros(F.unix_micros(key) + F.lit(i * width_us)).alias(key), F.col(flag).alias(f"_p{i}")
        )
        out = out.join(prev, key, "left")
    cond = F.col(flag)
    for i in range(1, length):
        cond = cond & F.coalesce(F.col(f"_p{i}"), F.lit(False))
    return out.withColumn("_run", cond).drop(*[f"_p{i}" for i in range(1, length)])


def latency_alarm(requests: DataFrame, threshold_ms: float = 500.0, run: int = 3) -> DataFrame:
    """Per minute: requests with a latency, exact p99, breach, and the run alarm."""
    r = requests.where(F.col("latency_ms").isNotNull())
    per = r.groupBy(_period("requested_at", MINUTE_US).alias("minute_start")).agg(
        F.count("*").alias("requests"),
        F.expr("percentile_disc(0.99) WITHIN GROUP (ORDER BY latency_ms)").alias("p99_ms"),
    ).withColumn("breach", F.col("p99_ms") > F.lit(threshold_ms))
    return _run_alarm(per, "minute_start", "breach", MINUTE_US, run).select(
        "minute_start", "requests", "p99_ms", "breach", F.col("_run").alias("alarm")
    )


def error_alarm(requests: DataFrame, limit: int = 5) -> DataFrame:
    """Per minute with server errors (5xx): their count and whether it exceeds the limit."""
    errs = requests.where((F.col("status_code") >= 500) & (F.col("status_code") <= 599))
    return errs.groupBy(_period("requested_at", MINUTE_US).alias("minute_start")).agg(
        F.count("*").alias("errors")
    ).withColumn("alarm", F.col("errors") > F.lit(limit))


def volume_drop_alarm(requests: DataFrame, floor: int, width_us: int = 5 * MINUTE_US, run: int = 3) -> DataFrame:
    """Every window from the first to the last request, empty ones included, with run alarms."""
    counts = requests.groupBy(_period("requested_at", width_us).alias("window_start")).agg(F.count("*").alias("_n"))
    span = counts.agg(F.unix_micros(F.min("window_start")).alias("_lo"), F.unix_micros(F.max("window_start")).alias("_hi"))
    # The spine has one row per window of the log's span; it is cut into
    # day-long pieces so that no single task expands the whole span.
    days = span.select(F.explode(F.sequence(F.col("_lo") - F.pmod(F.col("_lo"), F.lit(DAY_US)), F.col("_hi"), F.lit(DAY_US))).alias("_d"), "_lo", "_hi")
    spine = days.repartition("_d").select(
        F.explode(
            F.sequence(
                F.greatest(F.col("_d"), F.col("_lo")),
                F.least(F.col("_d") + F.lit(DAY_US - width_us), F.col("_hi")),
                F.lit(width_us),
            )
        ).alias("_w")
    ).select(F.timestamp_micros("_w").alias("window_start"))
    full = spine.join(counts, "window_start", "left").select(
        "window_start", F.coalesce("_n", F.lit(0)).alias("requests")
    ).withColumn("low", F.col("requests") < F.lit(floor))
    return _run_alarm(full, "window_start", "low", width_us, run).select(
        "window_start", "requests", "low", F.col("_run").alias("alarm")
    )


def _running_total(minutes: DataFrame, column: str, name: str) -> DataFrame:
    """minutes with the total of ``column`` over all minutes up to each one.

    Minutes are ordered within their day. Earlier days come in through one row for each day.
    """
    day = F.floor(F.col("minute") / F.lit(DAY_US))
    days = minutes.groupBy(day.alias("_day")).agg(F.sum(column).alias("_total"))
    earlier = days.select("_day", F.sum("_total").over(Window.orderBy("_day").rowsBetween(Window.unboundedPreceding, -1)).alias("_before"))
    within = F.sum(column).over(Window.partitionBy("_day").orderBy("minute"))
    return minutes.withColumn("_day", day).join(earlier, "_day").withColumn(name, F.coalesce("_before", F.lit(0)) + within).drop("_day", "_before")


def dead_letter_alarm(routed: DataFrame, retention_days: int = 14) -> DataFrame:
    """Runs of minutes during which the dead-letter queue held a message.

    A dead letter enters at its last attempt and leaves ``retention_days``
    later. Changes of depth are ordered within their minute; after that only
    one row for each minute with a change is left. Depth is constant between such minutes, so a run
    goes on until a minute begins or ends with an empty queue.
    """
    dead = routed.where(F.col("status") == "dead_letter").select(F.unix_micros("last_attempt_at").alias("at"))
    leaving = (F.col("at") + F.lit(retention_days * DAY_US)).alias("at")
    changes = dead.select(F.inline(F.array(F.struct("at", F.lit(1).alias("change")), F.struct(leaving, F.lit(-1).alias("change")))))
    minute = F.col("at") - F.pmod("at", F.lit(MINUTE_US))
    instants = changes.groupBy("at").agg(F.sum("change").alias("change")).withColumn("minute", minute)
    instants = instants.withColumn("depth", F.sum("change").over(Window.partitionBy("minute").orderBy("at")))
    # The depth before the first change counts only if the minute doesn't begin with that change.
    peak = F.greatest(F.max("depth"), F.when(F.min("at") > F.col("minute"), 0))
    minutes = instants.groupBy("minute").agg(F.sum("change").alias("change"), peak.alias("peak"))
    minutes = _running_total(minutes, "change", "after").select(
        "minute", (F.col("after") - F.col("change")).alias("before"), (F.col("after") - F.col("change") + F.col("peak")).alias("depth"))
    previous = minutes.select((F.col("minute") + MINUTE_US).alias("minute"), (F.col("depth") > 0).alias("adjacent"))
    begins = (F.col("depth") > 0) & (F.col("before") == 0) & ~F.coalesce("adjacent", F.lit(False))
    minutes = minutes.join(previous, "minute", "left").withColumn("begins", begins.cast("int"))
    end = F.when(F.col("depth") > 0, F.col("minute") + MINUTE_US).otherwise(F.col("minute"))
    return _running_total(minutes, "begins", "run").groupBy("run").agg(
        F.timestamp_micros(F.min("minute")).alias("alarm_start"), F.timestamp_micros(F.max(end)).alias("alarm_end"), F.max("depth").cast("bigint").alias("max_depth")
    ).drop("run")


def approx_latency_percentiles(requests: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Per minute: exact request count and approximate p50, p95 and p99 latency."""
    r = requests.where(F.col("latency_ms").isNotNull())
    q = F.percentile_approx("latency_ms", [0.5, 0.95, 0.99], accuracy)
    return r.groupBy(_period("requested_at", MINUTE_US).alias("minute_start")).agg(
        F.count("*").alias("requests"), q.alias("_q")
    ).select("minute_start", "requests", F.col("_q")[0].alias("p50_ms"), F.col("_q")[1].alias("p95_ms"), F.col("_q")[2].alias("p99_ms"))
