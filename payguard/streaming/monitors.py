"""Streaming monitors over the capture stream."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from payguard.operators.monitors import band_status


def hourly_flag_rate(captures: DataFrame, delay: str = "1 hour", low: float = 0.005, high: float = 0.05) -> DataFrame:
    """Hourly flag rate with a watermark; an hour is emitted once the watermark passes its end."""
    return (
        captures.withWatermark("captured_at", delay)
        .groupBy(F.window("captured_at", "1 hour"))
        .agg(F.count("*").alias("captures"), F.count_if(F.col("fraud_flag")).alias("flagged"))
        .select(
            F.col("window.start").alias("hour_start"),
            "captures",
            "flagged",
            (F.col("flagged") / F.col("captures")).alias("flag_rate"),
        )
        .withColumn("status", band_status(F.col("flag_rate"), low, high))
    )
