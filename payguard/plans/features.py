"""Encoder reports: every distinct raw value with its model code, and feature tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from payguard.functions import encoders as enc
from payguard.operators.requests import encode_features as encode_request_features
from payguard.plans.common import captures, table, transactions


def _distinct(spark: SparkSession, tables_dir: str, name: str, column: str) -> DataFrame:
    return table(spark, tables_dir, name).select(column).distinct()


def encode_gender(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each distinct changelog gender text with its code: male 1, female 2, other 0."""
    return _distinct(spark, tables_dir, "profile_changes", "gender").select(
        "gender", enc.encode_gender("gender").alias("gender_code")
    )


def _enum_report(values: DataFrame, column: str, code_name: str, encoder) -> DataFrame:
    code, known = encoder(column)
    return values.select(column, code.alias(code_name), known.alias("known"))


def encode_subscription(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each distinct subscription text with its code and whether it is known."""
    return _enum_report(
        _distinct(spark, tables_dir, "profile_changes", "subscription_type"),
        "subscription_type",
        "subscription_type_code",
        enc.encode_subscription,
    )


def encode_income(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each distinct income bracket text with its code and whether it is known."""
    return _enum_report(
        _distinct(spark, tables_dir, "profile_changes", "income_bracket"),
        "income_bracket",
        "income_bracket_code",
        enc.encode_income,
    )


def encode_channel(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each distinct channel text with its code and whether it is known."""
    return _enum_report(
        _distinct(spark, tables_dir, "payment_events", "channel_type"),
        "channel_type",
        "channel_type_code",
        enc.encode_channel,
    )


def encode_location(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each distinct changelog location text with its integer code, if it has one."""
    return _distinct(spark, tables_dir, "profile_changes", "location").select(
        "location", enc.encode_location("location").alias("location_code")
    )


def encode_event_time(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Event time of each transaction as fractional epoch seconds."""
    tx = transactions(spark, tables_dir)
    return tx.select("transaction_id", enc.event_seconds("event_created_at_ts", tx.schema["event_created_at_ts"].dataType).alias("event_seconds"))


def encode_numeric(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Age, tenure and value of each capture as 32-bit floats, NaN as null."""
    return captures(spark, tables_dir).select(
        "capture_id",
        enc.encode_numeric(F.col("age")).alias("age"),
        enc.encode_numeric(F.col("tenure_months")).alias("tenure_months"),
        enc.encode_numeric(F.col("transaction_value")).alias("transaction_value"),
    )


def encode_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The nine model features of every captured request, in model order."""
    return encode_request_features(captures(spark, tables_dir), ["capture_id"])
