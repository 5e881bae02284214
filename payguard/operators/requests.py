"""Scoring requests: projection, validation and feature encoding.

Validation is stricter than encoding. Enumerations must match exactly before
the encoders fold case; integer fields arrive as text from the changelog and
must be plain integer strings within range.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from payguard.config import CHANNEL_CODES, DEMOGRAPHIC_FIELDS, INCOME_CODES, SUBSCRIPTION_CODES
from payguard.functions.encoders import (
    encode_channel,
    encode_gender,
    encode_income,
    encode_location,
    encode_numeric,
    encode_subscription,
    event_seconds,
)
from payguard.functions.text import PLAIN_INTEGER_PATTERN, ustrip

REQUEST_COLUMNS = [
    "transaction_id",
    "customer_id",
    *DEMOGRAPHIC_FIELDS,
    "event_created_at_ts",
    "transaction_value",
    "channel_type",
]

VALIDATION_ORDER = [
    "customer_id",
    "age",
    "subscription_type",
    "tenure_months",
    "income_bracket",
    "transaction_value",
    "channel_type",
]


def build_requests(enriched: DataFrame) -> DataFrame:
    """The ten request fields of each enriched transaction, values untouched."""
    return enriched.select(*REQUEST_COLUMNS)


def _integer_value(c: F.Column) -> F.Column:
    """Integer of a field that may be text (stripped, plain digits) or a number."""
    s = ustrip(c.cast("string"))
    return F.when(s.rlike(PLAIN_INTEGER_PATTERN), s.try_cast("int"))


def validation_checks(df: DataFrame) -> dict[str, F.Column]:
    """Per field, a Column that is true when the field fails its rule."""
    def integer_check(name: str, low: int, high: int | None) -> F.Column:
        c = F.col(name)
        if isinstance(df.schema[name].dataType, StringType):
            v = _integer_value(c)
        else:
            v = c.cast("int")
        ok = v.isNotNull() & (v >= low)
        if high is not None:
            ok = ok & (v <= high)
        return c.isNotNull() & ~F.coalesce(ok, F.lit(False))

    def enum_check(name: str, allowed: dict[str, int]) -> F.Column:
        c = F.col(name)
        return c.isNotNull() & ~c.isin(list(allowed))

    value = F.col("transaction_value").cast("double")
    return {
        "customer_id": F.col("customer_id").isNull(),
        "age": integer_check("age", 0, 120),
        "subscription_type": enum_check("subscription_type", SUBSCRIPTION_CODES),
        "tenure_months": integer_check("tenure_months", 0, None),
        "income_bracket": enum_check("income_bracket", INCOME_CODES),
        "transaction_value": value.isNotNull() & (F.isnan(value) | (value < 0)),
        "channel_type": enum_check("channel_type", CHANNEL_CODES),
    }


def with_validation(requests: DataFrame) -> DataFrame:
    """Requests plus ``valid`` and ``errors``, the failing fields in request order."""
    checks = validation_checks(requests)
    errors = F.filter(
        F.array(*[F.when(checks[name], F.lit(name)) for name in VALIDATION_ORDER]), lambda x: x.isNotNull()
    )
    return requests.withColumn("errors", errors).withColumn("valid", F.size("errors") == 0)


def validate_requests(requests: DataFrame) -> DataFrame:
    return with_validation(requests).select("transaction_id", "valid", "errors")


def typed_request(validated: DataFrame) -> DataFrame:
    """Valid requests with age and tenure_months as their integers."""
    return validated.withColumn("age", _integer_value(F.col("age"))).withColumn(
        "tenure_months", _integer_value(F.col("tenure_months"))
    )


def feature_columns(df: DataFrame) -> list[F.Column]:
    """The nine model features, in model order, as 32-bit floats."""
    sub, _ = encode_subscription("subscription_type")
    inc, _ = encode_income("income_bracket")
    chan, _ = encode_channel("channel_type")
    ts_type = df.schema["event_created_at_ts"].dataType
    return [
        encode_numeric(F.col("age")).alias("age"),
        encode_gender("gender").alias("gender_code"),
        encode_location("location").alias("location"),
        sub.alias("subscription_type_code"),
        encode_numeric(F.col("tenure_months")).alias("tenure_months"),
        inc.alias("income_bracket_code"),
        encode_numeric(event_seconds("event_created_at_ts", ts_type)).alias("event_created_at_ts"),
        encode_numeric(F.col("transaction_value")).alias("transaction_value"),
        chan.alias("channel_code"),
    ]


def encode_features(requests: DataFrame, keep: list[str]) -> DataFrame:
    """Columns ``keep`` followed by the nine features."""
    return requests.select(*keep, *feature_columns(requests))
