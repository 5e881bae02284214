"""Feature encoders as Column expressions.

Each encoder maps a raw request field to the model's code for it. Missing
input stays missing (null), so the trees can route it down their default
branch. Enumerations fold case and surrounding white space before matching;
a value that still does not match gets a null code and ``known`` false.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, NumericType, StringType, TimestampType

from payguard.config import CHANNEL_CODES, GENDER_CODES, INCOME_CODES, SUBSCRIPTION_CODES
from payguard.functions.text import grouped_integer, ustrip


def _as_col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _lookup(key: Column, mapping: dict[str, int]) -> Column:
    out = None
    for text, code in mapping.items():
        out = F.when(key == text, F.lit(float(code))) if out is None else out.when(key == text, F.lit(float(code)))
    return out.cast("float")


def encode_gender(c: Column | str) -> Column:
    """male 1, female 2, any other text 0 (empty included), null stays null."""
    c = _as_col(c)
    key = F.lower(ustrip(c))
    known = _lookup(key, GENDER_CODES)
    return F.when(c.isNull(), F.lit(None).cast("float")).otherwise(F.coalesce(known, F.lit(0.0).cast("float")))


def encode_enum(c: Column | str, mapping: dict[str, int]) -> tuple[Column, Column]:
    """(code, known) of an upper-cased enumeration; null input is known."""
    c = _as_col(c)
    code = _lookup(F.upper(ustrip(c)), mapping)
    known = c.isNull() | code.isNotNull()
    return code, known


def encode_subscription(c: Column | str) -> tuple[Column, Column]:
    """FREE 0, STANDARD 1, PREMIUM 2."""
    return encode_enum(c, SUBSCRIPTION_CODES)


def encode_income(c: Column | str) -> tuple[Column, Column]:
    """LOW 0, MED 1, HIGH 2."""
    return encode_enum(c, INCOME_CODES)


def encode_channel(c: Column | str) -> tuple[Column, Column]:
    """ONLINE 0, IN-STORE 1."""
    return encode_enum(c, CHANNEL_CODES)


def encode_location(c: Column | str) -> Column:
    """An integer string (sign and underscore groups allowed) as its value, else null."""
    return grouped_integer(_as_col(c), "float")


def event_seconds(c: Column | str, data_type: DataType | None = None) -> Column:
    """Epoch seconds of an event time; a number is taken as epoch seconds already.

    Timestamps are converted from their microsecond count, so no time zone
    applies. Text is tried as a number first, then as a timestamp.
    """
    c = _as_col(c)
    if isinstance(data_type, TimestampType):
        return F.unix_micros(c) / F.lit(1_000_000.0)
    if isinstance(data_type, StringType):
        as_number = c.try_cast("double")
        return F.coalesce(as_number, F.unix_micros(c.try_cast("timestamp")) / F.lit(1_000_000.0))
    if isinstance(data_type, NumericType):
        return c.cast("double")
    return F.unix_micros(c) / F.lit(1_000_000.0)


def encode_numeric(c: Column | str) -> Column:
    """Nearest 32-bit float; null and NaN become null."""
    c = _as_col(c).cast("double")
    return F.when(F.isnan(c), F.lit(None)).otherwise(c).cast("float")
