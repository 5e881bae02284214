"""Text and time helpers as native Column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters that count as white space when stripping text: the set for which
# Python's str.isspace() holds (ASCII controls 0x09-0x0D and 0x1C-0x1F, space,
# NEL, no-break space, Ogham space, the U+2000 block spaces, line and paragraph
# separators, narrow and medium spaces, ideographic space).
WHITESPACE_CLASS = (
    "[\\x{9}-\\x{D}\\x{1C}-\\x{20}\\x{85}\\x{A0}\\x{1680}\\x{2000}-\\x{200A}"
    "\\x{2028}\\x{2029}\\x{202F}\\x{205F}\\x{3000}]"
)
STRIP_PATTERN = f"^{WHITESPACE_CLASS}+|{WHITESPACE_CLASS}+$"

# An integer written in ASCII digits with an optional sign; digit groups may be
# joined by single underscores.
GROUPED_INTEGER_PATTERN = "^[+-]?[0-9]+(_[0-9]+)*\\z"
# An integer written in ASCII digits with an optional sign.
PLAIN_INTEGER_PATTERN = "^[+-]?[0-9]+\\z"
# A decimal number: optional sign, digits with an optional fraction, optional
# exponent.
DECIMAL_PATTERN = "^[+-]?([0-9]+\\.?[0-9]*|\\.[0-9]+)([eE][+-]?[0-9]+)?\\z"


def ustrip(col: Column) -> Column:
    """Remove surrounding Unicode white space, as Python's str.strip()."""
    return F.regexp_replace(col, STRIP_PATTERN, "")


def grouped_integer(col: Column, to: str = "bigint") -> Column:
    """Stripped text as an integer when it is a (grouped) integer string, else null."""
    s = ustrip(col)
    return F.when(s.rlike(GROUPED_INTEGER_PATTERN), F.regexp_replace(s, "_", "").try_cast(to))


def epoch_micros(ts: Column) -> Column:
    return F.unix_micros(ts)


def utc_date(ts: Column) -> Column:
    """UTC calendar date of a timestamp, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(86_400_000_000)).cast("int"))


def floor_to(ts: Column, width_us: int) -> Column:
    """Start of the epoch-aligned interval of ``width_us`` holding ``ts``."""
    us = F.unix_micros(ts)
    return F.timestamp_micros(us - F.pmod(us, F.lit(width_us)))
