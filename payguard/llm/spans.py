"""Where patterns match in a text, as arrays of spans made with SQL functions only."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

SPANS = "array<struct<kind:int,start:int,end:int,match:string>>"
#: Spans without their text, which may be private: value is a hash of what counts of it.
PLACES = "array<struct<kind:int,start:int,end:int,value:string>>"


def matches(text: Column, kind: int, pattern: str, keep: Callable[[Column], Column] | None = None, only_if: Column | None = None) -> Column:
    """Spans (kind, start, end, match) of the leftmost, non-overlapping matches of a pattern that `keep` lets through.

    start and end count code points; end is exclusive. Spark gives matches without their places, so
    the text is split at the same matches and the lengths of gaps and matches are added up.
    `only_if` is a cheap condition that every text with a match meets.
    """
    pieces = F.arrays_zip(F.split(text, pattern, -1).alias("gap"), F.regexp_extract_all(text, F.lit(pattern), F.lit(0)).alias("match"))
    empty = F.array().cast(SPANS)

    def step(state: Column, piece: Column) -> Column:
        start = state["at"] + F.length(piece["gap"])
        end = start + F.coalesce(F.length(piece["match"]), F.lit(0))
        span = F.struct(F.lit(kind).alias("kind"), start.alias("start"), end.alias("end"), piece["match"].alias("match"))
        fits = piece["match"].isNotNull() if keep is None else piece["match"].isNotNull() & keep(piece["match"])
        return F.struct(end.alias("at"), F.when(fits, F.concat(state["found"], F.array(span))).otherwise(state["found"]).cast(SPANS).alias("found"))

    found = F.aggregate(pieces, F.struct(F.lit(0).alias("at"), empty.alias("found")), step, lambda state: state["found"])
    return F.when(text.rlike(pattern) if only_if is None else only_if, found).otherwise(empty)


def place(span: Column, value: Column) -> Column:
    """A span with a hash of `value` instead of its text, so that nothing private is written to disk."""
    return F.struct(*(span[name].alias(name) for name in ("kind", "start", "end")), F.sha2(value, 256).alias("value"))


def listed(spans: Column, names: tuple[str, ...], by_kind: bool = False) -> Column:
    """kind:start:end of each span, comma-joined, by start and then kind, or by kind and then start."""
    order = ("kind", "start") if by_kind else ("start", "kind")
    keys = F.array_sort(F.transform(spans, lambda s: F.struct(s[order[0]], s[order[1]], s["end"].alias("last"), s["kind"].alias("of"), s["start"].alias("at"))))
    name = F.array(*map(F.lit, names))
    return F.array_join(F.transform(keys, lambda s: F.concat_ws(":", name[s["of"]], s["at"].cast("string"), s["last"].cast("string"))), ",")


def count_of(spans: Column, kind: int) -> Column:
    return F.size(F.filter(spans, lambda s: s["kind"] == kind)).cast("long")
