"""Find license notices in documents, also when they are misspelt or slightly changed.

Exact phrases are counted as they stand. Known notices are searched with a bounded number of errors: a
notice that may have k errors is split into k + 1 pieces, of which one must be there unchanged. An
automaton finds the pieces in one pass over each text, and only around them does the regex library match
the whole notice with at most k errors. The license's name must be right, as the names of other licenses
may be as near to it as a misspelling.
"""

from __future__ import annotations

import re
from bisect import bisect_left, bisect_right
from collections.abc import Iterator
from functools import cache
from itertools import accumulate

import pandas as pd
from pyspark.sql import DataFrame, SparkSession

from payguard.llm.common import read, with_id

#: Label of each phrase that counts wherever its words stand one after the other.
PHRASES = {"mit license": "mit", "apache license": "apache", "general public license": "gpl"}
#: Opening words of common notices, as words in lower case, with their labels.
NOTICES = {
    "licensed under the apache license version 2 0": "apache",
    "released under the mit license": "mit",
    "permission is hereby granted free of charge to any person obtaining a copy": "mit",
    "licensed under the gnu general public license": "gpl",
    "redistribution and use in source and binary forms with or without modification": "bsd",
    "subject to the terms of the mozilla public license": "mpl",
    "licensed under a creative commons attribution": "cc-by",
}
#: The words of notices that name a license. They must be there without errors.
NAMES = {"apache", "mit", "gnu general", "mozilla", "creative commons attribution"}
#: One error is allowed for so many characters of a notice.
CHARACTERS_PER_ERROR = 10
WORDS = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
SCHEMA = "doc_id long, n_words long, n_base long, first_word long, last_word long, base_labels string, labels string, score double, notices array<struct<label:string,first_word:long,last_word:long,errors:int>>"


@cache
def searcher() -> tuple:
    """The automaton of all pieces, each with its notices and places in them; and each notice's pattern, errors and name."""
    import ahocorasick
    import regex

    pieces: dict[str, list[tuple[str, int]]] = {}
    patterns = {}
    for notice in NOTICES:
        k = len(notice) // CHARACTERS_PER_ERROR
        name = next((name for name in NAMES if f" {name} " in f" {notice} "), "")
        patterns[notice] = regex.compile(f"(?b)(?:{notice}){{e<={k}}}"), k, regex.compile(rf"\b{name}\b")
        cuts = [len(notice) * i // (k + 1) for i in range(k + 2)]
        for start, end in zip(cuts, cuts[1:]):
            pieces.setdefault(notice[start:end], []).append((notice, start))
    automaton = ahocorasick.Automaton()
    for piece, places in pieces.items():
        automaton.add_word(piece, (len(piece), places))
    automaton.make_automaton()
    return automaton, patterns


def fuzzy_notices(text: str) -> list[tuple[str, int, int, int]]:
    """(label, start, end, errors) of the notices in a text of words joined by spaces."""
    automaton, patterns = searcher()
    around: dict[str, list[list[int]]] = {}
    for last, (size, places) in automaton.iter(text):
        for notice, offset in places:
            k = patterns[notice][1]
            start = last + 1 - size - offset - k
            starts = around.setdefault(notice, [])
            if not starts or abs(start - starts[-1]) > k:
                starts.append(start)
    found = set()
    for notice, starts in around.items():
        pattern, k, name = patterns[notice]
        for start in starts:
            # Long enough for the notice of any piece within k of this start, and too short for two notices.
            match = pattern.search(text, max(start - k, 0), min(start + len(notice) + 3 * k, len(text)))
            if match and name.search(match[0]):
                found.add((NOTICES[notice], match.start(), match.end(), sum(match.fuzzy_counts)))
    return sorted(found, key=lambda x: x[1:])


def scan(text: str | None) -> tuple:
    """A row of SCHEMA without its doc_id."""
    words = WORDS.findall((text or "").encode("utf-8", "replace").lower().decode())
    joined = " ".join(words)
    starts = list(accumulate((len(word) + 1 for word in words), initial=0))
    at, base = [], set()
    if "license" in joined:
        padded = f" {joined} "
        for phrase, label in PHRASES.items():
            place = padded.find(f" {phrase} ")
            while place >= 0:
                at.append(bisect_left(starts, place))
                base.add(label)
                place = padded.find(f" {phrase} ", place + 1)
    notices = fuzzy_notices(joined)
    score = 1.0 if base else max((1 - errors / (end - start) for _, start, end, errors in notices), default=0.0)
    word_at = lambda place: bisect_right(starts, place) - 1
    spans = [(label, word_at(start), word_at(end), errors) for label, start, end, errors in notices]
    labels = base | {label for label, *_ in notices}
    return len(words), len(at), min(at, default=None), max(at, default=None), ",".join(sorted(base)), ",".join(sorted(labels)), max(score, 0.0), spans


def find_licenses(docs: DataFrame) -> DataFrame:
    """n_words, the places of exact phrases, labels, score and fuzzy notices of every document.

    Places count words from 0. The score is 1 for an exact phrase, else the best notice's share of
    unchanged characters, else 0. A null text counts as empty; repeated rows are reported each.
    """
    names = [field.split()[0] for field in SCHEMA.split(", ")]

    def each(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = pd.DataFrame([scan(text) for text in batch["text"]], columns=names[1:])
            rows.insert(0, "doc_id", batch["doc_id"].array)
            yield rows.astype({"first_word": "Int64", "last_word": "Int64"})

    return with_id(docs, "text").mapInPandas(each, SCHEMA)


def license_scan(spark: SparkSession, tables: str) -> DataFrame:
    """License notices in every document."""
    return find_licenses(read(spark, tables, "documents"))
