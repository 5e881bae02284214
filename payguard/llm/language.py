"""Tell the languages of documents, also of mixed ones.

Letter trigrams of labelled texts give each language a likelihood for every word. A document is a mixture
of languages: expectation-maximisation estimates their proportions from its words, and the set of languages
is the one whose likelihood, less a penalty for each further language, is best.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from payguard.llm.common import held_out, read, with_id

#: Trigrams are counted in so many slots by their hash.
SLOTS = 1 << 16
#: Steps of expectation-maximisation, and characters that are worked on at a time.
STEPS, PIECE = 12, 1 << 20
UNKNOWN = "und"


@cache
def letters() -> np.ndarray:
    return np.fromiter((chr(i).isalpha() for i in range(0x110000)), bool, 0x110000)


def trigrams(text: str) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Slot of the trigram around each letter, where in these each word starts, and where in the text."""
    codes = np.frombuffer(f" {text} ".encode("utf-32-le", "surrogatepass"), np.uint32)
    letter = letters()[codes]
    codes = np.where(letter, codes, np.uint32(32))
    slots = codes[:-2] * np.uint32(0x9E3779B1) ^ codes[1:-1] * np.uint32(0x85EBCA77) ^ codes[2:] * np.uint32(0xC2B2AE3D)
    slots = (slots * np.uint32(0x27D4EB2F)) >> np.uint32(16)
    inside = letter[1:-1]
    starts = inside & ~letter[:-2]
    return slots[inside], np.flatnonzero(starts[inside]), np.flatnonzero(starts)


def parts(text: str) -> Iterator[str]:
    """A text in parts of at most PIECE characters, cut after a space where there is one."""
    at = 0
    while at < len(text):
        end = at + PIECE
        if end < len(text):
            end = text.rfind(" ", at, end) + 1 or end
        yield text[at:end]
        at = end


def pieces(texts: pd.Series) -> Iterator[tuple[str, list[int], list[int]]]:
    """Texts in lower case, joined by spaces to about PIECE characters, with the row and the end of each part."""
    joined, rows, ends = [], [], []
    for row, text in enumerate(texts):
        for part in parts((text or "").lower()):
            joined.append(part)
            rows.append(row)
            ends.append((ends[-1] if ends else 0) + len(part) + 1)
            if ends[-1] >= PIECE:
                yield " ".join(joined), rows, ends
                joined, rows, ends = [], [], []
    if joined:
        yield " ".join(joined), rows, ends


def sections(batch: pd.DataFrame) -> Iterator[pd.DataFrame]:
    """The rows of a batch, about PIECE characters of text at a time, as what is kept for each word is far larger than the word."""
    ends = np.cumsum([len(text or "") for text in batch["text"]])
    for _, rows in batch.groupby(ends // PIECE):
        yield rows


def learn(texts: DataFrame) -> tuple[list[str], np.ndarray]:
    """Languages, and the log likelihood of every trigram slot in each, from texts (text, lang).

    Tasks count slots per language; what reaches the driver is one count for each slot and language.
    """
    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        totals: dict[str, np.ndarray] = {}
        for batch in batches:
            for lang, group in batch.groupby("lang"):
                total = totals.setdefault(lang, np.zeros(SLOTS, np.int64))
                for text, *_ in pieces(group["text"]):
                    total += np.bincount(trigrams(text)[0], minlength=SLOTS)
        for lang, total in totals.items():
            slots = np.flatnonzero(total)
            yield pd.DataFrame({"lang": lang, "slot": slots, "n": total[slots]})

    rows = texts.where("text is not null and lang is not null").select("text", "lang").mapInPandas(count, "lang string, slot int, n long").groupBy("lang", "slot").agg(F.sum("n").alias("n")).toPandas()
    langs = sorted(rows["lang"].unique())
    counts = np.full((SLOTS, len(langs)), 0.1)
    np.add.at(counts, (rows["slot"].to_numpy(int), rows["lang"].map({lang: i for i, lang in enumerate(langs)}).to_numpy(int)), rows["n"].to_numpy(float))
    return langs, np.log(counts / counts.sum(axis=0)).astype(np.float32)


def proportions(scores: np.ndarray, starts: np.ndarray, allowed: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Share of each allowed language in each document, and the log likelihood, from its words' log likelihoods.

    scores has a row for each word, starts where each document's words begin, allowed a row of truth values for each document.
    """
    sizes = np.diff(np.append(starts, len(scores)))
    best = scores.max(axis=1, keepdims=True)
    likely = np.exp(scores - best)
    share = allowed / allowed.sum(axis=1, keepdims=True)
    for step in range(STEPS + 1):
        each = likely * np.repeat(share.astype(np.float32), sizes, axis=0)
        total = each.sum(axis=1, keepdims=True) + 1e-30
        if step < STEPS:
            each /= total
            share = np.add.reduceat(each, starts, dtype=np.float64) / sizes[:, None]
    return share, np.add.reduceat((np.log(total) + best)[:, 0], starts, dtype=np.float64)


def mixtures(scores: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Share of each language in each document, for the set of languages with the best penalised likelihood."""
    langs = scores.shape[1]
    sizes = np.diff(np.append(starts, len(scores)))
    penalty = np.log(sizes) + 2
    alone = np.add.reduceat(scores, starts, dtype=np.float64)
    share = np.eye(langs)[alone.argmax(axis=1)]
    best = alone.max(axis=1)
    full, likelihood = proportions(scores, starts, np.ones((len(starts), langs)))
    open_ = np.flatnonzero(likelihood - penalty > best)  # no smaller set is likelier than the full one
    if len(open_):
        words = np.concatenate([np.arange(starts[i], starts[i] + sizes[i]) for i in open_])
        own = np.append(0, np.cumsum(sizes[open_])[:-1])
        ranks = (-full[open_]).argsort(axis=1).argsort(axis=1)
        for n in range(2, langs + 1):
            mixed, likelihood = proportions(scores[words], own, (ranks < n).astype(float))
            better = likelihood - (n - 1) * penalty[open_] > best[open_]
            best[open_[better]] = (likelihood - (n - 1) * penalty[open_])[better]
            share[open_[better]] = mixed[better]
    return share


def identify(docs: DataFrame, langs: list[str], likelihoods: np.ndarray, *keep: str) -> DataFrame:
    """The columns `keep`, lang_pred, score (the share of that language) and languages (all shares over 0.01) of each row of docs.

    A null text, one without letters, and every text where no language was learned is `und` with score 0.
    """
    schema = ", ".join([*(f"`{c}` {docs.schema[c].dataType.simpleString()}" for c in keep), "lang_pred string, score double, languages map<string,double>"])
    shared = docs.sparkSession.sparkContext.broadcast(likelihoods)

    def each(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in (rows for whole in batches for rows in sections(whole)):
            share = np.zeros((len(batch), max(len(langs), 1)))
            found = [np.zeros((0, len(langs)), np.float32)], [np.zeros(0, int)]
            for text, rows, ends in pieces(batch["text"]) if langs else ():
                slots, starts, at = trigrams(text)
                if len(starts):
                    found[0].append(np.add.reduceat(shared.value[slots], starts))
                    found[1].append(np.array(rows)[np.searchsorted(ends, at, side="right")])
            scores, of = map(np.concatenate, found)
            if len(of):
                rows, starts = np.unique(of, return_index=True)
                share[rows] = mixtures(scores, starts)
            out = batch[list(keep)].copy()
            out["lang_pred"] = np.where(share.any(axis=1), np.array(langs or [UNKNOWN], object)[share.argmax(axis=1)], UNKNOWN)
            out["score"] = share.max(axis=1).clip(0, 1)
            out["languages"] = [{langs[i]: float(row[i]) for i in np.flatnonzero(row > 0.01)} for row in share]
            yield out

    return docs.select(*keep, "text").mapInPandas(each, schema)


def languages(spark: SparkSession, tables: str) -> DataFrame:
    """Language of every document, learned from two thirds of them."""
    docs = with_id(read(spark, tables, "documents"), "text", "lang", held_out(F.col("doc_id")).alias("held_out"))
    return identify(docs, *learn(docs.where("not held_out")), "doc_id", "held_out")
