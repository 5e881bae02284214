"""Rank documents for search queries, reading impact lists only as far as the best results need.

Each task indexes the documents it reads: for every term of the queries a list of documents, those with the
highest impact first. A query reads its lists from the top. Whatever document it meets is looked up in all
lists, which gives its score and marks its positions as seen. Up to its best position a list is seen without
a gap, so an unseen document scores at most the sum of the impacts there. Once that is below the k-th best
score, no other document can enter the result, not even by a tie. The k-th score carries over from one
part of a task to the next; the tasks' results are merged in the end.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import repeat
from math import floor, log

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from payguard.llm.common import read, with_id

#: Documents returned for each query.
BEST = 10
#: Characters of queries that are answered in one pass over the documents, and of documents indexed at once.
QUERY_BLOCK, INDEX_BLOCK = 1 << 24, 1 << 25
#: Positions that a query first reads of each list; it doubles from step to step.
STEP = 32
#: Letters A to Z in lower case; other ASCII characters that are neither letters nor digits become spaces.
FOLDED = bytes(c if chr(c).isalnum() or c > 127 else 32 for c in range(256)).lower()


def terms(text: str | None) -> list[bytes]:
    """The terms of a text, repeats included."""
    return (text or "").encode("utf-8", "replace").translate(FOLDED).split()


class Index:
    """Impact lists of some documents, given how often each has each term (arrays sorted by document)."""

    def __init__(self, doc: np.ndarray, term: np.ndarray, impact: np.ndarray, docs: int, vocabulary: int) -> None:
        by_term = np.lexsort((doc, term))
        self.docs, doc, term, self.impact = docs, doc[by_term], term[by_term], impact[by_term]
        self.keys = term * docs + doc
        order = np.lexsort((-self.impact, term))
        self.listed_doc, self.listed_impact = doc[order], self.impact[order]
        self.place = np.empty(len(order), np.int64)
        self.place[order] = np.arange(len(order))
        self.ends = np.cumsum(np.bincount(term, minlength=vocabulary))
        self.starts = np.append(0, self.ends[:-1])

    def search(self, wanted: np.ndarray, best: int, least: int) -> tuple[np.ndarray, np.ndarray]:
        """Documents and scores, among them the `best` highest of at least `least`."""
        wanted = wanted[self.ends[wanted] > self.starts[wanted]]
        starts, ends = self.starts[wanted], self.ends[wanted]
        offsets = np.append(0, np.cumsum(ends - starts + 1))[:-1]
        seen = np.zeros((ends - starts + 1).sum(), bool)
        reached, step = starts.copy(), STEP
        met, found, scores = np.zeros(self.docs, bool), [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
        while True:
            highest = np.where(reached > starts, self.listed_impact[np.maximum(reached - 1, 0)], np.iinfo(np.int64).max // max(len(wanted), 1))
            if np.where(reached < ends, highest, 0).sum() < least:
                return np.concatenate(found), np.concatenate(scores)
            ahead = np.concatenate([self.listed_doc[a:min(a + step, b)] for a, b in zip(reached.tolist(), ends.tolist())])
            new = np.unique(ahead[~met[ahead]])
            met[new] = True
            keys = wanted[:, None] * self.docs + new
            at = np.minimum(np.searchsorted(self.keys, keys), len(self.keys) - 1)
            has = self.keys[at] == keys
            found.append(new)
            scores.append(np.where(has, self.impact[at], 0).sum(axis=0))
            seen[(self.place[at] - starts[:, None] + offsets[:, None])[has]] = True
            for i, (start, offset) in enumerate(zip(starts.tolist(), offsets.tolist())):
                reached[i] += np.argmin(seen[offset + reached[i] - start:])
            score = np.concatenate(scores)
            if len(score) >= best:
                least = max(least, int(np.partition(score, -best)[-best]))
            step *= 2


def indexed(batches: Iterator[pd.DataFrame], vocabulary: dict[bytes, int]) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """For each part of the batches: doc_ids, numbers of terms, and (document, term, count) of terms in the vocabulary."""
    for batch in batches:
        part = np.cumsum([len(text or "") for text in batch["text"]]) // INDEX_BLOCK
        for _, rows in batch.groupby(part):
            sizes, counted = [], []
            for text in rows["text"]:
                words = terms(text)
                sizes.append(len(words))
                known = np.fromiter(map(vocabulary.get, words, repeat(-1)), np.int64, len(words))
                counted.append(np.unique(known[known >= 0], return_counts=True))
            doc = np.repeat(np.arange(len(rows)), [len(term) for term, _ in counted])
            yield rows["doc_id"].to_numpy(), np.array(sizes, np.int64), doc, *(np.concatenate(column) for column in zip(*counted))


def weights(docs: DataFrame, vocabulary: dict[bytes, int]) -> tuple[np.ndarray, int, int]:
    """The weight of each term, the number of documents that have terms, and the number of all their terms."""
    size = len(vocabulary)

    def each(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros(size + 2, np.int64)
        for _, sizes, _, term, _ in indexed(batches, vocabulary):
            total += np.append(np.bincount(term, minlength=size), [(sizes > 0).sum(), sizes.sum()])
        yield pd.DataFrame({"at": np.flatnonzero(total), "n": total[total > 0]})

    total = np.zeros(size + 2, np.int64)
    for row in docs.mapInPandas(each, "at int, n long").groupBy("at").agg(F.sum("n").alias("n")).collect():
        total[row["at"]] = row["n"]
    n = int(total[size])
    return np.array([floor(1000 * log((2 * n + 2) / (2 * df + 1))) for df in total[:size].tolist()], np.int64), n, int(total[size + 1])


def query_blocks(queries: DataFrame) -> Iterator[dict[int, set[bytes]]]:
    """The distinct terms of each item of queries (item_id, text), in blocks of bounded text."""
    block, size = {}, 0
    for row in queries.where("item_id is not null").select("item_id", "text").orderBy("item_id").toLocalIterator():
        if size > QUERY_BLOCK and row.item_id not in block:
            yield block
            block, size = {}, 0
        block.setdefault(row.item_id, set()).update(terms(row.text))
        size += len(row.text or "")
    yield block


def answers(docs: DataFrame, block: dict[int, set[bytes]], best: int) -> DataFrame:
    """item_id, doc_id and score of the best documents that each task finds for each item."""
    vocabulary = {term: at for at, term in enumerate(sorted(set().union(*block.values())))}
    items = {item: np.array(sorted(vocabulary[term] for term in found), np.int64) for item, found in block.items() if found}
    weight, n_docs, n_terms = weights(docs, vocabulary)

    def each(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        top = {item: (np.zeros(0, np.int64), np.zeros(0, np.int64)) for item in items}
        for doc_ids, sizes, doc, term, count in indexed(batches, vocabulary):
            length = 10 + 90 * sizes * n_docs // max(n_terms, 1)
            index = Index(doc, term, weight[term] * (1_000_000_000 * count // (1000 * count + 8 * length[doc])), len(doc_ids), len(vocabulary))
            for item, wanted in items.items():
                ids, scores = top[item]
                found, new = index.search(wanted, best, int(scores[-1]) if len(scores) == best else 1)
                ids, scores = np.append(ids, doc_ids[found]), np.append(scores, new)
                order = np.lexsort((ids, -scores))[:best]
                order = order[scores[order] > 0]
                top[item] = ids[order], scores[order]
        for item, (ids, scores) in top.items():
            yield pd.DataFrame({"item_id": item, "doc_id": ids, "score": scores})

    return docs.mapInPandas(each, "item_id long, doc_id long, score long")


def search(docs: DataFrame, queries: DataFrame, best: int = BEST) -> DataFrame:
    """item_id, rank, doc_id and score of the `best` documents of docs (doc_id, text) for each item of queries (item_id, text).

    Scores follow BM25 in whole numbers; equal ones rank by doc_id. Only scores above zero count. An item without
    terms, null included, has no rows; rows that repeat an item_id are one item with the terms of all. A document
    without terms is never found; one that repeats is ranked as often as it stands.
    """
    docs = with_id(docs, "text")
    found = None
    for block in query_blocks(queries):
        part = answers(docs, block, best)
        found = part if found is None else found.union(part)
    order = Window.partitionBy("item_id").orderBy(F.desc("score"), "doc_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= best).select("item_id", "rank", "doc_id", "score")


def benchmark_search(spark: SparkSession, tables: str) -> DataFrame:
    """The documents that match each benchmark item best."""
    return search(read(spark, tables, "documents"), read(spark, tables, "benchmark"))
