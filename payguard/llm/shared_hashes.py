"""Find the hashes that several documents have, without a row for each hash.

Tasks pack the hashes of many documents into one array for each part of the hash space. What is returned
is packed again, by document.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame

from payguard.llm.word_runs import mixed

#: Hashes that a task packs at a time.
PACKED = 1 << 20


def _short(hashes: np.ndarray, width: int) -> np.ndarray:
    """The lowest `width` bytes of each hash."""
    return np.ascontiguousarray(hashes).view(np.uint8).reshape(-1, 8)[:, :width]


def _long(short: bytes, width: int) -> np.ndarray:
    """Hashes from their lowest bytes; the others are zero."""
    whole = np.zeros((len(short) // width, 8), np.uint8)
    whole[:, :width] = np.frombuffer(short, np.uint8).reshape(-1, width)
    return whole.view(np.uint64)[:, 0]


def _by_document(docs: np.ndarray, hashes: np.ndarray) -> pd.DataFrame:
    order = np.lexsort((hashes, docs))
    docs, hashes = docs[order], hashes[order]
    new = np.append(True, (docs[1:] != docs[:-1]) | (hashes[1:] != hashes[:-1])) if len(docs) else np.zeros(0, bool)
    docs, hashes = docs[new], hashes[new]
    starts = np.flatnonzero(np.append(True, docs[1:] != docs[:-1])) if len(docs) else np.zeros(0, int)
    ends = np.append(starts[1:], len(docs))
    return pd.DataFrame({"doc_id": docs[starts], "shared": [hashes[a:b].tobytes() for a, b in zip(starts, ends)]})


def _packed(key: str, keys: np.ndarray, docs: np.ndarray, hashes: np.ndarray, width: int) -> pd.DataFrame:
    """A row for each value of keys, with its docs and hashes."""
    order = np.lexsort((docs, keys))
    docs, hashes, keys = docs[order], _short(hashes[order], width), keys[order]
    starts = np.flatnonzero(np.append(True, keys[1:] != keys[:-1])) if len(keys) else np.zeros(0, int)
    ends = np.append(starts[1:], len(keys))
    return pd.DataFrame({key: keys[starts].astype(np.int32), "docs": [docs[a:b].tobytes() for a, b in zip(starts, ends)], "hashes": [hashes[a:b].tobytes() for a, b in zip(starts, ends)]})


def _repeated(docs: np.ndarray, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """docs and hashes by hash, and whether a hash has more than one document."""
    order = np.lexsort((docs, hashes))
    docs, hashes = docs[order], hashes[order]
    starts = np.flatnonzero(np.append(True, hashes[1:] != hashes[:-1]))
    sizes = np.diff(np.append(starts, len(hashes)))
    return docs, hashes, np.repeat(docs[starts] != docs[starts + sizes - 1], sizes)


def _gathered(batches: Iterator[pd.DataFrame]) -> Iterator[tuple[np.ndarray, list[np.ndarray]]]:
    """doc_ids and hashes of as many small batches as make up PACKED hashes."""
    docs, arrays, size = [], [], 0
    for batch in batches:
        docs.append(batch["doc_id"].to_numpy())
        arrays += [np.frombuffer(x, np.uint64) for x in batch["hashes"]]
        size += sum(map(len, arrays[len(arrays) - len(batch):]))
        if size >= PACKED:
            yield np.concatenate(docs), arrays
            docs, arrays, size = [], [], 0
    if size:
        yield np.concatenate(docs), arrays


def shared_hashes(
    rows: DataFrame, parts: int | None = None, width: int = 8, hashed: Callable[[Iterator[pd.DataFrame]], Iterator[pd.DataFrame]] = iter,
) -> DataFrame:
    """doc_id and shared, for rows (doc_id long, hashes binary of 64-bit numbers): the hashes that another doc_id has too.

    Each document with such hashes gets one row. A hash that repeats among those
    packed together is settled there and sent on once, so a hash in a third of all documents costs no more
    than one entry for each PACKED hashes of a task. `parts` is by default the session's number of shuffle partitions.
    With a `width` below 8 only the lowest bytes of each hash are exchanged and returned; now and then a
    hash then counts as shared that isn't, but never the other way round.
    `hashed` may compute the hashes from other rows in the same task, which spares a second Python process.
    """
    parts = parts or int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))

    def pack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        turn = 0
        for ids, arrays in _gathered(hashed(batches)):
            docs, hashes, known = _repeated(np.repeat(ids, [len(a) for a in arrays]), np.concatenate(arrays))
            asks = np.append(True, hashes[1:] != hashes[:-1])
            turn += 1
            if known.any():
                yield pd.DataFrame({"part": [(turn * 7919 + int(hashes[0] % np.uint64(parts))) % parts], "known": True, "docs": [docs[known].tobytes()], "hashes": [_short(hashes[known], width).tobytes()]})
            docs, hashes = docs[asks], hashes[asks]
            yield _packed("part", (hashes >> np.uint64(20)) % np.uint64(parts), docs, hashes, width).assign(known=False)

    def compare(group: pd.DataFrame) -> pd.DataFrame:
        out = [(np.frombuffer(row.docs, np.int64), _long(row.hashes, width)) for row in group.itertuples() if row.known]
        asked = group[~group["known"]]
        if len(asked):
            docs, hashes, known = _repeated(np.frombuffer(b"".join(asked["docs"]), np.int64), _long(b"".join(asked["hashes"]), width))
            out.append((docs[known], hashes[known]))
        docs, hashes = map(np.concatenate, zip(*out))
        return _packed("block", mixed(docs.astype(np.uint64)) % np.uint64(parts), docs, hashes, width)

    def gather(group: pd.DataFrame) -> pd.DataFrame:
        return _by_document(np.frombuffer(b"".join(group["docs"]), np.int64), _long(b"".join(group["hashes"]), width))

    packed = rows.mapInPandas(pack, "part int, known boolean, docs binary, hashes binary")
    answers = packed.groupBy("part").applyInPandas(compare, "block int, docs binary, hashes binary")
    return answers.groupBy("block").applyInPandas(gather, "doc_id long, shared binary")
