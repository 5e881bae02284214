"""Remove passages that an earlier document already has, by sorting suffixes.

Every byte goes that is covered by a string of WINDOW bytes which also starts in a document with a smaller
doc_id. Each window of a text holds an anchor: its run of ANCHOR bytes with the smallest hash. Equal
windows have equal anchors, so windows whose anchor no other document has can't repeat.

At the other anchors the text's suffixes are sorted, with the text before the anchor as tie-breaker. Tasks
sort and front-code their suffixes and exchange these runs by anchor; a loser tree merges them without
comparing known prefixes again. Equal suffixes settle all windows around an anchor at once. Where the
texts part near an anchor, the windows around it are compared one by one.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from payguard.llm.common import broadcast_if_small, read, settled, with_id
from payguard.llm.shared_hashes import shared_hashes
from payguard.llm.suffix_merge import front_coded, merge
from payguard.llm.word_runs import mixed

WINDOW, ANCHOR = 50, 30
#: Places that an anchor can have in a window, and bytes of a sorted string: a window's length from the anchor on, and what may stand before it.
PLACES = WINDOW - ANCHOR + 1
WIDTH = WINDOW + PLACES - 1
#: Fills strings up; no UTF-8 text has this byte.
FILL = 255
#: Bytes of each anchor's hash that are exchanged to find the shared ones.
HASH_BYTES = 5
#: Bytes that are worked on at a time.
BLOCK = 1 << 21
_BYTE = np.random.Generator(np.random.PCG64(50)).integers(1 << 63, size=256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def blocks(texts: list[str | None]) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """Bytes of several texts or of a part of one, then for each part its row, its offset in the text and its length.

    Parts of a long text overlap, so that each of its windows is in exactly one part.
    """
    joined, rows, offsets, total = [], [], [], 0

    def block() -> tuple:
        return np.frombuffer(b"".join(joined), np.uint8), np.array(rows), np.array(offsets), np.array([len(part) for part in joined])

    for row, text in enumerate(texts):
        raw = (text or "").encode("utf-8", "replace")
        for at in range(0, max(len(raw) - WINDOW + 1, 0), BLOCK):
            part = raw[at:at + BLOCK + WINDOW - 1]
            if joined and total + len(part) > BLOCK:
                yield block()
                joined, rows, offsets, total = [], [], [], 0
            joined.append(part)
            rows.append(row)
            offsets.append(at)
            total += len(part)
    if joined:
        yield block()


def run_hashes(raw: np.ndarray) -> np.ndarray:
    """Hash of the ANCHOR bytes that start at each place; doubled lengths are put together."""
    whole, length, step, done = _BYTE[raw], 1, np.uint64(0x9E3779B97F4A7C15), None
    size = 0
    while length <= ANCHOR:
        if ANCHOR & length:
            done = whole if done is None else done[:len(whole) - size] * step + whole[size:]
            size += length
        if 2 * length <= ANCHOR:
            whole = whole[:-length] * step + whole[length:]
            whole ^= whole >> np.uint64(29)
        length *= 2
    return mixed(done)


def sliding(values: np.ndarray, better) -> np.ndarray:
    """The best of each PLACES neighbouring values."""
    length = 1
    while 2 * length <= PLACES:
        values, length = better(values[:-length], values[length:]), 2 * length
    return better(values[:len(values) - PLACES + length], values[PLACES - length:]) if length < PLACES else values


def windows_of(lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where the windows of joined parts start, and their parts."""
    counts = lengths - WINDOW + 1
    part = np.repeat(np.arange(len(lengths)), counts)
    return np.arange(counts.sum()) + part * (WINDOW - 1), part


def anchors(texts: list[str | None]) -> list[bytes]:
    """Hashes of each text's anchors."""
    found: list[list[np.ndarray]] = [[] for _ in texts]
    for raw, rows, _, lengths in blocks(texts):
        least = sliding(run_hashes(raw), np.minimum)
        ends = np.cumsum(lengths)
        for row, start, end in zip(rows, ends - lengths, ends - WINDOW + 1):
            own = least[start:end]
            found[row].append(np.unique(own[np.append(True, own[1:] != own[:-1])]))
    return [np.concatenate(parts).tobytes() if parts else b"" for parts in found]


def suffixes(texts: list[str | None], shared: list[bytes]) -> tuple[np.ndarray, ...]:
    """For each anchor that other documents have: its string, hash, row, first window and number of windows.

    A string is the text from the anchor to the end of its last window, then, backwards, what its windows
    have before the anchor.
    """
    out: list[tuple] = []
    places = np.arange(WINDOW), np.arange(1, PLACES)
    for raw, rows, offsets, lengths in blocks(texts):
        hashes = run_hashes(raw)
        at = sliding(np.arange(len(hashes)), lambda a, b: np.where(hashes[a] <= hashes[b], a, b))
        starts, part = windows_of(lengths)
        at = at[starts]
        first = np.flatnonzero(np.append(True, (at[1:] != at[:-1]) | (part[1:] != part[:-1])))
        count = np.diff(np.append(first, len(at)))
        at, starts, part = at[first], starts[first], part[first]
        wanted = np.zeros(len(at), bool)
        bounds = np.searchsorted(part, np.arange(len(rows) + 1))
        for i, row in enumerate(rows):
            own = slice(bounds[i], bounds[i + 1])
            wanted[own] = np.isin(hashes[at[own]] & np.uint64((1 << 8 * HASH_BYTES) - 1), np.frombuffer(shared[row], np.uint64))
        at, starts, part, count = at[wanted], starts[wanted], part[wanted], count[wanted]
        after, before = starts + count - 1 + WINDOW - at, at - starts
        strings = np.full((len(at), WIDTH), FILL, np.uint8)
        padded = np.concatenate([np.zeros(PLACES, np.uint8), raw, np.zeros(WINDOW, np.uint8)])
        strings[:, :WINDOW] = np.where(places[0] < after[:, None], padded[at[:, None] + places[0] + PLACES], FILL)
        strings[:, WINDOW:] = np.where(places[1] <= before[:, None], padded[at[:, None] - places[1] + PLACES], FILL)
        out.append((strings, hashes[at], rows[part], starts - (np.cumsum(lengths) - lengths)[part] + offsets[part], count))
    empty = np.zeros((0, WIDTH), np.uint8), np.zeros(0, np.uint64), np.zeros(0, int), np.zeros(0, int), np.zeros(0, int)
    return tuple(map(np.concatenate, zip(*out))) if out else empty


def spans(docs: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> pd.DataFrame:
    """doc_id and its spans, overlapping ones merged, as pairs of 64-bit numbers."""
    order = np.lexsort((starts, docs))
    rows: dict[int, list[int]] = {}
    for doc, start, end in zip(docs[order].tolist(), starts[order].tolist(), ends[order].tolist()):
        own = rows.setdefault(doc, [])
        if own and start <= own[-1]:
            own[-1] = max(own[-1], end)
        else:
            own += start, end
    return pd.DataFrame({"doc_id": list(rows), "spans": [np.array(own, np.int64).tobytes() for own in rows.values()]}).astype({"doc_id": "int64"})


def sorted_runs(parts: int):
    """Makes front-coded runs, one for each part of the anchors, from documents with their shared anchors.

    If a batch has a string in several documents, all but the first lose it at once, and only the first
    document's goes into the run.
    """
    def each(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        turn = 0
        for batch in batches:
            strings, hashes, rows, starts, counts = suffixes(list(batch["text"]), list(batch["shared"]))
            if not len(rows):
                continue
            docs = batch["doc_id"].to_numpy()[rows]
            part = (hashes >> np.uint64(20)) % np.uint64(parts)
            order = np.lexsort((docs, strings.view(f"S{WIDTH}")[:, 0], part))
            strings, docs, starts, counts, part = strings[order], docs[order], starts[order], counts[order], part[order]
            new = np.append(True, (strings[1:] != strings[:-1]).any(axis=1))
            known = docs != docs[np.flatnonzero(new)][np.cumsum(new) - 1]
            turn += 1
            if known.any():
                found = spans(docs[known], starts[known], (starts + counts - 1 + WINDOW)[known])
                yield pd.DataFrame({"part": [(turn * 7919 + int(docs[0])) % parts], "known": True, "shared": [found["doc_id"].to_numpy().tobytes()],
                                    "rest": [b"".join(found["spans"])], "docs": [(found["spans"].str.len() // 8).to_numpy(np.int64).tobytes()], "starts": [b""], "counts": [b""]})
            strings, docs, starts, counts, part = (x[~known] for x in (strings, docs, starts, counts, part))
            edges = np.append(np.flatnonzero(np.append(True, part[1:] != part[:-1])), len(part))
            runs = [(int(part[a]), False, *front_coded(strings[a:b]), docs[a:b].tobytes(), starts[a:b].astype(np.int64).tobytes(), counts[a:b].astype(np.uint8).tobytes()) for a, b in zip(edges, edges[1:])]
            yield pd.DataFrame(runs, columns=["part", "known", "shared", "rest", "docs", "starts", "counts"])

    return each


def merged_runs(group: pd.DataFrame) -> pd.DataFrame:
    """Spans that each document loses, from all runs of a part."""
    lost: list[tuple[np.ndarray, ...]] = []
    for row in group[group["known"]].itertuples():
        sizes, pairs = np.frombuffer(row.docs, np.int64), np.frombuffer(row.rest, np.int64).reshape(-1, 2)
        lost.append((np.repeat(np.frombuffer(row.shared, np.int64), sizes // 2), pairs[:, 0], pairs[:, 1]))
    runs = group[~group["known"]]
    if len(runs):
        docs, starts, counts = (np.frombuffer(b"".join(runs[c]), kind).astype(np.int64) for c, kind in (("docs", np.int64), ("starts", np.int64), ("counts", np.uint8)))
        following = np.append(0, np.cumsum(runs["docs"].str.len().to_numpy() // 8)).tolist()
        order, prefixes, strings = [], [], []
        for run, string, prefix in merge(list(zip(runs["shared"], runs["rest"])), WIDTH):
            order.append(following[run])
            following[run] += 1
            prefixes.append(prefix)
            if prefix < WIDTH or not strings:
                strings.append(string)
        docs, starts, counts, prefixes = docs[order], starts[order], counts[order], np.array(prefixes)
        prefixes[0] = 0
        new = prefixes < WIDTH
        of = np.cumsum(new) - 1
        first = np.minimum.reduceat(docs, np.flatnonzero(new))
        later = docs > first[of]
        lost.append((docs[later], starts[later], (starts + counts - 1 + WINDOW)[later]))

        anchor = np.cumsum(prefixes[new] < ANCHOR) - 1
        several = np.flatnonzero(np.bincount(anchor)[anchor] > 1)
        if len(several):
            table = np.frombuffer(b"".join([strings[i] for i in several.tolist()]), np.uint8).reshape(-1, WIDTH)
            after, before = (table[:, :WINDOW] != FILL).sum(axis=1), (table[:, WINDOW:] != FILL).sum(axis=1)
            repeated = np.zeros((len(first), PLACES), bool)
            for place in range(PLACES):
                has = np.flatnonzero((place >= WINDOW - after) & (place <= before))
                if len(has):
                    window = np.ascontiguousarray(np.hstack([table[has, :WINDOW - place], table[has, WINDOW:WINDOW + place]])).view(f"S{WINDOW}")[:, 0]
                    _, same = np.unique(window, return_inverse=True)
                    least = np.full(same.max() + 1, np.iinfo(np.int64).max)
                    np.minimum.at(least, same, first[several[has]])
                    repeated[several[has], place] = least[same] < first[several[has]]
            lead = np.zeros(len(first), np.int64)
            lead[several] = before
            at, place = np.nonzero(repeated[of] & ~later[:, None])
            lost.append((docs[at], starts[at] + lead[of[at]] - place, starts[at] + lead[of[at]] - place + WINDOW))
    return spans(*map(np.concatenate, zip(*lost)))


def shortened(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """What each text loses by its spans, and a digest of what is left."""
    for batch in batches:
        rows = []
        for doc, text, found in zip(batch["doc_id"], batch["text"], batch["spans"]):
            raw, kept, removed, at = text.encode("utf-8", "replace"), hashlib.sha256(), [], 0
            for start, end in sorted(map(tuple, np.frombuffer(b"".join(found), np.int64).reshape(-1, 2).tolist())):
                if removed and start <= at:
                    removed[-1]["end"] = at = max(at, end)
                else:
                    kept.update(raw[at:start])
                    removed.append({"start": start, "end": end})
                    at = end
            kept.update(raw[at:])
            rows.append((doc, kept.hexdigest(), removed))
        yield pd.DataFrame(rows, columns=["doc_id", "kept_sha256", "removed"])


def repeats(docs: DataFrame) -> DataFrame:
    """doc_id, n_bytes, removed (spans of bytes, end exclusive) and kept_sha256 (of the remaining bytes) of every document.

    Texts count as UTF-8 bytes, null as empty. Matches lie within documents, and all are judged on the
    texts as they were. Copies of a whole text are sorted once: all but the first go. Rows that repeat a
    doc_id should repeat its text as well; they don't remove each other.
    """
    parts = 4 * int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    text = F.coalesce("text", F.lit(""))
    known = settled(with_id(docs, F.octet_length(text).cast("long").alias("n_bytes"), F.sha2(text, 256).alias("digest")))
    first = settled(known.groupBy("digest").agg(F.min("doc_id").alias("first")))
    texts = with_id(docs, "text").join(broadcast_if_small(first.select(F.col("first").alias("doc_id"))), "doc_id", "left_semi")

    def each(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame({"doc_id": batch["doc_id"].array, "hashes": anchors(list(batch["text"]))})

    shared = settled(shared_hashes(texts.mapInPandas(each, "doc_id long, hashes binary"), width=HASH_BYTES))
    runs = texts.join(shared, "doc_id").mapInPandas(
        sorted_runs(parts), "part int, known boolean, shared binary, rest binary, docs binary, starts binary, counts binary")
    found = settled(runs.groupBy("part").applyInPandas(merged_runs, "doc_id long, spans binary").groupBy("doc_id").agg(F.collect_list("spans").alias("spans")))
    shorter = (
        texts.join(broadcast_if_small(found.select("doc_id")), "doc_id", "left_semi").join(found, "doc_id")
        .mapInPandas(shortened, "doc_id long, kept_sha256 string, removed array<struct<start:long,end:long>>").dropDuplicates(["doc_id"])
    )
    whole = F.when(F.col("n_bytes") >= WINDOW, F.array(F.struct(F.lit(0).cast("long").alias("start"), F.col("n_bytes").alias("end"))))
    none = F.array().cast("array<struct<start:long,end:long>>")
    is_copy = F.col("doc_id") > F.col("first")
    return known.join(first, "digest").join(shorter, "doc_id", "left").select(
        "doc_id", "n_bytes", F.coalesce(F.when(is_copy, whole), F.when(~is_copy, F.col("removed")), none).alias("removed"),
        F.when(is_copy & (F.col("n_bytes") >= WINDOW), F.sha2(F.lit(""), 256)).otherwise(F.coalesce("kept_sha256", "digest")).alias("kept_sha256"))


def repeated_passages(spark: SparkSession, tables: str) -> DataFrame:
    """What every document loses to earlier ones."""
    removed = F.aggregate("removed", F.lit(0).cast("long"), lambda total, span: total + span["end"] - span["start"])
    return repeats(read(spark, tables, "documents")).select("doc_id", "n_bytes", removed.alias("n_removed"), F.size("removed").cast("long").alias("n_spans"), "kept_sha256")
