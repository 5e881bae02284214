"""Hashes of runs of five words, computed with numpy inside tasks."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

#: Words in a run.
SIZE = 5
_draw = np.random.Generator(np.random.PCG64(20260301))
_BYTE = _draw.integers(1 << 63, size=256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_PLACE = _draw.integers(1 << 63, size=SIZE + 1, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_STEP = np.uint64(0x9E3779B97F4A7C15)
_BLANK = np.isin(np.arange(256), [32, 9, 10, 11, 12, 13])


def mixed(x: np.ndarray) -> np.ndarray:
    """x with all bits stirred."""
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


def word_hashes(text: bytes) -> np.ndarray:
    """A hash for each word, words being what stands between white space."""
    raw = np.frombuffer(text, np.uint8)
    inside = ~_BLANK[raw]
    edge = np.flatnonzero(np.diff(inside, prepend=False, append=False))
    starts, sizes = edge[::2], edge[1::2] - edge[::2]
    if not len(starts):
        return np.zeros(0, np.uint64)
    first = np.cumsum(sizes) - sizes
    powers = np.cumprod(np.full(sizes.max(), _STEP))
    place = np.arange(sizes.sum()) - np.repeat(first, sizes)
    return mixed(np.add.reduceat(_BYTE[raw[inside]] * powers[place], first) + sizes.astype(np.uint64))


def run_sets(texts: list[str | None], block: int = 1 << 21) -> Iterator[np.ndarray]:
    """For each text its distinct runs of words, sorted. A to Z count as a to z.

    A text of fewer than five words is a single run; one without words has none.
    """
    at = 0
    while at < len(texts):
        raws, total = [], 0
        while at < len(texts) and (not raws or total < block):
            raws.append((texts[at] or "").encode("utf-8", "replace").lower())
            total += len(raws[-1]) + 1
            at += 1
        counts = [len(raw.split()) for raw in raws]
        words = word_hashes(b" ".join(raws))
        runs = mixed(sum(words[k:len(words) - SIZE + 1 + k] * _PLACE[k] for k in range(SIZE))) if len(words) >= SIZE else words[:0]
        first = 0
        for n in counts:
            if n >= SIZE:
                yield np.unique(runs[first:first + n - SIZE + 1])
            elif n:
                yield mixed(np.sum(words[first:first + n] * _PLACE[:n], keepdims=True) + np.full(1, n, np.uint64) * _PLACE[SIZE])
            else:
                yield words[:0]
            first += n
