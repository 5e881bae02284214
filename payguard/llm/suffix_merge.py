"""Sorted runs of equally long strings that store only what differs, and their merging with a loser tree."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np


def front_coded(rows: np.ndarray) -> tuple[bytes, bytes]:
    """Sorted rows of bytes as (length of the prefix shared with the row before, all remaining bytes)."""
    same = np.ones(len(rows) and rows.shape[1], bool)
    differs = rows[1:] != rows[:-1]
    shared = np.append(0, np.where(differs.any(axis=1), differs.argmax(axis=1), len(same))) if len(rows) else np.zeros(0, int)
    return shared.astype(np.uint8).tobytes(), rows[np.arange(len(same)) >= shared[:, None]].tobytes()


def decoded(shared: bytes, rest: bytes, width: int) -> Iterator[tuple[bytes, int]]:
    """Each string of a run with its shared prefix length."""
    at, row = 0, b""
    for prefix in shared:
        end = at + width - prefix
        if end > at:
            row = row[:prefix] + rest[at:end]
            at = end
        yield row, prefix


def merge(runs: list[tuple[bytes, bytes]], width: int) -> Iterator[tuple[int, bytes, int]]:
    """(run, string, length of the prefix shared with the string before) in sorted order.

    Every string in the tree knows how long a prefix it shares with the last winner. Of two strings, the
    one that shares more is the smaller; only if they share equally much are they compared, and then only
    beyond that prefix.
    """
    size = 1
    while size < len(runs):
        size *= 2
    heads = [decoded(*run, width) for run in runs]
    done = (None, -1, -1)
    tree = [done] * size

    def play(one: tuple, other: tuple) -> tuple[tuple, tuple]:
        """Winner and loser; the loser's prefix is the one it shares with the winner."""
        if one[1] != other[1]:
            return (one, other) if one[1] > other[1] else (other, one)
        known = one[1]
        if known < 0:
            return one, other
        a, b = one[0], other[0]
        if a == b:
            return (one, (b, width, other[2])) if one[2] < other[2] else (other, (a, width, one[2]))
        gap = int.from_bytes(a[known:]) ^ int.from_bytes(b[known:])
        shared = width - (gap.bit_length() + 7) // 8
        return (one, (b, shared, other[2])) if a[shared] < b[shared] else (other, (a, shared, one[2]))

    def head(run: int) -> tuple:
        row, prefix = next(heads[run], (None, -1))
        return row, prefix, run

    def start(node: int) -> tuple:
        if node >= size:
            return head(node - size) if node - size < len(runs) else done
        winner, tree[node] = play(start(2 * node), start(2 * node + 1))
        return winner

    winner = start(1)
    while winner[0] is not None:
        row, prefix, run = winner
        yield run, row, prefix
        winner, node = head(run), (run + size) // 2
        while node:
            winner, tree[node] = play(winner, tree[node])
            node //= 2
