"""Suffix sorting in two stages, and the windows that its neighbours share."""

from __future__ import annotations

import numpy as np


def _words(data: np.ndarray) -> np.ndarray:
    """At each position the next eight bytes as one number that sorts like them."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    return np.lib.stride_tricks.sliding_window_view(padded, 8)[:len(data)].copy().view(">u8").reshape(-1).astype(np.uint64)


def _word_at(words: np.ndarray, at: np.ndarray) -> np.ndarray:
    return np.where(at < len(words), words[np.minimum(at, len(words) - 1)], np.uint64(0))


def sorted_suffixes(data: np.ndarray, depth: int) -> np.ndarray:
    """Start positions of all suffixes of ``data`` (bytes), sorted by their first ``depth`` bytes.

    Only suffixes that are smaller than their successor are sorted directly.  Any other is its
    first byte before a smaller suffix, so one scan over the buckets of first bytes, from the
    lowest up, puts it in place when its successor's turn comes.
    """
    n = len(data)
    if not n:
        return np.empty(0, np.int64)
    byte = data.astype(np.int16)
    # The end counts as lowest.  In a run of equal bytes all suffixes are of the kind of the last.
    step = np.sign(np.diff(byte, append=-1))
    last = np.flatnonzero(step != 0)
    smaller = step[last[np.searchsorted(last, np.arange(n))]] > 0
    direct = np.flatnonzero(smaller)
    words = _words(data)
    direct = direct[np.lexsort([_word_at(words, direct + k) for k in range(8 * ((depth - 1) // 8), -1, -8)])]
    direct = direct[np.argsort(data[direct], kind="stable")]
    direct_at = np.searchsorted(data[direct], np.arange(257))
    induced: list[list[np.ndarray]] = [[] for _ in range(256)]
    induced[data[-1]].append(np.array([n - 1]))  # its successor is the end, the lowest of all

    def induce(ordered: np.ndarray, bucket: int) -> np.ndarray:
        """Deal the predecessors of sorted suffixes to their buckets; return those for this one."""
        before = ordered[ordered > 0] - 1
        before = before[~smaller[before]]
        first = data[before]
        order = np.argsort(first, kind="stable")
        before, first = before[order], first[order]
        edges = np.flatnonzero(np.diff(first, prepend=-1, append=-1)) if len(first) else []
        own = before[:0]
        for a, b in zip(edges, edges[1:]):
            if first[a] == bucket:
                own = before[a:b]
            else:
                induced[first[a]].append(before[a:b])
        return own

    result = []
    for bucket in range(256):
        layer = np.concatenate(induced[bucket]) if induced[bucket] else direct[:0]
        while len(layer):
            result.append(layer)
            layer = induce(layer, bucket)
        layer = direct[direct_at[bucket]:direct_at[bucket + 1]]
        if len(layer):
            result.append(layer)
            induce(layer, bucket)
    return np.concatenate(result)


def first_owners(data: np.ndarray, ends: np.ndarray, owners: np.ndarray, width: int) -> np.ndarray:
    """For each position the smallest owner of an equal window of ``width`` bytes.

    ``data`` holds strings one after the other that end at ``ends``, each with an owner.  Windows
    that would cross the end of their string get -1.
    """
    found = np.full(len(data), np.iinfo(np.int64).max)
    order = sorted_suffixes(data, width)
    string = np.searchsorted(ends, order, side="right")
    inside = order + width <= ends[string]
    order, owner = order[inside], owners[string[inside]]
    if not len(order):
        return found
    words = _words(data)
    same = np.ones(len(order) - 1, dtype=bool)  # whether neighbours have a common prefix of the width
    for k in [*range(0, width - 7, 8), width - 8]:
        same &= words[order[1:] + k] == words[order[:-1] + k]
    starts = np.flatnonzero(np.concatenate([[True], ~same]))
    lowest = np.minimum.reduceat(owner, starts)
    found[order] = np.repeat(lowest, np.diff(starts, append=len(order)))
    return found
