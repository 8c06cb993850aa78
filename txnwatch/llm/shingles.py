"""Hashed sets of word n-grams, computed for many texts at once."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np

from txnwatch.llm.pieces import runs

RUN_CHARS = 250_000  # hashed at once; each takes about 30 bytes of memory

_RNG = np.random.default_rng(20)
# A random value per byte; capital letters A-Z count as small ones.
_BYTE = _RNG.integers(0, 1 << 63, 256, dtype=np.uint64)
_BYTE[ord("A"):ord("Z") + 1] = _BYTE[ord("a"):ord("z") + 1]
_SPACE = np.zeros(256, dtype=bool)
_SPACE[[0x20, *range(0x09, 0x0E)]] = True
BASE = 0x9E3779B97F4A7C15
INVERSE = pow(BASE, -1, 1 << 64)


def mix(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values so that every bit depends on all others."""
    values = (values ^ (values >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def powers(base: int, count: int) -> np.ndarray:
    steps = np.full(count, base, dtype=np.uint64)
    steps[0] = 1
    return np.multiply.accumulate(steps)


def shingle_sets(texts: Iterable[str], n: int) -> Iterator[np.ndarray]:
    """Per text the sorted distinct 64-bit hashes of its n-word shingles.

    Words are runs of anything but ASCII white space.  A text with fewer words has one shingle,
    its whole sequence; one without words has none.  Different shingles of two texts share a hash
    with a chance of about 1 in 10**19.
    """
    for run in runs(texts, RUN_CHARS):
        raw = [text.encode("utf-8", "surrogatepass") for text in run]
        data = np.frombuffer(b" ".join(raw) + b" ", np.uint8)
        # A word's hash is a difference of running sums of byte values times powers of a base.
        sums = np.zeros(len(data) + 1, np.uint64)
        np.multiply(_BYTE[data], powers(BASE, len(data)), out=sums[1:])
        np.cumsum(sums, out=sums)
        edges = np.flatnonzero(np.diff(np.concatenate([[True], _SPACE[data]]).astype(np.int8)))
        starts, ends = edges[::2], edges[1::2]
        words = mix((sums[ends] - sums[starts]) * powers(INVERSE, len(data))[starts])
        shingles = words
        for k in range(1, n):
            shingles = mix(shingles[:-1] * np.uint64(BASE) + words[k:]) if len(shingles) > 1 else shingles[:0]
        bounds = np.searchsorted(starts, np.cumsum([0, *(len(r) + 1 for r in raw)])).tolist()
        for first, stop in zip(bounds, bounds[1:]):
            if stop - first >= n:
                yield np.unique(shingles[first:stop - n + 1])
            elif stop == first:
                yield np.empty(0, np.uint64)
            else:
                whole = np.uint64(stop - first)
                for word in words[first:stop]:
                    whole = mix(np.array([whole * np.uint64(BASE) + word]))[0]
                yield np.array([whole], np.uint64)
