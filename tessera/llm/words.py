"""Split texts into words and hash words and word sequences, a whole batch at a time.

A word is a run of bytes other than blank, tab, line feed, vertical tab, form
feed and carriage return.  Hashes have 64 bits, are the same on every machine
and depend on the bytes alone.
"""

from __future__ import annotations

import numpy as np

SEGMENT = 1 << 16
SPACE = np.zeros(256, bool)
SPACE[[0x20, *range(0x09, 0x0E)]] = True

_random = np.random.Generator(np.random.PCG64(20181001))
BYTE_VALUES = _random.integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
LOWER_VALUES = BYTE_VALUES.copy()
LOWER_VALUES[ord("A") : ord("Z") + 1] = BYTE_VALUES[ord("a") : ord("z") + 1]
PLACE = np.uint64(0x9E3779B97F4A7C15)
PLACES = _random.integers(1, 2**63, 4096, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit hashes over all bits."""
    x = (x ^ (x >> np.uint64(33))) * np.uint64(0xFF51AFD7ED558CCD)
    x = (x ^ (x >> np.uint64(33))) * np.uint64(0xC4CEB9FE1A85EC53)
    return x ^ (x >> np.uint64(33))


class Words:
    """Words of several texts: byte positions, hashes and the first word of each text.

    ``data`` holds the UTF-8 texts with blanks around them; a null text has no
    words.  Words of text i are ``first[i]`` to ``first[i + 1]``.
    """

    def __init__(self, texts: list[str | None], lower: bool = False):
        raw = [b"" if t is None else t.encode("utf-8") for t in texts]
        self.data = b" ".join([b"", *raw, b""])
        a = np.frombuffer(self.data, np.uint8)
        space = SPACE[a]
        edges = np.flatnonzero(space[1:] != space[:-1]) + 1
        self.starts, self.ends = edges[::2], edges[1::2]
        bounds = np.cumsum([1, *(len(r) + 1 for r in raw)])
        self.first = np.searchsorted(self.starts, bounds)
        self.hashes = self._hash(a, LOWER_VALUES if lower else BYTE_VALUES)

    def _hash(self, a: np.ndarray, values: np.ndarray) -> np.ndarray:
        """The sum of one hash for each byte and its place in the word, over segments of the buffer."""
        out = np.empty(len(self.starts), np.uint64)
        k = 0
        while k < len(out):
            low = self.starts[k]
            end = max(k + 1, int(np.searchsorted(self.ends, low + SEGMENT, "right")))
            own = a[low : self.ends[end - 1]]
            length = self.ends[k:end] - self.starts[k:end]
            first = np.cumsum(length) - length
            place = np.arange(first[-1] + length[-1]) - np.repeat(first, length)
            out[k:end] = np.add.reduceat(mix(values[own[~SPACE[own]]] + place.astype(np.uint64) * PLACE), first)
            k = end
        return mix(out)


def sequence_hashes(hashes: np.ndarray, n: int, kind: int = 0) -> np.ndarray:
    """Hash of the ``n`` words that start at each position; empty if there are fewer words.

    Each ``kind`` is a hash of its own, so that two of them tell apart what one would take for equal.
    """
    count = len(hashes) - n + 1
    if count <= 0:
        return np.empty(0, np.uint64)
    out = np.full(count, n, np.uint64)
    for j in range(n):
        out += hashes[j : j + count] * PLACES[(j + kind * len(PLACES) // 2) % len(PLACES)]
    return mix(out)
