"""Hashes of word n-grams, computed for many texts at once on their bytes."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

U64 = np.uint64
BASE = 0x9E3779B97F4A7C15
SPACE = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])
# Texts are hashed in groups of about so many bytes. A task holds some sixty times as much.
CHUNK = 1 << 17


def mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> U64(30))) * U64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> U64(27))) * U64(0x94D049BB133111EB)
    return x ^ (x >> U64(31))


class NgramHasher:
    """Hashes runs of ``n`` words. Words are what ASCII white space separates.

    A word's hash is the difference of two running sums over bytes times powers
    of an odd number, moved to the word's start by the inverse power.
    """

    def __init__(self, n: int):
        self.n = n
        self.bytes = np.random.default_rng(5).integers(1, 2**63, 256, dtype=U64)
        self._reach(CHUNK)

    def _reach(self, size: int) -> None:
        """Holds powers for texts of ``size`` bytes."""
        self.up, self.down = (np.full(size, base, dtype=U64) for base in (BASE, pow(BASE, -1, 1 << 64)))
        for powers in (self.up, self.down):
            powers[0] = 1
            np.cumprod(powers, out=powers)

    def words(self, data: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """A hash per word of the texts that end at ``ends`` in ``data``, and each text's number of words."""
        if len(data) > len(self.up):
            self._reach(len(data))
        solid = ~SPACE[data]
        first, last = np.ones(len(data), dtype=bool), np.ones(len(data), dtype=bool)
        first[1:], last[:-1] = ~solid[:-1], ~solid[1:]
        inner = ends[(ends > 0) & (ends < len(data))]
        first[inner] = last[inner - 1] = True
        starts, stops = np.flatnonzero(solid & first), np.flatnonzero(solid & last) + 1
        sums = np.zeros(len(data) + 1, dtype=U64)
        np.cumsum(self.bytes[data] * self.up[: len(data)], out=sums[1:])
        counts = np.diff(np.searchsorted(starts, np.concatenate([[0], ends])))
        return (sums[stops] - sums[starts]) * self.down[starts], counts

    def __call__(self, texts: pa.Array) -> Iterator[np.ndarray]:
        """For each text the sorted distinct hashes of its n-grams.

        A text of fewer words is one n-gram; one without words, or null, has none.
        """
        texts = pc.fill_null(texts.cast(pa.large_binary()), b"")
        if not len(texts):
            return
        bounds = np.frombuffer(texts.buffers()[1], dtype=np.int64)[texts.offset: texts.offset + len(texts) + 1]
        data = np.frombuffer(texts.buffers()[2] or b"", dtype=np.uint8)
        at = 0
        while at < len(texts):
            to = max(at + 1, int(np.searchsorted(bounds, bounds[at] + CHUNK, "right")) - 1)
            words, counts = self.words(data[bounds[at]: bounds[to]], bounds[at + 1: to + 1] - bounds[at])
            grams = words.copy()
            for k in range(1, self.n):
                grams[: max(0, len(words) - k)] *= U64(BASE)
                grams[: max(0, len(words) - k)] += words[k:]
            grams, first = mixed(grams), 0
            for count in counts.tolist():
                if 0 < count < self.n:
                    yield np.array([_joined(words[first: first + count])], dtype=U64)
                else:
                    yield np.unique(grams[first: first + max(0, count - self.n + 1)])
                first += count
            at = to


def _joined(words: np.ndarray) -> int:
    h = len(words)
    for w in words.tolist():
        h = (h * BASE + w) % (1 << 64)
    return h
