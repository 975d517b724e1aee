"""Word shingles of texts as sets of 64-bit hashes, and their MinHash signatures."""

from __future__ import annotations

import functools

import numpy as np

WORDS = 5
CHUNK_WORDS = 50_000
_FACTOR = 0x9E3779B97F4A7C15
_MASK = (1 << 64) - 1


@functools.lru_cache(maxsize=1)
def _tables(length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """A random number for each byte value, and the powers of an odd factor and of its inverse modulo 2 ** 64."""
    values = np.random.default_rng(7).integers(0, 2**64, 256, np.uint64)

    def powers(factor: int) -> np.ndarray:
        steps = np.full(length, factor, np.uint64)
        steps[0] = 1
        return np.cumprod(steps, dtype=np.uint64)

    return values, powers(_FACTOR), powers(pow(_FACTOR, -1, 1 << 64))


def mixed(values: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit numbers evenly."""
    values = (values ^ (values >> np.uint64(33))) * np.uint64(0xFF51AFD7ED558CCD)
    values = (values ^ (values >> np.uint64(33))) * np.uint64(0xC4CEB9FE1A85EC53)
    return values ^ (values >> np.uint64(33))


def shingle_set(text: str, words: int = WORDS) -> np.ndarray:
    """Sorted distinct hashes of every run of ``words`` words, case and white space aside.

    A shorter text is one run of all its words; a text without words has none.
    Long texts are hashed stretch by stretch.
    """
    tokens = text.lower().split()
    if not tokens:
        return np.empty(0, np.uint64)
    stretches = [tokens[i:i + CHUNK_WORDS + words - 1] for i in range(0, max(1, len(tokens) - words + 1), CHUNK_WORDS)]
    return np.unique(np.concatenate([_hashes(" ".join(stretch).encode(), words) for stretch in stretches]))


def _hashes(text: bytes, words: int) -> np.ndarray:
    """Rolling hashes: differences of a running sum of weighted bytes, brought to the same weight."""
    values, powers, inverses = _tables(1 << max(20, len(text).bit_length()))
    data = np.frombuffer(text, np.uint8)
    total = np.concatenate([[np.uint64(0)], np.cumsum(values[data] * powers[:len(data)], dtype=np.uint64)])
    spaces = np.flatnonzero(data == 32)
    starts, ends = np.concatenate([[0], spaces + 1]), np.concatenate([spaces, [len(data)]])
    if len(starts) > words:
        starts, ends = starts[:1 - words], ends[words - 1:]
    else:
        starts, ends = starts[:1], ends[-1:]
    return mixed((total[ends] - total[starts]) * inverses[starts])


@functools.lru_cache(maxsize=4)
def _factors(n_hashes: int) -> np.ndarray:
    return np.random.default_rng(11).integers(0, 2**63, n_hashes, np.uint64) * np.uint64(2) + np.uint64(1)


def min_hashes(shingles: np.ndarray, n_hashes: int) -> np.ndarray:
    """The smallest value of each of ``n_hashes`` hash functions over a non-empty set."""
    factors = _factors(n_hashes)
    lowest = np.full(n_hashes, np.uint64(_MASK))
    for i in range(0, len(shingles), 256):
        lowest = np.minimum(lowest, np.multiply.outer(shingles[i:i + 256], factors).min(0))
    return lowest
