"""Word shingles of a text as 64-bit hashes, and MinHash values of a set of shingles."""

from __future__ import annotations

import numpy as np

from tidemark.llm.decontamination import normalise

WORDS = 5
HASHES = 128
_BASE, _INVERSE = 0x9E3779B97F4A7C15, pow(0x9E3779B97F4A7C15, -1, 1 << 64)
_random = np.random.default_rng(13)
_FACTORS = _random.integers(0, 1 << 32, HASHES, np.uint32) | np.uint32(1)
_TERMS = _random.integers(0, 1 << 32, HASHES, np.uint32)
_powers = [np.ones(1, np.uint64), np.ones(1, np.uint64)]


def powers(length: int) -> list[np.ndarray]:
    """Powers of the hash base and of its inverse, modulo 2 to the 64."""
    if len(_powers[0]) < length:
        size = 1 << (length - 1).bit_length()
        for i, base in enumerate((_BASE, _INVERSE)):
            steps = np.full(size, base, np.uint64)
            steps[0] = 1
            _powers[i] = np.cumprod(steps)
    return _powers


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit numbers."""
    x = (x ^ (x >> np.uint64(33))) * np.uint64(0xFF51AFD7ED558CCD)
    x = (x ^ (x >> np.uint64(33))) * np.uint64(0xC4CEB9FE1A85EC53)
    return x ^ (x >> np.uint64(33))


def shingles(text: bytes) -> np.ndarray:
    """Sorted different shingles of ``WORDS`` words; a shorter text is one shingle, a text without words has none."""
    flat = np.frombuffer(normalise(text), np.uint8)
    if not len(flat):
        return np.zeros(0, np.uint64)
    spaces = np.flatnonzero(flat == 32)
    up, down = powers(len(flat) + 1)
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(flat * up[:len(flat)])])
    starts, ends = (spaces[:-WORDS], spaces[WORDS:]) if len(spaces) > WORDS else (spaces[:1], spaces[-1:])
    return np.unique(mixed((sums[ends] - sums[starts]) * down[starts]))


def minhashes(found: np.ndarray) -> np.ndarray:
    """``HASHES`` MinHash values of a set that is not empty."""
    short = (found >> np.uint64(32)).astype(np.uint32)
    least = np.full(HASHES, 0xFFFFFFFF, np.uint32)
    for i in range(0, len(short), 512):
        np.minimum(least, (short[i:i + 512, None] * _FACTORS + _TERMS).min(0), out=least)
    return least
