"""Vectorised 64-bit hashes of substrings and words of one text.

A polynomial prefix hash over randomised byte values gives the hash of any
substring in two look-ups; ``mix`` then spreads its bits.
"""

from __future__ import annotations

import numpy as np

BASE = 0x9E3779B97F4A7C15  # odd, so it has an inverse modulo 2**64
_random = np.random.Generator(np.random.PCG64(20240229))
BYTES = _random.integers(0, 2**64, 256, np.uint64)
SPACE = np.isin(np.arange(256), list(b" \t\n\r\x0b\x0c"))
_powers = {"up": np.ones(1, np.uint64), "down": np.ones(1, np.uint64)}


def powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """The first ``n`` powers of BASE and of its inverse."""
    if len(_powers["up"]) < n:
        for name, factor in (("up", BASE), ("down", pow(BASE, -1, 2**64))):
            steps = np.full(max(n, 1 << 17), factor, np.uint64)
            steps[0] = 1
            _powers[name] = np.multiply.accumulate(steps)
    return _powers["up"][:n], _powers["down"][:n]


def mix(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    x = (x ^ (x >> np.uint64(29))) * np.uint64(0xC2B2AE3D27D4EB4F)
    return x ^ (x >> np.uint64(32))


def prefix_hash(data: np.ndarray) -> np.ndarray:
    """Hash sums of all prefixes of a byte array, the empty one first."""
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(BYTES[data] * powers(len(data))[0], out=sums[1:])
    return sums


def substring_hashes(sums: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """Hashes of ``data[start:end]``; equal strings of equal length have equal ones."""
    return mix((sums[end] - sums[start]) * powers(len(sums))[1][start])


def word_hashes(text: bytes) -> np.ndarray:
    """A hash for each word, a run of characters other than ASCII white space."""
    data = np.frombuffer(text, np.uint8)
    edges = np.diff(SPACE[data], prepend=True, append=True).nonzero()[0]
    start, end = edges[::2], edges[1::2]
    return substring_hashes(prefix_hash(data), start, end) + (end - start).astype(np.uint64)


def shingle_set(text: bytes | None, size: int) -> np.ndarray:
    """Sorted distinct hashes of ``size`` consecutive words, A-Z in lower case.

    A shorter text with words has one shingle, all its words; one without words has none.
    """
    words = word_hashes((text or b"").lower())
    if not len(words):
        return words
    size = min(size, len(words))
    joined = words[:len(words) - size + 1].copy()
    for i in range(1, size):
        joined = mix(joined) + words[i:len(words) - size + 1 + i]
    return np.unique(mix(joined + np.uint64(size)))
