"""Hashes of any span of a text from one pass over its bytes.

The hash of a span is a polynomial in an odd base modulo 2**64 over a random
number per byte value, so it is the difference of two prefix sums.
"""

from __future__ import annotations

import numpy as np

BASE = 0x9E3779B97F4A7C15
BYTES = np.random.default_rng(2).integers(1, 2**64, 256, dtype=np.uint64)
LOWER_BYTES = BYTES.copy()
LOWER_BYTES[65:91] = BYTES[97:123]

INVERSE = pow(BASE, -1, 2**64)

_powers: dict[int, np.ndarray] = {}


def powers(base: int, n: int) -> np.ndarray:
    known = _powers.get(base)
    if known is None or len(known) < n:
        row = np.full(max(n, 1 << 16), base, np.uint64)
        row[0] = 1
        known = _powers[base] = np.cumprod(row, dtype=np.uint64)
    return known[:n]


def mixed(x: np.ndarray) -> np.ndarray:
    for _ in range(2):
        x = x ^ (x >> np.uint64(32))
        x *= np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


def prefix_sums(raw: np.ndarray, values: np.ndarray = BYTES) -> np.ndarray:
    sums = np.zeros(len(raw) + 1, np.uint64)
    terms = values.take(raw, mode="clip")
    terms *= powers(BASE, len(raw))
    np.cumsum(terms, out=sums[1:])
    return sums


def spans(sums: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    return mixed((sums.take(ends) - sums.take(starts)) * powers(INVERSE, len(sums)).take(starts))


def distinct(hashes: np.ndarray) -> np.ndarray:
    """Sorted hashes without repeats."""
    ordered = np.sort(hashes)
    return ordered[np.append(True, ordered[1:] != ordered[:-1])] if len(ordered) else ordered


def word_hashes(text: str) -> np.ndarray:
    """One hash per word between ASCII white space, A-Z taken as a-z."""
    raw = np.frombuffer(text.encode(), np.uint8)
    inside = np.zeros(len(raw) + 2, bool)
    inside[1:-1] = (raw != 32) & (raw - np.uint8(9) > 4)
    edges = np.flatnonzero(inside[1:] != inside[:-1])
    return spans(prefix_sums(raw, LOWER_BYTES), edges[::2], edges[1::2])
