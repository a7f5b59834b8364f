"""Hashes of any substring of a text from one pass over its bytes.

A prefix sum of byte codes times powers of an odd base gives the 64-bit polynomial hash of every
substring by one subtraction and one multiplication with the inverse power.
"""

from __future__ import annotations

from hashlib import blake2b

import numpy as np

LONG_WORD = 128  # sums that wrap at 64 bits collide on some regular patterns of a thousand bytes
_BASE = 0x9E3779B97F4A7C15
_CODES = np.random.default_rng(7).integers(1, 2**63, 256, dtype=np.uint64)
_powers = [np.ones(1, np.uint64), np.ones(1, np.uint64)]


def _grown(n: int) -> tuple[np.ndarray, np.ndarray]:
    if len(_powers[0]) < n:
        size = max(1 << 14, 1 << (n - 1).bit_length())
        for k, base in enumerate((_BASE, pow(_BASE, -1, 2**64))):
            steps = np.full(size, base, np.uint64)
            steps[0] = 1
            _powers[k] = np.cumprod(steps)
    return _powers[0], _powers[1]


def prefix_hashes(data: np.ndarray) -> np.ndarray:
    """Prefix sums over a byte array; entry i covers the first i bytes."""
    power, _ = _grown(len(data) + 1)
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_CODES[data] * power[: len(data)], out=sums[1:])
    return sums


def inverse_powers(n: int) -> np.ndarray:
    """Factors that make differences of prefix sums comparable between places."""
    return _grown(n)[1][:n]


def mixed(x: np.ndarray) -> np.ndarray:
    """Spreads every input bit over the whole 64-bit value."""
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


def substring_hashes(sums: np.ndarray, start: np.ndarray | slice, end: np.ndarray | slice) -> np.ndarray:
    """Hashes of the bytes from ``start`` up to ``end``, equal for equal bytes anywhere."""
    _, inverse = _grown(len(sums))
    return mixed((sums[end] - sums[start]) * inverse[start])


def shingles(text: str | None, words: int) -> np.ndarray:
    """Sorted distinct hashes of the runs of ``words`` words, A-Z lower-cased, split at ASCII white space.

    A text of fewer words has one hash, that of all its words; one without words has none.
    """
    parts = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not parts:
        return np.zeros(0, np.uint64)
    if max(map(len, parts)) > LONG_WORD:
        parts = [w if len(w) <= LONG_WORD else blake2b(w).digest().hex().encode() for w in parts]
    data = b" ".join(parts)
    codes = np.frombuffer(data, np.uint8)
    blanks = np.flatnonzero(codes == 32)
    start, end = np.concatenate([[0], blanks + 1]), np.concatenate([blanks, [len(codes)]])
    if len(start) > words:
        start, end = start[: 1 - words or None], end[words - 1 :]
    else:
        start, end = start[:1], end[-1:]
    found = np.sort(substring_hashes(prefix_hashes(codes), start, end))
    return found[np.concatenate([[True], found[1:] != found[:-1]])]
