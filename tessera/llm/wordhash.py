"""64-bit hashes of words and word runs, for many texts at once in NumPy.

A word is a run of bytes other than space and the control characters 9 to 13.
The texts of one call are joined into one byte array; prefix sums of a
polynomial over the bytes then give the hash of every word without a loop over
words.  Equal words have equal hashes in every call and process.  Unequal words
share a hash with a chance of about 2**-64.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

_MASK = (1 << 64) - 1
_BASE = 0x9E3779B97F4A7C15
_RUN = 0xD6E8FEB86659FD93
_RNG = np.random.default_rng(20240229)
_BYTE = _RNG.integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_SPACE = np.zeros(256, dtype=bool)
_SPACE[[32, *range(9, 14)]] = True
#: Texts are hashed in pieces of about this many bytes, which bounds memory.
CHUNK_BYTES = 2 << 20

_powers: dict[tuple[int, int], tuple[np.ndarray, np.ndarray]] = {}


def powers(base: int, n: int) -> tuple[np.ndarray, np.ndarray]:
    """The first n powers of an odd base modulo 2**64, and those of its inverse."""
    size = 1 << max(16, int(n - 1).bit_length())
    if (base, size) not in _powers:
        for key in [k for k in _powers if k[0] == base]:
            del _powers[key]
        both = []
        for b in (base, pow(base, -1, 1 << 64)):
            p = np.full(size, b & _MASK, dtype=np.uint64)
            p[0] = 1
            both.append(np.multiply.accumulate(p))
        _powers[base, size] = (both[0], both[1])
    return _powers[base, size]


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit values over all bits."""
    x = x ^ (x >> np.uint64(31))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x = x ^ (x >> np.uint64(29))
    x = x * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(32))


def chunks(texts: list[str | None]) -> Iterator[tuple[int, list[bytes]]]:
    """UTF-8 texts in groups of about CHUNK_BYTES, each with the index of its first text."""
    first, group, size = 0, [], 0
    for i, text in enumerate(texts):
        raw = (text or "").encode("utf-8", "surrogatepass")
        if group and size + len(raw) > CHUNK_BYTES:
            yield first, group
            first, group, size = i, [], 0
        group.append(raw)
        size += len(raw) + 1
    if group:
        yield first, group


def words(raw: list[bytes], lower: bool = False) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the words of all texts in order, and each text's first word (with the end)."""
    b = np.frombuffer(b" " + b" ".join(raw) + b" ", dtype=np.uint8)
    if lower:
        b = _LOWER[b]
    space = _SPACE[b]
    edge = np.flatnonzero(space[1:] != space[:-1]) + 1
    start, end = edge[::2], edge[1::2]
    up, down = powers(_BASE, len(b))
    total = np.cumsum(_BYTE[b] * up[: len(b)])
    h = mix((total[end - 1] - total[start - 1]) * down[start])
    text_at = np.cumsum([1, *(len(r) + 1 for r in raw)])
    return h, np.searchsorted(start, text_at)


def runs(h: np.ndarray, n: int) -> np.ndarray:
    """Hashes of all runs of n consecutive words; run i starts at word i."""
    if len(h) < n:
        return np.zeros(0, dtype=np.uint64)
    up, down = powers(_RUN, len(h) + 1)
    total = np.concatenate([np.zeros(1, np.uint64), np.cumsum(h * up[: len(h)])])
    return mix((total[n:] - total[:-n]) * down[: len(h) - n + 1])
