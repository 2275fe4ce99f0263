"""Hashes of the words and word shingles of many texts at once, in numpy.

A word is a run of bytes outside space and 0x09-0x0D, with A-Z lower-cased.
Texts are read straight from Arrow buffers in blocks of a few megabytes, so
memory stays bounded however long the batch is.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

BLOCK_BYTES = 2_000_000  # texts are hashed in blocks of about this size

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_SPACE = np.zeros(256, dtype=bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True
_BYTE = np.random.default_rng(20240229).integers(1, 2**63, 256, dtype=np.uint64)
_BASE = 0x9E3779B97F4A7C15 | 1
_INVERSE = pow(_BASE, -1, 2**64)


def lower(data: np.ndarray) -> np.ndarray:
    """Bytes with A-Z in lower case."""
    return _LOWER[data]


def mix(x: np.ndarray) -> np.ndarray:
    """Finalizer that spreads every input bit over the 64-bit result."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def blocks(texts: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """(first row, bytes, offsets) of consecutive rows; a null text has no bytes."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = texts.cast(pa.large_string()).fill_null("")
    if not len(texts):
        return
    _, at, data = texts.buffers()
    at = np.frombuffer(at, np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    row = 0
    while row < len(texts):
        end = max(row + 1, int(np.searchsorted(at, at[row] + BLOCK_BYTES, "right")) - 1)
        yield row, data[at[row]:at[end]], at[row:end + 1] - at[row]
        row = end


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n + 1, base, dtype=np.uint64)
    out[0] = 1
    return np.cumprod(out)


_cache: dict[str, np.ndarray] = {}


def _tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    if len(_cache.get("up", ())) <= n:
        _cache["up"], _cache["down"] = _powers(_BASE, n + n // 4), _powers(_INVERSE, n + n // 4)
    return _cache["up"], _cache["down"]


def word_spans(data: np.ndarray, at: np.ndarray,
               spaces: np.ndarray = _SPACE) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end of every word, and for each text the number of words before it.

    ``spaces`` tells for each of the 256 bytes whether it separates words.
    """
    inside = np.zeros(len(data) + 2, dtype=bool)
    inside[1:-1] = ~spaces[data]
    edge = np.zeros(len(data) + 1, dtype=bool)
    edge[at] = True
    starts = np.flatnonzero(inside[1:] & (~inside[:-1] | edge))
    ends = np.flatnonzero(inside[:-1] & (~inside[1:] | edge))
    return starts, ends, np.searchsorted(starts, at)


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of the bytes of every span, with A-Z in lower case."""
    up, down = _tables(len(data))
    total = np.zeros(len(data) + 1, dtype=np.uint64)
    np.cumsum(_BYTE[_LOWER[data]] * up[:len(data)], out=total[1:])
    return mix((total[ends] - total[starts]) * down[starts])


def word_hashes(data: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """A 64-bit hash of every word, and for each text the number of words before it."""
    starts, ends, first = word_spans(data, at)
    return span_hashes(data, starts, ends), first


def shingle_sets(texts: pa.Array, size: int) -> Iterator[tuple[int, np.ndarray]]:
    """(row, sorted distinct shingle hashes) of every text.

    A text with fewer than ``size`` words has its whole sequence as its one
    shingle; a text without words has none.
    """
    for row, data, at in blocks(texts):
        words, first = word_hashes(data, at)
        joined = words.copy()
        for k in range(1, size):
            joined[:-k] = joined[:-k] * np.uint64(_BASE) + words[k:]
        joined = mix(joined)
        for i in range(len(at) - 1):
            a, b = first[i], first[i + 1]
            if b - a >= size:
                yield row + i, np.unique(joined[a:b - size + 1])
            elif b > a:
                powers = _tables(size)[0][b - a:2 * (b - a)]
                yield row + i, mix((words[a:b] * powers).sum(keepdims=True))
            else:
                yield row + i, words[:0]
