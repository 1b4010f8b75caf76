"""Words of Arrow text columns as 64-bit hashes, computed a block at a time in numpy.

A word is a run of characters other than the space and U+0009 to U+000D. Hashes are
polynomials over the word's UTF-8 bytes, mixed at the end; they are the same in every
task, so they can be compared across the cluster.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BLOCK_BYTES = 1 << 20

_BASE = np.uint64(0x9E3779B97F4A7C15)
_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))
_SPACE = np.zeros(256, bool)
_SPACE[[0x20, *range(0x09, 0x0E)]] = True


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit integers (a one-to-one mapping)."""
    x = (x ^ (x >> np.uint64(33))) * np.uint64(0xFF51AFD7ED558CCD)
    x = (x ^ (x >> np.uint64(33))) * np.uint64(0xC4CEB9FE1A85EC53)
    return x ^ (x >> np.uint64(33))


_CODES = mix(np.arange(1, 257, dtype=np.uint64))
_FOLDED = _CODES.copy()
_FOLDED[ord("A"):ord("Z") + 1] = _CODES[ord("a"):ord("z") + 1]


@lru_cache(maxsize=4)
def _powers(log2: int, base: int) -> np.ndarray:
    out = np.full(1 << log2, base, np.uint64)
    out[0] = 1
    return np.cumprod(out, dtype=np.uint64)


def span_hashes(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """One hash for each run ``values[start:end]``, independent of its position."""
    log2 = max(20, int(len(values)).bit_length())
    total = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * _powers(log2, int(_BASE))[: len(values)], out=total[1:])
    spread = (total[ends] - total[starts]) * _powers(log2, int(_INVERSE))[starts]
    return mix(spread + (ends - starts).astype(np.uint64))


def blocks(texts: pa.Array, limit: int = BLOCK_BYTES) -> Iterator[tuple[int, int]]:
    """Row ranges of a text column holding about ``limit`` bytes each; a longer text
    is a block of its own."""
    sizes = np.cumsum(pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False))
    start = 0
    while start < len(texts):
        before = sizes[start - 1] if start else 0
        end = max(start + 1, int(np.searchsorted(sizes, before + limit, side="right")))
        yield start, end
        start = end


def word_spans(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a text column, the start and end of every word in them, and the
    offsets of each row's words. Nulls have no words."""
    column = pc.fill_null(texts, "").cast(pa.large_string())
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    _, offsets, data = column.buffers()
    rows = np.frombuffer(offsets, np.int64)[column.offset:column.offset + len(column) + 1]
    low, high = int(rows[0]), int(rows[-1])
    if low == high:
        nothing = np.empty(0, np.int64)
        return np.empty(0, np.uint8), nothing, nothing, np.zeros(len(column) + 1, np.int64)
    raw = np.frombuffer(data, np.uint8)[low:high]
    rows = rows - low
    inside = ~_SPACE[raw]
    first = inside.copy()
    first[1:] &= ~inside[:-1]
    last = inside.copy()
    last[:-1] &= ~inside[1:]
    edges = rows[1:-1]
    edges = edges[(edges > 0) & (edges < len(raw))]
    first[edges] = inside[edges]
    last[edges - 1] = inside[edges - 1]
    starts = np.flatnonzero(first)
    return raw, starts, np.flatnonzero(last) + 1, np.searchsorted(starts, rows)


def word_hashes(texts: pa.Array, fold_case: bool = False) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words of a text column, and the offsets of each row's words.

    ``fold_case`` treats A-Z as a-z.
    """
    raw, starts, ends, offsets = word_spans(texts)
    if not len(starts):
        return np.empty(0, np.uint64), offsets
    return span_hashes((_FOLDED if fold_case else _CODES)[raw], starts, ends), offsets


def window_hashes(words: np.ndarray, offsets: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``size`` words inside one row, and their start positions."""
    if len(words) < size:
        return np.empty(0, np.uint64), np.empty(0, np.int64)
    owner = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))
    starts = np.flatnonzero(owner[: len(words) - size + 1] == owner[size - 1:])
    return span_hashes(words, starts, starts + size), starts
