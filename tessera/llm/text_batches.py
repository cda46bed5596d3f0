"""Words of many texts at once, as NumPy arrays over an Arrow batch.

A word is a run of bytes other than the ASCII white space characters 0x20 and 0x09-0x0D, so
every other character, Unicode spaces included, belongs to a word.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_SPACE = np.zeros(256, dtype=bool)
_SPACE[[0x20, *range(0x09, 0x0E)]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[0x41:0x5B] += 0x20

# A word's hash is sum(code[byte] * BASE**position) modulo 2**64 with random odd codes.
_CODES = np.random.default_rng(20_240_917).integers(0, 2**64, 256, dtype=np.uint64) | np.uint64(1)
_BASE = 0x9E3779B97F4A7C15 | 5
_INVERSE = pow(_BASE, -1, 2**64)
_BLOCK = 1 << 18
_powers = {b: np.ones(1, dtype=np.uint64) for b in (_BASE, _INVERSE)}


@dataclass
class Words:
    """Words of a batch in text order: bounds in ``data`` and the number of their text."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    text: np.ndarray
    offsets: np.ndarray

    def per_text(self) -> np.ndarray:
        return np.bincount(self.text, minlength=len(self.offsets) - 1)


def text_bytes(texts: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts in a row, and where each text starts (nulls are empty)."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    offsets = np.frombuffer(texts.buffers()[1], dtype=np.int64)[texts.offset:texts.offset + len(texts) + 1]
    if len(texts) == 0 or texts.buffers()[2] is None:
        return np.zeros(0, dtype=np.uint8), np.zeros(len(texts) + 1, dtype=np.int64)
    data = np.frombuffer(texts.buffers()[2], dtype=np.uint8)[offsets[0]:offsets[-1]]
    return data, offsets - offsets[0]


def words_of(texts: pa.Array | pa.ChunkedArray, lower: bool = False, between: np.ndarray = _SPACE) -> Words:
    """All words of the texts; ``lower`` folds A-Z only, ``between`` marks the bytes outside words."""
    data, offsets = text_bytes(texts)
    if lower:
        data = _LOWER[data]
    inside = ~between[data]
    cut = np.zeros(len(data) + 1, dtype=bool)
    cut[offsets] = True
    starts = inside.copy()
    starts[1:] &= ~inside[:-1] | cut[1:-1]
    ends = inside
    ends[:-1] &= ~inside[1:] | cut[1:-1]
    starts, ends = np.flatnonzero(starts), np.flatnonzero(ends) + 1
    return Words(data, starts, ends, np.searchsorted(offsets, starts, side="right") - 1, offsets)


def _power(base: int, n: int) -> np.ndarray:
    if len(_powers[base]) < n:
        steps = np.full(max(n, _BLOCK * 2), base, dtype=np.uint64)
        steps[0] = 1
        _powers[base] = np.multiply.accumulate(steps)
    return _powers[base][:n]


def mixed(h: np.ndarray) -> np.ndarray:
    """Spread the hash over all 64 bits (a one-to-one mapping)."""
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    h = (h ^ (h >> np.uint64(29))) * np.uint64(0xD6E8FEB86659FD93)
    return h ^ (h >> np.uint64(32))


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each span of bytes; spans are ordered and don't overlap.

    Works through blocks of about 256 KB, so memory doesn't follow the length of a text.
    """
    out = np.zeros(len(starts), dtype=np.uint64)
    i = 0
    while i < len(starts):
        j = max(i + 1, int(np.searchsorted(ends, starts[i] + _BLOCK, side="right")))
        low, high = int(starts[i]), int(ends[j - 1])
        sums = np.zeros(high - low + 1, dtype=np.uint64)
        np.cumsum(_CODES[data[low:high]] * _power(_BASE, high - low), out=sums[1:])
        a, b = starts[i:j] - low, ends[i:j] - low
        out[i:j] = (sums[b] - sums[a]) * _power(_INVERSE, high - low)[a]
        i = j
    return mixed(out)


def slices(batch: pa.RecordBatch, text: int, most_bytes: int = 4_000_000) -> Iterator[pa.RecordBatch]:
    """Parts of ``batch`` whose texts hold about ``most_bytes``; a longer text is a part alone."""
    sizes = pc.fill_null(pc.binary_length(batch.column(text)), 0).to_numpy(zero_copy_only=False).astype(np.int64)
    ends, start = np.cumsum(sizes), 0
    while start < len(batch):
        before = ends[start - 1] if start else 0
        stop = max(start + 1, int(np.searchsorted(ends, before + most_bytes, side="right")))
        yield batch.slice(start, stop - start)
        start = stop
