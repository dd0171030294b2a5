"""Words and word windows of whole texts as 64-bit hashes, vectorised over Arrow batches.

A word is a maximal run of bytes other than space and the controls 9 to 13,
so words never depend on a locale or a Unicode version.  Hashing runs over
the flat byte buffer of a batch: cost is linear in the bytes, whatever the
number or the length of the texts.  Nulls count as empty texts.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Texts are hashed in pieces of about this many bytes, so a task's memory does not follow its batch size.
CHUNK_BYTES = 1 << 20

_BASE = np.uint64(0x9E3779B97F4A7C15)
_SHIFT = np.uint64(32)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values (an xor-shift and multiply finaliser)."""
    x = x ^ (x >> _SHIFT)
    x = x * np.uint64(0xD6E8FEB86659FD93)
    x = x ^ (x >> _SHIFT)
    x = x * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> _SHIFT)


def odd_multipliers(n: int, seed: int = 0) -> np.ndarray:
    """``n`` fixed odd 64-bit multipliers."""
    return mix((np.arange(1, n + 1, dtype=np.uint64) + np.uint64(seed * 1000003)) * _BASE) | np.uint64(1)


def chunks(batches: Iterable[pa.RecordBatch], column: str, max_bytes: int = CHUNK_BYTES) -> Iterator[pa.RecordBatch]:
    """The rows of ``batches`` again, in slices whose texts hold about ``max_bytes``; a longer text is a slice alone."""
    for batch in batches:
        if not batch.num_rows:
            continue
        sizes = np.asarray(pc.fill_null(pc.binary_length(batch.column(column)), 0), dtype=np.int64)
        ends = np.cumsum(sizes)
        start = 0
        while start < batch.num_rows:
            before = ends[start] - sizes[start]
            stop = max(start + 1, int(np.searchsorted(ends, before + max_bytes, side="right")))
            yield batch.slice(start, stop - start)
            start = stop


def flat_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All bytes of the texts in a row, and each text's start in them (one more entry for the end)."""
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    texts = pa.concat_arrays([texts])  # drops the offset of a slice
    offsets = np.frombuffer(texts.buffers()[1], dtype=np.int64, count=len(texts) + 1, offset=8 * texts.offset)
    data = texts.buffers()[2]
    raw = np.frombuffer(data, dtype=np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return raw[offsets[0] : offsets[-1]], offsets - offsets[0]


def word_starts(raw: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Byte starts and ends of all words, and the index of each text's first word (one more entry for the end)."""
    inside = np.ones(len(raw) + 1, dtype=bool)
    inside[:-1] = (raw != 32) & ((raw < 9) | (raw > 13))
    inside[-1] = False
    edge = np.zeros(len(raw) + 1, dtype=bool)
    edge[offsets] = True
    begins = inside.copy()
    begins[1:] &= ~inside[:-1] | edge[1:]
    starts = np.flatnonzero(begins)
    stops = np.flatnonzero(inside[:-1] & (~inside[1:] | edge[1:])) + 1 if len(raw) else starts
    return starts, stops, np.searchsorted(starts, offsets)


def hash_words(texts: pa.Array, fold_case: bool = False) -> tuple[np.ndarray, np.ndarray]:
    """A hash for each word of the texts in order, and the index of each text's first word (one more for the end).

    ``fold_case`` lower-cases A-Z only.
    """
    raw, offsets = flat_bytes(texts)
    starts, stops, first = word_starts(raw, offsets)
    if not len(starts):
        return np.zeros(0, np.uint64), first
    if fold_case:
        raw = raw + np.where((raw >= 65) & (raw <= 90), np.uint8(32), np.uint8(0))
    lengths = stops - starts
    ends = np.cumsum(lengths)
    within = np.arange(ends[-1]) - np.repeat(ends - lengths, lengths)
    powers = np.multiply.accumulate(np.full(int(lengths.max()), _BASE))
    values = (raw[within + np.repeat(starts, lengths)].astype(np.uint64) + np.uint64(1)) * powers[within]
    return mix(np.add.reduceat(values, ends - lengths)), first


def windows(hashes: np.ndarray, first: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of every run of ``size`` words inside a text; a shorter text with words gives its whole sequence as one.

    Returns the window hashes and the index of each text's first window (one more entry for the end).
    """
    counts = np.diff(first)
    many = np.where(counts >= size, counts - size + 1, np.minimum(counts, 1))
    out_first = np.concatenate([[0], np.cumsum(many)])
    if not out_first[-1]:
        return np.zeros(0, np.uint64), out_first
    at = np.arange(out_first[-1]) - np.repeat(out_first[:-1], many) + np.repeat(first[:-1], many)
    left = np.repeat(first[1:], many) - at
    total = np.zeros(len(at), np.uint64)
    for i, factor in enumerate(odd_multipliers(size)):
        there = left > i
        total += np.where(there, hashes[np.minimum(at + i, len(hashes) - 1)] * factor, np.uint64(i))
    return mix(total), out_first
