"""Document fingerprints that add up: homomorphic hashes of a text's paragraphs.

Every paragraph (line) is hashed to a wide vector, and a document's fingerprint is
the sum of its paragraphs' vectors, each lane modulo a power of two.  The order of
paragraphs doesn't matter, and a paragraph can be added or taken away by
adding or subtracting its vector, without reading the rest.

A vector has two parts.  ``EXACT`` lanes of 64 bits are random for each paragraph, so
equal sums mean equal paragraphs.  ``SIGNS`` lanes of 16 bits add up +1 or -1 for
each pair of neighbouring words in the paragraph.  Their products estimate how many
word pairs two documents share, with a standard error of about 1 / sqrt(SIGNS).

Defined results: a null or empty text has one empty paragraph.  A text with very
many equal word pairs (over 32,767) can wrap a sign lane; this affects likeness only.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from thermoload.llm.words import flat_bytes, hash_words, mix, odd_multipliers, windows

EXACT = 8
SIGNS = 256
WIDTH = EXACT * 8 + SIGNS * 2

_LINE_BREAK = 10


def _paragraph_hashes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """A hash for each line of the texts, and the index of each text's first line (one more for the end)."""
    raw, offsets = flat_bytes(texts)
    joined = np.full(len(raw) + len(offsets) - 1, _LINE_BREAK, np.uint8)  # every text ends in a line break
    joined[np.arange(len(raw)) + np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))] = raw
    stops = np.flatnonzero(joined == _LINE_BREAK) + 1
    starts = np.concatenate([[0], stops[:-1]])
    within = np.arange(len(joined)) - np.repeat(starts, stops - starts)
    powers = np.multiply.accumulate(np.full(int((stops - starts).max(initial=1)), odd_multipliers(1, 7)[0]))
    values = (joined.astype(np.uint64) + np.uint64(1)) * powers[within]
    hashes = np.add.reduceat(values, starts) if len(starts) else values
    return mix(hashes), np.searchsorted(stops, offsets + np.arange(len(offsets)), side="right")


def _sum_runs(values: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Sums of the rows first[i] to first[i + 1] of ``values``; 0 for an empty run."""
    out = np.zeros((len(first) - 1, values.shape[1]), values.dtype)
    some = np.flatnonzero(np.diff(first))
    if len(some):
        out[some] = np.add.reduceat(values[: first[-1]], first[some], axis=0)
    return out


def fingerprints(texts: pa.Array) -> np.ndarray:
    """The fingerprint of each text, as rows of ``WIDTH`` bytes."""
    hashes, first = _paragraph_hashes(texts)
    exact = _sum_runs(mix(hashes[:, None] * odd_multipliers(EXACT, 1)), first)

    lines = pc.split_pattern(pc.fill_null(texts.cast(pa.large_string()), ""), "\n")
    pairs, line_first = windows(*hash_words(lines.flatten()), 2)
    pair_first = line_first[np.concatenate([[0], np.cumsum(np.asarray(pc.list_value_length(lines)))])]
    signs = np.zeros((len(texts), SIGNS), np.int16)
    seeds = odd_multipliers(SIGNS // 64, 3)
    for i, (a, b) in enumerate(zip(pair_first[:-1].tolist(), pair_first[1:].tolist(), strict=True)):
        own = pairs[a:b]
        for start in range(0, len(own), 4096):
            bits = np.unpackbits(mix(own[start : start + 4096, None] * seeds).view(np.uint8), axis=1)
            signs[i] += (2 * _column_sums(bits) - len(bits)).astype(np.int16)
    return np.hstack([exact.view(np.uint8), signs.view(np.uint8)])


def _column_sums(bits: np.ndarray) -> np.ndarray:
    """Column sums of 0/1 bytes: up to 255 rows fit a byte, so most additions are over bytes."""
    whole = len(bits) // 128 * 128
    total = bits[whole:].sum(axis=0, dtype=np.int64)
    if whole:
        total += bits[:whole].reshape(-1, 128, bits.shape[1]).sum(axis=1, dtype=np.uint8).sum(axis=0, dtype=np.int64)
    return total


def likeness(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Shared word pairs of two texts over all of theirs, from their fingerprints: about 0 for unlike ones, 1 for equal."""
    x, y = (np.ascontiguousarray(v[:, EXACT * 8 :]).view(np.int16).astype(float) for v in (a, b))
    both, either = (x * y).sum(axis=1), (x * x).sum(axis=1) + (y * y).sum(axis=1)
    found = np.divide(both, either - both, out=np.zeros(len(x)), where=either - both > 0)
    return np.where((a == b).all(axis=1), 1.0, np.clip(found, 0, 1))
