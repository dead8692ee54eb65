"""Words and word n-grams of Arrow text columns as 64-bit hashes, in numpy.

A word is a run of bytes other than space, tab, line feed, vertical tab, form
feed and carriage return; ``A``-``Z`` count as ``a``-``z``.  Both rules work on
single bytes of UTF-8, so a whole column is hashed with a few array operations
and no Python string per word.

The hash of a word is a polynomial over random per-byte values modulo 2**64,
followed by a bit mixer.  Two different words share a hash with a probability
of about 2**-60, which callers treat as never.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

SPACE_BYTES = (0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D)
# Texts are hashed in blocks of about this many bytes, so that the work arrays
# (8 bytes a character) stay small; a longer text is a block of its own.
BLOCK_BYTES = 1 << 18

_BASE = 0x9E3779B97F4A7C15  # odd, 5 modulo 8: powers repeat only after 2**62 steps
_INVERSE = pow(_BASE, -1, 1 << 64)


# A random odd 64-bit value per byte, and the same with upper-case letters taking the lower-case value.
BYTE_VALUES = np.random.Generator(np.random.PCG64(7)).integers(1, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
FOLDED_VALUES = BYTE_VALUES.copy()
FOLDED_VALUES[ord("A") : ord("Z") + 1] = BYTE_VALUES[ord("a") : ord("z") + 1]
WORD_BYTES = np.ones(256, dtype=bool)
WORD_BYTES[list(SPACE_BYTES)] = False
# For words without their punctuation: ASCII letters and digits, and all of other scripts.
LETTER_BYTES = np.array([b >= 0x80 or chr(b).isalnum() for b in range(256)])
_powers = {base: np.ones(1, dtype=np.uint64) for base in (_BASE, _INVERSE)}


def _powers_of(base: int, n: int) -> np.ndarray:
    """The first ``n`` powers of ``base`` modulo 2**64."""
    if len(_powers[base]) < n:
        steps = np.full(max(n, BLOCK_BYTES), base, dtype=np.uint64)
        steps[0] = 1
        _powers[base] = np.multiply.accumulate(steps)
    return _powers[base][:n]


def mix(h: np.ndarray) -> np.ndarray:
    """Spread the entropy of 64-bit values over all their bits (one-to-one)."""
    h = h ^ (h >> np.uint64(32))
    h = h * np.uint64(0xD6E8FEB86659FD93)
    h ^= h >> np.uint64(32)
    h *= np.uint64(0xD6E8FEB86659FD93)
    h ^= h >> np.uint64(32)
    return h


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a text column in one array, and each text's offsets (null: empty)."""
    texts = texts.cast(pa.large_string()).fill_null("")
    if len(texts) == 0:
        return np.zeros(0, dtype=np.uint8), np.zeros(1, dtype=np.int64)
    _, offsets, data = texts.buffers()
    bounds = np.frombuffer(offsets, dtype=np.int64)[texts.offset : texts.offset + len(texts) + 1]
    flat = np.frombuffer(data, dtype=np.uint8) if data is not None and data.size else np.zeros(0, dtype=np.uint8)
    return flat[bounds[0] : bounds[-1]], bounds - bounds[0]


def blocks(bounds: np.ndarray, limit: int = BLOCK_BYTES) -> Iterator[tuple[int, int]]:
    """Cut texts with these offsets into consecutive index ranges of about ``limit`` bytes."""
    first, n = 0, len(bounds) - 1
    while first < n:
        last = int(np.searchsorted(bounds, bounds[first] + limit, side="right")) - 1
        last = min(max(last, first + 1), n)
        yield first, last
        first = last


class SpanHasher:
    """Hashes of any spans of a block of bytes, from one running sum over the block."""

    def __init__(self, data: np.ndarray, values: np.ndarray):
        self.terms = values[data]
        self.terms *= _powers_of(_BASE, len(data))
        self.sums = np.cumsum(self.terms, dtype=np.uint64)

    def __call__(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Unmixed hashes of the non-empty spans ``[start, end)``."""
        return (self.sums[ends - 1] - self.sums[starts] + self.terms[starts]) * _powers_of(_INVERSE, len(self.sums))[starts]


def _hash_block(data: np.ndarray, bounds: np.ndarray, word_bytes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    n = len(data)
    if n == 0:
        return np.zeros(0, dtype=np.uint64), np.zeros(len(bounds) - 1, dtype=np.int64)
    word = word_bytes[data]
    after, before = np.empty(n, dtype=bool), np.empty(n, dtype=bool)
    after[0], after[1:] = False, word[:-1]
    before[-1], before[:-1] = False, word[1:]
    after[bounds[:-1][bounds[:-1] < n]] = False
    before[bounds[1:][bounds[1:] > 0] - 1] = False
    starts = np.flatnonzero(word & ~after)
    ends = np.flatnonzero(word & ~before) + 1
    return mix(SpanHasher(data, FOLDED_VALUES)(starts, ends)), np.diff(np.searchsorted(starts, bounds))


def word_hashes(texts: pa.Array, word_bytes: np.ndarray = WORD_BYTES) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words of a text column in order, and the word offsets of each text."""
    data, bounds = text_bytes(texts)
    hashes, counts = [np.zeros(0, dtype=np.uint64)], [np.zeros(0, dtype=np.int64)]
    for first, last in blocks(bounds):
        span = bounds[first : last + 1]
        h, c = _hash_block(data[span[0] : span[-1]], span - span[0], word_bytes)
        hashes.append(h)
        counts.append(c)
    return np.concatenate(hashes), np.concatenate([[0], np.cumsum(np.concatenate(counts))]).astype(np.int64)


def join_hashes(*parts: np.ndarray) -> np.ndarray:
    """One hash per position for a sequence of word hashes; order matters."""
    total = parts[0].copy()
    for part in parts[1:]:
        total *= np.uint64(_BASE)
        total += part
    return mix(total)
