"""Encoding whole texts through their distinct words, with identical results.

A byte-pair tokenizer never joins characters across the start of a white-space
run, so a text can be cut there and each piece encoded on its own.  Words
repeat far more often than texts do: every distinct piece is encoded once per
Python worker, and the ids of whole texts are then put together by array
operations.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Sequence

import numpy as np
import pyarrow as pa

from clicktide.llm.wordhash import BYTE_VALUES, SpanHasher, blocks, mix, text_bytes

# White space outside ASCII, as UTF-8 bytes: U+0085, U+00A0, U+1680, U+2000-200A, U+2028, U+2029, U+202F, U+205F, U+3000.
WIDE_SPACES = tuple(chr(c).encode() for c in (0x85, 0xA0, 0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000))
_WIDE = np.array(sorted(int.from_bytes(s[-3:], "big") for s in WIDE_SPACES))
_LETTER, _MARK = np.zeros(256, dtype=bool), np.zeros(256, dtype=bool)
_LETTER[[b for b in range(128) if chr(b).isalpha()]] = True
_MARK[[b for b in range(33, 127) if not chr(b).isalnum()]] = True
# Pieces remembered per worker; beyond it the memory starts anew.
REMEMBERED = 1_500_000


def _after_wide_space(data: np.ndarray, at: np.ndarray) -> np.ndarray:
    """Whether a white-space character outside ASCII ends right before each position."""
    found = np.zeros(len(at), dtype=bool)
    near = np.flatnonzero((at > 1) & (data[at - 1] >= 0x80))
    p = at[near]
    two = data[p - 2].astype(np.int64) << 8 | data[p - 1]
    three = np.where(p > 2, data[p - 3].astype(np.int64) << 16, 0) | two
    found[near] = np.isin(two, _WIDE) | np.isin(three, _WIDE)
    return found


class PieceEncoder:
    """Token ids of text columns.

    ``encode`` maps pieces of text to their ids.  Texts are cut where a run of
    ``spaces`` begins, but not behind a white-space character outside ASCII,
    which belongs to the same run.  With ``marks_apart`` they are also cut
    between an ASCII letter and an ASCII mark, for tokenizers that never join
    the two in this order.  Strings in ``whole`` are pieces of their own
    wherever they occur; the text ends before them and begins anew behind them.
    """

    def __init__(
        self, encode: Callable[[list[str]], Sequence[Sequence[int]]], spaces: Sequence[int], marks_apart: bool = False, whole: Sequence[str] = ()
    ):
        self._encode = encode
        # Of strings that begin at the same place, the longest counts.
        self._whole = re.compile(b"|".join(re.escape(w.encode()) for w in sorted(whole, key=len, reverse=True))) if whole else None
        self._marks_apart = marks_apart
        self._space = np.zeros(256, dtype=bool)
        self._space[list(spaces)] = True
        self._forget()

    def _forget(self) -> None:
        self._known = np.zeros(0, dtype=np.uint64)
        self._slot = np.zeros(0, dtype=np.int64)
        self._first = np.zeros(1, dtype=np.int64)  # where the ids of each slot begin
        self._ids = np.zeros(0, dtype=np.uint32)

    def _starts(self, data: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        space = self._space[data]
        cut = space.copy()
        cut[1:] &= ~space[:-1]
        at = np.flatnonzero(cut)
        cut[at[_after_wide_space(data, at)]] = False
        if self._marks_apart:
            cut[1:] |= _LETTER[data[:-1]] & _MARK[data[1:]]
        for a, b in self._whole_strings(data, bounds):
            cut[a:b] = False
            cut[a] = True
            cut[b : b + 1] = True
        cut[bounds[:-1][bounds[:-1] < len(data)]] = True
        return np.flatnonzero(cut)

    def _whole_strings(self, data: np.ndarray, bounds: np.ndarray) -> list[tuple[int, int]]:
        """Where strings that are pieces of their own begin and end, none across two texts."""
        raw = data.tobytes() if self._whole else b""
        if not self._whole or not self._whole.search(raw):
            return []
        ends = bounds.tolist()
        return [found.span() for a, b in zip(ends, ends[1:]) for found in self._whole.finditer(raw, a, b)]

    def _learn(self, keys: np.ndarray, data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> None:
        raw = data.tobytes()
        encoded = self._encode([raw[a:b].decode("utf-8", "replace") for a, b in zip(starts.tolist(), ends.tolist())])
        sizes = np.fromiter(map(len, encoded), dtype=np.int64, count=len(encoded))
        flat = np.fromiter((i for ids in encoded for i in ids), dtype=np.uint32, count=int(sizes.sum()))
        slots = np.arange(len(keys)) + len(self._first) - 1
        self._first = np.concatenate([self._first, self._first[-1] + np.cumsum(sizes)])
        self._ids = np.concatenate([self._ids, flat])
        at = np.searchsorted(self._known, keys)
        self._known = np.insert(self._known, at, keys)
        self._slot = np.insert(self._slot, at, slots)

    def _slots(self, data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The remembered slot of every piece of a block, and the number of pieces before each bound."""
        if len(data) == 0:
            return np.zeros(0, dtype=np.int64), np.zeros(len(bounds), dtype=np.int64)
        starts = self._starts(data, bounds)
        ends = np.append(starts[1:], len(data))
        keys, first, back = np.unique(mix(SpanHasher(data, BYTE_VALUES)(starts, ends)), return_index=True, return_inverse=True)
        if len(self._known) + len(keys) > REMEMBERED:
            self._forget()
        at = np.searchsorted(self._known, keys)
        new = np.ones(len(keys), dtype=bool)
        inside = at < len(self._known)
        new[inside] = self._known[at[inside]] != keys[inside]
        if new.any():
            self._learn(keys[new], data, starts[first[new]], ends[first[new]])
            at = np.searchsorted(self._known, keys)
        return self._slot[at][back], np.searchsorted(starts, bounds)

    def counts(self, texts: pa.Array) -> np.ndarray:
        """Number of tokens of each text."""
        data, bounds = text_bytes(texts)
        out = [np.zeros(0, dtype=np.int64)]
        for a, b in blocks(bounds, 1 << 21):
            slots, pieces = self._slots(data[bounds[a] : bounds[b]], bounds[a : b + 1] - bounds[a])
            total = np.concatenate([[0], np.cumsum(np.diff(self._first)[slots])])
            out.append(np.diff(total[pieces]))
        return np.concatenate(out)

    def ids(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Token ids of all texts in one array, and each text's offsets."""
        data, bounds = text_bytes(texts)
        out, sizes = [np.zeros(0, dtype=np.uint32)], [np.zeros(1, dtype=np.int64)]
        for a, b in blocks(bounds, 1 << 21):
            slots, pieces = self._slots(data[bounds[a] : bounds[b]], bounds[a : b + 1] - bounds[a])
            length = np.diff(self._first)[slots]
            total = np.concatenate([[0], np.cumsum(length)])
            out.append(self._ids[np.repeat(self._first[slots] - total[:-1], length) + np.arange(total[-1])])
            sizes.append(np.diff(total[pieces]))
        return np.concatenate(out), np.cumsum(np.concatenate(sizes))
