"""Finding passages of benchmark questions and answers in documents.

All passages form one Aho-Corasick automaton over words, so a text is read once
however many passages there are.  It sees words in their normalised form; where
they stand in the original text is kept beside them, so every hit can be shown
or cut out there.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import reduce

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clicktide.llm.arrow import stored, text_slices, whole_text
from clicktide.llm.wordhash import FOLDED_VALUES, LETTER_BYTES, SpanHasher, blocks, mix, text_bytes

# Words of benchmark items in one automaton (some 400 bytes each in every worker); more items take further automatons.
AUTOMATON_WORDS = 400_000

HITS = "row long, doc_id long, n_words long, items array<string>, hits array<struct<start:int,end:int>>"


def _words(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """Per text: its bytes, and hash, start and end of every word.

    Words are runs of ASCII letters and digits and of all characters beyond
    ASCII; ``A``-``Z`` count as ``a``-``z``.
    """
    data, bounds = text_bytes(texts)
    for a, b in blocks(bounds):
        part, span = data[bounds[a] : bounds[b]], bounds[a : b + 1] - bounds[a]
        # A gap before each text and at the end keeps words of different texts apart.
        letter = np.insert(LETTER_BYTES[part], span, False)
        edges = np.flatnonzero(letter[1:] != letter[:-1])
        starts, ends = edges[::2], edges[1::2]
        text = np.searchsorted(span + np.arange(len(span)), starts, side="right") - 1
        starts, ends = starts - text, ends - text
        hashes = mix(SpanHasher(part, FOLDED_VALUES)(starts, ends)) if len(starts) else starts.astype(np.uint64)
        cuts = np.searchsorted(text, np.arange(b - a + 1))
        for i, (first, last) in enumerate(zip(cuts.tolist(), cuts[1:].tolist())):
            yield part[span[i] : span[i + 1]], hashes[first:last], starts[first:last] - span[i], ends[first:last] - span[i]


class PassageFinder:
    """Finds the passages of ``window`` words of all items; an item with fewer words is one passage."""

    def __init__(self, items: Sequence[tuple[str | None, str | None]], window: int):
        found = [(name, hashes) for (name, _), (_, hashes, _, _) in zip(items, _words(pa.array([text for _, text in items], pa.large_string()))) if len(hashes)]
        self._known = np.unique(np.concatenate([np.zeros(0, dtype=np.uint64), *[hashes for _, hashes in found]]))
        self._names = [name for name, _ in found]
        owners: dict[tuple[int, ...], list[int]] = {}
        for item, (_, hashes) in enumerate(found):
            numbers = (np.searchsorted(self._known, hashes) + 1).tolist()
            for at in range(max(1, len(numbers) - window + 1)):
                owners.setdefault(tuple(numbers[at : at + window]), []).append(item)
        self._owners = list(owners.values())
        self._sizes = np.array([len(passage) for passage in owners], dtype=np.int64)
        self._automaton = ahocorasick.Automaton(ahocorasick.STORE_INTS, ahocorasick.KEY_SEQUENCE)
        for number, passage in enumerate(owners):
            self._automaton.add_word(passage, number)
        self._automaton.make_automaton()

    def numbers(self, hashes: np.ndarray) -> np.ndarray:
        """Words as the automaton knows them; 0 for words that no item has."""
        at = np.minimum(np.searchsorted(self._known, hashes), len(self._known) - 1)
        return np.where(self._known[at] == hashes, at + 1, 0)

    def __call__(self, hashes: np.ndarray) -> tuple[np.ndarray, set[str]]:
        """Whether each word of a text is inside a passage, and the names of the items found."""
        inside = np.zeros(len(hashes) + 1, dtype=np.int64)
        if len(self._known) == 0 or len(hashes) == 0:
            return inside[:-1] > 0, set()
        matches = list(self._automaton.iter(tuple(self.numbers(hashes).tolist())))
        if matches:
            last, passage = np.array(matches).T
            np.add.at(inside, last - self._sizes[passage] + 1, 1)
            np.add.at(inside, last + 1, -1)
            matches = {item for number in np.unique(passage).tolist() for item in self._owners[number]}
        return np.cumsum(inside)[:-1] > 0, {self._names[item] for item in matches}


def _places(data: np.ndarray, inside: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> list[dict[str, int]]:
    """Character positions in the original text of the words inside passages."""
    if not inside.any():
        return []
    characters = np.concatenate([[0], np.cumsum((data & 0xC0) != 0x80)])
    return [{"start": a, "end": b} for a, b in zip(characters[starts[inside]].tolist(), characters[ends[inside]].tolist())]


def _scan(docs: DataFrame, items: list[tuple[str | None, str | None]], window: int) -> DataFrame:
    shared = docs.sparkSession.sparkContext.broadcast(items)

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        find = PassageFinder(shared.value, window)
        for batch in text_slices(batches):
            rows = []
            for data, hashes, starts, ends in _words(batch["text"]):
                inside, names = find(hashes)
                rows.append((len(hashes), sorted(names - {None}), _places(data, inside, starts, ends)))
            place = pa.struct([("start", pa.int32()), ("end", pa.int32())])
            columns = [pa.array(c, t) for c, t in zip(zip(*rows), (pa.int64(), pa.list_(pa.string()), pa.list_(place)))]
            yield pa.RecordBatch.from_arrays([batch["row"], batch["doc_id"], *columns], ["row", "doc_id", "n_words", "items", "hits"])

    return docs.mapInArrow(scan, HITS)


def _automaton_parts(benchmark: DataFrame) -> list[list[tuple[str | None, str | None]]]:
    """Items in groups that each fit one automaton; only one group is held by the workers of a scan."""
    items = benchmark.select(F.col("item_id").cast("string").alias("item"), whole_text()).where(F.length("text") > 0)
    total = items.agg(F.sum(F.length("text") / 2 + 1)).first()[0] or 0
    parts = int(total // (AUTOMATON_WORDS * 2)) + 1
    part = F.pmod(F.xxhash64("item", "text"), F.lit(parts))
    return [[tuple(row) for row in items.where(part == i).toLocalIterator()] for i in range(parts)]


def find_passages(docs: DataFrame, benchmark: DataFrame, window: int = 10) -> DataFrame:
    """Where documents hold ``window`` consecutive words of a benchmark item.

    Takes ``doc_id`` and ``text`` of documents and ``item_id`` and ``text`` of
    items; NULL and empty texts have no words, and items without words are never
    found.  An item with fewer words than ``window`` counts as a whole.  Rows
    with the same ``item_id`` are one item; what is found of items without an id
    is marked but not listed.  Returns one row per row of ``docs``: ``doc_id``,
    ``n_words``, ``items`` (ids of the items found, as sorted texts) and
    ``hits`` (where in the original text each word inside a passage stands, in
    characters, ``end`` excluded).
    """
    parts = _automaton_parts(benchmark)
    numbered = docs.select(F.monotonically_increasing_id().alias("row"), "doc_id", whole_text())
    if len(parts) == 1:
        return _scan(numbered, parts[0], window).drop("row")
    numbered = stored(numbered, "numbered_texts")
    scans = reduce(DataFrame.union, [_scan(numbered, part, window) for part in parts])
    merged = [F.array_sort(F.array_distinct(F.flatten(F.collect_list(c)))).alias(c) for c in ("items", "hits")]
    return scans.groupBy("row", "doc_id", "n_words").agg(*merged).drop("row")
