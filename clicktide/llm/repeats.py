"""Removing long byte strings that occur more than once in a corpus.

A suffix array of all texts would be far too large, so only suffixes at anchors
are sorted: positions chosen by the content around them, such that every string
of the full length holds one, at the same place wherever the string occurs.
The suffixes of one anchor string form an enhanced suffix array.  A scan with a
stack finds the tree of their common prefixes, and the diversity of what stands
to their left tells how far each repeat reaches, for all its occurrences.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clicktide.llm.arrow import join_texts, map_texts, stored, whole_text
from clicktide.llm.wordhash import BYTE_VALUES, SpanHasher, blocks, mix, text_bytes

ANCHOR_BYTES = 32
# Surroundings of one anchor string that a task sorts; more are sorted in pairs of blocks.
TASK_SUFFIXES = 8192


def _anchors(data: np.ndarray, bounds: np.ndarray, hasher: SpanHasher, length: int) -> np.ndarray:
    """Positions with the least hash in some window of ``length`` bytes of one text."""
    if len(data) < length:
        return np.zeros(0, dtype=np.int64)
    at = np.arange(len(data) - ANCHOR_BYTES + 1)
    keys = mix(hasher(at, at + ANCHOR_BYTES)) & ~np.uint64(0xFFFFFFFF) | at.astype(np.uint64)
    wide, span = length - ANCHOR_BYTES + 1, 1
    while 2 * span <= wide:
        keys = np.minimum(keys[:-span], keys[span:])
        span *= 2
    keys = np.minimum(keys[: len(data) - length + 1], keys[wide - span :][: len(data) - length + 1])
    inside = np.zeros(len(keys) + 1, dtype=np.int64)
    for edge, change in ((bounds[:-1], 1), (np.maximum(bounds[1:] - length + 1, bounds[:-1]), -1)):
        np.add.at(inside, np.minimum(edge, len(keys)), change)
    chosen = (keys[np.cumsum(inside[:-1]) > 0] & np.uint64(0xFFFFFFFF)).astype(np.int64)
    return np.unique(chosen)


ANCHORED = "doc_id long, n_bytes long, text_sha256 string, at array<int>, key array<long>, around array<long>"


def _anchored(docs: DataFrame, length: int) -> DataFrame:
    """Anchors of every text: position, hash of the anchor string, hash of all that its windows cover."""

    def find(batch: pa.RecordBatch) -> pa.RecordBatch:
        data, bounds = text_bytes(batch["text"])
        found: list[list[np.ndarray]] = [[], [], []]
        counts = [np.zeros(1, dtype=np.int64)]
        for first, last in blocks(bounds):
            span = bounds[first : last + 1] - bounds[first]
            part = data[bounds[first] : bounds[last]]
            hasher = SpanHasher(part, BYTE_VALUES)
            at = _anchors(part, span, hasher, length)
            own = np.searchsorted(span, at, side="right") - 1
            begin, end = np.maximum(at - length + ANCHOR_BYTES, span[own]), np.minimum(at + length, span[own + 1])
            cut = ((at - begin) << 32 | (end - at)).astype(np.uint64)
            around = mix(hasher(begin, end) ^ mix(cut)) if len(at) else at.astype(np.uint64)
            key = mix(hasher(at, at + ANCHOR_BYTES)) if len(at) else at.astype(np.uint64)
            for values, new in zip(found, (at - span[own], key, around)):
                values.append(new)
            counts.append(np.bincount(own, minlength=last - first))
        offsets = pa.array(np.cumsum(np.concatenate(counts)), pa.int32())
        at, key, around = (np.concatenate(values) if values else np.zeros(0, dtype=np.int64) for values in found)
        lists = [pa.ListArray.from_arrays(offsets, v) for v in (pa.array(at, pa.int32()), pa.array(key.view(np.int64)), pa.array(around.view(np.int64)))]
        return pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(np.diff(bounds)), batch["text_sha256"], *lists], ["doc_id", "n_bytes", "text_sha256", "at", "key", "around"])

    texts = docs.select("doc_id", whole_text()).withColumn("text_sha256", F.sha2("text", 256))
    return map_texts(texts, find, ANCHORED)


def _shared_prefixes(rows: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Order of the strings, and how many bytes each shares with the one before it in that order."""
    order = sorted(range(len(rows)), key=rows.__getitem__)
    sizes = np.array([len(rows[i]) for i in order])
    table = np.frombuffer(b"".join(rows[i].ljust(int(sizes.max()) + 1, b"\0") for i in order), dtype=np.uint8).reshape(len(rows), -1)
    differ = table[1:] != table[:-1]
    same = np.where(differ.any(axis=1), differ.argmax(axis=1), table.shape[1])
    return np.array(order), np.concatenate([[0], np.minimum(same, np.minimum(sizes[1:], sizes[:-1]))])


def _intervals(common: np.ndarray) -> Iterator[tuple[int, int, int]]:
    """The tree of common prefixes: length, first and last row of every interval, by a scan with a stack."""
    stack = [(0, 0)]
    for row, value in enumerate([*common[1:].tolist(), 0], start=1):
        first = row - 1
        while stack and stack[-1][0] > value:
            length, first = stack.pop()
            yield length, first, row - 1
        if not stack or stack[-1][0] < value:
            stack.append((value, first))


def repeat_reach(before: list[bytes], behind: list[bytes], length: int) -> tuple[np.ndarray, np.ndarray]:
    """How far repeats of at least ``length`` bytes reach to both sides of each anchor (0, 0: none).

    ``before`` and ``behind`` are the bytes on either side of equal anchor
    strings, which ``behind`` begins with.
    """
    suffixes, common = _shared_prefixes(behind)
    prefixes, left_common = _shared_prefixes([text[::-1] for text in before])
    rank = np.empty(len(before), dtype=np.int64)
    rank[prefixes] = np.arange(len(before))
    left, right = np.zeros(len(before), dtype=np.int64), np.zeros(len(before), dtype=np.int64)
    most, between = int(left_common.max()), np.append(left_common, length)
    for size, first, last in _intervals(common):
        if size + most < length:
            continue
        # Rows of the interval in the order of what stands to their left; neighbours share the most.
        members = suffixes[first : last + 1]
        members = members[np.argsort(rank[members])]
        spots = rank[members]
        shared = np.minimum.reduceat(between, spots + 1)[:-1]
        reach = np.maximum(np.append(shared, 0), np.concatenate([[0], shared]))
        repeated = members[reach + size >= length]
        left[repeated] = np.maximum(left[repeated], reach[reach + size >= length])
        right[repeated] = np.maximum(right[repeated], size)
    return left, right


def _reaches(batches: Iterator[pa.RecordBatch], length: int) -> Iterator[pa.RecordBatch]:
    """Reach of the repeats around every anchor, for each run of rows with the same ``task``."""

    def reached(rows: list[tuple]) -> pa.RecordBatch:
        keys, around, before, behind = map(list, zip(*rows))
        left, right = repeat_reach(before, behind, length) if len(rows) > 1 else (np.zeros(1, dtype=np.int64),) * 2
        found = right > 0
        return pa.RecordBatch.from_arrays(
            [pa.array(np.array(keys)[found]), pa.array(np.array(around)[found]), pa.array(left[found]), pa.array(right[found])], ["key", "around", "left", "right"]
        )

    task, rows = None, []
    for batch in batches:
        columns = [batch[name].to_pylist() for name in ("task", "key", "around", "before", "behind")]
        for name, *row in zip(*columns):
            if name != task and rows:
                yield reached(rows)
                rows = []
            task = name
            rows.append(tuple(row))
    if rows:
        yield reached(rows)


def _surroundings(docs: DataFrame, places: DataFrame, length: int) -> DataFrame:
    """The bytes on both sides of the anchors at ``places`` (``id``, ``at``, ``key``, ``around``, ``tasks``)."""
    wanted = places.groupBy("id").agg(F.collect_list(F.struct("at", "key", "around", "tasks")).alias("places"))
    schema = "key long, around long, tasks array<string>, before binary, behind binary"

    def cut(batch: pa.RecordBatch) -> pa.RecordBatch:
        rows = []
        for text, spots in zip(batch["text"], batch["places"].to_pylist()):
            raw = text.as_py().encode()
            rows += [(p["key"], p["around"], p["tasks"], raw[max(0, p["at"] - length + ANCHOR_BYTES) : p["at"]], raw[p["at"] : p["at"] + length]) for p in spots]
        types = (pa.int64(), pa.int64(), pa.list_(pa.string()), pa.binary(), pa.binary())
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], ["key", "around", "tasks", "before", "behind"])

    return map_texts(join_texts(docs, stored(wanted, "places")), cut, schema)


def remove_repeats(docs: DataFrame, length: int = 400) -> DataFrame:
    """Remove every byte covered by a string of ``length`` bytes that also starts elsewhere.

    Texts are taken as UTF-8 (NULL: empty) and judged as they come, not by what
    is left of others; matches stay within documents.  Returns one row per row
    of ``docs``: ``doc_id``, ``n_bytes``, ``n_removed``, ``n_spans`` (maximal
    removed runs), ``kept`` (what is left, as bytes; NULL if the text is
    unchanged) and ``kept_sha256``.
    """
    anchored = stored(_anchored(docs, length), "anchors")
    texts = stored(anchored.groupBy("text_sha256").agg(F.min("doc_id").alias("id"), F.count(F.lit(1)).alias("copies")), "texts")
    single = anchored.join(texts.select("id"), F.col("doc_id") == F.col("id"), "left_semi").dropDuplicates(["doc_id"])
    spots = single.select(F.col("doc_id").alias("id"), "n_bytes", F.explode(F.arrays_zip("at", "key", "around")).alias("spot")).select("id", "n_bytes", "spot.*")

    # Equal surroundings are repeated as a whole; only anchors with different ones need their bytes.
    around = spots.groupBy("key", "around").agg(F.count(F.lit(1)).alias("n"), F.min(F.struct("id", "at", "n_bytes")).alias("one"))
    around = stored(around.select("key", "around", "n", "one.*"), "around")
    several = around.groupBy("key").agg(F.count(F.lit(1)).alias("rows")).where("rows > 1")
    several = several.select("key", F.ceil(F.col("rows") / TASK_SUFFIXES).alias("blocks"))
    placed = around.join(several, "key").withColumn("block", F.pmod(F.col("around"), "blocks"))
    others = F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)
    tasks = F.transform(others, lambda i: F.concat_ws("/", "key", F.least(i, "block"), F.greatest(i, "block"))).alias("tasks")
    sides = _surroundings(docs, placed.select("id", "at", "key", "around", tasks), length)
    dealt = sides.withColumn("task", F.explode("tasks")).drop("tasks").repartition("task").sortWithinPartitions("task")
    partial_reach = dealt.mapInArrow(partial(_reaches, length=length), "key long, around long, left long, right long")
    left, right = F.least("at", F.lit(length - ANCHOR_BYTES)), F.least(F.col("n_bytes") - F.col("at"), F.lit(length))
    full_reach = around.where("n > 1").select("key", "around", left.cast("long").alias("left"), right.alias("right")).where(F.col("left") + F.col("right") >= length)
    reach = stored(partial_reach.union(full_reach).groupBy("key", "around").agg(F.max("left").alias("left"), F.max("right").alias("right")), "reach")

    runs = spots.join(reach, ["key", "around"]).groupBy("id").agg(
        F.collect_list(F.struct((F.col("at") - F.col("left")).alias("start"), (F.col("at") + F.col("right")).alias("end"))).alias("runs")
    )
    lone = texts.where("copies = 1").select("id")

    def remove(batch: pa.RecordBatch) -> pa.RecordBatch:
        rows = []
        for text, found in zip(batch["text"], batch["runs"].to_pylist()):
            raw, kept, end, spans = text.as_py().encode(), [], 0, 0
            for run in sorted((r["start"], r["end"]) for r in found):
                if run[0] > end or not spans:
                    kept.append(raw[end : run[0]])
                    spans += 1
                end = max(end, run[1])
            left_over = b"".join([*kept, raw[end:]])
            rows.append((len(raw) - len(left_over), spans, left_over, hashlib.sha256(left_over).hexdigest()))
        types = (pa.int64(), pa.int64(), pa.binary(), pa.string())
        columns = [pa.array(c, t) for c, t in zip(zip(*rows), types)]
        return pa.RecordBatch.from_arrays([batch["id"], *columns], ["id", "n_removed", "n_spans", "kept", "kept_sha256"])

    removed = map_texts(join_texts(docs, stored(runs.join(lone, "id", "left_semi"), "runs")), remove, "id long, n_removed long, n_spans long, kept binary, kept_sha256 string")
    # A text with copies is covered by them from end to end, if it is long enough.
    copied = (F.col("copies") > 1) & (F.col("n_bytes") >= length)
    rows = anchored.select("doc_id", "n_bytes", "text_sha256").join(texts.select("text_sha256", "copies"), "text_sha256")
    return rows.join(removed, F.col("doc_id") == F.col("id"), "left").select(
        "doc_id",
        "n_bytes",
        F.when(copied, F.col("n_bytes")).otherwise(F.coalesce("n_removed", F.lit(0))).alias("n_removed"),
        F.when(copied, 1).otherwise(F.coalesce("n_spans", F.lit(0))).cast("long").alias("n_spans"),
        F.when(copied, F.lit(b"")).otherwise(F.col("kept")).alias("kept"),
        F.when(copied, F.sha2(F.lit(""), 256)).otherwise(F.coalesce("kept_sha256", "text_sha256")).alias("kept_sha256"),
    )
