"""Near-duplicate documents: an exact Jaccard join on sets of word n-grams.

Two sets that overlap enough share some of their rarest n-grams, so only those
prefixes are matched across the corpus.  Documents whose prefixes share too
little with others drop out; the rest fall into neighbourhoods, inside which
length, positional and suffix filters leave few pairs to compare in full.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clicktide.llm.arrow import join_texts, map_texts, stored, text_slices, whole_text
from clicktide.llm.components import components
from clicktide.llm.wordhash import join_hashes, mix, word_hashes

# N-gram frequencies are counted in this many buckets (4 MB), which order n-grams from rare to frequent.
FREQUENCY_BITS = 20
# Prefixes are longer than one shared n-gram needs, by this share of the set, so
# that a match must share as many: documents with only a common passage drop out.
EXTRA = 0.03
# N-grams of a neighbourhood that one task compares; larger ones are compared in blocks.
TASK_NGRAMS = 2_000_000
RANGES = 16


def ngram_sets(texts: pa.Array, words: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all word n-grams of each text (with repeats) and the text each belongs to.

    A text with fewer words gives its whole sequence as one n-gram; one without words gives none.
    """
    hashes, bounds = word_hashes(texts)
    sizes = np.diff(bounds)
    grams = join_hashes(*[hashes[i : len(hashes) - words + 1 + i] for i in range(words)]) if len(hashes) >= words else hashes[:0]
    owner = np.repeat(np.arange(len(sizes)), sizes)
    whole = owner[: len(grams)] == owner[words - 1 :] if len(grams) else np.zeros(0, dtype=bool)
    short = np.flatnonzero((sizes > 0) & (sizes < words))
    single = [join_hashes(*hashes[bounds[i] : bounds[i + 1], None], np.array([sizes[i]], np.uint64))[0] for i in short]
    return np.concatenate([grams[whole], np.array(single, np.uint64)]), np.concatenate([owner[: len(grams)][whole], short])


def _frequencies(docs: DataFrame, words: int) -> np.ndarray:
    """Binary size of the number of n-grams in each bucket of hashes."""
    slices = 16

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(1 << FREQUENCY_BITS, dtype=np.int64)
        for batch in text_slices(batches):
            grams, _ = ngram_sets(batch["text"], words)
            total += np.bincount((grams >> np.uint64(64 - FREQUENCY_BITS)).astype(np.int64), minlength=len(total))
        parts = [part.astype(np.uint32).tobytes() for part in np.split(np.minimum(total, 2**32 - 1), slices)]
        yield pa.RecordBatch.from_arrays([pa.array(range(slices), pa.int32()), pa.array(parts)], ["slice", "counts"])

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            for number, counts in zip(batch["slice"].to_pylist(), batch["counts"]):
                sums[number] = sums.get(number, 0) + np.frombuffer(counts.as_buffer(), dtype=np.uint32).astype(np.int64)
        sizes = [np.ceil(np.log2(total + 1)).astype(np.uint8).tobytes() for total in sums.values()]
        yield pa.RecordBatch.from_arrays([pa.array(list(sums), pa.int32()), pa.array(sizes, pa.binary())], ["slice", "counts"])

    schema = "slice int, counts binary"
    found = docs.select(whole_text()).mapInArrow(count, schema).repartition(slices, "slice").mapInArrow(add, schema).collect()
    if not found:
        return np.zeros(1 << FREQUENCY_BITS, dtype=np.uint8)
    return np.frombuffer(b"".join(row["counts"] for row in sorted(found, key=lambda row: row["slice"])), dtype=np.uint8)


def _least_overlap(size: np.ndarray, percent: int) -> np.ndarray:
    """N-grams that a set of this size must share with any set it is linked to."""
    return -(-size * percent // 100)


def _prefixes(docs: DataFrame, words: int, percent: int) -> DataFrame:
    """``doc_id``, set size, set digest, rarest n-grams, and how many of them a match must share."""
    rare = docs.sparkSession.sparkContext.broadcast(_frequencies(docs, words))

    def prefix(batch: pa.RecordBatch) -> pa.RecordBatch:
        grams, owner = ngram_sets(batch["text"], words)
        n = batch.num_rows
        bits = np.uint64(max(1, n.bit_length()))
        level = rare.value[(grams >> np.uint64(64 - FREQUENCY_BITS)).astype(np.int64)].astype(np.uint64)
        order = np.argsort(owner.astype(np.uint64) << (np.uint64(64) - bits) | level << (np.uint64(58) - bits) | grams >> (bits + np.uint64(6)))
        grams, owner = grams[order], owner[order]
        new = np.ones(len(grams), dtype=bool)
        new[1:] = (grams[1:] != grams[:-1]) | (owner[1:] != owner[:-1])
        grams, owner = grams[new], owner[new]
        sizes = np.bincount(owner, minlength=n)
        bounds = np.concatenate([[0], np.cumsum(sizes)])
        digests = [np.diff(np.concatenate([[0], np.cumsum(mix(grams ^ np.uint64(salt)), dtype=np.uint64)]).astype(np.uint64)[bounds]) for salt in (1, 2)]
        extra = (sizes * EXTRA).astype(np.int64)
        length = np.where(sizes > 0, np.minimum(sizes, sizes - _least_overlap(sizes, percent) + 1 + extra), 0)
        first = np.arange(len(grams)) - bounds[owner] < length[owner]
        lists = pa.ListArray.from_arrays(pa.array(np.concatenate([[0], np.cumsum(length)]), pa.int32()), pa.array(grams[first].view(np.int64)))
        shared = 1 + (sizes * percent // 100 * EXTRA).astype(np.int64)
        columns = [batch["doc_id"], pa.array(sizes), *(pa.array(d.view(np.int64)) for d in digests), lists, pa.array(np.minimum(shared, length))]
        return pa.RecordBatch.from_arrays(columns, ["doc_id", "n_shingles", "digest", "digest2", "rarest", "shared"])

    schema = "doc_id long, n_shingles long, digest long, digest2 long, rarest array<long>, shared long"
    return map_texts(docs.select("doc_id", whole_text()), prefix, schema)


def _live(hits: DataFrame, *also: F.Column) -> DataFrame:
    """Rows of n-grams that several documents of a ``band`` have, of documents with enough of them there.

    ``also`` are aggregates over all documents with the n-gram, added to its rows.
    """
    common = hits.groupBy("gram", "band").agg(F.count(F.lit(1)).alias("docs"), *also).where("docs > 1").drop("docs")
    kept = stored(hits.join(common, ["gram", "band"]), "hits")
    enough = kept.groupBy("id", "band").agg(F.count(F.lit(1)).alias("n"), F.first("shared").alias("least")).where("n >= least")
    return kept.join(enough.select("id", "band"), ["id", "band"], "left_semi")


def _size_bands(size: str, percent: int) -> F.Column:
    """Two neighbouring classes of set size; sets that can be linked have one in common."""
    band = F.floor(F.log(F.col(size)) / math.log(100 / percent + 1e-9)).cast("int")
    return F.array(band, band + 1)


class _Sets:
    """N-gram sets of a group of documents, compared with each other."""

    def __init__(self, ids: np.ndarray, sets: list[np.ndarray], percent: int):
        self.ids, self.percent = ids, percent
        self.sizes = np.array([len(s) for s in sets])
        self.bounds = np.concatenate([[0], np.cumsum(self.sizes)])
        _, grams, docs = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
        rank = np.empty(len(docs), dtype=np.int64)
        rank[np.argsort(docs, kind="stable")] = np.arange(len(docs))
        owner, grams = np.repeat(np.arange(len(sets), dtype=np.int32), self.sizes), rank[grams]
        grams = grams[np.argsort(owner * np.int64(len(docs)) + grams)]
        self.grams, self.owner = grams.astype(np.int32), owner
        self.often = np.sort(docs)  # documents with each n-gram, rarest first
        self.mark = np.zeros(len(docs), dtype=bool)

    def _enough(self, x: int, others: np.ndarray, overlap: np.ndarray) -> np.ndarray:
        return 100 * overlap >= self.percent * (self.sizes[x] + self.sizes[others] - overlap)

    def _compare(self, x: int, others: np.ndarray) -> np.ndarray:
        """Which of the others are linked with ``x``, by comparing whole sets."""
        own = self.grams[self.bounds[x] : self.bounds[x + 1]]
        self.mark[own] = True
        if len(others) * 4 > len(self.sizes):
            overlap = np.add.reduceat(self.mark[self.grams].astype(np.int64), self.bounds[:-1])[others]
        else:
            overlap = np.array([self.mark[self.grams[self.bounds[y] : self.bounds[y + 1]]].sum() for y in others.tolist()], dtype=np.int64)
        self.mark[own] = False
        return self._enough(x, others, overlap)

    def links(self) -> Iterator[tuple[int, int]]:
        """Links that connect what all links connect; no pair is compared twice.

        The most typical document is compared with all others.  Whatever is
        linked with it is connected already, so pairs among those need no
        comparison; every other document looks for partners by its prefix.
        """
        n = len(self.sizes)
        group, done = np.arange(n), np.zeros(n, dtype=bool)
        typical = int(np.argmax(np.add.reduceat(np.log2(self.often[self.grams]), self.bounds[:-1]) / self.sizes))
        rest = np.flatnonzero(np.arange(n) != typical)
        near = rest[self._compare(typical, rest)]
        group[near], done[typical] = typical, True
        yield from ((typical, y) for y in near.tolist())
        if len(near) == n - 1:
            return
        place = np.arange(len(self.grams)) - self.bounds[self.owner]
        ahead = (place <= (self.sizes - _least_overlap(self.sizes, self.percent))[self.owner]) & (self.often[self.grams] > 1)
        by_gram = np.flatnonzero(ahead)[np.argsort(self.grams[ahead], kind="stable")]
        listed = self.grams[by_gram]
        edges = np.linspace(0, len(self.often), RANGES + 1)[1:-1]
        parts = np.bincount(self.owner * RANGES + np.searchsorted(edges, self.grams, side="right"), minlength=n * RANGES).reshape(n, RANGES)
        for x in np.flatnonzero(group != typical).tolist():
            own = self.bounds[x] + np.flatnonzero(ahead[self.bounds[x] : self.bounds[x + 1]])
            first, last = np.searchsorted(listed, self.grams[own]), np.searchsorted(listed, self.grams[own], side="right")
            counts = last - first
            found = by_gram[np.repeat(first - np.concatenate([[0], np.cumsum(counts)[:-1]]), counts) + np.arange(counts.sum())] if len(own) else own
            y, here = self.owner[found], np.repeat(place[own], counts)
            met = np.bincount(y, minlength=n)
            others = np.flatnonzero((met > 0) & ~done & (group != group[x]))
            # Length: the smaller set must be large enough on its own.
            pair = np.stack([np.full(len(others), self.sizes[x]), self.sizes[others]])
            others = others[100 * pair.min(axis=0) >= self.percent * pair.max(axis=0)]
            # Position: what is behind the last shared n-gram of the prefixes bounds the overlap.
            mine, theirs = np.zeros(n, dtype=np.int64), np.zeros(n, dtype=np.int64)
            np.maximum.at(mine, y, here)
            np.maximum.at(theirs, y, place[found])
            behind = np.minimum(self.sizes[x] - 1 - mine[others], self.sizes[others] - 1 - theirs[others])
            others = others[self._enough(x, others, met[others] + behind)]
            # Suffix: ranges of n-grams can't share more than the smaller side has.
            others = others[self._enough(x, others, np.minimum(parts[x], parts[others]).sum(axis=1))]
            done[x] = True
            if len(others):
                for z in others[self._compare(x, others)].tolist():
                    yield x, z
                    group[group == group[z]] = group[x]


def _link(batches: Iterator[pa.RecordBatch], words: int, percent: int) -> Iterator[pa.RecordBatch]:
    """Links between the texts of each run of rows with the same ``task``."""

    def found(ids: list[int], sets: list[np.ndarray]) -> pa.RecordBatch:
        links = list(_Sets(np.array(ids), sets, percent).links()) if len(ids) > 1 else []
        a, b = ([ids[pair[i]] for pair in links] for i in (0, 1))
        return pa.RecordBatch.from_arrays([pa.array(a, pa.int64()), pa.array(b, pa.int64())], ["a", "b"])

    task, ids, sets = None, [], []
    for batch in text_slices(batches):
        grams, owner = ngram_sets(batch["text"], words)
        order = np.argsort(owner, kind="stable")
        parts = np.split(grams[order], np.cumsum(np.bincount(owner, minlength=batch.num_rows))[:-1])
        for key, doc_id, part in zip(batch["task"].to_pylist(), batch["id"].to_pylist(), parts):
            if key != task and ids:
                yield found(ids, sets)
                ids, sets = [], []
            task = key
            ids.append(doc_id)
            sets.append(np.unique(part))
    if ids:
        yield found(ids, sets)


def similar_documents(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """Group documents that are connected by links of similar n-gram sets.

    Two documents link when the Jaccard similarity of their sets of
    ``words``-word n-grams is at least ``percent`` / 100.  Returns one row per row
    of ``docs``: ``doc_id``, ``n_shingles`` (set size) and ``component_id``, the
    smallest ``doc_id`` reachable by links, itself included.  A shorter text is
    one n-gram; a NULL text or one without words has none and links with nothing.
    """
    sets = stored(_prefixes(docs, words, percent), "prefixes")
    same = ["digest", "digest2", "n_shingles"]
    first = [F.first(name).alias(name) for name in ("rarest", "shared")]  # the same for equal sets
    copies = stored(sets.where("n_shingles > 0").groupBy(*same).agg(F.min("doc_id").alias("id"), *first), "distinct_sets")
    hits = _live(copies.select("id", "n_shingles", "shared", F.explode("rarest").alias("gram"), F.lit(0).alias("band")))
    hits = _live(hits.withColumn("band", F.explode(_size_bands("n_shingles", percent))), F.min("id").alias("low"))
    hits = stored(hits.select("id", "n_shingles", "low"), "hits")
    near = components(hits.select(F.col("id").alias("a"), F.col("low").alias("b")))

    members = hits.select("id", "n_shingles").distinct().join(near, "id")
    # A large neighbourhood is parted by set size, and what is still too large by blocks that meet in pairs.
    loads = members.groupBy("component").agg((F.sum("n_shingles") > TASK_NGRAMS).alias("large"))
    bands = F.when(F.col("large"), _size_bands("n_shingles", percent)).otherwise(F.array(F.lit(0)))
    placed = members.join(loads, "component").select("id", "component", "n_shingles", F.explode(bands).alias("band"))
    loads = placed.groupBy("component", "band").agg(F.ceil(F.sum("n_shingles") / TASK_NGRAMS).alias("blocks"))
    placed = placed.join(loads, ["component", "band"]).withColumn("block", F.pmod(F.xxhash64("id"), "blocks"))
    others = F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)
    meets = F.transform(others, lambda i: F.concat_ws("/", "component", "band", F.least(i, "block"), F.greatest(i, "block")))
    placed = stored(placed.groupBy("id").agg(F.flatten(F.collect_list(meets)).alias("tasks")), "tasks")

    # Texts take half the room of their hashed n-grams in a shuffle, so tasks hash them again.
    dealt = join_texts(docs, placed).select("id", F.explode("tasks").alias("task"), "text").repartition("task").sortWithinPartitions("task")
    found = components(dealt.mapInArrow(partial(_link, words=words, percent=percent), "a long, b long"))

    groups = copies.join(found, "id", "left").select(*same, F.coalesce("component", "id").alias("component_id"))
    return sets.drop("rarest", "shared").join(groups, same, "left").select(
        "doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id")
    )
