"""Phrases whose words occur together far more often than chance, from FM-indexes.

Texts are indexed in shards of bounded size.  A shard's index is bidirectional:
one Burrows-Wheeler transform tells the word before each sorted suffix, another
the word behind each sorted, reversed prefix.  A phrase is a pair of intervals,
one in each transform, and adding a word on either side narrows both.  Phrases
grow word by word in all shards at once.  After every step their counts are
added up over the shards, and only phrases that are frequent in the whole
corpus grow further.  A phrase knows the two phrases that it extends by a word,
so scores follow from counts alone, and words are spelled out only at the end.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clicktide.llm.arrow import release_memory, stored, text_slices, whole_text
from clicktide.llm.wordhash import FOLDED_VALUES, SpanHasher, blocks, join_hashes, mix, text_bytes

# Bytes that end a piece of text: . , ; : ! ? and line feed to carriage return. Phrases never cross them.
PIECE_ENDS = np.zeros(256, dtype=bool)
PIECE_ENDS[[*b".,;:!?\n\v\f\r"]] = True
PHRASE_WORDS = ~PIECE_ENDS
PHRASE_WORDS[[*b" \t"]] = False
# Text of one language that is indexed together.
SHARD_BYTES = 4 << 20
# A shard is one row of several MB, and Spark reads and writes the rows of a file by the hundred. Small files keep that to a few shards.
SHARDS_PER_FILE = 4
# Frequent phrases go to the workers as a bitmap of this many bits (16 MB) at any corpus size. It only
# spares work: a phrase that is let through by a shared bit is counted and then found to be rare.
BITMAP_BITS = 27

INDEX = "lang string, language long, n_words long, keys binary, words string, previous binary, following binary"
COUNTS = "key long, head long, tail long, n long"


def suffix_order(text: np.ndarray) -> np.ndarray:
    """Start positions of all suffixes in sorted order; the last symbol must occur nowhere else.

    The first symbols are sorted at once, then ties by the rank of what follows
    them, which doubles the compared length each time.
    """
    n, bits = len(text), max(1, int(text.max()).bit_length())
    compared = max(1, 62 // bits)
    key = np.zeros(n, dtype=np.int64)
    for i in range(compared):
        key <<= bits
        key[: n - i] |= text[i:]
    order = np.argsort(key)
    key = key[order]
    new = np.ones(n, dtype=bool)
    new[1:] = key[1:] != key[:-1]
    rank = np.empty(n, dtype=np.int64)
    rank[order] = np.maximum.accumulate(np.where(new, np.arange(n), 0))
    while True:
        slots = np.flatnonzero(~new | ~np.append(new[1:], True))
        if len(slots) == 0:
            return order
        own = order[slots]
        key = rank[own] * n + rank[own + compared]
        again = np.argsort(key)
        own, key = own[again], key[again]
        order[slots] = own
        new[slots[1:]] = key[1:] != key[:-1]
        rank[own] = slots[np.maximum.accumulate(np.where(new[slots], np.arange(len(slots)), 0))]
        compared *= 2


def _words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Bytes of the texts, start, end and hash of every word, and whether it begins a piece."""
    data, bounds = text_bytes(texts)
    word = PHRASE_WORDS[data]
    edge = word.copy()
    edge[1:] &= ~word[:-1]
    edge[bounds[:-1][bounds[:-1] < len(data)]] = True
    starts = np.flatnonzero(edge & word)
    last = word.copy()
    last[:-1] &= ~word[1:]
    last[bounds[1:][bounds[1:] > 0] - 1] = True
    ends = np.flatnonzero(last & word) + 1
    hashes = [np.zeros(0, dtype=np.uint64)]
    for a, b in blocks(bounds):
        first, stop = np.searchsorted(starts, bounds[[a, b]])
        if stop > first:
            hashes.append(SpanHasher(data[bounds[a] : bounds[b]], FOLDED_VALUES)(starts[first:stop] - bounds[a], ends[first:stop] - bounds[a]))
    piece = np.cumsum(PIECE_ENDS[data], dtype=np.int32)[starts] + np.searchsorted(bounds, starts, side="right")
    begins = np.ones(len(starts), dtype=bool)
    begins[1:] = piece[1:] != piece[:-1]
    return data, starts, ends, mix(np.concatenate(hashes)), begins


def _index(lang: str, texts: pa.Array) -> pa.RecordBatch | None:
    """The index of one shard; None if the texts have no words."""
    data, starts, ends, hashes, begins = _words(texts)
    if len(starts) == 0:
        return None
    keys, example, ids = np.unique(hashes, return_index=True, return_inverse=True)
    raw = data.tobytes().lower()
    words = b" ".join([raw[a:b] for a, b in zip(starts[example].tolist(), ends[example].tolist())]).decode("utf-8", "replace")
    # A mark of its own stands before every piece and at the end, so that no suffix is compared beyond its piece.
    pieces = int(begins.sum())
    marks = np.flatnonzero(begins)
    text = np.append(np.insert(ids + pieces + 1, marks, np.arange(pieces)), pieces)
    columns = []
    for line in (text, text[::-1]):
        beside = line[suffix_order(line) - 1] - pieces
        columns.append(np.maximum(beside, 0).astype(np.int32).tobytes())
    seed = np.frombuffer(hashlib.blake2b(lang.encode(), digest_size=8).digest(), dtype=np.uint64)
    values = ([lang], seed.view(np.int64), [len(starts)], [mix(keys ^ seed).tobytes()], [words], columns[:1], columns[1:])
    types = (pa.string(), pa.int64(), pa.int64(), pa.binary(), pa.string(), pa.binary(), pa.binary())
    names = ["lang", "language", "n_words", "keys", "words", "previous", "following"]
    return pa.RecordBatch.from_arrays([pa.array(v, t) for v, t in zip(values, types)], names)


def _index_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Gather the texts of each language and index them whenever there are enough."""
    waiting: dict[str, list[pa.Array]] = {}
    sizes: dict[str, int] = {}

    def flush(lang: str) -> Iterator[pa.RecordBatch]:
        del sizes[lang]
        index = _index(lang, pa.concat_arrays(waiting.pop(lang)))
        if index is not None:
            yield index

    for batch in text_slices(batches):
        for lang in batch["lang"].unique().to_pylist():
            texts = batch["text"].filter(pa.array([other == lang for other in batch["lang"].to_pylist()])).cast(pa.large_string())
            waiting.setdefault(lang, []).append(texts)
            sizes[lang] = sizes.get(lang, 0) + texts.nbytes
            if sizes[lang] >= SHARD_BYTES:
                yield from flush(lang)
        while sum(sizes.values()) >= 2 * SHARD_BYTES:
            yield from flush(max(sizes, key=sizes.get))
    for lang in list(waiting):
        yield from flush(lang)


@dataclass
class Phrases:
    """Distinct phrases of one length in a shard: word numbers, and both intervals by start and size."""

    words: np.ndarray
    start: np.ndarray
    mirror: np.ndarray
    size: np.ndarray

    def where(self, chosen: np.ndarray) -> Phrases:
        return Phrases(self.words[chosen], self.start[chosen], self.mirror[chosen], self.size[chosen])


class Shard:
    """The part of a shard's index that phrases grow by; without ``previous`` they grow on the right only."""

    def __init__(self, keys: np.ndarray, following: np.ndarray, previous: np.ndarray | None = None):
        self.keys, self.following, self.previous = keys, following, previous

    def single_words(self) -> Phrases:
        counts = np.bincount(self.following, minlength=len(self.keys) + 1)
        start = np.cumsum(counts)[:-1]
        return Phrases(np.arange(len(self.keys))[:, None], start, start, counts[1:])

    def extend(self, phrases: Phrases, left: bool = False) -> Phrases:
        """All phrases with one more word on the right, or on the left."""
        beside, near, far = (self.previous, phrases.start, phrases.mirror) if left else (self.following, phrases.mirror, phrases.start)
        wide, offset = len(self.keys) + 1, np.cumsum(phrases.size) - phrases.size
        rows = np.arange(int(phrases.size.sum())) + np.repeat(near - offset, phrases.size)
        grown = np.repeat(np.arange(len(phrases.size)), phrases.size) * wide + beside[rows]
        grown, size = np.unique(grown, return_counts=True)
        parent, word = np.divmod(grown, wide)
        # In the other transform the phrase's rows are sorted by the new word, so smaller words come first.
        far = far[parent] + np.cumsum(size) - size - offset[parent]
        inside = word > 0
        parent, word, far, size = parent[inside], word[inside], far[inside], size[inside]
        steps = np.sort(beside.astype(np.int64) * len(beside) + np.arange(len(beside)))
        near = np.searchsorted(steps, word * len(beside) + near[parent])
        if left:
            return Phrases(np.column_stack([word - 1, phrases.words[parent]]), near, far, size)
        return Phrases(np.column_stack([phrases.words[parent], word - 1]), far, near, size)

    def key(self, words: np.ndarray) -> np.ndarray:
        """Hash of each row of word numbers, the same in all shards."""
        return join_hashes(*[self.keys[column] for column in words.T]) if len(words) else np.zeros(0, dtype=np.uint64)


def _has(bitmap: np.ndarray, keys: np.ndarray) -> np.ndarray:
    bit = keys >> np.uint64(64 - BITMAP_BITS)
    return bitmap[(bit >> np.uint64(3)).astype(np.int64)] >> (bit & np.uint64(7)).astype(np.uint8) & 1 == 1


def _bitmap(keys: DataFrame) -> np.ndarray:
    """The bitmap of these keys, put together from parts that the workers build."""
    bit = F.shiftrightunsigned("key", 64 - BITMAP_BITS)
    parts = keys.groupBy(F.shiftright(bit, 15).alias("part")).agg(F.bitmap_construct_agg(bit.bitwiseAND(F.lit((1 << 15) - 1))).alias("bits"))
    bitmap = np.zeros((1 << BITMAP_BITS - 15, 1 << 12), dtype=np.uint8)
    for row in parts.collect():
        bitmap[row["part"]] = np.frombuffer(row["bits"], dtype=np.uint8)
    return bitmap.ravel()


def _frequent_phrases(shard: Shard, bitmap: np.ndarray, size: int) -> Phrases:
    """Phrases of ``size`` words in a shard of which all shorter parts are frequent."""
    phrases = shard.single_words()
    for length in range(1, size):
        phrases = phrases.where(_has(bitmap, shard.key(phrases.words)))
        phrases = shard.extend(phrases, left=length == size - 1)
    return phrases.where(_has(bitmap, shard.key(phrases.words[:, :-1])))


def _count(index: DataFrame, size: int, frequent: DataFrame | None) -> DataFrame:
    """Phrases of ``size`` words and their counts ``n``; without ``frequent``, all words and pairs.

    ``head`` and ``tail`` are the keys of the phrase without its last and its
    first word.  A single word has the key of its language as ``head``.
    """
    shared = index.sparkSession.sparkContext.broadcast(_bitmap(frequent)) if frequent is not None else None
    sides = ["following"] if frequent is None else ["following", "previous"]

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                keys = np.frombuffer(batch["keys"][row].as_buffer(), dtype=np.uint64)
                shard = Shard(keys, *[np.frombuffer(batch[side][row].as_buffer(), dtype=np.int32) for side in sides])
                if shared is None:
                    words = shard.single_words()
                    language = pa.array(np.full(len(keys), batch["language"][row].as_py()))
                    columns = [pa.array(shard.key(words.words).view(np.int64)), language, pa.nulls(len(keys), pa.int64()), pa.array(words.size)]
                    yield pa.RecordBatch.from_arrays(columns, ["key", "head", "tail", "n"])
                    phrases = shard.extend(words)
                else:
                    phrases = _frequent_phrases(shard, shared.value, size)
                parts = (phrases.words, phrases.words[:, :-1], phrases.words[:, 1:])
                columns = [pa.array(shard.key(part).view(np.int64)) for part in parts]
                yield pa.RecordBatch.from_arrays([*columns, pa.array(phrases.size)], ["key", "head", "tail", "n"])
                release_memory()

    counted = index.select("language", "keys", *sides).mapInArrow(count, COUNTS)
    return counted.groupBy("key", "head", "tail").agg(F.sum("n").alias("n"))


def _join_parts(longer: DataFrame, parts: DataFrame) -> DataFrame:
    """Phrases with their words and the counts of both parts of every cut, from the phrases one word shorter."""
    heads = parts.select(F.col("key").alias("head"), "language", F.struct("words", "n", "lefts").alias("h"))
    tails = parts.select(F.col("key").alias("tail"), F.struct("words", "n", "rights").alias("t"))
    return longer.join(heads, "head").join(tails, "tail").select(
        "key",
        "head",
        "tail",
        "language",
        "n",
        F.concat("h.words", F.slice("t.words", -1, 1)).alias("words"),
        F.concat("h.lefts", F.array("h.n")).alias("lefts"),
        F.concat(F.array("t.n"), "t.rights").alias("rights"),
    )


def _outermost(phrases: DataFrame, longer: DataFrame) -> DataFrame:
    """Phrases that also occur outside of every phrase that is a word longer."""
    around = longer.select("head", "n").union(longer.select("tail", "n")).toDF("key", "around")
    around = around.groupBy("key").agg(F.max("around").alias("around"))
    return phrases.join(around, "key", "left").where(F.col("around").isNull() | (F.col("around") < F.col("n"))).drop("around")


def _spelled(index: DataFrame, phrases: DataFrame) -> DataFrame:
    """``key`` and text of phrases whose ``words`` are keys."""
    places = phrases.select("key", F.posexplode("words").alias("place", "word"))
    shared = index.sparkSession.sparkContext.broadcast(_bitmap(places.select(F.col("word").alias("key"))))

    def spell(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                keys = join_hashes(np.frombuffer(batch["keys"][row].as_buffer(), dtype=np.uint64))
                wanted = np.flatnonzero(_has(shared.value, keys))
                words = batch["words"][row].as_py().split(" ")
                yield pa.RecordBatch.from_arrays([pa.array(keys[wanted].view(np.int64)), pa.array([words[i] for i in wanted], pa.string())], ["word", "text"])

    words = index.select("keys", "words").mapInArrow(spell, "word long, text string").dropDuplicates(["word"])
    spelled = places.join(words, "word").groupBy("key").agg(F.sort_array(F.collect_list(F.struct("place", "text"))).alias("words"))
    return spelled.select("key", F.array_join("words.text", " ").alias("phrase"))


def collocations(docs: DataFrame, longest: int = 5, least: int = 100, best: int | None = None) -> DataFrame:
    """Phrases of 2 to ``longest`` words that occur at least ``least`` times, with their scores.

    Takes ``lang`` (NULL: ``und``) and ``text`` (NULL: empty); repeated rows
    count again.  Words are runs without space, tab and ``. , ; : ! ?`` or line
    breaks; ``A``-``Z`` count as ``a``-``z``; phrases never cross marks or line breaks.  Of
    ``n`` words of a language, a phrase seen ``a`` times whose parts are seen
    ``l`` and ``r`` times scores ``floor(1000 * a * n / (l * r))``, taking the
    cut with the least score, and the first such cut.  A phrase that always
    stands inside the same phrase of at most ``longest`` words is left out.
    With ``best``, only that many phrases of each language are returned, those
    with the highest score and then count, and all that tie with the last.
    """
    texts = docs.select(F.coalesce("lang", F.lit("und")).alias("lang"), whole_text())
    index = stored(texts.mapInArrow(_index_shards, INDEX), "phrase_index", compression="zstd", maxRecordsPerFile=str(SHARDS_PER_FILE))
    counted = stored(_count(index, 2, None).where(F.col("n") >= least), "frequent_words_and_pairs")
    nothing = F.array().cast("array<long>")
    words = counted.where(F.col("tail").isNull())
    words = words.select("key", F.col("head").alias("language"), "n", F.array("key").alias("words"), nothing.alias("lefts"), nothing.alias("rights"))
    phrases = stored(_join_parts(counted.where(F.col("tail").isNotNull()), words), "frequent_phrases_of_2")
    frequent, found = counted.select("key"), None
    for size in range(3, longest + 1):
        longer = _count(index, size, frequent).where(F.col("n") >= least)
        longer = stored(_join_parts(longer, phrases), f"frequent_phrases_of_{size}")
        outermost = _outermost(phrases, longer)
        found = outermost if found is None else found.union(outermost)
        frequent, phrases = frequent.union(longer.select("key")), longer
    found = phrases if found is None else found.union(phrases)

    totals = index.groupBy("language", "lang").agg(F.sum("n_words").alias("total"))
    # Products of counts can pass 64 bits; whole decimals are exact.
    cut = """array_min(transform(sequence(1, size(lefts)), k -> struct(
        (cast(1000 as decimal(38, 0)) * n * total) div (cast(lefts[k - 1] as decimal(38, 0)) * rights[k - 1]) as score,
        k as k, lefts[k - 1] as l, rights[k - 1] as r)))"""
    scored = found.join(totals, "language").withColumn("cut", F.expr(cut))
    scored = scored.select("key", "words", "lang", F.col("n").alias("a"), "cut.l", "cut.r", F.col("total").alias("n"), "cut.score")
    if best is not None:
        place = F.rank().over(Window.partitionBy("lang").orderBy(F.col("score").desc(), F.col("a").desc()))
        scored = scored.withColumn("place", place).where(F.col("place") <= best)
    scored = stored(scored, "scored_phrases")
    return scored.join(_spelled(index, scored), "key").select("lang", "phrase", "a", "l", "r", "n", "score")


def best_collocations(phrases: DataFrame, k: int = 2000) -> DataFrame:
    """The ``k`` highest-scoring phrases of each language, with ``rank`` from 1; ties by count, then by text."""
    order = Window.partitionBy("lang").orderBy(F.col("score").desc(), F.col("a").desc(), "phrase")
    return phrases.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
