"""An n-gram language model held in a log-frequency Bloom filter.

The filter stores no counts.  Counts are put into levels that double every other
time, and an n-gram is entered once for every level up to its own, so probing
level after level until one is missing gives back its count to within a half.
The filter has a fixed size and goes to every worker.  N-grams too rare for it
stay in a table, which is joined to the texts that use them.  Probabilities are
smoothed from what either gives.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clicktide.llm.arrow import map_texts, stored, text_slices, whole_text
from clicktide.llm.wordhash import join_hashes, mix, word_hashes

# The filter: 2**29 bits (64 MB) in blocks that are built independently.
FILTER_BITS = 29
BLOCK_BITS = 20
PROBES = 4
BITS_PER_ENTRY = 8
# Exact counts of at most this many of the most frequent words go to the workers too (16 MB).
FREQUENT_WORDS = 1 << 20
# Pairs get half of the say behind a word whose count has this many binary digits, less behind rarer words.
EVEN_DIGITS = 15.0

END = np.uint64(0x5851F42D4C957F2D)  # stands for the end of a text, and for what precedes its first word
_TOP = np.uint64(64 - (FILTER_BITS - BLOCK_BITS))


def _tokens(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the words of each text with one end behind them, and the offsets."""
    hashes, bounds = word_hashes(texts)
    return np.insert(hashes, bounds[1:], END), bounds + np.arange(len(bounds))


def _pairs(tokens: np.ndarray) -> np.ndarray:
    """Hash of every token with the one before it; an end precedes the first word of a text."""
    return join_hashes(np.concatenate([[END], tokens[:-1]]).astype(np.uint64), tokens) if len(tokens) else tokens


def _keys(hashes: np.ndarray, order: int) -> np.ndarray:
    """N-gram keys with the order in the lowest bit."""
    return (hashes & ~np.uint64(1)) | np.uint64(order - 1)


def ngram_counts(docs: DataFrame) -> DataFrame:
    """``key`` and ``n`` of every word and word pair of all texts, added up before the shuffle."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            tokens, _ = _tokens(batch.column("text"))
            for order, grams in ((1, tokens), (2, _pairs(tokens))):
                keys, n = np.unique(_keys(grams, order), return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(keys.view(np.int64)), pa.array(n)], ["key", "n"])

    return docs.select(whole_text()).mapInArrow(count, "key long, n long").groupBy("key").agg(F.sum("n").alias("n"))


def _probe(spread: np.ndarray, i: int) -> np.ndarray:
    """Bit number ``i`` of each entry inside its block."""
    step = (spread >> np.uint64(32)) | np.uint64(1)
    return ((spread + np.uint64(i) * step) & np.uint64((1 << BLOCK_BITS) - 1)).astype(np.int64)


def _entry(keys: np.ndarray, level: int) -> np.ndarray:
    return mix(keys + np.uint64(level * 0x632BE59BD9B4E019 % (1 << 64)))


@dataclass
class NgramModel:
    """What the workers need: the filter, exact counts of frequent words, and totals.

    The filter has words and pairs from the levels ``words_from`` and
    ``pairs_from`` on; words from level ``listed_from`` on have exact counts.
    """

    bits: np.ndarray
    words: np.ndarray
    word_counts: np.ndarray
    tokens: int
    distinct: int
    words_from: int
    pairs_from: int
    listed_from: int

    def _holds(self, keys: np.ndarray, level: int) -> np.ndarray:
        """Indices of the keys that the filter has at ``level``."""
        spread, base = _entry(keys, level), (keys >> _TOP).astype(np.int64) << BLOCK_BITS
        found = np.arange(len(keys))
        for i in range(PROBES):
            at = base[found] + _probe(spread[found], i)
            found = found[(self.bits[at >> 3] >> (at & 7).astype(np.uint8)) & 1 == 1]
        return found

    def levels(self, keys: np.ndarray) -> np.ndarray:
        """The highest level of each n-gram that is reached without a gap; 0 if it has none."""
        levels, left, level = np.zeros(len(keys)), np.arange(len(keys)), 1
        while len(left) and level < 64:
            left = left[self._holds(keys[left], level)]
            levels[left] = level
            level += 1
        return levels

    def exact(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Exact counts of words, and whether each is among the frequent ones."""
        if len(self.words) == 0:
            return np.zeros(len(keys)), np.zeros(len(keys), dtype=bool)
        at = np.minimum(np.searchsorted(self.words, keys), len(self.words) - 1)
        listed = self.words[at] == keys
        return np.where(listed, self.word_counts[at], 0), listed


def _least(levels: np.ndarray) -> np.ndarray:
    """The smallest count of each level: 1, 2, 3, 4, 6, 8, 12 and so on; 0 for level 0."""
    return np.where(levels < 2, levels, (2 + levels % 2) * 2.0 ** (levels // 2 - 1))


def _most(levels: np.ndarray) -> np.ndarray:
    """The greatest count of each level."""
    return np.where(levels > 0, _least(levels + 1) - 1, 0)


def _least_column(level: Column) -> Column:
    """``_least`` for columns."""
    return F.when(level < 2, level).otherwise((2 + level % 2) * F.pow(F.lit(2.0), F.floor(level / 2) - 1)).cast("double")


def _level_column(n: Column) -> Column:
    digits = F.length(F.bin(n))
    return F.when(n < 2, n).otherwise(2 * digits - 2 + (n >= 3 * F.pow(F.lit(2.0), digits - 2)).cast("int")).cast("int")


def _chance(word: np.ndarray, before: np.ndarray, pair: np.ndarray, total: int) -> np.ndarray:
    """Probability of a word from the counts of the word, the one before it and their pair.

    Word and pair must not be counted too high, nor the word before too low:
    then the chances of all next words never add up to more than 1.
    """
    digits = np.log2(np.maximum(before, 0.5)) + 1
    trust = digits / (digits + EVEN_DIGITS)
    return trust * pair / np.maximum(before, 1) + (1 - trust) * (word + 1) / total


def _chance_column(word: Column, before: Column, pair: Column, total: int) -> Column:
    """``_chance`` for columns."""
    digits = F.log2(F.greatest(before, F.lit(0.5))) + 1
    trust = digits / (digits + EVEN_DIGITS)
    return trust * pair / F.greatest(before, F.lit(1.0)) + (1 - trust) * (word + 1) / float(total)


def _least_level(sizes: dict[int, int], room: int) -> int:
    """The lowest level from which on all sizes together fit into ``room``."""
    level = max(sizes, default=0) + 1
    while level > 1 and sizes.get(level - 1, 0) <= room:
        level -= 1
        room -= sizes.get(level, 0)
    return level


def fit(docs: DataFrame) -> tuple[NgramModel, DataFrame]:
    """Count all n-grams of ``docs`` and build the model; also returns all counts.

    The filter takes the most frequent n-grams, whole levels at a time, so that
    the rate of false hits stays the same for any corpus: words up to half its
    room, then pairs seen more than once.
    """
    counts = stored(ngram_counts(docs).select("key", "n", _level_column(F.col("n")).alias("level")), "ngrams")
    words = counts.where("key & 1 = 0")
    by_level = counts.groupBy("level").agg(F.count_if(F.expr("key & 1 = 0")).alias("words"), F.count_if(F.expr("key & 1 = 1")).alias("pairs"))
    sizes = {r["level"]: (r["words"], r["pairs"]) for r in by_level.collect()}
    room = (1 << FILTER_BITS) // BITS_PER_ENTRY
    words_from = _least_level({i: i * n for i, (n, _) in sizes.items()}, room // 2)
    room -= sum(i * n for i, (n, _) in sizes.items() if i >= words_from)
    pairs_from = max(2, _least_level({i: i * n for i, (_, n) in sizes.items()}, room))
    often = _least_level({i: n for i, (n, _) in sizes.items()}, FREQUENT_WORDS)

    def fill(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        blocks: dict[int, np.ndarray] = {}
        for batch in batches:
            keys, levels, block = batch["key"].to_numpy().view(np.uint64), batch["level"].to_numpy(), batch["block"].to_numpy()
            for number in np.unique(block).tolist():
                own, upto = keys[block == number], levels[block == number]
                bits = blocks.setdefault(number, np.zeros(1 << BLOCK_BITS, dtype=bool))
                for i in range(1, int(upto.max()) + 1):
                    spread = _entry(own[upto >= i], i)
                    for j in range(PROBES):
                        bits[_probe(spread, j)] = True
        packed = [np.packbits(bits, bitorder="little").tobytes() for bits in blocks.values()]
        yield pa.RecordBatch.from_arrays([pa.array(list(blocks), pa.int64()), pa.array(packed, pa.binary())], ["block", "bits"])

    block = F.shiftrightunsigned("key", int(_TOP)).alias("block")
    filled = counts.where(F.col("level") >= F.when(F.expr("key & 1 = 0"), words_from).otherwise(pairs_from)).select("key", "level", block).repartition("block").mapInArrow(fill, "block long, bits binary")
    bits = np.zeros(1 << (FILTER_BITS - 3), dtype=np.uint8)
    size = 1 << (BLOCK_BITS - 3)
    for row in filled.collect():
        bits[row["block"] * size : (row["block"] + 1) * size] = np.frombuffer(row["bits"], dtype=np.uint8)
    frequent = words.where(F.col("level") >= often).select("key", "n").toArrow()
    keys = frequent["key"].to_numpy().view(np.uint64)
    order = np.argsort(keys)
    tokens, distinct = words.agg(F.sum("n"), F.count(F.lit(1))).first()
    model = NgramModel(bits, keys[order], frequent["n"].to_numpy()[order], tokens or 0, distinct, words_from, pairs_from, often)
    return model, counts


SCORED = "doc_id long, n_tokens long, known long, base double, score double, rare array<long>, "
SCORED += "open array<struct<pair:long,word:long,before:long,word_n:double,before_n:double>>"


def _late_scores(tokens: DataFrame, model: NgramModel, counts: DataFrame, total: int) -> DataFrame:
    """``row`` and log10 probability (``late``) of tokens with n-grams that the filter lacks."""
    level = F.coalesce("_level", F.lit(0))
    found = {"pair": _least_column(level), "word": _least_column(level), "before": F.when(level > 0, _least_column(level + 1) - 1).otherwise(0.0)}
    tokens = tokens.withColumn("pair_n", F.lit(None).cast("double"))
    for name in ["pair"] if model.words_from == 1 else found:
        order, least = (1, model.pairs_from) if name == "pair" else (0, model.words_from)
        table = counts.where((F.expr("key & 1") == order) & (F.col("level") < least))
        table = table.select(F.col("key").alias("_key"), F.col("level").alias("_level"))
        # Words that are known are not looked up; the pair's key spreads their rows and matches no word.
        tokens = tokens.join(table, F.coalesce(name, "pair") == F.col("_key"), "left")
        tokens = tokens.withColumn(f"{name}_n", F.coalesce(f"{name}_n", found[name])).drop("_key", "_level")
    return tokens.select("row", F.log10(_chance_column(F.col("word_n"), F.col("before_n"), F.col("pair_n"), total)).alias("late"))


def score_documents(docs: DataFrame, model: NgramModel, counts: DataFrame, trained: Column | None = None) -> DataFrame:
    """Log10 probabilities of whole texts (NULL: empty, which is one end).

    Returns one row per row: ``doc_id``, ``n_tokens`` (words and the end),
    ``n_known`` (tokens that occur in training), ``train_tokens``,
    ``base_score`` (exact word counts with one added to each) and ``score``
    (the model).  What the workers don't have is looked up in ``counts`` by
    joins: exact counts of rare words, and levels of n-grams outside the filter.
    ``trained`` marks rows that the model was fitted to.  If the filter has all
    pairs seen twice, theirs outside it were seen once and need no join.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    total = model.tokens + model.distinct + 1

    def score(batch: pa.RecordBatch) -> pa.RecordBatch:
        lm = shared.value
        tokens, bounds = _tokens(batch.column("text"))
        words, back = np.unique(_keys(tokens, 1), return_inverse=True)
        exact, listed = lm.exact(words)
        levels = lm.levels(words)
        prior = np.concatenate([[0], back[:-1]])
        prior[bounds[:-1]] = np.searchsorted(words, _keys(np.array([END]), 1))[0]
        pairs = _keys(_pairs(tokens), 2)
        word, before = np.where(listed, exact, _least(levels))[back], np.where(listed, exact, _most(levels))[prior]
        pair = _least(lm.levels(pairs))
        if lm.pairs_from == 2:
            pair[np.repeat(batch["trained"].to_numpy(zero_copy_only=False), np.diff(bounds)) & (pair == 0)] = 1
        # A word that is neither listed nor in the filter may be in the table, unless the filter has all words.
        no_word, no_before = (word == 0) & (lm.words_from > 1), (before == 0) & (lm.words_from > 1)
        later = (pair == 0) & (no_word | (word > 0)) & (no_before | (before > 0)) | no_word | no_before
        chance = np.where(later, 1, _chance(word, before, pair, total))
        sums = [np.add.reduceat(v, bounds[:-1]) for v in ((exact > 0)[back].astype(np.int64), np.log10(exact + 1)[back], np.log10(chance))]
        keys = [pa.array(pairs[later].view(np.int64))]
        keys += [pa.array(words[at[later]].view(np.int64), mask=~no[later]) for at, no in ((back, no_word), (prior, no_before))]
        known = [pa.array(v[later].astype(np.float64), mask=no[later]) for v, no in ((word, no_word), (before, no_before))]
        parts = pa.StructArray.from_arrays([*keys, *known], ["pair", "word", "before", "word_n", "before_n"])
        unsettled = pa.ListArray.from_arrays(pa.array(np.concatenate([[0], np.cumsum(later)])[bounds], pa.int32()), parts)
        missing = ~listed[back]
        offsets = np.concatenate([[0], np.cumsum(missing)])[bounds]
        rare = pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(words[back[missing]].view(np.int64)))
        return pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), pa.array(np.diff(bounds)), *map(pa.array, sums), rare, unsettled],
            ["doc_id", "n_tokens", "known", "base", "score", "rare", "open"],
        )

    marked = F.lit(False) if trained is None else F.coalesce(trained, F.lit(False))
    scored = map_texts(docs.select("doc_id", whole_text(), marked.alias("trained")), score, SCORED)
    scored = stored(scored.withColumn("row", F.monotonically_increasing_id()), "scores")
    words = counts.where("key & 1 = 0")
    rare = scored.select("row", F.explode("rare").alias("key")).join(words.where(F.col("level") < model.listed_from).select("key", "n"), "key")
    rare = rare.select("row", F.log10(F.col("n") + 1).alias("more"), F.lit(1).alias("others"), F.lit(0.0).alias("late"))
    late = _late_scores(scored.select("row", F.inline("open")), model, counts, total)
    found = rare.unionByName(late.select("row", F.lit(0.0).alias("more"), F.lit(0).alias("others"), "late"))
    found = found.groupBy("row").agg(F.sum("more").alias("more"), F.sum("others").alias("others"), F.sum("late").alias("late"))
    base = F.col("base") + F.coalesce("more", F.lit(0.0)) - F.col("n_tokens") * F.log10(F.lit(float(total)))
    return scored.join(found, "row", "left").select(
        "doc_id",
        "n_tokens",
        (F.col("known") + F.coalesce("others", F.lit(0))).alias("n_known"),
        F.lit(model.tokens).cast("long").alias("train_tokens"),
        base.alias("base_score"),
        (F.col("score") + F.coalesce("late", F.lit(0.0))).alias("score"),
    )
