"""Joins and deduplication by id that shuffle only the rows they may concern.

A bitmap holds one bit for the hash of every id in question.  It has the same
size for any number of ids, so all tasks can have it, and a row whose bit isn't
set goes on where it was read.  Rows whose bit is set, some of them by chance,
are then compared by their ids as usual, so results are exact.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clicktide.operators.dedup import latest_per_event
from clicktide.session import ensure_checkpoint_dir

# The bitmap has 2^21 words of 64 bits (16 MB).
WORD_BITS = 21


def id_filter(ids: DataFrame, key: str = "event_id") -> DataFrame:
    """The bitmap of all non-NULL ids, as rows of ``_word`` and ``_bits``."""
    return _bitmap(ids.where(F.col(key).isNotNull()).select(F.xxhash64(key).alias("_hash")))


def repeated_ids(df: DataFrame, key: str = "event_id") -> DataFrame:
    """The bitmap of ids that several rows have."""
    hashes = df.where(F.col(key).isNotNull()).groupBy(F.xxhash64(key).alias("_hash")).count()
    return _bitmap(hashes.where("count > 1"))


def _bitmap(hashes: DataFrame) -> DataFrame:
    ensure_checkpoint_dir(hashes.sparkSession)
    word = F.shiftrightunsigned("_hash", 64 - WORD_BITS).alias("_word")
    return hashes.groupBy(word).agg(F.expr("bit_or(shiftleft(1L, cast(_hash & 63 as int)))").alias("_bits")).checkpoint()


def part_by_filter(df: DataFrame, bitmap: DataFrame, key: str = "event_id") -> tuple[DataFrame, DataFrame]:
    """(rows whose id may be in the bitmap, rows whose id isn't); NULL isn't."""
    columns = df.columns
    found = df.withColumn("_word", F.shiftrightunsigned(F.xxhash64(key), 64 - WORD_BITS)).join(F.broadcast(bitmap), "_word", "left")
    listed = F.col(key).isNotNull() & F.expr(f"coalesce(shiftrightunsigned(_bits, cast(xxhash64(`{key}`) & 63 as int)) & 1, 0) = 1")
    return found.where(listed).select(*columns), found.where(~listed).select(*columns)


def _beside(rows: DataFrame, others: DataFrame, together: str | None) -> DataFrame:
    """Both, the others brought together by a column if one is named."""
    return rows.unionByName(others.hint("rebalance", together) if together else others)


def with_ids(df: DataFrame, ids: DataFrame, bitmap: DataFrame, key: str = "event_id") -> DataFrame:
    """Rows whose id is among ``ids``, of which ``bitmap`` is the filter."""
    return part_by_filter(df, bitmap, key)[0].join(ids.select(key), key, "left_semi").select(*df.columns)


def without_ids(df: DataFrame, ids: DataFrame, bitmap: DataFrame, key: str = "event_id", together: str | None = None) -> DataFrame:
    """Rows whose id isn't among ``ids``, NULL included.

    Most rows stay where they are read.  With ``together``, the few that are
    shuffled come together by that column.
    """
    listed, others = part_by_filter(df, bitmap, key)
    return _beside(others, listed.join(ids.select(key), key, "left_anti").select(*df.columns), together)


def latest_of_repeated(df: DataFrame, together: str | None = None) -> DataFrame:
    """The rows of ``latest_per_event``, where most events have one copy: only rows with a repeated id are shuffled."""
    copies, single = part_by_filter(df, repeated_ids(df))
    return _beside(single, latest_per_event(copies), together)
