"""Running a function over Arrow batches of texts, and keeping results in shared storage."""

from __future__ import annotations

import ctypes
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clicktide.llm.wordhash import blocks, text_bytes
from clicktide.session import run_folder

# Text handed to a function at once; a longer text comes alone.
SLICE_BYTES = 2 << 20
# Rows that Spark sends to a Python worker at once. By number alone, ten thousand, they can take any amount of
# memory, which an executor needs several times over while it sends them.
BATCH_BYTES = 4 << 20
BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"


def bound_batches(spark: SparkSession) -> None:
    """Let the session send ``BATCH_BYTES`` to a Python worker at once, unless it has a limit of its own."""
    if BATCH_SETTING not in spark.conf.getAll:
        spark.conf.set(BATCH_SETTING, str(BATCH_BYTES))


def release_memory() -> None:
    """Give freed memory back to the system; otherwise a Python worker keeps it from its executor."""
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)
    if trim:
        trim(0)


def text_slices(batches: Iterator[pa.RecordBatch], column: str = "text", size: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """The same rows in slices of about ``size`` bytes of text, so that memory stays bounded."""
    for batch in batches:
        _, bounds = text_bytes(batch.column(column))
        for first, last in blocks(bounds, size):
            yield batch.slice(first, last - first)
            release_memory()


def map_texts(docs: DataFrame, function: Callable[[pa.RecordBatch], pa.RecordBatch], schema: str, size: int = SLICE_BYTES) -> DataFrame:
    """Apply ``function`` to slices of the rows of ``docs``, which has a ``text`` column."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches, size=size):
            yield function(part)

    bound_batches(docs.sparkSession)
    return docs.mapInArrow(run, schema)


def whole_text() -> F.Column:
    """The ``text`` column with NULL as the empty text."""
    return F.coalesce(F.col("text"), F.lit("")).alias("text")


def stored(df: DataFrame, name: str, **options: str) -> DataFrame:
    """Write ``df`` to a new folder of the shared checkpoint folder and read it back.

    Later steps then start from files that every executor can read, so a lost
    executor never brings back the work before this point, and expressions
    that depend on partitioning keep the values they had.
    """
    path = f"{run_folder(df.sparkSession, name)}/{name}"
    df.write.options(**options).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


# Ids sent to all workers to drop other rows before texts are shuffled: 8 MB at most.
FEW_IDS = 1_000_000


def join_texts(docs: DataFrame, wanted: DataFrame) -> DataFrame:
    """``wanted``, one row per ``id``, with the ``text`` of the document of that id.

    If the ids are few enough to send to every worker, other documents drop out
    where they are read; otherwise all texts are shuffled.
    """
    texts = docs.select(F.col("doc_id").alias("id"), whole_text())
    if wanted.count() <= FEW_IDS:
        texts = texts.join(F.broadcast(wanted.select("id")), "id", "left_semi")
    return texts.dropDuplicates(["id"]).join(wanted, "id")


def without_ids(docs: DataFrame, dropped: DataFrame) -> DataFrame:
    """Rows of ``docs`` whose ``doc_id`` isn't in ``dropped``; texts are shuffled only for many ids."""
    ids = stored(dropped.select("doc_id").distinct(), "dropped")
    return docs.join(F.broadcast(ids) if ids.count() <= FEW_IDS else ids, "doc_id", "left_anti").select(*docs.columns)
