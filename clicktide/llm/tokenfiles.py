"""Token ids in ORC files, in the order of document ids.

ORC stores integers run-length encoded in stripes that tasks read in parallel.
Row indexes and Bloom filters on ``doc_id`` let a reader skip stripes and row
groups that cannot hold the documents it asks for.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clicktide.llm.arrow import map_texts, stored, whole_text
from clicktide.llm.bytebpe import byte_bpe_encoder
from clicktide.llm.running import running_total

ORC_OPTIONS = {
    "compression": "zstd",
    "orc.stripe.size": str(64 << 20),
    "orc.row.index.stride": "1000",
    "orc.bloom.filter.columns": "doc_id",
    "orc.bloom.filter.fpp": "0.01",
}
END_ID = 0


def write_token_files(docs: DataFrame, path: str, tokenizer_path: str, end_id: int = END_ID) -> None:
    """Encode every whole text (NULL: empty) and write ``doc_id``, ``ids`` and ``part``.

    Each document's ids end with ``end_id``.  Files hold ranges of ``doc_id``,
    numbered by ``part`` in ascending order, and are sorted inside.
    """

    def encode(batch: pa.RecordBatch) -> pa.RecordBatch:
        ids, bounds = byte_bpe_encoder(tokenizer_path).ids(batch.column("text"))
        closed = np.insert(ids, bounds[1:], end_id).view(np.int32)
        offsets = pa.array(bounds + np.arange(len(bounds)), pa.int32())
        return pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), pa.ListArray.from_arrays(offsets, pa.array(closed)), batch.column("part")], ["doc_id", "ids", "part"]
        )

    parts = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ordered = docs.select("doc_id", whole_text()).repartitionByRange(parts, "doc_id").sortWithinPartitions("doc_id")
    encoded = map_texts(ordered.withColumn("part", F.spark_partition_id()), encode, "doc_id long, ids array<int>, part int")
    encoded.write.options(**ORC_OPTIONS).orc(path)


def read_token_files(spark: SparkSession, path: str, doc_ids: Sequence[int] | None = None) -> DataFrame:
    """Rows of the files; with ``doc_ids``, only stripes and row groups that may hold them are read."""
    rows = spark.read.schema("doc_id long, ids array<int>, part int").orc(path)
    return rows if doc_ids is None else rows.where(F.col("doc_id").isin([int(i) for i in doc_ids]))


def token_file_index(rows: DataFrame) -> DataFrame:
    """Where each document lies in the sequence of all ids, with a checksum of its ids.

    ``start`` counts the ids of all documents before it and ``ids_crc32`` is
    the CRC-32 of its ids as little-endian unsigned 32-bit integers.
    """

    def check(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch.column("ids")
            sizes = pc.list_value_length(lists).to_numpy(zero_copy_only=False).astype(np.int64)
            data = memoryview(lists.flatten().to_numpy(zero_copy_only=False).astype("<u4")).cast("B")
            ends = (4 * np.cumsum(sizes)).tolist()
            sums = [zlib.crc32(data[a:b]) for a, b in zip([0, *ends], ends)]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(sizes), pa.array(sums, pa.int64()), batch.column("part")],
                ["doc_id", "n_tokens", "ids_crc32", "part"],
            )

    sized = rows.select("doc_id", "ids", "part").mapInArrow(check, "doc_id long, n_tokens long, ids_crc32 long, part int")
    ended = running_total(stored(sized, "token_index"), "n_tokens", "_end", "part", ["doc_id"])
    return ended.select("doc_id", (F.col("_end") - F.col("n_tokens")).alias("start"), "n_tokens", "ids_crc32")
