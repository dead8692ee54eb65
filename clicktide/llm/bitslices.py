"""Exact top-k search by inner product over a bit-sliced index.

A segment of the index stores vectors of whole numbers twice: exactly, and as
bit slices, one bitmap per attribute and binary digit of a coarser value.  All
rows of a segment are scored together by adding bitmaps.  Going through the
digits of the sums from the most significant one down parts the best rows from
the rest; rows too near the boundary for the coarse values are settled exactly.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Vectors per segment and queries per block; both bound the memory of a task.
SEGMENT_ROWS = 1 << 15
QUERY_ROWS = 256
# Binary digits of an attribute that are kept as bitmaps.
SLICES = 6


def whole_vectors(vectors: DataFrame, id_column: str, column: str, scale: float) -> DataFrame:
    """``id`` and ``values``: each component times ``scale``, rounded down.

    Vectors that are NULL, empty or hold a NULL or non-finite component are left out.
    """
    parts = F.col(column).cast("array<double>")
    finite = F.forall(parts, lambda x: F.coalesce(~F.isnan(x) & (F.abs(x) < F.lit(float("inf"))), F.lit(False)))
    values = F.transform(parts, lambda x: F.floor(x * F.lit(float(scale))))
    return vectors.where(finite & (F.size(parts) > 0)).select(F.col(id_column).cast("long").alias("id"), values.alias("values"))


def _blocks(rows: DataFrame, size: int, name: str) -> DataFrame:
    """Pack rows into blocks of up to ``size`` vectors of the same length: ids and a matrix."""

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting: dict[int, list[tuple[np.ndarray, np.ndarray]]] = {}

        def block(width: int) -> pa.RecordBatch:
            ids, values = (np.concatenate(part) for part in zip(*waiting.pop(width)))
            return pa.RecordBatch.from_arrays([pa.array([width], pa.int32()), pa.array([ids.tobytes()]), pa.array([values.tobytes()])], ["width", f"{name}_ids", f"{name}_values"])

        for batch in batches:
            lists = batch["values"]
            widths = lists.value_lengths().to_numpy()
            for width in np.unique(widths).tolist():
                own = pa.array(widths == width)
                matrix = lists.filter(own).flatten().to_numpy().reshape(-1, width)
                ids = batch["id"].filter(own).to_numpy()
                for first in range(0, len(ids), size):
                    waiting.setdefault(width, []).append((ids[first : first + size], matrix[first : first + size]))
                    if sum(len(i) for i, _ in waiting[width]) >= size:
                        yield block(width)
        for width in list(waiting):
            yield block(width)

    return rows.mapInArrow(pack, f"width int, {name}_ids binary, {name}_values binary")


class Segment:
    """Vectors of one index segment with their bit slices."""

    def __init__(self, ids: np.ndarray, values: np.ndarray):
        self.ids, self.values = ids, values
        self.low = values.min(axis=0)
        above = values - self.low
        self.shift = max(0, int(above.max(initial=0)).bit_length() - SLICES)
        coarse = above >> self.shift
        padded = np.zeros((-(-len(ids) // 64) * 64, values.shape[1]), dtype=np.int64)
        padded[: len(ids)] = coarse
        self.slices = np.stack([np.packbits((padded >> b & 1).astype(bool), axis=0, bitorder="little").T.copy().view(np.uint64) for b in range(SLICES)], axis=1)
        self.rows = np.packbits(np.arange(len(padded)) < len(ids), bitorder="little").view(np.uint64)

    def _sums(self, query: np.ndarray) -> list[np.ndarray]:
        """Bitmaps of the digits of the coarse scores, lowest first.

        Negative weights count how far an attribute is below its highest coarse
        value, so that every term is added.
        """
        total: list[np.ndarray] = []
        for weight, slices in zip(query.tolist(), self.slices):
            terms = slices if weight > 0 else ~slices
            for place in range(abs(weight).bit_length()):
                if not abs(weight) >> place & 1:
                    continue
                while len(total) < place + SLICES:
                    total.append(np.zeros_like(self.rows))
                carry = None
                for i in range(place, len(total) + 1):
                    term = terms[i - place] if i - place < SLICES else None
                    if term is None and carry is None:
                        break
                    if i == len(total):
                        if carry.any():
                            total.append(carry)
                        break
                    old = total[i]
                    if term is None or carry is None:
                        other = carry if term is None else term
                        total[i], carry = old ^ other, old & other
                    else:
                        half = old ^ term
                        total[i], carry = half ^ carry, (old & term) | (half & carry)
        return total

    def search(self, query_id: int, query: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Ids and exact scores of rows that include the ``k`` best other than the query's own."""
        sums, wanted = self._sums(query), k + int((self.ids == query_id).sum())
        better, even, boundary = np.zeros_like(self.rows), self.rows.copy(), 0
        for i in reversed(range(len(sums))):
            upper = even & sums[i]
            if int(np.bitwise_count(better | upper).sum()) >= wanted:
                even, boundary = upper, boundary | 1 << i
            else:
                better, even = better | upper, even & ~sums[i]
        # A row this far below the boundary could still win by the digits that the slices leave out.
        slack = int(np.abs(query).sum()) * ((1 << self.shift) - 1)
        least = max(0, boundary - (slack >> self.shift) - 1)
        above, equal = np.zeros_like(self.rows), self.rows.copy()
        for i in reversed(range(max(len(sums), least.bit_length()))):
            digit = sums[i] if i < len(sums) else np.zeros_like(self.rows)
            if least >> i & 1:
                equal &= digit
            else:
                above |= equal & digit
                equal &= ~digit
        near = np.flatnonzero(np.unpackbits((above | equal).view(np.uint8), bitorder="little"))
        near = near[self.ids[near] != query_id]
        scores = self.values[near] @ query
        best = np.lexsort((self.ids[near], -scores))[:k]
        return self.ids[near][best], scores[best]


def top_k(candidates: DataFrame, queries: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` highest inner products of each query with the candidates.

    Both tables have ``id`` and ``values`` (see ``whole_vectors``).  A row never
    finds its own id, also if that is repeated, and a repeated query is asked once;
    ties go to the smaller id; a query with fewer candidates gets all.  Only vectors of the same length are compared.  Returns
    ``query_id``, ``rank`` from 1, ``id`` and ``score``.  Every block of
    queries is sent to every segment of the index once.
    """
    segments = max(1, -(-candidates.count() // SEGMENT_ROWS))
    index = _blocks(candidates.coalesce(segments), SEGMENT_ROWS, "row").withColumn("segment", F.spark_partition_id())
    asked = _blocks(queries.dropDuplicates(["id"]), QUERY_ROWS, "query").withColumn("segment", F.explode(F.sequence(F.lit(0), F.lit(segments - 1))))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                width = batch["width"][row].as_py()
                ids, values, query_ids, wanted = (
                    np.frombuffer(batch[name][row].as_buffer(), dtype=np.int64) for name in ("row_ids", "row_values", "query_ids", "query_values")
                )
                segment = Segment(ids, values.reshape(len(ids), width))
                for query_id, query in zip(query_ids.tolist(), wanted.reshape(len(query_ids), width)):
                    found, scores = segment.search(query_id, query, k)
                    yield pa.RecordBatch.from_arrays([pa.array(np.full(len(found), query_id)), pa.array(found), pa.array(scores)], ["query_id", "id", "score"])

    found = index.join(asked, ["segment", "width"]).mapInArrow(search, "query_id long, id long, score long")
    best = Window.partitionBy("query_id").orderBy(F.col("score").desc(), "id")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select("query_id", "rank", "id", "score")
