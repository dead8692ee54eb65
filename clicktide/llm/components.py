"""Connected components of a graph given as a table of edges."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clicktide.llm.arrow import stored

# Edges that one task connects in memory (about 200 MB); larger graphs are connected by joins.
TASK_EDGES = 2_000_000


def smallest_connected(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All ids of the edges ``a``-``b``, and the smallest id connected with each."""
    ids, ends = np.unique(np.concatenate([a, b]), return_inverse=True)
    left, right = ends[: len(a)], ends[len(a) :]
    low = np.arange(len(ids))
    while len(left):
        least = np.minimum(low[left], low[right])
        np.minimum.at(low, low[left], least)
        np.minimum.at(low, low[right], least)
        while (low[low] != low).any():
            low = low[low]
        apart = low[left] != low[right]
        left, right = left[apart], right[apart]
    return ids, ids[low]


def _stars(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Replace the edges of a partition by one from each id to the smallest connected with it there."""

    def connected() -> pa.RecordBatch:
        ids, low = smallest_connected(*(np.concatenate(side) for side in zip(*held)))
        return pa.RecordBatch.from_arrays([pa.array(ids), pa.array(low)], ["a", "b"])

    held: list[tuple[np.ndarray, np.ndarray]] = []
    size = 0
    for batch in batches:
        held.append((batch["a"].to_numpy(), batch["b"].to_numpy()))
        size += batch.num_rows
        if size > TASK_EDGES:
            yield connected()
            held, size = [], 0
    if held:
        yield connected()


def _to_smallest(pairs: DataFrame) -> DataFrame:
    """Each ``a`` with the smallest of itself and its ``b``, for all its ``b``."""
    least = pairs.groupBy("a").agg(F.least("a", F.min("b")).alias("low"))
    return pairs.join(least, "a")


def components(edges: DataFrame, task_edges: int = TASK_EDGES, most_steps: int = 60) -> DataFrame:
    """``id`` and ``component``, its smallest connected id, for every id in ``edges``.

    ``edges`` has long columns ``a`` and ``b``, may repeat, and is first reduced
    inside each partition.  If at most ``task_edges`` are left, one task
    connects them.  Otherwise every step hangs the neighbours of each node on the smallest one among them, first the larger
    neighbours and then the smaller ones, until all trees are stars.  The number
    of steps grows with the logarithm of the graph, and the number of edges
    never grows.
    """
    stars = edges.where("a <> b").select("a", "b").mapInArrow(_stars, "a long, b long")
    current, before = stored(stars.where("a <> b"), "edges"), None
    if current.count() <= task_edges:
        whole = stored(current.coalesce(1).mapInArrow(_stars, "a long, b long"), "components")
        return whole.select(F.col("a").alias("id"), F.col("b").alias("component"))
    for _ in range(most_steps):
        both = current.union(current.select("b", "a"))
        larger = _to_smallest(both).where("b > a and b <> low").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()
        smaller = _to_smallest(larger).where("b <> low").select(F.col("b").alias("a"), F.col("low").alias("b"))
        heads = larger.groupBy("a").agg(F.min("b").alias("b"))
        current = stored(smaller.union(heads).distinct(), "edges")
        state = current.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            stars = current.select(F.col("a").alias("id"), F.col("b").alias("component"))
            return stars.union(current.select("b", "b")).distinct()
        before = state
    raise RuntimeError(f"components are not found after {most_steps} steps")
