"""Mixing sources to target weights by weighted fair queueing.

The documents of a source queue in shuffled order.  A document's virtual
finish time is the number of words its source has sent by then, divided by the
source's target; it is served once half of it is due, so that long documents
round to the nearer side.  All sources together are served by finish time until the
budget is used up, which gives every source its share.  A source that is
smaller than its target queues again, up to a fixed number of times.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clicktide.llm.arrow import stored, whole_text
from clicktide.llm.running import running_total

WORD = r"[^\x20\x09-\x0D]+"
# The shuffled order is cut into this many even ranges, and so is a unit of virtual time.
RANGES = 4096


def source_targets(sized: DataFrame, weights: Sequence[float], share: float, passes: int) -> DataFrame:
    """``source``, ``source_size`` and ``target`` of every source (NULL is one).

    Sources take the weights in turn, in code-point order with NULL last, and
    divide ``share`` times all words among them.  A target stops at ``passes``
    times its source; what is left over goes to the others by weight.
    """
    sources = sized.groupBy("source").agg(F.sum("size").alias("source_size"))
    turn = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    listed = F.array(*[F.lit(float(w)) for w in weights])
    weighted = sources.withColumn("weight", F.get(listed, turn % len(weights))).withColumn("most", F.col("source_size") * float(passes))
    # Sources sorted by how soon they run dry: the common level is highest just after the last one that does.
    order = Window.orderBy(F.col("most") / F.col("weight"), F.col("source").asc_nulls_last())
    every = Window.partitionBy()
    earlier = order.rowsBetween(Window.unboundedPreceding, -1)
    left = F.sum("source_size").over(every) * share - F.coalesce(F.sum("most").over(earlier), F.lit(0.0))
    waiting = F.sum("weight").over(order.rowsBetween(Window.currentRow, Window.unboundedFollowing))
    level = weighted.withColumn("level", left / waiting).withColumn("level", F.max("level").over(every))
    return level.select("source", "source_size", F.least("most", F.col("level") * F.col("weight")).alias("target"))


def _queue(doc_id: Column, seed: int) -> list[Column]:
    """Place in the shuffled order: the range, the hash and the document id."""
    key = F.xxhash64(doc_id, F.lit(seed))
    return [F.shiftrightunsigned(key, 52).cast("int").alias("place"), key.alias("key")]


def plan_mix(
    docs: DataFrame, weights: Sequence[float] = (5, 2, 1), share: float = 1.5, passes: int = 2, seed: int = 0
) -> DataFrame:
    """How often the mix takes each document: one row per row of ``docs``.

    Takes ``doc_id``, ``source`` and ``text`` (NULL: no words).  Returns
    ``doc_id``, ``source``, ``size`` in words, ``source_size``, ``target``,
    ``times`` (0 to ``passes``) and ``taken``, the words that the mix takes.
    A source misses its target by about half a document.  The same rows and seed
    always give the same mix.
    """
    sized = docs.select("doc_id", "source", F.regexp_count(whole_text(), F.lit(WORD)).cast("long").alias("size"), *_queue(F.col("doc_id"), seed))
    sized = stored(sized, "sizes")
    targets = stored(source_targets(sized, weights, share, passes), "targets")
    targets = targets.withColumnRenamed("source", "_source")
    sent = running_total(sized, "size", "sent", "place", ["key", "doc_id"], within=["source"])
    sent = sent.join(targets, F.col("source").eqNullSafe(F.col("_source"))).drop("_source")
    finish = F.array(*[(F.col("source_size") * i + F.col("sent") - F.col("size") / 2) / F.nullif(F.col("target"), F.lit(0.0)) for i in range(passes)])
    queued = stored(sent.withColumn("finish", finish), "queue")

    budget = share * (sized.agg(F.sum("size")).first()[0] or 0)
    served = queued.select("size", "key", "doc_id", F.explode("finish").alias("finish")).where("finish is not null")
    served = served.withColumn("range", F.floor(F.col("finish") * RANGES))
    served = running_total(served, "size", "total", "range", ["finish", "key", "doc_id"])
    first_out = served.where(F.col("total") > budget).agg(F.min(F.struct("finish", "key", "doc_id")).alias("cut")).first()["cut"]
    times = F.size(F.filter("finish", lambda f: f.isNotNull()))
    if first_out is not None:
        cut = F.struct(*[F.lit(value).alias(name) for name, value in first_out.asDict().items()])
        times = F.size(F.filter("finish", lambda f: F.struct(f.alias("finish"), "key", "doc_id") < cut))
    return queued.withColumn("times", times).select(
        "doc_id", "source", "size", "source_size", "target", "times", (F.col("size") * F.col("times")).alias("taken"), "place", "key"
    )


def take_mix(docs: DataFrame, mix: DataFrame, passes: int = 2, seed: int = 0) -> DataFrame:
    """The rows of ``docs`` as often as ``mix`` takes them; ``doc_id`` must be unique.

    Every source is served in its shuffled order, so the mix takes a document
    at least ``i`` times exactly if it comes no later than the last one taken
    ``i`` times.  Each row is decided from those few marks, without a join of
    texts on ids.
    """
    spot = F.struct("place", "key", "doc_id")
    marks = mix.groupBy(F.col("source").alias("_source")).agg(
        *[F.max(F.when(F.col("times") >= i, spot)).alias(f"_last{i}") for i in range(1, passes + 1)]
    )
    placed = docs.join(stored(marks, "marks"), F.col("source").eqNullSafe(F.col("_source")))
    here = F.struct(*_queue(F.col("doc_id"), seed), "doc_id")
    times = sum((F.coalesce(here <= F.col(f"_last{i}"), F.lit(False)).cast("int") for i in range(2, passes + 1)), F.coalesce(here <= F.col("_last1"), F.lit(False)).cast("int"))
    repeated = placed.withColumn("_copy", F.explode(F.array_repeat(F.lit(1), times)))
    return repeated.select(*[docs[c] for c in docs.columns])
