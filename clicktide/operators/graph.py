"""Page importance: PageRank of the session page-transition graph.

Edges are the page-to-page moves between consecutive events of a session
(both pages known), weighted by their count.  Ranks solve

    rank(b) = (1 - d) / N + d * (sum_a rank(a) * w(a, b) / W(a) + dangling / N)

where ``dangling`` is the rank held by pages with no outgoing move.  Power
iteration runs as DataFrame joins and aggregations over the edge list; the
rank vector is checkpointed to the shared checkpoint folder every few steps
to cut lineage, and iteration stops when the L1 change falls below the
tolerance.  Only that scalar change reaches the Spark driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clicktide.operators.sessions import page_transitions
from clicktide.session import ensure_checkpoint_dir


def transition_graph(events: DataFrame) -> DataFrame:
    """Weighted edges (src, dst, w) of moves between known pages."""
    moves = page_transitions(events).where(F.col("from_page").isNotNull() & F.col("to_page").isNotNull())
    return moves.groupBy(F.col("from_page").alias("src"), F.col("to_page").alias("dst")).agg(
        F.count(F.lit(1)).cast("double").alias("w")
    )


def pagerank(
    edges: DataFrame,
    damping: float = 0.85,
    tol: float = 1e-12,
    max_iter: int = 500,
    check_every: int = 10,
) -> DataFrame:
    """(node, rank) for the nodes of a weighted edge list (src, dst, w).

    Everything but the incoming rank is the same for every page, so the ranks
    are in proportion to the solution of y(b) = 1 + d * sum_a y(a) * w(a, b) / W(a),
    which needs no term for pages without outgoing moves.
    """
    ensure_checkpoint_dir(edges.sparkSession)
    out_w = edges.groupBy("src").agg(F.sum("w").alias("out_weight"))
    probs = edges.join(out_w, "src").select("src", "dst", (F.col("w") / F.col("out_weight")).alias("p")).checkpoint()
    nodes = probs.select(F.col("src").alias("node")).union(probs.select("dst")).distinct().checkpoint()
    rank = nodes.withColumn("rank", F.lit(1.0 / (1.0 - damping)))
    for _ in range(0, max_iter, check_every):
        before = rank
        for _ in range(check_every):
            incoming = (
                probs.join(rank.withColumnRenamed("node", "src"), "src")
                .groupBy(F.col("dst").alias("node"))
                .agg(F.sum(F.col("rank") * F.col("p")).alias("c"))
            )
            rank = nodes.join(incoming, "node", "left").select(
                "node", (F.lit(1.0) + F.lit(damping) * F.coalesce("c", F.lit(0.0))).alias("rank")
            )
        rank = rank.checkpoint()
        change, total = (
            rank.join(before.withColumnRenamed("rank", "old"), "node")
            .agg(F.sum(F.abs(F.col("rank") - F.col("old"))), F.sum("rank"))
            .first()
        )
        if total is None or change < tol * total:
            return rank.select("node", (F.col("rank") / F.lit(total)).alias("rank"))
    raise RuntimeError(f"page ranks have not settled after {max_iter} steps")


def page_rank(events: DataFrame, damping: float = 0.85) -> DataFrame:
    return pagerank(transition_graph(events), damping=damping).select(
        F.col("node").alias("page"), "rank"
    )
