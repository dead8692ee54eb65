"""User segments: users parted by the mix of things they do on the site."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clicktide.session import ensure_checkpoint_dir

DESCRIBED_BY = ("click", "search", "play", "pause", "purchase", "signup", "logout")
# Centres have settled once none moves further than this in a step.
SETTLED = 1e-4


def user_shares(events: DataFrame) -> DataFrame:
    """One row per user: ``shares``, the part of each type in ``DESCRIBED_BY`` among all their events."""
    shares = [F.count_if(F.col("event_type") == kind) / F.count(F.lit(1)) for kind in DESCRIBED_BY]
    return events.where(F.col("user_id").isNotNull()).groupBy("user_id").agg(F.array(*shares).alias("shares"))


def _distance(centre: list[float]) -> Column:
    squares = [F.pow(F.col("shares")[i] - F.lit(float(x)), F.lit(2.0)) for i, x in enumerate(centre)]
    return F.sqrt(sum(squares[1:], squares[0]))


def _nearest(df: DataFrame, centres: list[list[float]]) -> DataFrame:
    """Add ``near``: the distance to the nearest centre, and its number from 1."""
    return df.withColumn("near", F.array_min(F.array(*[F.struct(_distance(c).alias("distance"), F.lit(i + 1).alias("segment")) for i, c in enumerate(centres)])))


def _gap(a: list[float], b: list[float]) -> float:
    return sum((x - y) ** 2 for x, y in zip(a, b)) ** 0.5


def settled_centres(mixes: DataFrame, segments: int) -> tuple[list[list[float]], list[list[float]]]:
    """Centres that part ``mixes`` (``shares``, ``users``) into non-empty segments, and the means of these segments' users.

    The two differ by ``SETTLED`` at most.

    K-means gives the start; steps follow until the centres settle.  A centre that nobody is nearest to moves to the mix
    furthest from its own centre, so that no segment ends up empty.
    """
    vectors = mixes.select(array_to_vector("shares").alias("features"), F.col("users").cast("double").alias("users"))
    model = KMeans(k=segments, seed=7, weightCol="users", maxIter=100, tol=SETTLED).fit(vectors)
    centres = [[float(x) for x in centre] for centre in model.clusterCenters()]
    while True:
        means = [F.sum(F.col("shares")[i] * F.col("users")) / F.sum("users") for i in range(len(DESCRIBED_BY))]
        parts = _nearest(mixes, centres).groupBy("near.segment").agg(F.array(*means).alias("mean"), F.max_by("shares", "near.distance").alias("edge"), F.max("near.distance").alias("radius")).collect()
        moved = {part.segment: list(part.mean) for part in parts}
        if len(moved) == segments and all(_gap(moved[i + 1], centre) <= SETTLED for i, centre in enumerate(centres)):
            return centres, [moved[i + 1] for i in range(segments)]
        edges = sorted(parts, key=lambda part: (part.radius, part.segment))
        missing = segments - len(moved)
        centres = [moved[number] for number in sorted(moved)] + [list(edges.pop().edge) for _ in range(min(missing, len(edges)))]


def segment_users(events: DataFrame, segments: int = 5) -> DataFrame:
    """Each user's ``segment`` and their ``distance`` from its centre.

    Users with the same mix share a segment.  There are as many segments as
    different mixes if these are fewer than ``segments``.
    """
    ensure_checkpoint_dir(events.sparkSession)
    users = user_shares(events).checkpoint()
    mixes = users.groupBy("shares").agg(F.count(F.lit(1)).alias("users")).persist()
    try:
        few = mixes.select("shares").limit(segments + 1).collect()
        mixed = [list(row.shares) for row in few]
        centres, means = (mixed, mixed) if len(few) <= segments else settled_centres(mixes, segments)
    finally:
        mixes.unpersist()
    if not centres:
        return users.select("user_id", F.lit(None).cast("int").alias("segment"), F.lit(None).cast("double").alias("distance"))
    own = F.element_at(F.array(*[_distance(mean) for mean in means]), F.col("near.segment"))
    return _nearest(users, centres).select("user_id", "near.segment", own.alias("distance"))
