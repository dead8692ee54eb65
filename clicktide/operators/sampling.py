"""Stratified sampling without replacement, exact size per stratum, repeatable by seed.

Each row gets a pseudo-random key from a seeded hash of its id, so the same
seed always selects the same rows, whatever the partitioning.  The ``k``
smallest keys of a stratum form a uniformly random ``k``-subset.  To avoid
ranking every row, rows are first thinned to those whose key falls below a
per-stratum cut that keeps about ``k + 6 sqrt(k) + 10`` candidates; the
candidates are ranked with the skew-tolerant ordered scan and the first ``k``
kept.  Should a stratum ever fall short of ``k`` candidates (odds below one
in a billion), it is ranked in full, so the size is always exact.
"""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clicktide.operators.sequence import ordered_scan

UNIT = float(2**53)


def _key(seed: int, id_col: str):
    h = F.xxhash64(F.lit(seed), F.col(id_col))
    return F.pmod(h, F.lit(2**53)).cast("double") / F.lit(UNIT)


def stratified_sample(
    df: DataFrame, stratum: str, fraction: float, seed: int = 42, id_col: str = "event_id"
) -> DataFrame:
    """Exactly ``ceil(fraction * n)`` rows of each stratum of ``n`` rows."""
    frac = Fraction(fraction).limit_denominator(10**6)
    keyed = df.withColumn("_u", _key(seed, id_col))
    sizes = (
        keyed.groupBy(stratum)
        .agg(F.count(F.lit(1)).alias("_n"))
        .withColumn(
            "_k",
            F.floor((F.col("_n") * F.lit(frac.numerator) + F.lit(frac.denominator - 1)) / F.lit(frac.denominator)).cast("long"),
        )
        .withColumn(
            "_cut",
            F.least(
                F.lit(1.0),
                (F.col("_k") + F.lit(6.0) * F.sqrt(F.col("_k")) + F.lit(10.0)) / F.col("_n"),
            ),
        )
    )
    # One row per stratum goes to the rows; else the rows of a large stratum would all go to one task.
    candidates = keyed.join(F.broadcast(sizes), stratum).where(F.col("_u") < F.col("_cut"))
    short = (
        candidates.groupBy(stratum, "_k")
        .agg(F.count(F.lit(1)).alias("_c"))
        .where(F.col("_c") < F.col("_k"))
    )
    if not short.isEmpty():
        full = keyed.join(sizes.select(stratum, "_k"), stratum).join(short.select(stratum), stratum, "left_semi")
        candidates = candidates.join(short.select(stratum), stratum, "left_anti").unionByName(
            full, allowMissingColumns=True
        )
    ranked = ordered_scan(candidates, [stratum], ["_u", id_col])
    return ranked.where(F.col("_seq") <= F.col("_k")).select(*df.columns)


def sample_size(n: int, fraction: float) -> int:
    """ceil(fraction * n) in exact arithmetic."""
    frac = Fraction(fraction).limit_denominator(10**6)
    return -((-n * frac.numerator) // frac.denominator)
