"""Exact deduplication by sorting the content of whole texts.

Texts are equal when they are identical without their white space.  Sampled
splitters deal the normalised texts out by range, an external sort puts equal
ones next to each other, and neighbours are compared in full.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clicktide.llm.arrow import stored, whole_text, without_ids

WHITE_SPACE = r"[\x20\x09-\x0D]+"
# Splitters are sampled from this many leading characters and the digest, so
# that the sample stays small however long the texts are.
SPLITTER_CHARS = 32
# A text with more copies than one in this many documents is sorted in several
# runs; there can't be more such texts than this.
RUNS = 10_000
LEAST_RUN = 500


def copy_groups(docs: DataFrame) -> DataFrame:
    """One row per row of ``docs``: the group of equal texts that it belongs to.

    Takes ``doc_id`` and ``text`` (NULL counts as empty); other columns are
    ignored.  ``keep_id`` is the row of the group with the most characters
    before normalising, the smallest ``doc_id`` among ties; ``kept`` marks it.
    ``text_sha256`` is the digest of the normalised text.  Repeated rows count
    as copies.
    """
    texts = docs.select("doc_id", whole_text()).select(
        "doc_id", F.length("text").alias("n_chars"), F.regexp_replace("text", WHITE_SPACE, "").alias("content")
    )
    texts = texts.withColumn("text_sha256", F.sha2("content", 256))
    digests = stored(texts.select("doc_id", "n_chars", "text_sha256"), "digests")

    # A third of all rows may be copies of one text: such a text is split into runs of a bounded size.
    limit = max(LEAST_RUN, digests.count() // RUNS)
    copies = digests.groupBy("text_sha256").agg(F.count(F.lit(1)).alias("copies")).where(F.col("copies") > limit)
    runs = copies.select("text_sha256", F.ceil(F.col("copies") / limit).alias("runs"))
    keyed = texts.join(F.broadcast(runs), "text_sha256", "left").select(
        F.left("content", F.lit(SPLITTER_CHARS)).alias("head"),
        "text_sha256",
        F.coalesce(F.pmod(F.xxhash64("doc_id"), "runs"), F.lit(0)).alias("run"),
        "content",
        F.struct((-F.col("n_chars")).alias("shorter"), "doc_id").alias("best"),
    )
    by_content = ["head", "text_sha256", "run", "content"]
    sorted_runs = keyed.repartitionByRange("head", "text_sha256", "run").groupBy(*by_content)
    found = sorted_runs.agg(F.min("best").alias("best"), F.count(F.lit(1)).alias("copies"))
    groups = found.groupBy("text_sha256").agg(
        F.min("best").getField("doc_id").alias("keep_id"), F.sum("copies").alias("group_size")
    )
    return digests.join(groups, "text_sha256").select(
        "doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"), "text_sha256"
    )


def distinct_documents(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` that stay: one for each text."""
    groups = stored(copy_groups(docs), "copies")
    staying = without_ids(docs, groups.where(~F.col("kept")))
    # A whole row that is repeated has the id of the row to keep.
    repeated = groups.where("kept").groupBy("doc_id").count().where("count > 1").limit(1).count()
    return staying.dropDuplicates(["doc_id", "text"]) if repeated else staying
