"""Exact histogram of encoded document lengths.

Once documents are counted by length, every question about a context limit is
a sum over the histogram's tail: how many documents reach the limit, how many
tokens a truncated corpus keeps, and which length a given share stays below.
"""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clicktide.llm.arrow import map_texts, stored, whole_text
from clicktide.llm.bytebpe import byte_bpe_encoder
from clicktide.llm.running import running_total

# Lengths are summed in ranges of this many consecutive lengths.
RANGE = 4096


def token_counts(docs: DataFrame, tokenizer_path: str) -> DataFrame:
    """``doc_id`` and ``n_tokens`` of every whole text (NULL: empty, 0 tokens)."""

    def count(batch: pa.RecordBatch) -> pa.RecordBatch:
        counts = byte_bpe_encoder(tokenizer_path).counts(batch.column("text"))
        return pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(counts)], ["doc_id", "n_tokens"])

    return map_texts(docs.select("doc_id", whole_text()), count, "doc_id long, n_tokens long")


def length_histogram(counts: DataFrame) -> DataFrame:
    """One row per length that occurs, with the sums over all lengths from it on.

    ``docs_from`` and ``tokens_from`` count the documents at least as long and
    their tokens.  ``truncated_tokens`` is what the corpus keeps when every
    document is cut to ``n_tokens``.  ``share_below`` is the share of documents
    that are shorter.  Rows with a NULL length are left out; an empty table
    gives no rows.
    """
    by_length = stored(counts.where("n_tokens is not null").groupBy("n_tokens").agg(F.count(F.lit(1)).alias("documents")), "lengths")
    sized = by_length.withColumn("tokens", F.col("documents") * F.col("n_tokens")).withColumn(
        "_range", -F.floor(F.col("n_tokens") / RANGE)
    )
    longest_first = [F.col("n_tokens").desc()]
    summed = running_total(sized, "documents", "docs_from", "_range", longest_first)
    summed = running_total(summed, "tokens", "tokens_from", "_range", longest_first)
    docs, tokens = sized.agg(F.sum("documents"), F.sum("tokens")).first()
    return summed.select(
        "n_tokens",
        "documents",
        "docs_from",
        "tokens_from",
        (F.lit(tokens) - F.col("tokens_from") + F.col("n_tokens") * F.col("docs_from")).alias("truncated_tokens"),
        (1 - F.col("docs_from") / F.lit(docs)).alias("share_below"),
    )


def truncated_total(histogram: DataFrame, limit: int) -> int:
    """Tokens left when every document is cut to ``limit``, for any limit."""
    whole = F.col("documents") * F.least(F.col("n_tokens"), F.lit(limit))
    return histogram.agg(F.sum(whole)).first()[0] or 0


def length_quantile(histogram: DataFrame, share: float) -> int | None:
    """The smallest length that at least ``share`` of the documents don't exceed."""
    reached = 1 - (F.col("docs_from") - F.col("documents")) / (F.col("docs_from") / (1 - F.col("share_below")))
    return histogram.where(reached >= share - 1e-12).agg(F.min("n_tokens")).first()[0]
