"""Every operator of this package applied to whole tables of a data folder.

Each function takes the session and a folder with the Parquet tables
``documents``, ``embeddings``, ``labels`` and ``benchmark``.  Tokenizer files come from the
folder that the environment variable ``TOKENIZER_DIR`` names on every machine.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clicktide.llm import (
    bitslices,
    decontamination,
    exactdedup,
    lengths,
    mixing,
    ngrammodel,
    phrases,
    piecemodel,
    repeats,
    shinglejoin,
    tokenfiles,
    toxicity,
)
from clicktide.session import run_folder
from clicktide.sources.tables import read_table

BYTE_BPE = "byte_bpe_50k.json"
PIECE_MODEL = "piece_bpe_32k.model"


def tokenizer_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def _fold(folds: int) -> Column:
    """A fixed fold of each document, from the CRC-32 of its id as text."""
    return F.pmod(F.crc32(F.col("doc_id").cast("string").cast("binary")), F.lit(folds))


def top_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The ten nearest vectors, by inner product, of every hundredth vector."""
    vectors = bitslices.whole_vectors(read_table(spark, folder, "embeddings"), "vec_id", "embedding", 1024)
    found = bitslices.top_k(vectors, vectors.where(F.pmod("id", F.lit(100)) == 0), 10)
    return found.select("query_id", "rank", F.col("id").alias("vec_id"), "score")


TOP_VECTORS_SQL = """
WITH finite AS (
  SELECT vec_id, list_transform(embedding, lambda x: CAST(floor(1024 * CAST(x AS DOUBLE)) AS BIGINT)) AS v
  FROM embeddings WHERE len(list_filter(embedding, lambda x: x IS NULL OR NOT isfinite(x))) = 0
), scored AS (
  SELECT q.vec_id AS query_id, c.vec_id,
         CAST(list_sum(list_transform(list_zip(q.v, c.v), lambda p: p[1] * p[2])) AS BIGINT) AS score
  FROM finite q JOIN finite c ON q.vec_id <> c.vec_id AND q.vec_id % 100 = 0
), ranked AS (
  SELECT query_id, CAST(row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id) AS INTEGER) AS rank, vec_id, score FROM scored
)
SELECT * FROM ranked WHERE rank <= 10
"""


def text_likelihoods(spark: SparkSession, folder: str) -> DataFrame:
    """Log probability of every document; one fold of seven is held out from training."""
    docs = read_table(spark, folder, "documents")
    model, rare = ngrammodel.fit(docs.where(_fold(7) != 2))
    scored = ngrammodel.score_documents(docs, model, rare, trained=_fold(7) != 2)
    return scored.select("doc_id", (_fold(7) == 2).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document; one fold of five is held out from training."""
    docs = read_table(spark, folder, "documents")
    model = toxicity.fit(docs, read_table(spark, folder, "labels"), _fold(5) != 0)
    return toxicity.score_documents(docs, model).select("doc_id", (_fold(5) == 0).alias("held_out"), "score", "predicted", "flagged")


def piece_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """SentencePiece ids of every document, decoded again as a check."""
    return piecemodel.encode_documents(read_table(spark, folder, "documents"), tokenizer_file(PIECE_MODEL))


def text_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that are equal apart from white space."""
    return exactdedup.copy_groups(read_table(spark, folder, "documents"))


TEXT_COPIES_SQL = r"""
WITH texts AS (
  SELECT doc_id, length(coalesce(text, '')) AS n_chars,
         sha256(regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]+', '', 'g')) AS text_sha256
  FROM documents
)
SELECT doc_id, first_value(doc_id) OVER best AS keep_id, count(*) OVER (PARTITION BY text_sha256) AS group_size,
       doc_id = first_value(doc_id) OVER best AS kept, text_sha256
FROM texts WINDOW best AS (PARTITION BY text_sha256 ORDER BY n_chars DESC, doc_id)
"""


def length_histogram(spark: SparkSession, folder: str) -> DataFrame:
    """Token lengths of all documents with the totals for every context limit."""
    docs = read_table(spark, folder, "documents")
    return lengths.length_histogram(lengths.token_counts(docs, tokenizer_file(BYTE_BPE)))


def similar_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents linked by 90% equal sets of three-word shingles."""
    return shinglejoin.similar_documents(read_table(spark, folder, "documents"), words=3, percent=90)


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words a mix of one and a half times the corpus takes of every document."""
    mix = mixing.plan_mix(read_table(spark, folder, "documents"), weights=(5, 2, 1), share=1.5, passes=2)
    return mix.select("doc_id", "size", "source_size", "target", "taken")


def token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Write the token ids of all documents to ORC files and index what the files hold."""
    path = f"{run_folder(spark, 'token_files')}/ids"
    tokenfiles.write_token_files(read_table(spark, folder, "documents"), path, tokenizer_file(BYTE_BPE))
    return tokenfiles.token_file_index(tokenfiles.read_token_files(spark, path))


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document without strings of 400 bytes that occur elsewhere."""
    cleaned = repeats.remove_repeats(read_table(spark, folder, "documents"), length=400)
    return cleaned.select("doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256")


def word_phrases(spark: SparkSession, folder: str) -> DataFrame:
    """The 2,000 phrases of each language whose words most often occur together rather than apart."""
    found = phrases.collocations(read_table(spark, folder, "documents"), longest=5, least=100, best=2000)
    return phrases.best_collocations(found, 2000).select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score")


def benchmark_passages(spark: SparkSession, folder: str) -> DataFrame:
    """How much of every document consists of ten or more words in a row from a benchmark item."""
    found = decontamination.find_passages(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"), window=10)
    n_hit = F.size("hits").cast("long")
    return found.select(
        "doc_id",
        "n_words",
        n_hit.alias("n_hit"),
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        (n_hit > 0).alias("contaminated"),
    )
