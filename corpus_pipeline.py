"""A training corpus from raw documents: filter, deduplicate, mix and tokenize.

Each stage takes ``(spark, docs, sf_dir)`` and returns a DataFrame that is
written as Parquet and read again as the ``docs`` of the next one.  All but the
last return the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clicktide.llm import exactdedup, mixing, piecemodel, shinglejoin, toxicity
from clicktide.llm.arrow import stored, without_ids
from clicktide.llm.queries import PIECE_MODEL, tokenizer_file
from clicktide.sources.tables import read_table


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents below the toxicity threshold of their language, learned from all labels."""
    model = toxicity.fit(docs, read_table(spark, sf_dir, "labels"), F.lit(True))
    return toxicity.clean_documents(docs, model)


def drop_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group that is equal apart from white space."""
    return exactdedup.distinct_documents(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group linked by 80% equal sets of five-word shingles."""
    return without_ids(docs, shinglejoin.similar_documents(docs, words=5, percent=80).where("component_id <> doc_id"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents as often as a mix with sources weighted 5, 2 and 1 in turn takes them."""
    return mixing.take_mix(docs, mixing.plan_mix(docs))


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """SentencePiece ids of every document of the mix."""
    return piecemodel.encode_documents(docs, tokenizer_file(PIECE_MODEL))


STAGES = [
    ("toxicity", drop_toxic),
    ("exact_dedup", drop_copies),
    ("ngram_jaccard_join", drop_near_copies),
    ("source_mix", mix_sources),
    ("sentencepiece", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table of ``sf_dir``."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name)
    return docs
