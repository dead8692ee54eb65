"""The corpus pipeline, stage by stage, on the small tables with odd rows."""

from __future__ import annotations

import os

import corpus_pipeline
from clicktide.llm.arrow import stored


def test_stages_keep_columns_and_end_in_tokens(spark, data_root):
    folder = os.path.join(data_root, "odd")
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    columns, before = docs.columns, docs.count()
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stored(stage(spark, docs, folder), name)
        assert docs.columns == columns
        left = docs.select("doc_id").distinct().count()
        assert 0.5 * before < left <= before
        before = left
    tokens = corpus_pipeline.STAGES[-1][1](spark, docs, folder)
    assert tokens.count() == docs.count()
    assert tokens.where("not round_trip or not parity").count() == 0
