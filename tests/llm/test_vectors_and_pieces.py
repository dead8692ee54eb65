"""Top-k search and SentencePiece models, against brute force and the SentencePiece library."""

from __future__ import annotations

import os
import struct

import numpy as np
import pyarrow as pa
import pytest
import sentencepiece

from clicktide.llm import bitslices, piecemodel
from clicktide.llm.queries import PIECE_MODEL, TEXT_COPIES_SQL, TOP_VECTORS_SQL, text_copies, tokenizer_file, top_vectors

TEXTS = ["", None, " ", "a", "Hello  world ", " lead", "tabs\tand\nlines\r\n", "naïve façade 日本語 😀", "▁mark ▁ x", "<s> </s> <0x41> <unk>", "x" * 5000, "a1,b2;(c) don't"]


def _expected(vectors: dict[int, list[int]], queries: list[int], k: int) -> list[tuple]:
    out = []
    for q in queries:
        scored = sorted((-int(np.dot(vectors[q], v)), i) for i, v in vectors.items() if i != q and len(v) == len(vectors[q]))
        out += [(q, rank, i, -score) for rank, (score, i) in enumerate(scored[:k], 1)]
    return sorted(out)


@pytest.mark.parametrize("size", [1, 30, 900])
def test_top_k_is_exact(spark, monkeypatch, size):
    monkeypatch.setattr(bitslices, "SEGMENT_ROWS", 256)
    random = np.random.default_rng(size)
    vectors = {i: ([0, 0, 0] if i % 7 == 0 else random.integers(-900, 900, 3).tolist()) for i in range(0, 2 * size, 2)}
    table = spark.createDataFrame(list(vectors.items()), "id long, values array<long>").repartition(3)
    found = bitslices.top_k(table, table.where("id % 10 = 0"), 4)
    assert sorted(map(tuple, found.collect())) == _expected(vectors, [i for i in vectors if i % 10 == 0], 4)


def test_unusable_vectors_take_no_part(spark):
    bad = [(0, [0.5, -0.25]), (1, None), (2, [None, 1.0]), (3, [float("nan"), 1.0]), (4, [float("inf"), 1.0]), (5, [0.0009, -0.0001])]
    kept = bitslices.whole_vectors(spark.createDataFrame(bad, "n long, v array<float>"), "n", "v", 1024)
    assert sorted((r.id, r["values"]) for r in kept.collect()) == [(0, [512, -256]), (5, [0, -1])]


@pytest.mark.parametrize(("query", "sql"), [(top_vectors, TOP_VECTORS_SQL), (text_copies, TEXT_COPIES_SQL)])
def test_queries_match_sql(spark, data_root, query, sql):
    import duckdb

    folder = os.path.join(data_root, "odd")
    connection = duckdb.connect()
    for table in ("documents", "embeddings"):
        connection.sql(f"CREATE VIEW {table} AS SELECT * FROM '{folder}/{table}.parquet'")
    assert sorted(map(tuple, query(spark, folder).collect())) == sorted(connection.sql(sql).fetchall())


def test_ids_and_texts_match_the_library(spark):
    path = tokenizer_file(PIECE_MODEL)
    library = sentencepiece.SentencePieceProcessor(model_file=path)
    docs = spark.createDataFrame(list(enumerate(TEXTS)), "doc_id long, text string")
    encoded = piecemodel.encode_documents(docs, path)
    rows = encoded.collect()
    assert {r.doc_id: r.ids for r in rows} == {i: library.encode(t or "") for i, t in enumerate(TEXTS)}
    assert all(r.parity is True and r.n_tokens == len(r.ids) for r in rows)
    assert {r.doc_id: r.text for r in piecemodel.decode_documents(encoded, path).collect()} == {i: library.decode(library.encode(t or "")) for i, t in enumerate(TEXTS)}


def _field(number: int, value: bytes | int | float) -> bytes:
    def varint(n: int) -> bytes:
        return bytes([n]) if n < 128 else bytes([n & 127 | 128]) + varint(n >> 7)

    if isinstance(value, float):
        return varint(number << 3 | 5) + struct.pack("<f", value)
    if isinstance(value, int):
        return varint(number << 3) + varint(value)
    return varint(number << 3 | 2) + varint(len(value)) + value


def test_a_unigram_model_with_scores():
    # A tiny model made up for the test.
    pieces = [("<unk>", 0.0, 2), ("<s>", 0.0, 3), ("▁", -3.0, 1), ("a", -4.0, 1), ("b", -4.5, 1), ("ab", -5.0, 1), ("▁ab", -5.5, 1), ("ba", -9.5, 1)]
    message = b"".join(_field(1, _field(1, t.encode()) + _field(2, s) + _field(3, k)) for t, s, k in pieces)
    message += _field(2, _field(3, 1)) + _field(3, _field(1, b"identity") + _field(3, 1) + _field(4, 1))
    library, own = sentencepiece.SentencePieceProcessor(model_proto=message), piecemodel.PieceCodec(message)
    texts = ["ab", "abab ba", " b  a ", "aba", "", "bbbaab ab"]
    ids, bounds = own.encode(own.normalize(pa.array(texts)))
    assert [ids[a:b].tolist() for a, b in zip(bounds, bounds[1:])] == [library.encode(t) for t in texts]


def test_empty_vectors_and_repeated_ids(spark):
    rows = [(1, [1.0, 2.0])] * 4 + [(2, [0.5, 1.0]), (3, [3.0, 0.0]), (4, []), (5, [2.0, 1.0])]
    vectors = bitslices.whole_vectors(spark.createDataFrame(rows, "id long, v array<double>"), "id", "v", 2)
    found = bitslices.top_k(vectors, vectors.where("id = 1"), 2).collect()
    assert sorted(map(tuple, found)) == [(1, 1, 5, 16), (1, 2, 3, 12)]
