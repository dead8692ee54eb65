"""Training-data operators on texts, against brute-force versions over small rows.

All texts here are made up for the tests, among them NULL, empty and very long
ones, repeated rows, ties and extra columns whose names the operators use too.
"""

from __future__ import annotations

import hashlib
import math
import re
import zlib
from bisect import bisect_right
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from clicktide.llm import exactdedup, lengths, mixing, ngrammodel, repeats, shinglejoin, tokenfiles, toxicity
from clicktide.llm.arrow import BATCH_BYTES, map_texts, stored
from clicktide.llm.bytebpe import byte_bpe_encoder
from clicktide.llm.components import components
from clicktide.llm.queries import BYTE_BPE, tokenizer_file
from clicktide.llm.wordhash import word_hashes

WORD = re.compile(r"[^\x20\x09-\x0D]+")
SCHEMA = "doc_id long, text string, lang string, source string, id long, gram string, size string"


def _words(text: str | None) -> list[str]:
    return WORD.findall(re.sub("[A-Z]+", lambda m: m[0].lower(), text or ""))


def _texts() -> list[str | None]:
    random = np.random.default_rng(5)
    word = lambda: "".join(random.choice(list("abcdeé"), random.integers(1, 6)))
    base = [word() for _ in range(120)]
    near = [" ".join(base[:i] + [word()] + base[i + 1 :]) for i in range(3, 120, 9)]
    far = [" ".join(base[:i] + [word() for _ in range(6)] + base[i + 6 :]) for i in range(0, 110, 20)]
    passage = " ".join(word() for _ in range(150))
    sharing = [" ".join(word() for _ in range(40)) + "\n" + passage + " " + word() for _ in range(4)]
    odd = [None, "", " \t\n", "One", "one two", "ONE  two", "a b c", "A\tb c ", "é" * 500, "x" * 30_000, "w " * 20_000, "日本 語  テスト 😀"]
    return [" ".join(base), " ".join(base), *near, *far, *sharing, passage, *odd]


@pytest.fixture(scope="module")
def rows() -> dict[int, str | None]:
    return {3 * i: text for i, text in enumerate(_texts())}


@pytest.fixture(scope="module")
def docs(spark, rows):
    table = [(i, t, ("en", None)[i % 2], (None, "a", "b", "é")[i % 4], -i, "x", None) for i, t in rows.items()]
    return stored(spark.createDataFrame(table, SCHEMA).repartition(3), "docs")


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def _collect(df, *columns) -> list[tuple]:
    return sorted(tuple(row) for row in df.select(*columns).collect())


def test_copies_are_grouped_by_content(docs, rows):
    plain = {i: re.sub(r"[\x20\x09-\x0D]+", "", t or "") for i, t in rows.items()}
    expected = []
    for i, text in plain.items():
        same = [j for j in plain if plain[j] == text]
        keep = min(same, key=lambda j: (-len(rows[j] or ""), j))
        expected.append((i, keep, len(same), i == keep, hashlib.sha256(text.encode()).hexdigest()))
    assert _collect(exactdedup.copy_groups(docs), "doc_id", "keep_id", "group_size", "kept", "text_sha256") == sorted(expected)


def test_a_text_with_very_many_copies_is_sorted_in_runs(spark, monkeypatch):
    monkeypatch.setattr(exactdedup, "LEAST_RUN", 5)
    many = spark.range(60).selectExpr("id as doc_id", "if(id % 3 = 0, 'a b', concat('t ', id)) as text")
    groups = exactdedup.copy_groups(many)
    assert groups.where("group_size = 20 and keep_id = 0").count() == 20
    assert groups.where("kept").count() == 41


def test_repeated_rows_leave_one(spark):
    repeated = spark.createDataFrame([(1, "a b"), (1, "a b"), (2, "ab"), (3, None), (3, None)], "doc_id long, text string")
    assert _collect(exactdedup.distinct_documents(repeated).fillna(""), "doc_id", "text") == [(1, "a b"), (3, "")]


@pytest.mark.parametrize(("words", "percent"), [(3, 90), (5, 80)])
def test_similar_documents_match_all_pairs(docs, rows, words, percent):
    sets = {}
    for i, text in rows.items():
        found = _words(text)
        sets[i] = {tuple(found[k : k + words]) for k in range(max(1, len(found) - words + 1))} if found else set()
    component = {i: i for i in rows}
    for a, b in combinations(sorted(rows), 2):
        if sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
            low, high = sorted((component[a], component[b]))
            component = {i: low if c == high else c for i, c in component.items()}
    expected = sorted((i, len(sets[i]), component[i]) for i in rows)
    assert _collect(shinglejoin.similar_documents(docs, words, percent), "doc_id", "n_shingles", "component_id") == expected


def test_large_neighbourhoods_are_compared_in_blocks(docs, monkeypatch):
    columns = ("doc_id", "component_id")
    whole = _collect(shinglejoin.similar_documents(docs, 3, 90), *columns)
    monkeypatch.setattr(shinglejoin, "TASK_NGRAMS", 300)
    assert _collect(shinglejoin.similar_documents(docs, 3, 90), *columns) == whole


@pytest.mark.parametrize("task_edges", [1_000, 0])
def test_components_of_a_long_chain_and_a_hub(spark, task_edges):
    chain = [(i, i + 1) for i in range(10, 60)] + [(100, i) for i in range(101, 140)] + [(5, 5)]
    found = dict(_collect(components(spark.createDataFrame(chain, "a long, b long").repartition(5), task_edges), "id", "component"))
    assert found == {**{i: 10 for i in range(10, 61)}, **{i: 100 for i in range(100, 140)}}


def _without_repeats(texts: dict[int, str | None], length: int) -> list[tuple]:
    raw = {i: (t or "").encode() for i, t in texts.items()}
    seen = Counter(t[k : k + length] for t in raw.values() for k in range(len(t) - length + 1))
    out = []
    for i, text in raw.items():
        gone = bytearray(len(text))
        for k in range(len(text) - length + 1):
            if seen[text[k : k + length]] > 1:
                gone[k : k + length] = b"\1" * length
        kept = bytes(b for b, g in zip(text, gone) if not g)
        out.append((i, len(text), sum(gone), len(re.findall(b"\1+", bytes(gone))), hashlib.sha256(kept).hexdigest()))
    return sorted(out)


@pytest.mark.parametrize("suffixes", [repeats.TASK_SUFFIXES, 3])
def test_repeats_match_all_windows(docs, rows, monkeypatch, suffixes):
    monkeypatch.setattr(repeats, "TASK_SUFFIXES", suffixes)
    short = {i: t for i, t in rows.items() if len(t or "") < 20_000}
    found = repeats.remove_repeats(docs.where("length(coalesce(text, '')) < 20000"), 100)
    assert _collect(found, "doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256") == _without_repeats(short, 100)


def test_base_scores_are_exact_counts(docs, rows, monkeypatch):
    monkeypatch.setattr(ngrammodel, "FREQUENT_WORDS", 20)  # most counts must then come from the join
    model, rare = ngrammodel.fit(docs.where("doc_id % 2 = 0"))
    counts = Counter(w for i, t in rows.items() if i % 2 == 0 for w in [*_words(t), None])
    total, distinct = sum(counts.values()), len(counts)
    for row in ngrammodel.score_documents(docs, model, rare).collect():
        tokens = [*_words(rows[row.doc_id]), None]
        base = sum(math.log10((counts[w] + 1) / (total + distinct + 1)) for w in tokens)
        assert (row.n_tokens, row.n_known, row.train_tokens) == (len(tokens), sum(counts[w] > 0 for w in tokens), total)
        assert row.base_score == pytest.approx(base, rel=1e-9) and row.score < 0


@pytest.mark.parametrize("bits_per_entry", [8, 1 << 19, 1 << 28])
def test_scores_use_all_ngrams_whatever_fits_the_filter(docs, rows, monkeypatch, bits_per_entry):
    monkeypatch.setattr(ngrammodel, "BITS_PER_ENTRY", bits_per_entry)
    model, counts = ngrammodel.fit(docs.where("doc_id % 2 = 0"))
    known = {i: [None, *_words(t), None] for i, t in rows.items()}
    words = Counter(w for i, t in known.items() if i % 2 == 0 for w in t[1:])
    pairs = Counter(p for i, t in known.items() if i % 2 == 0 for p in zip(t, t[1:]))
    total = sum(words.values()) + len(words) + 1
    steps = [0, 1, *(n for i in range(40) for n in (2 << i, 3 << i))]

    def chance(a: str | None, b: str | None) -> float:
        digits = math.log2(words[a]) + 1 if words[a] else 0
        trust = digits / (digits + ngrammodel.EVEN_DIGITS)
        pair = steps[bisect_right(steps, pairs[a, b]) - 1]
        return trust * pair / max(words[a], 1) + (1 - trust) * (words[b] + 1) / total

    for trained in (None, F.col("doc_id") % 2 == 0):
        for row in ngrammodel.score_documents(docs, model, counts, trained).collect():
            score = sum(math.log10(chance(a, b)) for a, b in zip(known[row.doc_id], known[row.doc_id][1:]))
            assert row.score == pytest.approx(score, rel=1e-6)
    for a in words:
        assert sum(chance(a, b) for b in words) <= 1


def test_the_filter_gives_back_levels(docs):
    model, _ = ngrammodel.fit(docs)
    levels = model.levels(model.words)
    least, most = ngrammodel._least(levels), ngrammodel._most(levels)
    assert (most >= model.word_counts).all() and (least <= model.word_counts).mean() > 0.95


def test_the_model_beats_word_counts_on_held_out_texts(spark, sf001):
    texts = spark.read.parquet(f"{sf001}/documents.parquet")
    model, rare = ngrammodel.fit(texts.where("doc_id % 7 <> 2"))
    scored = ngrammodel.score_documents(texts.where("doc_id % 7 = 2"), model, rare)
    score, base = scored.selectExpr("sum(score)", "sum(base_score)").first()
    assert score > base


def test_mix_meets_targets_and_repeats(docs, rows):
    mix = mixing.plan_mix(docs).collect()
    sizes = {i: len(_words(t)) for i, t in rows.items()}
    assert {r.doc_id: r["size"] for r in mix} == sizes
    for source in {r.source for r in mix}:
        own = [r for r in mix if r.source == source]
        assert own[0].source_size == sum(r["size"] for r in own)
        assert abs(sum(r.taken for r in own) - own[0].target) <= max(r["size"] for r in own)
        assert own[0].target <= 2 * own[0].source_size
    assert sum({r.source: r.target for r in mix}.values()) == pytest.approx(1.5 * sum(sizes.values()))
    assert sorted(mix) == sorted(mixing.plan_mix(docs.repartition(5)).collect())


def test_taken_rows_follow_the_plan(docs):
    mix = stored(mixing.plan_mix(docs), "mix")
    taken = mixing.take_mix(docs, mix)
    assert taken.columns == docs.columns
    counts = Counter(r.doc_id for r in taken.select("doc_id").collect())
    assert counts == +Counter({r.doc_id: r.times for r in mix.collect()})


@pytest.mark.parametrize("sizes", [[10, 10, 10], [100, 1, 50, 7], [5], [0, 8]])
def test_targets_share_what_small_sources_leave(spark, sizes):
    sized = spark.createDataFrame([(chr(97 + i), n) for i, n in enumerate(sizes)], "source string, size long")
    found = {r.source: r.target for r in mixing.source_targets(sized, (5, 2, 1), 1.5, 2).collect()}
    weights, left, open_ = (5, 2, 1), 1.5 * sum(sizes), dict(enumerate(sizes))
    expected = {}
    while open_:
        share = {i: left * weights[i % 3] / sum(weights[j % 3] for j in open_) for i in open_}
        over = {i for i in open_ if share[i] > 2 * sizes[i]}
        if not over:
            expected |= share
            break
        for i in over:
            expected[i] = 2.0 * sizes[i]
            left -= expected[i]
            del open_[i]
    assert found == pytest.approx({chr(97 + i): t for i, t in expected.items()})


def _ids(texts: list[str | None]) -> list[list[int]]:
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(tokenizer_file(BYTE_BPE))
    return [e.ids for e in tokenizer.encode_batch([t or "" for t in texts], add_special_tokens=False)]


def test_pieces_encode_like_whole_texts(rows):
    odd = ["a  b", "a\n\n b", " \n b", "x  y  ", "it's he'll", "<|endoftext|> x<|endoftext|>", "a  <|endoftext|>  b<|endoftext|><|endoftext|>c", "<|endof", "text|>", "a  b \n c", "a\x1c b\x1f\n c", "word,next (x) a.b"]
    texts = [*rows.values(), *odd]
    ids, bounds = byte_bpe_encoder(tokenizer_file(BYTE_BPE)).ids(pa.array(texts))
    assert [ids[a:b].tolist() for a, b in zip(bounds, bounds[1:])] == _ids(texts)


def test_token_files_hold_all_ids_in_order(spark, docs, rows, tmp_path):
    path = str(tmp_path / "ids")
    tokenfiles.write_token_files(docs, path, tokenizer_file(BYTE_BPE))
    start, expected = 0, []
    for i, ids in zip(rows, _ids(list(rows.values()))):
        expected.append((i, start, len(ids) + 1, zlib.crc32(np.array([*ids, 0], "<u4").tobytes())))
        start += len(ids) + 1
    files = tokenfiles.read_token_files(spark, path)
    assert _collect(tokenfiles.token_file_index(files), "doc_id", "start", "n_tokens", "ids_crc32") == expected
    assert _collect(tokenfiles.read_token_files(spark, path, [3, 6, 7]), "doc_id") == [(3,), (6,)]


def test_histogram_answers_every_limit(docs, rows):
    sizes = [len(ids) for ids in _ids(list(rows.values()))]
    histogram = stored(lengths.length_histogram(lengths.token_counts(docs, tokenizer_file(BYTE_BPE))), "histogram")
    for row in histogram.collect():
        n = row.n_tokens
        assert row.documents == sizes.count(n)
        assert row.docs_from == sum(s >= n for s in sizes) and row.tokens_from == sum(s for s in sizes if s >= n)
        assert row.truncated_tokens == sum(min(s, n) for s in sizes)
        assert row.share_below == pytest.approx(sum(s < n for s in sizes) / len(sizes))
    assert lengths.truncated_total(histogram, 100) == sum(min(s, 100) for s in sizes)
    assert lengths.length_quantile(histogram, 0.5) == sorted(sizes)[math.ceil(0.5 * len(sizes)) - 1]


def test_toxicity_on_held_out_documents(spark, data_root):
    folder = f"{data_root}/sf0.1"
    texts, labels = (spark.read.parquet(f"{folder}/{name}.parquet") for name in ("documents", "labels"))
    model = toxicity.fit(texts, labels, texts.doc_id % 5 != 0)
    held = toxicity.score_documents(texts.where("doc_id % 5 = 0"), model).join(labels, "doc_id")
    hits, wrong, toxic = held.selectExpr("count_if(predicted = 1 and toxic = 1)", "count_if(predicted = 1 and toxic = 0)", "count_if(toxic = 1)").first()
    assert hits > 0.65 * toxic and wrong < 0.1 * toxic


def test_thresholds_come_from_all_labelled_documents(spark, monkeypatch):
    monkeypatch.setattr(toxicity, "SAMPLE_PER_LABEL", 100)
    monkeypatch.setattr(toxicity, "SAMPLE_CHARS", 100)
    # Made-up texts; those in "xx" are all too long for the training sample.
    text = "concat(if(id % 2 = 0, 'nasty words ', 'kind words '), repeat('and more ', if(id % 10 < 2, 20, 2)))"
    texts = spark.range(600).selectExpr("id AS doc_id", f"{text} AS text", "if(id % 10 < 2, 'xx', 'en') AS lang")
    labels = spark.range(600).selectExpr("id AS doc_id", "cast(id % 2 = 0 AS int) AS toxic")
    model = toxicity.fit(texts, labels, texts.doc_id >= 0)
    assert set(model.thresholds) == {"en", "xx"}
    flagged = {r.doc_id for r in toxicity.score_documents(texts, model).where("flagged").collect()}
    assert flagged == set(range(0, 600, 2))


def test_few_bytes_of_texts_are_sent_at_once(spark):
    size = 100_000
    texts = spark.range(200, numPartitions=1).select("id", F.repeat(F.lit("a"), F.when(F.col("id") == 7, 60 * size).otherwise(size)).alias("text"))

    def whole_batch(part: pa.RecordBatch) -> pa.RecordBatch:
        first, sent = part["text"].buffers()[1:]
        return pa.RecordBatch.from_arrays([part["id"], pa.array([sent.size] * len(part))], ["id", "sent"])

    found = {r.id: r.sent for r in map_texts(texts, whole_batch, "id long, sent long").collect()}
    assert sorted(found) == list(range(200))
    assert max(sent for i, sent in found.items() if i > 100) < BATCH_BYTES + 2 * size


def test_toxicity_scores_odd_texts_and_needs_no_labels(spark, docs):
    none = spark.createDataFrame([(0, None), (3, 1)], "doc_id long, toxic int")
    model = toxicity.fit(docs, none, docs.doc_id >= 0)
    scored = toxicity.score_documents(docs, model).collect()
    assert len(scored) == docs.count() and all(0 <= r.score <= 1 for r in scored)
    assert toxicity.clean_documents(docs, model).columns == docs.columns


def test_empty_tables_give_empty_results(empty):
    model, rare = ngrammodel.fit(empty)
    found = [
        exactdedup.copy_groups(empty),
        shinglejoin.similar_documents(empty),
        repeats.remove_repeats(empty),
        ngrammodel.score_documents(empty, model, rare),
        mixing.take_mix(empty, mixing.plan_mix(empty)),
        lengths.length_histogram(lengths.token_counts(empty, tokenizer_file(BYTE_BPE))),
    ]
    assert [df.count() for df in found] == [0] * len(found)


def test_hashes_ignore_case_and_white_space():
    hashes, bounds = word_hashes(pa.array(["Ab  cD", "ab\tcd", None, "cd ab"]))
    first, second, last = hashes[:2], hashes[2:4], hashes[4:]
    assert bounds.tolist() == [0, 2, 4, 4, 6]
    assert (first == second).all() and (last == first[::-1]).all() and first[0] != first[1]
