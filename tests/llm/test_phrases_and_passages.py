"""Phrases and benchmark passages against brute-force versions over texts made up for these tests."""

from __future__ import annotations

import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from clicktide.llm import decontamination, phrases
from clicktide.llm.arrow import stored

SCHEMA = "doc_id long, text string, lang string, key long, n string, row string"


def _lower(text: str | None) -> str:
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


@pytest.fixture(scope="module")
def rows() -> list[tuple[int, str | None, str | None]]:
    random = np.random.default_rng(11)
    words = ["the", "The", "sea", "of", "é", "日本", "a-b", "x1", "New", "York", "harbour", "grey"]
    texts = []
    for _ in range(60):
        parts = [" ".join(random.choice(words, random.integers(1, 12))) + random.choice([". ", ", ", "\n", "  "]) for _ in range(6)]
        texts.append("".join(parts) + "old grey harbour wall")
    odd = [None, "", " \t", "...", "one", "one", "New York New York New York", "a a a a a a", "z " * 9000, "end.", "\x0bcut\x0chere"]
    return [(i, text, ("en", "de", None)[i % 3]) for i, text in enumerate([*texts, *texts[:5], *odd])]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return stored(spark.createDataFrame([(*row, 1, "n", None) for row in rows], SCHEMA).repartition(4), "docs")


def _expected_phrases(rows, longest: int, least: int) -> set[tuple]:
    counts, total, found = defaultdict(Counter), Counter(), set()
    for _, text, lang in rows:
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", _lower(text)):
            words = re.findall(r"[^\x20\x09]+", piece)
            total[lang or "und"] += len(words)
            for size in range(1, longest + 1):
                counts[lang or "und"].update(tuple(words[i : i + size]) for i in range(len(words) - size + 1))
    for lang, seen in counts.items():
        frequent = {p: a for p, a in seen.items() if len(p) > 1 and a >= least}
        inside = {p[i : i + k] for p, a in frequent.items() for k in range(2, len(p)) for i in range(len(p) - k + 1) if a >= seen[p[i : i + k]]}
        for p, a in frequent.items():
            if p not in inside:
                score, k = min((1000 * a * total[lang] // (seen[p[:k]] * seen[p[k:]]), k) for k in range(1, len(p)))
                found.add((lang, " ".join(p), a, seen[p[:k]], seen[p[k:]], total[lang], score))
    return found


@pytest.mark.parametrize("longest, least, shard", [(5, 4, 1 << 23), (3, 7, 300), (2, 2, 2000)])
def test_phrases_equal_a_count_of_all_phrases(docs, rows, monkeypatch, longest, least, shard):
    monkeypatch.setattr(phrases, "SHARD_BYTES", shard)
    found = phrases.collocations(docs, longest, least)
    assert {tuple(row) for row in found.collect()} == _expected_phrases(rows, longest, least)


def test_few_shards_are_read_at_once(docs, monkeypatch):
    kept = {}
    monkeypatch.setattr(phrases, "SHARD_BYTES", 300)
    monkeypatch.setattr(phrases, "SHARDS_PER_FILE", 2)
    monkeypatch.setattr(phrases, "stored", lambda df, name, **options: kept.setdefault(name, stored(df, name, **options)))
    phrases.collocations(docs, 2, 4)
    files = kept["phrase_index"].groupBy("_metadata.file_path").count().toPandas()["count"]
    assert files.sum() == 12 and files.max() == 2


def test_only_the_best_phrases_are_spelled_out_with_all_ties(docs, rows):
    expected = defaultdict(list)
    for row in _expected_phrases(rows, 5, 4):
        expected[row[0]].append((-row[6], -row[2], row))
    best = {row for group in expected.values() for *place, row in group if place <= list(sorted(group)[min(7, len(group)) - 1][:2])}
    assert {tuple(row) for row in phrases.collocations(docs, 5, 4, best=7).collect()} == best
    assert len(best) < len(_expected_phrases(rows, 5, 4))


def test_best_phrases_break_ties_by_count_and_text(spark):
    table = [("en", "b b", 2, 9), ("en", "a b", 2, 9), ("en", "é b", 3, 9), ("en", "c c", 9, 8), ("de", "c c", 9, 8)]
    best = phrases.best_collocations(spark.createDataFrame(table, "lang string, phrase string, a long, score long"), 3)
    assert sorted((r["lang"], r["rank"], r.phrase) for r in best.collect()) == [("de", 1, "c c"), ("en", 1, "é b"), ("en", 2, "a b"), ("en", 3, "b b")]


def test_suffixes_are_sorted():
    text = np.append(np.random.default_rng(1).integers(1, 3, 400), 0)
    assert phrases.suffix_order(text).tolist() == sorted(range(401), key=lambda i: text[i:].tolist())


ITEMS = [(1, "The old grey harbour wall"), (20, "new YORK: new york, new york"), (3, "one"), (3, "x1"), (4, None), (5, "..."), (None, "cut"), (6, "sea of the é"), (7, "sea of the é")]


@pytest.mark.parametrize("automaton_words", [400_000, 10])
def test_passages_are_found_where_they_stand(spark, docs, rows, monkeypatch, automaton_words):
    monkeypatch.setattr(decontamination, "AUTOMATON_WORDS", automaton_words)
    word, window = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"), 3
    expected = []
    for doc_id, text, _ in rows:
        places, inside, items = list(word.finditer(_lower(text))), set(), set()
        words = [m[0] for m in places]
        for item, passage in ITEMS:
            known = word.findall(_lower(passage))
            size = min(window, len(known))
            windows = {tuple(known[i : i + size]) for i in range(len(known) - size + 1)} if known else set()
            hits = [i for i in range(len(words) - size + 1) if tuple(words[i : i + size]) in windows]
            inside.update(i + j for i in hits for j in range(size))
            items |= {str(item)} if hits and item is not None else set()
        expected.append((doc_id, len(words), sorted(items), [places[i].span() for i in sorted(inside)]))
    found = decontamination.find_passages(docs, spark.createDataFrame(ITEMS, "item_id long, text string"), window)
    assert sorted((r.doc_id, r.n_words, r["items"], [tuple(h) for h in r.hits]) for r in found.collect()) == expected
    assert sum(bool(row[2]) for row in expected) > 20


def test_empty_tables_give_empty_results(spark, docs):
    empty, nothing = spark.createDataFrame([], SCHEMA), spark.createDataFrame([], "item_id long, text string")
    assert phrases.collocations(empty).count() == 0
    assert decontamination.find_passages(empty, nothing).count() == 0
    assert decontamination.find_passages(docs, nothing).where("size(hits) > 0").count() == 0
