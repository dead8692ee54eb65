"""Mended conversations against a search through all edits. All turns are made up for the tests."""

from __future__ import annotations

import hashlib
import heapq
import re

import numpy as np
import pytest

from clicktide.llm.conversations import conversation_report, mend_conversations

SCHEMA = "conv_id long, turn long, role string, text string, part int, symbol string"


def _faults(turns: list[tuple[str, str]]) -> list[str]:
    faults, seen = [], set()
    for turn in turns:
        visible = re.findall(r"[^\x20\x09-\x0D]", turn[1])
        faults.append("blank" if not visible else "duplicate" if turn in seen else "truncated" if visible[-1] not in ".!?" else "")
        seen.add(turn)
    return faults


def _cheapest(turns: list[tuple[str, str]]) -> tuple[int, str, tuple]:
    """Cost, edits and result, by trying edits in the order of their cost and letters."""
    faults, heap, done = _faults(turns), [(0, "", 0, "", ())], set()
    while True:
        cost, letters, at, last, result = heapq.heappop(heap)
        if at == len(turns) and last in ("", "a"):
            return cost, letters, result
        if (at, last) in done:
            continue
        done.add((at, last))
        role = "assistant" if last == "u" else "user"
        heapq.heappush(heap, (cost + 5, letters + "I", at, role[0], (*result, (role, ""))))
        if at < len(turns):
            heapq.heappush(heap, (cost + 2, letters + "D", at + 1, last, result))
            if faults[at] in ("", "truncated"):
                cost += 5 * (faults[at] == "truncated")
                own = turns[at][0][:1]
                heapq.heappush(heap, (cost + 1, letters + "R", at + 1, role[0], (*result, (role, turns[at][1]))))
                if own == role[0] or own == "s" and last == "":
                    heapq.heappush(heap, (cost, letters + "K", at + 1, own, (*result, turns[at])))


@pytest.fixture(scope="module")
def conversations() -> dict[int | None, list[tuple[int | None, str | None, str | None]]]:
    random = np.random.default_rng(3)
    roles, texts = ["user", "assistant", "system", "tool", "", None], ["Yes.", "No!", "Why? ", "cut off", "and", " \n", "", None]
    found: dict = {}
    for conv_id in [None, *range(60)]:
        chosen = random.choice(6, random.integers(1, 14), p=[0.4, 0.35, 0.1, 0.05, 0.05, 0.05])
        found[conv_id] = [(int(i) * 2, roles[role], f"{i} {text}" if text and random.random() < 0.7 else text) for i, role in enumerate(chosen) for text in [texts[random.integers(8)]]]
    found[60] = [(None, "user", "First."), (0, "assistant", "Second."), (0, "assistant", "Second."), (9, "user", "Last?")]
    found[61] = [(i, ("user", "assistant")[i % 2], f"Turn {i}.") for i in range(300)]
    return found


@pytest.mark.parametrize("part_turns", [4096, 5])
def test_reports_equal_the_cheapest_of_all_edits(spark, conversations, part_turns):
    table = [(conv_id, *turn, 1, "x") for conv_id, turns in conversations.items() for turn in turns]
    rows = spark.createDataFrame(table, SCHEMA).repartition(3)
    found = {row.conv_id: tuple(row)[1:] for row in conversation_report(rows, part_turns).collect()}
    assert found.keys() == conversations.keys()
    for conv_id, turns in conversations.items():
        plain = [(role or "", text or "") for _, role, text in turns]
        cost, letters, result = _cheapest(plain)
        faults, numbers = _faults(plain), {turn for turn, _, _ in turns if turn is not None}
        illegal = sum((a[0][:1] + b[0][:1]) not in ("su", "ua", "au") for a, b in zip(plain, plain[1:]))
        digest = hashlib.sha256("\n".join(f"{role}:{text}" for role, text in result).encode()).hexdigest()
        counts = [faults.count(fault) for fault in ("blank", "duplicate", "truncated")]
        assert found[conv_id] == (max(numbers) - min(numbers) + 1 - len(numbers), *counts, illegal, cost, letters, digest), turns


def test_empty_tables_and_missing_turn_numbers(spark):
    assert conversation_report(spark.createDataFrame([], SCHEMA)).count() == 0
    rows = spark.createDataFrame([(1, None, "user", "Hello."), (1, None, "assistant", "Hi.")], "conv_id long, turn long, role string, text string")
    assert [r.gaps for r in conversation_report(rows).collect()] == [0]
    # Equal turn numbers are put in the order of their roles, so the assistant comes first here and must go or be answered.
    assert [r.edits for r in mend_conversations(rows).collect()] == ["RR"]
