"""Mending conversations whose turns are lost, repeated, cut off or out of order.

A sound conversation is an optional system turn and then user and assistant in
turn.  The cheapest edits that lead there come from a table of costs with one
column per turn.  Columns differ only in a few ways once their least value is
taken off, so the step over every block of ``BLOCK`` turns is computed
beforehand (the method of the four Russians).  Conversations are solved from
their end by looking up blocks; then each block is opened again, from the front,
to read off the edits.

Long conversations are solved in parts: a part tells what it makes of every
possible column behind it, and only these short answers are put together.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clicktide.llm.arrow import stored

REROLE, DELETE, INSERT, TRUNCATED = 1, 2, 5, 5
BLOCK = 4
# Turns of a conversation that are held at once; more are solved in parts.
PART_TURNS = 4096

# What a conversation ends with so far: nothing, a system, a user or an assistant turn.
START, SYSTEM, USER, ASSISTANT = range(4)
# The only user or assistant turn that may follow each, and what may stay, by the first letter of its role.
_NEXT = (USER, USER, ASSISTANT, USER)
_KEPT = {"s": {START: SYSTEM}, "u": {START: USER, SYSTEM: USER, ASSISTANT: USER}, "a": {USER: ASSISTANT}, "": {}}
_INITIALS = "sua"
# Symbols of turns: the role's place in _INITIALS, or 3, plus 4 for truncated, 8 for blank, 12 for duplicate turns.
# For edits all from MUST_GO on are alike; NONE fills the last block.
MUST_GO, NONE, SYMBOLS = 8, 9, 10
# Costs of coming to a sound end from each state without further turns.
_END = (0, 2 * INSERT, INSERT, 0)


def _choices(symbol: int, state: int) -> list[tuple[str, int, int]]:
    """Edits of a turn in a state, in alphabetical order: letter, cost, next state."""
    cut = TRUNCATED if 4 <= symbol < 8 else 0
    choices = [("D", DELETE, state)]
    if symbol < MUST_GO:
        kept = _KEPT[(_INITIALS + " ")[symbol % 4].strip()]
        if state in kept:
            choices.append(("K", cut, kept[state]))
        choices.append(("R", REROLE + cut, _NEXT[state]))
    return choices


def _column(symbol: int, behind: tuple[int, ...]) -> tuple[int, ...]:
    """Least costs from each state, given those behind the turn."""
    if symbol == NONE:
        return behind
    costs = [min(cost + behind[to] for _, cost, to in _choices(symbol, state)) for state in range(4)]
    for _ in range(2):
        costs = [min(cost, INSERT + costs[_NEXT[state]]) for state, cost in enumerate(costs)]
    return tuple(costs)


@dataclass(frozen=True)
class BlockTable:
    """All normalised columns of costs, and for each column and block of turns the column before the block."""

    columns: list[tuple[int, ...]]
    before: np.ndarray


@lru_cache(maxsize=1)
def block_table() -> BlockTable:
    columns, numbers, single = [_END], {_END: 0}, []
    for column in columns:  # grows while new columns turn up
        row = []
        for symbol in range(SYMBOLS):
            costs = _column(symbol, column)
            costs = tuple(c - min(costs) for c in costs)
            if costs not in numbers:
                numbers[costs] = len(columns)
                columns.append(costs)
            row.append(numbers[costs])
        single.append(row)
    step = before = np.array(single)
    for _ in range(BLOCK - 1):
        # One more turn in front, which is the highest digit of the block's number.
        before = step[before].transpose(0, 2, 1).reshape(len(columns), -1)
    return BlockTable(columns, before)


def through(symbols: np.ndarray, behind: np.ndarray) -> tuple[np.ndarray, list[np.ndarray]]:
    """Numbers of the columns before these turns and of those behind each block, for each column behind them all."""
    padded = np.append(np.minimum(symbols, MUST_GO), np.full(-len(symbols) % BLOCK, NONE)).reshape(-1, BLOCK)
    passed = []
    for block in (padded @ SYMBOLS ** np.arange(BLOCK - 1, -1, -1))[::-1].tolist():
        passed.append(behind)
        behind = block_table().before[behind, block]
    return behind, passed[::-1]


def edits(symbols: np.ndarray, behind: int, state: int) -> tuple[str, int]:
    """The cheapest edits from ``state`` on, the first in alphabetical order, and the state after them.

    ``behind`` is the number of the column behind the turns.  Insertions at the
    very end of a conversation are up to the caller.
    """
    table, letters = block_table(), []
    _, passed = through(symbols, np.array([behind]))
    for at, column in zip(range(0, len(symbols), BLOCK), passed):
        turns = np.minimum(symbols[at : at + BLOCK], MUST_GO).tolist()
        costs = [table.columns[int(column[0])]]
        for symbol in reversed(turns):
            costs.append(_column(symbol, costs[-1]))
        for symbol, here, then in zip(turns, costs[:0:-1], costs[-2::-1]):
            while True:
                options = [(letter, cost + then[to], to) for letter, cost, to in _choices(symbol, state)]
                options.insert(1, ("I", INSERT + here[_NEXT[state]], _NEXT[state]))
                letter, _, state = next(o for o in options if o[1] == here[state])
                letters.append(letter)
                if letter != "I":
                    break
    return "".join(letters), state


def closing(state: int) -> str:
    """Insertions that end a conversation in this state."""
    return "I" * (_END[state] // INSERT)


def _mended(letters: str, state: int, turns: list[dict[str, str]]) -> tuple[list[dict[str, str]], int]:
    """The turns after the edits, and the state that they lead to."""
    found, at = [], 0
    for letter in letters:
        if letter == "K":
            state = _KEPT[turns[at]["role"][:1]][state]
            found.append(turns[at])
        elif letter != "D":
            state = _NEXT[state]
            found.append({"role": "user" if state == USER else "assistant", "text": turns[at]["text"] if letter == "R" else ""})
        at += letter != "I"
    return found, state


TURNS = pa.list_(pa.struct([("role", pa.string()), ("text", pa.string())]))
PARTS = "conv_id {id}, range int, part int, whole boolean, edits string, turns array<struct<role:string,text:string>>, symbols binary, before binary"
COLUMNS_BEHIND = "range int, part int, behind int, last boolean"
MENDED = "conv_id {id}, edits string, turns array<struct<role:string,text:string>>, symbols binary"


def _parts(batches: Iterator[pa.RecordBatch], limit: int) -> Iterator[pa.RecordBatch]:
    """Mend conversations that lie within one range of sorted turns; pass on parts of all others."""
    names = ["conv_id", "range", "part", "whole", "edits", "turns", "symbols", "before"]
    conv_id = place = kind = None
    turns: list[dict[str, str]] = []
    codes: list[int] = []
    number, begun = 0, True  # the first conversation of a range may have begun in the one before

    def row(whole: bool) -> pa.RecordBatch:
        symbols, letters, before, found = np.array(codes, dtype=np.uint8), None, None, turns
        if whole:
            letters, state = edits(symbols, 0, START)
            letters += closing(state)
            found, _ = _mended(letters, START, turns)
        else:
            before = through(symbols, np.arange(len(block_table().columns)))[0].astype(np.uint8).tobytes()
        values = (conv_id, place, number, whole, letters, found, symbols.tobytes(), before)
        types = (kind, pa.int32(), pa.int32(), pa.bool_(), pa.string(), TURNS, pa.binary(), pa.binary())
        return pa.RecordBatch.from_arrays([pa.array([v], t) for v, t in zip(values, types)], names)

    for batch in batches:
        kind = batch["conv_id"].type
        for new_id, place, role, text, symbol in zip(*[batch[c].to_pylist() for c in ("conv_id", "range", "role", "text", "symbol")]):
            if turns and (new_id != conv_id or len(turns) >= limit):
                goes_on = new_id == conv_id
                yield row(whole=not (goes_on or begun))
                turns, codes, number, begun = [], [], number + 1, goes_on
            conv_id = new_id
            turns.append({"role": role, "text": text})
            codes.append(symbol)
    if turns:
        yield row(whole=False)


def _columns_behind(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The column behind every part; parts come from the last to the first of each conversation."""
    current, behind, started = None, 0, False
    for batch in batches:
        found, last = [], []
        for conv_id, before in zip(batch["conv_id"].to_pylist(), batch["before"].to_pylist()):
            last.append(not started or conv_id != current)
            if last[-1]:
                current, behind, started = conv_id, 0, True
            found.append(behind)
            behind = before[behind]
        yield pa.RecordBatch.from_arrays([batch["range"], batch["part"], pa.array(found, pa.int32()), pa.array(last)], ["range", "part", "behind", "last"])


def _mend_parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Edit the parts of each conversation in order; only the state goes on from part to part."""
    state = START
    for batch in batches:
        rows = []
        for turns, symbols, behind, last in zip(*[batch[c].to_pylist() for c in ("turns", "symbols", "behind", "last")]):
            letters, after = edits(np.frombuffer(symbols, dtype=np.uint8), behind, state)
            letters += closing(after) if last else ""
            turns, state = _mended(letters, state, turns)
            state = START if last else state
            rows.append((letters, turns))
        columns = [pa.array(c, t) for c, t in zip(zip(*rows), (pa.string(), TURNS))]
        yield pa.RecordBatch.from_arrays([batch["conv_id"], *columns, batch["symbols"]], ["conv_id", "edits", "turns", "symbols"])


VISIBLE = r"[^\x20\x09-\x0D]"


def _symbol() -> Column:
    """Role and first fault of a turn as one number (see ``MUST_GO``).

    A turn is blank without a visible character, a duplicate if its conversation
    has an earlier turn of the same role and text, and truncated if its last
    visible character isn't ``.``, ``!`` or ``?``.
    """
    same = Window.partitionBy("conv_id", "role", "text").orderBy(F.col("turn").asc_nulls_first())
    fault = F.when(~F.col("text").rlike(VISIBLE), 8).when(F.row_number().over(same) > 1, 12).when(~F.col("text").rlike(r"[.!?][\x20\x09-\x0D]*\z"), 4)
    place = F.position(F.substring("role", 1, 1), F.lit(_INITIALS))
    return F.when((F.col("role") != "") & (place > 0), place - 1).otherwise(3) + fault.otherwise(0)


def mend_conversations(turns: DataFrame, part_turns: int = PART_TURNS) -> DataFrame:
    """The cheapest edits that make every conversation sound, and its turns after them.

    Takes ``conv_id``, ``turn``, ``role`` and ``text`` (NULL role or text: empty; a
    NULL ``conv_id`` is a conversation).  Turns count in the order of ``turn``, NULL
    first, then by role and in a fixed order of texts.  Keeping a turn is free, giving it the
    role of user or assistant costs 1, deleting it 2 and inserting an empty one
    5.  A truncated turn that stays costs 5 more; blank turns and duplicates must
    go.  What is left has an optional system turn and then user and assistant in
    turn, or no turns at all.

    Returns ``conv_id``, ``edits`` (letters K, R, D and I in order; of equally
    cheap edits the first in alphabetical order), ``turns`` (the mended ones) and
    ``symbols`` (a byte for role and fault of every original turn).  A
    conversation is one row; a long one can be several, which follow each other
    in one partition.
    """
    named = turns.select("conv_id", "turn", *[F.coalesce(c, F.lit("")).alias(c) for c in ("role", "text")])
    sort = ["conv_id", "turn", "role", "place"]
    placed = named.withColumns({"symbol": _symbol(), "place": F.xxhash64("text")}).repartitionByRange(*sort).sortWithinPartitions(*sort, "text", "symbol")
    kind = turns.schema["conv_id"].dataType.simpleString()
    solved = placed.select("conv_id", F.spark_partition_id().alias("range"), "role", "text", "symbol").mapInArrow(lambda b: _parts(b, part_turns), PARTS.format(id=kind))
    solved = stored(solved, "conversations")

    parts = solved.where("not whole")
    backward = parts.select("conv_id", "range", "part", "before").repartition("conv_id").sortWithinPartitions("conv_id", F.desc("range"), F.desc("part"))
    behind = stored(backward.mapInArrow(_columns_behind, COLUMNS_BEHIND), "columns_behind")
    forward = parts.drop("edits").join(behind, ["range", "part"]).repartition("conv_id").sortWithinPartitions("conv_id", "range", "part")
    mended = forward.select("conv_id", "turns", "symbols", "behind", "last").mapInArrow(_mend_parts, MENDED.format(id=kind))
    return solved.where("whole").select("conv_id", "edits", "turns", "symbols").union(mended)


REPORT = "conv_id {id}, blank long, duplicate long, truncated long, illegal long, cost long, audit string, repaired_sha256 string"


def _reports(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row of figures for the rows of each conversation."""
    names = ["conv_id", "blank", "duplicate", "truncated", "illegal", "cost", "audit", "repaired_sha256"]
    current, letters, symbols, digest, kind = None, None, [], None, None

    def report() -> pa.RecordBatch:
        codes, audit = np.concatenate(symbols), "".join(letters)
        pairs = codes[:-1] % 4 * 4 + codes[1:] % 4
        # The fault of every turn that an edit keeps is paid for as well.
        stays = np.frombuffer(audit.replace("I", "").encode(), dtype=np.uint8) != ord("D")
        cost = REROLE * audit.count("R") + DELETE * audit.count("D") + INSERT * audit.count("I") + TRUNCATED * int((stays & (codes // 4 == 1)).sum())
        faults = [int((codes // 4 == fault).sum()) for fault in (2, 3, 1)]
        values = (*faults, int((~np.isin(pairs, (1, 6, 9))).sum()), cost, audit, digest.hexdigest())
        return pa.RecordBatch.from_arrays([pa.array([current], kind), *[pa.array([v]) for v in values]], names)

    for batch in batches:
        kind = batch["conv_id"].type
        for conv_id, audit, turns, codes in zip(*[batch[c].to_pylist() for c in ("conv_id", "edits", "turns", "symbols")]):
            if letters is not None and conv_id != current:
                yield report()
                letters = None
            if letters is None:
                current, letters, symbols, digest, empty = conv_id, [], [], hashlib.sha256(), True
            letters.append(audit)
            symbols.append(np.frombuffer(codes, dtype=np.uint8))
            for turn in turns:
                digest.update(("" if empty else "\n").encode() + f"{turn['role']}:{turn['text']}".encode())
                empty = False
    if letters is not None:
        yield report()


def conversation_report(turns: DataFrame, part_turns: int = PART_TURNS) -> DataFrame:
    """Faults, cheapest edits and a digest of the mended turns, one row per conversation.

    Takes what ``mend_conversations`` takes.  ``gaps`` counts numbers missing
    between the first and last ``turn``; ``blank``, ``duplicate`` and
    ``truncated`` count turns by their first fault; ``illegal`` counts neighbours
    whose roles may not follow each other; ``audit`` has the edits, ``cost`` what
    they cost, and ``repaired_sha256`` digests ``role:text`` of the mended turns,
    joined by line feeds.
    """
    numbers = turns.groupBy(F.col("conv_id").alias("_id")).agg(
        F.coalesce(F.max("turn") - F.min("turn") + 1 - F.count_distinct("turn"), F.lit(0)).cast("long").alias("gaps")
    )
    kind = turns.schema["conv_id"].dataType.simpleString()
    found = mend_conversations(turns, part_turns).mapInArrow(_reports, REPORT.format(id=kind))
    return found.join(numbers, F.col("conv_id").eqNullSafe(F.col("_id"))).select(
        "conv_id", "gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit", "repaired_sha256"
    )
