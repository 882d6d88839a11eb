"""Repairing the turns of conversations at the least cost.

A conversation should be ``user``, ``assistant``, ``user``, ... to a last
``assistant``, after a ``system`` turn or none.  The edits that lead there are
found by dynamic programming over runs of equal turns.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache, reduce
from itertools import groupby

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

WHITE = " \t\n\v\f\r"
REROLE, DELETE, INSERT, TRUNCATED = 3, 4, 3, 3
NEVER = 1 << 60

# What has been kept so far: nothing, or a last turn of the system, the user or
# the assistant.  Turns of the other two follow as FOLLOWS says.
STATES = range(4)
NOTHING, SYSTEM, USER, ASSISTANT = STATES
FOLLOWS = (USER, USER, ASSISTANT, USER)
ROLES = {USER: "user", ASSISTANT: "assistant"}

Matrix = tuple[tuple[int, ...], ...]


def times(a: Matrix, b: Matrix) -> Matrix:
    """What it costs at least to go through ``a`` and then through ``b``."""
    return tuple(tuple(min(NEVER, *(a[i][k] + b[k][j] for k in STATES)) for j in STATES) for i in STATES)


def matrix(moves: dict[tuple[int, int], int]) -> Matrix:
    return tuple(tuple(moves.get((i, j), NEVER) for j in STATES) for i in STATES)


STAY = {(s, s): 0 for s in STATES}
ONE_INSERT = matrix(STAY | {(s, FOLLOWS[s]): INSERT for s in STATES})
INSERTS = times(ONE_INSERT, times(ONE_INSERT, ONE_INSERT))
# The cheapest way from each state to the end of a sound conversation.
AT_END = tuple(min(INSERTS[s][NOTHING], INSERTS[s][ASSISTANT]) for s in STATES)


def choices(symbol: str, state: int) -> list[tuple[str, int, int]]:
    """(edit, cost, next state) of a turn, the edits in alphabetical order.

    A symbol is the initial of the turn's role and, if it is truncated, "t";
    turns that must go are "d".
    """
    out = [("D", DELETE, state)]
    if symbol == "d":
        return out
    more, follows = TRUNCATED * symbol.endswith("t"), FOLLOWS[state]
    role = {"s": SYSTEM, "u": USER, "a": ASSISTANT}.get(symbol[0])
    if role == follows or (role == SYSTEM and state == NOTHING):
        out.append(("K", more, role))
    return [*out, ("R", REROLE + more, follows)]


@lru_cache(maxsize=None)
def power(symbol: str, exponent: int) -> Matrix:
    """The costs of 2 ** ``exponent`` turns of one kind, inserts before each included."""
    if exponent:
        half = power(symbol, exponent - 1)
        return times(half, half)
    moves: dict[tuple[int, int], int] = {}
    for state in STATES:
        for _, cost, then in choices(symbol, state):
            moves[state, then] = min(cost, moves.get((state, then), NEVER))
    return times(INSERTS, matrix(moves))


def before(m: Matrix, left: tuple[int, ...]) -> tuple[int, ...]:
    """The costs left before ``m``, given those left after it."""
    return tuple(min(m[i][j] + left[j] for j in STATES) for i in STATES)


@lru_cache(maxsize=20_000)
def cheapest_edits(runs: tuple[tuple[str, int], ...]) -> tuple[int, str]:
    """The least cost of repairing runs of equal turns and the first of the
    cheapest edit strings in alphabetical order.

    Keep costs nothing, rerole 3, delete 4 and insert 3; a truncated turn that
    isn't deleted costs 3 more.
    """
    after = [AT_END]
    for symbol, length in reversed(runs):
        bits = [k for k in range(length.bit_length()) if length >> k & 1]
        after.append(reduce(lambda left, k: before(power(symbol, k), left), bits, after[-1]))
    state, edits, left = NOTHING, "", after.pop()[NOTHING]
    cost = left
    for symbol, length in runs:
        # The costs left before and after each turn of this run, from its end.
        ahead = [after.pop()]
        for _ in range(length):
            ahead.append(before(power(symbol, 0), ahead[-1]))
        while len(ahead) > 1:
            options = sorted([*choices(symbol, state), ("I", INSERT, FOLLOWS[state])])
            edit, paid, state = next((e, c, s) for e, c, s in options if c + ahead[-1 if e == "I" else -2][s] == left)
            edits += edit
            left -= paid
            if edit != "I":
                ahead.pop()
    return cost, edits + "I" * (left // INSERT)


def repaired(turns: list[tuple[str, str]], edits: str) -> list[dict[str, str]]:
    """The turns (role, text) after the edits."""
    state, rest, out = NOTHING, iter(turns), []
    for edit in edits:
        role, text = ("", "") if edit == "I" else next(rest)
        if edit == "D":
            continue
        state = SYSTEM if edit == "K" and role[0] == "s" else FOLLOWS[state]
        out.append({"role": role if edit == "K" else ROLES[state], "text": text})
    return out


def examined(conv_id: object, rows: list[tuple[int | None, str | None, str | None]]) -> dict:
    """One conversation's row of :func:`repair`, from its (turn, role, text) in order."""
    turns = [(role or "", text or "") for _, role, text in rows]
    faults, seen = [], set()
    for turn in turns:
        shown = turn[1].rstrip(WHITE)
        faults.append("blank" if not shown else "duplicate" if turn in seen else "" if shown[-1] in ".!?" else "truncated")
        seen.add(turn)
    initials = [role[:1] for role, _ in turns]
    known = [i if i and i in "sua" else "x" for i in initials]
    symbols = ["d" if f in ("blank", "duplicate") else i + "t" * (f == "truncated") for i, f in zip(known, faults)]
    cost, edits = cheapest_edits(tuple((symbol, len(list(run))) for symbol, run in groupby(symbols)))
    numbers = {turn for turn, _, _ in rows if turn is not None}
    return {
        "conv_id": conv_id,
        "gaps": max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0,
        **{fault: faults.count(fault) for fault in ("blank", "duplicate", "truncated")},
        "illegal": sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:])),
        "cost": cost,
        "audit": edits,
        "repaired": repaired(turns, edits),
    }


COUNTS = ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")
OUTPUT = f"{', '.join(f'{c} long' for c in COUNTS)}, audit string, repaired array<struct<role: string, text: string>>"
TURN = pa.list_(pa.struct([("role", pa.string()), ("text", pa.string())]))
BATCH_BYTES = 4 << 20


def repair(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row per conv_id of ``turns`` (conv_id, turn, role, text): its
    faults, the cheapest edits that repair it and the turns after them.

    * gaps: numbers missing between the first and the last turn
    * blank, duplicate, truncated: turns by their first fault, which is to show
      no character, to repeat an earlier turn's role and text, or not to end in
      ``.``, ``!`` or ``?``
    * illegal: neighbours whose roles can't follow each other
    * cost, audit: see :func:`cheapest_edits`; K, R, D and I stand for the edits
    * repaired: array of (role, text); inserted turns have no text

    Turns are taken by number, those without one first, and by role and text
    where numbers repeat.  Null roles and texts are empty.  Each conv_id of
    ``conversations`` has a row too: without turns its counts are 0 and its
    audit and repair are empty.  Other columns are ignored, a null conv_id is
    a conversation of its own, and an empty table gives an empty result.  One
    conversation at a time is held in memory.
    """
    rows = turns.select(*[turns[c] for c in ("conv_id", "turn", "role", "text")], F.lit(True).alias("present"))
    if conversations is not None:
        listed = conversations.select(conversations["conv_id"]).distinct().withColumn("present", F.lit(False))
        rows = rows.unionByName(listed, allowMissingColumns=True)
    conv_type = rows.schema["conv_id"].dataType.simpleString()
    ordered = rows.repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "text")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        out, held, schema = [], 0, None

        def all_rows() -> Iterator[tuple]:
            nonlocal schema
            for batch in batches:
                schema = schema or pa.schema(
                    [batch.schema.field("conv_id"), *[(c, pa.int64()) for c in COUNTS], ("audit", pa.string()), ("repaired", TURN)]
                )
                yield from zip(*(column.to_pylist() for column in batch.columns))

        for conv_id, group in groupby(all_rows(), key=lambda row: row[0]):
            out.append(examined(conv_id, [row[1:4] for row in group if row[4]]))
            held += 200 + sum(len(turn["text"]) for turn in out[-1]["repaired"])
            if held > BATCH_BYTES:
                yield pa.RecordBatch.from_pylist(out, schema=schema)
                out, held = [], 0
        if out:
            yield pa.RecordBatch.from_pylist(out, schema=schema)

    return ordered.mapInArrow(run, f"conv_id {conv_type}, {OUTPUT}")
