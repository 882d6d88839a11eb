"""Conversation repair against all edit strings, tried one by one."""

from __future__ import annotations

import random
import re
from itertools import product

from ontime.llm.conversations import cheapest_edits, repair

SYMBOLS = ["s", "u", "a", "x", "ut", "at", "st", "d"]


def tried(symbols: tuple[str, ...]) -> tuple[int, str]:
    """The cheapest edits of a few turns, the first in the alphabet of equals."""
    best = (10**9, "")
    # Up to two inserts stand before each turn and at the end.
    steps = [[i + e for i in ("", "I", "II") for e in "DKR"] for _ in symbols]
    for chosen in product(*steps, ["", "I", "II"]):
        edits, cost, roles, rest = "".join(chosen), 0, "", iter(symbols)
        for edit in edits:
            symbol = "" if edit == "I" else next(rest)
            if symbol == "d" and edit != "D":
                break
            cost += {"K": 0, "R": 3, "D": 4, "I": 3}[edit] + 3 * (edit in "KR" and symbol.endswith("t"))
            if edit != "D":
                # A new role can be either, so take the one that may follow.
                roles += symbol[0] if edit == "K" else "a" if roles.endswith("u") else "u"
        else:
            if re.fullmatch("(s?(ua)+)?", roles):
                best = min(best, (cost, edits))
    return best


def runs(symbols) -> tuple:
    out = []
    for s in symbols:
        if out and out[-1][0] == s:
            out[-1] = (s, out[-1][1] + 1)
        else:
            out.append((s, 1))
    return tuple(out)


def test_edits_are_the_cheapest_and_first_of_equals():
    rnd = random.Random(3)
    cases = [(), *[(s,) for s in SYMBOLS], *product(SYMBOLS, repeat=2)]
    cases += [tuple(rnd.choices(SYMBOLS[: rnd.choice((3, 8))], k=4)) for _ in range(150)]
    for symbols in cases:
        assert cheapest_edits(runs(symbols)) == tried(symbols), symbols


def test_long_runs():
    assert cheapest_edits((("u", 1), ("a", 1)) * 500) == (0, "K" * 1000)
    cost, edits = cheapest_edits((("u", 1001),))
    assert cost == 500 * 3 + 3 and len(edits.replace("I", "")) == 1001


# Chat turns made up for this test.
TURNS = [
    (1, 0, "system", "Be brief."),
    (1, 1, "user", "Why?"),
    (1, 2, "assistant", "Because."),
    (2, 0, "user", "One."),
    (2, 0, "user", "One."),
    (2, 3, "user", "Two"),
    (2, 4, "assistant", " \n"),
    (3, None, None, "Who?"),
    (3, 7, "assistant", "Me! \t"),
    (3, 9, "tool", None),
    (None, 1, "assistant", "Hello."),
]


def test_conversations(spark):
    turns = spark.createDataFrame([(*t, "x", "y") for t in TURNS], "conv_id long, turn long, role string, text string, cost string, present string")
    got = {r.conv_id: r for r in repair(turns, spark.createDataFrame([(1,), (4,), (4,)], "conv_id long")).collect()}
    facts = {k: (r.gaps, r.blank, r.duplicate, r.truncated, r.illegal, r.cost, r.audit) for k, r in got.items()}
    assert facts == {
        1: (0, 0, 0, 0, 0, 0, "KKK"),
        2: (2, 1, 1, 1, 2, 14, "KDRD"),
        3: (1, 1, 0, 0, 2, 7, "RKD"),
        4: (0, 0, 0, 0, 0, 0, ""),
        None: (0, 0, 0, 0, 0, 3, "IK"),
    }
    as_text = {k: [f"{t.role}:{t.text}" for t in r.repaired] for k, r in got.items()}
    assert as_text[2] == ["user:One.", "assistant:Two"] and as_text[3] == ["user:Who?", "assistant:Me! \t"]
    assert as_text[None] == ["user:", "assistant:Hello."] and as_text[4] == []
    assert repair(turns.where("false")).isEmpty()
