"""Conversation repair against a search over all edits, on short conversations made up for the tests."""

from __future__ import annotations

import heapq
import random
import re

import pytest

from tally.llm.chat_repair import repair_conversations

SCHEMA = "conv_id long, turn long, role string, text string"
ORDER = re.compile(r"(s?(ua)+)?")
WHITE = " \t\n\v\f\r"


def faults_of(turns: list[tuple[str, str]]) -> list[str | None]:
    out = []
    for k, (role, text) in enumerate(turns):
        end = text.rstrip(WHITE)[-1:]
        out.append("blank" if not end else "duplicate" if (role, text) in turns[:k] else None if end in ".!?" else "truncated")
    return out


def repair_plainly(turns: list[tuple[str, str]]) -> tuple[int, str, list[tuple[str, str]]]:
    """Cost, audit and turns of the first finished repair, when repairs are tried by cost and then by their edits."""
    faults, tried = faults_of(turns), set()
    heap = [(0, "", 0, ())]
    while True:
        cost, audit, at, done = heapq.heappop(heap)
        roles = "".join(role[:1] or "-" for role, _ in done)
        if at == len(turns) and ORDER.fullmatch(roles):
            return cost, audit, list(done)
        if (at, done, audit) in tried or not re.fullmatch(r"s?(ua)*u?", roles):
            continue
        tried.add((at, done, audit))
        for role in ("user", "assistant"):
            if audit.count("I") < 3:
                heapq.heappush(heap, (cost + 2, audit + "I", at, (*done, (role, ""))))
        if at < len(turns):
            heapq.heappush(heap, (cost + 3, audit + "D", at + 1, done))
            if faults[at] in (None, "truncated"):
                more = faults[at] == "truncated"
                heapq.heappush(heap, (cost + more, audit + "K", at + 1, (*done, turns[at])))
                for role in ("user", "assistant"):
                    heapq.heappush(heap, (cost + more + 2, audit + "R", at + 1, (*done, (role, turns[at][1]))))


def repaired(df, **options) -> dict:
    rows = repair_conversations(df, **options).collect()
    out = {r.conv_id: (r.gaps, r.blank, r.duplicate, r.truncated, r.illegal, r.cost, r.audit, [tuple(t) for t in r.repaired]) for r in rows}
    assert len(out) == len(rows)
    return out


def test_all_short_conversations_cost_the_least(spark):
    rng = random.Random(3)
    chats = {}
    for conv in range(400):
        roles = rng.choices(["system", "user", "assistant", "tool", ""], [2, 6, 6, 1, 1], k=rng.randrange(6))
        chats[conv] = [(role, rng.choice(["Yes.", "No!", "Why? ", "cut", " ", f"Line {k}."])) for k, role in enumerate(roles)]
    rows = [(conv, k, *turn) for conv, turns in chats.items() for k, turn in enumerate(turns)]
    got = repaired(spark.createDataFrame(rows, SCHEMA).repartition(3))
    assert set(got) == {conv for conv, turns in chats.items() if turns}
    for conv, (gaps, blank, duplicate, truncated, illegal, *repair) in got.items():
        turns = chats[conv]
        faults = faults_of(turns)
        assert [gaps, blank, duplicate, truncated] == [0, *(faults.count(f) for f in ("blank", "duplicate", "truncated"))]
        assert illegal == sum((a[0][:1] + b[0][:1]) not in ("su", "ua", "au") for a, b in zip(turns, turns[1:], strict=False))
        assert tuple(repair) == repair_plainly(turns)


@pytest.mark.parametrize("size", [1, 2, 1023, 1024, 5000])
def test_long_conversations(spark, size):
    turns = [(7, k, ("user", "assistant")[k % 2], f"Turn {k}.") for k in range(size)]
    _, _, _, _, _, cost, audit, done = repaired(spark.createDataFrame(turns, SCHEMA))[7]
    assert (cost, audit) == ((2, "K" * size + "I") if size > 1 and size % 2 else (2, "KI") if size == 1 else (0, "K" * size))
    assert done[:size] == [t[2:] for t in turns]


def test_odd_rows(spark):
    rows = [
        (1, None, "system", "Be brief."), (1, 5, "user", "Hi."), (1, 5, "assistant", "Hi."), (1, 9, "user", "Hi."),  # ties go by role
        (2, None, None, None), (2, None, "user", None),
        (None, 1, "user", "A?"), (None, 2, "assistant", "B."),
        (3, -(2**63), "user", "A?"), (3, 2**63 - 1, "assistant", "x" * 200_000 + "."),
        (4, 1, "user", "A?"), (4, 1, "user", "A?"), (4, 3, "assistant", "B.\n"),
    ]
    clashing = spark.createDataFrame([(*r, 1, "x", [1], r[0] == 2) for r in rows], f"{SCHEMA}, conv int, audit string, turns array<int>, gone boolean")
    got = repaired(clashing)
    assert got[1] == (3, 0, 1, 0, 2, *repair_plainly([("system", "Be brief."), ("assistant", "Hi."), ("user", "Hi."), ("user", "Hi.")]))
    assert got[2] == (0, 2, 0, 0, 1, 6, "DD", [])
    assert got[None] == (0, 0, 0, 0, 0, 0, "KK", [("user", "A?"), ("assistant", "B.")])
    assert got[3][:1] + got[3][5:7] == (2**63 - 1, 0, "KK")
    assert got[4] == (1, 0, 1, 0, 1, 3, "KDK", [("user", "A?"), ("assistant", "B.\n")])
    assert repaired(clashing, gone=clashing.gone) == {**got, 2: (0, 0, 0, 0, 0, 0, "", [])}
    assert repaired(spark.createDataFrame([], SCHEMA)) == {}
