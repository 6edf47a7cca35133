"""Repair of conversations against a search of all edits; the chat turns are made up for these tests."""

import heapq
import random

from tallyflow.llm import conversations
from tallyflow.llm.conversations import GIVEN, NEXT, digest_conversations, repair, repair_conversations


def plain_repair(roles: str, faults: str) -> tuple[int, str]:
    """The cheapest edits, and the first in the alphabet of these, by trying them in that order."""
    queue, seen = [(0, "", 0, 0)], set()
    while True:
        cost, edits, i, state = heapq.heappop(queue)
        if i == len(roles) and state in (0, 3):
            return cost, edits
        if (i, state) in seen:
            continue
        seen.add((i, state))
        heapq.heappush(queue, (cost + 5, edits + "I", i, GIVEN[state]))
        if i < len(roles):
            heapq.heappush(queue, (cost + 2, edits + "D", i + 1, state))
            if faults[i] in ".t":
                extra = 5 * (faults[i] == "t")
                heapq.heappush(queue, (cost + 1 + extra, edits + "R", i + 1, GIVEN[state]))
                if roles[i] in NEXT[state]:
                    heapq.heappush(queue, (cost + extra, edits + "K", i + 1, NEXT[state][roles[i]]))


def test_cheapest_edits():
    rng = random.Random(5)
    for n in [*range(12)] * 60 + [33, 70, 150] * 20:
        roles = "".join(rng.choice("suuaaa-") for _ in range(n))
        faults = "".join(rng.choice("....tbd") for _ in range(n))
        assert repair(roles, faults) == plain_repair(roles, faults)
    assert repair("sua", "...") == (0, "KKK") and repair("", "") == (0, "") and repair("s", ".") == (2, "D")


def test_repaired_turns(spark, monkeypatch):
    monkeypatch.setattr(conversations, "PART_TURNS", 2)
    turns = [
        (1, 0, "user", "Hi."), (1, 1, "assistant", "Hello!"), (1, 5, "user", "Why?"), (1, 6, "user", "So."),
        (2, None, "user", "Hi."), (2, 3, "user", "Hi."), (2, 4, "assistant", "Yes. \n"), (2, 4, "assistant", " "),
        (3, 0, None, None), (None, 0, "user", "lost."), (4, 0, "system", "x" * 500_000 + "."), (4, 1, "user", "a."), (4, 2, "assistant", "b."),
    ]
    # "part" and "place" clash with names that the operator uses inside.
    df = spark.createDataFrame([(*turn, 1, 2) for turn in turns], "conv_id long, turn long, role string, text string, part int, place int")
    audits, repaired = repair_conversations(df)
    found = {row.conv_id: tuple(row)[1:] for row in audits.collect()}
    assert found == {1: (3, 0, 0, 0, 1, 1, "KKKR"), 2: (0, 1, 1, 0, 2, 4, "KDDK"), 3: (0, 1, 0, 0, 0, 2, "D"),
                     4: (0, 0, 0, 0, 0, 0, "KKK")}
    rows = sorted(repaired.collect())
    assert [(r.role, r.text) for r in rows if r.conv_id == 1] == [
        ("user", "Hi."), ("assistant", "Hello!"), ("user", "Why?"), ("assistant", "So.")]
    assert [(r.role, r.text) for r in rows if r.conv_id == 2] == [("user", "Hi."), ("assistant", "Yes. \n")]
    assert {row.conv_id for row in digest_conversations(repaired).collect()} == {1, 2, 4}


def test_inserted_turns_and_empty_table(spark):
    df = spark.createDataFrame([("c", 0, "user", "cut"), ("d", 1, "assistant", "A."), ("d", 2, "assistant", "B."), ("d", 3, "assistant", "C.")],
                               "conv_id string, turn int, role string, text string")
    audits, repaired = repair_conversations(df)
    assert {row.conv_id: (row.cost, row.audit) for row in audits.collect()} == {"c": (2, "D"), "d": (3, "DRK")}
    assert [tuple(row) for row in sorted(repaired.collect())] == [("d", 0, "user", "B."), ("d", 1, "assistant", "C.")]
    audits, repaired = repair_conversations(df.limit(0))
    assert audits.collect() == repaired.collect() == digest_conversations(repaired).collect() == []
