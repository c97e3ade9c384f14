"""Conversations, all made up, are repaired as cheaply as a full search finds."""

import hashlib
import random

import pytest

from shelfwise.llm import jobs, repair


def cheapest(turns):
    """The least cost, and the first initials in the alphabet at that cost, by dynamic programming."""

    def inserted(ways):
        for _ in range(4):
            for last, (cost, edits) in list(ways.items()):
                state = repair.ASSISTANT if last == repair.USER else repair.USER
                ways[state] = min(ways.get(state, (cost + 3, edits + "I")), (cost + 3, edits + "I"))
        return ways

    ways = inserted({repair.NOTHING: (0, "")})
    for turn in turns:
        after = {}
        for last, (cost, edits) in ways.items():
            for edit, price, state in repair.options(turn, last):
                way = (cost + price, edits + edit)
                after[state] = min(after.get(state, way), way)
        ways = inserted(after)
    return min(ways[s] for s in (repair.NOTHING, repair.ASSISTANT) if s in ways)


@pytest.mark.parametrize("block", [2, 5, 64])
def test_edits_are_the_cheapest_and_first(monkeypatch, block):
    monkeypatch.setattr(repair, "BLOCK_TURNS", block)
    random.seed(block)
    for _ in range(500):
        roles = random.choice([("user", "assistant"), ("system", "user", "assistant", " ")])
        faults = [None, None, None, repair.BLANK, repair.DUPLICATE, repair.TRUNCATED]
        turns = [repair.Turn(i, random.choice(roles), "x", random.choice(faults)) for i in range(random.randint(0, 14))]
        rows = list(repair.repaired(iter(turns)))
        assert (sum(r[-1] for r in rows), "".join(r[-2][0].upper() for r in rows)) == cheapest(turns)
        left = "".join(r[2][0] for r in rows if r[2])
        assert left.removeprefix("s").replace("ua", "") == "" and left != "s"


def test_faults_and_digests_worked_out_by_hand(spark):
    rows = [
        *[(1, 0, "system", "Be kind."), (1, 1, "user", "Hi!"), (1, 2, "assistant", "Hello.")],
        *[(2, 0, "user", "One?"), (2, 0, "user", "One?"), (2, 3, "assistant", "no end")],
        *[(3, 5, "assistant", " \t"), (4, None, None, None), (None, 1, "user", "Anyone?")],
    ]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string").withColumn("fault", repair.F.lit("x"))
    every = spark.createDataFrame([(i,) for i in (1, 2, 3, 4, 5, None)], "conv_id long")
    found = {r["conv_id"]: tuple(r)[1:] for r in jobs.conversation_repairs(turns, every).collect()}

    def digest(text):
        return hashlib.sha256(text.encode()).hexdigest()

    assert found == {
        1: (0, 0, 0, 0, 0, 0, "KKK", digest("system:Be kind.\nuser:Hi!\nassistant:Hello.")),
        2: (2, 0, 1, 1, 1, 7, "KDK", digest("user:One?\nassistant:no end")),
        3: (0, 1, 0, 0, 0, 4, "D", digest("")),
        4: (0, 1, 0, 0, 0, 4, "D", digest("")),
        5: (0, 0, 0, 0, 0, 0, "", digest("")),
        None: (0, 0, 0, 0, 0, 3, "KI", digest("user:Anyone?\nassistant:")),
    }
    assert jobs.conversation_repairs(turns.limit(0), every.limit(0)).count() == 0


def test_a_long_conversation_is_repaired_in_blocks():
    turns = [repair.Turn(i, ("user", "assistant")[i % 2], "x", None) for i in range(1000)]
    turns[500:501] = []
    rows = list(repair.repaired(iter(turns)))
    assert len(rows) == 1000 and sum(r[-1] for r in rows) == 3
