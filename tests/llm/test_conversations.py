"""Conversation repair against a plain shortest-path search over whole conversations."""

from __future__ import annotations

import hashlib
import heapq
import random

import pytest

from eventloom.llm import conversations as conv

FOLLOWS = {"": "su", "s": "u", "u": "a", "a": "u"}


def shortest(turns: list[tuple[str, str]]) -> tuple[int, str]:
    """Cost and first of the cheapest edit strings, by Dijkstra's algorithm; turns are (initial, fault)."""
    heap, done = [(0, "", 0, "")], set()
    while heap:
        cost, path, at, state = heapq.heappop(heap)
        if at == len(turns) and state in ("", "a"):
            return cost, path
        if (at, state) in done:
            continue
        done.add((at, state))
        other = "a" if state == "u" else "u"
        heapq.heappush(heap, (cost + 5, path + "I", at, other))
        if at < len(turns):
            initial, fault = turns[at]
            heapq.heappush(heap, (cost + 2, path + "D", at + 1, state))
            if fault != "x":
                extra = 5 if fault == "t" else 0
                heapq.heappush(heap, (cost + extra + 1, path + "R", at + 1, other))
                if initial in FOLLOWS[state]:
                    heapq.heappush(heap, (cost + extra, path + "K", at + 1, initial))


@pytest.mark.parametrize("longest,window", [(7, 64), (40, 5), (200, 64)])
def test_edits_equal_the_shortest_path(longest, window):
    draw = random.Random(longest)
    for _ in range(200 if longest < 100 else 20):
        turns = [(draw.choice("suuaa?"), draw.choice("....tx")) for _ in range(draw.randint(1, longest))]
        repair, codes = conv.Repair(), ["".join(turn) for turn in turns]
        while len(codes) > window:
            repair.window("".join(codes[:window]))
            codes = codes[window:]
        assert repair.end("".join(codes)) == shortest(turns)


# Made-up chat turns: (conv_id, turn, role, text, audit).
TURNS = [
    (1, 0, "user", "Hi.", "x"), (1, 1, "assistant", "Hello!", "x"),
    (2, 0, "system", "Be kind.", "x"), (2, 1, "user", "Hi.", "x"), (2, 1, "user", "Hi.", "x"), (2, 4, "assistant", "Cut o", "x"),
    (3, None, None, "Who?", "x"), (3, 5, "user", None, "x"), (3, 7, "user", " \n", "x"),
    (None, 1, "assistant", "First.", "x"), (None, 2, "assistant", "Second.", "x"),
]


def test_counts_edits_and_repaired_turns(spark):
    turns = conv.with_faults(spark.createDataFrame(TURNS, "conv_id long, turn long, role string, text string, audit string"))
    plans = conv.find_edits(turns)
    assert {row[0]: tuple(row[1:]) for row in plans.collect()} == {
        1: (0, 0, 0, 0, 0, 0, "KK"), 2: (2, 0, 1, 1, 1, 6, "RRDD"),
        3: (1, 2, 0, 0, 2, 6, "DDD"), None: (0, 0, 0, 0, 1, 1, "RK")}
    repaired = sorted((tuple(row) for row in conv.repair(turns, plans).collect()), key=str)
    assert repaired == sorted([
        (1, 0, "user", "Hi."), (1, 1, "assistant", "Hello!"), (2, 0, "user", "Be kind."), (2, 1, "assistant", "Hi."),
        (None, 0, "user", "First."), (None, 1, "assistant", "Second.")], key=str)


def test_every_conversation_is_reported_even_if_all_its_turns_are_lost(spark, tmp_path):
    ids = list(range(60))
    spark.createDataFrame([(i, 0, "user", "Hi.") for i in ids], "conv_id long, turn long, role string, text string").write.parquet(
        f"{tmp_path}/conversations.parquet")
    got = {row.conv_id: row for row in conv.conversation_repairs(spark, str(tmp_path)).collect()}
    assert sorted(got) == ids
    gone = [row for row in got.values() if row.audit == ""]
    assert gone and all(row.repaired_sha256 == hashlib.sha256(b"").hexdigest() and row.cost == 0 for row in gone)


def test_no_conversations(spark, tmp_path):
    spark.createDataFrame([], "conv_id long, turn long, role string, text string").write.parquet(f"{tmp_path}/conversations.parquet")
    assert conv.conversation_repairs(spark, str(tmp_path)).collect() == []
