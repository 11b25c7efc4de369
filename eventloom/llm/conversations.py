"""Repair of conversation structure with the cheapest edits.

A sound conversation may open with a system turn, after which user and assistant take turns and the assistant
has the last word.  Turns can be kept, given another role, deleted or inserted.  Iterative deepening A* finds the
cheapest edits: a depth-first search tries edits in the order of their letters and gives up beyond a cost bound,
which then rises to the least cost that was out of reach.  A table keeps, for every place and state that
failed, the least that the rest costs from there, so no failure is searched twice.  The first accepting
path is the answer: no other is cheaper, and of equally cheap ones it comes first in the alphabet.

Turns pass the search as a sorted stream, in windows of 64.  For a longer conversation, the search keeps the best
path to each of the four states at the end of a window.  So memory doesn't grow with the texts of a conversation.

Results for odd rows: a null role, text or turn counts as one space, and so a null text as blank.  Turns are
ordered by number, null first, then by role and a digest of their text.  Rows without a conversation id are
one conversation.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator
from functools import lru_cache
from itertools import groupby, islice
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from eventloom.sources.tables import read_table

WINDOW_TURNS = 64
REROLE, DELETE, INSERT, TRUNCATED = 1, 2, 5, 5
#: Initials that may follow each state; a state is the initial of the last turn so far.
FOLLOWING = {"": "su", "s": "u", "u": "a", "a": "u"}
SOUND_ENDS = ("", "a")
ROLES = {"u": "user", "a": "assistant"}
#: A character that isn't white space.
INK = r"[^\x20\x09-\x0D]"


class Search:
    """Cheapest edits for the turns of one window.

    ``turns`` has two letters for each turn: its initial, and ``x`` if it must go, ``t`` if it is truncated, else ``.``.
    """

    def __init__(self, turns: str, goals: tuple[str, ...], is_last: bool):
        self.turns = [turns[i:i + 2] for i in range(0, len(turns), 2)]
        self.goals = goals
        self.is_last = is_last
        self.floor = [0]
        for turn in reversed(self.turns):
            self.floor.append(self.floor[-1] + (0 if turn[1] == "." else DELETE))
        self.floor.reverse()
        self.least: dict[tuple[int, str], float] = {}

    def edits(self, at: int, state: str) -> Iterator[tuple[str, int, int, str]]:
        """Possible edits in the order of their letters: letter, cost, next place, next state."""
        turn = self.turns[at] if at < len(self.turns) else None
        other = "a" if state == "u" else "u"
        if turn:
            yield "D", DELETE, at + 1, state
        if turn or self.is_last:
            yield "I", INSERT, at, other
        if turn and turn[1] != "x":
            extra = TRUNCATED if turn[1] == "t" else 0
            if turn[0] in FOLLOWING[state]:
                yield "K", extra, at + 1, turn[0]
            yield "R", REROLE + extra, at + 1, other

    def within(self, at: int, state: str, bound: int) -> str | None:
        """The first path that costs at most ``bound``, or None and a higher value in ``least``."""
        if at == len(self.turns) and state in self.goals:
            return ""
        least = math.inf
        for letter, cost, place, after in self.edits(at, state):
            rest = self.least.get((place, after), self.floor[place])
            if cost + rest <= bound:
                path = self.within(place, after, bound - cost)
                if path is not None:
                    return letter + path
                rest = self.least[place, after]
            least = min(least, cost + rest)
        self.least[at, state] = least
        return None

    def cheapest(self, state: str) -> tuple[int, str] | None:
        """Cost and edits of the best path from ``state``; None if none can exist."""
        bound = self.floor[0]
        most = DELETE * len(self.turns) + 3 * INSERT
        while bound <= most:
            path = self.within(0, state, bound)
            if path is not None:
                return bound, path
            bound = self.least[0, state]
        return None


@lru_cache(maxsize=50_000)
def cheapest_edits(turns: str, state: str, goals: tuple[str, ...], is_last: bool) -> tuple[int, str] | None:
    """As ``Search.cheapest``; conversations of the same shape are searched once."""
    return Search(turns, goals, is_last).cheapest(state)


class Repair:
    """The best edits of one conversation, given window by window."""

    def __init__(self):
        self.best: dict[str, tuple[int, str]] = {"": (0, "")}

    def window(self, turns: str) -> None:
        found: dict[str, tuple[int, str]] = {}
        for state, (cost, path) in self.best.items():
            for goal in "sua" if state == "s" else "ua" if state else FOLLOWING:
                more = cheapest_edits(turns, state, (goal,), False)
                if more:
                    way = cost + more[0], path + more[1]
                    found[goal] = min(found.get(goal, way), way)
        self.best = found

    def end(self, turns: str) -> tuple[int, str]:
        """Cost and edits of the whole conversation, whose last turns are ``turns``."""
        ways = ((cost, path, cheapest_edits(turns, state, SOUND_ENDS, True)) for state, (cost, path) in self.best.items())
        return min((cost + more[0], path + more[1]) for cost, path, more in ways)


def with_faults(turns: DataFrame) -> DataFrame:
    """``(conv_id, turn, role, text, digest, fault)``; a fault is ``blank``, ``truncated`` or null here.

    Duplicates show once the turns are in order.
    """
    role, text = (F.coalesce(F.col(name), F.lit(" ")) for name in ("role", "text"))
    fault = F.when(~text.rlike(INK), "blank").when(~text.rlike(r"[.!?][\x20\x09-\x0D]*\z"), "truncated")
    return turns.select("conv_id", "turn", role.alias("role"), text.alias("text"), F.unhex(F.md5(text)).alias("digest"), fault.alias("fault"))


def by_conversation(turns: DataFrame, each, columns: str) -> DataFrame:
    """Rows that ``each(conv_id, rows)`` yields for every conversation, whose sorted rows it reads one by one."""
    columns = f"conv_id {turns.schema['conv_id'].dataType.simpleString()}, {columns}"
    schema = to_arrow_schema(StructType.fromDDL(columns))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for i in range(0, len(batch), 1000) for row in batch.slice(i, 1000).to_pylist())
        found = ((conv_id, *row) for conv_id, own in groupby(rows, itemgetter("conv_id")) for row in each(own))
        while part := list(islice(found, 1000)):
            yield pa.RecordBatch.from_arrays([pa.array(column, field.type) for column, field in zip(zip(*part), schema)], schema=schema)

    return turns.mapInArrow(run, columns)


def in_order(turns: DataFrame, *first: str) -> DataFrame:
    """Whole conversations in a partition, their turns in order."""
    return turns.repartition("conv_id").sortWithinPartitions("conv_id", *first, "turn", "role", "digest")


def inspect(rows: Iterator[dict]) -> Iterator[tuple]:
    """Counts of one conversation's faults, and its cheapest edits with their cost."""
    count = {"blank": 0, "duplicate": 0, "truncated": 0}
    seen, repair, window, before = set(), Repair(), [], ""
    turns, illegal = [], 0
    for row in rows:
        fault, said = row["fault"], (row["role"], row["digest"])
        if fault != "blank" and said in seen:
            fault = "duplicate"
        seen.add(said)
        if fault:
            count[fault] += 1
        initial = row["role"][:1] or " "
        illegal += before != "" and before + initial not in ("su", "ua", "au")
        before = initial
        if row["turn"] is not None:
            first, distinct = (turns[0], turns[2] + (row["turn"] != turns[1])) if turns else (row["turn"], 1)
            turns = [first, row["turn"], distinct]
        if len(window) == WINDOW_TURNS:
            repair.window("".join(window))
            window = []
        window.append(initial + {None: ".", "truncated": "t"}.get(fault, "x"))
    gaps = turns[1] - turns[0] + 1 - turns[2] if turns else 0
    yield gaps, *count.values(), illegal, *repair.end("".join(window))


def find_edits(turns: DataFrame) -> DataFrame:
    """For every conversation of ``with_faults``: counts of its faults, and the cheapest ``edits`` with their ``cost``.

    A letter stands for each edit: K keeps a turn, R gives it the other role, D deletes it, I inserts one.
    """
    return by_conversation(in_order(turns.drop("text")), inspect, (
        "gaps long, blank long, duplicate long, truncated long, illegal long, cost long, edits string"))


def edited(rows: Iterator[dict]) -> Iterator[tuple[int, str, str]]:
    """Position, role and text of one conversation's repaired turns; its first row holds the edits."""
    state, position = "", 0
    for edit in next(rows)["edits"]:
        row = {"text": ""} if edit == "I" else next(rows)
        if edit == "D":
            continue
        state = row["role"][0] if edit == "K" else "a" if state == "u" else "u"
        yield position, row["role"] if edit == "K" else ROLES[state], row["text"]
        position += 1


def repair(turns: DataFrame, plans: DataFrame) -> DataFrame:
    """``(conv_id, position, role, text)``: the turns of ``with_faults`` after the edits of ``find_edits``."""
    both = turns.drop("fault").withColumn("part", F.lit(1)).unionByName(
        plans.select("conv_id", "edits", F.lit(0).alias("part")), allowMissingColumns=True)
    return by_conversation(in_order(both, "part"), edited, "position long, role string, text string")


def digest(rows: Iterator[dict]) -> Iterator[tuple[str]]:
    """SHA-256 of one conversation's lines ``role:text``."""
    state = hashlib.sha256()
    for row in rows:
        state.update(f"{chr(10) if row['position'] else ''}{row['role']}:{row['text']}".encode())
    yield (state.hexdigest(),)


def damaged(turns: DataFrame) -> DataFrame:
    """Turns with faults put in by a checksum of their place: some lost, emptied, cut short, repeated or misattributed."""
    conv_id, turn, role, text = (F.coalesce(F.col(name).cast("string"), F.lit(" ")) for name in ("conv_id", "turn", "role", "text"))
    kind = F.crc32(F.concat(conv_id, F.lit(":"), turn)) % 20
    copies = F.explode(F.when(kind == 3, F.array(F.lit(0), F.lit(1))).otherwise(F.array(F.lit(0))))
    return turns.where(kind != 0).select(
        "conv_id", "turn", F.when(kind == 4, "user").otherwise(role).alias("role"),
        F.when(kind == 1, "").when(kind == 2, F.regexp_replace(text, "[.!?]", "")).otherwise(text).alias("text"), copies.alias("copy"))


def conversation_repairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """How well repair mends ``conversations`` damaged on purpose: faults, edits and a digest of the repaired turns."""
    given = read_table(spark, data_dir, "conversations")
    turns = with_faults(damaged(given))
    plans = find_edits(turns).checkpoint()
    digests = by_conversation(repair(turns, plans), digest, "repaired_sha256 string")
    parts = given.select("conv_id").distinct().unionByName(plans, True).unionByName(digests, True)
    zeros = [F.coalesce(F.max(name), F.lit(0)).alias(name) for name in ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")]
    return parts.groupBy("conv_id").agg(
        *zeros, F.coalesce(F.max("edits"), F.lit("")).alias("audit"),
        F.coalesce(F.max("repaired_sha256"), F.sha2(F.lit(""), 256)).alias("repaired_sha256"))
