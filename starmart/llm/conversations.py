"""Repair of conversations whose turns are blank, repeated, cut off or out of turn.

A repaired conversation alternates between user and assistant, after one system turn at most. It is found as the
lightest derivation of a weighted grammar: an item says that some turns were read and which role comes next, every edit
derives one item from another, and items leave the agenda in order of (cost, edits). An item that leaves is final,
because no edit makes a derivation lighter (Knuth's generalisation of Dijkstra's algorithm).

Conversations may be long. Turns without their texts are sorted over all tasks, and stretches of bounded length are
solved where they lie, once for each state in which they may begin. Only these solutions meet in one task per
conversation. Texts are read in order, one at a time, to build the digest of what is left.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator
from functools import lru_cache
from heapq import heappop, heappush

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starmart.llm.arrow import map_rows
from starmart.sources.storage import new_work_dir, write_relation

INSERT_COST, REROLE_COST, DELETE_COST, TRUNCATED_COST = 3, 3, 4, 3

# States between turns: nothing yet, and after a turn of each role. The first and last may end a conversation.
START, AFTER_SYSTEM, AFTER_USER, AFTER_ASSISTANT = range(4)
MAY_FOLLOW = {
    ("s", START): AFTER_SYSTEM,
    ("u", START): AFTER_USER,
    ("u", AFTER_SYSTEM): AFTER_USER,
    ("a", AFTER_USER): AFTER_ASSISTANT,
    ("u", AFTER_ASSISTANT): AFTER_USER,
}
NEW_TURN = {state: (role, after) for (role, state), after in MAY_FOLLOW.items() if role != "s"}
NAMES = {"u": "user", "a": "assistant"}

BLANK, DUPLICATE, TRUNCATED = "BDT"

# Turns solved at once. Longer conversations are solved in stretches, and these together in the same way.
STRETCH = 200

Solutions = dict[tuple[int, int], tuple[int, str]]  # (state before, state after): (cost, edits)


def lightest(parts: list[Solutions], entry: int) -> dict[int, tuple[int, str]]:
    """The lightest way through all ``parts`` from the state ``entry``, for each state in which they may end.

    An item is (parts read, state). It is derived from an item and a solution of the next part, or from an item and
    a new turn.
    """
    agenda, final = [(0, "", 0, entry)], {}
    while agenda:
        cost, edits, read, state = heappop(agenda)
        if (read, state) in final:
            continue
        final[read, state] = cost, edits
        if state in NEW_TURN:
            heappush(agenda, (cost + INSERT_COST, edits + "I", read, NEW_TURN[state][1]))
        if read < len(parts):
            for (before, after), (more, further) in parts[read].items():
                if before == state:
                    heappush(agenda, (cost + more, edits + further, read + 1, after))
    return {state: weight for (read, state), weight in final.items() if read == len(parts)}


def combine(parts: list[Solutions]) -> Solutions:
    """The solutions of successive parts as those of one."""
    while len(parts) > STRETCH:
        parts = [combine(parts[i : i + STRETCH]) for i in range(0, len(parts), STRETCH)]
    return {(entry, end): weight for entry in range(4) for end, weight in lightest(parts, entry).items()}


@lru_cache(maxsize=256)
def turn_solutions(initial: str, fault: str) -> Solutions:
    """The edits of one turn, from its role's initial and its fault: B and D must go, T costs more to keep."""
    found = {(state, state): (DELETE_COST, "D") for state in range(4)}
    if fault not in (BLANK, DUPLICATE):
        extra = TRUNCATED_COST if fault == TRUNCATED else 0
        for state, (_, after) in NEW_TURN.items():
            found[state, after] = REROLE_COST + extra, "R"
        for (role, state), after in MAY_FOLLOW.items():
            if role == initial:
                found[state, after] = extra, "K"
    return found


@lru_cache(maxsize=20_000)
def stretch_solutions(initials: str, faults: str) -> Solutions:
    return combine([turn_solutions(*turn) for turn in zip(initials, faults)])


def cheapest_repair(parts: list[Solutions]) -> tuple[int, str]:
    """Cost and edits that make whole parts a legal conversation; ties go to the least edits in ASCII order."""
    held = parts[0] if len(parts) == 1 else combine(parts)
    return min(held[START, end] for end in (START, AFTER_ASSISTANT) if (START, end) in held)


ORDER = ["turn", "role", "digest", "repeated"]
STRETCH_SCHEMA = (
    "conv_id long, turn long, role string, digest binary, repeated boolean, initials string, faults string, "
    "solutions array<struct<before: int, after: int, cost: long, edits: string>>"
)


def _solve_stretches(batches: Iterable[pa.RecordBatch]) -> Iterator[list[dict]]:
    """Solve each run of sorted turns of one conversation, cut after STRETCH turns."""
    names = ("before", "after", "cost", "edits")

    def solved(conversation: int | None, first: tuple, initials: list[str], faults: list[str]) -> dict:
        held = "".join(initials), "".join(faults)
        solutions = [dict(zip(names, (*ends, *weight))) for ends, weight in stretch_solutions(*held).items()]
        return {"conv_id": conversation, **dict(zip(ORDER, first)), "initials": held[0], "faults": held[1], "solutions": solutions}

    run = None
    for batch in batches:
        done = []
        for conversation, initial, fault, *first in zip(*[batch.column(n).to_pylist() for n in ("conv_id", "initial", "fault", *ORDER)]):
            if run is None or run[0] != conversation or len(run[2]) == STRETCH:
                done += [solved(*run)] if run else []
                run = conversation, first, [], []
            run[2].append(initial)
            run[3].append(fault)
        yield done
    if run:
        yield [solved(*run)]


PLAN_SCHEMA = "conv_id long, initials string, faults string, cost long, audit string"


def _solve_conversations(batches: Iterable[pa.RecordBatch]) -> Iterator[list[dict]]:
    for batch in batches:
        rows = []
        for conversation, stretches in zip(batch.column("conv_id").to_pylist(), batch.column("stretches").to_pylist()):
            parts = [{(s["before"], s["after"]): (s["cost"], s["edits"]) for s in part["solutions"]} for part in stretches]
            cost, audit = cheapest_repair(parts)
            initials, faults = ("".join(part[name] for part in stretches) for name in ("initials", "faults"))
            rows.append({"conv_id": conversation, "initials": initials, "faults": faults, "cost": cost, "audit": audit})
        yield rows


REPORT_SCHEMA = (
    "conv_id long, gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string, "
    "repaired_sha256 string"
)
LEGAL_PAIRS = {"su", "ua", "au"}


class _Repair:
    """Applies a conversation's edits to its turns as they pass by."""

    def __init__(self, plan: dict):
        self.plan, self.state, self.at = plan, START, 0
        self.digest, self.begun = hashlib.sha256(), False
        self.turns: list[int] = []  # first, last and number of distinct known turns

    def _say(self, role: str, after: int, text: str, name: str | None = None) -> None:
        self.digest.update(f"{chr(10) if self.begun else ''}{name or NAMES[role]}:{text}".encode())
        self.begun, self.state = True, after

    def _insert(self) -> None:
        while self.plan["audit"][self.at : self.at + 1] == "I":
            self._say(*NEW_TURN[self.state], "")
            self.at += 1

    def read(self, turn: int | None, role: str, text: str) -> None:
        if turn is not None:
            first, last, n = self.turns or (turn, None, 0)
            self.turns = [first, turn, n + (turn != last)]
        self._insert()
        edit = self.plan["audit"][self.at]
        self.at += 1
        if edit == "K":
            self._say(role[0], MAY_FOLLOW[role[0], self.state], text, role)
        elif edit == "R":
            self._say(*NEW_TURN[self.state], text)

    def report(self) -> dict:
        self._insert()
        first, last, n = self.turns or (0, -1, 0)
        initials, faults = self.plan["initials"], self.plan["faults"]
        return {
            "conv_id": self.plan["conv_id"], "gaps": last - first + 1 - n, "blank": faults.count(BLANK),
            "duplicate": faults.count(DUPLICATE), "truncated": faults.count(TRUNCATED),
            "illegal": sum(a + b not in LEGAL_PAIRS for a, b in zip(initials, initials[1:])),
            "cost": self.plan["cost"], "audit": self.plan["audit"], "repaired_sha256": self.digest.hexdigest(),
        }


def _apply_plans(batches: Iterable[pa.RecordBatch]) -> Iterator[list[dict]]:
    """Each conversation comes as its plan and then its turns in order."""
    repair = None
    for batch in batches:
        done = []
        for row in batch.to_pylist():
            if row["audit"] is None:
                repair.read(row["turn"], row["role"], row["text"])
            else:
                done += [repair.report()] if repair else []
                repair = _Repair(row)
        yield done
    if repair:
        yield [repair.report()]


def repair_conversations(turns: DataFrame) -> DataFrame:
    """One row per ``conv_id``: its faults, and the cost, edits and digest of its cheapest repair.

    ``turns``: ``conv_id``, ``turn``, ``role``, ``text``; other columns are ignored. A null role or text counts as one
    space, a null ``conv_id`` as a conversation of its own. Turns are read by ``turn``, null first; those of equal
    number by role and digest of their text, so copies lie side by side. The first fault of a turn counts: ``blank``,
    ``duplicate`` (role and text seen earlier) or ``truncated`` (doesn't end in ``.``, ``!`` or ``?``). ``gaps``:
    missing turn numbers. ``illegal``: neighbours whose roles may not follow each other. ``audit`` has a letter per
    edit: K keep, R change the role, D delete, I insert an empty turn. ``repaired_sha256`` is the digest of the
    repaired ``role:text`` lines. No turns give no rows.
    """
    space = F.lit(" ")
    told = turns.select(
        F.col("conv_id").cast("long").alias("conv_id"), F.col("turn").cast("long").alias("turn"),
        F.coalesce("role", space).alias("role"), F.coalesce("text", space).alias("text"),
    ).withColumn("digest", F.unhex(F.md5("text")))
    initial, said = F.substring("role", 1, 1), F.rtrim(F.translate("text", "\t\n\x0b\f\r", "     "))
    earlier = Window.partitionBy("conv_id", "role", "digest").orderBy("turn")
    light = told.select(
        "conv_id", "turn", "role", "digest",
        F.when(initial.isin("s", "u", "a"), initial).otherwise("x").alias("initial"),
        F.when(said == "", BLANK).when(~F.substring(said, -1, 1).isin(".", "!", "?"), TRUNCATED).otherwise("-").alias("fault"),
    ).withColumn("repeated", F.row_number().over(earlier) > 1)
    fault = F.when(F.col("repeated") & (F.col("fault") != BLANK), DUPLICATE).otherwise(F.col("fault"))
    stored = write_relation(light.withColumn("fault", fault), f"{new_work_dir(turns.sparkSession, 'turns')}/turns")

    in_order = stored.repartitionByRange("conv_id", *ORDER).sortWithinPartitions("conv_id", *ORDER)
    stretches = map_rows(in_order, _solve_stretches, STRETCH_SCHEMA)
    gathered = stretches.groupBy("conv_id").agg(
        F.sort_array(F.collect_list(F.struct(*ORDER, "initials", "faults", "solutions"))).alias("stretches")
    )
    plans = map_rows(gathered, _solve_conversations, PLAN_SCHEMA)
    with_turns = plans.unionByName(told, allowMissingColumns=True)
    dealt = with_turns.repartition("conv_id").sortWithinPartitions("conv_id", F.col("audit").isNull(), "turn", "role", "digest")
    return map_rows(dealt.drop("digest"), _apply_plans, REPORT_SCHEMA)
