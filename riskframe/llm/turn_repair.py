"""Repairs the order of roles in conversations by the cheapest edits.

A repaired conversation is empty, or has an optional system turn and then pairs of a user's and an
assistant's turn.  Every turn is kept, given another role or deleted, and empty turns can be inserted.
All ways to do so form a lattice: how many turns are used up, and what role may follow.  Two searches
by cost, from its start and from its ends, meet in the middle; once every crossing of least cost is
known, the one whose edits read least in ASCII order is taken.

Turns are sorted by conversation in Spark, and a task reads one conversation after another.
"""

from __future__ import annotations

import heapq
import re
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# What role (by its initial) may follow, and where it leads: 0 nothing yet, 1 after the system's
# turn, 2 after a user's, 3 after an assistant's.  A conversation may end at 0 or 3.
FOLLOWS = ({"s": 1, "u": 2}, {"u": 2}, {"a": 3}, {"u": 2})
ENDS = (0, 3)
ROLES = {"u": "user", "a": "assistant"}
REROLE, DELETE, INSERT, TRUNCATED = 3, 4, 3, 3
SOLID = re.compile(r"[^\x20\x09-\x0D]")

RESULT = ("gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string, "
          "messages array<struct<role: string, text: string>>")


def _needed(state: int) -> str:
    """The role that a turn can be given in a state; the system's turn is never made up."""
    return "a" if state == 2 else "u"


def _moves(turns: str, node: tuple[int, int]) -> Iterator[tuple[str, int, tuple[int, int]]]:
    """(edit, cost, next node) from a node.  ``turns`` has two characters each: initial and fault."""
    at, state = node
    to = FOLLOWS[state][_needed(state)]
    yield "I", INSERT, (at, to)
    if 2 * at < len(turns):
        initial, fault = turns[2 * at:2 * at + 2]
        yield "D", DELETE, (at + 1, state)
        if fault not in "bd":
            extra = TRUNCATED if fault == "t" else 0
            yield "R", REROLE + extra, (at + 1, to)
            if initial in FOLLOWS[state]:
                yield "K", extra, (at + 1, FOLLOWS[state][initial])


def _moves_into(turns: str, node: tuple[int, int]) -> Iterator[tuple[int, tuple[int, int]]]:
    at, _ = node
    for before in (at, at - 1) if at else (at,):
        for state in range(len(FOLLOWS)):
            for _, cost, to in _moves(turns, (before, state)):
                if to == node:
                    yield cost, (before, state)


@lru_cache(maxsize=20_000)
def cheapest_edits(turns: str) -> tuple[int, str]:
    """Least cost of a repair, and its edits: K(eep), R(erole), D(elete), I(nsert); ties go to the ASCII-least."""
    count = len(turns) // 2
    known = ({(0, 0): 0}, {(count, state): 0 for state in ENDS})
    heaps = tuple([(cost, node) for node, cost in side.items()] for side in known)
    done: tuple[dict, dict] = ({}, {})
    least = 10 ** 18 if count else 0
    # An equal sum can still hide a crossing of least cost.
    while heaps[0] and heaps[1] and heaps[0][0][0] + heaps[1][0][0] <= least:
        side = 0 if heaps[0][0][0] <= heaps[1][0][0] else 1
        cost, node = heapq.heappop(heaps[side])
        if node in done[side]:
            continue
        done[side][node] = cost
        steps = ((c, to) for _, c, to in _moves(turns, node)) if side == 0 else _moves_into(turns, node)
        for more, to in steps:
            if cost + more < known[side].get(to, 10 ** 18):
                known[side][to] = cost + more
                least = min(least, cost + more + known[1 - side].get(to, 10 ** 18))
                heapq.heappush(heaps[side], (cost + more, to))
    ahead, behind = done[0], {(count, state): 0 for state in ENDS} | done[1]
    leads: set[tuple[int, int]] = set()  # nodes of the forward search on a cheapest way

    def open_moves(node: tuple[int, int], spent: int) -> list[tuple[str, int, tuple[int, int]]]:
        return [(edit, spent + more, to) for edit, more, to in _moves(turns, node)
                if spent + more + behind.get(to, 10 ** 18) == least or (to in leads and ahead[to] == spent + more)]

    for node in sorted(ahead, key=lambda n: (ahead[n], n[0]), reverse=True):
        if ahead[node] + behind.get(node, 10 ** 18) == least or open_moves(node, ahead[node]):
            leads.add(node)
    node, spent, audit = (0, 0), 0, []
    while not (node[0] == count and node[1] in ENDS and spent == least):
        edit, spent, node = min(open_moves(node, spent))
        audit.append(edit)
    return least, "".join(audit)


def _apply(turns: list[tuple[str, str]], audit: str) -> list[dict]:
    kept, state, rest = [], 0, iter(turns)
    for edit in audit:
        role, text = next(rest) if edit != "I" else ("", "")
        if edit != "D":
            initial = role[0] if edit == "K" else _needed(state)
            kept.append({"role": role if edit == "K" else ROLES[initial], "text": text})
            state = FOLLOWS[state][initial]
    return kept


def repair(rows: list[tuple[int | None, str, str]]) -> dict:
    """Faults and repair of one conversation, given its (turn, role, text) in order."""
    seen, faults = set(), []
    for _, role, text in rows:
        solid = SOLID.search(text)
        if not solid:
            faults.append("b")
        elif (role, text) in seen:
            faults.append("d")
        else:
            faults.append("-" if text.rstrip(" \t\n\v\f\r")[-1] in ".!?" else "t")
        seen.add((role, text))
    initials = [role[:1] or " " for _, role, _ in rows]
    cost, audit = cheapest_edits("".join(i + f for i, f in zip(initials, faults)))
    numbers = {turn for turn, _, _ in rows if turn is not None}
    return {"gaps": max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0,
            "blank": faults.count("b"), "duplicate": faults.count("d"), "truncated": faults.count("t"),
            "illegal": sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:])),
            "cost": cost, "audit": audit, "messages": _apply([(role, text) for _, role, text in rows], audit)}


def repair_conversations(df: DataFrame, conversation_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role",
                         text_col: str = "text") -> DataFrame:
    """One row per conversation: its id, counts of its faults, the cost and edits of its repair, and its messages.

    A turn is blank, a duplicate of an earlier one (same role and text) or truncated (no final mark);
    its first fault counts.  Blank turns and duplicates have to go.  Null roles and texts count as one
    space.  Turns without a number come first, and turns that share one are ordered by role and text.
    Rows without a conversation form one together.  A task keeps the turns of one conversation in
    memory at a time.  Other columns are left out, and an empty table gives no rows.
    """
    keys = ["conversation", "turn", "role", "text"]
    rows = df.select(F.col(conversation_col).alias("conversation"), F.col(turn_col).cast("long").alias("turn"),
                     *[F.coalesce(F.col(c), F.lit(" ")).alias(name) for c, name in ((role_col, "role"), (text_col, "text"))])
    kind = df.schema[conversation_col].dataType.simpleString()

    def stream(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, turns, schema = None, [], None
        for batch in batches:
            found = []
            schema = pa.schema([batch.schema.field("conversation"), *OUTPUT])
            for row in zip(*(column.to_pylist() for column in batch.columns)):
                if turns and row[0] != current:
                    found.append({"conversation": current, **repair(turns)})
                    turns = []
                current = row[0]
                turns.append(row[1:])
            if found:
                yield pa.RecordBatch.from_pylist(found, schema)
        if turns:
            yield pa.RecordBatch.from_pylist([{"conversation": current, **repair(turns)}], schema)

    done = rows.repartition("conversation").sortWithinPartitions(*keys).mapInArrow(stream, f"conversation {kind}, {RESULT}")
    return done.withColumnRenamed("conversation", conversation_col)


OUTPUT = [*[pa.field(name, pa.int64()) for name in ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")],
          pa.field("audit", pa.string()),
          pa.field("messages", pa.list_(pa.struct([("role", pa.string()), ("text", pa.string())])))]
