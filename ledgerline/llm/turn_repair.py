"""Repair of conversation structure: the cheapest edits that make turns alternate.

A repaired conversation is empty or an optional system turn followed by pairs of a user and an
assistant turn. Every turn can be deleted (cost 3), have its role set to user or assistant (2) or
be kept (0); empty user and assistant turns can be inserted anywhere (2). Blank turns and
repeated ones must be deleted; a turn that breaks off costs 1 unless it is deleted.

The edits are found by iterative-deepening A*: a depth-first search tries them in the ASCII order
of their initials (D, I, K, R) within a cost bound that rises until a path is accepted, so the
first accepted path is the cheapest, and among equally cheap ones the first in ASCII order. A
transposition table remembers the budgets that failed.

Texts stay out of the search. What one task holds of a conversation is a few bytes per turn, so
that a conversation may have any number of turns of any length."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SEGMENT = 64            # turns searched at a time, from the end of a conversation
START, SYSTEM, USER, ASSISTANT = range(4)   # what the repaired turns so far end with
EXPECTED = {START: "u", SYSTEM: "u", USER: "a", ASSISTANT: "u"}
AFTER = {"s": SYSTEM, "u": USER, "a": ASSISTANT}
ROLES = {"u": "user", "a": "assistant"}
FINE, BLANK, DUPLICATE, TRUNCATED = range(4)   # a turn's first fault
SUMMARY = ["blank", "duplicate", "truncated", "illegal", "cost", "audit"]
ROWS = 10_000           # turns in a batch of results


def cheapest_edits(roles: str, faults: bytes) -> tuple[int, str]:
    """Cost and initials of the edits for turns with these role initials and first faults.

    The conversation is solved in segments from its end. Where a segment ends, the table has the
    exact cost and edits of the rest for every state, so the work grows with the number of turns."""
    n = len(roles)
    failed: dict[tuple[int, int], int] = {}    # (turn, state): largest budget known to be too small
    solved = {(n, START): (0, "", None), (n, ASSISTANT): (0, "", None)}   # cost, edits to the next key, that key
    bound = [0] * (n + 1)                      # no less is needed from a turn on
    least = (3, 3, 1)                          # of a blank, duplicate or truncated turn

    def moves(turn: int, state: int) -> Iterator[tuple[str, int, int, int]]:
        """Edits in ASCII order with their cost and the turn and state they lead to."""
        wanted, fault = EXPECTED[state], faults[turn] if turn < n else FINE
        if turn < n:
            yield "D", 3, turn + 1, state
        yield "I", 2, turn, AFTER[wanted]
        if turn < n and fault in (FINE, TRUNCATED):
            extra = int(fault == TRUNCATED)
            if roles[turn] == wanted or (state == START and roles[turn] == "s"):
                yield "K", extra, turn + 1, AFTER[roles[turn]]
            yield "R", 2 + extra, turn + 1, AFTER[wanted]

    def search(root: tuple[int, int], budget: int) -> tuple[int, str, tuple[int, int] | None] | None:
        """The first path within the budget from `root` to a solved state, or None."""
        path, stack = [], [(root, budget, moves(*root))]
        while stack:
            at, left, edits = stack[-1]
            for edit, cost, turn, state in edits:
                rest, node = left - cost, (turn, state)
                if rest < bound[turn] or failed.get(node, -1) >= rest:
                    continue
                if node in solved:
                    if solved[node][0] <= rest:
                        return budget - rest + solved[node][0], "".join(path) + edit, node
                    continue
                path.append(edit)
                stack.append((node, rest, moves(*node)))
                break
            else:
                failed[at] = max(failed.get(at, -1), left)
                stack.pop()
                if path:
                    path.pop()
        return None

    def solve(root: tuple[int, int]) -> int:
        budget = max(bound[root[0]], failed.get(root, -1) + 1)
        while root not in solved:
            found = search(root, budget)
            if found:
                solved[root] = found
            budget += 1
        return solved[root][0]

    for state in (SYSTEM, USER):
        solve((n, state))
    for first in range((n - 1) // SEGMENT * SEGMENT, -1, -SEGMENT):
        end = min(first + SEGMENT, n)
        bound[end] = min(solved[end, s][0] for s in range(4))
        for turn in range(end - 1, first - 1, -1):
            bound[turn] = bound[turn + 1] + (least[faults[turn] - 1] if faults[turn] else 0)
        for state in range(4) if first else (START,):
            solve((first, state))
    node, edits = (0, START), []
    while node:
        _, part, node = solved[node]
        edits.append(part)
    return solved[0, START][0], "".join(edits)


def _search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Takes (conv_id, role initial, fault) rows in order. Gives each turn's edits, and behind a
    conversation's last turn one row with its summary."""
    conv, roles, faults = None, [], []

    def close() -> Iterator[pa.RecordBatch]:
        initials, marks = "".join(roles), b"".join(faults)
        cost, audit = cheapest_edits(initials, marks)
        pairs = zip(initials, initials[1:], strict=False)
        summary = [*(marks.count(fault) for fault in (BLANK, DUPLICATE, TRUNCATED)),
                   sum(a + b not in ("su", "ua", "au") for a, b in pairs), cost, audit]
        inserts, own, place = "", [], 0
        state = START
        for edit in audit:
            if edit == "I":
                inserts += EXPECTED[state]
                state = AFTER[inserts[-1]]
                continue
            own.append((inserts, EXPECTED[state] if edit == "R" else edit))
            state = state if edit == "D" else AFTER[EXPECTED[state] if edit == "R" else initials[place + len(own) - 1]]
            inserts = ""
            if len(own) == ROWS:
                yield rows(place, own)
                place, own = place + ROWS, []
        yield rows(place, [*own, (inserts, "D")], summary)

    def rows(before: int, own: list[tuple[str, str]], summary: list | None = None) -> pa.RecordBatch:
        empty = len(own) - 1 if summary else len(own)
        last = summary or []
        columns = [pa.array([conv] * len(own), pa.int64()), pa.array(range(before + 1, before + 1 + len(own)), pa.int64()),
                   *(pa.array([edit[k] for edit in own], pa.string()) for k in range(2)),
                   *(pa.array([None] * empty + last[k:k + 1], kind) if summary else pa.nulls(len(own), kind)
                     for k, kind in enumerate([pa.int64()] * 5 + [pa.string()]))]
        return pa.RecordBatch.from_arrays(columns, names=["conv_id", "place", "inserts", "own", *SUMMARY])

    for batch in batches:
        ids = batch.column(0).to_numpy()
        starts = np.flatnonzero(np.diff(ids, prepend=ids[:1] - 1))
        for a, b in zip(starts, [*starts[1:], len(ids)], strict=True):
            if roles and ids[a] != conv:
                yield from close()
                roles, faults = [], []
            conv = int(ids[a])
            roles.append("".join(batch.column(1).slice(a, b - a).to_pylist()))
            faults.append(batch.column(2).slice(a, b - a).to_numpy().astype(np.uint8).tobytes())
    if roles:
        yield from close()


def with_places(turns: DataFrame) -> DataFrame:
    """Adds `place`, 1 for a conversation's first turn: by turn number (NULL first), then role and text."""
    order = Window.partitionBy("conv_id").orderBy("turn", "role", "text")
    return (turns.select(F.col("conv_id").cast("long").alias("conv_id"), "turn", *[F.coalesce(c, F.lit(" ")).alias(c) for c in ("role", "text")])
            .withColumn("place", F.row_number().over(order).cast("long")))


def first_faults(placed: DataFrame) -> DataFrame:
    """Columns conv_id, place, `initial` of the role and `fault`, without the texts."""
    ending = F.right(F.rtrim("text", F.lit(" \t\n\x0b\f\r")), F.lit(1))
    said = F.unhex(F.sha2(F.to_json(F.struct("role", "text")), 256))
    light = placed.select("conv_id", "place", F.rpad(F.substring("role", 1, 1), 1, " ").alias("initial"),
                          ending.alias("ending"), said.alias("said"))
    seen = F.row_number().over(Window.partitionBy("conv_id", "said").orderBy("place")) > 1
    fault = (F.when(F.col("ending") == "", BLANK).when(seen, DUPLICATE)
             .when(~F.col("ending").isin(*".!?"), TRUNCATED).otherwise(FINE))
    return light.select("conv_id", "place", "initial", fault.alias("fault"))


def repair_turns(turns: DataFrame) -> DataFrame:
    """Repairs every conversation: one row per turn, and one behind each conversation's last turn.

    `turns` has conv_id, turn, role and text; other columns are dropped. `put` lists the turns
    (role, text) that stand at this `place` after the repair: inserted ones, then the turn itself
    unless it is deleted. The last row of a conversation has its summary, NULL elsewhere: the number
    of `blank`, `duplicate` and `truncated` turns by first fault, of `illegal` neighbours, the
    `cost` and the `audit`, the initials of all edits in order.

    Turns follow their number, NULL first, and then role and text, so repeated rows are neighbours
    and the later one is a duplicate. NULL roles and texts count as one space: such a text is blank
    and such a role has to change. An empty table gives no rows."""
    placed = with_places(turns)
    found = (first_faults(placed).repartition("conv_id").sortWithinPartitions("conv_id", "place")
             .select("conv_id", "initial", "fault").mapInArrow(
                 _search, "conv_id long, place long, inserts string, own string, blank long, duplicate long,"
                          " truncated long, illegal long, cost long, audit string"))

    def turn(role: Column, text: Column) -> Column:
        return F.struct(role.alias("role"), text.alias("text"))

    def full(initial: Column) -> Column:
        return F.when(initial == "u", ROLES["u"]).otherwise(ROLES["a"])

    inserted = F.transform(F.filter(F.split("inserts", ""), lambda x: x != ""), lambda x: turn(full(x), F.lit("")))
    itself = F.when(F.col("own") == "D", F.array().cast("array<struct<role:string,text:string>>")).otherwise(
        F.array(turn(F.when(F.col("own") == "K", F.col("role")).otherwise(full(F.col("own"))), F.col("text"))))
    return (found.join(placed.select("conv_id", "place", "role", "text"), ["conv_id", "place"], "left")
            .select("conv_id", "place", F.concat(inserted, itself).alias("put"), *SUMMARY))


def _digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """SHA-256 over each conversation's `role:text` lines; its last row has the summary."""
    digest, first = hashlib.sha256(), True
    for batch in batches:
        last = []
        for put, cost in zip(batch.column("put").to_pylist(), batch.column("cost").to_pylist(), strict=True):
            for turn in put:
                digest.update(f"{'' if first else chr(10)}{turn['role']}:{turn['text']}".encode())
                first = False
            if cost is not None:
                last.append(digest.hexdigest())
                digest, first = hashlib.sha256(), True
        ends = batch.filter(batch.column("cost").is_valid())
        yield pa.RecordBatch.from_arrays([ends.column("conv_id"), *(ends.column(c) for c in SUMMARY), pa.array(last, pa.string())],
                                         names=["conv_id", *SUMMARY, "repaired_sha256"])


def repair_summaries(repaired: DataFrame) -> DataFrame:
    """One row per conversation: its summary and `repaired_sha256`, the digest of the repaired
    turns as `role:text` lines. Texts stream through a task in order, one batch at a time."""
    return (repaired.repartition("conv_id").sortWithinPartitions("conv_id", "place").mapInArrow(
        _digests, "conv_id long, blank long, duplicate long, truncated long, illegal long, cost long, audit string, repaired_sha256 string"))


def missing_turns(turns: DataFrame) -> DataFrame:
    """Per conversation `gaps`: how many numbers between its first and last turn no turn has."""
    known = turns.groupBy("conv_id", "turn").agg(F.lit(1).alias("one")).groupBy("conv_id")
    return known.agg(F.coalesce(F.max("turn") - F.min("turn") + 1 - F.count("turn"), F.lit(0)).cast("long").alias("gaps"))
