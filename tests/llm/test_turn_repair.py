"""The repair of conversations against an exhaustive cheapest-path search and odd rows.

All conversations are made up for the tests."""

import hashlib
import heapq
import random

from pyspark.sql import functions as F

from ledgerline.llm import turn_repair

TURNS = "conv_id long, turn long, role string, text string, place string, cost string"


def cheapest_path(roles, faults):
    """Cost and edits by expanding (cost, edits) in order until one is complete."""
    heap, done = [(0, "", 0, "")], set()
    while heap:
        cost, edits, i, last = heapq.heappop(heap)
        if (i, last) in done:
            continue
        done.add((i, last))
        if i == len(roles) and last in ("", "a"):
            return cost, edits
        wanted = "a" if last == "u" else "u"
        heapq.heappush(heap, (cost + 2, edits + "I", i, wanted))
        if i < len(roles):
            heapq.heappush(heap, (cost + 3, edits + "D", i + 1, last))
            if faults[i] not in (turn_repair.BLANK, turn_repair.DUPLICATE):
                cut = int(faults[i] == turn_repair.TRUNCATED)
                heapq.heappush(heap, (cost + 2 + cut, edits + "R", i + 1, wanted))
                if roles[i] == wanted or (roles[i] == "s" and last == ""):
                    heapq.heappush(heap, (cost + cut, edits + "K", i + 1, roles[i]))


def test_search_finds_the_first_cheapest_edits():
    random.seed(3)
    for case in range(1500):
        n = random.randint(0, 9) if case % 30 else random.randint(60, 150)  # longer ones span several segments
        roles = "".join(random.choice("uuuaaas t") for _ in range(n))
        faults = bytes(random.choice([0, 0, 0, 0, 1, 2, 3]) for _ in range(n))
        assert turn_repair.cheapest_edits(roles, faults) == cheapest_path(roles, faults), (roles, list(faults))


def test_work_grows_with_the_turns():
    roles = "su" + "uaaua" * 8_000
    cost, edits = turn_repair.cheapest_edits(roles, bytes(len(roles)))
    assert edits.count("K") + edits.count("D") + edits.count("R") == len(roles) and cost > 0


def repaired(spark, rows):
    edited = turn_repair.repair_turns(spark.createDataFrame(rows, TURNS))
    turns = edited.select("conv_id", "place", F.posexplode("put")).orderBy("conv_id", "place", "pos").collect()
    found = {r.conv_id: r for r in turn_repair.repair_summaries(edited).collect()}
    return {c: [tuple(t.col) for t in turns if t.conv_id == c] for c in found}, found


def test_faults_and_repairs(spark):
    x = (None, None)
    rows = [
        (1, 0, "system", "Be kind.", *x), (1, 1, "user", "Hi!", *x), (1, 2, "assistant", "Hello.", *x),
        (2, 0, "user", "One?", *x), (2, 1, "user", "One?", *x), (2, 3, "assistant", "Two", *x),
        (3, 5, "assistant", "Alone.", *x),
        (4, None, None, "No role.", *x), (4, 1, "assistant", None, *x), (4, 1, "assistant", None, *x),
        (5, 1, "user", "Why? ", *x), (5, 2, "user", "Because.\n", *x),
        (6, 1, "user", "", *x),
    ]
    turns, found = repaired(spark, rows)
    assert turns[1] == [("system", "Be kind."), ("user", "Hi!"), ("assistant", "Hello.")] and found[1].audit == "KKK"
    assert turns[2] == [("user", "One?"), ("assistant", "Two")] and tuple(found[2])[1:7] == (0, 1, 1, 1, 4, "KDK")
    assert turns[3] == [("user", ""), ("assistant", "Alone.")] and found[3].audit == "IK"
    assert found[4].blank == 2 and found[4].cost == 9 and turns[4] == []
    assert turns[5] == [("user", "Why? "), ("assistant", "Because.\n")] and found[5].audit == "KR"
    assert turns[6] == [] and found[6].audit == "D"
    for conv, r in found.items():
        assert r.repaired_sha256 == hashlib.sha256("\n".join(f"{a}:{b}" for a, b in turns[conv]).encode()).hexdigest()
    gaps = turn_repair.missing_turns(spark.createDataFrame(rows, TURNS)).collect()
    assert {r.conv_id: r.gaps for r in gaps} == {1: 0, 2: 1, 3: 0, 4: 0, 5: 0, 6: 0}


def test_long_and_empty_conversations(spark):
    """A conversation of more turns than a batch holds, one very long text, and none at all."""
    rows = [(1, i, ("user", "assistant")[i % 2], f"Turn {i}.", None, None) for i in range(23_001)]
    rows += [(2, 0, "user", "long " * 300_000 + "?", None, None), (2, 1, "assistant", "Yes.", None, None)]
    turns, found = repaired(spark, rows)
    assert len(turns[1]) == 23_000 + 2 * (found[1].audit[-1] == "I") and found[1].cost == 2
    assert found[2].audit == "KK"
    assert turn_repair.repair_summaries(turn_repair.repair_turns(spark.createDataFrame([], TURNS))).count() == 0
