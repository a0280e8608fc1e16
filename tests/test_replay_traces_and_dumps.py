"""Replayed quarantine, rule traces and overlaps, text input and restored cell stores.

The lines and rules built here are made up for the tests."""

import itertools
import os
import re

import pytest

from ledgerline.functions import text as tx
from ledgerline.operators import parse
from ledgerline.operators.rules import Rule, RuleCatalogError, fire_flags, trace_rules
from ledgerline.plans import feed, incremental, rules
from ledgerline.sources import tables
from tests.conftest import data_root

ODD = os.path.join(data_root(), "odd")
SMALL = os.path.join(data_root(), "sf0.001")


def split_by_hand(line):
    """Fields of a line, character by character."""
    fields, i = [], 0
    while i <= len(line):
        end = next((k for k in range(i + 1, len(line)) if line[k] == '"' and line[k + 1:k + 2] in ("", ",")), None)
        if line[i:i + 1] == '"' and end is not None:
            fields.append(line[i + 1:end])
            i = end + 2
        else:
            comma = line.find(",", i)
            comma = len(line) if comma < 0 else comma
            fields.append(line[i:comma])
            i = comma + 1
    while fields and not fields[-1]:
        fields.pop()
    return fields


def test_quoted_fields(spark):
    lines = ["".join(p) for n in range(7) for p in itertools.product('a,"', repeat=n)]
    lines += ['x,"1,234.50",,"a ""b"", c",', '"open, "never" closed', '"two\nlines, one field",z']
    df = spark.createDataFrame([(x,) for x in [*lines, None]], "line string").select("line", tx.split_quoted_fields("line").alias("f"))
    for line, fields in df.collect():
        assert fields == (None if line is None else split_by_hand(line)), line


def test_replay_moves_messages_once(spark, scratch_dir):
    loader = incremental.FeedLoader(os.path.join(scratch_dir, "store"))
    loader.run_all(spark, tables.feed(spark, SMALL))
    sales, rejected = loader.sales(spark).count(), loader.quarantine(spark).count()
    loader.replay(spark)
    found = loader.replayed(spark).collect()
    lines = dict(feed.feed_line_quarantine(spark, SMALL).select("msg_id", "line").collect())
    assert found and all('"' in lines[r.msg_id] for r in found)
    for r in found:
        fields = split_by_hand(lines[r.msg_id].removesuffix("\r"))
        assert (r.country, r.orderID, r.totalRevenue) == (fields[1], int(fields[6]), float(fields[11].replace(",", "")))
    for _ in range(2):
        assert (loader.sales(spark).count(), loader.quarantine(spark).count()) == (sales + len(found), rejected - len(found))
        loader.replay(spark)
    assert loader.sales(spark).select("msg_id").distinct().count() == sales + len(found)


def test_traces_add_up_to_the_totals(spark):
    traces = rules.rule_firing_trace(spark, SMALL).orderBy("msg_id", "position").collect()
    totals = {r.msg_id: r.total for r in rules.rules_from_catalog(spark, SMALL, "region_tax").collect()}
    last = {}
    for r in traces:
        assert r.total_before == last.get(r.msg_id, 0.0)
        assert ("total" in r.changed) == (r.total_before != r.total_after)
        last[r.msg_id] = r.total_after
    assert last and all(totals[m] == t for m, t in last.items())
    assert all(t == 0.0 for m, t in totals.items() if m not in last)


def test_trace_of_each_change(spark):
    df = spark.createDataFrame([(1, None, 5.0), (2, "b", 0.0)], "id long, region string, total double")
    made_up = [Rule("fill", "region is null", (("region", "'a'"), ("total", "total")), 1),
               Rule("clear", "id < 3", (("total", "null"),), 2), Rule("again", "id = 1", (("total", "cast(null as double)"),), 3)]
    got = {r.id: [tuple(t) for t in r.trace] for r in trace_rules(df, made_up).collect()}
    assert got == {1: [(1, "fill", 5.0, 5.0, ["region"]), (2, "clear", 5.0, None, ["total"]), (3, "again", None, None, [])],
                   2: [(2, "clear", 0.0, None, ["total"])]}
    assert [r.trace for r in trace_rules(df, []).collect()] == [[], []]


@pytest.mark.parametrize("folder", [SMALL, ODD])
def test_overlaps_equal_counting_record_by_record(spark, folder):
    catalog = {tuple(r[:4]): r for r in tables.catalog(spark, folder).where("enabled").select(
        "rule_set", "version", "position", "name", "condition", "assignments").collect()}
    listed = list(catalog.values())
    flags = fire_flags([Rule(r.name, r.condition, ()) for r in listed])
    rows = feed.feed_parse_typed(spark, folder).select(*flags.values()).collect()
    expected = {}
    for (i, a), (k, b) in itertools.permutations(enumerate(listed), 2):
        if (a.rule_set, a.version) == (b.rule_set, b.version) and a.position < b.position:
            n = sum(r[i] and r[k] for r in rows)
            for target in {x.target for x in a.assignments} & {x.target for x in b.assignments}:
                if n:
                    expected[a.rule_set, a.version, target, a.position, b.position, a.name, b.name] = n
    got = {tuple(r)[:7]: r.records for r in rules.rule_overlaps(spark, folder).collect()}
    assert got == expected and expected


def test_rules_on_text_lines(spark, scratch_dir):
    lines = [r.line for r in tables.feed(spark, SMALL).where("line is not null").limit(300).collect()] + ["", "a,b", " "]
    os.makedirs(os.path.join(scratch_dir, "in"))
    with open(os.path.join(scratch_dir, "in", "part.csv"), "w", newline="") as f:
        f.write("\n".join(lines) + "\n")
    read = re.split("\r\n|\r|\n", "\n".join(lines))
    catalog = tables.catalog(spark, SMALL)
    got = rules.text_rule_totals(tables.read_lines(spark, os.path.join(scratch_dir, "in")), catalog).collect()
    messages = spark.createDataFrame([(i, "f", None, x) for i, x in enumerate(read)], "msg_id long, batch_file string, sent_at timestamp, line string")
    rejected = [(r.line, r.reason) for r in parse.quarantine(messages).collect()]
    selected = [r.line for r in parse.typed_records(messages, keep=("line",)).where("orderID > 897751939").collect()]
    assert sorted((r.line, r.reason) for r in got if r.reason) == sorted(rejected)
    assert sorted(r.line for r in got if not r.reason) == sorted(selected)
    assert all(r.total is None and r.region is None for r in got if r.reason)
    assert all(r.total == r.unitCost + r.totalRevenue + r.totalCost + r.totalProfit for r in got if not r.reason)
    with pytest.raises(RuleCatalogError):
        rules.text_rule_totals(messages, catalog, "Sales")


def test_decision_table_equals_trying_every_row(spark):
    names = [None, "India", "Kenya"], [None, "Tea", "Salt"]
    rows = [(c, i, u) for c in names[0] for i in names[1] for u in (None, 0, 10, 100)]
    table = [(1 + k * 7 % len(rows), *r, k % 9) for k, r in enumerate(rows) if r != (None, None, None)]
    made_up = [(i, c, t, u, 200.0, 0.0) for i, (c, t, u) in enumerate(itertools.product(
        ["India", "Kenya", "Peru"], ["Tea", "Salt", "Oil"], ["5", "50", "500.9", "n/a", "-3"]))]
    records = spark.createDataFrame(made_up, "msg_id long, country string, itemType string, unitsSold string, totalRevenue double, total double")
    schema = "position int, country string, itemType string, units_from int, percent int"
    for part in (table, table[::3], table[:1]):
        got = {r.msg_id: (r.position, r.total) for r in rules.decide(records, spark.createDataFrame(part[::-1], schema)).collect()}
        for i, country, item, units, revenue, total in made_up:
            n = None if units == "n/a" else int(float(units))
            fits = [r for r in part if r[1] in (None, country) and r[2] in (None, item) and (r[3] is None or n is not None and n >= r[3])]
            first = min(fits, default=None)
            assert got[i] == ((first[0], revenue - revenue * first[4] / 100) if first else (None, total))
    with pytest.raises(RuleCatalogError):
        rules.decide(records, spark.createDataFrame([table[0], table[0]], schema))
