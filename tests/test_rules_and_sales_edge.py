"""Hand-built sales lines with known results: rule semantics, pivots and lags.

All rows below are made up for the tests."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from ledgerline.operators import parse
from ledgerline.operators.rule_check import catalog_problems
from ledgerline.operators.rules import Rule, RuleCatalogError, apply_rules, load_rule_set
from ledgerline.plans import rules as rule_plans
from ledgerline.plans import sales
from ledgerline.schema import CATALOG_SCHEMA, FEED_SCHEMA

EDGE_LINES = [
    "Asia,India,Tea,Online,H,1/5/2020,897751938,1/9/2020,10,15.00,10.00,150.00,100.00,50.00",
    "Asia,India,Tea,Online,H,11/25/2020,897751939,12/1/2020,5,15.00,10.00,75.00,50.00,25.00",
    "Asia,India,Tea,Offline,H,3/2/2020,897751940,3/4/2020,20,15.00,10.00,300.00,200.00,100.00",
    "Asia,India,Tea,Online,L,7/7/2020,104,7/8/2020,25,15.00,10.00,375.00,250.00,125.00",
    "Asia,India,Tea,Online,H,2/1/2021,105,2/3/2021,50,15.00,10.00,750.00,500.00,250.00",
    "Asia,India,Dry Fruit,Offline,H,4/4/2020,106,4/6/2020,0,8.00,4.00,0.00,0.00,0.00",
    "Asia,India,Dry Fruit,Online,H,5/5/2020,897751941,5/6/2020,-3,8.00,4.00,-24.00,-12.00,-12.00",
    "Asia,India,Dry Fruit,online,M,6/6/2020,108,6/7/2020,10,8.00,4.00,80.00,40.00,40.00",
    "Asia,India,Rice,Offline,C,8/8/2020,109,8/9/2020,n/a,3.00,2.00,3.00,2.00,1.00",
    "Asia,India ,Tea,Online,H,9/9/2020,110,9/10/2020,1,15.00,10.00,15.00,10.00,5.00",
    "Europe,Norway,Tea,Offline,M,10/10/2020,999999999,10/12/2020,2,15.00,10.00,30.00,20.00,10.00",
]

# odd deliveries: a repeat, a CR ending, trailing commas, a short line, a blank and a NULL line
ODD_LINES = [
    (1, EDGE_LINES[0]),
    (12, EDGE_LINES[2].replace("3/2/2020", "3/3/2020") + "\r"),
    (13, EDGE_LINES[3] + ",,"),
    (14, "Asia,India,Tea,Online,H,1/5/2020,897751942,1/9/2020,10,15.00,10.00,150.00"),
    (15, "   "),
    (16, None),
    (17, "Asia,India,Tea,Online,H,1/5/2020,12x,1/9/2020,10,15.00,10.00,150.00,100.00,50.00"),
    (18, "Asia,India,Tea,Online,H,1/5/2020,19,1/9/2020,10,15.00,NULL,150.00,100.00,50.00"),
]

ORDERING = [
    ("ordering", 1, 1, "base", "orderID > 897751939", [("total", "totalRevenue")], True),
    ("ordering", 1, 2, "offline_fee", "salesChannel = 'Offline'", [("total", "total + 5")], True),
    ("ordering", 1, 3, "never_fires", "total > 0", [("total", "-1")], True),
]


def feed_of(spark, lines):
    ts = dt.datetime(2021, 1, 1, tzinfo=dt.timezone.utc)
    rows = [(i + 1, "inbound/2021-01-01/orders_0.csv", ts, line) for i, line in enumerate(lines)]
    return spark.createDataFrame(rows, FEED_SCHEMA)


def catalog_of(spark, rows):
    ts = dt.datetime(2021, 1, 1, tzinfo=dt.timezone.utc)
    data = [(s, v, p, n, c, [{"target": t, "expression": e} for t, e in a], en, None, ts)
            for s, v, p, n, c, a, en in rows]
    return spark.createDataFrame(data, CATALOG_SCHEMA)


def typed(spark, lines):
    return parse.distinct_messages(parse.typed_records(feed_of(spark, lines)))


def test_builtin_rule_totals(spark):
    rs = load_rule_set(catalog_of(spark, [("sales", 1, 1, "high", "orderID > 897751939",
                                           [("total", "unitCost + totalRevenue + totalCost + totalProfit")], True)]),
                       "sales")
    out = rule_plans.above_threshold(typed(spark, EDGE_LINES))
    got = {r["orderID"]: r["total"] for r in apply_rules(out, rs.rules).collect()}
    assert got == {897751940: 610.0, 897751941: -44.0, 999999999: 70.0}


def test_ordering_rule_set_sees_earlier_writes_and_input_conditions(spark):
    rs = load_rule_set(catalog_of(spark, ORDERING), "ordering")
    out = apply_rules(typed(spark, EDGE_LINES), rs.rules).orderBy("msg_id")
    assert [r["total"] for r in out.collect()] == [0, 0, 305, 0, 0, 5, -24, 0, 5, 0, 35]


def test_simultaneous_assignments_swap(spark):
    rules = [Rule("swap", "TRUE", (("unitCost", "unitPrice"), ("unitPrice", "unitCost")))]
    r = apply_rules(typed(spark, EDGE_LINES[:1]), rules).first()
    assert (r["unitPrice"], r["unitCost"]) == (10.0, 15.0)


def test_unknown_rule_set_and_version_fail(spark):
    cat = catalog_of(spark, ORDERING)
    with pytest.raises(RuleCatalogError):
        load_rule_set(cat, "Ordering")
    with pytest.raises(RuleCatalogError):
        load_rule_set(cat, "ordering", 7)


def test_bad_rule_set_fails_the_job(spark):
    cat = catalog_of(spark, [("bad", 1, 1, "x", "nosuchcolumn > 1", [("total", "1")], True)])
    with pytest.raises(RuleCatalogError):
        load_rule_set(cat, "bad")


def test_catalog_problems(spark):
    rows = ORDERING + [
        ("Ordering", 1, 1, "clash", "TRUE", [("total", "totalCost")], True),
        ("broken", 1, 1, "a", "salesChannel +", [("total", "1")], True),
        ("broken", 1, 1, "b", "unitCost", [("nope", "1"), ("total", "no_such(1)")], False),
    ]
    got = {(r["rule_set"], r["name"], r["problem"]) for r in catalog_problems(spark, catalog_of(spark, rows)).collect()}
    assert got == {
        ("ordering", "base", "case_clash"), ("ordering", "offline_fee", "case_clash"),
        ("ordering", "never_fires", "case_clash"), ("Ordering", "clash", "case_clash"),
        ("broken", "a", "duplicate_position"), ("broken", "b", "duplicate_position"),
        ("broken", "a", "bad_condition"), ("broken", "b", "bad_condition"),
        ("broken", "b", "unknown_target"), ("broken", "b", "bad_expression"),
    }


def test_fixpoint_counts_changing_passes(spark):
    rules = [Rule("grow", "total < 3", (("total", "total + 1"),))]
    out = rule_plans.fixpoint(typed(spark, EDGE_LINES[:2]), rules, max_passes=10)
    assert {(r["total"], r["passes"]) for r in out.collect()} == {(3.0, 3)}
    capped = rule_plans.fixpoint(typed(spark, EDGE_LINES[:1]), rules, max_passes=2)
    assert [(r["total"], r["passes"]) for r in capped.collect()] == [(2.0, 2)]


def test_pivot_matches_hand_results(spark):
    p = sales.item_pivot(sales.dated_amounts(feed_of(spark, EDGE_LINES), "India"))
    got = {(r["salesChannel"], r["orderPriority"]): r["amounts"] for r in p.collect()}
    n = None
    assert got == {
        ("Offline", "C"): {"Dry Fruit": n, "Rice": n, "Tea": n},
        ("Offline", "H"): {"Dry Fruit": 0.0, "Rice": n, "Tea": 200.0},
        ("Online", "H"): {"Dry Fruit": 0.0, "Rice": n, "Tea": 637.0},
        ("Online", "L"): {"Dry Fruit": n, "Rice": n, "Tea": 245.0},
        ("online", "M"): {"Dry Fruit": 40.0, "Rice": n, "Tea": n},
    }


def test_explicit_pivot_keys(spark):
    d = sales.dated_amounts(feed_of(spark, EDGE_LINES), "India")
    p = sales.pivot_listed(d, sales.PIVOT_KEYS, "itemType", "amount", ["Tea", "Lamp Oil"])
    rows = {(r["salesChannel"], r["orderPriority"]): r["amounts"] for r in p.collect()}
    assert rows[("Online", "H")] == {"Tea": 637.0, "Lamp Oil": None}
    assert rows[("online", "M")] == {"Tea": None, "Lamp Oil": None}
    assert len(rows) == 5


def test_amount_history_matches_hand_results(spark):
    h = sales.amount_history(sales.dated_amounts(feed_of(spark, EDGE_LINES), "India"))
    got = {(r["itemType"], r["salesChannel"], r["orderPriority"], r["orderDate"]):
           (r["totalAmount"], r["pre_totalAmount"], r["pre_totalAmount_1"]) for r in h.collect()}
    assert got == {
        ("Dry Fruit", "Offline", "H", "2020"): (0.0, 0.0, 0.0),
        ("Dry Fruit", "Online", "H", "2020"): (0.0, 0.0, 0.0),
        ("Dry Fruit", "online", "M", "2020"): (40.0, 0.0, 0.0),
        ("Rice", "Offline", "C", "2020"): (None, 0.0, 0.0),
        ("Tea", "Offline", "H", "2020"): (200.0, 0.0, 0.0),
        ("Tea", "Online", "H", "2020"): (147.0, 200.0, 0.0),
        ("Tea", "Online", "L", "2020"): (245.0, 147.0, 200.0),
        ("Tea", "Online", "H", "2021"): (490.0, 0.0, 0.0),
    }


def test_measure_history_chains(spark):
    h = sales.measure_history(sales.measure_records(feed_of(spark, EDGE_LINES), "India")).collect()
    assert len(h) == 9
    by_measures = {tuple(r["measures"]): r["pre_measures"] for r in h}
    assert by_measures[(15.0, 10.0, 300.0, 200.0, 100.0)] is None
    assert by_measures[(15.0, 10.0, 75.0, 50.0, 25.0)] == [15.0, 10.0, 300.0, 200.0, 100.0]
    assert by_measures[(15.0, 10.0, 150.0, 100.0, 50.0)] == [15.0, 10.0, 75.0, 50.0, 25.0]
    assert by_measures[(15.0, 10.0, 375.0, 250.0, 125.0)] == [15.0, 10.0, 150.0, 100.0, 50.0]


def test_odd_lines_parse_and_quarantine(spark):
    f = feed_of(spark, [line for _, line in ODD_LINES])
    reasons = {r["msg_id"]: r["reason"] for r in parse.quarantine(f).collect()}
    assert reasons == {4: "fields", 5: "blank", 6: "null", 7: "order_id", 8: "number"}
    typed_rows = {r["msg_id"]: r for r in parse.typed_records(f).collect()}
    assert set(typed_rows) == {1, 2, 3}
    assert typed_rows[2]["totalProfit"] == 100.0
    assert typed_rows[3]["totalProfit"] == 125.0


def test_render_prints_like_the_record_type(spark):
    r = rule_plans.render(typed(spark, EDGE_LINES[:1])).first()["line"]
    assert r == ("SalesRecord(Asia,India,Tea,Online,H,1/5/2020,897751938,1/9/2020,10,15.0,10.0,150.0,100.0,"
                 "50.0,0.0)")


def test_channel_amount_cases(spark):
    df = spark.createDataFrame(
        [(10, 2.5, "Online"), (10, 2.5, "online"), (0, 2.5, "Online"), (-1, 2.5, "Offline"),
         (None, 2.5, "Online"), (3, None, "Online"), (4, 1.0, None)], "u long, c double, ch string")
    from ledgerline.functions.amounts import channel_amount
    got = [r[0] for r in df.select(channel_amount(F.col("u"), F.col("c"), F.col("ch"))).collect()]
    assert got == [24.5, 25.0, 0.0, 0.0, None, None, 4.0]


BASE = EDGE_LINES[0]


def variant(field, value):
    parts = BASE.split(",")
    parts[field] = value
    return ",".join(parts)


def test_malformed_variants(spark):
    # each line is a made-up variant of the first hand-built row
    lines = [
        ",".join(BASE.split(",")[:13]),                     # 13 fields
        BASE + ",free text",                                # 15 fields
        BASE.replace("India", '"In,dia"'),                  # quoted comma shifts the fields
        variant(8, "12.7"),                                 # fractional units
        variant(10, "abc"),                                 # non-numeric unit cost
        variant(5, "2020-01-05"),                           # ISO date
        variant(5, "13/45/20"),                             # two-digit year, impossible day
    ]
    f = feed_of(spark, lines)
    reasons = {r["msg_id"]: r["reason"] for r in parse.quarantine(f).collect()}
    assert reasons == {1: "fields", 3: "order_id", 5: "number"}
    typed_rows = {r["msg_id"]: r for r in parse.typed_records(f).collect()}
    assert typed_rows[2]["totalProfit"] == 50.0
    assert typed_rows[4]["unitsSold"] == "12.7"
    assert typed_rows[6]["orderDate"] == "2020-01-05"
    dated = {r["msg_id"]: r for r in sales.dated_amounts(f).collect()}
    assert 6 not in dated and 1 not in dated
    assert dated[4]["amount"] == 12 * 10.0 - (12 * 10.0 * 2) / 100
    assert dated[5]["amount"] is None
    assert dated[7]["year"] == "20"
