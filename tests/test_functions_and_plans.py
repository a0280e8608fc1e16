"""Text functions on odd values, order and partition independence, and plan shape."""

import datetime as dt
import random

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from ledgerline.functions import text as tx
from ledgerline.operators.rules import BUILTIN_SALES_RULE, apply_rules
from ledgerline.plans import feed, sales
from ledgerline.schema import FEED_SCHEMA


def one(spark, col, values, type_="string"):
    df = spark.createDataFrame([(v,) for v in values], f"x {type_}")
    return [r[0] for r in df.select(col(F.col("x"))).collect()]


def test_split_drops_one_cr_and_trailing_empty_fields(spark):
    got = one(spark, lambda c: tx.split_fields(tx.strip_cr(c)), ["a,b,,", "a,,b", ",,,", "", "a\r", "a\r\r", "a,\r"])
    assert got == [["a", "b"], ["a", "", "b"], [""], [""], ["a"], ["a\r"], ["a"]]


def test_lenient_integer(spark):
    values = ["812.2", "-0.5", ".5", "n/a", "", "1e3", "99999999999999999999", "-3", "+7", "12."]
    assert one(spark, tx.lenient_long, values) == [812, 0, 0, None, None, None, None, -3, 7, 12]


def test_strict_checks(spark):
    ints = ["123", "-5", "+5", " 5", "9223372036854775808", "007", "1.0", ""]
    assert one(spark, tx.is_integer_text, ints) == [True, True, False, False, False, True, False, False]
    decs = ["1", "-1.50", "+2.0", "1.", ".5", "1e3", "NULL", "1,234.50"]
    assert one(spark, tx.is_decimal_text, decs) == [True, True, True, False, False, False, False, False]
    df = spark.createDataFrame([("1", "2.5", "-3", "4.00", "5"), ("1", "2|5", "3", "4", "5"), ("1", "", "3", "4", "5")],
                               "a string, b string, c string, d string, e string")
    got = [r[0] for r in df.select(tx.all_decimal_text([F.col(c) for c in "abcde"])).collect()]
    assert got == [True, False, False]


def test_dates(spark):
    assert one(spark, tx.year_token, ["1/5/2020", "1/5/", "2015-03-07", "3/7/15", "1/2/3/4"]) == \
        ["2020", None, None, "15", "3"]
    assert one(spark, tx.parse_mdy, ["03/07/2015", "2/30/2015", "3/7/15", "12/31/2019"]) == \
        [dt.date(2015, 3, 7), None, None, dt.date(2019, 12, 31)]


def feed_rows(seed, n=300):
    """Random sales lines made up for the test, with a tenth delivered twice."""
    rnd = random.Random(seed)
    rows = []
    for i in range(n):
        line = ",".join([rnd.choice(["Asia", "Europe"]), rnd.choice(["India", "India ", "Norway"]),
                         rnd.choice(["Tea", "Rice"]), rnd.choice(["Online", "Offline", "online"]),
                         rnd.choice(["H", "L", ""]), f"{rnd.randint(1, 12)}/{rnd.randint(1, 28)}/20{rnd.randint(10, 19)}",
                         str(rnd.randint(897751930, 897751950)), "1/1/2020", rnd.choice(["3", "-2", "n/a", "4.5"]),
                         "2.00", f"{rnd.randint(1, 900) / 100:.2f}", "6.00", "3.00", "3.00"])
        rows.append((i, "f", dt.datetime(2020, 1, 1, tzinfo=dt.timezone.utc), line))
    return rows + rows[: n // 10]


@settings(max_examples=4, deadline=None)
@given(st.integers(min_value=0, max_value=10_000), st.integers(min_value=1, max_value=9))
def test_results_do_not_depend_on_order_or_partitioning(spark, seed, parts):
    rows = feed_rows(seed)
    shuffled = list(rows)
    random.Random(seed + 1).shuffle(shuffled)
    a = spark.createDataFrame(rows, FEED_SCHEMA).coalesce(1)
    b = spark.createDataFrame(shuffled, FEED_SCHEMA).repartition(parts)

    def result(feed):
        g = sales.grouped_amounts(sales.dated_amounts(feed))
        return sorted((tuple(r[:-1]), round(r[-1], 6) if r[-1] is not None else None) for r in g.collect())

    assert result(a) == result(b)

    def history(feed):
        h = sales.measure_history(sales.measure_records(feed))
        return sorted(tuple(str(x) for x in r) for r in h.collect())

    assert history(a) == history(b)


def plan_text(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_rules_run_without_python_or_shuffle(spark):
    df = spark.createDataFrame(feed_rows(1), FEED_SCHEMA)
    recs = sales.raw_records(df, keep=("msg_id",))
    typed = recs.select("msg_id", *[F.col(c).try_cast("double").alias(c) if c in
                                    ("unitCost", "totalRevenue", "totalCost", "totalProfit") else
                                    (F.col(c).try_cast("bigint").alias(c) if c == "orderID" else F.col(c))
                                    for c in recs.columns if c != "msg_id"]).withColumn("total", F.lit(0.0))
    before = plan_text(typed)
    after = plan_text(apply_rules(typed, [BUILTIN_SALES_RULE]))
    assert after.count("Exchange") == before.count("Exchange")
    assert "EvalPython" not in after


def test_whole_records_are_not_held_by_scan_tasks(spark):
    df = spark.createDataFrame(feed_rows(3), FEED_SCHEMA)
    for records in (feed.parsed_raw(df), feed.parsed_typed(df)):
        after, exchange, scan = plan_text(records).partition("Exchange")
        assert exchange and "Aggregate" in after and "Aggregate" not in scan and "Exchange" not in scan


def test_raw_records_hold_each_message_once(spark):
    sent = dt.datetime(2020, 1, 2)
    lines = {1: ",".join("abcdefghijklmn"), 2: ",".join("abcdefghijklmn"), 3: "too,short", 4: None, 5: ",".join("nmlkjihgfedcba") + ",extra\r"}
    rows = [(i, "file", sent, line) for i, line in lines.items()]
    df = spark.createDataFrame(rows * 3, FEED_SCHEMA).repartition(5)
    got = sorted(tuple(r) for r in feed.parsed_raw(df).collect())
    assert got == [(1, "file", sent, *"abcdefghijklmn"), (2, "file", sent, *"abcdefghijklmn"), (5, "file", sent, *"nmlkjihgfedcba")]


def test_amount_history_uses_one_window(spark):
    df = spark.createDataFrame(feed_rows(2), FEED_SCHEMA)
    plan = plan_text(sales.amount_history(sales.dated_amounts(df)))
    assert plan.count("Window [") == 1
