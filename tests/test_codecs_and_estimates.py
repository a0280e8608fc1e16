"""Byte codecs by exact round trip, approximate queries against exact counts,
and derived reports against brute-force computations."""

import math
import os
import struct

import numpy as np
from pyspark.sql import functions as F
from ledgerline.plans import feed, orders, rules, sales
from ledgerline.sources import tables
from tests.compare import assert_rows_equal, spark_rows
from tests.conftest import data_root


def d(scale="sf0.01"):
    return os.path.join(data_root(), scale)


SPECIAL = [0.0, -0.0, 1.0, -1.5, 5e-324, 2.2250738585072014e-308, 1.7976931348623157e308,
           float("inf"), float("-inf"), 12345678.5, 0.1, 1e-310, 3.5, 1234.45]


def test_approx_distinct_within_five_percent(spark):
    approx = {r["country"]: r["approx_orders"] for r in orders.approx_distinct_orders_by_country(spark, d()).collect()}
    typed = feed.parse.typed_records(tables.feed(spark, d()))
    exact = {r["country"]: r["n"] for r in typed.groupBy("country").agg(F.count_distinct("orderID").alias("n")).collect()}
    assert set(approx) == set(exact)
    for k, n in exact.items():
        assert abs(approx[k] - n) <= 0.05 * n, (k, approx[k], n)


def test_heavy_countries_bounds(spark):
    got = {r["country"]: r["est_messages"] for r in orders.approx_heavy_countries(spark, d()).collect()}
    raw = feed.parsed_raw(tables.feed(spark, d()))
    counts = {r["country"]: r["count"] for r in raw.groupBy("country").count().collect()}
    n = sum(counts.values())
    for c, k in counts.items():
        if k >= 0.05 * n:
            assert c in got
        if k < 0.04 * n:
            assert c not in got
    for c, est in got.items():
        assert abs(est - counts[c]) <= 0.005 * n


def test_quantiles_rank_bounds(spark):
    q = sales.approx_amount_quantiles(spark, d())
    amounts = sales.channel_amounts(tables.feed(spark, d()))
    raw = feed.parsed_raw(tables.feed(spark, d())).select("msg_id", "itemType")
    per_item = {}
    for r in amounts.join(raw, "msg_id").where(F.col("amount").isNotNull()).collect():
        per_item.setdefault(r["itemType"], []).append(r["amount"])
    rows = q.collect()
    assert {r["itemType"] for r in rows} == set(per_item)
    for r in rows:
        xs = np.sort(np.array(per_item[r["itemType"]]))
        n = len(xs)
        below = int(np.searchsorted(xs, r["value"], side="left"))
        at_or_below = int(np.searchsorted(xs, r["value"], side="right"))
        assert below <= math.ceil((r["q"] + 0.01) * n)
        assert at_or_below >= math.floor((r["q"] - 0.01) * n)


def test_sample_is_reproducible_and_sized(spark):
    a = orders.sample_orders(spark, d(), 0.05, 7)
    b = orders.sample_orders(spark, d(), 0.05, 7)
    ids_a = sorted(r["orderID"] for r in a.select("orderID").collect())
    assert ids_a == sorted(r["orderID"] for r in b.select("orderID").collect())
    n = orders.order_current_state(spark, d()).count()
    assert abs(len(ids_a) - n * 0.05) <= 5 * math.sqrt(n * 0.05 * 0.95)


def test_forecast_matches_least_squares(spark):
    got = {(r["region"], r["country"], r["itemType"]): r for r in sales.amount_forecast_next_year(spark, d()).collect()}
    grouped = sales.grouped_amount_all_countries(spark, d()).where(F.col("year").rlike(r"^[0-9]{4}$"))
    yearly = {}
    for r in grouped.collect():
        if r["totalAmount"] is not None:
            k = (r["region"], r["country"], r["itemType"])
            yearly.setdefault(k, {}).setdefault(int(r["year"]), 0.0)
            yearly[k][int(r["year"])] += r["totalAmount"]
    fitted = {k: v for k, v in yearly.items() if len(v) >= 3}
    assert set(got) == set(fitted)
    for k, v in fitted.items():
        xs, ys = np.array(sorted(v)), np.array([v[y] for y in sorted(v)])
        b, a = np.polyfit(xs, ys, 1)
        assert math.isclose(got[k]["slope"], b, rel_tol=1e-6, abs_tol=1e-6)
        assert math.isclose(got[k]["forecast"], a + b * (xs.max() + 1), rel_tol=1e-6, abs_tol=1e-4)


def test_what_if_equals_each_set_applied_alone(spark):
    got = {(r["rule_set"], r["region"]): r for r in rules.rule_what_if_totals(spark, d("sf0.001")).collect()}
    for name in ["channel_discount", "priority_fees", "sales"]:
        alone = rules.rules_from_catalog(spark, d("sf0.001"), name)
        for r in alone.groupBy("region").agg(F.count(F.lit(1)).alias("n"), F.sum("total").alias("s")).collect():
            g = got[(name, r["region"])]
            assert g["records"] == r["n"]
            assert (g["total_sum"] is None and r["s"] is None) or math.isclose(g["total_sum"], r["s"], rel_tol=1e-9)


def test_hit_counts_equal_filter_counts(spark):
    got = rules.rule_hit_counts(spark, d("sf0.001")).collect()
    typed = rules.typed(spark, d("sf0.001"))
    n = typed.count()
    for r in got[:8]:
        cond = tables.catalog(spark, d("sf0.001")).where(
            (F.col("rule_set") == r["rule_set"]) & (F.col("version") == r["version"])
            & (F.col("position") == r["position"])).first()["condition"]
        assert r["fired"] == typed.where(F.expr(cond)).count()
        assert math.isclose(r["share"], r["fired"] / n)


def test_heavy_hitters_on_a_larger_feed(spark):
    """Every country above the share is reported, none far below it."""
    raw = feed.parse.raw_records(tables.feed(spark, d("sf0.1")), keep=("msg_id",)).select("msg_id", "country")
    got = {r["country"]: r["est_messages"] for r in orders.heavy_hitters(raw, "country", "msg_id", 0.045).collect()}
    counts = {r["country"]: r["n"] for r in raw.distinct().groupBy("country").agg(F.count(F.lit(1)).alias("n")).collect()}
    n = sum(counts.values())
    for c, k in counts.items():
        if k >= 0.05 * n:
            assert c in got
        if k < 0.04 * n:
            assert c not in got
    for c, est in got.items():
        assert abs(est - counts[c]) <= 0.005 * n


def test_measure_deltas_brute_force(spark):
    for r in sales.measure_deltas(spark, d("sf0.001")).collect():
        if r["pre_measures"] is None:
            assert r["deltas"] is None
        else:
            assert r["deltas"] == [a - b for a, b in zip(r["measures"], r["pre_measures"])]


def test_all_country_pivot_equals_grouped_sums(spark):
    pivot = sales.item_pivot_all_countries(spark, d("sf0.001")).collect()
    grouped = sales.grouped_amount_all_countries(spark, d("sf0.001")).collect()
    items = sorted({g["itemType"] for g in grouped})
    sums = {}
    for g in grouped:
        k = (g["region"], g["country"], g["salesChannel"], g["orderPriority"])
        cell = sums.setdefault(k, {})
        if g["totalAmount"] is not None:
            cell[g["itemType"]] = cell.get(g["itemType"], 0.0) + g["totalAmount"]
        else:
            cell.setdefault(g["itemType"], None)
    assert len(pivot) == len(sums)
    for r in pivot:
        k = (r["region"], r["country"], r["salesChannel"], r["orderPriority"])
        assert sorted(r["amounts"]) == items
        for item in items:
            want, got = sums[k].get(item), r["amounts"][item]
            assert (want is None and got is None) or math.isclose(got, want, rel_tol=1e-9, abs_tol=1e-9)


def test_sample_equals_sampling_the_full_state(spark):
    early = orders.sample_orders(spark, d(), 0.05, 3)
    late = orders.sample(orders.order_current_state(spark, d()), "orderID", 0.05, 3)
    assert_rows_equal(spark_rows(early), spark_rows(late))
