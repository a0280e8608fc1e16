"""Jobs stopped at awkward moments go on without loss, and exports keep texts as they are."""

import os
import shutil

from pyspark.sql import functions as F

from ledgerline.functions import text as tx
from ledgerline.operators.rules import check_expression
from ledgerline.plans import incremental, orders
from ledgerline.sinks.files import write_csv
from ledgerline.sources import tables
from ledgerline.streaming import jobs
from tests.conftest import data_root


def small():
    return os.path.join(data_root(), "sf0.001")


def ids(df, column="msg_id"):
    return sorted(r[0] for r in df.select(column).collect())


def test_stream_restarts_when_its_last_commit_record_is_missing(spark, scratch_dir):
    feed = jobs._feed_stream(spark, small())
    root = os.path.join(scratch_dir, "orders")
    jobs.start_plan(jobs.order_upsert_plan(feed), root, available_now=True).awaitTermination()
    want = ids(jobs.orders_view(spark, root), "orderID")
    # the job wrote its batch, then stopped before the engine recorded it
    cut = os.path.join(scratch_dir, "cut")
    commits = os.path.join(root, "_checkpoint", "commits")
    last = max((f for f in os.listdir(commits) if f.isdigit()), key=int)
    shutil.copytree(root, cut, ignore=lambda d, names: [n for n in names if d == commits and n.strip(".").split(".")[0] == last])
    jobs.start_plan(jobs.order_upsert_plan(feed), cut, available_now=True).awaitTermination()
    assert ids(jobs.orders_view(spark, cut), "orderID") == want


def test_loader_passes_over_a_half_written_commit(spark, scratch_dir):
    os.makedirs(os.path.join(scratch_dir, "_commits", f"{0:012d}-stopped", "_temporary"))
    feed = tables.feed(spark, small())
    loader = incremental.FeedLoader(scratch_dir)
    loader.run_all(spark, feed)
    loaded = ids(loader.sales(spark)) + ids(loader.quarantine(spark))
    assert sorted(loaded) == ids(feed.select("msg_id").distinct())
    assert not loader.run(spark, feed)


def test_merger_accounts_for_every_message(spark, scratch_dir):
    feed = tables.feed(spark, small())
    merger = incremental.OrderMerger(scratch_dir)
    merger.run_all(spark, feed)
    used = ids(orders.typed_messages(spark, small()))
    assert sorted(used + ids(merger.quarantine(spark))) == ids(feed.select("msg_id").distinct())


def test_csv_keeps_spaces(spark, scratch_dir):
    path = os.path.join(scratch_dir, "csv")
    write_csv(spark.createDataFrame([("India ", 1), ("India", 2)], "country string, n int"), path)
    assert {r[0] for r in spark.read.csv(path, header=True).collect()} == {"India ", "India"}


def test_only_plain_numbers_are_numbers(spark):
    df = spark.createDataFrame([("NaN",), ("10d",), ("1.5",), (" 2",)], "t string")
    assert [r[0] for r in df.select(tx.lenient_double(F.col("t"))).collect()] == [None, None, 1.5, None]


def test_rules_read_one_record(spark):
    assert check_expression(spark, "unitsSold > '1'", True)
    for text in ("sum(total) > 1", "row_number() over (order by total) > 1", "no_such_column = 1", "total >"):
        assert not check_expression(spark, text, True)
