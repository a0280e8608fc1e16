"""Streaming and incremental jobs end equal to their batch counterparts,
whatever the arrival order and batching, and across restarts."""

import os
import random

import pytest
from pyspark.sql import functions as F

from ledgerline.plans import feed, incremental, orders, rules, sales
from ledgerline.schema import FEED_SCHEMA
from ledgerline.sinks.commit_log import CommitLog
from ledgerline.streaming import jobs
from tests.compare import assert_rows_equal, spark_rows
from tests.conftest import data_root


def small():
    return os.path.join(data_root(), "sf0.001")


def same(a, b):
    assert sorted(a.columns) == sorted(b.columns)
    assert_rows_equal(spark_rows(a.select(*sorted(a.columns))), spark_rows(b.select(*sorted(b.columns))))


def _shuffled_feed_files(spark, folder, pieces=5, seed=3):
    """The feed split into files whose order mixes up the send order, copies
    of one message spread over different files."""
    rows = spark.read.parquet(os.path.join(small(), "sales_feed.parquet"))
    rows = rows.withColumn("_piece", F.pmod(F.xxhash64("msg_id", F.rand(seed)), F.lit(pieces)))
    names = list(range(pieces))
    random.Random(seed).shuffle(names)
    paths = []
    for i, p in enumerate(names):
        path = os.path.join(folder, f"arrival_{i:03d}.parquet")
        rows.where(F.col("_piece") == p).drop("_piece").coalesce(1).write.parquet(path)
        paths.append(path)
    return paths


def test_stream_survives_restart_and_any_batching(spark, scratch_dir):
    src = os.path.join(scratch_dir, "in")
    _shuffled_feed_files(spark, src)
    root = os.path.join(scratch_dir, "job")
    # first run sees one file per micro-batch and stops part way
    stream = jobs.read_stream(spark, os.path.join(src, "arrival_00[0-1].parquet"), FEED_SCHEMA, 1)
    jobs.start_parse_quarantine(stream, root, available_now=True).awaitTermination()
    # the restart reads everything with the same checkpoint and tables
    stream = jobs.read_stream(spark, os.path.join(src, "arrival_00[0-1].parquet"), FEED_SCHEMA, 1)
    jobs.start_parse_quarantine(stream, root, available_now=True).awaitTermination()
    first = jobs.typed_view(spark, root)
    assert first.count() == first.select("msg_id").distinct().count()
    stream = jobs.read_stream(spark, os.path.join(src, "arrival_*.parquet"), FEED_SCHEMA, 2)
    jobs.start_parse_quarantine(stream, root, available_now=True).awaitTermination()
    typed = jobs.typed_view(spark, root)
    quarantined = jobs.quarantine_view(spark, root)
    same(typed, feed.feed_parse_typed(spark, small()))
    same(quarantined, feed.feed_line_quarantine(spark, small()))


def test_replayed_batch_writes_nothing(spark, scratch_dir):
    log = CommitLog(scratch_dir)
    df = spark.range(3)
    assert log.write(spark, 0, {"t": df})
    assert not log.write(spark, 0, {"t": df})
    assert log.read(spark, "t", df.schema).count() == 3


def test_uncommitted_step_is_invisible(spark, scratch_dir):
    log = CommitLog(scratch_dir)
    # a step that died after writing its data but before committing it
    spark.range(5).write.parquet(os.path.join(scratch_dir, "t", "part=000000000000-dead"))
    assert log.read(spark, "t", spark.range(1).schema).count() == 0


def test_feed_load_in_small_runs_equals_batch(spark, scratch_dir):
    store = os.path.join(scratch_dir, "store")
    loaded = incremental.feed_load_incremental(spark, small(), store_dir=store, max_files=1)
    expected = feed.parsed_typed(feed.tables.feed(spark, small()), keep=("msg_id", "batch_file"))
    same(loaded, expected)
    # a further run finds nothing to do
    again = incremental.feed_load_incremental(spark, small(), store_dir=store)
    assert again.count() == loaded.count()


def test_feed_load_recovers_from_a_stop(spark, scratch_dir):
    store = os.path.join(scratch_dir, "store")
    loader = incremental.FeedLoader(store)
    f = feed.tables.feed(spark, small())
    loader.run(spark, f, max_files=1)
    # simulate a run that wrote data and stopped before its commit
    stray = loader.sales(spark).limit(10)
    stray.write.parquet(os.path.join(store, "sales", "part=000000000001-stopped"))
    loader.run_all(spark, f)
    expected = feed.parsed_typed(f, keep=("msg_id", "batch_file"))
    same(loader.sales(spark), expected)


def test_order_merge_file_by_file_equals_current_state(spark, scratch_dir):
    merged = incremental.order_merge_incremental(spark, small(), store_dir=scratch_dir, max_files=1)
    expected = orders.order_current_state(spark, small()).drop("versions")
    same(merged, expected)


def test_hourly_watermark_matches_brute_force_when_in_order(spark):
    got = jobs.stream_hourly_amount_watermark(spark, small())
    f = feed.tables.feed(spark, small())
    raw = feed.parse.distinct_messages(feed.parse.raw_records(f, keep=("msg_id", "sent_at")))
    hours = sales.with_amount(raw).groupBy(F.window("sent_at", "1 hour")).agg(
        F.count(F.lit(1)).alias("records"), F.sum("amount").alias("totalAmount"))
    closed_before = f.agg(F.max("sent_at")).first()[0]
    import datetime as dt
    limit = closed_before - dt.timedelta(days=2)
    expected = hours.where(F.col("window.end") <= F.lit(limit)).select(
        F.col("window.start").alias("window_start"), F.col("window.end").alias("window_end"),
        "records", "totalAmount")
    # the file is one batch, so nothing is late and every closed hour is emitted
    same(got, expected)


def test_order_merge_with_compaction_equals_current_state(spark, scratch_dir):
    merger = incremental.OrderMerger(scratch_dir, compact_every=2)
    merger.run_all(spark, feed.tables.feed(spark, small()), max_files=1)
    snapshots = merger.log.commits(spark).where(F.col("item").startswith("snapshot:")).count()
    assert snapshots >= 1
    same(merger.current(spark), orders.order_current_state(spark, small()).drop("versions"))


def test_continuous_upsert_in_shuffled_batches_equals_current_state(spark, scratch_dir):
    src = os.path.join(scratch_dir, "in")
    _shuffled_feed_files(spark, src, pieces=4, seed=11)
    root = os.path.join(scratch_dir, "orders")
    plan = jobs.order_upsert_plan(jobs.read_stream(spark, os.path.join(src, "arrival_*.parquet"), FEED_SCHEMA, 1))
    jobs.start_plan(plan, root, available_now=True, compact_every=2).awaitTermination()
    marks = CommitLog(root).commits(spark).where(F.col("item") == "snapshot:orders").count()
    assert marks == 1  # batches 0..3, snapshot written by batch 2
    same(jobs.orders_view(spark, root), orders.order_current_state(spark, small()))
