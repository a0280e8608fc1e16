"""File-to-file jobs write what their queries return, and read back exactly."""

import os

from pyspark.sql import functions as F

from ledgerline.operators import parse
from ledgerline.plans import rules, sales
from ledgerline.sources import tables
from tests.compare import assert_rows_equal, spark_rows
from tests.conftest import data_root


def small():
    return os.path.join(data_root(), "sf0.001")


def test_pivot_job_writes_pivot_then_history(spark, scratch_dir):
    out = os.path.join(scratch_dir, "pivot")
    items = sales.run_pivot_job(spark, tables.table_path(small(), "sales_feed"), out,
                                os.path.join(scratch_dir, "q"))
    csv = spark.read.option("header", "true").csv(out)
    assert csv.columns == sales.PIVOT_KEYS + items
    pivot = sales.sales_item_pivot(spark, small())
    assert csv.count() == pivot.count()
    history = spark.read.option("header", "true").csv(os.path.join(out, "pre-data"))
    assert history.count() == sales.sales_amount_history(spark, small()).count()
    expected = pivot.select(*sales.PIVOT_KEYS, *[F.try_element_at("amounts", F.lit(i)).alias(i) for i in items])
    got = csv.select(*sales.PIVOT_KEYS, *[F.col(f"`{i}`").cast("double").alias(i) for i in items])
    assert_rows_equal(spark_rows(got), spark_rows(expected))


def test_measure_history_job_round_trips_arrays(spark, scratch_dir):
    out = os.path.join(scratch_dir, "measures")
    sales.run_measure_history_job(spark, tables.table_path(small(), "sales_feed"), out,
                                  os.path.join(scratch_dir, "q"))
    back = spark.read.option("header", "true").csv(out).select(
        "region", "country", "itemType", "salesChannel", "orderPriority", "orderDate",
        F.from_json("measures", "array<double>").alias("measures"),
        F.from_json("pre_measures", "array<double>").alias("pre_measures"))
    assert_rows_equal(spark_rows(back), spark_rows(sales.sales_measure_history(spark, small())))
    bad = spark.read.parquet(os.path.join(scratch_dir, "q"))
    assert {r[0] for r in bad.select("reason").distinct().collect()} <= {"fields", "undated", "number"}
    # every message is used, of another country, or quarantined once
    feed = tables.feed(spark, small())
    raw = parse.raw_records(feed, keep=("msg_id",))
    mine = raw.where(F.col("country") == sales.FOCUS_COUNTRY).select("msg_id").distinct().count()
    short = feed.select("msg_id").distinct().count() - raw.select("msg_id").distinct().count()
    assert bad.count() == bad.select("msg_id").distinct().count()
    assert sales.sales_measure_history(spark, small()).count() + bad.count() == mine + short
    feed_rows = tables.feed(spark, small())
    from ledgerline.operators.parse import raw_records
    from ledgerline.functions.text import all_decimal_text
    india = raw_records(feed_rows, keep=("msg_id",)).where(F.col("country") == "India")
    want = india.where(~all_decimal_text([F.col(m) for m in sales.MEASURES])).select("msg_id").distinct().count()
    assert bad.where("reason = 'number'").count() == want


def test_text_files_load_like_the_feed(spark, scratch_dir):
    from ledgerline.operators import parse

    # the feed's lines written as headerless text files, one record per line
    f = tables.read_feed(spark, tables.table_path(small(), "sales_feed")).where(F.col("line").isNotNull())
    lines = f.select("line").distinct()
    text_dir = os.path.join(scratch_dir, "text")
    lines.write.text(text_dir)
    from_text = parse.typed_records(tables.read_sales_text(spark, text_dir)).drop("msg_id")
    from_feed = parse.typed_records(lines.withColumn("msg_id", F.lit(0))
                                    .withColumn("batch_file", F.lit("x"))
                                    .withColumn("sent_at", F.lit(None).cast("timestamp"))).drop("msg_id")
    assert_rows_equal(spark_rows(from_text), spark_rows(from_feed))


def test_batch_load_writes_typed_and_quarantine(spark, scratch_dir):
    from ledgerline.plans import feed

    typed_out, bad_out = os.path.join(scratch_dir, "typed"), os.path.join(scratch_dir, "bad")
    raw_out, raw_bad = os.path.join(scratch_dir, "raw"), os.path.join(scratch_dir, "raw_bad")
    feed.load_feed(spark, tables.table_path(small(), "sales_feed"), typed_out, bad_out, raw_out, raw_bad)
    assert_rows_equal(spark_rows(spark.read.parquet(raw_out)), spark_rows(feed.feed_parse_raw(spark, small())))
    raw_rejected = spark.read.parquet(raw_bad).select("msg_id").distinct().count()
    all_ids = tables.feed(spark, small()).select("msg_id").distinct().count()
    assert raw_rejected + spark.read.parquet(raw_out).count() == all_ids
    assert_rows_equal(spark_rows(spark.read.parquet(typed_out).drop("batch_file", "sent_at")),
                      spark_rows(feed.feed_parse_typed(spark, small())))
    assert_rows_equal(spark_rows(spark.read.parquet(bad_out)), spark_rows(feed.feed_line_quarantine(spark, small())))
