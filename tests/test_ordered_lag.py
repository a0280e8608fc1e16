"""The lag over runs equals a plain window lag, also for one hot group, cached input and
extra columns."""

import os
import random

from pyspark.sql import Window
from pyspark.sql import functions as F

from ledgerline.operators.window import lag_previous
from ledgerline.plans import sales
from ledgerline.sources import tables
from tests.conftest import data_root


def window_lag(df, partition, order, value, out):
    return df.withColumn(out, F.lag(value).over(Window.partitionBy(*partition).orderBy(*order)))


def rows(df):
    return sorted(tuple(str(x) for x in r) for r in df.collect())


def test_hot_group_in_many_runs(spark):
    # made-up rows: nine in ten fall in one group
    rnd = random.Random(5)
    data = []
    for i in range(3000):
        g = "hot" if i % 10 else f"g{rnd.randint(0, 30)}"
        data.append((g, "2020", rnd.choice(["Online", "Offline", ""]), [float(rnd.randint(0, 40)), float(rnd.randint(0, 3))]))
    data += data[:200] + [(None, "2020", "Online", [1.0, 2.0])]  # repeated rows, a NULL group key
    df = spark.createDataFrame(data, "g string, y string, ch string, m array<double>")
    runs = [F.col("ch"), F.floor(F.get("m", F.lit(0)) / 7)]
    got = lag_previous(df, ["g", "y"], runs, ["ch", "m"], "m", "pre")
    assert rows(got) == rows(window_lag(df, ["g", "y"], ["ch", "m"], "m", "pre"))
    assert rows(got.limit(0)) == rows(lag_previous(df.limit(0), ["g", "y"], runs, ["ch", "m"], "m", "pre"))


def test_measure_history_equals_one_window(spark):
    feed = tables.read_feed(spark, os.path.join(data_root(), "sf0.1", "sales_feed.parquet"))
    records = sales.measure_records(feed).withColumn("extra", F.length("country")).cache()
    order = ["salesChannel", "orderPriority", "measures"]
    want = window_lag(records, sales.HISTORY_PARTITION, order, "measures", "pre_measures")
    got = sales.measure_history(records)
    assert got.count() == want.count()
    assert got.exceptAll(want).isEmpty()
    records.unpersist()


def test_measure_history_reads_its_input_once(spark):
    df = sales.sales_measure_history(spark, os.path.join(data_root(), "sf0.001"))
    df.collect()
    plan = df._jdf.queryExecution().executedPlan().toString().partition("Initial Plan")[0]
    assert plan.count("Scan parquet") == 1 and "ReusedExchange" in plan
