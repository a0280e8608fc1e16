"""The command line lists and runs jobs."""

import os
import subprocess
import sys

from ledgerline.jobs import JOBS
from ledgerline.sources import tables

ROOT = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))


def test_list_names_every_job():
    out = subprocess.run([sys.executable, "-m", "ledgerline", "list"], cwd=ROOT, capture_output=True,
                         text=True, check=True).stdout.split()
    assert out == sorted(JOBS)


def test_run_writes_csv(spark, scratch_dir):
    data = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    target = os.path.join(scratch_dir, "pivot")
    subprocess.run([sys.executable, "-m", "ledgerline", "run", "sales_item_pivot", data, target,
                    "--format", "csv", "--master", "local[2]"], cwd=ROOT, check=True,
                   capture_output=True, timeout=600)
    back = spark.read.option("header", "true").csv(target)
    assert back.columns == ["region", "country", "salesChannel", "orderPriority", "amounts"]
    assert back.count() == JOBS["sales_item_pivot"](spark, data).count()


def test_stream_command_consumes_available_input(spark, scratch_dir):
    from ledgerline.streaming import jobs

    data = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    root = os.path.join(scratch_dir, "state")
    subprocess.run([sys.executable, "-m", "ledgerline", "stream", "order_upsert",
                    os.path.join(data, "sales_feed[.]parquet"), root, "--available-now", "--master", "local[2]"],
                   cwd=ROOT, check=True, capture_output=True, timeout=600)
    assert jobs.orders_view(spark, root).count() == JOBS["order_current_state"](spark, data).count()


def test_file_jobs_run_on_text_files(spark, scratch_dir):
    data = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    text, shared = os.path.join(scratch_dir, "text"), os.path.join(scratch_dir, "shared")
    # one line per message: text files have no ids to tell repeated messages by
    feed = tables.feed(spark, data).distinct().where("line is not null")
    feed.select("line").write.text(text)
    env = os.environ | {"PYSPARK_SUBMIT_ARGS": f"--conf spark.checkpoint.dir={shared} pyspark-shell"}

    def run(job, *more):
        out, bad = os.path.join(scratch_dir, job), os.path.join(scratch_dir, f"{job}-bad")
        subprocess.run([sys.executable, "-m", "ledgerline", job, text, *more, out, bad, "--text", "--master", "local[2]"],
                       cwd=ROOT, check=True, capture_output=True, timeout=600, env=env)
        assert spark.read.parquet(bad).count() > 0
        return out

    catalog = tables.table_path(data, "rule_catalog")
    assert spark.read.parquet(run("totals", catalog)).count() == JOBS["sales_rule_totals"](spark, data).count()
    for job, query in (("pivot", "sales_item_pivot"), ("measures", "sales_measure_history")):
        assert spark.read.option("header", "true").csv(run(job)).count() == JOBS[query](spark, data).count()
