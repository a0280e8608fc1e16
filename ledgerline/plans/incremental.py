"""Incremental loads of delivered files, restartable at any point.

Each run takes the files not yet recorded as done, processes them in one step
and commits that step together with the list of its files (see
`ledgerline.sinks.commit_log`). A run that stops before its commit leaves
nothing visible and its files are taken again by the next run; a file is
never loaded twice. Copies of a message are identical rows of one file, so
deduplicating within a step is enough.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerline.operators import parse
from ledgerline.operators.latest import latest_by
from ledgerline.plans.orders import PAYLOAD
from ledgerline.plans.records_sql import RECORDS_SQL
from ledgerline.schema import TYPED_SCHEMA
from ledgerline.session import new_work_dir
from ledgerline.sinks.commit_log import CommitLog
from ledgerline.sources import tables

LOADED_SCHEMA = T.StructType(
    [T.StructField("msg_id", T.LongType()), T.StructField("batch_file", T.StringType())] + TYPED_SCHEMA.fields)
QUARANTINE_SCHEMA = T.StructType([
    T.StructField("msg_id", T.LongType()), T.StructField("batch_file", T.StringType()),
    T.StructField("reason", T.StringType()), T.StructField("line", T.StringType())])
ORDERS_SCHEMA = T.StructType(
    [T.StructField("orderID", T.LongType()), T.StructField("msg_id", T.LongType()),
     T.StructField("sent_at", T.TimestampType())]
    + [f for f in TYPED_SCHEMA.fields if f.name in PAYLOAD])


def pending_files(spark: SparkSession, feed: DataFrame, log: CommitLog,
                  max_files: int | None = None) -> DataFrame | None:
    """The files of the next step: not yet committed, the first `max_files` in
    name order (all when None). None when nothing is pending.

    The list stays distributed (a feed can hold far more files than a driver
    should hold names). It is written once to the shared folder and read back,
    so the rows loaded and the files recorded come from the same list even if
    new files land while the step runs.
    """
    done = log.items(spark).select(F.col("item").alias("batch_file"))
    todo = feed.select("batch_file").distinct().join(done, "batch_file", "left_anti")
    if max_files is not None:
        todo = todo.orderBy("batch_file").limit(max_files)
    path = os.path.join(log.root, "_pending", uuid.uuid4().hex)
    todo.write.mode("errorifexists").parquet(path)
    chosen = spark.read.schema("batch_file string").parquet(path)
    return None if chosen.isEmpty() else chosen


class FeedLoader:
    """Loads delivered files into a typed sales table and a quarantine table."""

    def __init__(self, root: str):
        self.log = CommitLog(root)

    def run(self, spark: SparkSession, feed: DataFrame, max_files: int | None = None) -> bool:
        """Load the next pending files; False when there was nothing to load."""
        chosen = pending_files(spark, feed, self.log, max_files)
        if chosen is None:
            return False
        part = feed.join(chosen, "batch_file", "left_semi")
        typed = parse.typed_records(parse.delivered_once(part), keep=("msg_id", "batch_file"))
        bad = parse.distinct_messages(parse.quarantine(part))
        self.log.write(spark, self.log.last_seq(spark) + 1, {"sales": typed, "quarantine": bad}, items=chosen)
        return True

    def run_all(self, spark: SparkSession, feed: DataFrame, max_files: int | None = None) -> None:
        while self.run(spark, feed, max_files):
            pass

    def replay(self, spark: SparkSession) -> None:
        """Move the quarantined messages that load with quoted fields honoured to the sales table.

        They enter the one and leave the other with the same commit, so a run that stops
        halfway changes nothing, and a repeated run finds nothing left to move."""
        keep = ("msg_id", "batch_file")
        recovered = parse.distinct_messages(parse.replayed_records(self.quarantine(spark), keep=keep))
        self.log.write(spark, self.log.last_seq(spark) + 1, {"replayed": recovered})

    def replayed(self, spark: SparkSession) -> DataFrame:
        """Sales that were quarantined at first."""
        return self.log.read(spark, "replayed", LOADED_SCHEMA).drop("_seq")

    def sales(self, spark: SparkSession) -> DataFrame:
        return self.log.read(spark, "sales", LOADED_SCHEMA).drop("_seq").unionByName(self.replayed(spark))

    def quarantine(self, spark: SparkSession) -> DataFrame:
        rejected = self.log.read(spark, "quarantine", QUARANTINE_SCHEMA).drop("_seq")
        return rejected.join(self.replayed(spark).select("msg_id"), "msg_id", "left_anti")


def feed_load_incremental(spark: SparkSession, data_dir: str, store_dir: str | None = None,
                          max_files: int | None = None) -> DataFrame:
    """Load every not-yet-loaded file of the feed into the sales and quarantine
    tables under `store_dir` (a fresh folder by default) and return the sales table."""
    loader = FeedLoader(store_dir or new_work_dir(spark, "feed_load"))
    loader.run_all(spark, tables.feed(spark, data_dir), max_files)
    return loader.sales(spark)


def quarantine_replay(spark: SparkSession, data_dir: str, store_dir: str | None = None) -> DataFrame:
    """Load the feed into the store under `store_dir` (a fresh folder by default), read its
    quarantined lines again with quoted fields honoured, and return the sales this recovered."""
    loader = FeedLoader(store_dir or new_work_dir(spark, "feed_replay"))
    loader.run_all(spark, tables.feed(spark, data_dir))
    loader.replay(spark)
    return loader.replayed(spark).drop("batch_file")


class OrderMerger:
    """Keeps an orders table keyed by orderID current, file step by file step.

    Upsert keeps the version with the larger (sent_at, msg_id). That is a
    maximum, so merging several files in one step equals merging them one by
    one in name order, and merging a file again changes nothing.

    The table is log-structured: a step appends only its own winners per
    orderID, so its cost follows the step's input, not the table. Reads take
    the largest version per orderID since the newest snapshot; every
    `compact_every` steps the current view is written as a snapshot.
    """

    def __init__(self, root: str, compact_every: int = 20):
        self.log = CommitLog(root)
        self.compact_every = compact_every

    def current(self, spark: SparkSession) -> DataFrame:
        return self.log.latest(spark, "orders", ORDERS_SCHEMA, ["orderID"], ["sent_at", "msg_id"])

    def quarantine(self, spark: SparkSession) -> DataFrame:
        """Lines of the merged files that are no typed records, with the reason."""
        return self.log.read(spark, "quarantine", QUARANTINE_SCHEMA).drop("_seq")

    def run(self, spark: SparkSession, feed: DataFrame, max_files: int | None = None) -> bool:
        """Merge the next pending files; False when there was nothing to merge."""
        chosen = pending_files(spark, feed, self.log, max_files)
        if chosen is None:
            return False
        part = feed.join(chosen, "batch_file", "left_semi")
        typed = parse.typed_records(part, keep=("msg_id", "sent_at"))
        winners = latest_by(typed.select("orderID", "msg_id", "sent_at", *PAYLOAD),
                            ["orderID"], ["sent_at", "msg_id"], PAYLOAD)
        seq = self.log.last_seq(spark) + 1
        outputs = {"orders": winners.select(*ORDERS_SCHEMA.fieldNames()),
                   "quarantine": parse.distinct_messages(parse.quarantine(part))}
        self.log.write(spark, seq, outputs, items=chosen)
        if self.compact_every and (seq + 1) % self.compact_every == 0:
            self.log.compact(spark, "orders", ORDERS_SCHEMA, ["orderID"], ["sent_at", "msg_id"])
        return True

    def run_all(self, spark: SparkSession, feed: DataFrame, max_files: int | None = None) -> None:
        while self.run(spark, feed, max_files):
            pass


def order_merge_incremental(spark: SparkSession, data_dir: str, store_dir: str | None = None,
                            max_files: int | None = None) -> DataFrame:
    """Merge every unmerged file of the feed into the orders table under
    `store_dir` (a fresh folder by default) and return the table."""
    merger = OrderMerger(store_dir or new_work_dir(spark, "order_merge"))
    merger.run_all(spark, tables.feed(spark, data_dir), max_files)
    return merger.current(spark)


def export_changed_rows(spark: SparkSession, cells_path: str, output_dir: str, state_dir: str) -> int:
    """Export the row keys written since the last export as text lines, and record the newest
    version for the next run. Returns the version recorded.

    Each line replaces its row key's line in earlier exports; one without cells removes it (see
    `wide_column.export_changes`). The version is read before the lines and recorded after they
    are written, so a run that stops, or cells that arrive meanwhile, lose no change. Every attempt
    writes a new folder, `since=<version>-<id>`; the ones to read are those that
    `exported_folders` lists."""
    from ledgerline.plans.wide_column import export_changes

    log = CommitLog(state_dir)
    version = F.substring_index("item", " ", 1).cast("long")
    marks = log.items(spark).agg(F.max(version).alias("v")).first()
    since = -1 if marks is None or marks["v"] is None else int(marks["v"])
    cells = tables.read_cells(spark, cells_path)
    newest = cells.agg(F.max("version").alias("v")).first()["v"]
    if newest is None or newest <= since:
        return since
    text = export_changes(cells, since).select("line")
    folder = f"since={since}-{uuid.uuid4().hex}"
    text.write.mode("errorifexists").text(os.path.join(output_dir, folder))
    log.write(spark, log.last_seq(spark) + 1, {}, items=spark.createDataFrame([(f"{newest} {folder}",)], "item string"))
    return int(newest)


def exported_folders(spark: SparkSession, state_dir: str) -> list[str]:
    """Folders of the completed exports, in order."""
    rows = CommitLog(state_dir).items(spark).orderBy("seq").collect()
    return [r["item"].partition(" ")[2] for r in rows]

# ---------------------------------------------------------------- DuckDB restatements
# After every file is loaded, the tables equal the batch results.

FEED_LOAD_INCREMENTAL_SQL = RECORDS_SQL + """
SELECT msg_id, batch_file, region, country, itemType, salesChannel, orderPriority, orderDate, orderID,
       shipDate, unitsSold, unitPrice, unitCost, totalRevenue, totalCost, totalProfit, total
FROM typed
"""

ORDER_MERGE_INCREMENTAL_SQL = RECORDS_SQL + """
SELECT orderID, msg_id, sent_at, region, country, itemType, salesChannel, orderPriority,
       orderDate, shipDate, unitsSold, unitPrice, unitCost, totalRevenue, totalCost, totalProfit
FROM current_state
"""
