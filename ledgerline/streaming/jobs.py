"""Streaming jobs over the sales feed and the cell store.

Every job reads its source with a declared schema, keeps any cross-batch state
in Spark's checkpointed state store (msg_id deduplication, running
aggregates), and writes each micro-batch through `foreachBatch` into a commit
log table (`ledgerline.sinks.commit_log`). A batch re-run after a restart finds
its commit and writes nothing, so restarts neither lose nor duplicate rows.

Running aggregates use update mode: each batch writes the new value of every
changed key, and a table's current view is the newest value per key.

Each job is a `StreamPlan` built from any streaming source (`*_plan`
functions); `start_plan` runs it continuously or until the available input is
consumed, and the `*_view` functions read its current table. The
`(spark, data_dir)` functions run a job over a whole table and return the view.
"""

from __future__ import annotations

import os
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from ledgerline.operators import cells as cl
from ledgerline.operators import parse
from ledgerline.operators.aggregate import pivot_map
from ledgerline.operators.latest import latest_by
from ledgerline.operators.rules import Rule, apply_rules, load_rule_set
from ledgerline.plans import feed as feed_plans
from ledgerline.plans import orders as orders_plans
from ledgerline.plans import rules as rules_plans
from ledgerline.plans import sales as sales_plans
from ledgerline.plans import wide_column as wide_column_plans
from ledgerline.plans.orders import PAYLOAD, STATE_COLUMNS
from ledgerline.plans.rules import OUTPUT as RULE_OUTPUT
from ledgerline.plans.rules import above_threshold
from ledgerline.schema import CELLS_SCHEMA, FEED_SCHEMA, TYPED_SCHEMA
from ledgerline.session import new_work_dir
from ledgerline.sinks.commit_log import SNAPSHOT, CommitLog
from ledgerline.sources import tables


def read_stream(spark: SparkSession, path: str, schema: T.StructType,
                max_files_per_trigger: int | None = None) -> DataFrame:
    """A file stream with a declared schema. `path` may be a folder or a glob."""
    r = spark.readStream.schema(schema)
    if max_files_per_trigger:
        r = r.option("maxFilesPerTrigger", max_files_per_trigger)
    return r.parquet(path)


def table_glob(data_dir: str, name: str) -> str:
    """A glob naming exactly one table file, so a single Parquet file can be streamed."""
    return os.path.join(data_dir, f"{name}[.]parquet")


@dataclass
class StreamPlan:
    """A streaming job: the stream, what each micro-batch writes, the output mode,
    and for update-mode outputs their schema and key (used for snapshots)."""

    stream: DataFrame
    outputs: Callable[[DataFrame], dict[str, DataFrame]]
    mode: str = "append"
    keyed: dict[str, tuple[T.StructType, list[str]]] | None = None


def _sink(log: CommitLog, plan: StreamPlan, compact_every: int):
    def write_batch(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        if log.is_committed(spark, batch_id):
            # written before the stop; running the batch once more restores its stream state
            batch.write.format("noop").mode("overwrite").save()
            return
        outs = plan.outputs(batch)
        items = None
        if plan.keyed and compact_every and batch_id > 0 and batch_id % compact_every == 0:
            # this step writes whole views, so later reads start here
            for name, (schema, key) in plan.keyed.items():
                view = log.latest(spark, name, schema, key)
                outs[name] = view.join(outs[name].select(*key), key, "left_anti").unionByName(
                    outs[name].select(*schema.fieldNames()))
            items = spark.createDataFrame([(SNAPSHOT + n,) for n in plan.keyed], "item string")
        # several outputs read the batch once each; cache it between them. Batches
        # of aggregating plans are not cached: Spark fails to cache those, and
        # reading one twice only recomputes it from the versioned state store.
        shared = len(outs) > 1 and not plan.keyed
        if shared:
            batch.persist()
        try:
            log.write(spark, batch_id, outs, items=items)
        finally:
            if shared:
                batch.unpersist()
    return write_batch


def start_plan(plan: StreamPlan, root: str, available_now: bool = False,
               processing_time: str | None = None, name: str | None = None,
               compact_every: int = 100) -> StreamingQuery:
    """Start a job writing into the commit log at `root`, checkpointing beside it.

    `available_now` consumes what is there and stops; otherwise the query runs
    continuously, every `processing_time` (for example "1 minute") if given.
    Restarting with the same `root` resumes where the job stopped. Every
    `compact_every` batches an update-mode table is written whole as a snapshot.
    """
    sink = _sink(CommitLog(root), plan, compact_every)
    w = (plan.stream.writeStream.outputMode(plan.mode).foreachBatch(sink)
         .option("checkpointLocation", os.path.join(root, "_checkpoint")))
    if name:
        w = w.queryName(name)
    if available_now:
        w = w.trigger(availableNow=True)
    elif processing_time:
        w = w.trigger(processingTime=processing_time)
    return w.start()


def _run(plan: StreamPlan, root: str) -> None:
    start_plan(plan, root, available_now=True).awaitTermination()


def _feed_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_stream(spark, table_glob(data_dir, "sales_feed"), FEED_SCHEMA)


def _root(spark: SparkSession, name: str, root: str | None) -> str:
    return root or new_work_dir(spark, name)


# ---------------------------------------------------------------- parse and quarantine

TYPED_OUT = T.StructType([T.StructField("msg_id", T.LongType())] + TYPED_SCHEMA.fields)
QUARANTINE_OUT = T.StructType([
    T.StructField("msg_id", T.LongType()), T.StructField("batch_file", T.StringType()),
    T.StructField("reason", T.StringType()), T.StructField("line", T.StringType())])


def parse_quarantine_plan(feed: DataFrame) -> StreamPlan:
    """Typed and quarantine tables from a feed stream; each msg_id once across batches."""
    return StreamPlan(feed.dropDuplicates(["msg_id"]),
                      lambda b: {"typed": parse.typed_records(b), "quarantine": parse.quarantine(b)})


def start_parse_quarantine(stream: DataFrame, root: str, available_now: bool = False) -> StreamingQuery:
    return start_plan(parse_quarantine_plan(stream), root, available_now)


def typed_view(spark: SparkSession, root: str) -> DataFrame:
    return CommitLog(root).read(spark, "typed", TYPED_OUT).drop("_seq")


def quarantine_view(spark: SparkSession, root: str) -> DataFrame:
    return CommitLog(root).read(spark, "quarantine", QUARANTINE_OUT).drop("_seq")


def stream_parse_quarantine(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Parse arriving messages into typed and quarantine tables; returns the typed table."""
    root = _root(spark, "stream_parse", root)
    _run(parse_quarantine_plan(_feed_stream(spark, data_dir)), root)
    return typed_view(spark, root)


# ---------------------------------------------------------------- order upsert

STATE_SCHEMA = T.StructType(
    [T.StructField("orderID", T.LongType()), T.StructField("msg_id", T.LongType()),
     T.StructField("sent_at", T.TimestampType()), T.StructField("versions", T.LongType())]
    + [f for f in TYPED_SCHEMA.fields if f.name in PAYLOAD])


def order_upsert_plan(feed: DataFrame) -> StreamPlan:
    """Running current state per orderID: newest (sent_at, msg_id) and the version count."""
    typed = parse.typed_records(feed.dropDuplicates(["msg_id"]), keep=("msg_id", "sent_at"))
    state = latest_by(typed, ["orderID"], ["sent_at", "msg_id"], PAYLOAD, count_as="versions")
    return StreamPlan(state.select(*STATE_COLUMNS), lambda b: {"orders": b}, "update",
                      {"orders": (STATE_SCHEMA, ["orderID"])})


def orders_view(spark: SparkSession, root: str) -> DataFrame:
    return CommitLog(root).latest(spark, "orders", STATE_SCHEMA, ["orderID"]).select(*STATE_COLUMNS)


def stream_order_upsert(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Keep the orders table current from the message stream; returns the table."""
    root = _root(spark, "stream_orders", root)
    _run(order_upsert_plan(_feed_stream(spark, data_dir)), root)
    return orders_view(spark, root)


# ---------------------------------------------------------------- rules

def rule_totals_plan(feed: DataFrame, rules: list[Rule]) -> StreamPlan:
    """Records above the threshold with rule totals, and quarantined messages."""
    def outputs(batch: DataFrame) -> dict[str, DataFrame]:
        recs = parse.typed_records(batch)
        return {"totals": apply_rules(above_threshold(recs), rules).select(*RULE_OUTPUT),
                "quarantine": parse.quarantine(batch)}

    return StreamPlan(feed.dropDuplicates(["msg_id"]), outputs)


def stream_rule_totals(spark: SparkSession, data_dir: str, rule_set: str = "sales",
                       root: str | None = None) -> DataFrame:
    """The named rule set on arriving messages; records above the threshold with totals.
    The catalog is read once, when the stream starts."""
    rules = load_rule_set(tables.catalog(spark, data_dir), rule_set).rules
    root = _root(spark, "stream_rules", root)
    _run(rule_totals_plan(_feed_stream(spark, data_dir), rules), root)
    return CommitLog(root).read(spark, "totals", TYPED_OUT).drop("_seq")


# ---------------------------------------------------------------- running sums

GROUPED_SCHEMA = T.StructType([T.StructField(c, T.StringType()) for c in sales_plans.GROUP_KEYS]
                              + [T.StructField("records", T.LongType()),
                                 T.StructField("totalAmount", T.DoubleType())])


def dated_stream(stream: DataFrame, country: str | None = None) -> DataFrame:
    """Dated records with amounts from a stream, each msg_id once across batches."""
    return sales_plans.dated_amounts(stream.dropDuplicates(["msg_id"]), country, deduplicate=False)


def amount_by_year_plan(feed: DataFrame) -> StreamPlan:
    """Running sums of discounted amounts per region, country, item, channel, priority and year."""
    return StreamPlan(sales_plans.grouped_amounts(dated_stream(feed)), lambda b: {"sums": b}, "update",
                      {"sums": (GROUPED_SCHEMA, sales_plans.GROUP_KEYS)})


def amounts_view(spark: SparkSession, root: str) -> DataFrame:
    return CommitLog(root).latest(spark, "sums", GROUPED_SCHEMA, sales_plans.GROUP_KEYS)


def stream_amount_by_year(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Running sums of discounted amounts per region, country, item, channel, priority and year."""
    root = _root(spark, "stream_amounts", root)
    _run(amount_by_year_plan(_feed_stream(spark, data_dir)), root)
    return amounts_view(spark, root)


ITEM_SUMS_SCHEMA = T.StructType([T.StructField(c, T.StringType()) for c in sales_plans.PIVOT_KEYS + ["itemType"]]
                                + [T.StructField("amount", T.DoubleType())])
ITEM_KEYS = sales_plans.PIVOT_KEYS + ["itemType"]


def item_pivot_plan(feed: DataFrame, country: str | None = sales_plans.FOCUS_COUNTRY) -> StreamPlan:
    """Running per-item sums of one country (all when None); the pivot is built when read."""
    sums = dated_stream(feed, country).groupBy(*ITEM_KEYS).agg(F.sum("amount").alias("amount"))
    return StreamPlan(sums, lambda b: {"item_sums": b}, "update", {"item_sums": (ITEM_SUMS_SCHEMA, ITEM_KEYS)})


def item_pivot_view(spark: SparkSession, root: str) -> DataFrame:
    current = CommitLog(root).latest(spark, "item_sums", ITEM_SUMS_SCHEMA, ITEM_KEYS)
    return pivot_map(current, sales_plans.PIVOT_KEYS, "itemType", "amount", out="amounts")


def stream_item_pivot(spark: SparkSession, data_dir: str, country: str = sales_plans.FOCUS_COUNTRY,
                      root: str | None = None) -> DataFrame:
    """One country's item pivot kept current: the stream maintains per-item sums,
    the pivot is built from their current values when read."""
    root = _root(spark, "stream_pivot", root)
    _run(item_pivot_plan(_feed_stream(spark, data_dir), country), root)
    return item_pivot_view(spark, root)


HOURLY_SCHEMA = T.StructType([
    T.StructField("window_start", T.TimestampType()), T.StructField("window_end", T.TimestampType()),
    T.StructField("records", T.LongType()), T.StructField("totalAmount", T.DoubleType())])


def hourly_amounts(stream: DataFrame, watermark: str = "2 days") -> DataFrame:
    """Hourly sums by send time. An hour closes once the watermark passes it;
    messages arriving after that are dropped, and copies inside the watermark count once."""
    w = stream.withWatermark("sent_at", watermark).dropDuplicatesWithinWatermark(["msg_id"])
    raw = parse.raw_records(w, keep=("msg_id", "sent_at"))
    amounts = sales_plans.with_amount(raw)
    g = amounts.groupBy(F.window("sent_at", "1 hour")).agg(
        F.count(F.lit(1)).alias("records"), F.sum("amount").alias("totalAmount"))
    return g.select(F.col("window.start").alias("window_start"), F.col("window.end").alias("window_end"),
                    "records", "totalAmount")


def hourly_plan(feed: DataFrame, watermark: str = "2 days") -> StreamPlan:
    return StreamPlan(hourly_amounts(feed, watermark), lambda b: {"hours": b})


def stream_hourly_amount_watermark(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Hourly discounted amounts by send time with a two-day watermark (closed hours only)."""
    root = _root(spark, "stream_hourly", root)
    _run(hourly_plan(_feed_stream(spark, data_dir)), root)
    return CommitLog(root).read(spark, "hours", HOURLY_SCHEMA).drop("_seq")


# ---------------------------------------------------------------- alerts

LATE_SCHEMA = T.StructType([
    T.StructField("msg_id", T.LongType()), T.StructField("orderID", T.LongType()),
    T.StructField("order_date", T.DateType()), T.StructField("sent_at", T.TimestampType()),
    T.StructField("days_late", T.IntegerType())])


def late_alerts_plan(feed: DataFrame, days: int = feed_plans.DEFAULT_LATE_DAYS) -> StreamPlan:
    """An alert per message sent more than `days` after its order date, once per msg_id."""
    typed = parse.typed_records(feed.dropDuplicates(["msg_id"]), keep=("msg_id", "sent_at"))
    alerts = feed_plans.late(typed, days).select(*LATE_SCHEMA.fieldNames())
    return StreamPlan(alerts, lambda b: {"alerts": b})


def stream_late_message_alerts(spark: SparkSession, data_dir: str, days: int = feed_plans.DEFAULT_LATE_DAYS,
                               root: str | None = None) -> DataFrame:
    """An alert per arriving message sent more than `days` after its order date, once per msg_id."""
    root = _root(spark, "stream_late", root)
    _run(late_alerts_plan(_feed_stream(spark, data_dir), days), root)
    return CommitLog(root).read(spark, "alerts", LATE_SCHEMA).drop("_seq")


# ---------------------------------------------------------------- cells

CELL_STATE_SCHEMA = T.StructType([
    T.StructField("row_key", T.StringType()), T.StructField("family", T.StringType()),
    T.StructField("qualifier", T.StringType()),
    T.StructField("_put", T.StructType([T.StructField("version", T.LongType()),
                                        T.StructField("intact", T.BooleanType()),
                                        T.StructField("value", T.BinaryType())])),
    T.StructField("deleted_at", T.LongType()), T.StructField("has_put", T.BooleanType()),
    T.StructField("last_version", T.LongType())])


def cells_latest_plan(cells: DataFrame) -> StreamPlan:
    """Per-cell state (two maxima, so arrival order does not matter), keyed by the
    row key's hex text."""
    keyed = cells.withColumn("row_key", F.lower(F.hex("row_key")))
    return StreamPlan(cl.cell_state(keyed), lambda b: {"cells": b}, "update", {"cells": (CELL_STATE_SCHEMA, cl.CELL)})


def cells_view(spark: SparkSession, root: str) -> DataFrame:
    st = CommitLog(root).latest(spark, "cells", CELL_STATE_SCHEMA, cl.CELL)
    return st.where(cl.is_live()).select(
        F.col("row_key").alias("row_key_hex"), "family", "qualifier",
        F.col("_put.version").alias("version"), F.lower(F.hex("_put.value")).alias("value_hex"))


def stream_cells_latest(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Live cell values maintained from the stream of cell writes and deletes."""
    root = _root(spark, "stream_cells", root)
    _run(cells_latest_plan(read_stream(spark, table_glob(data_dir, "order_cells"), CELLS_SCHEMA)), root)
    return cells_view(spark, root)


# ---------------------------------------------------------------- file audit

MSG_STATS_SCHEMA = T.StructType([
    T.StructField("batch_file", T.StringType()), T.StructField("msg_id", T.LongType()),
    T.StructField("n", T.LongType()), T.StructField("bad", T.BooleanType()),
    T.StructField("first", T.TimestampType()), T.StructField("last", T.TimestampType())])


def file_audit_plan(feed: DataFrame) -> StreamPlan:
    """Per-message delivery counts and verdicts; the per-file view sums them when read."""
    return StreamPlan(feed_plans.message_stats(feed), lambda b: {"messages": b}, "update",
                      {"messages": (MSG_STATS_SCHEMA, ["batch_file", "msg_id"])})


def file_audit_view(spark: SparkSession, root: str) -> DataFrame:
    current = CommitLog(root).latest(spark, "messages", MSG_STATS_SCHEMA, ["batch_file", "msg_id"])
    return feed_plans.file_totals(current)


def stream_file_audit(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Per-file delivery, repeat and reject counts kept current as messages arrive."""
    root = _root(spark, "stream_audit", root)
    _run(file_audit_plan(_feed_stream(spark, data_dir)), root)
    return file_audit_view(spark, root)


# ---------------------------------------------------------------- DuckDB restatements
# Once the whole table has arrived, each stream's table equals a batch result.

STREAM_PARSE_QUARANTINE_SQL = feed_plans.FEED_PARSE_TYPED_SQL
STREAM_ORDER_UPSERT_SQL = orders_plans.ORDER_CURRENT_STATE_SQL
STREAM_RULE_TOTALS_SQL = rules_plans.SALES_RULE_TOTALS_SQL
STREAM_AMOUNT_BY_YEAR_SQL = sales_plans.GROUPED_AMOUNT_ALL_COUNTRIES_SQL
STREAM_LATE_MESSAGE_ALERTS_SQL = feed_plans.LATE_MESSAGES_SQL
STREAM_CELLS_LATEST_SQL = wide_column_plans.WIDE_COLUMN_LATEST_CELLS_SQL
STREAM_FILE_AUDIT_SQL = feed_plans.FEED_FILE_AUDIT_SQL

# Run over a whole table in one batch, every hour that the final watermark
# (newest send time minus two days) has passed is emitted, with each message once.
STREAM_HOURLY_AMOUNT_WATERMARK_SQL = sales_plans.RECORDS_SQL + """
SELECT window_start, window_start + INTERVAL 1 HOUR AS window_end, count(*) AS records,
       sum(amount) AS totalAmount
FROM (SELECT date_trunc('hour', sent_at) AS window_start, amount FROM amounts) a
WHERE window_start + INTERVAL 1 HOUR <= (SELECT max(sent_at) FROM sales_feed) - INTERVAL 2 DAY
GROUP BY window_start
"""

