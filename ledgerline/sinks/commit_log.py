"""Append-only Parquet tables with commit markers, for restartable jobs.

A job step with sequence number `seq` writes each of its outputs to a fresh
folder `<root>/<output>/part=<seq>-<random>`, then records the step by writing
`<root>/_commits/seq=<seq>` (the part id plus any bookkeeping rows, such as
the files the step consumed). Readers see only committed parts. So:

- a step that dies before its commit leaves data nobody reads, and is redone;
- a step replayed after its commit (a streaming batch re-run after a restart)
  finds its marker and writes nothing;
- nothing is ever deleted or overwritten.

This is the usual write-then-commit protocol of file-based table formats,
reduced to what these jobs need: appends and per-key latest views.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

COMMITS = "_commits"
# bookkeeping item marking a step whose output is a full snapshot of a keyed table
SNAPSHOT = "snapshot:"
COMMIT_SCHEMA = T.StructType([
    T.StructField("seq", T.LongType()),
    T.StructField("part", T.StringType()),
    T.StructField("item", T.StringType()),
])


def _fs_glob(spark: SparkSession, pattern: str) -> list[str]:
    """Paths that match a pattern in the store the pattern names."""
    jvm = spark.sparkContext._jvm
    conf = spark._jsparkSession.sessionState().newHadoopConf()
    p = jvm.org.apache.hadoop.fs.Path(pattern)
    return [f.getPath().toString() for f in p.getFileSystem(conf).globStatus(p) or []]


def _fs_exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    conf = spark._jsparkSession.sessionState().newHadoopConf()
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(conf).exists(p)


class CommitLog:
    """A folder of committed job steps and their outputs."""

    def __init__(self, root: str):
        self.root = root

    def _markers(self, spark: SparkSession, seq: str = "*") -> list[str]:
        """Folders of finished commit markers; a marker whose write was cut short has
        no _SUCCESS file and is passed over."""
        done = _fs_glob(spark, os.path.join(self.root, COMMITS, f"{seq}-*", "_SUCCESS"))
        return [os.path.dirname(p) for p in done]

    def is_committed(self, spark: SparkSession, seq: int) -> bool:
        return bool(self._markers(spark, f"{seq:012d}"))

    def write(self, spark: SparkSession, seq: int, outputs: dict[str, DataFrame],
              items: DataFrame | None = None) -> bool:
        """Write one step's outputs and commit it. Returns False when `seq` was
        already committed (a replay), in which case nothing is written.

        `items` is a one-column DataFrame of bookkeeping values (for example the
        files this step loaded) stored with the commit marker.
        """
        if self.is_committed(spark, seq):
            return False
        part = f"{seq:012d}-{uuid.uuid4().hex}"
        for name, df in outputs.items():
            df.write.mode("errorifexists").parquet(os.path.join(self.root, name, f"part={part}"))
        if items is None:
            marker = spark.createDataFrame([(seq, part, None)], COMMIT_SCHEMA)
        else:
            marker = items.select(F.lit(seq).cast("long").alias("seq"), F.lit(part).alias("part"),
                                  F.col(items.columns[0]).cast("string").alias("item"))
            marker = marker.unionByName(spark.createDataFrame([(seq, part, None)], COMMIT_SCHEMA))
        # each attempt has a marker folder of its own, so one that stopped halfway is no obstacle
        marker.write.mode("errorifexists").parquet(os.path.join(self.root, COMMITS, part))
        return True

    def commits(self, spark: SparkSession) -> DataFrame:
        """Committed steps: seq, part, item (one row per bookkeeping item, plus one with NULL)."""
        markers = self._markers(spark)
        if not markers:
            return spark.createDataFrame([], COMMIT_SCHEMA)
        return spark.read.schema(COMMIT_SCHEMA).parquet(*markers)

    def last_seq(self, spark: SparkSession) -> int:
        row = self.commits(spark).agg(F.max("seq").alias("s")).first()
        return -1 if row is None or row["s"] is None else int(row["s"])

    def read(self, spark: SparkSession, name: str, schema: T.StructType) -> DataFrame:
        """Committed rows of one output, with the step's `_seq`."""
        path = os.path.join(self.root, name)
        full = T.StructType(schema.fields + [T.StructField("part", T.StringType())])
        if not _fs_exists(spark, path):
            return spark.createDataFrame([], schema).withColumn("_seq", F.lit(None).cast("long"))
        data = spark.read.schema(full).option("basePath", path).parquet(path)
        parts = self.commits(spark).select("seq", "part").distinct()
        # one row per committed step: adaptive execution broadcasts it while it
        # is small and falls back to a shuffle join if a long-lived log outgrows that
        return data.join(parts, "part").select(*schema.fieldNames(), F.col("seq").alias("_seq"))

    def items(self, spark: SparkSession) -> DataFrame:
        """Bookkeeping items of every committed step (snapshot marks excluded)."""
        c = self.commits(spark)
        return c.where(F.col("item").isNotNull() & ~F.col("item").startswith(SNAPSHOT)).select("seq", "item")

    def latest(self, spark: SparkSession, name: str, schema: T.StructType, key: list[str],
               order: list[str] | None = None) -> DataFrame:
        """Current view of a keyed output: per key, the row with the largest
        `order` tuple (default: the newest step), reading only the newest
        snapshot of `name` and the steps after it."""
        from ledgerline.operators.latest import latest_by

        rows = self.read(spark, name, schema)
        snaps = (self.commits(spark).where(F.col("item") == F.lit(SNAPSHOT + name))
                 .agg(F.max("seq").alias("s")).first())
        if snaps is not None and snaps["s"] is not None:
            rows = rows.where(F.col("_seq") >= F.lit(int(snaps["s"])))
        payload = [c for c in schema.fieldNames() if c not in key and c not in (order or [])]
        return latest_by(rows, key, (order or []) + ["_seq"], payload).select(*schema.fieldNames())

    def compact(self, spark: SparkSession, name: str, schema: T.StructType, key: list[str],
                order: list[str] | None = None) -> int:
        """Write the current view of `name` as a snapshot step, so later reads
        skip everything before it. Earlier steps stay on disk untouched.
        Returns the snapshot's sequence number."""
        view = self.latest(spark, name, schema, key, order)
        seq = self.last_seq(spark) + 1
        mark = spark.createDataFrame([(SNAPSHOT + name,)], "item string")
        self.write(spark, seq, {name: view}, items=mark)
        return seq
