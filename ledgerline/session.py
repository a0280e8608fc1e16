"""Session settings the jobs rely on, and the shared work folder for job state."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import SparkSession

# Settings every job expects. ANSI mode makes strict conversions raise instead of
# silently producing NULL; adaptive execution coalesces small shuffle partitions
# and splits skewed ones at run time. Streaming state (msg_id deduplication,
# running aggregates) lives in RocksDB, on local disk with changelog
# checkpoints, so it can outgrow executor memory.
JOB_CONF = {
    "spark.sql.ansi.enabled": "true",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def build_session(master: str | None = None, app_name: str = "ledgerline",
                  shuffle_partitions: int | None = None, extra: dict[str, str] | None = None) -> SparkSession:
    """A session with the job settings. On a cluster leave `master` unset."""
    b = SparkSession.builder.appName(app_name)
    if master:
        b = b.master(master)
    conf = dict(JOB_CONF)
    conf["spark.ui.enabled"] = "false"
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for k, v in conf.items():
        b = b.config(k, v)
    return b.getOrCreate()


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared folder for job state, as `spark.checkpoint.dir` names it."""
    base = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not base:
        raise ValueError("set spark.checkpoint.dir to a folder that the driver and all executors share")
    return base


def new_work_dir(spark: SparkSession, name: str) -> str:
    """A fresh, never-used folder for one run of job `name` under the shared folder."""
    return os.path.join(shared_dir(spark), f"{name}-{uuid.uuid4().hex}")
