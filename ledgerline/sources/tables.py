"""Readers for the Parquet tables the jobs consume."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.schema import CATALOG_SCHEMA, CELLS_SCHEMA, FEED_SCHEMA
from ledgerline.session import new_work_dir


def table_path(data_dir: str, name: str) -> str:
    """Location of table `name` inside a data folder holding `<name>.parquet`."""
    return os.path.join(data_dir, f"{name}.parquet")


def _read(spark: SparkSession, path: str, schema) -> DataFrame:
    # A declared schema: no inference pass over the files, and a table whose
    # columns drift fails at read time instead of producing wrong types.
    return spark.read.schema(schema).parquet(path).select(*[f.name for f in schema.fields])


def read_feed(spark: SparkSession, path: str) -> DataFrame:
    """Delivered sales messages: msg_id, batch_file, sent_at, line."""
    return _read(spark, path, FEED_SCHEMA)


def read_cells(spark: SparkSession, path: str) -> DataFrame:
    """Wide-column cell versions: row_key, family, qualifier, version, kind, value."""
    return _read(spark, path, CELLS_SCHEMA)


def read_catalog(spark: SparkSession, path: str) -> DataFrame:
    """The rule catalog."""
    return _read(spark, path, CATALOG_SCHEMA)


def feed(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_feed(spark, table_path(data_dir, "sales_feed"))


def cells(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_cells(spark, table_path(data_dir, "order_cells"))


def catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_catalog(spark, table_path(data_dir, "rule_catalog"))


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Text files as one column, `line`, without line breaks."""
    return spark.read.text(path).select(F.col("value").alias("line"))


def read_sales_text(spark: SparkSession, path: str) -> DataFrame:
    """Headerless text files of sales lines, one record per line, in feed shape.

    Each line becomes its own message: msg_id is a per-line id, batch_file the
    source file and sent_at NULL. Identical lines stay separate records.
    """
    lines = spark.read.text(path)
    return lines.select(
        F.monotonically_increasing_id().alias("msg_id"),
        F.input_file_name().alias("batch_file"),
        F.lit(None).cast("timestamp").alias("sent_at"),
        F.col("value").alias("line"),
    )


def store_sales_text(spark: SparkSession, path: str) -> str:
    """Writes text files of sales lines as a feed table in the shared folder; returns its path.

    The lines get their ids once, so a job that reads the table twice, for its records and
    for its quarantine, sees the same message under the same id."""
    stored = new_work_dir(spark, "sales-text")
    read_sales_text(spark, path).write.parquet(stored)
    return stored
