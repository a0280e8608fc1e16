"""A training corpus from raw documents: quality filter, near-copy removal, benchmark
decontamination, replacement of personal data and packing into training sequences.

Each stage takes (spark, docs, data_dir) and works on what the stage before it kept."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.llm import decontaminate, jaccard, packing, privacy, quality
from ledgerline.llm.text import read
from ledgerline.session import shared_dir


def keep_good(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drops documents that fail the base rules or read unlike the trusted ones."""
    return quality.judge_quality(docs, read(spark, data_dir, "labels")).filter("kept").select(docs.columns)


def keep_one_of_each(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keeps one document of each group of copies and near copies."""
    return jaccard.drop_near_copies(docs)


def keep_clean(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drops documents with benchmark passages."""
    found = decontaminate.decontaminate(docs, read(spark, data_dir, "benchmark"))
    dirty = found.filter(F.col("contaminated")).select("doc_id")
    return docs.join(dirty, "doc_id", "left_anti").select(docs.columns)


def replace_private(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Puts surrogates in place of personal data and brings `n_chars` up to date."""
    return (privacy.replace_entities(docs).withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
            .select(docs.columns))


def pack(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Packs the texts into training sequences."""
    return packing.pack_documents(docs, packing.default_ranks())


STAGES = [
    ("quality", keep_good),
    ("near copies", keep_one_of_each),
    ("decontamination", keep_clean),
    ("personal data", replace_private),
    ("packing", pack),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Applies all stages to `documents`; each result is written as Parquet to a new folder
    under the shared one and read again, so a lost executor costs one stage at most."""
    folder = f"{shared_dir(spark)}/corpus-{uuid.uuid4().hex}"
    docs = read(spark, data_dir, "documents")
    for k, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{k}"
        stage(spark, docs, data_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
