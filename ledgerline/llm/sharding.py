"""Sharding by proportional stratified interleaving.

The rows of each source are shuffled by a seeded hash and get fractional ranks, rank over
source size. Sorted by fraction, every stretch of rows has the sources in their overall
proportions, so cutting the order into equal runs gives shards that all match the mixture.

Ranks over a whole source, or over the whole table, never need one sort: rows are dealt to
small buckets of the sort key, ranked within a bucket, and moved up by the summed sizes of
the buckets before."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerline.llm.text import read

SHARDS = 16
SEED = 17
BUCKET_ROWS = 5_000    # aimed rows of a ranking bucket


def ranked(rows: DataFrame, group: str, bucket: Column, order: list[Column]) -> DataFrame:
    """Adds `_rank`, the 0-based rank of a row within its group, and `_size` of the group.

    `bucket` must grow with `order`: it cuts the order into runs that are ranked apart."""
    rows = rows.withColumn("_bucket", bucket)
    whole = Window.partitionBy(group)
    before = F.sum("_n").over(whole.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1))
    starts = (rows.groupBy(group, "_bucket").agg(F.count("*").alias("_n"))
              .select(group, "_bucket", F.coalesce(before, F.lit(0)).alias("_before"), F.sum("_n").over(whole).alias("_size")))
    place = F.row_number().over(Window.partitionBy(group, "_bucket").orderBy(*order)) - 1
    return (rows.withColumn("_place", place).join(starts, [group, "_bucket"])
            .withColumn("_rank", F.col("_before") + F.col("_place")).drop("_bucket", "_before", "_place"))


def interleave(rows: DataFrame, id_col: str = "doc_id", source_col: str = "source",
               shards: int = SHARDS, seed: int = SEED) -> DataFrame:
    """Adds `shard` (0 to shards - 1) and `slot` (gapless from 0 within the shard).

    Shard sizes differ by one row at most, and each source's share of a shard is its share
    of the table up to about one row. The result depends on the rows and the seed only. A
    NULL source is a source of its own. Rows with equal or NULL ids are ordered by a hash of
    the whole row, so only identical rows can swap places. An empty table stays empty. Other
    columns pass through and travel with the shuffles, so project first; columns named
    `shard` or `slot` are replaced."""
    total = rows.count()
    n_buckets = F.lit(total // BUCKET_ROWS + 1)
    own = [F.col(c) for c in rows.columns if c not in ("shard", "slot")]
    keyed = rows.drop("shard", "slot").withColumns({
        "_source": F.coalesce(F.concat(F.lit("="), F.col(source_col).cast("string")), F.lit("")),
        "_h": F.shiftrightunsigned(F.xxhash64(F.lit(seed), F.col(id_col)), 1), "_tie": F.xxhash64(*own)})
    within = ranked(keyed, "_source", F.shiftright(F.shiftrightunsigned("_h", 32) * n_buckets, 31),
                    [F.col("_h"), F.col("_tie")])
    share = within.withColumns({"_part": (2 * F.col("_rank") + 1) / (2.0 * F.col("_size")), "_all": F.lit(0)})
    mixed = ranked(share.drop("_rank", "_size"), "_all", F.floor(F.col("_part") * n_buckets),
                   [F.col("_part"), F.xxhash64("_source"), F.col("_h"), F.col("_tie")])
    place = mixed.withColumn("shard", F.expr(f"cast(_rank * {shards} div {max(total, 1)} as int)"))
    first = F.expr(f"(shard * {total}L + {shards - 1}) div {shards}")
    return place.withColumn("slot", F.col("_rank") - first).drop("_source", "_h", "_tie", "_part", "_all", "_rank", "_size")


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's shard and slot, with its stored size and checksum."""
    text = F.coalesce(F.col("text"), F.lit(""))
    light = read(spark, data_dir, "documents").select(
        "doc_id", "source", (F.octet_length(text) + 1).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"))
    return interleave(light).select("doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
                                    F.lit(None).cast("int").alias("grown_shard"))
