"""Connected components of a large graph by alternating star contractions."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def _with_smallest(pairs: DataFrame) -> DataFrame:
    """Every different (u, v) with `least`, the smallest neighbour of u, or u itself if smaller.

    One sort by u and v shows both the smallest neighbour and repeated pairs, whatever their number."""
    near = Window.partitionBy("u").orderBy("v")
    first = F.first("v").over(near.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return (pairs.select("u", "v", F.least("u", first).alias("least"), F.lag("v").over(near).alias("before"))
            .filter("before is null or before != v").drop("before"))


def connected_components(links: DataFrame) -> DataFrame:
    """The smallest node each node is connected to: `node`, `root`, for nodes with links.

    `links` has the columns u and v (long). Every pass relinks neighbours to a node's
    smallest one, first those above the node, then those below, until only stars around
    the roots remain, which takes about log(size) passes. Only counts and checksums reach the
    driver. Links to itself and repeated links change nothing; NULL ends are ignored."""
    links = links.filter("u != v").select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v")).distinct()
    state = None
    while True:
        both = links.select(F.inline(F.array(F.struct("u", "v"), F.struct(F.col("v").alias("u"), F.col("u").alias("v")))))
        large = _with_smallest(both).filter("v > u").select(F.col("v").alias("u"), F.col("least").alias("v"))
        # a node keeps its link to the smallest neighbour, the other neighbours are linked to that one
        links = (_with_smallest(large).select(F.when(F.col("v") == F.col("least"), F.col("u")).otherwise(F.col("v")).alias("u"),
                                              F.col("least").alias("v")).checkpoint())
        now = links.agg(F.count("*"), F.bit_xor(F.xxhash64("u", "v"))).first()
        if now == state:
            return links.select(F.col("u").alias("node"), F.col("v").alias("root"))
        state = now
