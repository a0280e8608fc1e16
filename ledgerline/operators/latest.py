"""Latest version per key, as one aggregate.

`max(struct(order..., payload...))` picks the row with the largest ordering
tuple. It is a partial-aggregatable max, so a hot key is reduced on the map side
to one candidate per task before the shuffle: no sort, no window, no skew.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def latest_by(df: DataFrame, key: list[str], order: list[str], payload: list[str],
              count_as: str | None = None) -> DataFrame:
    """One row per key: the payload of the row with the largest `order` tuple."""
    best = F.max(F.struct(*[F.col(c).alias(c) for c in order + payload])).alias("_best")
    aggs = [best] + ([F.count(F.lit(1)).alias(count_as)] if count_as else [])
    g = df.groupBy(*key).agg(*aggs)
    cols = [F.col(f"_best.{c}").alias(c) for c in order + payload]
    return g.select(*key, *cols, *([count_as] if count_as else []))
