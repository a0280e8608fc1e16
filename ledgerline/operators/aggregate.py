"""Grouped sums and item-type pivots.

All sums are hash aggregates with a map-side partial step, so the shuffle
carries one row per group per task however skewed the keys are.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Spark's own limit on discovered pivot values; beyond it a pivot is not a
# report anyone reads, and the distinct values would not belong on the driver.



def pivot_map(df: DataFrame, keys: list[str], pivot: str, value: str,
              out: str = "amounts") -> DataFrame:
    """One row per `keys` with a map from every distinct `pivot` value (the same
    keys in every row) to the sum of `value`, NULL where a row has none.

    The sum runs first on (keys, pivot), so everything after it is small. The
    key list is a scalar subquery over that aggregate: evaluated once and
    bounded by the number of distinct pivot values.
    """
    sums = df.groupBy(*keys, pivot).agg(F.sum(value).alias("_v"))
    # Read the key list off the summed aggregate itself (counting its sums keeps
    # the plan identical), so the subquery reuses that aggregate's shuffle
    # instead of parsing the input a second time.
    found = F.sort_array(F.collect_set(pivot))
    all_keys = sums.select(F.struct(found.alias("k"), F.count("_v").alias("n"))).scalar().getField("k")
    per_row = sums.groupBy(*keys).agg(F.map_from_entries(F.collect_list(F.struct(pivot, "_v"))).alias("_m"))
    filled = F.map_from_arrays(F.col("_k"), F.transform("_k", lambda k: F.try_element_at("_m", k)))
    return per_row.withColumn("_k", F.coalesce(all_keys, F.array().cast("array<string>"))) \
        .select(*keys, filled.alias(out))


def pivot_listed(df: DataFrame, keys: list[str], pivot: str, value: str, values: list[str],
                 out: str = "amounts") -> DataFrame:
    """Like `pivot_map` with the map keys given, so no pass discovers them.

    Rows of unlisted values still create their group, with NULL entries.
    One aggregate with conditional sums; values are compared byte for byte.
    """
    listed = list(dict.fromkeys(values))
    sums = [F.sum(F.when(F.col(pivot) == F.lit(v), F.col(value))).alias(f"_p{i}")
            for i, v in enumerate(listed)]
    grouped = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n"), *sums)
    pairs = []
    for i, v in enumerate(listed):
        pairs += [F.lit(v), F.col(f"_p{i}")]
    m = F.create_map(*pairs) if pairs else F.create_map().cast("map<string,double>")
    return grouped.select(*keys, m.alias(out))


def explode_map_columns(df: DataFrame, keys: list[str], map_col: str, names: list[str]) -> DataFrame:
    """Turn a pivot map into one column per name, for file formats without maps."""
    return df.select(*keys, *[F.try_element_at(map_col, F.lit(n)).alias(n) for n in names])


def map_keys_of(df: DataFrame, map_col: str) -> list[str]:
    """Key list of a pivot map (the same in every row), bounded by the pivot limit."""
    row = df.select(F.map_keys(map_col).alias("k")).limit(1).collect()
    return list(row[0]["k"]) if row else []
