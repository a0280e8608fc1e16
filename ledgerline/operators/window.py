"""Lagged measures within ordered groups."""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def add_lags(df: DataFrame, partition: list[str], order: list[str | Column], value: str,
             lags: dict[str, int], default=None) -> DataFrame:
    """Add `name = lag(value, offset)` for each entry of `lags`.

    `default` fills rows with fewer predecessors than the offset; a NULL
    predecessor stays NULL. Lags share one window, so Spark plans a single
    sort and one Window operator for all of them.
    """
    w = Window.partitionBy(*partition).orderBy(*order)
    cols = {}
    for name, offset in lags.items():
        if default is None:
            cols[name] = F.lag(value, offset).over(w)
        else:
            cols[name] = F.lag(value, offset, default).over(w)
    return df.withColumns(cols)


def lag_previous(df: DataFrame, partition: list[str], runs: list[Column], order: list[str],
                 value: str, out: str) -> DataFrame:
    """`out = lag(value, 1)` within `partition` groups ordered by `order`, NULL on a
    group's first row, without putting a whole group in one task.

    `runs` are expressions that cut a group's order into consecutive runs: compared from
    left to right they must never decrease along `order`. Rows are lagged within their
    run; a run's first row takes the last value of the run before, from an aggregate with
    one row per run. Rows that tie on `order` must have equal values.
    """
    names = [f"_run{i}" for i in range(len(runs))]
    keys = partition + names
    # both uses below read this one exchange, so the input is computed once
    keyed = df.withColumns(dict(zip(names, runs, strict=True))).repartition(*keys)
    last = keyed.groupBy(*keys).agg(F.max(F.struct(*order, F.col(value).alias("_last"))).alias("_end"))
    before = F.lag(F.col("_end._last")).over(Window.partitionBy(*partition).orderBy(*names))
    carried = last.select(*[F.col(k).alias(f"_of_{k}") for k in keys], before.alias("_carried"))
    within = Window.partitionBy(*keys).orderBy(*order)
    lagged = keyed.withColumns({out: F.lag(value).over(within), "_place": F.row_number().over(within)})
    same = reduce(and_, [F.col(k).eqNullSafe(F.col(f"_of_{k}")) for k in keys])
    first = F.when(F.col("_place") == 1, F.col("_carried")).otherwise(F.col(out))
    return lagged.join(carried, same).withColumn(out, first).select(*df.columns, out)
