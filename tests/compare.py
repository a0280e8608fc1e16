"""Multiset comparison of a Spark result with DuckDB SQL over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

TABLES = ["sales_feed", "order_cells", "rule_catalog"]


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        if v == 0:
            return 0.0
        return v
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v).hex()
    if isinstance(v, dt.datetime):
        if v.tzinfo is None:
            v = v.replace(tzinfo=dt.timezone.utc)
        return int(round(v.timestamp() * 1_000_000))
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x)) for k, x in v.items()))
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "asDict"):
        return tuple(_norm(x) for x in v)
    return v


def spark_rows(df: DataFrame) -> list[tuple]:
    cols = []
    for f in df.schema.fields:
        if isinstance(f.dataType, T.TimestampType):
            cols.append(F.unix_micros(F.col(f.name)).alias(f.name))
        else:
            cols.append(F.col(f.name))
    return [tuple(_norm(x) for x in r) for r in df.select(*cols).collect()]


def duck_rows(data_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        p = os.path.join(data_dir, f"{t}.parquet")
        if os.path.exists(p):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{p}')")
    cur = con.execute(sql)
    names = [d[0] for d in cur.description]
    return names, [tuple(_norm(x) for x in r) for r in cur.fetchall()]


def _coarse(v):
    if isinstance(v, float):
        return float(f"{v:.6g}")
    if isinstance(v, tuple):
        return tuple(_coarse(x) for x in v)
    return v


def _key(v):
    if v is None:
        return (1, "", 0)
    if isinstance(v, tuple):
        return (0, "tuple", tuple(_key(x) for x in v))
    if isinstance(v, (int, float)) and not isinstance(v, bool):
        return (0, "number", _coarse(float(v)))
    return (0, type(v).__name__, v)


def _close(a, b) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)
    if isinstance(a, (int, float)) and isinstance(b, (int, float)) and not isinstance(a, bool):
        return math.isclose(float(a), float(b), rel_tol=1e-9, abs_tol=1e-9)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y) for x, y in zip(a, b))
    return a == b


def assert_rows_equal(got: list[tuple], expected: list[tuple]) -> None:
    """Equal as multisets, floats compared with a relative tolerance."""
    assert len(got) == len(expected), f"{len(got)} rows, expected {len(expected)}"
    g = sorted(got, key=_key)
    e = sorted(expected, key=_key)
    bad = [(x, y) for x, y in zip(g, e) if not _close(x, y)]
    assert not bad, f"{len(bad)} differing rows, e.g. {bad[:3]}"


def assert_same(df: DataFrame, data_dir: str, sql: str) -> None:
    names, expected = duck_rows(data_dir, sql)
    assert [n.lower() for n in df.columns] == [n.lower() for n in names], (df.columns, names)
    assert_rows_equal(spark_rows(df), expected)
