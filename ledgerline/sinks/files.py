"""CSV and text exports."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerline.operators.aggregate import explode_map_columns, map_keys_of


def write_csv(df: DataFrame, path: str, header: bool = True, mode: str = "errorifexists", **options) -> None:
    """Headered CSV part files (set header=False for the writer's bare default). Texts keep
    their leading and trailing spaces."""
    exact = {"ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"}
    df.write.mode(mode).options(**{"header": str(header).lower(), **exact, **options}).csv(path)


def write_pivot_csv(pivot: DataFrame, keys: list[str], map_col: str, path: str, **options) -> list[str]:
    """A pivot map written as one CSV column per key, with a header row.

    The key list is the same in every row and bounded by the pivot limit, so it
    is read from one row. Returns the column names written after the keys.
    """
    names = map_keys_of(pivot, map_col)
    write_csv(explode_map_columns(pivot, keys, map_col, names), path, **options)
    return names


def write_csv_child(df: DataFrame, parent: str, child: str = "pre-data", **options) -> str:
    """Write CSV into a subfolder of an already written output folder.

    The parent must be written first: writing the parent in overwrite mode
    afterwards would delete the subfolder. A plain read of the parent skips it.
    """
    path = os.path.join(parent, child)
    write_csv(df, path, **options)
    return path


def arrays_as_json(df: DataFrame) -> DataFrame:
    """Array columns encoded as JSON text (NULL stays NULL), since CSV cannot hold arrays."""
    return df.select(*[F.to_json(F.col(f.name)).alias(f.name) if isinstance(f.dataType, T.ArrayType)
                       else F.col(f.name) for f in df.schema.fields])
