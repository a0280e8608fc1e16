"""Text functions agree with plain-Python statements of the same rules on
generated strings."""

import math
import re

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from ledgerline.functions import text as tx
from ledgerline.functions.amounts import channel_amount

PIECES = st.lists(st.sampled_from(["a", "1", "0", "9", ",", ".", "-", "+", " ", "\r", "/", "x", "12", "3.5"]),
                  max_size=12).map("".join)


def py_split(line):
    if line.endswith("\r"):
        line = line[:-1]
    parts = line.split(",")
    while len(parts) > 1 and parts[-1] == "":
        parts.pop()
    return parts


def py_lenient_long(s):
    if not re.fullmatch(r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)", s):
        return None
    value = math.trunc(float(s)) if "." in s else int(s)
    return value if -(2 ** 63) <= value < 2 ** 63 else None


def py_year(s):
    parts = s.split("/")
    while len(parts) > 1 and parts[-1] == "":
        parts.pop()
    return parts[2] if len(parts) >= 3 else None


def evaluate(spark, values, fn):
    df = spark.createDataFrame([(v,) for v in values], "x string")
    return [r[0] for r in df.select(fn(F.col("x"))).collect()]


@settings(max_examples=10, deadline=None)
@given(st.lists(PIECES, min_size=1, max_size=40))
def test_split_matches_python(spark, values):
    got = evaluate(spark, values, lambda c: tx.split_fields(tx.strip_cr(c)))
    assert got == [py_split(v) for v in values]


@settings(max_examples=10, deadline=None)
@given(st.lists(PIECES, min_size=1, max_size=40))
def test_numbers_and_years_match_python(spark, values):
    assert evaluate(spark, values, tx.lenient_long) == [py_lenient_long(v) for v in values]
    assert evaluate(spark, values, tx.is_decimal_text) == \
        [re.fullmatch(r"[+-]?[0-9]+(\.[0-9]+)?", v) is not None for v in values]
    assert evaluate(spark, values, tx.year_token) == [py_year(v) for v in values]


@settings(max_examples=10, deadline=None)
@given(st.lists(st.tuples(st.one_of(st.none(), st.integers(-50, 5000)),
                          st.one_of(st.none(), st.integers(0, 100_000).map(lambda c: c / 100)),
                          st.sampled_from(["Online", "Offline", "online", "", None])), min_size=1, max_size=40))
def test_channel_amount_matches_python(spark, rows):
    df = spark.createDataFrame(rows, "u long, c double, ch string")
    got = [r[0] for r in df.select(channel_amount(F.col("u"), F.col("c"), F.col("ch"))).collect()]
    want = []
    for u, c, ch in rows:
        if u is None or c is None:
            want.append(None)
        elif u <= 0:
            want.append(0.0)
        elif ch == "Online":
            want.append(u * c - (u * c * 2) / 100)
        else:
            want.append(u * c)
    assert got == want
