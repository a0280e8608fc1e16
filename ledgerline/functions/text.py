"""Text handling for delivered sales lines: splitting, number and date checks."""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Whole-string patterns. \A and \z anchor at the true ends: Java's `$` would
# also match before a final line terminator.
INTEGER_TEXT = r"\A-?[0-9]+\z"
DECIMAL_TEXT = r"\A[+-]?[0-9]+(\.[0-9]+)?\z"
NUMBER_TEXT = r"\A[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)\z"
MDY_TEXT = r"\A[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}\z"
ISO_DATE_TEXT = r"\A[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
# One field with the comma before it: quoted up to a quote that a comma or the end follows, or plain.
QUOTED_FIELD = r'(?s),(?:".*?"(?=,|\z)|[^,]*)'


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_cr(line: Column | str) -> Column:
    """Drop one trailing carriage return."""
    c = _col(line)
    return F.when(F.endswith(c, F.lit("\r")), c.substr(F.lit(1), F.length(c) - 1)).otherwise(c)


def split_fields(text: Column | str, sep: str = ",") -> Column:
    """Split on every separator, no quoting or trimming, dropping trailing empty fields.

    Matches how a plain string split treats a line: `a,b,,` gives two fields.
    Trailing empty fields are exactly trailing separators, removed by rtrim.
    `sep` is a single character.
    """
    if len(sep) != 1:
        raise ValueError("separator must be one character")
    return F.split(F.rtrim(_col(text), F.lit(sep)), _escape(sep), -1)


def split_quoted_fields(text: Column | str) -> Column:
    """Split on commas, but keep those between double quotes, dropping trailing empty fields.

    A field that begins with a quote runs to the next quote before a comma or the end and loses
    both; without such a closing quote it is split like plain text."""
    found = F.regexp_extract_all(F.concat(F.lit(","), _col(text)), F.lit(QUOTED_FIELD), F.lit(0))

    def bare(field: Column) -> Column:
        quoted = field.startswith(',"') & field.endswith('"') & (F.length(field) > 2)
        return F.when(quoted, field.substr(F.lit(3), F.length(field) - 3)).otherwise(field.substr(F.lit(2), F.length(field)))

    fields = F.transform(found, bare)
    last = F.array_max(F.transform(fields, lambda x, i: F.when(x != "", i + 1).otherwise(0)))
    return F.slice(fields, F.lit(1), last)


def _escape(sep: str) -> str:
    return "".join("\\" + ch if not ch.isalnum() else ch for ch in sep)


def is_blank(text: Column | str) -> Column:
    """Empty or only spaces."""
    return F.rtrim(_col(text)) == F.lit("")


def is_integer_text(text: Column | str) -> Column:
    """Optional minus then digits, and the value fits a 64-bit integer."""
    c = _col(text)
    return c.rlike(INTEGER_TEXT) & c.try_cast("bigint").isNotNull()


def is_decimal_text(text: Column | str) -> Column:
    """Optional sign, digits, and an optional '.' followed by digits."""
    return _col(text).rlike(DECIMAL_TEXT)


def all_decimal_text(texts: list[Column]) -> Column:
    """Whether every text is decimal text, with a single regex evaluation.

    The texts are joined with '|', which no decimal text contains: a text
    holding '|' adds a part and fails the count, so the joined check equals
    checking each text."""
    one = r"[+-]?[0-9]+(?:\.[0-9]+)?"
    pattern = r"\A" + r"\|".join([one] * len(texts)) + r"\z"
    return F.concat_ws("|", *texts).rlike(pattern)




def lenient_long(text: Column | str) -> Column:
    """Text read as an integer with any fraction truncated toward zero; NULL if not a number."""
    c = _col(text)
    whole = F.regexp_extract(c, r"\A[+-]?[0-9]*", 0)
    digits = F.regexp_replace(whole, r"\A[+-]", "")
    value = F.when(digits == "", F.lit(0).cast("bigint")).otherwise(whole.try_cast("bigint"))
    return F.when(c.rlike(NUMBER_TEXT), value)


def lenient_double(text: Column | str) -> Column:
    """Text read as a double; NULL if it is not a number."""
    c = _col(text)
    return F.when(c.rlike(NUMBER_TEXT), c.try_cast("double"))


def year_token(date_text: Column | str) -> Column:
    """Third '/'-separated token of a date, as text; NULL when there are fewer than three."""
    parts = split_fields(date_text, "/")
    return F.when(F.size(parts) >= 3, parts.getItem(2))


def parse_mdy(date_text: Column | str) -> Column:
    """month/day/four-digit-year (leading zeros allowed) as a DATE; NULL if not a real date."""
    c = _col(date_text)
    return F.when(c.rlike(MDY_TEXT), F.try_to_date(c, "M/d/yyyy"))


def parse_any_date(date_text: Column | str) -> Column:
    """month/day/year, where a two-digit year yy means 20yy, or yyyy-mm-dd as a DATE; NULL for
    any other text or an impossible date."""
    c = _col(date_text)
    iso = F.when(c.rlike(ISO_DATE_TEXT), F.try_to_date(c, "yyyy-MM-dd"))
    return F.coalesce(iso, parse_mdy(F.regexp_replace(c, r"/([0-9]{2})\z", "/20$1")))


def utc_date(ts: Column | str) -> Column:
    """Calendar date of an instant in UTC, independent of the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(_col(ts)) / F.lit(86_400_000_000)).cast("int"))


def hex_lower(b: Column | str) -> Column:
    """Bytes (or the UTF-8 bytes of text) as lower-case hex; '' for empty input."""
    return F.lower(F.hex(_col(b)))


def trim_space(text: Column | str) -> Column:
    """Remove surrounding white space."""
    return F.regexp_replace(_col(text), r"\A\s+|\s+\z", "")


def nfc(text: Column | str) -> Column:
    """Unicode composed form (NFC). Spark has no built-in normalizer, so this runs
    vectorized in Arrow batches; callers apply it to already-aggregated values.

    The function is defined inline so it ships to executors by value and needs
    no package installed there.
    """
    def to_nfc(texts: pd.Series) -> pd.Series:
        return texts.map(lambda s: None if s is None else unicodedata.normalize("NFC", s))

    return F.pandas_udf(to_nfc, T.StringType())(_col(text))
