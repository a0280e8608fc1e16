"""Column helpers shared by the text operators."""

from __future__ import annotations

import string
from collections.abc import Callable, Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# A word is a run of anything but ASCII white space.
SPACED_WORD = r"[^\x20\x09-\x0D]+"
# A word is a run of ASCII letters and digits and of all non-ASCII characters.
ALNUM_WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def read(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """One Parquet table of a data folder; the path goes to Spark's reader only."""
    return spark.read.parquet(f"{data_dir}/{table}.parquet")


def text_slices(texts: pa.Array, size: int) -> Iterator[pa.Array]:
    """Consecutive slices of about `size` bytes of an Arrow array of texts; a longer text is alone."""
    sizes = pc.fill_null(pc.binary_length(texts), 0).to_pylist()
    start, held = 0, 0
    for i, n in enumerate(sizes):
        if held and held + n > size:
            yield texts.slice(start, i - start)
            start, held = i, 0
        held += n
    if sizes:
        yield texts.slice(start)


def ascii_lower(text: Column) -> Column:
    """Lower-case A-Z and leave every other character as it is."""
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def words(text: Column, pattern: str = SPACED_WORD) -> Column:
    """All words of a text in order; no words for NULL."""
    return F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(pattern), F.lit(0))


def spaced_words(text: Column) -> Column:
    """The words between ASCII white space, as `words(text)` but by splitting, which is
    faster for plain white space; no words for NULL."""
    return F.filter(F.split(F.coalesce(text, F.lit("")), r"[\x20\x09-\x0D]+"), lambda w: w != "")


def count_ascii(text: Column, characters: str) -> Column:
    """How many of the given ASCII characters a text has."""
    return sum((F.octet_length(text) - F.octet_length(F.replace(text, F.lit(c), F.lit(""))) for c in characters),
               F.lit(0))


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """`body(value)` with `value` computed once per row.

    The optimizer may inline a projected column into an expression that reads it for
    every array element; a lambda variable can't be inlined."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def positions(count: Column) -> Column:
    """[0, 1, ..., count - 1], empty for a count below 1."""
    return F.when(count > 0, F.sequence(F.lit(0), F.greatest(count, F.lit(1)) - 1)).otherwise(
        F.array().cast("array<int>"))


def ngram_hashes(items: Column, n: int) -> Column:
    """64-bit hashes of all runs of n neighbouring items; empty when there are fewer."""
    return let(items, lambda x: F.transform(positions(F.size(x) - (n - 1)),
                                            lambda i: F.xxhash64(*[F.get(x, i + k) for k in range(n)])))


BITMAP_WORDS = 1 << 15  # 64-bit words of a hash bitmap: 256 KB however many keys go in


def hash_bitmap(keys: DataFrame, key: str, size: int = BITMAP_WORDS) -> DataFrame:
    """One row, `bitmap`: the hash slots that the 64-bit hashes in column `key` use.

    A pre-filter of `size` 64-bit words: `in_bitmap` is true for every key and for few other hashes;
    with very many keys it lets more through, never less."""
    slot = F.pmod(F.col(key), F.lit(size * 64))
    used = keys.select(F.shiftright(slot, 6).cast("int").alias("w"), slot.bitwiseAND(63).cast("int").alias("b")).distinct()
    filled = used.groupBy("w").agg(F.bit_or(F.expr("shiftleft(1L, b)")).alias("bits"))
    every = keys.sparkSession.range(size).select(F.col("id").cast("int").alias("w"))
    return (every.join(filled, "w", "left").na.fill(0)
            .agg(F.sort_array(F.collect_list(F.struct("w", "bits"))).alias("m"))
            .select(F.transform("m", lambda x: x["bits"]).alias("bitmap")))


def in_bitmap(bitmap: Column, key: Column, size: int = BITMAP_WORDS) -> Column:
    return let(F.pmod(key, F.lit(size * 64)), lambda k: F.getbit(
        F.get(bitmap, F.shiftright(k, 6).cast("int")), k.bitwiseAND(63).cast("int")) == 1)
