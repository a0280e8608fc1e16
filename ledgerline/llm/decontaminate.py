"""Benchmark decontamination: find benchmark passages inside documents, word for word.

Every benchmark item is cut into windows of 13 neighbouring words (a shorter item is one
window). A document can only contain a window if it contains the window's rarest shingle,
so that one shingle is the window's whole necessary prefix under a rarity order. Documents
are joined on these shingles alone, and each match is then compared word by word at the
position that the shingle fixes."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.llm.text import ALNUM_WORD, ascii_lower, hash_bitmap, in_bitmap, let, positions, read, words

WINDOW = 13            # words of an item that must occur together
SHINGLE = 3            # words of a join token; shorter for items of one or two words
HIT_SHARE = 20         # a document is contaminated when at least 1 word in 20 is hit


def normal_words(text: Column) -> Column:
    return words(ascii_lower(text), ALNUM_WORD)


def shingles(ws: Column, size: int) -> Column:
    """Structs (h, i) of all runs of `size` words: hash and position."""
    return F.transform(positions(F.size(ws) - (size - 1)), lambda i: F.struct(
        F.xxhash64(F.lit(size), *[F.get(ws, i + k) for k in range(size)]).alias("h"), i.alias("i")))


def item_windows(benchmark: DataFrame) -> DataFrame:
    """Distinct windows: `window` (words), `items` (ids of the items that hold it)."""
    items = benchmark.select("item_id", normal_words(F.col("text")).alias("ws")).filter(F.size("ws") > 0)
    starts = positions(F.greatest(F.size("ws") - (WINDOW - 1), F.lit(1)))
    cut = items.select("item_id", "ws", F.explode(starts).alias("i"))
    return (cut.groupBy(F.slice("ws", F.col("i") + 1, F.lit(WINDOW)).alias("window"))
            .agg(F.collect_set(F.col("item_id").cast("string")).alias("items")))


def window_tokens(windows: DataFrame) -> DataFrame:
    """Each window with its rarest shingle: hash `h` and offset `at` within the window.

    Rarity is the number of windows that hold a shingle; ties go to the lower hash, so
    equal runs of words choose alike."""
    def of_size(n: int) -> Column:
        return let(F.col("window"), lambda w: shingles(w, n))

    sizes = F.when(F.size("window") >= SHINGLE, of_size(SHINGLE))
    for n in range(SHINGLE - 1, 0, -1):
        sizes = sizes.when(F.size("window") == n, of_size(n))
    each = windows.select("window", "items", F.explode(sizes).alias("s")).select("window", "items", "s.h", "s.i")
    counts = each.groupBy("h").agg(F.count("*").alias("n"))
    best = each.join(counts, "h").groupBy("window").agg(
        F.min(F.struct("n", "h", "i")).alias("t"), F.first("items").alias("items"))
    return best.select(F.col("t.h").alias("h"), F.col("t.i").alias("at"), "window", "items")


def decontaminate(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id") -> DataFrame:
    """One row per document id: `n_words`, `n_hit`, `items`, `contaminated`.

    `n_hit` counts the words inside any occurrence of a benchmark window and `items` lists
    the ids (as text, sorted) of the items whose windows occur. A document is contaminated
    from one hit word in 20. NULL or wordless texts have no words and no hits. Items without
    words match nothing; equal windows of several items count for all of them. Rows that
    repeat a document id, or have none, are judged together as one document would be:
    the longest text gives `n_words` and hits are merged."""
    tokens = window_tokens(item_windows(benchmark)).checkpoint()
    sizes = sorted(r[0] for r in tokens.select(F.least(F.size("window"), F.lit(SHINGLE))).distinct().collect())
    bitmap = hash_bitmap(tokens, "h").scalar()

    def suspects(ws: Column) -> Column:
        found = F.concat(*[shingles(ws, n) for n in sizes]) if sizes else F.array().cast("array<struct<h:bigint,i:int>>")
        hit = let(F.col("_bits"), lambda bits: F.filter(found, lambda s: in_bitmap(bits, s["h"])))
        around = F.transform(hit, lambda s: F.struct(
            s["h"].alias("h"), s["i"].alias("i"),
            F.greatest(s["i"] - (WINDOW - 1), F.lit(0)).alias("from"),
            F.slice(ws, F.greatest(s["i"] - (WINDOW - 1), F.lit(0)) + 1,
                    F.least(s["i"], F.lit(WINDOW - 1)) + WINDOW).alias("near")))
        return F.struct(F.size(ws).cast("long").alias("n_words"), around.alias("near"))

    scanned = (docs.select(F.col(id_col), F.col("text")).withColumn("_bits", bitmap)
               .select(id_col, let(normal_words(F.col("text")), suspects).alias("s"))
               .select(id_col, "s.n_words", F.explode_outer("s.near").alias("c"))
               .select(id_col, "n_words", "c.*"))
    # rows without a candidate keep their document; a random key spreads them over the join
    keyed = scanned.withColumn("key", F.coalesce("h", F.xxhash64(id_col)))
    start = F.col("i") - F.col("at")
    same = (start >= F.col("from")) & (F.slice("near", F.greatest(start - F.col("from"), F.lit(0)) + 1,
                                               F.size("window")) == F.col("window"))
    hits = keyed.drop("h").join(tokens, (F.col("key") == F.col("h")) & same, "left")
    span = F.when(F.col("window").isNotNull(), F.struct(start.alias("start"), (start + F.size("window")).alias("end")))
    by_doc = hits.groupBy(id_col).agg(
        F.max("n_words").alias("n_words"), F.sort_array(F.collect_set(span)).alias("spans"),
        F.sort_array(F.array_distinct(F.flatten(F.collect_set("items")))).alias("items"))
    zero = F.struct(F.lit(0).alias("n"), F.lit(0).alias("end"))
    covered = F.aggregate("spans", zero, lambda a, s: F.struct(
        (a["n"] + F.greatest(s["end"] - F.greatest(a["end"], s["start"]), F.lit(0))).alias("n"),
        F.greatest(a["end"], s["end"]).alias("end")), lambda a: a["n"].cast("long"))
    return (by_doc.select(id_col, "n_words", covered.alias("n_hit"), "items")
            .withColumn("contaminated", (F.col("n_hit") > 0) & (HIT_SHARE * F.col("n_hit") >= F.col("n_words"))))


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of every document is benchmark text, and from which items."""
    found = decontaminate(read(spark, data_dir, "documents"), read(spark, data_dir, "benchmark"))
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), "contaminated")
