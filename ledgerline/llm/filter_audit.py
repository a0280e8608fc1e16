"""Audit of how corpus filters interact: what each removes, wherever it stands in the order.

A document is reduced to a mask with one bit per filter that it fails. Documents with equal
masks behave alike in every filter order, so each part of the corpus needs at most 2**filters
weighted masks. Every mask is folded along each order of the filters, which gives one weighted
struct per order and step; the structs of a part's masks are then added element by element."""

from __future__ import annotations

from itertools import permutations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.llm.text import let, read, spaced_words

FILTERS = "ABCDE"       # bit k of a mask stands for the k-th letter
COPY = FILTERS.index("E")
MEASURES = ["kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost"]


def failed_by_text(text: Column) -> Column:
    """Mask of the filters that judge a text alone.

    A: under 50 words; B: under 65 % of the words are distinct; C: over 5 % of the characters
    are capitals A-Z; D: has one of `#$%&*|`."""
    def mask(ws: Column) -> Column:
        fails = [F.size(ws) < 50, 100 * F.size(F.array_distinct(ws)) < 65 * F.size(ws),
                 100 * (F.length(text) - F.length(F.regexp_replace(text, "[A-Z]+", ""))) > 5 * F.length(text),
                 text.rlike(r"[#$%&*|]")]
        return sum((F.when(f, 1 << k).otherwise(0) for k, f in enumerate(fails)), F.lit(0))

    return let(spaced_words(text), mask)


def weighted_masks(docs: DataFrame, labels: DataFrame, part: str) -> DataFrame:
    """Per part and mask the number of documents, of good and of toxic ones: at most
    2**filters rows a part, whatever the number of documents.

    The last filter fails every copy of a text but the first. Copies agree in all other bits,
    so one document per distinct text moves from the copies' mask to the mask without that bit,
    and no document has to be joined with its copies."""
    text = F.coalesce("text", F.lit(""))
    marks = labels.groupBy("doc_id").agg(F.max(F.expr("int(quality = 1)")).alias("good"), F.max(F.expr("int(toxic = 1)")).alias("toxic"))
    light = docs.select("doc_id", F.coalesce(F.col(part).cast("string"), F.lit("")).alias("part"),
                        failed_by_text(text).alias("mask"), F.unhex(F.sha2(text, 256)).alias("same"))
    judged = light.join(marks, "doc_id", "left").na.fill(0, ["good", "toxic"]).withColumn("n", F.lit(1))
    cell = ["part", "mask", "n", "good", "toxic"]
    first = (judged.groupBy("same").agg(F.min(F.struct(F.col("doc_id").isNull().alias("late"), "doc_id", *cell)).alias("first"))
             .select(*[f"first.{c}" for c in cell]))
    copies = judged.select(cell).union(first.withColumns({c: -F.col(c) for c in cell[2:]}))
    moved = copies.withColumn("mask", F.col("mask") + (1 << COPY)).union(first)
    return moved.groupBy("part", "mask").agg(*[F.sum(c).alias(c) for c in cell[2:]]).filter("n > 0")


def along_orders(cell: Column, orders: Column) -> Column:
    """One struct of `MEASURES` per order and step for a weighted mask, orders one after another."""
    def walk(order: Column) -> Column:
        def step(state: Column, bit: Column) -> Column:
            fails = cell["mask"].bitwiseAND(bit) != 0
            here = fails & state["alive"]
            counts = {"kept": state["alive"] & ~fails, "removed": here, "redundant": fails & ~state["alive"],
                      "unique_fails": cell["mask"] == bit}
            lost = {"good_lost": F.when(here, cell["good"]).otherwise(0), "toxic_lost": F.when(here, cell["toxic"]).otherwise(0)}
            row = F.struct(*[F.when(c, cell["n"]).otherwise(0).alias(k) for k, c in counts.items()], *[c.alias(k) for k, c in lost.items()])
            return F.struct((state["alive"] & ~fails).alias("alive"), F.concat(state["steps"], F.array(row)).alias("steps"))

        nothing = F.array().cast(f"array<struct<{','.join(f'{m}:bigint' for m in MEASURES)}>>")
        return F.aggregate(order, F.struct(F.lit(True).alias("alive"), nothing.alias("steps")), step, lambda s: s["steps"])

    return F.flatten(F.transform(orders, walk))


def added(a: Column, b: Column) -> Column:
    """Sums of two arrays of `MEASURES`, element by element."""
    return F.zip_with(a, b, lambda x, y: F.struct(*[(x[m] + y[m]).alias(m) for m in MEASURES]))


def audit_filters(docs: DataFrame, labels: DataFrame, part: str = "source") -> DataFrame:
    """What each filter does at each step of every filter order, per part of the corpus.

    One row per value of column `part` (NULL: empty string), `filter_order` and `step`, zeros
    included: documents `kept` after the step, `removed` in it, `redundant` (fail this filter but
    went earlier), `unique_fails` (fail no other filter), `good_lost` and `toxic_lost` (removed
    ones so labelled) and `shapley`, the filter's removals summed over all orders.

    NULL texts count as empty, and empty texts are copies of each other. Of rows that repeat an
    id and text, one can count as the first. Documents without id come last among their copies
    and have no label. An empty table has no parts and gives no rows."""
    names = ["".join(p) for p in permutations(FILTERS)]
    orders = F.lit([[1 << FILTERS.index(f) for f in name] for name in names])
    cells = (weighted_masks(docs, labels, part).groupBy("part")
             .agg(F.collect_list(F.struct("mask", "n", "good", "toxic")).alias("cells")))
    none = F.transform(F.sequence(F.lit(1), F.lit(len(names) * len(FILTERS))),
                       lambda _: F.struct(*[F.lit(0).cast("bigint").alias(m) for m in MEASURES]))
    steps = F.aggregate("cells", none, lambda total, cell: added(total, along_orders(cell, orders)))
    letter = F.lit("".join(names)).substr(F.col("at") + 1, F.lit(1))

    def removals(k: int) -> Column:
        mine = F.filter("steps", lambda _, i: F.lit("".join(names)).substr(i + 1, F.lit(1)) == FILTERS[k])
        return F.aggregate(mine, F.lit(0).cast("bigint"), lambda total, x: total + x["removed"])

    folded = cells.select("part", F.explode(F.array(steps)).alias("steps"))
    shares = F.explode(F.array(F.array(*[removals(k) for k in range(len(FILTERS))]))).alias("shares")
    return (folded.select("part", "steps", shares).select("part", "shares", F.posexplode("steps").alias("at", "x"))
            .select("part", F.get(F.lit(names), F.floor(F.col("at") / len(FILTERS)).cast("int")).alias("filter_order"),
                    (F.col("at") % len(FILTERS) + 1).alias("step"), *[F.col(f"x.{m}").alias(m) for m in MEASURES],
                    F.get("shares", F.instr(F.lit(FILTERS), letter) - 1).alias("shapley")))


def document_filter_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """The audit of all documents, per source."""
    return audit_filters(read(spark, data_dir, "documents"), read(spark, data_dir, "labels"))
