"""Quality rules: n-gram log-likelihood ratio of trusted text against the whole corpus.

Every text is scored by the mean, over its hashed word unigrams and bigrams, of
log p(gram | trusted) - log p(gram | corpus). Text that looks like markup debris,
shouting or tables scores far below zero whatever its language, while the trusted
documents and their like lie around zero. How far below depends on the corpus and on how
much trusted text there is, so the threshold is fitted on labelled documents, good and
poor, that are not among the trusted ones.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from ledgerline.llm.text import count_ascii, let, ngram_hashes, positions, read, spaced_words

BUCKETS = 10_000        # hash buckets of the two multinomials
THRESHOLD = -0.1        # lowest score (nats per n-gram) of a kept document where too few labels allow a fit
FIT_LEAST = 20          # fewest of each label for a fit
BINS = 1_000            # score bins a nat, by which the fit spreads its work
SENT_BLOCKS = 1_000_000  # most blocks of 64 ids sent to every task: 24 MB
SYMBOLS = "#*$%&|<>"


POSITION_BITS = 24      # of a packed window key; longer texts are sorted unpacked


def repeated_words(hashes: Column) -> Column:
    """How many words lie in a 3-word window whose text occurs at least twice.

    `hashes` holds the word hashes in order. Windows are compared by 64-bit hash. A sort
    of plain longs, the upper hash bits with the position below, brings equal windows
    together; the few positions it finds are then compared by their whole hash."""
    def suspects(w: Column) -> Column:
        mask = F.lit((1 << POSITION_BITS) - 1)
        packed = F.sort_array(F.transform(w, lambda h, i: h.bitwiseAND(F.bitwise_not(mask)).bitwiseOR(i.cast("long"))))
        upper = let(packed, lambda s: F.filter(s, lambda x, k: (
            F.coalesce(F.get(s, k + 1).bitwiseXOR(x) <= mask, F.lit(False)) & (F.get(s, k + 1).bitwiseXOR(x) >= 0))
            | (F.coalesce(F.get(s, k - 1).bitwiseXOR(x) <= mask, F.lit(False)) & (F.get(s, k - 1).bitwiseXOR(x) >= 0))))
        return F.when(F.size(w) <= mask, F.transform(upper, lambda x: x.bitwiseAND(mask).cast("int"))).otherwise(
            positions(F.size(w)))

    def repeats(w: Column) -> Column:
        ordered = F.sort_array(F.transform(suspects(w), lambda i: F.struct(F.get(w, i).alias("h"), i.alias("i"))))
        same = let(ordered, lambda s: F.filter(
            s, lambda x, k: (F.get(s, k - 1)["h"] == x["h"]) | (F.get(s, k + 1)["h"] == x["h"])))
        return F.sort_array(F.transform(same, lambda x: x["i"]))

    def covered(w: Column) -> Column:
        start = F.struct(F.lit(0).alias("n"), F.lit(0).alias("end"))
        return F.aggregate(
            repeats(w), start,
            lambda a, i: F.struct((a["n"] + i + 3 - F.greatest(a["end"], i)).alias("n"), (i + 3).alias("end")),
            lambda a: a["n"])

    return let(ngram_hashes(hashes, 3),
               lambda w: F.when(F.size(F.array_distinct(w)) < F.size(w), covered(w)).otherwise(F.lit(0)))


def buckets(hashes: Column) -> Column:
    """Hash buckets of all word unigrams and bigrams."""
    return let(hashes, lambda hs: F.transform(F.concat(hs, ngram_hashes(hs, 2)),
                                              lambda h: F.pmod(h, F.lit(BUCKETS)).cast("int")))


def word_hashes(text: Column) -> Column:
    return F.transform(spaced_words(text), lambda w: F.xxhash64(w))


def held_out(labels: DataFrame) -> Column:
    """Whether a document labelled good serves to fit the threshold: one in four, none where
    there are too few labels for a fit."""
    good, poor = F.count_if(F.expr("quality = 1 and coalesce(toxic, 0) = 0")), F.count_if(F.expr("quality = 0"))
    enough = labels.agg(((good >= 4 * FIT_LEAST) & (poor >= FIT_LEAST)).alias("enough")).scalar()
    return enough & (F.pmod(F.xxhash64("doc_id"), F.lit(4)) == 0)


def trusted_ids(labels: DataFrame) -> DataFrame:
    """Ids of all documents labelled good and not toxic, without the held-out ones."""
    return (labels.filter("quality = 1 and coalesce(toxic, 0) = 0 and doc_id is not null").filter(~held_out(labels))
            .select("doc_id").distinct())


def marked(docs: DataFrame, ids: DataFrame, mark: str) -> DataFrame:
    """Adds the column `mark`: whether a document's `doc_id` is among the distinct `ids`.

    Up to 64 neighbouring ids travel as the bits of one number. Unless there are more than
    `SENT_BLOCKS` such numbers, they are sent to all tasks, so that no text is shuffled."""
    if not isinstance(docs.schema["doc_id"].dataType, IntegralType) or not isinstance(ids.schema["doc_id"].dataType, IntegralType):
        return docs.join(ids.withColumn(mark, F.lit(True)), "doc_id", "left").na.fill(False, [mark])
    number = F.col("doc_id").cast("long")
    block, bit = F.shiftright(number, 6), number.bitwiseAND(63).cast("int")
    members = ids.select(block.alias("_block"), bit.alias("bit")).groupBy("_block").agg(
        F.bit_or(F.expr("shiftleft(1L, bit)")).alias("_members")).checkpoint()
    if members.count() <= SENT_BLOCKS:
        members = F.broadcast(members)
    return (docs.withColumn("_block", block).join(members, "_block", "left")
            .select(*docs.columns, F.coalesce(F.getbit("_members", bit) == 1, F.lit(False)).alias(mark)))


def log_ratios(docs: DataFrame, trusted: DataFrame) -> DataFrame:
    """One row, `ratios`: per bucket the log ratio of trusted to corpus probability.

    Corpus counts come from all documents. The trusted counts are smoothed with one
    pseudo-count per bucket on average, spread like the corpus, so without trusted
    documents all ratios are 0."""
    counts = (marked(docs, trusted, "trusted").select("trusted", F.explode(buckets(word_hashes(F.col("text")))).alias("bucket"))
              .groupBy("bucket").agg(F.count("*").alias("r"), F.count_if("trusted").alias("t")))
    every = docs.sparkSession.range(BUCKETS).select(F.col("id").cast("int").alias("bucket"))
    table = (every.join(counts, "bucket", "left").na.fill(0)
             .agg(F.sort_array(F.collect_list(F.struct("bucket", "r", "t"))).alias("c"),
                  F.sum("r").alias("rs"), F.sum("t").alias("ts")))
    p = (F.col("rs") + F.lit(float(BUCKETS)))
    return table.select(F.transform("c", lambda x: F.log(
        (x["t"] + F.lit(float(BUCKETS)) * (x["r"] + 1.0) / p) / (F.col("ts") + float(BUCKETS))
        / ((x["r"] + 1.0) / p))).alias("ratios"))


def mean_ratio(hashes: Column, ratios: Column) -> Column:
    """Mean log ratio over all unigrams and bigrams of a text's word hashes."""
    total = let(ratios, lambda r: F.aggregate(buckets(hashes), F.lit(0.0), lambda a, b: a + F.get(r, b)))
    return total / F.greatest(2 * F.size(hashes) - 1, F.lit(1))


def fitted_threshold(docs: DataFrame, labels: DataFrame, ratios: Column) -> DataFrame:
    """One row, `threshold`: the score that best parts held-out good from poor documents.

    Best is the largest sum of the shares of poor ones below and good ones above it, over all
    of them. Texts under 50 words don't count, as the base rules drop them."""
    def ids(rows: DataFrame, good: bool) -> DataFrame:
        return rows.filter("doc_id is not null").select("doc_id").distinct().withColumn("good", F.lit(good))

    chosen = ids(labels.filter("quality = 1 and coalesce(toxic, 0) = 0").filter(held_out(labels)), True).union(
        ids(labels.filter("quality = 0"), False))
    score = let(word_hashes(F.col("text")), lambda h: F.when(
        F.size(h) >= 50, F.array(F.coalesce(mean_ratio(h, F.col("_ratios")), F.lit(0.0)))))
    # joined by id once they are scored, so that scores are shuffled and not texts
    scored = docs.withColumn("_ratios", ratios).select("doc_id", F.explode(score).alias("score"))
    return best_cut(scored.join(chosen, "doc_id").select("good", "score"))


def best_cut(scored: DataFrame) -> DataFrame:
    """One row, `threshold`, from rows of `score` and `good`; THRESHOLD if too few are good or poor.

    Running counts are kept within narrow bins of the score. Only the bins' totals, whose
    number doesn't grow with the rows, are summed up in one place."""
    counts = (scored.groupBy("score").agg(F.count_if("good").alias("good"), F.count_if(~F.col("good")).alias("poor"))
              .withColumn("bin", F.floor(F.col("score") * BINS)))
    bins = Window.orderBy("bin")
    earlier = bins.rowsBetween(Window.unboundedPreceding, -1)
    every = bins.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    totals = counts.groupBy("bin").agg(F.sum("good").alias("g"), F.sum("poor").alias("p"), F.min("score").alias("least")).select(
        "bin", F.sum("g").over(every).alias("n_good"), F.sum("p").over(every).alias("n_poor"),
        F.coalesce(F.sum("g").over(earlier), F.lit(0)).alias("good_before"),
        F.coalesce(F.sum("p").over(earlier), F.lit(0)).alias("poor_before"), F.lead("least").over(bins).alias("next_bin"))
    inside = Window.partitionBy("bin").orderBy("score")
    so_far = inside.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    cuts = counts.join(totals, "bin").select(
        "score", "n_good", "n_poor", F.coalesce(F.lead("score").over(inside), "next_bin").alias("after"),
        (F.col("good_before") + F.sum("good").over(so_far)).alias("good_below"),
        (F.col("poor_before") + F.sum("poor").over(so_far)).alias("poor_below"))
    gain = F.col("poor_below") * F.col("n_good") - F.col("good_below") * F.col("n_poor")
    best = F.max(F.struct(gain.alias("gain"), (-F.col("score")).alias("lowest"), ((F.col("score") + F.col("after")) / 2).alias("cut")))
    return (cuts.filter((gain > 0) & F.col("after").isNotNull() & (F.least("n_good", "n_poor") >= FIT_LEAST))
            .agg(F.coalesce(best["cut"], F.lit(THRESHOLD)).alias("threshold")))


def judge_quality(docs: DataFrame, labels: DataFrame, threshold: float | None = None) -> DataFrame:
    """Adds the base measures, `score`, `base_failed` and `kept` to every row.

    Reads `doc_id` and `text` of `docs` and `doc_id`, `quality`, `toxic` of `labels`. The
    threshold is fitted on the labels unless given.
    A NULL, empty or blank text has no words, scores 0 and fails the base rules. Repeated
    rows are judged alike; a NULL doc_id is never trusted but is judged. Other columns
    pass through, except that columns named like an added one are replaced."""
    ratios = log_ratios(docs.select("doc_id", "text"), trusted_ids(labels)).scalar()
    least = fitted_threshold(docs.select("doc_id", "text"), labels, ratios).scalar() if threshold is None else F.lit(threshold)
    text = F.coalesce(F.col("text"), F.lit(""))
    lines = F.filter(F.split(text, "\n", -1), lambda x: x.rlike(r"[^\x20\x09-\x0D]"))

    def measures(h: Column) -> Column:
        return F.struct(F.size(h).cast("long").alias("n_words"),
                        repeated_words(h).cast("long").alias("n_repeat_words"),
                        mean_ratio(h, F.col("_ratios")).alias("score"))

    # a generator, unlike a projection, is not evaluated again for a filter on its result
    measured = F.explode(F.array(let(word_hashes(F.col("text")), measures))).alias("_m")
    out = docs.withColumn("_ratios", ratios).select("*", measured).withColumns({
        "n_words": F.col("_m.n_words"),
        "word_chars": (F.length(text) - count_ascii(text, " \t\n\x0b\f\r")).cast("long"),
        "n_symbols": count_ascii(text, SYMBOLS).cast("long"),
        "n_dup_lines": let(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("long"),
        "n_repeat_words": F.col("_m.n_repeat_words"),
        "score": F.coalesce(F.col("_m.score"), F.lit(0.0)),
    }).drop("_m", "_ratios")
    failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    return out.withColumn("base_failed", failed).withColumn("kept", ~failed & (F.col("score") >= least))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """The quality verdict and its measures for every document."""
    judged = judge_quality(read(spark, data_dir, "documents"), read(spark, data_dir, "labels"))
    return judged.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                         "base_failed", "kept", "score")
