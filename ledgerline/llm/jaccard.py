"""Similarity join of documents on word n-grams by vertical partitioning.

The n-grams of all documents have one global order, that of their 64-bit hashes. Cut into
more fragments than two similar sets can differ in n-grams, the order leaves at least one
fragment in which both sets agree entirely. A few fragments more allow leaving out the ones
with the fewest n-grams, in which unlike texts agree by chance. Documents that agree in a
fragment form a candidate block. Each block's sets meet once; their overlaps are counted fragment by
fragment and summed per pair, which decides exactly. Equal sets count as one throughout,
and a block reports spanning links only. Of a large block, all sets first meet a part of it;
only those still in different groups then meet again, fragment by fragment, so large groups
of copies, and texts chained by a common passage, don't cost the square of their number."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerline.llm.components import connected_components
from ledgerline.llm.text import ascii_lower, hash_bitmap, in_bitmap, let, ngram_hashes, read, spaced_words

NGRAM = 5               # words of an n-gram
PERCENT = 80            # lowest Jaccard similarity of a link, in percent
CHUNK_NGRAMS = 1_000_000  # n-grams and documents of half a comparison;
CHUNK_DOCS = 1_000        # larger blocks are split
COLUMNS = 4_096         # n-grams of a fragment while overlaps are counted
ORDERS = 6              # global orders to try before an empty fragment counts as agreement
MARKS = 1 << 18         # 64-bit words of the bitmaps that mark documents: 2 MB, for some million documents


def ngram_set(text: Column, n: int) -> Column:
    """Sorted distinct n-gram hashes; a text of fewer words is one n-gram."""
    def build(ws: Column) -> Column:
        whole = F.array(F.xxhash64(F.lit(n), F.concat_ws(" ", ws)))
        return (F.when(F.size(ws) >= n, ngram_hashes(F.transform(ws, lambda w: F.xxhash64(w)), n))
                .when(F.size(ws) > 0, whole).otherwise(F.array().cast("array<bigint>")))

    return F.sort_array(F.array_distinct(let(spaced_words(ascii_lower(text)), build)))


def size_levels(percent: int, longest: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Size levels such that linked sets are on the same or neighbouring levels.

    Returns the levels' smallest sizes, the most n-grams in which a link of a set on the
    level and one as large or larger can differ, and the number of fragments."""
    first, differ = [1], []
    while first[-1] <= longest:
        following = 100 * first[-1] // percent + 1
        largest = following - 1
        differ.append((largest + 100 * largest // percent) * (100 - percent) // (100 + percent))
        first.append(following)
    d = np.array(differ)
    return np.array(first), d, np.where(d > 0, d + 2 + 3 * d // 10, 0)


def mix(x: np.ndarray) -> np.ndarray:
    """A bijective scrambling of 64-bit integers."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def fragment_keys(grams: np.ndarray, levels: tuple[np.ndarray, np.ndarray, np.ndarray]) -> np.ndarray:
    """Keys of a set's fragments; linked sets that differ share at least one.

    A set has keys for its own size level and for the level below, where smaller sets are
    found. The lowest bit tells which, as two sets above a level needn't meet there.
    Of `cuts` fragments with at most `differ` different ones, each set leaves out the
    `cuts - differ - 1` lowest by number of n-grams and hash: too few to leave out the highest
    agreed one, which ranks alike in both sets.
    Agreement on an empty fragment says little. Unless more fragments are empty than
    agreement needs, some agreed one has n-grams; otherwise another global order is tried."""
    first, differ, fragments = levels
    own = int(np.searchsorted(first, len(grams), side="right")) - 1
    found = []
    for level in {own, max(own - 1, 0)}:
        keys = []
        cuts = int(fragments[level])
        if not cuts:
            continue
        for order in range(ORDERS + 1):
            tag = np.uint64(level * 64 + order)
            scrambled = mix(grams + tag)
            at = ((scrambled >> np.uint64(32)) * np.uint64(cuts) >> np.uint64(32)).astype(np.int64)
            by = np.argsort(at, kind="stable")
            ids, starts = np.unique(at[by], return_index=True)
            sums = np.add.reduceat(mix(scrambled[by]), starts)
            hashes = mix(sums ^ mix(ids.astype(np.uint64) * np.uint64(1024) + tag))
            counts = np.diff(starts, append=len(at))
            keys.append(hashes[np.lexsort((hashes, counts))[-differ[level] - 1:]])
            empty = cuts - len(ids)
            if empty < cuts - differ[level]:
                break
            if order == ORDERS:
                keys.append(mix(np.setdiff1d(np.arange(cuts), ids).astype(np.uint64) * np.uint64(1024) + tag))
        found.append(np.concatenate(keys) & ~np.uint64(1) | np.uint64(level == own))
    return np.concatenate(found) if found else np.empty(0, np.uint64)


def _signatures(percent: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        levels = size_levels(percent, 1 << 32)
        seen: set[int] = set()
        for batch in batches:
            nodes = batch.column(0).to_pylist()
            grams = batch.column(1)
            ends = grams.offsets.to_numpy()
            values = grams.values.to_numpy().view(np.uint64)
            keys = []
            for node, a, b in zip(nodes, ends[:-1], ends[1:], strict=True):
                # copies within a task would only repeat the keys
                fresh = b > a and node not in seen
                keys.append(fragment_keys(values[a:b], levels) if fresh else np.empty(0, np.uint64))
                if len(seen) < 1_000_000:
                    seen.add(node)
            sizes = np.cumsum([0, *map(len, keys)]).astype(np.int32)
            flat = np.concatenate(keys).view(np.int64) if keys else np.empty(0, np.int64)
            yield pa.RecordBatch.from_arrays(
                [batch.column(2), batch.column(0), pa.array(np.diff(ends).astype(np.int64)),
                 pa.ListArray.from_arrays(pa.array(sizes), pa.array(flat))], names=["id", "node", "n", "keys"])

    return run


def linked_sets(sets: list[np.ndarray], percent: int) -> np.ndarray:
    """For each set the lowest index that links lead to. Overlaps are counted per fragment
    of the n-grams that several sets share, and summed per pair."""
    m = len(sets)
    sizes = np.array([len(s) for s in sets], dtype=np.int64)
    owner = np.repeat(np.arange(m), sizes)
    grams, inverse, counts = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    column = np.cumsum(counts > 1) - 1
    shared = counts[inverse] > 1
    owner, at = owner[shared], column[inverse[shared]]
    by = np.argsort(at, kind="stable")
    owner, at = owner[by], at[by]
    overlap = np.zeros((m, m), dtype=np.float32)
    edges = np.searchsorted(at, np.arange(0, (at[-1] + 1 if len(at) else 0) + COLUMNS, COLUMNS))
    for k, (a, b) in enumerate(zip(edges[:-1], edges[1:], strict=True)):
        part = np.zeros((m, COLUMNS), dtype=np.float32)
        part[owner[a:b], at[a:b] - k * COLUMNS] = 1
        overlap += part @ part.T
    both = overlap.astype(np.int64)
    linked = 100 * both >= percent * (sizes[:, None] + sizes[None, :] - both)
    root = np.full(m, -1)
    for i in range(m):
        if root[i] >= 0:
            continue
        root[i] = i
        reached = np.array([i])
        while len(reached):
            reached = np.flatnonzero(linked[reached].any(axis=0) & (root < 0))
            root[reached] = i
    return root


def _compare(percent: int):
    def links(nodes: list[int], sets: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
        ids = np.array(nodes, dtype=np.int64)
        root = linked_sets(sets, percent)
        joined = root != np.arange(len(ids))
        return ids[joined], ids[root[joined]]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Rows come sorted by block; a block may span batches."""
        block, nodes, sets = None, [], []
        for batch in batches:
            us, vs = [], []
            ends = batch.column(2).offsets.to_numpy()
            values = batch.column(2).values.to_numpy()
            for row, (key, node) in enumerate(zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True)):
                if key != block:
                    if len(nodes) > 1:
                        u, v = links(nodes, sets)
                        us.append(u)
                        vs.append(v)
                    block, nodes, sets = key, [], []
                nodes.append(node)
                sets.append(values[ends[row]:ends[row + 1]].copy())
            if us:
                yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(us)), pa.array(np.concatenate(vs))], names=["u", "v"])
        if len(nodes) > 1:
            u, v = links(nodes, sets)
            yield pa.RecordBatch.from_arrays([pa.array(u), pa.array(v)], names=["u", "v"])

    return run


def chunk_count(ngrams: Column, docs: Column) -> Column:
    """The number of parts that a block of so many n-grams and documents is compared in."""
    return F.ceil(F.greatest(ngrams / CHUNK_NGRAMS, docs / CHUNK_DOCS)).cast("int")


def chunk_pairs(every: bool) -> Column:
    """The chunk pairs that a member takes part in: its own chunk with every other one, or,
    so that the work grows with the block and not its square, with the first one only."""
    own = F.pmod("node", F.col("chunks")).cast("int")
    others = F.filter(F.sequence(F.lit(0), F.col("chunks") - 1), lambda k: k != own)
    if not every:
        others = F.when(own == 0, others).otherwise(F.array(F.lit(0)))
    return F.when(F.col("chunks") == 1, F.array(F.lit("0"))).otherwise(
        F.transform(others, lambda k: F.concat_ws("-", F.least(k, own), F.greatest(k, own))))


def similar_groups(docs: DataFrame, n: int = NGRAM, percent: int = PERCENT, id_col: str = "doc_id") -> DataFrame:
    """Per row the group of documents it is linked with: id, `n_shingles`, `component_id`.

    Two documents link when their sets of word n-grams (A-Z lower-cased) have a Jaccard
    similarity of at least `percent` %. `component_id` is the smallest id that links lead to.
    NULL, empty and blank texts have no n-grams, link with nothing and keep their own id.
    Repeated rows and equal texts are in one group; a row without id takes part and gets
    the group's smallest id, NULL if there is none. The result has one row per input row."""
    text = docs.select(F.col(id_col).alias("id"), "text")
    grams = text.select("id", let(ngram_set(F.col("text"), n), lambda s: F.struct(
        F.xxhash64(s).alias("node"), s.alias("grams"))).alias("s"))
    signed = grams.select("s.node", "s.grams", "id").mapInArrow(
        _signatures(percent), f"id {docs.schema[id_col].dataType.simpleString()}, node long, n long, keys array<long>")

    # One shuffle brings equal fragment keys together. The documents travel along, each under a
    # key of its own and without `own`, so that neither the keys are stored nor the texts cut twice.
    fragment = F.col("at") > 0
    rows = (signed.select("*", F.posexplode(F.concat(F.array(F.xxhash64("id", "node")), "keys")).alias("at", "key"))
            .select(F.shiftright("key", 1).alias("key"), F.when(fragment, F.col("key").bitwiseAND(1)).alias("own"), "node",
                    F.when(~fragment, F.col("id")).alias("id"), F.when(~fragment, F.col("n")).alias("n")))
    same = Window.partitionBy("key", F.col("own").isNull()).orderBy(F.desc("own"), "node")
    first = same.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    met = rows.select("*", F.first("node").over(first).alias("v"), F.first("own").over(first).alias("any_own"),
                      F.lead("node").over(same).alias("next"))
    # sets that agree in a fragment, once each, linked to the first of them
    shared = (F.col("any_own") == 1) & F.when(F.col("node") == F.col("v"), F.col("next") != F.col("node")).otherwise(
        ~F.col("next").eqNullSafe(F.col("node")))
    kept = met.filter(F.col("own").isNull() | shared).select("id", "n", "key", "own", "node", "v").checkpoint()
    signed = kept.filter("own is null").select("id", "node", "n")
    agreed = kept.filter("own is not null").select("key", "own", "node", "v")
    blocks = connected_components(agreed.select(F.col("node").alias("u"), "v"))
    sizes = signed.groupBy("node").agg(F.max("n").alias("n"), F.min(F.xxhash64("id")).alias("one"))
    members = (blocks.union(blocks.select("root", "root")).distinct()
               .select("node", F.col("root").alias("block")).join(sizes, "node"))
    chunks = members.groupBy("block").agg(chunk_count(F.sum("n"), F.count("*")).alias("chunks"))
    members = members.join(chunks, "block").checkpoint()

    def compare(members: DataFrame, pairs: Column) -> DataFrame:
        """Links within blocks. Only the members' texts are cut into n-grams again, one text per set."""
        bitmap = hash_bitmap(members, "one", MARKS).scalar()
        again = (text.withColumn("_bits", bitmap).filter(in_bitmap(F.col("_bits"), F.xxhash64("id"), MARKS))
                 .select(let(ngram_set(F.col("text"), n), lambda s: F.struct(
                     F.xxhash64(s).alias("node"), s.alias("grams"))).alias("s")).select("s.*"))
        # a set is joined once with all its blocks, and only then repeated for each
        blocks = members.groupBy("node").agg(F.collect_set(F.struct("block", "chunks")).alias("blocks"))
        meet = (again.join(blocks, "node").dropDuplicates(["node"]).select("node", "grams", F.inline("blocks"))
                .select(F.explode(pairs).alias("pair"), "block", "node", "grams")
                .select(F.concat_ws("/", "block", "pair").alias("block"), "node", "grams"))
        return meet.repartition("block").sortWithinPartitions("block").mapInArrow(_compare(percent), "u long, v long")

    groups = connected_components(compare(members, chunk_pairs(every=False)))

    # Blocks of several chunks have pairs that haven't met. Those not yet in one group can only
    # link if they agree in a fragment, so they meet by fragment, and once if the same sets agree in several.
    home = F.coalesce("root", "node")
    fragments = agreed.groupBy("node").agg(F.collect_list(F.struct("key", "own")).alias("fragments"))
    apart = (members.filter("chunks > 1").select("node", "n", "one").join(fragments, "node").join(groups, "node", "left")
             .select("node", "n", "one", home.alias("home"), F.inline("fragments")))
    sharing = Window.partitionBy("key")
    same_sets = F.xxhash64(F.bit_xor(F.xxhash64("node")).over(sharing), F.count("*").over(sharing))
    rest = (apart.select("node", same_sets.alias("block"), "n", "one", F.min("home").over(sharing).alias("low"),
                         F.max("home").over(sharing).alias("high"), F.max("own").over(sharing).alias("any_own"),
                         chunk_count(F.sum("n").over(sharing), F.count("*").over(sharing)).alias("chunks"))
            .filter("low != high and any_own = 1").drop("low", "high", "any_own").checkpoint())
    if not rest.isEmpty():
        found = compare(rest, chunk_pairs(every=True))
        groups = connected_components(groups.select(F.col("node").alias("u"), F.col("root").alias("v")).union(found))

    home = F.when(F.col("n") > 0, F.coalesce("root", "node"))
    placed = signed.select("id", "n", "node").join(groups, "node", "left").select("id", "n", home.alias("home"))
    lowest = placed.filter("home is not null").groupBy("home").agg(F.min("id").alias("lowest"))
    return placed.join(lowest, "home", "left").select(
        F.col("id").alias(id_col), F.col("n").alias("n_shingles"),
        F.when(F.col("home").isNull(), F.col("id")).otherwise(F.col("lowest")).alias("component_id"))


def document_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents that share 90 % of their three-word sequences."""
    return similar_groups(read(spark, data_dir, "documents"), n=3, percent=90)


def drop_near_copies(docs: DataFrame, n: int = NGRAM, percent: int = PERCENT, id_col: str = "doc_id") -> DataFrame:
    """Keeps one document of each group of near copies, the one with the smallest id.

    Only documents that a bitmap of the ids to drop may mean are joined with these ids, so
    the texts of the others aren't shuffled."""
    groups = similar_groups(docs, n, percent, id_col)
    extra = groups.filter(F.col(id_col) != F.col("component_id")).select(id_col).distinct().checkpoint()
    bitmap = hash_bitmap(extra.select(F.xxhash64(id_col).alias("hash")), "hash", MARKS).scalar()
    marked = in_bitmap(F.col("_bits"), F.xxhash64(id_col), MARKS)
    with_bits = docs.withColumn("_bits", bitmap)
    sure = with_bits.filter(~marked).select(docs.columns)
    return sure.union(with_bits.filter(marked).select(docs.columns).join(extra, id_col, "left_anti").select(docs.columns))
