"""Best-fit packing of token sequences into several permitted lengths.

Documents are cut to the largest length and dealt to groups by hash. Within a group, pieces
go largest first to the open sequence with the least room that holds them. If none does, a
new one is opened, of the length that costs least for each token that the pieces still to come
can fill it with. In the end every sequence shrinks to the shortest length that holds its pieces."""

from __future__ import annotations

import base64
import os
import re
from array import array
from bisect import bisect_left, bisect_right, insort
from collections.abc import Callable, Iterator, Sequence
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.llm.text import read

LENGTHS = (512, 1024, 2048, 4096)
LOOK = 8                  # pieces looked at when a sequence is opened
OVERHEAD = 32             # cost of a sequence besides its length, in tokens
GROUP_BYTES = 16_000_000  # aimed text of a packing group
END = 50256               # id between documents: the tokenizer's end-of-text token
# The vocabulary's words. It wants a run of white space without its last character before a word, which takes
# a lookahead and so a slow matcher; texts are cut before that character instead.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+"""
RUN = re.compile(r"[^\S\x1c-\x1f](?=[^\S\x1c-\x1f][\S\x1c-\x1f])")


def cheapest_length(rest: list[int], size: int, left: int, lengths: Sequence[int]) -> int:
    """The length to open for a piece of `size`, by the cost for each token that it will hold.

    `rest` has the sizes of the pieces still to come, ascending, and `left` their sum. What they fill is
    estimated with the largest pieces that fit one after another; after `LOOK` of them, small
    ones are taken to fill the remainder as far as there are enough."""
    def cost(length: int) -> float:
        filled, end = size, len(rest)
        for _ in range(LOOK):
            end = bisect_right(rest, length - filled, 0, end)
            if not end:
                break
            end -= 1
            filled += rest[end]
        else:
            if end and rest[0] <= length - filled:
                filled = min(length, size + left)
        return (lengths[bisect_left(lengths, filled)] + OVERHEAD) / filled

    return min((n for n in lengths if n >= size), key=cost)


def pack(sizes: list[int], lengths: Sequence[int] = LENGTHS) -> list[tuple[int, list[int]]]:
    """Sequences (length, piece numbers) that hold all pieces at little cost.

    Every size must be between 1 and the largest length. Ties go to the earlier piece and
    the shorter length, so equal input is packed alike."""
    lengths = sorted(lengths)
    order = sorted(range(len(sizes)), key=lambda i: (-sizes[i], i))
    rest, left = sorted(sizes), sum(sizes)
    room: list[tuple[int, int]] = []
    bins: list[list[int]] = []
    filled: list[int] = []
    for piece in order:
        size = sizes[piece]
        rest.pop()
        left -= size
        k = bisect_left(room, (size, -1))
        if k < len(room):
            free, b = room.pop(k)
        else:
            free, b = cheapest_length(rest, size, left, lengths), len(bins)
            bins.append([])
            filled.append(0)
        bins[b].append(piece)
        filled[b] += size
        if free > size:
            insort(room, (free - size, b))
    return [(lengths[bisect_left(lengths, f)], pieces) for f, pieces in zip(filled, bins, strict=True)]


@lru_cache(maxsize=1)
def token_encoder(rank_file: str) -> Callable[[str], array]:
    """The function from a text to its token ids that all tasks of a Python worker share."""
    import tiktoken

    with open(rank_file, "rb") as f:
        ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, f)}
    encoding = tiktoken.Encoding("ranks", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})

    def encode(text: str) -> array:
        ids, start = array("H"), 0
        for run in RUN.finditer(text):
            ids.extend(array("H", encoding.encode_ordinary(text[start:run.end()])))
            start = run.end()
        ids.extend(array("H", encoding.encode_ordinary(text[start:] if start else text)))
        return ids

    return encode


def _pieces(rank_file: str, longest: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = token_encoder(rank_file)
        for batch in batches:
            docs, starts, pieces = [], [], []
            for doc, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
                if not text:
                    continue
                ids = encode(text)
                ids.append(END)
                for a in range(0, len(ids), longest):
                    docs.append(doc)
                    starts.append(a)
                    pieces.append(ids[a:a + longest].tobytes())
            yield pa.RecordBatch.from_arrays([pa.array(docs, pa.int64()), pa.array(starts, pa.int64()),
                                              pa.array(pieces, pa.binary())], names=["doc_id", "start", "ids"])

    return run


PACKED = ("pack_group long, pack long, length int, n_tokens int, doc_ids array<long>, starts array<long>,"
          " sizes array<int>, input_ids array<int>")


def _packed(lengths: Sequence[int]):
    def close(group: int, docs: list, starts: list, ids: list) -> Iterator[pa.RecordBatch]:
        order = sorted(range(len(docs)), key=lambda i: (docs[i] is None, docs[i] or 0, starts[i], ids[i]))
        sizes = [len(ids[i]) // 2 for i in order]
        packs = pack(sizes, lengths)
        for k in range(0, len(packs), 256):
            some = packs[k:k + 256]
            of = [[order[i] for i in pieces] for _, pieces in some]
            tokens = [np.frombuffer(b"".join(ids[i] for i in o), np.uint16).astype(np.int32) for o in of]
            yield pa.RecordBatch.from_arrays([
                pa.array([group] * len(some), pa.int64()), pa.array(range(k, k + len(some)), pa.int64()),
                pa.array([n for n, _ in some], pa.int32()), pa.array([len(t) for t in tokens], pa.int32()),
                pa.array([[docs[i] for i in o] for o in of], pa.list_(pa.int64())),
                pa.array([[starts[i] for i in o] for o in of], pa.list_(pa.int64())),
                pa.array([[len(ids[i]) // 2 for i in o] for o in of], pa.list_(pa.int32())),
                pa.array(tokens, pa.list_(pa.int32()))],
                names=["pack_group", "pack", "length", "n_tokens", "doc_ids", "starts", "sizes", "input_ids"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Rows come sorted by group; a group may span batches."""
        group, docs, starts, ids = None, [], [], []
        for batch in batches:
            for g, doc, start, piece in zip(*(batch.column(k).to_pylist() for k in range(4)), strict=True):
                if g != group:
                    if docs:
                        yield from close(group, docs, starts, ids)
                    group, docs, starts, ids = g, [], [], []
                docs.append(doc)
                starts.append(start)
                ids.append(piece)
        if docs:
            yield from close(group, docs, starts, ids)

    return run


def pack_documents(docs: DataFrame, rank_file: str, lengths: Sequence[int] = LENGTHS, id_col: str = "doc_id") -> DataFrame:
    """Training sequences that together hold every token of every text once.

    Each row is a sequence: its permitted `length`, its `n_tokens` (the rest is padding), the
    documents in it (`doc_ids`, with the token `starts` of the piece in the document and its
    `sizes`) and `input_ids`. A document ends with the id 50256 and is only split where it is
    longer than the largest length. NULL and empty texts have no pieces. Repeated rows are
    packed once each. `rank_file` (a tiktoken vocabulary below 65,536 ids) must be readable on
    every executor."""
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    groups = size // GROUP_BYTES + 1
    pieces = docs.select(F.col(id_col).cast("long").alias("doc_id"), "text").mapInArrow(
        _pieces(rank_file, max(lengths)), "doc_id long, start long, ids binary")
    # the token bytes in the hash spread repeated ids and the pieces of long documents
    grouped = pieces.select(F.pmod(F.xxhash64("doc_id", "start", "ids"), F.lit(groups)).alias("g"), "doc_id", "start", "ids")
    return grouped.repartition("g").sortWithinPartitions("g").mapInArrow(_packed(lengths), PACKED)


def document_packs(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents as packed training sequences."""
    return pack_documents(read(spark, data_dir, "documents"), default_ranks())


def default_ranks() -> str:
    """The vocabulary file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
