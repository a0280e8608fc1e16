"""Token files: documents as token ids, packed by a static range asymmetric numeral system.

A token file is a Parquet folder with one row per segment, a run of documents in id order.
A segment has one table of token frequencies, shared by its blocks. Each block codes its
tokens on many interleaved lanes and keeps the lanes' end states, the checkpoint from which
it decodes, and a checksum, so any block can be read alone and in parallel.

Segment columns: `part` and `segment` (its place in the file), `n_tokens`, `doc_ids` and
`doc_tokens` (ids and token counts of its documents), `symbols` and `frequencies` (table),
`blocks` (array of `n`, `crc32`, `states`, `words`)."""

from __future__ import annotations

import os
import re
import uuid
import zlib
from collections.abc import Iterator
from functools import lru_cache
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerline.llm.text import read, text_slices
from ledgerline.session import shared_dir

END = 2                    # id after each document
SEGMENT_TOKENS = 2_000_000  # a segment is closed after the document that reaches this size
BLOCK_TOKENS = 1 << 18
SLICE = 2 << 20            # bytes of text encoded at a time
LANES = 1024
BITS = 18                  # frequencies of a table sum to 2**BITS
LOW = np.uint64(1 << 31)   # lane states stay in [LOW, LOW * 2**32)

SEGMENT = ("part int, segment int, n_tokens long, doc_ids array<long>, doc_tokens array<long>, symbols array<int>,"
           " frequencies array<int>, blocks array<struct<n:long,crc32:long,states:binary,words:binary>>")
BLOCK = pa.struct([("n", pa.int64()), ("crc32", pa.int64()), ("states", pa.binary()), ("words", pa.binary())])


def frequency_table(tokens: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct tokens and their frequencies, at least 1 each, summing to 2**BITS."""
    counts = np.bincount(tokens)
    symbols = np.flatnonzero(counts)
    counts = counts[symbols]
    frequencies = 1 + counts * ((1 << BITS) - len(symbols)) // counts.sum()
    frequencies[counts.argmax()] += (1 << BITS) - frequencies.sum()
    return symbols, frequencies


def encode_block(codes: np.ndarray, frequencies: np.ndarray) -> tuple[bytes, bytes]:
    """Lane states and code words of a block of table positions."""
    starts = np.cumsum(frequencies) - frequencies
    rows = np.append(codes, np.zeros(-len(codes) % LANES, codes.dtype)).reshape(-1, LANES)
    f, s = frequencies.astype(np.uint64), starts.astype(np.uint64)
    state, words = np.full(LANES, LOW), []
    for row in rows[::-1]:
        fr = f[row]
        full = state >= (fr << np.uint64(63 - BITS))
        words.append(state[full].astype("<u4"))
        state[full] >>= np.uint64(32)
        q = state // fr
        state = (q << np.uint64(BITS)) + (state - q * fr) + s[row]
    return state.astype("<u8").tobytes(), np.concatenate(words[::-1]).tobytes()


def decode_block(n: int, states: bytes, words: bytes, frequencies: np.ndarray) -> np.ndarray:
    """The table positions that `encode_block` coded."""
    starts = (np.cumsum(frequencies) - frequencies).astype(np.uint64)
    position = np.repeat(np.arange(len(frequencies)), frequencies)
    f = frequencies.astype(np.uint64)
    state, stream, at = np.frombuffer(states, "<u8").copy(), np.frombuffer(words, "<u4"), 0
    out = np.empty((-(-n // LANES), LANES), np.int64)
    mask = np.uint64((1 << BITS) - 1)
    for row in out:
        slot = state & mask
        row[:] = position[slot.astype(np.int64)]
        state = f[row] * (state >> np.uint64(BITS)) + slot - starts[row]
        short = np.flatnonzero(state < LOW)
        state[short] = (state[short] << np.uint64(32)) | stream[at:at + len(short)]
        at += len(short)
    return out.reshape(-1)[:n]


def encode_segment(tokens: np.ndarray) -> dict:
    """Table and blocks of a segment, as the columns of its row."""
    symbols, frequencies = frequency_table(tokens)
    position = np.zeros(symbols[-1] + 1, np.int32)
    position[symbols] = np.arange(len(symbols))
    blocks = []
    for k in range(0, len(tokens), BLOCK_TOKENS):
        block = tokens[k:k + BLOCK_TOKENS]
        states, words = encode_block(position[block], frequencies)
        blocks.append({"n": len(block), "crc32": zlib.crc32(block.astype("<u4").tobytes()), "states": states, "words": words})
    return {"symbols": symbols, "frequencies": frequencies, "blocks": blocks}


def decode_segment(symbols: np.ndarray, frequencies: np.ndarray, blocks: list[dict]) -> np.ndarray:
    """All tokens of a segment; raises ValueError where a block's checksum doesn't fit."""
    parts = []
    for b in blocks:
        block = symbols[decode_block(b["n"], b["states"], b["words"], frequencies)].astype("<u4")
        if zlib.crc32(block.tobytes()) != b["crc32"]:
            raise ValueError("token file: a block's checksum does not match")
        parts.append(block)
    return np.concatenate(parts)


class WordEncoder:
    """Encodes texts piece by piece and remembers pieces, which is faster than whole texts.

    A byte-level tokenizer first splits a text where white space begins and where letters
    end, so the ids of the pieces between such places are the ids of the text. Special tokens
    such as <|endoftext|> are cut out before that and are pieces of their own."""

    SPACE, OTHER = r"[^\S\x1c-\x1f]", r"[\S\x1c-\x1f]"
    LETTERS = "[A-Za-zÀ-ÖØ-öø-ÿ]"
    # white space, then letters that only ASCII follows, or all up to the next white space
    PIECE = re.compile(rf"{SPACE}*+(?:{LETTERS}++(?![^\x00-\x7f])|{OTHER}++)|{SPACE}++")
    REMEMBERED = 600_000    # pieces, and as many from before
    AT_ONCE = 200_000       # pieces held of a long text

    def __init__(self, tokenizer_file: str) -> None:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(tokenizer_file)
        self.special = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.special_token = re.compile("(" + "|".join(map(re.escape, sorted(self.special, key=len, reverse=True))) + ")")
        self.known: dict[str, bytes] = {}
        self.older: dict[str, bytes] = {}

    def cut(self, text: str) -> list[str]:
        return self.PIECE.findall(text) if not any(s in text for s in self.special) else list(self.pieces(text))

    def pieces(self, text: str) -> Iterator[str]:
        """The pieces of a text one by one, for texts whose pieces would fill the memory."""
        at = 0
        for special in self.special_token.finditer(text):
            yield from (m[0] for m in self.PIECE.finditer(text[at:special.start()]))
            yield special[0]
            at = special.end()
        yield from (m[0] for m in self.PIECE.finditer(text[at:] if at else text))

    def encode(self, texts: list[str]) -> Iterator[np.ndarray]:
        """The ids of each text. Callers pass a few MB of texts at a time, or a single longer one."""
        if len(texts) == 1 and len(texts[0]) > SLICE:
            pieces = self.pieces(texts[0])
            parts = iter(lambda: list(islice(pieces, self.AT_ONCE)), [])
            yield np.concatenate([ids for part in parts for ids in self.look_up([part])])
        else:
            yield from self.look_up([self.cut(t) for t in texts])

    def look_up(self, cut: list[list[str]]) -> Iterator[np.ndarray]:
        pieces = set().union(*cut)
        new = pieces.difference(self.known)
        if len(self.known) + len(new) > self.REMEMBERED:
            self.known, self.older, new = {}, self.known, pieces
        known = new.intersection(self.older)     # frequent pieces move on, the others are forgotten
        self.known.update(zip(known, map(self.older.__getitem__, known), strict=True))
        new = list(new.difference(known))
        for piece, coded in zip(new, self.tokenizer.encode_batch_fast(new, add_special_tokens=False), strict=True):
            self.known[piece] = np.array(coded.ids, np.uint32).tobytes()
        for found in cut:
            yield np.frombuffer(b"".join(map(self.known.__getitem__, found)), np.uint32)


@lru_cache(maxsize=1)
def word_encoder(tokenizer_file: str) -> WordEncoder:
    """The encoder that all tasks of a Python worker share."""
    return WordEncoder(tokenizer_file)


def _encode(tokenizer_file: str, end: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = word_encoder(tokenizer_file)
        part, segment = TaskContext.get().partitionId(), 0
        ids, docs, sizes, total = [], [], [], 0

        def close() -> pa.RecordBatch:
            row = encode_segment(np.concatenate(ids))
            return pa.RecordBatch.from_arrays([
                pa.array([part], pa.int32()), pa.array([segment], pa.int32()), pa.array([total], pa.int64()),
                pa.array([docs], pa.list_(pa.int64())), pa.array([sizes], pa.list_(pa.int64())),
                pa.array([row["symbols"]], pa.list_(pa.int32())), pa.array([row["frequencies"]], pa.list_(pa.int32())),
                pa.array([row["blocks"]], pa.list_(BLOCK))],
                names=["part", "segment", "n_tokens", "doc_ids", "doc_tokens", "symbols", "frequencies", "blocks"])

        def encoded(batch: pa.RecordBatch) -> Iterator[np.ndarray]:
            for part in text_slices(batch.column(1), SLICE):
                yield from encoder.encode([t or "" for t in part.to_pylist()])

        for batch in batches:
            for doc, coded in zip(batch.column(0).to_pylist(), encoded(batch), strict=True):
                ids.append(np.append(coded, np.uint32(end)))
                docs.append(doc)
                sizes.append(len(ids[-1]))
                total += sizes[-1]
                if total >= SEGMENT_TOKENS:
                    yield close()
                    segment, ids, docs, sizes, total = segment + 1, [], [], [], 0
        if docs:
            yield close()

    return run


def write_token_file(docs: DataFrame, path: str, tokenizer_file: str, end: int = END, id_col: str = "doc_id") -> None:
    """Writes all texts as token ids, in ascending order of the document ids, to a new folder.

    Every document ends with the id `end`; NULL and empty texts are that id alone. Rows with
    equal ids stay neighbours in any order, rows without id come first. An empty table
    gives a file without segments. `tokenizer_file` must be readable on every executor."""
    parts = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    (docs.select(F.col(id_col).cast("long").alias("id"), "text").repartitionByRange(parts, "id").sortWithinPartitions("id")
     .mapInArrow(_encode(tokenizer_file, end), SEGMENT).write.parquet(path))


def _digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row in batch.to_pylist():
            tokens = decode_segment(np.array(row["symbols"]), np.array(row["frequencies"]), row["blocks"])
            ends = np.cumsum(row["doc_tokens"])
            starts = ends - row["doc_tokens"]
            crcs = [zlib.crc32(tokens[a:b].tobytes()) for a, b in zip(starts, ends, strict=True)]
            n = len(crcs)
            yield pa.RecordBatch.from_arrays([
                pa.array([row["part"]] * n, pa.int32()), pa.array([row["segment"]] * n, pa.int32()),
                pa.array(row["doc_ids"], pa.int64()), pa.array(starts, pa.int64()),
                pa.array(row["doc_tokens"], pa.int64()), pa.array(crcs, pa.int64())],
                names=["part", "segment", "doc_id", "at", "n_tokens", "ids_crc32"])


def token_file_index(spark: SparkSession, path: str) -> DataFrame:
    """Decodes a token file and lists its documents: `doc_id`, `start` (ids before it in the
    whole file), `n_tokens` and `ids_crc32` (of the ids as little-endian 32-bit integers)."""
    file = spark.read.schema(SEGMENT).parquet(path)
    sizes = file.select("part", "segment", "n_tokens")
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = (sizes.groupBy("part").agg(F.sum("n_tokens").alias("n"))
             .select("part", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("part_start")))
    inside = Window.partitionBy("part").orderBy("segment").rowsBetween(Window.unboundedPreceding, -1)
    starts = (sizes.withColumn("segment_start", F.coalesce(F.sum("n_tokens").over(inside), F.lit(0)))
              .join(parts, "part").select("part", "segment", (F.col("part_start") + F.col("segment_start")).alias("before")))
    found = file.mapInArrow(_digests, "part int, segment int, doc_id long, at long, n_tokens long, ids_crc32 long")
    return found.join(starts, ["part", "segment"]).select(
        "doc_id", (F.col("before") + F.col("at")).alias("start"), "n_tokens", "ids_crc32")


def document_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Writes all documents to a new token file in the shared folder and lists what it holds."""
    path = f"{shared_dir(spark)}/tokens-{uuid.uuid4().hex}"
    write_token_file(read(spark, data_dir, "documents"), path, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    return token_file_index(spark, path)
