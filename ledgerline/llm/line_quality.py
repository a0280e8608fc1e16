"""Quality classifier: a linear-chain conditional random field that labels lines good or bad.

Every line is described by measures of its characters and words, by those of the lines around it,
and by the label of its neighbour. The field is trained on lines of labelled documents, which
count as good or bad with their document. A document's score is the mean probability of its lines
to be good, from the forward-backward algorithm, weighted by their length in bytes."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.llm.text import read, text_slices

TRAINING_DOCS = 3_000   # most labelled documents of each kind that the field is trained on
TRAINING_LINES = 64     # longer documents are left out of training
THRESHOLD = 0.3         # lowest score of a document predicted to be good
SLICE = 4 << 20         # bytes of text measured at a time
STEPS, RATE, DECAY = 150, 0.3, 1e-4   # of the gradient ascent

# Character kinds that are counted in each line.
KINDS = {"capital": b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", "digit": b"0123456789", "stop": b".,;:'\"()-?", "shout": b"!",
         "symbol": b"#$%&*|<>=@[]\\^_`{}~/+"}
SPACES = np.isin(np.arange(256), list(b" \t\n\x0b\f\r"))
OF_KIND = [np.isin(np.arange(256), list(k)) for k in KINDS.values()]
SIGNS = np.where(SPACES, 0, np.random.default_rng(7).integers(1, 1 << 62, 256))  # summed up, they tell words apart
MEASURES = len(KINDS) + 5
INPUTS = 3 * MEASURES + 1


def line_measures(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Measures of all lines, their lengths in bytes and the number of lines of each text.

    An empty text is one empty line. Measures lie between 0 and 1 or little above."""
    data = np.frombuffer(b"\n".join(texts) + b"\n", np.uint8)
    ends = np.flatnonzero(data == 10)
    starts = np.append(0, ends[:-1] + 1)
    size = (ends - starts).astype(np.float64)
    lines = np.diff(np.searchsorted(ends, np.cumsum([len(t) + 1 for t in texts]) - 1), prepend=-1)
    space = SPACES[data]
    first = np.flatnonzero(~space & np.append(True, space[:-1]))
    line = np.searchsorted(ends, first)
    sign = np.add.reduceat(SIGNS[data], first) if len(first) else np.empty(0, np.int64)
    again = np.zeros(len(first), bool)
    for back in (1, 2, 3):
        again[back:] |= (sign[back:] == sign[:-back]) & (line[back:] == line[:-back])
    words = np.bincount(line, minlength=len(ends))
    repeated = np.bincount(line, again, minlength=len(ends)) / np.maximum(words, 1)
    kinds = [np.add.reduceat(kind[data], starts, dtype=np.int64) / np.maximum(size, 1) for kind in OF_KIND]
    measures = np.column_stack([*(np.sqrt(k) for k in kinds), repeated, np.minimum(size / np.maximum(words, 1), 20) / 20,
                                np.minimum(np.log1p(size), 10) / 10, words == 0, words == 1])
    return measures, size, lines


def with_neighbours(measures: np.ndarray, lines: np.ndarray) -> np.ndarray:
    """Inputs of each line: its own measures, those of the line before and after, and 1.
    At a text's ends the line itself stands in."""
    last = np.cumsum(lines) - 1
    at = np.arange(len(measures))
    before, after = np.maximum(at - 1, 0), np.minimum(at + 1, len(measures) - 1)
    before[last - lines + 1] = last - lines + 1
    after[last] = last
    return np.column_stack([measures, measures[before], measures[after], np.ones(len(measures))])


def marginals(odds: np.ndarray, lines: np.ndarray, change: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Probability of every line to be good, and the expected label pairs of neighbours in total.

    `odds` are the lines' log odds by their inputs, `change` the 2 x 2 log weights of label pairs.
    All texts are walked at once, line by line."""
    order = np.argsort(-lines, kind="stable")
    start, length = (np.cumsum(lines) - lines)[order], lines[order]
    alive = np.searchsorted(-length, -np.arange(length[0]), side="left") if len(length) else []
    half = np.clip(odds, -60, 60) / 2
    own = np.exp(np.column_stack([-half, half]))
    own /= own.sum(axis=1, keepdims=True)
    weight = np.exp(change)
    forward, backward = own.copy(), np.ones_like(own)
    for k in range(1, len(alive)):
        at = start[:alive[k]] + k
        f = (forward[at - 1] @ weight) * own[at]
        forward[at] = f / f.sum(axis=1, keepdims=True)
    for k in range(len(alive) - 1, 0, -1):
        at = start[:alive[k]] + k
        b = (own[at] * backward[at]) @ weight.T
        backward[at - 1] = b / b.sum(axis=1, keepdims=True)
    good = forward * backward
    good = good[:, 1] / good.sum(axis=1)
    follows = np.ones(len(odds), bool)
    follows[np.cumsum(lines) - lines] = False
    at = np.flatnonzero(follows)
    pairs = forward[at - 1][:, :, None] * weight * (own[at] * backward[at])[:, None, :]
    return good, (pairs / pairs.sum(axis=(1, 2), keepdims=True)).sum(axis=0)


@dataclass(frozen=True)
class LineField:
    """A trained field: weights of the inputs and log weights of neighbouring labels."""
    weights: np.ndarray
    change: np.ndarray

    def scores(self, texts: list[bytes]) -> np.ndarray:
        """Length-weighted mean probability of each text's lines to be good."""
        measures, size, lines = line_measures(texts)
        good, _ = marginals(with_neighbours(measures, lines) @ self.weights, lines, self.change)
        starts = np.cumsum(lines) - lines
        return np.add.reduceat(good * (size + 1), starts) / np.add.reduceat(size + 1, starts)


def train(inputs: np.ndarray, lines: np.ndarray, good: np.ndarray) -> LineField:
    """Fits a field by gradient ascent on the likelihood of the line labels.

    `good` has each text's label, 0 or 1. Without texts all weights are 0 and every score is 0.5."""
    label = np.repeat(good, lines).astype(np.float64)
    weights, change = np.zeros(inputs.shape[1]), np.zeros((2, 2))
    seen = np.zeros((2, 2))
    for kind in (0, 1):
        seen[kind, kind] = (lines[good == kind] - 1).sum()
    speed = [np.zeros_like(weights), np.zeros_like(change)]
    scale = [np.zeros_like(weights), np.zeros_like(change)]
    for step in range(1, STEPS + 1 if len(lines) else 1):
        probable, pairs = marginals(inputs @ weights, lines, change)
        slopes = [inputs.T @ (label - probable) / len(lines) - DECAY * weights, (seen - pairs) / len(lines) - DECAY * change]
        moved = []
        for k, (value, slope) in enumerate(zip((weights, change), slopes, strict=True)):
            speed[k] = 0.9 * speed[k] + 0.1 * slope
            scale[k] = 0.99 * scale[k] + 0.01 * slope ** 2
            moved.append(value + RATE * speed[k] / (1 - 0.9 ** step) / (np.sqrt(scale[k] / (1 - 0.99 ** step)) + 1e-8))
        weights, change = moved
    return LineField(weights, change)


def held_out(doc_id: Column) -> Column:
    """Whether a document is kept from training, to measure accuracy on: one in five."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % 5 == 0, F.lit(True))


def _measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = []
        for text in batch.column("text").cast(pa.binary()).to_pylist():
            rows.append(line_measures([text or b""])[0].astype(np.float32).tobytes())
        yield pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("quality"), pa.array(rows, pa.binary())],
                                         names=["doc_id", "quality", "measures"])


def train_on(docs: DataFrame, labels: DataFrame) -> LineField:
    """Trains a field on documents whose label `quality` is 1 or 0, held-out ones excepted.

    Of each kind the `TRAINING_DOCS` documents with the lowest hash are taken, those of more than
    `TRAINING_LINES` lines are left out, and only their measures reach the driver, 20 MB at most.
    NULL labels and ids are ignored."""
    known = labels.filter("doc_id is not null").filter(~held_out(F.col("doc_id"))).select("doc_id", F.col("quality").cast("int").alias("quality"))
    chosen = [known.filter(F.col("quality") == kind).distinct().orderBy(F.xxhash64("doc_id"), "doc_id").limit(TRAINING_DOCS) for kind in (0, 1)]
    breaks = F.octet_length("text") - F.octet_length(F.replace("text", F.lit("\n"), F.lit("")))
    found = (docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
             .join(F.broadcast(chosen[0].union(chosen[1])), "doc_id").filter(breaks < TRAINING_LINES)
             .mapInArrow(_measure, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, quality int, measures binary"))
    rows = sorted(found.collect())
    parts = [np.frombuffer(r["measures"], np.float32).reshape(-1, MEASURES) for r in rows]
    lines = np.array([len(p) for p in parts], np.int64)
    measures = np.concatenate(parts).astype(np.float64) if parts else np.empty((0, MEASURES))
    return train(with_neighbours(measures, lines), lines, np.array([r["quality"] for r in rows], np.int64))


def _score(field: LineField):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column(1).cast(pa.binary()).fill_null(b"")
            scores = [field.scores(part.to_pylist()) for part in text_slices(texts, SLICE)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(np.concatenate(scores) if scores else [], pa.float64())],
                                             names=["doc_id", "score"])

    return run


def score_documents(docs: DataFrame, field: LineField) -> DataFrame:
    """One row per document: `doc_id` and `score`, between 0 and 1, higher for better texts.

    Reads doc_id and text only and drops other columns. NULL texts count as empty, and an empty
    text is one empty line. Equal texts have equal scores. An empty table gives no rows."""
    return docs.select("doc_id", "text").mapInArrow(
        _score(field), f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, score double")


def document_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """The quality of all documents, from a field trained on those with labels."""
    docs = read(spark, data_dir, "documents")
    scored = score_documents(docs, train_on(docs, read(spark, data_dir, "labels")))
    return scored.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "score",
                         (F.col("score") >= THRESHOLD).cast("int").alias("predicted"))
