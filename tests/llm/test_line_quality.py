"""The line classifier: exact marginals, accuracy on held-out labels, odd rows.

All texts of these tests are made up."""

import itertools
import os

import numpy as np
from pyspark.sql import functions as F

from ledgerline.llm import line_quality


def test_marginals_equal_enumeration():
    rng = np.random.default_rng(5)
    lines = np.array([3, 1, 5, 4])
    odds, change = rng.normal(size=lines.sum()), rng.normal(size=(2, 2))
    good, pairs = line_quality.marginals(odds, lines, change)
    expected, both, start = [], np.zeros((2, 2)), 0
    for n in lines:
        total, ones, steps = 0.0, np.zeros(n), np.zeros((2, 2))
        for labels in itertools.product((0, 1), repeat=int(n)):
            weight = np.exp(np.dot(labels, odds[start:start + n]) + sum(change[a, b] for a, b in itertools.pairwise(labels)))
            total += weight
            ones += weight * np.array(labels)
            for a, b in itertools.pairwise(labels):
                steps[a, b] += weight
        expected += [*(ones / total)]
        both += steps / total
        start += n
    np.testing.assert_allclose(good, expected)
    np.testing.assert_allclose(pairs, both)


def test_measures_do_not_depend_on_other_texts():
    texts = [b"", b"one\ntwo two\n", b"\n\n", "élan ## $$\nend".encode(), b"end end"]
    together, sizes, lines = line_quality.line_measures(texts)
    assert lines.tolist() == [1, 3, 3, 2, 1] and sizes.tolist() == [0, 3, 7, 0, 0, 0, 0, 11, 3, 7]
    np.testing.assert_array_equal(together, np.concatenate([line_quality.line_measures([t])[0] for t in texts]))


def test_agrees_with_held_out_labels(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    scored = line_quality.document_scores(spark, folder).filter("held_out").join(labels, "doc_id")
    right = dict(scored.groupBy("quality").agg(F.avg(F.expr("int(predicted = quality)"))).collect())
    assert right[1] > 0.99 and right[0] > 0.93, right


def test_odd_tables(spark):
    rows = [(1, None, 3), (2, "", 3), (3, " \n ", 3), (4, "word " * 400_000, 3), (4, "word " * 400_000, 3), (None, "Fine text.\nYes.", 3)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, score int")
    labels = spark.createDataFrame([(i, i % 2) for i in range(1, 5)] + [(None, 1), (2, None)], "doc_id long, quality int")
    scores = line_quality.score_documents(docs, line_quality.train_on(docs, labels)).collect()
    assert len(scores) == len(rows) and all(0 <= r.score <= 1 for r in scores)
    assert len({r.score for r in scores if r.doc_id == 4}) == 1
    untrained = line_quality.train_on(docs, labels.limit(0))
    assert {r.score for r in line_quality.score_documents(docs, untrained).collect()} == {0.5}
    assert line_quality.score_documents(docs.limit(0), untrained).count() == 0
