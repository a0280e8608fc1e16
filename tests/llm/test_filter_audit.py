"""The filter audit against a plain Python version that removes documents filter by filter.

All texts are made up for the tests."""

import collections
import itertools
import re

from ledgerline.llm import filter_audit

DOCS = "doc_id long, text string, source string, part string, mask string"
PLAIN = " ".join(f"term{i}" for i in range(70))
ROWS = [
    (1, PLAIN, "a", "x", None), (2, PLAIN, "b", "x", None), (3, "two words", "a", None, "y"), (4, "two words", "a", None, "y"),
    (5, None, None, None, None), (6, "", None, None, None), (7, "WORD " * 60, "b", "x", "y"), (8, PLAIN + " | $", "a", None, None),
    (9, "so it is " * 30_000, "b", None, None), (10, " \n\t", "", None, None), (11, "Mixed & " * 50, "c", None, None),
    (12, PLAIN, "c", None, None), (13, "ÄÖ é", "a", None, None),
]
LABELS = [(1, 1, 0), (2, 0, 1), (4, 1, 1), (7, None, 1), (8, 0, None), (12, 1, 0), (12, 1, 0), (None, 1, 1), (99, 1, 1)]


def failed(text, seen):
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    fails = {"A": len(words) < 50, "B": 100 * len(set(words)) < 65 * len(words),
             "C": 100 * len(re.findall("[A-Z]", text)) > 5 * len(text), "D": bool(re.search(r"[#$%&*|]", text)), "E": text in seen}
    seen.add(text)
    return {f for f, bad in fails.items() if bad}


def plain_audit(rows, labels):
    seen, parts, marks = set(), collections.defaultdict(list), {i: (good, toxic) for i, good, toxic in labels}
    for doc, text, source, *_ in sorted(rows):
        parts[source or ""].append((failed(text or "", seen), *marks.get(doc, (0, 0))))
    out = {}
    for part, docs in parts.items():
        shapley = collections.Counter()
        for order in map("".join, itertools.permutations("ABCDE")):
            left = docs
            for step, name in enumerate(order, 1):
                here = [d for d in left if name in d[0]]
                left = [d for d in left if name not in d[0]]
                failing = [d for d in docs if name in d[0]]
                shapley[name] += len(here)
                out[part, order, step] = (len(left), len(here), len(failing) - len(here), sum(len(d[0]) == 1 for d in failing),
                                          sum(d[1] == 1 for d in here), sum(d[2] == 1 for d in here))
        for (p, order, step), counts in list(out.items()):
            if p == part:
                out[p, order, step] = (*counts, shapley[order[step - 1]])
    return out


def test_audit_equals_removing_filter_by_filter(spark):
    docs = spark.createDataFrame(ROWS, DOCS)
    labels = spark.createDataFrame(LABELS, "doc_id long, quality int, toxic int")
    rows = filter_audit.audit_filters(docs, labels).collect()
    assert {tuple(r)[:3]: tuple(r)[3:] for r in rows} == plain_audit(ROWS, LABELS)
    assert len(rows) == 600 * 4


def test_audit_of_odd_tables(spark):
    docs = spark.createDataFrame(ROWS, DOCS)
    labels = spark.createDataFrame(LABELS, "doc_id long, quality int, toxic int")
    assert filter_audit.audit_filters(docs.limit(0), labels).count() == 0
    again = spark.createDataFrame([(1, PLAIN, "a"), (1, PLAIN, "a"), (None, PLAIN, "a")], "doc_id long, text string, source string")
    last = filter_audit.audit_filters(again, labels.limit(0)).filter("filter_order = 'ABCDE' and step = 5").first()
    assert (last.kept, last.removed, last.good_lost) == (1, 2, 0)
