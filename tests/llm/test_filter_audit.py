"""The filter audit against applying the filters one by one, on made-up documents."""

import random
import re
from collections import Counter
from itertools import permutations

from hemline.llm import filter_audit
from hemline.llm.common import DOCUMENT_SCHEMA, LABEL_SCHEMA

LABELS = [(0, 1, 0), (3, 1, 1), (4, None, 1), (5, 0, None), (9, 1, 0), (20, 1, 1), (999, 1, 1)]


def texts():
    rng = random.Random(2)
    for i in range(60):
        words = [rng.choice("abcdefghij") * rng.randrange(1, 9) for _ in range(rng.choice((10, 49, 50, 90)))]
        text = " ".join(words) + rng.choice(("", "", " $5", " #", "\n"))
        yield text.upper() if rng.random() < 0.2 else text
    yield from (None, "", " \t", "A", "é　ü  a \n b", "word " * 20_000)


def fails(text, earlier):
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    return {"A": len(words) < 50, "B": 100 * len(set(words)) < 65 * len(words),
            "C": 100 * len(re.findall("[A-Z]", text)) > 5 * len(text), "D": bool(re.search(r"[#$%&*|]", text)),
            "E": text in earlier}


def expected(rows, labels):
    marks, seen, docs = {i: (q == 1, t == 1) for i, q, t in labels}, set(), []
    for doc_id, text, _, source, _ in sorted(rows, key=lambda r: r[0]):
        docs.append((source or "", fails(text or "", seen), *marks.get(doc_id, (False, False))))
        seen.add(text or "")
    out, removed_by = {}, Counter()
    for part in {d[0] for d in docs}:
        for order in permutations("ABCDE"):
            left = [d for d in docs if d[0] == part]
            for step, f in enumerate(order, 1):
                gone, failing = [d for d in left if d[1][f]], [d for d in docs if d[0] == part and d[1][f]]
                left = [d for d in left if not d[1][f]]
                removed_by[part, f] += len(gone)
                out[part, "".join(order), step] = [
                    len(left), len(gone), len(failing) - len(gone), sum(sum(d[1].values()) == 1 for d in failing),
                    sum(d[2] for d in gone), sum(d[3] for d in gone)]
    return {(p, o, s): (*v, removed_by[p, o[s - 1]]) for (p, o, s), v in out.items()}


def test_audit_equals_filtering_step_by_step(spark):
    some = list(texts())
    rows = [(i, t, None, ("a", "b", None, "")[i % 4], None) for i, t in enumerate(some + some[10:30] + ["A", None])]
    docs = spark.createDataFrame(rows, DOCUMENT_SCHEMA).repartition(3)
    counts = filter_audit.masked_counts(docs, spark.createDataFrame(LABELS, LABEL_SCHEMA))
    got = filter_audit.filter_interactions(counts, "ABCDE").collect()
    assert len(got) == 3 * 600
    assert {tuple(r[:3]): tuple(r[3:]) for r in got} == expected(rows, LABELS)


def test_no_documents(spark):
    none = spark.createDataFrame([], DOCUMENT_SCHEMA)
    counts = filter_audit.masked_counts(none, spark.createDataFrame([], LABEL_SCHEMA))
    assert filter_audit.filter_interactions(counts, "ABCDE").count() == 0
