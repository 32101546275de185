"""Hard negatives against a plain search over all pairs, on made-up vectors."""

import math
import random

from hemline.llm import hard_negatives

SCHEMA = "vec_id long, embedding array<float>, label int, slot string"


def expected(rows, anchors, positives=5, negatives=5, percent=80):
    def score(a, b):
        return sum(x * y for x, y in zip(a[1], b[1]))

    out = set()
    usable = [(i, [math.floor(256 * x) for x in v], label) for i, v, label, _ in rows
              if label is not None and v is not None and all(x is not None and math.isfinite(x) for x in v)]
    for a in (r for r in usable if r[0] in anchors):
        others = sorted((-score(a, b), b[0], b[2]) for b in usable if b[0] != a[0])
        for s, positive, _ in [o for o in others if o[2] == a[2]][:positives]:
            fits = [(n, i) for n, i, label in others if label != a[2] and percent * -s <= 100 * -n <= 100 * -s]
            out |= {(a[0], positive, rank, i, -s, -n) for rank, (n, i) in enumerate(fits[:negatives], 1)}
    return out


def vectors(n, seed=3, size=12):
    """Rows around a few centres, with ties and rows that must not take part."""
    rng = random.Random(seed)
    centres = [[rng.uniform(-1, 1) for _ in range(size)] for _ in range(4)]
    rows = [(i, [round(c + rng.uniform(-0.3, 0.3), 1) for c in centres[i % 4]], rng.randrange(3), "x") for i in range(n)]
    odd = [(None, 1), (rows[0][1], None), ([0.5, None] * 6, 1), ([math.nan] * size, 1), ([math.inf] + [0.0] * 11, 2),
           ([], 1), ([1.0, 1.0], 2), ([0.0] * size, 0)]
    return rows + [(n + i, v, label, None) for i, (v, label) in enumerate(odd)]


def test_negatives_equal_a_search_over_all_pairs(spark):
    rows = vectors(400)
    usable = hard_negatives.usable_vectors(spark.createDataFrame(rows, SCHEMA).repartition(5))
    found = hard_negatives.hard_negatives(usable, usable.where("id % 10 = 0"))
    got = [tuple(r) for r in found.collect()]
    assert len(got) == len(set(got)) > 100
    # Components are stored as floats, which tenths are not; take the stored values.
    stored = [(r.vec_id, r.embedding, r.label, None) for r in spark.createDataFrame(rows, SCHEMA).collect()]
    assert set(got) == expected(stored, {i for i in range(0, 410, 10)})


def test_more_anchors_than_one_pass_takes(spark, monkeypatch):
    usable = hard_negatives.usable_vectors(spark.createDataFrame(vectors(120), SCHEMA))
    whole = {tuple(r) for r in hard_negatives.hard_negatives(usable, usable.where("id % 5 = 0")).collect()}
    monkeypatch.setattr(hard_negatives, "ANCHORS_AT_ONCE", 7)
    parts = hard_negatives.hard_negatives(usable, usable.where("id % 5 = 0"))
    assert {tuple(r) for r in parts.collect()} == whole and whole


def test_no_rows_and_no_anchors(spark):
    usable = hard_negatives.usable_vectors(spark.createDataFrame(vectors(20), SCHEMA))
    assert hard_negatives.hard_negatives(usable, usable.where("id < 0")).count() == 0
    none = usable.where("id < 0")
    assert hard_negatives.hard_negatives(none, none).count() == 0
