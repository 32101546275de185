"""Operators against brute force and pandas on small random inputs."""

import random
from decimal import Decimal
from fractions import Fraction

import numpy as np
import pandas as pd

from hemline.functions.money import line_economics
from hemline.operators import quantiles
from hemline.operators.numbering import number_rows, running_totals
from hemline.operators.quantiles import exact_quantiles
from hemline.operators.versions import first_per_key, latest_per_key


def lcs_py(a, b):
    prev = [0] * (len(b) + 1)
    for ca in a:
        cur = [0]
        for j, cb in enumerate(b):
            cur.append(prev[j] + 1 if ca == cb else max(prev[j + 1], cur[j]))
        prev = cur
    return prev[-1]


def similar_py(a, b, gap):
    if gap is not None and abs(len(a) - len(b)) > gap:
        return False
    return 20 * lcs_py(a, b) >= 9 * (len(a) + len(b))


def test_line_economics(spark):
    df = spark.createDataFrame([(Decimal("20.00"), Decimal("0.10"), Decimal("0.50"), 2),
                                (Decimal("26.75"), Decimal("0.50"), Decimal("0.40"), 1)],
                               "list_price decimal(18,2), discount decimal(4,2), margin decimal(4,2), quantity int")
    r = line_economics(df).collect()
    assert (r[0].unit_price, r[0].total_amount, r[0].unit_cost, r[0].total_cost, r[0].profit) == \
        (Decimal("18.00"), Decimal("36.00"), Decimal("10.00"), Decimal("20.00"), Decimal("16.00"))
    # 13.375 rounds half up to 13.38
    assert r[1].unit_price == Decimal("13.38")


def test_latest_and_first_per_key(spark):
    df = spark.createDataFrame([(1, 10, "a"), (1, 20, "b"), (1, 20, "b"), (2, 5, "c")],
                               "k int, v int, x string")
    assert sorted(tuple(r) for r in latest_per_key(df, "k", "v").collect()) == [(1, 20, "b"), (2, 5, "c")]
    assert sorted(tuple(r) for r in first_per_key(df, "k", "v").collect()) == [(1, 10, "a"), (2, 5, "c")]


def test_number_rows_matches_sort(spark):
    rnd = random.Random(7)
    keys = rnd.sample(range(100000), 3000)
    df = spark.createDataFrame([(k,) for k in keys], "k long").repartition(5)
    got = {r.k: r.n for r in number_rows(df, ["k"], "n", partitions=7).collect()}
    assert got == {k: i + 1 for i, k in enumerate(sorted(keys))}


def test_running_totals(spark):
    rows = [(i, Decimal(random.Random(i).randint(1, 999)) / 100) for i in range(500)]
    df = spark.createDataFrame(rows, "k long, v decimal(18,2)")
    got = running_totals(df, ["k"], "pos", "v", "cum", partitions=6).orderBy("k").collect()
    cum = np.cumsum([float(v) for _, v in rows])
    assert [r.pos for r in got] == list(range(1, 501))
    assert np.allclose([float(r.cum) for r in got], cum)


def test_exact_quantiles_match_pandas(spark):
    rnd = random.Random(3)
    for n in (1, 2, 4, 7, 50, 1001):
        vals = [rnd.randint(0, 40) for _ in range(n)]
        df = spark.createDataFrame([(v,) for v in vals] + [(None,)], "x int")
        probs = [Fraction(1, 5), Fraction(2, 5), Fraction(3, 5), Fraction(4, 5), Fraction(1, 3)]
        got = exact_quantiles(df, "x", probs)
        want = pd.Series(vals).quantile([float(p) for p in probs]).tolist()
        assert np.allclose([float(g) for g in got], want), (n, got, want)


def test_quantiles_of_many_distinct_values(spark, monkeypatch):
    monkeypatch.setattr(quantiles, "DRIVER_VALUES", 3)
    df = spark.createDataFrame([(v % 50,) for v in range(201)] + [(None,)], "x int")
    assert exact_quantiles(df, "x", [0, Fraction(1, 2), 1]) == [0, 24, 49]


def test_price_edges_are_exact(spark):
    df = spark.createDataFrame([(Decimal(v),) for v in ("10", "20", "30", "40")] + [(None,)],
                               "p decimal(18,2)")
    q33, q66 = exact_quantiles(df, "p", [0.33, 0.66])
    assert (q33, q66) == (Decimal("19.9"), Decimal("29.8"))


def test_checkpoint_root_is_stable(spark):
    from hemline.session import checkpoint_root, work_path

    assert checkpoint_root(spark) == checkpoint_root(spark)
    assert work_path(spark, "a") == work_path(spark, "a")
