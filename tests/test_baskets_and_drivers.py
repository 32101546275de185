"""Association rules and attribute effects against plain counts and planted causes.

All sales and products here are made up for the tests.
"""

import random
from itertools import combinations

import numpy as np
from pyspark.sql import functions as F

from hemline.operators.effects import factor_effects
from hemline.plans import baskets, drivers, features
from tests.compare import diff


def expected_rules(orders, least):
    counts = {}
    for items in orders:
        for size in range(1, len(items) + 1):
            for some in combinations(sorted(items), size):
                counts[some] = counts.get(some, 0) + 1
    n, rows = len(orders), []
    for items, k in counts.items():
        for right in items if len(items) > 1 and k >= least else ():
            left = tuple(x for x in items if x != right)
            rows.append((",".join(left), right, len(left), k, k / n, k / counts[left], k * n / counts[left] / counts[right,]))
    return rows


def test_rules_of_every_size_equal_plain_counts(spark):
    rng = random.Random(1)
    orders = [set(rng.sample("abcdefgh", rng.randrange(1, 7))) | ({"10", "9"} if i % 3 else set()) for i in range(60)]
    rows = spark.createDataFrame([(sorted(o),) for o in orders], "items array<string>")
    got = baskets.association_rules(rows).collect()
    assert max(r["left_size"] for r in got) >= 3
    assert not diff(got, expected_rules(orders, 5))


def test_rules_need_no_table_of_all_products(spark, monkeypatch):
    def fit(*_):
        raise AssertionError("a fitted model keeps every product in the driver and in each task")

    monkeypatch.setattr("pyspark.ml.fpm.FPGrowth.fit", fit)
    orders = [set("abc")] * 7 + [set("ab"), set("bcd"), set("d")] + [{f"single {i}"} for i in range(50)]
    rows = spark.createDataFrame([(sorted(o, reverse=True),) for o in orders], "items array<string>")
    assert not diff(baskets.association_rules(rows).collect(), expected_rules(orders, 5))


def test_no_rules_without_enough_baskets(spark):
    rows = spark.createDataFrame([(["a", "b"],)] * 4, "items array<string>")
    assert baskets.association_rules(rows).count() == 0
    assert baskets.association_rules(rows.limit(0)).count() == 0


def test_pair_rules_are_the_affinity_pairs(spark, sf001):
    pairs = baskets.basket_rules(spark, sf001).where("left_size = 1").drop("left_size")
    assert not diff(pairs.collect(), features.basket_affinity(spark, sf001).collect())


def test_a_factor_that_rides_along_has_no_effect(spark):
    rng = random.Random(2)
    rows = []
    for _ in range(3000):
        price = rng.choice(("Low", "Low", "High"))
        shop = rng.choice(("Online", "Online", "Physical") if price == "High" else ("Online", "Physical", None))
        rows.append((price, shop, shop, 7.5 if price == "High" else 2.0))
    cases = spark.createDataFrame(rows, "price string, shop string, twin string, profit double")
    got = {(r.factor, r.value): r for r in factor_effects(cases, ["price", "shop"], F.col("profit")).collect()}
    assert abs(got["price", "High"].effect - 5.5) < 1e-9 and got["price", "Low"].effect == 0
    assert all(abs(r.effect) < 1e-9 for (factor, _), r in got.items() if factor == "shop")
    assert got["shop", "none"].cases == sum(r[1] is None for r in rows)
    # Two factors with the same values can't be told apart, which leaves the third known.
    twins = {(r.factor, r.value): r.effect for r in factor_effects(cases, ["price", "shop", "twin"], F.col("profit")).collect()}
    assert abs(twins["price", "High"] - 5.5) < 1e-9
    assert twins["shop", "Physical"] is None and twins["twin", "none"] is None
    assert factor_effects(cases.limit(0), ["price"], F.col("profit")).count() == 0


def test_profit_effects_equal_a_fit_over_all_lines(spark, sf001):
    lines = drivers.star_lines(spark, sf001).join(drivers.product_factors(spark, sf001).drop("category_group"), "sku")
    factors = [*drivers.PRODUCT_FACTORS, "store_type"]
    rows = lines.select(*[F.coalesce(F.col(f).cast("string"), F.lit("none")).alias(f) for f in factors],
                        F.col("profit").cast("double")).toPandas()
    got = drivers.profit_drivers(spark, sf001).collect()
    base = {r.factor: r.value for r in got if r.effect == 0}
    free = [(r.factor, r.value, r.effect) for r in got if r.value != base[r.factor]]
    design = np.column_stack([np.ones(len(rows))] + [rows[f] == v for f, v, _ in free]).astype(float)
    fit = np.linalg.lstsq(design, rows["profit"], rcond=None)[0]
    assert np.allclose(fit[1:], [e for _, _, e in free], atol=1e-6)
