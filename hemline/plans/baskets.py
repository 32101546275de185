"""Buying patterns of any size: what joins a basket that already holds certain products."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hemline.plans.common import star_lines
from hemline.session import checkpoint_root

MIN_ORDERS = 5

RULE_SCHEMA = ("left_skus string, right_sku string, left_size int, orders bigint, support double, "
               "confidence double, lift double")


def frequent_sets(baskets: DataFrame, items: str, min_orders: int) -> DataFrame:
    """Every set of products that at least ``min_orders`` baskets hold, with their number.

    ``items`` is an array of distinct products. Sets grow by one product at a
    time: two frequent sets of a basket that differ in their last product alone
    make a larger one. Equal baskets count as one with a weight. All of this is
    joins and counts, so neither a task nor the driver holds all products.
    """
    checkpoint_root(baskets.sparkSession)
    found = baskets.select(F.explode(items).alias("item")).groupBy("item").agg(
        F.count(F.lit(1)).alias("freq")).where(F.col("freq") >= min_orders).select(
        F.array("item").alias("items"), "freq").checkpoint(eager=True)
    alike = (baskets.where(F.size(items) > 1).groupBy(F.array_sort(items).alias("items"))
             .agg(F.count(F.lit(1)).alias("weight"))
             .withColumn("basket", F.monotonically_increasing_id()).checkpoint(eager=True))
    # A set within a basket: its last product, and those before it.
    sets = alike.select("basket", "weight", F.array().cast("array<string>").alias("before"),
                        F.explode("items").alias("last"))
    levels = [found]
    while True:
        common = levels[-1].select(F.slice("items", 1, F.size("items") - 1).alias("before"),
                                   F.element_at("items", -1).alias("last"))
        sets = sets.join(common, ["before", "last"], "left_semi").checkpoint(eager=True)
        more = sets.select("basket", "before", F.col("last").alias("next"))
        sets = sets.join(more, ["basket", "before"]).where(F.col("last") < F.col("next")).select(
            "basket", "weight", F.concat("before", F.array("last")).alias("before"), F.col("next").alias("last"))
        grown = sets.groupBy("before", "last").agg(F.sum("weight").alias("freq")).where(
            F.col("freq") >= min_orders).select(
            F.concat("before", F.array("last")).alias("items"), "freq").checkpoint(eager=True)
        if grown.isEmpty():
            return reduce(DataFrame.unionByName, levels)
        levels.append(grown)


def association_rules(baskets: DataFrame, items: str = "items", min_orders: int = MIN_ORDERS) -> DataFrame:
    """Rules from one or more products to one other, both ways and of every size.

    ``baskets`` is read several times and should be stored. All products of a
    rule occur together in at least ``min_orders`` baskets.
    """
    n = float(baskets.count())
    sets = frequent_sets(baskets, items, min_orders).checkpoint(eager=True)
    whole = sets.where(F.size("items") > 1).select(
        F.col("freq").alias("orders"), "items", F.explode("items").alias("right_sku")).withColumn(
        "left", F.array_remove("items", F.col("right_sku")))
    left = sets.select(F.col("items").alias("left"), F.col("freq").alias("left_orders"))
    right = sets.where(F.size("items") == 1).select(
        F.col("items")[0].alias("right_sku"), F.col("freq").alias("right_orders"))
    return whole.join(left, "left").join(right, "right_sku").select(
        F.array_join("left", ",").alias("left_skus"), "right_sku", F.size("left").alias("left_size"), "orders",
        (F.col("orders") / F.lit(n)).alias("support"),
        (F.col("orders") / F.col("left_orders")).alias("confidence"),
        (F.col("orders") * F.lit(n) / (F.col("left_orders") * F.col("right_orders"))).alias("lift"))


def basket_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Association rules over the orders of all known shops and categorised products."""
    baskets = (star_lines(spark, tables_dir).where(F.col("order_id").isNotNull())
               .groupBy("order_id").agg(F.collect_set("sku").alias("items")))
    return association_rules(baskets.select("items").checkpoint(eager=True))
