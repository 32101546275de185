"""Sketch-based measures for very large inputs.

HyperLogLog++ distinct counts and Greenwald-Khanna quantiles keep a fixed
small state per group, however many rows the group has.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hemline.plans.common import valid_lines
from hemline.plans.stats import catalog_prices

DISTINCT_RSD = 0.01
QUANTILE_ACCURACY = 10_000


def approx_distinct_customers_by_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    lines = valid_lines(spark, tables_dir, "sold_at", "customer_id")
    return lines.groupBy(F.date_format("sold_at", "yyyy-MM").alias("year_month")).agg(
        F.approx_count_distinct("customer_id", DISTINCT_RSD).alias("customers"))


def approx_price_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    p = catalog_prices(spark, tables_dir).withColumn("x", F.col("price").cast("double"))
    q = p.groupBy("category").agg(
        F.count(F.lit(1)).alias("products"),
        F.percentile_approx("x", [0.25, 0.5, 0.75], QUANTILE_ACCURACY).alias("q"))
    return q.select("category", "products", F.col("q")[0].alias("q25"),
                    F.col("q")[1].alias("q50"), F.col("q")[2].alias("q75"))


def approx_top_skus(spark: SparkSession, tables_dir: str, share: float = 0.01) -> DataFrame:
    """Skus carrying at least ``share`` of all units sold.

    A per-sku sum with map-side combining already has a state of one
    number per sku, so it is computed exactly; the hot sku that carries a
    large part of all lines is reduced within each task before the shuffle.
    """
    lines = valid_lines(spark, tables_dir, "sku", "quantity").select("sku", F.col("quantity").cast("long").alias("q"))
    per = lines.groupBy("sku").agg(F.sum("q").alias("units")).checkpoint(eager=True)
    total = per.agg(F.sum("units").alias("u")).first()["u"] or 0
    return per.where(F.col("units") >= F.lit(share * total)).select("sku", "units")
