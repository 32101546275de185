"""What drives profit, and what makes a customer a Champion, each attribute by itself."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hemline.functions import text
from hemline.operators.effects import factor_effects
from hemline.operators.quantiles import exact_quantiles
from hemline.plans.catalog import bucket, bucket_edges, first_products, priced, product_brands
from hemline.plans.common import star_lines
from hemline.plans.customers import customer_page

PRODUCT_FACTORS = ["price_bucket", "neutral_color", "premium_brand", "category_group"]
BEST_SEGMENT = "Champions"


def product_factors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Price bucket, neutral colour, premium brand and category group per sku.

    A brand is premium if its mean price is in the top quarter of brands; a
    brand without prices is neither premium nor not.
    """
    prods = product_brands(priced(first_products(spark, tables_dir, "name", "category", "price", "color"))).select(
        "sku", "brand", "price_num", text.category_group("category").alias("category_group"),
        text.neutral_color("color").alias("neutral_color")).checkpoint(eager=True)
    brands = prods.where("brand IS NOT NULL AND price_num IS NOT NULL").groupBy("brand").agg(
        F.avg(F.col("price_num").cast("double")).alias("mean_price")).checkpoint(eager=True)
    (top,) = exact_quantiles(brands, "mean_price", [0.75])
    premium = brands.select("brand", (F.col("mean_price") >= F.lit(top)).alias("premium_brand"))
    labelled = prods.withColumn("price_bucket", bucket("price_num", *bucket_edges(prods)))
    named = labelled.where(F.col("brand").isNotNull()).join(premium, "brand", "left")
    unnamed = labelled.where(F.col("brand").isNull()).withColumn("premium_brand", F.lit(None).cast("boolean"))
    return named.unionByName(unnamed).select("sku", *PRODUCT_FACTORS)


def profit_drivers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Effects on the profit of a sales line."""
    lines = star_lines(spark, tables_dir).select("sku", "store_type", "profit")
    return factor_effects(lines.join(product_factors(spark, tables_dir), "sku"),
                          [*PRODUCT_FACTORS, "store_type"], F.col("profit"))


def segment_drivers(spark: SparkSession, tables_dir: str, segment: str = BEST_SEGMENT) -> DataFrame:
    """Effects on a buying customer's chance of being in a segment."""
    buyers = customer_page(spark, tables_dir).where(F.col("segment").isNotNull())
    return factor_effects(buyers, ["region", "favourite_group"], (F.col("segment") == segment).cast("int"))


def driver_effects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What drives a line's profit and what makes a Champion, the other attributes held fixed."""
    return (profit_drivers(spark, tables_dir).select(F.lit("profit").alias("target"), "*")
            .unionByName(segment_drivers(spark, tables_dir).select(F.lit("champion").alias("target"), "*")))
