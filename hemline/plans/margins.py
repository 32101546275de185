"""Reports on what is left of revenue and what the stock is worth."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hemline.functions import text
from hemline.functions.money import ratio
from hemline.operators.asof import as_of_join
from hemline.plans.common import catalog_products, star_lines
from hemline.plans.inventory import stock_rows
from hemline.plans.sales import kpis
from hemline.schemas import TOTAL
from hemline.sources.tables import read_table


def store_kpis_monthly(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The headline sales measures of every store in every month with sales."""
    lines = star_lines(spark, tables_dir).withColumn("year_month", F.date_format("sold_at", "yyyy-MM"))
    return kpis(lines, ["store_id", "store_name", "year_month"])


def discount_effect(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Revenue, profit, units and margin per discount step and category."""
    return star_lines(spark, tables_dir).groupBy("discount", "category").agg(
        F.sum("total_amount").cast(TOTAL).alias("revenue"), F.sum("profit").cast(TOTAL).alias("profit"),
        F.sum(F.col("quantity").cast("long")).alias("units"), F.count(F.lit(1)).alias("lines")).withColumn(
        "margin", ratio(F.col("profit"), F.col("revenue")))


def net_revenue(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Revenue less refunds, and the share of units sent back, per month of sale and category.

    Returns of lines that no report knows form a row of their own, without month
    and category, so that the refunds add up to those of the whole table.
    """
    lines = star_lines(spark, tables_dir).select(
        "transaction_id", F.date_format("sold_at", "yyyy-MM").alias("year_month"), "category", "total_amount",
        F.col("quantity").cast("long").alias("sold"))
    returned = read_table(spark, tables_dir, "returns").groupBy("transaction_id").agg(
        F.sum("refund").alias("refund"), F.sum(F.col("quantity").cast("long")).alias("back"))

    def total(column: str) -> Column:
        return F.coalesce(F.sum(column), F.lit(0))

    sums = lines.join(returned, "transaction_id", "full_outer").groupBy("year_month", "category").agg(
        total("total_amount").cast(TOTAL).alias("revenue"), total("refund").cast(TOTAL).alias("refunds"),
        total("sold").alias("units"), total("back").alias("returned_units"))
    return sums.select(
        "year_month", "category", "revenue", "refunds",
        (F.col("revenue") - F.col("refunds")).cast(TOTAL).alias("net_revenue"), "units", "returned_units",
        ratio(F.col("returned_units"), F.col("units")).alias("return_rate"))


def stock_value(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Units and their value at purchase cost per count date, store and category group.

    Each count takes the price in force on its date; units of products without
    a price yet are reported beside the value.
    """
    counts = stock_rows(spark, tables_dir).groupBy("snapshot_date", "store_id", "sku").agg(
        F.sum(F.col("stock_on_hand").cast("long")).alias("units"))
    costed = as_of_join(counts, read_table(spark, tables_dir, "purchase_prices"), ["sku"],
                        "snapshot_date", "valid_from", "price")
    groups = catalog_products(spark, tables_dir, "category").select(
        "sku", text.category_group("category").alias("category_group"))
    cost = F.col("price.unit_cost")
    return costed.join(groups, "sku").groupBy("snapshot_date", "store_id", "category_group").agg(
        F.sum("units").alias("units"),
        F.coalesce(F.sum(F.col("units") * cost), F.lit(0)).cast(TOTAL).alias("value"),
        F.sum(F.when(cost.isNull(), F.col("units")).otherwise(0)).alias("unpriced_units"))
