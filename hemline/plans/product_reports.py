"""Reports that set the catalog beside its sales and stock.

Sales and stock are summed per sku before they meet the products, so that the
joins carry one row per sku and not one per sales line.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hemline.functions import text
from hemline.functions.literals import parse_images
from hemline.functions.money import line_economics, ratio
from hemline.operators.numbering import number_rows
from hemline.plans.brands import master_and_aliases, raw_brands
from hemline.plans.catalog import bucket, bucket_edges, first_products, priced
from hemline.plans.common import catalog_products, in_dates, star_lines, stores, valid_lines
from hemline.plans.inventory import known_counts, latest_rows, stock_rows
from hemline.schemas import TOTAL


def sku_sales(lines: DataFrame) -> DataFrame:
    """Revenue, profit, units and lines of each sku."""
    return lines.groupBy("sku").agg(
        F.sum("total_amount").cast(TOTAL).alias("revenue"), F.sum("profit").cast(TOTAL).alias("profit"),
        F.sum(F.col("quantity").cast("long")).alias("units"), F.count(F.lit(1)).alias("lines"))


def store_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Priced lines of known stores, whether or not the catalog has a category for them."""
    shops = stores(spark, tables_dir).select("store_id")
    lines = valid_lines(spark, tables_dir, "store_id", "sku", "quantity", "list_price", "discount", "margin")
    return line_economics(lines.join(shops, "store_id", "left_semi"))


def _or_zero(name: str, kind="long"):
    return F.coalesce(name, F.lit(0)).cast(kind).alias(name)


def product_page(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per product with its picture, price, sales, margin and current stock."""
    products = priced(first_products(spark, tables_dir, "name", "category", "price", "images"))
    products = products.select(
        "sku", F.col("name").alias("product_name"), "category", F.col("price_num").alias("price"),
        F.get(parse_images("images").getField("items"), F.lit(0)).alias("image_url"))
    stock = latest_rows(known_counts(spark, tables_dir)).groupBy("sku").agg(
        F.sum(F.col("stock_on_hand").cast("long")).alias("stock"))
    return (products.join(sku_sales(store_sales(spark, tables_dir)), "sku", "left")
            .join(stock, "sku", "left")
            .select("sku", "product_name", "category", "price", "image_url",
                    _or_zero("revenue", TOTAL), _or_zero("profit", TOTAL),
                    ratio(F.col("profit"), F.col("revenue")).alias("margin"), _or_zero("units"), "stock"))


def category_leaders(spark: SparkSession, tables_dir: str, by_products: int = 20,
                     by_revenue: int = 10) -> DataFrame:
    """The categories with the most products and those with the highest revenue."""
    products = (first_products(spark, tables_dir, "category").where(F.col("category").isNotNull())
                .groupBy("category").agg(F.count(F.lit(1)).alias("value")))
    revenue = star_lines(spark, tables_dir).groupBy("category").agg(F.sum("total_amount").alias("value"))
    return _leaders(products, "products", by_products).unionByName(_leaders(revenue, "revenue", by_revenue))


def _leaders(values: DataFrame, ranking: str, k: int) -> DataFrame:
    order = [F.col("value").desc(), F.col("category").asc()]
    return values.orderBy(*order).limit(k).select(
        F.lit(ranking).alias("ranking"), F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
        "category", F.col("value").cast(TOTAL).alias("value"))


def brand_scorecard(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Products and sales per canonical brand, all its spellings taken together.

    Products without a canonical brand share the row whose brand is null.
    """
    _, aliases = master_and_aliases(raw_brands(spark, tables_dir))
    products = first_products(spark, tables_dir, "name").select(
        "sku", text.brand_from_name("name").alias("brand"))
    spelled = products.join(sku_sales(star_lines(spark, tables_dir)), "sku", "left").groupBy("brand").agg(
        F.count(F.lit(1)).alias("products"), F.sum("revenue").alias("revenue"),
        F.sum("profit").alias("profit"), F.sum("units").alias("units"))
    brands = spelled.join(aliases.select("brand", "brand_canonical"), "brand", "left")
    return (brands.groupBy("brand_canonical").agg(
                F.count("brand").alias("spellings"), F.sum("products").alias("products"),
                F.sum("revenue").alias("revenue"), F.sum("profit").alias("profit"), F.sum("units").alias("units"))
            .select("brand_canonical", "spellings", "products", _or_zero("revenue", TOTAL),
                    _or_zero("profit", TOTAL), _or_zero("units"),
                    ratio(F.col("profit"), F.col("revenue")).alias("margin")))


def brand_slicer_totals(spark: SparkSession, tables_dir: str, start: dt.date = dt.date(2025, 10, 1),
                        end: dt.date = dt.date(2025, 12, 31), price_bucket: str = "High") -> DataFrame:
    """Sales and stock per brand for a range of dates and one price bucket.

    Both slicers reach both facts; a brand with neither sales nor stock left has no row.
    """
    edges = bucket_edges(priced(first_products(spark, tables_dir, "price")))
    products = priced(catalog_products(spark, tables_dir, "name", "price")).where(
        bucket("price_num", *edges) == price_bucket)
    products = products.select("sku", text.brand_from_name("name").alias("brand"))
    sold = star_lines(spark, tables_dir).where(in_dates(start, end))
    counted = stock_rows(spark, tables_dir).where(F.col("snapshot_date").between(start, end))
    sales = sku_sales(sold).select("sku", "lines", "revenue")
    stock = counted.groupBy("sku").agg(
        F.count(F.lit(1)).alias("stock_rows"), F.sum(F.col("stock_on_hand").cast("long")).alias("stock"))
    totals = sales.unionByName(stock, allowMissingColumns=True).join(products, "sku").groupBy("brand").agg(
        *[F.sum(c).alias(c) for c in ("lines", "revenue", "stock_rows", "stock")])
    return totals.select("brand", _or_zero("lines"), _or_zero("revenue", TOTAL),
                         _or_zero("stock_rows"), _or_zero("stock"))


def best_seller_stockouts(spark: SparkSession, tables_dir: str, groups: int = 5) -> DataFrame:
    """Share of stock counts that found nothing, per store type and popularity.

    Popularity 1 holds the fifth of the counted skus that sells best.
    """
    types = stores(spark, tables_dir).select("store_id", "store_type")
    counts = (stock_rows(spark, tables_dir).join(types, "store_id").groupBy("store_type", "sku")
              .agg(F.count(F.lit(1)).alias("counts"),
                   F.count_if(F.col("stock_on_hand") <= 0).alias("out_of_stock"))
              .checkpoint(eager=True))
    units = sku_sales(store_sales(spark, tables_dir)).select("sku", "units")
    skus = counts.select("sku").distinct().join(units, "sku", "left").select(
        "sku", (-F.coalesce("units", F.lit(0))).alias("fewest"))
    ranked = number_rows(skus, ["fewest", "sku"], "position")
    n = max(counts.agg(F.count_distinct("sku")).first()[0], 1)
    popularity = F.expr(f"1 + ({groups} * (position - 1)) div {n}").cast("int")
    g = counts.join(ranked.select("sku", popularity.alias("popularity")), "sku").groupBy(
        "store_type", "popularity").agg(F.sum("counts").alias("counts"), F.sum("out_of_stock").alias("out_of_stock"))
    return g.withColumn("out_share", ratio(F.col("out_of_stock"), F.col("counts")))
