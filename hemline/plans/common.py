"""Shared inputs of the reports: valid order lines, products and the star.

Dimension-side work (brand words, category families, short names) is done
once per product before joining, never once per sales line. The star itself is
computed once for a state of its input tables and stored by month of sale;
reports read it with a plain scan of the months and columns they need.
"""

from __future__ import annotations

import datetime as dt
import hashlib

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hemline.functions import text
from hemline.functions.literals import parse_images
from hemline.functions.money import line_economics
from hemline.operators.versions import first_per_key, latest_per_key
from hemline.session import warehouse_path
from hemline.sources.tables import current_path, read_table, table_path, table_state, write_version

STAR_INPUTS = ["order_lines", "catalog_scrape", "stores"]
STAR_PARTITION = "sale_month"


def valid_lines(spark: SparkSession, tables_dir: str, *cols: str) -> DataFrame:
    """Order lines, one record per transaction_id: the latest loaded_at.

    Exact re-deliveries collapse, and a corrected record that arrives later
    replaces the earlier one. Only ``cols`` (default: all) are read beside these two.
    """
    records = read_table(spark, tables_dir, "order_lines")
    if cols:
        records = records.select("transaction_id", "loaded_at", *cols)
    return latest_per_key(records, "transaction_id", "loaded_at")


def catalog_products(spark: SparkSession, tables_dir: str, *cols: str) -> DataFrame:
    """Per non-null sku, the catalog row scraped first (smallest id_raw).

    Only ``cols`` (default: all) are carried, so wide text such as the
    descriptions never travels through the shuffle unless it is needed.
    """
    cat = read_table(spark, tables_dir, "catalog_scrape").where(F.col("sku").isNotNull())
    if cols:
        cat = cat.select("sku", "id_raw", *[c for c in cols if c not in ("sku", "id_raw")])
    return first_per_key(cat, "sku", "id_raw")


def image_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(sku, num_images) of every product.

    Lists are parsed where they are read, so that only their lengths are shuffled.
    """
    items = parse_images("images").getField("items")
    counted = read_table(spark, tables_dir, "catalog_scrape").where(F.col("sku").isNotNull()).select(
        "sku", "id_raw", F.coalesce(F.size(items), F.lit(0)).alias("num_images"))
    return first_per_key(counted, "sku", "id_raw").drop("id_raw")


def stores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store dimension. It is a fixed, small table (one row per shop)."""
    return read_table(spark, tables_dir, "stores").select(
        "store_id", "store_name", F.col("region").alias("store_region"),
        F.col("type").alias("store_type"))


def current_customers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Latest profile version of each customer."""
    return latest_per_key(read_table(spark, tables_dir, "shoppers"),
                          "customer_id", "updated_at")


def star_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Categorised products keyed by sku, with per-product derived labels."""
    prods = (catalog_products(spark, tables_dir, "name", "category")
             .where(F.col("category").isNotNull())
             .select("sku", F.col("name").alias("product_name"), "category"))
    return (prods.withColumn("category_group", text.category_group("category"))
            .withColumn("brand", text.brand_from_name("product_name"))
            .withColumn("short_brand", text.short_brand("brand")))


def build_star(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Priced sales lines joined to store and product.

    Lines whose store is unknown or whose sku has no categorised product
    drop out. The store table is broadcast (a fixed, tiny dimension); the
    product join is left to adaptive execution, which broadcasts it when
    its measured size is small and otherwise splits hot skus across tasks.
    """
    # Few lines are repeats, so sorting the records for a first selection before
    # the shuffle would cost more than it saves: they are brought together first.
    records = read_table(spark, tables_dir, "order_lines").repartition("transaction_id")
    lines = latest_per_key(records, "transaction_id", "loaded_at")
    # The stores' texts are added last, so that they aren't shuffled with every line.
    lines = (lines.drop("loaded_at").join(star_products(spark, tables_dir), "sku")
             .join(F.broadcast(stores(spark, tables_dir)), "store_id"))
    return (line_economics(lines).withColumn("sale_date", F.to_date("sold_at"))
            .withColumn(STAR_PARTITION, F.date_format("sold_at", "yyyy-MM")))


def stored_star(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The star of the tables as they are now, from storage if it is there.

    The stored table is named after the files of its three inputs, so a new or
    changed file leads to a new star and an old one is never read by mistake.
    """
    state = "|".join(table_state(spark, table_path(tables_dir, name)) for name in STAR_INPUTS)
    base = warehouse_path(spark, tables_dir, "sales_star", hashlib.sha1(state.encode()).hexdigest()[:16])
    path = current_path(spark, base)
    star = build_star(spark, tables_dir)
    if path is None:
        path = write_version(star, base, partition_by=[STAR_PARTITION], gather=False)
    return spark.read.schema(star.schema).parquet(path)


def in_dates(start: dt.date, end: dt.date) -> Column:
    """Whether a star line was sold between two dates, both included.

    The month is compared as well, which spares reading the other months.
    """
    return (F.col("sale_date").between(F.lit(start), F.lit(end))
            & F.col(STAR_PARTITION).between(f"{start:%Y-%m}", f"{end:%Y-%m}"))


def star_lines(spark: SparkSession, tables_dir: str, brands: bool = False,
               customers: bool = False, images: bool = False) -> DataFrame:
    """The star's lines, on demand with brands, the customer's profile and image counts."""
    lines = stored_star(spark, tables_dir)
    if not brands:
        lines = lines.drop("brand", "short_brand")
    if images:
        lines = lines.join(image_counts(spark, tables_dir), "sku")
    if customers:
        cust = current_customers(spark, tables_dir).select(
            "customer_id", F.col("region").alias("customer_region"), "join_date", "gender")
        # Guest lines have no customer to look up; joining them would send
        # every null key to the same task, so they bypass the join.
        known = lines.where(F.col("customer_id").isNotNull()).join(cust, "customer_id", "left")
        guests = (lines.where(F.col("customer_id").isNull())
                  .withColumn("customer_region", F.lit(None).cast("string"))
                  .withColumn("join_date", F.lit(None).cast("timestamp_ntz"))
                  .withColumn("gender", F.lit(None).cast("string")))
        lines = known.unionByName(guests)
    return lines
