"""Rebuild the whole warehouse from the raw tables in one run."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hemline.functions import text
from hemline.plans import brands, catalog, customers, features, loads
from hemline.plans.common import current_customers
from hemline.plans.inventory import distinct_counts
from hemline.sources.tables import commit_version, count_rows, new_version, read_table, write_table

log = logging.getLogger(__name__)

PARTITIONS = {"fact_sales": ["sale_month"], "fact_inventory": ["snapshot_date"]}


def refresh_warehouse(spark: SparkSession, tables_dir: str, dst: str) -> DataFrame:
    """Write all tables as one new version below ``dst`` and count their rows.

    The version is committed after its last table, so readers see either all
    new tables or all old ones. The brand checks are logged and kept beside
    the tables as ``brand_master_checks``.
    """
    version = new_version(dst)
    master, aliases = brands.master_and_aliases(brands.raw_brands(spark, tables_dir))
    tables = catalog_tables(spark, tables_dir, aliases) | {
        "dim_store": read_table(spark, tables_dir, "stores"),
        "dim_customer": current_customers(spark, tables_dir),
        "fact_sales": loads.price_records(read_table(spark, tables_dir, "order_lines")),
        "fact_inventory": distinct_counts(spark, tables_dir),
        "brand_master": brands.master_table(master),
        "brand_alias": brands.alias_table(aliases),
        "analysis_rfm_segments": customers.segments(spark, tables_dir),
    }
    counts = []
    for name, table in tables.items():
        path = f"{version}/{name}"
        write_table(table, path, partition_by=PARTITIONS.get(name))
        counts.append((name, count_rows(spark.read.schema(table.schema).parquet(path))))
    links = spark.read.schema(tables["dim_product"].schema).parquet(f"{version}/dim_product").select(
        "product_id", F.col("brand_master_id").isNotNull().alias("linked"))
    checks = brands.check_master(master, aliases, links, read_table(spark, tables_dir, "brand_families"))
    write_table(checks, f"{version}/brand_master_checks")
    for check in checks.collect():
        log.log(logging.INFO if check["passed"] else logging.WARNING, "%s: %s", check["check"], check["observed"])
    commit_version(spark, version)
    return spark.createDataFrame(counts, "table_name string, rows bigint")


def catalog_tables(spark: SparkSession, tables_dir: str, aliases: DataFrame) -> dict[str, DataFrame]:
    """Products, their dimensions and their features, all with the same product ids."""
    parsed = catalog.with_attributes(catalog.scrape(spark, tables_dir)).checkpoint(eager=True)
    products = catalog.priced(catalog.dedupe(parsed))
    sizes = catalog.sizes(parsed)
    dims = {
        "dim_brand": catalog.brand_dimension(products),
        "dim_category": catalog.dimension(parsed, "category", "category_id", "category_name"),
        "dim_color": catalog.dimension(parsed, "color", "color_id", "color_name"),
        "dim_material": catalog.materials(parsed),
        "dim_size": sizes,
    }
    named = products.withColumn("brand", text.brand_from_name("name"))
    linked = (named.join(dims["dim_brand"].withColumnRenamed("brand_name", "brand"), "brand", "left")
              .join(aliases.select("brand", "brand_master_id"), "brand", "left")
              .join(dims["dim_category"].withColumnRenamed("category_name", "category"), "category", "left")
              .join(dims["dim_color"].withColumnRenamed("color_name", "color"), "color", "left")
              .join(dims["dim_material"].withColumnRenamed("material_desc", "about_me"), "about_me", "left"))
    edges = catalog.bucket_edges(products)
    return dims | {
        "dim_product": linked.select(
            "product_id", "sku", "name", "url", "brand_id", "brand_master_id", "category_id", "color_id",
            "material_id", F.col("price_num").alias("base_price")),
        "bridge_product_size": catalog.bridge(products, sizes),
        "fact_product_attributes": catalog.attributes(products).select(
            "product_id", F.col("price_num").alias("price"),
            catalog.bucket("price_num", *edges).alias("price_bucket"), "desc_length_chars", "num_sizes",
            "num_images", text.neutral_color("color").alias("has_neutral_color")),
        "fact_product_features": features.cluster_products(spark, products.select(
            "product_id", "sku", "id_raw", "price", "category", "description")),
    }


def warehouse_refresh(spark: SparkSession, tables_dir: str) -> DataFrame:
    return refresh_warehouse(spark, tables_dir, catalog.warehouse_path(spark, tables_dir, "all_tables"))
