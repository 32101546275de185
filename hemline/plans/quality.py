"""Data-quality checks as tables of (check, observed, passed).

Each check is an aggregate or an anti-join; results are a handful of rows
that can be stored, trended and alerted on instead of printed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hemline.plans.common import valid_lines
from hemline.plans.inventory import distinct_counts
from hemline.sources.tables import read_table

CHECK_SCHEMA = "check string, observed bigint, passed boolean"


def _rows(spark: SparkSession, rows: list[tuple[str, int]], ok) -> DataFrame:
    return spark.createDataFrame([(c, int(v), bool(ok(v))) for c, v in rows], CHECK_SCHEMA)


def table_volumes(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = {n: read_table(spark, tables_dir, n) for n in
         ("catalog_scrape", "order_lines", "stock_snapshots", "shoppers", "stores")}
    ol = t["order_lines"].agg(F.count(F.lit(1)).alias("rows"),
                              F.count_distinct("order_id").alias("orders"),
                              F.count_distinct("transaction_id").alias("lines")).first()
    ss = t["stock_snapshots"].agg(F.count(F.lit(1)).alias("rows"),
                                  F.count_distinct("sku").alias("skus")).first()
    rows = [
        ("catalog_scrape.rows", t["catalog_scrape"].count()),
        ("order_lines.rows", ol["rows"]),
        ("stock_snapshots.rows", ss["rows"]),
        ("shoppers.rows", t["shoppers"].count()),
        ("stores.rows", t["stores"].count()),
        ("order_lines.orders", ol["orders"]),
        ("order_lines.lines", ol["lines"]),
        ("stock_snapshots.skus", ss["skus"]),
    ]
    return _rows(spark, rows, lambda v: v > 0)


def orphan_count(child: DataFrame, parent: DataFrame, key: str) -> int:
    """Child rows with a non-null key that no parent row carries."""
    keys = parent.select(key).where(F.col(key).isNotNull()).distinct()
    return child.where(F.col(key).isNotNull()).join(keys, key, "left_anti").count()


def orphan_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    lines = valid_lines(spark, tables_dir, "sku", "store_id", "customer_id")
    stock = distinct_counts(spark, tables_dir).select("sku", "store_id")
    cat = read_table(spark, tables_dir, "catalog_scrape").select("sku")
    shops = read_table(spark, tables_dir, "stores").select("store_id")
    cust = read_table(spark, tables_dir, "shoppers").select("customer_id")
    rows = [
        ("order_lines.sku", orphan_count(lines, cat, "sku")),
        ("order_lines.store_id", orphan_count(lines, shops, "store_id")),
        ("order_lines.customer_id", orphan_count(lines, cust, "customer_id")),
        ("stock_snapshots.sku", orphan_count(stock, cat, "sku")),
        ("stock_snapshots.store_id", orphan_count(stock, shops, "store_id")),
    ]
    return _rows(spark, rows, lambda v: v == 0)


def key_violations(spark: SparkSession, tables_dir: str) -> DataFrame:
    cat = read_table(spark, tables_dir, "catalog_scrape").agg(
        F.count_if(F.col("sku").isNull()).alias("sku_null"),
        (F.count("sku") - F.count_distinct("sku")).alias("sku_dup"),
        F.count_if(F.col("category").isNull()).alias("cat_null"),
        F.count_if(F.col("color").isNull()).alias("color_null")).first()
    ol = read_table(spark, tables_dir, "order_lines").agg(
        (F.count(F.lit(1)) - F.count_distinct("transaction_id")).alias("d")).first()
    sh = read_table(spark, tables_dir, "shoppers").agg(
        (F.count(F.lit(1)) - F.count_distinct("customer_id")).alias("d")).first()
    ss = read_table(spark, tables_dir, "stock_snapshots")
    ss_dup = ss.count() - ss.select("snapshot_date", "store_id", "sku").distinct().count()
    rows = [
        ("catalog_scrape.sku.null", cat["sku_null"]),
        ("catalog_scrape.sku.duplicate", cat["sku_dup"]),
        ("catalog_scrape.category.null", cat["cat_null"]),
        ("catalog_scrape.color.null", cat["color_null"]),
        ("order_lines.transaction_id.duplicate", ol["d"]),
        ("shoppers.customer_id.duplicate", sh["d"]),
        ("stock_snapshots.key.duplicate", ss_dup),
    ]
    return _rows(spark, rows, lambda v: v == 0)
