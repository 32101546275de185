"""Explicit schemas of the input tables.

Every source is read with its schema stated, never inferred, so that a
drifting feed fails at the scan instead of deep inside a report.
"""

from pyspark.sql.types import (
    DateType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

MONEY = DecimalType(18, 2)
RATE = DecimalType(4, 2)
TOTAL = DecimalType(28, 2)

CATALOG_SCRAPE = StructType([
    StructField("id_raw", LongType()),
    StructField("url", StringType()),
    StructField("name", StringType()),
    StructField("size", StringType()),
    StructField("category", StringType()),
    StructField("price", StringType()),
    StructField("color", StringType()),
    StructField("sku", StringType()),
    StructField("description", StringType()),
    StructField("images", StringType()),
])

ORDER_LINES = StructType([
    StructField("transaction_id", LongType()),
    StructField("order_id", StringType()),
    StructField("sold_at", TimestampNTZType()),
    StructField("store_id", LongType()),
    StructField("customer_id", LongType()),
    StructField("sku", StringType()),
    StructField("quantity", IntegerType()),
    StructField("list_price", MONEY),
    StructField("discount", RATE),
    StructField("margin", RATE),
    StructField("payment_method", StringType()),
    StructField("loaded_at", TimestampNTZType()),
])

STOCK_SNAPSHOTS = StructType([
    StructField("snapshot_date", DateType()),
    StructField("store_id", LongType()),
    StructField("sku", StringType()),
    StructField("stock_on_hand", IntegerType()),
    StructField("reorder_point", IntegerType()),
    StructField("last_restock_date", TimestampNTZType()),
])

SHOPPERS = StructType([
    StructField("customer_id", LongType()),
    StructField("gender", StringType()),
    StructField("age", IntegerType()),
    StructField("region", StringType()),
    StructField("join_date", TimestampNTZType()),
    StructField("loyalty_score", IntegerType()),
    StructField("updated_at", TimestampNTZType()),
])

STORES = StructType([
    StructField("store_id", LongType()),
    StructField("store_name", StringType()),
    StructField("region", StringType()),
    StructField("type", StringType()),
    StructField("opened_on", DateType()),
])

BRAND_FAMILIES = StructType([
    StructField("brand_name", StringType()),
    StructField("parent_name", StringType()),
])

RETURNS = StructType([
    StructField("return_id", LongType()),
    StructField("transaction_id", LongType()),
    StructField("returned_at", TimestampNTZType()),
    StructField("quantity", IntegerType()),
    StructField("refund", MONEY),
    StructField("reason", StringType()),
])

PURCHASE_PRICES = StructType([
    StructField("sku", StringType()),
    StructField("valid_from", DateType()),
    StructField("unit_cost", MONEY),
])

TABLES = {
    "catalog_scrape": CATALOG_SCRAPE,
    "order_lines": ORDER_LINES,
    "stock_snapshots": STOCK_SNAPSHOTS,
    "shoppers": SHOPPERS,
    "stores": STORES,
    "brand_families": BRAND_FAMILIES,
    "returns": RETURNS,
    "purchase_prices": PURCHASE_PRICES,
}
