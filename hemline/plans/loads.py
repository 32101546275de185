"""Loading the feeds into the warehouse: facts and the customer dimension.

Every load is idempotent: running it again, or again after a crash, gives
the same table. Full loads overwrite; merges write a new version folder
(see :func:`hemline.sources.tables.write_version`) so that they never
overwrite the table they read.
"""

from __future__ import annotations

import datetime as dt
import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hemline.functions.money import line_economics
from hemline.operators.versions import latest_per_key
from hemline.plans.catalog import warehouse_path
from hemline.schemas import ORDER_LINES, SHOPPERS, STOCK_SNAPSHOTS
from hemline.session import fresh_work_path
from hemline.sources.tables import (
    commit_version,
    count_rows,
    current_path,
    new_version,
    read_partition_versions,
    read_table,
    table_path,
    write_partition_versions,
    write_table,
    write_version,
)

log = logging.getLogger(__name__)

FACT_COLUMNS = ["transaction_id", "order_id", "sold_at", "sale_date", "store_id",
                "customer_id", "sku", "quantity", "unit_price", "total_amount",
                "unit_cost", "total_cost", "profit", "payment_method", "loaded_at"]


def price_records(records: DataFrame) -> DataFrame:
    """Valid version of each line (latest loaded_at), priced."""
    latest = latest_per_key(records, "transaction_id", "loaded_at")
    priced = line_economics(latest).withColumn("sale_date", F.to_date("sold_at"))
    return priced.select(*FACT_COLUMNS).withColumn(
        "sale_month", F.date_format("sold_at", "yyyy-MM"))


def load_order_lines(spark: SparkSession, src: str, dst: str) -> tuple[dict, str]:
    """Full load of the order-line feed into the sales fact.

    The fact is written as a new version, partitioned by sale month.
    Returns the counts of records read, dropped as superseded or repeated,
    and rows written, with the version folder.
    """
    records = spark.read.schema(ORDER_LINES).parquet(src)
    path = write_version(price_records(records), dst, partition_by=["sale_month"])
    n_read = count_rows(records)
    n_written = count_rows(spark.read.parquet(path))
    report = {"read": n_read, "dropped": n_read - n_written, "written": n_written}
    log.info("order lines load: %s", report)
    return report, path


def read_fact(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(path)


def order_lines_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    dst = warehouse_path(spark, tables_dir, "fact_sales")
    _, path = load_order_lines(spark, table_path(tables_dir, "order_lines"), dst)
    return read_fact(spark, path).select(*[c for c in FACT_COLUMNS if c != "loaded_at"])


def merge_order_lines(spark: SparkSession, base: str, batch: DataFrame) -> list[str]:
    """Upsert a batch of raw order-line records into the sales fact at ``base``.

    Per transaction_id the record with the latest loaded_at wins, whether it
    is already in the table or in the batch. Records that the table already has,
    or has a later version of, are dropped first; merging the same batch twice
    therefore writes nothing the second time. The fact is versioned per sale
    month: only the months that change are read whole and written again as new
    versions, so the cost of a merge follows the batch, not the size of the
    table. Returns these months.
    """
    incoming = price_records(batch).persist()
    table = read_partition_versions(spark, base, "sale_month")
    if table is None:
        write_partition_versions(incoming, base, "sale_month")
        touched = [r[0] for r in incoming.select("sale_month").distinct().collect()]
        incoming.unpersist()
        return sorted(touched)
    stored = table.join(incoming.select("transaction_id"), "transaction_id", "left_semi").select(
        "transaction_id", F.col("loaded_at").alias("stored_at"), F.col("sale_month").alias("old_month"))
    news = incoming.join(stored, "transaction_id", "left").where(
        F.col("stored_at").isNull() | (F.col("loaded_at") > F.col("stored_at"))).persist()
    # The touched months are a short list (one value per calendar month).
    touched = sorted(r[0] for r in news.select(F.explode(F.array_compact(F.array("sale_month", "old_month"))))
                     .distinct().collect())
    if touched:
        hot = table.where(F.col("sale_month").isin(touched))
        merged = latest_per_key(hot.unionByName(news.select(*hot.columns)), "transaction_id", "loaded_at")
        write_partition_versions(merged.select(*hot.columns), base, "sale_month", rewritten=touched)
    news.unpersist()
    incoming.unpersist()
    return touched


def read_merged_fact(spark: SparkSession, base: str) -> DataFrame | None:
    """The current sales fact maintained by :func:`merge_order_lines`."""
    return read_partition_versions(spark, base, "sale_month")


def order_lines_merge(spark: SparkSession, tables_dir: str,
                      split_at: dt.datetime = dt.datetime(2025, 7, 1)) -> DataFrame:
    """Build the fact from early records, then merge the later batch twice."""
    records = read_table(spark, tables_dir, "order_lines")
    base = fresh_work_path(spark, "fact_sales_merged")  # each run builds the fact anew
    early = records.where(F.col("loaded_at") < F.lit(split_at))
    late = records.where(F.col("loaded_at") >= F.lit(split_at))
    merge_order_lines(spark, base, early)
    merge_order_lines(spark, base, late)
    merge_order_lines(spark, base, late)
    return read_merged_fact(spark, base).select(
        "transaction_id", "order_id", "sold_at", "store_id", "customer_id", "sku",
        "quantity", "total_amount", "profit", "loaded_at")


def load_stock_snapshots(spark: SparkSession, src: str, dst: str) -> DataFrame:
    """Distinct stock counts, partitioned by snapshot date, plus recounts.

    Exact repeats collapse; recounts (same date, store and sku with other
    values) are all kept and listed in a side table for follow-up.
    """
    counts = spark.read.schema(STOCK_SNAPSHOTS).parquet(src).distinct()
    version = new_version(dst)
    write_table(counts, f"{version}/fact_inventory", partition_by=["snapshot_date"])
    stored = spark.read.parquet(f"{version}/fact_inventory")
    conflicts = (stored.groupBy("snapshot_date", "store_id", "sku")
                 .agg(F.count(F.lit(1)).alias("versions")).where(F.col("versions") > 1))
    write_table(conflicts, f"{version}/inventory_recounts")
    commit_version(spark, version)
    return stored.select(*[f.name for f in STOCK_SNAPSHOTS.fields])


def stock_snapshots_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    return load_stock_snapshots(spark, table_path(tables_dir, "stock_snapshots"),
                                warehouse_path(spark, tables_dir, "inventory"))


def upsert_customers(spark: SparkSession, base: str, versions: DataFrame) -> DataFrame:
    """Merge profile versions into the customer dimension by customer_id.

    The latest updated_at wins, across the stored dimension and the input;
    values are copied as they are. Applying the same input again is a
    no-op.
    """
    current = current_path(spark, base)
    rows = versions if current is None else spark.read.parquet(current).unionByName(versions)
    dim = latest_per_key(rows, "customer_id", "updated_at")
    path = write_version(dim, base)
    return spark.read.parquet(path)


def shoppers_upsert(spark: SparkSession, tables_dir: str) -> DataFrame:
    base = warehouse_path(spark, tables_dir, "dim_customer")
    src = spark.read.schema(SHOPPERS).parquet(table_path(tables_dir, "shoppers"))
    upsert_customers(spark, base, src)
    return upsert_customers(spark, base, src).select(*[f.name for f in SHOPPERS.fields])
