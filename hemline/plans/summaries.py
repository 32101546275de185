"""A daily sales summary per store that follows the sales fact without being rebuilt."""

from __future__ import annotations

import datetime as dt
import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hemline.plans.loads import merge_order_lines, read_merged_fact
from hemline.schemas import TOTAL
from hemline.session import fresh_work_path
from hemline.sources.tables import (
    partition_versions,
    read_partition_versions,
    read_table,
    write_partition_versions,
)

log = logging.getLogger(__name__)

FIGURES = ["revenue", "profit", "orders", "lines", "units"]


def daily_summary(lines: DataFrame) -> DataFrame:
    """Revenue, profit, orders, lines and units per store and date of sale."""
    return lines.groupBy("sale_month", "store_id", "sale_date").agg(
        F.sum("total_amount").cast(TOTAL).alias("revenue"), F.sum("profit").cast(TOTAL).alias("profit"),
        F.count_distinct("order_id").alias("orders"), F.count(F.lit(1)).alias("lines"),
        F.sum(F.col("quantity").cast("long")).alias("units"))


def read_summary(spark: SparkSession, base: str) -> DataFrame | None:
    """The summary as it is now; a table read earlier keeps its own state."""
    return read_partition_versions(spark, f"{base}/summary", "sale_month")


def update_summary(spark: SparkSession, base: str, batch: DataFrame) -> list[str]:
    """Merge a batch of order-line records and bring the summary up to date.

    The batch goes into the sales fact first. Then every month whose fact is
    newer than its summary is summed up anew; distinct orders can't be added up
    from a batch, but a month's lines hold all that its summary needs. A run that
    died between the two steps is thus made up for by the next one. Returns the
    months written; a batch that was merged before leads to none.
    """
    merge_order_lines(spark, f"{base}/fact", batch)
    summed = partition_versions(spark, f"{base}/summary", "sale_month")
    months = sorted(month for month, (version, _) in partition_versions(spark, f"{base}/fact", "sale_month").items()
                    if version > summed.get(month, ("", False))[0])
    if months:
        lines = read_merged_fact(spark, f"{base}/fact").where(F.col("sale_month").isin(months))
        write_partition_versions(daily_summary(lines), f"{base}/summary", "sale_month", rewritten=months)
    log.info("daily summary: months rewritten: %s", ", ".join(months) or "none")
    return months


def sales_summary_merge(spark: SparkSession, tables_dir: str,
                        split_at: dt.datetime = dt.datetime(2025, 7, 1)) -> DataFrame:
    """The daily summary after a later batch, with the rows that it changed.

    The summary is built from the records loaded before ``split_at`` and updated
    with all later ones, twice.
    """
    records = read_table(spark, tables_dir, "order_lines")
    base = fresh_work_path(spark, "sales_summary")  # each run builds the summary anew
    update_summary(spark, base, records.where(F.col("loaded_at") < F.lit(split_at)))
    before = read_summary(spark, base)
    late = records.where(F.col("loaded_at") >= F.lit(split_at))
    update_summary(spark, base, late)
    update_summary(spark, base, late)
    now = read_summary(spark, base)
    if now is None:
        return daily_summary(records.limit(0).select(
            "store_id", "order_id", "quantity", F.lit(None).cast("string").alias("sale_month"),
            F.lit(None).cast("date").alias("sale_date"), F.lit(0).cast("decimal(18,2)").alias("total_amount"),
            F.lit(0).cast("decimal(18,2)").alias("profit"))).drop("sale_month").withColumn("changed", F.lit(False))
    columns = ["store_id", "sale_date", *FIGURES]
    if before is None:
        return now.select(*columns, F.lit(True).alias("changed"))
    same = before.select("store_id", "sale_date", F.struct(*FIGURES).alias("old"))
    return now.join(same, ["store_id", "sale_date"], "left").select(
        *columns, (~F.struct(*FIGURES).eqNullSafe(F.col("old"))).alias("changed"))


SALES_SUMMARY_SQL = """
WITH priced AS (
  SELECT *, round(round(list_price * (1 - discount), 2) * quantity, 2) AS amount,
         round(round(list_price * (1 - discount), 2) * quantity, 2)
           - round(round(list_price * (1 - margin), 2) * quantity, 2) AS profit
  FROM order_lines
), now_ AS (
  SELECT * FROM priced QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY loaded_at DESC) = 1
), then_ AS (
  SELECT * FROM priced WHERE loaded_at < TIMESTAMP '2025-07-01'
  QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY loaded_at DESC) = 1
), a AS (
  SELECT store_id, sold_at::DATE AS sale_date, sum(amount) AS revenue, sum(profit) AS profit,
         count(DISTINCT order_id) AS orders, count(*) AS lines, sum(quantity) AS units FROM now_ GROUP BY 1, 2
), b AS (
  SELECT store_id, sold_at::DATE AS sale_date, sum(amount) AS revenue, sum(profit) AS profit,
         count(DISTINCT order_id) AS orders, count(*) AS lines, sum(quantity) AS units FROM then_ GROUP BY 1, 2
)
SELECT a.*, b.store_id IS NULL OR (a.revenue, a.profit, a.orders, a.lines, a.units)
              IS DISTINCT FROM (b.revenue, b.profit, b.orders, b.lines, b.units) AS changed
FROM a LEFT JOIN b ON a.store_id = b.store_id AND a.sale_date = b.sale_date
"""
