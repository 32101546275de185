"""When each shop runs out of a product, and when it should order more."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hemline.functions.money import ratio
from hemline.operators.asof import as_of_join
from hemline.plans.common import valid_lines
from hemline.plans.inventory import stock_rows

COVER_DAYS = 30


def sales_pace(counts: DataFrame, sales: DataFrame) -> DataFrame:
    """Each stock count with the units sold a day since the count before it.

    ``counts`` has one row per store_id, sku and snapshot_date, ``sales`` the
    columns store_id, sku, sale_date and units. A sale belongs to the first
    count on or after its date. The first count of a product has no pace.
    """
    keys = ["store_id", "sku"]
    before = F.lag("snapshot_date").over(Window.partitionBy(*keys).orderBy("snapshot_date"))
    periods = counts.withColumn("days", F.datediff("snapshot_date", before))
    daily = sales.groupBy(*keys, "sale_date").agg(F.sum("units").alias("units"))
    sold = (as_of_join(daily, counts.select(*keys, "snapshot_date"), keys, "sale_date", "snapshot_date", "count",
                       following=True)
            .where(F.col("count").isNotNull())
            .groupBy(*keys, F.col("count.snapshot_date").alias("snapshot_date")).agg(F.sum("units").alias("units")))
    pace = F.when(F.col("days").isNotNull(), F.coalesce("units", F.lit(0)) / F.col("days"))
    return periods.join(sold, [*keys, "snapshot_date"], "left").withColumn("pace", pace).drop("units", "days")


def reorder_plan(spark: SparkSession, tables_dir: str, cover_days: int = COVER_DAYS) -> DataFrame:
    """Days until a product runs out at its recent pace, and the stock its busiest period calls for.

    The suggested reorder point covers ``cover_days`` days at the highest pace
    between two counts. Of recounts of one date, the lowest figure is used.
    """
    counts = stock_rows(spark, tables_dir).groupBy("store_id", "sku", "snapshot_date").agg(
        F.min("stock_on_hand").alias("stock")).checkpoint(eager=True)
    sales = valid_lines(spark, tables_dir, "store_id", "sku", "sold_at", "quantity").select(
        "store_id", "sku", F.to_date("sold_at").alias("sale_date"), F.col("quantity").cast("long").alias("units"))
    last = sales_pace(counts, sales).groupBy("store_id", "sku").agg(
        F.max(F.struct("snapshot_date", "stock", "pace")).alias("last"), F.max("pace").alias("highest"))
    return last.select(
        "store_id", "sku", "last.snapshot_date", "last.stock", "last.pace",
        ratio(F.col("last.stock"), F.col("last.pace")).alias("days_of_cover"),
        (cover_days * F.col("highest")).alias("suggested_reorder_point"))
