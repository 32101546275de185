"""Stock reports: the inventory star, the latest count and replenishment.

"Latest snapshot" is a semi-join against the one-row maximum date, so it is
a broadcast filter rather than a sort; if the fact is stored partitioned by
snapshot_date the same plan prunes every older partition.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hemline.functions import text
from hemline.functions.money import ratio
from hemline.plans.catalog import warehouse_path
from hemline.plans.common import catalog_products, stores, valid_lines
from hemline.sources.tables import read_table, write_version

STOCK_COLUMNS = ["snapshot_date", "store_id", "sku", "stock_on_hand",
                 "reorder_point", "last_restock_date"]


def distinct_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stock counts with exact repeats removed; recounts stay separate."""
    return read_table(spark, tables_dir, "stock_snapshots").distinct()


def known_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count records whose store and sku are both known, exact repeats included."""
    skus = (read_table(spark, tables_dir, "catalog_scrape")
            .where(F.col("sku").isNotNull()).select("sku"))
    shops = stores(spark, tables_dir).select("store_id")
    return (read_table(spark, tables_dir, "stock_snapshots")
            .join(F.broadcast(shops), "store_id", "left_semi")
            .join(skus, "sku", "left_semi"))


def stock_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct counts whose store and sku are both known."""
    return known_counts(spark, tables_dir).distinct()


def latest_rows(counts: DataFrame) -> DataFrame:
    """Distinct counts of the most recent snapshot date among ``counts``.

    The date is found first. The scan then reads its rows alone, and only
    these are compared for repeats.
    """
    last = counts.agg(F.max("snapshot_date")).first()[0]
    return counts.where(F.col("snapshot_date") == F.lit(last).cast("date")).distinct()


def is_low(stock="stock_on_hand", reorder="reorder_point"):
    """At or below the reorder point; a null reorder point is never low."""
    return F.coalesce(F.col(stock) <= F.col(reorder), F.lit(False))


def _with_products(rows: DataFrame, spark: SparkSession, tables_dir: str) -> DataFrame:
    prods = catalog_products(spark, tables_dir, "name", "category").select(
        "sku", F.col("name").alias("product_name"), "category")
    return rows.join(prods, "sku")


def inventory_star(spark: SparkSession, tables_dir: str) -> DataFrame:
    rows = stock_rows(spark, tables_dir)
    shops = stores(spark, tables_dir)
    out = _with_products(rows, spark, tables_dir).join(F.broadcast(shops), "store_id")
    return out.select("snapshot_date", "store_id", "store_name", "store_type", "sku",
                      "product_name", "category", "stock_on_hand", "reorder_point",
                      "last_restock_date")


def latest_snapshot(spark: SparkSession, tables_dir: str, store: str = "All") -> DataFrame:
    """Every stock row of the most recent count, optionally for one store.

    With a store given, the latest date is taken after the store filter.
    """
    rows = known_counts(spark, tables_dir)
    if store != "All":
        shop = stores(spark, tables_dir).where(F.col("store_name") == store).select("store_id")
        rows = rows.join(F.broadcast(shop), "store_id", "left_semi")
    return latest_rows(rows).select("snapshot_date", "store_id", "sku",
                                    "stock_on_hand", "reorder_point")


def low_stock_alerts(spark: SparkSession, tables_dir: str) -> DataFrame:
    rows = latest_rows(known_counts(spark, tables_dir)).where(is_low())
    shops = stores(spark, tables_dir).select("store_id", "store_name")
    out = _with_products(rows, spark, tables_dir).join(F.broadcast(shops), "store_id")
    return (out.select("store_id", "store_name", "sku", "product_name",
                       "stock_on_hand", "reorder_point")
            .orderBy("stock_on_hand", "store_id", "sku"))


def stock_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    return stock_rows(spark, tables_dir).groupBy("snapshot_date").agg(
        F.sum(F.col("stock_on_hand").cast("long")).alias("stock"))


def stock_status(spark: SparkSession, tables_dir: str) -> DataFrame:
    rows = latest_rows(known_counts(spark, tables_dir))
    return rows.agg(F.max("snapshot_date").alias("latest_date"),
                    F.sum(F.col("stock_on_hand").cast("long")).alias("total_stock"),
                    F.count_if(is_low()).alias("low_rows"))


def stock_trend_by_store(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Units on hand per count date and store."""
    per = stock_rows(spark, tables_dir).groupBy("snapshot_date", "store_id").agg(
        F.sum(F.col("stock_on_hand").cast("long")).alias("stock"))
    shops = stores(spark, tables_dir).select("store_id", "store_name")
    return per.join(shops, "store_id").select("snapshot_date", "store_id", "store_name", "stock")


def stock_reorder_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stock and reorder points per count date: in total, per store, per store and sku."""
    dims = ["snapshot_date", "store_id", "sku"]
    sums = stock_rows(spark, tables_dir).groupingSets([dims[:1], dims[:2], dims], *dims).agg(
        F.grouping_id().alias("_gid"),
        F.sum(F.col("stock_on_hand").cast("long")).alias("stock"),
        F.sum(F.col("reorder_point").cast("long")).alias("reorder"))
    level = F.when(F.col("_gid") == 3, 0).when(F.col("_gid") == 1, 1).otherwise(2)
    return sums.select(level.cast("int").alias("level"), *dims, "stock", "reorder")


def store_stock_status(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every store's stock and number of low rows at its own latest count.

    The low rows themselves are written to the table ``store_low_stock``,
    lowest stock first.
    """
    rows = stock_rows(spark, tables_dir)
    last = rows.groupBy("store_id").agg(F.max("snapshot_date").alias("snapshot_date"))
    current = rows.join(last, ["store_id", "snapshot_date"], "left_semi").checkpoint(eager=True)
    low = (_with_products(current.where(is_low()), spark, tables_dir)
           .select("store_id", "snapshot_date", "sku", "product_name", "stock_on_hand", "reorder_point")
           .orderBy("stock_on_hand", "store_id", "sku"))
    write_version(low, warehouse_path(spark, tables_dir, "store_low_stock"))
    status = current.groupBy("store_id").agg(
        F.max("snapshot_date").alias("latest_date"),
        F.sum(F.col("stock_on_hand").cast("long")).alias("total_stock"),
        F.count_if(is_low()).alias("low_rows"))
    shops = stores(spark, tables_dir).select("store_id", "store_name")
    return status.join(shops, "store_id").select(
        "store_id", "store_name", "latest_date", "total_stock", "low_rows")


def replenishment_kpis(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per store at the latest count: stock against reorder points.

    low_flag compares summed stock with summed (non-null) reorder points;
    skus_below counts skus whose own sums fall below; days_since_restock
    runs from the latest delivery to the count date.
    """
    rows = latest_rows(known_counts(spark, tables_dir))
    per_sku = rows.groupBy("store_id", "sku").agg(
        F.sum(F.col("stock_on_hand").cast("long")).alias("s"),
        F.sum(F.col("reorder_point").cast("long")).alias("r"),
        F.max("last_restock_date").alias("restock"),
        F.max("snapshot_date").alias("as_of"))
    g = per_sku.groupBy("store_id").agg(
        F.sum("s").alias("stock"), F.sum("r").alias("reorder"),
        F.count_if(F.col("s") < F.col("r")).alias("skus_below"),
        F.max("restock").alias("restock"), F.max("as_of").alias("as_of"))
    return g.select(
        "store_id", "stock", "reorder", (F.col("stock") < F.col("reorder")).alias("low_flag"),
        "skus_below",
        F.datediff("as_of", F.to_date("restock")).cast("int").alias("days_since_restock"))


def low_stock_heatmap(spark: SparkSession, tables_dir: str) -> DataFrame:
    rows = latest_rows(known_counts(spark, tables_dir))
    shops = stores(spark, tables_dir).select("store_id", "store_name")
    out = (_with_products(rows, spark, tables_dir).join(F.broadcast(shops), "store_id")
           .withColumn("category_group", text.category_group("category")))
    g = out.groupBy("store_name", "category_group").agg(
        F.count_if(is_low()).alias("low"), F.count(F.lit(1)).alias("n"))
    return g.select("store_name", "category_group", ratio(F.col("low"), F.col("n")).alias("low_share"))


def sku_velocity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Units sold per calendar day for each sku, over all known stores.

    The calendar runs from 1 January of the first sale year to 31 December
    of the last.
    """
    shops = stores(spark, tables_dir).select("store_id")
    lines = valid_lines(spark, tables_dir, "store_id", "sku", "sold_at", "quantity").join(
        F.broadcast(shops), "store_id", "left_semi")
    span = lines.agg(F.min("sold_at").alias("a"), F.max("sold_at").alias("b")).select(
        (F.datediff(F.make_date(F.year("b"), F.lit(12), F.lit(31)),
                    F.make_date(F.year("a"), F.lit(1), F.lit(1))) + 1).alias("days")).first()
    units = lines.groupBy("sku").agg(F.sum(F.col("quantity").cast("long")).alias("units"))
    return units.withColumn("velocity", ratio(F.col("units"), F.lit(span["days"])))


def stockout_risk(spark: SparkSession, tables_dir: str, k: int = 20) -> DataFrame:
    """Low latest-count rows whose sku sells fastest."""
    low = latest_rows(known_counts(spark, tables_dir)).where(is_low())
    v = sku_velocity(spark, tables_dir).select("sku", "velocity")
    rows = low.join(v, "sku", "left").withColumn("velocity", F.coalesce("velocity", F.lit(0.0)))
    order = [F.col("velocity").desc(), F.col("store_id").asc(), F.col("sku").asc(),
             F.col("stock_on_hand").asc()]
    top = rows.orderBy(*order).limit(k)
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
                      "store_id", "sku", "stock_on_hand", "reorder_point", "velocity")
