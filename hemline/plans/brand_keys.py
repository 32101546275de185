"""Brand and master-brand keys that survive every catalog refresh."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hemline.functions import text
from hemline.operators.keys import read_keys, register_keys
from hemline.operators.numbering import number_rows
from hemline.plans.brands import canonical_name, clusters
from hemline.session import fresh_work_path
from hemline.sources.tables import read_table


def spellings(rows: DataFrame) -> DataFrame:
    """Distinct brand spellings of scraped rows, with the first row of each."""
    named = rows.select("id_raw", text.brand_from_name("name").alias("member")).where(F.col("member").isNotNull())
    return named.groupBy("member").agg(F.min("id_raw").alias("first_row"))


def refresh_brand_keys(rows: DataFrame, base: str) -> DataFrame:
    """Keys and master keys of every spelling seen so far, this catalog's included.

    New spellings get new keys and old ones keep theirs. Spellings are then
    clustered anew, as a new one may join two clusters or split one. A master's
    key is the smallest key of its spellings, so that an old master key still
    names a spelling, which leads to the master of today.
    """
    keys = register_keys(spellings(rows), base, "first_row").select(
        F.col("member").alias("brand"), F.col("key").alias("brand_id"),
        text.normalize_brand("member").alias("brand_normalized")).checkpoint(eager=True)
    grouped = keys.join(clusters(keys), "brand_normalized")
    masters = grouped.groupBy("leader").agg(
        F.min("brand_id").alias("brand_master_id"), canonical_name().alias("brand_canonical"))
    linked = grouped.select("brand", "leader").join(masters, "leader").drop("leader")
    return keys.join(linked, "brand", "left").select("brand", "brand_id", "brand_master_id", "brand_canonical")


def brand_keys_refresh(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Keys after two refreshes: of the later half of the catalog, then of all of it."""
    rows = number_rows(read_table(spark, tables_dir, "catalog_scrape").select("id_raw", "name"), ["id_raw"], "position")
    n = rows.count()
    base = fresh_work_path(spark, "brand_keys")  # each run keeps a register of its own
    refresh_brand_keys(rows.where(F.col("position") > n - n // 2), base)
    known = read_keys(spark, base).select(F.col("member").alias("brand"), F.lit(False).alias("is_new"))
    return refresh_brand_keys(rows, base).join(known, "brand", "left").withColumn(
        "is_new", F.coalesce("is_new", F.lit(True)))
