"""Catalog build: from the raw scrape to products, dimensions and attributes.

The scrape is landed once with its explicit schema; everything else is
derived from it with joins and aggregates. Keys that depend on "first seen"
order use the landing row number ``id_raw`` and the distributed numbering
operator, never a single-task window.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hemline.functions import text
from hemline.functions.literals import parse_description, parse_images
from hemline.functions.money import ratio
from hemline.operators.numbering import number_rows
from hemline.operators.quantiles import exact_quantiles
from hemline.schemas import CATALOG_SCRAPE
from hemline.session import warehouse_path
from hemline.sources.tables import (
    commit_version,
    count_rows,
    current_path,
    export_csv,
    new_version,
    read_table,
    table_path,
    write_table,
    write_version,
)

log = logging.getLogger(__name__)


def scrape(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "catalog_scrape")


# ------------------------------------------------------------------ landing

def ingest_catalog(spark: SparkSession, src: str, dst: str, fmt: str = "parquet") -> DataFrame:
    """Land a raw scrape as a typed Parquet table and read it back.

    Values are kept exactly (no trimming or parsing). The row counts of the
    source and the landed table are compared; a mismatch fails the job.
    """
    raw = spark.read.schema(CATALOG_SCRAPE).format(fmt).load(src)
    landed = spark.read.schema(CATALOG_SCRAPE).parquet(write_version(raw, dst))
    n_in, n_out = count_rows(raw), count_rows(landed)
    if n_in != n_out:
        raise RuntimeError(f"landed {n_out} rows of {n_in}")
    log.info("catalog landed: %d rows", n_out)
    return landed


def catalog_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ingest_catalog(spark, table_path(tables_dir, "catalog_scrape"),
                          warehouse_path(spark, tables_dir, "catalog_landed"))


# ----------------------------------------------------------------- products

def dedupe(raw: DataFrame) -> DataFrame:
    """One product per sku, the first scraped row, numbered from 1.

    A null sku falls back to the row id as text, so such rows stay
    separate products. product_id follows id_raw.
    """
    return number_rows(first_rows(raw), ["id_raw"], "product_id")


def first_rows(raw: DataFrame) -> DataFrame:
    """One row per sku (null skus keep their own row), without numbering."""
    keyed = raw.withColumn("sku", F.coalesce(F.col("sku"), F.col("id_raw").cast("string")))
    return (keyed.groupBy("sku")
            .agg(F.min_by(F.struct(*[c for c in keyed.columns if c != "sku"]), "id_raw").alias("_r"))
            .select("sku", "_r.*"))


def first_products(spark: SparkSession, tables_dir: str, *cols: str) -> DataFrame:
    """The same products as :func:`products`, for reports that need no
    product_id: the numbering pass is skipped."""
    raw = scrape(spark, tables_dir).select(
        "id_raw", "sku", *[c for c in cols if c not in ("id_raw", "sku")])
    return first_rows(raw)


def products(spark: SparkSession, tables_dir: str, *cols: str) -> DataFrame:
    """Deduplicated products carrying only ``cols`` (default: all columns)."""
    raw = scrape(spark, tables_dir)
    if cols:
        raw = raw.select("id_raw", "sku", *[c for c in cols if c not in ("id_raw", "sku", "product_id")])
    return dedupe(raw)


def dedupe_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    raw = scrape(spark, tables_dir)
    kept = dedupe(raw)
    n_raw, n_kept = count_rows(raw), count_rows(kept)
    log.info("dedupe_products: %d rows, %d products, %d dropped as repeated skus",
             n_raw, n_kept, n_raw - n_kept)
    return kept.select("product_id", "sku", "id_raw", "name", "category", "price")


def dimension(raw: DataFrame, value: str, key: str, name: str) -> DataFrame:
    """Distinct non-null values numbered 1, 2, ... by first appearance."""
    firsts = (raw.where(F.col(value).isNotNull())
              .groupBy(value).agg(F.min("id_raw").alias("_first")))
    return number_rows(firsts, ["_first"], key).select(key, F.col(value).alias(name))


def build_dimension(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Category dimension over all scraped rows, before product dedup."""
    return dimension(scrape(spark, tables_dir), "category", "category_id", "category_name")


def with_attributes(raw: DataFrame) -> DataFrame:
    """Add brand and about_me parsed from the description."""
    d = parse_description("description")
    return raw.withColumn("_d", d).select(
        *raw.columns, F.col("_d.parsed").alias("desc_parsed"),
        F.col("_d.brand").alias("brand_attr"), F.col("_d.about_me").alias("about_me"))


def extract_attributes(spark: SparkSession, tables_dir: str) -> DataFrame:
    a = with_attributes(scrape(spark, tables_dir).select("id_raw", "description"))
    return a.select("id_raw", F.col("brand_attr").alias("brand"), "about_me")


def clean_prices(spark: SparkSession, tables_dir: str) -> DataFrame:
    return scrape(spark, tables_dir).select("id_raw", text.clean_price("price").alias("price"))


def materials(parsed: DataFrame) -> DataFrame:
    dim = dimension(parsed, "about_me", "material_id", "material_desc")
    return dim.select("material_desc", "material_id",
                      text.main_material("material_desc").alias("material_main"))


def main_material(spark: SparkSession, tables_dir: str) -> DataFrame:
    parsed = with_attributes(scrape(spark, tables_dir).select("id_raw", "description"))
    return materials(parsed)


def size_labels(raw: DataFrame) -> DataFrame:
    """(id_raw, label) for every comma piece of every non-null size."""
    return raw.where(F.col("size").isNotNull()).select(
        "id_raw", F.explode(text.size_pieces("size")).alias("size_label"))


def sizes(raw: DataFrame) -> DataFrame:
    labels = size_labels(raw).select("size_label").distinct()
    return number_rows(labels, ["size_label"], "size_id").select(
        "size_label", "size_id", text.size_region("size_label").alias("region"),
        text.size_number("size_label").alias("size_numeric"))


def size_dimension(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sizes(scrape(spark, tables_dir).select("id_raw", "size"))


def bridge(prods: DataFrame, dim_size: DataFrame) -> DataFrame:
    """One row per product and distinct size label it lists."""
    pieces = prods.where(F.col("size").isNotNull()).select(
        "product_id", F.explode(text.size_pieces("size")).alias("size_label"))
    return pieces.join(dim_size.select("size_label", "size_id"), "size_label").select(
        "product_id", "size_id").distinct()


def product_size_bridge(spark: SparkSession, tables_dir: str) -> DataFrame:
    raw = scrape(spark, tables_dir)
    return bridge(dedupe(raw.select("id_raw", "sku", "size")), sizes(raw.select("id_raw", "size")))


def attributes(prods: DataFrame) -> DataFrame:
    """Size and image counts and the cleaned description length.

    When the descriptions were already parsed (``desc_parsed``), that flag
    is reused instead of parsing the text a second time.
    """
    if "desc_parsed" in prods.columns:
        parsed_ok = F.col("desc_parsed")
    else:
        parsed_ok = parse_description("description").getField("parsed")
    n_sizes = F.when(F.col("size").isNull(), F.lit(0)).otherwise(F.size(F.split("size", ",", -1)))
    clean = F.when(parsed_ok, F.col("description")).otherwise(F.lit("[]"))
    n_images = F.coalesce(F.size(parse_images("images").getField("items")), F.lit(0))
    return (prods.select("*", n_sizes.cast("int").alias("num_sizes"),
                         n_images.cast("int").alias("num_images"),
                         clean.alias("description_clean"))
            .withColumn("has_multiple_sizes", F.col("num_sizes") > 1)
            .withColumn("desc_length_chars", F.length("description_clean").cast("int")))


def product_attributes(spark: SparkSession, tables_dir: str) -> DataFrame:
    p = attributes(first_products(spark, tables_dir, "size", "images", "description"))
    return p.select("sku", "num_sizes", "has_multiple_sizes", "num_images", "desc_length_chars")


def neutral_color_flag(spark: SparkSession, tables_dir: str) -> DataFrame:
    return scrape(spark, tables_dir).select(
        "id_raw", text.neutral_color("color").alias("has_neutral_color"))


def images(prods: DataFrame) -> DataFrame:
    items = parse_images("images").getField("items")
    return prods.select("product_id", "sku", F.posexplode(items).alias("_pos", "image_url")).select(
        "product_id", "sku", (F.col("_pos") + 1).cast("int").alias("image_order"), "image_url")


def product_images(spark: SparkSession, tables_dir: str) -> DataFrame:
    p = first_products(spark, tables_dir, "images").withColumn("product_id", F.lit(None).cast("long"))
    return images(p).select("sku", "image_order", "image_url")


def category_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    cats = scrape(spark, tables_dir).where(F.col("category").isNotNull()).select("category").distinct()
    return cats.select("category", text.category_group("category").alias("category_group"))


def key_dimensions(raw_parsed: DataFrame) -> dict[str, DataFrame]:
    """Brand, category, colour and material dimensions of the scrape."""
    return {
        "brand_attr": dimension(raw_parsed, "brand_attr", "brand_id", "brand_attr"),
        "category": dimension(raw_parsed, "category", "category_id", "category"),
        "color": dimension(raw_parsed, "color", "color_id", "color"),
        "about_me": dimension(raw_parsed, "about_me", "material_id", "about_me"),
    }


def dim_product(raw_parsed: DataFrame, prods: DataFrame,
                dims: dict[str, DataFrame] | None = None) -> DataFrame:
    """Products with keys of their brand, category, colour and material.

    Each dimension is small next to the products, so the four lookups are
    left to adaptive execution to broadcast once their size is known.
    """
    dims = dims or key_dimensions(raw_parsed)
    p = prods
    for col, dim in dims.items():
        p = p.join(dim, col, "left")
    return p.select("product_id", "sku", "name", "url", "brand_id", "category_id", "color_id",
                    "material_id", text.clean_price("price").alias("base_price"))


def build_dim_product(spark: SparkSession, tables_dir: str) -> DataFrame:
    parsed = with_attributes(scrape(spark, tables_dir))
    prods = dedupe(parsed)
    return dim_product(parsed, prods)


# ------------------------------------------------------------------ pricing

def priced(prods: DataFrame) -> DataFrame:
    return prods.withColumn("price_num", text.clean_price("price"))


def bucket_edges(prods_priced: DataFrame, probs=(0.33, 0.66)) -> list:
    return exact_quantiles(prods_priced, "price_num", list(probs))


def bucket(price: str, q33, q66):
    """Low up to the 0.33 quantile, Mid up to 0.66, else High; null stays."""
    p = F.col(price)
    if q33 is None:
        return F.lit(None).cast("string")
    return (F.when(p.isNull(), F.lit(None).cast("string"))
            .when(p <= F.lit(q33), "Low").when(p <= F.lit(q66), "Mid").otherwise("High"))


def price_buckets(spark: SparkSession, tables_dir: str) -> DataFrame:
    p = priced(products(spark, tables_dir, "price").select("product_id", "sku", "id_raw", "price"))
    q33, q66 = bucket_edges(p)
    return p.select("product_id", F.col("price_num").alias("price"),
                    bucket("price_num", q33, q66).alias("price_bucket"))


def price_bucket_share(spark: SparkSession, tables_dir: str) -> DataFrame:
    b = price_buckets(spark, tables_dir)
    g = b.groupBy("price_bucket").agg(F.count(F.lit(1)).alias("products"))
    total = F.sum("products").over(Window.partitionBy())
    return g.withColumn("share", F.try_divide(F.col("products").cast("double"), total.cast("double")))


def catalog_kpis(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Product count and label, price range and mean, size availability.

    The size pairs are counted apart from the products, so the bridge does
    not fan out the price measures.
    """
    p = priced(first_products(spark, tables_dir, "price", "size")).persist()
    head = p.agg(
        F.count(F.lit(1)).alias("products"),
        F.avg(F.col("price_num").cast("double")).alias("avg_price"),
        F.min("price_num").alias("min_price"), F.max("price_num").alias("max_price"),
        F.count_if(F.col("size").isNotNull()).alias("products_with_sizes"))
    pairs = (p.where(F.col("size").isNotNull())
             .select("sku", F.explode(text.size_pieces("size")).alias("l"))
             .distinct().agg(F.count(F.lit(1)).alias("size_rows")))
    h = head.first()
    s = pairs.first()
    label = "No Products" if h["products"] == 0 else f"{h['products']:,}"
    schema = ("products bigint, products_label string, avg_price double, min_price decimal(18,2), "
              "max_price decimal(18,2), products_with_sizes bigint, size_rows bigint")
    return spark.createDataFrame(
        [(h["products"], label, h["avg_price"], h["min_price"], h["max_price"],
          h["products_with_sizes"], s["size_rows"])], schema)


def catalog_kpis_by_category(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The headline figures per category, per price bucket and per pair of both.

    ``bucket_share`` is the row's part of its category's products, or of all
    products in the rows per bucket.
    """
    p = priced(first_products(spark, tables_dir, "price", "size", "category"))
    labels = F.coalesce(F.size(F.array_distinct(text.size_pieces("size"))), F.lit(0))
    p = p.select("category", bucket("price_num", *bucket_edges(p)).alias("price_bucket"), "price_num", "size",
                 F.when(F.col("size").isNotNull(), labels).otherwise(0).alias("labels"))
    g = p.groupingSets([["category"], ["price_bucket"], ["category", "price_bucket"]],
                       "category", "price_bucket").agg(
        F.grouping_id().alias("_gid"), F.count(F.lit(1)).alias("products"),
        F.avg(F.col("price_num").cast("double")).alias("avg_price"),
        F.min("price_num").alias("min_price"), F.max("price_num").alias("max_price"),
        F.count("size").alias("products_with_sizes"), F.sum(F.col("labels").cast("long")).alias("size_rows"))
    g = g.withColumn("level", F.when(F.col("_gid") == 1, "category").when(F.col("_gid") == 2, "bucket")
                     .otherwise("pair"))
    # Rows per bucket have no category, so they share one total.
    total = F.sum("products").over(Window.partitionBy("level", "category"))
    return g.select(
        "level", "category", "price_bucket", "products",
        F.format_number("products", 0).alias("products_label"), "avg_price", "min_price", "max_price",
        "products_with_sizes", "size_rows", ratio(F.col("products"), total).alias("bucket_share"))


def catalog_star(spark: SparkSession, tables_dir: str) -> DataFrame:
    p = priced(products(spark, tables_dir, "price", "category", "name").select("product_id", "sku", "id_raw", "price",
                                                  "category", "name"))
    kept = p.where(F.col("price_num").isNotNull() & F.col("category").isNotNull())
    return kept.select("product_id", "sku", F.col("price_num").alias("price"), "category",
                       text.brand_from_name("name").alias("brand"))


# ------------------------------------------------------------------- brands

def product_brands(prods: DataFrame) -> DataFrame:
    return prods.withColumn("brand", text.brand_from_name("name"))


def top_by_product_count(spark: SparkSession, tables_dir: str, k: int = 20) -> DataFrame:
    p = product_brands(first_products(spark, tables_dir, "name"))
    g = p.where(F.col("brand").isNotNull()).groupBy("brand").agg(F.count(F.lit(1)).alias("products"))
    order = [F.col("products").desc(), F.col("brand").asc()]
    top = g.orderBy(*order).limit(k)
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
                      "brand", "products")


def premium_brand_flag(spark: SparkSession, tables_dir: str) -> DataFrame:
    p = priced(product_brands(first_products(spark, tables_dir, "name", "price")))
    g = (p.where(F.col("brand").isNotNull() & F.col("price_num").isNotNull())
         .groupBy("brand").agg(F.avg(F.col("price_num").cast("double")).alias("avg_price")))
    g = g.persist()
    (p75,) = exact_quantiles(g, "avg_price", [0.75])
    return g.select("brand", "avg_price",
                    (F.col("avg_price") >= F.lit(p75)).alias("is_premium_brand"))


def brand_dimension(prods: DataFrame) -> DataFrame:
    b = product_brands(prods).where(F.col("brand").isNotNull())
    firsts = b.groupBy("brand").agg(F.min("id_raw").alias("_first"))
    return number_rows(firsts, ["_first"], "brand_id").select(
        "brand_id", F.col("brand").alias("brand_name"))


def brand_export_csv(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the brand dimension as one CSV file with a header; read it back."""
    dim = brand_dimension(first_products(spark, tables_dir, "name"))
    dst = new_version(warehouse_path(spark, tables_dir, "brand_export_csv"))
    export_csv(dim.orderBy("brand_id"), dst)
    return (spark.read.option("header", True).schema("brand_id bigint, brand_name string")
            .csv(dst))


# ------------------------------------------------------------------ refresh

def refresh_catalog(spark: SparkSession, raw: DataFrame, dst: str) -> DataFrame:
    """Rebuild the eight catalog tables as a new version, then switch to it.

    Parquet has no multi-table transaction, so each run writes a fresh
    version folder and marks it committed only after all eight tables are
    written; readers take the newest committed set and never see a
    half-written one. Returns (table, rows, path) for the version.
    """
    base = new_version(dst)
    parsed = with_attributes(raw).checkpoint(eager=True)
    prods = dedupe(parsed).persist()
    attrs = attributes(prods).persist()
    dim_size = sizes(parsed)
    q33, q66 = bucket_edges(priced(prods))
    dims = key_dimensions(parsed)
    tables = {
        "dim_product": dim_product(parsed, prods, dims).join(
            attrs.select("product_id", "has_multiple_sizes", "num_sizes", "num_images",
                         "description_clean"), "product_id"),
        "dim_brand": dims["brand_attr"].withColumnRenamed("brand_attr", "brand_name"),
        "dim_category": dims["category"].withColumnRenamed("category", "category_name")
        .withColumn("category_group", text.category_group("category_name")),
        "dim_color": dims["color"].withColumnRenamed("color", "color_name"),
        "dim_material": dims["about_me"].select(
            F.col("about_me").alias("material_desc"), "material_id",
            text.main_material("about_me").alias("material_main")),
        "dim_size": dim_size,
        "bridge_product_size": bridge(prods, dim_size),
        "fact_product_attributes": priced(attrs).select(
            "product_id", F.col("price_num").alias("price"),
            bucket("price_num", q33, q66).alias("price_bucket"),
            "desc_length_chars", "num_sizes", "num_images",
            text.neutral_color("color").alias("has_neutral_color")),
    }
    summary = []
    for name, df in tables.items():
        path = f"{base}/{name}"
        write_table(df, path)
        summary.append((name, count_rows(spark.read.parquet(path)), path))
    commit_version(spark, base)
    return spark.createDataFrame(summary, "table string, rows bigint, path string")


def current_catalog(spark: SparkSession, dst: str) -> str | None:
    """Folder of the newest complete catalog version under ``dst``."""
    return current_path(spark, dst, marker="_committed/_SUCCESS")


def catalog_refresh(spark: SparkSession, tables_dir: str) -> DataFrame:
    return refresh_catalog(spark, scrape(spark, tables_dir),
                           warehouse_path(spark, tables_dir, "catalog"))
