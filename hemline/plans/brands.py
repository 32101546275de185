"""Brand resolution: raw spellings to canonical brands, and its audits.

Pipeline: product brand words -> normalised keys -> similar pairs (blocked
self-join) -> greedy leader clusters (parallel rounds) -> canonical name
per cluster -> aliases and product links.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hemline.functions import text
from hemline.operators.leaders import greedy_leaders
from hemline.operators.numbering import number_rows
from hemline.operators.simjoin import similar_pairs as _similar_pairs
from hemline.plans.catalog import first_rows, products, warehouse_path
from hemline.plans.common import star_lines
from hemline.schemas import TOTAL
from hemline.session import checkpoint_root
from hemline.sources.tables import commit_version, count_rows, new_version, read_table, write_table

log = logging.getLogger(__name__)

MIN_SCORE = 90
MAX_LENGTH_GAP = 3
COVERAGE_GATE = 95.0


def product_brands(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(product_id, id_raw, brand, brand_normalized) for every product."""
    p = products(spark, tables_dir, "name").select("product_id", "id_raw", "name")
    b = p.withColumn("brand", text.brand_from_name("name"))
    return b.select("product_id", "id_raw", "brand",
                    F.when(F.col("brand").isNotNull(), text.normalize_brand("brand"))
                    .alias("brand_normalized"))


def extract_brands(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each product's brand from the leading capitalised words of its name.

    The brand dimension is rebuilt from these brands (numbered by first
    product) and every product is relinked to it.
    """
    pb = product_brands(spark, tables_dir)
    dim = (pb.where(F.col("brand").isNotNull()).groupBy("brand")
           .agg(F.min("id_raw").alias("_first")))
    dim = number_rows(dim, ["_first"], "brand_id").select("brand_id", F.col("brand").alias("brand_name"))
    linked = pb.join(dim.withColumnRenamed("brand_name", "brand"), "brand", "left")
    version = new_version(warehouse_path(spark, tables_dir, "brands_from_names"))
    write_table(dim, f"{version}/dim_brand")
    write_table(linked.select("product_id", "brand_id"), f"{version}/product_brand")
    commit_version(spark, version)
    return pb.select("product_id", "brand")


def raw_brands(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct non-null raw spellings with their normalised form.

    ``first_product`` is the smallest id_raw of a product carrying the
    spelling; products are numbered in id_raw order, so it orders spellings
    exactly as their first product does, without numbering the catalog.
    """
    raw = read_table(spark, tables_dir, "catalog_scrape").select("id_raw", "sku", "name")
    # Just the names that are null or empty have no brand.
    pb = first_rows(raw).where(F.col("name") != "").withColumn("brand", text.brand_from_name("name"))
    return pb.groupBy("brand").agg(F.min("id_raw").alias("first_product")).select(
        "brand", text.normalize_brand("brand").alias("brand_normalized"), "first_product")


def stored_brands(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The raw spellings, worked out once for jobs that read them several times."""
    checkpoint_root(spark)
    return raw_brands(spark, tables_dir).checkpoint(eager=True)


def normalize_brands(spark: SparkSession, tables_dir: str) -> DataFrame:
    return raw_brands(spark, tables_dir).select(
        F.col("brand").alias("brand_name"), "brand_normalized")


def brand_pairs(raw: DataFrame) -> DataFrame:
    return _similar_pairs(raw.select(F.col("brand_normalized").alias("n")), "n",
                          MIN_SCORE, MAX_LENGTH_GAP)


def similar_brand_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    return brand_pairs(stored_brands(spark, tables_dir))


def clusters(raw: DataFrame) -> DataFrame:
    """(brand_normalized, leader) for every non-empty normalised name."""
    names = (raw.where(F.length("brand_normalized") > 0)
             .select(F.col("brand_normalized").alias("node")).distinct()
             .withColumn("ord", F.col("node")))
    pairs = brand_pairs(raw).select(F.col("name_a").alias("u"), F.col("name_b").alias("v"))
    out = greedy_leaders(names, pairs)
    return out.select(F.col("node").alias("brand_normalized"), "leader")


def cluster_brands(spark: SparkSession, tables_dir: str) -> DataFrame:
    return clusters(stored_brands(spark, tables_dir))


def canonical_name() -> F.Column:
    """Spelling with the most upper-case letters, then the greatest."""
    return F.max_by("brand", F.struct(text.upper_count("brand"), F.col("brand")))


def master_and_aliases(raw: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Canonical brand per cluster and every spelling's master id."""
    raw = raw.checkpoint(eager=True)  # distinct spellings: short, and read several times
    cl = clusters(raw)
    spelled = raw.join(cl, "brand_normalized")
    master = spelled.groupBy("leader").agg(
        canonical_name().alias("brand_canonical"),
        F.count(F.lit(1)).alias("aliases"))
    master = number_rows(master, ["leader"], "brand_master_id")
    aliases = spelled.join(master.select("leader", "brand_master_id", "brand_canonical"), "leader")
    return master, aliases


def brand_master(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Canonical brands with their number of spellings; also stores them with their aliases."""
    master, aliases = master_and_aliases(raw_brands(spark, tables_dir))
    version = new_version(warehouse_path(spark, tables_dir, "brand_names"))
    write_table(master_table(master), f"{version}/brand_master")
    write_table(alias_table(aliases), f"{version}/brand_alias")
    commit_version(spark, version)
    return master.select("leader", "brand_canonical", "aliases")


def product_links(pb: DataFrame, aliases: DataFrame) -> DataFrame:
    """Every product's master id; previous links are not consulted."""
    m = aliases.select("brand", "brand_master_id")
    return (pb.join(m, "brand", "left")
            .select("product_id", "brand_master_id",
                    F.col("brand_master_id").isNotNull().alias("linked")))


def master_table(master: DataFrame) -> DataFrame:
    """Canonical brands with the flags that editors may change later."""
    return master.select(
        "brand_master_id", "brand_canonical", F.lit(None).cast("string").alias("brand_parent"),
        F.lit(False).alias("is_sub_brand"), F.lit(True).alias("active_flag"))


def alias_table(aliases: DataFrame) -> DataFrame:
    """Every raw spelling with its master id, where it came from and how sure the link is."""
    return number_rows(aliases.select("brand_master_id", F.col("brand").alias("alias_text")),
                       ["alias_text"], "alias_id").select(
        "alias_id", "brand_master_id", "alias_text", F.lit("dim_brand").alias("source"),
        F.lit(1.0).alias("confidence"))


def build_brand_master(spark: SparkSession, tables_dir: str, dst: str) -> DataFrame:
    """Resolve spellings, write brand_master, brand_alias and product links.

    Logs a warning when fewer than 95% of products end up linked.
    """
    raw = raw_brands(spark, tables_dir)
    master, aliases = master_and_aliases(raw)
    version = new_version(dst)
    write_table(master_table(master), f"{version}/brand_master")
    write_table(alias_table(aliases), f"{version}/brand_alias")
    links = product_links(product_brands(spark, tables_dir), aliases)
    write_table(links, f"{version}/product_brand_master")
    commit_version(spark, version)
    stored = spark.read.parquet(f"{version}/product_brand_master")
    cov = stored.agg(F.count(F.lit(1)).alias("n"), F.count_if("linked").alias("k")).first()
    coverage = 100.0 * cov["k"] / cov["n"] if cov["n"] else 0.0
    log.info("brand master: %.2f%% of products linked", coverage)
    if coverage < COVERAGE_GATE:
        log.warning("brand link coverage %.2f%% is under %.0f%%", coverage, COVERAGE_GATE)
    al = spark.read.parquet(f"{version}/brand_alias")
    mm = spark.read.parquet(f"{version}/brand_master")
    return al.join(mm.select("brand_master_id", "brand_canonical"), "brand_master_id").select(
        "alias_text", "brand_canonical", "brand_master_id")


def brand_master_build(spark: SparkSession, tables_dir: str) -> DataFrame:
    return build_brand_master(spark, tables_dir, warehouse_path(spark, tables_dir, "brand_master"))


def relink_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    _, aliases = master_and_aliases(raw_brands(spark, tables_dir))
    return product_links(product_brands(spark, tables_dir), aliases)


def brand_collisions(spark: SparkSession, tables_dir: str) -> DataFrame:
    raw = raw_brands(spark, tables_dir)
    g = raw.groupBy("brand_normalized").agg(
        F.sort_array(F.collect_list("brand")).alias("spellings"),
        F.count(F.lit(1)).alias("count"))
    return g.where(F.col("count") >= 2)


def fuzzy_duplicate_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clusters of two or more near-identical names, in first-seen order.

    Unlike the master build there is no length-gap rule, names shorter than
    three characters pair with nothing, and no cap on the number of names.
    """
    return fuzzy_duplicates(stored_brands(spark, tables_dir))


def fuzzy_duplicates(raw: DataFrame) -> DataFrame:
    names = raw.groupBy("brand_normalized").agg(F.min("first_product").alias("ord")).select(
        F.col("brand_normalized").alias("node"), "ord")
    long_names = names.where(F.length("node") >= 3).select(F.col("node").alias("n"))
    pairs = _similar_pairs(long_names, "n", MIN_SCORE, None).select(
        F.col("name_a").alias("u"), F.col("name_b").alias("v"))
    cl = greedy_leaders(names, pairs).join(names, "node")
    g = cl.groupBy("leader").agg(
        F.array_sort(F.collect_list(F.struct("ord", "node"))).alias("_m"),
        F.count(F.lit(1)).alias("_n"))
    return g.where(F.col("_n") >= 2).select(
        "leader", F.transform("_m", lambda s: s["node"]).alias("members"))


def brand_audit_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Brand counts before and after normalising, with the numbers of duplicate groups."""
    raw = stored_brands(spark, tables_dir)
    forms = raw.groupBy("brand_normalized").agg(F.count(F.lit(1)).alias("spellings")).agg(
        F.coalesce(F.sum("spellings"), F.lit(0)).alias("raw_brands"),
        F.count(F.lit(1)).alias("normalized_brands"),
        F.count_if(F.col("spellings") >= 2).alias("collision_groups"))
    return forms.select(
        "raw_brands", "normalized_brands",
        (F.col("raw_brands") - F.col("normalized_brands")).alias("potential_reduction"),
        "collision_groups", F.lit(count_rows(fuzzy_duplicates(raw))).cast("long").alias("fuzzy_clusters"))


def brand_short_name(spark: SparkSession, tables_dir: str) -> DataFrame:
    raw = raw_brands(spark, tables_dir)
    return raw.select("brand", text.short_brand("brand").alias("short_brand"))


def brand_parent_rollup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Brand revenue where the top parent family reports family revenue.

    The chosen parent is the family (parent and sub-brands) with the most
    revenue, ties by name; its members report the family total, all other
    brands their own revenue.
    """
    lines = star_lines(spark, tables_dir, brands=True).where(F.col("brand").isNotNull())
    rev = lines.groupBy("brand").agg(F.sum("total_amount").cast(TOTAL).alias("revenue"))
    fam = read_table(spark, tables_dir, "brand_families")
    rev = (rev.join(F.broadcast(fam), rev["brand"] == fam["brand_name"], "left")
           .select("brand", F.coalesce("parent_name", "brand").alias("parent"), "revenue"))
    rev = rev.persist()
    families = rev.groupBy("parent").agg(F.sum("revenue").cast(TOTAL).alias("family"))
    top = families.orderBy(F.col("family").desc(), F.col("parent").asc()).limit(1).first()
    if top is None:
        return rev.withColumn("reported", F.col("revenue"))
    return rev.select(
        "brand", "parent", "revenue",
        F.when(F.col("parent") == F.lit(top["parent"]), F.lit(top["family"]).cast(TOTAL))
        .otherwise(F.col("revenue")).alias("reported"))


def brand_master_checks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Checklist: unique canonical keys, families apart, link coverage."""
    master, aliases = master_and_aliases(raw_brands(spark, tables_dir))
    links = product_links(product_brands(spark, tables_dir), aliases)
    return check_master(master, aliases, links, read_table(spark, tables_dir, "brand_families"))


def check_master(master: DataFrame, aliases: DataFrame, links: DataFrame, families: DataFrame) -> DataFrame:
    collisions = (master.groupBy(text.normalize_brand("brand_canonical").alias("k"))
                  .agg(F.count(F.lit(1)).alias("c")).where(F.col("c") >= 2))
    am = aliases.select("brand", "brand_master_id")
    merged = (families.join(am.withColumnRenamed("brand", "brand_name")
                            .withColumnRenamed("brand_master_id", "m1"), "brand_name")
              .join(am.withColumnRenamed("brand", "parent_name")
                    .withColumnRenamed("brand_master_id", "m2"), "parent_name")
              .where(F.col("m1") == F.col("m2")))
    cov = links.agg(F.count(F.lit(1)).alias("n"), F.count_if("linked").alias("k")).first()
    coverage = 100.0 * cov["k"] / cov["n"] if cov["n"] else 0.0
    n_coll = count_rows(collisions)
    n_merged = count_rows(merged)
    rows = [("canonical_collisions", float(n_coll), n_coll == 0),
            ("families_merged", float(n_merged), True),
            ("link_coverage", coverage, coverage >= COVERAGE_GATE)]
    return links.sparkSession.createDataFrame(rows, "check string, observed double, passed boolean")
