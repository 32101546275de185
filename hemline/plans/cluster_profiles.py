"""Product groups: as many as the catalog really has, each named by its telling words."""

from __future__ import annotations

import logging
from concurrent.futures import ThreadPoolExecutor

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.evaluation import ClusteringEvaluator
from pyspark.ml.feature import PCA, VectorAssembler
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hemline.plans.catalog import priced, products
from hemline.plans.features import price_zscore, tfidf
from hemline.session import warehouse_path
from hemline.sources.tables import write_version

log = logging.getLogger(__name__)

MOST_CLUSTERS = 10
COMPONENTS = 50
STARTS = 3
PARALLEL_FITS = 6
# A product's text has length 1; this many standard deviations of price weigh as much.
PRICE_WEIGHT = 0.25
# The number of clusters is chosen on at most about so many products.
COMPARED_PRODUCTS = 50_000
TELLING_WORDS = 5
WORD = r"[\p{L}\p{N}]{2,}"


def product_points(prods: DataFrame) -> DataFrame:
    """Products as points: the main directions of their description, and their price z-score."""
    scaled = prods.withColumn("price", PRICE_WEIGHT * F.col("price_zscore"))
    texts = tfidf(prods, "product_id", "description")
    if texts is None:  # no description has a word that counts
        return VectorAssembler(inputCols=["price"], outputCol="point").transform(scaled).select("product_id", "point")
    size = texts.first()["tfidf"].size
    main = PCA(k=min(COMPONENTS, size), inputCol="tfidf", outputCol="text").fit(texts).transform(texts)
    return VectorAssembler(inputCols=["text", "price"], outputCol="point").transform(
        scaled.select("product_id", "price").join(main.select("product_id", "text"), "product_id")).select(
        "product_id", "point")


def separation(model: KMeansModel, points: DataFrame, wanted: int) -> float:
    """Mean silhouette of the clusters: 1 if they lie far apart, and -1 if there are fewer than wanted."""
    found = model.transform(points)
    if found.select("prediction").distinct().count() < wanted:
        return -1.0
    return ClusteringEvaluator(featuresCol="point", metricName="silhouette").evaluate(found)


def best_clusters(points: DataFrame, most: int = MOST_CLUSTERS) -> tuple[DataFrame, dict[int, float]]:
    """Each point's cluster, and how well every tried number of clusters separates the points.

    The number and start are chosen on a fixed share of the points, by a hash of
    their id, when there are many; the clusters are then fitted to all.
    """
    n = points.count()
    share = points if n <= COMPARED_PRODUCTS else points.where(
        F.pmod(F.xxhash64("product_id"), F.lit(n)) < COMPARED_PRODUCTS)
    share = share.persist()

    def fit(way: tuple[int, int], rows: DataFrame) -> KMeansModel:
        k, seed = way
        return KMeans(k=k, seed=seed, initSteps=5, featuresCol="point").fit(rows)

    def score(way: tuple[int, int]) -> float:
        return separation(fit(way, share), share, way[0])

    ways = [(k, seed) for k in range(2, min(most, n) + 1) for seed in range(STARTS)]
    with ThreadPoolExecutor(max_workers=PARALLEL_FITS) as pool:
        scores = dict(zip(ways, pool.map(score, ways)))
    share.unpersist()
    by_number = {k: max(scores[way] for way in ways if way[0] == k) for k, _ in ways}
    if not ways or max(scores.values()) <= -1:
        return points.select("product_id", F.lit(0).alias("cluster_id")), by_number
    best = max(ways, key=lambda way: (scores[way], -way[0], -way[1]))
    return fit(best, points).transform(points).select("product_id", F.col("prediction").alias("cluster_id")), by_number


def telling_words(clustered: DataFrame, most: int = TELLING_WORDS) -> DataFrame:
    """Per cluster its size and the words that its products have more often than all products.

    A word's lead is its share of the cluster's products less that of all.
    """
    words = F.array_distinct(F.regexp_extract_all(F.lower(F.coalesce("description", F.lit(""))), F.lit(WORD), F.lit(0)))
    sizes = clustered.groupBy("cluster_id").agg(F.count(F.lit(1)).alias("cluster_size"))
    everyone = F.sum("cluster_size").over(Window.partitionBy())
    sizes = sizes.withColumn("total", everyone)
    counts = clustered.select("cluster_id", F.explode(words).alias("word")).groupBy("cluster_id", "word").agg(
        F.count(F.lit(1)).alias("n"))
    lead = (F.col("n") / F.col("cluster_size")
            - F.sum("n").over(Window.partitionBy("word")) / F.col("total"))
    first = Window.partitionBy("cluster_id").orderBy(F.desc("lead"), "word")
    leading = (counts.join(sizes, "cluster_id").withColumn("lead", lead).where(F.col("lead") > 0)
               .withColumn("place", F.row_number().over(first)).where(F.col("place") <= most)
               .groupBy("cluster_id").agg(F.array_sort(F.collect_list(F.struct("place", "word")))["word"].alias("words")))
    return sizes.join(leading, "cluster_id", "left").select(
        "cluster_id", "cluster_size",
        F.coalesce("words", F.array().cast("array<string>")).alias("telling_words"))


def cluster_profiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every priced product with its cluster, the cluster's size and its telling words.

    How well each tried number of clusters separates the products is logged and
    kept in the table ``cluster_separation``.
    """
    prods = priced(products(spark, tables_dir, "price", "category", "description")).where(
        F.col("price_num").isNotNull() & F.col("category").isNotNull())
    prods = price_zscore(prods).select("product_id", "price_zscore", "description").checkpoint(eager=True)
    if prods.isEmpty():
        return spark.createDataFrame([], "product_id bigint, cluster_id int, cluster_size bigint, telling_words array<string>")
    clusters, tried = best_clusters(product_points(prods).checkpoint(eager=True))
    for number, value in tried.items():
        log.info("%d product clusters: silhouette %.3f", number, value)
    write_version(spark.createDataFrame(list(tried.items()) or [], "clusters int, silhouette double"),
                  warehouse_path(spark, tables_dir, "cluster_separation"))
    clustered = prods.join(clusters, "product_id").checkpoint(eager=True)
    return clustered.select("product_id", "cluster_id").join(telling_words(clustered), "cluster_id").select(
        "product_id", "cluster_id", "cluster_size", "telling_words")
