"""Product features and clusters; products bought together.

TF-IDF is computed with DataFrame operations (token counts, document
frequencies, a broadcast vocabulary) so that its definition can be stated
exactly: lower-cased tokens of two or more word characters, English stop
words removed, the most frequent terms, idf = ln((1 + n) / (1 + df)) + 1,
rows scaled to unit length. PCA, scaling and k-means are pyspark.ml fits.
"""

from __future__ import annotations

import math

from concurrent.futures import ThreadPoolExecutor

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import (
    PCA,
    CountVectorizerModel,
    ElementwiseProduct,
    Normalizer,
    RegexTokenizer,
    StandardScaler,
    StopWordsRemover,
    VectorAssembler,
)
from pyspark.ml.linalg import Vectors
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hemline.functions.money import ratio
from hemline.plans.catalog import priced, products, warehouse_path
from hemline.plans.common import star_lines
from hemline.schemas import TOTAL
from hemline.sources.tables import write_version

TERMS = 500
COMPONENTS = 50
CLUSTERS = 5
SEED = 42
RESTARTS = 10
PARALLEL_FITS = 5


def price_zscore(p: DataFrame) -> DataFrame:
    """(price - category mean) / category sample deviation; 0 if undefined."""
    stats = p.groupBy("category").agg(F.avg(F.col("price_num").cast("double")).alias("_mu"),
                                      F.stddev_samp(F.col("price_num").cast("double")).alias("_sd"))
    z = F.try_divide(F.col("price_num").cast("double") - F.col("_mu"), F.col("_sd"))
    return (p.join(stats, "category")
            .withColumn("price_zscore", F.when(F.col("_sd") > 0, z).otherwise(F.lit(0.0)))
            .drop("_mu", "_sd"))


def tfidf(docs: DataFrame, id_col: str, text_col: str, terms: int = TERMS) -> DataFrame:
    """(id, tfidf) sparse vectors over the ``terms`` most frequent terms; one row per id.

    Tokenising, counting and weighting are JVM transformers on sparse
    vectors; only the vocabulary (``terms`` words with their document
    frequencies) is gathered to fix the feature order.
    """
    stop = StopWordsRemover.loadDefaultStopWords("english")
    text = docs.withColumn("_text", F.coalesce(F.col(text_col), F.lit("")))
    tok = RegexTokenizer(inputCol="_text", outputCol="_tok", pattern=r"(?U)\b\w\w+\b",
                         gaps=False, toLowercase=True, minTokenLength=2)
    rm = StopWordsRemover(inputCol="_tok", outputCol="_words", stopWords=stop)
    words = rm.transform(tok.transform(text)).select(id_col, "_words").persist()
    n = words.count()
    # A text counts at a term's first place in it, so only sums per term are shuffled.
    counts = (words.select("_words", F.posexplode("_words").alias("at", "t"))
              .groupBy("t").agg(F.count(F.lit(1)).alias("freq"),
                                F.count_if(F.array_position("_words", F.col("t")) == F.col("at") + 1).alias("df")))
    vocab = counts.orderBy(F.col("freq").desc(), F.col("t").asc()).limit(terms).collect()
    if not vocab:
        words.unpersist()
        return None
    cv = CountVectorizerModel.from_vocabulary([r["t"] for r in vocab], inputCol="_words",
                                              outputCol="_tf")
    idf = Vectors.dense([math.log((1 + n) / (1 + r["df"])) + 1.0 for r in vocab])
    weigh = ElementwiseProduct(scalingVec=idf, inputCol="_tf", outputCol="_w")
    unit = Normalizer(p=2.0, inputCol="_w", outputCol="tfidf")
    out = unit.transform(weigh.transform(cv.transform(words))).select(id_col, "tfidf")
    return out


def cluster_products(spark: SparkSession, prods: DataFrame) -> DataFrame:
    """k-means over standardised [PCA(TF-IDF), price z-score]; best of restarts."""
    p = priced(prods).where(F.col("price_num").isNotNull() & F.col("category").isNotNull())
    p = price_zscore(p).select("product_id", "price_zscore", "description").checkpoint(eager=True)
    if p.limit(1).count() == 0:
        return p.select("product_id", "price_zscore", F.lit(0).alias("cluster_id"))
    tv = tfidf(p, "product_id", "description")
    if tv is None:
        # No description has a usable term: cluster on price alone.
        feats = p.persist()
        x = VectorAssembler(inputCols=["price_zscore"], outputCol="raw").transform(feats)
    else:
        feats = p.join(tv, "product_id").persist()
        dims = feats.select("tfidf").first()["tfidf"].size
        pca = PCA(k=max(1, min(COMPONENTS, dims)), inputCol="tfidf", outputCol="pcs").fit(feats)
        x = pca.transform(feats)
        x = VectorAssembler(inputCols=["pcs", "price_zscore"], outputCol="raw").transform(x)
    x = StandardScaler(withMean=True, withStd=True, inputCol="raw", outputCol="x").fit(x).transform(x)
    # A fixed row layout makes the k-means starts, and so the result, repeatable. The
    # rows are stored, not cached: each fit then caches them as plain vectors, while
    # a cached table would be decoded again in every iteration.
    x = (x.select("product_id", "price_zscore", "x")
         .repartitionByRange("product_id").sortWithinPartitions("product_id")
         .checkpoint(eager=True))
    feats.unpersist()

    def fit(seed: int):
        model = KMeans(k=CLUSTERS, seed=seed, featuresCol="x", predictionCol="cluster_id").fit(x)
        return model.summary.trainingCost, seed, model

    # The restarts are independent fits; running them side by side keeps
    # the cluster busy instead of waiting on one small job after another.
    with ThreadPoolExecutor(max_workers=PARALLEL_FITS) as pool:
        fits = list(pool.map(fit, [SEED + i for i in range(RESTARTS)]))
    best = min(fits, key=lambda f: (f[0], f[1]))
    return best[2].transform(x).select(
        "product_id", "price_zscore", F.col("cluster_id").cast("int").alias("cluster_id"))


def product_clustering(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cluster priced products and replace the product feature table."""
    prods = products(spark, tables_dir, "price", "category", "description").select("product_id", "sku", "id_raw", "price",
                                               "category", "description")
    dst = warehouse_path(spark, tables_dir, "fact_product_features")
    return spark.read.parquet(write_version(cluster_products(spark, prods), dst))


def cluster_performance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Revenue and margin of the sales lines of each product cluster.

    The catalog is clustered anew, so products scraped since the last run count.
    """
    prods = products(spark, tables_dir, "sku").select("product_id", "sku")
    clusters = product_clustering(spark, tables_dir).join(prods, "product_id")
    lines = star_lines(spark, tables_dir).join(clusters.select("sku", "cluster_id"), "sku")
    g = lines.groupBy("cluster_id").agg(F.sum("total_amount").cast(TOTAL).alias("revenue"),
                                        F.sum("profit").alias("_p"))
    return g.select("cluster_id", "revenue", ratio(F.col("_p"), F.col("revenue")).alias("margin"))


def basket_affinity(spark: SparkSession, tables_dir: str, min_orders: int = 5) -> DataFrame:
    """Support, confidence and lift of sku pairs bought in one order.

    Only pairs bought together in ``min_orders`` orders or more are reported,
    in both directions. A sku in fewer orders can't be in such a pair, so it is
    dropped before the skus of each order are paired.
    """
    items = (star_lines(spark, tables_dir).where(F.col("order_id").isNotNull())
             .select("order_id", "sku").distinct().checkpoint(eager=True))
    n = items.agg(F.count_distinct("order_id")).first()[0]
    singles = items.groupBy("sku").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") >= min_orders)
    common = items.join(singles, "sku")
    a = common.select("order_id", F.col("sku").alias("sku_a"), F.col("n").alias("n_a"))
    b = common.select("order_id", F.col("sku").alias("sku_b"), F.col("n").alias("n_b"))
    pairs = (a.join(b, "order_id").where(F.col("sku_a") < F.col("sku_b"))
             .groupBy("sku_a", "sku_b", "n_a", "n_b").agg(F.count(F.lit(1)).alias("orders_ab"))
             .where(F.col("orders_ab") >= min_orders))
    way = F.explode(F.array(F.struct("sku_a", "sku_b", "n_a", "n_b"),
                            F.struct(F.col("sku_b").alias("sku_a"), F.col("sku_a").alias("sku_b"),
                                     F.col("n_b").alias("n_a"), F.col("n_a").alias("n_b"))))
    return pairs.select("orders_ab", way.alias("way")).select("orders_ab", "way.*").select(
        "sku_a", "sku_b", "orders_ab",
        (F.col("orders_ab") / F.lit(float(n))).alias("support"),
        (F.col("orders_ab") / F.col("n_a")).alias("confidence"),
        (F.col("orders_ab") * F.lit(float(n)) / (F.col("n_a") * F.col("n_b"))).alias("lift"))
