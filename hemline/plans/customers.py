"""Customer scoring: RFM segments, recency tiers and what drives profit.

Quantile edges come from the exact distributed quantile operator; the
frequency score needs each customer's global rank, which the range-
partitioned numbering operator supplies without a single-task window.
"""

from __future__ import annotations

import datetime as dt
from fractions import Fraction

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hemline.functions.money import ratio
from hemline.operators.numbering import number_rows
from hemline.operators.quantiles import exact_quantiles
from hemline.plans.catalog import warehouse_path
from hemline.plans.common import current_customers, star_lines
from hemline.schemas import TOTAL
from hemline.sources.tables import write_version

# RFM segment rules in priority order; the first rule that holds names the
# customer's segment, and anyone matching none is "Others".
SEGMENT_RULES = [
    ("Champions", "r >= 4 AND f >= 4 AND m >= 4"),
    ("Loyal Customers", "r >= 3 AND f >= 4 AND m >= 3"),
    ("Potential Loyalists", "r >= 4 AND f BETWEEN 2 AND 3"),
    ("New Customers", "r >= 4 AND f = 1"),
    ("Promising", "r = 3 AND f <= 2"),
    ("Need Attention", "(r = 3 AND f = 3) OR (r BETWEEN 2 AND 3 AND m >= 3)"),
    ("At Risk", "r <= 2 AND (f >= 3 OR m >= 4)"),
    ("Lost", "r = 1 AND f = 1 AND m <= 2"),
    ("Hibernating", "r <= 2 AND f <= 2 AND m <= 3"),
]


def rfm_metrics(lines: DataFrame) -> DataFrame:
    """Recency, frequency and spend per buying customer.

    Recency is counted from the customer's last sale date to the day after
    the overall last sale date, so the most recent buyers score 1.
    """
    # Guest lines (no customer) count for the overall last date alone.
    per = (lines.groupBy("customer_id")
           .agg(F.max("sale_date").alias("_last"),
                F.count_distinct("order_id").alias("Frequency"),
                F.sum("total_amount").cast(TOTAL).alias("Monetary"))
           .checkpoint(eager=True))
    ref = per.agg(F.max("_last").alias("d")).first()["d"]
    return per.where(F.col("customer_id").isNotNull()).select(
        "customer_id", recency("_last", ref), "Frequency", "Monetary")


def recency(last_sale: str, ref: dt.date | None) -> Column:
    """Days from a customer's last sale to the day after the overall last sale."""
    return F.datediff(F.date_add(F.lit(ref), 1), F.col(last_sale)).cast("int").alias("Recency")


def bin_by_edges(c: str, edges: list) -> Column:
    """1 + number of edges strictly below the value (repeated edges allowed)."""
    b = F.lit(1)
    for e in edges:
        if e is not None:
            b = b + F.when(F.col(c) > F.lit(e), 1).otherwise(0)
    return b


def rfm_scores(rfm: DataFrame) -> DataFrame:
    """Quintile scores r, f, m and the three-digit code.

    Recency and spend are binned on interpolated 20/40/60/80% edges
    (recency reversed). Frequency takes its rank among customers, ties by
    customer id, scaled to 1..5 as max(1, ceil(5 (k - 1) / (n - 1))).
    """
    probs = [Fraction(1, 5), Fraction(2, 5), Fraction(3, 5), Fraction(4, 5)]
    r_edges = exact_quantiles(rfm, "Recency", probs)
    m_edges = exact_quantiles(rfm, "Monetary", probs)
    n = rfm.count()
    ranked = number_rows(rfm, ["Frequency", "customer_id"], "_k")
    # ceil(5 (k - 1) / (n - 1)) in exact integer arithmetic.
    d = max(n - 1, 1)
    f = F.when(F.lit(n) <= 1, F.lit(1)).otherwise(
        F.greatest(F.lit(1), F.expr(f"(5 * (_k - 1) + {d - 1}) div {d}")))
    scored = ranked.select(
        "customer_id", "Recency", "Frequency", "Monetary",
        (F.lit(6) - bin_by_edges("Recency", r_edges)).cast("int").alias("r"),
        f.cast("int").alias("f"),
        bin_by_edges("Monetary", m_edges).cast("int").alias("m"))
    return scored.withColumn("RFM_Segment", F.concat(
        F.col("r").cast("string"), F.col("f").cast("string"), F.col("m").cast("string")))


def segment_label() -> Column:
    expr = None
    for name, rule in SEGMENT_RULES:
        expr = F.when(F.expr(rule), name) if expr is None else expr.when(F.expr(rule), name)
    return expr.otherwise("Others")


def rfm_segments(lines: DataFrame) -> DataFrame:
    scored = rfm_scores(rfm_metrics(lines))
    return scored.select("customer_id", "Recency", "Frequency", "Monetary", "RFM_Segment",
                         segment_label().alias("Customer_Segment"))


def segments(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rfm_segments(star_lines(spark, tables_dir))


def rfm_segmentation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score and label every buying customer and replace the segment table."""
    dst = warehouse_path(spark, tables_dir, "analysis_rfm_segments")
    return spark.read.parquet(write_version(segments(spark, tables_dir), dst))


def segment_distribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    return segments(spark, tables_dir).groupBy("Customer_Segment").agg(
        F.count(F.lit(1)).alias("customers"))


def segment_value_shares(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of the buying customers and of their revenue in each segment."""
    g = segments(spark, tables_dir).groupBy("Customer_Segment").agg(
        F.count(F.lit(1)).alias("customers"), F.sum("Monetary").cast(TOTAL).alias("revenue"))
    everyone = Window.partitionBy()
    return g.select(
        "Customer_Segment", "customers", "revenue",
        ratio(F.col("customers"), F.sum("customers").over(everyone)).alias("customer_share"),
        ratio(F.col("revenue"), F.sum("revenue").over(everyone)).alias("revenue_share"))


def segment_migration(spark: SparkSession, tables_dir: str,
                      before: dt.date = dt.date(2025, 1, 1)) -> DataFrame:
    """Customers per pair of segments: by sales before a date, and by all sales.

    Customers who first bought later have no earlier segment.
    """
    orders = (star_lines(spark, tables_dir)
              .groupBy("customer_id", "order_id", "sale_date")
              .agg(F.sum("total_amount").alias("total_amount")).checkpoint(eager=True))
    then = rfm_segments(orders.where(F.col("sale_date") < F.lit(before))).select(
        "customer_id", F.col("Customer_Segment").alias("from_segment"))
    now = rfm_segments(orders).select("customer_id", F.col("Customer_Segment").alias("to_segment"))
    g = now.join(then, "customer_id", "left").groupBy("from_segment", "to_segment").agg(
        F.count(F.lit(1)).alias("customers"))
    total = F.sum("customers").over(Window.partitionBy("from_segment"))
    return g.withColumn("from_share", ratio(F.col("customers"), total))


def recency_tiers(spark: SparkSession, tables_dir: str) -> DataFrame:
    rfm = rfm_metrics(star_lines(spark, tables_dir))
    edges = exact_quantiles(rfm, "Recency", [Fraction(1, 3), Fraction(2, 3)])
    b = bin_by_edges("Recency", edges)
    tier = F.when(b == 1, "High").when(b == 2, "Mid").otherwise("Low")
    return rfm.select("customer_id", F.col("Recency").alias("recency"), tier.alias("tier"))


def segment_category_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    lines = star_lines(spark, tables_dir)
    seg = rfm_segments(lines).select("customer_id", F.col("Customer_Segment").alias("segment"))
    g = lines.join(seg, "customer_id").groupBy("segment", "category_group").agg(
        F.sum("total_amount").cast(TOTAL).alias("revenue"),
        F.count_distinct("order_id").alias("orders"))
    return g.withColumn("aov", ratio(F.col("revenue"), F.col("orders")))


def customer_page(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per known or buying customer: profile, segment, spend and favourites.

    Lines are shuffled by customer alone, so that all totals of a customer are
    made in one task. Customers without a profile or without sales keep nulls there.
    """
    lines = star_lines(spark, tables_dir)
    last = lines.agg(F.max("sale_date").alias("d")).first()["d"]  # guests count here alone
    bought = lines.where(F.col("customer_id").isNotNull()).select(
        "customer_id", "order_id", "sale_date", "category_group", "total_amount", "profit",
        "quantity").repartition("customer_id")
    groups = bought.groupBy("customer_id", "category_group").agg(
        F.sum("total_amount").alias("revenue"), F.sum("profit").alias("profit"),
        F.sum(F.col("quantity").cast("long")).alias("units"))
    spend = groups.groupBy("customer_id").agg(
        F.sum("revenue").cast(TOTAL).alias("revenue"), F.sum("profit").cast(TOTAL).alias("profit"),
        F.sum("units").alias("units"),
        F.min(F.struct((-F.col("revenue")).alias("least"), "category_group"))["category_group"].alias("favourite_group"))
    dates = bought.groupBy("customer_id").agg(
        F.count_distinct("order_id").alias("orders"), F.max("sale_date").alias("last_sale_date"))
    buyers = spend.join(dates, "customer_id").checkpoint(eager=True)
    scored = rfm_scores(buyers.select(
        "customer_id", recency("last_sale_date", last), F.col("orders").alias("Frequency"),
        F.col("revenue").alias("Monetary")))
    buyers = buyers.join(scored.select("customer_id", segment_label().alias("segment")), "customer_id")
    profiles = current_customers(spark, tables_dir).select("customer_id", "region", "join_date", "loyalty_score")
    none = F.lit(0)
    return profiles.join(buyers, "customer_id", "full_outer").select(
        "customer_id", "region", "join_date", "loyalty_score", "segment",
        F.coalesce("orders", none).alias("orders"), F.coalesce("revenue", none).cast(TOTAL).alias("revenue"),
        F.coalesce("profit", none).cast(TOTAL).alias("profit"), F.coalesce("units", none).alias("units"),
        ratio(F.col("revenue"), F.col("orders")).alias("aov"), "last_sale_date", "favourite_group")


KEY_FACTORS = ["category_group", "brand", "store_type", "store_region", "customer_region",
               "gender", "payment_method"]


def key_influencers(spark: SparkSession, tables_dir: str, segment: str | None = None,
                    min_lines: int = 30) -> DataFrame:
    """Attribute values that go with high-profit lines (or a segment).

    The target is a line in the top quarter of profit, or, with
    ``segment`` given, a line bought by a customer of that RFM segment.
    For every factor value: lines, target lines, the target rate and its
    lift over the base rate. Values with fewer than ``min_lines`` lines are
    reported but flagged as thin evidence.
    """
    lines = star_lines(spark, tables_dir, brands=True, customers=True)
    if segment is None:
        (q75,) = exact_quantiles(lines.select("profit"), "profit", [0.75])
        target = F.col("profit") >= F.lit(q75) if q75 is not None else F.lit(False)
    else:
        seg = rfm_segments(lines).where(F.col("Customer_Segment") == segment).select("customer_id")
        lines = lines.join(seg.withColumn("_in", F.lit(True)), "customer_id", "left")
        target = F.coalesce(F.col("_in"), F.lit(False))
    t = lines.select(target.alias("_t"), *[F.col(c).cast("string").alias(c) for c in KEY_FACTORS])
    long = t.unpivot("_t", KEY_FACTORS, "factor", "value")
    g = long.groupBy("factor", "value").agg(
        F.count(F.lit(1)).alias("lines"), F.count_if("_t").alias("target_lines"))
    base = t.agg(F.count(F.lit(1)).alias("n"), F.count_if("_t").alias("k")).first()
    base_rate = (base["k"] / base["n"]) if base["n"] else None
    rate = ratio(F.col("target_lines"), F.col("lines"))
    return g.select(
        "factor", "value", "lines", "target_lines", rate.alias("rate"),
        (rate / F.lit(base_rate)).alias("lift") if base_rate else F.lit(None).cast("double").alias("lift"),
        (F.col("lines") >= min_lines).alias("enough_evidence"))
