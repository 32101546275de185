"""How sales held up over time: returning customers, restated months, forecast errors."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hemline.functions.money import extend, ratio, unit_price
from hemline.plans.common import star_lines
from hemline.plans.sales import trend_line
from hemline.schemas import TOTAL
from hemline.sources.tables import read_table


def customer_retention(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of each first-purchase month's customers who buy again, month by month.

    Every cohort runs to the last month with sales; a month in which none of its
    customers bought shows 0. Guests belong to no cohort.
    """
    bought = (star_lines(spark, tables_dir)
              .select("customer_id", F.trunc("sale_date", "month").alias("month"))
              .distinct().checkpoint(eager=True))
    last = bought.agg(F.max("month")).first()[0]
    # A customer's list holds at most one entry per calendar month.
    per_customer = (bought.where(F.col("customer_id").isNotNull()).groupBy("customer_id")
                    .agg(F.min("month").alias("cohort"), F.collect_list("month").alias("months")))
    active = (per_customer.select("cohort", F.explode("months").alias("month"))
              .groupBy("cohort", _months_between("month", "cohort").alias("months_since"))
              .agg(F.count(F.lit(1)).alias("active")))
    by_cohort = active.groupBy("cohort").agg(
        F.map_from_entries(F.collect_list(F.struct("months_since", "active"))).alias("seen"))
    grid = by_cohort.withColumn("last", F.lit(last).cast("date")).select(
        "cohort", "seen", F.explode(F.sequence(F.lit(0), _months_between("last", "cohort"))).alias("months_since"))
    customers = F.element_at("seen", F.lit(0))
    still = F.coalesce(F.try_element_at("seen", F.col("months_since")), F.lit(0)).cast("long")
    return grid.select(F.date_format("cohort", "yyyy-MM").alias("cohort_month"), "months_since",
                       customers.alias("customers"), still.alias("active"),
                       ratio(still, customers).alias("retention"))


def _months_between(later: str, earlier: str):
    years = F.year(later) - F.year(earlier)
    return (years * 12 + F.month(later) - F.month(earlier)).cast("int")


def revenue_restatement(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each month's revenue as known when the month closed, and as known now.

    A record stands in its month's closed view if no later version of the line
    had arrived by the end of the month, and in the final view if none ever did.
    """
    month = F.trunc("sold_at", "month")
    records = read_table(spark, tables_dir, "order_lines").select(
        "transaction_id", "loaded_at", month.alias("month"),
        extend(unit_price()).alias("amount")).distinct()
    versions = Window.partitionBy("transaction_id").orderBy("loaded_at")
    replaced = F.lead("loaded_at").over(versions)
    closing = F.add_months("month", 1).cast("timestamp_ntz")
    marked = records.withColumn("replaced_at", replaced).select(
        "transaction_id", "month", "amount", F.col("replaced_at").isNull().alias("final"),
        ((F.col("loaded_at") < closing)
         & (F.col("replaced_at").isNull() | (F.col("replaced_at") >= closing))).alias("closed"))
    lines = marked.where("final OR closed").groupBy("transaction_id", "month").agg(
        F.max(F.when(F.col("closed"), F.col("amount"))).alias("before"),
        F.max(F.when(F.col("final"), F.col("amount"))).alias("after"))
    before, after = F.col("before"), F.col("after")
    months = lines.groupBy("month").agg(
        F.coalesce(F.sum(before), F.lit(0)).cast(TOTAL).alias("closed_revenue"),
        F.coalesce(F.sum(after), F.lit(0)).cast(TOTAL).alias("final_revenue"),
        F.count_if(before.isNull()).alias("added_lines"),
        F.count_if(after.isNull()).alias("removed_lines"),
        F.count_if(before != after).alias("changed_lines"))
    return months.select(
        F.date_format("month", "yyyy-MM").alias("year_month"), "closed_revenue", "final_revenue",
        (F.col("final_revenue") - F.col("closed_revenue")).cast(TOTAL).alias("restated"),
        "added_lines", "removed_lines", "changed_lines")


def forecast_backtest(spark: SparkSession, tables_dir: str, horizon: int = 30) -> DataFrame:
    """Error of the demand forecast over the last ``horizon`` days, per category.

    The trend is fitted to the days before those and extended over them. Fewer
    than two earlier days give no trend, and so no rows.
    """
    days = (star_lines(spark, tables_dir).groupBy("category", "sale_date")
            .agg(F.sum("total_amount").alias("revenue")).checkpoint(eager=True))
    span = days.agg(F.min("sale_date").alias("first"), F.max("sale_date").alias("last")).first()
    trained = (span["last"] - span["first"]).days + 1 - horizon if span["first"] else 0
    if trained < 2:
        return spark.createDataFrame([], "category string, actual decimal(28,2), forecast double, mae double")
    days = days.withColumn("t", F.datediff("sale_date", F.lit(span["first"])))
    seen, y = F.col("t") < trained, F.col("revenue").cast("double")
    sums = days.groupBy("category").agg(
        F.coalesce(F.sum(F.when(seen, y)), F.lit(0.0)).alias("sy"),
        F.coalesce(F.sum(F.when(seen, F.col("t") * y)), F.lit(0.0)).alias("sty"))
    intercept, slope = trend_line(F.lit(float(trained)), F.col("sy"), F.col("sty"))
    tested = sums.select(
        "category", intercept.alias("a"), slope.alias("b"),
        F.explode(F.sequence(F.lit(trained), F.lit(trained + horizon - 1))).alias("t"))
    predicted = F.col("a") + F.col("b") * F.col("t")
    actual = F.coalesce("revenue", F.lit(0)).cast(TOTAL)
    return (tested.join(days.where(~seen).select("category", "t", "revenue"), ["category", "t"], "left")
            .groupBy("category").agg(
                F.sum(actual).cast(TOTAL).alias("actual"), F.sum(predicted).alias("forecast"),
                F.avg(F.abs(predicted - actual.cast("double"))).alias("mae")))
