"""Sales reports over the star: measures, trends, mixes and rankings.

Every report is one lazy plan from the Parquet scans to a small aggregate;
only the aggregate leaves the executors. Windows without a partition key
appear only over already-aggregated days, months or top-k rows.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hemline.functions.money import ratio
from hemline.operators.numbering import running_totals
from hemline.plans.common import in_dates, star_lines, stores, valid_lines
from hemline.schemas import TOTAL
from hemline.sources.tables import read_table

MONEY_SUM = TOTAL


def _sum_money(c: str) -> Column:
    return F.sum(c).cast(MONEY_SUM)


def _orders() -> Column:
    return F.count_distinct("order_id")


def _year_month(c: str = "sold_at") -> Column:
    return F.date_format(F.col(c), "yyyy-MM")


def _with_rank(df: DataFrame, order: list[Column], k: int) -> DataFrame:
    """Top k rows in ``order`` with rank 1..k (k is small)."""
    top = df.orderBy(*order).limit(k)
    return top.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))


def _share(df: DataFrame, c: str, name: str = "share") -> DataFrame:
    """c / sum(c) over the (already small) grouped result."""
    total = F.sum(F.col(c)).over(Window.partitionBy())
    return df.withColumn(name, ratio(F.col(c), total))


# --------------------------------------------------------------------- star

def sales_star(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The flat sales table every report starts from."""
    s = star_lines(spark, tables_dir, brands=True, customers=True)
    return s.select(
        "transaction_id", "order_id", "sold_at", "store_name", "store_type",
        "customer_id", "customer_region", "sku", "product_name", "category",
        "brand", "quantity", "total_amount", "total_cost", "profit",
        "payment_method")


def filter_sales_lines(star: DataFrame, start: dt.date, end: dt.date,
                       store: str = "All", category: str = "All") -> DataFrame:
    """Slicer step: inclusive date range, optional store and category.

    The date of the sale is compared, so a sale late on the end date is
    kept. 'All' disables a filter.
    """
    cond = in_dates(start, end)
    if store != "All":
        cond = cond & (F.col("store_name") == store)
    if category != "All":
        cond = cond & (F.col("category") == category)
    return star.where(cond)


def filter_sales(spark: SparkSession, tables_dir: str,
                 start: dt.date = dt.date(2025, 11, 1), end: dt.date = dt.date(2025, 11, 30),
                 store: str = "Online Store", category: str = "All") -> DataFrame:
    s = star_lines(spark, tables_dir)
    return filter_sales_lines(s, start, end, store, category).select(
        "transaction_id", "sold_at", "store_name", "category",
        F.col("total_amount").alias("amount"))


# ----------------------------------------------------------------- measures

def kpis(lines: DataFrame, by: list[str] | None = None) -> DataFrame:
    """Headline measures, optionally per group."""
    aggs = [
        _sum_money("total_amount").alias("revenue"),
        _sum_money("profit").alias("profit"),
        _orders().alias("orders"),
        F.count(F.lit(1)).alias("lines"),
        F.sum(F.col("quantity").cast("long")).alias("units"),
        F.avg(F.col("unit_price").cast("double")).alias("avg_unit_price"),
    ]
    g = lines.groupBy(*(by or [])).agg(*aggs)
    return g.select(
        *(by or []), "revenue", "profit",
        ratio(F.col("profit"), F.col("revenue")).alias("margin"),
        "orders", "lines", "units",
        ratio(F.col("revenue"), F.col("orders")).alias("aov"),
        ratio(F.col("lines"), F.col("orders")).alias("lines_per_order"),
        ratio(F.col("units"), F.col("orders")).alias("units_per_order"),
        "avg_unit_price")


def sales_kpis(spark: SparkSession, tables_dir: str) -> DataFrame:
    return kpis(star_lines(spark, tables_dir))


def sales_kpis_by_store(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Headline measures of every store and of every store type, in one pass.

    A type's row has no store; its orders are counted anew.
    """
    none = F.lit(None)
    levels = F.array(
        F.struct(F.lit("store").alias("level"), F.col("store_id").cast("long").alias("store_id"), "store_name"),
        F.struct(F.lit("type").alias("level"), none.cast("long").alias("store_id"),
                 none.cast("string").alias("store_name")))
    lines = star_lines(spark, tables_dir).withColumn("at", F.explode(levels)).select(
        "store_type", "order_id", "quantity", "unit_price", "total_amount", "profit", "at.*")
    return kpis(lines, ["level", "store_type", "store_id", "store_name"])


def revenue_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    s = star_lines(spark, tables_dir)
    return s.groupBy("sale_date").agg(
        _sum_money("total_amount").alias("revenue"),
        _sum_money("profit").alias("profit"))


def revenue_trend_weekly(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Revenue and profit per week, Monday to Sunday."""
    s = star_lines(spark, tables_dir)
    return s.groupBy(F.trunc("sale_date", "week").alias("week_start")).agg(
        _sum_money("total_amount").alias("revenue"),
        _sum_money("profit").alias("profit"))


def revenue_by_channel(spark: SparkSession, tables_dir: str) -> DataFrame:
    s = star_lines(spark, tables_dir)
    g = s.groupBy("store_type").agg(_sum_money("total_amount").alias("revenue"))
    return _share(g, "revenue")


def revenue_by_customer_region(spark: SparkSession, tables_dir: str) -> DataFrame:
    s = star_lines(spark, tables_dir, customers=True)
    g = s.groupBy("customer_region").agg(_sum_money("total_amount").alias("revenue"))
    return _share(g, "revenue")


def orders_heatmap(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct orders per weekday (Monday = 1) and hour of the sale."""
    s = star_lines(spark, tables_dir)
    return (s.withColumn("weekday_no", ((F.dayofweek("sale_date") + 5) % 7 + 1).cast("int"))
            .withColumn("weekday", F.date_format("sale_date", "EEEE"))
            .withColumn("hour", F.hour("sold_at").cast("int"))
            .groupBy("weekday_no", "weekday", "hour").agg(_orders().alias("orders")))


def store_performance(spark: SparkSession, tables_dir: str) -> DataFrame:
    s = star_lines(spark, tables_dir)
    g = s.groupBy("store_id", "store_name").agg(
        _sum_money("total_amount").alias("revenue"), _orders().alias("orders"))
    return g.withColumn("aov", ratio(F.col("revenue"), F.col("orders")))


def payment_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    s = star_lines(spark, tables_dir)
    return s.groupBy("payment_method").agg(_orders().alias("orders"))


def profitability(lines: DataFrame, key: str = "product_name") -> DataFrame:
    """Revenue, cost, profit, units and margin per product key."""
    g = lines.groupBy(key).agg(
        _sum_money("total_amount").alias("revenue"),
        _sum_money("total_cost").alias("cost"),
        _sum_money("profit").alias("profit"),
        F.sum(F.col("quantity").cast("long")).alias("units"))
    return g.withColumn("margin", ratio(F.col("profit"), F.col("revenue")))


def product_profitability(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profitability(star_lines(spark, tables_dir))


def category_performance(spark: SparkSession, tables_dir: str) -> DataFrame:
    s = star_lines(spark, tables_dir)
    return s.groupBy("category").agg(
        _sum_money("total_amount").alias("revenue"),
        _sum_money("profit").alias("profit"),
        _orders().alias("orders"),
        F.avg(F.col("unit_price").cast("double")).alias("avg_unit_price"))


def _month_grid(cells: DataFrame, key: str, value: str) -> DataFrame:
    """Every ``key`` with every month that has sales; cells without sales are null.

    ``cells`` is already aggregated to one row per key and month, so the
    window that lists all months sees one row per key.
    """
    rows = cells.where(F.col("year_month").isNotNull()).groupBy(key).agg(
        F.map_from_entries(F.collect_list(F.struct("year_month", value))).alias("_cells"))
    months = F.array_distinct(F.flatten(
        F.collect_list(F.map_keys("_cells")).over(Window.partitionBy())))
    return (rows.withColumn("_months", months)
            .select(key, "_cells", F.explode("_months").alias("year_month"))
            .select(key, "year_month", F.try_element_at("_cells", F.col("year_month")).alias(value)))


def category_month_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Category x year-month revenue as a full grid, empty cells 0."""
    s = star_lines(spark, tables_dir).withColumn("year_month", _year_month())
    cells = s.groupBy("category", "year_month").agg(_sum_money("total_amount").alias("revenue"))
    return _month_grid(cells, "category", "revenue").select(
        "category", "year_month", F.coalesce("revenue", F.lit(0)).cast(MONEY_SUM).alias("revenue"))


def monthly_revenue_by_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    s = star_lines(spark, tables_dir)
    return s.groupBy(F.year("sold_at").cast("int").alias("year"),
                     F.month("sold_at").cast("int").alias("month")).agg(
        _sum_money("total_amount").alias("revenue"))


def basket_size_distribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    s = star_lines(spark, tables_dir)
    per_order = s.groupBy("order_id").agg(F.count(F.lit(1)).alias("lines_in_order"))
    return per_order.groupBy("lines_in_order").agg(F.count(F.lit(1)).alias("orders"))


def orders_by_price_bin(spark: SparkSession, tables_dir: str, width: int = 10) -> DataFrame:
    s = star_lines(spark, tables_dir)
    binned = s.withColumn("price_bin", (F.floor(F.col("unit_price") / width) * width).cast("long"))
    return binned.groupBy("price_bin").agg(_orders().alias("orders"))


def data_freshness(spark: SparkSession, tables_dir: str) -> DataFrame:
    s = star_lines(spark, tables_dir)
    last = s.agg(F.max("sale_date").alias("last_sale_date"))
    return last.withColumn("label", F.concat(F.lit("Last refresh: "),
                                             F.date_format("last_sale_date", "dd MMM yyyy")))


def filter_options(spark: SparkSession, tables_dir: str) -> DataFrame:
    s = star_lines(spark, tables_dir)
    return s.agg(
        F.min("sale_date").alias("min_date"), F.max("sale_date").alias("max_date"),
        F.sort_array(F.collect_set("store_name")).alias("stores"),
        F.sort_array(F.collect_set("category")).alias("categories"))


def sale_date_parts(spark: SparkSession, tables_dir: str) -> DataFrame:
    lines = valid_lines(spark, tables_dir, "sold_at")
    return lines.select(
        "transaction_id", F.to_date("sold_at").alias("sale_date"),
        F.hour("sold_at").cast("int").alias("hour"),
        F.date_format("sold_at", "EEEE").alias("weekday"))


# --------------------------------------------------------------- calendars

def calendar_between(spark: SparkSession, start: Column, end: Column, bounds: DataFrame) -> DataFrame:
    """One row per day between two date expressions of a one-row frame."""
    days = bounds.select(F.explode(F.sequence(start, end)).alias("date"))
    return days.select(
        "date",
        F.year("date").cast("int").alias("year"),
        F.quarter("date").cast("int").alias("quarter"),
        F.concat(F.lit("Q"), F.quarter("date")).alias("quarter_label"),
        F.month("date").cast("int").alias("month_no"),
        F.date_format("date", "MMMM").alias("month_name"),
        F.dayofmonth("date").cast("int").alias("day"),
        F.date_format("date", "yyyy-MM").alias("year_month"))


def _year_bounds(lines: DataFrame) -> DataFrame:
    return lines.agg(F.min("sold_at").alias("first"), F.max("sold_at").alias("last"))


def calendar(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Days from 1 January of the first sale year to 31 December of the last.

    Every record counts, superseded ones included.
    """
    b = _year_bounds(read_table(spark, tables_dir, "order_lines"))
    return calendar_between(
        spark, F.make_date(F.year("first"), F.lit(1), F.lit(1)),
        F.make_date(F.year("last"), F.lit(12), F.lit(31)), b)


def _calendar_days(spans: DataFrame) -> int | None:
    """Number of days in the whole years from the least ``first`` to the greatest ``last``."""
    row = spans.agg(F.min(F.year("first")).alias("y0"), F.max(F.year("last")).alias("y1")).first()
    if row["y0"] is None:
        return None
    return (dt.date(row["y1"], 12, 31) - dt.date(row["y0"], 1, 1)).days + 1


def revenue_moving_average(spark: SparkSession, tables_dir: str, days: int = 7) -> DataFrame:
    """Daily revenue on a gap-free calendar and its trailing mean."""
    s = star_lines(spark, tables_dir)
    daily = s.groupBy("sale_date").agg(_sum_money("total_amount").alias("revenue"))
    spine = daily.agg(F.min("sale_date").alias("a"), F.max("sale_date").alias("b")).select(
        F.explode(F.sequence("a", "b")).alias("sale_date"))
    filled = spine.join(daily, "sale_date", "left").select(
        "sale_date", F.coalesce("revenue", F.lit(0).cast(MONEY_SUM)).alias("revenue"))
    w = Window.orderBy("sale_date")
    trailing = w.rowsBetween(-(days - 1), 0)
    return filled.select(
        "sale_date", "revenue",
        F.when(F.row_number().over(w) >= days,
               F.avg(F.col("revenue").cast("double")).over(trailing)).alias("ma7"))


def revenue_mom(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Month revenue and its change against the previous calendar month."""
    s = star_lines(spark, tables_dir)
    monthly = s.groupBy(F.trunc("sale_date", "month").alias("m")).agg(
        _sum_money("total_amount").alias("revenue"))
    spine = monthly.agg(F.min("m").alias("a"), F.max("m").alias("b")).select(
        F.explode(F.sequence("a", "b", F.expr("interval 1 month"))).alias("m"))
    filled = spine.join(monthly, "m", "left")
    prev = F.lag("revenue").over(Window.orderBy("m"))
    return filled.select(
        F.date_format("m", "yyyy-MM").alias("year_month"), "revenue",
        (F.coalesce(F.col("revenue"), F.lit(0)) - prev).cast(MONEY_SUM).alias("mom"))


# ----------------------------------------------------------------- rankings

def top_products_by_profit(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    p = profitability(star_lines(spark, tables_dir)).where(F.col("product_name").isNotNull())
    ranked = _with_rank(p, [F.col("profit").desc(), F.col("product_name").asc()], k)
    return ranked.select("rank", "product_name", "revenue", "profit", "units", "margin")


def customer_spend(lines: DataFrame) -> DataFrame:
    return (lines.where(F.col("customer_id").isNotNull())
            .groupBy("customer_id")
            .agg(_sum_money("total_amount").alias("spend"), _orders().alias("orders")))


def top_customers(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    c = customer_spend(star_lines(spark, tables_dir))
    ranked = _with_rank(c, [F.col("spend").desc(), F.col("customer_id").asc()], k)
    return ranked.select("rank", "customer_id", "spend", "orders")


def bulk_categories(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    s = star_lines(spark, tables_dir)
    g = s.groupBy("category").agg(F.avg("quantity").alias("avg_quantity"),
                                  F.count(F.lit(1)).alias("lines"))
    ranked = _with_rank(g, [F.col("avg_quantity").desc(), F.col("category").asc()], k)
    return ranked.select("rank", "category", "avg_quantity", "lines")


def brand_revenue(lines: DataFrame) -> DataFrame:
    return (lines.where(F.col("brand").isNotNull())
            .groupBy("brand").agg(_sum_money("total_amount").alias("revenue")))


def top_brands_by_revenue(spark: SparkSession, tables_dir: str, k: int = 12) -> DataFrame:
    b = brand_revenue(star_lines(spark, tables_dir, brands=True))
    ranked = _with_rank(b, [F.col("revenue").desc(), F.col("brand").asc()], k)
    return ranked.select("rank", "brand", "revenue")


def brand_category_treemap(spark: SparkSession, tables_dir: str, k: int = 5) -> DataFrame:
    s = star_lines(spark, tables_dir, brands=True)
    cells = (s.where(F.col("brand").isNotNull()).groupBy("brand", "short_brand", "category_group")
             .agg(_sum_money("total_amount").alias("total_amount")).checkpoint(eager=True))
    top = (brand_revenue(cells).orderBy(F.col("revenue").desc(), F.col("brand").asc())
           .limit(k).select("brand"))
    return cells.join(top, "brand", "left_semi").groupBy("category_group", "short_brand").agg(
        _sum_money("total_amount").alias("revenue"))


def brand_rank_by_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    s = star_lines(spark, tables_dir, brands=True).withColumn("year_month", _year_month())
    g = s.groupBy("year_month", "short_brand").agg(_sum_money("total_amount").alias("revenue"))
    w = Window.partitionBy("year_month").orderBy(F.col("revenue").desc())
    return g.withColumn("rank", F.rank().over(w).cast("int"))


def customer_pareto(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Customers by descending spend with cumulative revenue share.

    Positions and running sums come from range-partitioned numbering, so a
    large customer base is never pulled through one task.
    """
    c = customer_spend(star_lines(spark, tables_dir)).select(
        "customer_id", "spend", (-F.col("spend")).alias("_neg")).checkpoint(eager=True)
    ranked = running_totals(c, ["_neg", "customer_id"], "position", "spend", "cum_spend")
    totals = c.agg(F.sum("spend").alias("total"), F.count(F.lit(1)).alias("n")).first()
    out = ranked.withColumn("_total", F.lit(totals["total"])).withColumn("_n", F.lit(totals["n"]))
    return out.select(
        "customer_id", "position", "spend",
        ratio(F.col("cum_spend"), F.col("_total")).alias("cum_share"),
        ratio(F.col("position"), F.col("_n")).alias("customer_share"))


DRILL_DOWN = ["store_type", "store_region", "category_group", "brand"]


def _branches(leaf: Column) -> Column:
    """A leaf of the drill-down tree with all the branches it hangs on, from level 0 to its own."""
    none = F.lit(None).cast("string")
    return F.array(*[
        F.struct(F.lit(level).alias("level"), *[(leaf[d] if i < level else none).alias(d) for i, d in enumerate(DRILL_DOWN)])
        for level in range(len(DRILL_DOWN) + 1)])


def _members(lines: DataFrame, key: str, name: str) -> DataFrame:
    """How many different ``key`` values each branch has.

    The leaves of one order or customer are few. They are gathered once, and each
    branch above them then counts the key once, so no line is copied per level.
    """
    leaves = lines.where(F.col(key).isNotNull()).groupBy(key).agg(F.collect_set(F.struct(*DRILL_DOWN)).alias("leaves"))
    branches = F.array_distinct(F.flatten(F.transform("leaves", _branches)))
    return leaves.select(F.explode(branches).alias("b")).groupBy("b").agg(F.count(F.lit(1)).alias(name))


def revenue_decomposition(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Drill-down tree store type > store region > category group > brand.

    The level, not null values, tells the branches apart, so a null brand is not
    mistaken for a subtotal. Money and units are summed per leaf before they are
    summed upwards; orders and customers are counted exactly at every level.
    """
    s = star_lines(spark, tables_dir, brands=True)
    sums = s.groupBy(*DRILL_DOWN).agg(
        F.sum("total_amount").alias("revenue"), F.sum("total_cost").alias("cost"), F.sum("profit").alias("profit"),
        F.sum(F.col("quantity").cast("long")).alias("units")).withColumn(
        "b", F.explode(_branches(F.struct(*DRILL_DOWN)))).drop(*DRILL_DOWN)
    tree = (sums.unionByName(_members(s, "order_id", "orders"), allowMissingColumns=True)
            .unionByName(_members(s, "customer_id", "customers"), allowMissingColumns=True)
            .groupBy("b").agg(
                *[_sum_money(c).alias(c) for c in ("revenue", "cost", "profit")],
                *[F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in ("orders", "customers", "units")]))
    return tree.select("b.*", "revenue", "cost", "profit", "orders", "customers",
                       ratio(F.col("units"), F.col("orders")).alias("units_per_order"))


def sales_velocity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Units per calendar day per sku, over the whole years of sales."""
    g = star_lines(spark, tables_dir).groupBy("sku").agg(
        F.sum(F.col("quantity").cast("long")).alias("units"),
        F.min("sold_at").alias("first"), F.max("sold_at").alias("last")).checkpoint(eager=True)
    return g.select("sku", "units", ratio(F.col("units"), F.lit(_calendar_days(g))).alias("velocity"))


def revenue_by_join_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    s = star_lines(spark, tables_dir, customers=True)
    return s.groupBy(F.trunc("join_date", "month").alias("join_month")).agg(
        _sum_money("total_amount").alias("revenue"),
        F.count_distinct("customer_id").alias("customers"))


# ------------------------------------------------------------- statistics

def price_quantity_fit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Least-squares line of quantity on discounted unit price."""
    s = star_lines(spark, tables_dir)
    x = F.col("unit_price").cast("double")
    y = F.col("quantity").cast("double")
    return s.agg(F.count(F.lit(1)).alias("n"), F.regr_slope(y, x).alias("slope"),
                 F.regr_intercept(y, x).alias("intercept"))


def correlation_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pearson r for every ordered pair of four line measures."""
    s = star_lines(spark, tables_dir, images=True)
    s = s.select(F.col("unit_price").cast("double").alias("unit_price"),
                 F.col("quantity").cast("double").alias("quantity"),
                 F.col("discount").cast("double").alias("discount"),
                 F.greatest(F.col("num_images"), F.lit(0)).cast("double").alias("num_images"))
    names = ["unit_price", "quantity", "discount", "num_images"]
    aggs = []
    for a in names:
        for b in names:
            both = F.col(a).isNotNull() & F.col(b).isNotNull()
            xa, xb = F.when(both, F.col(a)), F.when(both, F.col(b))
            cov = F.covar_samp(xa, xb)
            den = F.stddev_samp(xa) * F.stddev_samp(xb)
            if a == b:
                r = F.when(den > 0, F.lit(1.0))
            else:
                r = F.when(den > 0, F.least(F.lit(1.0), F.greatest(F.lit(-1.0), F.try_divide(cov, den))))
            aggs.append(r.alias(f"{a}|{b}"))
    wide = s.agg(*aggs)
    long = wide.unpivot([], [f"{a}|{b}" for a in names for b in names], "pair", "r")
    return long.select(F.split("pair", r"\|").getItem(0).alias("col_a"),
                       F.split("pair", r"\|").getItem(1).alias("col_b"), "r")


def trend_line(n: Column, sy: Column, sty: Column) -> tuple[Column, Column]:
    """Intercept and slope of the least-squares line over days 0 to n - 1.

    The sums over the gap-free day range have closed forms in t, so no
    category x day grid is built: only days with sales contribute to
    ``sy`` = sum(y) and ``sty`` = sum(t y).
    """
    st = n * (n - 1) / 2
    stt = (n - 1) * n * (2 * n - 1) / 6
    den = n * stt - st * st
    slope = F.when(den != 0, (n * sty - st * sy) / den).otherwise(F.lit(0.0))
    return (sy - slope * st) / n, slope


def demand_forecast(spark: SparkSession, tables_dir: str, horizon: int = 30) -> DataFrame:
    """Per-category linear trend of daily revenue, extended ``horizon`` days.

    Days without sales count as 0.
    """
    s = star_lines(spark, tables_dir)
    days = (s.groupBy("category", "sale_date").agg(F.sum("total_amount").alias("y"))
            .checkpoint(eager=True))
    bounds = days.agg(F.min("sale_date").alias("d0"), F.max("sale_date").alias("d1")).first()
    if bounds["d0"] is None:
        return spark.createDataFrame([], "category string, forecast_date date, forecast double")
    daily = days.withColumn("d0", F.lit(bounds["d0"])).withColumn("d1", F.lit(bounds["d1"]))
    t = F.datediff("sale_date", "d0").cast("double")
    y = F.col("y").cast("double")
    per = daily.groupBy("category", "d0", "d1").agg(F.sum(y).alias("sy"), F.sum(t * y).alias("sty"))
    a, b = trend_line((F.datediff("d1", "d0") + 1).cast("double"), F.col("sy"), F.col("sty"))
    fit = per.select("category", "d0", "d1", a.alias("a"), b.alias("b"))
    ahead = fit.withColumn("h", F.explode(F.sequence(F.lit(1), F.lit(horizon))))
    return ahead.select(
        "category", F.date_add("d1", F.col("h")).alias("forecast_date"),
        (F.col("a") + F.col("b") * (F.datediff("d1", "d0") + F.col("h")).cast("double")).alias("forecast"))


# -------------------------------------------------------------- slicing

def slice_facts(spark: SparkSession, tables_dir: str, store_type: str = "Physical",
                customer_region: str = "London") -> DataFrame:
    """Apply slicers along relationships: a filter reaches only related facts.

    Store type restricts both sales and stock; customer region restricts
    only sales, since customers do not relate to stock counts.
    """
    from hemline.plans.inventory import stock_rows

    s = star_lines(spark, tables_dir, customers=True)
    sales = (s.where((F.col("store_type") == store_type) & (F.col("customer_region") == customer_region))
             .agg(F.count(F.lit(1)).alias("rows"), F.sum("total_amount").cast(TOTAL).alias("total"))
             .select(F.lit("sales").alias("fact"), "rows", "total"))
    shops = stores(spark, tables_dir).where(F.col("store_type") == store_type).select("store_id")
    inv = (stock_rows(spark, tables_dir).join(F.broadcast(shops), "store_id", "left_semi")
           .agg(F.count(F.lit(1)).alias("rows"),
                F.sum(F.col("stock_on_hand").cast("long")).cast(TOTAL).alias("total"))
           .select(F.lit("inventory").alias("fact"), "rows", "total"))
    return sales.unionByName(inv)



def product_price_margin(spark: SparkSession, tables_dir: str, k: int = 200) -> DataFrame:
    """The top-revenue skus with their catalog price bucket and margin."""
    from hemline.plans.catalog import bucket, bucket_edges, first_products, priced

    s = star_lines(spark, tables_dir)
    g = s.groupBy("sku").agg(
        _sum_money("total_amount").alias("revenue"),
        F.sum("unit_price").cast(MONEY_SUM).alias("sum_unit_price"),
        F.avg(F.col("unit_price").cast("double")).alias("avg_unit_price"),
        F.sum("profit").alias("_profit"))
    order = [F.col("revenue").desc(), F.col("sku").asc()]
    top = _with_rank(g, order, k)
    prods = priced(first_products(spark, tables_dir, "price"))
    q33, q66 = bucket_edges(prods)
    buckets = prods.select("sku", bucket("price_num", q33, q66).alias("price_bucket"))
    return top.join(buckets, "sku", "left").select(
        "rank", "sku", "price_bucket", "revenue", "sum_unit_price", "avg_unit_price",
        ratio(F.col("_profit"), F.col("revenue")).alias("margin"))


def revenue_trend_by_category(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly revenue and profit per category, the trend chart by category."""
    s = star_lines(spark, tables_dir)
    return s.groupBy(F.trunc("sale_date", "month").alias("month"), "category").agg(
        _sum_money("total_amount").alias("revenue"), _sum_money("profit").alias("profit"))


def category_group_performance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Revenue, profit, orders and mean unit price per category family."""
    s = star_lines(spark, tables_dir)
    return s.groupBy("category_group").agg(
        _sum_money("total_amount").alias("revenue"),
        _sum_money("profit").alias("profit"),
        _orders().alias("orders"),
        F.avg(F.col("unit_price").cast("double")).alias("avg_unit_price"))


def category_group_month_margin(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Margin per category family and year-month as a full grid.

    Unlike the revenue grid, a cell without sales has no margin: it stays
    null rather than 0.
    """
    s = star_lines(spark, tables_dir).withColumn("year_month", _year_month())
    margin = ratio(F.sum("profit"), F.sum("total_amount")).cast("double")
    cells = s.groupBy("category_group", "year_month").agg(margin.alias("margin"))
    return _month_grid(cells, "category_group", "margin")
