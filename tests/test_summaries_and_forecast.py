"""The incremental summary and the seasonal forecast, on made-up sales and against SQL."""

import datetime as dt
import math
import random

from pyspark.sql import functions as F

from hemline.plans import loads, sales_history, seasonal, summaries
from hemline.schemas import TABLES
from hemline.session import fresh_work_path
from tests.compare import compare, duck
from tests.tiny import catalog_row, line, write

MAY, JUNE, JULY = (dt.datetime(2025, m, 5, 12) for m in (5, 6, 7))


def test_summary_equals_one_built_from_all_records(spark, sf001):
    got = summaries.sales_summary_merge(spark, sf001)
    problems = compare(got, duck(sf001), summaries.SALES_SUMMARY_SQL)
    assert not problems, "\n".join(problems)


def test_only_changed_months_are_written(spark):
    base = fresh_work_path(spark, "summary_test")

    def update(*lines):
        return summaries.update_summary(spark, base, spark.createDataFrame(list(lines), TABLES["order_lines"]))

    assert update(line(1, "o1", MAY), line(2, "o2", JUNE), line(3, "o3", JULY)) == ["2025-05", "2025-06", "2025-07"]
    moved = line(2, "o2", JULY, qty=2, loaded_at=dt.datetime(2025, 7, 9))
    assert update(moved) == ["2025-06", "2025-07"]
    assert update(moved) == [] == update(line(2, "o2", JUNE))
    rows = {(r.sale_date.month): (r.orders, r.lines, r.units) for r in summaries.read_summary(spark, base).collect()}
    assert rows == {5: (1, 1, 1), 7: (2, 2, 3)}


def test_a_run_that_died_after_the_merge_is_made_up_for(spark):
    base = fresh_work_path(spark, "summary_test")
    first, second = ([line(1, "o1", MAY)], [line(2, "o2", JUNE)])
    summaries.update_summary(spark, base, spark.createDataFrame(first, TABLES["order_lines"]))
    batch = spark.createDataFrame(second, TABLES["order_lines"])
    loads.merge_order_lines(spark, f"{base}/fact", batch)
    assert summaries.update_summary(spark, base, batch) == ["2025-06"]
    assert summaries.read_summary(spark, base).count() == 2


def test_no_records(spark):
    folder = write(spark)
    assert summaries.sales_summary_merge(spark, folder).collect() == []
    assert seasonal.seasonal_forecast(spark, folder).collect() == []


def test_a_weekly_pattern_is_followed(spark):
    first, last = dt.date(2024, 1, 1), dt.date(2025, 6, 30)
    week = {"Tops": [0, 10, 20, 30, 40, 90, 5], "Shoes": [70, 0, 0, 0, 0, 0, 0], "Hats": [3, 3, 3, 3, 3, 3, 3]}
    rows = [(c, first + dt.timedelta(i), float(w[i % 7])) for c, w in week.items()
            for i in range((last - first).days + 1) if w[i % 7]]
    days = spark.createDataFrame(rows, "category string, sale_date date, revenue double")
    got = seasonal.seasonal_revenue(days, first, last).collect()
    assert len(got) == 3 * 60
    for r in got:
        w = week[r.category]
        assert abs(r.forecast - w[(r.forecast_date - first).days % 7]) < 0.05 * sum(w) / 7


def test_seasons_beat_a_straight_line(spark):
    rng, lines, n = random.Random(4), [], 0
    for i in range(731):
        day = dt.datetime(2024, 1, 1, 12) + dt.timedelta(i)
        busy = (1 + 0.8 * (day.weekday() > 4)) * (1 + 0.5 * math.cos(2 * math.pi * i / 365))
        for sku in "AB":
            n += 1
            lines.append(line(n, f"o{n}", day, sku=sku, price=f"{busy * rng.uniform(40, 60):.2f}"))
    folder = write(spark, catalog_scrape=[catalog_row(1, "A"), catalog_row(2, "B", category="Shoes")], order_lines=lines)
    past = seasonal.seasonal_forecast(spark, folder).where(F.col("revenue").isNotNull())
    error = past.agg(F.sum(F.abs(F.col("forecast") - F.col("revenue").cast("double")))).first()[0]
    line_error = sales_history.forecast_backtest(spark, folder).agg(F.sum("mae") * 30).first()[0]
    assert error < 0.5 * line_error
