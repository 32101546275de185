"""Sales, stock and brand reports over small made-up tables, with answers worked out by hand."""

import datetime as dt
from decimal import Decimal

from hemline.plans import brands, customers, product_reports, sales_history, warehouse
from tests.tiny import catalog_row, line, write


def at(month, day, year=2025):
    return dt.datetime(year, month, day, 12)


def test_restatement_tells_late_moved_and_corrected_lines_apart(spark):
    folder = write(spark, order_lines=[
        line(1, "o1", at(1, 10), qty=1), line(1, "o1", at(1, 10), qty=3, loaded_at=at(2, 5)),
        line(2, "o2", at(1, 20), loaded_at=at(2, 1)),
        line(3, "o3", at(1, 30)), line(3, "o3", at(2, 2), loaded_at=at(2, 3)),
        line(4, "o4", at(1, 5)), line(4, "o4", at(1, 5))])
    rows = {r["year_month"]: tuple(r)[1:] for r in sales_history.revenue_restatement(spark, folder).collect()}
    assert rows == {"2025-01": (Decimal(30), Decimal(50), Decimal(20), 1, 1, 1),
                    "2025-02": (Decimal(10), Decimal(10), Decimal(0), 0, 0, 0)}


def test_retention_counts_calendar_months_and_leaves_guests_out(spark):
    folder = write(spark, catalog_scrape=[catalog_row(1, "A")], order_lines=[
        line(1, "o1", at(1, 31)), line(2, "o2", at(2, 1)), line(3, "o3", at(1, 2), customer=2),
        line(4, "o4", at(3, 1), customer=None)])
    rows = sales_history.customer_retention(spark, folder).orderBy("months_since").collect()
    assert [tuple(r) for r in rows] == [
        ("2025-01", 0, 2, 2, 1.0), ("2025-01", 1, 2, 1, 0.5), ("2025-01", 2, 2, 0, 0.0)]


def test_product_page_keeps_unsold_products_and_current_stock(spark):
    count = (dt.date(2025, 1, 31), 100, "A", 7, 5, None)
    folder = write(
        spark,
        catalog_scrape=[catalog_row(1, "A", category=None, images="['x', 'y']"), catalog_row(2, None, images=None)],
        order_lines=[line(1, "o1", at(1, 2), qty=2), line(2, "o2", at(1, 2), store=999)],
        stock_snapshots=[count, count, (dt.date(2024, 12, 31), 100, "A", 90, 5, None)])
    rows = {r["sku"]: tuple(r)[3:] for r in product_reports.product_page(spark, folder).collect()}
    assert rows == {
        "A": (Decimal(10), "x", Decimal(20), Decimal(10), 0.5, 2, 7),
        "2": (Decimal(10), None, Decimal(0), Decimal(0), None, 0, None)}


def test_brand_scorecard_joins_spellings(spark):
    folder = write(
        spark,
        catalog_scrape=[catalog_row(1, "A", name="Northwindshire tee"), catalog_row(2, "B", name="Northwimdshire tee"),
                        catalog_row(3, "C", name=None)],
        order_lines=[line(1, "o1", at(1, 2), sku="A"), line(2, "o2", at(1, 2), sku="B", qty=2),
                     line(3, "o3", at(1, 2), sku="C")])
    rows = {r["brand_canonical"]: tuple(r)[1:] for r in product_reports.brand_scorecard(spark, folder).collect()}
    wind = rows.pop("Northwindshire", None) or rows.pop("Northwimdshire")
    assert wind == (2, 2, Decimal(30), Decimal(15), 3, 0.5)
    assert rows == {None: (0, 1, Decimal(10), Decimal(5), 1, 0.5)}


def test_brand_audit_counts(spark):
    names = ["Northwindshire tee", "NORTHWINDSHIRE tee", "Northwimdshire tee", "Zephyr tee"]
    folder = write(spark, catalog_scrape=[catalog_row(i, str(i), name=n) for i, n in enumerate(names)])
    assert tuple(brands.brand_audit_summary(spark, folder).first()) == (4, 3, 1, 1, 1)
    assert tuple(brands.brand_audit_summary(spark, write(spark)).first()) == (0, 0, 0, 0, 0)


def test_reports_on_empty_tables(spark):
    folder = write(spark)
    for report in (sales_history.customer_retention, sales_history.revenue_restatement,
                   sales_history.forecast_backtest, product_reports.product_page,
                   product_reports.category_leaders, product_reports.brand_slicer_totals,
                   product_reports.best_seller_stockouts, product_reports.brand_scorecard):
        assert report(spark, folder).collect() == [], report.__name__


def test_warehouse_refresh_counts_every_table(spark, sf0001):
    counts = {r["table_name"]: r["rows"] for r in warehouse.warehouse_refresh(spark, sf0001).collect()}
    assert len(counts) == 16 and all(counts.values())
    assert counts["dim_product"] == counts["fact_product_attributes"]
    assert counts["dim_store"] == 25


def test_customer_page_keeps_customers_without_sales_or_profile(spark):
    joined = dt.datetime(2024, 5, 1)
    folder = write(
        spark,
        catalog_scrape=[catalog_row(1, "A"), catalog_row(2, "B", category="Shoes")],
        shoppers=[(1, "F", 30, "Wales ", joined, 7, at(1, 1)), (1, "F", 30, "Leeds", joined, 8, at(1, 2)),
                  (2, None, None, None, None, None, at(1, 1))],
        order_lines=[line(1, "o1", at(1, 2), qty=2), line(2, "o1", at(1, 2), sku="B", qty=2), line(3, "o2", at(3, 2), sku="C"),
                     line(4, "o3", at(2, 2), customer=3), line(5, "o4", at(2, 2), customer=None)])
    rows = {r["customer_id"]: r for r in customers.customer_page(spark, folder).collect()}
    assert set(rows) == {1, 2, 3}
    assert tuple(rows[1])[1:4] == ("Leeds", joined, 8) and rows[1]["segment"] is not None
    assert tuple(rows[1])[5:] == (1, Decimal(40), Decimal(20), 4, 40.0, dt.date(2025, 1, 2), "Footwear")
    assert tuple(rows[2])[1:] == (None, None, None, None, 0, Decimal(0), Decimal(0), 0, None, None, None)
    assert rows[3]["region"] is None and rows[3]["orders"] == 1
