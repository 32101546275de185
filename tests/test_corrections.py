"""Hand-worked cases: corrected records, folder tables, extreme values."""

import datetime as dt
import os

from hemline.functions.literals import storable
from hemline.plans import features, loads, sales
from hemline.schemas import TABLES
from hemline.session import fresh_work_path
from hemline.sources.tables import write_version
from hemline.streaming import feeds
from tests.tiny import catalog_row, line, write

MAY, JUNE = dt.datetime(2025, 5, 30, 12), dt.datetime(2025, 6, 1, 12)


def test_line_moved_to_another_month_is_kept_once(spark):
    base = fresh_work_path(spark, "moved_line")
    first = spark.createDataFrame([line(1, "SO-1", MAY)], TABLES["order_lines"])
    moved = spark.createDataFrame([line(1, "SO-1", JUNE, loaded_at=dt.datetime(2025, 7, 1))], TABLES["order_lines"])
    loads.merge_order_lines(spark, base, first)
    loads.merge_order_lines(spark, base, moved)
    assert [(r.transaction_id, r.sold_at) for r in loads.read_merged_fact(spark, base).collect()] == [(1, JUNE)]
    # The month that was emptied can fill again.
    loads.merge_order_lines(spark, base, spark.createDataFrame([line(2, "SO-2", MAY)], TABLES["order_lines"]))
    assert sorted(r.transaction_id for r in loads.read_merged_fact(spark, base).collect()) == [1, 2]


def test_merge_forgets_earlier_runs(spark):
    two = write(spark, order_lines=[line(1, "SO-1", MAY), line(2, "SO-2", JUNE)])
    assert loads.order_lines_merge(spark, two).count() == 2
    path = os.path.join(two, "order_lines.parquet")
    spark.createDataFrame([line(1, "SO-1", MAY)], TABLES["order_lines"]).write.mode("overwrite").parquet(path)
    assert loads.order_lines_merge(spark, two).count() == 1


def test_stream_reads_a_table_stored_as_a_folder(spark):
    folder = write(spark, order_lines=[line(1, "SO-1", dt.datetime(2025, 3, 30, 1, 30)), line(2, "SO-2", JUNE)])
    rows = feeds.stream_store_hourly_orders(spark, folder).collect()
    assert sorted(r.window_start for r in rows) == [dt.datetime(2025, 3, 30, 1), dt.datetime(2025, 6, 1, 12)]


def test_calendar_covers_superseded_records(spark):
    folder = write(spark, order_lines=[line(1, "SO-1", dt.datetime(2024, 12, 31, 9)),
                                       line(1, "SO-1", JUNE, loaded_at=dt.datetime(2025, 7, 1))])
    assert sales.calendar(spark, folder).count() == 366 + 365


def test_fit_over_nearly_equal_prices(spark):
    folder = write(spark, catalog_scrape=[catalog_row(1, "A")],
                   order_lines=[line(1, "SO-1", MAY, qty=1, price="1000.00"),
                                       line(2, "SO-2", MAY, qty=2, price="1000.01")])
    assert abs(sales.price_quantity_fit(spark, folder).first()["slope"] - 100) < 0.01


def test_escaped_surrogates_become_storable_text():
    assert storable("😀") == "😀"
    assert storable("a\ud83d") == "a�"


def test_headline_measures_per_store_and_type(spark):
    folder = write(spark, catalog_scrape=[catalog_row(1, "A")],
                   order_lines=[line(1, "SO-1", MAY, qty=2), line(2, "SO-1", MAY, store=101)])
    rows = {(r.level, r.store_type): (float(r.revenue), r.orders, r.store_id)
            for r in sales.sales_kpis_by_store(spark, folder).collect()}
    assert rows == {("store", "Online"): (20.0, 1, 100), ("store", "Physical"): (10.0, 1, 101),
                    ("type", "Online"): (20.0, 1, None), ("type", "Physical"): (10.0, 1, None)}


def test_pairs_of_large_equal_orders(spark):
    skus = [f"S{i:02d}" for i in range(25)]
    rows = [line(100 * o + i, f"o{o}", dt.datetime(2025, 5, 1), sku=s)
            for o in range(6) for i, s in enumerate(skus)]
    rows.append(line(999, "o9", dt.datetime(2025, 5, 1), sku="S00"))
    folder = write(spark, catalog_scrape=[catalog_row(i, s) for i, s in enumerate(skus)], order_lines=rows)
    got = {(r.sku_a, r.sku_b): r for r in features.basket_affinity(spark, folder).collect()}
    assert len(got) == 25 * 24
    pair = got["S00", "S01"]
    assert pair.orders_ab == 6
    assert abs(pair.support - 6 / 7) < 1e-12
    assert abs(pair.confidence - 6 / 7) < 1e-12
    assert abs(got["S01", "S00"].confidence - 1) < 1e-12
    assert abs(pair.lift - 1) < 1e-12


def test_cluster_revenue_includes_newly_scraped_products(spark):
    old = [catalog_row(i, s, price=f"£{i * 10}.00") for i, s in enumerate("ABCDEF", start=2)]
    sold = [line(i, f"o{i}", dt.datetime(2025, 5, 1), sku=s) for i, s in enumerate("ABCDEFG")]
    before = write(spark, catalog_scrape=old, order_lines=sold)
    after = write(spark, catalog_scrape=[catalog_row(1, "G"), *old], order_lines=sold)
    revenue = [sum(r.revenue for r in features.cluster_performance(spark, f).collect())
               for f in (before, after)]
    assert revenue == [60, 70]


def test_partitioned_write_makes_few_files(spark):
    rows = spark.range(0, 4000, numPartitions=16).selectExpr("id", "id % 5 AS month")
    path = write_version(rows, fresh_work_path(spark, "few_files"), partition_by=["month"])
    stored = spark.read.parquet(path)
    assert stored.count() == 4000
    assert len(stored.inputFiles()) == 5


def test_month_grid_has_every_cell(spark):
    folder = write(spark, catalog_scrape=[catalog_row(1, "A"), catalog_row(2, "B", category="Shoes")],
                   order_lines=[line(1, "o1", dt.datetime(2025, 5, 1)),
                                line(2, "o2", dt.datetime(2025, 6, 1), sku="B")])
    got = {(r.category, r.year_month): r.revenue for r in sales.category_month_matrix(spark, folder).collect()}
    assert got == {("Tops", "2025-05"): 10, ("Tops", "2025-06"): 0,
                   ("Shoes", "2025-05"): 0, ("Shoes", "2025-06"): 10}


def test_product_clusters_are_fitted_to_plain_vectors(spark, monkeypatch):
    levels, fit = [], features.KMeans.fit

    def noted(self, rows):
        levels.append(rows.storageLevel)
        return fit(self, rows)

    monkeypatch.setattr(features.KMeans, "fit", noted)
    rows = [(i, str(i), i, f"{10 + i}.00", "Tops", f"soft cotton {'shirt' if i % 2 else 'dress'}") for i in range(12)]
    prods = spark.createDataFrame(
        rows, "product_id long, sku string, id_raw long, price string, category string, description string")
    assert features.cluster_products(spark, prods).count() == 12
    # A fit caches its vectors by itself, unless its input is a cached table.
    assert len(levels) == features.RESTARTS and not any(x.useMemory or x.useDisk for x in levels)
