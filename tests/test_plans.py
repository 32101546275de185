"""Plan invariants: no pair-everything joins, no row-at-a-time Python, and
results that do not depend on how the data is partitioned."""

import datetime as dt
import inspect

import pytest

from hemline.plans import (brands, catalog, common, customers, inventory,
                           sales)
from hemline.schemas import TABLES
from hemline.sources.tables import write_version
from tests.compare import diff
from tests.tiny import catalog_row, line, write
FORBIDDEN = ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython")


def scans(report, capsys) -> list[str]:
    """The plan's text for each table that a report reads."""
    report.explain("formatted")
    return [part.split("\n\n")[0] for part in capsys.readouterr().out.split("Scan parquet")[1:] if "ReadSchema" in part]


def test_reports_read_only_the_columns_they_use(spark, sf0001, capsys):
    (scan,) = scans(sales.payment_mix(spark, sf0001), capsys)
    columns = {c.split(":")[0] for c in scan.split("ReadSchema: struct<")[1].split(">")[0].split(",")}
    assert columns == {"order_id", "payment_method"}


def test_the_star_shuffles_each_line_once_per_key(spark, sf0001):
    plan = common.build_star(spark, sf0001)._jdf.queryExecution().executedPlan().toString()
    # From the scan of the order lines up to their shuffle by transaction, nothing is sorted.
    before = plan.split("Exchange hashpartitioning(transaction_id")
    assert len(before) == 2
    assert "Sort" not in before[1].split("order_lines.parquet")[0]


def test_store_texts_are_not_shuffled_with_the_lines(spark, sf0001):
    plan = common.build_star(spark, sf0001)._jdf.queryExecution().optimizedPlan().toString()
    # The stores join above the products, so the lines meet them after their last shuffle.
    joins = [part.split("\n")[0] for part in plan.split("Join Inner, ")[1:]]
    assert [key.split("#")[0].strip("(") for key in joins] == ["store_id", "sku"]


def test_lines_are_shuffled_by_customer_alone_for_the_customer_page(spark, sf0001, monkeypatch):
    shuffled = []
    frame = type(spark.range(1))
    checkpoint = frame.checkpoint
    monkeypatch.setattr(frame, "checkpoint", lambda df, eager=True: shuffled.append(
        df._jdf.queryExecution().executedPlan().toString()) or checkpoint(df, eager))
    customers.customer_page(spark, sf0001)
    assert "REPARTITION_BY_COL" in shuffled[0] and "ENSURE_REQUIREMENTS" not in shuffled[0]


@pytest.mark.parametrize("job", [brands.cluster_brands, brands.fuzzy_duplicate_report, brands.similar_brand_pairs],
                         ids=lambda f: f.__name__)
def test_brand_names_are_worked_out_once(spark, sf0001, job, monkeypatch):
    made = []
    raw_brands = brands.raw_brands
    monkeypatch.setattr(brands, "raw_brands", lambda *args: made.append(raw_brands(*args)) or made[-1])
    plan = job(spark, sf0001)._jdf.queryExecution().optimizedPlan().toString()
    assert len(made) == 1 and "id_raw" not in plan


def test_storing_the_star_shuffles_no_finished_lines(spark, monkeypatch):
    stored = []
    monkeypatch.setattr(common, "write_version", lambda star, base, **how: stored.append(how) or write_version(star, base, **how))
    tables = write(spark, catalog_scrape=[catalog_row(0, "A")], order_lines=[line(1, "o", dt.datetime(2025, 1, 5))])
    assert common.star_lines(spark, tables).count() == 1
    assert stored == [{"partition_by": ["sale_month"], "gather": False}]


def test_image_lists_are_counted_before_any_shuffle(spark):
    tables = write(spark, catalog_scrape=[catalog_row(2, "A", images="['x']"), catalog_row(1, "A", images="['a', 'b']"),
                                          catalog_row(3, "B", images=None), catalog_row(4, None)])
    counts = common.image_counts(spark, tables)
    assert {tuple(r) for r in counts.collect()} == {("A", 2), ("B", 0)}
    plan = counts._jdf.queryExecution().executedPlan().toString()
    assert "ArrowEvalPython" not in plan.split("Exchange")[0] and "ArrowEvalPython" in plan


def test_a_report_on_one_month_reads_one_month(spark, sf0001, capsys):
    report = sales.filter_sales(spark, sf0001, dt.date(2025, 11, 3), dt.date(2025, 11, 20))
    (scan,) = scans(report, capsys)
    assert "PartitionFilters: [isnotnull(sale_month" in scan
    months = {f.split("sale_month=")[1][:7] for f in sales.star_lines(spark, sf0001).where(
        common.in_dates(dt.date(2025, 11, 3), dt.date(2025, 11, 20))).select("_metadata.file_path").distinct().toPandas()["file_path"]}
    assert months == {"2025-11"}
    # No join or record selection is left to do, so nothing is shuffled.
    assert "Exchange" not in report._jdf.queryExecution().executedPlan().toString()


def test_only_the_latest_count_is_compared_for_repeats(spark, sf0001, capsys):
    inventory.latest_snapshot(spark, sf0001).explain("formatted")
    assert "EqualTo(snapshot_date,2025-12-31)" in capsys.readouterr().out


def test_a_changed_table_leads_to_a_new_star(spark):
    folder = write(spark, catalog_scrape=[catalog_row(1, "A")], order_lines=[line(1, "o1", dt.datetime(2025, 1, 2))])
    assert sales.sales_kpis(spark, folder).first()["lines"] == 1
    more = spark.createDataFrame([line(2, "o2", dt.datetime(2025, 2, 2))], TABLES["order_lines"])
    more.write.mode("append").parquet(f"{folder}/order_lines.parquet")
    assert sales.sales_kpis(spark, folder).first()["lines"] == 2


@pytest.mark.parametrize("fn", [sales.customer_pareto, customers.rfm_segmentation,
                                catalog.dedupe_products, brands.cluster_brands,
                                sales.revenue_decomposition],
                         ids=lambda f: f.__name__)
def test_results_do_not_depend_on_partitioning(spark, sf001, fn):
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "3")
        a = fn(spark, sf001).collect()
        spark.conf.set("spark.sql.shuffle.partitions", "13")
        b = fn(spark, sf001).collect()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert not diff(a, b)
