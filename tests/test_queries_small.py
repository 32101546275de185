"""Whole queries on small hand-made tables with known answers."""

import datetime as dt
from decimal import Decimal

from hemline.plans import brands, catalog, customers, inventory, loads, sales
from tests.tiny import catalog_row, line, write

D = dt.datetime


def test_dedupe_and_dimension_numbering(spark):
    folder = write(spark, catalog_scrape=[
        catalog_row(1, "A", category="x"), catalog_row(2, "A", category="y"),
        catalog_row(3, None, category="x")])
    prods = [(r.product_id, r.sku) for r in catalog.dedupe_products(spark, folder).orderBy("product_id").collect()]
    assert prods == [(1, "A"), (2, "3")]
    cats = [(r.category_id, r.category_name) for r in catalog.build_dimension(spark, folder).orderBy("category_id").collect()]
    assert cats == [(1, "x"), (2, "y")]


def test_sizes_and_bridge(spark):
    folder = write(spark, catalog_scrape=[
        catalog_row(1, "A", size="UK 4,UK 6, UK 6"), catalog_row(2, "B", size=None)])
    attrs = {r.sku: r.num_sizes for r in catalog.product_attributes(spark, folder).collect()}
    assert attrs == {"A": 3, "B": 0}
    assert catalog.product_size_bridge(spark, folder).count() == 2


def test_price_buckets_example(spark):
    folder = write(spark, catalog_scrape=[catalog_row(i, f"S{i}", price=p) for i, p in
                                          enumerate(["10", "20", "30", "40", "n/a"], 1)])
    got = [r.price_bucket for r in catalog.price_buckets(spark, folder).orderBy("product_id").collect()]
    assert got == ["Low", "Mid", "High", "High", None]


def test_kpis_example(spark):
    # Two orders: (2 units, 20.00, profit 8), (1, 10.00, 4); (1, 30.00, 3).
    folder = write(spark, catalog_scrape=[catalog_row(1, "A")], order_lines=[
        line(1, "O1", D(2025, 1, 1, 10), qty=2, price="10.00", margin="0.40"),
        line(2, "O1", D(2025, 1, 1, 10), qty=1, price="10.00", margin="0.40"),
        line(3, "O2", D(2025, 1, 2, 10), qty=1, price="30.00", margin="0.10")])
    k = sales.sales_kpis(spark, folder).first()
    assert (k.revenue, k.profit, k.orders, k.lines, k.units) == (Decimal("60.00"), Decimal("15.00"), 2, 3, 4)
    assert (k.aov, k.lines_per_order, k.units_per_order) == (30.0, 1.5, 2.0)


def test_latest_version_wins_and_copies_collapse(spark):
    folder = write(spark, catalog_scrape=[catalog_row(1, "A")], order_lines=[
        line(1, "O1", D(2025, 1, 1, 10), qty=1, loaded_at=D(2025, 1, 1, 11)),
        line(1, "O1", D(2025, 1, 1, 10), qty=3, loaded_at=D(2025, 1, 5, 11)),
        line(2, "O2", D(2025, 1, 1, 10)), line(2, "O2", D(2025, 1, 1, 10)),
        line(3, "O3", D(2025, 1, 1, 10), sku="GHOST", customer=None, pay=None)])
    fact = {r.transaction_id: r.quantity for r in loads.order_lines_load(spark, folder).collect()}
    assert fact == {1: 3, 2: 1, 3: 1}
    merged = {r.transaction_id: r.quantity for r in
              loads.order_lines_merge(spark, folder, split_at=D(2025, 1, 3)).collect()}
    assert merged == fact


def test_filter_keeps_sales_late_on_end_date(spark):
    folder = write(spark, catalog_scrape=[catalog_row(1, "A")], order_lines=[
        line(1, "O1", D(2025, 11, 30, 14)), line(2, "O2", D(2025, 12, 1, 0, 0, 1))])
    assert [r.transaction_id for r in sales.filter_sales(spark, folder).collect()] == [1]


def test_moving_average_fills_gaps(spark):
    folder = write(spark, catalog_scrape=[catalog_row(1, "A")], order_lines=[
        line(1, "O1", D(2025, 1, 1, 10), price="70.00"),
        line(2, "O2", D(2025, 1, 8, 10), price="140.00")])
    rows = sales.revenue_moving_average(spark, folder).orderBy("sale_date").collect()
    assert len(rows) == 8
    assert [r.ma7 for r in rows] == [None] * 6 + [10.0, 20.0]


def test_month_over_month_with_gap(spark):
    folder = write(spark, catalog_scrape=[catalog_row(1, "A")], order_lines=[
        line(1, "O1", D(2025, 1, 10, 10), price="100.00"),
        line(2, "O2", D(2025, 3, 10, 10), price="50.00")])
    rows = sales.revenue_mom(spark, folder).orderBy("year_month").collect()
    assert [(r.year_month, r.mom) for r in rows] == [
        ("2025-01", None), ("2025-02", Decimal("-100.00")), ("2025-03", None)]


def test_frequency_scores_split_ties_by_id(spark):
    lines_ = [line(i, f"O{i}", D(2025, 1, 1, 10), customer=i) for i in range(1, 8)]
    folder = write(spark, catalog_scrape=[catalog_row(1, "A")], order_lines=lines_)
    got = [r.RFM_Segment[1] for r in customers.segments(spark, folder).orderBy("customer_id").collect()]
    assert got == ["1", "1", "2", "3", "4", "5", "5"]


def test_segment_rules_cover_all_triples(spark):
    df = spark.createDataFrame([(r, f, m) for r in range(1, 6) for f in range(1, 6) for m in range(1, 6)],
                               "r int, f int, m int")
    counts = {r[0]: r[1] for r in df.groupBy(customers.segment_label().alias("s")).count().collect()}
    assert counts == {"Champions": 8, "Loyal Customers": 10, "Potential Loyalists": 20,
                      "New Customers": 10, "Promising": 10, "Need Attention": 20, "At Risk": 25,
                      "Lost": 2, "Hibernating": 8, "Others": 12}
    labels = spark.createDataFrame([(5, 5, 5), (3, 4, 3), (2, 5, 5), (1, 5, 5), (1, 1, 1), (2, 1, 1), (5, 5, 1)],
                                   "r int, f int, m int").select(customers.segment_label()).collect()
    assert [r[0] for r in labels] == ["Champions", "Loyal Customers", "Need Attention", "At Risk",
                                      "Lost", "Hibernating", "Others"]


def test_latest_snapshot_low_stock(spark):
    snaps = [(dt.date(2025, 1, 31), 100, "A", 0, 5, None),
             (dt.date(2025, 2, 28), 100, "A", 5, 5, None),
             (dt.date(2025, 2, 28), 100, "B", 9, None, None),
             (dt.date(2025, 2, 28), 100, "B", 9, None, None)]
    folder = write(spark, catalog_scrape=[catalog_row(1, "A"), catalog_row(2, "B")], stock_snapshots=snaps)
    low = inventory.low_stock_alerts(spark, folder).collect()
    assert [(r.sku, r.stock_on_hand) for r in low] == [("A", 5)]
    st = inventory.stock_status(spark, folder).first()
    assert (st.latest_date, st.total_stock, st.low_rows) == (dt.date(2025, 2, 28), 14, 1)


def test_canonical_brand_has_most_capitals(spark):
    cat = [catalog_row(i, f"S{i}", name=n) for i, n in
           enumerate(["adidas tee", "Adidas tee", "ADIDAS tee", "Topshop top", "Topshp top"], 1)]
    folder = write(spark, catalog_scrape=cat)
    got = {r.leader: (r.brand_canonical, r.aliases) for r in brands.brand_master(spark, folder).collect()}
    # Equal capitals: the greater string wins, and "Topshp" > "Topshop".
    assert got == {"adidas": ("ADIDAS", 3), "topshop": ("Topshp", 2)}


def test_merge_rewrites_only_touched_months(spark):
    import tempfile

    from hemline.schemas import ORDER_LINES
    from hemline.sources.tables import _dirs

    jan = [line(1, "O1", D(2025, 1, 5, 10)), line(2, "O2", D(2025, 1, 6, 10))]
    feb = [line(3, "O3", D(2025, 2, 5, 10))]
    fix = [line(3, "O3", D(2025, 2, 5, 10), qty=4, loaded_at=D(2025, 2, 9, 10))]
    base = tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/fact"
    loads.merge_order_lines(spark, base, spark.createDataFrame(jan + feb, ORDER_LINES))
    loads.merge_order_lines(spark, base, spark.createDataFrame(fix, ORDER_LINES))
    assert len(_dirs(spark, f"{base}/sale_month=2025-01")) == 1
    assert len(_dirs(spark, f"{base}/sale_month=2025-02")) == 2
    fact = {r.transaction_id: r.quantity for r in loads.read_merged_fact(spark, base).collect()}
    assert fact == {1: 1, 2: 1, 3: 4}


def test_null_region_group_mixes_guests_unknowns_and_null_regions(spark):
    shoppers = [(1, "F", 30, "London", D(2020, 1, 1), 50, D(2020, 1, 1)),
                (1, "F", 30, "Wales", D(2020, 1, 1), 50, D(2021, 1, 1)),
                (2, "M", 40, None, D(2020, 1, 1), 10, D(2020, 1, 1))]
    folder = write(spark, catalog_scrape=[catalog_row(1, "A")], shoppers=shoppers, order_lines=[
        line(1, "O1", D(2025, 1, 1, 10), customer=1, price="10.00"),
        line(2, "O2", D(2025, 1, 1, 10), customer=2, price="20.00"),
        line(3, "O3", D(2025, 1, 1, 10), customer=None, price="30.00"),
        line(4, "O4", D(2025, 1, 1, 10), customer=99, price="40.00")])
    got = {r.customer_region: r.revenue for r in sales.revenue_by_customer_region(spark, folder).collect()}
    assert got == {"Wales": Decimal("10.00"), None: Decimal("90.00")}


def test_fit_without_price_variance_has_no_line(spark):
    folder = write(spark, catalog_scrape=[catalog_row(1, "A")], order_lines=[
        line(1, "O1", D(2025, 1, 1, 10), qty=1), line(2, "O2", D(2025, 1, 2, 10), qty=3)])
    r = sales.price_quantity_fit(spark, folder).first()
    assert (r.n, r.slope, r.intercept) == (2, None, None)


def test_brand_master_checklist(spark):
    cat = [catalog_row(i, f"S{i}", name=n) for i, n in
           enumerate(["Topshop tee", "Topshp tee", "ADIDAS top", "adidas top", "  "], 1)]
    folder = write(spark, catalog_scrape=cat,
                   brand_families=[("Topshp", "Topshop"), ("Nike Kids", "Nike")])
    got = {r.check: (r.observed, r.passed) for r in brands.brand_master_checks(spark, folder).collect()}
    # Every product links: the blank name becomes 'Unknown', which
    # normalises to a key of its own.
    assert got["canonical_collisions"] == (0.0, True)
    assert got["families_merged"] == (1.0, True)
    assert got["link_coverage"] == (100.0, True)
