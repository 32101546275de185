"""Streaming jobs: restart from saved progress without loss or doubles."""

import glob
import os
import tempfile

from pyspark.sql import functions as F

from hemline.schemas import ORDER_LINES, STOCK_SNAPSHOTS
from hemline.streaming import feeds
from tests.compare import compare, duck
from hemline.plans import sales_sql


def _feed(spark, sf001, table, schema, key):
    """Split a table into one file per month of ``key`` (the arrival order)."""
    rows = spark.read.schema(schema).parquet(os.path.join(sf001, f"{table}.parquet"))
    months = sorted(r[0] for r in rows.select(F.date_format(key, "yyyy-MM")).distinct().collect())
    src = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    parts = []
    for m in months:
        path = os.path.join(src, f"part-{m}.parquet")
        parts.append((path, rows.where(F.date_format(key, "yyyy-MM") == m)))
    return src, parts


def _write(parts):
    for path, df in parts:
        df.coalesce(1).write.parquet(path)


def test_ingest_restarts_without_loss_or_doubles(spark, sf001):
    src, parts = _feed(spark, sf001, "order_lines", ORDER_LINES, "loaded_at")
    work = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    base, ckpt = f"{work}/table", f"{work}/checkpoint"
    half = len(parts) // 2
    _write(parts[:half])
    feeds.ingest_order_lines(spark, src, base, ckpt, files_per_batch=3)
    _write(parts[half:])
    out = feeds.ingest_order_lines(spark, src, base, ckpt, files_per_batch=3)
    assert not compare(out, duck(sf001), sales_sql.MERGED_LINES_SQL)
    again = feeds.ingest_order_lines(spark, src, base, ckpt, files_per_batch=3)
    assert again.count() == out.count()


def test_daily_revenue_counts_late_records_once(spark, sf001):
    src, parts = _feed(spark, sf001, "order_lines", ORDER_LINES, "loaded_at")
    work = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    base, ckpt = f"{work}/table", f"{work}/checkpoint"
    _write(parts[:5])
    feeds.daily_revenue(spark, src, base, ckpt, files_per_batch=2)
    stored = {f: os.stat(f).st_mtime_ns for f in glob.glob(f"{base}/*/part-*")}
    _write(parts[5:])
    out = feeds.daily_revenue(spark, src, base, ckpt, files_per_batch=2)
    assert stored and all(os.stat(f).st_mtime_ns == t for f, t in stored.items())  # later batches only add
    assert not compare(out, duck(sf001), sales_sql.STREAM_DAILY_REVENUE_SQL)
    late = duck(sf001).sql(
        "SELECT count(*) FROM order_lines WHERE loaded_at - sold_at > INTERVAL 7 DAY").fetchall()[0][0]
    assert feeds.dropped_records(spark, base) == late


def test_low_stock_alerts_emitted_once(spark, sf001):
    src, parts = _feed(spark, sf001, "stock_snapshots", STOCK_SNAPSHOTS, "snapshot_date")
    work = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    base, ckpt = f"{work}/table", f"{work}/checkpoint"
    stores = spark.read.parquet(os.path.join(sf001, "stores.parquet"))
    _write(parts[:10])
    feeds.low_stock_alerts(spark, src, stores, base, ckpt, files_per_batch=4)
    _write(parts[10:])
    out = feeds.low_stock_alerts(spark, src, stores, base, ckpt, files_per_batch=4)
    assert not compare(out, duck(sf001), sales_sql.STREAM_LOW_STOCK_ALERTS_SQL)
