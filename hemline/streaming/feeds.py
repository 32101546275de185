"""Structured Streaming jobs over the order-line and stock-count feeds.

Each job reads its feed folder as a file stream and applies every
micro-batch with ``foreachBatch``. The sales fact is merged month by month;
the other jobs only add a batch's own rows and settle versions when the table
is read. Replaying a batch after a crash (the checkpoint records which files
were done) changes no result, so restarts neither lose nor double rows.
``trigger(availableNow=True)`` processes what has arrived and stops, which
suits scheduled runs; the same queries run continuously with a processing-time
trigger.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from hemline.functions.money import extend, unit_price
from hemline.operators.versions import latest_per_key
from hemline.plans.loads import merge_order_lines, read_merged_fact
from hemline.schemas import ORDER_LINES, STOCK_SNAPSHOTS, TOTAL
from hemline.session import is_folder


def _run(stream: DataFrame, checkpoint: str, apply) -> None:
    query = (stream.writeStream.foreachBatch(apply)
             .option("checkpointLocation", checkpoint)
             .trigger(availableNow=True).start())
    query.awaitTermination()


def _read(spark: SparkSession, src: str, schema, files_per_batch: int | None) -> DataFrame:
    """Stream a feed folder, or a single file ``folder/name.parquet``.

    A file stream watches a folder, so a single file is read as its folder
    with a file-name filter. A table stored as a folder of part files is
    streamed like any other folder, whatever its name.
    """
    reader = spark.readStream.schema(schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    folder, name = src.rstrip("/"), None
    if "/" in folder and folder.endswith(".parquet") and not is_folder(spark, folder):
        folder, name = folder.rsplit("/", 1)
    if name:
        reader = reader.option("pathGlobFilter", name)
    else:
        # Feed folders may hold nested part folders, as Spark writers make.
        reader = reader.option("recursiveFileLookup", "true")
    return reader.parquet(folder)


def _clock_hour(col: str) -> Column:
    """Start of the hour on the shop's clock, never passing through a time zone."""
    return F.make_timestamp_ntz(F.year(col), F.month(col), F.dayofmonth(col), F.hour(col), F.lit(0), F.lit(0))


# Stream state (progress and tables) lives under a folder named for its
# layout, so state written by an incompatible layout is never resumed.
STATE_LAYOUT = "state-v4"

LINE_AMOUNTS = "transaction_id long, sold_at timestamp_ntz, loaded_at timestamp_ntz, amount decimal(18,2)"


def _append(rows: DataFrame, base: str) -> None:
    """Add a batch's rows to the table at ``base``; what is there stays as it is.

    A batch that is replayed after a crash may add rows again, so readers of
    the table count equal rows once.
    """
    rows.write.mode("append").parquet(base)


def _stored(spark: SparkSession, base: str, schema: str | StructType) -> DataFrame:
    """The stream's table, or a clear error when progress outlived it."""
    if not is_folder(spark, base):
        raise RuntimeError(
            f"no table under {base}; its checkpoint records progress without the table, "
            "so restore the table or start from a new checkpoint")
    return spark.read.schema(schema).parquet(base)


# ------------------------------------------------------------ order lines

def ingest_order_lines(spark: SparkSession, src: str, base: str, checkpoint: str,
                       files_per_batch: int | None = None) -> DataFrame:
    """Upsert the order-line feed into the sales fact, batch by batch."""
    def apply(batch: DataFrame, batch_id: int) -> None:
        merge_order_lines(batch.sparkSession, base, batch)

    _run(_read(spark, src, ORDER_LINES, files_per_batch), checkpoint, apply)
    fact = read_merged_fact(spark, base)
    if fact is None:
        raise RuntimeError(f"no table under {base}; its checkpoint records progress without it")
    return fact.select(
        "transaction_id", "order_id", "sold_at", "store_id", "customer_id", "sku",
        "quantity", "total_amount", "profit", "loaded_at")


def too_late():
    """A record that reached the feed more than seven days after the sale."""
    return (F.col("loaded_at") - F.col("sold_at")) > F.expr("INTERVAL 7 DAYS")


def daily_revenue(spark: SparkSession, src: str, base: str, checkpoint: str,
                  files_per_batch: int | None = None) -> DataFrame:
    """Daily revenue that accepts records up to seven days late.

    Too-late records are counted per batch and ignored; among the rest the
    latest version of each line counts once.
    """
    def apply(batch: DataFrame, batch_id: int) -> None:
        b = batch.persist()
        late = b.where(too_late()).agg(F.lit(batch_id).cast("long").alias("batch_id"),
                                       F.count(F.lit(1)).alias("dropped"))
        _append(late, f"{base}/dropped")
        _append(b.where(~too_late()).select(
            "transaction_id", "sold_at", "loaded_at", extend(unit_price()).alias("amount")), f"{base}/lines")
        b.unpersist()

    _run(_read(spark, src, ORDER_LINES, files_per_batch), checkpoint, apply)
    records = _stored(spark, f"{base}/lines", LINE_AMOUNTS)
    lines = latest_per_key(records, "transaction_id", "loaded_at")
    return lines.groupBy(F.to_date("sold_at").alias("sale_date")).agg(
        F.sum("amount").cast(TOTAL).alias("revenue"), F.count(F.lit(1)).alias("lines"))


def dropped_records(spark: SparkSession, base: str) -> int:
    """Number of records that came too late, over all batches."""
    batches = _stored(spark, f"{base}/dropped", "batch_id long, dropped long").distinct()
    return batches.agg(F.sum("dropped")).first()[0] or 0


def store_hourly_orders(spark: SparkSession, src: str, base: str, checkpoint: str,
                        files_per_batch: int | None = None) -> DataFrame:
    """Distinct orders and lines per store and clock hour of the sale.

    Each batch adds its (store, hour, order, line) keys to a table; distinct
    ones are counted over that table, so a record seen twice, or a replayed
    batch, counts once.
    """
    def apply(batch: DataFrame, batch_id: int) -> None:
        _append(batch.where(~too_late()).select(
            "store_id", _clock_hour("sold_at").alias("window_start"), "order_id", "transaction_id").distinct(), base)

    _run(_read(spark, src, ORDER_LINES, files_per_batch), checkpoint, apply)
    keys = "store_id long, window_start timestamp_ntz, order_id string, transaction_id long"
    return _stored(spark, base, keys).groupBy("store_id", "window_start").agg(
        F.count_distinct("order_id").alias("orders"), F.count_distinct("transaction_id").alias("lines"))


# ------------------------------------------------------------ stock counts

def low_stock_alerts(spark: SparkSession, src: str, stores: DataFrame, base: str,
                     checkpoint: str, files_per_batch: int | None = None) -> DataFrame:
    """Alert once on every distinct count at or below its reorder point.

    New alerts are the batch's qualifying rows that the alert table doesn't
    hold yet, so a replayed batch adds nothing.
    """
    shops = stores.select("store_id")

    def apply(batch: DataFrame, batch_id: int) -> None:
        low = (batch.where(F.coalesce(F.col("stock_on_hand") <= F.col("reorder_point"), F.lit(False)))
               .join(shops, "store_id", "left_semi").select(*STOCK_SNAPSHOTS.names).distinct())
        if is_folder(batch.sparkSession, base):
            low = low.subtract(_stored(batch.sparkSession, base, STOCK_SNAPSHOTS))
        _append(low, base)

    _run(_read(spark, src, STOCK_SNAPSHOTS, files_per_batch), checkpoint, apply)
    return _stored(spark, base, STOCK_SNAPSHOTS).select(
        "snapshot_date", "store_id", "sku", "stock_on_hand", "reorder_point")


# ------------------------------------------------- jobs over a tables folder

def _paths(spark: SparkSession, tables_dir: str, name: str) -> tuple[str, str]:
    from hemline.plans.catalog import warehouse_path

    base = warehouse_path(spark, tables_dir, f"stream_{name}", STATE_LAYOUT)
    return f"{base}/table", f"{base}/checkpoint"


def stream_order_lines_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    from hemline.sources.tables import table_path

    base, ckpt = _paths(spark, tables_dir, "order_lines_ingest")
    return ingest_order_lines(spark, table_path(tables_dir, "order_lines"), base, ckpt)


def stream_daily_revenue(spark: SparkSession, tables_dir: str) -> DataFrame:
    from hemline.sources.tables import table_path

    base, ckpt = _paths(spark, tables_dir, "daily_revenue")
    return daily_revenue(spark, table_path(tables_dir, "order_lines"), base, ckpt)


def stream_store_hourly_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    from hemline.sources.tables import table_path

    base, ckpt = _paths(spark, tables_dir, "store_hourly_orders")
    return store_hourly_orders(spark, table_path(tables_dir, "order_lines"), base, ckpt)


def stream_low_stock_alerts(spark: SparkSession, tables_dir: str) -> DataFrame:
    from hemline.sources.tables import read_table, table_path

    base, ckpt = _paths(spark, tables_dir, "low_stock_alerts")
    return low_stock_alerts(spark, table_path(tables_dir, "stock_snapshots"),
                            read_table(spark, tables_dir, "stores"), base, ckpt)
