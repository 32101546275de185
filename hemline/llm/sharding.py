"""Spread documents over output shards of nearly equal bytes.

Every record hashes into one of a fixed number of virtual slots. A small table
says which shard each slot belongs to. Changing the number of shards, or
evening them out after growth, edits that table and moves whole slots; records
never hash anew. Each edit is a new version of the table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from hemline.llm.common import landed, let, read_documents
from hemline.session import fresh_work_path
from hemline.sources.tables import current_path, write_version

SLOTS = 8192
SHARDS = 40
ROW_OVERHEAD = 16  # bytes that a record takes besides its text


def sized_records(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                  slots: int = SLOTS) -> DataFrame:
    """Id, size in bytes, text checksum and virtual slot of every record.

    A null text counts as empty. Records without an id are spread by their
    text. Equal ids share a slot, so the id should be close to unique.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    spread = F.when(F.col(id_col).isNull(), F.col(text_col))
    return docs.select(
        F.col(id_col).alias("doc_id"),
        (F.octet_length(text) + F.lit(ROW_OVERHEAD)).cast("long").alias("size"),
        F.crc32(text).alias("text_crc32"),
        F.pmod(F.xxhash64(F.col(id_col), spread), F.lit(slots)).cast("int").alias("virtual_slot"))


def slot_totals(records: DataFrame, slots: int = SLOTS) -> DataFrame:
    """Bytes and records of each virtual slot, empty slots included."""
    used = records.groupBy("virtual_slot").agg(F.sum("size").alias("bytes"),
                                               F.count(F.lit(1)).alias("records"))
    every = records.sparkSession.range(slots).select(F.col("id").cast("int").alias("virtual_slot"))
    return every.join(used, "virtual_slot", "left").na.fill(0, ["bytes", "records"])


def edited_map(totals: DataFrame, shards: int, current: DataFrame | None = None,
               slack: float = 0.01) -> DataFrame:
    """Assign virtual slots to shards, moving few bytes.

    A slot stays where the ``current`` map has it unless that shard is gone or
    already holds its fair share plus ``slack``. The others go, largest first,
    to whichever shard is lightest. The input has one row per virtual slot,
    a fixed number, so one task can hold the whole table.
    """
    if current is None:
        placed = totals.withColumn("old_shard", F.lit(None).cast("int"))
    else:
        placed = totals.join(current.select("virtual_slot", F.col("shard").alias("old_shard")),
                             "virtual_slot", "left")
    fair = F.sum("bytes").over(Window.partitionBy()) / F.lit(shards)
    filled = F.sum("bytes").over(
        Window.partitionBy("old_shard").orderBy(F.desc("bytes"), "virtual_slot"))
    stays = (F.col("old_shard") < shards) & ((filled <= fair * (1 + slack)) | (F.col("bytes") == 0))
    placed = placed.withColumn("stays", F.coalesce(stays, F.lit(False)))

    slot = F.struct((-F.col("bytes")).alias("less"), "virtual_slot", "old_shard")
    whole = placed.agg(
        F.collect_list(F.when(F.col("stays"), slot)).alias("kept"),
        F.sort_array(F.collect_list(F.when(~F.col("stays"), slot))).alias("moved"))
    empty = F.array_repeat(F.lit(0).cast("long"), shards)

    def add(loads, shard, less):
        return F.transform(loads, lambda load, i: F.when(i == shard, load - less).otherwise(load))

    def place(state, s):
        lightest = (F.array_position(state["loads"], F.array_min(state["loads"])) - 1).cast("int")
        return let(lightest, lambda shard: F.struct(
            add(state["loads"], shard, s["less"]).alias("loads"),
            F.concat(state["shards"], F.array(shard)).alias("shards")))

    loads = F.aggregate("kept", empty, lambda acc, s: add(acc, s["old_shard"], s["less"]))
    start = F.struct(loads.alias("loads"), F.expr("cast(array() as array<int>)").alias("shards"))
    new = F.aggregate("moved", start, place)["shards"]
    rows = F.concat(
        F.transform("kept", lambda s: F.struct(s["virtual_slot"], s["old_shard"].alias("shard"))),
        F.zip_with("moved", new, lambda s, shard: F.struct(s["virtual_slot"], shard.alias("shard"))))
    return whole.select(F.inline(rows))


def rebalance(totals: DataFrame, map_path: str, shards: int) -> DataFrame:
    """Write the next version of the slot-to-shard map and return it."""
    spark = totals.sparkSession
    latest = current_path(spark, map_path)
    current = spark.read.parquet(latest) if latest else None
    return spark.read.parquet(write_version(edited_map(totals, shards, current), map_path))


def placed_records(records: DataFrame, totals: DataFrame, slot_map: DataFrame) -> DataFrame:
    """Shard of every record and its gapless position there.

    Positions count on from slot to slot, so only the records of one virtual
    slot are ever sorted together.
    """
    before = F.sum("records").over(Window.partitionBy("shard").orderBy("virtual_slot"))
    starts = slot_map.join(totals, "virtual_slot").select(
        "virtual_slot", "shard", (before - F.col("records")).alias("first"))
    place = F.row_number().over(
        Window.partitionBy("virtual_slot").orderBy("doc_id", "text_crc32", "size"))
    return (records.withColumn("place", place).join(F.broadcast(starts), "virtual_slot")
            .withColumn("slot", F.col("first") + F.col("place") - 1).drop("first", "place"))


def shard_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents dealt into 40 shards whose bytes are nearly equal."""
    records = landed(sized_records(read_documents(spark, tables_dir)), "shard_records")
    totals = landed(slot_totals(records), "slot_totals")
    slot_map = rebalance(totals, fresh_work_path(spark, "llm", "slot_map"), SHARDS)
    return placed_records(records, totals, slot_map).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"), "virtual_slot")
