"""Lasting numeric keys: a register that only ever adds members."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hemline.operators.numbering import number_rows
from hemline.sources.tables import all_versions, write_version


def read_keys(spark: SparkSession, base: str) -> DataFrame:
    """All members of the register at ``base`` with their keys; empty if there is none yet."""
    paths = all_versions(spark, base)
    schema = "member string, key bigint"
    return spark.read.schema(schema).parquet(*paths) if paths else spark.createDataFrame([], schema)


def register_keys(members: DataFrame, base: str, order: str) -> DataFrame:
    """The register after the new ones among ``members`` are added.

    ``members`` has the column member, unique and never null, and a unique
    column to number new members by. Keys count up from 1 and are never changed
    or given again: each call that finds new members adds one part to the
    register, and nothing in it is rewritten. Calls must not run side by side.
    """
    spark = members.sparkSession
    known = read_keys(spark, base)
    last = known.agg(F.coalesce(F.max("key"), F.lit(0))).first()[0]
    new = number_rows(members.join(known, "member", "left_anti").select("member", order), [order], "place")
    new = new.select("member", (F.col("place") + last).alias("key"))
    if not new.isEmpty():
        write_version(new, base)
    return read_keys(spark, base)
