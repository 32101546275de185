"""Dense global numbering 1, 2, ... in a sort order, without one big task.

An unpartitioned window would pull the whole table through a single task.
Instead the rows are range-partitioned and sorted within each partition;
a per-partition count (one small row per partition) gives each partition
its offset, and a row's number is its offset plus its place in the
partition. The sorted frame is checkpointed so the counts and the numbers
are taken from the very same partitioning, even if executors are lost.
"""

from __future__ import annotations

from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hemline.session import checkpoint_root


def _partitions(df: DataFrame) -> int:
    spark = df.sparkSession
    return max(1, int(spark.conf.get("spark.sql.shuffle.partitions", "200")))


def _sorted_ranges(df: DataFrame, order: list[str | Column], partitions: int) -> DataFrame:
    """The rows sorted over range partitions, with partition (_pid) and place there (_at, from 0)."""
    checkpoint_root(df.sparkSession)
    cols = [F.col(c) if isinstance(c, str) else c for c in order]
    place = F.monotonically_increasing_id() - F.shiftleft(F.spark_partition_id().cast("long"), 33)
    return (df.repartitionByRange(partitions, *cols).sortWithinPartitions(*cols)
            .withColumn("_pid", F.spark_partition_id()).withColumn("_at", place)
            .checkpoint(eager=True))


def _before(sums: dict, partitions: int) -> Column:
    """Total of all partitions before a row's own, looked up by position."""
    totals = accumulate((sums.get(i) or 0 for i in range(partitions - 1)), initial=0)
    return F.get(F.lit(list(totals)), F.col("_pid"))


def number_rows(df: DataFrame, order: list[str | Column], name: str,
                partitions: int | None = None) -> DataFrame:
    """Add ``name`` = 1, 2, ... following ``order`` (which must be unique).

    Ties in ``order`` would make the numbering depend on row arrival, so
    callers pass a unique key as the last sort column.
    """
    p = partitions or _partitions(df)
    ranged = _sorted_ranges(df, order, p)
    counts = dict(ranged.groupBy("_pid").agg(F.count(F.lit(1))).collect())
    return ranged.withColumn(name, (_before(counts, p) + F.col("_at") + 1).cast("long")).drop("_pid", "_at")


def running_totals(df: DataFrame, order: list[str | Column], name: str,
                   value: str, total_name: str, partitions: int | None = None) -> DataFrame:
    """Number rows like :func:`number_rows` and add a running sum of ``value``.

    The running sum inside a partition is a window over that partition only,
    so every task sees one balanced range.
    """
    p = partitions or _partitions(df)
    ranged = _sorted_ranges(df, order, p)
    parts = ranged.groupBy("_pid").agg(F.count(F.lit(1)), F.sum(value)).collect()
    counts, sums = {r[0]: r[1] for r in parts}, {r[0]: r[2] for r in parts}
    so_far = Window.partitionBy("_pid").orderBy("_at").rowsBetween(Window.unboundedPreceding, 0)
    return (ranged.withColumn(name, (_before(counts, p) + F.col("_at") + 1).cast("long"))
            .withColumn(total_name, _before(sums, p) + F.sum(value).over(so_far))
            .drop("_pid", "_at"))
