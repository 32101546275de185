"""Reading and writing warehouse tables as Parquet."""

from __future__ import annotations

import re
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hemline.schemas import TABLES


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Scan one input table with its explicit schema.

    Projections and filters applied later reach the Parquet scan through
    Catalyst, so callers select only what they need.
    """
    return spark.read.schema(TABLES[name]).parquet(table_path(tables_dir, name))


def table_state(spark: SparkSession, path: str) -> str:
    """Names, sizes and times of a table's files: changes whenever the table does."""
    jvm = spark.sparkContext._jvm
    root = jvm.org.apache.hadoop.fs.Path(path)
    fs = root.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    found, files = fs.listFiles(root, True), []
    while found.hasNext():
        f = found.next()
        files.append(f"{f.getPath()}:{f.getLen()}:{f.getModificationTime()}")
    return ",".join(sorted(files))


def write_table(df: DataFrame, path: str, mode: str = "errorifexists",
                partition_by: list[str] | None = None, gather: bool = True) -> None:
    """Write a table as Parquet. By default a path that exists is an error.

    Without ``gather``, each task writes its own file in every table partition:
    more files, but wide rows are not shuffled once more.
    """
    if partition_by:
        (gathered(df, *partition_by) if gather else df).write.mode(mode).partitionBy(*partition_by).parquet(path)
    else:
        df.write.mode(mode).parquet(path)


def gathered(df: DataFrame, *partition_by: str) -> DataFrame:
    """Bring the rows of each table partition together before a write.

    Each partition then gets a few files, not one from every task; adaptive
    execution splits the large ones over several tasks.
    """
    return df.hint("rebalance", *[F.col(c) for c in partition_by])


def export_csv(df: DataFrame, path: str) -> None:
    """Write a table as one CSV file with a header line into a new folder.

    One file is what spreadsheet users expect; the rows are already a small
    dimension when this is used, so a single writer task is bounded.
    """
    df.coalesce(1).write.mode("errorifexists").option("header", True).csv(path)


def count_rows(df: DataFrame) -> int:
    return df.select(F.count(F.lit(1))).first()[0]


# Version folders are named v=<creation time in ns, 20 digits>-<8 hex digits>.
VERSION_NAME = re.compile(r"v=[0-9]{20}-[0-9a-f]{8}")


def new_version(base: str) -> str:
    """A fresh version folder below ``base``; names sort by creation time."""
    import time
    import uuid

    return f"{base.rstrip('/')}/v={time.time_ns():020d}-{uuid.uuid4().hex[:8]}"


def write_version(df: DataFrame, base: str, partition_by: list[str] | None = None,
                  gather: bool = True) -> str:
    """Write ``df`` as a new version of the table at ``base``.

    Nothing is overwritten or deleted: every write goes to a new folder and
    readers take the newest one whose ``_SUCCESS`` marker shows the write
    finished. A crash mid-write leaves an unmarked folder that is ignored,
    and readers of an older version are never disturbed. Old versions can
    be expired by the operator's retention policy.
    """
    path = new_version(base)
    write_table(df, path, partition_by=partition_by, gather=gather)
    return path


def commit_version(spark: SparkSession, path: str) -> None:
    """Mark a multi-table version folder as complete."""
    spark.createDataFrame([(1,)], "done int").coalesce(1).write.mode(
        "errorifexists").parquet(f"{path}/_committed")


def _versions(spark: SparkSession, base: str) -> list[str]:
    jvm = spark.sparkContext._jvm
    root = jvm.org.apache.hadoop.fs.Path(base)
    fs = root.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(root):
        return []
    names = [st.getPath().getName() for st in fs.listStatus(root) if st.isDirectory()]
    return sorted((n for n in names if VERSION_NAME.fullmatch(n)), reverse=True)


def all_versions(spark: SparkSession, base: str) -> list[str]:
    """Every finished version folder under ``base``, for tables whose versions add up."""
    from hemline.session import path_exists

    found = [f"{base.rstrip('/')}/{name}" for name in _versions(spark, base)]
    return [path for path in found if path_exists(spark, f"{path}/_SUCCESS")]


def current_path(spark: SparkSession, base: str, marker: str = "_SUCCESS") -> str | None:
    """Newest finished version folder under ``base``, or None if none yet.

    ``marker`` is ``_SUCCESS`` for one table, ``_committed/_SUCCESS`` for a
    set of tables written together.
    """
    from hemline.session import path_exists

    for name in _versions(spark, base):
        path = f"{base.rstrip('/')}/{name}"
        if path_exists(spark, f"{path}/{marker}"):
            return path
    return None


def _dirs(spark: SparkSession, path: str) -> list[str]:
    jvm = spark.sparkContext._jvm
    root = jvm.org.apache.hadoop.fs.Path(path)
    fs = root.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(root):
        return []
    return [st.getPath().getName() for st in fs.listStatus(root) if st.isDirectory()]


def write_partition_versions(df: DataFrame, base: str, partition: str,
                             rewritten: Iterable[str] = ()) -> str:
    """Add a new version of every ``partition`` value present in ``df``.

    Rows land in ``base/<partition>=<value>/v=<id>/``; values absent from
    ``df`` keep their current version untouched, so an upsert rewrites only
    what it changed. Values in ``rewritten`` that ``df`` has no rows for become
    empty. The version is committed by a marker written last; nothing existing
    is overwritten or deleted.
    """
    spark = df.sparkSession
    version = new_version(base).rsplit("/", 1)[1][len("v="):]
    (gathered(df, partition).withColumn("v", F.lit(version)).write.mode("append")
     .option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false")
     .partitionBy(partition, "v").parquet(base))
    base = base.rstrip("/")
    marker = spark.createDataFrame([(version,)], "version string").coalesce(1)
    for value in rewritten:
        if f"v={version}" not in _dirs(spark, f"{base}/{partition}={value}"):
            marker.write.parquet(f"{base}/_emptied/{partition}={value}/v={version}")
    marker.write.mode("errorifexists").parquet(f"{base}/_commits/v={version}")
    return version


def partition_versions(spark: SparkSession, base: str, partition: str) -> dict[str, tuple[str, bool]]:
    """Per ``partition`` value, its newest committed version and whether that has rows."""
    base = base.rstrip("/")
    committed = {n for n in _dirs(spark, f"{base}/_commits") if VERSION_NAME.fullmatch(n)}
    found = {}
    for part in _dirs(spark, base):
        if part.startswith(f"{partition}="):
            versions = max((v for v in _dirs(spark, f"{base}/{part}") if v in committed), default="")
            emptied = max((v for v in _dirs(spark, f"{base}/_emptied/{part}") if v in committed), default="")
            if versions or emptied:
                found[part.split("=", 1)[1]] = (max(versions, emptied), versions > emptied)
    return found


def read_partition_versions(spark: SparkSession, base: str, partition: str) -> DataFrame | None:
    """The newest committed version of every partition under ``base``."""
    base = base.rstrip("/")
    paths = [f"{base}/{partition}={value}/{version}"
             for value, (version, has_rows) in partition_versions(spark, base, partition).items() if has_rows]
    if not paths:
        return None
    return spark.read.option("basePath", base).parquet(*paths).drop("v")
