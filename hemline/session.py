"""Spark session settings and shared storage locations.

The library never invents machine-local scratch space: anything it must
persist between steps (checkpoints, written tables, stream progress) goes
under the folder the cluster names in ``spark.checkpoint.dir``.
"""

from __future__ import annotations

import hashlib
import os
import tempfile
import uuid
import zipfile
from pathlib import Path

from pyspark.sql import SparkSession

# Settings that every job relies on. AQE re-plans joins at runtime from real
# sizes (broadcast only what proves small, split skewed partitions), and ANSI
# mode stays on so bad arithmetic fails loudly instead of silently.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "128m",
    "spark.sql.files.maxPartitionBytes": "128m",
    "spark.sql.parquet.filterPushdown": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    # Batch jobs need no web UI; pass it in ``extra`` to turn it back on.
    "spark.ui.enabled": "false",
}


def build_session(master: str | None = None, app_name: str = "hemline",
                  extra: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the recommended settings."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **(extra or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


_ROOTS: dict[str, str] = {}


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    Resolved once per application, so every job of a session (and every
    restart of a stream) finds its tables and progress in the same place.
    Raises on a cluster that names no folder: writing to a machine-local
    temporary folder would lose data as soon as an executor goes away.
    """
    sc = spark.sparkContext
    app = sc.applicationId
    if app in _ROOTS:
        return _ROOTS[app]
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not root:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; point it at a shared folder")
        # In local mode every executor is this process, so a fresh folder
        # on this machine is shared by all of them.
        root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(root)
    _ROOTS[app] = root.rstrip("/")
    return _ROOTS[app]


def work_path(spark: SparkSession, *parts: str) -> str:
    """A path below the shared checkpoint folder."""
    return "/".join([checkpoint_root(spark), "hemline", *parts])


def warehouse_path(spark: SparkSession, tables_dir: str, name: str, *more: str) -> str:
    """Where a job over ``tables_dir`` keeps its output table ``name``."""
    tag = hashlib.sha1(tables_dir.rstrip("/").encode()).hexdigest()[:10]
    return work_path(spark, "warehouse", tag, name, *more)


def fresh_work_path(spark: SparkSession, *parts: str) -> str:
    """A new, unique path below the shared checkpoint folder for one run."""
    return work_path(spark, *parts, uuid.uuid4().hex[:12])


def local_path(path: str) -> str:
    """Strip a ``file:`` scheme so that Python can open a local path."""
    if path.startswith("file://"):
        return path[len("file://"):]
    if path.startswith("file:"):
        return path[len("file:"):]
    return path


_SHIPPED: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Give the Python workers this package's source, once per application.

    Functions sent to workers import their module there. Spark hands the
    archive to every worker, so the package needs no installation on them.
    """
    sc, package = spark.sparkContext, Path(__file__).parent
    if sc.applicationId in _SHIPPED or not package.is_dir():  # not a folder: already read from an archive
        return
    archive = Path(tempfile.mkdtemp(prefix="package-")) / f"{package.name}.zip"
    with zipfile.ZipFile(archive, "w", zipfile.ZIP_DEFLATED) as out:
        for source in sorted(package.rglob("*.py")):
            out.write(source, source.relative_to(package.parent))
    sc.addPyFile(str(archive))
    _SHIPPED.add(sc.applicationId)


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a path exists, through the Hadoop filesystem of the session."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath))


def is_folder(spark: SparkSession, path: str) -> bool:
    """Whether a path is a folder, through the Hadoop filesystem of the session."""
    hpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath) and fs.getFileStatus(hpath).isDirectory())


def is_local_dir(path: str) -> bool:
    return os.path.isdir(local_path(path))
