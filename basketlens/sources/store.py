"""Writing result tables as immutable versions.

Each write of a table goes to a new folder ``<root>/<name>/v<time>-<tag>``.
Spark marks a finished write with ``_SUCCESS``; readers take the newest folder
that has it. A write that stopped half way is therefore never read, replacing a
table never deletes the version other readers may still be scanning, and a
table can be rebuilt from its own previous version.
"""

from __future__ import annotations

import time
import uuid

from pyspark.sql import DataFrame, SparkSession

_DONE = "_SUCCESS"


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p, p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def new_version_path(root: str, name: str) -> str:
    """Path of a fresh, not yet existing version folder of table ``name``."""
    return f"{root.rstrip('/')}/{name}/v{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"


def write_version(df: DataFrame, root: str, name: str, fmt: str = "parquet",
                  partition_by: list[str] | None = None, **options) -> str:
    """Write ``df`` as a new version of table ``name`` and return its folder."""
    path = new_version_path(root, name)
    writer = df.write.format(fmt).options(**options)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.save(path)
    return path


def is_committed(spark: SparkSession, path: str) -> bool:
    """True if a Spark write into ``path`` finished."""
    p, fs = _fs(spark, path)
    jvm = spark.sparkContext._jvm
    return bool(fs.exists(jvm.org.apache.hadoop.fs.Path(p, _DONE)))


def latest_version(spark: SparkSession, root: str, name: str) -> str | None:
    """Folder of the newest committed version of ``name``, or None."""
    base, fs = _fs(spark, f"{root.rstrip('/')}/{name}")
    if not fs.exists(base):
        return None
    jvm = spark.sparkContext._jvm
    best = None
    for status in fs.listStatus(base):
        if not status.isDirectory():
            continue
        child = status.getPath()
        label = child.getName()
        if label.startswith("v") and fs.exists(jvm.org.apache.hadoop.fs.Path(child, _DONE)):
            if best is None or label > best[0]:
                best = (label, child.toString())
    return None if best is None else best[1]


def read_latest(spark: SparkSession, root: str, name: str, fmt: str = "parquet",
                schema=None) -> DataFrame | None:
    """The newest committed version of ``name`` as a DataFrame, or None."""
    path = latest_version(spark, root, name)
    if path is None:
        return None
    reader = spark.read.format(fmt)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.load(path)


def replace_table(df: DataFrame, root: str, name: str, fmt: str = "parquet") -> DataFrame:
    """Store ``df`` as the current version of ``name`` and return it read back.

    Reading the written folder back cuts the lineage: later steps start from the
    stored files, not from a recomputation.
    """
    path = write_version(df, root, name, fmt=fmt)
    return df.sparkSession.read.format(fmt).load(path)


def export_csv(df: DataFrame, root: str, name: str) -> str:
    """Hand a result over as CSV files with a header; returns the folder."""
    return write_version(df, root, name, fmt="csv", header="true", quote='"', escape='"')


def committed_children(spark: SparkSession, path: str, prefix: str) -> dict[str, str]:
    """``id -> folder`` of every committed sub-folder ``<prefix><id>-<attempt>``.

    Writers name each attempt's folder with a fresh attempt suffix, so an
    attempt that stopped before its commit mark is simply never listed here,
    and a later attempt never has to delete it.
    """
    p, fs = _fs(spark, path)
    jvm = spark.sparkContext._jvm
    found: dict[str, str] = {}
    if not fs.exists(p):
        return found
    for status in fs.listStatus(p):
        child = status.getPath()
        label = child.getName()
        if status.isDirectory() and label.startswith(prefix) and \
                fs.exists(jvm.org.apache.hadoop.fs.Path(child, _DONE)):
            found.setdefault(label[len(prefix):].rsplit("-", 1)[0], child.toString())
    return found


def child_folders(spark: SparkSession, path: str) -> list[str]:
    """Names of the folders directly under ``path``, in order; none if it is missing."""
    p, fs = _fs(spark, path)
    if not fs.exists(p):
        return []
    return sorted(s.getPath().getName() for s in fs.listStatus(p) if s.isDirectory())


def committed_attempt(spark: SparkSession, folder: str) -> str | None:
    """The attempt under ``folder`` whose write finished, or None.

    Each attempt writes into a sub-folder of its own, so looking up one part
    costs one small listing, however many other parts its table has.
    """
    for name in child_folders(spark, folder):
        if is_committed(spark, f"{folder}/{name}"):
            return f"{folder}/{name}"
    return None


def attempt_path(path: str, prefix: str, key: str) -> str:
    """A fresh folder for one attempt at writing part ``key`` under ``path``."""
    return f"{path.rstrip('/')}/{prefix}{key}-{uuid.uuid4().hex[:12]}"
