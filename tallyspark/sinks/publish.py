"""Atomic table publishing on any Hadoop-compatible filesystem.

A published table is a folder of versions: ``<root>/<name>/v=<stamp>-<id>``.
A new version is written to its own fresh folder, and Spark's commit
protocol writes ``_SUCCESS`` only after every task has committed. Readers
take the newest version that has ``_SUCCESS``, so a stopped run leaves the
previous version in place and a reader never sees a half-written table.
Older versions are kept; retention is left to the operator of the store.
"""

from __future__ import annotations

import time
import uuid

from pyspark.sql import DataFrame, SparkSession


def _fs_and_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs, hpath


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, hpath = _fs_and_path(spark, path)
    return bool(fs.exists(hpath))


def list_children(spark: SparkSession, path: str) -> list[str]:
    """Names of the entries directly below ``path`` (empty if missing)."""
    fs, hpath = _fs_and_path(spark, path)
    if not fs.exists(hpath):
        return []
    return sorted(status.getPath().getName() for status in fs.listStatus(hpath))


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small text file through the Hadoop filesystem API."""
    fs, hpath = _fs_and_path(spark, path)
    out = fs.create(hpath, True)
    try:
        out.write(bytearray(text.encode("utf-8")))
    finally:
        out.close()


def new_version_name() -> str:
    return f"v={int(time.time() * 1000):015d}-{uuid.uuid4().hex[:8]}"


def committed_versions(spark: SparkSession, table_dir: str) -> list[str]:
    """Committed version folders of a published table, oldest first."""
    names = [n for n in list_children(spark, table_dir) if n.startswith("v=")]
    return [n for n in names if path_exists(spark, f"{table_dir}/{n}/_SUCCESS")]


def latest_version(spark: SparkSession, table_dir: str) -> str | None:
    versions = committed_versions(spark, table_dir)
    return f"{table_dir}/{versions[-1]}" if versions else None


def publish(df: DataFrame, table_dir: str, fmt: str = "parquet",
            partition_by: list[str] | None = None, options: dict | None = None) -> str:
    """Write ``df`` as a new version of the table at ``table_dir``; return
    the version path. The version becomes visible only once committed."""
    path = f"{table_dir.rstrip('/')}/{new_version_name()}"
    writer = df.write.mode("errorifexists").format(fmt)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    for key, value in (options or {}).items():
        writer = writer.option(key, value)
    writer.save(path)
    return path


def read_latest(spark: SparkSession, table_dir: str, fmt: str = "parquet",
                schema=None) -> DataFrame:
    """Read the newest committed version of a published table."""
    path = latest_version(spark, table_dir)
    if path is None:
        raise FileNotFoundError(f"no committed version under {table_dir}")
    reader = spark.read.format(fmt)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.load(path)


def publish_and_read(df: DataFrame, table_dir: str, fmt: str = "parquet",
                     partition_by: list[str] | None = None) -> DataFrame:
    """Publish ``df`` and return the committed copy, which also cuts lineage."""
    spark = df.sparkSession
    path = publish(df, table_dir, fmt=fmt, partition_by=partition_by)
    return spark.read.schema(df.schema).format(fmt).load(path) if not partition_by \
        else spark.read.format(fmt).load(path).select(*df.columns)


def stage(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once to a fresh folder below the output root and return
    a reader of it.

    A plan that uses an intermediate result several times, each use pruned
    differently, would otherwise recompute it (and rescan its inputs) per
    use; the staged copy is computed once, carries real size statistics for
    the optimizer and cuts the lineage, so a lost executor re-reads files
    instead of recomputing the ledger.
    """
    from tallyspark.session import scratch_path
    spark = df.sparkSession
    path = scratch_path(spark, name)
    df.write.mode("errorifexists").parquet(path)
    return spark.read.schema(df.schema).parquet(path)
