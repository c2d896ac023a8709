"""Writing tables, with replacement that readers never see half-done.

A table written with :func:`replace_table` lives in a folder that holds one
sub-folder per version (``v00000001`` ...) and a small ``_CURRENT`` file that
names the version readers should use.  A new version is written completely
first; only then is ``_CURRENT`` replaced.  A failed write therefore leaves the
previous version readable and unchanged, and a table can be rebuilt from
itself (read version n, write version n + 1) without Spark refusing to
overwrite a path it is reading.

Paths go through Hadoop's FileSystem API, so the same code works on a local
folder, HDFS or an object store.
"""

from __future__ import annotations

import os
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

_CURRENT = "_CURRENT"
_VERSION_PREFIX = "v"


def _jvm_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p, p.getFileSystem(conf)


def _read_text(spark: SparkSession, path: str):
    p, fs = _jvm_path(spark, path)
    if not fs.exists(p):
        return None
    stream = fs.open(p)
    try:
        reader = spark.sparkContext._jvm.java.io.BufferedReader(
            spark.sparkContext._jvm.java.io.InputStreamReader(stream, "UTF-8")
        )
        line = reader.readLine()
        return line.strip() if line is not None else None
    finally:
        stream.close()


def _write_text_atomically(spark: SparkSession, path: str, text: str) -> None:
    """Writes a one-line file by writing a sibling and renaming it over the target."""
    p, fs = _jvm_path(spark, path)
    tmp = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{path}.{uuid.uuid4().hex}.tmp")
    out = fs.create(tmp, True)
    try:
        out.write(bytearray(text.encode("utf-8")))
    finally:
        out.close()
    # One step, so that readers always find the old line or the new one.
    jvm, gateway = spark.sparkContext._jvm, spark.sparkContext._gateway
    kind = getattr(jvm.org.apache.hadoop.fs, "Options$Rename")
    how = gateway.new_array(kind, 1)
    how[0] = kind.OVERWRITE
    context = jvm.org.apache.hadoop.fs.FileContext.getFileContext(fs.getUri(), spark.sparkContext._jsc.hadoopConfiguration())
    context.rename(fs.makeQualified(tmp), fs.makeQualified(p), how)


def current_version(spark: SparkSession, table: str):
    """Name of the version folder ``_CURRENT`` points at, or None for a new table."""
    return _read_text(spark, os.path.join(table, _CURRENT))


def _next_version(spark: SparkSession, table: str) -> str:
    """One past the highest version folder, whether it was published or not."""
    p, fs = _jvm_path(spark, table)
    names = [f.getPath().getName() for f in fs.listStatus(p)] if fs.exists(p) else []
    taken = [int(n[len(_VERSION_PREFIX) :]) for n in names if n.startswith(_VERSION_PREFIX) and n[len(_VERSION_PREFIX) :].isdigit()]
    return f"{_VERSION_PREFIX}{max(taken, default=0) + 1:08d}"


def table_exists(spark: SparkSession, table: str) -> bool:
    return current_version(spark, table) is not None


def read_current(spark: SparkSession, table: str, schema=None) -> DataFrame:
    """Reads the published version of a table written by :func:`replace_table`."""
    version = current_version(spark, table)
    if version is None:
        raise FileNotFoundError(f"no published version in {table}")
    reader = spark.read if schema is None else spark.read.schema(schema)
    return reader.parquet(os.path.join(table, version))


def replace_table(df: DataFrame, table: str, version: str | None = None, partition_by=None) -> str:
    """Writes ``df`` as the new version of ``table`` and publishes it.

    ``version`` names the version folder; by default it is one past the
    highest one that exists.  Writing the same named version again overwrites it, which
    makes a retried step idempotent.  Returns the version folder's name.
    """
    version = write_version(df, table, version, partition_by)
    publish(df.sparkSession, table, version)
    return version


def write_version(df: DataFrame, table: str, version: str | None = None, partition_by=None) -> str:
    """Writes ``df`` as a version of ``table`` that readers don't see yet, and returns its name.

    To change several tables together, write them all before publishing any."""
    version = version or _next_version(df.sparkSession, table)
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(os.path.join(table, version))
    return version


def publish(spark: SparkSession, table: str, version: str) -> None:
    """Makes a written version the one that readers of ``table`` use."""
    _write_text_atomically(spark, os.path.join(table, _CURRENT), version)


def replace_tables(tables: dict[str, DataFrame | Callable[[dict[str, DataFrame]], DataFrame]], folder: str) -> None:
    """Writes several tables as the new version of ``folder`` and publishes them in one step.

    Tables are written in their order.  One that is made from those before it may
    be given as a function, which gets them as written, so they aren't computed again.
    Readers (:func:`read_member`) see either all old tables or all new ones."""
    spark = next(iter(tables.values())).sparkSession
    version = _next_version(spark, folder)
    written = {}
    for name, table in tables.items():
        path = os.path.join(folder, version, name)
        (table(written) if callable(table) else table).write.parquet(path)
        written[name] = spark.read.parquet(path)
    publish(spark, folder, version)


def read_member(spark: SparkSession, folder: str, name: str) -> DataFrame | None:
    """One table of the published version of ``folder``, or None if it has no such table."""
    version = current_version(spark, folder)
    path = os.path.join(folder, version, name) if version else folder
    p, fs = _jvm_path(spark, path)
    return spark.read.parquet(path) if version and fs.exists(p) else None


def write_table(df: DataFrame, path: str, fmt: str = "parquet", mode: str = "overwrite", partition_by=None, **options) -> None:
    """Plain write to any file format, catalog table (``fmt="table"``) or JDBC."""
    if fmt == "table":
        w = df.write.mode(mode)
        if partition_by:
            w = w.partitionBy(*partition_by)
        w.saveAsTable(path)
        return
    w = df.write.mode(mode).format(fmt).options(**options)
    if partition_by:
        w = w.partitionBy(*partition_by)
    if fmt == "jdbc":
        w.save()
    else:
        w.save(path)


def table_counts(tables: dict) -> DataFrame:
    """Row count of each named DataFrame: columns (table_name, row_count)."""
    parts = [df.agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(name).alias("table_name"), "row_count") for name, df in tables.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
