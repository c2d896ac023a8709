"""Named streaming jobs over the till export table of a folder.

Each job streams ``pos_lines`` from the folder through to the end of what is
there (an available-now trigger), keeping its checkpoint and sinks in a fresh
folder under the shared folder, and returns the final result as a batch
DataFrame read back from the sink.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from tillsight.session import run_dir
from tillsight.sources.tables import FACT_COLUMNS
from tillsight.streaming import pos_stream as S


def _export_lines(spark: SparkSession, root: str) -> DataFrame:
    """The till lines of a folder as a stream; the table is one file or a folder of part files."""
    table = f"{root}/pos_lines.parquet"
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(table)
    files = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if files.getFileStatus(path).isDirectory():
        return S.read_export_stream(spark, table)
    return S.read_export_stream(spark, root, path.getName())


def stream_pos_ingest(spark: SparkSession, root: str) -> DataFrame:
    """Each distinct file row of the till exports loaded once into the fact sink."""
    base = run_dir(spark, "pos-ingest-stream")
    sink = os.path.join(base, "fact")
    S.ingest_stream(_export_lines(spark, root), sink, os.path.join(base, "checkpoint"))
    return S.read_batched_sink(spark, sink, [*S.FILE_ROW, *FACT_COLUMNS])


def stream_store_daily_revenue(spark: SparkSession, root: str) -> DataFrame:
    """Charged revenue per store and sale date, kept current from the stream."""
    base = run_dir(spark, "store-day-stream")
    table = os.path.join(base, "store_daily_revenue")
    S.store_day_revenue_stream(_export_lines(spark, root), table, os.path.join(base, "checkpoint"))
    return S.read_upserted(spark, table).select("store_id", "transaction_date", "lines", "items_sold", "revenue")


def stream_quarantine_pos_lines(spark: SparkSession, root: str) -> DataFrame:
    """Streaming validation: the quarantined file rows with their reason."""
    base = run_dir(spark, "quarantine-stream")
    good, bad = os.path.join(base, "fact"), os.path.join(base, "quarantine")
    S.quarantine_stream(_export_lines(spark, root), good, bad, os.path.join(base, "checkpoint"))
    return S.read_batched_sink(spark, bad, ["source_file", "source_row", "transaction_id", "reason"])
