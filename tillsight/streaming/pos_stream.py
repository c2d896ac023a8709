"""Structured Streaming jobs over till export files.

Export files land in a folder; each is one store's lines for one export run,
and all its rows share one ``exported_at``.  A file row is identified by
(source_file, source_row).  The same row can arrive twice (a file loaded
again), so every job drops repeated file rows.  Files may arrive in any
order and at any delay: no row is ever too late.  Jobs that store the rows look
for earlier arrivals in their own sinks, and keep no state.  The revenue per day
stores no rows, so the keys of all rows seen so far are its state; on a long-lived
stream use Spark's RocksDB state store, which keeps them on disk.

Every job keeps its progress in a checkpoint folder, so a stopped job
restarts where it left off, and writes outputs that a replayed micro-batch
rewrites whole, so a restart neither loses nor duplicates rows.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillsight.operators.quality import quarantine_reason
from tillsight.session import materialize
from tillsight.sources.tables import FACT_COLUMNS, POS_LINES_SCHEMA

FILE_ROW = ["source_file", "source_row"]


def read_export_stream(spark: SparkSession, source_dir: str, file_pattern: str = "*.parquet", max_files_per_trigger: int | None = None) -> DataFrame:
    """Streaming DataFrame of till lines from Parquet export files in ``source_dir``."""
    reader = spark.readStream.schema(POS_LINES_SCHEMA).option("pathGlobFilter", file_pattern)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    return reader.parquet(source_dir)


def distinct_file_rows(stream: DataFrame) -> DataFrame:
    """Keeps the first arrival of every (source_file, source_row), however late it comes."""
    return stream.dropDuplicates(FILE_ROW)


def _finish(query) -> None:
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def _trigger(writer, available_now: bool, interval: str | None):
    if available_now:
        return writer.trigger(availableNow=True)
    return writer.trigger(processingTime=interval or "1 minute")


def _path_exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p)


def first_arrivals(batch: DataFrame, epoch: int, sinks: list[str]) -> DataFrame:
    """The file rows of a micro-batch that no earlier one wrote to ``sinks``, with their ``export_date``.

    The sinks are partitioned by that date, and copies of a row share it.  So only
    the keys of the batch's own dates are read, however long the stream has run.
    As long as nothing is stored, the batch isn't read for its dates."""
    day = F.coalesce(F.to_date("exported_at"), F.lit("1970-01-01").cast("date"))
    rows = distinct_file_rows(batch).withColumn("export_date", day)
    stored = [sink for sink in sinks if _path_exists(batch.sparkSession, sink)]
    if not stored:
        return rows
    dates = batch.agg(F.collect_set(day)).first()[0]  # bounded by the calendar
    for sink in stored:
        known = read_batched_sink(batch.sparkSession, sink, [*FILE_ROW, "export_date", "batch"])
        # A replayed batch must not find its own rows.
        known = known.where((F.col("batch") < epoch) & F.col("export_date").isin(dates))
        rows = rows.join(known, [rows[c].eqNullSafe(known[c]) for c in FILE_ROW], "left_anti")
    return rows


def write_batch(rows: DataFrame, sink: str, epoch: int) -> None:
    """Writes the rows of a micro-batch to its own folder, which a replay writes anew."""
    rows.hint("rebalance", "export_date").write.mode("overwrite").partitionBy("export_date").parquet(os.path.join(sink, f"batch={epoch}"))


def ingest_stream(stream: DataFrame, sink: str, checkpoint: str, available_now: bool = True, interval: str | None = None):
    """Appends each distinct file row's fact columns to the Parquet sink.

    Returns the started query (already finished when ``available_now``)."""

    def load(batch: DataFrame, epoch: int) -> None:
        write_batch(first_arrivals(batch, epoch, [sink]).select(*FILE_ROW, *FACT_COLUMNS, "export_date"), sink, epoch)

    q = _trigger(stream.writeStream.foreachBatch(load).option("checkpointLocation", checkpoint), available_now, interval).start()
    if available_now:
        _finish(q)
    return q


def upsert_batches(table: str, keys, partition_col: str):
    """``foreachBatch`` function that upserts each batch of updated rows into
    the Parquet table at ``table``, partitioned by ``partition_col``.

    Only the partitions a batch touches are read (dynamic partition pruning
    on a broadcast of the touched values) and rewritten (dynamic partition
    overwrite); the rest of the table is left alone.  Rows carry absolute
    values (the streaming aggregate's new totals), so replaying a batch after
    a failure writes the same partitions again."""

    def merge(batch: DataFrame, epoch: int) -> None:
        spark = batch.sparkSession
        batch = batch.persist()
        try:
            if _path_exists(spark, table):
                existing = spark.read.schema(batch.schema).parquet(table)
                # The values of the partition column in one batch: a few sale dates.
                touched = F.broadcast(batch.select(partition_col).distinct())
                base = existing.join(touched, partition_col, "left_semi")
                merged = base.join(batch.select(*keys), keys, "left_anti").unionByName(batch)
                # Cut the lineage before overwriting the partitions it reads.
                merged = materialize(merged)
            else:
                merged = batch
            # One file per touched partition: its rows are one per store.
            merged = merged.repartition(partition_col)
            merged.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(partition_col).parquet(table)
        finally:
            batch.unpersist()

    return merge


def store_day_revenue_stream(stream: DataFrame, table: str, checkpoint: str, available_now: bool = True, interval: str | None = None):
    """Keeps charged revenue per (store_id, transaction_date) current in ``table``.

    Late lines update their own day's row: the per-day state is keyed by
    store and date and is never evicted (it grows with stores × days, not
    with lines).  Each micro-batch rewrites only the sale dates it touched."""
    rows = distinct_file_rows(stream).where(F.col("store_id").isNotNull() & F.col("transaction_date").isNotNull())
    agg = rows.groupBy("store_id", "transaction_date").agg(
        F.count(F.lit(1)).alias("lines"),
        F.coalesce(F.sum("transaction_qty"), F.lit(0).cast("long")).alias("items_sold"),
        F.coalesce(F.sum(F.col("transaction_qty").cast("double") * F.col("unit_price")), F.lit(0.0)).alias("revenue"),
    )
    writer = agg.writeStream.outputMode("update").foreachBatch(upsert_batches(table, ["store_id", "transaction_date"], "transaction_date"))
    q = _trigger(writer.option("checkpointLocation", checkpoint), available_now, interval).start()
    if available_now:
        _finish(q)
    return q


def route_batches(good_sink: str, quarantine_sink: str):
    """``foreachBatch`` function writing passing lines to ``good_sink`` and
    failing lines, with the first rule they break as ``reason``, to ``quarantine_sink``."""

    def route(batch: DataFrame, epoch: int) -> None:
        rows = first_arrivals(batch, epoch, [good_sink, quarantine_sink]).withColumn("reason", quarantine_reason()).persist()
        try:
            write_batch(rows.where("reason IS NULL").select(*FILE_ROW, *FACT_COLUMNS, "export_date"), good_sink, epoch)
            write_batch(rows.where("reason IS NOT NULL").select(*FILE_ROW, "transaction_id", "reason", "export_date"), quarantine_sink, epoch)
        finally:
            rows.unpersist()

    return route


def quarantine_stream(stream: DataFrame, good_sink: str, quarantine_sink: str, checkpoint: str, available_now: bool = True, interval: str | None = None):
    """Validates lines as they arrive: good lines to the fact sink, bad lines
    (first broken rule as the reason) to the quarantine sink."""
    # Spark can't drop columns from the scan once a micro-batch is handed over, so unused labels go here.
    lines = stream.select(*FILE_ROW, *FACT_COLUMNS, "unit_price", "exported_at")
    writer = lines.writeStream.foreachBatch(route_batches(good_sink, quarantine_sink)).option("checkpointLocation", checkpoint)
    q = _trigger(writer, available_now, interval).start()
    if available_now:
        _finish(q)
    return q


def read_batched_sink(spark: SparkSession, sink: str, columns) -> DataFrame:
    """Columns of the rows in a sink written by :func:`write_batch`."""
    schema = T.StructType(list(POS_LINES_SCHEMA)).add("reason", "string").add("export_date", "date").add("batch", "long")
    return spark.read.schema(schema).parquet(sink).select(*columns)


def read_upserted(spark: SparkSession, table: str, schema=None) -> DataFrame:
    """The current rows of a table maintained by :func:`upsert_batches`."""
    reader = spark.read if schema is None else spark.read.schema(schema)
    return reader.parquet(table)
