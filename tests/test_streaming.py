"""Streaming jobs: whole results equal batch results, and stopping and
restarting a stream changes nothing."""

from __future__ import annotations

import datetime
import os

from pyspark.sql import Window
from pyspark.sql import functions as F

from tests.frames import assert_same_rows
from tillsight.operators.quality import quarantine_lines
from tillsight.sources.tables import FACT_COLUMNS, POS_LINES_SCHEMA, read_table
from tillsight.streaming import pos_stream as S


def export_files(spark, tables_root, folder, n_files=4):
    """Splits the till lines into export files in arrival order, like files
    landing one after another, with the first file's rows sent again at the
    end."""
    lines = read_table(spark, os.path.join(tables_root, "odd"), "pos_lines")
    arrival = Window.orderBy("exported_at", "source_file", "source_row")
    numbered = lines.withColumn("_file", F.ntile(n_files).over(arrival))
    for i in range(n_files):
        part = numbered.where(F.col("_file") == i + 1).drop("_file")
        part.coalesce(1).write.parquet(os.path.join(folder, f"batch{i}"))
    numbered.where(F.col("_file") == 1).drop("_file").coalesce(1).write.parquet(os.path.join(folder, f"batch{n_files}"))
    return lines


def test_ingest_survives_restart(spark, tables_root, scratch):
    files = os.path.join(scratch, "files")
    lines = export_files(spark, tables_root, files)
    landing = os.path.join(scratch, "landing")
    os.makedirs(landing)
    sink, ckpt = os.path.join(scratch, "fact"), os.path.join(scratch, "ckpt")
    # First two files, then stop; the rest after a restart.
    for part in (["batch0", "batch1"], ["batch2", "batch3", "batch4"]):
        for n in part:
            for f in os.listdir(os.path.join(files, n)):
                if f.endswith(".parquet"):
                    os.link(os.path.join(files, n, f), os.path.join(landing, f"{n}-{f}"))
        S.ingest_stream(S.read_export_stream(spark, landing, max_files_per_trigger=1), sink, ckpt)
    got = spark.read.parquet(sink).toPandas()
    expected = lines.select("source_file", "source_row", *FACT_COLUMNS).distinct().toPandas()
    assert_same_rows(got[expected.columns], expected)


def test_store_day_revenue_equals_batch(spark, tables_root, scratch):
    files = os.path.join(scratch, "files")
    lines = export_files(spark, tables_root, files)
    landing = os.path.join(scratch, "landing")
    os.makedirs(landing)
    table, ckpt = os.path.join(scratch, "result"), os.path.join(scratch, "ckpt")
    for part in (["batch0", "batch1", "batch2"], ["batch3", "batch4"]):
        for n in part:
            for f in os.listdir(os.path.join(files, n)):
                if f.endswith(".parquet"):
                    os.link(os.path.join(files, n, f), os.path.join(landing, f"{n}-{f}"))
        S.store_day_revenue_stream(S.read_export_stream(spark, landing, max_files_per_trigger=1), table, ckpt)
    got = S.read_upserted(spark, table).toPandas()
    d = lines.distinct().where(F.col("store_id").isNotNull() & F.col("transaction_date").isNotNull())
    expected = d.groupBy("store_id", "transaction_date").agg(
        F.count(F.lit(1)).alias("lines"),
        F.coalesce(F.sum("transaction_qty"), F.lit(0).cast("long")).alias("items_sold"),
        F.coalesce(F.sum(F.col("transaction_qty") * F.col("unit_price")), F.lit(0.0)).alias("revenue"),
    ).toPandas()
    assert_same_rows(got[expected.columns], expected)


def test_quarantine_stream_equals_batch(spark, tables_root, scratch):
    files = os.path.join(scratch, "files")
    lines = export_files(spark, tables_root, files)
    good, bad, ckpt = (os.path.join(scratch, n) for n in ("good", "bad", "ckpt"))
    S.quarantine_stream(S.read_export_stream(spark, os.path.join(files, "*"), max_files_per_trigger=2), good, bad, ckpt)
    got = S.read_batched_sink(spark, bad, ["source_file", "source_row", "transaction_id", "reason"]).toPandas()
    expected = quarantine_lines(lines).toPandas()
    assert_same_rows(got, expected)
    n_good = spark.read.parquet(good).count()
    assert n_good + len(got) == lines.select("source_file", "source_row").distinct().count()


def test_first_load_reads_its_files_once(spark, scratch, capsys):
    """Made-up lines: null texts, a null date, a row that comes twice."""
    day, at = datetime.date(2024, 6, 1), datetime.datetime(2024, 6, 2)
    line = lambda row, date, time, price: (row, date, time, 1, 1, None, 1, price, None, "", None, "a", row, at)
    rows = [line(1, day, "9:00:00", 1.0), line(2, None, "9:00:00", 1.0), line(3, day, None, 1.0), line(4, day, "9:00:00", None)]
    files, good, bad, ckpt = (os.path.join(scratch, n) for n in ("files", "good", "bad", "ckpt"))
    spark.createDataFrame([*rows, rows[1]], POS_LINES_SCHEMA).write.parquet(files)
    query = S.quarantine_stream(S.read_export_stream(spark, files), good, bad, ckpt)
    assert query.lastProgress["numInputRows"] == len(rows) + 1
    query.explain()
    plan = capsys.readouterr().out
    assert "unit_price" in plan and "product_type" not in plan  # labels play no part here
    assert [tuple(r) for r in S.read_batched_sink(spark, good, ["source_row", *FACT_COLUMNS]).collect()] == [(1, 1, day, "9:00:00", 1, 1, 1)]
    got = S.read_batched_sink(spark, bad, ["source_row", "reason"]).collect()
    assert sorted(map(tuple, got)) == [(2, "null_date"), (3, "bad_time"), (4, "bad_price")]


def test_upsert_batch_replay_and_untouched_dates(spark, scratch):
    table = os.path.join(scratch, "store_day")
    merge = S.upsert_batches(table, ["store_id", "transaction_date"], "transaction_date")
    schema = "store_id BIGINT, transaction_date DATE, lines BIGINT, items_sold BIGINT, revenue DOUBLE"
    d1, d2 = datetime.date(2024, 6, 1), datetime.date(2024, 7, 1)
    merge(spark.createDataFrame([(1, d1, 2, 3, 6.0), (2, d2, 1, 1, 2.0)], schema), 0)
    # A late line for June updates that day only; July keeps its row.
    late = spark.createDataFrame([(1, d1, 3, 4, 8.5)], schema)
    merge(late, 1)
    merge(late, 1)
    got = sorted(tuple(r) for r in S.read_upserted(spark, table).select("store_id", "transaction_date", "lines", "items_sold", "revenue").collect())
    assert got == [(1, d1, 3, 4, 8.5), (2, d2, 1, 1, 2.0)]


def test_files_in_any_order_lose_nothing(spark, tables_root, scratch):
    files = os.path.join(scratch, "files")
    lines = export_files(spark, tables_root, files)
    landing = os.path.join(scratch, "landing")
    os.makedirs(landing)
    sink, ckpt = os.path.join(scratch, "fact"), os.path.join(scratch, "ckpt")
    for n in ["batch3", "batch2", "batch1", "batch0", "batch4"]:
        for f in os.listdir(os.path.join(files, n)):
            if f.endswith(".parquet"):
                os.link(os.path.join(files, n, f), os.path.join(landing, f"{n}-{f}"))
        S.ingest_stream(S.read_export_stream(spark, landing), sink, ckpt)
    assert spark.read.parquet(sink).count() == lines.select("source_file", "source_row").distinct().count()


def test_replayed_and_repeated_batches(spark, tables_root, scratch):
    """A batch that runs again after a failure writes the same rows; one sent again later writes none."""
    lines = read_table(spark, os.path.join(tables_root, "odd"), "pos_lines").limit(500)
    good, bad = os.path.join(scratch, "good"), os.path.join(scratch, "bad")
    route = S.route_batches(good, bad)
    expected = lines.select(*S.FILE_ROW).distinct().count()
    stored = lambda: sum(S.read_batched_sink(spark, sink, S.FILE_ROW).count() for sink in (good, bad))
    for epoch in (0, 0, 1, 1, 2):
        route(lines, epoch)
        assert stored() == expected


def test_streams_that_store_rows_keep_no_state(spark, tables_root, scratch):
    lines = read_table(spark, os.path.join(tables_root, "odd"), "pos_lines")
    files, ckpt = os.path.join(scratch, "files"), os.path.join(scratch, "ckpt")
    lines.write.parquet(files)
    query = S.ingest_stream(S.read_export_stream(spark, files), os.path.join(scratch, "fact"), ckpt)
    assert query.lastProgress["stateOperators"] == []


def test_table_may_be_a_folder_of_files(spark, tables_root, scratch):
    from tillsight.plans.streams import stream_pos_ingest

    lines = read_table(spark, os.path.join(tables_root, "odd"), "pos_lines")
    lines.repartition(3).write.parquet(os.path.join(scratch, "pos_lines.parquet"))
    assert stream_pos_ingest(spark, scratch).count() == lines.select("source_file", "source_row").distinct().count()
