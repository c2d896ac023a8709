"""Loading till exports: what is written beside the star, and that a load replaces the last one."""

from __future__ import annotations

import datetime

from tillsight.plans.ingest import load_star
from tillsight.sources.sinks import read_current
from tillsight.sources.tables import POS_LINES_SCHEMA


def test_a_load_is_profiled_and_replaces_the_last_one(spark, scratch):
    # Made-up till lines.
    at = datetime.datetime(2024, 7, 9)
    line = lambda i, day, store, name, product, price: (i, day, "08:00:00", 1, store, name, product, price, "c", None, "d", "f", i, at)
    first, last = datetime.date(2024, 7, 1), datetime.date(2024, 7, 3)
    rows = [line(1, first, 10, "Alder", 100, 2.0), line(2, last, 10, "Birch", 100, None), line(3, None, 11, "Alder", None, 1.0), line(3, None, 11, "Alder", None, 1.0)]
    frame = spark.createDataFrame(rows, POS_LINES_SCHEMA)
    for lines, sizes in ((frame.limit(0), (0, 0, 0)), (frame, (3, 1, 3))):
        counts = {r["table_name"]: r["row_count"] for r in load_star(lines, scratch).collect()}
        assert (counts["stores"], counts["products"], counts["transactions"]) == sizes
    report = read_current(spark, f"{scratch}/ingestion_report").first().asDict()
    assert report == {
        "rows_read": 4, "columns": 14, "first_date": first, "last_date": last, "missing_values": 9,
        "distinct_stores": 2, "distinct_products": 1, "stores": 3, "products": 1, "transactions": 3,
    }
    missing = {r["column_name"]: r["missing"] for r in read_current(spark, f"{scratch}/missing_values").where("missing > 0").collect()}
    assert missing == {"transaction_date": 2, "product_id": 2, "unit_price": 1, "product_type": 4}
