"""The stages from documents to training sequences, on the smallest tables."""

from __future__ import annotations

import os

import numpy as np
from pyspark.sql import functions as F

import corpus_pipeline


def test_each_stage_works_on_what_the_one_before_kept(spark, tables_root, scratch):
    folder = os.path.join(tables_root, "sf0.001")
    first = docs = spark.read.parquet(f"{folder}/documents.parquet")
    kept = {}
    for name, stage in corpus_pipeline.STAGES:
        before = docs
        stage(spark, docs, folder).write.parquet(f"{scratch}/{name}")
        docs = spark.read.parquet(f"{scratch}/{name}")
        assert docs.join(before, "doc_id", "left_anti").isEmpty(), name
        kept[name] = docs.select("doc_id").distinct().count()
        if name != "packing":
            assert docs.columns == first.columns and docs.count() == kept[name], name
    assert list(kept) == ["toxicity", "quality", "near-duplicates", "repeats", "packing"]
    counts = [first.count(), *kept.values()]
    assert counts == sorted(counts, reverse=True) and 0 < kept["near-duplicates"] < counts[0]
    assert kept["packing"] == kept["repeats"]

    # Equal texts never get past the third stage.
    single = spark.read.parquet(f"{scratch}/near-duplicates")
    assert single.select(F.xxhash64("text")).distinct().count() == single.count()
    # Sequences are filled without gaps, up to their length.
    pieces = docs.select("sequence_id", "offset", "length").toPandas().sort_values(["sequence_id", "offset"])
    for _, own in pieces.groupby("sequence_id"):
        assert (own["offset"].to_numpy() == np.append(0, own["length"].cumsum()[:-1])).all() and own["length"].sum() <= 2048
