"""From raw documents to training sequences, in five stages.

Each stage is a function of (spark, documents, folder of tables).  Its result is
written as Parquet and read again as the documents of the next one.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillsight.llm import importance, ngram_join, pack, substrings, toxicity
from tillsight.session import run_dir


def _labels(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/labels.parquet")


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Leaves out documents with a toxic passage."""
    network = toxicity.fit(docs, _labels(spark, folder))
    return toxicity.add_toxicity(docs, network).filter("toxicity < 0.5").select(docs.columns)


def keep_good(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keeps the documents that importance resampling chooses."""
    return importance.select_good(docs, _labels(spark, folder)).filter("chosen").select(docs.columns)


def drop_similar(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keeps one document of each group of near-duplicates."""
    return ngram_join.keep_one(docs)


def drop_repeats(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Cuts out passages that earlier documents hold, and documents of which nothing is left."""
    cut = substrings.remove_repeats(docs).filter("n_removed = 0 OR n_removed < n_words")
    return cut.withColumn("n_chars", F.char_length("text").cast("long")).select(docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Packs the token ids of the texts into sequences of 2048."""
    return pack.pack(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


STAGES = [
    ("toxicity", drop_toxic),
    ("quality", keep_good),
    ("near-duplicates", drop_similar),
    ("repeats", drop_repeats),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Applies all stages to the documents of a folder; results lie in a new folder below the shared one."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    out = run_dir(spark, "corpus")
    for i, (name, stage) in enumerate(STAGES):
        path = f"{out}/{i}-{name}"
        stage(spark, docs, folder).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
