"""The operators applied to the tables of a folder: (spark, folder) -> DataFrame.

Vocabulary files are looked for in the folder that TOKENIZER_DIR names.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillsight.llm import bpe, importance, licenses, neighbours, ngram_join, pack, passages, substrings, toxicity, url_filter, vector_codes
from tillsight.operators.joins import join_dimension
from tillsight.session import materialize

# Hosts and paths that page addresses are judged by.
URL_RULES = [("net/", "block"), ("example.net/en/", "allow"), ("example.com/de/", "block"), ("org/fr/", "allow")]


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def _vocabulary(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """All documents in sequences of 2048 tokens: one row per piece, with a checksum of its ids."""
    pieces = pack.pack(_table(spark, folder, "documents"), _vocabulary("byte_bpe_50k.json"))
    return pieces.select("doc_id", "start", F.col("length").cast("long"), F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", F.col("offset").cast("long"))


def encoded_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Token ids of every document and the text decoded from them, as digests."""
    docs = bpe.encode_text(_table(spark, folder, "documents").select("doc_id", "text"), _vocabulary("word_bpe_49k.json"))
    return docs.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document earlier documents hold, and a digest of the words that stay."""
    docs = substrings.remove_repeats(_table(spark, folder, "documents").select("doc_id", "text"))
    words = F.trim(F.regexp_replace(F.coalesce("text", F.lit("")), r"[\x20\x09-\x0D]+", " "))
    return docs.select("doc_id", "n_words", "n_removed", F.sha2(words, 256).alias("kept_sha256"))


def similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The class of near-duplicates that each document belongs to, by runs of five words at a similarity of 0.8."""
    return ngram_join.similar_texts(_table(spark, folder, "documents"))


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The ten nearest vectors of every hundredth vector."""
    return neighbours.nearest(_table(spark, folder, "embeddings"), F.col("vec_id") % 100 == 0)


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document; a fifth of the documents is held out of the training."""
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5 == 0, F.lit(False))
    network = toxicity.fit(docs, _table(spark, folder, "labels").filter(~held_out))
    scored = toxicity.add_toxicity(docs, network, score="score")
    return scored.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def license_notices(spark: SparkSession, folder: str) -> DataFrame:
    """Passages of the documents that are licence notices."""
    return licenses.find_licenses(_table(spark, folder, "documents"))


def good_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents importance resampling chooses for their likeness to good text."""
    docs = importance.select_good(_table(spark, folder, "documents").select("doc_id", "text"), _table(spark, folder, "labels"))
    return docs.select("doc_id", "log_ratio", "draw", "chosen")


def judged_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Whether each page may be used, by rules for addresses and by its aliases."""
    pages = _table(spark, folder, "pages")
    judged = url_filter.judge_pages(pages.select("page_id", "url"), URL_RULES, url_filter.page_links(pages))
    return judged.select("page_id", "host", "path", "rule", "verdict")


def vector_codes_by_label(spark: SparkSession, folder: str) -> DataFrame:
    """Short codes of all embeddings, what they lose, and how much each label loses in all."""
    vectors = _table(spark, folder, "embeddings").filter(vector_codes.usable("embedding"))
    books = vector_codes.fit_codebooks(vectors)
    coded = materialize(vector_codes.add_codes(vectors, books).select("vec_id", "label", "code", "error"))
    # Null labels are a group too, so the key is the label and whether there is one.
    coded = coded.withColumns({"named": F.col("label").isNotNull(), "label": F.coalesce("label", F.lit(0))})
    coded = join_dimension(coded, coded.groupBy("named", "label").agg(F.sum("error").alias("label_error")), ["named", "label"])
    digest = F.sha2(F.lit(books.text() if books else ""), 256)
    return coded.select("vec_id", "code", "error", "label_error", digest.alias("codebooks_sha256"))


def contaminated_documents(spark: SparkSession, folder: str) -> DataFrame:
    """How much of each document stands in benchmark items, and in which."""
    found = passages.find_passages(_table(spark, folder, "documents").select("doc_id", "text"), _table(spark, folder, "benchmark"))
    items = F.array_join(F.array_sort(F.transform("items", lambda i: i.cast("string"))), ",")
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"), F.sha2(items, 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"))
