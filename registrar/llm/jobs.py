"""Ready-to-run corpus jobs, each taking ``(spark, tables_dir)``."""

from __future__ import annotations

import os
import secrets

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from registrar.llm import near_duplicates as copies
from registrar.llm import contamination, language, packing, repeated_passages, surrogates, top_k, toxicity, warc
from registrar.llm import token_files as files
from registrar.sources.tables import read_table

# Key of the surrogates for personal data, drawn anew for each process unless the environment has one.
SECRET = os.environ.get("SURROGATE_SECRET") or secrets.token_hex(32)


def near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents that share at least 85% of their three-word shingles."""
    return copies.near_duplicates(read_table(spark, tables_dir, "documents"), words=3, percent=85)


def tokenizer_file(name: str = "word_bpe_49k.json") -> str:
    """A tokenizer file in the folder that the environment names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def pack_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents in training sequences of 4,096 ids, similar ones together."""
    docs = read_table(spark, tables_dir, "documents")
    packed = packing.pack_documents(docs, tokenizer_file(), end=2)
    return packed.withColumn("ids_crc32", F.crc32("ids")).drop("ids")


def token_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents written as Arrow token files, and where they are found in them."""
    docs = read_table(spark, tables_dir, "documents")
    return files.read_documents(files.write_token_files(docs, tokenizer_file(), end=1))


def predict_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of every document, learnt from three quarters of the labelled ones.

    A quarter of all ids, by their checksum, is held out to measure accuracy.
    """
    docs = read_table(spark, tables_dir, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2
    net = language.fit(docs, ~held_out)
    found = language.predict(docs, net)
    return found.select("doc_id", F.coalesce(held_out, F.lit(True)).alias("held_out"), "lang_pred", "score")


def toxicity_severity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How severe the toxic language of every document is expected to be."""
    docs = read_table(spark, tables_dir, "documents")
    return toxicity.score(docs, toxicity.fit(docs, read_table(spark, tables_dir, "labels")))


def archive_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All web pages written to WARC archives, and what the archives hold."""
    found = warc.read_archives(warc.write_archives(read_table(spark, tables_dir, "pages")))
    return found.select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def nearest_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten nearest other vectors of every hundredth one, by exact integer scores."""
    vectors = read_table(spark, tables_dir, "embeddings")
    return top_k.top_k(vectors, F.col("vec_id") % 100 == 0)


def replace_personal_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents with personal data replaced by surrogates."""
    docs = read_table(spark, tables_dir, "documents")
    return surrogates.replace_personal_data(docs, SECRET).select("doc_id", "text")


def benchmark_overlaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents that hold passages of the benchmark, with the items they hold."""
    docs, items = (read_table(spark, tables_dir, name) for name in ("documents", "benchmark"))
    return contamination.find_overlaps(docs, items).drop("row_key")


def repeated_passages_removed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words each document loses to earlier ones, and a checksum of the words that stay."""
    found = repeated_passages.remove_repeated_passages(read_table(spark, tables_dir, "documents"))
    lost = F.aggregate("removed", F.lit(0).cast("long"), lambda n, part: n + part["end"] - part["start"])
    return found.select(
        "doc_id", "n_words", lost.alias("n_removed"), F.sha2(F.col("text").cast("binary"), 256).alias("kept_sha256")
    )
