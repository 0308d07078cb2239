"""The operators applied to the corpus tables of a folder, with production parameters.

Each function takes the session and a folder that holds ``documents``, ``pages``,
``embeddings``, ``labels`` and ``benchmark`` as ``<name>.parquet``, and works on
the whole table. Tokenizer files are looked up in ``TOKENIZER_DIR``, which must
name the same folder on every machine.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chorus.llm import (decontamination, filter_audit, line_templates, main_text, near_duplicates, packing, paragraphs,
                        quality, substrings, token_counts, vectors, warc)
from chorus.sources.tables import table_path

VOCABULARY = "byte_bpe_50k.json"


def _table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(base_dir, name))


def _tokenizer(folder: str | None) -> str:
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], VOCABULARY)


def line_template_dedup(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document without its recurring template lines: doc_id, text, n_lines, n_dropped."""
    return line_templates.drop_template_lines(_table(spark, base_dir, "documents")).select(
        "doc_id", "text", "n_lines", "n_dropped")


def benchmark_contamination(spark: SparkSession, base_dir: str) -> DataFrame:
    """Benchmark items found in training documents."""
    return decontamination.find_contamination(_table(spark, base_dir, "documents"), _table(spark, base_dir, "benchmark"))


def document_token_counts(spark: SparkSession, base_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Bytes and tokens of every document."""
    return token_counts.count_tokens(_table(spark, base_dir, "documents"), _tokenizer(tokenizer_dir))


def document_near_duplicates(spark: SparkSession, base_dir: str) -> DataFrame:
    """Near-duplicate group and number of near copies of every document."""
    return near_duplicates.near_duplicates(_table(spark, base_dir, "documents"))


def page_archives(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write all pages to WARC archives and list the records read back from them."""
    pages = _table(spark, base_dir, "pages")
    return warc.read_archives(warc.write_archives(pages, warc.archive_root(pages))).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def repeated_document_paragraphs(spark: SparkSession, base_dir: str) -> DataFrame:
    """Paragraphs and passages that repeat an earlier one of the corpus, with where that stands."""
    return paragraphs.repeated_passages(_table(spark, base_dir, "documents"))


def embedding_near_duplicates(spark: SparkSession, base_dir: str) -> DataFrame:
    """Near-duplicate component and number of links of every embedding."""
    return vectors.near_vectors(_table(spark, base_dir, "embeddings"))


def document_quality(spark: SparkSession, base_dir: str) -> DataFrame:
    """Quality score of every document: doc_id, held_out, score, predicted."""
    documents = _table(spark, base_dir, "documents")
    model = quality.train_quality_model(documents, _table(spark, base_dir, "labels"))
    return quality.score_quality(documents.select("doc_id", "text"), model).select("doc_id", "held_out", "score", "predicted")


def repeated_substrings(spark: SparkSession, base_dir: str) -> DataFrame:
    """What every document loses if strings of 50 bytes stay in the first document only."""
    return substrings.drop_repeated_strings(_table(spark, base_dir, "documents")).select(
        "doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def packed_documents(spark: SparkSession, base_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """The pieces of all documents in windows of 1024 tokens, with a checksum of each piece's ids."""
    pieces = packing.pack_documents(_table(spark, base_dir, "documents"), _tokenizer(tokenizer_dir))
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def filter_interactions(spark: SparkSession, base_dir: str) -> DataFrame:
    """What five text filters remove from every source, at every step of every order."""
    return filter_audit.filter_orders(filter_audit.failure_cells(
        _table(spark, base_dir, "documents"), _table(spark, base_dir, "labels")))


def page_main_text(spark: SparkSession, base_dir: str) -> DataFrame:
    """The main text of every page: page_id, url, text and its length."""
    return main_text.extract_main_text(_table(spark, base_dir, "pages"), main_text.train_extractor(spark)).select(
        "page_id", "url", "text", "n_chars")
