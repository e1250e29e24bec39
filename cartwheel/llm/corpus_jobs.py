"""Corpus jobs over a folder of tables: ``(spark, tables_dir) -> DataFrame``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartwheel.llm import (alignment, compression_quality, contamination, html_content, licenses, near_duplicates, packing, privacy,
                           secrets, toxicity, warc)
from cartwheel.runtime import checkpoint_root
from cartwheel.sources.tables import read_named


def near_duplicate_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The group of near copies that each document belongs to, and the one to keep."""
    return near_duplicates.near_duplicate_groups(read_named(spark, tables_dir, "documents"))


def _held_out():
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of every document; a quarter of the labels is held out for measuring."""
    labels = read_named(spark, tables_dir, "labels").where(~_held_out())
    scored = toxicity.toxicity_scores(read_named(spark, tables_dir, "documents"), labels)
    return scored.select("doc_id", _held_out().alias("held_out"), "score", "predicted")


def credential_spans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Places of credentials in every document."""
    found = secrets.find_secrets(read_named(spark, tables_dir, "documents"))
    return found.select("doc_id", "n_assign", "n_access", "n_hex", "base_sha256", "spans")


def packed_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents as pieces of token sequences."""
    pieces = packing.pack_documents(read_named(spark, tables_dir, "documents"))
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Benchmark items that stand inside documents."""
    return contamination.contaminated_documents(read_named(spark, tables_dir, "documents"), read_named(spark, tables_dir, "benchmark"))


def archived_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every page written to a web archive and read back from it."""
    folder = warc.archive_folder(spark, checkpoint_root(spark))
    archives = warc.write_archives(read_named(spark, tables_dir, "pages"), folder)
    chunks = warc.read_archives(archives, folder, keep_data=False).where("last")
    return chunks.select("page_id", "payload_bytes", F.col("digest").alias("payload_digest"), "record_type", "refers_to")


def text_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Word and compression statistics of every document, and whether it passes."""
    return compression_quality.text_quality(read_named(spark, tables_dir, "documents")).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "ratio", "bad_chunks")


def licence_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Licences named or quoted in every document."""
    return licenses.find_licences(read_named(spark, tables_dir, "documents"))


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main text of every web page."""
    texts = html_content.extract_main_text(read_named(spark, tables_dir, "pages"))
    return texts.withColumn("n_chars", F.length("text").cast("bigint"))


def personal_data_spans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Places of personal data, and of terms that reveal it, in every document."""
    found = privacy.find_personal_data(read_named(spark, tables_dir, "documents"))
    return found.select("doc_id", "n_email", "n_ip", "n_card", "n_phone", "base_sha256", "spans")


def aligned_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How the tokens of two vocabularies line up in every document."""
    found = alignment.align_tokenizers(read_named(spark, tables_dir, "documents"))
    return found.select("doc_id", "n_a", "n_b", "n_groups", F.col("n_groups").alias("n_links"), "n_best", "count_sum", "groups_sha256")
