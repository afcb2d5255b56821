"""Corpus jobs: each takes ``(spark, tables_dir)`` and returns a DataFrame over the stored documents."""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from soilscreen.llm import (
    bpe,
    contamination,
    lexical_search,
    license_scan,
    line_dedup,
    packing,
    periodic_runs,
    quality_model,
    quality_rules,
    repeated_passages,
    sharding,
    simhash,
    token_counts,
)
from soilscreen.session import checkpoint_root

SHARDS = 40


def _table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def _documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _table(spark, tables_dir, "documents")


def tokenizer_file(name: str) -> str:
    """A vocabulary file in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def document_token_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words and language-model tokens of every document, for budgeting a training run."""
    return token_counts.count_document_tokens(_documents(spark, tables_dir), tokenizer_file("piece_bpe_32k.model"))


def document_licenses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """License phrases and labels of every document, with a confidence."""
    return license_scan.license_summary(license_scan.scan_licenses(_documents(spark, tables_dir)))


def encoded_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Digests of every document's token ids and of the text they decode to."""
    found = bpe.encode_documents(_documents(spark, tables_dir), tokenizer_file("word_bpe_49k.json"))
    return found.select(
        "doc_id",
        (F.octet_length("tokens") / 4).cast("long").alias("n_tokens"),
        F.sha2("tokens", 256).alias("ids_sha256"),
        F.sha2("decoded_text", 256).alias("decoded_sha256"),
    )


def simhash_near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with its fingerprint (16 hex digits) and the smallest id of its near-duplicate group."""
    found = simhash.near_duplicates(_documents(spark, tables_dir), shingle=4, max_bits=4)
    return found.select("doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id")


def documents_without_repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document, how many words an earlier document already has in runs of 13 or more, and a digest of the rest."""
    found = repeated_passages.remove_repeated_passages(_documents(spark, tables_dir), window=13)
    return found.select("doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))


def documents_without_repeated_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document without the lines that stood earlier in the corpus."""
    return line_dedup.delete_repeated_lines(_documents(spark, tables_dir))


def contaminated_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents that contain a benchmark item, with the item and the share of it they hold."""
    return contamination.find_contamination(_documents(spark, tables_dir), _table(spark, tables_dir, "benchmark"))


def document_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents in 40 shards of nearly equal bytes, each numbered within its shard.

    The map from slots to shards is kept for each folder of tables, so a later run edits it and moves few documents.
    """
    folder = hashlib.sha256(tables_dir.rstrip("/").encode()).hexdigest()[:16]
    found = sharding.assign_shards(_documents(spark, tables_dir), f"{checkpoint_root(spark)}/shard-maps/{folder}", SHARDS)
    return found.select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("bytes").alias("law"),
        "shard",
        F.col("position").alias("slot"),
        F.lit(None).cast("int").alias("grown_shard"),
        "virtual_slot",
    )


def document_quality_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts and the verdict of the quality rules for every document."""
    return quality_rules.rate_documents(_documents(spark, tables_dir))


def document_quality_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality score of every document; a third of the labels is held out to test the model."""
    held_out = F.pmod(F.crc32(F.col("doc_id").cast("string")), F.lit(3)) == 1
    known = _table(spark, tables_dir, "labels").where(~held_out)
    found = quality_model.score_quality(_documents(spark, tables_dir), known)
    return found.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def ranked_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten documents that match each benchmark item's words best."""
    return lexical_search.search(_documents(spark, tables_dir), _table(spark, tables_dir, "benchmark"), k=10)


def periodic_run_summary(docs: DataFrame) -> DataFrame:
    """Per document: how many stretches repeat themselves, the longest one, and digests of all runs and of the text without them."""
    found = periodic_runs.collapse_runs(docs)
    longest = F.array_max(F.transform("runs", lambda r: F.struct(r.length, (-r.start).alias("start"), (-r.period).alias("period"))))
    lines = F.transform("runs", lambda r: F.concat_ws(",", r.start, r.length, r.period))
    listed = F.concat(F.array_join(lines, "\n"), F.when(F.size("runs") > 0, "\n").otherwise(""))
    return found.withColumn("_longest", longest).select(
        "doc_id",
        F.size("runs").cast("long").alias("n_runs"),
        (-F.col("_longest.start")).alias("start"),
        F.col("_longest.length").alias("length"),
        (-F.col("_longest.period")).alias("period"),
        F.floor(1000 * F.col("_longest.length") / -F.col("_longest.period")).alias("exponent_milli"),
        F.sha2(listed, 256).alias("runs_sha256"),
        F.sha2("collapsed_text", 256).alias("collapsed_sha256"),
    )


def packed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents cut and packed into training sequences of at most 2048 tokens: one row per piece, with its place."""
    found = packing.pack_documents(_documents(spark, tables_dir), tokenizer_file("byte_bpe_50k.json"))
    return found.select(
        "doc_id",
        "start",
        (F.octet_length("tokens") / 4).cast("long").alias("length"),
        F.crc32("tokens").alias("ids_crc32"),
        "doc_tokens",
        "sequence_id",
        "offset",
    )
