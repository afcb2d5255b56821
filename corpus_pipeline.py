"""Turn the stored documents into token ids ready for training.

Each stage takes ``(spark, docs, tables_dir)`` and works on all rows that the stage
before it kept.  All but the last return the columns of ``documents``.  An empty table
passes through every stage as an empty table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from soilscreen.llm import bpe, contamination, line_dedup, quality_rules, simhash
from soilscreen.llm.queries import tokenizer_file
from soilscreen.plans.lineage import materialize


def drop_low_quality(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep the documents that pass the counting rules and consist mostly of content lines.

    Null, empty and very short texts go.  Repeated rows are judged alike.
    """
    return quality_rules.keep_good_documents(docs)


def delete_repeated_lines(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Delete passages of lines that stood earlier, and documents that are left with too few words to pass the rules.

    ``n_chars`` becomes the length of what is left.  Null and empty texts go.  Rows equal in ``doc_id`` and text
    keep the same text.
    """
    left = line_dedup.delete_repeated_lines(docs)
    long_enough = F.regexp_count("text", F.lit("[^ \\t\\n\\x0B\\f\\r]+")) >= quality_rules.MIN_WORDS
    return left.where(long_enough).withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep the document with the smallest id of every near-duplicate group.

    Rows that share a ``doc_id`` count as one document; a row without one stays.  All texts
    without words, null ones too, are one group.
    """
    groups = simhash.near_duplicates(docs, shingle=4, max_bits=4)
    return docs.join(groups.where("doc_id <> component_id").select("doc_id"), "doc_id", "left_anti").select(docs.columns)


def drop_benchmark_documents(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that contain an item of the benchmark.  Null and empty texts contain none, so they stay."""
    return contamination.drop_contaminated(docs, spark.read.parquet(f"{tables_dir}/benchmark.parquet"))


def encode(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Token ids of every remaining document, their number, and the text they decode to.

    Null and empty texts have no tokens.
    """
    found = bpe.encode_documents(docs, tokenizer_file("word_bpe_49k.json"))
    return found.select("doc_id", (F.octet_length("tokens") / 4).cast("long").alias("n_tokens"), "tokens", "decoded_text")


STAGES = [
    ("quality rules", drop_low_quality),
    ("line dedup", delete_repeated_lines),
    ("near duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_benchmark_documents),
    ("encoding", encode),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to ``documents``, writing each one's result before the next reads it."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, tables_dir), name.replace(" ", "-"))
    return docs
