"""Declared schemas of the stored tables and readers for them.

The stored layout follows the table definitions of the screening database:
``guidelines`` (limits), ``samples`` (field samples, duplicates, blanks),
``results`` (one lab measurement each), plus the two raw inputs
``guideline_cells`` (limit-table cells from PDF extraction) and
``result_uploads`` (lines of lab CSV deliveries).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

GUIDELINES_SCHEMA = T.StructType(
    [
        T.StructField("guideline_id", T.LongType()),
        T.StructField("parameter", T.StringType()),
        T.StructField("soil_type", T.StringType()),
        T.StructField("land_use", T.StringType()),
        T.StructField("guideline_value", T.StringType()),
        T.StructField("units", T.StringType()),
        T.StructField("notes", T.StringType()),
    ]
)

SAMPLES_SCHEMA = T.StructType(
    [
        T.StructField("sample_id", T.LongType()),
        T.StructField("sample_name", T.StringType()),
        T.StructField("sample_type", T.StringType()),
        T.StructField("original_sample_id", T.LongType()),
        T.StructField("depth_m", T.DoubleType()),
        T.StructField("location", T.StringType()),
        T.StructField("land_use", T.StringType()),
        T.StructField("collection_date", T.TimestampNTZType()),
    ]
)

RESULTS_SCHEMA = T.StructType(
    [
        T.StructField("result_id", T.LongType()),
        T.StructField("sample_id", T.LongType()),
        T.StructField("parameter", T.StringType()),
        T.StructField("concentration_value", T.DoubleType()),
        T.StructField("detection_limit", T.DoubleType()),
        T.StructField("soil_type", T.StringType()),
        T.StructField("units", T.StringType()),
    ]
)

GUIDELINE_CELLS_SCHEMA = T.StructType(
    [
        T.StructField("table_id", T.LongType()),
        T.StructField("page", T.IntegerType()),
        T.StructField("row_idx", T.IntegerType()),
        T.StructField("c0", T.StringType()),
        T.StructField("c1", T.StringType()),
        T.StructField("c2", T.StringType()),
        T.StructField("c3", T.StringType()),
    ]
)

RESULT_UPLOADS_SCHEMA = T.StructType(
    [
        T.StructField("file_name", T.StringType()),
        T.StructField("line_no", T.IntegerType()),
        T.StructField("line", T.StringType()),
        T.StructField("received_at", T.TimestampNTZType()),
    ]
)

SCHEMAS = {
    "guidelines": GUIDELINES_SCHEMA,
    "samples": SAMPLES_SCHEMA,
    "results": RESULTS_SCHEMA,
    "guideline_cells": GUIDELINE_CELLS_SCHEMA,
    "result_uploads": RESULT_UPLOADS_SCHEMA,
}

# Declared maximum text lengths (VARCHAR(n)) per table and column.
MAX_LENGTHS = {
    "samples": {"sample_name": 255, "sample_type": 50, "location": 255, "land_use": 50},
    "results": {"parameter": 255, "soil_type": 50, "units": 50},
    "guidelines": {"parameter": 255, "soil_type": 50, "land_use": 50, "units": 50},
}

# Columns that must not be null per table.
NOT_NULL = {
    "samples": ["sample_id", "sample_name"],
    "results": ["result_id", "sample_id", "parameter"],
    "guidelines": ["guideline_id", "parameter"],
}

PRIMARY_KEYS = {
    "samples": ["sample_id"],
    "results": ["result_id", "sample_id"],
    "guidelines": ["guideline_id"],
}

# Column defaults of the table definitions.
DEFAULTS = {"samples": {"sample_type": "regular"}}


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def is_folder(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` is a folder (of Parquet files, as Spark writes a table) and not a single file."""
    target = spark._jvm.org.apache.hadoop.fs.Path(path)
    return target.getFileSystem(spark._jsc.hadoopConfiguration()).getFileStatus(target).isDirectory()


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one stored Parquet table and project it onto its declared columns.

    Only the declared columns are selected, so later projections prune the
    Parquet scan further (``ReadSchema`` holds just what a job uses).
    """
    df = spark.read.parquet(table_path(tables_dir, name))
    schema = SCHEMAS.get(name)
    if schema is not None:
        df = df.select(*[df[f.name].cast(f.dataType).alias(f.name) for f in schema.fields])
    return df


def read_screening_tables(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    """(results, samples, guidelines), read whole."""
    return (
        read_table(spark, tables_dir, "results"),
        read_table(spark, tables_dir, "samples"),
        read_table(spark, tables_dir, "guidelines"),
    )
