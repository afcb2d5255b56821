"""CSV at the edges: write reports, re-read them, load typed CSV files.

Spark's CSV defaults trim white space and escape quotes with a backslash;
these helpers use the RFC 4180 dialect instead (quotes doubled, white space
kept) and keep a null apart from an empty text: a null is written as an empty
unquoted field, '' as ``""``, and the reader maps only the unquoted empty
field back to null.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

# Written only for a null field when reading; never appears in real text, so
# an unquoted empty field (null) and a quoted empty field ('') stay apart.
_READ_NULL_SENTINEL = "\u0000"

WRITE_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "nullValue": "",
    "emptyValue": '""',
    # All the digits that a timestamp column holds.
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
}

READ_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "nullValue": _READ_NULL_SENTINEL,
    "emptyValue": "",
    # Quoted values may hold line breaks.
    "multiLine": "true",
}


def sink_csv(df: DataFrame, path: str, sort_by: list[str] | None = None) -> None:
    """Write ``df`` as a folder of CSV parts with a header, replacing ``path``.

    ``sort_by`` orders rows within and across the part files (a range-
    partitioned sort, not a single task).
    """
    out = df.orderBy(*sort_by) if sort_by else df
    out.write.mode("overwrite").options(**WRITE_OPTIONS).csv(path)


def read_csv(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read a CSV folder written by :func:`sink_csv` back with its declared schema."""
    return spark.read.schema(schema).options(**READ_OPTIONS).csv(path)


def scan_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read an ad hoc CSV with a header row, inferring column types.

    Inference reads the data an extra time; use :func:`read_csv` with a
    declared schema for production loads.
    """
    return spark.read.options(**READ_OPTIONS).option("inferSchema", "true").csv(path)


def load_csv_typed(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read a CSV file into a declared schema; a row that does not fit fails the read.

    ``FAILFAST`` only raises when rows are actually parsed, so callers must
    materialise the result (write it to a staging table) before appending.
    """
    return spark.read.schema(schema).options(**READ_OPTIONS).option("mode", "FAILFAST").csv(path)
