"""Explicit schemas of the raw input tables and a reader that applies them.

Every table lives in a data folder as ``<name>.parquet``. Reading with a declared schema
avoids inference and keeps column pruning and filter pushdown working at the parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

TEXT_FILES = T.StructType([
    T.StructField("file_name", T.StringType()),
    T.StructField("collection", T.StringType()),
    T.StructField("modified_at", T.TimestampType()),
])

TEXT_LINES = T.StructType([
    T.StructField("line_id", T.LongType()),
    T.StructField("file_name", T.StringType()),
    T.StructField("line_no", T.LongType()),
    T.StructField("line", T.StringType()),
    T.StructField("written_at", T.TimestampType()),
    T.StructField("arrived_at", T.TimestampType()),
])

TERM_COUNT_LINES = T.StructType([
    T.StructField("file_name", T.StringType()),
    T.StructField("line_no", T.LongType()),
    T.StructField("record", T.StringType()),
])

CSV_LINES = T.StructType([
    T.StructField("file_name", T.StringType()),
    T.StructField("line_no", T.LongType()),
    T.StructField("line", T.StringType()),
])

SCHEMAS = {
    "text_files": TEXT_FILES,
    "text_lines": TEXT_LINES,
    "term_count_lines": TERM_COUNT_LINES,
    "house_lines": CSV_LINES,
    "people_lines": CSV_LINES,
}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read table ``name`` from ``data_dir`` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))
