"""Declared schemas and readers for the input tables.

The inputs are read with explicit schemas so that a malformed file fails the
read instead of silently changing column types.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

EXPORT_FILES = T.StructType(
    [
        T.StructField("dataset_id", T.StringType()),
        T.StructField("version", T.LongType()),
        T.StructField("file_name", T.StringType()),
        T.StructField("path", T.StringType()),
        T.StructField("arrived_at", T.TimestampType()),
        T.StructField("byte_size", T.LongType()),
        T.StructField("source", T.StringType()),
    ]
)

SHEET_CELLS = T.StructType(
    [
        T.StructField("dataset_id", T.StringType()),
        T.StructField("version", T.LongType()),
        T.StructField("sheet_idx", T.IntegerType()),
        T.StructField("sheet_name", T.StringType()),
        T.StructField("sheet_rows", T.IntegerType()),
        T.StructField("sheet_cols", T.IntegerType()),
        T.StructField("row_idx", T.IntegerType()),
        T.StructField("col_idx", T.IntegerType()),
        T.StructField("kind", T.StringType()),
        T.StructField("text", T.StringType()),
    ]
)

CSV_LINES = T.StructType(
    [
        T.StructField("dataset_id", T.StringType()),
        T.StructField("version", T.LongType()),
        T.StructField("line_no", T.IntegerType()),
        T.StructField("line", T.StringType()),
    ]
)

FILTER_ASKS = T.StructType(
    [
        T.StructField("request_id", T.LongType()),
        T.StructField("dataset_id", T.StringType()),
        T.StructField("asked_at", T.TimestampType()),
        T.StructField("payload", T.StringType()),
    ]
)

SCHEMAS = {
    "export_files": EXPORT_FILES,
    "sheet_cells": SHEET_CELLS,
    "csv_lines": CSV_LINES,
    "filter_asks": FILTER_ASKS,
}


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one input table of ``folder`` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(folder, name))
