"""Raw CSV files whose fields may hold anything: line breaks, commas, quotes, separators of other scripts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from bridgework.functions.text import csv_value


def read_csv_records(spark: SparkSession, path: str, schema: T.StructType | str) -> DataFrame:
    """The records of all CSV files under a path, which have the schema's columns in a header.

    A field in double quotes is taken as it is, line breaks included, with doubled
    quotes undone. An empty field, quoted or not, and a missing-value word are null. A
    file is read as a stream by one task, so memory grows with the longest record and not
    with the file; a value that does not fit its column's type is an error.
    """
    kinds = T.StructType.fromDDL(schema) if isinstance(schema, str) else schema
    texts = T.StructType([T.StructField(f.name, T.StringType()) for f in kinds])
    options = dict(header=True, multiLine=True, quote='"', escape='"', ignoreLeadingWhiteSpace=False, ignoreTrailingWhiteSpace=False, maxCharsPerColumn=-1, mode="FAILFAST")
    raw = spark.read.schema(texts).options(**options).csv(path)
    return raw.select(*(csv_value(F.col(f.name)).cast(f.dataType).alias(f.name) for f in kinds))
