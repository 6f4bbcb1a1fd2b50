"""Intermediate tables of one job run, in the work folder that all executors share."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from bridgework.session import work_path


class Scratch:
    """Writes tables under a folder of its own, which cuts their lineage: a lost executor costs only its own tasks."""

    def __init__(self, spark: SparkSession):
        self.spark = spark
        self.folder = work_path(spark, "llm", uuid.uuid4().hex)
        self.written: list[tuple[DataFrame, str]] = []

    def keep(self, table: DataFrame) -> DataFrame:
        """Write a table and return it as read back."""
        path = f"{self.folder}/{len(self.written)}"
        table.write.parquet(path)
        kept = self.spark.read.schema(table.schema).parquet(path)
        self.written.append((kept, path))
        return kept

    def drop(self, table: DataFrame) -> None:
        """Delete a table that ``keep`` returned and nothing reads any more."""
        path = self.spark._jvm.org.apache.hadoop.fs.Path(next(p for t, p in self.written if t is table))
        path.getFileSystem(self.spark._jsc.hadoopConfiguration()).delete(path, True)
