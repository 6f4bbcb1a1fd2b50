"""Writers for result tables: keyed Parquet tables, detail exports and JSON Lines records.

Tables are partitioned by their key (dataset and version) and written with
dynamic partition overwrite, so a rerun or a replayed micro-batch replaces
exactly the keys it produced and never duplicates a snapshot.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bridgework.sources.snapshots import SNAPSHOT_KEY


def gathered(df: DataFrame, keys: list[str] | None = None) -> DataFrame:
    """Rows with the same keys together in one task, or in several where they are many."""
    return df.hint("rebalance", *(keys or SNAPSHOT_KEY))


def write_keyed(df: DataFrame, path: str, keys: list[str] | None = None, fmt: str = "parquet", placed: bool = False) -> DataFrame:
    """Write ``df`` partitioned by ``keys`` (replacing only those keys) and return the table read back.

    Rows are gathered by their keys first, so that the number of files follows the
    number of keys and rows instead of keys times tasks. Rows that the caller has
    ``placed`` are written as they lie.
    """
    keys = list(keys or SNAPSHOT_KEY)
    (
        (df if placed else gathered(df, keys)).write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*keys)
        .format(fmt)
        .save(path)
    )
    return read_keyed(df.sparkSession, path, df.schema, fmt)


def exists(spark: SparkSession, path: str) -> bool:
    """Whether a path exists; storage errors are raised, not taken for an answer."""
    at = spark._jvm.org.apache.hadoop.fs.Path(path)
    return at.getFileSystem(spark._jsc.hadoopConfiguration()).exists(at)


def publish(spark: SparkSession, base: str, run: str) -> None:
    """Make the tables of one run under ``base`` the current ones, all at once, by writing its name last."""
    at = spark._jvm.org.apache.hadoop.fs.Path(f"{base}/CURRENT")
    out = at.getFileSystem(spark._jsc.hadoopConfiguration()).create(at, True)
    out.write(bytearray(run.encode()))
    out.close()


def published(spark: SparkSession, base: str, table: str) -> str:
    """The path of a table of the run that is current under ``base``."""
    run = spark.read.text(f"{base}/CURRENT").first()[0]
    return f"{base}/{run}/{table}"


def read_keyed(spark, path: str, schema, fmt: str = "parquet") -> DataFrame:
    """Read a keyed table back with its declared schema and column order."""
    reader = spark.read.schema(schema).format(fmt)
    if fmt == "csv":
        reader = reader.option("header", "true")
    return reader.load(path).select(*[F.col(f.name) for f in schema.fields])


def export_detail(detail: DataFrame, path: str, fmt: str = "parquet") -> DataFrame:
    """Write each dataset's detail rows to a folder named by its weeks and metric; return what was written."""
    return write_keyed(detail, path, keys=["dataset_id", "file_label"], fmt=fmt)


def export_json_lines(records: DataFrame, path: str) -> None:
    """Write each dataset's JSON records as JSON Lines files, in row order.

    Rows are range-partitioned on (dataset, row number) so a large dataset is
    written by many tasks, each producing one ordered file.
    """
    (
        records.repartitionByRange("dataset_id", "row_no")
        .sortWithinPartitions("dataset_id", "row_no")
        .select("dataset_id", "record")
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("dataset_id")
        .text(path)
    )
