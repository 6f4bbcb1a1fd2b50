"""Number rows 1..n per group in a given order without pulling a whole group into one task.

A plain ``row_number()`` over ``partitionBy(dataset)`` sends every row of a
dataset to a single task, which breaks down when one dataset holds a large
share of all rows. Here rows are first cut into fixed-width buckets of the
ordering column; only the per-bucket counts (a tiny table) are ranked per
group, and each row is ranked inside its own bucket.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

BUCKET_WIDTH = 1 << 16


def number_rows(df: DataFrame, keys: list[str], order_col: str, out_col: str, write: Callable[[DataFrame], DataFrame], bucket_width: int = BUCKET_WIDTH) -> DataFrame:
    """Add ``out_col`` = 1-based position of each row within ``keys`` ordered by the integer ``order_col``.

    ``write`` stores the ranked rows and the buckets' counts and returns them as read back.
    """
    inside = Window.partitionBy(*keys, "_bucket").orderBy(order_col)
    ranked = write(df.withColumn("_bucket", F.floor(F.col(order_col) / F.lit(bucket_width))).withColumn("_rank", F.row_number().over(inside)))
    counts = ranked.groupBy(*keys, "_bucket").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.partitionBy(*keys).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = write(counts.select(*keys, "_bucket", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset")))
    return (
        ranked.join(offsets, [*keys, "_bucket"], "inner")
        .withColumn(out_col, (F.col("_offset") + F.col("_rank")).cast("long"))
        .drop("_bucket", "_rank", "_offset")
    )


def rank_rows(df: DataFrame, keys: list[str], order: list[Column], out_col: str, write: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """Add ``out_col`` = 1-based position of each row within ``keys`` in any order that has no ties.

    Rows are sorted into ranges first, so that a large group lies in several
    partitions in order; only the ranges' row counts are added up per group.
    ``write`` stores the ranges and returns them as read back.
    """
    ranges = write(df.repartitionByRange(*keys, *order).withColumn("_range", F.spark_partition_id()))
    counts = ranges.groupBy(*keys, "_range").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.partitionBy(*keys).orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(*keys, "_range", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))
    inside = F.row_number().over(Window.partitionBy(*keys, "_range").orderBy(*order))
    ranked = ranges.withColumn("_rank", inside).join(offsets, [*keys, "_range"])
    return ranked.withColumn(out_col, (F.col("_offset") + F.col("_rank")).cast("int")).drop("_range", "_rank", "_offset")
