"""Jobs over a folder of raw orders."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from bridgework.operators.orders import region_bridge


def orders_bridge(spark: SparkSession, folder: str) -> DataFrame:
    """Revenue bridge of every sales region from each calendar quarter to the next."""
    return region_bridge(*(spark.read.parquet(f"{folder}/{name}.parquet") for name in ("orders", "customer", "nation", "region")))
