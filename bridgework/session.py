"""Session helpers: the shared work folder and local-mode defaults.

Written tables and stream state lie in the folder the session names in
``spark.checkpoint.dir``, under the same paths in every application, so a stream
continues after a restart. Without that setting they lie in the warehouse folder.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

LOCAL_DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def work_path(spark: SparkSession, *parts: str) -> str:
    """A path under the session's shared work folder."""
    base = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir() or spark.conf.get("spark.sql.warehouse.dir")
    return "/".join([base.rstrip("/"), "bridgework", *parts])


def local_session(app: str = "bridgework", cores: int = 8, memory: str = "8g") -> SparkSession:
    """A local session with the defaults the library is tuned for (tests and command line use)."""
    b = SparkSession.builder.master(f"local[{cores}]").appName(app)
    for k, v in LOCAL_DEFAULTS.items():
        b = b.config(k, v)
    b = b.config("spark.sql.shuffle.partitions", str(cores)).config("spark.driver.memory", memory)
    spark = b.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark
