"""Ad-hoc analysis: run a caller's own SQL or DataFrame function against the loaded tables.

The tables are exposed as DataFrames (and, for SQL, as named parameters):

- ``ledger``: the long weekly ledger of every dataset's current snapshot
  (one row per line and week);
- ``lines``: the same ledger, one row per line with the week amounts in a map;
- ``cells``: every present cell of every current generic table, typed;
- any generic dataset the caller names, pivoted to its own columns (``generic_table``).

SQL runs on the cluster like any other job; it is meant for trusted callers,
as Spark SQL is not a sandbox.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bridgework.functions.records import json_records
from bridgework.operators import ledger
from bridgework.plans.folder import ExportFolder

DEFAULT_SQL = """
SELECT dataset_id, team, week, SUM(amount) AS revenue, COUNT(DISTINCT merchant) AS merchants
FROM {ledger}
GROUP BY dataset_id, team, week
"""


def tables(f: ExportFolder) -> dict[str, DataFrame]:
    return {
        "ledger": ledger.ledger_long(f.lines),
        "lines": f.lines,
        "cells": f.current_generic_values(),
    }


def generic_table(f: ExportFolder, dataset_id: str) -> DataFrame:
    """One current generic dataset pivoted to a wide table with its own column names and types.

    Only that dataset's column list (metadata) is read on the driver; the rows
    are pivoted by Spark.
    """
    types = f.current_generic_types().where(F.col("dataset_id") == dataset_id)
    cols = [(r["col_idx"], r["name"], r["type"]) for r in types.select("col_idx", "name", "type").orderBy("col_idx").collect()]
    values = f.current_generic_values().where(F.col("dataset_id") == dataset_id)
    rows = f.generic_rows.join(types.select("dataset_id", "version").distinct(), ["dataset_id", "version"], "left_semi").select("row_no")
    value = F.when(F.col("type") == "number", F.col("num").cast("string")).otherwise(F.col("txt"))
    wide = values.groupBy("row_no").pivot("col_idx", [c for c, _, _ in cols]).agg(F.first(value))
    out = rows.join(wide, "row_no", "left")
    select = [F.col("row_no")]
    for c, name, typ in cols:
        col = F.col(f"`{c}`")
        select.append(col.cast({"number": "double", "date": "date"}.get(typ, "string")).alias(name))
    return out.select(*select)


def run_sql(spark: SparkSession, folder: str, sql: str, **datasets: str) -> DataFrame:
    """Run ``sql`` with ``{ledger}``, ``{lines}`` and ``{cells}`` bound.

    Every further argument binds one generic dataset, as a table with its own columns and
    types: ``payments="pay-2025"`` makes it ``{payments}``.
    """
    f = ExportFolder.read(spark, folder)
    return spark.sql(sql, **tables(f), **{name: generic_table(f, dataset_id) for name, dataset_id in datasets.items()})


def run_function(spark: SparkSession, folder: str, fn: Callable[[dict[str, DataFrame]], DataFrame]) -> DataFrame:
    """Apply a caller's DataFrame function to the loaded tables."""
    return fn(tables(ExportFolder.read(spark, folder)))


def adhoc_query(spark: SparkSession, folder: str) -> DataFrame:
    """A caller-style SQL question over the current ledgers: revenue and merchants by team and week."""
    return run_sql(spark, folder, DEFAULT_SQL)


def adhoc_records(spark: SparkSession, folder: str) -> DataFrame:
    """The same question's answer as JSON records, ready for a caller that draws it."""
    return json_records(run_sql(spark, folder, DEFAULT_SQL))
