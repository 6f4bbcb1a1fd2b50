"""Generic-table jobs: profiles of every dataset whose current snapshot is not a weekly merchant list.

Each job takes ``(spark, folder)`` and returns a DataFrame over the current
generic snapshots, typed by the loader's date and numeric rules.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bridgework.operators import profile
from bridgework.plans.folder import ExportFolder
from bridgework.sources import sinks
from bridgework.sources.snapshots import SNAPSHOT_KEY


def _current(spark: SparkSession, folder: str):
    f = ExportFolder.read(spark, folder)
    return f, f.current_generic_values(), f.current_generic_types()


def numeric_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Mean, minimum, maximum and sum of every numeric column of every generic dataset."""
    _, values, _ = _current(spark, folder)
    return profile.numeric_stats(values)


def numeric_histogram(spark: SparkSession, folder: str) -> DataFrame:
    """Equal-width histogram (3 to 8 bins) of every numeric column of every generic dataset."""
    _, values, _ = _current(spark, folder)
    return profile.numeric_histogram(values)


def top_values(spark: SparkSession, folder: str) -> DataFrame:
    """The eight most frequent values of every non-numeric column of every generic dataset."""
    _, values, _ = _current(spark, folder)
    return profile.top_values(values)


def column_overview(spark: SparkSession, folder: str) -> DataFrame:
    """Overview bars for the first eight columns of every generic dataset."""
    _, values, types = _current(spark, folder)
    return profile.column_overview(values, types)


def schema_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Per column: name, inferred type and the first five distinct values in row order."""
    _, values, types = _current(spark, folder)
    return profile.schema_summary(values, types).select("dataset_id", "col_idx", "name", "type", "samples")


def sanitize_nonfinite(spark: SparkSession, folder: str) -> DataFrame:
    """Numeric cells of every loaded row, with NaN, infinities and unparseable text as null."""
    f, values, types = _current(spark, folder)
    rows = f.generic_rows.join(f.current_generic.select(*SNAPSHOT_KEY), SNAPSHOT_KEY, "left_semi")
    return profile.sanitize_nonfinite(rows, types, values)


def export_records(spark: SparkSession, folder: str) -> DataFrame:
    """Every loaded row of every current generic dataset as a JSON record, also written as JSON Lines."""
    f, values, types = _current(spark, folder)
    rows = f.generic_rows.join(f.current_generic.select(*SNAPSHOT_KEY), SNAPSHOT_KEY, "left_semi")
    recs = profile.records(rows, types, values)
    table = sinks.write_keyed(recs, f.result_path("records_table"), keys=["dataset_id"])
    sinks.export_json_lines(table, f.result_path("records_jsonl"))
    return table


def profile_generic_datasets(spark: SparkSession, folder: str) -> DataFrame:
    """Profile every generic dataset end to end and write its overview, statistics and schema tables.

    Returns one row per dataset: loaded rows, named columns, numeric and date
    columns, and the number of overview widgets.
    """
    f, values, types = _current(spark, folder)
    base = f.result_path("profiles")
    overview = sinks.write_keyed(profile.column_overview(values, types), f"{base}/column_overview", keys=["dataset_id"])
    sinks.write_keyed(profile.numeric_stats(values), f"{base}/numeric_stats", keys=["dataset_id"])
    sinks.write_keyed(profile.numeric_histogram(values), f"{base}/numeric_histogram", keys=["dataset_id"])
    sinks.write_keyed(profile.top_values(values), f"{base}/top_values", keys=["dataset_id"])
    sinks.write_keyed(profile.schema_summary(values, types), f"{base}/schema_summary", keys=["dataset_id"])
    per_type = types.groupBy(*SNAPSHOT_KEY).agg(
        F.count(F.lit(1)).cast("int").alias("columns"),
        F.count_if(F.col("type") == "number").cast("int").alias("numeric_columns"),
        F.count_if(F.col("type") == "date").cast("int").alias("date_columns"),
    )
    widgets = overview.groupBy("dataset_id").agg(F.countDistinct("col_idx").cast("int").alias("widgets"))
    loads = f.generic_loads.select(*SNAPSHOT_KEY, F.col("data_rows").alias("rows"))
    return (
        f.current_generic.select(*SNAPSHOT_KEY)
        .join(loads, SNAPSHOT_KEY, "left")
        .join(per_type, SNAPSHOT_KEY, "left")
        .join(widgets, "dataset_id", "left")
        .select(
            "dataset_id",
            "version",
            F.coalesce("rows", F.lit(0)).cast("long").alias("rows"),
            F.coalesce("columns", F.lit(0)).cast("int").alias("columns"),
            F.coalesce("numeric_columns", F.lit(0)).cast("int").alias("numeric_columns"),
            F.coalesce("date_columns", F.lit(0)).cast("int").alias("date_columns"),
            F.coalesce("widgets", F.lit(0)).cast("int").alias("widgets"),
        )
    )
