"""Loading jobs over an export folder: routing, sheet discovery, classification, ledgers and the catalog.

Each job takes ``(spark, folder)`` and returns a DataFrame; the ones whose
product is a table (ledgers, catalog, quarantine) also write it under the
session's shared work folder, keyed by dataset and version, and return what
was written.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bridgework.operators import generic as gen
from bridgework.operators import ledger
from bridgework.plans.folder import ExportFolder, first_arrivals
from bridgework.sources import sinks
from bridgework.sources import snapshots as snap
from bridgework.sources.snapshots import SNAPSHOT_KEY


def _folder(spark: SparkSession, folder: str) -> ExportFolder:
    return ExportFolder.read(spark, folder)


def scan_auto(spark: SparkSession, folder: str) -> DataFrame:
    """Every listed snapshot routed to the CSV or workbook reader by its file name."""
    return _folder(spark, folder).snapshots


def scan_workbooks(spark: SparkSession, folder: str) -> DataFrame:
    """Typed cells of every listed workbook snapshot, unchanged."""
    return _folder(spark, folder).wb_cells


def scan_csv(spark: SparkSession, folder: str) -> DataFrame:
    """CSV export lines parsed into positional fields under their header names."""
    f = _folder(spark, folder)
    return snap.scan_csv(f.csv_parsed, f.csv_files)


def detect_weekly_header(spark: SparkSession, folder: str) -> DataFrame:
    """Per workbook sheet, the header row of a weekly merchant list within the first five rows."""
    return _folder(spark, folder).weekly_headers


def sheet_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Team spread, merchant-name uniqueness and size of every candidate weekly sheet."""
    return _folder(spark, folder).quality


def pick_master_sheet(spark: SparkSession, folder: str) -> DataFrame:
    """The master weekly sheet of every workbook snapshot with a weekly-looking sheet."""
    return _folder(spark, folder).masters


def detect_week_columns(spark: SparkSession, folder: str) -> DataFrame:
    """Week headers and their columns of every workbook master sheet and CSV header."""
    return _folder(spark, folder).week_columns


def map_field_columns(spark: SparkSession, folder: str) -> DataFrame:
    """Non-week headers mapped to the twelve ledger fields."""
    return _folder(spark, folder).field_columns


def classify_dataset(spark: SparkSession, folder: str) -> DataFrame:
    """Every snapshot labelled revenue_bridge, generic or error."""
    return _folder(spark, folder).classification


def _ledger(spark: SparkSession, folder: str, fmt: str) -> DataFrame:
    f = _folder(spark, folder)
    targets = f.snapshots.where(F.col("format") == fmt).select(*SNAPSHOT_KEY)
    lines = sinks.gathered(f.all_lines.join(targets, SNAPSHOT_KEY, "left_semi"))
    return sinks.write_keyed(ledger.ledger_long(lines), f.result_path("ledger", fmt), placed=True)


def ledger_from_workbook(spark: SparkSession, folder: str) -> DataFrame:
    """Clean weekly ledger (one row per line and week) of every weekly workbook snapshot, written by dataset and version."""
    return _ledger(spark, folder, "workbook")


def ledger_from_table(spark: SparkSession, folder: str) -> DataFrame:
    """Clean weekly ledger of every weekly CSV snapshot, written by dataset and version."""
    return _ledger(spark, folder, "csv")


def drop_unnamed_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Master-sheet lines of weekly workbooks that loading drops, with the reason, kept in a quarantine table."""
    f = _folder(spark, folder)
    weekly = f.weekly_meta.select(*SNAPSHOT_KEY)
    masters = f.masters.join(weekly, SNAPSHOT_KEY, "left_semi")
    dropped = ledger.drop_unnamed_rows(f.all_raw_lines, masters, f.sheets)
    return sinks.write_keyed(dropped, f.result_path("dropped_lines"))


def coerce_measures(spark: SparkSession, folder: str) -> DataFrame:
    """Every raw week amount and measure cell of kept weekly lines, as a number (0 when unusable)."""
    f = _folder(spark, folder)
    return ledger.coerce_measures_table(f.all_raw_lines, f.weekly_meta)


def load_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Per column of every weekly export: lines with nothing there, and lines whose value silently counts as 0."""
    f = _folder(spark, folder)
    return ledger.load_quality(f.all_raw_lines, f.weekly_meta)


def fill_labels(spark: SparkSession, folder: str) -> DataFrame:
    """The nine text fields of kept weekly lines, trimmed, with 'Unknown' for blanks."""
    f = _folder(spark, folder)
    return ledger.fill_labels_table(f.all_raw_lines, f.weekly_meta)


def canonical_case(spark: SparkSession, folder: str) -> DataFrame:
    """Every spelling of the case-merged labels with its first-seen spelling, per snapshot and field."""
    f = _folder(spark, folder)
    return ledger.canonical_case(ledger.clean_lines(f.all_raw_lines, f.weekly_meta))


def pick_largest_sheet(spark: SparkSession, folder: str) -> DataFrame:
    """The sheet with the greatest used extent of every generic workbook snapshot."""
    f = _folder(spark, folder)
    return f.largest_sheets.select(*SNAPSHOT_KEY, "sheet_idx", "sheet_name", "sheet_rows")


def guess_header_row(spark: SparkSession, folder: str) -> DataFrame:
    """The guessed header row of every generic workbook sheet."""
    f = _folder(spark, folder)
    return f.generic_header_rows.select(*SNAPSHOT_KEY, "sheet_idx", "header_row", "score")


def dedupe_headers(spark: SparkSession, folder: str) -> DataFrame:
    """A usable, distinct name for every column of every generic workbook sheet."""
    f = _folder(spark, folder)
    return gen.dedupe_headers(f.top_cells, f.generic_header_rows)


def drop_empty_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Data rows each generic snapshot keeps after dropping empty rows."""
    f = _folder(spark, folder)
    return f.generic_loads.select(*SNAPSHOT_KEY, "data_rows", "error")


def infer_date_columns(spark: SparkSession, folder: str) -> DataFrame:
    """Generic workbook columns whose values are all dates, with the first value as yyyy-MM-dd."""
    f = _folder(spark, folder)
    types = f.column_types.join(f.generic_loads.where(F.col("format") == "workbook").select(*SNAPSHOT_KEY), SNAPSHOT_KEY, "left_semi")
    firsts = (
        f.generic_values.where(F.col("kind") == "date")
        .groupBy(*SNAPSHOT_KEY, "col_idx")
        .agg(F.min_by(F.substring("text", 1, 10), F.col("row_no")).alias("first_date"))
    )
    return types.join(firsts, [*SNAPSHOT_KEY, "col_idx"], "left").select(
        *SNAPSHOT_KEY, "col_idx", "name", "is_date", F.when(F.col("is_date"), F.col("first_date")).alias("first_value")
    )


def infer_numeric_columns(spark: SparkSession, folder: str) -> DataFrame:
    """Per generic column: loaded rows, values that parse as numbers, and the numeric decision."""
    f = _folder(spark, folder)
    return f.column_types.select(*SNAPSHOT_KEY, "col_idx", "name", "rows", "parsed", "numeric")


def load_export_folder(spark: SparkSession, folder: str) -> DataFrame:
    """Load every listed export into ledgers or generic tables and return the catalog (one row per snapshot).

    Writes, under the shared work folder and keyed by dataset and version: the
    clean ledgers, the generic tables (cells with column names and types), the
    quarantine of unreadable files and dropped lines, and the catalog itself.
    Reruns overwrite the same keys, so no snapshot is ever duplicated.
    """
    f = _folder(spark, folder)
    base = f.result_path("export_folder")
    sinks.write_keyed(ledger.ledger_long(sinks.gathered(f.all_lines)), f"{base}/ledger", placed=True)
    sinks.write_keyed(f.typed_values, f"{base}/generic_values")
    sinks.write_keyed(f.column_types, f"{base}/generic_columns")
    weekly = f.weekly_meta.select(*SNAPSHOT_KEY)
    masters = f.masters.join(weekly, SNAPSHOT_KEY, "left_semi")
    sinks.write_keyed(ledger.drop_unnamed_rows(f.all_raw_lines, masters, f.sheets), f"{base}/quarantine_lines")
    sinks.write_keyed(f.catalog.where(F.col("kind") == "error").select(*SNAPSHOT_KEY, "format", "error"), f"{base}/quarantine_files")
    return sinks.write_keyed(f.catalog, f"{base}/catalog")


def dataset_summary(spark: SparkSession, folder: str) -> DataFrame:
    """One summary row per dataset's current snapshot, written as the summary table."""
    f = _folder(spark, folder)
    out = summary_rows(f, f.current.select(*SNAPSHOT_KEY))
    return sinks.write_keyed(out, f.result_path("dataset_summary"), keys=["dataset_id"])


def summary_rows(f: ExportFolder, targets: DataFrame) -> DataFrame:
    """Summary rows of the given snapshots: kind, sheet, rows, source, refresh time, weeks, flags, columns."""
    cat = f.catalog.join(targets, SNAPSHOT_KEY, "inner")
    cols = f.generic_columns.groupBy(*SNAPSHOT_KEY).agg(F.array_sort(F.collect_list(F.struct("col_idx", "name"))).alias("_c"))
    arr = first_arrivals(f.export_files)
    paths = f.snapshots.select(*SNAPSHOT_KEY, "path")
    j = cat.join(cols, SNAPSHOT_KEY, "left").join(arr, SNAPSHOT_KEY, "left").join(paths, SNAPSHOT_KEY, "left")
    weekly = F.col("kind") == "revenue_bridge"
    return j.select(
        "dataset_id",
        "version",
        "kind",
        "sheet_name",
        "rows",
        F.col("path").alias("source"),
        F.col("first_arrived_at").alias("refreshed_at"),
        F.when(weekly, F.col("weeks")).alias("weeks"),
        F.when(weekly, F.array_contains("fields", "received")).alias("has_received"),
        F.when(weekly, F.array_contains("fields", "spillover")).alias("has_spillover"),
        F.when(F.col("kind") == "generic", F.col("_c.name")).alias("columns"),
    )
