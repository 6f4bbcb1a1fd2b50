"""One export folder as a set of lazily built DataFrames.

``ExportFolder`` wires the operators into the load pipeline: route each
snapshot, discover the weekly sheet and its columns, classify, extract the
ledger or the generic table, and pick each dataset's current snapshot. Every
attribute is a lazy DataFrame built once per instance, so jobs that need
several of them share one logical plan and Spark reuses identical exchanges.
"""

from __future__ import annotations

import hashlib
import uuid
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bridgework.functions.positions import number_rows
from bridgework.operators import discover, generic, ledger
from bridgework.operators.discover import CATALOG_FIELD_ORDER
from bridgework.session import work_path
from bridgework.sources import snapshots as snap
from bridgework.sources.snapshots import SNAPSHOT_KEY
from bridgework.sources.tables import SCHEMAS, read_table, table_path

CSV_SHEET_NAME = "CSV upload"

# Loaded folders of this process, by (application, folder, input fingerprint).
_LOADED: dict[tuple, "ExportFolder"] = {}


def input_fingerprint(spark: SparkSession, folder: str) -> tuple:
    """Paths, sizes and modification times of the folder's input files (a change means a reload)."""
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    parts = []
    for name in SCHEMAS:
        path = jvm.org.apache.hadoop.fs.Path(table_path(folder, name))
        fs = path.getFileSystem(conf)
        if not fs.exists(path):
            parts.append((name, None, None))
            continue
        files = fs.listFiles(path, True)
        while files.hasNext():
            st = files.next()
            parts.append((st.getPath().toString(), st.getLen(), st.getModificationTime()))
    return tuple(sorted(parts, key=str))


def folder_tag(folder: str) -> str:
    """A short name for an input folder, the same in every session."""
    return hashlib.sha1(folder.rstrip("/").encode()).hexdigest()[:12]


class ExportFolder:
    """The arrival log, workbook cells, CSV lines and (optionally) filter requests of one export folder."""

    def __init__(self, export_files: DataFrame, sheet_cells: DataFrame, csv_lines: DataFrame, filter_asks: DataFrame | None = None):
        self.export_files = export_files
        self.sheet_cells = sheet_cells
        self.csv_lines = csv_lines
        self.filter_asks = filter_asks
        self.spark = export_files.sparkSession
        self.run_id = uuid.uuid4().hex
        self._cuts = 0

    def result_path(self, *parts: str) -> str:
        """Where a result of this load is written; every load of every folder has its own place."""
        return work_path(self.spark, "folder-" + self.run_id, "results", *parts)

    def _cut(self, df: DataFrame) -> DataFrame:
        """Write a table to the shared work folder and read it back.

        Later plans start from the written table instead of its lineage, which
        keeps plans shallow and lets a lost executor be replaced without
        recomputing the discovery stages. Spark also knows the size of a written
        table, while it takes a join of small tables for a large one: cells and
        lines meet written metadata by broadcast and stay where they are.
        """
        self._cuts += 1
        path = work_path(self.spark, "folder-" + self.run_id, f"stage{self._cuts:02d}")
        df.write.mode("overwrite").parquet(path)
        return self.spark.read.parquet(path)

    @classmethod
    def read(cls, spark: SparkSession, folder: str) -> "ExportFolder":
        """The loaded folder; a folder already loaded in this session with unchanged inputs is reused.

        Loading once and answering many jobs from the written metadata and
        ledger is the intended deployment; any change to the input files
        (size or modification time) loads the folder again.
        """
        key = (spark.sparkContext.applicationId, folder.rstrip("/"), input_fingerprint(spark, folder))
        loaded = _LOADED.get(key)
        if loaded is None:
            loaded = cls(
                read_table(spark, folder, "export_files"),
                read_table(spark, folder, "sheet_cells"),
                read_table(spark, folder, "csv_lines"),
                None if ("filter_asks", None, None) in key[2] else read_table(spark, folder, "filter_asks"),
            )
            _LOADED[key] = loaded
        return loaded

    # -- routing and raw readers -------------------------------------------------------------

    @cached_property
    def snapshots(self) -> DataFrame:
        return snap.scan_auto(self.export_files)

    @cached_property
    def wb_cells(self) -> DataFrame:
        return snap.scan_workbooks(self.snapshots, self.sheet_cells)

    @cached_property
    def top_cells(self) -> DataFrame:
        """The cells of the rows that can hold a header, written once for all steps that look for one."""
        return self._cut(self.wb_cells.where(F.col("row_idx") <= generic.HEADER_SCAN_ROWS).distinct())

    @cached_property
    def sheets(self) -> DataFrame:
        return self._cut(snap.scan_workbooks(self.snapshots, generic.sheet_extents(self.sheet_cells)))

    @cached_property
    def csv_parsed(self) -> DataFrame:
        return self._cut(snap.csv_parsed_lines(self.snapshots, self.csv_lines))

    @cached_property
    def csv_files(self) -> DataFrame:
        return self._cut(snap.csv_files(self.snapshots, self.csv_parsed))

    @cached_property
    def csv_names(self) -> DataFrame:
        return snap.csv_header_names(self.csv_parsed, self.csv_files)

    def csv_data(self, targets: DataFrame) -> DataFrame:
        """Data lines of the readable ones among the given snapshots."""
        return snap.csv_data_lines(self.csv_parsed, self.csv_files.join(targets.select(*SNAPSHOT_KEY), SNAPSHOT_KEY, "left_semi"))

    # -- weekly discovery ----------------------------------------------------------------------

    @cached_property
    def weekly_headers(self) -> DataFrame:
        return self._cut(discover.detect_weekly_header(self.top_cells))

    @cached_property
    def quality(self) -> DataFrame:
        return discover.sheet_quality(self.sheet_cells, self.top_cells, self.weekly_headers, self._cut)

    @cached_property
    def masters(self) -> DataFrame:
        return self._cut(discover.pick_master_sheet(self.weekly_headers, self.quality))

    @cached_property
    def headers(self) -> DataFrame:
        return self._cut(discover.workbook_headers(self.top_cells, self.masters).unionByName(discover.csv_headers(self.csv_names)))

    @cached_property
    def week_columns(self) -> DataFrame:
        return discover.detect_week_columns(self.headers)

    @cached_property
    def field_columns(self) -> DataFrame:
        return discover.map_field_columns(self.headers)

    @cached_property
    def plan(self) -> DataFrame:
        return self._cut(ledger.column_plan(self.field_columns, self.week_columns))

    @cached_property
    def weekly_meta(self) -> DataFrame:
        """Snapshots whose chosen headers name a merchant, a regional head and a week, with weeks and fields."""
        order = F.array(*[F.lit(f) for f in CATALOG_FIELD_ORDER])
        kept = [F.when(F.col(f"{f}_col").isNotNull(), F.lit(f)) for f in CATALOG_FIELD_ORDER]
        return self.plan.where(
            F.col("merchant_col").isNotNull() & F.col("rh_col").isNotNull() & (F.size(F.col("weeks")) > 0)
        ).select(
            *SNAPSHOT_KEY,
            F.filter(F.array(*kept), lambda f: f.isNotNull()).alias("fields"),
            F.col("weeks"),
        ).withColumn("fields", F.filter(order, lambda f: F.array_contains(F.col("fields"), f)))

    # -- generic loading -----------------------------------------------------------------------

    @cached_property
    def readable(self) -> DataFrame:
        """Snapshots a reader can open: workbooks with cells, CSV files the CSV reader accepts."""
        wb = self.sheets.select(*SNAPSHOT_KEY).distinct()
        csv = self.csv_files.where(F.col("error").isNull()).select(*SNAPSHOT_KEY)
        return wb.unionByName(csv)

    @cached_property
    def generic_targets(self) -> DataFrame:
        return self._cut(self.readable.join(self.weekly_meta.select(*SNAPSHOT_KEY), SNAPSHOT_KEY, "left_anti").join(
            self.snapshots.select(*SNAPSHOT_KEY, "format"), SNAPSHOT_KEY, "inner"
        ))

    @cached_property
    def largest_sheets(self) -> DataFrame:
        return generic.pick_largest_sheet(self.sheets, self.generic_targets.where(F.col("format") == "workbook"))

    @cached_property
    def generic_header_rows(self) -> DataFrame:
        return self._cut(generic.guess_header_row(self.top_cells, self.largest_sheets))

    @cached_property
    def generic_table(self) -> DataFrame:
        """Every loaded row of the generic snapshots with its position and present cells, written once."""
        wb = generic.workbook_rows(snap.sheet_rows(self.sheet_cells, self.generic_header_rows), self.generic_header_rows)
        csv = generic.csv_rows(self.csv_data(self.generic_targets.where(F.col("format") == "csv")))
        return number_rows(wb.unionByName(csv), SNAPSHOT_KEY, "source_row", "row_no", self._cut)

    @cached_property
    def generic_columns(self) -> DataFrame:
        wb = generic.dedupe_headers(self.top_cells, self.generic_header_rows)
        csv = self.csv_names.join(self.generic_targets.where(F.col("format") == "csv").select(*SNAPSHOT_KEY), SNAPSHOT_KEY, "left_semi").select(
            *SNAPSHOT_KEY, "col_idx", F.col("header").alias("name")
        )
        return self._cut(wb.unionByName(csv))

    @cached_property
    def generic_rows(self) -> DataFrame:
        return self.generic_table.select(*SNAPSHOT_KEY, "row_no", "source_row")

    @cached_property
    def generic_values(self) -> DataFrame:
        return self.generic_table.select(*SNAPSHOT_KEY, "row_no", F.inline("cells"))

    @cached_property
    def generic_loads(self) -> DataFrame:
        """Per generic snapshot: sheet, header row, loaded row count and the error of an empty workbook sheet."""
        counts = self.generic_rows.groupBy(*SNAPSHOT_KEY).agg(F.count(F.lit(1)).alias("n"))
        wb = self.generic_header_rows.select(*SNAPSHOT_KEY, "sheet_name", "header_row")
        t = self.generic_targets.join(wb, SNAPSHOT_KEY, "left").join(counts, SNAPSHOT_KEY, "left")
        rows = F.coalesce(F.col("n"), F.lit(0)).cast("long")
        is_csv = F.col("format") == "csv"
        return self._cut(t.select(
            *SNAPSHOT_KEY,
            "format",
            F.when(is_csv, F.lit(CSV_SHEET_NAME)).otherwise(F.col("sheet_name")).alias("sheet_name"),
            F.when(is_csv, F.lit(1)).otherwise(F.col("header_row")).cast("int").alias("header_row"),
            rows.alias("data_rows"),
            F.when(~is_csv & (rows == 0), F.concat(F.lit("sheet '"), F.col("sheet_name"), F.lit("' has no data rows"))).alias("error"),
        ))

    @cached_property
    def column_types(self) -> DataFrame:
        return self._cut(generic.infer_column_types(self.generic_columns, self.generic_loads, self.generic_values))

    @cached_property
    def typed_values(self) -> DataFrame:
        return self._cut(generic.typed_values(self.generic_values, self.column_types))

    # -- classification, catalog and current snapshots ---------------------------------------------

    @cached_property
    def classification(self) -> DataFrame:
        s = self.snapshots.select(*SNAPSHOT_KEY, "format")
        weekly = self.weekly_meta.select(*SNAPSHOT_KEY, F.lit(True).alias("_weekly"))
        loads = self.generic_loads.select(*SNAPSHOT_KEY, F.col("error").alias("_gerr"), F.lit(True).alias("_generic"))
        csv_err = self.csv_files.select(*SNAPSHOT_KEY, F.col("error").alias("_cerr"))
        j = s.join(weekly, SNAPSHOT_KEY, "left").join(loads, SNAPSHOT_KEY, "left").join(csv_err, SNAPSHOT_KEY, "left")
        error = (
            F.when(F.col("_weekly"), F.lit(None).cast("string"))
            .when(F.col("_generic"), F.col("_gerr"))
            .when(F.col("format") == "csv", F.coalesce(F.col("_cerr"), F.lit("unreadable CSV")))
            .otherwise(F.lit("unreadable workbook: no cells"))
        )
        kind = (
            F.when(F.col("_weekly"), F.lit("revenue_bridge"))
            .when(F.col("_generic") & F.col("_gerr").isNull(), F.lit("generic"))
            .otherwise(F.lit("error"))
        )
        return self._cut(j.select(*SNAPSHOT_KEY, "format", kind.alias("kind"), error.alias("error")))

    def raw_lines_for(self, targets: DataFrame) -> DataFrame:
        """Raw weekly lines (before cleaning) of the given weekly snapshots."""
        keys = targets.select(*SNAPSHOT_KEY)
        plan = self._cut(self.plan.join(keys, SNAPSHOT_KEY, "left_semi"))
        sheets = self._cut(self.masters.select(*SNAPSHOT_KEY, "sheet_idx", "header_row").join(plan, SNAPSHOT_KEY))
        wb = ledger.workbook_raw_lines(snap.sheet_rows(self.sheet_cells, sheets), sheets)
        return wb.unionByName(ledger.csv_raw_lines(self.csv_data(plan), plan))

    def lines_for(self, targets: DataFrame) -> DataFrame:
        """Clean, case-merged ledger lines of the given weekly snapshots."""
        raw = self._cut(self.raw_lines_for(targets))
        return ledger.merge_case(ledger.clean_lines(raw, self.weekly_meta), self._cut)

    @cached_property
    def weekly_snapshots(self) -> DataFrame:
        return self.weekly_meta.select(*SNAPSHOT_KEY)

    @cached_property
    def all_raw_lines(self) -> DataFrame:
        """Raw lines of every weekly snapshot (all versions), pivoted from cells once and written."""
        return self._cut(self.raw_lines_for(self.weekly_snapshots))

    @cached_property
    def all_lines(self) -> DataFrame:
        return self._cut(ledger.merge_case(ledger.clean_lines(self.all_raw_lines, self.weekly_meta), self._cut))

    @cached_property
    def catalog(self) -> DataFrame:
        """One row per snapshot: format, kind, sheet, header row, weeks, fields, rows and error."""
        line_counts = self.all_raw_lines.where(F.col("non_empty") & F.col("named")).groupBy(*SNAPSHOT_KEY).agg(
            F.count(F.lit(1)).alias("_lines")
        )
        masters = self.masters.select(*SNAPSHOT_KEY, F.col("sheet_name").alias("_msheet"), F.col("header_row").alias("_mrow"))
        loads = self.generic_loads.select(*SNAPSHOT_KEY, F.col("sheet_name").alias("_gsheet"), F.col("header_row").alias("_grow"), "data_rows")
        j = (
            self.classification.join(self.weekly_meta, SNAPSHOT_KEY, "left")
            .join(masters, SNAPSHOT_KEY, "left")
            .join(loads, SNAPSHOT_KEY, "left")
            .join(line_counts, SNAPSHOT_KEY, "left")
        )
        weekly = F.col("kind") == "revenue_bridge"
        gen = F.col("kind") == "generic"
        is_csv = F.col("format") == "csv"
        return j.select(
            *SNAPSHOT_KEY,
            "format",
            "kind",
            F.when(weekly, F.when(is_csv, F.lit(CSV_SHEET_NAME)).otherwise(F.col("_msheet")))
            .when(gen, F.col("_gsheet"))
            .alias("sheet_name"),
            F.when(weekly, F.when(is_csv, F.lit(1)).otherwise(F.col("_mrow"))).when(gen, F.col("_grow")).cast("int").alias("header_row"),
            F.when(weekly, F.col("weeks")).alias("weeks"),
            F.when(weekly, F.col("fields")).alias("fields"),
            F.when(weekly, F.coalesce(F.col("_lines"), F.lit(0))).when(gen, F.col("data_rows")).cast("long").alias("rows"),
            "error",
        )

    @cached_property
    def current(self) -> DataFrame:
        """Each dataset's current snapshot: the highest version whose kind is not 'error'."""
        return self._cut(latest_versions(self.classification))

    @cached_property
    def current_weekly(self) -> DataFrame:
        return self._cut(self.current.where(F.col("kind") == "revenue_bridge").join(self.weekly_meta, SNAPSHOT_KEY, "inner"))

    @cached_property
    def current_generic(self) -> DataFrame:
        return self.current.where(F.col("kind") == "generic").select(*SNAPSHOT_KEY, "format")

    @cached_property
    def lines(self) -> DataFrame:
        """Ledger lines of every dataset's current weekly snapshot (written once, then read by every job).

        When the all-version ledger has already been written, the current lines
        are read from it; otherwise only the current snapshots are extracted.
        """
        if "all_lines" in self.__dict__:
            return self.all_lines.join(self.current_weekly.select(*SNAPSHOT_KEY), SNAPSHOT_KEY, "left_semi")
        return self._cut(self.lines_for(self.current_weekly))

    @cached_property
    def default_weeks(self) -> DataFrame:
        """The two latest weeks of each current weekly snapshot, or its only week twice."""
        w = F.col("weeks")
        return self.current_weekly.select(
            "dataset_id",
            "version",
            F.element_at(w, F.when(F.size(w) >= 2, F.lit(-2)).otherwise(F.lit(-1))).alias("prev_week"),
            F.element_at(w, -1).alias("curr_week"),
        )

    def current_generic_types(self) -> DataFrame:
        return self.column_types.join(self.current_generic.select(*SNAPSHOT_KEY), SNAPSHOT_KEY, "left_semi")

    def current_generic_values(self) -> DataFrame:
        return self.typed_values.join(self.current_generic.select(*SNAPSHOT_KEY), SNAPSHOT_KEY, "left_semi")


def latest_versions(catalog: DataFrame) -> DataFrame:
    """Of each dataset's snapshots, the one with the highest version whose kind is not 'error'."""
    row = F.struct(*catalog.columns)
    ok = catalog.where(F.col("kind") != "error")
    return ok.groupBy("dataset_id").agg(F.max_by(row, "version").alias("_best")).select("_best.*")


def first_arrivals(export_files: DataFrame) -> DataFrame:
    return export_files.groupBy(*SNAPSHOT_KEY).agg(F.min("arrived_at").alias("first_arrived_at"))
