"""Snapshot routing and the two raw readers: workbook cells and CSV lines.

A snapshot is one ``(dataset_id, version)`` of the arrival log. Repeated notices
collapse to one snapshot; the file name decides whether it is read as CSV or as
a workbook.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from bridgework.functions.text import csv_split, csv_unquote, csv_value, trim_ws

SNAPSHOT_KEY = ["dataset_id", "version"]


def scan_auto(export_files: DataFrame) -> DataFrame:
    """One row per snapshot with its format, first arrival time and number of notices."""
    return (
        export_files.groupBy(*SNAPSHOT_KEY)
        .agg(
            F.min("file_name").alias("file_name"),
            F.min("path").alias("path"),
            F.min("arrived_at").alias("first_arrived_at"),
            F.count(F.lit(1)).alias("notices"),
        )
        .withColumn(
            "format",
            F.when(F.lower("file_name").endswith(".csv"), F.lit("csv")).otherwise(F.lit("workbook")),
        )
        .select(*SNAPSHOT_KEY, "file_name", "path", "format", "first_arrived_at", "notices")
    )


def scan_workbooks(snapshots: DataFrame, sheet_cells: DataFrame) -> DataFrame:
    """Every cell of every listed workbook snapshot, unchanged.

    The snapshot list is tiny next to the cells, so the semi join lets Spark
    broadcast it when its runtime size allows and shuffle otherwise.
    """
    workbooks = snapshots.where(F.col("format") == "workbook").select(*SNAPSHOT_KEY)
    return sheet_cells.join(workbooks, SNAPSHOT_KEY, "left_semi")


def sheet_rows(sheet_cells: DataFrame, sheets: DataFrame) -> DataFrame:
    """One row per row of the given ``sheets`` that has cells, with its ``cells`` by column."""
    row = [*SNAPSHOT_KEY, "sheet_idx", "row_idx"]
    cell = ["col_idx", "kind", "text"]
    own = sheet_cells.join(sheets.select(*SNAPSHOT_KEY, "sheet_idx"), [*SNAPSHOT_KEY, "sheet_idx"], "left_semi")
    pieces = _row_pieces(own, row, cell).repartition(*row).groupBy(*row).agg(F.collect_list(F.struct(*cell)).alias("_pieces"))
    whole = pieces.select(*row, *[F.flatten(F.col("_pieces")[c]).alias(c) for c in cell])
    whole = whole.select(*row, "col_idx", F.arrays_zip("kind", "text").alias("_values"))
    single = F.size("col_idx") == F.size(F.array_distinct("col_idx"))
    copies = F.map_from_entries(F.array_distinct(F.arrays_zip("col_idx", "_values")))
    return whole.select(*row, F.when(single, F.map_from_arrays("col_idx", "_values")).otherwise(copies).alias("cells"))


def _row_pieces(cells: DataFrame, row: list[str], cell: list[str]) -> DataFrame:
    """Cells with the same ``row`` that lie next to each other as one row, with an array per ``cell`` column.

    Exports are stored row by row, so hardly more than one piece per row is left to be
    dealt out. Cells in any other order make more pieces.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                begins = np.ones(batch.num_rows, bool)
                begins[1:] = False
                for c in row:
                    begins[1:] |= pc.fill_null(pc.not_equal(batch[c][1:], batch[c][:-1]), True).to_numpy(zero_copy_only=False)
                starts = np.flatnonzero(begins)
                ends = pa.array(np.append(starts, batch.num_rows), pa.int32())
                columns = [batch[c].take(pa.array(starts)) for c in row] + [pa.ListArray.from_arrays(ends, batch[c]) for c in cell]
                yield pa.RecordBatch.from_arrays(columns, [*row, *cell])

    kinds = dict(cells.dtypes)
    schema = [f"{c} {kinds[c]}" for c in row] + [f"{c} array<{kinds[c]}>" for c in cell]
    return cells.select(*row, *cell).mapInArrow(run, ", ".join(schema))


def csv_parsed_lines(snapshots: DataFrame, csv_lines: DataFrame) -> DataFrame:
    """Lines of listed CSV snapshots split into unquoted fields (missing markers become null)."""
    files = snapshots.where(F.col("format") == "csv").select(*SNAPSHOT_KEY)
    lines = csv_lines.join(files, SNAPSHOT_KEY, "left_semi")
    return lines.select(
        *SNAPSHOT_KEY,
        "line_no",
        "line",
        F.transform(csv_split(F.col("line")), lambda f: csv_unquote(f)).alias("raw_fields"),
    )


def csv_files(snapshots: DataFrame, parsed: DataFrame) -> DataFrame:
    """Per CSV snapshot: whether a CSV reader accepts it, its header width and data line count.

    A file is unreadable when it has no lines, when any line holds a NUL
    character, or when a data line has more fields than the header.
    """
    data = (F.col("line_no") > 1) & (trim_ws(F.col("line")) != F.lit(""))
    per_file = parsed.groupBy(*SNAPSHOT_KEY).agg(
        F.max(F.when(F.col("line_no") == 1, F.size("raw_fields"))).alias("width"),
        F.bool_or(F.col("line").contains("\u0000")).alias("has_nul"),
        F.max(F.when(data, F.size("raw_fields"))).alias("widest"),
        F.count_if(data).alias("data_lines"),
    )
    files = snapshots.where(F.col("format") == "csv").select(*SNAPSHOT_KEY)
    return files.join(per_file, SNAPSHOT_KEY, "left").select(
        *SNAPSHOT_KEY,
        F.col("width"),
        F.coalesce("data_lines", F.lit(0)).alias("data_lines"),
        F.when(F.col("width").isNull(), F.lit("unreadable CSV: the file has no lines"))
        .when(F.col("has_nul"), F.lit("unreadable CSV: the file holds binary data"))
        .when(F.col("widest") > F.col("width"), F.lit("unreadable CSV: a line has more fields than the header"))
        .alias("error"),
    )


def csv_header_names(parsed: DataFrame, files: DataFrame) -> DataFrame:
    """Header fields of readable CSV snapshots with the reader's names.

    An empty header becomes ``Unnamed: <position-1>``; a repeated name gets
    ``.1``, ``.2`` in order.
    """
    readable = files.where(F.col("error").isNull()).select(*SNAPSHOT_KEY)
    header = (
        parsed.where(F.col("line_no") == 1)
        .join(readable, SNAPSHOT_KEY, "left_semi")
        .select(*SNAPSHOT_KEY, F.posexplode("raw_fields").alias("pos", "raw"))
        .select(
            *SNAPSHOT_KEY,
            (F.col("pos") + 1).alias("col_idx"),
            F.col("raw"),
            F.when(F.coalesce(F.col("raw"), F.lit("")) == F.lit(""), F.concat(F.lit("Unnamed: "), F.col("pos").cast("string")))
            .otherwise(F.col("raw"))
            .alias("base"),
        )
    )
    w = Window.partitionBy(*SNAPSHOT_KEY, "base").orderBy("col_idx")
    k = F.row_number().over(w) - 1
    return header.select(
        *SNAPSHOT_KEY,
        "col_idx",
        "raw",
        F.when(k == 0, F.col("base")).otherwise(F.concat(F.col("base"), F.lit("."), k.cast("string"))).alias("header"),
    )


def csv_data_lines(parsed: DataFrame, files: DataFrame) -> DataFrame:
    """Data lines of readable CSV snapshots; blank lines are skipped as a CSV reader does.

    ``fields`` holds exactly one value per header position: null for empty or
    missing-marker fields and for positions past the end of a short line.
    """
    readable = files.where(F.col("error").isNull()).select(*SNAPSHOT_KEY, "width")
    lines = parsed.where((F.col("line_no") > 1) & (trim_ws(F.col("line")) != F.lit(""))).join(
        readable, SNAPSHOT_KEY, "inner"
    )
    return lines.select(
        *SNAPSHOT_KEY,
        "line_no",
        F.transform(
            F.sequence(F.lit(1), F.col("width")),
            lambda i: csv_value(F.get(F.col("raw_fields"), i - 1)),
        ).alias("fields"),
    )


def scan_csv(parsed: DataFrame, files: DataFrame) -> DataFrame:
    """One row per (data line, header position) of every readable CSV snapshot."""
    names = csv_header_names(parsed, files)
    lines = csv_data_lines(parsed, files)
    cells = lines.select(*SNAPSHOT_KEY, "line_no", F.posexplode("fields").alias("pos", "value")).select(
        *SNAPSHOT_KEY, "line_no", (F.col("pos") + 1).alias("col_idx"), "value"
    )
    return cells.join(names.select(*SNAPSHOT_KEY, "col_idx", "header"), [*SNAPSHOT_KEY, "col_idx"], "inner").select(
        *SNAPSHOT_KEY, "line_no", "col_idx", "header", "value"
    )


# What scan_auto returns, as SQL over the arrival log (DuckDB dialect).
SNAPSHOT_ROUTES_SQL = """
SELECT dataset_id, version,
       min(file_name) AS file_name,
       min(path) AS path,
       CASE WHEN lower(min(file_name)) LIKE '%.csv' THEN 'csv' ELSE 'workbook' END AS format,
       timezone('UTC', min(arrived_at)) AS first_arrived_at,
       count(*) AS notices
FROM export_files
GROUP BY dataset_id, version
"""

# What scan_workbooks returns: the cells of every listed snapshot whose file is not a CSV (DuckDB dialect).
WORKBOOK_CELLS_SQL = """
SELECT c.*
FROM sheet_cells c
SEMI JOIN (
    SELECT DISTINCT dataset_id, version FROM export_files WHERE lower(file_name) NOT LIKE '%.csv'
) w USING (dataset_id, version)
"""
