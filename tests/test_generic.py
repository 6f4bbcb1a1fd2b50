"""Generic sheet loading and profiling: header guess, column names, types, histograms, top values, records."""

from __future__ import annotations

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from bridgework.operators import profile
from bridgework.plans.folder import ExportFolder
from tests.conftest import csv_rows, grid_cells, notice, write_folder


def _sheet():
    rows = [["Settlement report"], ["qty", "qty", None, "day", "note"]]
    for i in range(10):
        rows.append([
            i + 1 if i < 7 else "x",
            i + 1 if i < 6 else "x",
            5,
            dt.datetime(2025, 1, 1 + i),
            None,
        ])
    return rows


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    root = str(tmp_path_factory.mktemp("generic"))
    cells = grid_cells("g", 1, 1, "Data", _sheet(), sheet_rows=13)
    cells += grid_cells("g", 1, 2, "Small", [["a"], [1]])
    return ExportFolder.read(spark, write_folder(spark, root, export_files=[notice("g", 1, "book.xlsx")], sheet_cells=cells))


def test_sheet_header_and_names(folder):
    h = folder.generic_header_rows.collect()[0]
    assert (h["sheet_idx"], h["header_row"], h["score"]) == (1, 2, 4)
    names = [r["name"] for r in folder.generic_columns.orderBy("col_idx").collect()]
    assert names == ["qty", "qty_1", "column_3", "day", "note"]
    assert folder.generic_loads.collect()[0]["data_rows"] == 10


def test_types(folder):
    types = {r["name"]: r["type"] for r in folder.column_types.collect()}
    assert types == {"qty": "number", "qty_1": "text", "column_3": "number", "day": "date", "note": "text"}


def test_stats_and_histograms(folder):
    vals = folder.current_generic_values()
    stats = {r["name"]: (r["mean"], r["min"], r["max"], r["sum"]) for r in profile.numeric_stats(vals).collect()}
    assert stats["qty"] == (4.0, 1.0, 7.0, 28.0)
    hist = profile.numeric_histogram(vals)
    qty = [r["count"] for r in hist.where(F.col("name") == "qty").orderBy("bin").collect()]
    assert qty == [1] * 7
    const = [(r["label"], r["count"]) for r in hist.where(F.col("name") == "column_3").orderBy("bin").collect()]
    assert const == [("4.5–4.8", 0), ("4.8–5.2", 10), ("5.2–5.5", 0)]


def test_top_values_and_overview(folder):
    vals, types = folder.current_generic_values(), folder.current_generic_types()
    top = profile.top_values(vals)
    assert top.where((F.col("name") == "qty_1") & (F.col("rank") == 1)).collect()[0]["value"] == "x"
    assert top.where(F.col("name") == "day").count() == 8
    widgets = {r["name"] for r in profile.column_overview(vals, types).collect()}
    assert widgets == {"qty", "qty_1", "column_3", "day"}


def test_schema_summary_and_records(folder):
    vals, types = folder.current_generic_values(), folder.current_generic_types()
    samples = {r["name"]: r["samples"] for r in profile.schema_summary(vals, types).collect()}
    assert samples["qty"] == ["1", "2", "3", "4", "5"]
    assert samples["day"] == ["2025-01-01", "2025-01-02", "2025-01-03", "2025-01-04", "2025-01-05"]
    assert samples["note"] == []
    rows = folder.generic_rows.where(F.col("dataset_id") == "g")
    recs = {r["row_no"]: json.loads(r["record"]) for r in profile.records(rows, types, vals).collect()}
    assert list(recs[1]) == ["qty", "qty_1", "column_3", "day", "note"]
    assert recs[1] == {"qty": 1.0, "qty_1": "1", "column_3": 5.0, "day": "2025-01-01", "note": None}
    assert recs[10]["qty"] is None


def test_sanitize_nonfinite(spark, tmp_path):
    rows = [["v"], [1.5], ["inf"], ["NaN"], [2], [3], [4], [5], [6], [7], [8]]
    root = write_folder(spark, str(tmp_path), export_files=[notice("n", 1, "n.xlsx")], sheet_cells=grid_cells("n", 1, 1, "S", rows))
    f = ExportFolder.read(spark, root)
    got = {r["row_no"]: r["value"] for r in profile.sanitize_nonfinite(f.generic_rows, f.current_generic_types(), f.current_generic_values()).collect()}
    assert got[1] == 1.5 and got[2] is None and got[3] is None and got[4] == 2.0
    assert profile.numeric_histogram(f.current_generic_values()).count() == 0, "a column holding inf gets no histogram"


def test_header_names_are_distinct(spark, tmp_path):
    header = ["a", "a", "a_1", "a", "a_3", "a_1", None, "column_7", "a_01", "b", "B"]
    cells = grid_cells("n", 1, 1, "S", [header, [1] * len(header)])
    f = ExportFolder.read(spark, write_folder(spark, str(tmp_path), export_files=[notice("n", 1, "n.xlsx")], sheet_cells=cells))
    names = [r["name"] for r in f.generic_columns.orderBy("col_idx").collect()]
    assert names == ["a", "a_2", "a_1", "a_4", "a_3", "a_1_1", "column_7", "column_7_1", "a_01", "b", "B"]


def test_csv_columns_of_true_and_false(spark, tmp_path):
    text = "settled,partly,mixed,spaced\nTRUE,TRUE,1,TRUE\nfalse,,TRUE, TRUE\nTrue,FALSE,0,FALSE"
    f = ExportFolder.read(spark, write_folder(spark, str(tmp_path), export_files=[notice("c", 1, "c.csv")], csv_lines=csv_rows("c", 1, text)))
    types = {r["name"]: (r["parsed"], r["type"]) for r in f.column_types.collect()}
    assert types == {"settled": (3, "number"), "partly": (0, "text"), "mixed": (2, "text"), "spaced": (0, "text")}
    values = f.current_generic_values()
    assert [r["num"] for r in values.where("name = 'settled'").orderBy("row_no").collect()] == [1.0, 0.0, 1.0]
    assert [r["txt"] for r in values.where("name = 'mixed'").orderBy("row_no").collect()] == ["1", "TRUE", "0"]
