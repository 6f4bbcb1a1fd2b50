"""Sheet discovery and header mapping: which sheet is the master, which columns are weeks and fields."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from bridgework.operators import discover
from bridgework.plans.folder import ExportFolder
from tests.conftest import csv_rows, grid_cells, notice, write_folder

HEADER = ["Merchant Name", "Team", "Regional Head", "W1", "W2"]


def _headers(spark, headers):
    rows = [("d", 1, i, h) for i, h in enumerate(headers, 1)]
    return spark.createDataFrame(rows, "dataset_id string, version long, col_idx int, header string")


@pytest.mark.parametrize(
    "headers, weeks",
    [
        (["W0", "w_2", "W03", "W4 Revenue"], {0: 1, 2: 2, 3: 3, 4: 4}),
        (["Week 1", "W1_rev", "W1a"], {}),
        (["W1", "W_1"], {1: 2}),
        (["W202451", "W202501"], {202451: 1, 202501: 2}),
    ],
)
def test_week_headers(spark, headers, weeks):
    got = {r["week"]: r["col_idx"] for r in discover.detect_week_columns(_headers(spark, headers)).collect()}
    assert got == weeks


@pytest.mark.parametrize(
    "headers, fields",
    [
        (["W3 Received"], {}),
        (["Region", "Regional Head", "Sub Region"], {"region": 1, "rh": 2}),
        (["Actual KAM", "Old KAM"], {"kam": 2}),
        (["City", "Capacity"], {"city": 2}),
        (["Product Team"], {"product": 1}),
        (["  merchant NAME (legal) ", "Store#", "Type of Merchant"], {"merchant": 1, "store": 2, "segment": 3}),
    ],
)
def test_field_headers(spark, headers, fields):
    got = {r["field"]: r["col_idx"] for r in discover.map_field_columns(_headers(spark, headers)).collect()}
    assert got == fields


def _sheet(teams: list[str], names: list[str]):
    rows = [HEADER]
    for i, (t, n) in enumerate(zip(teams, names)):
        rows.append([n, t, "Head A", 10 + i, 20 + i])
    return rows


@pytest.mark.parametrize(
    "a, b, expected",
    [
        ((["T1"] * 10, [f"m{i}" for i in range(10)]), (["T1", "T2", "T3", "T4"] * 2 + ["T1", "T2"], [f"m{i % 8}" for i in range(10)]), 2),
        ((["T1", "T2", "T3", "T4", "T5", "T6"] + ["T1"] * 4, [f"m{i % 8}" for i in range(10)]), (["T1", "T2", "T3", "T4"] * 2 + ["T1", "T2"], [f"m{i}" for i in range(10)]), 2),
        ((["T1", "T2", "T3", "T4", "T1"], [f"m{i}" for i in range(5)]), (["T1", "T2", "T3", "T4"] * 2 + ["T1"], [f"m{i}" for i in range(9)]), 2),
        ((["T1", "T2"], ["x", "y"]), (["T1", "T2"], ["x", "y"]), 1),
    ],
)
def test_master_sheet_ranking(spark, tmp_path, a, b, expected):
    cells = grid_cells("w", 1, 1, "A", _sheet(*a)) + grid_cells("w", 1, 2, "B", _sheet(*b))
    root = write_folder(spark, str(tmp_path), export_files=[notice("w", 1, "book.xlsx")], sheet_cells=cells)
    master = ExportFolder.read(spark, root).masters.collect()
    assert [(m["sheet_idx"], m["candidates"]) for m in master] == [(expected, 2)]


@pytest.mark.parametrize("header_row, kind", [(5, "revenue_bridge"), (6, "generic")])
def test_header_row_within_first_five(spark, tmp_path, header_row, kind):
    rows = [["Title"]] * (header_row - 1) + [HEADER, ["a", "T", "H", 1, 2], ["b", "T", "H", 3, 4]]
    root = write_folder(spark, str(tmp_path), export_files=[notice("w", 1, "book.xlsx")], sheet_cells=grid_cells("w", 1, 1, "S", rows))
    assert ExportFolder.read(spark, root).classification.collect()[0]["kind"] == kind


def test_weekly_looking_sheet_without_merchant_is_generic(spark, tmp_path):
    rows = [["Name", "Team", "Regional Head", "W1", "W2"], ["a", "T", "H", 1, 2]]
    root = write_folder(spark, str(tmp_path), export_files=[notice("w", 1, "book.xlsx")], sheet_cells=grid_cells("w", 1, 1, "S", rows))
    assert ExportFolder.read(spark, root).classification.collect()[0]["kind"] == "generic"


def test_workbook_and_csv_measure_rules(spark, tmp_path):
    rows = [HEADER, ["a", "T", "H", "100", 5], [None, "T", "H", 1, 1], [0, "T", "H", 1, 1], [" ", "T", "H", 7, 8]]
    root = write_folder(
        spark,
        str(tmp_path),
        export_files=[notice("w", 1, "book.xlsx"), notice("c", 1, "list.csv")],
        sheet_cells=grid_cells("w", 1, 1, "S", rows),
        csv_lines=csv_rows("c", 1, "Merchant Name,Team,Regional Head,W1,W2\na,T,H,100,5\n,T,H,1,1"),
    )
    f = ExportFolder.read(spark, root)
    lines = {(r["dataset_id"], r["row_id"]): (r["merchant"], float(r["amounts"][1])) for r in f.lines.collect()}
    # workbook: text '100' in a week cell is 0; blank and 0 merchants are dropped; a lone space is 'Unknown'
    assert lines[("w", 2)] == ("a", 0.0)
    assert ("w", 3) not in lines and ("w", 4) not in lines
    assert lines[("w", 5)] == ("Unknown", 7.0)
    # CSV: the same text is a number, and a blank merchant line is kept
    assert lines[("c", 2)] == ("a", 100.0)
    assert lines[("c", 3)] == ("Unknown", 1.0)
    dropped = {(r["row_idx"], r["reason"]) for r in discover_dropped(f)}
    assert dropped == {(3, "unnamed"), (4, "unnamed")}


def discover_dropped(f: ExportFolder):
    from bridgework.operators import ledger

    weekly = f.weekly_meta.select("dataset_id", "version")
    masters = f.masters.join(weekly, ["dataset_id", "version"], "left_semi")
    return ledger.drop_unnamed_rows(f.all_raw_lines, masters, f.sheets).where(F.col("dataset_id") == "w").collect()
