"""CSV reading rules: quoting, missing-value markers, header names, short and over-long lines."""

from __future__ import annotations

from bridgework.plans.folder import ExportFolder
from bridgework.sources import snapshots as snap
from tests.conftest import csv_rows, notice, write_folder

TEXT = 'a,,a,b\n"x, y","say ""hi""",NA,1\n,N/A,null\n\n"1,250.00",-,nan,None'


def test_fields_and_names(spark, tmp_path):
    root = write_folder(spark, str(tmp_path), export_files=[notice("c", 1, "t.Csv")], csv_lines=csv_rows("c", 1, TEXT))
    f = ExportFolder.read(spark, root)
    cells = {(r["line_no"], r["col_idx"]): (r["header"], r["value"]) for r in snap.scan_csv(f.csv_parsed, f.csv_files).collect()}
    assert cells[(2, 1)] == ("a", "x, y")
    assert cells[(2, 2)] == ("Unnamed: 1", 'say "hi"')
    assert cells[(2, 3)] == ("a.1", None)
    assert cells[(2, 4)] == ("b", "1")
    assert cells[(3, 1)] == ("a", None) and cells[(3, 2)] == ("Unnamed: 1", None) and cells[(3, 4)] == ("b", None)
    assert cells[(5, 1)] == ("a", "1,250.00") and cells[(5, 2)] == ("Unnamed: 1", "-")
    assert not any(k[0] == 4 for k in cells), "a blank line is skipped"
    loads = {r["dataset_id"]: r["data_rows"] for r in f.generic_loads.collect()}
    assert loads == {"c": 3}


def test_unreadable_files(spark, tmp_path):
    root = write_folder(
        spark,
        str(tmp_path),
        export_files=[notice("wide", 1, "w.csv"), notice("nul", 1, "n.csv"), notice("empty", 1, "e.csv"), notice("hdr", 1, "h.csv")],
        csv_lines=csv_rows("wide", 1, "a,b\n1,2,3") + csv_rows("nul", 1, "a\u0000b") + csv_rows("hdr", 1, "only,header"),
    )
    kinds = {r["dataset_id"]: (r["kind"], r["error"] is not None) for r in ExportFolder.read(spark, root).classification.collect()}
    assert kinds == {"wide": ("error", True), "nul": ("error", True), "empty": ("error", True), "hdr": ("generic", False)}
