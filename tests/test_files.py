"""Decoding raw export files: a small workbook and a CSV file become cells and lines the loader accepts."""

from __future__ import annotations

import datetime as dt
import os
import zipfile

from bridgework.operators import bridge
from bridgework.plans.folder import ExportFolder
from bridgework.sources.files import decode_workbook, read_export_files
from bridgework.sources.tables import EXPORT_FILES
from tests.test_bridges import LEDGER_CSV

MAIN = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
RELS = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"


def _col(n: int) -> str:
    s = ""
    while n:
        n, r = divmod(n - 1, 26)
        s = chr(65 + r) + s
    return s


def write_xlsx(path: str, sheets: dict[str, list[list]]) -> None:
    """A minimal workbook writer for tests: shared strings, numbers, booleans and dates (style 1)."""
    strings: list[str] = []
    parts = {}
    for i, (name, rows) in enumerate(sheets.items(), 1):
        xml_rows = []
        for r, row in enumerate(rows, 1):
            cells = []
            for c, v in enumerate(row, 1):
                ref = f"{_col(c)}{r}"
                if v is None:
                    continue
                if isinstance(v, bool):
                    cells.append(f'<c r="{ref}" t="b"><v>{int(v)}</v></c>')
                elif isinstance(v, (int, float)):
                    cells.append(f'<c r="{ref}"><v>{v}</v></c>')
                elif isinstance(v, dt.datetime):
                    serial = (v - dt.datetime(1899, 12, 30)).total_seconds() / 86400
                    cells.append(f'<c r="{ref}" s="1"><v>{serial}</v></c>')
                else:
                    strings.append(str(v))
                    cells.append(f'<c r="{ref}" t="s"><v>{len(strings) - 1}</v></c>')
            xml_rows.append(f'<row r="{r}">{"".join(cells)}</row>')
        parts[f"xl/worksheets/sheet{i}.xml"] = f'<worksheet xmlns="{MAIN}"><sheetData>{"".join(xml_rows)}</sheetData></worksheet>'
    sheet_list = "".join(f'<sheet name="{n}" sheetId="{i}" r:id="rId{i}"/>' for i, n in enumerate(sheets, 1))
    parts["xl/workbook.xml"] = f'<workbook xmlns="{MAIN}" xmlns:r="{RELS}"><sheets>{sheet_list}</sheets></workbook>'
    rels = "".join(
        f'<Relationship Id="rId{i}" Type="{RELS}/worksheet" Target="worksheets/sheet{i}.xml"/>' for i in range(1, len(sheets) + 1)
    )
    parts["xl/_rels/workbook.xml.rels"] = f'<Relationships xmlns="http://schemas.openxmlformats.org/package/2006/relationships">{rels}</Relationships>'
    sst = "".join(f"<si><t>{s}</t></si>" for s in strings)
    parts["xl/sharedStrings.xml"] = f'<sst xmlns="{MAIN}">{sst}</sst>'
    parts["xl/styles.xml"] = f'<styleSheet xmlns="{MAIN}"><cellXfs><xf numFmtId="0"/><xf numFmtId="14"/></cellXfs></styleSheet>'
    with zipfile.ZipFile(path, "w") as zf:
        for name, body in parts.items():
            zf.writestr(name, body)


def test_decode_workbook_kinds(tmp_path):
    path = str(tmp_path / "k.xlsx")
    write_xlsx(path, {"S": [["name", "n", "flag", "day"], ["a", 1250.5, True, dt.datetime(2025, 3, 1)], ["b", 3, False, None]]})
    cells = {(r, c): (k, t) for _, _, _, _, r, c, k, t in decode_workbook(open(path, "rb").read())}
    assert cells[(2, 2)] == ("number", "1250.5") and cells[(3, 2)] == ("number", "3")
    assert cells[(2, 3)] == ("bool", "TRUE") and cells[(3, 3)] == ("bool", "FALSE")
    assert cells[(2, 4)] == ("date", "2025-03-01 00:00:00")
    assert cells[(1, 1)] == ("text", "name")


def test_folder_of_files_loads(spark, tmp_path):
    root = str(tmp_path / "files")
    rows = [line.split(",") for line in LEDGER_CSV.split("\n")]
    grid = [rows[0]] + [[(float(v) if i >= 6 and v not in ("",) else v) if v != "" else None for i, v in enumerate(r)] for r in rows[1:]]
    os.makedirs(f"{root}/exports/wb/1")
    os.makedirs(f"{root}/exports/cs/1")
    write_xlsx(f"{root}/exports/wb/1/ledger.xlsx", {"Master": grid})
    with open(f"{root}/exports/cs/1/ledger.csv", "w") as fh:
        fh.write(LEDGER_CSV + "\n")
    notices = [
        ("wb", 1, "ledger.xlsx", "exports/wb/1/ledger.xlsx", dt.datetime(2025, 1, 1), 1, "upload"),
        ("cs", 1, "ledger.csv", "exports/cs/1/ledger.csv", dt.datetime(2025, 1, 1), 1, "upload"),
    ]
    export_files = spark.createDataFrame(notices, EXPORT_FILES)
    cells, lines = read_export_files(spark, export_files, root)
    f = ExportFolder(export_files, cells, lines)
    weeks = spark.createDataFrame([("wb", 0, 1), ("cs", 0, 1)], "dataset_id string, prev_week int, curr_week int")
    got = {r["dataset_id"]: [float(r[c]) for c in bridge.TOTALS] for r in bridge.metric_bridge(f.lines, weeks, "revenue").collect()}
    assert got == {"wb": [380, 170, 550, 300, 250], "cs": [380, 170, 550, 300, 250]}
