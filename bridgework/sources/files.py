"""Decode raw export files into the ``sheet_cells`` and ``csv_lines`` tables.

The files named by the arrival log are read with Spark's ``binaryFile`` source
and decoded per file inside ``mapInPandas``: a workbook (``.xlsx``, a zip of
XML parts) becomes one row per non-empty cell with its kind and text, a CSV
file becomes one row per line. One file cannot be split, so the work spreads
across files; a file that cannot be decoded yields no rows (the loader then
reports it as unreadable) instead of failing the job.
"""

from __future__ import annotations

import datetime as dt
import io
import re
import sys
import zipfile
from decimal import Decimal
from xml.etree import ElementTree

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bridgework.sources.tables import CSV_LINES, SHEET_CELLS

NS = {"m": "http://schemas.openxmlformats.org/spreadsheetml/2006/main"}
REL = "{http://schemas.openxmlformats.org/officeDocument/2006/relationships}id"
# Built-in number formats that show dates or times.
DATE_FORMAT_IDS = set(range(14, 23)) | {45, 46, 47}
CELL_REF = re.compile(r"([A-Z]+)([0-9]+)")


def _col_number(letters: str) -> int:
    n = 0
    for ch in letters:
        n = n * 26 + ord(ch) - 64
    return n


def _number_text(x: float) -> str:
    return str(int(x)) if x == int(x) else format(Decimal(repr(x)), "f")


def _is_date_format(code: str) -> bool:
    plain = re.sub(r'"[^"]*"|\[[^\]]*\]|\\.', "", code).lower()
    return bool(re.search(r"[ymdhs]", plain)) and "general" not in plain


def _date_styles(zf: zipfile.ZipFile) -> set[int]:
    try:
        root = ElementTree.fromstring(zf.read("xl/styles.xml"))
    except KeyError:
        return set()
    custom = {int(n.get("numFmtId")): n.get("formatCode", "") for n in root.iterfind("m:numFmts/m:numFmt", NS)}
    out = set()
    for i, xf in enumerate(root.iterfind("m:cellXfs/m:xf", NS)):
        fid = int(xf.get("numFmtId", "0"))
        if fid in DATE_FORMAT_IDS or (fid in custom and _is_date_format(custom[fid])):
            out.add(i)
    return out


def _text_of(node) -> str:
    return "".join(t.text or "" for t in node.iter(f"{{{NS['m']}}}t"))


def decode_workbook(content: bytes) -> list[tuple]:
    """(sheet_idx, sheet_name, sheet_rows, sheet_cols, row_idx, col_idx, kind, text) of every non-empty cell."""
    zf = zipfile.ZipFile(io.BytesIO(content))
    book = ElementTree.fromstring(zf.read("xl/workbook.xml"))
    base = dt.datetime(1904, 1, 1) if any(p.get("date1904") in ("1", "true") for p in book.iterfind("m:workbookPr", NS)) else dt.datetime(1899, 12, 30)
    rels = ElementTree.fromstring(zf.read("xl/_rels/workbook.xml.rels"))
    targets = {r.get("Id"): r.get("Target") for r in rels}
    try:
        shared = [_text_of(si) for si in ElementTree.fromstring(zf.read("xl/sharedStrings.xml")).iterfind("m:si", NS)]
    except KeyError:
        shared = []
    dates = _date_styles(zf)
    out = []
    for sheet_idx, sheet in enumerate(book.iterfind("m:sheets/m:sheet", NS), 1):
        target = targets[sheet.get(REL)].lstrip("/")
        part = target if target.startswith("xl/") else f"xl/{target}"
        root = ElementTree.fromstring(zf.read(part))
        cells = []
        for c in root.iterfind("m:sheetData/m:row/m:c", NS):
            m = CELL_REF.match(c.get("r", ""))
            if not m:
                continue
            col, row = _col_number(m.group(1)), int(m.group(2))
            t, v = c.get("t", "n"), c.find("m:v", NS)
            if t == "inlineStr":
                kind, text = "text", _text_of(c)
            elif v is None or v.text is None:
                continue
            elif t == "s":
                kind, text = "text", shared[int(v.text)]
            elif t in ("str", "e"):
                kind, text = "text", v.text
            elif t == "b":
                kind, text = "bool", "TRUE" if v.text.strip() in ("1", "true") else "FALSE"
            elif t == "d":
                kind, text = "date", v.text.replace("T", " ")[:19]
            elif int(c.get("s", "0")) in dates:
                kind, text = "date", (base + dt.timedelta(days=float(v.text))).strftime("%Y-%m-%d %H:%M:%S")
            else:
                kind, text = "number", _number_text(float(v.text))
            if text == "" and kind == "text":
                continue
            cells.append((row, col, kind, text))
        dim = root.find("m:dimension", NS)
        rows = max((r for r, _, _, _ in cells), default=0)
        cols = max((c for _, c, _, _ in cells), default=0)
        if dim is not None and ":" in dim.get("ref", ""):
            end = CELL_REF.match(dim.get("ref").split(":")[1])
            if end:
                rows, cols = max(rows, int(end.group(2))), max(cols, _col_number(end.group(1)))
        out.extend((sheet_idx, sheet.get("name"), rows, cols, r, c, k, t) for r, c, k, t in cells)
    return out


def _decode_workbooks(batches):
    for pdf in batches:
        rows = []
        for ds, ver, content in zip(pdf.dataset_id, pdf.version, pdf.content):
            try:
                rows.extend((ds, ver, *cell) for cell in decode_workbook(bytes(content)))
            except Exception:
                continue
        yield pd.DataFrame(rows, columns=[f.name for f in SHEET_CELLS.fields])


#: A whole quoted field, or the end of a record.
RECORD_END = re.compile(r'(?<![^,\r\n])"[^"]*+(?:""[^"]*+)*+"(?=[,\r\n]|\Z)|(?P<end>\r\n|\r|\n)')


def csv_records(text: str):
    """The records of a CSV text: its lines, but for line breaks inside quoted fields."""
    start = 0
    for found in RECORD_END.finditer(text):
        if found["end"]:
            yield text[start : found.start()]
            start = found.end()
    if start < len(text):
        yield text[start:]


def _decode_csvs(batches):
    for pdf in batches:
        rows = []
        for ds, ver, content in zip(pdf.dataset_id, pdf.version, pdf.content):
            text = bytes(content).decode("utf-8", errors="replace").lstrip("\ufeff")
            rows.extend((ds, ver, i, line) for i, line in enumerate(csv_records(text), 1))
        yield pd.DataFrame(rows, columns=[f.name for f in CSV_LINES.fields])


# Ship this module's code with the tasks, so executors need not have the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def read_export_files(spark: SparkSession, export_files: DataFrame, root: str) -> tuple[DataFrame, DataFrame]:
    """Decode every listed snapshot file into (sheet_cells, csv_lines) DataFrames.

    ``path`` in the arrival log is taken relative to ``root``.
    """
    snaps = export_files.groupBy("dataset_id", "version").agg(F.min("path").alias("path"), F.min("file_name").alias("file_name"))
    snaps = snaps.withColumn("is_csv", F.lower("file_name").endswith(".csv"))
    base = root.rstrip("/")
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(base)
    rel = F.expr(f"substring(path, instr(path, '{base}/') + {len(base) + 1})")
    files = files.select(rel.alias("path"), "content")
    keyed = snaps.join(files, "path", "inner")
    cells = keyed.where(~F.col("is_csv")).select("dataset_id", "version", "content").mapInPandas(_decode_workbooks, SHEET_CELLS)
    lines = keyed.where(F.col("is_csv")).select("dataset_id", "version", "content").mapInPandas(_decode_csvs, CSV_LINES)
    return cells, lines
