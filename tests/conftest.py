"""Shared fixtures: one local Spark session and writers for small hand-built export folders."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

import pytest
from pyspark.sql import SparkSession

from bridgework.session import local_session
from bridgework.sources.tables import SCHEMAS

T0 = dt.datetime(2025, 1, 6, 9, 0, 0)


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    s = local_session(app="bridgework-tests", cores=4, memory="6g")
    if not s.sparkContext.getCheckpointDir():
        s.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="bridgework-test-ckpt-"))
    return s


@pytest.fixture(scope="session")
def data_dir() -> str:
    """The folder holding sf0.001, sf0.01 and sf0.1 (from TEST_DATA_DIR)."""
    path = os.environ.get("TEST_DATA_DIR")
    if not path:
        pytest.skip("TEST_DATA_DIR is not set")
    return path


def notice(dataset_id: str, version: int, file_name: str, minutes: int = 0) -> tuple:
    return (dataset_id, version, file_name, f"exports/{dataset_id}/{version}/{file_name}", T0 + dt.timedelta(minutes=minutes), 1000, "upload")


def csv_rows(dataset_id: str, version: int, text: str) -> list[tuple]:
    return [(dataset_id, version, i, line) for i, line in enumerate(text.split("\n"), 1)]


def grid_cells(dataset_id: str, version: int, sheet_idx: int, sheet_name: str, rows: list[list], sheet_rows: int | None = None) -> list[tuple]:
    """Cells of one sheet from a grid; None is an empty cell, other values give (kind, text)."""
    width = max((len(r) for r in rows), default=0)
    height = sheet_rows or len(rows)
    out = []
    for r, row in enumerate(rows, 1):
        for c, v in enumerate(row, 1):
            if v is None:
                continue
            if isinstance(v, bool):
                kind, text = "bool", "TRUE" if v else "FALSE"
            elif isinstance(v, (int, float)):
                kind, text = "number", repr(v) if isinstance(v, float) and not v.is_integer() else str(int(v))
            elif isinstance(v, dt.datetime):
                kind, text = "date", v.strftime("%Y-%m-%d %H:%M:%S")
            else:
                kind, text = "text", v
            out.append((dataset_id, version, sheet_idx, sheet_name, height, width, r, c, kind, text))
    return out


def write_folder(spark: SparkSession, root: str, export_files=(), sheet_cells=(), csv_lines=(), filter_asks=()) -> str:
    """Write the four input tables of an export folder under ``root`` and return it."""
    for name, rows in (("export_files", export_files), ("sheet_cells", sheet_cells), ("csv_lines", csv_lines), ("filter_asks", filter_asks)):
        spark.createDataFrame(list(rows), SCHEMAS[name]).coalesce(1).write.mode("overwrite").parquet(f"{root}/{name}.parquet")
    return root
