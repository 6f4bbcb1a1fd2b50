"""Jobs that are plain SQL over the inputs agree with their reference SQL run in DuckDB."""

from __future__ import annotations

import duckdb
import pytest

from bridgework.operators.discover import MASTER_SHEET_SQL, SHEET_QUALITY_SQL, WEEKLY_HEADER_ROWS_SQL
from bridgework.plans import loading
from bridgework.sources.snapshots import SNAPSHOT_ROUTES_SQL, WORKBOOK_CELLS_SQL

CASES = [
    (loading.scan_auto, SNAPSHOT_ROUTES_SQL),
    (loading.scan_workbooks, WORKBOOK_CELLS_SQL),
    (loading.detect_weekly_header, WEEKLY_HEADER_ROWS_SQL),
    (loading.sheet_quality, SHEET_QUALITY_SQL),
    (loading.pick_master_sheet, MASTER_SHEET_SQL),
]


def _duck(folder: str, sql: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in ("export_files", "sheet_cells", "csv_lines", "filter_asks"):
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{folder}/{name}.parquet')")
    return con.execute(sql).fetchall()


@pytest.mark.parametrize("job, sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01"])
def test_job_matches_reference_sql(spark, data_dir, job, sql, scale):
    folder = f"{data_dir}/{scale}"
    got = sorted(tuple(r) for r in job(spark, folder).collect())
    want = sorted(tuple(r) for r in _duck(folder, sql))
    assert len(got) == len(want)
    assert got == want
