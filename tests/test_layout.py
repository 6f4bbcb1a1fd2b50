"""How tables are laid out and joined: work and files follow the rows, not the number of tasks or snapshots."""

from __future__ import annotations

from pathlib import Path

from bridgework.operators import bridge, ledger
from bridgework.plans.folder import ExportFolder
from bridgework.sources import sinks
from tests.conftest import csv_rows, notice, write_folder
from tests.test_bridges import LEDGER_CSV


def test_keyed_tables_have_few_files(spark, tmp_path):
    rows = spark.range(0, 240, 1, 8).selectExpr("concat('d', id % 3) as dataset_id", "id % 2 as version", "id")
    written = sinks.write_keyed(rows, str(tmp_path / "keyed"))
    assert len(list(Path(tmp_path / "keyed").rglob("part-*.parquet"))) == 6
    assert sorted(r["id"] for r in written.collect()) == list(range(240))


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_lines_meet_written_metadata(spark, tmp_path):
    root = write_folder(spark, str(tmp_path), export_files=[notice("shop", 1, "shop.csv")], csv_lines=csv_rows("shop", 1, LEDGER_CSV))
    f = ExportFolder.read(spark, root)
    assert plan(bridge.with_weeks(f.lines, f.default_weeks)).count("Join") == 1
    assert "Exchange hashpartitioning" not in plan(f.generic_values)
    assert "SortAggregate" not in plan(ledger.canonical_case(f.lines))
