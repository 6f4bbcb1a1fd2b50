"""Rules with results worked out by hand: whose rows a job returns, filters, requests, number text, CSV lines."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import functions as F

from bridgework.functions.text import csv_split, shortest_number_text
from bridgework.operators import bridge
from bridgework.plans import loading, weekly
from bridgework.sources import sinks
from tests.conftest import csv_rows, notice, write_folder
from tests.test_bridges import LEDGER_CSV


def shop(spark, root, dataset_id, *texts):
    notices = [notice(dataset_id, v, f"v{v}.csv", v) for v in range(1, len(texts) + 1)]
    lines = [row for v, text in enumerate(texts, 1) for row in csv_rows(dataset_id, v, text)]
    return write_folder(spark, root, export_files=notices, csv_lines=lines)


def test_jobs_return_only_their_own_folder(spark, tmp_path):
    one, other = (shop(spark, str(tmp_path / name), name, LEDGER_CSV) for name in ("one", "other"))
    jobs = [loading.ledger_from_table, loading.dataset_summary, loading.load_export_folder, weekly.export_detail, weekly.refresh_dashboard]
    for job in jobs:
        for folder, name in ((one, "one"), (other, "other"), (one, "one")):
            assert {r["dataset_id"] for r in job(spark, folder).select("dataset_id").collect()} == {name}, job.__name__


def test_a_new_version_replaces_the_exported_detail(spark, tmp_path):
    folder = shop(spark, str(tmp_path), "shop", LEDGER_CSV)
    before = weekly.export_detail(spark, folder).count()
    shop(spark, str(tmp_path), "shop", LEDGER_CSV, LEDGER_CSV.replace("W_2", "W3"))
    after = weekly.export_detail(spark, folder).collect()
    assert len(after) == before and len({r["file_label"] for r in after}) == 1
    assert "W3" in after[0]["file_label"]


def test_dashboard_tables_change_together(spark, tmp_path):
    folder, out = shop(spark, str(tmp_path / "in"), "shop", LEDGER_CSV), str(tmp_path / "out")
    weekly.refresh_dashboard(spark, folder, out)
    first = sinks.published(spark, out, "totals")
    weekly.refresh_dashboard(spark, folder, out)
    second = sinks.published(spark, out, "totals")
    assert first != second
    assert {r["metric"] for r in spark.read.parquet(second).collect()} == {"revenue", "merchants", "stores"}


def test_empty_filters_keep_every_row(spark, tmp_path):
    folder = shop(spark, str(tmp_path), "shop", LEDGER_CSV)
    assert weekly.filter_dimensions(spark, folder, {}).count() == loading.ledger_from_table(spark, folder).count()


def test_bars_are_rounded_once(spark):
    rows = spark.createDataFrame([(Decimal("1234996"), Decimal("10000000")), (Decimal("-5"), Decimal("10")), (Decimal("0"), Decimal("0"))], "v decimal(38,6), top decimal(38,6)")
    assert [r[0] for r in rows.select(bridge.bar_percent(F.col("v"), F.col("top"))).collect()] == [12.3, 50.0, 0.0]


def test_numbers_are_plain_text(spark):
    cases = {12345678.5: "12345678.5", 0.0005: "0.0005", 1e15: "1000000000000000", -3.0: "-3", 100.0: "100", 120.5: "120.5", 0.0: "0"}
    rows = spark.createDataFrame([(x,) for x in cases], "x double").select("x", shortest_number_text(F.col("x")).alias("t"))
    assert {r["x"]: r["t"] for r in rows.collect()} == cases


def test_csv_lines_split_in_one_pass(spark):
    wide = [f'"a,{i}"' for i in range(20_000)]
    cases = {'5" pipe,6" pipe,x': ['5" pipe', '6" pipe', "x"], 'a,,"b, ""c""",': ["a", "", '"b, ""c"""', ""], "": [""], ",".join(wide): wide}
    rows = spark.createDataFrame([(x,) for x in cases], "x string").select("x", csv_split(F.col("x")).alias("f"))
    assert {r["x"]: r["f"] for r in rows.collect()} == cases
