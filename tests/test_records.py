"""JSON of any result, and CSV files whose fields run over lines."""

from __future__ import annotations

import csv
import io
import json
import math

import pytest

from bridgework.functions.records import finite_table, json_records, publish_json
from bridgework.plans import adhoc
from bridgework.sources.files import csv_records
from bridgework.sources.records import read_csv_records
from tests.conftest import csv_rows, grid_cells, notice, write_folder
from tests.test_bridges import LEDGER_CSV

NAN, INF = float("nan"), float("inf")


def test_no_number_at_any_depth_stays_infinite(spark, tmp_path):
    kind = "id long, v double, list array<double>, deep array<struct<a: float, `b.c`: map<string, array<double>>>>, text string"
    rows = [
        (1, NAN, [1.5, INF, None], [(-INF, {"x": [NAN, 2.0], "y": None}), None], "NaN"),
        (2, -0.5, None, [], None),
        (3, None, [], None, ""),
    ]
    want = [(1, None, [1.5, None, None], [(None, {"x": [None, 2.0], "y": None}), None], "NaN"), *rows[1:]]
    table = spark.createDataFrame(rows, kind)
    plain = lambda t: [tuple(r) for r in t.orderBy("id").collect()]
    assert plain(finite_table(table)) == want
    assert plain(publish_json(table, str(tmp_path / "out"))) == want
    texts = [json.loads(r["record"], parse_constant=pytest.fail) for r in json_records(table).collect()]
    assert texts[0]["deep"][0] == {"a": None, "b.c": {"x": [None, 2.0], "y": None}} and texts[1]["text"] is None


def test_series_and_single_values(spark):
    table = spark.createDataFrame([("a", 1.5), ("b", INF)], "team string, total double")
    assert [json.loads(r[0]) for r in json_records(table, "series").collect()] == [{"label": "a", "value": 1.5}, {"label": "b", "value": None}]
    assert [r[0] for r in json_records(table.select("total"), "value").collect()] == ["1.5", "null"]
    assert [r[0] for r in json_records(table.select("team"), "value").collect()] == ['"a"', '"b"']
    with pytest.raises(ValueError):
        json_records(table, "value")


def test_callers_join_a_generic_table_to_the_ledger(spark, tmp_path):
    cells = grid_cells("targets", 1, 1, "Goals", [["head", "goal", "paid"], ["North", 500, True], ["South", 90.5, False]])
    notices = [notice("targets", 1, "goals.xlsx"), notice("shop", 1, "shop.csv")]
    root = write_folder(spark, str(tmp_path), export_files=notices, sheet_cells=cells, csv_lines=csv_rows("shop", 1, LEDGER_CSV))
    sql = "select g.head, max(g.goal) as goal, sum(l.amount) as revenue from {goals} g join {ledger} l on l.rh = g.head where l.week = 0 group by g.head"
    got = {r["head"]: (r["goal"], float(r["revenue"])) for r in adhoc.run_sql(spark, root, sql, goals="targets").collect()}
    assert got == {"North": (500.0, 100.0), "South": (90.5, 250.0)}
    totals = [json.loads(r["record"]) for r in adhoc.adhoc_records(spark, root).collect()]
    assert {"dataset_id": "shop", "team": "Hunting", "week": 1, "revenue": 190.0, "merchants": 2} in totals


ODD_TEXT = 'a,"x, ""y""\nsecond line\r\nthird\rfourth\x0c  end ",1\r\nb"c,"",2\n\n"d",NA,3\nlast," ",'


def test_csv_records_keep_line_breaks_in_quotes():
    assert list(csv_records(ODD_TEXT)) == ['a,"x, ""y""\nsecond line\r\nthird\rfourth\x0c  end ",1', 'b"c,"",2', "", '"d",NA,3', 'last," ",']
    assert list(csv_records("")) == [] and list(csv_records('a,"open\nb\n')) == ['a,"open', "b"]


def test_csv_files_are_read_as_they_were_written(spark, tmp_path):
    texts = ["plain", None, ' "quoted", and\r\nsplit\rup\n', "\x0c \u0085 é🙂", "NULL", "\n" * 3 + "x" * 200_000, "\\", 'ends in \\"', "'"]
    for part in range(2):
        out = io.StringIO()
        writer = csv.writer(out, quoting=csv.QUOTE_NOTNULL, lineterminator="\n")
        writer.writerow(["id", "text", "share"])
        writer.writerows([i, t, i / 2] for i, t in enumerate(texts) if i % 2 == part)
        (tmp_path / f"{part}.csv").write_bytes(out.getvalue().encode())
    got = {r["id"]: (r["text"], r["share"]) for r in read_csv_records(spark, str(tmp_path), "id long, text string, share double").collect()}
    assert got == {i: (None if t == "NULL" else t, i / 2) for i, t in enumerate(texts)}
    assert not math.isnan(got[0][1])
