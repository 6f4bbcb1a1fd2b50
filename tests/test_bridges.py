"""Bridges, breakdowns, detail, trends and facets on a seven-line weekly ledger.

The ledger holds a repeated merchant, case variants, a negative amount, a
dormant line, text in a measure and a blank label. It is loaded once as a CSV
snapshot and once as a workbook snapshot; expected values are worked out by
hand from the bridge rules.
"""

from __future__ import annotations

from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from bridgework.operators import bridge
from bridgework.plans import loading
from bridgework.plans.folder import ExportFolder
from tests.conftest import csv_rows, grid_cells, notice, write_folder

LEDGER_CSV = """Merchant Name,Store #,Team,Regional Head,Received,Spillover Amount,W0,W1,W_2
Alder,2,Hunting,North,10,1,100,150,150
Alder,1,HUNTING,North,0,0,0,40,0
Birch,3,Farming,South,20,0,200,0,0
Cedar,4,farming,south,5,2,,80,60
Dogwood,5,Farming,South,pending,0,50,-20,-20
Elm,6,,North,7,0,0,0,0
Fir,1,Hunting,East,0,0,30,0,10"""


def _workbook_rows():
    lines = [line.split(",") for line in LEDGER_CSV.split("\n")]
    rows = [lines[0]]
    for line in lines[1:]:
        row = []
        for i, v in enumerate(line):
            if v == "":
                row.append(None)
            elif i in (1, 4, 5, 6, 7, 8):
                try:
                    row.append(float(v) if "." in v else int(v))
                except ValueError:
                    row.append(v)
            else:
                row.append(v)
        rows.append(row)
    return rows


@pytest.fixture(scope="module", params=["csv", "workbook"])
def folder(request, spark, tmp_path_factory):
    root = str(tmp_path_factory.mktemp(f"ledger-{request.param}"))
    if request.param == "csv":
        write_folder(spark, root, export_files=[notice("shop", 1, "ledger.CSV")], csv_lines=csv_rows("shop", 1, LEDGER_CSV))
    else:
        write_folder(spark, root, export_files=[notice("shop", 1, "ledger.xlsx")], sheet_cells=grid_cells("shop", 1, 1, "Master", _workbook_rows()))
    return ExportFolder.read(spark, root)


def _weeks(spark, prev, curr):
    return spark.createDataFrame([("shop", 1, prev, curr)], "dataset_id string, version long, prev_week int, curr_week int")


def _totals(df):
    r = df.collect()[0]
    return tuple(float(r[c]) for c in bridge.TOTALS)


def test_loads_seven_lines(folder):
    assert folder.lines.count() == 7
    cat = folder.catalog.collect()[0]
    assert cat["kind"] == "revenue_bridge"
    assert cat["weeks"] == [0, 1, 2]


@pytest.mark.parametrize(
    "metric, expected",
    [
        ("revenue", (380, 170, 550, 300, 250)),
        ("merchants", (4, 2, 6, 3, 2)),
        ("stores", (11, 5, 16, 9, 7)),
    ],
)
def test_bridge_w0_to_w1(spark, folder, metric, expected):
    assert _totals(bridge.metric_bridge(folder.lines, _weeks(spark, 0, 1), metric)) == expected


def test_filtered_bridges(spark, folder):
    south = folder.lines.where(bridge.filter_condition({"rh": "SOUTH"}))
    assert _totals(bridge.metric_bridge(south, _weeks(spark, 0, 1), "revenue")) == (250, 80, 330, 270, 60)
    nobody = folder.lines.where(bridge.filter_condition({"rh": "nobody", "team": "All"}))
    assert _totals(bridge.metric_bridge(nobody, _weeks(spark, 0, 1), "revenue")) == (0, 0, 0, 0, 0)


def test_revenue_law_and_swapped_weeks(spark, folder):
    a = _totals(bridge.metric_bridge(folder.lines, _weeks(spark, 0, 2), "revenue"))
    b = _totals(bridge.metric_bridge(folder.lines, _weeks(spark, 2, 0), "revenue"))
    assert a[0] + a[1] - a[3] == a[4]
    assert (a[1], a[3]) == (b[3], b[1])


def test_footprint_and_collections(spark, folder):
    fp = bridge.active_footprint(folder.lines, _weeks(spark, 0, 1), folder.current_weekly).collect()[0]
    assert (fp["merchant_count"], fp["store_count"]) == (5, 16)
    ct = bridge.collection_totals(folder.lines, folder.current_weekly).collect()[0]
    assert (ct["received"], ct["spillover"]) == (Decimal("42.00"), Decimal("3.00"))


def test_head_breakdowns(spark, folder):
    weeks = _weeks(spark, 0, 1)
    rev = {r["rh"]: (float(r["current"]), r["merchants"], r["stores"]) for r in bridge.head_breakdown(folder.lines, weeks, "revenue").collect()}
    assert rev == {"North": (190, 2, 9), "south": (80, 1, 4), "South": (-20, 2, 8), "East": (0, 1, 1)}
    share = {r["rh"]: r["bar_pct"] for r in bridge.share_of_max(bridge.head_breakdown(folder.lines, weeks, "revenue")).collect()}
    assert share == {"North": 100.0, "south": 42.1, "South": 10.5}
    mer = {r["rh"]: (float(r["current"]), r["merchants"], r["stores"]) for r in bridge.head_breakdown(folder.lines, weeks, "merchants").collect()}
    assert mer == {"North": (1, 1, 3), "south": (1, 1, 4)}
    sto = {r["rh"]: (float(r["current"]), r["merchants"], r["stores"]) for r in bridge.head_breakdown(folder.lines, weeks, "stores").collect()}
    assert sto == {"south": (4, 1, 4), "North": (3, 1, 3)}


def test_rank_breakdown_drops_zero_groups(spark, folder):
    weeks = _weeks(spark, 0, 1)
    ranked = bridge.rank_breakdown({"revenue": bridge.head_breakdown(folder.lines, weeks, "revenue")})
    assert [(r["rh"], r["position"]) for r in ranked.orderBy("position").collect()] == [("North", 1), ("south", 2), ("South", 3)]


def test_detail_order(spark, folder):
    rows = bridge.top_detail(folder.lines, _weeks(spark, 0, 1)).orderBy("detail_rank").collect()
    merchants = [r["merchant"] for r in rows]
    assert merchants == ["Alder", "Cedar", "Alder", "Birch", "Fir", "Dogwood"]
    assert [r["detail_rank"] for r in rows] == [1, 2, 3, 4, 5, 6]


def test_trends(folder):
    for metric, expected in (("revenue", [380, 250, 200]), ("merchants", [4, 2, 3]), ("stores", [11, 7, 7])):
        rows = bridge.trend(folder.lines, folder.current_weekly, metric).orderBy("week").collect()
        assert [float(r["value"]) for r in rows] == expected, metric


def test_team_facets_at_latest_week(folder):
    rows = bridge.facet_counts(folder.lines, folder.current_weekly).where(F.col("field") == "team").collect()
    assert {(r["name"], r["merchants"], r["stores"]) for r in rows} == {("Farming", 2, 9), ("Hunting", 2, 3)}


def test_labels_filled_and_case_merged(folder):
    teams = {r["team"] for r in folder.lines.select("team").collect()}
    assert teams == {"Hunting", "Farming", "Unknown"}
    rhs = {r["rh"] for r in folder.lines.select("rh").collect()}
    assert rhs == {"North", "South", "south", "East"}


def test_without_store_column(spark, tmp_path):
    text = "\n".join(",".join(v for i, v in enumerate(line.split(",")) if i != 1) for line in LEDGER_CSV.split("\n"))
    root = write_folder(spark, str(tmp_path), export_files=[notice("shop", 1, "nostore.csv")], csv_lines=csv_rows("shop", 1, text))
    f = ExportFolder.read(spark, root)
    assert _totals(bridge.metric_bridge(f.lines, _weeks(spark, 0, 1), "stores")) == (0, 0, 0, 0, 0)
    assert bridge.active_footprint(f.lines, _weeks(spark, 0, 1), f.current_weekly).collect()[0]["store_count"] is None
    rows = bridge.trend(f.lines, f.current_weekly, "stores").orderBy("week").collect()
    assert [float(r["value"]) for r in rows] == [4, 3, 3]


def test_merchant_movers(spark, folder):
    rows = bridge.merchant_movers(folder.lines, _weeks(spark, 0, 1)).collect()
    got = {(r["direction"], r["position"]): (r["merchant"], float(r["change"]), r["lines"]) for r in rows}
    assert got == {
        ("gain", 1): ("Alder", 90.0, 2),
        ("gain", 2): ("Cedar", 80.0, 1),
        ("loss", 1): ("Birch", -200.0, 1),
        ("loss", 2): ("Dogwood", -70.0, 1),
        ("loss", 3): ("Fir", -30.0, 1),
    }


def test_whole_periods_and_retention(folder):
    weeks = folder.current_weekly
    months = bridge.period_bridge_totals(folder.lines, bridge.period_calendar(weeks), weeks).where("grain = 'month'").collect()
    assert [(r["label"], r["previous_label"], r["week_count"], r["previous_period_total"], float(r["current_period_total"])) for r in months] == [("Month 1", None, 3, None, 830)]
    kept = {(r["cohort_week"], r["week"]): (r["cohort_merchants"], r["active_merchants"], float(r["revenue"])) for r in bridge.merchant_retention(folder.lines, weeks).collect()}
    assert kept == {(0, 0): (4, 4, 380), (0, 1): (4, 1, 170), (0, 2): (4, 2, 140), (1, 1): (1, 1, 80), (1, 2): (1, 1, 60)}


def test_restated_weeks(spark):
    lines = [(1, "Ash", {0: 5, 1: 7}), (3, "Ash", {1: 4, 2: 1}), (3, "Ash", {1: 3, 2: 1}), (3, "Oak", {1: 2, 2: 0}), (1, "Yew", {0: 1, 1: 9})]
    ledger = spark.createDataFrame([("d", v, m, {w: Decimal(a) for w, a in x.items()}) for v, m, x in lines], "dataset_id string, version long, merchant string, amounts map<int,decimal(28,6)>")
    meta = spark.createDataFrame([("d", 1, [0, 1]), ("d", 3, [1, 2])], "dataset_id string, version long, weeks array<int>")
    rows = bridge.snapshot_restatements(ledger, meta).collect()
    assert {(r["version"], r["previous_version"], r["week"], r["merchant"], int(r["previous_amount"]), int(r["current_amount"])) for r in rows} == {(3, 1, 1, "Oak", 0, 2), (3, 1, 1, "Yew", 9, 0)}


def test_load_quality_counts_what_becomes_zero(spark, tmp_path):
    text = "Merchant Name,Regional Head,Store #,Received,W1,W2\nAlder,North,1,pending,100,\\u00a0\nBirch,,\"1,200\",0,NA,0\nCedar, ,2,5,x,-1"
    text = text.replace("\\u00a0", "\u00a0")
    cells = grid_cells("book", 1, 1, "Master", [["Merchant Name", "Regional Head", "Received", "W1"], ["Alder", "North", "7", "100"], [None, "South", 1, 1], ["Birch", "North", True, 5]])
    cells += grid_cells("none", 1, 1, "Master", [["Merchant Name", "Regional Head", "W1"]])
    notices = [notice("csv", 1, "a.csv"), notice("book", 1, "a.xlsx"), notice("none", 1, "b.xlsx")]
    root = write_folder(spark, str(tmp_path), export_files=notices, sheet_cells=cells, csv_lines=csv_rows("csv", 1, text))
    got = {(r["dataset_id"], r["column"]): (r["lines"], r["blank"], r["unusable"]) for r in loading.load_quality(spark, root).collect()}
    assert got == {
        ("csv", "merchant"): (3, 0, 0), ("csv", "rh"): (3, 2, 0), ("csv", "store"): (3, 0, 1), ("csv", "received"): (3, 0, 1), ("csv", "W1"): (3, 1, 1), ("csv", "W2"): (3, 1, 0),
        ("book", "merchant"): (2, 0, 0), ("book", "rh"): (2, 0, 0), ("book", "received"): (2, 0, 1), ("book", "W1"): (2, 0, 1),
        ("none", "merchant"): (0, 0, 0), ("none", "rh"): (0, 0, 0), ("none", "W1"): (0, 0, 0),
    }
