"""Period calendars and request handling (parsing, defaults, similarity repair, answers)."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from bridgework.functions.similarity import similarity, trigrams
from bridgework.operators import bridge
from bridgework.plans.folder import ExportFolder
from tests.conftest import csv_rows, notice, write_folder
from tests.test_bridges import LEDGER_CSV


def _meta(spark, weeks):
    return spark.createDataFrame([("d", 1, weeks)], "dataset_id string, version long, weeks array<int>")


@pytest.mark.parametrize(
    "weeks, months, quarters, pair",
    [
        ([0, 1, 2, 3, 4, 5], {"Month 1": (0, 3), "Month 2": (4, 5)}, {"Q1": (0, 5)}, (4, 5)),
        ([1, 2, 3, 4, 5], {"Month 1": (1, 4), "Month 2": (5, 5)}, {"Q1": (1, 5)}, (4, 5)),
        ([40, 41, 53], {"Month 10": (40, 40), "Month 11": (41, 41), "Month 14": (53, 53)}, {"Q4": (40, 41), "Q5": (53, 53)}, (41, 53)),
        ([202401, 202404, 202414], {"2024-M1": (202401, 202404), "2024-M4": (202414, 202414)}, {"2024-Q1": (202401, 202404), "2024-Q2": (202414, 202414)}, (202404, 202414)),
        ([202452, 202501], {"2024-M13": (202452, 202452), "2025-M1": (202501, 202501)}, {"2024-Q4": (202452, 202452), "2025-Q1": (202501, 202501)}, (202452, 202501)),
        ([7], {"Month 2": (7, 7)}, {"Q1": (7, 7)}, (7, 7)),
    ],
)
def test_periods_and_default_weeks(spark, weeks, months, quarters, pair):
    meta = _meta(spark, weeks)
    periods = bridge.period_calendar(meta).unionByName(bridge.period_calendar_yearweek(meta)).collect()
    got_m = {r["label"]: (r["prev_week"], r["curr_week"]) for r in periods if r["grain"] == "month"}
    got_q = {r["label"]: (r["prev_week"], r["curr_week"]) for r in periods if r["grain"] == "quarter"}
    assert (got_m, got_q) == (months, quarters)
    d = bridge.default_weeks(meta).collect()[0]
    assert (d["prev_week"], d["curr_week"]) == pair


def test_similarity_scores(spark):
    pairs = [("farmng", "farming"), ("zzzz", "farming"), ("esat", "east"), ("lakeside team", "lakeside"), ("abc", "abc"), ("", "")]
    rows = spark.createDataFrame(pairs, "a string, b string")
    got = rows.select("a", similarity(F.col("a"), F.col("b")).alias("s"), F.arrays_overlap(trigrams(F.col("a")), trigrams(F.col("b"))).alias("met")).collect()
    scores = {r["a"]: (round(r["s"], 1), r["met"]) for r in got}
    assert scores == {"farmng": (85.7, True), "zzzz": (0.0, False), "esat": (75.0, True), "lakeside team": (90.0, True), "abc": (100.0, True), "": (100.0, True)}


PAYLOADS = [
    (1, "{}"),
    (2, '```json\n{"metric":"stores","prev_week":"0","curr_week":1}\n```'),
    (3, '{"metric":"profit"}'),
    (4, '{"team":"Farmng"}'),
    (5, '{"team":"zzzz"}'),
    (6, '{"curr_week":99}'),
    (7, '{"curr_week":null}'),
    (8, "not json"),
    (9, '{"rh": "all", "team": "HUNTING", "prev_week": 0, "curr_week": 1}'),
]


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    import datetime as dt

    root = str(tmp_path_factory.mktemp("asks"))
    asks = [(i, "shop", dt.datetime(2025, 2, 1), p) for i, p in PAYLOADS]
    write_folder(spark, root, export_files=[notice("shop", 1, "shop.csv")], csv_lines=csv_rows("shop", 1, LEDGER_CSV), filter_asks=asks)
    return ExportFolder.read(spark, root)
