"""Lapsed merchants, the history of regional heads, and bridges from raw orders."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import duckdb
import pytest

from bridgework.operators import bridge
from bridgework.operators.orders import REGION_BRIDGE_SQL, region_bridge
from bridgework.plans.orders import orders_bridge

LEDGER = "dataset_id string, version long, merchant string, rh string, amounts map<int,decimal(28,6)>"
WEEKS = "dataset_id string, version long, weeks array<int>"
TABLES = ("orders", "customer", "nation", "region")


def _ledger(spark, rows):
    return spark.createDataFrame([("d", v, m, rh, {w: Decimal(a) for w, a in x.items()}) for v, m, rh, x in rows], LEDGER)


def test_lapsed_merchants(spark):
    rows = [
        (1, "Ash", "North", {1: 5, 2: 7, 5: 0}), (1, "Ash", "East", {1: 5, 2: 1, 5: 0}), (1, "Ash", "West", {1: 5, 2: -3, 5: -1}),
        (1, "Oak", "North", {1: 5, 2: 0, 5: 1}), (1, "Yew", "North", {1: 0, 2: 0, 5: 0}), (1, "Fir", "South", {1: 2, 2: 0, 5: 0}),
    ]
    got = bridge.lapsed_merchants(_ledger(spark, rows), spark.createDataFrame([("d", 1, [1, 2, 5])], WEEKS)).collect()
    assert {tuple(r[1:4]) + (int(r["last_amount"]), tuple(r["heads"])) for r in got} == {("Ash", 2, 1, 5, ("East", "North")), ("Fir", 1, 2, 2, ("South",))}


def test_heads_that_part_and_meet_again(spark):
    rows = [(v, "Ash", "North", {1: 5, 2: v}) for v in (1, 3, 9)] + [(3, "Ash", "North", {1: 0, 2: 4}), (7, "Ash", "East", {1: 5, 2: 2}), (9, "Ash", "East", {1: 5, 2: -2})]
    got = bridge.merchant_head_history(_ledger(spark, rows), spark.createDataFrame([("d", v, [1, 2]) for v in (1, 3, 7, 9)], WEEKS)).collect()
    assert {tuple(r[2:5]) + (int(r["last_amount"]),) for r in got} == {("North", 1, 3, 7), ("North", 9, None, 9), ("East", 7, None, -2)}


def test_orders_that_lack_something(spark):
    day = lambda month: dt.datetime(2024, month, 1)
    orders = [(1, 10.0, day(1)), (1, 4.0, day(7)), (None, 3.0, day(1)), (None, float("nan"), day(4)), (2, float("inf"), day(8)), (9, 2.5, day(4)), (1, 8.0, None), (1, None, day(1))]
    tables = [
        spark.createDataFrame(orders, "o_custkey long, o_totalprice double, o_orderdate timestamp"),
        spark.createDataFrame([(1, 5), (2, None)], "c_custkey long, c_nationkey int"),
        spark.createDataFrame([(5, 0), (5, 0)], "n_nationkey int, n_regionkey int"),
        spark.createDataFrame([(0, "ASIA")], "r_regionkey int, r_name string"),
    ]
    got = {tuple(r[:2]): tuple(map(float, r[2:])) for r in region_bridge(*tables).collect()}
    assert got == {
        ("ASIA", "2024-Q2"): (10, 0, 10, 10, 0, 0, 1), ("ASIA", "2024-Q3"): (0, 4, 4, 0, 4, 1, 0),
        ("Unknown", "2024-Q2"): (3, 2.5, 5.5, 3, 2.5, 1, 1), ("Unknown", "2024-Q3"): (2.5, 0, 2.5, 2.5, 0, 0, 1),
    }
    assert region_bridge(tables[0].limit(0), *tables[1:]).count() == 0


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01"])
def test_orders_match_reference_sql(spark, data_dir, scale):
    con = duckdb.connect()
    for name in TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{data_dir}/{scale}/{name}.parquet')")
    got = sorted(tuple(r) for r in orders_bridge(spark, f"{data_dir}/{scale}").collect())
    assert got and got == sorted(con.execute(REGION_BRIDGE_SQL).fetchall())
