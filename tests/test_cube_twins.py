"""The filter cube and near-equal merchant names, against plain loops over small random ledgers."""

from __future__ import annotations

import random
from decimal import Decimal
from itertools import combinations, product

from bridgework.operators.cube import PLACE, filter_cube
from bridgework.operators.discover import FILTER_FIELDS
from bridgework.operators.twins import merchant_name_twins

LEDGER = "dataset_id string, merchant string, store decimal(28,6), " + ", ".join(f"{f} string" for f in FILTER_FIELDS) + ", amounts map<int,decimal(28,6)>"


def test_cube_equals_filtering_for_each_combination(spark):
    rng = random.Random(5)
    rows = []
    for dataset, lacking in (("full", ()), ("lean", ("city", "product"))):
        for _ in range(60):
            values = [None if f in lacking else rng.choice(("A", "b", "Unknown")) for f in FILTER_FIELDS]
            amounts = {w: Decimal(rng.choice((-3, 0, 0, 2, 7))) for w in (1, 2)}
            rows.append((dataset, rng.choice("pqrstuvwxyz"), Decimal(rng.randint(0, 3)), *values, amounts))
    lines = spark.createDataFrame(rows, LEDGER)
    weeks = spark.createDataFrame([("full", 1, 2), ("lean", 1, 2), ("empty", 1, 2)], "dataset_id string, prev_week int, curr_week int")
    meta = spark.createDataFrame([("full", ["store"]), ("lean", []), ("empty", [])], "dataset_id string, fields array<string>")

    want = {}
    for dataset in ("full", "lean"):
        mine = [r for r in rows if r[0] == dataset]
        for n in range(len(FILTER_FIELDS) + 1):
            for chosen in combinations(range(len(FILTER_FIELDS)), n):
                for values in product(("a", "b", "unknown"), repeat=n):
                    kept = [r for r in mine if all((r[3 + i] or "").lower() == v for i, v in zip(chosen, values))]
                    if kept:
                        key = [None] * len(FILTER_FIELDS)
                        for i, v in zip(chosen, values):
                            key[i] = v
                        p, c = sum(r[-1][1] for r in kept), sum(r[-1][2] for r in kept)
                        new = sum(max(r[-1][2] - r[-1][1], 0) for r in kept)
                        active = [r for r in kept if r[-1][1] > 0 or r[-1][2] > 0]
                        stores = int(sum(r[2] for r in active)) if dataset == "full" else None
                        want[dataset, *key] = (p, new, p + new, p + new - c, c, len({r[1] for r in active}), stores)
    found = filter_cube(lines, weeks, meta).collect()
    assert len(found) == len(want)
    assert {tuple(r[k] for k in PLACE): tuple(r)[-7:] for r in found} == want


def edits_within_one(a: str, b: str) -> bool:
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) <= 1
    return len(b) - len(a) == 1 and any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


def test_twins_equal_comparing_all_names(spark):
    rng = random.Random(3)
    names = {"".join(rng.choice("aAb  é😀") for _ in range(rng.randint(1, 6))).strip() for _ in range(150)} - {""}
    names |= {"Unknown", "unknow", "Sunrise Mart", "SunriseMart", "Sunrise Mart.", "Sunrise Mxrt", "x" * 3000, "x" * 2999 + "y"}
    rows = [(d, n) for d in ("one", "two") for n in sorted(names) for _ in range(1 + len(n) % 3)] + [("three", "Sunrise Mart")]
    got = merchant_name_twins(spark.createDataFrame(rows, "dataset_id string, merchant string")).collect()
    text = {n: "".join(n.lower().split()) for n in names if n != "Unknown"}
    want = {(a, b, 1 + len(a) % 3, 1 + len(b) % 3) for a, b in combinations(sorted(text), 2) if edits_within_one(text[a], text[b])}
    for dataset in ("one", "two"):
        mine = [tuple(r)[1:] for r in got if r["dataset_id"] == dataset]
        assert len(mine) == len(want) and set(mine) == want
    assert not [r for r in got if r["dataset_id"] == "three"]
