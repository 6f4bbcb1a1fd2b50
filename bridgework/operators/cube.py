"""The bridge and the counts of every combination of filter values, computed in one pass over the ledger.

Lines are first added up per combination of all six values, which leaves as many rows
as there are such combinations, whatever the number of lines. Only those rows are
repeated for the 64 choices of fields to filter by.

Distinct merchants can't be added up like amounts. But most merchants have one
combination of values, and these can: each counts once wherever its combination does.
Only merchants with several combinations are repeated by name.
"""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bridgework.operators.bridge import TOTALS, totals_for, with_weeks
from bridgework.operators.discover import FILTER_FIELDS

PLACE = ["dataset_id", *FILTER_FIELDS]
REVENUE = ["rev_prev", "rev_new", "rev_red", "rev_curr"]


def every_choice(rows: DataFrame, keys: list[str], *sums: Column) -> DataFrame:
    """Rows grouped by ``keys`` and every choice of filter fields; a field that is not chosen is null.

    A field that a dataset lacks is null in its rows and never chosen.
    """
    choices = [[*keys, *fields] for n in range(len(FILTER_FIELDS) + 1) for fields in combinations(FILTER_FIELDS, n)]
    left_out = [F.grouping(f).alias(f"_no_{f}") for f in FILTER_FIELDS]
    grouped = rows.groupingSets(choices, *keys, *FILTER_FIELDS).agg(*sums, *left_out)
    for f in FILTER_FIELDS:
        grouped = grouped.where((F.col(f"_no_{f}") == 1) | F.col(f).isNotNull()).drop(f"_no_{f}")
    return grouped


def filter_cube(lines: DataFrame, weeks: DataFrame, meta: DataFrame) -> DataFrame:
    """Per dataset and combination of filter values that some line has: revenue bridge, active merchants and their stores.

    Values are in lower case; null means no filter on that field. The store count is
    null for a dataset without stores.
    """
    p, c, zero = F.col("p"), F.col("c"), F.lit(0)
    pairs = with_weeks(lines, weeks).withColumns({f: F.lower(f) for f in FILTER_FIELDS}).withColumn("active", (p > 0) | (c > 0))
    by_merchant = pairs.groupBy(*PLACE, "merchant").agg(
        F.sum("p").alias("rev_prev"),
        F.sum(F.greatest(c - p, zero)).alias("rev_new"),
        F.sum(F.greatest(p - c, zero)).alias("rev_red"),
        F.sum("c").alias("rev_curr"),
        F.sum(F.when(F.col("active"), F.col("store"))).alias("stores"),
        F.bool_or("active").alias("active"),
    )
    places = by_merchant.where("active").groupBy("dataset_id", "merchant").agg(F.count("*").alias("places"))
    marked = by_merchant.join(places, ["dataset_id", "merchant"], "left")

    sums = marked.groupBy(*PLACE).agg(*[F.sum(x).alias(x) for x in (*REVENUE, "stores")], F.count_if(F.expr("active and places = 1")).alias("merchants"))
    added = every_choice(sums, ["dataset_id"], *[F.sum(x).alias(x) for x in (*REVENUE, "stores", "merchants")])
    named = every_choice(marked.where("active and places > 1"), ["dataset_id", "merchant"], F.lit(1).alias("merchants"))
    shared = named.groupBy(*PLACE).agg(F.count("*").alias("merchants"))
    cube = added.unionByName(shared, allowMissingColumns=True).groupBy(*PLACE).agg(*[F.sum(x).alias(x) for x in (*REVENUE, "stores", "merchants")])

    known = weeks.select("dataset_id", "prev_week", "curr_week").join(meta.select("dataset_id", F.array_contains("fields", F.lit("store")).alias("has_store")), "dataset_id")
    return (
        cube.select(*PLACE, *totals_for("revenue"), "merchants", "stores")
        .join(known, "dataset_id")
        .select(
            *PLACE,
            F.col("prev_week").cast("int"),
            F.col("curr_week").cast("int"),
            *TOTALS,
            F.col("merchants").cast("long").alias("merchant_count"),
            F.when(F.col("has_store"), F.coalesce(F.col("stores").cast("long"), F.lit(0))).alias("store_count"),
        )
    )
