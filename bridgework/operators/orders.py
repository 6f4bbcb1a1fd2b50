"""Revenue bridges straight from raw orders."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from bridgework.functions.text import round2

#: What ``region_bridge`` returns, over the views orders, customer, nation and region.
REGION_BRIDGE_SQL = """
WITH sales AS (
    SELECT coalesce(r_name, 'Unknown') AS region, o_custkey AS customer, year(o_orderdate) * 4 + quarter(o_orderdate) - 1 AS q,
           sum(CASE WHEN isfinite(o_totalprice) THEN o_totalprice::DECIMAL(38, 2) ELSE 0 END) AS amount
    FROM orders
    LEFT JOIN customer ON o_custkey = c_custkey
    LEFT JOIN (SELECT n_nationkey, min(n_regionkey) AS n_regionkey FROM nation GROUP BY 1) ON c_nationkey = n_nationkey
    LEFT JOIN (SELECT r_regionkey, min(r_name) AS r_name FROM region GROUP BY 1) ON n_regionkey = r_regionkey
    WHERE o_orderdate IS NOT NULL
    GROUP BY 1, 2, 3
), moves AS (
    SELECT region, customer, q, sum(p) AS p, sum(c) AS c
    FROM (SELECT region, customer, q, 0 AS p, amount AS c FROM sales UNION ALL SELECT region, customer, q + 1, amount, 0 FROM sales)
    GROUP BY 1, 2, 3
), grid AS (
    SELECT region, unnest(range((SELECT min(q) + 1 FROM sales), (SELECT max(q) + 1 FROM sales))) AS q
    FROM (SELECT DISTINCT region FROM sales)
)
SELECT region, (q // 4) || '-Q' || (q % 4 + 1), coalesce(sum(p), 0), coalesce(sum(greatest(c - p, 0)), 0), coalesce(sum(p + greatest(c - p, 0)), 0),
       coalesce(sum(greatest(p - c, 0)), 0), coalesce(sum(c), 0), count(*) FILTER (c > 0 AND p <= 0), count(*) FILTER (p > 0 AND c <= 0)
FROM grid LEFT JOIN moves USING (region, q)
GROUP BY region, q
"""


def region_bridge(orders: DataFrame, customers: DataFrame, nations: DataFrame, regions: DataFrame) -> DataFrame:
    """Revenue bridge of every sales region from each calendar quarter to the next.

    Customers are compared with themselves: what they spend more counts as new, what
    they spend less as reduction. Orders without a date are left out, amounts that are
    no number count as 0, and orders without a customer as those of one customer. A
    customer whose region can't be told belongs to 'Unknown'. A quarter without orders
    has rows too. Each order is summed up once and counts in its quarter and the next,
    so quarters are never joined with each other.
    """
    homes = (
        customers.select(F.col("c_custkey").alias("o_custkey"), F.col("c_nationkey").alias("n_nationkey"))
        .join(nations.groupBy("n_nationkey").agg(F.min("n_regionkey").alias("r_regionkey")), "n_nationkey")
        .join(regions.groupBy("r_regionkey").agg(F.min("r_name").alias("region")), "r_regionkey")
        .select("o_custkey", "region")
    )
    amount = F.coalesce(round2(F.col("o_totalprice").try_cast("decimal(38,6)")), F.lit(0))
    quarter = F.year("o_orderdate") * 4 + F.quarter("o_orderdate") - 1
    spent = orders.where("o_orderdate is not null").groupBy("o_custkey", quarter.alias("q")).agg(F.sum(amount).cast("decimal(38,2)").alias("amount"))
    sales = spent.join(homes, "o_custkey", "left").withColumn("region", F.coalesce("region", F.lit("Unknown")))

    none = F.lit(0).cast("decimal(38,2)")
    turns = F.array(F.struct("q", none.alias("p"), F.col("amount").alias("c")), F.struct((F.col("q") + 1).alias("q"), F.col("amount").alias("p"), none.alias("c")))
    moves = sales.select("region", "o_custkey", F.inline(turns)).groupBy("region", "o_custkey", "q").agg(F.sum("p").alias("p"), F.sum("c").alias("c"))
    p, c = F.col("p"), F.col("c")
    sums = moves.groupBy("region", "q").agg(
        F.sum(p).alias("previous_total"), F.sum(F.greatest(c - p, none)).alias("new_opportunities"), F.sum(F.greatest(p - c, none)).alias("reduction"),
        F.sum(c).alias("current_total"), F.count_if((c > 0) & (p <= 0)).alias("gained_customers"), F.count_if((p > 0) & (c <= 0)).alias("lost_customers"),
    )
    # One row for each region, so the window without a key stays small.
    spans = sales.groupBy("region").agg(F.min("q").alias("low"), F.max("q").alias("high"))
    spans = spans.select("region", F.min("low").over(Window.partitionBy()).alias("low"), F.max("high").over(Window.partitionBy()).alias("high"))
    grid = spans.where("low < high").select("region", F.explode(F.sequence(F.col("low") + 1, F.col("high"))).alias("q"))
    total = lambda name: F.coalesce(F.col(name), none).cast("decimal(38,2)")
    count = lambda name: F.coalesce(F.col(name), F.lit(0)).cast("bigint").alias(name)
    return grid.join(sums, ["region", "q"], "left").select(
        "region", F.format_string("%d-Q%d", F.floor(F.col("q") / 4), F.col("q") % 4 + 1).alias("quarter"),
        total("previous_total").alias("previous_total"), total("new_opportunities").alias("new_opportunities"),
        (total("previous_total") + total("new_opportunities")).cast("decimal(38,2)").alias("subtotal"),
        total("reduction").alias("reduction"), total("current_total").alias("current_total"), count("gained_customers"), count("lost_customers"),
    )
