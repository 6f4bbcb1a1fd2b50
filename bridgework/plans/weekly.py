"""Weekly-ledger jobs over an export folder: bridges, breakdowns, detail, trends, facets and periods.

Each job takes ``(spark, folder)``, where ``folder`` holds the export tables,
and returns a DataFrame. All of them start from the current weekly snapshot of
every dataset and its default weeks (the two latest weeks).
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bridgework.operators import bridge, cube, ledger, twins
from bridgework.operators.bridge import filter_condition
from bridgework.plans.folder import ExportFolder, folder_tag
from bridgework.session import work_path
from bridgework.sources import sinks


def _folder(spark: SparkSession, folder: str) -> ExportFolder:
    return ExportFolder.read(spark, folder)


def default_weeks(spark: SparkSession, folder: str) -> DataFrame:
    """The two latest weeks of every weekly dataset, or the only week twice."""
    f = _folder(spark, folder)
    return f.default_weeks.select("dataset_id", F.col("prev_week").cast("int"), F.col("curr_week").cast("int"))


def revenue_bridge(spark: SparkSession, folder: str) -> DataFrame:
    """Revenue bridge per weekly dataset between its two latest weeks."""
    f = _folder(spark, folder)
    return bridge.metric_bridge(f.lines, f.default_weeks, "revenue")


def merchant_bridge(spark: SparkSession, folder: str) -> DataFrame:
    """Merchant-count bridge per weekly dataset between its two latest weeks."""
    f = _folder(spark, folder)
    return bridge.metric_bridge(f.lines, f.default_weeks, "merchants")


def store_bridge(spark: SparkSession, folder: str) -> DataFrame:
    """Store-count bridge per weekly dataset between its two latest weeks."""
    f = _folder(spark, folder)
    return bridge.metric_bridge(f.lines, f.default_weeks, "stores")


def active_footprint(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct merchants and total stores among lines active in either of the two latest weeks."""
    f = _folder(spark, folder)
    return bridge.active_footprint(f.lines, f.default_weeks, f.current_weekly)


def collection_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Received and spillover totals per weekly dataset over all lines."""
    f = _folder(spark, folder)
    return bridge.collection_totals(f.lines, f.current_weekly)


def _breakdown(spark: SparkSession, folder: str, metric: str) -> DataFrame:
    f = _folder(spark, folder)
    return bridge.head_breakdown(f.lines, f.default_weeks, metric).drop("exact")


def head_breakdown_revenue(spark: SparkSession, folder: str) -> DataFrame:
    """Per regional head: current-week revenue, distinct merchants and stores over all lines."""
    return _breakdown(spark, folder, "revenue")


def head_breakdown_merchants(spark: SparkSession, folder: str) -> DataFrame:
    """Per regional head: distinct currently active merchants and their stores."""
    return _breakdown(spark, folder, "merchants")


def head_breakdown_stores(spark: SparkSession, folder: str) -> DataFrame:
    """Per regional head: stores of currently active lines, with distinct merchants."""
    return _breakdown(spark, folder, "stores")


def share_of_max(spark: SparkSession, folder: str) -> DataFrame:
    """Bar length per regional head: |current revenue| as a percentage of the dataset's largest."""
    f = _folder(spark, folder)
    return bridge.share_of_max(bridge.head_breakdown(f.lines, f.default_weeks, "revenue"))


def rank_breakdown(spark: SparkSession, folder: str) -> DataFrame:
    """Regional heads ranked per dataset and metric by signed current value, zero groups dropped."""
    f = _folder(spark, folder)
    return bridge.rank_breakdown({m: bridge.head_breakdown(f.lines, f.default_weeks, m) for m in bridge.METRICS})


def top_detail(spark: SparkSession, folder: str) -> DataFrame:
    """Top 500 moving lines per weekly dataset by current-week amount."""
    f = _folder(spark, folder)
    return bridge.top_detail(f.lines, f.default_weeks)


def row_movements(spark: SparkSession, folder: str) -> DataFrame:
    """Per ledger line: revenue gained and lost between the default weeks."""
    f = _folder(spark, folder)
    return bridge.row_movements(bridge.with_weeks(f.lines, f.default_weeks)).select(
        "dataset_id", "row_id", F.col("prev_week").cast("int"), F.col("curr_week").cast("int"),
        "previous_week", "current_week", "new_opportunities", "reduction",
    )


def activity_flags(spark: SparkSession, folder: str) -> DataFrame:
    """Per ledger line: whether it became active or churned between the default weeks."""
    f = _folder(spark, folder)
    return bridge.activity_flags(bridge.with_weeks(f.lines, f.default_weeks))


def trend_revenue(spark: SparkSession, folder: str) -> DataFrame:
    """Total revenue of every week of every weekly dataset."""
    f = _folder(spark, folder)
    return bridge.trend(f.lines, f.current_weekly, "revenue")


def trend_merchants(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct active merchants in every week of every weekly dataset."""
    f = _folder(spark, folder)
    return bridge.trend(f.lines, f.current_weekly, "merchants")


def trend_stores(spark: SparkSession, folder: str) -> DataFrame:
    """Stores of active lines in every week of every weekly dataset."""
    f = _folder(spark, folder)
    return bridge.trend(f.lines, f.current_weekly, "stores")


def approx_trend_merchants(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate distinct active merchants per week (HyperLogLog++), for very large ledgers."""
    f = _folder(spark, folder)
    return bridge.trend(f.lines, f.current_weekly, "merchants", approx=True)


def facet_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Per value of six dimensions: distinct merchants and stores on lines with a non-zero latest week."""
    f = _folder(spark, folder)
    return bridge.facet_counts(f.lines, f.current_weekly)


def approx_facet_merchants(spark: SparkSession, folder: str) -> DataFrame:
    """As facet_counts, with merchants estimated by HyperLogLog++."""
    f = _folder(spark, folder)
    return bridge.facet_counts(f.lines, f.current_weekly, approx=True)


def dimension_domains(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct cleaned values of the six filter dimensions of every weekly dataset."""
    f = _folder(spark, folder)
    return bridge.dimension_domains(f.lines)


def period_calendar(spark: SparkSession, folder: str) -> DataFrame:
    """Ordinal weeks grouped into months of 4 and quarters of 13 weeks."""
    f = _folder(spark, folder)
    return bridge.period_calendar(f.current_weekly)


def period_calendar_yearweek(spark: SparkSession, folder: str) -> DataFrame:
    """Year-week numbers grouped into labelled months and quarters per year."""
    f = _folder(spark, folder)
    return bridge.period_calendar_yearweek(f.current_weekly)


def period_bridge(spark: SparkSession, folder: str) -> DataFrame:
    """Revenue bridge inside every month and quarter, from the period's first to last week."""
    f = _folder(spark, folder)
    periods = bridge.period_calendar(f.current_weekly).unionByName(bridge.period_calendar_yearweek(f.current_weekly))
    return bridge.period_bridge(f.lines, periods)


def period_bridge_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Revenue bridge from each whole month or quarter to the next, over all weeks of both."""
    f = _folder(spark, folder)
    periods = bridge.period_calendar(f.current_weekly).unionByName(bridge.period_calendar_yearweek(f.current_weekly))
    return bridge.period_bridge_totals(f.lines, periods, f.current_weekly)


def merchant_retention(spark: SparkSession, folder: str) -> DataFrame:
    """Merchants by their first active week: how many are still active, and their revenue, in each later week."""
    f = _folder(spark, folder)
    return bridge.merchant_retention(f.lines, f.current_weekly)


def snapshot_restatements(spark: SparkSession, folder: str) -> DataFrame:
    """Merchants whose revenue in an already reported week was changed by a newer export."""
    f = _folder(spark, folder)
    return bridge.snapshot_restatements(f.all_lines, f.weekly_meta)


def consecutive_week_bridges(spark: SparkSession, folder: str) -> DataFrame:
    """Revenue bridge for every pair of adjacent weeks: the week-by-week movement series."""
    f = _folder(spark, folder)
    return bridge.consecutive_week_bridges(f.lines, f.current_weekly)


def tab_bridges(spark: SparkSession, folder: str) -> DataFrame:
    """Revenue bridge at the default weeks for every team and every merchant type."""
    f = _folder(spark, folder)
    return bridge.tab_bridges(f.lines, f.default_weeks, bridge.dimension_domains(f.lines))


DEFAULT_FILTERS = {"team": "FARMING", "segment": "All", "city": None, "region": None, "product": None, "rh": None}


def filter_dimensions(spark: SparkSession, folder: str, filters: dict | None = None) -> DataFrame:
    """Ledger rows of the current snapshots matching up to six dimension filters (case-insensitive).

    Without ``filters`` these are the farming team's rows; an empty dict keeps every row.
    """
    f = _folder(spark, folder)
    kept = f.lines.where(filter_condition(DEFAULT_FILTERS if filters is None else filters))
    return ledger.ledger_long(kept)


def export_detail(spark: SparkSession, folder: str, out: str | None = None, fmt: str = "parquet") -> DataFrame:
    """Write each weekly dataset's top-500 detail to a folder named by its weeks and metric; return what was written."""
    f = _folder(spark, folder)
    top = bridge.top_detail(f.lines, f.default_weeks)
    detail = top.join(f.default_weeks.select("dataset_id", "prev_week", "curr_week"), "dataset_id")
    label = F.concat(F.lit("export_W"), F.col("prev_week").cast("string"), F.lit("_W"), F.col("curr_week").cast("string"), F.lit("_revenue"))
    rows = detail.select("dataset_id", label.alias("file_label"), *[c for c in top.columns if c != "dataset_id"])
    return sinks.export_detail(rows, out or f.result_path("detail"), fmt=fmt)


def refresh_dashboard(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Recompute every weekly dataset's dashboard at its default weeks and publish it.

    Writes three tables keyed by dataset (each dataset's previous rows are
    replaced as a whole): totals for the three metrics, regional-head
    breakdowns with bar percentages, and the top-500 detail. Returns the totals.
    """
    f = _folder(spark, folder)
    base = out or work_path(spark, "dashboard", folder_tag(folder))
    run = f"run-{uuid.uuid4().hex}"
    sums = bridge.dataset_bridges(f.lines, f.default_weeks)
    extra = bridge.collection_totals(f.lines, f.current_weekly).join(
        bridge.active_footprint(f.lines, f.default_weeks, f.current_weekly), "dataset_id", "inner"
    )
    totals = (
        sums.withColumn("metric", F.explode(F.array(*[F.lit(m) for m in bridge.METRICS])))
        .select("dataset_id", "metric", F.col("prev_week").cast("int"), F.col("curr_week").cast("int"), *bridge.totals_for(F.col("metric")))
        .join(extra, "dataset_id", "inner")
    )
    parts = []
    for m in bridge.METRICS:
        b = bridge.head_breakdown(f.lines, f.default_weeks, m).where(F.col("exact") != 0)
        top = b.groupBy("dataset_id").agg(F.max(F.abs("exact")).alias("_top"))
        parts.append(
            b.join(top, "dataset_id").select(
                "dataset_id", F.lit(m).alias("metric"), "rh", "current", "merchants", "stores",
                bridge.bar_percent(F.col("exact"), F.col("_top")).alias("bar_pct"),
            )
        )
    breakdowns = parts[0].unionByName(parts[1]).unionByName(parts[2])
    sinks.write_keyed(breakdowns, f"{base}/{run}/breakdowns", keys=["dataset_id"])
    sinks.write_keyed(bridge.top_detail(f.lines, f.default_weeks), f"{base}/{run}/detail", keys=["dataset_id"])
    written = sinks.write_keyed(totals, f"{base}/{run}/totals", keys=["dataset_id"])
    sinks.publish(spark, base, run)
    return written


def merchant_movers(spark: SparkSession, folder: str) -> DataFrame:
    """Every merchant whose revenue changed between the default weeks, largest gains and losses first."""
    f = _folder(spark, folder)
    return bridge.merchant_movers(f.lines, f.default_weeks)


def lapsed_merchants(spark: SparkSession, folder: str) -> DataFrame:
    """Every merchant that used to bring in revenue but no longer does: since when, how much, and whom to ask."""
    f = _folder(spark, folder)
    return bridge.lapsed_merchants(f.lines, f.current_weekly)


def filter_cube(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Write the revenue bridge and the merchant and store counts of every combination of filter values; return what was written.

    A dashboard looks its figures up there instead of reading the ledger at each choice of filters.
    """
    f = _folder(spark, folder)
    return sinks.write_keyed(cube.filter_cube(f.lines, f.default_weeks, f.current_weekly), out or f.result_path("filter_cube"), keys=["dataset_id"])


def merchant_name_twins(spark: SparkSession, folder: str) -> DataFrame:
    """Merchant names that are probably one merchant spelled two ways, which every merchant count takes for two."""
    return twins.merchant_name_twins(_folder(spark, folder).lines)


def merchant_head_history(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Write which regional head looked after which merchant, from which export to which; return what was written."""
    f = _folder(spark, folder)
    weekly = f.weekly_meta.join(f.classification.where("kind = 'revenue_bridge'").select("dataset_id", "version"), ["dataset_id", "version"], "left_semi")
    return sinks.write_keyed(bridge.merchant_head_history(f.all_lines, weekly), out or f.result_path("merchant_heads"), keys=["dataset_id"])
