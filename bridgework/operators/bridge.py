"""Bridges, breakdowns, trends, facets and periods over ledger lines.

``lines`` is the wide ledger (one row per line, week amounts in ``amounts``).
A bridge between weeks ``prev`` and ``curr`` reads ``amounts[prev]`` and
``amounts[curr]`` on each line, so the only shuffle is the final aggregate,
which Spark combines map-side first. Distinct merchant counts are done in two
steps (per merchant, then per group) so a merchant on many lines is reduced
before the exchange instead of expanding rows.

Masks follow the ledger's rules: a line is active in a week when its amount is
``> 0``; movement is per line, so one merchant can be both retained and new.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from bridgework.functions.text import MEASURE, round2
from bridgework.operators.discover import FILTER_FIELDS

TOTALS = ["previous_week_total", "new_opportunities", "subtotal", "reduction", "current_week_total"]
METRICS = ["revenue", "merchants", "stores"]
DETAIL_ROWS = 500


def _zero() -> Column:
    return F.lit(0).cast(MEASURE)


def amount_at(week: Column) -> Column:
    """A line's amount in a week (0 when the week is not in its snapshot)."""
    return F.coalesce(F.element_at(F.col("amounts"), week), _zero())


def with_weeks(lines: DataFrame, weeks: DataFrame) -> DataFrame:
    """Attach ``prev_week``/``curr_week`` per dataset and the line amounts ``p`` and ``c`` in them."""
    return lines.join(weeks.select("dataset_id", "prev_week", "curr_week"), "dataset_id", "inner").withColumn(
        "p", amount_at(F.col("prev_week"))
    ).withColumn("c", amount_at(F.col("curr_week")))


def default_weeks(meta: DataFrame) -> DataFrame:
    """The two latest weeks of each weekly snapshot, or its only week twice."""
    w = F.col("weeks")
    return meta.select(
        "dataset_id",
        "version",
        F.element_at(w, F.when(F.size(w) >= 2, F.lit(-2)).otherwise(F.lit(-1))).alias("prev_week"),
        F.element_at(w, -1).alias("curr_week"),
    )


def row_movements(pairs: DataFrame) -> DataFrame:
    """Per line: revenue gained (new) and lost (reduction) between the two weeks."""
    return pairs.select(
        "dataset_id",
        "row_id",
        "prev_week",
        "curr_week",
        F.col("p").alias("previous_week"),
        F.col("c").alias("current_week"),
        F.greatest(F.col("c") - F.col("p"), _zero()).cast(MEASURE).alias("new_opportunities"),
        F.greatest(F.col("p") - F.col("c"), _zero()).cast(MEASURE).alias("reduction"),
    )


def activity_flags(pairs: DataFrame) -> DataFrame:
    """Per line: active before, active now, newly active and churned."""
    was, now = F.col("p") > 0, F.col("c") > 0
    return pairs.select(
        "dataset_id",
        "row_id",
        was.alias("was_active"),
        now.alias("is_active"),
        (now & ~was).cast("int").alias("is_new"),
        (was & ~now).cast("int").alias("churned"),
    )


def bridge_sums(pairs: DataFrame, keys: list[str], metric: str | None = None) -> DataFrame:
    """Revenue, store and merchant sums per group under the four activity masks.

    Output per group: ``rev_*`` and ``sto_*`` sums and ``mer_*`` distinct merchant
    counts (previous, new, reduction, current); with a ``metric``, at least its own.
    """
    was, now = F.col("p") > 0, F.col("c") > 0
    sums = pairs.groupBy(*keys).agg(
        F.sum("p").alias("rev_prev"),
        F.sum(F.greatest(F.col("c") - F.col("p"), _zero())).alias("rev_new"),
        F.sum(F.greatest(F.col("p") - F.col("c"), _zero())).alias("rev_red"),
        F.sum("c").alias("rev_curr"),
        F.sum(F.when(was, F.col("store"))).alias("sto_prev"),
        F.sum(F.when(now & ~was, F.col("store"))).alias("sto_new"),
        F.sum(F.when(was & ~now, F.col("store"))).alias("sto_red"),
        F.sum(F.when(now, F.col("store"))).alias("sto_curr"),
    )
    if metric in ("revenue", "stores"):
        return sums
    per_merchant = pairs.groupBy(*keys, "merchant").agg(
        F.bool_or(was).alias("a"), F.bool_or(now & ~was).alias("b"), F.bool_or(was & ~now).alias("r"), F.bool_or(now).alias("d")
    )
    merchants = per_merchant.groupBy(*keys).agg(
        F.count_if("a").alias("mer_prev"),
        F.count_if("b").alias("mer_new"),
        F.count_if("r").alias("mer_red"),
        F.count_if("d").alias("mer_curr"),
    )
    return merchants if metric == "merchants" else sums.join(merchants, keys, "inner")


def totals_for(metric: Column | str) -> list[Column]:
    """The five bridge totals (rounded half-even to 2 places) for a metric literal or column."""
    prefixes = {"revenue": "rev", "merchants": "mer", "stores": "sto"}

    def value(prefix: str, part: str) -> Column:
        return F.coalesce(F.col(f"{prefix}_{part}").cast("decimal(38,6)"), F.lit(0).cast("decimal(38,6)"))

    def pick(part: str) -> Column:
        if isinstance(metric, str):
            return value(prefixes[metric], part)
        return (
            F.when(metric == "merchants", value("mer", part))
            .when(metric == "stores", value("sto", part))
            .otherwise(value("rev", part))
        )

    prev, new, red, curr = pick("prev"), pick("new"), pick("red"), pick("curr")
    return [
        round2(prev).alias("previous_week_total"),
        round2(new).alias("new_opportunities"),
        round2(prev + new).alias("subtotal"),
        round2(red).alias("reduction"),
        round2(curr).alias("current_week_total"),
    ]


def dataset_bridges(lines: DataFrame, weeks: DataFrame, metric: str | None = None) -> DataFrame:
    """Per dataset at its given weeks: the bridge sums of one or all metrics (null for a dataset without lines)."""
    sums = bridge_sums(with_weeks(lines, weeks), ["dataset_id"], metric)
    return weeks.select("dataset_id", "prev_week", "curr_week").join(sums, "dataset_id", "left")


def metric_bridge(lines: DataFrame, weeks: DataFrame, metric: str) -> DataFrame:
    """Bridge of one metric ('revenue', 'merchants' or 'stores') per dataset."""
    b = dataset_bridges(lines, weeks, metric)
    return b.select("dataset_id", F.col("prev_week").cast("int"), F.col("curr_week").cast("int"), *totals_for(metric))


def active_footprint(lines: DataFrame, weeks: DataFrame, meta: DataFrame) -> DataFrame:
    """Distinct merchants and truncated store total over lines active in either week."""
    pairs = with_weeks(lines, weeks)
    active = (F.col("p") > 0) | (F.col("c") > 0)
    per_merchant = pairs.where(active).groupBy("dataset_id", "merchant").agg(F.sum("store").alias("s"))
    agg = per_merchant.groupBy("dataset_id").agg(F.count(F.lit(1)).alias("m"), F.sum("s").alias("s"))
    has_store = F.array_contains(F.col("fields"), "store")
    return meta.select("dataset_id", "fields").join(agg, "dataset_id", "left").select(
        "dataset_id",
        F.coalesce(F.col("m"), F.lit(0)).cast("long").alias("merchant_count"),
        F.when(has_store, F.coalesce(F.col("s"), _zero()).cast("long")).alias("store_count"),
    )


def collection_totals(lines: DataFrame, meta: DataFrame) -> DataFrame:
    """Received and spillover summed over all lines; null when the dataset lacks the field."""
    agg = lines.groupBy("dataset_id").agg(F.sum("received").alias("r"), F.sum("spillover").alias("s"))
    j = meta.select("dataset_id", "fields").join(agg, "dataset_id", "left")
    out = []
    for name, col in (("received", "r"), ("spillover", "s")):
        has = F.array_contains(F.col("fields"), name)
        out.append(F.when(has, round2(F.coalesce(F.col(col), _zero()))).alias(name))
    return j.select("dataset_id", *out)


def _stores(sum_col: Column, count_col: Column) -> Column:
    """Store total truncated to an integer, or the line count when the dataset has no store field."""
    return F.coalesce(sum_col.cast("long"), count_col.cast("long"))


def head_breakdown(lines: DataFrame, weeks: DataFrame, metric: str) -> DataFrame:
    """Per (dataset, regional head): current value, distinct merchants and stores.

    revenue: over all lines, current = sum of current-week amounts.
    merchants: over currently active lines, current = distinct merchants.
    stores: over currently active lines, current = store total (line count without stores).
    """
    pairs = with_weeks(lines, weeks)
    if metric != "revenue":
        pairs = pairs.where(F.col("c") > 0)
    per_merchant = pairs.groupBy("dataset_id", "rh", "merchant").agg(
        F.sum("c").alias("c"), F.sum("store").alias("s"), F.count(F.lit(1)).alias("n")
    )
    g = per_merchant.groupBy("dataset_id", "rh").agg(
        F.sum("c").alias("exact"),
        F.count(F.lit(1)).alias("merchants"),
        F.sum("s").alias("s"),
        F.sum("n").alias("n"),
    )
    stores = _stores(F.col("s"), F.col("n"))
    if metric == "revenue":
        current = F.col("exact")
    elif metric == "merchants":
        current = F.col("merchants").cast("decimal(38,6)")
    else:
        current = F.coalesce(F.col("s"), F.col("n").cast("decimal(38,6)"))
    return g.select(
        "dataset_id",
        "rh",
        round2(current).alias("current"),
        F.col("merchants").cast("long").alias("merchants"),
        stores.alias("stores"),
        current.cast("decimal(38,6)").alias("exact"),
    )


def bar_percent(value: Column, top: Column) -> Column:
    """|value| as a percentage of ``top``, rounded once, half-even, to one place; 0 if ``top`` is 0."""
    return F.when(top == 0, F.lit(0.0)).otherwise(F.bround(F.abs(value).cast("double") * 100 / top.cast("double"), 1))


def share_of_max(revenue_breakdown: DataFrame) -> DataFrame:
    """Bar length per regional head: |current| as a percentage of the dataset's largest |current|."""
    kept = revenue_breakdown.where(F.col("exact") != 0)
    top = kept.groupBy("dataset_id").agg(F.max(F.abs("exact")).alias("top"))
    j = kept.join(top, "dataset_id", "inner")
    return j.select("dataset_id", "rh", "current", bar_percent(F.col("exact"), F.col("top")).alias("bar_pct"))


def rank_breakdown(breakdowns: dict[str, DataFrame]) -> DataFrame:
    """Regional heads ranked per dataset and metric by signed current value; zero groups dropped."""
    parts = [b.where(F.col("current") != 0).select("dataset_id", F.lit(m).alias("metric"), "rh", "current") for m, b in breakdowns.items()]
    u = parts[0]
    for p in parts[1:]:
        u = u.unionByName(p)
    w = Window.partitionBy("dataset_id", "metric").orderBy(F.col("current").desc(), F.col("rh").asc())
    return u.select("dataset_id", "metric", "rh", "current", F.row_number().over(w).cast("int").alias("position"))


def top_detail(lines: DataFrame, weeks: DataFrame, limit: int = DETAIL_ROWS) -> DataFrame:
    """The first ``limit`` moving lines per dataset by current-week amount (ties by row_id).

    ``row_number() <= limit`` lets Spark keep only the top rows of each
    partition before the exchange, so a large dataset never ships all its lines.
    """
    pairs = with_weeks(lines, weeks).where((F.col("p") != 0) | (F.col("c") != 0))
    w = Window.partitionBy("dataset_id").orderBy(F.col("c").desc(), F.col("row_id").asc())
    ranked = pairs.withColumn("detail_rank", F.row_number().over(w)).where(F.col("detail_rank") <= limit)
    return ranked.select(
        "dataset_id",
        F.col("detail_rank").cast("int"),
        "row_id",
        "merchant",
        "store",
        "bucket",
        "city",
        "region",
        "product",
        "kam",
        "rh",
        F.col("c").alias("current_week"),
        F.col("p").alias("previous_week"),
        F.greatest(F.col("p") - F.col("c"), _zero()).cast(MEASURE).alias("reduction"),
        F.greatest(F.col("c") - F.col("p"), _zero()).cast(MEASURE).alias("new_opportunities"),
    )


def _week_grid(meta: DataFrame) -> DataFrame:
    return meta.select("dataset_id", F.explode("weeks").alias("week"))


def trend(lines: DataFrame, meta: DataFrame, metric: str, approx: bool = False) -> DataFrame:
    """Per dataset and snapshot week: revenue, distinct active merchants or active stores."""
    long = lines.select("dataset_id", "merchant", "store", F.explode("amounts").alias("week", "amount"))
    active = F.col("amount") > 0
    if metric == "revenue":
        agg = long.groupBy("dataset_id", "week").agg(round2(F.sum("amount")).alias("value"))
    elif metric == "stores":
        agg = long.groupBy("dataset_id", "week").agg(
            round2(F.coalesce(F.sum(F.when(active, F.col("store"))), F.count_if(active).cast("decimal(38,6)"))).alias("value")
        )
    elif approx:
        agg = long.where(active).groupBy("dataset_id", "week").agg(
            F.approx_count_distinct("merchant", 0.01).cast("double").alias("value")
        )
    else:
        per = long.where(active).groupBy("dataset_id", "week", "merchant").agg(F.count(F.lit(1)).alias("_n"))
        agg = per.groupBy("dataset_id", "week").agg(F.count(F.lit(1)).cast("decimal(38,2)").alias("value"))
    zero = F.lit(0.0) if (approx and metric == "merchants") else F.lit(0).cast("decimal(38,2)")
    return _week_grid(meta).join(agg, ["dataset_id", "week"], "left").select(
        "dataset_id", F.col("week").cast("int"), F.coalesce(F.col("value"), zero).alias("value")
    )


def _field_values(lines: DataFrame, fields: list[str]) -> Column:
    return F.explode(
        F.filter(
            F.array(*[F.struct(F.lit(f).alias("field"), F.col(f).alias("value")) for f in fields]),
            lambda s: s["value"].isNotNull(),
        )
    )


def facet_counts(lines: DataFrame, meta: DataFrame, approx: bool = False) -> DataFrame:
    """Per (dataset, dimension, value) on lines whose latest week is not 0: merchants and stores."""
    latest = meta.select("dataset_id", F.element_at("weeks", -1).alias("latest"))
    live = lines.join(latest, "dataset_id", "inner").where(amount_at(F.col("latest")) != 0)
    long = live.select("dataset_id", "merchant", "store", _field_values(live, ["team", "segment", "rh", "city", "region", "product"]).alias("e")).select(
        "dataset_id", F.col("e.field").alias("field"), F.col("e.value").alias("name"), "merchant", "store"
    )
    if approx:
        g = long.groupBy("dataset_id", "field", "name").agg(
            F.approx_count_distinct("merchant", 0.01).cast("double").alias("merchants"),
            F.sum("store").alias("s"),
            F.count(F.lit(1)).alias("n"),
        )
    else:
        per = long.groupBy("dataset_id", "field", "name", "merchant").agg(F.sum("store").alias("s"), F.count(F.lit(1)).alias("n"))
        g = per.groupBy("dataset_id", "field", "name").agg(
            F.count(F.lit(1)).cast("long").alias("merchants"), F.sum("s").alias("s"), F.sum("n").alias("n")
        )
    return g.select("dataset_id", "field", "name", "merchants", _stores(F.col("s"), F.col("n")).alias("stores"))


def dimension_domains(lines: DataFrame) -> DataFrame:
    """Distinct cleaned values of the six filter dimensions, ranked in binary string order."""
    vals = lines.select("dataset_id", _field_values(lines, FILTER_FIELDS).alias("e")).select(
        "dataset_id", F.col("e.field").alias("field"), F.col("e.value").alias("value")
    ).distinct()
    w = Window.partitionBy("dataset_id", "field").orderBy("value")
    return vals.select("dataset_id", "field", "value", F.row_number().over(w).cast("int").alias("value_rank"))


def period_calendar(meta: DataFrame) -> DataFrame:
    """Ordinal weeks (<= 1000) grouped into months of 4 and quarters of 13 weeks."""
    wk = meta.select(
        "dataset_id",
        F.when(F.array_contains("weeks", 0), F.lit(0)).otherwise(F.lit(1)).alias("offset"),
        F.explode("weeks").alias("w"),
    ).where(F.col("w") <= 1000)
    rows = wk.select(
        "dataset_id",
        "w",
        F.explode(
            F.array(
                F.struct(F.lit("month").alias("grain"), F.concat(F.lit("Month "), (F.floor((F.col("w") - F.col("offset")) / 4) + 1).cast("string")).alias("label")),
                F.struct(F.lit("quarter").alias("grain"), F.concat(F.lit("Q"), (F.floor((F.col("w") - F.col("offset")) / 13) + 1).cast("string")).alias("label")),
            )
        ).alias("p"),
    )
    return _period_bounds(rows)


def period_calendar_yearweek(meta: DataFrame) -> DataFrame:
    """Year-week numbers (YYYYWW, > 1000) grouped into months and quarters labelled by year."""
    wk = meta.select("dataset_id", F.explode("weeks").alias("w")).where(F.col("w") > 1000)
    year = F.floor(F.col("w") / 100).cast("string")
    k = F.pmod(F.col("w"), F.lit(100))
    rows = wk.select(
        "dataset_id",
        "w",
        F.explode(
            F.array(
                F.struct(F.lit("month").alias("grain"), F.concat(year, F.lit("-M"), (F.floor((k - 1) / 4) + 1).cast("string")).alias("label")),
                F.struct(F.lit("quarter").alias("grain"), F.concat(year, F.lit("-Q"), (F.floor((k - 1) / 13) + 1).cast("string")).alias("label")),
            )
        ).alias("p"),
    )
    return _period_bounds(rows)


def _period_bounds(rows: DataFrame) -> DataFrame:
    return rows.groupBy("dataset_id", F.col("p.grain").alias("grain"), F.col("p.label").alias("label")).agg(
        F.min("w").cast("int").alias("prev_week"), F.max("w").cast("int").alias("curr_week")
    )


def period_bridge_totals(lines: DataFrame, periods: DataFrame, meta: DataFrame) -> DataFrame:
    """Revenue bridge from each whole period to the next: a line's sum over all weeks of both."""
    order = Window.partitionBy("dataset_id", "grain").orderBy("prev_week")
    spans = periods.join(meta.select("dataset_id", "weeks"), "dataset_id").withColumn(
        "weeks", F.filter("weeks", lambda w: (w >= F.col("prev_week")) & (w <= F.col("curr_week")))
    )
    spans = spans.select("dataset_id", "grain", "label", "weeks", F.lag("label").over(order).alias("previous_label"), F.lag("weeks").over(order).alias("earlier"))

    def total(weeks: str) -> Column:
        amounts = F.transform(F.coalesce(weeks, F.array().cast("array<int>")), amount_at)
        return F.aggregate(amounts, F.lit(0).cast("decimal(38,6)"), lambda sum_, x: (sum_ + x).cast("decimal(38,6)"))

    keys = ["dataset_id", "grain", "label"]
    pairs = lines.join(spans, "dataset_id").select(*keys, total("earlier").alias("p"), total("weeks").alias("c"))
    out = spans.join(revenue_sums_by(pairs, keys), keys, "left")
    *movement, current = totals_for("revenue")
    names = ["previous_period_total", "new_opportunities", "subtotal", "reduction"]
    return out.select(
        *keys,
        "previous_label",
        F.size("weeks").alias("week_count"),
        *[F.when(F.col("previous_label").isNotNull(), c).alias(n) for c, n in zip(movement, names)],
        current.alias("current_period_total"),
    )


def merchant_retention(lines: DataFrame, meta: DataFrame) -> DataFrame:
    """Merchants by the week they first became active: how many are active, and their revenue, in each later week."""
    long = lines.select("dataset_id", "merchant", F.explode("amounts").alias("week", "amount"))
    per = long.groupBy("dataset_id", "merchant", "week").agg(F.sum("amount").alias("amount"), F.bool_or(F.col("amount") > 0).alias("active"))
    first = F.min(F.when(F.col("active"), F.col("week"))).over(Window.partitionBy("dataset_id", "merchant"))
    cohorts = per.withColumn("cohort_week", first).where("week >= cohort_week").groupBy("dataset_id", "cohort_week", "week").agg(
        F.count_if("active").alias("active_merchants"), F.sum("amount").alias("revenue")
    )
    sizes = cohorts.where("week = cohort_week").select("dataset_id", "cohort_week", F.col("active_merchants").alias("cohort_merchants"))
    grid = sizes.join(_week_grid(meta), "dataset_id").where("week >= cohort_week")
    return grid.join(cohorts, ["dataset_id", "cohort_week", "week"], "left").select(
        "dataset_id",
        F.col("cohort_week").cast("int"),
        F.col("week").cast("int"),
        "cohort_merchants",
        F.coalesce("active_merchants", F.lit(0)).cast("long").alias("active_merchants"),
        round2(F.coalesce("revenue", _zero())).alias("revenue"),
    )


def snapshot_restatements(lines: DataFrame, meta: DataFrame) -> DataFrame:
    """Merchants whose revenue in a week differs between a snapshot and the one before it.

    ``lines`` and ``meta`` cover all weekly snapshots; only weeks that both
    snapshots have are compared, and a merchant that one of them lacks has 0 there.
    """
    before = Window.partitionBy("dataset_id").orderBy("version")
    steps = meta.select("dataset_id", "version", "weeks", F.lag("version").over(before).alias("previous_version"), F.lag("weeks").over(before).alias("earlier"))
    steps = steps.where("previous_version is not null").withColumn("common", F.array_intersect("weeks", "earlier"))
    newer = steps.select("dataset_id", "version", F.struct("version", "previous_version", "common", F.lit(1).alias("sign")).alias("step"))
    older = steps.select("dataset_id", F.col("previous_version").alias("version"), F.struct("version", "previous_version", "common", F.lit(-1).alias("sign")).alias("step"))
    sums = lines.select("dataset_id", "version", "merchant", F.explode("amounts").alias("week", "amount"))
    sums = sums.groupBy("dataset_id", "version", "merchant", "week").agg(F.sum("amount").cast("decimal(38,6)").alias("amount"))
    compared = sums.join(newer.union(older), ["dataset_id", "version"]).where(F.array_contains("step.common", F.col("week").cast("int")))
    amount = lambda sign: F.coalesce(F.sum(F.when(F.col("step.sign") == sign, F.col("amount"))), F.lit(0)).cast("decimal(38,6)")
    both = compared.groupBy("dataset_id", "step.version", "step.previous_version", F.col("week").cast("int").alias("week"), "merchant").agg(
        amount(-1).alias("previous_amount"), amount(1).alias("current_amount")
    )
    return both.where("previous_amount != current_amount")


def revenue_sums_by(pairs: DataFrame, keys: list[str]) -> DataFrame:
    """The revenue bridge totals per group of (already paired) lines."""
    g = pairs.groupBy(*keys).agg(
        F.sum("p").alias("rev_prev"),
        F.sum(F.greatest(F.col("c") - F.col("p"), _zero())).alias("rev_new"),
        F.sum(F.greatest(F.col("p") - F.col("c"), _zero())).alias("rev_red"),
        F.sum("c").alias("rev_curr"),
    )
    return g


def period_bridge(lines: DataFrame, periods: DataFrame) -> DataFrame:
    """Revenue bridge inside every period, from its first to its last week."""
    pairs = lines.join(periods, "dataset_id", "inner").withColumn("p", amount_at(F.col("prev_week"))).withColumn(
        "c", amount_at(F.col("curr_week"))
    )
    keys = ["dataset_id", "grain", "label"]
    sums = revenue_sums_by(pairs, keys)
    return periods.join(sums, keys, "left").select(*keys, "prev_week", "curr_week", *totals_for("revenue"))


def consecutive_week_bridges(lines: DataFrame, meta: DataFrame) -> DataFrame:
    """Revenue bridge for every pair of adjacent snapshot weeks."""
    adjacent = F.filter(
        F.transform("weeks", lambda w, i: F.struct(w.alias("prev_week"), F.get(F.col("weeks"), i + 1).alias("curr_week"))),
        lambda s: s["curr_week"].isNotNull(),
    )
    pairs_of_weeks = meta.select("dataset_id", F.explode(adjacent).alias("z")).select(
        "dataset_id", F.col("z.prev_week").cast("int").alias("prev_week"), F.col("z.curr_week").cast("int").alias("curr_week")
    )
    pairs = lines.join(pairs_of_weeks, "dataset_id", "inner").withColumn("p", amount_at(F.col("prev_week"))).withColumn(
        "c", amount_at(F.col("curr_week"))
    )
    keys = ["dataset_id", "prev_week", "curr_week"]
    sums = revenue_sums_by(pairs, keys)
    return pairs_of_weeks.join(sums, keys, "left").select(*keys, *totals_for("revenue"))


def tab_bridges(lines: DataFrame, weeks: DataFrame, domains: DataFrame) -> DataFrame:
    """Revenue bridge at the default weeks for every team and every merchant type value."""
    pairs = with_weeks(lines, weeks)
    long = pairs.select("dataset_id", "p", "c", _field_values(pairs, ["team", "segment"]).alias("e")).select(
        "dataset_id", F.col("e.field").alias("field"), F.lower(F.col("e.value")).alias("lkey"), "p", "c"
    )
    sums = revenue_sums_by(long, ["dataset_id", "field", "lkey"])
    dom = domains.where(F.col("field").isin("team", "segment")).select("dataset_id", "field", "value", F.lower("value").alias("lkey"))
    return (
        dom.join(sums, ["dataset_id", "field", "lkey"], "left")
        .join(weeks.select("dataset_id", "prev_week", "curr_week"), "dataset_id", "inner")
        .select("dataset_id", "field", "value", F.col("prev_week").cast("int"), F.col("curr_week").cast("int"), *totals_for("revenue"))
    )


def filter_condition(filters: dict[str, str | None]) -> Column:
    """AND of case-insensitive equalities on the given dimensions; 'all', blank and null mean no filter.

    A dimension a dataset lacks (null on its lines) is not filtered.
    """
    cond = F.lit(True)
    for field in FILTER_FIELDS:
        v = filters.get(field)
        if v is None or str(v).strip().lower() in ("", "all", "all merchants"):
            continue
        cond = cond & (F.col(field).isNull() | (F.lower(F.col(field)) == F.lit(str(v).lower())))
    return cond


def merchant_movers(lines: DataFrame, weeks: DataFrame, limit: int | None = None) -> DataFrame:
    """Merchants by their net gain or loss between two weeks: all, or the first ``limit`` of each direction.

    Amounts are summed over each merchant's lines first (a merchant's lines
    are combined map-side, so a merchant on many lines does not gather in one
    task); merchants with no net change are left out. ``position`` counts from
    the largest change within each direction, ties by merchant name.
    """
    pairs = with_weeks(lines, weeks)
    per = pairs.groupBy("dataset_id", "prev_week", "curr_week", "merchant").agg(
        F.sum("p").alias("previous_week"), F.sum("c").alias("current_week"), F.count(F.lit(1)).alias("lines")
    )
    moved = per.withColumn("change", (F.col("current_week") - F.col("previous_week")).cast("decimal(38,6)")).where(F.col("change") != 0)
    moved = moved.withColumn("direction", F.when(F.col("change") > 0, F.lit("gain")).otherwise(F.lit("loss")))
    w = Window.partitionBy("dataset_id", "direction").orderBy(F.abs(F.col("change")).desc(), F.col("merchant").asc())
    ranked = moved.withColumn("position", F.row_number().over(w))
    ranked = ranked if limit is None else ranked.where(F.col("position") <= limit)
    return ranked.select(
        "dataset_id",
        "direction",
        F.col("position").cast("int"),
        "merchant",
        F.col("prev_week").cast("int"),
        F.col("curr_week").cast("int"),
        round2(F.col("previous_week")).alias("previous_week"),
        round2(F.col("current_week")).alias("current_week"),
        round2(F.col("change")).alias("change"),
        F.col("lines").cast("long"),
    )


def lapsed_merchants(lines: DataFrame, meta: DataFrame) -> DataFrame:
    """Merchants that were active in some week but not in the latest one: since when, what they brought in, and their heads.

    A merchant is active in a week if one of its lines has an amount above 0 there.
    ``last_amount`` sums all its lines in its last active week, refunds included;
    ``heads`` are the regional heads of the lines that were active then.
    """
    active = F.col("amount") > 0
    weekly = lines.select("dataset_id", "merchant", "rh", F.explode("amounts").alias("week", "amount")).groupBy("dataset_id", "merchant", "week").agg(
        F.sum("amount").alias("amount"), F.bool_or(active).alias("active"), F.array_sort(F.collect_set(F.when(active, F.col("rh")))).alias("heads")
    )
    last = weekly.where("active").groupBy("dataset_id", "merchant").agg(F.max_by(F.struct("week", "amount", "heads"), "week").alias("last"))
    since = F.size(F.filter("weeks", lambda w: w > F.col("last.week")))
    return last.join(meta.select("dataset_id", "weeks"), "dataset_id").withColumn("since", since).where("since > 0").select(
        "dataset_id", "merchant", F.col("last.week").cast("int").alias("last_active_week"), F.col("since").alias("weeks_inactive"),
        round2(F.col("last.amount")).alias("last_amount"), F.col("last.heads").alias("heads"),
    )


def merchant_head_history(lines: DataFrame, meta: DataFrame) -> DataFrame:
    """Which regional head looked after which merchant, from which export to which.

    ``lines`` and ``meta`` cover all weekly snapshots. A merchant and a head that share
    a line in consecutive snapshots make one row; ``to_version`` is null while they are
    still together in the newest one. ``last_amount`` is what their lines brought in
    in the latest week of the last snapshot of the row.
    """
    order = Window.partitionBy("dataset_id").orderBy("version")
    steps = meta.select("dataset_id", "version", F.element_at("weeks", -1).alias("latest"), F.row_number().over(order).alias("step"))
    steps = steps.withColumn("steps", F.max("step").over(Window.partitionBy("dataset_id")))
    together = lines.join(steps, ["dataset_id", "version"]).groupBy("dataset_id", "merchant", "rh", "version", "step", "steps").agg(F.sum(amount_at(F.col("latest"))).alias("amount"))
    run = F.col("step") - F.row_number().over(Window.partitionBy("dataset_id", "merchant", "rh").orderBy("step"))
    return together.withColumn("run", run).groupBy("dataset_id", "merchant", "rh", "steps", "run").agg(
        F.min("version").alias("from_version"),
        F.max(F.struct("version", "step", "amount")).alias("last"),
    ).select(
        "dataset_id", "merchant", "rh", "from_version",
        F.when(F.col("last.step") < F.col("steps"), F.col("last.version")).alias("to_version"),
        round2(F.col("last.amount")).alias("last_amount"),
    )
