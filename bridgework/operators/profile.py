"""Column profiles of generic tables: statistics, histograms, top values, overview and schema summary.

Generic tables are held in long form (one row per present cell with its typed
value), so every profile is a ``groupBy`` over ``(dataset_id, col_idx)`` and
works the same for any number of datasets and columns. Per-column parameters
(histogram edges) are tiny and joined back to the values.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from bridgework.functions.text import shortest_number_text

COLUMN_KEY = ["dataset_id", "col_idx"]
MAX_WIDGETS = 8
MAX_BINS = 8
MIN_BINS = 3
TOP_VALUES = 8
SAMPLE_VALUES = 5


def _finite(x: Column) -> Column:
    return ~(F.isnan(x) | (F.abs(x) == F.lit(float("inf"))))


def _finite_or_null(x: Column) -> Column:
    return F.when(_finite(x), x)


def numeric_stats(values: DataFrame) -> DataFrame:
    """Mean, min, max and sum of every numeric column's non-null values, rounded to 2 places."""
    num = values.where((F.col("type") == "number") & F.col("num").isNotNull())
    g = num.groupBy(*COLUMN_KEY, "name").agg(
        F.avg("num").alias("mean"), F.min("num").alias("min"), F.max("num").alias("max"), F.sum("num").alias("sum")
    )
    return g.select(
        *COLUMN_KEY,
        "name",
        *[F.bround(_finite_or_null(F.col(c)), 2).alias(c) for c in ("mean", "min", "max", "sum")],
    )


def histogram_edges(values: DataFrame) -> DataFrame:
    """Per numeric column whose values are all finite: bin count and edges (NumPy's rule)."""
    num = values.where((F.col("type") == "number") & F.col("num").isNotNull())
    per_value = num.groupBy(*COLUMN_KEY, "name", "num").agg(F.count(F.lit(1)).alias("_n"))
    stats = per_value.groupBy(*COLUMN_KEY, "name").agg(
        F.count(F.lit(1)).alias("distinct"),
        F.min("num").alias("lo"),
        F.max("num").alias("hi"),
        F.bool_and(_finite(F.col("num"))).alias("finite"),
    ).where(F.col("finite"))
    n = F.least(F.lit(MAX_BINS), F.greatest(F.lit(MIN_BINS), F.col("distinct")))
    lo = F.when(F.col("lo") == F.col("hi"), F.col("lo") - 0.5).otherwise(F.col("lo"))
    hi = F.when(F.col("lo") == F.col("hi"), F.col("hi") + 0.5).otherwise(F.col("hi"))
    e = stats.select(*COLUMN_KEY, "name", n.cast("int").alias("bins"), lo.alias("lo"), hi.alias("hi"))
    step = (F.col("hi") - F.col("lo")) / F.col("bins")
    edges = F.concat(
        F.transform(F.sequence(F.lit(0), F.col("bins") - 1), lambda i: i * step + F.col("lo")),
        F.array(F.col("hi")),
    )
    return e.select(*COLUMN_KEY, "name", "bins", edges.alias("edges"))


def numeric_histogram(values: DataFrame) -> DataFrame:
    """Equal-width histogram of every finite numeric column; empty bins are kept."""
    edges = histogram_edges(values)
    num = values.where((F.col("type") == "number") & F.col("num").isNotNull()).select(*COLUMN_KEY, "num")
    inner = F.slice(F.col("edges"), 2, F.col("bins") - 1)
    binned = num.join(edges, COLUMN_KEY, "inner").select(
        *COLUMN_KEY, (F.size(F.filter(inner, lambda x: x <= F.col("num"))) + 1).alias("bin")
    )
    counts = binned.groupBy(*COLUMN_KEY, "bin").agg(F.count(F.lit(1)).alias("count"))
    grid = edges.select(*COLUMN_KEY, "name", "edges", F.explode(F.sequence(F.lit(1), F.col("bins"))).alias("bin"))
    label = F.concat(
        F.expr("format_number(element_at(edges, bin), '0.0')"),
        F.lit("–"),
        F.expr("format_number(element_at(edges, bin + 1), '0.0')"),
    )
    return grid.join(counts, [*COLUMN_KEY, "bin"], "left").select(
        *COLUMN_KEY, "name", F.col("bin").cast("int"), label.alias("label"), F.coalesce(F.col("count"), F.lit(0)).cast("long").alias("count")
    )


def top_values(values: DataFrame) -> DataFrame:
    """The eight most frequent values (as text) of every non-numeric column; ties by value."""
    txt = values.where((F.col("type") != "number") & F.col("txt").isNotNull())
    counts = txt.groupBy(*COLUMN_KEY, "name", F.col("txt").alias("value")).agg(F.count(F.lit(1)).alias("count"))
    w = Window.partitionBy(*COLUMN_KEY).orderBy(F.col("count").desc(), F.col("value").asc())
    return (
        counts.withColumn("rank", F.row_number().over(w))
        .where(F.col("rank") <= TOP_VALUES)
        .select(*COLUMN_KEY, "name", F.col("rank").cast("int"), "value", F.col("count").cast("long"))
    )


def column_overview(values: DataFrame, types: DataFrame) -> DataFrame:
    """Bars for the first eight columns: histogram bins if numeric, else top values."""
    first = types.where(F.col("col_idx") <= MAX_WIDGETS).select(*COLUMN_KEY, "type")
    vals = values.join(first.select(*COLUMN_KEY), COLUMN_KEY, "left_semi")
    hist = numeric_histogram(vals).select(
        *COLUMN_KEY, "name", F.lit("distribution").alias("widget"), F.col("bin").alias("bar"), "label", "count"
    )
    tops = top_values(vals).select(
        *COLUMN_KEY, "name", F.lit("top_values").alias("widget"), F.col("rank").alias("bar"), F.col("value").alias("label"), "count"
    )
    return hist.unionByName(tops)


def schema_summary(values: DataFrame, types: DataFrame) -> DataFrame:
    """Per column: type and the first five distinct non-null values in row order, as text."""
    as_text = F.when(F.col("type") == "number", shortest_number_text(F.col("num"))).otherwise(F.col("txt"))
    present = values.select(*COLUMN_KEY, "row_no", as_text.alias("v")).where(F.col("v").isNotNull())
    firsts = present.groupBy(*COLUMN_KEY, "v").agg(F.min("row_no").alias("first_row"))
    w = Window.partitionBy(*COLUMN_KEY).orderBy("first_row")
    top = firsts.withColumn("_k", F.row_number().over(w)).where(F.col("_k") <= SAMPLE_VALUES)
    samples = top.groupBy(*COLUMN_KEY).agg(F.array_sort(F.collect_list(F.struct("_k", "v"))).alias("_s"))
    return types.select(*COLUMN_KEY, "name", "type").join(samples, COLUMN_KEY, "left").select(
        *COLUMN_KEY, "name", "type", F.coalesce(F.col("_s.v"), F.array().cast("array<string>")).alias("samples")
    )


def sanitize_nonfinite(rows: DataFrame, types: DataFrame, values: DataFrame) -> DataFrame:
    """Every (loaded row, numeric column) with its value, null when missing, unparseable, NaN or infinite."""
    numeric_cols = types.where(F.col("type") == "number").select("dataset_id", "version", "col_idx")
    grid = rows.select("dataset_id", "version", "row_no").join(numeric_cols, ["dataset_id", "version"], "inner")
    vals = values.where(F.col("type") == "number").select("dataset_id", "row_no", "col_idx", "num")
    return grid.join(vals, ["dataset_id", "row_no", "col_idx"], "left").select(
        "dataset_id", F.col("row_no").cast("long"), "col_idx", _finite_or_null(F.col("num")).alias("value")
    )


def _json_text(x: Column) -> Column:
    """A value as JSON text (a string becomes a quoted, escaped literal)."""
    return F.regexp_extract(F.to_json(F.array(x)), r"(?s)^\[(.*)\]$", 1)


def records(rows: DataFrame, types: DataFrame, values: DataFrame) -> DataFrame:
    """Each loaded row as a JSON object: one key per column in column order, nulls kept.

    Numeric columns give JSON numbers (NaN and infinities become null), date
    columns ``yyyy-MM-dd`` strings and other columns the cell text.
    """
    num = values.select("dataset_id", "row_no", "col_idx", "type", "num", "txt")
    rendered = F.when(
        F.col("type") == "number",
        F.when(F.col("num").isNotNull() & _finite(F.col("num")), _json_text(F.col("num"))),
    ).otherwise(F.when(F.col("txt").isNotNull(), _json_text(F.col("txt"))))
    per_row = num.select("dataset_id", "row_no", "col_idx", rendered.alias("j")).where(F.col("j").isNotNull()).groupBy(
        "dataset_id", "row_no"
    ).agg(F.map_from_entries(F.collect_list(F.struct("col_idx", "j"))).alias("_vals"))
    cols = types.groupBy("dataset_id", "version").agg(
        F.array_sort(F.collect_list(F.struct("col_idx", "name"))).alias("_cols")
    )
    j = rows.select("dataset_id", "version", "row_no").join(cols, ["dataset_id", "version"], "inner").join(
        per_row, ["dataset_id", "row_no"], "left"
    )
    body = F.array_join(
        F.transform(
            F.col("_cols"),
            lambda c: F.concat(
                _json_text(c["name"]), F.lit(":"), F.coalesce(F.element_at(F.col("_vals"), c["col_idx"]), F.lit("null"))
            ),
        ),
        ",",
    )
    return j.select("dataset_id", "version", F.col("row_no").cast("long"), F.concat(F.lit("{"), body, F.lit("}")).alias("record"))
