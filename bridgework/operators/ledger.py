"""Extract the weekly ledger: one line per source row, twelve known fields and an amount per week.

Lines are kept wide, with the week amounts in a ``map<int, decimal>`` so that a
bridge between any two weeks is a pair of map lookups on each line (no shuffle
until the final per-dataset aggregate). The long form (one row per line and
week) is an ``explode`` of that map.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from bridgework.functions.text import (
    MEASURE,
    fill_label,
    is_truthy_cell,
    measure_or_null,
    trim_ws,
    week_amount_or_null,
)
from bridgework.operators.discover import CASE_MERGED_FIELDS, FIELDS, LABEL_FIELDS, MEASURE_FIELDS
from bridgework.sources.snapshots import SNAPSHOT_KEY

LINE_KEY = [*SNAPSHOT_KEY, "row_id"]
LEDGER_COLUMNS = [
    "merchant", "rh", "store", "bucket", "city", "region", "kam", "team", "segment", "product", "received", "spillover",
]
_MEASURE_TYPE = T.DecimalType(28, 6)
# Wide ledger lines: one row per line, the week amounts in a map.
LINES_SCHEMA = T.StructType(
    [
        T.StructField("dataset_id", T.StringType()),
        T.StructField("version", T.LongType()),
        T.StructField("row_id", T.LongType()),
        *[T.StructField(c, _MEASURE_TYPE if c in ("store", "received", "spillover") else T.StringType()) for c in LEDGER_COLUMNS],
        T.StructField("amounts", T.MapType(T.IntegerType(), _MEASURE_TYPE)),
    ]
)


def column_plan(field_columns: DataFrame, week_columns: DataFrame) -> DataFrame:
    """Per snapshot: the column of every kept field, plus the weeks and their columns in ascending order."""
    fields = field_columns.groupBy(*SNAPSHOT_KEY).pivot("field", FIELDS).agg(F.first("col_idx"))
    for f in FIELDS:
        fields = fields.withColumnRenamed(f, f"{f}_col")
    weeks = week_columns.groupBy(*SNAPSHOT_KEY).agg(
        F.array_sort(F.collect_list(F.struct("week", "col_idx"))).alias("wk")
    ).select(
        *SNAPSHOT_KEY,
        F.col("wk.week").alias("weeks"),
        F.col("wk.col_idx").alias("week_cols"),
    )
    return fields.join(weeks, SNAPSHOT_KEY, "full")


def workbook_raw_lines(rows: DataFrame, sheets: DataFrame) -> DataFrame:
    """Every master-sheet row below the header that has a mapped cell, its cells picked by column.

    ``sheets`` holds the column plan of each master sheet. Columns: per label field its
    raw text, per measure its cell kind and text, the week cells as a map, and the
    ``non_empty`` / ``named`` tests loading uses.
    """
    own = rows.select(*SNAPSHOT_KEY, "sheet_idx", "row_idx", "cells").join(sheets, [*SNAPSHOT_KEY, "sheet_idx"], "inner")

    def cell(col: Column) -> Column:
        return F.element_at("cells", col)

    def truthy(c: Column) -> Column:
        return is_truthy_cell(c["kind"], c["text"])

    mapped = F.array_compact(F.concat(F.array(*[cell(F.col(f"{f}_col")) for f in FIELDS]), F.coalesce(F.transform("week_cols", cell), F.array())))
    own = own.where(F.col("row_idx") > F.col("header_row")).withColumn("mapped", mapped).where(F.size("mapped") > 0)
    return own.select(
        *SNAPSHOT_KEY,
        F.col("row_idx").cast("long").alias("row_id"),
        F.exists("mapped", truthy).alias("non_empty"),
        truthy(cell(F.col("merchant_col"))).alias("named"),
        *[cell(F.col(f"{f}_col"))["text"].alias(f"raw_{f}") for f in LABEL_FIELDS],
        *[cell(F.col(f"{m}_col")).alias(f"cell_{m}") for m in MEASURE_FIELDS],
        F.map_from_arrays("weeks", F.transform("week_cols", cell)).alias("week_cells"),
    )


def drop_unnamed_rows(raw_rows: DataFrame, masters: DataFrame, sheets: DataFrame) -> DataFrame:
    """Master-sheet rows that loading drops: 'empty' (nothing mapped) or 'unnamed' (no merchant)."""
    extent = masters.join(sheets.select(*SNAPSHOT_KEY, "sheet_idx", "sheet_rows"), [*SNAPSHOT_KEY, "sheet_idx"], "inner")
    # Row numbers are generated in two steps (chunks, redistributed, then rows) so one large
    # sheet is spread over many tasks instead of being expanded by one.
    chunk = 1 << 16
    body = extent.where(F.col("sheet_rows") > F.col("header_row"))
    starts = body.select(
        *SNAPSHOT_KEY,
        "sheet_rows",
        F.explode(F.sequence(F.col("header_row") + 1, F.col("sheet_rows"), F.lit(chunk))).alias("start"),
    ).repartition(*SNAPSHOT_KEY, "start")
    rows = starts.select(
        *SNAPSHOT_KEY,
        F.explode(F.sequence(F.col("start"), F.least(F.col("start") + chunk - 1, F.col("sheet_rows")))).alias("row_idx"),
    )
    stats = raw_rows.select(*SNAPSHOT_KEY, F.col("row_id").cast("int").alias("row_idx"), "non_empty", "named")
    joined = rows.join(stats, [*SNAPSHOT_KEY, "row_idx"], "left")
    reason = (
        F.when(~F.coalesce(F.col("non_empty"), F.lit(False)), F.lit("empty"))
        .when(~F.coalesce(F.col("named"), F.lit(False)), F.lit("unnamed"))
    )
    return joined.select(*SNAPSHOT_KEY, "row_idx", reason.alias("reason")).where(F.col("reason").isNotNull())


def csv_raw_lines(data_lines: DataFrame, plan: DataFrame) -> DataFrame:
    """Every data line of a weekly CSV, with its mapped fields picked by position."""
    joined = data_lines.join(plan, SNAPSHOT_KEY, "inner")
    cols = [*SNAPSHOT_KEY, F.col("line_no").cast("long").alias("row_id"), F.lit(True).alias("non_empty"), F.lit(True).alias("named")]
    for f in LABEL_FIELDS:
        cols.append(F.get(F.col("fields"), F.col(f"{f}_col") - 1).alias(f"raw_{f}"))
    for m in MEASURE_FIELDS:
        cols.append(
            F.when(
                F.col(f"{m}_col").isNotNull(),
                F.struct(F.lit("csv").alias("kind"), F.get(F.col("fields"), F.col(f"{m}_col") - 1).alias("text")),
            ).alias(f"cell_{m}")
        )
    cols.append(
        F.map_from_arrays(
            F.col("weeks"),
            F.transform(
                F.col("week_cols"),
                lambda c: F.struct(F.lit("csv").alias("kind"), F.get(F.col("fields"), c - 1).alias("text")),
            ),
        ).alias("week_cells")
    )
    return joined.select(*cols)


def _measure(cell: Column) -> Column:
    return F.coalesce(measure_or_null(cell["kind"], cell["text"]), F.lit(0).cast(MEASURE))


def _week_amount(cell: Column) -> Column:
    return F.coalesce(week_amount_or_null(cell["kind"], cell["text"]), F.lit(0).cast(MEASURE))


def clean_lines(raw_lines: DataFrame, meta: DataFrame) -> DataFrame:
    """Kept lines with labels filled and measures coerced; case variants not yet merged.

    ``meta`` carries per snapshot the kept ``fields``.
    Fields a snapshot lacks stay null; every snapshot week gets an amount (0 when blank).
    """
    kept = raw_lines.where(F.col("non_empty") & F.col("named")).join(
        meta.select(*SNAPSHOT_KEY, "fields"), SNAPSHOT_KEY, "inner"
    )
    cols = [*LINE_KEY]
    for f in LEDGER_COLUMNS:
        has = F.array_contains(F.col("fields"), F.lit(f))
        if f in LABEL_FIELDS:
            cols.append(F.when(has, fill_label(F.col(f"raw_{f}"))).alias(f))
        else:
            cols.append(F.when(has, _measure(F.col(f"cell_{f}"))).alias(f))
    cols.append(
        F.transform_values("week_cells", lambda _, cell: _week_amount(cell)).alias("amounts")
    )
    return kept.select(*cols)


def canonical_case(lines: DataFrame) -> DataFrame:
    """Per snapshot and case-merged field: each spelling and the first-seen spelling of its upper-case form."""
    labels = F.explode(F.array(*[F.struct(F.lit(f).alias("field"), F.col(f).alias("spelling")) for f in CASE_MERGED_FIELDS]))
    seen = lines.select(*LINE_KEY, labels.alias("e")).select(*LINE_KEY, "e.field", "e.spelling").where(F.col("spelling").isNotNull())
    # One row per spelling is left before any are compared.
    first = seen.groupBy(*SNAPSHOT_KEY, "field", "spelling").agg(F.min("row_id").alias("first_row"))
    same = Window.partitionBy(*SNAPSHOT_KEY, "field", F.upper("spelling")).orderBy("first_row")
    return first.select(*SNAPSHOT_KEY, "field", "spelling", F.first("spelling").over(same).alias("canonical"))


def merge_case(lines: DataFrame, write: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """Replace team, segment, city, region and product by their first-seen spelling per snapshot.

    Only spellings that change are looked up. ``write`` stores them and returns them as read back.
    """
    changed = write(canonical_case(lines).where("spelling != canonical"))
    out = lines
    for f in CASE_MERGED_FIELDS:
        merged = changed.where(F.col("field") == f).select(*SNAPSHOT_KEY, F.col("spelling").alias(f), F.col("canonical").alias("_merged"))
        out = out.join(merged, [*SNAPSHOT_KEY, f], "left").withColumn(f, F.coalesce("_merged", f)).drop("_merged")
    return out.select(*LINE_KEY, *LEDGER_COLUMNS, "amounts")


def ledger_long(lines: DataFrame) -> DataFrame:
    """One row per (line, snapshot week) with the amount of that week."""
    return lines.select(
        *LINE_KEY, F.explode("amounts").alias("week", "amount"), *LEDGER_COLUMNS
    ).select(*LINE_KEY, "week", "amount", *LEDGER_COLUMNS)


def fill_labels_table(raw_lines: DataFrame, meta: DataFrame) -> DataFrame:
    """One row per (kept line, present text field): raw source text and the cleaned label."""
    kept = raw_lines.where(F.col("non_empty") & F.col("named")).join(meta.select(*SNAPSHOT_KEY, "fields"), SNAPSHOT_KEY, "inner")
    e = F.explode(
        F.filter(
            F.array(*[F.when(F.array_contains(F.col("fields"), F.lit(f)), F.struct(F.lit(f).alias("field"), F.col(f"raw_{f}").alias("raw"))) for f in LABEL_FIELDS]),
            lambda s: s.isNotNull(),
        )
    ).alias("e")
    out = kept.select(*LINE_KEY, e).select(*LINE_KEY, F.col("e.field").alias("field"), F.col("e.raw").alias("raw"))
    return out.select(*LINE_KEY, "field", "raw", fill_label(F.col("raw")).alias("value"))


def coerce_measures_table(raw_lines: DataFrame, meta: DataFrame) -> DataFrame:
    """One row per (kept line, measure column): raw cell text and its numeric value (0 when unusable)."""
    kept = raw_lines.where(F.col("non_empty") & F.col("named")).join(
        meta.select(*SNAPSHOT_KEY, "fields", "weeks"), SNAPSHOT_KEY, "inner"
    )
    measures = F.filter(
        F.array(
            *[
                F.when(
                    F.array_contains(F.col("fields"), F.lit(m)),
                    F.struct(F.lit(m).alias("column"), F.col(f"cell_{m}")["text"].alias("raw"), _measure(F.coalesce(F.col(f"cell_{m}"), F.struct(F.lit("csv").alias("kind"), F.lit(None).cast("string").alias("text")))).alias("value")),
                )
                for m in MEASURE_FIELDS
            ]
        ),
        lambda s: s.isNotNull(),
    )
    weeks = F.transform(
        F.col("weeks"),
        lambda w: F.struct(
            F.concat(F.lit("W"), w.cast("string")).alias("column"),
            F.element_at(F.col("week_cells"), w)["text"].alias("raw"),
            _week_amount(F.element_at(F.col("week_cells"), w)).alias("value"),
        ),
    )
    return kept.select(*LINE_KEY, F.explode(F.concat(measures, weeks)).alias("e")).select(
        *LINE_KEY, F.col("e.column").alias("column"), F.col("e.raw").alias("raw"), F.col("e.value").alias("value")
    )


def load_quality(raw_lines: DataFrame, meta: DataFrame) -> DataFrame:
    """Per snapshot and ledger column: kept lines, those with nothing there, and those whose value loading counts as 0.

    Columns are the snapshot's fields and its weeks (W<week>); all are listed, also
    where no line was kept. A text field is never unusable.
    """
    kept = raw_lines.where(F.col("non_empty") & F.col("named")).join(meta.select(*SNAPSHOT_KEY, "fields", "weeks"), SNAPSHOT_KEY, "inner")

    def judged(name: Column, text: Column, number: Column | None = None) -> Column:
        blank = F.coalesce(trim_ws(text) == F.lit(""), F.lit(True))
        return F.struct(name.alias("column"), blank.alias("blank"), (F.lit(False) if number is None else ~blank & number.isNull()).alias("unusable"))

    cell = lambda c, number: (c["text"], number(c["kind"], c["text"]))
    fields = [judged(F.lit(f), F.col(f"raw_{f}")) for f in LABEL_FIELDS] + [judged(F.lit(m), *cell(F.col(f"cell_{m}"), measure_or_null)) for m in MEASURE_FIELDS]
    present = F.filter(F.array(*fields), lambda e: F.array_contains("fields", e["column"]))
    weeks = F.transform("weeks", lambda w: judged(_week_name(w), *cell(F.element_at("week_cells", w), week_amount_or_null)))
    counts = (
        kept.select(*SNAPSHOT_KEY, F.inline(F.concat(present, weeks)))
        .groupBy(*SNAPSHOT_KEY, "column")
        .agg(F.count("*").alias("lines"), F.count_if("blank").alias("blank"), F.count_if("unusable").alias("unusable"))
    )
    columns = meta.select(*SNAPSHOT_KEY, F.explode(F.concat("fields", F.transform("weeks", _week_name))).alias("column"))
    return columns.join(counts, [*SNAPSHOT_KEY, "column"], "left").fillna(0, ["lines", "blank", "unusable"])


def _week_name(week: Column) -> Column:
    return F.concat(F.lit("W"), week.cast("string"))
