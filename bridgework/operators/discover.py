"""Find the weekly master sheet of each workbook and map its headers to ledger fields.

Only header rows and the two scoring columns of candidate sheets are read
here; the scans filter on ``row_idx`` so Parquet statistics can skip most of
the cell table.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from bridgework.functions.text import WEEK_HEADER, is_truthy_cell, trim_ws, week_of_header
from bridgework.sources.snapshots import SNAPSHOT_KEY

SHEET_KEY = [*SNAPSHOT_KEY, "sheet_idx"]
CELL_COLUMNS = [*SHEET_KEY, "row_idx", "col_idx", "kind", "text"]

# Header vocabulary of the weekly ledger: field -> lower-case substrings that name it.
# `region` is the exception: it matches only a header that is exactly "region".
FIELD_PATTERNS = [
    ("merchant", ["merchant name"]),
    ("store", ["store #", "store#"]),
    ("bucket", ["bucket"]),
    ("city", ["head office city", "city"]),
    ("region", ["region"]),
    ("kam", ["actual kam", "kam"]),
    ("rh", ["regional head"]),
    ("team", ["team"]),
    ("segment", ["type of merchant"]),
    ("product", ["product"]),
    ("received", ["received"]),
    ("spillover", ["spillover amount"]),
]
FIELDS = [f for f, _ in FIELD_PATTERNS]
LABEL_FIELDS = ["merchant", "rh", "bucket", "city", "region", "kam", "team", "segment", "product"]
MEASURE_FIELDS = ["store", "received", "spillover"]
CASE_MERGED_FIELDS = ["team", "segment", "city", "region", "product"]
FILTER_FIELDS = ["team", "segment", "city", "region", "product", "rh"]
# Order of the `fields` list in the catalog.
CATALOG_FIELD_ORDER = ["merchant", "store", "bucket", "city", "region", "kam", "rh", "team", "segment", "product", "received", "spillover"]


def detect_weekly_header(wb_cells: DataFrame) -> DataFrame:
    """Per sheet, the first of rows 1 to 5 holding a week header and a 'regional head' cell."""
    top = wb_cells.where(F.col("row_idx") <= 5).where(is_truthy_cell(F.col("kind"), F.col("text")))
    t = trim_ws(F.col("text"))
    rows = (
        top.groupBy(*SHEET_KEY, "sheet_name", "row_idx")
        .agg(
            F.bool_or(t.rlike(WEEK_HEADER)).alias("has_week"),
            F.bool_or(F.lower(t).contains("regional head")).alias("has_rh"),
        )
        .where(F.col("has_week") & F.col("has_rh"))
    )
    return rows.groupBy(*SHEET_KEY, "sheet_name").agg(F.min("row_idx").alias("header_row"))


def sheet_quality(cells: DataFrame, top_cells: DataFrame, candidates: DataFrame, write: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """Score candidate weekly sheets by team spread, merchant uniqueness and size.

    ``cells`` are the cells of all sheets, ``top_cells`` those of the rows that can hold a header.
    ``write`` stores the scored columns of each sheet and returns them as read back.
    """
    header_cells = top_cells.select(*CELL_COLUMNS).join(
        candidates.select(*SHEET_KEY, F.col("header_row").alias("row_idx")), [*SHEET_KEY, "row_idx"], "inner"
    ).where(is_truthy_cell(F.col("kind"), F.col("text")))
    h = F.lower(trim_ws(F.col("text")))
    cols = header_cells.groupBy(*SHEET_KEY).agg(
        F.min(F.when(h.contains("merchant name"), F.col("col_idx"))).alias("merchant_col"),
        F.min(F.when(h == F.lit("team"), F.col("col_idx"))).alias("team_col"),
    )
    scored = write(candidates.select(*SHEET_KEY, "header_row").join(cols.where(F.col("merchant_col").isNotNull()), SHEET_KEY, "inner"))

    # Only the cells of the two scored columns are dealt out to meet in their rows.
    row = [*SHEET_KEY, "row_idx"]
    at = cells.select(*row, "col_idx", "kind", "text").join(scored, SHEET_KEY, "inner").where(
        (F.col("row_idx") > F.col("header_row")) & ((F.col("col_idx") == F.col("merchant_col")) | (F.col("col_idx") == F.col("team_col")))
    ).where(is_truthy_cell(F.col("kind"), F.col("text")))
    text, is_team = trim_ws(F.col("text")), F.coalesce(F.col("col_idx") == F.col("team_col"), F.lit(False))
    per_row = at.select(*row, F.when(~is_team, text).alias("merchant"), F.when(is_team, F.upper(text)).alias("team")).repartition(*row).groupBy(*row).agg(
        F.max("merchant").alias("merchant"), F.max("team").alias("team")
    )
    named = per_row.where(F.col("merchant").isNotNull())
    stats = named.groupBy(*SHEET_KEY).agg(
        F.count(F.lit(1)).alias("merchant_rows"),
        F.countDistinct("merchant").alias("distinct_names"),
        F.countDistinct("team").alias("teams"),
    )
    out = scored.select(*SHEET_KEY).join(stats, SHEET_KEY, "left")
    rows = F.coalesce(F.col("merchant_rows"), F.lit(0)).cast("long")
    return out.select(
        *SHEET_KEY,
        rows.alias("merchant_rows"),
        F.when(rows > 0, F.col("distinct_names") / rows).otherwise(F.lit(0.0)).cast("double").alias("uniqueness"),
        F.coalesce(F.col("teams"), F.lit(0)).cast("long").alias("teams"),
        (F.coalesce(F.col("teams"), F.lit(0)) >= 4).alias("many_teams"),
    )


def pick_master_sheet(candidates: DataFrame, quality: DataFrame) -> DataFrame:
    """One master sheet per workbook snapshot among its weekly-looking sheets."""
    joined = candidates.join(quality, SHEET_KEY, "left")
    w_all = Window.partitionBy(*SNAPSHOT_KEY)
    w = Window.partitionBy(*SNAPSHOT_KEY).orderBy(
        F.col("merchant_rows").isNotNull().desc(),
        F.col("many_teams").desc_nulls_last(),
        F.col("uniqueness").desc_nulls_last(),
        F.col("teams").desc_nulls_last(),
        F.col("merchant_rows").desc_nulls_last(),
        F.col("sheet_idx").asc(),
    )
    ranked = joined.select(
        *SHEET_KEY,
        "sheet_name",
        "header_row",
        F.count(F.lit(1)).over(w_all).cast("int").alias("candidates"),
        F.row_number().over(w).alias("pick"),
    )
    return ranked.where(F.col("pick") == 1).drop("pick")


def workbook_headers(wb_cells: DataFrame, masters: DataFrame) -> DataFrame:
    """Non-blank header cells of each master sheet, by column."""
    cells = wb_cells.select(*CELL_COLUMNS).join(
        masters.select(*SHEET_KEY, F.col("header_row").alias("row_idx")), [*SHEET_KEY, "row_idx"], "inner"
    )
    return cells.where(is_truthy_cell(F.col("kind"), F.col("text")) & (trim_ws(F.col("text")) != F.lit(""))).select(
        *SNAPSHOT_KEY, "col_idx", F.col("text").alias("header")
    )


def csv_headers(names: DataFrame) -> DataFrame:
    """CSV header fields by position (blank ones cannot name a week or a field)."""
    return names.where(trim_ws(F.coalesce(F.col("raw"), F.lit(""))) != F.lit("")).select(
        *SNAPSHOT_KEY, "col_idx", F.col("raw").alias("header")
    )


def detect_week_columns(headers: DataFrame) -> DataFrame:
    """Week headers by snapshot; when several headers give one week the rightmost wins."""
    weeks = headers.select("*", week_of_header(F.col("header")).alias("week")).where(F.col("week").isNotNull())
    best = weeks.groupBy(*SNAPSHOT_KEY, "week").agg(F.max_by(F.struct("col_idx", "header"), F.col("col_idx")).alias("w"))
    return best.select(*SNAPSHOT_KEY, "week", F.col("w.col_idx").alias("col_idx"), F.col("w.header").alias("header"))


def _field_matches(h):
    """Array of (field, field order) for every vocabulary field a lower-cased header matches."""
    structs = []
    for order, (field, patterns) in enumerate(FIELD_PATTERNS):
        if field == "region":
            cond = h == F.lit("region")
        else:
            cond = None
            for p in patterns:
                c = h.contains(p)
                cond = c if cond is None else (cond | c)
        structs.append(F.when(cond, F.struct(F.lit(field).alias("field"), F.lit(order).alias("forder"))))
    return F.filter(F.array(*structs), lambda s: s.isNotNull())


def map_field_columns(headers: DataFrame) -> DataFrame:
    """Map non-week headers to ledger fields.

    For each field the rightmost matching column wins. When one column wins
    several fields it keeps the field whose first match came latest in a
    left-to-right scan, which is what a name-to-column rename ends up keeping.
    """
    h = F.lower(trim_ws(F.col("header")))
    matches = (
        headers.where(week_of_header(F.col("header")).isNull())
        .select(*SNAPSHOT_KEY, "col_idx", "header", F.explode(_field_matches(h)).alias("m"))
        .select(*SNAPSHOT_KEY, "col_idx", "header", F.col("m.field").alias("field"), F.col("m.forder").alias("forder"))
    )
    per_field = matches.groupBy(*SNAPSHOT_KEY, "field").agg(
        F.max_by(F.struct("col_idx", "header"), F.col("col_idx")).alias("win"),
        F.min(F.col("col_idx")).alias("first_col"),
        F.first("forder").alias("forder"),
    )
    winners = per_field.select(
        *SNAPSHOT_KEY,
        "field",
        F.col("win.col_idx").alias("col_idx"),
        F.col("win.header").alias("header"),
        F.struct("first_col", "forder").alias("first_match"),
    )
    w = Window.partitionBy(*SNAPSHOT_KEY, "col_idx").orderBy(F.col("first_match").desc())
    return (
        winners.select("*", F.row_number().over(w).alias("keep"))
        .where(F.col("keep") == 1)
        .select(*SNAPSHOT_KEY, "field", "col_idx", "header")
    )


# What detect_weekly_header returns, as SQL over the input tables (DuckDB dialect).
WEEKLY_HEADER_ROWS_SQL = """
WITH workbooks AS (
    SELECT DISTINCT dataset_id, version FROM export_files WHERE lower(file_name) NOT LIKE '%.csv'
),
top_cells AS (
    SELECT c.dataset_id, c.version, c.sheet_idx, c.sheet_name, c.row_idx,
           regexp_replace(c.text, '^[\\s\\x{00A0}]+|[\\s\\x{00A0}]+$', '', 'g') AS t
    FROM sheet_cells c SEMI JOIN workbooks USING (dataset_id, version)
    WHERE c.row_idx <= 5
      AND c.text <> ''
      AND NOT (c.kind = 'number' AND TRY_CAST(c.text AS DOUBLE) = 0)
      AND NOT (c.kind = 'bool' AND upper(c.text) = 'FALSE')
),
header_rows AS (
    SELECT dataset_id, version, sheet_idx, sheet_name, row_idx
    FROM top_cells
    GROUP BY dataset_id, version, sheet_idx, sheet_name, row_idx
    HAVING bool_or(regexp_matches(t, '(?i)^W_?[0-9]+\\b')) AND bool_or(contains(lower(t), 'regional head'))
)
SELECT dataset_id, version, sheet_idx, sheet_name, min(row_idx) AS header_row
FROM header_rows
GROUP BY dataset_id, version, sheet_idx, sheet_name
"""


# Shared steps of the sheet-scoring statements below (DuckDB dialect).
_SCORING_STEPS_SQL = """
WITH workbooks AS (
    SELECT DISTINCT dataset_id, version FROM export_files WHERE lower(file_name) NOT LIKE '%.csv'
),
present AS (
    SELECT c.dataset_id, c.version, c.sheet_idx, c.row_idx, c.col_idx,
           regexp_replace(c.text, '^[\\s\\x{00A0}]+|[\\s\\x{00A0}]+$', '', 'g') AS t
    FROM sheet_cells c SEMI JOIN workbooks USING (dataset_id, version)
    WHERE c.text <> ''
      AND NOT (c.kind = 'number' AND TRY_CAST(c.text AS DOUBLE) = 0)
      AND NOT (c.kind = 'bool' AND upper(c.text) = 'FALSE')
),
candidates AS (
    SELECT dataset_id, version, sheet_idx, min(row_idx) AS header_row
    FROM (
        SELECT dataset_id, version, sheet_idx, row_idx
        FROM present
        WHERE row_idx <= 5
        GROUP BY dataset_id, version, sheet_idx, row_idx
        HAVING bool_or(regexp_matches(t, '(?i)^W_?[0-9]+\\b')) AND bool_or(contains(lower(t), 'regional head'))
    )
    GROUP BY dataset_id, version, sheet_idx
),
scored AS (
    SELECT k.dataset_id, k.version, k.sheet_idx, k.header_row,
           min(CASE WHEN contains(lower(p.t), 'merchant name') THEN p.col_idx END) AS merchant_col,
           min(CASE WHEN lower(p.t) = 'team' THEN p.col_idx END) AS team_col
    FROM candidates k
    JOIN present p ON p.dataset_id = k.dataset_id AND p.version = k.version AND p.sheet_idx = k.sheet_idx AND p.row_idx = k.header_row
    GROUP BY k.dataset_id, k.version, k.sheet_idx, k.header_row
    HAVING min(CASE WHEN contains(lower(p.t), 'merchant name') THEN p.col_idx END) IS NOT NULL
),
named_rows AS (
    SELECT s.dataset_id, s.version, s.sheet_idx, p.row_idx,
           max(CASE WHEN p.col_idx = s.merchant_col THEN p.t END) AS merchant,
           max(CASE WHEN p.col_idx = s.team_col THEN upper(p.t) END) AS team
    FROM scored s
    JOIN present p ON p.dataset_id = s.dataset_id AND p.version = s.version AND p.sheet_idx = s.sheet_idx
     AND p.row_idx > s.header_row AND (p.col_idx = s.merchant_col OR p.col_idx = s.team_col)
    GROUP BY s.dataset_id, s.version, s.sheet_idx, p.row_idx
),
quality AS (
    SELECT s.dataset_id, s.version, s.sheet_idx,
           count(r.merchant) AS merchant_rows,
           CASE WHEN count(r.merchant) > 0 THEN count(DISTINCT r.merchant) / count(r.merchant) ELSE 0.0 END AS uniqueness,
           count(DISTINCT CASE WHEN r.merchant IS NOT NULL THEN r.team END) AS teams
    FROM scored s LEFT JOIN named_rows r USING (dataset_id, version, sheet_idx)
    GROUP BY s.dataset_id, s.version, s.sheet_idx
)
"""

# What sheet_quality returns (DuckDB dialect).
SHEET_QUALITY_SQL = _SCORING_STEPS_SQL + """
SELECT dataset_id, version, sheet_idx, merchant_rows, CAST(uniqueness AS DOUBLE) AS uniqueness, teams, teams >= 4 AS many_teams
FROM quality
"""

# What pick_master_sheet returns (DuckDB dialect).
MASTER_SHEET_SQL = _SCORING_STEPS_SQL + """
, ranked AS (
    SELECT k.dataset_id, k.version, k.sheet_idx, k.header_row,
           count(*) OVER (PARTITION BY k.dataset_id, k.version) AS candidates,
           row_number() OVER (
               PARTITION BY k.dataset_id, k.version
               ORDER BY q.merchant_rows IS NOT NULL DESC, q.teams >= 4 DESC NULLS LAST, q.uniqueness DESC NULLS LAST,
                        q.teams DESC NULLS LAST, q.merchant_rows DESC NULLS LAST, k.sheet_idx
           ) AS pick
    FROM candidates k LEFT JOIN quality q USING (dataset_id, version, sheet_idx)
)
SELECT r.dataset_id, r.version, r.sheet_idx, n.sheet_name, r.header_row, CAST(r.candidates AS INTEGER) AS candidates
FROM ranked r
JOIN (SELECT DISTINCT dataset_id, version, sheet_idx, sheet_name FROM sheet_cells) n USING (dataset_id, version, sheet_idx)
WHERE r.pick = 1
"""
