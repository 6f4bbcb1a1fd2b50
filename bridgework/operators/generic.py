"""Load sheets that are not weekly merchant lists as generic tables, in long form.

A generic table keeps its own columns, so tables of different datasets cannot
share one wide schema. They are held as ``(dataset_id, version, row_no,
col_idx, kind, text)`` cells plus a column list, and typed per column.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from bridgework.functions.text import CSV_NUMBER, LOOSE_NUMBER, is_truthy_cell, trim_ws
from bridgework.sources.snapshots import SNAPSHOT_KEY

SHEET_KEY = [*SNAPSHOT_KEY, "sheet_idx"]
CELL_COLUMNS = [*SHEET_KEY, "row_idx", "col_idx", "kind", "text"]
HEADER_SCAN_ROWS = 5
HEADER_SCAN_COLS = 60
#: A name that ends in a number as repeated headers are given one.
NUMBERED_NAME = r"(?s)\A(.*)_([1-9][0-9]*)\z"


def sheet_extents(wb_cells: DataFrame) -> DataFrame:
    """One row per sheet with its name and used extent."""
    extent = [F.max("sheet_rows").alias("sheet_rows"), F.max("sheet_cols").alias("sheet_cols")]
    # Spark sorts what it takes a text from, so the cells are brought down to one row per name first.
    named = wb_cells.groupBy(*SHEET_KEY, "sheet_name").agg(*extent)
    return named.groupBy(*SHEET_KEY).agg(F.first("sheet_name").alias("sheet_name"), *extent)


def pick_largest_sheet(sheets: DataFrame, targets: DataFrame) -> DataFrame:
    """The sheet with the most rows of each target snapshot; the first sheet wins ties."""
    w = Window.partitionBy(*SNAPSHOT_KEY).orderBy(F.col("sheet_rows").desc(), F.col("sheet_idx").asc())
    return (
        sheets.join(targets.select(*SNAPSHOT_KEY), SNAPSHOT_KEY, "left_semi")
        .select("*", F.row_number().over(w).alias("_pick"))
        .where(F.col("_pick") == 1)
        .select(*SHEET_KEY, "sheet_name", "sheet_rows", "sheet_cols")
    )


def guess_header_row(wb_cells: DataFrame, largest: DataFrame) -> DataFrame:
    """Of rows 1 to 5, the one with most non-blank text cells in the first 60 columns; row 1 by default."""
    cells = wb_cells.select(*CELL_COLUMNS).where(F.col("row_idx") <= HEADER_SCAN_ROWS).join(
        largest.select(*SHEET_KEY, "sheet_rows", "sheet_cols"), SHEET_KEY, "inner"
    )
    scored = (
        cells.where(
            (F.col("row_idx") <= F.col("sheet_rows"))
            & (F.col("col_idx") <= F.least(F.col("sheet_cols"), F.lit(HEADER_SCAN_COLS)))
            & (F.col("kind") == "text")
            & (trim_ws(F.col("text")) != F.lit(""))
        )
        .groupBy(*SHEET_KEY, "row_idx")
        .agg(F.count(F.lit(1)).cast("int").alias("score"))
    )
    best = scored.groupBy(*SHEET_KEY).agg(F.min_by(F.struct("row_idx", "score"), F.struct(-F.col("score"), F.col("row_idx"))).alias("b"))
    return largest.join(best, SHEET_KEY, "left").select(
        *SHEET_KEY,
        F.coalesce(F.col("b.row_idx"), F.lit(1)).cast("int").alias("header_row"),
        F.coalesce(F.col("b.score"), F.lit(0)).cast("int").alias("score"),
        "sheet_name",
        "sheet_rows",
        "sheet_cols",
    )


def dedupe_headers(wb_cells: DataFrame, header_rows: DataFrame) -> DataFrame:
    """A name for every column 1..sheet_cols of each generic sheet.

    A missing, 0 or FALSE header cell becomes ``column_<n>``; other headers are
    trimmed. The leftmost column of a name keeps it; every later one gets ``_<k>`` with
    the least k from 1 on that makes it a name no other column of the sheet has.
    """
    cols = header_rows.select(*SHEET_KEY, "header_row", F.explode(F.sequence(F.lit(1), F.col("sheet_cols"))).alias("col_idx"))
    cells = wb_cells.select(*CELL_COLUMNS).join(
        header_rows.select(*SHEET_KEY, F.col("header_row").alias("row_idx")), [*SHEET_KEY, "row_idx"], "inner"
    ).select(*SHEET_KEY, "col_idx", "kind", "text")
    joined = cols.join(cells, [*SHEET_KEY, "col_idx"], "left")
    base = F.when(
        is_truthy_cell(F.col("kind"), F.col("text")), trim_ws(F.col("text"))
    ).otherwise(F.concat(F.lit("column_"), F.col("col_idx").cast("string")))
    named = joined.select(*SNAPSHOT_KEY, "col_idx", base.alias("base"))
    nth = F.row_number().over(Window.partitionBy(*SNAPSHOT_KEY, "base").orderBy("col_idx")) - 1
    # Names made from different headers never meet, as what stands before their number differs. So a
    # number is taken only by a header that already reads like one, such as a_1.
    numbered = named.select(*SNAPSHOT_KEY, F.regexp_extract("base", NUMBERED_NAME, 1).alias("stem"), F.regexp_extract("base", NUMBERED_NAME, 2).try_cast("long").alias("k"))
    taken = numbered.where("k is not null").groupBy(*SNAPSHOT_KEY, F.col("stem").alias("base")).agg(F.sort_array(F.collect_set("k")).alias("taken"))
    placed = named.withColumn("nth", nth).join(taken, [*SNAPSHOT_KEY, "base"], "left")
    passed = F.size(F.filter(F.coalesce("taken", F.expr("cast(array() as array<bigint>)")), lambda t, i: t - i <= F.col("nth")))
    return placed.select(
        *SNAPSHOT_KEY,
        "col_idx",
        F.when(F.col("nth") == 0, F.col("base")).otherwise(F.concat("base", F.lit("_"), (F.col("nth") + passed).cast("string"))).alias("name"),
    )


def workbook_rows(rows: DataFrame, header_rows: DataFrame) -> DataFrame:
    """Loaded rows of generic workbook snapshots, each with its present ``cells``.

    A row below the header is loaded when some cell in columns 1..sheet_cols is
    present and not empty text; 0 and FALSE are data.
    """
    body = rows.select(*SHEET_KEY, "row_idx", F.col("cells").alias("all_cells")).join(header_rows.select(*SHEET_KEY, "header_row", "sheet_cols"), SHEET_KEY, "inner")
    inside = F.filter(F.map_entries("all_cells"), lambda e: e["key"] <= F.col("sheet_cols"))
    cells = F.transform(inside, lambda e: F.struct(e["key"].alias("col_idx"), e["value"]["kind"].alias("kind"), e["value"]["text"].alias("text")))
    loaded = body.where(F.col("row_idx") > F.col("header_row")).select(*SNAPSHOT_KEY, F.col("row_idx").cast("long").alias("source_row"), cells.alias("cells"))
    return loaded.where(F.exists("cells", lambda c: ~((c["kind"] == "text") & (c["text"] == F.lit("")))))


def csv_rows(lines: DataFrame) -> DataFrame:
    """Loaded rows of generic CSV snapshots with their present fields (every non-blank data line is loaded)."""
    cells = F.transform("fields", lambda text, i: F.struct((i + 1).alias("col_idx"), F.lit("csv").alias("kind"), text.alias("text")))
    return lines.select(*SNAPSHOT_KEY, F.col("line_no").cast("long").alias("source_row"), F.filter(cells, lambda c: c["text"].isNotNull()).alias("cells"))


def infer_column_types(columns: DataFrame, row_counts: DataFrame, values: DataFrame) -> DataFrame:
    """Per column: date test, numeric test and the counts behind them.

    Workbook columns are dates when every present cell is a date; otherwise
    numeric when at least 70% of all loaded rows parse as numbers (number and
    bool cells, numeric text). CSV columns are numeric when every present field
    parses; an all-missing CSV column counts as numeric. A CSV column with TRUE or
    FALSE in every loaded line is boolean, which is numeric too; with anything else in
    it these words are text.
    """
    is_csv = F.col("kind") == "csv"
    parsed = (
        F.col("kind").isin("number", "bool")
        | ((F.col("kind") == "text") & F.col("text").rlike(LOOSE_NUMBER))
        | (is_csv & F.col("text").rlike(CSV_NUMBER))
    )
    stats = values.groupBy(*SNAPSHOT_KEY, "col_idx").agg(
        F.count(F.lit(1)).alias("present"),
        F.count_if(F.col("kind") != "date").alias("not_dates"),
        F.count_if(parsed).alias("parsed"),
        F.count_if(is_csv & F.upper("text").isin("TRUE", "FALSE")).alias("booleans"),
    )
    joined = columns.join(row_counts.select(*SNAPSHOT_KEY, "format", "data_rows"), SNAPSHOT_KEY, "inner").join(
        stats, [*SNAPSHOT_KEY, "col_idx"], "left"
    )
    present = F.coalesce(F.col("present"), F.lit(0))
    boolean = (F.col("booleans") > 0) & (F.col("booleans") == F.col("data_rows"))
    got = F.when(boolean, F.col("booleans")).otherwise(F.coalesce(F.col("parsed"), F.lit(0)))
    csv = F.col("format") == "csv"
    is_date = ~csv & (present > 0) & (F.coalesce(F.col("not_dates"), F.lit(0)) == 0)
    numeric = F.when(csv, got == present).otherwise(
        ~is_date & (F.col("data_rows") > 0) & (got >= F.lit(0.7) * F.col("data_rows"))
    )
    return joined.select(
        *SNAPSHOT_KEY,
        "col_idx",
        "name",
        F.col("data_rows").cast("long").alias("rows"),
        got.cast("long").alias("parsed"),
        present.cast("long").alias("present"),
        is_date.alias("is_date"),
        numeric.alias("numeric"),
        F.when(is_date, F.lit("date")).when(numeric, F.lit("number")).otherwise(F.lit("text")).alias("type"),
    )


def typed_values(values: DataFrame, types: DataFrame) -> DataFrame:
    """Present cells with their typed value: ``num`` for numeric columns, ``txt`` for the others."""
    joined = values.join(types.select(*SNAPSHOT_KEY, "col_idx", "name", "type"), [*SNAPSHOT_KEY, "col_idx"], "inner")
    num = (
        F.when(F.col("kind") == "number", F.col("text").try_cast("double"))
        .when((F.col("kind") == "bool") | ((F.col("kind") == "csv") & F.upper("text").isin("TRUE", "FALSE")), F.when(F.upper("text") == "TRUE", F.lit(1.0)).otherwise(F.lit(0.0)))
        .when((F.col("kind") == "text") & F.col("text").rlike(LOOSE_NUMBER), trim_ws(F.col("text")).try_cast("double"))
        .when((F.col("kind") == "csv") & F.col("text").rlike(CSV_NUMBER), F.trim(F.col("text")).try_cast("double"))
    )
    txt = F.when(F.col("type") == "date", F.substring(F.col("text"), 1, 10)).otherwise(F.col("text"))
    return joined.select(
        *SNAPSHOT_KEY,
        "row_no",
        "col_idx",
        "name",
        "type",
        F.when(F.col("type") == "number", num).alias("num"),
        F.when(F.col("type") != "number", txt).alias("txt"),
    )
