"""Cells are gathered by row for the chosen sheets only, whatever their order."""

from __future__ import annotations

from pyspark.sql import functions as F

from bridgework.sources import snapshots as snap
from bridgework.sources.tables import SCHEMAS

CHOSEN = "dataset_id string, version long, sheet_idx int"


def _cells(sheet: int, rows: int, cols: int) -> list[tuple]:
    return [("d", 1, sheet, f"S{sheet}", rows, cols, r, c, "text", f"{sheet}.{r}.{c}") for r in range(1, rows + 1) for c in range(1, cols + 1)]


def test_rows_are_whole_in_any_order_and_only_of_chosen_sheets(spark):
    cells = _cells(1, 40, 5) + _cells(2, 40, 5)
    mixed = sorted(cells, key=lambda c: (c[7], -c[6], c[2]))
    chosen = spark.createDataFrame([("d", 1, 2)], CHOSEN)
    want = {r: {c: ("text", f"2.{r}.{c}") for c in range(1, 6)} for r in range(1, 41)}
    for given in (cells, mixed, mixed + mixed):
        rows = snap.sheet_rows(spark.createDataFrame(given, SCHEMAS["sheet_cells"]).repartition(3), chosen).collect()
        assert {r.sheet_idx for r in rows} == {2} and len(rows) == 40
        assert {r.row_idx: {c: tuple(v) for c, v in r.cells.items()} for r in rows} == want


def test_neighbouring_cells_are_dealt_out_as_one_row(spark):
    cells = spark.createDataFrame(_cells(1, 40, 5), SCHEMAS["sheet_cells"]).coalesce(1)
    pieces = snap._row_pieces(cells, ["dataset_id", "version", "sheet_idx", "row_idx"], ["col_idx", "text"])
    assert pieces.select(F.size("text").alias("n")).groupBy("n").count().collect() == [(5, 40)]
