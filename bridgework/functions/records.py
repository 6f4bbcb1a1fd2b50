"""Any table as JSON that every parser accepts: NaN and infinite numbers become null at any depth.

The expressions are built by walking a table's schema, so they stay built-in
functions whatever the nesting, and columns without fractional numbers are not touched.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def holds_fractions(kind: T.DataType) -> bool:
    """Whether values of a type can be, or hold, a NaN or infinite number (map keys aside)."""
    if isinstance(kind, T.StructType):
        return any(holds_fractions(f.dataType) for f in kind)
    if isinstance(kind, T.ArrayType):
        return holds_fractions(kind.elementType)
    if isinstance(kind, T.MapType):
        return holds_fractions(kind.valueType)
    return isinstance(kind, (T.DoubleType, T.FloatType))


def finite(value: Column, kind: T.DataType) -> Column:
    """A value with null in place of every NaN and infinite number in it; lists and maps keep their entries."""
    if not holds_fractions(kind):
        return value
    if isinstance(kind, T.StructType):
        fields = [finite(value.getField(f.name), f.dataType).alias(f.name) for f in kind]
        return F.when(value.isNotNull(), F.struct(*fields))
    if isinstance(kind, T.ArrayType):
        return F.transform(value, lambda x: finite(x, kind.elementType))
    if isinstance(kind, T.MapType):
        return F.transform_values(value, lambda _, x: finite(x, kind.valueType))
    return F.when(~F.isnan(value) & (F.abs(value) != float("inf")), value)


def finite_table(table: DataFrame) -> DataFrame:
    """A table with null in place of every NaN and infinite number, at any depth."""
    return table.select(*(finite(F.col(f"`{f.name.replace('`', '``')}`"), f.dataType).alias(f.name) for f in table.schema))


def json_records(table: DataFrame, shape: str = "table") -> DataFrame:
    """The rows of any query's result as JSON texts, in one column ``record``.

    A ``table`` gives an object per row with all its columns, nulls included. A
    ``series`` has two columns, which are called label and value. A ``value`` has one
    column, and gives bare JSON values.
    """
    clean = finite_table(table)
    widths = {"series": 2, "value": 1}
    if shape not in ("table", *widths) or len(clean.columns) != widths.get(shape, len(clean.columns)):
        raise ValueError(f"a result with {len(clean.columns)} columns is no {shape}")
    if shape == "series":
        clean = clean.toDF("label", "value")
    keep = {"ignoreNullFields": "false"}
    if shape == "value":
        listed = F.to_json(F.array(*clean.toDF("value").columns), keep)
        return clean.toDF("value").select(F.substring(listed, F.lit(2), F.length(listed) - 2).alias("record"))
    return clean.select(F.to_json(F.struct("*"), keep).alias("record"))


def publish_json(table: DataFrame, path: str) -> DataFrame:
    """Write a table as JSON files, one finite record a line with its nulls, and return it as read back."""
    clean = finite_table(table)
    clean.write.option("ignoreNullFields", "false").json(path)
    return table.sparkSession.read.schema(clean.schema).json(path)
