"""Column expressions for cleaning cell text, reading numbers and matching headers.

All of these stay inside the JVM (built-in functions only), so they compile into
whole-stage code and never round-trip through Python.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Week headers: W, an optional underscore, digits, then a word boundary
# (W3, w_12, W4 Revenue, W202451; not W1_rev, W1a or Week 1).
WEEK_HEADER = r"(?iU)^W_?(\d+)\b"

# A plain decimal number: optional sign, digits, optional fraction, white space around.
PLAIN_DECIMAL = r"(?U)^\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)\s*$"

# A number as a numeric reader takes it: also exponents and infinities, but not NaN.
LOOSE_NUMBER = r"(?U)^\s*[+-]?(([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?|(?i:inf|infinity))\s*$"

# A number as the CSV reader takes it: surrounding spaces only around finite values.
CSV_NUMBER = r"^ *[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)? *$|^[+-]?(?i:inf|infinity)$"

# Field texts the CSV reader treats as missing.
CSV_NA_VALUES = ["NA", "N/A", "n/a", "#N/A", "NULL", "null", "NaN", "nan", "-NaN", "None", "<NA>"]

MEASURE = "decimal(28,6)"

# Every character of Unicode's White_Space property.
WHITE_SPACE = "\t\n\x0b\f\r \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a\u2028\u2029\u202f\u205f\u3000"


def trim_ws(col: Column) -> Column:
    """Strip leading and trailing Unicode white space (spaces, tabs, no-break spaces)."""
    return F.btrim(col, F.lit(WHITE_SPACE))


def is_falsy_cell(kind: Column, text: Column) -> Column:
    """True for a cell a spreadsheet reader would treat as empty: absent, empty text, number 0 or FALSE."""
    return (
        text.isNull()
        | (text == F.lit(""))
        | ((kind == F.lit("number")) & (text.try_cast("double") == F.lit(0.0)))
        | ((kind == F.lit("bool")) & (F.upper(text) == F.lit("FALSE")))
    )


def is_truthy_cell(kind: Column, text: Column) -> Column:
    return ~F.coalesce(is_falsy_cell(kind, text), F.lit(True))


def week_of_header(header: Column) -> Column:
    """The week number of a week header, or null for any other header."""
    digits = F.regexp_extract(trim_ws(header), WEEK_HEADER, 1)
    return F.when(digits != F.lit(""), digits.try_cast("int"))


def decimal_or_null(text: Column) -> Column:
    """The value of a plain decimal number as decimal(28,6), else null."""
    return F.when(text.rlike(PLAIN_DECIMAL), trim_ws(text).try_cast(MEASURE))


def week_amount_or_null(kind: Column, text: Column) -> Column:
    """The value of a week cell, or null if it is no number: workbooks count number cells and TRUE or FALSE as 1 or 0, CSV files plain decimals."""
    return (
        F.when(kind == F.lit("csv"), decimal_or_null(text))
        .when(kind == F.lit("number"), text.try_cast(MEASURE))
        .when(kind == F.lit("bool"), F.when(F.upper(text) == F.lit("TRUE"), F.lit(1)).otherwise(F.lit(0)).cast(MEASURE))
    )


def measure_or_null(kind: Column, text: Column) -> Column:
    """The value of a store, received or spillover cell, or null if it is no number: number cells and plain decimal text."""
    return F.when(kind == F.lit("number"), text.try_cast(MEASURE)).when(kind.isin("csv", "text"), decimal_or_null(text))


def fill_label(raw: Column) -> Column:
    """Trimmed label text; null or empty becomes 'Unknown'."""
    t = trim_ws(raw)
    return F.when(raw.isNull() | (t == F.lit("")), F.lit("Unknown")).otherwise(t)


def round2(col: Column) -> Column:
    """Round half-even to two places as decimal(38,2)."""
    return F.bround(col, 2).cast("decimal(38,2)")


def csv_split(line: Column) -> Column:
    """The fields of one CSV line, in one pass (quoted fields keep their quotes).

    Only a field that begins with a double quote and ends with one is quoted and may
    hold commas; any other quote is part of its field.
    """
    field = r',("[^"]*+(?:""[^"]*+)*+"(?=,|\z)|[^,]*+)'
    return F.regexp_extract_all(F.concat(F.lit(","), line), F.lit(field), F.lit(1))


def csv_unquote(field: Column) -> Column:
    """Remove the enclosing double quotes of a quoted field and undo doubled quotes inside."""
    quoted = field.startswith('"') & field.endswith('"') & (F.length(field) >= 2)
    inner = F.regexp_extract(field, r'(?s)^"(.*)"$', 1)
    return F.when(quoted, F.regexp_replace(inner, '""', '"')).otherwise(field)


def csv_value(field: Column) -> Column:
    """A CSV field as text, or null when it is empty or a missing-value marker."""
    return F.when(field.isNull() | (field == F.lit("")) | field.isin(CSV_NA_VALUES), F.lit(None).cast("string")).otherwise(field)


def shortest_number_text(x: Column) -> Column:
    """Render a double in its shortest plain decimal form, without an exponent; infinities as inf."""
    shortest = x.cast("string")
    places = F.when(F.abs(x) < 1, shortest.try_cast("decimal(38,37)").cast("string")).otherwise(
        F.coalesce(shortest.try_cast("decimal(38,16)").cast("string"), shortest.try_cast("decimal(38,0)").cast("string"))
    )
    plain = F.regexp_replace(places, r"\.0*$|(\.\d*?)0+$", "$1")
    return (
        F.when(x.isNull(), F.lit(None).cast("string"))
        .when(F.isnan(x), F.lit("nan"))
        .when(x == F.lit(float("inf")), F.lit("inf"))
        .when(x == F.lit(float("-inf")), F.lit("-inf"))
        .when(x == 0, F.lit("0"))
        .otherwise(F.coalesce(plain, shortest))
    )
