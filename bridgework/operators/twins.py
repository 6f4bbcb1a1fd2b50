"""Merchant names that differ in so little that they are probably one merchant.

Two texts that differ in one character become equal when at most one character is left
out of each. So every text is filed under itself and under itself without each of its
characters, and only texts filed together are compared. Texts filed together differ in
two characters at most, so this makes few pairs beyond those that are returned.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def comparison_text(name: Column) -> Column:
    """A name in lower case without any white space."""
    return F.regexp_replace(F.lower(name), r"(?U)\s+", "")


def shortened(text: Column) -> Column:
    """Hashes of a text and of what is left of it without each one of its characters."""
    places = F.when(F.length(text) > 0, F.sequence(F.lit(1), F.length(text))).otherwise(F.array().cast("array<int>"))
    without = F.transform(places, lambda i: F.xxhash64(F.concat(F.substring(text, F.lit(1), i - 1), F.substring(text, i + 1, F.length(text)))))
    return F.array_distinct(F.array_append(without, F.xxhash64(text)))


def merchant_name_twins(lines: DataFrame) -> DataFrame:
    """Pairs of a dataset's merchant names that differ in at most one character, letter case and white space aside.

    Each pair comes once, the lesser name first, with the number of lines of each name.
    """
    names = lines.where(F.col("merchant") != "Unknown").groupBy("dataset_id", "merchant").agg(F.count("*").alias("lines"))
    names = names.withColumn("text", comparison_text(F.col("merchant")))
    texts = names.select("dataset_id", "text").distinct()
    filed = texts.select("dataset_id", "text", F.explode(shortened(F.col("text"))).alias("key"))
    near = filed.join(filed.withColumnRenamed("text", "other"), ["dataset_id", "key"]).where("text < other")
    near = near.select("dataset_id", "text", "other").distinct().where(F.levenshtein("text", "other") == 1)
    pairs = near.union(texts.select("dataset_id", "text", F.col("text").alias("other")))

    one = names.select("dataset_id", "text", F.struct("merchant", "lines").alias("a"))
    two = names.select("dataset_id", F.col("text").alias("other"), F.struct("merchant", "lines").alias("b"))
    found = pairs.join(one, ["dataset_id", "text"]).join(two, ["dataset_id", "other"]).where("text != other or a.merchant < b.merchant")
    lesser, greater = F.least("a", "b"), F.greatest("a", "b")
    return found.select("dataset_id", lesser["merchant"].alias("merchant"), greater["merchant"].alias("twin"), lesser["lines"].alias("merchant_lines"), greater["lines"].alias("twin_lines"))
