"""Fingerprints of texts: the smallest hashes of their word shingles.

The k smallest distinct hashes of a set are a fair sample of it, and of two sets' union
the k smallest are among those of both. So fingerprints can be merged part by part, and
two of them tell how much their texts share, how much of one lies in the other, and how
many different shingles there are. Everything is Spark expressions.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SHINGLE_WORDS = 5
#: Hashes kept: likeness has a standard error of 0.044 at most; sets that are no larger are compared exactly.
SIZE = 128
DIGITS = 16
#: Hashes are signed 64-bit numbers from this one on.
LEAST = -(1 << 63)


def _bound(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use`` of a value that is computed once, however often it occurs there."""
    return F.transform(F.array(value), use)[0]


def _smallest(hashes: Column) -> Column:
    """The SIZE smallest distinct hashes, ascending."""
    return F.slice(F.sort_array(F.array_distinct(hashes)), 1, SIZE)


def sketch(text: Column) -> Column:
    """The smallest shingle hashes of a text, ascending: an array that is empty for a null text or one without words.

    Words are what white space separates, in lower case; a text of fewer than five
    words is one shingle. Texts of any length are taken whole.
    """
    pieces = F.split(F.lower(F.coalesce(text, F.lit(""))), r"[\x20\x09-\x0D]+")
    words = F.filter(pieces, lambda w: w != "")
    runs = lambda w: F.transform(
        F.slice(w, 1, F.greatest(F.size(w) - SHINGLE_WORDS + 1, F.least(F.size(w), F.lit(1)))),
        lambda first, i: F.xxhash64(first, *(F.get(w, i + k) for k in range(1, SHINGLE_WORDS))),
    )
    return _smallest(_bound(words, runs))


def merged(a: Column, b: Column) -> Column:
    """The sketch of two parts taken together."""
    return F.slice(F.sort_array(F.array_union(a, b)), 1, SIZE)


def merge_sketches(parts: DataFrame, keys: list[str]) -> DataFrame:
    """One ``sketch`` for each group of rows with a ``sketch``: that of all its texts together.

    A group without any hash has an empty sketch. No group is gathered in one place:
    each part of it keeps its own smallest hashes first.
    """
    hashes = parts.select(*keys, F.explode_outer("sketch").alias("hash")).distinct()
    least = F.row_number().over(Window.partitionBy(*keys).orderBy(F.col("hash").asc_nulls_last()))
    return hashes.withColumn("nth", least).where(F.col("nth") <= SIZE).groupBy(*keys).agg(F.sort_array(F.collect_list("hash")).alias("sketch"))


def fingerprint(sketched: Column) -> Column:
    """A sketch as text: 16 hexadecimal digits for each hash."""
    return F.array_join(F.transform(sketched, lambda h: F.lpad(F.hex(h), DIGITS, "0")), "")


def resemblance(a: Column, b: Column) -> Column:
    """The estimated share of all shingles of two texts that both have, from 0 to 1; 1 if neither has any."""
    shared = lambda union: F.size(F.array_intersect(F.array_intersect(union, a), b)) / F.size(union)
    return F.when((F.size(a) == 0) & (F.size(b) == 0), 1.0).otherwise(_bound(merged(a, b), shared))


def distinct_shingles(sketched: Column) -> Column:
    """The estimated number of different shingles: exact below SIZE of them."""
    share = (F.element_at(sketched, -1).cast("double") - LEAST) / 2.0**64
    return F.when(F.size(sketched) < SIZE, F.size(sketched).cast("double")).otherwise((SIZE - 1) / share)


def containment(a: Column, b: Column) -> Column:
    """The estimated share of a's shingles that b has too, from 0 to 1; 1 if a has none."""
    shared = resemblance(a, b) * distinct_shingles(merged(a, b))
    return F.when(F.size(a) == 0, 1.0).otherwise(F.least(F.lit(1.0), shared / distinct_shingles(a)))


def compare_versions(texts: DataFrame) -> DataFrame:
    """Fingerprints of texts and of another version of each, and how alike they are.

    ``texts`` has doc_id, ``text``, its other version ``edited``, and the sketch of a
    third text, ``next_sketch``. Null texts count as empty.
    """
    both = texts.select("doc_id", "text", "edited", sketch(F.col("text")).alias("own"), sketch(F.col("edited")).alias("other"), "next_sketch")
    return both.select(
        "doc_id",
        F.coalesce(F.length("text"), F.lit(0)).cast("long").alias("n_chars"),
        F.sha2(F.coalesce("edited", F.lit("")), 256).alias("edited_sha256"),
        fingerprint(F.col("own")).alias("fingerprint"),
        fingerprint(F.col("other")).alias("edited_fingerprint"),
        resemblance(F.col("own"), F.col("other")).alias("near_edited"),
        resemblance(F.col("own"), F.col("next_sketch")).alias("near_next"),
    )
