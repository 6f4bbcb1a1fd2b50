"""Near-duplicate documents by HyperMinHash sketches of their word shingles.

A document's shingle hashes fall into ``REGISTERS`` buckets. Of the least hash in
each bucket the sketch keeps the number of leading zeros and a few mantissa bits,
two bytes in all. Bands of registers give candidates, a Jaccard estimate corrected
for chance collisions of such short registers drops the clearly different ones, and
the full shingle sets decide.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from bridgework.llm.bpe import blocks
from bridgework.llm.filters import rows_with_key
from bridgework.llm.groups import Comparison, linked_groups
from bridgework.llm.hashing import WordHasher, mixed, shingles
from bridgework.llm.scratch import Scratch

REGISTERS = 256
MANTISSA_BITS = 10
#: 42 bands of 6 registers miss a pair of Jaccard similarity 0.8 once in 300,000.
BANDS, ROWS = 42, 6
#: Six standard deviations of an estimate from 256 registers at 0.8: it loses no more pairs than the banding. Small sets vary more.
MARGIN = 0.15


def shingle_sets(texts: list[str], size: int, hasher: WordHasher) -> list[np.ndarray]:
    """Each text's distinct shingle hashes, ascending."""
    return [np.unique(shingles(w, size)) for w in hasher.words(texts)]


def bucket_order() -> np.ndarray:
    """For each register, a random order of all registers, as ranks."""
    every = np.arange(REGISTERS * REGISTERS, dtype=np.uint64).reshape(REGISTERS, REGISTERS)
    return mixed(every + np.uint64(1)).argsort(1).argsort(1)


def registers(hashes: np.ndarray, order: np.ndarray) -> np.ndarray:
    """The sketch of a non-empty ascending set: leading zeros and mantissa of each bucket's least hash.

    An empty bucket takes the register of the first filled one in its own random
    order, so that any register of two sketches agrees with a chance equal to the
    similarity of the sets, however small they are.
    """
    bucket = (hashes >> np.uint64(56)).astype(np.intp)
    first = np.flatnonzero(np.diff(bucket, prepend=-1))
    filled = bucket[first]
    fraction, exponent = np.frexp((hashes[first] << np.uint64(8)).astype(np.float64))
    zeros = np.minimum(64 - exponent, 63)
    mantissa = np.maximum((fraction * 2 - 1) * (1 << MANTISSA_BITS), 0).astype(np.int64)
    sketch = np.zeros(REGISTERS, np.uint16)
    sketch[filled] = (zeros << MANTISSA_BITS) | mantissa
    if len(filled) < REGISTERS:
        empty = np.ones(REGISTERS, bool)
        empty[filled] = False
        sketch[empty] = sketch[filled[order[empty][:, filled].argmin(1)]]
    return sketch


def sketched(text: Column, size: int) -> Column:
    """A struct of the shingle set's ``size``, a digest of the whole ``set`` and its ``sketch`` (both null if it is empty)."""

    @F.arrow_udf("struct<size: bigint, set: binary, sketch: binary>")
    def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        hasher, order = WordHasher(), bucket_order()
        for batch in batches:
            sizes, sets, sketches = [], [], []
            for block in blocks([t or "" for t in batch.to_pylist()], 500_000):
                for hashes in shingle_sets(block, size, hasher):
                    sizes.append(len(hashes))
                    sets.append(hashlib.blake2b(hashes.tobytes(), digest_size=16).digest() if len(hashes) else None)
                    sketches.append(registers(hashes, order).tobytes() if len(hashes) else None)
            columns = [pa.array(sizes, pa.int64()), pa.array(sets, pa.binary()), pa.array(sketches, pa.binary())]
            yield pa.StructArray.from_arrays(columns, ["size", "set", "sketch"])

    return run(text)


def band_keys(sketch: Column) -> Column:
    """One bucket number for each band of a sketch."""

    @F.arrow_udf("array<bigint>")
    def run(batch: pa.Array) -> pa.Array:
        rows = np.frombuffer(b"".join(batch.to_pylist()), np.uint16).reshape(-1, REGISTERS)[:, : BANDS * ROWS]
        weights = mixed(np.arange(1, BANDS * ROWS + 1, dtype=np.uint64)) | np.uint64(1)
        keys = mixed((rows * weights).reshape(len(rows), BANDS, ROWS).sum(2, dtype=np.uint64) + np.arange(BANDS, dtype=np.uint64))
        return pa.ListArray.from_arrays(pa.array(np.arange(len(rows) + 1, dtype=np.int32) * BANDS), pa.array(keys.ravel().view(np.int64)))

    return run(sketch)


def chance_agreement(size_a: np.ndarray, size_b: np.ndarray) -> np.ndarray:
    """How likely two registers of sets without common members agree: same leading zeros and same mantissa."""
    zeros = np.arange(64)
    load = lambda n: np.maximum(n / REGISTERS, 1)[:, None]
    level = lambda n: (1 - 0.5 ** (zeros + 1)) ** load(n) - (1 - 0.5**zeros) ** load(n)
    return (level(size_a) * level(size_b)).sum(1) / (1 << MANTISSA_BITS)


def estimated_similarity(sketch_a: Column, size_a: Column, sketch_b: Column, size_b: Column) -> Column:
    """Jaccard similarity of two sets from their sketches, corrected for chance agreement."""

    @F.arrow_udf("double")
    def run(a: pa.Array, n: pa.Array, b: pa.Array, m: pa.Array) -> pa.Array:
        rows = lambda x: np.frombuffer(b"".join(x.to_pylist()), np.uint16).reshape(-1, REGISTERS)
        same = (rows(a) == rows(b)).mean(1)
        chance = chance_agreement(n.to_numpy(), m.to_numpy())
        return pa.array((same - chance) / (1 - chance))

    return run(sketch_a, size_a, sketch_b, size_b)


def similar(x: np.ndarray, y: np.ndarray, percent: int) -> bool:
    """Whether two sets have a Jaccard similarity of ``percent`` or more."""
    shared = len(np.intersect1d(x, y, assume_unique=True))
    return 100 * shared >= percent * (len(x) + len(y) - shared)


def similar_sets(text_a: Column, text_b: Column, size: int, percent: int) -> Column:
    """Whether the full shingle sets of two texts have a Jaccard similarity of ``percent`` or more."""

    @F.arrow_udf("boolean")
    def run(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        hasher = WordHasher()
        for a, b in batches:
            yield pa.array([similar(*shingle_sets([x.as_py(), y.as_py()], size, hasher), percent) for x, y in zip(a, b)], pa.bool_())

    return run(text_a, text_b)


class SketchComparison(Comparison):
    """Compares documents by their sketches first and by their full shingle sets in the end."""

    def __init__(self, size: int, percent: int):
        self.size, self.percent = size, percent

    def prepare(self, texts: list[str]) -> None:
        hasher, order = WordHasher(), bucket_order()
        self.sets = [x for block in blocks(texts, 2_000_000) for x in shingle_sets(block, self.size, hasher)]
        self.sizes = np.array([len(x) for x in self.sets])
        self.sketches = np.array([registers(x, order) for x in self.sets])

    def candidates(self, at: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
        sketches, sizes, left, right, found = self.sketches[at], self.sizes[at], [], [], []
        for i in range(min(size, len(at) - 1)):
            same = (sketches[i] == sketches[i + 1 :]).mean(1)
            chance = chance_agreement(sizes[i : i + 1], sizes[i + 1 :])
            estimate = (same - chance) / (1 - chance)
            ratio = np.minimum(sizes[i], sizes[i + 1 :]) / np.maximum(sizes[i], sizes[i + 1 :])
            near = np.flatnonzero((estimate >= self.percent / 100 - MARGIN) & (ratio >= self.percent / 100 - 1e-9))
            left.append(np.full(len(near), i))
            right.append(near + i + 1)
            found.append(estimate[near])
        if not left:
            return np.zeros(0, np.int64), np.zeros(0, np.int64)
        best = np.argsort(-np.concatenate(found), kind="stable")
        return np.concatenate(left)[best], np.concatenate(right)[best]

    def similar(self, a: int, b: int) -> bool:
        return similar(self.sets[a], self.sets[b], self.percent)


def near_duplicates(docs: DataFrame, size: int = 5, percent: int = 80) -> DataFrame:
    """Group documents whose sets of ``size``-word shingles are similar, directly or through others.

    Returns one row per row of ``docs``: doc_id, n_shingles, component_id (the smallest
    doc_id of its group) and kept (whether it is that document). Words are what ASCII
    white space separates, A-Z count as a-z, and a text with fewer words is one shingle.
    A document without text or words has no shingles and a group of its own; so has
    one without doc_id, whose component_id is null and which is kept. Rows with one
    doc_id are one document.
    """
    spark = docs.sparkSession
    scratch = Scratch(spark)
    texts = docs.select("doc_id", "text")
    sketches = scratch.keep(texts.withColumn("s", sketched(F.col("text"), size)).select("doc_id", "s.*"))
    sets = sketches.where("set is not null and doc_id is not null").groupBy("set").agg(F.min("doc_id").alias("copy_of"))
    placed = scratch.keep(sketches.select("doc_id", "size", "set").join(sets, "set", "left").select("doc_id", "size", F.when(F.col("doc_id").isNotNull(), F.coalesce("copy_of", "doc_id")).alias("copy_of")))
    distinct = sketches.join(placed.where("doc_id = copy_of and size > 0").select("doc_id").distinct(), "doc_id", "left_semi").dropDuplicates(["doc_id"])
    distinct = scratch.keep(distinct.select("doc_id", "size", "sketch"))
    buckets = distinct.select(F.explode(band_keys(F.col("sketch"))).alias("bucket"), F.col("doc_id").alias("id"))

    def whole(ids: DataFrame) -> DataFrame:
        return rows_with_key(texts.withColumnRenamed("doc_id", "id"), ids, "id").dropDuplicates(["id"])

    def confirm(pairs: DataFrame) -> DataFrame:
        side = lambda name: distinct.toDF(name, f"size_{name}", f"sketch_{name}")
        close = pairs.join(side("a"), "a").join(side("b"), "b").where(f"100 * least(size_a, size_b) >= {percent} * greatest(size_a, size_b)")
        estimate = estimated_similarity(F.col("sketch_a"), F.col("size_a"), F.col("sketch_b"), F.col("size_b"))
        close = scratch.keep(close.where(estimate >= percent / 100 - MARGIN).select("a", "b"))
        held = scratch.keep(whole(close.select(F.explode(F.array("a", "b")).alias("id")).distinct()))
        both = close.join(held.toDF("a", "text_a"), "a").join(held.toDF("b", "text_b"), "b")
        return both.where(similar_sets(F.col("text_a"), F.col("text_b"), size, percent)).select("a", "b")

    groups = linked_groups(buckets, confirm, whole, SketchComparison(size, percent), scratch)
    grouped = placed.join(groups.toDF("copy_of", "component"), "copy_of", "left")
    component = F.coalesce("component", "copy_of")
    return grouped.select(
        "doc_id",
        F.col("size").alias("n_shingles"),
        component.alias("component_id"),
        F.coalesce(F.col("doc_id") == component, F.lit(True)).alias("kept"),
    )


def group_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of a folder's documents that share four fifths of their word pairs."""
    return near_duplicates(spark.read.parquet(f"{folder}/documents.parquet"), size=2, percent=80)
