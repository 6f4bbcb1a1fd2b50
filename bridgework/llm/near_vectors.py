"""Near-duplicate embeddings by cross-polytope hashing.

A vector is rotated at random (three rounds of sign flips and a fast Hadamard
transform) and hashed to the axis it then lies closest to. Several such hashes make
a bucket, and a vector also enters the buckets it nearly missed. Vectors that share a
bucket are compared exactly, bucket by bucket in blocks of a fixed size, and each pair
counts only in the first bucket its vectors share. So tasks return one row per vector
and block, never one per pair.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from bridgework.llm.groups import components, deal
from bridgework.llm.hashing import mixed
from bridgework.llm.scratch import Scratch

TABLES, HASHES = 10, 3
#: A bucket for each table, and one more for each hash that takes its second choice.
CHOICES = 1 + HASHES
#: Vectors of one bucket that are compared with each other at once, and rows given to one call.
BLOCK, ROWS_PER_CALL = 1024, 16_384


def hadamard(x: np.ndarray) -> np.ndarray:
    """The fast Hadamard transform of each row; the row length is a power of two."""
    half = 1
    while half < x.shape[1]:
        pairs = x.reshape(len(x), -1, 2, half)
        x = np.stack([pairs[:, :, 0] + pairs[:, :, 1], pairs[:, :, 0] - pairs[:, :, 1]], 2).reshape(len(x), -1)
        half *= 2
    return x


def axes(vectors: np.ndarray, turn: int) -> np.ndarray:
    """The two axes (with sign) that each vector lies closest to after rotation number ``turn``."""
    width = 1 << (vectors.shape[1] - 1).bit_length()
    x = np.zeros((len(vectors), width))
    x[:, : vectors.shape[1]] = vectors
    for part in range(3):
        signs = mixed(np.arange(1, width + 1, dtype=np.uint64) + np.uint64((turn * 3 + part) * width)) >> np.uint64(63)
        x = hadamard(x * (1.0 - 2.0 * signs))
    nearest = np.argsort(-np.abs(x), axis=1, kind="stable")[:, :2] if width > 1 else np.zeros((len(x), 2), np.int64)
    return nearest * 2 + (np.take_along_axis(x, nearest, 1) < 0)


def bucket_numbers(vectors: np.ndarray) -> np.ndarray:
    """The buckets of each vector, TABLES * CHOICES of them in order of table."""
    out = np.empty((len(vectors), TABLES, CHOICES), np.uint64)
    for table in range(TABLES):
        near = np.stack([axes(vectors, table * HASHES + h) for h in range(HASHES)], 1).astype(np.uint64)
        for choice in range(CHOICES):
            taken = near[:, :, 0].copy()
            if choice:
                taken[:, choice - 1] = near[:, choice - 1, 1]
            number = np.full(len(vectors), table * 4096 + vectors.shape[1], np.uint64)
            for h in range(HASHES):
                number = mixed(number * np.uint64(0x9E3779B97F4A7C15) + taken[:, h])
            out[:, table, choice] = number
    return out.reshape(len(vectors), -1)


def hashed(vector: Column) -> Column:
    """A struct of a vector scaled to length one, ``unit``, and its ``buckets``; null if it has no direction."""

    @F.arrow_udf("struct<unit: binary, buckets: array<bigint>>")
    def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        kind = pa.struct([("unit", pa.binary()), ("buckets", pa.list_(pa.int64()))])
        for batch in batches:
            found: list = [None] * len(batch)
            sizes = np.array([len(v) if v.is_valid else 0 for v in batch])
            for size in set(sizes.tolist()) - {0}:
                at = np.flatnonzero(sizes == size)
                rows = batch.take(pa.array(at)).flatten().cast(pa.float64()).to_numpy(zero_copy_only=False).reshape(-1, size)
                fine = np.isfinite(rows).all(1)
                largest = np.abs(np.where(fine[:, None], rows, 0)).max(1)
                fine &= largest > 0
                rows, at = rows[fine] / largest[fine, None], at[fine]
                if len(at):
                    units = rows / np.sqrt((rows * rows).sum(1, keepdims=True))
                    for i, unit, buckets in zip(at, units, bucket_numbers(units).view(np.int64)):
                        found[i] = {"unit": unit.tobytes(), "buckets": buckets}
            yield pa.array(found, kind)

    return run(vector)


def first_shared(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The bucket in which each pair of vectors is counted: the least one of the first table that they share."""
    owner, open_pairs = np.zeros(len(a), np.int64), np.ones(len(a), bool)
    most = np.iinfo(np.int64).max
    for table in range(TABLES):
        columns = range(table * CHOICES, (table + 1) * CHOICES)
        least = np.full(len(a), most)
        for i in columns:
            same = (a[:, i, None] == b[:, columns.start : columns.stop]).any(1)
            least = np.where(same, np.minimum(least, a[:, i]), least)
        here = open_pairs & (least != most)
        owner[here] = least[here]
        open_pairs &= ~here
        if not open_pairs.any():
            break
    return owner


def roots(size: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The least row reachable from each of ``size`` rows over the given pairs."""
    label = np.arange(size)
    while True:
        low = np.minimum(label[a], label[b])
        after = label.copy()
        np.minimum.at(after, a, low)
        np.minimum.at(after, b, low)
        after = after[after]
        if (after == label).all():
            return label
        label = after


def compare(rows: pa.Table, similarity: float) -> pa.Table:
    """Links within each cell of a table of vectors: (vec_id, links, near), ``near`` being a vector linked through others."""
    rows = rows.sort_by([("cell", "ascending"), ("vec_id", "ascending")])
    cells, ids = rows["cell"].to_numpy(), rows["vec_id"].to_numpy()
    parts, bucket, across = rows["part"].to_numpy(), rows["bucket"].to_numpy(), rows["across"].to_numpy(zero_copy_only=False)
    units = rows["unit"].to_pylist()
    buckets = rows["buckets"].combine_chunks().flatten().to_numpy().reshape(len(rows), -1)
    starts = np.flatnonzero(np.diff(cells, prepend=cells[0] - 1 if len(cells) else 0) != 0)
    out = [[], [], []]
    for start, end in zip(starts, [*starts[1:], len(cells)]):
        x = np.frombuffer(b"".join(units[start:end])).reshape(end - start, -1)
        a, b = np.nonzero(np.triu(x @ x.T >= similarity, 1))
        if across[start]:
            crossing = parts[start + a] != parts[start + b]
            a, b = a[crossing], b[crossing]
        if not len(a):
            continue
        label = roots(end - start, a, b)
        mine = np.concatenate([first_shared(buckets[start + a[i : i + 65536]], buckets[start + b[i : i + 65536]]) for i in range(0, len(a), 65536)]) == bucket[start]
        links = np.bincount(a[mine], minlength=end - start) + np.bincount(b[mine], minlength=end - start)
        told = np.flatnonzero((links > 0) | (label != np.arange(end - start)))
        for column, values in zip(out, (ids[start + told], links[told], ids[start + label[told]])):
            column.append(values)
    kinds = [rows.schema.field("vec_id").type, pa.int64(), rows.schema.field("vec_id").type]
    return pa.table([pa.array(np.concatenate(c) if c else [], k) for c, k in zip(out, kinds)], ["vec_id", "links", "near"])


def near_duplicate_vectors(vectors: DataFrame, similarity: float = 0.95) -> DataFrame:
    """Links of cosine ``similarity`` or more between vectors, and the groups they make.

    ``vectors`` has vec_id (a whole number) and embedding; other columns are ignored.
    Returns one row per vec_id: n_links (other vectors linked directly), component_id
    (the smallest vec_id reachable by links) and kept (whether it is that vector).
    Vectors that are null, empty, zero or hold a null, NaN or infinite component have
    no links, and vectors of different lengths none with each other. Rows without
    vec_id are left out, and of rows with one vec_id any one counts.
    """
    scratch = Scratch(vectors.sparkSession)
    rows = vectors.where("vec_id is not null").select("vec_id", "embedding").dropDuplicates(["vec_id"])
    units = scratch.keep(rows.select("vec_id", hashed(F.col("embedding")).alias("h")).select("vec_id", "h.*"))
    members = units.where("unit is not null").select("vec_id", F.explode(F.array_distinct("buckets")).alias("bucket"))
    full = members.withColumn("n", F.count("*").over(Window.partitionBy("bucket"))).where("n > 1")

    cells = scratch.keep(deal(full, F.col("bucket"), F.ceil(F.col("n") / BLOCK), "vec_id", "bucket"))
    calls = max(1, cells.count() // ROWS_PER_CALL)
    dealt = cells.join(units, "vec_id").withColumn("call", F.pmod("cell", F.lit(calls)))
    kind = vectors.schema["vec_id"].dataType.simpleString()
    found = scratch.keep(dealt.groupBy("call").applyInArrow(lambda t: compare(t, similarity), f"vec_id {kind}, links bigint, near {kind}"))

    links = found.groupBy("vec_id").agg(F.sum("links").alias("n_links"))
    groups = components(found.select(F.col("vec_id").alias("a"), F.col("near").alias("b")), scratch)
    every = units.select("vec_id").join(links, "vec_id", "left").join(groups.toDF("vec_id", "component"), "vec_id", "left")
    component = F.coalesce("component", "vec_id")
    return every.select("vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"), component.alias("component_id"), (component == F.col("vec_id")).alias("kept"))


def group_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of a folder's embeddings that nearly agree in direction."""
    return near_duplicate_vectors(spark.read.parquet(f"{folder}/embeddings.parquet"))
