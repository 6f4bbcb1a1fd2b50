"""Filters of a fixed size that spare rows without a partner a shuffle.

A filter has one bit for each value of a hash's leading bits. It lets through every row
whose hash was put in, and some others, so joins after it decide. Its size does not
depend on the data: with very many hashes it lets more through, and results stay the same.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

FILTER_BITS = 24


def bit_filter(hashes: DataFrame) -> bytes:
    """A filter with the bits of a column of 64-bit numbers set, put together by the executors."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = np.unique(batch.column(0).to_numpy().view(np.uint64) >> np.uint64(64 - FILTER_BITS)).astype(np.int64)
            words, place = np.unique(at >> 6, return_inverse=True)
            bits = np.zeros(len(words), np.uint64)
            np.bitwise_or.at(bits, place, np.uint64(1) << (at & 63).astype(np.uint64))
            yield pa.RecordBatch.from_arrays([pa.array(words), pa.array(bits.view(np.int64))], ["word", "bits"])

    words = hashes.mapInArrow(run, "word bigint, bits bigint").groupBy("word").agg(F.bit_or("bits").alias("bits"))
    table = np.zeros(1 << (FILTER_BITS - 6), np.int64)
    for part in words.toArrow().to_batches():
        table[part["word"].to_numpy()] = part["bits"].to_numpy()
    return table.tobytes()


def passes(hashes: np.ndarray, table: np.ndarray) -> np.ndarray:
    """Which 64-bit hashes a filter lets through."""
    at = hashes >> np.uint64(64 - FILTER_BITS)
    return (table[at >> np.uint64(6)] >> (at & np.uint64(63))) & np.uint64(1) == 1


def rows_with_key(table: DataFrame, keys: DataFrame, key: str) -> DataFrame:
    """The rows of a wide table whose ``key`` is in a narrow table of distinct keys."""
    known = table.sparkSession.sparkContext.broadcast(bit_filter(keys.select(F.xxhash64(key))))

    @F.arrow_udf("boolean")
    def may_match(hashes: pa.Array) -> pa.Array:
        return pa.array(passes(hashes.to_numpy().view(np.uint64), np.frombuffer(known.value, np.uint64)))

    return table.where(may_match(F.xxhash64(key))).join(keys, key, "left_semi")
