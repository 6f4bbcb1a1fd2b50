"""Benchmark items hidden in documents, by MinHash containment search.

An item is a few dozen words, a document may be thousands, and the similarity of two
sets of such different size tells nothing. So items are partitioned by size, and for
each partition documents are cut into overlapping windows a little larger than its
items. An item that lies in a document lies whole in one window and makes up at least
a quarter of it, which ``KEYS`` MinHash values find with near certainty. Candidates
are then verified by how many of an item's shingles occur in the whole document.

An item of fewer words than a shingle has is one shingle, and is found by that alone.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from bridgework.llm.bpe import blocks
from bridgework.llm.filters import bit_filter, passes
from bridgework.llm.hashing import NO_WORD, WordHasher, mixed, shingles
from bridgework.llm.scratch import Scratch

SHINGLE_WORDS = 5
HASHES = 50
#: Each item is searched for by those of its values that fewest other items have, so that a phrase
#: of many items leads to none of them. This many miss a window of which an item is a quarter once in 100,000.
KEYS = 40
#: Shingles hashed at once.
STEP = 1 << 14

FACTORS = (mixed(np.arange(1, HASHES + 1, dtype=np.uint64)) >> np.uint64(32)).astype(np.uint32) | np.uint32(1)


def size_class(shingle_count: int) -> int:
    """Items of 2**c to 2**(c+1) - 1 shingles are in partition c."""
    return shingle_count.bit_length() - 1


def permuted(hashes: np.ndarray) -> np.ndarray:
    """Half of each hash under every permutation, one column for each."""
    return (hashes >> np.uint64(32)).astype(np.uint32)[:, None] * FACTORS


def search_keys(least: np.ndarray, size: int) -> np.ndarray:
    """Numbers that two rows of least values share if they agree in one column of one partition."""
    return mixed(least + (np.arange(HASHES, dtype=np.uint64) + np.uint64(64 * size)) * np.uint64(1 << 48 | 1)).ravel()


def halved(least: np.ndarray) -> np.ndarray:
    """The least values of each two neighbouring rows; a last odd row stays."""
    pairs = np.minimum(least[:-1:2], least[1::2])
    return np.concatenate([pairs, least[-1:]]) if len(least) % 2 else pairs


def window_keys(hashes: np.ndarray, classes: list[int]) -> np.ndarray:
    """Search keys of all windows of a document, for the given partitions.

    The windows of partition c are two adjacent blocks of 2**(c+1) shingles.
    """
    parts = []
    for start in range(0, len(hashes), max(STEP, 2 << classes[0])):
        least = permuted(hashes[start : start + max(STEP, 2 << classes[0])])
        for _ in range(classes[0] + 1):
            least = halved(least)
        parts.append(least)
    least, keys = np.concatenate(parts), []
    for size in range(classes[0], classes[-1] + 1):
        if size > classes[0]:
            least = halved(least)
        if size in classes:
            windows = np.minimum(least[:-1], least[1:]) if len(least) > 1 else least
            keys.append(search_keys(windows, size))
    return np.concatenate(keys)


def item_hashes(items: DataFrame) -> DataFrame:
    """Distinct shingles, search keys and partition of each item with words; that of an item of n words, fewer than a shingle, is -n."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = WordHasher(NO_WORD)
        for batch in batches:
            rows = []
            for item, words in zip(batch["item_id"].to_pylist(), hasher.words([t or "" for t in batch["text"].to_pylist()])):
                if len(words):
                    every = keys = np.unique(shingles(words, SHINGLE_WORDS))
                    size = -len(words)
                    if len(words) >= SHINGLE_WORDS:
                        size = size_class(len(every))
                        keys = search_keys(permuted(every).min(0, keepdims=True), size)
                    rows.append((item, size, every.view(np.int64), keys.view(np.int64)))
            columns = [*zip(*rows)] if rows else [(), (), (), ()]
            types = [batch.schema.field("item_id").type, pa.int32(), pa.list_(pa.int64()), pa.list_(pa.int64())]
            yield pa.RecordBatch.from_arrays([pa.array(list(c), t) for c, t in zip(columns, types)], ["item_id", "size", "shingles", "keys"])

    kind = items.schema["item_id"].dataType.simpleString()
    return items.select("item_id", "text").mapInArrow(run, f"item_id {kind}, size int, shingles array<bigint>, keys array<bigint>")


def suspicious(text: Column, classes: list[int], key_filter, shingle_filter) -> Column:
    """A struct of the search ``keys`` and ``shingles`` of a text that may belong to an item; null without any key."""

    @F.arrow_udf("struct<keys: array<bigint>, shingles: array<bigint>>")
    def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        hasher = WordHasher(NO_WORD)
        short, long = [-c for c in classes if c < 0], [c for c in classes if c >= 0]
        keys_known, shingles_known = (np.frombuffer(x.value, np.uint64) for x in (key_filter, shingle_filter))
        for batch in batches:
            found = []
            for block in blocks([t or "" for t in batch.to_pylist()], 1_000_000):
                for words in hasher.words(block):
                    phrases = [shingles(words, n) for n in short if len(words) >= n]
                    keys = list(phrases)
                    if long and len(words) >= SHINGLE_WORDS:
                        phrases.append(shingles(words, SHINGLE_WORDS))
                        keys.append(window_keys(phrases[-1], long))
                    keys = [np.unique(k[passes(k, keys_known)]) for k in keys]
                    found.append(None)
                    if any(map(len, keys)):
                        shared = np.unique(np.concatenate([p[passes(p, shingles_known)] for p in phrases]))
                        found[-1] = {"keys": np.concatenate(keys).view(np.int64), "shingles": shared.view(np.int64)}
            yield pa.array(found, pa.struct([("keys", pa.list_(pa.int64())), ("shingles", pa.list_(pa.int64()))]))

    return run(text)


def find_contamination(docs: DataFrame, items: DataFrame, percent: int = 80) -> DataFrame:
    """Documents that hold at least ``percent`` of an item's word shingles.

    Returns (doc_id, item_id, shared, shingles, containment), one row per pair. Words
    are runs of letters, digits and non-ASCII characters, A-Z count as a-z. An item of
    fewer than five words is found where all its words stand together. Items and
    documents without words or without id are never found. Repeated items or documents
    count once.
    """
    spark = docs.sparkSession
    scratch = Scratch(spark)
    known = scratch.keep(item_hashes(items.where("item_id is not null")).dropDuplicates(["item_id"]))
    classes = sorted(r["size"] for r in known.select("size").distinct().collect())
    if not classes:
        kind = docs.schema["doc_id"].dataType.simpleString()
        return known.selectExpr(f"cast(null as {kind}) as doc_id", "item_id", "0L as shared", "0L as shingles", "0D as containment")
    keys = known.select("item_id", F.explode("keys").alias("key")).withColumn("items", F.count("*").over(Window.partitionBy("key")))
    rarest = F.row_number().over(Window.partitionBy("item_id").orderBy("items", "key"))
    keys = scratch.keep(keys.withColumn("nth", rarest).where(F.col("nth") <= KEYS).select("item_id", "key"))
    parts = known.select(F.explode("shingles").alias("shingle"))
    filters = [spark.sparkContext.broadcast(bit_filter(x)) for x in (keys.select("key"), parts.select("shingle"))]
    marked = docs.where("doc_id is not null").select("doc_id", suspicious(F.col("text"), classes, *filters).alias("found")).where("found is not null")
    marked = scratch.keep(marked.select("doc_id", "found.*"))
    candidates = marked.select("doc_id", F.explode("keys").alias("key")).join(keys, "key").select("doc_id", "item_id").distinct()
    pairs = candidates.join(marked.select("doc_id", "shingles"), "doc_id").join(known.select("item_id", F.col("shingles").alias("wanted")), "item_id")
    shared = F.size(F.array_intersect("wanted", "shingles")).cast("long")
    counted = pairs.groupBy("doc_id", "item_id").agg(F.max(shared).alias("shared"), F.max(F.size("wanted")).cast("long").alias("shingles"))
    return counted.where(f"100 * shared >= {percent} * shingles").withColumn("containment", F.col("shared") / F.col("shingles"))


def find_document_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Benchmark items found in a folder's documents."""
    return find_contamination(spark.read.parquet(f"{folder}/documents.parquet"), spark.read.parquet(f"{folder}/benchmark.parquet"))
