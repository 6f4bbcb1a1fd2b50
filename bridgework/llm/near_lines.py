"""Removal of lines that repeat, exactly or nearly, anywhere in a corpus.

A line's signature is the least hash of its 5-character shingles in each of 128
buckets; 16 bands of 5 of them make candidates. Pairs whose whole shingle sets have a
Jaccard similarity of 0.8 or more are linked, and of each group of linked lines only
the first in document order stays.

Texts are never shuffled to compare lines: documents are read a second time, and only
the lines that share a band with another one are taken out of them.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from bridgework.llm.bpe import blocks
from bridgework.llm.filters import bit_filter, passes
from bridgework.llm.groups import Comparison, linked_groups
from bridgework.llm.hashing import mixed
from bridgework.llm.scratch import Scratch

SHINGLE = 5
REGISTERS = 128
#: Misses a pair of similarity 0.8 about twice in 1,000, one of 0.9 less than once in a million; unrelated lines seldom share a band.
BANDS, ROWS = 16, 5
#: Bits of a bucket number. So many tell buckets apart, and the zeros before them take no room in a shuffle.
BUCKET_BITS = 48
SIMILAR_PERCENT = 80
#: Four standard deviations of the agreement at 0.8 of lines so short that they fill 32 registers.
MARGIN = 0.28
EMPTY = 0xFFFFFFFF


def line_shingles(line: str) -> set[str]:
    """The character shingles of a normalised line; a shorter line is one shingle."""
    return {line[i : i + SHINGLE] for i in range(max(1, len(line) - SHINGLE + 1))}


def signatures(lines: list[str]) -> np.ndarray:
    """The least shingle hash in each bucket, one row a line; an empty bucket takes that of another, in an order of its own."""
    padded = [x if len(x) >= SHINGLE else x.ljust(SHINGLE, "\0") for x in lines]
    points = np.frombuffer("".join(padded).encode("utf-32-le", "surrogatepass"), np.uint32)
    sizes = np.fromiter(map(len, padded), np.int64, len(padded))
    last = len(points) - SHINGLE + 1
    hashes = points[:last] * np.uint32(0x9E3779B1)
    for i in range(1, SHINGLE):
        hashes *= np.uint32(0x01000193)
        hashes += points[i : i + last]
    hashes ^= hashes >> np.uint32(16)
    hashes *= np.uint32(0x85EBCA6B)
    hashes ^= hashes >> np.uint32(13)
    hashes *= np.uint32(0xC2B2AE35)
    hashes ^= hashes >> np.uint32(16)
    whole = np.ones(len(points), bool)
    whole[(np.cumsum(sizes)[:, None] - np.arange(1, SHINGLE)).ravel()] = False
    hashes = hashes[whole[:last]]
    cell = np.repeat(np.arange(len(lines)) * REGISTERS, sizes - SHINGLE + 1) + (hashes >> np.uint32(33 - REGISTERS.bit_length()))
    least = np.full(len(lines) * REGISTERS, EMPTY, np.uint32)
    np.minimum.at(least, cell, hashes)
    least = least.reshape(-1, REGISTERS)
    order = mixed(np.arange(1, REGISTERS**2 + 1, dtype=np.uint64).reshape(REGISTERS, REGISTERS)).argsort(1)
    full = least.copy()
    row, bucket = np.nonzero(least == EMPTY)
    for k in range(REGISTERS):
        if not len(row):
            break
        full[row, bucket] = found = least[row, order[bucket, k]]
        row, bucket = row[found == EMPTY], bucket[found == EMPTY]
    return full


def bands(full: np.ndarray) -> np.ndarray:
    """One bucket number for each band of each signature."""
    weights = mixed(np.arange(1, BANDS * ROWS + 1, dtype=np.uint64)) | np.uint64(1)
    sums = (full[:, : BANDS * ROWS] * weights).reshape(-1, BANDS, ROWS).sum(2, dtype=np.uint64)
    return (mixed(sums + np.arange(BANDS, dtype=np.uint64)) >> np.uint64(64 - BUCKET_BITS)).view(np.int64)


def lines_of(text: str) -> list[tuple[int, str]]:
    """The normalised lines of a text that are not blank, with their numbers from 0."""
    # All white space but the plain space counts as not printable, so most lines need no splitting.
    plain = lambda line: "  " not in line and line.isprintable()
    lines = ((i, line.strip() if plain(line) else " ".join(line.split())) for i, line in enumerate(text.lower().split("\n")))
    return [(i, line) for i, line in lines if line]


def line_digest(line: str) -> int:
    return int.from_bytes(hashlib.blake2b(line.encode("utf-8", "replace"), digest_size=8).digest(), "little", signed=True)


def numbered_lines(text: Column) -> Column:
    """Each line of a text that is not blank: its ``line`` number from 0 and a 64-bit ``digest``."""

    @F.arrow_udf("array<struct<line: int, digest: bigint>>")
    def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            ends, numbers, digests = [0], [], []
            for text in batch.to_pylist():
                for i, line in lines_of(text or ""):
                    numbers.append(i)
                    digests.append(line_digest(line))
                ends.append(len(numbers))
            rows = pa.StructArray.from_arrays([pa.array(numbers, pa.int32()), pa.array(digests, pa.int64())], ["line", "digest"])
            yield pa.ListArray.from_arrays(pa.array(ends, pa.int32()), rows)

    return run(text)


def line_buckets(texts: DataFrame) -> DataFrame:
    """One row (id, bucket) for each band of each line, ``id`` being the line's digest.

    A line that occurs again among the texts of one batch has no more rows there, so a
    line that many texts share is not sent to its buckets for each of them.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            known: set[int] = set()
            for block in blocks([t or "" for t in batch["text"].to_pylist()], 1_000_000):
                new = {line_digest(line): line for line in {line for text in block for _, line in lines_of(text)}}
                new = {digest: line for digest, line in new.items() if digest not in known}
                known.update(new)
                if new:
                    ids = np.repeat(np.fromiter(new, np.int64, len(new)), BANDS)
                    yield pa.RecordBatch.from_arrays([pa.array(ids), pa.array(bands(signatures(list(new.values()))).ravel())], ["id", "bucket"])

    return texts.select("text").mapInArrow(run, "id bigint, bucket bigint")


def chosen_lines(texts: DataFrame, asked: DataFrame) -> DataFrame:
    """The rows of ``asked`` with the normalised line, ``text``, whose digest is their ``id``."""
    known = texts.sparkSession.sparkContext.broadcast(bit_filter(asked.select("id")))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = np.frombuffer(known.value, np.uint64)
        for batch in batches:
            lines = list({line for text in batch["text"].to_pylist() for _, line in lines_of(text or "")})
            digests = np.fromiter(map(line_digest, lines), np.int64, len(lines))
            found = np.flatnonzero(passes(digests.view(np.uint64), table))
            yield pa.RecordBatch.from_arrays([pa.array(digests[found]), pa.array([lines[i] for i in found], pa.string())], ["id", "text"])

    # Texts of candidates grow with the corpus, so they are never broadcast.
    return texts.select("text").mapInArrow(run, "id bigint, text string").dropDuplicates(["id"]).hint("merge").join(asked, "id")


def without_lines(text: Column, removed: Column) -> Column:
    """A text without the lines of the given numbers; empty if nothing but blank lines is left, null if the text is."""

    @F.arrow_udf("string")
    def run(texts: pa.Array, numbers: pa.Array) -> pa.Array:
        out = []
        for text, gone in zip(texts.to_pylist(), numbers.to_pylist()):
            if text is not None:
                gone = set(gone)
                text = "\n".join(line for i, line in enumerate(text.split("\n")) if i not in gone)
                text = text if text.strip() else ""
            out.append(text)
        return pa.array(out, pa.string())

    return run(text, removed)


def similar(a: set[str], b: set[str]) -> bool:
    """Whether two shingle sets are similar enough."""
    shared = len(a & b)
    return 100 * shared >= SIMILAR_PERCENT * (len(a) + len(b) - shared)


class LineComparison(Comparison):
    """Compares lines by their signatures first and by their whole shingle sets in the end."""

    def prepare(self, texts: list[str]) -> None:
        self.lines = texts
        self.signatures = signatures(self.lines) if texts else np.zeros((0, REGISTERS), np.uint32)
        self.sets: dict[int, set[str]] = {}

    def candidates(self, at: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
        rows, left, right = self.signatures[at], [], []
        for i in range(min(size, len(at) - 1)):
            near = np.flatnonzero((rows[i] == rows[i + 1 :]).mean(1) >= SIMILAR_PERCENT / 100 - MARGIN)
            left.append(np.full(len(near), i))
            right.append(near + i + 1)
        return (np.concatenate(left), np.concatenate(right)) if left else (np.zeros(0, np.int64),) * 2

    def similar(self, a: int, b: int) -> bool:
        return similar(self.shingles(a), self.shingles(b))

    def shingles(self, at: int) -> set[str]:
        if at not in self.sets:
            self.sets[at] = line_shingles(self.lines[at])
        return self.sets[at]


def similar_lines(a: Column, b: Column) -> Column:
    """Whether two normalised lines are similar, by their whole shingle sets; rows in order of ``a`` build its set once."""

    @F.arrow_udf("boolean")
    def run(x: pa.Array, y: pa.Array) -> pa.Array:
        last, mine, out = None, set(), []
        for one, other in zip(x.to_pylist(), y.to_pylist()):
            if one != last:
                last, mine = one, line_shingles(one)
            # Similar lines miss at most a quarter of the first one's shingles, which most others do near their start.
            start = line_shingles(other[: len(mine) // 2 + SHINGLE]) if len(other) > len(mine) // 2 + SHINGLE else set()
            out.append(4 * len(start - mine) <= len(mine) and similar(mine, line_shingles(other)))
        return pa.array(out, pa.bool_())

    return run(a, b)


def repeated_lines(docs: DataFrame, scratch: Scratch) -> DataFrame:
    """Line numbers to remove from each document: (doc_id, removed array<int>)."""
    texts = docs.where("doc_id is not null").select("doc_id", "text")
    lines = scratch.keep(texts.select("doc_id", F.inline(numbered_lines(F.col("text")))))
    held: list[DataFrame] = []

    def confirm(pairs: DataFrame) -> DataFrame:
        asked = scratch.keep(pairs.select("a", F.explode(F.array("a", "b")).alias("id")).distinct())
        held.append(scratch.keep(chosen_lines(texts, asked)))
        # Each line is sent once to each line that it is compared with; the join leaves rows in order of a.
        first = held[0].where("id = a").select("a", F.col("text").alias("first"))
        both = held[0].where("id != a").join(first.hint("merge"), "a")
        return both.where(similar_lines(F.col("first"), F.col("text"))).select("a", F.col("id").alias("b"))

    def whole(ids: DataFrame) -> DataFrame:
        """Lines that share a bucket; ``confirm`` was given a pair of each."""
        return held[0].join(ids, "id", "left_semi").select("id", "text").dropDuplicates(["id"])

    groups = linked_groups(line_buckets(texts), confirm, whole, LineComparison(), scratch)
    grouped = lines.join(groups.toDF("digest", "component"), "digest", "left")
    grouped = grouped.select("doc_id", "line", F.coalesce("component", "digest").alias("group"))
    repeated = grouped.groupBy("group").agg(F.min(F.struct("doc_id", "line")).alias("first"), F.count("*").alias("n")).where("n > 1")
    extra = grouped.join(repeated, "group").where(F.struct("doc_id", "line") != F.col("first"))
    return extra.groupBy("doc_id").agg(F.array_sort(F.collect_set("line")).alias("removed"))


def drop_repeated_lines(docs: DataFrame, numbers: str = "removed_lines") -> DataFrame:
    """Remove from each text the lines that repeat an earlier one, in the same document or one of smaller doc_id.

    Returns the columns of ``docs`` and ``numbers``, those (from 0) of the lines that
    went; a column of that name is replaced. Lines are split at ``\\n`` and compared in
    lower case with single spaces; blank lines always stay. A text of which nothing but
    blank lines remains becomes empty, a null text stays null. Documents without doc_id
    are left alone and repeat nothing. Rows with one doc_id are one document.
    """
    removed = repeated_lines(docs, Scratch(docs.sparkSession)).toDF("__doc", "__removed")
    kept = docs.drop(numbers).join(removed, F.col("doc_id") == F.col("__doc"), "left")
    gone = F.col("__removed").isNotNull()
    shorter = F.when(gone, without_lines(F.when(gone, F.col("text")), F.col("__removed"))).otherwise(F.col("text"))
    return kept.withColumns({"text": shorter, numbers: F.coalesce("__removed", F.expr("cast(array() as array<int>)"))}).drop("__doc", "__removed")


def drop_repeated_document_lines(spark: SparkSession, folder: str) -> DataFrame:
    """A folder's documents without the lines that repeat earlier ones."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    return drop_repeated_lines(docs).select("doc_id", "removed_lines", "text")
