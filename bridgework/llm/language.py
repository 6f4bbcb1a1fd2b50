"""Language identification by naive Bayes over hashed character n-grams.

Every letter gives two features, the pair and the triple of characters around it,
each hashed to one of ``BUCKETS`` columns. Training counts them per language in
Spark; the table of log-probabilities (languages x buckets, a fixed size) is
broadcast and whole texts are scored in numpy.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from bridgework.llm.bpe import blocks

BUCKETS = 1 << 16
UNKNOWN = "und"

#: About so many texts of each language are enough to learn it from.
TEXTS_PER_LANGUAGE = 4000


class NgramHasher:
    """Features of a block of texts at once."""

    def __init__(self) -> None:
        self.letter = np.fromiter((chr(c).isalpha() for c in range(0x10000)), bool, 0x10000)

    def _letters(self, points: np.ndarray) -> np.ndarray:
        found = self.letter[np.minimum(points, 0xFFFF)]
        beyond = np.flatnonzero(points > 0xFFFF)
        if len(beyond):
            kinds, at = np.unique(points[beyond], return_inverse=True)
            found[beyond] = np.fromiter((chr(c).isalpha() for c in kinds), bool, len(kinds))[at]
        return found

    def features(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """For every letter: the number of its text, and the columns of its pair and its triple."""
        padded = [f" {t.lower()} " for t in texts]
        ends = np.cumsum(np.fromiter(map(len, padded), np.int64, len(padded)))
        points = np.frombuffer("".join(padded).encode("utf-32-le", "surrogatepass"), np.uint32)
        letters = self._letters(points)
        points = np.where(letters, points, np.uint32(32))
        at = np.flatnonzero(letters)
        pair = points[at - 1] * np.uint32(0x9E3779B1) + points[at] * np.uint32(0x85EBCA77)
        triple = pair * np.uint32(0xC2B2AE3D) + points[at + 1] * np.uint32(0x27D4EB2F)
        column = lambda h: ((h ^ (h >> np.uint32(15))) * np.uint32(0x2C1B3C6D)) >> np.uint32(16)
        return np.searchsorted(ends, at, side="right"), column(pair), column(triple)


def ngram_counts(labelled: DataFrame) -> DataFrame:
    """How often each column occurs in the texts of each language: (lang, bucket, n)."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher, totals = NgramHasher(), {}
        for batch in batches:
            langs = np.array(batch["lang"].to_pylist(), dtype=object)
            texts = batch["text"].to_pylist()
            for lang in set(langs):
                for block in blocks([texts[i] for i in np.flatnonzero(langs == lang)], 500_000):
                    _, pair, triple = hasher.features(block)
                    total = totals.setdefault(lang, np.zeros(BUCKETS, np.int64))
                    total += np.bincount(pair, minlength=BUCKETS) + np.bincount(triple, minlength=BUCKETS)
        for lang, total in totals.items():
            at = np.flatnonzero(total)
            yield pa.RecordBatch.from_arrays([pa.array([lang] * len(at), pa.string()), pa.array(at, pa.int64()), pa.array(total[at])], ["lang", "bucket", "n"])

    counts = labelled.select("lang", "text").mapInArrow(count, "lang string, bucket bigint, n bigint")
    return counts.groupBy("lang", "bucket").agg(F.sum("n").alias("n"))


def fit_languages(labelled: DataFrame, texts_per_language: int = TEXTS_PER_LANGUAGE) -> tuple[list[str], np.ndarray]:
    """The languages of ``lang`` and their log-probabilities, one row of BUCKETS + 1 numbers each (the last: the prior).

    Learns from about ``texts_per_language`` different whole texts of each language,
    chosen by a hash of the text; copies of a text count once, except in the prior.
    Rows without text or language are ignored.
    """
    usable = labelled.where(F.col("lang").isNotNull() & F.col("text").isNotNull()).select("lang", "text")
    totals = usable.groupBy("lang").agg(F.count("*").alias("n"), F.approx_count_distinct(F.xxhash64("text"), 0.02).alias("texts")).collect()
    sizes = {r["lang"]: r["n"] for r in totals}
    if not sizes:
        return [], np.zeros((0, BUCKETS + 1), np.float32)
    share = F.create_map(*[F.lit(x) for r in totals for x in (r["lang"], min(1.0, texts_per_language / r["texts"]))])
    chosen = usable.where(F.pmod(F.xxhash64("text"), F.lit(1_000_000)) < share[F.col("lang")] * 1_000_000).distinct()
    langs = sorted(sizes)
    counts = np.full((len(langs), BUCKETS), 0.5)
    for part in ngram_counts(chosen).toArrow().to_batches():
        rows = np.searchsorted(np.array(langs, dtype=object), np.array(part["lang"].to_pylist(), dtype=object))
        counts[rows, part["bucket"].to_numpy()] += part["n"].to_numpy()
    likely = np.log(counts / counts.sum(1, keepdims=True))
    prior = np.log(np.array([sizes[x] for x in langs]) / sum(sizes.values()))
    return langs, np.hstack([likely, prior[:, None]]).astype(np.float32)


def predicted_language(spark: SparkSession, text: Column, model: tuple[list[str], np.ndarray]) -> Column:
    """A struct of the most likely language, ``lang``, and its probability, ``score``.

    A text that is null, empty or without any letter is ``und`` with score 0, and so
    is every text if the model knows no language.
    """
    shared = spark.sparkContext.broadcast(model)

    @F.arrow_udf("struct<lang: string, score: double>")
    def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        langs, table = shared.value
        hasher, names = NgramHasher(), np.array([*langs, UNKNOWN], dtype=object)
        for batch in batches:
            found, scores = [], []
            for block in blocks([t or "" for t in batch.to_pylist()], 500_000):
                text_no, pair, triple = hasher.features(block)
                logs = np.empty((len(block), len(langs)))
                for k, row in enumerate(table):
                    logs[:, k] = row[-1] + np.bincount(text_no, row[pair] + row[triple], len(block))
                known = (np.bincount(text_no, minlength=len(block)) > 0) & (len(langs) > 0)
                best = np.where(known, logs.argmax(1) if langs else 0, len(langs))
                chance = 1 / np.exp(logs - logs.max(1, keepdims=True)).sum(1) if langs else np.zeros(len(block))
                found += names[best].tolist()
                scores += np.where(known, chance, 0.0).tolist()
            yield pa.StructArray.from_arrays([pa.array(found, pa.string()), pa.array(scores, pa.float64())], ["lang", "score"])

    return run(text)


def held_out(doc_id: Column) -> Column:
    """A fixed quarter of the documents, which training leaves out."""
    return F.crc32(doc_id.cast("string")) % 4 == 2


def identify_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Learn the languages of a folder's documents from three quarters of them and predict that of every document."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text", "lang")
    model = fit_languages(docs.where(~held_out(F.col("doc_id"))))
    guess = docs.withColumn("guess", predicted_language(spark, F.col("text"), model))
    return guess.select(
        "doc_id",
        held_out(F.col("doc_id")).alias("held_out"),
        F.col("guess.lang").alias("lang_pred"),
        F.col("guess.score").alias("score"),
    )
