"""From raw documents to token ids: the stages that make a training corpus, in order.

Each stage is a function of (session, documents, folder). All but the last return
documents with the columns they were given; the folder holds the ``benchmark`` table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bridgework.llm.bpe import encode_texts, read_tokenizer
from bridgework.llm.contamination import find_contamination
from bridgework.llm.language import UNKNOWN, fit_languages, predicted_language
from bridgework.llm.near_documents import near_duplicates
from bridgework.llm.near_lines import drop_repeated_lines
from bridgework.llm.scratch import Scratch


def keep_known_languages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents in which no language can be told: null, empty or without a letter.

    The languages are learned from the documents' own labels; without any label,
    every document is kept.
    """
    model = fit_languages(docs)
    if not model[0]:
        return docs
    guess = predicted_language(spark, F.col("text"), model)
    return docs.withColumn("__guess", guess).where(F.col("__guess.lang") != UNKNOWN).drop("__guess")


def drop_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Remove repeated lines, and the documents of which nothing else was left; ``n_chars`` follows the text.

    A document that had no text before stays as it is.
    """
    shorter = drop_repeated_lines(docs, "__gone").where("size(__gone) = 0 or text != ''")
    if "n_chars" in docs.columns:
        length = F.when(F.size("__gone") > 0, F.length("text")).otherwise(F.col("n_chars"))
        shorter = shorter.withColumn("n_chars", length.cast(docs.schema["n_chars"].dataType))
    return shorter.select(*docs.columns)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the document with the smallest doc_id of each group of near duplicates."""
    repeated = near_duplicates(docs).where("not kept").select("doc_id").distinct()
    return docs.join(repeated, "doc_id", "left_anti").select(*docs.columns)


def drop_contaminated(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that hold a benchmark item."""
    leaks = find_contamination(docs, spark.read.parquet(f"{folder}/benchmark.parquet"))
    return docs.join(leaks.select("doc_id").distinct(), "doc_id", "left_anti").select(*docs.columns)


def add_tokens(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Add ``token_ids``, their number ``n_tokens``, and whether they decode to the same text (``lossless``)."""
    done = encode_texts(docs, read_tokenizer(), decoded="__decoded")
    same = F.col("__decoded") == F.coalesce("text", F.lit(""))
    return done.withColumn("n_tokens", F.size("token_ids").cast("long")).withColumn("lossless", same).drop("__decoded")


STAGES = [
    ("language", keep_known_languages),
    ("repeated lines", drop_lines),
    ("near duplicates", keep_one_of_each_group),
    ("contamination", drop_contaminated),
    ("tokens", add_tokens),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to a folder's documents, each to the written result of the one before."""
    scratch = Scratch(spark)
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for _, stage in STAGES[:-1]:
        docs = scratch.keep(stage(spark, docs, folder))
    return STAGES[-1][1](spark, docs, folder)
