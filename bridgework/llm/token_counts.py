"""Exact token counts of every prefix of a text.

The number of tokens of a prefix is one more than that of the shorter prefix its
last token follows, so one pass over a word's prefixes gives the count of each.
Joined over a text, these counts answer "how many tokens has this text", "how many
have its first k characters" and "how much of it fits a budget" with look-ups;
nothing is encoded again.
"""

from __future__ import annotations

import re
from array import array
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from bridgework.llm.bpe import REMEMBERED_WORDS, TrieEncoder, Vocabulary, blocks, odd_characters, read_tokenizer

#: White space before a word: a text that ends within it has all of it in one word.
SPACES = re.compile(r"[^\S\x1c-\x1f]{2,}(?=[\S\x1c-\x1f])")


class PrefixCounter(TrieEncoder):
    """Keeps, for each known word, the token count after each of its characters."""

    def learn(self, words: set[str]) -> None:
        if len(self.known) > REMEMBERED_WORDS:
            self.known.clear()
        new = {w.encode("utf-8", "surrogatepass"): w for w in words if w not in self.known}
        for word, _, starts in self.last_tokens(new):
            counts = array("i", [0])
            for start in starts[1 : len(word) + 1]:
                counts.append(counts[start] + 1)
            text = new[word]
            if len(text) < len(word):  # only prefixes of whole characters
                ends = [i for i in range(1, len(word)) if word[i] & 0xC0 != 0x80] + [len(word)]
                counts = array("i", [0, *(counts[i] for i in ends)])
            if text in ("'re", "'ve", "'ll"):  # cut short, these are an apostrophe and a letter
                counts[2] = 2
            self.known[text] = counts[1:].tobytes()

    def total(self, text: str) -> int:
        """Tokens of a text."""
        pieces = self.pieces(text)
        self.learn({p for p in pieces if p not in self.vocabulary.special})
        return sum(1 if p in self.vocabulary.special else int.from_bytes(self.known[p][-4:], "little") for p in pieces)

    def tables(self, texts: list[str]) -> Iterator[np.ndarray]:
        """For each text, the token counts of its prefixes of 0, 1, 2, ... characters."""
        special = self.vocabulary.special
        pieces = [self.pieces(t) for t in texts]
        runs = [[(m.end(), m[0]) for m in SPACES.finditer(t)] for t in texts]
        self.learn({w for p in pieces for w in p if w not in special} | {s for r in runs for _, s in r})
        for marked in special:
            self.known[marked] = array("i", [1] * len(marked)).tobytes()
        for text, words, spaces in zip(texts, pieces, runs):
            counts = np.zeros(len(text) + 1, np.int32)
            if words:
                sizes = np.fromiter(map(len, words), np.int64, len(words))
                counts[1:] = np.frombuffer(b"".join(map(self.known.__getitem__, words)), np.int32)
                before = np.cumsum(counts[np.cumsum(sizes)]) - counts[np.cumsum(sizes)]
                counts[1:] += np.repeat(before.astype(np.int32), sizes)
            if self.cut is not None and any(s in text for s in special):
                self._open_specials(text, words, counts)
            for end, run in spaces:
                counts[end] = counts[end - len(run)] + int.from_bytes(self.known[run][-4:], "little")
            yield counts

    def _open_specials(self, text: str, words: list[str], counts: np.ndarray) -> None:
        """A special string cut short is ordinary text, joined to the word before it."""
        at, before = 0, 0
        for word in words:
            if word in self.vocabulary.special:
                for end in range(at + 1, at + len(word)):
                    counts[end] = counts[before] + self.total(text[before:end])
            before, at = at, at + len(word)


def fitting(counts: np.ndarray, budget: int) -> int:
    """Characters of the longest prefix with at most ``budget`` tokens."""
    return int(np.flatnonzero(counts <= budget)[-1])


def token_budget(spark: SparkSession, text: Column, tokenizer: str, budget: int) -> Column:
    """A struct of a text's ``tokens`` and the number of characters, ``fits``, of its longest prefix within ``budget``.

    A null text counts as empty: no tokens, and nothing to cut.
    """
    shared = spark.sparkContext.broadcast((tokenizer, odd_characters()))

    @F.arrow_udf("struct<tokens: bigint, fits: bigint>")
    def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        counter = PrefixCounter(Vocabulary(*shared.value))
        for batch in batches:
            tokens, fits = [], []
            for block in blocks([t or "" for t in batch.to_pylist()]):
                for counts in counter.tables(block):
                    tokens.append(int(counts[-1]))
                    fits.append(len(counts) - 1 if counts[-1] <= budget else fitting(counts, budget))
            yield pa.StructArray.from_arrays([pa.array(tokens, pa.int64()), pa.array(fits, pa.int64())], ["tokens", "fits"])

    return run(text)


def count_document_tokens(spark: SparkSession, folder: str, budget: int = 512) -> DataFrame:
    """Tokens of every document, whether they exceed the budget, and how many characters would fit it."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    counted = docs.withColumn("counted", token_budget(spark, F.col("text"), read_tokenizer(), budget))
    return counted.select(
        "doc_id",
        F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"),
        F.col("counted.tokens").alias("n_tokens"),
        (F.col("counted.tokens") > budget).alias("over_limit"),
        F.col("counted.fits").alias("fitting_chars"),
    )
