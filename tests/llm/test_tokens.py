"""Token ids and counts equal those of the tokenizers library, on every prefix too."""

import os
import random

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from bridgework.llm.bpe import TrieEncoder, Vocabulary, encode_texts, read_tokenizer
from bridgework.llm.token_counts import PrefixCounter, token_budget

PARTS = ["a", "b", " ", "  ", "'re", "'s", "'", "\n", "\t", "1", "é", "日", "!", ".", "<|", "endoftext", "|>", "<|endoftext|>", "\x1c", "\x85", "²", "th", "ing", "_", "🙂"]


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


@pytest.fixture(scope="module")
def texts():
    draw = random.Random(3)
    return ["", " ", "a" * 300, "x" + " " * 60 + "y", *("".join(draw.choice(PARTS) for _ in range(14)) for _ in range(400))]


def test_ids_equal_the_library(library, texts):
    encoder = TrieEncoder(Vocabulary(read_tokenizer()))
    for text, ids in zip(texts, encoder.encode(texts)):
        assert np.frombuffer(ids, np.int32).tolist() == library.encode(text, add_special_tokens=False).ids


def test_every_prefix_has_its_exact_count(library, texts):
    counter = PrefixCounter(Vocabulary(read_tokenizer()))
    for text, counts in zip(texts, counter.tables(texts)):
        assert counts.tolist() == [len(library.encode(text[:k], add_special_tokens=False).ids) for k in range(len(text) + 1)]


def test_encode_texts_decodes_to_the_same_text_and_replaces_clashing_columns(spark, library):
    rows = [(1, "Hello  world", 5), (2, None, 6), (3, "", 7), (3, "word " * 30_000, 7)]
    got = encode_texts(spark.createDataFrame(rows, "doc_id long, text string, Token_Ids int"), read_tokenizer())
    assert got.columns == ["doc_id", "text", "token_ids", "decoded_text"]
    for row in got.collect():
        assert row["decoded_text"] == (row["text"] or "")
        assert row["token_ids"] == library.encode(row["text"] or "", add_special_tokens=False).ids


def test_budget_cuts_at_the_longest_fitting_prefix(spark, library):
    docs = spark.createDataFrame([("one two three four five",), (None,), ("",)], "text string")
    got = [r[0] for r in docs.select(token_budget(spark, F.col("text"), read_tokenizer(), 3)).collect()]
    assert [tuple(r) for r in got] == [(5, len("one two three")), (0, 0), (0, 0)]


def test_no_rows(spark):
    assert encode_texts(spark.createDataFrame([], "text string"), read_tokenizer()).collect() == []
