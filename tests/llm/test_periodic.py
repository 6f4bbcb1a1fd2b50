"""Runs of repeated words equal those of a search over all periods."""

import random

import numpy as np
from pyspark.sql import functions as F

from bridgework.llm import periodic
from bridgework.llm.hashing import WordHasher


def runs_of(words):
    """(start, length, period) of every run, by trying every period at every place."""
    found = []
    for q in range(1, len(words) // 4 + 1):
        i = 0
        while i + q < len(words):
            start = i
            while i + q < len(words) and words[i] == words[i + q]:
                i += 1
            if i > start:
                run = (start, i - start + q, q)
                shorter = any(q % p == 0 and s <= start and s + n >= start + run[1] for s, n, p in found)
                if run[1] >= max(6, 4 * q) and not shorter:
                    found.append(run)
            i += 1
    return sorted((s, n, p) for s, n, p in found)


def collapse(words, runs):
    dropped = {i for s, n, p in runs for i in range(s + p, s + n)}
    return " ".join(w for i, w in enumerate(words) if i not in dropped)


def made_up_texts(count, longest, seed=1):
    """Random words of a few kinds, with repeated pieces of many lengths between them."""
    draw = random.Random(seed)
    texts = [None, "", " \t\n", "a", "a a a a a", "a a a a a a", "A a A a A a A a", "a b a b a b a", "a  b\na b a\tb a b"]
    for _ in range(count):
        words = []
        while len(words) < longest:
            piece = [draw.choice("abcdefgh" if draw.random() < 0.5 else "xy") for _ in range(draw.choice([1, 1, 2, 3, 5, 7, 8, 12, 30]))]
            words += (piece * draw.choice([1, 2, 4, 5, 9]))[: draw.randrange(1, 9 * len(piece) + 1)]
        texts.append(" ".join(words[: draw.randrange(longest)]))
    return texts


def test_runs_equal_a_search_over_all_periods(spark, monkeypatch):
    texts = made_up_texts(120, 300)
    monkeypatch.setattr(periodic.fragments, "__defaults__", (16,))
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, runs string").repartition(4)
    got = {r["doc_id"]: r for r in periodic.collapse_runs(docs).collect()}
    for i, text in enumerate(texts):
        words = (text or "").split()
        want = runs_of(words)
        assert [tuple(r) for r in got[i]["runs"]] == want, text
        assert got[i]["collapsed"] == collapse(words, want)


def test_tiles_cut_long_runs_and_spark_joins_them(spark):
    words = ["start", *["a", "b", "c"] * 70, "end", *[f"w{i}" for i in range(40)] * 5]
    parts = [tuple(map(int, row)) for found in periodic.fragments(WordHasher().words([" ".join(words)]), 32) for row in zip(*found)]
    assert len(parts) > 5
    table = spark.createDataFrame(parts, "doc_id long, period int, start int, stop int")
    whole = periodic.joined_fragments(table, ["doc_id"]).where("stop - start >= 3 * period").collect()
    assert sorted((r["period"], r["start"], r["stop"]) for r in whole) == [(3, 1, 208), (40, 212, 372)]


def test_very_long_text_and_repeated_rows(spark):
    long = " ".join(["once", *["again"] * 300_000, *[f"w{i % 50_000}" for i in range(250_000)]])
    rows = [(1, long), (2, "b b b b b b"), (2, "b b b b b b"), (2, "other"), (None, "c c c c c c c"), (3, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = {(r["doc_id"], r["start"], r["length"], r["period"], r["exponent_milli"], r["n_runs"]) for r in periodic.run_digests(docs).collect()}
    assert got == {(1, 1, 300_000, 1, 300_000_000, 2), (2, 0, 6, 1, 6000, 1), (2, None, None, None, None, 0), (None, 0, 7, 1, 7000, 1), (3, None, None, None, None, 0)}
    assert periodic.run_digests(docs).count() == 6
    assert periodic.run_digests(docs.limit(0)).collect() == []
