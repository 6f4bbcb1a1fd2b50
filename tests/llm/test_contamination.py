"""Benchmark items found in documents, against a search of every item in every document."""

import functools
import random

import pytest

from bridgework.llm.contamination import find_contamination


@functools.cache
def phrases(text, size):
    words = (text or "").lower().split()
    return {tuple(words[i : i + size]) for i in range(len(words) - size + 1)}


def expected(docs, items):
    found = {}
    for i, item in items:
        size = min(5, len((item or "").split()))
        for d, text in docs if size else ():
            held = phrases(item, size)
            share = len(held & phrases(text, size)) / len(held)
            if share >= 0.8:
                found[d, i] = max(share, found.get((d, i), 0))
    return found


@pytest.fixture(scope="module")
def tables():
    draw = random.Random(4)
    words = [f"w{i}" for i in range(3000)]
    common = "choose the right answer to the question below and explain"
    text = lambda n: " ".join(draw.choices(words, k=n))
    items = [(i, f"{common} {text(n)}") for i, n in enumerate([25, 30, 40, 60, 90, 200] * 5)]
    items += [(100, None), (101, " "), (102, "Unseen"), (103, "twelve angry men"), (104, common), (103, "twelve angry men")]
    docs = [(i, f"{text(800)} {common} {text(20)}") for i in range(40)]
    for i, (item, body) in enumerate(items[:30]):
        part = body.split()
        part[draw.randrange(len(part))] = "changed"
        docs.append((1000 + i, f"{text(draw.randrange(3000))} {' '.join(part)} {text(50)}"))
    docs += [(2000, "he saw TWELVE angry men there"), (2001, "twelve very angry men"), (2002, None), (2003, ""), (2004, "unseen"), (2004, "unseen")]
    return docs, items


def test_items_of_every_length_are_found(spark, tables):
    docs, items = tables
    doc_table = spark.createDataFrame([(*d, "x") for d in docs], "doc_id long, text string, key string").repartition(3)
    got = find_contamination(doc_table, spark.createDataFrame([(*i, 1) for i in items], "item_id long, text string, shingles int"))
    want = expected(docs, items)
    assert len(want) > 90
    assert {(r["doc_id"], r["item_id"]): round(r["containment"], 9) for r in got.collect()} == {k: round(v, 9) for k, v in want.items()}
    assert got.count() == len(want)
