"""Fingerprints against whole shingle sets."""

import random

import pytest
from pyspark.sql import functions as F

from bridgework.llm import fingerprints as fp


def shingle_set(text):
    words = (text or "").lower().split()
    return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


@pytest.fixture(scope="module")
def pairs(spark):
    draw = random.Random(3)
    rows = [(0, None, ""), (1, "", "a"), (2, " One\t two\n", "one TWO"), (3, "a b c d e f", "x a b c d e")]
    for n in (30, 100, 3000, 40_000):
        words = [f"w{draw.randrange(10 * n)}" for _ in range(n)]
        rows.append((len(rows), " ".join(words), " ".join(words[: n - n // 4] + [f"new{i}" for i in range(n // 4)])))
        rows.append((len(rows), " ".join(words[: n // 2]), " ".join(words)))
    table = spark.createDataFrame(rows, "id long, a string, b string").repartition(4)
    both = table.select("id", fp.sketch(F.col("a")).alias("a"), fp.sketch(F.col("b")).alias("b"))
    return rows, {r["id"]: r for r in both.select("id", "a", "b", *(f(F.col("a"), F.col("b")).alias(f.__name__) for f in (fp.resemblance, fp.containment, fp.merged)), fp.distinct_shingles(F.col("b")).alias("count")).collect()}


def test_estimates_are_near_the_whole_sets(pairs):
    rows, got = pairs
    for i, a, b in rows:
        x, y = shingle_set(a), shingle_set(b)
        within = 0 if len(x | y) <= fp.SIZE else 0.15
        assert got[i]["resemblance"] == pytest.approx(len(x & y) / len(x | y) if x | y else 1, abs=within + 1e-9)
        assert got[i]["containment"] == pytest.approx(len(x & y) / len(x) if x else 1, abs=2 * within + 1e-9)
        assert got[i]["count"] == pytest.approx(len(y), rel=0.3 if len(y) >= fp.SIZE else 1e-9)


def test_parts_merge_to_the_sketch_of_everything(spark, pairs):
    _, got = pairs
    parts = spark.createDataFrame([(r["id"] % 2, r[side]) for r in got.values() for side in "ab"] * 2 + [(7, [])], "kind long, sketch array<bigint>")
    merged = {r["kind"]: r["sketch"] for r in fp.merge_sketches(parts, ["kind"]).collect()}
    every = lambda k: sorted({h for r in got.values() if r["id"] % 2 == k for h in r["a"] + r["b"]})[: fp.SIZE]
    assert merged == {0: every(0), 1: every(1), 7: []}
    assert all(r["merged"] == sorted(set(r["a"] + r["b"]))[: fp.SIZE] for r in got.values())


def test_versions_are_compared_row_by_row(spark):
    rows = [(1, None, None, [], "x"), (2, "a b c d e f", "a b c d e g", [5], "x"), (2, "a b c d e f", "a b c d e g", [5], "x")]
    table = spark.createDataFrame(rows, "doc_id long, text string, edited string, next_sketch array<bigint>, fingerprint string")
    got = fp.compare_versions(table).orderBy("doc_id").collect()
    assert [(r["doc_id"], r["n_chars"], r["near_edited"], r["near_next"]) for r in got] == [(1, 0, 1, 1), (2, 11, 1 / 3, 0), (2, 11, 1 / 3, 0)]
    assert got[1]["fingerprint"] == got[2]["fingerprint"] and len(got[1]["fingerprint"]) == 32
    assert fp.compare_versions(table.limit(0)).collect() == []
