"""Proofs of the distributed manifest equal those of a tree built in one place."""

import hashlib

import pytest
from pyspark.sql import functions as F

from bridgework.llm.manifest import manifest_digests, prove_rows, record_digest


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def levels_of(nodes):
    levels = [nodes]
    while len(levels[-1]) > 1:
        levels.append([sha("".join(levels[-1][i : i + 8])) for i in range(0, len(levels[-1]), 8)])
    return levels


def siblings(levels, place):
    """All nodes beside the path from a leaf to the top."""
    out = []
    for level in levels[:-1]:
        first = place // 8 * 8
        out += [d for i, d in enumerate(level[first : first + 8], first) if i != place]
        place //= 8
    return out


def expected(rows):
    """(id, digest, tree's top, root, proof digest, root after the change) of every row."""
    names = sorted({r[1] for r in rows}, key=lambda n: (n is not None, (n or "").encode()))
    trees = {n: sorted((r for r in rows if r[1] == n), key=lambda r: (r[0] is not None, r[0] or 0, r[2])) for n in names}

    def root(replaced=None):
        own = {n: levels_of([r[3] if r is replaced else r[2] for r in t]) for n, t in trees.items()}
        return own, levels_of([own[n][-1][0] for n in names])

    own, forest = root()
    out = []
    for at, n in enumerate(names):
        for place, row in enumerate(trees[n]):
            proof = sha("".join(siblings(own[n], place) + siblings(forest, at)))
            after = root(row)[1][-1][0] if row[3] else forest[-1][0]
            out.append((row[0], row[2], own[n][-1][0], forest[-1][0], proof, after, after == forest[-1][0]))
    return sorted(out, key=str)


@pytest.mark.parametrize("levels", [1, 4])
def test_proofs_equal_a_tree_built_in_one_place(spark, levels, monkeypatch):
    monkeypatch.setattr("bridgework.llm.manifest.prove_rows", lambda leaves: prove_rows(leaves, levels))
    sizes = {"en": 150, "de": 65, "": 8, None: 9, "é": 1}
    rows = [(1000 * k + i, name, sha(f"{name} {i}"), sha("x") if i % 3 == 0 else None) for k, (name, n) in enumerate(sizes.items()) for i in range(n)]
    rows += [(None, "de", sha("no id"), None), (1001, "de", sha("same id"), None), (1001, "de", sha("same id"), None)]
    got = manifest_digests(spark.createDataFrame(rows, "id long, tree string, digest string, other string"))
    assert sorted((tuple(r) for r in got.collect()), key=str) == expected(rows)


def test_one_row_is_its_own_root_and_no_rows_give_none(spark):
    schema = "id long, tree string, digest string, other string, place string"
    assert prove_rows(spark.createDataFrame([], schema)).collect() == []
    only = prove_rows(spark.createDataFrame([(5, None, sha("a"), sha("b"), "x")], schema)).collect()
    assert [(r["top"], r["root"], r["proof"], r["other_root"]) for r in only] == [(sha("a"), sha("a"), [], sha("b"))]


def test_record_digest_tells_nulls_and_borders_apart(spark):
    rows = spark.createDataFrame([("é", None), ("", "-"), (None, "")], "a string, b string")
    got = [r[0] for r in rows.select(record_digest(F.col("a"), F.col("b"))).collect()]
    assert got == [sha("2:é-"), sha("0:1:-"), sha("-0:")]
