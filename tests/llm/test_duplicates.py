"""Groups of near duplicates equal those of brute force over all pairs."""

import hashlib
import random

import numpy as np
import pytest

from bridgework.llm.near_documents import near_duplicates
from bridgework.llm.near_lines import drop_repeated_lines
from bridgework.llm.near_vectors import near_duplicate_vectors

WORDS = [f"w{i}" for i in range(400)]


def least_reachable(items, linked):
    """The smallest item reachable from each item."""
    group = {i: i for i in items}
    changed = True
    while changed:
        changed = False
        for a, b in linked:
            low = min(group[a], group[b])
            changed |= group[a] != low or group[b] != low
            group[a] = group[b] = low
    return group


@pytest.fixture(scope="module")
def documents():
    draw = random.Random(5)
    docs = {0: None, 1: "", 2: " \t\n", 3: "One", 4: "one", 5: "ONE two", 6: "one two"}
    for _ in range(12):
        base = [draw.choice(WORDS) for _ in range(draw.choice([6, 40, 300]))]
        for changes in (0, 0, 1, 2, 6):
            words = list(base)
            for _ in range(changes):
                words[draw.randrange(len(words))] = draw.choice(WORDS)
            docs[len(docs)] = " ".join(words)
    return docs


def test_document_groups_equal_brute_force(spark, documents):
    sets = {}
    for i, text in documents.items():
        words = (text or "").lower().split()
        sets[i] = {tuple(words[k : k + 2]) for k in range(max(1, len(words) - 1))} if words else set()
    linked = [(a, b) for a in sets for b in sets if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b])]
    want = least_reachable(sets, linked)
    table = spark.createDataFrame([(i, t, "x") for i, t in documents.items()], "doc_id long, text string, component_id string")
    got = near_duplicates(table, size=2).collect()
    assert {r["doc_id"]: (r["n_shingles"], r["component_id"], r["kept"]) for r in got} == {i: (len(sets[i]), g, g == i) for i, g in want.items()}


def test_pairs_with_a_low_estimate_are_still_compared(spark):
    # 16 of 20 words shared; of these words the sketches agree in less than 0.7 of their registers.
    rows = [(10 * n + k, " ".join([f"{n}c{i}" for i in range(16)] + [f"{n}{own}{i}" for i in range(2)])) for n in (342, 1197) for k, own in enumerate("ab")]
    got = near_duplicates(spark.createDataFrame(rows, "doc_id long, text string"), size=1, percent=80).collect()
    assert {r["doc_id"]: r["component_id"] for r in got} == {3420: 3420, 3421: 3420, 11970: 11970, 11971: 11970}


def test_documents_without_id_and_repeated_rows(spark):
    rows = [(None, "a b c"), (None, "a b c"), (7, "a b c"), (7, "a b c"), (9, "a b c")]
    got = near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r["doc_id"] or 0, r["component_id"] or 0, r["kept"]) for r in got) == [(0, 0, True)] * 2 + [(7, 7, True)] * 2 + [(9, 7, False)]
    assert near_duplicates(spark.createDataFrame([], "doc_id long, text string")).collect() == []


def test_first_of_similar_lines_stays(spark):
    long = "the quick brown fox jumps over the lazy dog while seven wizards watch from the old stone bridge near the river"
    rows = [
        (1, f"{long}\n\nfirst of all"),
        (2, f"only here, and nowhere else in this corpus\n{long.upper()}  \n"),
        (3, long.replace("seven", "sever")),
        (4, None),
        (5, ""),
        (None, long),
        (6, "same\nsame"),
    ]
    got = drop_repeated_lines(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r["doc_id"]: (r["text"], r["removed_lines"]) for r in got} == {
        1: (rows[0][1], []),
        2: ("only here, and nowhere else in this corpus\n", [1]),
        3: ("", [0]),
        4: (None, []),
        5: ("", []),
        None: (long, []),
        6: ("same", [1]),
    }


def test_short_lines_that_differ_in_one_letter_or_word_are_copies(spark):
    rows = [
        (1, "our shop opens at nine and closes late in the evening today"),
        (2, "our shop opens at nine and clones late in the evening today"),
        (3, "please read the house rules before you enter the old library by the river"),
        (4, "please read the house rules before you enter the new library by the river"),
        (5, "our shop stays closed for the whole of the winter this year"),
    ]
    got = drop_repeated_lines(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r["doc_id"]: r["removed_lines"] for r in got} == {1: [], 2: [0], 3: [], 4: [0], 5: []}


def test_vector_links_equal_brute_force(spark):
    draw = np.random.default_rng(2)
    rows = [(1000, None), (1001, [0.0] * 24), (1002, [float("nan")] * 24), (1003, [1.0, None] * 12), (1004, [1.0] * 5), (1005, [])]
    for centre in draw.normal(size=(12, 24)):
        rows += [(len(rows), (centre + s * draw.normal(size=24)).tolist()) for s in (0, 0, 0.1, 0.2, 0.3)]
    fine = {i: np.array(v) for i, v in rows if i < 1000}
    unit = {i: v / np.linalg.norm(v) for i, v in fine.items()}
    linked = [(a, b) for a in unit for b in unit if a < b and unit[a] @ unit[b] >= 0.95]
    groups = least_reachable([i for i, _ in rows], linked)
    links = {i: sum(i in pair for pair in linked) for i, _ in rows}
    got = near_duplicate_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>")).collect()
    assert {r["vec_id"]: (r["n_links"], r["component_id"], r["kept"]) for r in got} == {i: (links[i], g, g == i) for i, g in groups.items()}


def test_removed_lines_are_those_of_brute_force(spark):
    draw = random.Random(8)
    letters = "abcdefghijklmnopqrstuvwxyz"
    lines = []
    for _ in range(60):
        words = ["".join(draw.choice(letters) for _ in range(draw.randrange(2, 9))) for _ in range(draw.choice([1, 4, 12, 60]))]
        for changes in (0, 0, 1, 2, 3):
            copy = list(words)
            for _ in range(changes):
                copy[draw.randrange(len(copy))] = draw.choice(["new", "other", "words"])
            lines.append(" ".join(copy))
    draw.shuffle(lines)
    docs = ["\n".join(lines[i : i + 6]) for i in range(0, len(lines), 6)]
    places = [(d, i, line) for d, text in enumerate(docs) for i, line in enumerate(text.split("\n"))]
    sets = [{line[k : k + 5] for k in range(max(1, len(line) - 4))} for _, _, line in places]
    linked = [(a, b) for b in range(len(sets)) for a in range(b) if 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b])]
    group = least_reachable(range(len(places)), linked)
    want = {places[i][:2] for i, g in group.items() if g != i}
    table = spark.createDataFrame([(i, t, 7, "x", 5) for i, t in enumerate(docs)], "doc_id long, text string, removed int, digest string, bands int").repartition(3)
    got = drop_repeated_lines(table)
    assert got.columns == ["doc_id", "text", "removed", "digest", "bands", "removed_lines"]
    removed = {(r["doc_id"], i) for r in got.collect() for i in r["removed_lines"]}
    assert len(want) > 100 and not removed - want and len(want - removed) <= len(want) // 100


def test_lines_of_a_very_long_text_and_of_repeated_documents(spark):
    long = "\n".join(hashlib.sha256(b"%d" % (i % 30_000)).hexdigest() for i in range(60_000))
    rows = [(1, long), (2, "a line of its own"), (2, "a line of its own")]
    got = drop_repeated_lines(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r["doc_id"], len(r["text"]), len(r["removed_lines"])) for r in got) == [(1, 30_000 * 65 - 1, 30_000), (2, 17, 0), (2, 17, 0)]
    assert drop_repeated_lines(spark.createDataFrame([], "doc_id long, text string")).collect() == []
