"""A Merkle manifest of a data set: one digest for everything, and a proof for every row.

Rows are leaves of ordered trees. Every 8 consecutive nodes make a parent, whose digest
is that of their digests, until one node remains; the tops of all trees are the leaves
of a last tree, which ends in the root.

Spark deals a tree into aligned blocks of 4,096 consecutive nodes, each a group of its
own. A block is a persistent tree: a changed leaf makes a new version of it, which
copies the ancestors of that leaf and shares all other nodes. Blocks' tops are the nodes
of the next round, so a tree of any size takes a few rounds; on the way back each block
is given what lies beside the path above it, and its versions go on from there.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bridgework.functions.positions import rank_rows
from bridgework.llm.scratch import Scratch

FANOUT = 8
#: Levels that one block holds above its leaves.
LEVELS = 4

PROOF = "array<struct<before: string, after: string>>"


class Node(NamedTuple):
    digest: str
    children: tuple[Node, ...] = ()


def parent(children: tuple[Node, ...]) -> Node:
    return Node(hashlib.sha256("".join(c.digest for c in children).encode()).hexdigest(), children)


def tree(digests: list[str], levels: int) -> Node:
    """The top of a block: parents of every 8 nodes until one remains, ``levels`` at most."""
    nodes = [Node(d) for d in digests]
    for _ in range(min(levels, height(len(nodes)))):
        nodes = [parent(tuple(nodes[i : i + FANOUT])) for i in range(0, len(nodes), FANOUT)]
    return nodes[0]


def height(leaves: int) -> int:
    """Levels above the leaves of a whole tree."""
    levels = 0
    while leaves > 1:
        leaves, levels = -(-leaves // FANOUT), levels + 1
    return levels


def changed(top: Node, levels: int, place: int, digest: str) -> Node:
    """A version of a tree with another leaf at ``place``: new ancestors, all other nodes shared."""
    if not levels:
        return Node(digest)
    step = FANOUT ** (levels - 1)
    at = place // step
    child = changed(top.children[at], levels - 1, place % step, digest)
    return parent(top.children[:at] + (child,) + top.children[at + 1 :])


def beside(top: Node, levels: int, place: int) -> list[dict[str, str]]:
    """The digests before and after the path to a leaf, from the leaf's level up."""
    out = []
    for level in range(levels - 1, -1, -1):
        at, place = divmod(place, FANOUT**level)
        digests = [c.digest for c in top.children]
        out.append({"before": "".join(digests[:at]), "after": "".join(digests[at + 1 :])})
        top = top.children[at]
    return out[::-1]


def folded(digest: str, proof: list[dict[str, str]]) -> str:
    """The top digest that follows from a node's digest and what lies beside its path."""
    for level in proof:
        digest = hashlib.sha256((level["before"] + digest + level["after"]).encode()).hexdigest()
    return digest


def _block_top(total: int, digests: list[str], levels: int) -> tuple[Node, int]:
    """A block's top and its height; a block of a larger tree is as high as all its others."""
    high = min(levels, height(total))
    nodes = tree(digests, high)
    for _ in range(high - height(len(digests))):
        nodes = parent((nodes,))
    return nodes, high


def _proved(nodes: DataFrame, finish: Callable[[DataFrame], DataFrame], scratch: Scratch, levels: int) -> DataFrame:
    """Adds to nodes (id, tree, place, total, digest, other) their ``top``, ``root``, ``proof`` and ``other_root``.

    ``finish`` does the same for the tops of whole trees.
    """
    width = FANOUT**levels
    # A large tree spreads over tasks by its blocks, however its rows were dealt before.
    blocks = nodes.withColumn("block", F.floor(F.col("place") / width)).repartition("tree", "block")
    kind = nodes.schema["id"].dataType.simpleString()

    def tops(rows: pa.Table) -> pa.Table:
        rows = rows.sort_by("place")
        top, _ = _block_top(rows["total"][0].as_py(), rows["digest"].to_pylist(), levels)
        return pa.table({"tree": rows["tree"][:1], "place": rows["block"][:1], "total": pa.array([-(-rows["total"][0].as_py() // width)]), "digest": [top.digest]})

    def proofs(rows: pa.Table, above: pa.Table) -> pa.Table:
        rows = rows.sort_by("place")
        top, high = _block_top(rows["total"][0].as_py(), rows["digest"].to_pylist(), levels)
        rest = above["proof"][0].as_py()
        others = [None if d is None else folded(changed(top, high, i, d).digest, rest) for i, d in enumerate(rows["other"].to_pylist())]
        proof = pa.array([beside(top, high, i) + rest for i in range(len(rows))], pa.list_(pa.struct([("before", pa.string()), ("after", pa.string())])))
        same = lambda name: pa.array([above[name][0].as_py()] * len(rows), pa.string())
        columns = [rows["id"], rows["tree"], rows["place"], rows["digest"], same("top"), same("root"), proof, pa.array(others, pa.string())]
        return pa.table(columns, ["id", "tree", "place", "digest", "top", "root", "proof", "other_root"])

    upper = blocks.groupBy("tree", "block").applyInArrow(tops, "tree string, place bigint, total bigint, digest string")
    upper = scratch.keep(upper.select(F.col("place").alias("id"), "*", F.lit(None).cast("string").alias("other")))
    most = upper.agg(F.max("total")).first()[0] or 0
    above = _proved(upper, finish, scratch, levels) if most > 1 else finish(upper)
    above = above.select("tree", F.col("place").alias("block"), "top", "root", "proof")
    schema = f"id {kind}, tree string, place bigint, digest string, top string, root string, proof {PROOF}, other_root string"
    return blocks.groupBy("tree", "block").cogroup(above.groupBy("tree", "block")).applyInArrow(proofs, schema)


def _placed(leaves: DataFrame, keys: list[str], order: list[str], scratch: Scratch) -> DataFrame:
    """Leaves with their place from 0 within a tree and the tree's total."""
    ranked = scratch.keep(rank_rows(leaves, keys, [F.col(c) for c in order], "nth", scratch.keep))
    totals = scratch.keep(ranked.groupBy(*keys).agg(F.max("nth").cast("long").alias("total")))
    return ranked.join(totals, keys).withColumn("place", F.col("nth").cast("long") - 1).drop("nth")


def record_digest(*columns: Column) -> Column:
    """SHA-256 of a record: each value as its number of bytes, a colon and its text, a null as ``-``."""
    text = [c.cast("string") for c in columns]
    return F.sha2(F.concat(*(F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in text)), 256)


def prove_rows(leaves: DataFrame, levels: int = LEVELS) -> DataFrame:
    """Merkle proofs of all rows, and the root that each row's other version would give.

    ``leaves`` has a row's ``id``, the name of its ``tree`` (null is a tree of its own),
    its ``digest``, and in ``other`` the digest of a changed version of it, or null.
    Within a tree leaves are ordered by id, equal ids by digest, nulls first; trees are
    ordered by the bytes of their names, null first.

    Returns id, digest, ``top`` (of the row's tree), ``root`` (of everything), ``proof``
    (per level from the leaf up, the digests of its siblings ``before`` and ``after``
    it) and ``other_root``, null where ``other`` is. Repeated rows are leaves of their
    own; no rows give none.
    """
    scratch = Scratch(leaves.sparkSession)
    # A name that is never null and sorts by its bytes.
    name = F.coalesce(F.concat(F.lit("1"), F.hex("tree")), F.lit("0"))
    named = leaves.select("id", name.alias("tree"), "digest", "other")

    def whole(tops: DataFrame) -> DataFrame:
        """Tops of whole trees: the root is their own digest."""
        return tops.withColumns({"top": F.col("digest"), "root": F.col("digest"), "proof": F.expr(f"cast(array() as {PROOF})")})

    def forest(tops: DataFrame) -> DataFrame:
        """Tops of the trees of all names, as leaves of the last tree."""
        last = tops.select(F.col("tree").alias("id"), F.lit("").alias("tree"), "digest", "other")
        proved = _proved(_placed(last, ["tree"], ["id"], scratch), whole, scratch, levels)
        return proved.select(F.col("id").alias("tree"), F.lit(0).cast("long").alias("place"), F.col("digest").alias("top"), "root", "proof")

    proved = _proved(_placed(named, ["tree"], ["id", "digest"], scratch), forest, scratch, levels)
    return proved.select("id", "digest", "top", "root", "proof", "other_root")


def proof_digest(proof: Column) -> Column:
    """SHA-256 of all sibling digests of a proof, level by level, left to right."""
    return F.sha2(F.array_join(F.transform(proof, lambda level: F.concat(level["before"], level["after"])), ""), 256)


def manifest_digests(leaves: DataFrame) -> DataFrame:
    """One row for each leaf: its digest, its tree's top, the root, its proof's digest, and the root its other or own version leads to."""
    reached = F.coalesce("other_root", "root")
    return prove_rows(leaves).select(
        F.col("id").alias("doc_id"),
        F.col("digest").alias("leaf"),
        F.col("top").alias("subroot"),
        "root",
        proof_digest(F.col("proof")).alias("proof_sha256"),
        reached.alias("folded_root"),
        (reached == F.col("root")).alias("verified"),
    )
