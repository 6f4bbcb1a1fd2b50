"""Groups of linked items: candidates from shared buckets, links by an exact test, connected components.

No bucket is ever expanded into all its pairs. Each member is first tested against
the bucket's first member, so a bucket full of copies of one text costs one test each.
Only where a bucket still holds several groups after that are members of different
groups compared with each other, in cells of a bounded size whose tasks return the
links that join groups and nothing else. So no link between groups is lost.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from bridgework.llm.scratch import Scratch

#: Most items, and characters, of a part of a cell.
PART_ROWS, PART_CHARS = 1024, 4_000_000


def _state(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count("*"), F.bit_xor(F.xxhash64("child", "parent"))).first())


def components(links: DataFrame, scratch: Scratch) -> DataFrame:
    """The smallest item reachable from each linked item: (id, component), without rows for these smallest items.

    ``links`` has columns a and b. Every round points each item to the smallest
    neighbour of its neighbours (first among larger, then among smaller ones), which
    ends in stars after a number of rounds that grows with the logarithm of a
    chain's length.
    """
    edges = scratch.keep(links.select(F.greatest("a", "b").alias("child"), F.least("a", "b").alias("parent")).where("child != parent").distinct())
    before, now = None, _state(edges)
    while before != now:
        ways = edges.union(edges.select("parent", "child")).toDF("item", "near")
        least = ways.groupBy("item").agg(F.min("near").alias("low")).withColumn("low", F.least("item", "low"))
        upward = edges.select(F.col("parent").alias("item"), "child").join(least, "item").select("child", F.col("low").alias("parent"))
        low = upward.groupBy("child").agg(F.min("parent").alias("low"))
        downward = upward.join(low, "child")
        turned = downward.where("parent != low").select(F.col("parent").alias("child"), F.col("low").alias("parent"))
        after = scratch.keep(turned.union(low.select("child", F.col("low").alias("parent"))).distinct())
        scratch.drop(edges)
        edges, before, now = after, now, _state(after)
    return edges.toDF("id", "component")


class Comparison:
    """How the texts of one call are compared; operators fill in the three methods."""

    def prepare(self, texts: list[str]) -> None:
        """Take the texts that the other methods refer to by their place."""
        raise NotImplementedError

    def candidates(self, at: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
        """Pairs (i, j), i < j, of places in ``at`` whose texts may be similar; i is below ``size``."""
        raise NotImplementedError

    def similar(self, a: int, b: int) -> bool:
        """Whether two texts are linked, by their full sets."""
        raise NotImplementedError


def _links_within_cells(rows: pa.Table, comparison: Comparison) -> pa.Table:
    """Links that join groups within each cell: (a, b), at most one less than the cell has groups."""
    rows = rows.sort_by([("cell", "ascending"), ("part", "ascending"), ("id", "ascending")])
    cells, parts = rows["cell"].to_numpy(), rows["part"].to_numpy()
    ids, groups, across = rows["id"].to_pylist(), rows["group"].to_pylist(), rows["across"].to_pylist()
    comparison.prepare(rows["text"].to_pylist())
    borders = np.flatnonzero(np.diff(cells)) + 1
    links = []
    for start, end in zip([0, *borders], [*borders, len(cells)]):
        parent = {g: g for g in groups[start:end]}

        def root(g):
            while parent[g] != g:
                parent[g] = g = parent[parent[g]]
            return g

        size = int(np.searchsorted(parts[start:end], parts[start], "right")) if across[start] else end - start
        for i, j in zip(*comparison.candidates(np.arange(start, end), size)):
            i, j = start + int(i), start + int(j)
            x, y = root(groups[i]), root(groups[j])
            if x != y and (not across[start] or parts[i] != parts[j]) and comparison.similar(i, j):
                parent[x] = y
                links.append((ids[i], ids[j]))
    kind = rows.schema.field("id").type
    return pa.table([pa.array([x[k] for x in links], kind) for k in (0, 1)], ["a", "b"])


def linked_groups(
    buckets: DataFrame,
    confirm: Callable[[DataFrame], DataFrame],
    texts: Callable[[DataFrame], DataFrame],
    comparison: Comparison,
    scratch: Scratch,
) -> DataFrame:
    """Groups of items that share a bucket and are similar: (id, component) as ``components`` gives them.

    ``buckets`` has columns bucket and id, each pair once. ``confirm`` takes pairs
    (a, b) and returns those that are linked; ``texts`` takes ids and adds their text.
    """
    bucket = Window.partitionBy("bucket")
    spans = buckets.select("bucket", "id", F.min("id").over(bucket).alias("first"), F.max("id").over(bucket).alias("last"))
    between = F.bool_or(F.expr("id != first and id != last")).over(bucket)
    shared = scratch.keep(spans.where("first < last").withColumn("several", between).drop("last"))
    near_first = shared.where("id != first").select(F.col("first").alias("a"), F.col("id").alias("b")).distinct()
    links = scratch.keep(confirm(near_first))
    groups = components(links, scratch)

    # Buckets that still hold several groups: all that meet the same least group are compared in one place.
    # A bucket of two has nothing left to compare.
    placed = shared.where("several").join(groups, "id", "left").withColumn("group", F.coalesce("component", "id"))
    mixed = placed.withColumns({"low": F.min("group").over(bucket), "high": F.max("group").over(bucket)}).where("low < high")
    members = scratch.keep(mixed.select("low", "id", "group").distinct())
    whole = scratch.keep(texts(members.select("id").distinct()).withColumn("chars", F.length("text")))
    meeting = Window.partitionBy("low")
    sized = members.join(whole.select("id", "chars"), "id").withColumns({"n": F.count("*").over(meeting), "total": F.sum("chars").over(meeting)})
    dealt = deal(sized, F.col("low"), F.greatest(F.ceil(F.col("n") / PART_ROWS), F.ceil(F.col("total") / PART_CHARS)), "id", "group", "chars")
    dealt = scratch.keep(dealt)
    rows, chars = dealt.agg(F.count("*"), F.coalesce(F.sum("chars"), F.lit(0))).first()
    calls = 1 + rows // (4 * PART_ROWS) + chars // (2 * PART_CHARS)
    given = dealt.drop("chars").join(whole.select("id", "text"), "id").withColumn("call", F.pmod("cell", F.lit(calls)))
    kind = buckets.schema["id"].dataType.simpleString()
    more = scratch.keep(given.groupBy("call").applyInArrow(lambda t: _links_within_cells(t, comparison), f"a {kind}, b {kind}"))
    if more.isEmpty():
        return groups
    return components(groups.toDF("a", "b").union(more), scratch)


def deal(members: DataFrame, key: Column, parts: Column, item: str, *columns: str) -> DataFrame:
    """Deal the members of each key into cells of a bounded size, so that any two of them meet in one.

    A key with one part is one cell. Otherwise its members are split into parts by a
    hash, and each pair of parts, and each part alone, is a cell. Adds the number of
    the ``cell``, of the member's ``part``, and whether the cell is ``across`` parts.
    """
    parted = members.withColumn("parts", parts.cast("int")).withColumn("part", F.pmod(F.xxhash64(item), F.col("parts")).cast("int"))
    paired = parted.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
    cell = F.xxhash64(key, F.least("part", "other"), F.greatest("part", "other"))
    return paired.select(item, *columns, "part", (F.col("part") != F.col("other")).alias("across"), cell.alias("cell"))
