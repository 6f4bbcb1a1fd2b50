"""Runs of repeated words: stretches in which the same few words come again and again.

A word sequence has period q where every word equals the one q places on. Periods are
searched by octave (1, 2-3, 4-7, ...), and for each octave a text is cut into
overlapping tiles that grow with the period, so no tile depends on another.

In a tile of the octave from s on, every s-th place is a boundary. The block of s words
behind a boundary comes again q words later if the text has period q there, and its
hash shows that for all q at once. At the first and the last such boundary of a stretch
the Z-function of shift q, that is how far both sides agree, gives the stretch's ends.

Spark shuffles the stretches by document and period and joins those that a tile's border
had cut.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from bridgework.llm.bpe import blocks
from bridgework.llm.hashing import BASE, INVERSE, WordHasher, mixed
from bridgework.llm.scratch import Scratch

#: A run is at least so many words, and so many periods, long.
LEAST_WORDS, LEAST_PERIODS = 6, 4
#: Words of a tile; those of long periods are 8 times their octave's first period.
TILE = 1 << 16

FRAGMENTS = "array<struct<period: int, start: int, stop: int>>"
RUNS = "array<struct<start: int, length: int, period: int>>"


def powers(base: int, size: int) -> np.ndarray:
    """base**0, base**1, ... in 64-bit arithmetic."""
    steps = np.full(size, base, np.uint64)
    steps[:1] = 1
    return np.cumprod(steps, dtype=np.uint64)


class Tiles:
    """Words of several tiles, one after the other, whose blocks of any length are compared by hash."""

    def __init__(self, tiles: list[np.ndarray], up: np.ndarray, down: np.ndarray):
        sizes = np.array([len(t) for t in tiles])
        words = np.concatenate(tiles)
        self.stop = np.repeat(np.cumsum(sizes), sizes)
        self.start = self.stop - np.repeat(sizes, sizes)
        self.sums = np.zeros(len(words) + 1, np.uint64)
        np.cumsum(mixed(words) * up[: len(words)], out=self.sums[1:])
        self.down = down

    def hashes(self, at: np.ndarray | slice, size: np.ndarray | int) -> np.ndarray:
        """Hash of the ``size`` words from each place on."""
        if isinstance(at, slice):
            return (self.sums[size:] - self.sums[: len(self.sums) - size]) * self.down[: len(self.sums) - size]
        return (self.sums[at + size] - self.sums[at]) * self.down[at]

    def agreement(self, a: np.ndarray, b: np.ndarray, most: np.ndarray, forward: bool) -> np.ndarray:
        """How many words from a and b on, or before them, are the same: ``most`` at most."""
        known, over = np.zeros(len(a), np.int64), most + 1
        while (over - known > 1).any():
            middle = (known + over) // 2
            x, y = (a, b) if forward else (a - middle, b - middle)
            same = self.hashes(x, middle) == self.hashes(y, middle)
            known, over = np.where(same, middle, known), np.where(same, over, middle)
        return known

    def primitive(self, at: np.ndarray, period: np.ndarray) -> np.ndarray:
        """Whether the ``period`` words from each place on are not a shorter piece repeated."""
        fine, rest = np.ones(len(at), bool), period.copy()
        divisor = 2
        while (rest > 1).any():
            # What is left of a number above the square of all tried divisors is prime.
            prime = np.where(rest < divisor * divisor, rest, divisor)
            divides = (rest > 1) & (rest % np.maximum(prime, 1) == 0)
            i = np.flatnonzero(divides & fine)
            step = period[i] // prime[i]
            fine[i] = self.hashes(at[i], period[i] - step) != self.hashes(at[i] + step, period[i] - step)
            rest = np.where(divides, rest // np.maximum(prime, 1), rest)
            divisor += 0 if divides.any() else 1
        return fine

    def stretches(self, size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """(period, start, stop): where words agree with those one period on, for periods from ``size`` to twice that."""
        hashes = self.hashes(slice(None), size)
        rows = -(-len(hashes) // size)
        later = np.zeros((rows + 1) * size, np.uint64)
        later[: len(hashes)] = hashes
        again = later[size:].reshape(rows, size) == hashes[::size][:rows, None]
        row, shift = np.nonzero(again)
        inside = (row + 1) * size + shift + size <= self.stop[row * size]
        again[row[~inside], shift[~inside]] = False
        edge = np.diff(np.pad(again, ((1, 1), (0, 0))).astype(np.int8), axis=0).T
        (shift, first), (_, last) = np.nonzero(edge == 1), np.nonzero(edge == -1)
        first, last, period = first * size, (last - 1) * size, shift + size
        whole = self.primitive(first, period)
        first, last, period = first[whole], last[whole], period[whole]
        start = first - self.agreement(first, first + period, np.minimum(size, first - self.start[first]), False)
        room = self.stop[first] - last - period
        stop = last + self.agreement(last, last + period, np.minimum(2 * size, room), True)
        return period, start, stop


def fragments(texts: list[np.ndarray], tile: int = TILE) -> Iterator[tuple[np.ndarray, ...]]:
    """(text, period, start, stop) of all stretches that are long enough for a run, or may go on in the next tile."""
    size = 1
    longest = max(map(len, texts), default=0)
    up, down = (powers(b, sum(map(len, texts)) * 2 + 1) for b in (BASE, INVERSE))
    while max(LEAST_WORDS, LEAST_PERIODS * size) <= longest:
        width = max(tile, 8 * size)
        places = [
            (i, at, min(at + width, len(words)))
            for i, words in enumerate(texts)
            if len(words) >= max(LEAST_WORDS, LEAST_PERIODS * size)
            for at in range(0, max(1, len(words) - width // 2), width // 2)
        ]
        text, begin, end = np.array(places).T
        tiles = Tiles([texts[i][a:b] for i, a, b in places], up, down)
        period, start, stop = tiles.stretches(size)
        which = np.searchsorted(np.cumsum(end - begin), start, "right")
        offset = begin[which] - tiles.start[start]
        start, stop = start + offset, stop + offset
        enough = stop - start + period >= np.maximum(LEAST_WORDS, LEAST_PERIODS * period)
        cut = ((start == begin[which]) & (start > 0)) | ((stop + period == end[which]) & (end[which] < np.array([len(t) for t in texts])[text[which]]))
        kept = enough | cut
        yield text[which[kept]], period[kept], start[kept], stop[kept]
        size *= 2


def word_fragments(text: Column) -> Column:
    """The stretches of a text, as ``fragments`` gives them; those of one tile are whole, except where its border cuts them."""

    @F.arrow_udf(FRAGMENTS)
    def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        hasher = WordHasher(fold_case=False)
        for batch in batches:
            sizes, columns = [], [[], [], []]
            for block in blocks([t or "" for t in batch.to_pylist()], 4_000_000):
                found = [*fragments(hasher.words(block))]
                owner, *values = (np.concatenate(c) for c in zip(*found)) if found else [np.zeros(0, np.int64)] * 4
                order = np.argsort(owner, kind="stable")
                sizes.append(np.bincount(owner, minlength=len(block)))
                for column, value in zip(columns, values):
                    column.append(value[order])
            ends = np.concatenate([[0], *sizes]).cumsum()
            rows = pa.StructArray.from_arrays([pa.array(np.concatenate(c) if c else [], pa.int32()) for c in columns], ["period", "start", "stop"])
            yield pa.ListArray.from_arrays(pa.array(ends, pa.int32()), rows)

    return run(text)


def collapsed(text: Column, runs: Column) -> Column:
    """The words of a text joined by single spaces, with only the first period of each run."""

    @F.arrow_udf("string")
    def run(texts: pa.Array, found: pa.Array) -> pa.Array:
        out = []
        for text, spans in zip(texts.to_pylist(), found.to_pylist()):
            words = (text or "").encode().split()
            if spans:
                change = np.zeros(len(words) + 1, np.int64)
                for s in spans:
                    change[s["start"] + s["period"]] += 1
                    change[s["start"] + s["length"]] -= 1
                words = [words[i] for i in np.flatnonzero(change.cumsum()[:-1] == 0)]
            out.append(b" ".join(words).decode())
        return pa.array(out, pa.string())

    return run(text, runs)


def joined_fragments(parts: DataFrame, keys: list[str]) -> DataFrame:
    """Whole stretches (keys, period, start, stop) from parts that overlap or meet."""
    own = Window.partitionBy(*keys, "period")
    before = F.max("stop").over(own.orderBy("start", "stop").rowsBetween(Window.unboundedPreceding, -1))
    begins = parts.withColumn("begins", F.coalesce(F.col("start") > before, F.lit(True)).cast("int"))
    numbered = begins.withColumn("nth", F.sum("begins").over(own.orderBy("start", "stop").rowsBetween(Window.unboundedPreceding, 0)))
    return numbered.groupBy(*keys, "period", "nth").agg(F.min("start").alias("start"), F.max("stop").alias("stop")).drop("nth")


def collapse_runs(docs: DataFrame) -> DataFrame:
    """Find stretches of repeated words in every text, and keep only the first period of each.

    A run is a longest possible stretch of consecutive words in which words ``period``
    places apart are identical, with no smaller period, of at least 6 words and 4
    periods. Words are what ASCII white space separates; case counts.

    Returns doc_id, ``runs`` (start, length and period in words, by start and period)
    and ``collapsed``, the text's words joined by single spaces without those that
    repeat an earlier period of a run. A null text counts as empty. Repeated rows stay,
    as do rows without doc_id or with the same one.
    """
    scratch = Scratch(docs.sparkSession)
    texts = docs.select("doc_id", "text")
    keys = ["doc_id", "copy"]
    same = F.xxhash64("text").alias("copy")
    parts = texts.select("doc_id", same, F.inline(word_fragments(F.col("text")))).distinct()
    long = F.expr(f"stop - start + period >= greatest({LEAST_WORDS}, {LEAST_PERIODS} * period)")
    whole = joined_fragments(scratch.keep(parts), keys).where(long)
    run = F.struct("start", (F.col("stop") - F.col("start") + F.col("period")).alias("length"), "period")
    runs = whole.groupBy(*keys).agg(F.sort_array(F.collect_list(run)).alias("runs"))
    # One shuffle of the texts at any size: how many runs a corpus has is not bounded, so they are never broadcast.
    each = texts.select("*", same).alias("t").join(runs.hint("merge").alias("r"), F.expr("t.doc_id <=> r.doc_id and t.copy = r.copy"), "left")
    found = F.coalesce("r.runs", F.expr(f"cast(array() as {RUNS})"))
    return each.select("t.doc_id", found.alias("runs"), "text").select("doc_id", "runs", collapsed(F.col("text"), F.col("runs")).alias("collapsed"))


def run_digests(docs: DataFrame) -> DataFrame:
    """Each document's number of runs, its longest one (then the first, then that of the smallest period), and digests of its runs and of its collapsed text."""
    longest = F.expr("array_max(transform(runs, r -> struct(r.length as length, -r.start as place, -r.period as small)))")
    lines = F.array_join(F.transform("runs", lambda r: F.concat_ws(",", *(r[f].cast("string") for f in ("start", "length", "period")))), "\n")
    best = collapse_runs(docs).withColumn("best", longest)
    length, period = F.col("best.length").cast("long"), -F.col("best.small").cast("long")
    return best.select(
        "doc_id",
        F.size("runs").cast("long").alias("n_runs"),
        (-F.col("best.place")).cast("long").alias("start"),
        length.alias("length"),
        period.alias("period"),
        F.expr("1000L * best.length div -best.small").alias("exponent_milli"),
        F.sha2(F.when(F.size("runs") > 0, F.concat(lines, F.lit("\n"))).otherwise(""), 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )
