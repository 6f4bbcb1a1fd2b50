"""Figures of many questions about ledger lines, each over the lines that its filters choose.

A line can belong to thousands of questions, so no row is made per question and
line. Lines and questions of a dataset meet in bounded blocks instead, which hold
all lines of a merchant; each block returns one row per question and part, and
only those are added up.

Amounts are whole numbers inside a block: millions, and millionths of what is left.
Their sums are exact up to 9 * 10**24 per block. Functions that run inside tasks ship
with the job, so executors need numpy and pyarrow but not this package.
"""

from __future__ import annotations

import sys
from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bridgework.functions.text import MEASURE

cloudpickle.register_pickle_by_value(sys.modules[__name__])

BLOCK_LINES = 1 << 15
BLOCK_QUESTIONS = 1 << 10
#: Values of a line that come before its week amounts.
STORE, RECEIVED, SPILLOVER, FIRST_WEEK = range(4)
FIGURES = "question string, part string, rh string, merchants bigint, lines bigint, high bigint, low bigint, store_high bigint, store_low bigint"
ANY = -1


def _positive(high: np.ndarray, low: np.ndarray) -> np.ndarray:
    return (high > 0) | ((high == 0) & (low > 0))


def _starts(codes: np.ndarray) -> np.ndarray:
    return np.flatnonzero(np.diff(codes, prepend=-1))


def _answer(metric: str, prev: int, curr: int, merchant: np.ndarray, rh: np.ndarray, high: np.ndarray, low: np.ndarray) -> list[tuple]:
    """(part, head, merchants, lines, amount, stores) of one question over its lines, sorted by head and merchant."""
    was, now = _positive(high[prev], low[prev]), _positive(high[curr], low[curr])
    sums = lambda value, kept: (int(high[value][kept].sum()), int(low[value][kept].sum()))
    count = lambda kept: int(np.count_nonzero(np.bincount(merchant[kept])))
    every, none = slice(None), (0, 0)
    masks = {"previous": was, "new": now & ~was, "reduction": was & ~now, "current": now}
    if metric == "revenue":
        more, rest = high[curr] - high[prev], low[curr] - low[prev]
        grown, shrunk = _positive(more, rest), (more < 0) | ((more == 0) & (rest < 0))
        amounts = [sums(prev, every), (int(more[grown].sum()), int(rest[grown].sum())), (-int(more[shrunk].sum()), -int(rest[shrunk].sum())), sums(curr, every)]
    elif metric == "merchants":
        amounts = [(0, count(kept) * 10**6) for kept in masks.values()]
    else:
        amounts = [sums(STORE, kept) for kept in masks.values()]
    out = [(part, None, 0, 0, *amount, *none) for part, amount in zip(masks, amounts)]
    out += [(part, None, 0, 0, *sums(value, every), *none) for part, value in (("received", RECEIVED), ("spillover", SPILLOVER))]
    out.append(("active", None, count(was | now), 0, *none, *sums(STORE, was | now)))

    kept = np.arange(len(rh)) if metric == "revenue" else np.flatnonzero(now)
    if len(kept):
        heads, names = rh[kept], merchant[kept]
        starts = _starts(heads)
        another = np.diff(names, prepend=-1) != 0
        another[starts] = True
        by_head = [np.add.reduceat(x, starts).tolist() for x in (another.astype(np.int64), np.ones(len(kept), np.int64), high[curr][kept], low[curr][kept], high[STORE][kept], low[STORE][kept])]
        out += [("head", head, *values) for head, *values in zip(heads[starts].tolist(), *by_head)]
    return out


def answer_block(lines: pa.Table, questions: pa.Table) -> pa.Table:
    """The ``FIGURES`` of every question that chooses any of the lines."""
    fields = [c for c in questions.column_names if c.startswith("_f_")]
    out = []
    heads = pa.array([], pa.string())
    if len(lines) and len(questions):
        lines = lines.sort_by([("rh", "ascending"), ("merchant", "ascending")])
        codes = {c: lines[c].combine_chunks().dictionary_encode() for c in ("rh", "merchant", *fields)}
        heads = codes["rh"].dictionary
        have = np.stack([codes[f].indices.fill_null(len(lines)).to_numpy(zero_copy_only=False) for f in fields])
        # A wanted value that no line has is given a number of its own.
        want = np.stack([np.where(questions[f].is_null(), ANY, pc.index_in(questions[f], codes[f].dictionary).fill_null(len(lines) + 1)) for f in fields])
        rh, merchant = (codes[c].indices.to_numpy(zero_copy_only=False).astype(np.int64) for c in ("rh", "merchant"))
        high, low = (np.ascontiguousarray(lines[c].combine_chunks().flatten().to_numpy().reshape(len(lines), -1).T) for c in ("high", "low"))
        asked = list(zip(*(questions[c].to_pylist() for c in ("question", "metric", "prev", "curr"))))
        choices, choice = np.unique(want, axis=1, return_inverse=True)
        by_choice = np.argsort(choice.ravel(), kind="stable")
        for wanted, members in zip(choices.T, np.split(by_choice, np.flatnonzero(np.diff(choice.ravel()[by_choice])) + 1)):
            rows = np.flatnonzero(np.all([have[i] == w for i, w in enumerate(wanted) if w != ANY] or np.ones((1, len(lines)), bool), axis=0))
            if len(rows):
                own = merchant[rows], rh[rows], high[:, rows], low[:, rows]
                for question, metric, prev, curr in (asked[i] for i in members):
                    out += [(question, *row) for row in _answer(metric, prev, curr, *own)]
    columns = list(zip(*out)) or [[]] * 9
    texts = [pa.array(columns[0], pa.string()), pa.array(columns[1], pa.string()), heads.take(pa.array(columns[2], pa.int64()))]
    return pa.table([*texts, *(pa.array(c, pa.int64()) for c in columns[3:])], [c.split()[0] for c in FIGURES.split(", ")])


def question_figures(asked: DataFrame, lines: DataFrame, filters: dict[str, str], write: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """Per question and ``part``: ``merchants``, ``lines``, ``amount`` and ``stores``.

    ``asked`` has question, dataset_id, metric, prev_week, curr_week, weeks and the wanted
    lower-case values; ``filters`` names the field of each. The parts previous, new,
    reduction and current are the bridge of the question's metric, received and spillover
    its collections, active its merchants and stores in either week, and head its current
    lines by ``rh``: all lines for revenue, active ones for merchants and stores. A
    question that chooses no line has no rows. ``write`` stores the number of blocks per
    dataset and returns it as read back.
    """
    questions = asked.select("question", "dataset_id", "metric", "prev_week", "curr_week", "weeks", *filters).distinct()
    size = lambda rows, most, name: rows.groupBy("dataset_id").agg(F.ceil(F.count("*") / most).cast("int").alias(name))
    weeks = asked.groupBy("dataset_id").agg(F.first("weeks").alias("weeks"))
    blocks = write(size(lines, BLOCK_LINES, "blocks").join(size(questions, BLOCK_QUESTIONS, "calls"), "dataset_id").join(weeks, "dataset_id"))

    def upto(number: str) -> Column:
        return F.explode(F.sequence(F.lit(0), F.col(number) - 1))

    zero, million = F.lit(0).cast(MEASURE), F.lit(10**6).cast("decimal(7,0)")
    fixed = F.array(*[F.coalesce(F.col(c).cast(MEASURE), zero) for c in ("store", "received", "spillover")])
    values = F.concat(fixed, F.transform("weeks", lambda week: F.coalesce(F.element_at("amounts", week), zero)))
    labels = [F.lower(F.col(field)).alias(name) for name, field in filters.items()]
    dealt = lines.join(blocks, "dataset_id").select(
        "dataset_id", "merchant", "rh", *labels, "calls", F.pmod(F.hash("merchant"), "blocks").alias("block"), values.alias("values"),
    ).select(
        "*",
        F.transform("values", lambda v: F.floor(v / million).cast("long")).alias("high"),
        F.transform("values", lambda v: (F.pmod(v, million) * million).cast("long")).alias("low"),
    ).drop("values")
    position = lambda week: (F.array_position("weeks", F.col(week)) - 1 + FIRST_WEEK).cast("int")
    put = questions.join(blocks.drop("weeks"), "dataset_id").select(
        "dataset_id", "question", "metric", position("prev_week").alias("prev"), position("curr_week").alias("curr"), *filters,
        F.pmod(F.hash("question"), "calls").alias("call"), upto("blocks").alias("block"),
    )
    keys = ["dataset_id", "block", "call"]
    met = dealt.withColumn("call", upto("calls")).drop("calls").groupBy(*keys).cogroup(put.groupBy(*keys))
    found = met.applyInArrow(answer_block, FIGURES)

    def exact(high: str, low: str) -> Column:
        whole = F.sum(F.col(high).cast("decimal(28,0)")).cast("decimal(30,0)") * million
        return (whole + F.sum(F.col(low).cast("decimal(28,0)")).cast("decimal(30,0)") * F.lit("0.000001").cast("decimal(7,6)")).cast("decimal(38,6)")

    return found.groupBy("question", "part", "rh").agg(
        F.sum("merchants").alias("merchants"), F.sum("lines").alias("lines"), exact("high", "low").alias("amount"), exact("store_high", "store_low").alias("stores")
    )
