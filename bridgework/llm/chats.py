"""Chat transcripts as training text, with a mask of what a model should learn to say.

A conversation becomes one string: adjacent turns of one role share a block, and
every block is marked. All markers begin with ``<|``, which texts never do after
escaping, so the turns can be read back exactly. The loss mask lists where the
assistant's texts lie in the string.

Everything is Spark expressions over one array of turns per conversation.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

OPEN, NEXT, CLOSE = "<|im_start|>", "<|im_next|>", "<|im_end|>\n"
LEARNED_ROLE = "assistant"


def escape(text: Column) -> Column:
    """A text in which no marker can begin: backslashes are doubled, ``<|`` becomes ``<\\|``."""
    doubled = F.replace(text, F.lit("\\"), F.lit("\\\\"))
    return F.replace(doubled, F.lit("<|"), F.lit("<\\|"))


def unescape(text: Column) -> Column:
    """The text that ``escape`` or ``escape_role`` was given."""
    parts = F.transform(
        F.split(text, r"\\\\", -1),
        lambda p: F.replace(F.replace(p, F.lit("<\\|"), F.lit("<|")), F.lit("\\n"), F.lit("\n")),
    )
    return F.array_join(parts, "\\")


def escape_role(role: Column) -> Column:
    """A role on one line, as the first line break of a block ends its role."""
    return F.replace(escape(role), F.lit("\n"), F.lit("\\n"))


def _blocks(turns: Column) -> Column:
    """Adjacent turns of one role, merged: an array of (role, texts)."""
    starts = F.filter(F.sequence(F.lit(0), F.size(turns) - 1), lambda i: (i == 0) | (turns[i]["role"] != F.get(turns, i - 1)["role"]))
    return F.transform(
        starts,
        lambda s, k: F.struct(
            turns[s]["role"].alias("role"),
            F.transform(F.slice(turns, s + 1, F.coalesce(F.get(starts, k + 1), F.size(turns)) - s), lambda t: t["text"]).alias("texts"),
        ),
    )


def _loss_spans(blocks: Column) -> Column:
    """Where the learned role's texts lie in the formatted string, as (start, length) in characters."""
    texts = F.flatten(
        F.transform(
            blocks,
            lambda b: F.transform(
                b["texts"],
                lambda t, i: F.struct(
                    F.when(i == 0, F.length(b["role"]) + len(OPEN) + 1).otherwise(len(NEXT)).alias("before"),
                    F.length(t).alias("length"),
                    F.when(i == F.size(b["texts"]) - 1, len(CLOSE)).otherwise(0).alias("after"),
                    (b["role"] == LEARNED_ROLE).alias("learned"),
                ),
            ),
        )
    )
    nothing = F.struct(F.lit(0).alias("at"), F.expr("cast(array() as array<struct<start: int, length: int>>)").alias("spans"))

    def step(done: Column, t: Column) -> Column:
        start = done["at"] + t["before"]
        span = F.struct(start.alias("start"), t["length"].alias("length"))
        return F.struct(
            (start + t["length"] + t["after"]).alias("at"),
            F.when(t["learned"], F.concat(done["spans"], F.array(span))).otherwise(done["spans"]).alias("spans"),
        )

    return F.aggregate(texts, nothing, step, lambda done: done["spans"])


def format_chats(turns: DataFrame) -> DataFrame:
    """One row per conversation: ``conv_id``, the string ``formatted`` and its loss mask ``loss``.

    ``turns`` has conv_id, turn, role and text; other columns are ignored. Turns are
    ordered by ``turn``, equal ones by role and text, so repeated rows stay and have
    a fixed place. A null role or text counts as empty, a null turn comes first.
    """
    turn = F.struct(
        F.col("turn"),
        escape_role(F.coalesce(F.col("role"), F.lit(""))).alias("role"),
        escape(F.coalesce(F.col("text"), F.lit(""))).alias("text"),
    )
    chats = turns.groupBy("conv_id").agg(F.array_sort(F.collect_list(turn)).alias("turns"))
    blocks = chats.select("conv_id", _blocks(F.col("turns")).alias("blocks"))
    block = lambda b: F.concat(F.lit(OPEN), b["role"], F.lit("\n"), F.array_join(b["texts"], NEXT), F.lit(CLOSE))
    return blocks.select(
        "conv_id",
        F.array_join(F.transform("blocks", block), "").alias("formatted"),
        _loss_spans(F.col("blocks")).alias("loss"),
    )


def read_turns(formatted: Column) -> Column:
    """The turns of a formatted string: an array of (role, text)."""
    blocks = F.filter(F.split(formatted, f"\\Q{CLOSE}\\E", -1), lambda b: b != "")

    def turns(block: Column) -> Column:
        role = F.substring_index(block, "\n", 1)
        texts = F.split(F.substring(block, F.length(role) + 2, F.length(block)), f"\\Q{NEXT}\\E", -1)
        named = unescape(F.substring(role, F.lit(len(OPEN) + 1), F.length(role)))
        return F.transform(texts, lambda t: F.struct(named.alias("role"), unescape(t).alias("text")))

    return F.flatten(F.transform(blocks, turns))


def read_learned_text(formatted: Column, loss: Column) -> Column:
    """All text under the loss mask, as it was before escaping."""
    return F.array_join(F.transform(loss, lambda s: unescape(F.substring(formatted, s["start"] + 1, s["length"]))), "")


def chat_digests(turns: DataFrame) -> DataFrame:
    """Format conversations and describe each by what can be read back from its string and mask."""
    read = format_chats(turns).select(
        "conv_id",
        read_turns(F.col("formatted")).alias("turns"),
        read_learned_text(F.col("formatted"), F.col("loss")).alias("learned"),
        F.length("formatted").cast("long").alias("formatted_chars"),
    )
    lines = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return read.select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(lines, 256).alias("turns_sha256"),
        F.length("learned").cast("long").alias("loss_chars"),
        F.sha2("learned", 256).alias("loss_sha256"),
        "formatted_chars",
    )
