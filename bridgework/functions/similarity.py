"""How alike two labels are, and which labels are worth comparing.

Labels are compared only if they share a run of three characters. With two blanks
added at each end, labels that differ in at most 30% of their characters always
share one, so no match of 70 or more is missed.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

#: Score of a label that holds the other one as whole words.
HOLDS_WORDS = 90.0


def trigrams(label: Column) -> Column:
    """The distinct runs of three characters of a label with two blanks at each end."""
    padded = F.concat(F.lit("  "), label, F.lit("  "))
    starts = F.sequence(F.lit(1), F.length(padded) - 2)
    return F.array_distinct(F.transform(starts, lambda i: F.substring(padded, i, F.lit(3))))


def similarity(a: Column, b: Column) -> Column:
    """0 to 100: the share of characters that stay when one label is edited into the other.

    Two exchanged letters count as one edit.
    Labels of which one holds the other as whole words, of three letters or more,
    score 90 at least.
    """

    def holds(x: Column, y: Column) -> Column:
        spaced = [F.concat(F.lit(" "), label, F.lit(" ")) for label in (x, y)]
        return (F.length(y) >= 3) & F.contains(*spaced)

    edits = F.levenshtein(a, b)
    exchanged = (edits == 2) & (F.array_sort(F.split(a, "")) == F.array_sort(F.split(b, "")))
    edited = 100 * (1 - F.when(exchanged, 1).otherwise(edits) / F.greatest(F.length(a), F.length(b), F.lit(1)))
    return F.greatest(edited, F.when(holds(a, b) | holds(b, a), HOLDS_WORDS).otherwise(0.0))
