"""What the corpus operators share: word boundaries and values computed once."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

#: Words are separated by spaces and the ASCII control characters tab to carriage return.
GAP = r"[\x20\x09-\x0D]+"
WORD = r"[^\x20\x09-\x0D]+"


def line_words(line: Column) -> Column:
    """The words of a line in order; none for null or a line of white space.

    Splitting at single spaces is many times faster than at a pattern, so only
    lines with other white space are put in order first.
    """
    plain = F.when(line.rlike(r"[\x09-\x0D]"), F.regexp_replace(line, GAP, " ")).otherwise(line)
    return F.array_remove(F.split(F.coalesce(plain, F.lit("")), " "), "")


def words(text: Column) -> Column:
    """The words of a text in order; none for null."""
    return F.flatten(F.transform(F.split(F.coalesce(text, F.lit("")), "\n"), line_words))


def word_count(text: Column) -> Column:
    """How many words a text has; 0 for null."""
    return F.regexp_count(F.coalesce(text, F.lit("")), F.lit(WORD)).cast("long")


def bound(value: Column, use) -> Column:
    """``use(value)`` with ``value`` computed once per row, however often ``use`` names it."""
    return F.transform(F.array(value), use)[0]
