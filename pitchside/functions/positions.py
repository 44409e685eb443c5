"""Position lists such as ``"ST, LW"`` turned into single codes."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Codes are separated by a comma and any whitespace that follows it; other
# spaces, letter case and empty codes are kept, so "A ,B," gives "A ", "B", "".
POSITION_SEPARATOR = r",\s*"


def position_codes(positions: Column | str) -> Column:
    """Codes in listed order; a null list stays null."""
    return F.split(F.col(positions) if isinstance(positions, str) else positions,
                   POSITION_SEPARATOR, -1)


def distinct_codes(positions: Column | str) -> Column:
    """Each code once, sorted by binary string order; null stays null."""
    return F.array_sort(F.array_distinct(position_codes(positions)))


def codes_of_strings(strings: Column | str) -> Column:
    """Distinct sorted codes of an array of raw position strings.

    Used after ``collect_set`` of the raw strings, so a group's positions are
    deduplicated map-side before they are split: the shuffle carries each
    distinct string once per task instead of one row per player and code.
    """
    arr = F.col(strings) if isinstance(strings, str) else strings
    return F.array_sort(
        F.array_distinct(F.flatten(F.transform(arr, lambda s: F.split(s, POSITION_SEPARATOR, -1))))
    )
