"""Column expressions: position codes, money and rounding, delimited text.

Every helper returns a ``Column`` built from Spark's built-in functions, so
the work stays inside whole-stage code generation on the executors.
"""

from pitchside.functions.numbers import (
    money,
    rounded_mean,
    rounded_ratio,
    whole_number,
)
from pitchside.functions.positions import (
    POSITION_SEPARATOR,
    codes_of_strings,
    distinct_codes,
    position_codes,
)

__all__ = [
    "POSITION_SEPARATOR",
    "codes_of_strings",
    "distinct_codes",
    "money",
    "position_codes",
    "rounded_mean",
    "rounded_ratio",
    "whole_number",
]
