"""Column helpers against Python's exact arithmetic and string rules."""

from __future__ import annotations

from decimal import ROUND_HALF_EVEN, ROUND_HALF_UP, Decimal

from hypothesis import given, settings
from hypothesis import strategies as st

from pitchside.functions.numbers import money, rounded_ratio
from pitchside.functions.positions import codes_of_strings, distinct_codes, position_codes


def exact(total: int, count: int, scale: int, mode) -> float:
    q = Decimal(1).scaleb(-scale)
    return float((Decimal(total) / Decimal(count)).quantize(q, rounding=mode)) if count else None


@settings(max_examples=30, deadline=None)
@given(st.lists(st.tuples(st.integers(-10 ** 15, 10 ** 15), st.integers(1, 10 ** 6)),
                min_size=1, max_size=40))
def test_rounding_is_exact(spark, pairs):
    rows = pairs + [(49, 2), (2792793, 1000), (-5, 2), (1, 8), (0, 0)]
    df = spark.createDataFrame(rows, "t long, n long")
    out = df.select("t", "n",
                    rounded_ratio("t", "n", 3, "half_up").alias("up3"),
                    rounded_ratio("t", "n", 3, "half_even").alias("even3"),
                    rounded_ratio("t", "n", 0, "half_even").alias("even0"),
                    rounded_ratio("t", "n", 3, "half_up", divisor=1000).alias("thousands")).collect()
    for r in out:
        assert r["up3"] == exact(r["t"], r["n"], 3, ROUND_HALF_UP)
        assert r["even3"] == exact(r["t"], r["n"], 3, ROUND_HALF_EVEN)
        assert r["even0"] == exact(r["t"], r["n"], 0, ROUND_HALF_EVEN)
        want = exact(r["t"], r["n"] * 1000, 3, ROUND_HALF_UP) if r["n"] else None
        assert r["thousands"] == want


def test_money_format(spark):
    df = spark.createDataFrame([(1050650000,), (500,), (0,), (None,)], "v long")
    assert [r[0] for r in df.select(money("v")).collect()] == ["1,050,650,000", "500", "0", None]


def test_position_codes(spark):
    df = spark.createDataFrame([("A ,B,",), ("ST, LW",), ("LW,ST",), (None,), ("st,  lw\tx",)], "p string")
    got = df.select(position_codes("p").alias("c"), distinct_codes("p").alias("d")).collect()
    assert [r["c"] for r in got] == [["A ", "B", ""], ["ST", "LW"], ["LW", "ST"], None, ["st", "lw\tx"]]
    assert [r["d"] for r in got] == [["", "A ", "B"], ["LW", "ST"], ["LW", "ST"], None, ["lw\tx", "st"]]


def test_codes_of_collected_strings(spark):
    df = spark.createDataFrame([(["ST, LW", "LW,ST", "CB ,RB"],), ([],)], "s array<string>")
    got = [r[0] for r in df.select(codes_of_strings("s")).collect()]
    assert got == [["CB ", "LW", "RB", "ST"], []]
