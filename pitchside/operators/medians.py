"""Exact medians of groups of any size."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitchside.operators.ranking import full_rank
from pitchside.sources.workspace import stored

#: A quantile summary is off by at most one row in this many; the range around the middle is four times as wide.
ACCURACY = 10_000


def exact_medians(rows: DataFrame, group: str, value: str) -> DataFrame:
    """Per group: ``rows`` and the exact ``median`` of a double column; neither column may be null.

    A quantile summary first gives a narrow range of values around each group's middle, and a second pass
    counts the rows below and in it. Only rows in the range, about one in a thousand of a large group, are
    then ranked, in as many tasks as they need. Should a range miss the middle, all rows of that group are ranked.
    """
    rows = rows.select(group, value)
    margin = 4 / ACCURACY
    middle = F.percentile_approx(value, [0.5 - margin, 0.5 + margin], ACCURACY)
    ranges = stored(rows.groupBy(group).agg(F.count(F.lit(1)).alias("n"), middle.alias("m"))
                    .select(group, "n", F.col("m")[0].alias("low"), F.col("m")[1].alias("high")), "median-ranges")
    # The middle rows, counted from 1: the same one twice if the number of rows is odd.
    first, second = F.floor((F.col("n") + 1) / 2), F.floor(F.col("n") / 2) + 1
    counted = rows.join(ranges, group).groupBy(group, "n", "low", "high").agg(
        F.count_if(F.col(value) < F.col("low")).alias("below"), F.count_if(F.col(value) <= F.col("high")).alias("upto"))
    holds = (F.col("below") < first) & (second <= F.col("upto"))
    places = stored(counted.select(
        group, "n", F.when(holds, F.col("low")).alias("low"), F.col("high"),
        *[(place - F.when(holds, F.col("below")).otherwise(0)).alias(name) for place, name in ((first, "first"), (second, "second"))]),
        "median-places")
    near = rows.join(places.select(group, "low", "high"), group).where(
        F.col("low").isNull() | F.col(value).between(F.col("low"), F.col("high")))
    ranked = full_rank(near.select(group, value), [F.col(value).asc()], partition=(group,), rank_col="place")
    return (ranked.join(places.select(group, "n", "first", "second"), group)
            .where((F.col("place") == F.col("first")) | (F.col("place") == F.col("second")))
            .groupBy(group, F.col("n").alias("rows")).agg(F.avg(value).alias("median")))
