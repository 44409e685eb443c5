"""The lowest-paid player who is at least as good and no older, for every player.

A dominance search without comparing players in pairs: players collapse to
cells of position, rating and age, which tasks combine before the shuffle. A sweep by age and then
by falling rating carries the two lowest-paid players so far, with different ids, so
every cell knows the best of all cells that dominate it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

CELL = ["position", "overall", "age"]


def main_position() -> Column:
    """The first listed position code, in upper case and without spaces around it."""
    return F.upper(F.trim(F.substring_index("player_positions", ",", 1)))


def _two_lowest(offers: Column) -> Column:
    """The lowest (wage, player_id) of an array, and the lowest one of another player, if any."""
    # Arrays of one element name a value, so it is computed once per row and not once per use.
    def with_other(all_offers: Column) -> Column:
        return F.transform(F.array(F.array_min(all_offers)), lambda low: F.array_compact(F.array(
            low, F.array_min(F.filter(all_offers, lambda o: o["player_id"] != low["player_id"])))))[0]
    return F.transform(F.array(offers), with_other)[0]


def cheaper_replacements(players: DataFrame) -> DataFrame:
    """Every player record with the id and wage of its cheapest replacement.

    A replacement is another player of the same main position with at least the
    rating, at most the age and a lower wage; of equal wages the smallest id counts. Both values are null where
    there is none. Records that lack one of the five values are left out, and equal records count once.
    """
    records = players.select("player_id", main_position().alias("position"), "overall", "age", "wage_eur").dropna().distinct()
    offer = F.struct(F.col("wage_eur").alias("wage"), "player_id")

    # Two aggregates instead of a list, so a common cell is combined in every task.
    lowest = records.groupBy(*CELL).agg(F.min(offer).alias("first"))
    others = (records.join(lowest, CELL).where(F.col("player_id") != F.col("first.player_id"))
              .groupBy(*CELL).agg(F.min(offer).alias("second")))
    cells = lowest.join(others, CELL, "left").select(*CELL, F.filter(
        F.array("first", "second"), lambda o: o.isNotNull()).alias("offers"))

    # From here on the size depends on the number of distinct ratings and ages alone.
    def sweep(df: DataFrame, within: list[str], order: Column) -> DataFrame:
        so_far = Window.partitionBy(*within).orderBy(order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
        return df.withColumn("offers", _two_lowest(F.flatten(F.collect_list("offers").over(so_far))))

    by_age = sweep(cells, ["position", "overall"], F.col("age")).withColumn(
        "next_age", F.lead("age").over(Window.partitionBy("position", "overall").orderBy("age")))
    ages = cells.groupBy("position").agg(F.collect_set("age").alias("ages"))
    filled = by_age.join(ages, "position").select("position", "overall", "offers", F.explode(F.filter(
        "ages", lambda a: (a >= F.col("age")) & (F.col("next_age").isNull() | (a < F.col("next_age"))))).alias("age"))
    best = sweep(filled, ["position", "age"], F.col("overall").desc())

    found = F.get(F.filter("offers", lambda o: o["player_id"] != F.col("player_id")), F.lit(0))
    cheaper = F.when(found["wage"] < F.col("wage_eur"), found)
    return records.join(best, CELL).select("player_id", *CELL, "wage_eur", cheaper["player_id"].alias("replacement_id"),
                                           cheaper["wage"].alias("replacement_wage_eur"))
