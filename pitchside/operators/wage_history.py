"""How leagues' headcounts and wage bills develop day by day while the change feed alters the roster.

Every change of the roster becomes an event: a player's record adds to its league on the day
it starts to hold and is taken off again on the day that another one replaces it. Running
sums of a league's events give each day's figures, so no day's roster is ever built.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pitchside.operators.changes import change_order, utc_day


def _event(day: Column | str, sign: int, rows: Column | None = None, wages: Column | None = None,
           known: Column | None = None) -> Column:
    day = F.col(day) if isinstance(day, str) else day
    rows = F.lit(1) if rows is None else rows
    wages = F.coalesce("wage_eur", F.lit(0)) if wages is None else wages
    known = F.col("wage_eur").isNotNull().cast("long") if known is None else known
    return F.struct(day.alias("day"), (sign * rows).cast("long").alias("rows"), (sign * wages).cast("long").alias("wages"),
                    (sign * known).cast("long").alias("known"))


def _summed(events: DataFrame) -> DataFrame:
    return events.groupBy("league_id", "day").agg(*[F.sum(c).alias(c) for c in ("rows", "wages", "known")])


def league_wage_timeline(players: DataFrame, updates: DataFrame) -> DataFrame:
    """Per UTC day of the feed and league: ``players`` and ``wage_bill_eur`` of the roster at the end of the day.

    Days run from the first to the last ``updated_at``, those without changes included; when a
    change arrived does not matter. The bill is null if no wage is known. Leagues without
    players on a day have no row for it, and an empty feed gives no rows. The last day agrees with
    :func:`~pitchside.operators.changes.merge_roster`.
    """
    first, last = updates.select(utc_day("updated_at").alias("day")).agg(F.min("day"), F.max("day")).first()
    start, end = (F.lit(day).cast("date") for day in (first, last))

    # The state of a player after each day with changes: at most one row per player and day.
    record = F.struct("op", "league_id", "wage_eur")
    states = (updates.groupBy("player_id", utc_day("updated_at").alias("day"))
              .agg(F.max_by(record, change_order()).alias("state")).select("player_id", "day", "state.*"))
    of_player = Window.partitionBy("player_id").orderBy("day")
    states = states.withColumn("until", F.lead("day").over(of_player))
    held = states.where("op = 'upsert' AND league_id IS NOT NULL")
    from_feed = held.select("league_id", F.explode(F.array(_event("day", 1), _event("until", -1))).alias("e"))

    # Snapshot rows hold until their player's first change.
    changed = updates.groupBy("player_id").agg(F.min(utc_day("updated_at")).alias("until"))
    snapshot = (players.where("league_id IS NOT NULL").select("player_id", "league_id", "wage_eur")
                .join(changed, "player_id", "left").groupBy("league_id", "until")
                .agg(F.count(F.lit(1)).alias("n"), F.coalesce(F.sum("wage_eur"), F.lit(0)).alias("sum"),
                     F.count("wage_eur").alias("known")))
    sums = F.col("n"), F.col("sum"), F.col("known")
    from_snapshot = snapshot.select("league_id", F.explode(F.array(
        _event(start, 1, *sums), _event("until", -1, *sums))).alias("e"))

    events = _summed(from_feed.unionByName(from_snapshot).select("league_id", "e.*").where("day IS NOT NULL"))
    # A league has at most one row per day here, whatever its size.
    of_league = Window.partitionBy("league_id").orderBy("day")
    running = events.select("league_id", "day", F.lead("day").over(of_league).alias("next"),
                            *[F.sum(c).over(of_league).alias(c) for c in ("rows", "wages", "known")])
    days = F.explode(F.sequence("day", F.coalesce(F.date_sub("next", 1), end)))
    return running.where("rows > 0").select(
        days.alias("day"), "league_id", F.col("rows").alias("players"),
        F.when(F.col("known") > 0, F.col("wages")).alias("wage_bill_eur"))


def club_wage_bridge(opening: DataFrame, closing: DataFrame) -> DataFrame:
    """What took every club's wage bill from one roster to another: arrivals, departures and pay changes.

    Equal rows of a player count once in each roster. A player with rows at the club in both has a pay change,
    in one only an arrival or a departure; rows without ``player_id`` count in the bills alone.
    Missing wages count as 0. ``closing = opening + arrivals - departures + pay_changes``, but for those rows.
    """
    def wages(roster: DataFrame, name: str) -> DataFrame:
        # Dealt by player first: a scanning task would hold all distinct rows of its file.
        known = roster.where("player_id IS NOT NULL").repartition("player_id").distinct()
        rows = known.unionByName(roster.where("player_id IS NULL")).where("club_team_id IS NOT NULL")
        return rows.groupBy("club_team_id", "player_id").agg(
            F.coalesce(F.sum("wage_eur"), F.lit(0)).alias(name)).withColumn(f"in_{name}", F.lit(True))

    before, after = wages(opening, "before"), wages(closing, "after")
    stays = F.col("in_before").isNotNull() & F.col("in_after").isNotNull()
    both = before.unionByName(after, allowMissingColumns=True).groupBy("club_team_id", "player_id").agg(
        *[F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in ("before", "after")],
        *[F.max(c).alias(c) for c in ("in_before", "in_after")])
    known = F.col("player_id").isNotNull()

    def total(value: Column, when: Column | None = None) -> Column:
        return F.coalesce(F.sum(value if when is None else F.when(when, value)), F.lit(0)).cast("long")
    return both.groupBy("club_team_id").agg(
        total(F.col("before")).alias("opening_bill_eur"),
        total(F.col("after"), known & F.col("in_before").isNull()).alias("arrivals_eur"),
        total(F.col("before"), known & F.col("in_after").isNull()).alias("departures_eur"),
        total(F.col("after") - F.col("before"), known & stays).alias("pay_changes_eur"),
        total(F.col("after")).alias("closing_bill_eur"))
