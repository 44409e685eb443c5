"""Which leagues are big enough to report on, and which player rows they keep.

A club is a (league_id, club_team_id) pair; it is *full* when it has at least
``min_players`` players, and a league is *eligible* when it has at least
``min_clubs`` full clubs. Two counting rules exist:

* ``ids`` (the default): a club needs both ids, and its size counts rows with a
  non-null player_id.
* ``rows``: a null club_team_id forms one club per league, and size counts
  every row.

Plan shape: the club counts are a partial + final hash aggregate over three
columns, so each map task ships one row per club it saw, never one row per
player; a hot league costs nothing extra there. The eligible league ids are
then written to the shared work folder and applied with a join. Spark knows the
size of the written list when it plans, so it broadcasts the list and leaves the player
rows where they are; only a list over the broadcast threshold is shuffle-joined.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pitchside.sources.workspace import stored

MIN_PLAYERS = 11
MIN_CLUBS = 10
COUNT_RULES = ("ids", "rows")


def _player_count(rule: str) -> Column:
    if rule not in COUNT_RULES:
        raise ValueError(f"unknown count rule {rule!r}")
    return F.count("player_id") if rule == "ids" else F.count(F.lit(1))


def squad_sizes(players: DataFrame) -> DataFrame:
    """Players per (league_id, club_team_id) as ``total_players``.

    Every pair present is a row, nulls included, so free agents form the pair
    (null, null); rows with a null player_id count zero.
    """
    return players.groupBy("league_id", "club_team_id").agg(
        F.count("player_id").alias("total_players")
    )


def full_squads(players: DataFrame, min_players: int = MIN_PLAYERS) -> DataFrame:
    """The pairs of :func:`squad_sizes` with at least ``min_players``."""
    return squad_sizes(players).where(F.col("total_players") >= min_players)


def league_sizes(players: DataFrame, min_players: int = MIN_PLAYERS) -> DataFrame:
    """Full clubs per league as ``total_clubs``; a null club id is not counted."""
    return full_squads(players, min_players).groupBy("league_id").agg(
        F.count("club_team_id").alias("total_clubs")
    )


def club_sizes(players: DataFrame, rule: str = "ids") -> DataFrame:
    """Size of every club under a counting rule, for leagues with an id."""
    clubs = players.where(F.col("league_id").isNotNull())
    if rule == "ids":
        clubs = clubs.where(F.col("club_team_id").isNotNull())
    return clubs.groupBy("league_id", "club_team_id").agg(_player_count(rule).alias("total_players"))


def eligible_league_sizes(players: DataFrame, min_players: int = MIN_PLAYERS,
                          min_clubs: int = MIN_CLUBS, rule: str = "ids") -> DataFrame:
    """(league_id, total_clubs) of the eligible leagues."""
    full = club_sizes(players, rule).where(F.col("total_players") >= min_players)
    return (full.groupBy("league_id")
            .agg(F.count(F.lit(1)).alias("total_clubs"))
            .where(F.col("total_clubs") >= min_clubs))


def eligible_players(players: DataFrame, min_players: int = MIN_PLAYERS,
                     min_clubs: int = MIN_CLUBS, rule: str = "ids") -> DataFrame:
    """Every row of an eligible league, unchanged and as often as it occurs.

    Small clubs and rows without a club or player id stay: the thresholds
    only decide which leagues qualify. Null league ids never qualify.
    """
    ids = stored(eligible_league_sizes(players, min_players, min_clubs, rule).select("league_id"), "eligible-leagues")
    return players.join(ids, "league_id", "left_semi").select(*players.columns)


def with_league_size(players: DataFrame, min_players: int = MIN_PLAYERS,
                     min_clubs: int = MIN_CLUBS) -> DataFrame:
    """Eligible rows with their league's ``total_clubs`` attached (inner join)."""
    sizes = stored(eligible_league_sizes(players, min_players, min_clubs), "eligible-leagues")
    return players.join(sizes, "league_id", "inner").select(*players.columns, "total_clubs")


def keep_leagues(players: DataFrame, league_ids: list[int]) -> DataFrame:
    """Rows whose league_id is in a given list; a null id never matches.

    The list is a literal the caller passes, so it is checked with ``isin``
    inside the scan stage (and pushed to the Parquet reader as an In filter).
    """
    ids = sorted({int(i) for i in league_ids})
    return players.where(F.col("league_id").isin(ids))


def threshold_sweep(players: DataFrame, squad_thresholds: list[int],
                    club_thresholds: list[int]) -> DataFrame:
    """Eligible league and row counts for every pair of thresholds.

    One pass sizes every club once. Each club then emits the squad
    thresholds it reaches (a generator over the short threshold list, not a
    join), each league the club thresholds it reaches, and the per-league row
    counts are summed per pair. The work is one scan plus aggregates over
    clubs and leagues, whatever the number of threshold pairs.
    """
    spark = players.sparkSession
    squads = sorted({int(p) for p in squad_thresholds})
    clubs_needed = sorted({int(c) for c in club_thresholds})
    sizes = club_sizes(players, "ids")
    full = (sizes.select("league_id", F.explode(F.filter(
                F.array(*[F.lit(p) for p in squads]),
                lambda t: t <= F.col("total_players"))).alias("min_players"))
            .groupBy("min_players", "league_id")
            .agg(F.count(F.lit(1)).alias("full_clubs")))
    passing = full.select("league_id", "min_players", F.explode(F.filter(
        F.array(*[F.lit(c) for c in clubs_needed]),
        lambda t: t <= F.col("full_clubs"))).alias("min_clubs"))
    rows_per_league = (players.where(F.col("league_id").isNotNull())
                       .groupBy("league_id").agg(F.count(F.lit(1)).alias("league_rows")))
    per_pair = (passing.join(rows_per_league, "league_id")
                .groupBy("min_players", "min_clubs")
                .agg(F.count(F.lit(1)).alias("eligible_leagues"),
                     F.sum("league_rows").alias("eligible_rows")))
    grid = spark.createDataFrame(
        [(p, c) for p in squads for c in clubs_needed], "min_players int, min_clubs int")
    return (grid.join(per_pair, ["min_players", "min_clubs"], "left")
            .select("min_players", "min_clubs",
                    F.coalesce("eligible_leagues", F.lit(0)).cast("bigint").alias("eligible_leagues"),
                    F.coalesce("eligible_rows", F.lit(0)).cast("bigint").alias("eligible_rows")))
