"""Data-quality findings in the roster: repeated ids, renamed and namesake clubs.

Each finding is a two-step aggregate (first per value pair, then per key)
with partial aggregation, so a key with very many rows is pre-counted in
every map task; the collected lists hold distinct values only.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def duplicate_ids(players: DataFrame) -> DataFrame:
    """Player ids on two or more rows: row count and number of distinct versions.

    Versions compare every column, a null equal to a null (grouping
    semantics), so ``versions = 1`` means exact repeats only.
    """
    cols = players.columns
    versions = (players.where(F.col("player_id").isNotNull())
                .groupBy(*cols).agg(F.count(F.lit(1)).alias("copies")))
    return (versions.groupBy("player_id")
            .agg(F.sum("copies").alias("rows"), F.count(F.lit(1)).alias("versions"))
            .where(F.col("rows") >= 2))


def names_per_key(df: DataFrame, key: str, value: str, min_values: int = 2) -> DataFrame:
    """Keys with at least ``min_values`` distinct non-null values, sorted, and row counts."""
    per_pair = (df.where(F.col(key).isNotNull())
                .groupBy(key, value).agg(F.count(F.lit(1)).alias("n")))
    return (per_pair.groupBy(key)
            .agg(F.array_sort(F.collect_list(F.col(value))).alias("values"),
                 F.sum("n").alias("rows"))
            .withColumn("values", F.filter("values", lambda v: v.isNotNull()))
            .where(F.size("values") >= min_values))


def club_name_variants(players: DataFrame) -> DataFrame:
    """Club ids printed under more than one exact name."""
    return names_per_key(players, "club_team_id", "club_name").select(
        "club_team_id", F.col("values").alias("names"), "rows")


def shared_club_names(players: DataFrame) -> DataFrame:
    """Club names carried by more than one club id; these merge in club reports."""
    return names_per_key(players, "club_name", "club_team_id").select(
        "club_name", F.col("values").alias("club_ids"), "rows")


def league_name_collisions(leagues: DataFrame) -> DataFrame:
    """League names that several league ids share in the league table."""
    return names_per_key(leagues.select("league_name", F.col("league_id").cast("bigint")),
                         "league_name", "league_id").select(
        "league_name", F.col("values").alias("league_ids"))


def orphan_leagues(players: DataFrame, leagues: DataFrame) -> DataFrame:
    """League ids players use that the league table lacks, with row and club counts."""
    known = leagues.where(F.col("league_id").isNotNull()).select(
        F.col("league_id").cast("int").alias("league_id"))
    orphans = (players.where(F.col("league_id").isNotNull())
               .join(known, "league_id", "left_anti"))
    per_club = orphans.groupBy("league_id", "club_team_id").agg(F.count(F.lit(1)).alias("n"))
    return per_club.groupBy("league_id").agg(
        F.sum("n").alias("rows"), F.count("club_team_id").alias("clubs"))
