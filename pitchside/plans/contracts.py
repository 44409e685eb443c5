"""Contracts and tenure: what each club stands to renew, and how settled its squad is."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitchside.sources.tables import table


def contract_expiry_exposure(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per club id and contract end year: players, total market value and weekly wage bill.

    Rows with a club id count; a missing end year is a group of its own.
    Headcount counts rows with a player id; totals skip missing values.
    """
    players = table(spark, tables_dir, "players").where(F.col("club_team_id").isNotNull())
    return (players.groupBy("club_team_id", "contract_valid_until")
            .agg(F.count("player_id").alias("players"),
                 F.sum("value_eur").alias("value_eur"),
                 F.sum("wage_eur").alias("wage_bill_eur")))


CONTRACT_EXPIRY_EXPOSURE_SQL = """
SELECT club_team_id, contract_valid_until, count(player_id) AS players,
       CAST(sum(value_eur) AS BIGINT) AS value_eur, CAST(sum(wage_eur) AS BIGINT) AS wage_bill_eur
FROM players WHERE club_team_id IS NOT NULL
GROUP BY club_team_id, contract_valid_until"""


# Players who joined within this many days of the as-of date count as new arrivals.
NEW_ARRIVAL_DAYS = 365


def club_tenure(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per club id: players with a join date, their mean days at the club, and new arrivals.

    The snapshot has no as-of date of its own, so the latest ``club_joined_date``
    in the table stands in for it; it is computed once as a scalar subquery.
    ``new_arrivals`` counts players who joined within 365 days of that date.
    """
    players = table(spark, tables_dir, "players")
    as_of = players.agg(F.max("club_joined_date")).scalar()
    days = F.datediff(as_of, F.col("club_joined_date"))
    return (players.where(F.col("club_team_id").isNotNull() & F.col("club_joined_date").isNotNull())
            .groupBy("club_team_id")
            .agg(F.count(F.lit(1)).alias("players"),
                 F.avg(days).alias("avg_days_at_club"),
                 F.count_if(days <= NEW_ARRIVAL_DAYS).alias("new_arrivals")))


CLUB_TENURE_SQL = """
WITH as_of AS (SELECT max(club_joined_date) AS d FROM players)
SELECT club_team_id, count(*) AS players,
       avg(date_diff('day', club_joined_date, (SELECT d FROM as_of))) AS avg_days_at_club,
       count(*) FILTER (WHERE date_diff('day', club_joined_date, (SELECT d FROM as_of)) <= 365) AS new_arrivals
FROM players WHERE club_team_id IS NOT NULL AND club_joined_date IS NOT NULL
GROUP BY club_team_id"""
