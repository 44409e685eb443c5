"""Wage levels across league tiers and playing positions, among eligible players.

These complement the leaderboards: instead of the best-paid single groups
they compare whole tiers (``league_level``) and position codes, with the
league's own wage level factored out for positions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitchside.functions.positions import position_codes
from pitchside.operators.eligibility import eligible_players
from pitchside.operators.stats import mean
from pitchside.plans.reports import with_league_lookup
from pitchside.plans.roster import ELIGIBLE_CTE
from pitchside.plans.sketches import QUANTILE_ACCURACY
from pitchside.sources.tables import table
from pitchside.sources.workspace import stored


def league_tier_wages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per league tier: leagues, players, mean wage and an approximate median wage.

    Eligible players whose league is in the league table, grouped by its
    ``league_level`` (a null tier is one group). ``median_wage`` is one of
    the tier's wages whose rank lies within 0.1% of the middle rank.
    """
    players = eligible_players(table(spark, tables_dir, "players"))
    named = with_league_lookup(players, table(spark, tables_dir, "leagues")).where(F.col("league_known"))
    return (named.groupBy("league_level")
            .agg(F.count_distinct("league_id").alias("leagues"),
                 F.count("player_id").alias("players"),
                 F.sum("wage_eur").alias("wage_total"), F.count("wage_eur").alias("wage_count"),
                 F.percentile_approx("wage_eur", 0.5, QUANTILE_ACCURACY).alias("median_wage"))
            .select("league_level", "leagues", "players",
                    mean("wage_total", "wage_count").alias("avg_wage_eur"), "median_wage"))


def position_wage_premium(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per position code: players listing it and their wage relative to their league.

    ``premium`` is the mean, over eligible rows with a wage that list the
    code, of wage / mean wage of the row's league; 1.0 means paid like the
    league average. A row listing a code twice counts once.
    """
    players = eligible_players(table(spark, tables_dir, "players"))
    # Written first, so Spark knows that one row per league is small and leaves the players where they are.
    league_means = stored(players.groupBy("league_id")
                          .agg(F.sum("wage_eur").alias("wage_total"), F.count("wage_eur").alias("wage_count"))
                          .select("league_id", mean("wage_total", "wage_count").alias("league_mean")), "league-means")
    rows = (players.where(F.col("wage_eur").isNotNull() & F.col("player_positions").isNotNull())
            .join(league_means, "league_id")
            .select("wage_eur", F.try_divide("wage_eur", "league_mean").alias("ratio"),
                    F.explode(F.array_distinct(position_codes("player_positions"))).alias("position")))
    return (rows.groupBy("position")
            .agg(F.count(F.lit(1)).alias("players"),
                 F.sum("wage_eur").alias("wage_total"),
                 F.avg("ratio").alias("premium"))
            .select("position", "players",
                    (F.col("wage_total") / F.col("players")).alias("avg_wage_eur"), "premium"))


POSITION_WAGE_PREMIUM_SQL = rf"""WITH {ELIGIBLE_CTE},
league_means AS (
  SELECT league_id, CAST(sum(wage_eur) AS DOUBLE) / nullif(count(wage_eur), 0) AS league_mean
  FROM ep GROUP BY league_id),
coded AS (
  SELECT ep.wage_eur, ep.wage_eur / m.league_mean AS ratio,
         unnest(list_distinct(regexp_split_to_array(ep.player_positions, ',\s*'))) AS position
  FROM ep JOIN league_means m ON ep.league_id = m.league_id
  WHERE ep.wage_eur IS NOT NULL AND ep.player_positions IS NOT NULL)
SELECT position, count(*) AS players, CAST(sum(wage_eur) AS DOUBLE) / count(*) AS avg_wage_eur,
       avg(ratio) AS premium
FROM coded GROUP BY position"""


def reputation_wage_ladder(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per international reputation level among eligible players: headcount, mean wage and value.

    A null level is a group of its own. ``players`` counts rows with a player
    id; the means skip missing wages and values.
    """
    players = eligible_players(table(spark, tables_dir, "players"))
    return (players.groupBy("international_reputation")
            .agg(F.count("player_id").alias("players"),
                 F.sum("wage_eur").alias("wage_total"), F.count("wage_eur").alias("wage_count"),
                 F.sum("value_eur").alias("value_total"), F.count("value_eur").alias("value_count"))
            .select("international_reputation", "players",
                    mean("wage_total", "wage_count").alias("avg_wage_eur"),
                    mean("value_total", "value_count").alias("avg_value_eur")))


REPUTATION_WAGE_LADDER_SQL = f"""WITH {ELIGIBLE_CTE}
SELECT international_reputation, count(player_id) AS players,
       CAST(sum(wage_eur) AS DOUBLE) / nullif(count(wage_eur), 0) AS avg_wage_eur,
       CAST(sum(value_eur) AS DOUBLE) / nullif(count(value_eur), 0) AS avg_value_eur
FROM ep GROUP BY international_reputation"""
