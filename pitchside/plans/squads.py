"""Squad make-up of eligible players: ages, pay concentration, nationalities, position builds.

Every job aggregates the eligible player rows by a small key (club,
nationality and league, or position code) with partial aggregation, so a hot
league, nationality or position ships one row per key from each map task,
never one row per player.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitchside.functions.positions import position_codes
from pitchside.operators.eligibility import MIN_PLAYERS, eligible_players
from pitchside.operators.ranking import top_k
from pitchside.plans.roster import ELIGIBLE_CTE
from pitchside.sources.tables import table

# Players younger than this are counted as young, older than the second as senior.
YOUNG_BELOW_AGE = 21
SENIOR_ABOVE_AGE = 30


def squad_age_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per full club of an eligible league: mean age and the shares of young and senior players.

    A club is a (league_id, club_team_id) pair with a club id and at least 11
    players with a player id. ``players`` counts those rows; the age measures
    use the rows with an age, and the shares are null when no row has one.
    """
    players = eligible_players(table(spark, tables_dir, "players"))
    aged = F.col("age").isNotNull()
    return (players.where(F.col("club_team_id").isNotNull())
            .groupBy("league_id", "club_team_id")
            .agg(F.count("player_id").alias("players"),
                 F.count("age").alias("aged"),
                 F.avg("age").alias("avg_age"),
                 F.count_if(aged & (F.col("age") < YOUNG_BELOW_AGE)).alias("young"),
                 F.count_if(aged & (F.col("age") > SENIOR_ABOVE_AGE)).alias("senior"))
            .where(F.col("players") >= MIN_PLAYERS)
            .select("league_id", "club_team_id", "players", "avg_age",
                    F.try_divide("young", "aged").alias("share_under_21"),
                    F.try_divide("senior", "aged").alias("share_over_30")))


SQUAD_AGE_PROFILE_SQL = f"""WITH {ELIGIBLE_CTE}
SELECT league_id, club_team_id, count(player_id) AS players, avg(age) AS avg_age,
       count(*) FILTER (WHERE age < 21) / nullif(count(age), 0) AS share_under_21,
       count(*) FILTER (WHERE age > 30) / nullif(count(age), 0) AS share_over_30
FROM ep WHERE club_team_id IS NOT NULL
GROUP BY league_id, club_team_id HAVING count(player_id) >= 11"""


def nationality_league_spread(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per nationality as printed: eligible players, the leagues and clubs they play in, and concentration.

    Rows with a player id in eligible leagues count; a null nationality is a
    group of its own. ``clubs`` counts distinct (league_id, club_team_id)
    pairs with a club id. ``top_league_id`` is the league holding most of the
    nationality's players (the smallest id on a tie) and ``top_league_share``
    its share of them.
    """
    players = eligible_players(table(spark, tables_dir, "players")).where(F.col("player_id").isNotNull())
    per_league = (players.groupBy("nationality_name", "league_id")
                  .agg(F.count(F.lit(1)).alias("n"),
                       F.count_distinct("club_team_id").alias("clubs")))
    # Largest count first, then the smallest league id: the max of (n, -league_id).
    top = F.max(F.struct(F.col("n"), (-F.col("league_id")).alias("neg_league")))
    return (per_league.groupBy("nationality_name")
            .agg(F.sum("n").alias("players"),
                 F.count(F.lit(1)).alias("leagues"),
                 F.sum("clubs").alias("clubs"),
                 top.alias("top"))
            .select("nationality_name", "players", "leagues", "clubs",
                    (-F.col("top.neg_league")).alias("top_league_id"),
                    (F.col("top.n") / F.col("players")).alias("top_league_share")))


NATIONALITY_LEAGUE_SPREAD_SQL = f"""WITH {ELIGIBLE_CTE},
per_league AS (
  SELECT nationality_name, league_id, count(*) AS n, count(DISTINCT club_team_id) AS clubs
  FROM ep WHERE player_id IS NOT NULL GROUP BY nationality_name, league_id),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY nationality_name ORDER BY n DESC, league_id) AS r
  FROM per_league)
SELECT nationality_name, CAST(sum(n) AS BIGINT) AS players, count(*) AS leagues,
       CAST(sum(clubs) AS BIGINT) AS clubs,
       max(league_id) FILTER (WHERE r = 1) AS top_league_id,
       max(n) FILTER (WHERE r = 1) / sum(n) AS top_league_share
FROM ranked GROUP BY nationality_name"""


def position_body_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per position code among eligible players: mean height and weight, and the left-footed share.

    A row listing a code twice counts once for it. Means skip missing
    measures; ``left_footed_share`` is over rows with a preferred foot and is
    null when none has one.
    """
    players = eligible_players(table(spark, tables_dir, "players"))
    rows = (players.where(F.col("player_positions").isNotNull())
            .select("height_cm", "weight_kg", "preferred_foot",
                    F.explode(F.array_distinct(position_codes("player_positions"))).alias("position")))
    return (rows.groupBy("position")
            .agg(F.count(F.lit(1)).alias("players"),
                 F.avg("height_cm").alias("avg_height_cm"),
                 F.avg("weight_kg").alias("avg_weight_kg"),
                 F.count_if(F.col("preferred_foot") == "Left").alias("left"),
                 F.count("preferred_foot").alias("footed"))
            .select("position", "players", "avg_height_cm", "avg_weight_kg",
                    F.try_divide("left", "footed").alias("left_footed_share")))


POSITION_BODY_PROFILE_SQL = rf"""WITH {ELIGIBLE_CTE},
coded AS (
  SELECT height_cm, weight_kg, preferred_foot,
         unnest(list_distinct(regexp_split_to_array(player_positions, ',\s*'))) AS position
  FROM ep WHERE player_positions IS NOT NULL)
SELECT position, count(*) AS players, avg(height_cm) AS avg_height_cm, avg(weight_kg) AS avg_weight_kg,
       count(*) FILTER (WHERE preferred_foot = 'Left') / nullif(count(preferred_foot), 0) AS left_footed_share
FROM coded GROUP BY position"""


# The best-paid players whose share of the club's wage bill is reported.
TOP_EARNERS = 3


def club_wage_concentration(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per full club of an eligible league: wage bill, the top three wages and their share of it.

    Clubs are as in :func:`squad_age_profile`. The bill and the top wages are
    over the club's rows with a wage; tied wages give the same sum whichever
    rows are taken. Clubs without any wage have null bill and share.

    The top wages come from a row-number filter per club, which Spark runs as
    a per-task group limit before the shuffle, so a club of any size ships
    at most three rows from each map task.
    """
    players = eligible_players(table(spark, tables_dir, "players")).where(F.col("club_team_id").isNotNull())
    clubs = (players.groupBy("league_id", "club_team_id")
             .agg(F.count("player_id").alias("players"), F.sum("wage_eur").alias("wage_bill_eur"))
             .where(F.col("players") >= MIN_PLAYERS))
    top = (top_k(players.where(F.col("wage_eur").isNotNull()).select("league_id", "club_team_id", "wage_eur"),
                 TOP_EARNERS, [F.desc("wage_eur")], partition=("league_id", "club_team_id"))
           .groupBy("league_id", "club_team_id").agg(F.sum("wage_eur").alias("top_wages_eur")))
    return (clubs.join(top, ["league_id", "club_team_id"], "left")
            .select("league_id", "club_team_id", "players", "wage_bill_eur", "top_wages_eur",
                    F.try_divide("top_wages_eur", "wage_bill_eur").alias("top_share")))


CLUB_WAGE_CONCENTRATION_SQL = f"""WITH {ELIGIBLE_CTE},
clubs AS (
  SELECT league_id, club_team_id, count(player_id) AS players, sum(wage_eur) AS bill
  FROM ep WHERE club_team_id IS NOT NULL
  GROUP BY league_id, club_team_id HAVING count(player_id) >= 11),
ranked AS (
  SELECT league_id, club_team_id, wage_eur,
         row_number() OVER (PARTITION BY league_id, club_team_id ORDER BY wage_eur DESC) AS r
  FROM ep WHERE club_team_id IS NOT NULL AND wage_eur IS NOT NULL),
top AS (SELECT league_id, club_team_id, sum(wage_eur) AS top_wages FROM ranked WHERE r <= 3
        GROUP BY league_id, club_team_id)
SELECT c.league_id, c.club_team_id, c.players, CAST(c.bill AS BIGINT) AS wage_bill_eur,
       CAST(t.top_wages AS BIGINT) AS top_wages_eur, t.top_wages / c.bill AS top_share
FROM clubs c LEFT JOIN top t ON c.league_id = t.league_id AND c.club_team_id = t.club_team_id"""
