"""Jobs on how wages develop and compare, each with the SQL that states its result."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pitchside.operators import replacements, wage_history
from pitchside.operators.changes import ROSTER_COLUMNS, merge_roster
from pitchside.plans.feed import LATEST_CTE, ROSTER_COLUMNS_SQL
from pitchside.sources.tables import table
from pitchside.sources.workspace import stored

LEAGUE_WAGE_TIMELINE_SQL = """
WITH d AS (SELECT DISTINCT * REPLACE (CAST(timezone('UTC', updated_at) AS DATE) AS updated_at), updated_at AS changed FROM player_updates),
days AS (SELECT CAST(unnest(generate_series(min(updated_at), max(updated_at), INTERVAL 1 DAY)) AS DATE) AS day FROM d),
latest AS (
  SELECT day, player_id, arg_max({'op': op, 'league_id': league_id, 'wage_eur': wage_eur}, {'a': changed, 'b': update_id}) AS s
  FROM days JOIN d ON d.updated_at <= days.day GROUP BY 1, 2),
roster AS (
  SELECT day, league_id, wage_eur FROM days, players p
  WHERE NOT EXISTS (SELECT 1 FROM latest l WHERE l.day = days.day AND l.player_id = p.player_id)
  UNION ALL SELECT day, s.league_id, s.wage_eur FROM latest WHERE s.op = 'upsert')
SELECT day, league_id, count(*) AS players, CAST(sum(wage_eur) AS BIGINT) AS wage_bill_eur
FROM roster WHERE league_id IS NOT NULL GROUP BY 1, 2"""

CLUB_WAGE_BRIDGE_SQL = f"""
WITH {LATEST_CTE},
merged AS (
  SELECT {ROSTER_COLUMNS_SQL} FROM players p
  WHERE p.player_id IS NULL OR p.player_id NOT IN (SELECT player_id FROM latest)
  UNION ALL SELECT {ROSTER_COLUMNS_SQL} FROM latest WHERE op = 'upsert'),
o AS (SELECT DISTINCT {ROSTER_COLUMNS_SQL} FROM players WHERE player_id IS NOT NULL
  UNION ALL SELECT {ROSTER_COLUMNS_SQL} FROM players WHERE player_id IS NULL),
c AS (SELECT DISTINCT * FROM merged WHERE player_id IS NOT NULL UNION ALL SELECT * FROM merged WHERE player_id IS NULL),
clubs AS (SELECT club_team_id FROM o UNION SELECT club_team_id FROM c)
SELECT k.club_team_id,
  CAST((SELECT coalesce(sum(wage_eur), 0) FROM o WHERE o.club_team_id = k.club_team_id) AS BIGINT) AS opening_bill_eur,
  CAST((SELECT coalesce(sum(wage_eur), 0) FROM c WHERE c.club_team_id = k.club_team_id AND player_id IS NOT NULL
    AND (club_team_id, player_id) NOT IN (SELECT (club_team_id, player_id) FROM o WHERE player_id IS NOT NULL AND club_team_id IS NOT NULL)) AS BIGINT) AS arrivals_eur,
  CAST((SELECT coalesce(sum(wage_eur), 0) FROM o WHERE o.club_team_id = k.club_team_id AND player_id IS NOT NULL
    AND (club_team_id, player_id) NOT IN (SELECT (club_team_id, player_id) FROM c WHERE player_id IS NOT NULL AND club_team_id IS NOT NULL)) AS BIGINT) AS departures_eur,
  CAST((SELECT coalesce(sum(wage_eur), 0) FROM c WHERE c.club_team_id = k.club_team_id AND player_id IS NOT NULL
    AND (club_team_id, player_id) IN (SELECT (club_team_id, player_id) FROM o WHERE player_id IS NOT NULL AND club_team_id IS NOT NULL))
  - (SELECT coalesce(sum(wage_eur), 0) FROM o WHERE o.club_team_id = k.club_team_id AND player_id IS NOT NULL
    AND (club_team_id, player_id) IN (SELECT (club_team_id, player_id) FROM c WHERE player_id IS NOT NULL AND club_team_id IS NOT NULL)) AS BIGINT) AS pay_changes_eur,
  CAST((SELECT coalesce(sum(wage_eur), 0) FROM c WHERE c.club_team_id = k.club_team_id) AS BIGINT) AS closing_bill_eur
FROM clubs k WHERE k.club_team_id IS NOT NULL"""

CHEAPER_REPLACEMENTS_SQL = """
WITH r AS (
  SELECT DISTINCT player_id, upper(trim(split_part(player_positions, ',', 1), ' ')) AS position, overall, age, wage_eur
  FROM players WHERE player_id IS NOT NULL AND player_positions IS NOT NULL AND overall IS NOT NULL
    AND age IS NOT NULL AND wage_eur IS NOT NULL)
SELECT a.player_id, a.position, a.overall, a.age, a.wage_eur, min({'w': b.wage_eur, 'i': b.player_id}).i AS replacement_id,
  min(b.wage_eur) AS replacement_wage_eur
FROM r a LEFT JOIN r b ON b.position = a.position AND b.overall >= a.overall AND b.age <= a.age
  AND b.wage_eur < a.wage_eur AND b.player_id <> a.player_id
GROUP BY ALL"""


def league_wage_timeline(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Headcount and wage bill of every league on every day of the change feed."""
    return wage_history.league_wage_timeline(table(spark, tables_dir, "players"), table(spark, tables_dir, "player_updates"))


def club_wage_bridge(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What took every club's wage bill from the snapshot to the roster with the feed applied."""
    players = table(spark, tables_dir, "players").select(*ROSTER_COLUMNS)
    closing = stored(merge_roster(players, table(spark, tables_dir, "player_updates")), "closing-roster")
    return wage_history.club_wage_bridge(players, closing)


def cheaper_replacements(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The lowest-paid replacement of every player: same main position, as good, no older."""
    return replacements.cheaper_replacements(table(spark, tables_dir, "players"))
