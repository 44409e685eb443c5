"""Batch jobs over the player change feed, each with SQL beside it that states its result.

The feed (``player_updates``) records upserts and deletes of players during
a transfer window. These jobs drop redelivered rows, merge the feed into the
roster snapshot, rebuild per-player validity intervals, list transfers and
measure how late changes arrive.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pitchside.operators import changes
from pitchside.plans import reports
from pitchside.plans.roster import report as report_sql
from pitchside.sources.sinks import read_result, write_result
from pitchside.sources.tables import table
from pitchside.sources.workspace import work_dir

ROSTER_FOLDER = "merged-roster"
REPORT_ROSTER_FOLDER = "merged-roster-for-report"

LATEST_CTE = """
d AS (SELECT DISTINCT * FROM player_updates),
latest AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY player_id
                                             ORDER BY updated_at DESC, update_id DESC) AS rn FROM d)
  WHERE rn = 1)"""

ROSTER_COLUMNS_SQL = ("player_id, player_positions, value_eur, wage_eur, age, league_id, "
                      "club_team_id, club_name, nationality_name")

UPDATE_DEDUP_SQL = "SELECT DISTINCT * FROM player_updates"

ROSTER_MERGE_SQL = f"""WITH {LATEST_CTE}
SELECT {ROSTER_COLUMNS_SQL} FROM players p
WHERE p.player_id IS NULL OR p.player_id NOT IN (SELECT player_id FROM latest)
UNION ALL
SELECT {ROSTER_COLUMNS_SQL} FROM latest WHERE op = 'upsert'"""

PLAYER_UPDATE_HISTORY_SQL = """
SELECT update_id, player_id, op,
  CAST(row_number() OVER w AS INTEGER) AS seq,
  updated_at AS valid_from, lead(updated_at) OVER w AS valid_to
FROM (SELECT DISTINCT update_id, player_id, op, updated_at FROM player_updates)
WINDOW w AS (PARTITION BY player_id ORDER BY updated_at, update_id)"""

TRANSFER_MOVES_SQL = f"""WITH {LATEST_CTE},
snap AS (
  SELECT player_id,
    coalesce(list_sort(list(DISTINCT club_team_id) FILTER (WHERE club_team_id IS NOT NULL)), []::BIGINT[])
      AS from_club_ids
  FROM players WHERE player_id IS NOT NULL GROUP BY player_id)
SELECT l.player_id, s.from_club_ids, l.club_team_id AS to_club_team_id, l.league_id AS to_league_id,
       l.updated_at AS moved_at
FROM latest l JOIN snap s ON s.player_id = l.player_id
WHERE l.op = 'upsert' AND l.club_team_id IS NOT NULL
  AND NOT list_contains(s.from_club_ids, l.club_team_id)"""

LATE_UPDATE_SUMMARY_SQL = """
SELECT CAST(timezone('UTC', ingested_at) AS DATE) AS day, count(*) AS updates,
  count(*) FILTER (WHERE epoch_us(ingested_at) - epoch_us(updated_at) > 3600000000) AS late_updates,
  CAST(floor(max(epoch_us(ingested_at) - epoch_us(updated_at)) / 1000000) AS BIGINT) AS max_delay_seconds
FROM (SELECT DISTINCT * FROM player_updates) GROUP BY 1"""

UPDATE_WINDOW_COUNTS_SQL = """
SELECT date_trunc('hour', timezone('UTC', updated_at)) AS window_start,
  date_trunc('hour', timezone('UTC', updated_at)) + INTERVAL 1 HOUR AS window_end,
  op, count(DISTINCT update_id) AS updates
FROM player_updates GROUP BY 1, 2, 3"""

MERGED_WAGE_REPORT_SQL = f"""WITH {LATEST_CTE},
merged AS (
  SELECT {ROSTER_COLUMNS_SQL} FROM players p
  WHERE p.player_id IS NULL OR p.player_id NOT IN (SELECT player_id FROM latest)
  UNION ALL
  SELECT {ROSTER_COLUMNS_SQL} FROM latest WHERE op = 'upsert'),""" + (
    report_sql("tokens").replace("FROM players", "FROM merged")[len("WITH"):])


def _updates(spark: SparkSession, tables_dir: str) -> DataFrame:
    return table(spark, tables_dir, "player_updates")


def update_dedup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The feed without redelivered copies: one row per update_id."""
    return changes.dedup_updates(_updates(spark, tables_dir))


def merged_roster(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The roster snapshot with the whole feed applied (not saved)."""
    return changes.merge_roster(table(spark, tables_dir, "players"), _updates(spark, tables_dir))


def roster_merge(spark: SparkSession, tables_dir: str, output_path: str | None = None) -> DataFrame:
    """Merge the feed into the roster and save it: in place of what ``output_path`` holds, else in a new folder."""
    path = output_path or work_dir(spark, ROSTER_FOLDER, fresh=True)
    write_result(merged_roster(spark, tables_dir), path)
    return read_result(spark, path)


def player_update_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-player validity intervals of the changes."""
    return changes.update_history(_updates(spark, tables_dir))


def transfer_moves(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Players whose latest change moves them to a club not in the snapshot."""
    return changes.transfer_moves(table(spark, tables_dir, "players"), _updates(spark, tables_dir))


def late_update_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per arrival day: distinct changes, late ones (over an hour) and the largest delay."""
    return changes.late_update_summary(_updates(spark, tables_dir))


def update_window_counts_batch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct changes per clock hour of event time and op, over the stored feed."""
    return changes.hourly_change_counts(_updates(spark, tables_dir))


def merged_wage_report(spark: SparkSession, tables_dir: str, roster_path: str | None = None) -> DataFrame:
    """The flagship report refreshed on the roster after the feed is merged in.

    The merged roster is written first and the report reads it back: the
    report uses the roster twice (league eligibility, then the groups), and
    reading a written table keeps the merge from being computed twice.
    """
    merged = roster_merge(spark, tables_dir, roster_path or work_dir(spark, REPORT_ROSTER_FOLDER, fresh=True))
    return reports.wage_report(merged, table(spark, tables_dir, "leagues"))
