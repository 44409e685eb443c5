"""Applying the player change feed: dedup, latest change, merge and history.

The feed holds ``upsert`` (a full new record) and ``delete`` rows; a
redelivered row is an exact copy of an earlier one, with the same
update_id. A player's *latest* change is the one with the greatest
(updated_at, update_id), whatever order rows arrived in.

The latest change per player is a ``max_by`` aggregate, not a window: it is
computed partially in every map task, so a player with very many changes
sends one row per task to the shuffle instead of all of its history, and
redelivered copies fold away for free.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pitchside.operators.ranking import full_rank
from pitchside.schemas import UPDATE_VALUE_COLUMNS
from pitchside.sources.workspace import stored

ROSTER_COLUMNS = ["player_id", *UPDATE_VALUE_COLUMNS]


def change_order() -> Column:
    """The key that orders a player's changes: (updated_at, update_id)."""
    return F.struct(F.col("updated_at"), F.col("update_id"))


def dedup_updates(updates: DataFrame) -> DataFrame:
    """One row per update_id; copies of a redelivered row are identical."""
    return updates.dropDuplicates(["update_id"])


def latest_changes(updates: DataFrame) -> DataFrame:
    """Each player's latest change: player_id, op, updated_at, update_id, values."""
    record = F.struct(*[F.col(c) for c in ["op", "updated_at", "update_id", *UPDATE_VALUE_COLUMNS]])
    return (updates.groupBy("player_id")
            .agg(F.max_by(record, change_order()).alias("latest"))
            .select("player_id", "latest.*"))


def merge_roster(players: DataFrame, updates: DataFrame) -> DataFrame:
    """Apply the feed to a roster snapshot (roster columns only).

    Rows of players without any change (or with a null id) are kept as they
    are, repeats included; a player whose latest change is an upsert gets
    exactly one row with its values; a deleted player has none. Applying the
    same feed twice gives the same roster.
    """
    # Written once, since both halves of the result need it.
    latest = stored(latest_changes(updates), "latest-changes")
    roster = players.select(*ROSTER_COLUMNS)
    # Rows without an id match no change; kept out of the join, they do not meet in one task.
    untouched = (roster.where(F.col("player_id").isNotNull())
                 .join(latest.select("player_id"), "player_id", "left_anti")
                 .unionByName(roster.where(F.col("player_id").isNull())))
    upserted = latest.where(F.col("op") == "upsert").select(*ROSTER_COLUMNS)
    return untouched.unionByName(upserted)


def update_history(updates: DataFrame) -> DataFrame:
    """Validity interval and place of every distinct change of each player.

    ``seq`` is the 1-based place in (updated_at, update_id) order,
    ``valid_to`` the updated_at of the next change (null for the last). The
    numbering uses :func:`full_rank`, so a player with a huge history is
    spread over many tasks; the next change comes from the same numbering
    pass (``next_of``), without joining the history to itself.
    """
    distinct = dedup_updates(updates).select("update_id", "player_id", "op", "updated_at")
    numbered = full_rank(distinct, [F.col("updated_at").asc(), F.col("update_id").asc()],
                         partition=("player_id",), rank_col="seq", next_of=("updated_at",))
    return numbered.select("update_id", "player_id", "op", "seq",
                           F.col("updated_at").alias("valid_from"),
                           F.col("next_updated_at").alias("valid_to"))


def transfer_moves(players: DataFrame, updates: DataFrame) -> DataFrame:
    """Players whose latest change puts them at a club not in their snapshot rows."""
    snapshot = (players.where(F.col("player_id").isNotNull())
                .groupBy("player_id")
                .agg(F.array_sort(F.collect_set("club_team_id")).alias("from_club_ids")))
    latest = latest_changes(updates).where(
        (F.col("op") == "upsert") & F.col("club_team_id").isNotNull())
    return (latest.join(snapshot, "player_id", "inner")
            .where(~F.array_contains("from_club_ids", F.col("club_team_id")))
            .select("player_id", "from_club_ids",
                    F.col("club_team_id").alias("to_club_team_id"),
                    F.col("league_id").alias("to_league_id"),
                    F.col("updated_at").alias("moved_at")))


def delay_micros() -> Column:
    return F.unix_micros("ingested_at") - F.unix_micros("updated_at")


def utc_day(time: str) -> Column:
    """The UTC date of a timestamp, whatever the session's time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(time) / 86_400_000_000).cast("int"))


def late_update_summary(updates: DataFrame, late_after_seconds: int = 3600) -> DataFrame:
    """Per UTC arrival day: distinct changes, those later than the limit, max delay.

    Deduplication is folded into the first aggregate (day, update_id): copies
    share both values, so no separate distinct shuffle is needed.
    """
    per_update = (updates.groupBy(utc_day("ingested_at").alias("day"), "update_id")
                  .agg(F.max(delay_micros()).alias("delay")))
    return (per_update.groupBy("day")
            .agg(F.count(F.lit(1)).alias("updates"),
                 F.count_if(F.col("delay") > late_after_seconds * 1_000_000).alias("late_updates"),
                 F.floor(F.max("delay") / 1_000_000).cast("bigint").alias("max_delay_seconds")))


def hourly_change_counts(updates: DataFrame, window: str = "1 hour") -> DataFrame:
    """Distinct changes per event-time window and op (batch form of the stream)."""
    per_update = updates.select(F.window("updated_at", window).alias("w"), "op", "update_id").distinct()
    return (per_update.groupBy("w", "op").agg(F.count(F.lit(1)).alias("updates"))
            .select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
                    "op", "updates"))
