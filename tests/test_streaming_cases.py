"""Streaming roster and league wages on a small made-up feed with awkward orderings."""

from __future__ import annotations

import datetime as dt

import pyarrow as pa
import pyarrow.parquet as pq

from pitchside.schemas import UPDATE_FIELDS
from pitchside.streaming import feed as streams

T0 = dt.datetime(2026, 7, 1, tzinfo=dt.timezone.utc)


def change(update_id, player, op, hours, arrived_hours, league=None, wage=None):
    values = dict(update_id=update_id, player_id=player, op=op,
                  updated_at=T0 + dt.timedelta(hours=hours),
                  ingested_at=T0 + dt.timedelta(hours=arrived_hours),
                  player_positions="ST" if op == "upsert" else None,
                  value_eur=1000 if op == "upsert" else None, wage_eur=wage, age=25 if op == "upsert" else None,
                  league_id=league, club_team_id=league * 10 if league else None,
                  club_name=f"C{league}" if league else None, nationality_name="N" if op == "upsert" else None)
    return values


# Made-up feed, one list per arriving file, in arrival order.
FILES = [
    [change(1, 1, "upsert", 0, 0, league=1, wage=100),
     change(2, 2, "upsert", 0, 0, league=1, wage=300),
     change(3, 3, "upsert", 0, 0, league=2, wage=None)],
    [change(4, 1, "upsert", 5, 5, league=2, wage=200),       # player 1 moves to league 2
     change(5, 2, "delete", 6, 6),                            # player 2 leaves
     change(6, 4, "upsert", 6, 6, league=2, wage=50)],
    [change(7, 1, "upsert", 3, 30, league=3, wage=999),       # late and older: must not win
     change(8, 2, "upsert", 7, 31, league=1, wage=400),       # player 2 comes back, arriving late
     change(4, 1, "upsert", 5, 5, league=2, wage=200)],       # redelivered copy of update 4
    [change(9, 4, "upsert", 6, 40, league=1, wage=70),        # same instant as update 6, larger id wins
     change(10, 3, "delete", 2, 41)],                          # older than nothing: player 3 is deleted
]


def write_feed(folder):
    schema = pa.schema([(n, pa.timestamp("us", tz="UTC") if t.simpleString() == "timestamp"
                         else pa.int64() if t.simpleString() == "bigint"
                         else pa.int32() if t.simpleString() == "int" else pa.string())
                        for n, t in UPDATE_FIELDS])
    folder.mkdir()
    for i, rows in enumerate(FILES):
        pq.write_table(pa.Table.from_pylist(rows, schema=schema), folder / f"part-{i:05d}.parquet")
    return str(folder)


def test_roster_keeps_the_latest_change(spark, tmp_path):
    source = write_feed(tmp_path / "feed")
    roster = streams.upsert_roster(spark, source, str(tmp_path / "log"), str(tmp_path / "ck"),
                                   max_files_per_trigger=1)
    got = {r["player_id"]: (r["league_id"], r["wage_eur"]) for r in roster.collect()}
    assert got == {1: (2, 200), 2: (1, 400), 4: (1, 70)}


def test_league_wages_follow_moves_and_deletes(spark, tmp_path):
    source = write_feed(tmp_path / "feed")
    wages = streams.track_league_wages(spark, source, str(tmp_path / "log"), str(tmp_path / "ck"),
                                       max_files_per_trigger=1)
    got = {r["league_id"]: (r["players"], r["avg_wage_eur"]) for r in wages.collect()}
    assert got == {1: (2, 235.0), 2: (1, 200.0)}


def test_league_figures_follow_only_newer_changes(spark):
    """Made-up changes: a move, an older one read late, a copy, a delete and players without an id."""
    columns = "player_id long, update_id long, op string, updated_at timestamp, league_id int, wage_eur long"
    at = [T0 + dt.timedelta(hours=h) for h in range(4)]
    first = spark.createDataFrame([(1, 1, "upsert", at[1], 7, 100), (1, 1, "upsert", at[1], 7, 100), (2, 2, "upsert", at[1], 7, None),
                                   (None, 3, "upsert", at[1], 7, 5)], columns)
    nothing = spark.createDataFrame([], streams.PLAYER_STATE_SCHEMA)
    state = streams.moved_players(first, nothing)
    assert [tuple(r) for r in streams.league_deltas(state).collect()] == [(7, 3, 105, 2)]
    second = spark.createDataFrame([(1, 4, "upsert", at[2], 8, 120), (2, 5, "upsert", at[0], 9, 1), (None, 6, "delete", at[3], None, None)],
                                   columns)
    moved = streams.moved_players(second, state)
    assert sorted(map(tuple, streams.league_deltas(moved).collect())) == [(7, -2, -105, -2), (8, 1, 120, 1)]
