"""Wage timelines, bridges and replacements against SQL and small cases by hand."""

from __future__ import annotations

import datetime as dt

import pytest

from pitchside.operators import wage_history
from pitchside.operators.changes import merge_roster
from pitchside.operators.replacements import cheaper_replacements
from pitchside.plans import wages
from pitchside.sources.tables import table
from tests.oracle import assert_same_rows

CASES = [(wages.league_wage_timeline, wages.LEAGUE_WAGE_TIMELINE_SQL),
         (wages.club_wage_bridge, wages.CLUB_WAGE_BRIDGE_SQL),
         (wages.cheaper_replacements, wages.CHEAPER_REPLACEMENTS_SQL)]


@pytest.mark.parametrize("job,sql", CASES, ids=[j.__name__ for j, _ in CASES])
@pytest.mark.parametrize("tables,duck", [("sf001", "duck_sf001"), ("odd", "duck_odd")])
def test_matches_sql(spark, request, tables, duck, job, sql):
    assert assert_same_rows(job(spark, request.getfixturevalue(tables)), request.getfixturevalue(duck), sql) > 0


def test_the_last_day_is_the_merged_roster(spark, odd):
    players, updates = table(spark, odd, "players"), table(spark, odd, "player_updates")
    timeline = wage_history.league_wage_timeline(players, updates).collect()
    last = max(r.day for r in timeline)
    merged = merge_roster(players, updates).where("league_id IS NOT NULL").groupBy("league_id").count().collect()
    assert {r.league_id: r.players for r in timeline if r.day == last} == {r.league_id: r["count"] for r in merged}


def test_no_updates_and_days_without_changes(spark, odd):
    players, updates = table(spark, odd, "players"), table(spark, odd, "player_updates")
    assert wage_history.league_wage_timeline(players, updates.limit(0)).count() == 0
    start = dt.datetime(2026, 7, 1, 12, tzinfo=dt.timezone.utc)
    rows = [(1, 1, "upsert", start, 5, None), (2, 2, "upsert", start + dt.timedelta(days=2), 5, 100),
            (3, 1, "delete", start + dt.timedelta(days=3), None, None)]
    feed = spark.createDataFrame(rows, "update_id long, player_id long, op string, updated_at timestamp, league_id int, wage_eur long")
    got = wage_history.league_wage_timeline(players.limit(0), feed).collect()
    assert sorted((r.day.day, r.players, r.wage_bill_eur) for r in got) == [(1, 1, None), (2, 1, None), (3, 2, 100), (4, 1, 100)]


def test_a_player_does_not_replace_itself(spark):
    rows = [(1, " st ,LW", 80, 25, 900), (1, "ST", 80, 25, 500), (2, "ST", 85, 25, 600), (3, "ST", 80, 25, 500), (4, "CB", 99, 16, 1)]
    players = spark.createDataFrame(rows, "player_id long, player_positions string, overall int, age int, wage_eur long")
    got = {(r.player_id, r.wage_eur): r.replacement_id for r in cheaper_replacements(players).collect()}
    assert got == {(1, 900): 3, (1, 500): None, (2, 600): None, (3, 500): None, (4, 1): None}


def test_bridge_deals_rows_by_player_before_it_drops_equal_ones(spark):
    roster = spark.createDataFrame([(1, 5, 10), (1, 5, 10), (None, 5, 3)], "player_id long, club_team_id long, wage_eur long")
    bridge = wage_history.club_wage_bridge(roster, roster)
    assert [tuple(r) for r in bridge.collect()] == [(5, 13, 0, 0, 0, 13)]
    assert bridge._jdf.queryExecution().sparkPlan().toString().count("REPARTITION_BY_COL") == 2
