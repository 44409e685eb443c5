"""Squad age profile and nationality spread: against SQL, and on small built rows."""

from __future__ import annotations

import datetime as dt

import pytest

from pitchside.plans import squads
from pitchside.schemas import PLAYER_SCHEMA
from tests.oracle import assert_same_rows


@pytest.mark.parametrize("tables", ["sf001", "odd"])
def test_squad_age_profile(spark, tables, request):
    tables_dir = request.getfixturevalue(tables)
    con = request.getfixturevalue(f"duck_{tables}")
    assert_same_rows(squads.squad_age_profile(spark, tables_dir), con, squads.SQUAD_AGE_PROFILE_SQL)


@pytest.mark.parametrize("tables", ["sf001", "odd"])
def test_nationality_league_spread(spark, tables, request):
    tables_dir = request.getfixturevalue(tables)
    con = request.getfixturevalue(f"duck_{tables}")
    assert_same_rows(squads.nationality_league_spread(spark, tables_dir), con,
                     squads.NATIONALITY_LEAGUE_SPREAD_SQL)


def _player(pid, league, club, age, nationality):
    row = {name: None for name in PLAYER_SCHEMA.fieldNames()}
    row.update(player_id=pid, league_id=league, club_team_id=club, age=age,
               nationality_name=nationality, wage_eur=1000, club_joined_date=dt.date(2020, 1, 1))
    return tuple(row[name] for name in PLAYER_SCHEMA.fieldNames())


def test_spread_and_ages_on_built_rows(spark, tmp_path):
    # Ten leagues of ten full clubs; league 2 and league 1 tie for nationality "A".
    rows = []
    pid = 0
    for league in range(1, 11):
        for club in range(10):
            for slot in range(11):
                pid += 1
                nationality = "A" if league in (1, 2) and club == 0 and slot < 3 else "B"
                age = 18 if slot == 0 else (33 if slot == 1 else (None if slot == 2 else 25))
                rows.append(_player(pid, league, league * 100 + club, age, nationality))
    rows.append(_player(None, 1, 100, 19, "A"))  # no player id: not counted as a player
    spark.createDataFrame(rows, PLAYER_SCHEMA).write.parquet(str(tmp_path / "players.parquet"))
    spark.createDataFrame([(i, f"League {i}", 1) for i in range(1, 11)],
                          "league_id bigint, league_name string, league_level int") \
        .write.parquet(str(tmp_path / "leagues.parquet"))

    spread = {r["nationality_name"]: r for r in squads.nationality_league_spread(spark, str(tmp_path)).collect()}
    assert spread["A"]["players"] == 6 and spread["A"]["leagues"] == 2 and spread["A"]["clubs"] == 2
    assert spread["A"]["top_league_id"] == 1 and spread["A"]["top_league_share"] == pytest.approx(0.5)
    assert spread["B"]["players"] == 1100 - 6 and spread["B"]["leagues"] == 10

    ages = {r["club_team_id"]: r for r in squads.squad_age_profile(spark, str(tmp_path)).collect()}
    assert len(ages) == 100
    club = ages[100]
    assert club["players"] == 11
    # Ages 19 (no player id), 18, 33 and eight at 25: the null age is left out.
    assert club["avg_age"] == pytest.approx((19 + 18 + 33 + 8 * 25) / 11)
    assert club["share_under_21"] == pytest.approx(2 / 11)
    assert club["share_over_30"] == pytest.approx(1 / 11)
    assert ages[200]["share_under_21"] == pytest.approx(1 / 10)


@pytest.mark.parametrize("tables", ["sf001", "odd"])
def test_position_body_profile(spark, tables, request):
    tables_dir = request.getfixturevalue(tables)
    con = request.getfixturevalue(f"duck_{tables}")
    assert_same_rows(squads.position_body_profile(spark, tables_dir), con, squads.POSITION_BODY_PROFILE_SQL)


@pytest.mark.parametrize("tables", ["sf001", "odd"])
def test_club_wage_concentration(spark, tables, request):
    tables_dir = request.getfixturevalue(tables)
    con = request.getfixturevalue(f"duck_{tables}")
    assert_same_rows(squads.club_wage_concentration(spark, tables_dir), con,
                     squads.CLUB_WAGE_CONCENTRATION_SQL)
