"""The leaderboard report on a small hand-built roster with every edge case.

The roster is made up for the test: leagues exactly on both thresholds, a
league one player short, a null club as a league's tenth club, namesake
leagues, ten-way ties, null measures and a top club without positions.
"""

from __future__ import annotations

import pytest

from pitchside.plans import reports
from pitchside.schemas import REPORT_INPUT_SCHEMA

LEAGUES = [(1, "Alpha", 1), (2, "Alpha", 1), (3, "Beta", 2), (4, "Gamma", 1), (5, "Delta", None),
           (None, None, None)]

# league, clubs, players per club, value, wage, age, positions, nationality
BLOCKS = [
    (1, range(100, 110), 11, 1000, 1000, 20, "GK", "N1"),
    (1, [110], 1, 5000000, 90000, 24, "ST, LW", "N2"),
    (1, [110], 1, 5000000, 90000, 25, "LW, ST", "N2"),
    (2, range(200, 210), 11, 2000, 3000, 30, "CB,RB", "N1"),
    (3, range(300, 309), 11, 9000, 500000, 22, "CM", "N3"),
    (3, [309], 10, 9000, 500000, 22, "CM", "N3"),
    (4, range(400, 409), 11, 9000, 400000, 22, "CM", "N3"),
    (4, [None], 11, 9000, 400000, 22, "CM", "N3"),
    (5, range(500, 510), 11, 500, 2500, 26, "CAM", "N4"),
    (5, [510], 1, None, None, 40, "GK", "N4"),
    (6, range(600, 610), 11, 100, 500, 18, "CM", "N5"),
    (6, [610], 1, 100, 80000, 18, None, "N5"),
]


@pytest.fixture(scope="module")
def edge_tables(spark):
    rows, pid = [], 0
    for league, clubs, each, value, wage, age, pos, nat in BLOCKS:
        for club in clubs:
            for _ in range(each):
                pid += 1
                rows.append((pid, pos, value, wage, age, league, club,
                             None if club is None else f"C{club}", nat))
    players = spark.createDataFrame(rows, REPORT_INPUT_SCHEMA)
    leagues = spark.createDataFrame(LEAGUES, "league_id long, league_name string, league_level int")
    assert players.count() == 663
    return players, leagues


def rows(df):
    return [tuple(r) for r in df.collect()]


def test_raw_report(edge_tables):
    players, leagues = edge_tables
    assert rows(reports.wage_report(players, leagues, style="raw")) == [
        ("club", "C110", "10,000,000", 90000.0, 25, 2, ["LW, ST", "ST, LW"]),
        ("club", "C610", "100", 80000.0, 18, 1, []),
        ("club", "C200", "22,000", 3000.0, 30, 11, ["CB,RB"]),
        ("league", "Alpha", "10,330,000", 2792.793, 25, 222, ["CB,RB", "GK", "LW, ST", "ST, LW"]),
        ("league", "Delta", "55,000", 2500.0, 26, 111, ["CAM", "GK"]),
        ("nationality", "N2", "10,000,000", 90000.0, 25, 2, ["LW, ST", "ST, LW"]),
        ("nationality", "N4", "55,000", 2500.0, 26, 111, ["CAM", "GK"]),
        ("nationality", "N1", "330,000", 2000.0, 25, 220, ["CB,RB", "GK"]),
    ]


def test_token_report_drops_taken_groups_without_codes(edge_tables):
    players, leagues = edge_tables
    out = rows(reports.wage_report(players, leagues))
    assert [(r[0], r[1]) for r in out] == [
        ("club", "C110"), ("club", "C200"), ("league", "Alpha"), ("league", "Delta"),
        ("nationality", "N2"), ("nationality", "N4"), ("nationality", "N1")]
    alpha = out[2]
    assert alpha[3] == 2.793 and alpha[6] == ["CB", "GK", "LW", "RB", "ST"]


def test_numeric_report_counts_null_club_and_rounds_half_even(edge_tables):
    players, leagues = edge_tables
    out = rows(reports.wage_report(players, leagues, style="numeric"))
    assert [(r[0], r[1]) for r in out] == [
        ("club", "C400"), ("club", "C401"), ("club", "C402"),
        ("league", "Gamma"), ("league", "Alpha"), ("league", "Delta"),
        ("nationality", "N3"), ("nationality", "N2"), ("nationality", "N4")]
    n2 = out[7]
    assert n2[2] == 10000000 and n2[4] == 24


def test_players_read_again_give_the_same_report(edge_tables):
    """Also with groups without a name, and with league rows that come twice, whose players count twice."""
    players, leagues = edge_tables
    unnamed = players.replace({"C110": None, "N2": None}, subset=["club_name", "nationality_name"])
    nameless = leagues.replace({"Delta": None}, subset=["league_name"])
    for people, table in ((unnamed, nameless), (players.union(players), leagues), (players.limit(0), leagues),
                          (players, leagues.union(leagues.where("league_id < 3")))):
        assert rows(reports.wage_report(people, table, "raw", reread=True)) == rows(reports.wage_report(people, table, "raw"))


def test_positions_are_gathered_for_ranked_groups_only(edge_tables, monkeypatch):
    players, leagues = edge_tables
    store, kept = reports.stored, {}

    def noted(df, name):
        kept[name] = store(df, name)
        return kept[name]
    monkeypatch.setattr(reports, "stored", noted)
    reports.wage_report(players, leagues, style="raw", k=2, reread=True).collect()
    assert "position_strings" not in kept["ranked-groups"].columns
    assert sorted(map(tuple, kept["ranked-keys"].collect())) == [
        ("club", "C110", "C110"), ("club", "C610", "C610"), ("league", "Alpha", "1"), ("league", "Alpha", "2"),
        ("league", "Delta", "5"), ("nationality", "N2", "N2"), ("nationality", "N4", "N4")]


def test_union_of_single_categories_equals_report(edge_tables):
    players, leagues = edge_tables
    parts = []
    for category in reports.CATEGORIES:
        parts += rows(reports.leaderboard(players, leagues, category))
    assert parts == rows(reports.wage_report(players, leagues))


def test_raising_thresholds_never_adds_players(spark, edge_tables):
    from pitchside.operators.eligibility import eligible_players

    players, _ = edge_tables
    counts = [eligible_players(players, p, c).count() for p, c in [(5, 5), (11, 10), (12, 10), (11, 11)]]
    assert counts[0] >= counts[1] >= counts[2] and counts[1] >= counts[3]
    assert counts[1] == 444


def test_empty_input_gives_empty_report_with_schema(spark, edge_tables):
    players, leagues = edge_tables
    out = reports.wage_report(players.limit(0), leagues)
    assert out.count() == 0
    assert out.columns == reports.REPORT_COLUMN_ORDER
