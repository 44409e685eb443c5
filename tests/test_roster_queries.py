"""Every roster batch job against the SQL that states its result, on clean and on odd tables."""

from __future__ import annotations

import pytest

from pitchside.plans import roster
from tests.oracle import assert_same_rows

CASES = [
    (roster.squad_sizes, roster.SQUAD_SIZES_SQL),
    (roster.full_squads, roster.FULL_SQUADS_SQL),
    (roster.league_sizes, roster.LEAGUE_SIZES_SQL),
    (roster.eligible_leagues, roster.ELIGIBLE_LEAGUES_SQL),
    (roster.eligible_players, roster.ELIGIBLE_PLAYERS_SQL),
    (roster.eligible_players_by_rows, roster.ELIGIBLE_PLAYERS_BY_ROWS_SQL),
    (roster.players_with_league_size, roster.PLAYERS_WITH_LEAGUE_SIZE_SQL),
    (roster.players_in_league_list, roster.PLAYERS_IN_LEAGUE_LIST_SQL),
    (roster.players_with_league_names, roster.PLAYERS_WITH_LEAGUE_NAMES_SQL),
    (roster.orphan_league_players, roster.ORPHAN_LEAGUE_PLAYERS_SQL),
    (roster.eligibility_threshold_sweep, roster.ELIGIBILITY_THRESHOLD_SWEEP_SQL),
    (roster.top_clubs, roster.TOP_CLUBS_SQL),
    (roster.top_leagues, roster.TOP_LEAGUES_SQL),
    (roster.top_nationalities, roster.TOP_NATIONALITIES_SQL),
    (roster.wage_report_tables, roster.WAGE_REPORT_SQL),
    (roster.wage_report_raw_frame, roster.WAGE_REPORT_RAW_SQL),
    (roster.wage_report_numeric_frame, roster.WAGE_REPORT_NUMERIC_SQL),
    (roster.league_id_leaderboard, roster.LEAGUE_ID_LEADERBOARD_SQL),
    (roster.club_stats, roster.CLUB_STATS_SQL),
    (roster.nationality_stats, roster.NATIONALITY_STATS_SQL),
    (roster.league_name_stats, roster.LEAGUE_NAME_STATS_SQL),
    (roster.group_stats_by_rows, roster.GROUP_STATS_BY_ROWS_SQL),
    (roster.all_group_stats_frame, roster.ALL_GROUP_STATS_SQL),
    (roster.union_stats, roster.UNION_STATS_SQL),
    (roster.club_position_lists, roster.CLUB_POSITION_LISTS_SQL),
    (roster.position_sets, roster.POSITION_SETS_SQL),
    (roster.position_tokens_by_club, roster.POSITION_TOKENS_SQL),
    (roster.league_club_rollup, roster.LEAGUE_CLUB_ROLLUP_SQL),
    (roster.wage_ranking, roster.WAGE_RANKING_SQL),
    (roster.wage_rounding, roster.WAGE_ROUNDING_SQL),
    (roster.top_clubs_per_league, roster.TOP_CLUBS_PER_LEAGUE_SQL),
    (roster.position_codes_job, roster.POSITION_CODES_SQL),
    (roster.distinct_positions, roster.DISTINCT_POSITIONS_SQL),
    (roster.money_format, roster.MONEY_FORMAT_SQL),
    (roster.position_frequency, roster.POSITION_FREQUENCY_SQL),
    (roster.duplicate_player_ids, roster.DUPLICATE_PLAYER_IDS_SQL),
    (roster.club_name_variants, roster.CLUB_NAME_VARIANTS_SQL),
    (roster.shared_club_names, roster.SHARED_CLUB_NAMES_SQL),
    (roster.league_name_collisions, roster.LEAGUE_NAME_COLLISIONS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[j.__name__ for j, _ in CASES])
def test_matches_sql_on_clean_tables(spark, sf001, duck_sf001, job, sql):
    assert_same_rows(job(spark, sf001), duck_sf001, sql)


@pytest.mark.parametrize("job,sql", CASES, ids=[j.__name__ for j, _ in CASES])
def test_matches_sql_on_odd_tables(spark, odd, duck_odd, job, sql):
    assert_same_rows(job(spark, odd), duck_odd, sql)
