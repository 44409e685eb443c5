"""Change-feed jobs against the SQL that states their result, on clean and on odd tables."""

from __future__ import annotations

import pytest

from pitchside.plans import feed
from tests.oracle import assert_same_rows

CASES = [
    (feed.update_dedup, feed.UPDATE_DEDUP_SQL),
    (feed.roster_merge, feed.ROSTER_MERGE_SQL),
    (feed.player_update_history, feed.PLAYER_UPDATE_HISTORY_SQL),
    (feed.transfer_moves, feed.TRANSFER_MOVES_SQL),
    (feed.late_update_summary, feed.LATE_UPDATE_SUMMARY_SQL),
    (feed.update_window_counts_batch, feed.UPDATE_WINDOW_COUNTS_SQL),
    (feed.merged_wage_report, feed.MERGED_WAGE_REPORT_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[j.__name__ for j, _ in CASES])
def test_matches_sql_on_clean_tables(spark, sf001, duck_sf001, job, sql):
    assert_same_rows(job(spark, sf001), duck_sf001, sql)


@pytest.mark.parametrize("job,sql", CASES, ids=[j.__name__ for j, _ in CASES])
def test_matches_sql_on_odd_tables(spark, odd, duck_odd, job, sql):
    assert_same_rows(job(spark, odd), duck_odd, sql)


def test_merging_twice_changes_nothing(spark, sf001):
    from pitchside.operators import changes
    from pitchside.sources.tables import table

    players = table(spark, sf001, "players")
    updates = table(spark, sf001, "player_updates")
    once = changes.merge_roster(players, updates)
    twice = changes.merge_roster(once, updates)
    assert sorted(map(tuple, once.collect()), key=repr) == sorted(map(tuple, twice.collect()), key=repr)


def test_an_earlier_merged_roster_stays_readable(spark, sf0001, odd):
    first = feed.roster_merge(spark, odd)
    rows = first.count()
    feed.roster_merge(spark, sf0001)
    assert len(first.collect()) == rows
