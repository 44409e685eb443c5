"""Laws the jobs must obey whatever the data layout."""

from __future__ import annotations

from pyspark.sql import functions as F

from pitchside.operators.eligibility import eligible_players
from pitchside.plans import reports, roster
from pitchside.sources.tables import table


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_report_ignores_partitioning_and_row_order(spark, sf001):
    players = table(spark, sf001, "players")
    leagues = table(spark, sf001, "leagues")
    base = rows(reports.wage_report(players, leagues))
    shuffled = players.repartition(17).orderBy(F.rand(5))
    by_key = players.repartition(3, "nationality_name")
    assert rows(reports.wage_report(shuffled, leagues)) == base
    assert rows(reports.wage_report(by_key, leagues.repartition(4))) == base
    for style in ("raw", "numeric"):
        assert rows(reports.wage_report(shuffled, leagues, style)) == rows(
            reports.wage_report(players, leagues, style))


def test_report_is_union_of_single_categories(spark, sf001):
    union = roster.top_clubs(spark, sf001).unionByName(roster.top_leagues(spark, sf001)) \
        .unionByName(roster.top_nationalities(spark, sf001))
    assert rows(union) == rows(roster.wage_report_tables(spark, sf001))


def test_threshold_sweep_is_monotone_and_matches_eligibility(spark, sf001):
    sweep = {(r["min_players"], r["min_clubs"]): (r["eligible_leagues"], r["eligible_rows"])
             for r in roster.eligibility_threshold_sweep(spark, sf001).collect()}
    assert len(sweep) == 16
    for (p, c), (n, m) in sweep.items():
        for (p2, c2), (n2, m2) in sweep.items():
            if p2 >= p and c2 >= c:
                assert n2 <= n and m2 <= m
    assert sweep[(11, 10)][1] == roster.eligible_players(spark, sf001).count()


def test_row_rule_keeps_every_id_rule_row(spark, sf001):
    players = table(spark, sf001, "players")
    by_ids = eligible_players(players).groupBy("league_id").count()
    by_rows = eligible_players(players, rule="rows").groupBy("league_id").count()
    missing = by_ids.join(by_rows, "league_id", "left_anti").count()
    assert missing == 0


def test_group_stats_sum_to_eligible_totals(spark, sf001):
    eligible = roster.eligible_players(spark, sf001)
    clubs = roster.club_stats(spark, sf001)
    totals = eligible.agg(F.count("player_id"), F.sum("value_eur")).first()
    sums = clubs.agg(F.sum("count_players"), F.sum("sum_value_eur")).first()
    assert tuple(totals) == tuple(sums)
