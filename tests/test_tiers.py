"""Tier and position wage jobs: exact parts against SQL, the median by its rank."""

from __future__ import annotations

import math

from pitchside.plans import contracts, roster, tiers
from tests.oracle import assert_same_rows

TIER_EXACT_SQL = f"""WITH {roster.ELIGIBLE_CTE}
SELECT l.league_level, count(DISTINCT ep.league_id) AS leagues, count(ep.player_id) AS players,
       CAST(sum(ep.wage_eur) AS DOUBLE) / nullif(count(ep.wage_eur), 0) AS avg_wage_eur
FROM ep JOIN leagues l ON ep.league_id = l.league_id GROUP BY l.league_level"""

TIER_WAGES_SQL = f"""WITH {roster.ELIGIBLE_CTE}
SELECT l.league_level, ep.wage_eur
FROM ep JOIN leagues l ON ep.league_id = l.league_id WHERE ep.wage_eur IS NOT NULL"""


def test_position_wage_premium(spark, sf001, duck_sf001):
    assert_same_rows(tiers.position_wage_premium(spark, sf001), duck_sf001, tiers.POSITION_WAGE_PREMIUM_SQL)


def test_position_wage_premium_on_odd_tables(spark, odd, duck_odd):
    assert_same_rows(tiers.position_wage_premium(spark, odd), duck_odd, tiers.POSITION_WAGE_PREMIUM_SQL)


def test_position_wage_premium_leaves_players_where_they_are(spark, sf001):
    threshold = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(threshold)
    spark.conf.set(threshold, "64kb")  # more than the leagues take, less than the players
    try:
        plan = tiers.position_wage_premium(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set(threshold, before)
    assert "BroadcastHashJoin" in plan and "hashpartitioning(league_id" not in plan


def test_league_tier_wages(spark, sf001, duck_sf001):
    out = tiers.league_tier_wages(spark, sf001)
    assert_same_rows(out.drop("median_wage"), duck_sf001, TIER_EXACT_SQL)
    wages: dict = {}
    for level, wage in duck_sf001.execute(TIER_WAGES_SQL).fetchall():
        wages.setdefault(level, []).append(wage)
    for row in out.collect():
        values = sorted(wages[row["league_level"]])
        n = len(values)
        target = math.ceil(0.5 * n)
        slack = max(1, math.ceil(0.001 * n))
        ranks = [i + 1 for i, v in enumerate(values) if v == row["median_wage"]]
        assert ranks and min(abs(r - target) for r in ranks) <= slack


def test_contract_expiry_exposure(spark, sf001, duck_sf001, odd, duck_odd):
    assert_same_rows(contracts.contract_expiry_exposure(spark, sf001), duck_sf001,
                     contracts.CONTRACT_EXPIRY_EXPOSURE_SQL)
    assert_same_rows(contracts.contract_expiry_exposure(spark, odd), duck_odd,
                     contracts.CONTRACT_EXPIRY_EXPOSURE_SQL)


def test_club_tenure(spark, sf001, duck_sf001, odd, duck_odd):
    assert_same_rows(contracts.club_tenure(spark, sf001), duck_sf001, contracts.CLUB_TENURE_SQL)
    assert_same_rows(contracts.club_tenure(spark, odd), duck_odd, contracts.CLUB_TENURE_SQL)


def test_reputation_wage_ladder(spark, sf001, duck_sf001, odd, duck_odd):
    assert_same_rows(tiers.reputation_wage_ladder(spark, sf001), duck_sf001, tiers.REPUTATION_WAGE_LADDER_SQL)
    assert_same_rows(tiers.reputation_wage_ladder(spark, odd), duck_odd, tiers.REPUTATION_WAGE_LADDER_SQL)
