"""Shares without a denominator, tables replaced by another session, and feeds cut into many batches."""

from __future__ import annotations

import os

import pyarrow.parquet as pq
import pytest

from pitchside.plans import feed, squads, tiers
from pitchside.schemas import PLAYER_SCHEMA
from pitchside.sources.sinks import replace_table
from pitchside.streaming import feed as streams
from tests.oracle import assert_same_rows


def test_clubs_without_ages_or_wages_have_null_shares(spark, tmp_path):
    """Players made up for the test: one league of full clubs with no known age or foot and zero wages."""
    values = {"league_id": 1, "wage_eur": 0, "player_positions": "GK", "club_name": "c", "nationality_name": "n"}
    rows = [tuple({**values, "player_id": c * 100 + p, "club_team_id": c}.get(f.name) for f in PLAYER_SCHEMA)
            for c in range(10) for p in range(11)]
    spark.createDataFrame(rows, PLAYER_SCHEMA).write.parquet(f"{tmp_path}/players.parquet")
    assert {r.share_under_21 for r in squads.squad_age_profile(spark, str(tmp_path)).collect()} == {None}
    assert [r.left_footed_share for r in squads.position_body_profile(spark, str(tmp_path)).collect()] == [None]
    assert {r.top_share for r in squads.club_wage_concentration(spark, str(tmp_path)).collect()} == {None}
    assert [r.premium for r in tiers.position_wage_premium(spark, str(tmp_path)).collect()] == [None]


def test_table_left_by_another_session_is_replaced(spark):
    """An unregistered folder in the warehouse stands for a table that only another catalog knows."""
    location = f"{spark.conf.get('spark.sql.warehouse.dir')}/left_over"
    spark.range(5).write.parquet(location)
    for n in (3, 2):
        assert replace_table(spark.range(n), "left_over").count() == n
    assert spark.read.parquet(location).count() == 2


@pytest.mark.parametrize("per_batch", [1, 4])
def test_no_update_is_lost_in_many_batches(spark, odd, duck_odd, tmp_path, per_batch):
    """The stored feed is not in order of arrival here, so later files bring much older updates."""
    rows = pq.read_table(os.path.join(odd, "player_updates.parquet"))
    os.mkdir(tmp_path / "feed")
    size = -(-rows.num_rows // 8)
    for i in range(8):
        pq.write_table(rows.slice(i * size, size), tmp_path / "feed" / f"part-{i}.parquet")
    source = str(tmp_path / "feed")
    assert_same_rows(streams.ingest_feed(spark, source, f"{tmp_path}/a", f"{tmp_path}/b", per_batch), duck_odd, feed.UPDATE_DEDUP_SQL)
    assert_same_rows(streams.window_counts(spark, source, f"{tmp_path}/c", f"{tmp_path}/d", per_batch), duck_odd,
                     feed.UPDATE_WINDOW_COUNTS_SQL)


def test_empty_feed(spark, tmp_path):
    os.mkdir(tmp_path / "feed")
    got = streams.ingest_feed(spark, f"{tmp_path}/feed", f"{tmp_path}/a", f"{tmp_path}/b")
    assert got.count() == 0 and "update_id" in got.columns
    assert streams.window_counts(spark, f"{tmp_path}/feed", f"{tmp_path}/c", f"{tmp_path}/d").count() == 0


@pytest.mark.parametrize("zone", ["America/New_York", "Asia/Tokyo"])
def test_days_are_utc_in_every_session(spark, sf0001, zone):
    expected = [tuple(r) for r in feed.late_update_summary(spark, sf0001).orderBy("day").collect()]
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        assert [tuple(r) for r in feed.late_update_summary(spark, sf0001).orderBy("day").collect()] == expected
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
