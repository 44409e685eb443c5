"""Streaming jobs: cut into micro-batches and restarted midway, they end where a batch query does."""

from __future__ import annotations

import os

import pyarrow.parquet as pq
import pytest

from pitchside.plans import feed
from pitchside.streaming import feed as streams
from tests.oracle import assert_same_rows, rows_of_duck

CHUNKS = 6


@pytest.fixture(scope="module")
def feed_chunks(sf001, tmp_path_factory):
    """The stored feed split, in order, into CHUNKS files in a staging folder."""
    staged = tmp_path_factory.mktemp("feed-chunks")
    rows = pq.read_table(os.path.join(sf001, "player_updates.parquet"))
    size = -(-rows.num_rows // CHUNKS)
    paths = []
    for i in range(CHUNKS):
        path = staged / f"part-{i:05d}.parquet"
        pq.write_table(rows.slice(i * size, size), path)
        paths.append(path)
    return paths


def run_in_two_sessions(tmp_path, chunks, job):
    """Run ``job`` on the first half of the files, stop, add the rest and run again."""
    source = tmp_path / "source"
    source.mkdir()
    half = len(chunks) // 2
    for path in chunks[:half]:
        os.link(path, source / path.name)
    out, ckpt = str(tmp_path / "out"), str(tmp_path / "ckpt")
    job(str(source), out, ckpt, 1)
    for path in chunks[half:]:
        os.link(path, source / path.name)
    return job(str(source), out, ckpt, 1)


def test_ingest_exactly_once(spark, feed_chunks, duck_sf001, tmp_path):
    result = run_in_two_sessions(tmp_path, feed_chunks, lambda s, o, c, m: streams.ingest_feed(
        spark, s, o, c, max_files_per_trigger=m))
    assert_same_rows(result, duck_sf001, feed.UPDATE_DEDUP_SQL)


ROSTER_SQL = streams.CURRENT_ROSTER_SQL
LEAGUE_WAGES_SQL = streams.LEAGUE_WAGES_SQL


def test_roster_upsert(spark, feed_chunks, duck_sf001, tmp_path):
    result = run_in_two_sessions(tmp_path, feed_chunks, lambda s, o, c, m: streams.upsert_roster(
        spark, s, o, c, max_files_per_trigger=m))
    assert_same_rows(result, duck_sf001, ROSTER_SQL)


def test_league_wages(spark, feed_chunks, duck_sf001, tmp_path):
    result = run_in_two_sessions(tmp_path, feed_chunks, lambda s, o, c, m: streams.track_league_wages(
        spark, s, o, c, max_files_per_trigger=m))
    assert_same_rows(result, duck_sf001, LEAGUE_WAGES_SQL)


def test_window_counts_include_late_rows(spark, feed_chunks, duck_sf001, tmp_path):
    result = run_in_two_sessions(tmp_path, feed_chunks, lambda s, o, c, m: streams.window_counts(
        spark, s, o, c, max_files_per_trigger=m))
    assert_same_rows(result, duck_sf001, feed.UPDATE_WINDOW_COUNTS_SQL)


def test_closed_windows_never_exceed_full_counts(spark, feed_chunks, duck_sf001, tmp_path):
    result = run_in_two_sessions(tmp_path, feed_chunks, lambda s, o, c, m: streams.closed_window_counts(
        spark, s, o, c, max_files_per_trigger=m))
    full = {(r[0], r[2]): r[3] for r in rows_of_duck(duck_sf001, feed.UPDATE_WINDOW_COUNTS_SQL)}
    got = [(r["window_start"], r["op"], r["updates"]) for r in result.collect()]
    assert got, "some windows close before the stream ends"
    for start, op, n in got:
        assert n <= full[(start, op)]


DAILY_SQL = """
SELECT CAST(timezone('UTC', updated_at) AS DATE) AS day, count(DISTINCT player_id) AS n
FROM player_updates GROUP BY 1"""


def test_daily_distinct_players_within_five_percent(spark, feed_chunks, duck_sf001, tmp_path):
    result = run_in_two_sessions(tmp_path, feed_chunks, lambda s, o, c, m: streams.distinct_players_per_day(
        spark, s, o, c, max_files_per_trigger=m))
    exact = dict(duck_sf001.execute(DAILY_SQL).fetchall())
    got = {r["day"]: r["approx_players"] for r in result.collect()}
    assert set(got) == set(exact)
    for day, n in exact.items():
        assert abs(got[day] - n) <= 0.05 * n, (day, got[day], n)


def run_with_compaction(tmp_path, chunks, job, keys, combine):
    """As run_in_two_sessions, compacting the log after each session (twice at the end)."""
    source = tmp_path / "source"
    source.mkdir()
    half = len(chunks) // 2
    for path in chunks[:half]:
        os.link(path, source / path.name)
    out, ckpt = str(tmp_path / "out"), str(tmp_path / "ckpt")
    job(str(source), out, ckpt, 1)
    first = streams.compact_log(job.spark, out, keys, combine)
    for path in chunks[half:]:
        os.link(path, source / path.name)
    job(str(source), out, ckpt, 1)
    second = streams.compact_log(job.spark, out, keys, combine)
    assert second > first
    assert streams.compact_log(job.spark, out, keys, combine) == second
    return out


class Job:
    def __init__(self, spark, fn):
        self.spark, self.fn = spark, fn

    def __call__(self, source, out, ckpt, files):
        return self.fn(self.spark, source, out, ckpt, max_files_per_trigger=files)


def test_roster_after_compaction(spark, feed_chunks, duck_sf001, tmp_path):
    out = run_with_compaction(tmp_path, feed_chunks, Job(spark, streams.upsert_roster), ["player_id"], "latest")
    assert_same_rows(streams.current_roster(spark, out), duck_sf001, ROSTER_SQL)


def test_league_wages_after_compaction(spark, feed_chunks, duck_sf001, tmp_path):
    out = run_with_compaction(tmp_path, feed_chunks, Job(spark, streams.track_league_wages), ["league_id"], "sum")
    assert_same_rows(streams.league_wages(spark, out), duck_sf001, LEAGUE_WAGES_SQL)
