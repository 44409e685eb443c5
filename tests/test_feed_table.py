"""Merging the files of the ingested feed changes no row, whenever it happens or stops."""

from __future__ import annotations

import os

import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pitchside.plans.feed import UPDATE_DEDUP_SQL
from pitchside.schemas import UPDATE_SCHEMA
from pitchside.streaming import feed as streams
from pitchside.streaming.feed_table import merge_files, table_rows
from tests.oracle import assert_same_rows

STORED = T.StructType([*UPDATE_SCHEMA.fields, T.StructField("ingest_day", T.DateType())])


def add_files(source, tables_dir, first, last, of):
    """Parts ``first`` to ``last`` of the stored feed cut into ``of`` files, each repeating a few earlier rows."""
    rows = pq.read_table(os.path.join(tables_dir, "player_updates.parquet"))
    size = -(-rows.num_rows // of)
    source.mkdir(exist_ok=True)
    for i in range(first, last):
        pq.write_table(rows.slice(max(0, i * size - 20), size + 20), source / f"part-{i:05d}.parquet")


@pytest.mark.parametrize("files,merge_every", [(3, 1), (9, 4)])
def test_rows_and_file_count_do_not_depend_on_batches(spark, odd, duck_odd, tmp_path, files, merge_every):
    add_files(tmp_path / "feed", odd, 0, files, files)
    got = streams.ingest_feed(spark, str(tmp_path / "feed"), str(tmp_path / "out"), str(tmp_path / "ckpt"), 1, merge_every)
    assert_same_rows(got, duck_odd, UPDATE_DEDUP_SQL)
    stored = table_rows(spark, str(tmp_path / "out"), STORED)
    assert got.select(F.input_file_name()).distinct().count() == stored.select("ingest_day").distinct().count()


def test_a_merge_that_stops_and_one_between_two_runs(spark, odd, duck_odd, tmp_path, monkeypatch):
    source, out, ckpt = tmp_path / "feed", str(tmp_path / "out"), str(tmp_path / "ckpt")
    add_files(source, odd, 0, 3, 6)
    before = streams.ingest_feed(spark, str(source), out, ckpt, 1).count()

    write, calls = DataFrameWriter.parquet, []

    def stop_before_the_record(self, path, *args, **kwargs):
        calls.append(path)
        if path.endswith("/records"):
            raise OSError("stopped")
        write(self, path, *args, **kwargs)
        assert table_rows(spark, out, STORED).count() == before  # a reader during the merge

    monkeypatch.setattr(DataFrameWriter, "parquet", stop_before_the_record)
    with pytest.raises(OSError):
        merge_files(spark, out, STORED)
    monkeypatch.undo()
    assert len(calls) == 2 and table_rows(spark, out, STORED).count() == before

    merge_files(spark, out, STORED)
    merge_files(spark, out, STORED)
    assert table_rows(spark, out, STORED).count() == before
    add_files(source, odd, 3, 6, 6)
    assert_same_rows(streams.ingest_feed(spark, str(source), out, ckpt, 1), duck_odd, UPDATE_DEDUP_SQL)


def test_an_empty_feed_gives_no_rows(spark, odd, tmp_path):
    source = tmp_path / "feed"
    source.mkdir()
    pq.write_table(pq.read_table(os.path.join(odd, "player_updates.parquet")).slice(0, 0), source / "part-0.parquet")
    jobs = [streams.ingest_feed, streams.upsert_roster, streams.track_league_wages, streams.window_counts,
            streams.closed_window_counts, streams.distinct_players_per_day]
    for job in jobs:
        folder = tmp_path / job.__name__
        assert job(spark, str(source), f"{folder}/out", f"{folder}/ckpt").count() == 0, job.__name__
    assert streams.ingest_feed(spark, str(source), str(tmp_path / "m/out"), str(tmp_path / "m/ckpt"), merge_every=1).count() == 0
