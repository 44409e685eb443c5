"""Shards of near equal bytes with gapless slots."""

from __future__ import annotations

import random
import zlib
from collections import defaultdict

from pitchside.llm.sharding import byte_shards, sharded_documents


def check(rows, shards: int, key) -> None:
    """Near equal sizes, gapless slots, and keys that rise from shard to shard."""
    total, held = sum(r["size"] for r in rows), defaultdict(list)
    for r in rows:
        held[r.shard].append(r)
    largest = max(r["size"] for r in rows)
    for shard in range(shards):
        assert abs(sum(r["size"] for r in held[shard]) - total / shards) <= largest
        assert sorted(r.slot for r in held[shard]) == list(range(len(held[shard])))
    ends = [(min(key(r) for r in held[s]), max(key(r) for r in held[s])) for s in range(shards)]
    assert all(a[1] <= b[0] for a, b in zip(ends, ends[1:]))


def test_documents(spark):
    rng = random.Random(2)
    rows = [(i * 11 % 5003, "é" * rng.choice([0, 3, 40, 900])) for i in range(5003)]
    got = sharded_documents(spark.createDataFrame(rows, "doc_id long, text string").repartition(6), 24).collect()
    texts = dict(rows)
    assert len(got) == len(rows)
    assert all(r["size"] == len(texts[r.doc_id].encode()) + 8 and r.text_crc32 == zlib.crc32(texts[r.doc_id].encode()) for r in got)
    check(got, 24, lambda r: r.doc_id)


def test_a_key_with_half_of_all_records_spans_shards(spark):
    rows = [(7 if i % 2 else i, i * 2654435761 % 2**32, 1 + i % 5) for i in range(6000)]
    got = byte_shards(spark.createDataFrame(rows, "key long, tie long, size long"), 8).collect()
    assert len(got) == len(rows)
    check(got, 8, lambda r: 0)


def test_odd_rows(spark):
    schema = "doc_id long, text string, shard string, key string, size string, tie string"
    assert sharded_documents(spark.createDataFrame([], schema)).count() == 0
    rows = [(None, "a", "x", "x", "x", "x"), (1, None, "x", "x", "x", "x"), (2, "b", "x", "x", "x", "x"), (2, "b", "x", "x", "x", "x"),
            (3, "long" * 50_000, None, None, None, None)]
    got = sharded_documents(spark.createDataFrame(rows, schema), 3).collect()
    assert sorted((r.doc_id or 0, r["size"]) for r in got) == [(0, 9), (1, 8), (2, 9), (2, 9), (3, 200_008)]
    assert len({(r.shard, r.slot) for r in got}) == 5
