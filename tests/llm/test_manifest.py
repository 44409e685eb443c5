"""Merkle manifests against a tree built in plain Python."""

from __future__ import annotations

import hashlib
from itertools import groupby

from pyspark.sql import functions as F

from pitchside.llm.manifest import document_manifest, record_digest, with_proofs

SCHEMA = "doc_id long, source string, lang string, n_chars long, text string, place string, tree string"


def sha(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def leaf_of(row) -> str:
    return sha("".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in row[:5]))


def climb(level: list[str]) -> tuple[str, list[list[str]]]:
    """The root over some nodes, and the siblings of each on its way."""
    siblings, above = [[] for _ in level], list(range(len(level)))
    while len(level) > 1:
        for i, at in enumerate(above):
            siblings[i] += level[at ^ 1:(at ^ 1) + 1]
        above = [at // 2 for at in above]
        level = [sha("".join(level[i:i + 2])) for i in range(0, len(level), 2)]
    return level[0], siblings


def expected(rows) -> list[tuple]:
    def order(row):
        return (row[2] is not None, (row[2] or "").encode(), row[0] is not None, row[0] or 0, leaf_of(row))
    groups = [list(g) for _, g in groupby(sorted(rows, key=order), key=lambda r: r[2])]
    trees = [climb([leaf_of(r) for r in g]) for g in groups]
    root, upper = climb([t[0] for t in trees])
    return [(r[0], leaf_of(r), top, root, sha("".join(way + rest)))
            for g, (top, ways), rest in zip(groups, trees, upper) for r, way in zip(g, ways)]


def check(spark, rows) -> None:
    got = document_manifest(spark.createDataFrame(rows, SCHEMA).repartition(5)).collect()
    assert sorted(map(repr, (tuple(r)[:5] for r in got))) == sorted(map(repr, expected(rows)))
    assert all(r.verified and r.folded_root == r.root for r in got)


def test_trees_of_many_sizes(spark):
    sizes = {"de": 1, "en": 133, "é": 32, "fr": 7, None: 3}
    rows = [(1000 * k + i * 7 % n, "web", lang, i, f"text {i}", "x", "y")
            for k, (lang, n) in enumerate(sizes.items()) for i in range(n)]
    check(spark, rows)


def test_odd_rows(spark):
    assert document_manifest(spark.createDataFrame([], SCHEMA)).count() == 0
    check(spark, [(1, None, None, None, None, None, None)])
    check(spark, [(None, "a", "en", 1, "", "x", "y"), (2, "a", "en", 1, "é" * 70_000, "x", "y"),
                  (2, "a", "en", 1, "b", "x", "y"), (2, "a", "en", 1, "b", "x", "y"), (3, "-", "", 0, "1:a", "x", "y")])


def test_only_changed_records_fail(spark):
    rows = [(i, "web", "en" if i % 3 else "fr", i, "text", "x", "y") for i in range(50)]
    received = record_digest(F.col("doc_id"), F.col("source"), F.col("lang"), F.col("n_chars"),
                             F.when(F.col("doc_id") % 10 == 4, "other").otherwise(F.col("text")))
    got = document_manifest(spark.createDataFrame(rows, SCHEMA), received).collect()
    assert sorted(r.doc_id for r in got if not r.verified) == [4, 14, 24, 34, 44]


def test_trees_built_by_several_tasks(spark):
    rows = [(i, "web", "en", i, "text", "x", "y") for i in range(133)]
    records = spark.createDataFrame([("en", r[0], leaf_of(r)) for r in rows], "group string, key long, leaf string")
    got = with_proofs(records, levels=2).collect()
    assert len(got) == 133 and {r.root for r in got} == {expected(rows)[0][3]}
    assert {len(r.proof) for r in got} == {33 * 8}
