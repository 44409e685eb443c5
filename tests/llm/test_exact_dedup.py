"""Exact copies against a grouping in plain Python, and the filters against counting."""

from __future__ import annotations

import hashlib
import re
from collections import Counter, defaultdict

import numpy as np

from pitchside.llm.exact_dedup import exact_copies, merge, pack, unpack

TEXTS = ["a b", "a  b", "a\n\tb", " a b", "a b ", "A b", "", None, " ", "é", "x" * 200_000, "a\xa0b", "a\x0b\x0cb"]


def test_same_groups_as_plain_python(spark):
    rows = [(i * 3 % 101, TEXTS[i * i % len(TEXTS)]) for i in range(101)] + [(-7, "a b")] * 2
    normal = [(i, re.sub(r"[\x20\x09-\x0D]+", " ", t or "")) for i, t in rows]
    groups = defaultdict(list)
    for i, text in normal:
        groups[text].append(i)
    expected = Counter((i, min(groups[t]), len(groups[t]), i == min(groups[t]), hashlib.sha256(t.encode()).hexdigest())
                       for i, t in normal)
    df = spark.createDataFrame(rows, "doc_id long, text string").repartition(5)
    assert Counter(map(tuple, exact_copies(df).collect())) == expected


def test_filters_are_lossless():
    rng = np.random.default_rng(1)
    values = rng.integers(0, 1 << 63, 5000, dtype=np.uint64)[rng.integers(0, 5000, 20000)]
    found, counts = merge([values[:9000], values[9000:]], [np.ones(9000, np.uint64), np.ones(11000, np.uint64)])
    expected = np.unique(values, return_counts=True)
    assert (found == expected[0]).all() and (counts == expected[1]).all()
    for part in np.unique(found >> np.uint64(59)):
        own = found >> np.uint64(59) == part
        back = unpack(int(part), *pack(found[own], counts[own], 5), 5)
        assert (back[0] == found[own]).all() and (back[1] == counts[own]).all()


def test_odd_rows(spark):
    schema = "doc_id long, text string, fingerprint string, n_bytes string"
    assert exact_copies(spark.createDataFrame([], schema)).count() == 0
    rows = [(None, "t", "x", "y"), (4, "t", "x", "y"), (None, "u", "x", "y"), (5, "v", None, None)]
    got = {(r.doc_id, r.keep_id, r.group_size, r.kept) for r in exact_copies(spark.createDataFrame(rows, schema)).collect()}
    assert got == {(None, 4, 2, False), (4, 4, 2, True), (None, None, 1, True), (5, 5, 1, True)}
