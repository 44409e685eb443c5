"""The n-gram Jaccard join against a comparison of all pairs."""

from __future__ import annotations

import os
import random
from urllib.parse import unquote, urlparse

import numpy as np
import pyarrow as pa
import pytest

from pitchside.llm import shingle_join
from pitchside.llm.shingle_join import bin_contents, link_sets, shingle_hashes, similar_documents, texts_of, widest_stars


def word_sets(text: str | None, n: int) -> frozenset:
    words = "".join(c.lower() if c.isascii() else c for c in text or "").encode().split()
    if len(words) < n:
        return frozenset([tuple(words)]) if words else frozenset()
    return frozenset(tuple(words[i:i + n]) for i in range(len(words) - n + 1))


def all_pairs(rows: list[tuple], n: int, part: int, whole: int) -> dict[int, tuple[int, int]]:
    sets = {i: word_sets(text, n) for i, text in rows}
    first = {i: i for i in sets}

    def root(i):
        while first[i] != i:
            i = first[i]
        return i

    for a in sets:
        for b in sets:
            if a < b and sets[a] and len(sets[a] & sets[b]) * whole >= part * len(sets[a] | sets[b]):
                x, y = sorted((root(a), root(b)))
                first[y] = x
    return {i: (len(s), root(i)) for i, s in sets.items()}


def near_copies(seed: int, count: int = 260) -> list[tuple[int, str]]:
    """Texts made up for the test: groups of copies with a few words changed, around the limit."""
    rng = random.Random(seed)
    vocabulary = [f"w{i}" for i in range(400)]
    bases = [[rng.choice(vocabulary) for _ in range(rng.choice([3, 8, 20, 60, 61, 200]))] for _ in range(12)]
    rows = []
    for i in range(count):
        words = list(rng.choice(bases))
        for _ in range(rng.choice([0, 0, 1, 1, 2, 3, 6])):
            words[rng.randrange(len(words))] = rng.choice(vocabulary)
        if rng.random() < 0.3:
            words = words[:rng.randrange(len(words) + 1)]
        text = rng.choice([" ", "  ", "\n", "\t"]).join(words)
        rows.append((i * 7 + 1, text.upper() if rng.random() < 0.2 else text))
    return rows


@pytest.mark.parametrize("n, similarity, tile", [(3, (9, 10), None), (5, (4, 5), None), (3, (9, 10), 300)])
def test_same_components_as_all_pairs(spark, monkeypatch, n, similarity, tile):
    if tile:  # blocks are cut into tiles
        monkeypatch.setattr(shingle_join, "TILE_SHINGLES", tile)
    rows = near_copies(n) + [(5000, None), (5001, ""), (5002, " \n "), (5003, "É é"), (5004, "é é")]
    df = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in similar_documents(df, n, similarity).collect()}
    assert got == all_pairs(rows, n, *similarity)


def test_linked_sets_share_a_bin():
    rng = np.random.default_rng(3)
    for size in [1, 2, 5, 9, 10, 11, 19, 20, 40, 77, 150, 500, 2000]:
        for similarity in ((9, 10), (4, 5)):
            part, whole = similarity
            for _ in range(40):
                a = np.unique(rng.integers(0, 1 << 63, size).astype(np.uint64))
                swapped = int(size * (whole - part) / (whole + part))
                b = np.unique(np.r_[a[swapped:], rng.integers(0, 1 << 63, swapped).astype(np.uint64)])
                cut = a[:int(np.ceil(size * part / whole))]
                for other in (b, cut):
                    assert np.intersect1d(bin_contents(a, similarity), bin_contents(other, similarity)).size


def test_groups_beyond_one_row_of_the_matrix():
    base = shingle_hashes(" ".join(f"w{i}" for i in range(100)).encode(), 3)
    sets = [np.unique(np.r_[base[:90 + i % 9], np.arange(i * 50, i * 50 + i % 20, dtype=np.uint64)]) for i in range(150)]
    first = link_sets(sets, (9, 10))
    expected = all_components(sets)
    assert first.tolist() == expected


def all_components(sets: list[np.ndarray]) -> list[int]:
    label = list(range(len(sets)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            common = len(np.intersect1d(a, b))
            if common * 10 >= 9 * (len(a) + len(b) - common) and label[i] != label[j]:
                low, high = sorted((label[i], label[j]))
                label = [low if x == high else x for x in label]
    return label


def test_odd_rows(spark):
    """An empty table, a null id, repeated rows and columns with names the join uses itself."""
    schema = "doc_id long, text string, bins string, component int, tile int, sum int"
    assert similar_documents(spark.createDataFrame([], schema)).count() == 0
    rows = [(3, "a b c d e f", "x", 1, 1, 1), (3, "a b c d e f", "x", 1, 1, 1), (2, "A b c d e f", None, 2, 2, 2),
            (None, "a b c d e f", "x", 1, 1, 1), (4, "q " * 5000, "x", 1, 1, 1)]
    got = sorted(map(tuple, similar_documents(spark.createDataFrame(rows, schema)).collect()), key=str)
    assert got == sorted([(3, 2, 2), (3, 2, 2), (2, 2, 2), (None, 2, 2), (4, 1, 4)], key=str)


def test_what_is_stored_stays_far_below_the_texts(spark, monkeypatch):
    rng = random.Random(3)  # texts of words made up for the test
    rows = [(i, " ".join(f"w{rng.randrange(10**6)}" for _ in range(400))) for i in range(1500)]
    store, sizes = shingle_join.stored, []

    def measured(df, name):
        kept = store(df, name)
        sizes.extend(os.path.getsize(unquote(urlparse(file).path)) for file in kept.inputFiles())
        return kept
    monkeypatch.setattr(shingle_join, "stored", measured)
    found = similar_documents(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {(r.doc_id, r.component_id) for r in found} == {(i, i) for i, _ in rows}
    assert sum(sizes) < sum(len(text) for _, text in rows) / 10


def test_sets_gather_around_the_first_owner_of_a_bin_however_few_are_held(monkeypatch):
    high = np.uint64(1 << 40)
    rows = [(0, [5, 7], [90, 90]), (0, [7, 8], [12, 13]), (0, [5, 8], [14, 14]), (1, [5, 6], [15, 16]), (1, [6], [17])]
    packed = [shingle_join.pack_bins(np.array(bins, np.uint64) * high, np.array(ids)) for _, bins, ids in rows]
    batch = pa.RecordBatch.from_arrays(
        [pa.array([r[0] for r in rows]), pa.array([p[0] for p in packed]), pa.array([p[1] for p in packed])], ["part", "bins", "ids"])
    for held in (0, 100):
        monkeypatch.setattr(shingle_join, "PART_SHINGLES", held)
        found = pa.Table.from_batches(shingle_join._leader_rows([batch])).to_pylist()
        assert {(r["leader"], r["doc_id"]) for r in found} == {(90, 12), (90, 14), (13, 14), (16, 17)}


def test_only_texts_of_gathered_sets_are_joined(spark):
    texts = spark.range(2000).selectExpr("id * 8589934592 as doc_id", "'a' as text")
    members = texts.where("doc_id % 5 = 0").select("doc_id")
    wanted = {r[0] for r in members.collect()}
    kept = {r["doc_id"] for r in texts_of(members, texts).collect()}
    assert wanted <= kept and len(kept) < len(wanted) + 20


def test_stars_within_a_star_are_left_out(spark):
    """3 and 4 lie within 1, the latter through 3; 5 has a set that 1 lacks, and 7 has no earlier leader."""
    stars = {1: [3, 4, 5, 6], 3: [4, 6], 4: [6], 5: [6, 8], 7: [8]}
    rows = [(leader, i, 10) for leader, others in stars.items() for i in [leader, *others]]
    found = widest_stars(spark.createDataFrame(rows, "leader long, doc_id long, n_shingles long")).collect()
    assert sorted(map(tuple, found)) == [r for r in sorted(rows) if r[0] in (1, 5, 7)]


def test_near_copies_of_one_text_are_compared_in_one_star(spark, monkeypatch):
    words, rows = [f"w{i}" for i in range(300)], []
    for i in range(24):  # texts made up for the test: two copies at a time share a changed word
        at = 9 * (i // 2 + 1)
        rows.append((i, " ".join([*words[:at], f"x{at}", *words[at + 1:], f"y{i}"])))
    store, compared = shingle_join.stored, []

    def counted(df, name):
        kept = store(df, name)
        if name == "star-tasks":
            compared.append(kept.count())
        return kept
    monkeypatch.setattr(shingle_join, "stored", counted)
    found = similar_documents(spark.createDataFrame(rows, "doc_id long, text string"), 3, (9, 10)).collect()
    assert {r.component_id for r in found} == {0}
    assert compared == [len(rows)]
