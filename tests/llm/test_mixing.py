"""Source targets against repeated resharing, and the mix against its promises."""

from __future__ import annotations

import random
from collections import Counter, defaultdict

import pytest

from pitchside.llm.mixing import copies_per_document, document_sizes, mixed_documents, source_targets


def reshared(sizes: dict, weights: dict, share: float, ceiling: float) -> dict:
    """Targets by giving the excess over each ceiling to the sources below theirs, again and again."""
    targets, open_ = dict.fromkeys(sizes, 0.0), set(sizes)
    left = share * sum(sizes.values())
    while left > 1e-9 and open_:
        total = sum(weights[s] for s in open_)
        for s in open_:
            targets[s] += left * weights[s] / total
        left = sum(max(0.0, targets[s] - ceiling * sizes[s]) for s in open_)
        targets = {s: min(t, ceiling * sizes[s]) for s, t in targets.items()}
        open_ = {s for s in open_ if targets[s] < ceiling * sizes[s]}
    return targets


@pytest.mark.parametrize("seed", range(4))
def test_targets(spark, seed):
    rng = random.Random(seed)
    sizes = {f"s{i}": rng.choice([0, 10, 300, 5000, 90000]) for i in range(9)}
    weights = {s: rng.choice([5.0, 2.0, 1.0]) for s in sizes}
    df = spark.createDataFrame([(s, n, weights[s]) for s, n in sizes.items()], "source string, source_size long, weight double")
    got = {r.source: r.target for r in source_targets(df, 1.5, 2.0).collect()}
    assert got == pytest.approx(reshared(sizes, weights, 1.5, 2.0))


def documents(spark, seed: int = 0, count: int = 3000):
    rng = random.Random(seed)
    rows = [(i, rng.choice(["a", "a", "a", "b", "é", None]), " ".join(["w"] * rng.randrange(80))) for i in range(count)]
    return spark.createDataFrame(rows, "doc_id long, source string, text string").repartition(3)


def test_every_source_comes_near_its_target(spark):
    docs = documents(spark)
    plan = copies_per_document(document_sizes(docs)).collect()
    taken, targets = defaultdict(int), {}
    for r in plan:
        assert 0 <= r["copies"] <= 2
        taken[r.source] += r["size"] * r["copies"]
        targets[r.source] = r.target
    assert sum(targets.values()) == pytest.approx(1.5 * sum(r["size"] for r in plan))
    for source, target in targets.items():
        assert taken[source] == pytest.approx(target, rel=0.01)
    again = copies_per_document(document_sizes(docs.repartition(7))).collect()
    assert sorted(map(str, plan)) == sorted(map(str, again))
    rows = Counter(r.doc_id for r in mixed_documents(docs).collect())
    assert rows == Counter({r.doc_id: r["copies"] for r in plan if r["copies"]})


def test_odd_rows(spark):
    schema = "doc_id long, source string, text string, size int, copies int, target int"
    assert mixed_documents(spark.createDataFrame([], schema)).count() == 0
    rows = [(None, None, "a b", 1, 1, 1), (1, "s", None, 1, 1, 1), (2, "s", "x " * 9000, 1, 1, 1), (2, "s", "x " * 9000, 1, 1, 1)]
    df = spark.createDataFrame(rows, schema)
    got = mixed_documents(df).collect()
    assert {tuple(r) for r in got} <= set(rows) and mixed_documents(df).columns == df.columns
    assert len(copies_per_document(document_sizes(df)).collect()) == 4
