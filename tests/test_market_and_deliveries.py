"""Transfer ranks, release clauses and delivered files against SQL, direct solutions and small cases by hand."""

from __future__ import annotations

import random
import statistics

import numpy as np
import pytest

from pitchside.operators import medians
from pitchside.operators.deliveries import delivered_changes, field_types
from pitchside.operators.transfer_rank import club_transfer_rank
from pitchside.plans import deliveries, feed, market
from pitchside.schemas import PLAYER_COLUMNS, PLAYER_SCHEMA
from tests.oracle import assert_same_rows

CASES = [(deliveries.delivered_player_changes, deliveries.DELIVERED_PLAYER_CHANGES_SQL),
         (deliveries.infer_file_schema, deliveries.INFER_FILE_SCHEMA_SQL),
         (market.release_clause_premium, market.RELEASE_CLAUSE_PREMIUM_SQL)]


@pytest.mark.parametrize("job,sql", CASES, ids=[j.__name__ for j, _ in CASES])
@pytest.mark.parametrize("tables,duck", [("sf001", "duck_sf001"), ("odd", "duck_odd")])
def test_matches_sql(spark, request, tables, duck, job, sql):
    assert assert_same_rows(job(spark, request.getfixturevalue(tables)), request.getfixturevalue(duck), sql) > 0


def solved(transfers):
    """The scores by solving the linear system directly."""
    clubs = sorted({c for pair in transfers for c in pair})
    at, n = {c: i for i, c in enumerate(clubs)}, len(clubs)
    passed = np.zeros((n, n))
    for left, joined in transfers:
        passed[at[joined], at[left]] += 1
    leaving = passed.sum(axis=0)
    passed = np.where(leaving > 0, passed / np.maximum(leaving, 1), 1 / n)
    return dict(zip(clubs, np.linalg.solve(np.eye(n) - 0.85 * passed, np.full(n, 0.15 / n))))


@pytest.mark.parametrize("tables", ["sf0001", "odd"])
def test_transfer_rank_equals_the_direct_solution(spark, request, tables):
    folder = request.getfixturevalue(tables)
    transfers = [(left, r.to_club_team_id) for r in feed.transfer_moves(spark, folder).collect() for left in r.from_club_ids]
    got, want = {r.club_team_id: r for r in market.club_transfer_rank(spark, folder).collect()}, solved(transfers)
    assert got.keys() == want.keys() and sum(r.score for r in got.values()) == pytest.approx(1, rel=1e-9)
    assert all(got[c].score == pytest.approx(want[c], rel=1e-3) for c in want)
    assert all(r.arrivals == sum(joined == c for _, joined in transfers) for c, r in got.items())


def test_transfer_rank_of_a_circle_a_hub_and_nothing(spark):
    schema = "from_club_ids array<long>, to_club_team_id long"
    rows = [([1], 2), ([2], 1), ([1, 3], 2), ([], 9), *[([k], 1) for k in range(10, 40)]]
    got = {r.club_team_id: r.score for r in club_transfer_rank(spark.createDataFrame(rows, schema)).collect()}
    assert got == pytest.approx(solved([(left, to) for lefts, to in rows for left in lefts]), rel=1e-3)
    assert club_transfer_rank(spark.createDataFrame([([], 9)], schema)).count() == 0


@pytest.mark.parametrize("accuracy", [10_000, 20])
def test_medians_equal_a_sort(spark, monkeypatch, accuracy):
    monkeypatch.setattr(medians, "ACCURACY", accuracy)
    rng = random.Random(5)
    groups = {"one": [3.5], "two": [1.0, 2.0], "ties": [1.5] * 5000 + [0.1, 9.0],
              "large": [rng.lognormvariate(0, 2) for _ in range(30_000)], "even": [float(k) for k in range(1000)]}
    rows = spark.createDataFrame([(g, v) for g, values in groups.items() for v in values], "g string, v double")
    got = {r.g: (r.rows, r.median) for r in medians.exact_medians(rows, "g", "v").collect()}
    assert got == {g: (len(v), statistics.median(v)) for g, v in groups.items()}
    assert medians.exact_medians(rows.limit(0), "g", "v").count() == 0


def test_delivered_changes_by_hand(spark):
    def line(player, wage="5", name="A", age="30"):
        fields = dict.fromkeys(PLAYER_COLUMNS, "null") | {"player_id": player, "wage_eur": wage, "club_name": name, "age": age}
        return ";".join(fields.values())
    lines = [("players/a", 1, line("1", wage="9")), ("players/b", 1, line("1")), ("players/b", 2, line("2", name="a", age="")),
             ("players/b", 3, line("3")), ("players/b", 4, line("4", wage="junk")), ("players/b", 5, line("5", wage="8"))]
    known = [dict.fromkeys(PLAYER_COLUMNS) | {"player_id": p, "wage_eur": w, "club_name": "A", "age": 30}
             for p, w in [(1, 5), (2, 5), (5, 7), (5, 8), (6, 1), (None, 1)]]
    got = delivered_changes(spark.createDataFrame(lines, "file string, line_no long, line string"),
                            spark.createDataFrame(known, PLAYER_SCHEMA)).collect()
    assert sorted(map(tuple, got)) == [(2, "changed", ["age", "club_name"]), (3, "new", [])]


def test_types_of_awkward_values(spark):
    columns = [["1", "-2"], ["1", "3000000000"], ["+1", "8.0"], ["2024-02-29", "null"], ["2024-02-30", "2024-01-01"],
               ["", "null"], ["99999999999999999999", "1"], [" 1", "2"], ['"a;""b"', '"7"']]
    lines = [("x/y/part", i, ";".join(c[i] for c in columns) + "\r") for i in (0, 1)] + [("part", 1, ""), ("part", 2, "5;")]
    got = field_types(spark.createDataFrame(lines, "file string, line_no long, line string")).collect()
    types = {(r.folder, r.position): r.inferred_type for r in got}
    assert [types[("x/y", i)] for i in range(9)] == ["int", "bigint", "double", "date", "string", "string", "double", "string", "string"]
    assert types[("", 0)] == "int" and types[("", 1)] == "string" and len(types) == 11
    assert all(r.filled == r.whole_numbers + r.decimals + r.dates + r.texts for r in got)
