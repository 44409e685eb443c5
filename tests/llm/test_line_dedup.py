"""Repeated lines against a comparison of all pairs of lines."""

from __future__ import annotations

import random

import pytest

from pitchside.llm.line_dedup import cut_lines, repeated_lines, sharing_lines, without_repeated_lines


def grams(line: str, n: int) -> frozenset:
    words = [w for w in line.replace("\t", " ").replace("\r", " ").split(" ") if w]
    return frozenset(tuple(words[i:i + n]) for i in range(max(len(words) - n + 1, min(len(words), 1))))


def all_pairs(docs: list[tuple[int, str]], n: int) -> dict[int, list[int]]:
    found, earlier = {}, []
    for doc_id, text in sorted((d for d in docs if d[1] is not None)):
        for line_no, line in enumerate(text.split("\n")):
            own = grams(line, n)
            if own:
                if any(len(own & other) * 5 >= 4 * len(own | other) for other in earlier):
                    found.setdefault(doc_id, []).append(line_no)
                earlier.append(own)
    return found


def near_copies(seed: int) -> list[tuple[int, str]]:
    """Documents made up for the test from lines with a few changed words."""
    rng = random.Random(seed)
    vocabulary = [f"w{i}" for i in range(300)]
    bases = [[rng.choice(vocabulary) for _ in range(rng.choice([3, 5, 6, 12, 30, 31, 80]))] for _ in range(25)]
    docs = []
    for doc_id in range(90):
        lines = []
        for _ in range(rng.randrange(6)):
            words = list(rng.choice(bases)) if rng.random() < 0.7 else rng.choices(vocabulary, k=rng.randrange(1, 20))
            for _ in range(rng.choice([0, 0, 1, 1, 2])):
                words[rng.randrange(len(words))] = rng.choice(vocabulary)
            lines.append(rng.choice([" ", " ", "  ", "\t"]).join(words) + rng.choice(["", "", " ", "\r"]))
        docs.append((doc_id * 3, "\n".join(lines)))
    return docs


@pytest.mark.parametrize("seed", [1, 2])
def test_same_lines_as_all_pairs(spark, seed):
    docs = near_copies(seed) + [(1000, None), (1001, ""), (1002, "\n \n")]
    df = spark.createDataFrame(docs, "doc_id long, text string").repartition(4)
    expected = all_pairs(docs, 5)
    assert {r.doc_id: r.repeated for r in repeated_lines(df).collect()} == expected
    texts = {r.doc_id: r.text for r in without_repeated_lines(df).collect()}
    assert texts == {i: text and "\n".join(x for k, x in enumerate(text.split("\n")) if k not in expected.get(i, []))
                     for i, text in docs}


def test_odd_rows(spark):
    """An empty table, a null id, repeated rows and columns with names that the join uses itself."""
    schema = "doc_id long, text string, key string, line string, place int"
    assert without_repeated_lines(spark.createDataFrame([], schema)).count() == 0
    line, other = "one two three four five six", "x " * 3000
    rows = [(None, line, "k", "l", 1), (5, line, "k", "l", 1), (7, other, None, None, None), (7, other, None, None, None),
            (8, line + "\nshort\n" + other, "k", "l", 2)]
    got = without_repeated_lines(spark.createDataFrame(rows, schema))
    assert got.columns == ["doc_id", "text", "key", "line", "place"]
    assert sorted(((r.doc_id or 0, r.text) for r in got.collect())) == [
        (0, line), (5, ""), (7, other), (7, other), (8, "short")]


def test_short_lines_repeat_the_same_words(spark):
    docs = [(1, "Contents\n\none two three"), (2, "Contents\n\none  two three\none two"), (3, "Contents\n\none two three four"),
            (4, "Contents\none two")]
    got = repeated_lines(spark.createDataFrame(docs, "doc_id long, text string")).collect()
    assert {r.doc_id: r.repeated for r in got} == {2: [0, 2], 3: [0], 4: [0, 1]}


def test_only_numbers_are_shuffled_once_to_find_shared_ngrams(spark):
    docs = spark.createDataFrame([(1, "a b c d e f")], "doc_id long, text string")
    plan = sharing_lines(docs, 5, (4, 5))._jdf.queryExecution().executedPlan().toString()
    assert [line for line in plan.split("\n") if "Exchange" in line and "hashpartitioning" in line and "gram" in line]
    assert plan.count("Exchange") == 1


def test_lines_of_many_texts_at_once():
    texts = ["one two three\n\n four five six seven  eight nine", None, "", "\n \t\nthree\r", "one  two\tthree", "a b a b a b a b a b"]
    lines = cut_lines([t and t.encode() for t in texts], 5)
    assert lines.text.tolist() == [0, 0, 3, 4, 5] and lines.number.tolist() == [0, 2, 2, 0, 0]
    assert lines.size.tolist() == [1, 2, 1, 1, 2]
    assert lines.key[0] == lines.key[3] and len(set(lines.key.tolist())) == 4
    assert [x.strip() for x in lines.content.to_pylist()] == [
        "one two three", "four five six seven  eight nine", "three", "one  two\tthree", "a b a b a b a b a b"]
