"""Quality measures and log ratios against plain Python."""

from __future__ import annotations

import random
import re
from collections import Counter

import pytest

from pitchside.llm.quality_rules import BINS, judge_quality, log_ratios


def measures(text: str | None) -> tuple:
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows = Counter(tuple(words[i:i + 5]) for i in range(len(words) - 4))
    marked = {i + k for i in range(len(words) - 4) if windows[tuple(words[i:i + 5])] > 1 for k in range(5)}
    lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    failed = len(words) < 10 or 100 * len(marked) > 20 * len(words)
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(marked), failed)


def test_measures_match_plain_python(spark):
    rng = random.Random(8)
    texts = []
    for _ in range(300):
        words = rng.choices(["a", "bb", "é", "#x", "d|", "中"], k=rng.randrange(60))
        text = "".join(w + rng.choice([" ", " ", " ", "  ", "\n", "\t", "\r\n"]) for w in words)
        texts.append(text + (text[:len(text) // 2] if rng.random() < 0.3 else ""))
    texts += [None, "", " \n ", "a", "x " * 20_000, "a b c d e\na b c d e", "a b c d e f a b c d e f g h"]
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(4)
    got = {r.doc_id: tuple(r)[1:6] + (r.base_failed,) for r in judge_quality(df, [0.0] * BINS).collect()}
    assert got == {i: measures(t) for i, t in enumerate(texts)}


def test_trusted_words_raise_the_score(spark):
    good, bad = "the quiet river runs past old stone houses every morning " * 3, "click buy now win cash prize offer deal free money " * 3
    rows = [(i, (good if i % 2 else bad) + f"n{i}") for i in range(4000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    ratios = log_ratios(docs, docs.where("doc_id % 2 = 1 and doc_id < 3000"))
    scores = {r.doc_id: r.log_ratio for r in judge_quality(docs, ratios).collect()}
    assert min(v for i, v in scores.items() if i % 2) > 0 > max(v for i, v in scores.items() if i % 2 == 0)


def test_keeps_good_documents(spark, sf001):
    docs, labels = (spark.read.parquet(f"{sf001}/{t}.parquet") for t in ("documents", "labels"))
    trusted = labels.where("quality = 1 and doc_id % 2 = 0")
    judged = judge_quality(docs, log_ratios(docs, trusted)).where("not base_failed").join(labels.where("doc_id % 2 = 1"), "doc_id")
    good, bad = (judged.where(f"quality = {q}").agg({"kept": "count"}).first()[0] for q in (1, 0))
    kept_good, kept_bad = (judged.where(f"quality = {q} and kept").count() for q in (1, 0))
    assert kept_good >= 0.97 * good and kept_bad <= 0.6 * bad


def test_odd_rows(spark):
    schema = "doc_id long, text string, m string, n_words string"
    docs = spark.createDataFrame([(None, "a b", "x", "y"), (1, None, None, None), (1, None, None, None)], schema)
    got = judge_quality(docs, log_ratios(docs, docs.where("doc_id is null"))).collect()
    assert sorted((r.doc_id or 0, r.n_words, r.kept) for r in got) == [(0, 2, False), (1, 0, False), (1, 0, False)]
    assert judge_quality(docs.limit(0), log_ratios(docs.limit(0), docs)).count() == 0
    assert pytest.approx(0) == sum(log_ratios(docs.limit(0), docs))
