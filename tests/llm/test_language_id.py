"""Context trees against a direct reading of their definition, and accuracy on held-out documents."""

from __future__ import annotations

import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from pitchside.llm.language_id import SYMBOLS, fit_trees, learn_trees, predict_languages, training_rows


def strings(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    counts = Counter(int.from_bytes((b"   " + t)[i:i + 4], "big") for t in texts for i in range(len(t)))
    return np.array(list(counts), np.int64), np.array(list(counts.values()), np.float64)


def test_code_lengths_follow_the_definition():
    rng = random.Random(1)
    texts = {lang: ["".join(rng.choices(letters, k=200)).encode() for _ in range(5)]
             for lang, letters in (("x", "aab cd"), ("y", "abcee f"))}
    trees = fit_trees({lang: strings(t) for lang, t in texts.items()})

    def probability(counts: Counter, context: bytes, symbol: int) -> float:
        """Escapes from the longest context down, each shared among the bytes not seen there."""
        if context is None:
            return 1 / SYMBOLS
        shorter = context[1:] if context else None
        seen = {s: n for (c, s), n in counts[len(context)].items() if c == context}
        if not seen:
            return probability(counts, shorter, symbol)
        total = sum(seen.values()) + len(seen)
        if symbol in seen:
            return seen[symbol] / total
        left = 1 - sum(probability(counts, shorter, s) for s in seen)
        return len(seen) / total / left * probability(counts, shorter, symbol)

    text = b"abc fed zz"
    for lang, length in zip(trees.languages, trees.code_lengths(text)):
        padded = [b"   " + t for t in texts[lang]]
        counts = {n: Counter((t[i - n:i], t[i]) for t in padded for i in range(3, len(t))) for n in range(4)}
        # "z" is new to both languages and has the code of the least frequent bytes, as one symbol.
        expected = -sum(np.log(probability(counts, (b"   " + text)[i:i + 3], text[i])) for i in range(len(text)))
        assert length == pytest.approx(expected, rel=1e-3)


def test_accuracy_on_held_out_documents(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    rest = F.pmod(F.xxhash64("doc_id"), F.lit(3)) == 0
    got = predict_languages(docs.where(rest), learn_trees(docs.where(~rest))).select("lang", "lang_pred", "score").collect()
    assert sum(r.lang == r.lang_pred for r in got) / len(got) > 0.97
    assert all(0 <= r.score <= 1 for r in got)


def test_odd_rows(spark):
    schema = "doc_id long, lang string, text string, score string"
    learned = spark.createDataFrame([(1, "en", "the cat and the dog", "x"), (2, "de", "der Hund und die Katze", "x"),
                                     (3, None, "x", "x"), (4, "en", None, "x"), (5, "de", "", "x")], schema)
    rows = [(1, None, None, "x"), (2, None, "", "x"), (3, None, "123 !?", "x"), (4, None, "the dog", "x"), (4, None, "the dog", "x"),
            (None, None, "und der " * 300_000, "x")]
    df = spark.createDataFrame(rows, schema)
    got = predict_languages(df, learn_trees(learned))
    assert got.columns == ["doc_id", "lang", "text", "lang_pred", "score", "bits_per_byte"]
    assert sorted((r.doc_id or 0, r.lang_pred) for r in got.collect()) == [
        (0, "de"), (1, "und"), (2, "und"), (3, "und"), (4, "en"), (4, "en")]
    assert got.limit(0).count() == 0
    nothing = learn_trees(learned.limit(0))
    assert {r.lang_pred for r in predict_languages(df, nothing).collect()} == {"und"}


def test_training_rows_are_found_without_shuffling_the_texts(spark):
    docs = spark.range(300).selectExpr("id as doc_id", "if(id % 2 = 0, 'x', 'y') as lang", "concat('text ', id) as text")
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")  # as if the tables were large
    try:
        rows = training_rows(docs, 20)
        plan = rows._jdf.queryExecution().executedPlan().toString()
        assert Counter(r["lang"] for r in rows.collect()) == {"x": 20, "y": 20}
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan
