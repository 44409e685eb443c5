"""Quality filter: repetition rules, then a likelihood ratio against trusted text.

Words and pairs of neighbouring words are hashed into a fixed number of bins.
Two multinomials over the bins are estimated, one from trusted documents and
one from the whole corpus. A document's score is the mean over its words and
pairs of log(trusted / corpus), so its length does not matter, and every document
is kept or dropped by the same fixed threshold.
"""

from __future__ import annotations

from math import log

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pitchside.llm.texts import bound, words

#: Bins of hashed words and word pairs.
BINS = 1 << 14
#: Weight, in words, of the corpus in the trusted estimate: bins without evidence have a ratio near 1.
PRIOR = 20.0 * BINS
#: Trusted documents that the estimate is learned from; the corpus counts cover every document.
TRUSTED_DOCUMENTS = 20_000
#: Lowest mean log ratio of a kept document.
THRESHOLD = -0.05
#: Words in the windows whose repetition is counted.
WINDOW = 5


def bins(tokens: Column) -> Column:
    """The bins of all words and pairs of neighbouring words."""
    single = F.transform(tokens, lambda w: F.pmod(F.xxhash64(w), F.lit(BINS)).cast("int"))
    pairs = F.transform(tokens, lambda w, i: F.pmod(F.xxhash64(w, F.get(tokens, i + 1)), F.lit(BINS)).cast("int"))
    return F.concat(single, F.slice(pairs, F.lit(1), F.greatest(F.size(tokens) - 1, F.lit(0))))


def log_ratios(docs: DataFrame, trusted: DataFrame, documents: int = TRUSTED_DOCUMENTS) -> list[float]:
    """log(trusted / corpus) of every bin, from all ``docs`` and those whose ``doc_id`` is in ``trusted``.

    The trusted estimate takes the ``documents`` ids that hash lowest, so that their list has a
    fixed size and no text is shuffled. Without trusted documents all ratios are 0,
    which keeps everything.
    """
    ids = (trusted.select(F.col("doc_id").alias("_id")).distinct()
           .orderBy(F.xxhash64("_id"), "_id").limit(documents))
    flagged = docs.select("doc_id", "text").join(F.broadcast(ids), F.col("doc_id") == F.col("_id"), "left")
    exploded = flagged.select(F.col("_id").isNotNull().cast("long").alias("good"),
                              F.explode(bound(words(F.col("text")), bins)).alias("bin"))
    counts = {r["bin"]: r for r in exploded.groupBy("bin").agg(
        F.count(F.lit(1)).alias("n"), F.sum("good").alias("good")).collect()}  # BINS rows at most
    total, good = sum(r["n"] for r in counts.values()), sum(r["good"] for r in counts.values())
    if not good:
        return [0.0] * BINS
    return [log((counts[b]["good"] / (counts[b]["n"] / total) + PRIOR) / (good + PRIOR)) if b in counts else 0.0
            for b in range(BINS)]


def repeated_window_words(tokens: Column, n: int = WINDOW) -> Column:
    """How many words lie in ``n``-word windows that a text has twice or more."""
    def covered(windows: Column) -> Column:
        ordered = F.sort_array(F.transform(windows, lambda g, i: F.struct(g.alias("g"), i.alias("i"))))
        twice = bound(ordered, lambda s: F.filter(s, lambda x, k: (
            (x["g"] == F.get(s, k - 1)["g"]) | (x["g"] == F.get(s, k + 1)["g"]))))
        starts = F.sort_array(F.transform(twice, lambda x: x["i"]))
        steps = bound(starts, lambda p: F.transform(p, lambda x, k: F.least(F.lit(n), F.coalesce(F.get(p, k + 1) - x, F.lit(n)))))
        return F.when(F.size(F.array_distinct(windows)) == F.size(windows), F.lit(0)).otherwise(
            F.aggregate(steps, F.lit(0), lambda total, step: total + step))

    windows = F.transform(tokens, lambda w, i: F.xxhash64(w, *[F.get(tokens, i + k) for k in range(1, n)]))
    return bound(F.slice(windows, F.lit(1), F.greatest(F.size(tokens) - (n - 1), F.lit(0))), covered).cast("long")


def judge_quality(docs: DataFrame, ratios: list[float], threshold: float = THRESHOLD) -> DataFrame:
    """Measures and verdict of every document.

    Returns ``doc_id``, ``n_words``, ``word_chars`` (characters in words), ``n_symbols`` (of
    ``#*$%&|<>``), ``n_dup_lines`` (lines with a word that equal an earlier one),
    ``n_repeat_words`` (see :func:`repeated_window_words`), ``base_failed`` (under 10 words, or
    over 20% of them in repeated windows), ``log_ratio`` and ``kept``. Null texts
    have no words and fail. Repeated rows are judged alike, other columns are
    ignored, and an empty table gives no rows.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    full_lines = F.filter(F.split(text, "\\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    table = F.split(F.lit(",".join(map(repr, ratios))), ",").cast("array<double>")

    def measures(tokens: Column) -> Column:
        total = F.aggregate(bins(tokens), F.lit(0.0), lambda sum_, b: sum_ + F.get(table, b))
        return F.struct(F.size(tokens).cast("long").alias("n_words"),
                        F.length(F.array_join(tokens, "")).cast("long").alias("word_chars"),
                        repeated_window_words(tokens).alias("n_repeat_words"),
                        (total / F.greatest(F.size(tokens) * 2 - 1, F.lit(1))).alias("log_ratio"))

    measured = docs.select(
        "doc_id", bound(words(text), measures).alias("m"),
        F.length(F.regexp_replace(text, "[^#*$%&|<>]+", "")).cast("long").alias("n_symbols"),
        bound(full_lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("long").alias("n_dup_lines"))
    failed = (F.col("n_words") < 10) | (F.col("n_repeat_words") * 100 > F.col("n_words") * 20)
    return (measured.select("doc_id", "m.n_words", "m.word_chars", "n_symbols", "n_dup_lines", "m.n_repeat_words",
                            "m.log_ratio").withColumn("base_failed", failed)
            .withColumn("kept", ~F.col("base_failed") & (F.col("log_ratio") >= threshold)))
