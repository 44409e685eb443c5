"""Language identification by prediction by partial matching over bytes.

Every language has a context tree of up to three bytes, frozen after
training. A byte seen after a context has the probability count / (bytes +
distinct bytes); the rest is the escape probability, which goes to the shorter
context, shared among the bytes that the longer one has not seen. So
probabilities sum to one, and minus the logarithm of a text's probability is its
exact code length. The language that codes a text shortest is its prediction.

The trees are flattened into tables before scoring: one score per language for
every seen string of four bytes, and dense tables for the shorter contexts.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Labelled documents per language that the trees are learned from.
TRAINING_DOCUMENTS = 400
#: Parts that the documents of a language are dealt into to find those.
PARTS = 64
#: Most frequent bytes with a code of their own; the rest share the last code.
SYMBOLS = 96
#: Bytes that are scored at once.
CHUNK = 1 << 18
UNKNOWN = "und"

_MULTIPLIER = np.uint32(2654435761)


@dataclass(frozen=True)
class ContextTrees:
    """Flattened trees: natural logarithms of probabilities, one column per language."""

    languages: list[str]
    code: np.ndarray  # byte -> symbol
    triples: np.ndarray  # (symbol**3, languages): the last byte after the two before it
    escapes: np.ndarray  # (symbol**3, languages): escape from the context of three bytes
    slots: np.ndarray  # hash -> first row of seen strings with it
    seen: np.ndarray  # strings of four symbols, by hash
    scores: np.ndarray  # their scores
    longest: int  # most strings with one hash

    def code_lengths(self, text: bytes) -> np.ndarray:
        """Natural-log code length of a whole text in every language, after a leading space."""
        raw, total = np.frombuffer(text, np.uint8), np.zeros(len(self.languages))
        n = np.int32(SYMBOLS)
        before = np.full(3, self.code[32], np.int32)
        for at in range(0, len(raw), CHUNK):
            s = np.concatenate([before, self.code[raw[at:at + CHUNK]]])
            before = s[-3:]
            context = (s[:-3] * n + s[1:-2]) * n + s[2:-1]
            whole = context * n + s[3:]
            row = self.slots[(whole.astype(np.uint32) * _MULTIPLIER) >> np.uint32(32 - _bits(self.slots))]
            found = self.seen[row] == whole
            for _ in range(self.longest - 1):
                row = np.where(found, row, row + 1)
                found = self.seen[row] == whole
            total += self.scores[row[found]].sum(axis=0, dtype=np.float64)
            rest = ~found
            total += (self.triples[(s[1:-2][rest] * n + s[2:-1][rest]) * n + s[3:][rest]].sum(axis=0, dtype=np.float64)
                      + self.escapes[context[rest]].sum(axis=0, dtype=np.float64))
        return -total


def _bits(slots: np.ndarray) -> int:
    return len(slots).bit_length() - 1


def fit_trees(counts: dict[str, tuple[np.ndarray, np.ndarray]]) -> ContextTrees:
    """Trees from the strings of four bytes (as numbers, first byte highest) of each language and their counts."""
    languages = sorted(counts)
    if not languages:
        none = np.zeros(0, np.int32)
        return ContextTrees([], none, none, none, none, none, none, 1)
    frequency = np.zeros(256)
    for strings, number in counts.values():
        frequency += np.bincount((strings & 255).astype(np.int64), number, 256)
    code = np.full(256, SYMBOLS - 1, np.int32)
    common = np.argsort(-frequency, kind="stable")[:SYMBOLS - 1]
    code[common] = np.arange(SYMBOLS - 1)
    if frequency[32] == 0:
        code[32] = SYMBOLS - 1

    n, coded, tables = SYMBOLS, {}, []
    for language in languages:
        strings, number = counts[language]
        s = [code[(strings >> shift) & 255].astype(np.int64) for shift in (24, 16, 8, 0)]
        whole, inverse = np.unique(((s[0] * n + s[1]) * n + s[2]) * n + s[3], return_inverse=True)
        coded[language] = whole, np.bincount(inverse, number, len(whole))

    def extend(shorter: np.ndarray, number: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Probabilities (context, symbol) from counts, and escapes shared by the unseen symbols of ``shorter``."""
        hit = number > 0
        distinct, total = hit.sum(axis=1), number.sum(axis=1)
        left = np.maximum(1 - (shorter * hit).sum(axis=1), 1e-12)
        full = distinct == number.shape[1]  # nothing to escape to
        scale = total + np.where(full, 0, distinct)
        escape = np.where(total > 0, distinct / np.maximum(scale, 1) / left, 1.0)
        return np.where(hit, number / np.maximum(scale, 1)[:, None], shorter * escape[:, None]), escape

    for language in languages:
        whole, number = coded[language]
        order1 = np.bincount(whole % n, number, n)[None, :]
        order2 = np.bincount(whole % n**2, number, n**2).reshape(n, n)
        order3 = np.bincount(whole % n**3, number, n**3).reshape(n * n, n)
        p1, _ = extend(np.full((1, n), 1 / n), order1)
        p2, _ = extend(np.repeat(p1, n, axis=0), order2)
        p3, _ = extend(np.tile(p2, (n, 1)), order3)
        context, last = np.divmod(whole, n)
        low = p3[context % n**2, last]
        distinct, total = np.bincount(context, minlength=n**3), np.bincount(context, number, n**3)
        left = np.maximum(1 - np.bincount(context, low, n**3), 1e-12)
        scale = total + np.where(distinct == n, 0, distinct)
        escape = np.where(total > 0, distinct / np.maximum(scale, 1) / left, 1.0)
        tables.append((p3.reshape(-1), escape, whole, number / scale[context]))

    triples = np.log(np.stack([t[0] for t in tables], axis=1))
    escapes = np.log(np.stack([t[1] for t in tables], axis=1))
    seen = np.unique(np.concatenate([t[2] for t in tables]))
    scores = triples[seen % n**3] + escapes[seen // n]
    for column, (_, _, whole, probability) in enumerate(tables):
        scores[np.searchsorted(seen, whole), column] = np.log(probability)

    bits = max(10, len(seen).bit_length() + 1)
    hashed = (seen.astype(np.uint32) * _MULTIPLIER) >> np.uint32(32 - bits)
    order = np.argsort(hashed, kind="stable")
    slots = np.searchsorted(hashed[order], np.arange(1 << bits)).astype(np.int32)
    longest = int(np.bincount(hashed).max()) if len(seen) else 1
    end = np.full(longest + 1, -1, np.int32)  # rows past the last string match nothing
    return ContextTrees(languages, code, triples.astype(np.float32), escapes.astype(np.float32), slots,
                        np.concatenate([seen[order].astype(np.int32), end]),
                        np.concatenate([scores[order], np.zeros((len(end), len(languages)))]).astype(np.float32), longest)


def count_strings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Strings of four bytes per language in rows of ``lang, text``, each text after three spaces."""
    for batch in batches:
        languages, texts = batch.column(0).to_pylist(), batch.column(1).to_pylist()
        for language in sorted(set(languages)):
            held = [np.frombuffer(b"   " + t.encode(), np.uint8).astype(np.int64)
                    for own, t in zip(languages, texts) if own == language]
            strings, number = np.unique(np.concatenate(
                [(b[:-3] << 24) | (b[1:-2] << 16) | (b[2:-1] << 8) | b[3:] for b in held]), return_counts=True)
            yield pa.RecordBatch.from_arrays(
                [pa.array([language] * len(strings)), pa.array(strings), pa.array(number)], names=["lang", "string", "n"])


def training_rows(labelled: DataFrame, documents: int = TRAINING_DOCUMENTS) -> DataFrame:
    """``lang`` and ``text`` of the ``documents`` rows of each language whose ids hash lowest."""
    by_hash = [F.xxhash64("doc_id"), F.col("doc_id")]
    # The lowest of every part of a language come first, so that no task reads a whole language.
    of_part = Window.partitionBy("lang", F.pmod(by_hash[0], F.lit(PARTS))).orderBy(*by_hash)
    lowest = Window.partitionBy("lang").orderBy(*by_hash)
    usable = labelled.where(F.col("lang").isNotNull() & F.col("text").isNotNull())
    chosen = usable.select("doc_id", "lang")
    for rows in (of_part, lowest):
        chosen = chosen.withColumn("_place", F.row_number().over(rows)).where(F.col("_place") <= documents)
    # These few ids go to the texts; a join by shuffling would move every text of the corpus.
    chosen = F.broadcast(chosen.select("doc_id", "lang"))
    return usable.join(chosen, ["doc_id", "lang"], "left_semi").select("lang", "text")


def learn_trees(labelled: DataFrame, documents: int = TRAINING_DOCUMENTS) -> ContextTrees:
    """Trees from rows of ``doc_id, lang, text``.

    Learning is bounded, see :func:`training_rows`. Bytes are counted by tasks; only counts of
    distinct strings of four bytes reach the driver. Rows without a language or text are left out.
    """
    counts = (training_rows(labelled, documents).mapInArrow(count_strings, "lang string, string long, n long")
              .groupBy("lang", "string").agg(F.sum("n").alias("n")).toPandas())
    return fit_trees({language: (rows["string"].to_numpy(np.int64), rows["n"].to_numpy(np.float64))
                      for language, rows in counts.groupby("lang")})


def has_letter(text: Column) -> Column:
    """Whether a text has a letter of any script; false for null."""
    return F.coalesce(text.rlike(r"\p{L}"), F.lit(False))


def predict_languages(docs: DataFrame, trees: ContextTrees) -> DataFrame:
    """Adds ``lang_pred``, ``score`` and ``bits_per_byte`` to every row of ``docs``.

    The score is the probability of the predicted language given the text,
    if all were equally likely before. A text that is null or has no letter is
    ``und`` with score 0, as is every text if no language was learned. Only
    ``text`` is looked at; columns with one of the three names are replaced.
    """
    added = ("lang_pred", "score", "bits_per_byte")
    held = docs.sparkSession.sparkContext.broadcast(trees)

    @F.pandas_udf("lang_pred string, score double, bits_per_byte double")
    def predict(texts: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        model = held.value
        for batch in texts:
            rows = []
            for text in batch:
                if text is None or not model.languages:
                    rows.append((UNKNOWN, 0.0, None))
                    continue
                raw = text.encode()
                lengths = model.code_lengths(raw)
                best = int(lengths.argmin())
                rows.append((model.languages[best], float(1 / np.exp(lengths[best] - lengths).sum()),
                             float(lengths[best] / np.log(2) / max(1, len(raw)))))
            yield pd.DataFrame(rows, columns=list(added))

    columns = [docs[c] for c in docs.columns if c.lower() not in added]
    readable = F.when(has_letter(docs["text"]), docs["text"])
    return docs.select(*columns, predict(readable).alias("_p")).select("*", "_p.*").drop("_p")
