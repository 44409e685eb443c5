"""Removing lines that repeat an earlier line of the corpus, exactly or nearly.

An exact set-similarity join on the sets of word n-grams of the lines:

1. Two sets of a given Jaccard similarity share one of their first few n-grams
   in any common order. Ordered by hash, this leaves only lines that
   share such an n-gram with another line. Copies of a line do, too.
2. Equal lines among them collapse to a class with its first place in the corpus.
3. The n-grams of those classes are ordered by rarity, so shared boilerplate comes
   last, and joined on the prefix again. Pairs must pass the length filter, the
   positional filter (what follows the common n-gram must suffice) and the parity
   filter: two sets differ in at least as many n-grams as their 64 parities differ.
4. The similarity of the remaining pairs is computed on their whole sets.

Of two similar lines the later one goes.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pitchside.llm.hashes import BASE, LETTERS, mix
from pitchside.sources.workspace import stored

#: Counters of n-grams that tell common ones from rare ones; their number is fixed.
RARITY_BINS = 1 << 16
#: Bits that mark the lines and n-grams worth a closer look; with more of them than that, others pass as well.
MARK_BITS = 1 << 26
#: Bytes of text, about, that a task cuts into lines at once.
PART_BYTES = 1 << 18

#: Values of the bytes in words; those between words count nothing.
_IN_WORDS = LETTERS.copy()
_IN_WORDS[[9, 10, 11, 12, 13, 32]] = 0


class Lines(NamedTuple):
    """The lines with a word of several texts: hashes of their words and their sets of n-grams."""

    text: np.ndarray  # which text a line is in
    number: np.ndarray  # from 0 in its text
    key: np.ndarray  # equal for lines of the same words
    size: np.ndarray  # distinct n-grams of the line
    grams: np.ndarray  # those of all lines, in order within each
    content: pa.Array  # with the line feed


def _within(sizes: np.ndarray) -> np.ndarray:
    """Positions from 0 in consecutive runs of the given sizes."""
    return np.arange(sizes.sum()) - np.repeat(np.cumsum(sizes) - sizes, sizes)


def cut_lines(texts: list[bytes | None], n: int) -> Lines:
    """Lines, words and ``n``-grams of all texts at once; a line of fewer words is one n-gram."""
    joined = b"".join(part for text in texts for part in (text or b"", b"\n"))
    raw = np.frombuffer(joined, np.uint8)
    feeds = np.flatnonzero(raw == 10)
    in_word = _IN_WORDS[raw] != 0
    starts = np.flatnonzero(in_word & ~np.r_[False, in_word[:-1]])
    if not len(starts):
        none = np.zeros(0, np.int64)
        return Lines(none, none, none, none, none, pa.array([], pa.string()))

    # A word is the sum of its bytes' values, each times a power for its place in the word.
    spans = np.diff(np.r_[starts, len(raw)])
    powers = np.full(spans.max(), BASE, np.uint64)
    powers[0] = 1
    place = _within(spans)
    words = mix(np.add.reduceat(_IN_WORDS[raw[starts[0]:]] * np.multiply.accumulate(powers)[place], starts - starts[0]))

    line_of = np.searchsorted(feeds, starts)
    first = np.flatnonzero(np.r_[True, np.diff(line_of) != 0])
    lines, counts = line_of[first], np.diff(np.r_[first, len(starts)])
    key = np.add.reduceat(mix(words + mix(_within(counts).astype(np.uint64) + np.uint64(1))), first)

    per_line = np.maximum(counts - (n - 1), 1)
    at = np.repeat(first, per_line) + _within(per_line)
    ends = np.repeat(first + counts, per_line)
    grams = words[at]
    for k in range(1, n):
        more = at + k < ends
        grams = np.where(more, mix(grams * np.uint64(BASE) + words[np.where(more, at + k, at)]), grams)
    owner = np.repeat(np.arange(len(lines)), per_line)
    grams = grams.view(np.int64)
    order = np.lexsort((grams, owner))
    grams, owner = grams[order], owner[order]
    distinct = np.r_[True, (np.diff(grams) != 0) | (np.diff(owner) != 0)]
    grams, size = grams[distinct], np.bincount(owner[distinct], minlength=len(lines))

    text_starts = np.cumsum([0] + [len(text or b"") + 1 for text in texts[:-1]])
    text = np.searchsorted(text_starts, starts[first], "right") - 1
    number = lines - np.searchsorted(feeds, text_starts)[text]
    content = pa.StringArray.from_buffers(len(feeds), pa.py_buffer(np.r_[0, feeds + 1].astype(np.int32)), pa.py_buffer(joined))
    return Lines(text, number, key.view(np.int64), size, grams, content.take(pa.array(lines)))


def _parts(batches: Iterator[pa.RecordBatch], n: int) -> Iterator[tuple[pa.RecordBatch, Lines]]:
    """Batches in parts of about ``PART_BYTES``, each with the lines of its last column."""
    for batch in batches:
        texts = batch.column(batch.num_columns - 1)
        part = np.cumsum(pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False).astype(np.int64)) // PART_BYTES
        edges = np.r_[0, np.flatnonzero(np.diff(part)) + 1, len(part)]
        for low, high in zip(edges[:-1], edges[1:]):
            if low < high:
                yield batch.slice(low, high - low), cut_lines(texts.slice(low, high - low).cast(pa.binary()).to_pylist(), n)


def prefix_size(size: np.ndarray, similarity: tuple[int, int]) -> np.ndarray:
    """Of how many n-grams, in any common order, similar sets share at least one."""
    part, whole = similarity
    return size - (size * part + whole - 1) // whole + 1


def sharing_lines(docs: DataFrame, n: int, similarity: tuple[int, int]) -> DataFrame:
    """Keys of lines that share an n-gram of their prefix, in the order of hashes, with another line;
    they can come several times.

    Only pairs of numbers are shuffled, once, and copies of a line in one part of a batch are combined before that.
    """
    def prefixes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, lines in _parts(batches, n):
            keys, first, copies = np.unique(lines.key, return_index=True, return_counts=True)
            starts, taken = (np.cumsum(lines.size) - lines.size)[first], prefix_size(lines.size[first], similarity)
            again = copies > 1  # a line and its copies stand there twice
            yield pa.RecordBatch.from_arrays([
                pa.array(np.r_[lines.grams[np.repeat(starts, taken) + _within(taken)], lines.grams[starts[again]]]),
                pa.array(np.r_[np.repeat(keys, taken), keys[again]])], names=["gram", "key"])

    def neighbours(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        gram = key = np.zeros(0, np.int64)
        for batch in batches:
            gram, key = np.r_[gram[-1:], batch.column(0).to_numpy()], np.r_[key[-1:], batch.column(1).to_numpy()]
            same = gram[1:] == gram[:-1]
            yield pa.RecordBatch.from_arrays([pa.array(np.unique(key[np.r_[same, False] | np.r_[False, same]]))], names=["key"])

    grams = docs.select("text").mapInArrow(prefixes, "gram long, key long")
    return grams.repartition("gram").sortWithinPartitions("gram").mapInArrow(neighbours, "key long")


def marked(numbers: DataFrame) -> np.ndarray:
    """A fixed number of bits, set where the only column of ``numbers`` modulo ``MARK_BITS`` points, in words of 64."""
    bit = F.pmod(F.col(numbers.columns[0]), F.lit(MARK_BITS)).alias("bit")
    found = (numbers.select(bit).groupBy(F.shiftright("bit", 6).alias("word"))
             .agg(F.bit_or(F.expr("shiftleft(1L, cast(bit % 64 as int))")).alias("bits")).toArrow())
    marks = np.zeros(MARK_BITS // 64, np.int64)
    marks[found["word"].to_numpy()] = found["bits"].to_numpy()
    return marks


def is_marked(marks: np.ndarray, numbers: np.ndarray) -> np.ndarray:
    """Which numbers were marked, and a few others."""
    bit = numbers % MARK_BITS
    return (marks[bit >> 6] >> (bit & 63)) & 1 == 1


def marked_lines(docs: DataFrame, n: int, marks: np.ndarray) -> DataFrame:
    """Lines with a word that ``marks`` let pass: ``key`` (a 64-bit hash of their words), ``place`` and ``line``.

    A place is the document's id, the line's number from 0 and a hash of the whole text.
    """
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, lines in _parts(batches, n):
            keep = np.flatnonzero(is_marked(marks, lines.key))
            of = pa.array(lines.text[keep])
            yield pa.RecordBatch.from_arrays([
                part.column(0).take(of), part.column(1).take(of), pa.array(lines.number[keep].astype(np.int32)),
                pa.array(lines.key[keep]), lines.content.take(pa.array(keep))], names=["doc_id", "text_hash", "line_no", "key", "line"])

    schema = T.StructType([docs.schema["doc_id"], T.StructField("text_hash", T.LongType()), T.StructField("line_no", T.IntegerType()),
                           T.StructField("key", T.LongType()), T.StructField("line", T.StringType())])
    return (docs.select("doc_id", F.xxhash64("text").alias("text_hash"), "text").mapInArrow(cut, schema)
            .select("key", F.struct("doc_id", "line_no", "text_hash").alias("place"), "line"))


def rarity_levels(sets: DataFrame, n: int) -> np.ndarray:
    """How common the n-grams of each of ``RARITY_BINS`` bins are, as powers of two."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(RARITY_BINS, np.int64)
        for _, lines in _parts(batches, n):
            counts += np.bincount(lines.grams % RARITY_BINS, minlength=RARITY_BINS)
        yield pa.RecordBatch.from_arrays([pa.array(np.flatnonzero(counts)), pa.array(counts[counts > 0])], names=["bin", "n"])

    found = sets.select("line").mapInArrow(count, "bin long, n long").groupBy("bin").agg(F.sum("n").alias("n")).toArrow()
    levels = np.zeros(RARITY_BINS, np.int64)
    levels[found["bin"].to_numpy()] = np.round(np.log2(found["n"].to_numpy()))
    return levels


def rare_prefixes(sets: DataFrame, n: int, similarity: tuple[int, int]) -> DataFrame:
    """The rarest n-grams of every line that similar lines share at least one of, as ``key, place, size, parities, at, gram, common``.

    Those that no other line has are left out, and ``common`` tells which more than two have; both are known from
    marks, so some rows are there, or common, without need.
    ``gram`` is the n-gram's rarity and then its hash, packed into one number. Bit i of ``parities``
    says if the line has an odd number of n-grams whose hash starts with i.
    """
    levels = rarity_levels(sets, n)

    def prefixes(lines: Lines) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Line, position and n-gram."""
        starts = np.cumsum(lines.size) - lines.size
        rank = (levels[lines.grams % RARITY_BINS] << 57) | (lines.grams.view(np.uint64) >> np.uint64(7)).view(np.int64)
        rank = rank[np.lexsort((rank, np.repeat(np.arange(len(starts)), lines.size)))]
        taken = prefix_size(lines.size, similarity)
        of, at = np.repeat(np.arange(len(starts)), taken), _within(taken)
        return of, at, rank[starts[of] + at]

    def only_grams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, lines in _parts(batches, n):
            yield pa.RecordBatch.from_arrays([pa.array(prefixes(lines)[2])], names=["gram"])

    counts = stored(sets.select("line").mapInArrow(only_grams, "gram long").groupBy("gram").agg(F.count(F.lit(1)).alias("n"))
                    .where("n > 1"), "shared-grams")
    shared, common = marked(counts.select("gram")), marked(counts.where("n > 2").select("gram"))

    def ranked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, lines in _parts(batches, n):
            odd = np.uint64(1) << (lines.grams.view(np.uint64) >> np.uint64(58))
            parities = np.bitwise_xor.reduceat(odd, np.cumsum(lines.size) - lines.size).view(np.int64)
            of, at, gram = prefixes(lines)
            keep = is_marked(shared, gram)
            of, at, gram = of[keep], at[keep], gram[keep]
            row = pa.array(lines.text[of])
            yield pa.RecordBatch.from_arrays([
                part.column(0).take(row), part.column(1).take(row), pa.array(lines.size[of].astype(np.int32)),
                pa.array(parities[of]), pa.array(at.astype(np.int32)), pa.array(gram), pa.array(is_marked(common, gram))],
                names=["key", "place", "size", "parities", "at", "gram", "common"])

    schema = T.StructType([*sets.schema.fields[:2], T.StructField("size", T.IntegerType()), T.StructField("parities", T.LongType()),
                           T.StructField("at", T.IntegerType()), T.StructField("gram", T.LongType()), T.StructField("common", T.BooleanType())])
    return sets.mapInArrow(ranked, schema)


def later_matches(sets: DataFrame, n: int, similarity: tuple[int, int]) -> DataFrame:
    """Keys of ``sets`` that are similar to a different one with an earlier place.

    Lines are first compared with the earliest line of each n-gram, which settles
    large groups of near copies with one pair a line; only the others meet all earlier lines,
    by n-grams that more than two lines have.
    """
    part, whole = similarity
    prefix = stored(rare_prefixes(sets, n, similarity), "line-prefixes")
    text = sets.select("key", "line")

    def compared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for pairs, b in _parts(batches, n):
            a = cut_lines(pairs.column(1).cast(pa.binary()).to_pylist(), n)
            owner, grams = np.r_[np.repeat(a.text, a.size), np.repeat(b.text, b.size)], np.r_[a.grams, b.grams]
            order = np.lexsort((grams, owner))
            owner, twice = owner[order], np.diff(grams[order]) == 0
            common = np.bincount(owner[1:][twice & (np.diff(owner) == 0)], minlength=len(pairs))
            similar = common * whole >= (a.size + b.size - common) * part
            yield pa.RecordBatch.from_arrays([pairs.column(0).filter(pa.array(similar))], names=["key"])

    def similar(early: DataFrame, late: DataFrame) -> DataFrame:
        """Keys of ``late`` with a similar line in ``early`` that has an earlier place."""
        a, b = (side.select("gram", *[F.col(c).alias(f"{c}_{name}") for c in ("key", "place", "size", "parities", "at")])
                for side, name in ((early, "a"), (late, "b")))
        following = F.least(F.col("size_a") - F.col("at_a"), F.col("size_b") - F.col("at_b"))
        differing = F.bit_count(F.col("parities_a").bitwiseXOR(F.col("parities_b")))
        pairs = (a.join(b, "gram").where(
            (F.col("place_a") < F.col("place_b"))
            & (F.least("size_a", "size_b") * whole >= F.greatest("size_a", "size_b") * part)
            & (following * (part + whole) >= (F.col("size_a") + F.col("size_b")) * part)
            & (differing * (part + whole) <= (F.col("size_a") + F.col("size_b")) * (whole - part)))
            .select("key_a", "key_b").distinct())
        # Written first, so that Spark knows how few they are and leaves the sets where they are.
        pairs = stored(pairs, "line-pairs")
        return (pairs.join(text.toDF("key_a", "line_a"), "key_a").join(text.toDF("key_b", "line_b"), "key_b")
                .select("key_b", "line_a", "line_b").mapInArrow(compared, "key long").distinct())

    earliest = (prefix.groupBy("gram").agg(F.min(F.struct("place", "key", "size", "parities", "at")).alias("line"))
                .select("gram", "line.*"))
    settled = stored(similar(stored(earliest, "earliest-lines"), prefix), "settled-lines")
    rest = prefix.where("common")
    return settled.union(similar(rest, rest.join(settled, "key", "left_anti")))


def repeated_lines(docs: DataFrame, n: int = 5, similarity: tuple[int, int] = (4, 5)) -> DataFrame:
    """The lines that repeat an earlier line, as ``doc_id, text_hash, repeated`` (line numbers from 0, in order).

    A line repeats another if their sets of word ``n``-grams have at least the
    Jaccard ``similarity``. Lines are in the order of ``doc_id`` and then of the text; a line with
    any similar line before it counts, even if that one repeats another. A line of fewer than
    ``n`` words (a heading, a list mark) repeats only lines of the same words; lines without
    words never count. Documents without repeated lines have no row. Null texts have no lines; rows repeated with
    the same id and text share their fate. Other columns are ignored.
    """
    marks = marked(sharing_lines(docs, n, similarity))
    lines = marked_lines(docs, n, marks)
    places = stored(lines.select("key", "place"), "similar-lines")
    sets = stored(lines.groupBy("key").agg(F.min("place").alias("place"), F.first("line").alias("line")), "distinct-lines")
    later = stored(later_matches(sets, n, similarity), "later-matches").distinct().withColumn("later", F.lit(True))
    first = sets.select("key", F.col("place").alias("first")).join(later, "key", "left")
    return (places.join(first, "key")
            .where(F.col("later").isNotNull() | ~F.col("place").eqNullSafe(F.col("first")))
            .groupBy("place.doc_id", "place.text_hash")
            .agg(F.sort_array(F.collect_set("place.line_no")).alias("repeated")))


def without_repeated_lines(docs: DataFrame, n: int = 5, similarity: tuple[int, int] = (4, 5)) -> DataFrame:
    """``docs`` with repeated lines taken out of ``text``; see :func:`repeated_lines`.

    Every row and every other column stays. A document of which no line is left
    has an empty text; null texts stay null.
    """
    found = repeated_lines(docs, n, similarity).toDF("_id", "_hash", "_repeated")
    rest = F.array_join(F.filter(F.split(docs["text"], "\n"), lambda line, i: ~F.array_contains("_repeated", i)), "\n")
    text = F.when(F.col("_repeated").isNull(), docs["text"]).otherwise(rest)
    joined = docs.join(found, docs["doc_id"].eqNullSafe(F.col("_id")) & (F.xxhash64(docs["text"]) == F.col("_hash")), "left")
    return joined.select(*[text.alias(c) if c == "text" else docs[c] for c in docs.columns])
