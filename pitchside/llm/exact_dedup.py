"""Exact copies of documents, found with mergeable counting quotient filters.

Every text has a 64-bit fingerprint. Each partition packs its fingerprints
into counting quotient filters, one per range of fingerprints: the high bits
(the quotient) are kept only as run lengths, the low bits (the remainder) are
stored in order with a counter. Filters of one range merge without loss by
merging their sorted remainders and adding the counters. Fingerprints that
occur once prove a text unique; the others are compared by all their bytes,
through SHA-256 and the byte length.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pitchside.llm.texts import GAP
from pitchside.sources.workspace import stored

#: Quotient bits inside one range of fingerprints.
QUOTIENT_BITS = 10
#: Fingerprints that a filter range holds on average, which bounds a merging task.
RANGE_FINGERPRINTS = 1 << 20
#: Fingerprints that a task gathers before it emits filters.
BUFFERED = 1 << 22

_FILTER = "part int, runs binary, remainders binary, counts binary"


def pack(fingerprints: np.ndarray, counts: np.ndarray, range_bits: int) -> tuple[bytes, bytes, bytes]:
    """A filter of sorted, distinct fingerprints that share their top ``range_bits`` bits."""
    shift = np.uint64(64 - range_bits - QUOTIENT_BITS)
    quotients = (fingerprints >> shift) & np.uint64((1 << QUOTIENT_BITS) - 1)
    runs = np.bincount(quotients.astype(np.int64), minlength=1 << QUOTIENT_BITS)
    remainders = fingerprints & ((np.uint64(1) << shift) - np.uint64(1))
    return runs.astype("<u4").tobytes(), remainders.astype("<u8").tobytes(), counts.astype("<u8").tobytes()


def unpack(part: int, runs: bytes, remainders: bytes, counts: bytes, range_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """The fingerprints of a filter, in order, and their counts."""
    shift = 64 - range_bits - QUOTIENT_BITS
    quotients = np.repeat(np.arange(1 << QUOTIENT_BITS, dtype=np.uint64), np.frombuffer(runs, "<u4"))
    high = (np.uint64(part) << np.uint64(QUOTIENT_BITS)) | quotients
    return (high << np.uint64(shift)) | np.frombuffer(remainders, "<u8"), np.frombuffer(counts, "<u8")


def merge(fingerprints: list[np.ndarray], counts: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Distinct fingerprints in order with their summed counts."""
    every = np.concatenate(fingerprints)
    order = np.argsort(every, kind="stable")
    every = every[order]
    if not len(every):
        return every, np.zeros(0, np.uint64)
    first = np.flatnonzero(np.r_[True, every[1:] != every[:-1]])
    return every[first], np.add.reduceat(np.concatenate(counts)[order], first)


def partition_filters(batches: Iterator[pa.RecordBatch], range_bits: int) -> Iterator[pa.RecordBatch]:
    """Filters of one partition's fingerprints, one row per range."""
    def filters(held: list[np.ndarray]) -> pa.RecordBatch:
        found, counts = merge(held, [np.ones(len(x), np.uint64) for x in held])
        parts = (found >> np.uint64(64 - range_bits)).astype(np.int64)
        edges = np.flatnonzero(np.r_[True, parts[1:] != parts[:-1], True]) if len(parts) else np.zeros(1, np.int64)
        rows = [(int(parts[a]), *pack(found[a:b], counts[a:b], range_bits)) for a, b in zip(edges, edges[1:])]
        columns = list(zip(*rows)) or [(), (), (), ()]
        types = (pa.int32(), pa.binary(), pa.binary(), pa.binary())
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)],
                                          names=["part", "runs", "remainders", "counts"])

    held, size = [], 0
    for batch in batches:
        held.append(batch.column(0).to_numpy(zero_copy_only=False).astype(np.int64).view(np.uint64))
        size += len(held[-1])
        if size >= BUFFERED:
            yield filters(held)
            held, size = [], 0
    if held:
        yield filters(held)


def repeated_fingerprints(digests: DataFrame, column: str = "fingerprint") -> DataFrame:
    """The 64-bit values of ``column`` that occur more than once, as ``fingerprint, copies``."""
    range_bits = max(5, (digests.count() // RANGE_FINGERPRINTS).bit_length())

    def merged(table: pa.Table) -> pa.Table:
        filters = [unpack(range_bits=range_bits, **row) for row in table.to_pylist()]
        found, counts = merge([f for f, _ in filters], [c for _, c in filters])
        more = counts > 1
        return pa.table({"fingerprint": found[more].view(np.int64), "copies": counts[more].astype(np.int64)})

    filters = digests.select(column).mapInArrow(lambda batches: partition_filters(batches, range_bits), _FILTER)
    return filters.groupBy("part").applyInArrow(merged, "fingerprint long, copies long")


def normalised(text: Column) -> Column:
    """Text with every run of white space as one space; null is empty."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), GAP, " ")


def exact_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """For every document, the copy that stays of those with the same normalised text.

    Returns one row per row of ``docs``: ``doc_id``, ``keep_id`` (the smallest
    id with this text), ``group_size``, ``kept`` and ``text_sha256``. Other
    columns are ignored, whatever their names. Null texts count as empty texts.
    Rows repeated under one id count one by one and are kept or dropped
    together; a null id is kept only where all ids of its text are null.
    An empty table gives no rows.
    """
    text = normalised(F.col(text_col))
    digests = stored(
        docs.select(F.col(id_col).alias("doc_id"), text.alias("t")).select(
            "doc_id", F.xxhash64("t").alias("fingerprint"), F.sha2("t", 256).alias("text_sha256"),
            F.octet_length("t").alias("n_bytes")), "copy-digests")
    repeated = stored(repeated_fingerprints(digests), "repeated-fingerprints")
    same = ["text_sha256", "n_bytes"]
    groups = (digests.join(repeated, "fingerprint", "left_semi").groupBy(*same)
              .agg(F.min("doc_id").alias("_first"), F.count(F.lit(1)).alias("_size")))
    keep = F.when(F.col("_size").isNull(), F.col("doc_id")).otherwise(F.col("_first"))
    return digests.join(groups, same, "left").select(
        "doc_id", keep.alias("keep_id"), F.coalesce("_size", F.lit(1)).cast("long").alias("group_size"),
        F.col("doc_id").eqNullSafe(keep).alias("kept"), "text_sha256")
