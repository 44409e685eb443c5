"""Dealing documents into shards of near equal bytes by ranges of a key.

Splitters come from a sample of keys drawn with a probability in proportion
to the size of each record, so ranges between their quantiles hold about
equal bytes. The ranges are then measured exactly, overfull ones are
subdivided by a hash, and shards are cut at exact positions of the running
byte count: two shards differ by about one record.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pitchside.sources.workspace import stored

#: Expected keys in the sample; it is all that reaches the driver.
SAMPLED_KEYS = 16384
#: Key ranges per shard.
RANGES_PER_SHARD = 16


def splitters(sizes: DataFrame, total: int, ranges: int, sampled: int = SAMPLED_KEYS) -> np.ndarray:
    """Ascending keys that cut a table ``key, size`` into ranges of about equal size."""
    drawn = F.shiftrightunsigned(F.xxhash64("key", "tie"), 11) / F.lit(float(1 << 53))
    sample = sizes.where((drawn * total < F.col("size") * float(sampled)) & F.col("key").isNotNull())
    keys = np.sort(sample.select("key").toPandas()["key"].to_numpy())
    if not len(keys):
        return keys
    return np.unique(keys[np.arange(1, ranges) * len(keys) // ranges])


def byte_shards(records: DataFrame, shards: int) -> DataFrame:
    """Adds ``shard`` (0 to ``shards`` - 1) and ``slot`` to a stored table ``key, tie, size``.

    Shards take consecutive ranges of ``key`` (a number) and near equal sums
    of ``size`` (over 0); slots count from 0 without gaps in each shard. Records
    with equal keys are ordered by ``tie``, so one key may span shards; null
    keys come first. Other columns are kept.
    """
    spark = records.sparkSession
    total, = records.agg(F.coalesce(F.sum("size"), F.lit(0))).first()
    cuts = splitters(records, total, shards * RANGES_PER_SHARD)
    held = spark.sparkContext.broadcast(cuts)

    @F.pandas_udf("int")
    def range_of(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for keys in batches:
            found = np.searchsorted(held.value, keys.to_numpy(), side="right") + 1
            yield pd.Series(np.where(keys.isna(), 0, found))

    ranged = records.withColumn("_range", range_of("key"))
    share = max(1, total // (shards * RANGES_PER_SHARD))
    measured = ranged.groupBy("_range").agg(F.sum("size").alias("_bytes"))
    measured = stored(measured.select("_range", F.ceil(F.col("_bytes") / (4 * share)).cast("int").alias("_pieces")),
                      "shard-ranges")
    piece = F.when(F.col("_pieces") > 1, F.pmod(F.xxhash64("tie"), F.col("_pieces"))).otherwise(0).cast("int")
    ranged = stored(ranged.join(measured, "_range").withColumn("_piece", piece).drop("_pieces"), "ranged-records")

    # One row per piece, a number set by the shard count alone.
    earlier = Window.orderBy("_range", "_piece").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (ranged.groupBy("_range", "_piece").agg(F.sum("size").alias("_b"), F.count(F.lit(1)).alias("_n"))
               .select("_range", "_piece", F.coalesce(F.sum("_b").over(earlier), F.lit(0)).alias("_bytes"),
                       F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_rows")))
    inside = Window.partitionBy("_range", "_piece").orderBy(F.col("key").asc_nulls_first(), "tie")
    running = inside.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    middle = F.col("_bytes") + F.sum("size").over(running) - F.col("size") / 2
    placed = (ranged.join(stored(offsets, "shard-offsets"), ["_range", "_piece"])
              .withColumn("shard", F.least(F.floor(middle * shards / max(1, total)), F.lit(shards - 1)).cast("int"))
              .withColumn("_row", F.col("_rows") + F.row_number().over(inside) - 1)
              .drop("_range", "_piece", "_bytes", "_rows"))
    placed = stored(placed, "placed-records")
    firsts = stored(placed.groupBy("shard").agg(F.min("_row").alias("_first")), "shard-starts")
    return placed.join(firsts, "shard").withColumn("slot", F.col("_row") - F.col("_first")).drop("_row", "_first")


def sharded_documents(docs: DataFrame, shards: int = 24) -> DataFrame:
    """The shard and slot of every document, by ranges of ``doc_id``.

    Returns ``doc_id``, ``size`` (UTF-8 bytes of the text plus 8, which stands
    for the id), ``text_crc32``, ``shard`` and ``slot``. Null texts have no
    bytes, null ids come first, repeated rows take a slot each, and other
    columns are ignored. An empty table gives no rows.
    """
    text = F.coalesce(F.col("text"), F.lit("")).cast("binary")
    records = stored(docs.select(
        F.col("doc_id").alias("key"), F.crc32(text).alias("text_crc32"),
        (F.octet_length(text) + 8).cast("long").alias("size"), F.xxhash64("doc_id", "text").alias("tie")),
        "shard-records")
    return byte_shards(records, shards).select(F.col("key").alias("doc_id"), "size", "text_crc32", "shard", "slot")
