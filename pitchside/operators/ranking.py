"""Ordering groups by a measure: top-k per category and complete rankings.

Top-k uses ``row_number()`` over a window with a ``rank <= k`` filter; Spark
plans a partial ``WindowGroupLimit`` before the shuffle, so each map task
sends at most k rows per category and a category holding millions of groups
never lands whole in one task.

A complete ranking (every row numbered 1, 2, ... within its partition value)
is computed without a single-task window, see :func:`full_rank`.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pitchside.sources.workspace import ensure_checkpoint_dir


def wage_order(measure: str = "wage_mean", name: str = "name",
               extra: Sequence[Column] = ()) -> list[Column]:
    """Measure descending with nulls last, then name ascending with nulls last."""
    return [F.col(measure).desc_nulls_last(), F.col(name).asc_nulls_last(), *extra]


def top_k(df: DataFrame, k: int, order: Sequence[Column], partition: Sequence[str] = ("category",),
          rank_col: str = "rank") -> DataFrame:
    """The first ``k`` rows of each partition under ``order``, with their rank."""
    w = Window.partitionBy(*partition).orderBy(*order)
    return df.withColumn(rank_col, F.row_number().over(w)).where(F.col(rank_col) <= k)


def full_rank(df: DataFrame, order: Sequence[Column], partition: Sequence[str] = ("category",),
              rank_col: str = "rank", num_partitions: int | None = None,
              next_of: Sequence[str] = ()) -> DataFrame:
    """Unique, gap-free 1-based rank of every row within ``partition``.

    The ordering must be total (end with a unique key) for ranks to be
    reproducible, and partition values must not be null. A partition value
    holding a third of all rows is spread over many range partitions, so no
    task sorts it whole:

    1. range-partition and sort on (partition, order); a reliable checkpoint
       fixes which range partition every row landed in;
    2. number rows per (range partition, partition value) with a window that
       is hash-distributed on both, so a hot value is still split;
    3. a value that continues from earlier range partitions gets as offset
       the rows it has there; only the last value of each range partition
       can continue, so this table has one row per range partition and is
       broadcast.

    For every column ``c`` in ``next_of`` the result also has ``next_c``: the
    value of ``c`` in the following row of the same partition value (null for
    the last). It comes from the same window, and only rows at the end of a
    range partition look at the next partition's first row, through the
    same per-partition table.

    ``num_partitions`` fixes the number of range partitions; by default
    Spark's shuffle partition setting applies and adaptive execution may
    merge small ones.
    """
    ensure_checkpoint_dir(df.sparkSession)
    parts = list(partition)
    keys = [F.col(c).asc_nulls_first() for c in parts] + list(order)
    ranged = (df.repartitionByRange(num_partitions, *keys) if num_partitions
              else df.repartitionByRange(*keys))
    laid_out = (ranged
                .sortWithinPartitions(*keys)
                .withColumn("_part", F.spark_partition_id())
                .withColumn("_row", F.monotonically_increasing_id())
                .checkpoint())
    local = Window.partitionBy("_part", *parts).orderBy("_row")
    numbered = laid_out.withColumn("_local", F.row_number().over(local))
    for c in next_of:
        numbered = numbered.withColumn(f"_lead_{c}", F.lead(c).over(local))
    if next_of:
        numbered = numbered.withColumn("_run_end", F.lead(F.lit(True)).over(local).isNull())
    key = F.struct(*[F.col(c) for c in parts])
    edge_aggs = [F.min_by(key, F.col("_row")).alias("_first"),
                 F.max_by(key, F.col("_row")).alias("_last"),
                 F.max_by(F.col("_local"), F.col("_row")).alias("_last_count")]
    if next_of:
        edge_aggs.append(F.min_by(F.struct(*[F.col(c) for c in next_of]), F.col("_row")).alias("_first_vals"))
    edges = numbered.groupBy("_part").agg(*edge_aggs)
    earlier = edges.select(F.col("_part").alias("_p"), F.col("_last").alias("_k"),
                           F.col("_last_count").alias("_carry"))
    offsets = (edges.join(earlier, (F.col("_p") < F.col("_part")) & (F.col("_k") == F.col("_first")))
               .groupBy("_part", "_first").agg(F.sum("_carry").alias("_offset"))
               .select("_part", *[F.col(f"_first.{c}").alias(c) for c in parts], "_offset"))
    ranked = numbered.join(F.broadcast(offsets), ["_part", *parts], "left")
    ranked = ranked.withColumn(
        rank_col, (F.col("_local") + F.coalesce(F.col("_offset"), F.lit(0))).cast("int"))
    if next_of:
        # One row per range partition, so ordering this table is cheap.
        by_part = Window.orderBy("_part")
        following = edges.select(
            F.col("_part"), F.lead("_first").over(by_part).alias("_next_first"),
            F.lead("_first_vals").over(by_part).alias("_next_vals"))
        ranked = ranked.join(F.broadcast(following), "_part", "left")
        continues = F.col("_next_first") == key
        for c in next_of:
            ranked = ranked.withColumn(f"next_{c}", F.when(
                F.col("_run_end"), F.when(continues, F.col(f"_next_vals.{c}"))
            ).otherwise(F.col(f"_lead_{c}")))
        ranked = ranked.drop("_next_first", "_next_vals", "_run_end", *[f"_lead_{c}" for c in next_of])
    return ranked.drop("_part", "_row", "_local", "_offset")
