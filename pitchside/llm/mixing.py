"""Mixing document sources to target weights by repeating or thinning them.

Words are summed per source, every source gets a target and from it a
repetition rate: each document is emitted floor(rate) times, plus once more
with a probability equal to the fraction. The extra copy is decided by a
seeded hash of the document's id, so reruns agree. Of a fixed number of
seeds, each source takes the one whose sum comes nearest to its target.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pitchside.llm.texts import word_count
from pitchside.sources.workspace import stored

#: Seeds that each source chooses from.
SEEDS = 64


def draw(seed: Column, id_col: Column) -> Column:
    """A number in [0, 1) that depends on the seed and the id alone."""
    return F.shiftrightunsigned(F.xxhash64(seed, id_col), 11) / F.lit(float(1 << 53))


def source_targets(sources: DataFrame, share: float, ceiling: float) -> DataFrame:
    """Adds ``target`` to rows of ``source_size`` and ``weight``, one per source.

    Targets are in proportion to the weights and share ``share`` times all
    sizes. None exceeds ``ceiling`` times its source's size: the excess goes to
    the other sources by weight. Ordered by how soon they reach their ceiling,
    the sources that end there are a prefix, and the level that the rest reach
    is the highest that any prefix leaves. The work is on one row per source.
    """
    every = Window.partitionBy()
    before = (Window.orderBy(F.col("_full"), F.col("source").asc_nulls_last())
              .rowsBetween(Window.unboundedPreceding, -1))
    cap, weight = F.col("source_size") * ceiling, F.col("weight")
    none = F.lit(0.0)
    left = F.sum("source_size").over(every) * share - F.coalesce(F.sum(cap).over(before), none)
    level = left / (F.sum(weight).over(every) - F.coalesce(F.sum(weight).over(before), none))
    return (sources.withColumn("_full", cap / weight).withColumn("_level", level)
            .withColumn("target", F.least(cap.cast("double"), F.max("_level").over(every) * weight))
            .drop("_full", "_level"))


def copies_per_document(sizes: DataFrame, weights: Sequence[float] = (5, 2, 1), share: float = 1.5,
                        ceiling: float = 2.0) -> DataFrame:
    """How often the mix takes each document of a stored table ``doc_id, source, size``.

    Sources in code point order, null last, take the ``weights`` in turn. Adds
    ``source_size``, ``target`` (of the source) and ``copies``. Rows repeated
    under one id are decided alike; sources without words are not taken.
    """
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weight = F.get(F.array(*[F.lit(float(w)) for w in weights]), F.pmod(place, F.lit(len(weights))))
    sources = sizes.groupBy("source").agg(F.sum("size").alias("source_size")).withColumn("weight", weight)
    rate = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(F.lit(0.0))
    rates = (source_targets(sources, share, ceiling).withColumn("rate", rate)
             .withColumn("fraction", F.col("rate") - F.floor("rate")))
    rates = stored(rates.withColumnRenamed("source", "_source"), "source-rates")
    joined = sizes.join(rates, F.col("source").eqNullSafe(F.col("_source"))).drop("_source")

    drawn = [F.sum(F.when(draw(F.lit(seed), F.col("doc_id")) < F.col("fraction"), F.col("size")).otherwise(0))
             for seed in range(SEEDS)]
    wanted = F.first(F.col("fraction") * F.col("source_size"))
    seeds = (joined.groupBy("source").agg(F.array(*drawn).alias("_drawn"), wanted.alias("_wanted"))
             .withColumn("_missed", F.transform("_drawn", lambda words: F.abs(words - F.col("_wanted"))))
             .select(F.col("source").alias("_source"),
                     (F.array_position("_missed", F.array_min("_missed")) - 1).cast("int").alias("_seed")))
    seeded = joined.join(stored(seeds, "source-seeds"), F.col("source").eqNullSafe(F.col("_source")))
    extra = (draw(F.col("_seed"), F.col("doc_id")) < F.col("fraction")).cast("long")
    return seeded.select("doc_id", "source", "size", "source_size", "target",
                         (F.floor("rate") + extra).alias("copies"))


def document_sizes(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``source`` and the number of words of every document, stored."""
    return stored(docs.select("doc_id", "source", word_count(F.col("text")).alias("size")), "document-sizes")


def mixed_documents(docs: DataFrame, weights: Sequence[float] = (5, 2, 1), share: float = 1.5,
                    ceiling: float = 2.0) -> DataFrame:
    """The mix itself: the rows of ``docs``, each as often as the mix takes it.

    All columns are kept; ``docs`` needs ``doc_id``, ``source`` and ``text``,
    with one decision per (``doc_id``, ``source``). Null texts and sources
    without words are not taken. An empty table gives an empty mix.
    """
    taken = (copies_per_document(document_sizes(docs), weights, share, ceiling)
             .groupBy(F.col("doc_id").alias("_id"), F.col("source").alias("_from"))
             .agg(F.max("copies").alias("_copies")).where("_copies > 0"))
    matched = docs.join(taken, docs["doc_id"].eqNullSafe(F.col("_id")) & docs["source"].eqNullSafe(F.col("_from")))
    return (matched.withColumn("_copy", F.explode(F.sequence(F.lit(1), F.col("_copies").cast("int"))))
            .select(*[docs[c] for c in docs.columns]))
