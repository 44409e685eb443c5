"""Complete ranking against a plain window, with one key holding most rows."""

from __future__ import annotations

from pyspark.sql import Window
from pyspark.sql import functions as F

from pitchside.operators.ranking import full_rank, top_k


def skewed(spark):
    # One hot key with 6000 rows, a few small keys, ties on the measure broken by id.
    rows = [("hot", i, (i * 37) % 101) for i in range(6000)]
    rows += [(f"k{k}", i, (i * 13) % 7) for k in range(5) for i in range(1 + k * 3)]
    return spark.createDataFrame(rows, "key string, id long, measure long").repartition(5)


def test_full_rank_matches_window_when_a_key_spans_partitions(spark):
    df = skewed(spark)
    order = [F.col("measure").desc(), F.col("id").asc()]
    got = full_rank(df, order, partition=("key",), num_partitions=7)
    layout = df.repartitionByRange(7, F.col("key"), *order).withColumn("_p", F.spark_partition_id())
    assert layout.where("key = 'hot'").select("_p").distinct().count() > 1
    want = df.withColumn("rank", F.row_number().over(Window.partitionBy("key").orderBy(*order)))
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, want.collect()))


def test_top_k_keeps_k_per_key(spark):
    df = skewed(spark)
    got = top_k(df, 3, [F.col("measure").desc(), F.col("id").asc()], partition=("key",))
    counts = {r["key"]: r["count"] for r in got.groupBy("key").count().collect()}
    assert counts["hot"] == 3 and counts["k0"] == 1 and counts["k4"] == 3


def test_next_values_follow_each_key_across_partitions(spark):
    df = skewed(spark)
    order = [F.col("measure").desc(), F.col("id").asc()]
    got = full_rank(df, order, partition=("key",), num_partitions=7, next_of=("id", "measure"))
    w = Window.partitionBy("key").orderBy(*order)
    want = (df.withColumn("rank", F.row_number().over(w))
            .withColumn("next_id", F.lead("id").over(w))
            .withColumn("next_measure", F.lead("measure").over(w)))
    cols = ["key", "id", "measure", "rank", "next_id", "next_measure"]
    assert sorted(map(tuple, got.select(cols).collect())) == sorted(map(tuple, want.select(cols).collect()))
