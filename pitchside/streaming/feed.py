"""Structured Streaming over the player change feed.

The feed arrives as Parquet files in a folder, in arrival order. Every job
here reads that folder as a stream, keeps its progress in a checkpoint
folder, and can be stopped and restarted at any point: a restart resumes
from the last committed micro-batch, and a micro-batch that is replayed
after a failure rewrites exactly its own output.

Sinks come in two shapes:

* the file sink (``closed_window_counts``), exactly-once through its commit log;
* a *batch log* for results that change over time (``roster``, league wages,
  window counts, daily distinct players, accepted updates): every micro-batch writes the rows
  it changed into the partition ``batch_id=N`` of a Parquet folder with
  dynamic partition overwrite, so a replay replaces that one partition. The
  current table is the latest row per key across the log, which
  :func:`read_latest` computes with a partial ``max_by`` aggregate.
  :func:`compact_log` folds a log into a snapshot, after which reads touch
  only the snapshot and the batches logged since.

State stays bounded by keys, not by rows: one latest-change record per
player, one distinct-count sketch per day, one counter per open window.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pitchside.operators.changes import ROSTER_COLUMNS, change_order, utc_day
from pitchside.plans.feed import LATEST_CTE, ROSTER_COLUMNS_SQL
from pitchside.schemas import UPDATE_SCHEMA, UPDATE_VALUE_COLUMNS
from pitchside.streaming.feed_table import merge_files, read_if_present, read_log, table_rows

# SQL (DuckDB) stating the final results, over the stored feed.
CURRENT_ROSTER_SQL = f"""WITH {LATEST_CTE}
SELECT {ROSTER_COLUMNS_SQL}, updated_at FROM latest WHERE op = 'upsert'"""

LEAGUE_WAGES_SQL = f"""WITH {LATEST_CTE}
SELECT league_id, count(*) AS players,
       CAST(sum(wage_eur) AS DOUBLE) / nullif(count(wage_eur), 0) AS avg_wage_eur
FROM latest WHERE op = 'upsert' AND league_id IS NOT NULL GROUP BY league_id"""

# Watermark delay of the closed-window counts, which drop rows behind it.
CLOSE_DELAY = "1 hour"


def read_feed(spark: SparkSession, source_path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """The change-feed folder as a streaming DataFrame with the declared schema."""
    reader = spark.readStream.schema(UPDATE_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(source_path)


def _run(writer, checkpoint_path: str, available_now: bool = True) -> None:
    writer = writer.option("checkpointLocation", checkpoint_path)
    writer = writer.trigger(availableNow=True) if available_now else writer
    query = writer.start()
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def append_batch(batch: DataFrame, batch_id: int, log_path: str, *parts: str) -> None:
    """Write one micro-batch's rows as partition ``batch_id`` of the log (replay-safe), split further by ``parts``."""
    (batch.withColumn("batch_id", F.lit(batch_id).cast("bigint"))
     .write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic")
     .partitionBy("batch_id", *parts)
     .parquet(log_path))


def _log_writer(log_path: str) -> Callable[[DataFrame, int], None]:
    def write(batch: DataFrame, batch_id: int) -> None:
        append_batch(batch, batch_id, log_path)
    return write


def snapshot_root(log_path: str) -> str:
    """Folder beside a batch log that holds its compacted snapshots."""
    return log_path.rstrip("/") + "-snapshots"


def _newest_snapshot(spark: SparkSession, log_path: str) -> tuple[DataFrame | None, int | None]:
    try:
        snapshots = spark.read.parquet(snapshot_root(log_path))
    except AnalysisException:
        return None, None
    through = snapshots.agg(F.max("through")).first()[0]
    if through is None:
        return None, None
    return snapshots.where(F.col("through") == through).drop("through"), int(through)


def log_rows(spark: SparkSession, log_path: str, upto: int | None = None,
             schema: T.StructType | None = None) -> DataFrame:
    """The rows that make up a batch log's current state.

    The newest snapshot (its rows tagged with the batch it covers) plus the
    logged batches after it; both reads are pruned by partition, so the cost
    follows the changes since the last compaction, not the whole history.
    ``upto`` ignores batches after that id. With the ``schema`` of the logged rows,
    a log that no batch has written to yet has no rows; without it, reading one fails.
    """
    log = spark.read.parquet(log_path) if schema is None else read_log(spark, log_path, schema)
    if upto is not None:
        log = log.where(F.col("batch_id") <= upto)
    snapshot, through = _newest_snapshot(spark, log_path)
    if snapshot is None:
        return log
    newer = log.where(F.col("batch_id") > through)
    return snapshot.withColumn("batch_id", F.lit(through).cast("bigint")).unionByName(newer)


def _latest_of(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    values = [c for c in rows.columns if c not in (*keys, "batch_id")]
    latest = F.max_by(F.struct(*[F.col(c) for c in values]), F.col("batch_id")).alias("row")
    return rows.groupBy(*keys).agg(latest).select(*keys, "row.*")


def _sum_of(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    values = [c for c in rows.columns if c not in (*keys, "batch_id")]
    return rows.groupBy(*keys).agg(*[F.sum(c).alias(c) for c in values])


def read_latest(spark: SparkSession, log_path: str, keys: Sequence[str],
                schema: T.StructType | None = None) -> DataFrame:
    """The latest logged row of every key: the current state of a batch-log table."""
    return _latest_of(log_rows(spark, log_path, schema=schema), keys)


def compact_log(spark: SparkSession, log_path: str, keys: Sequence[str], combine: str = "latest") -> int | None:
    """Fold a batch log into a new snapshot; returns the last batch it covers.

    ``combine`` is ``latest`` (keep each key's newest row) or ``sum`` (add
    each key's rows up, for logs of deltas). The snapshot is written to a new
    ``through=N`` folder beside the log; nothing is removed, and batches a
    running stream adds meanwhile stay in the log for the next compaction.
    """
    through = spark.read.parquet(log_path).agg(F.max("batch_id")).first()[0]
    if through is None:
        return None
    _, done = _newest_snapshot(spark, log_path)
    if done is not None and done >= through:
        return done
    rows = log_rows(spark, log_path, upto=int(through))
    state = _latest_of(rows, keys) if combine == "latest" else _sum_of(rows, keys)
    (state.withColumn("through", F.lit(int(through)).cast("bigint"))
     .write.mode("append").partitionBy("through").parquet(snapshot_root(log_path)))
    return int(through)


# ---------------------------------------------------------------------------
# Ingest


def accept_new(batch: DataFrame, batch_id: int, table_path: str) -> DataFrame:
    """Log the updates of a micro-batch that no earlier batch had; returns them.

    Copies of an update share ``ingested_at``, so the log is partitioned by its UTC
    day and a batch is compared with the earlier rows of its own days alone.
    However late an update is read, it is accepted once. A replayed batch
    ignores and replaces its own earlier output.
    """
    spark = batch.sparkSession
    new = batch.dropDuplicates(["update_id"]).withColumn("ingest_day", utc_day("ingested_at"))
    days = [r[0] for r in new.select("ingest_day").distinct().collect()]  # as many as days in one batch
    seen = table_rows(spark, table_path, new.schema).where(
        (F.col("batch_id") < batch_id) & F.col("ingest_day").isin(days))
    new = new.join(seen.select("ingest_day", "update_id"), ["ingest_day", "update_id"], "left_anti")
    append_batch(new.select(*batch.columns, "ingest_day"), batch_id, table_path, "ingest_day")
    return read_log(spark, table_path, new.schema).where(F.col("batch_id") == batch_id).select(batch.columns)


def ingest_feed(spark: SparkSession, source_path: str, table_path: str, checkpoint_path: str,
                max_files_per_trigger: int | None = None, merge_every: int | None = None) -> DataFrame:
    """Append the feed to a table exactly once per update_id; returns the table.

    The result does not depend on how the feed is cut into micro-batches or on
    restarts, see :func:`accept_new`. With ``merge_every`` the table's small files
    are merged after every so many batches and at the end, see
    :func:`~pitchside.streaming.feed_table.merge_files`.
    """
    feed = read_feed(spark, source_path, max_files_per_trigger)
    stored_schema = T.StructType([*feed.schema.fields, T.StructField("ingest_day", T.DateType())])

    def accept(batch: DataFrame, batch_id: int) -> None:
        if merge_every and batch_id and batch_id % merge_every == 0:
            merge_files(spark, table_path, stored_schema, before=batch_id)
        accept_new(batch, batch_id, table_path)

    _run(feed.writeStream.foreachBatch(accept), checkpoint_path)
    if merge_every:
        merge_files(spark, table_path, stored_schema)
    return table_rows(spark, table_path, stored_schema).select(feed.columns)


# ---------------------------------------------------------------------------
# Roster


def _latest_change_stream(spark: SparkSession, source_path: str,
                          max_files_per_trigger: int | None) -> DataFrame:
    record = F.struct(*[F.col(c) for c in ["op", "updated_at", "update_id", *UPDATE_VALUE_COLUMNS]])
    return (read_feed(spark, source_path, max_files_per_trigger)
            .groupBy("player_id")
            .agg(F.max_by(record, change_order()).alias("latest"))
            .select("player_id", "latest.*"))


def upsert_roster(spark: SparkSession, source_path: str, log_path: str, checkpoint_path: str,
                  max_files_per_trigger: int | None = None) -> DataFrame:
    """Keep the current roster from the feed; returns it (one row per present player).

    A streaming ``max_by`` aggregate holds each player's latest change by
    (updated_at, update_id), so a late, older change never overwrites a newer
    one and redelivered copies change nothing; every micro-batch logs the
    players whose latest change moved.
    """
    latest = _latest_change_stream(spark, source_path, max_files_per_trigger)
    _run(latest.writeStream.outputMode("update").foreachBatch(_log_writer(log_path)),
         checkpoint_path)
    return current_roster(spark, log_path)


def current_roster(spark: SparkSession, log_path: str) -> DataFrame:
    """Players whose latest change is an upsert, with that change's values and time."""
    logged = T.StructType([UPDATE_SCHEMA[c] for c in ["player_id", "op", "updated_at", "update_id", *UPDATE_VALUE_COLUMNS]])
    latest = read_latest(spark, log_path, ["player_id"], logged)
    return latest.where(F.col("op") == "upsert").select(*ROSTER_COLUMNS, "updated_at")


# ---------------------------------------------------------------------------
# League wages

LEAGUE_DELTA_SCHEMA = "league_id int, players long, wage_total long, wage_count long"
# A player's latest change and, prefixed with old_, the one it replaced.
PLAYER_STATE_SCHEMA = ("player_id long, updated_at timestamp, update_id long, op string, league_id int, wage_eur long, "
                       "old_op string, old_league_id int, old_wage_eur long")


def moved_players(batch: DataFrame, seen: DataFrame) -> DataFrame:
    """Players whose latest change is in ``batch`` and newer than the one in ``seen``, with both (``PLAYER_STATE_SCHEMA``)."""
    record = F.struct("updated_at", "update_id", "op", "league_id", "wage_eur")
    rows = batch.withColumn("seen", F.lit(False)).unionByName(seen.select(*batch.columns, F.lit(True).alias("seen")))
    latest = rows.groupBy("player_id").agg(
        F.max_by(record, change_order()).alias("new"),
        F.max_by(record, F.when(F.col("seen"), change_order())).alias("old"))
    newer = F.struct("new.updated_at", "new.update_id") > F.struct("old.updated_at", "old.update_id")
    return latest.where(F.col("old").isNull() | newer).select(
        "player_id", "new.*", *[F.col(f"old.{c}").alias(f"old_{c}") for c in ("op", "league_id", "wage_eur")])


def league_deltas(moved: DataFrame) -> DataFrame:
    """What :func:`moved_players` add to their new leagues' figures and take from their old ones'."""
    def part(prefix: str, sign: int) -> Column:
        op, league, wage = (F.col(prefix + c) for c in ("op", "league_id", "wage_eur"))
        counts = op.eqNullSafe("upsert") & league.isNotNull()
        return F.when(counts, F.struct(
            league.alias("league_id"), F.lit(sign).cast("long").alias("players"), (F.coalesce(wage, F.lit(0)) * sign).alias("wage_total"),
            (wage.isNotNull().cast("long") * sign).alias("wage_count")))
    deltas = moved.select(F.explode(F.array(part("", 1), part("old_", -1))).alias("d")).where("d IS NOT NULL").select("d.*")
    return _sum_of(deltas, ["league_id"])


def track_league_wages(spark: SparkSession, source_path: str, log_path: str, checkpoint_path: str,
                       max_files_per_trigger: int | None = None) -> DataFrame:
    """Per-league headcount and mean wage of the current roster, kept up to date.

    A log beside the table remembers every player's latest change. When a micro-batch
    brings a newer one, the old league's figures are retracted and the new one's
    added; each micro-batch logs its per-league sums of
    these deltas, and the table is their total. A replayed batch replaces its own part of both logs.
    """
    feed = read_feed(spark, source_path, max_files_per_trigger).select(
        "player_id", "update_id", "op", "updated_at", "league_id", "wage_eur")
    players_path, state = f"{log_path.rstrip('/')}-players", T.StructType.fromDDL(PLAYER_STATE_SCHEMA)

    def write(batch: DataFrame, batch_id: int) -> None:
        seen = log_rows(batch.sparkSession, players_path, upto=batch_id - 1, schema=state)
        append_batch(moved_players(batch, seen), batch_id, players_path)
        moved = read_log(batch.sparkSession, players_path, state).where(F.col("batch_id") == batch_id)
        append_batch(league_deltas(moved), batch_id, log_path)

    _run(feed.writeStream.foreachBatch(write), checkpoint_path)
    return league_wages(spark, log_path)


def league_wages(spark: SparkSession, log_path: str) -> DataFrame:
    """Current per-league figures: the sum of every logged delta."""
    logged = T.StructType.fromDDL(LEAGUE_DELTA_SCHEMA)
    totals = _sum_of(log_rows(spark, log_path, schema=logged), ["league_id"])
    return totals.where(F.col("players") > 0).select(
        "league_id", F.col("players").cast("bigint").alias("players"),
        F.try_divide(F.col("wage_total"), F.col("wage_count")).alias("avg_wage_eur"))


# ---------------------------------------------------------------------------
# Event-time counts


def _hourly(feed: DataFrame, lateness: str) -> DataFrame:
    return (feed.withWatermark("updated_at", lateness)
            .dropDuplicatesWithinWatermark(["update_id"])
            .groupBy(F.window("updated_at", "1 hour").alias("w"), "op")
            .agg(F.count(F.lit(1)).alias("updates"))
            .select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
                    "op", "updates"))


def window_counts(spark: SparkSession, source_path: str, log_path: str, checkpoint_path: str,
                  max_files_per_trigger: int | None = None) -> DataFrame:
    """Distinct changes per clock hour of event time and op, however late they are read.

    Every micro-batch logs the counts of the updates it is the first to bring;
    the result is their sum.
    """
    feed = read_feed(spark, source_path, max_files_per_trigger).select("update_id", "op", "updated_at", "ingested_at")
    keys = ["window_start", "window_end", "op"]

    def hourly(updates: DataFrame) -> DataFrame:
        return (updates.groupBy(F.window("updated_at", "1 hour").alias("w"), "op").agg(F.count(F.lit(1)).alias("updates"))
                .select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "op", "updates"))

    def write(batch: DataFrame, batch_id: int) -> None:
        append_batch(hourly(accept_new(batch, batch_id, f"{log_path.rstrip('/')}-updates")), batch_id, log_path)

    _run(feed.writeStream.foreachBatch(write), checkpoint_path)
    schema = hourly(spark.createDataFrame([], feed.schema)).schema
    return _sum_of(read_log(spark, log_path, schema), keys)


def closed_window_counts(spark: SparkSession, source_path: str, table_path: str, checkpoint_path: str,
                         max_files_per_trigger: int | None = None, delay: str = CLOSE_DELAY) -> DataFrame:
    """Hourly counts emitted once a window closes behind the watermark.

    Rows that arrive after their window closed are dropped; windows still
    open when the stream stops are not emitted.
    """
    counts = _hourly(read_feed(spark, source_path, max_files_per_trigger), delay)
    _run(counts.writeStream.format("parquet").outputMode("append").option("path", table_path),
         checkpoint_path)
    return read_if_present(spark, table_path, counts.schema)


def distinct_players_per_day(spark: SparkSession, source_path: str, log_path: str, checkpoint_path: str,
                             max_files_per_trigger: int | None = None, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct players changed per UTC day of event time.

    The state is one HyperLogLog sketch per day, so it does not grow with
    the number of rows, and redelivered rows add nothing.
    """
    per_day = (read_feed(spark, source_path, max_files_per_trigger)
               .groupBy(utc_day("updated_at").alias("day"))
               .agg(F.approx_count_distinct("player_id", rsd).cast("double").alias("approx_players")))
    _run(per_day.writeStream.outputMode("update").foreachBatch(_log_writer(log_path)),
         checkpoint_path)
    return read_latest(spark, log_path, ["day"], per_day.schema)
