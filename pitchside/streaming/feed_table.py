"""The table that streaming ingest writes: a log of batches, merged into fewer files from time to time.

Every micro-batch adds small files under ``batch_id=N``. :func:`merge_files` copies the rows of
finished batches into files of a useful size, one folder per UTC day of arrival, and rewrites
only the days that got rows since the last merge. Nothing is replaced in place: a merge
ends by adding one record that names the folder of every day and the last batch they cover.
Readers follow the newest record and take later batches from the log, so they see every
row once, before, during and after a merge. A merge that stops before its record is written
leaves files that nobody reads, and the next one starts afresh.

Folders that no record names any more, and batches that the newest record covers, can be removed
once no reader uses them; that is left to the storage's own retention rules.
"""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

RECORD_SCHEMA = "through long, days map<string,string>"


def read_if_present(spark: SparkSession, path: str, schema: T.StructType | str) -> DataFrame:
    """A Parquet folder with a declared schema; no rows if nothing was written there yet."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)


def read_log(spark: SparkSession, log_path: str, schema: T.StructType) -> DataFrame:
    """A batch log with the columns of ``schema`` and ``batch_id``."""
    return read_if_present(spark, log_path, T.StructType([*schema.fields, T.StructField("batch_id", T.LongType())]))


def _merges(table_path: str) -> str:
    return table_path.rstrip("/") + "-merged"


def _newest_merge(spark: SparkSession, table_path: str) -> Row | None:
    records = read_if_present(spark, f"{_merges(table_path)}/records", RECORD_SCHEMA)
    return records.orderBy(F.desc("through")).first()


def table_rows(spark: SparkSession, table_path: str, schema: T.StructType) -> DataFrame:
    """Every row of the table once, with ``batch_id``; merged rows carry the last batch that their merge covers.

    ``schema`` includes ``ingest_day``, by which the table is stored, so filters on it prune folders.
    """
    log, merge = read_log(spark, table_path, schema), _newest_merge(spark, table_path)
    if merge is None:
        return log
    root = f"{_merges(table_path)}/files"
    folders = [f"{root}/{folder}/ingest_day={day}" for day, folder in merge.days.items()]
    merged = spark.read.schema(schema).option("basePath", root).parquet(*folders).select(schema.names)
    return (merged.withColumn("batch_id", F.lit(merge.through).cast("long"))
            .unionByName(log.where(F.col("batch_id") > merge.through)))


def merge_files(spark: SparkSession, table_path: str, schema: T.StructType, before: int | None = None) -> None:
    """Merge the files of all batches with an id less than ``before``; of all, if the stream has ended.

    A running stream passes the id of its current batch: that one may still be written again.
    """
    merge = _newest_merge(spark, table_path)
    finished = F.lit(True) if before is None else F.col("batch_id") < before
    new = read_log(spark, table_path, schema).where(finished & (F.col("batch_id") > (merge.through if merge else -1)))
    changed = new.groupBy("ingest_day").agg(F.max("batch_id").alias("last")).collect()  # a row per day with new rows
    if not changed:
        return
    rows = table_rows(spark, table_path, schema).where(finished & F.col("ingest_day").isin([r.ingest_day for r in changed]))
    folder = f"merge=m{uuid.uuid4().hex}"
    # Rebalancing gives small days one file each and cuts a large day into several.
    (rows.drop("batch_id").hint("rebalance", F.col("ingest_day"))
     .write.partitionBy("ingest_day").parquet(f"{_merges(table_path)}/files/{folder}"))
    days = {**(merge.days if merge else {}), **{r.ingest_day.isoformat(): folder for r in changed}}
    record = spark.createDataFrame([(max(r.last for r in changed), days)], RECORD_SCHEMA)
    record.coalesce(1).write.mode("append").parquet(f"{_merges(table_path)}/records")
