"""Publishing results: views, output folders, catalog tables and record files.

Every sink is rerunnable: a second run leaves only the second result.
Folders are replaced through Spark's own ``overwrite`` save mode (the old
files are removed by the writer's commit protocol, only after the new job
has been planned), and tables through ``DROP TABLE`` + ``saveAsTable``.
Pickled record files cannot be overwritten by Spark, so they always go to a
new folder.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T


def publish_view(df: DataFrame, name: str) -> DataFrame:
    """Publish ``df`` as the temporary view ``name``, replacing any earlier one."""
    df.createOrReplaceTempView(name)
    return df.sparkSession.table(name)


def write_result(df: DataFrame, path: str, fmt: str = "parquet",
                 partition_by: Sequence[str] = ()) -> None:
    """Write ``df`` to ``path``, replacing whatever the folder held.

    ``partition_by`` splits the output into one sub-folder per value.
    """
    writer = df.write.mode("overwrite").format(fmt)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.save(path)


def read_result(spark: SparkSession, path: str, schema: T.StructType | None = None,
                fmt: str = "parquet") -> DataFrame:
    """Read a folder written by :func:`write_result`."""
    reader = spark.read.format(fmt)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.load(path)


def replace_table(df: DataFrame, name: str) -> DataFrame:
    """Drop any earlier catalog table ``name`` and save ``df`` as it.

    The rows go to a folder of that name in the warehouse by an overwriting
    save, so files that another session left there are replaced too, even if this
    session's catalog does not know the table.
    """
    spark = df.sparkSession
    spark.sql(f"DROP TABLE IF EXISTS {name}")
    location = f"{spark.conf.get('spark.sql.warehouse.dir').rstrip('/')}/{name}"
    df.write.mode("overwrite").option("path", location).saveAsTable(name)
    return spark.table(name)


def write_records(df: DataFrame, path: str) -> None:
    """Save rows as record files in ``path``, replacing the folder's content."""
    write_result(df, path, "parquet")


def read_records(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read record files back with a declared schema."""
    return read_result(spark, path, schema, "parquet")


def write_pickle(df: DataFrame, path: str) -> None:
    """Save rows as a pickled SequenceFile in a folder that must not exist yet.

    Each record is the tuple of the row's values, as PySpark's
    ``saveAsPickleFile`` writes them; read them back with :func:`read_pickle`.
    Unpickling runs code, so only read folders this library wrote.
    """
    df.rdd.map(tuple).saveAsPickleFile(path)


def read_pickle(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Pickled records of :func:`write_pickle`, typed by ``schema``."""
    return spark.createDataFrame(spark.sparkContext.pickleFile(path), schema)


def from_records(spark: SparkSession, records: Iterable[Sequence], schema: T.StructType) -> DataFrame:
    """A table with named, typed columns from a small list of tuples.

    Meant for bounded lists (such as top-k rows); an empty list still gives
    the full schema.
    """
    return spark.createDataFrame(list(records), schema)
