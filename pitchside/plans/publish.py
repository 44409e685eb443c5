"""Publishing the reports: temporary views, catalog tables and saved records.

Names follow the report conventions: the numeric report and the flagship
report are published as the view ``df_result_table``, the euro report as
the table ``output2``, and the statistics of every group are saved as
records in the folder ``output1`` under the session's shared work folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitchside.plans import roster
from pitchside.schemas import GROUP_STATS_SCHEMA, NUMERIC_REPORT_SCHEMA
from pitchside.sources.sinks import (
    from_records,
    publish_view,
    read_pickle,
    read_records,
    replace_table,
    write_pickle,
    write_records,
)
from pitchside.sources.workspace import work_dir

RESULT_VIEW = "df_result_table"
RESULT_TABLE = "output2"
STATS_FOLDER = "output1"
PREVIEW_FOLDER = "saved-stats"
PREVIEW_ROWS = 50


def wage_report_numeric(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The numeric report, published as the temporary view ``df_result_table``."""
    return publish_view(roster.wage_report_numeric_frame(spark, tables_dir), RESULT_VIEW)


def report_temp_view(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The flagship report published as ``df_result_table`` and read back through SQL."""
    publish_view(roster.wage_report_tables(spark, tables_dir), RESULT_VIEW)
    return spark.sql(f"SELECT * FROM {RESULT_VIEW}")


def wage_report_raw(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The euro report saved as the catalog table ``output2``, replacing an earlier one."""
    return replace_table(roster.wage_report_raw_frame(spark, tables_dir), RESULT_TABLE)


def stats_folder(spark: SparkSession) -> str:
    return work_dir(spark, STATS_FOLDER)


def all_group_stats(spark: SparkSession, tables_dir: str, output_path: str | None = None) -> DataFrame:
    """Statistics of every group saved as records to a cleared folder, read back."""
    path = output_path or stats_folder(spark)
    write_records(roster.all_group_stats_frame(spark, tables_dir), path)
    return read_records(spark, path, GROUP_STATS_SCHEMA)


def saved_stats_preview(spark: SparkSession, tables_dir: str, output_path: str | None = None) -> DataFrame:
    """The first 50 saved group records by category, then name (nulls first).

    Saves to its own folder by default, so a preview never replaces files
    that another job's DataFrame is still reading.
    """
    saved = all_group_stats(spark, tables_dir, output_path or work_dir(spark, PREVIEW_FOLDER))
    return (saved.orderBy(F.col("category").asc(), F.col("name").asc_nulls_first())
            .limit(PREVIEW_ROWS))


def stats_pickle_roundtrip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Group statistics saved as pickled records in a new folder and read back typed."""
    target = work_dir(spark, "stats-pickles", fresh=True)
    write_pickle(roster.all_group_stats_frame(spark, tables_dir), target)
    return read_pickle(spark, target, GROUP_STATS_SCHEMA)


def records_to_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The numeric leaderboard collected as tuples (at most k per category) and rebuilt as a table."""
    top = roster.wage_report_numeric_frame(spark, tables_dir)
    records = [tuple(row) for row in top.collect()]
    return from_records(spark, records, NUMERIC_REPORT_SCHEMA)
