"""Published reports: views, tables and saved records hold exactly the report rows."""

from __future__ import annotations

from pitchside.plans import publish, roster
from tests.oracle import assert_same_rows, rows_of_spark, sort_key


def test_numeric_report_view(spark, sf001, duck_sf001):
    publish.wage_report_numeric(spark, sf001)
    assert_same_rows(spark.table("df_result_table"), duck_sf001, roster.WAGE_REPORT_NUMERIC_SQL)


def test_temp_view_replaced_on_republish(spark, sf0001, sf001, duck_sf001):
    publish.report_temp_view(spark, sf0001)
    out = publish.report_temp_view(spark, sf001)
    assert_same_rows(out, duck_sf001, roster.WAGE_REPORT_SQL)


def test_table_output2_replaced(spark, sf0001, sf001, duck_sf001):
    publish.wage_report_raw(spark, sf0001)
    out = publish.wage_report_raw(spark, sf001)
    assert_same_rows(out, duck_sf001, roster.WAGE_REPORT_RAW_SQL)
    assert_same_rows(spark.table("output2"), duck_sf001, roster.WAGE_REPORT_RAW_SQL)


def test_saved_records_round_trip(spark, sf001, duck_sf001, tmp_path):
    target = str(tmp_path / "stats")
    publish.all_group_stats(spark, sf001, target)
    again = publish.all_group_stats(spark, sf001, target)
    assert_same_rows(again, duck_sf001, roster.ALL_GROUP_STATS_SQL)


def test_saved_stats_preview(spark, sf001, duck_sf001, tmp_path):
    out = publish.saved_stats_preview(spark, sf001, str(tmp_path / "stats"))
    assert_same_rows(out, duck_sf001, roster.SAVED_STATS_PREVIEW_SQL, ordered=True)


def test_pickle_round_trip_is_exact(spark, sf001):
    back = publish.stats_pickle_roundtrip(spark, sf001)
    direct = roster.all_group_stats_frame(spark, sf001)
    assert sorted(rows_of_spark(back), key=sort_key) == sorted(rows_of_spark(direct), key=sort_key)
    assert back.schema == publish.GROUP_STATS_SCHEMA


def test_records_to_table(spark, sf001, duck_sf001):
    out = publish.records_to_table(spark, sf001)
    assert_same_rows(out, duck_sf001, roster.WAGE_REPORT_NUMERIC_SQL)
