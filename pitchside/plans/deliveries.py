"""Jobs on delivered files that are not loaded yet, each with the SQL that states its result."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitchside.operators import deliveries
from pitchside.plans.files import FIELDS_SQL, LINE_SQL, PLAYER_FILE_VALIDATION_SQL, typed_sql, unquoted_sql
from pitchside.schemas import REPORT_FIELD_POSITIONS
from pitchside.sources.tables import table

_KINDS = {"player_id": "BIGINT", "value_eur": "BIGINT", "wage_eur": "BIGINT", "age": "INTEGER", "league_id": "INTEGER",
          "club_team_id": "BIGINT"}
_FIELDS = ", ".join(f"{typed_sql(unquoted_sql(f'f[{i + 1}]'), _KINDS.get(name, 'string'))} AS {name}"
                    for i, name in REPORT_FIELD_POSITIONS.items())
_CHANGED = ", ".join(f"CASE WHEN NOT EXISTS (SELECT 1 FROM players p WHERE p.player_id = d.player_id "
                     f"AND p.{name} IS NOT DISTINCT FROM d.{name}) THEN '{name}' END"
                     for name in list(REPORT_FIELD_POSITIONS.values())[1:])

DELIVERED_PLAYER_CHANGES_SQL = f"""
WITH judged AS ({PLAYER_FILE_VALIDATION_SQL}),
r AS (SELECT file, line_no, {_FIELDS}
  FROM (SELECT file, line_no, {FIELDS_SQL} AS f FROM raw_lines SEMI JOIN (FROM judged WHERE status = 'ok') USING (file, line_no))),
d AS (SELECT * FROM r WHERE player_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY player_id ORDER BY file DESC, line_no DESC) = 1),
c AS (SELECT player_id, player_id IN (SELECT player_id FROM players WHERE player_id IS NOT NULL) AS known,
  list_filter([{_CHANGED}], lambda x: x IS NOT NULL) AS fields FROM d)
SELECT player_id, CASE WHEN known THEN 'changed' ELSE 'new' END AS status,
  CASE WHEN known THEN fields ELSE []::VARCHAR[] END AS changed_fields
FROM c WHERE NOT known OR len(fields) > 0"""

INFER_FILE_SCHEMA_SQL = f"""
WITH f AS (SELECT regexp_extract(file, '^(.*)/', 1) AS folder, {FIELDS_SQL} AS f FROM raw_lines WHERE {LINE_SQL} <> ''),
e AS (SELECT folder, unnest(range(len(f))) AS position, unnest(f) AS raw FROM f),
v AS (SELECT folder, position, {typed_sql(unquoted_sql('raw'), 'string')} AS v FROM e),
k AS (SELECT *, CASE WHEN regexp_full_match(v, '[+-]?[0-9]+') AND TRY_CAST(v AS BIGINT) IS NOT NULL THEN 'whole'
  WHEN regexp_full_match(v, '[+-]?[0-9]+(\\.[0-9]+)?') THEN 'decimal'
  WHEN regexp_full_match(v, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') AND TRY_CAST(v AS DATE) IS NOT NULL THEN 'date'
  WHEN v IS NOT NULL THEN 'text' END AS kind FROM v)
SELECT folder, CAST(position AS INTEGER) AS position, count(v) AS filled, count(*) FILTER (kind = 'whole') AS whole_numbers,
  count(*) FILTER (kind = 'decimal') AS decimals, count(*) FILTER (kind = 'date') AS dates, count(*) FILTER (kind = 'text') AS texts,
  CASE WHEN count(v) = 0 OR bool_or(kind = 'text') THEN 'string'
    WHEN bool_and(kind = 'date') THEN 'date' WHEN bool_or(kind = 'date') THEN 'string'
    WHEN bool_or(kind = 'decimal') THEN 'double'
    WHEN bool_and(TRY_CAST(v AS INTEGER) IS NOT NULL) FILTER (v IS NOT NULL) THEN 'int' ELSE 'bigint' END AS inferred_type
FROM k GROUP BY ALL"""


def delivered_player_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which delivered players the snapshot does not have, and which fields of the others change."""
    lines = table(spark, tables_dir, "raw_lines").where(F.col("file").startswith("players/"))
    return deliveries.delivered_changes(lines, table(spark, tables_dir, "players"))


def infer_file_schema(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The types of every field of the delivered files, and how many values break them."""
    return deliveries.field_types(table(spark, tables_dir, "raw_lines"))
