"""Declared schemas of the roster data and of the published reports.

Every reader in the package uses these instead of inferring types, so a
column never changes type because a file happens to contain the text
``null`` or a stray ``8.0``.
"""

from __future__ import annotations

from pyspark.sql import types as T

# The 26 fields of a player record, in the order of the headerless ';' file.
PLAYER_FIELDS: list[tuple[str, T.DataType]] = [
    ("player_id", T.LongType()),
    ("short_name", T.StringType()),
    ("long_name", T.StringType()),
    ("overall", T.IntegerType()),
    ("potential", T.IntegerType()),
    ("height_cm", T.IntegerType()),
    ("weight_kg", T.IntegerType()),
    ("player_positions", T.StringType()),
    ("preferred_foot", T.StringType()),
    ("club_position", T.StringType()),
    ("value_eur", T.LongType()),
    ("wage_eur", T.LongType()),
    ("age", T.IntegerType()),
    ("dob", T.DateType()),
    ("contract_valid_until", T.IntegerType()),
    ("club_jersey_number", T.IntegerType()),
    ("league_id", T.IntegerType()),
    ("club_team_id", T.LongType()),
    ("club_name", T.StringType()),
    ("club_joined_date", T.DateType()),
    ("release_clause_eur", T.LongType()),
    ("international_reputation", T.IntegerType()),
    ("work_rate", T.StringType()),
    ("body_type", T.StringType()),
    ("nationality_id", T.IntegerType()),
    ("nationality_name", T.StringType()),
]

PLAYER_COLUMNS: list[str] = [name for name, _ in PLAYER_FIELDS]
PLAYER_SCHEMA = T.StructType([T.StructField(n, t, True) for n, t in PLAYER_FIELDS])

# The nine fields the reports read, by their place in the player file.
REPORT_FIELD_POSITIONS: dict[int, str] = {
    0: "player_id",
    7: "player_positions",
    10: "value_eur",
    11: "wage_eur",
    12: "age",
    16: "league_id",
    17: "club_team_id",
    18: "club_name",
    25: "nationality_name",
}
REPORT_COLUMNS: list[str] = list(REPORT_FIELD_POSITIONS.values())
REPORT_INPUT_SCHEMA = T.StructType(
    [T.StructField(n, dict(PLAYER_FIELDS)[n], True) for n in REPORT_COLUMNS]
)

# Whole-number fields checked when a raw player line is validated.
NUMERIC_CHECK_POSITIONS: list[int] = [10, 11, 12, 16, 17]

LEAGUE_FIELDS: list[tuple[str, T.DataType]] = [
    ("league_id", T.IntegerType()),
    ("league_name", T.StringType()),
    ("league_level", T.IntegerType()),
]
LEAGUE_SCHEMA = T.StructType([T.StructField(n, t, True) for n, t in LEAGUE_FIELDS])

UPDATE_FIELDS: list[tuple[str, T.DataType]] = [
    ("update_id", T.LongType()),
    ("player_id", T.LongType()),
    ("op", T.StringType()),
    ("updated_at", T.TimestampType()),
    ("ingested_at", T.TimestampType()),
    ("player_positions", T.StringType()),
    ("value_eur", T.LongType()),
    ("wage_eur", T.LongType()),
    ("age", T.IntegerType()),
    ("league_id", T.IntegerType()),
    ("club_team_id", T.LongType()),
    ("club_name", T.StringType()),
    ("nationality_name", T.StringType()),
]
UPDATE_SCHEMA = T.StructType([T.StructField(n, t, True) for n, t in UPDATE_FIELDS])
# Player attributes an update carries, in the order the roster keeps them.
UPDATE_VALUE_COLUMNS: list[str] = [n for n, _ in UPDATE_FIELDS[5:]]

# Leaderboard report: formatted total, wage in thousands or euros, codes or raw strings.
REPORT_SCHEMA = T.StructType(
    [
        T.StructField("category", T.StringType(), False),
        T.StructField("name", T.StringType(), True),
        T.StructField("sum_value_eur", T.StringType(), True),
        T.StructField("avg_wage_eur", T.DoubleType(), True),
        T.StructField("avg_age", T.IntegerType(), True),
        T.StructField("count_players", T.LongType(), False),
        T.StructField("player_positions", T.ArrayType(T.StringType(), False), False),
    ]
)

# The numeric variant keeps the value total as a number.
NUMERIC_REPORT_SCHEMA = T.StructType(
    [
        f if f.name != "sum_value_eur" else T.StructField("sum_value_eur", T.LongType(), True)
        for f in REPORT_SCHEMA.fields
    ]
)

# Unrounded statistics of every group, as saved records.
GROUP_STATS_SCHEMA = T.StructType(
    [
        T.StructField("category", T.StringType(), True),
        T.StructField("name", T.StringType(), True),
        T.StructField("sum_value_eur", T.LongType(), True),
        T.StructField("avg_wage_eur", T.DoubleType(), True),
        T.StructField("avg_age", T.DoubleType(), True),
        T.StructField("count_players", T.LongType(), True),
    ]
)


def string_schema(names: list[str]) -> T.StructType:
    """All-string schema, used to read delimited text before typed parsing."""
    return T.StructType([T.StructField(n, T.StringType(), True) for n in names])
