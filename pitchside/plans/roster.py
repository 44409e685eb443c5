"""Batch jobs over the roster snapshot, each with SQL beside it that states its result.

Every job takes a Spark session and the folder holding the tables
(``players.parquet``, ``leagues.parquet``, ...) and returns a DataFrame.
The ``*_SQL`` constants state, in DuckDB's dialect over views named after the
tables, what the job of the same name returns; the tests compare the two.
Means and their rounding are written there with exact integer arithmetic, as
the jobs compute them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitchside.functions.numbers import money, rounded_ratio
from pitchside.functions.positions import distinct_codes, position_codes
from pitchside.operators import eligibility as elig
from pitchside.operators import quality
from pitchside.operators.ranking import full_rank, top_k, wage_order
from pitchside.operators.stats import (
    category_summaries,
    exploded_codes,
    group_stats,
    mean,
    measure_columns,
    position_lists,
    position_tokens,
)
from pitchside.plans import reports
from pitchside.sources.tables import table

# League ids of the list filter; ids absent from the data match nothing.
LEAGUE_LIST = [13, 100001, 100002, 100005, 99999999]
# Threshold grid of the eligibility sweep.
SWEEP_MIN_PLAYERS = [5, 8, 11, 14]
SWEEP_MIN_CLUBS = [5, 8, 10, 12]

# Full clubs (both ids, >= 11 players with an id) and eligible leagues (>= 10 full clubs).
ELIGIBLE_CTE = """
full_clubs AS (
  SELECT league_id, club_team_id FROM players
  WHERE league_id IS NOT NULL AND club_team_id IS NOT NULL
  GROUP BY league_id, club_team_id HAVING count(player_id) >= 11),
eligible AS (
  SELECT league_id, count(*) AS total_clubs FROM full_clubs
  GROUP BY league_id HAVING count(*) >= 10),
ep AS (SELECT * FROM players WHERE league_id IN (SELECT league_id FROM eligible))"""

# The row-count rule: a null club id is one club, size counts every row.
ELIGIBLE_BY_ROWS_CTE = """
row_clubs AS (
  SELECT league_id, club_team_id FROM players WHERE league_id IS NOT NULL
  GROUP BY league_id, club_team_id HAVING count(*) >= 11),
row_eligible AS (
  SELECT league_id FROM row_clubs GROUP BY league_id HAVING count(*) >= 10),
epr AS (SELECT * FROM players WHERE league_id IN (SELECT league_id FROM row_eligible))"""

CODES = r"regexp_split_to_array(player_positions, ',\s*')"


def half_up(total: str, count: str, scale: int = 0, divisor: int = 1) -> str:
    """total / (count * divisor) rounded half-up to ``scale`` places (non-negative totals)."""
    num = f"(CAST({total} AS HUGEINT) * {10 ** scale})"
    den = f"(CAST({count} AS HUGEINT) * {divisor})"
    return (f"CASE WHEN {count} > 0 THEN CAST((2 * {num} + {den}) // (2 * {den}) AS DOUBLE)"
            f" / {10 ** scale} END")


def half_even(total: str, count: str, scale: int = 0) -> str:
    """total / count rounded half-even to ``scale`` places (non-negative totals)."""
    num = f"(CAST({total} AS HUGEINT) * {10 ** scale})"
    den = f"CAST({count} AS HUGEINT)"
    q = f"({num} // {den})"
    r2 = f"(2 * ({num} % {den}))"
    return (f"CASE WHEN {count} > 0 THEN CAST({q} + CASE WHEN {r2} > {den} THEN 1 "
            f"WHEN {r2} = {den} AND {q} % 2 = 1 THEN 1 ELSE 0 END AS DOUBLE) / {10 ** scale} END")


def group_measures(source: str, key: str, extra_keys: str = "") -> str:
    """Exact measures per group of ``source`` by ``key`` (as ``name``)."""
    return f"""
  SELECT {key} AS name{extra_keys},
    sum(value_eur) AS vt, sum(wage_eur) AS wt, count(wage_eur) AS wn,
    sum(age) AS agt, count(age) AS agn, count(player_id) AS ids, count(*) AS nrows,
    coalesce(list_sort(list_distinct(flatten(list({CODES}) FILTER (WHERE player_positions IS NOT NULL)))),
             []::VARCHAR[]) AS codes,
    coalesce(list_sort(list_distinct(list(player_positions))), []::VARCHAR[]) AS raw_strings
  FROM {source} GROUP BY {key}{extra_keys}"""


def leaderboard(category: str, source: str, key: str, style: str = "tokens", k: int = 3) -> str:
    """SELECT of one category's leaderboard rows (no WITH, no final order)."""
    if category == "league":
        src = f"(SELECT s.*, l.league_name FROM {source} s JOIN leagues l ON s.league_id = l.league_id)"
    else:
        src = source
    if style == "tokens":
        cols = (f"format('{{:,}}', CAST(vt AS BIGINT)) AS sum_value_eur, "
                f"{half_up('wt', 'wn', 0)} / 1000 AS avg_wage_eur, "
                f"CAST({half_up('agt', 'agn')} AS INTEGER) AS avg_age, ids AS count_players, "
                f"codes AS player_positions")
        keep = "WHERE rk <= {k} AND name IS NOT NULL AND len(codes) > 0"
    elif style == "raw":
        cols = (f"format('{{:,}}', CAST(vt AS BIGINT)) AS sum_value_eur, "
                f"{half_up('wt', 'wn', 3)} AS avg_wage_eur, "
                f"CAST({half_up('agt', 'agn')} AS INTEGER) AS avg_age, ids AS count_players, "
                f"raw_strings AS player_positions")
        keep = "WHERE rk <= {k}"
    else:
        cols = (f"CAST(vt AS BIGINT) AS sum_value_eur, {half_even('wt', 'wn', 3)} AS avg_wage_eur, "
                f"CAST({half_even('agt', 'agn')} AS INTEGER) AS avg_age, nrows AS count_players, "
                f"codes AS player_positions")
        keep = "WHERE rk <= {k}"
    return f"""
  SELECT '{category}' AS category, name, {cols}
  FROM (SELECT *, row_number() OVER (ORDER BY CAST(wt AS DOUBLE) / wn DESC NULLS LAST,
                                     name ASC NULLS LAST) AS rk
        FROM ({group_measures(src, key)}))
  {keep.format(k=k)}"""


def report(style: str = "tokens") -> str:
    source = "epr" if style == "numeric" else "ep"
    cte = ELIGIBLE_BY_ROWS_CTE if style == "numeric" else ELIGIBLE_CTE
    parts = [leaderboard("club", source, "club_name", style),
             leaderboard("league", source, "league_name", style),
             leaderboard("nationality", source, "nationality_name", style)]
    return f"WITH {cte}\n" + "\n  UNION ALL".join(parts)


SQUAD_SIZES_SQL = """
SELECT league_id, club_team_id, count(player_id) AS total_players
FROM players GROUP BY league_id, club_team_id"""

FULL_SQUADS_SQL = SQUAD_SIZES_SQL + "\nHAVING count(player_id) >= 11"

LEAGUE_SIZES_SQL = """
SELECT league_id, count(club_team_id) AS total_clubs
FROM (SELECT league_id, club_team_id FROM players GROUP BY league_id, club_team_id
      HAVING count(player_id) >= 11)
GROUP BY league_id"""

ELIGIBLE_LEAGUES_SQL = f"""WITH {ELIGIBLE_CTE}
SELECT e.league_id, l.league_name, l.league_level, e.total_clubs
FROM eligible e LEFT JOIN leagues l ON l.league_id = e.league_id"""

ELIGIBLE_PLAYERS_SQL = f"WITH {ELIGIBLE_CTE}\nSELECT * FROM ep"

PLAYERS_WITH_LEAGUE_SIZE_SQL = f"""WITH {ELIGIBLE_CTE}
SELECT p.*, e.total_clubs FROM players p JOIN eligible e ON p.league_id = e.league_id"""

PLAYERS_IN_LEAGUE_LIST_SQL = """
SELECT * FROM players WHERE league_id IN (13, 100001, 100002, 100005, 99999999)"""

PLAYERS_WITH_LEAGUE_NAMES_SQL = """
SELECT p.*, l.league_name, l.league_level
FROM players p JOIN leagues l ON p.league_id = l.league_id"""

ORPHAN_LEAGUE_PLAYERS_SQL = """
SELECT league_id, count(*) AS "rows", count(DISTINCT club_team_id) AS clubs
FROM players p
WHERE league_id IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM leagues l WHERE l.league_id = p.league_id)
GROUP BY league_id"""

ELIGIBILITY_THRESHOLD_SWEEP_SQL = """
WITH grid AS (
  SELECT a.min_players, b.min_clubs
  FROM (VALUES (5), (8), (11), (14)) a(min_players), (VALUES (5), (8), (10), (12)) b(min_clubs)),
clubs AS (
  SELECT league_id, club_team_id, count(player_id) AS n FROM players
  WHERE league_id IS NOT NULL AND club_team_id IS NOT NULL GROUP BY league_id, club_team_id),
full_per AS (
  SELECT g.min_players, c.league_id, count(*) AS full_clubs
  FROM (SELECT DISTINCT min_players FROM grid) g JOIN clubs c ON c.n >= g.min_players
  GROUP BY g.min_players, c.league_id),
league_rows AS (SELECT league_id, count(*) AS n FROM players GROUP BY league_id),
passing AS (
  SELECT g.min_players, g.min_clubs, f.league_id
  FROM grid g JOIN full_per f ON f.min_players = g.min_players AND f.full_clubs >= g.min_clubs)
SELECT CAST(g.min_players AS INTEGER) AS min_players, CAST(g.min_clubs AS INTEGER) AS min_clubs,
       CAST(count(p.league_id) AS BIGINT) AS eligible_leagues,
       CAST(coalesce(sum(r.n), 0) AS BIGINT) AS eligible_rows
FROM grid g
LEFT JOIN passing p ON p.min_players = g.min_players AND p.min_clubs = g.min_clubs
LEFT JOIN league_rows r ON r.league_id = p.league_id
GROUP BY g.min_players, g.min_clubs"""

ELIGIBLE_PLAYERS_BY_ROWS_SQL = f"WITH {ELIGIBLE_BY_ROWS_CTE}\nSELECT * FROM epr"

TOP_CLUBS_SQL = f"WITH {ELIGIBLE_CTE}\n" + leaderboard("club", "ep", "club_name")
TOP_LEAGUES_SQL = f"WITH {ELIGIBLE_CTE}\n" + leaderboard("league", "ep", "league_name")
TOP_NATIONALITIES_SQL = f"WITH {ELIGIBLE_CTE}\n" + leaderboard("nationality", "ep", "nationality_name")
WAGE_REPORT_SQL = report("tokens")
WAGE_REPORT_RAW_SQL = report("raw")
WAGE_REPORT_NUMERIC_SQL = report("numeric")


def _unrounded_stats(source: str, key: str, count: str = "count(player_id)") -> str:
    return f"""
SELECT {key}, CAST(sum(value_eur) AS BIGINT) AS sum_value_eur,
       CAST(sum(wage_eur) AS DOUBLE) / nullif(count(wage_eur), 0) AS avg_wage_eur,
       CAST(sum(age) AS DOUBLE) / nullif(count(age), 0) AS avg_age,
       {count} AS count_players
FROM {source} GROUP BY {key}"""


CLUB_STATS_SQL = f"WITH {ELIGIBLE_CTE}" + _unrounded_stats("ep", "club_name")
NATIONALITY_STATS_SQL = f"WITH {ELIGIBLE_CTE}" + _unrounded_stats("ep", "nationality_name")
LEAGUE_NAME_STATS_SQL = f"WITH {ELIGIBLE_CTE}" + _unrounded_stats(
    "(SELECT ep.*, l.league_name FROM ep JOIN leagues l ON ep.league_id = l.league_id)",
    "league_name")
GROUP_STATS_BY_ROWS_SQL = f"WITH {ELIGIBLE_BY_ROWS_CTE}" + _unrounded_stats(
    "epr", "club_name", "count(*)")

ALL_GROUP_STATS_SQL = f"""WITH {ELIGIBLE_BY_ROWS_CTE},
stats AS (
  SELECT 'nationality' AS category, nationality_name AS name, value_eur, wage_eur, age FROM epr
  UNION ALL SELECT 'club', club_name, value_eur, wage_eur, age FROM epr
  UNION ALL SELECT 'league', CAST(league_id AS VARCHAR), value_eur, wage_eur, age FROM epr)
SELECT category, name, CAST(sum(value_eur) AS BIGINT) AS sum_value_eur,
       CAST(sum(wage_eur) AS DOUBLE) / nullif(count(wage_eur), 0) AS avg_wage_eur,
       CAST(sum(age) AS DOUBLE) / nullif(count(age), 0) AS avg_age,
       count(*) AS count_players
FROM stats GROUP BY category, name"""

UNION_STATS_SQL = f"SELECT name, sum_value_eur, avg_wage_eur, avg_age, count_players FROM ({ALL_GROUP_STATS_SQL})"

SAVED_STATS_PREVIEW_SQL = (f"SELECT * FROM ({ALL_GROUP_STATS_SQL}) "
                           "ORDER BY category ASC, name ASC NULLS FIRST LIMIT 50")

CLUB_POSITION_LISTS_SQL = f"""WITH {ELIGIBLE_CTE}
SELECT club_name,
  coalesce(list_sort(list(player_positions) FILTER (WHERE player_positions IS NOT NULL)),
           []::VARCHAR[]) AS player_positions
FROM ep GROUP BY club_name"""

POSITION_SETS_SQL = f"""WITH {ELIGIBLE_CTE}
SELECT club_name, coalesce(list_sort(list_distinct(list(player_positions))), []::VARCHAR[])
  AS player_positions
FROM ep GROUP BY club_name"""

POSITION_TOKENS_SQL = f"""WITH {ELIGIBLE_CTE}
SELECT club_name,
  coalesce(list_sort(list_distinct(flatten(list({CODES}) FILTER (WHERE player_positions IS NOT NULL)))),
           []::VARCHAR[]) AS player_positions
FROM ep GROUP BY club_name"""

LEAGUE_CLUB_ROLLUP_SQL = f"""WITH {ELIGIBLE_CTE}
SELECT CASE WHEN grouping(club_name) = 0 THEN 'club'
            WHEN grouping(league_name) = 0 THEN 'league' ELSE 'all' END AS level,
       league_name, club_name, count(player_id) AS count_players,
       CAST(sum(value_eur) AS BIGINT) AS sum_value_eur,
       CAST(sum(wage_eur) AS DOUBLE) / nullif(count(wage_eur), 0) AS avg_wage_eur
FROM (SELECT ep.*, l.league_name FROM ep JOIN leagues l ON ep.league_id = l.league_id)
GROUP BY ROLLUP (league_name, club_name)"""

WAGE_RANKING_SQL = f"""WITH {ELIGIBLE_CTE},
g AS (
  SELECT 'club' AS category, club_name AS name, sum(wage_eur) AS wt, count(wage_eur) AS wn
  FROM ep GROUP BY club_name
  UNION ALL
  SELECT 'league', l.league_name, sum(wage_eur), count(wage_eur)
  FROM ep JOIN leagues l ON ep.league_id = l.league_id GROUP BY l.league_name
  UNION ALL
  SELECT 'nationality', nationality_name, sum(wage_eur), count(wage_eur)
  FROM ep GROUP BY nationality_name)
SELECT category, name, CAST(wt AS DOUBLE) / nullif(wn, 0) AS avg_wage_eur,
  CAST(row_number() OVER (PARTITION BY category
       ORDER BY CAST(wt AS DOUBLE) / nullif(wn, 0) DESC NULLS LAST, name ASC NULLS LAST) AS INTEGER)
  AS rank
FROM g"""

WAGE_ROUNDING_SQL = f"""WITH {ELIGIBLE_CTE}
SELECT club_name,
  {half_up('sum(wage_eur)', 'count(wage_eur)', 3)} AS wage_half_up,
  {half_even('sum(wage_eur)', 'count(wage_eur)', 3)} AS wage_half_even,
  {half_up('sum(wage_eur)', 'count(wage_eur)', 0)} / 1000 AS wage_thousands,
  CAST({half_up('sum(age)', 'count(age)')} AS INTEGER) AS age_half_up,
  CAST({half_even('sum(age)', 'count(age)')} AS INTEGER) AS age_half_even
FROM ep GROUP BY club_name"""

TOP_CLUBS_PER_LEAGUE_SQL = f"""WITH {ELIGIBLE_CTE},
c AS (
  SELECT league_id, club_team_id, CAST(sum(wage_eur) AS DOUBLE) / nullif(count(wage_eur), 0) AS avg_wage_eur,
         count(player_id) AS count_players
  FROM ep WHERE club_team_id IS NOT NULL GROUP BY league_id, club_team_id)
SELECT league_id, rank, club_team_id, avg_wage_eur, count_players FROM (
  SELECT *, CAST(row_number() OVER (PARTITION BY league_id
              ORDER BY avg_wage_eur DESC NULLS LAST, club_team_id ASC) AS INTEGER) AS rank FROM c)
WHERE rank <= 3"""

LEAGUE_ID_LEADERBOARD_SQL = f"""WITH {ELIGIBLE_CTE},
g AS ({group_measures("(SELECT ep.*, l.league_name FROM ep JOIN leagues l ON ep.league_id = l.league_id)",
                      "league_name", ", league_id")})
SELECT league_id, 'league' AS category, name,
  format('{{:,}}', CAST(vt AS BIGINT)) AS sum_value_eur, {half_up('wt', 'wn', 0)} / 1000 AS avg_wage_eur,
  CAST({half_up('agt', 'agn')} AS INTEGER) AS avg_age, ids AS count_players, codes AS player_positions
FROM (SELECT *, row_number() OVER (ORDER BY CAST(wt AS DOUBLE) / wn DESC NULLS LAST,
                                   name ASC NULLS LAST, league_id ASC) AS rk FROM g)
WHERE rk <= 3 AND name IS NOT NULL AND len(codes) > 0"""

POSITION_CODES_SQL = r"""
SELECT player_id, CAST(i AS INTEGER) AS ordinal, codes[i] AS position
FROM (SELECT player_id, regexp_split_to_array(player_positions, ',\s*') AS codes
      FROM players WHERE player_positions IS NOT NULL) t,
     range(1, len(codes) + 1) r(i)"""

DISTINCT_POSITIONS_SQL = r"""
SELECT player_id, list_sort(list_distinct(regexp_split_to_array(player_positions, ',\s*'))) AS positions
FROM players"""

MONEY_FORMAT_SQL = """
SELECT player_id, value_eur, format('{:,}', value_eur) AS value_text FROM players"""

POSITION_FREQUENCY_SQL = f"""WITH {ELIGIBLE_CTE}
SELECT league_name, position, count(*) AS players FROM (
  SELECT l.league_name, unnest(list_distinct({CODES})) AS position
  FROM ep JOIN leagues l ON ep.league_id = l.league_id WHERE player_positions IS NOT NULL)
GROUP BY league_name, position"""

DUPLICATE_PLAYER_IDS_SQL = """
SELECT player_id, CAST(sum(copies) AS BIGINT) AS "rows", count(*) AS versions
FROM (SELECT *, count(*) AS copies FROM players WHERE player_id IS NOT NULL GROUP BY ALL)
GROUP BY player_id HAVING sum(copies) >= 2"""

CLUB_NAME_VARIANTS_SQL = """
SELECT club_team_id, list_sort(list(DISTINCT club_name) FILTER (WHERE club_name IS NOT NULL)) AS names,
       count(*) AS "rows"
FROM players WHERE club_team_id IS NOT NULL
GROUP BY club_team_id HAVING count(DISTINCT club_name) >= 2"""

SHARED_CLUB_NAMES_SQL = """
SELECT club_name, list_sort(list(DISTINCT club_team_id) FILTER (WHERE club_team_id IS NOT NULL)) AS club_ids,
       count(*) AS "rows"
FROM players WHERE club_name IS NOT NULL
GROUP BY club_name HAVING count(DISTINCT club_team_id) >= 2"""

LEAGUE_NAME_COLLISIONS_SQL = """
SELECT league_name, list_sort(list(DISTINCT CAST(league_id AS BIGINT)) FILTER (WHERE league_id IS NOT NULL))
       AS league_ids
FROM leagues WHERE league_name IS NOT NULL
GROUP BY league_name HAVING count(DISTINCT league_id) >= 2"""


# ---------------------------------------------------------------------------
# Jobs


def _players(spark: SparkSession, tables_dir: str) -> DataFrame:
    return table(spark, tables_dir, "players")


def _leagues(spark: SparkSession, tables_dir: str) -> DataFrame:
    return table(spark, tables_dir, "leagues")


def squad_sizes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Players per (league_id, club_team_id), free agents included."""
    return elig.squad_sizes(_players(spark, tables_dir))


def full_squads(spark: SparkSession, tables_dir: str) -> DataFrame:
    """League-club pairs with at least 11 players."""
    return elig.full_squads(_players(spark, tables_dir))


def league_sizes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Full clubs per league."""
    return elig.league_sizes(_players(spark, tables_dir))


def eligible_leagues(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Leagues with at least 10 full clubs, named where the league table knows them."""
    sizes = elig.eligible_league_sizes(_players(spark, tables_dir))
    names = _leagues(spark, tables_dir).where(F.col("league_id").isNotNull()).select(
        F.col("league_id").cast("int").alias("league_id"), "league_name", "league_level")
    return sizes.join(names, "league_id", "left").select(
        "league_id", "league_name", "league_level", "total_clubs")


def eligible_players(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every player row of the eligible leagues."""
    return elig.eligible_players(_players(spark, tables_dir))


def eligible_players_by_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Eligible rows when club size counts rows and a missing club id is one club."""
    return elig.eligible_players(_players(spark, tables_dir), rule="rows")


def players_with_league_size(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Eligible rows with their league's full-club count."""
    return elig.with_league_size(_players(spark, tables_dir))


def players_in_league_list(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Player rows of the leagues in :data:`LEAGUE_LIST`."""
    return elig.keep_leagues(_players(spark, tables_dir), LEAGUE_LIST)


def players_with_league_names(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Player rows with league name and level; unknown leagues drop out."""
    players = _players(spark, tables_dir)
    names = _leagues(spark, tables_dir).where(F.col("league_id").isNotNull()).select(
        F.col("league_id").cast("int").alias("league_id"), "league_name", "league_level")
    return players.join(names, "league_id", "inner").select(
        *players.columns, "league_name", "league_level")


def orphan_league_players(spark: SparkSession, tables_dir: str) -> DataFrame:
    """League ids players use that the league table lacks."""
    return quality.orphan_leagues(_players(spark, tables_dir), _leagues(spark, tables_dir))


def eligibility_threshold_sweep(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Eligible leagues and rows for a grid of squad and club thresholds."""
    return elig.threshold_sweep(_players(spark, tables_dir), SWEEP_MIN_PLAYERS, SWEEP_MIN_CLUBS)


def top_clubs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Top 3 clubs of eligible players by mean wage."""
    return reports.leaderboard(_players(spark, tables_dir), None, "club")


def top_leagues(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Top 3 league names of eligible players by mean wage."""
    return reports.leaderboard(_players(spark, tables_dir), _leagues(spark, tables_dir), "league")


def top_nationalities(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Top 3 nationalities of eligible players by mean wage."""
    return reports.leaderboard(_players(spark, tables_dir), None, "nationality")


def wage_report_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The flagship report computed straight from the Parquet tables."""
    return reports.wage_report(_players(spark, tables_dir), _leagues(spark, tables_dir))


def league_id_leaderboard(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Top 3 leagues keyed by id, so namesake leagues stay apart."""
    return reports.league_id_leaderboard(_players(spark, tables_dir), _leagues(spark, tables_dir))


def _eligible(spark: SparkSession, tables_dir: str, rule: str = "ids") -> DataFrame:
    return elig.eligible_players(_players(spark, tables_dir), rule=rule)


def club_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Unrounded statistics of every club name among eligible players."""
    return group_stats(_eligible(spark, tables_dir), "club_name")


def nationality_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Unrounded statistics of every nationality among eligible players."""
    return group_stats(_eligible(spark, tables_dir), "nationality_name")


def league_name_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Unrounded statistics of every league name among eligible players."""
    named = reports.with_league_lookup(_eligible(spark, tables_dir), _leagues(spark, tables_dir))
    return group_stats(named.where(F.col("league_known")), "league_name")


def group_stats_by_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Club statistics under the row-count rule, headcount = rows."""
    return group_stats(_eligible(spark, tables_dir, "rows"), "club_name", count="rows")


def club_position_lists(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every raw position string of each club's eligible players, repeats kept.

    The repeats are carried through the shuffle as (string, count) pairs and
    only expanded into the list after it.
    """
    per_string = (_eligible(spark, tables_dir)
                  .groupBy("club_name", "player_positions").agg(F.count(F.lit(1)).alias("n")))
    return (per_string.groupBy("club_name")
            .agg(F.array_sort(F.collect_list(F.when(
                F.col("player_positions").isNotNull(),
                F.struct("player_positions", "n")))).alias("pairs"))
            .select("club_name", F.flatten(F.transform(
                "pairs", lambda p: F.array_repeat(p["player_positions"], p["n"].cast("int"))))
                .alias("player_positions")))


def position_sets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct raw position strings of each club's eligible players."""
    return position_lists(_eligible(spark, tables_dir), "club_name", distinct=True)


def position_tokens_by_club(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct single position codes of each club's eligible players."""
    return position_tokens(_eligible(spark, tables_dir), "club_name")


def league_club_rollup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per league name and club, with league subtotals and a grand total."""
    named = reports.with_league_lookup(_eligible(spark, tables_dir), _leagues(spark, tables_dir))
    rolled = (named.where(F.col("league_known"))
              .rollup("league_name", "club_name")
              .agg(F.count("player_id").alias("count_players"),
                   F.sum("value_eur").alias("sum_value_eur"),
                   F.sum("wage_eur").alias("wage_total"), F.count("wage_eur").alias("wage_count"),
                   F.grouping("league_name").alias("_gl"), F.grouping("club_name").alias("_gc")))
    level = F.when(F.col("_gc") == 0, "club").when(F.col("_gl") == 0, "league").otherwise("all")
    return rolled.select(level.alias("level"), "league_name", "club_name", "count_players",
                         "sum_value_eur", mean("wage_total", "wage_count").alias("avg_wage_eur"))


def wage_ranking(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every club, league and nationality group ranked by unrounded mean wage."""
    measures = reports.group_measures(_eligible(spark, tables_dir), _leagues(spark, tables_dir))
    slim = measures.select("category", "name", F.col("wage_mean").alias("avg_wage_eur"))
    ranked = full_rank(slim, wage_order("avg_wage_eur", "name"), partition=("category",))
    return ranked.select("category", "name", "avg_wage_eur", "rank")


def wage_rounding(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each club's mean wage and age under the report versions' rounding rules."""
    agg = _eligible(spark, tables_dir).groupBy("club_name").agg(*measure_columns())
    return agg.select(
        "club_name",
        rounded_ratio("wage_total", "wage_count", 3, "half_up").alias("wage_half_up"),
        rounded_ratio("wage_total", "wage_count", 3, "half_even").alias("wage_half_even"),
        rounded_ratio("wage_total", "wage_count", 3, "half_up", divisor=1000).alias("wage_thousands"),
        rounded_ratio("age_total", "age_count", 0, "half_up").cast("int").alias("age_half_up"),
        rounded_ratio("age_total", "age_count", 0, "half_even").cast("int").alias("age_half_even"))


def top_clubs_per_league(spark: SparkSession, tables_dir: str, k: int = 3) -> DataFrame:
    """The k clubs with the highest mean wage within each eligible league."""
    clubs = (_eligible(spark, tables_dir).where(F.col("club_team_id").isNotNull())
             .groupBy("league_id", "club_team_id")
             .agg(F.try_divide(F.sum("wage_eur"), F.count("wage_eur")).alias("avg_wage_eur"),
                  F.count("player_id").alias("count_players")))
    ranked = top_k(clubs, k, [F.col("avg_wage_eur").desc_nulls_last(), F.col("club_team_id").asc()],
                   partition=("league_id",))
    return ranked.select("league_id", F.col("rank").cast("int").alias("rank"), "club_team_id",
                         "avg_wage_eur", "count_players")


def position_codes_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per listed position code of each player row, in listed order."""
    return exploded_codes(_players(spark, tables_dir), "player_id")


def distinct_positions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each player row's sorted distinct position codes."""
    return _players(spark, tables_dir).select("player_id", distinct_codes("player_positions").alias("positions"))


def money_format(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Market values as text with thousands separators."""
    return _players(spark, tables_dir).select("player_id", "value_eur", money("value_eur").alias("value_text"))


def position_frequency(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Eligible player rows listing each position code, per league name."""
    named = reports.with_league_lookup(_eligible(spark, tables_dir), _leagues(spark, tables_dir))
    return (named.where(F.col("league_known"))
            .select("league_name", F.explode(F.array_distinct(position_codes("player_positions")))
                    .alias("position"))
            .groupBy("league_name", "position").agg(F.count(F.lit(1)).alias("players")))


def duplicate_player_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Player ids on several rows, with their number of distinct versions."""
    return quality.duplicate_ids(_players(spark, tables_dir))


def club_name_variants(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Club ids printed under more than one name."""
    return quality.club_name_variants(_players(spark, tables_dir))


def shared_club_names(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Club names used by more than one club id."""
    return quality.shared_club_names(_players(spark, tables_dir))


def league_name_collisions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """League names shared by several league ids."""
    return quality.league_name_collisions(_leagues(spark, tables_dir))


def wage_report_numeric_frame(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The numeric report variant, not yet published."""
    return reports.wage_report(_players(spark, tables_dir), _leagues(spark, tables_dir), style="numeric")


def wage_report_raw_frame(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The euro report variant with raw position strings, not yet saved."""
    return reports.wage_report(_players(spark, tables_dir), _leagues(spark, tables_dir), style="raw")


def all_group_stats_frame(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Unrounded statistics of every nationality, club and league id (row-count rule)."""
    eligible = _eligible(spark, tables_dir, "rows").withColumn(
        "league_key", F.col("league_id").cast("string"))
    groupings = {"nationality": ["nationality_name"], "club": ["club_name"], "league": ["league_key"]}
    summaries = category_summaries(eligible, groupings)
    name = (F.when(F.col("category") == "nationality", F.col("nationality_name"))
            .when(F.col("category") == "club", F.col("club_name"))
            .otherwise(F.col("league_key")))
    return summaries.select(
        "category", name.alias("name"), F.col("value_total").alias("sum_value_eur"),
        mean("wage_total", "wage_count").alias("avg_wage_eur"),
        mean("age_total", "age_count").alias("avg_age"),
        F.col("row_count").alias("count_players"))


def union_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All group statistics stacked without their category; equal names stay separate rows."""
    return all_group_stats_frame(spark, tables_dir).drop("category")
