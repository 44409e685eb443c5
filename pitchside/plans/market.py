"""Jobs on the transfer market: release clauses, and the clubs that players move to."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitchside.operators import changes, transfer_rank
from pitchside.operators.medians import exact_medians
from pitchside.sources.tables import table

RELEASE_CLAUSE_PREMIUM_SQL = """
SELECT league_id, count(*) AS players, median(CAST(release_clause_eur AS DOUBLE) / value_eur) AS median_ratio
FROM players WHERE league_id IS NOT NULL AND release_clause_eur IS NOT NULL AND value_eur > 0 GROUP BY league_id"""


def release_clause_premium(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per league, the exact median of release clause to market value; players without either do not count."""
    priced = table(spark, tables_dir, "players").where(
        "league_id IS NOT NULL AND release_clause_eur IS NOT NULL AND value_eur > 0")
    ratios = priced.select("league_id", (F.col("release_clause_eur") / F.col("value_eur")).alias("ratio"))
    return exact_medians(ratios, "league_id", "ratio").select(
        "league_id", F.col("rows").alias("players"), F.col("median").alias("median_ratio"))


def club_transfer_rank(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clubs ranked by the transfers that the change feed brings them."""
    moves = changes.transfer_moves(table(spark, tables_dir, "players"), table(spark, tables_dir, "player_updates"))
    return transfer_rank.club_transfer_rank(moves)
