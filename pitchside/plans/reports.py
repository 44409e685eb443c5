"""Wage leaderboards of eligible players: the best-paid clubs, leagues and nationalities.

The report keeps the players of eligible leagues, groups them three ways
(club name, league name, nationality), and keeps the ``k`` groups with the
highest mean wage per category, with total market value, mean wage, mean
age, headcount and the positions played.

Three report styles exist:

``tokens`` (default)
    Value total as formatted text, mean wage in thousands of euros rounded
    half-up to 3 places, mean age rounded half-up, headcount of rows with a
    player id, distinct single position codes. A taken group with a null
    name or without any code is dropped after ranking, and nothing takes its
    place.
``raw``
    As ``tokens`` but the wage is in euros and positions are the distinct raw
    position strings; no group is dropped.
``numeric``
    Value total as a number, half-even rounding, headcount of all rows,
    eligibility by row counts (a missing club id is one club); no group is
    dropped.

Plan: one semi join for eligibility, one left join to the league table
(small and measured by Spark, so broadcast when under the threshold), one
``groupingSets`` aggregation over the three groupings, and a window top-k
with a partial per-task limit. No Python runs in the plan.

Position lists take most of the time and of the shuffled bytes of that aggregation. Where
the players are a stored table, ``reread=True`` ranks the groups without them, and reads
the players once more for the positions of the few ranked groups.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pitchside.functions.numbers import money, rounded_ratio
from pitchside.functions.positions import codes_of_strings
from pitchside.operators.eligibility import MIN_CLUBS, MIN_PLAYERS, eligible_players
from pitchside.operators.ranking import top_k, wage_order
from pitchside.operators.stats import category_summaries, mean, measure_columns, merged_measures
from pitchside.sources.workspace import stored

STYLES = ("tokens", "raw", "numeric")
CATEGORIES = ("club", "league", "nationality")
CATEGORY_KEYS = {"club": "club_name", "league": "league_name", "nationality": "nationality_name"}
REPORT_COLUMN_ORDER = ["category", "name", "sum_value_eur", "avg_wage_eur", "avg_age",
                       "count_players", "player_positions"]


def with_league_lookup(players: DataFrame, leagues: DataFrame) -> DataFrame:
    """Players with ``league_name``, ``league_level`` and a ``league_known`` flag.

    A left join, so players of leagues missing from the table keep counting
    for clubs and nationalities; ``league_known`` tells them apart from a
    league whose name is null. League ids are unique in the league table.
    """
    lookup = leagues.where(F.col("league_id").isNotNull()).select(
        F.col("league_id").cast("int").alias("league_id"), "league_name", "league_level",
        F.lit(True).alias("league_known"))
    return players.join(lookup, "league_id", "left")


def _groupings(categories: Sequence[str]) -> dict[str, list[str]]:
    out: dict[str, list[str]] = {}
    for c in categories:
        if c not in CATEGORY_KEYS:
            raise ValueError(f"unknown category {c!r}")
        out[c] = [CATEGORY_KEYS[c]] + (["league_known"] if c == "league" else [])
    return out


def group_measures(eligible: DataFrame, leagues: DataFrame | None,
                   categories: Sequence[str] = CATEGORIES) -> DataFrame:
    """Exact measures of every group of every category, with its ``name``.

    Groups of unknown leagues are removed from the league category only.
    """
    needs_league = "league" in categories
    base = with_league_lookup(eligible, leagues) if needs_league else eligible
    summaries = category_summaries(base, _groupings(categories), with_positions=True)
    return _named(summaries, categories).withColumn("wage_mean", mean("wage_total", "wage_count"))


def _named(summaries: DataFrame, categories: Sequence[str]) -> DataFrame:
    """Groups with their ``name``, without those of unknown leagues."""
    name = None
    for c in categories:
        key = F.col(CATEGORY_KEYS[c])
        name = (F.when(F.col("category") == c, key) if name is None
                else name.when(F.col("category") == c, key))
    summaries = summaries.withColumn("name", name)
    if "league" in categories:
        summaries = summaries.where((F.col("category") != "league") | F.col("league_known"))
    return summaries


def _repeats_ids(leagues: DataFrame) -> bool:
    """Whether a league id has several rows; its players then count once for each."""
    ids = leagues.where(F.col("league_id").isNotNull()).groupBy(F.col("league_id").cast("int").alias("id"))
    return not ids.count().where("count > 1").isEmpty()


def ranked_measures(eligible: DataFrame, leagues: DataFrame, k: int) -> DataFrame:
    """The rows of :func:`group_measures` that are among the ``k`` best-paid of their category.

    Leagues are summed up by id and named afterwards, so that the league table, however
    long, is never joined to the players. ``eligible`` is read twice; league ids must be unique.
    """
    groups = category_summaries(eligible, _groupings(CATEGORIES) | {"league": ["league_id"]})
    measures = (_named(with_league_lookup(groups, leagues), CATEGORIES).groupBy("category", "name")
                .agg(*merged_measures()).withColumn("wage_mean", mean("wage_total", "wage_count")))
    best = stored(top_k(measures, k, wage_order("wage_mean", "name")).drop("rank"), "ranked-groups")

    # What the players of a ranked group have in common: a name, or one of the league ids of that name.
    ids = leagues.where(F.col("league_id").isNotNull()).select(
        F.lit("league").alias("of"), F.col("league_name"), F.col("league_id").cast("int").cast("string").alias("id"))
    wanted = stored(best.join(ids, (F.col("category") == F.col("of")) & F.col("name").eqNullSafe(F.col("league_name")), "left")
                    .select("category", "name", F.when(F.col("category") == "league", F.col("id")).otherwise(F.col("name")).alias("key")),
                    "ranked-keys")
    keys = CATEGORY_KEYS | {"league": "league_id"}
    players = eligible.select("player_positions", F.inline(F.array(*[
        F.struct(F.lit(c).alias("in"), F.col(key).cast("string").alias("value")) for c, key in keys.items()])))
    positions = (players.join(wanted, (F.col("in") == F.col("category")) & F.col("value").eqNullSafe(F.col("key")))
                 .groupBy(F.col("category").alias("in"), F.col("name").alias("value"))
                 .agg(F.collect_set("player_positions").alias("position_strings")))
    return best.join(positions, (F.col("category") == F.col("in")) & F.col("name").eqNullSafe(F.col("value"))).drop("in", "value")


def _styled(style: str) -> list[Column]:
    """Output columns of a report style, from the exact measures."""
    if style == "tokens":
        return [
            money("value_total").alias("sum_value_eur"),
            rounded_ratio("wage_total", "wage_count", 3, "half_up", divisor=1000).alias("avg_wage_eur"),
            rounded_ratio("age_total", "age_count", 0, "half_up").cast("int").alias("avg_age"),
            F.col("id_count").alias("count_players"),
            codes_of_strings("position_strings").alias("player_positions"),
        ]
    if style == "raw":
        return [
            money("value_total").alias("sum_value_eur"),
            rounded_ratio("wage_total", "wage_count", 3, "half_up").alias("avg_wage_eur"),
            rounded_ratio("age_total", "age_count", 0, "half_up").cast("int").alias("avg_age"),
            F.col("id_count").alias("count_players"),
            F.array_sort("position_strings").alias("player_positions"),
        ]
    if style == "numeric":
        return [
            F.col("value_total").alias("sum_value_eur"),
            rounded_ratio("wage_total", "wage_count", 3, "half_even").alias("avg_wage_eur"),
            rounded_ratio("age_total", "age_count", 0, "half_even").cast("int").alias("avg_age"),
            F.col("row_count").alias("count_players"),
            codes_of_strings("position_strings").alias("player_positions"),
        ]
    raise ValueError(f"unknown report style {style!r}")


def rank_and_format(measures: DataFrame, style: str, k: int,
                    categories: Sequence[str] = CATEGORIES,
                    extra_order: Sequence[Column] = (), keep: Sequence[str] = ()) -> DataFrame:
    """Top ``k`` per category, formatted in ``style``, ordered for display."""
    ranked = top_k(measures, k, wage_order("wage_mean", "name", extra_order))
    shaped = ranked.select("category", "name", *_styled(style), "rank", *keep)
    if style == "tokens":
        shaped = shaped.where(F.col("name").isNotNull() & (F.size("player_positions") > 0))
    order = F.array_position(F.array(*[F.lit(c) for c in categories]), F.col("category"))
    return shaped.orderBy(order, "rank").select(*keep, *REPORT_COLUMN_ORDER)


def wage_report(players: DataFrame, leagues: DataFrame | None, style: str = "tokens", k: int = 3,
                categories: Sequence[str] = CATEGORIES, min_players: int = MIN_PLAYERS,
                min_clubs: int = MIN_CLUBS, reread: bool = False) -> DataFrame:
    """The leaderboard report of eligible players in one of the :data:`STYLES`.

    With ``reread`` the players are read once more, for the positions of the ranked groups only. That is
    cheaper for a stored table, but not for players that are parsed from text or computed. It has no
    effect on reports of some categories only.
    """
    if style not in STYLES:
        raise ValueError(f"unknown report style {style!r}")
    rule = "rows" if style == "numeric" else "ids"
    eligible = eligible_players(players, min_players, min_clubs, rule)
    if reread and set(categories) == set(CATEGORIES) and not _repeats_ids(leagues):
        measures = ranked_measures(eligible, leagues, k)
    else:
        measures = group_measures(eligible, leagues, categories)
    return rank_and_format(measures, style, k, categories)


def leaderboard(players: DataFrame, leagues: DataFrame | None, category: str, k: int = 3,
                style: str = "tokens") -> DataFrame:
    """The report rows of a single category."""
    return wage_report(players, leagues, style, k, categories=(category,))


def league_id_leaderboard(players: DataFrame, leagues: DataFrame, k: int = 3) -> DataFrame:
    """Top leagues keyed by id, so leagues that share a name stay apart.

    Only leagues present in the league table take part; ties on mean wage
    are broken by name, then by the smaller id.
    """
    eligible = eligible_players(players)
    base = eligible.join(
        leagues.where(F.col("league_id").isNotNull())
        .select(F.col("league_id").cast("int").alias("league_id"), "league_name"),
        "league_id", "inner")
    measures = (base.groupBy("league_id", "league_name")
                .agg(*measure_columns(with_positions=True))
                .withColumn("category", F.lit("league"))
                .withColumn("name", F.col("league_name"))
                .withColumn("wage_mean", mean("wage_total", "wage_count")))
    return rank_and_format(measures, "tokens", k, ("league",),
                           extra_order=[F.col("league_id").asc()], keep=["league_id"])
