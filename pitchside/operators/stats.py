"""Value, wage, age, headcount and position statistics of player groups.

All measures are kept as exact totals and counts (``value_total``,
``wage_total``/``wage_count``, ...) until the very end, so means can be
rounded exactly and partial aggregates combine in any order. Several
groupings of one input are computed with ``groupingSets``: one scan, one
shuffle, with map-side partial aggregation, instead of one pass per grouping.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pitchside.functions.positions import codes_of_strings, position_codes


def measure_columns(with_positions: bool = False) -> list[Column]:
    """Exact partial-aggregable measures of a player group."""
    cols = [
        F.sum("value_eur").alias("value_total"),
        F.sum("wage_eur").alias("wage_total"),
        F.count("wage_eur").alias("wage_count"),
        F.sum("age").alias("age_total"),
        F.count("age").alias("age_count"),
        F.count("player_id").alias("id_count"),
        F.count(F.lit(1)).alias("row_count"),
    ]
    if with_positions:
        # Distinct raw strings: deduplicated in each map task before the shuffle.
        cols.append(F.collect_set("player_positions").alias("position_strings"))
    return cols


def merged_measures() -> list[Column]:
    """The measures of :func:`measure_columns`, without positions, of groups that are put together."""
    return [F.sum(c).alias(c) for c in ("value_total", "wage_total", "wage_count", "age_total", "age_count",
                                        "id_count", "row_count")]


def mean(total: str, count: str) -> Column:
    """Unrounded mean from an exact total and count; null when the count is 0."""
    return F.try_divide(F.col(total), F.col(count))


def group_stats(players: DataFrame, key: str, count: str = "ids") -> DataFrame:
    """Total value, mean wage and age, and headcount per value of ``key``.

    ``count='ids'`` counts rows with a player id, ``count='rows'`` every row.
    A null key is one group of its own.
    """
    agg = players.groupBy(key).agg(*measure_columns())
    return agg.select(
        key,
        F.col("value_total").alias("sum_value_eur"),
        mean("wage_total", "wage_count").alias("avg_wage_eur"),
        mean("age_total", "age_count").alias("avg_age"),
        F.col("id_count" if count == "ids" else "row_count").alias("count_players"),
    )


def category_gid(all_keys: Sequence[str], keys: Sequence[str]) -> int:
    """The ``grouping_id()`` value of one grouping set over ``all_keys``."""
    m = len(all_keys)
    return sum(1 << (m - 1 - i) for i, c in enumerate(all_keys) if c not in keys)


def category_summaries(df: DataFrame, groupings: Mapping[str, Sequence[str]],
                       with_positions: bool = False) -> DataFrame:
    """Measures of several groupings of ``df`` in one aggregation.

    ``groupings`` maps a category name to its key columns. The result has a
    ``category`` column, every key column (null where it is not part of the
    row's grouping), and the measures of :func:`measure_columns`. The
    category comes from ``grouping_id()``, so a null key value stays apart
    from the "not grouped by this column" null.
    """
    all_keys: list[str] = []
    for keys in groupings.values():
        for k in keys:
            if k not in all_keys:
                all_keys.append(k)
    measures = measure_columns(with_positions)
    if len(groupings) == 1:
        (category, _keys), = groupings.items()
        return df.groupBy(*all_keys).agg(*measures).withColumn("category", F.lit(category))
    sets = [[F.col(k) for k in keys] for keys in groupings.values()]
    agg = df.groupingSets(sets, *all_keys).agg(*measures, F.grouping_id().alias("_gid"))
    category = None
    for name, keys in groupings.items():
        gid = category_gid(all_keys, keys)
        category = (F.when(F.col("_gid") == gid, F.lit(name)) if category is None
                    else category.when(F.col("_gid") == gid, F.lit(name)))
    return agg.withColumn("category", category).drop("_gid")


def position_lists(players: DataFrame, key: str, distinct: bool = False) -> DataFrame:
    """Raw position strings per group, sorted; repeats kept unless ``distinct``."""
    collect = F.collect_set if distinct else F.collect_list
    return players.groupBy(key).agg(F.array_sort(collect("player_positions")).alias("player_positions"))


def position_tokens(players: DataFrame, key: str) -> DataFrame:
    """Distinct single codes per group, sorted; empty when all lists are null."""
    return players.groupBy(key).agg(
        codes_of_strings(F.collect_set("player_positions")).alias("player_positions"))


def exploded_codes(players: DataFrame, *keep: str) -> DataFrame:
    """One row per listed code, with its 1-based place in the list.

    A null list gives no row; a code listed twice gives two rows.
    """
    return players.select(*keep, F.posexplode(position_codes("player_positions")).alias("pos", "position")) \
        .select(*keep, (F.col("pos") + 1).cast("int").alias("ordinal"), "position")
