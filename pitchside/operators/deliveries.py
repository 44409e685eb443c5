"""Looking at delivered files before they are loaded: what they change, and which types their fields have."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pitchside.functions.text import field_text, fields_outside_quotes, null_text, strip_carriage_return
from pitchside.schemas import REPORT_COLUMNS
from pitchside.sources.delimited import typed_player_columns, validate_player_lines
from pitchside.sources.workspace import stored


def delivered_players(lines: DataFrame) -> DataFrame:
    """The last valid record of every delivered player: greatest file name, then greatest line number."""
    valid = validate_player_lines(lines).where("status = 'ok'").select("file", "line_no", *typed_player_columns())
    record = F.max_by(F.struct(*REPORT_COLUMNS), F.struct("file", "line_no")).alias("record")
    return valid.where("player_id IS NOT NULL").groupBy("player_id").agg(record).select("record.*")


def delivered_changes(lines: DataFrame, players: DataFrame) -> DataFrame:
    """Delivered players that are ``new`` in ``players`` or ``changed``, with the names of the changed fields.

    A field is changed if its delivered value occurs in no row of that player; null equals null.
    Players without a changed field are left out, as are lines that fail validation.
    """
    fields = REPORT_COLUMNS[1:]
    # Written first: it is read twice, and Spark then knows whether it is small enough to broadcast.
    delivered = stored(delivered_players(lines), "delivered-players")
    # An inner join lets Spark split a player with very many rows; the aggregate is partial on the map side.
    known = (players.select(*REPORT_COLUMNS).alias("p").join(delivered.alias("d"), "player_id").groupBy("player_id")
             .agg(*[F.bool_or(F.col(f"p.{c}").eqNullSafe(F.col(f"d.{c}"))).alias(c) for c in fields]))
    changed = F.array_compact(F.array(*[F.when(~F.col(c), F.lit(c)) for c in fields]))
    compared = known.select("player_id", F.lit("changed").alias("status"), changed.alias("changed_fields"))
    new = delivered.join(known.select("player_id"), "player_id", "left_anti").select(
        "player_id", F.lit("new").alias("status"), F.array().cast("array<string>").alias("changed_fields"))
    return compared.where(F.size("changed_fields") > 0).unionByName(new)


def field_types(lines: DataFrame) -> DataFrame:
    """Per folder and field position: how many values are whole numbers, decimals, dates or text, and the type they fit.

    The folder is ``file`` up to its last slash (empty without one). Fields are split and missing values
    recognised as the file readers do it; empty lines do not count. ``inferred_type`` is the first of int,
    bigint, double and date that holds every value, else string, also for fields that are never filled. All
    counts come from one pass, summed in every task before the shuffle.
    """
    text = strip_carriage_return("line")
    values = (lines.where(text != "").select(F.regexp_extract("file", "(?s)^(.*)/", 1).alias("folder"),
                                             F.posexplode(fields_outside_quotes(text)).alias("position", "raw"))
              .select("folder", "position", null_text(field_text("raw")).alias("value")))
    value = F.col("value")
    whole = value.rlike(r"^[+-]?[0-9]+\z") & value.try_cast("bigint").isNotNull()
    number = value.rlike(r"^[+-]?[0-9]+(\.[0-9]+)?\z")
    date = value.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z") & value.try_cast("date").isNotNull()
    kind = F.when(whole, "whole").when(number, "decimal").when(date, "date").when(value.isNotNull(), "text")

    def total(of: str) -> Column:
        return F.count_if(F.col("kind") == of)
    counts = (values.withColumn("kind", kind).groupBy("folder", "position").agg(
        F.count("value").alias("filled"), total("whole").alias("whole_numbers"), total("decimal").alias("decimals"),
        total("date").alias("dates"), total("text").alias("texts"),
        F.count_if((F.col("kind") == "whole") & value.try_cast("int").isNotNull()).alias("short")))
    filled = F.col("filled")
    fits = (F.when(filled == 0, "string").when(F.col("short") == filled, "int").when(F.col("whole_numbers") == filled, "bigint")
            .when(F.col("whole_numbers") + F.col("decimals") == filled, "double").when(F.col("dates") == filled, "date")
            .otherwise("string"))
    return counts.withColumn("inferred_type", fits).drop("short")
