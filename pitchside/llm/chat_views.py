"""Training examples from dialogues, one from the view of every participant.

Each participant takes the assistant's part once: their turns are what the model
learns to write, and the turns of all others appear as users with their
names. System turns frame every view. An example comes with the spans of its text
that count for the loss.

An example holds the whole dialogue. Only one of more than ``WINDOW`` turns is stored in
parts, so that no task has to hold it whole: its turns are numbered in order across
tasks, and every part names the one before it and opens with the system turns so far.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pitchside.operators.ranking import full_rank
from pitchside.sources.workspace import stored

#: The most turns of a dialogue in one example; longer dialogues are stored in parts.
WINDOW = 4096
SYSTEM = "system"


def clean_turns(turns: DataFrame) -> DataFrame:
    """Every turn once, with a role and a text."""
    role = F.coalesce(F.col("role"), F.lit("unknown"))
    text = F.coalesce(F.col("text"), F.lit(""))
    return turns.select("conv_id", "turn", role.alias("role"), text.alias("text")).distinct()


def in_order() -> Column:
    """The turns of a group, those without a number first."""
    return F.sort_array(F.collect_list(F.struct("turn", "role", "text")))


def whole_dialogues(turns: DataFrame) -> DataFrame:
    """Each dialogue in one row: ``conv_id, part, previous_part, turns, speakers``."""
    alone = F.when(F.col("conv_id").isNull(), F.xxhash64("turn", "role", "text"))
    speakers = F.array_distinct(F.filter(F.transform("turns", lambda t: t["role"]), lambda r: r != SYSTEM))
    return (clean_turns(turns).groupBy("conv_id", alone.alias("_alone")).agg(in_order().alias("turns"))
            .select("conv_id", F.lit(0).cast("long").alias("part"), F.lit(None).cast("long").alias("previous_part"),
                    "turns", speakers.alias("speakers")))


def dialogues_in_parts(turns: DataFrame, window: int) -> DataFrame:
    """The same columns for long dialogues, with a row for every ``window`` turns.

    Every part has all speakers of the dialogue, and the system turns of earlier parts before its own turns.
    """
    order = [F.col("turn").asc_nulls_first(), F.col("role").asc(), F.col("text").asc()]
    numbered = stored(full_rank(clean_turns(turns), order, ["conv_id"], "at")
                      .withColumn("part", F.floor((F.col("at") - 1) / window)), "numbered-turns")
    system = F.col("role") == SYSTEM
    frames = numbered.groupBy("conv_id").agg(
        F.sort_array(F.collect_set(F.when(~system, F.col("role")))).alias("speakers"),
        F.sort_array(F.collect_list(F.when(system, F.struct("at", "part", F.struct("turn", "role", "text").alias("said")))))
        .alias("system"))
    earlier = F.transform(F.filter("system", lambda s: s["part"] < F.col("part")), lambda s: s["said"])
    return (numbered.groupBy("conv_id", "part").agg(in_order().alias("turns")).join(frames, "conv_id")
            .select("conv_id", "part", F.when(F.col("part") > 0, F.col("part") - 1).alias("previous_part"),
                    F.concat(earlier, "turns").alias("turns"), "speakers"))


def perspectives(turns: DataFrame, window: int = WINDOW) -> DataFrame:
    """One example per dialogue and participant.

    ``turns`` has ``conv_id``, ``turn``, ``role`` (who speaks) and ``text``. Returns ``conv_id``,
    ``part``, ``previous_part``, ``speaker``, ``n_turns``, ``text`` and ``spans``:
    for each of the speaker's turns its first character in ``text``, counted from 0, and the one after its last.
    The end mark is part of a span, so the model learns to stop.

    A dialogue of up to ``window`` turns is whole, as ``part`` 0. A longer one has a part for every
    ``window`` turns, for each participant of the dialogue even where they are silent. A part continues
    ``previous_part`` (null for the first) and repeats the system turns before it, which ``n_turns`` counts.

    Turns are ordered by number; different texts under one number follow by role
    and text. A turn repeated exactly counts once. Null texts are empty turns, null roles
    speak as ``unknown``, turns without a number come first, and a turn without a
    ``conv_id`` is a dialogue of its own. Dialogues with only system turns give no example.
    Other columns are ignored.
    """
    long = stored(turns.where("conv_id is not null").groupBy("conv_id").agg(F.count(F.lit(1)).alias("rows"))
                  .where(F.col("rows") > window).select("conv_id"), "long-dialogues")
    dialogues = whole_dialogues(turns.join(long, "conv_id", "left_anti"))
    if not long.isEmpty():
        dialogues = dialogues.unionByName(dialogues_in_parts(turns.join(long, "conv_id", "left_semi"), window))
    views = dialogues.select("conv_id", "part", "previous_part", "turns", F.explode("speakers").alias("speaker"))

    def header(turn):
        part = (F.when(turn["role"] == SYSTEM, SYSTEM).when(turn["role"] == F.col("speaker"), "assistant")
                .otherwise(F.concat(F.lit("user name="), turn["role"])))
        return F.concat(F.lit("<|"), part, F.lit("|>\n"))

    pieces = F.transform("turns", lambda t: F.struct(
        (t["role"] == F.col("speaker")).alias("own"), header(t).alias("head"), F.concat(t["text"], F.lit("<|end|>\n")).alias("body")))
    start = F.struct(F.lit(0).alias("at"), F.array().cast("array<struct<start:int,end:int>>").alias("spans"))

    def add(state, piece):
        first = state["at"] + F.length(piece["head"])
        last = first + F.length(piece["body"])
        span = F.array(F.struct(first.alias("start"), last.alias("end")))
        return F.struct(last.alias("at"), F.when(piece["own"], F.concat(state["spans"], span)).otherwise(state["spans"]).alias("spans"))

    return views.withColumn("pieces", pieces).select(
        "conv_id", "part", "previous_part", "speaker", F.size("turns").alias("n_turns"),
        F.array_join(F.transform("pieces", lambda p: F.concat(p["head"], p["body"])), "").alias("text"),
        F.aggregate("pieces", start, add)["spans"].alias("spans"))
