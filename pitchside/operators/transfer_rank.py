"""Ranking clubs by the transfers they attract, where arrivals from highly ranked clubs count for more."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitchside.sources.workspace import stored

#: Share of its score that a club passes on to the clubs its players move to.
PASSED_ON = 0.85
#: Greatest relative error of a score.
TOLERANCE = 0.0005
#: Steps planned as one job; each is a join and an aggregate over the pairs of clubs.
STEPS_PER_JOB = 6


def club_transfer_rank(moves: DataFrame) -> DataFrame:
    """``arrivals`` and ``score`` of every club in a transfer, given ``from_club_ids`` and ``to_club_team_id``.

    A club's score is a base share plus 85% of what the clubs its players left pass on, each in equal parts per
    outgoing transfer; clubs that nobody leaves pass on to all clubs alike. Scores add up to 1.

    Sharing with all clubs alike only scales the scores, so each step follows the transfers alone: what a club
    received in one step it passes on in the next, and its total is the sum over all steps. Once no club
    receives more than ``TOLERANCE`` of the base share, all that is still to come is within ``TOLERANCE`` of each total.
    """
    transfers = moves.select(F.explode("from_club_ids").alias("club"), F.col("to_club_team_id").alias("to"))
    pairs = stored(transfers.groupBy("club", "to").agg(F.count(F.lit(1)).alias("transfers")), "transfer-pairs")
    leaving = pairs.groupBy("club").agg(F.sum("transfers").alias("leaving"))
    ends = pairs.select("club", F.lit(0).alias("n")).unionByName(pairs.select(F.col("to").alias("club"), F.col("transfers").alias("n")))
    clubs = stored(ends.groupBy("club").agg(F.sum("n").alias("arrivals")), "transfer-clubs")
    # A link of every club to itself carries its total along, so that a step needs no second join.
    passed = pairs.join(leaving, "club").select("club", "to", (PASSED_ON * F.col("transfers") / F.col("leaving")).alias("share"),
                                                F.lit(0).alias("own"))
    links = stored(passed.unionByName(clubs.select("club", F.col("club").alias("to"), F.lit(0.0).alias("share"), F.lit(1).alias("own"))),
                   "transfer-links")

    state = clubs.select("club", F.lit(1.0).alias("received"), F.lit(1.0).alias("total"))
    while (state.agg(F.max("received")).first()[0] or 0) > TOLERANCE:
        for _ in range(STEPS_PER_JOB):
            state = (links.join(state, "club").groupBy(F.col("to").alias("club"))
                     .agg(F.sum(F.col("received") * F.col("share")).alias("received"), F.sum(F.col("total") * F.col("own")).alias("total"))
                     .withColumn("total", F.col("total") + F.col("received")))
        state = stored(state, "transfer-scores")
    whole = state.agg(F.sum("total").alias("whole"))  # one row
    return (state.join(clubs, "club").join(F.broadcast(whole))
            .select(F.col("club").alias("club_team_id"), "arrivals", (F.col("total") / F.col("whole")).alias("score")))
