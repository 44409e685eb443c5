"""Repairing dialogues whose turns are missing, repeated, empty, cut off or out of role.

A sound dialogue has an optional system turn and then user and assistant in turn, ending with the
assistant; an empty one is sound too. Turns can be kept, given another role, deleted or inserted, each at a cost.
The cheapest repair is found by a depth-first branch-and-bound search: an explicit
stack holds open prefixes, a lower bound of what the rest must cost cuts those that cannot beat
the best repair so far, and a table per node (turn, last role) cuts prefixes that a better one dominates.

The search needs one letter per turn, so only letters of a long dialogue come
together. Its texts stay in segments, which are repaired one by one.
"""

from __future__ import annotations

import hashlib
import os.path
import re
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitchside.llm.texts import WORD
from pitchside.sources.workspace import stored

KEEP, REROLE, DELETE, INSERT = "K", "R", "D", "I"
COST = {KEEP: 0, REROLE: 2, DELETE: 3, INSERT: 2}
#: Added cost of a cut-off turn that stays.
CUT_OFF = 1
#: How far a prefix can be behind another one of the same turns and still win: at most one deletion
#: and one insertion, or two insertions, make the rest of its repair fit the other one.
BEHIND = COST[DELETE] + COST[INSERT]
#: Turns after which only the best prefix per last role goes on.
STRETCH = 32
#: A segment has up to two to this power turns.
SEGMENT_BITS = 8

#: Which role may follow a role; the empty one is the start.
_NEXT = {"": "su", "s": "u", "u": "a", "a": "u"}
_NAMES = {"u": "user", "a": "assistant"}
BLANK, DUPLICATE, TRUNCATED, SOUND = "b", "d", "t", "-"


def _search(initials: str, faults: str, entries: dict[str, tuple[int, str]], last: bool) -> dict[str, tuple[int, str]]:
    """The cheapest (cost, edits) to every role that some turns can end with, from given prefixes."""
    n = len(initials)
    rest = [0] * (n + 1)  # the least that the turns from here on cost
    for i in range(n - 1, -1, -1):
        rest[i] = rest[i + 1] + (COST[DELETE] if faults[i] in (BLANK, DUPLICATE) else CUT_OFF * (faults[i] == TRUNCATED))
    best: dict[tuple[int, str], tuple[int, str]] = {}
    ends: dict[str, tuple[int, str]] = {}
    least = [float("inf")] * (n + 1)  # the cheapest prefix of so many turns
    incumbent = None
    stack = [(cost, edits, 0, role) for role, (cost, edits) in entries.items()]
    while stack:
        cost, edits, i, role = stack.pop()
        if incumbent is not None and (cost + rest[i], edits) > (incumbent[0], incumbent[1][:len(edits)]):
            continue
        known = best.get((i, role))
        if cost > least[i] + BEHIND or known is not None and known <= (cost, edits):
            continue
        least[i] = min(least[i], cost)
        best[i, role] = cost, edits
        if i == n:
            if role not in ends or (cost, edits) < ends[role]:
                ends[role] = cost, edits
            if last and role in ("", "a") and (incumbent is None or (cost, edits) < incumbent):
                incumbent = cost, edits
            if not last:
                continue
        # The likeliest edit is pushed last and tried first.
        for other in _NEXT[role]:
            if other != "s":
                stack.append((cost + COST[INSERT], edits + INSERT, i, other))
        if i == n:
            continue
        stack.append((cost + COST[DELETE], edits + DELETE, i + 1, role))
        if faults[i] in (BLANK, DUPLICATE):
            continue
        stays = cost + CUT_OFF * (faults[i] == TRUNCATED)
        for other in _NEXT[role]:
            if other == initials[i]:
                stack.append((stays + COST[KEEP], edits + KEEP, i + 1, other))
            elif other != "s":
                stack.append((stays + COST[REROLE], edits + REROLE, i + 1, other))
    return {role: end for role, end in ends.items() if end[0] <= least[n] + BEHIND}


@lru_cache(maxsize=1 << 14)
def cheapest_repair(initials: str, faults: str) -> tuple[int, str]:
    """The cost and the edits of the cheapest repair; of equally cheap ones the first in ASCII order.

    ``initials`` has the first letter of each turn's role, ``faults`` its fault.
    Long dialogues are searched in stretches. What all prefixes agree on is settled there, so they stay short.
    """
    entries, settled = {"": (0, "")}, []
    for at in range(0, max(1, len(initials)), STRETCH):
        entries = _search(initials[at:at + STRETCH], faults[at:at + STRETCH], entries, at + STRETCH >= len(initials))
        common = os.path.commonprefix([edits for _, edits in entries.values()])
        settled.append(common)
        entries = {role: (cost, edits[len(common):]) for role, (cost, edits) in entries.items()}
    cost, edits = min(entries[role] for role in ("", "a") if role in entries)
    return cost, "".join(settled) + edits


def edits_by_segment(edits: str, lengths: list[int]) -> list[str]:
    """The edits of segments of given lengths; inserted turns belong to the turn after them, if there is one."""
    found, at = [], 0
    ends = [m.end() for m in re.finditer(f"[^{INSERT}]", edits)]
    turns = 0
    for length in lengths:
        turns += length
        end = ends[turns - 1]
        found.append(edits[at:end])
        at = end
    if found:
        found[-1] += edits[at:]
    return found


def role_after(initials: str, edits: str, role: str) -> str:
    """The first letter of the last role after a segment's edits."""
    at = 0
    for edit in edits:
        at += edit != INSERT
        if edit == KEEP:
            role = initials[at - 1]
        elif edit != DELETE:
            role = "a" if role == "u" else "u"
    return role


_PARTS = "array<struct<segment:long,before:string,edits:string>>"
_PARTS_ARROW = pa.list_(pa.struct([("segment", pa.int64()), ("before", pa.string()), ("edits", pa.string())]))


def _repairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Cost, broken successions and edits of dialogues that are given by the letters of their segments."""
    for batch in batches:
        costs, illegal, audits, parts = [], [], [], []
        for letters in batch.column(1).to_pylist():
            initials, faults = ("".join(s[k] for s in letters) for k in ("initials", "faults"))
            cost, edits = cheapest_repair(initials, faults)
            costs.append(cost)
            audits.append(edits)
            illegal.append(sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:])))
            before, found = "", []
            for s, part in zip(letters, edits_by_segment(edits, [len(s["initials"]) for s in letters])):
                found.append({"segment": s["segment"], "before": before, "edits": part})
                before = role_after(s["initials"], part, before)
            parts.append(found)
        yield pa.RecordBatch.from_arrays([
            batch.column(0), pa.array(costs, pa.int64()), pa.array(illegal, pa.int64()), pa.array(audits, pa.string()),
            pa.array(parts, _PARTS_ARROW)], names=["conv_id", "cost", "illegal", "audit", "parts"])


def apply_edits(turns: list[dict], edits: str, role: str) -> list[dict]:
    """The repaired turns of a segment that comes after a turn of ``role``."""
    found, rest = [], iter(turns)
    for edit in edits:
        turn = {"turn": None, "text": ""} if edit == INSERT else next(rest)
        if edit == DELETE:
            continue
        role = turn["role"][:1] if edit == KEEP else "a" if role == "u" else "u"
        name = turn["role"] if edit == KEEP else _NAMES[role]
        found.append({"turn": turn["turn"], "role": name, "text": turn["text"], "edit": edit})
    return found


_TURNS = "array<struct<turn:long,role:string,text:string,edit:string>>"
_TURNS_ARROW = pa.list_(pa.struct([("turn", pa.int64()), ("role", pa.string()), ("text", pa.string()), ("edit", pa.string())]))


def _repaired(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for at in range(0, batch.num_rows, 256):
            ids, segments, *given = (batch.column(c)[at:at + 256] for c in range(5))
            turns = [apply_edits(*row) for row in zip(*(c.to_pylist() for c in given))]
            yield pa.RecordBatch.from_arrays([ids, segments, pa.array(turns, _TURNS_ARROW)],
                                             names=["conv_id", "segment", "turns"])


def _digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """SHA-256 of dialogues whose segments come one after the other; only a hash is held of each."""
    current, digest, begun, ids, found = None, None, False, [], []
    for batch in batches:
        for conv_id, lines in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
            if digest is None or conv_id != current:
                if digest is not None:
                    ids.append(current)
                    found.append(digest.hexdigest())
                current, digest, begun = conv_id, hashlib.sha256(), False
            if lines is not None:
                digest.update(("\n" * begun + lines).encode())
                begun = True
        yield pa.RecordBatch.from_arrays([pa.array(ids, batch.schema.types[0]), pa.array(found, pa.string())],
                                         names=["conv_id", "sha256"])
        kind, ids, found = batch.schema.types[0], [], []
    if digest is not None:
        yield pa.RecordBatch.from_arrays([pa.array([current], kind), pa.array([digest.hexdigest()])],
                                         names=["conv_id", "sha256"])


def dialogue_digests(repaired: DataFrame) -> DataFrame:
    """SHA-256 of every repaired dialogue, its turns written as ``role:text`` on a line each: ``conv_id, sha256``."""
    lines = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit(":"), t["text"])), "\n")
    kind = repaired.schema["conv_id"].dataType.simpleString()
    return (repaired.select("conv_id", "segment", F.when(F.size("turns") > 0, lines).alias("lines"))
            .repartition("conv_id").sortWithinPartitions("conv_id", "segment").select("conv_id", "lines")
            .mapInArrow(_digests, f"conv_id {kind}, sha256 string"))


def judged_turns(turns: DataFrame) -> DataFrame:
    """The turns in order, stored, with ``at`` (rises with the order), ``initial`` and ``fault``.

    The order in a dialogue is that of ``turn``, nulls first, and then of role and text.
    """
    filled = turns.select("conv_id", "turn", *[F.coalesce(c, F.lit(" ")).alias(c) for c in ("role", "text")])
    order = [F.col(c).asc_nulls_first() for c in ("conv_id", "turn", "role", "text")]
    laid = stored(filled.orderBy(*order, F.monotonically_increasing_id())
                  .withColumn("at", F.monotonically_increasing_id()), "dialogue-turns")
    # Equal turns meet as digests; only their first place is looked up again.
    firsts = laid.groupBy("conv_id", F.sha2(F.concat_ws("\n", F.length("role"), "role", "text"), 256)).agg(
        F.min("at").alias("at")).select("at", F.lit(True).alias("first"))
    fault = (F.when(~F.col("text").rlike(WORD), BLANK).when(F.col("first").isNull(), DUPLICATE)
             .when(~F.col("text").rlike(r"[.!?][\x20\x09-\x0D]*\z"), TRUNCATED).otherwise(SOUND))
    initial = F.substring("role", 1, 1)
    return laid.join(firsts, "at", "left").select(
        "conv_id", "turn", "role", "text", "at", F.when(initial.isin("s", "u", "a"), initial).otherwise("x").alias("initial"),
        fault.alias("fault"))


def repaired_dialogues(turns: DataFrame, segment_bits: int = SEGMENT_BITS) -> tuple[DataFrame, DataFrame]:
    """Repairs every dialogue of ``conv_id, turn, role, text``; gives its report and its repaired turns.

    The report has a row per dialogue: ``gaps`` (missing turn numbers), ``blank``, ``duplicate`` and
    ``truncated`` turns (the first of these faults counts), ``illegal`` successions of roles, the ``cost`` of the cheapest
    repair and its ``audit``, a letter per edit. The repaired turns come in segments: ``conv_id, segment, turns``, where
    turns have ``turn, role, text, edit``, in order. A dialogue of which nothing is left has no segment or empty ones.

    Null roles and texts count as one space, null turns come first, and a null ``conv_id`` is a dialogue of
    its own. Repeated rows are duplicates. Other columns are ignored, and an empty table gives no rows.
    """
    in_order = F.sort_array(F.collect_list(F.struct("at", "turn", "role", "text", "initial", "fault")))
    segments = stored(judged_turns(turns).groupBy("conv_id", F.shiftright("at", segment_bits).alias("segment"))
                      .agg(in_order.alias("turns")), "dialogue-segments")

    def count(fault: str):
        return F.sum(F.size(F.filter("turns", lambda t: t["fault"] == fault))).cast("long")

    letters = F.struct("segment", F.array_join("turns.initial", "").alias("initials"), F.array_join("turns.fault", "").alias("faults"))
    dialogues = stored(segments.groupBy("conv_id").agg(
        F.sort_array(F.collect_list(letters)).alias("letters"), count(BLANK).alias("blank"),
        count(DUPLICATE).alias("duplicate"), count(TRUNCATED).alias("truncated")), "dialogue-letters")
    kind = turns.schema["conv_id"].dataType.simpleString()
    repairs = stored(dialogues.select("conv_id", "letters").mapInArrow(
        _repairs, f"conv_id {kind}, cost long, illegal long, audit string, parts {_PARTS}"), "dialogue-repairs")

    numbers = segments.select("conv_id", F.explode("turns.turn").alias("turn")).distinct().groupBy("conv_id").agg(
        F.coalesce(F.max("turn") - F.min("turn") + 1 - F.count("turn"), F.lit(0)).cast("long").alias("gaps"))
    same = F.col("conv_id").eqNullSafe(F.col("_id"))
    report = (dialogues.drop("letters").join(numbers.withColumnRenamed("conv_id", "_id"), same).drop("_id")
              .join(repairs.drop("parts").withColumnRenamed("conv_id", "_id"), same)
              .select("conv_id", "gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit"))

    parts = repairs.select(F.col("conv_id").alias("_id"), F.explode("parts").alias("part"))
    repaired = (segments.join(parts, same & (F.col("segment") == F.col("part.segment")))
                .select("conv_id", "segment", F.col("turns"), "part.edits", "part.before")
                .mapInArrow(_repaired, f"conv_id {kind}, segment long, turns {_TURNS}"))
    return report, repaired
