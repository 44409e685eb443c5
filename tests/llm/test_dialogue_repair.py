"""Dialogue repair against all repairs tried in order of cost; all turns are made up for the tests."""

from __future__ import annotations

import hashlib
import random
import re

from pitchside.llm.dialogue_repair import cheapest_repair, dialogue_digests, repaired_dialogues

SCHEMA = "conv_id long, turn long, role string, text string, at string, first string"


def by_force(initials: str, faults: str) -> tuple[int, str]:
    """The cheapest way through a table of every turn, role and edits, without any cut."""
    ways = {"": (0, "")}

    def insert(ways: dict) -> dict:
        for _ in range(3):
            for role, (cost, edits) in list(ways.items()):
                other = "a" if role == "u" else "u"
                ways[other] = min(ways.get(other, (cost + 2, edits + "I")), (cost + 2, edits + "I"))
        return ways
    for initial, fault in zip(initials, faults):
        found: dict = {}
        for role, (cost, edits) in insert(ways).items():
            options = [(role, cost + 3, "D")]
            if fault not in "bd":
                extra = fault == "t"
                following = "a" if role == "u" else "u"
                options.append((following, cost + 2 + extra, "R"))
                if initial == following or initial == "s" and role == "":
                    options.append((initial, cost + extra, "K"))
            for to, total, edit in options:
                found[to] = min(found.get(to, (total, edits + edit)), (total, edits + edit))
        ways = found
    return min(way for role, way in insert(ways).items() if role in ("", "a"))


def test_search_equals_brute_force():
    rng = random.Random(3)
    for _ in range(3000):
        n = rng.choice([0, 1, 2, 3, 5, 8, 31, 32, 33, 70])
        initials = "".join(rng.choices("suax", [1, 5, 5, 1], k=n))
        faults = "".join(rng.choices("-bdt", [8, 1, 1, 1], k=n))
        assert cheapest_repair(initials, faults) == by_force(initials, faults), (initials, faults)


def test_long_dialogues():
    assert cheapest_repair("ua" * 50_000, "-" * 100_000) == (0, "K" * 100_000)


def expected(rows) -> dict:
    found = {}
    for conv in {r[0] for r in rows}:
        turns = sorted(((r[1] is not None, r[1] or 0), r[2] or " ", " " if r[3] is None else r[3]) for r in rows if r[0] == conv)
        seen, faults = set(), ""
        for _, role, text in turns:
            words = re.sub(r"[\x20\x09-\x0D]+$", "", text)
            faults += "b" if not words else "d" if (role, text) in seen else "-" if words[-1] in ".!?" else "t"
            seen.add((role, text))
        initials = "".join(t[1][0] if t[1][:1] in ("s", "u", "a") else "x" for t in turns)
        cost, edits = by_force(initials, faults)
        lines, role, at = [], "", 0
        for edit in edits:
            if edit != "I":
                at += 1
            if edit == "D":
                continue
            name = turns[at - 1][1] if edit == "K" else "assistant" if role == "u" else "user"
            role = name[0]
            lines.append(name + ":" + ("" if edit == "I" else turns[at - 1][2]))
        numbers = {t[0][1] for t in turns if t[0][0]}
        gaps = max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0
        illegal = sum(p not in ("su", "ua", "au") for p in map("".join, zip(initials, initials[1:])))
        found[conv] = (gaps, *map(faults.count, "bdt"), illegal, cost, edits,
                       hashlib.sha256("\n".join(lines).encode()).hexdigest())
    return found


def test_dialogues_cut_into_segments(spark):
    rng = random.Random(8)
    rows = [(conv, rng.choice([None, *range(n + 2)]), rng.choice(["system", "user", "assistant", "user", None, "tool"]),
             rng.choice(["Yes.", "é!", "cut", "", " \n", None, f"Text {i}. "]), "x", "y")
            for conv, n in [(None, 5), (1, 1), (2, 4), (3, 90), (4, 7), (5, 2)] for i in range(n)]
    report, repaired = repaired_dialogues(spark.createDataFrame(rows, SCHEMA).repartition(5), segment_bits=2)
    digests = {r.conv_id: r.sha256 for r in dialogue_digests(repaired).collect()}
    got = {r.conv_id: (*r[1:], digests[r.conv_id]) for r in report.collect()}
    assert got == expected(rows)


def test_no_turns(spark):
    report, repaired = repaired_dialogues(spark.createDataFrame([], SCHEMA))
    assert report.count() == repaired.count() == dialogue_digests(repaired).count() == 0
