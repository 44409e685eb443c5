"""Perspectives of a dialogue, with dialogues made up for the test."""

from __future__ import annotations

from pitchside.llm.chat_views import perspectives

SCHEMA = "conv_id long, turn int, role string, text string"


def test_every_participant_is_the_assistant_once(spark):
    turns = [(1, 2, "ann", "Hi Bo 😀"), (1, 0, "system", "Be kind."), (1, 1, "bo", "Hello"), (1, 3, "bo", ""), (2, 0, "ann", "alone")]
    got = {(r.conv_id, r.speaker): r for r in perspectives(spark.createDataFrame(turns, SCHEMA).repartition(3)).collect()}
    assert set(got) == {(1, "ann"), (1, "bo"), (2, "ann")}
    assert got[1, "ann"].text == ("<|system|>\nBe kind.<|end|>\n<|user name=bo|>\nHello<|end|>\n"
                                  "<|assistant|>\nHi Bo 😀<|end|>\n<|user name=bo|>\n<|end|>\n")
    learned = {k: [r.text[s.start:s.end] for s in r.spans] for k, r in got.items()}
    assert learned == {(1, "ann"): ["Hi Bo 😀<|end|>\n"], (1, "bo"): ["Hello<|end|>\n", "<|end|>\n"], (2, "ann"): ["alone<|end|>\n"]}


def test_odd_rows(spark):
    turns = [(None, 0, "a", "x"), (None, 0, "a", "y"), (3, None, None, None), (3, None, None, None), (4, 0, "system", "only"),
             (5, 0, "a", "first"), (5, 0, "b", "same number"), (6, 1, "a", "near"), (6, 1000, "a", "far"), (7, 0, "a", "w" * 300_000)]
    df = spark.createDataFrame([(*t, "x", 1) for t in turns], SCHEMA + ", speaker string, part int")
    got = perspectives(df).collect()
    assert sorted((r.conv_id or 0, r.speaker, r.n_turns) for r in got) == [
        (0, "a", 1), (0, "a", 1), (3, "unknown", 1), (5, "a", 2), (5, "b", 2), (6, "a", 2), (7, "a", 1)]
    assert perspectives(df.limit(0)).count() == 0


def test_a_dialogue_stays_whole_whatever_its_turn_numbers(spark):
    turns = [(1, 0, "system", "Be kind.")] + [(1, i, "ab"[i % 2], f"t{i}") for i in range(1, 200)] + [(1, None, "a", "before")]
    got = perspectives(spark.createDataFrame(turns, SCHEMA).repartition(3)).collect()
    assert sorted((r.speaker, r.part, r.previous_part, r.n_turns) for r in got) == [("a", 0, None, 201), ("b", 0, None, 201)]
    said = ["before", "Be kind."] + [f"t{i}" for i in range(1, 200)]
    assert all([x.split("|>\n")[1] for x in r.text.split("<|end|>\n")[:-1]] == said for r in got)


def test_parts_of_a_very_long_dialogue(spark):
    """Parts count turns, not turn numbers; each has the system turns so far and every speaker."""
    turns = [(1, None, "a", "zero"), (1, 5, "system", "Be kind."), (1, 70, "b", "one"), (1, 900, "a", "two"), (1, 901, "a", "three"),
             (2, 0, "a", "short")]
    got = {(r.conv_id, r.speaker, r.part): r for r in perspectives(spark.createDataFrame(turns, SCHEMA), window=3).collect()}
    assert {k: (r.previous_part, r.n_turns) for k, r in got.items()} == {
        (1, "a", 0): (None, 3), (1, "b", 0): (None, 3), (1, "a", 1): (0, 3), (1, "b", 1): (0, 3), (2, "a", 0): (None, 1)}
    assert got[1, "b", 1].text == "<|system|>\nBe kind.<|end|>\n<|user name=a|>\ntwo<|end|>\n<|user name=a|>\nthree<|end|>\n"
    assert got[1, "b", 1].spans == [] and len(got[1, "a", 1].spans) == 2
