"""Encoding and decoding against the sentencepiece library and a search over all paths."""

from __future__ import annotations

import os
import random
import struct

import pytest
import sentencepiece

from pitchside.llm import pieces
from pitchside.llm.pieces import SPACE, PieceTransducer, encoded_documents, load_transducer

ODD = ["", " ", "  ", "a", " a  b ", "a\nb\r\n\tc", "é中😀x", "<s>x</s><0x0A>", "ﬁ\xa0x", "a\x00b", "é ñ", "   \n   x",
       "the thing​ antiontion", "x" * 500, "ÀÈ" * 40, " " * 70 + "end"]


@pytest.fixture(scope="module")
def library():
    return sentencepiece.SentencePieceProcessor(
        model_file=os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))


@pytest.fixture(scope="module")
def machine():
    return load_transducer()


def test_same_ids_as_the_library(machine, library, sf001, spark):
    texts = [r.text for r in spark.read.parquet(f"{sf001}/documents.parquet").select("text").limit(300).collect()]
    rng = random.Random(5)
    alphabet = "aaeinort hs THE,.-\n0129éß中ж{}()=_  "
    texts += ["".join(rng.choices(alphabet, k=rng.randrange(60))) for _ in range(2000)]
    for text in texts + ODD:
        ids = machine.encode(text)
        assert ids.tolist() == library.encode(text), repr(text[:200])
        assert machine.decode(ids) == text


def test_mark_in_a_text_decodes_to_a_space(machine, library):
    text = f"a{SPACE}b"
    assert machine.encode(text).tolist() == library.encode(text)
    assert machine.decode(machine.encode(text)) == "a b"


def message(*fields: tuple[int, int | float | bytes]) -> bytes:
    """A protocol buffer message with small numbers."""
    out = b""
    for field, value in fields:
        if isinstance(value, int):
            out += bytes([field << 3, value])
        elif isinstance(value, float):
            out += bytes([field << 3 | 5]) + struct.pack("<f", value)
        else:
            out += bytes([field << 3 | 2, len(value)]) + value
    return out


def test_unigram_model_takes_the_best_sum():
    """A model made up for the test: the path with the highest sum of scores wins."""
    scores = {SPACE: -2.0, "a": -3.0, "b": -3.5, "ab": -5.0, SPACE + "a": -4.0, "ba": -4.5, "bab": -9.0}
    pieces = [(1, message((1, b"<unk>"), (3, 2)))] + [(1, message((1, p.encode()), (2, s))) for p, s in scores.items()]
    machine = PieceTransducer(message(*pieces, (2, message((3, 1))), (3, message((4, 0)))))

    def best(text: str) -> float:
        return max((scores[text[:n]] + best(text[n:]) for n in range(1, len(text) + 1) if text[:n] in scores),
                   default=0.0 if not text else float("-inf"))

    for text in ["ab", "abab", "babba", "aabbab"]:
        path = machine.shortest_path(SPACE + text)
        assert "".join(path) == SPACE + text
        assert sum(scores[p] for p in path) == pytest.approx(best(SPACE + text))


def test_odd_rows(spark, machine):
    schema = "doc_id long, text string, n_tokens string, piece int"
    assert encoded_documents(spark.createDataFrame([], schema), machine).count() == 0
    rows = [(1, None, "x", 1), (None, "", "x", 1), (2, "a b", "x", 1), (2, "a b", "x", 1), (3, "word " * 40000, None, None)]
    got = {r.doc_id: r for r in encoded_documents(spark.createDataFrame(rows, schema), machine).collect()}
    assert (got[1].token_ids, got[1].n_tokens, got[1].round_trip) == (None, 0, True)
    assert (got[None].token_ids, got[None].n_tokens) == ([], 0)
    assert got[2].n_tokens == 2 and got[3].n_tokens == 40001 and all(r.round_trip for r in got.values())


def test_a_word_is_remembered_without_the_punctuation_after_it(machine):
    text = f"{SPACE}the,{SPACE}the.{SPACE}(the){SPACE}a-b"
    assert machine.segments.findall(text) == [f"{SPACE}the", ",", f"{SPACE}the", ".", f"{SPACE}(the", ")", f"{SPACE}a", "-b"]


def test_words_in_use_stay_remembered(monkeypatch):
    monkeypatch.setattr(pieces, "REMEMBERED", 50)
    machine, searched = load_transducer(), []
    search = machine.shortest_path
    monkeypatch.setattr(machine, "shortest_path", lambda word: searched.append(word) or search(word))
    for i in range(500):
        machine.encode(f"often x{i}")
    assert searched.count(f"{SPACE}often") == 1 and len(machine.words) + len(machine.older_words) <= 100
