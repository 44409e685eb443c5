"""SentencePiece encoding and decoding with a weighted finite-state transducer.

The model file is compiled into one machine: the normaliser writes spaces as the
mark U+2581 and puts one in front, every piece is an arc from its characters to its
id, and a character without a piece has an arc to its UTF-8 bytes. A text
composed with the machine is a lattice, and the encoding is its shortest path in
the tropical semiring (weights add along a path, the least sum wins).

In a unigram model a piece weighs minus its score. In a byte-pair model the path
is the one that merging would give: a piece weighs nothing after one that merging
leaves apart from it, and infinity otherwise. Encodings chain by such pairs, so
one path of finite weight remains.

No piece goes on past the end of a word, nor, in most models, from a letter to the
punctuation after it. So the parts between are composed one by one and their
paths are remembered.
"""

from __future__ import annotations

import os
import re
import string
import struct
from collections.abc import Iterator
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

SPACE = "▁"
#: Words, and pairs of pieces, after which a Python worker forgets those not met since as many before.
REMEMBERED = 160_000
#: Rows that are encoded at once.
ROWS = 500

_UNIGRAM, _BPE = 1, 2
_NORMAL, _UNKNOWN, _BYTE = 1, 2, 6


def _fields(data: bytes) -> Iterator[tuple[int, int | bytes]]:
    """Number and value of every field of a serialised protocol buffer message."""
    at = 0

    def number() -> int:
        nonlocal at
        value = shift = 0
        while True:
            byte = data[at]
            at += 1
            value |= (byte & 127) << shift
            shift += 7
            if byte < 128:
                return value

    while at < len(data):
        key = number()
        if key & 7 == 0:
            yield key >> 3, number()
            continue
        size = {1: 8, 5: 4}.get(key & 7) or number()
        yield key >> 3, data[at:at + size]
        at += size


class PieceTransducer:
    """A compiled SentencePiece model of the types unigram or BPE, with the identity normaliser."""

    def __init__(self, model: bytes):
        self.model = model
        self.ids: dict[str, int] = {}
        self.scores: dict[str, float] = {}
        self.bytes = [-1] * 256
        self.output: list[bytes] = []
        self.unknown, trainer, normaliser = 0, {}, {}
        for field, value in _fields(model):
            if field == 2:
                trainer = dict(_fields(value))
            elif field == 3:
                normaliser = dict(_fields(value))
            elif field == 1:
                entry = dict(_fields(value))
                piece, kind, index = entry[1].decode(), entry.get(3, _NORMAL), len(self.output)
                self.output.append(b"")
                if kind == _NORMAL:
                    self.ids[piece], self.scores[piece] = index, struct.unpack("<f", entry.get(2, b"\0\0\0\0"))[0]
                    self.output[index] = piece.replace(SPACE, " ").encode()
                elif kind == _BYTE:
                    self.bytes[int(piece[3:5], 16)] = index
                    self.output[index] = bytes([int(piece[3:5], 16)])
                elif kind == _UNKNOWN:
                    self.unknown = index
                    self.output[index] = " ⁇ ".encode()
        self.bpe = trainer.get(3, _UNIGRAM) == _BPE
        if trainer.get(3, _UNIGRAM) not in (_UNIGRAM, _BPE) or normaliser.get(2) or normaliser.get(4, 1):
            raise ValueError("only unigram and BPE models that leave characters and spaces as they are can be compiled")
        self.prefix = SPACE if normaliser.get(3, 1) else ""
        self.longest = max(map(len, self.ids), default=1)
        self.reach: dict[str, int] = {}  # length of the longest piece by its first four characters
        for piece in self.ids:
            if len(piece) >= 4:
                self.reach[piece[:4]] = max(len(piece), self.reach.get(piece[:4], 4))
        self.words: dict[str, bytes] = {}
        self.pairs: dict[tuple[str, str], bool] = {}
        self.older_words, self.older_pairs = self.words, self.pairs

    def __reduce__(self):
        return PieceTransducer, (self.model,)

    @cached_property
    def segments(self) -> re.Pattern:
        """Parts of a normalised text that no piece crosses."""
        used = set("".join(self.ids))
        breaks = "".join(c for c in "\n\t\r" if c not in used)
        before = {a for piece in self.ids for a, b in zip(piece, piece[1:]) if b in string.punctuation and a.isalnum()}
        single = f"[{re.escape(breaks)}]|" if breaks else ""
        if any(SPACE in piece.lstrip(SPACE) for piece in self.ids):
            return re.compile(f"{single}[^{re.escape(breaks)}]+" if breaks else "(?s:.+)")
        # A letter that no piece has before punctuation ends a part there.
        letter, mark = rf"[^\W_{re.escape(''.join(sorted(before)))}]", f"[{re.escape(string.punctuation)}]"
        rest = f"[^{SPACE}{re.escape(breaks + string.punctuation)}]"
        return re.compile(f"{single}(?:{SPACE}+|{mark}+|(?={rest})){rest}*(?:(?<!{letter}){mark}+{rest}*)*")

    def apart(self, left: str, right: str) -> bool:
        """Whether merging the best-scored neighbours again and again leaves two pieces as they are."""
        if len(self.pairs) >= REMEMBERED:
            self.older_pairs, self.pairs = self.pairs, {}
        known = self.older_pairs.get((left, right))
        if known is not None:
            self.pairs[left, right] = known
            return known
        symbols = list(left + right)
        while len(symbols) > 1:
            scores = [self.scores.get(a + b, -np.inf) for a, b in zip(symbols, symbols[1:])]
            best = max(scores)
            if best == -np.inf:
                break
            at = scores.index(best)
            symbols[at:at + 2] = [symbols[at] + symbols[at + 1]]
        self.pairs[left, right] = symbols == [left, right]
        return self.pairs[left, right]

    def shortest_path(self, text: str) -> list[str]:
        """The pieces (or characters without a piece) on the best path through a normalised text."""
        return self.finite_path(text) if self.bpe else self.lightest_path(text)

    def finite_path(self, text: str) -> list[str]:
        """The one path on which merging leaves all neighbours apart, searched from the left, long pieces first.

        A prefix has one such path, so a position that leads nowhere is never entered again.
        """
        ids, known, reach, path, dead = self.ids, self.pairs.get, self.reach.get, [], set()
        at, size, last, whole = 0, self.longest, "", len(text)
        while at < whole:
            longest = reach(text[at:at + 4], 3)
            end = at + (longest if longest < size else size)
            for end in range(end if end < whole else whole, at, -1):
                piece = text[at:end]
                if (piece in ids or end == at + 1) and end not in dead:
                    fits = known((last, piece)) if last else True
                    if fits or fits is None and self.apart(last, piece):
                        path.append(piece)
                        at, size, last = end, self.longest, piece
                        break
            else:
                dead.add(at)
                at, size = at - len(last), len(last) - 1
                path.pop()
                last = path[-1] if path else ""
        return path

    def lightest_path(self, text: str) -> list[str]:
        """The path with the least sum of weights, by dynamic programming over positions."""
        weights, last = [0.0] + [np.inf] * len(text), [""] * (len(text) + 1)
        least = min(self.scores.values(), default=0.0) - 10  # of a character without a piece
        for end in range(1, len(text) + 1):
            for start in range(max(0, end - self.longest), end):
                piece = text[start:end]
                weight = weights[start] - self.scores.get(piece, least if len(piece) == 1 else -np.inf)
                if weight < weights[end]:
                    weights[end], last[end] = weight, piece
        path, end = [], len(text)
        while end:
            path.append(last[end])
            end -= len(last[end])
        return path[::-1]

    def encode_word(self, word: str) -> bytes:
        """Ids of a segment as 32-bit numbers."""
        if len(self.words) >= REMEMBERED:
            self.older_words, self.words = self.words, {}
        known = self.words.get(word) or self.older_words.get(word)
        if known:
            self.words[word] = known
            return known
        path = self.shortest_path(word)
        ids = [self.ids.get(piece) for piece in path]
        if None in ids:
            ids = []
            for piece in path:
                codes = [self.ids[piece]] if piece in self.ids else [self.bytes[b] for b in piece.encode()]
                ids += codes if min(codes) >= 0 else [self.unknown]
        encoded = struct.pack(f"<{len(ids)}i", *ids)
        self.words[word] = encoded
        return encoded

    def encode(self, text: str) -> np.ndarray:
        """Ids of a text."""
        if not text:
            return np.zeros(0, "<i4")
        get, encode = self.words.get, self.encode_word
        parts = self.segments.findall(self.prefix + text.replace(" ", SPACE))
        return np.frombuffer(b"".join([get(word) or encode(word) for word in parts]), "<i4")

    def decode(self, ids: np.ndarray) -> str:
        """The text of ids, the other way through the machine; bytes that are no UTF-8 become U+FFFD."""
        output = self.output
        text = b"".join([output[i] for i in ids.tolist()]).decode("utf-8", "replace")
        return text[1:] if self.prefix and text[:1] == " " else text


def load_transducer(path: str | None = None) -> PieceTransducer:
    """The compiled model of a file that the driver reads; by default the BPE model in the folder ``TOKENIZER_DIR``."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as file:
        return PieceTransducer(file.read())


def encoded_documents(docs: DataFrame, transducer: PieceTransducer, id_col: str = "doc_id",
                      text_col: str = "text") -> DataFrame:
    """``doc_id``, ``token_ids``, ``n_tokens`` and ``round_trip`` (decoding gives the text) of every row.

    Null texts have null ids, no tokens and a true round trip; empty texts have an
    empty list. A text with the mark U+2581 itself decodes to a space there. Repeated rows are
    all encoded, other columns are ignored, and an empty table gives no rows.
    """
    held = docs.sparkSession.sparkContext.broadcast(transducer)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        machine = held.value
        for batch in batches:
            for at in range(0, batch.num_rows, ROWS):
                texts = batch.column(1)[at:at + ROWS].to_pylist()
                ids = [None if t is None else machine.encode(t) for t in texts]
                same = [t is None or machine.decode(i) == t for t, i in zip(texts, ids)]
                sizes = [0 if i is None else len(i) for i in ids]
                flat = np.concatenate([i for i in ids if i is not None] or [np.zeros(0, "<i4")])
                lists = pa.ListArray.from_arrays(
                    pa.array(np.concatenate([[0], np.cumsum(sizes)]).astype(np.int32)), pa.array(flat, pa.int32()),
                    mask=pa.array([i is None for i in ids]))
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0)[at:at + ROWS], lists, pa.array(sizes, pa.int64()), pa.array(same)],
                    names=["doc_id", "token_ids", "n_tokens", "round_trip"])

    kind = docs.schema[id_col].dataType.simpleString()
    return docs.select(id_col, text_col).mapInArrow(
        encode, f"doc_id {kind}, token_ids array<int>, n_tokens long, round_trip boolean")
