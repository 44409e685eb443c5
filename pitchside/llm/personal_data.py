"""Personal data in texts: e-mail and IP addresses, payment cards, phone numbers and bank accounts.

Regular expressions propose spans, checksums and value ranges confirm them, and
words nearby raise or lower the score. E-mail addresses, IP addresses, cards of 14
to 19 digits and international phone numbers are certain enough without such words;
the other kinds need a plausible form or a fitting word next to them.

Patterns are searched in time linear in the text, also where a long run of
letters or digits almost matches.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Kinds that pattern and checksum alone decide, in the order in which spans of one start are listed.
CERTAIN = ("email", "ip", "card", "phone")
#: Kinds that need a score of at least ``ACCEPTED``.
SCORED = ("iban", "payment_card", "local_phone")
ACCEPTED = 0.5
#: Code points before and after a span in which words count.
NEARBY = 40

_LOCAL = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
_DOMAIN = re.compile(r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
_IP = re.compile(r"([0-9]++)(?:\.([0-9]++)\.([0-9]++)\.([0-9]++))?+")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9]){13,}+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_IBAN = re.compile(r"(?<![A-Za-z0-9])[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?(?![A-Za-z0-9])")
_CARD_ALONE = re.compile(r"(?<![0-9])(?:[0-9]{13,19}|[0-9]{4}(?:[ -][0-9]{4}){3})(?![0-9])")
_LOCAL_PHONE = re.compile(
    r"(?<![0-9A-Za-z+])(?<![0-9][ -])(?:\([0-9]{2,5}\) ?|0[0-9]{1,4}[ /-]|[0-9]{3}[-.])[0-9]{3,4}[ .-]?[0-9]{3,5}(?![0-9A-Za-z])")

#: Words that make a kind more likely, in English, German, French and Spanish.
_FITTING = {
    "iban": {"iban", "account", "bank", "konto", "compte", "cuenta"},
    "payment_card": {"card", "visa", "mastercard", "credit", "karte", "kreditkarte", "carte", "tarjeta"},
    "local_phone": {"phone", "tel", "telephone", "call", "mobile", "fax", "telefon", "anruf", "handy",
                    "téléphone", "appel", "teléfono", "móvil", "llamar"},
}
#: Words before numbers that identify things, not people.
_UNFITTING = {"order", "invoice", "version", "isbn", "serial", "rechnung", "facture", "factura", "pedido"}
_WORD = re.compile(r"[^\W\d_]+")


class Span(NamedTuple):
    kind: str
    start: int
    end: int
    score: float


def passes_luhn(digits: str) -> bool:
    """Whether the last digit is the check digit of a payment card number."""
    doubled = sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (doubled + sum(map(int, digits[-1::-2]))) % 10 == 0


def passes_mod_97(account: str) -> bool:
    """Whether an account number without spaces has valid check digits and a valid length."""
    return 15 <= len(account) <= 34 and int("".join(str(int(c, 36)) for c in account[4:] + account[:4])) % 97 == 1


def _digits(text: str) -> str:
    return "".join(c for c in text if c in "0123456789")


def certain_spans(text: str) -> list[Span]:
    """Spans that are confirmed without words nearby."""
    found, low = [], 0
    if "@" in text:
        at = text.find("@")
        while at >= 0:
            domain = _DOMAIN.match(text, at)
            local = text[low:at]
            start = low + len(local.rstrip(_LOCAL))
            low = at + 1
            if domain and start < at:
                low = domain.end()
                found.append(Span("email", start, low, 1.0))
            at = text.find("@", low)
    for m in _IP.finditer(text):
        if m[2] and all(len(part.lstrip("0")) <= 3 and int(part.lstrip("0") or 0) <= 255 for part in m.groups()):
            found.append(Span("ip", *m.span(), 0.8))
    for m in _CARD.finditer(text):
        digits = _digits(m[0])
        if len(digits) <= 19 and passes_luhn(digits):
            found.append(Span("card", *m.span(), 0.9))
    if "+" in text:
        found += [Span("phone", *m.span(), 0.8) for m in _PHONE.finditer(text) if 10 <= len(_digits(m[0])) <= 15]
    return found


def scored_spans(text: str, taken: list[Span]) -> list[Span]:
    """Spans outside ``taken`` whose form and words nearby reach the accepted score."""
    found: list[Span] = []

    def propose(kind: str, start: int, end: int, score: float) -> None:
        if any(s.start < end and start < s.end for s in near):
            return
        words = {w.lower() for w in _WORD.findall(text[max(0, start - NEARBY):start] + " " + text[end:end + NEARBY])}
        score += 0.3 * bool(words & _FITTING[kind]) - 0.3 * bool(words & _UNFITTING)
        if score >= ACCEPTED:
            found.append(Span(kind, start, end, round(score, 2)))

    candidates = [(m, kind) for kind, pattern in zip(SCORED, (_IBAN, _CARD_ALONE, _LOCAL_PHONE))
                  for m in pattern.finditer(text)]
    taken, at, near = sorted(taken, key=lambda s: s.start), 0, []
    for m, kind in sorted(candidates, key=lambda c: (c[0].start(), SCORED.index(c[1]))):
        while at < len(taken) and taken[at].start < m.end():
            near.append(taken[at])
            at += 1
        near = [s for s in near + found[-1:] if s.end > m.start()]
        if kind == "iban" and passes_mod_97(m[0].replace(" ", "")):
            propose(kind, *m.span(), 0.9)
        elif kind == "payment_card" and passes_luhn(_digits(m[0])):
            propose(kind, *m.span(), 0.6 if m[0][0] in "3456" else 0.3)
        elif kind == "local_phone":
            propose(kind, *m.span(), 0.5 if m[0][0] in "(0" else 0.3)
    return found


def personal_spans(text: str | None) -> list[Span]:
    """All spans of a text by start and kind, in code points, ends exclusive."""
    if not text:
        return []
    certain = certain_spans(text)
    kinds = CERTAIN + SCORED
    return sorted(certain + scored_spans(text, certain), key=lambda s: (s.start, kinds.index(s.kind)))


def masked_text(text: str, spans: list[Span]) -> str:
    """The text with every span as its kind in angle brackets; of overlapping spans the first names them all."""
    parts, end = [], 0
    for span in spans:
        if span.start >= end:
            parts += [text[end:span.start], f"<{span.kind}>"]
        end = max(end, span.end)
    return "".join([*parts, text[end:]])


_SPANS = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64()), ("score", pa.float64())]))


def _found(batches: Iterator[pa.RecordBatch], masked: bool) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for at in range(0, batch.num_rows, 256):
            texts = batch.column(1)[at:at + 256].to_pylist()
            spans = [personal_spans(t) for t in texts]
            columns = [batch.column(0)[at:at + 256], pa.array([[s._asdict() for s in x] for x in spans], _SPANS)]
            if masked:
                columns.append(pa.array([t and masked_text(t, s) for t, s in zip(texts, spans)], pa.string()))
            yield pa.RecordBatch.from_arrays(columns, names=["doc_id", "spans", "masked"][:len(columns)])


def personal_data(docs: DataFrame, masked: bool = False) -> DataFrame:
    """Personal data of every document: ``doc_id`` and ``spans`` (``kind, start, end, score``), in order.

    With ``masked``, the text without the data is returned too. Null and empty texts have no
    spans. Ids may be null or repeated: every row gives a row. Other columns are ignored, and an empty table gives no
    rows. Whole texts are searched, whatever their length.
    """
    kind = docs.schema["doc_id"].dataType.simpleString()
    schema = f"doc_id {kind}, spans array<struct<kind:string,start:long,end:long,score:double>>"
    return docs.select("doc_id", "text").mapInArrow(
        lambda batches: _found(batches, masked), schema + (", masked string" if masked else ""))


def listed(spans: Column) -> Column:
    """Spans as text, ``kind:start:end`` joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
