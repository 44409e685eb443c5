"""Personal data against plain regular expressions; all addresses and numbers are made up for the tests."""

from __future__ import annotations

import random
import re

from pitchside.llm.personal_data import certain_spans, masked_text, passes_luhn, passes_mod_97, personal_data, personal_spans

PLAIN = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def plain_spans(text: str) -> list[tuple]:
    found = []
    for kind, pattern in PLAIN.items():
        for m in re.finditer(pattern, text):
            digits = re.sub("[^0-9]", "", m[0])
            if (kind == "email" or kind == "ip" and all(int(p) <= 255 for p in m[0].split("."))
                    or kind == "card" and 14 <= len(digits) <= 19 and passes_luhn(digits)
                    or kind == "phone" and 10 <= len(digits) <= 15):
                found.append((kind, *m.span()))
    return found


def test_certain_spans_equal_plain_patterns():
    rng = random.Random(5)
    parts = ["a@b.c", "@", "a", ".", "-", "_", "+", "1", "25", "300", " ", "1.2.3.4", "é", "(", ")", "4111111111111111",
             "4111 1111 1111 1111", "+49 30 123456", "\n", "x.y@", "@z.de"]
    for _ in range(20_000):
        text = "".join(rng.choices(parts, k=rng.randrange(1, 14)))
        assert [s[:3] for s in certain_spans(text)] == plain_spans(text), text


def test_checksums():
    assert passes_luhn("4111111111111111") and not passes_luhn("4111111111111112")
    assert passes_mod_97("DE89370400440532013000") and not passes_mod_97("DE88370400440532013000")


def kinds(text: str) -> list[str]:
    return [s.kind for s in personal_spans(text)]


def test_words_nearby_decide():
    assert kinds("pay to DE89 3704 0044 0532 0130 00 today") == ["iban"]
    assert kinds("pay to DE88 3704 0044 0532 0130 00 today") == []
    assert kinds("part 555-123-4567 is new") == [] and kinds("phone: 555-123-4567") == ["local_phone"]
    assert kinds("(487) 555-7209") == ["local_phone"] and kinds("invoice (487) 555-7209") == []
    assert kinds("see 12 4111111111111111") == ["payment_card"]  # the run with the number before it fails its checksum


def test_mask():
    text = "é a@b.com, +49 30 1234567"
    assert masked_text(text, personal_spans(text)) == "é <email>, <phone>"


def test_long_texts_take_linear_time():
    for part in ("a", "1", "1.", "a@", "+1", "(", "1 ", "AB12"):
        personal_spans(part * 300_000)


def test_odd_rows(spark):
    schema = "doc_id long, text string, spans string, kind string"
    assert personal_data(spark.createDataFrame([], schema)).count() == 0
    rows = [(None, "a@b.com", "x", "x"), (1, None, "x", "x"), (1, "", "x", "x"), (2, "a@b.com", "x", "x"), (2, "a@b.com", "x", "x")]
    got = personal_data(spark.createDataFrame(rows, schema), masked=True).collect()
    assert sorted((r.doc_id or 0, len(r.spans), r.masked or "") for r in got) == [
        (0, 1, "<email>"), (1, 0, ""), (1, 0, ""), (2, 1, "<email>"), (2, 1, "<email>")]
