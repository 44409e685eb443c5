"""The corpus queries over whole tables against plain Python."""

from __future__ import annotations

import hashlib
import re
import zlib
from collections import Counter

import pytest

from pitchside.llm import queries
from tests.llm.test_personal_data import plain_spans

WORD = r"[^\x20\x09-\x0D]+"


@pytest.fixture(scope="module", params=["sf0001", "odd"])
def tables(request):
    return request.getfixturevalue(request.param)


def documents(spark, tables) -> dict:
    return {r.doc_id: r for r in spark.read.parquet(f"{tables}/documents.parquet").collect()}


def test_url_verdicts(spark, tables):
    got = {r.page_id: r for r in queries.url_verdicts(spark, tables).collect()}
    for page_id, url in spark.read.parquet(f"{tables}/pages.parquet").select("page_id", "url").collect():
        m = re.match(r"(?s).*?://([^/?#]*)([^?#]*)", url or "")
        host, path = (re.sub("[A-Z]", lambda c: c[0].lower(), m[1]), m[2]) if m else ("", "")
        fitting = [(len(h) + len(p), h + p, verdict) for h, p, verdict in queries.URL_RULES
                   if (host == h or host.endswith("." + h)) and path.startswith(p)]
        rule = max(fitting)[1:] if fitting else (None, got[page_id].verdict)
        assert (got[page_id].host, got[page_id].path, got[page_id].rule, got[page_id].verdict) == (host, path, *rule)


def test_language_fields(spark, tables):
    docs = documents(spark, tables)
    known = {r.lang for r in docs.values() if r.lang} | {"und"}
    got = queries.document_languages(spark, tables).collect()
    assert sorted(r.doc_id for r in got) == sorted(docs)
    for r in got:
        text = docs[r.doc_id].text or ""
        assert r.held_out == (zlib.crc32(str(r.doc_id).encode()) % 4 == 2) and 0 <= r.score <= 1 and r.lang_pred in known
        assert (r.lang_pred == "und") == (not any(c.isalpha() for c in text))
    judged = [r for r in got if r.held_out and docs[r.doc_id].lang and r.lang_pred != "und"]
    assert sum(r.lang_pred == docs[r.doc_id].lang for r in judged) >= 0.9 * len(judged)


def test_exact_copies(spark, tables):
    docs = documents(spark, tables)
    texts = {i: re.sub(r"[\x20\x09-\x0D]+", " ", r.text or "") for i, r in docs.items()}
    sizes, first = Counter(texts.values()), {}
    for i in sorted(texts):
        first.setdefault(texts[i], i)
    got = queries.document_copies(spark, tables).collect()
    assert len(got) == len(docs)
    for r in got:
        text = texts[r.doc_id]
        assert (r.keep_id, r.group_size, r.kept, r.text_sha256) == (
            first[text], sizes[text], first[text] == r.doc_id, hashlib.sha256(text.encode()).hexdigest())


def test_source_mix(spark, tables):
    docs, got = documents(spark, tables), queries.source_mix(spark, tables).collect()
    assert sorted(r.doc_id for r in got) == sorted(docs)
    taken, targets = Counter(), {}
    for r in got:
        assert r["size"] == len(re.findall(WORD, docs[r.doc_id].text or "")) and r.taken <= 2 * r["size"]
        taken[docs[r.doc_id].source] += r.taken
        targets[docs[r.doc_id].source] = r.target
        assert r.target <= 2 * r.source_size
    total = sum(r["size"] for r in got)
    assert sum(targets.values()) == pytest.approx(min(1.5 * total, 2 * total))
    assert sum(taken.values()) == pytest.approx(sum(targets.values()), rel=0.05)


def test_shards(spark, tables):
    docs, got = documents(spark, tables), queries.document_shards(spark, tables).collect()
    assert sorted(r.doc_id for r in got) == sorted(docs)
    slots: dict[int, list[int]] = {}
    for r in got:
        text = (docs[r.doc_id].text or "").encode()
        assert (r["size"], r.text_crc32, r.law, r.grown_shard) == (len(text) + 8, zlib.crc32(text), "bytes", None)
        slots.setdefault(r.shard, []).append(r.slot)
    assert all(0 <= s < 24 and sorted(found) == list(range(len(found))) for s, found in slots.items())


def test_quality_measures(spark, tables):
    docs, got = documents(spark, tables), queries.document_quality(spark, tables).collect()
    assert sorted(r.doc_id for r in got) == sorted(docs)
    for r in got:
        text = docs[r.doc_id].text or ""
        words = re.findall(WORD, text)
        windows = [tuple(words[i:i + 5]) for i in range(len(words) - 4)]
        often = {w for w, n in Counter(windows).items() if n > 1}
        repeated = len({i + k for i, w in enumerate(windows) if w in often for k in range(5)})
        lines = [line for line in text.split("\n") if re.search(WORD, line)]
        failed = len(words) < 10 or 100 * repeated > 20 * len(words)
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words, r.base_failed) == (
            len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), repeated, failed)
        assert not (failed and r.kept)


def test_personal_data(spark, tables):
    docs, got = documents(spark, tables), queries.document_personal_data(spark, tables).collect()
    assert sorted(r.doc_id for r in got) == sorted(docs)
    kinds = ["email", "ip", "card", "phone"]
    for r in got:
        spans = sorted(plain_spans(docs[r.doc_id].text or ""), key=lambda s: (s[1], kinds.index(s[0])))
        names = [":".join(map(str, s)) for s in spans]
        assert (r.n_email, r.n_ip, r.n_card, r.n_phone) == tuple(sum(s[0] == k for s in spans) for k in kinds)
        assert r.base_sha256 == hashlib.sha256(",".join(names).encode()).hexdigest()
        assert set(names) <= set(r.spans.split(",")) | {""}
