"""URL rules against checking every rule for every URL."""

from __future__ import annotations

import random
import re

from pitchside.llm.url_rules import judge_urls


def judged(url: str | None, rules: list[tuple[str, str, str]], default: str = "allow") -> tuple:
    found = re.match(r"(?s).*?://([^/?#]*)([^?#]*)", url or "")
    host, path = (re.sub("[A-Z]", lambda m: m[0].lower(), found[1]), found[2]) if found else ("", "")
    fits = [(len(h + p), len(h), h + p, v) for h, p, v in rules if (host == h or host.endswith("." + h)) and path.startswith(p)]
    best = max(fits, default=None)
    return host, path, best and best[2], best[3] if best else default


def test_same_as_checking_every_rule(spark):
    rng = random.Random(4)
    hosts = ["org", "example.org", "a.example.org", "b.a.example.org", "xexample.org", "com", "x.com", "example.com"]
    paths = ["/", "/e", "/en/", "/en/1", "/en/12", "/é", ""]
    rules = sorted({(h, p): (h, p, rng.choice(["allow", "block"])) for h in hosts for p in paths if rng.random() < 0.5}.values())
    urls = [f"{rng.choice(['http', 'HTTPS', ''])}://{rng.choice(['', 'www.', 'A.'])}{rng.choice(hosts)}{rng.choice(paths)}"
            f"{rng.choice(['', '5', '/x', '?a=/en/', '#://b.com/'])}" for _ in range(900)]
    urls += [None, "", "example.org/en/", "://", "http://", "http://org", "http://example.org?x", "a://b://org/", "http://.org/",
             "http://org./e", "http://example.org:80/en/1", "http://example.org/en/1\n2", "http://org/" + "e" * 50_000] + ["http://org/e"] * 50
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string").repartition(4)
    got = {r.page_id: (r.host, r.path, r.rule, r.verdict)
           for r in judge_urls(pages, spark.createDataFrame(rules, "host string, path string, verdict string")).collect()}
    assert got == {i: judged(url, rules) for i, url in enumerate(urls)}


def test_odd_rows(spark):
    rules = spark.createDataFrame([("org", "/", "allow"), ("org", "/", "block")], "host string, path string, verdict string")
    pages = spark.createDataFrame([("http://org/", "x", "y"), ("http://org/", "x", "y"), ("http://com/", None, None)],
                                  "url string, rule string, key string")
    got = judge_urls(pages, rules)
    assert got.columns == ["url", "key", "host", "path", "rule", "verdict"]
    assert sorted((r.host, r.rule or "", r.verdict) for r in got.collect()) == [
        ("com", "", "allow"), ("org", "org/", "block"), ("org", "org/", "block")]
    assert judge_urls(pages.limit(0), rules).count() == 0
    assert {r.verdict for r in judge_urls(pages, rules.limit(0), default="block").collect()} == {"block"}
