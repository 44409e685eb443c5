"""Allow and block rules for URLs, matched with a sort-merge range join.

A rule is a host and the start of a path; it covers its host, all subdomains
and every path that starts so. Hosts are written with their labels reversed
(``org,example,``), so that a domain's keys sort together and a rule covers
one interval of (reversed host, path) keys. A URL is looked up once for its
host and once for each parent domain. Rules and lookups are sorted together and
swept in order; the sweep carries the stack of nested rules that were open at
the last rule passed, and the innermost one that still covers the key matches.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Parts into which the lookups of every domain are dealt; each has a copy of the domain's rules.
SPREAD = 64


def host_of(url: Column) -> Column:
    """Between the first ``://`` and the next ``/``, ``?`` or ``#``, with A-Z in lower case; else empty."""
    host = F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://([^/?#]*)", 1)
    return F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def path_of(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end; empty without ``://``."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://[^/?#]*([^?#]*)", 1)


def reversed_host(host: Column) -> Column:
    """``www.example.org`` as ``org,example,www,``."""
    return F.concat(F.array_join(F.reverse(F.split(host, r"\.")), ","), F.lit(","))


def parent_keys(host: Column) -> Column:
    """Reversed keys of a host and all its parent domains."""
    labels = F.reverse(F.split(host, r"\."))
    return F.transform(F.sequence(F.lit(1), F.size(labels)),
                       lambda n: F.concat(F.array_join(F.slice(labels, 1, n), ","), F.lit(",")))


def nested_rules(rules: DataFrame) -> DataFrame:
    """Every rule with ``stack``: itself and the rules of the same host that enclose it, innermost first."""
    own = rules.select(reversed_host(F.lower("host")).alias("key"), F.col("path").alias("rule_path"),
                       F.concat(F.lower("host"), "path").alias("rule"), "verdict")
    # One verdict for a rule that is listed twice: block.
    own = own.groupBy("key", "rule_path", "rule").agg(F.max("verdict").alias("verdict"))
    starts = own.select("key", F.col("rule_path").alias("path"),
                        F.explode(F.transform(F.sequence(F.lit(0), F.length("rule_path")),
                                              lambda n: F.substring(F.col("rule_path"), F.lit(1), n))).alias("rule_path"))
    entry = F.struct(F.length("rule_path").alias("length"), "rule_path", "rule", "verdict")
    return (starts.join(own, ["key", "rule_path"]).groupBy("key", "path")
            .agg(F.sort_array(F.collect_list(entry), asc=False).alias("stack")))


def judge_urls(pages: DataFrame, rules: DataFrame, url_col: str = "url", default: str = "allow") -> DataFrame:
    """Adds ``host``, ``path``, ``rule`` and ``verdict`` to every row of ``pages``.

    ``rules`` has ``host``, ``path`` and ``verdict`` (``allow`` or ``block``).
    Of the rules that cover a URL the longest wins, counted in characters of
    host and path, and on a tie the one with the longer host. A URL that no rule
    covers has a null rule and the verdict ``default``, as have null URLs and
    those without ``://``. Columns of ``pages`` with one of the four names are
    replaced; repeated rows are all judged. No rows are dropped.
    """
    added = ("host", "path", "rule", "verdict")
    judged = pages.select(*[pages[c] for c in pages.columns if c.lower() not in added],
                          host_of(pages[url_col]).alias("host"), path_of(pages[url_col]).alias("path"))
    urls = judged.select("host", "path").distinct()
    lookups = urls.select("host", "path", F.explode(parent_keys(F.col("host"))).alias("key"),
                          F.pmod(F.xxhash64("host", "path"), F.lit(SPREAD)).cast("int").alias("part"))
    stacks = nested_rules(rules)
    parts = F.explode(F.sequence(F.lit(0), F.lit(SPREAD - 1)))
    opened = stacks.select(F.lit(None).cast("string").alias("host"), "path", "key", parts.alias("part"), "stack")
    swept = lookups.withColumn("stack", F.lit(None).cast(stacks.schema["stack"].dataType)).unionByName(opened)

    order = Window.partitionBy("key", "part").orderBy("path", F.col("host").asc_nulls_first())
    carried = F.last("stack", ignorenulls=True).over(order.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    covering = F.get(F.filter(carried, lambda r: F.col("path").startswith(r["rule_path"])), 0)
    matches = (swept.withColumn("match", covering).where(F.col("host").isNotNull() & F.col("match").isNotNull()))
    best = F.max_by(F.struct("match.rule", "match.verdict"), F.struct(F.length("match.rule"), F.length("key")))
    found = matches.groupBy("host", "path").agg(best.alias("best")).select(
        F.col("host").alias("_host"), F.col("path").alias("_path"), "best.rule", "best.verdict")
    return (judged.join(found, (F.col("host") == F.col("_host")) & (F.col("path") == F.col("_path")), "left")
            .drop("_host", "_path").withColumn("verdict", F.coalesce("verdict", F.lit(default))))
