"""Allow and block rules for URLs, found by their rarest literal token.

A rule is a regular expression over ``host + path`` with the literal tokens
that every match contains. The rule is filed under the one of its tokens that
is rarest in the URLs at hand. A URL's own tokens then fetch the few rules that
could match, and only those expressions run. Rules without a certain token are
tried on every URL.
"""

from __future__ import annotations

import re
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkloom.operators.joins import is_bounded

_RULE_COLUMNS = "rule string, verdict string, pattern string, tokens array<string>, site boolean"
# Every character but letters and digits ends a token.
_BREAK = r"[^\p{L}\p{N}]+"
# Rule lists up to this length go to every task whole.
SHORT_LIST = 100_000

# Addresses that no site rule names and that a text collection does without: words of unwanted
# sites, then pages that hold forms, lists or copies instead of text.
UNWANTED_PATTERNS = [
    "adult", "bet", "casino", "escort", "gambling", "jackpot", "pills", "poker", "porn", "viagra", "xxx",
    "free-*-download", "cheap-*-online",
    "/wp-login.php", "/wp-admin/", "/cgi-bin/", "/cart/", "/checkout/", "/user/login", "/user/register",
    "/tag/*/page/", "/category/*/page/", "/search/*/page/", "/calendar/*/week/", "/print/*/pdf/",
]


def site_rules(spark: SparkSession, rules: Iterable[tuple[str, str]]) -> DataFrame:
    """Rules from (verdict, site): a host, with its subdomains, and the start of a path, as in ``example.com/en/``."""
    rows = []
    for verdict, site in rules:
        host, slash, path = site.partition("/")
        host = host.lower()
        # The path's last token may go on in the URL, so only the tokens before it are certain.
        tokens = re.findall(r"[^\W_]+", host) + re.findall(r"[^\W_]+(?=[\W_])", path)
        pattern = rf"(?s)^([^/]*\.)?\Q{host}\E\Q{slash}{path}\E"
        rows.append((site, verdict, pattern, sorted(set(tokens)), True))
    return spark.createDataFrame(rows, _RULE_COLUMNS)


def pattern_rules(spark: SparkSession, patterns: Iterable[str], verdict: str = "block") -> DataFrame:
    """Rules for addresses that contain a pattern, in which ``*`` stands for any characters.

    A pattern with a ``/`` is looked for in the host and path together, another
    one in the host alone. It begins and ends at whole words: ``bet`` fits
    ``my-bet.org`` but not ``better.org``, which ``bet*`` fits. Hosts are
    compared in lower case, paths as they are.
    """
    rows = []
    for rule in patterns:
        anywhere = "/" in rule
        gap = ".*" if anywhere else "[^/]*"
        pattern = gap.join(map(re.escape, rule.split("*")))
        before = r"(?<![\p{L}\p{N}])" if rule[:1].isalnum() else ""
        after = r"(?![\p{L}\p{N}])" if rule[-1:].isalnum() else ""
        # A token beside a * may go on in the URL; the others stand there whole.
        tokens = re.findall(r"(?<![^\W_])(?<!\*)[^\W_]+(?![^\W_]|\*)", rule)
        rows.append((rule, verdict, f"(?s){'' if anywhere else '^[^/]*'}{before}{pattern}{after}", sorted(set(tokens)), False))
    return spark.createDataFrame(rows, _RULE_COLUMNS)


def host_of(url: str) -> Column:
    """Text after the first ``://`` up to ``/``, ``?``, ``#`` or the end, with A-Z lower-cased; else empty."""
    host = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), F.lit(""))


def path_of(url: str) -> Column:
    """Text after the host up to ``?``, ``#`` or the end; empty without ``://``."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def judge_urls(pages: DataFrame, rules: DataFrame) -> DataFrame:
    """page_id, host, path, rule and verdict for every row of ``pages`` (page_id, url).

    The longest matching site rule decides and is named; a tie goes to a
    blocking rule. Without one, the longest matching pattern decides and
    ``rule`` is null; everything else is allowed, null urls and urls without a
    host too.
    """
    parts = pages.select("page_id", host_of("url").alias("host"), path_of("url").alias("path"))
    places = parts.select("host", "path").distinct()
    words = F.array_remove(F.split(F.concat_ws("/", "host", "path"), _BREAK), "")
    # The empty token fetches the rules that are tried on every address.
    tokens = places.withColumn("token", F.explode(F.array_distinct(F.array_append(words, F.lit("")))))
    filed = _filed(rules, tokens)  # one row for each rule
    fetched = tokens.join(F.broadcast(filed) if is_bounded(rules, SHORT_LIST) else filed, "token")
    address = F.concat("host", "path")
    rank = F.struct("site", F.length("rule").alias("length"), (F.col("verdict") == "block").alias("blocks"), "rule")
    best = (fetched.where(F.regexp_like(address, "pattern"))
            .groupBy("host", "path").agg(F.max(rank).alias("best")))
    return (parts.join(best, ["host", "path"], "left").select(
        "page_id", "host", "path", F.when(F.col("best.site"), F.col("best.rule")).alias("rule"),
        F.when(F.col("best.blocks"), "block").otherwise("allow").alias("verdict")))


def _filed(rules: DataFrame, tokens: DataFrame) -> DataFrame:
    """Each rule once, beside its token that the fewest addresses have; the empty token if it has none."""
    certain = F.when(F.size("tokens") > 0, F.col("tokens")).otherwise(F.array(F.lit("")))
    wanted = rules.select("rule", "verdict", "pattern", "site", F.explode(certain).alias("token"))
    seen = (tokens.join(wanted.select("token").distinct(), "token", "left_semi")
            .groupBy("token").agg(F.count("*").alias("n")))
    least = F.min(F.struct(F.coalesce("n", F.lit(0)), "token")).alias("least")
    return (wanted.join(seen, "token", "left").groupBy("rule", "verdict", "pattern", "site").agg(least)
            .withColumn("token", F.col("least.token")).drop("least"))
