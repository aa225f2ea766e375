"""URL filter with a token index over its rules.

A rule is a site rule (a host with its subdomains and a path prefix) or a text
pattern in which ``*`` stands for any characters. Each rule is filed under the
rarest of its literal tokens, where rarity is counted over the URLs at hand.
The tokens of a URL fetch the few rules that could fit, and only those run as
regular expressions. A rule without a complete literal token is filed under
the empty token, which every URL has, so no rule is ever missed.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from txscreen.sources.tables import read_table

ALLOW, BLOCK = "allow", "block"
ASCII_UPPER, ASCII_LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"

# Rules are handed to every task whole; longer lists belong in several runs.
MAX_RULES = 100_000


@dataclass(frozen=True)
class SiteRule:
    """Fits a host and its subdomains if the path starts with ``path``."""

    verdict: str
    host: str
    path: str = "/"


@dataclass(frozen=True)
class PatternRule:
    """Fits an address (host, path and query) that contains ``pattern``."""

    verdict: str
    pattern: str


# Pages that are forms, generated lists or advertising rather than text.
PAGES_WITHOUT_TEXT = (
    PatternRule(BLOCK, "/ads/"),
    PatternRule(BLOCK, "/login/"),
    PatternRule(BLOCK, "/cart/"),
    PatternRule(BLOCK, "/search?q=*"),
    PatternRule(BLOCK, "?sessionid="),
    PatternRule(BLOCK, "&sessionid="),
    PatternRule(BLOCK, ".casino."),
)

SITE_RULES = (
    SiteRule(ALLOW, "org"),
    SiteRule(BLOCK, "example.org", "/es/"),
    SiteRule(BLOCK, "example.org", "/en/1"),
    SiteRule(ALLOW, "com", "/fr/"),
    SiteRule(BLOCK, "com", "/de/"),
)

_TOKEN_IN_RULE = r"(?<=[^A-Za-z0-9*])[A-Za-z0-9]+(?=[^A-Za-z0-9*])"


def url_parts(url: Column) -> tuple[Column, Column, Column]:
    """(host, path, address) of a URL: the host in lower case, the path up to
    ``?`` or ``#``, and host and everything after it. Null, or text without
    ``://``, gives empty parts."""
    rest = F.when(url.contains("://"), F.substring(url, F.locate("://", url) + 3, F.length(url))).otherwise("")
    rest = F.coalesce(rest, F.lit(""))
    host = F.translate(F.regexp_extract(rest, r"(?s)^([^/?#]*)", 1), ASCII_UPPER, ASCII_LOWER)
    after = F.regexp_extract(rest, r"(?s)^[^/?#]*(.*)$", 1)
    return host, F.regexp_extract(after, r"(?s)^([^?#]*)", 1), F.concat(host, after)


def _tokens(address: Column) -> Column:
    """Distinct runs of letters and digits, and the empty token."""
    found = F.split(address, "[^A-Za-z0-9]+")
    return F.array_distinct(F.concat(F.array(F.lit("")), found))


def _rule_table(spark: SparkSession, rules: Sequence[SiteRule | PatternRule]) -> DataFrame:
    """(number, verdict, rule, site, weight, literal, regex) of every rule."""
    if len(rules) > MAX_RULES:
        raise ValueError(f"{len(rules)} rules; at most {MAX_RULES} fit in one run")
    rows = []
    for number, rule in enumerate(rules):
        if isinstance(rule, SiteRule):
            if not rule.path.startswith("/"):
                raise ValueError(f"the path of {rule} must start with /")
            rows.append((number, rule.verdict, rule.host.lower() + rule.path, True))
        else:
            rows.append((number, rule.verdict, rule.pattern, False))
    table = spark.createDataFrame(rows, "number int, verdict string, rule string, site boolean")
    quoted = F.concat(F.lit("\\Q"), F.replace(F.col("rule"), F.lit("\\E"), F.lit("\\E\\\\E\\Q")), F.lit("\\E"))
    return table.select(
        "number",
        "verdict",
        "rule",
        "site",
        F.length("rule").alias("weight"),
        # A host starts at a token border; a pattern may start inside a token.
        F.when(F.col("site"), F.concat(F.lit("."), F.col("rule"))).otherwise(F.col("rule")).alias("literal"),
        F.when(F.col("site"), F.concat(F.lit(r"(?s)^(?:[^/?#]*\.)?"), quoted))
        .otherwise(F.concat(F.lit("(?s)"), F.replace(quoted, F.lit("*"), F.lit("\\E.*\\Q"))))
        .alias("regex"),
    )


def _index(addresses: DataFrame, rules: DataFrame) -> DataFrame:
    """Each rule with the rarest of its tokens over the addresses."""
    tokens = rules.select("number", F.explode(F.expr(f"regexp_extract_all(literal, r'{_TOKEN_IN_RULE}', 0)")).alias("token"))
    wanted = F.broadcast(tokens.select("token").distinct())
    counts = addresses.select(F.explode(_tokens(F.col("address"))).alias("token")).join(wanted, "token").groupBy("token").count()
    rarest = (
        tokens.join(counts, "token", "left")
        .groupBy("number")
        .agg(F.min_by("token", F.struct(F.coalesce(F.col("count"), F.lit(0)), "token")).alias("token"))
    )
    return rules.join(rarest, "number", "left").withColumn("token", F.coalesce("token", F.lit("")))


def judge_addresses(addresses: DataFrame, rules: Sequence[SiteRule | PatternRule]) -> DataFrame:
    """The deciding rule of every address that any rule fits: one row per
    distinct address with site (a site rule decides), rule and verdict.

    Site rules come before patterns, longer rules before shorter ones, and of
    equally long rules the one listed first decides."""
    index = _index(addresses, _rule_table(addresses.sparkSession, rules))
    rank = F.struct(F.col("site"), F.col("weight"), -F.col("number"))
    return (
        addresses.select("address", F.explode(_tokens(F.col("address"))).alias("token"))
        # The index has one row per rule, at most MAX_RULES.
        .join(F.broadcast(index), "token")
        .where(F.expr("address rlike regex"))
        .groupBy("address")
        .agg(F.max_by(F.struct("site", "rule", "verdict"), rank).alias("best"))
        .select("address", "best.*")
    )


def judge_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Host, path and verdict of every page's URL.

    rule is the site rule that decides, or null; without one the patterns
    decide, and a URL that nothing fits is allowed. A null URL has empty parts
    and is allowed."""
    host, path, address = url_parts(F.col("url"))
    pages = read_table(spark, data_dir, "pages").select("page_id", host.alias("host"), path.alias("path"), address.alias("address"))
    judged = judge_addresses(pages.select("address"), SITE_RULES + PAGES_WITHOUT_TEXT)
    return pages.join(judged, "address", "left").select(
        "page_id",
        "host",
        "path",
        F.when(F.col("site"), F.col("rule")).alias("rule"),
        F.coalesce("verdict", F.lit(ALLOW)).alias("verdict"),
    )
