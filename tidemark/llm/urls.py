"""Allow or block web addresses by pattern rules.

Rules are indexed by the literal token they hold that is rarest among the addresses.  An address
fetches the rules that its own tokens point to, and only those run their regular expression.
"""

from __future__ import annotations

import re
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.rows import keeping_others
from tidemark.sources.files import read_table

TOKEN = r"[^-./?#\x00-\x20]+"


class Rule(NamedTuple):
    """`pattern` is searched in host and path together; any address that fits holds all `tokens` whole.

    Rules with a `name` go before those without, longer names first.
    """
    name: str | None
    verdict: str
    pattern: str
    tokens: list[str]


def site_rule(site: str, verdict: str) -> Rule:
    """Judges a host, its subdomains and the paths that begin as `site` ("host/path start") does."""
    host, path = site.split("/", 1)
    # The last token of the path may go on in the address, so it is no token to look up.
    tokens = re.findall(TOKEN, host) + re.findall(TOKEN + r"(?=[-./])", path)
    return Rule(site, verdict, rf"^([^/]*\.)?{_literal(host)}/{_literal(path)}", tokens)


def host_word_rule(word: str) -> Rule:
    """Blocks hosts that have `word` between dots and hyphens."""
    return Rule(None, "block", rf"^([^/]*[.-])?{_literal(word)}[.-]", [word])


def _literal(text: str) -> str:
    return re.sub(r"([^\w/-])", r"\\\1", text, flags=re.ASCII)


RULES = (site_rule("org/", "allow"), site_rule("example.org/es/", "block"), site_rule("example.org/en/1", "block"),
         site_rule("com/fr/", "allow"), site_rule("com/de/", "block"),
         *map(host_word_rule, ("ads", "adult", "bets", "casino", "pills", "spam")))


def _rows(spark: SparkSession, rules: Sequence[Rule]) -> DataFrame:
    """One row per rule and token."""
    listed = F.array(*[F.struct(F.lit(r.name).cast("string").alias("name"), F.lit(r.verdict).alias("verdict"),
                                F.lit(r.pattern).alias("pattern"), F.lit(t).alias("_token")) for r in rules for t in r.tokens])
    return spark.range(1).select(F.inline(listed))


@keeping_others("url")
def judge_urls(pages: DataFrame, rules: Sequence[Rule] = RULES, default: str = "allow") -> DataFrame:
    """Host, path, rule and verdict of rows with a `url`, added to their columns.

    The first fitting rule decides, then `default`.  `rule` is its name.  The host is lower-cased
    (A-Z only).  A null url or one without "://" has an empty host and path and fits no rule.
    """
    after = F.coalesce(F.regexp_extract("url", r"(?s)^.*?://(.*)$", 1), F.lit(""))
    host = F.regexp_extract(after, r"^[^/?#]*", 0)
    path = F.regexp_extract(F.substr(after, F.length(host) + 1), r"^[^?#]*", 0)
    host = F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    parted = pages.select(F.struct("*").alias("_page"), host.alias("_host"), path.alias("_path"),
                          F.concat(host, path).alias("_site"))
    # Each site runs its rules once, however many addresses lead to it.
    tokens = parted.select("_site").distinct().select("_site", F.explode(_tokens("_site")).alias("_token"))
    listed = _rows(pages.sparkSession, rules)
    counts = tokens.join(listed.select("_token").distinct(), "_token").groupBy("_token").count()
    index = (listed.join(counts, "_token", "left").groupBy("name", "verdict", "pattern")
             .agg(F.min_by("_token", F.struct(F.coalesce("count", F.lit(0)), "_token")).alias("_token")))
    rank = F.struct(F.coalesce(F.length("name"), F.lit(0)), "name", "verdict")
    best = (tokens.join(index, "_token").where(F.regexp_like("_site", F.col("pattern")))
            .groupBy("_site").agg(F.max_by(F.struct("name", "verdict"), rank).alias("_best")))
    return parted.join(best, "_site", "left").select(
        "_page.*", F.col("_host").alias("host"), F.col("_path").alias("path"), F.col("_best.name").alias("rule"),
        F.coalesce("_best.verdict", F.lit(default)).alias("verdict"))


def _tokens(site: str) -> Column:
    return F.array_distinct(F.regexp_extract_all(site, F.lit(f"({TOKEN})")))


def judged_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every page's address with the rule that decides and its verdict."""
    return judge_urls(read_table(spark, data_dir, "pages").select("page_id", "url")).drop("url")
