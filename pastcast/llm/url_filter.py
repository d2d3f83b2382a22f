"""URL allow and block rules, indexed by their rarest literal token.

Every rule is a regular expression with the literal tokens that a matching
URL must contain.  Token frequencies are counted over the whole table, each
rule is filed under its rarest token, and a URL runs only the expressions
filed under tokens that it has.  Everything is a column expression, so a
popular host needs no shuffle.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"

#: Words in a host or path that mark a page as unwanted when no site rule speaks.
BLOCK_WORDS = (
    "casino", "bets", "poker", "gambling", "adult", "porn", "xxx", "pills", "viagra", "spam", "ads", "torrent", "warez",
)


@dataclass(frozen=True)
class Rule:
    name: str
    allow: bool
    pattern: str
    tokens: tuple[str, ...]
    is_site: bool


def site_rule(allow: bool, site: str) -> Rule:
    """A rule for a host, its subdomains and the paths that start as given: ``example.org/news/``."""
    whole = re.findall(r"[0-9a-z]+(?=[^0-9a-z])", site.translate(str.maketrans(UPPER, LOWER)))
    return Rule(site, allow, rf"^(?:[^/]*\.)?\Q{site}\E", tuple(whole), True)


def word_rule(allow: bool, word: str) -> Rule:
    """A rule for URLs whose host or path holds the given whole word."""
    return Rule(word, allow, rf"(?i)(?:^|[^0-9a-z])\Q{word}\E(?:[^0-9a-z]|$)", tuple(re.findall("[0-9a-z]+", word)), False)


def _lower(text: Column) -> Column:
    return F.translate(text, UPPER, LOWER)


def judge_urls(pages: DataFrame, rules: list[Rule]) -> DataFrame:
    """page_id, host, path, rule, verdict, word for every row of ``pages`` (page_id, url).

    Of the site rules that fit, the one with the longest text wins (the
    alphabetically later of two equally long ones) and is named in ``rule``.
    Without one, a fitting word rule decides and is named in ``word``;
    otherwise the page is allowed.  A null URL, or one without ``://``, has
    an empty host and path and is allowed.  Repeated rows are judged alike.
    """
    rest = F.coalesce(F.regexp_extract("url", r"(?s)^.*?://(.*)$", 1), F.lit(""))
    host = _lower(F.regexp_extract(rest, r"(?s)^([^/?#]*)", 1))
    path = F.regexp_extract(rest, r"(?s)^[^/?#]*([^?#]*)", 1)
    urls = pages.select("page_id", host.alias("host"), path.alias("path"))
    target = F.concat("host", "path")
    # The empty token files rules that have no whole literal token.
    tokens = F.array_distinct(F.concat(F.split(_lower(target), "[^0-9a-z]+"), F.array(F.lit(""))))
    known = sorted({t for r in rules for t in r.tokens} | {""})
    tokens = F.array_intersect(tokens, F.array(*map(F.lit, known)))

    counts = urls.select(F.explode(tokens).alias("token")).groupBy("token").count()
    seen = {r["token"]: r["count"] for r in counts.collect()}
    index: dict[str, list[Rule]] = {t: [] for t in known}
    for rule in rules:
        index[min(rule.tokens, key=lambda t: (seen.get(t, 0), t), default="")].append(rule)

    def entry(r: Rule) -> Column:
        return F.struct(
            F.lit(r.is_site).alias("is_site"), F.lit(len(r.name)).alias("size"), F.lit(r.name).alias("name"),
            F.lit(r.allow).alias("allow"), F.lit(r.pattern).alias("pattern"),
        )

    filed = {t: rs for t, rs in index.items() if rs}
    if not filed:
        return urls.select("*", F.lit(None).cast("string").alias("rule"), F.lit("allow").alias("verdict"), F.lit(None).cast("string").alias("word"))
    table = F.create_map(*[x for t, rs in filed.items() for x in (F.lit(t), F.array(*map(entry, rs)))])
    held = F.array_intersect(tokens, F.array(*map(F.lit, filed)))
    candidates = F.flatten(F.transform(held, lambda t: table[t]))
    fitting = F.filter(candidates, lambda c: F.rlike(F.concat("host", "path"), c.pattern))
    best = urls.withColumn("best", F.array_max(fitting))
    return best.select(
        "page_id",
        "host",
        "path",
        F.when(F.col("best.is_site"), F.col("best.name")).alias("rule"),
        F.when(F.coalesce("best.allow", F.lit(True)), "allow").otherwise("block").alias("verdict"),
        F.when(~F.col("best.is_site"), F.col("best.name")).alias("word"),
    )
