"""Allow and block rules for addresses, matched through hashes.

A rule is a host with all its subdomains and the start of a path.  Each address is expanded
into the suffixes of its host, combined with the starts of its path.  Expressions and rules
meet on a short hash, the full digest confirms the match, and the longest rule wins.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

SHORT_HASH = 8
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"

# Every page of a com host may be fetched, but not the English pages of example.com outside
# its www host; French and Spanish pages of net hosts are left out.
DEFAULT_RULES = [
    ("com", "/", "allow"),
    ("example.com", "/en/", "block"),
    ("www.example.com", "/en/", "allow"),
    ("net", "/es/", "block"),
    ("net", "/fr/", "block"),
]


def host_of(url: Column) -> Column:
    """What follows the first ``://`` up to ``/``, ``?``, ``#`` or the end, A-Z in lower case; else empty."""
    return F.coalesce(F.translate(F.regexp_extract(_after_scheme(url), r"^[^/?#]*", 0), UPPER, LOWER), F.lit(""))


def path_of(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end; else empty."""
    return F.coalesce(F.regexp_extract(_after_scheme(url), r"^[^/?#]*([^?#]*)", 1), F.lit(""))


def _after_scheme(url: Column) -> Column:
    at = F.instr(url, "://")
    return F.when(at > 0, F.substring(url, at + 3, F.char_length(url)))


def rule_table(spark: SparkSession, rules: list[tuple[str, str, str]]) -> DataFrame:
    """Rules given as (host, path, verdict) as a table for ``judge_urls``."""
    rows = [F.struct(*(F.lit(v).alias(n) for n, v in zip(("host", "path", "verdict"), rule))) for rule in rules]
    return spark.range(1).select(F.inline(F.array(*rows)))


def judge_urls(pages: DataFrame, rules: DataFrame, url: str = "url", default: str = "allow") -> DataFrame:
    """Every row of ``pages`` as the struct ``row``, with ``host``, ``path``, ``rule`` and ``verdict``.

    ``rules`` has the columns ``host``, ``path`` and ``verdict``.  Of equally long rules the
    one with the longer host wins, then ``block``.  Addresses without a rule get a null
    ``rule`` and the verdict ``default``; so do null ones and those without ``://``, whose
    host and path are empty.  Equal addresses get equal verdicts.
    """
    # Starts of a path matter only at the lengths that rules have: a short list, whatever the number of rules.
    lengths = sorted(row[0] for row in rules.select(F.char_length("path")).distinct().collect()) or [0]
    digest = lambda host, path: F.sha2(F.concat(host, F.lit("\n"), path), 256)
    coded = rules.select(
        F.struct((F.char_length("host") + F.char_length("path")).alias("chars"), F.char_length("host").alias("host_chars"),
                 "verdict", F.concat("host", "path").alias("rule")).alias("found"),
        digest(F.col("host"), F.col("path")).alias("rule_digest")).withColumn("short", F.substring("rule_digest", 1, SHORT_HASH))

    judged = pages.select(F.struct("*").alias("row"), host_of(pages[url]).alias("host"), path_of(pages[url]).alias("path"))
    judged = judged.withColumn("start", F.substring("path", 1, lengths[-1]))
    # Pages of one site share their host and path start, so each such pair is looked up once.
    sites = judged.select("host", "start").distinct()
    labels = F.split("host", r"\.")
    suffixes = F.transform(F.sequence(F.lit(1), F.size(labels)), lambda i: F.array_join(F.slice(labels, i, F.size(labels)), "."))
    starts = F.transform(F.filter(F.array(*map(F.lit, lengths)), lambda n: n <= F.char_length("start")),
                         lambda n: F.substring(F.col("start"), F.lit(1), n))
    expressions = sites.withColumn("suffix", F.explode(suffixes)).withColumn("begin", F.explode(starts)).select(
        "host", "start", digest(F.col("suffix"), F.col("begin")).alias("digest")).withColumn("short", F.substring("digest", 1, SHORT_HASH))
    best = expressions.join(coded, "short").where("digest = rule_digest").groupBy("host", "start").agg(F.max("found").alias("found"))
    return judged.join(best, ["host", "start"], "left").select(
        "row", "host", "path", F.col("found.rule").alias("rule"), F.coalesce("found.verdict", F.lit(default)).alias("verdict"))
