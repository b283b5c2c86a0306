"""Judging URLs by rules and by a list of unwanted URLs.

The list may be long.  A blocked Bloom filter of it, a row of eight 64-bit words per block, first passes the few URLs
that may be listed; an exact join on those removes the false positives.  Both joins are ordinary equi-joins, so Spark
broadcasts the filter or the list only while they are small.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, functions as F

from playtrace.llm.tables import stored

WORDS = 8
BITS_A_URL = 12


@dataclass(frozen=True)
class Rule:
    """A verdict on a host with its subdomains, for paths that start with `path`."""

    verdict: str
    host: str
    path: str

    @property
    def name(self) -> str:
        return self.host + self.path


RULES = (Rule("allow", "org", "/"), Rule("block", "example.org", "/es/"), Rule("block", "example.org", "/en/1"),
         Rule("allow", "com", "/fr/"), Rule("block", "com", "/de/"))


def _ascii_lower(text: Column) -> Column:
    return F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def url_parts(url: Column) -> tuple[Column, Column]:
    """Host in lower case, and path; both empty for NULL or without ://."""
    parts = r"://([^/?#]*)([^?#]*)"
    text = F.coalesce(url, F.lit(""))
    return _ascii_lower(F.regexp_extract(text, parts, 1)), F.regexp_extract(text, parts, 2)


def canonical_url(url: Column) -> Column:
    """One spelling for addresses of the same page: no scheme, www., fragment, tracking parameters or final slash."""
    host, path = url_parts(url)
    query = F.regexp_extract(F.coalesce(url, F.lit("")), r"^[^?#]*\?([^#]*)", 1)
    wanted = F.filter(F.split(query, "&"), lambda p: (p != "") & ~p.rlike("^(utm_[a-z]+|ref|fbclid|gclid)="))
    return F.concat(F.regexp_replace(host, r"^www\.|:(80|443)$", ""), F.regexp_replace(path, "/+$", ""),
                    F.when(F.size(wanted) > 0, F.concat(F.lit("?"), F.array_join(F.array_sort(wanted), "&"))).otherwise(""))


def longest_rule(host: Column, path: Column, rules: tuple[Rule, ...]) -> Column:
    """The longest rule that fits, as (length, rule, verdict); NULL if none does."""
    fits = [F.when(((host == r.host) | host.endswith("." + r.host)) & path.startswith(r.path),
                   F.struct(F.lit(len(r.name)).alias("length"), F.lit(r.name).alias("rule"), F.lit(r.verdict).alias("verdict")))
            for r in rules]
    return F.array_max(F.array(*fits)) if fits else F.lit(None).cast("struct<length:int,rule:string,verdict:string>")


def _bit(key: Column, word: int) -> Column:
    """The one bit that a URL sets in a word of its block."""
    place = F.shiftrightunsigned(F.xxhash64(key, F.lit(1)), 6 * word).bitwiseAND(F.lit(63)).cast("int")
    return F.call_function("shiftleft", F.lit(1).cast("long"), place)


def _block(key: Column, blocks: int) -> Column:
    return F.pmod(F.xxhash64(key), F.lit(blocks))


def bloom_filter(listed: DataFrame, blocks: int) -> DataFrame:
    """The filter of the column `listed`: a row per block in use, with its words w0 to w7."""
    return listed.groupBy(_block(F.col("listed"), blocks).alias("block")).agg(
        *[F.bit_or(_bit(F.col("listed"), i)).alias(f"w{i}") for i in range(WORDS)])


def judge_urls(pages: DataFrame, unwanted: DataFrame, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """Allow or block each page by its URL.

    Takes page_id and url from `pages` and url from `unwanted`, ignoring other columns.  Returns a row per input row:
    page_id, host, path, rule (the longest that fits, else NULL), listed and verdict.  A rule's verdict counts; without
    one, listed URLs are blocked and others allowed.  A URL without host is never listed.
    """
    listed = stored(unwanted.select(canonical_url(F.col("url")).alias("listed")).filter("listed != ''").distinct(), "listed")
    blocks = max(1, -(-listed.count() * BITS_A_URL // (64 * WORDS)))
    host, path = url_parts(F.col("url"))
    keyed = pages.select("page_id", host.alias("host"), path.alias("path"), canonical_url(F.col("url")).alias("key"))
    possible = F.lit(True)
    for i in range(WORDS):
        possible = possible & (F.col(f"w{i}").bitwiseAND(_bit(F.col("key"), i)) != 0)
    passed = keyed.withColumn("block", _block(F.col("key"), blocks)).join(bloom_filter(listed, blocks), "block", "left").select(
        "page_id", "host", "path", "key", F.coalesce(possible, F.lit(False)).alias("possible"))
    # Only possible hits go into the exact join.
    hits = passed.filter("possible").join(listed, F.col("key") == F.col("listed"), "left")
    judged = hits.unionByName(passed.filter("NOT possible").withColumn("listed", F.lit(None).cast("string"))).withColumn(
        "_rule", longest_rule(F.col("host"), F.col("path"), rules))
    found = F.col("listed").isNotNull()
    return judged.select("page_id", "host", "path", F.col("_rule.rule").alias("rule"), found.alias("listed"),
                         F.coalesce("_rule.verdict", F.when(found, "block").otherwise("allow")).alias("verdict"))
