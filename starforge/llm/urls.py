"""URL filters: ordered rules, and an exact list held in a Bloom filter cascade.

A Bloom filter never misses a listed key but takes some others for listed. A
cascade makes it exact for a known universe of keys, here all hosts of the
corpus: the first level holds the listed keys, the second the unlisted ones that
the first takes for listed, the third the listed ones that the second takes for
unlisted, and so on until a level makes no mistake. A key is listed if the first
level that does not hold it is an even one. Levels shrink quickly, and pages are
judged by bit tests alone, without a join.

Levels are arrays of 64-bit words that Spark builds and hands to the plan as
scalar subqueries. They grow with the list, by about 12 bits a key. A list too
large for ``max_bits`` is joined instead, with the same result.

NULL urls and those without ``://`` have an empty host and path and are judged as
such. Rows may repeat.
"""

from __future__ import annotations

import math
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starforge.session import materialize
from starforge.sources.tables import read_table

# Host, path and verdict of each rule. A rule covers its host's subdomains.
RULES = (("net", "/", "block"), ("example.net", "/en/", "allow"), ("example.com", "/de/", "block"),
         ("org", "/fr/", "allow"))

# Host labels that name adult, gambling, pharmacy and spam sites.
UNWANTED_LABELS = "adult bet bets casino gambling pills pharma poker porn sex spam viagra xxx"

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
_HASHES = 7


def url_host(url: Column) -> Column:
    """The part after the first ``://``, up to ``/``, ``?``, ``#`` or the end."""
    host = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, _UPPER, _LOWER), F.lit(""))


def url_path(url: Column) -> Column:
    """What follows the host, up to ``?``, ``#`` or the end."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def matching_rule(host: Column, path: Column, rules=RULES) -> Column:
    """(rule, verdict) of the longest rule that fits, or NULL."""
    ordered = sorted(rules, key=lambda r: (-len(r[0] + r[1]), r))
    cases = [F.when(((host == h) | host.endswith("." + h)) & path.startswith(p),
                    F.struct(F.lit(h + p).alias("rule"), F.lit(v).alias("verdict"))) for h, p, v in ordered]
    return F.coalesce(*cases)


def _places(key: str, level: int, bits: int) -> list[Column]:
    return [F.pmod(F.xxhash64(F.col(key), F.lit(level * _HASHES + i)), F.lit(bits)) for i in range(_HASHES)]


def _bloom(keys: DataFrame, key: str, level: int, bits: int) -> Column:
    """A Bloom filter of a key column as an array of 64-bit words."""
    place = keys.select(F.explode(F.array(*_places(key, level, bits))).alias("p"))
    words = place.select(F.expr("p div 64").alias("word"), F.expr("shiftleft(1L, cast(p % 64 as int))").alias("bits"))
    empty = keys.sparkSession.range(bits // 64).select(F.col("id").alias("word"), F.lit(0).cast("long").alias("bits"))
    filled = words.unionByName(empty).groupBy("word").agg(F.expr("bit_or(bits)").alias("bits"))
    in_order = materialize(filled.agg(F.array_sort(F.collect_list(F.struct("word", "bits"))).alias("all"))
                           .select(F.col("all.bits").alias("words")))
    return in_order.scalar()


def _holds(words: Column, key: str, level: int, bits: int) -> Column:
    tests = [F.getbit(F.get(words, (p / 64).cast("int")), (p % 64).cast("int")) == 1
             for p in _places(key, level, bits)]
    return reduce(lambda a, b: a & b, tests)


def listed_in(rows: DataFrame, key: str, listed: DataFrame, out: str = "listed", max_bits: int = 1 << 25) -> DataFrame:
    """``rows`` with a flag: is ``key`` among the keys of ``listed``? Exact for
    every row. NULL keys are not listed."""
    keys = listed.select(F.col(listed.columns[0]).alias("key")).where("key is not null").distinct()
    universe = materialize(rows.select(F.col(key).alias("key")).where("key is not null").distinct()
                           .join(keys.withColumn("is_listed", F.lit(True)), "key", "left")
                           .select("key", F.coalesce("is_listed", F.lit(False)).alias("is_listed")))
    left = universe
    levels: list[tuple[Column, int]] = []
    while True:
        level = len(levels)
        # Even levels hold listed keys, odd ones unlisted keys; ``left`` has all
        # keys that every level so far holds or was built from.
        inside = left.where(F.col("is_listed") == (level % 2 == 0))
        n = inside.count()
        if not n:
            break
        bits = 64 * math.ceil(12 * n / 64)
        if bits > max_bits:
            flags = universe.where("is_listed").select(F.col("key").alias(key), F.lit(True).alias(out))
            return rows.drop(out).join(flags, key, "left").withColumn(out, F.coalesce(F.col(out), F.lit(False)))
        words = _bloom(inside, "key", level, bits)
        levels.append((words, bits))
        left = materialize(left.where(_holds(words, "key", level, bits)))
    verdict = F.lit(len(levels) % 2 == 1)
    for level in reversed(range(len(levels))):
        words, bits = levels[level]
        verdict = F.when(_holds(words, key, level, bits), verdict).otherwise(F.lit(level % 2 == 1))
    return rows.withColumn(out, F.coalesce(verdict & F.col(key).isNotNull(), F.lit(False)))


def judge_urls(pages: DataFrame, listed_hosts: DataFrame, url_col: str = "url", rules=RULES) -> DataFrame:
    """``pages`` with ``host``, ``path``, the ``rule`` that fits and a ``verdict``:
    the rule's, or else ``block`` for listed hosts and ``allow`` for others."""
    parts = pages.withColumn("host", url_host(F.col(url_col))).withColumn("path", url_path(F.col(url_col)))
    found = matching_rule(F.col("host"), F.col("path"), rules)
    return (listed_in(parts, "host", listed_hosts, "_listed").withColumn("_found", found)
            .withColumn("rule", F.col("_found.rule"))
            .withColumn("verdict", F.coalesce("_found.verdict", F.when(F.col("_listed"), "block").otherwise("allow")))
            .drop("_listed", "_found"))


def unwanted_hosts(pages: DataFrame, url_col: str = "url", labels: str = UNWANTED_LABELS) -> DataFrame:
    """Hosts with one of the labels between dots or hyphens."""
    pattern = rf"(^|[.-])({'|'.join(labels.split())})([.-]|$)"
    return pages.select(url_host(F.col(url_col)).alias("host")).distinct().where(F.col("host").rlike(pattern))


def judged_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every page's url judged by the rules and the unwanted hosts of the corpus."""
    pages = read_table(spark, tables_dir, "pages").select("page_id", "url")
    return judge_urls(pages, unwanted_hosts(pages)).select("page_id", "host", "path", "rule", "verdict")
