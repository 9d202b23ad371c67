"""Judge urls by a list of host and path rules, looked up in a Bloom cascade.

A Bloom filter never misses a listed key but also passes some others.  The
next level holds exactly those others, the one after it the listed keys that
the second level passes, and so on until nothing passes wrongly.  Built over
every key that occurs in the corpus, the cascade answers exactly for all of
them and needs no join at lookup.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from batchledger.session import materialize

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"

BLOCK_RULES = ("net/", "example.com/de/")
ALLOW_RULES = ("example.net/en/", "org/fr/")


@dataclass(frozen=True)
class Level:
    """One Bloom filter: its bits as 64-bit words and its number of hashes."""

    words: tuple[int, ...]
    hashes: int

    def passes(self, key: Column, depth: int) -> Column:
        bits = F.split(F.lit(",".join(map(str, self.words))), ",").cast("array<bigint>")
        tests = [
            F.getbit(F.element_at(bits, (F.shiftright(at, 6) + 1).cast("int")), at.bitwiseAND(F.lit(63)).cast("int")) == 1
            for at in bit_positions(key, depth, self.hashes, 64 * len(self.words))
        ]
        return math_and(tests)


def math_and(tests: list[Column]) -> Column:
    joined = tests[0]
    for test in tests[1:]:
        joined = joined & test
    return joined


def bit_positions(key: Column, depth: int, hashes: int, bits: int) -> list[Column]:
    return [F.pmod(F.xxhash64(F.lit(100 * depth + i), key), F.lit(bits)) for i in range(hashes)]


def build_level(keys: DataFrame, count: int, others: int, depth: int) -> Level:
    """A filter of ``count`` keys that about ``count`` of the ``others`` pass."""
    hashes = max(1, round(math.log2(max(others, 1) / count))) if depth == 0 else 1
    words = max(1, math.ceil(count * hashes / math.log(2) / 64))
    at = F.explode(F.array(*bit_positions(F.col("key"), depth, hashes, 64 * words)))
    filled = (
        keys.select(at.alias("at"))
        .groupBy(F.shiftright("at", 6).alias("word"))
        .agg(F.bit_or(F.expr("shiftleft(1L, cast(at & 63 as int))")).alias("bits"))
        .collect()
    )
    bits = dict(tuple(r) for r in filled)
    return Level(tuple(bits.get(w, 0) for w in range(words)), hashes)


def build_cascade(listed: DataFrame, universe: DataFrame) -> list[Level]:
    """Levels that tell the ``listed`` keys from all others of ``universe``.

    Both have one column ``key`` of distinct values.  The driver receives the
    filters' bits, never keys; their size follows the list, not the corpus.
    """
    inside, outside = listed, universe.join(listed, "key", "left_anti")
    count, others = inside.count(), outside.count()
    levels: list[Level] = []
    while count:
        level = build_level(inside, count, others, len(levels))
        passed = materialize(outside.where(level.passes(F.col("key"), len(levels))), "cascade-level")
        levels.append(level)
        inside, outside = passed, inside
        count, others = passed.count(), count
    return levels


def in_cascade(key: Column, levels: list[Level]) -> Column:
    """Is a key of the universe listed?"""
    answer = F.lit(len(levels) % 2 == 1)
    for depth in reversed(range(len(levels))):
        answer = F.when(levels[depth].passes(key, depth), answer).otherwise(F.lit(depth % 2 == 1))
    return answer


def split_url(url: str = "url") -> tuple[Column, Column]:
    """Host (A-Z lower-cased) and path; both empty without ``://`` or for null."""
    start = F.instr(url, "://")
    rest = F.when(start > 0, F.substr(F.col(url), start + 3)).otherwise(F.lit(""))
    host = F.translate(F.regexp_extract(rest, r"^[^/?#]*", 0), UPPER, LOWER)
    return host, F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1)


def rule_keys(rules: list[str]) -> Column:
    """Every key a rule could have that fits ``host`` and ``path``: each domain
    that holds the host, with each beginning of the path as long as a rule's."""
    lengths = sorted({len(r) - len(r.partition("/")[0]) for r in rules})
    labels = F.split("host", r"\.")
    domains = F.transform(
        F.sequence(F.lit(1), F.size(labels)), lambda i: F.array_join(F.slice(labels, i, F.size(labels)), ".")
    )
    starts = F.filter(
        F.array(*[F.when(F.length("path") >= n, F.substring("path", 1, n)) for n in lengths]), lambda p: p.isNotNull()
    )
    return F.when(
        F.col("host") != "", F.flatten(F.transform(domains, lambda d: F.transform(starts, lambda p: F.concat(d, p))))
    ).otherwise(F.array().cast("array<string>"))


def judge_urls(
    pages: DataFrame,
    block: tuple[str, ...] = BLOCK_RULES,
    allow: tuple[str, ...] = ALLOW_RULES,
    url: str = "url",
) -> DataFrame:
    """All columns of ``pages`` with ``host``, ``path``, ``rule`` and ``verdict``.

    A rule is a host and the beginning of a path (``example.com/de/``).  It
    fits the host and its subdomains; the longest fitting rule decides, a
    block rule before an equal allow rule.  Urls that no rule fits, null and
    malformed ones included, are allowed with a null rule.  Columns of
    ``pages`` named like the new ones are replaced.
    """
    spark = pages.sparkSession
    host, path = split_url(url)
    named = pages.withColumns({"_host": host, "_path": path}).drop("host", "path", "rule", "verdict", "_keys")
    named = named.withColumnsRenamed({"_host": "host", "_path": "path"})
    rules = [*block, *allow]
    keys = rule_keys(rules) if rules else F.array().cast("array<string>")
    universe = materialize(named.select(F.explode(keys).alias("key")).distinct(), "url-keys")

    def cascade(own: tuple[str, ...]) -> list[Level]:
        if not own:
            return []
        values = F.explode(F.array(*[F.lit(r) for r in sorted(set(own))]))
        return build_cascade(spark.range(1).select(values.alias("key")), universe)

    blocked, allowed = cascade(block), cascade(allow)

    def longest(levels: list[Level], first: int) -> Column:
        found = F.filter("_keys", lambda k: in_cascade(k, levels))
        return F.array_max(F.transform(found, lambda k: F.struct(F.length(k).alias("n"), F.lit(first).alias("first"), k.alias("rule"))))

    best = F.greatest(longest(blocked, 1), longest(allowed, 0))
    return (
        named.withColumn("_keys", keys)
        .withColumn("_best", best)
        .withColumn("rule", F.col("_best.rule"))
        .withColumn("verdict", F.when(F.col("_best.first") == 1, "block").otherwise("allow"))
        .drop("_keys", "_best")
    )
