"""URL rules held in a cascade of Bloom filters.

A Bloom filter of the listed rules answers "maybe listed" for some keys that
are not. As the corpus's complete set of possible keys is known, those false
positives can be found and stored in a second filter, the listed keys that
the second filter wrongly claims in a third, and so on until none is left.
For every key of that corpus the cascade then gives the exact answer from a
few bit tests inside a projection: no join and no shuffle of the pages.

The filters are sized by the rule list (and by the logarithm of the number of
keys), never by the number of pages.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clicktrail.llm.text import ascii_lower


@dataclass(frozen=True)
class BloomFilter:
    words: tuple[int, ...]
    hashes: int
    level: int

    def positions(self, key: Column) -> list[Column]:
        return _positions(key, self.level, self.hashes, 64 * len(self.words))

    def maybe_has(self, key: Column) -> Column:
        # A folded constant: reading an element does not depend on the filter's size.
        words = F.split(F.lit(",".join(map(str, self.words))), ",").cast("array<bigint>")
        hit = F.lit(True)
        for at in self.positions(key):
            word = F.get(words, F.shiftright(at, 6).cast("int"))
            hit = hit & (F.getbit(word, at.bitwiseAND(F.lit(63)).cast("int")) == 1)
        return hit


def _positions(key: Column, level: int, hashes: int, bits: int) -> list[Column]:
    first, second = F.xxhash64(key, F.lit(level)), F.xxhash64(F.lit(level), key)
    return [F.pmod(first.bitwiseXOR(F.shiftrightunsigned(second, k)) + k, F.lit(bits).cast("long")) for k in range(hashes)]


def _build(keys: DataFrame, n: int, rate: float, level: int) -> BloomFilter:
    """A filter of the ``n`` rows of ``keys`` with about the false-positive ``rate``."""
    hashes = max(1, round(-math.log2(rate)))
    size = max(1, math.ceil(n * hashes / math.log(2) / 64))
    at = F.explode(F.array(*_positions(F.col("key"), level, hashes, 64 * size)))
    words = (
        keys.select(at.alias("at"))
        .groupBy(F.shiftright("at", 6).alias("word"))
        .agg(F.bit_or(F.expr("shiftleft(1L, cast(at & 63 as int))")).alias("bits"))
    )
    found = {int(r["word"]): int(r["bits"]) for r in words.collect()}
    return BloomFilter(tuple(found.get(i, 0) for i in range(size)), hashes, level)


@dataclass(frozen=True)
class FilterCascade:
    filters: tuple[BloomFilter, ...]

    def has(self, key: Column) -> Column:
        """Whether a key of the corpus is listed: exact for every key of the universe it was built for."""
        answer = F.lit(len(self.filters) % 2 == 1)
        for level in reversed(range(len(self.filters))):
            answer = F.when(self.filters[level].maybe_has(key), answer).otherwise(F.lit(level % 2 == 1))
        return answer


def build_cascade(listed: DataFrame, universe: DataFrame) -> FilterCascade:
    """Encode the distinct keys of ``listed`` so that they are told from all others in ``universe``.

    Both tables have a string column ``key``. An empty list gives a cascade
    that has no key.
    """
    members = listed.select("key").where("key is not null").distinct().persist()
    n = members.count()
    others = universe.select("key").distinct().join(members, "key", "left_anti").persist()
    rate = min(0.5, max(n, 1) / max(others.count(), 1))
    current, against, filters = members, others, []
    while n:
        filters.append(_build(current, n, rate, len(filters)))
        current, against = against.where(filters[-1].maybe_has(F.col("key"))), current
        n, rate = current.count(), 0.5
    members.unpersist()
    others.unpersist()
    return FilterCascade(tuple(filters))


def with_host_and_path(pages: DataFrame) -> DataFrame:
    """Add ``host`` (A-Z lower-cased) and ``path`` of ``url``; both are empty for NULL or without ``://``."""
    rest = F.regexp_extract(F.coalesce("url", F.lit("")), r"(?s)^.*?://([^?#]*)", 1)
    return pages.withColumn("__rest", rest).withColumns({
        "host": ascii_lower(F.regexp_extract("__rest", r"^[^/]*", 0)),
        "path": F.regexp_extract("__rest", r"(?s)^[^/]*(.*)$", 1),
    }).drop("__rest")


def judge_urls(pages: DataFrame, allow: list[str], block: list[str], default: str = "allow") -> DataFrame:
    """Judge each page's ``url`` by the longest fitting rule.

    A rule such as ``example.com/en/`` fits its host and all subdomains where
    the url's path starts with the rule's. Adds ``host``, ``path``, ``rule``
    (NULL if none fits) and ``verdict`` (the rule's, or ``default``); columns
    of these names are replaced. A rule given twice, or both allowed and
    blocked, counts once, as blocked. NULL urls get the default.
    """
    spark = pages.sparkSession
    split = with_host_and_path(pages)
    rules = sorted(set(allow) | set(block))
    if not rules:
        return split.withColumns({"rule": F.lit(None).cast("string"), "verdict": F.lit(default)})
    # A rule can only fit a key with as many host labels and path characters as it has itself.
    shapes = sorted({(r.split("/", 1)[0].count(".") + 1, len(r) - r.index("/")) for r in rules})
    keys = F.array(*[
        F.when(
            F.length("path") >= n_path,
            F.concat(F.substring_index("host", ".", -labels), F.substring("path", 1, n_path)),
        )
        for labels, n_path in shapes
    ])
    universe = split.select(F.explode(F.array_distinct(F.array_compact(keys))).alias("key"))
    listed = spark.createDataFrame([(r,) for r in rules], "key string")
    blocked = spark.createDataFrame([(r,) for r in sorted(set(block))], "key string")
    any_rule, block_rule = build_cascade(listed, universe), build_cascade(blocked, listed)
    fitting = F.filter(F.array_compact(keys), any_rule.has)
    longest = F.array_max(F.transform(fitting, lambda k: F.struct(F.length(k).alias("n"), k.alias("key"))))
    return split.withColumn("rule", longest["key"]).withColumn(
        "verdict",
        F.when(F.col("rule").isNull(), default).when(block_rule.has(F.col("rule")), "block").otherwise("allow"),
    )
