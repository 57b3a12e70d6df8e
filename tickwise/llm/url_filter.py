"""URL verdicts from path rules and an exact block list without joins.

The block list is a cascade of Bloom filters.  The first holds the listed hosts; the
second holds the unlisted hosts of the corpus that the first lets through by mistake; the
third holds the listed ones that the second mistakes, and so on until nothing is
mistaken.  For every host of the corpus the answer is exact.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickwise.llm.common import lower_ascii, settle

#: Bits per key and hash functions of each filter: about one mistake in fifty.
BITS_PER_KEY = 8
HASHES = 5

#: About the most keys in one filter that is sent to every executor (128 MB).  A longer list is split by
#: the keys' hashes, and each part has a cascade of its own.
FILTER_KEYS = 1 << 27

#: Bytes of a filter that one task puts together at a time.
PART_BYTES = 1 << 13


@dataclass(frozen=True)
class Rule:
    """Fits its host and all subdomains where the path starts with ``path``."""

    host: str
    path: str
    verdict: str


#: The longest rule that fits decides.
RULES = (
    Rule("com", "/", "allow"),
    Rule("example.com", "/en/", "block"),
    Rule("www.example.com", "/en/", "allow"),
    Rule("net", "/es/", "block"),
    Rule("net", "/fr/", "block"),
)

#: Words that put a host on the list when no list is given.
LISTED_WORDS = ("ads", "adult", "bets", "casino", "pills", "poker", "porn", "spam", "xxx")


def host_and_path(url: Column) -> tuple[Column, Column]:
    """The host after the first ``://``, with A-Z lower-cased, and the path.  Both are empty for a
    null URL or one without ``://``."""
    at = F.instr(url, "://")
    rest = F.when(at > 0, F.substring(url, at + 3, F.length(url))).otherwise("")
    return lower_ascii(F.regexp_extract(rest, r"^[^/?#]*", 0)), F.regexp_extract(rest, r"(?s)^[^/?#]*([^?#]*)", 1)


def longest_rule(host: Column, path: Column, rules: tuple[Rule, ...]) -> Column:
    """A struct of the deciding ``rule`` and its ``verdict``, or null."""
    ordered = sorted(rules, key=lambda rule: -len(rule.host + rule.path))
    fits = lambda rule: ((host == rule.host) | host.endswith("." + rule.host)) & path.startswith(rule.path)
    answer = lambda rule: F.struct(F.lit(rule.host + rule.path).alias("rule"), F.lit(rule.verdict).alias("verdict"))
    return F.coalesce(*[F.when(fits(rule), answer(rule)) for rule in ordered], F.lit(None))


def bit_places(first: pd.Series, second: pd.Series, level: int, bits: int) -> np.ndarray:
    """Where a key's bits lie in the filter of a level, from two hashes of the key."""
    a, b = first.to_numpy(np.int64).view(np.uint64), second.to_numpy(np.int64).view(np.uint64) | np.uint64(1)
    a = a ^ (b * np.uint64(2 * level + 1))
    a = a ^ (a >> np.uint64(29))
    return (a[:, None] + np.arange(HASHES, dtype=np.uint64) * b[:, None]) % np.uint64(bits)


class Cascade:
    """Filters by level, each as an array of bytes with one bit per place."""

    def __init__(self, filters: list[np.ndarray]):
        self.filters = filters

    def passes(self, level: int, first: pd.Series, second: pd.Series) -> np.ndarray:
        data = self.filters[level]
        places = bit_places(first, second, level, 8 * len(data))
        return ((data[places >> np.uint64(3)] >> (places & np.uint64(7)).astype(np.uint8)) & 1).all(axis=1)

    def listed(self, first: pd.Series, second: pd.Series) -> np.ndarray:
        """A key is listed when the first filter that stops it has an even number, counted from 1,
        or when none stops it and their number is odd."""
        stopped = np.full(len(first), len(self.filters))
        for level in reversed(range(len(self.filters))):
            stopped[~self.passes(level, first, second)] = level
        return stopped % 2 == 1


def places_udf(level: int, bits: int):
    def places(first: pd.Series, second: pd.Series) -> pd.Series:
        return pd.Series(list(bit_places(first, second, level, bits).astype(np.int64)))

    return F.pandas_udf(places, "array<long>")


def asks(spark: SparkSession, cascade: Cascade, question: Callable):
    """A function from the two hash columns of a key to the cascade's answer."""
    shared = spark.sparkContext.broadcast(cascade)

    def answer(first: pd.Series, second: pd.Series) -> pd.Series:
        return pd.Series(question(shared.value, first, second))

    return F.pandas_udf(answer, "boolean")


def fill_filter(keys: DataFrame, level: int, size: int) -> np.ndarray:
    """A filter of ``size`` bytes with the bits of all keys.  Spark packs it, and the driver only lines up the parts."""

    def pack(rows: pd.DataFrame) -> pd.DataFrame:
        bits = np.zeros(8 * PART_BYTES, np.uint8)
        bits[rows["place"].to_numpy() % len(bits)] = 1
        return pd.DataFrame({"part": rows["part"].iloc[:1], "data": [np.packbits(bits, bitorder="little").tobytes()]})

    places = keys.select(F.explode(places_udf(level, 8 * size)("first", "second")).alias("place"))
    parts = places.withColumn("part", F.floor(F.col("place") / (8 * PART_BYTES))).groupBy("part").applyInPandas(pack, "part long, data binary")
    data = np.zeros(-(-size // PART_BYTES) * PART_BYTES, np.uint8)
    for part, packed in parts.toLocalIterator():
        data[part * PART_BYTES : (part + 1) * PART_BYTES] = np.frombuffer(packed, np.uint8)
    return data[:size]


def build_cascade(keys: DataFrame) -> Cascade:
    """From settled rows of ``first``, ``second`` and ``listed``."""
    inside, outside, filters = keys.filter("listed"), keys.filter("NOT listed"), []
    while (n := inside.count()) > 0:
        level = len(filters)
        filters.append(fill_filter(inside, level, n * BITS_PER_KEY // 8 + 8))
        mistaken = asks(keys.sparkSession, Cascade(list(filters)), lambda cascade, *hashes, level=level: cascade.passes(level, *hashes))
        inside, outside = settle(outside.filter(mistaken("first", "second"))), inside
    return Cascade(filters)


def hosts_with_words(pages: DataFrame, words: tuple[str, ...] = LISTED_WORDS) -> DataFrame:
    """A block list for corpora that come without one: the hosts of ``pages`` that have one of the words between
    dots or hyphens."""
    host, _ = host_and_path(F.col("url"))
    return pages.select(host.alias("host")).filter(F.col("host").rlike(rf"(?:^|[.-])(?:{'|'.join(words)})(?:[.-]|$)"))


def judge_urls(pages: DataFrame, listed: DataFrame | None = None, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """A verdict for every URL.

    ``listed`` has the blocked hosts in a column ``host``; A-Z count as a-z, repeated and null hosts do no harm, and
    a subdomain is listed on its own.  Without it, ``hosts_with_words`` makes the list.

    Returns ``page_id``, ``host``, ``path``, ``rule`` and ``verdict``, one row for each row of ``pages``.  The longest
    rule decides; without one, hosts on the block list are blocked and all others, the empty
    host included, are allowed.
    """
    host, path = host_and_path(F.col("url"))
    urls = pages.select("page_id", host.alias("host"), path.alias("path"))
    hashes = {"first": F.xxhash64("host"), "second": F.xxhash64("host", F.lit(1))}
    blocked = (hosts_with_words(pages) if listed is None else listed).select(lower_ascii(F.col("host")).alias("host"))
    both = urls.select("host", F.lit(True).alias("seen"), F.lit(False).alias("listed")).union(blocked.select("host", F.lit(False), F.lit(True)))
    keys = settle(both.groupBy("host").agg(F.max("seen").alias("seen"), F.max("listed").alias("listed")).filter("seen").drop("seen").withColumns(hashes))
    # Later filters hold the unlisted hosts that were mistaken, about one in fifty.
    largest = keys.agg(F.greatest(F.count_if("listed"), (F.count("*") / 32).cast("long"))).first()[0]
    parts, judged = largest // FILTER_KEYS + 1, []
    for part in range(parts):
        own = F.pmod("first", F.lit(parts)) == part
        is_listed = asks(pages.sparkSession, build_cascade(keys.filter(own)), Cascade.listed)
        judged.append(urls.withColumns(hashes).filter(own).withColumn("listed", is_listed("first", "second")))
    decided = longest_rule(F.col("host"), F.col("path"), rules)
    return reduce(DataFrame.union, judged).withColumn("decided", decided).select(
        "page_id", "host", "path", "decided.rule", F.coalesce("decided.verdict", F.when(F.col("listed"), "block").otherwise("allow")).alias("verdict")
    )
