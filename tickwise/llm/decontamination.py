"""Finds benchmark passages in training documents, also when some of their words differ.

Spaced seeds are fixed masks over neighbouring words.  A hash of a window leaves out the
words the mask ignores, so a changed word there does not hide the match.  Documents and
benchmark meet in a join on these hashes; in every run of 13 words around a hit the words are
then compared one by one.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickwise.functions.jsontext import parse_once
from tickwise.llm.common import join_counted, settle

#: Which neighbouring words each seed looks at.  Wherever three of 13 words are changed, one of the
#: seeds fits between them.
SEEDS = ((0, 1, 2, 4, 5), (0, 1, 6, 8, 9), (0, 1, 2, 3, 7))
SHORTEST_SEED = 6

#: Words compared at a time, the share that must be equal, and the fewest words of a text or item
#: that ends sooner.
AROUND = 13
EQUAL_PERCENT = 75
LEAST_WORDS = 9

#: Neighbouring hits that are compared together.  With the words around them they fit 64 bits.
HITS_TOGETHER = 32

#: Thai to Tibetan, Burmese, Khmer, kana and Chinese characters, which are written without spaces.
UNSPACED = r"\u0E00-\u0FFF\u1000-\u109F\u1780-\u17FF\u3040-\u30FF\u31F0-\u31FF\u3400-\u4DBF\u4E00-\u9FFF\uF900-\uFAFF\uFF66-\uFF9F\x{20000}-\x{3FFFF}"
WORD = rf"[\p{{L}}\p{{N}}&&[^{UNSPACED}]]++|[\p{{L}}\p{{N}}&&[{UNSPACED}]]\p{{M}}*+"


def words(text: Column) -> Column:
    """Lower-cased runs of letters and digits; in scripts without spaces, each character."""
    return F.regexp_extract_all(F.lower(text), F.lit(WORD), F.lit(0))


def seed_hashes(rows: DataFrame, key: str, at: str) -> DataFrame:
    """One row per seed and window of the column ``words``: ``seed_hash``, ``key`` and the window's first word ``at``.

    Every word is hashed once, and the seeds join these hashes.  Each word's row holds the words after it
    too, so that the seeds are compiled code instead of a function over the array.
    """
    places = sorted({place for seed in SEEDS for place in seed})
    rows = rows.filter(F.size("words") >= LEAST_WORDS).select(key, parse_once(F.transform("words", lambda word: F.xxhash64(word))).alias("words"))
    shifted = rows.select(key, *[F.slice("words", place + 1, F.size("words")).alias(f"w{place}") for place in places])
    windows = shifted.select(key, F.posexplode(F.arrays_zip(*[f"w{place}" for place in places])).alias(at, "w"))
    hashes = [F.when(F.col(f"w.w{seed[-1]}").isNotNull(), F.xxhash64(F.lit(n), *[F.col(f"w.w{place}") for place in seed])) for n, seed in enumerate(SEEDS)]
    return windows.select(key, at, F.explode(F.array(*hashes)).alias("seed_hash")).filter("seed_hash IS NOT NULL").select("seed_hash", key, at)


def equal_runs(words: str, item_words: str, shift: Column, first_hit: Column, last_hit: Column) -> Column:
    """The runs of 13 words around some hits that are equal enough, place by place.

    The hits' first words in the item lie from ``first_hit`` to ``last_hit``, and ``shift`` places later in the document.
    An array of ``first_word`` and ``last_word``, the outermost equal words in the document, and
    ``equal_percent``.  Where the text or the item ends sooner, all words they share are one run.
    """
    low, high = F.greatest(F.lit(0), -shift), F.least(F.size(item_words), F.size(words) - shift)
    length = F.least(F.lit(AROUND), high - low)
    begin = F.greatest(first_hit - (AROUND - SHORTEST_SEED), low)
    last = F.least(last_hit, high - length)
    equal = lambda i: F.when(F.get(words, i + shift) == F.get(item_words, i), 1).otherwise(0)
    # One bit for each word from the first run's begin to the last run's end.
    bits = F.aggregate(F.sequence(begin, last + length - 1), F.lit(0).cast("long"), lambda seen, i: seen * 2 + equal(i))

    def run(bits: Column, i: Column) -> Column:
        own = F.call_function("shiftright", bits, last - i).bitwiseAND(F.call_function("shiftleft", F.lit(1), length) - 1)
        return F.struct((i + shift).alias("start"), own.alias("own"))

    def measured(x: Column) -> Column:
        return F.struct(
            (x["start"] + length - F.length(F.bin(x["own"]))).alias("first_word"),
            (x["start"] + length - 1 - F.bit_count(x["own"].bitwiseAND(-x["own"]) - 1)).alias("last_word"),
            (100 * F.bit_count(x["own"]) / length).alias("equal_percent"),
        )

    runs = F.flatten(F.transform(F.array(bits), lambda bits: F.transform(F.sequence(begin, last), lambda i: run(bits, i))))
    enough = F.filter(runs, lambda x: (length >= LEAST_WORDS) & (100 * F.bit_count(x["own"]) >= EQUAL_PERCENT * length))
    return F.transform(enough, measured)


def short_leaks(split: DataFrame, items: DataFrame) -> DataFrame:
    """Items too short for seeds, where a document has all their words in a row."""
    short = items.filter(F.size("words").between(1, LEAST_WORDS - 1)).withColumn("length", F.size("words"))
    lengths = sorted(row["length"] for row in short.select("length").distinct().collect())

    def hashed(length: int) -> Column:
        at = lambda i: F.struct(F.xxhash64(F.lit(length), *[F.get("words", i + k) for k in range(length)]).alias("all_words"), i.alias("first_word"), (i + length - 1).alias("last_word"))
        none = F.array().cast("array<struct<all_words:bigint,first_word:int,last_word:int>>")
        return F.when(F.size("words") >= length, F.transform(F.sequence(F.lit(0), F.size("words") - length), at)).otherwise(none)

    def one(length: int) -> DataFrame:
        whole = F.xxhash64(F.lit(length), *[F.get("words", F.lit(k)) for k in range(length)])
        wanted = settle(short.filter(F.col("length") == length).select("item_id", whole.alias("all_words")))
        runs = split.select("doc_id", F.explode(hashed(length)).alias("run")).select("doc_id", "run.*")
        return join_counted(runs, wanted, ["all_words"], "inner").select("doc_id", "item_id", "first_word", "last_word", F.lit(100.0).alias("equal_percent"))

    return reduce(DataFrame.union, map(one, lengths)) if lengths else None


def leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Benchmark items found in documents.

    A hit counts when at least 75 % of 13 words in a row around it are equal, place by place.
    Returns one row for each ``doc_id`` and ``item_id``: ``first_word`` and ``last_word`` of the passage in the
    document, and ``equal_percent`` of the best match.  Items with fewer than nine words match only
    where all their words are equal.  Null texts and items match nothing; repeated rows count once.
    """
    items = settle(benchmark.select("item_id", words(F.col("text")).alias("words")).distinct())
    seeds = settle(seed_hashes(items, "item_id", "item_at").distinct())
    split = docs.select("doc_id", parse_once(words(F.col("text"))).alias("words"))
    # Where words repeat, every window of an item meets many of a text; neighbours at one distance count as one.
    together = F.floor(F.col("item_at") / HITS_TOGETHER)
    hits = settle(
        join_counted(seed_hashes(split, "doc_id", "doc_at"), seeds, ["seed_hash"], "inner")
        .groupBy("doc_id", "item_id", (F.col("doc_at") - F.col("item_at")).alias("shift"), together.alias("part"))
        .agg(F.min("item_at").alias("first_hit"), F.max("item_at").alias("last_hit"))
    )

    item_words = items.select("item_id", F.col("words").alias("item_words"))
    marked = join_counted(hits, item_words, ["item_id"], "inner", F.size("item_words"))
    by_doc = settle(
        marked.groupBy("doc_id", "item_id", "item_words").agg(F.collect_list(F.struct("shift", "first_hit", "last_hit")).alias("places"))
    )
    compared = join_counted(docs.select("doc_id", "text"), by_doc, ["doc_id"], "inner", F.size("places") + F.size("item_words")).select(
        "doc_id", "item_id", "item_words", parse_once(words(F.col("text"))).alias("words"), "places"
    )

    def extent(runs: Column) -> Column:
        return F.struct(F.array_min(runs["first_word"]).alias("first_word"), F.array_max(runs["last_word"]).alias("last_word"), F.array_max(runs["equal_percent"]).alias("equal_percent"))

    # The texts stay in their row, and each place gives one passage at most.
    passages = F.transform("places", lambda at: F.transform(F.array(equal_runs("words", "item_words", at["shift"], at["first_hit"], at["last_hit"])), extent))
    found = compared.select("doc_id", "item_id", F.explode(F.flatten(passages)).alias("run")).select("doc_id", "item_id", "run.*").filter("first_word IS NOT NULL")
    short = short_leaks(split, items)
    return (
        (found if short is None else found.union(short))
        .groupBy("doc_id", "item_id")
        .agg(F.min("first_word").alias("first_word"), F.max("last_word").alias("last_word"), F.max("equal_percent").alias("equal_percent"))
    )


def without_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``docs`` without the documents that hold a passage of the benchmark."""
    leaked = settle(leaks(docs, benchmark).select("doc_id").distinct())
    return join_counted(docs, leaked, ["doc_id"], "left_anti")
