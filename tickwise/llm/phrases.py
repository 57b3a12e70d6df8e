"""Phrases whose words occur together more often than they would by chance.

Phrases of two to five words are counted level by level.  Words get numbers, and a phrase's
numbers are packed into an integer and permuted by an invertible function.  The permuted value's
high bits, the quotient, give a counter's slot in a quotient filter, and the remainder is kept in
full, so a filter counts exactly in a few bytes a phrase.  Every task fills filters for its own
texts, each for a range of quotients; filters of one range are merged across tasks.  The permutation
spreads phrases evenly, so ranges stay of one size whatever the texts repeat.

A phrase can only be frequent if both phrases one word shorter are.  A bitmap of fixed size that
marks the quotients of these leaves out most others before they are counted.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from functools import partial
from zlib import crc32

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickwise.llm.common import join_counted, numbered, settle, slices

LONGEST = 5
LEAST_COUNT = 100
PHRASES_PER_LANGUAGE = 2000

#: Frequent words that may be sent to every executor; beyond it, words are joined with their numbers.
BROADCAST_WORDS = 500_000

#: Occurrences that one merged filter covers, and phrases counted at a time in a task.
RANGE_SIZE = 1 << 21
HELD = 2_000_000

#: Words counted in a task before they are handed on.
HELD_WORDS = 500_000

#: Bits of the bitmap of frequent phrases (16 MB).
BITMAP_BITS = 27

TEXT_AT_A_TIME = 2_000_000

#: Lower-cases A-Z, turns tabs into spaces and every character that ends a piece into a line feed.
_READ = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ\t.,;:!?\v\f\r", b"abcdefghijklmnopqrstuvwxyz \n\n\n\n\n\n\n\n\n")

_FACTORS = (0xBF58476D1CE4E5B9, 0x94D049BB133111EB)
_LOW = np.uint64(0xFFFFFFFF)
_32 = np.uint64(32)


def tokens(text: bytes) -> list[bytes]:
    """Lower-cased words, a line feed where a piece ends, and empty strings between spaces."""
    return text.translate(_READ).replace(b"\n", b" \n ").split(b" ")


# ---------------------------------------------------------------------------
# Permuted phrases


def mix(values: np.ndarray) -> np.ndarray:
    """An invertible function that spreads every bit over all others."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(_FACTORS[0])
    values = (values ^ (values >> np.uint64(27))) * np.uint64(_FACTORS[1])
    return values ^ (values >> np.uint64(31))


def unmix(values: np.ndarray) -> np.ndarray:
    """The inverse of ``mix``."""
    values = values ^ (values >> np.uint64(31)) ^ (values >> np.uint64(62))
    values = values * np.uint64(pow(_FACTORS[1], -1, 2**64))
    values = values ^ (values >> np.uint64(27)) ^ (values >> np.uint64(54))
    values = values * np.uint64(pow(_FACTORS[0], -1, 2**64))
    return values ^ (values >> np.uint64(30)) ^ (values >> np.uint64(60))


def permuted(words: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The phrase of ``n`` words at every place: the first two numbers permuted, with the others
    mixed in, then the others as they are, two and one to an integer."""
    places = max(len(words) - n + 1, 0)
    word = lambda i: words[i : i + places].astype(np.uint64) if i < n else np.zeros(places, np.uint64)
    middle, last = (word(2) << _32) | word(3), word(4)
    return mix(((word(0) << _32) | word(1)) ^ mix(middle + mix(last))), middle, last


def phrase_words(key: np.ndarray, middle: np.ndarray, last: np.ndarray, n: int) -> np.ndarray:
    """The word numbers of permuted phrases, one row each."""
    first = unmix(key) ^ mix(middle + mix(last))
    return np.stack([first >> _32, first & _LOW, middle >> _32, middle & _LOW, last], axis=1)[:, :n].astype(np.int64)


def bitmap_place(key: np.ndarray, lang: str) -> np.ndarray:
    return mix(key + np.uint64(crc32(lang.encode()))) >> np.uint64(64 - BITMAP_BITS)


# ---------------------------------------------------------------------------
# Quotient filters that count


def counted(key: np.ndarray, middle: np.ndarray, last: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, ...]:
    """Equal phrases put together, in the order of their permuted values."""
    changes = lambda values: values[1:] != values[:-1]
    order = np.argsort(key, kind="stable")
    new = changes(middle[order]) | changes(last[order])
    if (new & ~changes(key[order])).any():
        order = np.lexsort((last, middle, key))
        new = changes(middle[order]) | changes(last[order])
    starts = np.flatnonzero(np.concatenate([np.ones(min(len(key), 1), bool), new | changes(key[order])]))
    order_starts = order[starts]
    return key[order_starts], middle[order_starts], last[order_starts], np.add.reduceat(counts[order], starts) if len(key) else counts


def _narrow(values: np.ndarray) -> bytes:
    """Integers in as few bytes each as the largest needs."""
    width = (int(values.max()).bit_length() + 7) // 8
    return values.astype("<u8").view(np.uint8).reshape(-1, 8)[:, :width].tobytes()


def _wide(data: bytes, size: int) -> np.ndarray:
    values = np.zeros((size, 8), np.uint8)
    if data:
        values[:, : len(data) // size] = np.frombuffer(data, np.uint8).reshape(size, -1)
    return values.view("<u8").ravel()


def quotient_bits(size: int) -> int:
    """About one slot for each counter."""
    return max(size.bit_length() - 1, 1)


def pack(key: np.ndarray, middle: np.ndarray, last: np.ndarray, counts: np.ndarray, bits: int) -> tuple:
    """A filter of sorted counters whose permuted values agree but for the low ``bits``.

    ``slots`` holds, for each quotient, a one for each of its counters and then a zero.
    """
    size, remainder_bits = len(key), np.uint64(bits - quotient_bits(len(key)))
    key = key & np.uint64(2**bits - 1)
    slots = np.zeros(size + (1 << quotient_bits(size)), np.uint8)
    slots[(key >> remainder_bits).astype(np.int64) + np.arange(size)] = 1
    remainders = key & ((np.uint64(1) << remainder_bits) - np.uint64(1))
    return size, np.packbits(slots).tobytes(), *map(_narrow, (remainders, middle, last, counts))


def unpack(size: int, slots: bytes, remainders: bytes, middle: bytes, last: bytes, counts: bytes, bits: int) -> tuple[np.ndarray, ...]:
    """The counters of a filter; ``key`` holds the low ``bits`` of the permuted values."""
    quotients = np.flatnonzero(np.unpackbits(np.frombuffer(slots, np.uint8))) - np.arange(size)
    key = (quotients.astype(np.uint64) << np.uint64(bits - quotient_bits(size))) | _wide(remainders, size)
    return key, _wide(middle, size), _wide(last, size), _wide(counts, size)


FILTERS = "lang string, range_bits int, quotient_range long, size int, slots binary, remainders binary, middle binary, last binary, counts binary"


def _filters(lang: str, range_bits: int, parts: list[tuple[np.ndarray, ...]]) -> Iterator[tuple]:
    """One filter for each range of quotients that a task's phrases of a language fall into."""
    key, middle, last = (np.concatenate(column) for column in zip(*parts, strict=True))
    key, middle, last, counts = counted(key, middle, last, np.ones(len(key), np.int64))
    ranges = (key >> np.uint64(64 - range_bits)).astype(np.int64) if range_bits else np.zeros(len(key), np.int64)
    edges = [0, *(np.flatnonzero(ranges[1:] != ranges[:-1]) + 1).tolist(), len(key)]
    for start, end in zip(edges[:-1], edges[1:], strict=True):
        if end > start:
            part = slice(start, end)
            yield lang, range_bits, int(ranges[start]), *pack(key[part], middle[part], last[part], counts[part], 64 - range_bits)


def _count(batches: Iterator[pd.DataFrame], n: int, bitmap: np.ndarray | None) -> Iterator[pd.DataFrame]:
    """Filters with the phrases of ``n`` frequent words, where both shorter phrases may be frequent."""
    names = [column.split()[0] for column in FILTERS.split(", ")]
    held: dict[tuple[str, int], list] = {}
    size = 0
    for batch in batches:
        for lang, range_bits, numbers in zip(batch["lang"], batch["range_bits"], batch["words"], strict=True):
            words = np.frombuffer(numbers, "<u4")
            known = words != 0
            places = max(len(words) - n + 1, 0)
            wanted = np.logical_and.reduce([known[i : i + places] for i in range(n)])
            if bitmap is not None and places:
                at = bitmap_place(permuted(words, n - 1)[0], lang)
                frequent = (bitmap[at >> np.uint64(3)] >> (at & np.uint64(7)).astype(np.uint8)) & 1 == 1
                wanted &= frequent[:-1] & frequent[1:]
            found = tuple(values[wanted] for values in permuted(words, n))
            held.setdefault((lang, range_bits), []).append(found)
            size += len(found[0])
            if size >= HELD:
                yield pd.DataFrame([row for key, parts in held.items() for row in _filters(*key, parts)], columns=names)
                held, size = {}, 0
    yield pd.DataFrame([row for key, parts in held.items() for row in _filters(*key, parts)], columns=names)


def _merge(filters: pd.DataFrame, n: int, least: int) -> pd.DataFrame:
    """Merges the filters of one range and gives its frequent phrases."""
    lang, range_bits, quotient_range = filters.iloc[0][["lang", "range_bits", "quotient_range"]]
    bits = 64 - int(range_bits)
    columns = ["size", "slots", "remainders", "middle", "last", "counts"]
    merged = counted(*map(np.concatenate, zip(*[unpack(*row, bits) for row in filters[columns].itertuples(index=False)], strict=True)))
    key, middle, last, counts = (values[merged[3] >= least] for values in merged)
    if range_bits:
        key = key | np.uint64(int(quotient_range) << bits)
    words = phrase_words(key, middle, last, n)
    return pd.DataFrame({"lang": lang, "words": pd.Series(list(words), dtype=object), "n": counts.astype(np.int64), "bit": bitmap_place(key, lang).astype(np.int64)})


# ---------------------------------------------------------------------------
# Words


def _by_language(batches: Iterator[pd.DataFrame]) -> Iterator[tuple[str, bytes]]:
    """Texts of one language together, with a line feed after each."""
    for batch in batches:
        for lang, texts in batch.groupby("lang")["text"]:
            for part in slices(texts.tolist(), TEXT_AT_A_TIME):
                yield lang, b"\n".join([*part, b""])


def _word_counts(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    counts: dict[str, Counter] = {}

    def rows() -> pd.DataFrame:
        return pd.DataFrame([(lang, word, n) for lang, own in counts.items() for word, n in own.items() if word not in (b"", b"\n")], columns=["lang", "word", "n"])

    for lang, text in _by_language(batches):
        counts.setdefault(lang, Counter()).update(tokens(text))
        if sum(map(len, counts.values())) > HELD_WORDS:
            yield rows()
            counts.clear()
    yield rows()


def _numbered_text(batches: Iterator[pd.DataFrame], numbers) -> Iterator[pd.DataFrame]:
    """The numbers of each text's words, 0 for a rare word and for the end of a piece."""
    for lang, text in _by_language(batches):
        known = numbers.value.get(lang, {})
        found = np.array([known.get(word, 0) for word in tokens(text) if word], "<u4")
        yield pd.DataFrame({"lang": [lang], "words": [found.tobytes()]})


def _split_text(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        for row, lang, text in zip(batch["row"], batch["lang"], batch["text"], strict=True):
            words = [word for word in tokens(text) if word]
            for at in range(0, len(words), HELD_WORDS):
                part = words[at : at + HELD_WORDS]
                yield pd.DataFrame({"row": row, "lang": lang, "at": range(at, at + len(part)), "word": part})


def numbered_texts(texts: DataFrame, words: DataFrame, broadcast_words: int) -> DataFrame:
    """``lang`` and ``words``, the numbers of its frequent words as little-endian 32-bit integers.

    Up to ``broadcast_words`` frequent words go to every executor; more are joined with each text's words.
    """
    if words.count() <= broadcast_words:
        numbers: dict[str, dict[bytes, int]] = {}
        for lang, word, number in words.select("lang", "word", "number").toLocalIterator():
            numbers.setdefault(lang, {})[bytes(word)] = number
        return texts.mapInPandas(partial(_numbered_text, numbers=texts.sparkSession.sparkContext.broadcast(numbers)), "lang string, words binary")
    split = settle(texts.withColumn("row", F.monotonically_increasing_id())).mapInPandas(_split_text, "row long, lang string, at int, word binary")
    found = split.join(words.select("lang", "word", "number"), ["lang", "word"], "left").select("row", "lang", F.struct("at", F.coalesce("number", F.lit(0)).alias("number")).alias("x"))
    placed = found.groupBy("row", "lang").agg(F.array_sort(F.collect_list("x")).alias("x"))
    packed = F.pandas_udf(lambda rows: pd.Series([np.asarray(row, "<u4").tobytes() for row in rows]), "binary")
    return placed.select("lang", packed(F.col("x.number")).alias("words"))


def frequent_bitmap(phrases: DataFrame) -> np.ndarray:
    """One bit for the place of each frequent phrase.  Spark packs the bits, so that at most 16 MB come
    to the driver, however many phrases there are."""
    place = F.col("bit") + 1
    blocks = phrases.groupBy(F.bitmap_bucket_number(place).alias("block")).agg(F.bitmap_construct_agg(F.bitmap_bit_position(place)).alias("bits"))
    bitmap = np.zeros((1 << BITMAP_BITS) // 8, np.uint8)
    for block, bits in blocks.toLocalIterator():
        bitmap[(block - 1) * len(bits) : block * len(bits)] = np.frombuffer(bits, np.uint8)
    return bitmap


# ---------------------------------------------------------------------------
# Scores


def frequent_phrases(docs: DataFrame, least: int = LEAST_COUNT, broadcast_words: int = BROADCAST_WORDS) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Frequent words (``lang``, ``word``, ``number``), frequent phrases of one to five words (``lang``, ``words``, ``n``), and
    the number of all word occurrences of each ``lang`` (``total``)."""
    texts = docs.select(F.coalesce(F.col("lang").cast("string"), F.lit("und")).alias("lang"), F.col("text").cast("binary").alias("text")).filter("text IS NOT NULL")
    counts = settle(texts.mapInPandas(_word_counts, "lang string, word binary, n long").groupBy("lang", "word").agg(F.sum("n").alias("n")))
    range_bits = F.greatest(F.ceil(F.log2(F.col("total") / RANGE_SIZE)), F.lit(0)).cast("int")
    totals = settle(counts.groupBy("lang").agg(F.sum("n").alias("total")).withColumn("range_bits", range_bits))
    words = settle(numbered(counts.filter(F.col("n") >= least), "lang", ["word"]).select("lang", "word", "n", (F.col("place") + 1).alias("number")))
    corpus = settle(join_counted(numbered_texts(texts, words, broadcast_words), totals.drop("total"), ["lang"], "inner"))

    phrases, bitmap = words.select("lang", F.array("number").alias("words"), "n"), None
    for n in range(2, LONGEST + 1):
        filters = corpus.mapInPandas(partial(_count_shared, n=n, bitmap=bitmap), FILTERS)
        found = settle(filters.groupBy("lang", "quotient_range").applyInPandas(partial(_merge, n=n, least=least), "lang string, words array<long>, n long, bit long"))
        phrases = phrases.union(found.drop("bit"))
        bitmap = docs.sparkSession.sparkContext.broadcast(frequent_bitmap(found))
    return words, settle(phrases), totals


def _count_shared(batches: Iterator[pd.DataFrame], n: int, bitmap) -> Iterator[pd.DataFrame]:
    return _count(batches, n, bitmap and bitmap.value)


def top_phrases(docs: DataFrame, least: int = LEAST_COUNT, top: int = PHRASES_PER_LANGUAGE, broadcast_words: int = BROADCAST_WORDS) -> DataFrame:
    """The ``top`` phrases of each language whose words belong together most.

    Texts end a piece at ``.,;:!?`` and line ends, and no phrase crosses a piece.  A phrase of two to five words
    that occurs ``a`` times, at least ``least``, is cut into a first part that occurs ``l`` times and a rest that
    occurs ``r`` times; with ``n`` words in the language, its score is 1000 * a * n / (l * r), rounded down, at the cut
    that scores lowest, the earliest of equal ones.  A phrase is left out if a longer one holds every
    occurrence of it.  Returns ``lang``, ``rank``, ``phrase``, ``a``, ``l``, ``r``, ``n`` and ``score``, by score, then ``a``, then phrase.
    A null text has no words, and a null language is ``und``.  Repeated rows count each time.
    """
    words, phrases, totals = frequent_phrases(docs, least, broadcast_words)
    size = F.size("words")
    candidates = phrases.filter(size > 1)
    longer = phrases.filter(size > 2)
    held = longer.select("lang", F.slice("words", 1, size - 1).alias("words"), "n").union(longer.select("lang", F.slice("words", 2, size - 1).alias("words"), "n"))
    kept = candidates.join(held, ["lang", "words", "n"], "left_anti")

    cut = F.explode(F.sequence(F.lit(1), size - 1)).alias("cut")
    cuts = kept.select("lang", "words", F.col("n").alias("a"), cut).select("*", F.slice("words", F.lit(1), F.col("cut")).alias("first"), F.slice("words", F.col("cut") + 1, size).alias("rest"))
    part = lambda name, n: phrases.select("lang", F.col("words").alias(name), F.col("n").alias(n))
    scored = cuts.join(part("first", "l"), ["lang", "first"]).join(part("rest", "r"), ["lang", "rest"]).join(totals.select("lang", F.col("total").alias("n")), "lang")
    exact = lambda column: f"CAST({column} AS DECIMAL(18, 0))"
    score = F.expr(f"(1000BD * {exact('a')} * {exact('n')}) div ({exact('l')} * {exact('r')})")
    best = scored.groupBy("lang", "words", "a", "n").agg(F.min(F.struct(score.alias("score"), "cut", "l", "r")).alias("x")).select("lang", "words", "a", "n", "x.*")

    spelled = (
        best.select("*", F.posexplode("words").alias("at", "number")).join(words.select("lang", "number", "word"), ["lang", "number"])
        .groupBy("lang", "words", "a", "l", "r", "n", "score").agg(F.array_sort(F.collect_list(F.struct("at", F.col("word").cast("string").alias("word")))).alias("x"))
        .withColumn("phrase", F.array_join("x.word", " "))
    )
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    ranked = spelled.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= top)
    return ranked.select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score")
