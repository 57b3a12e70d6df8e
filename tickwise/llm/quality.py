"""Quality rules for whole texts: length, and repetition found with a suffix array.

The suffix array is built over the words of each text.  Neighbouring suffixes and their
longest common prefixes give, for every word, the longest passage that starts there and
is found again in the same text.  The union of those passages is the repeated part.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickwise.llm.common import free_name

#: Words that are sorted together in one suffix array, unless a single text has more.
WORDS_PER_ARRAY = 500_000

SYMBOLS = np.isin(np.arange(256), list(b"#*$%&|<>"))

MEASURES = (
    "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
    "base_failed boolean, kept boolean, repeated_fraction double, longest_repeat long"
)


@dataclass(frozen=True)
class QualityRules:
    """A text is kept when it passes every rule.

    A text fails the base rules with fewer than ``min_words`` words, or with more than
    ``max_repeat_percent`` percent of its words in three-word windows found twice or more.
    The repetition rules look at passages of at least ``min_passage`` words found twice or
    more: together they may hold at most ``max_repeated_fraction`` of the characters, and
    the longest at most ``max_longest_fraction`` of them.  These limits are the ones that Gopher
    (Rae et al., 2021) sets for repeated runs of 8 and of 10 words.
    """

    min_words: int = 50
    max_repeat_percent: int = 50
    min_passage: int = 8
    max_repeated_fraction: float = 0.12
    max_longest_fraction: float = 0.10


def longest_repeats(words: np.ndarray) -> np.ndarray:
    """For each position of an integer sequence, the length of the longest run from there
    that also starts at another position; runs of one or two items count as 0.

    Suffixes are sorted by prefix doubling, where only suffixes that still tie are sorted
    again.  The ranks kept from each doubling give the common prefix of neighbours.
    """
    n = len(words)
    order = np.argsort(words, kind="stable")
    rank, levels = np.empty(n, np.int64), []
    slots, keys, length = np.arange(n), words[order], 1
    while len(slots):
        new = np.ones(len(slots), bool)
        new[1:] = keys[1:] != keys[:-1]
        starts = slots[np.maximum.accumulate(np.where(new, np.arange(len(slots)), 0))]
        rank[order[slots]] = starts
        levels.append(rank.astype(np.int32))
        tied = ~new
        tied[:-1] |= ~new[1:]
        slots, starts = slots[tied], starts[tied]
        at = order[slots]
        after = at + length
        keys = starts * (n + 1) + np.where(after < n, rank[np.minimum(after, n - 1)] + 1, 0)
        sort = np.argsort(keys, kind="stable")
        keys, order[slots] = keys[sort], at[sort]
        length *= 2
    repeats = np.zeros(n, np.int64)
    if len(levels) < 2:
        return repeats
    pairs = np.flatnonzero(levels[1][order[1:]] == levels[1][order[:-1]])
    left, right = order[pairs], order[pairs + 1]
    common = np.zeros(len(pairs), np.int64)
    for level in range(len(levels) - 1, -1, -1):
        a, b = left + common, right + common
        inside = np.maximum(a, b) < n
        same = inside & (levels[level][np.minimum(a, n - 1)] == levels[level][np.minimum(b, n - 1)])
        common += same.astype(np.int64) << level
    common[common < 3] = 0
    np.maximum.at(repeats, left, common)
    np.maximum.at(repeats, right, common)
    return repeats


def covered(lengths: np.ndarray) -> np.ndarray:
    """Marks positions inside any run that starts at i and has ``lengths[i]`` items."""
    at = np.flatnonzero(lengths)
    edges = np.bincount(at, minlength=len(lengths) + 1) - np.bincount(at + lengths[at], minlength=len(lengths) + 1)
    return edges.cumsum()[:-1] > 0


def measure(texts: list[bytes], rules: QualityRules) -> pd.DataFrame:
    """The measures of each UTF-8 text, in the columns of ``MEASURES``.

    ``repeated_fraction`` is a share of the characters in words; ``longest_repeat`` counts words.
    """
    rows, numbers, sizes, chars = [], [], [], []
    for text in texts:
        words = text.split()
        seen: dict[bytes, int] = {}
        numbers.append(np.fromiter((seen.setdefault(w, len(seen)) for w in words), np.int64, len(words)))
        sizes.append(len(words))
        data = np.frombuffer(b"".join(words), np.uint8)
        lines = [line for line in text.split(b"\n") if line and not line.isspace()]
        before = np.concatenate([[0], ((data & 0xC0) != 0x80).cumsum()])
        chars.append(np.diff(before[np.cumsum([0, *map(len, words)])]))
        rows.append((len(words), int(before[-1]), int(SYMBOLS[data].sum()), len(lines) - len(set(lines))))
    repeated = np.zeros((len(texts), 4), np.int64)
    start = 0
    while start < len(texts):
        end, held = start, 0
        while end < len(texts) and (not held or held + sizes[end] <= WORDS_PER_ARRAY):
            held += sizes[end]
            end += 1
        if held:
            # Words of different texts get different numbers, so no repeat crosses texts.
            owner = np.repeat(np.arange(end - start), sizes[start:end])
            base = np.concatenate([[0], np.cumsum(sizes[start:end])])[:-1]
            longest = longest_repeats(np.concatenate(numbers[start:end]) + base[owner])
            passages = np.where(longest >= rules.min_passage, longest, 0)
            repeated[start:end, 0] = np.bincount(owner, covered(np.where(longest >= 3, 3, 0)), end - start)
            before = np.concatenate([[0], np.concatenate(chars[start:end]).cumsum()])
            repeated[start:end, 1] = np.bincount(owner, covered(passages) * np.diff(before), end - start)
            np.maximum.at(repeated[start:end, 2], owner, longest)
            np.maximum.at(repeated[start:end, 3], owner, before[np.arange(held) + passages] - before[:-1])
        start = end
    out = pd.DataFrame(rows, columns=["n_words", "word_chars", "n_symbols", "n_dup_lines"])
    out["n_repeat_words"] = repeated[:, 0]
    out["base_failed"] = (out.n_words < rules.min_words) | (
        100 * out.n_repeat_words > rules.max_repeat_percent * out.n_words
    )
    size = np.maximum(out.word_chars, 1)
    fraction = repeated[:, 1] / size
    out["kept"] = ~out.base_failed & (fraction <= rules.max_repeated_fraction) & (
        repeated[:, 3] <= rules.max_longest_fraction * size
    )
    out["repeated_fraction"], out["longest_repeat"] = fraction, repeated[:, 2]
    return out


def quality(text: Column, rules: QualityRules = QualityRules()) -> Column:
    """A struct of the measures and the verdict for a text column.

    Words are runs of characters other than ASCII white space.  A null text has no words
    and fails.  Repeated rows are judged alike, each by itself.
    """

    @F.pandas_udf(MEASURES)
    def judge(texts: pd.Series) -> pd.DataFrame:
        return measure([text if text is not None else b"" for text in texts], rules)

    return judge(text.cast("binary"))


def quality_report(docs: DataFrame, rules: QualityRules = QualityRules()) -> DataFrame:
    """One row for each row of ``docs``: ``doc_id`` and the columns of ``MEASURES``."""
    return docs.select("doc_id", quality(F.col("text"), rules).alias("measured")).select("doc_id", "measured.*")


def keep_good(docs: DataFrame, rules: QualityRules = QualityRules()) -> DataFrame:
    """The rows of ``docs`` that pass the rules, with their columns unchanged."""
    verdict = free_name(docs, "quality")
    return docs.withColumn(verdict, quality(F.col("text"), rules)).filter(F.col(verdict)["kept"]).drop(verdict)
