"""Language identification by words first, then by ever shorter letter sequences.

A word seen in training counts with its log frequency in each language.  An unseen word
backs off: to its sequences of four letters, if any of them is known, else of three, two
and one.  The scores of all words of a text add up, and the best language wins.
"""

from __future__ import annotations

import re
import sys
import unicodedata
from dataclasses import dataclass
from uuid import uuid4

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickwise.llm.common import free_name, once_per_worker, slices

UNDETERMINED = "und"
LONGEST_SEQUENCE = 4

#: Unseen words whose scores a Python worker keeps; beyond it the memory starts afresh.
REMEMBERED_WORDS = 600_000

#: Characters whose words are looked up together, unless a single text has more.
TEXT_AT_A_TIME = 1_000_000

#: Runs of letters.  Python's word characters also hold numerals such as ½ and Ⅷ.
_NUMERALS = "".join(c for c in map(chr, range(sys.maxunicode + 1)) if unicodedata.category(c) in ("No", "Nl"))
LETTERS = re.compile(rf"[^\W\d_{_NUMERALS}]+")
_LETTERS_AND_NUMERALS = re.compile(r"[^\W\d_]+")


def letter_runs(text: str) -> list[str]:
    """What ``LETTERS`` finds in a text.  It tries every character against hundreds of numerals, so only runs that
    hold one are left to it."""
    runs = _LETTERS_AND_NUMERALS.findall(text)
    if not runs or "".join(runs).isalpha():
        return runs
    return [word for run in runs for word in ([run] if run.isalpha() else LETTERS.findall(run))]


@dataclass(frozen=True)
class Training:
    """Bounds of what the model is fitted on and of its size.

    About ``docs_per_language`` labelled texts of each language are used, chosen by a hash
    of their id; the commonest ``words`` words and ``sequences`` letter sequences of each
    language make the model.
    """

    docs_per_language: int = 1_000
    words: int = 20_000
    sequences: int = 10_000


class Model:
    """Log frequencies per language of words and of letter sequences.

    A word's letter sequences include a space before and after it, so beginnings and
    endings count as such.
    """

    def __init__(self, languages: list[str], words: dict[str, np.ndarray], sequences: dict[str, np.ndarray]):
        self.languages, self.words = languages, words
        self.place = {letters: i for i, letters in enumerate(sequences)}
        self.sequences = np.array(list(sequences.values())).reshape(len(sequences), len(languages))

    def back_off(self, words: list[str]) -> np.ndarray:
        """For each word, the mean score of its longest letter sequences that are known."""
        scores, pending = np.zeros((len(words), len(self.languages))), range(len(words))
        find = self.place.get
        for size in range(LONGEST_SEQUENCE, 0, -1):
            found, places, counts, rest = [], [], [], []
            for i in pending:
                padded = f" {words[i]} "
                known = [p for at in range(len(padded) - size + 1) if (p := find(padded[at : at + size])) is not None]
                if known:
                    found.append(i)
                    places += known
                    counts.append(len(known))
                else:
                    rest.append(i)
            if found:
                starts = np.cumsum([0, *counts[:-1]])
                scores[found] = np.add.reduceat(self.sequences[places], starts) / np.array(counts)[:, None]
            pending = rest
        return scores


class Scorer:
    """Scores whole texts; holds the word scores of one worker as rows of a matrix."""

    def __init__(self, model: Model):
        self.model = model
        self.start()

    def start(self) -> None:
        self.row = {word: i for i, word in enumerate(self.model.words)}
        self.scores = np.zeros((len(self.row) + REMEMBERED_WORDS, len(self.model.languages)))
        if self.row:
            self.scores[: len(self.row)] = np.stack(list(self.model.words.values()))

    def learn(self, words: list[str]) -> None:
        start = len(self.row)
        self.row.update(zip(words, range(start, start + len(words)), strict=True))
        if len(self.row) > len(self.scores):  # one batch with more unseen words than are kept
            self.scores = np.concatenate([self.scores, np.zeros((len(self.row), self.scores.shape[1]))])
        self.scores[start : len(self.row)] = self.model.back_off(words)

    def predict(self, texts: list[str | None]) -> list[tuple[str, float]]:
        if not self.model.languages:
            return [(UNDETERMINED, 0.0)] * len(texts)
        if len(self.row) >= len(self.model.words) + REMEMBERED_WORDS:
            self.start()
        cut = [letter_runs(text.lower()) if text else [] for text in texts]
        row, out = self.row, []
        self.learn([word for word in set().union(*cut) if word not in row])
        for words in cut:
            if not words:
                out.append((UNDETERMINED, 0.0))
                continue
            total = self.scores[[row[word] for word in words]].sum(axis=0)
            out.append((self.model.languages[int(total.argmax())], float(1 / np.exp(total - total.max()).sum())))
        return out


def _table(counts: DataFrame, item: str, languages: list[str], most: int) -> dict[str, np.ndarray]:
    """Log frequencies with add-one smoothing of each language's commonest items."""
    by_count = Window.partitionBy("lang").orderBy(F.desc("n"), item)
    kept = counts.withColumn("place", F.row_number().over(by_count)).filter(F.col("place") <= most)
    rows = kept.select(item, "lang", "n").toPandas()
    wide = rows.pivot(index=item, columns="lang", values="n").reindex(columns=languages).fillna(0).sort_index()
    values = np.log((wide.to_numpy(float) + 1) / (wide.to_numpy(float).sum(axis=0) + len(wide) + 1))
    return dict(zip(wide.index, values, strict=True))


def fit(docs: DataFrame, training: Training = Training()) -> Model:
    """Learns from ``text`` and ``lang`` of a bounded sample of ``docs``.

    Rows without text, label or letters teach nothing.  Without any labelled text the
    model knows no language and every prediction is ``und``.
    """
    labelled = docs.select("doc_id", "text", "lang").filter("text IS NOT NULL AND lang IS NOT NULL")
    sizes = {row["lang"]: row["count"] for row in labelled.groupBy("lang").count().collect()}
    languages = sorted(sizes)
    if not languages:
        return Model([], {}, {})
    share = F.create_map(*[F.lit(x) for lang, n in sizes.items() for x in (lang, training.docs_per_language / n)])
    draw = F.pmod(F.xxhash64("doc_id"), F.lit(1_000_003)) / F.lit(1_000_003.0)
    words = (
        labelled.filter(draw < share[F.col("lang")])
        .select("lang", F.explode(F.regexp_extract_all(F.lower("text"), F.lit(r"\p{L}+"), F.lit(0))).alias("word"))
        .groupBy("lang", "word")
        .agg(F.count("*").alias("n"))
        .persist()
    )
    padded = F.concat(F.lit(" "), F.col("word"), F.lit(" "))

    def cuts(size: int) -> Column:
        places = F.sequence(F.lit(1), F.greatest(F.length(padded) - (size - 1), F.lit(1)))
        return F.transform(places, lambda i: F.substring(padded, i, F.lit(size)))

    sequences = (
        words.select("lang", "n", F.explode(F.concat(*map(cuts, range(1, LONGEST_SEQUENCE + 1)))).alias("letters"))
        .groupBy("lang", "letters")
        .agg(F.sum("n").alias("n"))
    )
    model = Model(
        languages,
        _table(words, "word", languages, training.words),
        _table(sequences, "letters", languages, training.sequences),
    )
    words.unpersist()
    return model


def detector(docs: DataFrame, training: Training = Training()):
    """Fits on ``docs`` and returns a function from a text column to a struct of
    ``lang_pred`` and ``score``, the probability of that language among those learned."""
    shared, version = docs.sparkSession.sparkContext.broadcast(fit(docs, training)), uuid4().hex

    @F.pandas_udf("lang_pred string, score double")
    def detect(texts: pd.Series) -> pd.DataFrame:
        scorer = once_per_worker("language scorer", version, lambda: Scorer(shared.value))
        found = [row for part in slices(texts.tolist(), TEXT_AT_A_TIME) for row in scorer.predict(part)]
        return pd.DataFrame(found, columns=["lang_pred", "score"])

    return detect


def held_out(doc_id: Column) -> Column:
    """A quarter of all documents, by a checksum of their id, is never learned from."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 4 == 2, F.lit(False))


def identify(docs: DataFrame, training: Training = Training()) -> DataFrame:
    """The language of every text of ``docs``, learned from the labels of three quarters.

    Returns ``doc_id``, ``held_out``, ``lang_pred`` and ``score``, one row for each row of
    ``docs``.  A text that is null or has no letter is ``und`` with score 0.
    """
    detect = detector(docs.filter(~held_out(F.col("doc_id"))), training)
    found = free_name(docs, "found")
    return docs.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), detect("text").alias(found)).select(
        "doc_id", "held_out", f"{found}.*"
    )
