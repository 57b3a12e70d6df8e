"""Phrases against counts of every phrase of a small corpus."""

from __future__ import annotations

import random
import re
from collections import Counter

import numpy as np
from pyspark.sql import functions as F

from tickwise.llm import phrases


def by_hand(rows: list[tuple], least: int, top: int) -> list[tuple]:
    counts, totals = {}, Counter()
    for lang, text in rows:
        lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\n-\r]", lowered):
            words = re.findall(r"[^ \t]+", piece)
            totals[lang or "und"] += len(words)
            own = counts.setdefault(lang or "und", Counter())
            own.update(tuple(words[i : i + n]) for n in range(1, 6) for i in range(len(words) - n + 1))
    found = []
    for lang, own in counts.items():
        frequent = {phrase: n for phrase, n in own.items() if n >= least and len(phrase) > 1}
        covered = {p[i : i + n] for p, a in frequent.items() for n in range(2, len(p)) for i in range(len(p) - n + 1) if a >= frequent.get(p[i : i + n], 0)}
        scored = []
        for phrase, a in frequent.items():
            if phrase not in covered:
                score, cut = min((1000 * a * totals[lang] // (own[phrase[:k]] * own[phrase[k:]]), k) for k in range(1, len(phrase)))
                scored.append((-score, -a, " ".join(phrase).encode(), own[phrase[:cut]], own[phrase[cut:]]))
        found += [(lang, rank, text.decode(), -a, l, r, totals[lang], -score) for rank, (score, a, text, l, r) in enumerate(sorted(scored)[:top], 1)]
    return sorted(found)


def made_up_rows() -> list[tuple]:
    draw = random.Random(3)
    words = [*"abcdefgh", "É", "Zoo", "\x01x", "don't", "日本"]
    texts = [draw.choice(["red green blue yellow black", "New York City", "a b a b a b"]) + draw.choice([" ", ". ", "\t", "  "]) + " ".join(draw.choices(words, k=draw.randint(0, 25))) for _ in range(400)]
    texts += ["one, two" * 30, "x " * 3000, "the same words " * 40, "\r\n,\v\f", "", None]
    return [(draw.choice(["en", "en", "en", "fr", None, "und"]), text) for text in texts]


def test_phrases_equal_counts_of_all(spark, monkeypatch):
    monkeypatch.setattr(phrases, "RANGE_SIZE", 500)
    rows = made_up_rows()
    docs = spark.createDataFrame([(*row, 1, "x") for row in rows], "lang string, text string, words int, n string").repartition(6)
    wanted = by_hand(rows, 12, 40)
    assert len(wanted) > 60
    assert sorted(tuple(row) for row in phrases.top_phrases(docs, 12, 40).collect()) == wanted
    assert sorted(tuple(row) for row in phrases.top_phrases(docs, 12, 40, broadcast_words=0).collect()) == wanted


def test_tables_without_phrases(spark, empty, corpus):
    assert phrases.top_phrases(empty).count() == 0
    assert phrases.top_phrases(corpus.withColumn("lang", F.lit(None).cast("string"))).filter("a < 100 OR lang != 'und'").count() == 0


def test_filters_hold_every_counter():
    draw = np.random.default_rng(1)
    words = draw.integers(1, 2**32, 5000, dtype=np.uint64).astype("<u4")
    for n in range(2, 6):
        found = phrases.permuted(words, n)
        assert (phrases.phrase_words(*found, n) == np.lib.stride_tricks.sliding_window_view(words, n)).all()
        counters = phrases.counted(*map(np.tile, found, [3] * 3), np.ones(3 * len(found[0]), np.int64))
        assert (counters[3] == 3).all() and len(counters[0]) == len(found[0])
        for size in (1, 2, 3, len(counters[0])):
            part = tuple(values[:size] for values in counters)
            assert all((a == b).all() for a, b in zip(phrases.unpack(*phrases.pack(*part, 64), 64), part, strict=True))
    # Equal permuted values with other last words stay two counters.
    key, other = np.full(4, 7, np.uint64), np.array([1, 2, 1, 2], np.uint64)
    assert phrases.counted(key, other, other, np.ones(4, np.int64))[3].tolist() == [2, 2]
