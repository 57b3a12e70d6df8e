"""Small tables for the corpus operators.  All texts here are made up for the tests."""

from __future__ import annotations

import random

import pytest

ODD_TEXTS = [
    None, "", " \n\t", "word", "Two words", "é" * 5000, " " * 3000, "ab " * 4000, "\x01\x02 control", "日本語のテキスト", "12345", "a@b.c",
]


def prose(seed: int, n: int) -> str:
    """Made-up words; equal seeds give equal texts."""
    draw = random.Random(seed)
    return " ".join("".join(draw.choices("abcdefghijklmnoprstuv", k=draw.randint(2, 9))) for _ in range(n))


@pytest.fixture(scope="session")
def corpus(spark):
    """Odd texts, exact and near copies, a repeated row, a row without an id, and columns whose
    names the operators use themselves."""
    texts = ODD_TEXTS + [prose(i, 80) for i in range(12)]
    texts += [texts[12], texts[13] + " tail", texts[14].upper(), "start " + texts[15] + " " + texts[16]]
    rows = [(i, text, "en", 1.0, i) for i, text in enumerate(texts)]
    rows += [rows[20], (None, prose(99, 60), None, None, None)]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, score double, text_hash long").repartition(3).persist()


@pytest.fixture(scope="session")
def empty(corpus):
    return corpus.filter("doc_id < 0")
