"""The dataset manifest against trees built one by one."""

from __future__ import annotations

from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from tickwise.llm import manifest

SCHEMA = "doc_id long, source string, lang string, n_chars long, text string, tree int, leaf string, block int"


def hashed(*parts: str) -> str:
    return sha256("".join(parts).encode()).hexdigest()


def climb(nodes: list[str], place: int, own: str) -> tuple[str, list[str]]:
    """The root above a node whose digest is taken as ``own``, and its siblings."""
    siblings = []
    while len(nodes) > 1:
        run = place // 8 * 8
        others = nodes[run : place] + nodes[place + 1 : run + 8]
        siblings += others
        own = hashed(*nodes[run:place], own, *nodes[place + 1 : run + 8])
        nodes = [hashed(*nodes[i : i + 8]) for i in range(0, len(nodes), 8)]
        place //= 8
    return own, siblings


def leaf(row: tuple, text: str | None) -> str:
    return hashed(*["-" if value is None else f"{len(str(value).encode())}:{value}" for value in (*row[:4], text)])


@pytest.mark.parametrize("sizes", [{"en": 1}, {None: 8, "de": 9}, {"en": 600, None: 3, "": 64, "Zz": 65, "é": 1, "a": 2, "b": 2, "c": 2, "d": 2, "e": 73}])
def test_every_proof_equals_its_own_tree(spark, monkeypatch, sizes):
    monkeypatch.setattr(manifest, "LEVELS", 2)
    monkeypatch.setattr(manifest, "LEAVES", 64)
    rows, n = [], 0
    for lang, size in sizes.items():
        for _ in range(size):
            n += 7
            rows.append((n % 5003, None if n % 4 else f"s{n % 3}", lang, None if n % 5 == 0 else n, [None, "", "Größe A", "text"][n % 4], 1, "x", 2))
    copy = F.when(F.col("doc_id") % 3 == 0, F.lower("text")).otherwise(F.col("text"))
    found = {row["doc_id"]: row for row in manifest.verify(spark.createDataFrame(rows, SCHEMA).repartition(5), copy).collect()}
    assert len(found) == len(rows)

    langs = sorted(sizes, key=lambda lang: (lang is not None, (lang or "").encode()))
    trees = {lang: sorted((row for row in rows if row[2] == lang), key=lambda row: row[0]) for lang in langs}
    leaves = {lang: [leaf(row, row[4]) for row in trees[lang]] for lang in langs}
    subroots = [climb(leaves[lang], 0, leaves[lang][0])[0] for lang in langs]
    root = climb(subroots, 0, subroots[0])[0]
    for at, lang in enumerate(langs):
        for place, row in enumerate(trees[lang]):
            text = row[4].lower() if row[4] and row[0] % 3 == 0 else row[4]
            top, siblings = climb(leaves[lang], place, leaf(row, text))
            folded, more = climb(subroots, at, top)
            assert tuple(found[row[0]]) == (row[0], leaves[lang][place], subroots[at], root, hashed(*siblings, *more), folded, folded == root)


def test_odd_and_empty_tables(spark, corpus, empty):
    docs = corpus.withColumns({"source": F.lit(None).cast("string"), "n_chars": F.length("text")})
    found = manifest.verify(docs, F.col("text")).collect()
    assert len(found) == docs.count() and all(row["verified"] for row in found)
    assert manifest.verify(docs.filter("doc_id < 0"), F.col("text")).count() == 0
