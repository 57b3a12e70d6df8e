"""Near-duplicate embeddings against all pairs."""

from __future__ import annotations

import numpy as np
import pytest

from tickwise.llm import embedding_duplicates

SCHEMA = "vec_id long, embedding array<float>, label int, copies int, low string"


def all_pairs(rows: list[tuple], similar: float) -> dict[int, tuple[int, int]]:
    """The number of links and the smallest id reached, for each id."""
    usable = [(i, np.array(v, float), label) for i, v, label, *_ in rows if v and label is not None and None not in v and np.isfinite(v).all() and any(v)]
    links = {i: set() for i, *_ in rows}
    for i, v, label in usable:
        for j, w, other in usable:
            if i != j and label == other and len(v) == len(w) and v @ w / np.linalg.norm(v) / np.linalg.norm(w) >= similar:
                links[i].add(j)
    lowest = {i: i for i in links}
    for _ in links:
        lowest = {i: min([lowest[i], *(lowest[j] for j in links[i])]) for i in links}
    return {i: (len(links[i]), lowest[i]) for i in links}


def small_table(spark, copies: int = 30):
    """Made-up vectors: single ones, groups of near copies, equal ones, chains and odd rows."""
    draw = np.random.default_rng(5)
    base = draw.normal(size=(60, 16))
    vectors = [*base]
    vectors += [base[0] + draw.normal(size=16) * 0.05 for _ in range(copies)]
    vectors += [base[i % 9] + draw.normal(size=16) * draw.uniform(0.05, 0.5) for i in range(60)]
    vectors += [base[3] * 7] * 5
    rows = [(i, [float(np.float32(x)) for x in v], int(i % 11 == 0), None, None) for i, v in enumerate(vectors)]
    bad = [None, [], [0.0] * 16, [float("nan")] * 16, [float("inf")] + [1.0] * 15, [None] + [1.0] * 15, [1.0] * 5, [1e30] * 5, [1e-30] * 16]
    rows += [(1000 + i, v, 0, 1, "x") for i, v in enumerate(bad)]
    rows += [(2000 + i, rows[0][1], None, 1, "x") for i in range(2)]
    return rows, spark.createDataFrame(rows, SCHEMA).repartition(4)


def test_widest_margin_equals_all_pairs(spark, monkeypatch):
    monkeypatch.setattr(embedding_duplicates, "BLOCK", 7)
    rows, vectors = small_table(spark)
    wanted = all_pairs(rows, 0.93)
    found = embedding_duplicates.near_duplicates(vectors, margin=(1 - 0.93**2) ** 0.5).collect()
    assert {row["vec_id"]: (row["n_links"], row["component_id"]) for row in found} == wanted
    assert all(row["kept"] == (row["vec_id"] == row["component_id"]) for row in found) and len(found) == len(rows)


def test_default_margin_finds_nearly_all_links_and_no_others(spark):
    rows, vectors = small_table(spark, 300)
    wanted = all_pairs(rows, 0.93)
    found = {row["vec_id"]: row["n_links"] for row in embedding_duplicates.near_duplicates(vectors).collect()}
    assert all(found[i] <= n for i, (n, _) in wanted.items())
    assert sum(found.values()) >= 0.98 * sum(n for n, _ in wanted.values())


@pytest.mark.parametrize("rows", [[], [(1, [1.0, 2.0], 3, None, None)], [(1, None, None, None, None)]])
def test_tables_without_pairs(spark, rows):
    found = embedding_duplicates.near_duplicates(spark.createDataFrame(rows, SCHEMA)).collect()
    assert [tuple(row) for row in found] == [(row[0], 0, row[0], True) for row in rows]


def test_repeated_rows_and_ids(spark):
    near = [1.0, 0.1]
    rows = [(1, [1.0, 0.0]), (1, [1.0, 0.0]), (2, near), (None, near), (7, [0.0, 1.0]), (7, near)]
    found = embedding_duplicates.near_duplicates(spark.createDataFrame([(i, v, 0, 0, "") for i, v in rows], SCHEMA))
    assert sorted(tuple(row) for row in found.collect() if row[0] is not None) == [
        (1, 2, 1, True), (1, 2, 1, True), (2, 2, 1, False), (7, 0, 1, False), (7, 2, 1, False)]
    assert [tuple(row) for row in found.filter("vec_id IS NULL").collect()] == [(None, 0, None, True)]
