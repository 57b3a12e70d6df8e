"""Operators on single texts against plain versions of the same rules."""

from __future__ import annotations

import hashlib
import os
from collections import Counter
from time import perf_counter

import numpy as np
import pytest

from tickwise.llm import bpe, language, quality, token_counts
from tickwise.llm.queries import ranks_path

from .conftest import prose


def by_id(df) -> dict:
    return {row["doc_id"]: row for row in df.collect()}


def test_round_trip_gives_every_text_back_and_equals_tiktoken(corpus, empty):
    import tiktoken

    own = tiktoken.Encoding("own", pat_str=bpe.SPLIT, mergeable_ranks=bpe.read_ranks(ranks_path()), special_tokens={})
    found = bpe.round_trip(corpus, ranks_path()).collect()
    texts = {row["doc_id"]: row["text"] or "" for row in corpus.collect()}
    assert len(found) == corpus.count()
    for row in found:
        ids = own.encode_ordinary(texts[row["doc_id"]])
        assert row["n_tokens"] == len(ids)
        assert row["ids_sha256"] == hashlib.sha256(np.array(ids, "<u4").tobytes()).hexdigest()
        assert row["decoded_sha256"] == hashlib.sha256(texts[row["doc_id"]].encode()).hexdigest()
    assert bpe.round_trip(empty, ranks_path()).count() == 0


def test_encoded_column_decodes_again(spark, corpus):
    encode, decode = bpe.encoder(spark, ranks_path()), bpe.decoder(spark, ranks_path())
    wrong = corpus.select("text", encode("text").alias("ids")).select("text", decode("ids").cast("string").alias("back"))
    assert wrong.filter("coalesce(text, '') != back").count() == 0


def test_quality_measures_equal_a_count_of_windows(corpus, empty):
    texts = {row["doc_id"]: (row["text"] or "").encode() for row in corpus.collect()}
    for row in quality.quality_report(corpus).collect():
        words = texts[row["doc_id"]].split()
        windows = Counter(tuple(words[i : i + 3]) for i in range(len(words) - 2))
        inside = {i + k for i in range(len(words) - 2) if windows[tuple(words[i : i + 3])] > 1 for k in range(3)}
        assert (row["n_words"], row["n_repeat_words"]) == (len(words), len(inside))
        assert row["base_failed"] == (len(words) < 50 or 100 * len(inside) > 50 * len(words))
        assert row["kept"] <= (not row["base_failed"])
    kept = quality.keep_good(corpus)
    assert kept.columns == corpus.columns and 0 < kept.count() < corpus.count()
    assert quality.keep_good(empty).count() == 0


def test_repeated_passages_fail_texts_that_pass_the_base_rules():
    passage = prose(1, 100)
    texts = [" ".join([prose(2, 300), passage, prose(3, 300), passage, passage, passage]), prose(4, 950) + " " + " ".join(prose(4, 950).split()[:50]), prose(5, 1000)]
    found = quality.measure([text.encode() for text in texts], quality.QualityRules())
    assert not found["base_failed"].any()
    assert found["kept"].tolist() == [False, True, True]
    words = texts[0].split()
    assert found["repeated_fraction"][0] == pytest.approx(4 * len(passage.replace(" ", "")) / sum(map(len, words)))


@pytest.mark.parametrize("n", [0, 1, 40])
def test_longest_repeats_equal_brute_force(n):
    items = np.random.default_rng(n).integers(0, 3, n)
    found = quality.longest_repeats(items) if n else []
    for i, length in enumerate(found):
        best = 0
        for j in range(n):
            k = 0
            while j != i and max(i, j) + k < n and items[i + k] == items[j + k]:
                k += 1
            best = max(best, k)
        assert length == (best if best >= 3 else 0)


def test_language_is_right_for_documents_it_never_saw(spark):
    docs = spark.read.parquet(f"{os.environ['TEST_DATA_DIR']}/sf0.01/documents.parquet")
    found = language.identify(docs).filter("held_out").join(docs.select("doc_id", "lang"), "doc_id").collect()
    assert len(found) > 100
    assert sum(row["lang"] == row["lang_pred"] for row in found) > 0.95 * len(found)


def test_texts_without_letters_have_no_language(corpus, empty):
    found = by_id(language.identify(corpus))
    assert {found[i]["lang_pred"] for i in (0, 1, 2, 6, 10)} == {"und"}
    assert found[3]["lang_pred"] == "en" and 0 <= found[3]["score"] <= 1
    assert language.identify(empty).count() == 0


def test_numerals_are_no_letters():
    assert language.LETTERS.findall("½ ² Ⅷ ٣ x2y été 一") == ["x", "y", "été", "一"]


def test_limits_equal_direct_sums(spark):
    lengths = [0, 0, 3, 3, 5, 4096, 9000]
    rows = token_counts.context_limits(token_counts.length_histogram(spark.createDataFrame([(n,) for n in lengths], "n_tokens long"))).collect()
    assert {row["n_tokens"] for row in rows} == set(lengths)
    for row in rows:
        limit = row["n_tokens"]
        assert row["truncated_tokens"] == sum(min(n, limit) for n in lengths)
        assert row["docs_over"] == sum(n > limit for n in lengths)
        assert row["quantile"] == pytest.approx(sum(n <= limit for n in lengths) / len(lengths))


def test_letter_runs_are_found_fast():
    odd = "x½y Ⅷ ab_c 9été 一٣ 𝒜½"
    assert language.letter_runs(odd) == language.LETTERS.findall(odd)
    text, times = "plain words, été and 12 more; " * 5_000, []
    for find in (language.LETTERS.findall, language.letter_runs):
        start = perf_counter()
        words = find(text)
        times.append(perf_counter() - start)
        assert len(words) == 25_000
    assert times[1] < times[0] / 4
