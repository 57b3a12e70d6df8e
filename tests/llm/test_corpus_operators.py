"""Operators that compare texts with each other, against brute force on small tables."""

from __future__ import annotations

import hashlib
import json
from collections import Counter
from itertools import combinations

from tickwise.llm import decontamination, near_duplicates, personal_data, repeated_text, tool_calls, url_filter
from tickwise.llm.common import components

from .conftest import prose


def test_near_duplicates_equal_all_pairs(corpus, empty):
    sets = {}
    for row in corpus.filter("doc_id IS NOT NULL").collect():
        words = (row["text"] or "").encode().lower().split()
        sets[row["doc_id"]] = {tuple(words[i : i + 5]) for i in range(len(words) - 4)} or ({tuple(words)} if words else set())
    group = {i: i for i in sets}
    for _ in sets:
        for a, b in combinations(sorted(sets), 2):
            if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]):
                group[a] = group[b] = min(group[a], group[b])
    found = near_duplicates.near_duplicates(corpus).collect()
    assert len(found) == corpus.count()
    for row in found:
        if row["doc_id"] is not None:
            assert (row["component_id"], row["n_shingles"]) == (group[row["doc_id"]], len(sets[row["doc_id"]]))
            assert row["kept"] == (group[row["doc_id"]] == row["doc_id"])
    assert near_duplicates.keep_first(empty).count() == 0


def test_documents_just_under_and_over_the_similarity(spark, monkeypatch):
    monkeypatch.setattr(near_duplicates, "BLOCK", 9)
    base = prose(700, 120).split()
    texts = []
    for seed in range(60):
        words = list(base)
        for k in range(2 + seed % 4):
            words[(seed * 7 + k * 23) % 120] = f"own{seed}x{k}"
        texts.append(" ".join(words))
    docs = spark.createDataFrame([(i, text) for i, text in enumerate(texts)], "doc_id long, text string")
    sets = [{tuple(text.split()[i : i + 5]) for i in range(116)} for text in texts]
    links = [(i, j) for i, j in combinations(range(60), 2) if 100 * len(sets[i] & sets[j]) >= 75 * len(sets[i] | sets[j])]
    group = list(range(60))
    for _ in range(60):
        for a, b in links:
            group[a] = group[b] = min(group[a], group[b])
    found = {row["doc_id"]: row["component_id"] for row in near_duplicates.near_duplicates(docs).collect()}
    assert [found[i] for i in range(60)] == group and 1 < len(set(group)) < 60


def test_repeated_rows_leave_one(spark):
    text, other = prose(710, 60), prose(711, 60)
    rows = [(1, text), (1, text), (None, text), (None, text), (None, other), (None, other), (3, text + " end"), (4, None), (5, ""), (6, "")]
    kept = near_duplicates.keep_first(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted(tuple(row) for row in kept if row[0]) == [(1, text), (4, None), (5, ""), (6, "")]
    assert [row[1] for row in kept if row[0] is None] == [other]


def test_components_of_a_long_chain(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(40)] + [(100, 101), (5, 5)], "a long, b long")
    found = {row["node"]: row["component"] for row in components(links).collect()}
    assert found == {i: 0 for i in range(1, 41)} | {101: 100}


def test_repeated_bytes_equal_brute_force(spark, empty):
    shared = prose(1, 60)
    texts = [None, "", shared, "x" + shared[:250] + "y" * 300, prose(2, 50) + shared[5:260] + "end", "é" * 300, prose(3, 100)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    raw = {i: (text or "").encode() for i, text in enumerate(texts)}
    count = Counter(data[i : i + 200] for data in raw.values() for i in range(len(data) - 199))
    found = {row["doc_id"]: row for row in repeated_text.without_repeats(docs).collect()}
    for key, data in raw.items():
        removed = bytearray(len(data))
        for i in range(len(data) - 199):
            if count[data[i : i + 200]] > 1:
                removed[i : i + 200] = b"\1" * 200
        kept = bytes(value for value, gone in zip(data, removed, strict=True) if not gone)
        assert (found[key]["n_bytes"], found[key]["n_removed"]) == (len(data), sum(removed))
        assert found[key]["kept_sha256"] == hashlib.sha256(kept).hexdigest()
    assert repeated_text.without_repeats(empty).count() == 0


def test_texts_that_share_an_id_or_have_none_keep_their_own_spans(spark):
    shared, lone, tail = prose(720, 60), prose(721, 200), prose(722, 200)
    rows = [(1, shared + " first"), (1, lone), (2, "second " + shared), (None, tail), (None, shared + " third"), (3, prose(723, 90)), (3, prose(723, 90))]
    found = repeated_text.without_repeats(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    kept = Counter((row["doc_id"], row["kept_sha256"]) for row in found)
    # The space after the shared passage is repeated too.
    expected = [(1, "first"), (1, lone), (2, "second "), (None, tail), (None, "third"), (3, ""), (3, "")]
    assert kept == Counter((key, hashlib.sha256(text.encode()).hexdigest()) for key, text in expected)


def test_passages_with_changed_words_are_leaks(spark, corpus, empty):
    item = prose(500, 30)
    changed = item.split()
    changed[7] = changed[19] = "other"
    docs = spark.createDataFrame(
        [(1, prose(7, 40) + " " + item.upper() + "! " + prose(8, 9)), (2, " ".join(changed)), (3, prose(9, 90)), (4, None), (5, item[:30])], "doc_id long, text string"
    )
    benchmark = spark.createDataFrame([(10, item), (10, item), (11, None), (12, "too short")], "item_id long, text string")
    assert {(row["doc_id"], row["item_id"]) for row in decontamination.leaks(docs, benchmark).collect()} == {(1, 10), (2, 10)}
    assert decontamination.without_leaks(corpus, benchmark).count() == corpus.count()
    assert decontamination.without_leaks(empty, benchmark).count() == 0


def test_three_changed_words_of_thirteen_hide_no_passage(spark):
    words = prose(600, 13).split()
    texts = [" ".join("other" if i in changed else word for i, word in enumerate(words)) for changed in combinations(range(13), 3)]
    docs = spark.createDataFrame([(i, f"{prose(601, 20)} {text} {prose(602, 20)}") for i, text in enumerate(texts)], "doc_id long, text string")
    benchmark = spark.createDataFrame([(1, " ".join(words)), (2, f"{prose(603, 15)} {' '.join(words)} {prose(604, 15)}")], "item_id long, text string")
    found = decontamination.leaks(docs, benchmark).collect()
    assert len(found) == 2 * len(texts) == 2 * 286
    assert all(20 <= row["first_word"] < row["last_word"] <= 32 for row in found)


def test_one_word_repeated_in_text_and_item(spark):
    docs = spark.createDataFrame([(1, "again " * 2000), (2, prose(605, 40))], "doc_id long, text string")
    benchmark = spark.createDataFrame([(1, "again " * 500), (2, "again " * 9 + "and " * 30)], "item_id long, text string")
    found = {(row["doc_id"], row["item_id"]): (row["first_word"], row["last_word"]) for row in decontamination.leaks(docs, benchmark).collect()}
    assert found[1, 1] == (0, 1999)
    assert found.keys() <= {(1, 1), (1, 2)}


def test_short_items_and_scripts_without_spaces(spark):
    # Made-up sentences.
    texts = ["So: what is two plus two? Four.", "what is two", "前の文。日本で一番高い山は富士山ですか。次の文", "ก่อน ภูเขาที่สูงที่สุดในโลก หลัง", None]
    items = ["What is two plus two", "日本で一番高い山は富士山ですか", "ภูเขาที่สูงที่สุดในโลก", "", "富士山"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    benchmark = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    found = {(row["doc_id"], row["item_id"]): (row["first_word"], row["last_word"]) for row in decontamination.leaks(docs, benchmark).collect()}
    assert found.keys() == {(0, 0), (2, 1), (3, 2), (2, 4)}
    assert found[0, 0] == (1, 5)


def test_personal_data_in_known_formats_and_behind_known_words(spark, corpus, empty):
    # Made-up identifiers.  Five announced numbers teach that "call" stands before phone numbers.
    texts = [f"please call +1 (200) 555-010{i} today" for i in range(5)]
    texts += ["please call 555-0199 today", "mail a.b@example.com or 10.0.0.256 or 10.0.0.25", "card 4111 1111 1111 1111, not 4111 1111 1111 1112", None]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {row["doc_id"]: row["spans"] for row in personal_data.personal_data_report(docs).collect()}
    assert found[0] == "phone:12:29"
    assert found[5] == "phone:12:20"
    assert found[6] == "email:5:20,ip:38:47"
    assert found[7] == "card:5:24"
    assert found[8] == ""
    masked = {row["doc_id"]: row["text"] for row in personal_data.mask_personal_data(docs).collect()}
    assert masked[5] == "please call [PHONE] today" and masked[8] is None
    kept = personal_data.mask_personal_data(corpus)
    assert kept.columns == corpus.columns and kept.count() == corpus.count()
    assert personal_data.mask_personal_data(empty).count() == 0


def spans_of(spark, texts: list[str]) -> list[str]:
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    return [row["spans"] for row in personal_data.personal_data_report(docs).orderBy("doc_id").collect()]


def test_a_known_value_is_found_wherever_it_occurs(spark):
    # Made-up texts around a well-known test card number.
    texts = ["card 4111111111111111 and 1234567812345678 4111111111111111.", "1234567812345678 (4111-1111-1111-1111)", "1234567812345678 4111111111111112"]
    assert spans_of(spark, texts) == ["card:5:21,card:43:59", "card:18:37", ""]


def test_ordinary_numbers_do_not_count_against_a_word(spark):
    # Made-up phone numbers.
    texts = [f"please call +1 (200) 555-010{i} today" for i in range(5)]
    texts += ["please call 555-0199 today", "call 3 times", "call 911", "call 24 hours", "call 7 people"]
    assert spans_of(spark, texts)[5:] == ["phone:12:20", "", "", "", ""]


def test_discovery_follows_a_chain_to_its_end(spark):
    # Made-up phone numbers.  Each word is trusted only once the word before it has made a number known.
    texts = ["call 555-0200"] + [f"call +1 (200) 555-010{i}" for i in range(5)]
    for n, word in enumerate(["dial", "ring", "phone", "text", "fax"]):
        texts += [f"{word} 555-020{n}", f"{word} 555-020{n + 1}"] + [f"{word} +1 (200) 555-010{i}" for i in range(4)]
    assert all(spans_of(spark, texts))


def test_url_verdicts(spark):
    urls = {
        "https://www.Example.com/en/a?x#y": ("www.example.com", "/en/a", "www.example.com/en/", "allow"),
        "http://m.example.com/en/a": ("m.example.com", "/en/a", "example.com/en/", "block"),
        "http://a.net/es/": ("a.net", "/es/", "net/es/", "block"),
        "http://casino-win.example.org/a": ("casino-win.example.org", "/a", None, "block"),
        "http://plain.org?q": ("plain.org", "", None, "allow"),
        "no scheme": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    for row in url_filter.judge_urls(pages).collect():
        assert tuple(row)[1:] == list(urls.values())[row["page_id"]]
    assert url_filter.judge_urls(pages.filter("page_id < 0")).count() == 0


def test_a_table_of_listed_hosts_is_split_when_it_is_long(spark, monkeypatch):
    monkeypatch.setattr(url_filter, "FILTER_KEYS", 50)
    pages = spark.createDataFrame([(i, f"http://Site{i % 900}.org/a") for i in range(1000)] + [(1000, None)], "page_id long, url string")
    listed = spark.createDataFrame([(f"SITE{i}.org",) for i in range(0, 1200, 3)] + [("site3.org",), (None,)], "host string")
    found = {row["page_id"]: row["verdict"] for row in url_filter.judge_urls(pages, listed).collect()}
    assert found == {i: "block" if i % 900 % 3 == 0 else "allow" for i in range(1000)} | {1000: "allow"}


def test_the_cascade_is_exact_for_every_key(spark):
    from pyspark.sql import functions as F

    keys = spark.range(5000).select(F.xxhash64("id").alias("first"), F.xxhash64("id", F.lit(1)).alias("second"), (F.col("id") % 5 == 0).alias("listed"))
    rows = keys.toPandas()
    cascade = url_filter.build_cascade(keys)
    assert len(cascade.filters) > 1
    assert (cascade.listed(rows["first"], rows["second"]) == rows["listed"]).all()


def test_tool_calls_are_linked_ordered_and_checked(spark):
    # Made-up calls: the second needs the first, the third and fourth need each other.
    schemas = {"add": {"properties": {"a": {"type": "integer"}}, "required": ["a"]}}
    calls = spark.createDataFrame(
        [(1, 1, "x", "add", '{"a": 1}'), (1, 1, "x", "add", '{"a": 1}'), (1, 3, "y", "add", '{"a": "$x"}'), (1, 5, "p", "add", '{"a": "$q"}'),
         (1, 7, "q", "add", '{"a": "$p"}'), (1, 9, "z", "add", '{"b": 2}'), (None, 1, "n", "add", "{}"), (2, 1, "x", "sub", None)],
        "conv_id long, turn long, call_id string, tool string, arguments string",
    )
    results = spark.createDataFrame([(1, 2, "x", '{"r": 1, "b": 2}'), (1, 4, "y", "text")], "conv_id long, turn long, call_id string, content string")
    found = {(row["conv_id"], row["call_id"]): row for row in tool_calls.link_tool_calls(calls, results, schemas).collect()}
    assert {key: row["step"] for key, row in found.items()} == {(1, "x"): 0, (1, "y"): 1, (1, "p"): None, (1, "q"): None, (1, "z"): 0, (2, "x"): 0}
    assert found[1, "x"]["message"] == '{"arguments":{"a":1},"id":"x","result":{"b":2,"r":1},"tool":"add"}'
    assert (found[1, "z"]["problem"], found[2, "x"]["problem"], found[1, "y"]["problem"]) == ("missing:a", "unknown_tool", None)
    assert tool_calls.link_tool_calls(calls.filter("conv_id > 5"), results, schemas).count() == 0


def test_odd_arguments_give_canonical_json(spark):
    # Made-up arguments: half a surrogate pair, numbers that are no JSON, and equal numbers written in two ways.
    texts = ['{"a":"\\ud800"}', '{"a":NaN}', '{"a":1.0}', '{"a":1}', '{"a":1e999}', '{"a":0.10}']
    calls = spark.createDataFrame([(1, i, f"c{i}", "t", text) for i, text in enumerate(texts)], "conv_id long, turn long, call_id string, tool string, arguments string")
    results = spark.createDataFrame([], "conv_id long, turn long, call_id string, content string")
    found = {row["turn"]: row for row in tool_calls.link_tool_calls(calls, results, {"t": {"properties": {"a": {}}}}).collect()}
    written = [json.loads(found[i]["message"])["arguments"] for i in range(len(texts))]
    assert written == [{"a": "\ud800"}, '{"a":NaN}', {"a": 1}, {"a": 1}, '{"a":1e999}', {"a": 0.1}]
    assert [found[i]["problem"] for i in range(len(texts))] == [None, "not_json", None, None, "not_json", None]
    assert '"a":1}' in found[2]["message"]
