"""Parsing of raw trade frames and of trade topic records.

All frames and records here are made up for the tests."""

from __future__ import annotations

import math

from pyspark.sql import functions as F

from tickwise.functions import jsontext as J
from tickwise.operators import messages as M
from tickwise.operators import ticks as TK

FRAMES = [
    # offset, payload, expected (s, p, q, E), expected reject reason
    (1, '{"e":"trade","E":1704067201999,"s":"BTCUSDT","t":7,"p":"60000.00","q":"0.5"}',
     ("BTCUSDT", "60000.00", "0.5", 1704067201999), None),
    (2, '{"E":1704067201999,"s":"ETHUSDT","p":2250.25000000,"q":1}',
     ("ETHUSDT", "2250.25000000", "1", 1704067201999), None),
    (3, '{\n  "s": "USDTTRY",\n  "p": "32.50",\n  "q": "100",\n  "E": 1704067261000\n}',
     ("USDTTRY", "32.50", "100", 1704067261000), None),
    (4, "oops", (None, None, None, None), "not_object"),
    (5, "", (None, None, None, None), "not_object"),
    (6, '[{"s":"BTCUSDT"}]', (None, None, None, None), "not_object"),
    (7, "null", (None, None, None, None), "not_object"),
    (8, '{"E":1,"s":"BTCUSDT","p":"', (None, None, None, None), "not_object"),
    (9, '{"E":1,"s":"BTCUSDT","q":"1"}', ("BTCUSDT", None, "1", 1), "missing_field"),
    (10, '{"E":1,"s":"BTCUSDT","p":null,"q":"1"}', ("BTCUSDT", None, "1", 1), "missing_field"),
    (11, '{"E":1,"s":12,"p":"1","q":"1"}', (None, "1", "1", 1), "bad_symbol"),
    (12, '{"E":1,"s":"BTCUSDT","p":"abc","q":"1"}', ("BTCUSDT", "abc", "1", 1), "bad_number"),
    (13, '{"E":1,"s":"BTCUSDT","p":"NaN","q":"1"}', ("BTCUSDT", "NaN", "1", 1), "bad_number"),
    (14, '{"E":1,"s":"BTCUSDT","p":"1e400","q":"1"}', ("BTCUSDT", "1e400", "1", 1), "bad_number"),
    (15, '{"E":1,"s":"BTCUSDT","p":"12,5","q":"1"}', ("BTCUSDT", "12,5", "1", 1), "bad_number"),
    (16, '{"E":1,"s":"BTCUSDT","p":"","q":"1"}', ("BTCUSDT", "", "1", 1), "bad_number"),
    (17, '{"E":"1704067201999","s":"BTCUSDT","p":"1","q":"1"}', ("BTCUSDT", "1", "1", None), "bad_time"),
    (18, '{"E":1.5,"s":"BTCUSDT","p":"1","q":"1"}', ("BTCUSDT", "1", "1", None), "bad_time"),
    (19, '{"E":1,"s":" BTCUSDT ","p":"-1.5","q":"0","note":"' + "x" * 5000 + '"}',
     (" BTCUSDT ", "-1.5", "0", 1), None),
    (20, '{"E":1,"s":"ＢＴＣUSDT","p":"1","q":"1"}', ("ＢＴＣUSDT", "1", "1", 1), None),
    (21, '{"x":' + '{"E":2,"p":"9","x":' * 9 + "[]" + "}" * 9 + ',"s":"A","p":1.10,"q":"1","E":1}', ("A", "1.10", "1", 1), None),
    (22, '{"n":"a:{","s":"A","p":"1","q":"}]","E":1,"z":"}"}', ("A", "1", "}]", 1), "bad_number"),
    (23, '{"\\u0073":"A","\\u0070":1.50,"n":{"q":7.0},"q":-2.00,"m":[{"q":1}],"E":1}', ("A", "1.50", "-2.00", 1), None),
    (24, '{"s":"A","p":"1","q":"1","E":1} {"s":"B"}', (None, None, None, None), "not_object"),
    (25, '{"s":"A","p":"1","q":"1","E":1}] {"s":"B"}', (None, None, None, None), "not_object"),
    (26, "{'s':'A','p':'1','q':'1','E':1}", (None, None, None, None), "not_object"),
    (27, '{"s":"A","p":NaN,"q":"q: NaN,","E":12345678901234567890}', ("A", "NaN", "q: NaN,", None), "bad_number"),
]


def _frames(spark, rows):
    return spark.createDataFrame(
        [(o, None, p) for o, p, *_ in rows], "landing_offset bigint, received_at timestamp, payload string"
    )


def test_tick_fields_follow_json_types(spark):
    got = {r.landing_offset: (r.s, r.p, r.q, r.E) for r in TK.tick_fields(_frames(spark, FRAMES)).collect()}
    assert got == {o: exp for o, _, exp, _ in FRAMES}


def test_reject_reasons_take_the_first_failing_rule(spark):
    parsed = TK.parse_frames(_frames(spark, FRAMES))
    got = {r.landing_offset: r.reason for r in parsed.collect()}
    assert got == {o: reason for o, _, _, reason in FRAMES}


def test_only_decimal_texts_have_a_value(spark):
    values = {"60000.00": 60000.0, " 1e-3 ": 0.001, "\t-2.\r\n": -2.0, "+.5": 0.5, "1e400": math.inf}
    others = [None, "", " ", ".", "1e", "1d", "0x1p3", "NaN", "Infinity", "1 2", "1\n2", "1\u0085", "1\u2028", "\u00a01"]
    texts = spark.createDataFrame([(text,) for text in [*values, *others]], "text string")
    got = {r.text: r.value for r in texts.select("text", J.decimal_text_value(F.col("text")).alias("value")).collect()}
    assert got == values | dict.fromkeys(others)


def test_each_number_of_a_frame_is_converted_once(spark):
    good = TK.good_frames(TK.parse_frames(_frames(spark, FRAMES))).select("landing_offset", "p_value", "q_value")
    plan = good._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("[eE]") == 2


def test_whole_row_copies_count_once(spark):
    rows = FRAMES[:3] + FRAMES[:1]
    counts = TK.reject_counts(_frames(spark, FRAMES + FRAMES[3:5])).collect()
    assert {r.reason: r.frames for r in counts}["not_object"] == 8
    assert TK.tick_fields(_frames(spark, rows)).count() == 3


def test_normalized_trade_at_a_fixed_rate(spark):
    trades = {r.landing_offset: r for r in TK.normalize_at_rate(_frames(spark, FRAMES), 80.0).collect()}
    assert set(trades) == {1, 2, 3, 19, 20, 21, 23}
    t = trades[1]
    assert (t.symbol, t.price_inr, t.quantity, t.volume_inr) == ("btcinr", 60000.0 * 80.0, 0.5, (60000.0 * 0.5) * 80.0)
    assert trades[3].symbol == "inrtry"
    assert trades[19].symbol == " btcinr "
    assert trades[20].symbol == "ｂｔｃinr"


def test_subscription_ignores_case_but_not_spaces(spark):
    kept = TK.subscribed(TK.tick_fields(_frames(spark, FRAMES))).select("landing_offset").collect()
    assert {r.landing_offset for r in kept} == {1, 2, 3, 9, 10, 12, 13, 14, 15, 16, 17, 18}


RECORDS = [
    # offset, value bytes, expected (symbol, price, quantity, volume, timestamp)
    (1, b'{"symbol":"btcinr","price_inr":4800000.0,"quantity":0.5,"volume_inr":2400000.0,"timestamp":1704067201999}',
     ("btcinr", 4800000.0, 0.5, 2400000.0, 1704067201999)),
    (2, b'{"symbol":"btcinr","price_inr":"5","quantity":1,"volume_inr":NaN,"timestamp":1.0}',
     ("btcinr", None, 1.0, float("nan"), None)),
    (3, b'{"symbol":12,"price_inr":Infinity,"volume_inr":-Infinity,"timestamp":5}',
     (None, float("inf"), None, float("-inf"), 5)),
    (4, b'oops', (None, None, None, None, None)),
    (5, b'{"symbol":"a\xff","price_inr":1,"volume_inr":1,"timestamp":1}', (None, None, None, None, None)),
    (6, b'[1,2]', (None, None, None, None, None)),
    (7, None, (None, None, None, None, None)),
    (8, b'{"symbol":"BTC INR","extra":{"a":[1,2]},"price_inr":1e400,"volume_inr":2,"timestamp":1704067201999}',
     ("BTC INR", float("inf"), None, 2.0, 1704067201999)),
    (9, b'{"note":"{","symbol":"a:{b}","price_inr":1,"quantity":"NaN","x":{"timestamp":7},"volume_inr":2,"timestamp":1e3}',
     ("a:{b}", 1.0, None, 2.0, None)),
]


def _same(a, b):
    if isinstance(a, float) and isinstance(b, float):
        return (math.isnan(a) and math.isnan(b)) or a == b
    return a == b


def test_decoding_keeps_only_declared_json_types(spark):
    df = spark.createDataFrame(
        [(o, "raw_crypto_trades", 0, None, 1, bytearray(v) if v is not None else None) for o, v, _ in RECORDS],
        "msg_offset bigint, topic string, topic_partition int, broker_time timestamp, batch_id bigint, value binary",
    )
    got = {r.msg_offset: r for r in M.decode(df).collect()}
    for o, _, exp in RECORDS:
        row = got[o]
        actual = (row.symbol, row.price_inr, row.quantity, row.volume_inr, row.timestamp)
        assert all(_same(a, b) for a, b in zip(actual, exp)), (o, actual, exp)
    assert got[1].trade_time.isoformat().startswith("2024-01-01T00:00:01")
    assert got[1].trade_time.microsecond == 0


def test_message_reject_reasons(spark):
    df = spark.createDataFrame(
        [(o, "raw_crypto_trades", 0, None, 1, bytearray(v) if v is not None else None) for o, v, _ in RECORDS],
        "msg_offset bigint, topic string, topic_partition int, broker_time timestamp, batch_id bigint, value binary",
    )
    got = {r.reason: r.records for r in M.reject_counts(df).collect()}
    assert got == {"not_object": 4, "null_time": 2, "null_symbol": 1, "non_finite": 1}


def test_topic_filter_and_offset_copies(spark):
    df = spark.createDataFrame(
        [(1, "raw_crypto_trades", b"{}"), (1, "raw_crypto_trades", b"{}"), (2, "trades_sandbox", b"{}")],
        "msg_offset bigint, topic string, value binary",
    )
    assert M.topic_records(df).count() == 1
    assert M.decode(M.topic_records(df), keep=("msg_offset",)).where(F.col("symbol").isNull()).count() == 1
