"""FX rate timeline, the as-of rate join, outages, and report text.

Rate documents and amounts here are made up for the tests."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from tickwise.functions.money import multiplier_badge, rupee_text
from tickwise.functions.timefmt import local_text
from tickwise.operators import fx

T0 = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)


def _doc(rate):
    if rate is None:
        return 503, "<html>503</html>"
    return 200, '{"result":"success","base_code":"USD","rates":{"USD":1,"INR":%s,"EUR":0.9}}' % rate


# seconds after T0, observed rate (None is a failed fetch)
OBSERVATIONS = [(0, None), (10, 83), (3610, 84), (3611, None), (3612, 85), (7212, 86), (7213, 88)]


def _docs(spark, observations=OBSERVATIONS):
    rows = []
    for i, (sec, rate) in enumerate(observations):
        status, body = _doc(rate)
        rows.append((i + 1, T0 + dt.timedelta(seconds=sec), status, body))
    return spark.createDataFrame(rows, "fetch_id bigint, requested_at timestamp, status_code int, body string")


def test_ttl_takes_a_rate_only_after_more_than_an_hour(spark):
    rows = sorted(fx.timeline(_docs(spark)).collect(), key=lambda r: r.valid_from)
    assert [(r.fetch_id, r.rate) for r in rows] == [(2, 83.0), (5, 85.0), (7, 88.0)]
    assert rows[0].valid_to == rows[1].valid_from and rows[-1].valid_to is None


def test_asof_join_uses_the_interval_containing_the_event(spark):
    rates = fx.timeline(_docs(spark))
    events = spark.createDataFrame(
        [(k, T0 + dt.timedelta(seconds=s)) for k, s in
         [(1, 0), (2, 10), (3, 3610), (4, 3611.5), (5, 3612), (6, 7212), (7, 7213), (8, 90000)]],
        "k int, event_time timestamp",
    )
    got = {r.k: (r.fx_rate, r.rate_fetch_id) for r in fx.asof_rates(events, rates).collect()}
    assert got == {1: (87.0, None), 2: (83.0, 2), 3: (83.0, 2), 4: (83.0, 2), 5: (85.0, 5),
                   6: (85.0, 5), 7: (88.0, 7), 8: (88.0, 7)}


def test_asof_join_is_a_broadcast_hash_join(spark):
    rates = fx.timeline(_docs(spark))
    events = spark.range(100).select(F.timestamp_seconds(F.col("id") * 100 + 1704067200).alias("event_time"))
    plan = fx.asof_rates(events, rates)._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in plan and "NestedLoop" not in plan


def test_failures_and_bad_bodies_give_null_rates(spark):
    rows = [
        (1, T0, 200, '{"result":"success","rates":{"INR":"82.5"}}'),
        (2, T0, 200, '{"result":"error","error-type":"unsupported-code"}'),
        (3, T0, 429, '{"result":"success","rates":{"INR":82}}'),
        (4, T0, None, None),
        (5, T0, 200, '{"rates":{"INR":0}}'),
        (6, T0, 200, '{"rates":{"INR":"NaN"}}'),
        (7, T0, 200, '{"rates":{"INR":null,"EUR":0.9}}'),
        (8, T0, 200, '{"rates":{"INR":83.1'),
        (8, T0, 200, '{"rates":{"INR":83.1'),
    ]
    docs = spark.createDataFrame(rows, "fetch_id bigint, requested_at timestamp, status_code int, body string")
    got = {r.fetch_id: r.rate for r in fx.observations(docs).collect()}
    assert got == {1: 82.5, 2: None, 3: None, 4: None, 5: None, 6: None, 7: None, 8: None}
    long = {(r.fetch_id, r.currency): r.rate for r in fx.all_rates(docs).collect()}
    assert long == {(1, "INR"): 82.5, (7, "EUR"): 0.9}


def test_outages_are_maximal_runs_of_failures(spark):
    got = sorted((r.first_fetch_id, r.attempts, r.recovered_at is not None) for r in fx.outages(_docs(spark)).collect())
    assert got == [(1, 1, True), (4, 1, True)]


def test_rupee_text_uses_indian_grouping(spark):
    df = spark.createDataFrame([(180000.0,), (12345678.9,), (0.5,), (-0.5,), (None,), (123.0,)], "a double")
    got = [r[0] for r in df.select(rupee_text(F.col("a").cast("decimal(18,2)"))).collect()]
    assert got == ["₹1,80,000.00", "₹1,23,45,678.90", "₹0.50", "-₹0.50", None, "₹123.00"]


def test_multiplier_badge(spark):
    df = spark.createDataFrame([("1.00",), ("2.50",), ("10.00",), ("0.00",), (None,), ("100.00",)], "m string")
    got = [r[0] for r in df.select(multiplier_badge(F.col("m").cast("decimal(5,2)"))).collect()]
    assert got == ["1x Vol", "2.5x Vol", "10x Vol", "", "", "100x Vol"]


def test_india_time_labels(spark):
    df = spark.createDataFrame([(dt.datetime(2024, 1, 1, 18, 30, tzinfo=dt.timezone.utc),)], "t timestamp")
    row = df.select(local_text(F.col("t"), "yyyy-MM-dd HH:mm:ss").alias("a"), local_text(F.col("t"), "HH:mm").alias("b")).first()
    assert (row.a, row.b) == ("2024-01-02 00:00:00", "00:00")


def test_block_split_ttl_equals_the_sequential_rule(spark):
    import random

    rng = random.Random(7)
    t, rows = 0.0, []
    for i in range(400):
        t += rng.choice([30, 200, 900, 1700, 3599, 3600, 3601, 5000, 20000])
        ok = rng.random() > 0.2
        status, body = _doc(80 + i % 7 if ok else None)
        rows.append((i + 1, T0 + dt.timedelta(seconds=t), status, body))
    docs = spark.createDataFrame(rows, "fetch_id bigint, requested_at timestamp, status_code int, body string")
    held, expected = None, []
    for fid, at, status, _ in rows:
        if status == 200 and (held is None or (at - held).total_seconds() > 3600):
            expected.append(fid)
            held = at
    for block_seconds in (7200, 86400):
        got = sorted(r.fetch_id for r in fx.timeline(docs, block_seconds=block_seconds).collect())
        assert got == expected


def test_rate_jumps_compare_consecutive_accepted_rates(spark):
    rows = [(1, T0, 83.0), (2, T0 + dt.timedelta(hours=2), 83.5), (3, T0 + dt.timedelta(hours=4), 90.0)]
    rates = spark.createDataFrame(rows, "fetch_id bigint, valid_from timestamp, rate double")
    got = [(r.fetch_id, r.previous_rate) for r in fx.rate_jumps(rates).collect()]
    assert got == [(3, 83.5)]
