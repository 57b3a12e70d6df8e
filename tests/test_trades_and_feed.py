"""Alerts, summaries, stored-table operators and the feed, on rows built here.

Trades and stored rows in this file are made up for the tests."""

from __future__ import annotations

import datetime as dt
import itertools
import math
import json

from pyspark.sql import functions as F

from tickwise.operators import alerts as A
from tickwise.operators import feed as FD
from tickwise.operators import storage as ST
from tickwise.operators import summaries as S

T0 = dt.datetime(2024, 1, 1)  # naive: the test session runs in UTC
TRADE_SCHEMA = ("batch_id bigint, msg_offset bigint, symbol string, price_inr double, quantity double, "
                "volume_inr double, timestamp bigint, trade_time timestamp")


def _trade(batch, off, symbol, price, volume, ms):
    t = None if ms is None else T0 + dt.timedelta(milliseconds=ms - ms % 1000)
    return (batch, off, symbol, price, None, volume, ms, t)


# Ticks at rate 80, threshold 180000; times in ms after 2024-01-01 00:00 UTC.
TRADES = [
    _trade(0, 1, "btcinr", 4800000.0, 2400000.0, 1999),
    _trade(0, 2, "btcinr", 4960000.0, 49600.0, 59999),
    _trade(0, 3, "ethinr", 180000.0, 180000.0, 30000),
    _trade(0, 4, "ethinr", 180020.0, 180020.0, 60000),
    _trade(1, 5, "inrtry", 2600.0, 260000.0, 61000),
    _trade(1, 6, "btcinr", 4880000.0, 97600.0, 10000),
]


def _trades(spark, rows=TRADES):
    return spark.createDataFrame(rows, TRADE_SCHEMA)


def test_alerts_are_strictly_above_the_threshold(spark):
    got = {r.msg_offset: r.volume_multiplier for r in A.large_trades(_trades(spark)).collect()}
    assert got == {1: 13.33, 4: 1.0, 5: 1.44}


def test_nan_and_infinity_alert_but_null_does_not(spark):
    rows = [_trade(0, 1, "x", 1.0, float("nan"), 0), _trade(0, 2, "x", 1.0, float("inf"), 0),
            _trade(0, 3, "x", 1.0, None, 0), _trade(0, 4, "x", 1.0, float("-inf"), 0)]
    assert {r.msg_offset for r in A.large_trades(_trades(spark, rows)).collect()} == {1, 2}


def test_batch_summaries(spark):
    got = {(r.batch_id, r.symbol): r for r in S.batch_summary(_trades(spark)).collect()}
    b = got[(0, "btcinr")]
    assert (b.window_start.second, b.window_end.second, b.total_volume_inr, b.avg_price_inr, b.trade_count) == \
        (1, 59, 2449600.0, 4880000.0, 2)
    late = got[(1, "btcinr")]
    assert late.window_start == late.window_end == T0 + dt.timedelta(seconds=10)


def test_minute_windows_put_late_trades_where_they_happened(spark):
    got = {(r.symbol, r.window_start): (r.total_volume_inr, r.trade_count) for r in
           S.window_summary(_trades(spark)).collect()}
    assert got == {
        ("btcinr", T0): (2547200.0, 3),
        ("ethinr", T0): (180000.0, 1),
        ("ethinr", T0 + dt.timedelta(minutes=1)): (180020.0, 1),
        ("inrtry", T0 + dt.timedelta(minutes=1)): (260000.0, 1),
    }


def test_every_trade_is_an_alert_or_in_the_remaining_summary(spark):
    trades = _trades(spark)
    rest = S.batch_summary_without_alerts(trades).agg(F.sum("trade_count")).first()[0]
    assert rest + A.large_trades(trades).count() == trades.count()


def test_batch_counts_and_sweep(spark):
    got = {r.batch_id: (r.alert_count, r.summary_count, r.trade_count) for r in S.batch_counts(_trades(spark)).collect()}
    assert got == {0: (2, 2, 4), 1: (1, 2, 2)}
    sweep = [(r.threshold, r.alerts) for r in A.threshold_sweep(_trades(spark)).orderBy("threshold").collect()]
    assert [a for _, a in sweep] == sorted([a for _, a in sweep], reverse=True)


def test_storage_refuses_rows_that_do_not_fit(spark):
    alerts = spark.createDataFrame(
        [(0, 1, "btcinr", T0, 1.0, 179999100.0, 1000.0), (0, 2, "x" * 21, T0, 1.0, 200000.0, 1.11),
         (0, 3, "ok", None, 1.0, 200000.0, 1.11), (0, 4, "ok", T0, 1.005, float("nan"), float("nan")),
         (0, 5, "ok", T0, 2.675, 190000.0, 1.06)],
        "batch_id bigint, msg_offset bigint, symbol string, alert_timestamp timestamp, trade_price_inr double, "
        "trade_volume_inr double, volume_multiplier double",
    )
    kept = ST.conform_alerts(alerts).collect()
    assert [(r.msg_offset, str(r.trade_price_inr)) for r in kept] == [(5, "2.68")]
    summaries = spark.createDataFrame([(0, None, 1.0, 1.0)], "batch_id bigint, symbol string, total_volume_inr double, "
                                                             "avg_price_inr double")
    reasons = {(r.kind, r.msg_offset): r.reason for r in ST.refused_rows(alerts, summaries).collect()}
    assert reasons == {("alert", 1): "range", ("alert", 2): "symbol", ("alert", 3): "time", ("alert", 4): "amount",
                       ("summary", None): "symbol"}


STORE_SCHEMA = ("id bigint, symbol string, window_start timestamp, window_end timestamp, "
                "total_volume_inr decimal(18,2), avg_price_inr decimal(18,2), trade_count int, created_at timestamp")


def _summary(i, symbol, start_min, end_min, created_min, total="10.00"):
    return (i, symbol, T0 + dt.timedelta(minutes=start_min), T0 + dt.timedelta(minutes=end_min),
            total, "5.00", 2, T0 + dt.timedelta(minutes=created_min))


def _store(spark, rows):
    return spark.createDataFrame(rows, STORE_SCHEMA.replace("decimal(18,2)", "string")).select(
        "id", "symbol", "window_start", "window_end",
        F.col("total_volume_inr").cast("decimal(18,2)").alias("total_volume_inr"),
        F.col("avg_price_inr").cast("decimal(18,2)").alias("avg_price_inr"), "trade_count", "created_at",
    )


STORED = [
    _summary(1, "btcinr", 0, 5, 6), _summary(2, "btcinr", 0, 5, 9),      # 2 is a replay of 1
    _summary(3, "btcinr", 4, 8, 9, "7.00"), _summary(4, "btcinr", 9, 12, 13),
    _summary(5, "ethinr", 0, 20, 21), _summary(6, "ethinr", 20, 21, 22), _summary(7, None, 3, 3, 4),
    _summary(8, "btcinr", 10, 9, 14),                                      # inverted window
]


def test_compaction_keeps_the_first_insert_and_is_idempotent(spark):
    once = ST.compact_summaries(_store(spark, STORED))
    got = {r.id: r.copies for r in once.collect()}
    assert got == {1: 2, 3: 1, 4: 1, 5: 1, 6: 1, 7: 1, 8: 1}
    twice = ST.compact_summaries(once.drop("copies"))
    assert {r.id: r.copies for r in twice.collect()} == {k: 1 for k in got}


def test_audit_counts_every_rule(spark):
    alerts = spark.createDataFrame([], "id bigint, symbol string, alert_timestamp timestamp, "
                                       "trade_price_inr decimal(18,2), trade_volume_inr decimal(18,2), "
                                       "volume_multiplier decimal(5,2), is_acknowledged boolean, created_at timestamp")
    got = {(r.table_name, r.rule): r.rows for r in ST.audit(_store(spark, STORED), alerts).collect()}
    assert got[("summary_store", "replay")] == 1
    assert got[("summary_store", "null_symbol")] == 1
    assert got[("summary_store", "inverted_window")] == 1
    assert got[("alert_store", "replay")] == 0 and len(got) == 10


def test_overlap_counts_match_all_pairs(spark):
    rows = STORED
    got = {r.id: r.overlaps for r in ST.overlapping_windows(_store(spark, rows)).collect()}

    def key(r):
        return r[1], r[2], r[3], r[4], r[5], r[6]

    expected = {}
    usable = [r for r in rows if r[1] is not None]
    for a, b in itertools.permutations(usable, 2):
        if a[1] == b[1] and b[2] <= a[3] and a[2] <= b[3] and key(a) != key(b):
            expected[a[0]] = expected.get(a[0], 0) + 1
    assert got == expected


def test_top_k_is_deterministic_under_any_partitioning(spark):
    rows = [_summary(i, s, 10, 11, 12) for i, s in enumerate(["b", "a", None, "a", "c"] * 4)]
    store = _store(spark, rows)
    first = [r.id for r in FD.latest_summaries(store, 7).orderBy("rank").collect()]
    again = [r.id for r in FD.latest_summaries(store.repartition(5), 7).orderBy("rank").collect()]
    assert first == again and len(first) == 7


def test_series_filters_after_the_limit(spark):
    rows = [_summary(i, "ethinr", 100 + i, 101 + i, 200) for i in range(15)] + [_summary(99, "btcinr", 0, 1, 2)]
    assert FD.price_series(_store(spark, rows), "btcinr").count() == 0
    assert FD.latest_point(_store(spark, rows), "btcinr").count() == 0


def test_snapshot_of_empty_tables_has_empty_arrays(spark):
    store = _store(spark, [])
    alerts = spark.createDataFrame([], "id bigint, symbol string, alert_timestamp timestamp, "
                                       "trade_price_inr decimal(18,2), trade_volume_inr decimal(18,2), "
                                       "volume_multiplier decimal(5,2)")
    row = FD.feed_snapshot(store, alerts).first()
    assert row.aggregates == [] and row.alerts == []
    doc = json.loads(FD.snapshot_text(FD.feed_snapshot(_store(spark, STORED), alerts)).first().document)
    assert set(doc) == {"aggregates", "alerts"} and len(doc["aggregates"]) == len(STORED)
    times = [a["window_start"] for a in doc["aggregates"] if a["window_start"]]
    assert times == sorted(times)


def test_anomaly_scores_flag_injected_outliers(spark):
    import random

    rng = random.Random(11)
    rows, off = [], 0
    for symbol, typical in (("btcinr", 50000.0), ("dogeinr", 800.0)):
        for _ in range(400):
            off += 1
            rows.append(_trade(0, off, symbol, 1.0, typical * math.exp(rng.gauss(0, 0.5)), 0))
    outliers = []
    for symbol, typical in (("btcinr", 50000.0), ("dogeinr", 800.0)):
        off += 1
        outliers.append(off)
        rows.append(_trade(0, off, symbol, 1.0, typical * 500, 0))
    rows.append(_trade(0, off + 1, "btcinr", 1.0, None, 0))
    scored = {r.msg_offset: r for r in A.anomaly_scores(_trades(spark, rows)).collect()}
    assert all(scored[o].is_anomaly for o in outliers)
    normal = [r for o, r in scored.items() if o not in outliers and r.volume_inr is not None]
    assert sum(r.is_anomaly for r in normal) <= 0.01 * len(normal)
    assert scored[off + 1].score is None and not scored[off + 1].is_anomaly


def test_symbol_thresholds_count_alerts_above_each_symbols_quantile(spark):
    rows = [_trade(0, i, "a", 1.0, float(i), 0) for i in range(1, 101)] + \
           [_trade(0, 200 + i, "b", 1.0, 1000.0 * i, 0) for i in range(1, 11)] + [_trade(0, 999, "b", 1.0, None, 0)]
    got = {r.symbol: (r.records, r.threshold, r.alerts) for r in A.symbol_thresholds(_trades(spark, rows)).collect()}
    assert got["a"] == (100, 99.0, 1)
    assert got["b"] == (10, 10000.0, 0)


def test_top_k_plans_without_a_full_sort(spark):
    store = _store(spark, STORED)
    plan = FD.latest_summaries(store, 15)._jdf.queryExecution().executedPlan().toString()
    assert "TakeOrderedAndProject" in plan
