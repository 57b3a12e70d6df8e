"""Streaming jobs: stream equals batch, stop and restart, and replay of a
micro-batch after a failure.

Landing folders are filled by the tests one file at a time.  Records built in
this file are made up for the tests."""

from __future__ import annotations

import datetime as dt
import json
import os

from pyspark.sql import functions as F

from tickwise.operators import alerts as A
from tickwise.operators import messages as M
from tickwise.operators import summaries as S
from tickwise.plans import jobs, reports
from tickwise.sources import tables
from tickwise.streaming import feed as SF
from tickwise.streaming import fx as SX
from tickwise.streaming import ticks as STK
from tickwise.streaming import trades as STR


def _land(df, dest):
    df.coalesce(1).write.mode("append").parquet(dest)


def _land_split(df, col, dest, cuts):
    edges = [None, *cuts, None]
    for lo, hi in zip(edges[:-1], edges[1:]):
        cond = F.lit(True)
        if lo is not None:
            cond = cond & (F.col(col) > lo)
        if hi is not None:
            cond = cond & (F.col(col) <= hi)
        _land(df.where(cond), dest)


def _forget_last_commit(checkpoint):
    """Make the last micro-batch look unfinished, as after a crash before its commit."""
    commits = sorted(int(n) for n in os.listdir(f"{checkpoint}/commits") if n.isdigit())
    os.remove(f"{checkpoint}/commits/{commits[-1]}")
    crc = f"{checkpoint}/commits/.{commits[-1]}.crc"
    if os.path.exists(crc):
        os.remove(crc)


def test_ticks_stream_equals_batch_across_restart_and_replay(spark, small_tables, scratch):
    feed = tables.read_table(spark, small_tables, "tick_feed")
    land, out, ckpt = f"{scratch}/land", f"{scratch}/out", f"{scratch}/ckpt"
    offsets = sorted(r[0] for r in feed.select(F.unix_micros("received_at")).distinct().collect())
    cut1, cut2 = offsets[len(offsets) // 3], offsets[2 * len(offsets) // 3]
    us = F.unix_micros("received_at")
    _land(feed.where(us <= cut1), land)
    _land(feed.where((us > cut1) & (us <= cut2)), land)
    fx_path = tables.table_path(small_tables, "fx_documents")
    STK.ticks_to_trades_stream(spark, land, fx_path, out, ckpt)
    _land(feed.where(us > cut2), land)
    _land(feed.where(us > cut2), land)  # the last file lands twice
    STK.ticks_to_trades_stream(spark, land, fx_path, out, ckpt)
    _forget_last_commit(ckpt)
    got = STK.ticks_to_trades_stream(spark, land, fx_path, out, ckpt)
    expected = jobs.ticks_to_trades(spark, small_tables, out=f"{scratch}/batch")
    assert got.count() == got.select("landing_offset").distinct().count()
    assert sorted(got.collect()) == sorted(expected.select(*got.columns).collect())
    quarantined = spark.read.parquet(f"{out}/quarantine")
    assert quarantined.count() == quarantined.select("landing_offset").distinct().count()
    assert quarantined.count() == sum(r.frames for r in reports.tick_reject_report(spark, small_tables).collect())


def _message(offset, batch, symbol, volume, ms, minute_broker):
    value = json.dumps({"symbol": symbol, "price_inr": 100.0, "quantity": 1.0, "volume_inr": volume, "timestamp": ms})
    broker = dt.datetime(2024, 1, 1) + dt.timedelta(minutes=minute_broker)
    return offset, "raw_crypto_trades", 0, broker, batch, bytearray(value.encode())


def _messages(spark, rows):
    return spark.createDataFrame(rows, tables.TRADE_MESSAGES_SCHEMA)


MS0 = 1704067200000  # 2024-01-01 00:00:00 UTC


def test_trade_stream_stores_each_alert_once_after_a_replay(spark, scratch):
    rows = [
        _message(1, 0, "btcinr", 2400000.0, MS0 + 1999, 0),
        _message(2, 0, "ethinr", 180000.0, MS0 + 30000, 0),
        _message(3, 1, "ethinr", 180020.0, MS0 + 60000, 1),
        _message(4, 1, "btcinr", 97600.0, MS0 + 10000, 1),
        _message(5, 2, "inrtry", 260000.0, MS0 + 61000, 2),
    ]
    msgs = _messages(spark, rows)
    land, out, ckpt = f"{scratch}/land", f"{scratch}/out", f"{scratch}/ckpt"
    for b in range(3):
        _land(msgs.where(F.col("batch_id") == b), land)
    STR.process_trade_stream(spark, land, out, ckpt)
    _forget_last_commit(ckpt)
    alerts = STR.process_trade_stream(spark, land, out, ckpt)
    assert sorted(r.msg_offset for r in alerts.collect()) == [1, 3, 5]
    summaries = spark.read.parquet(f"{out}/summaries").drop("epoch")
    expected = S.batch_summary(M.decode(M.topic_records(msgs)))
    assert sorted(summaries.collect()) == sorted(expected.select(*summaries.columns).collect())
    assert spark.read.parquet(f"{out}/stored_alerts").count() == 3
    counts = {r.batch_id: (r.alert_count, r.summary_count, r.trade_count)
              for r in spark.read.parquet(f"{out}/counts").collect()}
    assert counts == {0: (1, 2, 2), 1: (1, 2, 2), 2: (1, 1, 1)}
    assert A.large_trades(M.decode(msgs)).count() == 3


def test_watermark_drops_records_at_or_before_it(spark, scratch):
    # One file per batch; the watermark of batch b is the latest earlier trade time minus 10 minutes.
    m = 60_000
    rows = [
        _message(1, 0, "a", 1.0, MS0 + 20 * m, 0),
        _message(2, 1, "a", 2.0, MS0 + 10 * m, 1),       # exactly the watermark: dropped
        _message(3, 1, "a", 4.0, MS0 + 10 * m + 1000, 1),  # after it: kept
        _message(4, 2, "b", 8.0, MS0 + 30 * m, 2),
        _message(5, 3, "a", 16.0, MS0 + 19 * m, 3),      # watermark is now 20 min: dropped
        _message(6, 4, "~closing", 1.0, MS0 + 60 * m, 4),
    ]
    msgs = _messages(spark, rows)
    land, out, ckpt = f"{scratch}/land", f"{scratch}/out", f"{scratch}/ckpt"
    for b in range(5):
        _land(msgs.where(F.col("batch_id") == b), land)
    got = STR.tumbling_summary_stream(spark, land, out, ckpt, "10 minutes")
    windows = {(r.symbol, r.window_start.minute): (r.total_volume_inr, r.trade_count) for r in got.collect()}
    assert windows == {("a", 20): (1.0, 1), ("a", 10): (4.0, 1), ("b", 30): (8.0, 1)}
    assert STR.dropped_late_records(spark, out) == 2
    assert STR.latest_trade_time(spark, ckpt) == (MS0 + 60 * m) * 1000
    before = sorted(got.collect())  # the replay writes the last batch's files anew
    _forget_last_commit(ckpt)
    again = STR.tumbling_summary_stream(spark, land, out, ckpt, "10 minutes")
    assert sorted(again.collect()) == before


def test_watermark_is_per_capture_batch_within_one_micro_batch(spark, scratch):
    m = 60_000
    rows = [
        _message(1, 0, "a", 1.0, MS0 + 20 * m, 0),
        _message(2, 1, "a", 2.0, MS0 + 10 * m, 1),       # watermark of batch 1 is 10 min: dropped
        _message(3, 1, "a", 4.0, MS0 + 10 * m + 1000, 1),
        _message(4, 2, "~closing", 1.0, MS0 + 60 * m, 2),
    ]
    land, out, ckpt = f"{scratch}/land", f"{scratch}/out", f"{scratch}/ckpt"
    _land(_messages(spark, rows), land)  # all batches in one file
    got = STR.tumbling_summary_stream(spark, land, out, ckpt, "10 minutes")
    assert {(r.symbol, r.window_start.minute): r.trade_count for r in got.collect()} == {("a", 20): 1, ("a", 10): 1}


def test_upsert_table_equals_batch_windows_after_a_replay(spark, small_tables, scratch):
    msgs = tables.read_table(spark, small_tables, "trade_messages")
    land, table, ckpt = f"{scratch}/land", f"{scratch}/table", f"{scratch}/ckpt"
    _land_split(msgs, "batch_id", land, [3000, 6000])
    STR.tumbling_summary_upsert(spark, land, table, ckpt)
    _forget_last_commit(ckpt)
    got = STR.tumbling_summary_upsert(spark, land, table, ckpt)
    expected = reports.tumbling_summary(spark, small_tables)

    def rounded(rows):
        def amount(v):
            return "null" if v is None else ("nan" if v != v else round(v, 4))
        return sorted((r.symbol or "", r.window_start, r.trade_count, amount(r.total_volume_inr)) for r in rows)

    assert rounded(got.collect()) == rounded(expected.collect())


def test_retry_dedup_within_the_horizon(spark, scratch):
    rows = [
        _message(1, 0, "a", 1.0, MS0, 0),
        _message(2, 0, "a", 1.0, MS0, 5),     # same value 5 min later: retry
        _message(3, 1, "a", 1.0, MS0, 14),    # 9 min after the retry: retry
        _message(4, 2, "a", 1.0, MS0, 30),    # 16 min after: kept
        _message(5, 2, "b", 1.0, MS0, 30),
        _message(5, 2, "b", 1.0, MS0, 30),    # captured twice
    ]
    msgs = _messages(spark, rows)
    land = f"{scratch}/land"
    for b in range(3):
        _land(msgs.where(F.col("batch_id") == b), land)
    got = STR.stream_trade_dedup(spark, land, f"{scratch}/out", f"{scratch}/ckpt")
    assert sorted(r.msg_offset for r in got.collect()) == [1, 4, 5]


def test_rate_stream_holds_one_rate_per_currency(spark, scratch):
    t0 = dt.datetime(2024, 1, 1)
    obs = [(0, None), (10, 83), (3610, 84), (3611, None), (3612, 85), (7212, 86), (7213, 88)]
    rows = [(i + 1, t0 + dt.timedelta(seconds=s), 200 if r else 503,
             '{"rates":{"INR":%s}}' % r if r else None) for i, (s, r) in enumerate(obs)]
    docs = spark.createDataFrame(rows, tables.FX_DOCUMENTS_SCHEMA)
    land = f"{scratch}/land"
    _land(docs.where("fetch_id <= 4"), land)
    SX.fx_rate_timeline_stream(spark, land, f"{scratch}/out", f"{scratch}/ckpt")
    _land(docs.where("fetch_id > 4"), land)
    _land(docs.where("fetch_id = 5"), land)  # a document lands twice
    got = SX.fx_rate_timeline_stream(spark, land, f"{scratch}/out", f"{scratch}/ckpt")
    assert sorted((r.fetch_id, r.rate) for r in got.collect()) == [(2, 83.0), (5, 85.0), (7, 88.0)]


def test_feed_snapshot_stream_equals_batch(spark, small_tables, scratch):
    s = tables.read_table(spark, small_tables, "summary_store")
    a = tables.read_table(spark, small_tables, "alert_store")
    created = sorted(r[0] for r in s.select("created_at").collect())
    cut = created[len(created) // 2]
    _land_split(s, "created_at", f"{scratch}/s", [cut])
    _land_split(a, "created_at", f"{scratch}/a", [cut])
    got = SF.live_feed_refresh(spark, f"{scratch}/s", f"{scratch}/a", f"{scratch}/out", f"{scratch}/ckpt").first()
    expected = reports.dashboard_feed_snapshot(spark, small_tables).first()
    assert got.aggregates == expected.aggregates and got.alerts == expected.alerts


def test_broker_source_uses_the_capture_columns(spark):
    from pyspark.errors import AnalysisException

    try:
        records = STR.broker_records(spark, "localhost:9", "raw_crypto_trades")
    except AnalysisException:
        return  # the Kafka connector is not on the classpath of this session
    assert records.columns == ["msg_offset", "topic", "topic_partition", "broker_time", "batch_id", "value"]


def test_ticks_stream_can_price_from_the_rate_stream_table(spark, small_tables, scratch):
    docs = tables.read_table(spark, small_tables, "fx_documents")
    _land(docs.orderBy("fetch_id"), f"{scratch}/fx_land")
    SX.fx_rate_timeline_stream(spark, f"{scratch}/fx_land", f"{scratch}/fx_out", f"{scratch}/fx_ckpt")
    feed = tables.read_table(spark, small_tables, "tick_feed")
    _land(feed, f"{scratch}/land")
    got = STK.ticks_to_trades_stream(spark, f"{scratch}/land", None, f"{scratch}/out", f"{scratch}/ckpt",
                                     accepted_rates=f"{scratch}/fx_out/accepted")
    expected = jobs.ticks_to_trades(spark, small_tables, out=f"{scratch}/batch")
    # the rate stream walks fetches in arrival order, so a few rates may differ; every trade is kept once
    assert got.count() == expected.count()
    assert got.select("landing_offset").distinct().count() == got.count()


def test_stream_publisher_equals_batch_publisher(spark, small_tables, scratch):
    feed = tables.read_table(spark, small_tables, "tick_feed")
    _land(feed, f"{scratch}/land")
    fx_path = tables.table_path(small_tables, "fx_documents")
    got = STK.publish_trades_stream(spark, f"{scratch}/land", fx_path, f"{scratch}/out", f"{scratch}/ckpt")
    expected = jobs.publish_trades(spark, small_tables, out=f"{scratch}/batch")
    assert sorted((r.landing_offset, bytes(r.value)) for r in got.collect()) == \
        sorted((r.landing_offset, bytes(r.value)) for r in expected.collect())


def test_a_micro_batch_is_read_once(spark, scratch):
    rows = [_message(n, 0, "btcinr", 200000.0, MS0 + n, 0) for n in range(20)]
    _land(_messages(spark, rows), f"{scratch}/land")
    read = spark.sparkContext.accumulator(0)

    @F.udf("bigint")
    def counted(offset):
        read.add(1)
        return offset

    records = STR.captured_records(spark, f"{scratch}/land").withColumn("msg_offset", counted("msg_offset"))
    alerts = STR.process_trade_stream(spark, None, f"{scratch}/out", f"{scratch}/ckpt", records=records)
    assert alerts.count() == 20
    assert read.value == 20


def test_new_frames_are_told_apart_without_fields_that_no_trade_needs(spark, small_tables, scratch, monkeypatch):
    carried, new = set(), STK.SeenOffsets.new

    def watched(seen, batch, epoch):
        carried.update(batch.columns)
        return new(seen, batch, epoch)

    monkeypatch.setattr(STK.SeenOffsets, "new", watched)
    _land(tables.read_table(spark, small_tables, "tick_feed"), f"{scratch}/land")
    fx_path = tables.table_path(small_tables, "fx_documents")
    trades = STK.ticks_to_trades_stream(spark, f"{scratch}/land", fx_path, f"{scratch}/out", f"{scratch}/ckpt")
    assert trades.count() > 0
    assert carried == {"landing_offset", "received_at", "s", "p_value", "q_value", "E", "reason"}
