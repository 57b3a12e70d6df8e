"""Jobs that store results: round trips, reruns and atomic publication."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from tickwise.operators import messages as M
from tickwise.operators import storage as ST
from tickwise.operators import ticks as TK
from tickwise.plans import jobs, reports
from tickwise.sources import storage, tables
from tickwise.sources.storage import current_version, list_children


def test_published_records_decode_to_the_same_trades(spark, small_tables, scratch):
    published = jobs.publish_trades(spark, small_tables, out=scratch)
    trades = reports.subscribed_trades(spark, small_tables).select(
        "landing_offset", "symbol", "price_inr", "quantity", "volume_inr", "timestamp")
    decoded = M.decode(published.withColumnRenamed("landing_offset", "msg_offset"), keep=("msg_offset",))
    got = {r.msg_offset: (r.symbol, r.price_inr, r.quantity, r.volume_inr, r.timestamp) for r in decoded.collect()}
    expected = {r.landing_offset: tuple(r)[1:] for r in trades.collect()}
    assert got == expected and len(got) > 0


def test_only_frames_and_fields_that_are_written_are_kept(spark, small_tables, scratch, monkeypatch):
    kept, rejected = {}, TK.rejected_frames

    def watched(parsed):
        kept.update(columns=set(parsed.columns), rows=parsed.count())
        return rejected(parsed)

    monkeypatch.setattr(TK, "rejected_frames", watched)
    trades = jobs.ticks_to_trades(spark, small_tables, out=scratch)
    quarantine = spark.read.parquet(f"{scratch}/quarantine")
    reasons = {r.reason: r["count"] for r in quarantine.groupBy("reason").count().collect()}
    assert reasons == {r.reason: r.frames for r in reports.tick_reject_report(spark, small_tables).collect()}
    assert kept["rows"] == trades.count() + quarantine.count()
    assert kept["columns"] == {"landing_offset", "received_at", "s", "p_value", "q_value", "E", "reason"}


def test_batch_rebuild_twice_leaves_each_row_once(spark, small_tables, scratch):
    first = jobs.process_trade_batches(spark, small_tables, out=scratch)
    rows_first = sorted(first.collect())
    second = jobs.process_trade_batches(spark, small_tables, out=scratch)
    assert sorted(second.collect()) == rows_first
    assert second.count() == second.select("batch_id", "symbol").distinct().count()
    alerts = spark.read.parquet(f"{scratch}/alerts")
    assert alerts.count() == alerts.select("msg_offset").distinct().count()
    rejects = spark.read.parquet(f"{scratch}/rejects")
    trades = reports.decoded_trades(spark, small_tables)
    summaries = trades.groupBy("batch_id", "symbol").count().count()
    assert second.count() + rejects.where("kind = 'summary'").count() == summaries


def test_compaction_publishes_a_new_version_atomically(spark, small_tables, scratch):
    root = f"{scratch}/summary_store"
    once = jobs.summary_store_compaction(spark, small_tables, table_root=root)
    first = current_version(spark, root)
    again = jobs.summary_store_compaction(spark, small_tables, table_root=root)
    assert current_version(spark, root) != first
    assert not [n for n in list_children(spark, root) if n.startswith("_staging")]
    assert sorted(once.drop("copies").collect()) == sorted(again.drop("copies").collect())
    store = tables.summary_store(spark, small_tables)
    assert once.agg(F.sum("copies")).first()[0] == store.count()


def test_row_ids_are_unique_and_stable(spark, small_tables):
    conformed = reports.alert_storage_conform(spark, small_tables)
    a = {r.msg_offset: r.id for r in ST.with_insert_defaults(conformed).collect()}
    b = {r.msg_offset: r.id for r in ST.with_insert_defaults(conformed.repartition(7)).collect()}
    assert a == b and len(set(a.values())) == len(a)


def test_quantiles_stay_within_the_rank_error(spark, small_tables):
    trades = reports.decoded_trades(spark, small_tables).where(F.abs("volume_inr") < float("inf"))
    values = {}
    for r in trades.select("symbol", "volume_inr").collect():
        values.setdefault(r.symbol, []).append(r.volume_inr)
    for r in reports.volume_quantiles_approx(spark, small_tables).collect():
        xs = sorted(values[r.symbol])
        n = len(xs)
        assert r.records == n
        for q, v in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99), (0.999, r.p999)):
            below = sum(1 for x in xs if x < v)
            at_most = sum(1 for x in xs if x <= v)
            assert v in xs and below - 0.001 * n <= q * n <= at_most + 0.001 * n and not math.isnan(v)


def test_a_stopped_archive_job_leaves_each_row_in_one_place(spark, small_tables, scratch, monkeypatch):
    """Stops when the archive is written and the live table is not, then runs again, also with rows that landed later."""
    landed = f"{scratch}/landed"
    for name in ("summary_store", "alert_store"):
        rows = tables.read_table(spark, small_tables, name)
        rows.where("id % 3 > 0").write.parquet(f"{landed}/{name}.parquet")
    publish = storage.publish_as

    def stop(*arguments):
        raise RuntimeError("stopped")

    monkeypatch.setattr(storage, "publish_as", stop)
    with pytest.raises(RuntimeError):
        jobs.stored_table_archive(spark, landed, f"{scratch}/out", keep_days=1)
    monkeypatch.setattr(storage, "publish_as", publish)
    once = sorted(map(str, jobs.stored_table_archive(spark, landed, f"{scratch}/out", keep_days=1).collect()))
    assert once == sorted(map(str, jobs.stored_table_archive(spark, landed, f"{scratch}/out", keep_days=1).collect()))
    assert storage.committed_epochs(spark, f"{scratch}/out/alert_store/live") == [1]

    got = jobs.stored_table_archive(spark, small_tables, f"{scratch}/out", keep_days=1)
    whole = jobs.stored_table_archive(spark, small_tables, f"{scratch}/other", keep_days=1)
    assert sorted(map(str, got.collect())) == sorted(map(str, whole.collect()))
    for name in ("summary_store", "alert_store"):
        table = storage.ArchivedTable(spark, f"{scratch}/out/{name}", tables.SCHEMAS[name])
        assert table.archived().count() > 0 or got.where("archived").isEmpty()
        assert sorted(map(str, table.live().union(table.archived()).collect())) == sorted(map(str, tables.read_table(spark, small_tables, name).collect()))
