"""Streams that stop halfway through a micro-batch and start again.  The trades are made up."""

from __future__ import annotations

import datetime as dt
import json

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from tickwise.plans import reports
from tickwise.sources import jdbc, storage
from tickwise.sources.delivery import FolderDatabase
from tickwise.sources.tables import SCHEMAS
from tickwise.streaming import trades as stream
from tickwise.streaming.common import RANGE_BITS, SeenOffsets

START = dt.datetime(2024, 3, 4, 23, 50, tzinfo=dt.timezone.utc)


@pytest.fixture()
def landed(spark, scratch):
    """Five micro-batches over midnight, with a refused symbol, retries and another topic."""
    rows = []
    for batch in range(5):
        for n in range(6):
            at = START + dt.timedelta(minutes=5 * batch, seconds=n)
            symbol = ["btcinr", "ethinr", "x" * 30][n % 3]
            value = json.dumps({"symbol": symbol, "price_inr": 2.0 + n, "quantity": 1.0, "volume_inr": 1e5 * n, "timestamp": int(at.timestamp() * 1000)})
            rows.append((10 * batch + n, "raw_crypto_trades" if n != 4 else "other", 0, at, batch, bytearray(value.encode())))
    messages = spark.createDataFrame(rows, SCHEMAS["trade_messages"])
    messages.coalesce(1).write.parquet(f"{scratch}/trade_messages.parquet")
    for batch in range(5):
        messages.where(F.col("batch_id") == batch).coalesce(1).write.mode("append").parquet(f"{scratch}/landing")
    return scratch


class Stopping(FolderDatabase):
    """Stops before or after it takes the third micro-batch's summaries, once."""

    def __init__(self, root: str, after: bool):
        super().__init__(root)
        self.after, self.calls = after, 0

    def deliver(self, rows, table, key):
        self.calls += table == "summaries"
        if self.calls == 3 and table == "summaries":
            if self.after:
                super().deliver(rows, table, key)
            raise RuntimeError("stopped")
        super().deliver(rows, table, key)


@pytest.mark.parametrize("after", [False, True])
def test_a_stop_between_two_writes_leaves_each_row_once(spark, landed, after):
    database = Stopping(f"{landed}/db", after)
    run = lambda: stream.write_stream_to_database(spark, f"{landed}/landing", f"{landed}/out", f"{landed}/ckpt", database)
    with pytest.raises(StreamingQueryException):
        run()
    assert database.rows(spark, "alerts").select("batch_id").distinct().count() == 3
    found = {(row["batch_id"], row["table_name"]): (row["rows_written"], row["rows_refused"]) for row in run().collect()}
    counts = reports.batch_counts(spark, landed).collect()
    refused = {(row["batch_id"], row["kind"]): row["n"] for row in reports.storage_rejects(spark, landed).groupBy("batch_id", "kind").agg(F.count("*").alias("n")).collect()}
    for row in counts:
        for table, kind, raised in (("alerts", "alert", row["alert_count"]), ("summaries", "summary", row["summary_count"])):
            left = refused.get((row["batch_id"], kind), 0)
            assert found[row["batch_id"], table] == (raised - left, left)
    assert len(found) == 2 * len(counts) == 10


def test_a_stop_while_the_minute_table_is_written_loses_nothing(spark, landed, monkeypatch):
    publish, calls = storage.publish_as, []

    def stopping(*arguments):
        calls.append(arguments)
        if len(calls) == 3:
            raise RuntimeError("stopped")
        publish(*arguments)

    monkeypatch.setattr(storage, "publish_as", stopping)
    run = lambda: stream.tumbling_summary_upsert(spark, f"{landed}/landing", f"{landed}/minutes", f"{landed}/ckpt")
    with pytest.raises(StreamingQueryException):
        run()
    assert stream.upsert_table_summary(spark, f"{landed}/minutes").agg(F.sum("trade_count")).first()[0] == 10
    assert sorted(run().collect()) == sorted(reports.tumbling_summary(spark, landed).collect())


def test_a_stop_and_a_lost_checkpoint_leave_each_row_once(spark, landed, monkeypatch):
    write, calls = stream.write_epoch, []

    def stopping(rows, base, epoch):
        calls.append(base)
        if base.endswith("/summaries") and sum(b == base for b in calls) == 3:
            raise RuntimeError("stopped")
        write(rows, base, epoch)

    monkeypatch.setattr(stream, "write_epoch", stopping)
    run = lambda checkpoint: stream.resumable_trade_stream(spark, f"{landed}/landing", f"{landed}/out", f"{landed}/{checkpoint}")
    with pytest.raises(StreamingQueryException):
        run("first")
    assert spark.read.parquet(f"{landed}/out/alerts").select("batch_id").distinct().count() == 3
    alerts = reports.large_trade_alerts(spark, landed)
    expected = [(0, 25, 45, 4, alerts.count())]
    assert [tuple(row) for row in run("second").collect()] == expected
    assert [tuple(row) for row in run("third").collect()] == expected
    assert sorted(spark.read.parquet(f"{landed}/out/alerts").select(alerts.columns).collect()) == sorted(alerts.collect())
    summaries = reports.batch_symbol_summary(spark, landed)
    assert sorted(spark.read.parquet(f"{landed}/out/summaries").select(summaries.columns).collect()) == sorted(summaries.collect())


def test_stored_records_are_not_decoded_again_with_a_new_checkpoint(spark, landed, monkeypatch):
    new, decoded = SeenOffsets.new, []

    def watched(seen, batch, epoch):
        decoded.append(sorted(r.msg_offset for r in batch.select("msg_offset").collect()))
        return new(seen, batch, epoch)

    monkeypatch.setattr(SeenOffsets, "new", watched)
    run = lambda checkpoint: stream.resumable_trade_stream(spark, f"{landed}/landing", f"{landed}/out", f"{landed}/{checkpoint}", max_files_per_trigger=None)
    progress = run("first").collect()
    assert run("second").collect() == progress
    assert [len(offsets) for offsets in decoded] == [30, 24]
    assert min(decoded[1]) == 10


def test_only_offsets_before_the_first_gap_are_passed_over(spark, scratch):
    seen = SeenOffsets(f"{scratch}/seen", "at")
    rows = lambda *offsets: spark.createDataFrame([(n,) for n in offsets], "at bigint")
    left = lambda batch, epoch: sorted((r.at for r in seen.past_first_run(batch, epoch).collect()), key=lambda at: (at is not None, at))
    border = 1 << RANGE_BITS
    everything = rows(None, 0, 5, border - 1, border, border + 1, border + 3, border + 4)
    assert len(left(everything, 0)) == 8
    seen.new(rows(None, *range(5, border + 2), border + 3), 0)
    assert len(left(everything, 0)) == 8
    assert left(everything, 1) == [None, 0, border + 3, border + 4]
    seen.release()


def test_seen_offsets_merge_when_gaps_close(spark, scratch):
    seen, found = SeenOffsets(f"{scratch}/seen", "offset"), []
    for epoch, offsets in enumerate([[0, 1, 2, 9], [4, 5, 2], [3, 3, 9], [6, 8, None], [7, 0, 5], [7]]):
        batch = spark.createDataFrame([(x, "row") for x in offsets], "offset long, text string")
        found.append(sorted(row["offset"] for row in seen.new(batch, epoch).where("offset IS NOT NULL").collect()))
    assert found == [[0, 1, 2, 9], [4, 5], [3], [6, 8], [7], []]
    assert [tuple(row) for row in spark.read.parquet(f"{scratch}/seen/epoch=5").collect()] == [(0, 9)]
    assert storage.committed_epochs(spark, f"{scratch}/seen") == [4, 5]


def test_new_rows_are_read_once_and_known_intervals_may_be_long(spark, scratch):
    spark.createDataFrame([(0, 100_000)], "first long, last long").write.parquet(f"{scratch}/seen/epoch=0")
    read = spark.sparkContext.accumulator(0)

    @F.udf("bigint")
    def counted(offset):
        read.add(1)
        return offset

    seen = SeenOffsets(f"{scratch}/seen", "offset")
    batch = spark.range(99_990, 100_020).select(counted("id").alias("offset"))
    new = seen.new(batch, 1)
    assert new.count() == 19 and new.agg(F.min("offset")).first()[0] == 100_001
    assert read.value == 30
    seen.release()
    assert seen.new(batch, 2).isEmpty()


class Connection:
    """Records what it is told, and fails on request."""

    def __init__(self, held: bool = False, fails: bool = False):
        self.held, self.fails, self.done = held, fails, []

    def __getattr__(self, name):
        def call(*arguments):
            if name == "executeUpdate":
                if self.fails and arguments:
                    raise RuntimeError("no connection")
                self.done.append(arguments[0] if arguments else "note")
                return 0 if self.held else 1
            if name in ("commit", "rollback"):
                self.done.append(name)
            return self
        return call


def test_rows_and_their_record_are_one_transaction():
    insert = "INSERT INTO whale_alerts (symbol) SELECT symbol FROM staged"
    for connection, wanted in ((Connection(), ["note", insert, "commit"]), (Connection(held=True), ["note", "commit"])):
        jdbc.add_staged(connection, "staged", "whale_alerts", ["symbol"], "k-1")
        assert connection.done == wanted
    broken = Connection(fails=True)
    with pytest.raises(RuntimeError):
        jdbc.add_staged(broken, "staged", "whale_alerts", ["symbol"], "k-1")
    assert broken.done == ["note", "rollback"]
