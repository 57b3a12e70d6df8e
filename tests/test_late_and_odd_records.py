"""Records that arrive hours late, and JSON texts in unusual but valid forms.  All made up."""

from __future__ import annotations

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from tickwise.operators import messages, ticks
from tickwise.sources.tables import SCHEMAS
from tickwise.streaming import trades as stream

START = dt.datetime(2024, 3, 4, 12, tzinfo=dt.timezone.utc)


@pytest.fixture()
def landed(spark, scratch):
    """Six files of one record each; the fifth record is 2.5 hours late, the sixth a copy of it."""
    for batch, (offset, minutes) in enumerate([(1, 0), (2, 90), (3, 180), (4, 200), (5, 50), (5, 50)]):
        at = START + dt.timedelta(minutes=minutes)
        value = json.dumps({"symbol": "btcinr", "price_inr": 1.0, "quantity": 2e5 + offset, "volume_inr": 2e5 + offset, "timestamp": int(at.timestamp() * 1000)})
        row = (offset, "raw_crypto_trades", 0, at, batch, bytearray(value.encode()))
        spark.createDataFrame([row], SCHEMAS["trade_messages"]).coalesce(1).write.mode("append").parquet(f"{scratch}/landing")
    return scratch


def test_late_records_are_kept_by_every_stream_on_trades(spark, landed):
    delivered = []
    deliver = lambda rows, table, epoch: delivered.append((table, rows.count()))
    alerts = stream.process_trade_stream(spark, f"{landed}/landing", f"{landed}/a", f"{landed}/ca", deliver=deliver)
    assert sorted(row["msg_offset"] for row in alerts.collect()) == [1, 2, 3, 4, 5]
    assert sum(n for table, n in delivered if table == "alerts") == 5
    assert [table for table, _ in delivered[:2]] == ["alerts", "summaries"]
    table = stream.tumbling_summary_upsert(spark, f"{landed}/landing", f"{landed}/b", f"{landed}/cb")
    assert table.agg(F.sum("trade_count")).first()[0] == 5
    kept = stream.stream_trade_dedup(spark, f"{landed}/landing", f"{landed}/c", f"{landed}/cc")
    assert sorted(row["msg_offset"] for row in kept.collect()) == [1, 2, 3, 4, 5]
    stream.tumbling_summary_stream(spark, f"{landed}/landing", f"{landed}/d", f"{landed}/cd", lateness="10 minutes")
    assert stream.dropped_late_records(spark, f"{landed}/d") == 1


def test_equal_offsets_of_two_partitions_stay_two_records(spark):
    raw = spark.createDataFrame([(7, 0), (7, 1)], "offset long, partition int").withColumns(
        {"topic": F.lit("t"), "timestamp": F.current_timestamp(), "value": F.lit(b"x")})
    assert stream.broker_columns(raw).select("msg_offset").distinct().count() == 2


@pytest.mark.parametrize(("payload", "reason", "event_time"), [
    ('{"s":"BTCUSDT","p":"1.10","q":"2","E":5}\n', None, 5),
    ('{"m":{"E":5,"x":{"s":"A"}},"s":"BTCUSDT","p":"1.10","q":"2","E":1704067200000}', None, 1704067200000),
    ('{"s":"BTCUSDT","p":"1.10","q":"2","E":5}{"a":1}', "not_object", None),
    ('{"s":"BTCUSDT","p":"1.10","q":"2","E":5}}', "not_object", None),
    ('{"m":{"E":5},"s":"BTCUSDT","p":"1.10","q":"2"}', "missing_field", None),
    ('{"s":"BTCUSDT","p":"1.10","q":"2","E":1704067200000000}', None, 1704067200000000),
])
def test_only_the_keys_of_one_whole_object_count(spark, payload, reason, event_time):
    frame = spark.createDataFrame([(1, START, payload)], "landing_offset long, received_at timestamp, payload string")
    row = ticks.parse_frames(frame).first()
    assert (row["reason"], row["E"]) == (reason, event_time)
    assert reason is not None or row["p"] == "1.10"


def test_infinite_values_survive_encoding(spark):
    from tickwise.operators.conversion import encode_trade_value

    trade = spark.createDataFrame([(1, "btcinr", 1.0, 1.0, float("inf"), 5)], "landing_offset long, symbol string, price_inr double, quantity double, volume_inr double, timestamp long")
    assert messages.decode(encode_trade_value(trade), keep=("landing_offset",)).first()["volume_inr"] == float("inf")
