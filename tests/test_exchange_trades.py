"""Runs, candles, nearest rates and latencies over trades made up for the tests."""

from __future__ import annotations

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from tickwise.operators import batch_runs, exchange_trades, fx

UTC = dt.timezone.utc
TRADES = "landing_offset bigint, symbol string, price_inr double, quantity double, volume_inr double, timestamp bigint, t bigint, traded_ms bigint, sold boolean"


def made_up_trades(spark, times):
    chance = random.Random(5)
    rows = [(i, chance.choice("ab"), 10.0 + i % 7, 2.0, 2 * (10.0 + i % 7), ms, i, ms, chance.choice([True, True, None, False])) for i, ms in enumerate(times)]
    return spark.createDataFrame(rows, TRADES).withColumn("trade_time", F.timestamp_millis("timestamp")), rows


@pytest.mark.parametrize("block_ms", [1, 700, 10**9])
def test_runs_do_not_depend_on_the_blocks(spark, block_ms):
    chance = random.Random(3)
    times = [-(2**63), 2**63 - 1, *(chance.randrange(-5000, 60_000) for _ in range(300))]
    trades, rows = made_up_trades(spark, times)
    expected, runs, before = [], [], {}
    for row in sorted(rows, key=lambda r: (r[7], r[6])):
        last = before.get(row[1])
        if last and last[-1][8] == row[8] and row[7] - last[-1][7] <= 400:
            last.append(row)
        else:
            before[row[1]] = [row]
            runs.append(before[row[1]])
    for run in runs:
        total = sum(r[4] for r in run)
        if total > 40:
            expected.append((run[0][0], run[0][1], {True: "sell", False: "buy", None: None}[run[0][8]], run[0][7], run[-1][7], len(run), total, total / (2 * len(run)), max(r[4] for r in run) <= 40))
    got = exchange_trades.large_runs(trades, max_gap_ms=400, threshold=40, block_ms=block_ms)
    assert sorted(map(tuple, got.collect())) == sorted(expected) and len(expected) > 10


def test_candles_fill_short_gaps_only(spark):
    day = 86_400_000
    trades, _ = made_up_trades(spark, [0, 10_000, 180_000, 180_000 + day, 240_001 + 2 * day])
    rows = exchange_trades.candles(trades.withColumn("symbol", F.lit("a"))).orderBy("window_start").collect()
    starts = [int(row["window_start"].replace(tzinfo=UTC).timestamp()) // 60 for row in rows]
    assert starts == [*range(0, 4 + 1440), 2 * 1440 + 4]
    assert [row["trade_count"] for row in rows[:4]] == [2, 0, 0, 1]
    assert tuple(rows[1])[2:6] == (rows[0]["close_inr"],) * 4 and rows[1]["volume_inr"] == 0


def test_the_nearest_observation_wins_and_ties_go_to_the_smaller_id(spark):
    at = lambda us: dt.datetime(2024, 3, 4, tzinfo=UTC) + dt.timedelta(microseconds=us)
    chance, hour = random.Random(9), 3_600_000_000
    seen = [(chance.randrange(10**6), at(chance.randrange(0, 90 * hour, hour // 4)), float(i + 1)) for i in range(60)] + [(7, at(0), None)]
    observed = spark.createDataFrame(seen, "fetch_id bigint, observed_at timestamp, rate double")
    asked = [(at(us),) for us in range(-hour, 92 * hour, hour // 8)]
    events = spark.createDataFrame(asked, "event_time timestamp")
    got = {row["event_time"].replace(tzinfo=UTC): row["rate_fetch_id"] for row in fx.nearest_rates(events, observed, F.unix_micros("event_time")).collect()}
    assert got == {t: min((abs(t - o), i) for i, o, rate in seen if rate)[1] for (t,) in asked}
    none = fx.nearest_rates(events, observed.where("rate IS NULL"), F.unix_micros("event_time"))
    assert none.where("rate_fetch_id IS NOT NULL").isEmpty() and none.count() == len(asked)


def test_latency_quantiles_are_exact(spark):
    start, chance = dt.datetime(2024, 3, 4, tzinfo=UTC), random.Random(1)
    late = [chance.choice([-300, 200, 900, 1000, 1500, 70_000]) + chance.randrange(3) for _ in range(205)]
    base = int(start.timestamp() * 1000)
    trades = spark.createDataFrame([(1, None, base - ms, start) for ms in late] + [(2, "b", base, start), (1, None, None, start)], "batch_id bigint, symbol string, timestamp bigint, broker_time timestamp")
    runs = spark.createDataFrame([(1, start), (1, start + dt.timedelta(seconds=9)), (2, None)], "batch_id bigint, finished_at timestamp")
    rows = {row["symbol"]: row for row in batch_runs.visibility_latency(trades, runs).collect()}
    ordered = sorted(late)
    assert tuple(rows["b"]) == ("b", 1, 1, 0, None, None, None, None, None)
    assert tuple(rows[None])[1:7] == (205, 0, sum(ms < 1000 for ms in late), ordered[102] / 1000, ordered[202] / 1000, ordered[-1] / 1000)
