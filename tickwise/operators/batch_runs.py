"""Processing times of the stream job's micro-batches, from its run log."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Seconds between micro-batches that the stream job is meant to keep.
CADENCE_SECONDS = 60

#: Batch ids whose intervals one task computes.
BLOCK = 4096


def seconds_between(start: Column, end: Column) -> Column:
    return (F.unix_micros(end) - F.unix_micros(start)) / 1_000_000


def processing_profile(runs: DataFrame) -> DataFrame:
    """One row per micro-batch with the times of its last run.

    ``runs`` counts all runs, ``interval_seconds`` is the time since the start of the batch
    before, and ``over_cadence`` tells whether processing took more than a minute.  A run
    that never finished has no duration.
    """
    last = runs.groupBy("batch_id").agg(
        F.count_distinct("run_id").alias("runs"), F.max(F.struct("run_id", "started_at", "finished_at")).alias("last")
    )
    batches = last.select("batch_id", "runs", "last.started_at", "last.finished_at", F.floor(F.col("batch_id") / BLOCK).alias("block"))
    # One row per block, so the only window over everything stays short.
    ends = batches.groupBy("block").agg(F.max_by("started_at", "batch_id").alias("block_end"))
    before = ends.select("block", F.lag("block_end").over(Window.orderBy("block")).alias("block_before"))
    previous = F.coalesce(F.lag("started_at").over(Window.partitionBy("block").orderBy("batch_id")), "block_before")
    duration = seconds_between(F.col("started_at"), F.col("finished_at"))
    return batches.join(before, "block").select(
        "batch_id",
        "runs",
        "started_at",
        "finished_at",
        duration.alias("duration_seconds"),
        seconds_between(previous, F.col("started_at")).alias("interval_seconds"),
        (duration > CADENCE_SECONDS).alias("over_cadence"),
    )


def visibility_latency(trades: DataFrame, runs: DataFrame) -> DataFrame:
    """Per symbol, how long trades take from the exchange until a run of their batch has stored their results.

    A trade is visible when the first run of its batch finished; without one it is pending.  Quantiles are exact: trades are counted
    per latency, then per whole second, so the running count of a symbol passes over its seconds and, within each
    second, over its latencies, and never over all its trades.
    """
    finished = runs.where("finished_at IS NOT NULL").groupBy("batch_id").agg(F.min("finished_at").alias("finished_at"))
    event, visible, broker = F.col("timestamp").cast("double") * 1e3, F.unix_micros("finished_at"), F.unix_micros("broker_time")
    timed = trades.where("timestamp IS NOT NULL").join(finished, "batch_id", "left").select(
        "symbol", (visible - event).alias("latency"), F.when(visible.isNotNull(), broker - event).alias("to_broker"), (visible - broker).alias("in_job")
    )
    sums = [f(c).alias(f"{name}_{c}") for c in ("to_broker", "in_job") for name, f in (("sum", F.sum), ("n", F.count))]
    second = F.floor(F.col("latency") / 1e6).alias("second")
    points = timed.groupBy("symbol", "latency", second).agg(F.count(F.lit(1)).alias("n"), *sums)

    seconds = points.where("latency IS NOT NULL").groupBy("symbol", "second").agg(F.sum("n").alias("in_second"))
    of_symbol = Window.partitionBy("symbol")
    seconds = seconds.select(
        F.col("symbol").alias("its_symbol"), F.col("second").alias("its_second"),
        (F.sum("in_second").over(of_symbol.orderBy("second")) - F.col("in_second")).alias("earlier"), F.sum("in_second").over(of_symbol).alias("all"),
    )
    running = F.sum("n").over(Window.partitionBy("symbol", "second").orderBy("latency"))
    placed = points.withColumn("running", running).join(seconds, F.col("symbol").eqNullSafe(F.col("its_symbol")) & (F.col("second") == F.col("its_second")), "left")
    reached = 100 * (F.col("earlier") + F.col("running"))
    quantile = lambda percent: F.min(F.when(reached >= percent * F.col("all"), F.col("latency"))) / 1e6
    mean = lambda name: F.when(F.sum(f"n_{name}") > 0, F.sum(f"sum_{name}") / F.sum(f"n_{name}") / 1e6)
    count = lambda which: F.coalesce(F.sum(F.when(which, F.col("n"))), F.lit(0))
    return placed.groupBy("symbol").agg(
        F.sum("n").alias("records"), count(F.col("latency").isNull()).alias("pending"), count(F.col("latency") < 1e6).alias("subsecond"),
        quantile(50).alias("p50_seconds"), quantile(99).alias("p99_seconds"), (F.max("latency") / 1e6).alias("max_seconds"),
        mean("to_broker").alias("avg_to_broker_seconds"), mean("in_job").alias("avg_in_job_seconds"),
    )
