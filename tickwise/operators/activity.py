"""Event time of the raw feed: stretches in which one pair was silent while others traded."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

_HOUR_MS = 3_600_000
_MINUTE_MS = 60_000


def _floor_to(column: F.Column, step: int) -> F.Column:
    return column - F.pmod(column, F.lit(step))


def events_up_to(events: DataFrame) -> DataFrame:
    """For each time ``E`` the events ``here`` and ``reached``, all up to and including it.

    Running counts per minute, which hold 60,000 times at most, plus one row for each minute.
    """
    times = events.groupBy("E").agg(F.count(F.lit(1)).alias("here")).withColumn("minute", _floor_to(F.col("E"), _MINUTE_MS))
    before = F.sum("n").over(Window.orderBy("minute")) - F.col("n")
    minutes = times.groupBy("minute").agg(F.sum("here").alias("n")).select("minute", before.alias("before"))
    inside = F.sum("here").over(Window.partitionBy("minute").orderBy("E"))
    return times.withColumn("inside", inside).join(minutes, "minute").select("E", "here", (F.col("before") + F.col("inside")).alias("reached"))


def pair_events(good: DataFrame) -> DataFrame:
    """The distinct event times ``E`` of each pair, from good frames."""
    return good.select(F.lower("s").alias("pair"), "E").distinct()


def silent_stretches(events: DataFrame, min_gap_ms: int = _MINUTE_MS) -> DataFrame:
    """Gaps of more than ``min_gap_ms`` between neighbouring events of a pair in which other pairs had events.

    The last event of a pair opens a gap without an end when the feed goes on for longer than the gap.
    ``events`` (see ``pair_events``) is read several times, so it should be stored.  Neighbours are found within hours, then
    between them with one row an hour, so a busy pair spreads over tasks; only gaps are joined
    with the counts of all events.
    """
    hourly = events.withColumn("hour", _floor_to(F.col("E"), _HOUR_MS))
    inside = hourly.select("pair", F.col("E").alias("last_event"), F.lead("E").over(Window.partitionBy("pair", "hour").orderBy("E")).alias("next_event")).where("next_event IS NOT NULL")
    ends = hourly.groupBy("pair", "hour").agg(F.min("E").alias("first"), F.max("E").alias("last_event"))
    between = ends.select("pair", "last_event", F.lead("first").over(Window.partitionBy("pair").orderBy("hour")).alias("next_event"))
    end = events.agg(F.max("E").alias("feed_end"), F.count(F.lit(1)).alias("everything"))

    # Times too far apart for a bigint are far enough.
    stretch = F.try_subtract(F.coalesce("next_event", "feed_end"), F.col("last_event"))
    gaps = inside.union(between).join(F.broadcast(end)).withColumn("silent_ms", stretch).where(F.coalesce(F.col("silent_ms") > min_gap_ms, F.lit(True)))
    counts = events_up_to(events)
    starts = counts.select(F.col("E").alias("last_event"), F.col("reached").alias("up_to_last"))
    stops = counts.select(F.col("E").alias("next_event"), (F.col("reached") - F.col("here")).alias("before_next"))
    counted = gaps.join(starts, "last_event").join(stops, "next_event", "left")
    others = F.coalesce("before_next", "everything") - F.col("up_to_last")
    return counted.select("pair", "last_event", "next_event", "silent_ms", others.alias("other_events")).where("other_events > 0")
