"""Per-symbol summaries: per micro-batch and per event-time window.

Every summary holds the time range, the total rupee value, the unweighted
mean price and the number of records.  Nulls are skipped by the sums and the
mean, NaN propagates, and the count includes records with null fields.  All
aggregates are partial-then-final hash aggregates, so a hot symbol or batch is
reduced on the map side before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickwise import config
from tickwise.operators.alerts import is_large


def _measures() -> list[F.Column]:
    return [
        F.sum("volume_inr").alias("total_volume_inr"),
        F.avg("price_inr").alias("avg_price_inr"),
        F.count(F.lit(1)).alias("trade_count"),
    ]


def batch_summary(trades: DataFrame) -> DataFrame:
    """One row per batch_id and symbol (null is its own group)."""
    return trades.groupBy("batch_id", "symbol").agg(
        F.min("trade_time").alias("window_start"), F.max("trade_time").alias("window_end"), *_measures()
    ).select("batch_id", "symbol", "window_start", "window_end", "total_volume_inr", "avg_price_inr", "trade_count")


def batch_summary_without_alerts(trades: DataFrame, threshold: float = config.ALERT_THRESHOLD) -> DataFrame:
    """Batch summaries over the trades that raised no alert."""
    return batch_summary(trades.where(~is_large(F.col("volume_inr"), threshold)))


def batch_counts(trades: DataFrame, threshold: float = config.ALERT_THRESHOLD) -> DataFrame:
    """Per batch: alerts raised, summary rows produced and records."""
    per_symbol = trades.groupBy("batch_id", "symbol").agg(
        F.count_if(is_large(F.col("volume_inr"), threshold)).alias("alerts"), F.count(F.lit(1)).alias("n")
    )
    return per_symbol.groupBy("batch_id").agg(
        F.sum("alerts").alias("alert_count"),
        F.count(F.lit(1)).alias("summary_count"),
        F.sum("n").alias("trade_count"),
    )


def window_summary(trades: DataFrame, size: str = "1 minute", slide: str | None = None) -> DataFrame:
    """Per symbol and aligned event-time window [start, start + size) of
    trade_time; sliding when ``slide`` is given."""
    timed = trades.where(F.col("trade_time").isNotNull())
    w = F.window("trade_time", size, slide) if slide else F.window("trade_time", size)
    return timed.groupBy("symbol", w.alias("w")).agg(*_measures()).select(
        "symbol",
        F.col("w.start").alias("window_start"),
        F.col("w.end").alias("window_end"),
        "total_volume_inr", "avg_price_inr", "trade_count",
    )
