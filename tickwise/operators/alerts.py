"""Large-trade alerts and threshold analysis.

A trade is large when its rupee value is strictly above the threshold.  NaN
and positive infinity compare above every number in Spark, so they alert; a
null value never does.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickwise import config
from tickwise.functions.money import volume_multiplier
from tickwise.sources.storage import broadcast_if_small


def is_large(volume: F.Column, threshold: float = config.ALERT_THRESHOLD) -> F.Column:
    return F.coalesce(volume > F.lit(float(threshold)), F.lit(False))


def large_trades(trades: DataFrame, threshold: float = config.ALERT_THRESHOLD,
                 keep: tuple[str, ...] = ("batch_id", "msg_offset"), extra: tuple[str, ...] = ()) -> DataFrame:
    """Alert rows: keys, symbol, alert_timestamp, trade price and value, the
    value as a multiple of the threshold, then any ``extra`` columns."""
    if not threshold > 0:
        raise ValueError("threshold must be positive")
    return trades.where(is_large(F.col("volume_inr"), threshold)).select(
        *keep,
        "symbol",
        F.col("trade_time").alias("alert_timestamp"),
        F.col("price_inr").alias("trade_price_inr"),
        F.col("volume_inr").alias("trade_volume_inr"),
        volume_multiplier(F.col("volume_inr"), threshold).alias("volume_multiplier"),
        *extra,
    )


def threshold_sweep(trades: DataFrame, thresholds: Iterable[float] = config.SWEEP_THRESHOLDS) -> DataFrame:
    """Alerts each candidate threshold would raise, from one pass over the trades."""
    thresholds = sorted({float(t) for t in thresholds})
    if not thresholds or min(thresholds) <= 0:
        raise ValueError("thresholds must be positive")
    v = F.col("volume_inr")
    aggs = [F.count(v).alias("trades")] + [
        F.count_if(v > F.lit(t)).alias(f"a{i}") for i, t in enumerate(thresholds)
    ]
    counts = trades.agg(*aggs)
    rows = F.array(*[
        F.struct(F.lit(t).alias("threshold"), F.col(f"a{i}").alias("alerts")) for i, t in enumerate(thresholds)
    ])
    return counts.select(F.explode(rows).alias("r"), "trades").select("r.threshold", "r.alerts", "trades")


def anomaly_scores(trades: DataFrame, z_limit: float = 3.5, accuracy: int = 10000,
                   max_broadcast_symbols: int = 1_000_000) -> DataFrame:
    """Score each trade's value against its symbol's usual trade size.

    The baseline per symbol is the median and the median absolute deviation
    of log10(value) over that symbol's positive finite values; the score is
    the robust z-score 0.6745 * (x - median) / MAD.  A trade is anomalous
    when its score exceeds ``z_limit``.  Medians are approximate (rank error
    1/accuracy), computed with mergeable sketches, so a hot symbol is reduced
    map-side.  The baseline has one row per symbol and is broadcast after a
    size check.
    """
    v = F.col("volume_inr")
    usable = trades.where((v > 0) & (v < F.lit(float("inf")))).withColumn("x", F.log10(v))
    med = usable.groupBy("symbol").agg(
        F.percentile_approx("x", 0.5, accuracy).alias("median_log"), F.count(F.lit(1)).alias("baseline_trades")
    )
    med = broadcast_if_small(med.withColumnRenamed("symbol", "m_symbol"), max_broadcast_symbols)
    dev = usable.join(med, F.col("symbol").eqNullSafe(F.col("m_symbol")), "inner").select(
        "m_symbol", F.abs(F.col("x") - F.col("median_log")).alias("d")
    )
    mad = dev.groupBy(F.col("m_symbol").alias("d_symbol")).agg(F.percentile_approx("d", 0.5, accuracy).alias("mad_log"))
    base = broadcast_if_small(
        med.join(mad, F.col("m_symbol").eqNullSafe(F.col("d_symbol")), "left").select(
            F.col("m_symbol").alias("b_symbol"), "median_log", "mad_log", "baseline_trades"
        ),
        max_broadcast_symbols,
    )
    scored = trades.join(base, F.col("symbol").eqNullSafe(F.col("b_symbol")), "left")
    x = F.when((v > 0) & (v < F.lit(float("inf"))), F.log10(v))
    score = F.when(F.col("mad_log") > 0, F.lit(0.6745) * (x - F.col("median_log")) / F.col("mad_log"))
    return scored.select(
        "batch_id", "msg_offset", "symbol", "volume_inr",
        F.pow(F.lit(10.0), F.col("median_log")).alias("baseline_volume_inr"),
        "baseline_trades",
        score.alias("score"),
        F.coalesce(score > z_limit, F.lit(False)).alias("is_anomaly"),
    )


def symbol_thresholds(trades: DataFrame, quantile: float = 0.99, accuracy: int = 10000,
                      global_threshold: float = config.ALERT_THRESHOLD,
                      max_broadcast_symbols: int = 1_000_000) -> DataFrame:
    """Per-symbol alert thresholds: the ``quantile`` of each symbol's finite
    trade values, and how many alerts it would raise next to the one global
    threshold.

    Quantiles come from mergeable sketches (rank error 1/accuracy); the
    per-symbol thresholds are joined back to the trades after a size check.
    """
    v = F.col("volume_inr")
    finite = trades.where(F.abs(v) < F.lit(float("inf")))
    limits = finite.groupBy("symbol").agg(
        F.count(F.lit(1)).alias("records"), F.percentile_approx("volume_inr", quantile, accuracy).alias("threshold")
    )
    limits = broadcast_if_small(limits.withColumnRenamed("symbol", "t_symbol"), max_broadcast_symbols)
    joined = trades.join(limits, F.col("symbol").eqNullSafe(F.col("t_symbol")), "inner")
    counts = joined.groupBy("t_symbol").agg(
        F.count_if(v > F.col("threshold")).alias("alerts"),
        F.count_if(is_large(v, global_threshold)).alias("global_alerts"),
    )
    counts = counts.withColumnRenamed("t_symbol", "c_symbol")
    return limits.join(counts, F.col("t_symbol").eqNullSafe(F.col("c_symbol"))).select(
        F.col("t_symbol").alias("symbol"), "records", "threshold", "alerts", "global_alerts"
    )
