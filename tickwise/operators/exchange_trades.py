"""Candles and runs over exchange trades that count once each.

The trades carry, beside their rupee price and value, the exchange's id ``t``, its time ``traded_ms`` and ``sold``, the side that
took the offer.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickwise import config

DAY_SECONDS = 86_400
HOUR_MS = 3_600_000


def candles(trades: DataFrame, size_seconds: int = 60, longest_gap_seconds: int = DAY_SECONDS) -> DataFrame:
    """First, highest, lowest and last rupee price per symbol and aligned window of ``trade_time``, with traded, bought and sold value.

    Windows without trades between two others get the last price and no value, unless those two start more than
    ``longest_gap_seconds`` apart.  Only finished windows are put in order, one row each, so that
    step grows with time and not with the number of trades.
    """
    step = size_seconds * 1_000_000
    order = F.struct("timestamp", "t", "landing_offset")
    value = lambda side: F.coalesce(F.sum(F.when(F.col("sold") == F.lit(side), F.col("volume_inr"))), F.lit(0.0))
    traded = trades.where("trade_time IS NOT NULL").groupBy("symbol", F.window("trade_time", f"{size_seconds} seconds").alias("w")).agg(
        F.min_by("price_inr", order).alias("open_inr"), F.max("price_inr").alias("high_inr"), F.min("price_inr").alias("low_inr"), F.max_by("price_inr", order).alias("close_inr"),
        F.sum("volume_inr").alias("volume_inr"), value(False).alias("buy_volume_inr"), value(True).alias("sell_volume_inr"), F.count(F.lit(1)).alias("trade_count"),
    ).withColumn("start", F.unix_micros("w.start"))
    following = F.lead("start").over(Window.partitionBy("symbol").orderBy("start"))
    last = F.when(following - F.col("start") <= longest_gap_seconds * 1_000_000, following - step).otherwise(F.col("start"))
    filled = traded.withColumn("last", last).withColumn("at", F.explode(F.sequence("start", "last", F.lit(step))))
    own = F.col("at") == F.col("start")
    price = lambda name: F.when(own, F.col(name)).otherwise(F.col("close_inr")).alias(name)
    amount = lambda name: F.when(own, F.col(name)).otherwise(0).alias(name)
    return filled.select(
        "symbol", F.timestamp_micros("at").alias("window_start"), *map(price, ("open_inr", "high_inr", "low_inr", "close_inr")),
        *map(amount, ("volume_inr", "buy_volume_inr", "sell_volume_inr", "trade_count")),
    )


def large_runs(trades: DataFrame, max_gap_ms: int = 1000, threshold: float = config.ALERT_THRESHOLD, block_ms: int = HOUR_MS) -> DataFrame:
    """Runs of trades on one side, each at most ``max_gap_ms`` after the one before, that are worth more than ``threshold`` together.

    A large order filled in parts raises no alert per trade, but its run does.  Runs are built within blocks of time, so that a busy
    symbol spreads over many tasks.  Only the first and last run of each block are then compared with
    their neighbours and joined where they go on.
    """
    side = F.when(F.col("sold"), "sell").when(~F.col("sold"), "buy")
    rows = trades.where("traded_ms IS NOT NULL").withColumns({"side": side, "block": F.expr(f"traded_ms div {block_ms}")})

    def goes_on(start: str, end: str, order: Window) -> F.Column:
        """Whether a row follows the one before it closely, on the same side.  Times too far apart to subtract do not."""
        close = F.try_subtract(F.col(start), F.lag(end).over(order)) <= max_gap_ms
        return F.coalesce(close & F.col("side").eqNullSafe(F.lag("side").over(order)), F.lit(False))

    in_block = Window.partitionBy("symbol", "block").orderBy("traded_ms", "t", "landing_offset")
    starts = rows.withColumn("new", F.when(goes_on("traded_ms", "traded_ms", in_block), 0).otherwise(1))
    runs = starts.withColumn("run", F.sum("new").over(in_block)).groupBy("symbol", "block", "run").agg(
        F.min(F.struct("traded_ms", "t", "landing_offset")).alias("first"), F.any_value("side").alias("side"), F.min("traded_ms").alias("start_ms"), F.max("traded_ms").alias("end_ms"),
        F.count(F.lit(1)).alias("trades"), F.sum("volume_inr").alias("total"), F.sum("quantity").alias("quantity"), F.max("volume_inr").alias("largest"),
    ).withColumn("runs", F.max("run").over(Window.partitionBy("symbol", "block")))

    at_edge = (F.col("run") == 1) | (F.col("run") == F.col("runs"))
    order = Window.partitionBy("symbol").orderBy("block", "run")
    head = F.last(F.when(~F.col("on"), F.col("first")), ignorenulls=True).over(order)
    edges = runs.where(at_edge).withColumn("on", (F.col("run") == 1) & goes_on("start_ms", "end_ms", order)).withColumn("head", head).drop("on")
    whole = edges.unionByName(runs.where(~at_edge).withColumn("head", F.col("first"))).groupBy("symbol", "head").agg(
        F.any_value("side").alias("side"), F.min("start_ms").alias("start_ms"), F.max("end_ms").alias("end_ms"), F.sum("trades").alias("trades"),
        F.sum("total").alias("total_volume_inr"), F.sum("quantity").alias("quantity"), F.max("largest").alias("largest"),
    )
    return whole.where(F.col("total_volume_inr") > threshold).select(
        F.col("head.landing_offset").alias("first_offset"), "symbol", "side", "start_ms", "end_ms", "trades", "total_volume_inr",
        F.when(F.col("quantity") != 0, F.col("total_volume_inr") / F.col("quantity")).alias("avg_price_inr"), (F.col("largest") <= threshold).alias("only_together"),
    )
