"""How a symbol's price moved around each large trade."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

FIVE_MINUTES_MS = 300_000

#: A place behind every trade of a span.
_END = 2**63 - 1


def price_impact(alerts: DataFrame, trades: DataFrame, window_ms: int = FIVE_MINUTES_MS) -> DataFrame:
    """Trades and mean price of the alert's symbol within ``window_ms`` before and after each alert.

    ``alerts`` has ``msg_offset``, ``symbol`` and ``timestamp`` (epoch ms); ``trades`` has ``symbol``, ``timestamp`` and ``price_inr``.
    Trades at the alert's own millisecond belong to neither side.

    No trade is joined with another.  Time is cut into spans as long as the window, and each trade time
    gets the running count and sum of its span.  A window then is the end of one span and
    the start of the next, so six lookups give both windows of an alert.  One span of a busy
    symbol, at most one row a millisecond, is the most that a task holds.
    """
    span = F.col("timestamp") - F.pmod("timestamp", F.lit(window_ms))
    finite = F.col("timestamp").isNotNull() & F.col("symbol").isNotNull() & (F.abs("price_inr") < float("inf"))
    points = trades.where(finite).groupBy("symbol", span.alias("span"), F.col("timestamp").alias("at")).agg(F.count(F.lit(1)).alias("n"), F.sum("price_inr").alias("total"))

    t = F.col("timestamp")
    # (side, span, trades of the span before this time, added or taken away)
    lookups = [
        (0, span, t, 1), (0, span - window_ms, F.lit(_END), 1), (0, span - window_ms, t - window_ms, -1),
        (1, span + window_ms, t + window_ms + 1, 1), (1, span, F.lit(_END), 1), (1, span, t + 1, -1),
    ]
    asked = alerts.where(t.between(-(2**62), 2**62) & F.col("symbol").isNotNull()).select(
        "msg_offset", "symbol",
        F.explode(F.array(*[F.struct(F.lit(side).alias("side"), where.alias("span"), before.alias("at"), F.lit(sign).alias("sign")) for side, where, before, sign in lookups])).alias("x"),
    ).select("msg_offset", "symbol", "x.*")

    # A lookup comes before the trades of its own millisecond.
    order = Window.partitionBy("symbol", "span").orderBy("at", F.col("msg_offset").isNull()).rowsBetween(Window.unboundedPreceding, 0)
    running = points.unionByName(asked, allowMissingColumns=True).withColumns({"reached": F.coalesce(F.sum("n").over(order), F.lit(0)), "sum": F.coalesce(F.sum("total").over(order), F.lit(0.0))})
    sums = running.where("msg_offset IS NOT NULL").groupBy("msg_offset").agg(*[
        F.sum(F.when(F.col("side") == side, F.col("sign") * F.col(column)).otherwise(0)).alias(f"{name}_{side}")
        for side in (0, 1) for name, column in (("n", "reached"), ("sum", "sum"))
    ])
    count = lambda side: F.coalesce(F.col(f"n_{side}"), F.lit(0))
    mean = lambda side: F.when(F.col(f"n_{side}") > 0, F.col(f"sum_{side}") / F.col(f"n_{side}"))
    return alerts.select("msg_offset", "symbol").join(sums, "msg_offset", "left").select(
        "msg_offset", "symbol", count(0).alias("trades_before"), count(1).alias("trades_after"), mean(0).alias("price_before"), mean(1).alias("price_after")
    ).withColumn("price_ratio", F.when(F.col("price_before") != 0, F.col("price_after") / F.col("price_before")))
