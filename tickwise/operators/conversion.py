"""From parsed frames to rupee trades priced at the FX rate in force."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickwise import config
from tickwise.functions.timefmt import epoch_us, ms_to_instant, ms_to_whole_second, seconds_between, truncate_to_hour, utc_date
from tickwise.operators import fx
from tickwise.operators.ticks import good_frames, subscribed, trade_symbol
from tickwise.sources.storage import broadcast_if_small

TRADE_COLUMNS = ("landing_offset", "symbol", "price_inr", "quantity", "volume_inr", "timestamp", "trade_time", "fx_rate")


def priced_ticks(parsed: DataFrame, rates: DataFrame, fallback: float = config.FX_FALLBACK_RATE,
                 cached: list[DataFrame] | None = None) -> DataFrame:
    """Good distinct frames with event_time and the rate in force at it:
    fx_rate, rate_fetch_id (null on the fallback) and rate_valid_from."""
    good = good_frames(parsed).withColumn("event_time", ms_to_instant(F.col("E")))
    return fx.asof_rates(good, rates, "event_time", fallback, cached, epoch_us(F.col("E")))


def trades_from_priced(priced: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Rupee trades: price_inr = p * rate, volume_inr = (p * q) * rate; with the columns to ``keep``."""
    p, q, rate = F.col("p_value"), F.col("q_value"), F.col("fx_rate")
    return priced.select(
        "landing_offset",
        trade_symbol(F.col("s")).alias("symbol"),
        (p * rate).alias("price_inr"),
        q.alias("quantity"),
        ((p * q) * rate).alias("volume_inr"),
        F.col("E").alias("timestamp"),
        ms_to_whole_second(F.col("E")).alias("trade_time"),
        "fx_rate",
        "rate_fetch_id",
        "rate_valid_from",
        "event_time",
        *keep,
    )


def subscribed_trades(parsed: DataFrame, rates: DataFrame, pairs: Iterable[str] = config.SUBSCRIBED_PAIRS,
                      fallback: float = config.FX_FALLBACK_RATE, cached: list[DataFrame] | None = None,
                      keep: tuple[str, ...] = ()) -> DataFrame:
    """Trades of the subscribed pairs at the effective rate, with rate lineage and the columns to ``keep``."""
    return trades_from_priced(priced_ticks(subscribed(parsed, pairs), rates, fallback, cached), keep)


def rate_staleness(trades: DataFrame) -> DataFrame:
    """Per symbol and UTC day of trade_time: trades, trades on the fallback,
    and the age of the rate used (event time minus the rate's valid_from)."""
    age = seconds_between(F.col("event_time"), F.col("rate_valid_from"))
    rows = trades.select("symbol", utc_date(F.col("trade_time")).alias("day"), age.alias("age"),
                         F.col("rate_fetch_id").isNull().alias("fallback"))
    return rows.groupBy("symbol", "day").agg(
        F.count(F.lit(1)).alias("trades"),
        F.count_if("fallback").alias("fallback_trades"),
        F.max("age").alias("max_age_seconds"),
        F.avg("age").alias("avg_age_seconds"),
    )


def _by_quote_currency(priced: DataFrame, rates: DataFrame, max_broadcast_rates: int) -> DataFrame:
    """Ticks priced in a currency of the rate documents, with ``quote_currency`` and ``per_dollar``, its units per dollar in
    the document that the tick's own rate came from.  Ticks on the fallback rate, or quoted in anything else, are left out."""
    rates = broadcast_if_small(rates.select(F.col("fetch_id").alias("rate_fetch_id"), F.col("currency").alias("quote_currency"), F.col("rate").alias("per_dollar")), max_broadcast_rates)
    return priced.withColumn("quote_currency", F.upper(F.expr("right(s, 3)"))).join(rates, ["rate_fetch_id", "quote_currency"])


def quote_currency_values(priced: DataFrame, rates: DataFrame, threshold: float = config.ALERT_THRESHOLD,
                          max_broadcast_rates: int = 1_000_000) -> DataFrame:
    """Each tick priced in a currency of the rate documents, valued by that currency's own rate.

    All pairs are converted at the dollar's rupee rate, so a price in lira counts as dollars.  ``rates``
    holds every currency's units per dollar by ``fetch_id``; the one that belongs to the tick's own rate divides
    its value.  Ticks on the fallback rate, or quoted in anything else, are left out.
    """
    stated = (F.col("p_value") * F.col("q_value")) * F.col("fx_rate")
    ticks = priced.select("landing_offset", "rate_fetch_id", "s", stated.alias("stated_volume_inr"))
    valued = _by_quote_currency(ticks, rates, max_broadcast_rates).withColumn("volume_inr", F.col("stated_volume_inr") / F.col("per_dollar"))
    return valued.select("landing_offset", "quote_currency", "stated_volume_inr", "volume_inr",
                         (F.col("stated_volume_inr") > threshold).alias("stated_alert"), (F.col("volume_inr") > threshold).alias("real_alert"))


def stablecoin_ticks(good: DataFrame) -> DataFrame:
    """Good frames that price the dollar stablecoin in a currency of three letters, above zero."""
    return good.where(F.lower("s").startswith("usdt") & (F.length("s") == 7) & (F.col("p_value") > 0))


def stablecoin_premium(priced: DataFrame, rates: DataFrame, max_broadcast_rates: int = 1_000_000) -> DataFrame:
    """What a stablecoin costs against what a dollar costs, per currency and UTC hour; 1 means that both are worth the same.

    ``priced`` holds the priced ``stablecoin_ticks``, and ``rates`` every currency's units per dollar.
    """
    ticks = priced.select("rate_fetch_id", "s", "p_value", truncate_to_hour(F.col("event_time")).alias("hour"))
    ratio = F.col("p_value") / F.col("per_dollar")
    return _by_quote_currency(ticks, rates, max_broadcast_rates).groupBy("quote_currency", "hour").agg(
        F.count(F.lit(1)).alias("ticks"), F.avg(ratio).alias("avg_ratio"), F.min(ratio).alias("min_ratio"), F.max(ratio).alias("max_ratio")
    )


def restated_trades(trades: DataFrame, observed: DataFrame, threshold: float = config.ALERT_THRESHOLD) -> DataFrame:
    """Trades priced again at the rate observed nearest to them, before or after, and whether that makes or removes an alert.

    ``trades`` carries ``p_value`` and ``q_value``; ``observed`` holds rate observations.  Without any, trades keep their rate.
    """
    past = trades.select("landing_offset", "symbol", F.col("fx_rate").alias("used_rate"), "volume_inr", "timestamp", "event_time", "p_value", "q_value")
    near = fx.nearest_rates(past, observed, epoch_us(F.col("timestamp")))
    rate = F.when(F.col("rate_fetch_id").isNotNull(), F.col("fx_rate")).otherwise(F.col("used_rate"))
    p, q, corrected = F.col("p_value"), F.col("q_value"), F.col("corrected_rate")
    return near.withColumn("corrected_rate", rate).select(
        "landing_offset", "symbol", F.col("used_rate").alias("fx_rate"), "corrected_rate",
        (p * corrected).alias("corrected_price_inr"), ((p * q) * corrected).alias("corrected_volume_inr"),
        (F.col("volume_inr") > threshold).alias("was_alert"), ((p * q) * corrected > threshold).alias("is_alert"),
    )


def encode_trade_value(trades: DataFrame) -> DataFrame:
    """Each trade as UTF-8 JSON of its five fields, keyed by landing_offset.

    ``to_json`` puts NaN and Infinity in quotes; they are written bare, as the decoder reads them.
    """
    doc = F.to_json(F.struct("symbol", "price_inr", "quantity", "volume_inr", "timestamp"))
    doc = F.regexp_replace(doc, r'"(price_inr|quantity|volume_inr)":"(NaN|-?Infinity)"', '"$1":$2')
    return trades.select("landing_offset", F.encode(doc, "UTF-8").alias("value"))
