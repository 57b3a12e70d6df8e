"""Read-only jobs over the landed tables.

Each function reads what it needs from ``folder`` (the folder holding the
``<table>.parquet`` files) and returns a DataFrame; nothing is written.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickwise import config
from tickwise.operators import alerts as A
from tickwise.operators import conversion as C
from tickwise.operators import exchange_trades as ET
from tickwise.operators import feed as FD
from tickwise.operators import batch_runs as BR
from tickwise.operators import fx
from tickwise.operators import impact as IM
from tickwise.operators import messages as M
from tickwise.operators import storage as ST
from tickwise.operators import summaries as S
from tickwise.operators import ticks as TK
from tickwise.functions import money
from tickwise.sources import tables


# ---------------------------------------------------------------------------
# Shared inputs


def parsed_ticks(spark: SparkSession, folder: str) -> DataFrame:
    """Every distinct landed frame, parsed."""
    return TK.one_per_offset(TK.parse_frames(tables.tick_feed(spark, folder)))


def good_ticks(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct landed frames that can become trades.  Copies are equal, so others are dropped before the shuffle."""
    return TK.one_per_offset(TK.good_frames(TK.parse_frames(tables.tick_feed(spark, folder))))


def rate_timeline(spark: SparkSession, folder: str) -> DataFrame:
    return fx.timeline(tables.fx_documents(spark, folder))


def subscribed_trades(spark: SparkSession, folder: str) -> DataFrame:
    """Trades of the subscribed pairs at the rate in force, with rate lineage."""
    wanted = TK.good_frames(TK.subscribed(TK.parse_frames(tables.tick_feed(spark, folder))))
    return C.subscribed_trades(TK.one_per_offset(wanted), rate_timeline(spark, folder))


def decoded_trades(spark: SparkSession, folder: str, wanted: Column | None = None) -> DataFrame:
    """Decoded trades of the trade topic that are ``wanted``, one per distinct record."""
    return M.topic_trades(tables.trade_messages(spark, folder), wanted)


# ---------------------------------------------------------------------------
# Raw frames


def tick_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Four tick fields of every distinct landed frame."""
    return TK.tick_fields(tables.tick_feed(spark, folder))


def tick_reject_report(spark: SparkSession, folder: str) -> DataFrame:
    """Frames that cannot become trades, counted by first reason."""
    return TK.reject_counts(tables.tick_feed(spark, folder))


def subscription_filter(spark: SparkSession, folder: str) -> DataFrame:
    """Frames of the subscribed pairs: landing_offset and the pair as sent."""
    return TK.subscribed(tick_ingest(spark, folder)).select("landing_offset", "s")


def normalize_trades(spark: SparkSession, folder: str) -> DataFrame:
    """Rupee trades of every good frame, any pair, at the fallback rate."""
    return TK.normalize_at_rate(tables.tick_feed(spark, folder), config.FX_FALLBACK_RATE)


def tick_trade_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Each exchange trade once, at its first delivery."""
    return TK.trade_deliveries(tables.tick_feed(spark, folder))


def tick_sequence_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Runs of exchange trade ids missing from the feed, per pair."""
    return TK.sequence_gaps(tables.tick_feed(spark, folder))


def approx_distinct_trades(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct frames (exact) and distinct trade ids (estimated) per pair and day."""
    return TK.distinct_trades_per_day(tables.tick_feed(spark, folder))


# ---------------------------------------------------------------------------
# FX rates


def fx_rate_extract(spark: SparkSession, folder: str) -> DataFrame:
    """Each fetch attempt as an INR rate observation (null rate on failure)."""
    return fx.observations(tables.fx_documents(spark, folder))


def fx_rates_explode(spark: SparkSession, folder: str) -> DataFrame:
    """Every usable currency rate of every successful document."""
    return fx.all_rates(tables.fx_documents(spark, folder))


def fx_rate_timeline(spark: SparkSession, folder: str) -> DataFrame:
    """Accepted USD-to-INR rates under the one-hour refresh rule."""
    return rate_timeline(spark, folder)


def fx_asof_join(spark: SparkSession, folder: str) -> DataFrame:
    """Every good tick (any pair) with the rate in force at its event time."""
    priced = C.priced_ticks(good_ticks(spark, folder), rate_timeline(spark, folder))
    return priced.select("landing_offset", "event_time", "fx_rate", "rate_fetch_id")


def fx_rate_jump_check(spark: SparkSession, folder: str) -> DataFrame:
    """Accepted INR rates that moved more than 2% from the previous one."""
    return fx.rate_jumps(rate_timeline(spark, folder))


def fx_outage_intervals(spark: SparkSession, folder: str) -> DataFrame:
    """Runs of consecutive failed rate fetches."""
    return fx.outages(tables.fx_documents(spark, folder))


# ---------------------------------------------------------------------------
# Ticks to trades


def tick_minute_summary(spark: SparkSession, folder: str) -> DataFrame:
    """One-minute rupee summaries of the converted subscribed trades."""
    return S.window_summary(subscribed_trades(spark, folder), "1 minute")


def tick_large_trade_alerts(spark: SparkSession, folder: str) -> DataFrame:
    """Large-trade alerts straight from raw frames, with the rate used."""
    return A.large_trades(subscribed_trades(spark, folder), config.ALERT_THRESHOLD,
                          keep=("landing_offset",), extra=("fx_rate",))


def trade_rate_staleness(spark: SparkSession, folder: str) -> DataFrame:
    """Age of the FX rate behind converted trades, per symbol and day."""
    return C.rate_staleness(subscribed_trades(spark, folder))


def quote_currency_revaluation(spark: SparkSession, folder: str) -> DataFrame:
    """Trades of pairs priced in lira and other currencies at their real rupee value, to expose alerts that
    only the dollar rate raises."""
    priced = C.priced_ticks(good_ticks(spark, folder), rate_timeline(spark, folder))
    return C.quote_currency_values(priced, fx.all_rates(tables.fx_documents(spark, folder)))


def stablecoin_premium(spark: SparkSession, folder: str) -> DataFrame:
    """How far the dollar stablecoin trades from the official dollar, since the rupee conversion takes one for the other."""
    good = C.stablecoin_ticks(TK.good_frames(TK.parse_frames(tables.tick_feed(spark, folder))))
    priced = C.priced_ticks(TK.one_per_offset(good), rate_timeline(spark, folder))
    return C.stablecoin_premium(priced, fx.all_rates(tables.fx_documents(spark, folder)))


def trade_rate_restatement(spark: SparkSession, folder: str) -> DataFrame:
    """Past trades priced again at the rate observed nearest to them, to correct stale and fallback rates."""
    wanted = TK.good_frames(TK.subscribed(TK.parse_frames(tables.tick_feed(spark, folder))))
    trades = C.subscribed_trades(TK.one_per_offset(wanted), rate_timeline(spark, folder), keep=("p_value", "q_value"))
    return C.restated_trades(trades, fx_rate_extract(spark, folder))


def exchange_trades(spark: SparkSession, folder: str) -> DataFrame:
    """Trades of the subscribed pairs, each once however often it was delivered, with its exchange id, time and side."""
    frames = TK.subscribed(TK.parse_frames(tables.tick_feed(spark, folder), keep=("payload",)))
    first = TK.first_deliveries(TK.with_trade_details(frames))
    return C.subscribed_trades(first, rate_timeline(spark, folder), keep=("t", "traded_ms", "sold"))


def price_candles(spark: SparkSession, folder: str, size_seconds: int = 60) -> DataFrame:
    """Candles without holes for a candlestick chart, with bought and sold value."""
    return ET.candles(exchange_trades(spark, folder), size_seconds)


def split_order_alerts(spark: SparkSession, folder: str, max_gap_ms: int = 1000) -> DataFrame:
    """Runs of quick trades on one side that are worth an alert together, as a large order filled in parts raises none."""
    return ET.large_runs(exchange_trades(spark, folder), max_gap_ms)


# ---------------------------------------------------------------------------
# Trade topic


def decode_trade_messages(spark: SparkSession, folder: str) -> DataFrame:
    """Decoded trades of the captured topic with whole-second event time."""
    return decoded_trades(spark, folder)


def large_trade_alerts(spark: SparkSession, folder: str) -> DataFrame:
    """Decoded trades above the alert threshold, with their multiplier."""
    return A.large_trades(decoded_trades(spark, folder, A.is_large(F.col("volume_inr"))), config.ALERT_THRESHOLD)


def large_trade_price_impact(spark: SparkSession, folder: str, window_ms: int = IM.FIVE_MINUTES_MS) -> DataFrame:
    """Mean price and trades of the symbol before and after each large trade, to see whether alerts announce moves."""
    alerts = decoded_trades(spark, folder, A.is_large(F.col("volume_inr")))
    return IM.price_impact(alerts, decoded_trades(spark, folder), window_ms)


def batch_symbol_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Per micro-batch and symbol summaries over all trades."""
    return S.batch_summary(decoded_trades(spark, folder))


def batch_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Alerts, summary rows and records per micro-batch."""
    return S.batch_counts(decoded_trades(spark, folder))


def summary_excluding_alerts(spark: SparkSession, folder: str) -> DataFrame:
    """Per micro-batch and symbol summaries over trades that raised no alert."""
    return S.batch_summary_without_alerts(decoded_trades(spark, folder))


def threshold_sweep(spark: SparkSession, folder: str) -> DataFrame:
    """Alerts each candidate threshold would raise."""
    return A.threshold_sweep(decoded_trades(spark, folder))


def tumbling_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Per symbol and aligned one-minute event-time window."""
    return S.window_summary(decoded_trades(spark, folder), "1 minute")


def sliding_window_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Per symbol over five-minute windows advancing every minute."""
    return S.window_summary(decoded_trades(spark, folder), "5 minutes", "1 minute")


def message_reject_report(spark: SparkSession, folder: str) -> DataFrame:
    """Captured records that decode to unusable trades, by first reason."""
    return M.reject_counts(tables.trade_messages(spark, folder))


def trade_message_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Producer retries collapsed: byte-identical values count once."""
    return M.value_copies(M.topic_records(tables.trade_messages(spark, folder)))


def batch_arrival_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """Size and arrival span of each micro-batch."""
    return M.batch_arrivals(M.topic_records(tables.trade_messages(spark, folder)))


def batch_processing_profile(spark: SparkSession, folder: str) -> DataFrame:
    """When each micro-batch was processed, for how long, and whether that is over a minute."""
    return BR.processing_profile(tables.batch_runs(spark, folder))


def late_arrival_profile(spark: SparkSession, folder: str) -> DataFrame:
    """How late records reach the broker after their event time, per symbol."""
    return M.arrival_lateness(decoded_trades(spark, folder))


def trade_visibility_latency(spark: SparkSession, folder: str) -> DataFrame:
    """How long trades take from the exchange until the dashboard can show them, per symbol."""
    return BR.visibility_latency(decoded_trades(spark, folder), tables.batch_runs(spark, folder))


def volume_quantiles_approx(spark: SparkSession, folder: str, accuracy: int = 10000) -> DataFrame:
    """Per-symbol quantiles of trade value from mergeable sketches; the rank
    error is at most records/accuracy, ten times inside a 0.001 budget."""
    trades = decoded_trades(spark, folder)
    v = F.col("volume_inr")
    usable = trades.where(F.abs(v) < F.lit(float("inf")))
    q = usable.groupBy("symbol").agg(
        F.count(F.lit(1)).alias("records"),
        F.percentile_approx("volume_inr", [0.5, 0.9, 0.99, 0.999], accuracy).alias("q"),
    )
    return q.select("symbol", "records", *[F.col("q")[i].alias(n) for i, n in enumerate(("p50", "p90", "p99", "p999"))])


def symbol_alert_thresholds(spark: SparkSession, folder: str) -> DataFrame:
    """Per-symbol alert thresholds at the 99th percentile of trade value, with
    the alerts each would raise and those the global threshold raises."""
    return A.symbol_thresholds(decoded_trades(spark, folder))


def adaptive_anomaly_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Each trade scored against its symbol's usual trade size."""
    return A.anomaly_scores(decoded_trades(spark, folder))


def alert_storage_conform(spark: SparkSession, folder: str) -> DataFrame:
    """Alerts in the stored column types, refused rows left out."""
    return ST.conform_alerts(large_trade_alerts(spark, folder))


def storage_rejects(spark: SparkSession, folder: str) -> DataFrame:
    """Alerts and batch summaries the stored tables would refuse, with the reason."""
    trades = decoded_trades(spark, folder)
    return ST.refused_rows(A.large_trades(trades), S.batch_summary(trades))


def stored_row_defaults(spark: SparkSession, folder: str) -> DataFrame:
    """Conformed alerts with the columns the database fills on insert."""
    return ST.with_insert_defaults(alert_storage_conform(spark, folder))


# ---------------------------------------------------------------------------
# Stored tables and the feed


def latest_summaries(spark: SparkSession, folder: str, n: int = config.LIVE_SUMMARIES) -> DataFrame:
    return FD.latest_summaries(tables.summary_store(spark, folder), n)


def latest_alerts(spark: SparkSession, folder: str, n: int = config.LIVE_ALERTS) -> DataFrame:
    return FD.latest_alerts(tables.alert_store(spark, folder), n)


def chronological_feed(spark: SparkSession, folder: str) -> DataFrame:
    return FD.chronological(FD.latest_summaries(tables.summary_store(spark, folder), config.LIVE_SUMMARIES))


def market_table(spark: SparkSession, folder: str) -> DataFrame:
    return FD.market_table(tables.summary_store(spark, folder))


def symbol_price_series(spark: SparkSession, folder: str, symbol: str = config.CHART_SYMBOL) -> DataFrame:
    return FD.price_series(tables.summary_store(spark, folder), symbol)


def latest_symbol_point(spark: SparkSession, folder: str, symbol: str = config.CHART_SYMBOL) -> DataFrame:
    return FD.latest_point(tables.summary_store(spark, folder), symbol)


def summary_report_columns(spark: SparkSession, folder: str) -> DataFrame:
    return FD.summary_report(tables.summary_store(spark, folder))


def chart_price_text(spark: SparkSession, folder: str) -> DataFrame:
    """Each stored average price as the chart's axis and its tooltip write it."""
    price = F.col("avg_price_inr")
    return tables.summary_store(spark, folder).select(
        "id", money.chart_rupee_text(price, 0).alias("axis_text"), money.chart_rupee_text(price, 2).alias("tooltip_text")
    )


def alert_report_columns(spark: SparkSession, folder: str) -> DataFrame:
    return FD.alert_report(tables.alert_store(spark, folder))


def dashboard_feed_snapshot(spark: SparkSession, folder: str) -> DataFrame:
    return FD.feed_snapshot(tables.summary_store(spark, folder), tables.alert_store(spark, folder))


def feed_snapshot_text(spark: SparkSession, folder: str) -> DataFrame:
    return FD.snapshot_text(dashboard_feed_snapshot(spark, folder))


def initial_page_snapshot(spark: SparkSession, folder: str) -> DataFrame:
    return FD.first_page(tables.summary_store(spark, folder), tables.alert_store(spark, folder))


def stored_table_audit(spark: SparkSession, folder: str) -> DataFrame:
    return ST.audit(tables.summary_store(spark, folder), tables.alert_store(spark, folder))


def alerts_without_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Stored alerts whose batch summary is missing, as left by a stop between the two writes of a micro-batch."""
    return ST.alerts_without_summary(ST.compact_alerts(tables.alert_store(spark, folder)), tables.summary_store(spark, folder))


def stored_minute_rollup(spark: SparkSession, folder: str) -> DataFrame:
    return ST.minute_rollup(ST.compact_summaries(tables.summary_store(spark, folder)))


def overlapping_summary_windows(spark: SparkSession, folder: str) -> DataFrame:
    return ST.overlapping_windows(tables.summary_store(spark, folder))


def series_change_points(spark: SparkSession, folder: str, symbol: str = config.CHART_SYMBOL) -> DataFrame:
    """Moments in the insert history when the chart's newest point changed minute."""
    return FD.change_points(tables.summary_store(spark, folder), symbol)
