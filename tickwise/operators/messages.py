"""Records of the normalised trade topic: decoding, rejects and retries.

A record's value is UTF-8 JSON ``{"symbol", "price_inr", "quantity",
"volume_inr", "timestamp"}``.  Decoding keeps a field only when it has the
declared JSON type: a string symbol, numbers for the money fields (bare NaN
and Infinity included) and an integer timestamp.  Anything else is null, and
a value that is not UTF-8 JSON text of an object gives an all-null trade.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickwise import config
from tickwise.functions import jsontext as J
from tickwise.functions.timefmt import ms_to_instant, ms_to_whole_second, seconds_between

# Reasons a decoded record is unusable, in the order they are tested.
REJECT_REASONS = ("not_object", "null_symbol", "null_time", "null_amount", "non_finite", "long_symbol")

TRADE_FIELDS = ("symbol", "price_inr", "quantity", "volume_inr", "timestamp")


def topic_records(messages: DataFrame, topic: str = config.TRADE_TOPIC) -> DataFrame:
    """Records of one topic, one per distinct msg_offset."""
    return messages.where(F.col("topic") == topic).dropDuplicates(["msg_offset"])


def topic_trades(messages: DataFrame, wanted: F.Column | None = None, topic: str = config.TRADE_TOPIC) -> DataFrame:
    """Decoded trades of one topic, one per distinct msg_offset, that meet the condition ``wanted``.

    Records captured twice are equal, so decoding and filtering come first and only the few
    columns of wanted trades are shuffled.
    """
    trades = decode(messages.where(F.col("topic") == topic))
    return (trades if wanted is None else trades.where(wanted)).dropDuplicates(["msg_offset"])


def decode_values(records: DataFrame, keep: tuple[str, ...]) -> DataFrame:
    """The five trade fields decoded from the ``value`` bytes, plus
    ``is_object``, next to the ``keep`` columns.
    """
    text = F.col("value").cast("string")
    scanned = records.select(*keep, J.parse_once(F.when(F.is_valid_utf8(text), J.read_object(text, TRADE_FIELDS))).alias("trade"))
    read = scanned.select(*keep, "trade", *[J.parse_once(J.kind(F.col("trade")[k])).alias(f"kind_{k}") for k in TRADE_FIELDS])
    readers = {"symbol": J.string_value, "timestamp": J.integer_value}
    return read.select(
        *keep,
        *[readers.get(k, J.number_value)(F.col("trade")[k], F.col(f"kind_{k}")).alias(k) for k in TRADE_FIELDS],
        F.col("trade").isNotNull().alias("is_object"),
    )


def decode(records: DataFrame, keep: tuple[str, ...] = ("msg_offset", "batch_id", "broker_time")) -> DataFrame:
    """Decoded trades with their whole-second event time ``trade_time``."""
    return decode_with_flag(records, keep).drop("is_object")


def decode_with_flag(records: DataFrame, keep: tuple[str, ...] = ("msg_offset", "batch_id", "broker_time")) -> DataFrame:
    return decode_values(records, keep).withColumn("trade_time", ms_to_whole_second(F.col("timestamp")))


def reject_reason(symbol_limit: int = config.SYMBOL_MAX_LENGTH) -> F.Column:
    """First reason a decoded record (with ``is_object``) is unusable, or null."""
    price, volume = F.col("price_inr"), F.col("volume_inr")
    non_finite = ~(F.abs(price) < F.lit(float("inf"))) | ~(F.abs(volume) < F.lit(float("inf")))
    return (
        F.when(~F.col("is_object"), F.lit("not_object"))
        .when(F.col("symbol").isNull(), F.lit("null_symbol"))
        .when(F.col("timestamp").isNull(), F.lit("null_time"))
        .when(price.isNull() | volume.isNull(), F.lit("null_amount"))
        .when(non_finite, F.lit("non_finite"))
        .when(F.char_length("symbol") > symbol_limit, F.lit("long_symbol"))
    )


def reject_counts(messages: DataFrame, topic: str = config.TRADE_TOPIC) -> DataFrame:
    """Distinct records of one topic per first failing reason."""
    decoded = decode_with_flag(messages.where(F.col("topic") == topic), keep=("msg_offset",))
    return (
        decoded.select("msg_offset", reject_reason().alias("reason"))
        .where(F.col("reason").isNotNull())
        .dropDuplicates(["msg_offset"])
        .groupBy("reason")
        .agg(F.count(F.lit(1)).alias("records"))
    )


def value_copies(records: DataFrame) -> DataFrame:
    """Producer retries: records with byte-identical values form one group,
    reported at its earliest record by (broker_time, msg_offset).

    One hot value cannot overload a task: the count and the minimum are
    combined map-side before the shuffle on the value.
    """
    first = F.min(F.struct("broker_time", "msg_offset", "batch_id"))
    grouped = records.groupBy("value").agg(first.alias("first"), F.count(F.lit(1)).alias("copies"))
    return grouped.select("first.msg_offset", "first.batch_id", "copies")


def batch_arrivals(records: DataFrame) -> DataFrame:
    """Size and arrival span of each micro-batch."""
    agg = records.groupBy("batch_id").agg(
        F.count(F.lit(1)).alias("records"),
        F.min("broker_time").alias("first_broker_time"),
        F.max("broker_time").alias("last_broker_time"),
    )
    span = seconds_between(F.col("last_broker_time"), F.col("first_broker_time"))
    return agg.select(
        "batch_id", "records", "first_broker_time", "last_broker_time",
        span.alias("span_seconds"),
        F.when(span != 0, F.col("records") / span).alias("records_per_second"),
    )


def arrival_lateness(trades: DataFrame, late_after_seconds: float = 60.0) -> DataFrame:
    """Per symbol: how late records reach the broker after their event time."""
    with_ts = trades.where(F.col("timestamp").isNotNull())
    lateness = seconds_between(F.col("broker_time"), ms_to_instant(F.col("timestamp")))
    rows = with_ts.select("symbol", lateness.alias("lateness"))
    return rows.groupBy("symbol").agg(
        F.count(F.lit(1)).alias("records"),
        F.count_if(F.col("lateness") > late_after_seconds).alias("late_records"),
        F.count_if(F.col("lateness") < 0).alias("early_records"),
        F.max("lateness").alias("max_lateness_seconds"),
    )
