"""Raw exchange trade frames: parsing, rejects, subscription and normalisation.

A frame is one landed row of the tick feed: ``landing_offset``,
``received_at`` and the JSON ``payload`` of one exchange trade event.  Only
four fields of the event are used: ``s`` (pair), ``p`` (price), ``q``
(quantity) and ``E`` (event time, epoch ms); ``t`` (exchange trade id) serves
deduplication and gap reports.

Parsing is a narrow projection, so it runs before any shuffle; the wide
payload never crosses the network.  Whole-row copies share a landing offset,
so de-duplication happens after parsing, on the parsed columns.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickwise import config
from tickwise.functions import jsontext as J
from tickwise.functions.timefmt import ms_to_instant, utc_date

# Reasons a frame cannot become a trade, in the order they are tested.
REJECT_REASONS = ("not_object", "missing_field", "bad_symbol", "bad_number", "bad_time")

def parse_frames(frames: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Parse every frame; one output row per input row.

    Columns: landing_offset, received_at, is_object, s, p, q (text as sent),
    p_value, q_value (finite doubles or null), E, t (bigints or null),
    reason (null for a good frame) and the input columns to ``keep``.

    The payload is parsed once; later stages only look at the values read.  Filters are not
    copied into the parse (see ``parse_once``).
    """
    keys = ("s", "p", "q", "E", "t")
    scanned = frames.select("landing_offset", "received_at", "payload", J.parse_once(J.read_object(F.col("payload"), keys)).alias("tick"))
    read = scanned.select("*", *[J.parse_once(J.kind(F.col("tick")[k])).alias(f"kind_{k}") for k in keys])
    value = {k: F.col("tick")[k] for k in keys}
    kind = {k: F.col(f"kind_{k}") for k in keys}
    is_object = F.col("tick").isNotNull()

    def field_text(k: str) -> Column:
        return F.when(J.is_number(kind[k]), J.number_as_written(F.col("payload"), k)).otherwise(J.string_value(value[k], kind[k]))

    missing = F.lit(False)
    for k in ("s", "p", "q", "E"):
        missing = missing | J.is_missing(kind[k])
    typed = read.select(
        "landing_offset",
        "received_at",
        is_object.alias("is_object"),
        J.string_value(value["s"], kind["s"]).alias("s"),
        field_text("p").alias("p"),
        field_text("q").alias("q"),
        J.parse_once(J.number_or_decimal_text(value["p"], kind["p"])).alias("p_number"),
        J.parse_once(J.number_or_decimal_text(value["q"], kind["q"])).alias("q_number"),
        J.integer_value(value["E"], kind["E"]).alias("E"),
        J.integer_value(value["t"], kind["t"]).alias("t"),
        (is_object & missing).alias("missing"),
        *keep,
    )
    finite = typed.select(
        "*", J.finite(F.col("p_number")).alias("p_value"), J.finite(F.col("q_number")).alias("q_value")
    )
    reason = (
        F.when(~F.col("is_object"), F.lit("not_object"))
        .when(F.col("missing"), F.lit("missing_field"))
        .when(F.col("s").isNull(), F.lit("bad_symbol"))
        .when(F.col("p_value").isNull() | F.col("q_value").isNull(), F.lit("bad_number"))
        .when(F.col("E").isNull(), F.lit("bad_time"))
    )
    return finite.select(
        "landing_offset", "received_at", "is_object", "s", "p", "q", "p_value", "q_value", "E", "t",
        reason.alias("reason"), *keep,
    )


def with_trade_details(parsed: DataFrame) -> DataFrame:
    """Replaces the ``payload`` of parsed frames by two more fields of the event: ``traded_ms`` (``T``, the time of the trade, a bigint)
    and ``sold`` (``m``, true when the seller took the buyer's offer, false the other way round)."""
    read = parsed.withColumn("tick", J.parse_once(J.read_object(F.col("payload"), ("T", "m")))).drop("payload")
    kinds = read.withColumns({f"kind_{k}": J.parse_once(J.kind(F.col("tick")[k])) for k in ("T", "m")})
    sold = F.when(F.col("kind_m") == "BOOLEAN", F.col("tick")["m"].try_cast("boolean"))
    return kinds.withColumns({"traded_ms": J.integer_value(F.col("tick")["T"], F.col("kind_T")), "sold": sold}).drop("tick", "kind_T", "kind_m")


def one_per_offset(parsed: DataFrame) -> DataFrame:
    """Drop whole-row copies: rows equal in landing_offset are the same frame."""
    return parsed.dropDuplicates(["landing_offset"])


def tick_fields(frames: DataFrame) -> DataFrame:
    """The four tick fields of every distinct frame, as sent."""
    return one_per_offset(parse_frames(frames)).select("landing_offset", "received_at", "s", "p", "q", "E")


def reject_counts(frames: DataFrame) -> DataFrame:
    """Number of distinct frames per first failing reason."""
    parsed = parse_frames(frames).where(F.col("reason").isNotNull())
    return (
        one_per_offset(parsed.select("landing_offset", "reason"))
        .groupBy("reason")
        .agg(F.count(F.lit(1)).alias("frames"))
    )


def rejected_frames(parsed: DataFrame) -> DataFrame:
    """Quarantine rows: landing_offset and the first failing reason."""
    return parsed.where(F.col("reason").isNotNull()).select("landing_offset", "received_at", "reason")


def is_subscribed(s: Column, pairs: Iterable[str] = config.SUBSCRIBED_PAIRS) -> Column:
    """Whether a pair, lower-cased, is one of ``pairs``.  No trimming."""
    return F.lower(s).isin([p.lower() for p in pairs])


def subscribed(ticks: DataFrame, pairs: Iterable[str] = config.SUBSCRIBED_PAIRS) -> DataFrame:
    """Keep frames of the subscribed ``pairs``."""
    return ticks.where(is_subscribed(F.col("s"), pairs))


def good_frames(parsed: DataFrame) -> DataFrame:
    return parsed.where(F.col("reason").isNull())


def trade_symbol(s: Column) -> Column:
    """Pair to trade symbol: lower-case, every ``usdt`` replaced by ``inr``."""
    return F.replace(F.lower(s), F.lit("usdt"), F.lit("inr"))


def to_trades(good: DataFrame, rate: Column) -> DataFrame:
    """Five-field rupee trades from good frames at ``rate`` (a column or literal).

    price_inr = p * rate; volume_inr = (p * q) * rate, in that order.
    """
    p, q = F.col("p_value"), F.col("q_value")
    return good.select(
        "landing_offset",
        trade_symbol(F.col("s")).alias("symbol"),
        (p * rate).alias("price_inr"),
        q.alias("quantity"),
        ((p * q) * rate).alias("volume_inr"),
        F.col("E").alias("timestamp"),
    )


def normalize_at_rate(frames: DataFrame, rate: float = config.FX_FALLBACK_RATE) -> DataFrame:
    """Rupee trades of every good frame, any pair, at one fixed rate."""
    good = one_per_offset(good_frames(parse_frames(frames)))
    return to_trades(good, F.lit(float(rate)))


# ---------------------------------------------------------------------------
# Exchange trade ids


def _trade_ids(frames: DataFrame) -> DataFrame:
    """(s, t, landing_offset, received_at, E) of frames that carry a string pair
    and an integer trade id."""
    parsed = parse_frames(frames)
    return parsed.where(F.col("s").isNotNull() & F.col("t").isNotNull()).select(
        "s", "t", "landing_offset", "received_at", "E"
    )


def trade_deliveries(frames: DataFrame) -> DataFrame:
    """One row per exchange trade (s, t): its first delivery and the number of
    distinct frames that carried it."""
    ids = one_per_offset(_trade_ids(frames))
    first = F.min(F.struct("received_at", "landing_offset"))
    return ids.groupBy("s", "t").agg(
        first.alias("first"), F.count(F.lit(1)).alias("deliveries")
    ).select("s", "t", "first.landing_offset", "first.received_at", "deliveries")


def first_deliveries(parsed: DataFrame) -> DataFrame:
    """Every exchange trade (s, t) once, as the frame that delivered it first."""
    rest = [c for c in parsed.columns if c not in ("s", "t")]
    first = F.min_by(F.struct(*rest), F.struct("received_at", "landing_offset"))
    return parsed.where(F.col("s").isNotNull() & F.col("t").isNotNull()).groupBy("s", "t").agg(first.alias("first")).select("s", "t", "first.*")


def sequence_gaps(frames: DataFrame, block_size: int = 1 << 20) -> DataFrame:
    """Runs of trade ids missing per pair.

    The next id after each id is found in two levels so that no pair lands in
    one task: within blocks of ``block_size`` consecutive ids, then across
    block boundaries using one summary row per non-empty block.
    """
    ids = _trade_ids(frames).select("s", "t").distinct().withColumn(
        "block", F.floor(F.col("t") / F.lit(block_size))
    )
    inner = Window.partitionBy("s", "block").orderBy("t")
    within = ids.select("s", F.col("t").alias("after_t"), F.lead("t").over(inner).alias("before_t"))
    blocks = ids.groupBy("s", "block").agg(F.min("t").alias("lo"), F.max("t").alias("hi"))
    across = blocks.select(
        "s",
        F.col("hi").alias("after_t"),
        F.lead("lo").over(Window.partitionBy("s").orderBy("block")).alias("before_t"),
    )
    pairs = within.unionByName(across).where(F.col("before_t").isNotNull())
    return pairs.where(F.col("before_t") > F.col("after_t") + 1).select(
        "s", "after_t", "before_t", (F.col("before_t") - F.col("after_t") - 1).alias("missing")
    )


def distinct_trades_per_day(frames: DataFrame, relative_error: float = 0.01) -> DataFrame:
    """Per pair and UTC day of the event time: exact distinct frames and an
    estimate of distinct trade ids (HyperLogLog++), capped at the frame count."""
    parsed = parse_frames(frames).where(
        F.col("s").isNotNull() & F.col("t").isNotNull() & F.col("E").isNotNull()
    )
    rows = one_per_offset(parsed.select("landing_offset", "s", "t", "E")).withColumn(
        "day", utc_date(ms_to_instant(F.col("E")))
    )
    agg = rows.groupBy("s", "day").agg(
        F.count(F.lit(1)).alias("frames"),
        F.approx_count_distinct("t", rsd=relative_error).alias("estimate"),
    )
    return agg.select("s", "day", "frames", F.least("estimate", "frames").alias("trades"))
