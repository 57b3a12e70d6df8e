"""FX rates: fetch attempts, the accepted rate timeline and the as-of join.

A fetch attempt succeeds when its HTTP status is 2xx and its body is a JSON
object whose ``rates.INR`` is a positive finite number (or a string holding
one).  The rate cache takes a successful rate only when it holds none yet or
more than the TTL has passed since the last rate it took; failures and
skipped successes change nothing.  The accepted rates form a timeline of
intervals ``[valid_from, valid_to)``, and each tick is priced at the interval
that contains its event time, or at the fallback rate before the first one.

Size bound: the TTL rule accepts at most one rate per TTL, so the timeline
has at most (time span / TTL) + 1 rows whatever the trade volume; one year at
one hour is under 9,000 rows.  That bound is what makes the broadcast side of
the as-of join safe, and it is still checked at run time.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tickwise import config
from tickwise.functions import jsontext as J
from tickwise.operators.storage import count_points_before
from tickwise.sources.storage import broadcast_if_small

_MICROS_PER_HOUR = 3_600_000_000

# Largest timeline, in hour buckets, that is broadcast to the tick side.
BROADCAST_MAX_BUCKETS = 2_000_000


def positive_rate(value_text) -> F.Column:
    """Double of a rate text when it is a finite number above 0, else null."""
    v = J.finite(J.decimal_text_value(value_text))
    return F.when(v > 0, v)


def attempts(docs: DataFrame, currency: str = config.FX_CURRENCY) -> DataFrame:
    """One row per distinct fetch attempt: fetch_id, requested_at, rate (null
    when the attempt failed) and ok (succeeded)."""
    body = F.col("body")
    read = docs.select(
        "fetch_id", "requested_at",
        J.parse_once(F.col("status_code").between(200, 299) & J.is_json_object(body)).alias("usable"),
        J.parse_once(F.from_json(body, "rates map<string,string>")["rates"][currency]).alias("text"),
    )
    out = read.select("fetch_id", "requested_at", F.when(F.col("usable"), positive_rate(F.col("text"))).alias("rate"))
    return out.dropDuplicates(["fetch_id"]).withColumn("ok", F.col("rate").isNotNull())


def observations(docs: DataFrame, currency: str = config.FX_CURRENCY) -> DataFrame:
    """Each fetch attempt as a rate observation; a failed fetch has a null rate."""
    return attempts(docs, currency).select(
        "fetch_id", F.lit(currency).alias("currency"), F.col("requested_at").alias("observed_at"), "rate"
    )


def all_rates(docs: DataFrame) -> DataFrame:
    """Every usable currency rate of every successful document, as a long table."""
    body = F.col("body")
    rates = F.from_json(body, "rates map<string,string>")["rates"]
    ok = F.col("status_code").between(200, 299) & J.is_json_object(body)
    docs = docs.where(ok).select("fetch_id", "requested_at", rates.alias("rates")).dropDuplicates(["fetch_id"])
    long = docs.select("fetch_id", "requested_at", F.explode("rates").alias("currency", "text"))
    return long.select("fetch_id", "requested_at", "currency", positive_rate(F.col("text")).alias("rate")).where(
        F.col("rate").isNotNull()
    )


_CHAIN_SCHEMA = T.StructType([
    T.StructField("currency", T.StringType()),
    T.StructField("block", T.LongType()),
    T.StructField("start_id", T.LongType()),
    T.StructField("fetch_id", T.LongType()),
    T.StructField("from_us", T.LongType()),
    T.StructField("rate", T.DoubleType()),
])
_CHOICE_SCHEMA = T.StructType([
    T.StructField("currency", T.StringType()),
    T.StructField("block", T.LongType()),
    T.StructField("start_id", T.LongType()),
])


def _block_chains(ttl_us: int, block_us: int):
    """For one block of successes, the chain of acceptances that follows
    each possible first acceptance.

    A block is entered holding a rate taken before the block starts, so the
    first acceptance is either a success in the block's first TTL or the
    first success after it; from there each next acceptance is the first
    success more than a TTL later.  Uses only numpy and pandas."""
    import numpy as np
    import pandas as pd

    def chains(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values(["from_us", "fetch_id"], kind="stable")
        t = pdf["from_us"].to_numpy(dtype=np.int64)
        ids = pdf["fetch_id"].to_numpy(dtype=np.int64)
        rates = pdf["rate"].to_numpy(dtype=float)
        currency, block = pdf["currency"].iloc[0], int(pdf["block"].iloc[0])
        first_after = int(np.searchsorted(t, block * block_us + ttl_us, side="right"))
        out = []
        for c in range(min(first_after + 1, len(t))):
            i = c
            while i < len(t):
                out.append((currency, block, int(ids[c]), int(ids[i]), int(t[i]), float(rates[i])))
                i = int(np.searchsorted(t, t[i] + ttl_us, side="right"))
        return pd.DataFrame(out, columns=["currency", "block", "start_id", "fetch_id", "from_us", "rate"])

    return chains


def _choose_starts(ttl_us: int):
    """Walk the blocks in time order and pick each block's real first
    acceptance: the first candidate more than a TTL after the last rate
    taken.  Sees one row per candidate, a TTL's worth of fetches per block."""
    import pandas as pd

    def choose(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values(["block", "start_us", "start_id"], kind="stable")
        held, out = None, []
        for block, cands in pdf.groupby("block", sort=True):
            ok = cands if held is None else cands[cands["start_us"] > held + ttl_us]
            if len(ok):
                first = ok.iloc[0]
                out.append((first["currency"], int(block), int(first["start_id"])))
                held = int(first["last_us"])
        return pd.DataFrame(out, columns=["currency", "block", "start_id"])

    return choose


def timeline(docs: DataFrame, ttl_seconds: int = config.FX_TTL_SECONDS,
             currency: str = config.FX_CURRENCY, block_seconds: int = 86400,
             cached: list[DataFrame] | None = None) -> DataFrame:
    """Accepted rates: fetch_id, valid_from, valid_to (null for the last), rate.

    The TTL test is a recurrence: each acceptance depends on the previous
    one.  It is split by time blocks of ``block_seconds``: each block builds,
    in parallel, the acceptance chain that would follow each of its possible
    first acceptances; one pass over the blocks, seeing only those
    candidates, then picks the chain each block really follows.  The chains
    are persisted for the two reads; pass ``cached`` to release them later.
    """
    ttl_us, block_us = int(ttl_seconds) * 1_000_000, int(block_seconds) * 1_000_000
    if block_us <= ttl_us:
        raise ValueError("blocks must be longer than the TTL")
    successes = attempts(docs, currency).where("ok").select(
        F.lit(currency).alias("currency"), "fetch_id", F.unix_micros("requested_at").alias("from_us"), "rate",
        F.floor(F.unix_micros("requested_at") / F.lit(block_us)).cast("bigint").alias("block"),
    )
    chains = successes.groupBy("currency", "block").applyInPandas(_block_chains(ttl_us, block_us), _CHAIN_SCHEMA)
    chains = chains.persist(StorageLevel.MEMORY_AND_DISK)
    if cached is not None:
        cached.append(chains)
    candidates = chains.groupBy("currency", "block", "start_id").agg(
        F.min("from_us").alias("start_us"), F.max("from_us").alias("last_us")
    )
    starts = candidates.groupBy("currency").applyInPandas(_choose_starts(ttl_us), _CHOICE_SCHEMA)
    accepted = chains.join(starts, ["currency", "block", "start_id"])
    order = Window.partitionBy("currency").orderBy("from_us", "fetch_id")
    return accepted.select(
        "fetch_id",
        F.timestamp_micros("from_us").alias("valid_from"),
        F.timestamp_micros(F.lead("from_us").over(order)).alias("valid_to"),
        "rate",
    )


def rate_jumps(rates: DataFrame, max_change: float = 0.02) -> DataFrame:
    """Accepted rates that moved more than ``max_change`` (a fraction) from the
    previous accepted rate: fetch_id, valid_from, rate, previous_rate and
    change.  The accepted timeline holds at most one rate per TTL, so the
    ordered window runs over a small table."""
    order = Window.orderBy("valid_from", "fetch_id")
    with_prev = rates.select("fetch_id", "valid_from", "rate", F.lag("rate").over(order).alias("previous_rate"))
    change = (F.col("rate") - F.col("previous_rate")) / F.col("previous_rate")
    return with_prev.where(F.abs(change) > F.lit(float(max_change))).select(
        "fetch_id", "valid_from", "rate", "previous_rate", change.alias("change")
    )


def asof_rates(events: DataFrame, rates: DataFrame, time_col: str = "event_time",
               fallback: float = config.FX_FALLBACK_RATE, cached: list[DataFrame] | None = None,
               time_us: F.Column | None = None) -> DataFrame:
    """Give each event the rate of the timeline row with
    valid_from <= time < valid_to (or open valid_to); the fallback otherwise.

    Adds fx_rate, rate_fetch_id and rate_valid_from; keeps the row count.  ``time_us`` gives the time in
    microseconds where ``time_col`` can't hold it.

    Plan: each interval is exploded into the hour buckets it covers (an hour
    holds at most two intervals, as accepted rates are more than a TTL apart
    and the TTL is at least an hour in practice), the event side computes its
    hour bucket, clamped to the last bucket so the open final interval
    matches, and the two meet in an equi-join on the bucket with the interval
    test as a join filter.  The bucket table is broadcast after a size check.
    """
    bounds = rates.select(
        "fetch_id", "rate",
        F.unix_micros("valid_from").alias("vf"),
        F.unix_micros("valid_to").alias("vt"),
    )
    last_bucket = F.max(F.floor(F.col("vf") / _MICROS_PER_HOUR)).over(Window.partitionBy())
    buckets = bounds.withColumn("last_bucket", last_bucket).select(
        "fetch_id", "rate", "vf", "vt", "last_bucket",
        F.explode(F.sequence(
            F.floor(F.col("vf") / _MICROS_PER_HOUR),
            F.coalesce(F.floor((F.col("vt") - 1) / _MICROS_PER_HOUR), F.col("last_bucket")),
        )).alias("bucket"),
    )
    buckets = broadcast_if_small(
        buckets.select("last_bucket", *[F.col(c).alias("_r_" + c) for c in ("fetch_id", "rate", "vf", "vt", "bucket")]),
        BROADCAST_MAX_BUCKETS,
        cached,
    )
    last = buckets.agg(F.max("last_bucket")).first()[0]
    us = F.unix_micros(F.col(time_col)) if time_us is None else time_us
    if last is None:
        return events.select(
            "*",
            F.lit(float(fallback)).alias("fx_rate"),
            F.lit(None).cast("bigint").alias("rate_fetch_id"),
            F.lit(None).cast("timestamp").alias("rate_valid_from"),
        )
    probe = events.withColumn("_bucket", F.least(F.floor(us / _MICROS_PER_HOUR), F.lit(int(last)))).withColumn(
        "_us", us
    )
    r = buckets.drop("last_bucket")
    joined = probe.join(
        r,
        (F.col("_bucket") == F.col("_r_bucket"))
        & (F.col("_us") >= F.col("_r_vf"))
        & (F.col("_r_vt").isNull() | (F.col("_us") < F.col("_r_vt"))),
        "left",
    )
    return joined.select(
        *[F.col(c) for c in events.columns],
        F.coalesce(F.col("_r_rate"), F.lit(float(fallback))).alias("fx_rate"),
        F.col("_r_fetch_id").alias("rate_fetch_id"),
        F.timestamp_micros(F.col("_r_vf")).alias("rate_valid_from"),
    )


def _lead_from(earlier: F.Column, later: F.Column) -> F.Column:
    """The first microsecond that is nearer to the later of two observations (``at``, ``fetch_id``); the smaller id wins ties."""
    total = earlier["at"] + later["at"]
    return F.shiftright(total + F.when(later["fetch_id"] < earlier["fetch_id"], 1).otherwise(2), 1)


def nearest_rates(events: DataFrame, observed: DataFrame, time_us: F.Column) -> DataFrame:
    """Give each event the rate observed nearest to its time (microseconds), before or after it.

    Adds the columns of ``asof_rates``.  An observation rules from halfway to the one before it until halfway to the
    one after it.  Neighbours are found within each day, and across days from one row per day.
    """
    day = F.floor(F.col("at") / F.lit(24 * _MICROS_PER_HOUR))
    seen = observed.where("rate IS NOT NULL").groupBy(F.unix_micros("observed_at").alias("at")).agg(F.min(F.struct("fetch_id", "rate")).alias("x"))
    seen = seen.select("at", "x.*", F.struct("at", "x.fetch_id").alias("me"), day.alias("day"))
    days = seen.groupBy("day").agg(F.min("me").alias("first"), F.max("me").alias("last"))
    across = Window.orderBy("day")
    days = days.select("day", F.lag("last").over(across).alias("day_before"), F.lead("first").over(across).alias("day_after"))
    within = Window.partitionBy("day").orderBy("at")
    near = seen.withColumns({"before": F.lag("me").over(within), "after": F.lead("me").over(within)}).join(days, "day")
    before, after = F.coalesce("before", "day_before"), F.coalesce("after", "day_after")
    rules = near.select(
        "fetch_id", "rate",
        F.timestamp_micros(F.coalesce(_lead_from(before, F.col("me")), F.col("at"))).alias("valid_from"),
        F.timestamp_micros(_lead_from(F.col("me"), after)).alias("valid_to"),
    )
    # Events before the first observation take its rate.
    first = seen.agg(F.min("at")).first()[0]
    return asof_rates(events, rules, time_us=time_us if first is None else F.greatest(time_us, F.lit(first)))


def outages(docs: DataFrame, currency: str = config.FX_CURRENCY) -> DataFrame:
    """Maximal runs of consecutive failed attempts, in (requested_at, fetch_id)
    order, with the time of the next success (null when none follows).

    A failure's run is the number of successes before it, and the success
    that ends run r is the (r+1)-th success; both counts come from a
    two-level prefix count (per hour bucket, plus one row per bucket), so no
    single task holds the whole history.
    """
    a = attempts(docs, currency).select(
        F.lit(currency).alias("k"), "fetch_id", F.col("requested_at").alias("v"), "ok"
    )
    successes = a.where("ok")
    failures = a.where(~F.col("ok"))
    run_of_failure = count_points_before(
        successes, failures.withColumn("qid", F.col("fetch_id")), "k", strict=True, tie="fetch_id"
    ).withColumnRenamed("n", "run")
    rank_of_success = count_points_before(
        successes, successes.withColumn("qid", F.col("fetch_id")), "k", strict=True, tie="fetch_id"
    ).withColumnRenamed("n", "run")
    runs = failures.join(run_of_failure.withColumnRenamed("qid", "fetch_id"), "fetch_id").groupBy("run").agg(
        F.min(F.struct("v", "fetch_id")).alias("first"),
        F.max("v").alias("last_failed_at"),
        F.count(F.lit(1)).alias("attempts"),
    )
    recoveries = successes.join(rank_of_success.withColumnRenamed("qid", "fetch_id"), "fetch_id").select(
        "run", F.col("v").alias("recovered_at")
    )
    return runs.join(recoveries, "run", "left").select(
        F.col("first.fetch_id").alias("first_fetch_id"),
        F.col("first.v").alias("first_failed_at"),
        "last_failed_at",
        "attempts",
        "recovered_at",
    )
