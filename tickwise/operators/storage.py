"""Stored result tables: type conformance, rejects, insert defaults,
replay compaction, audits and roll-ups.

The stored tables keep money as decimal(18,2), the multiplier as
decimal(5,2), the count as int and the symbol as at most 20 characters.  A
row that would not fit is set aside with a reason instead of failing the
whole batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickwise import config
from tickwise.functions.money import finite_or_null
from tickwise.functions.timefmt import local_wall_clock

# Why a stored table refuses a row, in the order the rules are tested.
STORAGE_REASONS = ("symbol", "time", "amount", "range")

SUMMARY_COPY_KEY = ("symbol", "window_start", "window_end", "total_volume_inr", "avg_price_inr", "trade_count")
ALERT_COPY_KEY = ("symbol", "alert_timestamp", "trade_price_inr", "trade_volume_inr", "volume_multiplier")


def _symbol_refused(limit: int) -> F.Column:
    return F.col("symbol").isNull() | (F.char_length("symbol") > limit)


def _money(c: str) -> F.Column:
    return finite_or_null(F.col(c)).try_cast(config.MONEY_TYPE)


def alert_refusal(limit: int = config.SYMBOL_MAX_LENGTH) -> F.Column:
    """First storage rule an alert row breaks, or null."""
    amounts = ("trade_price_inr", "trade_volume_inr")
    bad_amount = F.lit(False)
    bad_range = F.lit(False)
    for c in amounts:
        bad_amount = bad_amount | finite_or_null(F.col(c)).isNull()
        bad_range = bad_range | _money(c).isNull()
    bad_range = bad_range | finite_or_null(F.col("volume_multiplier")).try_cast(config.MULTIPLIER_TYPE).isNull()
    return (
        F.when(_symbol_refused(limit), F.lit("symbol"))
        .when(F.col("alert_timestamp").isNull(), F.lit("time"))
        .when(bad_amount, F.lit("amount"))
        .when(bad_range, F.lit("range"))
    )


def summary_refusal(limit: int = config.SYMBOL_MAX_LENGTH) -> F.Column:
    """First storage rule a batch summary row breaks, or null."""
    amounts = ("total_volume_inr", "avg_price_inr")
    bad_amount = F.lit(False)
    bad_range = F.lit(False)
    for c in amounts:
        bad_amount = bad_amount | finite_or_null(F.col(c)).isNull()
        bad_range = bad_range | _money(c).isNull()
    return (
        F.when(_symbol_refused(limit), F.lit("symbol"))
        .when(bad_amount, F.lit("amount"))
        .when(bad_range, F.lit("range"))
    )


def conform_alerts(alerts: DataFrame, keys: tuple[str, ...] = ("msg_offset",)) -> DataFrame:
    """Alerts the stored table accepts, in the stored types, behind their ``keys``."""
    return alerts.where(alert_refusal().isNull()).select(
        *keys, "symbol", "alert_timestamp",
        _money("trade_price_inr").alias("trade_price_inr"),
        _money("trade_volume_inr").alias("trade_volume_inr"),
        F.col("volume_multiplier").try_cast(config.MULTIPLIER_TYPE).alias("volume_multiplier"),
    )


def conform_summaries(summaries: DataFrame) -> DataFrame:
    """Batch summaries the stored table accepts, in the stored types."""
    return summaries.where(summary_refusal().isNull()).select(
        "batch_id", "symbol", "window_start", "window_end",
        _money("total_volume_inr").alias("total_volume_inr"),
        _money("avg_price_inr").alias("avg_price_inr"),
        F.col("trade_count").cast("int").alias("trade_count"),
    )


def refused_rows(alerts: DataFrame, summaries: DataFrame) -> DataFrame:
    """Every alert and summary a stored table would refuse, with the reason."""
    a = alerts.select(
        F.lit("alert").alias("kind"), "batch_id", "symbol", "msg_offset", alert_refusal().alias("reason")
    )
    s = summaries.select(
        F.lit("summary").alias("kind"), "batch_id", "symbol",
        F.lit(None).cast("bigint").alias("msg_offset"), summary_refusal().alias("reason"),
    )
    return a.unionByName(s).where(F.col("reason").isNotNull())


def insert_defaults() -> dict[str, F.Column]:
    """Columns the database fills when an alert is inserted.

    id: the capture offset, unique per alert and the same on every rerun
    whatever the partitioning; created_at: the write time of this job;
    is_acknowledged: false.
    """
    return {"id": F.col("msg_offset"), "is_acknowledged": F.lit(False), "created_at": F.current_timestamp()}


def with_insert_defaults(conformed_alerts: DataFrame) -> DataFrame:
    """Each alert's ``msg_offset`` and the columns that the database fills."""
    return conformed_alerts.select("msg_offset", *[value.alias(name) for name, value in insert_defaults().items()])


def summary_row_ids(conformed_summaries: DataFrame) -> F.Column:
    """A stable 64-bit id of a stored summary from its batch and symbol."""
    return F.xxhash64(F.col("batch_id"), F.col("symbol"))


# ---------------------------------------------------------------------------
# Replay copies


def compact_summaries(store: DataFrame) -> DataFrame:
    """One row per group of replay copies: the earliest insert (created_at,
    then id) with all stored columns and the size of the group.

    Copies are combined map-side, so a very large group costs no more than a
    small one."""
    first = F.min(F.struct("created_at", "id"))
    grouped = store.groupBy(*SUMMARY_COPY_KEY).agg(first.alias("first"), F.count(F.lit(1)).alias("copies"))
    return grouped.select(
        F.col("first.id").alias("id"), *SUMMARY_COPY_KEY, F.col("first.created_at").alias("created_at"), "copies"
    )


def compact_alerts(store: DataFrame) -> DataFrame:
    """One row per group of alert copies; acknowledged if any copy is."""
    first = F.min(F.struct("created_at", "id"))
    grouped = store.groupBy(*ALERT_COPY_KEY).agg(
        first.alias("first"), F.max("is_acknowledged").alias("is_acknowledged"), F.count(F.lit(1)).alias("copies")
    )
    return grouped.select(
        F.col("first.id").alias("id"), *ALERT_COPY_KEY, "is_acknowledged",
        F.col("first.created_at").alias("created_at"), "copies",
    )


def _rule_rows(table: str, counts: DataFrame, rules: list[str]) -> DataFrame:
    rows = F.array(*[F.struct(F.lit(r).alias("rule"), F.coalesce(F.col(r), F.lit(0)).cast("bigint").alias("rows")) for r in rules])
    return counts.select(F.explode(rows).alias("x")).select(F.lit(table).alias("table_name"), "x.rule", "x.rows")


def audit(summaries: DataFrame, alerts: DataFrame, limit: int = config.SYMBOL_MAX_LENGTH) -> DataFrame:
    """Rows breaking each feed rule, per stored table, zero counts included.

    Every rule reads only columns of the copy key, so the table is grouped
    once by that key (combined map-side) and each rule sums group sizes;
    replays are the rows beyond the first of each group.
    """
    def rule_sums(grouped: DataFrame, rules: dict[str, F.Column]) -> DataFrame:
        sums = [F.sum(F.when(cond, F.col("copies")).otherwise(0)).alias(name) for name, cond in rules.items()]
        return grouped.agg(*sums, F.sum(F.col("copies") - 1).alias("replay"))

    s = rule_sums(
        summaries.groupBy(*SUMMARY_COPY_KEY).agg(F.count(F.lit(1)).alias("copies")),
        {
            "null_symbol": F.col("symbol").isNull(),
            "long_symbol": F.coalesce(F.char_length("symbol") > limit, F.lit(False)),
            "null_time": F.col("window_start").isNull() | F.col("window_end").isNull(),
            "inverted_window": F.coalesce(F.col("window_end") < F.col("window_start"), F.lit(False)),
            "bad_count": F.col("trade_count").isNull() | (F.col("trade_count") < 1),
        },
    )
    a = rule_sums(
        alerts.groupBy(*ALERT_COPY_KEY).agg(F.count(F.lit(1)).alias("copies")),
        {
            "null_symbol": F.col("symbol").isNull(),
            "long_symbol": F.coalesce(F.char_length("symbol") > limit, F.lit(False)),
            "null_time": F.col("alert_timestamp").isNull(),
        },
    )
    return _rule_rows(
        "summary_store", s, ["null_symbol", "long_symbol", "null_time", "inverted_window", "bad_count", "replay"]
    ).unionByName(_rule_rows("alert_store", a, ["null_symbol", "long_symbol", "null_time", "replay"]))


def minute_rollup(compacted: DataFrame) -> DataFrame:
    """Per symbol and UTC minute of window_start, over compacted summaries."""
    rows = compacted.where(F.col("symbol").isNotNull() & F.col("window_start").isNotNull()).withColumn(
        "minute", F.timestamp_seconds(F.floor(F.unix_seconds("window_start") / 60) * 60)
    )
    has_avg = F.col("avg_price_inr").isNotNull()
    weighted = F.when(has_avg, F.col("avg_price_inr") * F.col("trade_count"))
    counted = F.when(has_avg, F.col("trade_count"))
    agg = rows.groupBy("symbol", "minute").agg(
        F.sum("total_volume_inr").cast("decimal(28,2)").alias("total_volume_inr"),
        F.sum(F.col("trade_count").cast("bigint")).alias("trade_count"),
        F.sum(weighted).alias("_w"),
        F.sum(counted.cast("bigint")).alias("_n"),
        F.count(F.lit(1)).alias("batches"),
    )
    avg = F.when(F.col("_n") > 0, F.col("_w").cast("double") / F.col("_n").cast("double"))
    return agg.select("symbol", "minute", "total_volume_inr", "trade_count", avg.alias("avg_price_inr"), "batches")


# ---------------------------------------------------------------------------
# Overlapping summary windows


def count_points_before(points: DataFrame, queries: DataFrame, key: str, strict: bool,
                        bucket_seconds: int = 3600, tie: str | None = None) -> DataFrame:
    """For each query row (qid, key, v[, tie]) count the point rows (key, v[, tie])
    of the same key that come at or before it (strictly before when
    ``strict``), ordering by v and then by the optional ``tie`` column.

    Two levels keep a hot key out of a single task: a running count within
    (key, time bucket), plus the number of points in all earlier buckets of
    the key from one summary row per bucket.
    """
    bucket = F.floor(F.unix_seconds(F.col("v")) / bucket_seconds)
    # At equal order values points sort before queries for <=, after them for <.
    point_rank, query_rank = (1, 0) if strict else (0, 1)
    extra = [tie] if tie else []
    ev = points.select(key, "v", *extra, F.lit(None).cast("bigint").alias("qid"),
                       F.lit(point_rank).alias("o")).unionByName(
        queries.select(key, "v", *extra, "qid", F.lit(query_rank).alias("o"))
    ).withColumn("bucket", bucket)
    within = Window.partitionBy(key, "bucket").orderBy("v", *extra, "o").rowsBetween(Window.unboundedPreceding, 0)
    running = ev.withColumn("inside", F.sum(F.col("qid").isNull().cast("bigint")).over(within)).where(
        F.col("qid").isNotNull()
    )
    per_bucket = ev.groupBy(key, "bucket").agg(F.sum(F.col("qid").isNull().cast("bigint")).alias("n"))
    earlier = per_bucket.select(
        key, "bucket",
        F.coalesce(
            F.sum("n").over(Window.partitionBy(key).orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)),
            F.lit(0),
        ).alias("before"),
    )
    return running.join(earlier, [key, "bucket"]).select("qid", (F.col("inside") + F.col("before")).alias("n"))


def overlapping_windows(store: DataFrame) -> DataFrame:
    """Stored summaries whose [window_start, window_end] overlaps another of
    the same symbol, replay copies of each other not counted.

    For well-formed windows the overlap count is a difference of two counts,
    #(b.start <= a.end) - #(b.end < a.start), so no pairs are formed.  Rows
    with an inverted window (end before start) are rare anomalies and are
    matched by an explicit range join.
    """
    rows = store.where(
        F.col("symbol").isNotNull() & F.col("window_start").isNotNull() & F.col("window_end").isNotNull()
    ).select("id", "symbol", "window_start", "window_end", *[c for c in SUMMARY_COPY_KEY if c not in
                                                               ("symbol", "window_start", "window_end")])
    copies = rows.groupBy(*SUMMARY_COPY_KEY).agg(F.count(F.lit(1)).alias("group_size"))
    normal = rows.where(F.col("window_start") <= F.col("window_end"))
    inverted = rows.where(F.col("window_start") > F.col("window_end"))

    starts = normal.select("symbol", F.col("window_start").alias("v"))
    ends = normal.select("symbol", F.col("window_end").alias("v"))
    n1 = count_points_before(starts, normal.select(F.col("id").alias("qid"), "symbol", F.col("window_end").alias("v")),
                             "symbol", strict=False)
    n2 = count_points_before(ends, normal.select(F.col("id").alias("qid"), "symbol", F.col("window_start").alias("v")),
                             "symbol", strict=True)
    sized = normal.alias("r").join(
        copies.alias("c"), [F.col(f"r.{k}").eqNullSafe(F.col(f"c.{k}")) for k in SUMMARY_COPY_KEY]
    ).select("r.id", "r.symbol", "c.group_size")
    counted = (
        sized.join(n1.withColumnRenamed("n", "n1").withColumnRenamed("qid", "id"), "id")
        .join(n2.withColumnRenamed("n", "n2").withColumnRenamed("qid", "id"), "id")
        .select("id", "symbol", (F.col("n1") - F.col("n2") - F.col("group_size")).alias("overlaps"))
    )

    # Pairs with an inverted window on either side.
    a, b = rows.alias("a"), inverted.alias("b")
    cond = (
        (F.col("a.symbol") == F.col("b.symbol"))
        & (F.col("b.window_start") <= F.col("a.window_end"))
        & (F.col("a.window_start") <= F.col("b.window_end"))
        & (F.col("a.id") != F.col("b.id"))
    )
    pairs = a.join(b, cond).select(F.col("a.id").alias("x"), F.col("b.id").alias("y"), F.col("a.symbol").alias("symbol"))
    both_ways = pairs.unionByName(pairs.select(F.col("y").alias("x"), F.col("x").alias("y"), "symbol")).distinct()
    extra = both_ways.groupBy(F.col("x").alias("id"), "symbol").agg(F.count(F.lit(1)).alias("overlaps"))

    total = counted.unionByName(extra).groupBy("id", "symbol").agg(F.sum("overlaps").alias("overlaps"))
    return total.where(F.col("overlaps") > 0).select("id", "symbol", F.col("overlaps").cast("bigint"))


def alerts_without_summary(alerts: DataFrame, summaries: DataFrame) -> DataFrame:
    """Alerts whose time lies in no stored summary window of their symbol, both ends included.

    A window covers a time when more windows started up to it than ended before it, so no alert is
    paired with a window.  Windows that end before they start cover nothing.
    """
    known = alerts.where(F.col("symbol").isNotNull() & F.col("alert_timestamp").isNotNull())
    windows = summaries.where(F.col("symbol").isNotNull() & (F.col("window_start") <= F.col("window_end")))
    asked = known.select(F.col("id").alias("qid"), "symbol", F.col("alert_timestamp").alias("v"))
    started = count_points_before(windows.select("symbol", F.col("window_start").alias("v")), asked, "symbol", strict=False)
    ended = count_points_before(windows.select("symbol", F.col("window_end").alias("v")), asked, "symbol", strict=True)
    bare = started.join(ended.withColumnRenamed("n", "ended"), "qid").where(F.col("n") == F.col("ended")).select(F.col("qid").alias("id"))
    return known.join(bare, "id", "left_semi").select("id", "symbol", "alert_timestamp", "trade_volume_inr", "created_at")


def market_days(summaries: DataFrame, alerts: DataFrame, zone: str = config.DISPLAY_ZONE) -> DataFrame:
    """Each symbol's day in ``zone``: price range, traded value, trades and large-trade alerts.

    Prices are those of the summaries; the first and last of the day are by window start, then id.
    """
    def daily(rows: DataFrame, time: str) -> DataFrame:
        day = F.to_date(local_wall_clock(F.col(time), zone)).alias("day")
        return rows.where(F.col("symbol").isNotNull() & F.col(time).isNotNull()).select("*", day).groupBy("symbol", "day")

    price = F.when(F.col("avg_price_inr").isNotNull(), F.struct("window_start", "id", "avg_price_inr"))
    money = lambda column: F.sum(column).cast("decimal(28,2)")
    traded = daily(summaries, "window_start").agg(
        F.min(price)["avg_price_inr"].alias("open_price"), F.max("avg_price_inr").alias("high_price"), F.min("avg_price_inr").alias("low_price"),
        F.max(price)["avg_price_inr"].alias("close_price"), money("total_volume_inr").alias("total_volume_inr"), F.sum(F.col("trade_count").cast("bigint")).alias("trade_count"),
    )
    alerted = daily(alerts, "alert_timestamp").agg(
        F.count(F.lit(1)).alias("alert_count"), money("trade_volume_inr").alias("alert_volume_inr"), F.max("trade_volume_inr").alias("largest_alert_inr")
    )
    empty = {"trade_count": 0, "alert_count": 0}
    nothing = F.lit(0).cast("decimal(28,2)")
    return traded.join(alerted, ["symbol", "day"], "full").fillna(empty).withColumns(
        {column: F.coalesce(column, nothing) for column in ("total_volume_inr", "alert_volume_inr")}
    )
