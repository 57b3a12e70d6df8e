"""The dashboard feed: newest stored rows, chart series and report text.

All limits are global, not per symbol.  The order is total so results do not
depend on partitioning: newest time first with nulls last, then symbol by
code point with nulls last, then id.  Spark plans ``orderBy(...).limit(n)``
as a top-k (TakeOrderedAndProject): each partition keeps its best n rows and
only those reach the final merge, so there is no full sort.  Ranks are
numbered after the limit, over at most n rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickwise import config
from tickwise.functions.money import multiplier_badge, rupee_text
from tickwise.functions.timefmt import local_text

def summary_order() -> tuple[F.Column, ...]:
    return F.col("window_start").desc_nulls_last(), F.col("symbol").asc_nulls_last(), F.col("id").asc()


def alert_order() -> tuple[F.Column, ...]:
    return F.col("alert_timestamp").desc_nulls_last(), F.col("symbol").asc_nulls_last(), F.col("id").asc()

_SUMMARY_COLUMNS = ("id", "symbol", "window_start", "avg_price_inr", "total_volume_inr", "trade_count")
_ALERT_COLUMNS = ("id", "symbol", "alert_timestamp", "trade_price_inr", "trade_volume_inr", "volume_multiplier")


def _top(rows: DataFrame, order, n: int, columns) -> DataFrame:
    if n < 1:
        raise ValueError("n must be at least 1")
    top = rows.select(*columns).orderBy(*order).limit(n)
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"), *columns)


def latest_summaries(store: DataFrame, n: int = config.LIVE_SUMMARIES, columns=_SUMMARY_COLUMNS) -> DataFrame:
    """The n newest stored summaries with rank 1 for the newest."""
    return _top(store, summary_order(), n, columns)


def latest_alerts(store: DataFrame, n: int = config.LIVE_ALERTS, columns=_ALERT_COLUMNS) -> DataFrame:
    """The n newest stored alerts (newest, not largest) with rank 1 for the newest."""
    return _top(store, alert_order(), n, columns)


def chronological(latest: DataFrame) -> DataFrame:
    """The selected summaries in chart order: position 1 is the oldest."""
    k = F.count(F.lit(1)).over(Window.partitionBy())
    return latest.select((k + 1 - F.col("rank")).cast("int").alias("position"), *_SUMMARY_COLUMNS)


def market_table(store: DataFrame, n: int = config.LIVE_SUMMARIES, rows: int = config.MARKET_TABLE_ROWS) -> DataFrame:
    """Newest ``rows`` of the n newest summaries, newest first, with display columns."""
    top = latest_summaries(store, n).where(F.col("rank") <= rows)
    upper = F.upper("symbol")
    return top.select(
        "rank", "id",
        upper.alias("symbol_upper"),
        F.substring(upper, 1, 1).alias("symbol_initial"),
        local_text(F.col("window_start"), "HH:mm").alias("window_start_label"),
        F.col("avg_price_inr").cast("double").alias("avg_price_inr"),
        F.col("total_volume_inr").cast("double").alias("total_volume_inr"),
        "trade_count",
    )


def price_series(store: DataFrame, symbol: str = config.CHART_SYMBOL, n: int = config.LIVE_SUMMARIES) -> DataFrame:
    """Chart points of one symbol among the n newest summaries (filter after
    the limit), oldest first."""
    kept = latest_summaries(store, n).where(F.col("symbol") == F.lit(symbol))
    return kept.select(
        F.row_number().over(Window.orderBy(F.col("rank").desc())).cast("int").alias("position"),
        local_text(F.col("window_start"), "HH:mm").alias("window_start_label"),
        F.col("avg_price_inr").cast("double").alias("avg_price_inr"),
    )


def latest_point(store: DataFrame, symbol: str = config.CHART_SYMBOL, n: int = config.LIVE_SUMMARIES) -> DataFrame:
    """The newest point of the chart series, or no row."""
    series = price_series(store, symbol, n)
    return series.orderBy(F.col("position").desc()).limit(1).select(
        F.lit(symbol).alias("symbol"), "window_start_label", "avg_price_inr"
    )


def summary_report(store: DataFrame) -> DataFrame:
    """Every stored summary with India-time labels and rupee text."""
    upper = F.upper("symbol")
    return store.select(
        "id",
        upper.alias("symbol_upper"),
        F.substring(upper, 1, 1).alias("symbol_initial"),
        local_text(F.col("window_start"), "yyyy-MM-dd HH:mm:ss").alias("window_start_local"),
        local_text(F.col("window_start"), "HH:mm").alias("window_start_label"),
        rupee_text(F.col("avg_price_inr")).alias("avg_price_text"),
        rupee_text(F.col("total_volume_inr")).alias("total_volume_text"),
    )


def alert_report(store: DataFrame) -> DataFrame:
    """Every stored alert with India time, rupee text and a multiplier badge."""
    return store.select(
        "id",
        F.upper("symbol").alias("symbol_upper"),
        local_text(F.col("alert_timestamp"), "HH:mm:ss").alias("alert_time_label"),
        rupee_text(F.col("trade_price_inr")).alias("price_text"),
        rupee_text(F.col("trade_volume_inr")).alias("volume_text"),
        multiplier_badge(F.col("volume_multiplier")).alias("badge"),
    )


def _summary_element() -> F.Column:
    return F.struct(
        F.col("symbol").alias("symbol"),
        local_text(F.col("window_start"), "yyyy-MM-dd HH:mm:ss").alias("window_start"),
        F.col("avg_price_inr").cast("double").alias("avg_price_inr"),
        F.col("total_volume_inr").cast("double").alias("total_volume_inr"),
        F.col("trade_count").cast("int").alias("trade_count"),
        local_text(F.col("window_start"), "HH:mm").alias("window_start_label"),
    )


def _alert_element() -> F.Column:
    return F.struct(
        F.col("symbol").alias("symbol"),
        local_text(F.col("alert_timestamp"), "HH:mm:ss").alias("alert_timestamp"),
        F.col("trade_price_inr").cast("double").alias("trade_price_inr"),
        F.col("trade_volume_inr").cast("double").alias("trade_volume_inr"),
        F.col("volume_multiplier").cast("double").alias("volume_multiplier"),
    )


def snapshot_from_top(top_summaries: DataFrame, top_alerts: DataFrame) -> DataFrame:
    """The feed document from ranked rows: summaries oldest first, alerts
    newest first; an empty input gives an empty array.

    Both inputs are already limited, so the single aggregate that builds the
    two arrays sees at most a handful of rows.
    """
    s_elem = top_summaries.select(_summary_element().alias("e"))
    a_elem = top_alerts.select(_alert_element().alias("e"))
    s_type, a_type = s_elem.schema["e"].dataType, a_elem.schema["e"].dataType
    rows = top_summaries.select(
        (-F.col("rank")).alias("k"), _summary_element().alias("se"), F.lit(None).cast(a_type).alias("ae")
    ).unionByName(
        top_alerts.select(F.col("rank").alias("k"), F.lit(None).cast(s_type).alias("se"), _alert_element().alias("ae"))
    )
    arrays = rows.agg(
        F.sort_array(F.collect_list(F.when(F.col("se").isNotNull(), F.struct("k", "se")))).alias("s"),
        F.sort_array(F.collect_list(F.when(F.col("ae").isNotNull(), F.struct("k", "ae")))).alias("a"),
    )
    return arrays.select(
        F.transform("s", lambda x: x["se"]).alias("aggregates"),
        F.transform("a", lambda x: x["ae"]).alias("alerts"),
    )


def feed_snapshot(summaries: DataFrame, alerts: DataFrame,
                  n_summaries: int = config.LIVE_SUMMARIES, n_alerts: int = config.LIVE_ALERTS) -> DataFrame:
    """The live feed document: one row with ``aggregates`` and ``alerts``."""
    top_s = latest_summaries(summaries, n_summaries, columns=("id", "symbol", "window_start", "avg_price_inr",
                                                              "total_volume_inr", "trade_count"))
    top_a = latest_alerts(alerts, n_alerts)
    return snapshot_from_top(top_s, top_a)


def snapshot_text(snapshot: DataFrame) -> DataFrame:
    """The feed document as JSON text, null fields written as null."""
    return snapshot.select(
        F.to_json(F.struct("aggregates", "alerts"), {"ignoreNullFields": "false"}).alias("document")
    )


def first_page(summaries: DataFrame, alerts: DataFrame,
               n_summaries: int = config.INITIAL_SUMMARIES, n_alerts: int = config.INITIAL_ALERTS) -> DataFrame:
    """Rows shown on first page load, identified by kind, rank and id."""
    s = latest_summaries(summaries, n_summaries, columns=("id", "symbol", "window_start")).select(
        F.lit("summary").alias("kind"), "rank", "id", "symbol", F.col("window_start").alias("event_time")
    )
    a = latest_alerts(alerts, n_alerts, columns=("id", "symbol", "alert_timestamp")).select(
        F.lit("alert").alias("kind"), "rank", "id", "symbol", F.col("alert_timestamp").alias("event_time")
    )
    return s.unionByName(a)


# ---------------------------------------------------------------------------
# Replaying the feed over the insert history


_CHANGE_SCHEMA = ("block long, c_us long, window_start_label string, avg_price_inr double, points int")


def _feed_fold(n: int):
    """Walk one block of inserts in time order, keeping the feed's n rows.

    Refers only to the standard library and pandas, so Python workers run it
    without importing this package."""
    import heapq

    import pandas as pd

    def fold(pdf: pd.DataFrame) -> pd.DataFrame:
        block = int(pdf["block"].iloc[0])
        cols = ["ws_null", "ws_neg", "sym_null", "sym", "id", "is_target", "label", "avg"]
        rows = list(pdf[cols + ["carry", "c_us"]].itertuples(index=False, name=None))
        top = [r[:8] for r in rows if r[8]]
        fresh = sorted((r for r in rows if not r[8]), key=lambda r: r[9])
        out, i = [], 0
        while i < len(fresh):
            c = fresh[i][9]
            batch = []
            while i < len(fresh) and fresh[i][9] == c:
                batch.append(fresh[i][:8])
                i += 1
            top = heapq.nsmallest(n, top + batch, key=lambda r: r[:5])
            targets = [r for r in top if r[5]]
            if targets:
                out.append((block, c, targets[0][6], targets[0][7], len(targets)))
        return pd.DataFrame(out, columns=["block", "c_us", "window_start_label", "avg_price_inr", "points"])

    return fold


_CARRIED_SCHEMA = ("block long, id long, symbol string, window_start timestamp, c_us long, label string, "
                   "avg double")


def _starting_feeds(n: int):
    """Walk the blocks in order, keeping the n best rows seen in earlier
    blocks; emit them as the feed each block starts from.  Sees at most n
    candidate rows per block.  Uses only the standard library and pandas."""
    import heapq

    import pandas as pd

    def walk(pdf: pd.DataFrame) -> pd.DataFrame:
        def order(r):
            ws = r["ws_us"]
            missing = pd.isna(ws)
            return (missing, 0 if missing else -int(ws), r["symbol"] is None, r["symbol"] or "", int(r["id"]))

        cols = ["block", "id", "symbol", "window_start", "c_us", "label", "avg"]
        state, out = [], []
        for block, rows in pdf.groupby("block", sort=True):
            out.extend((int(block), *r[1:]) for _, r in state)
            fresh = [(order(r), tuple(r[c] for c in cols)) for r in rows.to_dict("records")]
            state = heapq.nsmallest(n, state + fresh, key=lambda x: x[0])
        return pd.DataFrame(out, columns=cols)

    return walk


def change_points(store: DataFrame, symbol: str = config.CHART_SYMBOL, n: int = config.LIVE_SUMMARIES,
                  block_seconds: int = 3600) -> DataFrame:
    """Replay the feed over the insert history and keep the moments its
    newest chart point changes minute label.

    For each distinct insert time c the feed is the n newest rows inserted up
    to c; its point is the newest row of ``symbol`` in it.  Inserts are cut
    into blocks of ``block_seconds``.  Each block's n best rows are its only
    candidates for later feeds, so one walk over the blocks, keeping n rows,
    gives the feed each block starts from; each block is then replayed on
    its own, and changes across block boundaries are settled with one
    summary row per block.
    """
    rows = store.select(
        "id", "symbol", "window_start",
        F.unix_micros("created_at").alias("c_us"),
        F.floor(F.unix_micros("created_at") / F.lit(block_seconds * 1_000_000)).alias("block"),
        local_text(F.col("window_start"), "HH:mm").alias("label"),
        F.col("avg_price_inr").cast("double").alias("avg"),
    ).where(F.col("c_us").isNotNull())
    order = summary_order()
    local = rows.withColumn("_r", F.row_number().over(Window.partitionBy("block").orderBy(*order))).where(
        F.col("_r") <= n).drop("_r")
    carried = local.select(
        F.lit(0).alias("_all"), "block", "id", "symbol", "window_start", "c_us", "label", "avg",
        F.unix_micros("window_start").alias("ws_us"),
    ).groupBy("_all").applyInPandas(_starting_feeds(n), _CARRIED_SCHEMA).withColumn("carry", F.lit(True))
    inputs = rows.withColumn("carry", F.lit(False)).unionByName(carried).select(
        "block", "carry", "c_us", "id",
        F.col("window_start").isNull().alias("ws_null"),
        F.coalesce(-F.unix_micros("window_start"), F.lit(0)).alias("ws_neg"),
        F.col("symbol").isNull().alias("sym_null"),
        F.coalesce(F.col("symbol"), F.lit("")).alias("sym"),
        F.coalesce(F.col("symbol") == F.lit(symbol), F.lit(False)).alias("is_target"),
        "label", "avg",
    )
    points = inputs.groupBy("block").applyInPandas(_feed_fold(n), _CHANGE_SCHEMA)
    in_block = Window.partitionBy("block").orderBy("c_us")
    per_block_last = points.groupBy("block").agg(
        F.max_by("window_start_label", "c_us").alias("last_label"), F.lit(True).alias("has")
    )
    carry_label = per_block_last.select(
        "block", F.lag("last_label").over(Window.orderBy("block")).alias("carried_label"),
        F.lag("has").over(Window.orderBy("block")).alias("has_before"),
    )
    stepped = points.withColumn("prev", F.lag("window_start_label").over(in_block)).withColumn(
        "first", F.row_number().over(in_block) == 1
    ).join(carry_label, "block")
    previous = F.when(F.col("first"), F.col("carried_label")).otherwise(F.col("prev"))
    has_previous = ~F.col("first") | F.coalesce(F.col("has_before"), F.lit(False))
    changed = ~has_previous | ~previous.eqNullSafe(F.col("window_start_label"))
    return stepped.where(changed).select(
        F.timestamp_micros("c_us").alias("as_of"), "window_start_label", "avg_price_inr", "points"
    )
