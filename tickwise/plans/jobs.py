"""Jobs that store what they compute.

Each job writes under ``out`` (a folder reachable by every executor; by
default a fresh folder under ``spark.checkpoint.dir``) and returns its main
result read back from storage, so the returned rows are exactly the rows
written.  Reruns overwrite, never append, so a rerun leaves each row once.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickwise import config
from tickwise.functions.timefmt import local_wall_clock
from tickwise.operators import activity as AC
from tickwise.operators import alerts as A
from tickwise.operators import conversion as C
from tickwise.operators import fx
from tickwise.operators import storage as ST
from tickwise.operators import summaries as S
from tickwise.operators import ticks as TK
from tickwise.plans import reports
from tickwise.sources import tables
from tickwise.sources.storage import ArchivedTable, current_version, new_run_folder, publish_version, read_current, release


def _out(spark: SparkSession, out: str | None, name: str) -> str:
    return out.rstrip("/") if out else new_run_folder(spark, name)


def ticks_to_trades(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Raw frames to rupee trades of the subscribed pairs at the FX rate in
    force at each event time.

    Writes ``out/trades`` and ``out/quarantine`` (landing_offset,
    received_at and the first reason a frame failed).  Frames are parsed
    once; those that one of the two writes takes are kept (memory, then
    disk), with the fields that it reads.
    """
    out = _out(spark, out, "ticks_to_trades")
    written = F.col("reason").isNotNull() | TK.is_subscribed(F.col("s"))
    parsed = reports.parsed_ticks(spark, folder).where(written).select(
        "landing_offset", "received_at", "s", "p_value", "q_value", "E", "reason"
    ).persist(StorageLevel.MEMORY_AND_DISK)
    cached: list[DataFrame] = []
    try:
        rates = fx.timeline(tables.fx_documents(spark, folder), cached=cached)
        trades = C.subscribed_trades(parsed, rates, cached=cached)
        trades.select(*C.TRADE_COLUMNS).write.mode("overwrite").parquet(f"{out}/trades")
        TK.rejected_frames(parsed).write.mode("overwrite").parquet(f"{out}/quarantine")
    finally:
        release(cached)
        parsed.unpersist()
    return spark.read.parquet(f"{out}/trades")


def symbol_activity_gaps(spark: SparkSession, folder: str, out: str | None = None, min_gap_ms: int = 60_000) -> DataFrame:
    """Stretches in which a pair had no trades while other pairs kept trading: a sign of a dropped subscription.

    Frames are parsed once; the event times of each pair are kept in ``out/events``.
    """
    out = _out(spark, out, "symbol_activity_gaps")
    good = TK.good_frames(TK.parse_frames(tables.tick_feed(spark, folder)))
    AC.pair_events(good).write.mode("overwrite").parquet(f"{out}/events")
    return AC.silent_stretches(spark.read.parquet(f"{out}/events"), min_gap_ms)


def publish_trades(spark: SparkSession, folder: str, out: str | None = None,
                   bootstrap_servers: str | None = None, topic: str = config.TRADE_TOPIC) -> DataFrame:
    """Encode every converted trade as UTF-8 JSON and publish it unkeyed.

    With ``bootstrap_servers`` the records go to the Kafka topic (the
    producer retries a failed send ``PUBLISH_RETRIES`` times, and the batch
    write flushes before the job ends); without it they land as a Parquet
    topic folder ``out/topic=<topic>`` with the same ``value`` column.
    Returns landing_offset and value of every published record.
    """
    trades = reports.subscribed_trades(spark, folder)
    records = C.encode_trade_value(trades)
    if bootstrap_servers:
        (records.select("value").write.format("kafka")
         .option("kafka.bootstrap.servers", bootstrap_servers)
         .option("kafka.retries", str(config.PUBLISH_RETRIES))
         .option("topic", topic)
         .save())
        return records
    out = _out(spark, out, "publish_trades")
    path = f"{out}/topic={topic}"
    records.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def process_trade_batches(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Rebuild both stored tables from the whole trade capture in one run.

    Writes ``out/summaries`` and ``out/alerts`` in the stored column types
    and ``out/rejects`` with the reason for every refused row; overwrites,
    so a rerun leaves each row once.  Returns the stored summaries.
    """
    out = _out(spark, out, "process_trade_batches")
    trades = reports.decoded_trades(spark, folder).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        summaries = S.batch_summary(trades)
        alerts = A.large_trades(trades)
        stored = ST.conform_summaries(summaries)
        stored.withColumn("id", ST.summary_row_ids(stored)).write.mode("overwrite").parquet(f"{out}/summaries")
        ST.conform_alerts(alerts).withColumns(ST.insert_defaults()).write.mode("overwrite").parquet(f"{out}/alerts")
        ST.refused_rows(alerts, summaries).write.mode("overwrite").parquet(f"{out}/rejects")
    finally:
        trades.unpersist()
    return spark.read.parquet(f"{out}/summaries").select(
        "batch_id", "symbol", "window_start", "window_end", "total_volume_inr", "avg_price_inr", "trade_count"
    )


def _compact(spark: SparkSession, folder: str, name: str, compact: Callable[[DataFrame], DataFrame], root: str | None) -> DataFrame:
    """Publishes a stored table without replay copies as the new current version under ``root``.

    Rows of the version before it that are no longer in ``folder`` stay in the table.
    """
    root = _out(spark, root, name)
    stored = tables.read_table(spark, folder, name)
    if current_version(spark, root):
        stored = stored.unionByName(read_current(spark, root).select(stored.columns).join(stored, "id", "left_anti"))
    publish_version(compact(stored), root)
    return read_current(spark, root)


def summary_store_compaction(spark: SparkSession, folder: str, table_root: str | None = None) -> DataFrame:
    """Rewrite the stored summary table without replay copies.

    The compacted table is published as a new version under ``table_root``
    with one directory rename, so readers switch atomically.
    """
    return _compact(spark, folder, "summary_store", ST.compact_summaries, table_root)


def alert_store_compaction(spark: SparkSession, folder: str, table_root: str | None = None) -> DataFrame:
    """Rewrite the stored alert table without replay copies, atomically."""
    return _compact(spark, folder, "alert_store", ST.compact_alerts, table_root)


def daily_market_report(spark: SparkSession, folder: str, summaries_root: str | None = None, alerts_root: str | None = None) -> DataFrame:
    """Each symbol's day in India time, from the tables that the two compaction jobs published last.

    With the roots of these tables the report only reads them.  Without one, the job that publishes
    its table runs first.
    """
    summaries = read_current(spark, summaries_root) if summaries_root else summary_store_compaction(spark, folder)
    alerts = read_current(spark, alerts_root) if alerts_root else alert_store_compaction(spark, folder)
    return ST.market_days(summaries, alerts)


def stored_table_archive(spark: SparkSession, folder: str, out: str | None = None, keep_days: int = 2) -> DataFrame:
    """Moves old rows of both stored tables into an archive by day, so that the tables which the dashboard polls stay small.

    Days are those of India time.  Rows ``keep_days`` or more days before the latest day go.  Returns the rows
    and rupee value of every table and day, and whether the day is archived.  ``ArchivedTable`` says how the tables
    lie under ``out``; run again there, the job takes in rows that have landed since.
    """
    out = _out(spark, out, "stored_table_archive")
    stored = {name: ArchivedTable(spark, f"{out}/{name}", tables.SCHEMAS[name]) for name in ("summary_store", "alert_store")}
    rows = {name: table.with_new(tables.read_table(spark, folder, name)) for name, table in stored.items()}
    day = F.to_date(local_wall_clock(F.col("created_at")))
    last_day = F.lit(max((last for table in rows.values() if (last := table.agg(F.max(day)).first()[0])), default=None)).cast("date")
    for name, table in stored.items():
        table.move(rows[name], day, F.coalesce(F.date_diff(last_day, day) >= keep_days, F.lit(False)))

    value = {"summary_store": "total_volume_inr", "alert_store": "trade_volume_inr"}
    parts = [
        part.select(F.lit(name).alias("table_name"), day.alias("day"), F.col(value[name]).alias("value"), F.lit(archived).alias("archived"))
        for name, table in stored.items() for part, archived in ((table.live(), False), (table.archived(), True))
    ]
    return reduce(DataFrame.unionByName, parts).groupBy("table_name", "day", "archived").agg(
        F.count(F.lit(1)).alias("rows"), F.sum("value").alias("volume_inr")
    ).select("table_name", "day", "rows", "volume_inr", "archived")
