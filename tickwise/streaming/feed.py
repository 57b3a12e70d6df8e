"""The live feed snapshot, kept current as stored rows arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tickwise import config
from tickwise.operators import feed as FD
from tickwise.sources.storage import EpochFolders, committed_epochs, write_epoch
from tickwise.sources.tables import ALERT_STORE_SCHEMA, SUMMARY_STORE_SCHEMA
from tickwise.streaming.common import read_landed, run

_SUMMARY_COLS = ("id", "symbol", "window_start", "avg_price_inr", "total_volume_inr", "trade_count")
_ALERT_COLS = ("id", "symbol", "alert_timestamp", "trade_price_inr", "trade_volume_inr", "volume_multiplier")

# One row layout for both stored tables, so both arrive in one stream.
_ROW = T.StructType(
    [T.StructField("kind", T.StringType())]
    + [f for f in SUMMARY_STORE_SCHEMA.fields if f.name in _SUMMARY_COLS]
    + [f for f in ALERT_STORE_SCHEMA.fields if f.name in _ALERT_COLS and f.name not in ("id", "symbol")]
)


def _as_rows(df: DataFrame, kind: str) -> DataFrame:
    return df.select(*[
        F.lit(kind).alias("kind") if f.name == "kind"
        else (F.col(f.name) if f.name in df.columns else F.lit(None).cast(f.dataType).alias(f.name))
        for f in _ROW.fields
    ])


def live_feed_refresh(spark: SparkSession, summary_dir: str, alert_dir: str, out: str, checkpoint: str,
                      n_summaries: int = config.LIVE_SUMMARIES, n_alerts: int = config.LIVE_ALERTS,
                      max_files_per_trigger: int | None = 1, until_caught_up: bool = True):
    """Rewrite the feed snapshot after every micro-batch without rescanning
    history: the new rows are merged with the rows behind the previous
    snapshot (at most n_summaries + n_alerts), and the top rows are taken
    again.

    Micro-batch N reads the rows kept by the latest earlier micro-batch and
    writes ``out/top/epoch=N`` (the kept rows) and ``out/snapshot/epoch=N``
    (the one-row document), each by overwrite, so it never reads what it is
    writing and a replay rewrites the same folders.  Of the folders a run
    writes, only the latest two epochs are kept.
    """
    summaries = _as_rows(read_landed(spark, "summary_store", summary_dir, max_files_per_trigger), "summary")
    alerts = _as_rows(read_landed(spark, "alert_store", alert_dir, max_files_per_trigger), "alert")
    rows = summaries.unionByName(alerts)
    state = EpochFolders()

    def each_batch(batch: DataFrame, epoch: int) -> None:
        ses = batch.sparkSession
        earlier = [e for e in committed_epochs(ses, f"{out}/top") if e < epoch]
        kept = ses.read.schema(_ROW).parquet(f"{out}/top/epoch={earlier[-1]}") if earlier else None
        pool = batch if kept is None else batch.unionByName(kept)
        top_s = FD.latest_summaries(pool.where(F.col("kind") == "summary"), n_summaries)
        top_a = FD.latest_alerts(pool.where(F.col("kind") == "alert"), n_alerts)
        top_rows = _as_rows(top_s.drop("rank"), "summary").unionByName(_as_rows(top_a.drop("rank"), "alert"))
        write_epoch(top_rows, f"{out}/top", epoch)
        top = ses.read.schema(_ROW).parquet(f"{out}/top/epoch={epoch}")
        snapshot = FD.snapshot_from_top(
            FD.latest_summaries(top.where(F.col("kind") == "summary"), n_summaries),
            FD.latest_alerts(top.where(F.col("kind") == "alert"), n_alerts),
        )
        write_epoch(snapshot, f"{out}/snapshot", epoch)
        state.wrote(ses, f"{out}/top", epoch)
        state.wrote(ses, f"{out}/snapshot", epoch)

    query = run(rows.writeStream.foreachBatch(each_batch), checkpoint, until_caught_up)
    if not until_caught_up:
        return query
    return current_snapshot(spark, out)


def current_snapshot(spark: SparkSession, out: str) -> DataFrame:
    epochs = committed_epochs(spark, f"{out}/snapshot")
    if not epochs:
        empty = spark.createDataFrame([], _ROW)
        return FD.snapshot_from_top(FD.latest_summaries(empty), FD.latest_alerts(empty))
    return spark.read.parquet(f"{out}/snapshot/epoch={epochs[-1]}")
