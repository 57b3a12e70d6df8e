"""Readers of the landed tables.

The tables live side by side in one folder as ``<folder>/<name>.parquet``.
Every reader selects only the columns a job needs, so Parquet column pruning
applies, and removes whole-row copies by the table's offset key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

# Landed raw exchange trade frames.
TICK_FEED_SCHEMA = T.StructType([
    T.StructField("landing_offset", T.LongType()),
    T.StructField("received_at", T.TimestampType()),
    T.StructField("stream", T.StringType()),
    T.StructField("payload", T.StringType()),
])

# FX rate fetch attempts.
FX_DOCUMENTS_SCHEMA = T.StructType([
    T.StructField("fetch_id", T.LongType()),
    T.StructField("requested_at", T.TimestampType()),
    T.StructField("status_code", T.IntegerType()),
    T.StructField("body", T.StringType()),
])

# Capture of the normalised trade topic.
TRADE_MESSAGES_SCHEMA = T.StructType([
    T.StructField("msg_offset", T.LongType()),
    T.StructField("topic", T.StringType()),
    T.StructField("topic_partition", T.IntegerType()),
    T.StructField("broker_time", T.TimestampType()),
    T.StructField("batch_id", T.LongType()),
    T.StructField("value", T.BinaryType()),
])

# Stored per-batch symbol summaries.
SUMMARY_STORE_SCHEMA = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("symbol", T.StringType()),
    T.StructField("window_start", T.TimestampType()),
    T.StructField("window_end", T.TimestampType()),
    T.StructField("total_volume_inr", T.DecimalType(18, 2)),
    T.StructField("avg_price_inr", T.DecimalType(18, 2)),
    T.StructField("trade_count", T.IntegerType()),
    T.StructField("created_at", T.TimestampType()),
])

# Stored large-trade alerts.
ALERT_STORE_SCHEMA = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("symbol", T.StringType()),
    T.StructField("alert_timestamp", T.TimestampType()),
    T.StructField("trade_price_inr", T.DecimalType(18, 2)),
    T.StructField("trade_volume_inr", T.DecimalType(18, 2)),
    T.StructField("volume_multiplier", T.DecimalType(5, 2)),
    T.StructField("is_acknowledged", T.BooleanType()),
    T.StructField("created_at", T.TimestampType()),
])

# Runs of the stream job's micro-batches.
BATCH_RUNS_SCHEMA = T.StructType([
    T.StructField("run_id", T.LongType()),
    T.StructField("batch_id", T.LongType()),
    T.StructField("started_at", T.TimestampType()),
    T.StructField("finished_at", T.TimestampType()),
])

SCHEMAS = {
    "tick_feed": TICK_FEED_SCHEMA,
    "fx_documents": FX_DOCUMENTS_SCHEMA,
    "trade_messages": TRADE_MESSAGES_SCHEMA,
    "summary_store": SUMMARY_STORE_SCHEMA,
    "alert_store": ALERT_STORE_SCHEMA,
    "batch_runs": BATCH_RUNS_SCHEMA,
}


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one landed table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(folder, name))


def spread_by(df: DataFrame, key: str) -> DataFrame:
    """Hash-partition ``df`` on ``key`` when the scan yields fewer partitions
    than the session can run at once.

    A landed file written as one Parquet row group is read by one task, and
    parsing frames is CPU work.  Spreading on the offset key lets every core
    parse, and the later de-duplication on the same key then needs no shuffle
    of its own.  A large table already scans in many partitions and is left
    as it is.
    """
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < parallelism:
        return df.repartition(parallelism, key)
    return df


def tick_feed(spark: SparkSession, folder: str) -> DataFrame:
    frames = read_table(spark, folder, "tick_feed").select("landing_offset", "received_at", "payload")
    return spread_by(frames, "landing_offset")


def fx_documents(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "fx_documents")


def trade_messages(spark: SparkSession, folder: str) -> DataFrame:
    return spread_by(read_table(spark, folder, "trade_messages"), "msg_offset")


def summary_store(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "summary_store")


def alert_store(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "alert_store")


def batch_runs(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "batch_runs")
