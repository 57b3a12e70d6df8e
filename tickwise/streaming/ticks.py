"""Raw frames to rupee trades, continuously."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from tickwise import config
from tickwise.operators import conversion as C
from tickwise.operators import fx
from tickwise.operators import ticks as TK
from tickwise.sources.storage import release, write_epoch
from tickwise.sources.tables import FX_DOCUMENTS_SCHEMA
from tickwise.streaming.common import SeenOffsets, for_each_batch, read_epochs, read_landed, run
from tickwise.streaming.fx import accepted_timeline

TRADES_SCHEMA = T.StructType([
    T.StructField("landing_offset", T.LongType()),
    T.StructField("symbol", T.StringType()),
    T.StructField("price_inr", T.DoubleType()),
    T.StructField("quantity", T.DoubleType()),
    T.StructField("volume_inr", T.DoubleType()),
    T.StructField("timestamp", T.LongType()),
    T.StructField("trade_time", T.TimestampType()),
    T.StructField("fx_rate", T.DoubleType()),
])

#: What pricing and the quarantine read of a parsed frame.
_FRAME_COLUMNS = ("landing_offset", "received_at", "s", "p_value", "q_value", "E", "reason")


def landed_frames(spark: SparkSession, landing_dir: str, max_files_per_trigger: int | None = 1) -> DataFrame:
    """Parsed frames as a stream.

    Each one is shuffled, sorted and kept to tell new frames from copies, so the fields that no later step
    reads, such as the prices as sent, are neither parsed nor carried along.
    """
    frames = read_landed(spark, "tick_feed", landing_dir, max_files_per_trigger)
    return TK.parse_frames(frames.select("landing_offset", "received_at", "payload")).select(*_FRAME_COLUMNS)


def ticks_to_trades_stream(spark: SparkSession, landing_dir: str, fx_path: str | None, out: str, checkpoint: str,
                           max_files_per_trigger: int | None = 1,
                           until_caught_up: bool = True, accepted_rates: str | None = None):
    """Convert landed frames to trades as they arrive.

    - Frames are read with a fixed schema in landing order and parsed before
      any state is touched.
    - A frame landed twice (same landing_offset) is kept once, however late the
      copy or the frame itself arrives (see ``SeenOffsets``).
    - The FX documents are re-read for every micro-batch, so rates fetched
      since the last micro-batch are used.  With ``accepted_rates`` (the
      ``accepted`` table kept by ``fx_rate_timeline_stream``) the rates are
      read from it instead of being derived again from the whole fetch
      history; it holds at most one rate per TTL.
    - Each micro-batch writes ``out/trades/epoch=N`` and
      ``out/quarantine/epoch=N`` by overwrite, so a micro-batch replayed
      after a failure stores its rows once.  Empty micro-batches write
      nothing.

    Returns the stored trades when ``until_caught_up``, else the running query.
    """
    parsed = landed_frames(spark, landing_dir, max_files_per_trigger)
    seen = SeenOffsets(f"{checkpoint}/seen_offsets", "landing_offset")

    def each_batch(batch: DataFrame, epoch: int) -> None:
        batch = seen.new(batch, epoch)
        cached: list[DataFrame] = []
        try:
            if batch.isEmpty():
                return
            ses = batch.sparkSession
            if accepted_rates:
                rates = accepted_timeline(ses.read.parquet(accepted_rates))
            else:
                rates = fx.timeline(ses.read.schema(FX_DOCUMENTS_SCHEMA).parquet(fx_path), cached=cached)
            trades = C.subscribed_trades(batch, rates, cached=cached)
            write_epoch(trades.select(*C.TRADE_COLUMNS), f"{out}/trades", epoch)
            write_epoch(TK.rejected_frames(batch), f"{out}/quarantine", epoch)
        finally:
            release(cached)

    query = run(for_each_batch(parsed, seen, each_batch), checkpoint, until_caught_up)
    if not until_caught_up:
        return query
    return read_epochs(spark, f"{out}/trades", TRADES_SCHEMA)


def publish_trades_stream(spark: SparkSession, landing_dir: str, fx_path: str, out: str, checkpoint: str,
                          bootstrap_servers: str | None = None, topic: str = config.TRADE_TOPIC,
                          max_files_per_trigger: int | None = 1,
                          until_caught_up: bool = True):
    """Publish every converted trade as an unkeyed UTF-8 JSON record while
    frames land.

    Each micro-batch converts its frames at the rates in force and writes the
    records to the Kafka topic (the producer retries failed sends) when
    ``bootstrap_servers`` is given, else to ``out/topic=<topic>/epoch=N`` by
    overwrite, so a replayed micro-batch publishes its records to the folder
    once.  Kafka delivery on replay is at least once.
    """
    from tickwise import config

    parsed = landed_frames(spark, landing_dir, max_files_per_trigger)
    seen = SeenOffsets(f"{checkpoint}/seen_offsets", "landing_offset")

    def each_batch(batch: DataFrame, epoch: int) -> None:
        cached: list[DataFrame] = []
        try:
            batch = seen.new(batch, epoch)
            if batch.isEmpty():
                return
            docs = batch.sparkSession.read.schema(FX_DOCUMENTS_SCHEMA).parquet(fx_path)
            records = C.encode_trade_value(C.subscribed_trades(batch, fx.timeline(docs, cached=cached), cached=cached))
            if bootstrap_servers:
                (records.select("value").write.format("kafka")
                 .option("kafka.bootstrap.servers", bootstrap_servers)
                 .option("kafka.retries", str(config.PUBLISH_RETRIES))
                 .option("topic", topic).save())
            else:
                write_epoch(records, f"{out}/topic={topic}", epoch)
        finally:
            release(cached)

    query = run(for_each_batch(parsed, seen, each_batch), checkpoint, until_caught_up)
    if not until_caught_up:
        return query
    return read_epochs(spark, f"{out}/topic={topic}", PUBLISHED_SCHEMA)


PUBLISHED_SCHEMA = T.StructType([
    T.StructField("landing_offset", T.LongType()),
    T.StructField("value", T.BinaryType()),
])
