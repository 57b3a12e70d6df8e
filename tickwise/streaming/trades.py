"""Jobs on the trade topic stream.

Input is the captured topic landed as files; each record carries the
``batch_id`` of the micro-batch that first read it.  A landing file holds
whole batch ids, so the per-batch results of a micro-batch are complete.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable
from functools import reduce

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tickwise import config
from tickwise.operators import alerts as A
from tickwise.operators import messages as M
from tickwise.operators import storage as ST
from tickwise.operators import summaries as S
from tickwise.sources.delivery import Database, checkpoint_id
from tickwise.sources.storage import EpochFolders, PartVersions, committed_epochs, make_folder, publish_as, release, write_epoch
from tickwise.streaming.common import SeenOffsets, for_each_batch, in_few_tasks, read_epochs, read_landed, run

ALERT_SCHEMA = T.StructType([
    T.StructField("batch_id", T.LongType()),
    T.StructField("msg_offset", T.LongType()),
    T.StructField("symbol", T.StringType()),
    T.StructField("alert_timestamp", T.TimestampType()),
    T.StructField("trade_price_inr", T.DoubleType()),
    T.StructField("trade_volume_inr", T.DoubleType()),
    T.StructField("volume_multiplier", T.DoubleType()),
])

SUMMARY_SCHEMA = T.StructType([
    T.StructField("batch_id", T.LongType()),
    T.StructField("symbol", T.StringType()),
    T.StructField("window_start", T.TimestampType()),
    T.StructField("window_end", T.TimestampType()),
    T.StructField("total_volume_inr", T.DoubleType()),
    T.StructField("avg_price_inr", T.DoubleType()),
    T.StructField("trade_count", T.LongType()),
])


#: Bits of a record's position that hold its offset within a partition.
OFFSET_BITS = 48


def captured_records(spark: SparkSession, landing_dir: str, max_files_per_trigger: int | None = 1) -> DataFrame:
    """The captured records of all topics as a stream; ``TopicRecords`` picks those of one topic."""
    return read_landed(spark, "trade_messages", landing_dir, max_files_per_trigger)


class TopicRecords:
    """New records of one topic in each micro-batch.

    Records captured twice are dropped by their offset, so none is dropped for being late.  All
    topics share the offsets, so those of other topics count as seen too and leave no gaps.
    """

    def __init__(self, checkpoint: str, topic: str = config.TRADE_TOPIC):
        self.seen, self.topic = SeenOffsets(f"{checkpoint}/seen_offsets", "msg_offset"), topic

    def new(self, batch: DataFrame, epoch: int) -> DataFrame:
        return self.seen.new(batch, epoch).where(F.col("topic") == self.topic).drop("topic")

    def release(self) -> None:
        self.seen.release()


_KEEP = ("msg_offset", "batch_id", "broker_time", "topic")


def broker_records(spark: SparkSession, bootstrap_servers: str, topic: str = config.TRADE_TOPIC,
                   starting_offsets: str = "latest", max_offsets_per_trigger: int | None = None) -> DataFrame:
    """The trade topic read from a Kafka broker, in the capture's columns.

    Starts from the latest offsets and tolerates offsets lost on the broker;
    only the record value is used.  ``msg_offset`` joins partition and offset, so
    equal offsets of two partitions stay two records.  ``batch_id`` is null here: the job that
    consumes the stream numbers batches by its micro-batch id.
    """
    reader = (spark.readStream.format("kafka")
              .option("kafka.bootstrap.servers", bootstrap_servers)
              .option("subscribe", topic)
              .option("startingOffsets", starting_offsets)
              .option("failOnDataLoss", "false"))
    if max_offsets_per_trigger:
        reader = reader.option("maxOffsetsPerTrigger", int(max_offsets_per_trigger))
    raw = reader.load()
    return broker_columns(raw)


def broker_columns(raw: DataFrame) -> DataFrame:
    """Rows of Spark's Kafka source in the capture's columns."""
    position = F.shiftleft(F.col("partition").cast("bigint"), OFFSET_BITS) + F.col("offset")
    return raw.select(
        position.alias("msg_offset"), "topic", F.col("partition").alias("topic_partition"),
        F.col("timestamp").alias("broker_time"), F.lit(None).cast("bigint").alias("batch_id"), "value",
    )


# ---------------------------------------------------------------------------
# Alerts and per-batch summaries


def process_trade_stream(spark: SparkSession, landing_dir: str | None, out: str, checkpoint: str,
                         threshold: float = config.ALERT_THRESHOLD, max_files_per_trigger: int | None = 1,
                         until_caught_up: bool = True, records: DataFrame | None = None,
                         deliver: Callable[[DataFrame, str, str], None] | None = None, progress: str | None = None):
    """Per micro-batch: append large-trade alerts, then per-symbol batch
    summaries, to the stored tables.

    Writes, per micro-batch N and each by overwrite of its own folder so a
    replayed micro-batch stores its rows once:

    - ``out/alerts/epoch=N``: every alert with its values as computed;
    - ``out/stored_alerts/epoch=N`` and ``out/stored_summaries/epoch=N``:
      the rows the stored tables accept, in their column types;
    - ``out/summaries/epoch=N``: the batch summaries as computed;
    - ``out/rejects/epoch=N``: refused rows with the reason;
    - ``out/counts/epoch=N``: alerts, summary rows and records per batch.

    An empty micro-batch writes nothing; one with no large trade writes no
    alert folders.  ``deliver(rows, table, key)`` is called with the accepted alerts
    (``alerts``), then the accepted summaries (``summaries``), to write them to a database too;
    ``key`` names the micro-batch of this checkpoint, and a replay gives the same key again.  ``records`` replaces the landing folder with another
    record stream, such as ``broker_records``; records without a batch id
    take the micro-batch id.  ``progress`` is a folder for what a new checkpoint has to know
    (see ``resumable_trade_stream``).  Returns the alerts when ``until_caught_up``.
    """
    if records is None:
        records = captured_records(spark, landing_dir, max_files_per_trigger)
    memory = progress or checkpoint
    keep, topic = (*_KEEP, "topic_partition") if progress else _KEEP, TopicRecords(memory)
    delivery = checkpoint_id(spark, memory) if deliver else None

    def each_batch(batch: DataFrame, epoch: int) -> None:
        if progress:  # A new checkpoint counts from 0 again, and reads what was stored again.
            counted, epoch = epoch, max(committed_epochs(spark, f"{progress}/done"), default=-1) + 1
            if counted < epoch:
                batch = topic.seen.past_first_run(batch, epoch)
        batch = topic.new(M.decode(batch, keep), epoch)
        batch = batch.withColumn("batch_id", F.coalesce(F.col("batch_id"), F.lit(epoch).cast("bigint")))
        cached = []
        try:
            if batch.isEmpty():
                return
            alerts = A.large_trades(batch, threshold)
            summaries = in_few_tasks(S.batch_summary(batch)).persist(StorageLevel.MEMORY_AND_DISK)
            cached.append(summaries)
            if not alerts.isEmpty() or epoch in committed_epochs(spark, f"{out}/alerts"):
                write_epoch(alerts, f"{out}/alerts", epoch)
                accepted = ST.conform_alerts(alerts, ("batch_id", "msg_offset")).withColumns(ST.insert_defaults())
                write_epoch(accepted, f"{out}/stored_alerts", epoch)
                if deliver:
                    deliver(accepted, "alerts", f"{delivery}-{epoch}")
            write_epoch(summaries, f"{out}/summaries", epoch)
            stored = ST.conform_summaries(summaries)
            accepted = stored.withColumn("id", ST.summary_row_ids(stored))
            write_epoch(accepted, f"{out}/stored_summaries", epoch)
            if deliver:
                deliver(accepted, "summaries", f"{delivery}-{epoch}")
            write_epoch(ST.refused_rows(alerts, summaries), f"{out}/rejects", epoch)
            write_epoch(S.batch_counts(batch, threshold), f"{out}/counts", epoch)
            if progress:
                _record_progress(batch, progress, epoch, threshold)
        finally:
            release(cached)

    query = run(for_each_batch(records, topic, each_batch), checkpoint, until_caught_up)
    if not until_caught_up:
        return query
    return read_epochs(spark, f"{out}/alerts", ALERT_SCHEMA)


_PROGRESS = "topic_partition int, records bigint, last_offset bigint, last_batch_id bigint, alerts bigint"


def _progress(spark: SparkSession, progress: str) -> DataFrame:
    done = committed_epochs(spark, f"{progress}/done")
    return spark.read.schema(_PROGRESS).parquet(f"{progress}/done/epoch={done[-1]}") if done else spark.createDataFrame([], _PROGRESS)


def _record_progress(batch: DataFrame, progress: str, epoch: int, threshold: float) -> None:
    """Adds a stored micro-batch to the record of those before it; the new record appears with one rename."""
    spark, staged = batch.sparkSession, f"{progress}/staged-{uuid.uuid4().hex}"
    rows = batch.select("topic_partition", F.lit(1).cast("bigint").alias("records"), F.col("msg_offset").alias("last_offset"),
                        F.col("batch_id").alias("last_batch_id"), A.is_large(F.col("volume_inr"), threshold).cast("bigint").alias("alerts"))
    rows.union(_progress(spark, progress)).groupBy("topic_partition").agg(
        F.sum("records").alias("records"), F.max("last_offset").alias("last_offset"), F.max("last_batch_id").alias("last_batch_id"), F.sum("alerts").alias("alerts")
    ).write.parquet(staged)
    make_folder(spark, f"{progress}/done")
    publish_as(spark, staged, f"{progress}/done/epoch={epoch}")


def resumable_trade_stream(spark: SparkSession, landing_dir: str | None, out: str, checkpoint: str, **options) -> DataFrame:
    """Runs ``process_trade_stream`` so that its checkpoint may be deleted, as a change of schema or broker demands.

    ``out/progress`` holds what was stored: the offsets seen, and a record that appears when a micro-batch is stored
    whole.  With a new checkpoint the stream reads its input from the start, passes over records that were stored,
    and writes a half-stored micro-batch again in its old place.  Leave ``max_files_per_trigger`` as it was if rows are also
    delivered to a database.  Returns the record: per ``topic_partition`` the number of records, the last offset and
    batch id, and the alerts raised.
    """
    progress = f"{out}/progress"
    process_trade_stream(spark, landing_dir, out, checkpoint, progress=progress, **options)
    return _progress(spark, progress)


def write_stream_to_database(spark: SparkSession, landing_dir: str, out: str, checkpoint: str, database: Database,
                             **options) -> DataFrame:
    """Runs ``process_trade_stream`` with a database behind it and reports what was delivered.

    Per ``batch_id`` and ``table_name`` (alerts or summaries) for which the batch raised a row: ``rows_written``, the
    rows that the database holds, and ``rows_refused``, those that its column types can't take (see ``out/rejects``).
    A failed write fails the micro-batch; when it runs again, the database takes only what it lacks.
    """
    process_trade_stream(spark, landing_dir, out, checkpoint, deliver=database.deliver, **options)
    rows = [
        held.select("batch_id", F.lit(table).alias("table_name"), F.lit(1).alias("written"))
        for table in ("alerts", "summaries") if (held := database.rows(spark, table)) is not None
    ]
    if committed_epochs(spark, f"{out}/rejects"):
        table = F.when(F.col("kind") == "alert", F.lit("alerts")).otherwise(F.lit("summaries"))
        rows.append(spark.read.parquet(f"{out}/rejects").select("batch_id", table.alias("table_name"), F.lit(0).alias("written")))
    everything = reduce(DataFrame.union, rows, spark.createDataFrame([], "batch_id bigint, table_name string, written int"))
    return everything.groupBy("batch_id", "table_name").agg(
        F.sum("written").alias("rows_written"), F.count_if(F.col("written") == 0).alias("rows_refused")
    )


def fixed_trigger_summaries(spark: SparkSession, landing_dir: str, out: str, checkpoint: str,
                            interval: str = "60 seconds", until_caught_up: bool = True):
    """The per-batch summary job on a stream cut every ``interval`` of
    processing time; the micro-batch id is the batch key.

    Writes ``out/summaries/epoch=N`` by overwrite and returns the summaries
    when ``until_caught_up`` (which processes what is available, then stops).
    """
    trades, topic = M.decode(captured_records(spark, landing_dir, None), _KEEP), TopicRecords(checkpoint)

    def each_batch(batch: DataFrame, epoch: int) -> None:
        batch = topic.new(batch, epoch)
        if batch.isEmpty():
            return
        write_epoch(S.batch_summary(batch.withColumn("batch_id", F.lit(epoch).cast("bigint"))),
                    f"{out}/summaries", epoch)

    query = run(for_each_batch(trades, topic, each_batch), checkpoint, until_caught_up, processing_time=interval)
    if not until_caught_up:
        return query
    return read_epochs(spark, f"{out}/summaries", SUMMARY_SCHEMA)


# ---------------------------------------------------------------------------
# Event-time windows


_INTERVAL_UNITS = {"second": 1, "seconds": 1, "minute": 60, "minutes": 60, "hour": 3600, "hours": 3600}


def _interval_seconds(interval: str | int) -> int:
    if isinstance(interval, int):
        return interval
    amount, unit = interval.split()
    return int(amount) * _INTERVAL_UNITS[unit.lower()]


_OPEN_SCHEMA = T.StructType([
    T.StructField("symbol", T.StringType()), T.StructField("ws_us", T.LongType()),
    T.StructField("sum_v", T.DoubleType()), T.StructField("n_v", T.LongType()),
    T.StructField("sum_p", T.DoubleType()), T.StructField("n_p", T.LongType()),
    T.StructField("trade_count", T.LongType()),
])
_SEEN_SCHEMA = T.StructType([T.StructField("max_us", T.LongType())])
_SUMS = ("sum_v", "n_v", "sum_p", "n_p", "trade_count")


def tumbling_summary_stream(spark: SparkSession, landing_dir: str, out: str, checkpoint: str, lateness: str | int,
                            size_seconds: int = 60, max_files_per_trigger: int | None = 1,
                            until_caught_up: bool = True):
    """Minute event-time summaries with a watermark per capture batch.

    The watermark of capture batch b is the latest trade time of all earlier
    batches minus ``lateness``, whether those batches came in earlier
    micro-batches or earlier in the same one.  A record at or before it, or
    without a trade time, is dropped and counted (``out/late``).  Kept
    records are added to their open window's running sums; a window is
    emitted once (``out/windows``), with its final values, when the
    watermark passes its end, and leaves the state.

    State is two small tables kept under the checkpoint for each micro-batch:
    the open windows and the latest trade time seen (a run keeps the latest
    two epochs of them).  Micro-batch N reads the
    state of the latest earlier micro-batch and writes its own by overwrite,
    so a replayed micro-batch recomputes the same rows.  Windows still open
    when the input ends are emitted only after later records move the
    watermark.  Returns the emitted windows when ``until_caught_up``.
    """
    late_us = _interval_seconds(lateness) * 1_000_000
    size_us = int(size_seconds) * 1_000_000
    state = f"{checkpoint}/window_state"
    own = EpochFolders()
    topic = TopicRecords(checkpoint)
    trades = M.decode(captured_records(spark, landing_dir, max_files_per_trigger), _KEEP).select(
        "msg_offset", "batch_id", "topic", "symbol", "price_inr", "volume_inr", F.unix_micros("trade_time").alias("t_us")
    )

    def each_batch(batch: DataFrame, epoch: int) -> None:
        ses = batch.sparkSession
        rows = topic.new(batch, epoch)
        if rows.isEmpty():
            return
        earlier = [e for e in committed_epochs(ses, f"{state}/seen") if e < epoch]
        if earlier:
            open_before = ses.read.schema(_OPEN_SCHEMA).parquet(f"{state}/open/epoch={earlier[-1]}")
            seen_before = ses.read.schema(_SEEN_SCHEMA).parquet(f"{state}/seen/epoch={earlier[-1]}").first()[0]
        else:
            open_before, seen_before = ses.createDataFrame([], _OPEN_SCHEMA), None
        cached = []
        try:
            seen = F.lit(seen_before).cast("bigint")
            per_batch = rows.groupBy("batch_id").agg(F.max("t_us").alias("batch_max"))
            before = F.max("batch_max").over(Window.orderBy("batch_id").rowsBetween(Window.unboundedPreceding, -1))
            # Kept, so that their size is known and the records are not shuffled to meet a few watermarks.
            marks = per_batch.withColumn("mark", F.greatest(seen, before) - F.lit(late_us)).persist(StorageLevel.MEMORY_AND_DISK)
            cached.append(marks)
            seen_now = marks.agg(F.greatest(seen, F.max("batch_max"))).first()[0]
            judged = rows.join(marks.select("batch_id", "mark"), "batch_id").withColumn(
                "keep", F.col("t_us").isNotNull() & (F.col("mark").isNull() | (F.col("t_us") > F.col("mark")))
            )
            write_epoch(judged.where(~F.col("keep")).select("batch_id", "msg_offset", "symbol"), f"{out}/late", epoch)
            added = judged.where("keep").select(
                "symbol", (F.floor(F.col("t_us") / size_us) * size_us).alias("ws_us"),
                F.col("volume_inr").alias("sum_v"), F.col("volume_inr").isNotNull().cast("bigint").alias("n_v"),
                F.col("price_inr").alias("sum_p"), F.col("price_inr").isNotNull().cast("bigint").alias("n_p"),
                F.lit(1).cast("bigint").alias("trade_count"),
            )
            merged = added.unionByName(open_before).groupBy("symbol", "ws_us").agg(*[F.sum(c).alias(c) for c in _SUMS])
            mark_now = None if seen_now is None else seen_now - late_us
            closed = F.lit(False) if mark_now is None else (F.col("ws_us") + F.lit(size_us) <= F.lit(mark_now))
            merged = in_few_tasks(merged).withColumn("closed", closed).persist(StorageLevel.MEMORY_AND_DISK)
            cached.append(merged)
            write_epoch(merged.where("closed").drop("closed"), f"{out}/windows", epoch)
            write_epoch(merged.where(~F.col("closed")).drop("closed"), f"{state}/open", epoch)
            write_epoch(ses.createDataFrame([(seen_now,)], _SEEN_SCHEMA).coalesce(1), f"{state}/seen", epoch)
            own.wrote(ses, f"{state}/open", epoch)
            own.wrote(ses, f"{state}/seen", epoch)
        finally:
            release(cached)

    query = run(for_each_batch(trades, topic, each_batch), checkpoint, until_caught_up)
    if not until_caught_up:
        return query
    return windows_from_sink(spark, f"{out}/windows", size_seconds)


def latest_trade_time(spark: SparkSession, checkpoint: str) -> int | None:
    """Microseconds since 1970 of the latest trade that ``tumbling_summary_stream`` has read with this checkpoint.

    A record that is later by the lateness and one window closes every window that is still open.
    """
    state = f"{checkpoint}/window_state/seen"
    epochs = committed_epochs(spark, state)
    return spark.read.schema(_SEEN_SCHEMA).parquet(f"{state}/epoch={epochs[-1]}").first()[0] if epochs else None


def windows_from_sink(spark: SparkSession, path: str, size_seconds: int = 60) -> DataFrame:
    if not committed_epochs(spark, path):
        rows = spark.createDataFrame([], _OPEN_SCHEMA)
    else:
        rows = spark.read.parquet(path).drop("epoch")
    start = F.timestamp_micros("ws_us")
    return rows.select(
        "symbol", start.alias("window_start"),
        (start + F.make_interval(secs=F.lit(size_seconds))).alias("window_end"),
        F.when(F.col("n_v") > 0, F.col("sum_v")).alias("total_volume_inr"),
        F.when(F.col("n_p") > 0, F.col("sum_p") / F.col("n_p")).alias("avg_price_inr"),
        F.col("trade_count").cast("bigint").alias("trade_count"),
    )


def dropped_late_records(spark: SparkSession, out: str) -> int:
    """Records dropped by the watermark so far."""
    if not committed_epochs(spark, f"{out}/late"):
        return 0
    return spark.read.parquet(f"{out}/late").count()


def tumbling_summary_upsert(spark: SparkSession, landing_dir: str, table: str, checkpoint: str,
                            size_seconds: int = 60, max_files_per_trigger: int | None = 1,
                            until_caught_up: bool = True):
    """Keep a minute-summary table current, merging late records into their
    window instead of adding rows.

    The table keeps running sums and counts per (symbol, window_start), in one part per UTC
    day of window_start (see ``PartVersions``).  Each micro-batch writes new versions of the days it touches
    and makes all of them current at once, so a stop at any point leaves the table as it
    was before the micro-batch or after it, and a replayed micro-batch changes nothing.
    Returns the table in summary form when ``until_caught_up``.
    """
    trades, topic = M.decode(captured_records(spark, landing_dir, max_files_per_trigger), _KEEP), TopicRecords(checkpoint)
    versions = PartVersions(table)

    def each_batch(batch: DataFrame, epoch: int) -> None:
        ses = batch.sparkSession
        timed = topic.new(batch, epoch).where(F.col("trade_time").isNotNull())
        if versions.has(ses, epoch):
            return
        ws = F.timestamp_seconds(F.floor(F.unix_seconds("trade_time") / size_seconds) * size_seconds)
        day = F.floor(F.unix_seconds("trade_time") / 86400).alias("day")
        delta = timed.groupBy("symbol", ws.alias("window_start"), day).agg(
            F.sum("volume_inr").alias("sum_v"), F.count("volume_inr").alias("n_v"),
            F.sum("price_inr").alias("sum_p"), F.count("price_inr").alias("n_p"),
            F.count(F.lit(1)).alias("trade_count"),
        ).persist(StorageLevel.MEMORY_AND_DISK)
        try:
            days = [r[0] for r in delta.select("day").distinct().collect()]
            if not days:
                return
            old = versions.read(ses, days)
            rows = delta if old is None else delta.unionByName(old)
            merged = rows.groupBy("symbol", "window_start", "day").agg(*[F.sum(c).alias(c) for c in _SUMS])
            versions.replace(merged, "day", days, epoch)
        finally:
            delta.unpersist()

    query = run(for_each_batch(trades, topic, each_batch), checkpoint, until_caught_up)
    if not until_caught_up:
        return query
    return upsert_table_summary(spark, table, size_seconds)


def upsert_table_summary(spark: SparkSession, table: str, size_seconds: int = 60) -> DataFrame:
    """The minute summaries that are current in the table."""
    rows = PartVersions(table).read(spark)
    if rows is None:
        rows = spark.createDataFrame([], "symbol string, window_start timestamp, day bigint, sum_v double, n_v bigint, sum_p double, n_p bigint, trade_count bigint")
    return rows.select(
        "symbol", "window_start",
        (F.col("window_start") + F.make_interval(secs=F.lit(size_seconds))).alias("window_end"),
        F.when(F.col("n_v") > 0, F.col("sum_v")).alias("total_volume_inr"),
        F.when(F.col("n_p") > 0, F.col("sum_p") / F.col("n_p")).alias("avg_price_inr"),
        "trade_count",
    )


# ---------------------------------------------------------------------------
# Producer retries


_DEDUP_OUT = T.StructType([
    T.StructField("msg_offset", T.LongType()),
    T.StructField("batch_id", T.LongType()),
    T.StructField("broker_time", T.TimestampType()),
])
_SEEN_VALUES = "value_hash binary, t_us bigint, msg_offset bigint"


def stream_trade_dedup(spark: SparkSession, landing_dir: str, out: str, checkpoint: str,
                       horizon_seconds: int = 600, max_files_per_trigger: int | None = 1,
                       until_caught_up: bool = True):
    """Drop producer retries: a record whose byte-identical value was seen at
    most ``horizon_seconds`` of broker time earlier is a retry.

    State is one small table per micro-batch under the checkpoint: a digest and the
    broker time of every record of the last two horizons before the newest one.  A
    record captured twice (same msg_offset) is a zero-distance retry of itself.  A record
    that arrives later than the state reaches back is kept, never lost.  Kept records go to
    ``out/kept/epoch=N`` by overwrite, so a replayed micro-batch gives the same rows.
    """
    horizon_us = int(horizon_seconds) * 1_000_000
    state, own = f"{checkpoint}/seen_values", EpochFolders()
    topic = TopicRecords(checkpoint)
    records = captured_records(spark, landing_dir, max_files_per_trigger).select(
        F.unhex(F.sha2("value", 256)).alias("value_hash"), F.unix_micros("broker_time").alias("t_us"),
        *_KEEP,
    )

    def each_batch(batch: DataFrame, epoch: int) -> None:
        ses = batch.sparkSession
        rows = topic.new(batch, epoch).withColumn("is_new", F.lit(True))
        if rows.isEmpty():
            return
        earlier = [e for e in committed_epochs(ses, state) if e < epoch]
        if earlier:
            before = ses.read.schema(_SEEN_VALUES).parquet(f"{state}/epoch={earlier[-1]}")
            rows = rows.unionByName(before.withColumn("is_new", F.lit(False)), allowMissingColumns=True)
        rows = rows.persist(StorageLevel.MEMORY_AND_DISK)
        try:
            previous = F.lag("t_us").over(Window.partitionBy("value_hash").orderBy("t_us", "msg_offset"))
            kept = rows.withColumn("gap", F.col("t_us") - previous).where(
                F.col("is_new") & (F.col("gap").isNull() | (F.col("gap") > horizon_us)))
            write_epoch(kept.select(*_DEDUP_OUT.names), f"{out}/kept", epoch)
            newest = rows.agg(F.max("t_us")).first()[0]
            if newest is not None:
                write_epoch(rows.where(F.col("t_us") >= newest - 2 * horizon_us).select("value_hash", "t_us", "msg_offset"),
                            state, epoch)
                own.wrote(ses, state, epoch)
        finally:
            rows.unpersist()

    query = run(for_each_batch(records, topic, each_batch), checkpoint, until_caught_up)
    if not until_caught_up:
        return query
    return read_epochs(spark, f"{out}/kept", _DEDUP_OUT)
