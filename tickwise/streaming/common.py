"""Stream sources and the run loop shared by the streaming jobs."""

from __future__ import annotations

from collections.abc import Callable

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from tickwise.sources import tables
from tickwise.sources.storage import EpochFolders, committed_epochs, release, write_epoch

#: Bits of an offset that neighbours may differ in.  Each such range of offsets is merged on its own.
RANGE_BITS = 14

#: Stands for a missing offset; no source counts that low.
NO_OFFSET = -(1 << 62)

#: New records of a micro-batch that one task handles, unless cores would stand idle.
RECORDS_PER_TASK = 250_000

_INTERVALS = "first bigint, last bigint"


def read_landed(spark: SparkSession, name: str, landing_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """A stream over the Parquet files landing in ``landing_dir``, in the
    order they land, with the table's fixed schema."""
    reader = spark.readStream.schema(tables.SCHEMAS[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    return reader.parquet(landing_dir)


def run(writer: DataStreamWriter, checkpoint: str, until_caught_up: bool = True,
        processing_time: str | None = None) -> StreamingQuery:
    """Start a query with its checkpoint.

    ``until_caught_up`` processes everything available now and stops; else
    the query keeps running on ``processing_time`` (or back to back) and is
    returned to the caller.
    """
    writer = writer.option("checkpointLocation", checkpoint)
    if until_caught_up and processing_time is None:
        query = writer.trigger(availableNow=True).start()
        query.awaitTermination()
        return query
    if processing_time is not None:
        writer = writer.trigger(processingTime=processing_time)
    query = writer.start()
    if until_caught_up:
        query.processAllAvailable()
        query.stop()
    return query


def for_each_batch(rows: DataFrame, seen: SeenOffsets, process: Callable[[DataFrame, int], None]) -> DataStreamWriter:
    """A writer that hands every micro-batch and its id to ``process``, which takes its new rows from ``seen``.

    A micro-batch is read and parsed anew for each action on it, so ``process`` works on those
    new rows only; they are kept until it is done.
    """
    def each_batch(batch: DataFrame, epoch: int) -> None:
        try:
            process(batch, epoch)
        finally:
            seen.release()

    return rows.writeStream.foreachBatch(each_batch)


def in_few_tasks(rows: DataFrame, count: int = 0) -> DataFrame:
    """``rows`` in one task per core, or more if there are ``count`` of them.  What is kept in memory stays cut as it
    was shuffled, and every later write of it would make as many small files."""
    return rows.coalesce(max(rows.sparkSession.sparkContext.defaultParallelism, count // RECORDS_PER_TASK))


class SeenOffsets:
    """The offsets that a stream has processed, as intervals that merge when the gap between them closes.

    However late a record arrives, it is told from a copy by its offset alone.  Every micro-batch
    writes all intervals anew to its own folder under ``ledger`` and starts from those of the
    micro-batch before it, so a replayed one finds the state that it found the first time.  Only the latest two
    folders that this run wrote are kept.  The state grows with the gaps that stay open, not with the
    records (but for one interval per range of offsets), so offsets must come from a source where nearly all of them arrive.
    """

    def __init__(self, ledger: str, key: str):
        self.ledger, self.key, self.own, self.kept = ledger, key, EpochFolders(), []

    def new(self, batch: DataFrame, epoch: int) -> DataFrame:
        """The rows of a micro-batch whose offset no earlier micro-batch had, one per offset.

        They are kept in memory or on disk until ``release``.  Rows and known intervals are sorted together, once: a row is
        new when no interval and no row before it reaches its offset.
        """
        spark = batch.sparkSession
        earlier = [e for e in committed_epochs(spark, self.ledger) if e < epoch]
        offset = F.coalesce(F.col(self.key), F.lit(NO_OFFSET))
        rows = batch.select("*", offset.alias("_first"), offset.alias("_last"), F.lit(True).alias("_is_row"))
        if earlier:
            known = _within_ranges(spark.read.schema(_INTERVALS).parquet(f"{self.ledger}/epoch={earlier[-1]}"))
            rows = rows.unionByName(known.withColumn("_is_row", F.lit(False)), allowMissingColumns=True)
        in_range = Window.partitionBy(F.shiftright("_first", RANGE_BITS)).orderBy("_first", "_is_row")
        reached = rows.withColumns({
            "_before": F.max("_last").over(in_range.rowsBetween(Window.unboundedPreceding, -1)),
            "_end": F.max("_last").over(in_range.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)),
        }).persist(StorageLevel.MEMORY_AND_DISK)
        self.kept.append(reached)
        # An interval starts behind a gap and ends where the next gap starts.
        starts = reached.where((F.col("_first") > NO_OFFSET) & (F.col("_before").isNull() | (F.col("_before") < F.col("_first") - 1)))
        next_gap = F.lead("_before").over(Window.partitionBy(F.shiftright("_first", RANGE_BITS)).orderBy("_first"))
        write_epoch(starts.select(F.col("_first").alias("first"), F.coalesce(next_gap, "_end").alias("last")), self.ledger, epoch)
        self.own.wrote(spark, self.ledger, epoch)
        new = reached.where(F.col("_is_row") & (F.col("_before").isNull() | (F.col("_before") < F.col("_first")))).select(*batch.columns)
        return in_few_tasks(new, new.count())

    def past_first_run(self, batch: DataFrame, epoch: int) -> DataFrame:
        """A micro-batch without the offsets from the lowest known one up to the first gap, all of which earlier micro-batches had.

        The source can skip these while it reads, before anything is parsed.  ``new`` finds copies among the rest.
        """
        spark = batch.sparkSession
        earlier = [e for e in committed_epochs(spark, self.ledger) if e < epoch]
        if not earlier:
            return batch
        known = spark.read.schema(_INTERVALS).parquet(f"{self.ledger}/epoch={earlier[-1]}")
        following = known.select((F.col("first") - 1).alias("last"), F.lit(True).alias("goes_on"))
        first, last = known.join(following, "last", "left").agg(F.min("first"), F.min(F.when(F.col("goes_on").isNull(), F.col("last")))).first()
        offset = F.col(self.key)
        return batch if first is None else batch.where(offset.isNull() | (offset < first) | (offset > last))

    def release(self) -> None:
        """Frees the rows that ``new`` gave."""
        release(self.kept)


def _within_ranges(intervals: DataFrame) -> DataFrame:
    """Intervals cut at the borders of the ranges that are merged on their own."""
    ranges = F.sequence(F.shiftright("first", RANGE_BITS), F.shiftright("last", RANGE_BITS))
    start = F.shiftleft("range", RANGE_BITS)
    return intervals.withColumn("range", F.explode(ranges)).select(
        F.greatest("first", start).alias("_first"), F.least("last", start + ((1 << RANGE_BITS) - 1)).alias("_last")
    )


def read_epochs(spark: SparkSession, base: str, schema) -> DataFrame:
    """All micro-batch outputs under ``base`` (``epoch=N`` folders)."""
    if not committed_epochs(spark, base):
        return spark.createDataFrame([], schema)
    return spark.read.parquet(base).drop("epoch")
