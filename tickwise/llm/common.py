"""Helpers shared by the corpus operators."""

from __future__ import annotations

import tempfile
from collections.abc import Callable, Iterator

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """The table ``<folder>/<name>.parquet``, from any store Spark can read."""
    return spark.read.parquet(f"{folder}/{name}.parquet")


def free_name(df: DataFrame, base: str) -> str:
    """``base``, with underscores added until no column of ``df`` has the name
    (Spark compares names without regard to case)."""
    taken = {c.lower() for c in df.columns}
    while base.lower() in taken:
        base += "_"
    return base


def checkpoint_dir(spark: SparkSession) -> str:
    """The folder for checkpoints and stage results, which every executor reaches.

    It comes from ``spark.checkpoint.dir``.  Only a local session without that setting gets a
    private folder; a cluster without it is an error.
    """
    context = spark.sparkContext
    if context.getCheckpointDir() is None:
        folder = spark.conf.get("spark.checkpoint.dir", None)
        if folder is None:
            if not context.master.startswith("local"):
                raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
            folder = tempfile.mkdtemp(prefix="corpus-")
        context.setCheckpointDir(folder)
    return context.getCheckpointDir()


def settle(df: DataFrame) -> DataFrame:
    """The rows of ``df`` written to the shared checkpoint folder, so that later
    steps neither recompute them nor lose them with an executor."""
    checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def free_shuffles(spark: SparkSession) -> None:
    """Lets executors delete the shuffle files of finished steps now.

    Spark deletes them when the driver collects garbage, which a driver with little to do puts off.  Steps that repeat
    would fill the disks with files that nothing reads any more.
    """
    spark.sparkContext._jvm.System.gc()


def lower_ascii(column: Column) -> Column:
    """``column`` with A-Z lower-cased and every other character unchanged."""
    return F.translate(column, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


_kept: dict[str, tuple[str, object]] = {}


def once_per_worker(kind: str, version: str, make: Callable[[], object]) -> object:
    """What ``make`` builds, kept by this Python worker for its later tasks until another
    ``version`` of the same ``kind`` is asked for."""
    if _kept.get(kind, ("",))[0] != version:
        _kept[kind] = version, make()
    return _kept[kind][1]


def slices(values: list, size: int) -> Iterator[list]:
    """Runs of values of about ``size`` characters or bytes together."""
    part, held = [], 0
    for value in values:
        part.append(value)
        held += len(value or ())
        if held >= size:
            yield part
            part, held = [], 0
    if part:
        yield part


#: Numbers of eight bytes that may be sent to every executor (64 MB).
BROADCAST_NUMBERS = 8_000_000


def join_counted(large: DataFrame, small: DataFrame, on: list[str], how: str, items: Column | None = None) -> DataFrame:
    """Joins with a settled table of narrow rows, or of rows with an array of so many
    ``items``.  The table is measured: up to ``BROADCAST_NUMBERS`` it is broadcast, which
    leaves the wide rows of ``large`` where they are; beyond it both sides are shuffled."""
    width = F.lit(len(small.columns)) + (F.lit(0) if items is None else items)
    size = small.agg(F.sum(width)).first()[0] or 0
    return large.join(F.broadcast(small) if size <= BROADCAST_NUMBERS else small, on, how)


def numbered(rows: DataFrame, group: str, order: list[str]) -> DataFrame:
    """``rows`` with ``place``, each one's number from 0 within its ``group`` (never null) in the given order, and
    ``size``, the rows of the group.  Sorted by range, so that a large group spreads over many tasks."""
    ordered = settle(rows.repartitionByRange(group, *order).sortWithinPartitions(group, *order)).withColumn("row", F.monotonically_increasing_id())
    ordered = ordered.withColumn("part", F.shiftright("row", 33))
    parts = ordered.groupBy(group, "part").agg(F.min("row").alias("first_row"), F.count("*").alias("n"))
    whole = Window.partitionBy(group)
    before = F.sum("n").over(whole.orderBy("part")) - F.col("n")
    starts = settle(parts.select(group, "part", (before - F.col("first_row")).alias("shift"), F.sum("n").over(whole).alias("size")))
    return join_counted(ordered, starts, [group, "part"], "inner").withColumn("place", F.col("row") + F.col("shift")).drop("row", "part", "shift")


#: Links that one task reads.  Small tables of links would otherwise make as many tiny files a step as there are partitions.
LINKS_PER_TASK = 500_000


def components(links: DataFrame) -> DataFrame:
    """Connected components of undirected links (``a``, ``b``).

    Returns ``node`` and ``component``, the smallest node that can be reached, for every
    node that has a smaller one in its component.  Alternates two steps until nothing
    changes: every node's larger neighbours, then its smaller ones, are linked to the
    smallest neighbour.  Each step only takes minima and joins them back, so no task
    gathers the neighbours of a node.
    """
    edges = settle(links.select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("low")).filter("node > low").distinct())
    before = None
    while True:
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("node", "low").cast("decimal(38,0)"))).first()
        if state[0] == 0 or state == before:
            return edges.select("node", F.col("low").alias("component"))
        before = state
        free_shuffles(edges.sparkSession)
        edges = edges.coalesce(-(-state[0] // LINKS_PER_TASK))
        both = edges.union(edges.select("low", "node")).toDF("node", "near")
        least = both.groupBy("node").agg(F.least(F.min("near"), F.col("node")).alias("least"))
        larger = both.filter("near > node").join(least, "node").select(F.col("near").alias("node"), F.col("least").alias("low")).distinct()
        lowest = larger.groupBy("node").agg(F.min("low").alias("least"))
        smaller = larger.join(lowest, "node")
        edges = settle(
            smaller.filter("low > least").select(F.col("low").alias("node"), F.col("least").alias("low"))
            .union(lowest.select("node", "least")).distinct()
        )
