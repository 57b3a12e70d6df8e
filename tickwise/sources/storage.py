"""Where jobs write, and how they write so that reruns and replays are safe.

Folders: every job that writes gets a fresh folder under the session's shared
work root, which is ``spark.checkpoint.dir``.  On a cluster that setting must
name a folder every executor can reach; only a local session without it gets
a private folder of its own.

Writes:

- ``write_epoch`` overwrites one folder per micro-batch id, so a replayed
  micro-batch rewrites the same rows instead of adding them again.
- ``publish_version`` writes a new version of a table next to the old ones and
  makes it current with one directory rename, so readers see either the old
  or the new table, never a mix.
"""

from __future__ import annotations

import datetime as _dt
import tempfile
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, LongType, StructField, StructType

_VERSION_PREFIX = "v="


def work_root(spark: SparkSession) -> str:
    """The shared folder for job outputs and stream checkpoints."""
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if root:
        return root.rstrip("/")
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")
    root = tempfile.mkdtemp(prefix="tickwise-")
    spark.sparkContext.setCheckpointDir(root)
    spark.conf.set("spark.checkpoint.dir", root)
    return root


def new_run_folder(spark: SparkSession, name: str) -> str:
    """A fresh folder for one run of a job."""
    stamp = _dt.datetime.now(_dt.timezone.utc).strftime("%Y%m%dT%H%M%S")
    return f"{work_root(spark)}/{name}-{stamp}-{uuid.uuid4().hex[:8]}"


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    return jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), jpath


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, jpath = _fs(spark, path)
    return bool(fs.exists(jpath))


def list_children(spark: SparkSession, path: str) -> list[str]:
    """Names of the entries directly under ``path`` (empty when it is missing)."""
    fs, jpath = _fs(spark, path)
    if not fs.exists(jpath):
        return []
    return sorted(str(s.getPath().getName()) for s in fs.listStatus(jpath))


def write_epoch(df: DataFrame, base: str, epoch: int, fmt: str = "parquet") -> None:
    """Write one micro-batch's rows to ``base/epoch=<epoch>``, replacing a
    previous attempt of the same micro-batch."""
    df.write.mode("overwrite").format(fmt).save(f"{base}/epoch={epoch}")


class EpochFolders:
    """Epoch folders one stream run writes under some bases.  Older state
    folders that this run wrote itself are removed once two newer ones
    exist, so long-running streams keep their state bounded; folders from
    other runs are never touched."""

    def __init__(self, keep: int = 2):
        self.keep = keep
        self.written: dict[str, list[int]] = {}

    def wrote(self, spark: SparkSession, base: str, epoch: int) -> None:
        mine = self.written.setdefault(base, [])
        if epoch not in mine:
            mine.append(epoch)
        mine.sort()
        while len(mine) > self.keep:
            old = mine.pop(0)
            fs, jpath = _fs(spark, f"{base}/epoch={old}")
            fs.delete(jpath, True)


def committed_epochs(spark: SparkSession, base: str) -> list[int]:
    return sorted(int(n.split("=", 1)[1]) for n in list_children(spark, base) if n.startswith("epoch="))


def make_folder(spark: SparkSession, path: str) -> None:
    fs, jpath = _fs(spark, path)
    fs.mkdirs(jpath)


def publish_as(spark: SparkSession, source: str, target: str) -> None:
    """Gives a finished folder its final name, in one step."""
    fs, src = _fs(spark, source)
    if not fs.rename(src, _fs(spark, target)[1]):
        raise RuntimeError(f"could not publish {source} as {target}")


class PartVersions:
    """A table in parts, such as days, of which a micro-batch replaces some and leaves the others.

    ``data/epoch=N/<part>=P`` holds the version of part P that micro-batch N wrote.  ``current/epoch=N`` lists
    the version of every part after micro-batch N; it appears with one rename when all of them are written,
    and readers follow the latest list.  Versions that this run wrote and that no list of the last
    two micro-batches names are removed.
    """

    def __init__(self, root: str):
        self.root, self.written, self.replaced = root, set(), []

    def has(self, spark: SparkSession, epoch: int) -> bool:
        """Whether a micro-batch has been applied."""
        return epoch in committed_epochs(spark, f"{self.root}/current")

    def _current(self, spark: SparkSession) -> dict[int, str]:
        lists = committed_epochs(spark, f"{self.root}/current")
        rows = spark.read.parquet(f"{self.root}/current/epoch={lists[-1]}").collect() if lists else []
        return {row["part"]: row["folder"] for row in rows}

    def read(self, spark: SparkSession, parts: list[int] | None = None) -> DataFrame | None:
        """The current rows of some parts, or of all; None when there are none."""
        folders = [folder for part, folder in self._current(spark).items() if parts is None or part in parts]
        return spark.read.parquet(*[f"{self.root}/{folder}" for folder in folders]) if folders else None

    def replace(self, rows: DataFrame, column: str, parts: list[int], epoch: int) -> None:
        """Makes ``rows`` the current version of ``parts``, which ``column`` tells apart."""
        spark, before = rows.sparkSession, self._current(rows.sparkSession)
        data = f"data/epoch={epoch}"
        rows.withColumn("_part", F.col(column)).write.mode("overwrite").partitionBy("_part").parquet(f"{self.root}/{data}")
        now = before | {part: f"{data}/_part={part}" for part in parts}
        listed = f"{self.root}/listed-{uuid.uuid4().hex}"
        spark.createDataFrame(list(now.items()), "part bigint, folder string").coalesce(1).write.parquet(listed)
        make_folder(spark, f"{self.root}/current")
        publish_as(spark, listed, f"{self.root}/current/epoch={epoch}")
        # Readers may still use the list before this one, so its versions go one micro-batch later.
        fs, _ = _fs(spark, self.root)
        for folder in self.replaced:
            fs.delete(_fs(spark, f"{self.root}/{folder}")[1], True)
        self.written.update(now[part] for part in parts)
        self.replaced = [before[part] for part in parts if before.get(part) in self.written]


class ArchivedTable:
    """A table whose old rows move to an archive.

    ``live/epoch=N`` holds the live table after move N, and ``archive/epoch=N/day=D`` the rows that move N took out of it.
    A move first writes its part of the archive, then makes the new live table appear with one rename.  Readers
    take the latest live table and the archive up to its number, so a move that was stopped halfway does not count, and
    the next one overwrites it.  Every row is in exactly one place at any time.
    """

    def __init__(self, spark: SparkSession, root: str, schema: StructType):
        self.spark, self.root, self.schema = spark, root, schema

    def _last(self) -> int:
        return max(committed_epochs(self.spark, f"{self.root}/live"), default=0)

    def live(self) -> DataFrame:
        last = self._last()
        return self.spark.read.schema(self.schema).parquet(f"{self.root}/live/epoch={last}") if last else self.spark.createDataFrame([], self.schema)

    def archived(self) -> DataFrame:
        last = self._last()
        if last == 0:
            return self.spark.createDataFrame([], self.schema)
        with_parts = StructType([*self.schema, StructField("epoch", LongType()), StructField("day", DateType())])
        return self.spark.read.schema(with_parts).parquet(f"{self.root}/archive").where(F.col("epoch") <= last).drop("epoch", "day")

    def with_new(self, landed: DataFrame) -> DataFrame:
        """The live rows and those landed rows whose ``id`` is neither in the live table nor in the archive."""
        if self._last() == 0:
            return landed
        known = self.live().select("id").union(self.archived().select("id")).distinct().withColumnRenamed("id", "known_id")
        return self.live().unionByName(landed.join(known, F.col("id").eqNullSafe(F.col("known_id")), "left_anti"))

    def move(self, rows: DataFrame, day: Column, old: Column) -> None:
        """Makes ``rows`` the live table, without those that are ``old``, which go to the archive by their ``day``.
        With neither new nor old rows, nothing is written."""
        if self._last() and rows.where(old).isEmpty() and rows.count() == self.live().count():
            return
        number, staging = self._last() + 1, f"{self.root}/staging-{uuid.uuid4().hex}"
        rows.where(old).withColumn("day", day).write.mode("overwrite").partitionBy("day").parquet(f"{self.root}/archive/epoch={number}")
        rows.where(~old).write.parquet(staging)
        make_folder(self.spark, f"{self.root}/live")
        publish_as(self.spark, staging, f"{self.root}/live/epoch={number}")


def publish_version(df: DataFrame, table_root: str) -> str:
    """Write ``df`` as a new version of the table at ``table_root`` and make it
    current atomically.  Returns the version folder."""
    spark = df.sparkSession
    token = _dt.datetime.now(_dt.timezone.utc).strftime("%Y%m%dT%H%M%S%f") + "-" + uuid.uuid4().hex[:8]
    staging = f"{table_root}/_staging-{token}"
    final = f"{table_root}/{_VERSION_PREFIX}{token}"
    df.write.mode("errorifexists").parquet(staging)
    publish_as(spark, staging, final)
    return final


def current_version(spark: SparkSession, table_root: str) -> str | None:
    versions = [n for n in list_children(spark, table_root) if n.startswith(_VERSION_PREFIX)]
    return f"{table_root}/{versions[-1]}" if versions else None


def read_current(spark: SparkSession, table_root: str) -> DataFrame:
    path = current_version(spark, table_root)
    if path is None:
        raise FileNotFoundError(f"no published version under {table_root}")
    return spark.read.parquet(path)


def broadcast_if_small(df: DataFrame, max_rows: int, cached: list[DataFrame] | None = None) -> DataFrame:
    """Mark ``df`` for broadcast only after checking it has at most ``max_rows``
    rows; a larger side is joined by shuffle instead.  ``df`` is cached so the
    count and the join read it once; pass ``cached`` to collect it for
    ``release`` once the work that reads it is done."""
    df = df.cache()
    if cached is not None:
        cached.append(df)
    return F.broadcast(df) if df.count() <= max_rows else df


def release(cached: list[DataFrame]) -> None:
    """Unpersist DataFrames collected by ``broadcast_if_small`` and friends."""
    while cached:
        cached.pop().unpersist()
