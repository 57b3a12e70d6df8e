"""Writing micro-batches to a database so that each row arrives once.

A stream repeats a micro-batch that was stopped halfway.  The database therefore keeps a record of
the micro-batches that it holds, and a micro-batch's rows and its entry in the record appear
together or not at all.
"""

from __future__ import annotations

import uuid
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession

from tickwise.sources.storage import list_children, make_folder, path_exists, publish_as


class Database(Protocol):
    def deliver(self, rows: DataFrame, table: str, key: str) -> None:
        """Adds ``rows`` to ``table`` unless it already holds the micro-batch ``key``."""

    def rows(self, spark: SparkSession, table: str) -> DataFrame | None:
        """All rows of ``table``, or None when nothing was ever delivered."""


class FolderDatabase:
    """Tables as folders, for work without a database.

    ``<table>/batch=<key>`` holds a micro-batch.  It is written elsewhere and renamed, and its name is
    the entry in the record.
    """

    def __init__(self, root: str):
        self.root = root

    def deliver(self, rows: DataFrame, table: str, key: str) -> None:
        spark, target = rows.sparkSession, f"{self.root}/{table}/batch={key}"
        if path_exists(spark, target):
            return
        staged = f"{self.root}/_staged/{table}-{uuid.uuid4().hex}"
        rows.write.parquet(staged)
        make_folder(spark, f"{self.root}/{table}")
        publish_as(spark, staged, target)

    def rows(self, spark: SparkSession, table: str) -> DataFrame | None:
        return spark.read.parquet(f"{self.root}/{table}").drop("batch") if list_children(spark, f"{self.root}/{table}") else None


def checkpoint_id(spark: SparkSession, checkpoint: str) -> str:
    """A name for a stream's checkpoint that a new checkpoint in the same folder doesn't get again."""
    folder = f"{checkpoint}/delivery_id"
    if not list_children(spark, folder):
        make_folder(spark, f"{folder}/{uuid.uuid4().hex}")
    return list_children(spark, folder)[0]
