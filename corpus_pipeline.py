"""Turns raw documents into clean, tokenised training text in five stages.

Each stage takes the documents that the stage before it kept and decides over all of
them.  ``run`` writes every stage's result as Parquet in the folder that
``spark.checkpoint.dir`` names and reads it again, so a lost executor never repeats a finished stage.

Stages that run Python lower the session's rows in an Arrow batch: texts are long, and Python workers share
what an executor has beside its heap.
"""

from __future__ import annotations

from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickwise.llm import bpe, decontamination, near_duplicates, personal_data, quality
from tickwise.llm.common import checkpoint_dir, free_name, read_table
from tickwise.llm.queries import ranks_path


#: Texts that a Python worker holds at a time.
TEXTS_PER_BATCH = 1000


def small_batches(spark: SparkSession) -> None:
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", str(TEXTS_PER_BATCH))


def keep_good_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops documents that fail the quality rules."""
    small_batches(spark)
    return quality.keep_good(docs)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops near duplicates of a document with a smaller id."""
    small_batches(spark)
    return near_duplicates.keep_first(docs)


def drop_benchmark_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops documents that hold a passage of the benchmark."""
    return decontamination.without_leaks(docs, read_table(spark, sf_dir, "benchmark"))


def mask_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Masks personal data in every text and counts its characters anew."""
    masked = personal_data.mask_personal_data(docs)
    return masked.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def encode_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Adds each text's token ids, as little-endian 32-bit integers, and their number."""
    small_batches(spark)
    ids = free_name(docs, "token_ids")
    encoded = docs.withColumn(ids, bpe.encoder(spark, ranks_path())("text"))
    return encoded.withColumn(free_name(docs, "n_tokens"), (F.octet_length(ids) / 4).cast("long"))


STAGES = [
    ("quality rules", keep_good_texts),
    ("near duplicates", keep_one_of_each_group),
    ("benchmark decontamination", drop_benchmark_passages),
    ("personal data", mask_personal_data),
    ("encoding", encode_texts),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Applies all stages to the documents table of a folder."""
    docs, folder = read_table(spark, sf_dir, "documents"), f"{checkpoint_dir(spark)}/corpus-{uuid4().hex}"
    for n, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{n}")
        docs = spark.read.parquet(f"{folder}/{n}")
    return docs
