"""The corpus operators applied to whole tables of a folder."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickwise.llm import bpe, decontamination, embedding_duplicates, language, manifest, near_duplicates, personal_data, phrases, quality, repeated_text, token_counts, url_filter
from tickwise.llm.common import lower_ascii, read_table

RANKS = "byte_bpe_multi_50k.tiktoken"


def ranks_path() -> str:
    """The multilingual vocabulary in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], RANKS)


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    return language.identify(read_table(spark, folder, "documents"))


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    return decontamination.leaks(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))


def token_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    return bpe.round_trip(read_table(spark, folder, "documents"), ranks_path())


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    return quality.quality_report(read_table(spark, folder, "documents"))


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    return url_filter.judge_urls(read_table(spark, folder, "pages"))


def context_limits(spark: SparkSession, folder: str) -> DataFrame:
    return token_counts.token_report(read_table(spark, folder, "documents"), ranks_path())


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    return near_duplicates.near_duplicates(read_table(spark, folder, "documents"))


def documents_without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    return repeated_text.without_repeats(read_table(spark, folder, "documents"))


def document_personal_data(spark: SparkSession, folder: str) -> DataFrame:
    return personal_data.personal_data_report(read_table(spark, folder, "documents"))


def near_duplicate_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    return embedding_duplicates.near_duplicates(read_table(spark, folder, "embeddings"))


def top_phrases(spark: SparkSession, folder: str) -> DataFrame:
    return phrases.top_phrases(read_table(spark, folder, "documents"))


def verified_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's proof in the manifest, checked against a copy in which every third text lost its capitals."""
    docs = read_table(spark, folder, "documents")
    chosen = F.crc32(F.col("doc_id").cast("string")) % 3 == 0
    return manifest.verify(docs, F.when(chosen, lower_ascii(F.col("text"))).otherwise(F.col("text")))
