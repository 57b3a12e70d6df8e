"""Token totals for any context limit from one exact histogram of document lengths.

Documents are counted by encoded length, so all later questions read one row per distinct
length.  Sums over all longer documents then give totals, quantiles and the tokens left
after truncation for every limit.
"""

from __future__ import annotations

from uuid import uuid4

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tickwise.llm.bpe import SPLIT, read_ranks
from tickwise.llm.common import once_per_worker, settle

#: Lengths whose running sums one task computes.
BLOCK = 4096


def token_counter(spark: SparkSession, ranks_path: str):
    """A function from a text column to its number of tokens; null counts as empty."""
    shared, version = spark.sparkContext.broadcast(read_ranks(ranks_path)), uuid4().hex

    def encoding():
        import tiktoken

        return tiktoken.Encoding("counter", pat_str=SPLIT, mergeable_ranks=shared.value, special_tokens={})

    @F.pandas_udf("long")
    def count(texts: pd.Series) -> pd.Series:
        encode = once_per_worker("token counter", version, encoding).encode_ordinary
        return pd.Series([len(encode(text)) if text else 0 for text in texts], dtype="int64")

    return count


def length_histogram(lengths: DataFrame) -> DataFrame:
    """``n_tokens`` and ``n_docs``, from one ``n_tokens`` per document."""
    return lengths.groupBy("n_tokens").agg(F.count("*").alias("n_docs"))


def context_limits(histogram: DataFrame) -> DataFrame:
    """What each length in the histogram means as a context limit.

    For each ``n_tokens``: ``n_docs`` of just that length; ``docs_over`` and ``tokens_over``, the number and
    all tokens of longer documents; ``truncated_tokens``, the total when every document is cut to the
    limit; and ``quantile``, the share of documents that fit whole.  An empty histogram gives
    no rows.
    """
    sizes = histogram.withColumns({"block": F.floor(F.col("n_tokens") / BLOCK), "tokens": F.col("n_tokens") * F.col("n_docs")})
    blocks = sizes.groupBy("block").agg(F.sum("n_docs").alias("block_docs"), F.sum("tokens").alias("block_tokens"))
    # One row per 4,096 tokens of the longest document.
    later = Window.orderBy(F.desc("block")).rowsBetween(Window.unboundedPreceding, -1)
    whole = Window.partitionBy(F.lit(0))
    after = blocks.select(
        "block",
        F.coalesce(F.sum("block_docs").over(later), F.lit(0)).alias("docs_after"),
        F.coalesce(F.sum("block_tokens").over(later), F.lit(0)).alias("tokens_after"),
        F.sum("block_docs").over(whole).alias("all_docs"),
        F.sum("block_tokens").over(whole).alias("all_tokens"),
    )
    longer = Window.partitionBy("block").orderBy(F.desc("n_tokens")).rowsBetween(Window.unboundedPreceding, -1)
    over: dict[str, Column] = {
        "docs_over": F.coalesce(F.sum("n_docs").over(longer), F.lit(0)) + F.col("docs_after"),
        "tokens_over": F.coalesce(F.sum("tokens").over(longer), F.lit(0)) + F.col("tokens_after"),
    }
    return sizes.join(after, "block").withColumns(over).select(
        "n_tokens",
        "n_docs",
        "docs_over",
        "tokens_over",
        (F.col("all_tokens") - F.col("tokens_over") + F.col("n_tokens") * F.col("docs_over")).alias("truncated_tokens"),
        (1 - F.col("docs_over") / F.col("all_docs")).alias("quantile"),
    )


def token_report(docs: DataFrame, ranks_path: str) -> DataFrame:
    """The histogram of encoded lengths of every whole text, with the sums for each limit.

    The histogram is settled, because the limits read it twice and each reading would encode
    all texts."""
    count = token_counter(docs.sparkSession, ranks_path)
    return context_limits(settle(length_histogram(docs.select(count("text").alias("n_tokens")))))
