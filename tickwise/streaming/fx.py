"""The accepted FX rate, maintained as fetch attempts arrive."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming.state import GroupStateTimeout

from tickwise import config
from tickwise.functions import jsontext as J
from tickwise.operators.fx import positive_rate
from tickwise.streaming.common import read_landed, run

_ACCEPTED = T.StructType([
    T.StructField("currency", T.StringType()),
    T.StructField("fetch_id", T.LongType()),
    T.StructField("from_us", T.LongType()),
    T.StructField("rate", T.DoubleType()),
])
# The rate cache: when the held rate was taken and the last attempt seen.
_HELD = T.StructType([
    T.StructField("held_us", T.LongType()),
    T.StructField("last_fetch_id", T.LongType()),
])


def _ttl_fold(ttl_us: int):
    def fold(key, pdfs, state):
        (currency,) = key
        pdf = pd.concat(list(pdfs), ignore_index=True).drop_duplicates("fetch_id").sort_values("fetch_id")
        held, last_id = state.get if state.exists else (None, None)
        if last_id is not None:
            pdf = pdf[pdf["fetch_id"] > last_id]
        out = []
        for fid, at, rate in pdf[["fetch_id", "from_us", "rate"]].itertuples(index=False):
            if pd.isna(rate):
                continue
            if held is None or int(at) > held + ttl_us:
                held = int(at)
                out.append((currency, int(fid), held, float(rate)))
        if len(pdf):
            last_id = int(pdf["fetch_id"].max())
        state.update((held, last_id))
        if out:
            yield pd.DataFrame(out, columns=["currency", "fetch_id", "from_us", "rate"])

    return fold


def fx_rate_timeline_stream(spark: SparkSession, landing_dir: str, out: str, checkpoint: str,
                            ttl_seconds: int = config.FX_TTL_SECONDS, currency: str = config.FX_CURRENCY,
                            max_files_per_trigger: int | None = 1, until_caught_up: bool = True):
    """Accept rates under the TTL rule while fetch attempts stream in, in
    fetch_id (arrival) order.

    State holds one (taken-at, last attempt) pair per currency in the
    checkpoint; each accepted rate is appended to the exactly-once file sink
    ``out/accepted``.  An attempt landed twice is skipped by its fetch_id.
    Returns the accepted timeline with valid_to when ``until_caught_up``.
    """
    docs = read_landed(spark, "fx_documents", landing_dir, max_files_per_trigger)
    body = F.col("body")
    read = docs.select(
        "fetch_id", "requested_at",
        J.parse_once(F.col("status_code").between(200, 299) & J.is_json_object(body)).alias("usable"),
        J.parse_once(F.from_json(body, "rates map<string,string>")["rates"][currency]).alias("text"),
    )
    attempts = read.select(
        F.lit(currency).alias("currency"), "fetch_id",
        F.unix_micros("requested_at").alias("from_us"),
        F.when(F.col("usable"), positive_rate(F.col("text"))).alias("rate"),
    )
    accepted = attempts.groupBy("currency").applyInPandasWithState(
        _ttl_fold(int(ttl_seconds) * 1_000_000), _ACCEPTED, _HELD, "append", GroupStateTimeout.NoTimeout
    )
    writer = accepted.writeStream.format("parquet").option("path", f"{out}/accepted").outputMode("append")
    query = run(writer, checkpoint, until_caught_up)
    if not until_caught_up:
        return query
    return accepted_timeline(spark.read.schema(_ACCEPTED).parquet(f"{out}/accepted"))


def accepted_timeline(accepted: DataFrame) -> DataFrame:
    """fetch_id, valid_from, valid_to (next accepted, in fetch_id order) and rate."""
    order = Window.partitionBy("currency").orderBy("fetch_id")
    return accepted.select(
        "fetch_id",
        F.timestamp_micros("from_us").alias("valid_from"),
        F.timestamp_micros(F.lead("from_us").over(order)).alias("valid_to"),
        "rate",
    )
