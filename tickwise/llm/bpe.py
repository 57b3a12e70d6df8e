"""Byte-level BPE encoding and decoding of whole texts.

A text is cut into pieces by the vocabulary's split pattern.  Each task keeps a
DuckDB connection with the vocabulary's merge table.  A recursive query holds one
row per token position of every piece it has not met yet, joins neighbouring
tokens with the merge table and contracts the pair of lowest rank from the left,
until no piece has a pair to merge.  Decoding joins token ids with the vocabulary
and puts the bytes together with an ordered aggregation.

In one step a piece contracts every non-overlapping occurrence of its lowest-ranked
pair, counted from the left.  In a vocabulary made by merging, a longer token always
ranks after its parts, so this equals contracting one pair at a time and keeps long
runs of one character to a few steps.
"""

from __future__ import annotations

import base64
import hashlib
from collections.abc import Callable
from uuid import uuid4

import numpy as np
import pandas as pd
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickwise.llm.common import once_per_worker, slices

#: Cuts text into contractions, words, numbers, symbols and white space; words, numbers
#: and symbols take one leading space with them.
SPLIT = r"""'(?:[stmd]|re|ve|ll)| ?\p{L}++| ?\p{N}++| ?[^\s\p{L}\p{N}]++|\s+(?!\S)|\s+"""

#: Pieces whose ids a Python worker keeps; beyond it the memory starts afresh.
REMEMBERED_PIECES = 300_000

#: Pieces that one recursive query contracts at a time.
PIECES_PER_QUERY = 15_000

#: Characters that are cut into pieces, or tokens that are decoded, at a time, unless a
#: single text has more.
SLICE = 1_000_000

ENCODE = """
WITH RECURSIVE steps AS (
  SELECT piece, position, token, false AS done FROM positions
  UNION ALL (
    WITH pairs AS MATERIALIZED (
      SELECT s.piece, s.position, s.token, m.merged
      FROM (SELECT piece, position, token,
                   CASE WHEN lead(piece) OVER () = piece THEN lead(token) OVER () END AS following
            FROM steps WHERE NOT done) s
      LEFT JOIN merges m ON m.first = s.token AND m.second = s.following),
    lowest AS (SELECT piece, min(merged) AS rank FROM pairs GROUP BY piece),
    numbered AS (SELECT p.*, rank, row_number() OVER () AS i FROM pairs p JOIN lowest USING (piece)),
    runs AS (
      SELECT *, i - coalesce(max(CASE WHEN merged IS DISTINCT FROM rank OR rank IS NULL THEN i END)
                             OVER (ROWS UNBOUNDED PRECEDING), 0) AS run
      FROM numbered),
    cut AS (SELECT *, lag(run, 1, 0) OVER () % 2 AS absorbed FROM runs)
    SELECT piece, position, CASE WHEN run % 2 = 1 THEN rank ELSE token END, rank IS NULL
    FROM cut WHERE absorbed = 0))
SELECT piece, position, token FROM steps WHERE done ORDER BY piece, position
"""

DECODE = """
SELECT text, string_agg(bytes, '') AS hex
FROM (SELECT t.text, v.bytes FROM tokens t JOIN vocabulary v ON v.token = t.token ORDER BY t.position)
GROUP BY text ORDER BY text
"""


def read_ranks(path: str) -> dict[bytes, int]:
    """The vocabulary of a ``.tiktoken`` file: token bytes in base 64 and their rank."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in (line.split() for line in lines if line.strip())}


class Codec:
    """One worker's DuckDB connection with the merge table, and the pieces it knows."""

    def __init__(self, ranks: dict[bytes, int]):
        import duckdb

        self.known: dict[str, bytes] = {}
        self.split = regex.compile(SPLIT).findall
        self.byte_token = np.array([ranks[bytes([b])] for b in range(256)], np.int32)
        merges = np.array(
            [
                (ranks[token[:cut]], ranks[token[cut:]], rank)
                for token, rank in ranks.items()
                for cut in range(1, len(token))
                if token[:cut] in ranks and token[cut:] in ranks
            ],
            np.int32,
        ).reshape(-1, 3)
        #: One thread keeps rows in the order of their positions, which the query's windows rely on.
        #: A worker shares its executor's memory with others, so DuckDB gets little.
        self.duck = duckdb.connect(config={"threads": 1, "memory_limit": "150MB"})
        self._table("merges", first=merges[:, 0], second=merges[:, 1], merged=merges[:, 2])
        self.ranks, self.can_decode = ranks, False

    def _table(self, name: str, **columns) -> None:
        self.duck.register("incoming", pa.table(columns))
        self.duck.execute(f"CREATE TABLE {name} AS SELECT * FROM incoming")
        self.duck.unregister("incoming")

    def _rows(self, query: str, name: str, **columns) -> dict[str, np.ndarray]:
        self.duck.register(name, pa.table(columns))
        rows = self.duck.sql(query).fetchnumpy()
        self.duck.unregister(name)
        return rows

    def learn(self, pieces: list[str]) -> None:
        """Encodes pieces and remembers their ids as little-endian 32-bit integers."""
        for at in range(0, len(pieces), PIECES_PER_QUERY):
            part = pieces[at : at + PIECES_PER_QUERY]
            raw = [piece.encode() for piece in part]
            sizes = np.fromiter(map(len, raw), np.int64, len(raw))
            rows = self._rows(
                ENCODE,
                "positions",
                piece=np.repeat(np.arange(len(raw), dtype=np.int32), sizes),
                position=np.arange(sizes.sum(), dtype=np.int32),
                token=self.byte_token[np.frombuffer(b"".join(raw), np.uint8)],
            )
            ids = np.asarray(rows["token"]).astype("<u4").tobytes()
            ends = (np.bincount(np.asarray(rows["piece"]), minlength=len(raw)).cumsum() * 4).tolist()
            start = 0
            for piece, end in zip(part, ends, strict=True):
                self.known[piece] = ids[start:end]
                start = end

    def encode(self, texts: list[str]) -> list[bytes]:
        """The ids of each text as little-endian unsigned 32-bit integers."""
        out = []
        for part in slices(texts, SLICE):
            cut = [self.split(text) for text in part]
            if len(self.known) > REMEMBERED_PIECES:
                self.known.clear()
            self.learn([piece for piece in set().union(*cut) if piece not in self.known])
            out += [b"".join(map(self.known.__getitem__, pieces)) for pieces in cut]
        return out

    def decode(self, encoded: list[bytes]) -> list[bytes]:
        """The bytes that each text's ids stand for."""
        if not self.can_decode:
            self._table("vocabulary", token=np.fromiter(self.ranks.values(), np.int32), bytes=[token.hex() for token in self.ranks])
            self.can_decode = True
        out = []
        for part in slices(encoded, 4 * SLICE):
            sizes = np.fromiter(map(len, part), np.int64, len(part)) // 4
            rows = self._rows(
                DECODE,
                "tokens",
                text=np.repeat(np.arange(len(part), dtype=np.int32), sizes),
                position=np.arange(sizes.sum(), dtype=np.int32),
                token=np.frombuffer(b"".join(part), "<u4").astype(np.int32),
            )
            found = dict(zip(rows["text"].tolist(), rows["hex"], strict=True))
            out += [bytes.fromhex(found.get(i, "")) for i in range(len(part))]
        return out


def vocabulary(spark: SparkSession, ranks_path: str) -> Callable[[], Codec]:
    """Sends the vocabulary to the executors; what it returns gives a task its worker's codec."""
    shared, version = spark.sparkContext.broadcast(read_ranks(ranks_path)), uuid4().hex
    return lambda: once_per_worker("byte-level BPE", version, lambda: Codec(shared.value))


def encoder(spark: SparkSession, ranks_path: str) -> Callable[[Column], Column]:
    """A function from a text column to its token ids, as little-endian unsigned 32-bit
    integers in a binary column.  A null text encodes as an empty one."""
    codec = vocabulary(spark, ranks_path)

    @F.pandas_udf("binary")
    def encode(texts: pd.Series) -> pd.Series:
        return pd.Series(codec().encode(texts.fillna("").tolist()))

    return encode


def decoder(spark: SparkSession, ranks_path: str) -> Callable[[Column], Column]:
    """A function from a column of token ids, as ``encoder`` makes them, to the bytes
    they stand for.  Null decodes as no bytes; an id outside the vocabulary adds none."""
    codec = vocabulary(spark, ranks_path)

    @F.pandas_udf("binary")
    def decode(encoded: pd.Series) -> pd.Series:
        return pd.Series(codec().decode([ids if ids is not None else b"" for ids in encoded]))

    return decode


def round_trip(docs: DataFrame, ranks_path: str) -> DataFrame:
    """Encodes every whole text and decodes its ids again.

    Returns ``doc_id``, ``n_tokens``, ``ids_sha256`` (of the ids as little-endian
    unsigned 32-bit integers) and ``decoded_sha256`` (of the decoded bytes), one row for
    each row of ``docs``.  A null text counts as empty.
    """
    codec = vocabulary(docs.sparkSession, ranks_path)
    digest = lambda data: hashlib.sha256(data).hexdigest()

    @F.pandas_udf("n_tokens long, ids_sha256 string, decoded_sha256 string")
    def measure(texts: pd.Series) -> pd.DataFrame:
        own, rows = codec(), []
        for part in slices(texts.fillna("").tolist(), SLICE):
            ids = own.encode(part)
            rows += [(len(i) // 4, digest(i), digest(d)) for i, d in zip(ids, own.decode(ids), strict=True)]
        return pd.DataFrame(rows, columns=["n_tokens", "ids_sha256", "decoded_sha256"])

    return docs.select("doc_id", measure("text").alias("measured")).select("doc_id", "measured.*")
