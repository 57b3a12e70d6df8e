"""Removal of long byte strings that occur more than once in a corpus.

The method is prefix doubling over text positions: the name of the 2h bytes at a position
is made from the names of the h bytes there and h bytes further on, and positions whose
name is unique drop out.  Sorting every byte position of a corpus would move many times
its size, so Spark sorts in three passes over ever fewer positions:

1. Every 200-byte window picks its smallest 32-byte string as anchor, so equal windows pick
   equal anchors.  Neighbouring windows with one anchor form a block, one row each.  Blocks
   whose anchor string is unique are done: none of their windows repeats.  Blocks found
   whole elsewhere are done too: all of their windows repeat.
2. What is left is cut into cells of up to 16 windows, which are sorted likewise.
3. The windows of the cells that are still open are sorted one by one.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickwise.llm.common import join_counted, settle

#: Bytes of a string that counts as repeated, and of the strings that serve as anchors.
LENGTH = 200
ANCHOR = 32

#: Windows in a cell of the second pass.
CELL = 16

#: Bytes named together; longer texts are cut into pieces that overlap by a window.
PIECE = 1 << 20

PLACE = np.uint64((1 << 24) - 1)
FACTOR = np.uint64(0x9E3779B97F4A7C15)
SPREAD = np.uint64(0xBF58476D1CE4E5B9)

#: Added to every byte for a second, independent family of names.
SECOND_FAMILY = np.uint64(1 << 32)

REPEATED, OPEN = 1, 2

#: What tells texts apart: the id (-1 for none) and a hash of the text.
KEY = ["id_key", "text_hash"]

FOUND = "core long, block long, id_key long, text_hash long, place long"


def pair_names(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """A 64-bit name for each pair of names."""
    names = first * FACTOR
    names += second
    names ^= names >> np.uint64(29)
    names *= SPREAD
    names ^= names >> np.uint64(32)
    return names


def double(names: np.ndarray, length: int, wanted: int) -> np.ndarray:
    """Names of ``wanted`` bytes at each position from those of ``length`` bytes."""
    while length < wanted:
        names = pair_names(names[:-length], names[length:])
        length *= 2
    return names


def range_names(names: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A name for each byte range of 128 to 384 bytes from the names of 128 bytes."""
    size = ends - starts
    middle = starts + np.minimum(size - 128, 128)
    return pair_names(pair_names(names[starts], names[middle]), names[ends - 128] + size.astype(np.uint64))


def smallest(values: np.ndarray, width: int) -> np.ndarray:
    """The smallest value in every run of ``width`` neighbours."""
    least, reach = values, 1
    while 2 * reach <= width:
        least = np.minimum(least[:-reach], least[reach:])
        reach *= 2
    n = len(values) - width + 1
    return np.minimum(least[:n], least[width - reach : width - reach + n])


def pack(starts: np.ndarray, counts: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """A run of windows in one integer: where it starts, how many windows it has, and how far
    its anchor lies from the start.  The two lowest bits are free for the verdict."""
    return (starts << 18) | (counts << 10) | (offsets << 2)


def unpack(places: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    return places >> 18, (places >> 10) & 255, (places >> 2) & 255


def gathered(texts: list[bytes]) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """Texts put together in arrays of about ``PIECE`` bytes: the bytes, and for each text or
    piece its row, where it begins in the array and where in its text."""
    parts, held = [], 0
    for row, text in enumerate(texts):
        for begin in range(0, len(text) - LENGTH + 1, PIECE):
            parts.append((row, begin, text[begin : begin + PIECE + LENGTH - 1]))
            held += len(parts[-1][2])
            if held >= PIECE:
                yield _joined(parts)
                parts, held = [], 0
    if parts:
        yield _joined(parts)


def _joined(parts):
    data = np.frombuffer(b"".join(text for _, _, text in parts), np.uint8).astype(np.uint64) + np.uint64(1)
    at = np.cumsum([0, *(len(text) for _, _, text in parts)])
    return data, np.array([row for row, _, _ in parts]), at, np.array([begin for _, begin, _ in parts])


def blocks(data, row, at, begin):
    """First pass: the runs of windows of one anchor."""
    grams = double(data, 1, ANCHOR)
    anchors = smallest((grams & ~PLACE) | np.arange(len(grams), dtype=np.uint64), LENGTH - ANCHOR + 1) & PLACE
    whole = np.ones(len(anchors), bool)
    for end in at[1:-1].tolist():
        whole[end - LENGTH + 1 : end] = False
    windows = np.flatnonzero(whole)
    anchor = anchors[windows].astype(np.int64)
    new = np.ones(len(windows), bool)
    new[1:] = (anchor[1:] != anchor[:-1]) | (windows[1:] != windows[:-1] + 1)
    first = np.flatnonzero(new)
    start, anchor = windows[first], anchor[first]
    count = np.diff(np.append(first, len(windows)))
    names = range_names(double(grams, ANCHOR, 128), start, start + count - 1 + LENGTH)
    part = np.searchsorted(at, start, "right") - 1
    offset = anchor - start
    return grams[anchor], pair_names(names, offset.astype(np.uint64)), row[part], pack(start - at[part] + begin[part], count, offset)


def cells(data, start, count, offset):
    """Second pass: each open block's windows by their distance from the anchor, in cells.

    The core of a cell is what all windows of a full cell have in common, so equal windows
    always lie in cells with equal cores."""
    names = double(data, 1, 128)
    nearest, furthest = (offset - count + 1) // CELL, offset // CELL
    each = furthest - nearest + 1
    block = np.repeat(np.arange(len(start)), each)
    cell = np.arange(each.sum()) - np.repeat(np.cumsum(each) - each, each) + nearest[block]
    anchor = (start + offset)[block]
    last = np.minimum(anchor - cell * CELL, (start + count - 1)[block])
    first = np.maximum(anchor - cell * CELL - CELL + 1, start[block])
    core = range_names(names, anchor - cell * CELL, anchor - cell * CELL - CELL + 1 + LENGTH)
    whole = pair_names(range_names(names, first, last + LENGTH), (anchor - first).astype(np.uint64))
    return core, whole, block, first, last - first + 1


def windows(data, start, count, offset):
    """Third pass: the windows of each open cell one by one, each with two independent names."""
    block = np.repeat(np.arange(len(start)), count)
    first = start[block] + np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count)
    core, whole = (range_names(double(data + family, 1, 128), first, first + LENGTH) for family in (np.uint64(0), SECOND_FAMILY))
    return core, whole, block, first, np.ones_like(first)


def _found(texts: pd.DataFrame, parts: list[tuple]) -> pd.DataFrame:
    core, block, row, place = (np.concatenate([part[i] for part in parts]) if parts else np.zeros(0, np.int64) for i in range(4))
    keys = {name: texts[name].to_numpy()[row] for name in KEY}
    return pd.DataFrame({"core": core.view(np.int64), "block": block.view(np.int64), **keys, "place": place})


def first_pass(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        yield _found(batch, [blocks(*part) for part in gathered(batch["text"].tolist())])


def next_pass(cut: Callable) -> Callable:
    """Names what ``cut`` makes of the open places of each text."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            parts, opened = [], batch["open"].tolist()
            for data, row, at, begin in gathered(batch["text"].tolist()):
                places = [opened[r] for r in row]
                part = np.repeat(np.arange(len(row)), [len(p) for p in places])
                start, count, offset = unpack(np.concatenate(places).astype(np.int64))
                own = (start >= begin[part]) & (start < begin[part] + PIECE) & (start + count - 1 + LENGTH - begin[part] <= np.diff(at)[part])
                part, start, count, offset = part[own], start[own], count[own], offset[own]
                if len(part):
                    shift = at[part] - begin[part]
                    core, block, of, first, n = cut(data, start + shift, count, offset)
                    parts.append((core, block, row[part[of]], pack(first - shift[of], n, np.zeros_like(n))))
            yield _found(batch, parts)

    return run


def judged(found: DataFrame) -> DataFrame:
    """Per text, the places whose core is found again, with the verdict in the two lowest bits.

    ``REPEATED`` is set where the whole block is found again.  ``OPEN`` is set where the next pass
    has to look closer: at blocks found nowhere else as a whole, and at one of each
    group of equal blocks with the same core, which may share some of their windows.
    """
    same_core = Window.partitionBy("core")
    by_block = same_core.orderBy("block")
    before, after = F.lag("block").over(by_block), F.lead("block").over(by_block)
    block = F.col("block")
    first = ~before.eqNullSafe(block)
    return settle(
        found.select("core", *KEY, "place", first.alias("first"), (first & ~after.eqNullSafe(block)).alias("alone"), (before.isNotNull() | after.isNotNull()).alias("shared"))
        .withColumn("some_alone", F.max("alone").over(same_core))
        .filter("shared")
        .select(*KEY, (F.col("place") + F.when(F.col("alone"), 0).otherwise(REPEATED) + F.when(F.col("first") & F.col("some_alone"), OPEN).otherwise(0)).alias("place"))
        .groupBy(*KEY)
        .agg(F.collect_list("place").alias("places"))
    )


def marked(done: DataFrame, verdict: int, name: str) -> DataFrame:
    """The places of each text that have a verdict."""
    own = F.filter("places", lambda place: place.bitwiseAND(F.lit(verdict)) != 0)
    return done.select(*KEY, own.alias(name)).filter(F.size(name) > 0)


def united(lists: pd.Series) -> pd.Series:
    """Byte spans (start, end, start, end, ...) covered by the windows at the given places."""
    out = []
    for places in lists:
        start, count, _ = unpack(np.sort(np.asarray(places, np.int64)))
        end = np.maximum.accumulate(start + count - 1 + LENGTH) if len(start) else start
        new = np.ones(len(start), bool)
        new[1:] = start[1:] > end[:-1]
        out.append(np.stack([start[new], end[np.append(np.flatnonzero(new)[1:] - 1, len(end) - 1)]], 1).ravel() if len(start) else start)
    return pd.Series(out)


def keyed(docs: DataFrame) -> DataFrame:
    """``doc_id``, the columns of ``KEY`` and ``text`` as bytes."""
    doc_id, text = F.col("doc_id").cast("long"), F.col("text").cast("binary")
    return docs.select(doc_id.alias("doc_id"), F.coalesce(doc_id, F.lit(-1)).alias("id_key"), F.xxhash64(text).alias("text_hash"), text.alias("text"))


def repeated_spans(docs: DataFrame) -> DataFrame:
    """The byte spans of each text that are covered by strings of 200 bytes which also start
    somewhere else in the corpus, the same text included.

    Takes rows of ``keyed`` and returns the columns of ``KEY`` and ``spans``, an array of start, end, start, end and
    so on, for the texts that have any.  Strings never cross texts, and every row is a text of its
    own, also where rows share an id or have none.
    """
    texts = docs.select(*KEY, "text").filter(f"octet_length(text) >= {LENGTH}")
    passes = [judged(texts.mapInPandas(first_pass, FOUND))]
    for cut in (cells, windows):
        left = marked(passes[-1], OPEN, "open")
        passes.append(judged(join_counted(texts, left, KEY, "inner", F.size("open")).mapInPandas(next_pass(cut), FOUND)))
    unite = F.pandas_udf(united, "array<long>")
    spans = None
    for done in passes:
        own = marked(done, REPEATED, "places")
        spans = own if spans is None else spans.union(own)
    return settle(
        spans.groupBy(*KEY).agg(F.flatten(F.collect_list("places")).alias("places")).select(*KEY, unite("places").alias("spans"))
    )


def cut_out(text: bytes, spans: np.ndarray | None) -> tuple[bytes, int]:
    """The text without its spans, and how many spans lay in it."""
    kept, at, n = [], 0, 0
    for start, end in np.asarray(() if spans is None else spans, np.int64).reshape(-1, 2).tolist():
        if start < len(text):
            kept.append(text[at:start])
            at, n = end, n + 1
    return b"".join([*kept, text[at:]]), n


def without_repeats(docs: DataFrame) -> DataFrame:
    """Removes every repeated span from every text.

    Returns ``doc_id``, ``n_bytes``, ``n_removed``, ``n_spans`` and ``kept_sha256`` of the bytes left, one
    row for each row of ``docs``.  A null text counts as empty.
    """

    def measure(texts: pd.Series, spans: pd.Series) -> pd.DataFrame:
        rows = []
        for text, own in zip(texts, spans, strict=True):
            text = text or b""
            kept, n = cut_out(text, own)
            rows.append((len(text), len(text) - len(kept), n, hashlib.sha256(kept).hexdigest()))
        return pd.DataFrame(rows, columns=["n_bytes", "n_removed", "n_spans", "kept_sha256"])

    texts = keyed(docs)
    spans = repeated_spans(texts)
    cut = F.pandas_udf(measure, "n_bytes long, n_removed long, n_spans long, kept_sha256 string")
    joined = join_counted(texts, spans, KEY, "left", F.size("spans"))
    return joined.select("doc_id", cut("text", "spans").alias("cut")).select("doc_id", "cut.*")
