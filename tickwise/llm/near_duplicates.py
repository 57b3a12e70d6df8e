"""Near-duplicate documents by min-max hashing.

A document is the set of its five-word shingles.  Every hash function gives two
signature values, the smallest and the largest hash over the set, so a signature costs
half as many hash evaluations as one of minima alone.  Documents that agree on a whole
band of values become candidates, and candidates are compared on their full sets.

Documents with equal sets form a class and take part once.  Within a band's bucket all
members are compared with the smallest one, then with the most central ones.  What that
leaves in different components is compared across the components in blocks, so a group of
copies is never expanded into all its pairs, and no candidate is left out.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickwise.llm.common import components, free_name, join_counted, settle, slices

SHINGLE_WORDS = 5
SIMILAR_PERCENT = 75

#: With 36 bands of 5 values, two sets of similarity 0.75 share no band once in 17,000 times.
BANDS = 36
BAND_VALUES = 5

#: Members compared with one document in the same task.
MEMBERS_PER_TASK = 500

#: Documents that are compared with each other, or with as many others, in the same task.
BLOCK = 500

#: Integers that hold four bits of each signature value.  Two sets of similarity 0.75 agree in
#: 138 of 180 places on average, and in fewer than 109 once in three million times.
SKETCH = -(-BANDS * BAND_VALUES // 16)
LEAST_AGREEMENT = 109

#: Times that members still apart are compared with a central one before they are compared
#: with each other.
CENTRAL_ROUNDS = 2

TEXT_AT_A_TIME = 1_000_000

_random = np.random.default_rng(20_240_229)
_odd = lambda *shape: _random.integers(0, 2**63, shape, np.uint64) * np.uint64(2) + np.uint64(1)
BYTE_VALUES, STEP = _odd(256), _odd(1)[0]
WORD_FACTORS = _odd(SHINGLE_WORDS)
HASH_FACTORS, HASH_OFFSETS = _odd(BANDS * BAND_VALUES // 2), _odd(BANDS * BAND_VALUES // 2)
BAND_FACTORS = _odd(BAND_VALUES)
SPACES = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])


def mix(values: np.ndarray) -> np.ndarray:
    """Spreads every bit of 64-bit values over all others."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def powers(base: np.uint64, n: int) -> np.ndarray:
    return np.concatenate([np.ones(1, np.uint64), np.full(n, base, np.uint64)]).cumprod()


def shingle_sets(texts: list[bytes | None]) -> list[np.ndarray]:
    """The distinct shingle hashes of each text, sorted.

    A-Z count as a-z, and words are runs of characters other than ASCII white space.  A text
    with fewer than five words is one shingle; one without words has none.
    """
    texts = [(text or b"").lower() for text in texts]
    data = np.frombuffer(b"\n".join([*texts, b""]) or b"\n", np.uint8)
    inside = np.concatenate([[False], ~SPACES[data], [False]])
    edges = np.flatnonzero(inside[1:] != inside[:-1])
    starts, ends = edges[::2], edges[1::2]
    inverse = pow(int(STEP), -1, 2**64)
    totals = np.concatenate([np.zeros(1, np.uint64), (BYTE_VALUES[data] * powers(STEP, len(data))[:-1]).cumsum(dtype=np.uint64)])
    words = mix((totals[ends] - totals[starts]) * powers(np.uint64(inverse), len(data))[starts])
    bounds = np.searchsorted(starts, np.cumsum([0, *(len(text) + 1 for text in texts)]))
    last = max(len(words) - SHINGLE_WORDS + 1, 0)
    joined = np.zeros(last, np.uint64)
    for i, factor in enumerate(WORD_FACTORS):
        joined += words[i : i + last] * factor
    joined = mix(joined)
    sets = []
    for start, end in zip(bounds[:-1].tolist(), bounds[1:].tolist(), strict=True):
        if end - start >= SHINGLE_WORDS:
            sets.append(np.unique(joined[start : end - SHINGLE_WORDS + 1]))
        elif end > start:
            sets.append(mix((words[start:end] * WORD_FACTORS[: end - start]).sum(keepdims=True, dtype=np.uint64) + np.uint64(end - start)))
        else:
            sets.append(np.zeros(0, np.uint64))
    return sets


def band_hashes(sets: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """One row of band hashes, and one of four bits of each signature value, for each
    non-empty set."""
    values, starts = np.concatenate(sets), np.cumsum([0, *map(len, sets[:-1])])
    signature = np.empty((2 * len(HASH_FACTORS), len(sets)), np.uint64)
    for i, (factor, offset) in enumerate(zip(HASH_FACTORS, HASH_OFFSETS, strict=True)):
        hashed = values * factor + offset
        signature[i] = np.minimum.reduceat(hashed, starts)
        signature[len(HASH_FACTORS) + i] = np.maximum.reduceat(hashed, starts)
    bands = signature.reshape(BANDS, BAND_VALUES, len(sets))
    joined = (bands * BAND_FACTORS[None, :, None]).sum(axis=1, dtype=np.uint64)
    few = np.zeros((16 * SKETCH, len(sets)), np.uint64)
    few[: len(signature)] = mix(signature) & np.uint64(15)
    sketch = (few.reshape(SKETCH, 16, -1) << (4 * np.arange(16, dtype=np.uint64))[None, :, None]).sum(axis=1, dtype=np.uint64)
    bands = mix(joined + np.arange(BANDS, dtype=np.uint64)[:, None])
    return np.ascontiguousarray(bands.T).view(np.int64), np.ascontiguousarray(sketch.T).view(np.int64)


def sign(texts: pd.Series) -> pd.DataFrame:
    rows = []
    for part in slices(texts.tolist(), TEXT_AT_A_TIME):
        sets = shingle_sets(part)
        full = [one for one in sets if len(one)]
        signatures = zip(*band_hashes(full), strict=True) if full else iter(())
        rows += [
            (len(one), hashlib.blake2b(one.tobytes(), digest_size=16).digest(), *next(signatures)) if len(one) else (0, None, None, None)
            for one in sets
        ]
    return pd.DataFrame(rows, columns=["n_shingles", "shingles_hash", "bands", "sketch"])


def _compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Reads each hub's text before those of its members and gives the members similar to it."""
    hub, own = None, None
    for batch in batches:
        found = []
        sets = [one for part in slices(batch["text"].tolist(), TEXT_AT_A_TIME) for one in shingle_sets(part)]
        for a, b, values in zip(batch["hub"], batch["doc_id"], sets, strict=True):
            if a == b:
                hub, own = a, values
            elif a == hub:
                common = len(np.intersect1d(own, values, assume_unique=True))
                if 100 * common >= SIMILAR_PERCENT * (len(own) + len(values) - common):
                    found.append((a, b))
        yield pd.DataFrame(found, columns=["a", "b"])


def similar(pairs: DataFrame, docs: DataFrame) -> DataFrame:
    """The settled pairs (``hub``, ``doc_id``) whose texts in ``docs`` have similar sets, as
    (``a``, ``b``).  Members of a hub with many are dealt out over several tasks."""
    parts = pairs.groupBy("hub").agg(F.ceil(F.count("*") / MEMBERS_PER_TASK).alias("parts"))
    members = pairs.join(parts, "hub").select("doc_id", "hub", F.pmod(F.xxhash64("doc_id"), "parts").alias("part"))
    hubs = parts.select(F.col("hub").alias("doc_id"), "hub", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("part"))
    wanted = settle(members.union(hubs))
    texts = docs.select("doc_id", F.col("text").cast("binary").alias("text"))
    return (
        join_counted(texts, wanted, ["doc_id"], "inner")
        .repartition("hub", "part")
        .sortWithinPartitions("hub", "part", F.col("doc_id") != F.col("hub"))
        .select("hub", "doc_id", "text")
        .mapInPandas(_compare, "a long, b long")
    )


def may_be_similar(one: str, other: str) -> Column:
    """Whether two sets of these sizes can reach the similarity at all."""
    return 100 * F.least(one, other) >= SIMILAR_PERCENT * F.greatest(one, other)


def mixed_buckets(shared: DataFrame, found: DataFrame) -> DataFrame:
    """The rows of buckets whose members are in different components, with ``component`` and the
    bucket's largest one, ``main``."""
    placed = shared.join(found.withColumnRenamed("node", "doc_id"), "doc_id", "left").select(
        "bucket", "doc_id", "n_shingles", F.coalesce("component", "doc_id").alias("component")
    )
    sizes = placed.groupBy("bucket", "component").agg(F.count("*").alias("n"))
    mixed = sizes.groupBy("bucket").agg(F.max_by("component", "n").alias("main"), F.count("*").alias("n"), F.sum("n").alias("members"))
    return settle(placed.join(mixed.filter("n > 1").drop("n"), "bucket"))


def central_members(mixed: DataFrame) -> DataFrame:
    """For each bucket the member that meets most others in all its buckets.  Copies of one text
    with changes of their own are more like that text than like each other."""
    scores = mixed.groupBy("doc_id").agg(F.sum("members").alias("score"))
    best = mixed.join(scores, "doc_id").groupBy("bucket").agg(F.max(F.struct("score", "doc_id", "component", "n_shingles")).alias("x"))
    return best.select("bucket", F.col("x.doc_id").alias("hub"), F.col("x.component").alias("hub_component"), F.col("x.n_shingles").alias("hub_shingles"))


def _likely(one: np.ndarray, other: np.ndarray) -> np.ndarray:
    """Which sketches of ``one`` and ``other`` agree in enough places."""
    agree = np.full((len(one), len(other)), BANDS * BAND_VALUES)
    for i in range(SKETCH):
        differ = one[:, i, None] ^ other[None, :, i]
        differ |= differ >> np.uint64(2)
        differ |= differ >> np.uint64(1)
        agree -= np.bitwise_count(differ & np.uint64(0x1111111111111111))
    return agree >= LEAST_AGREEMENT


def _compare_blocks(rows: pd.DataFrame) -> pd.DataFrame:
    """Links between components within two blocks of a family, or one; one link for each two components."""
    second = rows["second"].to_numpy()
    left = np.flatnonzero(~second)
    right = np.flatnonzero(second) if second.any() else left
    component, sizes = rows["component"].to_numpy(), rows["n_shingles"].to_numpy()
    sketch = np.stack(rows["sketch"]).view(np.uint64)
    wanted = component[left][:, None] != component[right]
    wanted &= 100 * np.minimum(sizes[left][:, None], sizes[right]) >= SIMILAR_PERCENT * np.maximum(sizes[left][:, None], sizes[right])
    wanted &= _likely(sketch[left], sketch[right])
    a, b = np.nonzero(np.triu(wanted, 1) if right is left else wanted)
    texts, ids, sets, linked, found = rows["text"].to_numpy(), rows["doc_id"].to_numpy(), {}, set(), []
    for i, j in zip(left[a].tolist(), right[b].tolist(), strict=True):
        ends = (min(component[i], component[j]), max(component[i], component[j]))
        if ends in linked:
            continue
        for k in (i, j):
            if k not in sets:
                sets[k] = shingle_sets([texts[k]])[0]
        common = len(np.intersect1d(sets[i], sets[j], assume_unique=True))
        if 100 * common >= SIMILAR_PERCENT * (len(sets[i]) + len(sets[j]) - common):
            linked.add(ends)
            found.append((ids[i], ids[j]))
    return pd.DataFrame(found, columns=["a", "b"])


def links_across(mixed: DataFrame, signed: DataFrame, docs: DataFrame) -> DataFrame:
    """Links (``a``, ``b``) between the components that meet in the buckets ``mixed``.

    Documents that are connected by buckets form a family.  Each family is cut into blocks, and a
    text goes once to every task that compares its block.
    """
    first = mixed.groupBy("bucket").agg(F.min("doc_id").alias("b"))
    families = components(mixed.join(first, "bucket").select(F.col("doc_id").alias("a"), "b").distinct()).toDF("doc_id", "family")
    members = settle(
        mixed.select("doc_id", "n_shingles", "component").distinct().join(families, "doc_id", "left").withColumn("family", F.coalesce("family", "doc_id"))
        .join(signed.select("doc_id", "sketch").dropDuplicates(["doc_id"]), "doc_id")
    )
    blocks = members.groupBy("family").agg(F.ceil(F.count("*") / BLOCK).cast("int").alias("blocks"))
    own, to = F.pmod(F.xxhash64("doc_id"), "blocks").cast("int"), F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("to")
    dealt = members.join(blocks, "family").select(*members.columns, own.alias("own"), to)
    wanted = settle(dealt.select(*members.columns, F.least("own", "to").alias("one"), F.greatest("own", "to").alias("other"), (F.col("own") > F.col("to")).alias("second")))
    texts = docs.select("doc_id", F.col("text").cast("binary").alias("text"))
    return (
        join_counted(texts, wanted, ["doc_id"], "inner", F.lit(SKETCH))
        .groupBy("family", "one", "other").applyInPandas(_compare_blocks, "a long, b long")
    )


def near_duplicates(docs: DataFrame) -> DataFrame:
    """Groups documents linked, directly or through others, by a similarity of 0.75 or more.

    Returns ``doc_id``, ``n_shingles``, ``component_id`` (the smallest ``doc_id`` in the group) and
    ``kept``, true for that one document.  Documents without words are alone in their
    group.  Rows with one ``doc_id`` count as versions of one document; a row without an id
    links to no other unless its set of shingles is equal.
    """
    signature = F.pandas_udf(sign, "n_shingles long, shingles_hash binary, bands array<long>, sketch array<long>")(F.col("text").cast("binary"))
    signed = settle(docs.select(F.col("doc_id").cast("long").alias("doc_id"), signature.alias("s")).select("doc_id", "s.*"))
    classes = signed.filter("n_shingles > 0").groupBy("shingles_hash").agg(F.min("doc_id").alias("class_id"))
    members = settle(signed.drop("bands", "sketch").join(classes, "shingles_hash", "left").select("doc_id", "n_shingles", "class_id"))
    bucket = Window.partitionBy("bucket")
    shared = settle(
        signed.join(classes.select("shingles_hash", F.col("class_id").alias("doc_id")), ["shingles_hash", "doc_id"], "left_semi")
        .select("doc_id", "n_shingles", F.explode("bands").alias("bucket"))
        .withColumns({"hub": F.min("doc_id").over(bucket), "last": F.max("doc_id").over(bucket)})
        .filter("hub < last")
        .drop("last")
    )
    links = settle(similar(settle(shared.filter("doc_id > hub").select("hub", "doc_id").distinct()), docs))
    found = components(links)

    used = None
    for _ in range(CENTRAL_ROUNDS):
        mixed = mixed_buckets(shared, found)
        if mixed.isEmpty():
            break
        central = central_members(mixed if used is None else mixed.join(used, "doc_id", "left_anti"))
        pairs = settle(mixed.join(central, "bucket").filter((F.col("component") != F.col("hub_component")) & may_be_similar("n_shingles", "hub_shingles")).select("hub", "doc_id").distinct())
        hubs = pairs.select(F.col("hub").alias("doc_id")).distinct()
        used = settle(hubs if used is None else used.union(hubs))
        links = settle(links.union(similar(pairs, docs)))
        found = components(links)
    more = settle(links_across(mixed_buckets(shared, found), signed, docs))
    if not more.isEmpty():
        found = components(links.union(more))
    grouped = members.join(found.withColumnRenamed("node", "class_id"), "class_id", "left")
    component = F.coalesce("component", "class_id", "doc_id")
    return grouped.select("doc_id", "n_shingles", component.alias("component_id"), F.col("doc_id").eqNullSafe(component).alias("kept"))


def keep_first(docs: DataFrame) -> DataFrame:
    """``docs`` with one row of each group of near duplicates, that of the smallest id.

    Rows equal in id and text count once.  A row without an id goes when another row has its text.
    """
    groups = settle(near_duplicates(docs).select("doc_id", "component_id", "kept"))
    dropped = settle(groups.filter("NOT kept AND doc_id IS NOT NULL").select("doc_id").distinct())
    repeated = settle(groups.filter("kept AND doc_id IS NOT NULL").groupBy("doc_id").count().filter("count > 1").select("doc_id"))
    kept = join_counted(docs.filter("doc_id IS NOT NULL"), dropped, ["doc_id"], "left_anti")
    if not repeated.isEmpty():
        kept = join_counted(kept, repeated, ["doc_id"], "left_anti").unionByName(join_counted(kept, repeated, ["doc_id"], "left_semi").dropDuplicates(["doc_id", "text"]))
    if groups.filter("doc_id IS NULL").isEmpty():
        return kept
    text_hash = free_name(docs, "text_hash")
    hashed = docs.withColumn(text_hash, F.sha2(F.coalesce("text", F.lit("")), 256))
    known = settle(hashed.filter("doc_id IS NOT NULL").select(text_hash).distinct())
    alone = join_counted(hashed.filter("doc_id IS NULL").dropDuplicates([text_hash]), known, [text_hash], "left_anti")
    return kept.unionByName(alone.select(docs.columns))
