"""Near-duplicate embeddings by spherical k-means cells.

Every vector belongs to the cell of its nearest centre and also visits cells whose border is
near.  Within a cell, blocks of vectors are multiplied with each other, so no task holds more
than two blocks and no pair is written as a row.  Vectors so close to a centre that any two of
them must be similar (a large group of near copies) are only counted.  Equal vectors form a
class and take part once.
"""

from __future__ import annotations

from functools import partial
from math import acos, cos, isqrt

import numpy as np
import pandas as pd
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickwise.llm.common import components, join_counted, settle

SIMILAR = 0.93

#: How far from a cell's border a vector still visits the cell.  Two similar vectors lie at most
#: sqrt(1 - 0.93 ** 2) = 0.37 apart across a border, but in many dimensions hardly ever over 0.1.
MARGIN = 0.1

#: Vectors for each centre that k-means learns from.
SAMPLE_PER_CELL = 50

#: Vectors in one block of a cell.
BLOCK = 1000

ROUNDING = 1e-9


def unit_vectors(vectors: DataFrame) -> DataFrame:
    """``vec_id``, ``vec_label``, ``width``, ``unit`` (length 1, double) and ``hash_a``, ``hash_b`` of every row.

    ``unit`` and the hashes are null where the vector can't link.  Shorter vectors get zeros at the
    end, and ``width`` keeps their length.
    """
    given = vectors.select("vec_id", F.col("label").alias("vec_label"), F.transform("embedding", lambda x: x.cast("double")).alias("v"))
    usable = F.col("vec_id").isNotNull() & F.col("vec_label").isNotNull() & F.forall("v", lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
    # Divided by the largest number first, so that no square overflows.
    largest = given.withColumn("largest", F.when(usable, F.array_max(F.transform("v", F.abs))))
    scaled = largest.withColumn("v", F.when(F.col("largest") > 0, F.transform("v", lambda x: x / F.col("largest"))))
    length = scaled.withColumn("length", F.sqrt(F.aggregate("v", F.lit(0.0), lambda total, x: total + x * x)))
    units = settle(length.select("vec_id", "vec_label", F.when(F.col("length").isNotNull(), F.size("v")).alias("width"), F.transform("v", lambda x: x / F.col("length")).alias("unit")))
    widest = units.agg(F.max("width")).first()[0] or 0
    keys = ("vec_label", "width", "unit")
    hashed = lambda *more: F.when(F.col("width").isNotNull(), F.xxhash64(*more, *keys))
    return units.withColumns({
        "hash_a": hashed(), "hash_b": hashed(F.lit(1)), "unit": F.concat("unit", F.array_repeat(F.lit(0.0), F.lit(widest) - F.col("width"))),
    })


def centres(classes: DataFrame, n: int) -> np.ndarray:
    """About sqrt(n) cell centres of length 1, so that both finding a vector's cell and comparing
    within cells cost n * sqrt(n).  Learned from up to ``SAMPLE_PER_CELL`` vectors for each."""
    cells = isqrt(n - 1) + 1
    one_in = max(n // (SAMPLE_PER_CELL * cells), 1)
    sample = classes.filter(F.pmod("hash_b", F.lit(one_in)) == 0).select(array_to_vector("unit").alias("features"))
    if cells < 2 or sample.isEmpty():
        return np.array([classes.select("unit").first()[0]])
    model = KMeans(k=cells, distanceMeasure="cosine", initMode="random", maxIter=6, seed=7).fit(sample)
    found = np.array(model.clusterCenters())
    return found / np.linalg.norm(found, axis=1)[:, None]


def _place(batches, centres: np.ndarray, margin: float):
    """The cells that each vector belongs to or visits, with its cosine to the centre.

    A pair of vectors with different cells meets once: in the cell of lower number, which the other
    vector visits.
    """
    for batch in batches:
        size = max(4_000_000 // len(centres), 1)
        for at in range(0, len(batch), size):
            part = batch.iloc[at : at + size]
            near = np.stack(part["unit"]) @ centres.T
            own = near.argmax(axis=1)
            apart = np.sqrt(np.maximum(2 - 2 * centres[own] @ centres.T, 0))
            visits = near.max(axis=1)[:, None] - near <= margin * apart + ROUNDING
            visits &= np.arange(len(centres)) <= own[:, None]
            row, cell = np.nonzero(visits)
            placed = part.iloc[row].reset_index(drop=True)
            yield placed.assign(cell=cell.astype(np.int32), visits=cell != own[row], to_centre=near[row, cell])


def _grouped(ids: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The smallest id that each place reaches over the links (``a``, ``b``)."""
    lowest = ids.copy()
    while True:
        before = lowest.copy()
        least = np.minimum(lowest[a], lowest[b])
        np.minimum.at(lowest, a, least)
        np.minimum.at(lowest, b, least)
        if (lowest == before).all():
            return lowest


def _compare(rows: pd.DataFrame, similar: float) -> pd.DataFrame:
    """Counts each vector's links between two blocks, or within one, and names the smallest id that it
    reaches over them.  Two visitors of a cell are compared elsewhere."""
    second = rows["second"].to_numpy()
    left = np.flatnonzero(~second)
    right = np.flatnonzero(second) if second.any() else left
    unit = np.stack(rows["unit"])
    linked = unit[left] @ unit[right].T >= similar
    visits, ids = rows["visits"].to_numpy(), rows["class_id"].to_numpy()
    linked &= ~(visits[left][:, None] & visits[right])
    if right is left:
        linked = np.triu(linked, 1)
    a, b = np.nonzero(linked)
    a, b = left[a], right[b]
    copies = rows["copies"].to_numpy()
    n = np.bincount(a, copies[b], len(rows)) + np.bincount(b, copies[a], len(rows))
    found = rows[["hash_a", "hash_b", "class_id"]].assign(n=n.astype(np.int64), low=_grouped(ids, a, b))
    return found[n > 0]


def _blocks(placed: DataFrame, ring_cosine: float) -> DataFrame:
    """Each vector once for every block that it is compared with: ``cell_key``, ``kind``, ``one`` and ``other``
    name the two blocks, and ``second`` tells which of them is the vector's own."""
    key = ["vec_label", "width", "cell"]
    ring = ~F.col("core") & (F.col("to_centre") >= ring_cosine)
    count = lambda condition: F.ceil(F.count_if(condition) / BLOCK).cast("int")
    sizes = settle(placed.groupBy(*key).agg(count(~F.col("core")).alias("rest_blocks"), count(F.col("core")).alias("core_blocks"), count(ring).alias("ring_blocks")))
    sized = join_counted(placed, sizes, key, "inner")
    within = lambda blocks: F.pmod(F.col("hash_a"), F.col(blocks)).cast("int")
    each = lambda blocks: F.explode(F.sequence(F.lit(0), F.col(blocks) - 1)).alias("to")
    columns = [*key, "hash_a", "hash_b", "class_id", "copies", "unit", "visits"]
    rest = sized.filter("NOT core").select(*columns, within("rest_blocks").alias("own"), each("rest_blocks")).select(
        *columns, F.lit(0).alias("kind"), F.least("own", "to").alias("one"), F.greatest("own", "to").alias("other"), (F.col("own") > F.col("to")).alias("second")
    )
    meets_ring = sized.filter("core_blocks > 0 AND ring_blocks > 0")
    cores = meets_ring.filter("core").select(*columns, F.lit(1).alias("kind"), within("core_blocks").alias("one"), each("ring_blocks")).withColumnRenamed("to", "other")
    rings = meets_ring.filter(ring).select(*columns, F.lit(1).alias("kind"), within("ring_blocks").alias("other"), each("core_blocks")).withColumnRenamed("to", "one")
    return rest.unionByName(cores.withColumn("second", F.lit(False))).unionByName(rings.withColumn("second", F.lit(True)))


def near_duplicates(vectors: DataFrame, similar: float = SIMILAR, margin: float = MARGIN) -> DataFrame:
    """Links vectors of one ``label`` whose cosine is at least ``similar``, and groups what is linked.

    Returns one row for each row of ``vectors``: ``vec_id``, ``n_links`` (other vectors linked directly),
    ``component_id`` (the smallest id reached over links) and ``kept``, true for that one vector.
    No pair below ``similar`` is linked; a ``margin`` of sqrt(1 - similar ** 2) finds every pair above
    it, and the default nearly all for fewer copies.  Vectors without a label, of different lengths, or
    that are null, empty or zero or hold null or non-finite numbers link with nothing.  A row without an id is
    alone, has no component and is kept.  Equal rows count as one vector.  Where an id has several
    vectors, each row counts the links of its own, and all of them belong to one component.
    """
    rows = unit_vectors(vectors)
    hashes = ["hash_a", "hash_b"]
    classes = settle(
        rows.filter("width IS NOT NULL").groupBy(*hashes).agg(
            F.min("vec_id").alias("class_id"), F.count_distinct("vec_id").alias("copies"),
            *[F.any_value(column).alias(column) for column in ("vec_label", "width", "unit")],
        )
    )
    n = classes.count()
    cells = centres(classes, n) if n else np.zeros((1, 1))
    placed_type = classes.schema.simpleString()[len("struct<") : -1].replace(":", " ") + ", cell int, visits boolean, to_centre double"
    half = acos(similar) / 2
    placed = settle(classes.mapInPandas(partial(_place, centres=cells, margin=margin), placed_type).withColumn("core", F.col("to_centre") >= cos(half) + ROUNDING))

    task = ["vec_label", "width", "cell", "kind", "one", "other"]
    compared = settle(
        _blocks(placed, cos(3 * half) - ROUNDING).groupBy(*task)
        .applyInPandas(partial(_compare, similar=similar), "hash_a long, hash_b long, class_id long, n long, low long")
    )
    cell = ["vec_label", "width", "cell"]
    core = placed.filter("core")
    sums = settle(core.groupBy(*cell).agg(F.sum(F.when(~F.col("visits"), F.col("copies")).otherwise(0)).alias("own"), F.sum("copies").alias("everyone"), F.min("class_id").alias("low")))
    counted = join_counted(core, sums, cell, "inner").select(
        *hashes, "class_id", F.when(F.col("visits"), F.col("own")).otherwise(F.col("everyone") - F.col("copies")).alias("n"), "low"
    )
    links = settle(compared.union(counted))

    linked = links.groupBy(*hashes).agg(F.sum("n").alias("n"))
    described = settle(classes.select(*hashes, "class_id", "copies").join(linked, hashes, "left").select(
        *hashes, "class_id", (F.coalesce("n", F.lit(0)) + F.col("copies") - 1).alias("n_links")))
    members = settle(join_counted(rows.select("vec_id", *hashes), described, hashes, "left"))
    copies = members.filter("vec_id > class_id").select(F.col("vec_id").alias("a"), F.col("class_id").alias("b"))
    groups = components(links.select(F.col("class_id").alias("a"), F.col("low").alias("b")).union(copies))
    component = F.coalesce("component", "vec_id")
    return join_counted(members, groups.withColumnRenamed("node", "vec_id"), ["vec_id"], "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"), component.alias("component_id"), F.col("vec_id").eqNullSafe(component).alias("kept")
    )
