"""A Merkle manifest of a dataset: one digest that stands for every document.

Each document is a leaf.  The leaves of a language, in the order of their ids, form a tree in
which every run of eight nodes gets one parent, and the languages' roots form a last tree of the
same kind.  A document's proof holds its siblings on the way up.

Proofs are made for many leaves at once: a task that holds a run of leaves lists the nodes that
it can't derive from them, fetches each once, derives the shared inner nodes, and takes every
single proof from these.
"""

from __future__ import annotations

from collections.abc import Iterable
from functools import partial
from hashlib import sha256

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickwise.llm.common import join_counted, numbered, settle

CHILDREN = 8

#: Levels of a tree that one task builds, and the leaves below them.
LEVELS = 4
LEAVES = CHILDREN**LEVELS

#: The tree of the languages' roots; a language's own tree has its name after a ``=``.
TOP = "top"

NODES = "tree string, level int, place long, digest string"


def digest(parts: Iterable[str]) -> str:
    return sha256("".join(parts).encode()).hexdigest()


def leaf_digest(*fields: Column) -> Column:
    """SHA-256 of all fields: ``-`` for null, else the value's length in bytes, a colon and the value."""
    texts = [field.cast("string") for field in fields]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]), 256)


def widths(leaves: int) -> list[int]:
    """The number of nodes on each level of a tree, from the leaves to the root."""
    found = [leaves]
    while found[-1] > 1:
        found.append(-(-found[-1] // CHILDREN))
    return found


def _inner_nodes(leaves: pd.DataFrame, level: int, last: int) -> pd.DataFrame:
    """The nodes above a run of one tree's nodes of ``level``, up to the level ``last``."""
    tree, sizes = leaves["tree"].iloc[0], widths(int(leaves["size"].iloc[0]))
    nodes, rows = dict(sorted(zip(leaves["place"], leaves["digest"], strict=True))), []
    for up in range(level + 1, min(last + 1, len(sizes))):
        runs: dict[int, list[str]] = {}
        for place, own in nodes.items():
            runs.setdefault(place // CHILDREN, []).append(own)
        nodes = {place: digest(run) for place, run in runs.items()}
        rows += [(tree, up, place, own) for place, own in nodes.items()]
    return pd.DataFrame(rows, columns=["tree", "level", "place", "digest"])


def tree_nodes(leaves: DataFrame) -> DataFrame:
    """All nodes of all trees, given their leaves with ``tree``, ``place``, ``size`` and ``digest``."""
    largest = leaves.agg(F.max("size")).first()[0] or 0
    trees = leaves.select("tree", "size").distinct()
    nodes, last = leaves.select("tree", F.lit(0).alias("level"), "place", "digest"), leaves
    for level in range(0, len(widths(largest)) - 1 if largest else 0, LEVELS):
        block = F.floor(F.col("place") / LEAVES).alias("block")
        inner = settle(last.groupBy("tree", block).applyInPandas(partial(_inner_nodes, level=level, last=level + LEVELS), NODES))
        nodes = nodes.union(inner)
        last = inner.filter(F.col("level") == level + LEVELS).join(trees, "tree")
    return settle(nodes)


def _levels(row) -> list[tuple[str, int]]:
    """The trees that a document's way up goes through, with their leaves."""
    return [(row["tree"], int(row["size"])), (TOP, int(row["trees"]))]


def _missing(leaves: pd.DataFrame) -> pd.DataFrame:
    """The fewest nodes that the proofs of some leaves need beside the leaves themselves."""
    rows, held = [], set(leaves["place"].tolist())
    for tree, size in _levels(leaves.iloc[0]):
        for level, width in enumerate(widths(size)[:-1]):
            runs = {place // CHILDREN for place in held}
            rows += [(tree, level, place) for run in runs for place in range(run * CHILDREN, min(run * CHILDREN + CHILDREN, width)) if place not in held]
            held = runs
        held = {int(leaves["tree_place"].iloc[0])}
    found = pd.DataFrame(rows, columns=["tree", "level", "place"])
    return found.assign(own_tree=leaves["tree"].iloc[0], block=leaves["block"].iloc[0])


def _proofs(leaves: pd.DataFrame, fetched: pd.DataFrame) -> pd.DataFrame:
    """Derives the nodes above some leaves and gives each leaf its own proof.

    ``folded_root`` is the root that its copy leads to with the same siblings.
    """
    nodes = {(tree, level, place): own for tree, level, place, own in zip(fetched["tree"], fetched["level"], fetched["place"], fetched["digest"], strict=True)}
    first = leaves.iloc[0]
    held = dict(zip(leaves["place"].tolist(), leaves["leaf"], strict=True))
    steps: list[dict[int, list[str]]] = []
    for tree, size in _levels(first):
        for level, width in enumerate(widths(size)[:-1]):
            runs = {place // CHILDREN for place in held}
            steps.append({
                run: [held[place] if place in held else nodes[tree, level, place] for place in range(run * CHILDREN, min(run * CHILDREN + CHILDREN, width))]
                for run in runs
            })
            held = {run: digest(children) for run, children in steps[-1].items()}
        if tree != TOP:
            subroot = held[0]
            held = {int(first["tree_place"]): subroot}
    root = next(iter(held.values()))
    in_tree = len(widths(int(first["size"]))) - 1

    above: dict[tuple[int, int], str] = {}

    def siblings(step: int, place: int) -> str:
        """The siblings from a node up to the root; nodes of one run share what lies above it."""
        if step == len(steps):
            return ""
        if (step, place) not in above:
            run, own = divmod(place, CHILDREN)
            others = steps[step][run]
            next_place = int(first["tree_place"]) if step + 1 == in_tree else run
            above[step, place] = "".join(others[:own] + others[own + 1 :]) + siblings(step + 1, next_place)
        return above[step, place]

    def folded(leaf: str, place: int) -> str:
        for step, runs in enumerate(steps):
            if step == in_tree:
                place = int(first["tree_place"])
            run, own = divmod(place, CHILDREN)
            leaf, place = digest([*runs[run][:own], leaf, *runs[run][own + 1 :]]), run
        return leaf

    places = leaves["place"].tolist()
    roots = [root if copy == leaf else folded(copy, place) for leaf, copy, place in zip(leaves["leaf"], leaves["copy"], places, strict=True)]
    proofs = [digest([siblings(0, place if in_tree else int(first["tree_place"]))]) for place in places]
    return leaves[["doc_id", "leaf"]].assign(subroot=subroot, root=root, proof_sha256=proofs, folded_root=roots, verified=[found == root for found in roots])


RESULT = "doc_id long, leaf string, subroot string, root string, proof_sha256 string, folded_root string, verified boolean"


def verify(docs: DataFrame, copy_text: Column) -> DataFrame:
    """Builds the manifest of ``docs`` and checks a copy, whose texts are ``copy_text``, against it.

    Returns one row for each row of ``docs``: ``doc_id``, its ``leaf``, the ``subroot`` of its language, the ``root``,
    the digest of its proof, the ``folded_root`` that the copy's leaf leads to with the original siblings,
    and ``verified``, whether that is the root.  Documents without a language have a tree of their own,
    the first.  Rows with one id are ordered by their leaves, so repeated rows change no digest of
    another run; rows without an id come first.  An empty table gives no rows.
    """
    fields = [F.col(name) for name in ("doc_id", "source", "lang", "n_chars")]
    tree = F.coalesce(F.concat(F.lit("="), F.col("lang").cast("string")), F.lit(""))
    leaves = settle(docs.select(
        tree.alias("tree"), F.col("doc_id").cast("long").alias("doc_id"), leaf_digest(*fields, F.col("text")).alias("leaf"), leaf_digest(*fields, copy_text).alias("copy")
    ))
    leaves = settle(numbered(leaves, "tree", ["doc_id", "leaf", "copy"]))
    nodes = tree_nodes(leaves.withColumnRenamed("leaf", "digest").select("tree", "place", "size", "digest"))
    subroots = nodes.join(nodes.groupBy("tree").agg(F.max("level").alias("level")), ["tree", "level"]).select(F.lit(TOP).alias("tree"), F.col("tree").alias("lang_tree"), "digest")
    subroots = settle(numbered(subroots, "tree", ["lang_tree"]))
    nodes = settle(nodes.union(tree_nodes(subroots.select("tree", "place", "size", "digest"))))

    tops = subroots.select(F.col("lang_tree").alias("tree"), F.col("place").alias("tree_place"), F.col("size").alias("trees"))
    leaves = join_counted(leaves, tops, ["tree"], "inner").withColumn("block", F.floor(F.col("place") / LEAVES))
    wanted = leaves.groupBy("tree", "block").applyInPandas(_missing, "tree string, level int, place long, own_tree string, block long")
    fetched = wanted.join(nodes, ["tree", "level", "place"])
    return leaves.groupBy("tree", "block").cogroup(fetched.groupBy("own_tree", "block")).applyInPandas(_proofs, RESULT)
