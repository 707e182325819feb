"""A Merkle manifest of a data set: one hash for each row, source and the whole.

A row's leaf hash and its place in the order of its source lie in a tree in
which every 16 neighbours become one node.  Trees are cut into aligned
subtrees of up to 4,096 leaves, one row of the manifest each.  The roots of
these are the leaves of the next, smaller table, until one root is left for
each source; the sources' roots make a last tree in the same way.

A subtree is stored in van Emde Boas order: it is split at half its height,
and the upper part and every lower part lie together, each ordered likewise.
The way from a leaf to the root then touches few memory blocks, whatever
their size.  Addresses follow from the number of leaves alone.

Texts are hashed where they are read.  Only hashes and ids are shuffled, and
a source with most of the rows is spread over as many tasks as it has parts.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from functools import lru_cache, reduce
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_type

from ..operators.sizing import broadcast_if_small
from ..session import new_run_folder

FANOUT = 16
# Levels of hashing inside one subtree, and the leaves that it has at most.
STEPS = 3
SUBTREE = FANOUT**STEPS
HEX = 64


def row_hash(columns: Sequence[Column]) -> Column:
    """SHA-256 of values, each as its length in bytes, a colon and itself, or ``-`` for null."""
    texts = [c.cast("string") for c in columns]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-"))
                             for t in texts]), 256)


@lru_cache(maxsize=10_000)
def addresses(leaves: int, levels: int) -> tuple[np.ndarray, ...]:
    """Where the nodes of each level lie, leaves first, in a subtree of so many levels."""
    if levels == 1:
        return (np.arange(leaves),)
    lower = levels - levels // 2
    width = FANOUT**(lower - 1)
    parts = [addresses(min(width, leaves - i), lower) for i in range(0, leaves, width)]
    upper = addresses(-(-len(parts) // FANOUT), levels // 2)
    starts = np.cumsum([sum(map(len, upper)), *[sum(map(len, p)) for p in parts]])
    return (*[np.concatenate([p[i] + at for p, at in zip(parts, starts)]) for i in range(lower)], *upper)


def digest(text: str) -> str:
    return sha256(text.encode()).hexdigest()


def build(leaves: Sequence[str], steps: int) -> str:
    """The nodes over ``leaves`` after so many steps of hashing, in their stored order."""
    where = [w.tolist() for w in addresses(len(leaves), steps + 1)]
    nodes = [""] * sum(map(len, where))
    row = list(leaves)
    for level in where:
        if level is not where[0]:
            row = [digest("".join(row[i:i + FANOUT])) for i in range(0, len(row), FANOUT)]
        for at, node in zip(level, row, strict=True):
            nodes[at] = node
    return "".join(nodes)


def siblings(nodes: str, leaves: int, steps: int) -> Iterator[list[str]]:
    """For each leaf the hashes before and after it and each of its ancestors, from below: before, after, before ...

    The subtree's root itself has none here.
    """
    where = [w.tolist() for w in addresses(leaves, steps + 1)]
    sides: list[list[tuple[str, str]]] = []
    for level in where[:-1]:
        found = []
        for i in range(0, len(level), FANOUT):
            run = [nodes[HEX * a:HEX * (a + 1)] for a in level[i:i + FANOUT]]
            found += [("".join(run[:k]), "".join(run[k + 1:])) for k in range(len(run))]
        sides.append(found)
    for i in range(leaves):
        path: list[str] = []
        for level in sides:
            path += level[i]
            i //= FANOUT
        yield path


def fold(leaf: str, path: Sequence[str]) -> str:
    """The root that a leaf and its siblings lead to."""
    for before, after in zip(path[::2], path[1::2]):
        leaf = digest(before + leaf + after)
    return leaf


def steps_left(members: int) -> int:
    """Steps of hashing that make one node of so many."""
    steps = 0
    while members > 1:
        members, steps = -(-members // FANOUT), steps + 1
    return steps


def _numbered(rows: DataFrame, order: list[str], folder: str) -> DataFrame:
    """``rows`` with their place in the order of their ``tree`` and the tree's members, stored in ``folder``."""
    (rows.repartitionByRange("tree", *order).sortWithinPartitions("tree", *order)
     .withColumn("at", F.monotonically_increasing_id()).withColumn("part", F.shiftright("at", 33))
     .write.parquet(folder))
    stored = rows.sparkSession.read.parquet(folder)
    # At most one row for each source and each part beyond.
    tree = Window.partitionBy("tree")
    parts = (stored.groupBy("tree", "part").agg(F.min("at").alias("first"), F.count(F.lit(1)).alias("n"))
             .withColumn("members", F.sum("n").over(tree))
             .withColumn("shift", F.sum("n").over(tree.orderBy("part")) - F.col("n") - F.col("first")))
    return (stored.join(broadcast_if_small(parts.select("tree", "part", "members", "shift"), 100_000), ["tree", "part"])
            .withColumn("place", F.col("at") + F.col("shift")).drop("at", "part", "shift"))


_PACKED = "tree string, block bigint, members bigint, ids array<bigint>, claims array<string>, nodes string, root string"
_ABOVE = "tree string, place bigint, name string, path array<string>, subroot string, top string"
_CHECKED = ("source string, id bigint, leaf string, subroot string, root string, proof_sha256 string, "
            "folded_root string, verified boolean")
# Rows that a task turns into Python objects at a time; a subtree is one row.
ROWS_AT_ONCE = 16


def _map_rows(df: DataFrame, made: Callable[[dict], Iterator[list[Sequence]]], ddl: str) -> DataFrame:
    """The columns that ``made`` gives for each row of ``df``, as batches of rows."""
    schema = T._parse_datatype_string(ddl)
    types = [to_arrow_type(f.dataType) for f in schema]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(0, batch.num_rows, ROWS_AT_ONCE):
                for row in batch.slice(i, ROWS_AT_ONCE).to_pylist():
                    yield from (pa.RecordBatch.from_arrays(
                        [pa.array(c, type=t) for c, t in zip(columns, types, strict=True)], names=schema.names)
                        for columns in made(row))

    return df.mapInArrow(run, schema)


def _subtrees(leaves: DataFrame) -> DataFrame:
    """One row for each subtree over ``leaves`` (tree, place, members, id, leaf, claim)."""
    def packed(row: dict) -> Iterator[list[Sequence]]:
        found = row["found"]
        nodes = build([x["leaf"] for x in found], min(STEPS, steps_left(row["members"])))
        yield [[row["tree"]], [row["block"]], [row["members"]], [[x["id"] for x in found]],
               [[x["claim"] for x in found]], [nodes], [nodes[:HEX]]]

    grouped = (leaves.groupBy("tree", "members", F.floor(F.col("place") / SUBTREE).alias("block"))
               .agg(F.sort_array(F.collect_list(F.struct("place", "leaf", "id", "claim"))).alias("found")))
    return _map_rows(grouped, packed, _PACKED)


def _leaves(row: dict) -> tuple[list[str], Iterator[list[str]]]:
    """The leaves of a subtree and the siblings of each up to the top."""
    n, steps = len(row["ids"]), min(STEPS, steps_left(row["members"]))
    where = addresses(n, steps + 1)[0].tolist()
    return ([row["nodes"][HEX * a:HEX * (a + 1)] for a in where],
            (path + row["path"] for path in siblings(row["nodes"], n, steps)))


def _handed_down(row: dict) -> Iterator[list[Sequence]]:
    """What the subtrees below a subtree need to know, one row for each of its leaves."""
    leaves, paths = _leaves(row)
    n, first = len(leaves), row["block"] * SUBTREE
    subroots = [row["subroot"]] * n if row["subroot"] else leaves
    yield [[row["tree"]] * n, range(first, first + n), row["claims"], list(paths), subroots, [row["top"]] * n]


def _checked(row: dict) -> Iterator[list[Sequence]]:
    """A proof and the outcome of its check for each row in a subtree."""
    leaves, paths = _leaves(row)
    n, source = len(leaves), row["tree"][1:] if row["tree"] else None
    proofs, folded = [], []
    for claim, path in zip(row["claims"], paths, strict=True):
        proofs.append(digest("".join(path)))
        folded.append(fold(claim, path))
    yield [[source] * n, row["ids"], leaves, [row["subroot"]] * n, [row["top"]] * n, proofs, folded,
           [f == row["top"] for f in folded]]


def _levels(leaves: DataFrame, folder: str) -> tuple[list[DataFrame], DataFrame]:
    """The stored subtrees of each round, lowest first, and the root of each tree: tree, leaf."""
    levels, roots = [], []
    while True:
        _subtrees(leaves).write.parquet(f"{folder}/subtrees-{len(levels)}")
        made = leaves.sparkSession.read.parquet(f"{folder}/subtrees-{len(levels)}")
        levels.append(made)
        roots.append(made.where(F.col("members") <= SUBTREE).select("tree", F.col("root").alias("leaf")))
        rest = made.where(F.col("members") > SUBTREE)
        if rest.isEmpty():
            return levels, reduce(DataFrame.unionByName, roots)
        leaves = rest.select("tree", F.col("block").alias("place"), F.ceil(F.col("members") / SUBTREE).alias("members"),
                             F.lit(None).cast("bigint").alias("id"), F.col("root").alias("leaf"),
                             F.lit(None).cast("string").alias("claim"))


def _with_paths(levels: list[DataFrame], tops: DataFrame) -> DataFrame:
    """The lowest subtrees with the siblings of their roots; ``tops`` has those of each tree's root."""
    handed = tops.schema.names
    for k in reversed(range(len(levels))):
        # A tree's own top is the only subtree of its level; what lies above others comes from the level before.
        above = tops.join(levels[k].where(F.col("members") <= SUBTREE).select("tree"), "tree").select(*handed)
        if k + 1 < len(levels):
            above = above.unionByName(_map_rows(found, _handed_down, _ABOVE).select(*handed))
        found = levels[k].join(above.withColumnRenamed("place", "block"), ["tree", "block"])
    return found


def prove_rows(rows: DataFrame, folder: str | None = None) -> DataFrame:
    """Each row's leaf, its source's and the whole set's root, and a check of a claimed leaf.

    ``rows`` has source, id, leaf and claim, the hash that somebody else
    found for the row.  The result has source, id, leaf, subroot, root,
    proof_sha256 (hash of all siblings from the leaf to the root),
    folded_root (what the claim and the siblings lead to) and verified, which
    says whether that is the root.  The manifest's tables stay in ``folder``,
    by default a new one beside the checkpoints.

    Rows of a source are in the order of their id, nulls first, then of
    their leaf.  Sources are in the order of their bytes; a null source comes
    first.  Repeated rows are leaves of their own.  An empty table has no
    roots and gives no rows.
    """
    folder = folder or new_run_folder(rows.sparkSession, "manifest")
    # A mark before each source keeps null apart from an empty name, and first.
    keyed = rows.select(F.coalesce(F.concat(F.lit("."), "source"), F.lit("")).alias("tree"),
                        F.col("id").cast("bigint").alias("id"), "leaf", "claim")
    levels, subroots = _levels(_numbered(keyed, ["id", "leaf"], f"{folder}/leaves"), f"{folder}/sources")
    # The last tree has the sources as leaves; its own root has no siblings.
    last = subroots.select(F.lit("all").alias("tree"), F.col("tree").alias("name"), "leaf",
                           F.lit(None).cast("bigint").alias("id"), F.col("tree").alias("claim"))
    upper, root = _levels(_numbered(last, ["name"], f"{folder}/subroots"), f"{folder}/top")
    top = root.select("tree", F.lit(0).cast("bigint").alias("place"), F.array().cast("array<string>").alias("path"),
                      F.lit(None).cast("string").alias("subroot"), F.col("leaf").alias("top"))
    tops = (_map_rows(_with_paths(upper, top), _handed_down, _ABOVE)
            .select(F.col("name").alias("tree"), F.lit(0).cast("bigint").alias("place"), "path", "subroot", "top"))
    return _map_rows(_with_paths(levels, tops), _checked, _CHECKED)
