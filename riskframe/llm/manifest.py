"""Merkle manifest of a table: proves that single rows are as they were when it was made.

The rows of each group, in order of their ids, are the leaves of a tree in which every run of eight
nodes becomes one, and the groups' own roots, in order of the groups, are the leaves of the tree
above.  Only every third level is stored.  A stored node covers an aligned subtree of at most 512
nodes of the stored level below; building hashes up to it, and proofs are taken from it by hashing
its few levels again, which are then dropped.  One task holds one such subtree at a time, however
large a group is.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterable

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riskframe.session import materialise

RUN = 8          # nodes that become one
STORED_EVERY = 3
SUBTREE = RUN ** STORED_EVERY
NODE_SIDES = "tree long, at long, sides array<struct<before: string, after: string>>, subroot string"


def row_digest(columns: Iterable[str | Column]) -> Column:
    """SHA-256 in lowercase hex of a row's values: each as its UTF-8 length, a colon and itself, or ``-`` if null."""
    texts = [(F.col(c) if isinstance(c, str) else c).cast("string") for c in columns]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t), F.lit(":"), t), F.lit("-")) for t in texts])
                  .cast("binary"), 256)


def _join(digests: Iterable[str]) -> str:
    return hashlib.sha256("".join(digests).encode()).hexdigest()


def _levels(nodes: list[str], size: int) -> list[list[str]]:
    """Levels of a subtree, from its lowest nodes to its root; ``size`` is how many the whole tree has there."""
    levels = [nodes]
    while size > 1 and len(levels) <= STORED_EVERY:
        nodes = [_join(nodes[at:at + RUN]) for at in range(0, len(nodes), RUN)]
        levels.append(nodes)
        size = -(-size // RUN)
    return levels


def _sides(levels: list[list[str]], at: int) -> list[tuple[str, str]]:
    """The siblings before and after a node and each node above it, within one subtree."""
    found = []
    for nodes in levels[:-1]:
        first = at - at % RUN
        found.append(("".join(nodes[first:at]), "".join(nodes[at + 1:first + RUN])))
        at //= RUN
    return found


def fold(leaf: str, sides: Iterable[tuple[str, str]]) -> str:
    """The root that follows from a leaf and its siblings, level by level."""
    for before, after in sides:
        leaf = _join((before, leaf, after))
    return leaf


def _positions(rows: DataFrame, group: str, order: list[str]) -> DataFrame:
    """Adds ``at``, each row's position in its group from 0, and ``size``, the group's rows.

    The rows are sorted over all partitions, so that no task holds a whole group.
    """
    keys = [group, *order]
    # The id grows along the partitions and within them: its upper bits are the partition.
    placed = materialise(rows.repartitionByRange(*keys).sortWithinPartitions(*keys)
                         .withColumn("place", F.monotonically_increasing_id()), "sorted")
    part = F.shiftright("place", 33)
    runs = placed.groupBy(F.col(group).alias("_group"), part.alias("_part")).agg(
        F.min("place").alias("_first"), F.count("*").alias("_rows"))
    whole = Window.partitionBy("_group")
    before = whole.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    runs = runs.select("_group", "_part", F.sum("_rows").over(whole).alias("size"),
                       (F.coalesce(F.sum("_rows").over(before), F.lit(0)) - F.col("_first")).alias("_shift"))
    return (placed.join(runs, F.col(group).eqNullSafe(F.col("_group")) & (part == F.col("_part")))
            .select(*rows.columns, (F.col("place") + F.col("_shift")).alias("at"), "size"))


def _subtrees(nodes: DataFrame):
    return nodes.withColumn("subtree", F.floor(F.col("at") / SUBTREE)).groupBy("tree", "subtree")


def _climb(nodes: DataFrame) -> DataFrame:
    """The next stored level: one node for each subtree of ``nodes`` (tree, at, size, digest)."""
    def root(rows: pa.Table) -> pa.Table:
        rows, size = rows.sort_by("at"), rows.column("size")[0].as_py()
        top = _levels(rows.column("digest").to_pylist(), size)[-1][0]
        return pa.table({"tree": rows.column("tree")[:1], "at": rows.column("subtree")[:1],
                         "size": pa.array([-(-size // SUBTREE)]), "digest": pa.array([top])})

    return _subtrees(nodes.select("tree", "at", "size", "digest")).applyInArrow(root, "tree long, at long, size long, digest string")


def _descend(nodes: DataFrame, above: DataFrame, emit: Callable[[pa.Table, list, dict], pa.Table], schema: str) -> DataFrame:
    """Hashes every subtree of ``nodes`` again and emits what its nodes need of it.

    ``above`` has, for each subtree's own root, the sides from there to the top.
    """
    def work(rows: pa.Table, upper: pa.Table) -> pa.Table:
        rows, top = rows.sort_by("at"), upper.to_pylist()[0]
        levels = _levels(rows.column("digest").to_pylist(), rows.column("size")[0].as_py())
        higher = [(side["before"], side["after"]) for side in top["sides"]]
        return emit(rows, [_sides(levels, k) + higher for k in range(rows.num_rows)], top)

    return _subtrees(nodes).cogroup(above.groupBy("tree", "at")).applyInArrow(work, schema)


def _pass_down(rows: pa.Table, sides: list, top: dict) -> pa.Table:
    pairs = pa.array([[{"before": b, "after": a} for b, a in way] for way in sides],
                     pa.list_(pa.struct([("before", pa.string()), ("after", pa.string())])))
    return pa.table({"tree": rows.column("tree"), "at": rows.column("at"), "sides": pairs,
                     "subroot": pa.array([top["subroot"]] * rows.num_rows, pa.string())})


def _stored_levels(leaves: DataFrame) -> list[DataFrame]:
    """The stored levels of all trees, from the leaves up; a tree ends where its size is 1."""
    levels = [leaves]
    largest = leaves.agg(F.max("size")).first()[0] or 0
    while largest > 1:
        levels.append(materialise(_climb(levels[-1].where("size > 1")), f"level-{STORED_EVERY * len(levels)}"))
        largest = -(-largest // SUBTREE)
    return levels


def _sides_above(levels: list[DataFrame], tops: DataFrame) -> DataFrame:
    """For each subtree of the lowest level (tree, at): its sides up to the top.

    ``tops`` has the same for the root of each tree, at position 0.
    """
    def ended(nodes: DataFrame) -> DataFrame:
        roots = nodes.where("size = 1").select(F.col("tree").alias("_tree"))
        return tops.join(roots, F.col("tree") == F.col("_tree")).drop("_tree")

    above = ended(levels[-1])
    for below, nodes in reversed(list(zip(levels, levels[1:]))):
        inner = _descend(nodes, above, _pass_down, NODE_SIDES)
        above = materialise(inner.unionByName(ended(below)), "sides")
    return above


def verify_rows(df: DataFrame, id_col: str = "doc_id", group_col: str = "lang", digest_col: str = "leaf",
                received_col: str = "received") -> DataFrame:
    """Builds the manifest of all rows and checks every row, as it was received, against its root.

    ``df`` has the digest of each row (see ``row_digest``) and that of the row as received, where null
    stands for an unchanged one.  Returns id, leaf, subroot (of its group), root, proof_sha256 (digest
    of all its siblings), folded_root (from the received row and the siblings) and verified.

    A null group is a group, and comes first; so do null ids.  Rows that share an id are ordered by
    their digests.  Texts are only read for the digests, so their length does not matter here.  An
    empty table gives no rows.
    """
    rows = df.select(F.col(id_col).alias("id"), F.col(group_col).alias("name"), F.col(digest_col).alias("digest"),
                     F.col(received_col).alias("received"))
    # The last key splits rows that are equal otherwise.  Writing first keeps the sampling for the sort cheap.
    rows = materialise(rows.withColumn("row", F.monotonically_increasing_id()), "digests")
    placed = materialise(_positions(rows, "name", ["id", "digest", "row"]), "leaves")
    groups = _positions(placed.where("at = 0").select(F.lit(0).alias("all"), "name"), "all", ["name"])
    groups = materialise(groups.select("name", F.col("at").alias("tree"), F.col("size").alias("trees")), "groups")
    leaves = placed.join(groups.withColumnRenamed("name", "_name"), F.col("name").eqNullSafe(F.col("_name"))).select(
        "tree", "at", "size", "digest", "id", "received")

    levels = _stored_levels(leaves)
    ends = [nodes.where("size = 1").select("tree", "digest") for nodes in levels]
    subroots = ends[0]
    for more in ends[1:]:
        subroots = subroots.unionByName(more)
    upper = materialise(subroots.join(groups, "tree").select(
        F.lit(0).cast("long").alias("tree"), F.col("tree").alias("at"), F.col("trees").alias("size"), "digest"), "subroots")
    upper_levels = _stored_levels(upper)
    end = upper_levels[-1].first()
    root = end["digest"] if end else None

    start = df.sparkSession.createDataFrame([(0, 0, [], None)], NODE_SIDES)
    top = _sides_above(upper_levels, start)
    by_group = _descend(upper, top, _pass_down, NODE_SIDES)
    tops = materialise(by_group.select(F.col("at").alias("tree"), F.lit(0).cast("long").alias("at"), "sides").join(
        upper.select(F.col("at").alias("tree"), F.col("digest").alias("subroot")), "tree"), "tops")
    id_type = df.schema[id_col].dataType.simpleString()

    def check(rows: pa.Table, sides: list, top: dict) -> pa.Table:
        own, received = rows.column("digest").to_pylist(), rows.column("received").to_pylist()
        folded = [fold(new or old, way) for old, new, way in zip(own, received, sides)]
        return pa.table({
            "id": rows.column("id"), "leaf": rows.column("digest"), "subroot": pa.array([top["subroot"]] * len(own)),
            "root": pa.array([root] * len(own)),
            "proof_sha256": pa.array([_join(text for side in way for text in side) for way in sides]),
            "folded_root": pa.array(folded), "verified": pa.array([result == root for result in folded])})

    return _descend(leaves, _sides_above(levels, tops), check,
                    f"id {id_type}, leaf string, subroot string, root string, proof_sha256 string, folded_root string, "
                    "verified boolean")
