"""A Merkle tree over the rows of a dataset, and proof that a row still belongs to it.

Every row is a leaf, the SHA-256 digest of its fields.  Leaves are ordered
within their group (a source, say); runs of 16 become parents, level by level,
until one node, the group's root, is left.  The group roots are joined to the
dataset's root in the same way.

A parent keeps a copy of its hash state from before each child.  To see what
the root becomes if one row changes, the state from before that child goes on
with the new digest and the siblings to its right; nothing to its left is
hashed again.  Where the root stays the same, the row is the recorded one.

The work is spread by blocks of 256 nodes, whole subtrees of two levels, so
that a group of any size is split.  Only one node per block goes up the tree,
and each block gets back one path to the root for all its rows.
"""

from __future__ import annotations

import hashlib
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from topiclake.llm.staging import Staging

RUN = 16
BLOCK_LEVELS = 2
BLOCK = RUN**BLOCK_LEVELS

PATH = "array<struct<left: string, right: string>>"


def row_digest(*fields: Column) -> Column:
    """Lowercase hex SHA-256 of the fields, each as its UTF-8 byte count, ``:`` and text, or ``-`` if null."""
    texts = [field.cast("string") for field in fields]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t), F.lit(":"), t), F.lit("-")) for t in texts]).cast("binary"), 256)


@dataclass
class Parent:
    """A node over a run of children, with the hash state from before each of them."""

    children: list[bytes]

    def __post_init__(self):
        self.states, state = [], hashlib.sha256()
        for child in self.children:
            self.states.append(state.copy())
            state.update(child)
        self.digest = state.hexdigest().encode()
        self.beside = [(b"".join(self.children[:slot]), b"".join(self.children[slot + 1 :])) for slot in range(len(self.children))]

    def with_child(self, slot: int, child: bytes) -> bytes:
        """The digest of this node if the child in ``slot`` were another."""
        state = self.states[slot].copy()
        state.update(child + self.beside[slot][1])
        return state.hexdigest().encode()


def _levels(block: pa.Table) -> list[list[Parent]]:
    """The parents over a block: two levels, or up to a single node if the block is its whole group."""
    nodes, levels = [node.encode() for node in block["digest"].to_pylist()], []
    whole = block["count"][0].as_py() <= BLOCK
    while len(nodes) > 1 if whole else len(levels) < BLOCK_LEVELS:
        levels.append([Parent(nodes[i : i + RUN]) for i in range(0, len(nodes), RUN)])
        nodes = [parent.digest for parent in levels[-1]]
    return levels


def _sorted(block: pa.Table) -> pa.Table:
    return block.sort_by("position")


def _top_of_block(block: pa.Table) -> pa.Table:
    block = _sorted(block)
    levels = _levels(block)
    top = levels[-1][0].digest.decode() if levels else block["digest"][0].as_py()
    count = -(-block["count"][0].as_py() // BLOCK)
    return pa.table({"group": block["group"][:1], "position": block["block"][:1], "count": [count], "digest": [top]})


def _paths_in_block(block: pa.Table, above: pa.Table) -> pa.Table:
    """What stands beside each node of a block on its way up, level by level."""
    block = _sorted(block)
    levels, rest, paths = _levels(block), above["path"][0].as_py(), []
    for at in range(len(block)):
        path = []
        for parents in levels:
            left, right = parents[at // RUN].beside[at % RUN]
            path.append({"left": left.decode(), "right": right.decode()})
            at //= RUN
        paths.append(path + rest)
    top = pa.array([above["top"][0].as_py()] * len(block), pa.string())
    kind = pa.list_(pa.struct([("left", pa.string()), ("right", pa.string())]))
    return pa.table({"group": block["group"], "position": block["position"], "top": top, "path": pa.array(paths, kind)})


def _check_block(block: pa.Table, above: pa.Table) -> pa.Table:
    """Fold the current digest of every row of a block up to the root."""
    block, path = _sorted(block), above["path"][0].as_py()
    levels = _levels(block)
    upper = [(hashlib.sha256(step["left"].encode()), step["right"].encode()) for step in path]
    beside_above = "".join(step["left"] + step["right"] for step in path).encode()
    folded, proofs = [], []
    for at, node in enumerate(block["current"].to_pylist()):
        node, proof = node.encode(), hashlib.sha256()
        for parents in levels:
            parent, slot = parents[at // RUN], at % RUN
            proof.update(b"".join(parent.beside[slot]))
            node = parent.with_child(slot, node)
            at //= RUN
        for before, right in upper:
            state = before.copy()
            state.update(node + right)
            node = state.hexdigest().encode()
        proof.update(beside_above)
        folded.append(node.decode())
        proofs.append(proof.hexdigest())
    same = lambda name: pa.array([above[name][0].as_py()] * len(block), pa.string())
    return pa.table(
        {
            "id": block["id"],
            "leaf": block["digest"],
            "subroot": same("subroot"),
            "root": same("root"),
            "proof_sha256": proofs,
            "folded_root": folded,
        }
    )


def _numbered(staging: Staging, rows: DataFrame, order: list[str]) -> DataFrame:
    """Add ``position`` (from 0, gapless, by ``order``) within ``group``, and the group's ``count``.

    Rows are dealt by range of (group, order), so a large group is spread over
    many tasks; the table of where each slice begins has a row per slice and group.
    """
    slices = int(staging.spark.conf.get("spark.sql.shuffle.partitions"))
    dealt = rows.repartitionByRange(slices, "group", *order).sortWithinPartitions("group", *order)
    dealt = staging.keep(dealt.withColumn("at", F.monotonically_increasing_id())).withColumn("slice", F.shiftright("at", 33))
    before = Window.partitionBy("group").orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    parts = dealt.groupBy("group", "slice").agg(F.min("at").alias("first"), F.count("*").alias("n"))
    starts = parts.select(
        "group",
        "slice",
        (F.coalesce(F.sum("n").over(before), F.lit(0)) - F.col("first")).alias("shift"),
        F.sum("n").over(Window.partitionBy("group")).alias("count"),
    )
    return dealt.join(staging.keep(starts), ["group", "slice"]).withColumn("position", F.col("at") + F.col("shift")).drop("at", "shift", "slice")


def _blocks(nodes: DataFrame) -> DataFrame:
    return nodes.withColumn("block", F.floor(F.col("position") / BLOCK))


def _tops(staging: Staging, nodes: DataFrame) -> DataFrame:
    blocks = _blocks(nodes.select("group", "position", "count", "digest"))
    return staging.keep(blocks.groupBy("group", "block").applyInArrow(_top_of_block, "group string, position bigint, count bigint, digest string"))


def _paths(staging: Staging, nodes: DataFrame) -> DataFrame:
    """(group, position, top, path) of every node: its group's root and what stands beside its way there."""
    if nodes.where("count > 1").isEmpty():
        return nodes.select("group", "position", F.col("digest").alias("top"), F.array().cast(PATH).alias("path"))
    above = _paths(staging, _tops(staging, nodes)).withColumnRenamed("position", "block")
    joined = _blocks(nodes).groupBy("group", "block").cogroup(above.groupBy("group", "block"))
    return staging.keep(joined.applyInArrow(_paths_in_block, f"group string, position bigint, top string, path {PATH}"))


def check_rows(
    rows: DataFrame,
    id_column: str = "doc_id",
    group_column: str = "source",
    recorded_column: str = "leaf",
    current_column: str = "current",
) -> DataFrame:
    """One row per row: its place in the tree of recorded digests, and whether it is unchanged.

    ``rows`` holds two digests (see ``row_digest``): the recorded one, from
    which the tree is built, and that of the row as it is now.  Returns

    * the id, ``leaf`` (the recorded digest), ``subroot`` (its group's root), ``root``;
    * ``proof_sha256``: the digest of all siblings on the way to the root, in order;
    * ``folded_root``: the root if the current digest stood in place of the recorded one;
    * ``verified``: whether that is the root.

    Rows of a group are ordered by id (nulls first), then recorded digest, so
    repeated rows are leaves of their own.  Groups are ordered by the bytes of
    their names, the null group first.  No rows give no rows.  Other columns are
    ignored, whatever their names.
    """
    staging = Staging(rows.sparkSession, "manifest")
    group = F.coalesce(F.concat(F.lit("="), F.col(group_column).cast("string")), F.lit(""))
    kept = rows.select(
        F.col(id_column).alias("id"), group.alias("group"), F.col(recorded_column).alias("digest"), F.col(current_column).alias("current")
    )
    leaves = staging.keep(_numbered(staging, staging.keep(kept), ["id", "digest"]))
    in_group = _paths(staging, _tops(staging, leaves))

    roots = in_group.where("position = 0").select(F.lit("").alias("group"), F.col("group").alias("name"), F.col("top").alias("digest"))
    roots = staging.keep(_numbered(staging, roots, ["name"]))
    to_root = _paths(staging, roots).select("position", F.col("top").alias("root"), F.col("path").alias("rest"))
    to_root = roots.select("position", F.col("name").alias("group")).join(to_root, "position").drop("position")
    above = in_group.join(staging.keep(to_root), "group").select(
        "group", F.col("position").alias("block"), F.col("top").alias("subroot"), "root", F.concat("path", "rest").alias("path")
    )

    kind = rows.schema[id_column].dataType.simpleString()
    checked = _blocks(leaves).groupBy("group", "block").cogroup(above.groupBy("group", "block"))
    checked = checked.applyInArrow(
        _check_block, f"id {kind}, leaf string, subroot string, root string, proof_sha256 string, folded_root string"
    )
    return checked.withColumn("verified", F.col("folded_root") == F.col("root")).withColumnRenamed("id", id_column)
