"""A Merkle manifest of a table: one root digest, and a proof per record that leads to it.

Records are hashed to leaves. The leaves of a group (a language) form a binary
tree in the order of their key, and the groups' roots form one more tree. Trees are
built bottom up, many levels per task, from stretches of neighbouring nodes.

Proofs come from pointer jumping. At first every node holds the sibling on its
way to its parent. A self-join with the node that it points to doubles the
distance and appends that node's siblings, so the logarithm of a tree's
height in joins takes every leaf to the root. Nodes that no pointer can reach any more
are left out of the next round.

A digest is SHA-256 over text; nodes are hashed as lowercase hex.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from pitchside.sources.workspace import stored

#: Levels of a tree that one task builds, from up to two to this power nodes.
TASK_LEVELS = 10
#: Bytes of one step of a proof: the side of the sibling and its digest.
STEP = 33
LEFT, RIGHT, ALONE = b"L", b"R", b"-" + bytes(32)

_NODES = "tree long, level int, place long, nodes long, digest binary, proof binary"


def record_digest(*values: Column) -> Column:
    """SHA-256 of a record: every value as its length in bytes, a colon and its text; ``-`` for null."""
    def part(value: Column) -> Column:
        text = value.cast("string")
        return F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-"))
    return F.sha2(F.concat(*[part(v) for v in values]), 256)


def join_digests(nodes: list[bytes]) -> bytes:
    """The digest of a parent of one or two nodes."""
    return hashlib.sha256("".join(n.hex() for n in nodes).encode()).digest()


def follow(leaf: str, proof: bytes) -> tuple[str, str]:
    """The root that a leaf and its proof lead to, and the digest of the proof's siblings in order."""
    node, siblings = bytes.fromhex(leaf), hashlib.sha256()
    for at in range(0, len(proof), STEP):
        side, sibling = proof[at:at + 1], proof[at + 1:at + STEP]
        if side == ALONE[:1]:
            node = join_digests([node])
            continue
        siblings.update(sibling.hex().encode())
        node = join_digests([sibling, node] if side == LEFT else [node, sibling])
    return node.hex(), siblings.hexdigest()


@F.pandas_udf(StructType([StructField("root", StringType()), StructField("siblings_sha256", StringType())]))
def followed(batches: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.DataFrame]:
    """:func:`follow` for columns of leaves and proofs."""
    for leaves, proofs in batches:
        yield pd.DataFrame([follow(*row) for row in zip(leaves, proofs)], columns=["root", "siblings_sha256"])


def _subtree(stretch: pa.Table, levels: int) -> pa.Table:
    """The levels above neighbouring nodes of a tree: siblings of every node, and the digest of the topmost."""
    rows = stretch.sort_by("place").to_pydict()
    tree, level, place, nodes = (rows[c][0] for c in ("tree", "level", "place", "nodes"))
    digests, found = rows["digest"], []
    for _ in range(levels):
        if nodes == 1:
            break
        for i, _ in enumerate(digests):
            other = i ^ 1
            step = ALONE if other >= len(digests) else (LEFT if other < i else RIGHT) + digests[other]
            found.append((tree, level, place + i, nodes, None, step))
        digests = [join_digests(digests[i:i + 2]) for i in range(0, len(digests), 2)]
        level, place, nodes = level + 1, place >> 1, (nodes + 1) >> 1
    found.append((tree, level, place, nodes, digests[0], b"" if nodes == 1 else None))
    types = (pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.binary(), pa.binary())
    return pa.Table.from_arrays([pa.array(c, t) for c, t in zip(zip(*found), types)],
                                names=["tree", "level", "place", "nodes", "digest", "proof"])


def tree_nodes(leaves: DataFrame, levels: int = TASK_LEVELS) -> DataFrame:
    """All nodes of the trees over ``leaves`` (``tree, place, nodes, digest``; ``nodes`` is the tree's leaf count).

    A node has ``level``, ``place`` in its level and as ``proof`` the step to its
    parent. Roots have an empty proof and a ``digest``.
    """
    below, found = leaves.withColumn("level", F.lit(0)), None
    while True:
        stretches = below.groupBy("tree", F.shiftright("place", levels))
        built = stored(stretches.applyInArrow(lambda t: _subtree(t, levels), _NODES), "manifest-nodes")
        found = built if found is None else found.unionByName(built)
        below = built.where("proof is null")
        if below.isEmpty():
            return found.where("proof is not null")


def proofs(nodes: DataFrame) -> DataFrame:
    """The proof of every leaf up to the root of its tree, as ``tree, place, proof``."""
    height = nodes.agg(F.coalesce(F.max("level"), F.lit(0))).first()[0]
    pointers, distance = nodes.select("tree", "level", "place", "proof"), 1
    while distance < height:
        ahead = pointers.where("level > 0").toDF("tree", "_level", "_place", "_proof")
        jumping = pointers.where(F.col("level") % (2 * distance) == 0)
        jumped = (jumping.withColumn("_level", F.col("level") + distance)
                  .withColumn("_place", F.shiftright("place", min(distance, 63)))
                  .join(ahead, ["tree", "_level", "_place"], "left"))
        pointers = stored(jumped.select("tree", "level", "place", F.concat(
            "proof", F.coalesce("_proof", F.lit(b""))).alias("proof")), "manifest-pointers")
        distance *= 2
    return pointers.where("level = 0").drop("level")


def with_proofs(records: DataFrame, levels: int = TASK_LEVELS) -> DataFrame:
    """Adds ``subroot``, ``root`` and ``proof`` to records with ``group``, ``key`` and ``leaf`` (hex).

    The leaves of a group are in the order of ``key``, nulls first, and equal keys in the order
    of ``leaf``. Groups are in the order of their text, null first; null is a group
    of its own. Repeated records are a leaf each, and other columns are kept. A single record is its own
    root and has an empty proof. An empty table gives no rows.
    """
    order = [F.col(c).asc_nulls_first() for c in ("group", "key", "leaf")]
    laid = stored(records.orderBy(*order).withColumn("_at", F.monotonically_increasing_id()), "manifest-leaves")

    # Places within a group: one row per group and part of the sorted table gives the offsets.
    part = F.shiftright("_at", 33).alias("_part")
    sizes = laid.groupBy("group", part).agg(F.count(F.lit(1)).alias("_n"), F.min("_at").alias("_first"))
    of_group = Window.partitionBy("group")
    before = F.sum("_n").over(of_group.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1))
    offsets = stored(sizes.select(
        F.col("_part").alias("_p"), F.col("group").alias("_group"), (F.coalesce(before, F.lit(0)) - F.col("_first")).alias("_offset"),
        F.sum("_n").over(of_group).alias("nodes"),
        (F.dense_rank().over(Window.orderBy(F.col("group").asc_nulls_first())) - 1).cast("long").alias("tree")),
        "manifest-offsets")
    placed = (laid.withColumn("_part", part)
              .join(offsets, (F.col("_part") == F.col("_p")) & F.col("group").eqNullSafe(F.col("_group")))
              .withColumn("place", F.col("_at") + F.col("_offset")))

    nodes = tree_nodes(placed.select("tree", "place", "nodes", F.unhex("leaf").alias("digest")), levels)
    tops = stored(nodes.where("digest is not null").select(F.col("tree").alias("place"), "digest"), "manifest-subroots")
    upper = tree_nodes(tops.select(F.lit(0).cast("long").alias("tree"), "place", F.lit(tops.count()).alias("nodes"), "digest"))
    root = upper.where("digest is not null").select(F.lower(F.hex("digest")).alias("root"))
    groups = stored(tops.join(proofs(upper).drop("tree"), "place").join(F.broadcast(root)).select(
        F.col("place").alias("tree"), F.lower(F.hex("digest")).alias("subroot"), "root", F.col("proof").alias("_rest")),
        "manifest-groups")
    return (placed.join(proofs(nodes), ["tree", "place"]).join(groups, "tree")
            .select(*records.columns, "subroot", "root", F.concat("proof", "_rest").alias("proof")))


def document_manifest(docs: DataFrame, received: Column | None = None) -> DataFrame:
    """The manifest of a table of documents, and a check of the records received against it.

    Returns for every row ``doc_id``, ``leaf``, ``subroot`` (of its language), ``root``,
    ``proof_sha256`` (of the siblings on the way to the root), ``folded_root`` (where the received leaf
    and the proof lead), ``verified`` and ``proof``. ``received`` is the :func:`record_digest` of the
    record as it arrived; by default that of the row itself. Any column may be
    null; see :func:`with_proofs` for repeated rows, ties and empty tables. Other columns are ignored.
    """
    leaf = record_digest(*[F.col(c) for c in ("doc_id", "source", "lang", "n_chars", "text")])
    records = docs.select(F.col("lang").alias("group"), F.col("doc_id").alias("key"), leaf.alias("leaf"),
                          (leaf if received is None else received).alias("received"))
    found = with_proofs(records).withColumn("way", followed("received", "proof"))
    return found.select(
        F.col("key").alias("doc_id"), "leaf", "subroot", "root", F.col("way.siblings_sha256").alias("proof_sha256"),
        F.col("way.root").alias("folded_root"), (F.col("way.root") == F.col("root")).alias("verified"), "proof")
