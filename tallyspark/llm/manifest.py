"""Merkle manifest of a dataset: one root hash for all rows, and a proof for each.

Rows are leaves. In each group they are ordered by key, and every two neighbours
hash to their parent until one node, the subroot, is left. The subroots, ordered
by group, lead to the root in the same way. Whoever holds the root can check a
single row with its proof, the hashes beside its path.

Work goes by time-forward processing. Nodes are labelled so that children come
before parents. A priority queue ordered by label delivers each digest to its
parent; a sweep over the same nodes in reverse delivers each parent's proof to its
children. A task sweeps a block of 2^LEVELS neighbours at a time. What leaves a
block waits in a stored table for the next sweep, so no task holds more than one
block, however large a group is.
"""

from __future__ import annotations

from hashlib import sha256
from heapq import heappop, heappush

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.window import Window

from tallyspark.llm.storage import stored

#: Levels of a tree that one sweep climbs.
LEVELS = 10


def row_digest(*columns: Column | str) -> Column:
    """SHA-256 of a row as lowercase hex: each value as its UTF-8 byte count, ``:`` and itself, ``-`` if null."""
    texts = [(F.col(c) if isinstance(c, str) else c).cast("string") for c in columns]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]), 256)


def _sweep(digests: list[str], levels: int) -> tuple[str, list[tuple[int, int, list[str]]]]:
    """Hash neighbours up to the block's top. Returns its digest and each parent's level, place and children."""
    queue = [(0, place, digest) for place, digest in enumerate(digests)]
    parents = []
    while queue[0][0] < levels:
        level, place, digest = heappop(queue)
        run = [digest]
        if queue and queue[0][:2] == (level, place + 1):
            run.append(heappop(queue)[2])
        parents.append((level + 1, place // 2, run))
        heappush(queue, (level + 1, place // 2, sha256("".join(run).encode()).hexdigest()))
    return queue[0][2], parents


def _proofs(digests: list[str], levels: int, above: list[str]) -> list[list[str]]:
    """The proof of each leaf of a block whose top has the proof ``above``."""
    queue = [(-levels, 0, above)]
    for _, place, run in reversed(_sweep(digests, levels)[1]):
        level, _, proof = heappop(queue)
        if len(run) == 1:
            heappush(queue, (level + 1, -2 * place, ["", *proof]))
        else:
            heappush(queue, (level + 1, -2 * place - 1, [f"<{run[0]}", *proof]))
            heappush(queue, (level + 1, -2 * place, [f">{run[1]}", *proof]))
    return [proof for _, _, proof in sorted(queue, key=lambda node: -node[1])]


def _height(count: int, levels: int) -> int:
    """Levels to climb in one sweep of a tree with ``count`` nodes left."""
    return min(levels, (count - 1).bit_length())


def numbered(rows: DataFrame, group: str, *order: str) -> DataFrame:
    """Add ``place``, from 0 by ``order`` within each group, and ``n``, the group's rows.

    Rows are sorted over all partitions at once, so a very large group is spread
    like any other. ``order`` should tell rows apart.
    """
    ranked = rows.repartitionByRange(group, *order).sortWithinPartitions(group, *order)
    ranked = stored(ranked.withColumn("at", F.monotonically_increasing_id()))
    part = F.shiftright("at", 33)
    parts = ranked.groupBy(F.col(group).alias("of"), part.alias("part")).agg(F.count("*").alias("rows"), F.min("at").alias("first"))
    before = Window.partitionBy("of").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = parts.select("of", "part", "first", F.coalesce(F.sum("rows").over(before), F.lit(0)).alias("before"), F.sum("rows").over(Window.partitionBy("of")).alias("n"))
    same = F.col(group).eqNullSafe(F.col("of")) & (part == F.col("part"))
    return ranked.join(parts, same).withColumn("place", F.col("before") + F.col("at") - F.col("first")).drop("of", "part", "first", "before", "at")


def _climb(nodes: DataFrame) -> DataFrame:
    """From nodes ``tree``, ``place``, ``n``, ``digest`` to the tops of their blocks."""
    levels = LEVELS

    def run(block: pa.Table) -> pa.Table:
        block = block.sort_by("place")
        height = _height(block["n"][0].as_py(), levels)
        top = _sweep(block["digest"].to_pylist(), height)[0]
        left = -(-block["n"][0].as_py() // (1 << height))
        return pa.table({"tree": block["tree"][:1], "place": pa.array([block["place"][0].as_py() >> height]), "n": pa.array([left]), "digest": pa.array([top])})

    kind = nodes.schema["tree"].dataType.simpleString()
    nodes = nodes.select("tree", "place", "n", "digest")
    return nodes.groupBy("tree", F.shiftright("place", levels)).applyInArrow(run, f"tree {kind}, place long, n long, digest string")


def _descend(nodes: DataFrame, tops: DataFrame) -> DataFrame:
    """Add ``proof`` to nodes, given that of their blocks' tops. Their other columns stay."""
    levels = LEVELS

    def run(block: pa.Table, top: pa.Table) -> pa.Table:
        block = block.sort_by("place")
        proofs = _proofs(block["digest"].to_pylist(), _height(block["n"][0].as_py(), levels), top["proof"][0].as_py())
        return block.append_column("proof", pa.array(proofs, pa.list_(pa.string())))

    schema = T.StructType([*nodes.schema.fields, T.StructField("proof", T.ArrayType(T.StringType()))])
    blocks = nodes.groupBy("tree", F.shiftright("place", levels)), tops.select("tree", "place", "proof").groupBy("tree", "place")
    return blocks[0].cogroup(blocks[1]).applyInArrow(run, schema)


def _levels(nodes: DataFrame) -> list[DataFrame]:
    """The nodes and, after each sweep, the tops of their blocks, until each tree has one node."""
    levels = [nodes, stored(_climb(nodes))]
    while (levels[-1].agg(F.max("n")).first()[0] or 0) > 1:
        levels.append(stored(_climb(levels[-1])))
    return levels


def _all_proofs(levels: list[DataFrame], proofs: DataFrame) -> DataFrame:
    """Hand the proofs of the trees' tops down to the nodes of the lowest level."""
    for nodes in reversed(levels[:-1]):
        proofs = _descend(nodes, proofs)
    return proofs


def prove(leaves: DataFrame, group: str = "lang", key: str = "doc_id", leaf: str = "leaf") -> DataFrame:
    """Build the tree over all leaves and give each its proof.

    Returns ``leaves`` with three more columns: ``subroot``, ``root`` and ``proof``,
    the hashes beside the leaf's path from the bottom up. Each starts with ``<`` if
    it stands left of the path and with ``>`` if right; it is empty where the path's
    node has no neighbour and is hashed alone. See :func:`fold` and :func:`proof_digest`.

    Null groups and keys come first. Rows that share a key are ordered by their
    digests, so the root doesn't depend on the order in which rows are stored. A
    lone leaf is its own subroot. Without rows there is no root and no result.
    """
    names = {c: f"own_{i}" for i, c in enumerate(leaves.columns)}
    # Equal rows differ in `row` alone, which spreads them when sorted.
    rows = stored(leaves.toDF(*names.values()).withColumn("row", F.monotonically_increasing_id()))
    rows = rows.withColumn("tree", F.col(names[group])).withColumn("digest", F.col(names[leaf]))
    levels = _levels(stored(numbered(rows, "tree", names[key], "digest", "row")))

    subroots = levels[-1].select(F.lit(0).alias("tree"), F.col("tree").alias("name"), "digest")
    trunk = _levels(stored(numbered(subroots, "tree", "name")))
    top = trunk[-1].first()
    branches = _all_proofs(trunk, trunk[-1].withColumn("proof", F.array().cast("array<string>")))
    branches = stored(branches.select(F.col("name").alias("tree"), F.lit(0).cast("long").alias("place"), F.col("digest").alias("subroot"), "proof"))

    proven = _all_proofs(levels, branches)
    same = F.col("tree").eqNullSafe(F.col("of"))
    return proven.join(branches.select(F.col("tree").alias("of"), "subroot"), same).select(
        *[F.col(n).alias(c) for c, n in names.items()], "subroot", F.lit(top and top["digest"]).cast("string").alias("root"), "proof"
    )


def fold(leaf: Column | str, proof: Column | str = "proof") -> Column:
    """The root that a leaf and its proof lead to."""
    leaf = F.col(leaf) if isinstance(leaf, str) else leaf
    side = lambda step, mark: F.when(F.startswith(step, F.lit(mark)), F.substring(step, 2, 64)).otherwise("")
    return F.aggregate(proof, leaf, lambda own, step: F.sha2(F.concat(side(step, "<"), own, side(step, ">")), 256))


def proof_digest(proof: Column | str = "proof") -> Column:
    """SHA-256 of a proof's hashes, joined from the bottom up."""
    return F.sha2(F.array_join(F.transform(proof, lambda step: F.substring(step, 2, 64)), ""), 256)
