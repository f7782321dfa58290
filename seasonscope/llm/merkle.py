"""A Merkle manifest of a dataset: one root hash, and a proof for every row.

Rows are the leaves of one tree per group (language).  Every two neighbouring
nodes are hashed together, a last one without a neighbour alone, until one is
left; the groups' roots are the leaves of a tree of their own.

Work is dealt out in blocks of ``1 << BLOCK`` neighbouring leaves.  A task
hashes its block's subtree and passes on the top alone, so trees of any size
grow in a few rounds.  Proofs are made together, not one by one: the task works
out which nodes outside its block any of its proofs needs, gets each of them
once, derives all inner nodes itself, and then writes out every proof.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator, Mapping, Sequence

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from seasonscope.llm.store import stored

#: Binary digits of the number of leaves in a block.
BLOCK = 12
FIELDS = ("doc_id", "source", "lang", "n_chars", "text")
#: The single tree over the groups' roots.
TOP = "top"

Place = tuple[int, int]  # level and number of a node; leaves are level 0


def digest(parts: Sequence[str]) -> str:
    """SHA-256 of the joined parts, in lower-case hexadecimal digits."""
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def width(leaves: int, level: int) -> int:
    """Number of nodes on a level."""
    return -(-leaves // (1 << level))


def height(leaves: int) -> int:
    """The level that holds one node only."""
    return max(0, leaves - 1).bit_length()


def missing_nodes(known: Sequence[int], leaves: int, level: int = 0) -> list[Place]:
    """The fewest further nodes with which all proofs of the ``known`` nodes can be made.

    On each level these are the neighbours that are neither known nor can be
    derived from known nodes below them.
    """
    here, out = set(known), []
    for at in range(level, height(leaves)):
        out += [(at, k ^ 1) for k in sorted(here) if k ^ 1 not in here and k ^ 1 < width(leaves, at)]
        here = {k >> 1 for k in here}
    return out


def grow(nodes: dict[Place, str], known: Sequence[int], leaves: int, level: int, top: int) -> None:
    """Add the nodes above the ``known`` ones up to level ``top`` to ``nodes``."""
    here = sorted(set(known))
    for at in range(level, top):
        here = sorted({k >> 1 for k in here})
        for k in here:
            children = [nodes[at, 2 * k]]
            if 2 * k + 1 < width(leaves, at):
                children.append(nodes[at, 2 * k + 1])
            nodes[at + 1, k] = digest(children)


def siblings(nodes: Mapping[Place, str], leaf: int, leaves: int) -> list[str]:
    """The proof of a leaf: its path's neighbours from the bottom up."""
    path = ((at, (leaf >> at) ^ 1) for at in range(height(leaves)))
    return [nodes[at, k] for at, k in path if k < width(leaves, at)]


def fold(leaf_hash: str, leaf: int, leaves: int, proof: Iterator[str]) -> str:
    """The root that a leaf and its proof lead to."""
    for at in range(height(leaves)):
        k = leaf >> at
        if k ^ 1 >= width(leaves, at):
            leaf_hash = digest([leaf_hash])
        elif k & 1:
            leaf_hash = digest([next(proof), leaf_hash])
        else:
            leaf_hash = digest([leaf_hash, next(proof)])
    return leaf_hash


def row_hash(fields: Mapping[str, Column]) -> Column:
    """The leaf of a row: each field as its length in bytes, a colon and its text; ``-`` if NULL."""
    texts = [c.cast("string") for c in fields.values()]
    parts = [F.when(t.isNull(), F.lit("-")).otherwise(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t)) for t in texts]
    return F.sha2(F.concat(*parts), 256)


def numbered(rows: DataFrame, order: Sequence[str]) -> DataFrame:
    """``rows`` with their number ``leaf`` in their ``tree`` and its number of ``leaves``.

    Rows are sorted by ranges, so no tree need fit in one task: rows are
    counted within each task, and the tasks' counts are summed up into offsets.
    """
    inner = F.monotonically_increasing_id().bitwiseAND(F.lit((1 << 33) - 1))
    ranged = rows.repartitionByRange("tree", *order).sortWithinPartitions("tree", *order)
    placed = stored(ranged.withColumns({"part": F.spark_partition_id(), "row": inner}), "manifest-rows")
    own = Window.partitionBy("tree")
    counts = placed.groupBy("tree", "part").agg(F.count(F.lit(1)).alias("rows"), F.min("row").alias("first"))
    earlier = F.sum("rows").over(own.orderBy("part").rowsBetween(Window.unboundedPreceding, -1))
    offsets = stored(
        counts.select(
            "tree", "part", (F.coalesce(earlier, F.lit(0)) - F.col("first")).alias("offset"), F.sum("rows").over(own).alias("leaves")
        ),
        "manifest-offsets",
    )
    return placed.join(offsets, ["tree", "part"]).withColumn("leaf", F.col("row") + F.col("offset")).drop("part", "row", "offset")


NODES = "tree string, leaves long, level int, k long, hash string"


def _subtrees(level: int, bits: int):
    """Hash one block of nodes on ``level``; leaves' own inner nodes are not passed on."""

    def run(block: pd.DataFrame) -> pd.DataFrame:
        leaves, known = int(block["leaves"].iloc[0]), block["k"].tolist()
        nodes = {(level, k): h for k, h in zip(known, block["hash"])}
        top = min(level + bits, height(leaves))
        grow(nodes, known, leaves, level, top)
        found = [(at, k, h) for (at, k), h in nodes.items() if at == top or at > level > 0]
        out = pd.DataFrame(found, columns=["level", "k", "hash"])
        return out.assign(tree=block["tree"].iloc[0], leaves=leaves)[["tree", "leaves", "level", "k", "hash"]]

    return run


def upper_nodes(leaves: DataFrame, bits: int) -> DataFrame:
    """All nodes on level ``bits`` and above, and the root of every tree."""
    most = leaves.agg(F.max("leaves")).first()[0] or 0
    rows, found, level = leaves.select("tree", "leaves", F.col("leaf").alias("k"), "hash"), None, 0
    while found is None or level < height(most):
        block = F.shiftright("k", bits).alias("block")
        made = stored(rows.groupBy("tree", block).applyInPandas(_subtrees(level, bits), NODES), "manifest-nodes")
        found = made if found is None else found.unionByName(made)
        level += bits
        rows = made.where((F.col("level") == level) & (F.col("leaves") > F.lit(1 << level))).select("tree", "leaves", "k", "hash")
    return found


def roots(nodes: DataFrame) -> DataFrame:
    """Rows ``(tree, root)``."""
    return nodes.where("k = 0").groupBy("tree").agg(F.max_by("hash", "level").alias("root"))


def fetched_nodes(leaves: DataFrame, nodes: DataFrame, bits: int) -> DataFrame:
    """Per block of leaves, the nodes outside it that its proofs need, each once."""

    @F.pandas_udf("array<struct<level: int, k: long>>")
    def needed(block: pd.Series, size: pd.Series) -> pd.Series:
        def of(b: int, n: int) -> list:
            # A block knows all its leaves, so what it misses lies above its own top.
            top = min(bits, height(n))
            return [{"level": at, "k": k} for at, k in missing_nodes([b], n, top)]

        return pd.Series([of(b, n) for b, n in zip(block, size)])

    blocks = leaves.select("tree", F.shiftright("leaf", bits).alias("block"), "leaves").distinct()
    wanted = blocks.select("tree", "block", F.explode_outer(needed("block", "leaves")).alias("node"))
    wanted = wanted.select("tree", "block", F.col("node.level").alias("level"), F.col("node.k").alias("k"))
    found = (
        wanted.join(nodes.select("tree", "level", "k", "hash"), ["tree", "level", "k"], "left")
        .groupBy("tree", "block")
        .agg(F.collect_list(F.when(F.col("hash").isNotNull(), F.struct("level", "k", "hash"))).alias("fetched"))
    )
    return stored(found, "manifest-fetched")


def _block_nodes(block: pd.DataFrame, fetched: Sequence, bits: int) -> dict[Place, str]:
    """All nodes that the proofs of a block need."""
    leaves, known = int(block["leaves"].iloc[0]), block["leaf"].tolist()
    nodes = {(0, k): h for k, h in zip(known, block["hash"])}
    nodes |= {(x["level"], x["k"]): x["hash"] for x in fetched}
    grow(nodes, known, leaves, 0, min(bits, height(leaves)))
    return nodes


def _group_proofs(subroots: DataFrame, bits: int) -> tuple[DataFrame, str | None]:
    """For every group, its place among the groups and its root's proof; and the root of all."""
    leaves = stored(numbered(subroots.select(F.lit(TOP).alias("tree"), "group", "hash"), ["group"]), "manifest-groups")
    nodes = upper_nodes(leaves, bits)

    def prove(key: tuple, block: pd.DataFrame, outside: pd.DataFrame) -> pd.DataFrame:
        found = _block_nodes(block, outside["fetched"].iloc[0], bits)
        above = [siblings(found, k, n) for k, n in zip(block["leaf"], block["leaves"])]
        out = {"group": block["group"], "subroot": block["hash"], "place": block["leaf"], "groups": block["leaves"]}
        return pd.DataFrame(out | {"above": above})

    proofs = (
        leaves.groupBy("tree", F.shiftright("leaf", bits).alias("block"))
        .cogroup(fetched_nodes(leaves, nodes, bits).groupBy("tree", "block"))
        .applyInPandas(prove, "group string, subroot string, place long, groups long, above array<string>")
    )
    root = roots(nodes).first()
    return stored(proofs, "manifest-group-proofs"), root and root.root


def manifest(
    docs: DataFrame,
    received: Mapping[str, Column] | None = None,
    fields: Sequence[str] = FIELDS,
    bits: int = BLOCK,
) -> DataFrame:
    """Hash a dataset into one root and check every row's proof against it.

    Returns per row ``doc_id, leaf, subroot`` (of its language), ``root``,
    ``proof_sha256`` (of the neighbours' hashes on its path, joined),
    ``folded_root`` and ``verified``.  ``received`` holds expressions for fields
    that arrived otherwise than they were hashed; ``folded_root`` is what those
    rows and their proofs lead to, and ``verified`` whether it is the root.

    Leaves stand in the order of doc_id (NULL first), then of their hash, so
    repeated rows have leaves of their own.  NULL is a language of its own,
    before all others.  An empty table gives no rows.  ``bits`` sets the number of
    leaves in a block and changes no result.
    """
    sent = {f: F.col(f) for f in fields}
    came = row_hash(sent | dict(received)) if received else F.lit(None).cast("string")
    # A NULL language is written as a text that sorts before all others.
    group = F.when(F.col("lang").isNull(), F.lit("-")).otherwise(F.concat(F.lit("="), F.col("lang")))
    # As text, an id passes through pandas unchanged even beside NULLs.
    rows = docs.select(
        "doc_id", F.col("doc_id").cast("string").alias("id"), group.alias("tree"), row_hash(sent).alias("hash"), came.alias("received")
    )
    leaves = stored(numbered(rows, ["doc_id", "hash"]).drop("doc_id"), "manifest-leaves")
    nodes = upper_nodes(leaves, bits)
    above, root = _group_proofs(roots(nodes).select(F.col("tree").alias("group"), F.col("root").alias("hash")), bits)
    outside = fetched_nodes(leaves, nodes, bits).join(above.withColumnRenamed("group", "tree"), "tree")

    def prove(key: tuple, block: pd.DataFrame, outside: pd.DataFrame) -> pd.DataFrame:
        own = outside.iloc[0]
        found, upper = _block_nodes(block, own["fetched"], bits), list(own["above"])
        place, groups = int(own["place"]), int(own["groups"])
        out = []
        for doc, k, n, sent, came in zip(block["id"], block["leaf"], block["leaves"], block["hash"], block["received"]):
            proof = siblings(found, k, n) + upper
            rest = iter(proof)
            folded = fold(fold(came or sent, k, n, rest), place, groups, rest)
            out.append((doc, sent, own["subroot"], digest(proof), folded))
        return pd.DataFrame(out, columns=["id", "leaf", "subroot", "proof_sha256", "folded_root"])

    proved = (
        leaves.groupBy("tree", F.shiftright("leaf", bits).alias("block"))
        .cogroup(outside.groupBy("tree", "block"))
        .applyInPandas(prove, "id string, leaf string, subroot string, proof_sha256 string, folded_root string")
    )
    return proved.select(
        F.col("id").cast(docs.schema["doc_id"].dataType).alias("doc_id"),
        "leaf",
        "subroot",
        F.lit(root).alias("root"),
        "proof_sha256",
        "folded_root",
        (F.col("folded_root") == F.lit(root)).alias("verified"),
    )
