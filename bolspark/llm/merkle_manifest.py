"""A Merkle tree over a dataset: one root digest for all rows, and a short proof for each.

Every row is a leaf.  Three consecutive digests at a time are hashed into
their parent until one is left: first within each source, then over the
sources.  A row with its proof - the digests beside its path to the root -
shows that it belongs to the dataset and is unchanged, without the other rows.

Trees of any size are built in blocks of at most ``3 ** BLOCK_LEVELS`` leaves.
A block keeps its digests in a van Emde Boas layout: the tree is cut at half
its height, the upper part is stored first and the lower subtrees follow one
by one, each laid out the same way.  Nodes that are close in the tree so lie
close in memory at every scale.  The roots of all blocks are the leaves of the
next storey, until each tree has one block.
"""

from __future__ import annotations

import functools
from collections.abc import Sequence
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from bolspark.operators.indexing import positional_index
from bolspark.session import read_table, written

#: Digests hashed together into one parent.
RUN = 3
#: Edges from the leaves of a block to its root.
BLOCK_LEVELS = 5
#: Stands for the digest that is being proved, in the text of each level of a proof.
HERE = "*"

_DIGEST_BYTES = 32
#: Blocks whose proofs are held at once; each has some hundred kilobytes.
_BLOCKS_AT_ONCE = 16


@functools.cache
def tree_addresses(rows: int) -> list[np.ndarray]:
    """Cell numbers of the nodes of a complete tree of ``rows`` rows, for each row from the root down."""
    if rows == 1:
        return [np.zeros(1, np.int64)]
    upper, lower = tree_addresses(rows // 2), tree_addresses(rows - rows // 2)
    size_above, size_below = (sum(map(len, part)) for part in (upper, lower))
    begins = size_above + size_below * np.arange(RUN ** len(upper))
    return upper + [np.add.outer(begins, row).ravel() for row in lower]


def block_levels(leaves: int, block: int, height: int) -> int:
    """Levels above the leaves of a block: all, unless the tree consists of one smaller block."""
    levels = 0
    while RUN ** levels < leaves:
        levels += 1
    return height if block else levels


def build_tree(leaves: list[bytes], levels: int) -> bytes:
    """Digests of a block at their addresses; places without a node hold zeros."""
    places = tree_addresses(levels + 1)
    cells = [bytes(_DIGEST_BYTES)] * sum(map(len, places))
    row = leaves
    for depth in range(levels, -1, -1):
        for place, digest in zip(places[depth].tolist(), row):
            cells[place] = digest
        row = [sha256(b"".join(row[i:i + RUN]).hex().encode()).digest() for i in range(0, len(row), RUN)]
    return b"".join(cells)


def block_proofs(tree: bytes, leaves: int, levels: int) -> list[list[str]]:
    """For each leaf of a block and each level below its root: the digests of the run, the own one as ``HERE``."""
    proofs: list[list[str]] = [[] for _ in range(leaves)]
    present = leaves
    for depth in range(levels, 0, -1):
        places = tree_addresses(levels + 1)[depth][:present].tolist()
        row = [tree[p * _DIGEST_BYTES:(p + 1) * _DIGEST_BYTES].hex() for p in places]
        beside = []
        for i in range(present):
            first = i - i % RUN
            beside.append("".join(row[first:i]) + HERE + "".join(row[i + 1:first + RUN]))
        below = RUN ** (levels - depth)
        for leaf, proof in enumerate(proofs):
            proof.append(beside[leaf // below])
        present = -(-present // RUN)
    return proofs


def _grow(nodes: DataFrame, tree: str, payload: Sequence[str], height: int) -> DataFrame:
    """Blocks of ``nodes(<tree>, position, digest, <payload>)``: ``<tree>, block, members, cells, root``."""
    size = RUN ** height
    blocks = nodes.groupBy(tree, F.floor(F.col("position") / size).alias("block")).agg(
        F.sort_array(F.collect_list(F.struct("position", "digest", *payload))).alias("members"))

    def build(batches):
        for batch in batches:
            lists = batch.column("members")
            digests = lists.flatten().field("digest").to_pylist()
            cells, roots, a = [], [], 0
            for block, n in zip(batch.column("block").to_pylist(), lists.value_lengths().to_pylist()):
                levels = block_levels(n, block, height)
                cells.append(build_tree([bytes.fromhex(d) for d in digests[a:a + n]], levels))
                root = int(tree_addresses(levels + 1)[0][0]) * _DIGEST_BYTES
                roots.append(cells[-1][root:root + _DIGEST_BYTES].hex())
                a += n
            yield pa.record_batch([*batch.columns, pa.array(cells, pa.binary()), pa.array(roots, pa.string())],
                                  [*batch.schema.names, "cells", "root"])

    schema = T.StructType([*blocks.schema, T.StructField("cells", T.BinaryType()), T.StructField("root", T.StringType())])
    return written(blocks.mapInArrow(build, schema), "manifest-blocks")


def _storeys(nodes: DataFrame, tree: str, payload: Sequence[str], height: int) -> list[DataFrame]:
    """Blocks over the nodes, blocks over the roots of those, and so on; the last has one block for each tree."""
    storeys = [_grow(nodes, tree, payload, height)]
    while storeys[-1].where("block > 0").limit(1).count():
        storeys.append(_grow(storeys[-1].select(tree, F.col("block").alias("position"), F.col("root").alias("digest")),
                             tree, [], height))
    return storeys


def _prove(blocks: DataFrame, height: int) -> DataFrame:
    """One row for each member of ``blocks``, its proof joined to that of the block (``above``)."""

    def prove(batches):
        for whole in batches:
            for a in range(0, whole.num_rows, _BLOCKS_AT_ONCE):
                batch = whole.slice(a, _BLOCKS_AT_ONCE)
                sizes = batch.column("members").value_lengths().to_pylist()
                found = [block_proofs(cells, n, block_levels(n, block, height)) for cells, n, block in
                         zip(batch.column("cells").to_pylist(), sizes, batch.column("block").to_pylist())]
                kept = [c for c in batch.schema.names if c != "cells"]
                yield pa.record_batch([*(batch.column(c) for c in kept), pa.array(found, pa.list_(pa.list_(pa.string())))],
                                      [*kept, "proofs"])

    proofs = T.StructField("proofs", T.ArrayType(T.ArrayType(T.StringType())))
    schema = T.StructType([*blocks.drop("cells").schema, proofs])
    others = [c for c in blocks.columns if c not in ("members", "cells", "above", "block")]
    return blocks.mapInArrow(prove, schema).select(
        *others, "above", F.explode(F.arrays_zip("members", "proofs")).alias("m")).select(
        *others, "m.members.*", F.concat("m.proofs", "above").alias("proof"))


def _descend(storeys: list[DataFrame], tree: str, tops: DataFrame, height: int) -> DataFrame:
    """Members of the lowest storey with whole proofs; ``tops(<tree>, above, ...)`` has those of the tree's roots."""
    kept = [c for c in tops.columns if c not in (tree, "above")]
    above = tops.withColumnRenamed(tree, "_tree").withColumn("_block", F.lit(0).cast("long"))
    for storey in reversed(storeys):
        # A null name is a tree like any other.
        joined = storey.drop("root").join(above, F.col(tree).eqNullSafe(F.col("_tree")) & (F.col("block") == F.col("_block")))
        proved = _prove(joined.drop("_tree", "_block"), height)
        above = proved.select(F.col(tree).alias("_tree"), F.col("position").alias("_block"), *kept,
                              F.col("proof").alias("above"))
    return proved


def merkle_proofs(leaves: DataFrame, tree: str, order: Sequence[str], digest: str,
                  height: int = BLOCK_LEVELS) -> DataFrame:
    """``leaves`` with ``subroot``, ``root`` and ``proof`` added.

    The leaves of each ``tree`` value (null is one too, and the first) are put
    in the order of the columns ``order`` and hashed to its ``subroot``;
    subroots in the order of their tree values are hashed to the ``root``.
    ``proof`` has one text for each level from the leaf up: the digests hashed
    there, with ``HERE`` in place of the one that leads to the leaf.
    :func:`folded` follows it.  ``height`` sets the size of blocks and changes no
    digest.  An empty table gives no rows.  ``leaves`` must
    have no columns named like the three new ones.
    """
    payload = [c for c in leaves.columns if c != tree]
    numbered = positional_index(leaves, [tree], order, name="_position")
    nodes = numbered.select(tree, F.col("_position").alias("position"), F.col(digest).alias("digest"),
                            F.struct(*payload).alias("_row"))
    own = _storeys(nodes, tree, ["_row"], height)
    subroots = own[-1].select(F.col(tree).alias("_name"), F.col("root").alias("digest"))
    ranked = positional_index(subroots, [], ["_name"], name="position").withColumn("_all", F.lit(0))
    top = _storeys(ranked, "_all", ["_name"], height)
    tops = top[-1].select("_all", F.col("root"), F.array().cast("array<string>").alias("above"))
    trees = _descend(top, "_all", tops, height).select(F.col("_name").alias(tree), F.col("digest").alias("subroot"), "root",
                                               F.col("proof").alias("above"))
    return _descend(own, tree, trees, height).select(tree, "_row.*", "subroot", "root", "proof")


def row_digest(*values: Column) -> Column:
    """SHA-256 (hex) of a row's values, each as its length in bytes, a colon and its text; ``-`` for null."""
    texts = [v.cast("string") for v in values]
    return F.sha2(F.concat(*(F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-"))
                             for t in texts)), 256)


def folded(leaf: Column, proof: Column) -> Column:
    """The root that a leaf digest and its proof lead to."""
    return F.aggregate(proof, leaf, lambda digest, level: F.sha2(F.replace(level, F.lit(HERE), digest), 256))


def dataset_manifest(docs: DataFrame, keep: Sequence[str] = (), height: int = BLOCK_LEVELS) -> DataFrame:
    """``doc_id, source, leaf, subroot, root, proof`` of each document, and the columns ``keep``.

    A leaf covers ``doc_id, source, lang, n_chars, text``.  The leaves of a
    source (null is one too) stand in the order of ``doc_id``.  Nulls have a
    digest of their own, different from empty texts.  Repeated rows are leaves
    of their own beside each other; rows that share a ``doc_id`` only are
    ordered by digest.  Other columns of ``docs`` change nothing.
    """
    leaf = row_digest(*(F.col(c) for c in ("doc_id", "source", "lang", "n_chars", "text")))
    leaves = written(docs.select("doc_id", "source", *keep, leaf.alias("leaf")), "manifest-leaves")
    return merkle_proofs(leaves, "source", ["doc_id", "leaf"], "leaf", height)


def manifest_report(spark: SparkSession, tables: str, height: int = BLOCK_LEVELS) -> DataFrame:
    """Proof of every ``documents`` row, tried on a copy in which half of the texts lost their line breaks.

    Columns: ``doc_id, leaf, subroot, root, proof_sha256`` (of the digests
    beside the path), ``folded_root`` and ``verified``, which is false for
    exactly those rows whose copy differs.
    """
    docs = read_table(spark, tables, "documents")
    text = F.when(F.crc32(F.col("doc_id").cast("string")) % 2 == 0, F.replace("text", F.lit("\n"), F.lit(""))) \
        .otherwise(F.col("text"))
    copy = row_digest(F.col("doc_id"), F.col("source"), F.col("lang"), F.col("n_chars"), text)
    proved = dataset_manifest(docs.withColumn("_copy", copy), keep=["_copy"], height=height)
    beside = F.replace(F.array_join("proof", ""), F.lit(HERE), F.lit(""))
    return proved.select("doc_id", "leaf", "subroot", "root", F.sha2(beside, 256).alias("proof_sha256"),
                         folded(F.col("_copy"), F.col("proof")).alias("folded_root")) \
        .withColumn("verified", F.col("folded_root") == F.col("root"))
