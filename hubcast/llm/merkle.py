"""A dataset manifest: one hash tree over all rows, with a proof and a version for each row.

Rows are leaves, grouped into trees (one for each source), and every three
neighbours hash to their parent until one node is left; the trees' roots are
the leaves of a last tree. Trees are persistent: a changed leaf makes a new
version that copies the leaf's ancestors and shares all other nodes.

Aligned blocks of 3 to the power of 7 leaves are whole subtrees, which tasks
hash side by side. Their tops are the leaves of the next blocks, and so on up
to the root; a version that leaves its block goes on in the blocks above.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from hubcast.llm.shared import placed, read_whole, staged
from hubcast.llm.subwords import fold

WAYS = 3
#: Levels that one task hashes at a time, and the leaves below their top.
LEVELS = 7
#: Stands for the node itself in a step of a path.
SELF = "*"
BLOCKS = ("tree string, place bigint, group_rows bigint, doc_ids array<bigint>, leaves array<string>, "
          "changes array<string>, leaf string")
PATHS = ("tree string, place bigint, doc_id bigint, leaf string, way array<string>, version array<string>, "
         "subroot string, root string")


def digest(text: str) -> str:
    return sha256(text.encode()).hexdigest()


def row_digest(columns: list[Column]) -> Column:
    """Hash of a row: each value as its length in bytes, a colon and the value, or ``-`` if it is null."""
    text = [c.cast("string") for c in columns]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(c).cast("string"), F.lit(":"), c), F.lit("-"))
                             for c in text]), 256)


def subtree(leaves: list[str], levels: int | None) -> list[list[str]]:
    """Nodes by level, the leaves first; ``levels`` levels above them, or up to a single node."""
    nodes = [leaves]
    while len(nodes) <= levels if levels is not None else len(nodes[-1]) > 1:
        below = nodes[-1]
        nodes.append([digest("".join(below[i:i + WAYS])) for i in range(0, len(below), WAYS)])
    return nodes


def steps(nodes: list[list[str]], place: int) -> list[str]:
    """The way from a leaf to the top: at each level its siblings' digests, with ``SELF`` in its own place."""
    way = []
    for level in nodes[:-1]:
        first = place - place % WAYS
        run = level[first:first + WAYS]
        run[place - first] = SELF
        way.append("".join(run))
        place //= WAYS
    return way


def copied(leaf: str, way: list[str]) -> list[str]:
    """The nodes that a version with this ``leaf`` has of its own: the leaf and its ancestors."""
    path = [leaf]
    for step in way:
        path.append(digest(step.replace(SELF, path[-1])))
    return path


def blocks_of(nodes: DataFrame) -> DataFrame:
    """One row for each aligned block of ``nodes``: what it holds, and its top as ``leaf`` of the blocks above."""
    most = WAYS ** LEVELS

    def run(block: pa.Table) -> pa.Table:
        block = block.sort_by("place")
        first, rows = block["place"][0].as_py() // most, block["group_rows"][0].as_py()
        leaves = block["leaf"].to_pylist()
        top = subtree(leaves, LEVELS if rows > most else None)[-1][0]
        return pa.table({"tree": block["tree"][:1], "place": [first], "group_rows": [-(-rows // most)],
                         "doc_ids": [block["doc_id"].to_pylist()], "leaves": [leaves],
                         "changes": [block["changed"].to_pylist()], "leaf": [top]},
                        schema=pa.schema([("tree", pa.string()), ("place", pa.int64()), ("group_rows", pa.int64()),
                                          ("doc_ids", pa.list_(pa.int64())), ("leaves", pa.list_(pa.string())),
                                          ("changes", pa.list_(pa.string())), ("leaf", pa.string())]))

    return nodes.groupBy("tree", F.floor(F.col("place") / most)).applyInArrow(run, BLOCKS)


def continued(blocks: DataFrame, above: DataFrame) -> DataFrame:
    """The nodes of ``blocks``, each with its whole way up and the version that its change makes.

    ``above`` has the way on from each block's top, which all nodes in the block share.
    """
    most = WAYS ** LEVELS

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                row = batch.slice(i, 1).to_pylist()[0]
                nodes = subtree(row["leaves"], LEVELS if row["group_rows"] > 1 else None)
                n = len(row["leaves"])
                ways = [steps(nodes, place) + row["way"] for place in range(n)]
                yield pa.RecordBatch.from_arrays(
                    [pa.array([row["tree"]] * n, pa.string()), pa.array(range(row["place"] * most, row["place"] * most + n)),
                     pa.array(row["doc_ids"], pa.int64()), pa.array(row["leaves"]), pa.array(ways, pa.list_(pa.string())),
                     pa.array([copied(new or old, way) for old, new, way in zip(row["leaves"], row["changes"], ways)]),
                     pa.array([row["subroot"]] * n), pa.array([row["root"]] * n)],
                    names=["tree", "place", "doc_id", "leaf", "way", "version", "subroot", "root"])

    above = above.select(F.col("tree").alias("tree_"), F.col("place").alias("place_"), "way", "subroot", "root")
    return (blocks.join(above, F.col("tree").eqNullSafe(F.col("tree_")) & (F.col("place") == F.col("place_")))
            .drop("tree_", "place_").mapInArrow(run, PATHS))


def way_up(blocks: DataFrame) -> DataFrame:
    """``tree``, ``place``, ``way``, ``subroot`` and ``root`` of each block: from its top to that of its tree."""
    if blocks.where("group_rows > 1").isEmpty():
        return blocks.select("tree", "place", F.array().cast("array<string>").alias("way"),
                             F.col("leaf").alias("subroot"), F.col("leaf").alias("root"))
    upper = staged(blocks_of(_unchanged(blocks)), "upper-nodes")
    return continued(upper, way_up(upper)).select("tree", "place", "way", "subroot", "root")


def _unchanged(nodes: DataFrame) -> DataFrame:
    return nodes.select("tree", "place", "group_rows", F.lit(None).cast("bigint").alias("doc_id"), "leaf",
                        F.lit(None).cast("string").alias("changed"))


def manifest(leaves: DataFrame) -> DataFrame:
    """The proof and the version of every leaf in the tree over all of them.

    ``leaves`` has ``tree`` (null is a tree of its own, the first), ``doc_id``
    (their order, nulls first, equal ids by digest), ``leaf`` (a digest) and
    ``changed`` (the leaf's new digest, or null). Other columns play no part; an
    empty table gives an empty one. Returned for each leaf:

    - ``way``: the steps up to the root, each the digests that are hashed there, with ``*`` for the node itself
    - ``version``: the digests of the leaf and its ancestors after its change; the last is the new root
    - ``subroot`` and ``root``: the top of its tree and of all, without any change
    """
    named = leaves.select("tree", "doc_id", "leaf", "changed")
    blocks = staged(blocks_of(placed(named, "tree", ["doc_id", "leaf"], "leaves")), "nodes")
    inside = staged(way_up(blocks), "ways")
    trees = inside.where("place = 0").select(F.lit("").alias("all"), F.col("tree").alias("source"), "subroot")
    ranked = placed(trees, "all", ["source"], "trees")
    top = staged(blocks_of(_unchanged(ranked.select(F.col("all").alias("tree"), "place", "group_rows",
                                                    F.col("subroot").alias("leaf")))), "top-nodes")
    over = continued(top, way_up(top)).select("place", F.col("way").alias("on"), F.col("root").alias("top"))
    over = ranked.select("source", "place").join(over, "place").drop("place")
    above = inside.join(over, F.col("tree").eqNullSafe(F.col("source"))).select(
        "tree", "place", F.concat("way", "on").alias("way"), "subroot", F.col("top").alias("root"))
    return continued(blocks, above).select("doc_id", "leaf", "way", "version", "subroot", "root")


def document_manifest(spark: SparkSession, root: str) -> DataFrame:
    """Prove every document against the manifest, half of them after their line ends were removed.

    Documents whose id has an even checksum lose the line ends of their text. A
    document is verified if its version still has the manifest's root.
    """
    docs = read_whole(spark, root, "documents")
    joined = F.replace("text", F.lit("\n"), F.lit(""))
    fields = ["doc_id", "source", "lang", "n_chars"]
    tampered = (fold("doc_id", 2) == 0) & F.contains("text", F.lit("\n"))
    found = manifest(docs.select(
        F.col("source").alias("tree"), "doc_id", row_digest([F.col(c) for c in [*fields, "text"]]).alias("leaf"),
        F.when(tampered, row_digest([*[F.col(c) for c in fields], joined])).alias("changed")))
    return found.select(
        "doc_id", "leaf", "subroot", "root",
        F.sha2(F.replace(F.array_join("way", ""), F.lit(SELF), F.lit("")), 256).alias("proof_sha256"),
        F.element_at("version", -1).alias("folded_root"),
        (F.element_at("version", -1) == F.col("root")).alias("verified"))
