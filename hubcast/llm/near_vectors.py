"""Near-duplicate vectors through a forest of random-projection trees.

Each tree splits the vectors of a label again and again at the median of a
random projection. Vectors close to a cut go to both sides, so that near pairs
are seldom parted, and what one tree parts another keeps. Vectors are compared
within leaves and verified by cosine. Equal vectors enter the forest once. The
links found join vectors into components, and within each component every
vector's links are counted exactly, in blocks where a component is large.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F

from hubcast.llm.components import connected_components
from hubcast.llm.shared import in_blocks, read_whole, staged
from hubcast.llm.vectors import directions, matrix, usable

TREES = 4
LEAF = 256
#: Rows that one task holds: larger groups are cut by shared splits first, then in blocks.
MOST_ROWS = 20_000
#: Vectors that the shared splits are fitted on at most.
SAMPLE = 20_000
#: Half the overlap at a cut, in standard deviations of a linked pair's projected distance.
SPILL = 1.25


def overlap(cosine: float, dimensions: int) -> float:
    """How far beyond a cut vectors are copied, for pairs at ``cosine`` or above."""
    return SPILL * np.sqrt(max(0.0, 2 - 2 * cosine) / dimensions)


def split(units: np.ndarray, draw: np.random.Generator, spill: float) -> tuple[np.ndarray, float]:
    """A random direction and the median of the projections on it."""
    direction = draw.normal(size=units.shape[1])
    direction /= np.linalg.norm(direction)
    return direction, float(np.median(units @ direction))


def leaves(units: np.ndarray, spill: float, draw: np.random.Generator) -> Iterator[np.ndarray]:
    """Row numbers of each leaf. A crowd that no split divides stays one leaf."""
    waiting = [np.arange(len(units))]
    while waiting:
        rows = waiting.pop()
        for _ in range(3 if len(rows) > LEAF else 0):
            direction, cut = split(units[rows], draw, spill)
            at = units[rows] @ direction
            sides = [rows[at <= cut + spill], rows[at >= cut - spill]]
            if max(map(len, sides)) < 0.9 * len(rows):
                waiting += sides
                break
        else:
            yield rows


def spanning_links(units: np.ndarray, cosine: float) -> tuple[np.ndarray, np.ndarray]:
    """Links that connect all rows within ``cosine``: each member with the first of its component."""
    ends, roots, rest = [], [], np.arange(len(units))
    while len(rest) > 1:
        root, reached, rest = rest[0], rest[:1], rest[1:]
        while len(reached) and len(rest):
            step = max(1, (1 << 21) // len(rest))
            near = (units[reached[:step]] @ units[rest].T >= cosine).any(axis=0)
            ends.append(rest[near])
            roots.append(np.full(near.sum(), root))
            reached, rest = np.concatenate([reached[step:], rest[near]]), rest[~near]
    none = np.zeros(0, np.int64)
    return np.concatenate([none, *ends]), np.concatenate([none, *roots])


def shared_splits(points: DataFrame, depth: int, spill: float) -> list[list[tuple[np.ndarray, float]]]:
    """The upper ``depth`` levels of each tree, from a bounded sample of all vectors."""
    sample = points.orderBy(F.xxhash64("point")).limit(SAMPLE).select("embedding").toArrow()
    units, trees = directions(matrix(sample["embedding"])), []
    for tree in range(TREES):
        draw, nodes, held = np.random.default_rng(tree), [], [np.arange(len(units))]
        for _ in range(2 ** depth - 1):
            rows = held.pop(0)
            direction, cut = split(units[rows if len(rows) else slice(None)], draw, spill)
            at = units[rows] @ direction
            nodes.append((direction, cut))
            held += [rows[at <= cut], rows[at > cut]]
        trees.append(nodes)
    return trees


def in_cells(points: DataFrame, cosine: float, dimensions: int, most: int) -> DataFrame:
    """Copy each vector to its cells: one or more for every tree."""
    largest = points.groupBy("label").count().agg(F.max("count")).first()[0] or 0
    depth = min(10, max(0, int(np.ceil(np.log2(max(1, largest) / most)))))
    if not depth:
        return points.withColumns({"tree": F.explode(F.sequence(F.lit(0), F.lit(TREES - 1))), "cell": F.lit(0)})
    spill = overlap(cosine, dimensions)
    trees = points.sparkSession.sparkContext.broadcast(shared_splits(points, depth, spill))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            units = directions(matrix(batch.column("embedding")))
            for tree, nodes in enumerate(trees.value):
                held = [np.arange(len(units))]
                for direction, cut in nodes:
                    rows = held.pop(0)
                    at = units[rows] @ direction
                    held += [rows[at <= cut + spill], rows[at >= cut - spill]]
                rows = np.concatenate(held)
                cells = np.repeat(np.arange(len(held)), list(map(len, held)))
                yield pa.RecordBatch.from_arrays(
                    [*batch.take(pa.array(rows)).columns, pa.array(np.full(len(rows), tree, np.int32)),
                     pa.array(cells.astype(np.int32))], names=[*batch.schema.names, "tree", "cell"])

    return points.mapInArrow(run, points.select("*", F.lit(0).alias("tree"), F.lit(0).alias("cell")).schema)


def near_links(points: DataFrame, cosine: float, dimensions: int, most: int) -> DataFrame:
    """Links ``a``, ``b`` between points of one label, found in any tree."""
    spill = overlap(cosine, dimensions)

    def run(key: tuple, group: pa.Table) -> pa.Table:
        units, point = directions(matrix(group["embedding"])), group["point"].to_numpy()
        found = [np.zeros((2, 0), np.int64)]
        for rows in leaves(units, spill, np.random.default_rng(key[1].as_py())):
            found.append(point[rows[np.stack(spanning_links(units[rows], cosine))]])
        a, b = np.concatenate(found, axis=1)
        return pa.table({"a": a, "b": b})

    cells = in_cells(points.select("label", "point", "embedding"), cosine, dimensions, most)
    return (in_blocks(cells, ["label", "tree", "cell"], "point", most)
            .groupBy("label", "tree", "cell", "left", "right").applyInArrow(run, "a bigint, b bigint"))


def link_counts(members: DataFrame, cosine: float, most: int) -> DataFrame:
    """How many vectors each ``point`` links to among the other points of its ``component``."""
    def run(key: tuple, group: pa.Table) -> pa.Table:
        units, copies = directions(matrix(group["embedding"])), group["copies"].to_numpy().astype(float)
        block, (left, right) = group["block"].to_numpy(), (k.as_py() for k in key[1:])
        links = np.zeros(len(units))
        step = max(1, (1 << 21) // len(units))
        for i in range(0, len(units), step):
            near = units[i:i + step] @ units.T >= cosine
            if left != right:  # pairs within a block are counted where the block meets itself
                near &= block[i:i + step, None] != block[None, :]
            near[np.arange(len(near)), np.arange(i, i + len(near))] = False
            links[i:i + step] = near @ copies
        return pa.table({"point": group["point"], "links": links.astype(np.int64)})

    return (in_blocks(members, ["component"], "point", most).groupBy("component", "left", "right")
            .applyInArrow(run, "point bigint, links bigint").groupBy("point").agg(F.sum("links").alias("links")))


def near_duplicates(vectors: DataFrame, cosine: float = 0.98, most: int = MOST_ROWS) -> DataFrame:
    """``vec_id``, ``n_links``, ``component_id`` and ``kept`` for every row of ``vectors``.

    Rows without a label or a direction link with nothing. Repeated rows are
    vectors of their own that link with each other. Vectors of other lengths
    than the most common one must not occur.
    """
    able = F.col("label").isNotNull() & usable("embedding")
    points = staged(vectors.where(able).groupBy("label", "embedding").agg(
        F.min("vec_id").alias("first"), F.count(F.lit(1)).alias("copies"))
        .withColumn("point", F.monotonically_increasing_id()), "vectors")
    dimensions = points.agg(F.max(F.size("embedding"))).first()[0] or 1
    joined = staged(connected_components(near_links(points, cosine, dimensions, most), "a", "b"), "components")
    members = points.join(joined, points["point"] == joined["node"]).drop("node")
    smallest = members.groupBy("component").agg(F.min("first").alias("component_id"))
    linked = (members.select("point", "component").join(smallest, "component")
              .join(link_counts(members, cosine, most), "point").select("point", "component_id", "links"))
    placed = points.join(linked, "point", "left").select(
        F.col("label").alias("of_label"), F.col("embedding").alias("of_embedding"),
        (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("n_links"),
        F.coalesce("component_id", "first").alias("component_id"))
    found = vectors.select("vec_id", "label", "embedding").join(placed, able & (F.col("label") == F.col(
        "of_label")) & (F.col("embedding") == F.col("of_embedding")), "left")
    component = F.coalesce("component_id", "vec_id")
    return found.select("vec_id", F.coalesce("n_links", F.lit(0)).cast("bigint").alias("n_links"),
                        component.alias("component_id"), F.col("vec_id").eqNullSafe(component).alias("kept"))


def near_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """Links and components of all embeddings with equal labels at cosine 0.98 or above."""
    return near_duplicates(read_whole(spark, root, "embeddings"))
