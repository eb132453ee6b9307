"""Approximate nearest neighbours with a hierarchical k-means tree.

The tree is fitted on a bounded sample and every vector is filed in a leaf. A
query walks the tree best bin first: a priority queue always opens the branch
whose centre is nearest to it, which puts the leaves in order. How many leaves
a search visits is widened until a set of trial queries, whose true neighbours
are known from a full comparison, finds the wanted share of them.
"""

from __future__ import annotations

from collections.abc import Iterator
from heapq import heappop, heappush
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from hubcast.llm.shared import read_whole, staged
from hubcast.llm.vectors import directions, matrix, usable

#: Vectors that the tree is fitted on at most, and children of a node.
SAMPLE = 20_000
BRANCHES = 12
#: A leaf holds at most so many sampled vectors, or this share of the sample if that is more:
#: leaves grow with the data, not their number, and so a query's visits stay few.
LEAF, LEAF_SHARE = 100, 0.01
#: Trial queries for calibration, and the share of their true neighbours that must be found.
TRIALS = 200
RECALL = 0.97
#: Vectors and queries that meet in one task.
MOST_ROWS, MOST_QUERIES = 20_000, 4_000


class Node(NamedTuple):
    """Centres of the children, and for each its node number, or minus its leaf number less one."""

    centres: np.ndarray
    children: list[int]


def k_means(units: np.ndarray, k: int, draw: np.random.Generator) -> tuple[np.ndarray, np.ndarray]:
    """Centres on the unit sphere and the cluster of each row."""
    centres = units[draw.choice(len(units), k, replace=False)]
    for _ in range(8):
        cluster = (units @ centres.T).argmax(axis=1)
        total = np.stack([units[cluster == c].sum(axis=0) for c in range(k)])
        norm = np.linalg.norm(total, axis=1, keepdims=True)
        centres = np.where(norm > 1e-12, total / np.maximum(norm, 1e-12), centres)
    return centres, (units @ centres.T).argmax(axis=1)


def build_tree(units: np.ndarray, seed: int = 5) -> list[Node]:
    """Nodes of the tree, the root first. Equal vectors stay together in one leaf."""
    most = max(LEAF, int(LEAF_SHARE * len(units)))
    draw, nodes, leaf, waiting = np.random.default_rng(seed), [], 0, [(np.arange(len(units)), None)]
    while waiting:
        rows, place = waiting.pop(0)
        number = len(nodes)
        centres, cluster = k_means(units[rows], min(BRANCHES, len(rows)), draw)
        nodes.append(Node(centres, []))
        if place:
            nodes[place[0]].children[place[1]] = number
        for c in range(len(centres)):
            inside = rows[cluster == c]
            if most < len(inside) < len(rows):
                nodes[number].children.append(0)
                waiting.append((inside, (number, c)))
            else:
                leaf += 1
                nodes[number].children.append(-leaf)
    return nodes


def file_vectors(nodes: list[Node], units: np.ndarray) -> np.ndarray:
    """The leaf of each row: down the tree, always to the nearest centre."""
    at = np.zeros(len(units), np.int64)
    while (inner := np.flatnonzero(at >= 0)).size:
        for number in np.unique(at[inner]):
            rows = inner[at[inner] == number]
            nearest = (units[rows] @ nodes[number].centres.T).argmax(axis=1)
            at[rows] = np.array(nodes[number].children)[nearest]
    return -at - 1


def best_bins(nodes: list[Node], unit: np.ndarray, most: int, sizes: dict[int, int] | None = None,
              rows: int = 0) -> list[int]:
    """The first ``most`` leaves in the order in which the priority queue reaches them.

    With the ``sizes`` of the leaves, the walk goes on until they hold ``rows`` vectors.
    """
    queue, found, held = [(0.0, 0)], [], 0
    while queue and (len(found) < most or held < rows):
        _, number = heappop(queue)
        if number < 0:
            found.append(-number - 1)
            held += sizes.get(-number - 1, 0) if sizes else 0
        else:
            for closeness, child in zip(nodes[number].centres @ unit, nodes[number].children):
                heappush(queue, (-closeness, child))
    return found


def top(query: np.ndarray, units: np.ndarray, ids: np.ndarray, scores: np.ndarray,
        k: int) -> tuple[np.ndarray, np.ndarray]:
    """Places and scores of the ``k`` rows nearest to ``query``, ties to the smaller id.

    Rows with score minus infinity take no part. ``scores`` from a matrix product
    may differ in the last bit between equal rows, so all rows about as near as
    the last one are scored again one by one.
    """
    least = np.partition(scores, -k)[-k] - 1e-12 if len(scores) > k else -np.inf
    kept = np.flatnonzero((scores >= least) & (scores > -np.inf))
    exact = (units[kept] * query).sum(axis=1)
    order = np.lexsort((ids[kept], -exact))[:k]
    return kept[order], exact[order]


def compare(query_ids: np.ndarray, queries: np.ndarray, ids: np.ndarray, vectors: np.ndarray, k: int) -> dict:
    """The ``k`` nearest of ``vectors`` for each query by cosine, its own id left out."""
    units, found = directions(vectors), []
    for at in range(0, len(queries), 256):
        asked = directions(queries[at:at + 256])
        near = asked @ units.T
        near[query_ids[at:at + 256, None] == ids[None, :]] = -np.inf
        for query, unit, scores in zip(query_ids[at:at + 256], asked, near):
            best, exact = top(unit, units, ids, scores, k)
            found.append((np.full(len(best), query), ids[best], exact, best))
    parts = [np.concatenate(x) for x in zip(*found)] if found else [np.zeros(0, np.int64)] * 4
    return dict(zip(("query_id", "vec_id", "score", "place"), parts))


def calibrate(nodes: list[Node], filed: DataFrame, trials: pa.Table, k: int) -> int:
    """Leaves to visit so that the trial queries find ``RECALL`` of their true neighbours."""
    ids, queries = trials["vec_id"].to_numpy(), matrix(trials["embedding"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            best = compare(ids, queries, batch.column("vec_id").to_numpy(), matrix(batch.column("embedding")), k)
            leaf = batch.column("leaf").to_numpy()[best.pop("place").astype(np.int64)]
            yield pa.RecordBatch.from_pydict({**best, "leaf": leaf.astype(np.int64)})

    near = filed.mapInArrow(run, "query_id bigint, vec_id bigint, score double, leaf bigint")
    true = nearest_of(near, k).select("query_id", "leaf").toPandas()
    leaves = sum(c < 0 for node in nodes for c in node.children)
    visits = {q: {leaf: i for i, leaf in enumerate(best_bins(nodes, u, leaves))}
              for q, u in zip(ids, directions(queries))}
    needed = np.sort([visits[q][leaf] + 1 for q, leaf in zip(true["query_id"], true["leaf"])])
    return int(needed[min(len(needed) - 1, int(np.ceil(RECALL * len(needed))))]) if len(needed) else leaves


def nearest_of(found: DataFrame, k: int) -> DataFrame:
    """The ``k`` best rows of each query, ranked from 1."""
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def nearest(vectors: DataFrame, queries: DataFrame, k: int = 5) -> DataFrame:
    """``query_id``, ``rank``, ``vec_id`` and ``score`` (cosine) of each query's ``k`` nearest vectors.

    Both tables have ``vec_id`` and ``embedding``. Rows without an id or a
    direction take no part; repeated queries are answered once. Leaves and
    query sets too large for a task are cut into parts that all meet.
    """
    able = usable("embedding") & F.col("vec_id").isNotNull()
    shape = "query_id bigint, vec_id bigint, score double"
    stored = staged(vectors.where(able).select("vec_id", "embedding"), "vectors")
    asked = queries.where(able).select("vec_id", "embedding").dropDuplicates(["vec_id"])
    sample = stored.orderBy(F.xxhash64("vec_id"), "vec_id").limit(SAMPLE).toArrow()
    if not sample.num_rows:
        return vectors.sparkSession.createDataFrame([], "query_id bigint, rank int, vec_id bigint, score double")
    tree = vectors.sparkSession.sparkContext.broadcast(build_tree(directions(matrix(sample["embedding"]))))

    def file(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            leaf = file_vectors(tree.value, directions(matrix(batch.column("embedding"))))
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(leaf)], names=["vec_id", "embedding", "leaf"])

    filed = staged(stored.mapInArrow(file, stored.withColumn("leaf", F.lit(0).cast("bigint")).schema), "leaves")
    trials = asked.orderBy(F.xxhash64(F.lit("trial"), "vec_id"), "vec_id").limit(TRIALS).toArrow()
    visits = calibrate(tree.value, filed, trials, k)
    sizes = {r["leaf"]: r["count"] for r in filed.groupBy("leaf").count().collect()}  # as many as the tree has leaves

    def route(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            bins = [best_bins(tree.value, u, visits, sizes, k + 1)
                    for u in directions(matrix(batch.column("embedding")))] if batch.num_rows else []
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(bins, pa.list_(pa.int64()))],
                                             names=["vec_id", "embedding", "leaves"])

    routed = asked.mapInArrow(route, asked.withColumn("leaves", F.array(F.lit(0).cast("bigint"))).schema)
    visiting = staged(routed.select("vec_id", "embedding", F.explode("leaves").alias("leaf")), "visits")

    def parts(rows: DataFrame, most: int, name: str) -> DataFrame:
        return rows.groupBy("leaf").agg(F.ceil(F.count(F.lit(1)) / most).alias(name))

    cuts = parts(filed, MOST_ROWS, "rows").join(parts(visiting, MOST_QUERIES, "queries"), "leaf")

    def dealt(rows: DataFrame, own: str, other: str) -> DataFrame:
        """Each row in its own part, once for every part of the other side."""
        return (rows.join(cuts, "leaf").withColumn(f"{own}_part", F.pmod(F.xxhash64("vec_id"), F.col(own)))
                .withColumn(f"{other}_part", F.explode(F.sequence(F.lit(0).cast("bigint"), F.col(other) - 1)))
                .drop("rows", "queries").groupBy("leaf", "rows_part", "queries_part"))

    def search(asking: pa.Table, leaf: pa.Table) -> pa.Table:
        best = compare(asking["vec_id"].to_numpy(), matrix(asking["embedding"]), leaf["vec_id"].to_numpy(),
                       matrix(leaf["embedding"]), k) if asking.num_rows and leaf.num_rows else compare(
            *[np.zeros(0, np.int64)] * 2, np.zeros(0, np.int64), np.zeros((0, 1)), k)
        return pa.table({"query_id": best["query_id"].astype(np.int64), "vec_id": best["vec_id"].astype(np.int64),
                         "score": best["score"].astype(float)})

    found = dealt(visiting, "queries", "rows").cogroup(dealt(filed, "rows", "queries")).applyInArrow(search, shape)
    return nearest_of(found, k).select("query_id", "rank", "vec_id", "score")


def nearest_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """Five nearest neighbours among all embeddings for every fiftieth id."""
    vectors = read_whole(spark, root, "embeddings")
    return nearest(vectors, vectors.where("vec_id % 50 = 0"))
