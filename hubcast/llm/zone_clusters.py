"""Exact k-means over whole numbers, with blocks of similar vectors decided by their bounds.

Vectors are ordered along a Hilbert curve and cut into blocks that store the
smallest and largest value of each component. The distance from that box to a
centroid bounds the distance of every vector inside, which leaves few centroids
to compare with. A block with one candidate is assigned without reading its
vectors: the sum it stores is all that the next centroid needs.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import erf
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from hubcast.llm.packing import hilbert_key
from hubcast.llm.shared import read_whole, staged
from hubcast.llm.vectors import directions

#: Vectors of a block.
BLOCK = 128
#: The curve runs through a grid of so many dimensions, with 2 to the power of BITS cells along each.
DIMENSIONS, BITS = 6, 8
#: Components are kept within this bound, so that every squared distance fits a 64-bit integer.
MOST = 1 << 27
ZONES = ("low binary, high binary, total binary, size bigint, vec_ids array<bigint>, cells binary")


class Clusters(NamedTuple):
    """``members`` has ``vec_id``, ``cluster`` and ``distance`` (squared); ``centroids`` one row for each."""

    members: DataFrame
    centroids: np.ndarray


def whole_cells(vectors: DataFrame, length: int, scale: int) -> DataFrame:
    """``vec_id`` and ``cells``, the scaled and floored components, of usable vectors."""
    v = F.col("embedding")
    bad = F.exists(v, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    cell = lambda x: F.greatest(F.lit(-MOST), F.least(F.lit(MOST), F.floor(x.cast("double") * scale))).cast("int")
    return vectors.where((F.size(v) == length) & ~bad).select("vec_id", F.transform(v, cell).alias("cells"))


def curve_keys(cells: np.ndarray) -> np.ndarray:
    """Place of each vector on the Hilbert curve, by its direction in a few random dimensions."""
    grid = np.random.default_rng(7).normal(size=(cells.shape[1], DIMENSIONS))
    flat = directions(cells.astype(np.float64) + 0.5) @ grid
    spread = 0.5 + 0.5 * np.vectorize(erf, otypes=[float])(flat / np.sqrt(2))
    return hilbert_key(np.minimum((spread * 2 ** BITS).astype(np.int64), 2 ** BITS - 1))


def cells_of(column: pa.Array, length: int) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(-1, length)


def zones(kept: DataFrame, length: int) -> DataFrame:
    """The vectors in blocks along the curve, each with its bounds, its sum and its rows."""
    def keyed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(curve_keys(cells_of(batch.column(1), length)))],
                                             names=["vec_id", "cells", "curve"])

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, BLOCK):
                part = batch.slice(at, BLOCK)
                cells = cells_of(part.column(1), length)
                yield pa.RecordBatch.from_pylist([{
                    "low": cells.min(axis=0).tobytes(), "high": cells.max(axis=0).tobytes(),
                    "total": cells.sum(axis=0, dtype=np.int64).tobytes(), "size": len(cells),
                    "vec_ids": part.column(0), "cells": cells.tobytes()}], schema)

    schema = pa.schema([("low", pa.binary()), ("high", pa.binary()), ("total", pa.binary()), ("size", pa.int64()),
                        ("vec_ids", pa.list_(pa.int64())), ("cells", pa.binary())])
    order = ["curve", F.xxhash64("vec_id", "cells")]
    ranges = int(kept.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return (kept.mapInArrow(keyed, "vec_id bigint, cells array<int>, curve bigint")
            .repartitionByRange(ranges, *order).sortWithinPartitions(*order)
            .select("vec_id", "cells").mapInArrow(cut, ZONES))


def candidates(low: np.ndarray, high: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """Numbers of the centroids that can be nearest to a vector between ``low`` and ``high``.

    One whose least distance to the box exceeds another's greatest cannot.
    """
    gap = np.maximum(0, np.maximum(low - centroids, centroids - high))
    reach = np.maximum(np.abs(centroids - low), np.abs(high - centroids))
    return np.flatnonzero((gap ** 2).sum(axis=1) <= (reach ** 2).sum(axis=1).min())


def nearest_centroid(cells: np.ndarray, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Row of the nearest centroid for each vector, ties to the first, and the squared distance."""
    gap = cells[:, None, :].astype(np.int64) - centroids[None, :, :]
    distance = np.einsum("vcx,vcx->vc", gap, gap)
    nearest = distance.argmin(axis=1)
    return nearest, distance[np.arange(len(cells)), nearest]


def block_rows(batches: Iterator[pa.RecordBatch], centroids: np.ndarray) -> Iterator[tuple[dict, np.ndarray]]:
    """Each block with its candidate centroids."""
    for batch in batches:
        for i in range(batch.num_rows):
            row = {name: batch.column(name)[i] for name in batch.schema.names}
            low, high = (np.frombuffer(row[name].as_buffer(), np.int32).astype(np.int64) for name in ("low", "high"))
            yield row, candidates(low, high, centroids)


def next_centroids(blocks: DataFrame, centroids: np.ndarray) -> np.ndarray:
    """Floored means of the vectors nearest to each centroid; one without vectors stays.

    Tasks send only their sums, as many as the centroids have components.
    """
    k, length = centroids.shape

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, size = np.zeros((k, length), np.int64), np.zeros(k, np.int64)
        for row, near in block_rows(batches, centroids):
            if len(near) == 1:
                total[near[0]] += np.frombuffer(row["total"].as_buffer(), np.int64)
                size[near[0]] += row["size"].as_py()
                continue
            cells = np.frombuffer(row["cells"].as_buffer(), np.int32).reshape(-1, length)
            cluster = near[nearest_centroid(cells, centroids[near])[0]]
            np.add.at(total, cluster, cells)
            size += np.bincount(cluster, minlength=k)
        cluster, component = np.divmod(np.arange(k * length), length)
        yield pa.RecordBatch.from_pydict({"cluster": cluster, "component": component,
                                          "total": total.ravel(), "size": size[cluster]})

    found = (blocks.mapInArrow(run, "cluster bigint, component bigint, total bigint, size bigint")
             .groupBy("cluster", "component").agg(F.sum("total").alias("total"), F.sum("size").alias("size"))
             .orderBy("cluster", "component").toArrow())
    total, size = (found[name].to_numpy().reshape(k, length) for name in ("total", "size"))
    return np.where(size > 0, total // np.maximum(1, size), centroids)


def cluster(vectors: DataFrame, k: int = 16, rounds: int = 3, length: int = 64, scale: int = 64) -> Clusters:
    """Assign ``vectors`` (``vec_id``, ``embedding``) to ``k`` centroids after ``rounds`` of k-means.

    Components are multiplied by ``scale`` and floored, and all sums and
    distances are exact whole numbers. Vectors that are null, have another
    length or hold null or non-finite components are left out; components
    beyond 2 to the power of 27 count as that. The start is the ``k`` vectors
    whose ids hash lowest; with fewer vectors there are fewer centroids, and
    with none there are none. Repeated rows count each.
    """
    kept = whole_cells(vectors, length, scale)
    hashed = F.sha2(F.concat(F.lit("1:"), F.col("vec_id").cast("string")), 256)
    start = kept.orderBy(hashed.asc_nulls_last(), "cells").limit(k).select("cells").collect()
    centroids = np.array([row[0] for row in start], np.int64).reshape(-1, length)
    if not len(centroids):
        return Clusters(vectors.sparkSession.createDataFrame([], "vec_id bigint, cluster int, distance bigint"), centroids)
    blocks = staged(zones(kept, length), "zones")
    for _ in range(rounds):
        centroids = next_centroids(blocks, centroids)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row, near in block_rows(batches, centroids):
            cells = np.frombuffer(row["cells"].as_buffer(), np.int32).reshape(-1, length)
            nearest, distance = nearest_centroid(cells, centroids[near])
            yield pa.RecordBatch.from_arrays([row["vec_ids"].values, pa.array(near[nearest].astype(np.int32)),
                                              pa.array(distance)], names=["vec_id", "cluster", "distance"])

    return Clusters(blocks.mapInArrow(run, "vec_id bigint, cluster int, distance bigint"), centroids)


def clustered_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """The cluster of every 64-component embedding, with the inertia and a digest of its centroid."""
    found = cluster(read_whole(spark, root, "embeddings"))
    members = staged(found.members, "clusters")
    digests = spark.createDataFrame([(i, ",".join(map(str, row))) for i, row in enumerate(found.centroids.tolist())],
                                    "cluster int, centroid string")
    inertia = members.groupBy("cluster").agg(F.sum("distance").alias("cluster_inertia"))
    about = inertia.join(digests, "cluster").select(
        "cluster", "cluster_inertia", F.sum("cluster_inertia").over(Window.partitionBy(F.lit(0))).alias("inertia"),
        F.sha2("centroid", 256).alias("centroid_sha256"))  # one row for each centroid
    return members.join(F.broadcast(about), "cluster").select(
        "vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")
