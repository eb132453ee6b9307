"""Positions in an ordered list and top-k reports."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F

from hubcast.session import ensure_checkpoint_dir


def number_rows(df: DataFrame, order: list[Column], name: str = "position",
                bounded: bool = False) -> DataFrame:
    """Number rows 1, 2, ... in ``order`` (which must be a total order).

    ``bounded=True`` is for lists with a known small bound (one day's board at
    one hub, one forecast page): a single ordered window is cheapest there.

    Otherwise the list is range-partitioned and sorted across the cluster and
    pinned with ``checkpoint`` (so the sampled ranges cannot change between
    passes). Each row's position is the row count of all earlier ranges (a
    table with one row per partition) plus its index within its own range,
    read from ``monotonically_increasing_id``. No task holds more than its
    range and no row leaves the JVM.
    """
    if bounded:
        return df.select(F.row_number().over(Window.orderBy(*order)).alias(name), *df.columns)
    spark = df.sparkSession
    ensure_checkpoint_dir(spark)
    parts = max(1, int(spark.conf.get("spark.sql.shuffle.partitions")))
    pinned = (df.repartitionByRange(parts, *order).sortWithinPartitions(*order)
              .withColumn("_id", F.monotonically_increasing_id())
              .checkpoint(eager=True))
    part = F.shiftrightunsigned("_id", 33)
    counts = pinned.groupBy(part.alias("_p")).agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.select("_p", F.coalesce(F.sum("_n").over(
        Window.orderBy("_p").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
        .alias("_off"))
    within = F.col("_id").bitwiseAND(F.lit((1 << 33) - 1))
    numbered = pinned.withColumn("_p", part).join(F.broadcast(offsets), "_p")
    return numbered.select((F.col("_off") + within + 1).cast("int").alias(name), *df.columns)


def number_in_scan_order(df: DataFrame, name: str = "line_no") -> DataFrame:
    """Number the rows of a plain file scan 1, 2, ... in file order.

    A single file is split into partitions in offset order and read the same
    way every time, so ``monotonically_increasing_id`` (partition index and
    position within it) plus the row count of all earlier partitions gives
    each row its place. Only one row per partition meets in a window.
    """
    ided = df.withColumn("_id", F.monotonically_increasing_id())
    part = F.shiftrightunsigned("_id", 33)
    counts = ided.groupBy(part.alias("_p")).agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.select("_p", F.coalesce(F.sum("_n").over(
        Window.orderBy("_p").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
        .alias("_off"))
    within = F.col("_id").bitwiseAND(F.lit((1 << 33) - 1))
    return (ided.withColumn("_p", part).join(F.broadcast(offsets), "_p")
            .select((F.col("_off") + within + 1).alias(name), *df.columns))


def top_k(df: DataFrame, order: list[Column], k: int, name: str = "rank") -> DataFrame:
    """The first ``k`` rows under ``order``, numbered from 1.

    ``orderBy().limit(k)`` plans as a distributed take-ordered: each task keeps
    its own best ``k`` and only those reach the final merge.
    """
    best = df.orderBy(*order).limit(k)
    return best.select(F.row_number().over(Window.orderBy(*order)).alias(name), *df.columns)
