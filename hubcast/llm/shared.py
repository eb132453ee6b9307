"""Helpers shared by the text and vector operators."""

from __future__ import annotations

import uuid
from collections.abc import Iterable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from hubcast.session import table_path


def read_whole(spark: SparkSession, root: str, name: str) -> DataFrame:
    """The whole Parquet table ``name`` under ``root``, read through Spark."""
    return spark.read.parquet(table_path(root, name))


def shared_folder(spark: SparkSession, label: str) -> str:
    """A new folder below the one all executors share (``spark.checkpoint.dir``).

    A session without that setting uses its warehouse folder.
    """
    root = (spark.sparkContext.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
            or spark.conf.get("spark.sql.warehouse.dir"))
    return f"{root.rstrip('/')}/{label}-{uuid.uuid4().hex[:12]}"


def staged(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` once to the shared folder and read it back.

    Cuts the lineage, so that several readers share one computation and the
    loss of an executor never repeats it.
    """
    path = shared_folder(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def with_row_key(df: DataFrame, name: str) -> DataFrame:
    """Add a column that names each row, also among rows that are equal in all columns.

    Rows scanned from Parquet are named by file and position, which every
    later scan repeats. Any other input is written to the shared folder first.
    """
    try:
        return df.select("*", F.struct("_metadata.file_path", "_metadata.row_index").alias(name))
    except AnalysisException:
        return with_row_key(staged(df, "rows"), name)


def free_name(taken: Iterable[str], name: str) -> str:
    """``name``, with underscores added until no column in ``taken`` has it."""
    lowered = {c.lower() for c in taken}
    while name.lower() in lowered:
        name += "_"
    return name


def position(df: DataFrame, name: str) -> int:
    """Where the column ``name`` stands in ``df``, by Spark's case-insensitive names."""
    return [c.lower() for c in df.columns].index(name.lower())


def in_blocks(rows: DataFrame, keys: list[str], identity: str, most: int) -> DataFrame:
    """Split groups of over ``most`` rows so that any two of their rows still meet.

    Adds ``block`` (the row's own), and ``left`` and ``right``: a large group is
    cut into blocks, and each pair of blocks is a group of its own. Groups
    within the limit stay whole. Only the large groups are listed and joined.
    """
    large = staged(rows.groupBy(*keys).agg(F.ceil(F.count(F.lit(1)) / most).cast("int").alias("blocks"))
                   .where("blocks > 1"), "large-groups")
    cut = (rows.join(large, keys, "left").withColumn("blocks", F.coalesce("blocks", F.lit(1)))
           .withColumn("block", F.pmod(F.xxhash64(identity), F.col("blocks")).cast("int")))
    return (cut.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
            .withColumns({"left": F.least("block", "other"), "right": F.greatest("block", "other")})
            .drop("blocks", "other"))


def placed(rows: DataFrame, group: str, order: list[str], label: str) -> DataFrame:
    """Add ``place`` (from 0, in ``order``) within each ``group``, and ``group_rows``, how many rows it has.

    Ranges of the sorted table are counted by group, so no task holds a whole group.
    """
    ranges = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ranged = staged(rows.repartitionByRange(ranges, group, *order).sortWithinPartitions(group, *order)
                    .withColumns({"row_": F.monotonically_increasing_id(), "range_": F.spark_partition_id()}), label)
    runs = ranged.groupBy(F.col(group).alias("group_"), F.col("range_").alias("in_")).agg(
        F.min("row_").alias("first_"), F.count(F.lit(1)).alias("held_"))
    whole = Window.partitionBy("group_")
    earlier = whole.orderBy("in_").rowsBetween(Window.unboundedPreceding, -1)
    runs = runs.withColumns({"rows_": F.sum("held_").over(whole),
                             "earlier_": F.coalesce(F.sum("held_").over(earlier), F.lit(0))})
    return (ranged.join(runs, F.col(group).eqNullSafe(F.col("group_")) & (F.col("range_") == F.col("in_")))
            .select(*rows.columns, (F.col("row_") - F.col("first_") + F.col("earlier_")).alias("place"),
                    F.col("rows_").alias("group_rows")))
