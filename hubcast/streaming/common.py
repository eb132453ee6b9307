"""Stream sources and helpers to run streams and write their partitions."""

from __future__ import annotations

import json
import zlib
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, functions as F
from pyspark.sql.streaming import StreamingQuery

from hubcast.session import ensure_utc, table_path
from hubcast.sources.tables import read_parquet_or_empty


def stream_table(spark: SparkSession, root: str, name: str, max_files_per_trigger: int | None = None,
                 archive: str | None = None) -> DataFrame:
    """Read landed table ``name`` as a stream of new files.

    The table may be one Parquet file or a folder of them, into which new
    files land. Nothing beside it is read. With ``archive`` (a folder outside
    the table), files are moved there once a later batch has begun, so that
    the landing folder stays small.
    """
    ensure_utc(spark)
    path = table_path(root, name)
    reader = spark.readStream.schema(spark.read.parquet(path).schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if archive:
        reader = reader.option("cleanSource", "archive").option("sourceArchiveDir", archive)
    # A stream takes a single file only by a pattern; this one fits no other name.
    return reader.parquet(f"{path[:-1]}[{path[-1]}]")


#: A batch id is the stream's own number shifted by so many bits, plus the batch's number.
BATCH_BITS = 30


def stream_number(spark: SparkSession, checkpoint: str) -> int:
    """A number for the stream that ``checkpoint`` belongs to.

    It survives restarts and differs for every new checkpoint, also one in the
    same folder, so no stream takes another's stored batches for its own.
    """
    text = spark.read.text(f"{checkpoint}/metadata").first()[0]
    return zlib.crc32(json.loads(text)["id"].encode())


def run(stream: DataFrame, handler: Callable[[DataFrame, int], None], checkpoint: str,
        available_now: bool = True, interval: str | None = None,
        output_mode: str = "append") -> StreamingQuery:
    """Start ``handler`` on every micro-batch with progress kept in ``checkpoint``.

    ``available_now`` processes what has landed and stops (tests, catch-up
    runs); otherwise the stream triggers every ``interval``. The batch ids that
    ``handler`` gets are unique across streams.
    """
    def handle(batch: DataFrame, batch_id: int) -> None:
        number = stream_number(stream.sparkSession, checkpoint)
        handler(batch, (number << BATCH_BITS) + batch_id)

    w = (stream.writeStream.foreachBatch(handle).outputMode(output_mode)
         .option("checkpointLocation", checkpoint))
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime=interval)
    return w.start()


def run_to_end(stream: DataFrame, handler, checkpoint: str, output_mode: str = "append") -> None:
    q = run(stream, handler, checkpoint, available_now=True, output_mode=output_mode)
    q.awaitTermination()
    if q.exception() is not None:
        raise q.exception()


def in_partitions(col: str, values: list):
    """Partition filter; a null partition value matches null rows."""
    present = [v for v in values if v is not None]
    cond = F.col(col).isin(present) if present else F.lit(False)
    return cond | F.col(col).isNull() if len(present) < len(values) else cond


def touched_values(df: DataFrame, col: str) -> list:
    """Distinct partition values present in a batch (a handful per batch)."""
    return [r[0] for r in df.select(col).distinct().collect()]


def cluster_for_write(df: DataFrame, part_cols: list[str], n_values: int) -> DataFrame:
    """Group rows by partition value before a partitioned write.

    Each value is spread over a few salt buckets (shuffle partitions divided
    by the number of values), so a value writes a few files rather than one
    per task, and a hot value still spreads over several tasks.
    """
    target = max(1, int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    buckets = max(1, target // max(1, n_values))
    salt = F.pmod(F.xxhash64(*[F.col(c) for c in df.columns]), F.lit(buckets))
    return df.repartition(target, *[F.col(c) for c in part_cols], salt)


def _staged(spark: SparkSession, staging: str) -> bool:
    """Whether ``staging`` was completely written by an earlier attempt."""
    done = read_parquet_or_empty(spark, staging + "_complete", spark.range(0).schema)
    return done.count() > 0


def replace_partitions(rows: DataFrame, path: str, part_col: str, staging: str,
                       n_values: int = 1) -> None:
    """Overwrite the partitions of ``path`` present in ``rows``; others keep their files.

    ``rows`` may read ``path`` itself, so they are first written to
    ``staging`` (named by batch) and published from there. A marker written
    after the staging copy lets a replay of the batch republish that copy
    instead of recomputing it from a target that a crash may have left half
    published. Views only grow as input arrives, so a touched partition never
    has to become empty.
    """
    spark = rows.sparkSession
    if not _staged(spark, staging):
        (cluster_for_write(rows, [part_col], n_values)
         .write.mode("overwrite").partitionBy(part_col).parquet(staging))
        spark.range(1).write.mode("overwrite").parquet(staging + "_complete")
    staged = spark.read.schema(rows.schema).parquet(staging)
    (staged.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(part_col).parquet(path))
