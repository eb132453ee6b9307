"""Session-level helpers: table locations, the UTC clock and shared folders."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession

HUB = "HBX"
HOME_COUNTRY = "USA"


def table_path(root: str, name: str) -> str:
    """Location of table ``name`` under a folder of Parquet tables."""
    return os.path.join(root, f"{name}.parquet")


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one landed Parquet table; column pruning and filters reach the scan.

    A table landed as a few large row groups scans in fewer tasks than the
    cluster has cores; it is then spread round-robin so that parsing, hashing
    and partial aggregation use every core. A large table already scans in
    many splits and is left as it is.
    """
    ensure_utc(spark)
    return spread(spark.read.parquet(table_path(root, name)))


def spread(df: DataFrame) -> DataFrame:
    """Round-robin ``df`` over the cores when it arrives in fewer partitions."""
    cores = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < cores:
        return df.repartition(cores)
    return df


def ensure_utc(spark: SparkSession) -> None:
    """Flight and forecast times are instants; all wall-clock math is UTC.

    JSON bodies may repeat a key, which is valid; the last value counts.
    """
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    if spark.conf.get("spark.sql.session.timeZone") != "UTC":
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def shared_root(spark: SparkSession) -> str:
    """Folder shared by all executors for checkpoints and staged tables.

    The cluster names it in ``spark.checkpoint.dir``. When the session leaves
    it unset, the warehouse folder (also shared on a cluster) is used.
    """
    sc = spark.sparkContext
    d = sc.getCheckpointDir()
    if not d:
        d = spark.conf.get("spark.checkpoint.dir", None)
    if not d:
        wh = spark.conf.get("spark.sql.warehouse.dir")
        d = os.path.join(wh.replace("file:", ""), "_hubcast")
    return d.replace("file:", "")


def fresh_folder(spark: SparkSession, label: str) -> str:
    """A new, unique folder under the shared root for one run of a job."""
    return os.path.join(shared_root(spark), f"{label}-{uuid.uuid4().hex[:12]}")


def folder_exists(spark: SparkSession, folder: str) -> bool:
    path = spark._jvm.org.apache.hadoop.fs.Path(folder)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()).exists(path)


#: Folders of rows that this process wrote. Nothing else is ever removed.
_written: set[str] = set()


def wrote(folder: str) -> str:
    """Note that this process makes ``folder``, which allows ``remove_own`` to remove it."""
    _written.add(folder)
    return folder


def remove_own(spark: SparkSession, folder: str) -> bool:
    """Remove ``folder`` if this process wrote it; any other folder stays."""
    if folder not in _written:
        return False
    path = spark._jvm.org.apache.hadoop.fs.Path(folder)
    path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(path, True)
    _written.discard(folder)
    return True


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Give the context a reliable checkpoint folder if the cluster named none."""
    sc = spark.sparkContext
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(os.path.join(shared_root(spark), "checkpoints"))
