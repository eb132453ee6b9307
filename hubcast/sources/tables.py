"""Catalog tables for the raw, silver and gold layers."""

from __future__ import annotations

import uuid
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession, functions as F

from hubcast.session import remove_own, wrote

LAYERS = ("raw", "silver", "gold")
#: Table property that lists the stored copies, and how many earlier ones stay.
VERSIONS = "hubcast.versions"
KEPT = 2


def layer_names(prefix: str) -> dict[str, str]:
    return {layer: f"{prefix}_{layer}" for layer in LAYERS}


def ensure_layers(spark: SparkSession, prefix: str = "airport_db") -> list[str]:
    """Create the raw, silver and gold namespaces if absent; list namespaces."""
    for name in layer_names(prefix).values():
        spark.sql(f"CREATE DATABASE IF NOT EXISTS `{name}`")
    return [r[0] for r in spark.sql("SHOW DATABASES").collect()]


class Version(NamedTuple):
    """One stored copy of a table's rows: the batch that wrote it, if any, and its folder."""

    batch: int | None
    folder: str


def described(spark: SparkSession, table: str) -> dict[str, str]:
    return {r["col_name"]: r["data_type"] for r in spark.sql(f"DESCRIBE TABLE EXTENDED {table}").collect()}


def _beside(about: dict[str, str]) -> str:
    """What the folders of all copies of a table begin with."""
    return f"{about['Location'].rstrip('/').rpartition('/')[0]}/{about['Table']}"


def versions(spark: SparkSession, table: str) -> list[Version]:
    """The copies of ``table`` that are kept, oldest first.

    The table property holds them as ``batch:end of the folder's name``.
    """
    listed = table_properties(spark, table).get(VERSIONS)
    first = _beside(described(spark, table))
    pairs = [v.split(":") for v in listed.split(",")] if listed else []
    return [Version(int(batch) if batch else None, first + end) for batch, end in pairs]


def point_to(spark: SparkSession, table: str, folder: str) -> None:
    """Let ``table`` read ``folder`` from now on: one change in the catalog, so readers see old or new rows."""
    spark.sql(f"ALTER TABLE {table} SET LOCATION '{folder}'")
    spark.catalog.refreshTable(table)


def write_snapshot(df: DataFrame, table: str, fmt: str = "parquet", batch: int | None = None,
                   keep: int = KEPT) -> None:
    """Replace the rows of ``table`` with ``df``, creating the table if absent.

    The new rows go to a folder beside the old ones, and the table is pointed
    there once all are written. A write that fails leaves the table as it was,
    and ``df`` may read the table that it replaces.

    With a ``batch`` number the write can be repeated: a batch whose copy is
    already complete is published from that copy and not written again. The
    last ``keep`` copies before the current one stay readable (``versions``,
    ``restore``); of older ones, those that this process wrote are removed.
    """
    spark = df.sparkSession
    if not spark.catalog.tableExists(table):
        df.write.format(fmt).saveAsTable(table)
        about = described(spark, table)
        _record(spark, table, [Version(batch, about["Location"])], about)
        return
    held = spark.table(table).schema
    if [(f.name, f.dataType) for f in held] != [(f.name, f.dataType) for f in df.schema]:
        raise ValueError(f"{table} holds other columns than the rows that should replace its own")
    about = described(spark, table)
    if about["Provider"].lower() != fmt.lower():
        raise ValueError(f"{table} is stored as {about['Provider']}, not {fmt}")
    known = versions(spark, table) or [Version(None, about["Location"])]
    folder = next((v.folder for v in known if batch is not None and v.batch == batch), None)
    if folder is None:
        folder = wrote(f"{_beside(about)}-{uuid.uuid4().hex[:12]}")
        df.write.format(fmt).save(folder)
        known.append(Version(batch, folder))
        _record(spark, table, known, about)
    if about["Location"] != folder:
        point_to(spark, table, folder)
    for old in known[:-keep - 1]:
        remove_own(spark, old.folder)
    if len(known) > keep + 1:
        _record(spark, table, known[-keep - 1:], about)


def restore(spark: SparkSession, table: str, steps: int = 1) -> Version:
    """Point ``table`` back to the copy that was current ``steps`` writes ago."""
    known, now = versions(spark, table), described(spark, table)["Location"]
    at = [v.folder for v in known].index(now) - steps
    if at < 0:
        raise ValueError(f"{table} keeps no copy from {steps} writes ago")
    point_to(spark, table, known[at].folder)
    return known[at]


def _record(spark: SparkSession, table: str, known: list[Version], about: dict[str, str]) -> None:
    """List the copies in the table's properties; one stored under another name cannot be listed."""
    first = _beside(about)
    listed = ",".join(f"{'' if v.batch is None else v.batch}:{v.folder[len(first):]}"
                      for v in known if v.folder.startswith(first))
    spark.sql(f"ALTER TABLE {table} SET TBLPROPERTIES ('{VERSIONS}' = '{listed}')")


def tag_table(spark: SparkSession, table: str, comment: str,
              properties: dict[str, str] | None = None) -> None:
    """Give a table a comment and properties (``quality = gold`` by default)."""
    props = properties if properties is not None else {"quality": "gold"}
    safe = comment.replace("'", "\\'")
    spark.sql(f"COMMENT ON TABLE {table} IS '{safe}'")
    if props:
        kv = ", ".join(f"'{k}' = '{v}'" for k, v in props.items())
        spark.sql(f"ALTER TABLE {table} SET TBLPROPERTIES ({kv})")


def table_properties(spark: SparkSession, table: str) -> dict[str, str]:
    return {r["key"]: r["value"] for r in spark.sql(f"SHOW TBLPROPERTIES {table}").collect()}


def read_parquet_or_empty(spark: SparkSession, path: str, schema) -> DataFrame:
    """Read a Parquet folder written by a job, or an empty frame before its first write.

    Any other failure to read is raised: taken for an empty table, it would let
    a merge drop existing rows.
    """
    from pyspark.errors import AnalysisException
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)


def load_timestamp(at=None):
    """One load time for a whole write: ``at`` when given (repeatable runs), else now.

    ``current_timestamp`` is folded to a single value per query.
    """
    return F.lit(at).cast("timestamp") if at is not None else F.current_timestamp()


def stamp(df: DataFrame, at=None, column: str = "uploaded_timestamp") -> DataFrame:
    """Add the load time column."""
    return df.withColumn(column, load_timestamp(at))
