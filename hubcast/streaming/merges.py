"""Tables kept by merging batches on a key, one date partition at a time."""

from __future__ import annotations

import zlib
from collections.abc import Callable

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession

from hubcast.session import folder_exists, remove_own, wrote
from hubcast.sources.tables import KEPT, table_properties
from hubcast.streaming.common import cluster_for_write, in_partitions, touched_values

#: Table properties: the last batch whose merged rows are complete, and the last one published.
MERGED, PUBLISHED = "hubcast.merged_batch", "hubcast.published_batch"


def default_name(label: str, folder: str) -> str:
    """A table name for ``folder``, the same in every run."""
    return f"{label}_{zlib.crc32(folder.encode())}"


class MergedTable:
    """A catalog table partitioned by the date ``part_col``, whose rows lie below ``folder``.

    A merge writes the new rows of the dates that its batch touches once, to a
    folder of the batch, and then points each of these partitions there. A
    reader therefore sees a partition either before or after the merge. A
    batch that comes again is published from its complete copy, or skipped.

    The catalog must outlive the session (a metastore on a cluster): it alone
    knows which folder holds the current rows of a date.
    """

    def __init__(self, spark: SparkSession, table: str, folder: str, part_col: str = "flight_date"):
        self.spark, self.table, self.folder, self.part_col = spark, table, folder, part_col
        self.own: dict[str, str] = {}
        self.replaced: list[list[str]] = []

    def create(self, schema) -> None:
        """Create the table without rows if it is absent."""
        if self.spark.catalog.tableExists(self.table):
            return
        if folder_exists(self.spark, self.folder):
            raise ValueError(f"{self.folder} already holds rows, but the catalog has no table {self.table} that lists them")
        (self.spark.createDataFrame([], schema).write.partitionBy(self.part_col)
         .option("path", f"{self.folder}/empty").saveAsTable(self.table))

    def merge(self, batch: DataFrame, dedupe: Callable[[DataFrame], DataFrame], batch_id: int) -> list:
        """Merge ``batch`` and return the dates that it touched.

        The stored rows of those dates and the batch are reduced by ``dedupe``
        (one survivor per key under a total order), so the result does not
        depend on how rows fall into batches, on their order or on repeats.
        """
        batch = batch.persist(StorageLevel.MEMORY_AND_DISK)
        try:
            self.create(batch.schema)
            dates, state = touched_values(batch, self.part_col), table_properties(self.spark, self.table)
            if not dates or state.get(PUBLISHED) == str(batch_id):
                return dates
            written = f"{self.folder}/batch={batch_id}"
            if state.get(MERGED) != str(batch_id):
                self._write(batch, dedupe, dates, written)
                self._note(MERGED, batch_id)
            self._publish(dates, written)
            self._note(PUBLISHED, batch_id)
            return dates
        finally:
            batch.unpersist()

    def _write(self, batch: DataFrame, dedupe: Callable, dates: list, written: str) -> None:
        stored = self.spark.table(self.table).where(in_partitions(self.part_col, dates))
        merged = dedupe(stored.unionByName(batch.select(*stored.columns)))
        (cluster_for_write(merged, [self.part_col], len(dates)).write.mode("overwrite")
         .partitionBy(self.part_col).parquet(written))

    def _publish(self, dates: list, written: str) -> None:
        """Point each date's partition to its new folder.

        Folders that this run wrote and that are replaced here go some merges
        later, when no reader is at work on them any more.
        """
        held = {r[0].partition("=")[2] for r in self.spark.sql(f"SHOW PARTITIONS {self.table}").collect()}
        new, replaced = [], []
        for date in dates:
            name = date.isoformat() if date is not None else "__HIVE_DEFAULT_PARTITION__"
            folder = f"{written}/{self.part_col}={name}"
            spec = f"PARTITION ({self.part_col} = {'null' if date is None else repr(name)})"
            if name in held:
                self.spark.sql(f"ALTER TABLE {self.table} {spec} SET LOCATION '{folder}'")
            else:
                new.append(f"{spec} LOCATION '{folder}'")
            if (old := self.own.get(name, folder)) != folder:
                replaced.append(old)
            self.own[name] = wrote(folder)
        if new:
            self.spark.sql(f"ALTER TABLE {self.table} ADD IF NOT EXISTS {' '.join(new)}")
        self.replaced.append(replaced)
        for folder in self.replaced.pop(0) if len(self.replaced) > KEPT else []:
            remove_own(self.spark, folder)

    def _note(self, name: str, batch_id: int) -> None:
        self.spark.sql(f"ALTER TABLE {self.table} SET TBLPROPERTIES ('{name}' = '{batch_id}')")

    def rows(self) -> DataFrame:
        return self.spark.table(self.table)
