"""Views over all rows streamed so far, kept as partial results of the batches."""

from __future__ import annotations

from collections.abc import Callable

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession, functions as F

from hubcast.session import folder_exists, remove_own, spread, wrote
from hubcast.streaming.common import BATCH_BITS, in_partitions, stream_number, touched_values

#: Stored results that are merged into one.
FAN_IN = 8
#: Batches after which a merged result's parts are removed.
GRACE = 2


def span(number: int) -> int:
    """How many batches the result stored by the batch with this ``number`` (from 1) covers.

    Every eighth batch merges the results since the last such batch with its
    own, every sixty-fourth those of eight of them, and so on.
    """
    covered = 1
    while number % (covered * FAN_IN) == 0:
        covered *= FAN_IN
    return covered


def live(number: int) -> list[int]:
    """The batches whose stored results together cover batches 1 to ``number``, newest first."""
    found = []
    while number > 0:
        found.append(number)
        number -= span(number)
    return found


class BatchLog:
    """Rows added batch by batch, in few files for each value of ``part`` however many batches came.

    ``combine`` reduces rows of several batches to fewer that mean the same.
    What a batch stores depends only on its number and on earlier batches, so
    a batch that comes again stores the same.
    """

    def __init__(self, spark: SparkSession, folder: str, part: str, combine: Callable[[DataFrame], DataFrame]):
        self.spark, self.folder, self.part, self.combine = spark, folder, part, combine
        self.own: dict[int, str] = {}

    def add(self, rows: DataFrame, number: int) -> None:
        merged = [n for n in live(number - 1) if n > number - span(number)]
        if merged:
            rows = self.combine(rows.unionByName(self._stored(merged, rows.schema)))
        folder = wrote(f"{self.folder}/upto={number}")
        rows.hint("rebalance", self.part).write.mode("overwrite").partitionBy(self.part).parquet(folder)
        self.own[number] = folder
        needed = {n for seen in range(number - GRACE, number + 1) for n in live(seen)}
        for old in [n for n in self.own if n not in needed]:
            remove_own(self.spark, self.own.pop(old))

    def rows(self, number: int, schema) -> DataFrame:
        """What batches 1 to ``number`` added, not yet combined across stored results."""
        return self._stored(live(number), schema)

    def _stored(self, numbers: list[int], schema) -> DataFrame:
        if not numbers:
            return self.spark.createDataFrame([], schema)
        return (self.spark.read.schema(schema).option("basePath", self.folder)
                .parquet(*[f"{self.folder}/upto={n}" for n in numbers]).select(*schema.names))


class RunningView:
    """The result of ``finish`` over all rows streamed so far.

    A batch is reduced by ``partial`` and stored; it does not read the rows of
    earlier batches, also not those of the same day. ``combine`` merges partial
    results, and ``finish`` turns them into the view, which equals one made
    from all rows at once. Rows may come late and in any order.

    With ``id_col``, each id counts once: ids already seen on the batch's days
    (``part``, which a row and its copies share) are left out. The view belongs
    to its checkpoint: a new checkpoint reads all input again and starts a new
    view.
    """

    def __init__(self, spark: SparkSession, folder: str, partial: Callable[[DataFrame], DataFrame],
                 combine: Callable[[DataFrame], DataFrame], finish: Callable[[DataFrame], DataFrame],
                 part: str, id_col: str | None = None):
        self.spark, self.folder, self.partial, self.finish = spark, folder, partial, finish
        self.combine, self.part, self.id_col = combine, part, id_col
        self.logs: dict[int, tuple[BatchLog, BatchLog]] = {}

    def log(self, stream: int) -> tuple[BatchLog, BatchLog]:
        """Partial results and seen ids of a stream."""
        if stream not in self.logs:
            base = f"{self.folder}/stream={stream}"
            self.logs[stream] = (BatchLog(self.spark, f"{base}/partials", self.part, self.combine),
                                 BatchLog(self.spark, f"{base}/ids", self.part, lambda ids: ids))
        return self.logs[stream]

    def handle(self, batch: DataFrame, batch_id: int) -> None:
        stream, number = batch_id >> BATCH_BITS, (batch_id & (1 << BATCH_BITS) - 1) + 1
        partials, ids = self.log(stream)
        rows = spread(batch)
        if not self.id_col:
            partials.add(self.partial(rows), number)
            return
        named = rows.select(self.id_col, self.part)
        seen = ids.rows(number - 1, named.schema).where(in_partitions(self.part, touched_values(named, self.part)))
        new = (rows.dropDuplicates([self.id_col]).join(seen.select(self.id_col), self.id_col, "left_anti")
               .select(*rows.columns).persist(StorageLevel.MEMORY_AND_DISK))
        try:
            partials.add(self.partial(new), number)
            ids.add(new.select(self.id_col, self.part), number)
        finally:
            new.unpersist()

    def result(self, rows_schema, checkpoint: str) -> DataFrame:
        """The view after the last batch that the stream at ``checkpoint`` completed."""
        shape = self.partial(self.spark.createDataFrame([], rows_schema)).schema
        if not folder_exists(self.spark, f"{checkpoint}/commits"):
            return self.finish(self.spark.createDataFrame([], shape))
        done = (self.spark.read.text(f"{checkpoint}/commits")
                .agg(F.max(F.col("_metadata.file_name").try_cast("bigint"))).first()[0])
        partials, _ = self.log(stream_number(self.spark, checkpoint))
        number = 0 if done is None else done + 1
        return self.finish(self.combine(partials.rows(number, shape)))
