"""Refresh loops: landed API responses to bronze, silver, gate, gold and feeds.

Flights refresh every minute and weather every hour. Each micro-batch of
landed responses is one refresh: bronze and silver are replaced, each data
set is gated by counts taken while its silver rows are written, and promoted
flight rows are merged into the cumulative upsert targets. Every refresh
appends one line per data set to a run log, which is what these jobs return.

Gold tables are catalog tables. New rows are written beside the old ones and
published by one change in the catalog, so a refresh that fails half way
leaves the old gold readable, and one that is repeated publishes once.
"""

from __future__ import annotations

import os

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession, functions as F
from pyspark.sql import types as T

from hubcast.operators.quality import write_gated
from hubcast.plans.airports import airport_lookup_table
from hubcast.plans.flights import arrivals, dedupe_arrivals, dedupe_departures, departures
from hubcast.plans.ingest import (flight_response_failures, flight_rows, forecast_failures,
                                   period_rows, point_failures)
from hubcast.plans.weather import hourly_forecast, weekly_forecast
from hubcast.schemas import (ARRIVALS_CONTRACT, DEPARTURES_CONTRACT, HOURLY_CONTRACT,
                             WEEKLY_CONTRACT, Contract)
from hubcast.session import fresh_folder, read_table, spread
from hubcast.sources.tables import read_parquet_or_empty, write_snapshot
from hubcast.streaming.common import run, run_to_end, stream_table
from hubcast.streaming.merges import MergedTable, default_name

LOG_SCHEMA = T.StructType([
    T.StructField("batch_id", T.LongType()),
    T.StructField("dataset", T.StringType()),
    T.StructField("responses", T.LongType()),
    T.StructField("failed_requests", T.LongType()),
    T.StructField("rows", T.LongType()),
    T.StructField("promoted", T.BooleanType()),
    T.StructField("reason", T.StringType()),
])


def _first_failure(report: list) -> str | None:
    order = {"columns": 0, "min_rows": 1, "not_null": 2}
    bad = sorted((r for r in report if not r["passed"]), key=lambda r: order[r["check"]])
    return f"{bad[0]['check']}:{bad[0]['column_name']}" if bad else None


class Refresh:
    """Shared bookkeeping: table paths under one folder, gold tables by name and the run log.

    Gold tables are named ``<prefix>_<data set>_gold``; without a ``prefix``
    it follows from the folder.
    """

    def __init__(self, spark: SparkSession, folder: str, prefix: str | None = None):
        self.spark, self.folder = spark, folder
        self.prefix = prefix or default_name("refresh", folder)

    def gold(self, name: str) -> str:
        return f"{self.prefix}_{name}_gold"

    def path(self, *parts: str) -> str:
        return os.path.join(self.folder, *parts)

    def replace(self, df: DataFrame, *parts: str) -> None:
        df.write.mode("overwrite").parquet(self.path(*parts))

    def log(self, batch_id: int, rows: list[tuple]) -> None:
        """Record this batch's lines; a replayed batch rewrites its own lines."""
        (self.spark.createDataFrame([(batch_id, *r) for r in rows], LOG_SCHEMA).drop("batch_id")
         .write.mode("overwrite").parquet(self.path("run_log", f"batch_id={batch_id}")))

    def run_log(self) -> DataFrame:
        return (read_parquet_or_empty(self.spark, self.path("run_log"), LOG_SCHEMA)
                .select(*LOG_SCHEMA.names))

    def gate_and_promote(self, rows: DataFrame, name: str, contract: Contract, batch_id: int) -> tuple:
        """Write silver, counting for the gate on the way, and publish gold if it passes."""
        report = write_gated(rows, contract, lambda seen: self.replace(seen, "silver", name))
        reason = _first_failure(report)
        if reason is None:
            write_snapshot(self.spark.read.parquet(self.path("silver", name)), self.gold(name), batch=batch_id)
        return next(r["observed"] for r in report if r["check"] == "min_rows"), reason is None, reason


class FlightRefresh(Refresh):
    """One flight refresh per micro-batch of landed flight API responses."""

    def __init__(self, spark: SparkSession, root: str, folder: str, prefix: str | None = None):
        super().__init__(spark, folder, prefix)
        self.airports = airport_lookup_table(spark, root)
        self.current = {name: MergedTable(spark, f"{self.prefix}_{name}_current", self.path("current", name))
                        for name in ("departures", "arrivals")}

    def handle(self, batch: DataFrame, batch_id: int) -> None:
        batch = spread(batch).persist(StorageLevel.MEMORY_AND_DISK)
        try:
            self._refresh(batch, batch_id)
        finally:
            batch.unpersist()

    def _refresh(self, batch: DataFrame, batch_id: int) -> None:
        responses = batch.count()
        if responses == 0:
            return
        failed = flight_response_failures(batch).count()
        self.replace(flight_rows(batch), "bronze", "flights")
        bronze = self.spark.read.parquet(self.path("bronze", "flights"))
        lines = []
        dep = self.gate_and_promote(departures(bronze, self.airports), "departures", DEPARTURES_CONTRACT, batch_id)
        lines.append(("departures", responses, failed) + dep)
        if dep[1]:
            self._merge("departures", dedupe_departures, batch_id)
            arr = self.gate_and_promote(arrivals(bronze, self.airports), "arrivals", ARRIVALS_CONTRACT, batch_id)
            if arr[1]:
                self._merge("arrivals", dedupe_arrivals, batch_id)
        else:
            arr = (None, False, "departures gate failed first")
        lines.append(("arrivals", responses, failed) + arr)
        self.log(batch_id, lines)

    def _merge(self, name: str, dedupe, batch_id: int) -> None:
        """Append the promoted snapshot to the feed, then upsert it into the
        cumulative table. The feed keeps every promoted snapshot (a gold table
        replaced between two reads would otherwise be missed by a reader that
        streams it); its batch folder is rewritten on replay."""
        gold = self.spark.table(self.gold(name))
        gold.write.mode("overwrite").parquet(self.path("feed", name, f"batch_id={batch_id}"))
        self.current[name].merge(gold, dedupe, batch_id)


class WeatherRefresh(Refresh):
    """One weather refresh per micro-batch of landed forecast responses.

    Each refresh also reports the forecast-point lookups: how many were made,
    how many gave no usable forecast link (those locations get no forecast
    request) and how many links are known.
    """

    def __init__(self, spark: SparkSession, folder: str, points: DataFrame | None = None,
                 prefix: str | None = None):
        super().__init__(spark, folder, prefix)
        self.points = points

    def handle(self, batch: DataFrame, batch_id: int) -> None:
        lines = []
        if self.points is not None:
            looked_up = self.points.count()
            unusable = point_failures(self.points).count()
            lines.append(("forecast_points", looked_up, unusable, looked_up - unusable,
                          unusable == 0, None if unusable == 0 else "lookups without a link"))
        for kind, build, contract in (("weekly", weekly_forecast, WEEKLY_CONTRACT),
                                      ("hourly", hourly_forecast, HOURLY_CONTRACT)):
            part = batch.where(F.col("kind") == kind)
            responses = part.count()
            if responses == 0:
                continue
            failed = forecast_failures(part).count()
            if failed:
                lines.append((f"{kind}_forecast", responses, failed, None, False,
                               "failed requests; nothing written"))
                continue
            bronze = period_rows(part, kind)
            self.replace(bronze, "bronze", kind)
            landed = (self.spark.read.parquet(self.path("bronze", kind))
                      .withColumn("kind", F.lit(kind))
                      .withColumnRenamed("uploaded_timestamp", "fetched_at"))
            lines.append((f"{kind}_forecast", responses, 0)
                         + self.gate_and_promote(build(landed), kind, contract, batch_id))
        if lines:
            self.log(batch_id, lines)


def run_flight_refresh(spark: SparkSession, root: str, folder: str, checkpoint: str,
                       available_now: bool = True, interval: str = "1 minute", prefix: str | None = None):
    """Start the flight refresh over landed responses (every ``interval``); ``prefix`` names the gold tables."""
    job = FlightRefresh(spark, root, folder, prefix)
    stream = stream_table(spark, root, "flight_responses")
    if available_now:
        run_to_end(stream, job.handle, checkpoint)
        return job
    return run(stream, job.handle, checkpoint, available_now=False, interval=interval)


def run_weather_refresh(spark: SparkSession, root: str, folder: str, checkpoint: str,
                        available_now: bool = True, interval: str = "1 hour", prefix: str | None = None):
    """Start the weather refresh over landed forecast responses (every ``interval``)."""
    job = WeatherRefresh(spark, folder, read_table(spark, root, "point_responses"), prefix)
    stream = stream_table(spark, root, "forecast_responses")
    if available_now:
        run_to_end(stream, job.handle, checkpoint)
        return job
    return run(stream, job.handle, checkpoint, available_now=False, interval=interval)


def flight_refresh_stream(spark: SparkSession, root: str) -> DataFrame:
    """Run the flight refresh over everything landed; return its run log."""
    folder = fresh_folder(spark, "flight_refresh")
    return run_flight_refresh(spark, root, folder, os.path.join(folder, "checkpoint")).run_log()


def weather_refresh_stream(spark: SparkSession, root: str) -> DataFrame:
    """Run the weather refresh over everything landed; return its run log."""
    folder = fresh_folder(spark, "weather_refresh")
    return run_weather_refresh(spark, root, folder, os.path.join(folder, "checkpoint")).run_log()
