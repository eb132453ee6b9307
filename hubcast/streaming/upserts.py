"""Cumulative departures, arrivals and newest-forecast tables kept by streaming upserts."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, functions as F

from hubcast.functions.parsing import parse_timestamp
from hubcast.operators.firsts import asc, desc, first_per_key
from hubcast.plans.airports import airport_lookup_table
from hubcast.plans.flights import (arrivals, bronze, dedupe_arrivals, dedupe_departures, departures,
                                   merge_newest, newest_observation, with_direction)
from hubcast.schemas import ARRIVAL_COLUMNS, DEPARTURE_COLUMNS, FLIGHT_RECORD
from hubcast.session import fresh_folder, spread
from hubcast.sources.tables import tag_table
from hubcast.streaming.common import run_to_end, stream_table
from hubcast.streaming.merges import MergedTable, default_name
from hubcast.streaming.partials import RunningView

GOLD_COMMENT = {
    "departures": "Hub departures, one row per flight key, upserted from each refresh",
    "arrivals": "Hub arrivals, one row per flight key, upserted from each refresh",
}


class FlightUpsert:
    """foreachBatch handler: batch records to departures or arrivals, merged on uuid.

    The table is partitioned by flight_date, which is part of the key, so a
    key never changes partition and each batch rewrites only its dates.
    """

    def __init__(self, spark: SparkSession, airports: DataFrame, target: str, kind: str,
                 table: str | None = None):
        self.spark, self.airports, self.kind = spark, airports, kind
        self.build = departures if kind == "departures" else arrivals
        self.dedupe = dedupe_departures if kind == "departures" else dedupe_arrivals
        self.columns = DEPARTURE_COLUMNS if kind == "departures" else ARRIVAL_COLUMNS
        self.target = MergedTable(spark, table or default_name(f"{kind}_current", target), target)

    def handle(self, batch: DataFrame, batch_id: int) -> None:
        self.register()
        self.target.merge(self.build(bronze(spread(batch)), self.airports), self.dedupe, batch_id)

    def register(self) -> None:
        """Create the table if it is absent, tagged as gold."""
        if not self.spark.catalog.tableExists(self.target.table):
            records = self.spark.createDataFrame([], "record_id bigint, fetched_at timestamp").select(
                "*", *[F.lit(None).cast(f.dataType).alias(f.name) for f in FLIGHT_RECORD.fields])
            self.target.create(self.build(bronze(records), self.airports).schema)
            tag_table(self.spark, self.target.table, GOLD_COMMENT[self.kind], {"quality": "gold"})

    def result(self) -> DataFrame:
        """The table as stored; no rows before the first flight of its kind."""
        self.register()
        return self.target.rows().select(*self.columns)


def stream_flight_upsert(spark: SparkSession, root: str, kind: str, target: str,
                         checkpoint: str, table: str | None = None,
                         max_files_per_trigger: int | None = None) -> FlightUpsert:
    """Run the departures or arrivals upsert over landed flight records until caught up."""
    airports = airport_lookup_table(spark, root)
    job = FlightUpsert(spark, airports, target, kind, table)
    run_to_end(stream_table(spark, root, "flight_records", max_files_per_trigger),
               job.handle, checkpoint)
    return job


def stream_feed_upsert(spark: SparkSession, feed: str, kind: str, target: str,
                       checkpoint: str) -> DataFrame:
    """Upsert promoted gold snapshots from a feed folder into a cumulative table.

    The flight refresh appends every promoted departures or arrivals snapshot
    to a feed (one folder per refresh); this stream reads new snapshots as
    they land and merges them on uuid, so no snapshot is missed even when
    gold is replaced between two triggers.
    """
    columns = DEPARTURE_COLUMNS if kind == "departures" else ARRIVAL_COLUMNS
    dedupe = dedupe_departures if kind == "departures" else dedupe_arrivals
    schema = spark.read.parquet(feed).select(*columns).schema

    table = MergedTable(spark, default_name(f"{kind}_fed", target), target)
    table.create(schema)

    def handle(batch: DataFrame, batch_id: int) -> None:
        table.merge(batch.select(*columns), dedupe, batch_id)

    run_to_end(spark.readStream.schema(schema).parquet(feed), handle, checkpoint)
    return table.rows().select(*columns)


def _upsert_query(spark: SparkSession, root: str, kind: str, folder: str | None,
                  max_files_per_trigger: int | None) -> DataFrame:
    folder = folder or fresh_folder(spark, f"{kind}_upsert")
    return stream_flight_upsert(spark, root, kind, os.path.join(folder, "target"), os.path.join(folder, "checkpoint"),
                                max_files_per_trigger=max_files_per_trigger).result()


def departures_stream_upsert(spark: SparkSession, root: str, folder: str | None = None,
                             max_files_per_trigger: int | None = None) -> DataFrame:
    """Cumulative departures kept current by streaming upserts on the flight key.

    ``folder`` holds the target, its checkpoint and staging; reusing it
    resumes where the last run stopped.
    """
    return _upsert_query(spark, root, "departures", folder, max_files_per_trigger)


def arrivals_stream_upsert(spark: SparkSession, root: str, folder: str | None = None,
                           max_files_per_trigger: int | None = None) -> DataFrame:
    """Cumulative arrivals kept current by streaming upserts on the flight key."""
    return _upsert_query(spark, root, "arrivals", folder, max_files_per_trigger)


# --- current flights ----------------------------------------------------------

def stream_current_flights(spark: SparkSession, root: str, folder: str | None = None,
                           max_files_per_trigger: int | None = None) -> DataFrame:
    """Keep the current state of every flight as records stream in.

    Each batch stores the newest observation of the flights in it and how
    often they were seen, copies included. A late record lands in the right
    flight, and a batch that comes again changes nothing.
    """
    folder = folder or fresh_folder(spark, "current_flights")
    checkpoint = os.path.join(folder, "checkpoint")
    view = RunningView(spark, folder, newest_observation, merge_newest, with_direction, "flight_date")
    rows = bronze(stream_table(spark, root, "flight_records", max_files_per_trigger))
    run_to_end(rows, view.handle, checkpoint)
    return view.result(rows.schema, checkpoint)


# --- newest forecast ----------------------------------------------------------

def _forecast_rows(batch: DataFrame) -> DataFrame:
    return (batch.select("row_id", "location_code", "kind", "fetched_at", "temperature",
                         F.col("shortForecast").alias("short_forecast"),
                         parse_timestamp("startTime").alias("start_time"),
                         parse_timestamp("endTime").alias("end_time"))
            .where(F.col("start_time").isNotNull())
            .withColumn("start_date", F.to_date("start_time")))


def newest_forecast(rows: DataFrame) -> DataFrame:
    """Per location, kind and start instant, the row of the newest fetch (ties: smallest row id)."""
    return first_per_key(rows, ["location_code", "kind", "start_time"], [desc("fetched_at"), asc("row_id")])


def stream_latest_forecast(spark: SparkSession, root: str, folder: str | None = None,
                           max_files_per_trigger: int | None = None) -> DataFrame:
    """Newest forecast per location, kind and period, upserted as forecasts stream in.

    An older fetch arriving later never replaces a newer one.
    """
    folder = folder or fresh_folder(spark, "latest_forecast")
    checkpoint = os.path.join(folder, "checkpoint")
    view = RunningView(spark, folder, newest_forecast, newest_forecast, lambda rows: rows, "start_date")
    stream = _forecast_rows(stream_table(spark, root, "forecast_periods", max_files_per_trigger))
    run_to_end(stream, view.handle, checkpoint)
    return view.result(stream.schema, checkpoint).select(
        "location_code", "kind", "start_time", "end_time", "temperature", "short_forecast", "fetched_at")


# --- expected rows as DuckDB SQL, an independent statement used by the tests ---
# The final tables equal batch queries over all input rows.

def _sql(name: str) -> str:
    from hubcast.plans import flights
    return getattr(flights, name)


DEPARTURES_STREAM_UPSERT_SQL = _sql("DEPARTURES_REFRESH_SQL")
CURRENT_FLIGHTS_STREAM_SQL = _sql("CURRENT_FLIGHT_STATUS_SQL")
ARRIVALS_STREAM_UPSERT_SQL = _sql("ARRIVALS_REFRESH_SQL")


def _latest_forecast_sql() -> str:
    from hubcast.plans.flights import sql_instant
    return f"""SELECT location_code, kind, start_time, end_time, temperature, short_forecast,
  fetched_at FROM (SELECT location_code, kind, {sql_instant('startTime')} AS start_time,
    {sql_instant('endTime')} AS end_time, temperature, shortForecast AS short_forecast,
    CAST(fetched_at AT TIME ZONE 'UTC' AS TIMESTAMP) AS fetched_at,
    ROW_NUMBER() OVER (PARTITION BY location_code, kind, {sql_instant('startTime')}
      ORDER BY fetched_at DESC, row_id) AS rn
  FROM forecast_periods WHERE {sql_instant('startTime')} IS NOT NULL) WHERE rn = 1"""


STREAM_LATEST_FORECAST_SQL = _latest_forecast_sql()
