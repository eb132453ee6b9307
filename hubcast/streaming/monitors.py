"""Continuous monitors over landed records and responses.

Each monitor equals a batch view of all input seen so far. A batch adds only
what its own new rows say (``partials.RunningView``): late rows count exactly
once, in the right place, and no batch reads the rows of earlier ones again.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession, Window, functions as F

from hubcast.functions.parsing import parse_date
from hubcast.plans.flight_stats import status_runs
from hubcast.session import HUB, fresh_folder
from hubcast.streaming.common import run_to_end, stream_table
from hubcast.streaming.partials import RunningView

#: Folders for flights whose date text does not read as a date.
UNDATED = 8


def _run_view(spark: SparkSession, root: str, table: str, label: str, prepare, partial, combine, finish,
              id_col: str | None = None, folder: str | None = None,
              max_files_per_trigger: int | None = None) -> DataFrame:
    """Run a monitor until caught up; ``folder`` keeps its state across restarts."""
    folder = folder or fresh_folder(spark, label)
    checkpoint = os.path.join(folder, "checkpoint")
    view = RunningView(spark, folder, partial, combine, finish, "part", id_col)
    stream = prepare(stream_table(spark, root, table, max_files_per_trigger))
    run_to_end(stream, view.handle, checkpoint)
    return view.result(stream.schema, checkpoint)


# --- windowed counts ----------------------------------------------------------

def _run_counts(spark: SparkSession, root: str, table: str, label: str, prepare, window: Column,
                keys: list[str], counts: dict[str, str], id_col: str, columns: list, **options) -> DataFrame:
    """Counts per window of fetch time and ``keys``, each id counted once.

    Stored per day of the fetch; a window over midnight is added up at the end.
    """
    by = ["w", *keys]

    def total(partials: DataFrame, *more: str) -> DataFrame:
        return partials.groupBy(*by, *more).agg(*[F.sum(c).alias(c) for c in counts])

    return _run_view(
        spark, root, table, label, lambda s: prepare(s).withColumn("part", F.to_date("fetched_at")),
        lambda rows: rows.groupBy(window.alias("w"), *keys, "part").agg(*[F.expr(c).alias(n) for n, c in counts.items()]),
        lambda partials: total(partials, "part"), lambda partials: total(partials).select(*columns), id_col, **options)


def _outbound(records: DataFrame, hub: str) -> DataFrame:
    return (records.where(F.col("departure.iata") == hub)
            .select("record_id", "fetched_at", F.col("airline.iata").alias("airline_iata"),
                    F.col("departure.delay").alias("delay")))


DELAYED = {"observations": "count(1)", "delayed": "count_if(delay > 0)"}


def stream_delayed_departures_windowed(spark: SparkSession, root: str, hub: str = HUB,
                                       folder: str | None = None,
                                       max_files_per_trigger: int | None = None) -> DataFrame:
    """Outbound hub observations and delayed ones per 15-minute window, continuously."""
    return _run_counts(
        spark, root, "flight_records", "delayed_windows", lambda s: _outbound(s, hub),
        F.window("fetched_at", "15 minutes"), [], DELAYED, "record_id",
        [F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "observations", "delayed"],
        folder=folder, max_files_per_trigger=max_files_per_trigger)


def stream_airline_delay_sliding(spark: SparkSession, root: str, hub: str = HUB,
                                 folder: str | None = None,
                                 max_files_per_trigger: int | None = None) -> DataFrame:
    """Per airline, outbound observations in sliding one-hour windows, continuously."""
    return _run_counts(
        spark, root, "flight_records", "airline_sliding", lambda s: _outbound(s, hub),
        F.window("fetched_at", "1 hour", "15 minutes"), ["airline_iata"], DELAYED, "record_id",
        [F.col("w.start").alias("window_start"), "airline_iata", "observations", "delayed"],
        folder=folder, max_files_per_trigger=max_files_per_trigger)


def stream_request_failures(spark: SparkSession, root: str, folder: str | None = None,
                            max_files_per_trigger: int | None = None) -> DataFrame:
    """Flight API requests, failures and rate limits per 10-minute window, continuously."""
    return _run_counts(
        spark, root, "flight_responses", "request_windows",
        lambda s: s.select("response_id", "fetched_at", "http_status"), F.window("fetched_at", "10 minutes"), [],
        {"requests": "count(1)", "failed": "count_if(http_status <> 200)",
         "rate_limited": "count_if(http_status = 429)"}, "response_id",
        [F.col("w.start").alias("window_start"), "requests", "failed", "rate_limited"],
        folder=folder, max_files_per_trigger=max_files_per_trigger)


# --- copies and change events -------------------------------------------------

def stream_flight_dedupe(spark: SparkSession, root: str, folder: str | None = None,
                         max_files_per_trigger: int | None = None) -> DataFrame:
    """One row per landed record id, whichever copy arrives first, continuously."""
    def prepare(s):
        return (s.select("record_id", "fetched_at", F.col("flight.iata").alias("flight_iata"),
                         "flight_date", "flight_status").withColumn("part", F.to_date("fetched_at")))

    def same(rows):
        return rows

    return _run_view(spark, root, "flight_records", "flight_dedupe", prepare, same, same,
                     lambda rows: rows.drop("part"), "record_id", folder, max_files_per_trigger)


def date_folder(column: str) -> Column:
    """Partition value of a flight date text: the date it reads as, or one of a few for all other texts."""
    other = F.format_string("other-%d", F.pmod(F.xxhash64(column), F.lit(UNDATED)))
    return F.coalesce(parse_date(column).cast("string"), other)


def status_changes(history: DataFrame) -> DataFrame:
    """One event per status run after a flight's first: when and from which status."""
    runs = status_runs(history)
    w = Window.partitionBy("flight_iata", "flight_date").orderBy("seq")
    return (runs.withColumn("old_status", F.lag("flight_status").over(w))
            .where(F.col("seq") > 1)
            .select("flight_iata", "flight_date", F.col("first_seen").alias("changed_at"),
                    "old_status", F.col("flight_status").alias("new_status")))


def stream_status_changes(spark: SparkSession, root: str, folder: str | None = None,
                          max_files_per_trigger: int | None = None) -> DataFrame:
    """An event each time a flight's observed raw status changes, continuously.

    Batches store one row for each flight, fetch time and status.
    """
    def prepare(s):
        return (s.select("record_id", F.col("flight.iata").alias("flight_iata"), "flight_date",
                         F.col("fetched_at").alias("uploaded_timestamp"), "flight_status")
                .where(F.col("flight_iata").isNotNull() & F.col("flight_date").isNotNull())
                .withColumn("part", date_folder("flight_date")))

    def seen(rows):
        return (rows.groupBy("flight_iata", "flight_date", "uploaded_timestamp", "flight_status", "part")
                .agg(F.min("record_id").alias("record_id")))

    return _run_view(spark, root, "flight_records", "status_changes", prepare, seen, seen, status_changes,
                     folder=folder, max_files_per_trigger=max_files_per_trigger)


def gate_changes(history: DataFrame) -> DataFrame:
    """One event per observation whose arrival gate differs from the previous one.

    Observations are first folded per flight and fetch time into a short list
    ordered by record id (one refresh's records of one flight), so a flight
    re-sent all day costs one row per refresh in the ordered window, never
    one row per observation.
    """
    folded = (history.groupBy("flight_iata", "flight_date", "fetched_at")
              .agg(F.array_sort(F.collect_list(F.struct("record_id", "gate"))).alias("obs")))
    w = Window.partitionBy("flight_iata", "flight_date").orderBy("fetched_at")
    folded = folded.withColumn("prev_gate", F.lag(F.element_at("obs", -1)["gate"]).over(w))
    gates = F.transform("obs", lambda o: o["gate"])
    chain = F.concat(F.array("prev_gate"), gates)
    steps = F.transform(F.sequence(F.lit(1), F.size(gates)),
                        lambda i: F.struct(F.element_at(chain, i).alias("old_gate"),
                                           F.element_at(chain, i + 1).alias("new_gate")))
    changes = F.filter(steps, lambda x: x["old_gate"].isNotNull()
                       & (x["old_gate"] != x["new_gate"]))
    return (folded.select("flight_iata", "flight_date", "fetched_at",
                          F.explode(changes).alias("c"))
            .select("flight_iata", "flight_date", F.col("fetched_at").alias("changed_at"),
                    "c.old_gate", "c.new_gate"))


def stream_gate_changes(spark: SparkSession, root: str, hub: str = HUB,
                        folder: str | None = None,
                        max_files_per_trigger: int | None = None) -> DataFrame:
    """An event each time an inbound flight's arrival gate changes, continuously."""
    def prepare(s):
        return (s.where((F.col("arrival.iata") == hub) & F.col("flight.iata").isNotNull()
                        & F.col("flight_date").isNotNull()
                        & F.col("arrival.gate").isNotNull() & (F.col("arrival.gate") != ""))
                .select("record_id", F.col("flight.iata").alias("flight_iata"), "flight_date",
                        "fetched_at", F.col("arrival.gate").alias("gate"))
                .withColumn("part", date_folder("flight_date")))

    def once(rows):
        return rows.dropDuplicates(["record_id"])

    return _run_view(spark, root, "flight_records", "gate_changes", prepare, once, once, gate_changes,
                     folder=folder, max_files_per_trigger=max_files_per_trigger)


# --- expected rows as DuckDB SQL, an independent statement used by the tests ---
# The final result of each monitor equals a batch query over all input rows.

_F = "CAST(fetched_at AT TIME ZONE 'UTC' AS TIMESTAMP)"

_OUTBOUND_SQL = (f"o AS (SELECT DISTINCT ON (record_id) record_id, {_F} AS f, "
                 "airline.iata AS airline_iata, departure.delay AS delay FROM flight_records "
                 "WHERE departure.iata = 'HBX')")

STREAM_DELAYED_DEPARTURES_WINDOWED_SQL = f"""WITH {_OUTBOUND_SQL}
SELECT time_bucket(INTERVAL 15 MINUTE, f) AS window_start,
       time_bucket(INTERVAL 15 MINUTE, f) + INTERVAL 15 MINUTE AS window_end,
       COUNT(*) AS observations, COUNT(*) FILTER (WHERE delay > 0) AS delayed
FROM o GROUP BY 1, 2"""

STREAM_AIRLINE_DELAY_SLIDING_SQL = f"""WITH {_OUTBOUND_SQL},
w AS (SELECT time_bucket(INTERVAL 15 MINUTE, f) - INTERVAL 15 MINUTE * k AS window_start,
             airline_iata, delay FROM o, range(4) t(k))
SELECT window_start, airline_iata, COUNT(*) AS observations,
       COUNT(*) FILTER (WHERE delay > 0) AS delayed FROM w GROUP BY 1, 2"""

STREAM_REQUEST_FAILURES_SQL = f"""SELECT time_bucket(INTERVAL 10 MINUTE, {_F}) AS window_start,
  COUNT(*) AS requests, COUNT(*) FILTER (WHERE http_status <> 200) AS failed,
  COUNT(*) FILTER (WHERE http_status = 429) AS rate_limited
FROM flight_responses GROUP BY 1"""

STREAM_FLIGHT_DEDUPE_SQL = f"""SELECT DISTINCT ON (record_id) record_id, {_F} AS fetched_at,
  flight.iata AS flight_iata, flight_date, flight_status FROM flight_records"""


def _status_changes_sql() -> str:
    from hubcast.plans.flight_stats import STATUS_TIMELINE_SQL
    return f"""WITH t AS ({STATUS_TIMELINE_SQL})
SELECT flight_iata, flight_date, first_seen AS changed_at, old_status, flight_status AS new_status
FROM (SELECT *, LAG(flight_status) OVER (PARTITION BY flight_iata, flight_date ORDER BY seq)
        AS old_status FROM t) WHERE seq > 1"""


STREAM_STATUS_CHANGES_SQL = _status_changes_sql()

STREAM_GATE_CHANGES_SQL = f"""WITH g AS (SELECT DISTINCT ON (record_id) record_id,
    flight.iata AS flight_iata, flight_date, {_F} AS f, arrival.gate AS gate
  FROM flight_records WHERE arrival.iata = 'HBX' AND flight.iata IS NOT NULL
    AND flight_date IS NOT NULL AND arrival.gate IS NOT NULL AND arrival.gate <> ''),
l AS (SELECT *, LAG(gate) OVER (PARTITION BY flight_iata, flight_date ORDER BY f, record_id)
        AS old_gate FROM g)
SELECT flight_iata, flight_date, f AS changed_at, old_gate, gate AS new_gate FROM l
WHERE old_gate IS NOT NULL AND old_gate <> gate"""
