"""State of flights for status-change events, kept by ``applyInPandasWithState``.

A flight's state is its folded observation history: the distinct
(fetch time, raw status) pairs seen so far, in order. A micro-batch merges
its rows into the state of the flights it touches and re-derives those
flights' change events. Late rows simply land in their place in the fold. The
sink replaces the events of the touched flights.

Every group of a stateful stream costs a Python call and several small
conversions, far more than the few rows of one flight. So the flights of a day
are kept together in ``SHARES`` groups, and a batch costs what its rows and the
histories of the shares that it touches cost.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import pandas as pd
from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession, functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from hubcast.session import HUB, fresh_folder
from hubcast.sources.tables import read_parquet_or_empty
from hubcast.streaming.common import replace_partitions, run_to_end, stream_table, touched_values

EVENTS = ("flight_iata string, flight_date string, changed_at timestamp, "
          "old_status string, new_status string")
STATE = "flight array<string>, ts array<bigint>, status array<string>"
#: Groups in which the flights of one flight date are kept.
SHARES = 32


def by_share(rows: DataFrame):
    """Group rows by flight date and share of its flights."""
    return rows.withColumn("share", F.pmod(F.xxhash64("flight_iata"), F.lit(SHARES))).groupBy("share", "flight_date")


def fold_events_function():
    """The state function of a share of flights, built as a closure so that Spark ships it
    to the Python workers by value."""

    def in_order(seen: tuple):
        # Raw statuses order ascending with null last.
        flight, t, s = seen
        return (flight, t, s is None, s if s is not None else "")

    def fold_events(key: tuple, batches: Iterator[pd.DataFrame],
                    state: GroupState) -> Iterator[pd.DataFrame]:
        """Merge new observations into the fold; emit all change events of the flights they belong to.

        Rows without ``flight_iata`` belong to the flight that ``key`` begins with.
        """
        pairs, touched = set(), set()
        if state.exists:
            pairs.update(zip(*state.get))
        for pdf in batches:
            flights = pdf["flight_iata"].tolist() if "flight_iata" in pdf else [key[0]] * len(pdf)
            micros = pdf["uploaded_timestamp"].astype("int64") // 1000
            statuses = pdf["flight_status"].astype(object).where(pdf["flight_status"].notna(), None)
            touched.update(flights)
            pairs.update(zip(flights, micros.tolist(), statuses.tolist()))
        ordered = sorted(pairs, key=in_order)
        state.update(tuple([p[i] for p in ordered] for i in range(3)))
        events = [(flight, t, prev[2], s) for prev, (flight, t, s) in zip(ordered, ordered[1:])
                  if flight in touched and flight == prev[0] and s != prev[2]]
        if not events:
            return
        yield pd.DataFrame({
            "flight_iata": [e[0] for e in events], "flight_date": [key[1]] * len(events),
            "changed_at": pd.to_datetime([e[1] for e in events], unit="us"),
            "old_status": [e[2] for e in events], "new_status": [e[3] for e in events]})

    return fold_events


def status_change_stream(records: DataFrame) -> DataFrame:
    """Stream of the complete event lists of the flights each batch touched."""
    rows = (records.select(F.col("flight.iata").alias("flight_iata"), "flight_date",
                           F.col("fetched_at").alias("uploaded_timestamp"), "flight_status")
            .where(F.col("flight_iata").isNotNull() & F.col("flight_date").isNotNull()))
    return by_share(rows).applyInPandasWithState(
        fold_events_function(), EVENTS, STATE, "update", GroupStateTimeout.NoTimeout)


GATE_EVENTS = ("flight_iata string, flight_date string, changed_at timestamp, "
               "old_gate string, new_gate string")
GATE_STATE = "flight array<string>, ts array<bigint>, rid array<bigint>, gate array<string>"


def fold_gates_function():
    """Gate state function of a share of flights (a closure, shipped to workers by value).

    The state holds the flights' distinct observations (fetch time, record id,
    gate); copies share a record id, so a flight re-sent every refresh keeps
    one entry per refresh.
    """

    def fold_gates(key: tuple, batches: Iterator[pd.DataFrame],
                   state: GroupState) -> Iterator[pd.DataFrame]:
        seen, touched = {}, set()
        if state.exists:
            seen.update({(f, r): (t, g) for f, t, r, g in zip(*state.get)})
        for pdf in batches:
            micros = pdf["fetched_at"].astype("int64") // 1000
            touched.update(pdf["flight_iata"])
            seen.update({(f, int(r)): (int(t), g) for f, t, r, g in
                         zip(pdf["flight_iata"], micros, pdf["record_id"], pdf["gate"])})
        ordered = sorted((f, t, r, g) for (f, r), (t, g) in seen.items())
        state.update(tuple([o[i] for o in ordered] for i in range(4)))
        events = [(cur[0], cur[1], prev[3], cur[3]) for prev, cur in zip(ordered, ordered[1:])
                  if cur[0] in touched and cur[0] == prev[0] and cur[3] != prev[3]]
        if not events:
            return
        yield pd.DataFrame({
            "flight_iata": [e[0] for e in events], "flight_date": [key[1]] * len(events),
            "changed_at": pd.to_datetime([e[1] for e in events], unit="us"),
            "old_gate": [e[2] for e in events], "new_gate": [e[3] for e in events]})

    return fold_gates


def gate_change_stream(records: DataFrame, hub: str) -> DataFrame:
    """Stream of the complete gate-change lists of the inbound flights each batch touched."""
    rows = (records.where((F.col("arrival.iata") == hub) & F.col("flight.iata").isNotNull()
                          & F.col("flight_date").isNotNull() & F.col("arrival.gate").isNotNull()
                          & (F.col("arrival.gate") != ""))
            .select("record_id", F.col("flight.iata").alias("flight_iata"), "flight_date",
                    "fetched_at", F.col("arrival.gate").alias("gate")))
    return by_share(rows).applyInPandasWithState(
        fold_gates_function(), GATE_EVENTS, GATE_STATE, "update", GroupStateTimeout.NoTimeout)


CURRENT = ("flight_iata string, flight_date date, direction string, departure_iata string, "
           "arrival_iata string, flight_status string, departure_delay int, arrival_delay int, "
           "last_seen timestamp, observations bigint, uuid string")
CURRENT_STATE = ("ts bigint, uuid string, record_id bigint, flight_status string, "
                 "departure_delay int, arrival_delay int, departure_iata string, "
                 "arrival_iata string, observations bigint")


def current_flight_function(hub: str):
    """Per-flight state of the newest observation and the observation count.

    O(1) per flight: the newest row (latest time, then smallest uuid, then
    smallest record id) and a running count of every row, copies included.
    """
    fields = ["ts", "uuid", "record_id", "flight_status", "departure_delay", "arrival_delay",
              "departure_iata", "arrival_iata"]
    integral = {0, 2, 4, 5}

    def fold_current(key: tuple, batches: Iterator[pd.DataFrame],
                     state: GroupState) -> Iterator[pd.DataFrame]:
        best, count = None, 0
        if state.exists:
            *best, count = state.get
            best = tuple(best)
        for pdf in batches:
            count += len(pdf)
            micros = (pdf["uploaded_timestamp"].astype("int64") // 1000).tolist()
            columns = [micros] + [pdf[f].astype(object).where(pdf[f].notna(), None).tolist()
                                  for f in fields[1:]]
            for cand in zip(*columns):
                # Integer columns with nulls arrive as floats; keep them integers so
                # the state (declared int) round-trips them.
                cand = tuple(int(v) if i in integral and v is not None else v
                             for i, v in enumerate(cand))
                if best is None or (-cand[0], cand[1], cand[2]) < (-best[0], best[1], best[2]):
                    best = cand
        state.update(best + (count,))
        row = dict(zip(fields, best))
        direction = ("outbound" if row["departure_iata"] == hub else
                     "inbound" if row["arrival_iata"] == hub else None)
        yield pd.DataFrame({
            "flight_iata": [key[0]], "flight_date": [key[1]], "direction": [direction],
            "departure_iata": [row["departure_iata"]], "arrival_iata": [row["arrival_iata"]],
            "flight_status": [row["flight_status"]],
            "departure_delay": pd.array([row["departure_delay"]], dtype="Int32"),
            "arrival_delay": pd.array([row["arrival_delay"]], dtype="Int32"),
            "last_seen": pd.to_datetime([row["ts"]], unit="us"),
            "observations": [count], "uuid": [row["uuid"]]})

    return fold_current


def current_flight_stream(records: DataFrame, hub: str) -> DataFrame:
    """Stream of the current state of the flights each batch touched."""
    from hubcast.functions.parsing import parse_date
    from hubcast.plans.flights import bronze
    rows = (bronze(records)
            .select("flight_iata", parse_date("flight_date").alias("flight_date"),
                    "uploaded_timestamp", "uuid", "record_id", "flight_status",
                    "departure_delay", "arrival_delay", "departure_iata", "arrival_iata")
            .where(F.col("flight_iata").isNotNull() & F.col("flight_date").isNotNull()))
    return rows.groupBy("flight_iata", "flight_date").applyInPandasWithState(
        current_flight_function(hub), CURRENT, CURRENT_STATE, "update",
        GroupStateTimeout.NoTimeout)


class EventSink:
    """foreachBatch: replace the events of the flights in the batch, per flight date.

    The target is partitioned by flight date; a batch rewrites only the dates
    of the flights it carries, keeping the other flights' events there.
    """

    def __init__(self, spark: SparkSession, target: str, events: str = EVENTS):
        self.spark, self.target = spark, target
        self.schema = spark.createDataFrame([], events).withColumn(
            "part", F.col("flight_date")).schema

    def handle(self, batch: DataFrame, batch_id: int) -> None:
        """Publish a batch; it is kept meanwhile, since every reading of it would fold all its flights again."""
        batch = batch.persist(StorageLevel.MEMORY_AND_DISK)
        try:
            self.publish(batch, batch_id)
        finally:
            batch.unpersist()

    def publish(self, batch: DataFrame, batch_id: int) -> None:
        touched = batch.select("flight_iata", "flight_date").distinct()
        parts = touched_values(touched, "flight_date")
        if not parts:
            return
        existing = (read_parquet_or_empty(self.spark, self.target, self.schema)
                    .where(F.col("part").isin(parts)).drop("part"))
        kept = existing.join(touched, ["flight_iata", "flight_date"], "left_anti")
        merged = kept.unionByName(batch.select(*existing.columns))
        replace_partitions(merged.withColumn("part", F.col("flight_date")), self.target, "part",
                           os.path.join(self.target + "_staging", f"batch={batch_id}"),
                           len(parts))

    def result(self) -> DataFrame:
        return read_parquet_or_empty(self.spark, self.target, self.schema).drop("part")


def stream_current_flights_stateful(spark: SparkSession, root: str, hub: str = HUB,
                                    folder: str | None = None,
                                    max_files_per_trigger: int | None = None) -> DataFrame:
    """Current state of every flight, kept with O(1) state per flight."""
    folder = folder or fresh_folder(spark, "current_state")
    sink = EventSink(spark, os.path.join(folder, "current"), CURRENT)
    stream = current_flight_stream(stream_table(spark, root, "flight_records",
                                                max_files_per_trigger), hub)
    run_to_end(stream, sink.handle, os.path.join(folder, "checkpoint"), output_mode="update")
    return sink.result()


def stream_gate_changes_stateful(spark: SparkSession, root: str, hub: str = HUB,
                                 folder: str | None = None,
                                 max_files_per_trigger: int | None = None) -> DataFrame:
    """Arrival gate changes of inbound flights, kept with per-flight state."""
    folder = folder or fresh_folder(spark, "gate_state")
    sink = EventSink(spark, os.path.join(folder, "events"), GATE_EVENTS)
    stream = gate_change_stream(stream_table(spark, root, "flight_records",
                                             max_files_per_trigger), hub)
    run_to_end(stream, sink.handle, os.path.join(folder, "checkpoint"), output_mode="update")
    return sink.result()


def stream_status_changes_stateful(spark: SparkSession, root: str, folder: str | None = None,
                                   max_files_per_trigger: int | None = None) -> DataFrame:
    """Status-change events kept with per-flight state instead of day recomputation."""
    folder = folder or fresh_folder(spark, "status_state")
    sink = EventSink(spark, os.path.join(folder, "events"))
    stream = status_change_stream(stream_table(spark, root, "flight_records",
                                               max_files_per_trigger))
    run_to_end(stream, sink.handle, os.path.join(folder, "checkpoint"), output_mode="update")
    return sink.result()
