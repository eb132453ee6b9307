"""Departures, arrivals and current flights on a handful of hand-made records."""

import datetime as dt
import tempfile
import uuid

from hubcast.plans import flights
from hubcast.schemas import FLIGHT_RECORD

T8, T9 = dt.datetime(2026, 3, 14, 8, 0), dt.datetime(2026, 3, 14, 9, 0)


def group(**values):
    return values


def record(rid, fetched, flight, date, status, dep, arr, dep_delay=None, arr_delay=None,
           sched="2026-03-14T10:00:00-05:00", gate=None):
    return {"record_id": rid, "fetched_at": fetched, "flight_date": date,
            "flight_status": status,
            "departure": group(iata=dep, delay=dep_delay, scheduled=sched),
            "arrival": group(iata=arr, delay=arr_delay, gate=gate,
                             scheduled="2026-03-14T18:00:00+00:00"),
            "airline": group(name="Example air", iata="EX"),
            "flight": group(iata=flight, number=flight[2:])}


# Made-up flight records for the test.
ROWS = [
    record(1, T8, "EX1", "2026-03-14", "scheduled", "HBX", "FAR", dep_delay=5),
    record(2, T9, "EX1", "2026-03-14", "scheduled", "HBX", "FAR", dep_delay=10),
    record(2, T9, "EX1", "2026-03-14", "scheduled", "HBX", "FAR", dep_delay=10),
    record(4, T9, "EX1", "2026-03-14", "active", "HBX", "FAR", dep_delay=0),
    record(5, T9, "EX2", "2026-03-14", "landed", "hbx", "FAR"),
    record(6, T9, "EX3", "TBD", "scheduled", "HBX", "FAR"),
    record(7, T8, "EX4", "2026-03-14", "scheduled", "FAR", "HBX", dep_delay=7, arr_delay=None),
]


def landing(spark) -> str:
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    schema = "record_id bigint, fetched_at timestamp, " + FLIGHT_RECORD.simpleString()[7:-1]
    spark.createDataFrame(ROWS, schema).write.parquet(f"{root}/flight_records.parquet")
    # Made-up airport lines for the test.
    spark.createDataFrame(
        [(1, "KHBX:HBX:HUB:HUBTOWN:USA:032:52:12:N:097:02:00:W:00985:32.870:-97.050"),
         (2, "EFAR:FAR:FAR FIELD:FARTON:ENGALND:051:30:00:N:000:30:00:W:00025:51.5:-0.5")],
        "line_no bigint, line string").write.parquet(f"{root}/airport_lines.parquet")
    return root


def key(flight, date, status):
    return str(uuid.uuid5(uuid.NAMESPACE_DNS, f"{flight}-{date}-{status}"))


def test_current_flight_picks_newest_then_smallest_uuid(spark):
    cur = {(r["flight_iata"], str(r["flight_date"])): r
           for r in flights.current_flight_status(spark, landing(spark)).collect()}
    assert ("EX3", "None") not in cur
    ex1 = cur[("EX1", "2026-03-14")]
    expected = min(key("EX1", "2026-03-14", "scheduled"), key("EX1", "2026-03-14", "active"))
    assert ex1["uuid"] == expected and ex1["observations"] == 4
    assert ex1["direction"] == "outbound" and ex1["last_seen"] == T9
    assert cur[("EX2", "2026-03-14")]["direction"] is None
    assert cur[("EX4", "2026-03-14")]["direction"] == "inbound"


def test_departures_one_row_per_key_with_labels_and_geography(spark):
    deps = {r["uuid"]: r for r in flights.departures_refresh(spark, landing(spark)).collect()}
    sched = deps[key("EX1", "2026-03-14", "scheduled")]
    assert sched["departure_delay"] == 10 and sched["flight_status"] == "DELAYED"
    assert sched["departure_scheduled"] == dt.datetime(2026, 3, 14, 15, 0)
    assert sched["arrival_country"] == "ENGLAND" and sched["arrival_international"] == "Y"
    assert sched["airline_name"] == "EXAMPLE AIR"
    assert deps[key("EX1", "2026-03-14", "active")]["flight_status"] == "ACTIVE"
    assert key("EX2", "2026-03-14", "landed") not in deps
    assert deps[key("EX3", "TBD", "scheduled")]["flight_date"] is None
    assert len(deps) == 3


def test_arrivals_fill_gate_and_label_from_departure_delay(spark):
    arrs = flights.arrivals_refresh(spark, landing(spark)).collect()
    assert len(arrs) == 1
    a = arrs[0]
    assert a["flight_status"] == "DEPART DELAYED" and a["arrival_gate"] == "UNASSIGNED"
    assert a["depart_country"] == "ENGLAND" and a["depart_international"] == "Y"
    assert "departure_delay" not in a.asDict()
