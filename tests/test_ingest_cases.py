"""Response parsing on hand-made bodies with odd values."""

import json

from pyspark.sql import types as T

from hubcast.plans import ingest
from hubcast.schemas import FLIGHT_RECORD

# Made-up API responses for the test.
RECORD = {"flight_date": "2026-03-14", "flight_status": "scheduled",
          "departure": {"iata": "HBX", "delay": "15", "gate": 12},
          "arrival": {"iata": "FAR", "delay": 7, "baggage": None},
          "airline": {"name": "Example Air ", "iata": "EX"},
          "flight": {"number": "1", "iata": "EX1", "codeshared": {"flight_iata": "op9"}},
          "aircraft": None, "extra_key": 1}
BODIES = [
    (1, 200, json.dumps({"pagination": {}, "data": [RECORD, 5]})),
    (2, 200, '{"data": ['),
    (3, 429, '{"error": "rate limited"}'),
    (4, 200, json.dumps({"data": []})),
    (5, 500, None),
]


def responses(spark):
    return spark.createDataFrame(
        [(i, "2026-03-14 12:00:00", "EX", f"https://api.invalid/?offset={i}", s, b, None)
         for i, s, b in BODIES],
        "response_id bigint, fetched_at string, airline_iata string, request_url string, "
        "http_status int, body string, error string").selectExpr(
        "response_id", "CAST(fetched_at AS TIMESTAMP) AS fetched_at", "airline_iata",
        "request_url", "http_status", "body", "error")


def test_records_keep_good_leaves_and_null_bad_ones(spark):
    rows = ingest.flight_rows(responses(spark)).collect()
    assert len(rows) == 2
    r = next(x for x in rows if x["flight_iata"] == "EX1")
    assert r["departure_delay"] is None
    assert r["departure_gate"] == "12"
    assert r["arrival_delay"] == 7
    assert r["flight_codeshared"] == '{"flight_iata":"op9"}'
    assert r["airline_name"] == "Example Air "
    assert r["aircraft_registration"] is None and r["live_is_ground"] is None
    other = next(x for x in rows if x["flight_iata"] is None)
    assert other["uuid"] == "6f4ab07d-923f-5d64-a638-7fd70d8ea374"


def test_failures_have_reasons(spark):
    got = {r["response_id"]: r["reason"]
           for r in ingest.flight_response_failures(responses(spark)).collect()}
    assert got == {2: "unreadable_body", 3: "http_status", 4: "no_records", 5: "http_status"}


def test_drift_lists_text_delay_and_non_object_element(spark):
    got = sorted(tuple(r) for r in ingest.flight_type_drift(responses(spark)).collect())
    assert got == [(1, 0, "departure.delay", "string"), (1, 1, "*", "integer")]


def test_landed_json_files_read_like_stored_responses(spark):
    import datetime as dt
    import os
    import tempfile
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    for i, (_, status, body) in enumerate(BODIES):
        if status == 200 and body and body.startswith('{"pagination"'):
            with open(os.path.join(folder, f"page{i}.json"), "w") as fh:
                fh.write(body)
    at = dt.datetime(2026, 3, 14, 12, 0)
    got = ingest.flight_json_files(spark, folder, at).collect()
    want = ingest.flight_rows(responses(spark)).drop("response_id").collect()
    assert sorted(map(repr, got)) == sorted(map(repr, want))


def _one_response(spark, body):
    from hubcast.session import ensure_utc
    ensure_utc(spark)
    return spark.createDataFrame([(1, None, 200, body)],
                                 "response_id bigint, fetched_at timestamp, http_status int, body string")


def test_json_edge_cases_of_made_up_bodies(spark):
    from hubcast.plans.ingest import flight_response_failures, flight_rows
    repeated = '{"data": [{"flight_date": "2026-03-02", "x": 1, "x": 2}]}'
    assert [r.flight_date for r in flight_rows(_one_response(spark, repeated)).collect()] == ["2026-03-02"]
    for broken in (repeated + " }", repeated + " extra", repeated[:-1], "", repeated + "," + repeated):
        assert flight_rows(_one_response(spark, broken)).count() == 0
    nan = '{"data": [{"live": {"latitude": "NaN", "longitude": 2}}]}'
    row = flight_rows(_one_response(spark, nan)).first()
    assert (row.live_latitude, row.live_longitude) == (None, 2.0)
    text = '{"data": ["{\\"flight_date\\": \\"2026-03-02\\"}"]}'
    assert [r.flight_date for r in flight_rows(_one_response(spark, text)).collect()] == [None]


def test_forecast_period_ending_in_year_9999(spark):
    import datetime as dt

    from hubcast.plans.hub import attach_forecast
    deps = spark.createDataFrame([("u", dt.datetime(2026, 3, 2, 5, 30), 1, "ACTIVE")],
                                 "uuid string, departure_scheduled timestamp, departure_delay int, flight_status string")
    old, new = dt.datetime(2026, 3, 1), dt.datetime(2026, 3, 2)
    periods = spark.createDataFrame(
        [(1, "HBX", "hourly", old, "2026-03-02T05:00:00+00:00", "2026-03-02T06:00:00+00:00", 10, "1 mph", "Sun"),
         (2, "HBX", "hourly", new, "2026-03-02T00:00:00+00:00", "9999-12-31T00:00:00+00:00", 20, "2 mph", "Rain")],
        "row_id bigint, location_code string, kind string, fetched_at timestamp, startTime string, endTime string, "
        "temperature int, windSpeed string, shortForecast string")
    assert [r.temperature for r in attach_forecast(deps, periods).collect()] == [20]


def test_added_and_dropped_fields_are_reported(spark):
    """Made-up responses: a new field at two levels, a missing one, and a value that is always null."""
    record = {"flight_date": "2026-03-14", "flight_status": "active", "airline": {"name": "A", "iata": "AA"},
              "live": None, "a b": {"c": 1}, "flight": {"codeshared": {"x": 1}, "number": "1", "iata": "AA1", "icao": "A1"}}
    later = {"airline": {"name": None, "iata": "AA", "alliance": "Sky"}}
    rows = [(1, 200, json.dumps({"data": [record, 7]})), (2, 200, json.dumps({"data": [later]})), (3, 500, "x")]
    responses = spark.createDataFrame(rows, "response_id bigint, http_status int, body string")
    declared = T.StructType([f for f in FLIGHT_RECORD.fields if f.name not in ("departure", "arrival")])
    assert ingest.field_changes(responses, "$.data", declared) == [
        ("a b", "added", "struct<c:bigint>"), ("aircraft", "dropped", None),
        ("airline.alliance", "added", "string"), ("airline.icao", "dropped", None)]
    assert ingest.field_changes(responses.where("http_status = 500"), "$.data", declared) == []
