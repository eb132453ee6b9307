"""Brute-force and end-to-end checks for queries without a SQL statement of their rows."""

import datetime as dt
import tempfile

from pyspark.sql import functions as F

from hubcast.plans import airports, flight_stats
from hubcast.sources.airports import read_airport_file
from hubcast.streaming import refresh
from tests.conftest import tables_dir


def test_rotation_delay_matches_the_recursion(spark, data_root):
    root = tables_dir(data_root, "sf0.01")
    legs = {}
    for r in flight_stats.aircraft_rotation_delay(spark, root).collect():
        legs.setdefault(r["registration"], []).append(r)
    checked = 0
    for rows in legs.values():
        rows.sort(key=lambda r: (r["departure_scheduled"], r["uuid"]))
        d = max(0.0, float(rows[0]["departure_delay"] or 0))
        assert abs(rows[0]["knock_on_delay_minutes"] - d) < 1e-9
        assert rows[0]["previous_flight_iata"] is None
        for prev, cur in zip(rows, rows[1:]):
            both = prev["arrival_delay"] is not None and prev["departure_delay"] is not None
            en_route = prev["arrival_delay"] - prev["departure_delay"] if both else 0
            d = max(0.0, d + en_route - (cur["turn_buffer_minutes"] or 0.0))
            assert cur["previous_flight_iata"] == prev["flight_iata"]
            assert abs(cur["knock_on_delay_minutes"] - d) < 1e-6
            checked += 1
    assert checked > 0


def test_airport_file_round_trip(spark, data_root):
    lines = spark.read.parquet(f"{tables_dir(data_root, 'sf0.001')}/airport_lines.parquet")
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    lines.orderBy("line_no").select("line").coalesce(1).write.text(f"{folder}/airports")
    from_file = read_airport_file(spark, f"{folder}/airports")
    from_table = airports.read_airport_lines(spark, tables_dir(data_root, "sf0.001"))
    assert sorted(map(tuple, from_file.collect()), key=repr) == sorted(
        map(tuple, from_table.collect()), key=repr)


def test_line_report_counts_bad_lines(spark, data_root):
    root = tables_dir(data_root, "sf0.001")
    report = airports.airport_line_report(spark, root).first()
    parsed = airports.read_airport_lines(spark, root)
    lines = spark.read.parquet(f"{root}/airport_lines.parquet")
    short = lines.where(F.size(F.split("line", ":", -1)) < 16).count()
    assert report["lines"] == lines.count()
    assert report["lines_with_bad_fields"] >= short
    nulls = parsed.where(F.greatest(*[F.col(c).isNull().cast("int")
                                      for c in parsed.columns[1:]]) > 0).count()
    assert report["lines_with_bad_fields"] == nulls


def test_flight_refresh_logs_each_gate(spark, data_root):
    log = refresh.flight_refresh_stream(spark, tables_dir(data_root, "sf0.01")).collect()
    assert {r["dataset"] for r in log} == {"departures", "arrivals"}
    dep = next(r for r in log if r["dataset"] == "departures")
    assert dep["responses"] == 36 and dep["failed_requests"] > 0


def _record(n: int, outbound: bool) -> dict:
    dep, arr = ("HBX", "FAR") if outbound else ("FAR", "HBX")
    return {"flight_date": "2026-03-14", "flight_status": "scheduled",
            "departure": {"iata": dep, "delay": n % 3, "scheduled": "2026-03-14T08:00:00+00:00",
                          "estimated": "2026-03-14T08:05:00+00:00"},
            "arrival": {"iata": arr, "scheduled": "2026-03-14T11:00:00+00:00", "gate": "A1"},
            "airline": {"name": "Example Air", "iata": "EX"},
            "flight": {"number": str(n), "iata": f"EX{n}"}}


def test_flight_refresh_promotes_clean_data_and_upserts(spark):
    import json
    landing = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    # Made-up airport list and API responses for the test; every gate passes.
    spark.createDataFrame(
        [(1, "KHBX:HBX:HUB:HUBTOWN:USA:032:52:12:N:097:02:00:W:00985:32.870:-97.050"),
         (2, "EFAR:FAR:FAR FIELD:FARTON:ENGLAND:051:30:00:N:000:30:00:W:00025:51.5:-0.5")],
        "line_no bigint, line string").write.parquet(f"{landing}/airport_lines.parquet")
    body = json.dumps({"data": [_record(n, n % 2 == 0) for n in range(1, 7)]})
    spark.createDataFrame(
        [(1, dt.datetime(2026, 3, 14, 7, 0), "EX", "https://api.invalid/?dep_iata=HBX", 200,
          body, None)],
        "response_id bigint, fetched_at timestamp, airline_iata string, request_url string, "
        "http_status int, body string, error string").write.parquet(
        f"{landing}/flight_responses.parquet")
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    job = refresh.run_flight_refresh(spark, landing, folder, f"{folder}/checkpoint")
    log = {r["dataset"]: r for r in job.run_log().collect()}
    assert log["departures"]["promoted"] and log["arrivals"]["promoted"]
    assert spark.table(job.gold("departures")).count() == 3
    assert job.current["arrivals"].rows().count() == 3
    from hubcast.streaming.upserts import stream_feed_upsert
    fed = stream_feed_upsert(spark, f"{folder}/feed/departures", "departures",
                             f"{folder}/fed/departures", f"{folder}/fed_checkpoint")
    gold = spark.table(job.gold("departures")).select(*fed.columns)
    assert sorted(map(tuple, fed.collect()), key=repr) == sorted(map(tuple, gold.collect()),
                                                                   key=repr)


def test_weather_refresh_promotes_clean_forecasts(spark):
    import json
    landing = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    # Made-up forecast responses for the test: complete periods, so both gates pass.
    def period(n, hourly):
        start = dt.datetime(2026, 3, 14, 6) + dt.timedelta(hours=n if hourly else 12 * n)
        end = start + dt.timedelta(hours=1 if hourly else 12)
        return {"number": n + 1, "name": "" if hourly else f"Period {n}",
                "startTime": start.isoformat() + "-05:00", "endTime": end.isoformat() + "-05:00",
                "isDaytime": n % 2 == 0, "temperature": 50 + n, "temperatureUnit": "F",
                "windSpeed": "5 mph", "windDirection": "N", "shortForecast": "Sunny",
                "detailedForecast": "" if hourly else "Sunny, high near 60."}
    rows = [(1, "HBX", kind, f"https://wx.invalid/{kind}", dt.datetime(2026, 3, 14, 5), 200,
             json.dumps({"properties": {"periods": [period(n, kind == "hourly")
                                                    for n in range(4)]}}))
            for kind in ("weekly", "hourly")]
    rows = [(i + 1,) + r[1:] for i, r in enumerate(rows)]
    spark.createDataFrame(rows, "response_id bigint, location_code string, kind string, "
                                "request_url string, fetched_at timestamp, http_status int, "
                                "body string").write.parquet(f"{landing}/forecast_responses.parquet")
    spark.createDataFrame([(1, "HBX", 32.87, -97.05, "https://wx.invalid/points/32.87,-97.05",
                            dt.datetime(2026, 3, 14, 4), 200,
                            '{"properties": {"forecast": "https://wx.invalid/weekly"}}')],
                          "response_id bigint, location_code string, latitude double, "
                          "longitude double, request_url string, fetched_at timestamp, "
                          "http_status int, body string").write.parquet(
        f"{landing}/point_responses.parquet")
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    job = refresh.run_weather_refresh(spark, landing, folder, f"{folder}/checkpoint")
    log = {r["dataset"]: r for r in job.run_log().collect()}
    assert log["hourly_forecast"]["promoted"] and log["weekly_forecast"]["promoted"]
    assert log["forecast_points"]["promoted"]
    gold = spark.table(job.gold("hourly")).collect()
    assert len(gold) == 4 and {r["short_forecast"] for r in gold} == {"SUNNY"}
