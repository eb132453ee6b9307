"""Reports over a few made-up flights and forecasts, with expected rows worked out by hand."""

import datetime as dt
import tempfile

import pytest

from hubcast.plans import flight_stats, hub, weather
from hubcast.schemas import FLIGHT_RECORD
from tests.test_flight_semantics import T9, key, record

DAY = "2026-03-14"
PERIOD = ("row_id bigint, location_code string, kind string, fetched_at timestamp, number int, name string, "
          "startTime string, endTime string, isDaytime boolean, temperature int, temperatureUnit string, "
          "windSpeed string, windDirection string, shortForecast string, detailedForecast string")


def at(hour, minute=0):
    return dt.datetime(2026, 3, 14, hour, minute)


def arriving(rid, flight, gate, estimated, delay=None):
    r = record(rid, T9, flight, DAY, "scheduled", "FAR", "HBX", arr_delay=delay, gate=gate)
    r["arrival"]["estimated"] = estimated
    return r


# Made-up flight records for the test. Without an estimate, a flight arrives at 18:00.
FLIGHTS = [
    arriving(1, "EX1", "A1", None),
    arriving(2, "EX2", "A1", f"{DAY}T18:30:00+00:00"),
    arriving(3, "EX3", "A1", f"{DAY}T18:45:00+00:00"),
    arriving(4, "EX4", "B1", None, delay=5),
    record(5, T9, "EX5", DAY, "scheduled", "HBX", "FAR", dep_delay=10, sched=f"{DAY}T10:00:00-05:00"),
    record(6, T9, "EX6", DAY, "cancelled", "HBX", "FAR", sched=f"{DAY}T09:30:00-05:00"),
]


def hourly(row_id, fetched, number, start, temperature, text):
    """An hour's forecast; ``start`` is the local hour, five hours behind UTC."""
    return (row_id, "HBX", "hourly", fetched, number, "", f"{DAY}T{start:02}:00:00-05:00",
            f"{DAY}T{start + 1:02}:00:00-05:00", True, temperature, "F", "9 mph", "N", text, "")


# Made-up forecasts for the test: two hours were forecast again later, one row is a copy.
PERIODS = [
    hourly(1, at(10), 1, 9, 50, "Snow Showers"),
    hourly(2, at(11), 1, 9, 40, "Light Snow"),
    hourly(2, at(11), 1, 9, 40, "Light Snow"),
    hourly(3, at(11), 2, 10, 60, "Thunderstorms"),
    hourly(4, at(11), 3, 12, 55, "Sunny"),
    hourly(5, at(13), 1, 9, 45, "Light Snow"),
    hourly(6, at(15, 30), 1, 10, 65, "Thunderstorms"),
]


@pytest.fixture(scope="module")
def landing(spark):
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    schema = "record_id bigint, fetched_at timestamp, " + FLIGHT_RECORD.simpleString()[7:-1]
    spark.createDataFrame(FLIGHTS, schema).write.parquet(f"{root}/flight_records.parquet")
    spark.createDataFrame(PERIODS, PERIOD).write.parquet(f"{root}/forecast_periods.parquet")
    spark.createDataFrame([(1, "EFAR:FAR:FAR FIELD:FARTON:ENGLAND:051:30:00:N:000:30:00:W:00025:51.5:-0.5")],
                          "line_no bigint, line string").write.parquet(f"{root}/airport_lines.parquet")
    return root


def rows(df, *columns):
    return sorted(map(tuple, (df.select(*columns) if columns else df).collect()))


def test_gate_conflicts(spark, landing):
    one, two, three = (key(f, DAY, "scheduled") for f in ("EX1", "EX2", "EX3"))
    assert rows(flight_stats.gate_conflicts(spark, landing)) == sorted([
        ("A1", min(one, two), max(one, two), 15.0), ("A1", min(two, three), max(two, three), 30.0)])


def test_hub_daily_report(spark, landing):
    assert rows(hub.hub_daily_report(spark, landing)) == [
        (dt.date(2026, 3, 14), 2, 4, 1, 1, 1, 10.0, 45.0, 65.0)]


def test_departures_see_the_newest_forecast_before_them(spark, landing):
    found = hub.departures_with_weather(spark, landing)
    assert rows(found, "departure_scheduled", "temperature", "forecast_fetched_at") == [
        (at(14, 30), 45, at(13)), (at(15), 60, at(11))]


def test_severe_weather_windows(spark, landing):
    assert rows(weather.severe_weather_windows(spark, landing)) == [
        ("HBX", at(14), at(16), 2, ["LIGHT SNOW", "THUNDERSTORMS"])]


def test_weather_report(spark, landing):
    found = weather.weather_report(spark, landing)
    assert rows(found, "report_position", "kind", "number", "start_time", "temperature", "short_forecast") == [
        (1, "hourly", 1, at(14), 40, "LIGHT SNOW"), (2, "hourly", 2, at(15), 60, "THUNDERSTORMS"),
        (3, "hourly", 3, at(17), 55, "SUNNY")]


def test_forecast_revisions(spark, landing):
    assert rows(weather.forecast_revisions(spark, landing)) == [
        ("HBX", "hourly", at(14), 3, 50, 45, 40, 50, 2), ("HBX", "hourly", at(15), 2, 60, 65, 60, 65, 1),
        ("HBX", "hourly", at(17), 1, 55, 55, 55, 55, 1)]
