import datetime as dt
import uuid

from hypothesis import given, settings, strategies as st
from pyspark.sql import functions as F

from hubcast.functions import (arrival_status, boolean_label, departure_status, flight_uuid,
                               parse_decimal, parse_timestamp, strict_int, wind_mph)
from hubcast.functions.parsing import json_type


def test_uuid_known_vector(spark):
    df = spark.createDataFrame([("AA100", "2024-01-15", "scheduled")], "a string, b string, c string")
    assert df.select(flight_uuid("a", "b", "c")).first()[0] == "d3209c36-691f-562e-90dd-0e71384c8694"


def test_uuid_null_parts_are_written_none(spark):
    df = spark.createDataFrame([(None, "2024-01-15", None)], "a string, b string, c string")
    got = df.select(flight_uuid("a", "b", "c")).first()[0]
    assert got == str(uuid.uuid5(uuid.NAMESPACE_DNS, "None-2024-01-15-None"))


@settings(max_examples=25, deadline=None)
@given(st.lists(st.tuples(st.text(max_size=12), st.text(max_size=12), st.text(max_size=12)),
                min_size=1, max_size=20))
def test_uuid_matches_python(spark, parts):
    df = spark.createDataFrame(parts, "a string, b string, c string")
    got = [r[0] for r in df.select(flight_uuid("a", "b", "c")).collect()]
    want = [str(uuid.uuid5(uuid.NAMESPACE_DNS, f"{a}-{b}-{c}")) for a, b, c in parts]
    assert got == want


STATUS_CASES = [
    # status, departure delay, arrival delay, departure label, arrival label
    ("landed", 30, 30, "LANDED", "LANDED"),
    ("scheduled", 5, None, "DELAYED", "DEPART DELAYED"),
    ("scheduled", 0, 0, "SCHEDULED", "ON TIME"),
    ("scheduled", None, None, "SCHEDULED", "ON TIME"),
    ("active", 12, None, "ENROUTE DELAYED", "DEPART DELAYED"),
    ("active", -3, 4, "ACTIVE", "DELAYED"),
    ("cancelled", 20, None, "ENROUTE DELAYED", "DEPART DELAYED"),
    ("cancelled", None, None, "CANCELLED", "CANCELLED"),
    ("Landed", None, None, "LANDED", "LANDED"),
    (None, 5, None, "ENROUTE DELAYED", "DEPART DELAYED"),
    (None, None, None, None, None),
]


def test_status_labels(spark):
    df = spark.createDataFrame([c[:3] for c in STATUS_CASES], "s string, d int, a int")
    got = df.select(departure_status("s", "d"), arrival_status("s", "a", "d")).collect()
    assert [tuple(r) for r in got] == [c[3:] for c in STATUS_CASES]


def test_parsers(spark):
    df = spark.createDataFrame(
        [("00180", "32.870", "2026-03-08T12:45:00-05:00", "5 to 10 mph", True),
         ("-0003", ".5", "TBD", "9 mph", False),
         ("12a", "1e5", "", "calm", None),
         ("", "N/A", None, None, None)],
        "i string, d string, t string, w string, b boolean")
    got = df.select(strict_int("i"), parse_decimal("d"), parse_timestamp("t"), wind_mph("w"),
                    boolean_label("b")).collect()
    assert [tuple(r) for r in got] == [
        (180, 32.87, dt.datetime(2026, 3, 8, 17, 45), 10, "TRUE"),
        (-3, 0.5, None, 9, "FALSE"),
        (None, None, None, None, None),
        (None, None, None, None, None)]


def test_json_types(spark):
    values = ['"x"', "1", "-7", "1.5", "15.0", "1e3", "true", "{}", "[1]", "null"]
    df = spark.createDataFrame([(v,) for v in values], "j string")
    got = [r[0] for r in df.select(json_type(F.parse_json("j"))).collect()]
    assert got == ["string", "integer", "integer", "number", "number", "number", "boolean",
                   "object", "array", None]


def test_a_time_without_a_date_is_unreadable(spark):
    texts = ["12:30", "T08:00", "1:30-05:00", "2026", "2026-03", "", "TBD", None]
    df = spark.createDataFrame([(t,) for t in [*texts, "2026-03-14T08:00:00-05:00", " 2026-03-14"]], "t string")
    got = [r[0] for r in df.select(F.unix_seconds(parse_timestamp("t"))).collect()]
    assert got == [None] * len(texts) + [1773493200, 1773446400]
