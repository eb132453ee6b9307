"""Gate plans on small days made up for the test, and over whole tables."""

import datetime as dt
import os

import pytest

from hubcast.plans import hub_operations
from tests.conftest import assert_same, duck, tables_dir

ARRIVALS = ("uuid string, flight_iata string, flight_date date, arrival_estimated timestamp, "
            "arrival_scheduled timestamp, arrival_gate string")


def at(minute):
    return dt.datetime(2026, 3, 14, 10, 0) + dt.timedelta(minutes=minute)


def test_flights_keep_their_gate_or_get_the_first_free_one(spark):
    day = at(0).date()
    flights = [("a", at(0), "B2"), ("b", at(10), "B2"), ("c", at(45), "B2"), ("d", at(20), "UNASSIGNED"), ("e", at(20), ""),
               ("f", at(60), "A1"), ("g", None, "A1"), ("h", at(61), None)]
    rows = [(u, u, day, t, None, g) for u, t, g in flights] + [("x", "x", None, None, at(0), "B2")]
    found = {r.uuid: r.planned_gate for r in hub_operations.plan_gates(spark.createDataFrame(rows, ARRIVALS)).collect()}
    # b overlaps a, and at A1 it leaves room for f; d and e find both gates taken, as does h
    assert found == {"a": "B2", "b": "A1", "c": "B2", "d": None, "e": None, "f": "A1", "h": None, "x": "B2"}


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_no_two_flights_share_a_gate(spark, data_root, folder):
    plan = hub_operations.gate_plan(spark, os.path.join(data_root, folder)).toPandas()
    assert plan["uuid"].is_unique and plan["planned_gate"].notna().any()
    for _, gate in plan.groupby(["flight_date", "planned_gate"]):
        gaps = gate["expected_arrival"].sort_values().diff().dropna()
        assert (gaps >= dt.timedelta(minutes=45)).all()


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_alternates_equal_sql(spark, data_root, folder):
    root = tables_dir(data_root, folder)
    assert_same(hub_operations.diversion_alternates(spark, root), duck(root), hub_operations.DIVERSION_ALTERNATES_SQL)
