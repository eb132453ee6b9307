"""Dashboard pages over current flights: departures, arrivals and delays."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, functions as F

from hubcast.operators.ordering import number_rows
from hubcast.plans.flight_stats import current_flights

BOARD_DAY = dt.date(2026, 3, 14)


def departures_board(spark: SparkSession, root: str, day: dt.date = BOARD_DAY) -> DataFrame:
    """A day's departures: each current departing flight once, in scheduled order.

    Ordered by scheduled departure (unknown last), then uuid; board_position
    numbers that order from 1.
    """
    deps, _ = current_flights(spark, root, day)
    return departures_board_rows(deps, day)


def departures_board_rows(current_departures: DataFrame, day: dt.date) -> DataFrame:
    """The departures board over any current-departures table (for example the
    maintained upsert target, partitioned by flight date, so the day filter
    prunes to one partition)."""
    rows = current_departures.where(F.col("flight_date") == F.lit(day))
    board = rows.select("uuid", "flight_iata", "airline_name", "arrival_iata", "arrival_city",
                        "departure_scheduled", "departure_estimated", "departure_delay",
                        "flight_status")
    return number_rows(board, [F.col("departure_scheduled").asc_nulls_last(), F.col("uuid")],
                       "board_position")


def arrivals_board(spark: SparkSession, root: str, day: dt.date = BOARD_DAY) -> DataFrame:
    """A day's arrivals with gate and belt; unknown ones read UNASSIGNED."""
    _, arrs = current_flights(spark, root, day)
    return arrivals_board_rows(arrs, day)


def arrivals_board_rows(current_arrivals: DataFrame, day: dt.date) -> DataFrame:
    """The arrivals board over any current-arrivals table (see ``departures_board_rows``)."""
    rows = current_arrivals.where(F.col("flight_date") == F.lit(day))
    board = rows.select("uuid", "flight_iata", "airline_name", "departure_iata", "depart_city",
                        "arrival_scheduled", "arrival_estimated", "arrival_gate",
                        "arrival_baggage", "flight_status")
    return number_rows(board, [F.col("arrival_scheduled").asc_nulls_last(), F.col("uuid")],
                       "board_position")


def delayed_flights(spark: SparkSession, root: str) -> DataFrame:
    """Current delayed flights in both directions, longest delay first.

    A flight is listed when its label contains DELAYED; delay_minutes is the
    departure delay for departures and the arrival delay for arrivals (which
    may be missing for DEPART DELAYED). Ordered by delay (missing last), then
    direction and uuid. The list spans every day, so it is numbered with a
    distributed sort.
    """
    current_deps, current_arrs = current_flights(spark, root)
    deps = (current_deps.where(F.col("flight_status").contains("DELAYED"))
            .select(F.lit("departure").alias("direction"), "uuid", "flight_iata", "flight_date",
                    "flight_status", F.col("departure_delay").alias("delay_minutes")))
    arrs = (current_arrs.where(F.col("flight_status").contains("DELAYED"))
            .select(F.lit("arrival").alias("direction"), "uuid", "flight_iata", "flight_date",
                    "flight_status", F.col("arrival_delay").alias("delay_minutes")))
    return number_rows(deps.unionByName(arrs),
                       [F.col("delay_minutes").desc_nulls_last(), F.col("direction"),
                        F.col("uuid")], "position")


# --- expected rows as DuckDB SQL, an independent statement used by the tests ---

def _views() -> str:
    from hubcast.plans.flights import FLIGHT_VIEWS_SQL
    return FLIGHT_VIEWS_SQL


DEPARTURES_BOARD_SQL = f"""WITH {_views()}
SELECT CAST(ROW_NUMBER() OVER (ORDER BY departure_scheduled NULLS LAST, uuid) AS INTEGER)
         AS board_position, uuid, flight_iata, airline_name, arrival_iata, arrival_city,
       departure_scheduled, departure_estimated, departure_delay, flight_status
FROM cur_departures WHERE flight_date = DATE '2026-03-14'"""

ARRIVALS_BOARD_SQL = f"""WITH {_views()}
SELECT CAST(ROW_NUMBER() OVER (ORDER BY arrival_scheduled NULLS LAST, uuid) AS INTEGER)
         AS board_position, uuid, flight_iata, airline_name, departure_iata, depart_city,
       arrival_scheduled, arrival_estimated, arrival_gate, arrival_baggage, flight_status
FROM cur_arrivals WHERE flight_date = DATE '2026-03-14'"""

DELAYED_FLIGHTS_SQL = f"""WITH {_views()},
d AS (SELECT 'departure' AS direction, uuid, flight_iata, flight_date, flight_status,
             departure_delay AS delay_minutes FROM cur_departures WHERE flight_status LIKE '%DELAYED%'
      UNION ALL
      SELECT 'arrival', uuid, flight_iata, flight_date, flight_status, arrival_delay
      FROM cur_arrivals WHERE flight_status LIKE '%DELAYED%')
SELECT CAST(ROW_NUMBER() OVER (ORDER BY delay_minutes DESC NULLS LAST, direction, uuid) AS INTEGER)
         AS position, * FROM d"""
