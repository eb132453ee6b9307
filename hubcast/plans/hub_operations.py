"""Plans for the hub's operators: arrival gates for the day, and airports to divert to."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, functions as F

from hubcast.plans.airports import airport_dimension_refresh
from hubcast.plans.flight_stats import current_observations
from hubcast.plans.flights import current_arrivals, flight_bronze_load
from hubcast.session import HUB

EARTH_KM = 6371.0
#: Distances computed at a time.
AT_ONCE = 4_000_000


# --- gates --------------------------------------------------------------------

def place_at_gates(day: pd.DataFrame, minutes: int) -> pd.DataFrame:
    """Gates for one day's arrivals, which come with ``uuid``, ``expected_arrival`` and ``current_gate``."""
    day = day.sort_values(["expected_arrival", "uuid"]).reset_index(drop=True)
    times = day["expected_arrival"].astype("datetime64[us]").astype("int64").to_numpy()
    own = day["current_gate"].astype(object).where(day["current_gate"].notna(), None).tolist()
    held: dict[str, list[int]] = {gate: [] for gate in sorted({g for g in own if g is not None})}
    planned, span = [None] * len(day), minutes * 60 * 1_000_000

    def free(gate: str, time: int) -> bool:
        return all(abs(time - other) >= span for other in held[gate])

    for keeping in (True, False):
        for i, time in enumerate(times):
            if planned[i] is None:
                choices = [own[i]] if keeping and own[i] is not None else [] if keeping else held
                planned[i] = next((gate for gate in choices if free(gate, time)), None)
                if planned[i] is not None:
                    held[planned[i]].append(time)
    return day.assign(planned_gate=pd.Series(planned, dtype=object))


def plan_gates(arrivals: DataFrame, minutes: int = 45) -> DataFrame:
    """A gate for every expected arrival, so that no two flights hold one gate at once.

    Flights keep their gate where they can; the others get the first gate that
    is free for ``minutes``, or none. A day at the hub is planned in one task:
    it has no more flights than the hub's runways can take.
    """
    gate = F.when(~F.col("arrival_gate").isin("UNASSIGNED", ""), F.col("arrival_gate"))
    flights = arrivals.select(
        "uuid", "flight_iata", "flight_date", F.coalesce("arrival_estimated", "arrival_scheduled").alias("expected_arrival"),
        gate.alias("current_gate")).where(F.col("expected_arrival").isNotNull())

    def plan(day: pd.DataFrame) -> pd.DataFrame:
        return place_at_gates(day, minutes)

    shape = ("uuid string, flight_iata string, flight_date date, expected_arrival timestamp, "
             "current_gate string, planned_gate string")
    return flights.groupBy("flight_date").applyInPandas(plan, shape)


def gate_plan(spark: SparkSession, root: str) -> DataFrame:
    """The arrival gates of every day, planned so that no two flights hold one gate at once."""
    return plan_gates(current_arrivals(spark, root))


# --- diversions ---------------------------------------------------------------

def _positioned(latitude: str, longitude: str):
    return F.col(latitude).between(-90, 90) & F.col(longitude).between(-180, 180)


def nearest_airports(flights: DataFrame, airports: DataFrame, most: int = 3) -> DataFrame:
    """The ``most`` airports nearest to each flight by great circle, ties by icao.

    ``flights`` has ``latitude`` and ``longitude``. The airport list, which has
    a fixed size, goes to every task as arrays, and a task compares its flights
    with all airports in blocks.
    """
    known = airports.select("icao", "latitude", "longitude").distinct().toPandas().sort_values("icao", ignore_index=True)
    icao, there = known["icao"].to_numpy(), np.radians(known[["latitude", "longitude"]].to_numpy(float))

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for at in range(0, len(batch), max(1, AT_ONCE // max(1, len(icao)))):
                part = batch.iloc[at:at + max(1, AT_ONCE // max(1, len(icao)))]
                here = np.radians(part[["latitude", "longitude"]].to_numpy(float))
                lat, lon = (here[:, None, i] - there[None, :, i] for i in (0, 1))
                chord = np.sin(lat / 2) ** 2 + np.cos(here[:, None, 0]) * np.cos(there[None, :, 0]) * np.sin(lon / 2) ** 2
                distance = 2 * EARTH_KM * np.arcsin(np.sqrt(np.minimum(1, chord)))
                rows = []
                for flight, row in enumerate(distance.round(9)):
                    seen: dict[str, float] = {}
                    # airports are in order of icao, and a stable sort keeps that among equal distances
                    for airport in np.argsort(row, kind="stable"):
                        seen.setdefault(icao[airport], row[airport])
                        if len(seen) == most:
                            break
                    rows += [(flight, i + 1, code, int(km + 0.5)) for i, (code, km) in enumerate(seen.items())]
                found = pd.DataFrame(rows, columns=["flight", "alternate", "icao", "distance_km"])
                yield (part.drop(columns=["latitude", "longitude"]).reset_index(drop=True)
                       .merge(found, left_index=True, right_on="flight").drop(columns="flight"))

    kept = flights.drop("latitude", "longitude")
    shape = kept.select("*", F.lit(0).alias("alternate"), F.lit("").alias("icao"), F.lit(0).alias("distance_km")).schema
    return flights.mapInPandas(run, shape)


def diversion_alternates(spark: SparkSession, root: str, hub: str = HUB) -> DataFrame:
    """The three nearest airports that every arrival still in the air could divert to instead of the hub."""
    flying = (current_observations(flight_bronze_load(spark, root), [
        "flight_status", "departure_iata", "arrival_iata", "live_latitude", "live_longitude", "live_is_ground"])
        .where((F.col("flight_status") == "active") & (F.col("arrival_iata") == hub)
               & ~F.coalesce(F.col("departure_iata") == hub, F.lit(False)) & ~F.coalesce("live_is_ground", F.lit(False))
               & _positioned("live_latitude", "live_longitude"))
        .select("uuid", "flight_iata", F.col("_date").alias("flight_date"),
                F.col("live_latitude").alias("latitude"), F.col("live_longitude").alias("longitude")))
    places = airport_dimension_refresh(spark, root).select(
        "icao", "iata", F.col("latitude_decimal_degrees").alias("latitude"), F.col("longitude_decimal_degrees").alias("longitude"))
    return nearest_airports(flying, places.where(
        F.col("icao").isNotNull() & ~F.coalesce(F.col("iata") == hub, F.lit(False))
        & ~((F.col("latitude") == 0) & (F.col("longitude") == 0)) & _positioned("latitude", "longitude")))


# --- expected rows as DuckDB SQL, an independent statement used by the tests ---

def _alternates_sql() -> str:
    from hubcast.plans.flights import FLIGHT_VIEWS_SQL
    return f"""WITH {FLIGHT_VIEWS_SQL},
f AS (SELECT DISTINCT c.uuid, c.flight_iata, c.flight_date, b.live_latitude AS la, b.live_longitude AS lo
  FROM current_obs o JOIN current c USING (uuid) JOIN bronze b ON b.uuid = o.uuid AND b.record_id = o.record_id
  WHERE c.direction = 'inbound' AND c.flight_status = 'active' AND b.live_is_ground IS NOT TRUE
    AND b.live_latitude BETWEEN -90 AND 90 AND b.live_longitude BETWEEN -180 AND 180),
a AS (SELECT icao, latitude_decimal_degrees AS y, longitude_decimal_degrees AS x FROM airport_dim
  WHERE icao IS NOT NULL AND iata IS DISTINCT FROM 'HBX' AND NOT (y = 0 AND x = 0)
    AND y BETWEEN -90 AND 90 AND x BETWEEN -180 AND 180),
d AS (SELECT uuid, flight_iata, flight_date, icao, MIN(round(2 * 6371 * asin(sqrt(least(1, pow(sin(radians(la - y) / 2), 2)
    + cos(radians(la)) * cos(radians(y)) * pow(sin(radians(lo - x) / 2), 2)))), 9)) AS km FROM f, a GROUP BY ALL)
SELECT uuid, flight_iata, flight_date, CAST(n AS INTEGER) AS alternate, icao, CAST(floor(km + 0.5) AS INTEGER) AS distance_km
FROM (SELECT *, ROW_NUMBER() OVER (PARTITION BY uuid ORDER BY km, icao) AS n FROM d) WHERE n <= 3"""


DIVERSION_ALTERNATES_SQL = _alternates_sql()
