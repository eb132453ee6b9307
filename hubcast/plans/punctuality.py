"""What late flights cost passengers, and how far ahead estimated times can be trusted."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from hubcast.functions.parsing import parse_timestamp
from hubcast.operators.firsts import asc, desc, first_per_key
from hubcast.plans.flight_stats import current_flights
from hubcast.plans.flights import FLIGHT_VIEWS_SQL, flight_bronze_load, sql_instant
from hubcast.session import HUB

MINUTE, HOUR = 60_000_000, 3_600_000_000


def connections_at_risk(spark: SparkSession, root: str, min_minutes: int = 45,
                        max_minutes: int = 240) -> DataFrame:
    """Current arrivals that would miss connecting departures, and how many each loses.

    A connection leaves ``min_minutes`` to ``max_minutes`` after the arrival by
    schedule. It is missed when either flight is cancelled or when too little
    time is left between the expected times. Flights are first reduced to their
    distinct times with a count, so the join grows with the minutes covered and
    not with the pairs of flights.
    """
    deps, arrs = current_flights(spark, root)

    def timed(rows: DataFrame, side: str) -> DataFrame:
        scheduled = F.unix_micros(f"{side}_scheduled")
        return rows.where(scheduled.isNotNull()).withColumns({
            f"{side}_at": scheduled,
            f"{side}_expected": F.unix_micros(F.coalesce(f"{side}_estimated", f"{side}_scheduled")),
            f"{side}_cancelled": F.col("flight_status").eqNullSafe("CANCELLED")})

    arriving = ["arrival_at", "arrival_expected", "arrival_cancelled"]
    leaving = ["departure_at", "departure_expected", "departure_cancelled"]
    arrs = timed(arrs, "arrival").select("uuid", "flight_iata", "flight_date", "arrival_scheduled", *arriving)
    # a slot is as long as the window, so a window touches two slots at most
    slot = max(1, max_minutes - min_minutes) * MINUTE
    earliest, latest = (F.col("arrival_at") + m * MINUTE for m in (min_minutes, max_minutes))
    windows = arrs.select(*arriving).distinct().withColumn(
        "slot", F.explode(F.sequence(F.floor(earliest / slot), F.floor(latest / slot))))
    departures = (timed(deps, "departure").groupBy(*leaving).agg(F.count(F.lit(1)).alias("flights"))
                  .withColumn("slot", F.floor(F.col("departure_at") / slot)))
    late = F.col("departure_expected") < F.col("arrival_expected") + min_minutes * MINUTE
    missed = F.col("arrival_cancelled") | F.col("departure_cancelled") | late
    counted = (windows.join(departures, "slot").where(F.col("departure_at").between(earliest, latest))
               .groupBy(*arriving).agg(F.sum("flights").alias("connections"),
                                       F.sum(F.when(missed, F.col("flights")).otherwise(0)).alias("missed"))
               .where("missed > 0"))
    return arrs.join(counted, arriving).select(
        "uuid", "flight_iata", "flight_date", "arrival_scheduled", "connections", "missed")


def estimated_time_accuracy(spark: SparkSession, root: str, hub: str = HUB) -> DataFrame:
    """Error of estimated times against actual ones, by how many hours ahead they were given.

    The actual time of a flight is the one observed last. Exact copies of an
    observation count once: a hash of all columns tells them from observations
    that only share their id.
    """
    rows = flight_bronze_load(spark, root)
    whole = F.xxhash64(*rows.columns, *[F.col(c).isNull() for c in rows.columns])
    direction = (F.when(F.col("departure_iata") == hub, "departure")
                 .when(F.col("arrival_iata") == hub, "arrival"))

    def instant(kind: str):
        return parse_timestamp(F.when(F.col("direction") == "departure", F.col(f"departure_{kind}"))
                               .otherwise(F.col(f"arrival_{kind}")))

    flight = ["direction", "flight_iata", "flight_date"]
    seen = (rows.withColumns({"direction": direction, "whole": whole})
            .where(F.col("direction").isNotNull() & F.col("flight_iata").isNotNull()
                   & F.col("flight_date").isNotNull())
            .select(*flight, "record_id", "uploaded_timestamp", "whole",
                    instant("estimated").alias("estimated"), instant("actual").alias("actual")))
    actual = first_per_key(seen.where("actual is not null").select(*flight, "uploaded_timestamp", "record_id", "actual"),
                           flight, [desc("uploaded_timestamp"), asc("record_id")]).select(*flight, "actual")
    ahead = F.unix_micros("actual") - F.unix_micros("uploaded_timestamp")
    error = (F.unix_micros("estimated") - F.unix_micros("actual")) / MINUTE
    return (seen.drop("actual").where("estimated is not null").distinct().join(actual, flight)
            .where(F.col("uploaded_timestamp") < F.col("actual"))
            .groupBy("direction", F.floor(ahead / HOUR).cast("int").alias("lead_hours"))
            .agg(F.count(F.lit(1)).alias("estimates"), F.avg(error).alias("mean_error"),
                 F.avg(F.abs(error)).alias("mean_abs_error"),
                 (F.count_if(F.abs(error) <= 15) / F.count(F.lit(1))).alias("within_15_share")))


# --- expected rows as DuckDB SQL, an independent statement used by the tests ---

CONNECTIONS_AT_RISK_SQL = f"""WITH {FLIGHT_VIEWS_SQL},
pairs AS (SELECT a.uuid, a.flight_iata, a.flight_date, a.arrival_scheduled,
    coalesce(a.flight_status = 'CANCELLED', FALSE) OR coalesce(d.flight_status = 'CANCELLED', FALSE)
    OR coalesce(d.departure_estimated, d.departure_scheduled)
       < coalesce(a.arrival_estimated, a.arrival_scheduled) + INTERVAL 45 MINUTE AS missed
  FROM cur_arrivals a JOIN cur_departures d
    ON d.departure_scheduled BETWEEN a.arrival_scheduled + INTERVAL 45 MINUTE
                                 AND a.arrival_scheduled + INTERVAL 240 MINUTE)
SELECT uuid, flight_iata, flight_date, arrival_scheduled, COUNT(*) AS connections,
       COUNT(*) FILTER (WHERE missed) AS missed
FROM pairs GROUP BY ALL HAVING COUNT(*) FILTER (WHERE missed) > 0"""

ESTIMATED_TIME_ACCURACY_SQL = f"""WITH {FLIGHT_VIEWS_SQL},
seen AS (SELECT *, CASE WHEN departure_iata = 'HBX' THEN 'departure' ELSE 'arrival' END AS direction
  FROM (SELECT DISTINCT * FROM bronze)
  WHERE flight_iata IS NOT NULL AND flight_date IS NOT NULL
    AND (departure_iata = 'HBX' OR arrival_iata = 'HBX')),
timed AS (SELECT direction, flight_iata, flight_date, record_id, uploaded_timestamp AS up,
    {sql_instant("CASE direction WHEN 'departure' THEN departure_estimated ELSE arrival_estimated END")} AS est,
    {sql_instant("CASE direction WHEN 'departure' THEN departure_actual ELSE arrival_actual END")} AS act
  FROM seen),
last_actual AS (SELECT direction, flight_iata, flight_date, act FROM timed WHERE act IS NOT NULL
  QUALIFY ROW_NUMBER() OVER (PARTITION BY direction, flight_iata, flight_date
                             ORDER BY up DESC NULLS LAST, record_id, act) = 1),
e AS (SELECT t.direction, CAST((epoch_us(l.act) - epoch_us(up)) // 3600000000 AS INTEGER) AS lead_hours,
    (epoch_us(est) - epoch_us(l.act)) / 60000000 AS error
  FROM timed t JOIN last_actual l USING (direction, flight_iata, flight_date)
  WHERE est IS NOT NULL AND up < l.act)
SELECT direction, lead_hours, COUNT(*) AS estimates, AVG(error) AS mean_error,
       AVG(abs(error)) AS mean_abs_error, COUNT(*) FILTER (WHERE abs(error) <= 15) / COUNT(*) AS within_15_share
FROM e GROUP BY 1, 2"""
