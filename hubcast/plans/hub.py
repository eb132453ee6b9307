"""Views that combine flights with the hub's weather."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window, functions as F

from hubcast.functions.parsing import parse_timestamp
from hubcast.operators.firsts import asc, desc, first_per_key
from hubcast.plans.flight_stats import ARRIVAL_DELAYED, DEPARTURE_DELAYED, current_flights
from hubcast.plans.weather import REPORT_AT, daily_weather, forecast_periods, newest_hourly
from hubcast.session import HUB

HOUR = 3_600_000_000
LONG = 8192


def hours_held(since: str, until: str) -> Column:
    """The ``span`` and ``hour`` entries under which a stretch of time is listed in a range join.

    A stretch is listed under every UTC hour that it holds in. One of over a day
    is listed under spans of ``LONG`` hours instead, so that a mistaken end
    centuries ahead does not list millions of hours.
    """
    first = F.floor(F.unix_micros(since) / HOUR)
    last = F.floor((F.unix_micros(until) - 1) / HOUR)
    span = F.when(last - first < 24, 1).otherwise(LONG)
    return F.transform(F.sequence(F.floor(first / span), F.floor(last / span)),
                       lambda hour: F.struct(span.alias("span"), hour.alias("hour")))


def hours_at(time: str) -> Column:
    """The entries of ``hours_held`` that stretches holding at ``time`` may be listed under."""
    hour = F.floor(F.unix_micros(time) / HOUR)
    return F.array(*[F.struct(F.lit(span).alias("span"), F.floor(hour / span).alias("hour"))
                     for span in (1, LONG)])


def attach_forecast(deps: DataFrame, periods: DataFrame, hub: str = HUB) -> DataFrame:
    """Each departure with the hub's hourly forecast known before it, for its hour.

    Candidates start at or before the scheduled time, end after it, and were
    fetched no later than it; the newest fetch wins (ties by smallest row id).

    Each forecast holds from its fetch, or from the start of its period if
    that is later, until the next fetch of the same period. Of all fetches
    before a period starts only the newest is kept, so the matches of a
    departure do not grow with the number of fetches.

    The range join runs as an equi-join on the UTC hour (see ``hours_held``).
    """
    fc = (periods.where((F.col("kind") == "hourly") & (F.col("location_code") == hub))
          .select("row_id", "fetched_at", "temperature", "windSpeed", "shortForecast",
                  parse_timestamp("startTime").alias("s"), parse_timestamp("endTime").alias("e"))
          .where((F.col("s") < F.col("e")) & (F.col("fetched_at") < F.col("e")))
          .withColumn("since", F.greatest("s", "fetched_at")))
    fc = first_per_key(fc, ["s", "e", "since"], [desc("fetched_at"), asc("row_id")])
    next_fetch = F.lead("since").over(Window.partitionBy("s", "e").orderBy("since"))
    fc = fc.withColumn("until", F.coalesce(next_fetch, "e"))
    fc = fc.select("*", F.inline(hours_held("since", "until")))
    d = deps.select("uuid", "departure_scheduled", "departure_delay", "flight_status")
    dh = d.where(F.col("departure_scheduled").isNotNull()).select("*", F.inline(hours_at("departure_scheduled")))
    cand = (dh.join(fc, ["span", "hour"])
            .where((F.col("since") <= F.col("departure_scheduled"))
                   & (F.col("departure_scheduled") < F.col("until")))
            .select("uuid", "fetched_at", "row_id", "temperature", "windSpeed",
                    "shortForecast"))
    best = first_per_key(cand, ["uuid"], [desc("fetched_at"), asc("row_id")])
    return (d.join(best, "uuid", "left")
            .select("uuid", "departure_scheduled", "departure_delay", "flight_status",
                    "temperature", F.col("windSpeed").alias("wind_speed"),
                    F.col("shortForecast").alias("short_forecast"),
                    F.col("fetched_at").alias("forecast_fetched_at")))


def departures_with_weather(spark: SparkSession, root: str, hub: str = HUB) -> DataFrame:
    """Every current departure with the hub forecast for its scheduled hour."""
    deps, _ = current_flights(spark, root)
    return attach_forecast(deps, forecast_periods(spark, root), hub)


def delay_by_weather_condition(spark: SparkSession, root: str) -> DataFrame:
    """Departure delay by the forecast condition at the hub."""
    d = F.col("departure_delay")
    return (departures_with_weather(spark, root)
            .groupBy(F.upper("short_forecast").alias("condition"))
            .agg(F.count(F.lit(1)).alias("flights"),
                 F.avg(d.cast("double")).alias("avg_delay"),
                 F.when(F.count(d) > 0, F.count_if(d > 0) / F.count(d)).alias("delayed_share")))


def hub_daily_report(spark: SparkSession, root: str, hub: str = HUB) -> DataFrame:
    """One line per day: movements, delays, cancellations and forecast temperatures."""
    deps, arrs = current_flights(spark, root)
    s = F.col("flight_status")
    dep_day = deps.groupBy("flight_date").agg(
        F.count(F.lit(1)).alias("departures"),
        F.count_if(s.isin(DEPARTURE_DELAYED)).alias("delayed_departures"),
        F.count_if(s == "CANCELLED").alias("cancelled_d"),
        F.avg(F.col("departure_delay").cast("double")).alias("avg_departure_delay"))
    arr_day = arrs.groupBy("flight_date").agg(
        F.count(F.lit(1)).alias("arrivals"),
        F.count_if(s.isin(ARRIVAL_DELAYED)).alias("delayed_arrivals"),
        F.count_if(s == "CANCELLED").alias("cancelled_a"))
    weather = (daily_weather(forecast_periods(spark, root), hub)
               .select(F.col("local_date").alias("flight_date"), "min_temp_f", "max_temp_f"))
    days = dep_day.join(arr_day, "flight_date", "full").where(F.col("flight_date").isNotNull())
    both = days.join(weather, "flight_date", "left")
    zero = F.lit(0).cast("bigint")
    return both.select(
        "flight_date",
        F.coalesce("departures", zero).alias("departures"),
        F.coalesce("arrivals", zero).alias("arrivals"),
        F.coalesce("delayed_departures", zero).alias("delayed_departures"),
        F.coalesce("delayed_arrivals", zero).alias("delayed_arrivals"),
        (F.coalesce("cancelled_d", zero) + F.coalesce("cancelled_a", zero)).alias("cancelled"),
        "avg_departure_delay", "min_temp_f", "max_temp_f")


# Forecast words that disrupt flights (matched ignoring case), in ascending order.
HAZARDS = ["freezing", "rain", "snow", "thunder", "wind"]


def weather_disruption_outlook(spark: SparkSession, root: str, hub: str = HUB,
                               at: dt.datetime = REPORT_AT) -> DataFrame:
    """Hours of hazardous weather ahead of ``at`` and the flights expected in each.

    Uses only what had been fetched by ``at``. A flight counts at its estimated
    time, else its scheduled one; cancelled flights do not count. Flights are
    added up per expected minute before they meet the forecast hours.
    """
    now = F.lit(at).cast("timestamp")
    periods = forecast_periods(spark, root).where(
        (F.col("location_code") == hub) & F.coalesce(F.col("fetched_at") <= now, F.lit(True)))
    hazards = F.filter(F.array(*map(F.lit, HAZARDS)), lambda w: F.contains(F.lower("short_forecast"), w))
    hours = (newest_hourly(periods).where(F.col("end_time") > now)
             .select("start_time", "end_time", "short_forecast", "temperature", hazards.alias("hazards"))
             .where(F.size("hazards") > 0))
    deps, arrs = current_flights(spark, root, known_by=at)

    def expected(rows: DataFrame, side: str) -> DataFrame:
        return (rows.where(~F.col("flight_status").eqNullSafe("CANCELLED"))
                .select(F.coalesce(f"{side}_estimated", f"{side}_scheduled").alias("expected"),
                        F.lit(side).alias("side")))

    flights = (expected(deps, "departure").unionByName(expected(arrs, "arrival"))
               .where(F.col("expected") >= now).groupBy("expected")
               .agg(F.count_if(F.col("side") == "departure").alias("departures"),
                    F.count_if(F.col("side") == "arrival").alias("arrivals")))
    met = (hours.where(F.col("start_time") < F.col("end_time"))
           .select("start_time", "end_time", F.inline(hours_held("start_time", "end_time")))
           .join(flights.select("*", F.inline(hours_at("expected"))), ["span", "hour"])
           .where((F.col("start_time") <= F.col("expected")) & (F.col("expected") < F.col("end_time")))
           .groupBy("start_time").agg(F.sum("departures").alias("departures"), F.sum("arrivals").alias("arrivals")))
    zero = F.lit(0).cast("bigint")
    return hours.join(met, "start_time", "left").select(
        "start_time", "end_time", "short_forecast", "temperature", "hazards",
        F.coalesce("departures", zero).alias("departures"), F.coalesce("arrivals", zero).alias("arrivals"))


# --- expected rows as DuckDB SQL, an independent statement used by the tests ---

def _views() -> str:
    from hubcast.plans.flights import FLIGHT_VIEWS_SQL, sql_instant
    return FLIGHT_VIEWS_SQL + f""",
fc AS (SELECT row_id, CAST(fetched_at AT TIME ZONE 'UTC' AS TIMESTAMP) AS fetched_at,
         temperature, windSpeed, shortForecast, {sql_instant('startTime')} AS s,
         {sql_instant('endTime')} AS e
       FROM forecast_periods WHERE kind = 'hourly' AND location_code = 'HBX'),
cand AS (SELECT d.uuid, fc.*, ROW_NUMBER() OVER (PARTITION BY d.uuid
           ORDER BY fc.fetched_at DESC, fc.row_id) AS rn
         FROM cur_departures d JOIN fc ON fc.s <= d.departure_scheduled
           AND d.departure_scheduled < fc.e AND fc.fetched_at <= d.departure_scheduled),
dww AS (SELECT d.uuid, d.departure_scheduled, d.departure_delay, d.flight_status,
           c.temperature, c.windSpeed AS wind_speed, c.shortForecast AS short_forecast,
           c.fetched_at AS forecast_fetched_at
        FROM cur_departures d LEFT JOIN (SELECT * FROM cand WHERE rn = 1) c USING (uuid))"""


DEPARTURES_WITH_WEATHER_SQL = f"WITH {_views()} SELECT * FROM dww"

DELAY_BY_WEATHER_CONDITION_SQL = f"""WITH {_views()}
SELECT upper(short_forecast) AS condition, COUNT(*) AS flights, AVG(departure_delay) AS avg_delay,
       CASE WHEN COUNT(departure_delay) > 0 THEN
         COUNT(*) FILTER (WHERE departure_delay > 0) / COUNT(departure_delay) END AS delayed_share
FROM dww GROUP BY 1"""


def _hub_daily_sql() -> str:
    from hubcast.plans.weather import DAILY_WEATHER_SQL, NEWEST_HOURLY_SQL
    from hubcast.plans.flights import FLIGHT_VIEWS_SQL
    return f"""WITH {FLIGHT_VIEWS_SQL},
{NEWEST_HOURLY_SQL},
{DAILY_WEATHER_SQL},
dd AS (SELECT flight_date, COUNT(*) AS departures,
         COUNT(*) FILTER (WHERE flight_status IN ('DELAYED', 'ENROUTE DELAYED')) AS dd,
         COUNT(*) FILTER (WHERE flight_status = 'CANCELLED') AS cd,
         AVG(departure_delay) AS avg_departure_delay FROM cur_departures GROUP BY 1),
ad AS (SELECT flight_date, COUNT(*) AS arrivals,
         COUNT(*) FILTER (WHERE flight_status IN ('DELAYED', 'DEPART DELAYED')) AS da,
         COUNT(*) FILTER (WHERE flight_status = 'CANCELLED') AS ca FROM cur_arrivals GROUP BY 1)
SELECT coalesce(dd.flight_date, ad.flight_date) AS flight_date,
       coalesce(departures, 0) AS departures, coalesce(arrivals, 0) AS arrivals,
       coalesce(dd, 0) AS delayed_departures, coalesce(da, 0) AS delayed_arrivals,
       coalesce(cd, 0) + coalesce(ca, 0) AS cancelled, avg_departure_delay,
       w.min_temp_f, w.max_temp_f
FROM dd FULL JOIN ad ON dd.flight_date = ad.flight_date
LEFT JOIN (SELECT * FROM daily WHERE location_code = 'HBX') w
  ON w.local_date = coalesce(dd.flight_date, ad.flight_date)"""


HUB_DAILY_REPORT_SQL = _hub_daily_sql()


def _disruption_sql() -> str:
    from hubcast.plans.flights import FLIGHT_VIEWS_SQL
    from hubcast.plans.weather import NEWEST_HOURLY_SQL
    known = "WHERE coalesce(CAST(fetched_at AT TIME ZONE 'UTC' AS TIMESTAMP) <= TIMESTAMP '2026-03-14 12:00:00', TRUE)"
    words = ", ".join(f"'{w}'" for w in HAZARDS)
    return f"""WITH flight_records AS (SELECT * FROM main.flight_records {known}),
forecast_periods AS (SELECT * FROM main.forecast_periods {known}),
{FLIGHT_VIEWS_SQL},
{NEWEST_HOURLY_SQL},
h AS (SELECT start_time, end_time, short_forecast, temperature,
        list_filter([{words}], lambda w: contains(lower(short_forecast), w)) AS hazards
      FROM newest_hourly WHERE location_code = 'HBX' AND end_time > TIMESTAMP '2026-03-14 12:00:00'),
f AS (SELECT 'd' AS side, coalesce(departure_estimated, departure_scheduled) AS t FROM cur_departures
        WHERE flight_status IS DISTINCT FROM 'CANCELLED'
      UNION ALL SELECT 'a', coalesce(arrival_estimated, arrival_scheduled) FROM cur_arrivals
        WHERE flight_status IS DISTINCT FROM 'CANCELLED')
SELECT start_time, end_time, short_forecast, temperature, hazards,
       COUNT(*) FILTER (WHERE side = 'd') AS departures, COUNT(*) FILTER (WHERE side = 'a') AS arrivals
FROM h LEFT JOIN f ON t >= start_time AND t < end_time AND t >= TIMESTAMP '2026-03-14 12:00:00'
WHERE len(hazards) > 0 GROUP BY ALL"""


WEATHER_DISRUPTION_OUTLOOK_SQL = _disruption_sql()
