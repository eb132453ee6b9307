"""Weather: landed forecast periods to silver and gold, and forecast analytics.

Forecasts are revised on every fetch, so most queries first pick, per
location and period start, the newest fetch (ties by smallest row id).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window, functions as F

from hubcast.functions.labels import boolean_label
from hubcast.functions.parsing import parse_timestamp, wind_mph
from hubcast.operators.firsts import asc, desc, first_per_key
from hubcast.operators.ordering import number_rows
from hubcast.operators.quality import promote, write_gated
from hubcast.schemas import HOURLY_CONTRACT, WEEKLY_CONTRACT
from hubcast.session import HUB, read_table
from hubcast.sources.tables import ensure_layers, layer_names, write_snapshot


def forecast_periods(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "forecast_periods")


# --- silver and gold ----------------------------------------------------------

def hourly_forecast(periods: DataFrame) -> DataFrame:
    """Hourly periods to the hourly forecast: instants, text flags, upper-cased text.

    number, name and the detailed forecast are dropped; the load time stays.
    """
    return (periods.where(F.col("kind") == "hourly")
            .select("location_code",
                    parse_timestamp("startTime").alias("start_time"),
                    parse_timestamp("endTime").alias("end_time"),
                    boolean_label("isDaytime").alias("is_daytime"),
                    "temperature",
                    F.col("temperatureUnit").alias("temperature_unit"),
                    F.upper("windSpeed").alias("wind_speed"),
                    F.col("windDirection").alias("wind_direction"),
                    F.upper("shortForecast").alias("short_forecast"),
                    F.col("fetched_at").alias("uploaded_timestamp")))


def weekly_forecast(periods: DataFrame) -> DataFrame:
    """Weekly periods to the weekly forecast; number and the load time are dropped."""
    return (periods.where(F.col("kind") == "weekly")
            .select("location_code",
                    F.upper("name").alias("name"),
                    parse_timestamp("startTime").alias("start_time"),
                    parse_timestamp("endTime").alias("end_time"),
                    boolean_label("isDaytime").alias("is_daytime"),
                    "temperature",
                    F.col("temperatureUnit").alias("temperature_unit"),
                    F.upper("windSpeed").alias("wind_speed"),
                    F.col("windDirection").alias("wind_direction"),
                    F.upper("shortForecast").alias("short_forecast"),
                    F.upper("detailedForecast").alias("detailed_forecast")))


def hourly_forecast_refresh(spark: SparkSession, root: str) -> DataFrame:
    """Silver hourly forecast: one cleaned row per landed hourly period."""
    return hourly_forecast(forecast_periods(spark, root))


def weekly_forecast_refresh(spark: SparkSession, root: str) -> DataFrame:
    """Silver weekly forecast: one cleaned row per landed weekly period."""
    return weekly_forecast(forecast_periods(spark, root))


def run_forecast_refresh(spark: SparkSession, periods: DataFrame, prefix: str = "airport_db",
                         fmt: str = "parquet") -> dict:
    """Write both silver tables, gate each, and replace each gold only on success.

    Returns the gate report rows per data set; a failed gate raises after
    the other data set was handled, leaving the failed gold as it was.
    """
    ensure_layers(spark, prefix)
    names = layer_names(prefix)
    reports, failure = {}, None
    for build, table, contract in ((weekly_forecast, "weather", WEEKLY_CONTRACT),
                                   (hourly_forecast, "weather_hourly", HOURLY_CONTRACT)):
        silver = f"{names['silver']}.{table}_silver"
        report = write_gated(build(periods), contract, lambda rows: write_snapshot(rows, silver, fmt))
        try:
            reports[contract.dataset] = promote(spark.table(silver), report, f"{names['gold']}.{table}_gold",
                                                contract, fmt)
        except ValueError as exc:
            failure = failure or exc
    if failure:
        raise failure
    return reports


# --- newest forecast per period -----------------------------------------------

def newest_hourly(periods: DataFrame) -> DataFrame:
    """Per location and start instant, the hourly row of the newest fetch.

    Keeps the raw start text too, whose date is the location's local date.
    """
    rows = (periods.where(F.col("kind") == "hourly")
            .select("location_code", parse_timestamp("startTime").alias("start_time"),
                    "fetched_at", "row_id", "startTime",
                    parse_timestamp("endTime").alias("end_time"), "temperature",
                    F.col("temperatureUnit").alias("temperature_unit"),
                    F.col("windSpeed").alias("wind_speed"),
                    F.col("shortForecast").alias("short_forecast"))
            .where(F.col("start_time").isNotNull()))
    return first_per_key(rows, ["location_code", "start_time"],
                         [desc("fetched_at"), asc("row_id")])


def latest_hourly_forecast(spark: SparkSession, root: str) -> DataFrame:
    """The newest hourly forecast for every location and hour."""
    return newest_hourly(forecast_periods(spark, root)).select(
        "location_code", "start_time", "end_time", "temperature", "temperature_unit",
        "wind_speed", "short_forecast", "fetched_at")


def _local_date():
    return F.substring("startTime", 1, 10).try_cast("date")


def fahrenheit(temperature: str, unit: str) -> Column:
    """A temperature in Fahrenheit; null in a unit other than F and C."""
    t = F.col(temperature).cast("double")
    return F.when(F.col(unit) == "F", t).when(F.col(unit) == "C", t * 9.0 / 5.0 + 32.0)


def daily_weather(periods: DataFrame, location: str | None = None) -> DataFrame:
    """Per location and local date: hours, Fahrenheit range and peak wind.

    With ``location``, periods of other locations are dropped at the scan;
    the location is part of every key, so the answer for it is unchanged.
    """
    if location is not None:
        periods = periods.where(F.col("location_code") == location)
    temp_f = fahrenheit("temperature", "temperature_unit")
    return (newest_hourly(periods)
            .groupBy("location_code", _local_date().alias("local_date"))
            .agg(F.count(F.lit(1)).alias("hours"), F.min(temp_f).alias("min_temp_f"),
                 F.max(temp_f).alias("max_temp_f"),
                 F.max(wind_mph("wind_speed")).alias("max_wind_mph")))


def daily_weather_summary(spark: SparkSession, root: str) -> DataFrame:
    """Daily forecast temperature range and peak wind per location."""
    return daily_weather(forecast_periods(spark, root))


def weather_condition_hours(spark: SparkSession, root: str) -> DataFrame:
    """Hours of each forecast condition per location and local day."""
    return (newest_hourly(forecast_periods(spark, root))
            .groupBy("location_code", _local_date().alias("local_date"),
                     F.upper("short_forecast").alias("condition"))
            .agg(F.count(F.lit(1)).alias("hours")))


def lead_accuracy(periods: DataFrame, settled_hours: int = 3) -> DataFrame:
    """Error of hourly forecasts by how many hours ahead they were made.

    Each forecast is held against the last one for the same location and hour.
    Hours whose last forecast came more than ``settled_hours`` before they
    began have nothing to be held against.
    """
    hour = ["location_code", "start_time"]
    rows = (periods.where(F.col("kind") == "hourly")
            .select("location_code", parse_timestamp("startTime").alias("start_time"), "row_id", "fetched_at",
                    fahrenheit("temperature", "temperatureUnit").alias("degrees"),
                    F.lower("shortForecast").alias("condition"))
            .where(F.col("start_time").isNotNull()).dropDuplicates([*hour, "row_id"]))
    newest_first = Window.partitionBy(*hour).orderBy(F.desc("fetched_at"), "row_id")
    held = rows.withColumn("final", F.first(F.struct("fetched_at", "degrees", "condition")).over(newest_first))
    ahead = F.unix_seconds("start_time") - F.unix_seconds("fetched_at")
    error = F.col("degrees") - F.col("final.degrees")
    return (held.where((F.unix_seconds("start_time") - F.unix_seconds("final.fetched_at") <= settled_hours * 3600)
                       & (F.col("fetched_at") < F.col("final.fetched_at")) & (F.col("fetched_at") < F.col("start_time")))
            .groupBy("location_code", F.floor(ahead / 3600).cast("int").alias("lead_hours"))
            .agg(F.count(F.lit(1)).alias("forecasts"), F.avg(error).alias("mean_error"),
                 F.avg(F.abs(error)).alias("mean_abs_error"),
                 F.avg(F.coalesce(F.col("condition") == F.col("final.condition"), F.lit(False)).cast("int"))
                 .alias("same_condition_share")))


def forecast_lead_accuracy(spark: SparkSession, root: str) -> DataFrame:
    """How far ahead each location's hourly forecasts can be trusted."""
    return lead_accuracy(forecast_periods(spark, root))


# Forecast words that open a severe-weather warning (matched ignoring case).
SEVERE_WORDS = ["thunder", "snow", "freezing"]


def severe_weather_windows(spark: SparkSession, root: str) -> DataFrame:
    """Merge consecutive hours of thunder, snow or freezing forecasts into windows.

    Gaps and islands per location: a row opens a new window when it starts
    after every earlier row of the location has ended.
    """
    text = F.lower("short_forecast")
    severe = F.lit(False)
    for word in SEVERE_WORDS:
        severe = severe | text.contains(word)
    rows = (newest_hourly(forecast_periods(spark, root))
            .where(F.col("end_time").isNotNull() & F.coalesce(severe, F.lit(False)))
            .select("location_code", "start_time", "end_time", "short_forecast"))
    w = Window.partitionBy("location_code").orderBy("start_time", "end_time")
    reach = F.max("end_time").over(w.rowsBetween(Window.unboundedPreceding, -1))
    opened = rows.withColumn("opens", (reach.isNull() | (F.col("start_time") > reach))
                             .cast("int"))
    grouped = opened.withColumn("window_id", F.sum("opens").over(
        w.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
    return (grouped.groupBy("location_code", "window_id")
            .agg(F.min("start_time").alias("window_start"),
                 F.max("end_time").alias("window_end"),
                 F.count(F.lit(1)).alias("hours"),
                 F.array_sort(F.collect_set(F.upper("short_forecast"))).alias("conditions"))
            .drop("window_id"))


def forecast_revisions(spark: SparkSession, root: str) -> DataFrame:
    """How each location's forecast for a period changed across fetches."""
    rows = (forecast_periods(spark, root)
            .select("row_id", "location_code", "kind", "fetched_at", "temperature",
                    "shortForecast", parse_timestamp("startTime").alias("start_time"))
            .where(F.col("start_time").isNotNull())
            .dropDuplicates(["row_id"]))
    first = F.min(F.struct("fetched_at", "row_id", "temperature"))
    last = F.min(F.struct((-F.unix_micros("fetched_at")).alias("f"), "row_id", "temperature"))
    return (rows.groupBy("location_code", "kind", "start_time")
            .agg(F.count_distinct("fetched_at").alias("fetches"),
                 first["temperature"].alias("first_temperature"),
                 last["temperature"].alias("last_temperature"),
                 F.min("temperature").alias("min_temperature"),
                 F.max("temperature").alias("max_temperature"),
                 F.count_distinct("shortForecast").alias("short_forecasts")))


def forecast_fetch_gaps(spark: SparkSession, root: str, max_gap_hours: float = 3) -> DataFrame:
    """Stretches where a location's forecasts were not refreshed for too long."""
    fetches = (forecast_periods(spark, root).select("location_code", "kind", "fetched_at")
               .distinct())
    w = Window.partitionBy("location_code", "kind").orderBy("fetched_at")
    nxt = fetches.withColumn("gap_end", F.lead("fetched_at").over(w))
    hours = (F.unix_micros("gap_end") - F.unix_micros("fetched_at")) / 3_600_000_000.0
    return (nxt.where(F.col("gap_end").isNotNull())
            .select("location_code", "kind", F.col("fetched_at").alias("gap_start"),
                    "gap_end", hours.alias("gap_hours"))
            .where(F.col("gap_hours") > max_gap_hours))


REPORT_AT = dt.datetime(2026, 3, 14, 12, 0)


def weather_report(spark: SparkSession, root: str, location: str = HUB,
                   at: dt.datetime = REPORT_AT) -> DataFrame:
    """The forecast periods still ahead at ``at``, from the newest fetches then known.

    Per kind, the location's newest fetch not after ``at``; a period number
    counts once (smallest row id); periods that have ended by ``at`` are
    dropped. Ordered by start, hourly before weekly, then number. One page
    per location holds at most one fetch per kind, so it is small and
    numbered in a single ordered window.
    """
    at_ts = F.lit(at).cast("timestamp")
    rows = (forecast_periods(spark, root)
            .where((F.col("location_code") == location) & (F.col("fetched_at") <= at_ts)))
    newest = rows.groupBy("kind").agg(F.max("fetched_at").alias("fetched_at"))
    fetch = rows.join(F.broadcast(newest), ["kind", "fetched_at"], "left_semi")
    once = first_per_key(fetch.select("kind", "number", "row_id", "name", "startTime",
                                      "endTime", "temperature", "temperatureUnit", "windSpeed",
                                      "windDirection", "shortForecast", "detailedForecast"),
                         ["kind", "number"], [asc("row_id")])
    page = (once.select("kind", "number", F.upper("name").alias("name"),
                        parse_timestamp("startTime").alias("start_time"),
                        parse_timestamp("endTime").alias("end_time"), "temperature",
                        F.col("temperatureUnit").alias("temperature_unit"),
                        F.upper("windSpeed").alias("wind_speed"),
                        F.col("windDirection").alias("wind_direction"),
                        F.upper("shortForecast").alias("short_forecast"),
                        F.upper("detailedForecast").alias("detailed_forecast"))
            .where(F.col("end_time") > at_ts))
    kind_order = F.when(F.col("kind") == "hourly", 0).otherwise(1)
    return number_rows(page, [F.col("start_time").asc_nulls_last(), kind_order,
                              F.col("number")], "report_position", bounded=True)


# --- expected rows as DuckDB SQL, an independent statement used by the tests ---

def sql_instant(expr: str) -> str:
    from hubcast.plans.flights import sql_instant as instant
    return instant(expr)


_FETCHED = "CAST(fetched_at AT TIME ZONE 'UTC' AS TIMESTAMP)"


def _newest_tail() -> str:
    cols = ["endTime", "shortForecast", "startTime", "temperature", "temperatureUnit",
            "windSpeed"]
    return ", ".join(f"{c} NULLS LAST" for c in sorted(cols))

HOURLY_FORECAST_REFRESH_SQL = f"""SELECT location_code, {sql_instant('startTime')} AS start_time,
  {sql_instant('endTime')} AS end_time, upper(CAST(isDaytime AS VARCHAR)) AS is_daytime,
  temperature, temperatureUnit AS temperature_unit, upper(windSpeed) AS wind_speed,
  windDirection AS wind_direction, upper(shortForecast) AS short_forecast,
  {_FETCHED} AS uploaded_timestamp
FROM forecast_periods WHERE kind = 'hourly'"""

WEEKLY_FORECAST_REFRESH_SQL = f"""SELECT location_code, upper(name) AS name,
  {sql_instant('startTime')} AS start_time, {sql_instant('endTime')} AS end_time,
  upper(CAST(isDaytime AS VARCHAR)) AS is_daytime, temperature,
  temperatureUnit AS temperature_unit, upper(windSpeed) AS wind_speed,
  windDirection AS wind_direction, upper(shortForecast) AS short_forecast,
  upper(detailedForecast) AS detailed_forecast
FROM forecast_periods WHERE kind = 'weekly'"""

NEWEST_HOURLY_SQL = f"""newest_hourly AS (SELECT * EXCLUDE (rn) FROM (
  SELECT location_code, {sql_instant('startTime')} AS start_time, startTime,
         {sql_instant('endTime')} AS end_time, temperature, temperatureUnit AS temperature_unit,
         windSpeed AS wind_speed, shortForecast AS short_forecast, {_FETCHED} AS fetched_at,
         ROW_NUMBER() OVER (PARTITION BY location_code, {sql_instant('startTime')}
                            ORDER BY fetched_at DESC, row_id, {_newest_tail()}) AS rn
  FROM forecast_periods WHERE kind = 'hourly' AND {sql_instant('startTime')} IS NOT NULL)
  WHERE rn = 1)"""

LATEST_HOURLY_FORECAST_SQL = f"""WITH {NEWEST_HOURLY_SQL}
SELECT location_code, start_time, end_time, temperature, temperature_unit, wind_speed,
       short_forecast, fetched_at FROM newest_hourly"""

_WIND = ("TRY_CAST(NULLIF(regexp_extract(wind_speed, "
         "'^\\s*(?:[0-9]+\\s+to\\s+)?([0-9]+)\\s+mph\\s*$', 1), '') AS INTEGER)")

DAILY_WEATHER_SQL = f"""daily AS (SELECT location_code,
  TRY_CAST(substr(startTime, 1, 10) AS DATE) AS local_date, COUNT(*) AS hours,
  MIN(CASE WHEN temperature_unit = 'F' THEN temperature * 1.0
           WHEN temperature_unit = 'C' THEN temperature * 9.0 / 5.0 + 32 END) AS min_temp_f,
  MAX(CASE WHEN temperature_unit = 'F' THEN temperature * 1.0
           WHEN temperature_unit = 'C' THEN temperature * 9.0 / 5.0 + 32 END) AS max_temp_f,
  MAX({_WIND}) AS max_wind_mph
  FROM newest_hourly GROUP BY 1, 2)"""

DAILY_WEATHER_SUMMARY_SQL = f"WITH {NEWEST_HOURLY_SQL},\n{DAILY_WEATHER_SQL} SELECT * FROM daily"

WEATHER_CONDITION_HOURS_SQL = f"""WITH {NEWEST_HOURLY_SQL}
SELECT location_code, TRY_CAST(substr(startTime, 1, 10) AS DATE) AS local_date,
       upper(short_forecast) AS condition, COUNT(*) AS hours
FROM newest_hourly GROUP BY 1, 2, 3"""

SEVERE_WEATHER_WINDOWS_SQL = f"""WITH {NEWEST_HOURLY_SQL},
s AS (SELECT location_code, start_time, end_time, short_forecast FROM newest_hourly
      WHERE end_time IS NOT NULL AND (lower(short_forecast) LIKE '%thunder%'
        OR lower(short_forecast) LIKE '%snow%' OR lower(short_forecast) LIKE '%freezing%')),
o AS (SELECT *, MAX(end_time) OVER (PARTITION BY location_code ORDER BY start_time, end_time
                                    ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS reach
      FROM s),
g AS (SELECT *, SUM(CASE WHEN reach IS NULL OR start_time > reach THEN 1 ELSE 0 END) OVER (
        PARTITION BY location_code ORDER BY start_time, end_time ROWS UNBOUNDED PRECEDING) AS w
      FROM o)
SELECT location_code, MIN(start_time) AS window_start, MAX(end_time) AS window_end,
       COUNT(*) AS hours, list_sort(list_distinct(list(upper(short_forecast)))) AS conditions
FROM g GROUP BY location_code, w"""

FORECAST_REVISIONS_SQL = f"""WITH r AS (
  SELECT DISTINCT ON (row_id) row_id, location_code, kind, {_FETCHED} AS fetched_at,
         temperature, shortForecast, {sql_instant('startTime')} AS start_time
  FROM forecast_periods WHERE {sql_instant('startTime')} IS NOT NULL)
SELECT location_code, kind, start_time, COUNT(DISTINCT fetched_at) AS fetches,
       arg_min_null(temperature, (fetched_at, row_id)) AS first_temperature,
       arg_min_null(temperature, (-epoch_us(fetched_at), row_id)) AS last_temperature,
       MIN(temperature) AS min_temperature, MAX(temperature) AS max_temperature,
       COUNT(DISTINCT shortForecast) AS short_forecasts
FROM r GROUP BY 1, 2, 3"""

FORECAST_FETCH_GAPS_SQL = f"""WITH f AS (SELECT DISTINCT location_code, kind,
  {_FETCHED} AS fetched_at FROM forecast_periods),
n AS (SELECT *, LEAD(fetched_at) OVER (PARTITION BY location_code, kind ORDER BY fetched_at)
        AS gap_end FROM f)
SELECT location_code, kind, fetched_at AS gap_start, gap_end,
       (epoch(gap_end) - epoch(fetched_at)) / 3600.0 AS gap_hours
FROM n WHERE gap_end IS NOT NULL AND (epoch(gap_end) - epoch(fetched_at)) / 3600.0 > 3"""

WEATHER_REPORT_SQL = f"""WITH r AS (SELECT * FROM forecast_periods WHERE location_code = 'HBX'
    AND {_FETCHED} <= TIMESTAMP '2026-03-14 12:00:00'),
newest AS (SELECT kind, MAX(fetched_at) AS f FROM r GROUP BY kind),
once AS (SELECT * EXCLUDE (rn) FROM (SELECT r.*, ROW_NUMBER() OVER (PARTITION BY r.kind, r.number
           ORDER BY r.row_id) AS rn FROM r JOIN newest n ON r.kind = n.kind AND r.fetched_at = n.f)
         WHERE rn = 1),
page AS (SELECT kind, number, upper(name) AS name, {sql_instant('startTime')} AS start_time,
           {sql_instant('endTime')} AS end_time, temperature, temperatureUnit AS temperature_unit,
           upper(windSpeed) AS wind_speed, windDirection AS wind_direction,
           upper(shortForecast) AS short_forecast, upper(detailedForecast) AS detailed_forecast
         FROM once WHERE {sql_instant('endTime')} > TIMESTAMP '2026-03-14 12:00:00')
SELECT CAST(ROW_NUMBER() OVER (ORDER BY start_time NULLS LAST,
         CASE WHEN kind = 'hourly' THEN 0 ELSE 1 END, number) AS INTEGER) AS report_position, *
FROM page"""


FORECAST_LEAD_ACCURACY_SQL = """WITH p AS (SELECT DISTINCT ON (row_id) row_id, location_code, fetched_at AS f,
    TRY_CAST(startTime AS TIMESTAMPTZ) AS s, lower(shortForecast) AS c,
    CASE temperatureUnit WHEN 'F' THEN CAST(temperature AS DOUBLE)
      WHEN 'C' THEN temperature * 9 / 5.0 + 32 END AS t
  FROM forecast_periods WHERE kind = 'hourly'),
l AS (SELECT * FROM (SELECT *, ROW_NUMBER() OVER (PARTITION BY location_code, s ORDER BY f DESC, row_id) AS n
  FROM p WHERE s IS NOT NULL) WHERE n = 1 AND epoch(s) - epoch(f) <= 10800)
SELECT location_code, CAST(floor((epoch(p.s) - epoch(p.f)) / 3600) AS INTEGER) AS lead_hours,
  COUNT(*) AS forecasts, AVG(p.t - l.t) AS mean_error, AVG(abs(p.t - l.t)) AS mean_abs_error,
  AVG(CASE WHEN p.c = l.c THEN 1.0 ELSE 0.0 END) AS same_condition_share
FROM p JOIN l USING (location_code, s) WHERE p.f < l.f AND p.f < p.s GROUP BY 1, 2"""
