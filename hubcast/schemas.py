"""Declared input schemas, published column lists and gate contracts."""

from __future__ import annotations

from pyspark.sql import types as T

S, I, D, B = T.StringType(), T.IntegerType(), T.DoubleType(), T.BooleanType()


def _group(*fields):
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


# The flight record as the flight API sends it: two scalars and six groups.
FLIGHT_RECORD = _group(
    ("flight_date", S),
    ("flight_status", S),
    ("departure", _group(("airport", S), ("timezone", S), ("iata", S), ("icao", S),
                         ("terminal", S), ("gate", S), ("delay", I), ("scheduled", S),
                         ("estimated", S), ("actual", S), ("estimated_runway", S),
                         ("actual_runway", S))),
    ("arrival", _group(("airport", S), ("timezone", S), ("iata", S), ("icao", S),
                       ("terminal", S), ("gate", S), ("baggage", S), ("delay", I),
                       ("scheduled", S), ("estimated", S), ("actual", S),
                       ("estimated_runway", S), ("actual_runway", S))),
    ("airline", _group(("name", S), ("iata", S), ("icao", S))),
    ("flight", _group(("number", S), ("iata", S), ("icao", S), ("codeshared", S))),
    ("aircraft", _group(("registration", S), ("iata", S), ("icao", S), ("icao24", S))),
    ("live", _group(("updated", S), ("latitude", D), ("longitude", D), ("altitude", S),
                    ("direction", S), ("speed_horizontal", S), ("speed_vertical", S),
                    ("is_ground", B))),
)

# One forecast period, shared by the weekly and hourly forecasts.
FORECAST_PERIOD = _group(
    ("number", I), ("name", S), ("startTime", S), ("endTime", S), ("isDaytime", B),
    ("temperature", I), ("temperatureUnit", S), ("windSpeed", S), ("windDirection", S),
    ("shortForecast", S), ("detailedForecast", S),
)

# The sixteen colon-separated fields of one airport list line, in file order.
AIRPORT_FIELDS = [
    ("icao", S), ("iata", S), ("airport", S), ("city", S), ("country", S),
    ("latitude_degrees", I), ("latitude_minutes", I), ("latitude_seconds", I),
    ("latitude_direction", S), ("longitude_degrees", I), ("longitude_minutes", I),
    ("longitude_seconds", I), ("longitude_direction", S), ("altitude", I),
    ("latitude_decimal_degrees", D), ("longitude_decimal_degrees", D),
]

AIRPORT_COLUMNS = ["icao", "iata", "airport", "city", "country",
                   "latitude_decimal_degrees", "longitude_decimal_degrees"]

DEPARTURE_COLUMNS = [
    "airline_iata", "airline_name", "arrival_city", "arrival_country", "arrival_iata",
    "arrival_international", "arrival_latitude", "arrival_longitude", "departure_actual",
    "departure_delay", "departure_estimated", "departure_estimated_runway", "departure_iata",
    "departure_scheduled", "flight_date", "flight_iata", "flight_status",
    "uploaded_timestamp", "uuid",
]

ARRIVAL_COLUMNS = [
    "airline_iata", "airline_name", "arrival_actual", "arrival_actual_runway",
    "arrival_baggage", "arrival_delay", "arrival_estimated", "arrival_estimated_runway",
    "arrival_gate", "arrival_iata", "arrival_scheduled", "depart_city", "depart_country",
    "depart_international", "depart_latitude", "depart_longitude", "departure_actual",
    "departure_estimated", "departure_estimated_runway", "departure_iata",
    "departure_scheduled", "flight_date", "flight_iata", "flight_number", "flight_status",
    "uploaded_timestamp", "uuid",
]

HOURLY_COLUMNS = ["location_code", "start_time", "end_time", "is_daytime", "temperature",
                  "temperature_unit", "wind_speed", "wind_direction", "short_forecast",
                  "uploaded_timestamp"]

WEEKLY_COLUMNS = ["location_code", "name", "start_time", "end_time", "is_daytime",
                  "temperature", "temperature_unit", "wind_speed", "wind_direction",
                  "short_forecast", "detailed_forecast"]


class Contract:
    """What a published data set must satisfy before it replaces gold."""

    def __init__(self, dataset, required, not_null, min_rows=2):
        self.dataset = dataset
        self.required = list(required)
        self.not_null = list(not_null)
        self.min_rows = min_rows


AIRPORTS_CONTRACT = Contract(
    "airports", AIRPORT_COLUMNS,
    ["icao", "airport", "city", "country", "latitude_decimal_degrees",
     "longitude_decimal_degrees"])

DEPARTURES_CONTRACT = Contract(
    "departures", [c for c in DEPARTURE_COLUMNS if c != "uuid"],
    ["airline_iata", "airline_name", "arrival_iata", "departure_iata",
     "departure_scheduled", "flight_iata", "flight_date", "flight_status"])

ARRIVALS_CONTRACT = Contract(
    "arrivals", [c for c in ARRIVAL_COLUMNS if c != "uuid"],
    ["airline_name", "arrival_iata", "arrival_scheduled", "departure_estimated",
     "departure_iata", "departure_scheduled", "flight_date", "flight_number",
     "flight_status"])

HOURLY_CONTRACT = Contract("hourly_forecast", HOURLY_COLUMNS, HOURLY_COLUMNS)
WEEKLY_CONTRACT = Contract("weekly_forecast", WEEKLY_COLUMNS, WEEKLY_COLUMNS)
