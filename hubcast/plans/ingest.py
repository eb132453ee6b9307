"""Ingest of stored API responses: flights and forecasts to bronze, plus failures.

The fetch jobs store one row per request with its status and body. These
jobs turn the usable bodies into bronze rows on the executors and report
every request that failed or carried nothing usable.
"""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession, functions as F
from pyspark.sql import types as T

from hubcast.operators.quality import GateFailed
from hubcast.plans.flights import flatten_records
from hubcast.schemas import FLIGHT_RECORD, FORECAST_PERIOD
from hubcast.session import read_table
from hubcast.sources.responses import (FLIGHT_DECLARED, PERIOD_DECLARED, body_variant, drift,
                                       failure_reason, get, is_type,
                                       non_empty_array, period_fields, records, usable)
from hubcast.sources.tables import write_snapshot


# --- flights ------------------------------------------------------------------

def flight_rows(responses: DataFrame) -> DataFrame:
    """Usable flight responses to bronze rows: one per element of ``data``.

    Elements are split out as JSON text and read with the declared record
    schema by Spark's JSON reader, which nulls only the mistyped leaf (a
    delay sent as text) and keeps objects or numbers in text leaves as
    compact JSON text. An element that is no object has only null leaves.
    """
    usable_rows = responses.where(usable()).select(
        "response_id", "fetched_at",
        F.from_json("body", "struct<data: array<string>>")["data"].alias("data"),
        F.transform(F.try_variant_get(body_variant(), "$.data", "array<variant>"),
                    lambda v: is_type(v, "object")).alias("objects"))
    elems = usable_rows.select("response_id", "fetched_at", "objects", F.posexplode("data").alias("i", "text"))
    elems = elems.select("response_id", "fetched_at",
                         F.when(F.get("objects", F.col("i")), F.col("text")).alias("record_text"))
    parsed = elems.select("response_id", "fetched_at",
                          F.from_json("record_text", FLIGHT_RECORD,
                                      {"allowNonNumericNumbers": "false"}).alias("r"))
    nested = parsed.select("response_id", "fetched_at", "r.*")
    return flatten_records(nested, "response_id", "fetched_at")


def flight_json_files(spark: SparkSession, path: str, at=None) -> DataFrame:
    """Bronze flight rows from API response documents landed as JSON files.

    Each file holds one response (``{"pagination": ..., "data": [...]}``) and
    is read whole, then parsed exactly like a stored response: one row per
    element of ``data``, mistyped leaves null. ``uploaded_timestamp`` is
    ``at`` (one load time for the whole read) or the current time. Files that
    are not valid JSON give no rows.
    """
    from hubcast.sources.tables import load_timestamp
    docs = spark.read.text(path, wholetext=True).select(
        F.lit(None).cast("bigint").alias("response_id"),
        load_timestamp(at).alias("fetched_at"), F.lit(200).alias("http_status"),
        F.col("value").alias("body"))
    return flight_rows(docs).drop("response_id")


def flight_response_ingest(spark: SparkSession, root: str) -> DataFrame:
    """Bronze flight rows read from stored flight API responses."""
    return flight_rows(read_table(spark, root, "flight_responses"))


def flight_response_failures(responses: DataFrame) -> DataFrame:
    """Flight requests that failed, were unreadable or returned no records."""
    reason = failure_reason(non_empty_array(get(body_variant(), "$.data")))
    return (responses.select("response_id", "request_url", "fetched_at", "http_status",
                             reason.alias("reason"))
            .where(F.col("reason").isNotNull()))


def flight_type_drift(responses: DataFrame) -> DataFrame:
    """Flight record values whose JSON type differs from the declared schema."""
    recs = records(responses.select("response_id", "http_status", "body"), "$.data",
                   "record_index")
    return recs.select("response_id", F.col("record_index").cast("int"),
                       F.explode(drift(F.col("_rec"), FLIGHT_DECLARED)).alias("d")).select(
        "response_id", "record_index", "d.field", "d.observed_type")


def flight_type_drift_report(spark: SparkSession, root: str) -> DataFrame:
    """Every flight record leaf whose JSON type breaks the declared schema."""
    return flight_type_drift(read_table(spark, root, "flight_responses"))


def field_changes(responses: DataFrame, path: str, declared: T.StructType) -> list[tuple[str, str, str | None]]:
    """Fields that the records at ``path`` have beyond the ``declared`` ones, and declared ones that none has.

    Each as (field, ``added`` or ``dropped``, type seen). The records' common
    schema is one aggregate, so only that schema reaches the driver. Fields
    inside a value that is always null cannot be judged.
    """
    recs = records(responses.select("response_id", "http_status", "body"), path, "record_index")
    found = recs.where(is_type(F.col("_rec"), "object")).agg(F.schema_of_variant_agg("_rec")).first()[0]
    if not found or not found.startswith("OBJECT<"):
        return []
    return list(_compared(declared, T.DataType.fromDDL(found.replace("OBJECT<", "STRUCT<")), ""))


def _compared(declared: T.StructType, seen: T.StructType, prefix: str) -> Iterator[tuple[str, str, str | None]]:
    for name in sorted({*declared.names, *seen.names}):
        known, held = (kind[name].dataType if name in kind.names else None for kind in (declared, seen))
        if known is None:
            yield prefix + name, "added", held.simpleString()
        elif held is None:
            yield prefix + name, "dropped", None
        elif isinstance(known, T.StructType) and isinstance(held, T.StructType):
            yield from _compared(known, held, f"{prefix}{name}.")


def response_field_changes(spark: SparkSession, root: str) -> DataFrame:
    """Fields that the flight and forecast APIs have added or dropped, against the declared schemas."""
    forecasts = read_table(spark, root, "forecast_responses")
    found = [("flights", *c) for c in field_changes(read_table(spark, root, "flight_responses"), "$.data", FLIGHT_RECORD)]
    for kind in ("weekly", "hourly"):
        found += [(f"{kind}_forecast", *c) for c in field_changes(
            forecasts.where(F.col("kind") == kind), "$.properties.periods", FORECAST_PERIOD)]
    return spark.createDataFrame(found, "api string, field string, change string, seen_type string")


def run_flight_ingest(spark: SparkSession, responses: DataFrame, table: str,
                      failures_table: str | None = None, fmt: str = "parquet") -> dict:
    """Write bronze flights from responses; report failures, mistyped records and new or missing fields.

    Failed requests do not stop the load: they are counted and, with
    ``failures_table``, written there (response id and reason) for follow-up.
    """
    failures = flight_response_failures(responses)
    if failures_table:
        write_snapshot(failures, failures_table, fmt)
    bad_records = (flight_type_drift(responses).select("response_id", "record_index")
                   .distinct().count())
    write_snapshot(flight_rows(responses), table, fmt)
    return {"failures": failures.count(), "mistyped_records": bad_records,
            "field_changes": field_changes(responses, "$.data", FLIGHT_RECORD)}


# --- forecasts ----------------------------------------------------------------

def period_rows(responses: DataFrame, kind: str) -> DataFrame:
    """Usable ``kind`` forecast responses to bronze period rows."""
    r = responses.where(F.col("kind") == kind).select(
        "response_id", "location_code", "fetched_at", "http_status", "body")
    recs = records(r, "$.properties.periods", "period_index")
    return recs.select("response_id", "location_code", *period_fields(F.col("_rec")),
                       F.col("fetched_at").cast("timestamp").alias("uploaded_timestamp"))


def weekly_forecast_ingest(spark: SparkSession, root: str) -> DataFrame:
    """Bronze weekly forecast periods read from stored forecast responses."""
    return period_rows(read_table(spark, root, "forecast_responses"), "weekly")


def hourly_forecast_ingest(spark: SparkSession, root: str) -> DataFrame:
    """Bronze hourly forecast periods read from stored forecast responses."""
    return period_rows(read_table(spark, root, "forecast_responses"), "hourly")


def forecast_failures(responses: DataFrame, kind: str | None = None) -> DataFrame:
    """Forecast requests that failed, were unreadable or held no periods."""
    r = responses if kind is None else responses.where(F.col("kind") == kind)
    reason = failure_reason(non_empty_array(get(body_variant(), "$.properties.periods")))
    return (r.select("response_id", "request_url", "fetched_at", "http_status",
                     reason.alias("reason"))
            .where(F.col("reason").isNotNull()))


def run_forecast_ingest(spark: SparkSession, responses: DataFrame, kind: str, table: str,
                        fmt: str = "parquet", failures_table: str | None = None) -> DataFrame:
    """Replace the ``kind`` bronze table, or raise before writing it if a request failed.

    Every failed response is then written to ``failures_table`` (by default the
    table's name with ``_failures``), which the error names.
    """
    failed = forecast_failures(responses, kind)
    n = failed.count()
    if n:
        failures_table = failures_table or f"{table}_failures"
        write_snapshot(failed, failures_table, fmt)
        raise GateFailed(f"{kind} forecast requests failed: {n}, listed in table {failures_table}")
    rows = period_rows(responses, kind)
    write_snapshot(rows, table, fmt)
    return rows


def forecast_type_drift(responses: DataFrame) -> DataFrame:
    recs = records(responses.select("response_id", "http_status", "body"),
                   "$.properties.periods", "period_index")
    return recs.select("response_id", F.col("period_index").cast("int"),
                       F.explode(drift(F.col("_rec"), PERIOD_DECLARED)).alias("d")).select(
        "response_id", "period_index", "d.field", "d.observed_type")


def forecast_type_drift_report(spark: SparkSession, root: str) -> DataFrame:
    """Forecast period fields whose JSON type breaks the declared schema."""
    return forecast_type_drift(read_table(spark, root, "forecast_responses"))


# --- forecast points ----------------------------------------------------------

def forecast_links(points: DataFrame) -> DataFrame:
    """Each usable point lookup's weekly and hourly forecast links."""
    v = body_variant()
    fc = get(v, "$.properties.forecast")
    hourly = get(v, "$.properties.forecastHourly")
    return (points.where(usable() & is_type(fc, "string"))
            .select("response_id", "location_code", "fetched_at",
                    F.try_variant_get(fc, "$", "string").alias("forecast_url"),
                    F.when(is_type(hourly, "string"),
                           F.try_variant_get(hourly, "$", "string")).alias("hourly_url")))


def point_failures(points: DataFrame) -> DataFrame:
    """Point lookups without a usable forecast link, with the reason."""
    fc = get(body_variant(), "$.properties.forecast")
    return (points.select("response_id", "request_url", "fetched_at", "http_status",
                          failure_reason(is_type(fc, "string")).alias("reason"))
            .where(F.col("reason").isNotNull()))


def forecast_link_lookup(spark: SparkSession, root: str) -> DataFrame:
    """Forecast links extracted from stored forecast-point metadata responses."""
    return forecast_links(read_table(spark, root, "point_responses"))


def request_failure_report(spark: SparkSession, root: str) -> DataFrame:
    """Stored responses that failed or carried nothing usable, across all three APIs."""
    flights = flight_response_failures(read_table(spark, root, "flight_responses"))
    points = point_failures(read_table(spark, root, "point_responses"))
    fcs = forecast_failures(read_table(spark, root, "forecast_responses"))
    cols = ["response_id", "request_url", "fetched_at", "http_status", "reason"]
    return (flights.select(F.lit("flight_responses").alias("source"), *cols)
            .unionByName(points.select(F.lit("point_responses").alias("source"), *cols))
            .unionByName(fcs.select(F.lit("forecast_responses").alias("source"), *cols)))


PERIOD_COLUMNS = [f.name for f in FORECAST_PERIOD.fields]


# --- expected rows as DuckDB SQL, an independent statement used by the tests ---

_INT_TYPES = "('UBIGINT', 'BIGINT', 'HUGEINT')"
_USABLE = "http_status = 200 AND body IS NOT NULL AND json_valid(body)"


def _sql_type(expr: str, path: str) -> str:
    t = f"json_type({expr}, '{path}')"
    return (f"CASE WHEN {t} = 'VARCHAR' THEN 'string' WHEN {t} = 'BOOLEAN' THEN 'boolean' "
            f"WHEN {t} IN {_INT_TYPES} THEN 'integer' WHEN {t} = 'DOUBLE' THEN 'number' "
            f"WHEN {t} = 'OBJECT' THEN 'object' WHEN {t} = 'ARRAY' THEN 'array' END")


def _sql_leaf(path: str, dtype: str, text_as_json: bool) -> str:
    t = f"json_type(e, '{path}')"
    if dtype == "int":
        return f"CASE WHEN {t} IN {_INT_TYPES} THEN TRY_CAST(e->>'{path}' AS INTEGER) END"
    if dtype == "double":
        return (f"CASE WHEN {t} IN {_INT_TYPES} OR {t} = 'DOUBLE' "
                f"THEN TRY_CAST(e->>'{path}' AS DOUBLE) END")
    if dtype == "boolean":
        return f"CASE WHEN {t} = 'BOOLEAN' THEN CAST(e->>'{path}' AS BOOLEAN) END"
    if text_as_json:
        return (f"CASE WHEN {t} = 'VARCHAR' THEN e->>'{path}' WHEN {t} <> 'NULL' "
                f"THEN CAST(e->'{path}' AS VARCHAR) END")
    return f"CASE WHEN {t} = 'VARCHAR' THEN e->>'{path}' END"


def _dtype_name(field) -> str:
    return {"integer": "int", "double": "double", "boolean": "boolean"}.get(
        field.dataType.typeName(), "string")


def _elements(table: str, path: str, extra: str = "") -> str:
    return (f"(SELECT *, unnest(range(len(arr))) AS idx FROM (SELECT *, "
            f"CAST(json_extract(body, '{path}') AS JSON[]) AS arr FROM {table} "
            f"WHERE {_USABLE} {extra} AND json_type(body, '{path}') = 'ARRAY'))")


def _flight_ingest_sql() -> str:
    from hubcast.plans.flights import BRONZE_LEAVES, sql_uuid5
    leaves = []
    for f in FLIGHT_RECORD.fields:
        if f.dataType.typeName() == "struct":
            leaves += [f"{_sql_leaf(f'$.{f.name}.{c.name}', _dtype_name(c), True)} "
                       f"AS {f.name}_{c.name}" for c in f.dataType.fields]
        else:
            leaves.append(f"{_sql_leaf(f'$.{f.name}', _dtype_name(f), True)} AS {f.name}")
    key = sql_uuid5("coalesce(flight_iata, 'None') || '-' || coalesce(flight_date, 'None') "
                    "|| '-' || coalesce(flight_status, 'None')")
    return (f"WITH x AS (SELECT response_id, fetched_at, arr[idx + 1] AS e FROM "
            f"{_elements('flight_responses', '$.data')}),\n"
            f"l AS (SELECT response_id, {', '.join(leaves)}, "
            f"CAST(fetched_at AT TIME ZONE 'UTC' AS TIMESTAMP) AS uploaded_timestamp FROM x)\n"
            f"SELECT response_id, {', '.join(BRONZE_LEAVES)}, {key} AS uuid, uploaded_timestamp "
            f"FROM l")


def _period_ingest_sql(kind: str) -> str:
    fields = ", ".join(f"{_sql_leaf(f'$.{f.name}', _dtype_name(f), False)} AS {f.name}"
                       for f in FORECAST_PERIOD.fields)
    return (f"WITH x AS (SELECT response_id, location_code, fetched_at, arr[idx + 1] AS e FROM "
            f"{_elements('forecast_responses', '$.properties.periods', f"AND kind = '{kind}'")})\n"
            f"SELECT response_id, location_code, {fields}, "
            f"CAST(fetched_at AT TIME ZONE 'UTC' AS TIMESTAMP) AS uploaded_timestamp FROM x")


def _drift_sql(table: str, path: str, index: str, declared: list) -> str:
    checks = [f"SELECT response_id, idx, '*' AS field, {_sql_type('e', '$')} AS observed_type, "
              f"{_sql_type('e', '$')} <> 'object' AS bad FROM x"]
    for p, allowed in declared:
        ok = ", ".join(f"'{a}'" for a in allowed)
        checks.append(f"SELECT response_id, idx, '{p}', {_sql_type('e', '$.' + p)}, "
                      f"{_sql_type('e', '$.' + p)} NOT IN ({ok}) FROM x")
    return (f"WITH x AS (SELECT response_id, idx, arr[idx + 1] AS e FROM "
            f"{_elements(table, path)}),\n"
            f"c AS ({' UNION ALL '.join(checks)})\n"
            f"SELECT response_id, CAST(idx AS INTEGER) AS {index}, field, observed_type FROM c "
            f"WHERE observed_type IS NOT NULL AND bad")


def _failures_sql() -> str:
    def reason(records_ok: str) -> str:
        return ("CASE WHEN http_status <> 200 THEN 'http_status' "
                "WHEN body IS NULL OR NOT json_valid(body) THEN 'unreadable_body' "
                f"WHEN NOT coalesce({records_ok}, FALSE) THEN 'no_records' END")
    arr = ("json_type(body, '{p}') = 'ARRAY' AND json_array_length(body, '{p}') > 0")
    cols = ("response_id, request_url, CAST(fetched_at AT TIME ZONE 'UTC' AS TIMESTAMP) "
            "AS fetched_at, http_status")
    parts = [
        f"SELECT 'flight_responses' AS source, {cols}, "
        f"{reason(arr.format(p='$.data'))} AS reason FROM flight_responses",
        f"SELECT 'point_responses', {cols}, "
        + reason("json_type(body, '$.properties.forecast') = 'VARCHAR'")
        + " FROM point_responses",
        f"SELECT 'forecast_responses', {cols}, "
        f"{reason(arr.format(p='$.properties.periods'))} FROM forecast_responses",
    ]
    return f"SELECT * FROM ({' UNION ALL '.join(parts)}) WHERE reason IS NOT NULL"


FLIGHT_RESPONSE_INGEST_SQL = _flight_ingest_sql()
WEEKLY_FORECAST_INGEST_SQL = _period_ingest_sql("weekly")
HOURLY_FORECAST_INGEST_SQL = _period_ingest_sql("hourly")
FLIGHT_TYPE_DRIFT_REPORT_SQL = _drift_sql("flight_responses", "$.data", "record_index",
                                          FLIGHT_DECLARED)
FORECAST_TYPE_DRIFT_REPORT_SQL = _drift_sql("forecast_responses", "$.properties.periods",
                                            "period_index", PERIOD_DECLARED)
REQUEST_FAILURE_REPORT_SQL = _failures_sql()

FORECAST_LINK_LOOKUP_SQL = f"""SELECT response_id, location_code,
  CAST(fetched_at AT TIME ZONE 'UTC' AS TIMESTAMP) AS fetched_at,
  body->>'$.properties.forecast' AS forecast_url,
  CASE WHEN json_type(body, '$.properties.forecastHourly') = 'VARCHAR'
       THEN body->>'$.properties.forecastHourly' END AS hourly_url
FROM point_responses WHERE {_USABLE}
  AND json_type(body, '$.properties.forecast') = 'VARCHAR'"""


# --- fetching -----------------------------------------------------------------

def fetch_weather(points: DataFrame, transport, partitions: int = 4) -> dict:
    """Point metadata, then weekly and hourly forecasts, one response row per request.

    ``points`` holds (location_code, request_url) point-metadata requests.
    A lookup without a usable forecast link is reported and gets no forecast
    request.
    """
    from hubcast.sources.http import fetch, forecast_requests, stored
    point_rows = stored(fetch(points, transport, partitions)
                        .withColumn("response_id", F.monotonically_increasing_id()))
    links = forecast_links(point_rows)
    forecasts = stored(fetch(forecast_requests(links), transport, partitions))
    return {"points": point_rows, "unusable_points": point_failures(point_rows),
            "forecasts": forecasts}
