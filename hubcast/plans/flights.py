"""Flights: landed records to bronze, current state, departures and arrivals.

bronze      one flat row per landed record, keyed by the flight UUID
current     per flight (number, date) the newest observation
departures  the hub's outbound flights, one row per UUID, with destination
arrivals    the hub's inbound flights, one row per UUID, with origin
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from hubcast.functions.keys import flight_uuid
from hubcast.functions.labels import (arrival_status, departure_status, fill_unassigned,
                                      international_flag)
from hubcast.functions.parsing import parse_date, parse_int, parse_timestamp
from hubcast.operators.columns import alphabetize_columns, flatten_structs
from hubcast.operators.firsts import asc, compact_latest, desc, first_per_key
from hubcast.operators.joins import lookup
from hubcast.plans.airports import airport_lookup_table
from hubcast.schemas import ARRIVAL_COLUMNS, DEPARTURE_COLUMNS, FLIGHT_RECORD
from hubcast.session import HOME_COUNTRY, HUB, read_table
from hubcast.sources.tables import write_snapshot

GROUPS = ["departure", "arrival", "airline", "flight", "aircraft", "live"]

BRONZE_LEAVES = [f.name for f in FLIGHT_RECORD.fields if f.name not in GROUPS] + [
    f"{g.name}_{c.name}" for g in FLIGHT_RECORD.fields if g.name in GROUPS
    for c in g.dataType.fields]


def flight_records(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "flight_records")


def flatten_records(records: DataFrame, id_column: str, stamp_column: str) -> DataFrame:
    """Nested records to the bronze layout: id, 46 leaves, uuid, uploaded_timestamp.

    The key is computed on the raw text, before any cast or relabelling.
    """
    flat = flatten_structs(records.select(
        id_column, stamp_column, *[f.name for f in FLIGHT_RECORD.fields]))
    return flat.select(
        id_column, *BRONZE_LEAVES,
        flight_uuid("flight_iata", "flight_date", "flight_status").alias("uuid"),
        F.col(stamp_column).cast("timestamp").alias("uploaded_timestamp"))


def bronze(records: DataFrame) -> DataFrame:
    """Landed flight records to bronze; exact copies are kept."""
    return flatten_records(records, "record_id", "fetched_at")


def flight_bronze_load(spark: SparkSession, root: str) -> DataFrame:
    """The bronze flight table: 46 flattened leaves, flight key and load time per row."""
    return bronze(flight_records(spark, root))


def compact_history(bronze_rows: DataFrame) -> DataFrame:
    """One row per uuid: newest uploaded_timestamp, ties by the other columns by name."""
    return compact_latest(bronze_rows, "uuid")


def flight_history_compaction(spark: SparkSession, root: str) -> DataFrame:
    """Bronze history compacted to the newest observation of each flight key."""
    return compact_history(flight_bronze_load(spark, root))


def run_flight_bronze_load(spark: SparkSession, root: str, table: str,
                           fmt: str = "parquet") -> None:
    """Replace the bronze flight table with the landed records, flattened and keyed."""
    write_snapshot(flight_bronze_load(spark, root), table, fmt)


def run_history_compaction(spark: SparkSession, bronze_table: str, table: str,
                           fmt: str = "parquet") -> None:
    """Replace ``table`` with the bronze history compacted to one row per flight key.

    Compacting an already compacted table returns the same rows, so the job
    may run on its own output.
    """
    write_snapshot(compact_history(spark.table(bronze_table)), table, fmt)


def current_status(bronze_rows: DataFrame, hub: str = HUB) -> DataFrame:
    """Per (flight_iata, flight_date) the newest observation and the observation count.

    One aggregate: the newest row (ties by smallest uuid, then record_id) and
    the count come out of the same partial/final aggregation.
    """
    return with_direction(newest_observation(bronze_rows), hub)


def newest_observation(bronze_rows: DataFrame) -> DataFrame:
    """Each flight's newest row, and how many rows it has as ``observations``."""
    rows = (bronze_rows
            .where(F.col("flight_iata").isNotNull())
            .select("flight_iata", parse_date("flight_date").alias("flight_date"),
                    "uploaded_timestamp", "uuid", "record_id", "flight_status",
                    "departure_delay", "arrival_delay", "departure_iata", "arrival_iata")
            .where(F.col("flight_date").isNotNull()))
    return _newest(rows, F.count(F.lit(1)))


def merge_newest(found: DataFrame) -> DataFrame:
    """Results of ``newest_observation`` over parts of the rows, merged into one."""
    return _newest(found.withColumnRenamed("observations", "counted"), F.sum("counted")).drop("counted")


def _newest(rows: DataFrame, observations: Column) -> DataFrame:
    return first_per_key(rows, ["flight_iata", "flight_date"],
                         [desc("uploaded_timestamp"), asc("uuid"), asc("record_id")],
                         extra={"observations": observations})


def with_direction(picked: DataFrame, hub: str = HUB) -> DataFrame:
    direction = (F.when(F.col("departure_iata") == hub, F.lit("outbound"))
                 .when(F.col("arrival_iata") == hub, F.lit("inbound")))
    return picked.select(
        "flight_iata", "flight_date", direction.alias("direction"), "departure_iata",
        "arrival_iata", "flight_status", "departure_delay", "arrival_delay",
        F.col("uploaded_timestamp").alias("last_seen"), "observations", "uuid")


def current_flight_status(spark: SparkSession, root: str) -> DataFrame:
    """Each flight's latest observed state, its direction and how often it was seen.

    A flight is a (flight_iata, flight_date) pair with a readable date. Its
    current row is the newest observation (ties: smallest uuid, then record
    id); direction is outbound when it leaves the hub, inbound when it
    reaches it. The uuids chosen here are the "current flights" that boards
    and statistics use.
    """
    return current_status(flight_bronze_load(spark, root))


CONSOLIDATED = {
    "flight_status": "string", "airline_iata": "string", "airline_name": "string",
    "aircraft_registration": "string", "departure_iata": "string", "departure_terminal": "string",
    "departure_gate": "string", "departure_delay": "int", "departure_scheduled": "timestamp",
    "departure_estimated": "timestamp", "departure_actual": "timestamp", "arrival_iata": "string",
    "arrival_terminal": "string", "arrival_gate": "string", "arrival_baggage": "string",
    "arrival_delay": "int", "arrival_scheduled": "timestamp", "arrival_estimated": "timestamp",
    "arrival_actual": "timestamp",
}


def consolidate(bronze_rows: DataFrame) -> DataFrame:
    """One record per flight with the last known value of every field.

    Fields are judged one by one: a null or empty text, or a time that does
    not read as one, leaves the value known before. All fields come out of one
    aggregate, of which each task sends one row per flight.
    """
    typed = {c: F.when(F.col(c) != "", F.col(c)) if kind == "string" else
             parse_timestamp(c) if kind == "timestamp" else F.col(c) for c, kind in CONSOLIDATED.items()}
    rows = (bronze_rows.where(F.col("flight_iata").isNotNull())
            .select("flight_iata", parse_date("flight_date").alias("flight_date"), "uploaded_timestamp",
                    F.struct("uploaded_timestamp", -F.col("record_id")).alias("age"),
                    *[value.alias(c) for c, value in typed.items()])
            .where(F.col("flight_date").isNotNull()))
    last = [F.max_by(c, F.when(F.col(c).isNotNull(), F.col("age"))).alias(c) for c in CONSOLIDATED]
    return rows.groupBy("flight_iata", "flight_date").agg(
        *last, F.min("uploaded_timestamp").alias("first_seen"), F.max("uploaded_timestamp").alias("last_seen"))


def flight_consolidation(spark: SparkSession, root: str) -> DataFrame:
    """All observations of each flight in one record, which holds the last known value of every field."""
    return consolidate(flight_bronze_load(spark, root))


DEPARTURE_CASTS = {
    "flight_date": "date", "departure_actual": "timestamp", "departure_delay": "int",
    "departure_estimated": "timestamp", "departure_estimated_runway": "timestamp",
    "departure_scheduled": "timestamp",
}

ARRIVAL_CASTS = {
    "flight_date": "date", "arrival_actual": "timestamp", "arrival_actual_runway": "timestamp",
    "arrival_delay": "int", "arrival_estimated": "timestamp",
    "arrival_estimated_runway": "timestamp", "arrival_scheduled": "timestamp",
    "departure_actual": "timestamp", "departure_delay": "int",
    "departure_estimated": "timestamp", "departure_estimated_runway": "timestamp",
    "departure_scheduled": "timestamp",
}


def _typed(columns: dict[str, str]) -> dict:
    out = {}
    for c, t in columns.items():
        if t == "timestamp":
            out[c] = parse_timestamp(c)
        elif t == "date":
            out[c] = parse_date(c)
        else:
            out[c] = parse_int(c)
    return out


def filter_route(rows: DataFrame, hub: str, direction: str,
                 airlines: list[str] | None = None) -> DataFrame:
    """Flights leaving (``departure``) or reaching (``arrival``) the hub, optionally
    of listed airlines; codes compare exactly."""
    cond = F.col(f"{direction}_iata") == hub
    if airlines is not None:
        cond = cond & F.col("airline_iata").isin(airlines)
    return rows.where(cond)


def enrich_destination(flights: DataFrame, airports: DataFrame) -> DataFrame:
    """Add the destination's city, country and coordinates (arrival_ prefix)."""
    return lookup(flights, airports, "arrival_iata", "iata",
                  {"city": "arrival_city", "country": "arrival_country",
                   "latitude_decimal_degrees": "arrival_latitude",
                   "longitude_decimal_degrees": "arrival_longitude"})


def enrich_origin(flights: DataFrame, airports: DataFrame) -> DataFrame:
    """Add the origin's city, country and coordinates (depart_ prefix)."""
    return lookup(flights, airports, "departure_iata", "iata",
                  {"city": "depart_city", "country": "depart_country",
                   "latitude_decimal_degrees": "depart_latitude",
                   "longitude_decimal_degrees": "depart_longitude"})


def departures(bronze_rows: DataFrame, airports: DataFrame, hub: str = HUB,
               home: str = HOME_COUNTRY) -> DataFrame:
    """Bronze rows leaving the hub to the 19-column departures table, one row per uuid.

    Destination city, country and coordinates come from the airport lookup;
    the label follows the departure rules; the newest row of a uuid wins.
    """
    src = [c for c in DEPARTURE_COLUMNS if not c.startswith("arrival_")
           or c == "arrival_iata"]
    rows = (filter_route(bronze_rows, hub, "departure").select(*src)
            .withColumns(_typed(DEPARTURE_CASTS)))
    joined = enrich_destination(rows, airports)
    labelled = joined.withColumns({
        "airline_name": F.upper("airline_name"),
        "arrival_international": international_flag("arrival_country", home),
        "flight_status": departure_status("flight_status", "departure_delay"),
    })
    return dedupe_departures(alphabetize_columns(labelled.select(*DEPARTURE_COLUMNS)))


def dedupe_departures(rows: DataFrame) -> DataFrame:
    """One row per uuid: newest uploaded_timestamp, ties by the other columns by name."""
    return first_per_key(rows, ["uuid"], [desc("uploaded_timestamp")])


def arrivals(bronze_rows: DataFrame, airports: DataFrame, hub: str = HUB,
             home: str = HOME_COUNTRY) -> DataFrame:
    """Bronze rows reaching the hub to the 27-column arrivals table, one row per uuid.

    Origin geography comes from the airport lookup; the label follows the
    arrival rules (which read the departure delay, then drop it); a missing
    gate or belt reads UNASSIGNED.
    """
    src = [c for c in ARRIVAL_COLUMNS if not c.startswith("depart_")] + ["departure_delay"]
    rows = (filter_route(bronze_rows, hub, "arrival").select(*src)
            .withColumns(_typed(ARRIVAL_CASTS)))
    joined = enrich_origin(rows, airports)
    labelled = joined.withColumns({
        "depart_international": international_flag("depart_country", home),
        "flight_status": arrival_status("flight_status", "arrival_delay", "departure_delay"),
        "arrival_baggage": fill_unassigned("arrival_baggage"),
        "arrival_gate": fill_unassigned("arrival_gate"),
        "airline_name": F.upper("airline_name"),
    }).drop("departure_delay")
    return dedupe_arrivals(alphabetize_columns(labelled.select(*ARRIVAL_COLUMNS)))


def dedupe_arrivals(rows: DataFrame) -> DataFrame:
    return first_per_key(rows, ["uuid"], [desc("uploaded_timestamp")])


def departures_refresh(spark: SparkSession, root: str) -> DataFrame:
    """Silver departures: the hub's outbound flights with destination and label.

    Rows whose departure code is exactly the hub, typed (unreadable text is
    null), joined to the airport lookup on the destination code, with the
    airline name upper-cased, an international flag and the departure label;
    one row per uuid (newest load time, then the other columns by name).
    """
    return departures(flight_bronze_load(spark, root), airport_lookup_table(spark, root))


def arrivals_refresh(spark: SparkSession, root: str) -> DataFrame:
    """Silver arrivals: the hub's inbound flights with origin, gate, belt and label.

    Rows whose arrival code is exactly the hub, joined to the airport lookup
    on the origin code; a missing gate or belt reads UNASSIGNED; the arrival
    label reads the departure delay, which is then dropped; one row per uuid.
    """
    return arrivals(flight_bronze_load(spark, root), airport_lookup_table(spark, root))


def current_only(rows: DataFrame, current: DataFrame) -> DataFrame:
    """Rows whose uuid is the chosen (current) observation of its flight.

    Both sides hold one row per uuid, so the semi-join cannot skew.
    """
    return rows.join(current.select("uuid"), "uuid", "left_semi").select(*rows.columns)


def current_departures(spark: SparkSession, root: str) -> DataFrame:
    b = flight_bronze_load(spark, root)
    return current_only(departures(b, airport_lookup_table(spark, root)),
                        current_status(b))


def current_arrivals(spark: SparkSession, root: str) -> DataFrame:
    b = flight_bronze_load(spark, root)
    return current_only(arrivals(b, airport_lookup_table(spark, root)),
                        current_status(b))


# --- expected rows as DuckDB SQL, an independent statement used by the tests ---
# Independent statements of the expected rows, over the landed tables as views.

def sql_instant(expr: str) -> str:
    """ISO-8601 text to a UTC timestamp honouring its offset; bad text is null."""
    return f"CAST(TRY_CAST({expr} AS TIMESTAMPTZ) AT TIME ZONE 'UTC' AS TIMESTAMP)"


def sql_uuid5(name: str) -> str:
    """Version-5 UUID (DNS name space) of a text expression, as in ``uuid5_dns``."""
    h = f"sha1(unhex('6ba7b8109dad11d180b400c04fd430c8') || encode({name}))"
    return (f"(SELECT substr(h, 1, 8) || '-' || substr(h, 9, 4) || '-5' || substr(h, 14, 3) "
            f"|| '-' || translate(substr(h, 17, 1), '0123456789abcdef', '89ab89ab89ab89ab') "
            f"|| substr(h, 18, 3) || '-' || substr(h, 21, 12) FROM (SELECT {h} AS h))")


def _leaf_select() -> str:
    cols = []
    for f in FLIGHT_RECORD.fields:
        if f.name in GROUPS:
            cols += [f"{f.name}.{c.name} AS {f.name}_{c.name}" for c in f.dataType.fields]
        else:
            cols.append(f.name)
    return ", ".join(cols)


def _ordered(columns: list[str], first: str) -> str:
    rest = sorted(c for c in columns if c not in (first, "uuid"))
    return ", ".join([f"{first} DESC NULLS LAST"] + [f"{c} NULLS LAST" for c in rest])


BRONZE_SQL = (
    "bronze AS (SELECT record_id, " + ", ".join(BRONZE_LEAVES) + ", "
    + sql_uuid5("coalesce(flight_iata, 'None') || '-' || coalesce(flight_date, 'None') || '-' "
                "|| coalesce(flight_status, 'None')")
    + " AS uuid, uploaded_timestamp FROM (SELECT record_id, " + _leaf_select()
    + ", CAST(fetched_at AT TIME ZONE 'UTC' AS TIMESTAMP) AS uploaded_timestamp "
    "FROM flight_records))"
)

CURRENT_SQL = """current_obs AS (SELECT * EXCLUDE (rn) FROM (
  SELECT flight_iata, TRY_CAST(flight_date AS DATE) AS flight_date, uploaded_timestamp, uuid,
         record_id, flight_status, departure_delay, arrival_delay, departure_iata, arrival_iata,
         departure_terminal, departure_scheduled, arrival_terminal, arrival_scheduled,
         ROW_NUMBER() OVER (PARTITION BY flight_iata, TRY_CAST(flight_date AS DATE)
                            ORDER BY uploaded_timestamp DESC, uuid, record_id) AS rn,
         COUNT(*) OVER (PARTITION BY flight_iata, TRY_CAST(flight_date AS DATE)) AS observations
  FROM bronze WHERE flight_iata IS NOT NULL AND TRY_CAST(flight_date AS DATE) IS NOT NULL)
  WHERE rn = 1),
current AS (SELECT flight_iata, flight_date,
  CASE WHEN departure_iata = 'HBX' THEN 'outbound' WHEN arrival_iata = 'HBX' THEN 'inbound' END
    AS direction, departure_iata, arrival_iata, flight_status, departure_delay, arrival_delay,
  uploaded_timestamp AS last_seen, observations, uuid FROM current_obs)"""

DEPARTURES_SQL = (
    "dep_rows AS (SELECT b.airline_iata, upper(b.airline_name) AS airline_name, "
    "a.city AS arrival_city, a.country AS arrival_country, b.arrival_iata, "
    "CASE WHEN a.country = 'USA' THEN 'N' ELSE 'Y' END AS arrival_international, "
    "a.latitude_decimal_degrees AS arrival_latitude, "
    "a.longitude_decimal_degrees AS arrival_longitude, "
    + sql_instant("b.departure_actual") + " AS departure_actual, b.departure_delay, "
    + sql_instant("b.departure_estimated") + " AS departure_estimated, "
    + sql_instant("b.departure_estimated_runway") + " AS departure_estimated_runway, "
    "b.departure_iata, " + sql_instant("b.departure_scheduled") + " AS departure_scheduled, "
    "TRY_CAST(b.flight_date AS DATE) AS flight_date, b.flight_iata, "
    "CASE WHEN b.flight_status = 'landed' THEN 'LANDED' "
    "WHEN b.flight_status = 'scheduled' AND b.departure_delay > 0 THEN 'DELAYED' "
    "WHEN b.departure_delay > 0 THEN 'ENROUTE DELAYED' ELSE upper(b.flight_status) END "
    "AS flight_status, b.uploaded_timestamp, b.uuid "
    "FROM bronze b LEFT JOIN airport_lookup a ON b.arrival_iata = a.iata "
    "WHERE b.departure_iata = 'HBX'),\n"
    "departures AS (SELECT * EXCLUDE (rn) FROM (SELECT *, ROW_NUMBER() OVER (PARTITION BY uuid "
    "ORDER BY " + _ordered(DEPARTURE_COLUMNS, "uploaded_timestamp") + ") AS rn FROM dep_rows) "
    "WHERE rn = 1),\n"
    "cur_departures AS (SELECT * FROM departures WHERE uuid IN (SELECT uuid FROM current))"
)

ARRIVALS_SQL = (
    "arr_rows AS (SELECT b.airline_iata, upper(b.airline_name) AS airline_name, "
    + sql_instant("b.arrival_actual") + " AS arrival_actual, "
    + sql_instant("b.arrival_actual_runway") + " AS arrival_actual_runway, "
    "coalesce(b.arrival_baggage, 'UNASSIGNED') AS arrival_baggage, b.arrival_delay, "
    + sql_instant("b.arrival_estimated") + " AS arrival_estimated, "
    + sql_instant("b.arrival_estimated_runway") + " AS arrival_estimated_runway, "
    "coalesce(b.arrival_gate, 'UNASSIGNED') AS arrival_gate, b.arrival_iata, "
    + sql_instant("b.arrival_scheduled") + " AS arrival_scheduled, "
    "a.city AS depart_city, a.country AS depart_country, "
    "CASE WHEN a.country = 'USA' THEN 'N' ELSE 'Y' END AS depart_international, "
    "a.latitude_decimal_degrees AS depart_latitude, "
    "a.longitude_decimal_degrees AS depart_longitude, "
    + sql_instant("b.departure_actual") + " AS departure_actual, "
    + sql_instant("b.departure_estimated") + " AS departure_estimated, "
    + sql_instant("b.departure_estimated_runway") + " AS departure_estimated_runway, "
    "b.departure_iata, " + sql_instant("b.departure_scheduled") + " AS departure_scheduled, "
    "TRY_CAST(b.flight_date AS DATE) AS flight_date, b.flight_iata, b.flight_number, "
    "CASE WHEN b.flight_status = 'landed' THEN 'LANDED' WHEN b.arrival_delay > 0 THEN 'DELAYED' "
    "WHEN b.departure_delay > 0 THEN 'DEPART DELAYED' "
    "WHEN b.flight_status = 'scheduled' THEN 'ON TIME' ELSE upper(b.flight_status) END "
    "AS flight_status, b.uploaded_timestamp, b.uuid "
    "FROM bronze b LEFT JOIN airport_lookup a ON b.departure_iata = a.iata "
    "WHERE b.arrival_iata = 'HBX'),\n"
    "arrivals AS (SELECT * EXCLUDE (rn) FROM (SELECT *, ROW_NUMBER() OVER (PARTITION BY uuid "
    "ORDER BY " + _ordered(ARRIVAL_COLUMNS, "uploaded_timestamp") + ") AS rn FROM arr_rows) "
    "WHERE rn = 1),\n"
    "cur_arrivals AS (SELECT * FROM arrivals WHERE uuid IN (SELECT uuid FROM current))"
)

FLIGHT_BRONZE_LOAD_SQL = f"WITH {BRONZE_SQL} SELECT * FROM bronze"

FLIGHT_HISTORY_COMPACTION_SQL = (
    f"WITH {BRONZE_SQL} SELECT * EXCLUDE (rn) FROM (SELECT *, ROW_NUMBER() OVER ("
    "PARTITION BY uuid ORDER BY " + _ordered(["record_id"] + BRONZE_LEAVES
                                             + ["uploaded_timestamp"], "uploaded_timestamp")
    + ") AS rn FROM bronze) WHERE rn = 1")

CURRENT_FLIGHT_STATUS_SQL = f"WITH {BRONZE_SQL},\n{CURRENT_SQL} SELECT * FROM current"


def flight_views_sql() -> str:
    """The shared CTE chain: bronze, current flights, airports, departures, arrivals."""
    from hubcast.plans.airports import AIRPORT_VIEWS_SQL
    return f"{BRONZE_SQL},\n{CURRENT_SQL},\n{AIRPORT_VIEWS_SQL},\n{DEPARTURES_SQL},\n{ARRIVALS_SQL}"


FLIGHT_VIEWS_SQL = flight_views_sql()

DEPARTURES_REFRESH_SQL = f"WITH {FLIGHT_VIEWS_SQL} SELECT * FROM departures"
ARRIVALS_REFRESH_SQL = f"WITH {FLIGHT_VIEWS_SQL} SELECT * FROM arrivals"


def _last_known(column: str, kind: str) -> str:
    value = {"string": f"NULLIF({column}, '')", "timestamp": sql_instant(column)}.get(kind, column)
    return (f"first({value} ORDER BY uploaded_timestamp DESC, record_id) "
            f"FILTER (WHERE {value} IS NOT NULL) AS {column}")


FLIGHT_CONSOLIDATION_SQL = (
    f"WITH {BRONZE_SQL} SELECT flight_iata, TRY_CAST(flight_date AS DATE) AS flight_date, "
    + ", ".join(_last_known(*c) for c in CONSOLIDATED.items())
    + ", MIN(uploaded_timestamp) AS first_seen, MAX(uploaded_timestamp) AS last_seen FROM bronze "
    "WHERE flight_iata IS NOT NULL AND TRY_CAST(flight_date AS DATE) IS NOT NULL GROUP BY ALL")
