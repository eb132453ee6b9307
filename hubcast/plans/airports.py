"""Airport dimension: file to raw, silver and gold, plus list diagnostics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from hubcast.functions.labels import correct_values
from hubcast.operators.firsts import asc, first_per_key
from hubcast.operators.quality import promote, write_gated
from hubcast.schemas import AIRPORT_COLUMNS, AIRPORT_FIELDS, AIRPORTS_CONTRACT
from hubcast.session import read_table
from hubcast.sources.airports import parse_report, read_airport_lines as parse_lines
from hubcast.sources.tables import ensure_layers, layer_names, write_snapshot

# Whole-value spelling fixes applied to the country field.
COUNTRY_FIXES = {"ENGALND": "ENGLAND"}


def airport_dimension(raw: DataFrame) -> DataFrame:
    """Sixteen parsed fields to the seven-column airport dimension (one row per line)."""
    return (raw.select(*AIRPORT_COLUMNS)
            .withColumn("country", correct_values("country", COUNTRY_FIXES)))


def airport_lookup(dimension: DataFrame) -> DataFrame:
    """One row per non-null iata code: the line with the smallest icao.

    Repeated codes would otherwise multiply the flights joined to them.
    """
    coded = dimension.where(F.col("iata").isNotNull())
    return first_per_key(coded, ["iata"], [asc("icao")])


def airport_lines(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "airport_lines")


def read_airport_lines(spark: SparkSession, root: str) -> DataFrame:
    """The airport list file as sixteen typed fields; bad fields become null."""
    return parse_lines(airport_lines(spark, root))


def airport_dimension_refresh(spark: SparkSession, root: str) -> DataFrame:
    """The seven-column airport dimension (silver rows) built from the list file."""
    return airport_dimension(read_airport_lines(spark, root))


def airport_lookup_table(spark: SparkSession, root: str) -> DataFrame:
    """The airport lookup, one row per code, from the list file."""
    return airport_lookup(airport_dimension_refresh(spark, root))


def airport_line_report(spark: SparkSession, root: str) -> DataFrame:
    """How many lines hold at least one unreadable or missing field."""
    return parse_report(airport_lines(spark, root))


def run_airport_refresh(spark: SparkSession, root: str, prefix: str = "airport_db",
                        fmt: str = "parquet") -> list:
    """Create the layers, write raw and silver, gate, and replace gold on success.

    Raises ``GateFailed`` (gold kept) when the silver rows break the contract.
    """
    ensure_layers(spark, prefix)
    names = layer_names(prefix)
    write_snapshot(read_airport_lines(spark, root), f"{names['raw']}.geocode_raw", fmt)
    raw = spark.table(f"{names['raw']}.geocode_raw")
    silver = f"{names['silver']}.geocode_silver"
    report = write_gated(airport_dimension(raw), AIRPORTS_CONTRACT, lambda rows: write_snapshot(rows, silver, fmt))
    return promote(spark.table(silver), report, f"{names['gold']}.geocode_gold", AIRPORTS_CONTRACT, fmt)


def airport_code_conflicts(spark: SparkSession, root: str) -> DataFrame:
    """Codes held by two or more lines, their icaos and the icao the joins keep."""
    parsed = read_airport_lines(spark, root).where(F.col("iata").isNotNull())
    return (parsed.groupBy("iata")
            .agg(F.count(F.lit(1)).alias("line_count"),
                 F.array_sort(F.collect_set("icao")).alias("icaos"))
            .where(F.col("line_count") >= 2)
            .withColumn("icao_used", F.get(F.col("icaos"), 0)))


def _degrees(deg, minutes, seconds, direction, negative: str):
    v = F.col(deg) + F.col(minutes) / 60.0 + F.col(seconds) / 3600.0
    return F.when(F.col(direction) == negative, -v).otherwise(v)


def airport_coordinate_check(spark: SparkSession, root: str) -> DataFrame:
    """Lines whose decimal coordinates are unreadable, all-zero, or contradict the degrees."""
    p = read_airport_lines(spark, root)
    ten = ["latitude_degrees", "latitude_minutes", "latitude_seconds", "latitude_direction",
           "longitude_degrees", "longitude_minutes", "longitude_seconds",
           "longitude_direction", "latitude_decimal_degrees", "longitude_decimal_degrees"]
    unreadable = F.greatest(*[F.col(c).isNull().cast("int") for c in ten]) > 0
    lat = _degrees("latitude_degrees", "latitude_minutes", "latitude_seconds",
                   "latitude_direction", "S")
    lon = _degrees("longitude_degrees", "longitude_minutes", "longitude_seconds",
                   "longitude_direction", "W")
    zero = (F.col("latitude_decimal_degrees") == 0) & (F.col("longitude_decimal_degrees") == 0)
    mismatch = ((F.abs(F.col("latitude_decimal_degrees") - lat) > 0.01)
                | (F.abs(F.col("longitude_decimal_degrees") - lon) > 0.01))
    issues = F.array_compact(F.array(
        F.when(F.coalesce(zero, F.lit(False)), F.lit("zero")),
        F.when(~unreadable & mismatch, F.lit("mismatch")),
        F.when(unreadable, F.lit("unreadable"))))
    return (p.select("line_no", "icao", "iata", F.explode(issues).alias("issue")))


# --- expected rows as DuckDB SQL, an independent statement used by the tests ---
# Independent statements of the expected rows, over the landed tables as views.

def _sql_field(i: int, name: str, dtype) -> str:
    raw = f"NULLIF(parts[{i + 1}], '')"
    if dtype.typeName() == "integer":
        return (f"CASE WHEN regexp_full_match({raw}, '[+-]?[0-9]+') "
                f"THEN TRY_CAST({raw} AS INTEGER) END AS {name}")
    if dtype.typeName() == "double":
        return (f"CASE WHEN regexp_full_match({raw}, '[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)') "
                f"THEN TRY_CAST({raw} AS DOUBLE) END AS {name}")
    return f"{raw} AS {name}"


AIRPORT_VIEWS_SQL = (
    "airport_parsed AS (SELECT line_no, "
    + ", ".join(_sql_field(i, n, t) for i, (n, t) in enumerate(AIRPORT_FIELDS))
    + " FROM (SELECT line_no, string_split(line, ':') AS parts FROM airport_lines)),\n"
    "airport_dim AS (SELECT icao, iata, airport, city, "
    "CASE WHEN country = 'ENGALND' THEN 'ENGLAND' ELSE country END AS country, "
    "latitude_decimal_degrees, longitude_decimal_degrees FROM airport_parsed),\n"
    "airport_lookup AS (SELECT * EXCLUDE (rn) FROM (SELECT *, ROW_NUMBER() OVER ("
    "PARTITION BY iata ORDER BY icao NULLS LAST, airport NULLS LAST, city NULLS LAST, "
    "country NULLS LAST, latitude_decimal_degrees NULLS LAST, "
    "longitude_decimal_degrees NULLS LAST) AS rn FROM airport_dim WHERE iata IS NOT NULL) "
    "WHERE rn = 1)"
)

READ_AIRPORT_LINES_SQL = f"WITH {AIRPORT_VIEWS_SQL} SELECT * FROM airport_parsed"

AIRPORT_DIMENSION_REFRESH_SQL = f"WITH {AIRPORT_VIEWS_SQL} SELECT * FROM airport_dim"

AIRPORT_CODE_CONFLICTS_SQL = f"""WITH {AIRPORT_VIEWS_SQL}
SELECT iata, COUNT(*) AS line_count,
       list_sort(list_distinct(list(icao) FILTER (WHERE icao IS NOT NULL))) AS icaos,
       MIN(icao) AS icao_used
FROM airport_parsed WHERE iata IS NOT NULL GROUP BY iata HAVING COUNT(*) >= 2"""

AIRPORT_COORDINATE_CHECK_SQL = f"""WITH {AIRPORT_VIEWS_SQL},
c AS (SELECT line_no, icao, iata, latitude_decimal_degrees AS la, longitude_decimal_degrees AS lo,
  (latitude_degrees IS NULL OR latitude_minutes IS NULL OR latitude_seconds IS NULL
   OR latitude_direction IS NULL OR longitude_degrees IS NULL OR longitude_minutes IS NULL
   OR longitude_seconds IS NULL OR longitude_direction IS NULL
   OR latitude_decimal_degrees IS NULL OR longitude_decimal_degrees IS NULL) AS unreadable,
  (CASE WHEN latitude_direction = 'S' THEN -1 ELSE 1 END)
    * (latitude_degrees + latitude_minutes / 60.0 + latitude_seconds / 3600.0) AS lat_deg,
  (CASE WHEN longitude_direction = 'W' THEN -1 ELSE 1 END)
    * (longitude_degrees + longitude_minutes / 60.0 + longitude_seconds / 3600.0) AS lon_deg
  FROM airport_parsed)
SELECT line_no, icao, iata, 'zero' AS issue FROM c WHERE la = 0 AND lo = 0
UNION ALL
SELECT line_no, icao, iata, 'mismatch' FROM c
  WHERE NOT unreadable AND (abs(la - lat_deg) > 0.01 OR abs(lo - lon_deg) > 0.01)
UNION ALL
SELECT line_no, icao, iata, 'unreadable' FROM c WHERE unreadable"""
