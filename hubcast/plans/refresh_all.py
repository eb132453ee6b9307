"""The whole batch refresh: raw tables to checked gold for all five data sets."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from hubcast.operators.quality import write_gated
from hubcast.plans.airports import airport_dimension, airport_lookup, read_airport_lines
from hubcast.plans.flights import arrivals, departures, flight_bronze_load
from hubcast.plans.quality_reports import QUALITY_GATE_REPORT_SQL
from hubcast.plans.weather import forecast_periods, hourly_forecast, weekly_forecast
from hubcast.schemas import (AIRPORTS_CONTRACT, ARRIVALS_CONTRACT, DEPARTURES_CONTRACT,
                             HOURLY_CONTRACT, WEEKLY_CONTRACT, Contract)
from hubcast.sources.tables import ensure_layers, layer_names, write_snapshot

OUTCOME = ("dataset string, silver_rows bigint, null_columns array<string>, published boolean, "
           "gold_rows bigint")


def refresh_all_tables(spark: SparkSession, root: str, prefix: str | None = None,
                       fmt: str = "parquet") -> DataFrame:
    """Write the raw and silver tables, publish gold where the gate passes, and report each data set.

    Tables go to the ``<prefix>_raw``, ``_silver`` and ``_gold`` namespaces.
    Without a ``prefix`` it is a trial run: it gets new namespaces, which are
    dropped once the report is made. A data set that fails its gate keeps the
    gold it had, and the others go on.
    """
    trial = prefix is None
    prefix = prefix or f"refresh_{uuid.uuid4().hex[:12]}"
    ensure_layers(spark, prefix)
    names = layer_names(prefix)

    def stored(rows: DataFrame, layer: str, name: str) -> DataFrame:
        table = f"{names[layer]}.{name}_{layer}"
        write_snapshot(rows, table, fmt)
        return spark.table(table)

    outcome = []

    def refreshed(rows: DataFrame, name: str, contract: Contract) -> DataFrame:
        """Write silver, whose gate is counted on the way, then gold if it passes."""
        kept = []
        report = write_gated(rows, contract, lambda seen: kept.append(stored(seen, "silver", name)))
        passed, gold = all(r["passed"] for r in report), f"{names['gold']}.{name}_gold"
        if passed:
            write_snapshot(kept[0], gold, fmt)
        outcome.append((
            contract.dataset, next(r["observed"] for r in report if r["check"] == "min_rows"),
            sorted(r["column_name"] for r in report if r["check"] == "not_null" and r["observed"]), passed,
            spark.table(gold).count() if spark.catalog.tableExists(gold) else 0))
        return kept[0]

    lines = stored(read_airport_lines(spark, root), "raw", "geocode")
    flights = stored(flight_bronze_load(spark, root), "raw", "flights")
    periods = stored(forecast_periods(spark, root), "raw", "weather")
    codes = airport_lookup(refreshed(airport_dimension(lines), "geocode", AIRPORTS_CONTRACT))
    refreshed(departures(flights, codes), "departures", DEPARTURES_CONTRACT)
    refreshed(arrivals(flights, codes), "arrivals", ARRIVALS_CONTRACT)
    refreshed(hourly_forecast(periods), "weather_hourly", HOURLY_CONTRACT)
    refreshed(weekly_forecast(periods), "weather", WEEKLY_CONTRACT)
    if trial:
        for name in names.values():
            spark.sql(f"DROP DATABASE `{name}` CASCADE")
    return spark.createDataFrame(outcome, OUTCOME)


# Expected rows as DuckDB SQL, from the independent statement of the gate checks.
REFRESH_ALL_TABLES_SQL = f"""WITH report AS ({QUALITY_GATE_REPORT_SQL}),
s AS (SELECT dataset, MAX(observed) FILTER (WHERE "check" = 'min_rows') AS silver_rows,
    list_sort(coalesce(list(column_name) FILTER (WHERE "check" = 'not_null' AND observed > 0), []))
      AS null_columns, bool_and(passed) AS published FROM report GROUP BY dataset)
SELECT *, CASE WHEN published THEN silver_rows ELSE 0 END AS gold_rows FROM s"""
