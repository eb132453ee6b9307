"""Quality views over the five published data sets."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, functions as F

from hubcast.operators.quality import gate_report
from hubcast.plans.airports import airport_dimension_refresh, airport_lookup_table
from hubcast.plans.flights import arrivals, departures, flight_bronze_load
from hubcast.plans.weather import hourly_forecast, weekly_forecast, forecast_periods
from hubcast.schemas import (AIRPORTS_CONTRACT, ARRIVALS_CONTRACT, DEPARTURES_CONTRACT,
                             HOURLY_CONTRACT, WEEKLY_CONTRACT, Contract)


def _flight_sets(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame]:
    b = flight_bronze_load(spark, root)
    airports = airport_lookup_table(spark, root)
    return (departures(b, airports), arrivals(b, airports))


def published_sets(spark: SparkSession, root: str) -> list[tuple[DataFrame, Contract]]:
    """The silver rows of the five published data sets, each with what its gate asks."""
    deps, arrs = _flight_sets(spark, root)
    periods = forecast_periods(spark, root)
    return [(airport_dimension_refresh(spark, root), AIRPORTS_CONTRACT), (deps, DEPARTURES_CONTRACT),
            (arrs, ARRIVALS_CONTRACT), (hourly_forecast(periods), HOURLY_CONTRACT),
            (weekly_forecast(periods), WEEKLY_CONTRACT)]


def quality_gate_report(spark: SparkSession, root: str) -> DataFrame:
    """Every gate check of the five published data sets, with observed values."""
    return reduce(DataFrame.unionByName, [gate_report(*s) for s in published_sets(spark, root)])


def contract_violations(rows: DataFrame, dataset: str, not_null: list[str]) -> DataFrame:
    """One row per row and required column that holds null."""
    hits = F.array_compact(F.array(*[F.when(F.col(c).isNull(), F.lit(c)) for c in not_null]))
    return rows.select(F.lit(dataset).alias("dataset"), "uuid",
                       F.explode(hits).alias("column_name"))


def gold_contract_violations(spark: SparkSession, root: str) -> DataFrame:
    """Departure and arrival rows that break their not-null contract, per column."""
    deps, arrs = _flight_sets(spark, root)
    return (contract_violations(deps, "departures", DEPARTURES_CONTRACT.not_null)
            .unionByName(contract_violations(arrs, "arrivals", ARRIVALS_CONTRACT.not_null)))


# --- expected rows as DuckDB SQL, an independent statement used by the tests ---

def _gate_sql(view: str, contract) -> list[str]:
    parts = [f"SELECT '{contract.dataset}' AS dataset, 'columns' AS \"check\", "
             f"'{c}' AS column_name, 1 AS observed, TRUE AS passed" for c in contract.required]
    parts.append(f"SELECT '{contract.dataset}', 'min_rows', '*', COUNT(*), COUNT(*) >= "
                 f"{contract.min_rows} FROM {view}")
    parts += [f"SELECT '{contract.dataset}', 'not_null', '{c}', "
              f"COUNT(*) FILTER (WHERE {c} IS NULL), COUNT(*) FILTER (WHERE {c} IS NULL) = 0 "
              f"FROM {view}" for c in contract.not_null]
    return parts


def _silver_views() -> str:
    from hubcast.plans.flights import FLIGHT_VIEWS_SQL
    from hubcast.plans.weather import HOURLY_FORECAST_REFRESH_SQL, WEEKLY_FORECAST_REFRESH_SQL
    return (f"{FLIGHT_VIEWS_SQL},\nhourly AS ({HOURLY_FORECAST_REFRESH_SQL}),\n"
            f"weekly AS ({WEEKLY_FORECAST_REFRESH_SQL})")


SILVER_VIEWS_SQL = _silver_views()
#: The view of each published data set and what its gate asks.
SETS = [("airport_dim", AIRPORTS_CONTRACT), ("departures", DEPARTURES_CONTRACT), ("arrivals", ARRIVALS_CONTRACT),
        ("hourly", HOURLY_CONTRACT), ("weekly", WEEKLY_CONTRACT)]


def _violations_sql() -> str:
    from hubcast.plans.flights import FLIGHT_VIEWS_SQL
    parts = [f"SELECT 'departures' AS dataset, uuid, '{c}' AS column_name FROM departures "
             f"WHERE {c} IS NULL" for c in DEPARTURES_CONTRACT.not_null]
    parts += [f"SELECT 'arrivals', uuid, '{c}' FROM arrivals WHERE {c} IS NULL"
              for c in ARRIVALS_CONTRACT.not_null]
    return f"WITH {FLIGHT_VIEWS_SQL}\n" + "\nUNION ALL ".join(parts)


QUALITY_GATE_REPORT_SQL = f"WITH {SILVER_VIEWS_SQL}\n" + "\nUNION ALL ".join(
    part for view, contract in SETS for part in _gate_sql(view, contract))
GOLD_CONTRACT_VIOLATIONS_SQL = _violations_sql()
