"""The flight API's monthly request allowance: what is spent, and whether a refresh still fits."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from hubcast.session import read_table
from hubcast.sources.http import Transport, fetch_flight_pages

#: Requests that the API grants in a calendar month, and those of one full refresh.
ALLOWANCE = 100
REFRESH_REQUESTS = 21


class OverAllowance(RuntimeError):
    """A refresh would need more requests than the month has left; none was sent."""


def _month(column: str):
    return F.trunc(column, "month")


def request_budget(responses: DataFrame, allowance: int = ALLOWANCE,
                   refresh_requests: int = REFRESH_REQUESTS) -> DataFrame:
    """Per calendar month: requests, refusals, when the allowance ran out and how many refreshes are left.

    Only the first ``allowance`` requests of a month are put in order, and
    each task keeps no more than that of its own.
    """
    sent = responses.select(_month("fetched_at").alias("month"), "fetched_at", "http_status")
    place = F.row_number().over(Window.partitionBy("month").orderBy("fetched_at"))
    spent = (sent.select("month", "fetched_at", place.alias("place")).where(F.col("place") <= allowance)
             .where(F.col("place") == allowance).select("month", F.col("fetched_at").alias("spent_at")))
    left = F.greatest(F.lit(0), allowance - F.col("requests"))
    return (sent.groupBy("month").agg(F.count(F.lit(1)).alias("requests"),
                                      F.count_if(F.col("http_status") == 429).alias("refused"))
            .join(spent, "month", "left")
            .select("month", "requests", "refused",
                    F.greatest(F.lit(0), F.col("requests") - allowance).cast("bigint").alias("over_allowance"),
                    "spent_at", F.floor(left / refresh_requests).cast("int").alias("refreshes_left")))


def flight_request_budget(spark: SparkSession, root: str) -> DataFrame:
    """What each month has spent of the flight API's allowance, and how many refreshes it still covers."""
    return request_budget(read_table(spark, root, "flight_responses"))


def hold_back(responses: DataFrame, needed: int, at: dt.datetime | None = None, allowance: int = ALLOWANCE) -> None:
    """Raise ``OverAllowance`` if the month of ``at`` (now by default) does not cover ``needed`` more requests.

    ``responses`` are all stored responses; only those of that month are read.
    """
    first = (at or dt.datetime.now(dt.timezone.utc)).strftime("%Y-%m-01")
    start = F.lit(first).cast("timestamp")
    spent = responses.where((F.col("fetched_at") >= start)
                            & (F.col("fetched_at") < start + F.expr("interval 1 month"))).count()
    if spent + needed > allowance:
        raise OverAllowance(f"{needed} requests needed, but {spent} of {allowance} are spent since {first}")


def fetch_within_budget(spark: SparkSession, responses: DataFrame, airlines: list[str], hub: str, base_url: str,
                        transport: Transport, needed: int = REFRESH_REQUESTS, at: dt.datetime | None = None,
                        allowance: int = ALLOWANCE) -> DataFrame:
    """Fetch all flight pages, unless the month's unspent allowance does not cover the ``needed`` requests.

    ``responses`` are the stored responses so far. Raises ``OverAllowance``
    before anything is sent.
    """
    hold_back(responses, needed, at, allowance)
    return fetch_flight_pages(spark, airlines, hub, base_url, transport)


# --- expected rows as DuckDB SQL, an independent statement used by the tests ---

FLIGHT_REQUEST_BUDGET_SQL = """WITH r AS (SELECT http_status, CAST(fetched_at AT TIME ZONE 'UTC' AS TIMESTAMP) AS f
  FROM flight_responses), n AS (SELECT *, CAST(date_trunc('month', f) AS DATE) AS month,
  ROW_NUMBER() OVER (PARTITION BY date_trunc('month', f) ORDER BY f) AS place FROM r)
SELECT month, COUNT(*) AS requests, COUNT(*) FILTER (WHERE http_status = 429) AS refused,
  greatest(0, COUNT(*) - 100) AS over_allowance, MAX(f) FILTER (WHERE place = 100) AS spent_at,
  CAST(greatest(0, 100 - COUNT(*)) // 21 AS INTEGER) AS refreshes_left FROM n GROUP BY month"""
