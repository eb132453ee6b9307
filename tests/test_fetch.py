"""Fetch jobs with a fake transport: failures are rows, pages are followed."""

import datetime as dt
import json

import pandas as pd
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from hubcast.plans import request_budget


def fake_api(requests: pd.DataFrame) -> pd.DataFrame:
    """A made-up flight API for the test: 250 flights per airline, 100 per page.

    Airline 'ZZ' is rate limited; offsets past the total return an empty page.
    """
    status, body, error = [], [], []
    for url in requests["request_url"]:
        if "airline_iata=ZZ" in url:
            status.append(429)
            body.append('{"error": {"code": "rate_limit_reached"}}')
            error.append("HTTP 429")
            continue
        offset = int(url.split("offset=")[1])
        n = max(0, min(100, 250 - offset))
        data = [{"flight_date": "2026-03-14", "flight_status": "scheduled",
                 "flight": {"iata": f"AA{offset + i}"}} for i in range(n)]
        status.append(200)
        body.append(json.dumps({"pagination": {"limit": 100, "offset": offset, "count": n,
                                               "total": 250}, "data": data}))
        error.append(None)
    return pd.DataFrame({"fetched_at": [pd.Timestamp("2026-03-14 12:00")] * len(status),
                         "http_status": status, "body": body, "error": error})


def test_a_refresh_beyond_the_allowance_is_held_back(spark):
    """98 requests of March are spent: two more fit, three do not, and nothing is sent then."""
    sent = spark.createDataFrame([(f"2026-0{3 if i < 98 else 4}-01 00:00",) for i in range(150)], "t string").select(
        F.to_timestamp("t").alias("fetched_at"))
    march = dt.datetime(2026, 3, 31, 23)
    ask = (spark, sent, ["AA"], "HBX", "https://api.invalid/v1/flights")
    assert request_budget.fetch_within_budget(*ask, fake_api, 2, march).count() == 6
    with pytest.raises(request_budget.OverAllowance, match="98 of 100"):
        request_budget.fetch_within_budget(*ask, lambda requests: pytest.fail("sent"), 3, march)
