"""Physical plans: lookups broadcast, pipelines stay JVM-side, filters reach the scan."""

from hubcast.operators.quality import check_types
from hubcast.plans import flights, ingest, weather
from hubcast.schemas import FLIGHT_RECORD
from tests.conftest import tables_dir

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas")


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_lookups_broadcast_and_pipelines_have_no_python(spark, data_root):
    root = tables_dir(data_root, "sf0.001")
    for df in (flights.departures_refresh(spark, root), flights.arrivals_refresh(spark, root)):
        p = plan(df)
        assert "BroadcastHashJoin" in p or "BroadcastExchange" in p
        assert not any(n in p for n in PYTHON_NODES)
    for df in (flights.flight_bronze_load(spark, root), ingest.flight_response_ingest(spark, root),
               ingest.weekly_forecast_ingest(spark, root),
               weather.hourly_forecast_refresh(spark, root),
               weather.weekly_forecast_refresh(spark, root)):
        assert not any(n in plan(df) for n in PYTHON_NODES)


def test_hub_filter_reaches_the_scan(spark, data_root):
    root = tables_dir(data_root, "sf0.001")
    p = plan(flights.departures_refresh(spark, root))
    assert "EqualTo(departure.iata,HBX)" in p


def test_landed_schema_matches_declared(spark, data_root):
    recs = spark.read.parquet(f"{tables_dir(data_root, 'sf0.001')}/flight_records.parquet")
    assert all(r["passed"] for r in check_types(recs, FLIGHT_RECORD).collect())
