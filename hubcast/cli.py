"""Command line: run one query or table job over a folder of landed tables.

    python -m hubcast departures_board /data/landed --show 20
    python -m hubcast route_delay_stats /data/landed --out /data/reports/routes
    python -m hubcast refresh_airports /data/landed --to airport_db
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession

from hubcast.plans import (airports, boards, flight_stats, flights, hub, hub_operations, ingest, models, publishing,
                           punctuality, quality_reports, refresh_all, request_budget, weather)
from hubcast.session import read_table
from hubcast.streaming import monitors, refresh, stateful, upserts

QUERIES = {
    "read_airport_lines": airports.read_airport_lines,
    "airport_dimension_refresh": airports.airport_dimension_refresh,
    "airport_code_conflicts": airports.airport_code_conflicts,
    "airport_coordinate_check": airports.airport_coordinate_check,
    "airport_line_report": airports.airport_line_report,
    "flight_bronze_load": flights.flight_bronze_load,
    "flight_history_compaction": flights.flight_history_compaction,
    "current_flight_status": flights.current_flight_status,
    "departures_refresh": flights.departures_refresh,
    "arrivals_refresh": flights.arrivals_refresh,
    "departures_board": boards.departures_board,
    "arrivals_board": boards.arrivals_board,
    "delayed_flights": boards.delayed_flights,
    "airline_daily_summary": flight_stats.airline_daily_summary,
    "airline_on_time_rate": flight_stats.airline_on_time_rate,
    "approx_delay_quantiles": flight_stats.approx_delay_quantiles,
    "approx_distinct_flights_daily": flight_stats.approx_distinct_flights_daily,
    "route_delay_stats": flight_stats.route_delay_stats,
    "top_busiest_routes": flight_stats.top_busiest_routes,
    "top_delayed_routes": flight_stats.top_delayed_routes,
    "delay_histogram": flight_stats.delay_histogram,
    "departure_delay_by_hour": flight_stats.departure_delay_by_hour,
    "arrival_delay_by_hour": flight_stats.arrival_delay_by_hour,
    "status_counts_daily": flight_stats.status_counts_daily,
    "international_share_daily": flight_stats.international_share_daily,
    "arrivals_by_origin_country": flight_stats.arrivals_by_origin_country,
    "hub_hourly_movements": flight_stats.hub_hourly_movements,
    "baggage_belt_load": flight_stats.baggage_belt_load,
    "terminal_hourly_load": flight_stats.terminal_hourly_load,
    "gate_conflicts": flight_stats.gate_conflicts,
    "late_observation_report": flight_stats.late_observation_report,
    "live_positions_latest": flight_stats.live_positions_latest,
    "codeshare_links": flight_stats.codeshare_links,
    "status_timeline": flight_stats.status_timeline,
    "aircraft_rotation_delay": flight_stats.aircraft_rotation_delay,
    "hourly_forecast_refresh": weather.hourly_forecast_refresh,
    "weekly_forecast_refresh": weather.weekly_forecast_refresh,
    "latest_hourly_forecast": weather.latest_hourly_forecast,
    "daily_weather_summary": weather.daily_weather_summary,
    "weather_condition_hours": weather.weather_condition_hours,
    "severe_weather_windows": weather.severe_weather_windows,
    "forecast_revisions": weather.forecast_revisions,
    "forecast_fetch_gaps": weather.forecast_fetch_gaps,
    "weather_report": weather.weather_report,
    "departures_with_weather": hub.departures_with_weather,
    "delay_by_weather_condition": hub.delay_by_weather_condition,
    "hub_daily_report": hub.hub_daily_report,
    "weather_disruption_outlook": hub.weather_disruption_outlook,
    "connections_at_risk": punctuality.connections_at_risk,
    "estimated_time_accuracy": punctuality.estimated_time_accuracy,
    "flight_response_ingest": ingest.flight_response_ingest,
    "weekly_forecast_ingest": ingest.weekly_forecast_ingest,
    "hourly_forecast_ingest": ingest.hourly_forecast_ingest,
    "flight_type_drift_report": ingest.flight_type_drift_report,
    "forecast_type_drift_report": ingest.forecast_type_drift_report,
    "forecast_link_lookup": ingest.forecast_link_lookup,
    "request_failure_report": ingest.request_failure_report,
    "quality_gate_report": quality_reports.quality_gate_report,
    "gold_contract_violations": quality_reports.gold_contract_violations,
    "gate_plan": hub_operations.gate_plan,
    "diversion_alternates": hub_operations.diversion_alternates,
    "first_gate_failure": publishing.first_gate_failure,
    "flight_consolidation": flights.flight_consolidation,
    "flight_request_budget": request_budget.flight_request_budget,
    "forecast_lead_accuracy": weather.forecast_lead_accuracy,
    "response_field_changes": ingest.response_field_changes,
    "delay_risk_model": models.delay_risk_model,
    "delay_minutes_model": models.delay_minutes_model,
    "departures_stream_upsert": upserts.departures_stream_upsert,
    "arrivals_stream_upsert": upserts.arrivals_stream_upsert,
    "stream_latest_forecast": upserts.stream_latest_forecast,
    "current_flights_stream": upserts.stream_current_flights,
    "stream_delayed_departures_windowed": monitors.stream_delayed_departures_windowed,
    "stream_airline_delay_sliding": monitors.stream_airline_delay_sliding,
    "stream_request_failures": monitors.stream_request_failures,
    "stream_flight_dedupe": monitors.stream_flight_dedupe,
    "stream_status_changes": monitors.stream_status_changes,
    "stream_status_changes_stateful": stateful.stream_status_changes_stateful,
    "stream_gate_changes": monitors.stream_gate_changes,
    "stream_gate_changes_stateful": stateful.stream_gate_changes_stateful,
    "flight_refresh_stream": refresh.flight_refresh_stream,
    "weather_refresh_stream": refresh.weather_refresh_stream,
}


#: Jobs that write tables: each takes the session, its source and the name it writes to.
JOBS = {
    "refresh_all": refresh_all.refresh_all_tables,
    "publish_complete_rows": publishing.clean_gold_publish,
    "refresh_airports": airports.run_airport_refresh,
    "refresh_forecasts": lambda spark, root, prefix: weather.run_forecast_refresh(
        spark, weather.forecast_periods(spark, root), prefix),
    "load_flights": flights.run_flight_bronze_load,
    "compact_flights": flights.run_history_compaction,
    "ingest_flights": lambda spark, root, table: ingest.run_flight_ingest(
        spark, read_table(spark, root, "flight_responses"), table, f"{table}_failures"),
    "ingest_weekly_forecasts": lambda spark, root, table: ingest.run_forecast_ingest(
        spark, read_table(spark, root, "forecast_responses"), "weekly", table),
    "ingest_hourly_forecasts": lambda spark, root, table: ingest.run_forecast_ingest(
        spark, read_table(spark, root, "forecast_responses"), "hourly", table),
}


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="hubcast", description=__doc__.splitlines()[0])
    parser.add_argument("query", choices=sorted(QUERIES | JOBS))
    parser.add_argument("root", help="folder holding the landed tables as <name>.parquet "
                                     "(compact_flights: the table to compact)")
    parser.add_argument("--to", help="table that a job writes, or prefix of the layers that it refreshes")
    parser.add_argument("--out", help="write the result here as Parquet (replacing it)")
    parser.add_argument("--show", type=int, default=20, help="rows to print when not writing")
    args = parser.parse_args(argv)
    if (args.query in JOBS) != bool(args.to):
        parser.error("--to goes with jobs, and jobs need it")
    spark = SparkSession.builder.appName(f"hubcast-{args.query}").getOrCreate()
    if args.query in JOBS:
        report = JOBS[args.query](spark, args.root, args.to)
        if isinstance(report, DataFrame):
            report.show(args.show, truncate=False)
        return
    df = QUERIES[args.query](spark, args.root)
    if args.out:
        df.write.mode("overwrite").parquet(args.out)
    else:
        df.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
