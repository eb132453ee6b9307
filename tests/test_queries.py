"""Each query against its SQL statement (DuckDB) on the small and the odd tables."""

import pytest

from hubcast.plans import (airports, boards, flight_stats, flights, hub, ingest, publishing,
                           punctuality, quality_reports, refresh_all, request_budget, weather)
from tests.conftest import assert_same, duck, tables_dir

CASES = [
    (flights.flight_bronze_load, flights.FLIGHT_BRONZE_LOAD_SQL),
    (flights.flight_history_compaction, flights.FLIGHT_HISTORY_COMPACTION_SQL),
    (flights.current_flight_status, flights.CURRENT_FLIGHT_STATUS_SQL),
    (flights.departures_refresh, flights.DEPARTURES_REFRESH_SQL),
    (flights.arrivals_refresh, flights.ARRIVALS_REFRESH_SQL),
    (airports.read_airport_lines, airports.READ_AIRPORT_LINES_SQL),
    (airports.airport_dimension_refresh, airports.AIRPORT_DIMENSION_REFRESH_SQL),
    (airports.airport_code_conflicts, airports.AIRPORT_CODE_CONFLICTS_SQL),
    (airports.airport_coordinate_check, airports.AIRPORT_COORDINATE_CHECK_SQL),
    (boards.departures_board, boards.DEPARTURES_BOARD_SQL),
    (boards.arrivals_board, boards.ARRIVALS_BOARD_SQL),
    (boards.delayed_flights, boards.DELAYED_FLIGHTS_SQL),
    (flight_stats.airline_daily_summary, flight_stats.AIRLINE_DAILY_SUMMARY_SQL),
    (flight_stats.airline_on_time_rate, flight_stats.AIRLINE_ON_TIME_RATE_SQL),
    (flight_stats.route_delay_stats, flight_stats.ROUTE_DELAY_STATS_SQL),
    (flight_stats.top_busiest_routes, flight_stats.TOP_BUSIEST_ROUTES_SQL),
    (flight_stats.top_delayed_routes, flight_stats.TOP_DELAYED_ROUTES_SQL),
    (flight_stats.delay_histogram, flight_stats.DELAY_HISTOGRAM_SQL),
    (flight_stats.departure_delay_by_hour, flight_stats.DEPARTURE_DELAY_BY_HOUR_SQL),
    (flight_stats.status_counts_daily, flight_stats.STATUS_COUNTS_DAILY_SQL),
    (flight_stats.arrival_delay_by_hour, flight_stats.ARRIVAL_DELAY_BY_HOUR_SQL),
    (flight_stats.international_share_daily, flight_stats.INTERNATIONAL_SHARE_DAILY_SQL),
    (flight_stats.arrivals_by_origin_country, flight_stats.ARRIVALS_BY_ORIGIN_COUNTRY_SQL),
    (flight_stats.hub_hourly_movements, flight_stats.HUB_HOURLY_MOVEMENTS_SQL),
    (flight_stats.baggage_belt_load, flight_stats.BAGGAGE_BELT_LOAD_SQL),
    (flight_stats.terminal_hourly_load, flight_stats.TERMINAL_HOURLY_LOAD_SQL),
    (flight_stats.gate_conflicts, flight_stats.GATE_CONFLICTS_SQL),
    (flight_stats.late_observation_report, flight_stats.LATE_OBSERVATION_REPORT_SQL),
    (flight_stats.live_positions_latest, flight_stats.LIVE_POSITIONS_LATEST_SQL),
    (flight_stats.codeshare_links, flight_stats.CODESHARE_LINKS_SQL),
    (flight_stats.status_timeline, flight_stats.STATUS_TIMELINE_SQL),
    (weather.hourly_forecast_refresh, weather.HOURLY_FORECAST_REFRESH_SQL),
    (weather.weekly_forecast_refresh, weather.WEEKLY_FORECAST_REFRESH_SQL),
    (weather.latest_hourly_forecast, weather.LATEST_HOURLY_FORECAST_SQL),
    (weather.daily_weather_summary, weather.DAILY_WEATHER_SUMMARY_SQL),
    (weather.weather_condition_hours, weather.WEATHER_CONDITION_HOURS_SQL),
    (weather.severe_weather_windows, weather.SEVERE_WEATHER_WINDOWS_SQL),
    (weather.forecast_revisions, weather.FORECAST_REVISIONS_SQL),
    (weather.forecast_fetch_gaps, weather.FORECAST_FETCH_GAPS_SQL),
    (weather.weather_report, weather.WEATHER_REPORT_SQL),
    (hub.departures_with_weather, hub.DEPARTURES_WITH_WEATHER_SQL),
    (hub.delay_by_weather_condition, hub.DELAY_BY_WEATHER_CONDITION_SQL),
    (hub.hub_daily_report, hub.HUB_DAILY_REPORT_SQL),
    (hub.weather_disruption_outlook, hub.WEATHER_DISRUPTION_OUTLOOK_SQL),
    (punctuality.connections_at_risk, punctuality.CONNECTIONS_AT_RISK_SQL),
    (punctuality.estimated_time_accuracy, punctuality.ESTIMATED_TIME_ACCURACY_SQL),
    (refresh_all.refresh_all_tables, refresh_all.REFRESH_ALL_TABLES_SQL),
    (quality_reports.quality_gate_report, quality_reports.QUALITY_GATE_REPORT_SQL),
    (quality_reports.gold_contract_violations, quality_reports.GOLD_CONTRACT_VIOLATIONS_SQL),
    (ingest.flight_response_ingest, ingest.FLIGHT_RESPONSE_INGEST_SQL),
    (ingest.weekly_forecast_ingest, ingest.WEEKLY_FORECAST_INGEST_SQL),
    (ingest.hourly_forecast_ingest, ingest.HOURLY_FORECAST_INGEST_SQL),
    (ingest.flight_type_drift_report, ingest.FLIGHT_TYPE_DRIFT_REPORT_SQL),
    (ingest.forecast_type_drift_report, ingest.FORECAST_TYPE_DRIFT_REPORT_SQL),
    (ingest.request_failure_report, ingest.REQUEST_FAILURE_REPORT_SQL),
    (ingest.forecast_link_lookup, ingest.FORECAST_LINK_LOOKUP_SQL),
    (flights.flight_consolidation, flights.FLIGHT_CONSOLIDATION_SQL),
    (weather.forecast_lead_accuracy, weather.FORECAST_LEAD_ACCURACY_SQL),
    (publishing.first_gate_failure, publishing.FIRST_GATE_FAILURE_SQL),
    (publishing.clean_gold_publish, publishing.CLEAN_GOLD_PUBLISH_SQL),
    (request_budget.flight_request_budget, request_budget.FLIGHT_REQUEST_BUDGET_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_query_matches_sql(spark, data_root, folder, query, sql):
    root = tables_dir(data_root, folder)
    assert_same(query(spark, root), duck(root), sql)
