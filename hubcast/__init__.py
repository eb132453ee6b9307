"""hubcast: flight and weather analytics for an airport hub, built on Spark.

The package ingests raw flight observations, weather forecasts and an airport
list, refines them through bronze, silver and gold tables with deterministic
keys, geographic enrichment and delay labels, holds back data that fails its
quality gate, keeps arrivals and departures current with Structured Streaming
upserts, and answers operational queries (boards, delays, weather, routes).

Every job is a DataFrame plan: Catalyst prunes columns and pushes filters into
the Parquet scans, and skewed keys are reduced map-side before any shuffle.
"""

__version__ = "0.1.0"
