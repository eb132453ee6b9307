"""Reusable DataFrame operators: projections, first-per-key, joins, gates, upserts."""
