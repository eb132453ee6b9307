"""Keyed upsert of a batch into a table, as DataFrames."""

from __future__ import annotations

from pyspark.sql import DataFrame

from hubcast.operators.firsts import By, first_per_key


def upsert(target: DataFrame, source: DataFrame, keys: list[str], order: list[By]) -> DataFrame:
    """Merge ``source`` into ``target`` on ``keys``.

    The source is first reduced to one row per key under ``order``; a
    matched key then has its whole row replaced (nulls included), a new key
    is inserted, and nothing is deleted. Applying the same source twice gives
    the same table.
    """
    latest = first_per_key(source, keys, order).select(*target.columns)
    return target.join(latest.select(*keys), keys, "left_anti").unionByName(latest)
