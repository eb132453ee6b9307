"""Lookups of codes in a dimension."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F


def lookup(facts: DataFrame, dim: DataFrame, fact_key: str, dim_key: str,
           columns: dict[str, str]) -> DataFrame:
    """Left equi-join on a case-sensitive code, adding ``dim`` columns renamed.

    An unmatched or null code keeps the fact row with null attributes. The
    dimension must hold one row per code (see ``airports.airport_lookup``) so
    that no fact row is multiplied. Spark broadcasts the dimension when its
    size in bytes is below ``spark.sql.autoBroadcastJoinThreshold``.
    """
    d = dim.select(F.col(dim_key).alias("_dim_key"),
                   *[F.col(src).alias(dst) for src, dst in columns.items()])
    return (facts.join(d, facts[fact_key] == d["_dim_key"], "left")
            .drop("_dim_key"))
