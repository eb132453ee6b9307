"""Projection operators over whole schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F
from pyspark.sql.types import StructType


def flatten_structs(df: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Lift each ``parent.child`` leaf to a ``parent_child`` column, in schema order.

    Scalars stay as they are; a null struct gives null leaves. The result is a
    single projection, so nested-schema pruning still reaches the scan.
    """
    cols = []
    for field in df.schema.fields:
        if keep is not None and field.name not in keep:
            continue
        if isinstance(field.dataType, StructType):
            for child in field.dataType.fields:
                cols.append(F.col(f"`{field.name}`.`{child.name}`")
                            .alias(f"{field.name}_{child.name}"))
        else:
            cols.append(F.col(f"`{field.name}`"))
    return df.select(*cols)


def alphabetize_columns(df: DataFrame) -> DataFrame:
    """Order columns by name; rows are not sorted."""
    return df.select(*sorted(df.columns))
