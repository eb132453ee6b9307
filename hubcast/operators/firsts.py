"""First row per key under a total order, computed as a partial aggregate.

The chosen row is the minimum of one struct whose leading fields encode the
order. ``min`` is decomposable, so every map task reduces its share of a key
to a single row before the shuffle: a key holding a third of all rows costs
one row per task on the wire, not a third of the data in one reducer.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, functions as F
from pyspark.sql.types import (DateType, IntegralType, NumericType, TimestampNTZType,
                               TimestampType)


@dataclass(frozen=True)
class By:
    """One ordering term: a column, its direction and where nulls go."""

    column: str
    descending: bool = False
    nulls_last: bool = True


def asc(c: str, nulls_last: bool = True) -> By:
    return By(c, False, nulls_last)


def desc(c: str, nulls_last: bool = True) -> By:
    return By(c, True, nulls_last)


def _order_fields(df: DataFrame, order: list[By]) -> list[Column]:
    fields = []
    types = {f.name: f.dataType for f in df.schema.fields}
    for i, term in enumerate(order):
        c = F.col(f"`{term.column}`")
        dt = types[term.column]
        if term.descending:
            if isinstance(dt, (TimestampType, TimestampNTZType)):
                v = -F.unix_micros(c.cast("timestamp"))
            elif isinstance(dt, DateType):
                v = -F.unix_date(c)
            elif isinstance(dt, IntegralType):
                v = -c.cast("decimal(20,0)")
            elif isinstance(dt, NumericType):
                v = -c
            elif dt.typeName() == "boolean":
                v = ~c
            else:
                raise TypeError(f"descending order on {dt} is not supported")
        else:
            v = c
        flag = c.isNull() if term.nulls_last else c.isNotNull()
        fields += [flag.alias(f"_n{i}"), v.alias(f"_v{i}")]
    return fields


def first_per_key(df: DataFrame, keys: list[str], order: list[By],
                  extra: dict[str, Column] | None = None) -> DataFrame:
    """Keep, per key, the first row under ``order`` (with all its columns).

    ``extra`` adds aggregates over the whole key group (counts, bounds) in the
    same pass. Ties beyond ``order`` resolve on the remaining columns by name,
    ascending, nulls last, so the result never depends on input order or
    partitioning. Ascending columns are read back from their order fields;
    only descending ones travel twice (negated for ordering, raw as payload).
    """
    rest = [c for c in df.columns if c not in keys]
    ordered = {t.column for t in order}
    full_order = list(order) + [asc(c) for c in sorted(rest) if c not in ordered]
    payload = [t.column for t in full_order if t.descending]
    fields = _order_fields(df, full_order)
    if payload:
        fields.append(F.struct(*[F.col(f"`{c}`") for c in payload]).alias("_row"))
    aggs = [F.min(F.struct(*fields)).alias("_first")]
    for name, agg in (extra or {}).items():
        aggs.append(agg.alias(name))
    out = df.groupBy(*[F.col(f"`{k}`") for k in keys]).agg(*aggs)
    source = {}
    for i, t in enumerate(full_order):
        source[t.column] = (F.col(f"_first._row.`{t.column}`") if t.descending
                            else F.col(f"_first._v{i}"))
    cols = [F.col(f"`{c}`") if c in keys else source[c].alias(c) for c in df.columns]
    cols += [F.col(f"`{n}`") for n in (extra or {})]
    return out.select(*cols)


#: Rows that one task compares by all their columns, and the number of tasks up to which
#: Spark writes a shuffle straight to files instead of gathering it in memory.
ROWS_PER_TASK, MOST_TASKS = 200_000, 200


def dedupe_latest(df: DataFrame, keys: list[str], ts: str = "uploaded_timestamp") -> DataFrame:
    """One row per key: the newest ``ts``, then the other columns by name, nulls last."""
    return first_per_key(df, keys, [desc(ts)])


def compact_latest(df: DataFrame, key: str, ts: str = "uploaded_timestamp") -> DataFrame:
    """``dedupe_latest`` for long histories of wide rows.

    Rows are sorted by key before they are compared, so the rows of a task must
    fit its memory however large the files are: keys are shared out to as many
    tasks as the history needs. Of a key with very many rows only the newest go
    there, found beforehand from the key and time alone.
    """
    tasks = max(df.sparkSession.sparkContext.defaultParallelism, -(-df.count() // ROWS_PER_TASK))
    many = (df.groupBy(F.col(key).alias("key_")).agg(F.max(ts).alias("newest_"), F.count(F.lit(1)).alias("rows_"))
            .where(F.col("rows_") > ROWS_PER_TASK // 10))
    left = (df.join(F.broadcast(many), F.col(key).eqNullSafe(F.col("key_")), "left")
            .where(F.col("rows_").isNull() | F.col(ts).eqNullSafe(F.col("newest_"))).select(*df.columns))
    return dedupe_latest(left.repartition(min(tasks, MOST_TASKS), key), [key], ts)
