"""Data-quality gates: one report per data set, computed in a single pass.

A report row is (dataset, check, column_name, observed, passed). Column
presence is read from the schema (no scan). The row count and every null
count come from one aggregate, or are taken while the rows are written
(``write_gated``), so that a job never reads a table again to gate it.
``first_failure`` only says whether a stored table passes, and stops early.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, Observation, Row, functions as F
from pyspark.sql import types as T

from hubcast.schemas import Contract

REPORT_SCHEMA = T.StructType([
    T.StructField("dataset", T.StringType()),
    T.StructField("check", T.StringType()),
    T.StructField("column_name", T.StringType()),
    T.StructField("observed", T.LongType()),
    T.StructField("passed", T.BooleanType()),
])


class GateFailed(ValueError):
    """A data set broke its contract; gold was left as it was."""


def gate_report(df: DataFrame, contract: Contract) -> DataFrame:
    """The gate checks of ``contract`` over ``df`` as a report DataFrame.

    Stays a lazy plan: 'columns' rows are literals, 'min_rows' and 'not_null'
    rows unpivot one global aggregate.
    """
    present = set(df.columns)
    spark = df.sparkSession
    rows = [(contract.dataset, "columns", c, 1 if c in present else 0, c in present)
            for c in contract.required]
    col_rows = spark.createDataFrame(rows, REPORT_SCHEMA)
    checked = [c for c in contract.not_null if c in present]
    aggs = [F.count(F.lit(1)).alias("n")]
    aggs += [F.count_if(F.col(f"`{c}`").isNull()).alias(f"z{i}") for i, c in enumerate(checked)]
    stats = df.agg(*aggs)
    pairs = [F.struct(F.lit("min_rows").alias("check"), F.lit("*").alias("column_name"),
                      F.col("n").alias("observed"))]
    pairs += [F.struct(F.lit("not_null").alias("check"), F.lit(c).alias("column_name"),
                       F.col(f"z{i}").alias("observed")) for i, c in enumerate(checked)]
    counted = (stats.select(F.explode(F.array(*pairs)).alias("r"))
               .select(F.lit(contract.dataset).alias("dataset"), "r.check", "r.column_name",
                       F.col("r.observed").cast("bigint").alias("observed")))
    counted = counted.withColumn(
        "passed", F.when(F.col("check") == "min_rows", F.col("observed") >= contract.min_rows)
        .otherwise(F.col("observed") == 0))
    missing_nn = [c for c in contract.not_null if c not in present]
    out = col_rows.unionByName(counted)
    if missing_nn:
        out = out.unionByName(spark.createDataFrame(
            [(contract.dataset, "not_null", c, None, False) for c in missing_nn], REPORT_SCHEMA))
    return out


def write_gated(df: DataFrame, contract: Contract, write: Callable[[DataFrame], None]) -> list[Row]:
    """Let ``write`` store ``df`` and return its gate report, from counts taken on the way.

    ``write`` must run one action over the rows that it is given.
    """
    present = set(df.columns)
    checked = [c for c in contract.not_null if c in present]
    seen = Observation()
    write(df.observe(seen, F.count(F.lit(1)).alias("rows"),
                     *[F.count_if(F.col(f"`{c}`").isNull()).alias(f"null_{i}") for i, c in enumerate(checked)]))
    found = seen.get
    nulls = {c: found[f"null_{i}"] for i, c in enumerate(checked)}
    line = Row(*REPORT_SCHEMA.names)
    return ([line(contract.dataset, "columns", c, int(c in present), c in present) for c in contract.required]
            + [line(contract.dataset, "min_rows", "*", found["rows"], found["rows"] >= contract.min_rows)]
            + [line(contract.dataset, "not_null", c, nulls.get(c), nulls.get(c) == 0) for c in contract.not_null])


def first_failure(stored: DataFrame, contract: Contract) -> tuple[str | None, str | None]:
    """The first check that ``stored`` fails and its column, or two nulls if it passes.

    Each check reads no more rows than it needs: the row count stops at the
    least number of rows, a null check at the first null, and nothing after a
    failure is looked at. ``stored`` should be a table, from which a check
    reads one column; a plan would be computed again for every check.
    """
    for column in contract.required:
        if column not in stored.columns:
            return "columns", column
    if stored.limit(contract.min_rows).count() < contract.min_rows:
        return "min_rows", None
    for column in contract.not_null:
        if not stored.where(F.col(f"`{column}`").isNull()).isEmpty():
            return "not_null", column
    return None, None


def raise_on_failure(report_rows: list, dataset: str) -> None:
    """Raise ``GateFailed`` naming the first failing check, in gate order."""
    order = {"columns": 0, "min_rows": 1, "not_null": 2}
    bad = sorted((r for r in report_rows if not r["passed"]), key=lambda r: order[r["check"]])
    if bad:
        r = bad[0]
        if r["check"] == "columns":
            raise GateFailed(f"{dataset}: missing column {r['column_name']}")
        if r["check"] == "min_rows":
            raise GateFailed(f"{dataset}: there is no data (rows: {r['observed']})")
        raise GateFailed(f"{dataset}: a null in the {r['column_name']} column")


def promote(silver: DataFrame, report: list, gold_table: str, contract: Contract, fmt: str = "parquet") -> list:
    """Replace ``gold_table`` with ``silver`` if every check in its ``report`` passed.

    On failure raise ``GateFailed`` and leave the old gold table untouched.
    Returns the report rows.
    """
    from hubcast.sources.tables import write_snapshot
    raise_on_failure(report, contract.dataset)
    write_snapshot(silver, gold_table, fmt)
    return report


def check_types(df: DataFrame, declared) -> DataFrame:
    """Columns whose Spark type differs from ``declared`` (a StructType), as a report.

    Catches upstream type changes at the schema level; the JSON drift reports
    (``plans.ingest``) catch them per value inside stored responses.
    """
    actual = {f.name: f.dataType for f in df.schema.fields}
    rows = [("types", f.name, 0 if actual.get(f.name) == f.dataType else 1,
             actual.get(f.name) == f.dataType) for f in declared.fields if f.name in actual]
    schema = "check string, column_name string, observed bigint, passed boolean"
    return df.sparkSession.createDataFrame(rows, schema)
