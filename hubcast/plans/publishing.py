"""Publishing gold row by row, and telling early whether a data set may be published whole."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, Observation, SparkSession, functions as F

from hubcast.operators.quality import first_failure
from hubcast.plans.quality_reports import SETS, SILVER_VIEWS_SQL, published_sets
from hubcast.session import fresh_folder
from hubcast.sources.tables import ensure_layers, layer_names, write_snapshot

OUTCOME = ("dataset string, silver_rows bigint, quarantined_rows bigint, duplicate_rows bigint, gold_rows bigint")


def first_gate_failure(spark: SparkSession, root: str) -> DataFrame:
    """The first check that keeps each data set from gold, or nulls if it may be published.

    The silver rows are stored once. A check then reads the one column that it
    is about, up to the first row that fails, and no later check is made.
    """
    folder, outcome = fresh_folder(spark, "gates"), []
    for rows, contract in published_sets(spark, root):
        stored = f"{folder}/{contract.dataset}"
        rows.write.parquet(stored)
        outcome.append((contract.dataset, *first_failure(spark.read.parquet(stored), contract)))
    return spark.createDataFrame(outcome, "dataset string, failed_check string, column_name string")


def publish_complete_rows(rows: DataFrame, not_null: list[str], gold: str, quarantine: str,
                          fmt: str = "parquet") -> tuple[int, int, int, int]:
    """Publish the complete ``rows`` to ``gold``, each once, and the others to ``quarantine``.

    A row with a null in a ``not_null`` column is quarantined with the names of
    these columns as ``offending_columns``. Returns how many rows there were,
    how many were quarantined, left out as copies and published.
    """
    spark, seen = rows.sparkSession, Observation()
    offending = F.array_compact(F.array(*[F.when(F.col(c).isNull(), F.lit(c)) for c in not_null]))
    judged = rows.withColumn("offending_columns", offending).observe(
        seen, F.count(F.lit(1)).alias("rows"), F.count_if(F.size("offending_columns") > 0).alias("bad"))
    stored = fresh_folder(spark, "judged")
    judged.write.parquet(stored)
    judged, found = spark.read.parquet(stored), seen.get
    write_snapshot(judged.where(F.size("offending_columns") > 0), quarantine, fmt)
    published = Observation()
    complete = judged.where(F.size("offending_columns") == 0).drop("offending_columns").distinct()
    write_snapshot(complete.observe(published, F.count(F.lit(1)).alias("rows")), gold, fmt)
    kept = published.get["rows"]
    return found["rows"], found["bad"], found["rows"] - found["bad"] - kept, kept


def clean_gold_publish(spark: SparkSession, root: str, prefix: str | None = None,
                       fmt: str = "parquet") -> DataFrame:
    """Publish the complete rows of all five data sets and quarantine the rest, so that one bad row holds nothing back.

    Writes ``<prefix>_gold.<data set>_gold`` and ``<prefix>_silver.<data set>_quarantine``.
    An old gold table stays until the new one is complete. Without a ``prefix``
    it is a trial run, whose tables are dropped once the report is made.
    """
    names = layer_names(prefix or f"clean_{uuid.uuid4().hex[:12]}")
    ensure_layers(spark, names["gold"].removesuffix("_gold"))
    outcome = [(contract.dataset, *publish_complete_rows(
        rows, contract.not_null, f"{names['gold']}.{contract.dataset}_gold",
        f"{names['silver']}.{contract.dataset}_quarantine", fmt)) for rows, contract in published_sets(spark, root)]
    if prefix is None:
        for name in names.values():
            spark.sql(f"DROP DATABASE `{name}` CASCADE")
    return spark.createDataFrame(outcome, OUTCOME)


# --- expected rows as DuckDB SQL, an independent statement used by the tests ---

def _first_failure_sql(view: str, contract) -> str:
    nulls = " ".join(f"WHEN bool_or({c} IS NULL) THEN '{c}'" for c in contract.not_null)
    return (f"SELECT '{contract.dataset}' AS dataset, CASE WHEN COUNT(*) < 2 THEN 'min_rows' "
            f"WHEN CASE {nulls} END IS NOT NULL THEN 'not_null' END AS failed_check, "
            f"CASE WHEN COUNT(*) >= 2 THEN CASE {nulls} END END AS column_name FROM {view}")


def _clean_sql(view: str, contract) -> str:
    bad = " OR ".join(f"{c} IS NULL" for c in contract.not_null)
    return (f"SELECT '{contract.dataset}' AS dataset, (SELECT COUNT(*) FROM {view}) AS silver_rows, "
            f"(SELECT COUNT(*) FROM {view} WHERE {bad}) AS quarantined_rows, "
            f"(SELECT COUNT(*) FROM {view} WHERE NOT ({bad})) - g AS duplicate_rows, g AS gold_rows "
            f"FROM (SELECT COUNT(*) AS g FROM (SELECT DISTINCT * FROM {view} WHERE NOT ({bad})))")


FIRST_GATE_FAILURE_SQL = f"WITH {SILVER_VIEWS_SQL}\n" + "\nUNION ALL ".join(_first_failure_sql(*s) for s in SETS)
CLEAN_GOLD_PUBLISH_SQL = f"WITH {SILVER_VIEWS_SQL}\n" + "\nUNION ALL ".join(_clean_sql(*s) for s in SETS)
