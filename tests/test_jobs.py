"""Writers and gates: a failed gate raises and leaves gold as it was."""

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from hubcast.cli import main
from hubcast.operators.quality import GateFailed, first_failure, gate_report, write_gated
from hubcast.plans import airports, ingest, weather
from hubcast.schemas import Contract
from hubcast.sources import tables
from hubcast.sources.tables import ensure_layers, table_properties, tag_table, write_snapshot
from tests.conftest import tables_dir

# Made-up airport lines for the test: one clean line per code.
CLEAN_LINES = [
    (1, "KHBX:HBX:HUBBARD COUNTY:HUBBARD:USA:032:52:12:N:097:02:00:W:00985:32.870:-97.050"),
    (2, "EFAR:FAR:FAR FIELD:FARTON:ENGALND:051:30:00:N:000:30:00:W:00025:51.5:-0.5"),
]


@pytest.fixture()
def landing(spark):
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    spark.createDataFrame(CLEAN_LINES, "line_no bigint, line string").write.parquet(
        f"{root}/airport_lines.parquet")
    return root


def test_airport_refresh_publishes_clean_lines(spark, landing):
    prefix = "t" + os.path.basename(landing).replace("-", "_")
    report = airports.run_airport_refresh(spark, landing, prefix)
    assert all(r["passed"] for r in report)
    gold = spark.table(f"{prefix}_gold.geocode_gold")
    assert sorted(r["country"] for r in gold.collect()) == ["ENGLAND", "USA"]
    assert {f"{prefix}_raw", f"{prefix}_silver", f"{prefix}_gold"} <= set(
        ensure_layers(spark, prefix))


def test_failed_airport_gate_keeps_old_gold(spark, landing, data_root):
    prefix = "t" + os.path.basename(landing).replace("-", "_")
    airports.run_airport_refresh(spark, landing, prefix)
    before = sorted(map(tuple, spark.table(f"{prefix}_gold.geocode_gold").collect()))
    dirty = tables_dir(data_root, "sf0.001")
    with pytest.raises(GateFailed):
        airports.run_airport_refresh(spark, dirty, prefix)
    assert sorted(map(tuple, spark.table(f"{prefix}_gold.geocode_gold").collect())) == before


def test_single_row_fails_min_rows(spark):
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    spark.createDataFrame(CLEAN_LINES[:1], "line_no bigint, line string").write.parquet(
        f"{root}/airport_lines.parquet")
    with pytest.raises(GateFailed, match="no data"):
        airports.run_airport_refresh(spark, root, "t" + os.path.basename(root).replace("-", "_"))


def test_forecast_refresh_gates_each_kind(spark, data_root):
    periods = spark.read.parquet(f"{tables_dir(data_root, 'sf0.001')}/forecast_periods.parquet")
    clean = periods.dropna()
    prefix = "w" + os.path.basename(tempfile.mkdtemp(prefix="run-", dir="/tmp")).replace("-", "_")
    reports = weather.run_forecast_refresh(spark, clean, prefix)
    assert set(reports) == {"weekly_forecast", "hourly_forecast"}
    assert spark.table(f"{prefix}_gold.weather_hourly_gold").count() == clean.where(
        "kind = 'hourly'").count()
    with pytest.raises(GateFailed):
        weather.run_forecast_refresh(spark, periods, prefix)


def test_forecast_ingest_raises_before_writing_on_failed_request(spark, data_root):
    responses = spark.read.parquet(
        f"{tables_dir(data_root, 'sf0.01')}/forecast_responses.parquet")
    table = "fi_" + os.path.basename(tempfile.mkdtemp(prefix="run-", dir="/tmp")).replace("-", "_")
    failing = responses.withColumn("http_status", F.lit(503))
    with pytest.raises(GateFailed, match="weekly forecast requests failed"):
        ingest.run_forecast_ingest(spark, failing, "weekly", table)
    assert not spark.catalog.tableExists(table)
    ok = responses.where("http_status = 200 AND kind = 'weekly'")
    rows = ingest.run_forecast_ingest(spark, ok, "weekly", table)
    assert spark.table(table).count() == rows.count()


def test_flight_ingest_reports_failures_and_writes(spark, data_root):
    responses = spark.read.parquet(f"{tables_dir(data_root, 'sf0.01')}/flight_responses.parquet")
    table = "fl_" + os.path.basename(tempfile.mkdtemp(prefix="run-", dir="/tmp")).replace("-", "_")
    out = ingest.run_flight_ingest(spark, responses, table)
    assert out["failures"] and out["mistyped_records"] > 0
    assert spark.table(table).count() == ingest.flight_rows(responses).count()


def test_tags_survive_until_next_overwrite(spark):
    name = "tag_" + os.path.basename(tempfile.mkdtemp(prefix="run-", dir="/tmp")).replace("-", "_")
    write_snapshot(spark.range(3), name)
    tag_table(spark, name, "departures, upserted", {"quality": "gold"})
    assert table_properties(spark, name)["quality"] == "gold"


def test_a_failed_write_keeps_the_old_rows(spark):
    name = "kept_" + os.path.basename(tempfile.mkdtemp(prefix="run-", dir="/tmp")).replace("-", "_")
    write_snapshot(spark.range(3), name)
    broken = spark.range(9).select(F.when(F.col("id") < 8, F.col("id")).otherwise(
        F.raise_error(F.lit("made to fail")).cast("bigint")).alias("id"))
    with pytest.raises(Exception, match="made to fail"):
        write_snapshot(broken, name)
    assert spark.table(name).count() == 3
    write_snapshot(spark.table(name).where("id > 0"), name)
    assert sorted(r.id for r in spark.table(name).collect()) == [1, 2]


def test_a_write_that_fails_before_publishing_keeps_the_old_rows(spark, monkeypatch, tmp_path):
    """The copy is complete but not published: old rows stay readable, and the batch is not written again."""
    name = "hourly_" + tmp_path.name.replace("-", "_")
    write_snapshot(spark.range(3), name, batch=1)
    with monkeypatch.context() as broken:
        broken.setattr(tables, "point_to", lambda *args: pytest.fail("made to fail"))
        with pytest.raises(pytest.fail.Exception):
            write_snapshot(spark.range(5), name, batch=2)
    assert spark.table(name).count() == 3
    for _ in range(2):
        write_snapshot(spark.range(99), name, batch=2)
        assert spark.table(name).count() == 5
    assert [v.batch for v in tables.versions(spark, name)] == [1, 2]


def test_the_last_copies_of_a_table_stay(spark, tmp_path):
    name = "copies_" + tmp_path.name.replace("-", "_")
    for rows in range(1, 7):
        write_snapshot(spark.range(rows), name, keep=2)
    kept = tables.versions(spark, name)
    assert [spark.read.parquet(v.folder).count() for v in kept] == [4, 5, 6]
    folder = kept[0].folder.removeprefix("file:")
    assert len([f for f in os.listdir(os.path.dirname(folder)) if f.startswith(name)]) == 4  # the first is not removed
    tables.restore(spark, name, 2)
    assert spark.table(name).count() == 4
    with pytest.raises(ValueError, match="keeps no copy"):
        tables.restore(spark, name)


def test_a_gate_is_counted_while_rows_are_written(spark):
    """The rows can be read only once, and the report equals that of a separate count."""
    contract = Contract("t", ["a", "b", "gone"], ["a", "b", "gone"])
    rows = spark.createDataFrame([(1, None), (2, "x"), (None, None)], "a int, b string")
    reads, kept = spark.sparkContext.accumulator(0), []

    def counted(batches):
        for batch in batches:
            reads.add(batch.num_rows)
            yield batch

    report = write_gated(rows.mapInArrow(counted, rows.schema), contract, lambda r: kept.extend(r.collect()))
    assert len(kept) == 3 and reads.value == 3
    assert sorted(map(tuple, report), key=repr) == sorted(map(tuple, gate_report(rows, contract).collect()), key=repr)


def test_the_first_failure_ends_a_gate(spark, tmp_path):
    rows = spark.createDataFrame([(1, None, 1), (2, "x", None)], "a int, b string, c int")
    failures = [(["z"], ["a"], 2, ("columns", "z")), (["a"], ["b"], 3, ("min_rows", None)),
                (["a"], ["a", "b", "c"], 2, ("not_null", "b")), (["a"], ["a"], 2, (None, None))]
    for required, not_null, least, expected in failures:
        assert first_failure(rows, Contract("t", required, not_null, least)) == expected


def test_jobs_from_the_command_line(spark, data_root):
    table = "cli_" + os.path.basename(tempfile.mkdtemp(prefix="run-", dir="/tmp")).replace("-", "_")
    main(["load_flights", tables_dir(data_root, "sf0.001"), "--to", table])
    keys = spark.table(table).select("uuid").distinct().count()
    main(["compact_flights", table, "--to", table])
    assert spark.table(table).count() == keys


def test_bronze_load_and_compaction_are_replayable(spark, data_root):
    from hubcast.plans import flights
    root = tables_dir(data_root, "sf0.001")
    tag = os.path.basename(tempfile.mkdtemp(prefix="run-", dir="/tmp")).replace("-", "_")
    flights.run_flight_bronze_load(spark, root, f"bronze_{tag}")
    flights.run_flight_bronze_load(spark, root, f"bronze_{tag}")
    assert spark.table(f"bronze_{tag}").count() == spark.read.parquet(
        f"{root}/flight_records.parquet").count()
    flights.run_history_compaction(spark, f"bronze_{tag}", f"compact_{tag}")
    flights.run_history_compaction(spark, f"compact_{tag}", f"compact2_{tag}")
    once = sorted(map(repr, spark.table(f"compact_{tag}").collect()))
    assert once == sorted(map(repr, spark.table(f"compact2_{tag}").collect()))
    assert len(once) == spark.table(f"bronze_{tag}").select("uuid").distinct().count()


def test_refreshing_all_tables_again_reports_the_same(spark, data_root):
    from hubcast.plans.refresh_all import refresh_all_tables
    root = os.path.join(data_root, "sf0.001")
    first = refresh_all_tables(spark, root, "refreshed_twice").collect()
    assert len(first) == 5 and refresh_all_tables(spark, root, "refreshed_twice").collect() == first
