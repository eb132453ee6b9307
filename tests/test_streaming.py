"""Streams split into many batches, restarted and replayed, against their batch answers."""

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from hubcast.plans.flights import (arrivals_refresh, departures_refresh,
                                   DEPARTURES_REFRESH_SQL)
from hubcast.streaming import monitors, upserts
from tests.conftest import assert_same, duck, rows_of, tables_dir


def split_copy(spark, src_root: str, table: str, pieces: int, seed: int) -> str:
    """A landing folder holding ``table`` as ``pieces`` files in shuffled row order."""
    out = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    for other in ("airport_lines", "flight_records", "forecast_periods", "flight_responses"):
        if other != table:
            spark.read.parquet(f"{src_root}/{other}.parquet").write.parquet(
                f"{out}/{other}.parquet")
    df = spark.read.parquet(f"{src_root}/{table}.parquet")
    shuffled = df.withColumn("_r", F.rand(seed)).orderBy("_r").drop("_r")
    shuffled.repartition(pieces).write.parquet(f"{out}/{table}.parquet")
    return out


@pytest.fixture(scope="module")
def landing(spark, data_root):
    return split_copy(spark, tables_dir(data_root, "sf0.001"), "flight_records", 4, 7)


def test_departures_upsert_equals_refresh_over_batches(spark, landing):
    got = upserts.departures_stream_upsert(spark, landing, max_files_per_trigger=1)
    assert_same(got, duck(landing), DEPARTURES_REFRESH_SQL)


def test_arrivals_upsert_restart_resumes_without_loss(spark, data_root):
    src = tables_dir(data_root, "sf0.001")
    landing = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    spark.read.parquet(f"{src}/airport_lines.parquet").write.parquet(
        f"{landing}/airport_lines.parquet")
    recs = spark.read.parquet(f"{src}/flight_records.parquet")
    first, second = recs.randomSplit([0.5, 0.5], seed=3)
    first.write.parquet(f"{landing}/flight_records.parquet")
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    upserts.arrivals_stream_upsert(spark, landing, folder=folder)
    second.write.mode("append").parquet(f"{landing}/flight_records.parquet")
    resumed = upserts.arrivals_stream_upsert(spark, landing, folder=folder)
    expected = arrivals_refresh(spark, landing)
    assert rows_of(resumed.collect()) == rows_of(expected.select(*resumed.columns).collect())
    again = upserts.arrivals_stream_upsert(spark, landing, folder=folder)
    assert rows_of(again.collect()) == rows_of(resumed.collect())


def test_replayed_batch_changes_nothing(spark, data_root):
    root = tables_dir(data_root, "sf0.001")
    target = os.path.join(tempfile.mkdtemp(prefix="run-", dir="/tmp"), "t")
    from hubcast.plans.airports import airport_lookup_table
    job = upserts.FlightUpsert(spark, airport_lookup_table(spark, root), target, "departures")
    batch = spark.read.parquet(f"{root}/flight_records.parquet")
    job.handle(batch, 0)
    once = rows_of(job.result().collect())
    job.handle(batch, 0)
    job.handle(spark.createDataFrame([], batch.schema), 1)
    assert rows_of(job.result().collect()) == once
    assert rows_of(job.result().collect()) == rows_of(
        departures_refresh(spark, root).collect())


@pytest.mark.parametrize("name", [
    "stream_delayed_departures_windowed", "stream_airline_delay_sliding",
    "stream_flight_dedupe", "stream_status_changes", "stream_gate_changes"])
def test_monitor_over_batches_equals_sql(spark, landing, name):
    got = getattr(monitors, name)(spark, landing, max_files_per_trigger=1)
    assert_same(got, duck(landing), getattr(monitors, name.upper() + "_SQL"))


def test_monitor_restart_does_not_double_count(spark, landing):
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    first = monitors.stream_delayed_departures_windowed(spark, landing, folder=folder,
                                                        max_files_per_trigger=2)
    snapshot = rows_of(first.collect())
    again = monitors.stream_delayed_departures_windowed(spark, landing, folder=folder)
    assert rows_of(again.collect()) == snapshot


def test_latest_forecast_late_old_fetch_never_wins(spark, data_root):
    landing = split_copy(spark, tables_dir(data_root, "sf0.001"), "forecast_periods", 5, 11)
    got = upserts.stream_latest_forecast(spark, landing, max_files_per_trigger=1)
    assert_same(got, duck(landing), upserts.STREAM_LATEST_FORECAST_SQL)


def test_request_failures_over_batches(spark, data_root):
    landing = split_copy(spark, tables_dir(data_root, "sf0.001"), "flight_responses", 3, 5)
    got = monitors.stream_request_failures(spark, landing, max_files_per_trigger=1)
    assert_same(got, duck(landing), monitors.STREAM_REQUEST_FAILURES_SQL)


def test_current_flights_maintained_over_batches(spark, landing):
    from hubcast.plans.flights import CURRENT_FLIGHT_STATUS_SQL
    got = upserts.stream_current_flights(spark, landing, max_files_per_trigger=1)
    assert_same(got, duck(landing), CURRENT_FLIGHT_STATUS_SQL)


def test_replay_after_a_half_published_batch_publishes_its_complete_copy(spark, data_root, tmp_path, monkeypatch):
    """A merge that fails between two partitions leaves each old or new; the batch is not merged again."""
    from hubcast.plans.airports import airport_lookup_table
    from hubcast.streaming.merges import MergedTable
    root = tables_dir(data_root, "sf0.001")
    job = upserts.FlightUpsert(spark, airport_lookup_table(spark, root), str(tmp_path / "t"), "departures")
    recs = spark.read.parquet(f"{root}/flight_records.parquet")
    first, second = recs.randomSplit([0.5, 0.5], seed=5)
    job.handle(first, 0)
    before = {d: rows_of(r) for d, r in by_date(job.result())}
    publish, write = MergedTable._publish, MergedTable._write

    def fails_half_way(self, dates, written):
        publish(self, dates[:len(dates) // 2], written)
        raise RuntimeError("made to fail")

    monkeypatch.setattr(MergedTable, "_publish", fails_half_way)
    with pytest.raises(RuntimeError, match="made to fail"):
        job.handle(second, 1)
    half = {d: rows_of(r) for d, r in by_date(job.result())}
    monkeypatch.setattr(MergedTable, "_publish", publish)
    monkeypatch.setattr(MergedTable, "_write", lambda *args: pytest.fail("merged again"))
    job.handle(second, 1)
    job.handle(second, 1)
    after = {d: rows_of(r) for d, r in by_date(job.result())}
    assert all(half[d] in (before.get(d), after[d]) for d in half) and half not in (before, after)
    monkeypatch.setattr(MergedTable, "_write", write)
    assert sorted(x for r in after.values() for x in r) == rows_of(departures_refresh(spark, root).collect())


def by_date(table) -> list:
    rows = table.collect()
    return [(d, [r for r in rows if r.flight_date == d]) for d in {r.flight_date for r in rows}]


def test_merges_keep_few_copies(spark, tmp_path):
    """A date merged many times keeps the folders of its last merges only."""
    from hubcast.plans.flights import dedupe_departures
    from hubcast.streaming.merges import MergedTable
    table = MergedTable(spark, f"few_{tmp_path.name}".replace("-", "_"), str(tmp_path / "t"))
    for i in range(6):
        rows = spark.createDataFrame([(str(i % 4), f"2026-03-01 0{i}:00", i)], "uuid string, at string, n int").select(
            "uuid", F.to_timestamp("at").alias("uploaded_timestamp"), "n", F.lit("2026-03-01").cast("date").alias("flight_date"))
        table.merge(rows, dedupe_departures, i)
    assert sorted((r.uuid, r.n) for r in table.rows().collect()) == [("0", 4), ("1", 5), ("2", 2), ("3", 3)]
    assert len(list((tmp_path / "t").glob("batch=*/flight_date=*"))) == 3


def test_upsert_target_is_tagged_gold(spark, data_root):
    from hubcast.sources.tables import table_properties
    root = tables_dir(data_root, "sf0.001")
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    name = "dep_gold_" + os.path.basename(folder).replace("-", "_")
    job = upserts.stream_flight_upsert(spark, root, "departures", f"{folder}/target",
                                       f"{folder}/checkpoint", table=name)
    assert table_properties(spark, name)["quality"] == "gold"
    comment = [r for r in spark.sql(f"DESCRIBE TABLE EXTENDED {name}").collect()
               if r["col_name"] == "Comment"]
    assert comment and "departures" in comment[0]["data_type"].lower()
    assert spark.table(name).count() == job.result().count()


def test_stateful_status_changes_over_batches_and_restart(spark, data_root):
    from hubcast.streaming import stateful
    src = tables_dir(data_root, "sf0.001")
    land = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    recs = spark.read.parquet(f"{src}/flight_records.parquet")
    first, second = recs.randomSplit([0.5, 0.5], seed=11)
    first.repartition(3).write.parquet(f"{land}/flight_records.parquet")
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    stateful.stream_status_changes_stateful(spark, land, folder=folder, max_files_per_trigger=1)
    second.repartition(3).write.mode("append").parquet(f"{land}/flight_records.parquet")
    got = stateful.stream_status_changes_stateful(spark, land, folder=folder,
                                                  max_files_per_trigger=1)
    assert_same(got, duck(land), monitors.STREAM_STATUS_CHANGES_SQL)


def test_fold_handles_late_rows_and_null_status():
    import datetime as dt
    import pandas as pd
    from hubcast.streaming.stateful import fold_events_function

    class State:
        exists, get = False, None

        def update(self, value):
            self.exists, self.get = True, value

    fold, state = fold_events_function(), State()
    t = [pd.Timestamp(dt.datetime(2026, 3, 14, h)) for h in range(5)]
    first = pd.DataFrame({"uploaded_timestamp": [t[0], t[3]], "flight_status": ["a", "b"]})
    out = next(fold(("F1", "2026-03-14"), iter([first]), state))
    assert list(zip(out["old_status"], out["new_status"])) == [("a", "b")]
    late = pd.DataFrame({"uploaded_timestamp": [t[1], t[2], t[2]],
                         "flight_status": ["b", None, "a"]})
    out = next(fold(("F1", "2026-03-14"), iter([late]), state))
    got = list(zip(out["changed_at"], out["old_status"], out["new_status"]))
    assert got == [(t[1], "a", "b"), (t[2], "b", "a"), (t[2], "a", None), (t[3], None, "b")]


def test_stateful_gate_changes_over_batches(spark, landing):
    from hubcast.streaming import stateful
    got = stateful.stream_gate_changes_stateful(spark, landing, max_files_per_trigger=1)
    assert_same(got, duck(landing), monitors.STREAM_GATE_CHANGES_SQL)


def test_stateful_current_flights_over_batches(spark, landing):
    from hubcast.plans.flights import CURRENT_FLIGHT_STATUS_SQL
    from hubcast.streaming import stateful
    got = stateful.stream_current_flights_stateful(spark, landing, max_files_per_trigger=2)
    assert_same(got, duck(landing), CURRENT_FLIGHT_STATUS_SQL)


def test_flights_of_a_day_share_few_state_groups(spark, tmp_path):
    """400 made-up flights of one day cost a few calls, and later batches keep the other flights' events."""
    from pyspark.sql import functions as F
    from hubcast.streaming import stateful

    def land(ids, minute, status):
        (spark.range(*ids).select(
            F.struct(F.concat(F.lit("T"), "id").alias("iata")).alias("flight"), F.lit("2026-03-14").alias("flight_date"),
            F.lit(f"2026-03-14 12:{minute}:00").cast("timestamp").alias("fetched_at"),
            F.lit(status).alias("flight_status")).coalesce(1).write.mode("append")
         .parquet(f"{tmp_path}/flight_records.parquet"))

    folder = f"{tmp_path}/work"
    land((0, 400), 10, "scheduled")
    land((0, 400), 20, "active")
    assert stateful.stream_status_changes_stateful(spark, str(tmp_path), folder=folder).count() == 400
    state = spark.read.format("statestore").load(f"{folder}/checkpoint")
    assert 0 < state.count() <= stateful.SHARES
    land((0, 3), 30, "landed")
    got = stateful.stream_status_changes_stateful(spark, str(tmp_path), folder=folder)
    assert got.count() == 403 and got.where("new_status = 'landed'").count() == 3
