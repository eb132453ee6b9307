"""Streams over made-up landed files when their checkpoint is replaced or nothing fits."""

import shutil

from pyspark.sql import functions as F

from hubcast.plans.flights import departures_refresh
from hubcast.streaming import monitors, upserts
from tests.conftest import rows_of, tables_dir


def landed(spark, data_root, folder, records, part):
    for name in ("airport_lines",):
        if part == 0:
            shutil.copy(f"{tables_dir(data_root, 'sf0.001')}/{name}.parquet", f"{folder}/{name}.parquet")
    records.coalesce(1).write.mode("append").parquet(f"{folder}/flight_records.parquet")


def test_new_checkpoint_on_an_existing_target(spark, data_root, tmp_path):
    records = spark.read.parquet(f"{tables_dir(data_root, 'sf0.001')}/flight_records.parquet")
    target = str(tmp_path / "target")
    for part in (0, 1):
        landed(spark, data_root, tmp_path, records.where(F.col("record_id") % 2 == part), part)
        job = upserts.stream_flight_upsert(spark, str(tmp_path), "departures", target, str(tmp_path / f"checkpoint{part}"))
    expected = departures_refresh(spark, str(tmp_path))
    found = job.result().select(*expected.columns)
    drop = [c for c in expected.columns if c != "uploaded_timestamp"]
    assert rows_of(found.select(*drop).collect()) == rows_of(expected.select(*drop).collect())


def test_no_hub_flights_give_no_rows(spark, data_root, tmp_path):
    records = spark.read.parquet(f"{tables_dir(data_root, 'sf0.001')}/flight_records.parquet")
    landed(spark, data_root, tmp_path, records.limit(3).withColumn("departure", F.lit(None).cast(
        records.schema["departure"].dataType)), 0)
    assert upserts.departures_stream_upsert(spark, str(tmp_path), str(tmp_path / "stream")).count() == 0


def test_status_change_of_a_flight_with_empty_date(spark, data_root, tmp_path):
    records = spark.read.parquet(f"{tables_dir(data_root, 'sf0.001')}/flight_records.parquet")
    one = records.where("flight.iata is not null").limit(1)
    for part, status in enumerate(("scheduled", "active")):
        landed(spark, data_root, tmp_path, one.withColumns({
            "record_id": F.lit(part).cast("bigint"), "flight_date": F.lit(""), "flight_status": F.lit(status),
            "fetched_at": F.lit(f"2026-03-02 0{part}:00:00").cast("timestamp")}), part)
    events = monitors.stream_status_changes(spark, str(tmp_path), str(tmp_path / "stream"), 1).collect()
    assert [(e.flight_date, e.old_status, e.new_status) for e in events] == [("", "scheduled", "active")]
