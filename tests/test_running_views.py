"""Partial results, landing folders and refreshes that fail half way."""

import os

import pytest
from pyspark.sql import functions as F

from hubcast.plans.quality_reports import DEPARTURES_CONTRACT
from hubcast.streaming import monitors, partials, refresh
from hubcast.streaming.common import run_to_end, stream_table
from tests.conftest import assert_same, duck, tables_dir


def test_live_results_cover_every_batch_once():
    for number in range(700):
        covered = [n for last in partials.live(number) for n in range(last - partials.span(last) + 1, last + 1)]
        assert sorted(covered) == list(range(1, number + 1))
        assert len(partials.live(number)) <= 3 * 8


def seen(spark, rows):
    return spark.createDataFrame(rows, "id int, day string")


def counting(spark, folder):
    return partials.RunningView(
        spark, str(folder), lambda r: r.groupBy("day").agg(F.count("*").alias("n")),
        lambda p: p.groupBy("day").agg(F.sum("n").alias("n")), lambda p: p, "day", "id")


def test_a_batch_reads_no_rows_of_earlier_ones(spark, tmp_path):
    """The first batch's stored results are made unreadable; only its ids are needed for the second."""
    view = counting(spark, tmp_path / "v")
    view.handle(seen(spark, [(1, "a"), (2, "a"), (2, "a")]), 0)
    stored = list((tmp_path / "v").glob("stream=0/partials/upto=1/day=a/*.parquet"))
    kept = [f.read_bytes() for f in stored]
    for f in stored:
        f.write_bytes(b"deliberately broken")
    view.handle(seen(spark, [(2, "a"), (3, "a"), (4, "b")]), 1)
    for f, content in zip(stored, kept):
        f.write_bytes(content)
        f.with_name(f".{f.name}.crc").unlink(missing_ok=True)
    log, _ = view.log(0)
    total = log.rows(2, log._stored([1, 2], seen(spark, []).groupBy("day").count().toDF("day", "n").schema).schema)
    assert {r.day: r.n for r in total.groupBy("day").agg(F.sum("n").alias("n")).collect()} == {"a": 3, "b": 1}


def test_many_batches_leave_few_files_and_repeats_change_nothing(spark, tmp_path):
    """Twenty batches of one day, two of them sent again; the day stays in few folders."""
    view = counting(spark, tmp_path / "v")
    for batch in range(20):
        for _ in range(2 if batch in (7, 15) else 1):
            view.handle(seen(spark, [(batch, "a"), (batch - 1, "a")]), batch)
    log, _ = view.log(0)
    schema = seen(spark, []).groupBy("day").count().toDF("day", "n").schema
    assert log.rows(20, schema).agg(F.sum("n")).first()[0] == 21
    assert len(log.rows(20, schema).inputFiles()) == len(partials.live(20)) == 6
    assert len(list((tmp_path / "v").glob("stream=0/partials/upto=*"))) <= 9


def test_files_beside_a_table_are_not_read(spark, data_root, tmp_path):
    records = spark.read.parquet(f"{tables_dir(data_root, 'sf0.001')}/flight_responses.parquet")
    records.write.parquet(str(tmp_path / "flight_responses.parquet"))
    records.write.parquet(str(tmp_path / "flight_responses.parquet.bak"))
    found = monitors.stream_request_failures(spark, str(tmp_path))
    assert_same(found, duck(str(tmp_path)), monitors.STREAM_REQUEST_FAILURES_SQL)


def test_processed_files_are_archived(spark, tmp_path):
    for part in range(3):
        spark.range(part, part + 1).coalesce(1).write.mode("append").parquet(str(tmp_path / "landed.parquet"))
    found = []
    stream = stream_table(spark, str(tmp_path), "landed", 1, archive=str(tmp_path / "old"))
    run_to_end(stream, lambda batch, _: found.extend(r.id for r in batch.collect()), str(tmp_path / "checkpoint"))
    assert sorted(found) == [0, 1, 2]
    archived = [f for _, _, files in os.walk(tmp_path / "old") for f in files if f.endswith(".parquet")]
    assert 1 <= len(archived) <= 3


def test_unreadable_dates_share_few_folders(spark):
    texts = spark.range(500).select(F.concat(F.lit("no date "), "id").alias("d")).union(
        spark.createDataFrame([("2026-03-14",), ("",)], "d string"))
    folders = {r[0] for r in texts.select(monitors.date_folder("d")).distinct().collect()}
    assert "2026-03-14" in folders and len(folders) <= 1 + monitors.UNDATED


def test_gold_survives_a_refresh_that_fails(spark, tmp_path, monkeypatch):
    """Gold is complete but not published when the refresh fails; repeated, it is published once."""
    from hubcast.sources import tables
    contract = type(DEPARTURES_CONTRACT)("departures", ["n"], ["n"])
    job = refresh.Refresh(spark, str(tmp_path))

    def numbers(n):
        return spark.range(n).withColumn("n", F.lit(n))

    job.gate_and_promote(numbers(3), "departures", contract, 1)
    with monkeypatch.context() as broken:
        broken.setattr(tables, "point_to", lambda *args: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            job.gate_and_promote(numbers(5), "departures", contract, 2)
    gold = job.gold("departures")
    assert spark.table(gold).count() == 3
    for _ in range(2):
        assert job.gate_and_promote(numbers(5), "departures", contract, 2) == (5, True, None)
    assert spark.table(gold).count() == 5 and [v.batch for v in tables.versions(spark, gold)] == [1, 2]
    assert job.gate_and_promote(numbers(1), "departures", contract, 3) == (1, False, "min_rows:*")
    assert spark.table(gold).count() == 5
