import math
import random

from hypothesis import given, settings, strategies as st
from pyspark.sql import functions as F

from hubcast.operators.firsts import asc, desc, first_per_key
from hubcast.operators.ordering import number_rows, top_k
from hubcast.operators.quality import GateFailed, gate_report, raise_on_failure
from hubcast.schemas import Contract

ROWS = st.lists(st.tuples(st.sampled_from(["a", "b", "c", None]),
                          st.one_of(st.none(), st.integers(-5, 5)),
                          st.one_of(st.none(), st.sampled_from(["x", "y", "z"]))),
                min_size=1, max_size=40)


def brute_first(rows):
    """Per key: newest t (nulls last), then v ascending with nulls last."""
    out = {}
    for k, t, v in rows:
        rank = (t is None, -(t or 0), v is None, v or "")
        if k not in out or rank < out[k][0]:
            out[k] = (rank, (k, t, v))
    return sorted(repr(r[1]) for r in out.values())


@settings(max_examples=20, deadline=None)
@given(ROWS, st.integers(1, 5))
def test_first_per_key_matches_brute_force_under_any_partitioning(spark, rows, parts):
    shuffled = rows[:]
    random.Random(parts).shuffle(shuffled)
    df = spark.createDataFrame(shuffled, "k string, t int, v string").repartition(parts)
    got = first_per_key(df, ["k"], [desc("t")]).collect()
    assert sorted(repr(tuple(r)) for r in got) == brute_first(rows)


def test_first_per_key_extra_aggregates_see_whole_group(spark):
    df = spark.createDataFrame([("k", 1, "a"), ("k", 3, "b"), ("k", 3, "a"), ("j", None, None)],
                               "k string, t int, v string")
    got = {r["k"]: r for r in first_per_key(df, ["k"], [desc("t"), asc("v")],
                                            extra={"n": F.count(F.lit(1))}).collect()}
    assert (got["k"]["t"], got["k"]["v"], got["k"]["n"]) == (3, "a", 3)
    assert (got["j"]["t"], got["j"]["v"], got["j"]["n"]) == (None, None, 1)


def test_first_per_key_is_partial_before_the_shuffle(spark):
    df = spark.createDataFrame([("k", i, str(i)) for i in range(50)], "k string, t int, v string")
    plan = first_per_key(df, ["k"], [desc("t")])._jdf.queryExecution().executedPlan().toString()
    assert "partial_min" in plan


def test_number_rows_distributed_equals_window(spark):
    df = spark.createDataFrame([(i % 7, f"u{i:03d}") for i in range(200)], "d int, u string")
    order = [F.col("d").desc(), F.col("u")]
    a = number_rows(df.repartition(5), order, "p").orderBy("p").collect()
    b = number_rows(df, order, "p", bounded=True).orderBy("p").collect()
    assert [tuple(r) for r in a] == [tuple(r) for r in b]
    assert [r["p"] for r in a] == list(range(1, 201))


def test_top_k_keeps_fewer_when_fewer_exist(spark):
    df = spark.createDataFrame([(1,), (2,)], "x int")
    assert [tuple(r) for r in top_k(df, [F.col("x").desc()], 5).collect()] == [(1, 2), (2, 1)]


def test_gate_report_and_failure_order(spark):
    contract = Contract("t", ["a", "b", "missing"], ["a", "b"])
    df = spark.createDataFrame([(1, None), (2, "x")], "a int, b string")
    rows = {(r["check"], r["column_name"]): (r["observed"], r["passed"])
            for r in gate_report(df, contract).collect()}
    assert rows[("columns", "missing")] == (0, False)
    assert rows[("min_rows", "*")] == (2, True)
    assert rows[("not_null", "a")] == (0, True)
    assert rows[("not_null", "b")] == (1, False)
    try:
        raise_on_failure(gate_report(df, contract).collect(), "t")
        raised = None
    except GateFailed as exc:
        raised = str(exc)
    assert raised == "t: missing column missing"


def test_one_row_is_not_enough(spark):
    contract = Contract("t", ["a"], ["a"])
    one = spark.createDataFrame([(1,)], "a int")
    rows = {r["check"]: r["passed"] for r in gate_report(one, contract).collect()}
    assert rows["min_rows"] is False
    assert math.isfinite(1.0)


def test_upsert_replaces_whole_rows_and_is_idempotent(spark):
    from hubcast.operators.upsert import upsert
    target = spark.createDataFrame([("a", 1, "x"), ("b", 1, "y")], "k string, t int, v string")
    source = spark.createDataFrame([("a", 2, None), ("a", 1, "old"), ("c", 5, "z")],
                                   "k string, t int, v string")
    once = upsert(target, source, ["k"], [desc("t")])
    twice = upsert(once, source, ["k"], [desc("t")])
    want = [("a", 2, None), ("b", 1, "y"), ("c", 5, "z")]
    assert sorted(map(tuple, once.collect()), key=repr) == sorted(want, key=repr)
    assert sorted(map(tuple, twice.collect()), key=repr) == sorted(want, key=repr)


def test_gate_changes_inside_one_fetch(spark):
    import datetime as dt
    from hubcast.streaming.monitors import gate_changes
    t1, t2 = dt.datetime(2026, 3, 14, 10), dt.datetime(2026, 3, 14, 11)
    rows = [(1, "F1", "2026-03-14", t1, "A1"), (2, "F1", "2026-03-14", t1, "A2"),
            (3, "F1", "2026-03-14", t1, "A1"), (4, "F1", "2026-03-14", t2, "A1"),
            (5, "F1", "2026-03-14", t2, "B7")]
    df = spark.createDataFrame(rows, "record_id long, flight_iata string, flight_date string, "
                                     "fetched_at timestamp, gate string")
    got = sorted((r["changed_at"], r["old_gate"], r["new_gate"]) for r in gate_changes(df).collect())
    assert got == [(t1, "A1", "A2"), (t1, "A2", "A1"), (t2, "A1", "B7")]


def test_descending_integers_at_the_type_limits(spark):
    df = spark.createDataFrame([("k", -2147483648), ("k", 2147483647), ("j", None)],
                               "k string, t int")
    got = {r["k"]: r["t"] for r in first_per_key(df, ["k"], [desc("t")]).collect()}
    assert got == {"k": 2147483647, "j": None}


def test_scan_order_numbering_across_file_splits(spark):
    import os
    import tempfile
    from hubcast.operators.ordering import number_in_scan_order
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    path = os.path.join(folder, "lines.txt")
    with open(path, "w") as fh:
        fh.write("\n".join(f"line {i:06d} " + "x" * 40 for i in range(1, 20001)) + "\n")
    old = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "65536")
    try:
        text = spark.read.text(path)
        assert text.rdd.getNumPartitions() > 4
        got = number_in_scan_order(text, "n").collect()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", old)
    assert sorted((r["n"], r["value"][5:11]) for r in got) == [
        (i, f"{i:06d}") for i in range(1, 20001)]


RUN_ROWS = st.lists(st.tuples(st.sampled_from(["F1", "F2"]), st.integers(0, 5),
                              st.sampled_from(["a", "b", "B", None])), min_size=1, max_size=30)


@settings(max_examples=15, deadline=None)
@given(RUN_ROWS, st.integers(0, 3))
def test_status_runs_match_brute_force(spark, rows, copies):
    import datetime as dt
    from hubcast.plans.flight_stats import status_runs
    base = dt.datetime(2026, 3, 14)
    data = [(i, f, "2026-03-14", base + dt.timedelta(minutes=t), s)
            for i, (f, t, s) in enumerate(rows)]
    data += data[:copies]  # exact copies share their record id
    df = spark.createDataFrame(data, "record_id long, flight_iata string, flight_date string, "
                                     "uploaded_timestamp timestamp, flight_status string")
    got = sorted((r["flight_iata"], r["seq"], r["flight_status"], r["first_seen"],
                  r["last_seen"], r["observations"]) for r in status_runs(df).collect())
    want = []
    for flight in ("F1", "F2"):
        obs = sorted({(d[3], d[4], d[0]) for d in data if d[1] == flight},
                     key=lambda o: (o[0], o[1] is None, o[1] or "", o[2]))
        seq, prev = 0, object()
        for ts, status, _ in obs:
            if status != prev:
                seq += 1
                want.append([flight, seq, status, ts, ts, 0])
            want[-1][4] = ts
            want[-1][5] += 1
            prev = status
    assert got == sorted(tuple(w) for w in want)


def test_compaction_shares_out_long_histories(spark, monkeypatch):
    """Tasks grow with the rows, and a key with many rows, nulls or ties keeps its newest row."""
    from hubcast.operators import firsts
    monkeypatch.setattr(firsts, "ROWS_PER_TASK", 50)
    df = spark.range(3000).select(
        F.when(F.col("id") % 3 == 0, F.lit("hot")).when(F.col("id") % 100 != 1, F.col("id").cast("string")).alias("k"),
        F.when(F.col("id") % 7 > 0, F.timestamp_seconds(F.col("id") % 500)).alias("t"), "id")
    got = firsts.compact_latest(df, "k", "t")
    assert sorted(map(repr, got.collect())) == sorted(map(repr, firsts.dedupe_latest(df, ["k"], "t").collect()))
    assert got.rdd.getNumPartitions() == 60
