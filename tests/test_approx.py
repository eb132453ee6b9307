"""Approximate queries against brute-force answers."""

import math

from pyspark.sql import functions as F

from hubcast.functions.parsing import parse_date
from hubcast.plans import flight_stats
from hubcast.plans.flight_stats import current_flights
from tests.conftest import tables_dir


def test_distinct_flights_estimate_within_bounds(spark, data_root):
    for folder in ("sf0.01", "odd"):
        root = tables_dir(data_root, folder)
        got = {r[0]: r[1] for r in flight_stats.approx_distinct_flights_daily(spark, root).collect()}
        recs = spark.read.parquet(f"{root}/flight_records.parquet")
        exact = {r[0]: r[1] for r in recs.select(parse_date("flight_date").alias("d"),
                                                 F.col("flight.iata").alias("f"))
                 .where("d IS NOT NULL AND f IS NOT NULL").groupBy("d")
                 .agg(F.count_distinct("f")).collect()}
        assert set(got) == set(exact)
        for d, n in exact.items():
            if n < 100:
                assert got[d] == n
            assert abs(got[d] - n) <= 0.05 * n


def test_distinct_estimate_large_groups_within_five_percent(spark):
    from hubcast.plans.flight_stats import distinct_estimate
    df = spark.range(60000).select((F.col("id") % 3).alias("k"),
                                   (F.col("id") % 19000).cast("string").alias("v"))
    small = spark.range(50).select(F.lit(9).cast("long").alias("k"),
                                   F.col("id").cast("string").alias("v"))
    got = {r[0]: r[1] for r in distinct_estimate(df.unionByName(small), "k", "v").collect()}
    exact = {r[0]: r[1] for r in df.unionByName(small).groupBy("k")
             .agg(F.count_distinct("v")).collect()}
    assert got[9] == 50
    for k in (0, 1, 2):
        assert abs(got[k] - exact[k]) <= 0.05 * exact[k]


def test_delay_quantiles_rank_within_tolerance(spark, data_root):
    root = tables_dir(data_root, "sf0.01")
    got = {r["airline_iata"]: r for r in flight_stats.approx_delay_quantiles(spark, root).collect()}
    deps, _ = current_flights(spark, root)
    values = {}
    for r in deps.where("departure_delay IS NOT NULL").select("airline_iata",
                                                               "departure_delay").collect():
        values.setdefault(r[0], []).append(r[1])
    assert set(got) == set(values)
    for airline, vals in values.items():
        vals.sort()
        n = len(vals)
        assert got[airline]["flights"] == n
        for q, col in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            target = math.ceil(q * n)
            v = got[airline][col]
            ranks = [i + 1 for i, x in enumerate(vals) if x == v]
            assert ranks and min(abs(r - target) for r in ranks) <= 0.01 * n
