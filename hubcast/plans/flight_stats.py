"""Operational statistics over flights: delays, routes, loads and data freshness.

Every aggregate is a ``groupBy`` whose partial aggregation runs map-side, so
a hot flight or airline reaches the shuffle as one row per task.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from hubcast.functions.labels import international_flag
from hubcast.functions.parsing import hour_start, parse_date, parse_timestamp
from hubcast.operators.firsts import asc, desc, first_per_key
from hubcast.operators.ordering import top_k
from hubcast.plans.airports import airport_lookup_table
from hubcast.plans.flights import (arrivals, current_only, current_status, departures,
                                   flight_bronze_load, flight_records)
from hubcast.session import HOME_COUNTRY, HUB

DEPARTURE_DELAYED = ["DELAYED", "ENROUTE DELAYED"]
ARRIVAL_DELAYED = ["DELAYED", "DEPART DELAYED"]


def current_flights(spark: SparkSession, root: str,
                    day=None, known_by=None) -> tuple[DataFrame, DataFrame]:
    """Current departures and arrivals built over one bronze plan and one lookup.

    With ``day``, bronze is cut to that flight date before any shuffle: the
    flight key and the current-flight key both contain the date, so the
    rows of other days can never change that day's answer. With ``known_by``,
    observations fetched after that moment are left out.
    """
    b = flight_bronze_load(spark, root)
    if known_by is not None:
        b = b.where(F.coalesce(F.col("uploaded_timestamp") <= F.lit(known_by).cast("timestamp"), F.lit(True)))
    if day is not None:
        b = b.where(parse_date("flight_date") == F.lit(day))
    airports = airport_lookup_table(spark, root)
    cur = current_status(b)
    return (current_only(departures(b, airports), cur),
            current_only(arrivals(b, airports), cur))


def _avg_nonnull(c: str):
    return F.avg(F.col(c).cast("double"))


def _share(num, den):
    return F.when(den > 0, num / den)


# --- airlines -----------------------------------------------------------------

def airline_daily_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per airline and day: current departures, delays, cancellations, mean delay."""
    deps, _ = current_flights(spark, root)
    return (deps.groupBy("airline_iata", "flight_date")
            .agg(F.count(F.lit(1)).alias("flights"),
                 F.count_if(F.col("flight_status").isin(DEPARTURE_DELAYED)).alias("delayed"),
                 F.count_if(F.col("flight_status") == "CANCELLED").alias("cancelled"),
                 _avg_nonnull("departure_delay").alias("avg_departure_delay")))


def airline_on_time_rate(spark: SparkSession, root: str) -> DataFrame:
    """Share of each airline's current departures (with a known delay) not late."""
    deps, _ = current_flights(spark, root)
    g = (deps.where(F.col("departure_delay").isNotNull()).groupBy("airline_iata")
         .agg(F.count(F.lit(1)).alias("flights"),
              F.count_if(F.col("departure_delay") <= 0).alias("on_time")))
    return g.withColumn("on_time_rate", F.col("on_time") / F.col("flights"))


def approx_delay_quantiles(spark: SparkSession, root: str, accuracy: int = 10_000) -> DataFrame:
    """Median, 90th and 99th percentile departure delay per airline.

    ``percentile_approx`` keeps a mergeable quantile sketch per airline, so
    partial sketches merge after the shuffle. Its rank error is at most
    n/accuracy, a tenth of the allowed 1% at the default, and small airlines
    are answered exactly; the sketch size depends on ``accuracy``, not on n.
    """
    deps, _ = current_flights(spark, root)
    q = (deps.where(F.col("departure_delay").isNotNull()).groupBy("airline_iata")
         .agg(F.count(F.lit(1)).alias("flights"),
              F.percentile_approx("departure_delay", [0.5, 0.9, 0.99], accuracy).alias("q")))
    return q.select("airline_iata", "flights", F.col("q")[0].alias("p50"),
                    F.col("q")[1].alias("p90"), F.col("q")[2].alias("p99"))


# --- routes -------------------------------------------------------------------

def _routes(spark: SparkSession, root: str) -> DataFrame:
    cur = current_status(flight_bronze_load(spark, root))
    return cur.where(F.col("departure_iata").isNotNull() & F.col("arrival_iata").isNotNull())


def route_delay_stats(spark: SparkSession, root: str) -> DataFrame:
    """Delay statistics per route (exact codes) over current flights, both directions."""
    return (_routes(spark, root).groupBy("departure_iata", "arrival_iata")
            .agg(F.count(F.lit(1)).alias("flights"),
                 _avg_nonnull("departure_delay").alias("avg_departure_delay"),
                 _avg_nonnull("arrival_delay").alias("avg_arrival_delay"),
                 F.max("departure_delay").alias("max_departure_delay")))


def top_busiest_routes(spark: SparkSession, root: str, k: int = 20) -> DataFrame:
    """The ``k`` routes through the hub with the most current flights."""
    counts = (_routes(spark, root).groupBy("departure_iata", "arrival_iata")
              .agg(F.count(F.lit(1)).alias("flights")))
    return top_k(counts, [F.col("flights").desc(), F.col("departure_iata"),
                          F.col("arrival_iata")], k, "rank")


def top_delayed_routes(spark: SparkSession, root: str, k: int = 10,
                       min_flights: int = 20) -> DataFrame:
    """The ``k`` routes with the highest mean departure delay and enough samples."""
    stats = (_routes(spark, root).groupBy("departure_iata", "arrival_iata")
             .agg(F.count("departure_delay").alias("delayed_sample"),
                  _avg_nonnull("departure_delay").alias("avg_departure_delay"))
             .where(F.col("delayed_sample") >= min_flights))
    return top_k(stats, [F.col("avg_departure_delay").desc(), F.col("departure_iata"),
                         F.col("arrival_iata")], k, "rank")


# --- delays -------------------------------------------------------------------

HISTOGRAM_BUCKETS = ["null", "early", "zero", "1-15", "16-30", "31-60", "61-120", "over_120"]


def delay_histogram(spark: SparkSession, root: str) -> DataFrame:
    """Current departures per delay bucket, empty buckets included, with shares."""
    deps, _ = current_flights(spark, root)
    d = F.col("departure_delay")
    bucket = (F.when(d.isNull(), "null").when(d < 0, "early").when(d == 0, "zero")
              .when(d <= 15, "1-15").when(d <= 30, "16-30").when(d <= 60, "31-60")
              .when(d <= 120, "61-120").otherwise("over_120"))
    counts = deps.groupBy(bucket.alias("bucket")).agg(F.count(F.lit(1)).alias("flights"))
    spark_ = deps.sparkSession
    all_buckets = spark_.createDataFrame([(b, i) for i, b in enumerate(HISTOGRAM_BUCKETS)],
                                         "bucket string, ord int")
    full = (all_buckets.join(F.broadcast(counts), "bucket", "left")
            .select("bucket", "ord", F.coalesce("flights", F.lit(0)).cast("bigint")
                    .alias("flights")))
    total = F.sum("flights").over(Window.partitionBy(F.lit(1)))
    return (full.withColumn("share", F.when(total > 0, F.col("flights") / total))
            .orderBy("ord").drop("ord"))


def departure_delay_by_hour(spark: SparkSession, root: str) -> DataFrame:
    """Mean delay and delayed share of current departures per scheduled UTC hour."""
    deps, _ = current_flights(spark, root)
    d = F.col("departure_delay")
    return (deps.where(F.col("departure_scheduled").isNotNull())
            .groupBy(F.hour("departure_scheduled").alias("hour_of_day"))
            .agg(F.count(F.lit(1)).alias("flights"),
                 _avg_nonnull("departure_delay").alias("avg_delay"),
                 _share(F.count_if(d > 0), F.count(d)).alias("delayed_share")))


def arrival_delay_by_hour(spark: SparkSession, root: str) -> DataFrame:
    """How arrival delay varies with the scheduled UTC hour of arrival at the hub.

    Current arrivals with a scheduled arrival: per hour of day, the flights,
    the mean of known arrival delays and the share of known delays above zero.
    """
    _, arrs = current_flights(spark, root)
    d = F.col("arrival_delay")
    return (arrs.where(F.col("arrival_scheduled").isNotNull())
            .groupBy(F.hour("arrival_scheduled").alias("hour_of_day"))
            .agg(F.count(F.lit(1)).alias("flights"),
                 _avg_nonnull("arrival_delay").alias("avg_delay"),
                 _share(F.count_if(d > 0), F.count(d)).alias("delayed_share")))


def status_counts_daily(spark: SparkSession, root: str) -> DataFrame:
    """Current flights per direction, day and status label."""
    deps, arrs = current_flights(spark, root)
    both = (deps.select(F.lit("departure").alias("direction"), "flight_date", "flight_status")
            .unionByName(arrs.select(F.lit("arrival").alias("direction"), "flight_date",
                                     "flight_status")))
    return both.groupBy("direction", "flight_date", "flight_status").agg(
        F.count(F.lit(1)).alias("flights"))


def international_share_daily(spark: SparkSession, root: str) -> DataFrame:
    """Share of international flights among current departures and arrivals per day."""
    deps, arrs = current_flights(spark, root)
    both = (deps.select(F.lit("departure").alias("direction"), "flight_date",
                        (F.col("arrival_international") == "Y").alias("intl"))
            .unionByName(arrs.select(F.lit("arrival").alias("direction"), "flight_date",
                                     (F.col("depart_international") == "Y").alias("intl"))))
    g = both.groupBy("direction", "flight_date").agg(
        F.count(F.lit(1)).alias("flights"), F.count_if("intl").alias("international"))
    return g.withColumn("share", F.col("international") / F.col("flights"))


def arrivals_by_origin_country(spark: SparkSession, root: str,
                               home: str = HOME_COUNTRY) -> DataFrame:
    """Current arrivals per day and origin country, for border and customs planning."""
    _, arrs = current_flights(spark, root)
    g = arrs.groupBy("flight_date", "depart_country").agg(
        F.count(F.lit(1)).alias("flights"),
        F.count_if(F.col("flight_status").isin(ARRIVAL_DELAYED)).alias("delayed"))
    return g.withColumn("international", international_flag("depart_country", home))


# --- hub load -----------------------------------------------------------------

def hub_hourly_movements(spark: SparkSession, root: str) -> DataFrame:
    """Current departures and arrivals at the hub per UTC hour."""
    deps, arrs = current_flights(spark, root)
    both = (deps.where(F.col("departure_scheduled").isNotNull())
            .select(hour_start("departure_scheduled").alias("hour_start"),
                    F.lit(1).alias("d"), F.lit(0).alias("a"))
            .unionByName(arrs.where(F.col("arrival_scheduled").isNotNull())
                         .select(hour_start("arrival_scheduled").alias("hour_start"),
                                 F.lit(0).alias("d"), F.lit(1).alias("a"))))
    return both.groupBy("hour_start").agg(F.sum("d").cast("bigint").alias("departures"),
                                          F.sum("a").cast("bigint").alias("arrivals"))


def baggage_belt_load(spark: SparkSession, root: str) -> DataFrame:
    """Current arriving flights per baggage belt and UTC hour of expected arrival."""
    _, arrs = current_flights(spark, root)
    expected = F.coalesce("arrival_estimated", "arrival_scheduled")
    return (arrs.where(~F.col("arrival_baggage").isin("UNASSIGNED", "") & expected.isNotNull())
            .groupBy("arrival_baggage", hour_start(expected).alias("hour_start"))
            .agg(F.count(F.lit(1)).alias("flights")))


def current_observations(bronze_rows: DataFrame, columns: list[str]) -> DataFrame:
    """The chosen bronze row of each current flight, with ``columns`` and its direction."""
    rows = (bronze_rows.where(F.col("flight_iata").isNotNull())
            .withColumn("_date", parse_date("flight_date"))
            .where(F.col("_date").isNotNull())
            .select("flight_iata", "_date", "uploaded_timestamp", "uuid", "record_id",
                    *columns))
    return first_per_key(rows, ["flight_iata", "_date"],
                         [desc("uploaded_timestamp"), asc("uuid"), asc("record_id")])


def terminal_hourly_load(spark: SparkSession, root: str, hub: str = HUB) -> DataFrame:
    """Current flights per hub terminal and UTC hour, departures and arrivals apart."""
    chosen = current_observations(
        flight_bronze_load(spark, root),
        ["departure_iata", "arrival_iata", "departure_terminal", "departure_scheduled",
         "arrival_terminal", "arrival_scheduled"])
    outbound = F.col("departure_iata") == hub
    inbound = ~F.coalesce(outbound, F.lit(False)) & (F.col("arrival_iata") == hub)
    rows = (chosen.where(outbound).select(F.lit("outbound").alias("direction"),
                                          F.col("departure_terminal").alias("terminal"),
                                          parse_timestamp("departure_scheduled").alias("t"))
            .unionByName(chosen.where(inbound).select(
                F.lit("inbound").alias("direction"), F.col("arrival_terminal").alias("terminal"),
                parse_timestamp("arrival_scheduled").alias("t"))))
    return (rows.where(F.col("t").isNotNull())
            .groupBy("direction", "terminal", hour_start("t").alias("hour_start"))
            .agg(F.count(F.lit(1)).alias("flights")))


GATE_DAY = dt.date(2026, 3, 14)


def gate_conflicts(spark: SparkSession, root: str, day: dt.date = GATE_DAY,
                   gate_minutes: int = 45) -> DataFrame:
    """Pairs of current arrivals holding the same gate at overlapping times on ``day``.

    A band join: each arrival falls in one ``gate_minutes`` time slot and is
    compared only with arrivals at the same gate in its own and the two
    neighbouring slots, never with every arrival of the gate.
    """
    _, arrs = current_flights(spark, root, day)
    expected = F.coalesce("arrival_estimated", "arrival_scheduled")
    occ = (arrs.where((F.col("flight_date") == F.lit(day))
                      & ~F.col("arrival_gate").isin("UNASSIGNED", "") & expected.isNotNull())
           .select("arrival_gate", "uuid", F.unix_micros(expected).alias("t")))
    span = gate_minutes * 60 * 1_000_000
    occ = occ.withColumn("slot", F.floor(F.col("t") / span))
    left = occ.select("arrival_gate", F.col("uuid").alias("uuid_a"), F.col("t").alias("t_a"),
                      F.explode(F.array(F.col("slot") - 1, F.col("slot"), F.col("slot") + 1))
                      .alias("slot"))
    right = occ.select("arrival_gate", F.col("uuid").alias("uuid_b"), F.col("t").alias("t_b"),
                       "slot")
    pairs = (left.join(right, ["arrival_gate", "slot"])
             .where((F.col("uuid_a") < F.col("uuid_b"))
                    & (F.abs(F.col("t_a") - F.col("t_b")) < span)))
    overlap = (F.lit(span) - F.abs(F.col("t_a") - F.col("t_b"))) / 60_000_000.0
    return pairs.select("arrival_gate", "uuid_a", "uuid_b", overlap.alias("overlap_minutes"))


# --- observations -------------------------------------------------------------

def late_observation_report(spark: SparkSession, root: str) -> DataFrame:
    """Observations fetched from the second day after their flight date onward."""
    rows = (flight_records(spark, root)
            .select(parse_date("flight_date").alias("flight_date"), "fetched_at")
            .where(F.col("flight_date").isNotNull()))
    start = F.col("flight_date").cast("timestamp")
    late = F.col("fetched_at") >= F.date_add("flight_date", 2).cast("timestamp")
    hours = (F.unix_micros("fetched_at") - F.unix_micros(start)) / 3_600_000_000.0
    g = rows.groupBy("flight_date").agg(
        F.count_if(late).alias("late_rows"), F.count(F.lit(1)).alias("all_rows"),
        F.max(F.when(late, hours)).alias("max_lateness_hours"))
    return g.where(F.col("late_rows") > 0)


def live_positions_latest(spark: SparkSession, root: str) -> DataFrame:
    """Latest reported live position of each aircraft registration."""
    r = (flight_records(spark, root)
         .where(F.col("aircraft.registration").isNotNull() & F.col("live").isNotNull())
         .select(F.col("aircraft.registration").alias("registration"),
                 F.col("fetched_at"), F.col("record_id"),
                 F.col("flight.iata").alias("flight_iata"),
                 F.col("live.latitude").alias("latitude"),
                 F.col("live.longitude").alias("longitude"),
                 F.col("live.altitude").alias("altitude"),
                 F.col("live.is_ground").alias("is_ground")))
    latest = first_per_key(r, ["registration"], [desc("fetched_at"), asc("record_id")])
    return latest.select("registration", "flight_iata", "fetched_at", "latitude", "longitude",
                         "altitude", "is_ground")


def codeshare_links(spark: SparkSession, root: str) -> DataFrame:
    """Marketed flight numbers and the operating flights named in their codeshare field."""
    r = flight_records(spark, root).select(
        F.col("flight.iata").alias("marketing_flight_iata"), "fetched_at",
        F.try_parse_json(F.col("flight.codeshared")).alias("v"))
    op = F.try_variant_get("v", "$.flight_iata", "variant")
    ok = (F.col("marketing_flight_iata").isNotNull()
          & F.schema_of_variant("v").startswith("OBJECT")
          & (F.schema_of_variant(op) == "STRING"))
    return (r.where(ok)
            .groupBy("marketing_flight_iata",
                     F.upper(op.cast("string")).alias("operating_flight_iata"))
            .agg(F.count(F.lit(1)).alias("observations"),
                 F.min("fetched_at").alias("first_seen"), F.max("fetched_at").alias("last_seen")))


def distinct_estimate(rows: DataFrame, key: str, value: str, log_size: int = 14) -> DataFrame:
    """Distinct ``value`` count per ``key`` from one mergeable HyperLogLog sketch.

    A sketch of 2^14 registers has a standard error of 0.8%. It lists its
    first values one by one, so that groups of some hundred come out exact.
    """
    sketch = F.hll_sketch_agg(value, log_size)
    return rows.groupBy(key).agg(F.hll_sketch_estimate(sketch).cast("double").alias("estimate"))


def approx_distinct_flights_daily(spark: SparkSession, root: str) -> DataFrame:
    """Distinct flight numbers seen per flight date, estimated with a sketch."""
    rows = (flight_records(spark, root)
            .select(parse_date("flight_date").alias("flight_date"),
                    F.col("flight.iata").alias("iata"))
            .where(F.col("flight_date").isNotNull() & F.col("iata").isNotNull()))
    return distinct_estimate(rows, "flight_date", "iata").withColumnRenamed(
        "estimate", "distinct_flights_estimate")


def join_runs(rows: DataFrame, keys: list[str], order: list) -> DataFrame:
    """Join neighbouring rows of equal ``flight_status`` within ``keys``, numbered by ``seq``."""
    w = Window.partitionBy(*keys).orderBy(*order)
    same = F.lag("flight_status").over(w).eqNullSafe(F.col("flight_status"))
    starts = rows.withColumn("new_run", ((F.row_number().over(w) == 1) | ~same).cast("int"))
    runs = starts.withColumn("run", F.sum("new_run").over(
        w.rowsBetween(Window.unboundedPreceding, Window.currentRow)).cast("int"))
    return (runs.groupBy(*keys, "run")
            .agg(F.first("flight_status", ignorenulls=False).alias("flight_status"),
                 F.min("first_seen").alias("first_seen"), F.max("last_seen").alias("last_seen"),
                 F.sum("observations").cast("bigint").alias("observations"))
            .withColumnRenamed("run", "seq"))


def status_runs(bronze_rows: DataFrame) -> DataFrame:
    """Each flight's raw statuses as runs over time (gaps and islands).

    Exact copies count once; rows are first folded to one row per flight,
    time and status (map-side). Runs are found within each hour of fetches and
    then joined across hours, so a flight re-sent all month is ordered in many
    tasks, and only its runs meet in one.
    """
    flight = ["flight_iata", "flight_date"]
    rows = (bronze_rows.where(F.col("flight_iata").isNotNull() & F.col("flight_date").isNotNull())
            .select("record_id", *flight, "uploaded_timestamp", "flight_status")
            .dropDuplicates(["record_id"]))
    folded = (rows.groupBy(*flight, "uploaded_timestamp", "flight_status")
              .agg(F.count(F.lit(1)).alias("observations"))
              .select(*flight, F.date_trunc("hour", "uploaded_timestamp").alias("fetch_hour"),
                      "flight_status", F.col("uploaded_timestamp").alias("first_seen"),
                      F.col("uploaded_timestamp").alias("last_seen"), "observations"))
    hourly = join_runs(folded, [*flight, "fetch_hour"],
                       ["first_seen", F.col("flight_status").asc_nulls_last()])
    return (join_runs(hourly, flight, ["fetch_hour", "seq"])
            .select(*flight, "seq", "flight_status", "first_seen", "last_seen", "observations"))


def status_timeline(spark: SparkSession, root: str) -> DataFrame:
    """Each flight's sequence of raw statuses, one row per unbroken run."""
    return status_runs(flight_bronze_load(spark, root))


def aircraft_rotation_delay(spark: SparkSession, root: str, min_turn_minutes: int = 45,
                            hub: str = HUB) -> DataFrame:
    """Knock-on delay carried along each aircraft's successive legs through the hub.

    Legs are current flights through the hub with a known aircraft and a
    readable scheduled departure, ordered per registration by scheduled
    departure. Before leg i the aircraft has a turn buffer b_i: scheduled
    departure minus the previous leg's scheduled arrival minus
    ``min_turn_minutes``. The previous leg may also lose e_{i-1} minutes en
    route (arrival delay minus departure delay, when both are known). The
    delay the aircraft brings to leg i follows Lindley's recursion

        D_1 = max(0, departure delay of the first leg),
        D_i = max(0, D_{i-1} + e_{i-1} - b_i),

    which is solved without a loop: with prefix sums P_i of the steps
    e_{i-1} - b_i, D_i = P_i - min(-D_1, min_{j<=i} P_j), i.e. one running sum
    and one running minimum per aircraft.
    """
    chosen = current_observations(
        flight_bronze_load(spark, root),
        ["aircraft_registration", "departure_iata", "arrival_iata", "departure_scheduled",
         "arrival_scheduled", "departure_delay", "arrival_delay"])
    legs = (chosen.where(F.col("aircraft_registration").isNotNull()
                         & ((F.col("departure_iata") == hub) | (F.col("arrival_iata") == hub)))
            .select(F.col("aircraft_registration").alias("registration"), "flight_iata",
                    F.col("_date").alias("flight_date"), "uuid", "departure_iata",
                    "arrival_iata",
                    parse_timestamp("departure_scheduled").alias("departure_scheduled"),
                    parse_timestamp("arrival_scheduled").alias("arrival_scheduled"),
                    "departure_delay", "arrival_delay")
            .where(F.col("departure_scheduled").isNotNull()))
    w = Window.partitionBy("registration").orderBy("departure_scheduled", "uuid")
    upto = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    minutes = 60_000_000.0
    en_route = F.coalesce(F.col("arrival_delay") - F.col("departure_delay"), F.lit(0))
    prev = legs.select(
        "*", F.row_number().over(w).alias("leg"),
        F.lag("flight_iata").over(w).alias("previous_flight_iata"),
        ((F.unix_micros("departure_scheduled") - F.unix_micros(F.lag("arrival_scheduled").over(w)))
         / minutes - min_turn_minutes).alias("turn_buffer_minutes"),
        F.lag(en_route).over(w).cast("double").alias("previous_en_route_minutes"))
    step = F.when(F.col("leg") == 1, F.lit(0.0)).otherwise(
        F.coalesce("previous_en_route_minutes", F.lit(0.0))
        - F.coalesce("turn_buffer_minutes", F.lit(0.0)))
    first = F.greatest(F.lit(0.0), F.coalesce(F.col("departure_delay"), F.lit(0)).cast("double"))
    steps = prev.withColumn("step", step).withColumn(
        "start", F.first(F.when(F.col("leg") == 1, first), ignorenulls=True).over(upto))
    carried = steps.withColumn("p", F.sum("step").over(upto)).withColumn(
        "q", F.when(F.col("leg") == 1, -F.col("start")).otherwise(F.col("p")))
    knock_on = F.col("p") - F.min("q").over(upto)
    return carried.select(
        "registration", "flight_iata", "flight_date", "uuid", "departure_iata", "arrival_iata",
        "departure_scheduled", "departure_delay", "arrival_delay", "previous_flight_iata",
        "turn_buffer_minutes", knock_on.alias("knock_on_delay_minutes"))


# --- expected rows as DuckDB SQL, an independent statement used by the tests ---

def _views() -> str:
    from hubcast.plans.flights import FLIGHT_VIEWS_SQL
    return FLIGHT_VIEWS_SQL


def sql_instant(expr: str) -> str:
    from hubcast.plans.flights import sql_instant as instant
    return instant(expr)


AIRLINE_DAILY_SUMMARY_SQL = f"""WITH {_views()}
SELECT airline_iata, flight_date, COUNT(*) AS flights,
       COUNT(*) FILTER (WHERE flight_status IN ('DELAYED', 'ENROUTE DELAYED')) AS delayed,
       COUNT(*) FILTER (WHERE flight_status = 'CANCELLED') AS cancelled,
       AVG(departure_delay) AS avg_departure_delay
FROM cur_departures GROUP BY airline_iata, flight_date"""

AIRLINE_ON_TIME_RATE_SQL = f"""WITH {_views()}
SELECT airline_iata, COUNT(*) AS flights,
       COUNT(*) FILTER (WHERE departure_delay <= 0) AS on_time,
       COUNT(*) FILTER (WHERE departure_delay <= 0) / COUNT(*) AS on_time_rate
FROM cur_departures WHERE departure_delay IS NOT NULL GROUP BY airline_iata"""

ROUTE_DELAY_STATS_SQL = f"""WITH {_views()}
SELECT departure_iata, arrival_iata, COUNT(*) AS flights,
       AVG(departure_delay) AS avg_departure_delay, AVG(arrival_delay) AS avg_arrival_delay,
       MAX(departure_delay) AS max_departure_delay
FROM current WHERE departure_iata IS NOT NULL AND arrival_iata IS NOT NULL
GROUP BY departure_iata, arrival_iata"""

TOP_BUSIEST_ROUTES_SQL = f"""WITH {_views()},
r AS (SELECT departure_iata, arrival_iata, COUNT(*) AS flights FROM current
      WHERE departure_iata IS NOT NULL AND arrival_iata IS NOT NULL
      GROUP BY departure_iata, arrival_iata)
SELECT * FROM (SELECT CAST(ROW_NUMBER() OVER (ORDER BY flights DESC, departure_iata,
                                               arrival_iata) AS INTEGER) AS rank, *
               FROM r) WHERE rank <= 20"""

TOP_DELAYED_ROUTES_SQL = f"""WITH {_views()},
r AS (SELECT departure_iata, arrival_iata, COUNT(departure_delay) AS delayed_sample,
             AVG(departure_delay) AS avg_departure_delay FROM current
      WHERE departure_iata IS NOT NULL AND arrival_iata IS NOT NULL
      GROUP BY departure_iata, arrival_iata HAVING COUNT(departure_delay) >= 20)
SELECT * FROM (SELECT CAST(ROW_NUMBER() OVER (ORDER BY avg_departure_delay DESC,
                   departure_iata, arrival_iata) AS INTEGER) AS rank, * FROM r)
WHERE rank <= 10"""

DELAY_HISTOGRAM_SQL = f"""WITH {_views()},
b AS (SELECT CASE WHEN departure_delay IS NULL THEN 'null' WHEN departure_delay < 0 THEN 'early'
             WHEN departure_delay = 0 THEN 'zero' WHEN departure_delay <= 15 THEN '1-15'
             WHEN departure_delay <= 30 THEN '16-30' WHEN departure_delay <= 60 THEN '31-60'
             WHEN departure_delay <= 120 THEN '61-120' ELSE 'over_120' END AS bucket
      FROM cur_departures),
names(bucket) AS (VALUES ('null'), ('early'), ('zero'), ('1-15'), ('16-30'), ('31-60'),
                         ('61-120'), ('over_120'))
SELECT n.bucket, COUNT(b.bucket) AS flights,
       COUNT(b.bucket) / (SELECT COUNT(*) FROM b) AS share
FROM names n LEFT JOIN b ON n.bucket = b.bucket GROUP BY n.bucket"""

DEPARTURE_DELAY_BY_HOUR_SQL = f"""WITH {_views()}
SELECT CAST(hour(departure_scheduled) AS INTEGER) AS hour_of_day, COUNT(*) AS flights,
       AVG(departure_delay) AS avg_delay,
       CASE WHEN COUNT(departure_delay) > 0 THEN
         COUNT(*) FILTER (WHERE departure_delay > 0) / COUNT(departure_delay) END AS delayed_share
FROM cur_departures WHERE departure_scheduled IS NOT NULL GROUP BY 1"""

ARRIVAL_DELAY_BY_HOUR_SQL = f"""WITH {_views()}
SELECT CAST(hour(arrival_scheduled) AS INTEGER) AS hour_of_day, COUNT(*) AS flights,
       AVG(arrival_delay) AS avg_delay,
       CASE WHEN COUNT(arrival_delay) > 0 THEN
         COUNT(*) FILTER (WHERE arrival_delay > 0) / COUNT(arrival_delay) END AS delayed_share
FROM cur_arrivals WHERE arrival_scheduled IS NOT NULL GROUP BY 1"""

STATUS_COUNTS_DAILY_SQL = f"""WITH {_views()}
SELECT 'departure' AS direction, flight_date, flight_status, COUNT(*) AS flights
FROM cur_departures GROUP BY flight_date, flight_status
UNION ALL
SELECT 'arrival', flight_date, flight_status, COUNT(*) FROM cur_arrivals
GROUP BY flight_date, flight_status"""

INTERNATIONAL_SHARE_DAILY_SQL = f"""WITH {_views()},
d AS (SELECT 'departure' AS direction, flight_date, arrival_international = 'Y' AS intl
      FROM cur_departures
      UNION ALL SELECT 'arrival', flight_date, depart_international = 'Y' FROM cur_arrivals)
SELECT direction, flight_date, COUNT(*) AS flights,
       COUNT(*) FILTER (WHERE intl) AS international,
       COUNT(*) FILTER (WHERE intl) / COUNT(*) AS share
FROM d GROUP BY direction, flight_date"""

ARRIVALS_BY_ORIGIN_COUNTRY_SQL = f"""WITH {_views()}
SELECT flight_date, depart_country, COUNT(*) AS flights,
       COUNT(*) FILTER (WHERE flight_status IN ('DELAYED', 'DEPART DELAYED')) AS delayed,
       CASE WHEN depart_country = 'USA' THEN 'N' ELSE 'Y' END AS international
FROM cur_arrivals GROUP BY flight_date, depart_country"""

HUB_HOURLY_MOVEMENTS_SQL = f"""WITH {_views()},
m AS (SELECT date_trunc('hour', departure_scheduled) AS hour_start, 1 AS d, 0 AS a
      FROM cur_departures WHERE departure_scheduled IS NOT NULL
      UNION ALL SELECT date_trunc('hour', arrival_scheduled), 0, 1
      FROM cur_arrivals WHERE arrival_scheduled IS NOT NULL)
SELECT hour_start, CAST(SUM(d) AS BIGINT) AS departures, CAST(SUM(a) AS BIGINT) AS arrivals
FROM m GROUP BY hour_start"""

BAGGAGE_BELT_LOAD_SQL = f"""WITH {_views()}
SELECT arrival_baggage, date_trunc('hour', coalesce(arrival_estimated, arrival_scheduled))
         AS hour_start, COUNT(*) AS flights
FROM cur_arrivals
WHERE arrival_baggage NOT IN ('UNASSIGNED', '')
  AND coalesce(arrival_estimated, arrival_scheduled) IS NOT NULL
GROUP BY 1, 2"""

TERMINAL_HOURLY_LOAD_SQL = f"""WITH {_views()},
t AS (SELECT 'outbound' AS direction, departure_terminal AS terminal,
             {sql_instant("departure_scheduled")} AS ts FROM current_obs
      WHERE departure_iata = 'HBX'
      UNION ALL
      SELECT 'inbound', arrival_terminal, {sql_instant("arrival_scheduled")} FROM current_obs
      WHERE arrival_iata = 'HBX' AND (departure_iata IS NULL OR departure_iata <> 'HBX'))
SELECT direction, terminal, date_trunc('hour', ts) AS hour_start, COUNT(*) AS flights
FROM t WHERE ts IS NOT NULL GROUP BY 1, 2, 3"""

GATE_CONFLICTS_SQL = f"""WITH {_views()},
g AS (SELECT arrival_gate, uuid, coalesce(arrival_estimated, arrival_scheduled) AS t
      FROM cur_arrivals WHERE flight_date = DATE '2026-03-14'
        AND arrival_gate NOT IN ('UNASSIGNED', '')
        AND coalesce(arrival_estimated, arrival_scheduled) IS NOT NULL)
SELECT a.arrival_gate, a.uuid AS uuid_a, b.uuid AS uuid_b,
       45 - abs(epoch(a.t) - epoch(b.t)) / 60.0 AS overlap_minutes
FROM g a JOIN g b ON a.arrival_gate = b.arrival_gate AND a.uuid < b.uuid
WHERE abs(epoch(a.t) - epoch(b.t)) < 45 * 60"""

LATE_OBSERVATION_REPORT_SQL = """WITH r AS (
  SELECT TRY_CAST(flight_date AS DATE) AS flight_date,
         CAST(fetched_at AT TIME ZONE 'UTC' AS TIMESTAMP) AS f FROM flight_records
  WHERE TRY_CAST(flight_date AS DATE) IS NOT NULL)
SELECT flight_date, COUNT(*) FILTER (WHERE f >= flight_date + INTERVAL 2 DAY) AS late_rows,
       COUNT(*) AS all_rows,
       MAX(CASE WHEN f >= flight_date + INTERVAL 2 DAY
           THEN (epoch(f) - epoch(CAST(flight_date AS TIMESTAMP))) / 3600.0 END)
         AS max_lateness_hours
FROM r GROUP BY flight_date HAVING late_rows > 0"""

LIVE_POSITIONS_LATEST_SQL = """SELECT registration, flight_iata, fetched_at, latitude, longitude,
       altitude, is_ground FROM (
  SELECT aircraft.registration AS registration, flight.iata AS flight_iata,
         CAST(fetched_at AT TIME ZONE 'UTC' AS TIMESTAMP) AS fetched_at,
         live.latitude AS latitude, live.longitude AS longitude, live.altitude AS altitude,
         live.is_ground AS is_ground,
         ROW_NUMBER() OVER (PARTITION BY aircraft.registration
                            ORDER BY fetched_at DESC, record_id) AS rn
  FROM flight_records WHERE aircraft.registration IS NOT NULL AND live IS NOT NULL)
WHERE rn = 1"""

CODESHARE_LINKS_SQL = """WITH c AS (
  SELECT flight.iata AS m, CAST(fetched_at AT TIME ZONE 'UTC' AS TIMESTAMP) AS f,
         TRY_CAST(flight.codeshared AS JSON) AS j FROM flight_records)
SELECT m AS marketing_flight_iata, upper(j ->> 'flight_iata') AS operating_flight_iata,
       COUNT(*) AS observations, MIN(f) AS first_seen, MAX(f) AS last_seen
FROM c WHERE m IS NOT NULL AND json_type(j) = 'OBJECT'
  AND json_type(j, '$.flight_iata') = 'VARCHAR'
GROUP BY 1, 2"""

STATUS_TIMELINE_SQL = f"""WITH {_views()},
d AS (SELECT DISTINCT ON (record_id) record_id, flight_iata, flight_date, uploaded_timestamp,
             flight_status FROM bronze
      WHERE flight_iata IS NOT NULL AND flight_date IS NOT NULL),
f AS (SELECT flight_iata, flight_date, uploaded_timestamp, flight_status, COUNT(*) AS n
      FROM d GROUP BY ALL),
s AS (SELECT *, CASE WHEN LAG(flight_status) OVER w IS NOT DISTINCT FROM flight_status
                      AND ROW_NUMBER() OVER w > 1 THEN 0 ELSE 1 END AS new_run
      FROM f WINDOW w AS (PARTITION BY flight_iata, flight_date
                          ORDER BY uploaded_timestamp, flight_status NULLS LAST)),
r AS (SELECT *, SUM(new_run) OVER (PARTITION BY flight_iata, flight_date
                                   ORDER BY uploaded_timestamp, flight_status NULLS LAST
                                   ROWS UNBOUNDED PRECEDING) AS seq FROM s)
SELECT flight_iata, flight_date, CAST(seq AS INTEGER) AS seq, ANY_VALUE(flight_status) AS flight_status,
       MIN(uploaded_timestamp) AS first_seen, MAX(uploaded_timestamp) AS last_seen,
       CAST(SUM(n) AS BIGINT) AS observations
FROM r GROUP BY flight_iata, flight_date, seq"""
