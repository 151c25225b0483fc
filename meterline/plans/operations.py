"""Reports for running a fleet: charge reconciliation, travel times and cabs under way."""

from __future__ import annotations

from functools import reduce
from operator import add

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from meterline.functions import duration_minutes, exact_sum, month_start, to_money
from meterline.operators.relational import has_column, resolve_column
from meterline.plans.models import UNION_TRIPS_SQL, WINDOW_END
from meterline.sources.feeds import TripSources

#: Charges that the trip fact holds, and fees that it lacks.
MODELLED_CHARGES = ("fare_amount", "extra", "mta_tax", "tip_amount", "tolls_amount", "ehail_fee",
                    "improvement_surcharge")
DROPPED_FEES = ("congestion_surcharge", "Airport_fee", "cbd_congestion_fee")

#: Trips outside these minutes are meter errors or cabs left running.
SHORTEST_TRIP, LONGEST_TRIP = 1, 180

#: Two trips can share a cab if their pickups are at most this many minutes apart.
POOLING_MINUTES = 5


def charge_balance(sources: TripSources) -> DataFrame:
    """Per feed and pickup month, what trips were charged against the sum of their charges.

    All raw rows count, repeats included; NULL amounts and charges that a feed
    lacks are 0. ``unbalanced_trips`` counts single trips that do not add up,
    since opposite errors cancel in ``unexplained``.
    """
    parts = []
    for feed, raw, pickup in (("green", sources.green, "lpep_pickup_datetime"),
                              ("yellow", sources.yellow, "tpep_pickup_datetime")):
        def amount(name: str, raw: DataFrame = raw) -> F.Column:
            stored = to_money(resolve_column(raw, name)) if has_column(raw, name) else F.lit(None)
            return F.coalesce(stored, to_money(F.lit(0)))

        parts.append(raw.select(
            F.lit(feed).alias("taxi_type"), month_start(resolve_column(raw, pickup)).alias("month"),
            amount("total_amount").alias("total"), reduce(add, map(amount, MODELLED_CHARGES)).alias("modelled"),
            reduce(add, map(amount, DROPPED_FEES)).alias("dropped")))
    return (parts[0].unionByName(parts[1]).groupBy("taxi_type", "month")
            .agg(F.count(F.lit(1)).alias("trips"), exact_sum("total").alias("total"),
                 exact_sum("modelled").alias("modelled_charges"), exact_sum("dropped").alias("dropped_fees"),
                 exact_sum(F.col("total") - F.col("modelled") - F.col("dropped")).alias("unexplained"),
                 F.count_if(F.col("total") != F.col("modelled") + F.col("dropped")).alias("unbalanced_trips")))


def zone_travel_times(trips: DataFrame) -> DataFrame:
    """Median and 90th percentile minutes from zone to zone by hour of day.

    Trips are first counted per whole minute, so however many trips two zones
    share, at most ``LONGEST_TRIP`` rows of theirs are put in order.
    """
    cell = ["pickup_location_id", "dropoff_location_id", "hour"]
    counted = (trips.select(*cell[:2], F.hour("pickup_datetime").alias("hour"),
                            duration_minutes("pickup_datetime", "dropoff_datetime").alias("minutes"))
                    .filter(F.col("minutes").between(SHORTEST_TRIP, LONGEST_TRIP))
                    .groupBy(*cell, "minutes").agg(F.count(F.lit(1)).alias("n")))
    ranked = (counted.withColumn("up_to", F.sum("n").over(Window.partitionBy(*cell).orderBy("minutes")))
                     .withColumn("trips", F.sum("n").over(Window.partitionBy(*cell))))
    return ranked.groupBy(*cell, "trips").agg(
        F.min(F.when(F.col("up_to") * 2 >= F.col("trips"), F.col("minutes"))).alias("median_minutes"),
        F.min(F.when(F.col("up_to") * 10 >= F.col("trips") * 9, F.col("minutes"))).alias("p90_minutes"))


def peak_trips_under_way(trips: DataFrame) -> DataFrame:
    """Each day's highest number of simultaneous trips per feed, and the first instant with that many.

    Starts and ends are summed per instant. Each day then opens with the trips
    that earlier days left under way, so days are worked through side by side.
    """
    lasting = trips.filter(F.col("dropoff_datetime") > F.col("pickup_datetime"))
    changes = (lasting.select("taxi_type", F.explode(F.array(
                    F.struct(F.col("pickup_datetime").alias("at"), F.lit(1).alias("change")),
                    F.struct(F.col("dropoff_datetime").alias("at"), F.lit(-1).alias("change")))).alias("x"))
                      .groupBy("taxi_type", F.col("x.at").alias("at"))
                      .agg(F.sum("x.change").alias("change"), F.count_if(F.col("x.change") > 0).alias("started"))
                      .withColumn("pickup_date", F.to_date("at")).checkpoint())
    earlier = Window.partitionBy("taxi_type").orderBy("pickup_date").rowsBetween(Window.unboundedPreceding, -1)
    opening = (changes.groupBy("taxi_type", "pickup_date").agg(F.sum("change").alias("net"))
                      .select("taxi_type", F.col("pickup_date").cast("timestamp_ntz").alias("at"),
                              F.coalesce(F.sum("net").over(earlier), F.lit(0)).alias("change"),
                              F.lit(0).alias("started"), "pickup_date"))
    so_far = Window.partitionBy("taxi_type", "pickup_date").orderBy("at").rangeBetween(
        Window.unboundedPreceding, Window.currentRow)
    return (changes.unionByName(opening).withColumn("trips", F.sum("change").over(so_far))
                   .groupBy("taxi_type", "pickup_date")
                   .agg(F.min(F.struct((-F.col("trips")).alias("fewest"), "at")).alias("peak"),
                        F.sum("started").alias("started"))
                   .filter("started > 0")
                   .select("taxi_type", "pickup_date", (-F.col("peak.fewest")).alias("peak_trips"),
                           F.col("peak.at").alias("peak_at")))


def vendor_gaps(trips: DataFrame, before: str = WINDOW_END) -> DataFrame:
    """Longest runs of days on which a vendor sent no trips although its feed was running.

    A feed runs from its first to its last pickup before ``before``. Silence
    before a vendor's first trip and after its last counts. Trips are reduced
    to one row per vendor and day first.
    """
    days = (trips.filter(F.col("pickup_datetime") < F.lit(before).cast("timestamp_ntz"))
                 .select("taxi_type", "vendor_id", F.to_date("pickup_datetime").alias("day")).distinct().checkpoint())
    period = days.groupBy("taxi_type").agg(F.min("day").alias("first_day"), F.max("day").alias("last_day"))
    # The days around the period bound the silence at either end.
    around = (days.select("taxi_type", "vendor_id").distinct().join(period, "taxi_type")
                  .select("taxi_type", "vendor_id", F.explode(F.array(
                      F.date_sub("first_day", 1), F.date_add("last_day", 1))).alias("day")))
    previous = F.lag("day").over(Window.partitionBy("taxi_type", "vendor_id").orderBy("day"))
    return (days.unionByName(around).withColumn("previous", previous).filter(F.datediff("day", "previous") > 1)
                .join(period, "taxi_type")
                .select("taxi_type", "vendor_id", F.date_add("previous", 1).alias("gap_start"),
                        F.date_sub("day", 1).alias("gap_end"),
                        (F.datediff("day", "previous") - 1).cast("long").alias("gap_days"),
                        (F.col("day") > F.col("last_day")).alias("still_open")))


def pooled_ride_savings(trips: DataFrame, minutes: int = POOLING_MINUTES) -> DataFrame:
    """The most rides that pairing off trips between the same two zones could save.

    Pickups in order form runs in which each follows the last within
    ``minutes``. Neighbours in a run can always share, and trips of different
    runs never can, so a run saves half its trips, rounded down. Trips are
    counted per instant first: however many two zones share, the rows put in
    order are at most one for each second of the reporting window.
    """
    zones = ["pickup_location_id", "dropoff_location_id"]
    instants = trips.groupBy(*zones, "pickup_datetime").agg(F.count(F.lit(1)).alias("n"))
    in_order = Window.partitionBy(*zones).orderBy("pickup_datetime")
    follows = F.col("pickup_datetime") <= F.lag("pickup_datetime").over(in_order) + F.expr(f"INTERVAL {minutes} MINUTES")
    runs = (instants.withColumn("opens", F.when(follows, 0).otherwise(1))
                    .withColumn("run", F.sum("opens").over(in_order))
                    .groupBy(*zones, "run").agg(F.sum("n").alias("n")))
    return (runs.groupBy(*zones).agg(F.sum("n").alias("trips"), F.sum(F.expr("n div 2")).alias("saved_rides"))
                .withColumn("saved_share", F.col("saved_rides") / F.col("trips")))


# --- the same reports as SQL, for comparison -----------------------------------

def _amounts(names: tuple[str, ...]) -> str:
    return " + ".join(f"ifnull(CAST({name} AS DECIMAL(18,3)), 0)" for name in names)


def _charges(feed: str, prefix: str, modelled: tuple[str, ...], dropped: tuple[str, ...]) -> str:
    return f"""SELECT '{feed}' AS taxi_type, CAST(date_trunc('month', {prefix}_pickup_datetime) AS DATE) AS month,
       {_amounts(("total_amount",))} AS t, {_amounts(modelled)} AS m, {_amounts(dropped)} AS d
FROM {feed}_tripdata"""


CHARGE_BALANCE_SQL = f"""
WITH x AS ({_charges("green", "lpep", MODELLED_CHARGES, ("congestion_surcharge", "cbd_congestion_fee"))}
UNION ALL
{_charges("yellow", "tpep", tuple(c for c in MODELLED_CHARGES if c != "ehail_fee"), DROPPED_FEES)})
SELECT taxi_type, month, count(*) AS trips, sum(t) AS total, sum(m) AS modelled_charges, sum(d) AS dropped_fees,
       sum(t) - sum(m) - sum(d) AS unexplained, count(*) FILTER (t <> m + d) AS unbalanced_trips
FROM x GROUP BY ALL
"""

ZONE_TRAVEL_TIMES_SQL = f"""
WITH m AS (SELECT pickup_location_id, dropoff_location_id, CAST(hour(pickup_datetime) AS INTEGER) AS hour,
                  date_diff('minute', pickup_datetime, dropoff_datetime) AS minutes FROM ({UNION_TRIPS_SQL})),
lists AS (SELECT pickup_location_id, dropoff_location_id, hour, count(*) AS trips, list_sort(list(minutes)) AS sorted
          FROM m WHERE minutes BETWEEN {SHORTEST_TRIP} AND {LONGEST_TRIP} GROUP BY ALL)
SELECT pickup_location_id, dropoff_location_id, hour, trips, sorted[(trips + 1) // 2] AS median_minutes,
       sorted[(9 * trips + 9) // 10] AS p90_minutes
FROM lists
"""

PEAK_TRIPS_UNDER_WAY_SQL = f"""
WITH t AS (SELECT taxi_type, pickup_datetime AS p, dropoff_datetime AS d FROM ({UNION_TRIPS_SQL})
           WHERE dropoff_datetime > pickup_datetime),
instants AS (SELECT taxi_type, p AS moment FROM t UNION SELECT taxi_type, date_trunc('day', p) FROM t),
counted AS (SELECT i.taxi_type, i.moment, count(t.p) AS n
            FROM instants i LEFT JOIN t ON t.taxi_type = i.taxi_type AND t.p <= i.moment AND i.moment < t.d GROUP BY ALL)
SELECT taxi_type, CAST(moment AS DATE) AS pickup_date, n AS peak_trips, moment AS peak_at FROM counted
QUALIFY row_number() OVER (PARTITION BY taxi_type, CAST(moment AS DATE) ORDER BY n DESC, moment) = 1
"""

VENDOR_GAPS_SQL = f"""
WITH days AS (SELECT DISTINCT taxi_type, vendor_id, CAST(pickup_datetime AS DATE) AS day FROM ({UNION_TRIPS_SQL})
              WHERE pickup_datetime < TIMESTAMP '{WINDOW_END}'),
period AS (SELECT taxi_type, min(day) AS a, max(day) AS b FROM days GROUP BY ALL),
silent AS (SELECT v.taxi_type, v.vendor_id, CAST(d.day AS DATE) AS day, p.b
           FROM (SELECT DISTINCT taxi_type, vendor_id FROM days) v JOIN period p USING (taxi_type),
                LATERAL (SELECT unnest(generate_series(p.a, p.b, INTERVAL 1 DAY)) AS day) d
           WHERE (v.taxi_type, v.vendor_id, CAST(d.day AS DATE)) NOT IN (SELECT (taxi_type, vendor_id, day) FROM days)),
islands AS (SELECT *, day - CAST(row_number() OVER (PARTITION BY taxi_type, vendor_id ORDER BY day) AS INTEGER) AS island FROM silent)
SELECT taxi_type, vendor_id, min(day) AS gap_start, max(day) AS gap_end, count(*) AS gap_days, max(day) = max(b) AS still_open
FROM islands GROUP BY taxi_type, vendor_id, island
"""
