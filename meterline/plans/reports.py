"""Reports over the trip fact beyond the two shipped monthly reports.

Every report aggregates first and shapes afterwards: the fact is scanned once,
partial aggregation shrinks it before the shuffle, and any ranking, share or
pick happens on the small aggregated result. No report gathers a group of
trips into one task, so a pickup zone that holds a large share of all trips
costs no more than any other.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from meterline.functions import exact_sum, mean_of, month_start
from meterline.plans.models import FACT_COLUMNS, TRIP_FACTS_SQL


def _with_month(fact: DataFrame) -> DataFrame:
    return fact.withColumn("month", month_start("pickup_datetime"))


def refund_share_by_vendor_month(fact: DataFrame) -> DataFrame:
    """Trips, refunds (negative totals) and their share per vendor, month and feed."""
    return (_with_month(fact)
            .groupBy("vendor_id", "month", "taxi_type")
            .agg(F.count(F.lit(1)).alias("trips"),
                 F.count_if(F.col("total_amount") < 0).alias("refunds"))
            .withColumn("refund_share", F.col("refunds").cast("double") / F.col("trips")))


def busiest_zone_daily(fact: DataFrame) -> DataFrame:
    """Daily trips, revenue and mean distance at the busiest pickup location.

    The fact is aggregated once by location, day and feed, and that result
    checkpointed; the busiest location (most trips, ties to the smaller id) is then picked from that
    small result and its rows kept, so the heavily used location is never
    handled apart from the others.
    """
    daily = (fact
             .withColumn("pickup_date", F.to_date("pickup_datetime"))
             .groupBy("pickup_location_id", "pickup_date", "taxi_type")
             .agg(F.count(F.lit(1)).alias("trips"),
                  exact_sum("total_amount").alias("revenue"),
                  F.sum("trip_distance").alias("_distance_sum"),
                  F.count("trip_distance").alias("_distance_n"))
             .checkpoint())
    busiest = (daily.groupBy("pickup_location_id").agg(F.sum("trips").alias("_total"))
                    .orderBy(F.col("_total").desc(), F.col("pickup_location_id").asc_nulls_last())
                    .limit(1).select("pickup_location_id"))
    return (daily.join(F.broadcast(busiest), "pickup_location_id", "left_semi")
                 .withColumn("avg_distance",
                             F.try_divide(F.col("_distance_sum").cast("double"), F.col("_distance_n")))
                 .select("pickup_location_id", "pickup_date", "taxi_type", "trips",
                         "revenue", "avg_distance"))


def vendor_daily_zone_counts(fact: DataFrame) -> DataFrame:
    """Distinct pickup locations and trips per vendor, feed and day."""
    return (fact.withColumn("pickup_date", F.to_date("pickup_datetime"))
                .groupBy("vendor_id", "taxi_type", "pickup_date")
                .agg(F.count_distinct("pickup_location_id").alias("zones"),
                     F.count(F.lit(1)).alias("trips")))


def rate_code_mix(fact: DataFrame) -> DataFrame:
    """Trips and mean fare per rate code, month and feed."""
    return (_with_month(fact).groupBy("rate_code_id", "month", "taxi_type")
            .agg(F.count(F.lit(1)).alias("trips"), mean_of("fare_amount").alias("avg_fare")))


def monthly_kpis(fact: DataFrame) -> DataFrame:
    """Trips, revenue, mean distance and duration and share of negative durations."""
    return (_with_month(fact).groupBy("month", "taxi_type")
            .agg(F.count(F.lit(1)).alias("trips"),
                 exact_sum("total_amount").alias("revenue"),
                 mean_of("trip_distance").alias("avg_distance"),
                 mean_of("trip_duration_minutes").alias("avg_duration_minutes"),
                 (F.count_if(F.col("trip_duration_minutes") < 0).cast("double")
                  / F.count(F.lit(1))).alias("negative_duration_share")))


def service_zone_revenue(fact: DataFrame, locations: DataFrame) -> DataFrame:
    """Trips and revenue per pickup service zone, month and feed."""
    zones = locations.select(F.col("location_id").alias("_loc"), "service_zone")
    joined = fact.join(zones, F.col("pickup_location_id").cast("long") == F.col("_loc"), "left")
    return (_with_month(joined).groupBy("service_zone", "month", "taxi_type")
            .agg(F.count(F.lit(1)).alias("trips"), exact_sum("total_amount").alias("revenue")))


def zone_pair_flows(fact: DataFrame) -> DataFrame:
    """Trips, revenue, mean distance and duration per zone pair, month and feed."""
    return (_with_month(fact)
            .groupBy("pickup_location_id", "dropoff_location_id", "month", "taxi_type")
            .agg(F.count(F.lit(1)).alias("trips"),
                 exact_sum("total_amount").alias("revenue"),
                 mean_of("trip_distance").alias("avg_distance"),
                 mean_of("trip_duration_minutes").alias("avg_duration_minutes")))


def hourly_demand(fact: DataFrame) -> DataFrame:
    """Trips and contributing days per pickup location, ISO weekday and hour."""
    return (fact
            .withColumn("day_of_week", (F.weekday("pickup_datetime") + 1).cast("int"))
            .withColumn("hour", F.hour("pickup_datetime").cast("int"))
            .groupBy("pickup_location_id", "day_of_week", "hour")
            .agg(F.count(F.lit(1)).alias("trips"),
                 F.count_distinct(F.to_date("pickup_datetime")).alias("days")))


def top_zones_by_revenue(fact: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` pickup locations with the highest revenue per month and feed.

    Ranking runs over the aggregated revenue per location, so each window
    partition holds at most one row per location.
    """
    per_zone = (_with_month(fact).groupBy("month", "taxi_type", "pickup_location_id")
                .agg(exact_sum("total_amount").alias("revenue"),
                     F.count(F.lit(1)).alias("trips"))
                .filter(F.col("revenue").isNotNull()))
    w = Window.partitionBy("month", "taxi_type").orderBy(
        F.col("revenue").desc(), F.col("pickup_location_id").asc_nulls_last())
    return (per_zone.withColumn("rank", F.row_number().over(w))
                    .filter(F.col("rank") <= n)
                    .select("month", "taxi_type", "rank", "pickup_location_id", "revenue", "trips"))


def borough_zone_rollup(fact: DataFrame) -> DataFrame:
    """Revenue per pickup borough and zone with borough subtotals and monthly totals.

    One rollup: each row feeds its zone, borough and month level in a single
    aggregation; ``level`` tells subtotals from groups whose values are NULL.
    """
    rolled = (_with_month(fact)
              .rollup("month", "pickup_borough", "pickup_zone")
              .agg(exact_sum("total_amount").alias("revenue"),
                   F.count(F.lit(1)).alias("trips"),
                   F.grouping_id().alias("_gid")))
    level = (F.when(F.col("_gid") == 0, "zone").when(F.col("_gid") == 1, "borough")
              .when(F.col("_gid") == 3, "month"))
    return (rolled.filter(F.col("_gid") != 7)
                  .select("month", level.alias("level"), "pickup_borough", "pickup_zone",
                          "revenue", "trips"))


def payment_mix(fact: DataFrame) -> DataFrame:
    """Share of trips by payment description per month and feed."""
    counts = (_with_month(fact).groupBy("month", "taxi_type", "payment_type_description")
              .agg(F.count(F.lit(1)).alias("trips")))
    w = Window.partitionBy("month", "taxi_type")
    return counts.withColumn("share", F.col("trips") / F.sum("trips").over(w))


def tip_rate(fact: DataFrame) -> DataFrame:
    """Mean tip percentage of card trips with a positive fare per location and month."""
    card = fact.filter((F.col("payment_type") == 1) & (F.col("fare_amount") > 0)
                       & F.col("tip_amount").isNotNull())
    return (_with_month(card).groupBy("pickup_location_id", "month")
            .agg(F.count(F.lit(1)).alias("trips"),
                 F.avg(F.col("tip_amount").cast("double") * 100
                       / F.col("fare_amount").cast("double")).alias("avg_tip_pct")))


def fare_per_mile_outliers(fact: DataFrame, low: float = 0.5, high: float = 100.0,
                           min_distance: float = 0.1) -> DataFrame:
    """Trips whose fare per mile is below ``low`` or above ``high``."""
    fpm = F.try_divide(F.col("fare_amount").cast("double"), F.col("trip_distance").cast("double"))
    return (fact.filter((F.col("trip_distance") >= min_distance) & F.col("fare_amount").isNotNull())
                .select("trip_id", "taxi_type", "trip_distance", "fare_amount",
                        fpm.alias("fare_per_mile"))
                .filter((F.col("fare_per_mile") < low) | (F.col("fare_per_mile") > high)))


# Duration buckets in minutes: (label, lower bound inclusive); the first
# bucket holds every negative duration.
DURATION_BUCKETS = [("0", 0), ("1-4", 1), ("5-9", 5), ("10-19", 10), ("20-29", 20),
                    ("30-59", 30), ("60-179", 60), ("180+", 180)]


def duration_histogram(fact: DataFrame) -> DataFrame:
    """Trips per fixed duration bucket and feed."""
    d = F.col("trip_duration_minutes")
    bucket = F.when(d < 0, "negative")
    for (label, lower), nxt in zip(DURATION_BUCKETS, DURATION_BUCKETS[1:] + [(None, None)]):
        cond = d >= lower if nxt[1] is None else (d >= lower) & (d < nxt[1])
        bucket = bucket.when(cond, label)
    return (fact.withColumn("bucket", bucket).groupBy("taxi_type", "bucket")
                .agg(F.count(F.lit(1)).alias("trips")))


def approx_fare_quantiles(fact: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate median and 90th percentile fare per pickup location and month.

    Each quantile is an actual fare of the group whose rank is within
    ``n / accuracy`` of the target; the sketches merge map-side, so a large
    group costs a bounded sketch rather than a sort of its rows.
    """
    q = F.percentile_approx("fare_amount", [0.5, 0.9], accuracy)
    return (_with_month(fact.filter(F.col("fare_amount").isNotNull()))
            .groupBy("pickup_location_id", "month")
            .agg(F.count(F.lit(1)).alias("trips"), q.alias("_q"))
            .select("pickup_location_id", "month", "trips",
                    F.col("_q")[0].alias("fare_p50"), F.col("_q")[1].alias("fare_p90")))


def high_water_mark(fact: DataFrame, col: str = "pickup_datetime") -> DataFrame:
    """One row: the greatest value of ``col``; NULL on an empty table."""
    return fact.agg(F.max(col).alias(f"max_{col}"))


def preview(fact: DataFrame, n: int = 50) -> DataFrame:
    """Any ``n`` rows of a table, unchanged."""
    return fact.select(*[c for c in FACT_COLUMNS if c in fact.columns]).limit(n)


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB dialect) for the reports whose result is fully fixed.

_F = f"WITH f AS ({TRIP_FACTS_SQL})"
_MONTH = "CAST(date_trunc('month', pickup_datetime) AS DATE)"

REFUND_RATE_BY_VENDOR_MONTH_SQL = f"""{_F}
SELECT vendor_id, {_MONTH} AS month, taxi_type, count(*) AS trips,
       count(*) FILTER (WHERE total_amount < 0) AS refunds,
       CAST(count(*) FILTER (WHERE total_amount < 0) AS DOUBLE) / count(*) AS refund_share
FROM f GROUP BY 1, 2, 3
"""

BUSIEST_ZONE_DAILY_SUMMARY_SQL = f"""{_F},
top AS (SELECT pickup_location_id FROM f GROUP BY 1
        ORDER BY count(*) DESC, pickup_location_id ASC NULLS LAST LIMIT 1)
SELECT f.pickup_location_id, CAST(pickup_datetime AS DATE) AS pickup_date, taxi_type,
       count(*) AS trips, CAST(sum(total_amount) AS DECIMAL(38,3)) AS revenue,
       avg(trip_distance) AS avg_distance
FROM f JOIN top ON f.pickup_location_id = top.pickup_location_id
GROUP BY 1, 2, 3
"""

VENDOR_DAILY_ACTIVE_ZONES_SQL = f"""{_F}
SELECT vendor_id, taxi_type, CAST(pickup_datetime AS DATE) AS pickup_date,
       count(DISTINCT pickup_location_id) AS zones, count(*) AS trips
FROM f GROUP BY 1, 2, 3
"""

RATE_CODE_MONTHLY_MIX_SQL = f"""{_F}
SELECT rate_code_id, {_MONTH} AS month, taxi_type, count(*) AS trips,
       avg(fare_amount) AS avg_fare
FROM f GROUP BY 1, 2, 3
"""

MONTHLY_TRIP_KPIS_SQL = f"""{_F}
SELECT {_MONTH} AS month, taxi_type, count(*) AS trips,
       CAST(sum(total_amount) AS DECIMAL(38,3)) AS revenue,
       avg(trip_distance) AS avg_distance, avg(trip_duration_minutes) AS avg_duration_minutes,
       CAST(count(*) FILTER (WHERE trip_duration_minutes < 0) AS DOUBLE) / count(*)
           AS negative_duration_share
FROM f GROUP BY 1, 2
"""

SERVICE_ZONE_MONTHLY_REVENUE_SQL = f"""{_F}
SELECT z.service_zone, {_MONTH} AS month, taxi_type, count(*) AS trips,
       CAST(sum(total_amount) AS DECIMAL(38,3)) AS revenue
FROM f LEFT JOIN taxi_zone_lookup z ON f.pickup_location_id = z.LocationID
GROUP BY 1, 2, 3
"""

ZONE_PAIR_MONTHLY_FLOWS_SQL = f"""{_F}
SELECT pickup_location_id, dropoff_location_id, {_MONTH} AS month, taxi_type,
       count(*) AS trips, CAST(sum(total_amount) AS DECIMAL(38,3)) AS revenue,
       avg(trip_distance) AS avg_distance, avg(trip_duration_minutes) AS avg_duration_minutes
FROM f GROUP BY 1, 2, 3, 4
"""

HOURLY_DEMAND_BY_ZONE_SQL = f"""{_F}
SELECT pickup_location_id, CAST(isodow(pickup_datetime) AS INTEGER) AS day_of_week,
       CAST(hour(pickup_datetime) AS INTEGER) AS hour, count(*) AS trips,
       count(DISTINCT CAST(pickup_datetime AS DATE)) AS days
FROM f GROUP BY 1, 2, 3
"""

TOP_PICKUP_ZONES_BY_REVENUE_SQL = f"""{_F},
z AS (SELECT {_MONTH} AS month, taxi_type, pickup_location_id,
             CAST(sum(total_amount) AS DECIMAL(38,3)) AS revenue, count(*) AS trips
      FROM f GROUP BY 1, 2, 3)
SELECT month, taxi_type, CAST(rank AS INTEGER) AS rank, pickup_location_id, revenue, trips FROM (
    SELECT *, row_number() OVER (PARTITION BY month, taxi_type
                                 ORDER BY revenue DESC, pickup_location_id ASC NULLS LAST) AS rank
    FROM z WHERE revenue IS NOT NULL)
WHERE rank <= 10
"""

BOROUGH_ZONE_REVENUE_ROLLUP_SQL = f"""{_F}
SELECT month, CASE grouping(pickup_borough, pickup_zone) WHEN 0 THEN 'zone'
                   WHEN 1 THEN 'borough' ELSE 'month' END AS level,
       pickup_borough, pickup_zone,
       CAST(sum(total_amount) AS DECIMAL(38,3)) AS revenue, count(*) AS trips
FROM (SELECT *, {_MONTH} AS month FROM f)
GROUP BY GROUPING SETS ((month, pickup_borough, pickup_zone), (month, pickup_borough), (month))
"""

PAYMENT_MIX_BY_MONTH_SQL = f"""{_F}
SELECT month, taxi_type, payment_type_description, trips,
       CAST(trips AS DOUBLE) / sum(trips) OVER (PARTITION BY month, taxi_type) AS share
FROM (SELECT {_MONTH} AS month, taxi_type, payment_type_description, count(*) AS trips
      FROM f GROUP BY 1, 2, 3)
"""

TIP_RATE_BY_ZONE_MONTH_SQL = f"""{_F}
SELECT pickup_location_id, {_MONTH} AS month, count(*) AS trips,
       avg(CAST(tip_amount AS DOUBLE) * 100 / CAST(fare_amount AS DOUBLE)) AS avg_tip_pct
FROM f WHERE payment_type = 1 AND fare_amount > 0 AND tip_amount IS NOT NULL
GROUP BY 1, 2
"""

FARE_PER_MILE_OUTLIERS_SQL = f"""{_F}
SELECT trip_id, taxi_type, trip_distance, fare_amount, fare_per_mile FROM (
    SELECT *, CAST(fare_amount AS DOUBLE) / CAST(trip_distance AS DOUBLE) AS fare_per_mile
    FROM f WHERE trip_distance >= 0.1 AND fare_amount IS NOT NULL)
WHERE fare_per_mile < 0.5 OR fare_per_mile > 100
"""

TRIP_DURATION_HISTOGRAM_SQL = f"""{_F}
SELECT taxi_type, CASE
        WHEN trip_duration_minutes < 0 THEN 'negative'
        WHEN trip_duration_minutes = 0 THEN '0'
        WHEN trip_duration_minutes < 5 THEN '1-4'
        WHEN trip_duration_minutes < 10 THEN '5-9'
        WHEN trip_duration_minutes < 20 THEN '10-19'
        WHEN trip_duration_minutes < 30 THEN '20-29'
        WHEN trip_duration_minutes < 60 THEN '30-59'
        WHEN trip_duration_minutes < 180 THEN '60-179'
        ELSE '180+' END AS bucket, count(*) AS trips
FROM f GROUP BY 1, 2
"""

FACT_HIGH_WATER_MARK_SQL = f"""{_F}
SELECT max(pickup_datetime) AS max_pickup_datetime FROM f
"""
