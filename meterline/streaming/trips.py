"""Streaming trip jobs.

``raw_trips_to_fact`` stages both raw feeds as they arrive and appends fact
rows through the exact-once file sink. ``zone_revenue_stream`` keeps the
monthly zone revenue report current as fact rows stream in.
``hourly_pickups`` counts pickups per zone and hour, finalising each hour
once the event-time watermark passes it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterline.functions import (
    duration_minutes,
    exact_sum,
    mean_of,
    month_bucket,
    month_start,
    surrogate_key,
    to_money,
)
from meterline.operators.incremental import merge_into_versioned, read_published
from meterline.operators.relational import (
    conform_columns,
    filter_time_window,
    join_dimension_roles,
    lookup_with_default,
    require_non_null,
)
from meterline.plans.models import (
    ENRICHED_COLUMNS,
    FACT_COLUMNS,
    GREEN_SPEC,
    MONEY_COLUMNS,
    TRIP_KEY,
    WINDOW_END,
    WINDOW_START,
    YELLOW_SPEC,
    location_dimension,
)


def _stage_stream(raw: DataFrame, taxi_type: str) -> DataFrame:
    prefix, spec = ("lpep", GREEN_SPEC) if taxi_type == "green" else ("tpep", YELLOW_SPEC)
    keys = ["VendorID", f"{prefix}_pickup_datetime", f"{prefix}_dropoff_datetime",
            "PULocationID", "DOLocationID"]
    typed = conform_columns(require_non_null(raw, keys), spec)
    return typed.withColumn("ehail_fee", to_money("ehail_fee"))


def fact_stream(green: DataFrame, yellow: DataFrame, zones: DataFrame, payments: DataFrame,
                lo: str = WINDOW_START, hi: str = WINDOW_END) -> DataFrame:
    """Fact rows from two raw streams: the batch model's rules, row by row.

    Each feed keeps the first row seen per trip key across all micro-batches
    (streaming de-duplication state, no watermark, so rows of any lateness
    still load). The window predicate runs before de-duplication, which is
    safe because pickup time is part of the key and keeps state small.
    """
    parts = []
    for raw, feed in ((green, "green"), (yellow, "yellow")):
        staged = filter_time_window(_stage_stream(raw, feed), "pickup_datetime", lo, hi)
        parts.append(staged.dropDuplicates(TRIP_KEY))
    trips = parts[0].unionByName(parts[1])
    kept = trips.filter(F.col("payment_type").isNotNull() & F.col("trip_distance").isNotNull())
    with_id = kept.withColumn("trip_id", surrogate_key(*TRIP_KEY, "taxi_type"))
    described = lookup_with_default(with_id, payments, key="payment_type",
                                    lookup_key="payment_type", value="description",
                                    output="payment_type_description",
                                    default_value="Unknown", key_default=0)
    enriched = described.select(*ENRICHED_COLUMNS)
    zoned = join_dimension_roles(enriched, location_dimension(zones), "location_id", {
        "pickup_location_id": {"borough": "pickup_borough", "zone": "pickup_zone"},
        "dropoff_location_id": {"borough": "dropoff_borough", "zone": "dropoff_zone"},
    })
    return (zoned.withColumn("trip_duration_minutes",
                             duration_minutes("pickup_datetime", "dropoff_datetime"))
                 .select(*FACT_COLUMNS)
                 .withColumn("pickup_month", month_start("pickup_datetime")))


def run_fact_stream(spark: SparkSession, green: DataFrame, yellow: DataFrame, zones: DataFrame,
                    payments: DataFrame, fact_path: str, checkpoint: str) -> DataFrame:
    """Run the raw-to-fact stream over all available input, then return the fact.

    The Parquet file sink records every committed micro-batch in its log, and
    the checkpoint holds source offsets and de-duplication state, so a
    restart neither loses nor repeats rows.
    """
    query = (fact_stream(green, yellow, zones, payments)
             .writeStream.format("parquet").outputMode("append")
             .partitionBy("pickup_month")
             .option("checkpointLocation", checkpoint)
             .trigger(availableNow=True)
             .start(fact_path))
    query.awaitTermination()
    return spark.read.parquet(fact_path).select(*FACT_COLUMNS)


ZONE_REVENUE_KEY = ["pickup_zone", "revenue_month", "taxi_type"]


def zone_revenue_groups(fact: DataFrame) -> DataFrame:
    """Monthly zone revenue aggregates keyed by the stored zone name (NULL kept)."""
    sums = [exact_sum(c).alias(f"revenue_monthly_{'fare' if c == 'fare_amount' else c}")
            for c in MONEY_COLUMNS]
    return (fact.withColumn("revenue_month", month_bucket("pickup_datetime"))
                .groupBy(*ZONE_REVENUE_KEY)
                .agg(*sums, F.count("trip_id").alias("total_monthly_trips"),
                     mean_of("passenger_count").alias("avg_monthly_passenger_count"),
                     mean_of("trip_distance").alias("avg_monthly_trip_distance")))


def run_zone_revenue_stream(spark: SparkSession, fact_rows: DataFrame, table_root: str,
                            checkpoint: str) -> DataFrame:
    """Keep the monthly zone revenue report current from a stream of fact rows.

    Aggregation state lives in the checkpoint; each micro-batch emits only
    the groups it changed, which replace their rows in a versioned table
    (idempotent per batch id). Every month stays open to late rows. Returns
    the published report with NULL zones labelled ``Unknown Zone``.
    """
    def upsert(batch: DataFrame, batch_id: int) -> None:
        merge_into_versioned(spark, batch, table_root, ZONE_REVENUE_KEY, batch_id + 1)

    query = (zone_revenue_groups(fact_rows).writeStream.outputMode("update")
             .foreachBatch(upsert)
             .option("checkpointLocation", checkpoint)
             .trigger(availableNow=True).start())
    query.awaitTermination()
    return read_published(spark, table_root).withColumn(
        "pickup_zone", F.coalesce("pickup_zone", F.lit("Unknown Zone")))


def pickup_events(green: DataFrame, yellow: DataFrame) -> DataFrame:
    """Pickup time, zone and feed of both raw streams; ``plausible`` is false for pickups yet to come.

    The zoneless pickup time is read in the session time zone (UTC in every
    session this library builds), since watermarks need a zoned timestamp.
    """
    parts = []
    for raw, feed, prefix in ((green, "green", "lpep"), (yellow, "yellow", "tpep")):
        pickup = [c for c in raw.columns if c.lower() == f"{prefix}_pickup_datetime"][0]
        zone = [c for c in raw.columns if c.lower() == "pulocationid"][0]
        parts.append(raw.select(
            F.col(pickup).cast("timestamp").alias("event_time"),
            F.col(zone).cast("int").alias("pickup_location_id"),
            F.lit(feed).alias("taxi_type")).filter(F.col("event_time").isNotNull()))
    return parts[0].unionByName(parts[1]).withColumn("plausible", F.col("event_time") <= F.current_timestamp())


def hourly_pickups(green: DataFrame, yellow: DataFrame, lateness: str = "2 hours") -> DataFrame:
    """Pickups per zone, feed and hour, each hour final once the watermark passes it.

    Pickups dated after the moment they are read cannot have happened; they
    stay out, as one of them would carry the watermark past all hours to
    come. An hour is final, and
    written once, when the newest pickup seen is ``lateness`` past its end.
    A pickup within the allowance always counts; one arriving after its hour
    was written is dropped (Spark judges lateness against the watermark of
    the previous micro-batch, so a row may still count in the batch that
    finalises its hour).
    """
    events = pickup_events(green, yellow).filter("plausible").withWatermark("event_time", lateness)
    counts = events.groupBy(F.window("event_time", "1 hour"), "pickup_location_id", "taxi_type") \
                   .agg(F.count(F.lit(1)).alias("pickups"))
    return counts.select(
        "pickup_location_id", "taxi_type",
        F.col("window.start").cast("timestamp_ntz").alias("pickup_hour"),
        "pickups")


def run_hourly_pickups(spark: SparkSession, green: DataFrame, yellow: DataFrame, out_path: str,
                       checkpoint: str, lateness: str = "2 hours") -> DataFrame:
    """Append finalised hourly counts to a Parquet table and return it.

    Pickups dated in the future go to the table ``<out_path>_rejected`` for review.
    """
    rejected = (pickup_events(green, yellow).filter("not plausible").drop("plausible").writeStream.format("parquet")
                .option("checkpointLocation", f"{checkpoint}_rejected")
                .trigger(availableNow=True).start(f"{out_path}_rejected"))
    rejected.awaitTermination()
    query = (hourly_pickups(green, yellow, lateness).writeStream.format("parquet")
             .outputMode("append").option("checkpointLocation", checkpoint)
             .trigger(availableNow=True).start(out_path))
    query.awaitTermination()
    return spark.read.parquet(out_path)
