"""One lasting trip fact that grows as monthly files land.

Below one root folder lie ``trips`` (each month's converted, de-duplicated
trips, stored once) and ``fact`` (parted by pickup month). Each version of the fact
names the months loaded and the newest pickup along with its files, so a month is loaded
wholly or not at all, and a run after a stop goes on with the next one.
"""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from meterline.functions import month_start, parse_day
from meterline.operators.incremental import read_table, write_partitioned
from meterline.operators.manifest import ManifestTable, joined_parts
from meterline.plans import models
from meterline.sources.landed import convert_lines, source_month_of, written_partitions

# Pickups that count, both bounds inclusive, as texts in ``WINDOW_FORMAT``.
WINDOW = ("2019-01-01", "2021-01-01")
WINDOW_FORMAT = "yyyy-MM-dd"

FEED_KEY = [*models.TRIP_KEY, "taxi_type"]


def staged_landed_trips(lines: DataFrame, window: tuple[str, str] = WINDOW) -> DataFrame:
    """Both feeds' trips inside ``window``, with the month whose files brought them.

    Of rows that share a trip key the first by file name and line stays.
    """
    converted = convert_lines(lines)
    place = ["file_name", "line_no"]

    def feed(taxi_type: str, prefix: str) -> DataFrame:
        raw = converted.filter(F.col("taxi_type") == taxi_type).withColumnsRenamed(
            {f"{end}_datetime": f"{prefix}_{end}_datetime" for end in ("pickup", "dropoff")})
        return models.stage_feed(raw, taxi_type, order=place, also=[*place, "source_month"])

    lo, hi = (parse_day(text, WINDOW_FORMAT) for text in window)
    return models.unioned_trips(feed("green", "lpep"), feed("yellow", "tpep"), lo, hi).drop(*place)


def store_new_months(spark: SparkSession, lines: DataFrame, root: str) -> None:
    """Convert the landed months that are not stored yet; months must land in date order."""
    path = f"{root}/trips"
    stored = written_partitions(spark, path, "source_month")
    month = source_month_of(F.col("file_name"))
    fresh = staged_landed_trips(lines.filter(~month.isin([F.lit(m).cast("date") for m in stored])))
    if stored:  # a trip that an earlier month brought stays with that month
        fresh = fresh.join(read_table(spark, path).select(*FEED_KEY), FEED_KEY, "left_anti")
    write_partitioned(fresh, path, "source_month", "overwrite")


def all_trips(spark: SparkSession, root: str, payments: DataFrame, zones: DataFrame,
              months: Collection[str] | None = None) -> DataFrame:
    """Fact rows of every stored month, or of some, whether loaded or not."""
    trips = read_table(spark, f"{root}/trips")
    if months is not None:
        trips = trips.filter(F.col("source_month").isin([F.lit(m).cast("date") for m in months]))
    return models.trip_facts(models.enriched_trips(trips, payments), models.location_dimension(zones))


def fact_table(spark: SparkSession, root: str) -> ManifestTable:
    """The stored fact below ``root``; its version's facts are ``months`` (loaded) and ``newest_pickup``."""
    return ManifestTable(spark, f"{root}/fact", month_start("pickup_datetime"))


def load_months(spark: SparkSession, lines: DataFrame, payments: DataFrame, zones: DataFrame,
                root: str, most: int | None = None) -> DataFrame:
    """Extend the fact below ``root`` by the landed months it lacks, in date order.

    Each month adds its trips picked up strictly after the newest pickup
    stored before it; the first takes all. Trips that come too late stay out
    (:func:`backfill_late` adds them).
    ``most`` limits the months loaded in this call; a later call goes on.
    Months already loaded add nothing. Returns the whole fact.
    """
    store_new_months(spark, lines, root)
    table = fact_table(spark, root)
    loaded = table.version().facts.get("months", [])
    for month in sorted(written_partitions(spark, f"{root}/trips", "source_month") - set(loaded))[:most]:
        base = table.version()
        mark = base.facts.get("newest_pickup")
        trips = all_trips(spark, root, payments, zones, [month]).select(*models.FACT_COLUMNS)
        if mark is not None:
            trips = trips.filter(F.col("pickup_datetime") > F.lit(mark).cast("timestamp_ntz"))
        new = table.write(trips)
        if new:
            written = spark.read.schema(trips.schema).parquet(*(f"{table.root}/{x}" for folders in new.values() for x in folders))
            mark = written.agg(F.max("pickup_datetime").cast("string")).first()[0]
        table.publish(base, joined_parts(base.parts, new), trips.schema,
                      months=[*base.facts.get("months", []), month], newest_pickup=mark)
    if table.version().schema is None:  # nothing has landed yet
        return all_trips(spark, root, payments, zones).select(*models.FACT_COLUMNS)
    return table.read()


def backfill_late(spark: SparkSession, payments: DataFrame, zones: DataFrame, root: str) -> DataFrame:
    """Add the trips of loaded months that the fact lacks because they landed too late; returns the whole fact.

    They are added to their pickup months; other months' files stay, and so do
    all stored trips. No late trip is newer than the newest pickup, so the next load is not affected.
    """
    table = fact_table(spark, root)
    version = table.version()
    late = (all_trips(spark, root, payments, zones, version.facts.get("months", []))
            .join(table.read(version).select("trip_id"), "trip_id", "left_anti").select(*models.FACT_COLUMNS))
    new = table.write(late)
    if new:
        table.publish(version, joined_parts(version.parts, new), late.schema)
    return table.read()


def compact_files(spark: SparkSession, root: str) -> DataFrame:
    """Merge small files of the fact; returns each pickup month's trips, exact charges and number of files."""
    table = fact_table(spark, root)
    table.compact()
    version = table.version()
    files = spark.createDataFrame([(month, len(sizes)) for month, sizes in table.data_files(version).items()],
                                  "month string, files long")
    return (table.read(version).groupBy(month_start("pickup_datetime").alias("month"))
                 .agg(F.count(F.lit(1)).alias("trips"),
                      F.coalesce(F.sum("total_amount"), F.lit(0)).cast("decimal(38,3)").alias("total_amount"))
                 .join(files.withColumn("month", F.col("month").cast("date")), "month"))


def late_arrivals(every_trip: DataFrame, fact: DataFrame) -> DataFrame:
    """Per pickup month and feed: all trips, and those that the incrementally loaded fact lacks."""
    present = fact.select("trip_id", F.lit(True).alias("present"))
    return (every_trip.select("trip_id", "taxi_type", month_start("pickup_datetime").alias("month"))
                      .join(present, "trip_id", "left")
                      .groupBy("month", "taxi_type")
                      .agg(F.count(F.lit(1)).alias("trips"),
                           F.count_if(F.col("present").isNull()).alias("late_trips"))
                      .withColumn("late_share", F.col("late_trips") / F.col("trips")))


def revenue_as_reported(trips: DataFrame) -> DataFrame:
    """Each pickup month's trips and revenue as known after every later landed month that changed them.

    ``trips`` are the stored trips of all landed months, however late. Sums per
    pickup month and landed month are taken first, then added up in order.
    """
    month = ["revenue_month", "taxi_type"]
    landed = (trips.filter(F.col("payment_type").isNotNull() & F.col("trip_distance").isNotNull())
                   .groupBy(month_start("pickup_datetime").alias("revenue_month"), "taxi_type",
                            F.col("source_month").cast("date").alias("as_of_month"))
                   .agg(F.count(F.lit(1)).alias("new_trips"),
                        F.sum(F.coalesce("total_amount", F.lit(0))).alias("new_revenue")))
    so_far = Window.partitionBy(*month).orderBy("as_of_month").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return landed.select(*month, "as_of_month", "new_trips", F.sum("new_trips").over(so_far).alias("trips"),
                         F.sum("new_revenue").over(so_far).cast("decimal(38,3)").alias("revenue"))
