"""Runnable jobs: each takes a session and the folder holding the source
tables, and returns the job's result as a DataFrame.

Jobs that only read return a lazy DataFrame over the sources. Jobs that
maintain tables (dimensions, the fact, incremental loads, upserts, versioned
totals, conversions) write below a fresh folder in the session's checkpoint
folder (``spark.checkpoint.dir``), shared by all executors, and return what
they wrote, read back.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from meterline.functions import month_start, to_money
from meterline.operators.incremental import (
    append_with_new_columns,
    full_refresh,
    incremental_load,
    read_evolved,
    read_table,
)
from meterline.operators.manifest import ManifestTable
from meterline.operators.relational import enforce_not_null
from meterline.plans import analytics, devices, landed_fact, models, operations, quality, release, reports
from meterline.session import checkpoint_root, new_workspace
from meterline.sources import landed
from meterline.sources.files import publish_table
from meterline.sources.feeds import (
    DEVICE_ACTIVITY,
    DEVICE_TOTALS,
    GREEN,
    LANDED_CSV,
    PAYMENTS,
    YELLOW,
    ZONES,
    TripSources,
    read_table as read_source,
    table_path,
)
from meterline.streaming import devices as stream_devices
from meterline.streaming import landed as stream_landed
from meterline.streaming import trips as stream_trips
from meterline.streaming.sources import read_parquet_stream

FACT_PARTITION = "pickup_month"


def _sources(spark: SparkSession, folder: str) -> TripSources:
    return TripSources.from_folder(spark, folder)


def _fact(spark: SparkSession, folder: str) -> DataFrame:
    return models.build_fact(_sources(spark, folder))


def _vendors(spark: SparkSession, sources: TripSources) -> DataFrame:
    """The vendor dimension, stored first so that joins to it can rely on its size."""
    return publish_table(models.vendor_dimension_from_raw(sources), f"{new_workspace(spark, 'vendors')}/dim_vendors")


def _stored_fact(spark: SparkSession, folder: str) -> DataFrame:
    """The fact, written first, for jobs that read it several times."""
    return publish_table(_fact(spark, folder), f"{new_workspace(spark, 'fact')}/fct_trips")


def _month_of_pickup():
    return month_start("pickup_datetime")


def _read_fact(spark: SparkSession, path: str) -> DataFrame:
    return read_table(spark, path).select(*models.FACT_COLUMNS)


# --- models ------------------------------------------------------------------

def stage_green_trips(spark: SparkSession, folder: str) -> DataFrame:
    """Typed, key-filtered green trips, one row per trip key."""
    return models.staged_green(read_source(spark, folder, GREEN))


def stage_yellow_trips(spark: SparkSession, folder: str) -> DataFrame:
    """Typed, key-filtered yellow trips, one row per trip key; green-only columns are constants."""
    return models.staged_yellow(read_source(spark, folder, YELLOW))


def union_trips_in_window(spark: SparkSession, folder: str) -> DataFrame:
    """Both staged feeds inside the reporting window, stacked."""
    s = _sources(spark, folder)
    return models.unioned_trips(models.staged_green(s.green), models.staged_yellow(s.yellow))


def enrich_trips(spark: SparkSession, folder: str) -> DataFrame:
    """Window trips with a surrogate trip id and payment description.

    Rows without a payment type or a distance are dropped.
    """
    s = _sources(spark, folder)
    trips = models.unioned_trips(models.staged_green(s.green), models.staged_yellow(s.yellow))
    return models.enriched_trips(trips, s.payments)


def _replaced(spark: SparkSession, rows: DataFrame, name: str, target: str | None, part: Column | None = None) -> DataFrame:
    """Replace the stored table ``name`` in one step; without a lasting ``target`` folder it is new."""
    table = ManifestTable(spark, f"{target or new_workspace(spark, name)}/{name}", F.lit("all") if part is None else part)
    table.replace(rows)
    return table.read()


def build_location_dimension(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """Write the zone dimension as a table; in a lasting ``target`` folder it replaces the previous version."""
    return _replaced(spark, models.location_dimension(read_source(spark, folder, ZONES)), "dim_locations", target)


def build_vendor_dimension(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """Write the vendor dimension as a table; ``vendor_id`` must be a non-null int.

    In a lasting ``target`` folder it replaces the previous version.
    """
    dim = models.vendor_dimension_from_raw(_sources(spark, folder))
    dim = enforce_not_null(dim.withColumn("vendor_id", F.col("vendor_id").cast("int")), "vendor_id")
    return _replaced(spark, dim, "dim_vendors", target)


def write_fact(fact: DataFrame, path: str) -> None:
    """Replace the fact table at ``path``, partitioned by pickup month."""
    full_refresh(fact, path, FACT_PARTITION, _month_of_pickup())


def build_trip_facts(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """Fully rebuild the fact table, partitioned by pickup month.

    In a lasting ``target`` folder it replaces the previous contents.
    """
    return _replaced(spark, _fact(spark, folder), "fct_trips", target, _month_of_pickup())


def daily_avg_fares(spark: SparkSession, folder: str) -> DataFrame:
    """Mean fare, total and per-trip fare share of valid trips per vendor name, feed and day."""
    s = _sources(spark, folder)
    return models.daily_fares(models.build_fact(s), _vendors(spark, s))


def monthly_revenue_per_location(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly charge sums, trips and means per pickup zone name and feed."""
    return models.monthly_zone_revenue(_fact(spark, folder))


def monthly_day_type_avg(spark: SparkSession, folder: str) -> DataFrame:
    """Weekend and workday means of the daily means per vendor name, feed and month.

    As the report ships: days of the other type count as zero.
    """
    return models.monthly_day_type_fares(daily_avg_fares(spark, folder))


def day_type_true_means(spark: SparkSession, folder: str) -> DataFrame:
    """Weekend and workday means over days of each type only, with true fare ratios."""
    return models.monthly_day_type_fares(daily_avg_fares(spark, folder), zero_fill=False,
                                         true_ratio=True)


def build_all_models(spark: SparkSession, folder: str) -> DataFrame:
    """Build every model after its inputs: dimensions and fact as tables, the
    rest as views over them; one row per relation with its row count. The staged
    trips, which five relations read, are stored once below their views.

    A relation whose build fails is reported with no count, and relations
    depending on it are not built.
    """
    root = new_workspace(spark, "models")
    s = _sources(spark, folder)
    built: dict[str, DataFrame] = {}
    failed: set[str] = set()

    def table(df: DataFrame, name: str, partition: str | None = None) -> DataFrame:
        path = f"{root}/{name}"
        if partition:
            write_fact(df, path)
            return _read_fact(spark, path)
        df.write.mode("overwrite").parquet(path)
        return spark.read.parquet(path)

    def view(df: DataFrame, name: str) -> DataFrame:
        df.createOrReplaceTempView(name)
        return spark.table(name)

    plan = [
        ("stg_green_tripdata", "view", [], lambda: view(table(models.staged_green(s.green), "stg_green_tripdata"), "stg_green_tripdata")),
        ("stg_yellow_tripdata", "view", [], lambda: view(table(models.staged_yellow(s.yellow), "stg_yellow_tripdata"), "stg_yellow_tripdata")),
        ("int_trips_unioned", "view", ["stg_green_tripdata", "stg_yellow_tripdata"],
         lambda: view(models.unioned_trips(built["stg_green_tripdata"], built["stg_yellow_tripdata"]),
                      "int_trips_unioned")),
        ("int_trips", "view", ["int_trips_unioned"],
         lambda: view(models.enriched_trips(built["int_trips_unioned"], s.payments), "int_trips")),
        ("dim_locations", "table", [], lambda: table(models.location_dimension(s.zones), "dim_locations")),
        ("dim_vendors", "table", ["int_trips_unioned"],
         lambda: table(models.vendor_dimension(built["int_trips_unioned"]), "dim_vendors")),
        ("fct_trips", "table", ["int_trips", "dim_locations"],
         lambda: table(models.trip_facts(built["int_trips"], built["dim_locations"]), "fct_trips",
                       FACT_PARTITION)),
        ("int_daily_avg_fare", "view", ["fct_trips", "dim_vendors"],
         lambda: view(models.daily_fares(built["fct_trips"], built["dim_vendors"]), "int_daily_avg_fare")),
        ("monthly_revenue_per_location", "view", ["fct_trips"],
         lambda: view(models.monthly_zone_revenue(built["fct_trips"]), "monthly_revenue_per_location")),
        ("monthly_day_type_avg", "view", ["int_daily_avg_fare"],
         lambda: view(models.monthly_day_type_fares(built["int_daily_avg_fare"]), "monthly_day_type_avg")),
    ]
    rows = []
    for name, kind, inputs, build in plan:
        if any(i in failed for i in inputs):
            failed.add(name)
            rows.append((name, kind, None))
            continue
        try:
            built[name] = build()
            rows.append((name, kind, built[name].count()))
        except Exception:
            failed.add(name)
            rows.append((name, kind, None))
    return spark.createDataFrame(rows, "relation string, kind string, row_count long")


# --- incremental maintenance of the fact ---------------------------------------

def _first_run_rows(fact: DataFrame) -> DataFrame:
    p = F.col("pickup_datetime")
    return fact.filter(((F.col("taxi_type") == "yellow") & (p < F.lit("2025-07-01").cast("timestamp_ntz")))
                       | ((F.col("taxi_type") == "green") & (p < F.lit("2025-06-01").cast("timestamp_ntz"))))


def run_incremental_loads(spark: SparkSession, fact: DataFrame, path: str) -> None:
    """Two incremental runs: an early cut of the trips, then all of them."""
    incremental_load(spark, _first_run_rows(fact), path, "pickup_datetime", FACT_PARTITION,
                     _month_of_pickup())
    incremental_load(spark, fact, path, "pickup_datetime", FACT_PARTITION, _month_of_pickup())


def load_trip_facts_incremental(spark: SparkSession, folder: str) -> DataFrame:
    """Incremental fact loads: a first run, then a run appending rows past the mark."""
    path = f"{new_workspace(spark, 'fct_incremental')}/fct_trips"
    run_incremental_loads(spark, _stored_fact(spark, folder), path)
    return _read_fact(spark, path)


def full_refresh_trip_facts(spark: SparkSession, folder: str) -> DataFrame:
    """Rebuild the incrementally loaded fact from all trips."""
    fact = _stored_fact(spark, folder)
    path = f"{new_workspace(spark, 'fct_refresh')}/fct_trips"
    run_incremental_loads(spark, fact, path)
    write_fact(fact, path)
    return _read_fact(spark, path)


def upsert_trip_facts_by_key(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert March and April 2025 trips, with corrected charges, into a fact lacking April."""
    fact = _stored_fact(spark, folder)
    month = _month_of_pickup()
    april, march = F.lit("2025-04-01").cast("date"), F.lit("2025-03-01").cast("date")
    table = ManifestTable(spark, f"{new_workspace(spark, 'fct_upsert')}/fct_trips", month)
    table.replace(fact.filter(month != april))
    table.upsert(fact.filter(month.isin(march, april))
                     .withColumn("fare_amount", to_money(F.col("fare_amount") + F.lit(1)))
                     .withColumn("total_amount", to_money(F.col("total_amount") + F.lit(1))), ["trip_id"])
    return table.read()


def evolve_fact_schema(spark: SparkSession, folder: str) -> DataFrame:
    """Append a batch that adds ``pickup_hour`` and lacks ``trip_type``."""
    fact = _stored_fact(spark, folder)
    cut = F.lit("2025-07-01").cast("timestamp_ntz")
    path = f"{new_workspace(spark, 'fct_evolve')}/fct_trips"
    append_with_new_columns(fact.filter(F.col("pickup_datetime") < cut), path, FACT_PARTITION,
                            _month_of_pickup())
    second = (fact.filter(F.col("pickup_datetime") >= cut).drop("trip_type")
                  .withColumn("pickup_hour", F.hour("pickup_datetime").cast("int")))
    append_with_new_columns(second, path, FACT_PARTITION, _month_of_pickup())
    return read_evolved(spark, path, [*models.FACT_COLUMNS, "pickup_hour"]).drop(FACT_PARTITION)


def fact_high_water_mark(spark: SparkSession, folder: str) -> DataFrame:
    """The latest pickup stored in the fact: the mark incremental loads compare against."""
    return reports.high_water_mark(_fact(spark, folder))


# --- reports -----------------------------------------------------------------

def preview_fact_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Any 50 rows of the fact, for a quick look."""
    return reports.preview(_fact(spark, folder))


def refund_rate_by_vendor_month(spark: SparkSession, folder: str) -> DataFrame:
    """Trips, refunds and refund share per vendor, month and feed."""
    return reports.refund_share_by_vendor_month(_fact(spark, folder))


def busiest_zone_daily_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Daily trips, revenue and mean distance at the pickup location with the most trips."""
    checkpoint_root(spark)
    return reports.busiest_zone_daily(_fact(spark, folder))


def vendor_daily_active_zones(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct pickup locations and trips per vendor, feed and day."""
    return reports.vendor_daily_zone_counts(_fact(spark, folder))


def rate_code_monthly_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Trips and mean fare per rate code, month and feed."""
    return reports.rate_code_mix(_fact(spark, folder))


def monthly_trip_kpis(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly trips, revenue, mean distance and duration and share of negative durations per feed."""
    return reports.monthly_kpis(_fact(spark, folder))


def service_zone_monthly_revenue(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly trips and revenue per pickup service zone and feed."""
    s = _sources(spark, folder)
    return reports.service_zone_revenue(models.build_fact(s), models.location_dimension(s.zones))


def zone_pair_monthly_flows(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly trips, revenue, mean distance and duration per pickup and drop-off location pair and feed."""
    return reports.zone_pair_flows(_fact(spark, folder))


def hourly_demand_by_zone(spark: SparkSession, folder: str) -> DataFrame:
    """Trips and contributing days per pickup location, ISO weekday and hour."""
    return reports.hourly_demand(_fact(spark, folder))


def top_pickup_zones_by_revenue(spark: SparkSession, folder: str) -> DataFrame:
    """The ten pickup locations with the highest revenue per month and feed."""
    return reports.top_zones_by_revenue(_fact(spark, folder))


def borough_zone_revenue_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly revenue by pickup borough and zone, with borough subtotals and monthly totals."""
    return reports.borough_zone_rollup(_fact(spark, folder))


def payment_mix_by_month(spark: SparkSession, folder: str) -> DataFrame:
    """Share of trips by payment description per month and feed."""
    return reports.payment_mix(_fact(spark, folder))


def tip_rate_by_zone_month(spark: SparkSession, folder: str) -> DataFrame:
    """Mean tip percentage of card trips with a positive fare per pickup location and month."""
    return reports.tip_rate(_fact(spark, folder))


def fare_per_mile_outliers(spark: SparkSession, folder: str) -> DataFrame:
    """Trips whose fare per mile is below 0.5 or above 100, for review."""
    return reports.fare_per_mile_outliers(_fact(spark, folder))


def trip_duration_histogram(spark: SparkSession, folder: str) -> DataFrame:
    """Trips per fixed duration bucket and feed."""
    return reports.duration_histogram(_fact(spark, folder))


def approx_fare_quantiles_by_zone_month(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate median and 90th percentile fare per pickup location and month."""
    return reports.approx_fare_quantiles(_fact(spark, folder))


# --- quality -----------------------------------------------------------------

def profile_columns(spark: SparkSession, folder: str) -> DataFrame:
    """Each raw yellow column's position, name, type, rows and NULL count."""
    return quality.profile_columns(read_source(spark, folder, YELLOW))


def unpivot_trip_columns(spark: SparkSession, folder: str) -> DataFrame:
    """Every non-NULL cell of the raw green feed as (column name, value as text)."""
    return quality.unpivot_columns(read_source(spark, folder, GREEN))


def trip_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Whole raw yellow rows occurring more than once, with their counts."""
    return quality.duplicate_rows(read_source(spark, folder, YELLOW))


def reconcile_stage_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Row and distinct-row counts at each stage from the raw feeds to the fact."""
    root = new_workspace(spark, "staged")
    return quality.stage_reconciliation(
        _sources(spark, folder), publish_table(stage_green_trips(spark, folder), f"{root}/green"),
        publish_table(stage_yellow_trips(spark, folder), f"{root}/yellow"))


def lookup_key_uniqueness(spark: SparkSession, folder: str) -> DataFrame:
    """Repeated keys in the two lookups, which would multiply trips in joins."""
    return quality.lookup_key_repeats([
        (ZONES, read_source(spark, folder, ZONES), "LocationID"),
        (PAYMENTS, read_source(spark, folder, PAYMENTS), "payment_type")])


def dropped_rows_by_reason(spark: SparkSession, folder: str) -> DataFrame:
    """Per feed, the rows each rule removes on the way to the fact, and the rows loaded."""
    return quality.dropped_rows_by_reason(_sources(spark, folder))


def run_quality_tests(spark: SparkSession, folder: str) -> DataFrame:
    """Every declared data test with its failure count and pass or error status."""
    sources = _sources(spark, folder)
    return quality.quality_report(sources.yellow, _stored_fact(spark, folder), _vendors(spark, sources))


FRESHNESS_AS_OF = "2026-04-01 00:00:00"


def source_freshness(spark: SparkSession, folder: str, as_of: str = FRESHNESS_AS_OF) -> DataFrame:
    """Age of each raw feed's newest pickup against ``as_of``, graded pass, warn or error."""
    return quality.source_freshness([
        (YELLOW, read_source(spark, folder, YELLOW), "tpep_pickup_datetime"),
        (GREEN, read_source(spark, folder, GREEN), "lpep_pickup_datetime")], as_of)


def helix_day_type_audit(spark: SparkSession, folder: str) -> DataFrame:
    """The day-type report for vendor Helix alone, with true fare ratios; any row fails the test."""
    return quality.helix_audit(daily_avg_fares(spark, folder))


def raw_vendor_not_null_violations(spark: SparkSession, folder: str) -> DataFrame:
    """Raw yellow rows without a vendor id."""
    return quality.raw_vendor_not_null(read_source(spark, folder, YELLOW))


def trip_id_unique_violations(spark: SparkSession, folder: str) -> DataFrame:
    """Trip ids occurring more than once in the fact."""
    return quality.check_unique(_fact(spark, folder), "trip_id")


def fact_vendor_relationship_violations(spark: SparkSession, folder: str) -> DataFrame:
    """Fact rows whose vendor id is missing from the vendor dimension."""
    s = _sources(spark, folder)
    return quality.check_relationship(models.build_fact(s), _vendors(spark, s),
                                      "vendor_id").select("trip_id", "vendor_id")


def fact_vendor_accepted_values(spark: SparkSession, folder: str) -> DataFrame:
    """Vendor ids in the fact outside 1, 2, 6 and 7, with row counts."""
    return quality.check_accepted_values(_fact(spark, folder), "vendor_id",
                                         quality.ACCEPTED_VENDOR_IDS)


def unknown_value_warnings(spark: SparkSession, folder: str) -> DataFrame:
    """Fact rows whose label columns hold exactly the lower-case value 'unknown'."""
    return quality.check_unknown(_fact(spark, folder),
                                 ["payment_type_description", "pickup_zone", "dropoff_zone"])


def negative_fare_yellow_trips(spark: SparkSession, folder: str) -> DataFrame:
    """Staged yellow trips with a negative fare: key and charge columns."""
    return quality.negative_fare_trips(stage_yellow_trips(spark, folder))


def vendors_with_payments(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct vendors among fact trips carrying a payment type."""
    return quality.vendors_with_payments(_fact(spark, folder))


def dim_vendors_contract_check(spark: SparkSession, folder: str) -> DataFrame:
    """The vendor dimension against its contract: vendor_id is a non-null int."""
    return quality.vendor_contract(models.vendor_dimension_from_raw(_sources(spark, folder)))


def duplicate_key_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    """Trip keys repeated within a raw feed whose rows differ: where de-duplication must choose."""
    return quality.duplicate_key_conflicts(_sources(spark, folder))


def zone_label_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    """Zone lookup ids whose names collide once blanks, case and Unicode composition are ignored."""
    return quality.zone_label_conflicts(read_source(spark, folder, ZONES))


def location_coverage_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Location ids used by raw trips but missing from the zone lookup, with trip counts per role and feed."""
    return quality.location_coverage_gaps(_sources(spark, folder))


def quarantine_faulty_trips(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """Set raw trips aside that the models drop or the tests reject, with every reason, and store the rest for the models."""
    _, faulty = release.split_faulty(spark, _sources(spark, folder), target or new_workspace(spark, "quarantine"))
    return release.faulty_trips(faulty)


def publish_models_after_tests(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """Release the models twice, from sound trips and then from all, publishing only tables that pass their tests.

    One row per run and relation: whether the run replaced it, and the rows readers then find.
    """
    root = target or new_workspace(spark, "release")
    sources = _sources(spark, folder)
    sound, _ = release.split_faulty(spark, sources, new_workspace(spark, "quarantine"))
    rows = []
    for run, trips in enumerate((sound, sources), start=1):
        published = release.release_models(spark, trips, root)
        rows += [(run, name, published.get(name), n) for name, n in release.readable_rows(spark, root).items()]
    return spark.createDataFrame(rows, "run int, relation string, published boolean, row_count long")


def vendor_reporting_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Days on which a vendor sent no trips while its feed was running."""
    checkpoint_root(spark)
    return operations.vendor_gaps(models.window_trip_keys(_sources(spark, folder)))


def pooled_ride_savings(spark: SparkSession, folder: str) -> DataFrame:
    """Rides that pooling would save between every two zones."""
    return operations.pooled_ride_savings(models.window_trip_keys(_sources(spark, folder)).distinct())


# --- landed CSV files ----------------------------------------------------------

def infer_csv_column_types(spark: SparkSession, folder: str) -> DataFrame:
    """Each landed CSV file's column types, sniffed from its values."""
    return landed.infer_column_types(read_source(spark, folder, LANDED_CSV))


def csv_schema_drift_report(spark: SparkSession, folder: str) -> DataFrame:
    """How each landed file's header differs from the previous file of its feed."""
    return landed.schema_drift(read_source(spark, folder, LANDED_CSV))


def ingest_landed_csv(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """Convert landed files into raw feed tables by month and register them.

    With a lasting ``target`` folder, later runs convert only months it lacks.
    """
    root = target or new_workspace(spark, "raw_ingest")
    converted = landed.ingest_landed(spark, read_source(spark, folder, LANDED_CSV), root,
                                     database=f"raw_{uuid.uuid5(uuid.NAMESPACE_URL, root).hex[:12]}")
    return landed.read_converted(spark, root, sorted(converted))


def load_landed_months_to_fact(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """Load landed months into one trip fact, each adding trips newer than those stored.

    With a lasting ``target`` folder, later runs load only months it lacks.
    """
    return landed_fact.load_months(
        spark, read_source(spark, folder, LANDED_CSV), read_source(spark, folder, PAYMENTS),
        read_source(spark, folder, ZONES), target or new_workspace(spark, "landed_fact"))


def backfill_late_trips(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """Load the landed months and add the trips that came too late for them; returns the repaired fact."""
    root = target or new_workspace(spark, "landed_fact")
    load_landed_months_to_fact(spark, folder, root)
    return landed_fact.backfill_late(spark, read_source(spark, folder, PAYMENTS), read_source(spark, folder, ZONES), root)


def compact_trip_fact_files(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """Load the landed months and merge the small files this leaves; trips, charges and files per month."""
    root = target or new_workspace(spark, "landed_fact")
    load_landed_months_to_fact(spark, folder, root)
    return landed_fact.compact_files(spark, root)


def late_arrivals_by_month(spark: SparkSession, folder: str) -> DataFrame:
    """Trips per pickup month that the month-by-month load misses because they landed too late."""
    root = new_workspace(spark, "landed_fact")
    fact = load_landed_months_to_fact(spark, folder, root)
    every_trip = landed_fact.all_trips(spark, root, read_source(spark, folder, PAYMENTS),
                                       read_source(spark, folder, ZONES))
    return landed_fact.late_arrivals(every_trip, fact)


def monthly_revenue_as_reported(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """How each month's trips and revenue grew as later landed months brought trips it had missed."""
    root = target or new_workspace(spark, "landed_fact")
    landed_fact.store_new_months(spark, read_source(spark, folder, LANDED_CSV), root)
    return landed_fact.revenue_as_reported(read_table(spark, f"{root}/trips"))


# --- device telemetry ------------------------------------------------------------

def _activity(spark: SparkSession, folder: str) -> DataFrame:
    return read_source(spark, folder, DEVICE_ACTIVITY)


def _totals(spark: SparkSession, folder: str) -> DataFrame:
    return read_source(spark, folder, DEVICE_TOTALS)


def count_distinct_active_days(spark: SparkSession, folder: str) -> DataFrame:
    """Exact distinct active days per device id and model."""
    return devices.count_distinct_days(_activity(spark, folder))


def weekly_active_devices_by_model(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct device ids and pings per device model and activity week."""
    return devices.weekly_active_devices(_activity(spark, folder))


def approx_distinct_devices_by_model_week(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated distinct device ids per device model and activity week."""
    return devices.approx_weekly_active_devices(_activity(spark, folder))


def device_weekly_retention(spark: SparkSession, folder: str) -> DataFrame:
    """Weekly cohorts: of the devices first seen in a week, how many are active each later week."""
    return devices.weekly_retention(_activity(spark, folder))


def late_activity_by_week(spark: SparkSession, folder: str) -> DataFrame:
    """Per telemetry batch: rows, late rows, rows dated a week ahead and devices."""
    return devices.late_activity(_activity(spark, folder))


def reaggregate_device_day_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Totals rebuilt from stored totals plus one per activity row (the full recompute)."""
    return devices.reaggregate_totals(_totals(spark, folder), _activity(spark, folder))


def accumulate_device_day_totals(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """Stored totals after merging every weekly batch's distinct-day counts in order.

    With a lasting ``target`` folder, later runs apply only batches it lacks.
    """
    return devices.replay_batches(_totals(spark, folder), _activity(spark, folder),
                                  target or new_workspace(spark, "device_totals"))


def accumulate_exact_device_days(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """Running totals that count each active day once, and how often batches repeated one.

    With a lasting ``target`` folder, later runs apply only batches it lacks.
    """
    return devices.accumulate_exact_days(_totals(spark, folder), _activity(spark, folder),
                                         target or new_workspace(spark, "exact_device_days"))


def snapshot_device_day_totals(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """Every total each device and model ever had, with the weeks it was valid.

    With a lasting ``target`` folder, later runs apply only batches it lacks.
    """
    return devices.totals_history(_totals(spark, folder), _activity(spark, folder),
                                  target or new_workspace(spark, "device_totals_history"))


def audit_and_swap_device_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Publish recomputed totals only if they pass the audit; returns the published rows."""
    root = f"{new_workspace(spark, 'device_totals_versions')}/maid_device_counts"
    candidate = devices.reaggregate_totals(_totals(spark, folder), _activity(spark, folder))
    return devices.audit_and_swap_totals(spark, _totals(spark, folder), candidate, root)


# --- running a fleet -----------------------------------------------------------------

def charge_balance_by_month(spark: SparkSession, folder: str) -> DataFrame:
    """Total charged against the sum of all charges, per feed and month."""
    return operations.charge_balance(_sources(spark, folder))


def zone_travel_times(spark: SparkSession, folder: str) -> DataFrame:
    """Usual and slow minutes between every two zones by hour of day."""
    return operations.zone_travel_times(union_trips_in_window(spark, folder))


def peak_trips_under_way(spark: SparkSession, folder: str) -> DataFrame:
    """Each day's highest number of simultaneous trips per feed, and when."""
    checkpoint_root(spark)
    return operations.peak_trips_under_way(union_trips_in_window(spark, folder))


# --- graph and learning --------------------------------------------------------------

def zone_flow_rank(spark: SparkSession, folder: str) -> DataFrame:
    """Stationary rank of each location in the trip-flow graph."""
    checkpoint_root(spark)
    return analytics.zone_flow_rank(_fact(spark, folder))


def zone_connected_components(spark: SparkSession, folder: str) -> DataFrame:
    """Each location with the smallest location id reachable through trips either way."""
    checkpoint_root(spark)
    return analytics.zone_components(_fact(spark, folder))


def total_amount_regression(spark: SparkSession, folder: str) -> DataFrame:
    """Predicted total charge for trips from 2026 on, learned from earlier trips."""
    return analytics.total_amount_model(_stored_fact(spark, folder))


def trip_duration_regression(spark: SparkSession, folder: str) -> DataFrame:
    """Predicted duration in minutes for trips from 2026 on, learned from earlier trips."""
    return analytics.trip_duration_model(_stored_fact(spark, folder))


def zone_demand_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Pickup locations clustered by the shape of their weekly hourly demand."""
    return analytics.zone_demand_clusters(_stored_fact(spark, folder))


def zone_demand_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """Next week's hourly pickups per location from the last four complete weeks."""
    return analytics.zone_demand_forecast(_stored_fact(spark, folder))


# --- streaming -------------------------------------------------------------------
#
# A lasting ``target`` folder holds a stream's table and checkpoint, so that a
# later run goes on where the last one stopped.

def _stream(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return read_parquet_stream(spark, table_path(folder, name))


def stream_raw_trips_to_fact(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """Stream both raw feeds into the fact; returns the stored fact."""
    root = target or new_workspace(spark, "stream_fact")
    return stream_raw_trips_to_fact_at(spark, folder, f"{root}/fct_trips", f"{root}/_checkpoint")


def stream_monthly_zone_revenue(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """Stream the fact rows produced from the raw feeds into the revenue report."""
    root = target or new_workspace(spark, "stream_zone_revenue")
    stream_raw_trips_to_fact_at(spark, folder, f"{root}/fct_trips", f"{root}/_fact_checkpoint")
    fact_rows = read_parquet_stream(spark, f"{root}/fct_trips")
    return stream_trips.run_zone_revenue_stream(spark, fact_rows, f"{root}/report",
                                                f"{root}/_report_checkpoint")


def stream_raw_trips_to_fact_at(spark: SparkSession, folder: str, fact_path: str,
                                checkpoint: str) -> DataFrame:
    """Run the raw-to-fact stream into ``fact_path`` with its checkpoint; returns the fact."""
    s = _sources(spark, folder)
    return stream_trips.run_fact_stream(
        spark, _stream(spark, folder, GREEN), _stream(spark, folder, YELLOW), s.zones,
        s.payments, fact_path, checkpoint)


def stream_device_day_counts(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """Stream telemetry into distinct active-day counts; returns the maintained table."""
    root = target or new_workspace(spark, "stream_device_days")
    return stream_devices.run_day_counts_stream(
        spark, _stream(spark, folder, DEVICE_ACTIVITY), f"{root}/counts", f"{root}/_checkpoint")


def stream_landed_csv_ingest(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """Stream landed lines into the raw feed tables, each file once; returns the converted rows."""
    root = target or new_workspace(spark, "stream_landed")
    return stream_landed.run_landed_stream(
        spark, _stream(spark, folder, LANDED_CSV), f"{root}/raw", f"{root}/_checkpoint")


def stream_hourly_pickups_with_watermark(spark: SparkSession, folder: str) -> DataFrame:
    """Stream both feeds into hourly pickup counts per zone, final after a lateness allowance."""
    root = new_workspace(spark, "stream_hourly")
    return stream_trips.run_hourly_pickups(
        spark, _stream(spark, folder, GREEN), _stream(spark, folder, YELLOW),
        f"{root}/hourly_pickups", f"{root}/_checkpoint")
