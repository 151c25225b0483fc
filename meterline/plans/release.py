"""Guarding the published models: faulty trips set aside, and tables replaced only once tested.

``split_faulty`` judges every raw trip by itself, so that what is set aside can be repaired and
sent again. ``release_models`` builds dimensions and fact as folders that no reader sees yet,
tests them, and publishes those that pass.
"""

from __future__ import annotations

import json
import logging
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from meterline.functions import month_start
from meterline.operators.manifest import ManifestTable, Version
from meterline.operators.relational import resolve_column
from meterline.plans import models, quality
from meterline.sources.feeds import TripSources

log = logging.getLogger(__name__)

#: Raw columns that must hold a value, with the names that reports give them; ``{}`` is the feed's prefix.
REQUIRED = {
    "vendor_id": "VendorID", "pickup_datetime": "{}_pickup_datetime", "dropoff_datetime": "{}_dropoff_datetime",
    "pickup_location_id": "PULocationID", "dropoff_location_id": "DOLocationID", "payment_type": "payment_type",
    "trip_distance": "trip_distance", "fare_amount": "fare_amount",
}

PREFIXES = {"green": "lpep", "yellow": "tpep"}


# --- faulty trips ----------------------------------------------------------------

def fault_reasons(raw: DataFrame, taxi_type: str) -> Column:
    """Why the models would drop a raw trip or the tests reject it, joined by commas; empty for a sound one."""
    stored = {name: F.col(resolve_column(raw, column.format(PREFIXES[taxi_type]))) for name, column in REQUIRED.items()}
    inside = stored["pickup_datetime"].between(*(F.lit(x).cast("timestamp_ntz")
                                                 for x in (models.WINDOW_START, models.WINDOW_END)))
    return F.concat_ws(", ", *(F.when(column.isNull(), f"null_{name}") for name, column in stored.items()),
                       F.when(~inside, "outside_window"),
                       F.when(~stored["vendor_id"].isin(quality.ACCEPTED_VENDOR_IDS), "unaccepted_vendor_id"))


def split_faulty(spark: SparkSession, sources: TripSources, root: str) -> tuple[TripSources, dict[str, DataFrame]]:
    """Store both feeds below ``root``, sound rows apart from faulty ones; one pass over each feed.

    Returns the sources with sound trips only, and each feed's faulty rows with
    all their columns and ``reasons``.
    """
    sound, faulty = {}, {}
    for feed, raw in (("green", sources.green), ("yellow", sources.yellow)):
        judged = raw.withColumn("reasons", fault_reasons(raw, feed)).withColumn("faulty", F.col("reasons") != "")
        judged.write.partitionBy("faulty").parquet(f"{root}/{feed}")
        stored = spark.read.schema(judged.schema).parquet(f"{root}/{feed}")
        sound[feed] = stored.filter(~F.col("faulty")).drop("reasons", "faulty")
        faulty[feed] = stored.filter("faulty").drop("faulty")
    return replace(sources, **sound), faulty


def faulty_trips(faulty: dict[str, DataFrame]) -> DataFrame:
    """The faulty rows of all feeds with their trip key and reasons."""
    parts = [rows.select(F.lit(feed).alias("taxi_type"), *(
        F.col(resolve_column(rows, REQUIRED[name].format(PREFIXES[feed]))).cast(
            "timestamp_ntz" if name.endswith("datetime") else "int").alias(name) for name in models.TRIP_KEY), "reasons")
             for feed, rows in faulty.items()]
    return parts[0].unionByName(parts[1])


# --- releases --------------------------------------------------------------------

@dataclass
class Candidate:
    """A table's next version, written but not published, and the failures of its tests."""

    table: ManifestTable
    base: Version
    draft: Version
    schema: StructType
    failures: dict[str, int]

    def rows(self) -> DataFrame:
        return self.table.read(self.draft)

    def passed(self) -> bool:
        return not any(self.failures.values())


def _candidate(table: ManifestTable, rows: DataFrame, counts: dict[str, Column] | None = None,
               together: bool = False) -> Candidate:
    """Write ``rows`` out of readers' sight; ``counts`` of failing rows are gathered on the way, without another scan."""
    base, seen = table.version(), Observation()
    observed = rows.observe(seen, *(F.count_if(test).alias(name) for name, test in counts.items())) if counts else rows
    parts = table.write(observed, together)
    draft = Version(base.number + 1, parts, json.loads(rows.schema.json()))
    found = seen.get if counts else {}
    return Candidate(table, base, draft, rows.schema, {name: found.get(name, 0) for name in counts or {}})


def published_tables(spark: SparkSession, root: str) -> dict[str, ManifestTable]:
    """The three tables below ``root`` that readers use."""
    return {name: ManifestTable(spark, f"{root}/{name}", part) for name, part in (
        ("dim_locations", F.lit("all")), ("dim_vendors", F.lit("all")), ("fct_trips", month_start("pickup_datetime")))}


def repeated_values(stored: DataFrame, col: str) -> int:
    """How many values a stored table has more than once; they are only shuffled if some of their hashes repeat."""
    hashes = stored.dropna(subset=[col]).select(F.xxhash64(col).alias("hash"))
    return 0 if quality.check_unique(hashes, "hash").isEmpty() else quality.check_unique(stored, col).count()


def release_models(spark: SparkSession, sources: TripSources, root: str) -> dict[str, bool]:
    """Build dimensions and fact in full, test them, and publish those that pass; tells which were.

    The fact is also held back when the vendors it is tested against fail.
    Every test runs whatever the others find; failures are logged, and all
    counts are added to the table ``test_results`` below ``root``. Readers keep
    the previous version of a table that is held back.
    """
    tables = published_tables(spark, root)
    locations = _candidate(tables["dim_locations"], models.location_dimension(sources.zones))
    vendors = _candidate(tables["dim_vendors"], models.vendor_dimension_from_raw(sources), {
        "vendor_id.not_null": F.col("vendor_id").isNull(), "vendor_name.not_null": F.col("vendor_name").isNull()})
    vendors.failures["vendor_id.unique"] = quality.check_unique(vendors.rows(), "vendor_id").count()
    trips = models.unioned_trips(models.stage_feed(sources.green, "green", by_time=True),
                                 models.stage_feed(sources.yellow, "yellow", by_time=True))
    accepted = "vendor_id.accepted_values"
    fact = _candidate(tables["fct_trips"], models.trip_facts(
        models.enriched_trips(trips, sources.payments), locations.rows()), {
            "trip_id.not_null": F.col("trip_id").isNull(), "fare_amount.not_null": F.col("fare_amount").isNull(),
            accepted: ~F.col("vendor_id").isin(quality.ACCEPTED_VENDOR_IDS)}, together=True)
    if fact.failures[accepted]:  # the test counts values, not rows
        fact.failures[accepted] = quality.check_accepted_values(
            fact.rows(), "vendor_id", quality.ACCEPTED_VENDOR_IDS).count()
    fact.failures["trip_id.unique"] = repeated_values(fact.rows(), "trip_id")
    fact.failures["vendor_id.relationships"] = quality.check_relationship(
        fact.rows(), vendors.rows(), "vendor_id").count()

    candidates = {"dim_locations": locations, "dim_vendors": vendors, "fct_trips": fact}
    results = [(name, x.draft.number, f"{name}.{test}", n) for name, x in candidates.items() for test, n in x.failures.items()]
    for _, _, test, failures in results:
        if failures:
            log.warning("%s failed %d times", test, failures)
    spark.createDataFrame(results, "relation string, candidate long, test_name string, failures long").coalesce(1).write.mode(
        "append").parquet(f"{root}/test_results")
    passed = {"dim_locations": locations.passed(), "dim_vendors": vendors.passed(),
              "fct_trips": fact.passed() and vendors.passed() and locations.passed()}
    for name, good in passed.items():
        if good:
            x = candidates[name]
            x.table.publish(x.base, x.draft.parts, x.schema)
    return passed


def readable_rows(spark: SparkSession, root: str) -> dict[str, int]:
    """The rows readers find in each published table and in the two monthly reports over them; 0 before any release."""
    found = {name: table.read() for name, table in published_tables(spark, root).items() if table.version().schema}
    if "fct_trips" in found:
        found["monthly_revenue_per_location"] = models.monthly_zone_revenue(found["fct_trips"])
        if "dim_vendors" in found:
            found["monthly_day_type_avg"] = models.monthly_day_type_fares(
                models.daily_fares(found["fct_trips"], found["dim_vendors"]))
    names = [*published_tables(spark, root), "monthly_revenue_per_location", "monthly_day_type_avg"]
    return {name: found[name].count() if name in found else 0 for name in names}


# --- the quarantine as SQL, for comparison -----------------------------------------

def _faulty_sql(feed: str) -> str:
    columns = {name: column.format(PREFIXES[feed]) for name, column in REQUIRED.items()}
    key = ", ".join(f"{columns[name]} AS {name}" for name in models.TRIP_KEY)
    nulls = ", ".join(f"CASE WHEN {column} IS NULL THEN 'null_{name}' END" for name, column in columns.items())
    pickup = columns["pickup_datetime"]
    return f"""SELECT '{feed}' AS taxi_type, {key}, concat_ws(', ', {nulls},
    CASE WHEN {pickup} < TIMESTAMP '{models.WINDOW_START}' OR {pickup} > TIMESTAMP '{models.WINDOW_END}' THEN 'outside_window' END,
    CASE WHEN VendorID NOT IN (1, 2, 6, 7) THEN 'unaccepted_vendor_id' END) AS reasons
FROM {feed}_tripdata"""


FAULTY_TRIPS_SQL = f"SELECT * FROM ({_faulty_sql('green')} UNION ALL {_faulty_sql('yellow')}) WHERE reasons <> ''"
