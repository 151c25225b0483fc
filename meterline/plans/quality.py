"""Data-quality checks, profiles and reconciliations.

A check returns the rows that violate it, so any row is a failure and the
violations stay distributed; :func:`quality_report` turns the declared checks
into one small table of failure counts. Profiles and reconciliations compute
all their counts in as few passes as possible: one aggregation per table,
never one job per column.
"""

from __future__ import annotations

import unicodedata
from collections.abc import Iterable, Sequence

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from meterline.functions import whole_seconds_between
from meterline.operators.relational import has_column, resolve_column
from meterline.plans import models
from meterline.plans.models import (
    TRIP_KEY,
    WINDOW_END,
    WINDOW_START,
    daily_fares,
    enriched_trips,
    location_dimension,
    monthly_day_type_fares,
    staged_green,
    staged_yellow,
    trip_facts,
    unioned_trips,
)
from meterline.sources.feeds import TripSources

ACCEPTED_VENDOR_IDS = [1, 2, 6, 7]
FRESHNESS_WARN_SECONDS = 6 * 3600
FRESHNESS_ERROR_SECONDS = 365 * 86400


# --- generic checks ---------------------------------------------------------

def check_not_null(df: DataFrame, col: str) -> DataFrame:
    """Rows whose ``col`` is NULL."""
    return df.filter(F.col(resolve_column(df, col)).isNull())


def check_unique(df: DataFrame, col: str) -> DataFrame:
    """Non-null values of ``col`` that occur more than once, with their counts ``n``."""
    c = resolve_column(df, col)
    return (df.filter(F.col(c).isNotNull()).groupBy(c).agg(F.count(F.lit(1)).alias("n"))
              .filter(F.col("n") > 1))


def check_relationship(child: DataFrame, parent: DataFrame, key: str,
                       parent_key: str | None = None) -> DataFrame:
    """Child rows whose non-null ``key`` has no parent row.

    The parent keys are aggregated in the same plan; adaptive execution
    broadcasts them when their measured size is small.
    """
    pk = parent_key or key
    parents = parent.select(F.col(pk).alias("_parent_key")).distinct()
    return (child.filter(F.col(key).isNotNull())
                 .join(parents, F.col(key) == F.col("_parent_key"), "left_anti"))


def check_accepted_values(df: DataFrame, col: str, values: Sequence) -> DataFrame:
    """One row per non-null value outside ``values``, with its row count ``n``."""
    return (df.filter(F.col(col).isNotNull() & ~F.col(col).isin(*values))
              .groupBy(col).agg(F.count(F.lit(1)).alias("n")))


def check_unknown(df: DataFrame, cols: Sequence[str], id_col: str = "trip_id",
                  value: str = "unknown") -> DataFrame:
    """Rows and columns holding exactly ``value``; one pass over ``df``."""
    stacked = df.select(id_col, *cols).unpivot(id_col, list(cols), "column_name", "value")
    return stacked.filter(F.col("value") == F.lit(value))


def check_contract(df: DataFrame, declared: dict[str, tuple[str, bool]]) -> DataFrame:
    """Compare a table with declared column types and not-null constraints.

    ``declared`` maps a column to ``(type name, not null)``. One row per
    declared column: actual type (NULL when missing), NULL count and whether
    the column meets its declaration. NULLs are counted in one aggregation.
    """
    spark = df.sparkSession
    present = [c for c in declared if has_column(df, c)]
    counts = df.agg(*[F.count_if(F.col(resolve_column(df, c)).isNull()).alias(c) for c in present]) \
        if present else None
    rows = []
    for c, (type_name, _not_null) in declared.items():
        actual = df.schema[resolve_column(df, c)].dataType.simpleString() if c in present else None
        rows.append((c, type_name, actual))
    meta = spark.createDataFrame(rows, "column_name string, declared_type string, actual_type string")
    if counts is not None:
        nulls = counts.unpivot([], present, "column_name", "null_count")
        meta = meta.join(F.broadcast(nulls), "column_name", "left")
    else:
        meta = meta.withColumn("null_count", F.lit(None).cast("long"))
    not_null = F.create_map(*[x for c, (_, nn) in declared.items() for x in (F.lit(c), F.lit(nn))])
    passed = (F.col("actual_type").isNotNull() & (F.col("actual_type") == F.col("declared_type"))
              & (~not_null[F.col("column_name")] | (F.col("null_count") == 0)))
    return meta.select("column_name", "declared_type", "actual_type",
                       F.col("null_count").cast("long").alias("null_count"),
                       F.coalesce(passed, F.lit(False)).alias("passed"))


def profile_columns(df: DataFrame) -> DataFrame:
    """Per column, in table order: position, name, short type, rows and NULLs.

    All counts come from a single aggregation over the table.
    """
    spark = df.sparkSession
    names = df.columns
    aliases = [f"c{i}" for i in range(len(names))]
    agg = df.agg(F.count(F.lit(1)).alias("_rows"),
                 *[F.count_if(F.col(f"`{c}`").isNull()).alias(a) for c, a in zip(names, aliases)])
    nulls = agg.unpivot("_rows", aliases, "_alias", "null_count")
    meta = spark.createDataFrame(
        [(i + 1, a, c, df.schema[c].dataType.simpleString())
         for i, (c, a) in enumerate(zip(names, aliases))],
        "position int, _alias string, column_name string, data_type string")
    return (meta.join(F.broadcast(nulls), "_alias")
                .select("position", "column_name", "data_type",
                        F.col("_rows").alias("rows"), F.col("null_count").cast("long"))
                .orderBy("position"))


def plain_text(number: Column) -> Column:
    """A double's shortest form without an exponent, which stays only where 38 digits cannot hold the value."""
    shortest = number.cast("string")
    digits = F.regexp_replace(shortest.try_cast("decimal(38,20)").cast("string"), r"(\.\d+?)0+$", "$1")
    return F.when(shortest.contains("E") & (digits.try_cast("double") == number), digits).otherwise(shortest)


def unpivot_columns(df: DataFrame) -> DataFrame:
    """Every non-NULL cell as ``(column_name, column_value)`` text rows."""
    cols = df.columns
    as_text = df.select(*[(plain_text if kind == "double" else lambda c: c.cast("string"))(F.col(f"`{c}`")).alias(c)
                          for c, kind in df.dtypes])
    return (as_text.unpivot([], cols, "column_name", "column_value")
                   .filter(F.col("column_value").isNotNull()))


def duplicate_rows(df: DataFrame, count_col: str = "n") -> DataFrame:
    """Whole rows occurring more than once, with their counts (NULL equals NULL)."""
    return (df.groupBy(*[F.col(f"`{c}`") for c in df.columns])
              .agg(F.count(F.lit(1)).alias(count_col))
              .filter(F.col(count_col) > 1))


def row_hashes(df: DataFrame) -> list[Column]:
    """Two 64-bit hashes of whole rows. A hash passes over NULLs, so it also takes in which columns are NULL."""
    values = [x for c in df.columns for x in (F.col(f"`{c}`"), F.col(f"`{c}`").isNull())]
    return [F.xxhash64(F.lit(seed), *values).alias(f"_hash{seed}") for seed in (1, 2)]


def reconcile_counts(stages: Iterable[tuple[str, DataFrame]]) -> DataFrame:
    """Row count and distinct-row count of each labelled stage.

    Distinct rows treat NULL as equal to NULL, so rows holding NULLs count.
    One aggregation per stage gives both: the number of groups of equal rows
    and the sum of their sizes. Rows are told apart by 128 bits of hashes over
    all columns, so that only those are shuffled.
    """
    parts = []
    for label, df in stages:
        groups = df.groupBy(*row_hashes(df)).agg(F.count(F.lit(1)).alias("_copies"))
        parts.append(groups.agg(
            F.coalesce(F.sum("_copies"), F.lit(0)).cast("long").alias("row_count"),
            F.count(F.lit(1)).alias("distinct_rows")).select(
            F.lit(label).alias("stage"), "row_count", "distinct_rows"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def lookup_key_repeats(lookups: Iterable[tuple[str, DataFrame, str]]) -> DataFrame:
    """Repeated non-null keys of lookups: ``(lookup, key_value, n)``."""
    parts = []
    for name, df, key in lookups:
        k = resolve_column(df, key)
        parts.append(check_unique(df, k).select(F.lit(name).alias("lookup"),
                                                F.col(k).cast("long").alias("key_value"), "n"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def source_freshness(feeds: Iterable[tuple[str, DataFrame, str]], as_of: str,
                     warn_after: int = FRESHNESS_WARN_SECONDS,
                     error_after: int = FRESHNESS_ERROR_SECONDS) -> DataFrame:
    """Age of each feed's newest timestamp against ``as_of``: pass, warn or error.

    The age counts whole-second boundaries between the two times and is
    negative when the newest row lies in the future. A feed without any
    timestamp has no age and is an error.
    """
    parts = []
    ref = F.lit(as_of).cast("timestamp_ntz")
    for name, df, col in feeds:
        c = resolve_column(df, col)
        newest = df.agg(F.max(c).alias("max_loaded_at"))
        age = whole_seconds_between(F.col("max_loaded_at"), ref)
        parts.append(newest.select(
            F.lit(name).alias("source"), "max_loaded_at", age.alias("age_seconds")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    status = (F.when(F.col("age_seconds").isNull() | (F.col("age_seconds") > error_after), "error")
               .when(F.col("age_seconds") > warn_after, "warn").otherwise("pass"))
    return out.withColumn("status", status)


# --- the project's checks over the trip models --------------------------------

def raw_vendor_not_null(yellow: DataFrame) -> DataFrame:
    return check_not_null(yellow, "VendorID")


def negative_fare_trips(staged: DataFrame) -> DataFrame:
    """Staged rows with a negative fare: key and charge columns."""
    return (staged.filter(F.col("fare_amount") < 0)
                  .select(*TRIP_KEY, "fare_amount", "extra", "tip_amount", "tolls_amount",
                          "improvement_surcharge", "congestion_surcharge"))


def vendors_with_payments(fact: DataFrame) -> DataFrame:
    return fact.filter(F.col("payment_type").isNotNull()).select("vendor_id").distinct()


def vendor_contract(vendors: DataFrame) -> DataFrame:
    """The vendor dimension against its contract: ``vendor_id`` is a non-null int."""
    return check_contract(vendors, {"vendor_id": ("int", True)})


def helix_audit(daily: DataFrame) -> DataFrame:
    """Day-type report of vendor Helix alone, with true fare ratios."""
    return monthly_day_type_fares(daily.filter(F.col("vendor_name") == "Helix"), true_ratio=True)


def quality_report(yellow: DataFrame, fact: DataFrame, vendors: DataFrame) -> DataFrame:
    """Every declared data test with its failure count and status.

    All tests are evaluated in one job: each contributes a one-row count and
    the rows are unioned, so a failing test never stops the others. Several
    tests read ``fact`` and ``vendors``, so pass stored tables.
    """

    def count_of(name: str, df: DataFrame) -> DataFrame:
        return df.agg(F.count(F.lit(1)).alias("failures")).select(
            F.lit(name).alias("test_name"), "failures")

    def null_counts(df: DataFrame, tests: dict[str, str]) -> DataFrame:
        # One aggregation counts the NULLs of every tested column of a table.
        aliases = {f"t{i}": (name, col) for i, (name, col) in enumerate(tests.items())}
        counts = df.agg(*[F.count_if(F.col(col).isNull()).alias(a)
                          for a, (_, col) in aliases.items()])
        names = F.create_map(*[x for a, (name, _) in aliases.items()
                               for x in (F.lit(a), F.lit(name))])
        return (counts.unpivot([], list(aliases), "_alias", "failures")
                      .select(names[F.col("_alias")].alias("test_name"), "failures"))

    parts = [
        count_of("yellow_tripdata.VendorID.not_null", raw_vendor_not_null(yellow)),
        null_counts(vendors, {"dim_vendors.vendor_id.not_null": "vendor_id",
                              "dim_vendors.vendor_name.not_null": "vendor_name"}),
        count_of("dim_vendors.vendor_id.unique", check_unique(vendors, "vendor_id")),
        null_counts(fact, {"fct_trips.trip_id.not_null": "trip_id",
                           "fct_trips.fare_amount.not_null": "fare_amount"}),
        count_of("fct_trips.trip_id.unique", check_unique(fact, "trip_id")),
        count_of("fct_trips.vendor_id.relationships",
                 check_relationship(fact, vendors, "vendor_id")),
        count_of("fct_trips.vendor_id.accepted_values",
                 check_accepted_values(fact, "vendor_id", ACCEPTED_VENDOR_IDS)),
        count_of("fct_trips_test", helix_audit(daily_fares(fact, vendors))),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.withColumn("failures", F.col("failures").cast("long")) \
              .withColumn("status", F.when(F.col("failures") == 0, "pass").otherwise("error"))


def dropped_rows_by_reason(sources: TripSources, lo: str = WINDOW_START,
                           hi: str = WINDOW_END) -> DataFrame:
    """Per feed, rows removed by each rule on the way to the fact, and rows loaded.

    Two passes per feed: one aggregation over the raw rows (all rows and rows
    with a NULL key) and one over the staged rows, which flags the window,
    payment and distance rules in order. The six counts add up to the raw rows.
    """
    lo_ts, hi_ts = F.lit(lo).cast("timestamp_ntz"), F.lit(hi).cast("timestamp_ntz")
    parts = []
    for taxi_type, raw, staged, prefix in (
            ("green", sources.green, staged_green(sources.green), "lpep"),
            ("yellow", sources.yellow, staged_yellow(sources.yellow), "tpep")):
        key_cols = ["VendorID", f"{prefix}_pickup_datetime", f"{prefix}_dropoff_datetime",
                    "PULocationID", "DOLocationID"]
        any_null = None
        for c in key_cols:
            term = F.col(resolve_column(raw, c)).isNull()
            any_null = term if any_null is None else any_null | term
        raw_counts = raw.agg(F.count(F.lit(1)).alias("raw"), F.count_if(any_null).alias("null_key"))
        inside = F.col("pickup_datetime").between(lo_ts, hi_ts)
        pay = F.col("payment_type").isNotNull()
        dist = F.col("trip_distance").isNotNull()
        staged_counts = staged.agg(
            F.count(F.lit(1)).alias("staged"),
            F.count_if(~inside).alias("outside_window"),
            F.count_if(inside & ~pay).alias("null_payment_type"),
            F.count_if(inside & pay & ~dist).alias("null_trip_distance"),
            F.count_if(inside & pay & dist).alias("loaded"))
        metrics = (raw_counts.unpivot([], raw_counts.columns, "metric", "value")
                   .unionByName(staged_counts.unpivot([], staged_counts.columns, "metric", "value"))
                   .groupBy().pivot("metric", ["raw", "null_key", "staged", "outside_window",
                                               "null_payment_type", "null_trip_distance",
                                               "loaded"]).agg(F.first("value")))
        both = metrics.select(
            F.lit(taxi_type).alias("taxi_type"), "null_key",
            (F.col("raw") - F.col("null_key") - F.col("staged")).alias("duplicate_key"),
            "outside_window", "null_payment_type", "null_trip_distance", "loaded")
        parts.append(both)
    out = parts[0].unionByName(parts[1])
    reasons = ["null_key", "duplicate_key", "outside_window", "null_payment_type",
               "null_trip_distance", "loaded"]
    return out.unpivot("taxi_type", reasons, "reason", "rows") \
              .withColumn("rows", F.col("rows").cast("long"))


def duplicate_key_conflicts(sources: TripSources) -> DataFrame:
    """Trip keys repeated within a raw feed whose rows are not all identical.

    Exact copies collapse in a first aggregation over whole rows (partial,
    map-side); the second groups the much smaller distinct rows by key.
    """
    parts = []
    for taxi_type, raw, prefix in (("green", sources.green, "lpep"),
                                   ("yellow", sources.yellow, "tpep")):
        key_raw = ["VendorID", f"{prefix}_pickup_datetime", f"{prefix}_dropoff_datetime",
                   "PULocationID", "DOLocationID"]
        stored = [resolve_column(raw, c) for c in key_raw]
        keyed = raw
        for c in stored:
            keyed = keyed.filter(F.col(c).isNotNull())
        distinct_rows = keyed.groupBy(*[F.col(f"`{c}`") for c in raw.columns]) \
                             .agg(F.count(F.lit(1)).alias("_copies"))
        per_key = (distinct_rows.groupBy(*stored)
                   .agg(F.sum("_copies").alias("n_rows"), F.count(F.lit(1)).alias("n_distinct"))
                   .filter(F.col("n_distinct") > 1))
        parts.append(per_key.select(
            F.lit(taxi_type).alias("taxi_type"),
            *[F.col(s).cast(t).alias(n) for s, n, t in zip(
                stored, TRIP_KEY, ["int", "timestamp_ntz", "timestamp_ntz", "int", "int"])],
            F.col("n_rows").cast("long"), F.col("n_distinct").cast("long")))
    return parts[0].unionByName(parts[1])


def location_coverage_gaps(sources: TripSources) -> DataFrame:
    """Raw trip counts per feed and role for location ids missing from the zone lookup.

    Counts are aggregated first; only the small per-location result meets
    the lookup in an anti join.
    """
    zones = sources.zones.select(F.col(resolve_column(sources.zones, "LocationID"))
                                 .cast("long").alias("_zone_id"))
    parts = []
    for taxi_type, raw in (("green", sources.green), ("yellow", sources.yellow)):
        pu, do = resolve_column(raw, "PULocationID"), resolve_column(raw, "DOLocationID")
        roles = raw.select(F.col(pu).cast("int").alias("pickup"), F.col(do).cast("int").alias("dropoff")) \
                   .unpivot([], ["pickup", "dropoff"], "role", "location_id") \
                   .filter(F.col("location_id").isNotNull())
        counts = roles.groupBy("role", "location_id").agg(F.count(F.lit(1)).alias("trips"))
        parts.append(counts.withColumn("taxi_type", F.lit(taxi_type)))
    counts = parts[0].unionByName(parts[1])
    return (counts.join(zones,
                        F.col("location_id").cast("long") == F.col("_zone_id"), "left_anti")
                  .select("taxi_type", "role", "location_id", "trips"))


def stage_reconciliation(sources: TripSources, green: DataFrame, yellow: DataFrame) -> DataFrame:
    """Row and distinct-row counts from the raw feeds to the fact.

    ``green`` and ``yellow`` are the staged feeds; each later stage reads them
    again, so pass stored tables.
    """
    unioned = unioned_trips(green, yellow)
    enriched = enriched_trips(unioned, sources.payments)
    return reconcile_counts([
        ("raw_green", sources.green), ("raw_yellow", sources.yellow),
        ("stg_green", green), ("stg_yellow", yellow),
        ("int_trips_unioned", unioned), ("int_trips", enriched),
        ("fct_trips", trip_facts(enriched, location_dimension(sources.zones))),
    ])


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB dialect) for the checks whose result is fully fixed.


RAW_VENDOR_NOT_NULL_VIOLATIONS_SQL = "SELECT * FROM yellow_tripdata WHERE VendorID IS NULL"

TRIP_DUPLICATE_GROUPS_SQL = """
SELECT *, count(*) AS n FROM yellow_tripdata GROUP BY ALL HAVING count(*) > 1
"""

UNPIVOT_TRIP_COLUMNS_SQL = """
UNPIVOT (SELECT CAST(COLUMNS(*) AS VARCHAR) FROM green_tripdata)
ON COLUMNS(*) INTO NAME column_name VALUE column_value
"""

LOOKUP_KEY_UNIQUENESS_SQL = """
SELECT 'taxi_zone_lookup' AS lookup, CAST(LocationID AS BIGINT) AS key_value, count(*) AS n
FROM taxi_zone_lookup WHERE LocationID IS NOT NULL GROUP BY 2 HAVING count(*) > 1
UNION ALL
SELECT 'payment_type_lookup', CAST(payment_type AS BIGINT), count(*)
FROM payment_type_lookup WHERE payment_type IS NOT NULL GROUP BY 2 HAVING count(*) > 1
"""

RECONCILE_STAGE_COUNTS_SQL = f"""
WITH g AS ({models.STAGE_GREEN_SQL}), y AS ({models.STAGE_YELLOW_SQL}), u AS ({models.UNION_TRIPS_SQL}),
e AS ({models.ENRICH_TRIPS_SQL}), f AS ({models.TRIP_FACTS_SQL})
SELECT 'raw_green' AS stage, (SELECT count(*) FROM green_tripdata) AS row_count,
       (SELECT count(*) FROM (SELECT DISTINCT * FROM green_tripdata)) AS distinct_rows
UNION ALL SELECT 'raw_yellow', (SELECT count(*) FROM yellow_tripdata),
       (SELECT count(*) FROM (SELECT DISTINCT * FROM yellow_tripdata))
UNION ALL SELECT 'stg_green', (SELECT count(*) FROM g), (SELECT count(*) FROM (SELECT DISTINCT * FROM g))
UNION ALL SELECT 'stg_yellow', (SELECT count(*) FROM y), (SELECT count(*) FROM (SELECT DISTINCT * FROM y))
UNION ALL SELECT 'int_trips_unioned', (SELECT count(*) FROM u), (SELECT count(*) FROM (SELECT DISTINCT * FROM u))
UNION ALL SELECT 'int_trips', (SELECT count(*) FROM e), (SELECT count(*) FROM (SELECT DISTINCT * FROM e))
UNION ALL SELECT 'fct_trips', (SELECT count(*) FROM f), (SELECT count(*) FROM (SELECT DISTINCT * FROM f))
"""


def _dropped_sql(raw: str, prefix: str, staged: str, feed: str) -> str:
    key_null = (f"VendorID IS NULL OR {prefix}_pickup_datetime IS NULL OR "
                f"{prefix}_dropoff_datetime IS NULL OR PULocationID IS NULL OR DOLocationID IS NULL")
    inside = (f"pickup_datetime BETWEEN TIMESTAMP '{WINDOW_START}' AND TIMESTAMP '{WINDOW_END}'")
    return f"""
SELECT '{feed}' AS taxi_type, reason, rows FROM (
    SELECT (SELECT count(*) FILTER (WHERE {key_null}) FROM {raw}) AS null_key,
           (SELECT count(*) FILTER (WHERE NOT ({key_null})) FROM {raw}) - (SELECT count(*) FROM s) AS duplicate_key,
           (SELECT count(*) FILTER (WHERE NOT ({inside})) FROM s) AS outside_window,
           (SELECT count(*) FILTER (WHERE {inside} AND payment_type IS NULL) FROM s) AS null_payment_type,
           (SELECT count(*) FILTER (WHERE {inside} AND payment_type IS NOT NULL AND trip_distance IS NULL) FROM s)
               AS null_trip_distance,
           (SELECT count(*) FILTER (WHERE {inside} AND payment_type IS NOT NULL AND trip_distance IS NOT NULL) FROM s)
               AS loaded
) UNPIVOT (rows FOR reason IN (null_key, duplicate_key, outside_window, null_payment_type,
                               null_trip_distance, loaded))
""".replace("FROM s)", f"FROM ({staged}) s)")


DROPPED_ROWS_BY_REASON_SQL = (
    _dropped_sql("green_tripdata", "lpep", models.STAGE_GREEN_SQL, "green")
    + "UNION ALL" + _dropped_sql("yellow_tripdata", "tpep", models.STAGE_YELLOW_SQL, "yellow"))


def _conflicts_sql(raw: str, prefix: str, feed: str) -> str:
    return f"""
SELECT '{feed}' AS taxi_type, CAST(VendorID AS INTEGER) AS vendor_id,
       {prefix}_pickup_datetime AS pickup_datetime, {prefix}_dropoff_datetime AS dropoff_datetime,
       CAST(PULocationID AS INTEGER) AS pickup_location_id,
       CAST(DOLocationID AS INTEGER) AS dropoff_location_id,
       sum(copies) AS n_rows, count(*) AS n_distinct
FROM (SELECT *, count(*) AS copies FROM {raw}
      WHERE VendorID IS NOT NULL AND {prefix}_pickup_datetime IS NOT NULL
        AND {prefix}_dropoff_datetime IS NOT NULL AND PULocationID IS NOT NULL
        AND DOLocationID IS NOT NULL
      GROUP BY ALL)
GROUP BY 1, 2, 3, 4, 5, 6 HAVING count(*) > 1
"""


DUPLICATE_KEY_CONFLICTS_SQL = (_conflicts_sql("green_tripdata", "lpep", "green") + "UNION ALL"
                               + _conflicts_sql("yellow_tripdata", "tpep", "yellow"))

LOCATION_COVERAGE_GAPS_SQL = """
WITH roles AS (
    SELECT 'green' AS taxi_type, 'pickup' AS role, PULocationID AS location_id FROM green_tripdata
    UNION ALL SELECT 'green', 'dropoff', DOLocationID FROM green_tripdata
    UNION ALL SELECT 'yellow', 'pickup', PULocationID FROM yellow_tripdata
    UNION ALL SELECT 'yellow', 'dropoff', DOLocationID FROM yellow_tripdata)
SELECT taxi_type, role, CAST(location_id AS INTEGER) AS location_id, count(*) AS trips
FROM roles WHERE location_id IS NOT NULL
  AND location_id NOT IN (SELECT LocationID FROM taxi_zone_lookup WHERE LocationID IS NOT NULL)
GROUP BY 1, 2, 3
"""

_FACT = f"WITH f AS ({models.TRIP_FACTS_SQL}), v AS ({models.VENDOR_DIMENSION_SQL})"

TRIP_ID_UNIQUE_VIOLATIONS_SQL = f"""{_FACT}
SELECT trip_id, count(*) AS n FROM f WHERE trip_id IS NOT NULL GROUP BY 1 HAVING count(*) > 1
"""

FACT_VENDOR_RELATIONSHIP_VIOLATIONS_SQL = f"""{_FACT}
SELECT trip_id, vendor_id FROM f
WHERE vendor_id IS NOT NULL AND vendor_id NOT IN (SELECT vendor_id FROM v WHERE vendor_id IS NOT NULL)
"""

FACT_VENDOR_ACCEPTED_VALUES_SQL = f"""{_FACT}
SELECT vendor_id, count(*) AS n FROM f
WHERE vendor_id IS NOT NULL AND vendor_id NOT IN (1, 2, 6, 7) GROUP BY 1
"""

UNKNOWN_VALUE_WARNINGS_SQL = f"""{_FACT}
SELECT trip_id, 'payment_type_description' AS column_name, payment_type_description AS value
FROM f WHERE payment_type_description = 'unknown'
UNION ALL SELECT trip_id, 'pickup_zone', pickup_zone FROM f WHERE pickup_zone = 'unknown'
UNION ALL SELECT trip_id, 'dropoff_zone', dropoff_zone FROM f WHERE dropoff_zone = 'unknown'
"""

NEGATIVE_FARE_YELLOW_TRIPS_SQL = f"""
SELECT vendor_id, pickup_datetime, dropoff_datetime, pickup_location_id, dropoff_location_id,
       fare_amount, extra, tip_amount, tolls_amount, improvement_surcharge, congestion_surcharge
FROM ({models.STAGE_YELLOW_SQL}) s WHERE fare_amount < 0
"""

VENDORS_WITH_PAYMENTS_SQL = f"""{_FACT}
SELECT DISTINCT vendor_id FROM f WHERE payment_type IS NOT NULL
"""

SOURCE_FRESHNESS_SQL = """
SELECT source, max_loaded_at, age_seconds,
       CASE WHEN age_seconds IS NULL OR age_seconds > 365 * 86400 THEN 'error'
            WHEN age_seconds > 6 * 3600 THEN 'warn' ELSE 'pass' END AS status
FROM (
    SELECT 'yellow_tripdata' AS source, max(tpep_pickup_datetime) AS max_loaded_at,
           date_diff('second', max(tpep_pickup_datetime), TIMESTAMP '2026-04-01 00:00:00') AS age_seconds
    FROM yellow_tripdata
    UNION ALL
    SELECT 'green_tripdata', max(lpep_pickup_datetime),
           date_diff('second', max(lpep_pickup_datetime), TIMESTAMP '2026-04-01 00:00:00')
    FROM green_tripdata)
"""

RUN_QUALITY_TESTS_SQL = f"""{_FACT},
h AS ({models.HELIX_DAY_TYPE_AUDIT_SQL}),
t AS (
    SELECT 'yellow_tripdata.VendorID.not_null' AS test_name,
           (SELECT count(*) FROM yellow_tripdata WHERE VendorID IS NULL) AS failures
    UNION ALL SELECT 'dim_vendors.vendor_id.not_null', (SELECT count(*) FROM v WHERE vendor_id IS NULL)
    UNION ALL SELECT 'dim_vendors.vendor_id.unique',
        (SELECT count(*) FROM (SELECT vendor_id FROM v WHERE vendor_id IS NOT NULL
                               GROUP BY 1 HAVING count(*) > 1))
    UNION ALL SELECT 'dim_vendors.vendor_name.not_null', (SELECT count(*) FROM v WHERE vendor_name IS NULL)
    UNION ALL SELECT 'fct_trips.trip_id.not_null', (SELECT count(*) FROM f WHERE trip_id IS NULL)
    UNION ALL SELECT 'fct_trips.trip_id.unique',
        (SELECT count(*) FROM (SELECT trip_id FROM f WHERE trip_id IS NOT NULL
                               GROUP BY 1 HAVING count(*) > 1))
    UNION ALL SELECT 'fct_trips.vendor_id.relationships',
        (SELECT count(*) FROM f WHERE vendor_id IS NOT NULL
            AND vendor_id NOT IN (SELECT vendor_id FROM v WHERE vendor_id IS NOT NULL))
    UNION ALL SELECT 'fct_trips.vendor_id.accepted_values',
        (SELECT count(DISTINCT vendor_id) FROM f WHERE vendor_id NOT IN (1, 2, 6, 7))
    UNION ALL SELECT 'fct_trips.fare_amount.not_null', (SELECT count(*) FROM f WHERE fare_amount IS NULL)
    UNION ALL SELECT 'fct_trips_test', (SELECT count(*) FROM h))
SELECT test_name, failures, CASE WHEN failures = 0 THEN 'pass' ELSE 'error' END AS status FROM t
"""


def zone_label_conflicts(zones: DataFrame) -> DataFrame:
    """Location ids whose zone names collide once spelling noise is ignored.

    Names are compared after Unicode composition, surrounding blanks and
    case are normalised. One row per location id in a group of more than one
    id, or spelled more than one way: the folded name, the id, the name as
    stored, how many ids share the folded name and how many spellings it
    has. Such ids merge into one row of reports grouped by zone name. The
    lookup is small; the normalisation runs as an Arrow-batched function.
    """
    def fold_labels(labels: pd.Series) -> pd.Series:
        # Unicode normal form C, surrounding blanks removed, case folded.
        # Defined here so it ships to the Python workers by value.
        return labels.map(lambda v: None if v is None
                          else unicodedata.normalize("NFC", v).strip().casefold())

    loc = resolve_column(zones, "LocationID")
    named = zones.select(F.col(loc).cast("long").alias("location_id"),
                         F.col(resolve_column(zones, "Zone")).alias("zone")) \
                 .filter(F.col("zone").isNotNull()) \
                 .withColumn("folded_zone", F.pandas_udf(fold_labels, "string")("zone"))
    w = Window.partitionBy("folded_zone")
    return (named.withColumn("ids_sharing", F.count(F.lit(1)).over(w))
                 .withColumn("spellings", F.size(F.collect_set("zone").over(w)).cast("long"))
                 .filter((F.col("ids_sharing") > 1) | (F.col("spellings") > 1))
                 .select("folded_zone", "location_id", "zone", "ids_sharing", "spellings"))
