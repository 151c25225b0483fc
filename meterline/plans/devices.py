"""Device telemetry: active-day counts, weekly activity, retention and the
running totals of active days per device id and model.

Device ids compare exactly as stored (an upper-case id is another id). The
all-zero id of opted-out devices carries a large share of all rows, so every
aggregate here reduces map-side (partial aggregation or a distinct before the
shuffle) before rows meet by device.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from meterline.functions import week_start
from meterline.operators.incremental import (
    audit_and_publish,
    publish_version,
    read_published,
    write_partitioned,
)
from meterline.operators.manifest import ManifestTable

PAIR = ["maid", "device_model"]


def count_distinct_days(activity: DataFrame, keys=PAIR, col: str = "activity_date") -> DataFrame:
    """Exact number of distinct active days per key (NULL is one key value)."""
    return activity.groupBy(*keys).agg(F.count_distinct(col).alias("active_days"))


def weekly_active_devices(activity: DataFrame) -> DataFrame:
    """Distinct device ids and pings per device model and activity week."""
    return (activity.withColumn("week", week_start("activity_date"))
                    .groupBy("week", "device_model")
                    .agg(F.count_distinct("maid").alias("devices"),
                         F.count(F.lit(1)).alias("pings")))


def approx_weekly_active_devices(activity: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog estimate of distinct device ids per model and week.

    Sketches merge map-side and their size does not grow with the data.
    """
    return (activity.withColumn("week", week_start("activity_date"))
                    .groupBy("week", "device_model")
                    .agg(F.approx_count_distinct("maid", rsd).alias("approx_devices")))


def weekly_retention(activity: DataFrame) -> DataFrame:
    """Of the devices first seen in a week, how many are active each later week.

    Activity first collapses to distinct (device, week) pairs, so the window
    that finds each device's first week sees at most one row per active week.
    """
    weeks = (activity.filter(F.col("maid").isNotNull())
                     .select("maid", week_start("activity_date").alias("week"))
                     .distinct())
    first = weeks.withColumn("cohort_week", F.min("week").over(Window.partitionBy("maid")))
    offsets = first.withColumn(
        "week_offset", (F.datediff("week", "cohort_week") / 7).cast("int"))
    active = offsets.groupBy("cohort_week", "week_offset").agg(
        F.count(F.lit(1)).alias("active_devices"))
    sizes = active.filter(F.col("week_offset") == 0).select(
        "cohort_week", F.col("active_devices").alias("cohort_size"))
    return active.join(sizes, "cohort_week")


def late_activity(activity: DataFrame) -> DataFrame:
    """Per load batch: rows, late rows, rows dated a week or more ahead, devices."""
    lw, ad = F.col("load_week"), F.col("activity_date")
    return (activity.groupBy("load_week")
                    .agg(F.count(F.lit(1)).alias("rows"),
                         F.count_if(ad < lw).alias("late_rows"),
                         F.count_if(ad >= F.date_add(lw, 7)).alias("future_rows"),
                         F.count_distinct("maid").alias("devices")))


def reaggregate_totals(totals: DataFrame, activity: DataFrame) -> DataFrame:
    """Totals rebuilt from stored totals plus one per activity row.

    This counts activity rows, not distinct days, as the full recompute does;
    partial aggregation folds each device's rows before the shuffle.
    """
    ones = activity.select(*PAIR, F.lit(1).cast("long").alias("total_days"))
    return (totals.select(*PAIR, F.col("total_days").cast("long"))
                  .unionByName(ones)
                  .groupBy(*PAIR).agg(F.sum("total_days").alias("total_days")))


def batch_day_counts(activity: DataFrame) -> DataFrame:
    """Distinct active days per load batch and (device, model) pair."""
    return (activity.groupBy("load_week", *PAIR)
                    .agg(F.size(F.collect_set("activity_date")).cast("long").alias("day_count")))


#: Pairs in a bucket of a stored table, about. A batch rewrites only the buckets that it has pairs of.
BUCKET_PAIRS = 500_000

CLOSED = "-closed"

#: Column with a pair's bucket. Rows dealt by it are merged and written as they lie, without a second shuffle.
BUCKET = "_bucket"


def accumulate_batch(totals: DataFrame, counts: DataFrame) -> DataFrame:
    """Apply one batch's day counts to running totals, replacing rows by key.

    The stored row of every (maid, device_model) in the batch is replaced by
    one carrying the stored total plus the batch count; a batch pair with no
    stored row is inserted; other stored rows stay as they are. Keys compare
    with SQL equality, so a pair with a NULL part never matches a stored row
    and is inserted as a new row. Both need the ``BUCKET`` of their pairs.
    """
    rows = totals.select(BUCKET, *PAIR, "total_days").unionByName(
        counts.select(BUCKET, *PAIR, F.col("day_count").cast("long").alias("total_days"))).repartition(BUCKET)
    unmatched = F.col("maid").isNull() | F.col("device_model").isNull()
    return (rows.withColumn("_own", F.when(unmatched, F.monotonically_increasing_id()))
                .groupBy(BUCKET, *PAIR, "_own").agg(F.sum("total_days").alias("total_days")).drop(BUCKET, "_own"))


def match_batch(stored: DataFrame, batch: DataFrame) -> DataFrame:
    """Full outer join of stored rows with a batch that has one row per pair, bucket by bucket; no pair has a NULL part."""
    sides = {"stored": stored, "batch": batch}
    packed = [rows.select(BUCKET, *PAIR, F.struct(*(x for x in rows.columns if x not in (BUCKET, *PAIR))).alias(side))
              for side, rows in sides.items()]
    return (packed[0].unionByName(packed[1], allowMissingColumns=True).repartition(BUCKET).groupBy(BUCKET, *PAIR)
                     .agg(F.collect_list("stored").alias("stored"), F.first("batch", ignorenulls=True).alias("batch"))
                     .select(*PAIR, F.explode_outer("stored").alias("stored"), "batch").select(*PAIR, "stored.*", "batch.*"))


def part_by_batch(stored: DataFrame, batch: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Stored rows whose pair may be in the batch, and those whose pair surely is not.

    Each pair of the batch sets one of 2**24 bits, which every task gets, so
    no stored row moves to be told apart.
    """
    code = F.xxhash64(*PAIR)
    slot = F.shiftrightunsigned(code, 46)
    bit = F.call_function("shiftleft", F.lit(1).cast("long"), code.bitwiseAND(F.lit(63)).cast("int"))
    bits = batch.groupBy(slot.alias("_slot")).agg(F.bit_or(bit).alias("_bits"))
    marked = stored.withColumn("_slot", slot).join(F.broadcast(bits), "_slot", "left")
    held = F.coalesce(F.col("_bits").bitwiseAND(bit) != 0, F.lit(False))
    return marked.filter(held).select(stored.columns), marked.filter(~held).select(stored.columns)


def apply_batches(root: str, start: DataFrame, batches: DataFrame, merge: Callable[[DataFrame, DataFrame], DataFrame],
                  closed: Column | None = None, bucket_pairs: int = BUCKET_PAIRS) -> DataFrame:
    """Apply weekly batches to the table below ``root`` one at a time, each once, in ``load_week`` order.

    ``merge`` makes new rows from the batch and the stored rows of its pairs (and maybe a few others), each with its
    ``BUCKET``, by which it deals them. Other rows of these buckets are written again as they lie, without a shuffle.
    All are published together with the week, so a
    run after a stop goes on with the first batch not yet applied. Rows marked
    by ``closed`` lie apart and are not read again; new ones are added to them.
    ``start`` fills a table that does not exist yet, whose number of buckets follows from the pairs to come.
    """
    spark = start.sparkSession
    path = f"{root}/batches/{uuid.uuid4().hex}"
    write_partitioned(batches, path, "load_week", "errorifexists")
    batches = spark.read.schema(batches.schema).parquet(path)
    table = ManifestTable(spark, root, F.lit(""))
    buckets = table.version().facts.get("buckets")
    if buckets is None:
        pairs = start.select(*PAIR).union(batches.select(*PAIR)).agg(F.approx_count_distinct(F.struct(*PAIR))).first()[0]
        buckets = pairs // bucket_pairs + 1
    bucket = F.pmod(F.xxhash64(*PAIR), F.lit(buckets)).cast("string")
    table.part = bucket if closed is None else F.concat(bucket, F.when(closed, F.lit(CLOSED)).otherwise(""))
    if table.version().number == 0:
        table.replace(start, buckets=buckets)
    for week, touched in batches.groupBy("load_week").agg(F.collect_set(bucket)).orderBy("load_week").collect():
        base = table.version()
        if str(week) <= base.facts.get("load_week", ""):
            continue
        batch = batches.filter(F.col("load_week") == F.lit(week))
        held, others = part_by_batch(table.read(base, touched), batch)
        merged = merge(held.withColumn(BUCKET, bucket), batch.withColumn(BUCKET, bucket)).unionByName(others.coalesce(len(touched)))
        new = {part: (base.parts.get(part, []) if part.endswith(CLOSED) else []) + folders
               for part, folders in table.write(merged, together=True).items()}
        table.publish(base, base.parts | new, merged.schema, load_week=str(week))
    return table.read()


def replay_batches(totals: DataFrame, activity: DataFrame, root: str, bucket_pairs: int = BUCKET_PAIRS) -> DataFrame:
    """Apply every load batch to the running totals stored below ``root``, starting from ``totals``.

    This is the weekly job (:func:`accumulate_batch`) run once per batch that
    the stored table lacks. A long backfill can use :func:`accumulate_totals`.
    """
    return apply_batches(root, totals.select(*PAIR, F.col("total_days").cast("long")), batch_day_counts(activity),
                         accumulate_batch, bucket_pairs=bucket_pairs)


def accumulate_exact_days(totals: DataFrame, activity: DataFrame, root: str) -> DataFrame:
    """Running totals below ``root`` that count a day once, even if several batches bring it.

    Each pair is stored with the days already counted, so a batch is told from
    those alone what is new. ``repeated_days`` counts days that a later batch
    brought again. Pairs with a NULL part are left out. ``totals`` is taken as
    it is, since it does not say which days it covers.
    """
    no_days = F.array().cast("array<date>")
    start = totals.dropna(subset=PAIR).select(*PAIR, F.col("total_days").cast("long"), F.lit(0).cast("long").alias("repeated_days"),
                                              no_days.alias("days"))
    batches = activity.dropna(subset=PAIR).groupBy("load_week", *PAIR).agg(F.collect_set("activity_date").alias("found"))

    def merge(stored: DataFrame, batch: DataFrame) -> DataFrame:
        known, found = F.coalesce("days", no_days), F.coalesce("found", no_days)
        new = F.array_except(found, known)
        return match_batch(stored, batch.drop("load_week")).select(
            *PAIR, (F.coalesce("total_days", F.lit(0)) + F.size(new)).cast("long").alias("total_days"),
            (F.coalesce("repeated_days", F.lit(0)) + F.size(found) - F.size(new)).cast("long").alias("repeated_days"),
            F.concat(known, new).alias("days"))

    return apply_batches(root, start, batches, merge).drop("days")


def totals_history(totals: DataFrame, activity: DataFrame, root: str) -> DataFrame:
    """Every total that a pair ever had, stored below ``root``, with the batches that set and replaced it.

    Each batch that holds a pair closes its current version and opens the
    next. ``valid_from`` is NULL for totals stored before the first batch,
    ``valid_to`` for current ones, so the totals of a past week are the rows
    with ``valid_from`` up to it and ``valid_to`` after it. Pairs with a NULL
    part have no history. Closed versions lie apart from current ones and are not read again.
    """
    never = F.lit(None).cast("date")
    start = totals.dropna(subset=PAIR).select(*PAIR, F.col("total_days").cast("long"), never.alias("valid_from"),
                                              never.alias("valid_to"))

    def merge(stored: DataFrame, batch: DataFrame) -> DataFrame:
        both = match_batch(stored, batch)
        current = F.struct((F.coalesce("total_days", F.lit(0)) + F.coalesce("day_count", F.lit(0))).alias("total_days"),
                           F.coalesce("load_week", "valid_from").alias("valid_from"), never.alias("valid_to"))
        closed = F.when(F.col("total_days").isNotNull() & F.col("day_count").isNotNull(),
                        F.struct("total_days", "valid_from", F.col("load_week").alias("valid_to")))
        versions = F.filter(F.array(current, closed), lambda x: x.isNotNull())
        return both.select(*PAIR, F.explode(versions).alias("version")).select(*PAIR, "version.*")

    return apply_batches(root, start, batch_day_counts(activity.dropna(subset=PAIR)), merge,
                         closed=F.col("valid_to").isNotNull())


def accumulate_totals(totals: DataFrame, activity: DataFrame) -> DataFrame:
    """Running totals after applying every load batch in order, in one pass.

    Replaying the batches one by one replaces a pair's row by the stored
    total plus the batch's distinct-day count, batch after batch; because
    the update is an addition, the row left after the last batch carries the
    stored total plus the sum of the pair's per-batch counts. Pairs with a
    NULL part never match a stored row, so each batch inserts its own row for
    them, and stored rows with a NULL part stay unchanged. The result equals
    :func:`replay_batches` row for row, with two aggregations instead of one
    shuffle of the whole table per batch. A day seen in two batches counts
    twice, as in the weekly job.
    """
    counts = batch_day_counts(activity)
    keyed = F.col("maid").isNotNull() & F.col("device_model").isNotNull()
    stored = totals.select(*PAIR, F.col("total_days").cast("long"))
    merged = (stored.filter(keyed)
              .unionByName(counts.filter(keyed).select(
                  *PAIR, F.col("day_count").cast("long").alias("total_days")))
              .groupBy(*PAIR).agg(F.sum("total_days").alias("total_days")))
    never_matched = counts.filter(~keyed).select(
        *PAIR, F.col("day_count").cast("long").alias("total_days"))
    return merged.unionByName(stored.filter(~keyed)).unionByName(never_matched)


def totals_audit(candidate: DataFrame, minimum_rows: int) -> DataFrame:
    """Violation counts of a totals candidate; all zero means it may be published."""
    per_pair = candidate.groupBy(*PAIR).agg(
        F.count(F.lit(1)).alias("_n"),
        F.count_if(F.col("total_days").isNull()).alias("_null_total"),
        F.count_if(F.col("total_days") < 1).alias("_below_one"))
    return per_pair.agg(
        F.coalesce(F.sum(F.when(F.col("maid").isNull(), F.col("_n"))), F.lit(0)).alias("null_maid"),
        F.coalesce(F.sum(F.when(F.col("device_model").isNull(), F.col("_n"))), F.lit(0))
         .alias("null_device_model"),
        F.coalesce(F.sum("_null_total"), F.lit(0)).alias("null_total_days"),
        F.coalesce(F.sum("_below_one"), F.lit(0)).alias("total_days_below_one"),
        F.count_if(F.col("_n") > 1).alias("repeated_pairs"),
        F.greatest(F.lit(minimum_rows) - F.coalesce(F.sum("_n"), F.lit(0)), F.lit(0))
         .alias("rows_missing"))


def audit_and_swap_totals(spark: SparkSession, current: DataFrame, candidate: DataFrame,
                          root: str) -> DataFrame:
    """Publish ``candidate`` in place of ``current`` only if it passes the audit.

    ``current`` becomes version 1 of the versioned table at ``root``; the
    candidate is written as version 2, audited, and published only when
    every check passes. Returns the published rows.
    """
    publish_version(spark, current, root)
    minimum = read_published(spark, root).count()
    audit_and_publish(spark, candidate, root, lambda df: totals_audit(df, minimum))
    return read_published(spark, root)


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB dialect).

_WEEK = "CAST(activity_date - CAST((isodow(activity_date) - 1) AS INTEGER) AS DATE)"

COUNT_DISTINCT_ACTIVE_DAYS_SQL = """
SELECT maid, device_model, count(DISTINCT activity_date) AS active_days
FROM device_activity GROUP BY 1, 2
"""

WEEKLY_ACTIVE_DEVICES_BY_MODEL_SQL = f"""
SELECT {_WEEK} AS week, device_model, count(DISTINCT maid) AS devices, count(*) AS pings
FROM device_activity GROUP BY 1, 2
"""

DEVICE_WEEKLY_RETENTION_SQL = f"""
WITH w AS (SELECT DISTINCT maid, {_WEEK} AS week FROM device_activity WHERE maid IS NOT NULL),
c AS (SELECT maid, min(week) AS cohort_week FROM w GROUP BY 1),
a AS (SELECT c.cohort_week, CAST(date_diff('day', c.cohort_week, w.week) / 7 AS INTEGER) AS week_offset,
             count(*) AS active_devices
      FROM w JOIN c USING (maid) GROUP BY 1, 2),
s AS (SELECT cohort_week, count(*) AS cohort_size FROM c GROUP BY 1)
SELECT a.cohort_week, a.week_offset, a.active_devices, s.cohort_size FROM a JOIN s USING (cohort_week)
"""

LATE_ACTIVITY_BY_WEEK_SQL = """
SELECT load_week, count(*) AS rows,
       count(*) FILTER (WHERE activity_date < load_week) AS late_rows,
       count(*) FILTER (WHERE activity_date >= load_week + INTERVAL 7 DAY) AS future_rows,
       count(DISTINCT maid) AS devices
FROM device_activity GROUP BY 1
"""

REAGGREGATE_DEVICE_DAY_TOTALS_SQL = """
SELECT maid, device_model, sum(total_days) AS total_days FROM (
    SELECT maid, device_model, total_days FROM device_day_totals
    UNION ALL
    SELECT maid, device_model, 1 FROM device_activity)
GROUP BY 1, 2
"""
