"""Device telemetry jobs against brute-force answers computed in pandas."""

import datetime as dt

import pandas as pd
import pytest
from pyspark.sql import functions as F

from meterline.operators.manifest import ManifestTable
from meterline.plans import devices
from meterline.session import new_workspace
from tests.oracle import data_dir, rows_match


@pytest.fixture(scope="module", params=["odd", "sf0.01"])
def tables(spark, request):
    folder = data_dir(request.param)
    return (spark.read.parquet(f"{folder}/device_activity.parquet"),
            spark.read.parquet(f"{folder}/device_day_totals.parquet"))


def _brute_force_accumulate(activity: pd.DataFrame, totals: pd.DataFrame):
    state = [list(r) for r in totals[["maid", "device_model", "total_days"]].itertuples(index=False)]
    for week in sorted(activity["load_week"].unique()):
        batch = activity[activity["load_week"] == week]
        counts = {}
        for r in batch.itertuples(index=False):
            counts.setdefault((r.maid, r.device_model), set()).add(r.activity_date)
        index = {(m, d): i for i, (m, d, _) in enumerate(state) if m is not None and d is not None}
        for (m, d), days in counts.items():
            if m is not None and d is not None and (m, d) in index:
                state[index[(m, d)]][2] += len(days)
            else:
                state.append([m, d, len(days)])
    return [tuple(r) for r in state]


def _none(df: pd.DataFrame) -> pd.DataFrame:
    return df.astype(object).where(df.notna(), None)


def test_accumulate_equals_batch_by_batch_replay(spark, tables):
    activity, totals = tables
    expected = _brute_force_accumulate(_none(activity.toPandas()), _none(totals.toPandas()))
    got = [tuple(r) for r in devices.accumulate_totals(totals, activity).collect()]
    assert rows_match(got, expected) is None
    root = new_workspace(spark, "tests")
    weeks = [r[0] for r in activity.select("load_week").distinct().orderBy("load_week").collect()]
    half = weeks[len(weeks) // 2]
    landed = activity.filter(activity.load_week <= half)
    after_half = [tuple(r) for r in devices.replay_batches(totals, landed, root).collect()]
    assert rows_match(after_half, _brute_force_accumulate(_none(landed.toPandas()), _none(totals.toPandas()))) is None
    for _ in range(2):  # goes on with the weeks not yet applied, then has nothing to do
        replayed = [tuple(r) for r in devices.replay_batches(totals, activity, root).collect()]
        assert rows_match(replayed, expected) is None


def test_a_small_batch_leaves_other_buckets_as_they_are(spark):
    root = new_workspace(spark, "tests")
    # Made-up devices.
    totals = spark.createDataFrame([(f"d{i}", "m", 1) for i in range(200)], "maid string, device_model string, total_days long")
    ping = spark.createDataFrame([("d7", "m", dt.date(2025, 1, 6), dt.date(2025, 1, 6))],
                                 "maid string, device_model string, activity_date date, load_week date")
    devices.replay_batches(totals, ping.limit(0), root, bucket_pairs=20)
    table = ManifestTable(spark, root, F.lit(""))
    before = table.version().parts
    rows = {r.maid: r.total_days for r in devices.replay_batches(totals, ping, root).collect()}
    assert rows == {f"d{i}": 1 + (i == 7) for i in range(200)}
    after = table.version().parts
    assert len(before) == len(after) > 5 and sum(before[x] != after[x] for x in before) == 1


def test_a_batch_is_merged_with_the_rows_of_its_pairs_alone(spark):
    # Made-up devices.
    totals = spark.createDataFrame([(f"d{i}", "m", 1) for i in range(200)], "maid string, device_model string, total_days long")
    pings = spark.createDataFrame([(x, "m", dt.date(2025, 1, 6), dt.date(2025, 1, 6)) for x in ("d7", "new", None)],
                                  "maid string, device_model string, activity_date date, load_week date")
    merged = []

    def merge(stored, batch):
        merged.extend(r.maid for r in stored.collect())
        return devices.accumulate_batch(stored, batch)

    found = devices.apply_batches(new_workspace(spark, "tests"), totals, devices.batch_day_counts(pings), merge)
    assert merged == ["d7"]
    assert sorted((r.maid or "", r.total_days) for r in found.collect()) == sorted(
        [(f"d{i}", 1 + (i == 7)) for i in range(200)] + [("new", 1), ("", 1)])


def test_a_merged_bucket_lies_in_one_task(spark):
    # Made-up devices.
    totals = spark.createDataFrame([(f"d{i}", "m", 1) for i in range(400)], "maid string, device_model string, total_days long")
    pings = spark.createDataFrame([(f"d{i}", "m", dt.date(2025, 1, 6), dt.date(2025, 1, 6)) for i in range(400)],
                                  "maid string, device_model string, activity_date date, load_week date")
    bucket = F.pmod(F.xxhash64(*devices.PAIR), F.lit(20)).cast("string")
    stored, counts = (x.withColumn(devices.BUCKET, bucket) for x in (totals, devices.batch_day_counts(pings)))
    for merged in (devices.accumulate_batch(stored, counts), devices.match_batch(stored, counts)):
        assert merged.count() == 400
        places = merged.select(bucket.alias("bucket"), F.spark_partition_id().alias("task")).distinct().collect()
        assert len(places) == len({r.bucket for r in places}) == 20


def test_exact_days_count_each_day_once(spark, tables):
    activity, totals = tables
    expected = {(r.maid, r.device_model): [r.total_days, 0] for r in totals.collect() if r.maid and r.device_model}
    seen = set()
    for r in activity.select("load_week", "maid", "device_model", "activity_date").distinct().orderBy("load_week").collect():
        if r.maid is not None and r.device_model is not None:
            total = expected.setdefault((r.maid, r.device_model), [0, 0])
            total[tuple(r[1:]) in seen] += 1
            seen.add(tuple(r[1:]))
    half = activity.filter("load_week < '2025-08-01'")
    root = new_workspace(spark, "tests")
    devices.accumulate_exact_days(totals, half, root)
    got = devices.accumulate_exact_days(totals, activity, root)
    assert got.columns == ["maid", "device_model", "total_days", "repeated_days"]
    assert rows_match([tuple(r) for r in got.collect()], [(*pair, *n) for pair, n in expected.items()]) is None
    assert any(n for _, n in expected.values())


def test_history_holds_every_total(spark, tables):
    activity, totals = tables
    root = new_workspace(spark, "tests")
    devices.totals_history(totals, activity.filter("load_week < '2025-08-01'"), root)
    history = devices.totals_history(totals, activity, root).toPandas()
    weeks = sorted(activity.select("load_week").distinct().toPandas()["load_week"])
    for week in (None, weeks[0], weeks[len(weeks) // 2], weeks[-1]):
        seen = _none(activity.filter(F.col("load_week") <= F.lit(week)).toPandas())
        expected = [r for r in _brute_force_accumulate(seen, _none(totals.toPandas())) if None not in r]
        valid = [(r.maid, r.device_model, r.total_days) for r in _none(history).itertuples()
                 if (r.valid_from is None or (week and r.valid_from <= week))
                 and (r.valid_to is None or not week or r.valid_to > week)
                 and (week or r.valid_from is None)]
        assert rows_match(valid, expected) is None


def test_reaggregate_law(spark, tables):
    activity, totals = tables
    out = devices.reaggregate_totals(totals, activity)
    stored = totals.groupBy().sum("total_days").first()[0]
    assert out.groupBy().sum("total_days").first()[0] == stored + activity.count()


def test_retention_offset_zero_is_cohort(spark, tables):
    activity, _ = tables
    rows = devices.weekly_retention(activity).filter("week_offset = 0").collect()
    assert rows and all(r.active_devices == r.cohort_size for r in rows)


def test_approx_devices_within_bounds(spark, tables):
    activity, _ = tables
    exact = {(r.week, r.device_model): r.devices
             for r in devices.weekly_active_devices(activity).collect()}
    approx = {(r.week, r.device_model): r.approx_devices
              for r in devices.approx_weekly_active_devices(activity).collect()}
    assert exact.keys() == approx.keys()
    errors = [abs(approx[k] - v) / v if v else float(approx[k] != 0) for k, v in exact.items()]
    assert max(errors) <= 0.15
    assert sum(e <= 0.05 for e in errors) >= 0.95 * len(errors)


def test_audit_rejects_null_pairs(spark, tables):
    activity, totals = tables
    root = f"{new_workspace(spark, 'tests')}/totals"
    published = devices.audit_and_swap_totals(
        spark, totals, devices.reaggregate_totals(totals, activity), root)
    assert rows_match([tuple(r) for r in published.collect()],
                      [tuple(r) for r in totals.collect()]) is None
