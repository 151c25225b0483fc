"""Incremental loads, full refresh, keyed upsert, schema evolution and
audited publishing, with the state transitions checked row by row."""

import datetime as dt
import os
import uuid

import pytest
from pyspark.sql import functions as F

from meterline.functions import month_start
from meterline.operators import incremental as inc
from meterline.plans import jobs, quality
from meterline.session import checkpoint_root
from tests.fixtures import golden_sources
from tests.oracle import data_dir

SCHEMA = "trip_id string, pickup_datetime timestamp_ntz, fare double"


def _path(spark, name):
    return f"{checkpoint_root(spark)}/tests/{name}-{uuid.uuid4().hex}"


def _rows(spark, rows):
    return spark.createDataFrame(
        [(k, dt.datetime.fromisoformat(t), f) for k, t, f in rows], SCHEMA)


def _load(spark, batch, path):
    return inc.incremental_load(spark, batch, path, "pickup_datetime", "pickup_month",
                                month_start("pickup_datetime"))


def _keys(spark, path):
    return sorted(r.trip_id for r in spark.read.parquet(path).collect())


def test_incremental_load_skips_late_rows_and_ties(spark):
    path = _path(spark, "incremental")
    assert _load(spark, _rows(spark, [("a", "2025-01-10 10:00:00", 1.0),
                                      ("b", "2025-02-01 09:00:00", 1.0)]), path) is None
    offered = _rows(spark, [("late", "2025-01-20 00:00:00", 1.0),
                            ("tie", "2025-02-01 09:00:00", 1.0),
                            ("new", "2025-03-01 00:00:00", 1.0)])
    _load(spark, offered, path)
    assert _keys(spark, path) == ["a", "b", "new"]
    _load(spark, offered, path)
    assert _keys(spark, path) == ["a", "b", "new"]
    inc.full_refresh(_rows(spark, [("a", "2025-01-10 10:00:00", 1.0),
                                   ("b", "2025-02-01 09:00:00", 1.0)]).unionByName(offered),
                     path, "pickup_month", month_start("pickup_datetime"))
    assert _keys(spark, path) == ["a", "b", "late", "new", "tie"]


def test_empty_table_is_a_first_load(spark):
    path = _path(spark, "empty")
    spark.createDataFrame([], SCHEMA).withColumn("pickup_month", F.lit(None).cast("date")) \
        .write.parquet(path)
    _load(spark, _rows(spark, [("a", "2025-01-10 10:00:00", 1.0)]), path)
    assert _keys(spark, path) == ["a"]


def test_builds_replace_the_tables_of_a_lasting_folder(spark):
    root = _path(spark, "models")
    for build in (jobs.build_location_dimension, jobs.build_vendor_dimension, jobs.build_trip_facts):
        old = build(spark, data_dir("odd"), root).count()
        new = build(spark, data_dir("sf0.001"), root)
        assert old and new.exceptAll(build(spark, data_dir("sf0.001"))).count() == 0
        assert new.count() == build(spark, data_dir("sf0.001")).count()


def test_new_columns_join_the_table(spark):
    path = _path(spark, "evolve")
    month = month_start("pickup_datetime")
    inc.append_with_new_columns(_rows(spark, [("a", "2025-01-10 00:00:00", 1.0)]), path,
                                "pickup_month", month)
    second = _rows(spark, [("b", "2025-02-10 00:00:00", 2.0)]).drop("fare") \
        .withColumn("pickup_hour", F.lit(7))
    inc.append_with_new_columns(second, path, "pickup_month", month)
    df = inc.read_evolved(spark, path, ["trip_id", "pickup_datetime", "fare", "pickup_hour"])
    assert df.columns[:4] == ["trip_id", "pickup_datetime", "fare", "pickup_hour"]
    got = {r.trip_id: (r.fare, r.pickup_hour) for r in df.collect()}
    assert got == {"a": (1.0, None), "b": (None, 7)}


def test_failed_audit_leaves_published_version(spark):
    root = _path(spark, "versions")
    current = spark.createDataFrame([("x", "m", 3)], "maid string, device_model string, total_days long")
    inc.publish_version(spark, current, root)
    bad = spark.createDataFrame([(None, "m", 3)], "maid string, device_model string, total_days long")
    result = inc.audit_and_publish(
        spark, bad, root, lambda df: df.agg(F.count_if(F.col("maid").isNull()).alias("null_maid")))
    assert not result["passed"]
    assert [tuple(r) for r in inc.read_published(spark, root).collect()] == [("x", "m", 3)]
    good = spark.createDataFrame([("x", "m", 4)], "maid string, device_model string, total_days long")
    result = inc.audit_and_publish(
        spark, good, root, lambda df: df.agg(F.count_if(F.col("maid").isNull()).alias("null_maid")))
    assert result["passed"] and result["version"] == 3
    assert [tuple(r) for r in inc.read_published(spark, root).collect()] == [("x", "m", 4)]
    assert os.path.isdir(f"{root}/v=1".replace("file:", ""))


@pytest.mark.parametrize("minutes_before, expected", [
    (6 * 60, "pass"), (None, "warn"), (365 * 24 * 60 + 1, "error")])
def test_freshness_grades(spark, minutes_before, expected):
    as_of = dt.datetime(2026, 4, 1)
    newest = as_of - (dt.timedelta(hours=6, seconds=1) if minutes_before is None
                      else dt.timedelta(minutes=minutes_before))
    feed = spark.createDataFrame([(newest,), (None,)], "tpep_pickup_datetime timestamp_ntz")
    row = quality.source_freshness([("yellow_tripdata", feed, "tpep_pickup_datetime")],
                                   "2026-04-01 00:00:00").first()
    assert row.status == expected
    assert row.age_seconds == int((as_of - newest).total_seconds())


@pytest.mark.parametrize("job, replaced", [
    (jobs.load_trip_facts_incremental, 0), (jobs.full_refresh_trip_facts, 1), (jobs.evolve_fact_schema, 0)])
def test_the_fact_is_dealt_by_month_only_for_its_target(spark, monkeypatch, job, replaced):
    writes, write = [], jobs.write_fact
    monkeypatch.setattr(jobs, "_sources", lambda *_: golden_sources(spark))
    monkeypatch.setattr(jobs, "write_fact", lambda fact, path: writes.append(path) or write(fact, path))
    assert job(spark, "").count() > 0
    assert len(writes) == replaced
