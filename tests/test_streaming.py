"""Streaming jobs give the batch results whatever the batch boundaries,
and neither a restart nor a re-offered file adds rows twice."""

import time
import uuid

import pytest
from pyspark.sql import functions as F

from meterline.plans import devices, jobs
from meterline.session import checkpoint_root, new_workspace
from meterline.sources.feeds import TripSources
from meterline.streaming import devices as sdev
from meterline.streaming import landed as slanded
from meterline.streaming import trips as strips
from meterline.streaming.sources import read_parquet_stream
from tests.oracle import data_dir


def _split(df, path, parts):
    """Write ``df`` as ``parts`` files in arrival order under ``path``."""
    df.repartitionByRange(parts, df.columns[1]).write.parquet(path)
    return path


@pytest.fixture(scope="module")
def root(spark):
    return f"{checkpoint_root(spark)}/tests/stream-{uuid.uuid4().hex}"


@pytest.fixture(scope="module")
def sources(spark):
    return TripSources.from_folder(spark, data_dir("sf0.001"))


def test_device_counts_stream(spark, root):
    activity = spark.read.parquet(f"{data_dir('sf0.001')}/device_activity.parquet")
    path = _split(activity, f"{root}/in/activity", 3)
    got = sdev.run_day_counts_stream(spark, read_parquet_stream(spark, path, files_per_trigger=1),
                                     f"{root}/days", f"{root}/days_cp")
    expected = devices.count_distinct_days(activity)
    assert got.exceptAll(expected).count() == 0 and expected.exceptAll(got).count() == 0


def test_landed_stream_converts_each_file_once(spark, root):
    lines = spark.read.parquet(f"{data_dir('sf0.001')}/landed_csv_lines.parquet")
    first_file = lines.select(F.min("file_name")).first()[0]
    path = f"{root}/in/lines"
    lines.write.parquet(f"{path}/part=1")
    # Offer one whole file again in a later arrival.
    lines.filter(F.col("file_name") == first_file).write.parquet(f"{path}/part=2")
    out = slanded.run_landed_stream(
        spark, read_parquet_stream(spark, path, files_per_trigger=1).drop("part"),
        f"{root}/raw", f"{root}/raw_cp")
    assert out.count() == lines.filter("line_no > 1").count()
    assert out.select("file_name", "line_no").distinct().count() == out.count()


def test_hourly_counts_drop_rows_later_than_the_allowance(spark, root):
    import datetime as dt
    from tests.fixtures import GREEN_SCHEMA, YELLOW_SCHEMA

    def yellow(times):
        # Made-up pickups: only the time and zone matter here.
        return spark.createDataFrame(
            [(1, dt.datetime.fromisoformat(t), dt.datetime.fromisoformat(t), 1, 1.0, 1, "N", 5, 6,
              1, 1.0, 0.0, 0.0, 0.0, 0.0, 0.0, 1.0, 0.0, 0.0, 0.0) for t in times], YELLOW_SCHEMA)

    # Arrivals in order: the 09:00 hour is final once a later batch has
    # passed 10:00 plus the allowance; the 09:15 pickup arrives after that.
    path = f"{root}/in/late_yellow"
    # The pickup dated 2131 is a meter error: set aside, it closes no hour.
    arrivals = [["2025-03-01 09:10:00", "2131-01-01 00:00:00"], ["2025-03-01 09:20:00", "2025-03-01 12:30:00"],
                ["2025-03-01 12:40:00"], ["2025-03-01 09:15:00"]]
    for i, times in enumerate(arrivals, start=1):
        yellow(times).coalesce(1).write.parquet(f"{path}/arrival={i}")
        time.sleep(1.2)
    green_path = f"{root}/in/late_green"
    spark.createDataFrame([], GREEN_SCHEMA).write.parquet(green_path)
    out = strips.run_hourly_pickups(
        spark, read_parquet_stream(spark, green_path),
        read_parquet_stream(spark, path, files_per_trigger=1).drop("arrival"),
        f"{root}/hourly", f"{root}/hourly_cp")
    got = {(r.pickup_hour, r.pickups) for r in out.collect()}
    assert got == {(dt.datetime(2025, 3, 1, 9), 2)}
    assert spark.read.parquet(f"{root}/hourly_rejected").count() == 1


def test_streams_go_on_in_a_lasting_target(spark):
    """Only lines that landed since the last run are converted by the next."""
    source, target = new_workspace(spark, "tests"), new_workspace(spark, "tests")
    lines = spark.read.parquet(f"{data_dir('sf0.001')}/landed_csv_lines.parquet")
    early = F.col("file_name").contains("_2019-")
    lines.filter(early).write.parquet(f"{source}/landed_csv_lines.parquet")
    n_early = lines.filter(early & (F.col("line_no") > 1)).count()
    assert jobs.stream_landed_csv_ingest(spark, source, target).count() == n_early
    lines.filter(~early).write.mode("append").parquet(f"{source}/landed_csv_lines.parquet")
    for _ in range(2):
        done = jobs.stream_landed_csv_ingest(spark, source, target)
        assert done.count() == lines.filter("line_no > 1").count()
    registry = spark.read.parquet(f"{target}/raw/_converted_files")
    assert registry.filter(early).select("batch_id").distinct().collect() == [(0,)]
