"""Faulty trips set aside, tables published only when tested, and reports on reporting itself.

The trips written out here are made up for the tests.
"""

import dataclasses
import itertools
import uuid

from pyspark.sql import functions as F

from meterline.plans import jobs, landed_fact, operations, release
from meterline.session import checkpoint_root
from tests.fixtures import golden_sources, ts
from tests.oracle import data_dir


def _root(spark):
    return f"{checkpoint_root(spark)}/tests/{uuid.uuid4().hex}"


def test_faulty_trips_keep_all_their_columns_and_the_rest_goes_on(spark):
    sources = golden_sources(spark)
    sound, faulty = release.split_faulty(spark, sources, _root(spark))
    assert sorted((r.taxi_type, r.reasons) for r in release.faulty_trips(faulty).collect()) == [
        ("green", "null_payment_type"), ("yellow", "null_vendor_id"), ("yellow", "outside_window"),
        ("yellow", "unaccepted_vendor_id")]
    for feed in ("green", "yellow"):
        raw, kept, aside = getattr(sources, feed), getattr(sound, feed), faulty[feed]
        assert kept.columns == raw.columns and aside.columns == [*raw.columns, "reasons"]
        assert raw.exceptAll(kept.unionByName(aside.drop("reasons"))).count() == 0
        assert raw.count() == kept.count() + aside.count()


def test_a_failed_test_keeps_the_published_version(spark):
    root, sources = _root(spark), golden_sources(spark)
    none = {"dim_locations": 0, "dim_vendors": 0, "fct_trips": 0, "monthly_revenue_per_location": 0, "monthly_day_type_avg": 0}
    assert release.readable_rows(spark, root) == none
    assert release.release_models(spark, sources, root) == {"dim_locations": True, "dim_vendors": False, "fct_trips": False}
    assert release.readable_rows(spark, root) == none | {"dim_locations": 2}

    sound, _ = release.split_faulty(spark, sources, _root(spark))
    assert all(release.release_models(spark, sound, root).values())
    before = release.readable_rows(spark, root)
    assert before["fct_trips"] == 4 and before["dim_vendors"] == 1

    # A missing fare holds the fact back alone.
    bad = dataclasses.replace(sound, yellow=sound.yellow.withColumn("fare_amount", F.lit(None).cast("double")))
    assert release.release_models(spark, bad, root) == {"dim_locations": True, "dim_vendors": True, "fct_trips": False}
    assert release.readable_rows(spark, root) == before

    results = spark.read.parquet(f"{root}/test_results")
    assert results.count() == 3 * 8  # every test ran each time
    assert {r.test_name: r.failures for r in results.filter("failures > 0").collect() if r.relation == "fct_trips"} == {
        "fct_trips.vendor_id.accepted_values": 1, "fct_trips.fare_amount.not_null": 3}


def test_repeated_values_are_counted(spark):
    assert release.repeated_values(spark.createDataFrame([("a",), ("b",), (None,), (None,)], "x string"), "x") == 0
    assert release.repeated_values(spark.createDataFrame([("a",), ("b",), ("a",), (None,)], "x string"), "x") == 1


def test_sound_trips_pass_every_test_of_the_fact(spark):
    found = {(r.run, r.relation): r for r in jobs.publish_models_after_tests(spark, data_dir("sf0.001")).collect()}
    assert len(found) == 10
    assert all(found[1, name].published for name in ("dim_locations", "dim_vendors", "fct_trips"))
    assert not found[2, "fct_trips"].published
    assert found[1, "fct_trips"].row_count == found[2, "fct_trips"].row_count > 0
    assert found[1, "monthly_day_type_avg"].published is None


def _most_pairs(minutes):
    """The largest number of disjoint pairs at most 5 apart, by trying all."""
    if len(minutes) < 2:
        return 0
    first, rest = minutes[0], minutes[1:]
    return max([_most_pairs(rest), *(1 + _most_pairs(rest[:i] + rest[i + 1 :]) for i, x in enumerate(rest) if abs(x - first) <= 5)])


def test_pooled_rides_match_every_way_of_pairing(spark):
    cases = [[0], [0, 0, 0], [0, 5, 10, 15], [0, 6, 11, 17], [0, 5, 11, 12, 13, 30], [3, 3, 8, 9, 20, 25, 31]]
    cases += [list(x) for x in itertools.combinations((0, 4, 9, 15, 16, 22), 4)]
    rows = [(i, 2, ts(f"2025-03-01 10:{m:02}:00")) for i, case in enumerate(cases) for m in case]
    trips = spark.createDataFrame(rows, "pickup_location_id int, dropoff_location_id int, pickup_datetime timestamp_ntz")
    found = {r.pickup_location_id: r for r in operations.pooled_ride_savings(trips).collect()}
    for i, case in enumerate(cases):
        assert (found[i].trips, found[i].saved_rides) == (len(case), _most_pairs(case)), case


def test_gaps_of_a_vendor(spark):
    days = {1: [1, 2, 9], 2: [4, 5], 6: range(1, 10)}
    trips = spark.createDataFrame([("green", v, ts(f"2025-03-{d:02} 08:00:00")) for v, found in days.items() for d in found],
                                  "taxi_type string, vendor_id int, pickup_datetime timestamp_ntz")
    assert sorted((r.vendor_id, r.gap_start.day, r.gap_end.day, r.gap_days, r.still_open)
                  for r in operations.vendor_gaps(trips).collect()) == [
        (1, 3, 8, 6, False), (2, 1, 3, 3, False), (2, 6, 9, 4, True)]
    assert operations.vendor_gaps(trips.limit(0)).count() == 0


def test_revenue_is_restated_by_late_trips(spark):
    rows = [("2019-01-05 10:00:00", "2019-01-01", 10.0, 1), ("2019-01-06 10:00:00", "2019-03-01", -4.0, 1),
            ("2019-01-07 10:00:00", "2019-03-01", None, 1), ("2019-01-07 11:00:00", "2019-02-01", 9.0, None)]
    trips = spark.createDataFrame([("green", ts(p), ts(m).date(), a, k, 1.0) for p, m, a, k in rows],
                                  "taxi_type string, pickup_datetime timestamp_ntz, source_month date, total_amount double, "
                                  "payment_type int, trip_distance double")
    found = landed_fact.revenue_as_reported(trips.withColumn("total_amount", F.col("total_amount").cast("decimal(18,3)")))
    assert [(r.as_of_month.month, r.new_trips, r.trips, float(r.revenue)) for r in found.orderBy("as_of_month").collect()] == [
        (1, 1, 1, 10.0), (3, 2, 3, 6.0)]


def test_the_latest_report_has_every_trip(spark):
    found = jobs.monthly_revenue_as_reported(spark, data_dir("sf0.001"))
    latest = {(r.revenue_month, r.taxi_type): r.n for r in found.groupBy("revenue_month", "taxi_type").agg(F.max("trips").alias("n")).collect()}
    expected = jobs.late_arrivals_by_month(spark, data_dir("sf0.001")).collect()
    assert latest == {(r.month, r.taxi_type): r.trips for r in expected}
