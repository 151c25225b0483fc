"""The trip fact loaded month by month, against a plain Python replay of its rules."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from meterline.plans import landed_fact
from meterline.session import new_workspace
from meterline.sources.landed import convert_lines
from tests.oracle import data_dir

HEADER = ("VendorID,{0}_pickup_datetime,{0}_dropoff_datetime,PULocationID,DOLocationID,"
          "payment_type,trip_distance,fare_amount")


def _trip(pickup, payment="1", fare="9", vendor=1):
    return f"{vendor},{pickup},2020-12-31 00:00:00,10,20,{payment},1.5,{fare}"


# Made-up landed files: a trip repeated in a later month, one without payment
# repeated with it, late trips of both feeds, a tie with the newest pickup and
# pickups at and beyond the window's bounds.
FILES = {
    "yellow_tripdata_2020-01-000.csv.gz": [
        HEADER.format("tpep"), _trip("2020-01-05 10:00:00", fare="7"), _trip("2020-01-05 10:00:00", fare="3"),
        _trip("2020-01-31 23:00:00"), _trip("2020-01-31 23:30:00", payment=""), _trip("2018-12-31 23:59:59")],
    "yellow_tripdata_2020-02-000.csv.gz": [
        HEADER.format("tpep"), _trip("2020-01-31 23:00:00", fare="1"), _trip("2020-01-31 23:30:00"),
        _trip("2020-01-20 08:00:00"), _trip("2020-02-10 08:00:00"), _trip("2020-02-28 08:00:00")],
    "green_tripdata_2020-02-000.csv.gz": [
        HEADER.format("lpep"), _trip("2020-01-31 23:00:00"), _trip("2020-02-11 08:00:00")],
    "green_tripdata_2020-03-000.csv.gz": [
        HEADER.format("lpep"), _trip("2020-02-27 08:00:00"), _trip("2020-02-28 08:00:00"),
        _trip("2021-01-01 00:00:00"), _trip("2021-01-01 00:00:01")],
}


def _lines(spark, files):
    return spark.createDataFrame([(name, i, line) for name, lines in files.items()
                                  for i, line in enumerate(lines, start=1)],
                                 "file_name string, line_no long, line string")


def _replay(spark, lines):
    """Keys of the trips in the fact, and of all trips, by the rules taken one row at a time."""
    lo, hi = dt.datetime(2019, 1, 1), dt.datetime(2021, 1, 1)
    kept = {}
    for r in sorted(convert_lines(lines).collect(), key=lambda r: (r.file_name, r.line_no)):
        key = (r.taxi_type, r.vendorid, r.pickup_datetime, r.dropoff_datetime, r.pulocationid, r.dolocationid)
        if None not in key:
            kept.setdefault(key, r)
    valid = {k: r for k, r in kept.items()
             if lo <= r.pickup_datetime <= hi and r.payment_type is not None and r.trip_distance is not None}
    stored, mark = set(), None
    for month in sorted({r.source_month for r in valid.values()}):
        new = {k for k, r in valid.items() if r.source_month == month and (mark is None or k[2] > mark)}
        stored |= new
        mark = max([k[2] for k in new], default=mark)
    return stored, set(valid)


def _keys(df):
    rows = [(r.taxi_type, r.vendor_id, r.pickup_datetime, r.dropoff_datetime, r.pickup_location_id,
             r.dropoff_location_id) for r in df.collect()]
    assert len(rows) == len(set(rows))
    return set(rows)


@pytest.fixture(scope="module")
def lookups(spark):
    folder = data_dir("sf0.001")
    return [spark.read.parquet(f"{folder}/{name}_lookup.parquet") for name in ("payment_type", "taxi_zone")]


def test_months_extend_one_fact(spark, lookups):
    lines, root = _lines(spark, FILES), new_workspace(spark, "tests")
    stored, valid = _replay(spark, lines)
    fact = landed_fact.load_months(spark, lines, *lookups, root)
    assert _keys(fact) == stored and len(stored) == 6 and len(valid) == 10
    assert fact.filter("fare_amount = 7").count() == 1  # the first line of a repeated trip
    every_trip = landed_fact.all_trips(spark, root, *lookups)
    late = {(str(r.month), r.taxi_type): (r.trips, r.late_trips)
            for r in landed_fact.late_arrivals(every_trip, fact).collect()}
    assert late == {("2020-01-01", "yellow"): (3, 1), ("2020-02-01", "yellow"): (2, 0),
                    ("2020-01-01", "green"): (1, 1), ("2020-02-01", "green"): (3, 2),
                    ("2021-01-01", "green"): (1, 0)}


def test_loading_goes_on_after_a_stop(spark, lookups):
    root = new_workspace(spark, "tests")
    early = {name: lines for name, lines in FILES.items() if "2020-03" not in name}
    first = landed_fact.load_months(spark, _lines(spark, early), *lookups, root, most=1)
    assert first.count() == 2
    landed_fact.fact_table(spark, root).write(first.limit(1))  # what a load leaves that stops before it is published
    lines = _lines(spark, FILES)
    for _ in range(2):  # the second time there is nothing left to load
        fact = landed_fact.load_months(spark, lines, *lookups, root)
        assert _keys(fact) == _replay(spark, lines)[0]


def test_late_trips_are_added_to_their_months_alone(spark, lookups):
    root, lines = new_workspace(spark, "tests"), _lines(spark, FILES)
    table = landed_fact.fact_table(spark, root)
    landed_fact.load_months(spark, lines, *lookups, root, most=2)
    mark = table.version().facts["newest_pickup"]
    landed_fact.backfill_late(spark, *lookups, root)
    assert table.version().facts["newest_pickup"] == mark
    landed_fact.load_months(spark, lines, *lookups, root)
    before = table.version()
    assert _keys(landed_fact.backfill_late(spark, *lookups, root)) == _replay(spark, lines)[1]
    after = table.version()
    assert after.number == before.number + 1 and after.parts["2021-01-01"] == before.parts["2021-01-01"]
    landed_fact.backfill_late(spark, *lookups, root)
    assert table.version().number == after.number


def test_compacting_leaves_one_file_a_month(spark, lookups):
    lines, root = spark.read.parquet(f"{data_dir('sf0.001')}/landed_csv_lines.parquet"), new_workspace(spark, "tests")
    landed_fact.load_months(spark, lines, *lookups, root)
    fact = landed_fact.backfill_late(spark, *lookups, root)
    months = landed_fact.compact_files(spark, root).collect()
    table = landed_fact.fact_table(spark, root)
    assert sum(r.trips for r in months) == fact.count() and {r.files for r in months} == {1}
    assert sum(r.total_amount for r in months) == fact.agg(F.sum("total_amount")).first()[0]
    assert table.read().exceptAll(fact).count() == 0
    version = table.version().number
    landed_fact.compact_files(spark, root)
    assert table.version().number == version


def test_landed_tables(spark, lookups):
    lines = spark.read.parquet(f"{data_dir('sf0.01')}/landed_csv_lines.parquet")
    fact = landed_fact.load_months(spark, lines, *lookups, new_workspace(spark, "tests"))
    assert _keys(fact) == _replay(spark, lines)[0]
