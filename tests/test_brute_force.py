"""Jobs without reference SQL, checked against plain Python over the same rows."""

import math
import re
from collections import Counter, defaultdict

import pytest

from meterline.plans import jobs
from meterline.sources import landed
from meterline.sources.feeds import TripSources
from tests.oracle import data_dir


@pytest.fixture(scope="module")
def folder():
    return data_dir("sf0.01")


@pytest.fixture(scope="module")
def lines(spark, folder):
    return [tuple(r) for r in spark.read.parquet(f"{folder}/landed_csv_lines.parquet").collect()]


def test_profile_columns(spark, folder):
    yellow = spark.read.parquet(f"{folder}/yellow_tripdata.parquet")
    pdf = yellow.toPandas()
    got = jobs.profile_columns(spark, folder).collect()
    assert [r.column_name for r in got] == list(pdf.columns)
    assert [r.position for r in got] == list(range(1, len(pdf.columns) + 1))
    for r in got:
        assert r.rows == len(pdf)
        assert r.null_count == int(pdf[r.column_name].isna().sum())
        assert r.data_type == yellow.schema[r.column_name].dataType.simpleString()


def _sniff(values):
    values = [v for v in values if v != ""]
    if not values:
        return "string"
    for kind, pattern in (("bigint", landed.INTEGER_PATTERN), ("double", landed.DECIMAL_PATTERN),
                          ("timestamp", landed.TIMESTAMP_PATTERN)):
        if all(re.match(pattern, v) for v in values):
            return kind
    return "string"


def test_sniffed_types_match_python(spark, folder, lines):
    headers = {f: line.split(",") for f, n, line in lines if n == 1}
    fields = defaultdict(list)
    for f, n, line in lines:
        if n > 1:
            for i, v in enumerate(line.split(",")):
                fields[(f, i + 1)].append(v)
    expected = {(f, i + 1, name, _sniff(fields[(f, i + 1)]))
                for f, cols in headers.items() for i, name in enumerate(cols)}
    got = {tuple(r) for r in jobs.infer_csv_column_types(spark, folder).collect()}
    assert got == expected


def test_drift_report_matches_python(spark, folder, lines):
    headers = {f: line.split(",") for f, n, line in lines if n == 1}
    expected = set()
    by_feed = defaultdict(list)
    for f in sorted(headers):
        by_feed[f.split("_tripdata")[0]].append(f)
    for files in by_feed.values():
        for base, cur in zip(files, files[1:]):
            b, c = headers[base], headers[cur]
            bl, cl = {x.lower(): x for x in b}, {x.lower(): x for x in c}
            expected |= {(cur, x, "added") for x in c if x.lower() not in bl}
            expected |= {(cur, x, "missing") for x in b if x.lower() not in cl}
            expected |= {(cur, x, "case_renamed") for x in c if x.lower() in bl and bl[x.lower()] != x}
            shared_c = [x for x in c if x.lower() in bl]
            shared_b = [x.lower() for x in b if x.lower() in cl]
            expected |= {(cur, x, "moved") for i, x in enumerate(shared_c) if shared_b[i] != x.lower()}
    got = {tuple(r) for r in jobs.csv_schema_drift_report(spark, folder).collect()}
    assert got == expected


def test_converted_values_match_python(spark, lines):
    small = data_dir("sf0.001")
    got = {(r.file_name, r.line_no): r for r in jobs.ingest_landed_csv(spark, small).collect()}
    raw = [tuple(r) for r in spark.read.parquet(f"{small}/landed_csv_lines.parquet").collect()]
    headers = {f: [h.lower() for h in line.split(",")] for f, n, line in raw if n == 1}
    checked = 0
    for f, n, line in raw:
        if n == 1:
            continue
        row = got[(f, n)]
        values = dict(zip(headers[f], line.split(",")))
        fare = values.get("fare_amount", "")
        assert row.fare_amount == (float(fare) if fare else None)
        vendor = values.get("vendorid", "")
        assert row.vendorid == (int(vendor) if vendor else None)
        count = values.get("passenger_count", "")
        assert row.passenger_count == (float(count) if count else None)
        checked += 1
    assert checked == len(got)


def test_models_read_the_staged_trips_from_one_stored_copy(spark):
    jobs.build_all_models(spark, data_dir("sf0.001"))
    for feed in ("stg_green_tripdata", "stg_yellow_tripdata"):
        files = spark.table(feed).inputFiles()
        assert files and all(f"/{feed}/" in file for file in files)


def test_preview_rows_come_from_the_fact(spark, folder):
    preview = jobs.preview_fact_rows(spark, folder)
    fact = jobs.build_trip_facts(spark, folder)
    assert preview.count() == 50 and preview.distinct().count() == 50
    assert preview.exceptAll(fact).count() == 0


def test_vendor_contract(spark, folder):
    row = jobs.dim_vendors_contract_check(spark, folder).first()
    assert (row.column_name, row.declared_type, row.actual_type, row.null_count, row.passed) == \
        ("vendor_id", "int", "int", 0, True)


def test_hourly_pickups_final_hours_are_exact(spark):
    small = data_dir("sf0.001")
    out = jobs.stream_hourly_pickups_with_watermark(spark, small).collect()
    s = TripSources.from_folder(spark, small)
    expected = Counter()
    for feed, df, col in (("yellow", s.yellow, "tpep_pickup_datetime"),
                          ("green", s.green, "lpep_pickup_datetime")):
        for r in df.select(col, "PULocationID").collect():
            if r[0] is not None:
                expected[(r[1], feed, r[0].replace(minute=0, second=0, microsecond=0))] += 1
    assert out
    for r in out:
        assert expected[(r.pickup_location_id, r.taxi_type, r.pickup_hour)] == r.pickups


def test_zone_label_conflicts_match_python(spark, folder):
    import unicodedata
    zones = [tuple(r) for r in spark.read.parquet(f"{folder}/taxi_zone_lookup.parquet")
             .select("LocationID", "Zone").collect()]
    groups = defaultdict(list)
    for loc, zone in zones:
        if zone is not None:
            groups[unicodedata.normalize("NFC", zone).strip().casefold()].append((loc, zone))
    expected = set()
    for folded, members in groups.items():
        spellings = len({z for _, z in members})
        if len(members) > 1 or spellings > 1:
            expected |= {(folded, loc, z, len(members), spellings) for loc, z in members}
    got = {tuple(r) for r in jobs.zone_label_conflicts(spark, folder).collect()}
    assert got == expected and got
