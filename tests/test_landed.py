"""Landed CSV lines: type sniffing, header drift, conversion and re-runs."""

import uuid

from pyspark.sql import functions as F

from meterline.plans import jobs
from meterline.session import checkpoint_root
from meterline.sources import landed
from tests.oracle import data_dir

LINES_SCHEMA = "file_name string, line_no long, line string"


def _lines(spark, files):
    rows = []
    for name, text in files.items():
        for i, line in enumerate(text, start=1):
            rows.append((name, i, line))
    return spark.createDataFrame(rows, LINES_SCHEMA)


# Made-up landed files: header drift (an added column, a case-only rename,
# a moved column), an empty column, repeated lines and a float count.
FILES = {
    "yellow_tripdata_2019-01-000.csv.gz": [
        "VendorID,tpep_pickup_datetime,tpep_dropoff_datetime,passenger_count,fare_amount",
        "1,2019-01-02 18:48:15,2019-01-02 19:03:15,5,16.74",
        "1,2019-01-02 18:48:15,2019-01-02 19:03:15,5,16.74",
        "2,2019-01-03 08:00:00,2019-01-03 08:10:00,,-3.5"],
    "yellow_tripdata_2019-02-000.csv.gz": [
        "vendorid,tpep_pickup_datetime,tpep_dropoff_datetime,fare_amount,passenger_count,congestion_surcharge",
        "4,2019-02-05 13:41:55,2019-02-05 14:03:06,30.55,1.0,2.5"],
    "green_tripdata_2019-01-000.csv.gz": [
        "VendorID,lpep_pickup_datetime,lpep_dropoff_datetime,ehail_fee,trip_type",
        "2,2019-01-01 00:10:00,2019-01-01 00:20:00,,1"],
}


def test_sniffed_types(spark):
    got = {(r.file_name[:18], r.column_name): r.inferred_type
           for r in landed.infer_column_types(_lines(spark, FILES)).collect()}
    assert got[("yellow_tripdata_20", "VendorID")] == "bigint"
    assert got[("yellow_tripdata_20", "tpep_pickup_datetime")] == "timestamp"
    assert got[("yellow_tripdata_20", "fare_amount")] == "double"
    assert got[("green_tripdata_201", "ehail_fee")] == "string"
    per_file = {(r.file_name, r.column_name): r.inferred_type
                for r in landed.infer_column_types(_lines(spark, FILES)).collect()}
    assert per_file[("yellow_tripdata_2019-02-000.csv.gz", "passenger_count")] == "double"
    assert per_file[("yellow_tripdata_2019-01-000.csv.gz", "passenger_count")] == "bigint"


def test_drift_report(spark):
    got = sorted(tuple(r) for r in landed.schema_drift(_lines(spark, FILES)).collect())
    assert got == sorted([
        ("yellow_tripdata_2019-02-000.csv.gz", "vendorid", "case_renamed"),
        ("yellow_tripdata_2019-02-000.csv.gz", "congestion_surcharge", "added"),
        ("yellow_tripdata_2019-02-000.csv.gz", "fare_amount", "moved"),
        ("yellow_tripdata_2019-02-000.csv.gz", "passenger_count", "moved"),
    ])


def test_conversion_aligns_by_header_name(spark):
    rows = {(r.file_name[:23], r.line_no): r for r in landed.convert_lines(_lines(spark, FILES)).collect()}
    feb = rows[("yellow_tripdata_2019-02", 2)]
    assert (feb.vendorid, feb.fare_amount, feb.passenger_count, feb.congestion_surcharge) == \
        (4, 30.55, 1.0, 2.5)
    assert str(feb.source_month) == "2019-02-01" and feb.taxi_type == "yellow"
    jan = rows[("yellow_tripdata_2019-01", 4)]
    assert jan.passenger_count is None and jan.fare_amount == -3.5 and jan.congestion_surcharge is None
    assert len(rows) == 5


def test_rerun_converts_only_new_months(spark):
    root = f"{checkpoint_root(spark)}/tests/landed-{uuid.uuid4().hex}"
    first = {k: v for k, v in FILES.items() if "2019-01" in k}
    done = landed.ingest_landed(spark, _lines(spark, first), root)
    assert done == {"green": ["2019-01-01"], "yellow": ["2019-01-01"]}
    again = landed.ingest_landed(spark, _lines(spark, FILES), root, database="raw_test")
    assert again == {"green": [], "yellow": ["2019-02-01"]}
    assert landed.read_converted(spark, root, ["green", "yellow"]).count() == 5
    assert spark.table("raw_test.yellow_tripdata").count() == 4


def test_ingest_job_covers_every_data_line(spark):
    folder = data_dir("sf0.01")
    converted = jobs.ingest_landed_csv(spark, folder)
    lines = spark.read.parquet(f"{folder}/landed_csv_lines.parquet")
    assert converted.count() == lines.filter(F.col("line_no") > 1).count()
    assert converted.select("file_name", "line_no").distinct().count() == converted.count()
