"""File sources and sinks: CSV scans, conversion, month-by-month ingest and
drift-tolerant multi-file reads, on small files the tests write."""

import csv
import gzip
import os
import tempfile

from pyspark.sql.types import DoubleType, LongType, TimestampNTZType

from meterline.session import new_workspace
from meterline.sources import files


def _csv(folder, name, text):
    path = os.path.join(folder, name)
    with gzip.open(path, "wt") as fh:
        fh.write(text)
    return path


# Made-up monthly files: the second adds a column and renames one by case.
JAN = "VendorID,tpep_pickup_datetime,fare_amount\n1,2019-01-02 18:48:15,16\n2,2019-01-03 08:00:00,-3\n"
FEB = "vendorid,tpep_pickup_datetime,fare_amount,congestion_surcharge\n4,2019-02-05 13:41:55,30.55,2.5\n"
MAR = "VendorID,tpep_pickup_datetime,fare_amount\n1,2019-03-01 00:00:00,7\n"


def test_scan_csv_types(spark):
    folder = tempfile.mkdtemp(prefix="csv-")
    df = files.scan_csv(spark, _csv(folder, "jan.csv.gz", JAN))
    types = {f.name: f.dataType for f in df.schema.fields}
    assert isinstance(types["VendorID"], LongType)
    assert isinstance(types["tpep_pickup_datetime"], TimestampNTZType)
    assert df.count() == 2


def test_repeat_ingest_converts_only_new_months(spark):
    folder = tempfile.mkdtemp(prefix="csv-")
    dst = os.path.join(tempfile.mkdtemp(prefix="pq-"), "yellow")
    months = {"2019-01-01": [_csv(folder, "jan.csv.gz", JAN)],
              "2019-02-01": [_csv(folder, "feb.csv.gz", FEB)]}
    assert files.ingest_missing_months(spark, months, dst) == ["2019-01-01", "2019-02-01"]
    months["2019-03-01"] = [_csv(folder, "mar.csv.gz", MAR)]
    assert files.ingest_missing_months(spark, months, dst) == ["2019-03-01"]
    assert files.ingest_missing_months(spark, months, dst) == []
    out = spark.read.option("mergeSchema", "true").parquet(dst)
    assert out.count() == 4
    assert out.filter("congestion_surcharge IS NOT NULL").count() == 1


def test_union_by_name_widens_drifting_types(spark):
    base = tempfile.mkdtemp(prefix="pq-")
    a, b = os.path.join(base, "a"), os.path.join(base, "b")
    spark.createDataFrame([(1, 10)], "VendorID long, passenger_count long").write.parquet(a)
    spark.createDataFrame([(1.5, 2, "x")], "passenger_count double, VendorID long, extra string") \
        .write.parquet(b)
    df = files.scan_union_by_name(spark, [a, b])
    assert isinstance(df.schema["passenger_count"].dataType, DoubleType)
    rows = sorted((r.VendorID, r.passenger_count, r.extra) for r in df.collect())
    assert rows == [(1, 10.0, None), (2, 1.5, "x")]


def test_csv_to_parquet_and_publish(spark):
    folder = tempfile.mkdtemp(prefix="csv-")
    dst = os.path.join(tempfile.mkdtemp(prefix="pq-"), "jan")
    files.csv_to_parquet(spark, _csv(folder, "jan.csv.gz", JAN), dst)
    assert any(name.endswith(".gz.parquet") for name in os.listdir(dst))
    view = files.publish_view(spark.read.parquet(dst), "jan_trips")
    assert spark.sql("SELECT count(*) FROM jan_trips").first()[0] == view.count() == 2
    table = files.load_raw_table(spark, spark.read.parquet(dst), "raw_files_test", "jan",
                                 os.path.join(tempfile.mkdtemp(prefix="tbl-"), "jan"),
                                 database_location=tempfile.mkdtemp(prefix="db-"))
    assert table.count() == 2


def test_seed_text_comes_back_exactly(spark):
    texts = [" both ends ", "a, b", 'said "so"', "two\nlines", "two\r\nlines", "back\\", "unknown", "#1", "\u00e9", "e\u0301"]
    path = os.path.join(tempfile.mkdtemp(prefix="csv-"), "seed.csv")
    with open(path, "w", newline="", encoding="utf-8") as out:
        csv.writer(out, lineterminator="\n").writerows([["code", "label"], *enumerate(texts), [99, ""], ["", "x"]])
    root = f"{new_workspace(spark, 'tests')}/seed"
    for _ in range(2):  # loading again replaces the rows
        rows = {r.code: r.label for r in files.load_seed(spark, path, "code bigint, label string", root).collect()}
        assert rows == {**dict(enumerate(texts)), 99: None, None: "x"}
