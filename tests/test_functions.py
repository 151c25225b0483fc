"""Column expressions and small operators on hand-made rows, including odd ones."""

import datetime as dt

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from meterline.functions import (
    day_bucket,
    duration_minutes,
    is_weekend,
    surrogate_key,
    vendor_name,
    week_start,
    whole_seconds_between,
)
from meterline.operators.relational import deduplicate, enforce_not_null
from meterline.plans.quality import unpivot_columns

T = dt.datetime.fromisoformat


def test_duration_counts_minute_boundaries(spark):
    rows = [(T("2025-03-01 10:00:59"), T("2025-03-01 10:01:00"), 1),
            (T("2025-03-03 09:00:00"), T("2025-03-03 09:00:59"), 0),
            (T("2025-03-03 12:00:00"), T("2025-03-03 11:50:00"), -10),
            (T("2025-03-08 23:59:30"), T("2025-03-09 00:00:10"), 1),
            (T("2024-12-31 23:00:00"), T("2025-01-02 00:00:00"), 1500)]
    df = spark.createDataFrame(rows, "s timestamp_ntz, e timestamp_ntz, want long")
    got = df.select(duration_minutes("s", "e").alias("m"), "want").collect()
    assert all(r.m == r.want for r in got)


def test_seconds_boundaries_ignore_fractions(spark):
    df = spark.createDataFrame([(T("2026-01-01 00:00:00.700000"), T("2026-01-01 00:00:10"))],
                               "s timestamp_ntz, e timestamp_ntz")
    assert df.select(whole_seconds_between("s", "e")).first()[0] == 10
    assert df.select(whole_seconds_between("e", "s")).first()[0] == -10


def test_surrogate_key_text(spark):
    import hashlib
    df = spark.createDataFrame([(1, T("2025-01-01 10:00:00.120000"), None)],
                               "v int, t timestamp_ntz, s string")
    got = df.select(surrogate_key("v", "t", "s")).first()[0]
    text = "1-2025-01-01 10:00:00.12-_dbt_utils_surrogate_key_null_"
    assert got == hashlib.md5(text.encode()).hexdigest()


def test_calendar_helpers(spark):
    df = spark.createDataFrame([(T("2025-03-01 10:00:00"),), (T("2025-03-03 00:00:00"),),
                                (T("2025-03-09 23:59:59"),)], "t timestamp_ntz")
    got = df.select(week_start("t").alias("w"), is_weekend("t").alias("we"),
                    day_bucket("t").alias("d")).collect()
    assert [str(r.w) for r in got] == ["2025-02-24", "2025-03-03", "2025-03-03"]
    assert [r.we for r in got] == [True, False, True]
    assert got[0].d == T("2025-03-01 00:00:00")


def test_vendor_names(spark):
    df = spark.createDataFrame([(1,), (2,), (4,), (6,), (7,), (None,)], "v int")
    assert [r[0] for r in df.select(vendor_name("v")).collect()] == [
        "Creative Mobile Technologies, LLC", "Curb Mobility, LLC", None,
        "Myle Technologies Inc", "Helix", None]


def test_deduplicate_keeps_first_by_order_nulls_last(spark):
    df = spark.createDataFrame([(1, None, "a"), (1, 5, "b"), (1, 3, "c"), (2, None, "d")],
                               "k int, o int, tag string")
    got = sorted(tuple(r) for r in deduplicate(df, ["k"], ["o"]).collect())
    assert got == [(1, 3, "c"), (2, None, "d")]


def test_enforce_not_null_fails_the_job(spark):
    ok = spark.createDataFrame([(1,)], "vendor_id int")
    assert enforce_not_null(ok, "vendor_id").count() == 1
    bad = spark.createDataFrame([(1,), (None,)], "vendor_id int")
    with pytest.raises(PySparkException):
        enforce_not_null(bad, "vendor_id").select(F.sum("vendor_id")).collect()


def test_doubles_as_plain_text(spark):
    values = {1e7: "10000000.0", 5e-4: "0.0005", 12.5: "12.5", -1.25e9: "-1250000000.0", 1e300: "1.0E300", 0.0: "0.0"}
    df = spark.createDataFrame([(x,) for x in values], "amount double")
    assert [r.column_value for r in unpivot_columns(df).collect()] == list(values.values())
