"""Small hand-built inputs shared by the tests.

The trips below are made up for the tests: nine rows whose every expected
output was worked out by hand, covering the tie-break between duplicate
keys, both feeds, the window's inclusive edge, refunds, unknown payment
codes and zones, a missing vendor and a missing payment type.
"""

import datetime as dt

YELLOW_SCHEMA = (
    "VendorID int, tpep_pickup_datetime timestamp_ntz, tpep_dropoff_datetime timestamp_ntz, "
    "passenger_count bigint, trip_distance double, RatecodeID bigint, store_and_fwd_flag string, "
    "PULocationID int, DOLocationID int, payment_type bigint, fare_amount double, extra double, "
    "mta_tax double, tip_amount double, tolls_amount double, improvement_surcharge double, "
    "total_amount double, congestion_surcharge double, Airport_fee double, "
    "cbd_congestion_fee double")

GREEN_SCHEMA = (
    "VendorID int, lpep_pickup_datetime timestamp_ntz, lpep_dropoff_datetime timestamp_ntz, "
    "store_and_fwd_flag string, RatecodeID bigint, PULocationID int, DOLocationID int, "
    "passenger_count bigint, trip_distance double, fare_amount double, extra double, "
    "mta_tax double, tip_amount double, tolls_amount double, ehail_fee double, "
    "improvement_surcharge double, total_amount double, payment_type bigint, trip_type bigint, "
    "congestion_surcharge double, cbd_congestion_fee double")


def ts(text):
    return dt.datetime.fromisoformat(text)


# (feed, vendor, pickup, drop-off, pickup zone, payment, distance, fare, total)
GOLDEN_TRIPS = [
    ("yellow", 1, "2025-03-01 10:00:59", "2025-03-01 10:01:00", 1, 1, 1.0, 10.0, 20.0),
    ("yellow", 1, "2025-03-01 10:00:59", "2025-03-01 10:01:00", 1, 1, 1.0, 11.0, 22.0),
    ("green", 1, "2025-03-01 10:00:59", "2025-03-01 10:01:00", 1, 1, 1.0, 8.0, 10.0),
    ("yellow", 1, "2025-03-03 09:00:00", "2025-03-03 09:00:59", 1, 9, 3.0, 30.0, 40.0),
    ("yellow", 1, "2025-03-03 12:00:00", "2025-03-03 11:50:00", 999, 2, 2.0, -5.0, -5.0),
    ("yellow", 4, "2026-02-28 00:00:00", "2026-02-28 00:10:00", 2, 1, 5.0, 0.0, 4.0),
    ("yellow", 1, "2026-02-28 00:00:01", "2026-02-28 00:10:00", 2, 1, 5.0, 9.0, 9.0),
    ("yellow", None, "2025-03-04 08:00:00", "2025-03-04 08:10:00", 1, 1, 1.0, 9.0, 9.0),
    ("green", 7, "2025-03-04 08:00:00", "2025-03-04 08:10:00", 1, None, 1.0, 9.0, 9.0),
]


def golden_sources(spark):
    """The golden trips as raw feeds plus two-zone and two-payment lookups."""
    from meterline.sources.feeds import TripSources

    yellow, green = [], []
    for feed, vendor, pu_t, do_t, pu, pay, dist, fare, total in GOLDEN_TRIPS:
        if feed == "yellow":
            yellow.append((vendor, ts(pu_t), ts(do_t), 1, dist, 1, "N", pu, 2, pay, fare,
                           0.0, 0.0, 0.0, 0.0, 0.0, total, 0.0, 0.0, 0.0))
        else:
            green.append((vendor, ts(pu_t), ts(do_t), "N", 1, pu, 2, 1, dist, fare, 0.0, 0.0,
                          0.0, 0.0, None, 0.0, total, pay, 1, 0.0, 0.0))
    zones = spark.createDataFrame(
        [(1, "Borough A", "Alpha", "Zone A"), (2, "Borough B", "Beta", "Zone B")],
        "LocationID bigint, Borough string, Zone string, service_zone string")
    payments = spark.createDataFrame([(1, "Card"), (2, "Cash")],
                                     "payment_type bigint, description string")
    return TripSources(yellow=spark.createDataFrame(yellow, YELLOW_SCHEMA),
                       green=spark.createDataFrame(green, GREEN_SCHEMA),
                       zones=zones, payments=payments)
