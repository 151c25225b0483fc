"""Readers for the raw trip feeds, the two lookups and the device telemetry.

Each table is one Parquet dataset below a folder, named as the feeds land it.
Reads are lazy: filters and column selections of later steps reach the scan.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

YELLOW = "yellow_tripdata"
GREEN = "green_tripdata"
ZONES = "taxi_zone_lookup"
PAYMENTS = "payment_type_lookup"
LANDED_CSV = "landed_csv_lines"
DEVICE_ACTIVITY = "device_activity"
DEVICE_TOTALS = "device_day_totals"


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def scan_parquet(spark: SparkSession, path: str) -> DataFrame:
    """Read a Parquet file, folder or glob in place as a source table."""
    return spark.read.parquet(path)


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return scan_parquet(spark, table_path(folder, name))


@dataclass(frozen=True)
class TripSources:
    """The raw inputs of the trip models."""

    yellow: DataFrame
    green: DataFrame
    zones: DataFrame
    payments: DataFrame

    @classmethod
    def from_folder(cls, spark: SparkSession, folder: str) -> "TripSources":
        return cls(
            yellow=read_table(spark, folder, YELLOW),
            green=read_table(spark, folder, GREEN),
            zones=read_table(spark, folder, ZONES),
            payments=read_table(spark, folder, PAYMENTS),
        )
