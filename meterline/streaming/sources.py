"""Streaming readers over Parquet sources."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession


def read_parquet_stream(spark: SparkSession, path: str, files_per_trigger: int | None = None,
                        schema=None) -> DataFrame:
    """A stream of the Parquet files under ``path`` (a folder, or one file).

    The schema is taken from the files present now unless given. A single
    file is read through a one-file pattern over its folder, since a stream
    source watches a folder. Each file is taken once.
    """
    schema = schema if schema is not None else spark.read.parquet(path).schema
    reader = spark.readStream.schema(schema)
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    if path.endswith(".parquet") and not os.path.isdir(path):
        folder, name = os.path.split(path.rstrip("/"))
        return reader.option("basePath", folder).parquet(f"{folder}/{name[:-1]}[{name[-1]}]")
    return reader.parquet(path)
