"""Streaming distinct active-day counts per device id and model."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterline.operators.incremental import merge_into_versioned, read_published

PAIR = ["maid", "device_model"]


def day_counts_stream(activity: DataFrame) -> DataFrame:
    """Running distinct-day counts: each (pair, day) is counted the first time it is seen.

    The seen (pair, day) triples are streaming state in the checkpoint, so a
    day repeated in a later batch, or replayed after a restart, is not
    counted twice; rows of any lateness still count.
    """
    return (activity.select(*PAIR, "activity_date")
                    .dropDuplicates([*PAIR, "activity_date"])
                    .groupBy(*PAIR).agg(F.count(F.lit(1)).alias("active_days")))


def run_day_counts_stream(spark: SparkSession, activity: DataFrame, table_root: str,
                          checkpoint: str) -> DataFrame:
    """Maintain the counts table from a telemetry stream and return it."""
    def upsert(batch: DataFrame, batch_id: int) -> None:
        merge_into_versioned(spark, batch, table_root, PAIR, batch_id + 1)

    query = (day_counts_stream(activity).writeStream.outputMode("update")
             .foreachBatch(upsert).option("checkpointLocation", checkpoint)
             .trigger(availableNow=True).start())
    query.awaitTermination()
    return read_published(spark, table_root)
