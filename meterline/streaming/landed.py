"""Streaming conversion of landed CSV files, each file exactly once."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterline.operators.incremental import table_exists
from meterline.sources.landed import CONVERTED_COLUMNS, convert_lines

REGISTRY = "_converted_files"


def convert_batch(spark: SparkSession, lines: DataFrame, target_root: str, batch_id: int) -> None:
    """Convert the files of one micro-batch that no earlier batch converted.

    Files arrive whole. A registry table records which batch converted each
    file; files registered by an earlier batch are skipped, so a file
    offered again is not converted twice. Rows land per feed under
    ``source_month=<month>/file_name=<file>`` by dynamic partition overwrite,
    so replaying a batch after a failure rewrites the same folders instead of
    adding rows; the registry entry is written after the data.
    """
    registry = f"{target_root}/{REGISTRY}"
    names = lines.select("file_name").distinct()
    if table_exists(spark, registry):
        earlier = spark.read.parquet(registry).filter(F.col("batch_id") != batch_id)
        names = names.join(earlier.select("file_name"), "file_name", "left_anti")
    names = names.persist()
    rows = convert_lines(lines.join(names, "file_name", "left_semi"))
    for feed in sorted({r[0] for r in rows.select("taxi_type").distinct().collect()}):
        (rows.filter(F.col("taxi_type") == feed)
             .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
             .partitionBy("source_month", "file_name")
             .parquet(f"{target_root}/{feed}_tripdata"))
    (names.withColumn("batch_id", F.lit(batch_id).cast("long"))
          .coalesce(1).write.mode("append").parquet(registry))
    names.unpersist()


def run_landed_stream(spark: SparkSession, lines: DataFrame, target_root: str,
                      checkpoint: str) -> DataFrame:
    """Convert landed files as they arrive; return both feeds' converted rows."""
    query = (lines.writeStream
             .foreachBatch(lambda batch, batch_id: convert_batch(spark, batch, target_root, batch_id))
             .option("checkpointLocation", checkpoint)
             .trigger(availableNow=True).start())
    query.awaitTermination()
    frames = []
    for feed in ("green", "yellow"):
        path = f"{target_root}/{feed}_tripdata"
        if table_exists(spark, path):
            frames.append(spark.read.parquet(path).select(*CONVERTED_COLUMNS))
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


