"""Table maintenance on plain Parquet: incremental loads, schema evolution,
full refreshes and versioned audit-and-publish.

Tables are folders of Parquet files, partitioned where a job names a
partition column. Writes go through Spark's committer, so a failed job leaves
no partial files; re-runs are safe because every step either skips work that
is already committed or rewrites whole partitions.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException


def table_exists(spark: SparkSession, path: str) -> bool:
    """True when ``path`` holds a Parquet table; false for a missing or empty folder. Other errors are raised."""
    try:
        spark.read.parquet(path).schema
        return True
    except AnalysisException as error:
        if error.getCondition() in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            return False
        raise


def read_table(spark: SparkSession, path: str, merge_schema: bool = False) -> DataFrame:
    reader = spark.read.option("mergeSchema", "true") if merge_schema else spark.read
    return reader.parquet(path)


def write_partitioned(df: DataFrame, path: str, partition_col: str, mode: str) -> None:
    """Write ``df`` partitioned by ``partition_col``.

    Rows are first rebalanced on the partition column; adaptive execution
    splits a large partition value over several tasks and merges small ones,
    so each value gets a few well-sized files instead of one file per task.
    """
    (df.hint("rebalance", partition_col)
       .write.mode(mode)
       .option("partitionOverwriteMode", "dynamic")
       .partitionBy(partition_col)
       .parquet(path))


def high_water_mark(spark: SparkSession, path: str, col: str,
                    partition_col: str | None = None):
    """Greatest ``col`` stored in the table; ``None`` when missing or empty.

    When the table is partitioned by a monotone function of ``col`` (the
    pickup month of the pickup time), the newest partition value is found
    first, from the partition column alone, and only that partition's
    ``col`` values are read.
    """
    if not table_exists(spark, path):
        return None
    table = read_table(spark, path)
    if partition_col is not None and partition_col in table.columns:
        newest = table.agg(F.max(partition_col)).first()[0]
        if newest is None:
            return None
        table = table.filter(F.col(partition_col) == F.lit(newest))
    return table.agg(F.max(col)).first()[0]


def literal_of(value):
    """A collected value as a literal; zoneless times do not pass through any time zone."""
    if isinstance(value, dt.datetime):
        return F.lit(value.isoformat(sep=" ")).cast("timestamp_ntz")
    return F.lit(value)


def incremental_load(spark: SparkSession, batch: DataFrame, path: str, col: str,
                     partition_col: str, partition_expr) -> int | None:
    """Append the rows of ``batch`` strictly past the table's high-water mark.

    A missing table, or one without rows, is a first load and takes the whole
    batch. The mark is fetched once and applied as a literal, so the filter
    reaches the batch's scan. Late rows and ties with the mark are skipped;
    :func:`full_refresh` picks them up. Returns the mark used.
    """
    mark = high_water_mark(spark, path, col, partition_col)
    rows = batch if mark is None else batch.filter(F.col(col) > literal_of(mark))
    write_partitioned(rows.withColumn(partition_col, partition_expr), path, partition_col,
                      "append")
    return mark


def full_refresh(df: DataFrame, path: str, partition_col: str, partition_expr) -> None:
    """Replace the whole table with ``df`` (every previous partition is dropped)."""
    (df.withColumn(partition_col, partition_expr)
       .hint("rebalance", partition_col)
       .write.mode("overwrite")
       .option("partitionOverwriteMode", "static")
       .partitionBy(partition_col)
       .parquet(path))


def append_with_new_columns(batch: DataFrame, path: str, partition_col: str,
                            partition_expr) -> None:
    """Append a batch whose columns may differ from the stored ones.

    New columns join the table and are NULL in older rows; columns missing
    from the batch stay and are NULL in its rows. Readers merge the schemas
    (:func:`read_evolved`); no stored file is rewritten.
    """
    write_partitioned(batch.withColumn(partition_col, partition_expr), path, partition_col,
                      "append")


def read_evolved(spark: SparkSession, path: str, column_order: Sequence[str]) -> DataFrame:
    """Read a table whose files carry different columns, in a chosen column order.

    Columns named in ``column_order`` come first, in that order; any other
    stored column follows in the order the merged schema lists it.
    """
    df = read_table(spark, path, merge_schema=True)
    rest = [c for c in df.columns if c not in column_order]
    return df.select(*[c for c in column_order if c in df.columns], *rest)


# --- versioned tables: write, audit, publish --------------------------------

LOG_SCHEMA = "version long, path string, published boolean, recorded_at timestamp_ntz"


def _log_path(root: str) -> str:
    return f"{root}/_publish_log"


def _log(spark: SparkSession, root: str) -> DataFrame | None:
    log = _log_path(root)
    return read_table(spark, log) if table_exists(spark, log) else None


def published_version(spark: SparkSession, root: str):
    """``(version, path)`` of the published version of a versioned table, or None."""
    log = _log(spark, root)
    if log is None:
        return None
    row = log.filter("published").orderBy(F.col("version").desc()).first()
    return None if row is None else (row["version"], row["path"])


def _next_version(spark: SparkSession, root: str) -> int:
    log = _log(spark, root)
    last = None if log is None else log.agg(F.max("version")).first()[0]
    return 1 if last is None else last + 1


def read_published(spark: SparkSession, root: str) -> DataFrame:
    version = published_version(spark, root)
    if version is None:
        raise FileNotFoundError(f"no published version under {root}")
    return spark.read.parquet(version[1])


def _record(spark: SparkSession, root: str, version: int, path: str, published: bool = True) -> None:
    row = [(version, path, published, dt.datetime.now(dt.timezone.utc).replace(tzinfo=None))]
    spark.createDataFrame(row, LOG_SCHEMA).coalesce(1).write.mode("append").parquet(_log_path(root))


def publish_version(spark: SparkSession, df: DataFrame, root: str) -> int:
    """Store ``df`` as the next published version of a versioned table, unaudited."""
    version = _next_version(spark, root)
    path = f"{root}/v={version}"
    df.write.mode("errorifexists").parquet(path)
    _record(spark, root, version, path)
    return version


def audit_and_publish(spark: SparkSession, candidate: DataFrame, root: str, audit) -> dict:
    """Write ``candidate`` as a new version, audit it, and publish it if it passes.

    ``audit`` maps the written candidate to a one-row DataFrame of violation
    counts; every count must be zero. Each attempt is one row of the table's
    publish log, a single-file commit, so readers of :func:`read_published`
    see the old version or the new one, never a mix. Earlier versions stay on
    disk; a failed audit is logged unpublished and leaves the published
    version untouched.
    """
    current = published_version(spark, root)
    version = _next_version(spark, root)
    path = f"{root}/v={version}"
    candidate.write.mode("errorifexists").parquet(path)
    written = spark.read.parquet(path)
    violations = audit(written).first().asDict()
    passed = all(v == 0 for v in violations.values())
    _record(spark, root, version, path, published=passed)
    return {"version": version, "passed": passed, "violations": violations,
            "previous": None if current is None else current[0]}


def merge_into_versioned(spark: SparkSession, updates: DataFrame, root: str,
                         keys: Sequence[str], version: int) -> bool:
    """Replace rows of a versioned table by key with ``updates`` as ``version``.

    Keys compare NULL-safely, so a NULL key part is a key value of its own.
    The merged rows are written as a new version and then published; a
    version already published (a replayed streaming batch) is skipped, which
    makes the merge idempotent. Returns whether a version was written.
    """
    current = published_version(spark, root)
    if current is not None and current[0] >= version:
        return False
    path = f"{root}/v={version}"
    updates = updates.persist()  # read twice below; a stream's state must not be computed twice
    if current is None:
        merged = updates
    else:
        stored = spark.read.parquet(current[1])
        cond = None
        for k in keys:
            term = stored[k].eqNullSafe(updates[k])
            cond = term if cond is None else cond & term
        merged = stored.join(updates, cond, "left_anti").unionByName(updates)
    merged.write.mode("overwrite").parquet(path)
    updates.unpersist()
    _record(spark, root, version, path)
    return True
