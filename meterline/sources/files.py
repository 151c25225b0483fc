"""File sources and sinks: CSV scans, CSV-to-Parquet conversion, month-by-month
ingest that skips finished months, drift-tolerant multi-file reads, and
catalog registration of raw tables and published views."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, TimestampType

from meterline.operators.incremental import publish_version, read_published
from meterline.sources.landed import written_partitions


def normalise_inferred(df: DataFrame) -> DataFrame:
    """Widen inferred CSV types: 32-bit integers to bigint, timestamps to zoneless."""
    out = []
    for field in df.schema.fields:
        col = F.col(f"`{field.name}`")
        if isinstance(field.dataType, IntegerType):
            col = col.cast("bigint")
        elif isinstance(field.dataType, TimestampType):
            col = col.cast("timestamp_ntz")
        out.append(col.alias(field.name))
    return df.select(*out)


def scan_csv(spark: SparkSession, path: str | Sequence[str], schema=None) -> DataFrame:
    """Read CSV files with a header (gzip is read transparently).

    With ``schema`` no inference pass runs. Otherwise types are inferred and
    then widened (:func:`normalise_inferred`). Spark aligns several files by
    position, so pass together only files that share one header.
    """
    reader = spark.read.option("header", "true")
    if schema is not None:
        return reader.schema(schema).csv(path)
    return normalise_inferred(reader.option("inferSchema", "true").csv(path))


_NUMERIC_RANK = {"int": 1, "bigint": 2, "double": 3}


def widen_to(df: DataFrame, stored) -> DataFrame:
    """Cast numeric columns of ``df`` up to the stored table's wider type.

    A month whose amounts happen to be whole numbers infers ``bigint`` where
    earlier months stored ``double``; writing it as is would leave files that
    no longer merge into one schema.
    """
    stored_types = {f.name.lower(): f.dataType for f in stored.fields}
    out = []
    for field in df.schema.fields:
        target = stored_types.get(field.name.lower())
        mine = _NUMERIC_RANK.get(field.dataType.simpleString())
        theirs = _NUMERIC_RANK.get(target.simpleString()) if target is not None else None
        col = F.col(f"`{field.name}`")
        if mine is not None and theirs is not None and theirs > mine:
            col = col.cast(target)
        out.append(col.alias(field.name))
    return df.select(*out)


def csv_to_parquet(spark: SparkSession, src: str | Sequence[str], dst: str,
                   compression: str = "gzip") -> None:
    """Rewrite CSV files as Parquet, replacing ``dst``."""
    scan_csv(spark, src).write.mode("overwrite").option("compression", compression).parquet(dst)


def scan_union_by_name(spark: SparkSession, groups: Sequence[str | Sequence[str]],
                       fmt: str = "parquet") -> DataFrame:
    """Read groups of like files and stack them by column name.

    Each group is read on its own (files within a group share a schema);
    columns missing from a group are NULL, and a column typed differently
    across groups is widened to the common type.
    """
    frames = [(spark.read.format(fmt).option("header", "true").load(g) if fmt == "csv"
               else spark.read.format(fmt).load(g)) for g in groups]
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f, allowMissingColumns=True)
    return out


def ingest_missing_months(spark: SparkSession, month_files: Mapping[str, Sequence[str]],
                          dst: str, partition_col: str = "source_month",
                          compression: str = "gzip") -> list[str]:
    """Convert the CSV files of each month that has no committed output yet.

    ``month_files`` maps a month (``yyyy-MM-dd`` of its first day) to its
    files. Months already present under ``dst`` are skipped; the others are
    read one month at a time (files of a month share a header), stacked by
    name and written by dynamic partition overwrite, so a re-run after a stop
    neither repeats nor loses a month. Returns the months converted.
    """
    done = written_partitions(spark, dst, partition_col)
    todo = sorted(m for m in month_files if m not in done)
    if not todo:
        return []
    frames = [scan_csv(spark, list(month_files[m])).withColumn(partition_col, F.lit(m).cast("date"))
              for m in todo]
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f, allowMissingColumns=True)
    if done:
        out = widen_to(out, spark.read.option("mergeSchema", "true").parquet(dst).schema)
    (out.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
        .option("compression", compression).partitionBy(partition_col).parquet(dst))
    return todo


def load_seed(spark: SparkSession, path: str, schema: str, root: str) -> DataFrame:
    """Load a static lookup's CSV file, with a header, into the typed table at ``root``.

    Quotes are doubled inside quoted fields, which may hold commas and line
    breaks. Text stays exactly as written, blanks included; an empty field is
    NULL, quoted or not. A value that does not fit its type, or a header that
    does not name the columns of ``schema``, fails the load. The rows become
    the next version of the table, which readers of
    :func:`~meterline.operators.incremental.read_published` see at once.
    """
    rows = (spark.read.schema(schema)
                 .options(header=True, enforceSchema=False, multiLine=True, escape='"', mode="FAILFAST",
                          ignoreLeadingWhiteSpace=False, ignoreTrailingWhiteSpace=False)
                 .csv(path))
    texts = {name: F.nullif(F.col(name), F.lit("")) for name, kind in rows.dtypes if kind == "string"}
    publish_version(spark, rows.withColumns(texts), root)
    return read_published(spark, root)


def load_raw_table(spark: SparkSession, df: DataFrame, database: str, name: str,
                   location: str, database_location: str | None = None) -> DataFrame:
    """Create the namespace if absent, then create or replace a table over ``location``."""
    where = f" LOCATION '{database_location}'" if database_location else ""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {database}{where}")
    df.write.mode("overwrite").option("path", location).saveAsTable(f"{database}.{name}")
    return spark.table(f"{database}.{name}")


def publish_view(df: DataFrame, name: str) -> DataFrame:
    """Name a query; it is recomputed on every read."""
    df.createOrReplaceTempView(name)
    return df.sparkSession.table(name)


def publish_table(df: DataFrame, path: str) -> DataFrame:
    """Store a query result as Parquet, replacing the previous one, and read it back."""
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.parquet(path)
