"""Landed CSV files held as a table of text lines.

``lines`` has one row per text line: ``file_name``, ``line_no`` (1-based) and
``line``; line 1 of each file is its header. Headers drift between months
(columns added, renamed by case, moved), so every conversion aligns fields by
the file's own header names, never by position across files.

Headers form a small table (one row per file); it is broadcast after a size
check, so the data lines are parsed where they lie without a shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from meterline.operators.incremental import table_exists

# File names look like ``<feed>_tripdata_<yyyy>-<mm>-<nnn>.csv.gz``.
FILE_NAME_PATTERN = r"^([A-Za-z]+)_tripdata_([0-9]{4})-([0-9]{2})"

# Value patterns used to sniff a column's type, tried in this order.
INTEGER_PATTERN = r"^[+-]?[0-9]+$"
DECIMAL_PATTERN = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"
TIMESTAMP_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}$"

# Typed raw trip columns produced from landed files: (output name, type,
# header names it may appear under, compared case-insensitively).
RAW_TRIP_COLUMNS = [
    ("vendorid", "bigint", ["vendorid"]),
    ("pickup_datetime", "timestamp_ntz", ["tpep_pickup_datetime", "lpep_pickup_datetime",
                                          "pickup_datetime"]),
    ("dropoff_datetime", "timestamp_ntz", ["tpep_dropoff_datetime", "lpep_dropoff_datetime",
                                           "dropoff_datetime"]),
    ("passenger_count", "double", ["passenger_count"]),
    ("trip_distance", "double", ["trip_distance"]),
    ("ratecodeid", "bigint", ["ratecodeid"]),
    ("store_and_fwd_flag", "string", ["store_and_fwd_flag"]),
    ("pulocationid", "bigint", ["pulocationid"]),
    ("dolocationid", "bigint", ["dolocationid"]),
    ("payment_type", "bigint", ["payment_type"]),
    ("fare_amount", "double", ["fare_amount"]),
    ("extra", "double", ["extra"]),
    ("mta_tax", "double", ["mta_tax"]),
    ("tip_amount", "double", ["tip_amount"]),
    ("tolls_amount", "double", ["tolls_amount"]),
    ("ehail_fee", "double", ["ehail_fee"]),
    ("improvement_surcharge", "double", ["improvement_surcharge"]),
    ("total_amount", "double", ["total_amount"]),
    ("trip_type", "bigint", ["trip_type"]),
    ("congestion_surcharge", "double", ["congestion_surcharge"]),
]

CONVERTED_COLUMNS = ["file_name", "line_no", "taxi_type", "source_month",
                     *[c for c, _, _ in RAW_TRIP_COLUMNS]]


#: Files whose column positions, about 200 bytes each, may be sent to every task.
BROADCAST_FILES = 100_000


def feed_of(file_name_col) -> F.Column:
    """Feed name (``yellow``, ``green``) from a landed file name."""
    return F.regexp_extract(file_name_col, FILE_NAME_PATTERN, 1)


def source_month_of(file_name_col) -> F.Column:
    """First day of the month a landed file covers, from its name."""
    return F.make_date(F.regexp_extract(file_name_col, FILE_NAME_PATTERN, 2).cast("int"),
                       F.regexp_extract(file_name_col, FILE_NAME_PATTERN, 3).cast("int"),
                       F.lit(1))


def split_fields(line_col) -> F.Column:
    """Comma-separated fields of a line, trailing empty fields kept."""
    return F.split(line_col, ",", -1)


def headers(lines: DataFrame) -> DataFrame:
    """One row per file: its header fields as an array."""
    return lines.filter(F.col("line_no") == 1).select(
        "file_name", split_fields(F.col("line")).alias("header"))


def header_columns(lines: DataFrame) -> DataFrame:
    """One row per file and header column: 1-based position and name as written."""
    return headers(lines).select(
        "file_name", F.posexplode("header").alias("pos0", "column_name")).select(
        "file_name", (F.col("pos0") + 1).cast("int").alias("column_position"), "column_name")


def infer_column_types(lines: DataFrame) -> DataFrame:
    """Sniff each file's column types from its data fields.

    Per file and header position: ``bigint`` when every non-empty field is an
    optionally signed digit string, else ``double`` when every one is a
    decimal number, else ``timestamp`` when every one reads
    ``yyyy-MM-dd HH:mm:ss``, else ``string`` (also when all are empty). Each
    file is judged on its own fields. The counts aggregate partially per
    task, so a large file never gathers in one place.
    """
    fields = (lines.filter(F.col("line_no") > 1)
                   .select("file_name", F.posexplode(split_fields(F.col("line"))).alias("pos0", "v"))
                   .filter(F.col("v") != ""))
    stats = (fields.groupBy("file_name", (F.col("pos0") + 1).cast("int").alias("column_position"))
                   .agg(F.count(F.lit(1)).alias("_n"),
                        F.count_if(~F.col("v").rlike(INTEGER_PATTERN)).alias("_not_int"),
                        F.count_if(~F.col("v").rlike(DECIMAL_PATTERN)).alias("_not_dec"),
                        F.count_if(~F.col("v").rlike(TIMESTAMP_PATTERN)).alias("_not_ts")))
    inferred = (F.when(F.col("_n").isNull() | (F.col("_n") == 0), "string")
                 .when(F.col("_not_int") == 0, "bigint")
                 .when(F.col("_not_dec") == 0, "double")
                 .when(F.col("_not_ts") == 0, "timestamp")
                 .otherwise("string"))
    return (header_columns(lines)
            .join(stats, ["file_name", "column_position"], "left")
            .select("file_name", "column_position", "column_name", inferred.alias("inferred_type")))


def schema_drift(lines: DataFrame) -> DataFrame:
    """How each file's header differs from the previous file of its feed.

    Files of a feed are ordered by name; the first has no base. Changes:
    ``added`` and ``missing`` (names compared ignoring case),
    ``case_renamed`` (same name, other spelling) and ``moved`` (the column's
    rank among the columns both headers share differs).
    """
    cols = header_columns(lines).withColumn("feed", feed_of(F.col("file_name")))
    files = cols.select("feed", "file_name").distinct()
    base_of = files.withColumn(
        "base_file", F.lag("file_name").over(Window.partitionBy("feed").orderBy("file_name"))
    ).filter(F.col("base_file").isNotNull())
    cur = cols.join(base_of.select("file_name"), "file_name").select(
        "file_name", F.col("column_position").alias("pos"), F.col("column_name").alias("name"))
    base = (base_of.select("file_name", "base_file")
            .join(cols.select(F.col("file_name").alias("base_file"),
                              F.col("column_position").alias("base_pos"),
                              F.col("column_name").alias("base_name")), "base_file")
            .drop("base_file"))
    cur = cur.withColumn("_k", F.lower("name"))
    base = base.withColumn("_k", F.lower("base_name"))
    both = cur.join(base, ["file_name", "_k"], "full_outer")
    shared = both.filter(F.col("pos").isNotNull() & F.col("base_pos").isNotNull())
    per_file = Window.partitionBy("file_name")
    ranked = (shared
              .withColumn("_r", F.row_number().over(per_file.orderBy("pos")))
              .withColumn("_rb", F.row_number().over(per_file.orderBy("base_pos"))))
    added = both.filter(F.col("base_pos").isNull()).select(
        "file_name", F.col("name").alias("column_name"), F.lit("added").alias("change"))
    missing = both.filter(F.col("pos").isNull()).select(
        "file_name", F.col("base_name").alias("column_name"), F.lit("missing").alias("change"))
    renamed = shared.filter(F.col("name") != F.col("base_name")).select(
        "file_name", F.col("name").alias("column_name"), F.lit("case_renamed").alias("change"))
    moved = ranked.filter(F.col("_r") != F.col("_rb")).select(
        "file_name", F.col("name").alias("column_name"), F.lit("moved").alias("change"))
    return added.unionByName(missing).unionByName(renamed).unionByName(moved)


def convert_lines(lines: DataFrame) -> DataFrame:
    """Typed raw trip rows from landed lines, aligned by each file's header.

    Each file's header is turned, once per file, into the field position of
    every output column (names compared case-insensitively, 0 when the file
    lacks the column). That table of a few numbers per file is broadcast after its
    rows were counted, so each data line is split once and its fields picked by
    position where it lies; with more files than ``BROADCAST_FILES`` it is joined by shuffle. An empty field or a column the file lacks gives
    NULL; a value that does not parse as the column's type gives NULL.
    """
    header = F.transform(split_fields(F.col("line")), lambda h: F.lower(h))
    positions = []
    for name, _type_name, aliases in RAW_TRIP_COLUMNS:
        pos = F.lit(0).cast("long")
        for alias in reversed(aliases):
            found = F.array_position(header, alias)
            pos = F.when(found > 0, found).otherwise(pos)
        positions.append(pos.cast("int").alias(f"_pos_{name}"))
    layout = lines.filter(F.col("line_no") == 1).select("file_name", *positions)
    if layout.limit(BROADCAST_FILES + 1).count() <= BROADCAST_FILES:
        layout = F.broadcast(layout)
    data = (lines.filter(F.col("line_no") > 1).join(layout, "file_name")
                 .withColumn("_fields", split_fields(F.col("line"))))
    out = [F.col("file_name"), F.col("line_no").cast("long").alias("line_no"),
           feed_of(F.col("file_name")).alias("taxi_type"),
           source_month_of(F.col("file_name")).alias("source_month")]
    for name, type_name, _aliases in RAW_TRIP_COLUMNS:
        pos = F.col(f"_pos_{name}")
        text = F.when(pos > 0, F.try_element_at("_fields", pos))
        out.append(F.nullif(text, F.lit("")).try_cast(type_name).alias(name))
    return data.select(*out)


def written_partitions(spark: SparkSession, path: str, partition_col: str) -> set[str]:
    """Partition values already committed under a table folder; no data column is read."""
    if not table_exists(spark, path):
        return set()
    values = spark.read.parquet(path).select(partition_col).distinct().dropna().collect()
    return {str(row[0]) for row in values}


def ingest_landed(spark: SparkSession, lines: DataFrame, target_root: str,
                  database: str | None = None) -> dict[str, list[str]]:
    """Convert landed files into one Parquet table per feed, by source month.

    Only months not yet committed under ``target_root/<feed>_tripdata`` are
    converted, so a re-run, or a run after a stop, never repeats a month:
    each month's rows land by dynamic partition overwrite, and a month counts
    as done only once its files are committed. With ``database``, the
    namespace is created if absent and each feed's table is re-registered
    over all of its months. Returns the months converted per feed.
    """
    months = (lines.select(feed_of(F.col("file_name")).alias("feed"),
                           source_month_of(F.col("file_name")).alias("source_month"))
                   .distinct().collect())
    converted: dict[str, list[str]] = {}
    for feed in sorted({r["feed"] for r in months}):
        path = f"{target_root}/{feed}_tripdata"
        done = written_partitions(spark, path, "source_month")
        todo = sorted(str(r["source_month"]) for r in months
                      if r["feed"] == feed and str(r["source_month"]) not in done)
        converted[feed] = todo
        if todo:
            subset = lines.filter((feed_of(F.col("file_name")) == feed)
                                  & source_month_of(F.col("file_name")).isin(
                                      [F.lit(m).cast("date") for m in todo]))
            (convert_lines(subset)
             .hint("rebalance", "source_month")
             .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
             .partitionBy("source_month").parquet(path))
    if database:
        register_raw_tables(spark, target_root, database, sorted(converted))
    return converted


def register_raw_tables(spark: SparkSession, target_root: str, database: str,
                        feeds: list[str]) -> None:
    """Create the raw namespace if absent and point each feed's table at all its months."""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {database} LOCATION '{target_root}/_catalog'")
    for feed in feeds:
        table = f"{database}.{feed}_tripdata"
        spark.sql(f"DROP TABLE IF EXISTS {table}")
        spark.sql(f"CREATE TABLE {table} USING parquet LOCATION '{target_root}/{feed}_tripdata'")
        spark.sql(f"ALTER TABLE {table} RECOVER PARTITIONS")


def read_converted(spark: SparkSession, target_root: str, feeds: list[str]) -> DataFrame:
    """Both feeds' converted tables as one frame with the converted columns."""
    frames = [spark.read.parquet(f"{target_root}/{feed}_tripdata").select(*CONVERTED_COLUMNS)
              for feed in feeds]
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out
